"""Parameters and possible outcomes of the catalog's edit commands."""

PARAMETER_TYPES = {
    "pers_id": "bigint",
    "mt_id": "bigint",
    "menu_id": "bigint",
    "cat_id": "bigint",
    "item_id": "bigint",
    "exitem_id": "bigint",
    "selg_id": "bigint",
    "sel_id": "bigint",
    "name": "string",
    "subtitle": "string",
    "description": "string",
    "json_tag": "string",
    "weighted": "int",
    "lft": "bigint",
    "rgt": "bigint",
    "weight": "bigint",
    "allergenes": "int",
    "old_price": "decimal(10,2)",
    "price": "decimal(10,2)",
    "price_name": "string",
    "last_name": "string",
    "first_name": "string",
    "middle_names": "string",
    "gender": "string",
    "email": "string",
    "birthdate": "date",
    "manager_id": "bigint",
    "job_id": "bigint",
    "social_sec_num": "string",
    "salary": "decimal(10,2)",
}

# Command outcomes. The numeric values are the error codes that catalog clients expect.
OK = "ok"
INVALID = "invalid"
DUPLICATE = "duplicate"
NO_PARENT = "no_parent"
IN_USE = "-20001"
NO_PRICE = "-20002"
NOT_FOUND = "-20003"
CUSTOM_ITEM_PRICED = "-20004"
SEVERAL_PRICES = "-20005"
WRONG_PERSON_TYPE = "-20006"
UNKNOWN_JOB = "-20007"

IS_ACCEPTED = f"outcome = '{OK}'"


def _op_signatures(parameters: str, *ops: str) -> dict[str, dict[str, bool]]:
    signature = {name.rstrip("*"): name.endswith("*") for name in parameters.split()}
    return dict.fromkeys(ops, signature)


def _entity_op_signatures(
    entity: str, key: str, parameters: str
) -> dict[str, dict[str, bool]]:
    return _op_signatures(
        f"{key}* {parameters}", f"insert_{entity}", f"update_{entity}"
    ) | _op_signatures(f"{key}*", f"delete_{entity}")


_PERSON_PARAMETERS = "last_name* first_name* middle_names gender email* birthdate"

# Maps each op to its parameters and whether each is required (marked with `*`).
SIGNATURES = {
    **_entity_op_signatures("customer", "pers_id", _PERSON_PARAMETERS),
    **_entity_op_signatures(
        "employee",
        "pers_id",
        f"{_PERSON_PARAMETERS} manager_id job_id* social_sec_num* salary*",
    ),
    **_entity_op_signatures("menu_type", "mt_id", "name* json_tag* weighted"),
    **_entity_op_signatures("menu", "menu_id", "mt_id name* description"),
    **_entity_op_signatures(
        "nested_category", "cat_id", "menu_id name* description lft* rgt* weight*"
    ),
    **_entity_op_signatures(
        "item", "item_id", "name* subtitle description allergenes*"
    ),
    **_entity_op_signatures("extra_item", "exitem_id", "name* allergenes* price*"),
    **_entity_op_signatures("selection_group", "selg_id", "name*"),
    **_entity_op_signatures("selection", "sel_id", "name* description"),
    **_op_signatures("item_id* price* price_name", "insert_item_price"),
    **_op_signatures("item_id* old_price* price* price_name", "update_item_price"),
    **_op_signatures("item_id* price*", "delete_item_price"),
    **_op_signatures("menu_id* item_id* weight*", "insert_weighted_menu"),
    **_op_signatures("menu_id* item_id*", "delete_weighted_menu"),
    **_op_signatures("item_id* cat_id*", "add_item_to_category"),
    **_op_signatures("item_id*", "remove_item_from_category"),
    **_op_signatures(
        "selg_id* sel_id*",
        "add_selection_to_selectiongroup",
        "remove_selection_from_selectiongroup",
    ),
    **_op_signatures(
        "item_id* selg_id*",
        "add_selectiongroup_to_item",
        "remove_selectiongroup_from_item",
    ),
    **_op_signatures(
        "item_id* exitem_id*", "add_extraitem_to_item", "remove_extraitem_from_item"
    ),
}
