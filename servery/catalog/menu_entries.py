"""Section builders for the menu document. Each returns one row per entry, with its `id` and JSON `entry`."""

from pyspark.sql import DataFrame

from servery.catalog.views import items_with_lists
from servery.functions.json import json_object
from servery.functions.sql import exprs, literal, named_pairs
from servery.model.tables import Tables

LANGUAGE = "en"


def selection_groups(tables: Tables) -> DataFrame:
    """Build one entry per group with its selections, also returned in `members` as (id, name, description)."""
    group_selections = tables["selgs_sels"].join(tables["selections"], "sel_id")
    member_expr = "struct(sel_id AS id, name, coalesce(description, '') AS description)"
    groups = _with_children(
        tables["selection_groups"],
        group_selections,
        "selg_id",
        member_expr,
        otherwise="array()",
    )
    selection = _named_struct(
        type="'selection'",
        id="m.id",
        names=_text("m.name"),
        descriptions=_text("m.description"),
    )
    contents = f"transform(members, m -> {selection})"
    fields = {
        "type": "'selectionGroup'",
        "id": "selg_id",
        "names": _text("name"),
        "contents": contents,
    }
    return _build_entries(groups, "selg_id", fields)


def items(tables: Tables) -> DataFrame:
    """Build one entry per item with its prices, if any, also returned in `members` as (price, name)."""
    members = "sort_array(transform(prices, p -> struct(p.price AS price, coalesce(p.price_name, '') AS name)))"
    items_df = items_with_lists(tables).selectExpr(
        "*", f"IF(array_size(prices) > 0, {members}, NULL) AS members"
    )
    price = _named_struct(
        names=f"IF(m.name = '', NULL, {_text('m.name')})", price="m.price"
    )
    fields = {
        "type": "'item'",
        "id": "item_id",
        "names": _text("name"),
        "subtitles": _text("subtitle"),
        "descriptions": _text("description"),
        "prices": f"transform(members, m -> {price})",
        "allergenes": "allergenes",
    }
    return _build_entries(items_df, "item_id", fields)


def categories(tables: Tables) -> DataFrame:
    """Build one entry per category. Set-menu courses have type `customizableCategory` and include their weight."""
    categories_df = tables["nested_categories"].selectExpr(
        "* EXCEPT (weight)",
        "IF(weight > 0, 'customizableCategory', 'category') AS entry_type",
        "IF(weight > 0, weight, NULL) AS weight",
    )
    return _build_entries(
        categories_df, "cat_id", _description_fields("cat_id") | {"weight": "weight"}
    )


def menus(tables: Tables) -> DataFrame:
    """Build one entry per menu whose type exists, with any bundles, also returned in `members` as (id, weight)."""
    menus_df = tables["menus"].join(
        tables["menu_types"].selectExpr("mt_id", "json_tag AS entry_type"), "mt_id"
    )
    with_bundles = _with_children(
        menus_df, tables["w_menus_prices"], "menu_id", "struct(item_id AS id, weight)"
    )
    return _build_entries(
        with_bundles,
        "menu_id",
        _description_fields("menu_id") | {"contents": "members"},
    )


def menu_contents(tables: Tables) -> DataFrame:
    """Build one entry per menu listing its category ids."""
    contents = _with_children(
        tables["menus"],
        tables["nested_categories"],
        "menu_id",
        "cat_id",
        otherwise="array()",
    )
    return _build_entries(
        contents, "menu_id", {"menuID": "menu_id", "contents": "members"}
    )


def category_contents(tables: Tables) -> DataFrame:
    """Build one entry per category listing the ids of the items directly in it."""
    contents = _with_children(
        tables["nested_categories"],
        tables["items"],
        "cat_id",
        "item_id",
        otherwise="array()",
    )
    return _build_entries(
        contents, "cat_id", {"categoryID": "cat_id", "contents": "members"}
    )


def item_selection_groups(tables: Tables) -> DataFrame:
    """Build one entry per item linked to selection groups, listing only the groups that exist."""
    existing_groups = tables["selection_groups"].selectExpr(
        "selg_id", "selg_id AS found"
    )
    links = tables["items_selgs"].join(existing_groups, "selg_id", "left")
    contents = links.groupBy("item_id").agg(
        *exprs("sort_array(collect_list(found)) AS members")
    )
    return _build_entries(
        contents, "item_id", {"itemID": "item_id", "contents": "members"}
    )


# The document's sections, in order.
SECTIONS = {
    "SelectionGroupDefinitions": selection_groups,
    "ItemDefinitions": items,
    "CategoryDefinitions": categories,
    "MenuDefinitions": menus,
    "MenuContentDefinition": menu_contents,
    "CategoryItemContentDefinition": category_contents,
    "ItemSelectionGroupsDefinition": item_selection_groups,
}


def build_section(tables: Tables, name: str) -> DataFrame:
    """Build the entries of one section, with its name in the `section` column."""
    return SECTIONS[name](tables).selectExpr(f"{literal(name)} AS section", "*")


def _with_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    member_expr: str,
    otherwise: str = "NULL",
) -> DataFrame:
    """Collect each parent's children into a sorted `members` array, defaulting to `otherwise`."""
    grouped = children.groupBy(key).agg(
        *exprs(f"sort_array(collect_list({member_expr})) AS members")
    )
    return parents.join(grouped, key, "left").selectExpr(
        *parents.columns, f"coalesce(members, {otherwise}) AS members"
    )


def _build_entries(df: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    return df.selectExpr(f"{key} AS id", f"{json_object(fields)} AS entry", "*")


def _description_fields(key: str) -> dict[str, str]:
    return {
        "type": "entry_type",
        "id": key,
        "names": _text("name"),
        "descriptions": _text("description"),
    }


def _named_struct(**fields: str) -> str:
    return f"named_struct({named_pairs(fields)})"


def _text(value: str) -> str:
    """Wrap a text expression in the array of translations that devices expect."""
    text = f"coalesce({value}, '')"
    return f"array({_named_struct(language=literal(LANGUAGE), value=text)})"
