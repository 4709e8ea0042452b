"""The eight dimensions maintained by the change feed, and their slowly changing dimension (SCD) types."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

# A column has the same type in every dimension that contains it.
COLUMN_TYPES = {
    "member_id": "bigint",
    "from_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "original_menu_id": "bigint",
    "menu_name": "string",
    "menu_description": "string",
    "original_mt_id": "bigint",
    "mt_name": "string",
    "original_cat_id": "bigint",
    "original_item_id": "bigint",
    "original_exitem_id": "bigint",
    "name": "string",
    "subtitle": "string",
    "description": "string",
    "lft": "bigint",
    "rgt": "bigint",
    "price": "decimal(10,2)",
    "price_name": "string",
    "allergenes": "int",
    "prod_cat_id": "bigint",
    "prod_menus_id": "bigint",
    "original_selg_id": "bigint",
    "selg_name": "string",
    "original_sel_id": "bigint",
    "sel_name": "string",
    "sel_description": "string",
    "original_emp_id": "bigint",
    "original_pers_id": "bigint",
    "last_name": "string",
    "first_name": "string",
    "middle_names": "string",
    "gender": "string",
    "birthdate": "date",
    "email": "string",
    "original_job_id": "bigint",
    "job_title": "string",
}


class ScdType(Enum):
    """Slowly changing dimension strategies. Each value is the SCD type number."""

    OVERWRITE = 1
    KEY_PER_VERSION = 2
    DURABLE_KEY = 4


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's columns and the change events it accepts.

    Attributes:
        name: The target name used in change events.
        foreign_key: The column through which facts and child dimensions reference a `member_id`.
        natural_key: The columns that identify a member in the catalog.
        attributes: The columns that an event may set, excluding parent references.
        required: Event fields that must not be null.
        label: The column that holds a member's display name.
        other_keys: Additional column sets that an event may use to match members.
        defaults: Default values, in the feed's format, for fields omitted from an INSERT.
        overwritten: SCD Type 1 attributes: every version shows the member's latest value.
        parents: Dimensions that events reference by natural id and versions reference by surrogate key.
        needs_live_parent: Whether a referenced parent must still be active.
        back_dated: Whether an UPDATE may retroactively correct a closed validity period.
        skips_unchanged: Whether a no-op UPDATE leaves the existing version unchanged.
    """

    name: str
    foreign_key: str
    history: ScdType
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    required: tuple[str, ...]
    label: str = "name"
    other_keys: tuple[tuple[str, ...], ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    overwritten: tuple[str, ...] = ()
    parents: tuple["Dimension", ...] = ()
    needs_live_parent: bool = False
    back_dated: bool = False
    skips_unchanged: bool = False

    @property
    def table(self) -> str:
        """The table that facts join to. With a durable key it holds each member's latest version."""
        return self.name.lower()

    @property
    def versions_table(self) -> str:
        """The table that holds every version."""
        return (
            f"{self.table}_history"
            if self.history is ScdType.DURABLE_KEY
            else self.table
        )

    @property
    def natural_id(self) -> str:
        return self.natural_key[0]

    @property
    def identity(self) -> tuple[str, ...]:
        """The immutable columns of the natural key."""
        return tuple(
            column for column in self.natural_key if column not in self.attributes
        )

    @property
    def patched(self) -> tuple[str, ...]:
        """The columns that an UPDATE can change."""
        return (*self.attributes, *(parent.foreign_key for parent in self.parents))

    @property
    def columns(self) -> tuple[str, ...]:
        """A version's columns, excluding its surrogate key and validity period."""
        return (*self.identity, *self.patched)

    @property
    def key_shapes(self) -> tuple[tuple[str, ...], ...]:
        return (self.natural_key, *self.other_keys)

    @property
    def key_fields(self) -> tuple[str, ...]:
        """Every field that can occur in an event's key."""
        return tuple(
            dict.fromkeys(
                name for key_columns in self.key_shapes for name in key_columns
            )
        )

    @property
    def value_fields(self) -> tuple[str, ...]:
        """Every field that can occur in an event's values."""
        return (*self.attributes, *(parent.natural_id for parent in self.parents))


MENUS = Dimension(
    "PROD_MENUS",
    foreign_key="prod_menus_id",
    history=ScdType.DURABLE_KEY,
    natural_key=("original_menu_id",),
    attributes=("menu_name", "menu_description", "mt_name", "original_mt_id"),
    required=("menu_name", "mt_name", "original_mt_id"),
    label="menu_name",
    other_keys=(("original_mt_id",), ("original_menu_id", "original_mt_id")),
    overwritten=("original_mt_id",),
)
CATEGORIES = Dimension(
    "PROD_CATEGORIES",
    foreign_key="prod_cat_id",
    history=ScdType.DURABLE_KEY,
    natural_key=("original_cat_id",),
    attributes=("name", "description", "lft", "rgt"),
    required=("name", "lft", "rgt", "original_menu_id"),
    parents=(MENUS,),
    needs_live_parent=True,
)
ITEMS = Dimension(
    "PROD_ITEMS",
    foreign_key="prod_items_id",
    history=ScdType.DURABLE_KEY,
    natural_key=("original_item_id", "price"),
    attributes=("name", "subtitle", "description", "price", "price_name", "allergenes"),
    required=("name", "price", "allergenes"),
    other_keys=(("original_item_id",),),
    parents=(CATEGORIES, MENUS),
    skips_unchanged=True,
)
CUSTOM_ITEMS = Dimension(
    "PROD_CUSTOM_ITEMS",
    foreign_key="prod_custom_items_id",
    history=ScdType.KEY_PER_VERSION,
    natural_key=("original_item_id",),
    attributes=("name", "subtitle", "description", "allergenes"),
    required=("name", "allergenes"),
    parents=(CATEGORIES, MENUS),
    back_dated=True,
)
SELECTIONS = Dimension(
    "DIM_SELECTIONS",
    foreign_key="dim_selections_id",
    history=ScdType.KEY_PER_VERSION,
    natural_key=("original_selg_id", "original_sel_id"),
    attributes=("selg_name", "sel_name", "sel_description"),
    required=("selg_name", "sel_name"),
    label="sel_name",
    other_keys=(("original_selg_id",), ("original_sel_id",)),
    back_dated=True,
)
EXTRA_ITEMS = Dimension(
    "DIM_EXTRA_ITEMS",
    foreign_key="dim_extra_items_id",
    history=ScdType.KEY_PER_VERSION,
    natural_key=("original_exitem_id",),
    attributes=("name", "price", "allergenes"),
    required=("name", "price", "allergenes"),
    defaults={"allergenes": "0"},
)
EMPLOYEES = Dimension(
    "DIM_EMPLOYEES",
    foreign_key="dim_employees_id",
    history=ScdType.DURABLE_KEY,
    natural_key=("original_emp_id",),
    attributes=(
        "last_name",
        "first_name",
        "middle_names",
        "job_title",
        "gender",
        "birthdate",
        "original_job_id",
    ),
    required=("last_name", "first_name", "job_title", "birthdate", "original_job_id"),
    label="last_name",
    overwritten=("gender", "birthdate", "original_job_id"),
)
CUSTOMERS = Dimension(
    "DIM_CUSTOMERS",
    foreign_key="dim_customers_id",
    history=ScdType.OVERWRITE,
    natural_key=("original_pers_id",),
    attributes=(
        "last_name",
        "first_name",
        "middle_names",
        "gender",
        "birthdate",
        "email",
    ),
    required=("last_name", "first_name", "email"),
    label="last_name",
    defaults={"gender": "I"},
)

# In dependency order: parents come before their children.
DIMENSIONS = (
    MENUS,
    CATEGORIES,
    ITEMS,
    CUSTOM_ITEMS,
    SELECTIONS,
    EXTRA_ITEMS,
    EMPLOYEES,
    CUSTOMERS,
)
