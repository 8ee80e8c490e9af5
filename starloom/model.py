"""Data model: the eight source entities, their relationships, and their target table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
ORDINAL = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(38, 2)
INTEGER_TOTAL = DecimalType(38, 0)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a source table.

    Attributes:
        name: Lowercase name used to derive table and foreign key names.
        columns: Source columns in exchange file order, starting with the primary key ``id``.
        links: Entities referenced through a ``<name>_id`` foreign key column.
        not_null: Columns that are never null in the source.
        max_chars: Declared maximum length of the text columns, in code points.
        is_fact: Whether the entity is loaded into a fact table instead of a dimension.
    """

    name: str
    columns: dict[str, DataType]
    links: tuple[Entity, ...] = ()
    not_null: tuple[str, ...] = ("id",)
    max_chars: int = 256
    is_fact: bool = False

    @property
    def id_column(self) -> str:
        """The natural key column that other source tables use to reference a member."""
        return f"{self.name}_id"

    @property
    def key_column(self) -> str:
        """The surrogate key column that other target tables use to reference a version."""
        return f"{self.name}_id_sk"

    @property
    def parent(self) -> Entity | None:
        """The parent dimension in the hierarchy, if any."""
        return self.links[0] if self.links and not self.is_fact else None

    @property
    def link_ids(self) -> list[str]:
        """The source foreign key columns, which hold natural keys."""
        return [link.id_column for link in self.links]

    @property
    def link_keys(self) -> list[str]:
        """The target foreign key columns, which hold surrogate keys."""
        return [link.key_column for link in self.links]

    @property
    def values(self) -> list[str]:
        """All source columns except the primary key."""
        return [name for name in self.columns if name != "id"]

    @property
    def texts(self) -> list[str]:
        return self.columns_of(TEXT)

    @property
    def source_schema(self) -> StructType:
        return build_schema(**self.columns)

    @property
    def landed_table(self) -> str:
        """The name of the landing zone table that holds this entity's extracts."""
        return f"src_{self.name}"

    @property
    def landed_schema(self) -> StructType:
        """The landing metadata columns ``row_id`` and ``run_ts``, followed by the source columns."""
        return build_schema(row_id=INTEGER, run_ts=TIME, **self.columns)

    @property
    def staging_schema(self) -> StructType:
        """The source columns preceded by ``row_id``, the tiebreaker for downstream deduplication by id."""
        return build_schema(row_id=INTEGER, **self.columns)

    def columns_of(self, kind: DataType) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == kind]

    def table_name(self, prefix: str) -> str:
        """Return the physical table name for a layer prefix: STG, TMP or DWH."""
        table_type, suffix = ("F", "TRXN_B") if self.is_fact else ("D", "LU")
        return f"{prefix}_{table_type}_{self.name.upper()}_{suffix}"


def _hierarchy_level(
    name: str, parent: Entity | None = None, max_chars: int = 256
) -> Entity:
    links = (parent,) if parent else ()
    columns = {
        "id": INTEGER,
        **{link.id_column: INTEGER for link in links},
        f"{name}_desc": TEXT,
    }
    return Entity(name, columns, links, max_chars=max_chars)


COUNTRY = _hierarchy_level("country")
REGION = _hierarchy_level("region", COUNTRY)
STORE = _hierarchy_level("store", REGION)
CATEGORY = _hierarchy_level("category", max_chars=1024)
SUBCATEGORY = _hierarchy_level("subcategory", CATEGORY)
PRODUCT = _hierarchy_level("product", SUBCATEGORY)
CUSTOMER = Entity(
    "customer",
    {
        "id": INTEGER,
        "customer_first_name": TEXT,
        "customer_middle_name": TEXT,
        "customer_last_name": TEXT,
        "customer_address": TEXT,
    },
)

SALE_MEASURES = {
    "transaction_time": TIME,
    "quantity": INTEGER,
    "amount": MONEY,
    "discount": MONEY,
}
SALES = Entity(
    "sales",
    {
        "id": INTEGER,
        "store_id": INTEGER,
        "product_id": INTEGER,
        "customer_id": INTEGER,
        **SALE_MEASURES,
    },
    links=(STORE, PRODUCT, CUSTOMER),
    not_null=("store_id", "product_id"),
    is_fact=True,
)

DIMENSIONS = (COUNTRY, REGION, STORE, CATEGORY, SUBCATEGORY, PRODUCT, CUSTOMER)
CHILD_DIMENSIONS = tuple(dimension for dimension in DIMENSIONS if dimension.parent)
ENTITIES = (*DIMENSIONS, SALES)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

MONTH_STORE = "month_store"
TARGETS = (*ENTITY_BY_NAME, MONTH_STORE)

VALIDITY_FIELDS = {"start_date": TIME, "close_date": TIME, "active_flag": FLAG}
# Each fact also stores its dimensions' natural keys, the last run that updated it, and a bitmask of the changes.
FACT_SCHEMA = build_schema(
    id_sk=INTEGER,
    source_id=INTEGER,
    **dict.fromkeys(SALES.link_keys, INTEGER),
    **SALE_MEASURES,
    load_date=TIME,
    **dict.fromkeys(SALES.link_ids, INTEGER),
    updated_ts=TIME,
    change_flags=ORDINAL,
)
# Names of the bits in change_flags, least significant first.
FACT_CHANGES = (
    "inserted",
    "corrected",
    *(f"{link.name}_moved" for link in SALES.links),
)
MONTH_STORE_SCHEMA = build_schema(
    id_sk=INTEGER,
    run_ts=TIME,
    month=TEXT,
    store_id_sk=INTEGER,
    amount=INTEGER_TOTAL,
    discount=INTEGER_TOTAL,
)
EXACT_TOTALS_SCHEMA = build_schema(
    month=TEXT, store_id=INTEGER, amount=MONEY_TOTAL, discount=MONEY_TOTAL, run_ts=TIME
)


def version_schema(dimension: Entity) -> StructType:
    """Return the schema of a dimension version: keys, text attributes and validity columns."""
    return build_schema(
        id_sk=INTEGER,
        source_id=INTEGER,
        **dict.fromkeys(dimension.link_keys, INTEGER),
        **dict.fromkeys(dimension.texts, TEXT),
        **VALIDITY_FIELDS,
    )


def dimension_schema(dimension: Entity) -> StructType:
    """Return the stored schema: version columns plus the creation run and original parent, which overwrites preserve."""
    audit_fields = (
        build_schema(created_ts=TIME, created_parent_sk=INTEGER)
        if dimension.parent
        else build_schema(created_ts=TIME)
    )
    return StructType([*version_schema(dimension), *audit_fields])


def source_of(target: str) -> Entity:
    """Return the source entity for a target."""
    return SALES if target == MONTH_STORE else ENTITY_BY_NAME[target]


def get_referenced_dimensions(target: str) -> tuple[Entity, ...]:
    """Return the dimensions that a target references, which must be loaded before it."""
    return (STORE,) if target == MONTH_STORE else ENTITY_BY_NAME[target].links


def resolve_dependencies(targets: Iterable[str]) -> list[str]:
    """Return the given targets and their transitive dependencies, parents first."""
    required = set(targets)
    if unknown := required - set(TARGETS):
        raise ValueError(
            f"unknown targets {sorted(unknown)}; choose from {list(TARGETS)}"
        )
    for target in reversed(TARGETS):
        if target in required:
            required.update(
                dimension.name for dimension in get_referenced_dimensions(target)
            )
    return [target for target in TARGETS if target in required]
