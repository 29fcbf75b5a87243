"""Table specs: sources, type maps, keys and references, plus the marketplace preset.

A spec says what a table is (its landing format, declared key and silver casts);
operators and jobs take specs instead of hard-coded names, so the same jobs run
on any set of tables described this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Instant used by the report functions when no run instant is given, so that
# two runs over the same inputs produce identical tables.
DEFAULT_RUN_INSTANT = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Prefix of audit and lineage columns; business columns never start with it.
AUDIT_PREFIX = "_"

LINEAGE_COLUMNS = ("_source_file", "_source_format", "_ingestion_timestamp")
PROCESSED_COLUMN = "_silver_processed_timestamp"


@dataclass(frozen=True)
class TableSpec:
    """One source table.

    name: table name, also the landing file stem (``<name>.csv`` / ``<name>.json``).
    landing_format: ``"csv"`` or ``"json"``, the format the source arrives in.
    key: declared key columns, empty when the table has none.
    types: silver casts, column -> Spark type name; other columns stay text.
    """

    name: str
    landing_format: str
    key: tuple[str, ...] = ()
    types: dict[str, str] = field(default_factory=dict)

    @property
    def landing_file(self) -> str:
        return f"{self.name}.{self.landing_format}"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child column to a parent column, reported on, never enforced."""

    child: str
    child_column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Dataset:
    """A named set of tables with their references."""

    tables: dict[str, TableSpec]
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __getitem__(self, name: str) -> TableSpec:
        return self.tables[name]

    @property
    def names(self) -> list[str]:
        return list(self.tables)

    def cast_columns(self) -> list[tuple[str, str, str]]:
        """All (table, column, type) casts, in table then declaration order."""
        return [(t.name, c, ty) for t in self.tables.values() for c, ty in t.types.items()]


_ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Product measures; the two "lenght" names are spelled as the source spells them.
_PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

MARKETPLACE = Dataset(
    tables={
        "purchase_orders": TableSpec(
            "purchase_orders", "csv", ("order_id",), {c: "timestamp" for c in _ORDER_TIMES}
        ),
        "order_items": TableSpec(
            "order_items",
            "csv",
            ("order_id", "order_item_id"),
            {
                "order_item_id": "int",
                "shipping_limit_date": "timestamp",
                "price": "double",
                "freight_value": "double",
            },
        ),
        "order_payments": TableSpec(
            "order_payments",
            "csv",
            ("order_id", "payment_sequential"),
            {"payment_sequential": "int", "payment_installments": "int", "payment_value": "double"},
        ),
        "order_reviews": TableSpec(
            "order_reviews",
            "json",
            ("review_id",),
            {
                "review_score": "int",
                "review_creation_date": "timestamp",
                "review_answer_timestamp": "timestamp",
            },
        ),
        "customers": TableSpec(
            "customers", "csv", ("customer_id",), {"customer_zip_code_prefix": "int"}
        ),
        "products": TableSpec(
            "products", "csv", ("product_id",), {c: "int" for c in _PRODUCT_MEASURES}
        ),
        "sellers": TableSpec("sellers", "csv", ("seller_id",), {"seller_zip_code_prefix": "int"}),
        "geolocation": TableSpec(
            "geolocation",
            "csv",
            (),
            {
                "geolocation_zip_code_prefix": "int",
                "geolocation_lat": "double",
                "geolocation_lng": "double",
            },
        ),
        "category_translation": TableSpec(
            "category_translation", "json", ("product_category_name",), {}
        ),
    },
    foreign_keys=(
        ForeignKey("order_items", "order_id", "purchase_orders", "order_id"),
        ForeignKey("order_items", "product_id", "products", "product_id"),
        ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
        ForeignKey("order_payments", "order_id", "purchase_orders", "order_id"),
        ForeignKey("order_reviews", "order_id", "purchase_orders", "order_id"),
        ForeignKey("purchase_orders", "customer_id", "customers", "customer_id"),
        ForeignKey(
            "products", "product_category_name", "category_translation", "product_category_name"
        ),
    ),
)

ORDER_TIMES = _ORDER_TIMES

# Grain actually enforced on reviews: one review may cover several orders.
REVIEW_GRAIN = ("review_id", "order_id")

# Lifecycle steps of an order that must follow each other: (rule, later, earlier).
ORDER_TIMELINE_RULES = (
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approved", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
    ("estimate_before_purchase", "order_estimated_delivery_date", "order_purchase_timestamp"),
)

# Low-cardinality text columns whose full value distributions are profiled.
DISTRIBUTION_COLUMNS = (
    ("purchase_orders", "order_status"),
    ("order_payments", "payment_type"),
    ("order_payments", "payment_installments"),
    ("order_reviews", "review_score"),
    ("customers", "customer_state"),
    ("sellers", "seller_state"),
    ("geolocation", "geolocation_state"),
)

# Columns watched for heavy values when planning for skew.
SKEW_COLUMNS = (
    ("geolocation", "geolocation_zip_code_prefix"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("customers", "customer_unique_id"),
    ("customers", "customer_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix"),
)

# Placeholder written where a product has no category or no translation.
UNKNOWN = "unknown"

# Columns of each landing source, in file order.
SOURCE_COLUMNS = {
    "purchase_orders": ("order_id", "customer_id", "order_status", *_ORDER_TIMES),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "products": ("product_id", "product_category_name", *_PRODUCT_MEASURES),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}
