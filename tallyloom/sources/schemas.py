"""Schema definitions for all feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
TIME = TimestampNTZType()


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a Spark schema from column names and types, with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A source table definition. The first column is the key, and rows with the same key are duplicates."""

    table: str
    columns: dict[str, DataType]
    event_time: str | None = None
    has_load_time: bool = True

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        """The schema of the source columns, followed by the loader's ``loaded_at`` if the feed has it."""
        return build_schema(
            {**self.columns, "loaded_at": TIME} if self.has_load_time else self.columns
        )


ORDER_VALUE_TYPES = {
    "merchant_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    "is_test": TEXT,
    "ordered_at": TIME,
    "paid_at": TIME,
}
LINE_VALUE_TYPES = {
    "order_id": TEXT,
    "product_id": TEXT,
    "quantity": INTEGER,
    "unit_price_in_cents": INTEGER,
    "line_status": TEXT,
}
MERCHANT_VALUE_TYPES = {"merchant_name": TEXT, "customer_type": TEXT, "tier": TEXT}

FEEDS = {
    "merchants": Feed(
        "raw_merchants",
        {"merchant_id": TEXT, **MERCHANT_VALUE_TYPES, "merchant_created_at": TIME},
        has_load_time=False,
    ),
    "products": Feed(
        "raw_products",
        {"product_id": TEXT, "product_name": TEXT, "list_price_in_cents": INTEGER},
        has_load_time=False,
    ),
    "orders": Feed(
        "raw_orders", {"order_id": TEXT, **ORDER_VALUE_TYPES}, event_time="ordered_at"
    ),
    "line_items": Feed("raw_line_items", {"line_item_id": TEXT, **LINE_VALUE_TYPES}),
    "shipments": Feed(
        "raw_shipments",
        {"shipment_id": TEXT, "order_id": TEXT, "shipped_at": TIME},
        event_time="shipped_at",
    ),
    "shipment_line_items": Feed(
        "raw_shipment_line_items",
        {
            "shipment_line_item_id": TEXT,
            "shipment_id": TEXT,
            "line_item_id": TEXT,
            "quantity_shipped": INTEGER,
        },
    ),
    "refunds_shopify": Feed(
        "raw_refunds_shopify",
        {
            "refund_id": TEXT,
            "order_id": TEXT,
            "line_item_id": TEXT,
            "qty_refunded": INTEGER,
            "amount_in_cents": INTEGER,
            "refunded_at": TIME,
        },
        event_time="refunded_at",
    ),
    "refunds_stripe": Feed(
        "raw_refunds_stripe",
        {
            "refund_id": TEXT,
            "order_id": TEXT,
            "tender_type": TEXT,
            "amount_in_cents": INTEGER,
            "processed_at": TIME,
        },
        event_time="processed_at",
    ),
    "refunds_internal_pos": Feed(
        "raw_refunds_internal_pos",
        {
            "refund_id": TEXT,
            "order_id": TEXT,
            "amount_in_cents": INTEGER,
            "refunded_at": TIME,
        },
        event_time="refunded_at",
    ),
    "merchant_versions": Feed(
        "merchant_versions",
        {
            "version_id": INTEGER,
            "merchant_id": TEXT,
            **MERCHANT_VALUE_TYPES,
            "changed_at": TIME,
        },
    ),
    "order_changes": Feed(
        "order_changes",
        {
            "change_id": INTEGER,
            "entity": TEXT,
            "row_id": TEXT,
            "op": TEXT,
            "order_row": build_schema(ORDER_VALUE_TYPES),
            "line_row": build_schema(LINE_VALUE_TYPES),
            "changed_at": TIME,
        },
    ),
    "csv_drops": Feed(
        "csv_drops",
        {"file_path": TEXT, "drop_id": INTEGER, "feed": TEXT, "csv_text": TEXT},
    ),
}

CATALOGUE_FEEDS = ("merchants", "products")
ORDER_FEEDS = ("orders", "line_items", "shipments", "shipment_line_items")
REFUND_FEEDS = ("refunds_shopify", "refunds_stripe", "refunds_internal_pos")
RAW_FEEDS = CATALOGUE_FEEDS + ORDER_FEEDS + REFUND_FEEDS
