"""Model definitions and documentation for the base, staging, lookup, dw and reporting layers."""

from dataclasses import dataclass

from tallyloom.sources.schemas import CATALOGUE_FEEDS, ORDER_FEEDS

SOURCE_FEEDS = ORDER_FEEDS + CATALOGUE_FEEDS
MATERIALIZATIONS = {
    "base": "view",
    "staging": "view",
    "lookup": "table",
    "dw": "incremental",
    "reporting": "view",
}


@dataclass(frozen=True)
class Model:
    """A warehouse table or view. Base and staging models specify their source ``feed``."""

    name: str
    domain: str
    layer: str
    description: str
    feed: str | None = None

    @property
    def namespace(self) -> str:
        """The catalog database that holds the model."""
        return f"{self.domain}_{self.layer}"

    @property
    def materialized(self) -> str:
        """The materialization type: ``view``, ``table`` (overwritten on every run) or ``incremental``."""
        return MATERIALIZATIONS[self.layer]


def _build_source_models(feed: str) -> list[Model]:
    domain = "merchants" if feed in CATALOGUE_FEEDS else "orders"
    return [
        Model(
            f"base_{feed}",
            domain,
            "base",
            f"The {feed} feed exactly as it was loaded.",
            feed,
        ),
        Model(
            f"stg_{feed}",
            domain,
            "staging",
            f"The {feed} feed in fixed columns and types, repeats kept.",
            feed,
        ),
    ]


MODELS = {
    model.name: model
    for model in (
        *(model for feed in SOURCE_FEEDS for model in _build_source_models(feed)),
        Model(
            "lkp_merchants",
            "merchants",
            "lookup",
            "The current state of each merchant.",
        ),
        Model("lkp_products", "merchants", "lookup", "Each product of the catalogue."),
        Model(
            "order_fact",
            "orders",
            "dw",
            "Each order with the totals of its first shipment (legacy revenue).",
        ),
        Model(
            "order_line_fact", "orders", "dw", "Each order line as it was first seen."
        ),
        Model(
            "daily_revenue",
            "orders",
            "reporting",
            "Legacy revenue and orders per day, without test orders.",
        ),
    )
}

# Each column name has the same meaning across all models.
COLUMN_DESCRIPTIONS = {
    "order_id": "Identifies an order; edits never change it.",
    "line_item_id": "Identifies an order line.",
    "shipment_id": "Identifies a parcel.",
    "shipment_line_item_id": "Identifies the units of one order line in one parcel.",
    "merchant_id": "The selling merchant; see lkp_merchants.",
    "customer_id": "The buyer; null for guests.",
    "product_id": "The product; see lkp_products.",
    "merchant_name": "The current name of the merchant.",
    "customer_type": "The kind of business of the merchant, not of the buyer: B2B, B2C or MKT.",
    "tier": "The current plan of the merchant: STD, ENT or PLT.",
    "merchant_created_at": "When the merchant signed up, in UTC.",
    "product_name": "The name in the catalogue.",
    "list_price": "The catalogue price in dollars.",
    "list_price_in_cents": "The catalogue price in cents.",
    "order_status": "Usually pending, cancelled, shipped, partially_shipped or partially_cancelled.",
    "is_test": "Reads true, in any case, for test orders. Null means a real order.",
    "ordered_at": "The time of ordering, in UTC.",
    "paid_at": "The time at which payment was authorized; pending and cancelled orders should have none.",
    "quantity": "The number of units ordered.",
    "unit_price": "What one unit sold for, in dollars.",
    "unit_price_in_cents": "What one unit sold for, in cents.",
    "line_status": "Should be pending, fulfilled, cancelled or refunded.",
    "line_revenue": "Quantity times unit price, in dollars.",
    "shipped_at": "When the parcel left; for an order its first parcel, and null while it has none.",
    "quantity_shipped": "The number of units in the parcel.",
    "shipment_count": "The number of parcels of the order.",
    "line_count": "The number of order lines in the first parcel.",
    "total_quantity": "The units in the first parcel, repeated source rows included.",
    "revenue": "Dollar value of the first parcel, repeated source rows included; before refunds, tax and postage.",
    "revenue_cents": "The revenue in exact cents.",
    "order_date": "The UTC date of ordering.",
    "daily_revenue": "The revenue of the real orders of the day, in dollars.",
    "orders": "The number of real orders of the day.",
    "loaded_at": "When the row first reached the loader, in UTC.",
    "created_at_dwh": "The time of the run that inserted the row.",
    "updated_at_dwh": "The time of the run that last wrote the row.",
}
