"""Model the delay from order to first shipment to predict when booked revenue will ship."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import truncate_to_date, hours_between, moment
from tallyloom.learning.order_model import OrderModel, log_size
from tallyloom.operators.joins import large
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import get_non_test_orders_with_totals
from tallyloom.plans.shipments import aggregate_shipments_by_order
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore

SMOOTHING = {"merchant_id": 1, "customer_type": 20, "tier": 20}
SIZE_COLUMNS = ("line_count", "total_quantity", "revenue_cents")
MAX_HOURS = 10 * 365 * 24.0


def _build_features() -> list[Column]:
    weekday_flags = [
        F.weekday(truncate_to_date("ordered_at")) == day for day in range(1, 7)
    ]
    return [
        *(F.col(f"{key}_mean") for key in SMOOTHING),
        *map(log_size, SIZE_COLUMNS),
        *weekday_flags,
    ]


# The label is the log-transformed delay, so effects are multiplicative and outliers do not dominate.
DELAY_MODEL = OrderModel(
    smoothing=SMOOTHING,
    features=_build_features,
    estimator=lambda: LinearRegression(regParam=1e-4, solver="normal"),
    model_class=LinearRegressionModel,
    score=lambda: F.col("prediction"),
    default_score=0.0,
)


def ship_delay_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    score_from: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Train on non-test orders placed before ``score_from`` and predict the shipping delay of all later ones.

    Features are limited to what is known at order time: the merchant, order size and weekday. Writes the model,
    predictions and error metrics (``ship_delay_error``) to ``target``.
    """
    raw = RawTables.of(spark, source).require(
        ["orders", "line_items", "shipments", "merchants"]
    )
    delay = hours_between("ordered_at", "first_shipped_at")
    orders = materialize(
        get_non_test_orders_with_totals(raw)
        .join(large(aggregate_shipments_by_order(raw)), "order_id", "left")
        .transform(with_merchant, raw, "customer_type", "tier")
        .select(
            "order_id",
            "ordered_at",
            *SMOOTHING,
            *SIZE_COLUMNS,
            F.when(delay >= 0, delay).alias("actual_hours"),
        )
    )
    in_scoring_period = F.col("ordered_at") >= moment(score_from)
    train_df = orders.filter(~in_scoring_period & F.col("actual_hours").isNotNull())

    store = TableStore(spark, target)
    DELAY_MODEL.train(store, train_df.withColumn("label", F.log1p("actual_hours")))
    predicted_hours = F.least(
        F.greatest(F.expm1("score"), F.lit(0.0)), F.lit(MAX_HOURS)
    )
    scored = DELAY_MODEL.predict(store, orders.filter(in_scoring_period))
    with store.transaction() as txn:
        predictions = txn.replace(
            "ship_delay_predictions",
            scored.select(
                "order_id", "actual_hours", predicted_hours.alias("predicted_hours")
            ),
        )
        error = F.col("predicted_hours") - F.col("actual_hours")
        metrics = predictions.agg(
            F.count(error).alias("shipped_orders"),
            F.avg(F.abs(error)).alias("mean_absolute_error_hours"),
            F.avg(error).alias("bias_hours"),
        )
        txn.replace("ship_delay_error", metrics)
    return predictions
