"""Predict the refund probability of shipped orders so that finance can reserve for refunds."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_refund_eligible
from tallyloom.functions.times import moment
from tallyloom.learning.order_model import OrderModel, log_size
from tallyloom.operators.joins import get_distinct_keys, large
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import with_line_totals
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import REFUND_FEEDS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore

SMOOTHING = {"merchant_id": 20, "product_id": 40, "customer_type": 100}
SCORE_DIGITS = 3


def _build_features() -> list[Column]:
    log_refund_rates = [F.log(f"{key}_mean") for key in SMOOTHING]
    return [*log_refund_rates, *map(log_size, ("revenue_cents", "line_count"))]


REFUND_MODEL = OrderModel(
    smoothing=SMOOTHING,
    features=_build_features,
    estimator=lambda: LogisticRegression(regParam=1e-4, tol=1e-4),
    model_class=LogisticRegressionModel,
    score=lambda: vector_to_array(F.col("probability"))[1],
    default_score=0.5,
)


def refund_propensity_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    score_from: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Train on shipped non-test orders placed before ``score_from`` and score the refund risk of later ones.

    Features cover the merchant, customer type, products and order size. To avoid target leakage, none is affected
    by a refund. Writes the model, scores and evaluation metrics (``refund_score_quality``) to ``target``.
    """
    raw = RawTables.of(spark, source).require(
        ["orders", "line_items", "merchants", *REFUND_FEEDS]
    )
    refunded = get_distinct_keys(
        "order_id", *map(raw.as_loaded, REFUND_FEEDS)
    ).withColumn("label", F.lit(1.0))
    orders = materialize(
        with_line_totals(raw.unique("orders", is_refund_eligible()), raw)
        .join(large(refunded), "order_id", "left")
        .fillna(0.0, ["label"])
        .transform(with_merchant, raw, "customer_type")
        .select(
            "order_id",
            "merchant_id",
            "customer_type",
            "ordered_at",
            "line_count",
            "revenue_cents",
            "label",
        )
    )
    order_products = materialize(
        raw.as_loaded("line_items").select("order_id", "product_id").dropna().distinct()
    )
    in_scoring_period = F.col("ordered_at") >= moment(score_from)

    store = TableStore(spark, target)
    REFUND_MODEL.train(store, orders.filter(~in_scoring_period), order_products)
    scored = REFUND_MODEL.predict(
        store, orders.filter(in_scoring_period), order_products
    )
    with store.transaction() as txn:
        scores = txn.replace(
            "refund_scores",
            scored.select(
                "order_id",
                (F.col("label") > 0).alias("refunded"),
                F.col("score").alias("probability"),
            ),
        )
        txn.replace("refund_score_quality", evaluate_scores(scores))
    return scores


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute actual and expected refund counts, and ROC AUC with scores grouped into at most 1,001 buckets."""
    buckets = scores.groupBy(F.round("probability", SCORE_DIGITS).alias("band")).agg(
        F.count_if("refunded").cast("double").alias("refunded"),
        F.count_if(~F.col("refunded")).cast("double").alias("kept"),
        F.sum("probability").alias("expected"),
    )
    concordance = F.aggregate(
        F.sort_array(F.collect_list(F.struct("band", "refunded", "kept"))),
        F.struct(F.lit(0.0).alias("kept"), F.lit(0.0).alias("won")),
        lambda acc, bucket: F.struct(
            (acc["kept"] + bucket["kept"]).alias("kept"),
            (
                acc["won"] + bucket["refunded"] * (acc["kept"] + bucket["kept"] / 2)
            ).alias("won"),
        ),
    )
    return buckets.agg(
        F.sum(F.col("refunded") + F.col("kept")).cast("long").alias("orders"),
        F.sum("refunded").cast("long").alias("refunds"),
        F.sum("expected").alias("expected_refunds"),
        F.try_divide(concordance["won"], F.sum("refunded") * F.sum("kept")).alias(
            "area_under_roc"
        ),
    )
