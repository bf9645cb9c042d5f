"""Segment merchants by order frequency, average order size and average order value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.order_values import get_non_test_orders_with_totals
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import Snapshot, TableStore


def merchant_segments(
    spark: SparkSession, source: Source, target: str | None = None, segments: int = 6
) -> DataFrame:
    """Return the totals and k-means ``segment`` of each merchant with non-test orders.

    The scaling parameters and centroids are saved to ``target`` for use by ``assign_segments``.
    """
    orders = get_non_test_orders_with_totals(RawTables.of(spark, source)).filter(
        F.col("merchant_id").isNotNull()
    )
    totals = orders.groupBy("merchant_id").agg(
        F.count("*").alias("orders"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    store = TableStore(spark, target)
    with store.transaction() as txn:
        merchants = txn.replace("merchant_totals", totals)
        scaling = _fit_scaling(merchants)
        centroids = [[0.0] * len(scaling)]
        if any(factor for _, factor in scaling):
            train_df = merchants.select(
                array_to_vector(F.array(*_scale_features(scaling))).alias("features")
            )
            model = KMeans(k=segments, seed=0, tol=0.01).fit(train_df)
            centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        txn.progress.update(scaling=scaling, centres=centroids)
    return assign_segments(store, merchants)


def assign_segments(snapshot: Snapshot, merchants: DataFrame) -> DataFrame:
    """Add the nearest saved centroid's index as ``segment``. Segments are numbered by ascending order frequency."""
    features = _scale_features(snapshot.progress["scaling"])
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in snapshot.progress["centres"]
        )
    )
    return merchants.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _build_features() -> list[Column]:
    order_count = F.col("orders")
    order_averages = [
        F.col("line_count") / order_count,
        F.greatest("revenue_cents", F.lit(0)) / order_count,
    ]
    return [F.log1p(value) for value in (order_count, *order_averages)]


def _fit_scaling(merchants: DataFrame) -> list[list[float]]:
    """Return each feature's mean and unit-variance scale factor. Constant features get a factor of 0."""
    stats = (
        F.array(
            F.coalesce(F.avg(feature), F.lit(0.0)),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in _build_features()
    )
    return [
        [mean, 1 / stddev if stddev else 0.0]
        for mean, stddev in merchants.agg(*stats).first()
    ]


def _scale_features(scaling: list[list[float]]) -> list[Column]:
    return [
        (feature - mean) * factor
        for feature, (mean, factor) in zip(_build_features(), scaling)
    ]
