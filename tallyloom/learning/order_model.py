"""A linear model over orders with target-encoded merchant and product features.

Merchant cardinality is too high for one-hot encoding, so each ID is replaced by the mean label of its training
orders, smoothed towards the global mean when there are few. Training orders are encoded with out-of-fold means
to prevent target leakage.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import zero_if_null, total
from tallyloom.operators.joins import large, lookup
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import Snapshot, TableStore

NUM_FOLDS = 5


def log_size(column: str) -> Column:
    """Return ln(1 + x), treating negative values as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


@dataclass(frozen=True)
class OrderModel:
    """Specification of a model that predicts an order-level ``label``.

    Attributes:
        smoothing: Weight of the global mean in each ID column's target encoding, as a number of orders.
        features: Builds the feature columns. Each ID's target encoding is available as ``<id>_mean``.
        estimator: Factory for the MLlib estimator.
        model_class: Class used to load the fitted model.
        score: Extracts the score from the fitted model's output.
        default_score: Fallback score when there is no training data.
    """

    smoothing: Mapping[str, float]
    features: Callable[[], list[Column]]
    estimator: Callable[[], Estimator]
    model_class: type[MLReadable]
    score: Callable[[], Column]
    default_score: float

    def train(
        self, store: TableStore, orders: DataFrame, items: DataFrame | None = None
    ) -> None:
        """Fit and save the model. ``items`` maps ``order_id`` to an ID column with multiple values per order."""
        orders = orders.withColumn("fold", F.pmod(F.hash("order_id"), F.lit(NUM_FOLDS)))
        with store.transaction() as txn:
            label_mean, has_variance = orders.agg(
                F.avg("label"), F.min("label") < F.max("label")
            ).first()
            txn.progress.update(label_mean=label_mean, model=None)
            if not has_variance:
                return
            run_concurrently(
                txn.spark,
                lambda key: txn.replace(
                    f"{key}_labels", _aggregate_labels(orders, items, key)
                ),
                self.smoothing,
            )
            train_df = materialize(
                self._with_inputs(txn, orders, items).select("inputs", "label")
            )
            model = self.estimator().fit(
                train_df.withColumn("features", array_to_vector("inputs"))
            )
            txn.progress["model"] = txn.new_folder("model")
            model.save(f"{txn.root.uri}/{txn.progress['model']}")

    def predict(
        self, snapshot: Snapshot, orders: DataFrame, items: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``score`` to every order using the saved model. Unseen IDs are encoded as the global mean."""
        if snapshot.progress["model"] is None:
            label_mean = snapshot.progress["label_mean"]
            return orders.withColumn(
                "score", F.lit(self.default_score if label_mean is None else label_mean)
            )
        model = self.model_class.load(
            f"{snapshot.root.uri}/{snapshot.progress['model']}"
        )
        inputs = self._with_inputs(
            snapshot, orders.withColumn("fold", F.lit(None).cast("int")), items
        )
        scored = model.transform(
            inputs.withColumn("features", array_to_vector("inputs"))
        )
        return scored.select(*orders.columns, self.score().alias("score"))

    def _with_inputs(
        self, snapshot: Snapshot, orders: DataFrame, items: DataFrame | None
    ) -> DataFrame:
        """Add the ``inputs`` feature array. Target encodings of multi-valued IDs are averaged per order."""
        encoded = orders
        global_mean = snapshot.progress["label_mean"]
        for key, weight in self.smoothing.items():
            smoothed_mean = (_out_of_fold_sum("label_sum") + weight * global_mean) / (
                _out_of_fold_sum("label_count") + weight
            )
            label_stats = snapshot.read(f"{key}_labels")
            if key in orders.columns:
                encoded = lookup(encoded, label_stats, key).select(
                    *encoded.columns, smoothed_mean.alias(f"{key}_mean")
                )
            else:
                by_order = lookup(
                    _get_rows_with_key(orders, items, key), label_stats, key
                ).groupBy("order_id")
                encoded = encoded.join(
                    large(by_order.agg(F.avg(smoothed_mean).alias(f"{key}_mean"))),
                    "order_id",
                    "left",
                )
        encoded = encoded.fillna(global_mean, [f"{key}_mean" for key in self.smoothing])
        return encoded.withColumn(
            "inputs", F.array(*(feature.cast("double") for feature in self.features()))
        )


def _out_of_fold_sum(column: str) -> Column:
    """Return a saved sum excluding the row's own fold. At inference the fold is null, so nothing is excluded."""
    return zero_if_null(column) - zero_if_null(F.get(f"{column}_by_fold", "fold"))


def _get_rows_with_key(
    orders: DataFrame, items: DataFrame | None, key: str
) -> DataFrame:
    """Return ``orders`` if it has the ``key`` column, otherwise ``items`` joined to their orders."""
    return (
        orders
        if key in orders.columns
        else lookup(items, large(orders), "order_id", "inner")
    )


def _aggregate_labels(
    orders: DataFrame, items: DataFrame | None, key: str
) -> DataFrame:
    fold_conditions = [F.col("fold") == fold for fold in range(NUM_FOLDS)]
    return (
        _get_rows_with_key(orders, items, key)
        .groupBy(key)
        .agg(
            F.sum("label").alias("label_sum"),
            F.count("*").alias("label_count"),
            F.array(
                *(total("label", where=condition) for condition in fold_conditions)
            ).alias("label_sum_by_fold"),
            F.array(*map(F.count_if, fold_conditions)).alias("label_count_by_fold"),
        )
    )
