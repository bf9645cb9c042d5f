"""Exact level-wise mining of frequent itemsets up to a given size (after Agrawal and Srikant, VLDB 1994).

MLlib's FP-growth has no maximum itemset size, so a few similar large baskets yield exponentially many itemsets.
This implementation only extends frequent itemsets, and probes large baskets for candidates instead of
enumerating their combinations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import filter_by_keys, lookup, union_all
from tallyloom.sources.scratch import materialize

LARGE_BASKET_ITEMS = 16
SET = ["stem", "item"]


def find_frequent_itemsets(
    df: DataFrame, min_baskets: Callable[[int], int], max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that meet the minimum support.

    ``df`` has one row per ``basket`` and ``item``; ``min_baskets`` maps the total basket count to the minimum
    support count. The result has the sorted ``items``, the number of ``baskets`` containing them, and ``support``.
    """
    df = materialize(df)
    size_flags = materialize(
        df.groupBy("basket").agg((F.count("*") > LARGE_BASKET_ITEMS).alias("bulk"))
    )
    basket_count = size_flags.count()
    min_count = min_baskets(basket_count)
    freq_items = df.groupBy("item").count().filter(F.col("count") >= min_count)
    df = materialize(
        lookup(
            filter_by_keys(df, freq_items, "item"), size_flags.filter("bulk"), "basket"
        ).fillna(False)
    )

    # An occurrence pairs a basket with an itemset it contains: a sorted prefix ("stem") and a greater last item.
    occurrences = _get_candidate_pair_occurrences(df, min_count)
    levels = []
    for size in range(2, max_size + 1):
        if size < max_size:
            occurrences = materialize(occurrences)
        support_counts = occurrences.groupBy(SET).agg(F.count("*").alias("baskets"))
        levels.append(materialize(support_counts.filter(F.col("baskets") >= min_count)))
        occurrences = _extend_itemsets(
            occurrences, frequent=levels[-1], frequent_pairs=levels[0]
        )
    return union_all(levels).select(
        F.array_append("stem", F.col("item")).alias("items"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _get_candidate_pair_occurrences(df: DataFrame, min_count: int) -> DataFrame:
    """Return all occurrences of every potentially frequent pair.

    An item in fewer than ``min_count`` large baskets can only form a frequent pair that also occurs in small
    baskets. Such items are excluded when enumerating the pairs of large baskets, which are then probed only for
    the pairs that could still reach ``min_count``.

    The collected arrays contain only frequent items. With a minimum support of 1/k, the number of frequent items
    is at most k times the average basket size, regardless of data volume.
    """
    large_baskets = df.filter("bulk").drop("bulk")
    large_basket_counts = large_baskets.groupBy("item").agg(
        F.count("*").alias("in_bulk")
    )
    items_to_pair = (
        df.filter(~F.col("bulk"))
        .drop("bulk")
        .union(
            filter_by_keys(
                large_baskets,
                large_basket_counts.filter(F.col("in_bulk") >= min_count),
                "item",
            )
        )
    )
    enumerated_pairs = (
        items_to_pair.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("basket", "items", F.posexplode("items").alias("place", "first"))
        .select(
            "basket",
            "first",
            F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias(
                "item"
            ),
        )
    )
    max_extra_count = F.least("in_bulk", "first_in_bulk")
    candidates = (
        enumerated_pairs.groupBy("first", "item")
        .count()
        .transform(lookup, large_basket_counts, "item", "inner")
        .transform(
            lookup, large_basket_counts.toDF("first", "first_in_bulk"), "first", "inner"
        )
        .filter(
            (max_extra_count < min_count)
            & (F.col("count") + max_extra_count >= min_count)
        )
    )
    probes = large_baskets.withColumnRenamed("item", "first").join(
        candidates.select("first", "item"), "first"
    )
    pairs = enumerated_pairs.unionByName(
        probes.join(large_baskets, ["basket", "item"], "left_semi")
    )
    return pairs.select("basket", F.array("first").alias("stem"), "item")


def _extend_itemsets(
    occurrences: DataFrame, frequent: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Extend each frequent itemset occurrence by the items that are frequent with both its prefix and last item."""
    extensions = frequent_pairs.groupBy(F.col("stem")[0].alias("last")).agg(
        F.collect_list("item").alias("partners")
    )
    return (
        lookup(occurrences, frequent.select(SET), SET, "left_semi")
        .groupBy("basket", "stem")
        .agg(F.collect_list("item").alias("siblings"))
        .filter(F.size("siblings") > 1)
        .withColumn("last", F.explode("siblings"))
        .transform(lookup, extensions, "last", "inner")
        .select(
            "basket",
            F.array_append("stem", F.col("last")).alias("stem"),
            F.explode(F.array_intersect("partners", "siblings")).alias("item"),
        )
    )
