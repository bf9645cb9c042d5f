"""Clusters of merchants and customers connected by test orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order, is_test_order
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize

LINK_COLUMNS = ["merchant_id", "customer_id"]
ACCOUNT_KEY = ["account_type", "account_id"]


def clusters_of_test_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account with a test order, its cluster, and its count of non-test orders within that cluster.

    Each test order is an edge between its merchant and its customer. A cluster is a connected component of
    that graph, identified by its smallest merchant id.
    """
    orders = RawTables.of(spark, source).as_loaded("orders").dropna(subset=LINK_COLUMNS)
    accounts = materialize(
        _cluster_accounts(
            materialize(orders.filter(is_test_order()).select(LINK_COLUMNS).distinct())
        )
    )

    non_test_orders = (
        orders.filter(is_real_order()).select("order_id", *LINK_COLUMNS).distinct()
    )
    merchant_orders = lookup(
        non_test_orders,
        _get_cluster_members(accounts, "merchant"),
        "merchant_id",
        "inner",
    )
    intra_cluster_orders = lookup(
        merchant_orders,
        _get_cluster_members(accounts, "customer"),
        ["customer_id", "cluster_id"],
        "left_semi",
    )
    suspect_counts = (
        _unpivot_accounts(intra_cluster_orders)
        .groupBy(ACCOUNT_KEY)
        .agg(F.count("*").alias("suspect_orders"))
    )
    cluster_sizes = accounts.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        lookup(accounts, cluster_sizes, "cluster_id")
        .join(suspect_counts, ACCOUNT_KEY, "left")
        .fillna(0, ["suspect_orders"])
    )


def _cluster_accounts(edges: DataFrame) -> DataFrame:
    """Assign cluster ids, first mapping each customer to its smallest merchant id to get a much smaller graph."""
    customer_nodes = edges.groupBy("customer_id").agg(
        F.min("merchant_id").alias("node")
    )
    merchant_edges = lookup(edges, customer_nodes, "customer_id")
    components = connected_components(merchant_edges.select("merchant_id", "node"))
    clustered = lookup(merchant_edges, components, "node").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    return _unpivot_accounts(clustered).distinct()


def _unpivot_accounts(pairs: DataFrame) -> DataFrame:
    renamed = pairs.select(
        "cluster_id",
        *(F.col(column).alias(column.removesuffix("_id")) for column in LINK_COLUMNS),
    )
    return renamed.unpivot("cluster_id", None, *ACCOUNT_KEY)


def _get_cluster_members(accounts: DataFrame, account_type: str) -> DataFrame:
    members = accounts.filter(F.col("account_type") == account_type)
    return members.select(F.col("account_id").alias(f"{account_type}_id"), "cluster_id")
