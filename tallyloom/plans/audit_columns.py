"""Audit columns that record when a fact row was created and last updated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.times import moment, utc_now

AUDIT_COLUMNS = ("created_at_dwh", "updated_at_dwh")


def add_audit_columns(df: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Set the created and updated timestamps to ``run_at``, which defaults to the current UTC time."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, moment(run_at or utc_now())))


def update_audit_columns(
    df: DataFrame, existing_df: DataFrame, key: str, run_at: datetime | None = None
) -> DataFrame:
    """Apply ``add_audit_columns``, preserving ``created_at_dwh`` for keys already in ``existing_df``."""
    creation_times = existing_df.select(key, F.col("created_at_dwh").alias("_created"))
    return (
        add_audit_columns(df, run_at)
        .join(creation_times, key, "left")
        .withColumn("created_at_dwh", F.coalesce("_created", "created_at_dwh"))
        .drop("_created")
    )
