"""Test the models for holdout accuracy, target leakage and agreement with a direct least-squares solution."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tallyloom.learning.forecast import merchant_revenue_forecast
from tallyloom.learning.refund_propensity import refund_propensity_model
from tallyloom.learning.segments import assign_segments, merchant_segments
from tallyloom.learning.ship_delay import ship_delay_model
from tallyloom.plans.plain_sql import SHARED_CTES
from tallyloom.reporting.plain_sql import MERCHANT_ROLLING_REVENUE
from tallyloom.sources.schemas import REFUND_FEEDS
from tallyloom.sources.store import TableStore
from tests.helpers import (
    assert_matches_sql,
    parse_ts,
    rows_of,
    run_sql,
    table,
    write_feeds,
)
from tests.messy import generate_messy_feeds

SCORE_FROM = parse_ts("2025-11-01")
SHIPPING_DELAYS_SQL = f"""{SHARED_CTES}
SELECT order_id, ordered_at,
    CASE WHEN shipped_at >= ordered_at THEN (epoch_us(shipped_at) - epoch_us(ordered_at)) / 3600e6 END AS actual_hours
FROM real_valued LEFT JOIN shipped USING (order_id)
"""
REFUNDED_ORDERS_SQL = " UNION ".join(
    f"SELECT order_id FROM raw_{feed}" for feed in REFUND_FEEDS
)


def test_refund_scores_meet_holdout_auc_threshold_and_are_calibrated(
    spark, sample, target
):
    scores_df = refund_propensity_model(spark, sample, target)
    assert_matches_sql(
        scores_df.drop("probability"),
        sample,
        f"""{SHARED_CTES} SELECT order_id, coalesce(order_id IN ({REFUNDED_ORDERS_SQL}), false) AS refunded FROM real_valued
        WHERE order_status IN ('shipped', 'partially_shipped') AND ordered_at >= '{SCORE_FROM}'""",
    )
    pdf = scores_df.toPandas()
    positives = pdf.probability[pdf.refunded].to_numpy()
    negatives = pdf.probability[~pdf.refunded].to_numpy()
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert pdf.probability.between(0, 1).all()
    assert auc >= 0.65

    metrics = TableStore(spark, target).read("refund_score_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert metrics.expected_refunds == pytest.approx(len(positives), rel=0.35)


def test_ship_delay_model_beats_training_median_baseline(spark, sample, target):
    predictions_df = ship_delay_model(spark, sample, target)
    holdout_sql = f"SELECT order_id, actual_hours FROM ({SHIPPING_DELAYS_SQL}) WHERE ordered_at >= '{SCORE_FROM}'"
    assert_matches_sql(predictions_df.drop("predicted_hours"), sample, holdout_sql)
    median = run_sql(
        sample,
        f"SELECT median(actual_hours) FROM ({SHIPPING_DELAYS_SQL}) WHERE ordered_at < '{SCORE_FROM}'",
    )[0][0]
    pdf = predictions_df.toPandas()
    mae = (pdf.predicted_hours - pdf.actual_hours).abs().mean()
    assert np.isfinite(pdf.predicted_hours).all() and (pdf.predicted_hours >= 0).all()
    assert mae <= 0.8 * (median.as_py() - pdf.actual_hours).abs().mean()
    assert TableStore(spark, target).read(
        "ship_delay_error"
    ).first().mean_absolute_error_hours == pytest.approx(mae)


@pytest.mark.parametrize(
    ("model", "outcomes", "score"),
    [
        (refund_propensity_model, REFUND_FEEDS, "probability"),
        (ship_delay_model, ["shipments"], "predicted_hours"),
    ],
)
def test_scores_ignore_line_statuses_and_outcomes_of_scored_orders(
    spark, messy, tmp_path, model, outcomes, score
):
    feeds = generate_messy_feeds(seed=1)
    holdout_ids = {
        order["order_id"]
        for order in feeds["orders"]
        if (order["ordered_at"] or SCORE_FROM) >= SCORE_FROM
    }
    for feed in outcomes:
        feeds[feed] = [row for row in feeds[feed] if row["order_id"] not in holdout_ids]
    feeds["line_items"] = [
        {**line, "line_status": "refunded"} for line in feeds["line_items"]
    ]
    original_scores, masked_scores = (
        dict(rows_of(model(spark, folder), f"order_id {score}"))
        for folder in (messy, write_feeds(tmp_path, **feeds))
    )
    assert masked_scores == pytest.approx(original_scores)
    assert len(set(original_scores.values())) > 1


def test_models_return_default_scores_without_training_data(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        orders=table("order_id order_status ordered_at", ("O1", "shipped", SCORE_FROM)),
    )
    assert rows_of(refund_propensity_model(spark, source)) == [("O1", False, 0.5)]
    assert rows_of(ship_delay_model(spark, source)) == [("O1", None, 0.0)]


def test_forecast_matches_least_squares_on_full_series(spark, source):
    rows = run_sql(source, MERCHANT_ROLLING_REVENUE).to_pylist()
    first_date = min(row["order_date"] for row in rows)
    last_date = max(row["order_date"] for row in rows)
    num_days = (last_date - first_date).days + 1
    series = defaultdict(lambda: np.zeros(num_days))
    for row in rows:
        series[row["merchant_id"]][(row["order_date"] - first_date).days] = row[
            "revenue_cents"
        ]
    day_offsets = np.arange(num_days + 7)
    design = np.column_stack([day_offsets / num_days, np.eye(7)[day_offsets % 7]])
    forecasts = (
        design[num_days:]
        @ np.linalg.lstsq(design[:num_days], np.array(list(series.values())).T)[0]
    )
    expected = {
        (merchant, last_date + timedelta(days=offset + 1)): cents
        for merchant, forecast in zip(series, forecasts.T)
        for offset, cents in enumerate(forecast)
    }
    result = {
        (merchant, day): cents
        for merchant, day, cents in merchant_revenue_forecast(spark, source).collect()
    }
    assert result == pytest.approx(expected, rel=1e-12, abs=1e-6)


@pytest.mark.parametrize(
    ("other_day", "forecasts"),
    [("2025-01-13", 0), ("2025-01-14", 7), ("0001-01-01", 7)],
)
def test_forecast_requires_at_least_two_weeks_of_history(
    spark, tmp_path, other_day, forecasts
):
    orders = table(
        "order_id merchant_id ordered_at",
        ("O1", "M", parse_ts("2025-01-01 23:59")),
        ("O2", "M", parse_ts(other_day)),
    )
    assert (
        merchant_revenue_forecast(spark, write_feeds(tmp_path, orders=orders)).count()
        == forecasts
    )


def test_segments_explain_most_of_the_variance(spark, source, target):
    segments_df = merchant_segments(spark, source, target)
    assert_matches_sql(
        segments_df.drop("segment"),
        source,
        f"""{SHARED_CTES} SELECT merchant_id, count(*) AS orders, sum(line_count)::BIGINT AS line_count,
            sum(cents)::BIGINT AS revenue_cents FROM real_valued WHERE merchant_id IS NOT NULL GROUP BY ALL""",
    )
    merchants_pdf = segments_df.toPandas()
    per_order = (
        merchants_pdf[["line_count", "revenue_cents"]]
        .clip(lower=0)
        .div(merchants_pdf.orders, axis=0)
    )
    features = np.log1p(per_order.assign(orders=merchants_pdf.orders))
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(merchants_pdf.segment).transform("mean")
    assert set(merchants_pdf.segment) <= set(range(6))
    assert (residuals**2).sum().sum() <= 0.45 * (scaled**2).sum().sum()
    assert rows_of(
        assign_segments(TableStore(spark, target), segments_df.drop("segment"))
    ) == rows_of(segments_df)


def test_merchants_with_identical_features_share_a_segment(spark, tmp_path):
    orders = table(
        "order_id merchant_id", ("O1", "A"), ("O2", "B"), ("O3", "C"), ("O4", "C")
    )
    result = merchant_segments(spark, write_feeds(tmp_path, orders=orders))
    assert rows_of(result, "merchant_id segment") == [("A", 0), ("B", 0), ("C", 1)]
