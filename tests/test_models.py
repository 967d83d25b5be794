"""Test models against NumPy reference results, holdout outcomes, and degenerate input."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starkiln.plans import models
from starkiln.queries import estimates, inputs
from starkiln.schemas import CUSTOMERS, SALES
from tests.builders import (
    create_dataframe,
    make_sales_row,
    star_of,
    write_edge_case_tables,
)
from tests.comparison import sort_rows

CUTOFF = date(2024, 1, 1)
MEASURES = ["total_sales", "total_orders", "months_since_last_order"]
REPORT_SCHEMA = """
    customer_key bigint, months_since_last_order int, total_orders bigint, total_sales decimal(20,2)
"""


def assert_valid_clusters(clusters_df) -> None:
    clusters_pdf = clusters_df.toPandas().sort_values(
        ["total_sales", "customer_key"], na_position="first"
    )
    log_features = np.log1p(
        clusters_pdf[MEASURES].astype(float).fillna(0).clip(lower=0).to_numpy()
    )
    has_variance = np.ptp(log_features, axis=0) > 0
    points = np.where(
        has_variance,
        (log_features - log_features.mean(axis=0))
        / np.where(has_variance, log_features.std(axis=0), 1),
        0,
    )
    labels = clusters_pdf.cluster_id.to_numpy() - 1

    k = min(4, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(k))
    assert len(np.unique(np.c_[points, labels], axis=0)) == len(
        np.unique(points, axis=0)
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    assert (np.diff(centroids[:, 0]) >= -1e-9).all()

    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.99
    quartiles = [group for group in np.array_split(points, 4) if len(group)]
    assert (
        assigned_sq_distances.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in quartiles) + 1e-9
    )


def test_clusters_converge_and_are_independent_of_partitioning(
    spark, spread_spark, data_dir
):
    clusters_df = estimates.customer_clusters(spark, data_dir)
    assert_valid_clusters(clusters_df)
    assert sort_rows(clusters_df) == sort_rows(
        estimates.customer_clusters(spread_spark, data_dir)
    )


@pytest.mark.parametrize(
    "measures",
    [
        [(3, 1, 10)] * 9,
        [(3, 1, 10)] * 9 + [(3, 1, None), (3, 1, -5), (-2, 0, 10)],
        [(1, 1, 10)] * 40 + [(2, 1, 10), (30, 1, 10), (1, 9, 10), (1, 1, "10.01")],
        [(1, 1, 10), (9, 1, 10), (1, 9, 10), (9, 9, 10)] * 4,
    ],
    ids=["one point", "three points", "one crowd", "equal starting groups"],
)
def test_clustering_handles_few_distinct_points(spark, measures):
    rows = [(key, *values) for key, values in enumerate(measures)]
    clusters_df = models.customer_clusters(
        create_dataframe(spark, REPORT_SCHEMA, [*rows, (None, 1, 1, 1)])
    )
    assert clusters_df.count() == len(rows)
    assert_valid_clusters(clusters_df)


def test_empty_input_returns_no_clusters_or_scores(spark):
    assert (
        models.customer_clusters(create_dataframe(spark, REPORT_SCHEMA, [])).collect()
        == []
    )
    assert models.repeat_purchase_scores(star_of(spark, {}), CUTOFF).collect() == []


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_scores_meet_auc_and_brier_baselines_on_holdout_year(spark, data_dir):
    scores_pdf = estimates.repeat_purchase_scores(spark, data_dir).toPandas()
    labels = scores_pdf.bought_again
    recency_auc = area_under_curve(pd.to_datetime(scores_pdf.last_order_date), labels)
    assert (
        recency_auc > 0.7
        and area_under_curve(scores_pdf.score, labels) >= recency_auc - 0.01
    )
    assert ((scores_pdf.score - labels) ** 2).mean() < labels.mean() * (
        1 - labels.mean()
    )


def test_sales_after_cutoff_do_not_leak_into_scores(spark, spread_spark, data_dir):
    full_star = inputs.build_star_schema(spark, data_dir)
    pre_cutoff_star = inputs.build_star_schema(spread_spark, data_dir).where(
        col("order_date") < CUTOFF
    )
    full_df, pre_cutoff_df = (
        models.repeat_purchase_scores(star, CUTOFF)
        for star in (full_star, pre_cutoff_star)
    )
    assert sort_rows(full_df.drop("bought_again")) == sort_rows(
        pre_cutoff_df.drop("bought_again")
    )


def test_scores_include_order_history_per_customer(spark):
    sales_rows = [
        make_sales_row(20220101, 5, 1, order="A"),
        make_sales_row(20231231, 5, 1, order="A"),
        make_sales_row(20240101, 5, 1, order="B"),
        make_sales_row(20230101, 5, 2, order=None),
        make_sales_row(20250101, 5, 2, order="C"),
        make_sales_row(20240601, 5, 3, order="D"),
    ]
    star = star_of(spark, {CUSTOMERS: [(1,), (2,), (3,)], SALES: sales_rows})
    assert sort_rows(models.repeat_purchase_scores(star, CUTOFF)) == [
        (1, 1, date(2023, 12, 31), True, 2 / 3),
        (2, 0, date(2023, 1, 1), False, 2 / 3),
    ]


def test_models_handle_edge_case_data(spark, tmp_path):
    edge_case_dir = write_edge_case_tables(tmp_path, seed=5)
    assert_valid_clusters(estimates.customer_clusters(spark, edge_case_dir))
    scores = [
        row.score
        for row in estimates.repeat_purchase_scores(spark, edge_case_dir).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("years", [2, 5])
def test_forecast_matches_least_squares_fit(spark, years):
    rng = random.Random(years)
    months = pd.period_range(end="2024-06", periods=12 * years, freq="M")
    amounts = [rng.choice([0, rng.randrange(1, 500)]) for _ in months]
    order_dates = map(int, months.strftime("%Y%m15"))
    sales_rows = [
        make_sales_row(order_date, amount)
        for order_date, amount in zip(order_dates, amounts)
        if amount
    ]
    out_of_window_rows = [make_sales_row(20190630, 999), make_sales_row(20240701, 999)]
    star = star_of(spark, {SALES: sales_rows + out_of_window_rows})
    forecast = sort_rows(models.category_sales_forecast(star, date(2024, 7, 20), years))

    month_indices = np.arange(len(months) + 12)
    design_matrix = np.c_[np.eye(12)[month_indices % 12], month_indices]
    coefficients, *_ = np.linalg.lstsq(design_matrix[:-12], amounts)
    assert [row[1] for row in forecast[:2]] == [date(2024, 7, 1), date(2024, 8, 1)]
    assert [row[2] for row in forecast] == pytest.approx(
        design_matrix[-12:] @ coefficients
    )
    assert [row[3] for row in forecast] == amounts[-12:]
