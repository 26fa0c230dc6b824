"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from stallbook.models import forecast, payment_risk
from stallbook.plans import estimation
from stallbook.plans.common_sql import (
    CURRENT_OPERATIONS,
    FAILED,
    CREATED_TIMESTAMP,
    NOT_SHIPPING,
)
from stallbook.plans.stocking_sql import DEMAND_PER_SKU_SQL
from stallbook.sources.inputs import InputTables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb,
    to_row_dicts,
)
from tests.support.example import collect_tuples
from tests.support.invented import write_synthetic_seller
from tests.support.scrambled import write_random_tables
from tests.support.tables import payment, write_tables


@pytest.fixture(scope="module", params=["scrambled", "sf0.1"])
def counted(request, data_root, tmp_path_factory):
    if request.param == "scrambled":
        return write_random_tables(tmp_path_factory.mktemp("scrambled"), seed=6)
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def exact(counted):
    return create_duckdb(counted)


def beside(connection, estimates_df, reference_sql, *join_keys):
    """Join each ground truth row to its estimate, asserting that every row has a match."""
    connection.register("estimates", estimates_df.toArrow())
    join_condition = " AND ".join(
        f"t.{key} IS NOT DISTINCT FROM e.{key}" for key in join_keys
    )
    joined_pdf = connection.sql(
        f"FROM ({reference_sql}) t JOIN estimates e ON {join_condition}"
    ).df()
    assert (
        len(joined_pdf)
        == len(connection.sql(reference_sql))
        == len(connection.table("estimates"))
        > 0
    )
    return joined_pdf


def test_distinct_order_estimates_are_within_five_percent(spark, counted, exact):
    reference_sql = """
        SELECT date_trunc('week', date_created)::DATE AS week_start, marketplace, count(*) AS lines,
               count(DISTINCT order_id) AS orders, count(DISTINCT sku) AS skus
        FROM sales_history GROUP BY CUBE (week_start, marketplace)
    """

    pdf = beside(
        exact,
        estimation.approx_distinct_orders(spark, counted),
        reference_sql,
        "week_start",
        "marketplace",
    )

    assert (pdf.line_count == pdf.lines).all()
    assert (
        abs(pdf.order_estimate - pdf.orders) <= np.maximum(0.05 * pdf.orders, 2)
    ).all()
    assert (abs(pdf.sku_estimate - pdf.skus) <= np.maximum(0.05 * pdf.skus, 2)).all()


def test_quantiles_are_observed_values_within_rank_tolerance(spark, counted, exact):
    reference_sql = """
        SELECT date_trunc('month', date_created)::DATE AS sale_month, marketplace, list(sale_amount) AS amounts
        FROM sales_history WHERE sale_amount > 0 GROUP BY ALL
    """

    pdf = beside(
        exact,
        estimation.approx_line_value_quantiles(spark, counted),
        reference_sql,
        "sale_month",
        "marketplace",
    )

    for row in pdf.itertuples():
        assert row.line_count == len(row.amounts)
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in row.amounts
            assert (row.amounts < value).sum() <= (
                quantile + 0.005
            ) * row.line_count + 1
            assert (row.amounts <= value).sum() >= (
                quantile - 0.005
            ) * row.line_count - 1


def test_approx_best_sellers_has_no_false_negatives(spark, counted, exact):
    exact.register("found", estimation.approx_best_sellers(spark, counted).toArrow())

    pdf = exact.sql("""
        FROM (SELECT date_trunc('month', date_created)::DATE AS sale_month, sku, count(*) AS lines,
                     sum(count(*)) OVER (PARTITION BY sale_month) AS of_month
              FROM sales_history WHERE sku IS NOT NULL GROUP BY 1, 2)
        LEFT JOIN found USING (sale_month, sku)
    """).df()

    matched_pdf = pdf[pdf.line_estimate.notna()]
    unmatched_pdf = pdf[pdf.line_estimate.isna()]
    assert len(matched_pdf) > 0
    assert (unmatched_pdf.lines < 0.01 * unmatched_pdf.of_month).all()
    assert (
        (matched_pdf.lines >= 0.005 * matched_pdf.of_month)
        & (matched_pdf.month_lines == matched_pdf.of_month)
    ).all()
    assert (
        abs(matched_pdf.line_estimate - matched_pdf.lines)
        <= 0.005 * matched_pdf.of_month
    ).all()


def test_export_overlap_estimates_are_within_tolerance(spark, counted, exact):
    reference_sql = """
        WITH days AS (SELECT file_date, list(DISTINCT operation_id) AS ids FROM activities GROUP BY ALL)
        SELECT a.file_date AS earlier_date, b.file_date AS later_date, list_unique(a.ids || b.ids)::BIGINT AS in_either,
               len(a.ids) + len(b.ids) - in_either AS in_both
        FROM days a JOIN days b ON a.file_date < b.file_date
    """

    pdf = beside(
        exact,
        estimation.approx_export_overlap(spark, counted),
        reference_sql,
        "earlier_date",
        "later_date",
    )

    assert (abs(pdf.union_estimate - pdf.in_either) <= 0.03 * pdf.in_either + 2).all()
    assert (abs(pdf.shared_estimate - pdf.in_both) <= 0.05 * pdf.in_either + 2).all()
    assert pdf.shared_estimate.between(0, pdf.union_estimate).all()


@pytest.fixture(scope="module", params=["invented", "sf0.01", "sf0.1"])
def scale(request, data_root, tmp_path_factory):
    is_synthetic = request.param == "invented"
    folder = (
        write_synthetic_seller(tmp_path_factory.mktemp("seller"))
        if is_synthetic
        else str(data_root / request.param)
    )
    return folder, create_duckdb(folder)


def test_forecast_outperforms_reorder_rule(spark, scale):
    folder, connection = scale
    cutoff = "(SELECT max(date_created) - 30 FROM everything)"
    reference_sql = f"""
        WITH everything AS (FROM sales_history)
        SELECT sku, coalesce(sum(quantity) FILTER (date_created > {cutoff}), 0) AS actual_units,
               units_sold AS rule_units
        FROM (WITH sales_history AS (FROM everything WHERE date_created <= {cutoff}) FROM ({DEMAND_PER_SKU_SQL}))
        JOIN everything USING (sku) GROUP BY sku, units_sold
    """

    result_df = estimation.demand_forecast(spark, folder)

    assert_matches_sql(result_df.drop("forecast_units"), connection, reference_sql)
    errors = forecast.held_out_errors(result_df).first()
    assert errors.model_error < errors.rule_error
    assert errors.forecast_units == pytest.approx(errors.actual_units, rel=0.35)
    assert result_df.where("NOT forecast_units BETWEEN 0 AND 1e9").isEmpty()


def test_forecast_outperforms_reorder_rule_on_sparse_sales(spark, data_root):
    sales_df = InputTables(spark, str(data_root / "sf0.1")).sales_history.where(
        "pmod(xxhash64(operation_id), 10) = 0"
    )

    errors = forecast.held_out_errors(forecast.held_out_forecast(sales_df)).first()

    assert errors.model_error < errors.rule_error
    assert errors.forecast_units == pytest.approx(errors.actual_units, rel=0.35)


def test_forecast_has_no_leakage_from_holdout_period(spark, data_dir):
    sales_df = InputTables(spark, data_dir).sales_history
    is_held_out = (
        datediff(lit(sales_df.agg(F.max("date_created")).first()[0]), "date_created")
        < 30
    )
    inflated_df = sales_df.withColumn(
        "quantity", when(is_held_out, 1000.0).otherwise(col("quantity"))
    )

    assert_same_rows(
        *[
            to_row_dicts(forecast.held_out_forecast(df).drop("actual_units"))
            for df in (sales_df, inflated_df)
        ]
    )


def test_forecast_replenishes_steady_skus_and_skips_inactive_skus(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(400)]
    sales = [{"sku": "steady", "date_created": day, "quantity": 10.0} for day in days]
    sales += [
        {"sku": sku, "date_created": days[0], "quantity": 30.0}
        for sku in ("dead", None)
    ]
    stock = [
        {"sku": sku, "home_units": 0} for sku in ("steady", "dead", "unsold", None)
    ] + [{"sku": "steady"}]

    replenishment_df = estimation.forecast_replenishment(
        spark, write_tables(tmp_path, sales_history=sales, stock_home=stock)
    )

    assert collect_tuples(
        replenishment_df, "sku", "total_units", "rule_order", "forecast_order"
    ) == [
        (None, 0, 0, 0),
        ("dead", 0, 60, 0),
        ("steady", None, 0, 0),
        ("steady", 0, pytest.approx(620), pytest.approx(600, rel=0.01)),
        ("unsold", 0, 0, 0),
    ]


def test_failure_model_outperforms_base_rate(spark, scale):
    folder, connection = scale
    attempts_sql = f"""
        SELECT operation_id, {FAILED} AS did_fail, {CREATED_TIMESTAMP} >= (SELECT max(file_date) - 28 FROM activities) AS held_out
        FROM {CURRENT_OPERATIONS} WHERE {NOT_SHIPPING}
    """
    [(base_rate,)] = connection.sql(
        f"SELECT avg(did_fail::INT) FROM ({attempts_sql}) WHERE NOT held_out"
    ).fetchall()

    pdf = beside(
        connection,
        estimation.payment_failure_model(spark, folder),
        f"{attempts_sql} AND held_out",
        "operation_id",
    )

    def log_loss(probability):
        return -np.log(np.where(pdf.failed, probability, 1 - probability)).mean()

    num_positives = pdf.failed.sum()
    num_negatives = (~pdf.failed).sum()
    roc_auc = (
        pdf.failure_probability.rank()[pdf.failed].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert (pdf.failed == pdf.did_fail).all()
    assert roc_auc >= 0.65
    assert log_loss(pdf.failure_probability) < log_loss(base_rate)


def test_failure_model_handles_training_data_without_failures(spark, tmp_path):
    attempts = [
        payment("old", "A", date_created="1/1/2023 0:0:0"),
        payment("new", "B", payment_type=None, status="rejected"),
    ]

    scored_df = payment_risk.score_held_out_attempts(
        InputTables(spark, write_tables(tmp_path, activities=attempts)).activities
    )

    assert collect_tuples(scored_df, *scored_df.columns) == [("new", True, 1 / 3)]


def test_fee_estimates_outperform_flat_rate(spark, scale):
    folder, connection = scale
    approved_payments_sql = f"{CURRENT_OPERATIONS} WHERE status = 'approved' AND operation_type = 'regular_payment'"
    approved_payments_sql += " AND transaction_amount > 0"
    flat_rate_sql = f"SELECT -sum(marketplace_fee) / sum(transaction_amount) FROM {approved_payments_sql} AND marketplace_fee < 0"
    settlement_sql = "FROM settlement WHERE transaction_type = 'SETTLEMENT' AND source_id = operation_id"
    reference_sql = f"""
        SELECT operation_id, (SELECT max(-mkp_fee_amount) {settlement_sql}) AS fee, ({flat_rate_sql}) AS flat
        FROM {approved_payments_sql} AND coalesce(marketplace_fee, 0) = 0
    """

    pdf = beside(
        connection,
        estimation.missing_fee_estimate(spark, folder),
        reference_sql,
        "operation_id",
    )

    assert pdf.settled_fee.equals(pdf.fee)
    assert pdf.estimated_fee.between(0, pdf.transaction_amount).all()
    assert (
        abs(pdf.estimated_fee - pdf.fee).mean()
        <= 0.8 * abs(pdf.flat * pdf.transaction_amount - pdf.fee).mean()
    )


def test_segments_have_low_within_cluster_variance(spark, scale):
    folder, connection = scale
    reference_sql = """
        SELECT sku, count(*) AS line_count, count(DISTINCT date_trunc('week', date_created)) AS active_weeks,
               (SELECT max(date_created) FROM sales_history) - max(date_created) AS idle_days
        FROM sales_history WHERE sku IS NOT NULL GROUP BY sku
    """

    result_df = estimation.sku_demand_segments(spark, folder)

    assert_matches_sql(result_df.drop("segment"), connection, reference_sql)
    pdf = result_df.toArrow().to_pandas()
    log_features = np.log1p(pdf[["line_count", "active_weeks", "idle_days"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.sort_values("line_count", ascending=False).index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (squared_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment - 1].sum()
        <= 0.35 * (scaled_features.values**2).sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    sales = [
        {"sku": "A"},
        {"sku": "B"},
        {"sku": "C", "date_created": date(2023, 1, 1)},
        {"sku": None},
    ]

    result_df = estimation.sku_demand_segments(
        spark, write_tables(tmp_path, sales_history=sales)
    )

    (_, segment_a), (_, segment_b), (_, segment_c) = collect_tuples(
        result_df, "sku", "segment"
    )
    assert segment_a == segment_b != segment_c
