"""Tests that sampled and approximate results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.analysis import queries as analysis
from riskloom.analysis.samples import balanced_sample, uniform_sample
from riskloom.monitoring import queries as monitoring
from riskloom.monitoring.sql import PREDICTIONS, metrics_sql
from riskloom.operators.curves import approx_auc, select_best_f2_cutoff
from riskloom.operators.sampling import sample_unique
from riskloom.sources import sql
from riskloom.sources.tables import TRANSACTIONS, create_small_dataframe
from tests.helpers import assert_same_rows, records, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, percentile):
    quantile = percentile / 100
    size = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.001) * size), 1)
    max_rank = min(math.ceil((quantile + 0.001) * size) + 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_proportional(sample_counts: Counter, population_counts: Counter):
    for group, size in population_counts.items():
        expected = size * sample_counts.total() / population_counts.total()
        assert abs(sample_counts[group] - expected) <= 5 * math.sqrt(expected) + 1


def test_amount_density_matches_exact_gaussian_kde(spark, data_dir):
    amounts = np.array(
        [
            row["amount"]
            for row in records(
                TRANSACTIONS.load(spark, data_dir).dropna(subset="amount")
            )
        ]
    )
    curves = (
        analysis.amount_density_curve(spark, data_dir)
        .toPandas()
        .sort_values("point_index")
    )
    for series, values in {
        "all": amounts,
        "below_p95": amounts[amounts < np.quantile(amounts, 0.95)],
    }.items():
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = len(values) ** -0.2 * values.std(ddof=1)
        kernels = (
            np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        exact = kernels.mean(axis=1)
        curve = curves[curves.series == series]
        np.testing.assert_allclose(curve.amount, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, exact, atol=1e-4 * exact.max())


def test_approx_amount_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(
        f"""WITH {sql.TRANSACTIONS}
        SELECT if(grouping(is_fraud) = 1, 'all', coalesce(['normal', 'fraud'][is_fraud + 1], 'unlabelled')) AS segment,
               list_sort(list(amount)) AS amounts
        FROM tx WHERE amount IS NOT NULL GROUP BY ROLLUP (is_fraud)""",
        data_dir,
    )
    estimates = {
        row["segment"]: row
        for row in records(analysis.approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact) == 4
    for segment in exact:
        assert estimates[segment["segment"]]["value_count"] == len(segment["amounts"])
        for percentile in (25, 50, 75, 95, 99):
            assert_near_rank(
                estimates[segment["segment"]][f"p{percentile}"],
                segment["amounts"],
                percentile,
            )


def test_approx_latency_rollup_is_within_rank_error(spark, data_dir):
    exact = run_sql(
        f"""WITH {sql.LOG}
        SELECT grain, date_trunc(grain, logged_at) AS period_start, list_sort(list(inference_time_ms)) AS timings
        FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM log)
        WHERE error_message IS NULL AND inference_time_ms IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        (r["grain"], r["period_start"]): r
        for r in records(monitoring.approx_latency_rollup(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for period in exact:
        estimate = estimates[period["grain"], period["period_start"]]
        assert estimate["prediction_count"] == len(period["timings"])
        for percentile in (50, 95, 99):
            assert_near_rank(
                estimate[f"p{percentile}_ms"], period["timings"], percentile
            )


def test_approx_customers_per_merchant_are_within_relative_error(spark, data_dir):
    exact = run_sql(
        """SELECT merchant_id, coalesce(month, 'all') AS period, count(*) AS n, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, strftime(tx_time, '%Y-%m') AS month FROM card_transactions)
        WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY merchant_id, ROLLUP (month)""",
        data_dir,
    )
    approx_rows = records(analysis.approx_merchant_unique_customers(spark, data_dir))
    estimates = {(row["merchant_id"], row["period"]): row for row in approx_rows}
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["merchant_id"], row["period"]]
        assert estimate["tx_count"] == row["n"]
        assert estimate["approx_customers"] == pytest.approx(row["customers"], rel=0.05)


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact_sql = f"""WITH {PREDICTIONS} SELECT model_version, tp + fn AS fraud_count, fp + tn AS normal_count,
                auc_roc AS approx_auc FROM ({metrics_sql("predictions", "model_version")})"""
    assert_same_rows(
        monitoring.approx_model_auc(spark, data_dir),
        run_sql(exact_sql, data_dir),
        {"approx_auc": 0.002},
    )


def test_approx_auc_is_exact_when_scores_share_one_bin(spark):
    same_bin_rows = [("crowded", 0.6 + i * 1e-9, int(i >= 10)) for i in range(20)]
    df = create_small_dataframe(
        spark,
        [*same_bin_rows, ("wide", 0.1, 1), ("wide", 0.9, 0)],
        "model string, p double, is_fraud int",
    )
    auc_df = approx_auc(df, "model", "p", 0.002).select("model", "approx_auc")
    assert dict(auc_df.collect()) == {"crowded": 1, "wide": 0}


def test_f2_is_compared_as_an_exact_fraction(spark):
    fraud_count = 10**12
    # The higher cutoff has the better F2 score, but the difference is lost in double precision.
    curve_points = [
        (0.9, 1, fraud_count - 1, fraud_count - 6, fraud_count),
        (0.1, 1, fraud_count, fraud_count - 1, fraud_count),
    ]
    assert (
        len({5 * tp / (tp + 4 * fraud_count + fp) for _, _, tp, fp, _ in curve_points})
        == 1
    )
    df = create_small_dataframe(
        spark,
        curve_points,
        "cutoff double, positives bigint, tp bigint, fp bigint, all_positives bigint",
    )
    assert select_best_f2_cutoff(df, []).first().optimal_threshold == 0.9


def test_uniform_sample_has_exact_size_and_ignores_row_order(spark, medium_dir):
    transactions = TRANSACTIONS.load(spark, medium_dir)
    sample = records(analysis.sample_transactions(spark, medium_dir))
    population = records(transactions)
    assert len(sample) == 10_000
    assert Counter(row["transaction_id"] for row in sample) <= Counter(
        row["transaction_id"] for row in population
    )
    for key_fn in (lambda row: row["tx_time"].month, lambda row: row["is_fraud"]):
        assert_proportional(
            Counter(map(key_fn, sample)), Counter(map(key_fn, population))
        )
    assert_same_rows(
        uniform_sample(transactions.repartition(5).sortWithinPartitions("amount")),
        sample,
    )


def test_uniform_sample_treats_duplicates_as_separate_rows(
    spark, awkward_dir, tiny_slices
):
    transactions = TRANSACTIONS.load(spark, awkward_dir)
    sample = records(uniform_sample(transactions, 200))
    population = records(uniform_sample(transactions, 10_000))
    assert (len(sample), len(population)) == (200, transactions.count())
    assert_proportional(
        *(
            Counter(row["transaction_id"] == "t0" for row in rows)
            for rows in (sample, population)
        )
    )


def test_sample_unique_expands_undersized_candidate_set(spark):
    assert sample_unique(spark.range(100), "id", 50, population=800).count() == 50


def test_balanced_sample_keeps_all_fraud_and_downsamples_non_fraud(spark, data_dir):
    payments = run_sql(f"WITH {sql.TRANSACTIONS} SELECT * FROM payments", data_dir)
    sample = records(balanced_sample(TRANSACTIONS.load(spark, data_dir)))
    fraud_count = sum(row["is_fraud"] == 1 for row in payments)
    assert Counter(row["is_fraud"] for row in sample) == {
        0: fraud_count,
        1: fraud_count,
    }
    assert len({row["transaction_id"] for row in sample}) == 2 * fraud_count
    monthly_counts = (
        Counter(row["tx_time"].month for row in rows if row["is_fraud"] == 0)
        for rows in (sample, payments)
    )
    assert_proportional(*monthly_counts)
