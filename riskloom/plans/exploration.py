"""Exploratory data analysis job: writes report tables for analysts and an insights file for feature engineering."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.analysis import (
    amounts,
    customers,
    merchants,
    overview,
    pace,
    samples,
    spread,
    timing,
)
from riskloom.features.velocity import add_trailing_24h_features
from riskloom.operators.sampling import DEFAULT_SEED
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.files import write_json
from riskloom.sources.sinks import replace_table
from riskloom.sources.tables import TRANSACTIONS
from riskloom.sources.thresholds import Thresholds

Report = Callable[[DataFrame], DataFrame]

SAVED_THRESHOLDS = (
    "high_risk_hours",
    "velocity_threshold",
    "high_risk_amount_range",
    "new_merchant_threshold",
)

REPORTS: Mapping[str, Report] = {
    "summary": overview.table_summary,
    "column_types": overview.column_types,
    "first_rows": overview.first_rows,
    "missing_values": overview.missing_values,
    "summary_statistics": overview.describe,
    "fraud_by_day": timing.fraud_by_day,
    "fraud_by_hour": timing.fraud_by_hour,
    "fraud_by_amount_range": amounts.fraud_by_range,
    "customer_profiles": customers.profiles,
    "merchant_profiles": merchants.profiles,
}
VELOCITY_REPORTS: Mapping[str, Report] = {
    "fraud_by_velocity": pace.fraud_by_daily_count,
    "feature_correlations": pace.correlations,
}
CHARTS: Mapping[str, Report] = {
    "amount_histograms": amounts.histogram,
    "amount_density": amounts.density,
    "amount_boxplot": amounts.boxplot_by_label,
    "label_counts": timing.label_counts,
    "entity_histograms": spread.entity_histograms,
    "merchant_risk_distribution": merchants.risk_distribution,
    "riskiest_categories": merchants.riskiest_categories,
}


def explore(spark: SparkSession, transactions: str, output: str) -> DataFrame:
    """Write the report tables and `insights.json`; return the table summary with the saved thresholds."""
    rows = TRANSACTIONS.read(spark, transactions)

    def write_velocity_reports() -> dict[str, DataFrame]:
        required_columns = [name for name in pace.CORRELATION_COLUMNS if name != "hour"]
        return _write_reports(
            checkpoint(
                add_trailing_24h_features(rows).select("tx_time", *required_columns)
            ),
            VELOCITY_REPORTS,
            output,
        )

    steps = {
        "tables": partial(_write_reports, rows, REPORTS, output),
        "pace": write_velocity_reports,
    }
    summary = run_concurrently(spark, steps)["tables"]["summary"]
    thresholds = {name: getattr(Thresholds(), name) for name in SAVED_THRESHOLDS}
    summary = summary.withColumns(
        {
            name: F.lit(list(value) if isinstance(value, tuple) else value)
            for name, value in thresholds.items()
        }
    )
    write_json(
        spark,
        f"{output}/insights.json",
        summary.select(*thresholds, "fraud_base_rate").first().asDict(),
    )
    return summary


def write_chart_data(spark: SparkSession, transactions: str, output: str) -> None:
    """Write the small aggregate tables for the standard charts, ready for any plotting tool."""
    _write_reports(TRANSACTIONS.read(spark, transactions), CHARTS, output)


def undersample(
    spark: SparkSession, transactions: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a class-balanced sample to `balanced_sample`, along with its amount histogram per label."""
    balanced_rows = samples.balanced_sample(
        TRANSACTIONS.read(spark, transactions), seed
    )
    sample = replace_table(balanced_rows, f"{output}/balanced_sample")
    replace_table(
        samples.amount_histogram_by_label(sample), f"{output}/balanced_sample_histogram"
    )
    return sample


def _write_reports(
    rows: DataFrame, reports: Mapping[str, Report], output: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return replace_table(reports[name](rows), f"{output}/{name}")

    return run_concurrently(
        rows.sparkSession, {name: partial(write_report, name) for name in reports}
    )
