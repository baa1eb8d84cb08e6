"""Table profiling: row count, schema, missing values, summary statistics and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.labels import fraud_count, fraud_rate
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.reports import aggregate_to_rows
from riskloom.sources.tables import create_small_dataframe

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}


def table_summary(transactions: DataFrame) -> DataFrame:
    """Return one row with the row count, time range, fraud count and fraud rate among labelled rows."""
    return transactions.agg(
        F.count("*").alias("row_count"),
        F.min("tx_time").alias("first_tx"),
        F.max("tx_time").alias("last_tx"),
        fraud_count().alias("fraud_count"),
        fraud_rate().alias("fraud_base_rate"),
    )


def column_types(rows: DataFrame) -> DataFrame:
    return create_small_dataframe(
        rows.sparkSession, rows.dtypes, "column_name string, column_type string"
    )


def first_rows(transactions: DataFrame, size: int = 5) -> DataFrame:
    return transactions.orderBy("tx_time", "transaction_id").limit(size)


def missing_values(rows: DataFrame) -> DataFrame:
    """Count nulls per column. The table readers have already converted NaN to null."""
    row_count = F.count("*")
    return aggregate_to_rows(
        rows,
        (
            {
                "column_name": F.lit(name),
                "row_count": row_count,
                "missing_count": row_count - F.count(name),
            }
            for name in rows.columns
        ),
    ).withColumn(
        "missing_percent", F.try_divide(100 * F.col("missing_count"), "row_count")
    )


def describe(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for each numeric column."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_values = rows.select(
        *[F.col(name).cast("double") for name in numeric_columns]
    )
    summary_stats = aggregate_to_rows(
        numeric_values,
        (
            {
                "column_name": F.lit(name),
                "value_count": F.count(name),
                "mean_value": F.avg(name),
                "std_value": F.stddev_samp(name),
                "min_value": F.min(name),
                "max_value": F.max(name),
            }
            for name in numeric_columns
        ),
    )
    unpivoted = numeric_values.unpivot([], numeric_columns, "column_name", "value")
    quartiles = exact_percentiles(unpivoted, ["column_name"], "value", QUARTILES).drop(
        "value_count"
    )
    return summary_stats.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_label_distribution(transactions: DataFrame) -> DataFrame:
    """Compute the row count and percentage per label. The denominator includes unlabelled rows."""
    total_count = transactions.agg(F.count("*")).scalar()
    return (
        transactions.filter(F.col("is_fraud").isNotNull())
        .groupBy("is_fraud")
        .agg(F.count("*").alias("tx_count"))
        .withColumn("percent_of_rows", 100 * F.col("tx_count") / total_count)
    )
