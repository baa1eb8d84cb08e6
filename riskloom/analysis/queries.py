"""Named entry points for the exploratory reports, each reading from a directory of input tables.

Unless a report states otherwise, redelivered rows are not deduplicated, so counts match what an
analyst sees in the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.analysis import (
    amounts,
    customers,
    merchants,
    overview,
    pace,
    rules,
    samples,
    spread,
    timing,
)
from riskloom.features.velocity import add_trailing_24h_features
from riskloom.sources.tables import RISK_THRESHOLDS, TRANSACTIONS


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in each column of the transactions table."""
    return overview.missing_values(TRANSACTIONS.load(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for each numeric column."""
    return overview.describe(TRANSACTIONS.load(spark, data_dir))


def fraud_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the fraud label."""
    return overview.compute_label_distribution(TRANSACTIONS.load(spark, data_dir))


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of amounts, with and without the top 5%."""
    return amounts.histogram(TRANSACTIONS.load(spark, data_dir))


def amount_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of amounts, with and without the top 5%."""
    return amounts.density(TRANSACTIONS.load(spark, data_dir))


def amount_boxplot_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount quartiles, whiskers and outlier counts for normal and fraudulent payments."""
    return amounts.boxplot_by_label(TRANSACTIONS.load(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles in a single pass, overall and per label."""
    return amounts.approx_quantiles_by_label(TRANSACTIONS.load(spark, data_dir))


def fraud_by_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each of the six amount ranges."""
    return amounts.fraud_by_range(TRANSACTIONS.load(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 10,000 rows."""
    return samples.uniform_sample(TRANSACTIONS.load(spark, data_dir))


def hourly_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud statistics, volume and mean amount by hour of day."""
    return timing.fraud_by_hour(TRANSACTIONS.load(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud count and fraud rate per date."""
    return timing.fraud_by_day(TRANSACTIONS.load(spark, data_dir))


def late_night_vs_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate from 00:00 to 06:59 with the rest of the day."""
    return timing.compare_night_and_day(TRANSACTIONS.load(spark, data_dir))


def label_counts_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and fraudulent payments per hour and per weekday."""
    return timing.label_counts(TRANSACTIONS.load(spark, data_dir))


def trailing_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the customer's trailing 24-hour count and spend, and hours since their last payment."""
    activity = add_trailing_24h_features(TRANSACTIONS.load(spark, data_dir))
    return activity.select(
        "transaction_id",
        "customer_id",
        "tx_time",
        "tx_count_24h",
        "amount_sum_24h",
        "hours_since_last",
    )


def fraud_by_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by the customer's trailing 24-hour payment count."""
    return pace.fraud_by_daily_count(
        add_trailing_24h_features(TRANSACTIONS.load(spark, data_dir))
    )


def transaction_gaps_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time since the customer's previous payment, per label."""
    return pace.summarize_gaps_by_label(
        add_trailing_24h_features(TRANSACTIONS.load(spark, data_dir))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among amount, hour, velocity features and the fraud label."""
    return pace.correlations(
        add_trailing_24h_features(TRANSACTIONS.load(spark, data_dir))
    )


def rank_features_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by descending absolute correlation with the fraud label."""
    return pace.rank_by_label_correlation(feature_correlation_matrix(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, spending, fraud rate and lifetime per customer."""
    return customers.profiles(TRANSACTIONS.load(spark, data_dir))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a fraud rate above 10%."""
    return customers.get_high_risk_customers(TRANSACTIONS.load(spark, data_dir))


def repeat_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of customers with more than one payment."""
    return customers.compute_repeat_customer_share(TRANSACTIONS.load(spark, data_dir))


def customer_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by payment count."""
    return customers.rank_by_activity(TRANSACTIONS.load(spark, data_dir))


def customer_spending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum payment amount per customer."""
    return customers.compute_spending_ranges(TRANSACTIONS.load(spark, data_dir))


def merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fraud rate, distinct customer count and risk class per merchant."""
    return merchants.profiles(TRANSACTIONS.load(spark, data_dir))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by fraud rate, regardless of payment count."""
    return merchants.get_top_fraud_merchants(TRANSACTIONS.load(spark, data_dir))


def high_risk_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist of merchants with over 100 payments and a fraud rate above 5%."""
    return merchants.get_high_risk_merchants(TRANSACTIONS.load(spark, data_dir))


def merchant_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of merchants across the five risk classes."""
    return merchants.risk_distribution(TRANSACTIONS.load(spark, data_dir))


def riskiest_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by fraud rate among those with over 100 labelled payments."""
    return merchants.riskiest_categories(TRANSACTIONS.load(spark, data_dir))


def merchant_fraud_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fraud share of the top 1% to 100% of merchants by fraud count."""
    return merchants.compute_fraud_concentration(TRANSACTIONS.load(spark, data_dir))


def approx_merchant_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per merchant with HyperLogLog, by month and overall."""
    return merchants.approx_customers(TRANSACTIONS.load(spark, data_dir))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of customer activity, customer spending and merchant volume."""
    return spread.entity_histograms(TRANSACTIONS.load(spark, data_dir))
