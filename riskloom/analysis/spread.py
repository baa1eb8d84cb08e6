"""Distributions of transaction counts and amounts across customers and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.analysis.amounts import HISTOGRAM_BINS
from riskloom.analysis.customers import group_by_customer
from riskloom.analysis.merchants import group_by_merchant
from riskloom.functions.numbers import total
from riskloom.operators.histograms import histograms
from riskloom.session import checkpoint


def entity_histograms(transactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute histograms of transaction count and mean amount per customer, and total volume per merchant."""
    customer_stats = group_by_customer(transactions).agg(
        F.count("*").cast("double").alias("customer_tx_count"),
        F.avg("amount").alias("customer_avg_amount"),
    )
    merchant_stats = group_by_merchant(transactions).agg(
        total("amount").alias("merchant_total_volume")
    )
    customer_series, merchant_series = (
        stats.unpivot([], stats.columns[1:], "series", "value")
        for stats in (customer_stats, merchant_stats)
    )
    return histograms(
        checkpoint(customer_series.unionByName(merchant_series)), bins, "entity_count"
    )
