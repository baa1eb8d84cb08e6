"""Payment history for the scoring stream: a published snapshot, plus the requests the stream has scored since."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.point_in_time import IS_NEW_PAYMENT
from riskloom.features.serving_history import ServingHistory, weights_of_payment
from riskloom.features.timeline import is_before
from riskloom.session import run_concurrently
from riskloom.sources.files import read_json, write_json
from riskloom.sources.keyed_log import KeyedLog
from riskloom.sources.tables import TRANSACTIONS

_TABLE_KEYS = {"payments": "customer_id", "labels": "merchant_id"}


def publish_history(
    spark: SparkSession,
    transactions: str,
    output: str,
    training_end: datetime,
    summarize_before: datetime | None = None,
) -> str:
    """Write the payment history as lookup tables for `score_stream` and return their directory.

    Only labels before `training_end` are used. Payments before `summarize_before` (default: `training_end`) are
    stored twice: pre-aggregated for typical requests, and at row level for the rare request dated before that cutoff.
    """
    history_dir = f"{output}/serving_history"
    transactions_df = TRANSACTIONS.read(spark, transactions)
    summary_cutoff = summarize_before or training_end
    tables = {"ids": (transactions_df.select("transaction_id"), "transaction_id")}
    for granularity, cutoff in {"summarized": summary_cutoff, "detailed": None}.items():
        history = ServingHistory.of(transactions_df, training_end, cutoff)
        tables |= {
            f"{granularity}_{name}": (getattr(history, name), key)
            for name, key in _TABLE_KEYS.items()
        }
    writes = {
        name: partial(KeyedLog.publish, table, f"{history_dir}/{name}", key)
        for name, (table, key) in tables.items()
    }
    run_concurrently(spark, writes)
    write_json(
        spark, f"{history_dir}/history.json", {"exact_from": summary_cutoff.isoformat()}
    )
    return history_dir


@dataclass(frozen=True)
class LiveHistory:
    """One micro-batch's view of the `published` history and the stream's incremental history, stored under `path`."""

    spark: SparkSession
    published: str
    path: str
    batch_id: int

    def mark_new_payments(self, requests: DataFrame) -> DataFrame:
        """Add `IS_NEW_PAYMENT`, true for the first request of each transaction not yet in either history."""
        known_ids = (
            self._open("ids")
            .lookup(requests)
            .union(self._own("ids").lookup(requests, self.batch_id))
        )
        first_requests = (
            requests.groupBy("transaction_id")
            .agg(
                F.min(F.struct("received_at", "request_id"))["request_id"].alias(
                    "request_id"
                )
            )
            .join(known_ids, "transaction_id", "left_anti")
            .select("request_id", F.lit(True).alias(IS_NEW_PAYMENT))
        )
        return requests.join(first_requests, "request_id", "left").fillna(
            False, IS_NEW_PAYMENT
        )

    def of(self, requests: DataFrame) -> ServingHistory:
        """Look up the history of the requests' customers and merchants, exact even for backdated requests."""
        summary_cutoff = datetime.fromisoformat(
            read_json(self.spark, f"{self.published}/history.json")["exact_from"]
        )
        backdated = requests.filter(is_before(summary_cutoff))
        tables = {
            name: self._open(f"summarized_{name}").lookup(requests)
            for name in _TABLE_KEYS
        }
        if not backdated.isEmpty():
            for name, key in _TABLE_KEYS.items():
                summarized = tables[name].join(
                    backdated.select(key).distinct(), key, "left_anti"
                )
                tables[name] = summarized.unionByName(
                    self._open(f"detailed_{name}").lookup(backdated)
                )
        streamed_payments = self._own("detailed_payments").lookup(
            requests, self.batch_id
        )
        return ServingHistory(
            tables["payments"].unionByName(streamed_payments), tables["labels"]
        )

    def remember(self, requests: DataFrame) -> None:
        payments = requests.filter(IS_NEW_PAYMENT).withColumns(weights_of_payment())
        logs = [self._own(name) for name in ("ids", "detailed_payments")]
        writes = {
            log.key: partial(log.append, payments.to(log.rows().schema), self.batch_id)
            for log in logs
        }
        run_concurrently(self.spark, writes)

    def _open(self, name: str) -> KeyedLog:
        return KeyedLog.open(self.spark, f"{self.published}/{name}")

    def _own(self, name: str) -> KeyedLog:
        published_log = self._open(name)
        return KeyedLog(
            self.spark, f"{self.path}/{name}", published_log.schema, published_log.key
        )
