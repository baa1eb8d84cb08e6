"""Input table schemas and the readers that conform source files to them.

Readers convert NaN to null because Spark orders NaN above every number and propagates it through sums.
All timestamps are `timestamp_ntz` in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskloom.functions.clock import parse_iso_time
from riskloom.functions.columns import ColumnTypes, to_ddl, alias_columns
from riskloom.functions.numbers import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when the source files are missing a required column."""


@dataclass(frozen=True, eq=False)
class InputTable:
    """A Parquet input table. A missing column falls back to one of its `stand_ins`, or to null if `optional`."""

    name: str
    columns: ColumnTypes
    optional: Sequence[str] = ()
    stand_ins: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read exactly the declared columns, cast to their declared types."""
        return self._scan(
            spark.read, path, self._stored_types(spark, path), self.columns
        )

    def read_as_stored(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but keep undeclared source columns and do not add missing ones."""
        source_types = self._stored_types(spark, path)
        declared_names = {
            self._stored_name(name, source_types): name
            for name in reversed(self.columns)
        }
        output_names = [declared_names.get(name, name) for name in source_types]
        return self._scan(
            spark.read,
            path,
            source_types,
            {
                name: self.columns.get(name) or source_types[name]
                for name in output_names
            },
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the declared columns from the files at `path`, oldest file first."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a single file only as a glob pattern, which also works for directories.
        parent, separator, basename = path.rstrip("/").rpartition("/")
        return self._scan(
            reader,
            f"{parent}{separator}{{{basename}}}",
            self._stored_types(spark, path),
            self.columns,
        )

    def _stored_types(self, spark: SparkSession, path: str) -> ColumnTypes:
        """Infer the source column types and validate that all required columns are present.

        Reading with the declared schema alone would silently fill missing columns with nulls.
        """
        try:
            source_types = dict(spark.read.parquet(path).dtypes)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.columns
        required = [name for name in self.columns if name not in self.optional]
        if missing := [
            name
            for name in required
            if self._stored_name(name, source_types) not in source_types
        ]:
            raise MissingColumnsError(
                f"{path} lacks required columns of {self.name}: {', '.join(missing)}"
            )
        return source_types

    def _stored_name(self, name: str, source_types: ColumnTypes) -> str:
        return next(
            (
                candidate
                for candidate in (name, *self.stand_ins.get(name, ()))
                if candidate in source_types
            ),
            name,
        )

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        source_types: ColumnTypes,
        target_types: ColumnTypes,
    ) -> DataFrame:
        """Read with an explicit schema, then rename and cast the columns to match `target_types`."""
        source_names = {
            name: self._stored_name(name, source_types) for name in target_types
        }
        read_types = {
            source: source_types.get(source, target_types[name])
            for name, source in source_names.items()
        }
        columns = {
            name: _cast_if_needed(
                F.col(f"`{src}`"), read_types[src], target_types[name]
            )
            for name, src in source_names.items()
        }
        return (
            reader.schema(to_ddl(read_types))
            .parquet(path)
            .select(*alias_columns(columns))
        )


def _cast_if_needed(column: Column, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_iso_time(column)
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        return F.convert_timezone(None, F.lit("UTC"), column.cast(target_type))
    if target_type == "double":
        return nan_to_null(column.cast(target_type))
    return column if source_type == target_type else column.cast(target_type)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as run metrics, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


TRANSACTIONS = InputTable(
    "card_transactions",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "merchant_id": "string",
        "tx_time": "timestamp_ntz",
        "amount": "double",
        "is_fraud": "int",
        "merchant_category": "string",
        "latitude": "double",
        "longitude": "double",
        "ingested_at": "timestamp_ntz",
    },
    optional=("merchant_category", "latitude", "longitude", "ingested_at"),
    # If the ingestion time column is missing, fall back to the transaction time.
    stand_ins={"tx_time": ("timestamp",), "ingested_at": ("tx_time", "timestamp")},
)

SCORE_REQUESTS = InputTable(
    "score_requests",
    {"request_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)

BATCH_REQUESTS = InputTable(
    "batch_requests",
    {"batch_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)

PREDICTION_LOG = InputTable(
    "prediction_log",
    {
        "log_id": "bigint",
        "logged_at": "timestamp_ntz",
        "transaction_id": "string",
        "model_version": "string",
        "risk_score": "double",
        "inference_time_ms": "double",
        "error_message": "string",
    },
)

VERDICTS = InputTable(
    "fraud_verdicts",
    {
        "verdict_id": "bigint",
        "transaction_id": "string",
        "decided_at": "timestamp_ntz",
        "is_fraud": "int",
    },
)

MEMBER_SCORES = InputTable(
    "member_scores",
    {
        "score_id": "bigint",
        "transaction_id": "string",
        "model_version": "string",
        "weighted_trees": "double",
        "balanced_trees": "double",
        "neural_net": "double",
    },
)

MODEL_REGISTRY = InputTable(
    "model_registry",
    {
        "model_version": "string",
        "stage": "string",
        "trained_at": "timestamp_ntz",
        "decision_threshold": "double",
    },
)

MEMBER_IMPORTANCES = InputTable(
    "member_importances",
    {
        "model_version": "string",
        "member_name": "string",
        "feature": "string",
        "importance": "double",
    },
)

BASELINE_METRICS = InputTable(
    "baseline_metrics",
    {"model_version": "string", "metric": "string", "baseline_value": "double"},
)

RISK_THRESHOLDS = InputTable(
    "risk_thresholds",
    {
        "saved_at": "timestamp_ntz",
        "high_risk_hours": "array<int>",
        "velocity_threshold": "int",
        "high_risk_amount_low": "double",
        "high_risk_amount_high": "double",
        "new_merchant_threshold": "int",
        "amount_zscore_threshold": "double",
        "max_possible_speed": "double",
    },
    optional=("amount_zscore_threshold", "max_possible_speed"),
)
