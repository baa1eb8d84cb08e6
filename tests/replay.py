"""Replay tables through a streaming job in micro-batches, with a simulated crash and restart."""

from __future__ import annotations

import os
from operator import itemgetter
from pathlib import Path

from riskloom.sources.tables import SCORE_REQUESTS, TRANSACTIONS
from riskloom.streaming.runner import Pacing
from tests.helpers import read_rows, write_rows

ARRIVAL_ORDER = {
    TRANSACTIONS: itemgetter("ingested_at", "transaction_id"),
    SCORE_REQUESTS: itemgetter("received_at", "request_id"),
}
NUM_MICRO_BATCHES = 3


def replay_with_restart(
    spark,
    job,
    tables,
    data_dir: str,
    input_dir: Path,
    output: str,
    in_order: bool = False,
    **options,
):
    """Run the job on two micro-batches per table, delete its last checkpoint commit, and restart it with the third.

    The second micro-batch is left written but uncommitted, so Spark must reprocess it on restart.
    """

    def write_batch(batch_index: int) -> None:
        for table in tables:
            rows = read_rows(table, data_dir)
            rows = sorted(rows, key=ARRIVAL_ORDER[table]) if in_order else rows
            batch_rows = rows[
                len(rows)
                * batch_index
                // NUM_MICRO_BATCHES : len(rows)
                * (batch_index + 1)
                // NUM_MICRO_BATCHES
            ]
            path = write_rows(
                input_dir / table.name / f"piece-{batch_index}.parquet",
                table,
                batch_rows,
            )
            os.utime(path, (1e9 + batch_index, 1e9 + batch_index))

    def run_job():
        input_paths = [str(input_dir / table.name) for table in tables]
        return job(
            spark,
            *input_paths,
            output=output,
            pacing=Pacing(files_per_batch=1),
            **options,
        )

    write_batch(0)
    write_batch(1)
    run_job()
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    write_batch(2)
    return run_job()
