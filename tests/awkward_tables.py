"""Small input tables covering the edge cases that production data may contain.

All data is synthetic, including the intentionally malformed request bodies.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from riskloom.functions.risk import ENSEMBLE_WEIGHTS
from riskloom.sources import tables
from tests.helpers import write_rows

START = datetime(2025, 5, 20)
CUSTOMERS = (
    ["company"] * 10 + [None] * 5 + ["", "Company", *(f"c{i}" for i in range(12))]
)
MERCHANTS = ["market"] * 5 + [None, "", *(f"m{i}" for i in range(8))]
CATEGORIES = [
    "gambling",
    "Gambling",
    "crypto",
    "grocery",
    "grocery",
    "grocery",
    "",
    None,
]
EDGE_AMOUNTS = [
    None,
    math.nan,
    0.0,
    -25.5,
    100.0,
    100.01,
    500.0,
    1000.0,
    5000.0,
    10000.0,
    10000.01,
]
VERSIONS = ["v2"] * 5 + ["v1", "v3", "v3", "unregistered"]
EDGE_SCORES = [None, math.nan, 0.0, 0.3, 0.5, 0.7, 1.0]
INVALID_FIELD_VALUES = {
    "amount": 0,
    "customer_id": 7,
    "timestamp": "2025-02-30T10:00:00",
    "device_id": {},
    "location_lon": "?",
}


def write_edge_case_tables(data_dir: Path, seed: int = 11) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        tables.TRANSACTIONS: _generate_transactions(rng),
        tables.SCORE_REQUESTS: _generate_score_requests(rng),
        tables.BATCH_REQUESTS: _generate_batch_requests(rng),
        tables.PREDICTION_LOG: _generate_prediction_log(rng),
        tables.VERDICTS: _generate_verdicts(rng),
        tables.MEMBER_SCORES: _generate_member_scores(rng),
    }
    for table, rows in _CONFIG_TABLE_ROWS.items():
        rows_by_table[table] = [dict(zip(table.columns, row)) for row in rows]
    for table, rows in rows_by_table.items():
        write_rows(table.path(str(data_dir)), table, rng.sample(rows, len(rows)))
    return str(data_dir)


def _random_time(rng: random.Random, days: int = 40) -> datetime:
    """Return a timestamp, usually on one of a few whole hours, to produce ties and exact window boundaries."""
    hour = rng.choice([0, 0, 1, 6, 7, 23])
    return START + timedelta(
        days=rng.randrange(days),
        hours=hour,
        microseconds=rng.choice([0, 0, 0, 1, -1, 9e8]),
    )


def _random_transaction_id(rng: random.Random) -> str:
    return "t0" if rng.random() < 1 / 3 else f"t{rng.randrange(700)}"


def _random_score(rng: random.Random) -> float | None:
    return rng.choice(EDGE_SCORES) if rng.random() < 0.25 else rng.random()


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 2)


def _generate_transactions(rng: random.Random) -> list[dict]:
    def make_transaction(index: int, **overrides) -> dict:
        tx_time = _random_time(rng)
        delay_seconds = rng.choice(
            [
                0,
                0,
                5,
                5,
                300,
                301,
                3900,
                3901,
                -60,
                86400,
                2 * 86400,
                8 * 86400,
                12 * 86400,
            ]
        )
        return {
            "transaction_id": f"t{index}",
            "customer_id": rng.choice(CUSTOMERS),
            "merchant_id": rng.choice(MERCHANTS),
            "tx_time": tx_time,
            "amount": (
                rng.choice(EDGE_AMOUNTS)
                if rng.random() < 0.3
                else round(rng.uniform(1, 900), 2)
            ),
            "is_fraud": rng.choice([0] * 7 + [1, None]),
            "merchant_category": rng.choice(CATEGORIES),
            "latitude": rng.choice([None, math.nan, 0.0, 10.5, 10.5, 48.25, 48.25]),
            "longitude": rng.choice([None, 0.0, 2.5, 2.5, -70.0]),
            "ingested_at": tx_time.replace(microsecond=0)
            + timedelta(seconds=delay_seconds),
        } | overrides

    edge_cases = [
        {"customer_id": "once", "merchant_id": "rare"},
        *[{"customer_id": "subscriber", "amount": 9.99}] * 7,
        *[{"customer_id": "refunded", "amount": -1.0}] * 3,
        *[
            {
                "customer_id": "unpriced",
                "merchant_id": "unpriced",
                "amount": None,
                "is_fraud": None,
            }
        ]
        * 2,
        *[
            {"customer_id": "steady", "amount": 20000 + cents / 100}
            for cents in (1, 2, 3, 2)
        ],
    ]
    rows = [
        make_transaction(
            0, customer_id="company", merchant_id="market", amount=12.34, is_fraud=0
        )
    ]
    rows += [make_transaction(index) for index in range(1, 600)]
    rows += [
        make_transaction(index, **overrides)
        for index, overrides in enumerate(edge_cases, start=600)
    ]
    return _with_duplicates(rng, rows)


def _generate_request_body(rng: random.Random, invalid_rate: float) -> dict:
    tz_suffix, offset_hours = rng.choice(
        [("", 0), ("Z", 0), ("-03:00", -3), ("+05:30", 5.5)]
    )
    request = {
        "transaction_id": _random_transaction_id(rng),
        "customer_id": rng.choice([*CUSTOMERS, "refunded", "unpriced"]) or "stranger",
        "merchant_id": rng.choice(MERCHANTS) or "new shop",
        "amount": rng.choice([100, "12.50", 1e3, round(rng.uniform(1, 900), 2)]),
        "timestamp": (_random_time(rng) + timedelta(hours=offset_hours)).isoformat()
        + tz_suffix,
        "merchant_category": rng.choice([*CATEGORIES, 'café "corner"\n']),
        "location_lat": rng.choice([None, 1.5, "-2.25", 3]),
        "basket": {"amount": "ignored"},
    }
    if rng.random() < invalid_rate:
        request |= dict(rng.sample(sorted(INVALID_FIELD_VALUES.items()), 2))
    return request


def _generate_score_requests(rng: random.Random) -> list[dict]:
    bodies = [json.dumps(_generate_request_body(rng, 0.1)) for _ in range(400)] + [
        None,
        "",
        "[]",
        "7",
        '{"transaction_id": "t',
    ]
    start_time = datetime(2025, 6, 20, 23, 30)
    return [
        {
            "request_id": request_id,
            "received_at": start_time + timedelta(seconds=20 * rng.randrange(240)),
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]


def _generate_batch_requests(rng: random.Random) -> list[dict]:
    batches = [
        [_generate_request_body(rng, 0.1) for _ in range(rng.randrange(5))]
        for _ in range(40)
    ]
    batches += [
        [_generate_request_body(rng, 0)] * 60,
        [_generate_request_body(rng, 0), None],
        [_generate_request_body(rng, 0), 5],
        None,
        "none",
        {},
    ]
    bodies = [json.dumps({"transactions": batch}) for batch in batches] + [
        None,
        "{}",
        "[]",
        '{"transactions": [',
    ]
    return [
        {"batch_id": batch_id, "received_at": _random_time(rng, 2), "body": body}
        for batch_id, body in enumerate(bodies)
    ]


def _generate_prediction_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "log_id": log_id,
            "logged_at": _random_time(rng, 10),
            "transaction_id": _random_transaction_id(rng),
            "model_version": rng.choice(VERSIONS),
            "risk_score": _random_score(rng) if log_id else 0.9,
            "inference_time_ms": rng.choice(
                [None, math.nan, 100.0, *[rng.uniform(5, 300)] * 4]
            ),
            "error_message": (
                rng.choice([None] * 12 + ["", "timed out"]) if log_id else None
            ),
        }
        for log_id in range(500)
    ]
    return _with_duplicates(rng, rows)


def _generate_verdicts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "verdict_id": verdict_id,
            "transaction_id": _random_transaction_id(rng),
            "decided_at": START + timedelta(days=rng.randrange(3)),
            "is_fraud": int(rng.random() < 0.3),
        }
        for verdict_id in range(900)
    ]
    return _with_duplicates(rng, rows)


def _generate_member_scores(rng: random.Random) -> list[dict]:
    return [
        {
            "score_id": score_id,
            "transaction_id": _random_transaction_id(rng),
            "model_version": rng.choice(VERSIONS),
            **{
                member: _random_score(rng) if score_id else None
                for member in ENSEMBLE_WEIGHTS
            },
        }
        for score_id in range(300)
    ]


_CONFIG_TABLE_ROWS = {
    tables.MODEL_REGISTRY: [
        ("v1", "champion", START, 0.3),
        ("v2", "champion", START, None),
        ("v3", "challenger", START, math.nan),
        ("silent", "challenger", START, 0.4),
        ("v4", "Champion", START + timedelta(days=1), 0.4),
    ],
    tables.MEMBER_IMPORTANCES: [
        ("v1", "weighted_trees", "transaction_hour", 0.0),
        ("v1", "balanced_trees", "tx_count_1h", 4.0),
        ("v1", "balanced_trees", "is_late_night", 4.0),
        ("v2", "weighted_trees", "tx_count_24h", 0.47),
        ("v2", "weighted_trees", "merchant_fraud_rate", 0.31),
        ("v2", "weighted_trees", "amount_zscore", 0.19),
        ("v2", "balanced_trees", "amount_vs_personal_avg", 23.0),
        ("v2", "balanced_trees", "merchant_fraud_rate", 14.0),
    ],
    tables.BASELINE_METRICS: [
        ("v1", "precision", 0.0),
        ("v1", "recall", None),
        ("v1", "accuracy", math.nan),
        ("v1", "auc_roc", 0.6),
        ("v2", "accuracy", 0.5),
        ("v2", "f1_score", 0.4),
        ("v2", "timestamp", 1.7e9),
        ("v3", "Recall", 0.5),
        ("silent", "auc_roc", 0.9),
    ],
    tables.RISK_THRESHOLDS: [
        (START - timedelta(days=9), [1, 2], 50, 1.0, 2.0, 5, 9.0, 9.0),
        (START, [], 3, 100.0, 500.0, 40, None, None),
    ],
}
