"""Tests for request validation. Request bodies are synthetic, and many are intentionally malformed."""

import json
from datetime import datetime, timedelta

import pytest

from riskloom.serving.cache import add_cache_hits
from riskloom.sources.tables import (
    BATCH_REQUESTS,
    SCORE_REQUESTS,
    create_small_dataframe,
)
from tests.helpers import records

NOW = datetime(2025, 6, 20)
VALID_REQUEST = {
    "transaction_id": "t",
    "customer_id": "c",
    "merchant_id": "m",
    "amount": 5,
    "timestamp": "2025-06-01T10:00:00",
}


def body(**overrides) -> str:
    return json.dumps(VALID_REQUEST | overrides)


@pytest.mark.parametrize("flooded", [False, True], ids=["whole key", "split key"])
def test_cache_hits_do_not_extend_ttl(spark, request, flooded):
    if flooded:
        request.getfixturevalue("tiny_slices")
    offsets = [
        0,
        0,
        200,
        299.999999,
        300,
        400,
        599,
        610,
        900,
        910,
        5000,
        5001,
        *range(6000, 7000, 100),
    ]
    rows = [
        (request_id, "t", NOW + timedelta(seconds=offset))
        for request_id, offset in enumerate(offsets)
    ]
    requests = create_small_dataframe(
        spark,
        rows,
        "request_id bigint, transaction_id string, received_at timestamp_ntz",
    )
    source_request_ids = [
        row["answered_by"]
        for row in records(add_cache_hits(requests).orderBy("request_id"))
    ]
    assert source_request_ids == [
        0,
        0,
        0,
        0,
        4,
        4,
        4,
        7,
        7,
        9,
        10,
        10,
        12,
        12,
        12,
        15,
        15,
        15,
        18,
        18,
        18,
        21,
    ]
