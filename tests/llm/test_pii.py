"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.pii.training import calibrate_thresholds, fit_detector
from riskloom.llm.queries import personal_data_spans
from riskloom.llm.tables import read_table
from tests.llm.samples import to_multiset, create_test_df, make_edge_case_documents


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, _: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(create_test_df(spark, make_edge_case_documents()))
    )


def test_query_matches_reference_regexes_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    result_df = personal_data_spans(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_doc_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_table(spark, medium_dir, "documents").collect():
        row, spans = rows_by_doc_id[doc.doc_id], find_reference_spans(doc.text)
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert (
            spans or re.search("[0-9]{12}|[0-9a-fA-F]{40}", doc.text) or not row.spans
        )


def test_strict_spans_match_reference_on_adversarial_input(spark, detector):
    rng = random.Random(0)
    fragments = [*"0149..  --+()@a_\n\U0001f600", "255", "256"]
    fragments += ["a@b.c", "4111 1111 1111 1111", "1.2.3.4", "+49 30 1234567"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "0" * 30 + "1.2.3.4",
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "a@b.cc, " * 3000,
    ]
    docs_df = create_test_df(spark, list(enumerate(texts)) + make_edge_case_documents())
    for text, spans in docs_df.select("text", detector.spans(F.col("text"))).collect():
        assert [span[:3] for span in spans if span.is_strict] == find_reference_spans(
            text
        )


def test_model_detects_additional_spans_from_format_and_context(spark, detector):
    digest = hashlib.sha1(b"made up").hexdigest()
    pii_redactions = {
        "write to jo [at] mail [dot] example today": "write to [EMAIL] today",
        "please call me at 2125550143 tonight": "please call me at [PHONE] tonight",
        "it is (212) 555-0143 again": "it is [PHONE] again",
        "mistyped 4111111111111112 here": "mistyped [CARD] here",
        "her SSN: 078051120.": "her SSN: [SSN].",
        "pay to DE00 1234 5678 9012 3456 78 now": "pay to [IBAN] now",
        f'set token = "{digest}" first': 'set token = "[SECRET]" first',
        "seen from 2001:db8:85a3::8a2e:7334 once": "seen from [IP] once",
        "\ufeff\U0001f600 a@b.example\ufeff or +1 (212) 555-0143": "\ufeff\U0001f600 [EMAIL]\ufeff or [PHONE]",
    }
    non_pii_texts = [
        "order number 2125550143 shipped",
        f"see commit {digest} first",
        "on 2024-03-15 at 12:30:45 sharp",
    ]
    non_pii_texts += [
        "about 1 250 000 people",
        "pi is 3.1415926 or so",
        "License, Version 2.0.",
        "plain words",
        "",
        None,
    ]
    expected = {**pii_redactions, **dict(zip(non_pii_texts, non_pii_texts))}
    docs_df = create_test_df(spark, enumerate(expected))
    assert (
        dict(docs_df.select("text", detector.redacted(F.col("text"))).collect())
        == expected
    )
    assert not to_multiset(
        create_test_df(spark, []).select(detector.redacted(F.col("text")))
    )


def test_high_recall_and_few_false_positives_on_unseen_examples(spark, detector):
    unseen_df = generate_synthetic_examples(create_test_df(spark, []), 7500).offset(
        6000
    )
    rows = unseen_df.select("spans", detector.spans(F.col("text"))).collect()
    true_positives = sum(
        any(span[:3] == tuple(true_span) for span in spans)
        for true_spans, spans in rows
        for true_span in true_spans
    )
    false_positives = sum(
        not span.is_strict
        for true_spans, spans in rows
        if not true_spans
        for span in spans
    )
    assert true_positives >= 0.9 * sum(len(true_spans) for true_spans, _ in rows)
    assert false_positives <= 0.05 * true_positives


def test_thresholds_are_calibrated_per_pii_kind(spark):
    rows = [
        ("ip", 1, 0.205),
        ("ip", 0, 0.1),
        ("card", 1, 0.9),
        ("card", 0, 0.795),
        ("ssn", 1, 0.9),
        ("ssn", 0, 0.1),
    ]
    scored_df = spark.createDataFrame(rows, "kind string, label int, score double")
    assert calibrate_thresholds(scored_df, 2.0) == {"ip": 0.2, "card": 0.8, "ssn": 0.5}
