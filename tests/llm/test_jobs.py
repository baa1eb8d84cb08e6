from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from riskloom.llm.__main__ import main
from riskloom.llm.archive import build_capture_index
from riskloom.llm.warc import read_warc_files
from tests.llm.samples import to_multiset, create_test_df, generate_text


@pytest.fixture
def run(tmp_path):
    """Return a function that runs a CLI command with `~` expanded to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name, *columns: to_multiset(
        spark.read.parquet(f"{tmp_path}/{name}").selectExpr(*columns)
    )


def test_saved_models_apply_to_unseen_documents(spark, tmp_path, run, read):
    train_rows = [
        (
            n,
            (
                generate_text(n, 50)
                if n % 2
                else generate_text(n, 50).replace(" ", "### ")
            ),
        )
        for n in range(40)
    ]
    create_test_df(spark, train_rows).write.parquet(f"{tmp_path}/known")
    create_test_df(
        spark, [(n, n % 2) for n, _ in train_rows], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels")
    # The phone number is synthetic. It matches no strict rule, so only the saved tree model can detect it.
    unseen_rows = [
        (1, f"{generate_text(101, 50)} phone: (415) 555-0132"),
        (2, generate_text(102, 50).replace(" ", "### ")),
    ]
    create_test_df(spark, unseen_rows).write.parquet(f"{tmp_path}/later")

    run("train-quality --documents ~/known --labels ~/labels --model ~/quality.npz")
    run("train-redactor --documents ~/known --model ~/redactor.json")
    run("filter-quality --documents ~/later --model ~/quality.npz --output ~/good")
    run("redact --documents ~/good --model ~/redactor.json --output ~/redacted")
    run("encode --documents ~/redacted --output ~/pieces --seed 3")
    run("decode --encoded ~/pieces --output ~/decoded")
    assert read("decoded", "*") == to_multiset(
        [(1, f"{generate_text(101, 50)} phone: [PHONE]")]
    )


def test_removes_duplicates_contamination_and_repeated_substrings(
    spark, tmp_path, run, read
):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 60),
    ]
    create_test_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/docs")
    create_test_df(
        spark, [(0, generate_text(2, 12))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/items")
    run("deduplicate --documents ~/docs --output ~/distinct")
    run("decontaminate --documents ~/distinct --benchmark ~/items --output ~/clean")
    assert read("clean", "doc_id") == to_multiset([(0,), (3,)])
    run("cut-repeats --documents ~/docs --output ~/cut")
    assert read("cut", "doc_id", "string(kept)") == to_multiset(
        enumerate(["", "", *texts[2:]])
    )
    with pytest.raises(PySparkException, match="already exists"):
        run("encode --documents ~/clean --output ~/docs")


def test_warc_round_trip_and_text_extraction(spark, tmp_path, run, read):
    pages = [
        (n, f"http://a.example/{n}", f"<nav>Home</nav><p>{generate_text(0, 60)}")
        for n in range(2)
    ]
    create_test_df(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    run("archive-pages --pages ~/pages --archive ~/first --captured-at 2025-01-02")
    run("export-warc --archive ~/first --warc ~/whole")
    run("import-warc --warc ~/whole --archive ~/second")
    run("export-warc --archive ~/second --warc ~/compact --min-revisit-bytes 100")
    index_df = build_capture_index(read_warc_files(spark, f"{tmp_path}/compact"))
    assert to_multiset(index_df.select("page_id", "refers_to")) == to_multiset(
        [(0, None), (1, 0)]
    )
    run("extract-text --pages ~/pages --output ~/texts")
    assert read("texts", "text") == to_multiset([(generate_text(0, 60),)] * 2)


def test_groups_embeddings_and_formats_chats(spark, tmp_path, run, read):
    vectors = enumerate([[1.0, 0.0], [1.0, 0.6], [0.0, 1.0]])
    create_test_df(
        spark, vectors, "vec_id long, embedding array<double>"
    ).write.parquet(f"{tmp_path}/vectors")
    run("group-embeddings --embeddings ~/vectors --output ~/groups --min-cosine 0.8")
    assert read("groups", "vec_id", "component_id") == to_multiset(
        [(0, 0), (1, 0), (2, 2)]
    )

    # The conversation is synthetic, and the second record is deliberately truncated.
    records = [
        (1, 0, json.dumps({"prompt": "Hi", "completion": "Hello"})),
        (2, 0, '{"prompt": '),
    ]
    create_test_df(
        spark, records, "conv_id long, turn int, record string"
    ).write.parquet(f"{tmp_path}/records")
    run("format-chats --records ~/records --output ~/chats")
    assert read("chats/formatted", "formatted") == to_multiset(
        [("### user: Hi</turn>\n### assistant: Hello</turn>\n",)]
    )
    assert read("chats/unmatched", "conv_id") == to_multiset([(2,)])
