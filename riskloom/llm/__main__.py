"""Command-line entry point for the corpus jobs: `python -m riskloom.llm --help`."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.cli import build_parser, run_command
from riskloom.llm import jobs

COMMANDS = {
    "archive-pages": jobs.archive_pages,
    "import-warc": jobs.import_warc,
    "export-warc": jobs.export_warc,
    "extract-text": jobs.extract_text,
    "train-quality": jobs.train_quality,
    "filter-quality": jobs.filter_quality,
    "deduplicate": jobs.deduplicate,
    "decontaminate": jobs.decontaminate,
    "cut-repeats": jobs.cut_repeats,
    "train-redactor": jobs.train_redactor,
    "redact": jobs.redact,
    "group-embeddings": jobs.group_embeddings,
    "format-chats": jobs.format_chats,
    "encode": jobs.encode,
    "decode": jobs.decode,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        COMMANDS,
        "python -m riskloom.llm",
        "Prepare text corpora for language-model training.",
    )
    run_command(COMMANDS, parser.parse_args(argv))


if __name__ == "__main__":
    main()
