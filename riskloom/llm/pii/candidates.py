"""PII candidate generators. Strict matches are always redacted, while loose matches are scored by the model.

All patterns run in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.spans import bind_once, running

# Sort order for spans with the same start offset.
PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 40
# Every candidate contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at)[\])]| (?i:dot) "


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, idx: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + idx % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(12, 19) & passes_luhn(
        extract_digits(value)
    )


def has_only_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, "[^0-9]+"),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def matches(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches, whether each passes validation, and the surrounding text."""

        def build_match_struct(matched_values: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                matched_values.alias("found"),
                F.transform(
                    matched_values, self.accepts or (lambda _: F.lit(True))
                ).alias("accepted"),
                F.when(F.size(matched_values) > 0, F.split(text, self.pattern)).alias(
                    "gaps"
                ),
            )

        return bind_once(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), build_match_struct
        )


STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", has_only_octets),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)

LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) (?=[\p{L}0-9-]++ (?i:dot) ))"
        r"[\p{L}0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
        r"|(?<![\w:])(?=[A-Fa-f:]{0,30}[0-9])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?!\w)",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{3,4})?)(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9+(])(?<![0-9+])(?=(?:[ ().+/-]{0,2}[0-9]){7})"
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?)?[0-9]{1,12}(?:[ ./-][0-9]{2,8}){0,4}(?![0-9])",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)


def find_candidates(text: Column, generators: tuple[CandidateGenerator, ...]) -> Column:
    """Return all valid matches as (start, end, kind, value, before, after), with end-exclusive code point offsets."""

    def matches_to_spans(matches: Column) -> Column:
        offset_deltas = F.transform(
            matches["found"],
            lambda value, idx: F.length(matches["gaps"][idx]) + F.length(value),
        )

        def build_span(end: Column, idx: Column) -> Column:
            return F.struct(
                (end - F.length(matches["found"][idx])).alias("start"),
                end.alias("end"),
                matches["kind"].alias("kind"),
                matches["found"][idx].alias("value"),
                F.right(matches["gaps"][idx], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(matches["gaps"][idx + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.filter(
            F.transform(running(offset_deltas, operator.add), build_span),
            lambda _, idx: matches["accepted"][idx],
        )

    return F.flatten(
        F.transform(
            F.array(*(generator.matches(text) for generator in generators)),
            matches_to_spans,
        )
    )
