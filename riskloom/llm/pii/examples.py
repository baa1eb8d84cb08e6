"""Generate labelled PII examples by inserting synthetic PII and hard negatives into snippets of an unlabelled corpus."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.execution import bounded_sample, materialize
from riskloom.llm.pii.candidates import CONTEXT_CHARS
from riskloom.llm.pii.features import PII_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Mask placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": string.digits[1:],
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        *("~~~~.~~~##@~~~~.~~~", "~é~~~@~~~#.~~~~.~~"),
        *("~~~~ [at] ~~~~~ [dot] ~~~", "~~~ at ~~~~ dot ~~", "~~~(at)~~~~.~~"),
    ),
    "ip": (
        "1##.!#.#.1##",
        "!#[.]1##[.]!#[.]#",
        "2001:db8:%%%%::%%%:%%",
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "################",
        "0###############",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *("+1 (###) ###-####", "+!# ## #### ####"),
        *("(!##) ###-####", "!##-###-####", "0! ## ## ## ##", "0!#/#######"),
    ),
    "ssn": ("###-##-####",),
    "iban": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
    "secret": ("AKIA^^#^^^^#^^^^^#^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 40),
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "card": ("###############", "#############"),
    "phone": ("##########", "###-####", "!## ### ###"),
    "ssn": ("#########",),
    "secret": ("%" * 40, "%" * 32, "%" * 64, "#^" * 20, "#" + "*" * 27),
}
_NON_PII_FORMATS = (
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "0!/1#/20##",
        "19##-20##",
        "19## 19## 20## 20##",
        "1#:3#:2#",
        "! ### ###",
    ),
    *(
        "!#.###.###.###",
        "!.#######",
        "!##.#####",
        "!.#.#.#.#",
        "!#.#.3##.9##",
        "97#-#-###-#####-#",
        "~~~~~@!.#.##",
    ),
    *(
        "~~~~~-~~~~~~-~~~~-~~~~~-20##",
        "/~~~/~~~~~/~~~#/~~~~~~_~~~~",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    ),
)
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{} number is ", '{} = "', "{}=")


def generate_synthetic_examples(docs: DataFrame, num_examples: int = 6000) -> DataFrame:
    """Return `num_examples` rows of (text, spans), using snippets from at most that many documents as context."""
    start = (
        F.pmod(
            F.xxhash64("doc_id"),
            F.greatest(F.length("text") - 2 * CONTEXT_CHARS, F.lit(1)),
        )
        + 1
    )
    snippet = F.regexp_replace(
        F.substring("text", start, 2 * CONTEXT_CHARS), "[0-9@]", ""
    ).alias("snippet")
    snippets = materialize(
        bounded_sample(docs.select("doc_id", snippet), F.col("doc_id"), num_examples)
    )
    snippet_pool = sorted(row.snippet or "" for row in snippets.collect()) or [""]

    template_schema = "array<struct<kind: string, masks: array<string>, leads: array<string>, tails: array<string>>>"
    examples = (
        docs.sparkSession.range(num_examples)
        .select(
            "id",
            _choose_by_hash(
                _json_literal(_build_example_templates(), template_schema), "recipe"
            ),
        )
        .select(
            "*",
            _choose_by_hash(_json_literal(snippet_pool, "array<string>"), "snippet"),
        )
        .select(
            "*",
            *(
                _choose_by_hash(F.col(f"recipe.{part}s"), part)
                for part in ("mask", "lead", "tail")
            ),
        )
        .select(
            F.concat(
                F.substring("snippet", 1, CONTEXT_CHARS), F.lit(" "), "lead"
            ).alias("before"),
            _fill_mask(F.col("mask")).alias("value"),
            F.concat(
                "tail", F.substring("snippet", CONTEXT_CHARS + 1, CONTEXT_CHARS)
            ).alias("after"),
            "recipe.kind",
        )
    )
    span = F.struct(
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
        "kind",
    )
    spans = F.when(F.isnull("kind"), F.array()).otherwise(F.array(span))
    return examples.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _build_example_templates() -> list[dict]:
    """Build combinations of formats and contexts, each labelled with its PII type, or None for negatives."""

    def build_template(
        pii_type, masks, keywords=(), suffixes=(" ", ". ", ", ", "\n", '" ')
    ):
        prefixes = [
            prefix.format(variant)
            for keyword in keywords
            for variant in (keyword, keyword.upper())
            for prefix in _PREFIX_TEMPLATES
        ]
        return {
            "kind": pii_type,
            "masks": masks,
            "leads": prefixes or ["", '"'],
            "tails": suffixes,
        }

    templates = [build_template(None, [mask]) for mask in _NON_PII_FORMATS]
    for pii_type, masks in _UNAMBIGUOUS_FORMATS.items():
        templates += [build_template(pii_type, [mask]) for mask in masks] + [
            build_template(pii_type, masks, PII_KEYWORDS[pii_type])
        ]
        if pii_type in ("ip", "card", "phone", "ssn"):
            templates.append(build_template(None, masks, NON_PII_KEYWORDS))
    for pii_type, masks in _AMBIGUOUS_FORMATS.items():
        templates += [
            build_template(pii_type, [mask], PII_KEYWORDS[pii_type]) for mask in masks
        ] + [build_template(None, [mask]) for mask in masks]
        templates += [
            build_template(None, masks, NON_PII_KEYWORDS),
            build_template(None, masks, suffixes=[f" {unit} " for unit in UNITS]),
        ]
    return templates


def _json_literal(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _choose_by_hash(choices: Column, name: str) -> Column:
    return choices[
        F.pmod(F.xxhash64("id", F.lit(name)), F.size(choices)).cast("int")
    ].alias(name)


def _fill_mask(mask: Column) -> Column:
    def fill_char(mask_char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(
                _json_literal(_ALPHABETS, "map<string, string>"), mask_char
            ),
            mask_char,
        )
        return F.substring(
            alphabet, F.pmod(F.xxhash64("id", position), F.length(alphabet)) + 1, 1
        )

    return F.array_join(F.transform(F.split(mask, ""), fill_char), "")
