"""Feature extraction for PII candidates, based on the value's format and its surrounding context."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.pii.candidates import PII_TYPES, has_only_octets, is_card_number

# English, German, French and Spanish keywords that typically precede each PII type.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
# Keywords that precede a non-PII number, and units that follow one.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "ean",
        "sku",
        "part",
        "version",
        "release",
        "section",
    ),
    *(
        "commit",
        "checksum",
        "sha",
        "timestamp",
        "total",
        "rechnung",
        "bestellung",
        "facture",
        "commande",
        "pedido",
    ),
)
UNITS = ("bytes", "ms", "km", "kg", "eur", "usd", "views", "people")

_CHAR_COUNT_PATTERNS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    " ",
    "[.]",
    "-",
    ":",
    "[/_]",
    r"[\[(]",
)
_SHAPE_PATTERNS = (
    r"^\+",
    r"^0",
    r"^\p{XDigit}+$",
    r"\p{L}{2}$",
    r"[0-9]{4}$",
    r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{1,2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}",
    r"^(?:AKIA|AIza|gh[pos]_|[sp]k[_-]|xox[bp]-)",
)


def extract_features(candidate: Column) -> Column:
    """Return a candidate's features as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    type_index = F.array_position(F.lit(list(PII_TYPES)), candidate["kind"]).cast("int")
    format_features = [
        type_index,
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        is_card_number(value),
        has_only_octets(value),
    ]
    context_features = [
        F.element_at(
            F.array(
                *(
                    before.rlike(_trailing_keyword_pattern(PII_KEYWORDS[pii_type]))
                    for pii_type in PII_TYPES
                )
            ),
            type_index,
        ),
        before.rlike(_trailing_keyword_pattern(NON_PII_KEYWORDS)),
        after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
        before.rlike(r"[\p{L}0-9][./-]?\z") | after.rlike(r"^(?:\p{L}|[./:-]?[0-9])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _trailing_keyword_pattern(keywords: Iterable[str]) -> str:
    """Build a regex for a keyword at the end of a text, allowing trailing punctuation and fillers like "number is"."""
    fillers = "number|no|nr|id|address|is|me|us|at|on"
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?:\W+(?:{fillers})){{0,2}}[^\p{{L}}0-9]*\z"
