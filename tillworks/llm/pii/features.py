"""Format and context features for classifying PII candidates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    substr,
    when,
)

from tillworks.llm.columns import let
from tillworks.llm.pii.candidates import PII_KINDS, strip_non_digits, passes_luhn

# Keywords that typically precede each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|write|contact|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|appelez|teléfono|móvil",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|passwort|passe|contraseña",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|née?|nacimiento",
}

# Keywords that typically precede a non-personal number or code.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|commit|sha|md5|checksum|serial|tracking|ticket|sku|item|part|"
    "published|updated|build|request|page|total|rechnung|facture|factura"
)
UNIT_PATTERN = r"^ ?(?:[%€$£]|(?:kg|km|ms|mb|bytes|eur|usd|people|units|views)\b)"
PLACEHOLDER_PATTERN = r"(?i)xxxx|\*\*\*|your[_-]|changeme|^[<$\[{]"

# The conventional format of each PII kind.
TYPICAL_FORMATS = {
    "email": r"[a-z]{2}$",
    "ip": r"^\p{XDigit}{4}:(?:.*::|:|(?:\p{XDigit}{1,4}:){6})",
    "card": r"^[3-6][0-9]{3}(?:[ -][0-9]{4}){3}$",
    "phone": r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$",
    "national_id": r"^[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2} ",
    "secret": r"^(?:AKIA|ghp_|sk_live_|xoxb-)",
    "birth_date": r"19[0-9]{2}|20[01][0-9]",
}


def features(candidate: Column) -> Column:
    """Build an integer feature vector: the one-hot kind, then format and context features."""
    value = candidate.value
    left_context = candidate.before

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", ""))

    def lookup_pattern(patterns: dict[str, str]) -> Column:
        return lit([patterns[kind] for kind in PII_KINDS])[candidate.kind]

    feature_columns = [
        *(candidate.kind == index for index in range(len(PII_KINDS))),
        length(value),
        count_chars("0-9"),
        count_chars("A-Za-z"),
        count_chars(" ().:/-"),
        size(array_distinct(split(value, ""))),
        let(strip_non_digits(value), passes_luhn),
        let(replace(value, lit(" ")), _passes_mod_97),
        rlike(value, lookup_pattern(TYPICAL_FORMATS)),
        value.rlike(PLACEHOLDER_PATTERN),
        rlike(
            left_context,
            lookup_pattern(
                {
                    kind: _preceding_keyword_pattern(keywords)
                    for kind, keywords in CONTEXT_KEYWORDS.items()
                }
            ),
        ),
        left_context.rlike(_preceding_keyword_pattern(NON_PII_KEYWORDS)),
        left_context.rlike(r"""[=:] ?["']?$"""),
        candidate.after.rlike(UNIT_PATTERN),
    ]
    return array(*(feature.cast("int") for feature in feature_columns))


def _preceding_keyword_pattern(keywords: str) -> str:
    """Build a regex for text ending in a keyword and at most three more words on the same line."""
    return (
        rf"(?<!\p{{L}})(?:{keywords})(?:[^\p{{L}}\n]++\p{{L}}++){{0,3}}[^\p{{L}}\n]*+\z"
    )


def _passes_mod_97(code: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (acc * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = split(concat(substr(code, lit(5)), left(code, lit(4))), "")
    remainder = aggregate(rotated, lit(0), update_remainder)
    return when(code.rlike("^[A-Z]{2}[0-9A-Z]{13,32}$"), remainder == 1).otherwise(
        False
    )
