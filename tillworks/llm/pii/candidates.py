"""PII candidate span generators. Every pattern runs in linear time and constant stack space."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillworks.llm.columns import array_sum, let

# The order of this list breaks ties between spans with the same start offset.
PII_KINDS = [
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "birth_date",
]

# Every pattern requires one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = r"[0-9@=:(\[]"

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 12
PREFIX_SUM_BLOCK_SIZE = 64


def strip_non_digits(value: Column) -> Column:
    """Remove all non-digit characters from `value`."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether `digits` is 14 to 19 digits long and passes the Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(transform(split(reverse(digits), ""), luhn_value), "int")
    return when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_ipv4_address(value: Column) -> Column:
    in_range = forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    return coalesce(in_range, lit(False))


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost non-overlapping matches of `pattern` and validates each with `proves`."""

    kind: str
    pattern: str
    proves: Callable[[Column], Column] = lambda value: lit(False)

    def propose(self, text: Column) -> Column:
        """Return the matches in `text` with their code point offsets and surrounding context."""

        def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
            return transform(
                matches,
                lambda value, index: struct(
                    (ends[index] - F.length(value)).alias("start"),
                    lit(PII_KINDS.index(self.kind)).alias("kind"),
                    ends[index].alias("end"),
                    self.proves(value).alias("proven"),
                    value.alias("value"),
                    lower(right(gaps[index], lit(CONTEXT_BEFORE))).alias("before"),
                    lower(left(gaps[index + 1], lit(CONTEXT_AFTER))).alias("after"),
                ),
            )

        def locate_matches(matches: Column, gaps: Column) -> Column:
            lengths = transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return let(
                let(lengths, _prefix_sums),
                lambda ends: build_candidates(matches, gaps, ends),
            )

        def candidates_or_empty(matches: Column) -> Column:
            spans = let(
                split(text, self.pattern), lambda gaps: locate_matches(matches, gaps)
            )
            return when(size(matches) > 0, spans).otherwise(array())

        return let(regexp_extract_all(text, lit(self.pattern), 0), candidates_or_empty)


EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

CANDIDATE_GENERATORS = [
    # Strict patterns with rule-based validators.
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHARS})){EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: let(strip_non_digits(value), passes_luhn),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(strip_non_digits(value)).between(10, 15),
    ),
    # Looser patterns, whose matches can only be accepted by the model.
    CandidateGenerator(
        "email",
        rf"(?<!{EMAIL_LOCAL_CHARS}){EMAIL_LOCAL_CHARS}++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+(.-])(?<![0-9)] )\(?[0-9](?:\)?[ ./-]?[0-9]){6,14}+(?![ -]?\d)",
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"',;]{6,}+"""),
    CandidateGenerator(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
]


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. `kind` is an index into `PII_KINDS`."""
    all_candidates = concat(
        *(generator.propose(text) for generator in CANDIDATE_GENERATORS)
    )
    return when(text.rlike(PREFILTER_PATTERN), all_candidates).otherwise(array())


def _prefix_sums(steps: Column) -> Column:
    """Compute an array's prefix sums in blocks, to avoid quadratic time with many matches."""

    def slice_sum(values: Column, offset: Column, length: Column) -> Column:
        return array_sum(F.slice(values, offset + 1, length), "int")

    def scan_blocks(block_sums: Column) -> Column:
        def scan_block(block: Column, base_sum: Column) -> Column:
            block_values = F.slice(
                steps, block * PREFIX_SUM_BLOCK_SIZE + 1, PREFIX_SUM_BLOCK_SIZE
            )
            return transform(
                block_values,
                lambda _, i: base_sum
                + slice_sum(steps, block * PREFIX_SUM_BLOCK_SIZE, i + 1),
            )

        base_sums = transform(
            block_sums, lambda _, block: slice_sum(block_sums, lit(0), block)
        )
        return flatten(
            transform(base_sums, lambda base_sum, block: scan_block(block, base_sum))
        )

    block_starts = sequence(lit(0), size(steps), lit(PREFIX_SUM_BLOCK_SIZE))
    return let(
        transform(
            block_starts,
            lambda start: slice_sum(steps, start, lit(PREFIX_SUM_BLOCK_SIZE)),
        ),
        scan_blocks,
    )
