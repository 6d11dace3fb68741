"""PII span detection and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    element_at,
    expr,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillworks.llm.columns import let, unique_column_name, to_valid_utf8
from tillworks.llm.pii.candidates import PII_KINDS, candidates
from tillworks.llm.pii.features import features
from tillworks.llm.pii.model import SpanModel


def with_spans(
    docs: DataFrame,
    model: SpanModel,
    *,
    miss_cost: float = 1.5,
    text_column: str = "text",
    into: str = "spans",
) -> DataFrame:
    """Add an array column, named by `into`, of the PII spans found in each document's full text.

    A span has a `kind`, a `start` and an exclusive `end` in code points, a `probability`, and a
    `proven` flag that is set if a strict pattern validated it. Spans are sorted by start, kind and
    end, and may overlap. An unvalidated span is included if that minimises the expected cost,
    where a false negative costs `miss_cost` times as much as a false positive.

    Null or empty texts have no spans. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through; an existing `into`
    column is overwritten.
    """

    def add_features(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("start", "kind", "end", "proven")
        )
        return struct(
            *fields, when(~candidate.proven, features(candidate)).alias("features")
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            lit(PII_KINDS)[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            (~span.unproven).alias("proven"),
            span.probability.alias("probability"),
        )

    def deduplicate(sorted_spans: Column) -> Column:
        def span_key(span: Column) -> Column:
            return array(span.start, span.kind, span.end)

        return F.filter(
            sorted_spans,
            lambda span, i: span_key(span) != span_key(get(sorted_spans, i - 1)),
        )

    temp_column = unique_column_name(docs, "_candidates")
    scored = expr(
        f"transform({temp_column}, found -> named_struct('start', found.start, 'kind', found.kind, "
        "'end', found.end, 'unproven', NOT found.proven, 'probability', "
        f"IF(found.proven, 1D, {model.probability_sql('found.features')})))"
    )
    accepted = sort_array(
        F.filter(scored, lambda span: span.probability >= 1 / (1 + miss_cost))
    )
    candidate_spans = transform(
        let(to_valid_utf8(text_column), candidates), add_features
    )
    spans = transform(let(accepted, deduplicate), to_output_span)
    return (
        docs.withColumn(temp_column, candidate_spans)
        .withColumn(into, spans)
        .drop(temp_column)
    )


def redact(
    docs: DataFrame,
    model: SpanModel,
    *,
    miss_cost: float = 1.5,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span found by `with_spans` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without
    spans are unchanged. All rows and all other columns pass through.
    """
    spans_column = unique_column_name(docs, "_spans")
    spans_df = with_spans(
        docs, model, miss_cost=miss_cost, text_column=text_column, into=spans_column
    )
    redacted = when(
        size(spans_column) > 0,
        _replace_spans(to_valid_utf8(text_column), col(spans_column)),
    )
    return spans_df.withColumn(text_column, redacted.otherwise(col(text_column))).drop(
        spans_column
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with placeholders.

    With starts and ends sorted independently, the text to keep lies between an end and the next
    start.
    """

    def build_redacted_text(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= ends[i],
                concat(slice_text(ends[i], span.start), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    # Use a character array: slicing it is O(slice length), while a substring scans from the start.
    sorted_ends = array_prepend(sort_array(spans.end), 0)
    return let(
        split(text, ""),
        lambda chars: let(sorted_ends, lambda ends: build_redacted_text(chars, ends)),
    )
