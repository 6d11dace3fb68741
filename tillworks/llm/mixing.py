"""Mix sources to target weights, using only DataFrame functions.

Each source gets a word budget. Its documents are ordered by a deterministic hash and sampled over
successive epochs until the budget is met exactly. The cutoff is found with prefix sums over range
partitions of that order, so a large source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sign,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.columns import to_valid_utf8
from tillworks.operators.lookup import Lookup
from tillworks.runtime import checkpoint_frame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_LEADING_SPACE_PATTERN = rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"

# Takes one row per `source`, with its `source_size`, and adds a `weight` column.
WeightFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> WeightFn:
    """Weight sources by name. None matches the null source, and unlisted sources get `others`."""
    weight = lit(float(others))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = _partition_by_range(sources, order)
        counts = partitioned.groupBy("range").count()
        offset = _exclusive_running_sum("count", Window.orderBy("range"))
        range_offsets = counts.select("range", offset.alias("earlier"))
        rank = col("earlier") + row_number().over(
            Window.partitionBy("range").orderBy(order)
        )
        weight = lit([float(w) for w in weights])[
            ((rank - 1) % len(weights)).cast("int")
        ]
        with_offsets = partitioned.join(broadcast(range_offsets), "range")
        return with_offsets.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Defines how many words to sample from each source.

    The total budget, `share` times the corpus word count, is split across sources by weight. Each
    target is capped at `most_epochs` times its source's size; the excess is redistributed by weight
    to the other sources, up to their caps. A source with a null or non-positive weight contributes
    nothing. `seed` determines the sampling order.

    Null is treated as a separate source, and null text has no words. Rows with the same source, id
    and text are ordered consecutively. Empty input gives empty output.
    """

    weighing: WeightFn
    share: float = 1.0
    most_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each row. Other columns of `docs` are ignored.

        The result has the id and the word counts `size`, `source_size`, `target` and `taken`.
        `taken` covers `copies` full copies plus the first `cut_words` of one more. Per source,
        `taken` sums to the target, rounded to a whole word.
        """
        entries = self._entries(docs)
        df = entries.withColumn("repeat", explode(sequence(lit(0), col("repeats") - 1)))
        size = col("size")
        remaining = col("left") - col("repeat") * size
        copies = col("epochs") + ((remaining > 0) & (remaining >= size)).cast("long")
        partial_words = when((remaining > 0) & (remaining < size), remaining).otherwise(
            0
        )
        return df.select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (copies * size + partial_words).alias("taken"),
            col("source").alias(self.source_column),
            copies.alias("copies"),
            partial_words.alias("cut_words"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with the columns of `docs` and one row per sampled copy.

        At most one copy per source is truncated, after the last word that fits. Each row is only
        compared with its source's cutoff, so texts are not shuffled unless there are too many
        sources to broadcast. If the cutoff falls among rows with the same source, id and text, one
        of them represents them all in the last epoch.
        """
        source, doc_id, sort_hash = self._identity()
        keyed = docs.select(
            _null_safe_key(source),
            struct(sort_hash, doc_id).alias("place"),
            struct("*").alias("row"),
        )
        cutoffs = Lookup.computed(self._cuts(docs), ["key"])
        joined = cutoffs.join(keyed, "inner", matches="members")

        pos = col("place")
        cutoff = col("cut")
        epochs = col("epochs")
        unique_at_cutoff = (pos == cutoff.place) & (cutoff.repeats == 1)
        extra_copies = (
            when(pos < cutoff.place, 1)
            .when(unique_at_cutoff, cutoff.copies)
            .otherwise(0)
        )
        sampled = joined.select(
            "row",
            (epochs + extra_copies).alias("copies"),
            when(unique_at_cutoff, cutoff.cut_words).otherwise(0).alias("cut_words"),
        )
        if not cutoffs.rows.filter(cutoff.repeats > 1).isEmpty():
            tied = joined.filter(
                (pos == cutoff.place) & (cutoff.repeats > 1)
            ).dropDuplicates(["key"])
            sampled = sampled.union(tied.select("row", "cut.copies", "cut.cut_words"))
        return self._copied(sampled)

    def _cuts(self, docs: DataFrame) -> DataFrame:
        """Return each source's row count, full epochs, and last-epoch cutoff (`cut`), if any."""
        size = col("size")
        remaining = col("left")
        repeats = col("repeats")
        exceeds_budget = remaining < size * repeats
        cutoff = struct(
            struct("draw", "id").alias("place"),
            repeats,
            when(exceeds_budget, expr("left div size"))
            .otherwise(repeats)
            .alias("copies"),
            when(exceeds_budget, remaining % size).otherwise(0).alias("cut_words"),
        )
        by_source = self._entries(docs).groupBy(_null_safe_key(col("source")))
        return by_source.agg(
            F.sum(repeats).alias("members"),
            F.max("epochs").alias("epochs"),
            F.max(when(remaining > 0, cutoff)).alias("cut"),
        )

    def _copied(self, df: DataFrame) -> DataFrame:
        """Replicate each `row` `copies` times, plus a copy truncated to `cut_words` if nonzero."""
        copies = col("copies")
        partial_words = col("cut_words")
        text = df.row[self.text_column]
        count = copies + sign(partial_words).cast("long")
        exploded = df.filter(count > 0).withColumn(
            "copy", explode(sequence(lit(1), count))
        )
        words = regexp_extract_all(
            to_valid_utf8(text), lit(WORD_WITH_LEADING_SPACE_PATTERN), 0
        )
        truncated = array_join(F.slice(words, 1, partial_words.cast("int")), "")
        text = when(col("copy") > copies, truncated).otherwise(text)
        return exploded.withColumn(
            "row", df.row.withField(self.text_column, text)
        ).select("row.*")

    def _identity(self) -> list[Column]:
        sort_hash = xxhash64(lit(self.seed), self.id_column, self.text_column)
        source = col(self.source_column)
        doc_id = col(self.id_column)
        return [source.alias("source"), doc_id.alias("id"), sort_hash.alias("draw")]

    def _entries(self, docs: DataFrame) -> DataFrame:
        """Return distinct rows with their source's full `epochs` and remaining budget (`left`)."""
        size = regexp_count(to_valid_utf8(self.text_column), lit(WORD_PATTERN)).cast(
            "long"
        )
        doc_sizes = docs.groupBy(*self._identity(), size.alias("size"))
        doc_sizes = checkpoint_frame(doc_sizes.agg(F.count("*").alias("repeats")))
        num_words = col("size") * col("repeats")
        partitioned = _partition_by_range(
            doc_sizes.withColumn("words", num_words), "source", "draw"
        )

        ranges = checkpoint_frame(
            partitioned.groupBy("source", "range").agg(F.sum("words").alias("words"))
        )
        sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
        offset = _exclusive_running_sum(
            "words", Window.partitionBy("source").orderBy("range")
        )
        range_offsets = ranges.select("source", "range", offset.alias("earlier"))
        range_offsets = _join_by_source(range_offsets, self._budgets(sources))

        local_offset = _exclusive_running_sum(
            "words", Window.partitionBy("source", "range").orderBy("draw", "id")
        )
        remaining = col("last_epoch") - col("earlier") - local_offset
        return _join_by_source(partitioned, range_offsets, "range").withColumn(
            "left", remaining
        )

    def _budgets(self, sources: DataFrame) -> DataFrame:
        weight = greatest(col("weight").cast("double"), lit(0.0))
        weighted = checkpoint_frame(self.weighing(sources).withColumn("weight", weight))
        size = col("source_size")
        cap = size * float(self.most_epochs)
        target = least(cap, col("weight") * self._words_per_weight(weighted, cap))
        budget = least(F.round(target).cast("long"), floor(cap))
        epochs = when(size > 0, call_function("div", budget, size)).otherwise(0)
        return weighted.select(
            "source",
            size,
            target.alias("target"),
            epochs.alias("epochs"),
            (budget - epochs * size).alias("last_epoch"),
        )

    def _words_per_weight(self, sources: DataFrame, cap: Column) -> float:
        """Compute words per unit weight by water-filling until no more sources reach their cap."""
        rate, prev_num_capped = 0.0, -1
        while True:
            is_capped = cap <= col("weight") * rate
            totals = sources.agg(
                F.sum("source_size").alias("all_words"),
                count_if(is_capped).alias("full"),
                F.sum(when(is_capped, cap).otherwise(0)).alias("capped_words"),
                F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
            ).first()
            if totals.full <= prev_num_capped or not totals.open_weight:
                return rate
            rate = (
                self.share * totals.all_words - totals.capped_words
            ) / totals.open_weight
            prev_num_capped = totals.full


def _partition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition `df`, add the partition id as `range`, and checkpoint to keep it stable."""
    return checkpoint_frame(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )


def _exclusive_running_sum(column: str, order) -> Column:
    cumsum = F.sum(column).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumsum - col(column)


def _null_safe_key(source: Column) -> Column:
    """Build a non-null join `key` that distinguishes the null source from all others."""
    return coalesce(concat(lit("="), source.cast("string")), lit("")).alias("key")


def _join_by_source(df: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
    """Inner join on `source` and `extra_keys` with null-safe equality."""
    key = struct("source", *extra_keys)
    lookup = lookup.withColumn("key", key).drop("source", *extra_keys)
    return df.withColumn("key", key).join(lookup, "key").drop("key")
