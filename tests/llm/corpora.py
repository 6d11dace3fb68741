"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.frames import literal_frame

# Common edge cases: null, blank, non-Latin scripts, control characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  two  spaces ▁ and a mark\u00a0\u2028 ",
    "İSTANBUL ΟΔΟΣ J\u030c e\u0301 \u212a ǅ ß",
    "漢字かな交じり文" * 9 + " 🧪🧪 \ufeff\x00\x01",
    "It's DON'T we'll... a.b,c!? <|endoftext|> <|ENDOFTEXT|> <s> 3.14",
    "a" * 5000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id node key size weight score kept rank range tile bucket words spans ids label labels file "
    "vector taken target host _key _take _copy _spans _candidates _salt"
).split()


def prose(seed: int, words: int) -> str:
    """Generate a reproducible text of `words` random lowercase words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text) rows with conflicting columns added."""
    return with_conflicting_columns(
        literal_frame(spark, list(rows), "doc_id long, text string").repartition(3)
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    """Create a multi-partition DataFrame of (id, vector) rows with conflicting columns added."""
    df = literal_frame(
        spark, list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df.repartition(3))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
