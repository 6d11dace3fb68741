"""Tests for the skew-handling operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from tests.comparing import get_physical_plan, values
from tests.conftest import settings_changed
from tests.events import at, day
from tillworks.operators.components import find_component_roots
from tillworks.operators.data_tests import ModelTests
from tillworks.operators.frames import literal_frame
from tillworks.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from tillworks.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningTotal,
)
from tillworks.operators.parity import (
    LoadOutput,
    compare_outputs,
    compute_fingerprint,
    find_drift_by_key,
)
from tillworks.operators.percentiles import exact_percentiles
from tillworks.operators.skew import HotKeys, salted_join
from tillworks.operators.temporal import as_of_join, count_nearby


def skewed_keys(count: int, rng: random.Random) -> list[str]:
    """Generate skewed keys: one third "hot", one sixth empty strings, and the rest rare values."""
    rare_keys = (f"rare-{rng.randrange(count // 6)}" for _ in range(count // 2))
    return ["hot"] * (count // 3) + [""] * (count // 6) + list(rare_keys)


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_counts) / sum(partition_counts)


@pytest.mark.usefixtures("as_if_huge")
def test_detects_only_hot_keys(spark):
    keys = skewed_keys(300, random.Random(0))
    df = literal_frame(spark, [(key,) for key in keys], "key string")
    assert values(HotKeys.find(df, ["key"]).values, "key") == ["", "hot"]
    assert HotKeys.find(df.filter("key LIKE 'rare%'"), ["key"]).values is None
    assert HotKeys.find(df, ["key"], distinct=True).values is None
    assert HotKeys.find(df.limit(0), ["key"]).values is None


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    keys = [*skewed_keys(120, random.Random(1)), None]
    df = literal_frame(
        spark, [(key, len(key or "")) for key in keys], "key string, size int"
    )
    lookup_df = df.filter("key != '' AND key NOT LIKE '%1'").groupBy("key").count()
    assert values(salted_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_supports_map_columns(spark):
    df = spark.range(50).select(
        lit("hot").alias("key"), create_map("id", "id").alias("tags")
    )
    lookup_df = literal_frame(spark, [("hot", 1)], "key string, found int")
    assert values(salted_join(df, lookup_df, ["key"], "inner"), "found") == [1] * 50


@pytest.mark.usefixtures("as_if_huge")
def test_single_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(4000).select(lit("hot").alias("key"), "id")
    null_keys_df = df.withColumn("key", when(col("id") == 0, "hot"))
    lookup_df = literal_frame(spark, [("hot", 1)], "key string, found int")
    scanned_df = OrderedGroups.of(df, ["key"], ["id"]).scan(n=RunningTotal(lit(1))).rows
    # Disable AQE, which would coalesce these small partitions back into one.
    with settings_changed(spark, {"spark.sql.adaptive.enabled": False}):
        assert max_partition_share(salted_join(df, lookup_df, ["key"], "left")) < 0.5
        assert (
            max_partition_share(salted_join(null_keys_df, lookup_df, ["key"], "left"))
            < 0.5
        )
        assert max_partition_share(scanned_df.filter("n > 0")) < 0.5


def test_lookup_is_broadcast_only_within_size_threshold(spark, request):
    keys_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(keys_df, ["id"]).join(spark.range(99), "left_semi")
    )
    request.getfixturevalue("as_if_huge")
    assert "Broadcast" not in get_physical_plan(
        Lookup(keys_df, ["id"]).join(spark.range(99), "left_semi")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size_type", ["int", "long"])
def test_large_lookup_join_matches_standard_join(spark, how, size_type):
    keys = [*skewed_keys(240, random.Random(7)), None]
    df = literal_frame(
        spark, [(key, len(key or "")) for key in keys], "key string, size int"
    )
    lookup_df = (
        df.filter("key NOT LIKE '%1'")
        .groupBy("key", col("size").cast(size_type))
        .count()
    )
    with settings_changed(spark, {BROADCAST_BYTES_SETTING: 200}):
        joined_df = Lookup.computed(lookup_df, ["key", "size"]).join(df, how)
    assert values(joined_df) == values(df.join(lookup_df, ["key", "size"], how))


@pytest.mark.usefixtures("either_size")
def test_ordered_scans_match_python_reference(spark):
    rng = random.Random(2)
    rows = [
        (key, step, rng.randint(-5, 5), rng.choice([None] * 9 + [step]))
        for step, key in enumerate(skewed_keys(240, rng))
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group, total, previous_mark = list(group), 0, None
        for (_, step, change, mark), next_row in itertools.zip_longest(
            group, group[1:]
        ):
            total += change
            expected.append((step, total, previous_mark, next_row and next_row[1]))
            previous_mark = previous_mark if mark is None else mark

    df = literal_frame(spark, rows, "key string, step int, change int, mark int")
    scanned = OrderedGroups.of(df, ["key"], ["step"]).scan(
        total=RunningTotal(col("change")),
        mark_before=PreviousValue(col("mark")),
        next_step=NextValue(col("step")),
    )
    assert values(scanned.rows, "step", "total", "mark_before", "next_step") == sorted(
        expected
    )


@pytest.mark.usefixtures("either_size")
def test_as_of_join_matches_linear_search(spark):
    rng = random.Random(3)
    probes, states = (
        [
            (n, key, at(minutes=rng.randrange(30)))
            for n, key in enumerate(skewed_keys(90, rng))
        ]
        for _ in range(2)
    )

    def get_state_as_of(key, time):
        candidates = [
            (since, n)
            for n, state_key, since in states
            if state_key == key and since <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        literal_frame(spark, probes, "probe int, key string, time timestamp"),
        literal_frame(spark, states, "state int, key string, since timestamp"),
        ["key"],
        "time",
        ["since", "state"],
    )
    assert values(joined_df, "probe", "state") == [
        (n, get_state_as_of(*rest)) for n, *rest in probes
    ]


@pytest.mark.usefixtures("either_size")
def test_count_nearby_matches_pairwise_count(spark):
    rng = random.Random(4)
    tolerance = timedelta(minutes=30)
    probes, events = (
        [(key, at(minutes=10 * rng.randrange(60))) for key in skewed_keys(90, rng)]
        for _ in range(2)
    )
    expected = []
    for key, time in sorted(set(probes)):
        matches = [
            ts
            for event_key, ts in events
            if event_key == key and abs(ts - time) <= tolerance
        ]
        expected.append((key, time, len(matches), min(matches, default=None)))
    input_dfs = (
        literal_frame(spark, rows, "key string, time timestamp")
        for rows in (probes, events)
    )
    assert values(count_nearby(*input_dfs, ["key"], "time", tolerance)) == expected


@pytest.mark.usefixtures("either_size")
def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "crowded": [10**9 + rng.randrange(1000) for _ in range(300)],
        "equal": [7] * 50,
        "single": [-3],
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.randrange(16) for _ in range(101)],
    }
    rows = [(name, value) for name, samples in groups.items() for value in samples]
    quantiles = {"least": 0, "median": 0.5, "high": 0.99, "greatest": 1}
    result_df = exact_percentiles(
        literal_frame(spark, rows, "name string, value long"),
        ["name"],
        "value",
        quantiles,
    )
    assert {name: percentiles for name, *percentiles in values(result_df)} == {
        name: pytest.approx(
            list(np.quantile(samples, list(quantiles.values()))), rel=1e-12
        )
        for name, samples in groups.items()
    }


@pytest.mark.usefixtures("either_size")
def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(6)
    path_nodes = rng.sample(range(100, 120), 20)
    edges = [
        *itertools.pairwise(path_nodes),
        *((250, n) for n in range(200, 240)),
        (300, 300),
    ]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    roots_df = find_component_roots(
        literal_frame(spark, edges, "one int, other int"), "one", "other"
    )
    assert dict(values(roots_df)) == {
        node: min(members)
        for node, members in component_by_node.items()
        if node != min(members)
    }


def test_data_tests_count_each_duplicate_key_once(spark):
    rows = [("a", 1), ("a", None), ("a", 2), ("b", None), ("A", 3)]
    model_df = literal_frame(spark, rows, "id string, amount int")
    tests = ModelTests("model", grain=("id",), not_null=("id", "amount"))
    assert values(tests.run(model_df).drop("model")) == [
        ("not_null_amount", 5, 2, False),
        ("not_null_id", 5, 0, True),
        ("unique_id", 5, 1, False),
    ]
    assert values(tests.repeated_keys(model_df)) == [("a", 3)]
    assert Counter(values(tests.run(model_df.limit(0)), "passed")) == {True: 3}


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_checksum(*rows):
        return values(compute_fingerprint(literal_frame(spark, rows, "a int, b int")))

    assert compute_checksum((1, None), (2, 2)) == compute_checksum((2, 2), (1, None))
    assert compute_checksum((1, None)) != compute_checksum((None, 1))


def test_parity_detects_row_differences_when_totals_match(spark):
    def make_output(records, rejected_days):
        return LoadOutput(
            literal_frame(spark, records, "day date, note string, units int"),
            literal_frame(
                spark, [(rejected_day,) for rejected_day in rejected_days], "day date"
            ),
        )

    common_rows = [(day(0), None, 1)] * 2
    baseline = make_output([*common_rows, (day(1), "a", 1), (day(1), "b", 2)], [None])
    candidate = make_output([*common_rows, (day(1), "a", 2), (day(1), "b", 1)], [])
    assert values(compare_outputs(baseline, candidate, ["day"], "units")) == [
        (None, 0, 0, 0, 0, 1, 0, 0, 0, False),
        (day(0), 2, 2, 2, 2, 0, 0, 0, 0, True),
        (day(1), 2, 2, 3, 3, 0, 0, 2, 2, False),
    ]


def test_drift_classifies_differences_by_key(spark):
    stored_df, rebuilt_df = (
        literal_frame(spark, rows, "key string, sales int")
        for rows in (
            [("a", 1), ("b", 1), ("c", None)],
            [("b", 2), ("c", None), ("d", 1)],
        )
    )
    assert values(find_drift_by_key(stored_df, rebuilt_df, ["key"], ["sales"])) == [
        ("a", "STALE", 1, None),
        ("b", "DIFFERENT", 1, 2),
        ("d", "MISSING", None, 1),
    ]
