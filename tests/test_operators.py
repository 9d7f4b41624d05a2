"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from rosterlake.operators import dedup, hierarchy, joins, keys, matching, regression
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_sorted_rows


def _make_skewed_df(spark, row_count):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END")
    return spark.range(row_count).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, with_salting):
    df = _make_skewed_df(spark, 3000)
    lookup = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    salted = joins.lookup_join(df, lookup, "key", how, spread_by="id")
    unsalted = df.join(lookup, "key", how)
    assert salted.columns == unsalted.columns
    assert collect_sorted_rows(salted) == collect_sorted_rows(unsalted)


def test_non_broadcast_lookup_join_distributes_hot_key_across_tasks(
    spark, without_broadcasts, without_coalescing
):
    lookup = spark.range(500).toDF("key")
    assert not joins.fits_broadcast(lookup)
    joined = joins.lookup_join(
        _make_skewed_df(spark, 1_500_000), lookup, "key", "left", spread_by="id"
    )
    rows_per_task = collect_by_key(
        joined.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert sum(rows_per_task.values()) == 1_500_000
    assert max(rows_per_task.values()) < 1_500_000 / 4


def test_only_small_tables_are_broadcastable(spark):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10**9))


def test_lookup_join_supports_composite_keys(spark, with_salting):
    df = _make_skewed_df(spark, 600).withColumn("kind", col("id") % 2)
    lookup = df.groupBy("key", "kind").count()
    joined = joins.lookup_join(
        df, lookup, ["key", "kind"], "inner", spread_by="id", counted_in="count"
    )
    key_counts = Counter(row[1:] for row in collect_sorted_rows(df))
    assert collect_sorted_rows(joined) == [
        (*row, key_counts[row[1:]]) for row in collect_sorted_rows(df)
    ]


def test_full_outer_join_all_matches_null_keys(spark):
    left = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right = make_df(spark, "key string, b int", [(None, 3), ("y", 4)])
    assert collect_by_key(
        joins.full_outer_join_all([left, right], ["key"]), "key", "a", "b"
    ) == {
        None: (1, 3),
        "x": (2, None),
        "y": (None, 4),
    }


def test_mark_first_flags_exactly_one_row_per_key_on_ties(spark):
    df = _make_skewed_df(spark, 3000).withColumn("age", col("id") % 7)
    marked = dedup.mark_first(df, ["key"], [col("age")], "first", spread_by="id")
    assert collect_sorted_rows(marked.drop("first")) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        marked.where("first"), "key", "age"
    ) == collect_sorted_rows(df.groupBy("key").min("age"))


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    # At this row count, hundreds of rows have hash bucket collisions.
    df = spark.range(500_000)
    first, second = (
        keys.assign_surrogate_keys(df.repartition(n), ["id"], "sk") for n in (1, 7)
    )
    assert first.select("sk").distinct().count() == 500_000
    assert first.exceptAll(second).isEmpty()


def test_surrogate_keys_do_not_collide_across_generations(spark):
    old, new = (
        keys.assign_surrogate_keys(spark.range(1000), ["id"], "sk", n) for n in (0, 1)
    )
    assert old.join(new, "sk").isEmpty()


def _make_edge_case_hierarchy():
    """Build a 70-node chain, cycles of varying length with tails, a dangling parent and a random forest."""
    rng = random.Random(3)
    parents = {node: node - 1 if node else None for node in range(70)}
    for start, cycle_len, tail_len in [
        (100, 1, 0),
        (200, 2, 3),
        (300, 8, 40),
        (400, 13, 1),
    ]:
        parents.update(
            {
                start + offset: start + offset - 1
                for offset in range(cycle_len + tail_len)
            }
        )
        parents[start] = start + cycle_len - 1
    parents.update({500: 999_999, 501: 500})
    for node in range(600, 800):
        parents[node] = rng.choice([5, rng.choice(list(parents))])
    return parents


def _ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]]


def test_trace_to_root_matches_naive_traversal(spark):
    parents = _make_edge_case_hierarchy()
    expected = {}
    for node in parents:
        path, next_parent = _ancestor_path(node, parents)
        if next_parent in path:
            expected[node] = ("cycle", None, None, next_parent == node)
        else:
            status = "complete" if next_parent is None else "broken"
            expected[node] = (status, path[-1], len(path) - 1, False)
    traced = hierarchy.trace_to_root(
        make_df(spark, "node int, parent int", parents.items())
    )
    assert (
        collect_by_key(traced, "node", "status", "top", "depth", "in_cycle") == expected
    )


def test_subtree_totals_equal_sums_over_all_descendants(spark):
    parents = _make_edge_case_hierarchy()
    expected = defaultdict(lambda: (0, 0))
    for node in parents:
        path, next_parent = _ancestor_path(node, parents)
        for distance, ancestor in enumerate([] if next_parent in path else path):
            total, height = expected[ancestor]
            expected[ancestor] = (total + node, max(height, distance))
    nodes = make_df(spark, "node int, parent int", parents.items()).withColumn(
        "size", col("node")
    )
    assert (
        collect_by_key(
            hierarchy.subtree_totals(nodes, ["size"]), "node", "size", "height"
        )
        == expected
    )


def test_grouped_regression_matches_numpy_and_is_null_for_degenerate_groups(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(1, 6, size=(200, 3)).astype(float)
    y = x @ [0.5, -1.0, 2.0] + rng.normal(size=200)
    groups = {
        "regular": np.column_stack([x, y]),
        "collinear": np.column_stack([x[:, :2], x[:, 0] / 3 + x[:, 1], y]),
        "constant feature": np.column_stack([x[:, :2], np.full(200, 10 / 3), y]),
        "constant target": np.column_stack([x, np.full(200, 7 / 3)]),
        "too few rows": np.column_stack([x, y])[:3],
    }
    rows = [(name, *row) for name, matrix in groups.items() for row in matrix.tolist()]
    df = make_df(
        spark, "name string, a double, b double, c double, y double", rows
    ).repartition(4)
    fitted = regression.fit_per_group(df, ["name"], ["a", "b", "c"], "y")
    fits = collect_by_key(fitted, "name", "intercept", "a", "b", "c", "r_squared")

    coefficients, residual, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), x]), y, rcond=None
    )
    assert fits.pop("regular") == pytest.approx(
        [*coefficients, 1 - residual[0] / 200 / y.var()], 1e-9
    )
    assert set(fits.values()) == {(None,) * 5}


def test_match_fifo_pairs_same_dates_as_reference_queue(spark):
    rng = random.Random(11)
    events = {
        event_id: (date(2024, 1, 1) + timedelta(rng.randrange(160)), rng.choice("aaab"))
        for event_id in range(400)
    }
    queues, expected = defaultdict(list), Counter()
    for day, is_later, block in sorted(
        (day, n % 2, block) for n, (day, block) in events.items()
    ):
        queues[block] = [opened for opened in queues[block] if (day - opened).days <= 5]
        if not is_later:
            queues[block].append(day)
        elif queues[block]:
            expected[(queues[block].pop(0), block), (day, block)] += 1

    rows_with_nulls = [(1000, None, "a"), (1001, date(2024, 2, 1), None)]
    event_rows = [(event_id, *event) for event_id, event in events.items()]
    df = make_df(spark, "id int, day date, block string", event_rows + rows_with_nulls)
    matched = matching.match_fifo(
        df.where("id % 2 = 0"), df.where("id % 2 = 1"), ["block"], max_gap_days=5
    )
    pairs = collect_by_key(matched, "earlier_id", "later_id")
    assert len(set(pairs.values())) == len(pairs)
    assert (
        Counter((events[earlier], events[later]) for earlier, later in pairs.items())
        == expected
    )
