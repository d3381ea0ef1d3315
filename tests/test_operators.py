"""Test generic operators against brute force on skewed data across several partitions."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    md5,
    spark_partition_id,
)

from landfall.operators.aggregates import count_by, histogram_percentiles
from landfall.operators.asof import build_monthly_timelines, value_as_of
from landfall.operators.cubes import cube_counts
from landfall.operators.graphs import connected_components, resolve_successor_chains
from landfall.operators.joins import KeyFilter, Lookup, doubly_salted_join, salted_join
from landfall.operators.keys import add_surrogate_key
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.operators.sampling import stratified_sample
from landfall.operators.sequences import SkewAwareWindow
from landfall.operators.similar_names import find_similar_names
from landfall.operators.skew import find_hot_keys
from tests.comparison import collect_sorted_rows
from tests.plans import get_physical_plan
from tests.tables import make_dataframe


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame where 40% of rows have key 0 and 20% have a null key."""
    rng = random.Random(0)
    keys = [0] * 400 + [None] * 200 + [rng.randrange(1, 200) for _ in range(400)]
    rng.shuffle(keys)
    rows = [(i, key, rng.choice([None, 1, 2, 30])) for i, key in enumerate(keys)]
    return make_dataframe(strained, "id bigint, key bigint, value bigint", rows)


def test_hot_keys_are_detected_only_in_skewed_data(skewed):
    hot_df = skewed.filter(find_hot_keys(skewed, ["key"]))
    assert {row.key for row in hot_df.collect()} == {0, None}
    assert find_hot_keys(skewed, ["id"]) is None
    assert find_hot_keys(skewed.limit(0), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_df = make_dataframe(
        strained, "key int, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        salted_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(strained, skewed):
    joined_df = salted_join(
        skewed, make_dataframe(strained, "key bigint", [(0,)]), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 400 and max(partition_sizes.values()) < 250


@pytest.mark.parametrize("left_keys", [[0, 5], [0] * 30 + [5] * 30])
def test_doubly_salted_join_distributes_right_side_hot_key(strained, skewed, left_keys):
    left_df = make_dataframe(strained, "n int, key bigint", list(enumerate(left_keys)))
    joined_df = doubly_salted_join(left_df, skewed, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(skewed, "key")
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_lookup_is_broadcast_only_within_threshold(spark, strained):
    no_auto_broadcast_session = spark.newSession()
    no_auto_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for session, is_broadcast in ((no_auto_broadcast_session, True), (strained, False)):
        joined_df = Lookup.of(session.range(10)).attach(session.range(100), ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_key_filter_has_no_false_negatives_and_few_false_positives(strained, skewed):
    keys_df = make_dataframe(strained, "key bigint", [(0,), (None,), (7,), (7,)])
    candidates_df, unmatched_df = KeyFilter.of(keys_df, ["key"]).split(skewed)
    assert {row.key for row in candidates_df.collect()} - {7} == {0, None}
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(skewed)
    assert unmatched_df.filter("key IN (0, 7) OR key IS NULL").isEmpty()


def test_pushdown_barrier_prevents_inlining_expression_into_filter(spark):
    df = select_with_pushdown_barrier(
        spark.range(9), md5(col("id").cast("string")).alias("digest")
    )
    assert (
        get_physical_plan(df.filter("digest > 'a' AND digest < 'c'")).count("md5(") == 1
    )


def test_surrogate_keys_are_gapless_and_stable(skewed):
    keyed_df = add_surrogate_key(skewed.repartition(7), "n", start=11, step=2)
    assert [row[0] for row in collect_sorted_rows(keyed_df)] == list(range(11, 2011, 2))
    assert collect_sorted_rows(keyed_df) == collect_sorted_rows(keyed_df.select("*"))


def test_surrogate_keys_follow_requested_sort_order(skewed):
    keys = [
        key
        for _, key in collect_sorted_rows(
            add_surrogate_key(skewed.select("key").dropna(), "n", ["key"])
        )
    ]
    assert keys == sorted(keys) and len(keys) == 800


def test_range_partitioned_window_matches_standard_window(skewed):
    df = skewed.filter("key IS NOT NULL").withColumn("one", lit(1))
    window = SkewAwareWindow(
        "key", ["id"], {"before": "value"}, {"after": "value"}, {"place": "one"}
    )
    assert collect_sorted_rows(
        window.over(df, find_hot_keys(df, ["key"]))
    ) == collect_sorted_rows(window.over(df, None))


def test_histogram_percentiles_do_not_interpolate(spark):
    df = make_dataframe(
        spark, "key int, v int", [(1, v) for v in [None, *range(1, 11)]] + [(2, None)]
    )
    histogram_df = count_by(df, "key", "v")
    actual_df = histogram_percentiles(
        histogram_df, ["key"], "v", {"a": 50, "b": 90, "c": 91}
    )
    assert collect_sorted_rows(actual_df) == [(1, 5, 9, 10), (2, None, None, None)]


def test_cube_counts_match_spark_cube(skewed):
    df = skewed.selectExpr("string(id % 13) AS a", "string(id % 10) AS b", "key")
    dimensions = {"a": [str(i) for i in range(13)], "b": [str(i) for i in range(10)]}
    expected_df = df.cube("a", "b").agg(count("*"), count_distinct("key")).fillna("all")
    assert collect_sorted_rows(
        cube_counts(df, dimensions, "key")
    ) == collect_sorted_rows(expected_df)


def test_as_of_lookup_uses_latest_month_on_or_before_date(spark):
    values = [(1, date(2015, 11, 1), 10), (1, date(2016, 2, 1), 20)]
    expected = {
        None: None,
        date(2015, 10, 31): None,
        date(2015, 11, 1): 10,
        date(2016, 1, 31): 10,
        date(2016, 2, 15): 20,
        date(2199, 1, 1): 20,
    }
    monthly_df = make_dataframe(spark, "key int, month date, v int", values)
    timelines_df = build_monthly_timelines(monthly_df, "key", "month")
    joined_df = make_dataframe(
        spark, "key int, day date", [(1, day) for day in expected]
    ).join(timelines_df, "key")
    assert dict(joined_df.select("day", value_as_of("day")["v"]).collect()) == expected


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(skewed):
    df = skewed.fillna({"key": -1})
    sample = collect_sorted_rows(stratified_sample(df, "key", "id", one_in=7))
    stratum_sizes = Counter(row.key for row in df.collect())
    assert Counter(key for _, key, _, _ in sample) == {
        key: -(-n // 7) for key, n in stratum_sizes.items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(1000)
    assert (
        collect_sorted_rows(
            stratified_sample(df.orderBy("value"), "key", "id", one_in=7)
        )
        == sample
    )


def compute_expected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: root for node, root in labels.items() if node != root}


def test_connected_components_of_long_chain_hub_and_small_groups(spark, strained):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 150)
    edges = (
        list(zip(chain, chain[1:])) + [(2500, i) for i in range(2000, 2400)] + [(9, 9)]
    )
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    actual_df = connected_components(
        make_dataframe(strained, "a bigint, b bigint", edges)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        compute_expected_components(edges).items()
    )

    string_edges = [(f"é{a}", f"é{b}") for a, b in edges]
    actual_df = connected_components(
        make_dataframe(spark, "a string, b string", string_edges)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        compute_expected_components(string_edges).items()
    )


def test_successor_chains_resolve_at_any_depth_and_cycles_return_null(spark):
    edges = [(i, i + 1) for i in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (103, 103),
    ]
    expected = [(i, 70, 70 - i) for i in range(70)] + [
        (i, None, None) for i in range(100, 104)
    ]
    assert (
        collect_sorted_rows(
            resolve_successor_chains(make_dataframe(spark, "a int, b int", edges))
        )
        == expected
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, y in enumerate(b, 1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (x != y)
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_find_similar_names_returns_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(2)
    left, right = (
        {"".join(rng.choices("abé😀", k=rng.randrange(13))) for _ in range(200)}
        for _ in range(2)
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    input_dfs = (
        make_dataframe(spark, "text string", [(name,) for name in names])
        for names in (left, right)
    )
    expected = sorted(pair for pair in all_pairs if pair[2] <= max_edits)
    assert collect_sorted_rows(find_similar_names(*input_dfs, max_edits)) == expected
