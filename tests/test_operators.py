"""Test that the skew-safe operators match the standard joins and window functions they replace."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, percentile

from laplake.operators import profiling
from laplake.operators.components import connected_components
from laplake.operators.keys import find_approximate_keys
from laplake.operators.lookup import join_lookup, with_group_aggregates
from laplake.operators.moments import correlations, grouped_moments
from laplake.operators.quality import (
    ForeignKey,
    InRange,
    NotNull,
    UniqueKey,
    check_quality,
)
from laplake.operators.quantiles import exact_quantiles
from laplake.operators.ranking import sort_and_rank
from laplake.operators.salting import LEFT_SALTS, RIGHT_SALTS, salted_join
from laplake.operators.sequences import (
    number_runs,
    with_preceding_aggregate,
    with_previous,
)
from laplake.sources.tables import literal_table
from tests.support.compare import (
    assert_same_rows,
    get_final_plan,
    largest_partition_fraction,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def series(spark):
    """Return groups with negative and positive positions that populate some blocks and skip others."""
    rng = random.Random(5)
    boundary_positions = [-65_537, -65_536, -1, 0, 65_535, 65_536, 2**32 - 1]
    rows = [
        (key, position, rng.choice([None, 1, 1, 2, -70_000, rng.randrange(10**6)]))
        for key, size in [("hot", 300), ("thin", 5), ("edges", 0)]
        for position in {
            *boundary_positions,
            *rng.sample(range(-500_000, 900_000), size),
        }
    ]
    rows += [("single", 7, 7), ("blank", 1, None)]
    return literal_table(
        spark, rows, "key string, position long, value int"
    ).repartition(3)


def test_join_salted_on_both_sides_matches_standard_join(spark, series):
    right_df = series.toDF("key", "other_position", "other_value")
    schema = f"key string, {LEFT_SALTS} long, {RIGHT_SALTS} long"
    hot_keys_df = literal_table(
        spark, [("hot", 3, 4), ("thin", 1, 50), ("absent", 2, 2)], schema
    )
    assert_same_rows(
        salted_join(series, right_df, ["key"], hot_keys_df),
        series.join(right_df, "key"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_join_matches_standard_join(spark, settings, series, how, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    tags = [(1, "a"), (1, "b"), (7, None), (None, "c")]
    lookup_df = literal_table(spark, tags, "value int, tag string")
    assert_same_rows(
        join_lookup(series, lookup_df, ["value"], how),
        series.join(lookup_df, "value", how),
    )


def test_lookup_broadcast_depends_on_actual_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(1000)
    narrow_df, wide_df = (
        spark.range(100).withColumn("text", lit("x" * size)) for size in (1, 1000)
    )
    assert "SortMergeJoin" not in get_final_plan(join_lookup(df, narrow_df, ["id"]))
    assert "SortMergeJoin" in get_final_plan(join_lookup(df, wide_df, ["id"]))


def test_lookup_join_avoids_skew_on_hot_key_with_identical_rows(spark, settings):
    settings(NO_BROADCAST | NO_COALESCING)
    skewed_df = spark.range(0, 60_000, 1, 40).selectExpr("if(id % 2 = 0, 0, id) AS id")
    assert largest_partition_fraction(skewed_df.join(spark.range(60_000), "id")) > 0.5
    assert (
        largest_partition_fraction(join_lookup(skewed_df, spark.range(60_000), ["id"]))
        < 0.3
    )


def test_group_aggregates_match_window_function(series):
    expected_df = series.withColumn(
        "top", F.max("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_aggregates(series, ["key"], F.max("value").alias("top")), expected_df
    )


def test_with_previous_matches_lag_and_lead(series):
    window = Window.partitionBy("key").orderBy("position")
    lag_df = with_previous(series, ["key"], "position", other="value")
    lead_df = with_previous(series, ["key"], -col("position"), other="value")
    assert_same_rows(lag_df, series.withColumn("other", lag("value").over(window)))
    assert_same_rows(lead_df, series.withColumn("other", lead("value").over(window)))


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_preceding_aggregate_matches_running_window(series, aggregate):
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregate(
        series, ["key"], "position", aggregate, "value", "so_far"
    )
    assert_same_rows(
        actual_df, series.withColumn("so_far", aggregate("value").over(window))
    )


def test_runs_continue_across_blocks(spark):
    labels = ["a", "a", None, "a", "b", "b", "b", None, None, "a"]
    rows = [(1, 40_000 * i, label) for i, label in enumerate(labels)]
    df = literal_table(spark, rows, "key int, position long, label string")
    runs_df = number_runs(df, ["key"], "position", "label", "run").orderBy("position")
    assert [row.run for row in runs_df.collect()] == [1, 1, 2, 3, 3, 3, 4]


@pytest.mark.parametrize(
    "keys, order", [([], ["key", "value"]), (["key"], ["value"]), ([], ["key"])]
)
def test_ranking_matches_window_rank_and_sorts_output(series, keys, order):
    ranked_df = sort_and_rank(series, keys, order, "rank")
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    assert_same_rows(ranked_df, series.withColumn("rank", rank))
    columns = [*keys, *order]
    sorted_rows = series.select(*columns).orderBy(*columns).collect()
    assert [
        tuple(row[name] for name in columns) for row in ranked_df.collect()
    ] == sorted_rows


def test_ranking_avoids_skew_on_tied_values(spark):
    skewed_df = spark.range(0, 40_000, 1, 40).selectExpr("if(id % 2 = 0, 0, id) AS id")
    assert (
        largest_partition_fraction(sort_and_rank(skewed_df, [], ["id"], "rank")) < 0.25
    )


@pytest.mark.parametrize("hot_group_rows", [0, 20, 1000])
def test_exact_quantiles_match_builtin_percentile(series, hot_group_rows):
    fractions = {"least": 0.0, "lower": 0.25, "median": 0.5, "most": 1.0}
    percentile_exprs = (
        percentile("value", fraction).alias(name)
        for name, fraction in fractions.items()
    )
    expected_df = series.dropna().groupBy("key").agg(*percentile_exprs)
    assert_same_rows(
        exact_quantiles(series, ["key"], "value", fractions, hot_group_rows),
        expected_df,
    )


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, links_per_task):
    shuffled_nodes = random.Random(3).sample(range(100, 200), 100)
    chains = [list(range(-20, 40)), shuffled_nodes, [300, 301, 302, 300]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(400, 450)] + [(500, 500), (301, 300)]
    components = [*chains, [999, *range(400, 450)]]
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }
    roots_df = connected_components(
        literal_table(spark, edges, "a long, b long"), "a", "b", links_per_task
    )
    assert sorted(roots_df.collect()) == sorted(expected)


def test_moments_are_numerically_stable_and_mergeable(spark):
    rng = np.random.default_rng(0)
    data = np.column_stack(
        [1e9 + rng.normal(size=90), rng.normal(size=90), np.full(90, 0.1)]
    )
    rows = [(i % 3, *values) for i, values in enumerate(data.tolist())]
    df = literal_table(spark, rows, "part int, far double, near double, fixed double")
    first, second, third = grouped_moments(df, df.columns[1:], col("part")).values()
    merged = first + second + third
    assert merged.scatter / 90 == pytest.approx(np.cov(data.T, bias=True), abs=1e-6)
    assert merged.scatter[2, 2] == 0
    corr_by_pair = {
        row[:2]: row.correlation for row in correlations(df, df.columns[1:]).collect()
    }
    assert corr_by_pair["far", "near"] == pytest.approx(
        np.corrcoef(data[:, :2].T)[0, 1]
    )
    assert corr_by_pair["far", "fixed"] is None


@pytest.mark.parametrize("required_pct", [50, 99, 100])
def test_approximate_keys_match_exhaustive_search(spark, required_pct):
    rng = random.Random(required_pct)
    domains = [[None, *range(size)] for size in (1, 4, 15, 40, 300)]
    rows = {tuple(map(rng.choice, domains)) for _ in range(400)}
    distinct_counts = {
        key: len({tuple(row[i] for i in key) for row in rows})
        for size in range(1, 6)
        for key in combinations(range(5), size)
    }
    approx_keys = [
        key
        for key, count in distinct_counts.items()
        if count * 100 >= len(rows) * required_pct
    ]
    minimal_keys = [
        key
        for key in approx_keys
        if not any(set(other) < set(key) for other in approx_keys)
    ]
    df = literal_table(spark, [*rows, *rows], "a int, b int, c int, d int, e int")
    expected = [
        (",".join("abcde"[i] for i in key), distinct_counts[key], len(rows))
        for key in minimal_keys
    ]
    assert sorted(find_approximate_keys(df, required_pct).collect()) == sorted(expected)


def test_quality_rules_count_violations(spark):
    laps = [(1, "5"), (1, "5"), (2, "\\N"), (7, "11"), (None, "x"), (None, "x")]
    cars = [("red", 1), ("blue", 2), ("twin", 2)]
    tables = {
        "laps": literal_table(spark, laps, "`car.id` long, lap string"),
        "cars": literal_table(spark, cars, "name string, id long"),
    }
    rules = [
        NotNull("laps", "lap"),
        InRange("laps", "lap", 0.5, 10),
        UniqueKey("laps", ("car.id", "lap")),
        ForeignKey("laps", "car.id", "cars", "id"),
    ]
    report = {row.rule_kind: row[3:] for row in check_quality(tables, rules).collect()}
    expected_violations = {
        "not_null": 1,
        "in_range": 3,
        "unique_key": 4,
        "foreign_key": 1,
    }
    assert report == {kind: (6, count) for kind, count in expected_violations.items()}


def test_profiling_accepts_arbitrary_column_names(spark):
    df = literal_table(
        spark, [("9", 1), ("10", 1), (" ", None)], "value string, `a.b c` int"
    )
    assert sorted(profiling.text_profile({"odd": df}).collect()) == [
        ("odd", "a.b c", 3, 1, 1, "1", "1", 1),
        ("odd", "value", 3, 1, 2, "10", "9", 2),
    ]
