"""Tests for skew-safe operators against plain Python reference implementations."""

import random
import re
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count, desc, floor, lit, spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows
from voltledger.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from voltledger.operators.components import find_connected_components
from voltledger.operators.group_sizes import apply_by_group_size
from voltledger.operators.lookup import join_lookup
from voltledger.operators.ordering import (
    deduplicate_keep_last,
    rank_within_group,
    add_group_ranks,
    running_total,
    top_k_per_group,
)
from voltledger.operators.percentiles import with_pct_below
from voltledger.operators.runs import collapse_runs
from voltledger.session import session_settings


@pytest.fixture(scope="module")
def uneven() -> list[tuple[str, int, int]]:
    """Return skewed (group, score, id) rows, with about half in one group and most scores tied."""
    rng = random.Random(2)
    return [
        (rng.choice("hhhhabcd"), rng.choice([0, 0, 0, 1, 2]), i) for i in range(800)
    ]


@pytest.fixture
def rows(spark, uneven):
    return spark.createDataFrame(uneven, "group string, score int, id int")


@pytest.fixture(
    params=[1000, 200, 0], ids=["no_large_group", "one_large_group", "all_large"]
)
def any_group_limit(spark, request, either_size):
    with session_settings(spark, {MAX_GROUP_ROWS.setting: str(request.param)}):
        yield


def group_rows_worst_first(records):
    sorted_rows = sorted(records, key=lambda row: (row[0], -row[1], row[2]))
    return [
        list(members) for _, members in groupby(sorted_rows, key=lambda row: row[0])
    ]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_groups_above_row_limit_are_treated_as_large(
    spark, rows, uneven, either_size
):
    group_sizes = Counter(group for group, _, _ in uneven)
    second_largest_size = group_sizes.most_common(2)[1][1]
    with session_settings(spark, {MAX_GROUP_ROWS.setting: str(second_largest_size)}):
        result_df = apply_by_group_size(
            rows,
            ["group"],
            lambda df: df.withColumn("large", lit(False)),
            lambda df: df.withColumn("large", lit(True)),
        )
    assert collect_sorted_rows(result_df) == sorted(
        (*row, row[0] == "h") for row in uneven
    )


def test_ranks_small_groups_ascending_and_descending_in_one_shuffle(rows, capsys):
    ranked_df = add_group_ranks(rows, ["group"], {"up": ["id"], "down": [desc("id")]})
    assert get_physical_plan(ranked_df, capsys).count(") Exchange") == 1


def test_pct_below_matches_python_reference(rows, uneven, any_group_limit):
    expected = [
        (*row, 100.0 * sum(other[1] < row[1] for other in group) / len(group))
        for group in group_rows_worst_first(uneven)
        for row in group
    ]
    assert collect_sorted_rows(with_pct_below(rows, ["group"], "score")) == sorted(
        expected
    )


def test_group_ranks_match_python_reference(rows, uneven, any_group_limit):
    expected = [
        (*row, n)
        for group in group_rows_worst_first(uneven)
        for n, row in enumerate(group, 1)
    ]
    assert collect_sorted_rows(
        rank_within_group(rows, ["group"], [desc("score"), "id"])
    ) == sorted(expected)


def test_global_ranking_is_distributed_across_tasks(rows, as_if_large):
    ranked_df = rank_within_group(rows, [], ["id"])
    assert all(row.rank_no == row.id + 1 for row in ranked_df.collect())
    assert largest_task_share(ranked_df) < 0.45


@pytest.mark.parametrize("map_side_limit", ["1000", "2"])
def test_top_k_is_independent_of_map_side_limit(spark, rows, uneven, map_side_limit):
    expected = [
        (*row, n)
        for group in group_rows_worst_first(uneven)
        for n, row in enumerate(group[:3], 1)
    ]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": map_side_limit}
    ):
        assert collect_sorted_rows(
            top_k_per_group(rows, ["group"], [desc("score"), "id"], 3)
        ) == sorted(expected)


def test_running_totals_accumulate_across_partitions(rows, uneven, any_group_limit):
    expected = [
        (*row, total, sum(member[2] for member in group))
        for group in group_rows_worst_first(uneven)
        for row, total in zip(group, accumulate(member[2] for member in group))
    ]
    result_df = running_total(rows, ["group"], [desc("score"), "id"], "id")
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_deduplicate_keeps_entire_last_row_and_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, None), (None, 4, 1.0), (None, 3, 2.0)],
        "key string, at int, x double",
    )
    deduplicated_df = deduplicate_keep_last(df, ["key"], ["at"], n=count("*"))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 4, 1.0, 2),
        ("a", 2, None, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, rows, how, either_size):
    rows = rows.replace("d", None)
    lookup_df = spark.createDataFrame(
        [("h", 1), ("h", 2), ("a", 3), (None, 4)], ["group", "x"]
    )
    assert collect_sorted_rows(
        join_lookup(rows, lookup_df, ["group"], how)
    ) == collect_sorted_rows(rows.join(lookup_df, "group", how))


@pytest.mark.parametrize("even_keys", [False, True])
@pytest.mark.parametrize(("n_characters", "fits"), [(10, True), (2000, False)])
def test_broadcasts_lookup_only_within_byte_limit(
    spark, rows, capsys, n_characters, fits, even_keys
):
    lookup_df = spark.createDataFrame([("h", "x" * n_characters)], ["group", "x"])
    with session_settings(spark, {MAX_BROADCAST_BYTES.setting: "1000"}):
        joined_df = join_lookup(rows, lookup_df, ["group"], even_keys=even_keys)
    assert ("SortMergeJoin" in get_physical_plan(joined_df, capsys)) != fits


@pytest.mark.parametrize("hot_key", ["h", None])
def test_hot_key_join_is_distributed_across_tasks(spark, rows, hot_key, as_if_large):
    lookup_df = spark.createDataFrame([("h", 1), ("a", 2)], "group string, x int")
    joined_df = join_lookup(rows.replace("h", hot_key), lookup_df, ["group"], "left")
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("value", ["id / 7d", "1d"])
def test_join_distributes_duplicates_and_rows_differing_only_in_doubles(
    spark, value, as_if_large
):
    skewed_df = spark.range(2000).selectExpr("'h' AS group", f"{value} AS value")
    joined_df = join_lookup(
        skewed_df, spark.range(1).selectExpr("'h' AS group"), ["group"]
    )
    assert joined_df.count() == 2000
    assert largest_task_share(joined_df) < 0.3


def test_merges_runs_across_period_boundaries(spark, either_size):
    rng = random.Random(3)
    states = {
        key: rng.choices(["x", "y", None], [12, 1, 1], k=200) for key in "abc"
    } | {"d": ["x"]}
    expected = []
    for key, history in states.items():
        runs = [
            list(run)
            for _, run in groupby(range(len(history)), key=history.__getitem__)
        ]
        next_starts = [run[0] for run in runs[1:]] + [None]
        for run_no, (run, next_start) in enumerate(zip(runs, next_starts), 1):
            expected.append(
                (key, history[run[0]], run_no, len(run), run[0], run[-1], next_start)
            )
    df = spark.createDataFrame(
        [
            (key, position, state)
            for key in states
            for position, state in enumerate(states[key])
        ],
        "key string, at int, state string",
    )
    result_df = collapse_runs(df, ["key"], col("at"), ["state"], floor(col("at") / 5))
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_finds_connected_components_in_long_chains_and_star_graphs(spark, either_size):
    rng = random.Random(4)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 240)),
        (7, 7),
        (2, 1),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    nodes_by_root = {1: [2], 100: range(101, 160), 200: [*range(201, 240), 299]}
    assert collect_sorted_rows(components_df) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    edges_df = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        find_connected_components(edges_df, "a", "b").explain("cost")
    estimates = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert estimates and all(
        re.fullmatch(r"[0-9.]+ (B|KiB)", size) for size in estimates
    )
