"""Check the generic operators against brute-force results on adversarial inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebox.operators import graphs
from scorebox.operators.fixed_point import fixed_point
from scorebox.operators.markov import solve_expected_rewards
from scorebox.operators.neighbours import nearest_neighbours
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.relational import null_safe_join, with_rank
from scorebox.sources.filesystem import list_names
from scorebox.sources.scratch import get_checkpoint_dir
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows, settings


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_null_safe_join_matches_null_keys(spark):
    left = frame(spark, [(None, 1), ("", 2)], "key STRING, a INT")
    right = frame(spark, [(None, 3), ("x", 4)], "key STRING, b INT")
    joined = null_safe_join(left, right, ["key"], "full")
    assert_same_rows(joined, [(None, 1, 3), ("", 2, None), ("x", None, 4)])


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = frame(spark, [("g", 5), ("g", 5), ("g", 7), (None, 9)], "key STRING, cost INT")
    ranked = with_rank(df, "rank", ["key"], F.col("cost"))
    assert_same_rows(ranked, [("g", 5, 1), ("g", 5, 1), ("g", 7, 3), (None, 9, 1)])


def test_running_totals_and_lag_values_carry_across_partitions(spark, many_slices):
    rng = random.Random(1)
    keys = [None] * 150 + ["hot"] * 400 + [f"rare {n}" for n in range(25)] * 2
    rows = [
        (key, position, rng.choice([None, -1, 2])) for position, key in enumerate(keys)
    ]
    expected, totals, previous = [], {}, {}
    for key, position, amount in rows:
        totals[key] = totals.get(key, 0) + (amount or 0)
        expected.append((key, position, amount, previous.get(key), totals[key]))
        previous[key] = amount
    rng.shuffle(rows)

    groups = OrderedGroups.of(
        frame(spark, rows, "key STRING, at INT, n INT"), ["key"], ["at"]
    )
    result = groups.with_previous(before=F.col("n")).with_running_totals(
        total=F.col("n")
    )

    assert_same_rows(result.rows, expected)
    hot_key_partitions = (
        groups.rows.where("key = 'hot'").select(F.spark_partition_id()).distinct()
    )
    assert hot_key_partitions.count() >= 4


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(100)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2), (-6, -5)]
    resolved = graphs.follow_pointers(
        frame(spark, chain + cycles, "node INT, target INT")
    )
    expected = [(n, 100, 100 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert_same_rows(resolved, expected)


def test_connected_components_on_shuffled_path_star_and_isolated_node(spark):
    path = random.Random(1).sample(range(100), 100)
    star = [(299, leaf) for leaf in range(200, 299)]
    edges = frame(spark, [*itertools.pairwise(path), *star, (300, 300)], "a INT, b INT")
    expected = [(node, node // 100 * 100) for node in [*path, *range(200, 301)]]
    assert_same_rows(graphs.connected_components(edges), expected)


def test_shortest_distances_through_shared_groups(spark):
    chain = [(node, group) for group in range(6) for node in (group, group + 1)]
    members = frame(
        spark, [*chain, (0, 9), (2, 9), (7, 9), (8, 10)], "node INT, `group` INT"
    )
    distances = graphs.distances_through_groups(
        members, frame(spark, [(0,)], "node INT")
    )
    assert dict(collect_rows(distances)) == {
        0: 0,
        1: 1,
        2: 1,
        7: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
    }


def test_fixed_point_accelerates_slow_convergence(spark):
    step_inputs = []

    def step(values):
        step_inputs.append(values)
        return values.selectExpr("node", "(1 - pow(10, -node)) * value + 1 AS value")

    initial_values = frame(
        spark, [(1, 0.0), (2, 0.0), (3, 0.0)], "node INT, value DOUBLE"
    )
    solution = fixed_point(initial_values, step)
    assert dict(collect_rows(solution)) == pytest.approx({1: 10, 2: 100, 3: 1000})
    assert len(step_inputs) < 25


def test_expected_rewards_with_self_loop_and_cycle(spark):
    transitions = [(0, 0, 1, 2), (0, 1, 3, 6), (1, 0, 1, 0), (1, None, 1, 4)]
    schema = "state INT, next_state INT, count INT, reward INT"
    values = solve_expected_rewards(frame(spark, transitions, schema))
    expected = np.linalg.solve([[3 / 4, -3 / 4], [-1 / 2, 1]], [2, 2])
    assert dict(collect_rows(values)) == pytest.approx(dict(enumerate(expected)))


@pytest.mark.parametrize("count", [1, 4, 400])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, count):
    points = np.random.default_rng(1).random((count, 3))
    points[count // 2 :, 0] = 0
    points[: count // 3] = 0.5
    points[-1] = 50
    ids = [f"{n:03d}" for n in range(count)]
    expected = []
    for id_, point in zip(ids, points):
        ranked = sorted(zip(np.linalg.norm(points - point, axis=1).tolist(), ids))
        neighbours = [
            (other_id, distance) for distance, other_id in ranked if other_id != id_
        ][:5]
        expected += [
            (id_, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours, start=1)
        ]

    points_df = frame(
        spark, zip(ids, points.tolist()), "id STRING, point ARRAY<DOUBLE>"
    )
    assert_same_rows(nearest_neighbours(points_df, 5, cell_size=16), expected)


def test_label_propagation_raises_on_non_convergence(spark, monkeypatch):
    def increment_labels(votes, labels):
        return labels.selectExpr("*", "label + 1 AS favourite")

    monkeypatch.setattr(graphs, "_favourite_labels", increment_labels)
    monkeypatch.setattr(graphs, "_FRUITLESS_SWEEPS", 2)
    with pytest.raises(ArithmeticError, match="do not settle"):
        graphs.communities(
            frame(spark, [(1, 1, 1)], "node INT, neighbour INT, weight INT")
        )


@pytest.mark.parametrize(
    ("solve", "columns"),
    [
        (graphs.follow_pointers, "node INT, target INT, weight INT"),
        (graphs.connected_components, "a INT, b INT, weight INT"),
        (graphs.communities, "node INT, neighbour INT, weight INT"),
    ],
)
def test_graph_algorithms_clean_up_intermediate_checkpoints(spark, solve, columns):
    checkpoints_before = list_names(spark, get_checkpoint_dir(spark))
    result = solve(frame(spark, [(1, 2, 1), (2, 1, 1)], columns))
    assert (
        len(list_names(spark, get_checkpoint_dir(spark))) == len(checkpoints_before) + 1
    )
    assert_same_rows(result.select("node"), [(1,), (2,)])
