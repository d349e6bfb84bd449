"""Tests of distributed operators against brute force, using tiny blocks to exercise boundaries."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from kerbflow.functions.times import midnight
from kerbflow.operators import graphs
from kerbflow.operators.blocks import Blocks
from kerbflow.operators.cooldown import apply_cooldown
from kerbflow.operators.graphs import connected_components, find_roots, nearest_sources
from kerbflow.operators.ranking import with_global_row_number
from kerbflow.operators.roads import RoadLookup
from kerbflow.operators.sequences import find_value_runs
from kerbflow.operators.timelines import (
    with_first_event_after,
    with_last_event_as_of,
    with_trailing_totals,
)
from kerbflow.session import shared_folder
from tests.support.results import collect_sorted
from tests.support.rows import DAY, at, make_dataframe, reading

EVENT_SCHEMA = "sensor_id string, event_time timestamp_ntz"


def generate_random_events(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (rng.choice("AAAB"), at("22:00") + timedelta(minutes=rng.randrange(400)))
        for _ in range(count)
    ]


@pytest.fixture
def crowded_days(monkeypatch):
    """Lower the skew threshold so all but the smallest sensor-day groups count as skewed."""
    monkeypatch.setattr("kerbflow.operators.blocks.CROWDED_DAY", 40)


def test_burst_is_split_into_small_time_ordered_blocks(spark):
    burst_df = spark.range(200_000).select(
        F.lit("A").alias("sensor_id"),
        F.timestamp_add("MILLISECOND", F.col("id") * 18, midnight(DAY)).alias(
            "event_time"
        ),
    )
    blocks = Blocks.fitted_to(burst_df, 60).assign(burst_df).groupBy("block")
    block_stats = collect_sorted(
        blocks.agg(F.min("event_time"), F.max("event_time"), F.count("*"))
    )
    assert max(size for *_, size in block_stats) < 15_000
    assert all(earlier[2] < later[1] for earlier, later in pairwise(block_stats))


@pytest.mark.parametrize(
    ("min_length", "block_minutes"), [(1, 8), (2, 1), (4, 5), (4, 1440)]
)
def test_value_runs_are_independent_of_block_size(
    spark, crowded_days, min_length, block_minutes
):
    rng = Random(1)
    rows = [
        (*event, int(rng.random() < 0.3))
        for event in sorted(set(generate_random_events(1, 500)))
    ]
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    expected = [(*run[0][:2], run[-1][1], len(run), run[0][2]) for run in runs]
    readings_df = make_dataframe(spark, f"{EVENT_SCHEMA}, value int", rows)
    actual_df = find_value_runs(
        readings_df, ["value"], Blocks.fitted_to(readings_df, block_minutes), min_length
    )
    assert collect_sorted(actual_df) == [
        run for run in expected if run[3] >= min_length
    ]


def test_as_of_joins_match_across_blocks(spark, crowded_days):
    events = generate_random_events(2, 60)
    probes = [*generate_random_events(3, 8000), *events[:20], ("UNHEARD", at("23:00"))]
    events_df = make_dataframe(spark, EVENT_SCHEMA, events)
    probes_df = make_dataframe(spark, "sensor_id string, time timestamp_ntz", probes)
    forward_df = with_first_event_after(probes_df, "time", events_df, "match")
    backward_df = with_last_event_as_of(probes_df, "time", events_df, "match")

    def get_event_times(sensor: str) -> list:
        return [time for event_sensor, time in events if event_sensor == sensor]

    assert collect_sorted(forward_df) == [
        (
            sensor,
            time,
            min((t for t in get_event_times(sensor) if t > time), default=None),
        )
        for sensor, time in sorted(probes)
    ]
    assert collect_sorted(backward_df) == [
        (
            sensor,
            time,
            max((t for t in get_event_times(sensor) if t <= time), default=None),
        )
        for sensor, time in sorted(probes)
    ]


def test_trailing_totals_span_sub_blocks(spark, crowded_days):
    events = generate_random_events(7, 6000)
    probes = [*generate_random_events(8, 100), ("A", at("22:00"))]
    readings = [reading(time, time.minute, sensor=sensor) for sensor, time in events]
    actual_df = with_trailing_totals(
        make_dataframe(spark, "sensor_id string, time timestamp_ntz", probes),
        "time",
        make_dataframe(spark, "traffic_raw", readings),
        span_minutes=120,
    )
    expected = []
    for sensor, end in sorted(probes):
        start = end - timedelta(hours=2)
        counts = [
            time.minute
            for event_sensor, time in events
            if event_sensor == sensor and start <= time < end
        ]
        expected.append(
            (sensor, end, *((len(counts), sum(counts)) if counts else (None, None)))
        )
    assert (
        collect_sorted(actual_df, "sensor_id", "time", "readings", "vehicles")
        == expected
    )


def test_cooldown_matches_sequential_reference(spark):
    alert_counts = sorted(Counter(generate_random_events(4, 300)).items())
    expected, cooldown = [], timedelta(minutes=15)
    for (sensor, time), count in alert_counts:
        if expected and expected[-1][0] == sensor and time < expected[-1][1] + cooldown:
            expected[-1][2] += count
        else:
            expected.append([sensor, time, count])
    alerts_df = make_dataframe(
        spark,
        f"{EVENT_SCHEMA}, alerts bigint",
        [(*key, count) for key, count in alert_counts],
    )
    assert collect_sorted(apply_cooldown(alerts_df, 15)) == list(map(tuple, expected))


def test_roots_are_found_at_any_depth(spark):
    chain = [(node, node - 1 if node else None) for node in range(200)]
    roots_df = find_roots(
        make_dataframe(spark, "node int, parent int", [*chain, (500, None)])
    )
    assert collect_sorted(roots_df) == [
        *[(node, 0, node) for node in range(200)],
        (500, 500, 0),
    ]


def test_connected_components_span_long_paths_and_stay_within_scope(spark):
    path = Random(5).sample(range(120), 120)
    components = [(0, path), (1, path[:50]), (1, path[50:])]
    edges = [
        (scope, max(endpoints), min(endpoints))
        for scope, nodes in components
        for endpoints in pairwise(nodes)
    ]
    actual_df = connected_components(
        make_dataframe(spark, "scope int, high int, low int", edges), "scope"
    )
    labels = [
        (scope, node, min(nodes)) for scope, nodes in components for node in nodes
    ]
    assert collect_sorted(actual_df) == sorted(
        label for label in labels if label[1] != label[2]
    )


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(node, node + 1, 1.0) for node in range(10)] + [
        (0, 10, 50.0),
        (20, 0, 1.0),
    ]
    routes_df = nearest_sources(
        make_dataframe(spark, "node int, next_node int, step_cost double", edges),
        make_dataframe(spark, "node int", [(0,)]),
    )
    assert collect_sorted(routes_df) == [(node, float(node), 0) for node in range(11)]


def test_long_chain_is_fully_traversed_and_intermediate_results_are_deleted(spark):
    def list_materialized_paths() -> set[Path]:
        return set(
            Path(shared_folder(spark).removeprefix("file:")).glob("kerbflow/routes-*")
        )

    chain = [
        (a, b, 1.0 + (a > b)) for n in range(80) for a, b in ((n, n + 1), (n + 1, n))
    ]
    edges_df = make_dataframe(spark, "node int, next_node int, step_cost double", chain)
    paths_before = list_materialized_paths()
    routes_df = nearest_sources(
        edges_df, make_dataframe(spark, "node int", [(0,), (80,)])
    )
    assert collect_sorted(routes_df) == [
        (n, *min((n, 0), (2 * (80 - n), 80))) for n in range(81)
    ]
    assert len(list_materialized_paths() - paths_before) == 1


def test_chain_with_thousands_of_edges_converges_in_few_iterations(spark):
    rng = Random(2)
    costs = [rng.uniform(0.1, 9) for _ in range(3000)]
    chain = [
        (a, b, cost)
        for n, cost in enumerate(costs)
        for a, b in ((n, n + 1), (n + 1, n))
    ]
    edges_df = make_dataframe(spark, "node int, next_node int, step_cost double", chain)
    with patch.object(
        graphs, "materialize_counting", wraps=graphs.materialize_counting
    ) as materialize_spy:
        routes_df = nearest_sources(edges_df, make_dataframe(spark, "node int", [(0,)]))
    assert [cost for _, cost, _ in collect_sorted(routes_df)] == pytest.approx(
        [0, *accumulate(costs)], 1e-11
    )
    assert materialize_spy.call_count <= 16


def test_shortest_paths_match_bellman_ford_on_cycles_branches_and_ladder(spark):
    rng = Random(3)
    ladder = [(n, n + step) for n in range(110) for step in (1, 2)]
    cycles = [
        (0, 200),
        *pairwise([*range(200, 240), 200]),
        *pairwise([300, 301, 302, 300]),
    ]
    detour = [*pairwise([220, *range(400, 430), 5]), (410, 410), (411, 412), (412, 411)]
    edges = [(a, b, rng.uniform(0.1, 9)) for a, b in ladder + cycles + detour]
    min_costs = {0: 0.0}
    for _ in edges:
        for a, b, cost in edges:
            if a in min_costs and min_costs[a] + cost < min_costs.get(b, float("inf")):
                min_costs[b] = min_costs[a] + cost
    routes_df = nearest_sources(
        make_dataframe(spark, "node int, next_node int, step_cost double", edges),
        make_dataframe(spark, "node int", [(0,)]),
    )
    assert dict(collect_sorted(routes_df, "node", "cost")) == pytest.approx(min_costs)


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_global_row_number(spark.range(1000), [F.desc("id")])
    assert collect_sorted(numbered_df) == [
        (rank, 1000 - rank) for rank in range(1, 1001)
    ]


def test_road_lookup_matches_plain_join_for_high_degree_node(spark):
    roads = [("A", f"S{number}") for number in range(40)] + [("B", "A"), ("C", "A")]
    roads_df = make_dataframe(spark, "sensor_id string, neighbour string", roads)
    events_df = make_dataframe(spark, EVENT_SCHEMA, generate_random_events(6, 30))
    joined_df = RoadLookup(roads_df, "sensor_id", per_bundle=6).join(events_df)
    assert collect_sorted(joined_df) == collect_sorted(
        events_df.join(roads_df, "sensor_id")
    )
