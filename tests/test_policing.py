"""Compare routing and patrol placement with single-machine reference implementations."""

import heapq
from collections import defaultdict

import pytest

from kerbflow.plans.network.policing import patrol_placement, police_response_times
from tests.support.results import collect_sorted, run_sql

DATASETS = ["medium", "awkward"]

OPEN_LINKS_SQL = """
    SELECT from_sensor, to_sensor,
           3.6 * length_m / least(if(speed_limit_kmh > 0, speed_limit_kmh, NULL), usual) AS seconds
    FROM road_links LEFT JOIN (
        SELECT sensor_id AS to_sensor, avg(avg_speed)::DOUBLE AS usual FROM traffic_raw
        WHERE hour(event_time) = 17 AND avg_speed > 0 GROUP BY ALL
    ) USING (to_sensor) WHERE seconds > 0
"""
CALL_OUTS_SQL = """
    SELECT alert_time::DATE AS day, sensor_id, count(*) AS weight FROM critical_traffic
    GROUP BY ALL HAVING weight >= 5
"""


def compute_shortest_travel_times(source: str, links: list[dict]) -> dict[str, float]:
    travel_times, queue = {}, [(0.0, source)]
    while queue:
        seconds, sensor = heapq.heappop(queue)
        if sensor not in travel_times:
            travel_times[sensor] = seconds
            for link in links:
                if link["from_sensor"] == sensor:
                    heapq.heappush(
                        queue, (seconds + link["seconds"], link["to_sensor"])
                    )
    return travel_times


def select_patrols_greedily(
    weights: dict[str, int], neighbors: dict[str, set[str]]
) -> list[tuple]:
    uncovered, patrols = set(weights), []
    while uncovered and len(patrols) < 5:
        coverage = {
            sensor: uncovered & (neighbors[sensor] | {sensor})
            for sensor in sorted(weights)
        }
        gains = {
            sensor: sum(map(weights.get, covered))
            for sensor, covered in coverage.items()
        }
        best = max(gains, key=gains.get)
        patrols.append((len(patrols) + 1, best, len(coverage[best]), gains[best]))
        uncovered -= coverage[best]
    return patrols


@pytest.mark.parametrize("folder", DATASETS)
def test_response_times_match_shortest_paths(spark, folders, folder):
    links = run_sql(folders[folder], OPEN_LINKS_SQL)
    sites = run_sql(folders[folder], "FROM sensor_sites ORDER BY sensor_id")
    posts = [site["sensor_id"] for site in sites if site["police_post"]]
    times_by_post = {post: compute_shortest_travel_times(post, links) for post in posts}

    actual = collect_sorted(police_response_times(spark, folders[folder]))
    assert [row[0] for row in actual] == [site["sensor_id"] for site in sites]
    for sensor, seconds, post in actual:
        if candidates := [
            times[sensor] for times in times_by_post.values() if sensor in times
        ]:
            assert [seconds, times_by_post[post][sensor]] == pytest.approx(
                [min(candidates)] * 2
            )
        else:
            assert (seconds, post) == (None, None)


@pytest.mark.parametrize("folder", DATASETS)
def test_patrol_placement_matches_greedy_reference(spark, folders, folder):
    neighbors = defaultdict(set)
    weights_by_day = defaultdict(dict)
    for link in run_sql(folders[folder], "FROM road_links"):
        neighbors[link["from_sensor"]].add(link["to_sensor"])
        neighbors[link["to_sensor"]].add(link["from_sensor"])
    for row in run_sql(folders[folder], CALL_OUTS_SQL):
        weights_by_day[row["day"]][row["sensor_id"]] = row["weight"]
    assert collect_sorted(patrol_placement(spark, folders[folder])) == [
        (day, *patrol)
        for day in sorted(weights_by_day)
        for patrol in select_patrols_greedily(weights_by_day[day], neighbors)
    ]
