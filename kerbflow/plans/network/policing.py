"""Police response times and patrol placement."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.graphs import nearest_sources
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.ranking import first_per_key
from kerbflow.operators.roads import RoadLookup, neighbours
from kerbflow.operators.totals import mean_speed, total_aggregates
from kerbflow.plans.reports.building import daily_alert_counts
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input

_SECONDS_PER_METRE_AT_1_KMH = 3.6


def compute_travel_times(
    links: DataFrame, readings: DataFrame, hour_of_day: int
) -> DataFrame:
    """Compute the travel time in ``seconds`` for each open link in the given UTC hour.

    Uses the lower of the speed limit and the mean speed at the downstream sensor. A link with
    neither, or without a length, is treated as closed.
    """
    mean_speeds = (
        readings.filter(
            (F.hour("event_time") == hour_of_day) & (F.col("avg_speed") > 0)
        )
        .groupBy(F.col("sensor_id").alias("to_sensor"))
        .agg(*total_aggregates())
        .select("to_sensor", mean_speed().alias("usual_speed"))
    )
    speed_limit = F.when(F.col("speed_limit_kmh") > 0, F.col("speed_limit_kmh"))
    seconds = (
        _SECONDS_PER_METRE_AT_1_KMH
        * F.col("length_m")
        / F.least(speed_limit, "usual_speed")
    )
    return (
        join_skewed(
            links.filter(F.col("length_m") > 0), mean_speeds, ["to_sensor"], "left"
        )
        .select("from_sensor", "to_sensor", seconds.alias("seconds"))
        .filter(F.isnotnull("seconds"))
    )


def compute_response_times(
    sites: DataFrame, links: DataFrame, readings: DataFrame, hour_of_day: int = 17
) -> DataFrame:
    """Compute the shortest travel time from any police post to each site; null if unreachable."""
    edges = compute_travel_times(links, readings, hour_of_day).toDF(
        "node", "next_node", "step_cost"
    )
    posts = sites.filter("police_post").select(F.col("sensor_id").alias("node"))
    routes = nearest_sources(edges, posts).toDF(
        "sensor_id", "response_seconds", "post_sensor"
    )
    return sites.select("sensor_id").join(routes, "sensor_id", "left")


def place_patrols(
    alerts: DataFrame,
    links: DataFrame,
    num_patrols: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Greedily place each day's patrols where they cover the most uncovered alerts.

    A patrol is placed at a sensor that needs intervention, and covers that sensor and any
    neighbours that also need it. All days are planned together, with one Spark job per patrol.
    """
    hotspots = daily_alert_counts(alerts).filter(
        F.col("alerts") >= rules.intervention_alerts
    )
    hotspots = materialize(hotspots, "call-outs")
    candidate_sites = hotspots.select("report_date", F.col("sensor_id").alias("stand"))
    neighbour_coverage = (
        RoadLookup(neighbours(links).toDF("sensor_id", "stand"), "sensor_id")
        .join(hotspots)
        .join(candidate_sites, ["report_date", "stand"], "left_semi")
    )
    coverage = materialize(
        hotspots.withColumn("stand", F.col("sensor_id")).unionByName(
            neighbour_coverage
        ),
        "coverage",
    )

    placements: list[DataFrame] = []
    uncovered = coverage
    for patrol_no in range(1, num_patrols + 1):
        marginal_gains = uncovered.groupBy("report_date", "stand").agg(
            F.count("*").alias("sensors_covered"),
            F.sum("alerts").alias("alerts_covered"),
        )
        best_sites = first_per_key(
            marginal_gains, ["report_date"], [F.desc("alerts_covered"), "stand"]
        )
        placements.append(
            materialize(best_sites.withColumn("patrol_no", F.lit(patrol_no)), "patrol")
        )
        plan = reduce(DataFrame.unionByName, placements)
        covered = coverage.join(plan, ["report_date", "stand"], "left_semi")
        uncovered = coverage.join(covered, ["report_date", "sensor_id"], "left_anti")
    return plan.select(
        "report_date",
        "patrol_no",
        F.col("stand").alias("sensor_id"),
        "sensors_covered",
        "alerts_covered",
    )


def police_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's evening rush hour response time from the nearest police post."""
    return compute_response_times(
        read_input(spark, data_dir, "sensor_sites"),
        read_input(spark, data_dir, "road_links"),
        read_input(spark, data_dir, "traffic_raw"),
    )


def patrol_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place up to five patrols per day, greedily maximising alert coverage."""
    alerts = read_input(spark, data_dir, "critical_traffic")
    return place_patrols(alerts, read_input(spark, data_dir, "road_links"))
