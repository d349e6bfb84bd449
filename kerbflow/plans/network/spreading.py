"""Congestion propagation across the road network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import minutes, window_index, window_start
from kerbflow.operators.graphs import connected_components, find_roots
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.ranking import first_per_key
from kerbflow.operators.roads import RoadLookup, directed_pairs, undirected_pairs
from kerbflow.operators.sequences import merge_spans
from kerbflow.operators.totals import mean_speed, window_totals
from kerbflow.plans.congestion.episodes import congested_windows
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input

# Speeds are joined in blocks of 2 ** 6 consecutive windows.
_BLOCK_BITS = 6


def correlate_neighbours(
    readings: DataFrame,
    links: DataFrame,
    lags_windows: Sequence[int] = (0, 1, 2, 3),
    min_pairs: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correlate downstream speed with later upstream speed for each road link and lag.

    Joining on individual windows would shuffle every window once per link and lag. Instead, each
    sensor's windows are packed into small blocks that overlap by the maximum lag. The blocks are
    joined, and the pairs are exploded and partially aggregated within the join task.
    """
    if not all(0 <= lag < 2**_BLOCK_BITS for lag in lags_windows):
        raise ValueError(f"lags must lie between 0 and {2**_BLOCK_BITS - 1} windows")
    slot = F.col("slot")
    primary_block, overlap_block = (
        F.shiftright(slot - offset, _BLOCK_BITS) for offset in (0, max(lags_windows))
    )
    blocks = materialize(
        window_totals(readings, rules.window_minutes)
        .withColumn("slot", window_index(F.col("window_start"), rules.window_minutes))
        .withColumn("block", F.explode(F.sequence(overlap_block, primary_block)))
        .groupBy("block", "sensor_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(slot, mean_speed()))).alias(
                "speeds"
            )
        ),
        "speeds",
    )
    downstream_blocks = blocks.toDF("block", "to_sensor", "speeds_ahead")
    pairs = (
        RoadLookup(directed_pairs(links), "to_sensor")
        .join(downstream_blocks)
        .join(
            blocks.toDF("block", "from_sensor", "speeds_behind"),
            ["block", "from_sensor"],
        )
        .select("*", F.explode("speeds_ahead").alias("slot", "ahead"))
        .filter(primary_block == F.col("block"))
        .withColumn("lag", F.explode(F.lit(list(lags_windows))))
        .withColumn("behind", F.try_element_at("speeds_behind", slot + F.col("lag")))
        .filter(F.isnotnull("behind"))
    )
    both_vary = (F.min("ahead") < F.max("ahead")) & (F.min("behind") < F.max("behind"))
    pearson = F.try_divide(
        F.covar_pop("ahead", "behind"), F.sqrt(F.var_pop("ahead") * F.var_pop("behind"))
    )
    lag_minutes = (F.col("lag") * rules.window_minutes).alias("lag_minutes")
    return (
        pairs.groupBy("from_sensor", "to_sensor", lag_minutes)
        .agg(
            F.count("*").alias("pairs"), F.when(both_vary, pearson).alias("correlation")
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def find_gridlock(
    readings: DataFrame,
    links: DataFrame,
    window_minutes: int = 15,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group the congested sensors in each window into connected components of the road network.

    A component's ``area_id`` is its lowest sensor id.
    """
    congested = materialize(
        congested_windows(readings, window_minutes, rules).select(
            "window_start", "sensor_id"
        ),
        "congested",
    )
    low_nodes, high_nodes = (
        congested.toDF("window_start", endpoint) for endpoint in ("low", "high")
    )
    congested_edges = (
        RoadLookup(undirected_pairs(links), "low")
        .join(low_nodes)
        .join(high_nodes, ["window_start", "high"], "left_semi")
    )
    components = connected_components(congested_edges, "window_start").toDF(
        "window_start", "sensor_id", "area_id"
    )
    area_sizes = components.groupBy("window_start", "area_id").agg(
        (F.count("*") + 1).alias("area_size")
    )
    labelled = congested.join(
        components, ["window_start", "sensor_id"], "left"
    ).withColumn("area_id", F.coalesce("area_id", "sensor_id"))
    return join_skewed(
        labelled, area_sizes, ["window_start", "area_id"], "left"
    ).fillna(1, "area_size")


def find_jams(alerts: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessionize each sensor's alerts into jams and return each ``jam_start``.

    Consecutive alerts at most ``gap_minutes`` apart belong to the same jam.
    """
    spans = alerts.select(
        "sensor_id",
        F.col("alert_time").alias("first_time"),
        F.col("alert_time").alias("last_time"),
    )
    sessions = merge_spans(spans, gap_minutes)
    return sessions.select("sensor_id", F.col("first_time").alias("jam_start"))


def trace_jams(
    alerts: DataFrame, links: DataFrame, lookback_minutes: int = 15
) -> DataFrame:
    """Trace each jam to its originating jam and count the hops between them.

    A jam's cause is the latest jam that started at a downstream neighbour in the preceding
    ``lookback_minutes``. A sensor's jams are minutes apart, so joining on time buckets yields few
    candidates.
    """
    jams = materialize(find_jams(alerts), "jams")
    lookback = minutes(lookback_minutes)
    bucketed_jams = jams.withColumn(
        "block", window_start("jam_start", lookback_minutes)
    )
    downstream_jams = bucketed_jams.select(
        F.col("sensor_id").alias("to_sensor"),
        F.col("jam_start").alias("cause_start"),
        F.explode(F.array("block", F.col("block") + lookback)).alias("block"),
    )
    jam_start = F.col("jam_start")
    cause_start = F.col("cause_start")
    candidates = (
        RoadLookup(directed_pairs(links).toDF("sensor_id", "to_sensor"), "sensor_id")
        .join(bucketed_jams)
        .join(downstream_jams, ["block", "to_sensor"])
        .filter((cause_start < jam_start) & (jam_start <= cause_start + lookback))
    )
    jam_key = ["jam_start", "sensor_id"]
    cause = F.struct(
        cause_start.alias("jam_start"), F.col("to_sensor").alias("sensor_id")
    )
    causes = first_per_key(candidates, jam_key, [F.desc("cause_start"), "to_sensor"])
    parents = jams.join(causes.select(*jam_key, cause.alias("parent")), jam_key, "left")
    return find_roots(parents.withColumn("node", F.struct(*jam_key))).select(
        "node.sensor_id",
        "node.jam_start",
        F.col("root.sensor_id").alias("origin_sensor"),
        F.col("root.jam_start").alias("origin_start"),
        "hops",
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each junction's speed with its downstream neighbours' at 0 to 15 minute lags."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return correlate_neighbours(readings, read_input(spark, data_dir, "road_links"))


def gridlock_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of junctions that are congested in the same 15-minute window."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return find_gridlock(readings, read_input(spark, data_dir, "road_links"))


def jam_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each jam through the road network to the junction where it began."""
    alerts = read_input(spark, data_dir, "critical_traffic")
    return trace_jams(alerts, read_input(spark, data_dir, "road_links"))
