"""Streaming congestion queries: closed windows, current windows, districts and level changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.congestion import (
    congestion_level,
    is_below_alert_speed,
    unrounded_index,
)
from kerbflow.operators.districts import district_or_unknown
from kerbflow.operators.joins import join_salted
from kerbflow.operators.messages import exact_speed_cents, valid_messages
from kerbflow.operators.totals import mean_index_cents, total_aggregates
from kerbflow.plans.congestion.windows import WINDOW_FIELDS, get_latest_versions
from kerbflow.rules import DEFAULT_RULES, RECORDING_RULES, Rules
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input, stream_input, stream_messages
from kerbflow.sources.schemas import INPUT_SCHEMAS
from kerbflow.sources.tables import Layout, Table, output_table
from kerbflow.streaming.live_job import live_windows
from kerbflow.streaming.running import WINDOW_TRIGGER_SECONDS, start_stream
from kerbflow.streaming.state import (
    BatchStateStore,
    group_by_live_window,
    with_watermark,
)

CLOSED_WINDOWS = layouts.partitioned_by_batch(layouts.WINDOWS)

# Each batch rewrites the partitions it touches, so this large table is partitioned by hour.
CURRENT_WINDOWS = Layout(
    f"{INPUT_SCHEMAS['congestion_windows']}, window_hour string",
    ("window_hour",),
    {
        "window_hour": "concat(to_date(window_start), 'T', lpad(hour(window_start), 2, '0'))"
    },
    gather=True,
)

_DISTRICT_COLUMNS = (
    "district string, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint, "
    "alerts bigint, avg_vehicles double, avg_speed double, congestion_index double"
)
DISTRICT_WINDOWS = layouts.change_log(
    layouts.partitioned_by_date(_DISTRICT_COLUMNS, "window_date", "window_start"),
    "district",
    "window_start",
)

_LEVEL_COLUMNS = (
    "sensor_id string, window_start timestamp_ntz, previous_level string, "
    "congestion_level string, congestion_index double"
)
LEVEL_CHANGES = layouts.partitioned_by_batch(
    layouts.partitioned_by_date(_LEVEL_COLUMNS, "window_date", "window_start")
)


def start_closed_windows(
    messages: DataFrame, table: Table, rules: Rules = DEFAULT_RULES, live: bool = False
) -> StreamingQuery:
    """Append each congestion window once, after it is finalized."""
    windows = live_windows(valid_messages(messages), rules)
    return start_stream(windows, table, live=live, every_seconds=WINDOW_TRIGGER_SECONDS)


def start_current_windows(
    versions: DataFrame, table: Table, live: bool = False
) -> StreamingQuery:
    """Upsert the latest version of each window, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> int:
        return table.merge_batch(
            batch_df,
            batch_id,
            lambda existing, updates: get_latest_versions(
                existing.unionByName(updates)
            ),
        )

    return start_stream(
        versions, table, upsert_batch, live=live, every_seconds=WINDOW_TRIGGER_SECONDS
    )


def start_district_windows(
    messages: DataFrame,
    sites: DataFrame,
    table: Table,
    span_minutes: int = 15,
    rules: Rules = DEFAULT_RULES,
    live: bool = False,
) -> StreamingQuery:
    """Maintain per-district congestion over windows that slide by ``rules.window_minutes``."""
    enriched = join_salted(
        valid_messages(messages).withColumn(
            "is_alert", is_below_alert_speed(F.col("exact_speed"), rules)
        ),
        sites.select("sensor_id", "district"),
        ["sensor_id"],
        spread_by=F.col("msg_offset"),
        how="left",
    )
    sliding_window = F.window(
        "event_time", f"{span_minutes} minutes", f"{rules.window_minutes} minutes"
    )
    windowed = enriched.withColumn("span", sliding_window).withColumns(
        {"window_start": F.col("span.start"), "window_end": F.col("span.end")}
    )
    index = unrounded_index(F.col("avg_speed"), F.col("avg_vehicles"), rules)
    district_metrics = (
        with_watermark(windowed, F.col("window_end"), rules)
        .groupBy(
            district_or_unknown().alias("district"),
            "window_start",
            "window_end",
            "clock",
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_alert").alias("alerts"),
            F.avg("vehicle_count").alias("avg_vehicles"),
            F.avg("avg_speed").alias("avg_speed"),
        )
        .withColumn("congestion_index", index)
    )
    return start_stream(
        district_metrics,
        table,
        live=live,
        every_seconds=WINDOW_TRIGGER_SECONDS,
        mode="update",
    )


def start_level_changes(
    messages: DataFrame, table: Table, rules: Rules = DEFAULT_RULES, live: bool = False
) -> StreamingQuery:
    """Append each closed window whose congestion level differs from the sensor's previous level.

    Windows close in event-time order, so the only state needed is each sensor's latest level.
    """
    level_state = BatchStateStore(table, f"{_LEVEL_COLUMNS}, is_last boolean")
    index = (mean_index_cents(rules) / 100).alias("congestion_index")
    closed_windows = (
        group_by_live_window(valid_messages(messages), ["sensor_id"], rules)
        .agg(*total_aggregates(exact_speed_cents()))
        .select("sensor_id", "window_start", index)
        .withColumn(
            "congestion_level", congestion_level(F.col("congestion_index"), rules)
        )
    )
    window_spec = Window.partitionBy("sensor_id").orderBy("window_start")
    lag_lead_columns = {
        "previous_level": F.lag("congestion_level").over(window_spec),
        "is_last": F.lead("window_start").over(window_spec).isNull(),
    }
    is_new = F.isnotnull("congestion_index")
    is_change = is_new & ~F.col("congestion_level").eqNullSafe(F.col("previous_level"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        latest_levels = level_state.before(batch_id).filter("is_last")
        timeline = batch_df.unionByName(
            latest_levels.select("sensor_id", "window_start", "congestion_level"),
            allowMissingColumns=True,
        )
        changed_or_latest = timeline.withColumns(lag_lead_columns).filter(
            is_change | F.col("is_last")
        )
        return table.append_batch(
            level_state.save(changed_or_latest, batch_id).filter(is_change), batch_id
        )

    return start_stream(
        closed_windows,
        table,
        write_batch,
        live=live,
        every_seconds=WINDOW_TRIGGER_SECONDS,
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each closed congestion window exactly once and return the result."""
    table = output_table(spark, output_dir, "closed_windows", CLOSED_WINDOWS)
    messages = stream_messages(spark, data_dir)
    start_closed_windows(messages, table, RECORDING_RULES).awaitTermination()
    return table.read().select(*WINDOW_FIELDS)


def current_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the window version log into a table and return the latest version of each window."""
    table = output_table(spark, output_dir, "current_windows", CURRENT_WINDOWS)
    versions = stream_input(spark, data_dir, "congestion_windows")
    start_current_windows(versions, table).awaitTermination()
    return table.read().select(*versions.columns)


def stream_district_congestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-district congestion over 15-minute windows that slide every 5 minutes."""
    table = output_table(spark, output_dir, "districts", DISTRICT_WINDOWS)
    messages = stream_messages(spark, data_dir)
    sites = read_input(spark, data_dir, "sensor_sites")
    start_district_windows(messages, sites, table).awaitTermination()
    return table.read().drop("window_date")


def stream_level_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return congestion level change events per junction, used to drive signs and signals."""
    table = output_table(spark, output_dir, "level_changes", LEVEL_CHANGES)
    start_level_changes(
        stream_messages(spark, data_dir), table, RECORDING_RULES
    ).awaitTermination()
    return table.read().drop("window_date", "batch_id")
