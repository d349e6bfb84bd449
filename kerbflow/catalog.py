"""Registry of built-in queries and side streams, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbflow import plans, streaming
from kerbflow.sources.tables import Layout
from kerbflow.streaming import alerts, readings, windows


@dataclass(frozen=True)
class SideStream:
    """A streaming query that can run alongside the live job.

    ``start`` takes the message stream, the lookup tables named in ``lookups`` and the output table.
    """

    start: Callable[..., StreamingQuery]
    layout: Layout
    lookups: tuple[str, ...] = ()
    follows_rules: bool = True


SIDE_STREAMS = {
    "alert_tallies": SideStream(alerts.start_call_outs, alerts.DAILY_ALERT_COUNTS),
    "closed_windows": SideStream(windows.start_closed_windows, windows.CLOSED_WINDOWS),
    "districts": SideStream(
        windows.start_district_windows, windows.DISTRICT_WINDOWS, ("sensor_sites",)
    ),
    "first_copies": SideStream(
        readings.start_deduplication, readings.DEDUPLICATED_READINGS
    ),
    "incidents": SideStream(alerts.start_incidents, alerts.INCIDENTS),
    "level_changes": SideStream(windows.start_level_changes, windows.LEVEL_CHANGES),
    "notifications": SideStream(alerts.start_notifications, alerts.NOTIFICATIONS),
    "sender_counts": SideStream(
        readings.start_sender_counts, readings.SENDER_COUNTS, follows_rules=False
    ),
    "slowdowns": SideStream(
        readings.start_slowdowns,
        readings.SLOWDOWNS,
        ("traffic_raw",),
        follows_rules=False,
    ),
    "spillbacks": SideStream(
        alerts.start_spillbacks, alerts.SPILLBACKS, ("road_links",)
    ),
    "status": SideStream(readings.start_status, readings.JUNCTION_STATUS),
}


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not func.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation is DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_query(func)
    }
