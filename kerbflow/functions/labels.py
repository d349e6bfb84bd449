"""Format and parse the text used in alerts and exported reports."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.times import parse_iso_date

# The control room and report consumers depend on these exact strings.
ALERT_TEXT = "CRITICAL CONGESTION at %s: speed=%s km/h, vehicles=%d"
HOUR_LABEL = "%02d:00 - %02d:00"
REPORT_FILE_NAME = "traffic_report_%s.csv"
POLICE_ADVICE = "Deploy traffic police at peak hour"
ROUTINE_ADVICE = "Standard monitoring sufficient"
YES, NO = "YES", "NO"


def alert_message(
    junction_name: Column, exact_speed: Column, vehicles: Column
) -> Column:
    """Format an alert message with the unrounded speed in its shortest form, e.g. 5.0 or 9.996."""
    formatted_speed = F.call_function(
        "format_number", exact_speed, F.lit("0.0" + "#" * 17)
    )
    return F.format_string(ALERT_TEXT, junction_name, formatted_speed, vehicles)


def hour_label(hour: Column) -> Column:
    """Format an hour of the day as a time range; hour 23 becomes ``23:00 - 24:00``."""
    return F.format_string(HOUR_LABEL, hour, hour.cast("bigint") + 1)


def parse_hour_label(label: Column) -> Column:
    """Extract the start hour from an :func:`hour_label` string, or null if it does not match."""
    return F.regexp_extract(label, r"^([0-9]{2}):00 - [0-9]{2}:00\z", 1).try_cast("int")


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as ``YES`` or ``NO`` for reports."""
    return F.when(flag, YES).otherwise(NO)


def parse_yes_no(text: Column) -> Column:
    """Parse a :func:`format_yes_no` string as a boolean, returning null for any other value."""
    return F.when(text.isin(YES, NO), text == YES)


def recommendation(intervention_needed: Column) -> Column:
    """Return the report's recommendation text for a junction."""
    return F.when(intervention_needed, POLICE_ADVICE).otherwise(ROUTINE_ADVICE)


def report_file_name(report_date: Column) -> Column:
    """Build the export file name for a report date."""
    return F.format_string(REPORT_FILE_NAME, report_date.cast("string"))


def report_file_date(file_name: Column) -> Column:
    """Extract the date from a :func:`report_file_name` string, or null if it does not match."""
    pattern = "^" + re.escape(REPORT_FILE_NAME) % "(.*)" + r"\z"
    return parse_iso_date(F.regexp_extract(file_name, pattern, 1))
