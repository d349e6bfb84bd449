"""Enriches sensor rows with their district."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_DISTRICT = "UNKNOWN"


def district_or_unknown() -> Column:
    """Return the ``district`` column with nulls replaced by ``UNKNOWN_DISTRICT``."""
    return F.coalesce("district", F.lit(UNKNOWN_DISTRICT))


def with_district(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each sensor's ``district``, keeping rows whose sensor is missing from ``sites``."""
    joined = df.join(sites.select("sensor_id", "district"), "sensor_id", "left")
    return joined.withColumn("district", district_or_unknown())
