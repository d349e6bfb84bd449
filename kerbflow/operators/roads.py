"""The road network as edge lists of sensor pairs, without self-loops or duplicate links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.session import materialize

# Edges per salt bucket: limits how many of a sensor's edges one task joins to that sensor's rows.
ROADS_PER_BUNDLE = 500


def _drop_self_loops(links: DataFrame) -> DataFrame:
    return links.filter(F.col("from_sensor") != F.col("to_sensor"))


def directed_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct directed edges as ``from_sensor`` and ``to_sensor``."""
    return _drop_self_loops(links).select("from_sensor", "to_sensor").distinct()


def undirected_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, with endpoints ordered as ``high`` > ``low``."""
    endpoints = ("from_sensor", "to_sensor")
    high = F.greatest(*endpoints).alias("high")
    low = F.least(*endpoints).alias("low")
    return _drop_self_loops(links).select(high, low).distinct()


def neighbours(links: DataFrame) -> DataFrame:
    """Return each ``sensor_id`` with every ``neighbour`` one link away, in either direction."""
    both_directions = F.array(
        F.struct(F.col("high").alias("sensor_id"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("sensor_id"), F.col("high").alias("neighbour")),
    )
    return undirected_pairs(links).select(F.inline(both_directions))


class RoadLookup:
    """Sensor ``pairs`` prepared for skew-resistant joins on the endpoint column ``end``.

    At a hub, a small input fans out to rows times edges, an output skew that Spark cannot predict.
    A hub's edges are therefore salted into buckets, and its rows are replicated to each bucket.
    """

    def __init__(
        self, pairs: DataFrame, end: str, per_bundle: int = ROADS_PER_BUNDLE
    ) -> None:
        num_salts = F.ceil(F.count("*") / per_bundle).alias("bundles")
        hubs = pairs.groupBy(end).agg(num_salts).filter(F.col("bundles") > 1)
        self._hubs = None if hubs.isEmpty() else materialize(hubs, "hubs")
        self._pairs = pairs
        self._end = end

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the sensor pairs on the endpoint column ``end``."""
        pairs, join_key = self._pairs, self._end
        if self._hubs is None:
            return df.join(pairs, join_key)
        num_salts = F.coalesce("bundles", F.lit(1))
        salt = F.pmod(F.xxhash64(*pairs.columns), num_salts).alias("bundle")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("bundle")
        salted_pairs = pairs.join(self._hubs, join_key, "left").select(
            *pairs.columns, salt
        )
        replicated_df = df.join(self._hubs, join_key, "left").select(
            *df.columns, all_salts
        )
        return replicated_df.join(salted_pairs, [join_key, "bundle"]).drop("bundle")
