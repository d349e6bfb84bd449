"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

Neither join forces a broadcast: Spark broadcasts the lookup side only if its measured size is under
the session's threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_skewed(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join on non-null keys, letting adaptive execution handle skew.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which a lookup
    just aggregated on the join keys does not. Null-safe equality hashes differently from the
    aggregate, so the lookup is shuffled again and the skewed side can be split.
    """
    key_aliases = {name: f"lookup_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Inner or left join with salting, spreading each key of ``facts`` over ``num_salts`` tasks.

    Intended for stateful streams, which run without adaptive execution. ``spread_by`` must vary
    within a key and be deterministic when a row is read again.
    """
    salted_facts = facts.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")
