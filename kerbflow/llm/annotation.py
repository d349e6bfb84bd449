"""Add result columns to documents while preserving their input columns.

Operators work on narrow DataFrames of hashes and counts keyed by :func:`document_key`. Results are
joined back to the text in a single final join, and only if the caller reads the text.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.text import text_or_empty
from kerbflow.operators.joins import join_skewed


def document_key(*extra_cols: Column) -> Column:
    """Build the non-null join key ``doc`` from the ID and a hash of the text and ``extra_cols``."""
    key = F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols))
    # Match the stored key type, or joins would add an implicit cast and an extra shuffle.
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("doc")


class DocumentAnnotator:
    """Builder that adds result columns to documents, using uniquely named temporary columns."""

    def __init__(self, docs: DataFrame) -> None:
        self._rows = docs
        self._working: list[str] = []

    def compute(self, expr: Column) -> Column:
        """Evaluate ``expr`` once per row, before any later join, and return its temporary column.

        The expression is wrapped in a generator (``explode``) to stop the optimiser from inlining
        it into every filter that references it.
        """
        temp_col = self._new_name()
        self._rows = self._rows.withColumn(temp_col, F.explode(F.array(expr)))
        return F.col(temp_col)

    def look_up(self, lookup_df: DataFrame, key: Column) -> Column:
        """Left-join ``lookup_df`` on ``doc == key``; return the match as a struct, or null."""
        key_col = self._new_name()
        result_col = self._new_name()
        result_struct = F.struct(*[name for name in lookup_df.columns if name != "doc"])
        lookup_df = lookup_df.select(
            F.col("doc").alias(key_col), result_struct.alias(result_col)
        )
        self._rows = join_skewed(
            self._rows.withColumn(key_col, key), lookup_df, [key_col], "left"
        )
        return F.col(result_col)

    def keep_once(self, keys_df: DataFrame, key: Column) -> None:
        """Deduplicate by ``key`` and keep only rows that match a ``doc`` in ``keys_df``."""
        key_col = self._new_name()
        deduped = self._rows.withColumn(key_col, key).dropDuplicates([key_col])
        self._rows = deduped.join(
            keys_df.select(F.col("doc").alias(key_col)), key_col, "left_semi"
        )

    def keep(self, condition: Column) -> None:
        """Keep the rows that meet ``condition``."""
        self._rows = self._rows.filter(condition)

    def finish(self, **results: Column) -> DataFrame:
        """Return the documents with ``results`` added, overwriting columns of the same name."""
        return self._rows.withColumns(results).drop(*self._working)

    def _new_name(self) -> str:
        used_names = {name.lower() for name in [*self._rows.columns, *self._working]}
        self._working.append(
            next(name for n in count() if (name := f"_work{n}") not in used_names)
        )
        return self._working[-1]
