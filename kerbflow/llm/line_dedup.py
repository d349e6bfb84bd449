"""Deduplicates lines that occur in many documents, keeping each in only one document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator, document_key
from kerbflow.llm.line_index import HASH_COLUMNS, LineIndex
from kerbflow.llm.text import (
    WHITESPACE,
    split_lines,
    lower_ascii,
    text_or_empty,
    hash128,
    remove_lines,
)
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize, work_folder


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Reads the texts once, and stores the hash of every line that is long enough."""
    lines = F.posexplode(split_lines(lower_ascii(text_or_empty()))).alias(
        "line_no", "line"
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE))
    hashed = (
        docs.select("doc_id", document_key(), lines)
        .filter(F.length(trimmed_line) >= min_length)
        .withColumns(dict(zip(HASH_COLUMNS, hash128(trimmed_line))))
    )
    return materialize(hashed.drop("line"), "line-hashes")


def _id_range_filters(lines: DataFrame, num_batches: int) -> list[Column]:
    """Build filters splitting ``lines`` into up to ``num_batches`` even batches, largest ids first."""
    doc_id = F.col("doc_id")
    fractions = [n / num_batches for n in range(1, num_batches + 1)]
    quantiles = lines.select(F.percentile_approx(doc_id, fractions)).first()[0] or []
    filters, within_upper_bound = [], F.lit(True)
    for boundary in sorted(set(quantiles[:-1]), reverse=True):
        filters.append(within_upper_bound & (doc_id > boundary))
        within_upper_bound = doc_id <= boundary
    return [*filters, within_upper_bound | doc_id.isNull()]


def _find_lines_to_drop(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Return the ``line_numbers`` to drop from each affected document."""
    return (
        join_skewed(lines, index.repeated(lines), HASH_COLUMNS)
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc")
        .agg(F.collect_set("line_no").alias("line_numbers"))
    )


def _find_corpus_lines_to_drop(
    docs: DataFrame, min_length: int, min_documents: int, batches: int
) -> DataFrame:
    spark = docs.sparkSession
    lines = _hash_lines(docs, min_length)
    index = LineIndex(spark, work_folder(spark, "line-index"), min_documents)
    for batch_no, batch_filter in enumerate(_id_range_filters(lines, batches)):
        index.add(lines.filter(batch_filter), batch_no)
    return _find_lines_to_drop(lines, index)


def _drop_and_count_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    annotator = DocumentAnnotator(docs)
    line_numbers = annotator.look_up(lines_to_drop, document_key())["line_numbers"]
    return annotator.finish(
        text=remove_lines(text_or_empty(), line_numbers),
        n_lines=F.size(split_lines(text_or_empty())).cast("long"),
        n_dropped=F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long"),
    )


def dedup_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalised line of
    at least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept
    only in the one with the largest id. The corpus is added to a :class:`LineIndex` in ``batches``
    steps; the batch count bounds the size of each shuffle and does not affect the result.

    Every row is returned, even if no line is left. A null text is one empty line and becomes empty.
    Rows with the same id count as one document, and null is the smallest id. Long lines are not
    truncated. Conflicting input columns are overwritten, and empty input gives empty output.
    """
    return _drop_and_count_lines(
        docs, _find_corpus_lines_to_drop(docs, min_length, min_documents, batches)
    )


def strip_duplicate_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Like :func:`dedup_lines`, but changes only ``text`` and adds no columns."""
    lines_to_drop = _find_corpus_lines_to_drop(docs, min_length, min_documents, batches)
    annotator = DocumentAnnotator(docs)
    line_numbers = annotator.look_up(lines_to_drop, document_key())["line_numbers"]
    return annotator.finish(text=remove_lines(text_or_empty(), line_numbers))


def dedup_new_batch(
    docs: DataFrame, index: LineIndex, batch_no: int, min_length: int = 20
) -> DataFrame:
    """Add a batch to a persistent ``index`` and deduplicate it without rereading earlier texts.

    The result matches what :func:`dedup_lines` would return for these rows given all batches so
    far. Retrying an already indexed ``batch_no`` does not double-count.
    """
    lines = _hash_lines(docs, min_length)
    index.add(lines, batch_no)
    return _drop_and_count_lines(docs, _find_lines_to_drop(lines, index))
