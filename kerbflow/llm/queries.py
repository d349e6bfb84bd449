"""Predefined reports, each applying one operator to a corpus directory.

Texts and long lists are output as SHA-256 digests, so runs can be compared without storing them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.chat import format_conversations
from kerbflow.llm.corpus import is_held_out, read_table
from kerbflow.llm.decontamination import find_contamination
from kerbflow.llm.jaccard_join import similarity_classes
from kerbflow.llm.language_id import identify_languages, train_language_models
from kerbflow.llm.licences import scan_licences
from kerbflow.llm.line_dedup import dedup_lines
from kerbflow.llm.mixing import cycling_weights, plan_mix
from kerbflow.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from kerbflow.llm.personal_patterns import KINDS
from kerbflow.llm.quality import MEASURES, assess_quality
from kerbflow.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = cycling_weights(5, 2, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    offsets = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("offending_sentences"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and the number of regex matches per kind."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, train_tagger(label_by_patterns(docs))).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality measures and filter result, using ``source`` as the host."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a hash of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_models(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their strictest terms and the matching sentences."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licences").cast("long").alias("n_licences"),
        F.array_join("licences", ",").alias("licences"),
        "terms",
        F.array_join("licence_sentences", ",").alias("sentences"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of linked documents."""
    clusters = similarity_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links", "class_size")


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training windows with loss masks."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


REPORTS = (
    benchmark_overlap,
    chat_windows,
    deduplicated_lines,
    language_predictions,
    licence_findings,
    near_duplicate_classes,
    personal_data_spans,
    quality_verdicts,
    source_mix,
    toxicity_scores,
)
