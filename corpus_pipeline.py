"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight them.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.corpus import read_table
from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.jaccard_join import drop_near_duplicates
from kerbflow.llm.line_dedup import strip_duplicate_lines
from kerbflow.llm.mixing import build_mixed_corpus, plan_mix
from kerbflow.llm.quality import filter_quality
from kerbflow.llm.queries import SOURCE_WEIGHTS
from kerbflow.session import temporary_tables, work_folder
from kerbflow.sources.files import Folder


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and heavily stripped documents."""
    return _recompute_n_chars(filter_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents. Keeps all rows; null texts become empty."""
    return _recompute_n_chars(strip_duplicate_lines(docs))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, exact duplicates or texts with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and ``epoch``. Null is treated as a separate source."""
    return build_mixed_corpus(plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``; empty input yields an empty mix.

    Each stage is checkpointed as Parquet on shared storage, so losing an executor only reruns its
    in-flight tasks. The stage's temporary tables and the previous checkpoint are then cleaned up.
    Extra input columns pass through all stages, unless the last adds a column of the same name.
    """
    work_dir = Folder(spark, work_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = []
    for name, stage in STAGES:
        stage_paths.append(work_dir.new_path(name))
        with temporary_tables():
            stage(spark, docs, sf_dir).write.parquet(stage_paths[-1])
        docs = spark.read.parquet(stage_paths[-1])
        if len(stage_paths) > 1:
            work_dir.discard(stage_paths[-2])
    return docs
