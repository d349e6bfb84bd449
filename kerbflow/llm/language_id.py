"""Identifies the language of a text as the character n-gram model with the lowest cross-entropy.

Spark counts the n-grams of all training texts. One text in ten is held out to calibrate a
cross-entropy threshold per language, so that a text which fits no language can be rejected.

N-grams are never pruned. Models too large for memory are stored in a table: tasks score the most
frequent n-grams from an in-memory subset, and the rest are scored by joining with the table.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator
from kerbflow.llm.arrays import nest, segment_sums
from kerbflow.llm.kneser_ney import (
    NGRAM_ORDER,
    CharacterModel,
    iter_ngram_blocks,
    is_scored,
    build_symbol_table,
)
from kerbflow.llm.stored_models import (
    collect_top_ngrams,
    estimate_model_table,
    look_up_bits,
)
from kerbflow.llm.text import bind_once, text_or_empty, hash128
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize, release, temporary_tables, work_folder

UNDETERMINED = "und"

_MAX_LANGUAGES = 10_000
_CALIBRATION_FOLDS = 10
_STEPS_PER_BIT = 100
_COUNTS_SCHEMA = "lang string, set_aside boolean, gram bigint, n bigint"
_TEXT_KEY_TYPE = "struct<high: bigint, low: bigint>"
_RARE_NGRAMS_SCHEMA = f"doc {_TEXT_KEY_TYPE}, gram bigint, n bigint, is_first boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their cross-entropy rejection thresholds, in bits.

    If ``table_path`` is set, the full models are stored there and ``models`` holds only a subset.
    """

    symbols: np.ndarray
    models: Mapping[str, CharacterModel]
    limits: Mapping[str, float] = field(default_factory=dict)
    table_path: str | None = None

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the ``ngrams`` that can be scored without the model table."""
        in_memory = np.full(len(ngrams), self.table_path is None)
        for model in self.models.values():
            in_memory[~in_memory] = model.shares[-1].get(ngrams[~in_memory], 0) > 0
        return in_memory

    def cross_entropies(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text (row) and language (column), and symbol counts by text.

        Both cover only in-memory n-grams; :func:`identify_languages` adds the rest.
        """
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for rows, sizes, ngrams, indexes in iter_ngram_blocks(texts, self.symbols):
            scored = is_scored(ngrams) & self.holds(ngrams)
            lengths[rows] += segment_sums(scored[indexes], sizes)
            for column, model in enumerate(self.models.values()):
                bits[rows, column] += segment_sums(
                    (model.bits(ngrams) * scored)[indexes], sizes
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _count_ngrams(examples: DataFrame, symbols: np.ndarray) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["lang", "set_aside"])
                .aggregate([])
                .to_pylist()
            ):
                in_group = pc.and_(
                    *[pc.equal(batch[name], key) for name, key in group.items()]
                )
                for _, _, ngrams, indexes in iter_ngram_blocks(
                    batch["text"].filter(in_group), symbols
                ):
                    keys = {
                        name: pa.repeat(key, len(ngrams)) for name, key in group.items()
                    }
                    counts = {"gram": ngrams.view(np.int64), "n": np.bincount(indexes)}
                    yield pa.record_batch(keys | counts).filter(is_scored(ngrams))

    train_count = F.when(~F.col("set_aside"), F.col("n"))
    counts = examples.mapInArrow(count_partition, _COUNTS_SCHEMA).groupBy(
        "lang", "gram"
    )
    return counts.agg(F.sum(train_count).alias("fitted"), F.sum("n").alias("seen"))


def _select_training_counts(counts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the training counts ``n`` and the number of n-grams per language, sorted by name.

    A language with only held-out texts falls back to training on those.
    """
    sizes = (
        counts.groupBy("lang")
        .agg(F.count("fitted"), F.count("seen"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(sizes) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    is_holdout_only = F.col("lang").isin(
        [lang for lang, num_train, _ in sizes if not num_train]
    )
    train_count = F.when(is_holdout_only, F.col("seen")).otherwise(F.col("fitted"))
    model_sizes = {
        lang: num_train or num_total for lang, num_train, num_total in sorted(sizes)
    }
    return counts.select("lang", "gram", train_count.alias("n")).dropna(), model_sizes


def _estimate_models(examples: DataFrame, max_grams: int) -> LanguageModels:
    spark = examples.sparkSession
    symbols = build_symbol_table()
    counts, model_sizes = _select_training_counts(
        materialize(_count_ngrams(examples, symbols), "gram-counts")
    )
    if sum(model_sizes.values()) > max_grams:
        path = work_folder(spark, "language-models")
        estimate_model_table(counts).write.parquet(path)
        partial_models = collect_top_ngrams(
            spark.read.parquet(path), list(model_sizes), max_grams
        )
        return LanguageModels(symbols, partial_models, table_path=path)
    models = {
        lang: CharacterModel.estimate(
            group["gram"].to_numpy().view(np.uint64), group["n"].to_numpy()
        )
        for lang, group in counts.toArrow().to_pandas().groupby("lang", sort=True)
    }
    return LanguageModels(symbols, models)


def _text_key() -> Column:
    return F.struct(*hash128(text_or_empty())).cast(_TEXT_KEY_TYPE).alias("doc")


def _rare_ngram_entropies(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Compute per-text ``entropies`` and ``length`` over the n-grams that need a table lookup."""

    def extract_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_doc_idx = -1
            for rows, sizes, ngrams, indexes in iter_ngram_blocks(
                batch["text"], models.symbols
            ):
                is_rare = (is_scored(ngrams) & ~models.holds(ngrams))[indexes]
                doc_idx = np.repeat(np.arange(rows.start, rows.stop), sizes)[is_rare]
                pairs, counts = np.unique(
                    doc_idx * len(ngrams) + indexes[is_rare], return_counts=True
                )
                doc_idx, ngram_idx = np.divmod(pairs, len(ngrams))
                is_first = np.diff(doc_idx, prepend=last_doc_idx) > 0
                last_doc_idx = doc_idx.max(initial=last_doc_idx)
                keys = {
                    "doc": batch["doc"].take(doc_idx),
                    "gram": ngrams[ngram_idx].view(np.int64),
                }
                yield pa.record_batch(keys | {"n": counts, "is_first": is_first})

    texts = docs.where(_has_letter()).select(_text_key(), "text")
    rare_ngrams = materialize(
        texts.mapInArrow(extract_rare_ngrams, _RARE_NGRAMS_SCHEMA), "rare-grams"
    )
    model_table = docs.sparkSession.read.parquet(models.table_path)
    bits = look_up_bits(model_table, list(models.models), rare_ngrams)
    means = [
        F.sum(F.col("n") * F.col("bits")[i]) / F.sum("n")
        for i in range(len(models.models))
    ]
    # Duplicate texts share a key, and each copy contributes exactly one is_first row.
    length = F.sum("n") / F.count_if("is_first")
    per_text = join_skewed(rare_ngrams, bits, ["gram"]).groupBy("doc")
    entropies = per_text.agg(F.array(*means).alias("entropies"), length.alias("length"))
    entropies = materialize(entropies, "rare-entropies")
    release(rare_ngrams, bits)
    return entropies


def _compute_entropies(
    annotator: DocumentAnnotator, docs: DataFrame, models: LanguageModels
) -> Column:
    """Compute the per-language ``entropies`` of the full ``text`` and its ``length`` in symbols."""

    @F.arrow_udf("entropies array<double>, length double")
    def score_in_memory(texts: pa.Array) -> pa.Array:
        entropies, lengths = models.cross_entropies(texts)
        per_text = nest(entropies.ravel(), np.full(len(texts), len(models.models)))
        return pa.record_batch(
            {"entropies": per_text, "length": lengths}
        ).to_struct_array()

    in_memory = annotator.compute(
        F.when(_has_letter(), score_in_memory(text_or_empty()))
    )
    if models.table_path is None:
        return in_memory
    rare = annotator.look_up(_rare_ngram_entropies(docs, models), _text_key())
    length = in_memory["length"] + rare["length"]

    def weighted_mean(in_memory_entropy: Column, rare_entropy: Column) -> Column:
        return (
            in_memory_entropy * in_memory["length"] + rare_entropy * rare["length"]
        ) / length

    entropies = F.zip_with(in_memory["entropies"], rare["entropies"], weighted_mean)
    combined = F.struct(entropies.alias("entropies"), length.alias("length"))
    return F.when(rare.isNull(), in_memory).otherwise(combined)


def _predict_language(
    annotator: DocumentAnnotator, docs: DataFrame, models: LanguageModels
) -> Column:
    """Return the best ``lang`` for ``text``, with its ``entropy`` and posterior ``score``."""
    if not models.models:
        return F.lit(None).cast("struct<lang: string, entropy: double, score: double>")

    def select_language(stats: Column) -> Column:
        def build_prediction(min_entropy: Column) -> Column:
            def add_odds(acc: Column, entropy: Column) -> Column:
                # N-grams overlap, so a text has fewer independent observations than symbols.
                return acc + F.pow(
                    2.0, (min_entropy - entropy) * stats["length"] / NGRAM_ORDER
                )

            position = F.array_position(stats["entropies"], min_entropy).cast("int")
            return F.struct(
                F.element_at(F.lit(list(models.models)), position).alias("lang"),
                min_entropy.alias("entropy"),
                (1 / F.aggregate(stats["entropies"], F.lit(0.0), add_odds)).alias(
                    "score"
                ),
            )

        return F.when(
            stats.isNotNull(),
            bind_once(F.array_min(stats["entropies"]), build_prediction),
        )

    return bind_once(_compute_entropies(annotator, docs, models), select_language)


def _calibrate_thresholds(
    examples: DataFrame, models: LanguageModels, reject_rate: float
) -> dict[str, float]:
    """Compute per-language cross-entropy thresholds that bound false rejections at ``reject_rate``.

    Uses the split conformal bound. A language with too few examples gets no threshold.
    """
    histogram = (
        identify_languages(examples, models)
        .groupBy(
            "lang",
            (F.col("lang_pred") == F.col("lang")).alias("is_right"),
            F.ceil(F.col("cross_entropy") * _STEPS_PER_BIT).alias("step"),
        )
        .count()
    )
    bins_by_lang = defaultdict(list)
    for lang, is_correct, step, count in sorted(histogram.collect()):
        if is_correct:
            bins_by_lang[lang].append((step, count))
    thresholds = {}
    for lang, bins in bins_by_lang.items():
        cumulative_counts = np.cumsum([count for _, count in bins])
        bin_idx = np.searchsorted(
            cumulative_counts, (cumulative_counts[-1] + 1) * (1 - reject_rate)
        )
        if bin_idx < len(bins):
            thresholds[lang] = bins[bin_idx][0] / _STEPS_PER_BIT
    return thresholds


def train_language_models(
    docs: DataFrame, max_grams: int = 2_000_000, reject_rate: float = 0.002
) -> LanguageModels:
    """Train and calibrate a model for each language in the ``lang`` column, using all its texts.

    ``max_grams`` caps the n-grams collected and sent to tasks, and does not affect results. Larger
    models are stored in the shared folder, and remain usable for as long as their ``table_path``
    exists. The false rejection rate per language is at most about ``reject_rate``.
    Rows with a null language or no letters are ignored; duplicate rows are each counted.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    examples = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"), is_holdout.alias("set_aside"), "text"
    )
    with temporary_tables():
        fitted = _estimate_models(examples, max_grams)
    if not fitted.models:
        return fitted
    return replace(
        fitted,
        limits=_calibrate_thresholds(examples.where("set_aside"), fitted, reject_rate),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest per-symbol ``cross_entropy``, to ``docs``.

    ``score`` is its posterior probability among the trained languages. A text is ``rejected`` if it
    exceeds that language's threshold. Ties go to the first language by name. Null texts, texts
    with no letters, and all texts if there are no models get ``und`` and score 0 and are rejected.

    Long texts are not truncated, and duplicate rows get the same result. Conflicting input columns
    are overwritten, and empty input gives empty output.
    """
    annotator = DocumentAnnotator(docs)
    prediction = annotator.compute(_predict_language(annotator, docs, models))
    thresholds = F.create_map(
        *[F.lit(part) for entry in models.limits.items() for part in entry]
    )
    threshold = F.try_element_at(
        thresholds.cast("map<string, double>"), prediction["lang"]
    )
    return annotator.finish(
        lang_pred=F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(prediction["score"], F.lit(0.0)),
        cross_entropy=prediction["entropy"],
        rejected=F.coalesce(prediction["entropy"] > threshold, prediction.isNull()),
    )
