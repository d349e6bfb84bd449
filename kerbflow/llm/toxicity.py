"""Scores documents for toxicity and locates the offending sentences.

Labels are document-level only. A logistic model over word features gives each sentence a
probability, and a document is clean only if all its sentences are (noisy-OR). Fitting this to the
labels identifies the toxic sentences, and a single insult is not diluted by a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator
from kerbflow.llm.arrays import nest, start_offsets, segment_sums, unnest
from kerbflow.llm.corpus import sample_training_texts
from kerbflow.llm.text import bind_once, text_or_empty, split_words

NUM_FEATURES = 1 << 22
# Word prefixes are features too, so the model generalises to other forms of the same word.
_STEM_LENGTHS = (4, 5)
# Matches cover the text without gaps: each includes its trailing punctuation and whitespace.
_SENTENCE_PATTERN = r"[^.!?\n。！？]++[.!?。！？\s]*+|[.!?。！？\s]++"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MIN_BIAS = -12.0
_INITIAL_LEAK = -5.0
_PENALISED_WEIGHT = 4.0
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The log odds of a sentence are ``bias`` plus the ``weights`` of its hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class _Bags:
    """Documents as bags of sentences, stored as a flat feature array plus segment lengths."""

    features: np.ndarray
    per_sentence: np.ndarray
    per_document: np.ndarray

    @classmethod
    def of(cls, documents: pa.ListArray) -> "_Bags":
        sentences, per_document = unnest(documents)
        features, per_sentence = unnest(sentences.field("features"))
        return cls(features.to_numpy() & (NUM_FEATURES - 1), per_sentence, per_document)

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each sentence's hazard, ``-log P(clean)``. A document's hazard is their sum."""
        return np.logaddexp(
            0, bias + segment_sums(weights[self.features], self.per_sentence)
        )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _featurize_sentences(text: Column) -> Column:
    """Return the ``length`` and hashed ``features`` of each sentence."""

    def hash_features(words: Column) -> Column:
        def hash_stems(length: int) -> Column:
            return F.transform(
                words, lambda word: F.hash(F.lit(length), word.substr(1, length))
            )

        return F.concat(
            F.transform(words, lambda word: F.hash(word)),
            *map(hash_stems, _STEM_LENGTHS),
        )

    return F.transform(
        split_words(text, _SENTENCE_PATTERN),
        lambda sentence: F.struct(
            F.length(sentence).alias("length"),
            bind_once(
                split_words(F.lower(sentence), _WORD_PATTERN), hash_features
            ).alias("features"),
        ),
    )


def _select_features(bags: _Bags, is_toxic: np.ndarray) -> np.ndarray:
    """Select features seen in at least two toxic documents, at over twice their clean rate."""
    sizes = segment_sums(bags.per_sentence, bags.per_document).astype(np.int64)
    doc_freq = np.zeros((2, NUM_FEATURES), np.int32)
    for label, start, size in zip(is_toxic.astype(int), start_offsets(sizes), sizes):
        doc_freq[label, bags.features[start : start + size]] += 1
    candidates = np.flatnonzero(doc_freq[1] >= 2)
    clean_rate = doc_freq[0, candidates] / max(np.sum(~is_toxic), 1)
    return candidates[doc_freq[1, candidates] / is_toxic.sum() > 2 * clean_rate]


def _fit(
    bags: _Bags, is_toxic: np.ndarray, clean_weight: float, penalty: float, steps: int
) -> ToxicityModel:
    """Minimise the log loss plus a ``penalty`` on the weights, using projected Adam.

    Two choices keep the bias low, and with it the score of a long clean text. The penalty
    saturates, so it selects features without shrinking large weights. Each document also has a
    noisy-OR *leak* term, which absorbs labels that no sentence explains and is dropped afterwards.
    """
    selected_features = _select_features(bags, is_toxic)
    is_selected = np.isin(bags.features, selected_features, kind="table")
    sentence_idx = np.searchsorted(
        np.cumsum(bags.per_sentence), np.flatnonzero(is_selected), side="right"
    )
    bags = _Bags(
        np.searchsorted(selected_features, bags.features[is_selected]),
        np.bincount(sentence_idx, minlength=len(bags.per_sentence)),
        bags.per_document,
    )
    initial_bias = np.log(is_toxic.sum() / len(bags.per_sentence))
    parameters = np.append(
        [_INITIAL_LEAK, initial_bias], np.zeros(len(selected_features))
    )
    lower_bounds = np.append([_MIN_BIAS, _MIN_BIAS], np.zeros(len(selected_features)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(steps):
        leak = np.logaddexp(0, parameters[0])
        bias = parameters[1]
        weights = parameters[2:]
        hazards = bags.hazards(weights, bias)
        doc_hazards = leak + segment_sums(hazards, bags.per_document)
        doc_grad = np.where(
            is_toxic,
            -np.exp(-doc_hazards) / _hazard_to_probability(doc_hazards),
            clean_weight,
        )
        sentence_grad = np.repeat(doc_grad, bags.per_document) * _hazard_to_probability(
            hazards
        )
        weight_grad = np.bincount(
            bags.features, sentence_grad[sentence_idx], len(selected_features)
        )
        gradient = np.append(
            [doc_grad.sum() * _hazard_to_probability(leak), sentence_grad.sum()],
            weight_grad + penalty * np.exp(-weights / _PENALISED_WEIGHT),
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        lr = 0.4 * (1 - step / steps)
        parameters = np.maximum(
            parameters - lr * first_moment / np.sqrt(second_moment + 1e-12),
            lower_bounds,
        )
    bias, weights = parameters[1], parameters[2:]
    return ToxicityModel(
        selected_features[weights > 0], weights[weights > 0], float(bias)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_chars: int = 8_000_000,
    penalty: float = 0.3,
    steps: int = 300,
) -> ToxicityModel:
    """Train on the ``docs`` whose id has a ``toxic`` value of 0 or 1 in ``labels``.

    Each class is sampled to at most ``max_documents`` texts and ``max_chars`` characters, then
    reweighted to the true class proportions. Weights are non-negative and regularised by
    ``penalty``, so the model is a sparse set of words and stems, and benign words cannot offset a
    toxic one.

    Null labels and empty texts are ignored, and duplicates count once. An id with both labels is
    toxic. Without any toxic example, the model predicts everything as clean.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    class_counts = doc_labels.agg(
        *[F.count_if(F.col("toxic") == label) for label in (0, 1)]
    ).first()

    def collect_examples(label: int) -> pa.ListArray:
        ids = doc_labels.filter(F.col("toxic") == label)
        sample = sample_training_texts(
            docs.select("doc_id", "text"), max_documents, max_chars, ids
        )
        arrow_table = sample.select(
            "draw", _featurize_sentences(F.col("text")).alias("sentences")
        ).toArrow()
        return arrow_table.sort_by("draw")["sentences"].combine_chunks()

    toxic_examples = collect_examples(1)
    if not len(toxic_examples):
        return ToxicityModel(np.zeros(0, int), np.zeros(0), _MIN_BIAS)
    bags = _Bags.of(pa.concat_arrays([toxic_examples, collect_examples(0)]))
    is_toxic = np.arange(len(bags.per_document)) < len(toxic_examples)
    clean_weight = (
        class_counts[0]
        / max(np.sum(~is_toxic), 1)
        * len(toxic_examples)
        / class_counts[1]
    )
    return _fit(bags, is_toxic, clean_weight, penalty, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of being toxic, and the ``offending`` sentences to ``docs``.

    Each offending sentence has ``start`` and ``end`` offsets in code points and its own ``score``.
    They are listed only for documents that reach ``threshold``: a sentence qualifies if it reaches
    the threshold itself or has at least half the document's highest sentence score. The threshold
    is inclusive.

    A null or empty text has no sentences and scores 0; long texts are not truncated. Duplicate rows
    get the same score, conflicting input columns are overwritten, and empty input stays empty.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def score(documents: pa.Array) -> pa.Array:
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        batches = (
            documents[start : start + 256] for start in range(0, len(documents), 256)
        )
        return pa.concat_arrays(
            [_predict_batch(batch, weights, model.bias, threshold) for batch in batches]
        )

    annotator = DocumentAnnotator(docs)
    prediction = annotator.compute(score(_featurize_sentences(text_or_empty())))
    return annotator.finish(
        score=prediction["score"], offending=prediction["offending"]
    )


def _predict_batch(
    documents: pa.ListArray, weights: np.ndarray, bias: float, threshold: float
) -> pa.StructArray:
    bags = _Bags.of(documents)
    hazards = bags.hazards(weights, bias)
    doc_scores = _hazard_to_probability(segment_sums(hazards, bags.per_document))
    sentence_scores = _hazard_to_probability(hazards)
    doc_idx = np.repeat(np.arange(len(documents)), bags.per_document)
    max_scores = np.zeros(len(documents))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    is_offending = (doc_scores[doc_idx] >= threshold) & (
        sentence_scores >= np.minimum(max_scores[doc_idx] / 2, threshold)
    )
    lengths = documents.flatten().field("length").to_numpy()
    starts = start_offsets(lengths)
    starts -= starts[start_offsets(bags.per_document)[doc_idx]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + lengths, sentence_scores], ["start", "end", "score"]
    )
    offending = nest(
        spans.filter(is_offending),
        np.bincount(doc_idx[is_offending], minlength=len(documents)),
    )
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])
