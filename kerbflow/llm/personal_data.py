"""Detects and masks PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes reliably match the standard formats. A character-level BiLSTM-CRF also runs on every text
to catch variants: obfuscated addresses, national phone formats and mistyped card numbers.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.annotation import DocumentAnnotator
from kerbflow.llm.arrays import bounded_slices
from kerbflow.llm.corpus import sample_training_texts
from kerbflow.llm.personal_patterns import pattern_spans, augment_spans
from kerbflow.llm.span_tagger import WINDOW_SIZE, Span, SpanTagger, fit_tagger
from kerbflow.llm.text import text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_CHARS_AT_ONCE = 4_000_000
# Shorter spans cannot identify a person, so shorter predictions are discarded as noise.
_MIN_SPAN_LENGTH = 6


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Build training rows from an unlabelled corpus: ``text`` and its regex-matched ``spans``.

    Card numbers are labelled without the Luhn check, which a small network could not learn.
    """

    @F.arrow_udf(SPANS_TYPE)
    def label_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pattern_spans(text.as_py(), False) for text in texts], _ARROW_SPANS_TYPE
        )

    return docs.filter(F.col("text").rlike("[0-9@]")).select(
        "text", label_spans("text").alias("spans")
    )


def train_tagger(
    labelled: DataFrame,
    max_documents: int = 2000,
    max_chars: int = 4_000_000,
    hidden_size: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on ``text`` and its ``spans``, which have ``kind``, ``start`` and ``end``.

    Uses a sample limited to ``max_documents`` and ``max_chars``, augmented with a copy of each text
    whose spans are reformatted. ``hidden_size`` sets the network width and thus the time per
    character. Spans with null fields or out-of-bounds offsets are ignored. A tagger trained
    without any spans predicts none.
    """
    sample = sample_training_texts(
        labelled.select("text", "spans"), max_documents, max_chars
    )
    rng = np.random.default_rng(seed)
    examples = []
    for row in sorted(sample.collect(), key=lambda row: row.draw):
        raw_spans = (
            Span(span.kind, span.start, span.end) for span in row.spans or [] if span
        )
        spans = [
            s
            for s in raw_spans
            if None not in s and 0 <= s.start < s.end <= len(row.text)
        ]
        examples += [(row.text, spans), augment_spans(row.text, spans, rng)]
    return fit_tagger(examples, hidden_size, steps, rng)


def _merge_spans(base: Sequence[Span], tagged: Sequence[Span]) -> list[Span]:
    """Merge ``base`` spans (sorted by start) with ``tagged`` spans that overlap none of them."""
    starts = [span.start for span in base]
    max_ends = [0, *accumulate((span.end for span in base), max)]
    extra_spans = [
        span
        for span in tagged
        if span.end - span.start >= _MIN_SPAN_LENGTH
        and max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted([*base, *extra_spans], key=lambda span: span.start)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (matches plus predictions) to ``docs``.

    Offsets are in code points, end exclusive. Spans are sorted by start, then kind. Base spans of
    different kinds may overlap; a predicted span that overlaps a base span is dropped.

    Null and empty texts have no spans; long texts are not truncated. Duplicate rows get the same
    spans, conflicting input columns are overwritten, and empty input produces empty output.
    """

    @F.arrow_udf(f"base {SPANS_TYPE}, combined {SPANS_TYPE}")
    def detect_spans(batch: pa.Array) -> pa.Array:
        base, tagged = [], []
        for chunk in bounded_slices(
            pc.binary_length(batch).to_numpy() + WINDOW_SIZE, _CHARS_AT_ONCE
        ):
            texts = batch[chunk].to_pylist()
            base += map(pattern_spans, texts)
            tagged += tagger.spans(texts)
        arrays = [
            pa.array(spans, _ARROW_SPANS_TYPE)
            for spans in (base, map(_merge_spans, base, tagged))
        ]
        return pa.StructArray.from_arrays(arrays, ["base", "combined"])

    annotator = DocumentAnnotator(docs)
    detected = annotator.compute(detect_spans(text_or_empty()))
    return annotator.finish(base_spans=detected["base"], spans=detected["combined"])


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, read_pos = [], 0
    for span in spans:
        if span["start"] >= read_pos:
            parts += [text[read_pos : span["start"]], f"[{span['kind'].upper()}]"]
        read_pos = max(read_pos, span["end"])
    return "".join([*parts, text[read_pos:]])


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``[KIND]``, preserving nulls.

    Overlapping spans are merged into one mask, labelled with the first span's kind.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and _mask_text(text, row_spans or []) for text, row_spans in rows],
            pa.string(),
        )

    return mask(text, spans)
