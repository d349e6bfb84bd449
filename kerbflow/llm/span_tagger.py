"""Trains the BiLSTM-CRF on labelled spans and runs inference on texts of any length.

Texts are decoded in overlapping windows. Adjacent tag sequences are merged where they agree, as
close as possible to the middle of the overlap, and spans are extracted from the merged sequence.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm import bilstm_crf
from kerbflow.llm.arrays import code_points, concat_ranges, start_offsets

WINDOW_SIZE = 512
WINDOW_OVERLAP = 64

_STRIDE = WINDOW_SIZE - WINDOW_OVERLAP
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_WINDOW_SIZE = 96
_TRAINING_BATCH_SIZE = 48

# Maps each ASCII character to a symbol, with a final entry for all non-ASCII characters. Digits
# share one symbol, letters are lowercased, and control characters map to spaces.
_SYMBOL_TABLE = np.array(
    [
        ord("0" if chr(code).isdigit() else max(chr(code).lower(), " "))
        for code in range(129)
    ],
    np.uint8,
)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(code_points(text), mode="clip")


def merge_overlap_tags(left_tags: np.ndarray, right_tags: np.ndarray) -> np.ndarray:
    """Merge the tags that two adjacent windows predict for their overlap, one overlap per row."""
    positions = np.arange(left_tags.shape[1])
    cost = np.abs(positions - len(positions) // 2) + len(positions) * (
        left_tags != right_tags
    )
    return np.where(positions < cost.argmin(axis=1)[:, None], left_tags, right_tags)


@dataclass(frozen=True)
class SpanTagger:
    """A trained span tagger. Tag 0 means outside any span; the other tags map to ``kinds``."""

    kinds: tuple[str, ...]
    network: bilstm_crf.Network

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch."""
        lengths = np.array([len(text) for text in texts])
        window_counts = np.maximum(-((WINDOW_OVERLAP - lengths) // _STRIDE), 1)
        # Texts are laid out in rows of one stride, plus an extra row for each text's last window.
        first_rows = start_offsets(window_counts + 1)
        padded = (
            text.ljust((count + 1) * _STRIDE)
            for text, count in zip(texts, window_counts)
        )
        tags = self._path(
            _encode_text("".join(padded)), concat_ranges(first_rows, window_counts)
        )
        boundaries = np.flatnonzero(
            np.diff(tags, prepend=np.uint8(0), append=np.uint8(0))
        )
        text_indices = (
            np.searchsorted(first_rows * _STRIDE, boundaries, side="right") - 1
        )
        spans_by_text = [[] for _ in texts]
        for text_idx, start, end in zip(text_indices, boundaries, boundaries[1:]):
            offset = first_rows[text_idx] * _STRIDE
            if tags[start] and start - offset < lengths[text_idx]:
                bounds = int(start - offset), int(min(end - offset, lengths[text_idx]))
                spans_by_text[text_idx].append(
                    Span(self.kinds[tags[start] - 1], *bounds)
                )
        return spans_by_text

    def _path(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Decode the windows starting at ``rows`` and merge them into one tag per symbol."""
        windows = sliding_window_view(symbols, WINDOW_SIZE)[rows * _STRIDE]
        batches = np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE))
        tags = np.concatenate(
            [bilstm_crf.decode(self.network, batch.T.copy()).T for batch in batches]
        )
        path = np.zeros((len(symbols) // _STRIDE, _STRIDE), np.uint8)
        path[rows + 1, :WINDOW_OVERLAP] = tags[:, _STRIDE:]
        path[rows] = tags[:, :_STRIDE]
        right_idx = np.flatnonzero(np.diff(rows) == 1) + 1
        path[rows[right_idx], :WINDOW_OVERLAP] = merge_overlap_tags(
            tags[right_idx - 1, _STRIDE:], tags[right_idx, :WINDOW_OVERLAP]
        )
        return path.ravel()


def fit_tagger(
    examples: Iterable[tuple[str, Sequence[Span]]],
    hidden_size: int,
    steps: int,
    rng: np.random.Generator,
) -> SpanTagger:
    """Train a tagger on windows sampled from the example texts.

    Half of the windows are sampled around spans, balanced across kinds. A quarter are sampled
    around digits and special characters, the likeliest false positives, and the rest uniformly.
    """
    examples = list(examples)
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    padding = " " * _TRAINING_WINDOW_SIZE
    symbols = _encode_text(padding.join(["", *(text for text, _ in examples), ""]))
    tags = np.zeros(len(symbols), np.uint8)
    offset = len(padding)
    centres: dict[str, list[int]] = {kind: [] for kind in kinds}
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1
            centres[kind].append(offset + (start + end) // 2)
        offset += len(text) + len(padding)
    special_positions = np.flatnonzero(
        ~np.isin(symbols, _encode_text(" ,.abcdefghijklmnopqrstuvwxyzé"))
    )
    centres_by_kind = [np.array(positions) for positions in centres.values()]

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        quarter = _TRAINING_BATCH_SIZE // 4
        samples = [
            rng.choice(positions, -(-2 * quarter // len(kinds)))
            for positions in centres_by_kind
        ]
        samples.append(
            rng.choice(
                special_positions if len(special_positions) else len(symbols), quarter
            )
        )
        samples.append(rng.choice(len(symbols), quarter))
        anchors = np.concatenate(samples)
        shifts = rng.integers(len(padding) // 4, 3 * len(padding) // 4, len(anchors))
        positions = np.arange(len(padding))[:, None] + (anchors - shifts).clip(
            0, len(symbols) - len(padding)
        )
        return symbols[positions], tags[positions]

    network = bilstm_crf.init_network(
        len(_SYMBOL_TABLE), len(kinds) + 1, hidden_size, rng
    )
    bilstm_crf.fit(network, sample_batch, steps if kinds else 0)
    return SpanTagger(kinds, network)
