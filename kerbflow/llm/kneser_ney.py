"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

An n-gram packs ``NGRAM_ORDER`` 16-bit symbols into one unsigned integer, with the predicted symbol
in the lowest bits.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from kerbflow.llm.arrays import bounded_slices, code_points, start_offsets

NGRAM_ORDER = 4
BITS_PER_SYMBOL = 16
NUM_SYMBOLS = 1 << BITS_PER_SYMBOL

_CHARS_AT_ONCE = 2_000_000
# Multiplying by an odd number permutes the 64-bit integers, so distinct n-grams never collide.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol: letters and marks are lowercased, and all others map to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for code in range(len(table)):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = 1 + ord(chr(code).lower()[0]) % (NUM_SYMBOLS - 1)
    return table


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << BITS_PER_SYMBOL * length) - 1)


def is_scored(ngrams: np.ndarray) -> np.ndarray:
    """Return whether each n-gram predicts a letter or word end rather than a repeated separator."""
    return _ngram_suffix(ngrams, 2) != 0


def iter_ngram_blocks(
    texts: pa.StringArray, symbol_table: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams of ``texts`` in blocks of bounded size. A long text may span blocks.

    Each block is a tuple of its row slice, the n-gram count per row, its unique n-grams, and the
    index of each n-gram occurrence into those unique values.
    """
    sizes = pc.utf8_length(texts).to_numpy() + NGRAM_ORDER
    for rows in bounded_slices(sizes, _CHARS_AT_ONCE):
        stream = (" " * NGRAM_ORDER).join(["", *texts[rows].to_pylist(), ""])[1:]
        bounds = np.append(start_offsets(sizes[rows]), sizes[rows].sum())
        for start in range(0, bounds[-1], _CHARS_AT_ONCE):
            block = symbol_table[
                code_points(stream[start : start + _CHARS_AT_ONCE + NGRAM_ORDER - 1])
            ]
            ngrams = np.zeros(len(block) - NGRAM_ORDER + 1, np.uint64)
            for offset in range(NGRAM_ORDER):
                ngrams <<= np.uint64(BITS_PER_SYMBOL)
                ngrams |= block[offset : offset + len(ngrams)]
            indices, unique_ngrams = pd.factorize(ngrams, size_hint=NUM_SYMBOLS)
            yield rows, np.diff(
                bounds.clip(start, start + len(ngrams))
            ), unique_ngrams, indices


def estimate_discount(n1: int | Column, n2: int | Column) -> float | Column:
    """Estimate the discount from the number of n-grams seen once (``n1``) and twice (``n2``)."""
    return (n1 + 1) / (n1 + 2 * n2 + 2)


@dataclass(frozen=True)
class HashArray:
    """A mapping from n-grams to floats, stored as parallel arrays of sorted hashes and values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a mapping from distinct ``ngrams`` to ``values``."""
        hashes = ngrams * _HASH_MULTIPLIER
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Look up ``ngrams`` by binary search, returning ``default`` for missing ones."""
        if not len(self.hashes):
            return np.full(len(ngrams), default, np.float32)
        hashes = ngrams * _HASH_MULTIPLIER
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A Kneser-Ney character model with tables for each order, starting from unigrams.

    ``shares`` holds discounted n-gram probabilities and ``leftovers`` holds context backoff weights.
    """

    shares: tuple[HashArray, ...]
    leftovers: tuple[HashArray, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model to distinct ``ngrams`` and their ``counts``.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        discounted_probs, backoff_weights = [], []
        for order in range(NGRAM_ORDER, 0, -1):
            discount = estimate_discount(np.sum(counts == 1), np.sum(counts == 2))
            contexts, context_idx = np.unique(
                ngrams >> np.uint64(BITS_PER_SYMBOL), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append(
                HashArray.of(ngrams, (counts - discount) / totals[context_idx])
            )
            backoff_weights.append(
                HashArray.of(contexts, discount * np.bincount(context_idx) / totals)
            )
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(reversed(discounted_probs)), tuple(reversed(backoff_weights)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 1 / NUM_SYMBOLS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), 1
        ):
            suffix = _ngram_suffix(ngrams, order)
            probs = (
                discounted_probs.get(suffix, 0)
                + backoff_weights.get(suffix >> np.uint64(BITS_PER_SYMBOL), 1) * probs
            )
        return -np.log2(probs)
