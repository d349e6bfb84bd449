"""Per-task kernels for the Jaccard join: MinHash signatures, Bayesian pruning and exact similarity.

Input texts are lists of word hashes. Pruning follows Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search" (2012), using the variant with exact verification.
"""

import math

import numpy as np
import pyarrow as pa

from kerbflow.llm.arrays import (
    bounded_slices,
    nest,
    concat_ranges,
    start_offsets,
    segment_sums,
    unnest,
)

# A signature keeps 16 bits per MinHash value. Each band packs four values into one 64-bit long.
NUM_HASHES = 128
NUM_BANDS = NUM_HASHES // 4
# Number of MinHash values compared between posterior checks.
COMPARISON_STEP = 16

_WORDS_IN_CACHE = 1 << 14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=NUM_HASHES, dtype=np.uint32) | 1
)


def hash_shingles(texts: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count of each text.

    A text shorter than ``width``, even an empty one, yields a single shingle.
    """
    words, sizes = unnest(texts)
    starts = start_offsets(np.maximum(sizes, width))
    padded = np.zeros(starts[-1] + max(sizes[-1], width), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.to_numpy().view(np.uint64)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(sizes - width + 1, 1)
    return hashes[concat_ranges(starts, counts)], counts


def compute_signatures(texts: pa.ListArray, width: int) -> pa.ListArray:
    """Compute the MinHash signature of each text, packed into ``NUM_BANDS`` bands."""
    signatures = np.empty((len(texts), NUM_HASHES), np.uint16)
    for chunk in bounded_slices(texts.value_lengths().to_numpy(), _WORDS_IN_CACHE):
        hashes, counts = hash_shingles(texts[chunk], width)
        hashes32 = hashes.astype(np.uint32)
        starts = start_offsets(counts)
        for column, multiplier in enumerate(_MULTIPLIERS):
            min_hashes = np.minimum.reduceat(hashes32 * multiplier, starts)
            signatures[chunk, column] = min_hashes ^ (min_hashes >> 16)
    return nest(signatures.view(np.int64).ravel(), np.full(len(texts), NUM_BANDS))


def posterior_tail_probability(
    threshold: float, matches: int, num_compared: int
) -> float:
    """Return the posterior probability that similarity >= ``threshold``, under a uniform prior.

    This upper tail of a beta distribution equals the lower tail of a binomial distribution.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the cumulative matches needed at each step for the posterior to reach ``tolerance``."""
    return [
        sum(
            posterior_tail_probability(threshold, m, num_compared) < tolerance
            for m in range(num_compared)
        )
        for num_compared in range(COMPARISON_STEP, NUM_HASHES + 1, COMPARISON_STEP)
    ]


def prune_pairs(
    bands: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    required_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the (``left``, ``right``) row pairs that reach ``required_matches`` at every step."""
    signatures = (
        bands.flatten()
        .to_numpy()
        .view(np.uint16)
        .reshape(len(bands), -1, COMPARISON_STEP)
    )
    matches = np.zeros(len(left), np.uint8)
    for step, min_matches in enumerate(required_matches):
        is_match = signatures[left, step] == signatures[right, step]
        matches += np.bitwise_count(np.packbits(is_match).view(np.uint16))
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _shingle_sets(texts: pa.ListArray, width: int) -> list[np.ndarray]:
    hashes, counts = hash_shingles(texts, width)
    return [
        np.unique(shingles)
        for shingles in np.split(hashes.view(np.int64), start_offsets(counts)[1:])
    ]


def majority_shingles(texts: pa.ListArray, width: int) -> np.ndarray:
    """Return the shingles that occur in more than half of ``texts``."""
    distinct, doc_counts = np.unique(
        np.concatenate(_shingle_sets(texts, width)), return_counts=True
    )
    return distinct[2 * doc_counts > len(texts)]


def drifts(
    texts: pa.ListArray, width: int, centroid: np.ndarray, threshold: float
) -> np.ndarray:
    """Compute each text's drift, a weighted distance from the ``centroid`` shingle set.

    Suppose two texts together lack m of the c centroid shingles and have e extra ones. Their
    intersection is at least c - m and their union at most c + e, so they meet the threshold t if
    (m + t * e) / c <= 1 - t. A text's drift is its contribution to the left-hand side.
    """
    sets = _shingle_sets(texts, width)
    overlaps = np.array(
        [
            len(np.intersect1d(shingles, centroid, assume_unique=True))
            for shingles in sets
        ]
    )
    missing = len(centroid) - overlaps
    extra = np.array([len(shingles) for shingles in sets]) - overlaps
    return (missing + threshold * extra) / max(len(centroid), 1)


def _diff_from_majority(
    texts: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the symmetric difference between each text's shingles and the majority shingles.

    Returns the 0-based ids of the differing shingles, their count per text and each text's set size.
    """
    hashes, counts = hash_shingles(texts, width)
    distinct, shingle_ids = np.unique(hashes, return_inverse=True)
    row_offsets = np.arange(len(texts)) * len(distinct)
    pair_keys = np.sort(np.repeat(row_offsets, counts) + shingle_ids)
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    majority_ids = np.flatnonzero(
        2 * np.bincount(pair_keys % len(distinct)) > len(texts)
    )
    diff_keys = np.setxor1d(
        pair_keys, np.add.outer(row_offsets, majority_ids), assume_unique=True
    )
    rows, shingle_ids = np.divmod(diff_keys, len(distinct))
    return (
        shingle_ids,
        np.bincount(rows, minlength=len(texts)),
        np.bincount(pair_keys // len(distinct)),
    )


def jaccard(
    texts: pa.ListArray, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity per (``left``, ``right``) row pair; ``left`` must be sorted.

    Two sets differ exactly where their diffs against a third set differ. Near-duplicates have small
    diffs against their majority set, so the cost per pair scales with edits rather than length.
    """
    diff_ids, counts, set_sizes = _diff_from_majority(texts, width)
    starts = start_offsets(counts)
    in_left_diff = np.zeros(diff_ids.max(initial=0) + 1, bool)
    overlaps = np.zeros(len(left))
    for row, offset, num_pairs in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_diff = diff_ids[starts[row] : starts[row] + counts[row]]
        right_rows = right[offset : offset + num_pairs]
        in_left_diff[left_diff] = True
        right_diffs = diff_ids[concat_ranges(starts[right_rows], counts[right_rows])]
        overlaps[offset : offset + num_pairs] = segment_sums(
            in_left_diff[right_diffs], counts[right_rows]
        )
        in_left_diff[left_diff] = False
    sym_diff_sizes = counts[left] + counts[right] - 2 * overlaps
    total_sizes = set_sizes[left] + set_sizes[right]
    return (total_sizes - sym_diff_sizes) / (total_sizes + sym_diff_sizes)


def label_components(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    roots = np.arange(num_rows)
    while not np.array_equal(roots[left], roots[right]):
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
