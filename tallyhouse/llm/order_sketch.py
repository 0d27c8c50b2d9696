"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment of word k-mers.

The similarity of two texts is the identity of the optimal alignment of their k-mer sequences: matches divided by the
total of matches, insertions and deletions. It equals the Jaccard similarity of the k-mers when the shared ones appear
in the same order, and drops when passages are reordered. Near duplicates must meet the threshold on both measures.
"""

from math import ceil

import numpy as np
import xxhash

EPSILON = 1e-9

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_RANK_BATCH_SIZE = 1 << 20
_FIRST_BAND, _BAND_GROWTH = 256, 8


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> bytes:
    """Lowercase the text, split it on whitespace and concatenate the four-byte hashes of its words."""
    return b"".join(map(xxhash.xxh32_digest, text.lower().split()))


def kmers(words: bytes, k: int) -> np.ndarray:
    """Hash each window of k consecutive words, in text order. A text with fewer than k words yields one k-mer."""
    hashes = np.frombuffer(words.ljust(4 * k, b"\0"), "<u4").astype(np.uint64)
    combined = np.zeros(len(hashes) - k + 1, np.uint64)
    for offset in range(k):
        combined = _mix_hash(combined + hashes[offset : offset + len(combined)])
    return combined


def distinct(sequence: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(sequence)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def label_occurrences(sequence: np.ndarray) -> np.ndarray:
    """Make repeated k-mers unique within a text by hashing each with its occurrence index."""
    sorted_values = np.sort(sequence)
    is_repeat = np.append(False, sorted_values[1:] == sorted_values[:-1])
    occurrence = np.zeros(len(sequence), np.uint64)
    if is_repeat.any():
        indices = np.arange(len(sequence))
        occurrence[np.argsort(sequence, kind="stable")] = (
            indices - np.maximum.accumulate(np.where(is_repeat, 0, indices))
        )
    return _mix_hash(sequence + occurrence)


def hash_functions(n_functions: int) -> np.ndarray:
    """Return a column vector of deterministic odd multipliers, each defining a pseudo-random permutation of k-mers."""
    return np.array(
        [[xxhash.xxh64_intdigest(b"", seed) | 1] for seed in range(n_functions)],
        np.uint64,
    )


def order_sketch(
    sequence: np.ndarray, multipliers: np.ndarray, n_picks: int
) -> np.ndarray:
    """For each hash function, select the `n_picks` smallest labelled k-mers and hash them together in text order."""
    labelled, n_picks = label_occurrences(sequence), min(n_picks, len(sequence))
    batch_size = max(1, _RANK_BATCH_SIZE // len(sequence))
    selected_indices = [
        np.sort(
            np.argpartition(
                multipliers[start : start + batch_size] * labelled, n_picks - 1
            )[:, :n_picks]
        )
        for start in range(0, len(multipliers), batch_size)
    ]
    buckets = multipliers[:, 0]
    for selected_kmers in sequence[np.concatenate(selected_indices)].T:
        buckets = _mix_hash(buckets + selected_kmers)
    return buckets.view(np.int64)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())


def _matches_within_band(
    a: np.ndarray, b: np.ndarray, min_matches: int, lower_band: int, upper_band: int
) -> bool:
    """Return whether an alignment within the diagonal band reaches `min_matches`. Keeps only one DP row in memory."""
    scores = np.zeros(len(b) + 1, np.int32)
    for row, kmer in enumerate(a):
        low = max(0, row - lower_band)
        high = min(len(b), row + upper_band + 1)
        cells = scores[low + 1 : high + 1]
        np.maximum.accumulate(
            np.maximum(cells, scores[low:high] + (b[low:high] == kmer)), out=cells
        )
        if scores[high] >= min_matches or scores[high] + len(a) - row - 1 < min_matches:
            break
    return bool(scores[high] >= min_matches)


def meets_similarity_threshold(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the alignment similarity of two k-mer sequences is at least `threshold`. The result is exact."""
    min_matches = ceil(threshold / (1 + threshold) * (len(a) + len(b)) - EPSILON)
    if min(len(a), len(b)) < min_matches:
        return False
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    # Trim the common prefix, then reverse to trim the common suffix. Both are always part of an optimal alignment.
    for _ in range(2):
        prefix_len = _common_prefix_length(a, b)
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    # An alignment with enough matches skips at most this many k-mers of each sequence, which bounds the band width.
    lower_band = len(a) - min_matches
    upper_band = len(b) - min_matches
    if min_matches <= 0 or min(lower_band, upper_band) < 0:
        return min_matches <= 0
    band_width = _FIRST_BAND + abs(lower_band - upper_band)
    while not _matches_within_band(
        a, b, min_matches, min(lower_band, band_width), min(upper_band, band_width)
    ):
        if band_width >= max(lower_band, upper_band):
            return False
        band_width *= _BAND_GROWTH
    return True


def are_near_duplicates(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether two k-mer sequences meet `threshold` on both Jaccard and alignment similarity.

    The Jaccard check rejects pairs that align only because repeated filler outweighs the rest of the text.
    """
    union_size = len(distinct(np.concatenate([a, b])))
    total_size = len(distinct(a)) + len(distinct(b))
    return (
        total_size - union_size >= threshold * union_size - EPSILON
        and meets_similarity_threshold(a, b, threshold)
    )
