"""Word shingle sets: SuperMinHash signatures, prefix filtering and exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator (Steele et al., 2014).
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_FRACTION_BITS = 48
_UNSET = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    Signatures have ``signature_size`` values. The LSH band size is the largest for which two sets exactly at the
    threshold share no band with probability at most ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    signature_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.signature_size <= 256
        ):
            raise ValueError(
                "percent must be from 1 to 100, shingle_words positive, and signature_size from 1 to 256"
            )

    @property
    def band_size(self) -> int:
        def false_negative_rate(size: int) -> float:
            return (1 - (self.percent / 100) ** size) ** (self.signature_size // size)

        return max(
            (
                size
                for size in range(1, self.signature_size + 1)
                if false_negative_rate(size) <= self.miss_chance
            ),
            default=1,
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = hashes = np.fromiter(
        map(xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles[:-1] * _GOLDEN + hashes[offset:]
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def super_minhash(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute a signature for each set (Ertl, "SuperMinHash", 2017).

    Two signatures agree in a slot with probability equal to the Jaccard similarity of their sets.

    Each element permutes the slots and gives its j-th slot the candidate value j plus a random fraction. Each slot
    keeps its minimum. Because an element ranks only one slot first, the minima come from different elements more often
    than with independent hashes, which lowers the variance. A set exits early once all its slots have a value, since
    higher ranks cannot lower them.
    """
    signatures = np.full((len(sets), size), _UNSET)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    state = np.concatenate(sets)
    permutations = perm_offsets = None
    for rank in range(size):
        state = state + _GOLDEN
        random_bits = _mix_hash(state).view(np.int64)
        # Advance each element's Fisher-Yates shuffle by one swap.
        slot = rank + ((random_bits >> _FRACTION_BITS & 0xFFFF) * (size - rank) >> 16)
        if rank:
            swap_index = perm_offsets + slot
            slot = permutations[swap_index]
            permutations[swap_index] = permutations[perm_offsets + rank]
        candidate = rank << _FRACTION_BITS | random_bits & (1 << _FRACTION_BITS) - 1
        np.minimum.at(signatures.ravel(), set_ids * size + slot, candidate)
        unfinished = (signatures.max(axis=1) == _UNSET)[set_ids]
        set_ids = set_ids[unfinished]
        state = state[unfinished]
        if not set_ids.size:
            break
        if rank:
            perm_offsets = perm_offsets[unfinished]
        else:
            # Allocate permutations lazily to save memory: only small sets get past the first rank.
            permutations = np.tile(np.arange(size, dtype=np.uint8), len(state))
            perm_offsets = np.arange(len(state)) * size
            permutations[perm_offsets + slot[unfinished]] = 0
    return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return the LSH bucket keys of each signature, hashing each band's index and values."""
    num_bands = signatures.shape[1] // band_size
    keys = np.arange(num_bands, dtype=np.uint64) * _GOLDEN
    for offset in range(band_size):
        keys = _mix_hash(
            keys
            + signatures.view(np.uint64)[:, offset : num_bands * band_size : band_size]
        )
    return keys.view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def rarest_shingles(
    shingles: np.ndarray, counters: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return a set's rarest shingles, rarest first, for prefix filtering.

    The prefix is long enough to overlap the prefix of any matching set. Frequencies are estimated from hash-bucketed
    counters; inaccurate counts only affect performance and never cause a missed match.
    """
    order = np.argsort(counters[shingles.view(np.int64) % len(counters)], kind="stable")
    return shingles[order[: len(shingles) * (100 - threshold_percent) // 100 + 1]].view(
        np.int64
    )


def spanning_links(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield (root, member) index pairs spanning the similarity graph's connected components, at most one per set.

    Each set is compared exactly, and only with unvisited sets, so a cluster of near-duplicates takes a single pass.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    shingle_ids = shingle_ids[is_shared]
    shared_counts = np.bincount(set_ids, minlength=len(sets))
    shingle_ids_by_set = np.split(shingle_ids, np.cumsum(shared_counts)[:-1])
    is_candidate = 100 * shared_counts >= threshold_percent * sizes
    in_current_set = np.zeros(len(frequencies), bool)
    for root in np.flatnonzero(is_candidate).tolist():
        component = [root] if is_candidate[root] else []
        is_candidate[root] = False
        for member in component:
            set_ids, shingle_ids = (
                set_ids[is_candidate[set_ids]],
                shingle_ids[is_candidate[set_ids]],
            )
            if not set_ids.size:
                return
            in_current_set[shingle_ids_by_set[member]] = True
            overlap = np.bincount(
                set_ids[in_current_set[shingle_ids]], minlength=len(sets)
            )
            in_current_set[shingle_ids_by_set[member]] = False
            matches = np.flatnonzero(
                100 * overlap >= threshold_percent * (sizes + sizes[member] - overlap)
            ).tolist()
            is_candidate[matches] = False
            component.extend(matches)
            yield from ((root, other) for other in matches)
