"""Bags (multisets) of word shingles and their BagMinHash signatures.

Each unit of a shingle's weight has a Poisson process whose points are assigned to random signature components, and
each component keeps its earliest point. The probability that two bags match in a component therefore equals their
weighted Jaccard similarity. The processes for a weight range are simulated as a single process, which is split only
if it has a point early enough to affect the signature.
See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are counts, so an integer grid introduces no discretisation error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyward.llm.batches import lengths_to_offsets, concat_ranges, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleBags:
    """Flattened shingle hashes for a batch of texts, sorted within each text, with the shingle count per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words_per_shingle: int) -> ShingleBags:
        """Build shingle bags from lower-cased words split on ASCII whitespace.

        Texts with fewer than ``words_per_shingle`` words, including empty texts, are padded to one shingle.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        vocab = (
            pc.utf8_lower(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

        word_counts = tokens.value_lengths().to_numpy()
        offsets = lengths_to_offsets(np.maximum(word_counts, words_per_shingle))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        hashes = padded
        for shift in range(1, words_per_shingle):
            hashes = _mix64(hashes[:-1]) + padded[shift:]
        sizes = np.diff(offsets) - words_per_shingle + 1
        bags = cls(_mix64(hashes[concat_ranges(offsets[:-1], sizes)]), sizes)
        for bag in bags.split(bags.shingles):
            bag.sort()
        return bags

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-shingle values into one view per text."""
        return np.split(values, lengths_to_offsets(self.sizes)[1:-1])

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def weighted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the frequency of each distinct shingle in each text."""
        is_first = np.zeros(len(self.shingles), bool)
        is_first[run_starts(self.shingles)] = is_first[
            lengths_to_offsets(self.sizes)[:-1]
        ] = True
        first_idx = np.flatnonzero(is_first)
        return first_idx, np.diff(first_idx, append=len(self.shingles))

    def occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence number, so set overlap of the hashes equals multiset overlap."""
        return _mix64(
            self.shingles
            + concat_ranges(0, self.weighted()[1]).astype(np.uint64)
            * _SPLITMIX_INCREMENT
        )


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Compute each bag's signature: one 32-bit hash per component, identifying its earliest point.

    Points are generated up to a time horizon that is likely to fill every component. Bags with an empty component
    are retried with double the horizon, so the result matches that of the unbounded processes.
    """
    first_idx, weights = bags.weighted()
    shingles = bags.shingles[first_idx]
    bag_ids = bags.owners()[first_idx]
    min_points = np.full((len(bags.sizes), num_components), _EMPTY)
    horizons = num_components * (math.log(num_components) + 3) / bags.sizes
    while len(bag_ids):
        _run_unit_processes(
            min_points,
            horizons,
            *_init_unit_processes(shingles, weights, bag_ids, horizons),
        )
        needs_retry = (min_points == _EMPTY).any(axis=1)[bag_ids]
        shingles = shingles[needs_retry]
        weights = weights[needs_retry]
        bag_ids = bag_ids[needs_retry]
        horizons = 2 * horizons
    return min_points.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature components, using a different seed per band."""
    keys = np.arange(num_bands, dtype=np.uint64) * _SPLITMIX_INCREMENT
    for component in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = _mix64(keys + component)
    return keys.view(np.int64)


def _init_unit_processes(
    shingles: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag ID, RNG state and first arrival time of each unit process with a point before the horizon.

    Splitting starts from the weight ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. A range's first point is assigned
    to either half with equal probability, and the other half draws an additional waiting time. Random numbers depend
    only on the shingle and the range, so a shingle generates the same points in every bag.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(shingles)), range_counts)
    exponents = concat_ranges(0, range_counts)
    starts = (1 << exponents) >> 1
    widths = np.maximum(starts, 1)
    states = _derive_seeds(shingles[shingle_idx], starts, widths)
    times = _exponential_waiting_times(states) / widths
    unit_processes = []
    while len(shingle_idx):
        is_active = (times < horizons[bag_ids[shingle_idx]]) & (
            starts < weights[shingle_idx]
        )
        unit_idx = np.flatnonzero(is_active & (widths == 1))
        split_idx = np.flatnonzero(is_active & (widths > 1))
        unit_processes.append(
            (bag_ids[shingle_idx[unit_idx]], states[unit_idx], times[unit_idx])
        )

        shingle_idx = shingle_idx[split_idx]
        starts = starts[split_idx]
        widths = widths[split_idx] // 2
        times = times[split_idx]
        states = states[split_idx] + _SPLITMIX_INCREMENT
        in_upper_half = (_mix64(states) >> 63).astype(np.int64)
        selected_starts = starts + widths * in_upper_half
        sibling_starts = starts + widths * (1 - in_upper_half)
        sibling_states = _derive_seeds(shingles[shingle_idx], sibling_starts, widths)
        times = np.concatenate(
            [times, times + _exponential_waiting_times(sibling_states) / widths]
        )
        starts = np.concatenate([selected_starts, sibling_starts])
        states = np.concatenate([states, sibling_states])
        shingle_idx = np.tile(shingle_idx, 2)
        widths = np.tile(widths, 2)
    return tuple(map(np.concatenate, zip(*unit_processes)))


def _run_unit_processes(
    min_points: np.ndarray,
    horizons: np.ndarray,
    bag_ids: np.ndarray,
    states: np.ndarray,
    times: np.ndarray,
) -> None:
    """Simulate the unit processes up to the horizon, updating ``min_points`` in place.

    Each point packs its arrival time into the high 32 bits and a random value into the low 32 bits.
    """
    num_components = min_points.shape[1]
    while len(bag_ids):
        random_bits = _mix64(states + _SPLITMIX_INCREMENT)
        target_idx = bag_ids * num_components + (
            (random_bits >> 32) * num_components >> 32
        ).astype(np.int64)
        # Positive floats have the same sort order as their bit patterns.
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | random_bits & 0xFFFFFFFF
        )
        np.minimum.at(min_points.ravel(), target_idx, points)
        states = states + _SPLITMIX_INCREMENT + _SPLITMIX_INCREMENT
        times = times + _exponential_waiting_times(states)
        active_idx = np.flatnonzero(times < horizons[bag_ids])
        bag_ids = bag_ids[active_idx]
        states = states[active_idx]
        times = times[active_idx]


def _derive_seeds(
    shingles: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Derive an RNG seed per shingle and weight range. Twice the midpoint uniquely identifies each range."""
    return _mix64(
        shingles + (2 * starts + widths).astype(np.uint64) * _SPLITMIX_INCREMENT
    )


def _exponential_waiting_times(states: np.ndarray) -> np.ndarray:
    """Draw an exponential waiting time with rate 1 from each RNG state."""
    return -np.log(((_mix64(states) >> 12).astype(np.int64) + 0.5) * 2.0**-52)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31
