"""PartEnum signatures for sets of 64-bit features (Arasu, Ganti and Kaushik, 2006).

The Hamming distance between sets that meet a Jaccard threshold is bounded by a function of their
sizes. Sets are therefore grouped into size bands. For each band, the feature domain is partitioned
so that the number of parts exceeds half the maximum distance, which guarantees that some part
contains at most one difference. Each part is split into cells, and every leave-one-out subset of
its cells produces a signature. Both sets get the same signature from the subset that excludes the
differing cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartwheel.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    assign_hash_buckets,
)


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. A set has one entry for each of its one or two size bands."""

    sets: np.ndarray
    allowances: np.ndarray
    part_offsets: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the set index of each signature, aligned with the flattened `values`."""
        return np.repeat(self.sets, np.diff(self.part_offsets) * self.values.shape[1])

    def prefixes(self, ranks: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Prefix-filter each entry to its rarest signatures, so that any match still shares one.

        `ranks` is a global signature ordering, with 0 for signatures unique to one set. One
        unmatched signature in a part implies at least one difference, and a part with no matches
        implies at least two. Similar sets therefore share a signature before this lower bound
        exceeds the maximum distance in `allowances`.

        Yields (set index, lower bound on the distance to any other set, prefix ranks), skipping
        entries that cannot have a match.
        """
        ranks = ranks.reshape(self.values.shape)
        rank_bounds = np.stack(
            [np.minimum.reduce(list(ranks.T)), np.maximum.reduce(list(ranks.T))]
        )
        min_distances = np.diff(
            lengths_to_offsets((rank_bounds == 0).sum(axis=0))[self.part_offsets]
        )
        for entry in np.flatnonzero(min_distances <= self.allowances):
            parts = slice(*self.part_offsets[entry : entry + 2])
            max_distance = self.allowances[entry]
            cutoff = np.partition(rank_bounds[:, parts], max_distance, axis=None)[
                max_distance
            ]
            entry_ranks = ranks[parts]
            yield self.sets[entry], min_distances[entry], entry_ranks[
                (entry_ranks > 0) & (entry_ranks <= cutoff)
            ]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of `percent`.

    The required number of parts is multiplied by `spare`, so that prefix filtering can drop a set's
    most frequent signatures, such as those from empty cells or boilerplate.
    """

    percent: int
    cells_per_part: int = 3
    spare: float = 1.2

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.cells_per_part < 2 or self.spare < 1:
            raise ValueError(
                "Need 0 < percent <= 100, two cells a part, and spare >= 1."
            )

    def signatures(self, features: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute signatures for each set features[offsets[i]:offsets[i + 1]]. Empty sets get none.

        A pair is matched in the band of its smaller set, so a set also gets signatures for the next
        lower band if that band could contain a match. `allowances` holds each entry's maximum
        Hamming distance to such a match.
        """
        sizes = np.diff(offsets)
        distance_percent = 100 - self.percent
        band_limits = self._band_tops(sizes.max(initial=1))
        set_bands = np.searchsorted(band_limits, sizes)
        non_empty = np.flatnonzero(sizes)
        cross_band = non_empty[
            self.percent * sizes[non_empty]
            <= 100 * band_limits[set_bands[non_empty] - 1]
        ]
        set_indices = np.concatenate([non_empty, cross_band])
        entry_bands = np.concatenate([set_bands[non_empty], set_bands[cross_band] - 1])
        max_distances = np.concatenate(
            [
                sizes[non_empty] * distance_percent // self.percent,
                (sizes[cross_band] + band_limits[set_bands[cross_band] - 1])
                * distance_percent
                // (100 + self.percent),
            ]
        )

        part_counts = (
            band_limits[entry_bands] * distance_percent // self.percent * self.spare / 2
        ).astype(np.int64) + 2
        cell_counts = part_counts * self.cells_per_part
        feature_counts = sizes[set_indices]
        entry_features = features[concat_ranges(offsets[set_indices], feature_counts)]
        cell_indices = np.repeat(lengths_to_offsets(cell_counts)[:-1], feature_counts)
        cell_indices += assign_hash_buckets(
            entry_features, np.repeat(cell_counts, feature_counts)
        )
        cell_sums = np.zeros((part_counts.sum(), self.cells_per_part), np.uint64)
        np.add.at(cell_sums.ravel(), cell_indices, entry_features)

        subset_sums = sum(cell_sums.T)[:, None] - cell_sums
        subset_sums += mix64(concat_ranges(entry_bands << 40, cell_counts)).reshape(
            cell_sums.shape
        )
        return Signatures(
            set_indices,
            max_distances,
            lengths_to_offsets(part_counts),
            mix64(subset_sums),
        )

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each band's maximum set size. Matching sets are at most one band apart."""
        band_limits = [0]
        while band_limits[-1] < max_size:
            band_limits.append(
                max(
                    (band_limits[-1] + 1) * 100**2 // self.percent**2,
                    band_limits[-1] * 9 // 8,
                )
            )
        return np.array(band_limits)
