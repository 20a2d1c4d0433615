"""Exact nearest-neighbour search in a codebook by slicing and intersecting (Nene and Nayar 1997).

An entry within distance ``r`` of a point lies within ``r`` of it in every dimension. With the entries sorted by a
coordinate, that slice is a range, and its set of entries is the difference of two prefix bitmasks. The slices of all
dimensions are ANDed, and full distances are computed only for the remaining candidates.
"""

import math

import numpy as np

_MASK_BITS = 64
_GUESS_DIMENSIONS = 3


class CodebookIndex:
    """A nearest-neighbour index over one codebook.

    Entries and points are rows of 64-bit integers, or of Python integers if squared distances would overflow.
    """

    def __init__(self, entries: np.ndarray):
        entry_ids = np.arange(len(entries), dtype=np.uint64)
        entry_masks = np.zeros(
            (len(entries), math.ceil(len(entries) / _MASK_BITS)), "<u8"
        )
        entry_masks[entry_ids, entry_ids // _MASK_BITS] = 1 << entry_ids % _MASK_BITS
        self._entries = entries
        self._order = np.argsort(entries.T, axis=1, kind="stable")
        self._coordinates = np.take_along_axis(entries.T, self._order, axis=1)
        self._prefixes = np.pad(
            np.bitwise_or.accumulate(entry_masks[self._order], axis=1),
            [(0, 0), (1, 0), (0, 0)],
        )
        self._widest = np.argsort(-entries.astype(float).var(axis=0))[
            :_GUESS_DIMENSIONS
        ]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lower index."""
        masks = self.candidates(points, self._radii(points))
        point_ids, entry_ids = np.nonzero(
            np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        )
        distances = self._distances(points[point_ids], entry_ids)
        all_point_ids = np.arange(len(points))
        min_distances = np.minimum.reduceat(
            distances, point_ids.searchsorted(all_point_ids)
        )
        min_indices = np.flatnonzero(distances == min_distances[point_ids])
        return (
            entry_ids[min_indices[point_ids[min_indices].searchsorted(all_point_ids)]],
            min_distances,
        )

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius in every dimension."""
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for point_coords, entry_coords, prefixes in zip(
            points.T, self._coordinates, self._prefixes
        ):
            starts = entry_coords.searchsorted(point_coords - radii)
            ends = entry_coords.searchsorted(point_coords + radii, "right")
            masks &= prefixes[ends] ^ prefixes[starts]
        return masks

    def _radii(self, points: np.ndarray) -> np.ndarray:
        """Return each point's search radius: the distance to the closest of a few probed entries.

        The nearest entry and all its ties lie within this radius.
        """
        probes = (
            self._order[axis].take(
                self._coordinates[axis].searchsorted(points[:, axis]), mode="clip"
            )
            for axis in self._widest
        )
        squared_radii = np.minimum.reduce(
            [self._distances(points, probe) for probe in probes]
        )
        if squared_radii.dtype == object:
            return np.frompyfunc(math.isqrt, 1, 1)(squared_radii)
        return np.sqrt(squared_radii).astype(np.int64) + 1

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        deltas = points - self._entries[entries]
        return np.einsum("ij,ij->i", deltas, deltas)
