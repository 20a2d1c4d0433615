"""Find candidate regions to align between a bundle and earlier texts, using only k-mer positions.

A *hit* is a key whose first occurrence is in an earlier text. Hits that are close together in both texts are clustered
into a candidate region, or *lead*. The first pass uses seeds as keys: all word k-mers, where k is the length of the
exact match that every passage is guaranteed to contain.

If still earlier texts contain a passage in fragments, none of its seeds has its first occurrence in the actual source.
Spans that are not already known to be exact duplicates therefore emit second-pass keys, which no fragment contains:

- longer k-mers made of shared seeds, up to the minimum passage length, and
- each bigram around a lead, combined with its projected position in the lead's source. Two texts that copy the same
  fragment and continue alike thus share a key, however common the fragment is, without a pairwise comparison of all
  texts that contain it.
"""

from typing import NamedTuple

import numpy as np

from banktremor.llm.bundles import (
    HASH_MULTIPLIER,
    Bundle,
    KeyPositions,
    resolve_first_locations,
    find_shared_kmers,
)
from banktremor.llm.chaining import PassageRules, meets_seed_density
from banktremor.llm.packed import run_starts, concat_ranges

_SEEDS_PER_PHRASE = 3
_CELL_WORDS = 64


class Hits(NamedTuple):
    """Parallel arrays of key positions in the bundle, key lengths in words, and first-occurrence locations."""

    places: np.ndarray
    sizes: np.ndarray
    sources: np.ndarray

    def take(self, selector: np.ndarray) -> "Hits":
        """Select hits by index array or boolean mask."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return Hits(*(values.take(indices) for values in self))


def seed_keys(bundle: Bundle, rules: PassageRules) -> KeyPositions:
    """Return the key and position of every seed in every text."""
    return bundle.runs(rules.exact_words)


class SeedEvidence:
    """Derives a bundle's candidate regions from the first occurrences of its seeds.

    When hits on one diagonal cover the minimum passage length, those words are resolved as an exact duplicate. Only a
    sparse subset of the hits in such a run is retained, and other hits inside it are discarded.
    """

    def __init__(
        self,
        bundle: Bundle,
        rules: PassageRules,
        seed_lookup_results: list[bytes] | None,
    ):
        self._bundle = bundle
        self._rules = rules
        k = rules.exact_words
        self._shared, sources = find_shared_kmers(bundle, k, seed_lookup_results)
        hits = self._borrowed(Hits(self._shared, np.full(len(sources), k), sources))
        hits = hits.take(self._dense(hits.places, k))

        run_ids = self._groups(hits, (hits.sources - hits.places, 0), (hits.places, k))
        starts, ends = _group_extents(run_ids, hits.places, hits.sizes)
        is_exact = (ends - starts >= rules.min_words)[run_ids]
        self._settled = self._words_of(hits.places[is_exact], k)
        is_covered = self._settled[hits.places] & self._settled[hits.places + k - 1]
        is_sampled = (np.diff(run_ids << 32 | hits.places // k, prepend=-1) != 0) | (
            hits.places + k == ends[run_ids]
        )
        hits = hits.take(np.where(is_exact, is_sampled, ~is_covered))
        lead_ids = self._leads_of(hits)
        has_min_seeds = np.bincount(lead_ids)[lead_ids] >= rules.least_lead_seeds
        self._hits = hits.take(has_min_seeds)
        self._leads = lead_ids[has_min_seeds]

    def second_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the second-pass keys, their positions and their lengths in words."""
        rules = self._rules
        kmers = self._bundle.kmers
        parts = []
        unresolved_before = np.append(0, np.cumsum(~self._settled))
        for size in (_SEEDS_PER_PHRASE * rules.exact_words, rules.min_words):
            last_seed_positions = self._shared[size - rules.exact_words :]
            positions = self._shared[: len(last_seed_positions)]
            positions = positions[
                last_seed_positions - positions == size - rules.exact_words
            ]
            positions = positions[
                unresolved_before[positions + size] > unresolved_before[positions]
            ]
            parts.append(
                (kmers(positions, size), positions, np.full(len(positions), size))
            )

        positions, source_offsets = self._surroundings()
        bins = ((positions + source_offsets) // _CELL_WORDS).astype(np.uint64)
        parts.append(
            (
                kmers(positions, 2) + bins * np.uint64(HASH_MULTIPLIER),
                positions,
                np.full(len(positions), 2),
            )
        )
        return tuple(map(np.concatenate, zip(*parts)))

    def leads(self, second_pass_results: list[bytes] | None) -> np.ndarray:
        """Return a 4 x N array with each lead's start and end in the bundle, then its start and end in the source."""
        keys, positions, sizes = self.second_keys()
        new_hits = self._borrowed(
            Hits(
                positions,
                sizes,
                resolve_first_locations(keys, positions, second_pass_results),
            )
        )
        hits = Hits(
            *map(
                np.concatenate,
                zip(
                    self._hits,
                    new_hits.take((new_hits.sizes > 2) | self._beyond_chance(new_hits)),
                ),
            )
        )
        lead_ids = self._leads_of(hits)
        return np.array(
            [
                *_group_extents(lead_ids, hits.places, hits.sizes),
                *_group_extents(lead_ids, hits.sources, hits.sizes),
            ]
        )

    def _beyond_chance(self, new_hits: Hits) -> np.ndarray:
        """Return a mask of the second-pass hits that are unlikely to be coincidental.

        Around a frequently duplicated line, many common bigrams match some other copy by chance. A bigram therefore
        counts only if shared bigrams around it are as dense as in a passage and another is nearby on the same diagonal.
        """
        is_shared = self._words_of(self._hits.places, self._rules.exact_words - 1)
        is_shared[new_hits.places] = True
        is_shared[is_shared] = self._dense(np.flatnonzero(is_shared), 2)
        run_ids = self._groups(
            new_hits,
            (new_hits.sources - new_hits.places, 0),
            (new_hits.places, self._rules.exact_words),
        )
        starts, ends = _group_extents(run_ids, new_hits.places, new_hits.sizes)
        return is_shared[new_hits.places] & (ends - starts > 2)[run_ids]

    def _surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unresolved positions near fragments that meet the seed density, and their offsets to the source."""
        bundle = self._bundle
        margin = self._rules.min_words
        is_dense = self._dense(self._hits.places, self._rules.exact_words)
        hits = self._hits.take(is_dense)
        lead_ids = np.unique_inverse(self._leads[is_dense]).inverse_indices
        segment_ids = (
            hits.places - _group_extents(lead_ids, hits.places, hits.sizes)[0][lead_ids]
        ) // margin
        anchor_ids = self._groups(hits, (lead_ids << 32 | segment_ids, 0))
        starts, ends = _group_extents(anchor_ids, hits.places, hits.sizes)
        window_starts, window_ends = bundle.around(starts, ends, margin)
        source_offsets = hits.sources[hits.places.searchsorted(starts)] - starts
        sizes = window_ends - 1 - window_starts
        positions = concat_ranges(window_starts, sizes)
        is_unresolved = ~self._settled[positions]
        return positions[is_unresolved], np.repeat(source_offsets, sizes)[is_unresolved]

    def _borrowed(self, hits: Hits) -> Hits:
        bundle = self._bundle
        shared = hits.take(hits.sources >= 0)
        return shared.take(
            shared.sources < bundle.base + bundle.firsts[bundle.owners[shared.places]]
        )

    def _dense(self, positions: np.ndarray, k: int) -> np.ndarray:
        """Apply ``meets_seed_density`` per text, offsetting positions so that no window spans two texts."""
        return meets_seed_density(
            positions + self._bundle.owners[positions] * (3 * self._rules.min_words),
            k,
            self._rules,
        )

    def _words_of(self, positions: np.ndarray, size: int) -> np.ndarray:
        mask = np.zeros(len(self._bundle.codes), bool)
        for offset in range(size):
            mask[offset:][positions] = True
        return mask

    def _leads_of(self, hits: Hits) -> np.ndarray:
        max_gap = self._rules.min_words
        return self._groups(
            hits,
            (hits.sources, max_gap),
            (hits.places, max_gap),
            (hits.sources, max_gap),
        )

    def _groups(self, hits: Hits, *criteria: tuple[np.ndarray, int]) -> np.ndarray:
        """Assign each hit a group ID: group by text, then split on gaps for each ``(values, max_gap)`` in turn."""
        group_ids = self._bundle.owners[hits.places]
        for values, max_gap in criteria:
            order, is_boundary = _split_on_gaps(group_ids, values, max_gap)
            group_ids[order[1:]] = np.cumsum(is_boundary)
            group_ids[order[:1]] = 0
        return group_ids


def _split_on_gaps(
    group_ids: np.ndarray, values: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by group and value, and a mask of where the group changes or a gap exceeds ``max_gap``.

    Hits are already nearly sorted by group, so sorting on one composite key is much faster than sorting on two keys.
    """
    min_value = int(values.min(initial=0))
    width = int(values.max(initial=0)) - min_value + max_gap + 1
    if (int(group_ids.max(initial=0)) + 1) * width >> 63:
        order = np.lexsort((values, group_ids))
        return order, (np.diff(group_ids[order]) != 0) | (
            np.diff(values[order]) > max_gap
        )
    sort_keys = group_ids * width + (values - min_value)
    order = sort_keys.argsort(kind="stable")
    return order, np.diff(sort_keys.take(order)) > max_gap


def _group_extents(
    group_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(group_ids, kind="stable")
    boundaries = run_starts(group_ids[order])
    return np.minimum.reduceat(starts[order], boundaries), np.maximum.reduceat(
        (starts + sizes)[order], boundaries
    )
