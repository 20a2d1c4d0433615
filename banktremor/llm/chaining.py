"""Fuzzy passage matching between two word sequences using exact seed matches, collinear chaining and alignment.

Words are 32-bit codes. Chaining with a Fenwick tree follows Abouelhoda and Ohlebusch (2005).
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for detecting duplicate passages. All lengths are in words.

    A passage starts and ends with words that match its source, has at least ``min_words`` words, and has at most
    ``1 - min_identity`` edits per word. Candidates are found through shared seeds of length ``seed_words``, shortened
    if needed so that every passage contains one. Alignment is triggered by ``lead_seeds`` nearby seeds that first
    occur in the same document. Chains are penalised by ``gap_cost`` for each word skipped on either side, and are
    split at gaps longer than ``max_gap``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 20
    seed_words: int = 4
    lead_seeds: int = 3
    gap_cost: float = 0.5

    @property
    def min_source_words(self) -> int:
        """The minimum number of source words that a passage must match."""
        return math.ceil(self.min_identity * self.min_words - _ROUNDING_TOLERANCE)

    @cached_property
    def exact_words(self) -> int:
        """The effective seed length. Every passage has an exact match this long, regardless of edit positions."""
        max_runs = (1 - self.min_identity) * self.min_words + 1
        return max(
            1,
            min(
                self.seed_words,
                math.ceil(
                    self.min_identity * self.min_words / max_runs - _ROUNDING_TOLERANCE
                ),
            ),
        )

    @property
    def least_lead_seeds(self) -> float:
        """``lead_seeds``, capped at the number of seeds guaranteed in a minimum-length passage."""
        return min(self.lead_seeds, self.intact(self.min_words, self.exact_words))

    @cached_property
    def most_edits(self) -> int:
        """The edit budget for ``2 * min_words`` words. Any longer passage contains a shorter valid passage."""
        return math.ceil((1 - self.min_identity) * (2 * self.min_words))

    def least_words(self, edits: int) -> float:
        """Return the minimum passage length that allows this many edits, or infinity if above ``2 * min_words``."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return next(
            (length for length in lengths if self.allows(length, edits)), math.inf
        )

    def allows(self, length: int, edits: int) -> bool:
        """Return whether an alignment with this length and edit count is a valid passage."""
        return (
            length >= self.min_words
            and length - edits >= self.min_identity * length - _ROUNDING_TOLERANCE
        )

    def intact(self, length: int, k: int) -> float:
        """Return a lower bound on a passage's shared k-mers. Each edit affects at most ``k`` (Ukkonen 1992)."""
        return (
            length - k + 1 - k * (1 - self.min_identity) * length - _ROUNDING_TOLERANCE
        )


class Match(NamedTuple):
    """A query span, the matching source span, and the number of edits between them."""

    first: int
    end: int
    source_first: int
    source_end: int
    edits: int = 0


def make_kmer_hasher(codes: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """Return a function that maps start positions and a length ``k`` to 64-bit polynomial k-mer hashes."""
    powers, inverses = (
        np.full(len(codes), factor, np.uint64).cumprod()
        for factor in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(codes * powers)) * np.uint64(
        _HASH_MULTIPLIER
    )
    return (
        lambda positions, k: (prefix_sums[positions + k] - prefix_sums[positions])
        * inverses[positions]
    )


def hash_all_kmers(codes: np.ndarray, k: int) -> np.ndarray:
    """Hash every k-mer by combining the hashes of its halves. Matches ``make_kmer_hasher``; best for small ``k``."""
    if k == 1:
        return codes * np.uint64(_HASH_MULTIPLIER)
    half = k // 2
    prefix_hashes = hash_all_kmers(codes, half)
    suffix_hashes = hash_all_kmers(codes, k - half) if k % 2 else prefix_hashes
    hashes = suffix_hashes[half:] * np.uint64(_HASH_MULTIPLIER**half % (1 << 64))
    hashes += prefix_hashes[: len(hashes)]
    return hashes


def meets_seed_density(
    positions: np.ndarray, k: int, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the sorted shared k-mer positions that fall in a window dense enough for a passage.

    Every passage contains a valid passage shorter than ``2 * min_words``. Those lengths are checked in ten buckets,
    each using the k-mer count of its shortest length and the window size of its longest.
    """
    counts = np.zeros(len(positions), np.int32)
    indices = np.arange(len(positions))
    for count, window_size in _density_thresholds(k, rules):
        window_ends = positions[count - 1 :]
        if len(window_ends):
            np.copyto(
                counts[: len(window_ends)],
                count,
                where=window_ends - positions[: len(window_ends)] < window_size,
            )
    return np.maximum.accumulate(indices + counts) > indices


@lru_cache
def _density_thresholds(k: int, rules: PassageRules) -> tuple[tuple[int, int], ...]:
    step = math.ceil(rules.min_words / 10)
    lengths = range(rules.min_words, 2 * rules.min_words, step)
    return tuple(
        (max(math.ceil(rules.intact(min_length, k)), 1), min_length + step - k)
        for min_length in lengths
    )


class SourceSpan:
    """A span of a source document to match passages against."""

    def __init__(self, codes: np.ndarray, rules: PassageRules):
        self._codes, self._rules = codes, rules

    @cached_property
    def _words(self) -> list[int]:
        return self._codes.tolist()

    def passages_in(self, query: np.ndarray) -> Iterator[Match]:
        """Yield the query passages that match this source, covering every exact match of at least ``min_words``.

        Each chain's gaps are scored by edit distance and its ends are extended. If the result is not a valid passage,
        the chain is split at its highest-cost gap and the parts are retried, down to single matches.
        """
        if not (candidate_mask := self._may_repeat(query)).any():
            return
        query_words = query.tolist()
        for chain in find_collinear_chains(
            self._exact_matches(query),
            self._rules.gap_cost,
            self._rules.exact_words - 1,
        ):
            gap_edits = [
                self._gap_edits(left, right, query_words)
                for left, right in pairwise(chain)
            ]
            split_points = [
                index for index, edits in enumerate(gap_edits, 1) if edits == math.inf
            ]
            pending = list(pairwise([0, *split_points, len(chain)]))
            while pending:
                low, high = pending.pop()
                head = chain[low]
                tail = chain[high - 1]
                inner_edits = gap_edits[low : high - 1]
                if not candidate_mask[head.first : tail.end].any():
                    continue
                core = Match(
                    head.first,
                    tail.end,
                    head.source_first,
                    tail.source_end,
                    sum(inner_edits),
                )
                if passage := self._extended(core, query_words):
                    candidate_mask[passage.first : passage.end] = False
                    yield passage
                elif inner_edits:
                    split_index = low + inner_edits.index(max(inner_edits)) + 1
                    pending += [(low, split_index), (split_index, high)]

    def _may_repeat(self, query: np.ndarray) -> np.ndarray:
        """Return a mask of the query words with enough shared words and bigrams nearby to be part of a passage."""
        rules = self._rules
        candidate_mask = np.zeros(len(query), bool)
        k = min(rules.exact_words, 2)
        if len(query) < rules.min_words or _count_shared_words(
            query, self._codes
        ) < max(rules.min_source_words, k):
            return candidate_mask
        query_hashes = hash_all_kmers(query, k)
        source_hashes = np.sort(hash_all_kmers(self._codes, k))
        positions = np.flatnonzero(
            source_hashes.take(source_hashes.searchsorted(query_hashes), mode="clip")
            == query_hashes
        )
        positions = positions[meets_seed_density(positions, k, rules)]
        candidate_mask[positions] = candidate_mask[positions + k - 1] = True
        return candidate_mask

    def _exact_matches(self, query: np.ndarray) -> list[Match]:
        """Extend each seed to a maximal exact match at every source occurrence, or until one reaches ``min_words``.

        Seeds inside a match are skipped, which keeps long duplicates and repetitive text cheap to process.
        """
        k, matches = self._rules.exact_words, set()
        query_hashes = hash_all_kmers(query, k)
        source_hashes = hash_all_kmers(self._codes, k)
        source_positions = source_hashes.argsort(kind="stable")
        source_hashes = source_hashes[source_positions]
        if not len(source_hashes):
            return []
        lower_bounds = source_hashes.searchsorted(query_hashes)
        hits = np.flatnonzero(
            source_hashes.take(lower_bounds, mode="clip") == query_hashes
        ).tolist()
        hit_index = 0
        while hit_index < len(hits):
            query_pos, longest = hits[hit_index], k
            for source_pos in source_positions[
                lower_bounds[query_pos] : source_hashes.searchsorted(
                    query_hashes[query_pos], "right"
                )
            ].tolist():
                right_len = _common_prefix_length(
                    query[query_pos:], self._codes[source_pos:]
                )
                left_len = 0
                if (
                    query_pos
                    and source_pos
                    and query[query_pos - 1] == self._codes[source_pos - 1]
                ):
                    left_len = _common_prefix_length(
                        query[query_pos - 1 :: -1], self._codes[source_pos - 1 :: -1]
                    )
                if right_len >= k:
                    matches.add(
                        Match(
                            query_pos - left_len,
                            query_pos + right_len,
                            source_pos - left_len,
                            source_pos + right_len,
                        )
                    )
                if (longest := max(longest, right_len)) >= self._rules.min_words:
                    break
            hit_index = bisect_left(hits, query_pos + longest - k + 1)
        return sorted(matches)

    def _gap_edits(self, left: Match, right: Match, query: list[int]) -> float:
        overlap = max(0, left.end - right.first, left.source_end - right.source_first)
        query_gap = query[left.end : right.first + overlap]
        source_gap = self._words[left.source_end : right.source_first + overlap]
        exceeds_max_gap = max(len(query_gap), len(source_gap)) > self._rules.max_gap
        return math.inf if exceeds_max_gap else edit_distance(query_gap, source_gap)

    def _extended(self, core: Match, query: list[int]) -> Match | None:
        """Extend the core at both ends and return the valid passage, if any, that maximises matches minus edits.

        Each extension is limited to ``2 * min_words``, since any longer passage contains a shorter valid passage.
        """
        rules = self._rules
        max_extension = 2 * self._rules.min_words
        max_edits = rules.most_edits
        length = core.end - core.first
        starts = (query, core.first), (self._words, core.source_first)
        left_context = [
            words[max(start - max_extension, 0) : start][::-1]
            for words, start in starts
        ]
        right_context = (
            query[core.end : core.end + max_extension],
            self._words[core.source_end : core.source_end + max_extension],
        )
        extensions = _find_extensions(*left_context, max_edits), _find_extensions(
            *right_context, max_edits
        )
        candidates = [
            (left.words + right.words - 2 * (left.edits + right.edits), left, right)
            for left, right in product(*extensions)
            if rules.allows(
                left.words + length + right.words, left.edits + core.edits + right.edits
            )
        ]
        if not candidates:
            return None
        _, left, right = max(candidates)
        source_span = (
            core.source_first - left.source_words,
            core.source_end + right.source_words,
        )
        return Match(
            core.first - left.words,
            core.end + right.words,
            *source_span,
            left.edits + core.edits + right.edits,
        )


def find_collinear_chains(
    matches: list[Match], gap_cost: float, max_overlap: int = 0
) -> Iterator[list[Match]]:
    """Group matches, sorted by start position, into collinear chains and yield the highest-scoring chain first.

    A chain's score is its matched word count minus its gap costs. Adjacent matches may overlap by ``max_overlap``
    words. The gap cost separates into one term per endpoint, so a sweep over the query can store completed matches
    in a Fenwick tree keyed by source end position and find the best predecessor with one prefix-maximum query.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = [(-math.inf, -1)] * (len(source_ends) + 1)
    scores = []
    parents = []
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    for match in matches:
        while (
            pending
            and (completed := matches[pending[-1]]).end - max_overlap <= match.first
        ):
            index, node = (
                pending.pop(),
                bisect_left(source_ends, completed.source_end) + 1,
            )
            while node < len(tree):
                tree[node] = max(
                    tree[node],
                    (
                        scores[index]
                        + gap_cost * (completed.end + completed.source_end),
                        index,
                    ),
                )
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, match.source_first + max_overlap)
        while node:
            best = max(best, tree[node])
            node = node & node - 1
        gain = best[0] - gap_cost * (match.first + match.source_first)
        scores.append(match.end - match.first + max(gain, 0))
        parents.append(best[1] if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = parents[index]
        if chain:
            yield chain[::-1]


def edit_distance(query: list[int], source: list[int]) -> int:
    """Return the Levenshtein distance between two sequences."""
    ((_, positive_deltas, negative_deltas),) = deque(
        _iter_myers_rows(query, source), maxlen=1
    )
    return len(query) + positive_deltas.bit_count() - negative_deltas.bit_count()


def _iter_myers_rows(
    query: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield each row of the edit distance matrix as bit vectors of matches, +1 deltas and -1 deltas (Myers 1999)."""
    word_masks = defaultdict(int)
    full_mask = (1 << len(source)) - 1
    for position, word in enumerate(source):
        word_masks[word] |= 1 << position
    row_plus, row_minus = full_mask, 0
    yield 0, row_plus, row_minus
    for word in query:
        match_mask = word_masks[word]
        diagonal_zero = (
            (((match_mask & row_plus) + row_plus) ^ row_plus) | match_mask | row_minus
        )
        col_plus = (row_minus | ~(diagonal_zero | row_plus)) << 1 | 1
        col_minus = (row_plus & diagonal_zero) << 1
        row_plus = (col_minus | ~(diagonal_zero | col_plus)) & full_mask
        row_minus = col_plus & diagonal_zero & full_mask
        yield match_mask, row_plus, row_minus


class _Extension(NamedTuple):
    words: int
    source_words: int
    edits: int


def _find_extensions(
    query: Sequence[int], source: Sequence[int], max_edits: int
) -> list[_Extension]:
    """Return the longest prefix alignment ending in a word match for each edit count up to ``max_edits``.

    Only matching words have zero cost, so the rest of a row is skipped when the current best alignment continues in
    it. The search stops once that alignment falls too far behind the current row.
    """
    if set(query[: max_edits + 1]).isdisjoint(source[: max_edits + 1]):
        return [_Extension(0, 0, 0)]
    longest_by_edits = {0: (0, 0, 0)}
    best_score = 0
    next_diagonal_bit = 0
    for length, (match_mask, row_plus, row_minus) in enumerate(
        _iter_myers_rows(query, source)
    ):
        match_mask = (
            match_mask & next_diagonal_bit or match_mask & (1 << length + max_edits) - 1
        )
        next_diagonal_bit = 0
        while match_mask:
            prefix_mask = match_mask ^ (match_mask - 1)
            match_mask = match_mask & (match_mask - 1)
            if (
                edits := length
                + (row_plus & prefix_mask).bit_count()
                - (row_minus & prefix_mask).bit_count()
            ) <= max_edits:
                longest_by_edits[edits] = length, prefix_mask.bit_length(), edits
                if length - edits > best_score:
                    best_score = length - edits
                    next_diagonal_bit = prefix_mask + 1
        if length > best_score + max_edits:
            break
    return list(map(_Extension._make, longest_by_edits.values()))


def _count_shared_words(query: np.ndarray, source: np.ndarray) -> int:
    """Return the size of the multiset intersection of two word sequences."""
    query, source = np.sort(query), np.sort(source)
    source_indices = (
        source.searchsorted(query) + np.arange(len(query)) - query.searchsorted(query)
    )
    in_bounds = source_indices < len(source)
    return np.count_nonzero(source[source_indices[in_bounds]] == query[in_bounds])


def _common_prefix_length(query: np.ndarray, source: np.ndarray) -> int:
    """Return the common prefix length. The chunk size doubles each step, so the cost scales with the result."""
    limit, matched = min(len(query), len(source)), 0
    while matched < limit:
        end = min(2 * matched + 256, limit)
        mismatches = query[matched:end] != source[matched:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return matched + first_mismatch
        matched = end
    return limit
