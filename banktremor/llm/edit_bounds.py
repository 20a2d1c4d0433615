"""Edit distance lower bounds that rule out passage matches between a span and a source without aligning them.

Words and bigrams are looked up in hash tables. A collision can only make a missing word or bigram appear present in
the source, so the filters can produce false positives but no false negatives.
"""

import math
from itertools import pairwise

import numpy as np

from banktremor.llm.bundles import Bundle
from banktremor.llm.chaining import PassageRules
from banktremor.llm.packed import run_starts, concat_ranges
from banktremor.llm.texts import chunk_ranges

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BITS = 20
_BIGRAM_BITS = 21
_HALF_EDIT_COST = 1 << 10
_WORDS_PER_BATCH = 100_000


class QuerySpans:
    """The texts of a bundle, with their word and bigram hash ``slots`` and per-text word counts."""

    def __init__(self, bundle: Bundle):
        self.ids = bundle.ids
        self.firsts = bundle.firsts
        self.ends = bundle.ends
        self.sizes = self.ends - self.firsts
        self.slots = _compute_hash_slots(bundle.codes)
        unique_keys, self.word_counts = np.unique(
            bundle.owners << _WORD_BITS | self.slots[0], return_counts=True
        )
        self.words = unique_keys & (1 << _WORD_BITS) - 1
        self.word_starts = unique_keys.searchsorted(
            np.arange(len(self.ids) + 1) << _WORD_BITS
        )


def may_match_source(
    spans: QuerySpans, source: Bundle, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the spans that share enough words and bigrams with the combined source texts for a passage."""
    missing_words, missing_bigrams = (
        table.take(slots)
        for table, slots in zip(
            _lacking(_compute_hash_slots(source.codes)), spans.slots
        )
    )
    is_candidate = _window_within_budget(
        _min_half_edit_costs(missing_words, missing_bigrams), spans, rules
    )
    candidates = np.flatnonzero(is_candidate)
    for batch in (
        candidates[start:end]
        for start, end in chunk_ranges(spans.sizes[candidates], _WORDS_PER_BATCH)
    ):
        positions = concat_ranges(spans.firsts[batch], spans.sizes[batch])
        is_candidate[batch] = _passage_within_budget(
            missing_words.take(positions),
            missing_bigrams.take(positions),
            spans.sizes[batch],
            rules,
        )
    return is_candidate


class SourceWindows:
    """An index of each source text's words and bigrams within passage range of the sorted shared seed positions."""

    def __init__(self, bundle: Bundle, seed_positions: np.ndarray, rules: PassageRules):
        starts, ends = bundle.around(
            seed_positions,
            seed_positions + rules.exact_words,
            2 * rules.min_words + rules.most_edits,
        )
        starts = np.maximum(starts, np.append(0, ends[:-1]))
        positions = concat_ranges(starts, ends - starts)
        occupied_slots = [
            slots + bundle.owners[positions]
            for slots in _compute_hash_slots(bundle.codes[positions])
        ]
        self._ids = bundle.ids
        self._rules = rules
        self._lacking = _lacking(occupied_slots, len(bundle.ids))
        self._counts = np.bincount(occupied_slots[0], minlength=len(self._lacking[0]))

    def may_be_repeated(
        self, spans: QuerySpans, span_indices: np.ndarray, source_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (span, source) pairs where the source has a lower id and may contain a matching passage.

        Pairs are deduplicated, so each is evaluated once regardless of how many seeds it shares.
        """
        starts = run_starts(span_indices, source_indices)
        pair_keys, inverse = np.unique(
            span_indices[starts] * len(self._ids) + source_indices[starts],
            return_inverse=True,
        )
        run_lengths, (span_indices, source_indices) = np.diff(
            starts, append=len(span_indices)
        ), np.divmod(pair_keys, len(self._ids))
        is_candidate = self._ids[source_indices] < spans.ids[span_indices]
        for predicate in (self._shares_enough_words, self._lacks_little):
            candidates = np.flatnonzero(is_candidate)
            for batch in (
                candidates[start:end]
                for start, end in chunk_ranges(
                    spans.sizes[span_indices[candidates]], _WORDS_PER_BATCH
                )
            ):
                is_candidate[batch] = predicate(
                    spans, span_indices[batch], source_indices[batch]
                )
        return np.repeat(is_candidate[inverse], run_lengths)

    def _shares_enough_words(
        self, spans: QuerySpans, span_indices: np.ndarray, source_indices: np.ndarray
    ) -> np.ndarray:
        """Bound the aligned words by the multiset intersection size. This rejects most texts that repeat one word."""
        sizes = spans.word_starts[span_indices + 1] - spans.word_starts[span_indices]
        word_indices = concat_ranges(spans.word_starts[span_indices], sizes)
        source_counts = self._counts.take(
            spans.words.take(word_indices) + np.repeat(source_indices, sizes)
        )
        shared_counts = np.add.reduceat(
            np.minimum(source_counts, spans.word_counts.take(word_indices)),
            np.cumsum(sizes) - sizes,
        )
        return shared_counts >= self._rules.min_source_words

    def _lacks_little(
        self, spans: QuerySpans, span_indices: np.ndarray, source_indices: np.ndarray
    ) -> np.ndarray:
        sizes = spans.sizes[span_indices]
        positions = concat_ranges(spans.firsts[span_indices], sizes)
        slot_offsets = np.repeat(source_indices, sizes)
        missing_masks = (
            table.take(slots.take(positions) + slot_offsets)
            for table, slots in zip(self._lacking, spans.slots)
        )
        return _passage_within_budget(*missing_masks, sizes, self._rules)


def _compute_hash_slots(codes: np.ndarray) -> list[np.ndarray]:
    """Return the slots in the ``_lacking`` tables for each word and for the bigram ending at that word."""
    word_hashes = codes * _HASH_MULTIPLIER
    bigram_hashes = word_hashes ^ word_hashes >> 15
    bigram_hashes[1:] += codes[:-1]
    bigram_hashes *= _HASH_MULTIPLIER
    return [
        (word_hashes >> 32 - _WORD_BITS).astype(np.int64),
        (bigram_hashes >> 32 - _BIGRAM_BITS).astype(np.int64),
    ]


def _lacking(occupied_slots: list[np.ndarray], padding: int = 0) -> list[np.ndarray]:
    """Build boolean lookup tables for words and bigrams, in which only unoccupied slots are true."""
    tables = [
        np.ones((1 << bits) + padding, bool) for bits in (_WORD_BITS, _BIGRAM_BITS)
    ]
    for table, slots in zip(tables, occupied_slots):
        table[slots] = False
    return tables


def _min_half_edit_costs(
    missing_words: np.ndarray, missing_bigrams: np.ndarray
) -> np.ndarray:
    """Return each word's minimum cost in half edits, given masks of the words and bigrams missing from the source.

    A missing word costs one edit. A missing bigram whose words are both present costs half an edit if it is adjacent
    to another such bigram, and a full edit otherwise.
    """
    bigram_only = np.zeros(len(missing_words) + 2, bool)
    bigram_only[2:-1] = missing_bigrams[1:] & ~(missing_words[1:] | missing_words[:-1])
    is_full_edit = missing_words | bigram_only[1:-1] & ~(
        bigram_only[2:] | bigram_only[:-2]
    )
    return (missing_words | bigram_only[1:-1]).view(np.uint8) + is_full_edit.view(
        np.uint8
    )


def _window_within_budget(
    half_edit_costs: np.ndarray, spans: QuerySpans, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the spans in which a window within its edit budget starts, ignoring its first word's cost.

    Every passage contains such a window shorter than ``2 * min_words``, so only the shortest window for each edit
    count is checked. The sums fit small integer types and vectorise well, unlike the running balance in
    ``_passage_within_budget``.
    """
    budget_by_length = {
        rules.least_words(edits): edits for edits in range(rules.most_edits + 1)
    }
    budget_by_length.pop(math.inf, None)
    dtype = np.min_scalar_type(4 * rules.min_words)
    size = len(half_edit_costs)
    sums_by_width = {
        1: np.append(half_edit_costs, np.full(2 * rules.min_words, 2, dtype))
    }
    costs = -sums_by_width[1][:size]
    within_budget = np.zeros(size, bool)
    for prev_length, length in pairwise([0, *budget_by_length]):
        costs += _window_sums(sums_by_width, length - prev_length)[
            prev_length : prev_length + size
        ]
        within_budget |= costs <= 2 * budget_by_length[length]
    starts = np.flatnonzero(within_budget)
    return starts.searchsorted(spans.firsts) < starts.searchsorted(
        spans.ends - rules.min_words, "right"
    )


def _window_sums(sums_by_width: dict[int, np.ndarray], width: int) -> np.ndarray:
    """Compute sliding window sums by combining half-width sums, caching the results in ``sums_by_width``."""
    if width not in sums_by_width:
        right_sums = _window_sums(sums_by_width, width - width // 2)[width // 2 :]
        sums_by_width[width] = (
            _window_sums(sums_by_width, width // 2)[: len(right_sums)] + right_sums
        )
    return sums_by_width[width]


def _passage_within_budget(
    missing_words: np.ndarray,
    missing_bigrams: np.ndarray,
    sizes: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return a mask of the concatenated spans that may contain a passage, given the missing words and bigrams.

    A running balance adds each word's edit budget and subtracts its ``_min_half_edit_costs``. A valid passage starts
    and ends with words present in the source and has no net decrease in the balance. A penalty at each span boundary
    prevents a passage from starting in an earlier span.
    """
    budget_per_word = math.ceil(2 * _HALF_EDIT_COST * (1 - rules.min_identity)) + 1
    span_starts = np.cumsum(sizes) - sizes
    balance = (
        budget_per_word
        - _min_half_edit_costs(missing_words, missing_bigrams)
        * np.int16(_HALF_EDIT_COST)
    ).astype(np.int64)
    balance[span_starts[1:]] = -budget_per_word * (sizes[:-1] + rules.min_words)
    end_balances = np.cumsum(balance, out=balance)[rules.min_words - 1 :]
    start_balances = np.where(
        missing_words, np.iinfo(np.int64).max, balance - budget_per_word
    )[: len(end_balances)]
    within_budget = np.zeros(len(missing_words), bool)
    within_budget[rules.min_words - 1 :] = end_balances >= np.minimum.accumulate(
        start_balances
    )
    return np.logical_or.reduceat(within_budget & ~missing_words, span_starts)
