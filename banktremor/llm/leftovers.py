"""Exhaustive search for passages whose source does not contain the first occurrence of any key they share.

A k-mer that appears in no earlier text costs an edit against any source. This rules out most of the text not yet marked
for removal in linear time. The remaining spans are *residuals* (leftovers). They are stored in blocks, and each block
is joined with every bundle up to and including its own. A residual is then compared with every earlier text that
contains one of its seeds, and a pair is pruned only if it provably contains no passage. The cheap filters in
``edit_bounds`` run first, per bundle and then per text, so matches are enumerated and aligned only for the few pairs
that pass. Memory is bounded by one block and one bundle; time is proportional to residual size times corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.llm.bundles import (
    Bundle,
    iter_rows,
    find_first_positions,
    find_shared_kmers,
    with_first_occurrences,
)
from banktremor.llm.chaining import PassageRules, SourceSpan, hash_all_kmers
from banktremor.llm.edit_bounds import SourceWindows, QuerySpans, may_match_source
from banktremor.llm.frames import settle
from banktremor.llm.packed import (
    pack,
    run_starts,
    concat_ranges,
    stable_argsort,
    unpack,
)
from banktremor.llm.texts import map_batches, chunk_ranges

BLOCK_BYTES = 4 << 20

_OCCURRENCES_PER_BATCH = 200_000
_HITS_PER_BATCH = 20_000
_ROWS_PER_BATCH = 25
_WORDS_PER_STEP = 8
_UNREACHABLE = 10_000
_IDS_PER_PARTITION = 1 << 33
_RESIDUAL_SCHEMA = "bundle long, id long, text_hash long, skipped long, codes binary"
_BLOCK_SCHEMA = "bundle long, texts binary, codes binary, skipped binary"


def leftover_pairings(
    bundles: DataFrame, searched: DataFrame, rules: PassageRules, n_words: int
) -> DataFrame:
    """Pair the ``number`` of each residual block with each ``source`` bundle that may contain an earlier text.

    ``searched`` has each ``bundle`` with the lookup results for its ``seeds`` and the bounds of its ``cuts`` so far.
    Both sides are materialized tables that tasks read directly, so the pairs are neither shuffled nor broadcast.
    Within a task, a block's rows are consecutive. Only the first carries the ``block`` itself, and that row is emitted
    whether or not its source is earlier.
    """
    keyed_df = with_first_occurrences(
        bundles,
        lambda row: Bundle(row).runs(_short_kmer_length(rules)),
        "short",
        n_words,
        3,
    )
    keyed_df = keyed_df.join(
        searched.select("bundle", "seeds", "cuts").hint("merge"), "bundle"
    )
    residuals_df = settle(
        map_batches(keyed_df, partial(_extract_residuals, rules), _RESIDUAL_SCHEMA)
    )
    n_blocks = math.ceil(
        (residuals_df.agg(F.sum(F.length("codes"))).first()[0] or 1) / BLOCK_BYTES
    )
    partitioned_df = residuals_df.repartitionByRange(n_blocks, "bundle", "id")
    return _pair_blocks_with_bundles(
        settle(
            partitioned_df.mapInArrow(partial(_blocks, 2 * BLOCK_BYTES), _BLOCK_SCHEMA)
        ),
        bundles,
    )


def leftover_passages(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield ``(id, text_hash, passages)`` for each alignment found in a partition of ``leftover_pairings``."""
    for _, rows in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter("number")
    ):
        first_row, block = next(rows), None
        for row in chain([first_row], rows):
            if row["source"]["bundle"] <= first_row["block"]["bundle"]:
                block = block or _Block(first_row["block"], rules)
                yield from _BlockMatcher(block, Bundle(row["source"]), rules).passages()


def _pair_blocks_with_bundles(blocks_df: DataFrame, bundles: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    blocks_df = blocks_df.select(F.struct("*").alias("block"), row_id.alias("number"))
    sources_df = bundles.select(
        F.struct("*").alias("source"), (row_id % _IDS_PER_PARTITION == 0).alias("opens")
    )
    join_condition = F.col("opens") | (F.col("source.bundle") <= F.col("block.bundle"))
    pairs_df = blocks_df.join(sources_df.hint("shuffle_replicate_nl"), join_condition)
    return pairs_df.select(
        "number", F.when(F.col("opens"), F.col("block")).alias("block"), "source"
    )


def _short_kmer_length(rules: PassageRules) -> int:
    return max(rules.exact_words - 1, 1)


def _extract_residuals(rules: PassageRules, batch: pa.RecordBatch) -> Iterator[tuple]:
    for row in iter_rows(batch):
        bundle = Bundle(row)
        stops = np.full(len(bundle.codes) + 2, len(bundle.codes))
        text_starts = np.repeat(
            bundle.base + bundle.firsts, bundle.ends - bundle.firsts
        )
        for k, lookup_results in (
            (rules.exact_words, row["seeds"]),
            (_short_kmer_length(rules), row["short"]),
        ):
            (positions, sources), is_novel = find_shared_kmers(
                bundle, k, lookup_results
            ), bundle.inside(k)
            is_novel[positions] = sources >= text_starts.take(positions)
            novel_positions = np.flatnonzero(is_novel)
            stops[novel_positions] = novel_positions + k - 1
        for start, end in _find_candidate_spans(
            bundle, stops, row["cuts"] or [], rules
        ):
            text_idx = bundle.owners[start]
            codes = bundle.codes[start:end].tobytes()
            yield row["bundle"], bundle.ids[text_idx], bundle.hashes[
                text_idx
            ], start - bundle.firsts[text_idx], codes


def _find_candidate_spans(
    bundle: Bundle, stops: np.ndarray, removed_spans: list, rules: PassageRules
) -> Iterator[tuple[int, int]]:
    """Return the remaining spans that could contain a passage, assuming every edit occurs as late as possible.

    ``stops`` maps the start of each novel k-mer (one that appears in no earlier text) to the position of its last word.
    Shared words in a removed span or in the next text do not add to the edit budget, so a span that qualifies only by
    counting them is excluded.
    """
    limits = np.repeat(bundle.ends, bundle.ends - bundle.firsts)
    for start, end in removed_spans:
        limits[start:end] = np.arange(start, end)
    stops, limits = (
        np.minimum.accumulate(values[::-1])[::-1].copy() for values in (stops, limits)
    )
    starts = np.flatnonzero(limits - np.arange(len(limits)) >= rules.min_words)
    available_words = np.minimum(limits[starts] - starts, 2 * rules.min_words)
    ends = stops[starts]
    max_lengths = np.zeros_like(starts)
    fits = np.zeros(len(starts), bool)
    for edits in range(rules.most_edits + 1):
        if edits == rules.most_edits or rules.least_words(edits) < rules.least_words(
            edits + 1
        ):
            eligible = np.flatnonzero(ends - starts >= rules.least_words(edits))
            max_lengths[eligible] = np.minimum(
                ends[eligible] - starts[eligible], available_words[eligible]
            )
            fits[eligible] |= available_words[eligible] >= rules.least_words(edits)
        ends = stops[1:].take(ends)
    starts, ends = starts[max_lengths > 0], np.maximum.accumulate(
        (starts + max_lengths)[max_lengths > 0]
    )
    is_span_start = starts >= np.append(0, ends)[:-1]
    is_candidate = np.logical_or.reduceat(
        fits[max_lengths > 0], np.flatnonzero(is_span_start)
    )
    return zip(
        starts[is_span_start][is_candidate].tolist(),
        ends[np.roll(is_span_start, -1)][is_candidate].tolist(),
    )


def _blocks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack residuals into blocks, each with its highest bundle number and the words ``skipped`` before each residual."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    byte_sizes = pc.binary_length(table["codes"]).to_numpy()
    for start, end in chunk_ranges(byte_sizes, size):
        chunk = table[start:end].to_pydict()
        row = {
            "bundle": max(chunk["bundle"]),
            "texts": pack(chunk["id"], chunk["text_hash"], byte_sizes[start:end] // 4),
            "codes": zstandard.compress(b"".join(chunk["codes"])),
            "skipped": pack(chunk["skipped"]),
        }
        yield pa.RecordBatch.from_pylist([row])


class _Block(Bundle):
    """A block of residuals with the distinct ``seeds`` of each; ``seed_numbers`` indexes the seed at each of ``places``.

    If a passage fits more non-overlapping seeds than it has edits, the overlapping seeds in between are skipped.
    """

    def __init__(self, row: dict, rules: PassageRules):
        super().__init__(row)
        (self.skipped,), k = unpack(row["skipped"], 1), rules.exact_words
        self.stride = k if rules.intact(rules.min_words, k) > k - 1 else 1
        self.stretches = QuerySpans(self)
        counts = np.maximum((self.ends - self.firsts - k) // self.stride + 1, 0)
        self.places = np.repeat(self.firsts, counts) + self.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        keys = hash_all_kmers(self.codes, k).take(self.places)
        residual_ids = self.owners.take(self.places)
        dedup_keys = (
            residual_ids << 32 | pa.array(keys).dictionary_encode().indices.to_numpy()
        )
        _, unique_indices, self.seed_numbers = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        self.seeds = keys[unique_indices]
        self.seed_owners = residual_ids[unique_indices]


class _BlockMatcher:
    """Matches a block of residuals (the queries) against a bundle of source texts.

    An exact match is represented by its query position, its source position and its length in words.
    """

    def __init__(self, block: _Block, source: Bundle, rules: PassageRules):
        self._block = block
        self._source = source
        self._rules = rules
        self._cut = np.zeros(len(block.codes), bool)

    def passages(self) -> Iterator[tuple]:
        """Run chaining around each exact match that extends to a passage, unless it is already marked for removal."""
        for matches in self._matches():
            matches = matches[
                :, ~(self._cut[matches[0]] & self._cut[matches[0] + matches[2] - 1])
            ]
            for query_pos, source_pos, size in matches[
                :, self._extends_to_passage(*matches)
            ].T.tolist():
                if not self._cut[query_pos : query_pos + size].all():
                    yield from self._chained(query_pos, source_pos, size)

    def _chained(self, query_pos: int, source_pos: int, size: int) -> Iterator[tuple]:
        block = self._block
        source = self._source
        margin = 2 * self._rules.min_words + self._rules.most_edits
        start, end = block.around(query_pos, query_pos + size, margin)
        source_start, source_end = source.around(source_pos, source_pos + size, margin)
        query_idx = block.owners[query_pos]
        source_idx = source.owners[source_pos]
        offset = start - block.firsts[query_idx] + block.skipped[query_idx]
        source_offset = source_start - source.firsts[source_idx]
        for match in SourceSpan(
            source.codes[source_start:source_end], self._rules
        ).passages_in(block.codes[start:end]):
            self._cut[start + match.first : start + match.end] = True
            source_span = (
                source.ids[source_idx],
                source_offset + match.source_first,
                source_offset + match.source_end,
            )
            passage = (
                offset + match.first,
                offset + match.end,
                *source_span,
                match.edits,
            )
            yield block.ids[query_idx], block.hashes[query_idx], [
                tuple(map(int, passage))
            ]

    def _hits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each seed's positions in the block and in the earlier texts its residual may match, in bounded batches.

        A seed's occurrences in one text form a group, which is expanded only if that text cannot be ruled out.
        """
        block = self._block
        source = self._source
        rules = self._rules
        seed_ids = np.flatnonzero(
            may_match_source(block.stretches, source, rules)[block.seed_owners]
        )
        query_keys, query_key_ids = np.unique(
            block.seeds[seed_ids], return_inverse=True
        )
        key_ids = find_first_positions(
            hash_all_kmers(source.codes, rules.exact_words), query_keys
        )
        source_pos = np.flatnonzero((key_ids >= 0) & source.inside(rules.exact_words))
        if not len(source_pos):
            return
        windows, key_ids = SourceWindows(source, source_pos, rules), key_ids.take(
            source_pos
        )
        key_ids, source_pos = np.array([key_ids, source_pos]).take(
            stable_argsort(key_ids), axis=1
        )
        group_starts = run_starts(key_ids, source.owners.take(source_pos))
        texts = source.owners.take(source_pos.take(group_starts))
        group_sizes = np.diff(group_starts, append=len(source_pos))
        n_occurrences, n_groups = (
            np.bincount(ids, minlength=len(query_keys))
            for ids in (key_ids, key_ids.take(group_starts))
        )
        first_groups = (np.cumsum(n_groups) - n_groups)[query_key_ids]
        n_groups = n_groups[query_key_ids]
        bounds = np.append(run_starts(block.seed_owners[seed_ids]), len(seed_ids))
        for start, end in chunk_ranges(
            np.add.reduceat(n_occurrences[query_key_ids], bounds[:-1]),
            _OCCURRENCES_PER_BATCH,
        ):
            chunk = slice(bounds[start], bounds[end])
            pair_seeds = np.repeat(seed_ids[chunk], n_groups[chunk])
            groups = concat_ranges(first_groups[chunk], n_groups[chunk])
            is_candidate = windows.may_be_repeated(
                block.stretches, block.seed_owners.take(pair_seeds), texts.take(groups)
            )
            starts = group_starts[groups[is_candidate]]
            sizes = group_sizes[groups[is_candidate]]
            yield from self._at_all_places(
                np.repeat(pair_seeds[is_candidate], sizes),
                source_pos[concat_ranges(starts, sizes)],
            )

    def _at_all_places(
        self, seed_ids: np.ndarray, source_pos: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each source position with every position of its seed in the residual. ``seed_ids`` must be ascending."""
        block = self._block
        residual_ids = np.unique(block.seed_owners[seed_ids])
        starts, ends = block.places.searchsorted(
            [block.firsts[residual_ids], block.ends[residual_ids]]
        )
        candidates = concat_ranges(starts, ends - starts)
        left, right = (
            seed_ids.searchsorted(block.seed_numbers[candidates], side)
            for side in ("left", "right")
        )
        hit_offsets = np.cumsum(right - left) - (right - left)
        n_hits = (right - left).sum()
        for batch_start in range(0, n_hits, _HITS_PER_BATCH):
            hit_ids = np.arange(batch_start, min(batch_start + _HITS_PER_BATCH, n_hits))
            indices = hit_offsets.searchsorted(hit_ids, "right") - 1
            yield block.places[candidates[indices]], source_pos[
                left[indices] + hit_ids - hit_offsets[indices]
            ]

    def _matches(self) -> Iterator[np.ndarray]:
        """Extend hits to maximal exact matches and yield each match once, in bounded batches."""
        block, stride = self._block, self._block.stride
        for query_pos, source_pos in self._hits():
            left_lengths = (
                self._common_lengths(query_pos, source_pos, -1, stride + 1) - 1
            )
            is_first_hit = (left_lengths >= 0) & (left_lengths < stride)
            query_pos = (query_pos - left_lengths)[is_first_hit]
            source_pos = (source_pos - left_lengths)[is_first_hit]
            yield np.array(
                [
                    query_pos,
                    source_pos,
                    self._common_lengths(query_pos, source_pos, 1, len(block.codes)),
                ]
            )

    def _common_lengths(
        self,
        query_pos: np.ndarray,
        source_pos: np.ndarray,
        direction: int,
        max_length: int,
    ) -> np.ndarray:
        """Count consecutive matching words in ``direction`` from each pair of positions, inclusive."""
        block, source = self._block, self._source
        limits = np.minimum(
            1
            + np.minimum(
                _words_to_boundary(block, query_pos, direction),
                _words_to_boundary(source, source_pos, direction),
            ),
            max_length,
        )
        lengths = np.zeros_like(query_pos)
        active = np.arange(len(query_pos))
        n_compared = 0
        while len(active):
            offsets = (
                direction
                * np.arange(n_compared, min(n_compared + _WORDS_PER_STEP, max_length))[
                    :, None
                ]
            )
            query_words = block.codes.take(query_pos[active] + offsets, mode="clip")
            is_equal = query_words == source.codes.take(
                source_pos[active] + offsets, mode="clip"
            )
            for prev_row, row in pairwise(is_equal):
                row &= prev_row
            lengths[active] += is_equal.sum(axis=0, dtype=np.uint8)
            n_compared += len(offsets)
            active = active[is_equal[-1] & (limits[active] > n_compared)]
        return np.minimum(lengths, limits)

    def _extends_to_passage(
        self, query_pos: np.ndarray, source_pos: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each match can be extended left and right to meet the minimum length and identity."""
        max_edit_rate = 1 - self._rules.min_identity
        ends = (query_pos, source_pos, -1), (
            query_pos + sizes - 1,
            source_pos + sizes - 1,
            1,
        )
        can_extend = [self._may_go_on(*end) for end in ends]
        is_passage = sizes >= self._rules.min_words
        pending = np.flatnonzero((can_extend[0] | can_extend[1]) & ~is_passage)
        tables = [
            self._extension_edits(q[pending], s[pending], direction, mask[pending])
            for (q, s, direction), mask in zip(ends, can_extend)
        ]
        left_scores, right_scores = (
            max_edit_rate * np.arange(len(edits), dtype=np.float32)[:, None] - edits
            for edits in tables
        )
        words_needed = np.clip(
            self._rules.min_words
            - sizes[pending]
            - np.arange(len(left_scores))[:, None],
            0,
            len(right_scores) - 1,
        )
        right_scores = np.take_along_axis(
            np.maximum.accumulate(right_scores[::-1])[::-1], words_needed, axis=0
        )
        is_passage[pending] = (
            (left_scores + right_scores).max(axis=0) + max_edit_rate * sizes[pending]
        ).round(2) >= 0
        return is_passage

    def _may_go_on(
        self, query_pos: np.ndarray, source_pos: np.ndarray, direction: int
    ) -> np.ndarray:
        """Check whether each match end has another pair of matching words within the edit budget.

        A run of one repeated word matches a longer run at every offset, but few of those matches can be extended.
        """
        offsets = direction * np.arange(1, self._rules.most_edits + 2)
        query_words = _words_at(self._block, query_pos, offsets, -1)
        source_words = _words_at(self._source, source_pos, offsets, -2)
        has_match = np.zeros(query_words.shape, bool)
        for words in source_words:
            has_match |= query_words == words
        return has_match.any(axis=0)

    def _extension_edits(
        self,
        query_pos: np.ndarray,
        source_pos: np.ndarray,
        direction: int,
        can_extend: np.ndarray,
    ) -> np.ndarray:
        """Return a table whose row n has the minimum edits to extend each match by n words, ending on a matching word.

        Banded edit distance is computed for all extendable ends at once, until each runs out of words or its cost
        exceeds the band. The last row is always unreachable.
        """
        band = self._rules.most_edits
        max_length = 2 * self._rules.min_words
        available_words = _words_to_boundary(self._block, query_pos, direction)
        active = np.flatnonzero(can_extend)
        n_processed = 0
        min_edits = np.full((max_length + 2, len(query_pos)), _UNREACHABLE, np.int16)
        costs = np.full((2 * band + 1, len(active)), _UNREACHABLE, np.int16)
        min_edits[0], costs[band:] = 0, np.arange(band + 1)[:, None]
        while len(active) and (
            n_rows := min(_ROWS_PER_BATCH, max_length - n_processed)
        ):
            query_words = _words_at(
                self._block,
                query_pos[active],
                direction * (n_processed + 1 + np.arange(n_rows)),
                -1,
            )
            source_words = _words_at(
                self._source,
                source_pos[active],
                direction * (n_processed + 1 + np.arange(-band, n_rows + band)),
                -2,
            )
            for row, words in enumerate(query_words):
                is_mismatch = source_words[row : row + len(costs)] != words
                min_edits[n_processed + row + 1, active] = (
                    costs + is_mismatch * np.int16(_UNREACHABLE)
                ).min(axis=0)
                prev_costs, costs = costs, costs + is_mismatch
                np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
                for gap in (1 << power for power in range(band.bit_length())):
                    np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            n_processed += n_rows
            is_viable = (costs.min(axis=0) <= band) & (
                available_words[active] > n_processed
            )
            active = active[is_viable]
            costs = costs.compress(is_viable, axis=1)
        return min_edits[: n_processed + 2]


def _words_to_boundary(
    bundle: Bundle, places: np.ndarray, direction: int
) -> np.ndarray:
    """Count the words after each position within its text, or before it if ``direction`` is -1."""
    text_indices = bundle.owners[places]
    return (
        bundle.ends[text_indices] - 1 - places
        if direction > 0
        else places - bundle.firsts[text_indices]
    )


def _words_at(
    bundle: Bundle, places: np.ndarray, offsets: np.ndarray, filler: int
) -> np.ndarray:
    """Return one column per position with the low 15 bits of the word at each offset, or ``filler`` outside its text."""
    words = (
        bundle.codes.take(places + offsets[:, None], mode="clip").astype(np.int16)
        & 0x7FFF
    )
    n_before, n_after = (
        _words_to_boundary(bundle, places, direction) for direction in (-1, 1)
    )
    words[(offsets[:, None] < -n_before) | (offsets[:, None] > n_after)] = filler
    return words
