"""Corpus storage as arrays of word codes, plus the two joins used by substring deduplication.

Texts are tokenised once, sorted by id and packed into *bundles*: rows of a few megabytes each. A word's *location*
combines its bundle id with its position in that bundle, so locations sort in text order.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.llm.chaining import make_kmer_hasher, hash_all_kmers
from banktremor.llm.frames import settle
from banktremor.llm.packed import (
    pack,
    run_starts,
    concat_ranges,
    stable_argsort,
    unpack,
)
from banktremor.llm.texts import word_byte_mask, map_batches, chunk_ranges

BUNDLE_BYTES = 2 << 20
KEYS_PER_TASK = 2_000_000
PAGE_WORDS = 256
HASH_MULTIPLIER = 0xD6E8FEB86659FD93

_SPARE_BITS = 3
_POSITION_BITS = 30
_SEQUENCE_BITS = 12
_TAG_BITS = 16
_RESPONSE_DTYPE = np.dtype([("place", "<i4"), ("tag", "<u2"), ("first", "<i8")])
_BUNDLE_SCHEMA = "bundle long, n_words long, texts binary, codes binary"
_REQUEST_SCHEMA = "share int, bundle long, place_bits long, entries binary"
_RESPONSE_SCHEMA = "bundle long, answer binary"

KeyPositions = tuple[np.ndarray, np.ndarray]


class Bundle:
    """A deserialised bundle row.

    ``ids``, ``hashes``, ``firsts`` and ``ends`` have one entry per text; ``codes`` and ``owners`` have one per word.
    """

    def __init__(self, row: dict):
        self.base = row["bundle"] << _POSITION_BITS
        self.ids, self.hashes, word_counts = unpack(row["texts"], 3)
        self._packed_codes = row["codes"]
        self.ends = np.cumsum(word_counts)
        self.firsts = self.ends - word_counts

    @cached_property
    def codes(self) -> np.ndarray:
        """The 32-bit hash code of each word."""
        return np.frombuffer(zstandard.decompress(self._packed_codes), "<u4")

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.ids)), self.ends - self.firsts)

    @cached_property
    def kmers(self) -> Callable[[np.ndarray, int], np.ndarray]:
        """A function that hashes the word k-mers of a given length at the given positions."""
        return make_kmer_hasher(self.codes)

    @cached_property
    def sketch(self) -> bytes:
        """The low byte of each word code."""
        return self.codes.astype(np.uint8).tobytes()

    def runs(self, k: int) -> KeyPositions:
        """Return the hash and position of every k-mer that lies within a single text."""
        positions = np.flatnonzero(self.inside(k))
        return hash_all_kmers(self.codes, k).take(positions), positions

    def inside(self, k: int) -> np.ndarray:
        """Return a boolean mask of the k-mers that do not cross a text boundary."""
        mask = np.ones(len(self.codes), bool)
        tail_lengths = np.minimum(self.ends - self.firsts, k - 1)
        mask[concat_ranges(self.ends - tail_lengths, tail_lengths)] = False
        return mask[: max(len(mask) - k + 1, 0)]

    def around(
        self, starts: np.ndarray, ends: np.ndarray, margin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each span by ``margin`` words on both sides, clipped to the boundaries of its text."""
        text_idx = self.owners[starts]
        return np.maximum(starts - margin, self.firsts[text_idx]), np.minimum(
            ends + margin, self.ends[text_idx]
        )


class FetchedPages:
    """Pages fetched from other bundles, indexed by page id."""

    def __init__(self, pages: list[dict]):
        self._pages = {page["page"]: page for page in pages}

    def excerpts(
        self, start: int, end: int, margin: int
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (text id, offset in text, codes) for each text's overlap with a location range, plus a margin."""
        text_spans = np.frombuffer(self._joined("texts", start, end), "<i8").reshape(
            -1, 3
        )
        for text_id, text_start, text_end in dict.fromkeys(
            map(tuple, text_spans.tolist())
        ):
            if text_start < end and start < text_end:
                low = max(start - margin, text_start)
                high = min(end + margin, text_end)
                page_offset = low % PAGE_WORDS
                codes = self._joined("codes", low, high)[
                    4 * page_offset : 4 * (page_offset + high - low)
                ]
                yield text_id, low - text_start, codes

    def _joined(self, field: str, start: int, end: int) -> bytes:
        return b"".join(
            self._pages[page][field]
            for page in range(start // PAGE_WORDS, (end - 1) // PAGE_WORDS + 1)
        )


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert rows to dicts one at a time, since each row may be large."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash code for every word after ASCII lowercasing, and the word count of each text.

    Words are read in 8-byte chunks. Each chunk is hashed with the remaining byte count, and the hashes are summed.
    """
    data = b" ".join([*texts, b" " * 8]).lower()
    starts, ends = (
        np.flatnonzero(
            np.diff(word_byte_mask(np.frombuffer(data, np.uint8)), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hash_sums = _hash_chunks(chunks[starts], lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = starts[word_idx] + 8 * concat_ranges(
        np.ones_like(long_word_idx), n_extra_chunks
    )
    np.add.at(
        hash_sums, word_idx, _hash_chunks(chunks[offsets], ends[word_idx] - offsets)
    )
    codes = (hash_sums >> 32).astype("<u4")
    return codes, np.diff(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )


def _hash_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    remaining = remaining_bytes.view(np.uint64)
    hashes = chunks << 64 - 8 * np.minimum(remaining, 8)
    for addend in (0, remaining, 0):
        hashes ^= hashes >> 32
        hashes += addend
        hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes


def bundle_texts(texts: DataFrame, least_words: int, n_partitions: int) -> DataFrame:
    """Pack distinct (``id``, ``variant``, binary ``text``) rows with at least ``least_words`` words into bundles."""
    sorted_df = texts.repartitionByRange(
        n_partitions, "id", "variant"
    ).sortWithinPartitions("id", "variant")
    sorted_df = sorted_df.select(
        "id",
        "text",
        F.xxhash64("text").alias("hash"),
        F.spark_partition_id().alias("range"),
    )
    return settle(
        sorted_df.mapInArrow(
            partial(_build_bundles, least_words, BUNDLE_BYTES), _BUNDLE_SCHEMA
        )
    )


def with_first_occurrences(
    bundles_df: DataFrame,
    keys_of: Callable[[dict], KeyPositions],
    name: str,
    n_keys: int,
    n_phases: int = 1,
) -> DataFrame:
    """Look up the first location of every key shared by multiple texts, and add the responses as column ``name``.

    Decode the column with ``resolve_first_locations``. ``keys_of`` returns a row's 64-bit keys and their positions.
    Each bundle deduplicates its keys and sends one request per hash partition, which limits skew: even a hot key
    costs its task only one entry per bundle. Most keys are not shared and get no response. Each phase shuffles a
    subset of the keys to reduce disk usage. Neither ``n_phases`` nor the ``n_keys`` estimate affects the result.
    """
    shares = max(math.ceil(n_keys / n_phases / KEYS_PER_TASK), 1)
    phase_dfs = []
    for phase in range(n_phases):
        requests_df = bundles_df.mapInArrow(
            partial(_build_lookup_requests, keys_of, phase, n_phases, shares),
            _REQUEST_SCHEMA,
        )
        responses_df = requests_df.repartitionById(shares, "share").mapInArrow(
            _build_lookup_responses, _RESPONSE_SCHEMA
        )
        grouped_df = responses_df.groupBy("bundle").agg(
            F.collect_list("answer").alias("answers")
        )
        phase_dfs.append(
            settle(map_batches(grouped_df, _compress_responses, _RESPONSE_SCHEMA))
        )
    responses_df = (
        reduce(DataFrame.union, phase_dfs)
        .groupBy("bundle")
        .agg(F.collect_list("answer").alias(name))
    )
    return bundles_df.join(responses_df.hint("merge"), "bundle", "left")


def resolve_first_locations(
    keys: np.ndarray, positions: np.ndarray, responses: list[bytes] | None
) -> np.ndarray:
    """Return each key's first location in the corpus, or -1 if no other text contains it.

    ``keys`` must be the same keys that were sent in the lookup requests.
    """
    response_positions, tags, first_locations = _decompress_responses(responses)
    lookup = np.hstack(
        [
            [[np.iinfo(np.int64).max], [-1]],
            [_make_key_labels(response_positions, tags), first_locations],
        ]
    )
    labels, first_locations = lookup.take(lookup[0].argsort(kind="stable"), axis=1)
    has_response = np.zeros(positions.max(initial=0) + 1, bool)
    has_response[labels[:-1] >> _TAG_BITS] = True
    candidate_idx = np.flatnonzero(has_response.take(positions))
    candidate_labels = _make_key_labels(positions[candidate_idx], keys[candidate_idx])
    label_idx = labels.searchsorted(candidate_labels)
    is_match = labels[label_idx] == candidate_labels
    return np.append(first_locations[label_idx[is_match]], -1)[
        find_first_positions(keys, keys[candidate_idx[is_match]])
    ]


def find_shared_kmers(
    bundle: Bundle, k: int, responses: list[bytes] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of k-mers that also occur in another text, and their first locations in the corpus.

    Only one k-mer starts at each position, so each response identifies its key without a search.
    """
    keys, (response_positions, _, first_locations) = hash_all_kmers(
        bundle.codes, k
    ), _decompress_responses(responses)
    response_idx = find_first_positions(keys, keys.take(response_positions))
    positions = np.flatnonzero((response_idx >= 0) & bundle.inside(k))
    return positions, first_locations.take(response_idx.take(positions))


def find_first_positions(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first position of each 64-bit value in ``value_set``, or -1 if it is absent.

    Uses a hash table; only values that collide with a different entry need a fallback lookup.
    """
    if not len(value_set):
        return np.full(len(values), -1, np.int32)
    bits = len(value_set).bit_length() + _SPARE_BITS
    probe_slots, build_slots = (
        (side.view(np.uint64) * np.uint64(HASH_MULTIPLIER) >> 64 - bits).view(np.int64)
        for side in (values, value_set)
    )
    table = np.full(1 << bits, -1, np.int32)
    indices = np.arange(len(value_set), dtype=np.int32)
    np.minimum.at(table.view(np.uint32), build_slots, indices.view(np.uint32))
    positions = table.take(probe_slots)
    overflow_idx = np.flatnonzero(table.take(build_slots) != indices)
    collision_idx = np.flatnonzero(
        (positions >= 0)
        & (np.append(value_set[:1], value_set).take(positions + 1) != values)
    )
    positions[collision_idx] = np.append(overflow_idx, -1)[
        pc.index_in(values[collision_idx], pa.array(value_set[overflow_idx])).fill_null(
            -1
        )
    ]
    return positions


def build_page_sketches(bundles_df: DataFrame, before: int, after: int) -> DataFrame:
    """Build a ``sketch`` (one byte per word code) of each ``page``, with ``before`` and ``after`` words of context."""

    def sketch_pages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for bundle in map(Bundle, iter_rows(batch)):
            for start in range(0, len(bundle.codes), PAGE_WORDS):
                sketch = bundle.sketch[
                    max(start - before, 0) : start + PAGE_WORDS + after
                ]
                yield (bundle.base + start) // PAGE_WORDS, sketch

    return map_batches(bundles_df, sketch_pages, "page long, sketch binary")


def fetch_pages(bundles_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Collect every ``page`` requested by each ``bundle`` into a ``fetched`` column, skipping nonexistent pages.

    Requests are deduplicated and pages are shuffled to the requesting bundle, so a heavily copied source does not
    cause skew.
    """
    pages_df = bundles_df.mapInArrow(_pages, "page long, texts binary, codes binary")
    fetched_df = settle(requests_df.distinct().join(pages_df.hint("merge"), "page"))
    return fetched_df.groupBy("bundle").agg(
        F.collect_list(F.struct(*pages_df.columns)).alias("fetched")
    )


def _build_bundles(
    least_words: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[a:b]
        for batch in batches
        for a, b in chunk_ranges(pc.binary_length(batch["text"]).to_numpy(), size)
    )
    for sequence, chunk in enumerate(chunks):
        if sequence >> _SEQUENCE_BITS:
            raise ValueError(
                "The texts need more partitions, as one of them holds too many to number"
            )
        codes, word_counts = hash_words(chunk["text"].to_pylist())
        if (keep_mask := word_counts >= least_words).any():
            row = {
                "bundle": chunk["range"][0].as_py() << _SEQUENCE_BITS | sequence,
                "n_words": word_counts[keep_mask].sum(),
                "texts": pack(
                    chunk["id"].to_numpy()[keep_mask],
                    chunk["hash"].to_numpy()[keep_mask],
                    word_counts[keep_mask],
                ),
                "codes": zstandard.compress(
                    codes[np.repeat(keep_mask, word_counts)].tobytes()
                ),
            }
            yield pa.RecordBatch.from_pylist([row])


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal unsigned keys, and the start index of each group.

    Indices are packed into the low bits of the keys because a direct sort is several times faster than an argsort.
    """
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= mask
    return order.view(np.int64), run_starts(keys.take(order.view(np.int64)))


def _find_duplicate_positions(
    group_starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that do not start a group, and their group ids. There are few, as most keys are unique."""
    is_duplicate = np.ones(size, bool)
    is_duplicate[group_starts] = False
    positions = np.flatnonzero(is_duplicate)
    return positions, positions - np.arange(1, len(positions) + 1)


def _make_key_labels(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Build the labels that match responses to keys: the first position, plus a tag to disambiguate keys sharing it."""
    return positions << _TAG_BITS | keys.astype(np.uint16)


def _split_to_binary(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``records`` at ``starts`` into a zero-copy binary array with one value per group."""
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(records)]
    )


def _build_lookup_requests(
    keys_of: Callable[[dict], KeyPositions],
    phase: int,
    n_phases: int,
    shares: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one request per bundle and hash partition from the distinct keys in this phase.

    Each 64-bit entry packs the key's low bits, its first position, and a flag set if another text in the bundle also
    contains it. The high bits dropped to make room for the position have already selected the phase and partition.
    """
    low, high = (
        math.ceil((boundary << 32) / n_phases) << 32 for boundary in (phase, phase + 1)
    )
    for row in (row for batch in batches for row in iter_rows(batch)):
        (keys, positions), ends = keys_of(row), Bundle(row).ends
        phase_key_idx = np.flatnonzero((keys >= low) & (keys <= high - 1))
        keys = keys.take(phase_key_idx)
        position_bits = int(ends[-1]).bit_length() + 1
        order, starts = _group_equal_keys(keys)
        keys = keys.take(order.take(starts))
        positions = positions.take(phase_key_idx).take(order)
        first_positions, (duplicate_idx, group_ids) = positions.take(
            starts
        ), _find_duplicate_positions(starts, len(positions))
        np.minimum.at(first_positions, group_ids, positions.take(duplicate_idx))
        entries = keys.view(np.int64) << position_bits | 2 * first_positions
        text_ends = np.repeat(ends.astype(np.int32), np.diff(ends, prepend=0))
        entries[
            group_ids[
                positions.take(duplicate_idx)
                >= text_ends.take(first_positions.take(group_ids))
            ]
        ] |= 1
        partition_ids = ((keys >> 32) * (n_phases * shares) >> 32).astype(
            np.int32
        ) - phase * shares
        offsets = run_starts(partition_ids)
        metadata = {
            "bundle": np.full(len(offsets), row["bundle"]),
            "place_bits": np.full(len(offsets), position_bits),
        }
        yield pa.record_batch(
            {
                "share": partition_ids[offsets],
                **metadata,
                "entries": _split_to_binary(entries, offsets),
            }
        )


def _build_lookup_responses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the first location of each shared key in one hash partition, and emit it for every requesting bundle."""
    if not (request_batches := list(batches)):
        return
    requests = pa.Table.from_batches(request_batches)
    bundle_ids = requests["bundle"].to_numpy()
    position_bits = requests["place_bits"].to_numpy()
    entry_counts = pc.binary_length(requests["entries"]).to_numpy() // 8
    entries = np.frombuffer(b"".join(requests["entries"].to_pylist()), "<i8")
    bit_widths = np.repeat(position_bits.astype(np.uint8), entry_counts)
    order, starts = _group_equal_keys(
        (entries >> bit_widths << int(position_bits.max())).view(np.uint64)
    )
    duplicate_idx, group_ids = _find_duplicate_positions(starts, len(entries))
    duplicate_idx = order.take(duplicate_idx)
    head_idx = order.take(starts.take(group_ids))

    is_shared = (entries.astype(np.uint8) & 1).view(bool)
    is_shared[duplicate_idx] = is_shared[head_idx] = True
    shared_idx = np.flatnonzero(is_shared)
    index_map = np.empty(len(entries), np.int32)
    index_map[shared_idx] = np.arange(len(shared_idx), dtype=np.int32)
    entries = entries.take(shared_idx)
    bit_widths = bit_widths.take(shared_idx)
    duplicate_idx = index_map.take(duplicate_idx)
    head_idx = index_map.take(head_idx)

    keys = entries >> bit_widths
    offsets = shared_idx.searchsorted(np.cumsum(entry_counts) - entry_counts)
    positions = (entries - (keys << bit_widths)) >> 1
    counts = np.diff(offsets, append=len(shared_idx))
    first_locations = np.repeat(bundle_ids << _POSITION_BITS, counts) + positions
    np.minimum.at(first_locations, head_idx, first_locations.take(duplicate_idx))
    first_locations[duplicate_idx] = first_locations.take(head_idx)
    responses = np.rec.fromarrays([positions, keys, first_locations], _RESPONSE_DTYPE)
    yield pa.record_batch(
        {
            "bundle": bundle_ids[counts > 0],
            "answer": _split_to_binary(responses, offsets[counts > 0]),
        }
    )


def _compress_responses(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Sort each bundle's responses by position, then delta-encode and pack them.

    All responses within a duplicated span have the same offset to their source, so they compress well.
    """
    for row in iter_rows(batch):
        responses = np.frombuffer(b"".join(row["answers"]), _RESPONSE_DTYPE)
        responses = responses.take(stable_argsort(responses["place"]))
        offsets = responses["first"] - responses["place"]
        xor_deltas = offsets ^ np.append(0, offsets[:-1])
        yield row["bundle"], pack(
            np.diff(responses["place"], prepend=0), responses["tag"], xor_deltas
        )


def _decompress_responses(responses: list[bytes] | None) -> np.ndarray:
    """Decode the output of ``_compress_responses`` into three array rows: positions, tags and first locations."""
    chunks = [unpack(response, 3) for response in responses or []]
    for position_deltas, _, xor_deltas in chunks:
        np.cumsum(position_deltas, out=position_deltas)
        np.add(position_deltas, np.bitwise_xor.accumulate(xor_deltas), out=xor_deltas)
    return np.hstack([np.empty((3, 0), np.int64), *chunks])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split bundles into fixed-size pages, each listing the id and start and end locations of the texts it overlaps."""
    for bundle in (Bundle(row) for batch in batches for row in iter_rows(batch)):
        starts = np.arange(0, len(bundle.codes), PAGE_WORDS)
        text_spans = np.column_stack(
            [bundle.ids, bundle.base + bundle.firsts, bundle.base + bundle.ends]
        )
        text_idx_ranges = zip(
            bundle.owners[starts].tolist(),
            np.maximum.reduceat(bundle.owners, starts).tolist(),
        )
        page_texts = [
            text_spans[first : last + 1].tobytes() for first, last in text_idx_ranges
        ]
        page_ids = (bundle.base + starts) // PAGE_WORDS
        yield pa.record_batch(
            {
                "page": page_ids,
                "texts": page_texts,
                "codes": _split_to_binary(bundle.codes, starts),
            }
        )
