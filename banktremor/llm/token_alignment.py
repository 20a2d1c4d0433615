"""Cross-tokenizer alignment: which tokens of two vocabularies stand for the same bytes, and how often.

The byte offsets at which tokens of both sides end cut a text into *groups*. The two tokens that end a group are a
*link*. Counting links over a corpus tells which id of one tokenizer best stands in for each id of the other.

1. The texts are shuffled by their full contents and counted; each task folds its own copies first.
2. Each distinct text is tokenised and aligned once, and stored with the counts of its own id pairs.
3. Those counts are weighted by the text's copies and summed.
4. Each distinct text is measured against the sums, and the measures are joined back to the rows by a digest.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.llm.frames import join_lookup_salted, column, settle, temp_column_name
from banktremor.llm.packed import pack, run_starts, unpack
from banktremor.llm.texts import apply_text_udf, chunk_ranges, utf8_bytes
from banktremor.llm.tokenizer_files import TokenizerFile, split_space_prefixed_words

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_WORDS_PER_CALL = 4_096
_REMEMBERED_WORDS = 400_000
_SLICE_BYTES = 1 << 20
_ALIGNED_SCHEMA = "digest binary, copies long, n_a long, n_b long, n_groups long, groups string, links binary"


class Alignment(NamedTuple):
    """The input ``rows`` with their measures, and the linked id ``pairs``: ``a_id, b_id, count, is_best``."""

    rows: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    *,
    keep: Callable[[Column], Column] = lambda groups: groups,
    id_col: str = "doc_id",
    text: str = "text",
) -> Alignment:
    """Align the tokens of a space followed by each text, and count every id pair's links over all rows.

    Each row gets its numbers of tokens, groups and links; ``n_best``, the links whose pair has the highest count of
    its B id, ties included; ``count_sum``, the counts of its links' pairs added up; and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` for ``parse_groups``. That is longer than the text, so ``keep`` may reduce it before it is
    stored. These replace input columns of their names.

    A text that is null or empty, or that either side does not spell byte for byte, has no tokens: zeros and empty
    groups. Repeated texts and rows count each time, and the id only spreads them over tasks. No rows give no rows.
    """
    copies = docs.groupBy(utf8_bytes(text).alias("text")).agg(
        F.count("*").alias("copies")
    )
    aligned = copies.withColumn("digest", _digest(F.col("text"))).mapInArrow(
        partial(_align_batches, a, b), _ALIGNED_SCHEMA
    )
    aligned = settle(aligned.withColumn("groups", keep(F.col("groups"))))

    counts = aligned.select("links", "copies").mapInArrow(
        _weighted_pairs, "pair long, count long"
    )
    pairs = counts.groupBy("pair").agg(F.sum("count").alias("count"))
    pairs = pairs.withColumns(
        {
            "a_id": F.col("pair") % len(a.tokens),
            "b_id": F.floor(F.col("pair") / len(a.tokens)),
        }
    )
    pairs = settle(
        pairs.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )

    measured = aligned.withColumn("totals", _link_metrics(pairs)).select(
        "*", "totals.*"
    )
    digest = temp_column_name()
    keyed = docs.withColumn(digest, _digest(utf8_bytes(text)))
    rows = join_lookup_salted(
        keyed,
        F.col(digest),
        column(id_col),
        measured,
        "digest",
        *METRIC_COLUMNS,
        "groups",
    )
    return Alignment(
        rows.drop(digest), pairs.select("a_id", "b_id", "count", "is_best")
    )


def parse_groups(groups: Column) -> Column:
    """Written groups as an array of structs, each with the ids ``a`` and ``b`` of its two sides."""

    def sides(group: Column) -> Column:
        ids = [
            F.split(F.split_part(group, F.lit("|"), F.lit(side)), ",").cast(
                "array<int>"
            )
            for side in (1, 2)
        ]
        return F.struct(ids[0].alias("a"), ids[1].alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), sides)


def _digest(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def _link_metrics(pairs: DataFrame) -> Column:
    """The measures of a text's ``links``.

    Of two linked tokens, one spells the end of the other. So the vocabularies bound the table of pairs, at about one
    row per byte of their tokens, whatever the corpus; that makes it safe to broadcast.
    """
    table = pairs.select("pair", "is_best", "count").toArrow().sort_by("pair")
    shared = pairs.sparkSession.sparkContext.broadcast(
        [values.to_numpy() for values in table.columns]
    )

    def measure(links: bytes) -> tuple[int, int, int]:
        (known, is_best, counts), (own, uses) = shared.value, unpack(links, 2)
        found = known.searchsorted(own)
        return uses.sum(), uses @ is_best[found], uses @ counts[found]

    return apply_text_udf(
        F.col("links"), lambda: measure, "n_links long, n_best long, count_sum long"
    )


def _weighted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, "links"):
        lists = [unpack(links, 2) for links in batch["links"].to_pylist()]
        pairs, uses = np.hstack(lists)
        weights = np.repeat(
            batch["copies"].to_numpy(), [listed.shape[1] for listed in lists]
        )
        sums = (
            pa.table({"pair": pairs, "n": uses * weights})
            .group_by("pair", False)
            .aggregate([("n", "sum")])
        )
        yield from sums.select(["pair", "n_sum"]).rename_columns(
            ["pair", "count"]
        ).to_batches()


def _split_batches(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in chunk_ranges(
            pc.binary_length(batch[name]).to_numpy(), _SLICE_BYTES
        ):
            yield batch[first:end]
        pa.default_memory_pool().release_unused()


def _to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class _TaskTokenizer:
    """One tokenizer inside a task."""

    def __init__(self, file: TokenizerFile):
        self._encode = file.start()
        self._spellings = pa.array(file.tokens, pa.binary())
        self.names = pa.array(np.arange(len(file.tokens))).cast(pa.string())
        self.lengths = pc.binary_length(self._spellings).to_numpy()

    def tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, their number per word, and whether they spell the word."""
        ids, sizes = self._encode(words)
        spelled = pc.binary_join(
            _to_list_array(_sizes_to_offsets(sizes), self._spellings.take(ids)),
            pa.scalar(b""),
        )
        return ids, sizes, pc.equal(spelled, words).to_numpy(zero_copy_only=False)


def _align_words(
    a: _TaskTokenizer, b: _TaskTokenizer, words: pa.Array
) -> pa.RecordBatch:
    """Per word, whether both sides spell it, their numbers of tokens, its written groups and each link's pair."""
    (a_ids, a_sizes, a_spelled), (b_ids, b_sizes, b_spelled) = a.tokenize(
        words
    ), b.tokenize(words)
    spelled = a_spelled & b_spelled
    a_ids, b_ids = (
        a_ids[np.repeat(spelled, a_sizes)],
        b_ids[np.repeat(spelled, b_sizes)],
    )
    cuts, a_lasts, b_lasts = np.intersect1d(
        np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids]), True, True
    )
    written = [
        pc.binary_join(
            _to_list_array(np.append(0, lasts + 1), side.names.take(ids)), ","
        )
        for side, ids, lasts in ((a, a_ids, a_lasts), (b, b_ids, b_lasts))
    ]
    by_word = cuts.searchsorted(
        _sizes_to_offsets(pc.binary_length(words).to_numpy() * spelled), "right"
    )
    groups = pc.binary_join(
        _to_list_array(by_word, pc.binary_join_element_wise(*written, "|")), ";"
    )
    pairs = _to_list_array(by_word, b_ids[b_lasts] * len(a.lengths) + a_ids[a_lasts])
    fields = {
        "word": words,
        "lost": ~spelled,
        "n_a": a_sizes,
        "n_b": b_sizes,
        "groups": groups,
        "pairs": pairs,
    }
    return pa.record_batch(fields)


def _align_batches(
    a: TokenizerFile, b: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """No group crosses a word, so a text's alignment is that of its words, of which a task remembers the latest."""
    align_words = partial(_align_words, _TaskTokenizer(a), _TaskTokenizer(b))
    known = align_words(pa.array([], pa.binary()))
    for batch in _split_batches(batches, "text"):
        words, bounds = split_space_prefixed_words(batch["text"].to_pylist())
        numbered = pa.concat_arrays([known["word"], words]).dictionary_encode()
        uses, fresh = (
            numbered.indices.to_numpy()[len(known) :],
            numbered.dictionary[len(known) :],
        )
        steps = (
            fresh[first : first + _WORDS_PER_CALL]
            for first in range(0, len(fresh), _WORDS_PER_CALL)
        )
        known = pa.concat_batches([known, *map(align_words, steps)])
        measures = _concat_word_alignments(
            known, uses, bounds, len(a.tokens) * len(b.tokens)
        )
        yield pa.record_batch(
            {"digest": batch["digest"], "copies": batch["copies"], **measures}
        )
        if len(known) > _REMEMBERED_WORDS:
            known = known.take(np.unique(uses))


def _concat_word_alignments(
    known: pa.RecordBatch, uses: np.ndarray, bounds: np.ndarray, n_pairs: int
) -> dict[str, pa.Array]:
    """Put texts together from the ``known`` words that they use. A text with a lost word has no tokens."""

    def so_far(per_word: pa.Array) -> np.ndarray:
        return _sizes_to_offsets(per_word.to_numpy(zero_copy_only=False)[uses])[bounds]

    whole = np.diff(so_far(known["lost"])) == 0
    sizes = np.diff(bounds)
    uses, bounds = uses[np.repeat(whole, sizes)], _sizes_to_offsets(sizes * whole)
    n_groups = np.diff(so_far(pc.list_value_length(known["pairs"])))
    offsets = np.arange(len(sizes)) * n_pairs
    links = np.sort(
        np.repeat(offsets, n_groups) + known["pairs"].take(uses).flatten().to_numpy()
    )
    firsts = run_starts(links)
    distinct = np.array([links[firsts] % n_pairs, np.diff(firsts, append=len(links))])
    by_text = np.hsplit(distinct, links[firsts].searchsorted(offsets[1:]))
    return {
        "n_a": np.diff(so_far(known["n_a"])),
        "n_b": np.diff(so_far(known["n_b"])),
        "n_groups": n_groups,
        "groups": pc.binary_join(
            _to_list_array(bounds, known["groups"].take(uses)), ";"
        ),
        "links": pa.array([pack(*counted) for counted in by_text], pa.binary()),
    }
