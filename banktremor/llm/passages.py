"""Substring deduplication: find and remove passages that are exact or near duplicates of an earlier document.

1. The texts are tokenised once into ``bundles``.
2. Every word 4-gram is a seed and is joined to its first occurrence. The join is linear however many texts share it.
3. Spans whose seeds occur earlier are joined on a second set of keys in the same way, which finds sources masked by
   earlier partial matches. The ``leads`` module describes both key sets and groups hits into candidates by location.
4. Short candidates are prefiltered against a sketch of their source. Only then are the source pages shuffled to the
   bundle that needs them, where ``chaining`` matches the two spans, chains the matches and aligns the chains.
5. First occurrences account for nearly all duplicates, including heavily copied text. The remaining spans that could
   still contain a passage (``leftovers``) are paired with every earlier occurrence of their seeds and chained likewise.

Every passage is verified by alignment. Afterwards no run of ``min_words`` input words remains intact in two documents,
and every intact span has been checked against all its earlier sources, however many texts contain parts of it.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.llm.bundles import (
    PAGE_WORDS,
    Bundle,
    FetchedPages,
    bundle_texts,
    iter_rows,
    fetch_pages,
    build_page_sketches,
    with_first_occurrences,
)
from banktremor.llm.chaining import Match, PassageRules, SourceSpan
from banktremor.llm.frames import (
    join_lookup,
    column,
    deduplicate_with_counts,
    cast_id_to_long,
    settle,
    expand_struct,
)
from banktremor.llm.leads import SeedEvidence, seed_keys
from banktremor.llm.leftovers import leftover_pairings, leftover_passages
from banktremor.llm.texts import (
    byte_ngrams,
    iter_texts,
    word_byte_mask,
    map_batches,
    map_partitions,
    utf8_bytes,
)

_PASSAGE_SCHEMA = "struct<first: int, end: int, source_id: long, source_first: int, source_end: int, edits: int>"
_RESULT_SCHEMA = f"id long, text_hash long, passages array<{_PASSAGE_SCHEMA}>"
_LOCATED_RESULT_SCHEMA = f"{_RESULT_SCHEMA}, bundle long, place long"
_CANDIDATE_SCHEMA = "bundle long, page long, first long, end long, source_first long, source_end long, probe binary"
_BOUNDS_COLUMNS = ("first", "end", "source_first", "source_end")
_N_PHASES = 2
_MAX_PROBES = 8
_ALIGNMENT_CACHE_SIZE = 256


def find_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id, ignoring ASCII case and whitespace.

    ``first`` and ``end`` are zero-based word offsets in the document, ``source_first`` and ``source_end`` are those in
    ``source_id``, and ``edits`` is the alignment cost. Passages may overlap. ``text_hash`` distinguishes rows with
    the same id, which are never matched against each other. Rows with a null text or id are ignored.
    Duplicate rows count once, and an empty input gives an empty result.
    """
    passages_df = _find_passages_by_text(docs, rules, id_col, text)
    return passages_df.select(
        F.col("id").alias(id_col), "text_hash", F.inline("passages")
    )


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping the first occurrence of each.

    Adds ``passages`` and ``removed_words``, replacing input columns with those names. All rows are retained, even if
    their whole text is removed. A text without passages is unchanged, byte for byte, and a null stays null.
    """
    join_key = F.struct(
        cast_id_to_long(id_col).alias("id"),
        F.xxhash64(utf8_bytes(text)).alias("text_hash"),
    )
    joined = join_lookup(
        docs,
        join_key,
        _find_passages_by_text(docs, rules, id_col, text),
        F.struct("id", "text_hash"),
        "passages",
    )

    text_to_clean = F.when(F.isnotnull("passages"), utf8_bytes(text)).otherwise(
        F.lit(b"")
    )
    removal = F.arrow_udf(_remove_passages, "text string, removed long")(
        text_to_clean, "passages"
    )
    cleaned = F.struct(
        F.coalesce(removal["text"], column(text)).alias(text),
        removal["removed"].alias("removed_words"),
        F.coalesce("passages", F.array()).alias("passages"),
    )
    return expand_struct(joined, cleaned)


def _find_passages_by_text(
    docs: DataFrame, rules: PassageRules, id_col: str, text: str
) -> DataFrame:
    texts = deduplicate_with_counts(
        docs.select(
            cast_id_to_long(id_col).alias("id"), utf8_bytes(text).alias("text")
        ).dropna(subset="id")
    )
    bundles = bundle_texts(
        texts, rules.min_source_words, max(docs.rdd.getNumPartitions(), 1)
    )
    n_words = bundles.agg(F.sum("n_words")).first()[0] or 0

    seeded = with_first_occurrences(
        bundles, lambda row: seed_keys(Bundle(row), rules), "seeds", n_words, _N_PHASES
    )
    matches = _match_first_occurrences(bundles, seeded, rules, n_words)

    bounds = F.transform(
        "passages",
        lambda span: F.array(
            F.col("place") + span["first"], F.col("place") + span["end"]
        ),
    )
    removed_spans = matches.groupBy("bundle").agg(
        F.flatten(F.collect_list(bounds)).alias("cuts")
    )
    pairings = leftover_pairings(
        bundles,
        seeded.join(removed_spans.hint("merge"), "bundle", "left"),
        rules,
        n_words,
    )
    leftover_matches = map_partitions(
        pairings, partial(leftover_passages, rules), _RESULT_SCHEMA
    )
    by_text = leftover_matches.union(matches.select(leftover_matches.columns)).groupBy(
        "id", "text_hash"
    )
    return settle(
        map_batches(
            by_text.agg(F.flatten(F.collect_list("passages")).alias("passages")),
            _merge_passages,
            _RESULT_SCHEMA,
        )
    )


def _match_first_occurrences(
    bundles: DataFrame, seeded: DataFrame, rules: PassageRules, n_words: int
) -> DataFrame:
    """Return each text's passages that match its keys' first occurrences, with its ``bundle`` and offset ``place``."""
    keyed = with_first_occurrences(
        seeded,
        lambda row: _build_seed_evidence(rules, row).second_keys()[:2],
        "second",
        n_words,
    )
    candidates = settle(
        _promising(
            keyed.mapInArrow(partial(_leads, rules), _CANDIDATE_SCHEMA), bundles, rules
        )
    )

    bounds = (
        F.col("source_first") - rules.min_words,
        F.col("source_end") + rules.min_words,
    )
    pages = F.sequence(
        *[F.call_function("div", location, F.lit(PAGE_WORDS)) for location in bounds]
    )
    source_pages = fetch_pages(
        bundles, candidates.select("bundle", F.explode(pages).alias("page"))
    )
    bundle_candidates = candidates.groupBy("bundle").agg(
        F.collect_list(F.array(*_BOUNDS_COLUMNS)).alias("leads")
    )
    joined = bundles.join(bundle_candidates, "bundle").join(source_pages, "bundle")
    phase = F.pmod(F.xxhash64("bundle"), F.lit(_N_PHASES))
    phase_results = (
        map_batches(
            joined.filter(phase == i),
            partial(_align_candidates, rules),
            _LOCATED_RESULT_SCHEMA,
        )
        for i in range(_N_PHASES)
    )
    return reduce(DataFrame.union, map(settle, phase_results))


def _build_seed_evidence(rules: PassageRules, row: dict) -> SeedEvidence:
    return SeedEvidence(Bundle(row), rules, row["seeds"])


def _leads(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate matches of each bundle.

    Short candidates include a sketch of their context as ``probe``, unless enough candidates share their source page
    to amortise the cost of fetching it.
    """
    for row in (row for batch in batches for row in iter_rows(batch)):
        bundle = Bundle(row)
        starts, ends, source_starts, source_ends = bounds = SeedEvidence(
            bundle, rules, row["seeds"]
        ).leads(row["second"])
        pages, page_indices, counts = np.unique(
            source_starts // PAGE_WORDS, return_inverse=True, return_counts=True
        )
        is_short = (
            np.maximum(ends - starts, source_ends - source_starts) <= rules.min_words
        )
        contexts = zip(
            *bundle.around(starts, ends, rules.min_words),
            is_short & (counts[page_indices] <= _MAX_PROBES),
        )
        probes = pa.array(
            [
                bundle.sketch[low:high] if use_probe else b""
                for low, high, use_probe in contexts
            ],
            "binary",
        )
        key_columns = {
            "bundle": np.full(len(starts), row["bundle"]),
            "page": pages[page_indices],
        }
        yield pa.record_batch(
            {**key_columns, **dict(zip(_BOUNDS_COLUMNS, bounds)), "probe": probes}
        )


def _promising(leads: DataFrame, bundles: DataFrame, rules: PassageRules) -> DataFrame:
    """Filter out candidates, mostly common phrases, whose probe shares too few bigrams with the source to match."""

    def has_enough_overlap(probes: pa.Array, sources: pa.Array) -> pa.Array:
        last_seen = np.full(1 << 16, -1)
        mask = []
        min_shared = rules.intact(rules.min_words, 2)
        for i, (probe, source) in enumerate(
            zip(probes.to_pylist(), sources.to_pylist())
        ):
            if probe:
                last_seen[byte_ngrams(source, "u2")] = i
            mask.append(
                not probe
                or np.count_nonzero(last_seen[byte_ngrams(probe, "u2")] == i)
                >= min_shared
            )
        return pa.array(mask, pa.bool_())

    with_sketches = leads.join(
        build_page_sketches(bundles, rules.min_words, 2 * rules.min_words).hint(
            "merge"
        ),
        "page",
    )
    return with_sketches.filter(
        F.arrow_udf(has_enough_overlap, "boolean")("probe", "sketch")
    ).select("bundle", *_BOUNDS_COLUMNS)


def _align_candidates(rules: PassageRules, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Align each candidate with a margin of context, widest first, skipping those already marked for removal.

    Alignments are cached, so identical copies reuse one result.
    """

    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def align(target: bytes, source: bytes) -> list[Match]:
        return list(
            SourceSpan(np.frombuffer(source, "<u4"), rules).passages_in(
                np.frombuffer(target, "<u4")
            )
        )

    for row in iter_rows(batch):
        bundle, pages, passages_by_text = (
            Bundle(row),
            FetchedPages(row["fetched"]),
            defaultdict(list),
        )
        candidates = np.array(
            sorted(
                row["leads"],
                key=lambda span: (max(span[0] - span[1], span[2] - span[3]), span),
            )
        ).T
        text_metadata = np.array([bundle.ids, bundle.hashes, bundle.firsts])[
            :, bundle.owners[candidates[0]]
        ]
        candidates = np.vstack(
            [
                candidates,
                *bundle.around(*candidates[:2], rules.min_words),
                text_metadata,
            ]
        )
        is_removed = np.zeros(len(bundle.codes), bool)
        for (
            start,
            end,
            *source_bounds,
            low,
            high,
            doc_id,
            text_hash,
            doc_offset,
        ) in candidates.T.tolist():
            if is_removed[start:end].all():
                continue
            for source_id, source_offset, codes in pages.excerpts(
                *source_bounds, rules.min_words
            ):
                for match in (
                    align(bundle.codes[low:high].tobytes(), codes)
                    if source_id < doc_id
                    else ()
                ):
                    is_removed[low + match.first : low + match.end] = True
                    target_span = (
                        low - doc_offset + match.first,
                        low - doc_offset + match.end,
                    )
                    source_span = (
                        source_id,
                        source_offset + match.source_first,
                        source_offset + match.source_end,
                    )
                    passages_by_text[doc_id, text_hash, doc_offset].append(
                        (*target_span, *source_span, match.edits)
                    )
        yield from (
            (*text_key, _drop_nested_passages(passages), row["bundle"], offset)
            for (*text_key, offset), passages in passages_by_text.items()
        )


def _merge_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row in batch.to_pylist():
        yield row["id"], row["text_hash"], _drop_nested_passages(
            [tuple(passage.values()) for passage in row["passages"]]
        )


def _drop_nested_passages(passages: list[tuple]) -> list[tuple]:
    """Sort passages by position and drop those fully contained in another."""
    outermost = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    results = [
        _cut(body, spans.as_py()) if body else (None, 0)
        for body, spans in zip(iter_texts(texts), passages)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "removed": pa.int64()}))


def _cut(body: bytes, passages: list[dict]) -> tuple[str, int]:
    """Remove the passages' words and their trailing whitespace; return the text and the number of words removed."""
    raw = np.frombuffer(body, np.uint8)
    in_word = word_byte_mask(raw)
    word_numbers = np.cumsum(in_word & np.diff(in_word, prepend=False), dtype=np.int32)
    is_removed = np.zeros(word_numbers[-1] + 1, bool)
    for passage in passages:
        is_removed[passage["first"] + 1 : passage["end"] + 1] = True
    remaining = raw[~is_removed[word_numbers]].tobytes()
    return (remaining.rstrip() if is_removed[-1] else remaining).decode(), int(
        is_removed.sum()
    )
