"""Test chaining and alignment against brute force, and the removal of injected duplicate passages."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from banktremor.llm import (
    bundles,
    chaining,
    edit_bounds,
    leads,
    leftovers,
    passages,
    queries,
)
from banktremor.llm.chaining import (
    Match,
    PassageRules,
    SourceSpan,
    find_collinear_chains,
    edit_distance,
)
from banktremor.llm.passages import remove_repeated_passages
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, edge_case_rows, random_words

SMALL_RULES = PassageRules(min_words=10, max_gap=4, seed_words=3)
POSITION_STRATEGY = strategies.integers(0, 40)


def _gap(before, after):
    return after.first - before.end + after.source_first - before.source_end


@settings(deadline=None, database=None)
@given(
    strategies.sets(
        strategies.tuples(
            POSITION_STRATEGY, POSITION_STRATEGY, strategies.integers(1, 9)
        ),
        min_size=1,
        max_size=12,
    )
)
def test_first_chain_has_optimal_score(triples):
    matches = sorted(Match(a, a + size, b, b + size) for a, b, size in triples)
    best_scores = {}
    for match in matches:
        predecessors = [
            prev
            for prev in best_scores
            if prev.end <= match.first and prev.source_end <= match.source_first
        ]
        best_scores[match] = (
            match.end
            - match.first
            + max(
                [
                    0,
                    *(
                        best_scores[prev] - _gap(prev, match) / 4
                        for prev in predecessors
                    ),
                ]
            )
        )
    chains = list(find_collinear_chains(matches, gap_cost=0.25))
    score = (
        sum(match.end - match.first for match in chains[0])
        - sum(map(_gap, chains[0], chains[0][1:])) / 4
    )
    assert score == max(best_scores.values()) and sorted(sum(chains, [])) == matches


@settings(deadline=None, database=None)
@given(strategies.integers(0, 10**6), strategies.integers(1, 6))
def test_alignments_are_valid_and_cover_all_exact_repeats(seed, n_codes):
    rng = random.Random(seed)
    source = rng.choices(range(n_codes), k=60)
    query = [
        code
        for i in rng.sample(range(60), 4)
        for code in (*source[i : i + rng.randrange(25)], 9)
    ]
    alignments = list(
        SourceSpan(np.array(source, np.uint32), SMALL_RULES).passages_in(
            np.array(query, np.uint32)
        )
    )
    for start, end, source_start, source_end, edits in alignments:
        assert (
            edit_distance(query[start:end], source[source_start:source_end])
            <= edits
            <= 0.2 * (end - start)
        )
    covered = {i for match in alignments for i in range(*match[:2])}
    kmers = [source[i : i + 10] for i in range(51)]
    assert all(
        covered >= set(range(i, i + 10))
        for i in range(len(query))
        if query[i : i + 10] in kmers
    )


@settings(deadline=None, database=None)
@given(*[strategies.lists(strategies.integers(0, 3), max_size=70)] * 2)
def test_edit_distance_matches_reference_dp(query, source):
    row = list(range(len(source) + 1))
    for word in query:
        prev_row, row = row, [row[0] + 1]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(query, source) == row[-1]


def test_word_codes_are_equal_iff_words_are_equal():
    texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            "X x\0 abcdefgh ABCDEFGH abcdefghabcdefgh abcdefgha",
        ]
    ]
    texts += [
        " ".join(
            random_words(seed, 2_000, "abC") + ["".join(random_words(seed, 3))]
        ).encode()
        for seed in range(5)
    ]
    words, (codes, word_counts) = b" ".join(texts).lower().split(), bundles.hash_words(
        texts
    )
    assert list(word_counts) == [len(text.split()) for text in texts]
    assert len(set(words)) == len(set(codes)) == len(set(zip(words, codes)))
    assert list(map(list, bundles.hash_words([b""]))) == [[], [0]]


def test_duplicate_boundary_word_does_not_extend_short_repeat():
    shared = list(range(45))
    filler = list(range(100, 105))
    source = SourceSpan(np.array(shared, np.uint32), PassageRules())
    for query in ([shared[0], *filler, *shared], [*shared, *filler, shared[-1]]):
        assert list(source.passages_in(np.array(query, np.uint32))) == []


def test_removes_only_injected_duplicate_passages(spark, many_partitions):
    passage = random_words(1, 120)
    fragmented = random_words(2, 50)
    near_duplicate = [
        word if i % 17 else "edited"
        for i, word in enumerate(passage[:60] + passage[62:], 1)
    ]
    injected = {
        1: passage,
        2: [word.upper() for word in passage],
        3: near_duplicate,
        4: passage[10:59],
        5: passage[10:60],
        6: fragmented[:35],
        7: fragmented[15:],
        8: fragmented,
        9: fragmented,
        10: random_words(3, 60) * 2,
        **dict.fromkeys(range(20, 60), passage),
    }
    padding = {
        n: (
            " ".join(random_words(100 + n, 30)) + "\n",
            "\t".join(random_words(200 + n, 30)),
        )
        for n in injected
    }
    rows = [
        (n, f"{padding[n][0]}{' '.join(words)} {padding[n][1]}")
        for n, words in injected.items()
    ]
    rows += [
        (11, rows[0][1]),
        (None, rows[0][1]),
        (2, "another text under the same id"),
        *edge_case_rows(),
    ]
    docs_df = make_df(spark, rows).withColumns(
        {"before": F.col("text"), "passages": F.lit(1), "id": F.lit("mine")}
    )
    result = remove_repeated_passages(docs_df).collect()

    assert len(result) == len(rows) and {row.id for row in result} == {"mine"}
    for row in result:
        if row.doc_id == 11:
            assert (row.text, row.removed_words) == ("", 180)
        elif row.doc_id in (2, 3, 5, 9, *range(20, 60)) and len(row.before) > 100:
            assert (row.text, row.removed_words) == (
                "".join(padding[row.doc_id]),
                len(injected[row.doc_id]),
            )
            assert row.passages[0].source_id == (8 if row.doc_id == 9 else 1)
        else:
            assert (row.text, row.removed_words, row.passages) == (row.before, 0, [])


def _replace_words(words, positions):
    return [f"edit{i}" if i in positions else word for i, word in enumerate(words)]


def _corrupt_words(words, rng):
    """Return a copy with 5 to 20% of its words substituted, deleted or inserted. The edits are synthetic."""
    words = list(words)
    for i in sorted(
        rng.sample(range(len(words)), round(rng.uniform(0.05, 0.2) * len(words))),
        reverse=True,
    ):
        words[i : i + 1] = rng.choice(
            [[], [f"edit{rng.random()}"], [words[i], f"edit{rng.random()}"]]
        )
    return words


def _has_repeated_passage(query, source):
    """Check by brute force for an alignment of 50+ words with matching endpoints and at least 0.8 identity."""
    starts = [
        (a, b)
        for a in range(len(query) - 49)
        for b in range(len(source) - 39)
        if query[a] == source[b]
    ]
    for start, source_start in starts:
        row = list(range(len(source) - source_start + 1))
        for length, word in enumerate(query[start:], 1):
            prev_row, row = row, [length]
            for j, source_word in enumerate(source[source_start:]):
                row.append(
                    min(
                        prev_row[j] + (word != source_word),
                        prev_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
                if word == source_word and length >= max(50, 5 * row[-1]):
                    return True
    return False


def _deduplicate_passages(spark, texts):
    docs_df = make_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    return remove_repeated_passages(docs_df).orderBy("doc_id").collect()


def test_removes_near_duplicates_with_evenly_spaced_edits(spark):
    texts = []
    for seed, (size, positions) in enumerate(
        [(62, range(20, 62, 6)), (62, range(6, 62, 7)), (54, range(4, 54, 5))]
    ):
        texts += [
            random_words(seed, size),
            _replace_words(random_words(seed, size), positions),
        ]
    assert [row.removed_words for row in _deduplicate_passages(spark, texts)] == [
        0,
        62,
        0,
        62,
        0,
        54,
    ]


def test_short_near_duplicate_removal_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for seed in range(300):
        passage = random_words(seed, rng.randint(50, 80))
        texts += [
            passage,
            [
                *random_words(1_000 + seed, 30),
                *_corrupt_words(passage, rng),
                *random_words(2_000 + seed, 30),
            ],
        ]
    expected = [
        doc_id
        for doc_id in range(1, 600, 2)
        if _has_repeated_passage(texts[doc_id], texts[doc_id - 1])
    ]
    modified_rows = [
        row for row in _deduplicate_passages(spark, texts) if row.removed_words
    ]
    assert (
        len(modified_rows) == len(expected) > 250
        and [row.doc_id for row in modified_rows] == expected
    )
    for row in modified_rows:
        for start, end, source_id, source_start, source_end, edits in row.passages:
            distance = edit_distance(
                texts[row.doc_id][start:end], texts[source_id][source_start:source_end]
            )
            assert distance <= edits and end - start >= max(50, 5 * edits)


def test_removes_near_duplicates_when_earlier_documents_contain_fragments(spark):
    simple, repeated, swapped, prefixed, partial = (
        random_words(seed, size) for seed, size in enumerate([70, 70, 70, 70, 90])
    )
    prefix = random_words(9, 60)
    cases = [
        [
            (simple[:45], 0),
            (simple[25:], 0),
            (simple, 0),
            (_replace_words(simple, [35]), 70),
        ],
        [(repeated[:45], 0), (repeated[25:], 0)] * 30
        + [(repeated, 0), (_replace_words(repeated, range(5, 66, 6)), 70)],
        [
            (swapped[:35], 0),
            (swapped[25:], 0),
            (swapped[30:] + swapped[:35], 0),
            (swapped, 0),
        ],
        [(_replace_words(swapped, [position]), 70) for position in range(10, 60)],
        [
            (prefix + prefixed[:35], 0),
            (prefixed[25:], 0),
            (prefix + prefixed, 95),
            (_replace_words(prefixed, [40]), 70),
        ],
        [
            (partial[:55], 0),
            (partial[45:], 0),
            (partial, 55),
            (_replace_words(partial, [70]), 90),
        ],
    ]
    texts, expected_removed = zip(*sum(cases, []))
    deduplicated = _deduplicate_passages(spark, texts)
    assert tuple(row.removed_words for row in deduplicated) == expected_removed
    assert [tuple(passage) for passage in deduplicated[3].passages] == [
        (0, 70, 2, 0, 70, 1)
    ]


def _pad_with_random_words(words, seed):
    return [*random_words(10_000 + seed, 30), *words, *random_words(20_000 + seed, 30)]


def test_recall_with_earlier_fragments_matches_brute_force_across_bundles(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 20_000)
    monkeypatch.setattr(bundles, "KEYS_PER_TASK", 25_000)
    rng, texts = random.Random(1), []
    for seed in range(200):
        passage = random_words(seed, rng.randint(50, 64) if seed else 56)
        near_duplicate = (
            _corrupt_words(passage, rng) if seed else _replace_words(passage, [3, 52])
        )
        variants = [passage[:35], passage[-34:], passage, near_duplicate]
        texts += [
            _pad_with_random_words(words, doc_id)
            for doc_id, words in enumerate(variants, len(texts))
        ]
    expected = [
        doc_id
        for doc_id in range(3, 800, 4)
        if _has_repeated_passage(texts[doc_id], texts[doc_id - 1])
    ]
    deduplicated = _deduplicate_passages(spark, texts)
    assert [row.doc_id for row in deduplicated if row.removed_words] == expected
    assert len(expected) > 170 and deduplicated[3].removed_words == 56


def test_finds_source_whose_kmers_all_occur_earlier(spark, monkeypatch):
    """Three earlier documents contain the passage at the same offset, each with too many synthetic edits to match."""
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 20_000)
    monkeypatch.setattr(leftovers, "BLOCK_BYTES", 30_000)
    rng, texts = random.Random(2), []
    for seed in range(40):
        passage = random_words(seed, rng.randint(56, 70))
        decoys = [
            [
                f"decoy{seed}.{decoy_index}.{i}" if i // 6 % 3 == decoy_index else word
                for i, word in enumerate(passage)
            ]
            for decoy_index in range(3)
        ]
        near_duplicate = (
            _corrupt_words(passage, rng)
            if seed % 2
            else _replace_words(passage, range(5, len(passage) - 1, 9))
        )
        texts += [
            _pad_with_random_words(words, doc_id)
            for doc_id, words in enumerate(
                [*decoys, passage, near_duplicate], len(texts)
            )
        ]
    expected = [
        n
        for n, query in enumerate(texts)
        if any(_has_repeated_passage(query, source) for source in texts[n - n % 5 : n])
    ]
    modified_rows = [
        row for row in _deduplicate_passages(spark, texts) if row.removed_words
    ]
    assert len(expected) > 35 and [row.doc_id for row in modified_rows] == expected
    for row in modified_rows:
        for start, end, source_id, source_start, source_end, edits in row.passages:
            distance = edit_distance(
                texts[row.doc_id][start:end], texts[source_id][source_start:source_end]
            )
            assert (
                source_id == row.doc_id - 1
                and distance <= edits
                and end - start >= max(50, 5 * edits)
            )


def test_alignment_count_scales_linearly_with_documents_sharing_a_footer(
    spark, monkeypatch
):
    """A few documents share a word next to the footer by chance, so brute force also finds a repeated passage."""
    chance_match_ids = [134, 203, 216, 233, 242, 246, 328, 348]
    counts, original_filter = [], passages._promising
    monkeypatch.setattr(
        passages,
        "_promising",
        lambda df, *args: counts.append(df.count()) or original_filter(df, *args),
    )
    for n_docs in (200, 400):
        texts = [
            _pad_with_random_words(
                [
                    *random_words(1, 45),
                    *random_words(100 + n, 18),
                    *random_words(2, 12),
                ],
                n,
            )
            for n in range(n_docs)
        ]
        modified_rows = [
            row for row in _deduplicate_passages(spark, texts) if row.removed_words
        ]
        assert [row.doc_id for row in modified_rows] == [
            doc_id for doc_id in chance_match_ids if doc_id < n_docs
        ]
        assert all(
            _has_repeated_passage(texts[row.doc_id], texts[passage.source_id])
            for row in modified_rows
            for passage in row.passages
        )
    assert 200 <= counts[0] < 600 and counts[1] < 2.1 * counts[0]


def _pack_texts(texts, first_id=0):
    """Pack lists of word codes into one row, usable as either a bundle or a leftover block."""
    rows = [
        {
            "bundle": 0,
            "id": doc_id,
            "text_hash": 0,
            "skipped": 0,
            "codes": np.array(codes, "<u4").tobytes(),
        }
        for doc_id, codes in enumerate(texts, first_id)
    ]
    (block,) = leftovers._blocks(1 << 30, [pa.RecordBatch.from_pylist(rows)])
    return block.to_pylist()[0]


def test_unique_prefix_before_removed_span_is_not_paired_with_corpus(
    spark, monkeypatch
):
    """Only the last document has a candidate before its removed span, as it concatenates two earlier fragments there."""
    footer = random_words(1, 120)
    fragments = [random_words(2, 40), random_words(3, 40)]
    blocks = []
    original_pairings = passages.leftover_pairings

    def spy_pairings(*args):
        pairings_df = original_pairings(*args)
        blocks.extend(row.block.asDict() for row in pairings_df.collect() if row.block)
        return pairings_df

    monkeypatch.setattr(passages, "leftover_pairings", spy_pairings)
    prefixes = [*(random_words(100 + n, 90) for n in range(30)), sum(fragments, [])]
    deduplicated = _deduplicate_passages(
        spark, [*fragments, footer, *(words + footer for words in prefixes)]
    )
    assert [row.removed_words for row in deduplicated] == [0] * 3 + [120] * 31
    assert {doc_id for block in blocks for doc_id in bundles.Bundle(block).ids} == {33}


@settings(deadline=None, database=None)
@given(
    strategies.integers(0, 10**6),
    strategies.sampled_from([PassageRules(), SMALL_RULES, PassageRules(20, 1.0)]),
)
def test_passage_ending_at_removed_span_remains_candidate_with_max_edits(seed, rules):
    rng, k = random.Random(seed), rules.exact_words
    size = rng.randint(rules.min_words, 2 * rules.min_words)
    n_edits = max(edits for edits in range(size) if rules.allows(size, edits))
    stops = np.full(size + 62, size + 60)
    for i in rng.sample(range(1, size - 1), n_edits):
        novel_starts = np.arange(max(i - k + 1, 0), i + 1)
        stops[novel_starts] = novel_starts + k - 1
    bundle = bundles.Bundle(_pack_texts([range(size + 60)]))
    assert list(
        leftovers._find_candidate_spans(bundle, stops, [(size, size + 60)], rules)
    ) == [(0, size)]


def test_task_receives_and_indexes_each_block_once(spark, monkeypatch):
    """Each block repeats every bundle's text and must be paired with bundles up to its own, regardless of input order."""
    texts = [range(100 * n, 100 * n + 60) for n in range(6)]
    indexed_bundles = []
    block_cls = leftovers._Block
    sources = [_pack_texts([texts[n]], n) | {"bundle": n} for n in (5, 0, 3, 1, 4, 2)]
    blocks = [
        _pack_texts(texts, 10 * (n + 1)) | {"bundle": last_bundle}
        for n, last_bundle in enumerate([2, 2, 5])
    ]
    input_dfs = (
        spark.createDataFrame(rows, leftovers._BLOCK_SCHEMA).coalesce(1)
        for rows in (blocks, sources)
    )
    pairings = leftovers._pair_blocks_with_bundles(*input_dfs).toArrow()
    monkeypatch.setattr(
        leftovers,
        "_Block",
        lambda row, rules: indexed_bundles.append(row["bundle"])
        or block_cls(row, rules),
    )
    actual = leftovers.leftover_passages(PassageRules(), pairings.to_batches(2))
    expected = [
        (first_id + n, n)
        for first_id, last_bundle in [(10, 2), (20, 2), (30, 5)]
        for n in range(last_bundle + 1)
    ]
    assert sorted((doc_id, passage[2]) for doc_id, _, (passage,) in actual) == expected
    assert len(pairings["block"].drop_null()) == 3 and indexed_bundles == [2, 2, 5]


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(0, 2**32 - 1), max_size=20),
    strategies.integers(1, 9),
)
def test_kmer_hashes_match_with_and_without_precomputed_powers(codes, k):
    codes = np.array(codes, np.uint32)
    assert list(chaining.hash_all_kmers(codes, k)) == list(
        chaining.make_kmer_hasher(codes)(np.arange(len(codes) - k + 1), k)
    )


@pytest.mark.parametrize(
    "shared", [list(range(30)), [7] * 45], ids=["one line", "one word"]
)
def test_insufficient_overlap_produces_no_matches(shared):
    texts = [
        [*range(100 * n, 100 * n + 30), *shared, *range(100 * n + 30, 100 * n + 60)]
        for n in range(1, 201)
    ]
    near_duplicate = [code if i % 10 != 5 else 99 for i, code in enumerate(texts[42])]
    block = leftovers._Block(
        _pack_texts([*texts[100:], near_duplicate], 100), PassageRules()
    )
    source = bundles.Bundle(_pack_texts(texts[:100]))
    matcher = leftovers._BlockMatcher(block, source, PassageRules())
    block_positions, source_positions, _ = np.hstack(list(matcher._matches()))
    assert set(
        zip(
            block.ids[block.owners[block_positions]],
            source.ids[source.owners[source_positions]],
        )
    ) == {(200, 42)}
    assert {(doc_id, passage[2]) for doc_id, _, (passage,) in matcher.passages()} == {
        (200, 42)
    }


def test_edit_tables_do_not_grow_with_repeated_word_run(monkeypatch):
    """A short run matches a long one at every offset, but can only extend at its ends. Here it does at the last offset."""
    rules = PassageRules()
    suffix = list(range(200, 210))
    original_words_at = leftovers._words_at
    table_sizes = []

    def spy_words_at(bundle, positions, offsets, fill_value):
        table_sizes[-1] += len(positions) if len(offsets) > 2 * rules.most_edits else 0
        return original_words_at(bundle, positions, offsets, fill_value)

    monkeypatch.setattr(leftovers, "_words_at", spy_words_at)
    block = leftovers._Block(
        _pack_texts([[*range(100, 130), *[7] * 45, 99, *suffix]], 1), rules
    )
    for run_length in (200, 2_000):
        table_sizes.append(0)
        source = bundles.Bundle(
            _pack_texts([[*range(300, 330), *[7] * run_length, 98, *suffix]])
        )
        actual = [
            passage
            for *_, (passage,) in leftovers._BlockMatcher(
                block, source, rules
            ).passages()
        ]
        assert [passage[:3] for passage in actual] == [(30, 86, 0)]
    assert 0 < table_sizes[0] == table_sizes[1] < 200


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.tuples(POSITION_STRATEGY, POSITION_STRATEGY)),
    strategies.sampled_from([-20, 2**60]),
    POSITION_STRATEGY,
)
def test_split_on_gaps_matches_reference_sort_for_extreme_positions(
    hits, shift, max_gap
):
    groups, values = np.array(hits, np.int64).reshape(-1, 2).T
    order, breaks = leads._split_on_gaps(groups, values + shift, max_gap)
    assert [hits[i] for i in order] == sorted(hits)
    assert list(breaks) == [
        a[0] != b[0] or b[1] - a[1] > max_gap for a, b in pairwise(sorted(hits))
    ]


@settings(deadline=None, database=None)
@given(
    strategies.integers(0, 10**6),
    strategies.sampled_from([PassageRules(), SMALL_RULES, PassageRules(20, 1.0)]),
)
def test_edit_bounds_do_not_prune_passages_with_max_edits(seed, rules):
    rng = random.Random(seed)
    size = rng.randint(rules.min_words, 2 * rules.min_words)
    n_codes = rng.choice([3, 30, 10**6])
    passage = rng.choices(range(n_codes), k=size)
    source_codes = list(passage)
    n_edits = max(edits for edits in range(size) if rules.allows(size, edits))
    for i in sorted(rng.sample(range(1, size - 1), n_edits), reverse=True):
        source_codes[i : i + 1] = rng.choice(
            [[], [10**7 + i], [source_codes[i], 10**7 + i]]
        )
    filler = list(range(10**8, 10**8 + rng.choice([0, 1, 60])))
    query_spans = edit_bounds.QuerySpans(
        bundles.Bundle(_pack_texts([[10**9] * 60, filler + passage + filler], 2))
    )
    source = bundles.Bundle(_pack_texts([[10**9 + 1] * 60, source_codes]))
    windows = edit_bounds.SourceWindows(
        source, np.array([0, 60 + rng.randrange(len(source_codes) - 3)]), rules
    )
    assert list(edit_bounds.may_match_source(query_spans, source, rules)) == [
        False,
        True,
    ]
    assert list(
        windows.may_be_repeated(query_spans, np.array([0, 1, 1]), np.array([1, 0, 1]))
    ) == [False, False, True]


@settings(deadline=None, database=None)
@given(*[strategies.lists(strategies.integers(0, 2**64 - 1), max_size=60)] * 2)
def test_find_first_positions_matches_linear_search(values, candidates):
    actual = bundles.find_first_positions(
        np.array(values + candidates, np.uint64), np.array(candidates, np.uint64)
    )
    assert list(actual) == [
        candidates.index(value) if value in candidates else -1
        for value in values + candidates
    ]


def test_long_near_duplicates_align_end_to_end(spark):
    long_text = random_words(5, 120_000)
    periodic_text = random_words(6, 7) * 3_000
    texts = [
        long_text,
        _replace_words(long_text, set(range(100, 120_000, 150))),
        periodic_text,
        _replace_words(periodic_text, {9, 40, 5_000, 5_020}),
    ]
    deduplicated = _deduplicate_passages(spark, texts)
    assert [row.removed_words for row in deduplicated] == [0, 120_000, 0, 21_000]
    assert list(map(tuple, deduplicated[1].passages)) == [
        (0, 120_000, 0, 0, 120_000, 800)
    ]


def test_chains_correct_positions_when_source_contains_every_seed_twice():
    passage = list(range(60))
    fragments = [
        code
        for start in range(55, -1, -5)
        for code in (*passage[start : start + 5], *range(900, 930))
    ]
    query = np.array([code if code % 5 else 500 for code in passage], np.uint32)
    (alignment,) = SourceSpan(
        np.array(fragments + passage, np.uint32), PassageRules()
    ).passages_in(query)
    assert alignment == (1, 60, len(fragments) + 1, len(fragments) + 60, 11)


def test_empty_input_returns_no_rows(spark):
    assert _deduplicate_passages(spark, []) == []


def test_heavily_duplicated_rows_and_ids_do_not_fan_out(spark):
    passage = " ".join(random_words(1, 60))
    rows = [(1, passage)] * 5_000 + [(2, passage)] * 5_000
    rows += [
        (doc_id, " ".join(random_words(seed, 55)))
        for seed in range(10, 2_010)
        for doc_id in (3, 4)
    ]
    for seed in range(3_000, 3_030):
        fragmented = random_words(seed, 50)
        rows += [
            (5, " ".join(words))
            for words in (fragmented[:35], fragmented[15:], fragmented)
        ] + [(6, " ".join(fragmented))]
    rows += [(7, " ".join([*random_words(2, 70), suffix])) for suffix in ("one", "two")]
    deduplicated_df = remove_repeated_passages(make_df(spark, rows))
    expected = [
        (1, 0, 5_000),
        (2, 60, 5_000),
        (3, 0, 2_000),
        (4, 55, 2_000),
        (5, 0, 90),
        (6, 50, 30),
        (7, 0, 2),
    ]
    assert (
        rows_of(deduplicated_df.groupBy("doc_id", "removed_words").count()) == expected
    )


def _find_shared_runs(texts):
    docs_by_kmer = defaultdict(set)
    for doc_index, text in enumerate(texts):
        words = text.encode().lower().split()
        for kmer in zip(*(words[offset:] for offset in range(50))):
            docs_by_kmer[hash(kmer)].add(doc_index)
    return [
        doc_indices for doc_indices in docs_by_kmer.values() if len(doc_indices) > 1
    ]


def test_no_fifty_word_run_is_shared_after_deduplication(spark, corpus, documents):
    result = to_sorted_pandas(queries.passage_dedup(spark, corpus), "doc_id")
    docs_with_repeats = {
        i
        for doc_indices in _find_shared_runs(documents.text)
        for i in doc_indices - {min(doc_indices)}
    }
    modified_docs = set(result.index[result.removed_words > 0])
    assert docs_with_repeats <= modified_docs and len(modified_docs) < 1.2 * len(
        docs_with_repeats
    )
    assert _find_shared_runs(result.text) == []
    assert list(result.text != documents.text) == list(result.removed_words > 0)
