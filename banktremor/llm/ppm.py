"""Language-model scoring with prediction by partial matching (Cleary and Witten 1984; Moffat's escape method C).

The model is a trie of byte contexts with the counts of the bytes that follow each. A byte is encoded in the
longest context in which it was observed. Every longer context costs an escape and excludes its own bytes from the
shorter ones. A document's score is its total code length under the model pretrained on the training documents.

The trie and the word counts grow with the corpus, so they remain DataFrames and are never broadcast or collected.
Documents are hash-partitioned into blocks. Each block emits its distinct n-grams and words with their training counts;
joins attach log probabilities and word totals; and each block then scores its documents from its own lookup table.
Duplicate rows are collapsed into one row weighted by its count, so that no block becomes too large for a task.

A ``gram`` is a byte n-gram (a byte with its context) encoded as a big-endian integer. The byte 0xFF, which never
occurs in UTF-8, pads the context before a text and is encoded once as its end marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.llm.frames import (
    deduplicate_with_counts,
    cast_id_to_long,
    settle,
    restore_duplicates,
)
from banktremor.llm.texts import byte_ngrams, iter_text_slices, utf8_bytes
from banktremor.operators.joins import lookup

ALPHABET_SIZE = 256
BOUNDARY = b"\xff"
MAX_ORDER = 6

_SLICE_BYTES = 3 << 20
_COUNTS_SCHEMA = "block long, gram long, word string, n long"
_PASSTHROUGH_COLUMNS = ["id", "variant", "copies", "training"]
_SCORES_SCHEMA = """id long, variant long, copies long, training boolean,
    n_bytes long, score double, n_words long, n_known long, word_logs double"""


def score_with_ppm(
    docs: DataFrame,
    training: Column,
    *,
    order: int = 4,
    block_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on all rows where ``training`` is true and score every full text, with ASCII letters lowercased.

    For each input row, returns its id, ``training``, ``n_bytes``, ``score`` (the log10 probability of the bytes and
    end marker) and ``bits_per_byte``. A word unigram baseline with add-one smoothing, whose tokens are the words
    plus one end marker, adds ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A null text is treated as empty and a null ``training`` as false. Rows with a null or duplicate id are trained on
    and scored like any other. Without training rows, every byte has probability 1/256. ``block_bytes`` controls
    memory per task and does not affect the result. Other input columns are dropped.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    is_training = F.coalesce(training, F.lit(False))
    rows = docs.select(
        cast_id_to_long(id_col).alias("id"),
        is_training.alias("training"),
        utf8_bytes(text).alias("text"),
    )
    rows = deduplicate_with_counts(rows).withColumn(
        "weight", F.when(F.col("training"), F.col("copies")).otherwise(0)
    )
    n_bytes, n_train_docs = (
        rows.agg(F.sum(F.length("text") + 64), F.sum("weight"))
        .toDF("bytes", "ends")
        .fillna(0)
        .first()
    )
    blocks = _deal(rows, -(-n_bytes // block_bytes)).groupBy("block")

    def count_block(key: tuple, block: pa.Table) -> pa.Table:
        return _count_block(key[0], block, order)

    def score_block(block: pa.Table, lookup_table: pa.Table) -> pa.Table:
        return _score_block(block, lookup_table, order)

    block_counts = settle(blocks.applyInArrow(count_block, _COUNTS_SCHEMA))
    grams, words = (
        block_counts.select("block", key, "n").dropna(subset=key)
        for key in ("gram", "word")
    )
    gram_log_probs = compute_code_lengths(
        settle(grams.groupBy("gram").agg(F.sum("n").alias("n"))), order
    )
    vocabulary = settle(
        words.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    # Keys are unique within a block, so there is no skew, and plain join keys sort much faster than ``lookup``'s.
    lookup_df = grams.drop("n").join(settle(gram_log_probs), "gram")
    lookup_df = lookup_df.unionByName(
        words.drop("n").join(vocabulary, "word"), allowMissingColumns=True
    )
    scores = blocks.cogroup(lookup_df.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )

    vocab_size, n_words = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    n_tokens = F.col("n_words") + 1
    denominator = n_words + n_train_docs + vocab_size + (n_train_docs > 0) + 1
    return restore_duplicates(scores).select(
        F.col("id").alias(id_col),
        "training",
        "n_bytes",
        "score",
        (-F.col("score") / np.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            F.col("word_logs")
            + np.log10(n_train_docs + 1)
            - n_tokens * np.log10(denominator)
        ).alias("base_score"),
    )


def build_context_trie(grams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Build the trie's edge and node DataFrames from the training count ``n`` of each highest-order ``gram``.

    Edges ``(depth, gram, n)`` count a byte after a context of ``depth`` bytes. Nodes ``(depth, context)`` hold
    the ``total`` count, the ``escapes`` (one per distinct byte), and the count of their bytes in the
    next shorter context, which is ``excluded`` there after an escape.
    """
    exploded = grams.filter("n > 0").withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    edges = settle(
        exploded.groupBy("depth", _suffix(F.col("depth")).alias("gram")).agg(
            F.sum("n").alias("n")
        )
    )
    backoff_edges = edges.select(
        F.col("depth").alias("own_depth"),
        F.shiftright("gram", 8).alias("context"),
        F.col("n").alias("own_n"),
        (F.col("depth") - 1).alias("depth"),
        _suffix(F.col("depth") - 1).alias("gram"),
    )
    nodes = lookup(backoff_edges, edges, ["depth", "gram"]).groupBy(
        F.col("own_depth").alias("depth"), "context"
    )
    return edges, nodes.agg(
        F.sum("own_n").alias("total"),
        F.count("*").alias("escapes"),
        F.sum("n").alias("excluded"),
    )


def compute_code_lengths(grams: DataFrame, order: int) -> DataFrame:
    """Compute ``log10_p`` for each distinct ``gram`` from its training count ``n``, which may be 0.

    Each n-gram backs off from its longest context towards the root. N-grams seen in training stop at the first step.
    """
    edges, nodes = build_context_trie(grams, order)
    depths = F.sequence(F.when(F.col("n") > 0, order).otherwise(0), F.lit(order))
    steps = grams.select(
        "gram", F.col("gram").alias("walk"), F.explode(depths).alias("depth")
    )
    steps = steps.withColumn("gram", _suffix(F.col("depth"))).withColumn(
        "context", F.shiftright("gram", 8)
    )
    steps = lookup(lookup(steps, edges, ["depth", "gram"]), nodes, ["depth", "context"])

    backoff_window = Window.partitionBy("walk").orderBy(F.desc("depth"))
    denominator = (
        F.col("total")
        + F.col("escapes")
        - F.coalesce(F.lag("excluded").over(backoff_window), F.lit(0))
    )
    prob = F.coalesce(F.coalesce("n", "escapes") / denominator, F.lit(1.0))
    is_unseen_byte = (F.col("depth") == 0) & F.col("n").isNull()
    prob = prob / F.when(
        is_unseen_byte, ALPHABET_SIZE - F.coalesce("escapes", F.lit(0))
    ).otherwise(1)
    log_prob = F.when(F.lag("n").over(backoff_window).isNull(), F.log10(prob))
    return (
        steps.select("walk", log_prob.alias("cost"))
        .groupBy("walk")
        .agg(F.sum("cost"))
        .toDF("gram", "log10_p")
    )


def _suffix(depth: Column) -> Column:
    """Truncate ``gram`` to its last byte plus ``depth`` bytes of context."""
    return F.col("gram") % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * (depth + 1)
    )


def _deal(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Assign rows to blocks by content hash, so the assignment is deterministic across both passes and task retries."""
    n_blocks = max(n_blocks, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end marker, and the start offset of each text's n-grams."""
    padded = (BOUNDARY * order + body.lower() + BOUNDARY for body in texts.to_pylist())
    grams_by_text = [
        byte_ngrams(body, "u8")[: len(body) - order] >> 8 * (7 - order)
        for body in padded
    ]
    lengths = np.array(list(map(len, grams_by_text)))
    return np.concatenate(grams_by_text).view(np.int64), np.cumsum(lengths) - lengths


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts and the index of the text each belongs to."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.view(pa.large_string()))
    )
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def _iter_text_slices(block: pa.Table) -> Iterator[pa.Array]:
    for texts in block["text"].cast(pa.large_binary()).chunks:
        yield from iter_text_slices(texts, _SLICE_BYTES)


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_extract_ngrams(texts, order)[0], return_counts=True)


def _count_words(texts: pa.Array) -> list[pa.Array]:
    return pc.value_counts(_words(texts)[0]).flatten()


def _count_block(key: pa.Scalar, block: pa.Table, order: int) -> pa.Table:
    """Return each distinct n-gram and word in the block with its count in the block's training rows."""
    totals = []
    for name, count_fn in (
        ("gram", partial(_count_ngrams, order=order)),
        ("word", _count_words),
    ):
        partial_counts = []
        for weight in block["weight"].unique():
            for texts in _iter_text_slices(block.filter(pc.field("weight") == weight)):
                values, counts = count_fn(texts)
                partial_counts.append(
                    pa.table({name: values, "n": pc.multiply(counts, weight)})
                )
        totals.append(
            pa.concat_tables(partial_counts)
            .group_by(name, use_threads=False)
            .aggregate([("n", "sum")])
        )
    combined = pa.concat_tables(totals, promote_options="default")
    words = combined["word"].cast(pa.string())
    return pa.table(
        {
            "block": pa.repeat(key, len(combined)),
            "gram": combined["gram"],
            "word": words,
            "n": combined["n_sum"],
        }
    )


def _score_block(block: pa.Table, lookup_table: pa.Table, order: int) -> pa.Table:
    """Sum the n-gram log probabilities and the smoothed word log counts for each document."""
    gram_log_probs = lookup_table.select(["gram", "log10_p"]).drop_null()
    gram_keys = gram_log_probs["gram"]
    log10_p = gram_log_probs["log10_p"].combine_chunks()
    vocabulary = lookup_table.select(["word", "n"]).drop_null()
    known_words = vocabulary["word"].cast(pa.large_string())
    counts = np.append(vocabulary["n"].to_numpy(), 0)

    slice_scores = []
    for texts in _iter_text_slices(block):
        grams, offsets = _extract_ngrams(texts, order)
        score = np.add.reduceat(
            log10_p.take(pc.index_in(grams, gram_keys)).to_numpy(), offsets
        )
        words, text_indices = _words(texts)
        train_counts = counts[pc.index_in(words, known_words).fill_null(-1).to_numpy()]
        columns = {
            "n_bytes": pc.binary_length(texts),
            "score": score,
            "n_words": np.bincount(text_indices, minlength=len(texts)),
            "n_known": np.bincount(
                text_indices[train_counts > 0], minlength=len(texts)
            ),
            "word_logs": np.bincount(
                text_indices, np.log10(train_counts + 1), len(texts)
            ).astype(float),
        }
        slice_scores.append(pa.table(columns))
    scores = pa.concat_tables(slice_scores)
    return pa.table(
        [*block.select(_PASSTHROUGH_COLUMNS).columns, *scores.columns],
        [*_PASSTHROUGH_COLUMNS, *scores.column_names],
    )
