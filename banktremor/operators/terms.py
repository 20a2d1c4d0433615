"""Term extraction, vocabulary fitting and TF-IDF weighting.

Arrays use the outer explode variants because, for a plain explode, Spark infers a filter that re-tokenizes the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.functions.strings import has_text, tokens
from banktremor.limits import collect_with_size_check
from banktremor.operators.cleaning import normalize_strings
from banktremor.operators.ranking import with_rank
from banktremor.workspace import materialize

# The vocabulary keeps the most frequent terms that meet the minimum document frequency.
MIN_DOC_FREQ = 2
MAX_TERMS = 50_000


def collect_stop_words(stop_words_df: DataFrame) -> list[str]:
    """Collect the stop words into a sorted list. Like the vocabulary, they become part of the model."""
    return sorted(
        collect_with_size_check(
            stop_words_df.select("word").dropna(), "the stop words"
        )["word"].to_pylist()
    )


def usable_sentences(labeled_df: DataFrame) -> DataFrame:
    """Trim and lowercase the labels, and drop rows with a missing label or text."""
    return normalize_strings(labeled_df, ["label"], lower=True).filter(
        F.isnotnull("label") & has_text("text")
    )


def with_terms(df: DataFrame, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    """Add a ``terms`` array of unigrams followed by bigrams, both built after stop word removal."""
    unigrams = F.col("_tokens")
    next_tokens = F.slice(unigrams, 2, F.size(unigrams))
    bigrams = F.transform(
        next_tokens, lambda token, i: F.concat(F.get(unigrams, i), F.lit(" "), token)
    )
    return (
        df.withColumn(
            "_tokens",
            F.filter(tokens(text_col), lambda token: ~token.isin(list(stop_words))),
        )
        .withColumn("terms", F.concat(unigrams, bigrams))
        .drop("_tokens")
    )


def _is_run_start(term: Column, position: Column) -> Column:
    """Flag the first occurrence of a term in the sorted ``terms`` array, so terms can be counted without a shuffle."""
    return ~term.eqNullSafe(F.get("terms", position - 1))


def count_terms(documents_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``terms`` into one row per document and distinct ``term``, with its ``term_count``."""
    run_starts = F.transform(
        "terms", lambda term, position: F.when(_is_run_start(term, position), position)
    )
    runs_df = (
        documents_df.select(*keep_cols, F.sort_array("terms").alias("terms"))
        .withColumn("_starts", F.array_compact(run_starts))
        .select("*", F.posexplode_outer("_starts").alias("_run", "_start"))
        .filter(F.isnotnull("_run"))
    )
    length = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("terms")) - F.col(
        "_start"
    )
    return runs_df.select(
        *keep_cols,
        F.get("terms", "_start").alias("term"),
        length.cast("bigint").alias("term_count"),
    )


def fit_vocabulary(
    documents_df: DataFrame,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Build a vocabulary of the most frequent terms, indexed in code point order, with smoothed IDF weights.

    A histogram of term counts determines the frequency cutoff. Only terms tied at the cutoff are ranked, using range
    partitioning if there are many, so no merge handles more than ``max_terms`` rows. The document count is computed
    in the same pass.
    """
    is_first = _is_run_start(F.col("term"), F.col("position"))
    total_count = F.col("total_count")
    doc_start_count = F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("opened")
    is_eligible = F.isnotnull("term") & (F.col("doc_freq") >= min_doc_freq)
    counts_df = materialize(
        documents_df.select(F.sort_array("terms").alias("terms"))
        .select("terms", F.posexplode_outer("terms").alias("position", "term"))
        .groupBy("term")
        .agg(
            F.count_if(is_first).alias("doc_freq"),
            F.count("*").alias("total_count"),
            doc_start_count,
        )
        .filter(is_eligible | (F.col("opened") > 0))
    )
    histogram = (
        counts_df.groupBy("total_count")
        .agg(F.count_if(is_eligible), F.sum("opened"))
        .collect()
    )
    n_documents = sum(n_doc_starts for _, _, n_doc_starts in histogram)

    selected_df = counts_df.filter(is_eligible)
    remaining_slots = max_terms
    for count, n_terms, _ in sorted(histogram, reverse=True):
        if n_terms > remaining_slots:
            tied_df = selected_df.filter(total_count == count)
            if n_terms > max_terms:
                tied_df = (
                    with_rank(tied_df, ["term"])
                    .filter(F.col("rank_no") <= remaining_slots)
                    .drop("rank_no")
                )
            else:
                tied_df = tied_df.orderBy("term").limit(remaining_slots)
            selected_df = selected_df.filter(total_count > count).unionByName(tied_df)
            break
        remaining_slots -= n_terms
    return selected_df.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "doc_freq",
        "total_count",
        (F.ln((1 + n_documents) / (1 + F.col("doc_freq"))) + 1).alias("idf"),
    )


def tfidf(
    df: DataFrame,
    key_col: str,
    text_col: str,
    stop_words: Sequence[str],
    vocabulary_df: DataFrame,
) -> DataFrame:
    """Return the L2-normalized TF-IDF ``weight`` of each vocabulary term in each document.

    Documents are repartitioned by their unique key before tokenization, while the data is several times smaller.
    The vocabulary size limit bounds both the broadcast and the number of rows per document.
    """
    keep_cols = [name for name in df.columns if name not in (key_col, text_col)]
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents_df = with_terms(
        df.repartition(n_partitions, key_col), text_col, stop_words
    )
    idf_df = F.broadcast(vocabulary_df.select("term", "term_index", "idf"))
    raw_weight = F.col("term_count") * F.col("idf")
    l2_norm = F.sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(key_col)))
    counts_df = count_terms(documents_df, [key_col, *keep_cols]).join(idf_df, "term")
    return counts_df.select(
        key_col,
        "term",
        "term_index",
        *keep_cols,
        (raw_weight / l2_norm).alias("weight"),
    )
