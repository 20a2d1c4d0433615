"""Feature tables for the text model: term counts, vocabulary and TF-IDF weights."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from banktremor.operators.terms import (
    fit_vocabulary,
    collect_stop_words,
    count_terms,
    with_terms,
    tfidf,
    usable_sentences,
)
from banktremor.plans.news.headlines import regulatory_headlines
from banktremor.sources.tables import has_table, read_table
from banktremor.workspace import repartition_small_scan


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the ``stop_words`` table, falling back to Spark's English stop words if it does not exist."""
    if has_table(spark, data_dir, "stop_words"):
        return collect_stop_words(read_table(spark, data_dir, "stop_words"))
    return StopWordsRemover.loadDefaultStopWords("english")


def _load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    stop_words = read_stop_words(spark, data_dir)
    sentences = usable_sentences(
        repartition_small_scan(read_table(spark, data_dir, "labeled_sentences"))
    )
    return with_terms(sentences, "text", stop_words), stop_words


def sentence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each labeled sentence."""
    sentences, _ = _load_corpus(spark, data_dir)
    return count_terms(sentences, ["sentence_id"])


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text model's vocabulary and inverse document frequencies."""
    sentences, _ = _load_corpus(spark, data_dir)
    return fit_vocabulary(sentences)


def sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the sparse TF-IDF matrix used to train the classifier."""
    sentences, stop_words = _load_corpus(spark, data_dir)
    weights = tfidf(
        sentences.drop("terms"),
        "sentence_id",
        "text",
        stop_words,
        fit_vocabulary(sentences),
    )
    return weights.drop("term_index")


def headline_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize each regulatory headline using the vocabulary and IDF weights fitted on the labeled sentences."""
    sentences, stop_words = _load_corpus(spark, data_dir)
    titles = (
        regulatory_headlines(spark, data_dir).select("headline_id", "title").distinct()
    )
    return tfidf(titles, "headline_id", "title", stop_words, fit_vocabulary(sentences))
