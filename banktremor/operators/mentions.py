"""Detect area mentions in articles by joining their n-grams to the alias table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.strings import clean_name, words
from banktremor.operators.bloom import apply_bloom_filter
from banktremor.operators.joins import lookup

OPENING_BUCKETS = 1 << 20


def area_phrases(aliases: DataFrame) -> DataFrame:
    """Normalize and deduplicate aliases, joining the words of ``phrase`` with single spaces and trimming ``stname``."""
    phrases = aliases.select(
        F.concat_ws(" ", words("phrase")).alias("phrase"),
        clean_name("stname").alias("stname"),
    )
    return phrases.filter((F.col("phrase") != "") & F.isnotnull("stname")).distinct()


def _bucket(word: Column | str) -> Column:
    return F.pmod(F.hash(word), F.lit(OPENING_BUCKETS))


def candidate_phrases(
    articles: DataFrame, phrases: DataFrame, n_phrases: int, keep: Sequence[str]
) -> DataFrame:
    """Extract n-grams that may match one of at most ``n_phrases`` phrases, without shuffling article bodies.

    A broadcast table maps each first-word hash bucket to its phrase lengths, so its size is bounded by the bucket
    count. With millions of aliases nearly every word starts some phrase, so the n-grams then pass through a Bloom
    filter of the full phrases, sized for ``n_phrases``. Neither step produces false negatives.
    """
    tokens = F.split("phrase", " ")
    lengths_by_bucket = phrases.groupBy(_bucket(tokens[0]).alias("_bucket")).agg(
        F.collect_set(F.size(tokens)).alias("_lengths")
    )
    word_no = F.col("_position") + 1
    candidates = (
        articles.select(*keep, words("body").alias("_words"))
        .select("*", F.posexplode_outer("_words").alias("_position", "_word"))
        .filter(F.isnotnull("_word"))
        .join(F.broadcast(lengths_by_bucket), _bucket("_word") == F.col("_bucket"))
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_position") + F.col("_length") <= F.size("_words"))
        .select(
            *keep,
            word_no.alias("word_no"),
            F.concat_ws(" ", F.slice("_words", word_no, F.col("_length"))).alias(
                "phrase"
            ),
        )
    )
    return apply_bloom_filter(candidates, phrases, "phrase", n_phrases)


def find_area_mentions(
    articles: DataFrame, phrases: DataFrame, n_phrases: int, keep: Sequence[str]
) -> DataFrame:
    """Return one row per phrase match in an article body, with the ``keep`` columns, ``stname`` and ``word_no``."""
    candidates = candidate_phrases(articles, phrases, n_phrases, keep)
    return lookup(candidates, phrases, ["phrase"], "inner").select(
        *keep, "stname", "word_no"
    )


def tag_entities(
    articles: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article and mentioned area, with the position of the first match as ``first_word``.

    The same aggregation also deduplicates articles, so bodies are never shuffled.
    """
    id_cols = ["article_id", *keep]
    mentions = find_area_mentions(
        articles, area_phrases(aliases), aliases.count(), id_cols
    )
    return mentions.groupBy(*id_cols, "stname").agg(
        F.min("word_no").alias("first_word")
    )
