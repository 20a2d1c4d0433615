"""Ready-to-run jobs built on the operators. Each takes a SparkSession and a directory of input tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``. Jobs that train a model exclude one fold of the
documents from training and flag it as ``held_out``, so that the model can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.llm import bpe
from banktremor.llm.frames import settle, expand_struct
from banktremor.llm.language import fit_language_profiles, identify_language
from banktremor.llm.licenses import fit_license_classifier, scan_licenses
from banktremor.llm.lines import apply_quality_rules, fit_line_labeller
from banktremor.llm.packing import build_chunk_metadata, pack_chunks
from banktremor.llm.passages import remove_repeated_passages
from banktremor.llm.ppm import score_with_ppm
from banktremor.llm.quality import fit_compression_classifier, score_quality
from banktremor.llm.search import build_impact_index, quantize, search_top_k
from banktremor.llm.simhash import find_near_duplicate_groups
from banktremor.llm.token_alignment import METRIC_COLUMNS, align_tokenizers
from banktremor.llm.tokenizer_files import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    load_tokenizer,
)
from banktremor.llm.vector_codes import (
    encode_vectors,
    fit_product_quantizer,
    with_group_error,
)
from banktremor.llm.vocabulary import load_vocabulary
from banktremor.sources.tables import read_table
from banktremor.workspace import repartition_small_scan

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def compression_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label at a threshold of 0.3."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(5, 0)
    model = fit_compression_classifier(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = score_quality(repartition_small_scan(docs), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "size_difference"
    )


def ppm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a word unigram baseline."""
    scored = score_with_ppm(read_table(spark, tables, "documents"), ~in_fold(7, 2))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def rank_order_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using profiles trained on the language labels of two thirds of the corpus."""
    docs = repartition_small_scan(read_table(spark, tables, "documents"))
    held_out = in_fold(3, 1)
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def pattern_packing(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Build the ``packing_manifest`` for all documents."""
    return packing_manifest(read_table(spark, tables, "documents"), tokenizer)


def packing_manifest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids.

    A null or empty text produces one chunk containing only the end-of-document token. Duplicate rows are packed
    separately, and an empty input gives an empty result.
    """
    chunk_metadata = build_chunk_metadata(
        bpe.encode("text", load_vocabulary(tokenizer)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_chunks(
        repartition_small_scan(docs).select("doc_id", F.inline_outer(chunk_metadata)),
        SEQUENCE_TOKENS,
    )


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's licence families and the paragraphs in which they were detected."""
    docs = read_table(spark, tables, "documents")
    scanned = scan_licenses(docs, fit_license_classifier(docs))
    return scanned.select("doc_id", "license", "licenses", "findings")


def impact_ordered_search(spark: SparkSession, tables: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by inner product, quantized to steps of 1/64."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return search_top_k(
        build_impact_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_small_scan(read_table(spark, tables, "documents"))
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 or more words duplicated from an earlier document, and report the removed spans."""
    cleaned = remove_repeated_passages(
        repartition_small_scan(
            read_table(spark, tables, "documents").select("doc_id", "text")
        )
    )
    return cleaned.select(
        "doc_id",
        "removed_words",
        F.size("passages").alias("n_passages"),
        "passages",
        "text",
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's base metrics, its fraction of content lines, and whether it passes the quality filter."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(5, 0)
    model = fit_line_labeller(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "content_share", "boilerplate_lines"
    return apply_quality_rules(repartition_small_scan(docs), model).select(
        "doc_id", *metric_cols, *result_cols, held_out.alias("held_out")
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    docs = repartition_small_scan(read_table(spark, tables, "documents"))
    return expand_struct(
        docs, bpe.with_decoded_text(bpe.encode("text", vocabulary), vocabulary)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Product-quantize each embedding and report the reconstruction error per vector and per label.

    Uses 8 codebooks of 16 entries each, at a resolution of 1/4096.
    """
    embeddings = repartition_small_scan(read_table(spark, tables, "embeddings"))
    vectors = embeddings.select(
        "vec_id", "label", quantize(F.col("embedding"), 4096).alias("vector")
    )
    vectors = settle(vectors).dropna(subset="vector")
    quantizer = fit_product_quantizer(vectors, parts=8, entries=16, passes=6)
    encoded = with_group_error(
        settle(encode_vectors(vectors, quantizer).drop("vector")),
        "label",
        "label_error",
    )
    hex_code = F.array_join(
        F.transform("codes", lambda entry: F.format_string("%02x", entry)), ""
    )
    digest = F.sha2(F.lit(",".join(map(str, quantizer.codebooks.flat))), 256)
    return encoded.select(
        "vec_id",
        hex_code.alias("code"),
        "error",
        "label_error",
        digest.alias("codebooks_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession,
    tables: str,
    a: str = BYTE_LEVEL_FILE,
    b: str = SENTENCEPIECE_FILE,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are in the corpus."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    docs = read_table(spark, tables, "documents")
    aligned = align_tokenizers(
        docs, load_tokenizer(a), load_tokenizer(b), keep=hash_groups
    )
    return aligned.rows.select(
        "doc_id", *METRIC_COLUMNS, F.col("groups").alias("groups_sha256")
    )


JOBS = (
    compression_quality,
    ppm_scores,
    rank_order_languages,
    pattern_packing,
    license_scan,
    impact_ordered_search,
    simhash_groups,
    passage_dedup,
    line_quality,
    bpe_round_trip,
    vector_codes,
    tokenizer_alignment,
)
