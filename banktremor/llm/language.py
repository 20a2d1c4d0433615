"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent n-grams of a text or language. Each text is assigned the language whose profile has
the smallest out-of-place distance from its own. N-grams are sequences of one to four bytes of the lower-cased
UTF-8 text, with each run of non-letters collapsed to a single space.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.limits import collect_with_size_check
from banktremor.llm.frames import column, expand_struct
from banktremor.llm.texts import (
    byte_ngrams,
    apply_text_udf,
    iter_text_slices,
    utf8_bytes,
)
from banktremor.operators.ranking import with_rank
from banktremor.workspace import materialize

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_NON_ASCII_NON_LETTER = regex.compile(r"[^\x00-\x7f\p{L}\p{M}]")
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the zero-based rank of the sorted ``ngrams[i]`` in ``languages[j]``, or -1 if absent."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_language_profiles(
    docs_df: DataFrame, language: str = "lang", *, size: int = 1_000, text: str = "text"
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per language, counted over the full text of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted. Ties are broken by
    shortest n-gram, then by byte order. Counts are pre-aggregated within each task and ranked in balanced range
    partitions, so no language is bottlenecked on a single task.
    """
    texts_df = docs_df.select(
        column(language).cast("string").alias("language"),
        utf8_bytes(text).alias("text"),
    )
    partial_counts_df = texts_df.dropna(subset="language").mapInArrow(
        _count_ngrams, "language string, ngram long, n long"
    )
    counts_df = partial_counts_df.groupBy("language", "ngram").agg(
        F.sum("n").alias("n")
    )
    top_ngrams_df = (
        with_rank(counts_df, [F.desc("n"), "ngram"], ["language"])
        .filter(F.col("rank_no") <= size)
        .drop("n")
    )
    table = collect_with_size_check(materialize(top_ngrams_df), "the language profiles")

    languages, language_indices = np.unique(
        table["language"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(table["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = table["rank_no"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams.astype(np.uint32), ranks, size)


def identify_language(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    *,
    size: int = 400,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin`` based on the ``size`` most frequent n-grams of each full text.

    The score is one minus the normalised out-of-place distance, so 0 means no n-grams match. The margin is the
    difference between the top two scores. Ties are broken by language name. Null texts, texts without letters, and
    all texts when the profiles are empty get ``und`` with zero score and margin. All rows are preserved, and input
    columns with any of the three output names are replaced.
    """
    return_type = "struct<lang_pred: string, score: double, margin: double>"
    return expand_struct(
        docs_df,
        apply_text_udf(
            text, lambda: _make_language_identifier(profiles, size), return_type
        ),
    )


def _normalise_letters(text_bytes: bytes) -> bytes:
    """Return the lower-cased letter runs separated and padded by single spaces, or empty bytes if there are none."""
    lowered = text_bytes.decode(errors="replace").lower()
    if not _LETTER.search(lowered):
        return b""
    cleaned = lowered if lowered.isascii() else _NON_ASCII_NON_LETTER.sub(" ", lowered)
    return b" %b " % b" ".join(
        cleaned.encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
    )


def _extract_ngrams(normalised: bytes) -> np.ndarray:
    """Return all n-grams encoded as integers. No byte is zero, so n-grams of different lengths never collide."""
    windows = byte_ngrams(normalised, "u4")
    return np.concatenate(
        [windows >> 24, windows[:-1] >> 16, windows[:-2] >> 8, windows[:-3]]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            partial_counts = []
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                ngrams = np.concatenate(
                    [
                        _extract_ngrams(_normalise_letters(text_bytes))
                        for text_bytes in texts.to_pylist()
                    ]
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                partial_counts.append(
                    pa.table({"ngram": ngrams.astype(np.int64), "n": counts})
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("ngram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = {
                "language": pa.repeat(language, len(totals)),
                "ngram": totals["ngram"],
                "n": totals["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def _top_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Return the ``size`` most frequent n-grams. The sort key packs the negated count with the n-gram to break ties."""
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    return np.sort(-counts << 32 | unique_ngrams)[:size].astype(np.uint32)


def _make_language_identifier(
    profiles: LanguageProfiles, size: int
) -> Callable[[bytes], tuple[str, float, float]]:
    penalty = max(profiles.size, size)

    def identify(text_bytes: bytes) -> tuple[str, float, float]:
        normalised = _normalise_letters(text_bytes)
        if not normalised or not profiles.languages:
            return UNDETERMINED, 0.0, 0.0
        text_profile = _top_ngrams(_extract_ngrams(normalised), size)
        ngram_indices = profiles.ngrams.searchsorted(text_profile) % len(
            profiles.ngrams
        )
        text_ranks = np.flatnonzero(profiles.ngrams[ngram_indices] == text_profile)
        language_ranks = profiles.ranks[ngram_indices[text_ranks]]
        out_of_place = np.where(
            language_ranks < 0, penalty, np.abs(language_ranks - text_ranks[:, None])
        )
        distances = out_of_place.sum(axis=0) + penalty * (
            len(text_profile) - len(text_ranks)
        )
        scores = (1 - distances / (penalty * len(text_profile))).tolist()
        best_score, second_score = sorted([*scores, 0.0], reverse=True)[:2]
        return (
            profiles.languages[scores.index(best_score)],
            best_score,
            best_score - second_score,
        )

    return identify
