"""Quality filtering with a conditional random field (CRF) that labels each line as content or boilerplate.

A document is kept if it passes two base rules and enough of it is content. Features depend only on a line and its
context within the same document, so labelling is a single narrow transformation and duplicate documents are not
penalized. A *line* is a newline-delimited segment that contains at least one word.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.llm.crf import ChainCrf, fit_chain_crf
from banktremor.llm.frames import expand_struct
from banktremor.llm.samples import sample_labelled_texts
from banktremor.llm.texts import apply_text_udf, word_ngrams

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_RECURRING_TEXTS = 3
N_FEATURES = 15

_UNCOMMON_PUNCTUATION = string.punctuation.encode().translate(None, b".,'-")
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    content_share: double, boilerplate_lines: array<int>>"""


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    sample_rows: int = 3_000,
    sample_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text: str = "text",
) -> ChainCrf:
    """Fit the CRF on a uniform sample of labelled texts, capped at ``sample_rows`` and ``sample_bytes``.

    Lines inherit their document's label (1 means good), except that a line found in at least three sampled texts is
    boilerplate. With no labelled texts, the model labels every line as content.
    """
    sample = sample_labelled_texts(
        docs, labels, label, sample_rows, sample_bytes, id_col, text
    )
    return fit_chain_crf(
        [
            (extract_line_features(lines), line_labels)
            for lines, line_labels in _derive_line_labels(sample)
        ],
        N_FEATURES,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Compute quality metrics over each document's full text and add a ``kept`` flag.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (duplicates of an earlier
    line); ``n_repeat_words`` (words covered by a repeated 8-gram); ``base_failed`` (too few words or too much
    repetition); ``boilerplate_lines`` (zero-based indices, counting blank lines); and ``content_share`` (fraction of
    line bytes labelled as content). Null or blank texts have all-zero metrics and ``kept`` set to false. Label ties
    resolve to content. All rows are preserved, and existing columns with these names are replaced.
    """
    metrics_df = expand_struct(
        docs,
        apply_text_udf(
            text, lambda: lambda body: _compute_metrics(body, model), _METRICS_SCHEMA
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    should_keep = ~base_failed & (F.col("content_share") >= min_content_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": should_keep})


def extract_line_features(lines: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per line, covering length, character classes, repetition, ending and position."""
    line_counts = Counter(lines)
    total_bytes = sum(map(len, lines))
    rows = []
    for index, line in enumerate(lines):
        words, size = line.split(), len(line)
        length = (
            1,
            math.log(len(words)),
            min(len(words), 20) / 20,
            min(size / len(words), 20) / 10,
            size / total_bytes,
        )
        characters = (
            math.sqrt(_count_bytes(line, char_class) / size)
            for char_class in (_UNCOMMON_PUNCTUATION, _CAPITALS, _DIGITS)
        )
        repetition = len(set(words)) / len(words), sum(
            map(operator.eq, words, words[1:])
        ) / len(words)
        ending = words[-1][-1] in b".?\"'", b"://" in line
        context = line_counts[line] > 1, 1 / (index + 1), 1 / (len(lines) - index)
        rows.append((*length, *characters, *repetition, *ending, *context))
    return np.array(rows, float).reshape(-1, N_FEATURES)


def _count_bytes(body: bytes, byte_values: bytes) -> int:
    return len(body) - len(body.translate(None, byte_values))


def _non_blank_lines(body: bytes) -> dict[int, bytes]:
    return {index: line for index, line in enumerate(body.split(b"\n")) if line.strip()}


def _derive_line_labels(
    sample: Sequence[tuple[bytes, int]],
) -> Iterator[tuple[list[bytes], list[bool]]]:
    """Derive line labels from document labels.

    A good text made up mostly of recurring lines is a near-duplicate. It gives no line-level signal and is skipped.
    """
    texts = [
        (list(_non_blank_lines(body).values()), is_good)
        for body, is_good in dict(sample).items()
    ]
    doc_freq = Counter(line for lines, _ in texts for line in set(lines))
    for lines, is_good in texts:
        line_labels = [
            is_good and doc_freq[line] < MIN_RECURRING_TEXTS for line in lines
        ]
        if not is_good or _content_fraction(lines, line_labels) >= 0.5:
            yield lines, line_labels


def _content_fraction(lines: Sequence[bytes], line_labels: Sequence[bool]) -> float:
    return sum(
        len(line) for line, is_content in zip(lines, line_labels) if is_content
    ) / max(sum(map(len, lines)), 1)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Only n-grams with duplicate hashes are compared word by word."""
    hashes = np.fromiter(map(hash, word_ngrams(words, REPEAT_WINDOW)), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    is_repeated = np.isin(hashes, duplicate_hashes)
    starts = np.flatnonzero(is_repeated).tolist()
    counts = Counter(tuple(words[start : start + REPEAT_WINDOW]) for start in starts)
    is_repeated[starts] = [
        counts[tuple(words[start : start + REPEAT_WINDOW])] > 1 for start in starts
    ]
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool)))


def _compute_metrics(body: bytes, model: ChainCrf) -> tuple:
    words = body.split()
    lines_by_index = _non_blank_lines(body)
    lines = list(lines_by_index.values())
    line_labels = model.viterbi(extract_line_features(lines))
    return (
        len(words),
        len(body) - _count_bytes(body, _SPACES_AND_CONTINUATIONS),
        _count_bytes(body, SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        _content_fraction(lines, line_labels),
        [
            index
            for index, is_content in zip(lines_by_index, line_labels)
            if not is_content
        ],
    )
