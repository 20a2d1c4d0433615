"""License detection with a paragraph classifier whose predictions are confirmed against templates.

The classifier is a multinomial logistic regression over the unigrams and bigrams that occur in the templates. It has
an *unknown* class, which is calibrated on held-out examples. Every license family more probable than unknown is a
candidate. A candidate is confirmed if the paragraph contains most of one of its templates and all of that
template's *markers*, the phrases that distinguish it from other families. Version numbers are ignored.

The scan is a single projection of built-in functions with the model embedded as literals, so it needs no Python
UDFs and no shuffle. The model size depends only on the templates.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.frames import column, expand_struct
from banktremor.llm.license_templates import (
    CROSS_REFERENCED_FAMILIES,
    FULL_TEXT_MARKERS,
    NOTICE_PREFIXES,
    LICENSE_TEMPLATES,
    NAME_MARKERS,
    RIGHTS_RESERVED_MARKER,
    UNKNOWN_EXAMPLES,
)
from banktremor.workspace import stage_as_parquet

UNKNOWN = "unknown"
N_VARIANTS = 48
MIN_SIMILARITY = 0.7

# Template strength, from weakest to strongest: a bare rights reservation, a license notice, or a full license text.
RESERVATION, NOTICE, FULL_TEXT = range(3)

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?][ \r]?\n)|[ \t\r]*\n)"
_WORD_SEPARATOR = r"(?:[^\p{L}\p{N}]|v?(?<!cc)\p{N})++"
_MARKER_PATTERN = (
    r"\b(?:"
    + "|".join(
        sorted(
            [*NAME_MARKERS, *FULL_TEXT_MARKERS, RIGHTS_RESERVED_MARKER],
            key=len,
            reverse=True,
        )
    )
    + r")\b"
)
_TEMPLATE_SCHEMA = "struct<ngrams: array<long>, marks: array<string>, strength: int>"
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """Calibrated weights per hashed n-gram and class, and each class's templates; class 0 is unknown."""

    classes: list[str]
    ngrams: list[int]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[dict]]


def fit_license_classifier(
    background: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    *,
    background_paragraphs: int = 2_000,
    text: str = "text",
) -> LicenseClassifier:
    """Train the classifier on templates augmented with word dropout, varied prefixes and appended notices.

    The unknown class is trained on template fragments, hard negatives, and a sample of at most
    ``background_paragraphs`` paragraphs from ``background``, excluding any that match a template. A quarter of all
    examples is held out for calibration.
    """
    classes = [UNKNOWN, *templates]
    texts_by_class = [UNKNOWN_EXAMPLES, *templates.values()]
    seed_rows = [
        {"label": label, "text": example}
        for label, group in enumerate(texts_by_class)
        for example in group
    ]
    extra_notices = [min(group, key=len) for group in templates.values()] + [
        group[0] for group in templates.values()
    ]
    seed_df = background.sparkSession.range(0, 1, 1, 1)
    seed_df = seed_df.select(
        F.inline(_nested_literal(seed_rows, "array<struct<label: int, text: string>>"))
    )
    seed_df = seed_df.select("label", _words(F.col("text")).alias("words"))

    templates_by_class = [[] for _ in classes]
    words = F.col("words")
    template_features = seed_df.filter("label > 0").select(
        "label", _informative_ngrams(words), _extract_markers(words)
    )
    for label, ngrams, markers in template_features.collect():
        templates_by_class[label].append(
            {"ngrams": ngrams, "marks": markers, "strength": _marker_strength(markers)}
        )
    template_ngrams = [
        template["ngrams"] for group in templates_by_class for template in group
    ]
    vocabulary = sorted({ngram for ngrams in template_ngrams for ngram in ngrams})

    examples = _augment_templates(seed_df, extra_notices).unionByName(
        _sample_paragraphs(background, background_paragraphs, text)
    )
    examples = stage_as_parquet(
        examples.select(
            "label",
            "lot",
            _extract_features(F.col("words"), vocabulary).alias("ngrams"),
        )
    )
    similarities = F.transform(
        _nested_literal(template_ngrams, "array<array<long>>"),
        lambda template: _template_containment(template, F.col("ngrams")),
    )
    examples = examples.filter(
        (F.col("label") > 0) | (F.array_max(similarities) < MIN_SIMILARITY)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "terms", "features", binary=True
    )
    examples = vectorizer.transform(
        examples.withColumn("terms", F.col("ngrams").cast("array<string>"))
    )

    is_holdout = F.pmod("lot", F.lit(4)) == 0
    regression = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=2_000,
    )
    model = regression.fit(examples.filter(~is_holdout))
    temperature, shift = _calibrate(model.transform(examples.filter(is_holdout)))
    intercepts = (model.interceptVector.toArray() / temperature).tolist()
    weights = (model.coefficientMatrix.toArray().T / temperature).round(5).tolist()
    return LicenseClassifier(
        classes,
        vocabulary,
        weights,
        [intercepts[0] + shift, *intercepts[1:]],
        templates_by_class,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseClassifier,
    *,
    min_similarity: float = MIN_SIMILARITY,
    text: str = "text",
) -> DataFrame:
    """Classify every paragraph of each document and add three license columns.

    - ``findings``: the confirmed candidates and the most probable candidate for each paragraph (zero-indexed). Each
      has a ``probability``, a ``similarity`` (the highest containment among templates whose markers are present),
      a ``confirmed`` flag, and the ``strength`` of the strongest confirming template.
    - ``licenses``: the confirmed families, excluding a bare rights reservation that accompanies a license and
      families that are only cross-referenced by a full license text.
    - ``license``: the top family by strength, similarity, probability and name, all descending. It is ``unknown`` if
      no finding is confirmed, and null if there are no findings, as for null and empty texts.

    All rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    vocabulary = _nested_literal(model.ngrams, "array<long>")
    weights = _nested_literal(model.weights, "array<array<double>>")
    templates = _nested_literal(model.templates, f"array<array<{_TEMPLATE_SCHEMA}>>")

    def featurize(paragraph: Column) -> Column:
        return F.struct(
            paragraph.alias("text"),
            _extract_features(_words(paragraph), model.ngrams).alias("ngrams"),
        )

    def score_paragraph(paragraph: Column, index: Column) -> Column:
        def add_weights(acc: Column, ngram: Column) -> Column:
            return F.zip_with(
                acc,
                weights[F.array_position(vocabulary, ngram).cast("int") - 1],
                lambda a, b: a + b,
            )

        logits = F.aggregate(
            paragraph["ngrams"],
            _nested_literal(model.intercepts, "array<double>"),
            add_weights,
        )
        return paragraph.withField("place", index).withField("logits", logits)

    def build_finding(scored: Column, label: Column) -> Column:
        logits = scored["logits"]
        ngrams = scored["ngrams"]
        marker_matches = F.filter(
            templates[label],
            lambda template: F.size(F.array_except(template["marks"], scored["marks"]))
            == 0,
        )
        similarity = F.array_max(
            F.transform(
                marker_matches,
                lambda template: _template_containment(template["ngrams"], ngrams),
            )
        )
        confirmed_matches = F.filter(
            marker_matches,
            lambda template: _template_containment(template["ngrams"], ngrams)
            >= min_similarity,
        )
        strength = F.array_max(confirmed_matches["strength"])
        finding = F.struct(
            strength.isNotNull().alias("confirmed"),
            strength.alias("strength"),
            F.coalesce(similarity, F.lit(0.0)).alias("similarity"),
            F.exp(logits[label] - _log_sum_exp(logits)).alias("probability"),
            F.lit(model.classes)[label].alias("family"),
            scored["place"].alias("paragraph"),
        )
        should_include = strength.isNotNull() | (logits[label] == F.array_max(logits))
        return F.when((logits[label] > logits[0]) & should_include, finding)

    def find_candidates(scored: Column) -> Column:
        return F.array_compact(
            F.transform(scored["logits"], lambda _, label: build_finding(scored, label))
        )

    scored_paragraphs = F.transform(
        F.transform(_split_paragraphs(text), featurize), score_paragraph
    )
    candidate_paragraphs = F.filter(
        scored_paragraphs,
        lambda scored: F.array_max(scored["logits"]) > scored["logits"][0],
    )
    candidate_paragraphs = F.transform(
        candidate_paragraphs,
        lambda scored: scored.withField(
            "marks", _extract_markers(_words(scored["text"]))
        ),
    )
    scanned = docs.withColumn(
        "findings", F.flatten(F.transform(candidate_paragraphs, find_candidates))
    )
    best = F.array_max("findings")

    def is_reportable(finding: Column) -> Column:
        cross_referenced = F.coalesce(
            _nested_literal(CROSS_REFERENCED_FAMILIES, "map<string, array<string>>")[
                best["family"]
            ],
            F.array(),
        )
        is_suppressible = (finding["strength"] == RESERVATION) | F.array_contains(
            cross_referenced, finding["family"]
        )
        return finding["confirmed"] & ~(
            is_suppressible & (finding["strength"] < best["strength"])
        )

    primary_license = F.when(best["confirmed"], best["family"]).when(
        best.isNotNull(), UNKNOWN
    )
    families = F.array_sort(
        F.array_distinct(F.filter("findings", is_reportable)["family"])
    )
    return expand_struct(
        scanned, F.struct(primary_license.alias("license"), families.alias("licenses"))
    )


def _nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _split_paragraphs(text: str) -> Column:
    return F.split(F.coalesce(column(text).cast("string"), F.lit("")), _PARAGRAPH_BREAK)


def _words(paragraph: Column) -> Column:
    normalized = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(normalized, _WORD_SEPARATOR), "")


def _extract_markers(words: Column) -> Column:
    """Extract distinct marker phrases. If one is a prefix of another, as with "cc by nc", only the longer matches."""
    return F.array_distinct(
        F.regexp_extract_all(F.array_join(words, " "), F.lit(_MARKER_PATTERN), 0)
    )


def _marker_strength(markers: list[str]) -> int:
    if any(marker in FULL_TEXT_MARKERS for marker in markers):
        return FULL_TEXT
    return RESERVATION if RIGHTS_RESERVED_MARKER in markers else NOTICE


def _pairs(words: Column, combine) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.size(words)), combine)


def _informative_ngrams(words: Column) -> Column:
    """Return the distinct hashed unigrams and bigrams, excluding those made up only of stop words."""
    stop_words = _nested_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )

    def hash_if_informative(*tokens: Column) -> Column:
        return F.when(
            F.exists(
                F.array(*tokens), lambda token: ~F.array_contains(stop_words, token)
            ),
            F.xxhash64(*tokens),
        )

    ngrams = F.concat(
        F.transform(words, lambda word: hash_if_informative(word)),
        _pairs(words, lambda a, b: hash_if_informative(a, b)),
    )
    return F.array_distinct(F.array_compact(ngrams))


def _extract_features(words: Column, vocabulary: list[int]) -> Column:
    """Return the distinct hashed unigrams and bigrams that are in the vocabulary.

    The outer ``transform`` ensures that the text is tokenized only once.
    """

    def hash_ngrams(tokens: Column) -> Column:
        return F.concat(
            F.transform(tokens, lambda word: F.xxhash64(word)),
            _pairs(tokens, lambda a, b: F.xxhash64(a, b)),
        )

    return F.array_distinct(
        F.filter(
            F.transform(F.array(words), hash_ngrams)[0],
            lambda ngram: ngram.isin(vocabulary),
        )
    )


def _template_containment(template: Column, ngrams: Column) -> Column:
    """Return the fraction of a template's n-grams that appear in ``ngrams``."""
    return F.size(F.array_intersect(template, ngrams)) / F.size(template)


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
    )


def _augment_templates(seed_df: DataFrame, extra_notices: Sequence[str]) -> DataFrame:
    """Generate training variants of each seed text with word dropout and varied prefixes.

    Two thirds of the variants keep about 90% of their words. The rest keep about 30% and are labelled unknown.
    Some notices get one of ``extra_notices`` appended, so that one family's words do not count against another.
    """
    variants = seed_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(N_VARIANTS)))
    )
    variants = variants.withColumn("lot", F.xxhash64("words", "variant"))
    is_fragment = F.col("variant") % 3 == 0
    keep_percent = F.when(is_fragment, 30).otherwise(90)
    words = F.filter(
        "words",
        lambda _, index: F.pmod(F.xxhash64("lot", index), F.lit(100)) < keep_percent,
    )
    prefixes = _nested_literal(
        [prefix.lower().split() for prefix in NOTICE_PREFIXES], "array<array<string>>"
    )
    words = F.concat(prefixes[F.col("variant") % len(NOTICE_PREFIXES)], words)
    extra_notice = _words(
        _nested_literal(extra_notices, "array<string>")[
            F.pmod(F.hash("lot"), F.lit(len(extra_notices)))
        ]
    )
    words = F.when(
        (F.col("variant") % 12 == 1) & (F.col("label") > 0),
        F.concat(words, extra_notice),
    ).otherwise(words)
    return variants.select(
        F.when(is_fragment, 0).otherwise(F.col("label")).alias("label"),
        "lot",
        words.alias("words"),
    )


def _sample_paragraphs(docs: DataFrame, max_paragraphs: int, text: str) -> DataFrame:
    """Sample at most ``max_paragraphs`` distinct paragraphs by hash, as examples of the unknown class."""
    sampled_docs = docs.filter(
        F.xxhash64(column(text)) / 2.0**64 + 0.5
        <= max_paragraphs / max(docs.count(), 1)
    )
    paragraphs = sampled_docs.select(
        F.explode(_split_paragraphs(text)).alias("text")
    ).distinct()
    sampled_paragraphs = (
        paragraphs.withColumn("lot", F.xxhash64("text"))
        .orderBy("lot")
        .limit(max_paragraphs)
    )
    return sampled_paragraphs.select(
        F.lit(0).alias("label"), "lot", _words(F.col("text")).alias("words")
    )


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class logit shift that minimize log loss on held-out examples."""
    grid = predictions.select("label", vector_to_array("rawPrediction").alias("raw"))
    grid = grid.withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
    grid = grid.withColumn("shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
    temperature = F.col("temperature")
    shift = F.col("shift")
    logits = F.transform(
        "raw",
        lambda raw, label: raw / temperature + F.when(label == 0, shift).otherwise(0),
    )
    loss = _log_sum_exp(F.col("logits")) - F.col("logits")[F.col("label")]
    losses = (
        grid.withColumn("logits", logits)
        .groupBy("temperature", "shift")
        .agg(F.sum(loss).alias("loss"))
    )
    return losses.orderBy("loss", "temperature", "shift").first()[:2]
