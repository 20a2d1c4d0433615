"""Train the sentiment classifier on labelled sentences, save and load it, and score text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.errors import InputError
from banktremor.limits import collect_with_size_check, require_driver_memory
from banktremor.models.blocks import cached_blocks
from banktremor.models.softmax import (
    fit_softmax,
    log_probabilities,
    pack_examples,
    vectorize,
)
from banktremor.operators.metrics import class_report
from banktremor.operators.terms import (
    MAX_TERMS,
    MIN_DOC_FREQ,
    fit_vocabulary,
    with_terms,
    usable_sentences,
)
from banktremor.sources.outputs import Outputs
from banktremor.workspace import run_concurrently, materialize

PROBABILITY_COLUMNS = {
    "negative": "sent_neg_p",
    "neutral": "sent_neu_p",
    "positive": "sent_pos_p",
}
STORED_NAME = "sentiment_model"

# Training keeps the weights, their gradient and a few steps of optimizer history in memory at once.
_TRAINING_COPIES = 10


@dataclass(frozen=True)
class SentimentModel:
    """A fitted classifier. ``coefficients`` has one row per class: the term weights followed by the intercept.

    Model size depends on the number of classes, terms and stop words, not on the corpus size.
    """

    classes: Sequence[str]
    stop_words: Sequence[str]
    terms: pa.Array
    idf: np.ndarray
    coefficients: np.ndarray

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the three class probabilities and ``sent_score`` (positive minus negative).

        Classes not seen in training get probability 0. Works on batch and streaming DataFrames without a shuffle.
        """
        model_bc = df.sparkSession.sparkContext.broadcast(
            (self.terms, self.idf, self.coefficients)
        )
        selector = np.array(
            [[name == label for label in self.classes] for name in PROBABILITY_COLUMNS],
            dtype=float,
        )
        output_cols = list(PROBABILITY_COLUMNS.values())

        @F.arrow_udf(", ".join(f"{name} double" for name in output_cols))
        def predict_probabilities(terms: pa.Array) -> pa.Array:
            vocabulary, idf, coefficients = model_bc.value
            probabilities = np.exp(
                log_probabilities(vectorize(terms, vocabulary, idf), coefficients)
            )
            return pa.StructArray.from_arrays(
                list(selector @ probabilities), output_cols
            )

        scored_df = with_terms(df, text_col, self.stop_words).withColumn(
            "_classes", predict_probabilities("terms")
        )
        polarity = F.col("sent_pos_p") - F.col("sent_neg_p")
        return (
            scored_df.select("*", "_classes.*")
            .drop("terms", "_classes")
            .withColumn("sent_score", polarity)
        )

    def classify(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``guess`` column with the most probable of all training classes, breaking ties alphabetically."""
        model_bc = df.sparkSession.sparkContext.broadcast(
            (self.classes, self.terms, self.idf, self.coefficients)
        )

        @F.arrow_udf("string")
        def predict_class(terms: pa.Array) -> pa.Array:
            classes, vocabulary, idf, coefficients = model_bc.value
            return pa.array(classes).take(
                log_probabilities(
                    vectorize(terms, vocabulary, idf), coefficients
                ).argmax(0)
            )

        return (
            with_terms(df, text_col, self.stop_words)
            .withColumn("guess", predict_class("terms"))
            .drop("terms")
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``label`` and ``term``, with its ``weight`` and the label's ``intercept``."""
        per_class_df = self._as_row(spark).select(
            "terms", F.inline(F.arrays_zip("classes", "intercepts", "weights"))
        )
        per_term_df = per_class_df.select(
            "classes", F.inline(F.arrays_zip("terms", "weights")), "intercepts"
        )
        return per_term_df.toDF("label", "term", "weight", "intercept")

    def save(self, outputs: Outputs) -> None:
        """Save the whole model in a single write, so that its components always come from the same run."""
        outputs.write_parquet(self._as_row(outputs.spark).coalesce(1), STORED_NAME)

    @classmethod
    def load(cls, outputs: Outputs) -> "SentimentModel":
        """Load the model written by ``save``."""
        table = outputs.read_parquet(STORED_NAME).toArrow()
        fields = {name: table[name][0].values for name in table.column_names}
        weights = (
            fields["weights"]
            .flatten()
            .to_numpy()
            .reshape(len(fields["classes"]), len(fields["terms"]))
        )
        coefficients = np.column_stack([weights, fields["intercepts"]])
        classes = fields["classes"].to_pylist()
        stop_words = fields["stop_words"].to_pylist()
        return cls(
            classes, stop_words, fields["terms"], fields["idf"].to_numpy(), coefficients
        )

    def _as_row(self, spark: SparkSession) -> DataFrame:
        string_list_type = pa.list_(pa.string())
        double_list_type = pa.list_(pa.float64())
        fields = {
            "classes": pa.array([self.classes], string_list_type),
            "stop_words": pa.array([self.stop_words], string_list_type),
            "terms": pa.array([self.terms.to_pylist()], string_list_type),
            "idf": pa.array([self.idf], double_list_type),
            "weights": pa.array(
                [list(self.coefficients[:, :-1])], pa.list_(double_list_type)
            ),
            "intercepts": pa.array([self.coefficients[:, -1]], double_list_type),
        }
        return spark.createDataFrame(pa.table(fields))


def fit_text_classifier(
    labeled_df: DataFrame,
    stop_words: Sequence[str],
    min_doc_freq: int = MIN_DOC_FREQ,
    max_terms: int = MAX_TERMS,
) -> SentimentModel:
    """Train a classifier on all rows with a valid ``label`` and ``text``. Each distinct cleaned label is a class."""
    docs_df = materialize(
        with_terms(usable_sentences(labeled_df), "text", stop_words).select(
            "label", "terms"
        )
    )
    labels, vocabulary = run_concurrently(
        labeled_df.sparkSession,
        lambda: collect_with_size_check(
            docs_df.select("label").distinct(), "the labels"
        )["label"].to_pylist(),
        lambda: fit_vocabulary(docs_df, min_doc_freq, max_terms)
        .select("term", "idf")
        .toArrow(),
    )
    if not labels:
        raise InputError("Training needs at least one sentence with a label and a text")
    classes = sorted(labels)
    vocabulary = vocabulary.sort_by("term")
    model_bytes = 8 * len(classes) * (len(vocabulary) + 1)
    require_driver_memory(
        labeled_df.sparkSession,
        _TRAINING_COPIES * model_bytes,
        f"training {len(classes):,} classes",
    )
    terms = vocabulary["term"].combine_chunks()
    idf = vocabulary["idf"].to_numpy()
    if len(classes) == 1:
        return SentimentModel(
            classes, stop_words, terms, idf, np.zeros((1, len(terms) + 1))
        )
    vocabulary_bc = labeled_df.sparkSession.sparkContext.broadcast((terms, idf))

    def pack_batch(batch: pa.RecordBatch) -> tuple:
        label_indices = pc.index_in(batch["label"], pa.array(classes)).to_numpy()
        return pack_examples(
            label_indices, vectorize(batch["terms"], *vocabulary_bc.value)
        )

    with cached_blocks(docs_df, pack_batch) as blocks:
        return SentimentModel(
            classes, stop_words, terms, idf, fit_softmax(blocks, len(classes), idf)
        )


def validate_text_classifier(
    labeled_df: DataFrame, stop_words: Sequence[str], test_fraction: float = 0.2
) -> DataFrame:
    """Train a classifier and return per-class ``precision`` and ``recall`` on a holdout set.

    The split is based on a hash of the text, so duplicates of a test sentence cannot leak into training.
    """
    is_test = F.hash(F.lower("text")) / 2**32 + 0.5 < test_fraction
    model = fit_text_classifier(labeled_df.filter(~is_test), stop_words)
    return class_report(
        model.classify(usable_sentences(labeled_df.filter(is_test)), "text"),
        "label",
        "guess",
    )
