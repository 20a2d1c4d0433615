"""Multinomial logistic regression on sparse TF-IDF vectors.

Training minimises the summed cross-entropy loss plus an L2 penalty of half the squared weights.
MLlib reaches the same optimum, but it first scales every term to unit variance, which on sparse text
costs hundreds of passes over the corpus. Preconditioning by each term's curvature needs a few dozen.

The coefficient matrix has one row per class: a weight per term, followed by the intercept.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from banktremor.models.blocks import Blocks
from banktremor.models.descent import ObjectiveEvaluation, invert_symmetric, minimize

TOLERANCE = 2e-6

# The preconditioner also decorrelates the most frequent terms, which co-occur in boilerplate and duplicated text.
_CORRELATED_TERMS = 512
_TYPICAL_CURVATURE = 0.1


class SparseVectors(NamedTuple):
    """The non-zero entries of a batch's TF-IDF matrix in document order, with the entry count per document.

    Every document ends with a constant 1 in an extra intercept column.
    """

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def vectorize(
    terms: pa.ListArray, vocabulary: pa.Array, idf: np.ndarray
) -> SparseVectors:
    """Convert each document to an L2-normalised TF-IDF vector, ignoring out-of-vocabulary terms."""
    n_columns = len(idf) + 1
    row_offsets = np.arange(len(terms)) * n_columns
    term_ids = pc.index_in(pc.list_flatten(terms), vocabulary).fill_null(-1).to_numpy()
    flat_idx = (
        np.repeat(row_offsets, pc.list_value_length(terms).fill_null(0).to_numpy())
        + term_ids
    )
    flat_idx, counts = np.unique(
        np.r_[flat_idx[term_ids >= 0], row_offsets + len(idf)], return_counts=True
    )
    doc_ids, columns = np.divmod(flat_idx, n_columns)
    tfidf = counts * np.append(idf, 0)[columns]
    norms = np.sqrt(np.bincount(doc_ids, tfidf**2))[doc_ids]
    return SparseVectors(
        columns,
        np.divide(tfidf, norms, out=np.ones_like(tfidf), where=tfidf > 0),
        np.bincount(doc_ids),
    )


def log_probabilities(vectors: SparseVectors, coefficients: np.ndarray) -> np.ndarray:
    """Return the log-softmax of the logits, with one row per class and one column per document."""
    offsets = np.cumsum(vectors.lengths) - vectors.lengths
    logits = np.array(
        [
            np.add.reduceat(vectors.values * row.take(vectors.columns), offsets)
            for row in coefficients
        ]
    )
    logits -= logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def pack_examples(labels: np.ndarray, vectors: SparseVectors) -> tuple:
    """Pack class labels and vectors into a training block, using the smallest dtype that fits the column indices."""
    return (
        labels,
        vectors.columns.astype(np.min_scalar_type(vectors.columns.max())),
        vectors.values,
        vectors.lengths,
    )


def _unpack(block: tuple) -> tuple[np.ndarray, SparseVectors]:
    labels, columns, values, lengths = block
    return labels, SparseVectors(columns.astype(np.intp), values, lengths)


def fit_softmax(blocks: Blocks, n_classes: int, idf: np.ndarray) -> np.ndarray:
    """Fit the coefficients for two or more classes. They sum to zero across classes."""
    top_terms = np.argsort(idf, kind="stable")[:_CORRELATED_TERMS]
    gram = blocks.total(partial(_cross_products, np.append(top_terms, len(idf))))
    sums, n_documents = gram[-1, :-1], gram[-1, -1]
    curvature = np.eye(len(top_terms)) + _TYPICAL_CURVATURE * (
        gram[:-1, :-1] - np.outer(sums, sums) / n_documents
    )
    scales = np.sqrt(np.diag(curvature))
    inverse_correlation = invert_symmetric(curvature / np.outer(scales, scales))

    def objective(coefficients: np.ndarray) -> ObjectiveEvaluation:
        loss, gradient, first_moments, second_moments = blocks.total(
            partial(_block_loss_and_derivatives, coefficients)
        )
        gradient = np.vstack([gradient, -gradient.sum(axis=0)])
        total_curvature = first_moments[-1]
        term_means = first_moments[:-1] / total_curvature
        term_scales = np.sqrt(1 + second_moments[:-1] - total_curvature * term_means**2)

        def precondition(grad: np.ndarray) -> np.ndarray:
            step = (grad[:, :-1] - grad[:, -1:] * term_means) / term_scales
            step[:, top_terms] = np.einsum(
                "ki,ij->kj", step[:, top_terms], inverse_correlation
            )
            step /= term_scales
            return np.column_stack(
                [step, grad[:, -1] / total_curvature - (step * term_means).sum(axis=1)]
            )

        weights = np.pad(coefficients[:, :-1], [(0, 0), (0, 1)])
        return ObjectiveEvaluation(
            loss + (weights**2).sum() / 2, gradient + weights, precondition
        )

    optimum = minimize(objective, np.zeros((n_classes, len(idf) + 1)), TOLERANCE)
    return optimum - optimum.mean(axis=0)


def _cross_products(columns: np.ndarray, block: tuple) -> np.ndarray:
    """Return the Gram matrix of the selected columns, the last of which must be the intercept column."""
    labels, vectors = _unpack(block)
    column_to_row = np.full(columns[-1] + 1, -1)
    column_to_row[columns] = np.arange(len(columns))
    row_ids = column_to_row[vectors.columns]
    doc_ids = np.repeat(np.arange(len(labels)), vectors.lengths)
    dense = np.zeros((len(columns), len(labels)))
    dense[row_ids[row_ids >= 0], doc_ids[row_ids >= 0]] = vectors.values[row_ids >= 0]
    return dense @ dense.T


def _block_loss_and_derivatives(coefficients: np.ndarray, block: tuple) -> tuple:
    """Return a block's loss, gradient, and first two moments per term, weighted by each document's curvature.

    The gradient sums to zero across classes, so the last class's row is omitted.
    """
    labels, vectors = _unpack(block)
    label_idx = labels, np.arange(len(labels))

    def sum_by_term(
        doc_weights: np.ndarray, values: np.ndarray = vectors.values
    ) -> np.ndarray:
        return np.bincount(
            vectors.columns,
            values * np.repeat(doc_weights, vectors.lengths),
            coefficients.shape[1],
        )

    log_p = log_probabilities(vectors, coefficients)
    errors = np.exp(log_p)
    curvature = (errors * (1 - errors)).sum(axis=0) / (len(coefficients) - 1)
    errors[label_idx] -= 1
    gradient = np.array([sum_by_term(row) for row in errors[:-1]])
    return (
        -log_p[label_idx].sum(),
        gradient,
        sum_by_term(curvature),
        sum_by_term(curvature, vectors.values**2),
    )
