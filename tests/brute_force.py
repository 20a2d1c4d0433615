"""Brute-force reference implementations of the models and metrics, for small datasets only."""

from collections import Counter
from functools import cached_property

import numpy as np
import pandas as pd
import regex

from tests.comparing import run_sql, run_reference_sql

FINANCIAL_FEATURES = ["roa_l1", "droa_l1", "dasset", "ddep", "dbanks", "nim"]
SENTIMENT_FEATURES = ["sent_mean", "sent_neg_share", "news_count"]


def _standardize(train, test):
    train = np.asarray(train, float)
    test = np.asarray(test, float)
    divisors = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    return (train - train.mean(axis=0)) / divisors, (
        test - train.mean(axis=0)
    ) / divisors


def _add_intercept(matrix):
    return np.column_stack([np.ones(len(matrix)), matrix])


def logistic(train, labels, test, scale=True):
    """Fit L2-regularized logistic regression and return ``test`` probabilities. With one class, predict its label."""
    if np.ptp(labels) == 0:
        return np.full(len(test), float(np.max(labels)))
    x, x_test = map(
        _add_intercept, _standardize(train, test) if scale else (train, test)
    )
    labels = np.asarray(labels, float)
    weights = np.zeros(x.shape[1])
    penalty = np.diag(np.arange(len(weights)) > 0).astype(float)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= (
            np.linalg.solve(
                x.T * (p * (1 - p)) @ x + penalty,
                x.T @ (p - labels) + penalty @ weights,
            )
            / 2
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def ridge(train, targets, test):
    """Fit ridge regression by least squares on the penalty-augmented matrix and return ``test`` predictions."""
    x, x_test = map(_add_intercept, _standardize(train, test))
    penalty_rows = np.eye(x.shape[1])[1:]
    return (
        x_test
        @ np.linalg.lstsq(
            np.vstack([x, penalty_rows]), np.r_[targets, np.zeros(len(penalty_rows))]
        )[0]
    )


def predict_two_stage(train, test, features, label_column, severity_column):
    """Return the predicted probability and severity (clipped at zero) for the test rows."""
    positives = train[train[label_column] == train[label_column].max()]
    p = logistic(train[features], train[label_column], test[features])
    return p, np.maximum(
        ridge(positives[features], positives[severity_column], test[features]), 0
    )


def impute_medians(train, test, features):
    """Fill null features in both DataFrames with the training medians."""
    medians = train[features].median().fillna(0)
    return train.fillna(medians), test.fillna(medians)


def roc_auc(labels, scores):
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]] or np.nan
    )


def r_squared(targets, predictions):
    targets = np.asarray(targets)
    return (
        1
        - ((targets - predictions) ** 2).sum() / ((targets - targets.mean()) ** 2).sum()
    )


class TextClassifier:
    """Reference sentiment model, fitted to the tables in ``data_dir`` by accelerated gradient descent."""

    def __init__(self, data_dir):
        self.stop_words = set(run_sql(data_dir, "FROM stop_words")["word"].to_pylist())
        vocabulary = run_reference_sql(data_dir, "term_vocabulary").sort_values(
            "term_index"
        )
        self.terms = {term: i for i, term in enumerate(vocabulary.term)}
        self.idf = vocabulary.idf.to_numpy()
        sentences = run_reference_sql(data_dir, "usable_sentences")
        self.classes, self.truth = np.unique(sentences.label, return_inverse=True)
        self.matrix = self._vectors(sentences.text)

    @cached_property
    def weights(self):
        weights = lookahead = np.zeros((len(self.classes), len(self.terms) + 1))
        rows, columns, values = self.matrix
        curvature_bound = (
            1 + np.bincount(columns, values * np.bincount(rows, values)[rows]) / 2
        )
        while np.abs(gradient := self.objective(lookahead)[1]).max() > 1e-5:
            next_weights = lookahead - gradient / curvature_bound
            weights, lookahead = next_weights, next_weights + 0.95 * (
                next_weights - weights
            )
        return weights

    def _vectors(self, texts):
        entries = []
        for row, text in enumerate(texts):
            words = regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
            tokens = [word for word in words if word not in self.stop_words]
            terms = tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
            counts = Counter(self.terms[term] for term in terms if term in self.terms)
            norm = np.linalg.norm(
                [count * self.idf[column] for column, count in counts.items()]
            )
            entries += [
                (row, column, count * self.idf[column] / norm)
                for column, count in counts.items()
            ]
            entries.append((row, len(self.terms), 1.0))
        return tuple(map(np.array, zip(*entries)))

    @staticmethod
    def _softmax(weights, matrix):
        rows, columns, values = matrix
        exp_logits = np.exp(
            [
                np.bincount(rows, values * coefficients[columns])
                for coefficients in weights
            ]
        )
        return exp_logits / exp_logits.sum(axis=0)

    def objective(self, weights):
        """Return the L2-regularized cross-entropy loss and its gradient."""
        rows, columns, values = self.matrix
        p = self._softmax(weights, self.matrix)
        one_hot = np.eye(len(self.classes))[self.truth].T
        coefficients = weights * (np.arange(weights.shape[1]) < len(self.terms))
        gradient = (
            np.array(
                [
                    np.bincount(columns, values * residual[rows])
                    for residual in p - one_hot
                ]
            )
            + coefficients
        )
        return -(one_hot * np.log(p)).sum() + (coefficients**2).sum() / 2, gradient

    def score(self, news: pd.DataFrame) -> pd.DataFrame:
        """Add the class probabilities and polarity score of each title."""
        p = dict(
            zip(self.classes, self._softmax(self.weights, self._vectors(news.title)))
        )
        return news.assign(
            sent_neg_p=p["negative"],
            sent_neu_p=p["neutral"],
            sent_pos_p=p["positive"],
            sent_score=p["positive"] - p["negative"],
        )
