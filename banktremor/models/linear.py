"""Logistic and ridge regression on a few dense features, fitting any number of models in shared passes.

Each model scales its features by their population standard deviation over its own training rows and leaves
its intercept unpenalised. The logistic model minimises the summed log loss plus half the squared weights;
the ridge model minimises the summed squared error plus the squared weights. One pass computes the moments,
which determine the scaling and the ridge solution; logistic regression converges in five to ten more.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.models.blocks import Blocks, cached_blocks
from banktremor.models.descent import NewtonSearch, invert_symmetric, log_loss, sigmoid
from banktremor.operators.cleaning import quoted


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model. ``where`` filters the training rows and ``fills`` imputes null features."""

    kind: Literal["logistic", "ridge"]
    features: Sequence[str]
    target: str
    where: Column | None = None
    fills: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model, ``intercept + sum(weight * (feature - centre))``, in the original feature units."""

    features: Sequence[str]
    fills: Mapping[str, float]
    centres: np.ndarray
    weights: np.ndarray
    intercept: float

    def margin(self) -> Column:
        """Return the prediction of a ridge model, or the log odds of a logistic model."""

        def double_literal(value: float) -> str:
            return f"double('{float(value)!r}')"

        terms = [double_literal(self.intercept)]
        for name, centre, weight in zip(self.features, self.centres, self.weights):
            value = (
                f"coalesce({quoted(name)}, {double_literal(self.fills[name])})"
                if name in self.fills
                else quoted(name)
            )
            terms.append(
                f"{double_literal(weight)} * ({value} - {double_literal(centre)})"
            )
        return F.expr(" + ".join(terms))

    def probability(self, offset: Column | float = 0.0) -> Column:
        """Return the probability of label 1, after adding ``offset`` to the log odds."""
        return 1 / (1 + F.exp(-(self.margin() + offset)))


@dataclass(frozen=True)
class Moments:
    """Count, means, centred cross products and min/max of the features and the target (the last variable)."""

    count: int
    means: np.ndarray
    products: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one row per variable."""
        means = values.sum(axis=1) / max(values.shape[1], 1)
        centred = values - means[:, None]
        minima = values.min(axis=1, initial=np.inf)
        maxima = values.max(axis=1, initial=-np.inf)
        return cls(values.shape[1], means, centred @ centred.T, minima, maxima)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.means - self.means
        other_weight = other.count / max(count, 1)
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.count * other_weight)
        )
        minima = np.minimum(self.least, other.least)
        maxima = np.maximum(self.greatest, other.greatest)
        return Moments(
            count, self.means + delta * other_weight, products, minima, maxima
        )

    def of_variables(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the variables at ``indices``."""
        products = self.products[np.ix_(indices, indices)]
        return Moments(
            self.count,
            self.means[indices],
            products,
            self.least[indices],
            self.greatest[indices],
        )

    @property
    def target_varies(self) -> bool:
        """Whether the target has more than one distinct value."""
        return self.least[-1] < self.greatest[-1]

    @property
    def scales(self) -> np.ndarray:
        """The factor that scales each feature to unit variance; zero for constant features, so they have no effect."""
        stddevs = np.sqrt(np.diag(self.products) / self.count)
        has_variance = (self.least < self.greatest) & (stddevs > 0)
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)[
            :-1
        ]

    @property
    def base_log_odds(self) -> float:
        """The log odds of a 0/1 target; infinite for a single class, so that the probability equals that label."""
        rate = self.means[-1]
        return (
            math.log(rate / (1 - rate))
            if self.target_varies
            else math.copysign(math.inf, rate - 0.5)
        )

    def design(self, values: np.ndarray) -> np.ndarray:
        """Build the design matrix: a row of ones followed by the standardised features.

        Centring only affects the unpenalised intercept.
        """
        n_features = len(self.means) - 1
        standardised = (values[:n_features] - self.means[:-1, None]) * self.scales[
            :, None
        ]
        return np.vstack([np.ones(values.shape[1]), standardised])

    def constant(self, intercept: float) -> np.ndarray:
        """Return intercept-only coefficients for the ``design`` matrix."""
        return np.r_[intercept, np.zeros(len(self.means) - 1)]

    def model(
        self,
        features: Sequence[str],
        fill_values: Mapping[str, float],
        coefficients: np.ndarray,
    ) -> LinearModel:
        """Convert ``design`` matrix coefficients to a model in the original feature units."""
        return LinearModel(
            features,
            fill_values,
            self.means[:-1],
            coefficients[1:] * self.scales,
            coefficients[0],
        )


class _Selection(NamedTuple):
    """Variable indices, fill values and row mask index used to extract one model's training data from a block."""

    lines: list[int]
    fills: np.ndarray
    mask: int

    def take(self, block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        values = block[0][self.lines].compress(block[1][self.mask], axis=1)
        values = np.where(np.isnan(values), self.fills[:, None], values)
        return values.compress(~np.isnan(values).any(axis=0), axis=1)


def fit_linear_models(
    df: DataFrame, specs: Sequence[FitSpec]
) -> list[LinearModel | None]:
    """Fit one model per spec, dropping rows with nulls left after imputation. A spec with no rows yields None."""
    col_names = list(
        dict.fromkeys(name for spec in specs for name in (*spec.features, spec.target))
    )
    masks = [
        F.lit(True) if spec.where is None else F.coalesce(spec.where, F.lit(False))
        for spec in specs
    ]
    selections = [
        _Selection(
            [col_names.index(name) for name in (*spec.features, spec.target)],
            np.array(
                [*(spec.fills.get(name, np.nan) for name in spec.features), np.nan]
            ),
            i,
        )
        for i, spec in enumerate(specs)
    ]

    def pack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        return np.array(columns[: len(col_names)], dtype=float), np.array(
            columns[len(col_names) :]
        )

    train_df = df.filter(F.array_contains(F.array(*masks), True))
    columns = [
        *map(quoted, col_names),
        *[mask.alias(f"_fit_{i}") for i, mask in enumerate(masks)],
    ]
    with cached_blocks(train_df.select(*columns), pack_batch) as blocks:
        all_moments = blocks.total(
            lambda block: [
                Moments.of(selection.take(block)) for selection in selections
            ]
        )
        if all_moments is None:
            return [None] * len(specs)
        solvers = {
            i: NewtonSearch(moments.constant(moments.base_log_odds))
            for i, (spec, moments) in enumerate(zip(specs, all_moments))
            if spec.kind == "logistic" and moments.target_varies
        }
        _run_searches(
            blocks,
            [(selections[i], all_moments[i], solver) for i, solver in solvers.items()],
        )

    def get_coefficients(i: int, moments: Moments) -> np.ndarray:
        if specs[i].kind == "ridge":
            return ridge_coefficients(moments)
        return (
            solvers[i].point
            if i in solvers
            else moments.constant(moments.base_log_odds)
        )

    return [
        (
            moments.model(spec.features, spec.fills, get_coefficients(i, moments))
            if moments.count
            else None
        )
        for i, (spec, moments) in enumerate(zip(specs, all_moments))
    ]


def moments_by_period(
    df: DataFrame, col_names: Sequence[str], period_col: str
) -> dict[Any, Moments]:
    """Compute the moments of each period's complete rows in a single aggregation, sorted by period.

    Only one row per calendar period is collected, so the result size is bounded.
    """
    col_exprs = [f"double({quoted(name)})" for name in col_names]
    agg_exprs = [
        [f"{func}({expr})" for expr in col_exprs] for func in ("avg", "min", "max")
    ]
    agg_exprs.append(
        [
            f"covar_pop({min(a, b)}, {max(a, b)}) * count(*)"
            for a in col_exprs
            for b in col_exprs
        ]
    )
    agg_cols = [F.expr(f"array({', '.join(exprs)})") for exprs in agg_exprs]
    summaries = (
        df.dropna(subset=[*col_names, period_col])
        .groupBy(period_col)
        .agg(F.count("*"), *agg_cols)
        .collect()
    )
    return {
        period: Moments(
            count,
            np.array(means),
            np.reshape(products, (len(col_names), -1)),
            *np.array(min_max),
        )
        for period, count, means, *min_max, products in sorted(summaries)
    }


def ridge_coefficients(moments: Moments) -> np.ndarray:
    """Solve ridge regression in closed form from the moments, returning coefficients for the ``design`` matrix."""
    if not moments.target_varies:
        return moments.constant(moments.least[-1])
    scales = moments.scales
    normal_matrix = moments.products[:-1, :-1] * np.outer(scales, scales) + np.eye(
        len(scales)
    )
    return np.r_[
        moments.means[-1],
        invert_symmetric(normal_matrix) @ (moments.products[:-1, -1] * scales),
    ]


def _run_searches(
    blocks: Blocks, problems: Sequence[tuple[_Selection, Moments, NewtonSearch]]
) -> None:
    while problems := [problem for problem in problems if not problem[-1].converged]:
        for (_, _, solver), sums in zip(
            problems, blocks.total(partial(_logistic_loss_and_derivatives, problems))
        ):
            solver.advance(*sums)


def _logistic_loss_and_derivatives(
    problems: Sequence[tuple[_Selection, Moments, NewtonSearch]], block: tuple
) -> list[tuple]:
    """Compute the log loss, gradient and Hessian on one block for each solver that has not converged."""
    sums = []
    for selection, moments, solver in problems:
        values = selection.take(block)
        design = moments.design(values)
        labels = values[-1]
        margins = solver.point @ design
        p = sigmoid(margins)
        sums.append(
            (
                log_loss(margins, labels),
                design @ (p - labels),
                (design * (p * (1 - p))) @ design.T,
            )
        )
    return sums
