"""Distributed logistic regression for binary feature spaces too large to collect on every iteration.

Examples are partitioned into blocks and coefficients into slices. Each L-BFGS iteration shuffles to each block only
the coefficients it needs, shuffles the partial sums back, and collects only the loss and the history's dot products.
Standardization, initialization and convergence criteria match Spark ML, so both solvers produce the same model.
"""

from collections.abc import Callable
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.models.blocks import (
    INTERCEPT_INDEX,
    MAX_BLOCK_ROWS,
    STEPS_PER_CHECKPOINT,
    choose_num_blocks,
    build_sparse_blocks,
)
from postingmill.workspace import get_shared_folder

# A block holds one margin per row and label.
_MAX_BLOCK_MARGINS = 2_000_000
_LBFGS_HISTORY_SIZE = 10

# Stop once this many consecutive losses differ by at most the tolerance, relative to the initial loss.
_CONVERGENCE_WINDOW = 20

# A feature with variance below this is constant (present in every example), up to rounding error.
_MIN_VARIANCE = 1e-12

# Strong Wolfe constants: C1 for the sufficient decrease condition, C2 for the curvature condition.
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_STEP_GROWTH_FACTOR = 1.5
_MAX_LINE_SEARCH_TRIALS = 20


class _OptimizerState(NamedTuple):
    """Persisted slices, their loss, and the Gram matrix of their steps, gradient differences and current gradient."""

    slices: RDD
    loss: float
    products: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def get_num_outputs(label_count: int) -> int:
    """Return the number of coefficients per feature. Binary models need one, as the first label is the reference."""
    return 1 if label_count == 2 else label_count


def fit(
    examples: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> tuple[Column, int]:
    """Fit the model and return class probabilities for the sparse vector ``features``, and the iteration count.

    ``label`` values must be consecutive integers from 0. Minimizes the mean log loss weighted by ``weight``, plus
    ``penalty`` / 2 times the squared L2 norm of the coefficients. Coefficients are collected once, at the end.
    """
    get_shared_folder(examples.sparkSession)
    label_stats = examples.groupBy("label").agg(
        F.count("*"), F.sum("weight"), F.sum(F.col("weight") ** 2)
    )
    _, counts, weights, squared_weights = np.array(
        sorted(label_stats.collect()), float
    ).T
    label_count = len(weights)
    total_weight = float(weights.sum())
    max_rows = min(MAX_BLOCK_ROWS, _MAX_BLOCK_MARGINS // label_count + 1)
    num_blocks = choose_num_blocks(
        examples.sparkSession.sparkContext, int(counts.sum()), max_rows
    )
    indices = F.unwrap_udt("features")["indices"]
    weighted = examples.select(
        F.array_append(indices, INTERCEPT_INDEX),
        "label",
        F.col("weight") / total_weight,
    )
    blocks = build_sparse_blocks(weighted, num_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    intercepts = (
        np.diff(np.log(weights))
        if label_count == 2
        else np.log1p(weights) - np.log1p(weights).mean()
    )
    evaluate = partial(
        _compute_loss_and_gradient, blocks=blocks, label_count=label_count
    )
    state = evaluate(
        _init_coefficient_slices(
            blocks, penalty, intercepts, 1 - squared_weights.sum() / total_weight**2
        )
    )
    losses = [state.loss]
    while len(losses) <= max_iterations and not _has_converged(
        state, losses, tolerance
    ):
        next_state = _line_search(
            state, partial(evaluate, checkpoint=len(losses) % STEPS_PER_CHECKPOINT == 0)
        )
        if next_state is None:
            break
        state.slices.unpersist()
        state = next_state
        losses.append(state.loss)

    predict = _build_predictor(state.slices, label_count)
    state.slices.unpersist()
    blocks.unpersist()
    return predict(indices), len(losses) - 1


def _has_converged(
    state: _OptimizerState, losses: list[float], tolerance: float
) -> bool:
    is_stalled = (
        len(losses) > _CONVERGENCE_WINDOW
        and losses[-_CONVERGENCE_WINDOW] - state.loss <= tolerance * losses[0]
    )
    return is_stalled or state.products[-1, -1] ** 0.5 <= tolerance * state.loss


def _init_coefficient_slices(
    blocks: RDD, penalty: float, intercepts: np.ndarray, bias_correction: float
) -> RDD:
    """Initialize the coefficient slices, keyed by slice ID.

    ``point`` holds one row of standardized coefficients per output, all zero except for the intercepts.
    ``places`` maps each block ID to the positions of that block's features in the slice.
    """

    def compute_feature_sums(keyed_block):
        block_id, block = keyed_block
        weight_sums = np.bincount(
            block.columns, np.repeat(block.weights, block.lengths)
        )
        chunks = zip(
            np.split(block.features, block.cuts), np.split(weight_sums, block.cuts)
        )
        return [(slice_id, (block_id, *chunk)) for slice_id, chunk in enumerate(chunks)]

    def init_slice(chunks):
        block_ids, block_features, weight_sums = zip(
            *sorted(chunks, key=lambda chunk: chunk[0])
        )
        features, inverse = np.unique(
            np.concatenate(block_features), return_inverse=True
        )
        is_intercept = features == INTERCEPT_INDEX
        means = np.bincount(inverse, np.concatenate(weight_sums)) * ~is_intercept
        variances = np.where(is_intercept, 1.0, means * (1 - means) / bias_correction)
        return SimpleNamespace(
            features=features,
            places={
                block_id: np.searchsorted(features, ids)
                for block_id, ids in zip(block_ids, block_features)
            },
            penalties=penalty * ~is_intercept,
            means=means,
            scales=np.where(variances > _MIN_VARIANCE, variances, np.inf) ** -0.5,
            point=np.outer(intercepts, is_intercept),
            steps=[],
            changes=[],
        )

    return (
        blocks.flatMap(compute_feature_sums)
        .groupByKey(blocks.getNumPartitions())
        .mapValues(init_slice)
    )


def _compute_loss_and_gradient(
    slices: RDD, blocks: RDD, label_count: int, checkpoint: bool = False
) -> _OptimizerState:
    """Compute the loss and each slice's ``gradient`` at the current coefficients, in one pass over the blocks."""
    num_blocks = blocks.getNumPartitions()
    num_outputs = get_num_outputs(label_count)

    def scatter(keyed_slice):
        slice_id, slice_ = keyed_slice
        coefficients = slice_.point * slice_.scales
        offset = coefficients @ slice_.means
        return [
            (block_id, (slice_id, coefficients[:, indices], offset))
            for block_id, indices in slice_.places.items()
        ]

    def evaluate_block(grouped):
        block_id, ([block], chunks) = grouped
        _, coefficients, offsets = zip(*sorted(chunks, key=lambda chunk: chunk[0]))
        row_starts = block.lengths.cumsum() - block.lengths
        margins = np.zeros((label_count, len(row_starts)))
        margins[-num_outputs:] = [
            np.add.reduceat(row[block.columns], row_starts)
            for row in np.hstack(coefficients)
        ]
        margins[-num_outputs:] -= sum(offsets)[:, None]
        log_probs = margins - np.logaddexp.reduce(margins)
        one_hot = np.arange(label_count)[:, None] == block.labels
        errors = ((np.exp(log_probs) - one_hot) * block.weights)[-num_outputs:]
        grad = np.array(
            [
                np.bincount(block.columns, np.repeat(row, block.lengths))
                for row in errors
            ]
        )
        totals = errors.sum(axis=1), -(log_probs * block.weights)[one_hot].sum()
        return [
            (slice_id, (block_id, chunk, *totals))
            for slice_id, chunk in enumerate(np.hsplit(grad, block.cuts))
        ]

    def combine(grouped):
        [slice_], chunks = grouped
        block_ids, partial_gradients, errors, losses = zip(
            *sorted(chunks, key=lambda chunk: chunk[0])
        )
        coefficients = slice_.point * slice_.scales
        gradient = slice_.penalties * coefficients - np.outer(sum(errors), slice_.means)
        for block_id, chunk in zip(block_ids, partial_gradients):
            gradient[:, slice_.places[block_id]] += chunk
        gradient *= slice_.scales
        updates = {
            "gradient": gradient,
            "changes": (
                [*slice_.changes, gradient - slice_.gradient][-_LBFGS_HISTORY_SIZE:]
                if slice_.steps
                else []
            ),
            "loss": sum(losses) / num_blocks
            + np.sum(slice_.penalties * coefficients**2) / 2,
        }
        return SimpleNamespace(**vars(slice_) | updates)

    def summarize(slice_):
        vectors = np.array(
            [
                vector.ravel()
                for vector in (*slice_.steps, *slice_.changes, slice_.gradient)
            ]
        )
        return slice_.loss, vectors @ vectors.T

    partials = blocks.cogroup(
        slices.flatMap(scatter).partitionBy(num_blocks), num_blocks
    ).flatMap(evaluate_block)
    cached = (
        slices.cogroup(partials.partitionBy(num_blocks), num_blocks)
        .mapValues(combine)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if checkpoint:
        cached.checkpoint()
    return _OptimizerState(
        cached, *map(sum, zip(*cached.values().map(summarize).collect()))
    )


def _line_search(
    state: _OptimizerState, evaluate: Callable[[RDD], _OptimizerState]
) -> _OptimizerState | None:
    """Return the next state satisfying the strong Wolfe conditions, or None if rounding error prevents progress."""
    direction = _compute_descent_direction(state.products)
    low = initial = _LineSearchTrial(0.0, state.loss, state.products[-1] @ direction)
    high = None
    step_size = 1.0 if len(direction) > 1 else state.products[-1, -1] ** -0.5
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        candidate = evaluate(_apply_step(state.slices, step_size * direction))
        last_step_index = len(candidate.products) // 2 - 1
        trial = _LineSearchTrial(
            step_size,
            candidate.loss,
            candidate.products[-1, last_step_index] / step_size,
        )
        if (
            trial.loss > initial.loss + _WOLFE_C1 * step_size * initial.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(initial.slope):
            return candidate
        else:
            has_overshot = trial.slope * (high.length - low.length if high else 1) >= 0
            low, high = trial, low if has_overshot else high
        candidate.slices.unpersist()
        step_size = (
            _interpolate_step_size(*sorted([low, high]))
            if high
            else _STEP_GROWTH_FACTOR * step_size
        )
    return None


def _compute_descent_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion.

    Returns the weights of a linear combination of the stored steps, gradient differences and current gradient.
    """
    history_size = len(gram) // 2
    weights = np.r_[np.zeros(2 * history_size), -1.0]
    alphas = np.zeros(history_size)
    for i in reversed(range(history_size)):
        alphas[i] = gram[i] @ weights / gram[i, history_size + i]
        weights[history_size + i] -= alphas[i]
    if history_size:
        weights *= gram[history_size - 1, -2] / gram[-2, -2]
    for i in range(history_size):
        weights[i] += (
            alphas[i] - gram[history_size + i] @ weights / gram[i, history_size + i]
        )
    return weights


def _interpolate_step_size(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolating two trials, at least 10% of the interval from either end."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = max(d1**2 - left.slope * right.slope, 0) ** 0.5
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _apply_step(slices: RDD, weights: np.ndarray) -> RDD:
    def update_slice(slice_):
        step = sum(
            weight * vec
            for weight, vec in zip(
                weights, (*slice_.steps, *slice_.changes, slice_.gradient)
            )
        )
        updates = {
            "point": slice_.point + step,
            "steps": [*slice_.steps, step][-_LBFGS_HISTORY_SIZE:],
        }
        return SimpleNamespace(**vars(slice_) | updates)

    return slices.mapValues(update_slice)


def _build_predictor(slices: RDD, label_count: int) -> Callable[[Column], Column]:
    """Build a UDF that maps a row's feature indices to its class probabilities."""
    fitted = (
        slices.values()
        .map(
            lambda slice_: (slice_.features, slice_.means, slice_.point * slice_.scales)
        )
        .collect()
    )
    features, means, coefficients = map(np.hstack, zip(*fitted))
    coefficients = np.pad(coefficients, [(label_count - len(coefficients), 0), (0, 0)])
    order = np.argsort(features)
    intercepts = coefficients[:, order[0]] - coefficients @ means
    model = slices.context.broadcast((features[order], coefficients[:, order]))

    @F.arrow_udf("array<double>")
    def predict(rows: pa.Array) -> pa.Array:
        (known_ids, coefs), feature_ids = model.value, rows.flatten().to_numpy()
        pos = np.searchsorted(known_ids, feature_ids)
        is_known = known_ids.take(pos, mode="clip") == feature_ids
        row_ids = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())[
            is_known
        ]
        sums = [
            np.bincount(row_ids, label_coefs, len(rows))
            for label_coefs in coefs[:, pos[is_known]]
        ]
        margins = intercepts + np.column_stack(sums)
        probabilities = np.exp(
            margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * label_count,
            probabilities.ravel(),
        )

    return predict
