"""Distributed ridge regression for binary feature spaces too large to collect on every iteration.

Examples are partitioned into blocks and coefficients into slices. Each preconditioned conjugate gradient iteration
shuffles to each block the values for its own features, shuffles the partial sums back, and collects four dot products.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingmill.models.blocks import (
    INTERCEPT_INDEX,
    STEPS_PER_CHECKPOINT,
    choose_num_blocks,
    build_sparse_blocks,
)
from postingmill.workspace import get_shared_folder

# Stop once the total improvement over this many iterations is within the tolerance, relative to the initial loss.
_CONVERGENCE_WINDOW = 20


def fit(
    examples: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> tuple[Column, int]:
    """Fit the model and return the prediction for the sparse vector ``features``, and the iteration count.

    Minimizes the sum of squared errors on ``label`` weighted by ``weight``, plus ``penalty`` times the squared
    L2 norm of the coefficients. Coefficients are collected once, at the end.
    """
    get_shared_folder(examples.sparkSession)
    sc = examples.sparkSession.sparkContext
    moments = (F.sum(F.col("weight") * F.col("label") ** power) for power in range(3))
    num_rows, total_weight, label_sum, sum_of_squares = examples.agg(
        F.count("*"), *moments
    ).first()
    mean = label_sum / total_weight
    num_blocks = choose_num_blocks(sc, num_rows)
    indices = F.unwrap_udt("features")["indices"]
    centered = examples.select(
        F.array_append(indices, INTERCEPT_INDEX), F.col("label") - mean, "weight"
    )
    blocks = build_sparse_blocks(centered, num_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    cached = slices = _init_coefficient_slices(blocks, num_blocks, penalty).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    improvements = []
    min_improvement = tolerance * (sum_of_squares - label_sum * mean)
    for iteration in range(1, max_iterations + 1):
        previous = cached
        cached = _with_matrix_vector_products(slices, blocks, num_blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            cached.checkpoint()
        slices, improvement = _conjugate_gradient_step(cached)
        previous.unpersist()
        improvements.append(improvement)
        if (
            improvement <= tolerance * min_improvement
            or sum(improvements[-_CONVERGENCE_WINDOW:]) <= min_improvement
        ):
            break

    fitted = (
        slices.values()
        .map(lambda slice_: (slice_.features, slice_.coefficients))
        .collect()
    )
    cached.unpersist()
    blocks.unpersist()
    features, coefficients = map(np.concatenate, zip(*fitted))
    order = np.argsort(features)
    model = sc.broadcast((features[order], coefficients[order]))

    @F.arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        (known_ids, coefs), feature_ids = model.value, rows.flatten().to_numpy()
        pos = np.searchsorted(known_ids, feature_ids).clip(max=len(known_ids) - 1)
        row_ids = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        return pa.array(
            mean
            + coefs[0]
            + np.bincount(
                row_ids, coefs[pos] * (known_ids[pos] == feature_ids), len(rows)
            )
        )

    return predict(indices), len(improvements)


def _init_coefficient_slices(blocks: RDD, num_blocks: int, penalty: float) -> RDD:
    """Initialize all-zero coefficient slices, keyed by slice ID.

    ``places`` maps each block ID to the positions of that block's features in the slice.
    """

    def compute_feature_sums(keyed_block):
        block_id, block = keyed_block
        row_values = (block.weights, block.weights * block.labels)
        feature_sums = [
            np.bincount(block.columns, np.repeat(values, block.lengths))
            for values in row_values
        ]
        chunks = zip(
            *(
                np.split(values, block.cuts)
                for values in (block.features, *feature_sums)
            )
        )
        return [(slice_id, (block_id, *chunk)) for slice_id, chunk in enumerate(chunks)]

    def init_slice(chunks):
        block_ids, block_features, weight_sums, label_sums = zip(
            *sorted(chunks, key=lambda chunk: chunk[0])
        )
        features, inverse = np.unique(
            np.concatenate(block_features), return_inverse=True
        )
        penalties = penalty * (features != INTERCEPT_INDEX)
        diagonal = np.bincount(inverse, np.concatenate(weight_sums)) + penalties
        residual = np.bincount(inverse, np.concatenate(label_sums))
        return SimpleNamespace(
            features=features,
            places={
                block_id: np.searchsorted(features, ids)
                for block_id, ids in zip(block_ids, block_features)
            },
            penalties=penalties,
            diagonal=diagonal,
            coefficients=np.zeros(len(features)),
            residual=residual,
            direction=residual / diagonal,
        )

    return (
        blocks.flatMap(compute_feature_sums)
        .groupByKey(num_blocks)
        .mapValues(init_slice)
    )


def _with_matrix_vector_products(slices: RDD, blocks: RDD, num_blocks: int) -> RDD:
    """Multiply the normal equations matrix by the search ``direction`` and store it as each slice's ``product``."""

    def scatter(keyed_slice):
        slice_id, slice_ = keyed_slice
        return [
            (block_id, (slice_id, slice_.direction[indices]))
            for block_id, indices in slice_.places.items()
        ]

    def multiply_block(grouped):
        block_id, ([block], chunks) = grouped
        direction = np.concatenate(
            [chunk for _, chunk in sorted(chunks, key=lambda chunk: chunk[0])]
        )
        row_sums = block.weights * np.add.reduceat(
            direction[block.columns], block.lengths.cumsum() - block.lengths
        )
        feature_sums = np.bincount(block.columns, np.repeat(row_sums, block.lengths))
        return [
            (slice_id, (block_id, chunk))
            for slice_id, chunk in enumerate(np.split(feature_sums, block.cuts))
        ]

    def combine(grouped):
        [slice_], chunks = grouped
        product = slice_.penalties * slice_.direction
        for block_id, chunk in sorted(chunks, key=lambda chunk: chunk[0]):
            product[slice_.places[block_id]] += chunk
        return SimpleNamespace(**vars(slice_) | {"product": product})

    partials = blocks.cogroup(
        slices.flatMap(scatter).partitionBy(num_blocks), num_blocks
    ).flatMap(multiply_block)
    return slices.cogroup(partials.partitionBy(num_blocks), num_blocks).mapValues(
        combine
    )


def _conjugate_gradient_step(slices: RDD) -> tuple[RDD, float]:
    """Take the optimal step along the search direction and return the updated slices and the loss reduction."""

    def compute_dot_products(slice_):
        residual = slice_.residual
        product = slice_.product
        scaled = residual / slice_.diagonal
        return [
            slice_.direction @ product,
            scaled @ residual,
            scaled @ product,
            product / slice_.diagonal @ product,
        ]

    curvature, residual_sq, cross_term, product_sq = np.sum(
        slices.values().map(compute_dot_products).collect(), axis=0
    )
    if residual_sq <= 0 or curvature <= 0:
        return slices, 0.0
    step_size = residual_sq / curvature
    beta = (
        residual_sq - 2 * step_size * cross_term + step_size**2 * product_sq
    ) / residual_sq

    def update_slice(slice_):
        residual = slice_.residual - step_size * slice_.product
        updates = {
            "coefficients": slice_.coefficients + step_size * slice_.direction,
            "residual": residual,
            "direction": residual / slice_.diagonal + beta * slice_.direction,
        }
        return SimpleNamespace(**vars(slice_) | updates)

    return slices.mapValues(update_slice), step_size * residual_sq
