"""Sparse row blocks of binary-feature training examples, for solvers that keep their coefficients on the executors.

There are as many coefficient slices as blocks. A feature's slice is its index modulo the number of blocks.
"""

from types import SimpleNamespace

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame

MAX_BLOCK_ROWS = 250_000
STEPS_PER_CHECKPOINT = 10

# The intercept is an extra feature that is present in every row and is not regularized.
INTERCEPT_INDEX = -1

_MIN_BLOCK_ROWS = 100


def choose_num_blocks(
    sc: SparkContext, num_rows: int, max_rows: int = MAX_BLOCK_ROWS
) -> int:
    """Return the number of blocks: one per core, unless that makes blocks too small or too large."""
    return max(
        min(sc.defaultParallelism, num_rows // _MIN_BLOCK_ROWS),
        num_rows // max_rows + 1,
    )


def build_sparse_blocks(examples: DataFrame, num_blocks: int) -> RDD:
    """Pack examples into sparse matrices keyed by block ID.

    A block's ``features`` are sorted by slice, and ``cuts`` holds the offsets of the slice boundaries.
    """

    def build_block(block_id, partition):
        if columns := list(zip(*partition)):
            indices, labels, weights = columns
            features, inverse = np.unique(
                np.concatenate(indices, dtype=np.int32), return_inverse=True
            )
            order = np.argsort(features % num_blocks, kind="stable")
            block = SimpleNamespace(
                features=features[order],
                cuts=np.searchsorted(
                    features[order] % num_blocks, np.arange(1, num_blocks)
                ),
                columns=np.argsort(order).astype(np.int32)[inverse],
                lengths=np.fromiter(map(len, indices), np.int32),
                labels=np.array(labels, float),
                weights=np.array(weights, float),
            )
            yield block_id, block

    return (
        examples.repartition(num_blocks)
        .rdd.mapPartitionsWithIndex(build_block)
        .partitionBy(num_blocks)
    )
