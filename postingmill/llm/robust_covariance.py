"""Minimum covariance determinant (MCD) estimates for any number of groups of any size, using only Spark built-ins.

A concentration step (C-step) keeps the fraction of a group's points closest to the current estimate and refits on
them, which lowers the determinant. Each step is implemented as an aggregation: it sums the points' moments in
narrow distance bins, then selects bins in ascending order, giving the last one a fractional weight. A group's
points are therefore never collected or sorted, and tied points get equal weight.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingmill.operators.broadcasting import fits_broadcast, disable_broadcast
from postingmill.operators.skew import estimate_salt_buckets, salted_join
from postingmill.workspace import materialize

_RINGS_PER_LOG_UNIT = 32
_POINTS_PER_TASK = 100_000
_REWEIGHTING_SHARE = 0.975
_STARTS = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RobustCovariance:
    """Per-group MCD estimator of location and covariance.

    ``floors`` holds one standard deviation per dimension, whose square is added to the covariance diagonal. This
    keeps the matrix invertible when a feature is constant across most points. ``support`` is the fraction of
    points used for each fit. Iteration stops when no log determinant decreases by more than ``tolerance``, or
    after ``max_steps``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or min(self.floors) <= 0 or self.max_steps < 1:
            raise ValueError(
                "Need 0.5 <= support < 1, positive floors and at least one step."
            )

    def with_distances(
        self, df: DataFrame, identity: str | None = None, leeway: str | None = None
    ) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` of each array ``x`` under the estimate for its ``group``.

        Rows with a null ``x`` are excluded from the fit and get a null distance. ``df`` is scanned once per step,
        so materialize it first. C-steps run from two initial estimates: the sample moments and the medians. The
        result with the smaller determinant is then reweighted once by refitting on all of its inliers.

        Equal points in a group that also match on the ``identity`` column are deduplicated for fitting, but every
        row still gets a distance. ``leeway`` names an array column of factors that scale each floor when computing
        that row's distance. It does not affect the fitted center or spread.
        """
        points = df.filter(F.isnotnull("x"))
        if identity:
            points = materialize(
                points.select("group", identity, "x").distinct().drop(identity)
            )
        points = points.select("group", "x")
        num_points, num_groups = points.agg(
            F.count("*"), F.count_distinct("group")
        ).first()
        num_partitions = num_points // _POINTS_PER_TASK + 1
        points = points.coalesce(num_partitions)
        join_by_group = self._joiner(df, num_groups)

        estimates = materialize(self._starts(points).coalesce(num_partitions))
        for _ in range(self.max_steps):
            estimates = materialize(
                self._concentrate(join_by_group(points, estimates)).coalesce(
                    num_partitions
                )
            )
            if estimates.filter(
                F.col("previous") - F.col("log_det") > self.tolerance
            ).isEmpty():
                break
        else:
            _log.warning(
                "Some robust estimates were still improving after %d steps.",
                self.max_steps,
            )

        best_fit = F.min_by(
            F.struct("center", "precision"), F.struct("log_det", "start")
        )
        best_df = (
            estimates.groupBy("group")
            .agg(best_fit.alias("best"))
            .select("group", "best.*")
            .coalesce(num_partitions)
        )
        cutoff = chi_square_quantile(_REWEIGHTING_SHARE, len(self.floors))
        sums = (
            join_by_group(points, best_df)
            .filter(self._distance() <= cutoff)
            .groupBy("group")
            .agg(*self._sums())
        )
        joined_df = join_by_group(df, materialize(sums.coalesce(num_partitions)))
        reweighted_df = self._estimate(
            joined_df, self._consistency(_REWEIGHTING_SHARE), *df.columns, leeway=leeway
        )
        return reweighted_df.select(*df.columns, self._distance().alias("distance"))

    def _joiner(
        self, df: DataFrame, num_groups: int
    ) -> Callable[[DataFrame, DataFrame], DataFrame]:
        estimate_bytes = 8 * (len(self.floors) + 2) ** 2
        if fits_broadcast(df.sparkSession, num_groups * _STARTS * estimate_bytes):
            return lambda points, estimates: points.join(
                F.broadcast(estimates), "group", "left"
            )
        salt_buckets = estimate_salt_buckets(df, ["group"])
        return lambda points, estimates: salted_join(
            points, disable_broadcast(estimates), ["group"], salt_buckets, "left"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        # Round to a tenth of the floor to limit the distinct values the exact median keeps in memory.
        units = [floor / 10 for floor in self.floors]
        medians = [
            F.median(F.rint(F.col("x")[i] / unit)) * unit
            for i, unit in enumerate(units)
        ]
        sums = points.groupBy("group").agg(
            *self._sums(), F.array(*medians).alias("medians")
        )
        ndim = len(self.floors)
        diagonal = F.lit(
            [(i == j) / self.floors[i] ** 2 for i in range(ndim) for j in range(ndim)]
        )
        initial_fits = F.array(
            F.struct("center", "precision"),
            F.struct(F.col("medians").alias("center"), diagonal.alias("precision")),
        )
        exploded_df = self._estimate(sums, 1.0, "group", "medians").select(
            "group", F.posexplode(initial_fits)
        )
        return exploded_df.select(
            "group",
            F.col("pos").alias("start"),
            "col.*",
            F.lit(math.inf).alias("log_det"),
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        fit_keys = ["group", "start", "previous"]
        distance_bin = F.floor(F.log1p(self._distance()) * _RINGS_PER_LOG_UNIT).alias(
            "ring"
        )
        bins_df = (
            points.withColumn("previous", F.col("log_det"))
            .groupBy(*fit_keys, distance_bin)
            .agg(*self._sums())
        )
        fit_window = Window.partitionBy("group", "start")
        num_closer = F.sum("n").over(fit_window.orderBy("ring")) - F.col("n")
        num_remaining = F.ceil(F.sum("n").over(fit_window) * self.support) - num_closer
        support_df = bins_df.withColumn(
            "weight", F.least(num_remaining / F.col("n"), F.lit(1.0))
        ).filter("weight > 0")
        sums = support_df.groupBy(*fit_keys).agg(
            *(F.expr(f"sum(weight * {name}) AS {name}") for name in self._moments())
        )
        return self._estimate(sums, self._consistency(self.support), *fit_keys)

    def _moments(self) -> dict[str, str]:
        dimensions = range(len(self.floors))
        products = {
            f"s{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(dimensions, 2)
        }
        return {"n": "1D", **{f"s{i}": f"x[{i}]" for i in dimensions}, **products}

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _estimate(
        self, sums: DataFrame, scale: float, *keep_cols: str, leeway: str | None = None
    ) -> DataFrame:
        """Compute ``center``, ``precision`` (flattened inverse covariance) and covariance ``log_det`` from moments."""
        ndim = len(self.floors)
        center_sql = ", ".join(f"s{i} / n" for i in range(ndim))
        floors = [
            f"{floor}D * {leeway}[{i}]" if leeway else f"{floor}D"
            for i, floor in enumerate(self.floors)
        ]
        covariance_sql = ", ".join(
            f"{scale}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + pow({floors[i] if i == j else 0}, 2)"
            for i in range(ndim)
            for j in range(ndim)
        )
        # In-place Gauss-Jordan elimination. The determinant is the product of the pivots.
        row = f"int(at div {ndim})"
        column = f"at % {ndim}"
        pivot = f"m.precision[k * {ndim + 1}]"
        inverse_sql = f"""
            aggregate(
                sequence(0, {ndim - 1}),
                named_struct('precision', array({covariance_sql}), 'log_det', 0D),
                (m, k) -> named_struct(
                    'precision', transform(m.precision, (cell, at) -> CASE
                        WHEN {row} = k THEN if({column} = k, 1, cell) / {pivot}
                        WHEN {column} = k THEN -cell / {pivot}
                        ELSE cell - m.precision[{row} * {ndim} + k] * m.precision[k * {ndim} + {column}] / {pivot}
                    END),
                    'log_det', m.log_det + ln({pivot})))"""
        return sums.selectExpr(
            *keep_cols,
            f"array({center_sql}) AS center",
            f"inline(array({inverse_sql}))",
        )

    def _distance(self) -> Column:
        ndim = len(self.floors)
        terms = (
            f"{1 + (i != j)} * precision[{i * ndim + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
            for i, j in combinations_with_replacement(range(ndim), 2)
        )
        return F.expr(" + ".join(terms))

    def _consistency(self, fraction: float) -> float:
        """Return the covariance correction factor for a normal distribution truncated to its central ``fraction``."""
        ndim = len(self.floors)
        return fraction / _chi_square_cdf(chi_square_quantile(fraction, ndim), ndim + 2)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom, found by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    half_x = x / 2
    powers = (dof / 2 + k for k in range(int(x) + 60))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )
