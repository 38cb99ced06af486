"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A text's strength is linear in its features, and the probability of preferring one text to another is the sigmoid of
their strength difference. Fitting the weights therefore reduces to logistic regression on pairwise feature
differences. Preferences only determine the ranking, so the decision threshold is a quantile of the corpus's strengths.
"""

import math
import operator
import string

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingmill.llm.corpus import utf8_bytes
from postingmill.llm.tasks import map_rows
from postingmill.operators.skew import broadcast_or_lookup
from postingmill.workspace import materialize

_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<>|~^=+_\\{}[]",
    "\n",
]
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES],
    dtype=np.float64,
)
_SHORT_WORD_BYTES = 3

_PAIRS_PER_DOCUMENT = 8
_PRIOR_PAIRS = 1.0
_NEWTON_STEPS = 50
_QUANTILES = 1_000


def extract_text_features(data: bytes) -> np.ndarray:
    """Return log word count, log mean word length, and byte-class, short-word and repetition ratios (raw and sqrt)."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    ratios = np.array(
        [
            *_BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / max(len(data), 1),
            np.count_nonzero(lengths == 1) / n_words,
            np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
            (len(words) - len(set(words))) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
    )
    return np.concatenate(
        [
            [math.log(n_words) / 10, math.log1p(lengths.sum() / n_words)],
            ratios,
            np.sqrt(ratios),
        ]
    )


def build_preference_pairs(labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Build (``winner``, ``loser``) id pairs from ``doc_id`` and a binary ``quality`` label.

    Up to ``max_examples`` documents per class are sampled by hash and numbered. Each document in the larger class is
    paired with the next few in the smaller class, wrapping around, so the number of pairs grows only linearly.
    """
    class_samples = []
    for quality, name in ((1, "winner"), (0, "loser")):
        ids = (
            _get_consistent_labels(labels)
            .where(F.col("quality") == quality)
            .select(F.col("doc_id").alias(name))
        )
        row_index = F.row_number().over(Window.orderBy(F.xxhash64(name))) - 1
        class_samples.append(
            materialize(
                _bounded_sample(ids, max_examples).withColumn("seat", row_index)
            )
        )
    (n_minority, minority), (_, majority) = sorted(
        ((df.count(), df) for df in class_samples), key=operator.itemgetter(0)
    )
    join_keys = F.array(
        *(
            (F.col("seat") + offset) % max(n_minority, 1)
            for offset in range(_PAIRS_PER_DOCUMENT)
        )
    )
    return (
        majority.withColumn("seat", F.explode(F.array_distinct(join_keys)))
        .join(minority, "seat")
        .select("winner", "loser")
    )


def rank_documents(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 160_000
) -> DataFrame:
    """Fit the model on up to ``max_pairs`` preferences and return each row's ``doc_id`` and ``strength``.

    Strength depends only on the full ``text``, so identical texts tie. Null text is treated as empty. Each input row
    produces one output row. Pairs with a null or unknown id are skipped, and features of duplicate ids are averaged
    for training. With no pairs, all strengths are 0. Other columns are ignored, and empty input produces empty output.
    """

    def featurize(rows):
        return (
            (doc_id, extract_text_features(data).astype(np.float32))
            for doc_id, data in rows
        )

    n_features = len(extract_text_features(b""))
    texts = docs.select("doc_id", utf8_bytes().alias("data"))
    features = materialize(map_rows(texts, featurize, "doc_id long, x array<float>"))
    pairs = preferences.select(
        F.col("winner").cast("long"), F.col("loser").cast("long")
    ).dropna()
    pairs = materialize(_bounded_sample(pairs, max_pairs))
    paired_ids = materialize(
        pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id")).distinct()
    )
    examples = (
        broadcast_or_lookup(features, paired_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(*(F.avg(F.col("x")[i]).alias(f"x{i}") for i in range(n_features)))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )
    winners, losers = (
        examples.reindex(ids.to_numpy()).to_numpy() for ids in pairs.toArrow().columns
    )
    differences = winners - losers
    weights = fit_bradley_terry(differences[~np.isnan(differences[:, 0])])
    strength = F.expr(
        " + ".join(f"x[{i}] * {weight}D" for i, weight in enumerate(weights.round(9)))
    )
    return features.select("doc_id", strength.alias("strength"))


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to winner-minus-loser features using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + _PRIOR_PAIRS * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        hessian = (
            differences.T * (residuals * (1 - residuals))
        ) @ differences + _PRIOR_PAIRS * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, differences.T @ residuals - _PRIOR_PAIRS * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    score_cutoff: float = 0.7,
    max_examples: int = 20_000,
) -> DataFrame:
    """Run :func:`rank_documents` on pairs built from ``labels`` and add a 0-1 ``score`` that increases with strength.

    Documents at or above the ``reject_share`` quantile of all strengths score at least ``score_cutoff`` and have
    ``predicted`` set to 1. By default, the quantile is chosen to minimize misclassified labels. Null and conflicting
    labels are ignored. If either class has no labels, every document scores ``score_cutoff``.
    """
    ranked = rank_documents(
        docs,
        build_preference_pairs(labels, max_examples),
        max_examples * _PAIRS_PER_DOCUMENT,
    )
    probabilities = (
        [step / _QUANTILES for step in range(_QUANTILES + 1)]
        if reject_share is None
        else [reject_share]
    )
    quantiles = ranked.agg(
        F.percentile_approx("strength", probabilities, 10 * _QUANTILES)
    ).first()[0] or [0.0]
    threshold = _find_best_threshold(
        ranked, _get_consistent_labels(labels), sorted(set(quantiles))
    )
    # Sigmoid, rearranged to return exactly score_cutoff at the threshold.
    score = score_cutoff / (
        1 + (1 - score_cutoff) * F.expm1(threshold - F.col("strength"))
    )
    return ranked.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= score_cutoff).cast("int")
    )


def _find_best_threshold(
    ranked: DataFrame, labels: DataFrame, candidates: list[float]
) -> float:
    """Return the threshold that misclassifies the fewest labelled documents, or the midpoint of a tied range."""
    if len(candidates) == 1:
        return candidates[0]
    # Binary search for the last candidate that is less than or equal to the strength.
    steps = F.lit([2**power for power in reversed(range(len(candidates).bit_length()))])
    thresholds = F.expr(
        f"array({', '.join(f'{candidate}D' for candidate in candidates)})"
    )
    bucket = F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(thresholds, i + step) <= F.col("strength"), i + step
        ).otherwise(i),
    )
    strengths = ranked.groupBy("doc_id").agg(F.avg("strength").alias("strength"))
    net_counts = (
        strengths.join(labels, "doc_id")
        .groupBy(bucket.alias("at"))
        .agg(F.sum(2 * F.col("quality") - 1))
    )
    error_deltas = np.zeros(len(candidates) + 1)
    for index, net_count in net_counts.collect():
        error_deltas[index + 1] = net_count
    errors = np.cumsum(error_deltas[:-1])
    first = last = int(errors.argmin())
    while last + 1 < len(errors) and errors[last + 1] == errors[first]:
        last += 1
    return (candidates[max(first - 1, 0)] + candidates[last]) / 2


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by ``doc_id``, dropping ids with conflicting labels."""
    valid_labels = labels.where(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    return (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )


def _bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by hash, filtering out most other rows before the single-partition limit."""
    sort_key = F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1)))
    return df.where(sort_key < 2 * limit).orderBy(sort_key, *df.columns).limit(limit)
