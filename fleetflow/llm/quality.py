"""Score text quality with regularised quadratic discriminant analysis.

Each text is represented by a few statistics that apply to any space-delimited language, transformed
to be roughly normal. Each class is a Gaussian over them, whose covariance is shrunk towards the
pooled covariance and towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989).
Fitting is one aggregation over all labelled rows, and scoring is a column expression.

Labelled data rarely includes random-letter strings, which differ from typical text only in their
letter statistics. They are modelled by a third, low-quality Gaussian: a copy of the high-quality
class with its mean shifted to the letter statistics of random text.
"""

import math
from dataclasses import dataclass
from operator import eq
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

SCORE_THRESHOLD = 0.3
NUM_FOLDS = 5
POOLED_SHRINKAGE = 0.05
DIAGONAL_SHRINKAGE = 0.05
NOISE_PRIOR_RATIO = 0.01
# Ratios are smoothed with a pseudo-count of this many typical words, of this many bytes each, so
# that very short texts get typical values instead of extreme ones.
PRIOR_WORDS = 20
PRIOR_WORD_BYTES = 5
# Smoothing for the letters A to Z: pseudo-count, vowel ratio and index of coincidence (the
# probability that two letters are equal). This gives texts in other scripts typical values.
PRIOR_LETTERS = 10
PRIOR_VOWEL_SHARE = 0.4
PRIOR_COINCIDENCE = 0.08

UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
DIGIT_BYTES = b"0123456789"
SYMBOL_BYTES = b"!#$%&*+<=>@[\\]^_`{|}~"
VOWEL_INDICES = [letter - ord("a") for letter in b"aeiou"]
STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "shouted_words",
    "words_ending_in_symbols",
    "words_without_letters",
    "words_said_twice",
    "repeated_word_pairs",
    "vowels",
    "equal_letters",
    "word_length",
    "length",
)
# Per letter statistic: its value for random letters, and its standard deviation across languages.
LETTER_STATISTICS = {
    "vowels": (math.asin(math.sqrt(5 / 26)), 0.05),
    "equal_letters": (math.log(1 / 26), 0.2),
}


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out fold's labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    document_stats = reliable_checkpoint(
        documents.select(
            "doc_id",
            is_held_out(F.col("doc_id")).alias("held_out"),
            text_statistics(F.col("text")).alias("statistics"),
        )
    )
    model = fit_discriminant(
        document_stats.filter(~F.col("held_out")).join(labels, "doc_id")
    )
    return document_stats.select(
        "doc_id", "held_out", model.score(F.col("statistics")).alias("score")
    ).withColumn("predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fold held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS == 0


def text_statistics(text: Column) -> Column:
    """Compute the transformed ``STATISTICS`` of each text, without truncation.

    The result is null if the text is null or has no words.
    """

    @F.arrow_udf("array<double>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        rows = [_compute_statistics(text.as_py() or b"") for text in texts]
        return pa.array(rows, pa.list_(pa.float64()))

    # Unless the UDF is nondeterministic, Spark may inline it into every expression that uses it.
    return compute_batch_statistics.asNondeterministic()(text.cast("binary"))


def _compute_statistics(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    joined = b" ".join(words) + b" "
    word_bytes = len(joined) - len(words) + PRIOR_WORDS * PRIOR_WORD_BYTES
    byte_counts = [
        len(text) - len(text.translate(None, char_class))
        for char_class in (UPPERCASE_BYTES, DIGIT_BYTES, SYMBOL_BYTES)
    ]

    byte_values = np.frombuffer(joined, np.uint8)
    last_bytes = byte_values[np.flatnonzero(byte_values == ord(" ")) - 1].tobytes()
    word_counts = [
        sum(map(bytes.isupper, words)),
        len(last_bytes) - len(last_bytes.translate(None, SYMBOL_BYTES)),
        len(words) - len(joined.translate(None, SYMBOL_BYTES + DIGIT_BYTES).split()),
        sum(map(eq, words, words[1:])),
        len(words[1:]) - len(set(zip(words, words[1:]))),
    ]
    ratios = [count / word_bytes for count in byte_counts]
    ratios += [count / (len(words) + PRIOR_WORDS) for count in word_counts]

    histogram = np.bincount(byte_values, minlength=256)
    letter_counts = (
        histogram[ord("a") : ord("z") + 1] + histogram[ord("A") : ord("Z") + 1]
    )
    n_letters = float(letter_counts.sum())
    smoothed_total = n_letters + PRIOR_LETTERS
    ratios.append(
        (letter_counts[VOWEL_INDICES].sum() + PRIOR_LETTERS * PRIOR_VOWEL_SHARE)
        / smoothed_total
    )
    equal_pairs = (
        letter_counts @ (letter_counts - 1)
        + (smoothed_total**2 - n_letters * (n_letters - 1)) * PRIOR_COINCIDENCE
    )
    # The arcsine square root transform stabilises the variance of a proportion.
    return [
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
        math.log(equal_pairs / smoothed_total**2),
        math.log(word_bytes / (len(words) + PRIOR_WORDS)),
        math.log(len(words) + PRIOR_WORDS),
    ]


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the precomputed inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, statistics: Column) -> Column:
        """Return the log density, up to a constant, using the squared Mahalanobis distance."""
        centred = [statistics[i] - mean for i, mean in enumerate(self.mean.tolist())]
        squared_distance = sum(
            sum(weight * value for weight, value in zip(weights[: row + 1], centred))
            ** 2
            for row, weights in enumerate(self.inverse_factor.tolist())
        )
        return (
            float(np.log(self.inverse_factor.diagonal()).sum()) - squared_distance / 2
        )

    def over(self, other: Self, statistics: Column) -> Column:
        """Return the log density ratio to ``other``. Assumes equal covariances, so it is linear."""
        weights = self.inverse_factor.T @ self.inverse_factor @ (self.mean - other.mean)
        dot_product = sum(
            weight * statistics[i] for i, weight in enumerate(weights.tolist())
        )
        return dot_product - float(weights @ (self.mean + other.mean)) / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """The prior log odds of label 1 and, if both had examples, the Gaussians for classes 0 and 1.

    ``noise`` is an extra low-quality class whose prior is ``noise_share`` times that of class 1.
    """

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None
    noise: Gaussian | None = None
    noise_share: float = 0.0

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1. Texts without words have no training value: 0."""
        odds_against = F.lit(math.exp(-self.prior_log_odds))
        if self.classes:
            log_density_0, log_density_1 = (
                gaussian.log_density(statistics) for gaussian in self.classes
            )
            odds_against *= F.exp(log_density_0 - log_density_1)
        if self.noise:
            odds_against += self.noise_share * F.exp(
                self.noise.over(self.classes[1], statistics)
            )
        return F.when(statistics.isNull(), 0.0).otherwise(1 / (1 + odds_against))


def fit_discriminant(
    examples: DataFrame,
    pooled_share: float = POOLED_SHRINKAGE,
    diagonal_share: float = DIAGONAL_SHRINKAGE,
    noise_share: float = NOISE_PRIOR_RATIO,
) -> DiscriminantModel:
    """Fit a Gaussian per class from the ``statistics`` and ``quality`` columns of all rows.

    Rows with null statistics or a label other than 0 or 1 are ignored, as are other columns. Rows
    are not deduplicated. If a class has no examples, the model falls back to the smoothed
    proportion of label 1, which is 0.5 when there are no labels.
    """
    n_stats = len(STATISTICS)
    values = [F.col("statistics")[i] for i in range(n_stats)]
    rows, columns = np.triu_indices(n_stats)
    moments = (
        examples.filter(F.col("quality").isin(0, 1) & F.col("statistics").isNotNull())
        .groupBy("quality")
        .agg(
            F.count("*"),
            F.array(*(F.avg(value) for value in values)),
            F.array(
                *(
                    F.avg(values[row] * values[column])
                    for row, column in zip(rows, columns)
                )
            ),
        )
        .collect()
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_stats))
    covariances = np.zeros((2, n_stats, n_stats))
    for label, count, mean, second_moments in moments:
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return DiscriminantModel(prior_log_odds, None)

    # The diagonal holds each statistic's variance over both classes. This makes the shrinkage
    # scale-invariant and keeps a statistic that is constant within one class from dominating.
    class_priors = counts / counts.sum()
    pooled = np.tensordot(class_priors, covariances, 1)
    diagonal = np.diag(
        pooled.diagonal() + class_priors.prod() * (means[1] - means[0]) ** 2 + 1e-9
    )
    # Add cross-language variance to the letter statistics, or unseen languages would score as noise.
    noise_mean = means[1].copy()
    stddevs = np.zeros(n_stats)
    for name, (random_value, stddev) in (
        LETTER_STATISTICS.items() if noise_share else ()
    ):
        noise_mean[STATISTICS.index(name)], stddevs[STATISTICS.index(name)] = (
            random_value,
            stddev,
        )
    classes = []
    for mean, covariance in zip(means, covariances):
        shrunk = (1 - pooled_share) * covariance + pooled_share * pooled
        shrunk = (
            (1 - diagonal_share) * shrunk
            + diagonal_share * diagonal
            + np.diag(stddevs**2)
        )
        classes.append(Gaussian(mean, np.linalg.inv(np.linalg.cholesky(shrunk))))
    noise = Gaussian(noise_mean, classes[1].inverse_factor) if noise_share else None
    return DiscriminantModel(prior_log_odds, tuple(classes), noise, noise_share)
