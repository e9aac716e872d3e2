"""Sample the documents most similar to a target corpus using importance resampling.

Word n-grams are hashed into buckets. The bucket counts in the corpus and the target give one array
of log-likelihood ratios, and a document's weight is the sum of its features' entries. Adding Gumbel
noise and taking the top-k scores samples without replacement in proportion to the weights (Xie
et al., "Data Selection for Language Models via Importance Resampling", 2023).

The full corpus is never sorted. A quantile sketch estimates bounds on the cutoff, exact counts on
both sides verify or widen the bounds, and only the rows within them are sorted. Texts are never
shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.ordering import with_global_rank
from fleetflow.session import reliable_checkpoint

NUM_BUCKETS = 10_000
MIN_WORDS = 20
SAMPLE_PERCENT = 10
SEED = 2024
SKETCH_ACCURACY = 10_000
# Log ratios and noise are fixed-point integers, so sums do not depend on the order of addition.
UNITS_PER_NAT = 1000

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

IMPORTANCE_RANKS_SQL = r"""
WITH texts AS (
    SELECT true AS in_corpus, doc_id, text FROM documents
    UNION ALL SELECT false, NULL, text FROM benchmark
), features AS MATERIALIZED (
    SELECT in_corpus, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), word_bytes AS (
    SELECT word, [('0x' || hex(word)[2 * n + 1 : 2 * n + 2])::BIGINT FOR n IN range(strlen(word))]
           AS bytes
    FROM (SELECT DISTINCT word FROM features)
), word_buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        flatten([[byte >> bit & 1 FOR bit IN range(8)] FOR byte IN bytes]),
        lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)), 4294967295
    )) % 10000 AS bucket
    FROM word_bytes
), counts AS (
    SELECT bucket, count(*) FILTER (in_corpus) AS s, count(*) FILTER (NOT in_corpus) AS t
    FROM features JOIN word_buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)::DOUBLE
                                   / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS h
    FROM (SELECT doc_id FROM documents) LEFT JOIN features USING (doc_id)
    LEFT JOIN word_buckets USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, n_features, weight,
           weight + floor(-1000 * ln(-ln((h + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM weights
)
SELECT *, CASE WHEN n_features >= 20 AND 10 * row_number() OVER best_first <= count(*) OVER peers
               THEN row_number() OVER best_first END AS rank
FROM scores
WINDOW peers AS (PARTITION BY n_features >= 20),
       best_first AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)
"""


@dataclass(frozen=True)
class HashedNgramFeaturizer:
    """Hashes all n-grams of up to ``longest_run`` words into buckets using CRC-32."""

    buckets: int = NUM_BUCKETS
    longest_run: int = 1

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket index of each of its n-grams."""
        words = text.translate(WORD_TRANSLATION_TABLE).split()
        higher_order_ngrams = (
            map(b" ".join, zip(*(words[offset:] for offset in range(n))))
            for n in range(2, self.longest_run + 1)
        )
        hashes = np.fromiter(
            map(zlib.crc32, chain(words, *higher_order_ngrams)), np.int64
        )
        return len(words), hashes % self.buckets


class CutoffBounds(NamedTuple):
    """A score range from ``low`` to ``high`` containing a cutoff, and the row count ``above`` it."""

    low: int
    high: int
    above: int


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's weight and score against ``benchmark``, and rank the sampled 10%."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    flagged = resample(documents, target)
    return (
        with_global_rank(flagged.filter(F.col("drawn")), F.desc("score"), "doc_id")
        .unionByName(flagged.filter(~F.col("drawn")), allowMissingColumns=True)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    featurizer: HashedNgramFeaturizer = HashedNgramFeaturizer(),
    seed: int = SEED,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``drawn`` for every
    row. Ties go to the smaller id. The noise is derived from ``seed`` and the id, so the result is
    deterministic.

    A null or empty text has no features and weight 0; texts are never truncated. A row with a null
    id has a null score and is excluded from sampling. Duplicate rows are counted and sampled
    individually. Other columns are ignored. Empty input produces empty output, and an empty target
    favours the buckets that are rare in the corpus.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent}% of the documents")
    log_ratios = compute_log_ratios(
        count_features(documents, featurizer), count_features(target, featurizer)
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    noise = F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))
    scored = reliable_checkpoint(
        compute_importance_weights(documents, log_ratios, featurizer).withColumn(
            "score", F.col("weight") + noise
        )
    )

    is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    eligible = scored.filter(is_eligible)
    ineligible = scored.filter(~is_eligible).withColumn("drawn", F.lit(False))
    return flag_top_k(eligible, percent * eligible.count() // 100).unionByName(
        ineligible
    )


def count_features(texts: DataFrame, featurizer: HashedNgramFeaturizer) -> np.ndarray:
    """Count the features per bucket across the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(featurizer.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, featurizer.of(text.as_py() or b"")[1], 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    totals = (
        texts.select(F.col("text").cast("binary"))
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(featurizer.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, featurizer: HashedNgramFeaturizer
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (summed feature log ratios)."""

    def compute_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metrics = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(batch["text"]):
                n_words, buckets = featurizer.of(text.as_py() or b"")
                metrics[:, row] = n_words, len(buckets), log_ratios[buckets].sum()
            yield pa.record_batch(
                [batch["doc_id"], *metrics],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, n_words long, n_features long, weight long"
    return texts.mapInArrow(compute_batch_weights, schema)


def flag_top_k(scored: DataFrame, k: int, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly the top ``k`` rows, or all if there are fewer.

    Rows are ranked by descending ``score``, which must be a non-null integer, then by ascending
    ``doc_id``. ``scored`` is read several times, so checkpoint it if it is expensive to compute.
    """
    k = min(k, total := scored.count())
    if k in (0, total):
        return scored.withColumn("drawn", F.lit(k > 0))
    bounds = find_cutoff_bounds(scored, k, total, accuracy)
    is_in_bounds = F.col("score").between(bounds.low, bounds.high)
    in_bounds = (
        scored.drop("drawn").filter(is_in_bounds).select(F.struct("*").alias("row"))
    )
    flagged_in_bounds = with_global_rank(
        in_bounds, F.desc("row.score"), "row.doc_id"
    ).select("row.*", (F.col("rank") <= k - bounds.above).alias("drawn"))
    out_of_bounds = scored.filter(~is_in_bounds).withColumn(
        "drawn", F.col("score") > bounds.high
    )
    return out_of_bounds.unionByName(flagged_in_bounds)


def find_cutoff_bounds(
    scored: DataFrame, k: int, total: int, accuracy: int, margin: float | None = None
) -> CutoffBounds:
    """Find a score range guaranteed to contain the ``k``-th highest score of all ``total`` rows.

    The initial range is the cutoff quantile plus or minus ``margin``, which defaults to the
    sketch's error bound. Each miss widens it, eventually falling back to the exact minimum and
    maximum scores.
    """
    quantile = 1 - k / total
    margin = margin or 1 / accuracy + 1 / total
    score = F.col("score")
    while True:
        quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        estimates = F.percentile_approx(score, quantile_bounds, accuracy)
        min_max = F.array(F.min(score), F.max(score))
        low, high = scored.agg(estimates if margin < 1 else min_max).first()[0]
        n_above, n_below = scored.agg(
            F.count_if(score > high), F.count_if(score < low)
        ).first()
        if n_above < k <= total - n_below:
            return CutoffBounds(low, high, n_above)
        margin *= 4
