"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each document gets a deterministic sample hash from its ID. A source is repeated in full as many
times as fits within its target, and documents whose hash is below the source's threshold are
included once more. Thresholds are found from histograms of word counts by hash bucket, so documents
are never sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10
BROADCAST_ROWS = 100_000

SOURCE_TARGETS_SQL = rf"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), rates(rate) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(if(rate * weight > 3 * source_size, 3 * source_size, 0)))
           / sum(if(rate * weight > 3 * source_size, 0, weight))
    FROM rates, sources GROUP BY rate
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    document_sizes = compute_document_sizes(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
    )
    mix = apply_sampling_thresholds(
        document_sizes, compute_sampling_thresholds(document_sizes, cyclic_weight())
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("repeats") * F.col("size")).alias("taken"),
        "source",
        "repeats",
    )


def cyclic_weight(cycle_length: int = 3) -> Column:
    """Assign repeating weights 1 to ``cycle_length`` to sources in code-point order, nulls last."""
    return (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % cycle_length + 1


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    The result is checkpointed so that words are counted only once.
    """
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
    return reliable_checkpoint(
        documents.select("doc_id", "source", word_count.cast("long").alias("size"))
    )


def compute_sampling_thresholds(
    document_sizes: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``target``, full ``passes`` and partial-pass ``threshold`` per source and budget.

    ``weight`` is evaluated on one row per source, with ``source`` and ``source_size`` columns; null
    and negative weights are treated as 0. Each budget is a multiple of the total word count.
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed to
    the other sources by weight. A source deviates from its target by at most half the size of the
    document at its threshold. Mixes are nested: a larger budget's mix contains a smaller one's.

    A null source is treated as a regular source. Rows with the same ID, including null, share a
    sample hash and are selected or skipped together. Documents are never truncated. Other columns
    are ignored, and empty input produces an empty result.
    """
    sources = (
        document_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
    )

    # Water-filling allocation: sources reach their cap in order of cap / weight. For each source,
    # assume all preceding ones are capped and divide the remaining words by the remaining weight.
    # The highest of these candidate rates is the actual rate.
    cap = F.col("source_size") * max_repeats
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    preceding_caps = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = budget_window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("source")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget_words = F.col("budget") * F.sum("source_size").over(budget_window)
    rate = F.coalesce(F.max("rate").over(budget_window), F.lit(0.0))
    targets = reliable_checkpoint(
        sources.withColumn(
            "rate", F.try_divide(budget_words - preceding_caps, remaining_weight)
        )
        .withColumn("target", F.least(cap.cast("double"), F.col("weight") * rate))
        .withColumn("missing", F.try_mod(F.round("target").cast("long"), "source_size"))
        .select("source", "budget", "source_size", "target", "missing")
    )
    should_broadcast = targets.count() <= BROADCAST_ROWS

    # Each iteration refines only the hash bucket where the cumulative word count crosses the
    # remaining target.
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - SAMPLE_HASH_BITS
    )
    hashed_documents = document_sizes.filter(F.col("size") > 0).select(
        F.col("source").alias("drawn_from"), "size", sample_hash.alias("draw")
    )
    boundaries = targets.select("source", "budget", "missing", F.lit(0).alias("bucket"))
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        in_boundary_bucket = F.col("drawn_from").eqNullSafe(F.col("source")) & (
            F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket")
        )
        preceding_words = F.sum("words").over(bucket_window) - F.col("words")
        boundaries = reliable_checkpoint(
            hashed_documents.join(
                F.broadcast(boundaries) if should_broadcast else boundaries,
                in_boundary_bucket,
            )
            .groupBy(
                "source",
                "budget",
                "missing",
                F.shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") < F.max("draw")).alias("divisible"),
            )
            .withColumn("missing", F.col("missing") - preceding_words)
            .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("words")))
        )
        if boundaries.filter(F.col("divisible")).isEmpty():
            break

    include_boundary = (2 * F.col("missing") > F.col("words")).cast("long")
    thresholds = boundaries.select(
        F.struct("source", "budget").alias("mix"),
        F.shiftleft(F.col("bucket") + include_boundary, shift).alias("threshold"),
    )
    full_passes = F.floor(F.try_divide(F.round("target"), "source_size"))
    return reliable_checkpoint(
        targets.withColumn("mix", F.struct("source", "budget"))
        .join(thresholds, "mix", "left")
        .select(
            "source",
            "budget",
            "source_size",
            "target",
            F.coalesce(full_passes, F.lit(0)).alias("passes"),
            F.coalesce("threshold", F.lit(0)).alias("threshold"),
            F.lit(seed).alias("seed"),
        )
    )


def apply_sampling_thresholds(documents: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each input row once per budget, with its number of ``repeats`` (0 if not sampled).

    Adds ``budget``, ``source_size``, ``target`` and ``repeats``, overwriting existing columns with
    the same names. Rows whose source has no thresholds are not part of any mix and are dropped.
    """
    if thresholds.count() <= BROADCAST_ROWS:
        thresholds = F.broadcast(thresholds)
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("document.doc_id", "seed"), 64 - SAMPLE_HASH_BITS
    )
    return (
        documents.drop("budget", "source_size", "target", "repeats")
        .select(F.struct("*").alias("document"))
        .join(thresholds, F.col("document.source").eqNullSafe(F.col("source")))
        .select(
            "document.*",
            "budget",
            "source_size",
            "target",
            (F.col("passes") + (sample_hash < F.col("threshold")).cast("long")).alias(
                "repeats"
            ),
        )
    )
