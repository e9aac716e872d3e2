"""Remove lines duplicated across many documents, using only built-in Spark functions.

Lines are compared by 128-bit hash, so duplicate detection does not shuffle any text. The result is
one run-length encoded keep bitmap per document, which can be stored and applied later.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

MIN_DOCUMENTS = 10
WHITESPACE = " \t\n\x0b\x0c\r"
UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        '{UPPERCASE}', '{UPPERCASE.lower()}') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its remaining text.

    A line is dropped if it appears in at least ten documents.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return apply_keep_bitmaps(documents, compute_keep_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def compute_keep_bitmaps(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """Compute a run-length encoded bitmap of the lines to keep in each document.

    Lines are compared after trimming whitespace and lowercasing A-Z. If a line appears in at least
    ``min_documents`` documents, all its occurrences are dropped. With ``keep_first``, the first
    occurrence by document ID and position is kept. Blank lines are always kept.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs``, which lists the runs of kept
    lines as (zero-based ``start``, ``length``). Null or empty text counts as one blank line. Rows
    with the same ID are treated as copies of one document. Rows with a null ID and other columns
    are ignored, and empty input produces an empty result. Texts and lines are never truncated.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    dedup_key = F.translate(
        F.btrim("line", F.lit(WHITESPACE)), UPPERCASE, UPPERCASE.lower()
    )
    occurrences = reliable_checkpoint(
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(lines).alias("position", "line"))
        .select(F.unhex(F.md5(dedup_key)).alias("line_hash"), "doc_id", "position")
    )

    # Range-partition by both hash and document ID to spread very common lines across partitions.
    occurrence_window = Window.partitionBy("line_hash", "doc_id").orderBy("position")
    first_occurrences = (
        occurrences.filter(F.col("line_hash") != F.unhex(F.md5(F.lit(""))))
        .repartitionByRange("line_hash", "doc_id")
        .sortWithinPartitions("line_hash", "doc_id", "position")
        .withColumn("previous", F.lag("position").over(occurrence_window))
        .filter(F.col("previous").isNull())
    )
    # Checkpoint to make this a plain join input, so Spark can split partitions for skewed hashes.
    duplicate_lines = reliable_checkpoint(
        first_occurrences.groupBy("line_hash")
        .agg(
            F.count("*").alias("documents"),
            F.min("doc_id").alias("first_doc_id"),
            F.min_by("position", "doc_id").alias("first_position"),
        )
        .filter(F.col("documents") >= min_documents)
    )

    is_dropped = F.col("documents").isNotNull()
    if keep_first:
        in_first_document = F.col("doc_id") == F.col("first_doc_id")
        is_dropped &= ~(
            in_first_document & (F.col("position") == F.col("first_position"))
        )
    dropped_positions = (
        occurrences.join(duplicate_lines, "line_hash", "left")
        .groupBy("doc_id")
        .agg(
            (F.max("position") + 1).alias("n_lines"),
            F.sort_array(F.collect_set(F.when(is_dropped, F.col("position")))).alias(
                "dropped"
            ),
        )
    )
    keep_runs = F.zip_with(
        F.array_prepend("dropped", -1),
        F.array_append("dropped", F.col("n_lines")),
        lambda prev_dropped, next_dropped: F.struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        ),
    )
    return dropped_positions.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("keep_runs"),
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each document's ``text`` and add ``n_lines`` and ``n_dropped``.

    The added columns overwrite existing columns with the same names; all others pass through. Null
    text becomes an empty string. Documents without a bitmap keep all their lines.
    """
    text = F.coalesce("document.text", F.lit(""))
    documents_with_bitmaps = (
        documents.select("doc_id", F.struct("*").alias("document"))
        .join(bitmaps, "doc_id", "left")
        .withColumn("lines", F.split(text, "\n"))
    )
    kept_lines = F.flatten(
        F.transform(
            "keep_runs", lambda run: F.slice("lines", run["start"] + 1, run["length"])
        )
    )
    updated_document = (
        F.col("document")
        .withField("text", F.coalesce(F.array_join(kept_lines, "\n"), text))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.coalesce("n_dropped", F.lit(0)))
    )
    return documents_with_bitmaps.select(updated_document.alias("document")).select(
        "document.*"
    )
