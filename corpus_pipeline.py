"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the full output of the previous stage and the input table
directory. All stages except the last preserve their input columns. Every stage processes texts of
any length without truncation, tolerates extra columns with arbitrary names, and returns an empty
result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import line_dedup, mixing, near_dedup, packing, quality
from fleetflow.session import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Documents whose text is null or has no words are dropped. The score threshold is inclusive.
    Duplicate rows and rows with a null id are scored on their text like any other row.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    features = quality.text_statistics(F.col("text")).alias("statistics")
    model = quality.fit_discriminant(
        docs.filter(~quality.is_held_out(F.col("doc_id")))
        .select("doc_id", features)
        .join(labels, "doc_id")
    )
    # Recomputing the features is cheaper than shuffling the texts to join with stored scores.
    return (
        docs.select(F.struct("*").alias("document"), features)
        .filter(model.score(F.col("statistics")) >= quality.SCORE_THRESHOLD)
        .select("document.*")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents and drop documents emptied as a result.

    The first occurrence (smallest id) is kept, so heavily duplicated text is not removed from the
    corpus entirely. Duplicate rows count as one document and are cleaned identically. Rows with a
    null id keep all their lines, and null text becomes an empty string. If present, ``n_chars`` is
    updated to the length of the cleaned text.
    """
    without_text = F.struct("*").withField("text", F.lit(""))
    texts = docs.select("doc_id", "text", without_text.alias("original"))
    cleaned = line_dedup.apply_keep_bitmaps(
        texts, line_dedup.compute_keep_bitmaps(docs, keep_first=True)
    )
    document = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return (
        cleaned.filter(
            (F.col("n_dropped") == 0) | F.col("text").rlike(mixing.WORD_PATTERN)
        )
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (at least 80% similar), keeping the smallest id in each cluster.

    Rows with a null id, null text or no words never match and are always kept. Rows that share an
    id are kept or dropped together.
    """
    clusters = near_dedup.find_near_duplicates(docs, min_percent=80)
    duplicate_ids = clusters.filter(~F.col("kept")).select("doc_id")
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, emitting one row per sampled copy.

    A null source is treated as a separate source, and null or empty text counts as zero words.
    Within a source, rows with the same id (including null) are sampled the same number of times.
    """
    thresholds = mixing.compute_sampling_thresholds(
        mixing.compute_document_sizes(docs), mixing.cyclic_weight()
    )
    keyed_docs = docs.select("doc_id", "source", F.struct("*").alias("original"))
    copies = F.array_repeat("original", F.col("repeats").cast("int"))
    return mixing.apply_sampling_thresholds(keyed_docs, thresholds).select(
        F.inline(copies)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, recording each chunk's provenance.

    Every row is a separate document, including duplicates and rows with a null id. Null or empty
    text yields only the end-of-document token. Equal-length chunks are ordered deterministically.
    """
    return packing.assemble_sequences(
        packing.pack_chunks(packing.tokenize_and_chunk(docs))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet in the shared scratch directory."""
    scratch_dir = scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
