"""Exact document deduplication using Grace hash partitioning.

Records are spilled to shared storage and partitioned by a hash of their text. Buckets that are too
large for memory are recursively repartitioned into new spill files until each fits in an
open-addressing hash table. Hashes are only used for routing; equality is checked on the full text.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint, scratch_folder

MAX_TABLE_BYTES = 32 * 1024**2
# Estimated Python memory overhead per hash table entry (excluding its text) and per document ID.
ENTRY_BYTES = 256
ID_BYTES = 40
BUCKETS_PER_PARTITION = 8

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the retained ID and size of its duplicate group."""
    return find_exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def find_exact_duplicates(
    documents: DataFrame, table_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Group ``documents`` by identical text and mark the largest ID in each group as kept.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null text is treated as empty. Duplicate rows are counted separately and get
    the same result. Rows with a null ID count toward the group size but are never kept. Other
    columns are ignored. Each task holds about ``table_bytes`` of text in memory, or a single text
    if that is larger. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    spill_folder = scratch_folder(spark)

    # Combine duplicates map-side so that a very common text is shuffled only once per task.
    text = F.coalesce("text", F.lit("")).cast("binary")
    (
        documents.select(F.col("doc_id").cast("long"), F.xxhash64(text), text)
        .mapInArrow(
            lambda batches: _deduplicate_partition(batches, table_bytes),
            "text_hash long, text binary, doc_ids array<long>",
        )
        .withColumns(
            {
                "record": F.monotonically_increasing_id(),
                "keep_id": F.array_max("doc_ids"),
                "copies": F.size("doc_ids"),
                "bytes": F.length("text") + ENTRY_BYTES,
            }
        )
        .write.parquet(f"{spill_folder}/level-0")
    )
    spilled_records = spark.read.parquet(f"{spill_folder}/level-0")

    total_bytes = spilled_records.agg(F.sum("bytes")).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(2 * total_bytes / table_bytes), BUCKETS_PER_PARTITION * n_partitions
    )
    records = spilled_records.drop("doc_ids").withColumn(
        "bucket", F.pmod("text_hash", F.lit(n_buckets))
    )
    records_by_level = []
    for level in count(1):
        # A bucket with a single hash needs only one table entry, regardless of its record count.
        oversized_buckets = reliable_checkpoint(
            records.groupBy("bucket")
            .agg(
                F.sum("bytes").alias("bytes"),
                (F.min("text_hash") != F.max("text_hash")).alias("divisible"),
            )
            .filter((F.col("bytes") > table_bytes) & F.col("divisible"))
            .select("bucket", F.ceil(4 * F.col("bytes") / table_bytes).alias("parts"))
        )
        if oversized_buckets.isEmpty():
            records_by_level.append(records)
            break
        records_by_level.append(records.join(oversized_buckets, "bucket", "left_anti"))
        sub_bucket = F.pmod(F.xxhash64(F.lit(level), "text_hash"), "parts")
        (
            records.join(oversized_buckets, "bucket")
            .withColumn("bucket", F.xxhash64("bucket", sub_bucket))
            .drop("parts")
            .write.parquet(f"{spill_folder}/level-{level}")
        )
        records = spark.read.parquet(f"{spill_folder}/level-{level}")

    schema = "record long, keep_id long, group_size long, text_sha256 string"
    duplicate_groups = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("bucket").applyInArrow(_resolve_bucket_duplicates, schema)
            for df in records_by_level
        ],
    )
    group_members = spilled_records.select(
        "record", F.explode("doc_ids").alias("doc_id")
    )
    return group_members.join(duplicate_groups, "record").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


class TextHashTable:
    """Open-addressing hash table with linear probing that indexes distinct texts from 0."""

    def __init__(self):
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.bytes = 0
        self._slots: list[int | None] = [None] * 64

    def entry_of(self, text_hash: int, text: bytes) -> int:
        """Return the entry index of ``text``, inserting it if absent."""
        if 2 * len(self.texts) >= len(self._slots):
            self._slots = [None] * (4 * len(self._slots))
            for entry, hash_and_text in enumerate(zip(self.hashes, self.texts)):
                self._slots[self._probe(*hash_and_text)] = entry
        slot = self._probe(text_hash, text)
        if self._slots[slot] is None:
            self._slots[slot] = len(self.texts)
            self.hashes.append(text_hash)
            self.texts.append(text)
            self.bytes += len(text) + ENTRY_BYTES
        return self._slots[slot]

    def _probe(self, text_hash: int, text: bytes) -> int:
        # Use the high bits, because hashes in the same bucket share their low bits.
        slot = (text_hash >> 32) % len(self._slots)
        while (entry := self._slots[slot]) is not None and self.texts[entry] != text:
            slot = (slot + 1) % len(self._slots)
        return slot


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one record per distinct text in a partition, flushing the table whenever it is full."""
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    while True:
        table = TextHashTable()
        doc_ids = defaultdict(list)
        for n_buffered, (doc_id, text_hash, text) in enumerate(rows):
            doc_ids[table.entry_of(text_hash, text)].append(doc_id)
            if table.bytes + n_buffered * ID_BYTES >= table_bytes:
                break
        if not doc_ids:
            return
        yield pa.record_batch(
            {
                "text_hash": table.hashes,
                "text": table.texts,
                "doc_ids": pa.array(doc_ids.values(), pa.list_(pa.int64())),
            }
        )


def _resolve_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group a bucket by text and emit the retained ID, group size and digest for each record."""
    table, record_metadata = TextHashTable(), []
    for batch in batches:
        entries = map(
            table.entry_of, batch["text_hash"].to_pylist(), batch["text"].to_pylist()
        )
        metadata_columns = (
            batch[name].to_pylist() for name in ("record", "keep_id", "copies")
        )
        record_metadata.extend(zip(entries, *metadata_columns))

    keep_ids, group_sizes = {}, [0] * len(table.texts)
    for entry, _, keep_id, n_copies in record_metadata:
        group_sizes[entry] += n_copies
        if keep_id is not None:
            keep_ids[entry] = max(keep_id, keep_ids.get(entry, keep_id))
    digests = [hashlib.sha256(text).hexdigest() for text in table.texts]
    entries, record_ids, _, _ = zip(*record_metadata)
    yield pa.record_batch(
        {
            "record": list(record_ids),
            "keep_id": pa.array(map(keep_ids.get, entries), pa.int64()),
            "group_size": [group_sizes[entry] for entry in entries],
            "text_sha256": [digests[entry] for entry in entries],
        }
    )
