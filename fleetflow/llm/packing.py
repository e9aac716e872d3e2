"""Pack documents into fixed-length training sequences using non-negative least squares.

Each document is split into chunks: full windows and one shorter remainder. The packing plan is
computed from the histogram of chunk lengths alone (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The plan's size depends on the window and not on the corpus;
each chunk is assigned a position by its rank among chunks of the same length.

Some histograms cannot be packed efficiently, such as when all documents are just over half a window
long. Underfilled sequences are therefore concatenated and split again at window boundaries.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.columns import integer_divide
from fleetflow.llm.tokenization import WordCachingEncoder
from fleetflow.session import reliable_checkpoint, scratch_folder

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
TOKEN_ID_BYTES = 4
NUM_LENGTH_CLASSES = 256
MAX_PACKING_DEPTH = 3
MAX_PADDING_RATIO = 0.008
RANKING_BUCKETS = 1024
BROADCAST_IDS = 1_000_000
CHUNKS_PER_BATCH = 1024

# A layout is (chunk lengths packed into one sequence, number of such sequences).
Layout = tuple[tuple[int, ...], int]


def packed_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of every document chunk in sequences of 2,048 tokens."""
    return build_packing_manifest(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def build_packing_manifest(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the chunk placements for ``documents``, with a CRC-32 in place of the token ids.

    Token ids are neither stored nor shuffled. The few documents with a chunk split across sequences
    are tokenized a second time to compute the checksums of its two parts.
    """
    digests = F.crc32("ids").alias("ids_crc32"), F.xxhash64("ids").alias("ids_hash")
    meta_cols = ["doc_id", "start", "length", "doc_tokens", *digests]
    chunks = reliable_checkpoint(
        tokenize_and_chunk(documents, tokenizer_path).select(meta_cols)
    )
    placements = reliable_checkpoint(
        _compute_placements(chunks, CONTEXT_LENGTH, MAX_PADDING_RATIO)
    )
    is_whole_chunk = F.col("length") == F.col("piece.length")

    split_ids = placements.filter(F.col("skipped") > 0).select(
        F.col("piece.doc_id").alias("cut_id")
    )
    if split_ids.count() <= BROADCAST_IDS:
        split_ids = F.broadcast(split_ids)
    split_documents = documents.select("doc_id", "text").join(
        split_ids, F.col("doc_id").eqNullSafe(F.col("cut_id")), "left_semi"
    )
    split_chunks = (
        tokenize_and_chunk(split_documents, tokenizer_path)
        .filter(F.col("length") < CONTEXT_LENGTH)
        .select(F.struct(meta_cols).alias("piece"), "ids")
        .distinct()
        .join(placements.filter(~is_whole_chunk), "piece")
    )
    return (
        placements.filter(is_whole_chunk)
        .select("*", "piece.ids_crc32")
        .union(
            split_chunks.select(
                *placements.columns, F.crc32(_slice_token_ids(F.col("ids")))
            )
        )
        .select(
            "piece.doc_id",
            (F.col("piece.start") + F.col("skipped")).alias("start"),
            "length",
            "ids_crc32",
            "piece.doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into chunks of up to ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit) and
    ``doc_tokens``. A null or empty text yields one chunk containing ``eos_id``. Every row is a
    separate document, including duplicates and rows with a null id. Extra columns are ignored, and
    empty input gives empty output.
    """
    encoder = WordCachingEncoder(documents.sparkSession, tokenizer_path)

    def iter_chunks(texts: pa.Array) -> Iterator[tuple]:
        for row_index, text_ids in enumerate(encoder.encode(texts)):
            ids = np.append(text_ids, eos_id).astype("<u4")
            for start in range(0, len(ids), window):
                chunk = ids[start : start + window]
                yield row_index, start, len(chunk), chunk.tobytes(), len(ids)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_chunks(batch["text"])
            while chunk_batch := list(islice(chunks, CHUNKS_PER_BATCH)):
                row_indices, *columns = map(pa.array, zip(*chunk_batch))
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_chunks(
    chunks: DataFrame,
    window: int = CONTEXT_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to each chunk.

    Every sequence except the last has a padding ratio of at most ``max_padding``. Chunks are split
    in two where needed to meet that limit; a ratio of 1 disables splitting.

    ``chunks`` must have ``doc_id``, ``start``, ``ids`` and a ``length`` from 1 to ``window``. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate chunks are each placed separately.
    """
    placements = _compute_placements(
        _materialize_to_parquet(chunks.drop("sequence_id", "offset")),
        window,
        max_padding,
    )
    chunk = (
        F.col("piece")
        .withField("start", F.col("piece.start") + F.col("skipped"))
        .withField("length", F.col("length"))
        .withField("ids", _slice_token_ids(F.col("piece.ids")))
    )
    return placements.withColumn("piece", chunk).select(
        "piece.*", "sequence_id", "offset"
    )


def _materialize_to_parquet(chunks: DataFrame) -> DataFrame:
    """Materialize to Parquet, which unlike a checkpoint lets planning prune the ``ids`` column."""
    path = scratch_folder(chunks.sparkSession)
    chunks.write.parquet(path)
    return chunks.sparkSession.read.schema(chunks.schema).parquet(path)


def _slice_token_ids(ids: Column) -> Column:
    return F.substring(
        ids, F.col("skipped") * TOKEN_ID_BYTES + 1, F.col("length") * TOKEN_ID_BYTES
    )


def _compute_placements(
    chunks: DataFrame, window: int, max_padding: float
) -> DataFrame:
    """Return one placement per chunk (``piece``), or two if it crosses a sequence boundary.

    Each row maps ``length`` tokens, starting ``skipped`` tokens into the chunk, to a
    ``sequence_id`` and ``offset``.
    """
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count

    # A slot distributes a rank range of same-length chunks round-robin over a layout's repeats.
    # Positions are global token offsets. Repeats of an underfilled layout have no padding between.
    slots, next_rank, next_position = [], Counter(), 0
    for lengths, repeats in sorted(
        plan_sequences(histogram), key=lambda layout: -sum(layout[0])
    ):
        stride = (
            window if window - sum(lengths) <= max_padding * window else sum(lengths)
        )
        position = next_position
        for length, occurrences in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += occurrences * repeats
            slots.append(
                (length, first_rank, next_rank[length], position, repeats, stride)
            )
            position += occurrences * length
        next_position += repeats * stride
    names = ["length", "first_rank", "end_rank", "first_position", "repeats", "stride"]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    slots = chunks.sparkSession.createDataFrame(pa.table(list(columns), names=names))

    # Lengths may be heavily skewed, so rank within hash buckets (``lane``) and add bucket offsets.
    bucketed = chunks.select(
        "length",
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANKING_BUCKETS)).alias("lane"),
        F.struct("*").alias("piece"),
    )
    cumulative_window = Window.partitionBy("length").orderBy("lane")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("earlier", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    # The hash breaks ties on id and start, keeping the order deterministic across task retries.
    rank_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", "piece.start", F.xxhash64("piece")
    )
    ranked = bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + F.row_number().over(rank_window) - 1
    )

    slot_rank = F.col("rank") - F.col("first_rank")
    length = F.col("length")
    skipped = F.col("skipped")
    repeat = slot_rank % F.col("repeats")
    occurrence = integer_divide(slot_rank, F.col("repeats"))
    position = F.col("first_position") + repeat * F.col("stride") + occurrence * length
    capacity = window - F.col("position") % window
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("position", position)
        .withColumn("skipped", F.explode(F.array(F.lit(0), capacity)))
        .filter(skipped < length)
        .select(
            "piece",
            "skipped",
            F.when(skipped == 0, F.least(length, capacity))
            .otherwise(length - capacity)
            .alias("length"),
            integer_divide(F.col("position") + skipped, window).alias("sequence_id"),
            ((F.col("position") + skipped) % window).alias("offset"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine packed chunks into one row per sequence, with ``ids``, ``n_tokens`` and lineage.

    ``offsets``, ``doc_ids`` and ``starts`` have one entry per chunk, in order. Sequences are padded
    to ``window``, unless their token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids,
        F.lit(window * TOKEN_ID_BYTES),
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def plan_sequences(histogram: np.ndarray) -> list[Layout]:
    """Return layouts holding exactly ``histogram[n]`` chunks of each length ``n`` up to the window.

    Lengths are rounded up into ``NUM_LENGTH_CLASSES`` classes. Every combination of up to
    ``MAX_PACKING_DEPTH`` classes that fills the window is a column of a least-squares problem,
    whose solution gives its repeat count. Chunks that remain after rounding the counts are packed
    greedily by actual length.
    """
    window = len(histogram) - 1
    class_width = -(-window // NUM_LENGTH_CLASSES)
    num_classes = window // class_width
    combinations = list(
        _integer_partitions(num_classes, MAX_PACKING_DEPTH, num_classes)
    )
    packing_matrix = np.zeros((num_classes, len(combinations)))
    for column, combination in enumerate(combinations):
        for size in combination:
            packing_matrix[size - 1, column] += 1
    class_counts = (
        histogram[1 : num_classes * class_width + 1]
        .reshape(num_classes, class_width)
        .sum(axis=1)
    )
    repeats = non_negative_least_squares(packing_matrix, class_counts.astype(float))

    remaining, layouts = histogram.tolist(), []
    for column in np.argsort(-repeats, kind="stable"):
        pending = round(repeats[column])
        while pending and (
            lengths := _resolve_class_lengths(
                combinations[column], class_width, remaining
            )
        ):
            num_sequences = min(
                pending, *(remaining[n] // lengths.count(n) for n in lengths)
            )
            layouts.append((lengths, num_sequences))
            pending -= num_sequences
            for length in lengths:
                remaining[length] -= num_sequences
    return _pack_best_fit_decreasing(layouts, remaining)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||`` (Lawson and Hanson).

    An active-set solution uses no more columns than there are rows, so it is robust to rounding.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, int)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(optimum < 0)
            if not len(negative):
                solution[active] = optimum
                break
            # Step towards the optimum until a coefficient reaches zero, then drop that column.
            steps = current[negative] / (current[negative] - optimum[negative])
            solution[active] = np.maximum(
                current + steps.min() * (optimum - current), 0
            )
            solution[active[negative[steps.argmin()]]] = 0
            active = np.delete(active, negative[steps.argmin()])
    return solution


def _integer_partitions(
    total: int, parts: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending tuples of at most ``parts`` sizes up to ``max_size`` summing to ``total``."""
    if total == 0:
        yield ()
    elif parts:
        for first in range(min(total, max_size), (total - 1) // parts, -1):
            for rest in _integer_partitions(total - first, parts - 1, first):
                yield first, *rest


def _resolve_class_lengths(
    combination: tuple[int, ...], class_width: int, remaining: list[int]
) -> tuple[int, ...]:
    """Return the longest remaining length in each class, or ``()`` if any class is exhausted."""
    lengths = []
    for size in combination:
        class_lengths = range(size * class_width, (size - 1) * class_width, -1)
        lengths.append(
            next((n for n in class_lengths if remaining[n] > lengths.count(n)), 0)
        )
    return tuple(lengths) if all(lengths) else ()


def _pack_best_fit_decreasing(
    layouts: list[Layout], remaining: list[int]
) -> list[Layout]:
    """Pack the remaining chunks, longest first, into the best-fitting sequence or a new one."""
    window = len(remaining) - 1
    bins = sorted((window - sum(lengths), lengths, count) for lengths, count in layouts)
    bins.append((window, (), sum(remaining)))
    for length in range(window, 0, -1):
        pending = remaining[length]
        while pending:
            capacity, lengths, count = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(capacity // length, pending)
            bins_used = min(count, pending // per_bin)
            pending -= bins_used * per_bin
            insort(
                bins,
                (capacity - per_bin * length, lengths + (length,) * per_bin, bins_used),
            )
            if bins_used < count:
                insort(bins, (capacity, lengths, count - bins_used))
    return [(lengths, count) for _, lengths, count in bins if lengths]
