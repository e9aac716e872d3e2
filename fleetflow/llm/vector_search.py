"""Exact top-k search by inner product over a bit-sliced index.

The index stores one row bitmap for each bit of each quantised component. A query sums these bitmaps
with bitwise operations, 64 rows per machine word, and selects the top rows by scanning the sum from
its most significant bit down (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
Rows are indexed in segments. A task processes one tile at a time: a shard of segments paired with a
block of queries, both bounded in size regardless of the total number of segments or queries.
"""

import heapq
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.vector_codes import filter_valid_vectors, to_integer_array
from fleetflow.session import reliable_checkpoint

SCALE = 256
ROWS_PER_SEGMENT = 16_384
TILE_BYTES = 32 * 1024**2
QUERY_ID_MODULUS = 50
# Every double of at least this magnitude is an integer.
EXACT_DOUBLE_LIMIT = 2.0**52

TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.levels, c.levels)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each one whose id is divisible by 50."""
    vectors = quantise(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        k=5,
    )


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantise each component ``x`` to ``floor(scale * x)``, returning ``vec_id`` and ``levels``.

    Levels are integers stored as doubles to avoid integer overflow. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < EXACT_DOUBLE_LIMIT, F.floor(scaled)).otherwise(
            scaled
        )

    valid_vectors = filter_valid_vectors(embeddings).filter(F.col("vec_id").isNotNull())
    levels = F.transform("embedding", quantise_component).alias("levels")
    return valid_vectors.select(F.col("vec_id").cast("long"), levels)


def build_index(vectors: DataFrame, segment_rows: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Index quantised ``vectors``, with one output row per segment of about ``segment_rows`` rows.

    Short and empty vectors are zero-padded. Rows are not deduplicated. The index can be written to
    Parquet and searched later.
    """
    num_segments = max(1, math.ceil(vectors.count() / segment_rows))
    return (
        vectors.withColumn("segment", F.pmod(F.xxhash64("vec_id"), F.lit(num_segments)))
        .groupBy("segment")
        .applyInArrow(
            _bit_slice_segment,
            "segment long, vec_ids array<long>, lowest double, depth long, slices binary",
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Find up to ``k`` matches with the highest inner product for each quantised query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and
    rows with the query's own id are excluded. Queries are deduplicated by id, keeping the greatest
    vector. The result is empty if either input is empty. A task holds about ``tile_bytes`` each of
    queries and index data, or one segment if that is larger. Scores are compared exactly at any
    magnitude; the search fails only if a returned score overflows int64.
    """
    index = reliable_checkpoint(index)
    queries = reliable_checkpoint(
        queries.groupBy("vec_id").agg(F.max("levels").alias("levels"))
    )
    segment_bytes = F.length("slices") + 8 * F.size("vec_ids")
    num_segments, index_bytes = index.agg(F.count("*"), F.sum(segment_bytes)).first()
    query_bytes = queries.agg(F.sum(8 * (F.size("levels") + 1))).first()[0] or 0
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards, num_blocks = compute_tile_counts(
        num_segments, index_bytes, query_bytes, num_partitions, tile_bytes
    )

    # Tiles are compute-heavy for their size, so they are assigned round-robin to partitions
    # that Spark must not coalesce.
    tile_id = (F.col("block") * num_shards + F.col("shard")).cast("int")
    index_tiles = (
        index.withColumn("shard", F.col("segment") % num_shards)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("tile", tile_id)
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
    )
    query_tiles = (
        queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .select("vec_id", "levels", tile_id.alias("tile"))
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
    )
    matches = index_tiles.cogroup(query_tiles).applyInArrow(
        lambda shard, block: _search_tile(shard, block, k),
        "query_id long, vec_id long, score long, overflow long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    error_message = F.format_string(
        "The score of %d for %d exceeds 64 bits", "vec_id", "query_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return (
        matches.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score.alias("score"))
    )


def compute_tile_counts(
    num_segments: int,
    index_bytes: int,
    query_bytes: int,
    tasks: int,
    tile_bytes: int = TILE_BYTES,
) -> tuple[int, int]:
    """Return the number of index shards and the number of query blocks.

    The index is shuffled once per block and the queries once per shard. Shuffle cost is lowest when
    shards and blocks are the same size, and as large as memory and the number of ``tasks`` allow.
    """
    if not num_segments or not query_bytes:
        return 1, 1
    target_bytes = min(tile_bytes, math.sqrt(index_bytes * query_bytes / tasks))
    num_shards = min(num_segments, math.ceil(index_bytes / target_bytes))
    return num_shards, max(math.ceil(query_bytes / tile_bytes), tasks // num_shards)


def _bit_slice_segment(vectors: pa.Table) -> pa.Table:
    """Build a bitmap for each bit and component of ``level - min_level``, with rows sorted by id."""
    vectors = vectors.sort_by("vec_id")
    levels = vectors["levels"].combine_chunks()
    lengths = levels.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = levels.flatten().to_numpy()
    matrix = to_integer_array(matrix)
    min_level = int(matrix.min())
    bit_depth = max(1, (int(matrix.max()) - min_level).bit_length())
    slices = [
        _pack_bitmaps((matrix.T - min_level) >> bit & 1 == 1)
        for bit in range(bit_depth)
    ]
    return pa.table(
        {
            "segment": vectors["segment"][:1],
            "vec_ids": [vectors["vec_id"].to_numpy()],
            "lowest": [float(min_level)],
            "depth": [bit_depth],
            "slices": [np.stack(slices).tobytes()],
        }
    )


def _search_tile(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches across all segments of a shard."""
    segments = []
    for ids, min_level, bit_depth, bitmaps in zip(
        *shard.select(["vec_ids", "lowest", "depth", "slices"])
    ):
        words = np.frombuffer(bitmaps.as_py(), "<u8")
        slices = words.reshape(bit_depth.as_py(), -1, -(-len(ids) // 64))
        segments.append((ids.values.to_numpy(), int(min_level.as_py()), slices))

    matches = []
    for query_id, levels in zip(queries["vec_id"].to_pylist(), queries["levels"]):
        candidates = []
        query_weights = to_integer_array(levels.values.to_numpy())
        for vec_ids, min_level, slices in segments:
            weights = query_weights[: slices.shape[1]]
            sum_slices = _weighted_sum(slices[:, : len(weights)], weights)
            # Correct for subtracting ``min_level`` and complementing negatively weighted components.
            score_offset = min_level * int(weights.sum())
            score_offset += (2 ** len(slices) - 1) * int(weights[weights < 0].sum())
            for row in _top_k_rows(sum_slices, _pack_bitmaps(vec_ids != query_id), k):
                bits = (sum_slices[:, row // 64] >> row % 64 & 1).tolist()
                score = score_offset + sum(
                    bit << bit_pos for bit_pos, bit in enumerate(bits)
                )
                candidates.append((vec_ids[row], score))
        for vec_id, score in heapq.nsmallest(
            k, candidates, key=lambda match: (-match[1], match[0])
        ):
            overflow = (score >= 2**63) - (score < -(2**63))
            matches.append((query_id, vec_id, 0 if overflow else score, overflow))
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score", "overflow"])


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum each row's components weighted by ``abs(weights)``, returning bit slices LSB first.

    Components with a negative weight are complemented, which preserves the ranking of the rows.
    """
    signed_slices = slices ^ -(weights < 0).astype(np.uint64)[:, None]
    abs_weights = np.abs(weights)
    zeros = np.zeros((1, slices.shape[2]), np.uint64)
    addends = defaultdict(list, {0: [zeros]})
    for shift in range(int(abs_weights.max(initial=0)).bit_length()):
        active_dims = np.flatnonzero(abs_weights >> shift & 1)
        for bit, bitmaps in enumerate(signed_slices):
            addends[bit + shift].append(bitmaps[active_dims])

    sum_slices = []
    while addends:
        bit_pos = len(sum_slices)
        bitmaps = np.concatenate(addends.pop(bit_pos))
        # Full adders reduce three bitmaps to a sum at this bit position and a carry into the next.
        while len(bitmaps) != 1:
            if len(bitmaps) < 3:
                bitmaps = np.concatenate([bitmaps, zeros])
                continue
            third = len(bitmaps) // 3
            a = bitmaps[:third]
            b = bitmaps[third : 2 * third]
            c = bitmaps[2 * third : 3 * third]
            a_xor_b = a ^ b
            addends[bit_pos + 1].append(a & b | a_xor_b & c)
            c ^= a_xor_b
            bitmaps = bitmaps[2 * third :]
        sum_slices.append(bitmaps[0].copy())
    return np.stack(sum_slices)


def _top_k_rows(sum_slices: np.ndarray, eligible: np.ndarray, k: int) -> list[int]:
    """Return the indices of the ``k`` eligible rows with the largest sums; ties go to earlier rows."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sum_slices[::-1]:
        candidates = selected | tied & bitmap
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = candidates, tied & ~bitmap
    flags = np.unpackbits(
        np.stack([selected, tied]).view(np.uint8), axis=1, bitorder="little"
    )
    return (np.flatnonzero(flags.view(bool))[:k] % flags.shape[1]).tolist()


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view("<u8")
