"""Compress vectors with product quantisation, using one byte per subvector.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its codebook (Jégou et al., "Product Quantization for Nearest Neighbor Search", 2011).
The centroid is found by slicing (Nene and Nayar, "A Simple Algorithm for Nearest Neighbor Search in
High Dimensions", 1997): a radius selects a range of centroids along each axis, the ranges are
intersected as 64-bit masks, and distances are computed only for the remaining candidates.

Integer arithmetic keeps results independent of partitioning. Each training iteration is a single
scan in which every task computes partial sums over its own rows; vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import reliable_checkpoint

SCALE = 256
NUM_SUBVECTORS = 16
NUM_ITERATIONS = 2
MASK_BITS = 64
BROADCAST_LABELS = 1_000_000
# Distances and sums fit in int64 up to this quantised magnitude. Larger values use Python integers.
INT64_LEVEL_LIMIT = 2**20
# Partial sums are split into digits of this many bits, so Spark can aggregate them without overflow.
DIGIT_BITS = 32

_ASSIGNMENT_SQL = """assigned_{0} AS (
    SELECT vec_id, part, min((distance, entry))[2] AS entry, min(distance) AS distance
    FROM (SELECT vec_id, part, entry, sum((level - centre) * (level - centre)) AS distance
          FROM levels JOIN codebooks_{0} USING (part, place) GROUP BY ALL)
    GROUP BY ALL
)"""
_UPDATE_SQL = """codebooks_{1} AS (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM codebooks_{0} LEFT JOIN (
        SELECT part, entry, place, floor(sum(level) / count(*))::BIGINT AS mean
        FROM levels JOIN assigned_{0} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""
PRODUCT_CODES_SQL = f"""
WITH vectors AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS number,
           greatest((max(len(embedding)) OVER () + 15) // 16, 1) AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), levels AS (
    SELECT vec_id, number, place // width AS part, place,
           coalesce(floor(256 * embedding[place + 1]::DOUBLE), 0)::BIGINT AS level
    FROM (SELECT *, unnest(range(16 * width)) AS place FROM vectors)
), codebooks_0 AS (
    SELECT part, number AS entry, place, level AS centre FROM levels WHERE number < 64
), {_ASSIGNMENT_SQL.format(0)}, {_UPDATE_SQL.format(0, 1)},
{_ASSIGNMENT_SQL.format(1)}, {_UPDATE_SQL.format(1, 2)}, {_ASSIGNMENT_SQL.format(2)}, codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned_2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks_2)
       AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""


class BitSlicedCodebook:
    """Centroids of one subspace, sorted along each axis with prefix bitmasks for range lookups."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        axes = entries.T.astype(np.float64)
        order = axes.argsort(axis=1)
        self.coordinates = np.take_along_axis(axes, order, axis=1)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.prefix_masks = np.pad(
            np.bitwise_or.accumulate(bits, axis=1), ((0, 0), (1, 0))
        )
        # Most points are no farther from a centroid than centroids are from their nearest neighbours.
        distances = np.sort(np.linalg.norm(axes[:, :, None] - axes[:, None], axis=0))
        self.initial_radius = max(1.0, float(np.median(distances[:, :2].max(axis=1))))

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the centroids within its radius along every axis."""
        masks = np.full(len(points), 2**MASK_BITS - 1, np.uint64)
        for values, coordinates, prefixes in zip(
            points.T, self.coordinates, self.prefix_masks
        ):
            start = coordinates.searchsorted(values - radii, "left")
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[end] ^ prefixes[start]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance, breaking ties by lowest index."""
        best_idx = np.full(len(points), -1)
        best_dist = np.zeros(len(points), np.result_type(points, self.entries))
        visited = np.zeros(len(points), np.uint64)
        pending_rows = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        while len(pending_rows):
            rows = pending_rows
            masks = (
                self.candidates(points[rows].astype(np.float64), radii) & ~visited[rows]
            )
            visited[rows] |= masks
            while (has_candidates := masks != 0).any():
                rows = rows[has_candidates]
                masks = masks[has_candidates]
                idx = np.bitwise_count(masks ^ (masks - 1)) - 1
                masks &= masks - 1
                residuals = points[rows] - self.entries[idx]
                dist = np.einsum("ij,ij->i", residuals, residuals)
                prev_best_dist = best_dist[rows]
                wins_tie = (dist == prev_best_dist) & (idx < best_idx[rows])
                is_better = (best_idx[rows] < 0) | (dist < prev_best_dist) | wins_tie
                best_idx[rows[is_better]], best_dist[rows[is_better]] = (
                    idx[is_better],
                    dist[is_better],
                )

            # A match is final once the search radius covers its distance, allowing for rounding error.
            match_radii = np.sqrt(best_dist[pending_rows].astype(np.float64)) * (
                1 + 1e-9
            )
            next_radii = np.where(best_idx[pending_rows] < 0, 2 * radii, match_radii)
            pending_rows = pending_rows[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return best_idx, best_dist


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids scaled by ``scale``; ``entries`` has axes (subvector, centroid, dimension)."""

    entries: np.ndarray
    scale: int = SCALE

    def digest(self) -> str:
        """Return the SHA-256 of all centroid components as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield quantised subvectors, nearest centroid indices and squared distances per subspace."""
        parts, _, subvector_dim = self.entries.shape
        for centroids, points in zip(
            self.entries,
            _quantise_subvectors(vectors, parts, subvector_dim, self.scale),
        ):
            yield points, *BitSlicedCodebook(centroids).nearest(points)

    def encode(self, vector: Column) -> Column:
        """Encode a valid vector as a struct of ``code`` (a byte per subvector) and squared ``error``.

        The error is null if it overflows int64; the code is still exact in that case.
        """

        @F.arrow_udf("struct<code binary, error long>")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            _, assignments, distances = zip(*self.assign(vectors))
            codes = [
                code.tobytes()
                for code in np.stack(assignments, axis=1).astype(np.uint8)
            ]
            errors = [
                error if error < 2**63 else None for error in sum(distances).tolist()
            ]
            return pa.StructArray.from_arrays(
                [pa.array(codes, pa.binary()), pa.array(errors, pa.int64())],
                ["code", "error"],
            )

        # Mark the UDF nondeterministic, or Spark may evaluate it once per referenced struct field.
        return encode_batch.asNondeterministic()(vector)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, including any padding. A null code decodes to null."""

        @F.arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            centroids = self.entries.astype(np.float64) / self.scale
            subspaces = range(len(self.entries))
            vectors = [
                c and centroids[subspaces, list(c)].ravel() for c in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return decode_batch(code)


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's code and quantisation error, plus its label's total error."""
    vectors = filter_valid_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    codebooks = train_codebooks(vectors)
    encoded = codebooks.encode(F.col("embedding")).alias("encoded")
    # Wrapping the label in a struct makes the join key null-safe. Checkpointing both sides lets
    # Spark split skewed labels in the join.
    codes = reliable_checkpoint(
        vectors.select("vec_id", F.struct("label").alias("group"), encoded)
    )
    error = F.col("encoded.error")
    total_error = F.when(F.count(error) == F.count("*"), F.try_sum(error))
    label_errors = reliable_checkpoint(
        codes.groupBy("group").agg(total_error.alias("label_error"))
    )
    if label_errors.count() <= BROADCAST_LABELS:
        label_errors = F.broadcast(label_errors)
    return codes.join(label_errors, "group").select(
        "vec_id",
        F.lower(F.hex("encoded.code")).alias("code"),
        error,
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop rows whose ``embedding`` is null or contains a null or non-finite component."""
    # A null component makes the predicate null, and Spark orders NaN above infinity.
    return embeddings.filter(F.forall("embedding", lambda x: F.abs(x) < float("inf")))


def train_codebooks(
    vectors: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = MASK_BITS,
    rounds: int = NUM_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Train codebooks on valid ``vectors`` with ``rounds`` iterations of Lloyd's algorithm.

    Each component ``x`` is quantised to ``floor(scale * x)`` without clipping. Centroids are
    initialised from the vectors with the smallest ``vec_id``, with nulls last and ties broken by
    vector. Each iteration sets a centroid to the floored mean of its assigned subvectors; centroids
    of empty clusters are unchanged.

    Short and empty vectors are zero-padded to the maximum vector length, rounded up to a multiple
    of ``parts``. Rows are not deduplicated, and other columns are ignored. With fewer rows than
    ``entries``, each codebook has one centroid per row, so empty input produces empty codebooks.
    """
    if not 1 <= entries <= MASK_BITS:
        raise ValueError(f"A codebook has 1 to {MASK_BITS} entries, not {entries}")
    max_dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sorted_vectors = vectors.select("vec_id", "embedding").orderBy(
        F.asc_nulls_last("vec_id"), "embedding"
    )
    seeds = sorted_vectors.limit(entries).toArrow()["embedding"].combine_chunks()
    codebooks = Codebooks(
        _quantise_subvectors(seeds, parts, -(-max_dim // parts), scale), scale
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_centroids(codebooks, vectors.select("embedding"))
    return codebooks


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. The driver collects only per-centroid sums, regardless of row count."""
    parts, num_centroids, subvector_dim = codebooks.entries.shape
    # The last axis holds each centroid's component sums, followed by its count.
    shape = parts, num_centroids, subvector_dim + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            for acc, (points, assignments, _) in zip(
                sums, codebooks.assign(batch["embedding"])
            ):
                batch_sums = np.zeros(acc.shape, points.dtype)
                np.add.at(
                    batch_sums, assignments, np.insert(points, subvector_dim, 1, axis=1)
                )
                acc += batch_sums
        remaining = sums.ravel()
        shift = 0
        half_base = 2 ** (DIGIT_BITS - 1)
        while len(cells := np.flatnonzero(remaining)):
            digits = (remaining + half_base) % 2**DIGIT_BITS - half_base
            columns = [
                cells,
                np.full(len(cells), shift),
                digits[cells].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["cell", "shift", "digit"])
            remaining = (remaining - digits) >> DIGIT_BITS
            shift = shift + DIGIT_BITS

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "cell long, shift long, digit long"
    )
    totals = np.zeros(shape, object)
    for cell, shift, digit in (
        partial_sums.groupBy("cell", "shift").sum("digit").collect()
    ):
        totals.flat[cell] += digit << shift
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=to_integer_array(means))


def _quantise_subvectors(
    vectors: pa.Array, parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Return ``floor(scale * x)`` for each component, with axes (subvector, row, dimension)."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"The codebooks cover {parts * subvector_dim} components, not {lengths.max()}"
        )
    padded = np.zeros((len(vectors), parts * subvector_dim))
    padded[np.arange(parts * subvector_dim) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    subvectors = (
        np.floor(scale * padded)
        .reshape(len(vectors), parts, subvector_dim)
        .swapaxes(0, 1)
    )
    return to_integer_array(np.ascontiguousarray(subvectors))


def to_integer_array(values: np.ndarray) -> np.ndarray:
    """Cast integral ``values`` to int64, or to Python integers beyond ``INT64_LEVEL_LIMIT``."""
    if np.abs(values).max(initial=0) <= INT64_LEVEL_LIMIT:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)
