"""Tests for product quantisation using SQL and Python references and encode/decode round trips."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.llm import vector_codes
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def plain_nearest(entries: list[list[int]], point: list[int]) -> tuple[int, int]:
    distances = [sum((a - b) ** 2 for a, b in zip(entry, point)) for entry in entries]
    return distances.index(min(distances)), min(distances)


def test_codes_match_sql(spark, corpus):
    result = vector_codes.compressed_vectors(spark, corpus)
    assert_matches_sql(result, corpus, vector_codes.PRODUCT_CODES_SQL)


def test_totals_match_sql_when_labels_exceed_broadcast_limit(
    spark, awkward_corpus, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BROADCAST_LABELS", 0)
    result = vector_codes.compressed_vectors(spark, awkward_corpus)
    assert_matches_sql(result, awkward_corpus, vector_codes.PRODUCT_CODES_SQL)


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(1, 4), st.sampled_from([2, 100, 2**130]), st.data())
def test_bit_slicing_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    dim, limit, data
):
    level = st.integers(-limit, limit)
    centroids = data.draw(st.lists(st.tuples(*[level] * dim), min_size=1, max_size=64))
    rounded_level = level.map(lambda value: int(float(value)))
    points = data.draw(
        st.lists(st.tuples(*[rounded_level] * dim), min_size=1, max_size=10)
    )
    dtype = object if limit > vector_codes.INT64_LEVEL_LIMIT else np.int64
    actual = vector_codes.BitSlicedCodebook(np.array(centroids, dtype)).nearest(
        np.array(points, dtype)
    )
    assert list(zip(*actual)) == [plain_nearest(centroids, point) for point in points]


def test_candidate_masks_match_centroids_in_hypercube_and_are_selective():
    levels = np.random.default_rng(0).normal(0, 32, (1064, 4)).astype(np.int64)
    codebook = vector_codes.BitSlicedCodebook(levels[:64])
    points = levels[64:]
    masks = codebook.candidates(points, np.full(len(points), codebook.initial_radius))
    in_cube = (
        np.abs(points[:, None] - levels[:64]).max(axis=2) <= codebook.initial_radius
    )
    assert (in_cube == (masks[:, None] >> np.arange(64, dtype=np.uint64) & 1)).all()
    assert 1 < in_cube.sum(axis=1).mean() < 8


def test_codes_match_reference_with_large_values_duplicates_null_ids_and_short_vectors(
    spark,
):
    rows = [
        (2, [1.0, -0.7, 3.0]),
        (2, [0.5]),
        (2, [0.5]),
        (None, [-3e38, 2.0]),
        (7, [2e7, 0.0]),
    ]
    rows += [(8, []), (9, [3e38, 3e38, -1.0]), (10, [2.9e38, 1e38, -1.1])]
    quantised = [
        [math.floor(256 * float(np.float32(x))) for x in [*vector, 0, 0, 0, 0][:4]]
        for _, vector in rows
    ]
    expected = []
    for subspace in (slice(0, 2), slice(2, 4)):
        centroids = [quantised[row][subspace] for row in (1, 2, 0)]
        for _ in range(3):
            labels = [plain_nearest(centroids, vec[subspace])[0] for vec in quantised]
            for index in set(labels):
                cluster = [
                    vec[subspace]
                    for vec, label in zip(quantised, labels)
                    if label == index
                ]
                centroids[index] = [
                    sum(values) // len(cluster) for values in zip(*cluster)
                ]
        expected.append(centroids)

    vectors = create_df(spark, VECTOR_SCHEMA, rows)
    codebooks = vector_codes.train_codebooks(
        vectors.repartition(3), parts=2, entries=3, rounds=3
    )
    assert codebooks.entries.tolist() == expected
    encoded = vectors.select(codebooks.encode(F.col("embedding"))).collect()
    for vec, ((code, error),) in zip(quantised, encoded):
        indexes, distances = zip(*map(plain_nearest, expected, (vec[:2], vec[2:])))
        assert (tuple(code), error) == (
            indexes,
            sum(distances) if sum(distances) < 2**63 else None,
        )


def test_reconstruction_error_matches_reported_error_and_drops_with_training(
    spark, sample_corpus
):
    vectors = spark.read.parquet(f"{sample_corpus}/embeddings.parquet")
    total_errors = []
    for n_iter in (0, 2):
        codebooks = vector_codes.train_codebooks(vectors, rounds=n_iter)
        encoded = vectors.withColumn("encoded", codebooks.encode(F.col("embedding")))
        decoded = codebooks.decode(F.col("encoded.code"))
        columns = zip(*encoded.select("embedding", decoded, "encoded.error").collect())
        original, reconstructed, errors = map(np.array, columns)
        assert (
            ((np.floor(256 * original) - 256 * reconstructed) ** 2).sum(axis=1)
            == errors
        ).all()
        total_errors.append(errors.sum())
    assert total_errors[1] < 0.8 * total_errors[0]


def test_encoding_has_zero_error_with_fewer_vectors_than_centroids(spark):
    vectors = create_df(spark, VECTOR_SCHEMA, [(5, [0.5] * 16), (3, [-0.25] * 16)])
    encoded = (
        vector_codes.train_codebooks(vectors)
        .encode(F.col("embedding"))
        .alias("encoded")
    )
    actual = collect_sorted_rows(
        vectors.select("vec_id", encoded), "vec_id", "encoded.*"
    )
    assert actual == [(3, b"\0" * 16, 0), (5, b"\1" * 16, 0)]
    with pytest.raises(ValueError, match="1 to 64 entries"):
        vector_codes.train_codebooks(vectors, entries=65)
