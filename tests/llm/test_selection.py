"""Tests for quality scoring, source mixing and vector search."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetflow.llm import mixing, quality, vector_search
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    create_df,
    collect_sorted_rows,
)

SIZE_SCHEMA = "doc_id long, source string, size long"
EXAMPLE_SCHEMA = "statistics array<double>, quality int"


def test_every_document_gets_a_score(spark, corpus):
    scores = quality.quality_scores(spark, corpus).collect()
    doc_ids = pq.read_table(f"{corpus}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(row.doc_id for row in scores) == sorted(doc_ids)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )


def reference_text_statistics(text: str) -> list[float]:
    words = text.encode().split()
    symbol_re = b"[" + re.escape(quality.SYMBOL_BYTES) + b"]"
    non_space = b"".join(words)
    bigrams = list(zip(words, words[1:]))
    letter_counts = Counter(re.findall(b"[a-z]", non_space.lower()))
    n_bytes = len(non_space) + 100
    n_words = len(words) + 20
    n = letter_counts.total()
    ratios = [
        *(
            len(re.findall(regex, non_space)) / n_bytes
            for regex in (b"[A-Z]", b"[0-9]", symbol_re)
        ),
        sum(word == word.upper() != word.lower() for word in words) / n_words,
        sum(word[-1] in quality.SYMBOL_BYTES for word in words) / n_words,
        sum(not re.sub(symbol_re + b"|[0-9]", b"", word) for word in words) / n_words,
        sum(left == right for left, right in bigrams) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        (len(re.findall(b"[aeiou]", non_space.lower())) + 4) / (n + 10),
    ]
    coincidences = sum(k * (k - 1) for k in letter_counts.values()) + 0.08 * (
        (n + 10) ** 2 - n * (n - 1)
    )
    magnitudes = coincidences / (n + 10) ** 2, n_bytes / n_words, n_words
    return [*np.arcsin(np.sqrt(ratios)), *np.log(magnitudes)]


def test_scores_match_reference_regularised_discriminant(spark, sample_corpus):
    documents = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in documents["doc_id"]
    ]
    train_labels = np.where(
        held_out, -1, [label_by_id.get(doc_id, -1) for doc_id in documents["doc_id"]]
    )
    features = np.array([reference_text_statistics(text) for text in documents["text"]])

    classes = [features[train_labels == label] for label in (0, 1)]
    pooled = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes)
        / (train_labels >= 0).sum()
    )
    diagonal = np.diag(features[train_labels >= 0].var(axis=0) + 1e-9)
    log_densities = []
    noise = classes[1].copy()
    noise[:, 8:10] += [math.asin(math.sqrt(5 / 26)), -math.log(26)] - noise[
        :, 8:10
    ].mean(0)
    for samples, weight in (classes[0], 1), (classes[1], 1), (noise, 0.01):
        covariance = (
            0.95 * (0.95 * np.cov(samples.T, bias=True) + 0.05 * pooled)
            + 0.05 * diagonal
        )
        covariance[[8, 9], [8, 9]] += [0.05**2, 0.2**2]
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_coefficient = (
            np.log(weight * (len(samples) + 1)) - np.linalg.slogdet(covariance)[1] / 2
        )
        log_densities.append(log_coefficient - distances / 2)

    _, held_out_flags, scores, _ = zip(
        *collect_sorted_rows(quality.quality_scores(spark, sample_corpus))
    )
    assert list(held_out_flags) == held_out
    expected = np.exp(log_densities[1] - np.logaddexp.reduce(log_densities))
    np.testing.assert_allclose(scores, expected, atol=1e-6)


def test_rejects_noise_and_blank_texts_but_accepts_unseen_prose(
    spark, sample_corpus, tmp_path
):
    rng = random.Random(2)

    def make_noise(alphabet: str, n_words: int) -> str:
        lengths = rng.choices(range(3, 10), k=n_words)
        return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)

    consonants = "bcdfghjklmnpqrstvwxz"
    texts = [
        None,
        "",
        " \n\t",
        *(make_noise(consonants, n_words) for n_words in (10, 60, 300)),
    ]
    texts += [make_noise(f"{consonants}aeiouy", n_words) for n_words in (60, 300)]
    prose = [
        "The committee met on Tuesday to discuss the new library, which will open next spring. "
        "Several residents asked whether the building would have enough space for children.",
        "Комитет собрался во вторник, чтобы обсудить новую библиотеку.",
    ]
    expected = [0] * len(texts) + [1] * len(prose)
    texts += prose
    extra_docs = create_df(
        spark, "doc_id long, text string", [(-1 - n, t) for n, t in enumerate(texts)]
    )
    documents = spark.read.parquet(f"{sample_corpus}/documents.parquet").select(
        extra_docs.columns
    )
    documents.union(extra_docs).write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{sample_corpus}/labels.parquet")
    scores = quality.quality_scores(spark, str(tmp_path)).where(F.col("doc_id") < 0)
    assert [
        row.predicted for row in scores.orderBy(F.desc("doc_id")).collect()
    ] == expected


def test_predicts_held_out_labels_accurately(spark):
    folder = get_data_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = (
        quality.quality_scores(spark, folder)
        .where(F.col("held_out"))
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out, "quality", "predicted"))
    assert confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 19 * confusion_matrix[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    flipped = F.when(quality.is_held_out(F.col("doc_id")), 1 - F.col("quality"))
    labels = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    labels.withColumn("quality", F.coalesce(flipped, "quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    scores = [
        collect_sorted_rows(quality.quality_scores(spark, folder), "doc_id", "score")
        for folder in (sample_corpus, str(tmp_path))
    ]
    np.testing.assert_allclose(*scores, atol=1e-9)


def test_scores_without_shrinkage_match_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    n_features = len(quality.STATISTICS)
    classes = [
        rng.normal(size=(60, n_features)),
        rng.normal(0.3, 1.3, size=(90, n_features)),
    ]
    features = np.concatenate(classes)
    examples = create_df(
        spark,
        EXAMPLE_SCHEMA,
        [(x.tolist(), int(n >= 60)) for n, x in enumerate(features)],
    )
    model = quality.fit_discriminant(
        examples, pooled_share=0, diagonal_share=0, noise_share=0
    )

    densities = []
    for samples in classes:
        covariance = np.cov(samples.T, bias=True)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        coefficient = (len(samples) + 1) / math.sqrt(np.linalg.det(covariance))
        densities.append(coefficient * np.exp(-distances / 2))
    scores = [
        row[0] for row in examples.select(model.score(F.col("statistics"))).collect()
    ]
    np.testing.assert_allclose(scores, densities[1] / sum(densities), atol=1e-9)


@pytest.mark.parametrize(
    ("labels", "score"), [([None, 7], 0.5), ([1, 1], 0.75), ([0, 0, 1, 1], 0.5)]
)
def test_score_equals_prior_for_missing_classes_and_identical_examples(
    spark, labels, score
):
    examples = create_df(
        spark, EXAMPLE_SCHEMA, [([1.0] * len(quality.STATISTICS), n) for n in labels]
    )
    model = quality.fit_discriminant(examples)
    assert examples.select(model.score(F.col("statistics"))).first()[
        0
    ] == pytest.approx(score)


def test_sampled_size_per_source_is_within_tolerance_of_target(spark, corpus):
    mix = mixing.mixed_sources(spark, corpus)
    targets = mix.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets, corpus, mixing.SOURCE_TARGETS_SQL)
    totals = mix.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    for _, target, sampled_words, max_size in totals.collect():
        assert abs(sampled_words - target) <= max_size / 2 + 0.5
    assert mix.where(~F.col("taken").between(0, 3 * F.col("size"))).isEmpty()


def test_threshold_sampling_matches_sorting_each_source_by_hash(spark, corpus):
    sample_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(0)), 64 - mixing.SAMPLE_HASH_BITS
    )
    cumulative_words = Counter()
    for row in (
        mixing.mixed_sources(spark, corpus)
        .where(F.col("size") > 0)
        .orderBy(sample_hash)
        .collect()
    ):
        full_epochs, remainder = divmod(math.floor(row.target + 0.5), row.source_size)
        has_extra_copy = 2 * (remainder - cumulative_words[row.source]) > row.size
        cumulative_words[row.source] += row.size
        assert row.taken == row.size * (full_epochs + has_extra_copy)


def test_mixes_are_nested_across_budgets_and_independent_of_partitioning(
    spark, monkeypatch
):
    sizes = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 100 == 0, "rare")
        .when(F.col("id") % 3 > 0, "web")
        .alias("source"),
        (F.col("id") % 7 + 1).alias("size"),
    )

    def compute_mix(df):
        thresholds = mixing.compute_sampling_thresholds(
            df, F.lit(1), budgets=[0.1, 0.11, 1.5]
        )
        return mixing.apply_sampling_thresholds(df, thresholds).toPandas()

    baseline = compute_mix(sizes)
    repeats = baseline.pivot(index="doc_id", columns="budget", values="repeats")
    assert (np.diff(repeats.to_numpy()) >= 0).all()
    assert (baseline[baseline["source"] == "rare"]["repeats"] == 3).all()
    baseline["taken"] = baseline["repeats"] * baseline["size"]
    totals = baseline.groupby(["budget", "source", "target"], dropna=False)[
        "taken"
    ].sum()
    assert all(
        abs(sampled_words - target) <= 4
        for (_, _, target), sampled_words in totals.items()
    )
    assert totals[1.5].sum() == pytest.approx(1.5 * 80_000, abs=15)

    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    repartitioned = compute_mix(sizes.repartition(5))
    assert repartitioned.pivot(
        index="doc_id", columns="budget", values="repeats"
    ).equals(repeats)


def test_mixing_handles_unweighted_sources_empty_sources_and_duplicates(spark):
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", 20), (2, "b", 40), (3, "c", 0)]
    sizes = create_df(spark, SIZE_SCHEMA, rows).withColumn("threshold", F.lit("mine"))
    thresholds = mixing.compute_sampling_thresholds(
        sizes, F.when(F.col("source") != "b", 1)
    )
    mix = mixing.apply_sampling_thresholds(sizes, thresholds)
    assert collect_sorted_rows(mix, "doc_id", "repeats", "threshold") == [
        (doc_id, repeats, "mine")
        for doc_id, repeats in [(None, 2), (1, 2), (1, 2), (2, 0), (3, 0)]
    ]


def test_search_matches_sql(spark, corpus):
    result = vector_search.nearest_vectors(spark, corpus)
    assert_matches_sql(result, corpus, vector_search.TOP_K_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize(
    "tile_bytes", [2, 1000], ids=["segment per tile", "segments per tile"]
)
def test_search_on_stored_multi_segment_index_matches_sql(
    spark, awkward_corpus, tmp_path, tile_bytes
):
    vectors = vector_search.quantise(
        spark.read.parquet(f"{awkward_corpus}/embeddings.parquet")
    )
    vector_search.build_index(vectors, segment_rows=3).write.parquet(
        f"{tmp_path}/index"
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    result = vector_search.search(
        spark.read.parquet(f"{tmp_path}/index"), queries, 5, tile_bytes
    )
    assert_matches_sql(result, awkward_corpus, vector_search.TOP_K_INNER_PRODUCTS_SQL)


def run_vector_search(
    spark, rows: list[tuple], query_ids: list[int], k: int, scale: int = 256
) -> list:
    embeddings = create_df(spark, "vec_id long, embedding array<float>", rows)
    vectors = vector_search.quantise(embeddings, scale)
    queries = vectors.where(F.col("vec_id").isin(query_ids))
    return collect_sorted_rows(
        vector_search.search(vector_search.build_index(vectors, 3), queries, k)
    )


def test_search_handles_fewer_than_k_vectors_duplicates_and_null_ids(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [-2.0]), (None, [5.0])]
    expected = [(1, 1, 2, -2), (2, 1, 1, -2), (2, 2, 1, -2)]
    assert run_vector_search(spark, rows, [1, 2], k=5, scale=1) == expected


def test_search_handles_large_values_and_raises_only_on_overflow_in_top_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2e7, 0.0]),
        (3, [0.0, 2e7]),
        (4, [-3e38, 0.5]),
        (5, [0.5, -3e38]),
    ]
    top_score = 256 * 256 * 20_000_000
    assert run_vector_search(spark, rows, [1, 3], k=2) == [
        (1, 1, 2, top_score),
        (1, 2, 5, 256 * 128),
        (3, 1, 4, top_score // 2),
        (3, 2, 1, 0),
    ]
    with pytest.raises(SparkRuntimeException, match="score of 4 for 1 exceeds 64 bits"):
        run_vector_search(spark, rows, [1], k=4)


@pytest.mark.parametrize("index_gigabytes", [0.01, 1, 1000])
def test_tiles_fit_in_memory_maintain_parallelism_and_limit_index_replication(
    index_gigabytes,
):
    index_bytes = int(index_gigabytes * 1024**3)
    segments = index_bytes // 1024**2
    query_bytes = index_bytes // 8
    shards, blocks = vector_search.compute_tile_counts(
        segments, index_bytes, query_bytes, tasks=48
    )
    assert max(index_bytes / shards, query_bytes / blocks) <= vector_search.TILE_BYTES
    assert shards * blocks > 24
    assert blocks <= max(4, query_bytes / vector_search.TILE_BYTES)
