"""Tests for importance resampling against SQL and full-sort reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetflow.llm import resampling
from fleetflow.llm.ordering import with_global_rank
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"


def test_ranks_match_sql(spark, corpus):
    result = resampling.resampled_documents(spark, corpus)
    assert_matches_sql(result, corpus, resampling.IMPORTANCE_RANKS_SQL)


def test_bigram_resampling_matches_reference_with_duplicates_and_null_ids(spark):
    rows = [
        (1, "A b, c"),
        (1, "A b, c"),
        (None, "a b É"),
        (2, "x_y z"),
        (3, "lone"),
        (4, None),
    ]
    rows += [(5, "a b a b\xa0é 7")]

    def hash_ngrams(text: str | None) -> list[int]:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        bigrams = [b" ".join(pair) for pair in zip(words, words[1:])]
        return [zlib.crc32(ngram) % 50 for ngram in words + bigrams]

    source_freq = Counter(b for _, text in rows for b in hash_ngrams(text))
    target_freq = Counter(hash_ngrams("a b c"))
    expected = []
    for doc_id, text in rows:
        ratios = (
            (target_freq[b] + 1)
            * (source_freq.total() + 50)
            / ((source_freq[b] + 1) * (target_freq.total() + 50))
            for b in hash_ngrams(text)
        )
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        expected.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                log_weight,
                doc_id and log_weight + gumbel_noise,
                False,
            ]
        )
    eligible = [row for row in expected if row[0] in (1, 2, 5)]
    for row in sorted(eligible, key=lambda row: -row[3])[:3]:
        row[4] = True

    documents = create_df(spark, TEXT_SCHEMA, rows)
    target = create_df(spark, TEXT_SCHEMA, [(1, "a b c")])
    result = resampling.resample(
        documents, target, 80, 2, resampling.HashedNgramFeaturizer(50, 2), seed=7
    )
    assert Counter(collect_sorted_rows(result.drop("n_words"))) == Counter(
        map(tuple, expected)
    )


def test_samples_documents_similar_to_target(spark):
    rng = random.Random(1)

    def make_text(topic: str) -> str:
        stems = rng.choices([topic, "any"], k=30)
        return " ".join(f"{stem}{rng.randrange(20)}" for stem in stems)

    rows = [(n, make_text("law" if n % 10 == 0 else "sport")) for n in range(300)]
    target = create_df(spark, TEXT_SCHEMA, [(n, make_text("law")) for n in range(200)])
    result = resampling.resample(create_df(spark, TEXT_SCHEMA, rows), target)
    assert collect_sorted_rows(result.filter(F.col("drawn")), "doc_id") == [
        (n,) for n in range(0, 300, 10)
    ]


@pytest.fixture(scope="module")
def scored(spark):
    """Return a DataFrame where every row appears twice and a third of the rows tie at score 0."""
    doc_id = F.col("id") % 3000
    score = F.when(doc_id % 3 == 0, 0).otherwise(F.xxhash64(doc_id) % 5000)
    return spark.range(6000, numPartitions=5).select(
        doc_id.alias("doc_id"), score.alias("score"), F.lit("mine").alias("rank")
    )


@pytest.mark.parametrize("count", [0, 1, 601, 3001, 5999, 7000])
def test_flags_exactly_the_top_k_rows(scored, count):
    ranked_rows = sorted(collect_sorted_rows(scored), key=lambda row: (-row[1], row[0]))
    expected = [(*row, i < count) for i, row in enumerate(ranked_rows)]
    assert collect_sorted_rows(
        resampling.flag_top_k(scored, count, accuracy=50)
    ) == sorted(expected)


def test_cutoff_bounds_are_tight_and_widen_when_sketch_is_inaccurate(
    scored, monkeypatch
):
    scores = sorted(
        (score for (score,) in collect_sorted_rows(scored, "score")), reverse=True
    )
    low, high, _ = resampling.find_cutoff_bounds(scored, 600, 6000, accuracy=10_000)
    assert sum(low <= score <= high for score in scores) <= 10

    calls, original_fn = [], F.percentile_approx
    monkeypatch.setattr(
        F, "percentile_approx", lambda *a: calls.append(a) or original_fn(*a)
    )
    low, high, n_above = resampling.find_cutoff_bounds(
        scored, 600, 6000, accuracy=5, margin=0.001
    )
    assert len(calls) > 1
    assert low <= scores[599] <= high and n_above == sum(
        score > high for score in scores
    )


def test_global_ranks_are_consecutive_across_range_partitions(spark, scored):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result = with_global_rank(scored, F.desc("score"), "doc_id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranked_rows = sorted(
        collect_sorted_rows(scored, "score", "doc_id"),
        key=lambda row: (-row[0], row[1]),
    )
    expected = [(rank, *row) for rank, row in enumerate(ranked_rows, start=1)]
    assert collect_sorted_rows(result, "rank", "score", "doc_id") == expected
    assert (
        result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )
