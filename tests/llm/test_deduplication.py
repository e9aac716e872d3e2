"""Tests for exact deduplication, line-level deduplication and near-duplicate detection."""

import hashlib
import random
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetflow.llm import exact_dedup, line_dedup, near_dedup
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (exact_dedup.exact_duplicates, exact_dedup.EXACT_DEDUP_SQL),
        (line_dedup.deduplicated_lines, line_dedup.LINE_DEDUP_SQL),
        (near_dedup.near_duplicates, near_dedup.NEAR_DEDUP_SQL),
    ],
    ids=["exact", "lines", "near"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    assert_matches_sql(query(spark, corpus), corpus, statement)


def test_oversized_buckets_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "scratch_folder", lambda _: str(tmp_path))
    rows = [(n, "common" if n % 3 == 0 else f"text {n % 100}") for n in range(300)]
    result = exact_dedup.find_exact_duplicates(
        create_df(spark, TEXT_SCHEMA, rows), table_bytes=1500
    )

    expected = []
    for doc_id, text in rows:
        dup_ids = [other_id for other_id, other_text in rows if other_text == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, max(dup_ids), len(dup_ids), doc_id == max(dup_ids), digest)
        )
    assert collect_sorted_rows(result) == expected
    assert Path(tmp_path, "level-1").exists()


def test_hash_table_handles_collisions():
    table = exact_dedup.TextHashTable()
    texts = [b"%d" % (n % 150) for n in range(300)]
    assert [table.entry_of(42, text) for text in texts] == [n % 150 for n in range(300)]


def test_handles_null_ids_and_duplicate_rows(spark):
    documents = create_df(
        spark, TEXT_SCHEMA, [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (2, "A")]
    )
    exact_result = exact_dedup.find_exact_duplicates(documents)
    assert collect_sorted_rows(exact_result.drop("text_sha256")) == [
        (None, None, 1, False),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 2, 1, True),
    ]
    near_result = near_dedup.find_near_duplicates(documents)
    assert collect_sorted_rows(near_result) == [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    for min_documents, expected in (
        (2, ["a", "b", "", "", ""]),
        (3, ["a", "b", "a", "a", "A"]),
    ):
        bitmaps = line_dedup.compute_keep_bitmaps(documents, min_documents)
        cleaned = line_dedup.apply_keep_bitmaps(documents, bitmaps)
        assert [
            text for _, text in collect_sorted_rows(cleaned, "doc_id", "text")
        ] == expected


def test_bitmaps_can_keep_first_occurrence(spark):
    documents = create_df(
        spark, TEXT_SCHEMA, [(5, "x\nb\nc\nX\nd"), (4, "a\nx\n\nx"), (6, " x\n")]
    )
    bitmaps = line_dedup.compute_keep_bitmaps(
        documents, min_documents=2, keep_first=True
    )
    assert collect_sorted_rows(bitmaps) == [
        (4, 4, 1, [(0, 3)]),
        (5, 5, 2, [(1, 2), (4, 1)]),
        (6, 2, 1, [(1, 1)]),
    ]
    cleaned = line_dedup.apply_keep_bitmaps(
        documents.withColumn("lines", F.lit(7)), bitmaps
    )
    assert collect_sorted_rows(cleaned, "text", "lines") == [
        ("", 7),
        ("a\nx\n", 7),
        ("b\nc\nd", 7),
    ]


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("block_shingles", [near_dedup.SHINGLES_PER_BLOCK, 8000])
def test_large_sparse_cluster_matches_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_dedup, "BROADCAST_IDS", 0)
    rng = random.Random(3)
    texts = [[f"w{n}" for n in range(120)]]
    for n in range(160):
        # Most texts are variants of the first; the rest form chains connected by single edges.
        words = list(texts[0] if n % 3 else rng.choice(texts))
        for _ in range(rng.choice([1, 1, 2, 3])):
            words[rng.randrange(120)] = f"edit{rng.random()}"
        texts.append(words)
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    shingles = {
        n: {tuple(words[i : i + 5]) for i in range(116)} for n, words in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]

    documents = create_df(
        spark, TEXT_SCHEMA, [(n, " ".join(words)) for n, words in texts.items()]
    )
    result = near_dedup.find_near_duplicates(
        documents, 85, block_shingles=block_shingles
    )
    assert dict(
        collect_sorted_rows(result, "doc_id", "component_id")
    ) == reference_connected_components(shingles, edges)


def test_templated_texts_match_brute_force_without_all_pairs_join(spark, monkeypatch):
    rng = random.Random(12)
    template = [f"t{n}" for n in range(240)]
    texts = [
        template + [f"own{n}.{k}" for k in range(rng.randint(30, 45))]
        for n in range(500)
    ]
    texts += [[*words[:-1], "edited"] for words in texts[:100]]
    texts += [template + [f"short{n}.{k}" for k in range(10)] for n in range(5)]
    texts = dict(zip(rng.sample(range(10_000), len(texts)), texts))
    shingles = {
        n: set(zip(*(words[i:] for i in range(5)))) for n, words in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 185 * len(shingles[a] & shingles[b])
        >= 85 * (len(shingles[a]) + len(shingles[b]))
    ]

    rows_joined = spark.sparkContext.accumulator(0)
    join_tile = near_dedup._join_tile
    monkeypatch.setattr(
        near_dedup,
        "_join_tile",
        lambda t, *args: rows_joined.add(len(t)) or join_tile(t, *args),
    )
    documents = create_df(
        spark, TEXT_SCHEMA, [(n, " ".join(words)) for n, words in texts.items()]
    )
    result = near_dedup.find_near_duplicates(documents, 85, block_shingles=16_000)
    assert dict(
        collect_sorted_rows(result, "doc_id", "component_id")
    ) == reference_connected_components(shingles, edges)
    # An all-pairs join would compare each text against 30 blocks in each of its cells.
    assert rows_joined.value < 10 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    result = near_dedup.find_near_duplicates(create_df(spark, TEXT_SCHEMA, rows), 85)
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_connected_components_on_long_shuffled_path_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *(rng.sample(range(100, 160), 2) for _ in range(40))]
    edges_df = create_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = reference_connected_components(range(160), edges)
    assert collect_sorted_rows(near_dedup.connected_components(edges_df)) == [
        (node, component_id)
        for node, component_id in expected.items()
        if component_id < node
    ]
