"""Tests for the corpus pipeline, validating each stage's output against its input."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetflow.llm.line_dedup import WHITESPACE
from fleetflow.llm.tokenization import DEFAULT_VOCABULARY
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(
    scope="module", params=["sample_corpus", "awkward_corpus", "empty_corpus"]
)
def stages(request, spark, tmp_path_factory):
    """Run the pipeline and return the input path and tables for ``documents`` and each stage."""
    corpus = request.getfixturevalue(request.param)
    folder = tmp_path_factory.mktemp("stages")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "scratch_folder", lambda _: str(folder))
        corpus_pipeline.run(spark, corpus)
    paths = [
        f"{corpus}/documents.parquet",
        *(folder / name for name, _ in corpus_pipeline.STAGES),
    ]
    return corpus, [pq.read_table(path) for path in paths]


def get_texts_by_doc_id(table) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def test_all_stages_except_last_preserve_schema(stages):
    _, (documents, *results, _) = stages
    for result in results:
        assert result.schema.names == documents.schema.names
        assert result.schema.types == documents.schema.types


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(stages):
    corpus, (documents, filtered, *_) = stages
    inputs = get_texts_by_doc_id(documents)
    retained = get_texts_by_doc_id(filtered)
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained)
        for row in labels
        if row["doc_id"] in inputs
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_deduplicates_lines_shared_by_at_least_ten_documents(stages):
    _, (_, before, after, *_) = stages

    def normalise(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = {
        doc_id: text.split("\n") for doc_id, text in get_texts_by_doc_id(before).items()
    }
    doc_freq = Counter(
        key for lines in doc_lines.values() for key in set(map(normalise, lines)) if key
    )
    expected, seen = {}, set()
    for doc_id, lines in sorted(doc_lines.items()):
        retained_lines = []
        for line in lines:
            if doc_freq[normalise(line)] < 10 or normalise(line) not in seen:
                retained_lines.append(line)
            seen.add(normalise(line))
        if retained_lines == lines or "".join(retained_lines).strip(WHITESPACE):
            expected[doc_id] = "\n".join(retained_lines)
    assert get_texts_by_doc_id(after) == expected
    assert all(row["n_chars"] == len(row["text"]) for row in after.to_pylist())


def test_line_dedup_keeps_one_copy_of_heavily_duplicated_text(spark):
    rows = [(doc_id, "first line\nsecond line") for doc_id in range(12, 0, -1)]
    docs = create_df(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(
        corpus_pipeline.remove_shared_lines(spark, docs, "unused")
    ) == [rows[-1]]


def test_keeps_one_document_per_near_duplicate_cluster(stages):
    _, (_, _, before, after, *_) = stages
    shingles_by_doc, clusters = {}, {}
    for doc_id, text in get_texts_by_doc_id(before).items():
        words = text.encode().lower().split()
        shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
            ()
        }
        cluster = {doc_id}
        for other_id, other_shingles in shingles_by_doc.items():
            overlap = len(shingles & other_shingles)
            if overlap and 100 * overlap >= 80 * (
                len(shingles) + len(other_shingles) - overlap
            ):
                cluster |= clusters[other_id]
        shingles_by_doc[doc_id] = shingles
        clusters.update(dict.fromkeys(cluster, cluster))
    assert sorted(after["doc_id"].to_pylist()) == sorted(
        {min(ids) for ids in clusters.values()}
    )


def test_mixing_approximately_preserves_total_word_count(stages):
    _, (*_, before, mix, _) = stages
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in get_texts_by_doc_id(before).items()
    }
    repeats = Counter(mix["doc_id"].to_pylist())
    assert max(repeats.values(), default=3) == 3
    max_sizes = Counter()
    for row in before.to_pylist():
        max_sizes[row["source"]] = max(max_sizes[row["source"]], sizes[row["doc_id"]])
    sampled_words = sum(sizes[doc_id] * count for doc_id, count in repeats.items())
    assert (
        abs(sampled_words - sum(sizes.values()))
        <= (max_sizes.total() + len(max_sizes)) / 2
    )


def test_stored_sequences_decode_to_mixed_documents(stages):
    _, (*_, mix, sequences) = stages
    token_counts = defaultdict(Counter)
    for row in sequences.to_pylist():
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == 2048 or len(ids) == row["n_tokens"]
        chunks = np.split(ids[: row["n_tokens"]], row["offsets"][1:])
        for doc_id, start, chunk in zip(row["doc_ids"], row["starts"], chunks):
            token_counts[doc_id].update(enumerate(chunk.tolist(), start))

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    repeats = Counter(mix["doc_id"].to_pylist())
    assert token_counts.keys() == repeats.keys()
    for doc_id, text in get_texts_by_doc_id(mix).items():
        *ids, eos_id = (token for _, token in sorted(token_counts[doc_id]))
        assert (tokenizer.decode(ids, skip_special_tokens=False), eos_id) == (text, 1)
        assert set(token_counts[doc_id].values()) == {repeats[doc_id]}


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        (corpus_pipeline.keep_good_quality, [None, 1, 1, 2, 2]),
        (corpus_pipeline.remove_shared_lines, [None, 1, 1, 2, 2, 3, 4]),
        (corpus_pipeline.remove_near_duplicates, [None, 1, 1, 3, 4]),
        (corpus_pipeline.mix_sources, [None, 1, 1, 2, 2, 3, 4]),
    ],
)
def test_stages_handle_duplicate_rows_null_ids_and_blank_texts(
    spark, empty_corpus, stage, doc_ids
):
    rows = [(doc_id, "the same few words", "web") for doc_id in (None, 1, 1, 2, 2)]
    rows += [(3, None, "web"), (4, " ", "web")]
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(stage(spark, docs, empty_corpus), "doc_id")
    ] == doc_ids
