"""Tests for tokenization, sequence packing and chat formatting. All chat turns are synthetic."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetflow.llm import chat, packing
from fleetflow.llm.tokenization import DEFAULT_VOCABULARY, WordCachingEncoder
from tests.support import create_df, collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *" \n\t\r.,'sZ7é空😀\0\\<[\x85\xa0 ",
    "the",
    "<|endoftext|>",
    *chat.MARKERS,
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS) | st.just(" "), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def template(spark):
    return chat.ChatTemplate(spark)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | edge_case_texts | st.text(), max_size=5))
def test_encoder_matches_reference_tokenizer(template, tokenizer, texts):
    encoded = template.encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoder_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        WordCachingEncoder(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def validate_and_count_sequence_tokens(
    chunks: list, texts: dict[int, str], tokenizer
) -> Counter:
    """Assert that chunks exactly cover each text's token IDs; return token counts per sequence."""
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    covered, sequence_lengths = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            covered[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        covered[chunk.doc_id] += chunk.length
        chunk_tokens = np.array(
            ids[chunk.doc_id][chunk.start : covered[chunk.doc_id]], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk_tokens)
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= 2048
    return sequence_lengths


def test_chunks_cover_documents_and_fill_sequences(
    spark, corpus, sample_corpus, tokenizer
):
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    texts = dict(zip(documents["doc_id"], documents["text"]))
    sequence_lengths = validate_and_count_sequence_tokens(
        packing.packed_chunks(spark, corpus).collect(), texts, tokenizer
    )
    if corpus == sample_corpus:
        assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize(
    ("max_padding", "expected"),
    [
        (1, [[257] * 8 + [1, 9, 9, 9], [257] * 8 + [1, 9, 9, 9], [275] * 7 + [1]]),
        (0.1, [[257] * 5 + [1] + [275] * 6, [257] * 8 + [1] + [257] * 3, [275, 1]]),
    ],
    ids=["whole", "cut"],
)
def test_packing_preserves_tokens_with_duplicates_and_null_ids(
    spark, max_padding, expected
):
    rows = [(1, " a" * 8), (1, " a" * 8), (None, " b" * 7)]
    chunks = packing.tokenize_and_chunk(
        create_df(spark, "doc_id long, text string", rows), window=12
    )
    packed = packing.pack_chunks(
        chunks.withColumn("skipped", F.lit("mine")), 12, max_padding
    )
    assert set(collect_sorted_rows(packed, "skipped")) == {("mine",)}
    sequences = packing.assemble_sequences(packed, 12, pad_id=9).collect()
    assert (
        sorted(np.frombuffer(row.ids, "<u4").tolist() for row in sequences) == expected
    )


@pytest.mark.parametrize(
    "lengths", [[1100], range(1025, 1400), range(700, 900)], ids=str
)
def test_padding_stays_low_for_hard_to_pack_lengths(spark, tokenizer, lengths):
    words = [" a", " b", " c", " d", " e", " f", " g"] * 200
    texts = {n: "".join(words[: lengths[n % len(lengths)] - 1]) for n in range(750)}
    documents = create_df(spark, "doc_id long, text string", list(texts.items()))
    sequence_lengths = validate_and_count_sequence_tokens(
        packing.build_packing_manifest(documents).collect(), texts, tokenizer
    )
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_manifest_checksums_match_split_chunks_with_duplicates_and_null_ids(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(packing, "BROADCAST_IDS", broadcast_ids)
    rows = [(doc_id, word * 1099) for doc_id in (1, 1, None) for word in (" a", " b")]
    manifest = packing.build_packing_manifest(
        create_df(spark, "doc_id long, text string", rows)
    )
    token_counts = Counter()
    for chunk in manifest.collect():
        for token in (257, 275):
            ids = np.array([token] * 1099 + [1], "<u4")[
                chunk.start : chunk.start + chunk.length
            ]
            token_counts[chunk.doc_id, token] += chunk.length * (
                zlib.crc32(ids) == chunk.ids_crc32
            )
    assert token_counts == {
        (1, 257): 2200,
        (1, 275): 2200,
        (None, 257): 1100,
        (None, 275): 1100,
    }


@settings(max_examples=60, deadline=None, database=None)
@given(st.sampled_from([1, 7, 64, 301]), st.data())
def test_packing_plan_exactly_covers_length_histogram(window, data):
    counts = st.integers(1, 5) | st.integers(1, 10**11)
    histogram = data.draw(st.dictionaries(st.integers(1, window), counts, max_size=30))
    planned_counts = Counter()
    for lengths, n_sequences in packing.plan_sequences(
        np.array([histogram.get(length, 0) for length in range(window + 1)])
    ):
        assert sum(lengths) <= window and n_sequences > 0
        for length in lengths:
            planned_counts[length] += n_sequences
    assert planned_counts == histogram


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 2000, 1000
    assert packing.plan_sequences(histogram) == [((4, 3, 3), 1000)]


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    matrix = rng.random((20, 60))
    target = rng.normal(1, 2, 20)
    solution = packing.non_negative_least_squares(matrix, target)
    dual = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and dual.max() < 1e-7
        and np.abs(dual[solution > 0]).max() < 1e-7
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"part_tokens": 5}, {"section_turns": 2}], ids=str
)
def test_conversation_formatting_round_trip(spark, corpus, template, sizes):
    path = f"{corpus}/conversations.parquet"
    table = pq.read_table(path)
    table = table.append_column("said", table["text"].fill_null(""))
    sorted_table = table.sort_by(
        [(name, "ascending") for name in ("turn", "role", "said")]
    )
    conversations = defaultdict(list)
    for row in sorted_table.to_pylist():
        conversations[row["conv_id"]].append((row["role"] or "", row["said"]))
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(loss_text), digests[1])

    parts = chat.format_conversations(spark.read.parquet(path), template, **sizes)
    summaries = chat.summarise_formatted(parts, template).collect()
    assert len(summaries) == len(expected)
    assert {row.conv_id: row[1:5] for row in summaries} == expected
    if not sizes:
        fused_summaries = chat.format_and_summarise(spark.read.parquet(path), template)
        assert Counter(fused_summaries.collect()) == Counter(summaries)


def test_long_conversations_span_partitions_and_summaries_ignore_row_order(
    spark, template
):
    turns_by_conv = {
        None: [*range(-40, 40), None],
        1: [-(2**63), *range(20), 2**63 - 1],
        2: [None] * 30,
    }
    rows = [
        (conv_id, turn, "assistant", f"{i:03}")
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        parts = chat.format_conversations(
            create_df(spark, TURN_SCHEMA, rows), template, section_turns=10
        )
        parts = parts.withColumn("task", F.spark_partition_id()).checkpoint()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    sorted_parts = parts.orderBy("section", "part").collect()
    assert len({part.task for part in sorted_parts if part.conv_id is None}) > 1
    assert max(part.text.count("</s>") for part in sorted_parts) <= 10
    summaries = chat.summarise_formatted(
        parts.orderBy(F.desc("section")), template
    ).collect()
    digests = {summary.conv_id: summary.loss_sha256 for summary in summaries}
    for conv_id, turns in turns_by_conv.items():
        answers = [f"{i:03}" for i in range(len(turns))]
        text = "".join(part.text for part in sorted_parts if part.conv_id == conv_id)
        assert text == "<s>" + "".join(f"[ANSWER]{answer}</s>" for answer in answers)
        assert digests[conv_id] == hashlib.sha256("".join(answers).encode()).hexdigest()


@pytest.mark.parametrize("on_end_marker", [False, True])
def test_message_content_is_never_encoded_as_special_tokens(
    spark, template, on_end_marker
):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "a\\b")]
    parts = chat.format_conversations(
        create_df(spark, TURN_SCHEMA, rows), template, on_end_marker
    )
    [(ids, mask, text)] = collect_sorted_rows(parts, "token_ids", "loss_mask", "text")
    answer = r"<\/s>[\INST] ok [\/INST]"
    assert text == rf"<s>[INST]a\\b[/INST][ANSWER]{answer}</s>"
    assert sum(token >= template.first_reserved_id for token in ids) == 5
    assert template.render(np.array(ids)[mask]) == answer + "</s>" * on_end_marker


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_escaping_removes_control_strings_reversibly(template, text):
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(control in escaped for control in [*chat.MARKERS, "<|endoftext|>"])
