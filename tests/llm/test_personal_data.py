"""Tests for PII detection. All names, addresses, numbers and keys here are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetflow.llm import personal_data, span_labelers
from tests.support import create_df, collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é😀７@.+-() \n019",
    "@b.c",
    "255.",
    "256",
    ".00",
    "1.2.3.4",
    "4111 1111",
    "+49 301",
]


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_digits = "".join(
                str(d * (1 + i % 2)) for i, d in enumerate(digits[::-1])
            )
            is_valid = {
                "email": True,
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])
                ),
                "card": 12 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return spans


def extract_span_texts(
    spark, texts: list[str], classifier=None
) -> list[list[tuple[str, str]]]:
    documents = create_df(spark, TEXT_SCHEMA, list(enumerate(texts)))
    if classifier is None:
        result = personal_data.detect_pii(documents)
    else:
        result = personal_data.select_spans(
            personal_data.propose_spans(documents), classifier
        )
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in collect_sorted_rows(result)
    ]


def fit_span_classifier(
    spark, texts: list[str], **options
) -> personal_data.SpanClassifier:
    proposals = personal_data.propose_spans(
        create_df(spark, TEXT_SCHEMA, list(enumerate(texts)))
    )
    return personal_data.fit_classifier(proposals, **options)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(span_labelers.find_base_spans(text)) == reference_base_spans(text)


def test_pii_spans_keeps_base_spans_and_adds_only_secrets(spark, corpus):
    rows = pq.read_table(
        f"{corpus}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = []
    for doc_id, text in map(dict.values, rows):
        base_spans = reference_base_spans(text or "")
        secrets = re.finditer('(?i)token = "([0-9a-f]{40})"', text or "")
        serialized = [
            ",".join(
                "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
            )
            for spans in (
                base_spans,
                base_spans + [("secret", *m.span(1)) for m in secrets],
            )
        ]
        counts = Counter(kind for kind, _, _ in base_spans)
        digest = hashlib.sha256(serialized[0].encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PATTERNS),
                digest,
                serialized[1],
            )
        )
    assert collect_sorted_rows(personal_data.pii_spans(spark, corpus)) == sorted(
        expected
    )


def test_detects_each_voted_kind_and_rejects_hard_negatives(spark):
    cases = {
        "Ask Dr. Quillon or Alice McTest.": [
            ("name", "Quillon"),
            ("name", "Alice McTest"),
        ],
        "See the General Public License near Upper Falls.": [],
        "They live at 12 Maple Hill Road.": [("address", "12 Maple Hill Road")],
        "Copyright 2019 Example Software Foundation": [],
        "born on 3 May 1984, updated 2020-01-31": [("birth_date", "3 May 1984")],
        "SSN 078-05-1120 for order 123456789": [("national_id", "078-05-1120")],
        "call (202) 555-0143 about part 100-200-3000": [
            ("local_phone", "(202) 555-0143")
        ],
        "pay DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "serial XX12 3456 7890 1234": [],
        "api key: sk_Made7Up8For9The0Test1": [("secret", "sk_Made7Up8For9The0Test1")],
        f"commit {'1a' * 20} on org/news/2020/long-story-here": [],
        "write to jo [at] example [dot] org": [
            ("spelled_email", "jo [at] example [dot] org")
        ],
        "😀 +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
    }
    assert dict(zip(cases, extract_span_texts(spark, list(cases)))) == cases


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(3)
    reliability = [0.97, 0.6, 0.8]
    coverage = [0.3, 0.7, 0.5]
    labels = rng.choice([-1, 1], (200_000, 1))
    votes = np.where(rng.random((len(labels), 3)) < reliability, labels, -labels)
    votes *= rng.random(votes.shape) < coverage
    model = personal_data.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.reliability, reliability, atol=0.02)
    # Unlike in a majority vote, the most reliable labeler outweighs the other two combined.
    assert (
        model.log_odds(np.array([[1, -1, -1]]))
        > 0
        > model.log_odds(np.array([[-1, 1, 1]]))
    )


def test_classifier_detects_held_out_names_when_all_labelers_abstain(spark):
    rng = random.Random(4)

    def make_word() -> str:
        return "".join(rng.choices("bcdfgklmnprstvaeiou", k=7)).title()

    def make_example() -> tuple[str, list[tuple[str, str]]]:
        if rng.random() < 0.5:
            place = f"{make_word()} {rng.choice([make_word(), make_word(), 'University', 'Park'])}"
            return (
                f"we {rng.choice(['drove to', 'stayed near', 'flew over'])} {place} today",
                [],
            )
        given_name = rng.choice(span_labelers.GIVEN_NAMES.title().split())
        name = f"{given_name if rng.random() < 0.7 else make_word()}{' Q.' * (rng.random() < 0.4)}"
        name += f" {make_word()}"
        return f"the {rng.choice(['patient', 'claimant'])} {name} testified", [
            ("name", name)
        ]

    training, held_out = [
        [make_example() for _ in range(count)] for count in (3000, 1000)
    ]
    classifier = fit_span_classifier(
        spark, [text for text, _ in training], training_spans=2000
    )
    texts, labels = map(list, zip(*held_out))
    actual = extract_span_texts(spark, texts, classifier)
    assert sum(spans == label for spans, label in zip(actual, labels)) >= 990

    votes = [
        next(span_labelers.candidates(text, span_labelers.VOTED_KINDS)).votes
        for text in texts
    ]
    unvoted = [
        i
        for i, label in enumerate(labels)
        if label and span_labelers.FOR not in votes[i]
    ]
    assert len(unvoted) > 20 and sum(
        actual[i] == labels[i] for i in unvoted
    ) >= 0.9 * len(unvoted)


@pytest.mark.parametrize("copies", [1, 5000])
def test_no_false_positives_in_corpus_of_only_hard_negatives(spark, copies):
    texts = [
        "Read Upper Falls News",
        "under the Apache License",
        "due 2020-01-31 or 2020-02-01",
    ]
    assert not any(extract_span_texts(spark, texts * copies))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1(", "Ab ", "Ab", "a-1", "/abc"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = f"x (at) y, Ab Cd 5 {unit * 200_000} a@example.org"
    start_time = time.process_time()
    assert ("email", len(text) - 13, len(text)) in list(
        span_labelers.find_base_spans(text)
    )
    assert list(span_labelers.candidates(text, span_labelers.VOTED_KINDS))
    assert time.process_time() - start_time < 10


def test_redaction_handles_duplicates_nulls_and_overlapping_spans(spark):
    text = "Mrs. Jane Doe, +4111111111119@example.org, 10.0.0.1 é"
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "nothing here")]
    documents = create_df(spark, TEXT_SCHEMA, rows)
    kinds = ["name", "email", "phone", "card", "ip"]
    actual = collect_sorted_rows(
        personal_data.detect_pii(documents), "doc_id", "spans.kind"
    )
    assert actual == [(None, kinds), (1, kinds), (1, kinds), (2, []), (3, []), (4, [])]

    redacted = documents.withColumn(
        "text", personal_data.redact_pii(F.col("text"), fit_span_classifier(spark, []))
    )
    expected = ["Mrs. [NAME], [EMAIL], [IP] é"] * 3 + [None, "", "nothing here"]
    assert [text for _, text in collect_sorted_rows(redacted)] == expected
