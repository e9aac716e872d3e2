"""Detect and redact PII with a weakly supervised span classifier that needs no manual labels.

1. A single scan generates candidate spans, on which regex, gazetteer and context labelers vote.
2. Spark counts each vote pattern over the whole corpus. From those counts,
   expectation-maximisation estimates each labeler's reliability from its agreement with the
   others (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates", 1979).
3. The label model's probabilities are soft labels for a logistic classifier over a span's votes,
   shape, words and context (Ratner et al., "Data Programming", 2016). That classifier makes the
   final prediction, and can also detect spans on which all labelers abstain.

E-mail addresses, IP addresses, card numbers and international phone numbers that pass validation
(base spans) skip voting and are always treated as PII. Texts are never shuffled or persisted.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetflow.llm.span_labelers import (
    ABSTAIN,
    BASE_KINDS,
    LABELERS,
    VOTED_KINDS,
    PiiKind,
    find_base_spans,
    candidates,
)
from fleetflow.session import reliable_checkpoint

PROBABILITY_THRESHOLD = 0.5
MAX_TRAINING_SPANS = 50_000
NUM_FEATURE_BUCKETS = 2**16
EM_ITERATIONS = 200
GRADIENT_STEPS = 200
L2_PENALTY = 2.0

# Prior on each labeler's reliability, and its strength as a pseudo-count of spans.
PRIOR_RELIABILITY = 0.85
PRIOR_SPAN_COUNT = 10
# Log odds that a span is PII when the votes cancel out, and when all labelers abstain.
TIED_LOG_ODDS = -0.25
ALL_ABSTAIN_LOG_ODDS = -2.5

# Votes and features are null for base spans.
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
PROPOSAL_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's ``reliability`` for one PII kind: the probability that its vote is correct."""

    reliability: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Estimate reliabilities by expectation-maximisation from vote patterns and their counts.

        Patterns with a single vote are excluded, as they would only reinforce the current estimate.
        """
        counts = counts * (np.abs(votes).sum(axis=1) > 1)
        reliability = np.full(len(LABELERS), PRIOR_RELIABILITY)
        for _ in range(EM_ITERATIONS):
            p_correct = _sigmoid(votes * cls(reliability).evidence(votes)[:, None])
            n_correct = counts @ (p_correct * np.abs(votes))
            n_votes = counts @ np.abs(votes)
            estimate = (n_correct + PRIOR_SPAN_COUNT * PRIOR_RELIABILITY) / (
                n_votes + PRIOR_SPAN_COUNT
            )
            # Clip at 0.5: a labeler may be uninformative, but its votes are never inverted.
            reliability = np.maximum(estimate, 0.5)
        return cls(reliability)

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of PII to non-PII for each row of ``votes``."""
        return votes @ np.log(self.reliability / (1 - self.reliability))

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log odds that a span is PII for each row of ``votes``."""
        return np.where(
            votes.any(axis=1),
            TIED_LOG_ODDS + self.evidence(votes),
            ALL_ABSTAIN_LOG_ODDS,
        )


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model that adds feature weights to the log odds from each kind's label model."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray

    def probabilities(self, spans: Sequence[dict]) -> np.ndarray:
        """Return the probability that each proposed span is PII. Base spans always get 1."""
        probabilities = np.ones(len(spans))
        voted_indices = [i for i, span in enumerate(spans) if span["votes"]]
        if voted_indices:
            log_odds, features = self.inputs([spans[i] for i in voted_indices])
            probabilities[voted_indices] = _sigmoid(
                log_odds + self.weights[features].sum(axis=1)
            )
        return probabilities

    def inputs(self, spans: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return each voted span's label model log odds and hashed features, including votes."""
        kinds, votes = (
            np.array([span[name] for span in spans]) for name in ("kind", "votes")
        )
        log_odds = np.zeros(len(spans))
        for kind in np.unique(kinds):
            log_odds[kinds == kind] = self.label_models[kind].log_odds(
                votes[kinds == kind]
            )
        features = [
            [_hash_feature(span["kind"], *span["votes"]), *span["features"]]
            for span in spans
        ]
        return log_odds, np.array(features)


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all its spans as a string."""
    detections = detect_pii(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def detect_pii(
    documents: DataFrame,
    kinds: tuple[PiiKind, ...] = VOTED_KINDS,
    training_spans: int = MAX_TRAINING_SPANS,
) -> DataFrame:
    """Fit a classifier on ``documents`` and return each row's ``doc_id`` and detected ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. Spans are ordered by start and then kind, base kinds first. Spans of different
    kinds may overlap, but a voted span never overlaps a base span.

    A null or empty text has no spans. Texts are scanned without truncation, in linear time.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored,
    and empty input produces empty output.
    """
    proposals = reliable_checkpoint(propose_spans(documents, kinds))
    return select_spans(proposals, fit_classifier(proposals, kinds, training_spans))


def propose_spans(
    documents: DataFrame, kinds: tuple[PiiKind, ...] = VOTED_KINDS
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: base spans, and candidates with their votes and features."""

    def propose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                _propose_text_spans(text.as_py() or "", kinds) for text in batch["text"]
            ]
            yield pa.record_batch([batch["doc_id"], spans], PROPOSAL_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(propose_batches, from_arrow_schema(PROPOSAL_SCHEMA))


def fit_classifier(
    proposals: DataFrame,
    kinds: tuple[PiiKind, ...] = VOTED_KINDS,
    training_spans: int = MAX_TRAINING_SPANS,
) -> SpanClassifier:
    """Fit the label models on all votes, then train the classifier on their soft labels.

    Each kind has only 27 vote patterns, so their counts are cheap to collect. The weights are
    fitted on at most ``training_spans`` candidates, sampled by hash and roughly balanced across
    kinds. ``proposals`` is read twice, so checkpoint it.
    """
    voted_spans = proposals.select("doc_id", F.inline("spans")).where(
        F.col("votes").isNotNull()
    )
    vote_patterns = defaultdict(list)
    for kind, votes, count in sorted(
        voted_spans.groupBy("kind", "votes").count().collect()
    ):
        vote_patterns[kind].append([*votes, count])
    label_models, kind_totals = {}, []
    for kind in kinds:
        pattern_counts = np.array(vote_patterns[kind.name], np.int64).reshape(
            -1, len(LABELERS) + 1
        )
        label_models[kind.name] = LabelModel.fit(
            pattern_counts[:, :-1], pattern_counts[:, -1]
        )
        kind_totals += [F.lit(kind.name), F.lit(int(pattern_counts[:, -1].sum()))]

    # "lot" approximates a span's random rank within its kind. Filtering on it keeps the sort small.
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "start", "features"), 11) / 2**53
    )
    sample = (
        voted_spans.withColumn(
            "lot", uniform * F.create_map(*kind_totals)[F.col("kind")]
        )
        .where(F.col("lot") < training_spans)
        .orderBy("lot")
        .limit(training_spans)
        .select("kind", "votes", "features")
    )
    untrained = SpanClassifier(label_models, np.zeros(NUM_FEATURE_BUCKETS))
    return _fit_weights(untrained, sample.toArrow().to_pylist()) if kinds else untrained


def select_spans(proposals: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Filter ``spans`` to those that ``classifier`` accepts, adding a ``probability`` to each."""

    @F.arrow_udf("array<double>")
    def score_spans(spans: pa.Array) -> pa.Array:
        probabilities = classifier.probabilities(spans.flatten().to_pylist())
        offsets = spans.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], probabilities)

    def with_probability(span: Column, probability: Column) -> Column:
        return span.dropFields("votes", "features").withField(
            "probability", probability
        )

    spans = F.zip_with("spans", "probabilities", with_probability)
    return proposals.select(
        "doc_id", "spans", score_spans("spans").alias("probabilities")
    ).select(
        "doc_id",
        F.filter(
            spans, lambda span: span["probability"] >= PROBABILITY_THRESHOLD
        ).alias("spans"),
    )


def redact_pii(
    text: Column, classifier: SpanClassifier, kinds: tuple[PiiKind, ...] = VOTED_KINDS
) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Nulls stay null.

    Overlapping spans are merged and take the kind of the first. This needs no shuffle, and the
    classifier may have been fitted on other documents.
    """

    def redact(text: str) -> str:
        parts, position = [], 0
        spans = _propose_text_spans(text, kinds)
        for span, probability in zip(spans, classifier.probabilities(spans)):
            if probability >= PROBABILITY_THRESHOLD:
                if span["start"] >= position:
                    parts += [
                        text[position : span["start"]],
                        f"[{span['kind'].upper()}]",
                    ]
                position = max(position, span["end"])
        return "".join(parts) + text[position:]

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in texts.to_pylist()], pa.string()
        )

    return redact_batch(text)


def _propose_text_spans(text: str, kinds: tuple[PiiKind, ...]) -> list[dict]:
    spans, base_mask = [], bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        spans.append((kind, start, end, None, None))
        base_mask[start:end] = b"\1" * (end - start)
    for kind, start, end, votes, raw_features in candidates(text, kinds):
        if base_mask.find(1, start, end) < 0:
            features = [
                _hash_feature(kind, i, value) for i, value in enumerate(raw_features)
            ]
            spans.append((kind, start, end, votes, features))
    return [
        dict(zip(SPAN_TYPE.names, span))
        for span in sorted(spans, key=lambda span: span[1])
    ]


def _fit_weights(untrained: SpanClassifier, spans: list[dict]) -> SpanClassifier:
    """Fit L2-regularised weights to the label model's soft labels by accelerated gradient descent.

    The data is augmented with an all-abstain copy of each span, so the weights learn to predict
    from its text features alone. With few examples, regularisation keeps predictions close to the
    label model's.
    """
    if not spans:
        return untrained
    abstained_spans = [span | {"votes": [ABSTAIN] * len(LABELERS)} for span in spans]
    log_odds, features = untrained.inputs(spans + abstained_spans)
    labels = np.tile(_sigmoid(log_odds[: len(spans)]), 2)
    n_features = features.shape[1]
    buckets = features.ravel()
    curvature = (
        np.bincount(buckets, minlength=NUM_FEATURE_BUCKETS) * n_features / 4
        + L2_PENALTY
    )

    weights = lookahead = untrained.weights
    for step in range(GRADIENT_STEPS):
        errors = _sigmoid(log_odds + lookahead[features].sum(axis=1)) - labels
        gradient = (
            np.bincount(buckets, errors.repeat(n_features), NUM_FEATURE_BUCKETS)
            + L2_PENALTY * lookahead
        )
        previous_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return SpanClassifier(untrained.label_models, weights)


def _hash_feature(*parts: str | int) -> int:
    return zlib.crc32(" ".join(map(str, parts)).encode()) % NUM_FEATURE_BUCKETS


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
