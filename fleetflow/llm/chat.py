"""Format conversations for training by applying a chat template at the token level.

Each turn's content is tokenized separately and the template's markers are inserted as reserved
token ids, so content can never be encoded as a marker. Control strings inside content are also
escaped with a backslash, which keeps the rendered text unambiguous too:

    <s>[SYS]Be brief.[/SYS][INST]What is <\\/s>?[/INST][ANSWER]An end marker.</s>

Any other role is rendered by name, as in ``[ROLE]tool[SAYS]42[/ROLE]``.
"""

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetflow.functions.columns import integer_divide
from fleetflow.llm.ordering import with_global_rank
from fleetflow.llm.tokenization import WordCachingEncoder
from fleetflow.session import reliable_checkpoint

BOS_MARKER = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
# Markers are assigned ids after the tokenizer's vocabulary, in this order.
MARKERS = (BOS_MARKER, *sum(ROLE_MARKERS.values(), ()), *OTHER_ROLE_MARKERS)
TURNS_PER_SECTION = 1024
MAX_BROADCAST_CONVERSATIONS = 500_000
TOKENS_PER_PART = 2**18
TOKENS_PER_BATCH = 2**19
SUMMARIES_PER_BATCH = 10_000
TIE_BREAK_CHARS = 24

PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "text": pa.string(),
    }
)
# ``turns`` and ``learned`` hold SHA-256 digests if ``is_whole``, and compressed text otherwise.
DECODED_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "n_turns": pa.int64(),
        "loss_chars": pa.int64(),
        "formatted_chars": pa.int64(),
        "turns": pa.binary(),
        "learned": pa.binary(),
    }
)
SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatTemplate:
    """A chat template that maps markers to reserved token ids and escapes them in content."""

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        self.encoder = WordCachingEncoder(spark, tokenizer_path)
        self.first_reserved_id = self.encoder.vocabulary_size
        self.ids = {
            marker: self.first_reserved_id + i for i, marker in enumerate(MARKERS)
        }
        self.id_type = np.min_scalar_type(max(self.ids.values()))
        control_strings = [*MARKERS, *self.encoder.special_strings, "\\"]
        self._control = re.compile("|".join(map(re.escape, control_strings)))
        self._marker = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")

    def escape(self, content: str) -> str:
        """Insert a backslash after the first character of each control string or backslash."""
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", content
        )

    def unescape(self, content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def encode_turns(self, roles: list[str], texts: list[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each turn, including markers."""
        encoded_roles = self.encoder.encode(
            pa.array(map(self.escape, roles), pa.large_string())
        )
        encoded_texts = self.encoder.encode(
            pa.array(map(self.escape, texts), pa.large_string())
        )
        for role, role_ids, content_ids in zip(roles, encoded_roles, encoded_texts):
            start_id, *sep_ids, end_id = map(
                self.ids.get, ROLE_MARKERS.get(role, OTHER_ROLE_MARKERS)
            )
            prefix_ids = [start_id, *role_ids, *sep_ids] if sep_ids else [start_id]
            yield np.concatenate([prefix_ids, content_ids, [end_id]]).astype(
                self.id_type
            )

    def loss_mask(self, ids: np.ndarray, include_end_marker: bool) -> np.ndarray:
        """Return a mask that is true for assistant content and, optionally, its end marker."""
        is_start, is_end = (
            ids == self.ids[marker] for marker in ROLE_MARKERS["assistant"]
        )
        in_assistant_turn = is_start.cumsum() - is_start > is_end.cumsum()
        return in_assistant_turn | is_end if include_end_marker else in_assistant_turn

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including markers."""
        segments, start = [], 0
        for marker_pos in np.flatnonzero(ids >= self.first_reserved_id):
            segments.append(self.encoder.decode(ids[start:marker_pos]))
            segments.append(MARKERS[ids[marker_pos] - self.first_reserved_id])
            start = marker_pos + 1
        return "".join(segments) + self.encoder.decode(ids[start:])

    def parse(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in rendered ``text``."""
        role_by_marker = {
            start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
        }
        role_marker, sep_marker, _ = OTHER_ROLE_MARKERS
        _, *segments = self._marker.split(text)
        for marker, content in zip(segments[::2], map(self.unescape, segments[1::2])):
            if marker == role_marker:
                role_by_marker[sep_marker] = content
            elif marker in role_by_marker:
                yield role_by_marker[marker], content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    loss_on_end_marker: bool = False,
    part_tokens: int = TOKENS_PER_PART,
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``section``, ``part``, ``is_whole``, ``token_ids``, ``loss_mask`` (true for
    assistant content) and the rendered ``text``. Most conversations produce a single row with
    ``is_whole`` set. Those with more than ``section_turns`` turns are split into sections of that
    size, which are assembled in parallel. Within a section, a new part starts after the turn that
    reaches ``part_tokens``. A turn is never split, regardless of length.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    return _encode_and_sort_turns(turns, template, section_turns).mapInArrow(
        lambda batches: _assemble_parts(
            batches, template, loss_on_end_marker, part_tokens
        ),
        from_arrow_schema(PART_SCHEMA),
    )


def summarise_formatted(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode and summarise formatted conversations to verify that no content was lost or leaked.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline of each
    turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text selected by the loss mask) and
    ``formatted_chars``. Parts are decoded before any shuffle, in any order. SHA-256 is sequential,
    so the text of a multi-part conversation is then streamed through a single task.
    """
    decoded_parts = parts.select(*PART_SCHEMA.names).mapInArrow(
        lambda batches: _decode_parts(batches, template),
        from_arrow_schema(DECODED_PART_SCHEMA),
    )
    return _summarise_by_conversation(decoded_parts)


def format_and_summarise(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Fuse :func:`format_conversations` and :func:`summarise_formatted`, discarding the parts.

    Each part is decoded by the Python worker that assembled it. Chaining the two functions would
    require two workers per task, each with its own tokenizer.
    """
    decoded_parts = _encode_and_sort_turns(
        turns, template, TURNS_PER_SECTION
    ).mapInArrow(
        lambda batches: _decode_parts(
            _assemble_parts(batches, template, False, TOKENS_PER_PART), template
        ),
        from_arrow_schema(DECODED_PART_SCHEMA),
    )
    return _summarise_by_conversation(decoded_parts)


def _encode_and_sort_turns(
    turns: DataFrame, template: ChatTemplate, section_turns: int
) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoded = template.encode_turns(
            roles.fill_null("").to_pylist(), texts.fill_null("").to_pylist()
        )
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())

    sort_cols = map(F.asc_nulls_last, ["turn", "role", "tie_break"])
    return (
        _assign_sections(turns, section_turns)
        .withColumn("tie_break", F.substring("text", 1, TIE_BREAK_CHARS))
        .withColumn("ids", encode("role", "text"))
        .drop("text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *sort_cols)
    )


def _assemble_parts(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    loss_on_end_marker: bool,
    part_tokens: int,
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    parts, token_count = [], 0
    by_section = groupby(rows, itemgetter("conv_id", "section", "is_long"))
    for (conv_id, section, is_long), section_rows in by_section:
        prefix_ids = [] if section else [template.ids[BOS_MARKER]]
        token_chunks = _concat_turns_into_parts(
            prefix_ids, section_rows, template, part_tokens
        )
        for part, (ids, next_ids) in enumerate(pairwise(chain(token_chunks, [None]))):
            is_whole = not is_long and part == 0 and next_ids is None
            mask = template.loss_mask(ids, loss_on_end_marker)
            parts.append(
                (conv_id, section, part, is_whole, ids, mask, template.render(ids))
            )
            token_count += len(ids)
            if token_count >= TOKENS_PER_BATCH:
                yield pa.record_batch(list(zip(*parts)), PART_SCHEMA)
                parts, token_count = [], 0
    if parts:
        yield pa.record_batch(list(zip(*parts)), PART_SCHEMA)


def _decode_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["conv_id", "section", "part", "is_whole"]).to_pylist()
        contents = zip(batch["token_ids"], batch["loss_mask"], batch["text"])
        for row, (ids, mask, text) in zip(rows, contents):
            turns = [
                f"{role}\n{content}\n" for role, content in template.parse(text.as_py())
            ]
            loss_ids = ids.values.filter(mask.values).to_numpy()
            loss_text = template.unescape(template.render(loss_ids))
            row["n_turns"], row["loss_chars"] = len(turns), len(loss_text)
            row["formatted_chars"] = len(text.as_py())
            for name, data in ("turns", "".join(turns).encode()), (
                "learned",
                loss_text.encode(),
            ):
                if row["is_whole"]:
                    row[name] = hashlib.sha256(data).digest()
                else:
                    row[name] = zlib.compress(data, 1)
        yield pa.RecordBatch.from_pylist(rows, DECODED_PART_SCHEMA)


def _summarise_by_conversation(decoded_parts: DataFrame) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = []
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            summary = {
                "conv_id": conv_id,
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
            }
            hashers = {"turns": hashlib.sha256(), "learned": hashlib.sha256()}
            for part in conv_parts:
                for count_col in ("n_turns", "loss_chars", "formatted_chars"):
                    summary[count_col] += part[count_col]
                for name, digest_col in ("turns", "turns_sha256"), (
                    "learned",
                    "loss_sha256",
                ):
                    if part["is_whole"]:
                        summary[digest_col] = part[name].hex()
                    else:
                        hashers[name].update(zlib.decompress(part[name]))
                        summary[digest_col] = hashers[name].hexdigest()
            summaries.append(summary)
            if len(summaries) == SUMMARIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(summaries, SUMMARY_SCHEMA)
                summaries = []
        yield pa.RecordBatch.from_pylist(summaries, SUMMARY_SCHEMA)

    return (
        decoded_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(summarise, from_arrow_schema(SUMMARY_SCHEMA))
    )


def _assign_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Add the conversation's ``is_long`` flag and a ``section`` index to each turn.

    Sections are assigned by rank, so their size does not depend on how the turns are numbered.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", text)
    unsplit_turns = turns.withColumns(
        {"is_long": F.lit(False), "section": F.lit(0).cast("long")}
    )
    long_id = F.col("conv_id").alias("long_id")
    # Finding the long conversations does not scan the text column.
    long_ids = reliable_checkpoint(
        turns.groupBy(long_id).count().where(F.col("count") > section_turns)
    )
    if not (long_count := long_ids.count()):
        return unsplit_turns

    def join_lookup(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        lookup = (
            F.broadcast(lookup) if long_count <= MAX_BROADCAST_CONVERSATIONS else lookup
        )
        return df.join(lookup, F.col("conv_id").eqNullSafe(F.col("long_id")), how)

    sort_cols = map(F.asc_nulls_last, turns.columns)
    long_turns = with_global_rank(join_lookup(turns, long_ids, "left_semi"), *sort_cols)
    first_ranks = reliable_checkpoint(
        long_turns.groupBy(long_id).agg(F.min("rank").alias("first_rank"))
    )
    section = integer_divide(F.col("rank") - F.col("first_rank"), section_turns)
    split_turns = join_lookup(long_turns, first_ranks, "inner").select(
        *turns.columns, F.lit(True), section
    )
    return join_lookup(unsplit_turns, long_ids, "left_anti").union(split_turns)


def _concat_turns_into_parts(
    prefix_ids: list[int],
    turns: Iterator[dict],
    template: ChatTemplate,
    part_tokens: int,
) -> Iterator[np.ndarray]:
    """Concatenate ``prefix_ids`` and a section's token ids into parts split at turn boundaries."""
    buffer = [prefix_ids]
    token_count = len(prefix_ids)
    for _, tied_turns in groupby(turns, itemgetter("turn", "role", "tie_break")):
        turn_counts = Counter(turn["ids"] for turn in tied_turns)
        distinct_turns = [np.frombuffer(ids, template.id_type) for ids in turn_counts]
        if len(distinct_turns) > 1:
            # The full text is not shuffled, so decode it to break the few ties Spark's sort leaves.
            distinct_turns.sort(
                key=lambda ids: next(template.parse(template.render(ids)))
            )
        for ids in (
            ids for ids in distinct_turns for _ in range(turn_counts[ids.tobytes()])
        ):
            buffer.append(ids)
            token_count += len(ids)
            if token_count >= part_tokens:
                yield np.concatenate(buffer).astype(np.int32)
                buffer, token_count = [], 0
    if buffer:
        yield np.concatenate(buffer).astype(np.int32)
