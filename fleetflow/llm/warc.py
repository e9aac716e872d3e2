"""Write pages to WARC archives (ISO 28500) and recover records from corrupt archives.

The reader validates every gzip member and every record. On failure, it resynchronises at the next
valid member or version line and reports the skipped bytes as a quarantined gap. File I/O uses
Spark's built-in data sources, so archives can be stored on any supported file system and task
retries leave no partial output.
"""

import hashlib
import logging
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetflow.session import reliable_checkpoint, scratch_folder

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 10_000
BATCH_BYTES = 8 * 1024**2
INFLATE_CHUNK_BYTES = 16 * 1024
# Larger than zlib's read-ahead on compressed input, but smaller than any record.
READ_AHEAD_BYTES = 16
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORD_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)

ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "inner_offset": pa.int64(),
        "inner_length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


class CorruptArchiveError(Exception):
    """A gzip member or record failed validation. ``inflated`` holds any partially decompressed data."""

    def __init__(self, problem: str, inflated: bytes = b""):
        super().__init__(problem)
        self.inflated = inflated


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and resolve each revisit to its response."""
    archive_dir = scratch_folder(spark)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), archive_dir)

    headers = F.col("headers")
    integrity_check = F.assert_true(
        F.col("problem").isNull(), F.concat_ws(": ", "archive", "problem")
    )
    records = reliable_checkpoint(
        read_archives(spark, archive_dir)
        .where(integrity_check.isNull())
        .select(
            headers["page-id"].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = records.where(F.col("record_type") == "response")
    # Deduplicating on all columns also lets Spark split skewed join keys (heavily revisited responses).
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = (
        records.where(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "response_id")
        .join(targets, "response_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record in its own gzip member.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a
    response, and the others are revisits that refer to it and omit the payload. Null HTML becomes
    an empty payload and a null URL becomes ``about:blank``. Pages with a null id are responses, and
    duplicate rows each produce a record. Other columns are ignored. Payloads are never truncated,
    and empty input produces an empty archive. ``output_dir`` must not already exist.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    # Identify revisits from digests alone. Payloads are then shuffled only once, keyed by page, which
    # avoids skew from heavily duplicated content.
    digests = reliable_checkpoint(
        payloads.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = reliable_checkpoint(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    revisits = (
        digests.join(originals, "digest")
        .where(F.col("page_id") > F.col("original_id"))
        .select(F.struct("page_id", "digest").alias("page"), "original_id")
        .distinct()
    )
    members = (
        payloads.join(revisits, F.struct("page_id", "digest") == F.col("page"), "left")
        .drop("page")
        .mapInArrow(
            lambda batches: _compress_records(batches, warc_date), "member binary"
        )
    )
    # The text sink writes bytes unchanged and appends a line separator to each row. Every member
    # ends in a zero byte, so that byte is stripped beforehand and restored by the separator.
    members.select(F.col("member").cast("string")).write.options(
        lineSep="\0", maxRecordsPerFile=RECORDS_PER_ARCHIVE
    ).text(output_dir)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip archives under ``path``, returning one row per valid record or gap.

    ``archive``, ``offset`` and ``length`` locate the record or gap, or its enclosing gzip member;
    ``inner_offset`` and ``inner_length`` then locate it within the decompressed member. A corrupt
    member yields the records that pass validation, plus a gap for the remainder. A record has
    ``headers`` with lowercase names and a ``payload``, which is its block without any HTTP headers.
    A gap has only ``problem``, the error at its first byte. Empty files produce no rows. A task
    loads one raw archive into memory, which Spark limits to 2 GB; the typical size is 1 GB or less.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(ENTRY_SCHEMA)
    )


def recover_archives(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Write recovered records and gaps as Parquet under ``output_dir``, and return the gaps."""
    entries = read_archives(spark, path).withColumn(
        "state", F.when(F.col("problem").isNull(), "recovered").otherwise("quarantined")
    )
    entries.write.partitionBy("state").parquet(output_dir)
    gaps = (
        spark.read.schema(entries.schema)
        .parquet(output_dir)
        .where(F.col("state") == "quarantined")
        .drop("headers", "payload", "state")
    )
    num_gaps, gap_bytes = gaps.agg(
        F.count("*"), F.sum(F.coalesce("inner_length", "length"))
    ).first()
    if num_gaps:
        log.warning("Quarantined %d bytes in %d gaps of %s", gap_bytes, num_gaps, path)
    return gaps


def parse_archive(data: bytes) -> Iterator[dict]:
    """Yield the records and gaps of one archive in order. Together they cover every byte."""
    for (start, entries), (end, _) in pairwise(
        chain(_scan_segments(data), [(len(data), ())])
    ):
        for entry in entries:
            yield entry | {"offset": start, "length": end - start}


def _scan_segments(data: bytes) -> Iterator[tuple[int, Iterable[dict]]]:
    """Yield the start offset and entries of each gzip member, uncompressed record or gap."""
    position, in_gap = 0, False
    while position < len(data):
        try:
            entries, end = _parse_entries_at(data, position)
        except CorruptArchiveError as error:
            recovered, recovered_end = _recover_corrupt_member(data, position, error)
            if recovered or not in_gap:
                yield position, recovered or [{"problem": str(error)}]
            match = RECORD_START_PATTERN.search(
                data, max(position + 1, recovered_end - READ_AHEAD_BYTES)
            )
            position, in_gap = match.start() if match else len(data), True
        else:
            yield position, entries
            position, in_gap = end, False


def _parse_entries_at(data: bytes, start: int) -> tuple[Iterable[dict], int]:
    """Parse the gzip member or record at ``start``, returning its entries and end offset."""
    if not data.startswith(GZIP_MAGIC, start):
        record, end = _parse_record_at(data, start)
        return [record], end
    inflater = zlib.decompressobj(GZIP_WBITS)
    inflated_chunks = []
    end = start
    while not inflater.eof:
        chunk = data[end : end + INFLATE_CHUNK_BYTES]
        inflater_snapshot = inflater.copy()
        if not chunk:
            raise CorruptArchiveError(
                "truncated gzip member", b"".join(inflated_chunks)
            )
        try:
            inflated_chunks.append(inflater.decompress(chunk))
        except zlib.error as error:
            # A failed call discards its partial output, so replay the chunk byte by byte.
            with suppress(zlib.error):
                for byte in chunk:
                    inflated_chunks.append(inflater_snapshot.decompress(bytes([byte])))
            raise CorruptArchiveError(
                "corrupt gzip member", b"".join(inflated_chunks)
            ) from error
        end += len(chunk)
    return _parse_inner_entries(b"".join(inflated_chunks)), end - len(
        inflater.unused_data
    )


def _parse_inner_entries(inflated: bytes) -> Iterator[dict]:
    for entry in parse_archive(inflated):
        yield entry | {"inner_offset": entry["offset"], "inner_length": entry["length"]}


def _recover_corrupt_member(
    data: bytes, start: int, error: CorruptArchiveError
) -> tuple[list[dict], int]:
    """Return a corrupt member's entries through its last valid record, followed by a gap.

    The list is empty if no record is valid. Also returns the offset in ``data`` where the last valid
    record ends. A member may store records uncompressed, so resuming the scan from its start would
    produce duplicates.
    """
    entries = list(_parse_inner_entries(error.inflated))
    while entries and "problem" in entries[-1]:
        entries.pop()
    if not entries:
        return [], start
    valid_bytes = entries[-1]["inner_offset"] + entries[-1]["inner_length"]
    gap = {
        "inner_offset": valid_bytes,
        "inner_length": len(error.inflated) - valid_bytes,
    }

    inflater = zlib.decompressobj(GZIP_WBITS)
    position = start
    remaining_bytes = valid_bytes - 1
    while remaining_bytes:
        chunk = data[position : position + INFLATE_CHUNK_BYTES]
        remaining_bytes -= len(inflater.decompress(chunk, remaining_bytes))
        position += len(chunk) - len(inflater.unconsumed_tail)
    return [*entries, gap | {"problem": str(error)}], position


def _parse_record_at(data: bytes, start: int) -> tuple[dict, int]:
    header_match = RECORD_HEADER_PATTERN.match(data, start)
    if not header_match:
        raise CorruptArchiveError("no record header")
    headers = {}
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace"))
    for field in unfolded.split("\r\n")[:-1]:
        name, _, value = field.partition(":")
        # A truncated header runs into the next record's header, which duplicates mandatory fields.
        if name.lower() in headers and name.lower() in MANDATORY_FIELDS:
            raise CorruptArchiveError("mandatory field repeated")
        headers[name.lower()] = value.strip()
    if not all(name in headers for name in MANDATORY_FIELDS):
        raise CorruptArchiveError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptArchiveError("unreadable content length")
    end = header_match.end() + int(headers["content-length"])
    if not data.startswith(BLANK_LINE, end):
        raise CorruptArchiveError("record does not end at its content length")

    block = data[header_match.end() : end]
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise CorruptArchiveError("wrong block digest")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be verified.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] == "response" and not is_partial:
        if not _matches_digest(payload, headers.get("warc-payload-digest", "")):
            raise CorruptArchiveError("wrong payload digest")
    return {"headers": headers, "payload": payload}, end + len(BLANK_LINE)


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Verify a hex or Base32 digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == b32encode(digest).decode().lower().rstrip("=")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in parse_archive(content.as_py()):
                entries.append(entry | {"archive": path})
                buffered_bytes += len(entry.get("payload", b"")) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
                    entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def _compress_records(
    batches: Iterator[pa.RecordBatch], warc_date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = []
        for page in batch.to_pylist():
            member = zlib.compress(_format_record(page, warc_date), 1, GZIP_WBITS)
            # A member ends in the high byte of its uncompressed size, which is nonzero from 16 MB up.
            # In that case, append an empty member so the output still ends in a zero byte.
            if member[-1]:
                member += zlib.compress(b"", 1, GZIP_WBITS)
            members.append(member[:-1])
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _format_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id} {page['digest']} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original_id"] is not None
    block = HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_SAFE_CHARS),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original_id"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + BLANK_LINE
