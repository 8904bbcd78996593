"""Read and write Zstandard-compressed WARC archives of web pages.

Reads and writes use Spark's built-in file sources, so they support every storage backend that
Spark does, and output from failed or retried tasks is never visible.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.llm import warc_format
from ledgermart.llm.batches import Batches, text_chunks
from ledgermart.llm.columns import pack_rows, text_or_empty, unpack_rows
from ledgermart.operators.joins import lookup
from ledgermart.storage.files import Folder
from ledgermart.storage.scratch import checkpoint

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DICTIONARY_SAMPLES = 256
_CHUNK_BYTES = 2**22
# On object stores, each rename is a separate high-latency request.
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * 2**20,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response record and the others as revisit records that reference it. Rows tied for
    the highest id, including duplicate rows, are all written as responses. Null ids sort lowest,
    null html is treated as empty and a null url defaults to ``about:blank``. Other columns are
    ignored, and empty input produces a directory with no records.

    Args:
        fetched_at: WARC-Date of every record, in UTC.
        archive_bytes: target archive size. The last record may take an archive over this size.
    """
    html = text_or_empty("html").cast("binary")
    records = pages.select(
        "page_id",
        expr("coalesce(make_valid_utf8(string(url)), 'about:blank') AS url"),
        html.alias("text"),
        # SHA-1 is vulnerable to collision attacks, so add a second hash to the deduplication key.
        struct(sha1(html).alias("sha1"), xxhash64(html).alias("hash")).alias("payload"),
    ).withColumn("record_id", md5(to_json(struct("page_id", "url", "payload"))))
    originals = checkpoint(
        records.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("payload")
        .agg(
            expr("max(struct(page_id, record_id, url)) AS original"),
            expr("count(*) AS uses"),
        )
        .where("uses > 1")
        .drop("uses")
    )
    archives = (
        lookup(
            records,
            originals,
            ["payload"],
            few_per_key=True,
            identity=["page_id", "url"],
        )
        .withColumn(
            "original", expr("if(page_id <=> original.page_id, NULL, original)")
        )
        .mapInArrow(
            partial(_pack_archives, fetched_at, archive_bytes, level), "archive binary"
        )
    )
    # The text sink writes raw bytes plus a line separator, so use a skippable frame as separator.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    folder = Folder(pages.sparkSession, output_dir)
    names = folder.names()
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename, names, (n.removesuffix(".txt") + SUFFIX for n in names)
            )
        )


def read_archives(
    spark: SparkSession, path: str, *, most_record_bytes: int = 2**29
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``archive``, the frame ``offset``, ``record_type``, ``record_id``,
    ``refers_to``, ``url``, ``payload_digest`` (hex SHA-1), ``headers`` (keyed by lowercase name)
    and ``payload`` (HTTP headers stripped). A frame that is corrupt, exceeds ``most_record_bytes``
    or has invalid headers, length or digest produces a row with only ``archive``, ``offset`` and
    ``error`` set, and reading resumes at the next frame. Empty files produce no rows.

    Each task holds one compressed archive in memory at a time, which Spark limits to 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    unpack = partial(_unpack_archives, most_record_bytes)
    return files.select("path", "content").mapInArrow(
        unpack, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit references.

    The struct is null for non-revisit records and for unresolved references. ``records`` is
    scanned three times.
    """
    packed = pack_rows(records, record_id=col("record_id"), wanted=col("refers_to"))
    originals = records.where("record_type <> 'revisit'").groupBy(
        col("record_id").alias("wanted")
    )
    originals = originals.agg(F.min(struct(*columns)).alias("original"))
    revisits = packed.where("wanted IS NOT NULL")
    resolved = lookup(
        revisits, originals, ["wanted"], few_per_key=True, identity=["record_id"]
    )
    combined = resolved.unionByName(
        packed.where("wanted IS NULL"), allowMissingColumns=True
    )
    return unpack_rows(combined, original=col("original"))


def _pack_archives(
    fetched_at: datetime, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    serialize = partial(_serialize_page, f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    chunks = (
        list(map(serialize, chunk.to_pylist()))
        for chunk in text_chunks(batches, _CHUNK_BYTES)
    )
    if not (first_chunk := next(chunks, None)):
        return
    dictionary_frame, compressor = warc_format.start_archive(
        first_chunk[:_DICTIONARY_SAMPLES], level
    )
    frames = map(compressor.compress, chain(first_chunk, chain.from_iterable(chunks)))
    for first_frame in frames:
        archive = bytearray(dictionary_frame + first_frame)
        while len(archive) < archive_bytes and (frame := next(frames, None)):
            archive += frame
        yield pa.record_batch({"archive": pa.array([archive], pa.binary())})


def _serialize_page(date: str, page: dict) -> bytes:
    payload, original = page["text"], page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": warc_format.format_digest(page["payload"]["sha1"]),
        PAGE_ID_HEADER: _escape_header_value(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_urn(original["record_id"])
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return warc_format.serialize_record(
        headers, http_header if original else http_header + payload
    )


def _format_urn(md5_hex: str) -> str:
    return f"<{UUID(md5_hex, version=3).urn}>"


def _escape_header_value(value: object) -> str | None:
    return None if value is None else quote(str(value), safe=punctuation)


def _unpack_archives(most_record_bytes: int, batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in _iter_records(batches, most_record_bytes):
        buffer.append(record)
        buffered_bytes += len(record.get("payload", b"")) + 2**10
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _iter_records(batches: Batches, most_record_bytes: int) -> Iterator[dict]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in warc_format.iter_archive_records(
                content.as_py(), most_record_bytes
            ):
                yield {"archive": path, **record}
