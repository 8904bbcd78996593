import struct
from datetime import datetime
from random import Random

import pytest
import zstandard
from pyspark.errors import AnalysisException

from ledgermart.llm import warc_format
from ledgermart.llm.jobs import archived_pages
from ledgermart.llm.warc import read_archives, with_originals, write_archives
from ledgermart.plain_sql import plain_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns, write_corpus

NOON = datetime(2024, 7, 1, 12)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-07-01",
}
VALID_RECORD = warc_format.serialize_record(HEADERS, b"some payload")


def edge_case_pages():
    rng = Random(0)
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    bodies = [
        None,
        "",
        fake_boundary,
        "a" * 999,
        "a" * 999,
        "é" * 500,
        "é" * 500,
        "b" * 3_000_000,
    ]
    bodies += [generate_text(rng, 400)] * 30 + [
        generate_text(rng, 300) for _ in range(20)
    ]
    pages = [
        (page_id, f"http://site.test/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    return [
        *pages,
        pages[5],
        pages[6],
        (None, None, bodies[8]),
        (-1, "http://a b/\r\nX: é", "x"),
    ]


def test_job_matches_reference_sql(spark, tmp_path, at_any_size):
    corpus_dir = write_corpus(tmp_path, pages=edge_case_pages())
    assert_matches_sql(
        archived_pages(spark, corpus_dir), corpus_dir, plain_sql("archived_pages")
    )


def test_payloads_round_trip_across_multiple_archives(spark, tmp_path):
    rows = edge_case_pages()
    archive_dir = tmp_path / "archives"
    pages = with_clashing_columns(
        table(spark, "pages", rows), "payload", "original", "text"
    )
    write_archives(pages, str(archive_dir), NOON, archive_bytes=20_000)
    with pytest.raises(AnalysisException):
        write_archives(pages, str(archive_dir), NOON)
    records = with_originals(
        read_archives(spark, str(archive_dir)), "payload"
    ).collect()
    actual = [
        (row.headers.get("page-id"), bytes((row.original or row).payload))
        for row in records
    ]
    expected = [
        (None if page_id is None else str(page_id), (html or "").encode())
        for page_id, _, html in rows
    ]
    assert_same_rows(actual, expected)

    archives = [path.read_bytes() for path in archive_dir.glob("[!.]*.warc.zst")]
    assert len(archives) > 1
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        stream = decompressor.stream_reader(archive, read_across_frames=True)
        assert magic == 0x184D2A5D and stream.read().startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_job_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    corpus_dir = write_corpus(tmp_path, pages=rows)
    assert_matches_sql(
        archived_pages(spark, corpus_dir), corpus_dir, plain_sql("archived_pages")
    )


def get_record_errors(archive):
    return [
        record.get("error")
        for record in warc_format.iter_archive_records(archive, 2**12)
    ]


# Each record is corrupted on purpose.
@pytest.mark.parametrize(
    "record, complaint",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Other"), "missing: warc-date"),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date"), "colon"),
        (VALID_RECORD.replace(b"Length: 12", b"Length: 11"), "content-length"),
        (VALID_RECORD.replace(b"Length: 12", b"Length: -4"), "content-length"),
        (VALID_RECORD + VALID_RECORD, "content-length"),
        (
            VALID_RECORD.replace(
                b"Content", b"WARC-Payload-Digest: sha1:AAAAAAAA\r\nContent"
            ),
            "digest",
        ),
        (warc_format.serialize_record(HEADERS, bytes(2**13)), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_adjacent_records(record, complaint):
    before, error, after = get_record_errors(
        b"".join(map(zstandard.compress, (VALID_RECORD, record, VALID_RECORD)))
    )
    assert complaint in error and before is after is None


def test_reader_recovers_from_corrupt_and_truncated_frames():
    header, compressor = warc_format.start_archive([VALID_RECORD], level=3)
    frame = compressor.compress(VALID_RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    errors = get_record_errors(
        header + corrupt_frame + frame + b"noise" + frame + frame[:-5]
    )
    assert [error is None for error in errors] == [False, True, False, True, False]
    assert all(get_record_errors(frame)), "the frame needs its dictionary"


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.ZstdCompressionDict(VALID_RECORD * 3)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    header = struct.pack("<II", 0x184D2A5D, 3 * len(VALID_RECORD)) + VALID_RECORD * 3
    (record,) = warc_format.iter_archive_records(
        header + compressor.compress(VALID_RECORD), 2**12
    )
    assert (record["offset"], record["payload"]) == (len(header), b"some payload")
