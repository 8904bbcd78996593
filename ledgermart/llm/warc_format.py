"""Serialize and parse WARC 1.1 records and Zstandard WARC archives per the IIPC specifications.

An archive may start with a skippable frame containing a compression dictionary. Each record is
compressed as a separate frame, so a corrupt record does not affect the others.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = tuple(
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
)
_DICTIONARY_MAGIC = _SKIPPABLE_MAGICS[0xD]
# An empty skippable frame, which all readers ignore. It contains only ASCII bytes.
EMPTY_FRAME = _SKIPPABLE_MAGICS[0] + bytes(4)

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DICTIONARY_BYTES = 2**15
_RLE_BLOCK_TYPE = 1


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize ``headers`` and ``block`` as a WARC record, omitting headers set to None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the ``sha1:<base32>`` format used in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return its frame and a compressor that uses it."""
    # Training needs many short samples, so chunk the records and repeat the chunks if too few.
    chunks = [
        sample[i : i + 2**11] for sample in samples for i in range(0, 2**13, 2**11)
    ]
    chunks = [chunk for chunk in chunks if chunk]
    chunks *= 1 + 16 // len(chunks)
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, chunks, k=256, d=8, level=level
    )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return (
        _DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict,
        compressor,
    )


def iter_archive_records(archive: bytes, max_record_bytes: int) -> Iterator[dict]:
    """Yield each parsed record with its ``offset``, or an ``error`` entry if it is invalid."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end = _find_frame_end(archive, offset)
            frame = archive[offset:end]
            if frame.startswith(_DICTIONARY_MAGIC):
                decompressor = _build_decompressor(frame[8:], max_record_bytes)
            elif frame.startswith(_FRAME_MAGIC):
                record = _decompress(decompressor, frame, max_record_bytes)
                yield {"offset": offset, **_try_parse_record(record)}
        except (ValueError, zstandard.ZstdError) as exc:
            yield {"offset": offset, "error": str(exc)}
            if (end := archive.find(_FRAME_MAGIC, offset + 1)) < 0:
                return
        offset = end


def _find_frame_end(archive: bytes, offset: int) -> int:
    if archive.startswith(_SKIPPABLE_MAGICS, offset):
        offset += 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive.startswith(_FRAME_MAGIC, offset):
        frame_header = archive[offset : offset + 18]
        is_last = False
        checksum_bytes = 4 * zstandard.get_frame_parameters(frame_header).has_checksum
        offset += zstandard.frame_header_size(frame_header)
        while not is_last and offset <= len(archive):
            block_header = int.from_bytes(archive[offset : offset + 3], "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            offset += 3 + (1 if block_type == _RLE_BLOCK_TYPE else size)
        offset += checksum_bytes
    else:
        raise ValueError("no Zstandard frame starts here")
    if offset > len(archive):
        raise ValueError("the frame is cut off")
    return offset


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress(
            zstandard.ZstdDecompressor(), dictionary, max(max_bytes, 2**23)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _try_parse_record(record: bytes) -> dict:
    try:
        return _parse_record(record)
    except ValueError as exc:
        return {"error": str(exc)}


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = (
        header.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if version not in _VERSIONS:
        raise ValueError("the record does not start with a WARC version")
    if not all(":" in line for line in lines):
        raise ValueError("a header has no colon")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"headers are missing: {', '.join(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("content-length is not the length of the block")
    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    digest = expected_digest = _parse_sha1_digest(
        headers.get("warc-payload-digest", "")
    )
    if headers["warc-type"] != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError("the payload does not have its stated digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest,
        "headers": headers,
        "payload": payload,
    }


def _parse_sha1_digest(header_value: str) -> str | None:
    algorithm, _, value = header_value.partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
