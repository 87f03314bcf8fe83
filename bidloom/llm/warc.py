"""Read and write WARC files (ISO 28500) as DataFrames with a binary ``record`` column."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_END = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split the header from the body at the first empty line, unfolding continuation lines."""
        header, *body = re.split(rb"\r?\n\r?\n", data, maxsplit=1)
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        first_line, *lines = unfolded.split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == lower_name), None
        )

    def declared_length(self) -> int | None:
        """Return the record's Content-Length, or None if this is not a valid WARC header."""
        length = self.get("Content-Length") or ""
        is_valid = self.first_line.startswith("WARC/") and re.fullmatch(
            "[0-9]{1,18}", length
        )
        return int(length) if is_valid else None


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        re.sub(r"[\r\n]", " ", f"{name}: {value}")
        for name, value in fields.items()
        if value
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _RECORD_END


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") in (actual.hex(), actual_base32)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, uncompressed ``offset`` and ``record``.

    A task reads one file (under 2 GB) at a time and decompresses it incrementally. Corruption is
    never silently dropped: truncated records and data between records are emitted as separate
    rows, and a decompression error ends the file with a null record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows = []
                for offset, record in _records(content.as_buffer()):
                    rows.append({"file": file_path, "offset": offset, "record": record})
                    if offset - rows[0]["offset"] >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "file string, offset long, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write complete records to a new directory, one file per partition, preserving row order."""
    # The text writer passes bytes through unchanged, and lineSep restores the record terminator.
    unterminated = F.substring("record", 1, F.length("record") - len(_RECORD_END)).cast(
        "string"
    )
    records.filter("record IS NOT NULL").select(unterminated).write.text(
        path, compression=compression, lineSep=_RECORD_END.decode()
    )


def _records(content: pa.Buffer) -> Iterator[tuple[int, bytes | None]]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    offset, header_lines = 0, []
    try:
        for line in stream:
            if header_lines and line.startswith(b"WARC/"):
                yield offset, b"".join(header_lines)
                header_lines = []
            if not header_lines:
                offset = stream.tell() - len(line)
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                length = Message.parse(header).declared_length()
                block = _read_up_to(stream, length or 0)
                yield offset, header + block + (
                    _RECORD_END if len(block) == length else b""
                )
        if header_lines:
            yield offset, b"".join(header_lines)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
