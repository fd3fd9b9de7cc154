"""Read web archives in the WARC format (ISO 28500)."""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.llm.columns import bind_once

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_CHUNK_BYTES = 16 << 10
_MAGIC_PATTERN = re.compile(b"WARC/|" + _GZIP_MAGIC)
_PADDING_PATTERN = re.compile(b"\0*")
_ROW_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "damage": pa.string()}
)


class _Corruption(NamedTuple):
    start: int
    end: int
    reason: str


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file`` path and raw ``record`` bytes.

    Each task holds one raw file in memory and decompresses it one gzip member at a time. A corrupt
    member loses only its own records, and a truncated member only those from the truncation onward.
    Both produce a row with a null record, whose ``damage`` gives the byte range and the error.
    Bytes between records are skipped, and an empty file produces no rows.
    """

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for rows in _iter_batches(_iter_file_rows(content.as_py())):
                    yield pa.record_batch(
                        [[file] * len(rows), *zip(*rows)], schema=_ROW_SCHEMA
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        split_into_records, "file string, record binary, damage string"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into WARC and HTTP fields using built-in Spark functions.

    Returns record_id, type, url, time, profile, payload_digest, ``complete`` (not marked as
    truncated, and matching its Content-Length), and the HTTP status, ``headers`` (ordered structs
    of lowercase name and value) and ``payload``. Missing or malformed fields are null.
    """
    record = F.col("record")
    # explode() stops the optimizer from inlining these expressions and recomputing them per use.
    with_warc_header = records.select(
        record, F.explode(F.array(_extract_header_block(record))).alias("warc_head")
    )
    block_start = F.octet_length("warc_head") + len(_BLANK_LINE) + 1
    content_length = _extract_warc_field("Content-Length").try_cast("int")
    block = F.substring(
        record, block_start, F.coalesce(content_length, F.octet_length(record))
    )
    with_block = with_warc_header.select(
        "warc_head", F.explode(F.array(block)).alias("block")
    )
    with_http_header = with_block.select(
        "*",
        F.explode(F.array(_extract_header_block(F.col("block")))).alias("http_head"),
    )
    status = F.regexp_extract("http_head", r"^HTTP/[0-9.]+ +([0-9]{3})\b", 1).try_cast(
        "int"
    )
    payload_start = F.octet_length("http_head") + len(_BLANK_LINE) + 1
    date = _extract_warc_field("WARC-Date")
    is_valid_date = date.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z")
    length_matches = (
        F.octet_length("block").eqNullSafe(content_length) & content_length.isNotNull()
    )
    return with_http_header.select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_warc_field("WARC-Type")).alias("type"),
        _extract_warc_field("WARC-Target-URI").alias("url"),
        F.when(is_valid_date, date.try_cast("timestamp")).alias("time"),
        _extract_warc_field("WARC-Profile").alias("profile"),
        _extract_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (length_matches & _extract_warc_field("WARC-Truncated").isNull()).alias(
            "complete"
        ),
        status.alias("status"),
        F.when(status.isNotNull(), _parse_headers(F.col("http_head"))).alias("headers"),
        F.when(
            status.isNotNull(),
            F.substring("block", payload_start, F.octet_length("block")),
        ).alias("payload"),
    )


def get_header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given name."""
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line as a string."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_warc_field(name: str) -> Column:
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract("warc_head", pattern, 1)), F.lit(""))


def _parse_headers(header_block: Column) -> Column:
    def parse_header_line(line: Column) -> Column:
        return bind_once(
            F.split(line, ":", 2),
            lambda parts: F.struct(
                F.lower(F.trim(parts[0])).alias("name"), F.trim(parts[1]).alias("value")
            ),
        )

    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_header_line
    )


def _iter_file_rows(content: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    # Detect the format from the first magic bytes found, even if the start of the file is corrupt.
    if (first_magic := _MAGIC_PATTERN.search(content)) and first_magic[
        0
    ] != _GZIP_MAGIC:
        yield from ((record, None) for record, _ in _iter_records(io.BytesIO(content)))
        return
    incomplete_rows = []
    for is_corrupt, parts in groupby(
        _iter_gzip_members(content), lambda part: isinstance(part, _Corruption)
    ):
        if is_corrupt:
            first, *rest = parts
            incomplete_rows.clear()
            yield None, f"bytes {first.start} to {[first, *rest][-1].end}: {first.reason}"
            continue
        for record, is_complete in _iter_records(
            io.BufferedReader(_ChunkReader(parts))
        ):
            if is_complete:
                yield record, None
            else:
                incomplete_rows.append((record, None))
    yield from incomplete_rows


def _iter_gzip_members(content: bytes) -> Iterator[bytes | _Corruption]:
    """Yield decompressed chunks and corrupt ranges, checking each member's checksum first."""
    start = 0
    while (start := _PADDING_PATTERN.match(content, start).end()) < len(content):
        buffered_chunks = []
        size = 0
        end = None
        reason = "the member breaks off"
        try:
            for chunk, end in _inflate_member(content, start):
                size += len(chunk)
                buffered_chunks.append(chunk if size <= _BATCH_BYTES else b"")
        except zlib.error as error:
            reason = str(error)
        else:
            # Decompress a large member twice rather than buffering it in memory.
            streamed_chunks = (chunk for chunk, _ in _inflate_member(content, start))
            yield from buffered_chunks if size <= _BATCH_BYTES else streamed_chunks
        if end is None:
            next_start = content.find(_GZIP_MAGIC, start + 1)
            end = len(content) if next_start < 0 else next_start
            yield _Corruption(start, end, reason)
        start = end


def _inflate_member(content: bytes, start: int) -> Iterator[tuple[bytes, int | None]]:
    """Yield a gzip member's ``(chunk, end_offset)`` pairs; the offset is None until its EOF."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    while start < len(content) and not decompressor.eof:
        compressed = content[start : start + _INFLATE_CHUNK_BYTES]
        chunk = decompressor.decompress(compressed)
        start = start + len(compressed)
        yield chunk, start - len(decompressor.unused_data) if decompressor.eof else None


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(record, is_complete)`` for each WARC record in the stream."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        header_lines, content_length = [line], 0
        while header_lines[-1].strip() and (line := stream.readline()):
            header_lines.append(line)
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length" and value.strip().isdigit():
                content_length = min(int(value), (1 << 31) - 1)
        block = stream.read(content_length)
        yield b"".join(header_lines) + block, bool(line) and len(
            block
        ) == content_length


def _iter_batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for record, error_message in rows:
        batch.append((record, error_message))
        size += len(record or error_message)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
