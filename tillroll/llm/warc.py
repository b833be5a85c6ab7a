"""Read raw web archive (WARC) files and hash their records."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import batches
from tillroll.llm.batches import RecordBatches
from tillroll.sources import files

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + GZIP_MAGIC)
MAX_HEADER_BYTES = 2**16
INFLATE_CHUNK_BYTES = 2**13
RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, digest string, "
    "record_id string, target_uri string"
)


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read each replica's .warc and .warc.gz files as `replica`, `archive` and `content` columns.

    `archive` is the path relative to the replica directory. Each file is loaded as a single row and
    must fit in task memory; crawlers typically roll over to a new file at 1 GB.
    """
    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}")
    replica_dfs = (
        reader.load(directory).select(
            F.lit(name).alias("replica"),
            F.substr(
                "path", F.lit(len(files.qualify_path(spark, directory)) + 2)
            ).alias("archive"),
            "content",
        )
        for name, directory in replica_dirs.items()
    )
    return reduce(DataFrame.union, replica_dfs)


def hash_records(archives: DataFrame) -> DataFrame:
    """Return the offset, length, SHA-256 digest, ID and target URI of every archive record.

    The output covers every byte: unparseable data is emitted as a record with a null ID that
    extends to the next candidate record start. Null or empty content produces no records.
    """

    def hash_batches(record_batches: RecordBatches) -> Iterator[list]:
        for batch in record_batches:
            for replica, archive, content in zip(*batch.columns, strict=True):
                if records := list(split_records(content.as_py() or b"")):
                    key_columns = [replica] * len(records), [archive] * len(records)
                    yield [*key_columns, *zip(*records, strict=True)]

    contents = archives.select("replica", "archive", "content")
    return batches.map_batches(contents, hash_batches, RECORD_SCHEMA)


def split_records(
    content: bytes,
) -> Iterator[tuple[int, int, str, str | None, str | None]]:
    """Yield (offset, length, digest, ID, target URI) per plain or individually gzipped record."""
    view, offset = memoryview(content), 0
    while offset < len(content):
        parse = (
            _parse_gzip_record
            if content.startswith(GZIP_MAGIC, offset)
            else _parse_plain_record
        )
        end, header = parse(content, offset) or (None, b"")
        if end is None:
            next_record = RECORD_START.search(content, offset + 1)
            end = next_record.start() if next_record else len(content)
        fields = _get_header_field(header, b"warc-record-id"), _get_header_field(
            header, b"warc-target-uri"
        )
        yield offset, end - offset, hashlib.sha256(
            view[offset:end]
        ).hexdigest(), *fields
        offset = end


def _get_header_field(header: bytes, name: bytes) -> str | None:
    start = header.lower().find(b"\r\n" + name + b":")
    if start < 0:
        return None
    return (
        header[start + len(name) + 3 :]
        .partition(b"\r\n")[0]
        .strip()
        .decode(errors="replace")
    )


def _parse_plain_record(content: bytes, offset: int) -> tuple[int, bytes] | None:
    """Return the record's end offset and header, or None if its header or length is invalid."""
    header_end = content.find(BLANK_LINE, offset, offset + MAX_HEADER_BYTES)
    if header_end < 0 or not RECORD_START.match(content, offset):
        return None
    header = content[offset:header_end]
    content_length = _get_header_field(header, b"content-length") or ""
    if not re.fullmatch("[0-9]{1,15}", content_length):
        return None
    block_end = header_end + len(BLANK_LINE) + int(content_length)
    if not content.startswith(BLANK_LINE, block_end):
        return None
    return block_end + len(BLANK_LINE), header


def _parse_gzip_record(content: bytes, offset: int) -> tuple[int, bytes] | None:
    """Return the gzip member's end offset and WARC header, or None if decompression fails."""
    decompressor = zlib.decompressobj(wbits=31)
    header_buffer = b""
    while not decompressor.eof and offset < len(content):
        chunk = content[offset : offset + INFLATE_CHUNK_BYTES]
        offset += len(chunk)
        try:
            header_buffer += decompressor.decompress(chunk)[
                : MAX_HEADER_BYTES - len(header_buffer)
            ]
        except zlib.error:
            return None
    if not decompressor.eof:
        return None
    return (
        offset - len(decompressor.unused_data),
        header_buffer.partition(BLANK_LINE)[0],
    )
