"""Write web pages to WARC files and list the records in WARC files, including corrupt ones.

Tasks stream files through Arrow file systems (local, HDFS, S3 and others), so memory usage is
independent of file size.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from squadbook import folders
from squadbook.llm.arrays import split_batches
from squadbook.llm.corpus import SLICE_BYTES, sanitise_text
from squadbook.scratch import materialize

RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("sha256", pa.string()),
        ("readable", pa.bool_()),
        ("record_id", pa.string()),
        ("url", pa.string()),
    ]
)

# Magic bytes for gzip and uncompressed records, and the terminator for headers and content blocks.
_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 13
_HEADER_BYTES = 1 << 16
_BATCH_ROWS = 10_000


def write_archives(
    pages: DataFrame, output_dir: str, captured: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files and return the file listing.

    ``output_dir`` must be empty or not exist. Each row, including duplicates, becomes a separately
    gzipped resource record. Null HTML produces an empty block, and a null URL becomes
    ``about:blank``. Other columns are ignored. Files roll over at ``file_bytes`` and are renamed
    into place only when complete, so task retries are safe. Pages are never split across files,
    and empty input produces no files.
    """
    spark = pages.sparkSession
    if folders.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    folders.create_directory(spark, output_dir)
    root = folders.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "html", SLICE_BYTES)
            for row in batch.to_pylist()
        )
        gzip_members = (
            zlib.compress(build_resource_record(captured=captured, **row), 1, wbits=31)
            for row in rows
        )
        for file_index, first_member in zip(count(), gzip_members):
            name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            size = write_file(
                root, name, chain([first_member], gzip_members), file_bytes
            )
            yield pa.record_batch({"file": [name], "length": [size]})

    html = sanitise_text("html").cast("binary").alias("html")
    prepared_pages = pages.select("page_id", F.col("url").cast("string"), html)
    return materialize(
        prepared_pages.mapInArrow(write_partition, "file string, length long")
    )


def build_resource_record(
    page_id: object, url: str | None, html: bytes, captured: datetime
) -> bytes:
    """Build a WARC 1.1 resource record with a deterministic id derived from the page."""
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    digest = hashlib.sha256(html).hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {target_uri} {digest}")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
        f"WARC-Target-URI: {target_uri}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + html + _BLANK_LINE


def write_file(
    root: str, name: str, chunks: Iterator[bytes], limit: float = float("inf")
) -> int:
    """Write ``chunks`` to a hidden temporary file, rename it to ``name`` and return its size.

    Stops early once at least ``limit`` bytes have been written.
    """
    file_system, directory = _get_filesystem_and_path(root)
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
            if stream.tell() >= limit:
                break
        size = stream.tell()
    file_system.move(temp_path, f"{directory}/{name}")
    return size


def open_file(root: str, name: str) -> pa.NativeFile:
    """Open a file under the absolute directory ``root`` for random access."""
    file_system, directory = _get_filesystem_and_path(root)
    return file_system.open_input_file(f"{directory}/{name}")


def list_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the records in all ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    The output follows ``RECORD_SCHEMA``. Offsets, lengths and digests refer to the stored bytes,
    and a file's rows cover every byte. A range that is not a complete record or fails its gzip
    checksum produces one row with ``readable`` set to false, and scanning resumes at the next
    valid record. Empty files produce no rows.
    """
    root = folders.qualify_path(spark, input_dir)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            name = path.removeprefix(f"{root}/")
            with open_file(root, name) as file:
                for row in _iter_records(file, compressed=name.endswith(".gz")):
                    rows.append(dict(zip(RECORD_SCHEMA.names, (name, *row))))
                    if len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    paths = spark.read.format("binaryFile").options(**options).load(root).select("path")
    return paths.mapInArrow(scan_partition, from_arrow_schema(RECORD_SCHEMA))


def _get_filesystem_and_path(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", root), safe="/:@"))


def _iter_records(file: pa.NativeFile, compressed: bool) -> Iterator[tuple]:
    read_record, marker = (
        (_read_gzip_record, _GZIP_START)
        if compressed
        else (_read_uncompressed_record, _PLAIN_START)
    )
    offset, size = 0, file.size()
    while offset < size:
        end, header = read_record(file, offset) or (None, b"")
        if end is None:
            end = next(
                (
                    pos
                    for pos in _find_marker_offsets(file, marker, offset + 1)
                    if read_record(file, pos)
                ),
                size,
            )
        digest = hashlib.sha256()
        for pos in range(offset, end, _HEADER_BYTES):
            digest.update(file.read_at(min(_HEADER_BYTES, end - pos), pos))
        fields = (
            _get_header_field(header, name)
            for name in (b"WARC-Record-ID", b"WARC-Target-URI")
        )
        yield offset, end - offset, digest.hexdigest(), bool(header), *fields
        offset = end


def _read_gzip_record(file: pa.NativeFile, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``offset``, or None if it is invalid."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    while not decompressor.eof:
        chunk = file.read_at(_CHUNK_BYTES, offset)
        if not chunk:
            return None
        try:
            prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        offset += len(chunk)
    if not prefix.startswith(_PLAIN_START):
        return None
    return offset - len(decompressor.unused_data), prefix.partition(_BLANK_LINE)[0]


def _read_uncompressed_record(
    file: pa.NativeFile, offset: int
) -> tuple[int, bytes] | None:
    header, blank_line, _ = file.read_at(_HEADER_BYTES, offset).partition(_BLANK_LINE)
    length = _get_header_field(header, b"Content-Length") or ""
    if not (
        header.startswith(_PLAIN_START)
        and blank_line
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return None
    end = offset + len(header) + int(length) + 2 * len(_BLANK_LINE)
    if (
        end > file.size()
        or file.read_at(len(_BLANK_LINE), end - len(_BLANK_LINE)) != _BLANK_LINE
    ):
        return None
    return end, header


def _find_marker_offsets(
    file: pa.NativeFile, marker: bytes, offset: int
) -> Iterator[int]:
    for pos in range(offset, file.size(), _HEADER_BYTES):
        chunk = file.read_at(_HEADER_BYTES + len(marker) - 1, pos)
        yield from (
            pos + match.start() for match in re.finditer(re.escape(marker), chunk)
        )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\r\n%s:[ \t]*([^\r\n]*)" % name, header)
    return match and match[1].decode(errors="replace").strip()
