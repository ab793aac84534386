"""Write web archives (WARC 1.1, one gzip member per record) and read them in byte-range splits.

Executors open the files through Arrow, so the folder must be on a mounted, HDFS, S3, GCS or Azure file system.
"""

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, sequence, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.llm.corpus import unused_column_name, ship_package_to_executors
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.session import materialize

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_MAX_STORED_BLOCK_BYTES = 65535
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC and return each new file's ``path`` and ``n_records``.

    Every row becomes a record, with its id in a ``Page-ID`` header and its UTF-8 html (empty if null) as the payload.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response and the rest as revisit records, which store no payload. A null id sorts lowest and gets no header; rows
    tied for the highest id are all responses. A null url is written as ``about:blank``. Empty input writes no files.

    Each task renames its file to the final name only once it is complete, and a retried task overwrites it.
    """
    spark = pages.sparkSession
    ship_package_to_executors(spark)
    HadoopFileSystem(spark).make_folder(folder)
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))

    # Find revisits from ids and hashes only. Payloads are joined per page, so a frequent payload causes no skew.
    hashed = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "content"
        )
    )
    originals = hashed.groupBy("content").agg(F.max("page_id").alias("original"))
    revisits = lookup_join(hashed, originals, ["content"]).where(
        ~F.col("page_id").eqNullSafe(F.col("original"))
    )
    records = lookup_join(
        pages,
        materialize(revisits.distinct()),
        ["page_id", "content"],
        match_nulls=True,
    )

    stem = f"{HadoopFileSystem(spark).qualified(folder)}/pages-{uuid.uuid4().hex}"
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(
        records.mapInArrow(
            partial(_write_file, stem=stem, stamp=stamp), "path string, n_records long"
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read all .warc.gz files in a folder as ``RECORD_SCHEMA`` rows, in splits of at most ``split_bytes``.

    A task reads exactly the records that start in its split, so no file needs an index or a dedicated task.
    Header names are lowercased. The payload is the record block without its HTTP headers, and ``payload_digest`` is
    the base32 SHA-1 of the payload as read. An empty folder or file yields no rows. A corrupt file, or one gzipped as
    a whole, raises an error rather than silently dropping records.
    """
    ship_package_to_executors(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(escape_glob(folder))
    )
    files = listing.select("path", "length").where("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    step = min(
        split_bytes,
        max(
            math.ceil(total_bytes / (4 * spark.sparkContext.defaultParallelism)),
            _READ_BYTES,
        ),
    )
    starts = explode(sequence(lit(0), F.col("length") - 1, lit(step))).alias("start")
    splits = files.select("path", starts).withColumn("end", F.col("start") + step)
    return splits.repartition(math.ceil(total_bytes / step)).mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill in ``columns`` of each revisit in ``records`` (from ``read_warc``) from the record it refers to.

    The only other required columns are ``record_type`` and ``headers``, with the record's id and reference. The input
    is materialized once, so drop other large columns first. Every input row is returned exactly once. A revisit whose
    original is missing gets nulls, and if several originals share an id, the one with the greatest values is used.
    Empty input returns no rows.
    """
    records = materialize(records)
    join_key = unused_column_name(records, "original")
    values_col = unused_column_name(records, "values")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    headers = F.col("headers")
    revisits = records.where(is_revisit).withColumn(join_key, headers["warc-refers-to"])
    non_revisits = records.where(~is_revisit)

    candidates = non_revisits.select(
        headers["warc-record-id"].alias(join_key), struct(*columns).alias(values_col)
    )
    lookup = (
        semi_join(candidates, revisits, [join_key])
        .groupBy(join_key)
        .agg(F.max(values_col).alias(values_col))
    )
    resolved = lookup_join(revisits, lookup, [join_key]).withColumns(
        {col: F.col(values_col)[col] for col in columns}
    )
    return non_revisits.union(resolved.drop(join_key, values_col))


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not URL-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_file(
    batches: Iterator[pa.RecordBatch], stem: str, stamp: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    uri = f"{stem}-{TaskContext.get().partitionId():06d}.warc.gz"
    file_system, path = _resolve_file_system(uri)
    temp_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(zlib.compress(_format_record(page, stamp), wbits=_GZIP_FORMAT))
            record_count += 1
    file_system.move(temp_path, path)
    yield pa.record_batch({"path": [uri], "n_records": [record_count]})


def _format_record(page: dict, stamp: str) -> bytes:
    """Serialize a page as a WARC record.

    Record ids are derived from page id and content hash, so a revisit can reference a response written by another task.
    """

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.UUID(bytes=page['content'][:16]), str(page_id)).urn}>"
        )

    payload = page["payload"]
    is_revisit = page["original"] is not None
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


class _GzipMember(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


class _ArchiveReader:
    """Random-access reader for the gzip members of one WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def _read(self, offset: int, length: int) -> bytes:
        window_offset = offset - self._window_start
        if window_offset < 0 or window_offset + min(length, self._size - offset) > len(
            self._window
        ):
            self._window, self._window_start, window_offset = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
                0,
            )
        return self._window[window_offset : window_offset + length]

    def _member(self, offset: int) -> _GzipMember | None:
        """Parse the gzip member at ``offset``. Return None unless it is intact and holds exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        headers = None
        block_start = 0
        block_end = _MAX_HEADER_BYTES
        while not decompressor.eof:
            chunk = self._read(offset, 8192)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                headers = _parse_headers(content[:header_end])
                block_start = header_end + len(_BLANK_LINE)
                if not headers.get("content-length", "").isdecimal():
                    return None
                block_end = block_start + int(headers["content-length"])
            if (
                not chunk
                or not b"WARC/".startswith(content[:5])
                or len(content) > block_end + len(_BLANK_LINE)
            ):
                return None
        if headers is None or len(content) < block_end:
            return None
        return _GzipMember(
            headers,
            bytes(content[block_start:block_end]),
            offset - len(decompressor.unused_data),
        )

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid members run back to back from ``offset`` to EOF or past the maximum stored block size.

        A payload that is itself an archive may be stored uncompressed, so its nested members look valid. However,
        their sequence breaks at the end of the enclosing deflate block.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            if (member := self._member(offset)) is None:
                return False
            offset = member.end
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, 1 << 16):
            chunk = self._read(
                chunk_start, min(1 << 16, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := chunk.find(_GZIP_MAGIC, match_index + 1)) >= 0:
                yield chunk_start + match_index

    def members(self, start: int, end: int) -> Iterator[tuple[int, _GzipMember]]:
        """Yield ``(offset, member)`` for each member that starts in ``[start, end)``."""
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := self._member(offset)):
            yield offset, member
            offset = member.end
        # The next split would silently skip corruption near its start, so check for it here.
        if not self._is_boundary(offset):
            raise ValueError(
                f"damaged or not compressed record by record, at or shortly after byte {offset}"
            )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in _records(split for batch in batches for split in batch.to_pylist()):
        rows.append(row)
        buffered_bytes += len(row["payload"]) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _records(splits: Iterable[dict]) -> Iterator[dict]:
    for split in splits:
        file_system, path = _resolve_file_system(split["path"])
        with file_system.open_input_file(path) as file:
            try:
                for offset, (headers, block, _) in _ArchiveReader(file).members(
                    split["start"], split["end"]
                ):
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    payload = block.partition(_BLANK_LINE)[2] if is_http else block
                    values = (
                        split["path"],
                        offset,
                        headers.get("warc-type"),
                        headers,
                        payload,
                        _digest(payload),
                    )
                    yield dict(zip(RECORD_SCHEMA.names, values))
            except ValueError as error:
                raise ValueError(f"{split['path']}: {error}") from None
