"""Reader and writer for WARC 1.1 archives (ISO 28500) with one gzip member per record.

Tasks stream whole archives to and from shared storage, one record at a time. The reader decompresses each member
incrementally, relies only on ``Content-Length`` to find the end of a block, and verifies the block and payload digests.
"""

import base64
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from graftline.llm.words import utf8_bytes
from graftline.operators.joins import lookup_join
from graftline.sources.filesystem import Folder
from graftline.sources.folders import arrow_path
from graftline.sources.scratch import Workspace, materialize

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = zlib.MAX_WBITS + 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_LINE_BYTES = 2**24
_BATCH_BYTES = 2**22


class WarcError(ValueError):
    """Raised when a WARC record is corrupt."""


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return each file's ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response and
    the other ids as revisits of it. Null html becomes an empty payload. Duplicate rows produce duplicate records, and a
    row with a null id is always a response. A missing URL becomes ``about:blank``, and characters not allowed in a URL
    are percent-encoded. ``date`` is the capture timestamp, e.g. ``2026-01-31T12:00:00Z``. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create()
    df = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    write = partial(
        _write_partition, folder=str(target), date=date, archive_bytes=archive_bytes
    )
    with Workspace(pages.sparkSession) as workspace:
        revisits = _find_revisits(
            df.where(F.length("payload") >= min_revisit_bytes), workspace
        )
        return materialize(
            df.join(revisits, ["page_id", "content"], "left").mapInArrow(
                write, "path STRING"
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``*.warc.gz`` file in a folder."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the records of the archive at each ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    ``offset`` is the byte offset of the record's gzip member. The payload is the body of an HTTP block, or the whole
    block otherwise. A revisit has no payload, but reports the length and base32 SHA-1 of the one it refers to. A
    corrupt record fails the job; with ``strict=False`` it produces a row with an ``error``, and reading resumes at the
    next member.
    """
    partitioned_paths = archives.select("path").repartitionByRange(
        max(archives.count(), 1), "path"
    )
    return partitioned_paths.mapInArrow(
        partial(_read, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from :func:`read_archives` with the payload of the record it refers to.

    The payload stays null if the referenced record is missing. Only referenced payloads are shuffled.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    referenced_ids = materialize(revisits.select("refers_to_record").distinct())
    payloads = non_revisits.select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    payloads = lookup_join(
        payloads, referenced_ids, "refers_to_record", "left_semi"
    ).dropDuplicates(["refers_to_record"])
    return non_revisits.unionByName(
        lookup_join(revisits, payloads.hint("merge"), "refers_to_record", "left")
    )


def encode_record(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record in a single gzip member."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["content"], date)
            if is_revisit
            else None
        ),
        "WARC-Refers-To-Target-URI": (
            _encode_uri(page["refers_to_url"]) if is_revisit else None
        ),
        "WARC-Refers-To-Date": date if is_revisit else None,
        "WARC-Block-Digest": f"sha1:{_digest('sha1', block)}",
        "WARC-Payload-Digest": f"sha1:{_digest('sha1', payload)}",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 3, _GZIP
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one archive in order, each with its ``offset`` and either its fields or an ``error``."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.begin()) is not None:
        try:
            yield {"offset": offset, **_parse_record(reader)}
        except (ValueError, zlib.error) as exc:
            yield {"offset": offset, "error": str(exc)}
            reader.skip(offset)


class _GzipMemberReader:
    """Reads the gzip members of a stream, decompressing on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._input = stream, b""

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at the end of the stream."""
        self._input = self._input or self._stream.read(_READ_BYTES)
        self._inflater, self._output = zlib.decompressobj(_GZIP), io.BytesIO()
        return self._stream.tell() - len(self._input) if self._input else None

    def read(self, size: int) -> bytes:
        """Read ``size`` bytes, or fewer if the member ends first."""
        chunks = [self._output.read(size)]
        while (size := size - len(chunks[-1])) and self._inflate():
            chunks.append(self._output.read(size))
        return b"".join(chunks)

    def readline(self) -> bytes:
        line = self._output.readline()
        while not line.endswith(b"\n") and len(line) < _LINE_BYTES and self._inflate():
            line += self._output.readline()
        return line

    def skip(self, offset: int) -> None:
        """Skip to the end of the member at ``offset``. If decompression fails, scan for the next gzip magic bytes."""
        try:
            while self._inflate():
                pass
        except (WarcError, zlib.error):
            self._stream.seek(offset + 1)
            buffer = b""
            while _GZIP_MAGIC not in buffer and (
                chunk := self._stream.read(_READ_BYTES)
            ):
                buffer = buffer[-2:] + chunk
            self._input = b"".join(buffer.partition(_GZIP_MAGIC)[1:])

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._input or self._stream.read(_READ_BYTES)
        output = self._inflater.decompress(compressed, 4 * _READ_BYTES)
        if not (compressed or output or self._inflater.eof):
            raise WarcError("The archive ends within a record")
        self._input = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._output = io.BytesIO(output)
        return True


def _parse_record(reader: _GzipMemberReader) -> dict:
    if not reader.readline().startswith(b"WARC/1."):
        raise WarcError("The member is no WARC record")
    fields = _parse_headers(reader)
    length = _parse_int64(fields.get("content-length"))
    if length is None or length < 0:
        raise WarcError("The record has no Content-Length")
    block = payload = reader.read(length)
    if len(block) < length or reader.read(5) != b"\r\n\r\n":
        raise WarcError("The member does not end where Content-Length says")
    _verify_digest("block", fields, block)
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        message = io.BytesIO(block)
        message.readline()
        http_headers = _parse_headers(message)
        payload = message.read()
    if fields.get("warc-type") == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
        digest = digest if algorithm == "sha1" else None
    else:
        size = len(payload)
        digest = _verify_digest("payload", fields, payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(source: _GzipMemberReader | BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line, keyed by lower-case name. Indented lines are continuations."""
    fields, name = {}, ""
    while line := source.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _parse_int64(text: str | None) -> int | None:
    is_number = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _digest(algorithm: str, data: bytes) -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def _verify_digest(part: str, fields: dict[str, str], data: bytes) -> str:
    """Verify a record's declared block or payload digest (base32 or hex) and return the base32 SHA-1 of ``data``."""
    sha1 = _digest("sha1", data)
    algorithm, _, expected = fields.get(
        f"warc-{part}-digest", f"sha1:{sha1}"
    ).partition(":")
    if (algorithm, expected) != ("sha1", sha1):
        actual = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise WarcError(f"The {part} does not match its digest")
    return sha1


def _make_record_id(page_id: int | None, content_hash: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {content_hash.hex()}').urn}>"


def _find_revisits(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Find pages that duplicate a smaller id's ``content``, with the original as ``refers_to``/``refers_to_url``."""
    hashes = workspace.materialize(
        pages.where(col("page_id").isNotNull()).select("page_id", "content", "url")
    )
    id_bounds = hashes.groupBy("content").agg(
        F.min("page_id").alias("page_id"), F.max("page_id").alias("last")
    )
    responses = lookup_join(
        hashes, id_bounds.where("page_id < last"), ["content", "page_id"], "left_semi"
    )
    responses = responses.groupBy("content", col("page_id").alias("refers_to"))
    responses = responses.agg(F.min("url").alias("refers_to_url"))
    return workspace.materialize(
        lookup_join(hashes.drop("url"), responses, "content")
        .where("page_id > refers_to")
        .distinct()
    )


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it once complete. A retried task overwrites its archives."""
    (fs, base_path), task = arrow_path(folder), TaskContext.get()
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 64)
        for page in batch[i : i + 64].to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        name = f"part-{task.partitionId():05d}-{file_index:03d}.warc.gz"
        temp_path = f"{base_path}/_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for page in chain([first_page], pages):
                stream.write(encode_record(page, date))
                if stream.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _read(batches: Iterable[pa.RecordBatch], strict: bool) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = arrow_path(path)
        with io.BufferedReader(fs.open_input_file(fs_path), 2**20) as stream:
            for record in read_records(stream):
                if strict and "error" in record:
                    raise WarcError(
                        f"{path}, byte {record['offset']}: {record['error']}"
                    )
                records.append({"path": path, **record})
                buffered_bytes += len(record.get("payload") or b"") + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
