"""Read and write web pages as WARC/1.1 archives compressed with a Zstandard dictionary.

A ``.warc.zst`` file begins with its dictionary in a skippable frame. Each record is compressed as a separate frame
to allow random access, while the shared dictionary avoids repeating common markup and headers.
"""

import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketweave.llm.files import create_file, create_output_folder, open_file
from basketweave.llm.steps import step_settings
from basketweave.llm.words import CHUNK_BYTES, iter_chunks
from basketweave.operators.groups import join_lookup
from basketweave.sources.folders import Folder

# Magic number and header format (magic, length) of the skippable frame that holds the dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Printable ASCII is left unescaped in a target URI; spaces, control characters and non-ASCII are percent-encoded.
_URI_SAFE = "".join(map(chr, range(0x21, 0x7F)))

# Payload excerpt size for dictionary training, and the number of blank records added so that small inputs still train.
_SAMPLE_BYTES = 16 * 1024
_BLANK_SAMPLES = 32

_READ_BYTES = 16 * 1024

_MANIFEST_SCHEMA = "file string, records long, plain_bytes long, file_bytes long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, file string, offset long"
)


class _Page(NamedTuple):
    page_id: int | None
    url: bytes | None
    payload: bytes
    original: dict | None = (
        None  # for a revisit, the ``page_id`` and ``url`` of the page it refers to
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_records: int = 2000,
    dictionary_bytes: int = 110 * 1024,
    file_bytes: int = 1024**3,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` to a new ``folder``, with the UTF-8 encoded ``html`` as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    the response, and the others are revisits that refer to it. The dictionary is trained on at most
    ``sample_records`` sampled records. Records are timestamped with ``date``, which defaults to now. Returns a
    manifest with each file's ``records``, ``plain_bytes`` and ``file_bytes``, also saved in the folder as ``_files``.

    A null html becomes an empty payload, and a null url is written as ``about:blank``. A null id is omitted from its
    record and sorts before all other ids. Rows that tie for the largest id are all responses. Empty input
    produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("binary"), payload
    )
    with step_settings(spark):
        writer = _ArchiveWriter(
            folder,
            _train_dictionary(df, warc_date, sample_records, dictionary_bytes),
            warc_date,
            file_bytes,
            level,
        )
        _mark_revisits(df, min_revisit_bytes).mapInArrow(
            writer, _MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/_files")
    return _read_manifest(spark, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages from a folder written by :func:`write_archives`, using one task per file.

    Returns ``page_id``, ``url``, ``record_type``, the page that a revisit ``refers_to``, the ``payload_bytes`` and
    hexadecimal SHA-1 ``payload_digest`` of the full payload, the ``payload`` itself (null for a revisit), and the
    record's ``file`` and ``offset``. A truncated file or a checksum mismatch fails the job.
    """
    folder = Folder(spark, folder).qualified_path()
    files = _read_manifest(spark, folder).select("file")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return files.repartition(max(files.count(), 1)).mapInArrow(
        partial(_read_files, folder, schema), _RECORD_SCHEMA
    )


def read_record(path: str, offset: int) -> bytes:
    """Read the record at byte ``offset`` of an archive. Does not require a Spark session."""
    with open_file(path) as file:
        decompressor = _load_decompressor(file)
        file.seek(offset)
        return next(_iter_frames(file, decompressor))[1]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_files/part-*")


def _mark_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column, set only for revisits. Payloads aren't shuffled unless very many are duplicated."""
    digest = F.when(F.length("payload") >= min_bytes, F.unhex(F.sha2("payload", 256)))
    hashed = df.withColumn("digest", digest)
    latest = F.max(F.struct("page_id", "url")).alias("original")
    groups = (
        hashed.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(latest, F.count("*").alias("copies"))
    )
    joined = join_lookup(
        hashed, groups.where(F.col("copies") > 1).drop("copies"), ["digest"], "left"
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    return joined.select(*df.columns, original.alias("original"))


def _train_dictionary(
    df: DataFrame, warc_date: str, max_records: int, dictionary_bytes: int
) -> bytes:
    sample_modulus = df.count() // max(max_records, 1) + 1
    sampled = df.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(sample_modulus)) == 0)
    excerpt_index = F.pmod(
        F.xxhash64("payload"),
        F.greatest(F.ceil(F.length("payload") / _SAMPLE_BYTES), F.lit(1)),
    )
    excerpt = F.substring(
        "payload", (excerpt_index * _SAMPLE_BYTES + 1).cast("int"), _SAMPLE_BYTES
    )
    sample_pages = sampled.withColumn("payload", excerpt).limit(max_records).collect()
    blank_pages = [(page_id, None, b"") for page_id in range(_BLANK_SAMPLES)]
    samples = [
        _build_page_record(_Page(*page), warc_date)
        for page in [*sample_pages, *blank_pages]
    ]
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=1024, d=8, split_point=1.0
    ).as_bytes()


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes one partition of pages to archives and yields a manifest row for each file."""

    folder: str
    dictionary: bytes
    stamp: str
    file_bytes: int
    level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True
        )
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_chunks(batch["payload"])
        )
        records = (
            _build_page_record(_Page(**page), self.stamp)
            for chunk in chunks
            for page in chunk
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.zst"
            )
            yield self._fill(
                filename, itertools.chain([first_record], records), compressor
            )

    def _fill(
        self,
        filename: str,
        records: Iterator[bytes],
        compressor: zstandard.ZstdCompressor,
    ) -> pa.RecordBatch:
        count = plain_bytes = 0
        with create_file(f"{self.folder}/{filename}") as stream:
            size = stream.write(
                struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(self.dictionary))
            )
            size += stream.write(
                self.dictionary
                + compressor.compress(_build_warcinfo_record(filename, self.stamp))
            )
            for record in records:
                size += stream.write(compressor.compress(record))
                count, plain_bytes = count + 1, plain_bytes + len(record)
                if size >= self.file_bytes:
                    break
        return pa.record_batch(
            {
                "file": [filename],
                "records": [count],
                "plain_bytes": [plain_bytes],
                "file_bytes": [size],
            }
        )


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(warc_date, filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: basketweave\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: _Page, warc_date: str) -> bytes:
    uri = _target_uri(page.url)
    digest = hashlib.sha1(page.payload).hexdigest()
    headers = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page.page_id, uri, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page.page_id,
    }
    http_header = _HTTP_HEADER % len(page.payload)
    if not page.original:
        return _serialize_record(headers, http_header + page.payload)
    original_id = page.original["page_id"]
    original_uri = _target_uri(page.original["url"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(warc_date, original_id, original_uri, digest),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original_id,
    }
    return _serialize_record(headers | revisit_headers, http_header)


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _make_record_id(*parts: object) -> str:
    """Return a deterministic record id, so that retries and revisits in other tasks compute the same value."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: bytes | None) -> str:
    return quote(url, _URI_SAFE) if url else "about:blank"


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        rows, buffered_bytes = [], 0
        with open_file(f"{folder}/{filename}") as file:
            for offset, record in _iter_frames(file, _load_decompressor(file)):
                if page := _parse_record(record):
                    rows.append(page | {"file": filename, "offset": offset})
                    buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _load_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack(
        _SKIPPABLE_HEADER, file.read(struct.calcsize(_SKIPPABLE_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def _iter_frames(
    file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame, starting at the current file position."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        decoder = decompressor.decompressobj()
        chunks = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (compressed := file.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at {offset}")
            chunks.append(decoder.decompress(compressed))
        buffer = decoder.unused_data
        yield offset, b"".join(chunks)


def _parse_record(record: bytes) -> dict[str, object] | None:
    """Parse a response or revisit record into column values. Return None for other record types."""
    headers, body = _split_headers(record)
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
