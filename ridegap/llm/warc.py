"""Read and write Zstandard-compressed WARC archives, parallelized by file."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegap import filesystem
from ridegap.llm.batches import configure_arrow_batch_size, text_or_empty
from ridegap.llm.sieve import bloom_anti_join
from ridegap.llm.training import bounded_sample, excerpt
from ridegap.llm.warc_format import (
    ArchiveError,
    build_dictionary_frame,
    format_record,
    read_records,
)
from ridegap.operators.balance import skew_safe_join
from ridegap.workspace import materialize

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)
# WARC extension fields for the page ID and, in revisit records, the ID of the page that stores the payload.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_DICTIONARY_BYTES = 1 << 16
_DICTIONARY_PAGE_BYTES = 8192
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 256


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    name = f"{url if page_id is None else page_id} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page.get("original")
    digest, size = (
        (sha256(payload).hexdigest(), len(payload))
        if original_id is None
        else (page["digest"], page["size"])
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )
    if original_id is None:
        return format_record(fields, http_headers + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original_id, None, digest),
        REFERS_TO_PAGE_ID: original_id,
    }
    return format_record(fields, http_headers)


def _train_dictionary(pages: DataFrame, date: str, sample_size: int) -> bytes:
    """Train a Zstandard dictionary on a sample of pages. Return empty bytes if there are too few to train on."""
    payload_excerpt = excerpt(F.col("payload"), _DICTIONARY_PAGE_BYTES).cast("binary")
    sample = (
        bounded_sample(pages.withColumn("payload", payload_excerpt), sample_size)
        .toArrow()
        .to_pylist()
    )
    records = [_build_page_record(page, date) for page in sample]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, date: str
) -> Iterator[pa.RecordBatch]:
    """Write one archive to a hidden temporary file, then rename it so that a task retry replaces the whole file."""
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    fs, output_dir = _resolve_path(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        archive.write(build_dictionary_frame(dictionary) if dictionary else b"")
        for page in chain([first_page], pages):
            archive.write(compressor.compress(_build_page_record(page, date)))
            record_count += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [record_count]}
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate payloads, replacing each revisit's payload with ``original``, ``digest`` and ``size``.

    Duplicates are detected by digest alone. Pages that keep their payload are not shuffled, and revisits
    are distributed by ID, so a payload shared by most pages does not cause partition skew.
    """
    digest = F.sha2("payload", 256)
    size = F.length("payload")
    digests = pages.filter(size >= min_bytes).select(
        "page_id", "url", digest.alias("digest"), size.alias("size")
    )
    digests = materialize(digests, "digests")
    digest_stats = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = skew_safe_join(
        digests,
        digest_stats.filter("pages > 1 AND original IS NOT NULL").drop("pages"),
        ["digest"],
    )
    revisits = materialize(duplicates.filter("NOT page_id <=> original"), "revisits")
    if revisits.isEmpty():
        return pages
    revisit_keys = revisits.select(F.concat_ws(" ", "digest", "page_id").alias("key"))
    responses = bloom_anti_join(
        pages, F.concat_ws(" ", digest, "page_id"), revisit_keys
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    dictionary_sample_size: int = 1000,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to an empty or new folder and return ``archive, records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record and the rest become revisit records that reference it and omit the payload. Rows tied
    for the lowest ID are all responses, and a null ID is never the lowest. Null ``html`` is written as empty,
    a null ``url`` as ``about:blank``, and other columns are ignored. The compression dictionary is trained on
    at most ``dictionary_sample_size`` pages. Empty input produces no files. Executors write through
    ``pyarrow.fs``, which must support the folder's file system.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{folder}/[!._]*"):
        raise FileExistsError(f"{folder} is not empty")
    folder = filesystem.make_folder(spark, folder)
    configure_arrow_batch_size(spark)
    payload = text_or_empty("html").cast("binary").alias("payload")
    normalized_pages = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    dictionary = _train_dictionary(normalized_pages, date, dictionary_sample_size)
    deduplicated_pages = _with_revisits(normalized_pages, min_revisit_bytes)
    write_partition = partial(
        _write_partition, folder=folder, dictionary=dictionary, date=date
    )
    return materialize(
        deduplicated_pages.mapInArrow(
            write_partition, "archive string, records bigint"
        ),
        "archives",
    )


def _open_archive(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    fs, resolved_path = _resolve_path(path)
    return fs.open_input_stream(resolved_path, compression=None, buffer_size=1 << 20)


def _iter_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 1024 + len(record.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    stream_from: int = 32 << 20,
    max_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``*.warc.zst`` files in a folder or glob pattern into a DataFrame with :data:`RECORD_SCHEMA`.

    Header names are lowercased, and ``payload`` is the content block without its HTTP headers. A record
    with an invalid checksum, header, length or digest, or larger than ``max_bytes``, produces a row with
    only ``archive``, ``offset`` and ``error``, and reading continues; with ``strict``, the read fails instead.
    Complete records in a truncated file are still returned. An empty folder or file produces no rows.
    Files of at least ``stream_from`` bytes are streamed through ``pyarrow.fs`` rather than loaded whole,
    so memory usage does not depend on file size.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    small_files = files.filter(F.col("length") < stream_from).select("path", "content")
    large_files = files.filter(F.col("length") >= stream_from).select(
        "path", F.lit(None).cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with _open_archive(archive_path, content) as stream:
                    for record in read_records(stream, max_bytes):
                        if strict and "error" in record:
                            raise ArchiveError(
                                f"{archive_path}, byte {record['offset']}: {record['error']}"
                            )
                        yield {"archive": archive_path, **record}

    return small_files.union(large_files).mapInArrow(
        lambda batches: _iter_record_batches(iter_records(batches), schema),
        RECORD_SCHEMA,
    )
