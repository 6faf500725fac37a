"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream files through Arrow filesystems, holding only one record in memory regardless of archive size.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from wardmill.llm.corpus import to_utf8_bytes
from wardmill.llm.tasks import Batches, iter_rows, map_partitions, to_batches
from wardmill.llm.warc_records import format_digest, encode_record, read_records
from wardmill.operators.lookup import hint_build_side, lookup
from wardmill.sources.files import Folder
from wardmill.sources.scratch import materialize

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(
            ("record_type", "record_id", "target_uri", "refers_to"), pa.string()
        ),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_PAGE_ID_HEADER = "WARC-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Maps Hadoop URI schemes to their Arrow equivalents, for the remote filesystems that Arrow supports.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
}


def _is_arrow_supported(uri: str) -> bool:
    return uri.partition(":")[0] in ("file", *_ARROW_SCHEMES)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), f"/{location.lstrip('/')}"
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}:{quote(location, safe='/:@')}"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Returns ``path``, ``records`` and ``bytes`` for each file written.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``revisit_bytes`` are deduplicated: the page with the
    largest ``page_id`` is stored as a response record, and the others become revisit records that refer to it.
    ``folder`` must be empty and accessible from all executors. Files are renamed into place once complete, and a
    retried task writes the same files, so executor loss cannot drop or duplicate records.

    A null ``html`` is treated as empty and a null ``url`` as ``about:blank``; spaces and control characters in URLs
    are percent-encoded. A page with a null id is always a response, and duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} already holds files")
    if not _is_arrow_supported(target.uri):
        raise ValueError(
            f"archives can be written to a shared file system or to {', '.join(_ARROW_SCHEMES)}"
        )

    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        to_utf8_bytes("html").alias("payload"),
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    dedup_candidates = materialize(
        payloads.filter(length("payload") >= revisit_bytes).select("page_id", "content")
    )
    canonical_pages = dedup_candidates.groupBy("content").agg(
        F.max("page_id").alias("stored_id"), count("*").alias("copies")
    )
    duplicates = lookup(
        dedup_candidates,
        materialize(canonical_pages.filter("copies > 1")),
        "content",
        how="inner",
        spread_by="page_id",
    )
    revisits = materialize(
        duplicates.filter("page_id < stored_id").drop("copies").distinct()
    )

    records = payloads.join(hint_build_side(revisits), ["page_id", "content"], "left")
    sorted_records = records.sortWithinPartitions("page_id", "content", "url")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, target.uri, date, file_bytes)
    files = materialize(
        map_partitions(
            sorted_records.select("page_id", "url", "payload", "stored_id"),
            write_partition,
            _FILE_SCHEMA,
        )
    )
    target.add_text("_SUCCESS", "")
    return files


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    stored_id: int | None,
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {record_page_id} {digest}').urn}>"

    uri = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), (url or b"about:blank").decode(errors="replace")
    )
    is_revisit = stored_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        _PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if is_revisit:
        return encode_record(
            headers
            | {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": make_record_id(stored_id),
            },
            http_headers,
        )
    return encode_record(headers, http_headers + payload)


def _write_partition(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Batches:
    filesystem, output_dir = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    members = (_encode_page_record(date, *page) for page in iter_rows(batches))
    written_files = []
    for member in members:
        filename = (
            f"part-{task_context.partitionId():05d}-{len(written_files):04d}.warc.gz"
        )
        temp_path = f"{output_dir}/_{filename}.{task_context.taskAttemptId()}"
        filesystem.create_dir(output_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            record_count, size = 1, file.write(member)
            while size < file_bytes and (member := next(members, None)):
                record_count, size = record_count + 1, size + file.write(member)
        filesystem.move(temp_path, f"{output_dir}/{filename}")
        written_files.append((f"{folder}/{filename}", record_count, size))
    return to_batches(written_files, _FILE_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Return one row per record in the ``*.warc.gz`` files at ``path``. Each file is read sequentially by one task.

    Rows contain the file ``path`` and gzip member ``offset``; ``record_type``, ``record_id``, ``target_uri``,
    ``refers_to`` and all ``headers``; and ``http_headers``, ``payload``, ``payload_bytes`` and ``payload_digest`` (the
    SHA-1 of the stored payload). With ``payloads=False``, payloads are verified and measured but not returned.

    Corrupt records are never skipped silently: compression, framing and digest errors are reported in ``problem``, and
    subsequent records are still read. Files on filesystems that Arrow does not support are loaded whole by Spark
    instead of streamed.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    content = (
        lit(None).cast("binary")
        if _is_arrow_supported(Folder(spark, path).uri)
        else col("content")
    )
    return map_partitions(
        files.select("path", content),
        lambda batches: to_batches(
            _iter_record_rows(batches, payloads), _RECORD_SCHEMA
        ),
        _RECORD_SCHEMA,
    )


def _iter_record_rows(batches: Batches, payloads: bool) -> Iterator[tuple]:
    for path, content in iter_rows(batches):
        if content is None:
            filesystem, resolved_path = _resolve_filesystem(path)
            file = filesystem.open_input_file(resolved_path)
        else:
            file = io.BytesIO(content)
        with file:
            for offset, headers, http_headers, payload, error in read_records(file):
                header_values = [
                    headers.get(f"warc-{name}")
                    for name in ("type", "record-id", "target-uri", "refers-to")
                ]
                http_header_text = (
                    None if http_headers is None else http_headers.decode("latin-1")
                )
                size_and_digest = (
                    (None, None)
                    if payload is None
                    else (len(payload), hashlib.sha1(payload).hexdigest())
                )
                yield path, offset, *header_values, headers, http_header_text, (
                    payload if payloads else None
                ), *size_and_digest, error


def page_inventory(records: DataFrame) -> DataFrame:
    """List the pages in archives written by ``write_archives``, resolving revisit records to their responses.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``, ``record_type``, and the
    response's page id in ``refers_to``. A corrupt record, or a revisit whose response is missing, fails the job.
    """
    pages = materialize(
        records.select(
            col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            col("headers")["warc-payload-digest"].alias("stated_digest"),
            *(
                "record_type",
                "record_id",
                "refers_to",
                "payload_bytes",
                "payload_digest",
            ),
            concat("path", lit(" at "), "offset", lit(": "), "problem").alias(
                "problem"
            ),
        )
    )
    payload_metadata = struct("page_id", "payload_bytes", "payload_digest")
    responses = pages.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to"),
        "stated_digest",
        payload_metadata.alias("stored"),
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_keys = ["refers_to", "stated_digest"]
    revisits = lookup(
        pages.filter(is_revisit),
        materialize(responses.distinct()),
        join_keys,
        spread_by="page_id",
    )
    error = coalesce(
        "problem", when(isnull("stored"), concat(lit("no response for "), "record_id"))
    )
    resolved_metadata = when(error.isNull(), col("stored")).otherwise(
        raise_error(error)
    )
    return revisits.unionByName(
        pages.filter(~is_revisit).withColumn("stored", payload_metadata)
    ).select(
        "page_id",
        resolved_metadata.payload_bytes.alias("payload_bytes"),
        resolved_metadata.payload_digest.alias("payload_digest"),
        "record_type",
        when(is_revisit, resolved_metadata.page_id).alias("refers_to"),
    )
