"""Write web pages to dictionary-compressed WARC archives and read them back.

Each task streams its pages into a temporary file and renames it to a ``.warc.zst`` file on completion. The final name
depends only on the partition ID, so retries are idempotent: a retried task overwrites its own file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.llm.corpus import sanitize_text
from siltworks.llm.sampling import SampleLimit, fit_on_sample
from siltworks.llm.warc_records import (
    build_dictionary_frame,
    format_record,
    parse_records,
    train_dictionary,
)
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize
from siltworks.sources.arrow_files import resolve
from siltworks.storage import Folder, escape_glob

_SUFFIX = ".warc.zst"
_INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveFormat:
    """Deduplication and compression settings.

    Payloads of at least ``revisit_from_bytes`` are deduplicated. ``sample`` limits the dictionary's training data.
    """

    revisit_from_bytes: int = 0
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample: SampleLimit = SampleLimit(rows=3000, text_bytes=11 << 20)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url`` to revisits. Payloads are matched on SHA-256, as SHA-1 can collide."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed.where(F.octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))).alias(
                "first"
            ),
            F.count("*").alias("n"),
        )
    )
    joined = join_per_key(
        hashed, materialize(originals.where("n > 1").drop("n")), ["content"], "left"
    )
    original_id = F.nullif(F.col("first.page_id"), F.col("page_id"))
    return joined.select(
        *pages.columns,
        original_id.alias("original_id"),
        F.col("first.url").alias("original_url"),
    )


def _fit_dictionary(sample: pa.Table, date: str, form: ArchiveFormat) -> bytes:
    records = [
        format_record(row["key"], row["url"], row["text"].encode(), date)
        for row in sample.to_pylist()
    ]
    revisit = format_record(0, None, b"", date, original_id=0)
    return train_dictionary([*records, revisit], form.dictionary_bytes, form.level)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
) -> Iterator[dict]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
    file_system, path, _ = resolve(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.draft"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        offset = file.write(build_dictionary_frame(dictionary))
        for page in chain([first_page], pages):
            length = file.write(compressor.compress(format_record(**page, date=date)))
            yield {
                "page_id": page["page_id"],
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            offset += length
    file_system.move(temp_path, f"{path}/{file_name}")


def write_archives(
    pages: DataFrame,
    folder: str,
    form: ArchiveFormat = ArchiveFormat(),
    *,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return an index of ``page_id, file, offset, length``.

    ``folder`` must be on shared storage that executors can access through PyArrow, and must not already contain
    archives. Empty input writes no files. Only the ID, URL and HTML columns are read.

    The payload is the full HTML encoded as UTF-8, or empty if the HTML is null. Among rows with identical payloads,
    every row with the smallest integer ID becomes a ``response`` record and the rest become ``revisit`` records that
    refer to it. A row with a null ID is never the target of a revisit. Null or empty URLs are written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    """
    target = Folder(pages.sparkSession, folder)
    if target.glob(f"*{_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        F.col(id_col).cast("bigint"),
        F.col(url_col).cast("string"),
        sanitize_text(html_col),
    )
    fit = partial(_fit_dictionary, date=date, form=form)
    dictionary = fit_on_sample(rows.toDF("key", "url", "text"), fit, form.sample)

    write = partial(
        _write_file,
        folder=target.uri,
        dictionary=dictionary,
        date=date,
        level=form.level,
    )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    payloads = rows.toDF("page_id", "url", "payload").withColumn(
        "payload", F.col("payload").cast("binary")
    )
    records = _with_revisit_references(payloads, form.revisit_from_bytes)
    return materialize(
        records.mapInArrow(
            lambda batches: _to_record_batches(write(batches), schema), _INDEX_SCHEMA
        )
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path, _ = resolve(uri)
        with file_system.open_input_file(path) as file:
            yield from parse_records(file)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc.zst`` files into one row per response or revisit. Each file is streamed by one task.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (Base32
    SHA-1) and, if ``payloads`` is true, ``payload``. For responses, size and digest are computed from the payload.
    Revisits have no payload, so the original's size and digest are read from their headers. Returns an empty DataFrame
    if the folder does not exist.
    """
    ddl = _RECORD_SCHEMA + ", payload binary" * payloads
    if not Folder(spark, folder).exists():
        return spark.createDataFrame([], ddl)
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(str(folder)), pathGlobFilter=f"*{_SUFFIX}")
        .select("path")
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return files.mapInArrow(
        lambda batches: _to_record_batches(_read_files(batches), schema), ddl
    )


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each record in a folder. The inverse of :func:`write_archives`.

    Revisits resolve to the payload of the referenced response, or to null if that response is not in the folder.
    """
    keys = ["refers_to", "payload_digest"]
    responses = read_archives(spark, folder).where("record_type = 'response'")
    revisits = materialize(
        read_archives(spark, folder, payloads=False).where("record_type = 'revisit'")
    )
    payload_lookup = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    referenced = join_per_key(
        payload_lookup,
        materialize(revisits.select(keys).distinct()),
        keys,
        nulls_match=True,
    )
    resolved = join_per_key(
        revisits,
        referenced.dropDuplicates(keys),
        keys,
        "left",
        nulls_match=True,
        is_small=False,
    )
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    return responses.unionByName(resolved).select("page_id", "url", html.alias("html"))
