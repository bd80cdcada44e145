"""Write pages to WARC archives and read archives back as DataFrames of payload chunks.

In both directions, a payload is represented as rows with a record id and a chunk number.
Tasks compress, decompress and hash these rows incrementally, so records of any size can be
read. On write, each page arrives as a single value and is chunked through a memoryview; the
full record is never assembled in memory. Executors access the files through PyArrow.
"""

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from pitchlab.functions import alias_columns
from pitchlab.llm.warc_format import RECORD_END, read_archive, build_record_header
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import lookup_join
from pitchlab.sources.folders import Folder

CHUNK_BYTES = 64 << 10
FILE_BYTES = 1 << 30
# Number of chunks a task converts to Python objects at a time.
CHUNKS_PER_BATCH = 256
GZIP_LEVEL = 3
GZIP_WINDOW = 16 + zlib.MAX_WBITS

MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
    }
)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each page's record fields and ``payload``, marking duplicate payloads as revisits."""
    # Use a name-based UUID so that record ids are stable across task retries.
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "sha256")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    payloads = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        .selectExpr(
            "*",
            "length(payload) AS payload_bytes",
            "unhex(sha2(payload, 256)) AS sha256",
        )
        .withColumn("record_id", record_id)
    )
    originals = materialize(
        payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            *alias_columns(original="max(struct(page_id, record_id))", pages="count(*)")
        )
        .where("pages > 1")
    )
    is_revisit = "original.record_id <> record_id"
    return lookup_join(payloads, originals, ["sha256"]).selectExpr(
        "record_id",
        f"if({is_revisit}, 'revisit', 'response') AS record_type",
        "page_id",
        "binary(url) AS url",
        f"if({is_revisit}, original.page_id, NULL) AS refers_to",
        f"if({is_revisit}, original.record_id, NULL) AS refers_to_record",
        "payload_bytes",
        "payload",
    )


def _iter_record_chunks(
    record: dict, payload: memoryview, chunk_bytes: int
) -> Iterator[dict]:
    """Yield a record's chunks, hashing the payload first because the header needs the digest."""
    offsets = range(0, len(payload) or 1, chunk_bytes)
    digest = hashlib.sha1()
    for offset in offsets:
        digest.update(payload[offset : offset + chunk_bytes])
    if record["record_type"] == "revisit":
        offsets, payload = [0], b""
    for chunk_no, offset in enumerate(offsets):
        yield record | {
            "sha1": digest.digest(),
            "chunk_no": chunk_no,
            "is_last": offset == offsets[-1],
            "data": bytes(payload[offset : offset + chunk_bytes]),
        }


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split records into rows ordered by ``chunk_no``. An empty payload yields one empty chunk."""
    chunk_fields = [
        CHUNK_SCHEMA.field(name) for name in ("chunk_no", "is_last", "data")
    ]
    header_schema = to_arrow_schema(records.drop("payload").schema)
    schema = pa.schema([*header_schema, pa.field("sha1", pa.binary()), *chunk_fields])

    def split_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for row, payload in zip(
                batch.select(header_schema.names).to_pylist(), batch["payload"]
            )
            for chunk in _iter_record_chunks(
                row, memoryview(payload.as_buffer()), chunk_bytes
            )
        )
        for chunk_batch in batched(chunks, CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk_batch), schema)

    return records.mapInArrow(split_payloads, from_arrow_schema(schema))


def _write_records(
    file: pa.NativeFile, chunks: Iterator[dict], date: str, file_bytes: int
) -> int:
    """Write one gzip member per record until ``file_bytes`` is reached; return the record count."""
    record_count = 0
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WINDOW)
            file.write(compressor.compress(build_record_header(chunk, date)))
        file.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            file.write(compressor.compress(RECORD_END) + compressor.flush())
            record_count += 1
            if file.tell() >= file_bytes:
                break
    return record_count


def _write_partition(
    batches: Iterator[pa.RecordBatch], location: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write hidden temp files, then rename them to paths that are stable across task attempts."""
    fs, output_dir = _resolve_filesystem(location)
    chunks = (
        chunk
        for batch in batches
        for offset in range(0, len(batch), CHUNKS_PER_BATCH)
        for chunk in batch.slice(offset, CHUNKS_PER_BATCH).to_pylist()
    )
    temp_paths, manifest = {}, []
    for first_chunk in chunks:
        name = (
            f"part-{TaskContext.get().partitionId():06d}-{len(temp_paths):04d}.warc.gz"
        )
        temp_paths[name] = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_paths[name], compression=None, buffer_size=1 << 20
        ) as file:
            record_count = _write_records(
                file, chain([first_chunk], chunks), date, file_bytes
            )
            manifest.append(
                {
                    "path": f"{location}/{name}",
                    "records": record_count,
                    "bytes": file.tell(),
                }
            )
    for name, temp_path in temp_paths.items():
        fs.move(temp_path, f"{output_dir}/{name}")
    yield pa.RecordBatch.from_pylist(manifest, MANIFEST_SCHEMA)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new or empty folder.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response and the others as revisits. Null ids sort lowest, and
    ties are broken by record id. Duplicate rows produce identical records. A null URL is written
    as ``about:blank``. Other columns are ignored, and empty input produces no archives.

    Returns:
        The manifest, also saved under ``_manifest``: each archive's ``path``, ``records``
        and ``bytes``. Spark commits it, so it lists only the output of successful tasks.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.find("*"):
        raise FileExistsError(f"{location} is not empty")
    location = folder.full_path
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_partition, location=location, date=date, file_bytes=file_bytes
    )
    chunks = _split_into_chunks(_build_records(pages, min_revisit_bytes), chunk_bytes)
    manifest = chunks.mapInArrow(write, from_arrow_schema(MANIFEST_SCHEMA))
    manifest.write.parquet(f"{location}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{location}/_manifest")


def find_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file, from any writer."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(location, "binaryFile", **options).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives in the ``path`` column as chunks. A corrupt archive raises an error.

    Each row has its record's fields, a ``chunk_no``, the ``data``, and the cumulative length
    and base32 SHA-1 of the payload. The payload of an HTTP message is its body.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_filesystem(location)
            with fs.open_input_stream(path) as file:
                chunks = read_archive(io.BufferedReader(file, 1 << 20), chunk_bytes)
                try:
                    for chunk_batch in batched(chunks, CHUNKS_PER_BATCH):
                        yield pa.RecordBatch.from_pylist(
                            [c | {"path": location} for c in chunk_batch], CHUNK_SCHEMA
                        )
                except (OSError, ValueError) as error:
                    raise ValueError(f"cannot read {location}: {error}") from error

    paths = archives.select("path")
    num_partitions = max(
        min(paths.count(), get_shuffle_partitions(archives.sparkSession)), 1
    )
    return paths.repartitionByRange(num_partitions, "path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, using only its last chunk to avoid a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed from the data, except for revisits,
    whose headers declare them for the original payload. A record is ``intact`` unless its
    declared SHA-1 differs from the computed one.
    """
    is_revisit = "record_type <=> 'revisit'"
    return chunks.where("is_last").selectExpr(
        "path",
        "record_id",
        "record_type",
        "url",
        "page_id",
        "refers_to",
        "refers_to_record",
        "chunk_no + 1 AS chunks",
        f"if({is_revisit}, stated_bytes, bytes_so_far) AS payload_bytes",
        f"if({is_revisit}, stated_digest, digest_so_far) AS payload_digest",
        "(payload_digest = stated_digest) IS NOT FALSE AS intact",
    )
