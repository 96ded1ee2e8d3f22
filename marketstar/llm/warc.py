"""Read and write web archives (WARC 1.1) as a table of chunks.

A record consists of the rows that share a `record_id`, ordered by `chunk_no`. Each row holds the
record's `warc_head` and `http_head` and a size-limited slice of the payload in `data`. Reads and
writes are streamed and digests are computed incrementally, so a payload can be much larger than
executor memory. Headers are built and parsed with column expressions.

Tasks open files through Arrow, so archives can be stored on a shared disk, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstar.llm import warc_streams
from marketstar.llm.batches import split_batches as bounded_batches
from marketstar.llm.warc_streams import Chunk, DamagedRecordError, to_record_batches
from marketstar.operators.lookup import lookup_join
from marketstar.scratch import materialize
from marketstar.sources.files import exists, qualify_path

CHUNK_BYTES = 32 << 10

_WRITE_COLUMNS = ("record_id", "chunk_no", "warc_head", "http_head", "data")
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "fault": pa.string(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "size": pa.int64(),
        "sha1": pa.string(),
        "sha256": pa.string(),
    }
)
# The WARC profile URI for identical-payload revisits, and the Base32 alphabet (RFC 4648).
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing archives.

    Payloads of at least `revisit_from` bytes are deduplicated. `fetched_at` sets the `WARC-Date`
    of every record.
    """

    revisit_from: int = 1000
    fetched_at: datetime = datetime.fromtimestamp(0, UTC)
    content_type: str = "text/html; charset=utf-8"
    chunk_bytes: int = CHUNK_BYTES


def archive_pages(
    pages: DataFrame, output_dir: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html`, and return the `write_archives` index.

    When pages share a payload of at least `config.revisit_from` bytes, the highest id is written as
    the response and the others as revisits. Null ids rank lowest, and ties go to the highest URL.
    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and whitespace in
    URLs is percent-encoded. Long pages are chunked, never truncated. Duplicate rows are written as
    identical records. Other columns are ignored. Empty input produces no archive files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(*_page_columns(), payload.alias("payload")).withColumns(
        {
            "size": F.length("payload").cast("long"),
            "sha1": F.sha1("payload"),
            "sha256": F.sha2("payload", 256),
        }
    )
    last_chunk_sql = f"if(is_revisit, 0, (size - 1) DIV {config.chunk_bytes})"
    chunk_data_sql = (
        f"substring(payload, chunk_no * {config.chunk_bytes} + 1, {config.chunk_bytes})"
    )
    chunks = (
        _with_record_headers(captures, config)
        .withColumn(
            "chunk_no", F.expr(f"explode(sequence(0, greatest({last_chunk_sql}, 0)))")
        )
        .withColumn("data", F.expr(f"if(is_revisit, X'', {chunk_data_sql})"))
    )
    return write_archives(chunks, output_dir, in_order=True)


def archive_chunked_pages(
    chunks: DataFrame, output_dir: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Archive pages like `archive_pages`, for payloads too large to fit in one row.

    Expects `page_id`, `url`, `chunk_no` and `data`. A page's chunks are numbered from 0 and may
    arrive in any order. Null data is treated as empty. A missing, null or duplicate chunk number
    raises an error, since the payload cannot be reconstructed.
    """
    page_keys = ["page_id", "url"]
    data = F.coalesce("data", F.lit(b"")).alias("data")
    chunks = chunks.select(*_page_columns(), "chunk_no", data)
    sorted_chunks = chunks.repartition(*page_keys).sortWithinPartitions(
        *page_keys, "chunk_no"
    )
    digests = sorted_chunks.mapInArrow(
        lambda batches: to_record_batches(
            _compute_page_digests(_rows(batches)), _DIGEST_SCHEMA
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )
    records = _with_record_headers(materialize(digests), config).withColumn(
        "page", F.struct(*page_keys)
    )
    with_headers = lookup_join(
        chunks.withColumn("page", F.struct(*page_keys)),
        records.drop(*page_keys),
        "page",
    )
    output_chunks = with_headers.where("chunk_no = 0 OR NOT is_revisit")
    return write_archives(
        output_chunks.withColumn("data", F.expr("if(is_revisit, X'', data)")),
        output_dir,
    )


def write_archives(
    chunks: DataFrame, output_dir: str, in_order: bool = False
) -> DataFrame:
    """Write a chunk table as one `.warc.gz` file per task, with one gzip member per record.

    `output_dir` must be new or empty. Returns an index of each record's `path`, `offset` and
    `length`, which is also saved to `output_dir/index`. Set `in_order` to skip the shuffle if each
    record's chunks are already consecutive and sorted within one partition. Files get their final
    name only once complete, and a retried task overwrites its own file. Raises an error if a
    record's chunks do not match the length and digest in its header.
    """
    spark = chunks.sparkSession
    if exists(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{output_uri}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        return to_record_batches(
            _write_file(path, (Chunk(*row) for row in _rows(batches))), _INDEX_SCHEMA
        )

    chunks = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    index = chunks.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    index.write.parquet(f"{output_dir}/index")
    return spark.read.schema(index.schema).parquet(f"{output_dir}/index")


def read_archives(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files at `location` into a chunk table.

    Each chunk also has its source `path` and the running payload size and digest, `bytes_so_far`
    and `sha1_so_far`, which cover the full payload when `is_last` is true. An empty payload yields
    one empty chunk. On a record's last chunk, `fault` is `wrong_digest` for a digest mismatch, or
    `cut` or `unreadable` if truncation or corruption ends the file early.
    """

    def read_file_chunks(path: str) -> Iterator[tuple]:
        with warc_streams.opened(path) as stream:
            yield from (
                (path, *chunk)
                for chunk in warc_streams.read_chunks(stream, chunk_bytes)
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return to_record_batches(
            chain.from_iterable(map(read_file_chunks, paths)), _CHUNK_SCHEMA
        )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(location)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def read_records(
    index: DataFrame, chunk_bytes: int = CHUNK_BYTES, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read the records listed in `index` by `path`, `offset` and `length` into a chunk table.

    Only those byte ranges are read, so a filtered index can fetch a few pages from a large crawl.
    Files are distributed across tasks in splits of `split_bytes`, whereas `read_archives` reads
    each file in a single task. Duplicate index rows are read once, rows containing nulls are
    skipped, and a range past the end of its file raises an error. Corruption affects at most the
    rest of its split. Other columns are ignored.
    """

    def read_split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (path, _), split_rows in groupby(rows, itemgetter(0, 1)):
            for stream in warc_streams.read_byte_ranges(
                path, (row[2:] for row in split_rows)
            ):
                yield from (
                    (path, *c) for c in warc_streams.read_chunks(stream, chunk_bytes)
                )

    byte_ranges = index.selectExpr(
        "path", f"`offset` DIV {split_bytes} AS split", "`offset`", "length"
    )
    partitioned = (
        byte_ranges.dropna()
        .repartition(_get_num_partitions(index), "path", "split")
        .distinct()
    )
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        lambda batches: to_record_batches(read_split_chunks(batches), _CHUNK_SCHEMA),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return the payload size and SHA-1 of each response and revisit from `read_archives`.

    Both are computed from the bytes actually read. A revisit inherits them from the response it
    references, whose `page_id` is in `refers_to`. All three are null if that response is missing.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            warc_field("Page-ID").try_cast("long").alias("page_id"),
            warc_field("WARC-Type").alias("record_type"),
            warc_field("WARC-Refers-To").alias("original"),
            warc_field("WARC-Target-URI").alias("url"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("sha1_so_far").alias("payload_digest"),
            "fault",
        )
    )
    responses = records.where("record_type = 'response'")
    content = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = responses.groupBy(F.col("record_id").alias("original")).agg(
        F.max(content).alias("content")
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(
        revisits, originals.select("original", "content.*"), "original"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "fault",
    )


def warc_field(name: str) -> Column:
    """Extract a header field from `warc_head`, or null if it is missing or empty."""
    value = F.regexp_extract("warc_head", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _get_num_partitions(index: DataFrame) -> int:
    """Return an explicit partition count, since AQE would coalesce by index size, not page size."""
    return int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _page_columns() -> list[Column]:
    url = F.make_valid_utf8("url")
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    url = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    return [F.col("page_id").cast("long"), url.alias("url")]


def _with_record_headers(captures: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add `is_revisit`, `record_id` and both headers to pages that have a payload size and digests.

    Payloads are deduplicated by SHA-256 because SHA-1 is vulnerable to collision attacks. The
    aggregation groups digests rather than payloads, and only duplicated digests are joined back.
    """
    page_key = F.struct("page_id", "url")
    duplicates = (
        captures.where(F.col("size") >= config.revisit_from)
        .groupBy("sha256")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = lookup_join(captures, materialize(duplicates.drop("copies")), "sha256")
    is_revisit = F.col("is_revisit")
    original = F.col("original")
    date = F.lit(f"{config.fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": F.lit(config.content_type),
        "Content-Length": F.col("size"),
    }
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.url),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.expr("length(http_head) + if(is_revisit, 0, size)"),
    }
    return records.withColumns(
        {
            "is_revisit": original.isNotNull() & (original != page_key),
            "record_id": _build_record_id(page_key),
            "http_head": _format_header("HTTP/1.1 200 OK", http_fields).cast("binary"),
        }
    ).withColumn("warc_head", _format_header("WARC/1.1", warc_fields))


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block from the start line, the non-null fields and a closing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _build_record_id(page_key: Column) -> Column:
    """Build a UUIDv8 from the page key and payload digest.

    The id is deterministic, so a revisit can derive its original's id without a lookup.
    """
    hex_digest = F.sha2(F.concat(F.to_json(page_key), "sha256"), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every 10 hex digits to 8 Base32 digits."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in bounded_batches(batches, "data"):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compute_page_digests(chunks: Iterable[tuple]) -> Iterator[tuple]:
    for page_key, page_chunks in groupby(chunks, itemgetter(0, 1)):
        size = 0
        sha1 = hashlib.sha1()
        sha256 = hashlib.sha256()
        for expected_no, (*_, chunk_no, data) in enumerate(page_chunks):
            if chunk_no != expected_no:
                raise DamagedRecordError(
                    f"Chunk {chunk_no} of page {page_key} is out of turn"
                )
            size += len(data)
            sha1.update(data)
            sha256.update(data)
        yield *page_key, size, sha1.hexdigest(), sha256.hexdigest()


def _group_chunks_by_record(chunks: Iterable[Chunk]) -> Iterator[Iterator[Chunk]]:
    """Group chunks into records, starting a new one at each chunk 0 even if the id is unchanged."""
    record_count = 0

    def assign_record_number(chunk: Chunk) -> int:
        nonlocal record_count
        record_count += chunk.chunk_no == 0
        return record_count

    return (record for _, record in groupby(chunks, assign_record_number))


def _write_file(location: str, chunks: Iterator[Chunk]) -> Iterator[tuple]:
    """Stream chunks to a hidden temp file, yielding an index row per record, then rename it."""
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, path = warc_streams.resolve_file_system(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for record in _group_chunks_by_record(chain([first_chunk], chunks)):
            first_chunk, offset = next(record), out.tell()
            warc_streams.write_record(out, first_chunk, record)
            yield first_chunk.record_id, location, offset, out.tell() - offset
    file_system.move(temp_path, path)
