"""WARC archives: write pages, make whole-file gzip archives seekable, and read records.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalising decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of offsets. This allows random access to records and splitting archives across tasks.

Tasks open files directly, so folders must be accessible from all executors.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, sha1, xxhash64

from reelrank.llm import warc_records
from reelrank.llm.batches import map_batches, text_or_empty
from reelrank.llm.tables import releasing_shuffles
from reelrank.llm.warc_records import read_block, read_header
from reelrank.scratch import materialize
from reelrank.session import shard_count
from reelrank.sources import files
from reelrank.sources.task_files import create_file, open_file

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each ``page_id, url, html`` row into whole-file gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored and the others become revisit records. A null html becomes an empty payload and a null
    url becomes ``about:blank``. Duplicate rows each get a record, and rows with a null id are
    always stored in full. Other columns are ignored. Very long pages are not split across records.

    Returns ``path, records`` for each archive; empty input writes none. Read only the returned
    paths, since a failed task may have left orphaned files.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = pages.withColumns(
        {"size": F.length("payload"), "mark": xxhash64("payload")}
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = _ensure_folder(pages.sparkSession, folder)
    write_fn = partial(_write, folder=folder, date=date, archive_bytes=archive_bytes)
    with releasing_shuffles(pages.sparkSession):
        pages_with_revisits = pages.join(
            _find_revisits(pages, min_revisit_bytes), ["page_id", "mark"], "left"
        )
        return materialize(
            map_batches(pages_with_revisits, write_fn, WRITE_RESULT_SCHEMA)
        )


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc*"
) -> DataFrame:
    """Return the ``path`` of every archive under a folder, recursively."""
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return listing.filter(~col("path").endswith(INDEX_SUFFIX)).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 5, salvage: bool = False
) -> DataFrame:
    """Rewrite the archives at ``path`` into ``folder``, one gzip member per record, with indexes.

    A source may be single-stream gzip, multi-stream gzip or uncompressed. It is read once, in
    constant memory, and headers and blocks are copied byte for byte. Reruns are idempotent. A
    corrupt source fails the job unless ``salvage`` is set, in which case the records before the
    corruption are kept.

    Returns ``source, path, records, damage``. Null and duplicate paths are dropped.
    """
    spark = archives.sparkSession
    sources = materialize(archives.select("path").dropna().distinct())
    normalise_fn = partial(
        _normalise_batches,
        folder=_ensure_folder(spark, folder),
        level=level,
        salvage=salvage,
    )
    partitioned = sources.repartition(shard_count(spark, sources.count(), 1, 2))
    return materialize(map_batches(partitioned, normalise_fn, NORMALISE_RESULT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path, offset, length, record_id, record_type, url`` from a folder's sidecar indexes."""
    entries = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "file").alias("path")
    return entries.select(path, *entries.columns[1:])


def read_records(index: DataFrame) -> DataFrame:
    """Read ``path, offset, fields, payload`` for the records referenced by the given index rows."""
    locations = index.select("path", "offset", "length")
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    num_partitions = shard_count(
        index.sparkSession, total_bytes, SPLIT_BYTES, 16 * SPLIT_BYTES
    )
    partitioned = locations.repartition(
        num_partitions, "path", floor(col("offset") / SPLIT_BYTES)
    )
    return map_batches(
        partitioned.sortWithinPartitions("path", "offset"),
        _fetch_records,
        RECORDS_SCHEMA,
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each record.

    Size and SHA-1 are computed from the payload bytes; a revisit uses the response it refers to.
    """
    fields = col("fields")
    summaries = materialize(
        records.select(
            fields["page-id"].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "stored_in"
            ),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = summaries.filter(~is_revisit)
    targets = (
        originals.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = summaries.filter(is_revisit).select(
        "page_id", "record_type", "stored_in"
    )
    resolved = revisits.join(targets, "stored_in", "left")
    return originals.unionByName(resolved, allowMissingColumns=True).drop("stored_in")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a larger id, shuffling only digests."""
    eligible = pages.filter((col("size") >= min_bytes) & col("page_id").isNotNull())
    digests = materialize(
        eligible.select("page_id", "mark", sha1("payload").alias("digest"))
    )
    id_range = F.min("page_id").alias("first"), F.max("page_id").alias("refers_to")
    duplicate_groups = (
        digests.groupBy("digest", "mark")
        .agg(*id_range)
        .filter("first < refers_to")
        .drop("first")
    )
    duplicates = digests.join(materialize(duplicate_groups), ["digest", "mark"]).filter(
        "page_id < refers_to"
    )
    return materialize(duplicates.distinct())


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    filesystem, path = files.resolve_path(spark, folder)
    filesystem.mkdirs(path)
    return files.qualify_path(spark, folder)


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[tuple]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with create_file(path) as file, gzip.GzipFile("", "wb", 1, file) as archive:
            for record_count, page in enumerate(chain([first_page], pages), 1):
                archive.write(warc_records.build_page_record(page, date))
                if archive.tell() >= archive_bytes:
                    break
        yield [path], [record_count]


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], folder: str, level: int, salvage: bool
) -> Iterator[tuple]:
    for source in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        stem = (
            source.rpartition("/")[2]
            .removesuffix(".gz")
            .removesuffix(".warc")
            .lstrip("._")
        )
        path = (
            f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        )
        copier = _ArchiveCopier(source, path, level)
        error_message = None
        try:
            copier.copy()
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if not salvage:
                raise ValueError(f"{source} is damaged: {error}") from error
            copier.copy(most_records=copier.records)
            error_message = str(error)
        yield [source], [path], [copier.records], [error_message]


class _ArchiveCopier:
    def __init__(self, source: str, target: str, level: int):
        self.source = source
        self.target = target
        self.level = level
        self.records = 0

    def copy(self, most_records: int | None = None) -> None:
        """Copy the records, committing the index last so an indexed archive is always complete."""
        self.records = 0
        with (
            io.BufferedReader(open_file(self.source), warc_records.CHUNK_BYTES) as file,
            create_file(self.target + INDEX_SUFFIX) as index,
            create_file(self.target) as archive,
        ):
            is_gzip = file.peek(2).startswith(GZIP_MAGIC)
            stream = gzip.GzipFile("", "rb", fileobj=file) if is_gzip else file
            while self.records != most_records and (record := read_header(stream)):
                (header, fields), offset = record, archive.tell()
                compressor = zlib.compressobj(self.level, wbits=zlib.MAX_WBITS | 16)
                for chunk in chain(
                    [header], read_block(stream, fields), [warc_records.RECORD_END]
                ):
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                entry = {
                    "file": self.target.rpartition("/")[2],
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                self.records += 1


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    entries = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for path, file_entries in groupby(entries, key=lambda entry: entry[0]):
        rows, buffered_bytes = [], 0
        with io.BufferedReader(open_file(path), 256 << 10) as file:
            for _, offset, length in file_entries:
                file.seek(offset)
                record = io.BytesIO(
                    zlib.decompress(file.read(length), zlib.MAX_WBITS | 16)
                )
                _, fields = read_header(record)
                payload = warc_records.extract_payload(
                    fields, b"".join(read_block(record, fields))
                )
                rows.append((path, offset, list(fields.items()), payload))
                if (buffered_bytes := buffered_bytes + record.tell()) >= SPLIT_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)
