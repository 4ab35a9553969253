"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream files through Arrow file systems, one record at a time. Archives on file systems that only Spark supports
can also be read, but each file is then loaded fully into memory.
"""

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.llm.steps import join_without_broadcast, store
from wardhouse.llm.warc_format import (
    Record,
    encode_headers,
    encode_record,
    labelled_digest,
    read_records,
)
from wardhouse.operators.joins import Salt, with_group_aggregates, lookup
from wardhouse.sources.files import Folder, escape_glob

MAX_RECORD_BYTES = 2**30

_RECORD_COLUMNS = (
    "file string, offset long, headers map<string,string>, http_headers map<string,string>, payload binary, "
    "problem string"
)
_BATCH_BYTES = 2**22
_HEADER_BYTES = 1000
_RECORD_ID = "<urn:x-page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = quote(uri, safe=string.punctuation).partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _encode_page(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _RECORD_ID.format(
            digest if page["page_id"] is None else page["page_id"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID.format(original["page_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return encode_record(
        headers,
        encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the lowest-id page with the same payload, to duplicates. Only digests are shuffled to find it."""
    keyed = pages.withColumn(
        "key", F.struct("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    eligible = keyed.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    dupes = with_group_aggregates(
        store(eligible.select("page_id", "url", "key.digest")),
        ["digest"],
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
        spread_by="page_id",
        having=F.col("copies") > 1,
    )
    revisits = dupes.where("page_id > original.page_id").select(
        F.struct("page_id", "digest").alias("key"), "original"
    )
    return join_without_broadcast(keyed, revisits.distinct(), "key", "left").drop("key")


def write_warc(
    pages: DataFrame, folder: str, fetched_at: datetime, *, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row of `pages` to an empty folder and return each `file` with its `records` and `bytes`.

    `pages` must have an integer `page_id`, a `url` and `html`; other columns are ignored. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the lowest id gets a response record and the rest get revisit records.

    Null html becomes an empty payload, payloads are never truncated, and null urls are omitted. Duplicate rows produce
    duplicate records. A page with a null id is always a response and is never referenced. Empty input writes no files.

    Each task writes to a hidden temporary file and renames it, so failures and retries leave no partial or duplicate
    archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.entries():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()
    warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        num_records = num_bytes = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for page in chain([first_row], rows):
                num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                    _encode_page(page, warc_date)
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "records": [num_records], "bytes": [num_bytes]}
        )

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    prepared = _with_originals(
        pages.select(F.col("page_id").cast("long"), "url", payload), min_revisit_bytes
    )
    return store(
        prepared.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def _to_record_batches(
    file_name: str, records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append({"file": file_name, **record._asdict()})
        buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, folder: str, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the `*.warc.gz` files in a folder into one row per record, verifying lengths and digests.

    The columns are `file`, `offset`, `headers` and `http_headers` (keyed by lowercase name), `payload` (null for
    revisits) and `problem` (the error message for a corrupt record). A folder with no archives produces no rows.
    """
    can_stream = urlsplit(Folder(spark, folder).uri()).scheme in _ARROW_SCHEMES
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_COLUMNS))

    def open_archive(archive: dict) -> io.BytesIO | pa.NativeFile:
        if not can_stream:
            return io.BytesIO(archive["content"])
        fs, path = _resolve_filesystem(archive["uri"])
        return fs.open_input_stream(path, compression=None, buffer_size=_BATCH_BYTES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with open_archive(archive) as stream:
                file_name = unquote(archive["uri"].rpartition("/")[2])
                yield from _to_record_batches(
                    file_name, read_records(stream, max_record_bytes), schema
                )

    archives = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    input_files = archives.select(
        F.col("_metadata.file_path").alias("uri"), *([] if can_stream else ["content"])
    )
    return input_files.mapInArrow(read_partition, _RECORD_COLUMNS)


def describe_captures(records: DataFrame) -> DataFrame:
    """Return response and revisit records with their main headers as columns. A corrupt record fails the query."""

    def extract_page_id(field: str) -> Column:
        return F.regexp_extract(
            F.col("headers")[field], _RECORD_ID.format(r"(-?\d+)"), 1
        ).try_cast("long")

    headers = F.col("headers")
    corrupt_record_error = F.raise_error(
        F.format_string("%s, byte %d: %s", "file", "offset", "problem")
    )
    record_type = F.when(F.isnull("problem"), headers["warc-type"]).otherwise(
        corrupt_record_error
    )
    content_length = F.col("http_headers")["content-length"].try_cast("long")
    return records.where(record_type.isin("response", "revisit")).select(
        extract_page_id("warc-record-id").alias("page_id"),
        F.coalesce(F.length("payload"), content_length).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "payload",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct the `page_id`, `url` and `html` passed to `write_warc`. Revisits take their response's payload."""
    captures = store(describe_captures(records))
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    originals = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    join_keys = ["refers_to", "payload_digest"]
    resolved = lookup(
        revisits.drop("payload"),
        originals.dropDuplicates(join_keys),
        join_keys,
        salt=Salt("page_id"),
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
