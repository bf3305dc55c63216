"""Read and write web archives: WARC files with one gzip member per record.

Each task streams whole files, so its memory is bounded by the largest record, not the largest file.
Tasks open the files through PyArrow, which supports shared disks, HDFS, S3, GCS and Azure.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isoclime.llm.text import or_empty
from isoclime.llm.warc_records import (
    CorruptRecordError,
    Record,
    encode_record,
    read_records,
)
from isoclime.operators.grouping import skew_aware_join
from isoclime.session import materialise, shuffle_partitions
from isoclime.sources.folders import Folder

MAX_RECORD_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 256 << 20
_PAGE_ID = re.compile("-?[0-9]{1,19}")
_SHA1 = re.compile("(?i)sha-?1:([A-Z2-7]{32})")
_RECORD_SCHEMA = """
    file string, offset long, length long, record_id string, record_type string, page_id long, url string,
    date string, refers_to_record string, payload binary, payload_bytes long, payload_digest string, problem string
"""


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` as one row per record, validating framing and digests.

    `file`, `offset` and `length` locate the record's gzip member. `payload` is the record's block
    without HTTP headers, and `payload_digest` is its base32 SHA-1. Revisit records have no payload
    and report their declared digest. Missing headers are null. Empty files and directories produce no rows.

    A record that is corrupt or exceeds `max_record_bytes` fails the job. If `strict` is False, the
    error is reported in the `problem` column instead and reading continues. If `payloads` is False,
    payloads are verified and their sizes reported, but they are not returned.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    num_files, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    num_partitions = max(
        1,
        min(
            num_files, max(shuffle_partitions(spark), (total_bytes or 0) // _TASK_BYTES)
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, file_path = _locate(file)
            with io.BufferedReader(
                filesystem.open_input_file(file_path), _BATCH_BYTES
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and record.problem:
                        raise CorruptRecordError(
                            f"{file} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(file, record, payloads))
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        files.select("path")
        .repartitionByRange(num_partitions, "path")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the `read_warc` records without `payload`, joining each revisit to its original response.

    A revisit gets the response's `payload_bytes`, and its page_id as `refers_to`. Both are null
    unless `records` contains a record matching the referenced id and digest.
    """
    records = materialise(records.drop("payload"))
    join_keys = ["refers_to_record", "payload_digest"]
    originals = records.where("payload_bytes IS NOT NULL").withColumn(
        "refers_to_record", F.col("record_id")
    )
    originals = originals.groupBy(*join_keys).agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("full_bytes")
    )
    revisits = skew_aware_join(
        records.where("record_type <=> 'revisit'"), originals, join_keys, "left"
    )
    revisits = revisits.withColumn("payload_bytes", F.col("full_bytes")).drop(
        "full_bytes"
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> int:
    """Write one WARC record per (page_id, url, html) row to a new directory and return the record count.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest page_id is written as a response
    and the rest as revisits. All other pages are responses, including those with a null id and
    duplicates of a response's row. A null url is written as about:blank. `date` is the capture time
    of all records.

    Each task writes to a hidden temporary file and then renames it. A retry overwrites the output
    with the same records, so executor loss neither drops nor duplicates records.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    payload = or_empty("html").cast("binary")
    # Deduplicate by SHA-256, since SHA-1 collisions can be crafted.
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256")
    )
    by_hash = hashed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    duplicates = (
        by_hash.agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    is_revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    records = skew_aware_join(
        hashed, materialise(duplicates), ["sha256"], "left"
    ).select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, _record_id("first")).alias("refers_to"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").alias("size"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    folder.create()
    output_uri = folder.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, output_dir = _locate(output_uri)
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        num_written = 0
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BATCH_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.writelines(
                    _encode_page(page, date) for page in batch.to_pylist()
                )
                num_written += batch.num_rows
        filesystem.move(
            temp_path,
            f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz",
        )
        yield pa.record_batch({"records": [num_written]})

    total_written = (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    folder.mark_finished()
    return total_written or 0


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    name = F.coalesce(
        F.col(page_id_col).cast("string"), F.concat(F.lit("url "), or_empty("url"))
    )
    hex_digest = F.md5(F.concat_ws(" ", name, "sha256"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_page(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return encode_record(headers, http_header.encode() + (page["payload"] or b""))


def _record_to_row(file: str, record: Record, with_payload: bool) -> dict:
    get_header = record.headers.get
    payload = record.payload
    id_match = _PAGE_ID.fullmatch(get_header("page-id", ""))
    digest_match = _SHA1.fullmatch(get_header("warc-payload-digest", ""))
    return {
        "file": file,
        "offset": record.offset,
        "length": record.length,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": payload if with_payload else None,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": record.payload_sha1
        or (digest_match and digest_match[1].upper()),
        "problem": record.problem,
    }


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
