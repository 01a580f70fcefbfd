"""WARC 1.1 archives: a deterministic sharded writer and a reader that verifies digests.

Tasks access the archive directory through Arrow file systems, so it can be on a shared mount, HDFS
or an object store. Each record is a separate gzip member, as replay tools expect.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardpulse import files
from wardpulse.llm.arrays import ROW_BYTES, TEXT_BATCH_BYTES
from wardpulse.llm.corpus import configure_arrow_batch_size, sanitize_text
from wardpulse.llm.ranges import range_partition_id, sample_range_boundaries
from wardpulse.operators.joins import salted_join
from wardpulse.session import materialize

MANIFEST_FILE = "manifest.parquet"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
    | {"first_page_id": pa.int64(), "last_page_id": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string()}
    | {"record_id": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64()}
    | {"payload_digest": pa.string(), "payload": pa.binary(), "file": pa.string()}
)
# Standard WARC profile for revisit records whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _build_record_id(page_id: int | None, url: str | None, sha1: bytes) -> str:
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {sha1.hex()}')}>"
    )


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _build_record(page: dict, sha1: bytes, original: dict | None, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
    ) % (len(page["payload"]), b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page["page_id"], page["url"], sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(sha1),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                original["page_id"], original["url"], sha1
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _build_gzip_members(
    rows: Iterable[dict], file_bytes: int, date: str, gzip_level: int
) -> Iterator[tuple]:
    """Yield (file stem, page id, gzip member) for sorted pages; revisit markers precede their page."""
    shard, originals, page_id = None, {}, None
    for row in rows:
        if row["shard"] != shard:
            shard, part, part_bytes = row["shard"], 0, 0
        if row["page_id"] != page_id:
            page_id, originals = row["page_id"], {}
        if row["original"]:
            originals[row["sha1"]] = row["original"]
            continue
        sha1 = hashlib.sha1(row["payload"]).digest()
        member = zlib.compress(
            _build_record(row, sha1, originals.get(sha1), date), gzip_level, wbits=31
        )
        if part_bytes and part_bytes + len(member) > file_bytes:
            part, part_bytes = part + 1, 0
        part_bytes += len(member)
        yield f"pages-{shard:06d}-{part:04d}", page_id, member


def _commit_file(archive_dir: str, stem: str, members: Iterable[tuple]) -> dict:
    """Write a temporary file, rename it using its content hash and return its manifest entry.

    Writes are idempotent: a retried task produces the same names and bytes, so attempts never conflict.
    """
    filesystem, root = _resolve_filesystem(archive_dir)
    filesystem.create_dir(root)
    temp_path = f"{root}/_pending-{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    entry = {}
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=TEXT_BATCH_BYTES
    ) as sink:
        for count, (_, page_id, member) in enumerate(members, 1):
            sink.write(member)
            digest.update(member)
            entry.setdefault("first_page_id", page_id)
        entry |= {"last_page_id": page_id, "records": count, "bytes": sink.tell()}
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{root}/{name}")
    return entry | {"file": name, "sha256": digest.hexdigest()}


def _revisit_markers(digests: DataFrame, min_bytes: int) -> DataFrame:
    payload_keys = ["sha1", "check"]
    eligible = digests.where(F.col("size") >= min_bytes)
    originals = (
        eligible.groupBy(*payload_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where((F.col("copies") > 1) & F.col("original.page_id").isNotNull())
    )
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    markers = salted_join(
        eligible.select("page_id", *payload_keys),
        originals,
        payload_keys,
        condition=is_duplicate,
    )
    return markers.select("page_id", "sha1", "original")


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    file_bytes: int = 16 << 20,
    shard_bytes: int = 48 << 20,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    gzip_level: int = 4,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Records are sorted and range-partitioned by id into shards of about ``shard_bytes`` of HTML, and
    files roll over before exceeding ``file_bytes``. The output does not depend on input partitioning.
    The manifest is written last and commits the archive; an existing one raises ``FileExistsError``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest id
    become response records and the rest become revisit records. Null HTML is written as an empty
    payload, null ids sort first, whitespace in URLs is percent-encoded, and a missing URL reads
    back as null. An oversized record gets its own file. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    archive_dir = files.qualify_path(spark, archive_dir)
    if files.exists(spark, f"{archive_dir}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{archive_dir} already holds an archive.")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), sanitize_text("url"), payload)
    digests = materialize(
        pages.withColumns(
            {
                "size": F.octet_length("payload"),
                "sha1": F.unhex(F.sha1("payload")),
                "check": F.xxhash64("payload"),
            }
        ).drop("payload")
    )
    sizes = digests.select(
        F.col("page_id").alias("id"), (F.col("size") + ROW_BYTES).alias("size")
    )
    boundaries = sample_range_boundaries(sizes, shard_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for stem, members in groupby(
            _build_gzip_members(rows, file_bytes, date, gzip_level),
            lambda item: item[0],
        ):
            yield pa.RecordBatch.from_pylist(
                [_commit_file(archive_dir, stem, members)], MANIFEST_SCHEMA
            )

    # Union and sort the revisit markers with the pages so that payloads are shuffled only once.
    manifest = (
        pages.unionByName(
            _revisit_markers(digests, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", range_partition_id(F.col("page_id"), boundaries))
        .repartitionById(len(boundaries), "shard")
        .sortWithinPartitions("page_id", F.isnull("original"), "url", "payload")
        .mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
    )
    files.write_if_absent(
        spark, f"{archive_dir}/{MANIFEST_FILE}", manifest.write.parquet
    )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of committed files, with their sizes, checksums and id ranges."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{archive_dir}/{MANIFEST_FILE}"
    )


def _parse_records(
    stream: io.BufferedReader, path: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something other than WARC records.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} ends within a record.")
        yield fields, block


def _record_to_page(fields: dict, block: bytes, path: str) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    computed_digests = {"warc-block-digest": hashlib.sha1(block).digest()}
    if fields["warc-type"] == "response":
        size = len(payload)
        sha1 = hashlib.sha1(payload).digest()
        computed_digests["warc-payload-digest"] = sha1
    else:
        length_match = re.search(rb"(?im)^content-length: *(\d+)", http_header)
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        size = length_match and int(length_match[1])
        payload = None
        sha1 = base64.b32decode(declared_digest) if algorithm == "sha1" else None
    for name, digest in computed_digests.items():
        if fields.get(name, "").startswith("sha1:") and fields[name] != _format_digest(
            digest
        ):
            raise ValueError(f"{fields['warc-record-id']} in {path} fails its digest.")
    page_id = fields.get("warc-page-id")
    refers_to = fields.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["warc-target-uri"] == PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": sha1 and sha1.hex(),
        "payload": payload,
        "file": path.rpartition("/")[2],
    }


def read_files(paths: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the WARC files listed in the ``path`` column.

    Files are streamed, so they can be any size. A truncated record or digest mismatch raises an
    error. Size and digest describe the full payload, even for revisits, whose payload is null.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, location = _resolve_filesystem(path)
            with io.BufferedReader(
                filesystem.open_input_stream(location), TEXT_BATCH_BYTES
            ) as stream:
                for fields, block in _parse_records(stream, path):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_record_to_page(fields, block, path))
                        buffered_bytes += len(block) + ROW_BYTES
                    if buffered_bytes > 8 * TEXT_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        field for field in RECORD_SCHEMA if with_payloads or field.name != "payload"
    )
    paths = paths.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_archives(
    spark: SparkSession, archive_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read only the files listed in the archive's manifest, using ``read_files``."""
    archive_dir = files.qualify_path(spark, archive_dir)
    paths = read_manifest(spark, archive_dir).select(
        F.concat(F.lit(f"{archive_dir}/"), "file").alias("path")
    )
    return read_files(paths, with_payloads)
