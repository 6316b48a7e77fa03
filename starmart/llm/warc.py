"""Web pages in WARC archives, compressed record by record with a shared dictionary.

Each archive is a ``.warc.zst`` file: first a skippable frame with a Zstandard dictionary
made from the archive's own first records (if they are too few to learn from, it holds them as
they are), then every record as a frame of its own. So a reader can start at any record, and
small pages still compress well.

Pages of equal content are stored once: the page with the smallest id is a response, the
others are revisits that refer to it.

Tasks write archives through Arrow's file systems into the shared folder. Each attempt
writes a file of its own, and only those of tasks that ended are in the manifest, which
Spark commits; readers go by the manifest.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sources.store import materialize

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the dictionary
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22  # of records that an archive's dictionary is made from
READ_BYTES = 1 << 20


def classified(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """page_id, url-free payload, digest, and refers_to for pages whose payload an earlier page has.

    Payloads under ``least_bytes`` are never revisits, nor is a page without an id the one
    that others refer to. Rows that repeat the smallest id are responses as well.
    """
    rows = pages.withColumn("_payload", F.coalesce(F.col(payload_col), F.lit(""))).withColumns({
        "_digest": F.sha2(F.col("_payload").cast("binary"), 256), "_bytes": F.octet_length("_payload")})
    groups = rows.where(F.col("_bytes") >= least_bytes).groupBy(F.col("_digest").alias("_same")).agg(
        F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Written first: a join splits a payload of very many pages only if no aggregation runs in its stage.
    copied = materialize(groups.where((F.col("_n") > 1) & F.col("_first").isNotNull()).drop("_n"), "copied_payloads")
    joined = rows.join(copied, F.col("_digest") == F.col("_same"), "left")
    again = F.col("_first").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("_first"))
    return joined.withColumn("_refers_to", F.when(again, F.col("_first")))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if revisit else http + payload
    return "\r\n".join([*header, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes], level: int) -> tuple[int, int]:
    """Write a dictionary frame and one frame per record; return records and bytes written."""
    import zstandard

    sample, size = [], 0
    for entry in records:
        sample.append(entry)
        size += len(entry)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), sample, k=200, d=8)
    except zstandard.ZstdError:  # too few or too uniform records to learn from: they are the dictionary themselves
        dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content, count = dictionary.as_bytes(), 0
    written = out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
    for part in (sample, records):
        for entry in part:
            written += out.write(compressor.compress(entry))
            count += 1
    return count, written


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Archive all ``pages`` under ``root`` and return the manifest: path, records, bytes.

    Null payloads are empty, null URLs too; other columns are left out. One archive per partition that has pages.
    """
    rows = classified(pages.select(id_col, url_col, payload_col), id_col, payload_col, least_bytes).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col("_payload").alias("payload"),
        F.col("_digest").alias("digest"), F.col("_refers_to").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            record(i.as_py(), u.as_py(), p.as_py().encode(), d.as_py(), r.as_py(), date)
            for batch in batches for i, u, p, d, r in zip(*batch.columns)
        )
        first = next(entries, None)
        if first is None:
            return
        system, folder = fs.FileSystem.from_uri(f"{root}/archives")
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(f"{folder}/{name}") as out:
            count, size = write_archive(out, (x for part in ([first], entries) for x in part), level)
        yield pa.RecordBatch.from_pydict({"path": [f"{root}/archives/{name}"], "records": [count], "bytes": [size]})

    manifest = f"{root}/manifest"
    rows.mapInArrow(write, "path string, records long, bytes long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def frames(source) -> Iterator[bytes]:
    """The records of an archive, decompressed one by one."""
    import zstandard

    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
        start = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    left = start
    while left or (left := source.read(READ_BYTES)):
        one, parts = decompressor.decompressobj(), []
        while True:
            parts.append(one.decompress(left))
            if one.eof:
                left = one.unused_data
                break
            if not (left := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def parsed(entry: bytes) -> dict:
    """A record's page, type and payload; length and digest of a revisit's payload come from its headers."""
    header, _, block = entry.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+): (.*?)\r?$", header.decode(), re.M))
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:") : -1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``manifest``; ``payload`` is null for revisits, or always without ``payloads``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name) as source:
                    rows, size = [], 0
                    for entry in map(parsed, frames(source)):
                        rows.append(entry if payloads else entry | {"payload": None})
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    # One archive per task: the manifest is a few rows, the archives are not.
    files = manifest.select("path").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                  "refers_to long, payload binary")


def archive(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` into archives in the shared scratch folder and read the records back."""
    spark = pages.sparkSession
    return read_archives(spark, write_archives(pages, scratch_path(spark, "archives"), **options), payloads=False)
