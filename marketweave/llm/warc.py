"""Web archives with one gzip member per record and a sidecar offset index.

Crawlers may write an archive as one gzip stream, which can only be read from
its start.  The normaliser inflates such a file once, writes every record as a
member of its own and notes where each begins, so that any record can be read by
a seek.  Payloads that repeat are stored once; their other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.tables import as_text
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize, run_dir, task_count

GZIP = 31
CAPTURED = "2024-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "offset long, length long, record_id string, record_type string"


def _file(path: str, mode: str):
    """A binary file in whatever store the shared folder lies."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name) if mode == "r" else store.open_output_stream(name, compression=None)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record: named fields, a blank line, the block and two line ends."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: str, url: str | None, payload: bytes) -> bytes:
    """A response record whose block is an HTTP answer with the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = {"WARC-Target-URI": "".join(url.split())} if url else {}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes({"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": CAPTURED,
                         **target, "WARC-Payload-Digest": f"sha1:{digest}",
                         "Content-Type": "application/http;msgtype=response"}, http.encode() + payload)


class Inflated(io.RawIOBase):
    """The inflated bytes of a gzip file, also of several members, read once from start to end."""

    def __init__(self, source):
        self.source, self.inflater, self.rest = source, zlib.decompressobj(GZIP), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            data = self.inflater.unconsumed_tail or self.rest or self.source.read(1 << 18)
            self.rest = b""
            if not data:
                return 0
            out = self.inflater.decompress(data, len(buffer))
            if self.inflater.eof:
                self.rest, self.inflater = self.inflater.unused_data, zlib.decompressobj(GZIP)
            if out:
                buffer[:len(out)] = out
                return len(out)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if len(block) < int(headers["Content-Length"]):
            raise EOFError(f"archive ends within record {headers.get('WARC-Record-ID')}")
        yield headers, block


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str,
                   archive_bytes: int = 256 << 20, level: int = 3) -> DataFrame:
    """Write pages as archives that are one gzip stream each.

    Returns ``page_id``, ``archive``, ``digest`` (hexadecimal SHA-1) and
    ``payload_bytes``.  A task that runs again writes files of new names, and
    only those of the attempt that finished are named in the result.
    """
    def write(batches):
        out = deflater = path = None
        size = 0
        for batch in batches:
            found = []
            for page_id, url, payload in zip(batch["page_id"], batch["url"], batch["payload"]):
                if out is None or size > archive_bytes:
                    if out:
                        out.write(deflater.flush())
                        out.close()
                    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, deflater, size = _file(path, "w"), zlib.compressobj(level, wbits=GZIP), 0
                data = as_text(payload).encode()
                record = page_record(page_id, as_text(url), data)
                out.write(deflater.compress(record))
                size += len(record)
                found.append((page_id, path, hashlib.sha1(data).hexdigest(), len(data)))
            yield pd.DataFrame(found, columns=["page_id", "archive", "digest", "payload_bytes"])
        if out:
            out.write(deflater.flush())
            out.close()

    rows = pages.select(pages[id_col].cast("string").alias("page_id"), pages[url_col].alias("url"),
                        pages[payload_col].alias("payload"))
    return rows.mapInPandas(write, "page_id string, archive string, digest string, payload_bytes long")


def normalise(source: str, target: str, revisits: dict[str, str], level: int = 6) -> list[tuple[int, int, str, str]]:
    """Rewrite an archive with one gzip member per record, and an index beside it.

    ``revisits`` maps record ids to the record that keeps their payload; such a
    record keeps its HTTP headers and drops the payload.  Returns offset, length,
    record id and type of each member, as the index file ``<target>.idx`` has them.
    """
    entries, offset = [], 0
    with _file(source, "r") as archive, _file(target, "w") as out:
        for headers, block in read_records(io.BufferedReader(Inflated(archive), 1 << 18)):
            own = headers["WARC-Record-ID"]
            del headers["Content-Length"]
            if own in revisits:
                headers |= {"WARC-Type": "revisit", "WARC-Refers-To": revisits[own], "WARC-Profile": SAME_PAYLOAD}
                block = block[:block.index(b"\r\n\r\n") + 4]
            deflater = zlib.compressobj(level, wbits=GZIP)
            member = deflater.compress(record_bytes(headers, block)) + deflater.flush()
            out.write(member)
            entries.append((offset, len(member), own, headers["WARC-Type"]))
            offset += len(member)
    with _file(f"{target}.idx", "w") as index:
        index.write("".join(json.dumps(e) + "\n" for e in entries).encode())
    return entries


def normalise_archives(archives: DataFrame, revisits: DataFrame, level: int = 6) -> DataFrame:
    """Normalise each ``archive``; ``revisits`` has ``archive``, ``record_id`` and ``refers_to``.

    Returns the index entries with the new file's path.  An archive is read by
    one task, which holds one record and the revisits of that archive.
    """
    def rewrite(files: pd.DataFrame, copies: pd.DataFrame) -> pd.DataFrame:
        found = []
        for source in files["source"]:
            target = f"{source.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz"
            entries = normalise(source, target, dict(zip(copies["record_id"], copies["refers_to"])), level)
            found += [(target, *e) for e in entries]
        return pd.DataFrame(found, columns=["archive", "offset", "length", "record_id", "record_type"])

    # Archives are few but heavy, so they are dealt to tasks by count, not by bytes.
    tasks = task_count(archives.sparkSession)
    files = archives.select(F.col("archive").alias("source")).distinct().repartition(tasks, "source")
    return (files.groupBy("source").cogroup(revisits.repartition(tasks, "archive").groupBy("archive"))
            .applyInPandas(rewrite, f"archive string, {ENTRY}"))


def read_members(entries: DataFrame) -> DataFrame:
    """Read records by the offsets of an index.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload`` (null for
    a revisit), ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1), the
    last two always of the full payload.
    """
    def read(batches):
        path = archive = None
        for batch in batches:
            found = []
            for where, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if where != path:
                    if archive:
                        archive.close()
                    path, archive = where, _file(where, "r")
                member = zlib.decompress(archive.read_at(length, offset), GZIP)
                (headers, block), = read_records(io.BytesIO(member))
                http, _, payload = block.partition(b"\r\n\r\n")
                if headers["WARC-Type"] == "revisit":
                    size = int(http.lower().partition(b"content-length:")[2].split()[0])
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    payload = None
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                found.append((headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Refers-To"),
                              payload, size, digest))
            yield pd.DataFrame(found, columns=["record_id", "record_type", "refers_to", "payload",
                                               "payload_bytes", "payload_digest"])
        if archive:
            archive.close()

    ordered = (entries.select("archive", "offset", "length")
               .repartitionByRange(task_count(entries.sparkSession), "archive", "offset")
               .sortWithinPartitions("archive", "offset"))
    return ordered.mapInPandas(read, "record_id string, record_type string, refers_to string, payload binary, "
                                     "payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 1000, folder: str | None = None) -> DataFrame:
    """Write pages as archives, normalise those, and return the index of the new files.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one of
    the largest id keeps the payload and the others revisit it.  A null payload
    counts as empty, a null url is left out of the record, and an empty table
    gives an empty index.  Ids must be unique and not null.  Files go to
    ``folder``, or a new folder in the shared one.
    """
    ship_by_value(__name__)
    spark = pages.sparkSession
    folder = folder or run_dir(spark, "archives")
    written = materialize(spark, write_archives(pages, folder, id_col, url_col, payload_col), "archive-pages")
    kind = pages.schema[id_col].dataType
    large = written.where(F.col("payload_bytes") >= least_bytes)
    kept = (large.groupBy("digest", "payload_bytes").agg(F.max(F.col("page_id").cast(kind)).alias("keep"),
                                                         F.count("*").alias("n")).where("n > 1").drop("n"))
    def name(column):
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    revisits = (large.join(kept, ["digest", "payload_bytes"]).where(F.col("page_id") != F.col("keep").cast("string"))
                .select("archive", name("page_id").alias("record_id"), name("keep").alias("refers_to")))
    return materialize(spark, normalise_archives(written, revisits), "archive-index")


def record_page(column: str) -> Column:
    """The page id in a record id."""
    return F.regexp_extract(column, "^<urn:page:(.*)>$", 1)
