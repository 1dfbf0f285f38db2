"""WARC archives of web pages with a two-level index.

Pages are sorted by address with the host reversed (``com,example,www)/path``),
so a site's pages lie side by side.  Each task writes its range as one archive,
a compressed member to each record.  The index has two levels: compressed blocks
that list the records of one stretch of an archive in order, and a sparse
directory with the first and last key of each block.  A reader finds the blocks
through the directory, searches their lists by bisection, and then reads only
the bytes it needs.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved, text_of
from spendflow.sources.sinks import job_dir

#: An index block ends at so many records or bytes of its archive, whichever comes first.
BLOCK_RECORDS, BLOCK_BYTES = 2000, 8 << 20
INDEX = "first_key string, last_key string, archive string, start long, length long, records binary"
CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def sort_key(url: Column) -> Column:
    """The address with its host reversed and in lower case; an address without a host stays as it is."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+", "")
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url)


def storage(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record(page_id: str, url: str, html: str, refers_to: str, date: str) -> bytes:
    """A compressed WARC record; a revisit keeps the HTTP headers of its payload only."""
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if refers_to:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def parsed(raw: bytes) -> tuple:
    """A record in the columns of ``CAPTURE``; a revisit has no payload."""
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page, refers = (fields.get(k, "")[len("<urn:x-page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(page) if page else None, fields["WARC-Target-URI"], fields["WARC-Type"], int(refers) if refers else None,
            size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if fields["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archives every row of ``pages`` (``page_id``, ``url``, ``html``) and returns the index, in the columns ``INDEX``.

    Among pages of equal content the one with the largest id becomes a response
    and smaller ones revisits of it; rows that repeat the largest id are
    responses too.  A null page or address counts as empty.  Archives go to
    ``folder``, by default a new one in the shared checkpoint folder.  A task
    that runs again writes another file, and the index names the one that counts.
    """
    folder = folder or job_dir(pages.sparkSession, "archives")
    content = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), text_of("html").alias("html"))
    content = content.withColumn("digest", F.sha1("html"))
    # Stored first, so that its size is known when the join is planned: pages move only if it is large.
    shared = saved(content.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "last"), "repeated-pages")
    records = content.join(shared, "digest", "left").select(
        sort_key(F.col("url")).alias("key"), "page_id", "url", "html",
        F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last")).alias("refers_to"))
    ordered = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = storage(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, at, start, lines = None, 0, 0, []

        def block() -> pd.DataFrame:
            packed = zlib.compress("\n".join(f"{k}\t{offset}\t{size}" for k, offset, size in lines).encode("utf-8", "surrogatepass"))
            return pd.DataFrame([(lines[0][0], lines[-1][0], f"{folder}/{name}", start, at - start, packed)], columns=[c.split()[0] for c in INDEX.split(", ")])

        for batch in batches:
            for key, page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None:
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                raw = record(page_id or "", url, html, refers_to or "", date)
                out.write(raw)
                lines.append((UNSAFE.sub(" ", key), at - start, len(raw)))
                at += len(raw)
                if len(lines) == BLOCK_RECORDS or at - start >= BLOCK_BYTES:
                    yield block()
                    start, lines = at, []
        if out is not None:
            out.close()
        if lines:
            yield block()

    # Ids travel as text: a null stays a null, and large ids keep every digit.
    texts = ordered.select("key", F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return saved(texts.mapInPandas(write, INDEX), "archive-index")


def read_archives(index: DataFrame, keys: list[str] | None = None, payload: bool = True) -> DataFrame:
    """The archived pages in the columns of ``CAPTURE``: all of them, or those with one of ``keys`` (see ``sort_key``).

    A block is read with one request for its stretch of the archive; with
    ``keys``, bisection in the block's list finds the records to request.
    """
    if keys is not None:
        keys = sorted({UNSAFE.sub(" ", k) for k in keys})
        near = F.lit(False)
        for key in keys:
            near = near | F.lit(key).between(F.col("first_key"), F.col("last_key"))
        index = index.where(near)

    def wanted(lines: list[list[str]]) -> Iterator[tuple[int, int]]:
        for key in keys:
            i = bisect_left(lines, key, key=lambda line: line[0])
            while i < len(lines) and lines[i][0] == key:
                yield int(lines[i][1]), int(lines[i][2])
                i += 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                files, name = storage(block.archive)
                lines = [line.split("\t") for line in zlib.decompress(block.records).decode("utf-8", "surrogatepass").split("\n")]
                with files.open_input_file(name) as archive:
                    if keys is None:
                        stretch = archive.read_at(block.length, block.start)
                        rows = [parsed(stretch[int(at):int(at) + int(size)]) for _, at, size in lines]
                    else:
                        rows = [parsed(archive.read_at(size, block.start + at)) for at, size in wanted(lines)]
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")], dtype=object)
                if not payload:
                    out["payload"] = None
                yield out

    return index.mapInPandas(read, CAPTURE)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` and reads every record back through the index, one row per input row.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``.
    """
    return read_archives(write_archives(pages), payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
