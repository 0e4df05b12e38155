"""Web archives: writing pages as WARC records, reading them back, and one ordered index.

Pages with equal payloads are stored once: the one of the smallest id as a
response, the others as revisits that refer to it. Reading an archive file
gives its captures ordered by URL key, time and id (a run). The runs are merged
range by range of the key with a loser tree, which yields the capture history
of every URL in global order.

Null payloads are empty, null URLs are left out, and pages with a null id are
always responses. Records are written by Spark's text writer, as one gzip
stream a file, so archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.session import materialize

NEW_LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, archive string, record_at bigint, record_bytes bigint")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text as 32 upper-case base32 digits: eight for every ten hexadecimal ones."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured_at: Column | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into a new folder.

    Payloads of fewer than ``least_bytes`` bytes are always stored in full.
    """
    time = F.lit("1970-01-01T00:00:00Z") if captured_at is None else F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"), time.alias("time"))
    long_enough = rows.where(F.octet_length("payload") >= least_bytes)
    repeated = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(materialize(repeated.select("digest", "first"), "repeated"), "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(NEW_LINE))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=UTF-8{NEW_LINE}"),
                    line("Content-Length", F.octet_length("payload").cast("string")), F.lit(NEW_LINE))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{NEW_LINE}"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.col("time")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(line("WARC-Profile", REVISIT_PROFILE), line("WARC-Refers-To", urn("first")))).otherwise(F.lit("")),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(NEW_LINE), F.col("block"), F.lit(NEW_LINE))
    rows.withColumn("block", block).select(record.alias("record")).write.option("lineSep", NEW_LINE).option(
        "compression", "gzip").option("maxRecordsPerFile", 20_000).text(folder)


def url_key(url: str) -> str:
    """A URL in sorting order: the host's parts from last to first, then the path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
    except ValueError:
        return url.lower()
    host = ",".join(reversed((parts.netloc.rpartition("@")[2]).split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """(position, length, header fields, block) of each record of an archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(NEW_LINE)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield at, stop + 4 - at, fields, view[end + 4:stop]
        at = stop + 4


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of a folder, each file's in order. Digests of stored payloads are checked."""
    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def captures(name: str, data: bytes) -> Iterator[tuple]:
        for at, length, fields, block in records(data):
            head, _, payload = bytes(block).partition(b"\r\n\r\n")
            size = next(int(x[16:]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and (
                    len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                raise ValueError(f"{name}: the payload at byte {at} is damaged")
            url = fields.get("WARC-Target-URI")
            yield (url_key(url or ""), fields["WARC-Date"], page(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
                   page(fields.get("WARC-Refers-To")), size, digest, name, at, length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                run = sorted(captures(name.as_py(), gzip.decompress(content.as_py())), key=lambda c: (c[0], c[1], c[2] or -1))
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*run, strict=True), types, strict=True)], names)

    names = [field.split()[0] for field in CAPTURE.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in CAPTURE.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(read, CAPTURE)


def merged(runs: list[Iterator]) -> Iterator:
    """Merge ordered runs with a loser tree: each inner node keeps the loser of its match, so that
    replacing the winner costs one comparison a level."""
    done = (True,)
    heads = [next(((False, x) for x in run), done) for run in runs]
    size = len(runs)
    losers = [-1] * max(size, 1)

    def play(k: int) -> int:
        """The winner of run ``k``'s path to the root, once all others have played."""
        node = (k + size) // 2
        while node:
            if losers[node] == -1:
                losers[node] = k
                return -1
            if heads[losers[node]] < heads[k]:
                losers[node], k = k, losers[node]
            node //= 2
        return k

    winner = -1
    for k in range(size):
        winner = max(winner, play(k))
    while size and heads[winner] is not done:
        yield heads[winner][1]
        heads[winner] = next(((False, x) for x in runs[winner]), done)
        winner = play(winner)


def capture_histories(captures: DataFrame) -> DataFrame:
    """Captures in global order of URL key, time and id: ordered within partitions, and these by range.

    Each partition receives its range of every run; a heavy URL is spread by time and id.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        keys = list(zip(rows["url_key"].to_pylist(), rows["captured_at"].to_pylist(),
                        [-1 if i is None else i for i in rows["page_id"].to_pylist()], range(len(rows)), strict=True))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        order = [k[3] for k in merged([iter(keys[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])]
        yield from rows.take(pa.array(np.array(order, np.int64))).combine_chunks().to_batches()

    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)
