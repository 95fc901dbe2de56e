"""Web pages as WARC archives, and the ordered history of captures that the archives hold.

Spark's text writer and reader carry the archives, so they may lie in any storage that Spark reaches,
and a lost task leaves no broken file.  A WARC record ends with two line breaks, which is the
separator that the writer puts after each row.  Archives are compressed as a whole; tools that look
up single records need them decompressed.

The index of captures is built by external merging.  Each task that reads archives puts out sorted
runs, ranges of the key bring together the pieces of all runs, and each range is merged by a loser tree.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.storage import written

BREAK = "\r\n"
END = BREAK * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Captures in one sorted run, and captures that one task merges.
RUN_ROWS = 50_000
RANGE_ROWS = 100_000

CAPTURES = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("archive", pa.string()), ("record_offset", pa.int64())])
CAPTURES_SQL = ("url_key string, captured_at timestamp, page_id long, url string, record_type string, refers_to long,"
                " payload_bytes long, payload_digest string, archive string, record_offset long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: eight characters for every ten hexadecimal digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_copies_resolved(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload``, ``digest`` and ``refers_to``, the largest id of an equal payload.

    ``refers_to`` is null for that page itself, for payloads below ``least_bytes`` and without ``page_id``.
    Only ids and digests are grouped, so copies of a large page don't meet in one task.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", payload.alias("payload"), payload_digest(payload).alias("digest"))
    ids = pages.filter(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    latest = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    earlier = ids.join(latest.filter("copies > 1"), "digest").filter("page_id < refers_to")
    return pages.join(earlier.select("page_id", "digest", "refers_to").distinct(), ["page_id", "digest"], "left")


def header(name: str, value: Column) -> Column:
    """One header line; nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def record() -> Column:
    """The WARC record of a page, without the line breaks at its end."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK" + BREAK), header("Content-Type", F.lit("text/html; charset=UTF-8")),
                    header("Content-Length", F.octet_length("payload").cast("string")), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    date = F.to_utc_timestamp(F.coalesce("captured_at", F.current_timestamp()), F.current_timezone())
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1" + BREAK),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id keeps the
    payload, the others revisit it.  A column ``captured_at`` gives the dates; where it is missing or
    null, the time of writing does.  A null ``html`` is an empty payload.  A page without id always
    keeps its payload, and so do repeated rows of the page that others revisit.
    """
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.lit(None).cast("timestamp"))
    rows = with_copies_resolved(pages, least_bytes).select(record().alias("value"))
    rows.write.option("lineSep", END).option("compression", "gzip").text(path)


class Archive:
    """The bytes of one archive, read record by record from its pieces between blank lines."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.data, self.offset = pieces, b"", 0

    def take(self, n: int) -> bytes:
        parts, size = [self.data], len(self.data)
        while size < n:
            parts += [next(self.pieces), END.encode()]
            size += len(parts[-2]) + len(END)
        data = b"".join(parts)
        self.data = data[n:]
        self.offset += n
        return data[:n]

    def headers(self) -> dict[str, str] | None:
        """The headers up to the next blank line; None at the end of the archive."""
        while (end := self.data.find(END.encode())) < 0:
            piece = next(self.pieces, None)
            if piece is None:
                return None
            self.data += piece + END.encode()
        lines = self.take(end + len(END)).decode(errors="replace").split(BREAK)
        return dict(line.split(": ", 1) for line in lines if ": " in line)


def url_key(url: str | None) -> str:
    """The key that sorts captures by domain: ``http://a.example.org/x`` gives ``org,example,a)/x``."""
    rest = (url or "").split("://", 1)[-1].split("#", 1)[0]
    host = re.split("[/?]", rest, maxsplit=1)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


def page_number(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def captures(name: str, pieces: Iterator[bytes]) -> Iterator[tuple]:
    """One row for each record of an archive, in the order of ``CAPTURES``."""
    archive = Archive(pieces)
    while True:
        offset = archive.offset
        top = archive.headers()
        if top is None:
            return
        head, payload = archive.take(int(top["Content-Length"])).split(END.encode(), 1)
        archive.take(len(END))
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        digest = top["WARC-Payload-Digest"].removeprefix("sha1:")
        if top["WARC-Type"] == "response":
            size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
        url = top.get("WARC-Target-URI")
        yield (url_key(url), datetime.fromisoformat(top["WARC-Date"]), page_number(top["WARC-Record-ID"]), url,
               top["WARC-Type"], page_number(top.get("WARC-Refers-To")), size, digest, name, offset)


def capture_order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is None, row[2] or 0


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, in sorted runs of at most ``RUN_ROWS``.

    Sizes and digests are worked out from the payloads; revisits, which have none, repeat those of their page.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(column.to_pylist() for column in batch.columns)))
        run = []

        def packed() -> pa.RecordBatch:
            run.sort(key=capture_order)
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in run], f.type) for i, f in enumerate(CAPTURES)],
                                              schema=CAPTURES)

        for name, own in groupby(pieces, key=lambda piece: piece[0]):
            for row in captures(name, (value for _, value in own)):
                run.append(row)
                if len(run) == RUN_ROWS:
                    yield packed()
                    run.clear()
        if run:
            yield packed()

    # Compressed files are never split, so a task sees each archive from its beginning to its end.
    pieces = spark.read.option("lineSep", END).text(path).select("_metadata.file_name", F.col("value").cast("binary"))
    return pieces.mapInArrow(read, CAPTURES_SQL)


def merge_runs(keys: list[tuple], starts: list[int]) -> list[int]:
    """The positions of ``keys`` in sorted order, where a sorted run begins at each of ``starts``.

    A loser tree: each inner node keeps the loser of its match, so the next winner is found by one
    match on each level above the run that won last.
    """
    runs = len(starts)
    heads, ends = list(starts), [*starts[1:], len(keys)]

    def beats(a: int, b: int) -> bool:
        return heads[b] == ends[b] or (heads[a] < ends[a] and keys[heads[a]] <= keys[heads[b]])

    winners = [0] * runs + list(range(runs))
    losers = [0] * runs
    for node in range(runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner, order = winners[1] if runs > 1 else 0, []
    for _ in keys:
        order.append(heads[winner])
        heads[winner] += 1
        node = (winner + runs) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
    return order


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures in one order over the whole table: by ``url_key``, time and ``page_id``, null ids last.

    ``runs`` holds sorted runs (see :func:`capture_runs`), in any order and of any length.  Ranges of
    the key are cut by row numbers, within a URL's history too, so no task merges more than about ``RANGE_ROWS``.
    """
    runs = written(runs, "capture-runs")
    ranges = -(-runs.count() // RANGE_ROWS) or 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [batch for batch in batches if batch.num_rows]
        if not pieces:
            return
        table = pa.Table.from_batches(pieces)
        keys = [capture_order(row) for row in zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")))]
        # A piece of a run ends where the next key is smaller.
        starts = [0] + [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
        yield from table.take(pa.array(np.array(merge_runs(keys, starts)))).to_batches()

    key = ["url_key", "captured_at", F.col("page_id").asc_nulls_last(), "archive", "record_offset"]
    return runs.repartitionByRange(ranges, *key).mapInArrow(merge, runs.schema)
