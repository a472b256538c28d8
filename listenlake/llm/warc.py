"""Web archives: write pages as WARC records, read them back, and merge captures into histories.

Archives are written by Spark's text writer, one record for each row, so they can lie in any
store Spark reaches. Equal payloads of at least ``MIN_SHARED`` bytes are kept once: the page
with the smallest id has the response record, the others have revisit records that refer to
it. Files are compressed as a whole; a reader streams them record by record, so its memory
is bounded by a record, not a file.

Each task that reads archives gives back its captures as a sorted run of (url key, time,
page). Runs are written out, dealt by key range, and merged in each range with a loser tree.
There are as many ranges as it takes for each to hold about ``MERGED`` captures or fewer, so the runs of
a range fit in a task's memory whatever the size of the index. The result is every url's capture history in global order. A url with very many captures is
spread over ranges by time and page.

Null html is an empty payload. Null urls are written as an empty target. Rows that repeat a
page_id are records of their own; equal copies of the smallest id are all responses. Extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.exchange import partitions
from listenlake.llm.stored import stored
from listenlake.session import run_dir
from listenlake.sources.tables import read_table

MIN_SHARED = 100
#: Captures merged by one task.
MERGED = 200_000
#: Record time of pages that come without a capture time.
UNDATED = "1970-01-01T00:00:00Z"
RECORD_END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_NAMES = [c.split()[0] for c in CAPTURES.split(", ")]
_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in CAPTURES.split(", ")]


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write one WARC record for each page to compressed files under `path`."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", " ").alias("url"),
        (F.lit(UNDATED) if captured_at is None else F.coalesce(captured_at, F.lit(UNDATED))).alias("at"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    # Only payloads that occur again are looked up; the pages themselves are not shuffled while those are few.
    repeated = stored(rows.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select(F.col("digest").alias("_digest"), "first"), "repeated")
    rows = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size"), F.lit(RECORD_END))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "),
        F.col("at"),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: "), record_id(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")),
        F.lit(RECORD_END),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """A url with its host's labels reversed, so that a site's pages sort together."""
    host, _, path = url.partition("://")[2].partition("/")
    return f"{','.join(reversed(host.lower().split('.')))})/{path}"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the pieces between record separators.

    A block may hold separators or end with part of one, so it is cut by its stated length.
    """
    end = RECORD_END.encode()
    held: list[bytes] = []
    size, needed = 0, 0
    for part in parts:
        held += (part, end)
        size += len(part) + len(end)
        while size > needed:
            data = b"".join(held).lstrip(b"\r\n") if not needed else b"".join(held)
            held, size = [data], len(data)
            head = data.find(end)
            if head < 0:
                break
            headers = _headers(data[:head])
            start = head + len(end)
            needed = start + int(headers["content-length"]) + len(end) - 1
            if size > needed:
                yield headers, data[start : needed + 1 - len(end)]
                held, size, needed = [data[needed + 1 :]], size - needed - 1, 0
    if size and b"".join(held).strip():
        raise ValueError("an archive ends within a record")


def capture(headers: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record. A response's payload is hashed and measured anew."""
    http, _, payload = block.partition(RECORD_END.encode())
    digest, size = headers["warc-payload-digest"].removeprefix("sha256:"), int(_headers(http)["content-length"])
    if headers["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
    url = headers["warc-target-uri"]
    return url_key(url), headers["warc-date"], _page(headers["warc-record-id"]), url, size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _table(entries: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(map(itemgetter(i), entries)), t) for i, t in enumerate(_TYPES)], names=_NAMES)


def read_archives(spark: SparkSession, path: str, run_length: int = 50_000) -> DataFrame:
    """Index entries of all records, in sorted runs of up to `run_length`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part or b"" for batch in batches for part in batch.column(0).to_pylist())
        entries: list[tuple] = []
        for headers, block in records(parts):
            entries.append(capture(headers, block))
            if len(entries) == run_length:
                yield _table(sorted(entries, key=_order))
                entries = []
        yield _table(sorted(entries, key=_order))

    parts = spark.read.option("lineSep", RECORD_END).text(path)
    return parts.select(F.col("value").cast("binary")).mapInArrow(run, CAPTURES)


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, so a new head plays only its own path."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for i in range(len(runs)):
            self._play(i)

    def _next(self, i: int) -> tuple | None:
        entry = next(self.runs[i], None)
        return None if entry is None else (_order(entry), i, entry)

    def _beats(self, a: int, b: int) -> bool:
        """An ended run loses to all others; earlier runs win ties."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return self.heads[a][:2] < self.heads[b][:2]

    def _play(self, i: int) -> None:
        node = (i + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to come waits for its opponent
                self.losers[node] = i
                return
            if self._beats(other, i):
                self.losers[node], i = i, other
            node //= 2
        self.winner = i

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            i = self.winner
            yield self.heads[i][2]
            self.heads[i] = self._next(i)
            self._play(i)


def merge_runs(captures: DataFrame) -> DataFrame:
    """Captures of all runs in order of url key, time and page, over and within partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                if not runs or _order(entry) < _order(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(entry)
        merged: list[tuple] = []
        for entry in LoserTree([iter(r) for r in runs]):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _table(merged)
                merged = []
        yield _table(merged)

    ranges = max(partitions(captures.sparkSession), captures.count() // MERGED + 1)
    return captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(run, CAPTURES)


def capture_histories(pages: DataFrame, path: str) -> DataFrame:
    """Archive the pages under `path`, read the archives back and merge their captures."""
    write_archives(pages, path)
    return merge_runs(stored(read_archives(pages.sparkSession, path), "runs"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page, as read back from fresh archives."""
    histories = capture_histories(read_table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
