"""Write web pages to WARC archives, and read archives back into one ordered capture history.

Equal payloads are stored once: the record with the largest page_id holds it, the
others are revisit records that refer to it.  Reading an archive gives a run of
captures sorted by URL key and time.  Runs are cut at common range borders, and
within each range a loser tree merges them, so the index is ordered globally
without any task holding more than its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.llm.shared import one_row_batches, stored
from gatherscope.session import scratch_path

CAPTURE = (
    "url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes, five hexadecimal digits becoming four letters at a time."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to gzipped WARC files in ``folder``.

    The payload is ``html`` in UTF-8, empty for null.  Among equal payloads of at least ``min_bytes``,
    rows with the largest page_id become response records, all others revisits.
    Pages are shuffled once, evenly by row, and each shuffle partition becomes one archive.  Page ids count
    seconds since 2024 as capture time, and white space in a URL is escaped.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html").cast("long")})
    row = F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "digest")
    keyed = keyed.withColumn("row", row)
    copies = keyed.where(F.col("bytes") >= min_bytes).select("page_id", "digest", "row")
    holders = copies.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    revisits = copies.join(holders, "digest").where(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull())
    keyed = keyed.join(revisits.select("row", "holder").distinct().hint("merge"), "row", "left")
    revisit = F.col("holder").isNotNull()
    date = F.date_format(F.timestamp_seconds(F.lit(1704067200) + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    refers = F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("holder"), F.lit(">\r\n"))).otherwise("")
    kind = F.when(revisit, "revisit").otherwise("response")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: "), name,
        F.lit("\r\nWARC-Date: "), date,
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\n"), refers,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r"),
    )
    records = keyed.select(record.alias("value"))
    records.write.options(lineSep="\n", compression="gzip").text(folder)


def url_key(url: str) -> str:
    """A URL's sort key: host names from the top domain down, then the path."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """Captures of one unpacked archive in file order, with digests and sizes taken from the payloads where they are stored."""
    at = 0
    while at < len(content):
        head_end = content.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in content[at:head_end].decode().split("\r\n")[1:])
        begin, length = head_end + 4, int(head["Content-Length"])
        http_end = content.index(b"\r\n\r\n", begin) + 4
        size = int(content[begin:http_end].rsplit(b": ", 1)[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response":
            payload = content[http_end : begin + length]
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record at {at} of {archive}")
        ids = [head.get(key, "").removeprefix("<urn:page:").rstrip(">") for key in ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (int(text) if text else None for text in ids)
        url = head["WARC-Target-URI"]
        yield url_key(url), head["WARC-Date"], page_id, url, size, digest, head["WARC-Type"], refers_to, archive, at
        at = begin + length + 4


def merge_runs(runs: list[list[tuple]], key) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from the winner's leaf to the root."""
    k = len(runs)
    if k < 2:
        yield from runs[0] if runs else ()
        return
    places = [iter(run) for run in runs]
    heads = [next(place, None) for place in places]

    def ahead(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (key(heads[a]), a) < (key(heads[b]), b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(places[winner], None)
        node = (winner + k) // 2
        while node:
            if ahead(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index of all records of the WARC files in ``folder``, ordered by url_key, captured and page_id.

    An empty folder gives an empty index; a damaged payload raises an error.
    """
    columns = [field.split(" ")[0] for field in CAPTURE.split(", ")]

    def frame(captures: Iterable[tuple]) -> pd.DataFrame:
        return pd.DataFrame(captures, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                yield frame(sorted(read_records(archive.rsplit("/", 1)[-1], gzip.decompress(content)), key=_order))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                runs.setdefault(capture[8], []).append(capture)
        part = []
        for capture in merge_runs([sorted(run, key=_order) for run in runs.values()], _order):
            part.append(capture)
            if len(part) == 10_000:
                yield frame(part)
                part = []
        if part:
            yield frame(part)

    with one_row_batches(spark):
        files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
        runs = stored(files.mapInPandas(index, CAPTURE), "capture-runs")
    return runs.repartitionByRange("url_key", "captured", "page_id", "archive", "offset").mapInPandas(merged, CAPTURE)


def archive_pages(pages: DataFrame, folder: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to WARC files in ``folder`` (a fresh shared one by default) and return their capture history."""
    folder = folder or scratch_path(pages.sparkSession, "archives")
    write_archives(pages, folder, min_bytes)
    return capture_history(pages.sparkSession, folder)
