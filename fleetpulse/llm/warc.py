"""Writes captured pages as WARC archives and reads them back as one ordered capture index.

Writing needs no Python: a record is a string of headers and payload, and the
text writer puts the empty lines after it that close a WARC record. Pages whose
payload was captured before become ``revisit`` records, which refer to the
capture with the smallest id and hold no payload of their own.

Reading parses each archive by its records' lengths and checks payloads against
their digests. The captures of an archive are one run, sorted by URL key, time
and id. Range partitioning sends matching stretches of all runs to one task,
which merges them with a loser tree, so the table that comes out is ordered
throughout and no task ever sorts or holds the whole index.

A null payload is empty and a null URL stays null. Rows without an id are
always ``response``; repeated rows are captures of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import run_folder

#: Target size of an archive before compression, which a task reads as a whole, and index entries merged in one task.
ARCHIVE_BYTES = 16 << 20
MERGED = 50_000

_FIELDS = ("url_key STRING, captured STRING, id BIGINT, url STRING, record_type STRING, refers_to BIGINT, "
           "payload_bytes BIGINT, payload_digest STRING, archive STRING, position BIGINT")
_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string in base 32: five hexadecimal digits at a time are four digits of it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _HEX, _BASE32)


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
          time: Column | None = None, least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` into archives in ``folder``.

    Payloads of fewer than ``least_bytes`` bytes are never turned into revisits.
    ``time`` is the time of capture, by default now.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.regexp_replace(F.col(url), r"[\r\n]+", " ").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
                        F.coalesce(time if time is not None else F.current_timestamp(), F.current_timestamp()).alias("time"))
    rows = rows.withColumn("bytes", F.octet_length("payload").cast("long")).withColumn("digest", base32_sha1(F.col("payload")))
    groups = (rows.filter((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("times")).filter("times > 1").drop("times"))
    repeat = F.col("first").isNotNull() & (F.col("id") > F.col("first")) & (F.col("bytes") >= least_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    body = F.concat(http, F.when(repeat, "").otherwise(F.col("payload")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    stamp = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("time")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", stamp), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(repeat, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        line("WARC-Profile", F.when(repeat, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    size = rows.agg(F.coalesce(F.avg("bytes"), F.lit(0))).first()[0] + 600
    (rows.join(groups, "digest", "left").select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / size)))
     .option("compression", "gzip").text(folder))


def url_key(url: str | None) -> str | None:
    """A URL with its host reversed, so that captures of one site sort together: ``com,example)/path``."""
    if url is None:
        return None
    found = re.match(r"(?i)[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)", url)
    if not found:
        return url.lower()
    host = re.sub(r"^www[0-9]*\.", "", found[1].lower()).split(".")
    port = "" if found[2] in (None, ":80", ":443") else found[2]
    return f"{','.join(reversed(host))}{port}){(found[3] or '/').lower()}"


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, headers in lower case, block) of every record, found by the declared lengths.

    Positions count uncompressed bytes.
    """
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        stop = end + 4 + int(headers["content-length"])
        yield at, headers, archive[end + 4:stop]
        at = stop + 4


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _capture(path: str, at: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)[1])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload at byte {at} of {path}")
    url = headers.get("warc-target-uri")
    return (url_key(url), re.sub("[^0-9]", "", headers["warc-date"]), _number(headers["warc-record-id"]), url,
            headers["warc-type"], _number(headers.get("warc-refers-to")), size, digest, path, at)


def _order(capture: tuple) -> tuple:
    return capture[0] or "", capture[1], capture[2] if capture[2] is not None else -1, capture[8], capture[9]


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves on.

    Taking the next item replays one path from a leaf to the top.
    """
    streams = [iter(run) for run in runs]
    count = len(streams)
    heads = [next(s, None) for s in streams]
    keys = [None if h is None else _order(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and keys[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _batches(captures: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    rows = []
    for capture in captures:
        rows.append(capture)
        if len(rows) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_SCHEMA = pa.schema([(name, pa.int64() if kind == "BIGINT" else pa.string())
                     for name, kind in (f.split() for f in _FIELDS.split(", "))])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in all archives of ``folder``, ordered by URL key, time and id."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = path.as_py().rpartition("/")[2]
                yield from _batches(sorted((_capture(name, *r) for r in records(content.as_py())), key=_order), _SCHEMA)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[list[tuple]]] = {}
        for batch in batches:
            for capture in zip(*(column.to_pylist() for column in batch.columns)):
                own = found.setdefault(capture[8], [[]])
                if own[-1] and _order(own[-1][-1]) > _order(capture):
                    own.append([])
                own[-1].append(capture)
        yield from _batches(merge([run for own in found.values() for run in own]), _SCHEMA)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    index = archives.mapInArrow(runs, _FIELDS)
    count = spark.read.option("lineSep", "\r\n").text(folder).filter(F.col("value").startswith("WARC-Record-ID: ")).count()
    return index.repartitionByRange(-(-count // MERGED) or 1, F.coalesce("url_key", F.lit("")), "captured", "id",
                                    "archive", "position").mapInArrow(merged, _FIELDS)


def archive_and_index(pages: DataFrame, folder: str | None = None, **columns) -> DataFrame:
    """Writes ``pages`` into archives in a new folder and returns their capture index."""
    folder = folder or run_folder(pages.sparkSession, "warc")
    write(pages, folder, **columns)
    return read(pages.sparkSession, folder)
