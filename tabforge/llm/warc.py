"""Web archives: WARC files written and read by Spark, and one ordered index over them.

Captures are written as WARC 1.1 records, a file per task. A payload that occurred before
is a ``revisit`` record that names the capture holding it. Reading an archive gives a run
of index entries, sorted by URL key and time. The runs are dealt out by key range, and a
loser tree merges the runs of a range, so the whole index is ordered across its partitions.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded
from tabforge.session import cut_lineage, ship_package

END = b"\r\n\r\n"
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, record_start long, "
         "record_bytes long")
ENTRY_TYPES = {"string": pa.string(), "long": pa.int64()}
SCHEMA = pa.schema([(n, ENTRY_TYPES[t]) for n, t in (c.split() for c in ENTRY.split(", "))])
KEY = ("url_key", "captured_at", "page_id")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None,
                   min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes the one with
    the smallest page_id is a response, the others revisit it. A null html is an empty
    payload, a null url leaves out the header. A page_id that occurs more than once with
    one payload gives equal records. ``captured_at`` (a timestamp) defaults to the time of
    writing. Files hold about ``archive_bytes`` each.
    """
    payload = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(payload), F.sha1(payload.cast("binary"))
    captures = pages.select("page_id", "url", payload.alias("payload"))
    first = cut_lineage(
        pages.where(size >= min_revisit_bytes).groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("digest", "first"))
    joined = join_bounded(captures.withColumn("digest", F.sha1(F.col("payload").cast("binary"))),
                          first, ["digest"], how="left")
    total = pages.agg(F.sum(size.cast("long")), F.count(F.lit(1))).first()
    per_file = max(1, archive_bytes * total[1] // max(1, total[0] or 0)) if total[1] else 1
    size = F.octet_length("payload")
    revisit = ((F.col("first") != F.col("page_id")) & (size >= min_revisit_bytes))
    revisit = F.coalesce(revisit, F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(">"))
    when = F.date_format(captured_at if captured_at is not None else F.current_timestamp(),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name(F.col("page_id"))),
        _header("WARC-Date", when),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("digest")))),
        # An extension field: a revisit record has no payload to take the length from.
        _header("Payload-Length", size.cast("string")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    (joined.select(record.alias("value")).write.option("lineSep", END.decode())
     .option("maxRecordsPerFile", per_file).text(folder))


def _base32(hexadecimal: Column) -> Column:
    """Upper-case base 32 of a 160-bit hexadecimal number: four groups of 40 bits."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0")
              for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> str:
    """Sort key of a URL: reversed host, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(start, length, headers in lower case, block) of each record of an archive."""
    at = 0
    while at < len(archive):
        head = archive.index(END, at)
        lines = archive[at:head].decode().split("\r\n")[1:]
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        block = head + len(END)
        stop = block + int(headers["content-length"])
        if archive[stop:stop + len(END)] != END:
            raise ValueError(f"the record at byte {at} doesn't end where its length says")
        yield at, stop + len(END) - at, headers, archive[block:stop]
        at = stop + len(END)


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:capture:").removesuffix(">"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted run of index entries for each archive."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            run = []
            for start, length, headers, block in records(content.as_buffer().to_pybytes()):
                digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), len(block)
                if headers["warc-type"] == "revisit":
                    size = int(headers["payload-length"])
                elif base32_sha1(block) != digest:
                    raise ValueError(f"{path}: the payload at byte {start} is damaged")
                refers = headers.get("warc-refers-to")
                run.append((url_key(headers.get("warc-target-uri", "")), headers["warc-date"],
                            _page(headers["warc-record-id"]), headers["warc-type"],
                            _page(refers) if refers else None, size, digest,
                            path.as_py(), start, length))
            run.sort(key=lambda entry: entry[:3])
            yield pa.record_batch([list(c) for c in zip(*run)] or [[]] * len(SCHEMA),
                                  schema=SCHEMA)


def merge_runs(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each entry.

    Inner nodes hold the run that lost there; node 0 holds the overall winner.
    """
    n = len(runs)
    done = (1,)
    heads = [next(run, None) for run in runs]
    keys = [done if h is None else (0, key(h), i) for i, h in enumerate(heads)]
    winners, losers = [0] * n + list(range(n)), [0] * max(n, 1)
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if n > 1 else 0
    while n and keys[best] != done:
        yield heads[best]
        heads[best] = next(runs[best], None)
        keys[best] = done if heads[best] is None else (0, key(heads[best]), best)
        node = (best + n) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a key range. A run ends wherever the arriving entries step back in order."""
    runs: list[list] = []
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            if not runs or entry[:3] < runs[-1][-1][:3]:
                runs.append([])
            runs[-1].append(entry)
    merged = list(merge_runs([iter(run) for run in runs], key=lambda entry: entry[:3]))
    for start in range(0, len(merged), 10_000):
        yield pa.record_batch([list(c) for c in zip(*merged[start:start + 10_000])],
                              schema=SCHEMA)


def read_index(spark: SparkSession, folder: str, range_entries: int = 100_000) -> DataFrame:
    """Index of the archives below ``folder``, ordered by url_key, captured_at and page_id.

    A row per record with its type, payload length and digest, and where it lies in which
    archive. Each response's payload is checked against its digest. A key range holds about
    ``range_entries`` entries; a URL with very many captures spreads over several ranges.
    """
    ship_package(spark)
    runs = cut_lineage(spark.read.format("binaryFile").load(folder).select("path", "content")
                       .mapInArrow(_runs, ENTRY))
    ranges = runs.count() // range_entries + 1
    return runs.repartitionByRange(ranges, *KEY).mapInArrow(_merged, ENTRY)
