"""Web pages as WARC archives, and their captures merged into one globally ordered index."""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import global_row_number
from tillroll.storage import saved

#: Bytes of payload in one archive file, about.
ARCHIVE_BYTES = 32_000_000
#: Captures that one task merges, about, and of how many captures one is looked at to find where the ranges part.
RANGE_CAPTURES, SAMPLED_STEP = 100_000, 1000
#: Groups over which the copies of one payload are spread while the first is sought.
COPY_GROUPS = 64

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = pa.struct(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)
_RUN_SCHEMA = f"captures array<struct<{_CAPTURE_SCHEMA}>>"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32: five hexadecimal digits make four of its letters."""
    digits = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digits, place, 5), 16, 32), 4, "0") for place in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(payloads: DataFrame) -> DataFrame:
    """(page_id, payload_digest, refers_to) for each payload (page_id, payload_digest) that a smaller page_id also has.

    The first page is sought in groups of a payload's copies and then among the groups, so a payload that
    a third of all pages share is no single task's work.
    """
    dealt = payloads.withColumn("group", F.pmod(F.xxhash64("page_id"), F.lit(COPY_GROUPS)))
    groups = dealt.groupBy("payload_digest", "group").agg(F.min("page_id").alias("first"))
    first = groups.groupBy("payload_digest").agg(F.min("first").alias("refers_to"))
    known = groups.select("payload_digest", "group").join(first, "payload_digest")
    found = dealt.join(known, ["payload_digest", "group"]).where("refers_to < page_id")
    return found.select("page_id", "payload_digest", "refers_to").distinct()


def _lines(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, min_bytes: int = 0) -> None:
    """Write a WARC record per page (page_id, url, html) to archive files in `folder`, which must not exist yet.

    A payload of at least `min_bytes` bytes that a page with a smaller page_id also has becomes a `revisit` of that
    page, without the payload; all others are `response` records.  A null html is an empty payload, and a null url an
    empty one; white space and control characters in a url are percent-encoded.  Rows with equal page_id and html
    give equal records; one without a page_id is a response.  `captured_at` is the time of capture, now by default.
    Spark writes the files, so a lost task leaves no half-written archive behind.
    """
    at = F.date_format(F.current_timestamp() if captured_at is None else captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce("html", F.lit(""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    known = known.withColumns({"payload_digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    payloads = saved(known.select("page_id", "payload_digest", "payload_bytes"), "payloads")
    size = payloads.agg(F.count(F.lit(1)), F.sum("payload_bytes")).first()
    revisits = saved(find_revisits(payloads.where(F.col("payload_bytes") >= min_bytes).drop("payload_bytes")), "revisits")

    known = known.join(revisits, ["page_id", "payload_digest"], "left")
    again = F.col("refers_to").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    url = F.coalesce("url", F.lit(""))
    for code in [*range(0x21), 0x7F]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("payload_bytes").cast("string"), "\r\n\r\n")
    block = F.octet_length(http) + F.when(again, 0).otherwise(F.col("payload_bytes"))
    referring = _lines(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:", F.col("refers_to").cast("string"), ">\r\n")
    record = _lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(again, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", page, ">\r\nWARC-Target-URI: ", url, "\r\nWARC-Date: ", at,
        "\r\nWARC-Payload-Digest: sha1:", F.col("payload_digest"), "\r\n", F.when(again, referring).otherwise(""),
        "Content-Type: application/http;msgtype=response\r\nContent-Length: ", block.cast("string"), "\r\n\r\n",
        http, F.when(again, "").otherwise(F.col("payload")), "\r\n",
    )
    # The line separator is the second of the two line ends that close a record.
    at_once = max(1, ARCHIVE_BYTES * size[0] // max(1, size[1] or 0))
    known.select(record.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", at_once).text(folder)


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes, int, int]]:
    """(headers, HTTP headers, payload, offset, length) of each record of an archive; header names are in lower case."""

    def headers(text: bytes) -> dict[str, str]:
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in text.decode().split("\r\n")[1:])}

    at = 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = headers(content[at:head])
        end = head + 4 + int(fields["content-length"])
        body = content.index(b"\r\n\r\n", head + 4, end)
        yield fields, headers(content[head + 4 : body]), content[body + 4 : end], at, end + 4 - at
        at = end + 4


def url_key(url: str) -> str:
    """The url in lower case with its host's labels from the last to the first, so that the pages of a site sort together."""
    host, slash, path = url.lower().partition("://")[2].partition("/")
    return ",".join(reversed(host.split("."))) + ")" + slash + path


def _place(capture: dict[str, Any]) -> tuple[str, str, str, int]:
    return capture["url_key"], capture["captured_at"], capture["archive"], capture["offset"]


def read_run(archive: str, content: bytes) -> list[dict[str, Any]]:
    """The captures of one archive by URL key and time; a payload that does not match its digest raises ValueError."""
    run = []
    for fields, http, payload, offset, length in archive_records(content):
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record at byte {offset} of {archive}")
        page, source = (fields.get(name, "").strip("<>").removeprefix("urn:page:") for name in ("warc-record-id", "warc-refers-to"))
        run.append(
            {
                "url_key": url_key(fields["warc-target-uri"]),
                "captured_at": fields["warc-date"],
                "page_id": int(page) if page else None,
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "payload_bytes": int(http["content-length"]),
                "payload_digest": digest,
                "refers_to": int(source) if source else None,
                "archive": archive,
                "offset": offset,
                "length": length,
            }
        )
    return sorted(run, key=_place)


def merge_runs(runs: Sequence[Sequence[dict[str, Any]]]) -> Iterator[dict[str, Any]]:
    """The captures of sorted runs in one order, by a loser tree.

    Each inner node keeps the run that lost there, so the next capture costs one comparison a level.
    """
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]
    places = [head and _place(head) for head in heads]

    def wins(one: int, other: int) -> bool:
        return places[other] is None or (places[one] is not None and places[one] <= places[other])

    count = len(runs)
    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if wins(one, other) else (other, one)
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(rest[best], None)
        places[best] = heads[best] and _place(heads[best])
        node = (best + count) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of the archives in `folder`, in order of URL key and time by (range, place).

    An external merge: each archive gives one locally sorted run.  The runs are cut at common keys into ranges of about
    RANGE_CAPTURES captures, and each range merges its slices of all runs.  Keys end in archive and offset, so the
    history of one URL may fill many ranges.  The driver sees one key per range.  No archives give no rows.
    """

    def sort_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                run = read_run(path.rpartition("/")[2], content.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([run], type=pa.list_(_CAPTURE))], names=["captures"])

    archives = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    runs = saved(archives.mapInArrow(sort_run, _RUN_SCHEMA), "runs")
    names = ["url_key", "captured_at", "archive", "offset"]
    ranges = -(-(runs.agg(F.sum(F.size("captures"))).first()[0] or 0) // RANGE_CAPTURES)
    cuts: list[tuple] = []
    if ranges > 1:
        looked_at = runs.select(F.explode("captures").alias("capture")).select("capture.*").select(names)
        looked_at = looked_at.where(F.pmod(F.xxhash64("archive", "offset"), F.lit(SAMPLED_STEP)) == 0)
        ordered = global_row_number(looked_at, [F.col(name) for name in names], "number")
        parting = ordered.where(F.col("number") % (RANGE_CAPTURES // SAMPLED_STEP) == 0).select(names)
        cuts = sorted(tuple(row) for row in parting.collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("captures"):
                places = [_place(capture) for capture in run.as_py()]
                edges = [0, *(bisect_right(places, at) for at in cuts), len(places)]
                filled = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
                slices = [run.values.slice(a, b - a).to_pylist() for _, a, b in filled]
                columns = [pa.array([i for i, _, _ in filled], type=pa.int32()), pa.array(slices, type=pa.list_(_CAPTURE))]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "captures"])

    def merge(slices: pa.Table) -> pa.Table:
        merged = pa.array(list(merge_runs(slices.column("captures").to_pylist())), type=_CAPTURE)
        number = pa.array([slices.column("range")[0].as_py()] * len(merged), type=pa.int32())
        columns = {"range": number, "place": pa.array(range(len(merged)), type=pa.int64())}
        return pa.table(columns | dict(zip((field.name for field in _CAPTURE), merged.flatten(), strict=True)))

    dealt = runs.mapInArrow(cut, f"range int, {_RUN_SCHEMA}")
    return dealt.groupBy("range").applyInArrow(merge, f"range int, place long, {_CAPTURE_SCHEMA}")
