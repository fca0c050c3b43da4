"""URL filter: site rules first, then the likelihood ratio of two character language models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved, text_slices

#: Longest context of the models, in bytes.
ORDER = 5
#: Bits of a byte in a gram, a byte with the context before it; one more than 8, as 0 stands before the start.
BITS = 9
#: Most grams that tasks get as a list instead of by a join.
COMMON = 10_000
#: How strongly a context leans on the next shorter one.
LEAN = 8.0
#: Steps per unit of score in which the cut is sought.
STEPS = 50
#: Log-likelihood ratios are whole multiples of this, so that sums do not depend on the order of rows.
UNIT = 2.0**-32


def _lowered(text: Column) -> Column:
    """The text with A-Z lower-cased; empty for null."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(text, capitals, capitals.lower()), F.lit(""))


def host_of(url: Column) -> Column:
    """The host after the first `://`, A-Z lower-cased; empty without one."""
    return _lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The path after the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, bool]]) -> tuple[Column, Column]:
    """The longest of the rules (host, path, allowed) that fits, as text, and whether it allows; both null if none fits."""
    rule, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for site, start, allow in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        rule, allowed = F.when(fits, F.lit(site + start)).otherwise(rule), F.when(fits, F.lit(allow)).otherwise(allowed)
    return rule, allowed


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, itself and the ORDER bytes before it in one number, itself lowest; 0 stands before a text's start."""
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    symbols = data.astype(np.int64) + 1
    grams = symbols.copy()
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), dtype=np.int64)
        before[back:] = symbols[:-back]
        grams |= np.where(position >= back, before, 0) << (BITS * back)
    return grams


@dataclass(frozen=True)
class UrlModel:
    """How often accepted and rejected URLs hold each gram (gram, accepted, rejected), and the least score to accept."""

    counts: DataFrame
    cut: float = 0.0


def count_grams(examples: DataFrame) -> DataFrame:
    """(gram, accepted, rejected): in how many places of the accepted and rejected rows (text, accepted) each gram is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            accepted = np.repeat(rows.column("accepted").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            grams, which = np.unique(_grams(data, offsets), return_inverse=True)
            sums = (np.bincount(which[chosen], minlength=len(grams)) for chosen in (accepted, ~accepted))
            yield pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, sums)], names=["gram", "accepted", "rejected"])

    counts = examples.select("text", "accepted").mapInArrow(count, "gram long, accepted long, rejected long").groupBy("gram")
    return counts.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio) for the rows (gram, accepted, rejected): the log-likelihood ratio of the last byte after the others, in UNITs.

    The chance of a byte after a context leans on its chance after the next shorter one.  At most 256 grams share a
    context and at most 257 a shorter gram, so no key is a large group.
    """
    kinds = ("accepted", "rejected")
    levels = [counts.select("gram", *kinds)]
    for length in range(ORDER, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("gram")
        levels.append(levels[-1].groupBy(shorter).agg(*(F.sum(kind).alias(kind) for kind in kinds)))
    chances = None
    for length, level in enumerate(reversed(levels)):
        context = Window.partitionBy(F.shiftright("gram", BITS))
        level = level.select("gram", *kinds, *(F.sum(kind).over(context).alias(f"{kind}_context") for kind in kinds))
        if chances is None:
            level = level.withColumns({f"{kind}_shorter": F.lit(1 / 256) for kind in kinds})
        else:
            level = level.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << BITS * length) - 1))).join(chances, "shorter")
        chance = {kind: (F.col(kind) + LEAN * F.col(f"{kind}_shorter")) / (F.col(f"{kind}_context") + LEAN) for kind in kinds}
        chances = level.select(F.col("gram").alias("shorter"), *(chance[kind].alias(f"{kind}_shorter") for kind in kinds))
    ratio = F.log("accepted_shorter") - F.log("rejected_shorter")
    return chances.select(F.col("shorter").alias("gram"), F.round(ratio / UNIT).cast("long").alias("ratio"))


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """The rows with the column `score` for their column `text`.

    It is the mean log-likelihood ratio of a byte: above 0 accepted URLs are more like the text; 0 for an empty one.
    Grams that make up a large part of all texts, at most COMMON, are looked up where the texts lie; the others are joined.
    """
    asked = count_grams(urls.select("text", F.lit(True).alias("accepted"))).select("gram", F.col("accepted").alias("times"))
    none = F.lit(0).cast("long")
    both = model.counts.withColumn("times", none).unionByName(asked.withColumns({"accepted": none, "rejected": none}))
    counts = saved(both.groupBy("gram").agg(*(F.sum(name).alias(name) for name in ("accepted", "rejected", "times"))))
    ratios = saved(_ratios(counts))
    places = counts.agg(F.sum("times")).first()[0] or 0
    common = counts.where(F.col("times") * COMMON > places).select("gram").join(ratios, "gram").toPandas().sort_values("gram")
    known, values = np.append(common["gram"].to_numpy(np.int64), -1), np.append(common["ratio"].to_numpy(np.int64), 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            grams = _grams(data, offsets)
            at = np.searchsorted(known[:-1], grams)
            found = known[at] == grams
            sums = np.concatenate(([0], np.cumsum(np.where(found, values[at], 0))))
            ends = np.concatenate(([0], np.cumsum(~found)))[offsets]
            rare = pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(grams[~found]))
            columns = [*rows.columns, pa.array(sums[offsets[1:]] - sums[offsets[:-1]]), rare, pa.array(np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "_sum", "_rare", "_bytes"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in urls.dtypes)
    found = urls.mapInArrow(look_up, f"{fields}, _sum long, _rare array<long>, _bytes long")
    found = saved(found.withColumn("_row", F.monotonically_increasing_id()))
    rest = found.select("_row", F.explode("_rare").alias("gram")).join(ratios, "gram").groupBy("_row").agg(F.sum("ratio").alias("_rest"))
    total = F.col("_sum") + F.coalesce("_rest", F.lit(0))
    return found.join(rest, "_row", "left").select(*urls.columns, (total * UNIT / F.greatest("_bytes", F.lit(1))).alias("score"))


def least_wrong_cut(scored: DataFrame) -> float:
    """The cut that leaves the fewest rows (score, accepted) on the wrong side, each class weighing the same.

    It lies halfway between the scores beside it.
    """
    steps = scored.select(F.round(F.col("score") * STEPS).cast("int").alias("step"), "accepted").groupBy("step")
    steps = steps.agg(F.sum(F.col("accepted").cast("int")).alias("good"), F.count(F.lit(1)).alias("n")).collect()
    good, n = sum(r["good"] for r in steps), sum(r["n"] for r in steps)
    if not good or good == n:
        return -math.inf if good else 0.0
    best, cut, wrong = 1.0, 0.0, 1.0
    steps.sort()
    for row, following in zip(steps, [*steps[1:], steps[-1]], strict=True):
        wrong += row["good"] / good - (row["n"] - row["good"]) / (n - good)
        if wrong < best:
            best, cut = wrong, (row["step"] + following["step"] + 1) / 2 / STEPS
    return cut


def fit_urls(examples: DataFrame) -> UrlModel:
    """Models of the rows (text, accepted): variable-order Markov chains over bytes, smoothed towards shorter contexts.

    The counts stay in a table that grows with the examples.  Rows with a null are ignored.
    """
    examples = examples.where("text is not null and accepted is not null").select("text", "accepted")
    model = UrlModel(saved(count_grams(examples)))
    return UrlModel(model.counts, least_wrong_cut(score_urls(examples, model)))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, bool]], junk_words: Sequence[str]) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for each row (page_id, url).

    The longest fitting rule decides; without one the language models do.  They learn from and score
    whole URLs, A-Z lower-cased, with or without a scheme: those that hold a junk word between characters other than
    letters and digits are the rejected examples, the others the accepted ones, so that URLs spelled like known junk are
    caught too, while `/downloads/` is no advert.  A null or empty URL is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    text = pages.select("page_id", "url", _lowered(F.col("url")).alias("text"))
    words = F.split("text", r"[^\p{L}\p{N}]+")
    text = text.withColumn("accepted", ~F.arrays_overlap(words, F.array(*map(F.lit, junk_words))))
    scored = saved(score_urls(text, UrlModel(count_grams(text.where("text != ''")))))
    cut = least_wrong_cut(scored.where("text != ''"))
    split = scored.select("page_id", host.alias("host"), path.alias("path"), "text", "score")
    rule, allowed = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.coalesce(allowed, (F.col("text") == "") | (F.col("score") >= cut))
    return split.select("page_id", "host", "path", rule.alias("rule"), "score", F.when(judged, "allow").otherwise("block").alias("verdict"))
