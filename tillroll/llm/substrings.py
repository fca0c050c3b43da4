"""Removal of passages that earlier documents already hold, by an index of their phrases."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import find_words, phrase_keys, text_slices, word_keys

#: Words of the short phrases whose least keys mark where texts are compared.
MARK_WORDS = 4
_MARK_FACTOR, _PHRASE_FACTOR = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F

_FACTORS = "factors array<struct<start:long,length:long,source:long>>"


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of `length` words of one row: its row, first word (counted in the row), mark, and words' keys.

    The mark is the least key of the short phrases inside the run, so equal runs have equal
    marks, and neighbouring runs mostly share one.
    """
    starts, ends, row = find_words(data, offsets)
    words = word_keys(data, starts, ends)
    short = min(MARK_WORDS, length)
    least = phrase_keys(words, short, _MARK_FACTOR)
    count = max(0, len(words) - length + 1)
    width, size = length - short + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:]) if len(least) > size else least[:0]
        size *= 2
    rest = width - size
    marks = np.minimum(least[:count], least[rest : rest + count]) if count else np.empty(0, dtype=np.uint64)
    whole = np.flatnonzero(row[:count] == row[length - 1 : length - 1 + count]) if count else np.empty(0, dtype=np.int64)
    first = np.searchsorted(row, np.arange(len(offsets) - 1))
    return row[whole], whole - first[row[whole]], marks[whole], words, whole


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def remove_repeats(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, factors, text): each text without what documents with a smaller doc_id hold.

    Every phrase of `min_words` words that an earlier document holds is found, and the words these phrases cover are
    removed.  What is left keeps its own white space; the pieces around a removed passage are joined by
    one line break.

    The reference is the whole corpus.  Its blocks are indexed by marks, about one for every five words;
    only phrases of `min_words` words around a mark that two documents share are looked up word for word.
    Neighbouring phrases with the same first holder make one factor, which may join several places of that
    source; each phrase is looked up in all sources, so a repeat that runs across two loses no word.  factors lists
    start, length (in words; neighbours may overlap) and the source's doc_id in text order.  An exact copy
    is one factor.  Phrases are compared by 64-bit keys.  A text that is null or has
    fewer words has no factors and stays as it is (null becomes empty).  doc_id must be unique.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            row, _, marks, _, _ = _phrases(data, offsets, min_words)
            new = np.ones(len(row), dtype=bool)
            new[1:] = (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)[row[new]]
            order = np.lexsort((ids, marks[new]))
            marks, ids = marks[new][order], ids[order]
            once = np.ones(len(ids), dtype=bool)
            once[1:] = (marks[1:] != marks[:-1]) | (ids[1:] != ids[:-1])
            marks, ids = marks[once], ids[once]
            first, others = _groups(marks)
            yield pa.RecordBatch.from_arrays(
                [_longs(marks[first]), _longs(ids[first]), others(_longs(ids[~first]))], names=["mark", "doc_id", "others"]
            )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = (batch.filter(batch.column("marks").is_valid()) for batch in batches)
        for rows, data, offsets in text_slices(near):
            row, position, marks, words, at = _phrases(data, offsets, min_words)
            shared = rows.column("marks").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            close = np.isin(marks, shared)
            keys = phrase_keys(words, min_words, _PHRASE_FACTOR)[at[close]]
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)[row[close]]
            order = np.lexsort((ids, keys))
            keys, ids, position = keys[order], ids[order], position[close][order].astype(np.int32)
            first, others = _groups(keys)
            places = pa.StructArray.from_arrays([_longs(ids[~first]), pa.array(position[~first])], names=["doc_id", "position"])
            yield pa.RecordBatch.from_arrays(
                [_longs(keys[first]), _longs(ids[first]), pa.array(position[first]), others(places)],
                names=["phrase", "doc_id", "position", "others"],
            )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())]))
        for rows, data, offsets in text_slices(batches):
            starts, ends, row = find_words(data, offsets)
            first = np.searchsorted(row, np.arange(len(offsets)))
            copies = rows.column("copy_of").to_pylist()
            factors, texts, removed = [], [], []
            for i, (found, copy_of) in enumerate(zip(rows.column("found"), copies, strict=True)):
                n_words = int(first[i + 1] - first[i])
                if copy_of is not None and n_words >= min_words:
                    factors.append([(0, n_words, copy_of)])
                else:
                    factors.append(_greedy(found.values, min_words) if found.is_valid else [])
                kept = np.ones(n_words, dtype=np.int8)
                for start, length, _ in factors[-1]:
                    kept[start : start + length] = 0
                removed.append(n_words - int(kept.sum()))
                if removed[-1]:
                    edges = np.flatnonzero(np.diff(kept, prepend=0, append=0)).reshape(-1, 2) + first[i]
                    texts.append(b"\n".join(data[starts[a] : ends[b - 1]].tobytes() for a, b in edges).decode())
                else:
                    texts.append(data[offsets[i] : offsets[i + 1]].tobytes().decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), _longs(np.diff(first)), pa.array(removed, type=pa.int64()), pa.array(factors, type=kind),
                 pa.array(texts, type=pa.string())],
                names=["doc_id", "n_words", "n_removed", "factors", "text"],
            )

    content = texts.select("doc_id", F.md5("text").alias("content"))
    first = content.groupBy("content").agg(F.min("doc_id").alias("copy_of"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = content.join(first, "content").where("copy_of < doc_id").select("doc_id", "copy_of")

    # A slice of documents sends each mark or phrase to the shuffle once, by its first holder with the others listed
    # beside it, so a passage that a third of all documents hold is a few rows there.
    marks = texts.mapInArrow(mark, "mark long, doc_id long, others array<long>")
    same = Window.partitionBy("mark")
    spread = marks.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
    near = spread.where("low < high or others is not null").select("mark", F.explode(_with_others(F.col("doc_id"))).alias("doc_id"))
    near = near.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))

    # Both joins with the texts are outer ones, so that Spark shuffles the texts once for the two.
    phrases = texts.join(near.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        look_up, "phrase long, doc_id long, position int, others array<struct<doc_id:long,position:int>>"
    )
    found = phrases.withColumn("source", F.min("doc_id").over(Window.partitionBy("phrase")))
    found = found.where("source < doc_id or others is not null")
    found = found.select("source", F.inline(_with_others(F.struct("doc_id", "position")))).where("source < doc_id")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("position", "source")).alias("found"))
    known = texts.join(found.hint("shuffle_hash"), "doc_id", "left").join(copies.hint("shuffle_hash"), "doc_id", "left")
    return known.mapInArrow(parse, f"doc_id long, n_words long, n_removed long, {_FACTORS}, text string")


def _groups(keys: np.ndarray) -> tuple[np.ndarray, Callable[[pa.Array], pa.Array]]:
    """Which of the sorted keys begin a group, and a function that lists the values of the rest by group (null: none)."""
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    ends = np.append(np.flatnonzero(first)[1:], len(keys)) if len(keys) else np.empty(0, dtype=np.int64)
    offsets = np.append(0, ends - np.arange(1, len(ends) + 1)).astype(np.int32)
    return first, lambda rest: pa.ListArray.from_arrays(pa.array(offsets), rest, mask=pa.array(np.diff(offsets) == 0))


def _with_others(holder: Column) -> Column:
    """The first holder and the others of a row as one array."""
    return F.when(F.col("others").isNull(), F.array(holder)).otherwise(F.concat(F.array(holder), "others"))


def _greedy(found: pa.StructArray, min_words: int) -> list[tuple[int, int, int]]:
    """Runs of neighbouring phrases with one source, from the phrases (position, source) that earlier documents hold."""
    position = found.field("position").to_numpy(zero_copy_only=False)
    source = found.field("source").to_numpy(zero_copy_only=False)
    order = np.argsort(position, kind="stable")
    position, source = position[order].astype(np.int64), source[order]
    breaks = np.flatnonzero((np.diff(position) != 1) | (np.diff(source) != 0)) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(position)) - 1
    return list(
        zip(position[starts].tolist(), (position[ends] - position[starts] + min_words).tolist(), source[starts].tolist(), strict=True)
    )
