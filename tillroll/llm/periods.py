"""Runs of words that repeat with a fixed period, such as a sentence that a broken generator writes again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import find_words, mixed, text_slices, word_keys

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def block_keys(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """keys[level][i]: a 64-bit key of the 2 ** level words from word i on, for all levels that fit in `longest` words."""
    keys = [words]
    while 2 << (len(keys) - 1) <= longest:
        width = 1 << (len(keys) - 1)
        later = np.zeros_like(words)
        later[:-width] = keys[-1][width:]
        keys.append(mixed(keys[-1] * _FACTOR + later))
    return keys


def _equal_words(keys: list[np.ndarray], first: np.ndarray, second: np.ndarray, room: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from `first` on equal those from `second` on (or the words before them), at most `room`."""
    same = np.zeros(len(first), dtype=np.int64)
    for level in range(len(keys) - 1, -1, -1):
        width = 1 << level
        fits = same + width <= room
        step = same if forward else -same - width
        here, there = np.where(fits, first + step, 0), np.where(fits, second + step, 0)
        same += width * (fits & (keys[level][here] == keys[level][there]))
    return same


def periodic_runs(words: np.ndarray, bounds: np.ndarray, min_exponent: int, min_words: int) -> np.ndarray:
    """(start, end, period) of every run in texts that lie one after another in `words`, by start, then period.

    `words` holds a key per word and `bounds` the place of each text's first word, and the end.  A run is a
    longest stretch in which words one period apart are equal, with the smallest such period, over at least
    `min_exponent` (2 or more) periods and `min_words` words.

    Dyadic square catching: every completed block of 2 ** level words opens a catcher.  While words are appended,
    the catcher compares the block with the suffix of its own length, at each distance from 2 * 2 ** level - 1 to
    twice that; the first period of any run holds a whole block of one level at such a distance from its copy.  A
    match is a square once it stretches far enough to both sides, and squares of one stretch and distance merge
    into one run.  All catchers of a level advance together, as array steps.  The work is O(n log n).
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    longest = int(np.diff(bounds).max(initial=0))
    if longest < max(min_exponent, min_words):
        return found[0]
    keys = block_keys(words, longest)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # The run known so far that covers a word and reaches furthest: its end and period.
    reach, known = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    level = 0
    while (nearest := (2 << level) - 1) * min_exponent <= longest:
        width = 1 << level
        padded = np.concatenate((keys[level], np.zeros(4 * width, dtype=np.uint64)))
        blocks = keys[level][::width]
        suffixes = np.lib.stride_tricks.as_strided(
            padded[nearest:], shape=(len(blocks), 2 * width), strides=(8 * width, 8), writeable=False
        )
        block, distance = np.divmod(np.flatnonzero(suffixes == blocks[:, None]), 2 * width)
        start, period = block * width, distance + nearest
        # A run repeats a block of its first period in each later one.
        fits = start + (min_exponent - 1) * period + width <= bounds[text[start] + 1]
        start, period = start[fits], period[fits]
        for copy in range(2, min_exponent):
            same = keys[level][start] == keys[level][start + copy * period]
            start, period = start[same], period[same]
        # A multiple of a known period finds the same stretch again, and so does the next block of a stretch.
        new = (reach[start] < start + period + width) | (period % known[start] != 0)
        start, period = start[new], period[new]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + width)
        start, period = start[new], period[new]

        copy = start + period
        after = _equal_words(keys, start + width, copy + width, bounds[text[start] + 1] - copy - width, forward=True)
        before = _equal_words(keys, start, copy, start - bounds[text[start]], forward=False)
        runs = np.stack((start - before, copy + width + after, period), axis=1)
        length = runs[:, 1] - runs[:, 0]
        runs = runs[(length >= min_exponent * period) & (length >= min_words)]
        for first, end, step in runs[np.lexsort((-runs[:, 2], runs[:, 1]))]:
            further = reach[first:end] <= end
            reach[first:end][further] = end
            known[first:end][further] = step
        found.append(runs)
        level += 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    least = np.ones(len(runs), dtype=bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame, min_exponent: int = 4, min_words: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, text): the periodic runs of each text, and the text with only the first period of each.

    `runs` lists (start, length, period) in words, counted from 0, by start, then period.  Words are what ASCII
    white space separates, compared by 64-bit keys.  A text that loses words has the others joined by one space; one
    without runs stays as it is.  A null text is empty.  Repeated rows give repeated results, no rows give none, and
    other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            starts, ends, rows = find_words(data, offsets)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            runs = periodic_runs(word_keys(data, starts, ends), bounds, min_exponent, min_words)
            row = rows[runs[:, 0]]
            edges = np.zeros(len(rows) + 1, dtype=np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 1], -1)
            kept = np.cumsum(edges[:-1]) == 0
            texts = batch.column("text").to_pylist()
            for i in np.unique(row):
                places = np.arange(bounds[i], bounds[i + 1])[kept[bounds[i] : bounds[i + 1]]]
                texts[i] = b" ".join(data[starts[w] : ends[w]].tobytes() for w in places).decode()
            spans = [runs[:, 0] - bounds[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
            listed = pa.StructArray.from_arrays([pa.array(span) for span in spans], names=["start", "length", "period"])
            firsts = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), type=pa.int32())
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(bounds)),
                pa.ListArray.from_arrays(firsts, listed),
                pa.array([text or "" for text in texts], type=pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, schema)
