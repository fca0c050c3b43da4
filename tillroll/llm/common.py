"""Helpers shared by the operators: table reading, saved intermediate results, and words of Arrow text batches."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that a task works on at once; a longer text is one slice of its own.
SLICE_BYTES = 1_000_000
#: Words of more bytes have a digest as their key.
LONG_WORD = 256

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that driver and executors share, from `spark.checkpoint.dir`.

    A session without that setting (a local one) gets a new temporary folder, used until it ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared folder, so that later steps and lost executors read it instead of redoing it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about SLICE_BYTES of text each, the text's bytes, and each row's offsets in them.

    A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield (
                batch.slice(start, stop - start),
                data[offsets[start] : offsets[stop]],
                offsets[start : stop + 1] - offsets[start],
            )
            start = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word; words are runs of bytes other than ASCII white space."""
    inside = ~_SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with their bits spread, so that every bit of the result depends on every bit of the key."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each word's bytes, taken from running sums of byte times power (a polynomial hash).

    Long words can share such a sum by their pattern alone, so they get a digest.
    """
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        steps = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=sums[1:])
    keys = mixed((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        keys[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest())
    return keys


def phrase_keys(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit key of each run of `length` consecutive word keys."""
    count = max(0, len(words) - length + 1)
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        keys = keys * np.uint64(factor) + words[i : i + count]
    return mixed(keys)
