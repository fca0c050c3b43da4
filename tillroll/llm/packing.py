"""Packing of tokenised documents into training sequences of a fixed length by best-two-fit."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""
# White space as the pattern knows it, of any alphabet.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of white space so long that the pattern would run out of stack, without their last sign.
_LONG_GAP = re.compile(rf"(?<![{_SPACES}])[{_SPACES}]{{100000,}}(?=[{_SPACES}][^{_SPACES}])")
#: Pieces of one length that are numbered together, about.
NUMBERED_TOGETHER = 100_000

_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in the tokenizer folder with its special tokens, read once per process."""
    path = os.path.join(folder, name)
    if path not in _encodings:
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        with open(f"{path}.json", encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        _encodings[path] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length; a special token spelled out in it is that token."""
    cuts = [0, *(gap.end() for gap in _LONG_GAP.finditer(text)), len(text)]
    return [i for start, end in pairwise(cuts) for i in encoding.encode(text[start:end], allowed_special="all")]


def token_pieces(documents: DataFrame, capacity: int, end_id: int, tokenizer_folder: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and end id, cut into pieces of at most `capacity`.

    Only longer documents are cut; the first piece takes what the full ones leave over.
    ids_crc32 is the CRC-32 of the piece's ids as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_folder)
        for batch in batches:
            columns: list[list[int]] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), end_id], dtype="<u4")
                ends = list(range(len(ids), 0, -capacity))[::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    values = (doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Bins by best-two-fit for `counts[length]` documents of each length: (lengths in the bin, number of such bins).

    A bin takes the longest document left, then again and again the longest that fits.  Its
    smallest document then makes way for two unplaced ones, if a pair fills the gap that
    opens better than it did.  Bins depend on which lengths are left, not on single
    documents, so a bin repeats until one of its lengths runs short: the work depends on
    the capacity, not on the number of documents.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    sizes = np.arange(capacity + 1)
    bins = []
    while left.any():
        free = left.copy()
        chosen: list[int] = []
        gap = capacity
        while True:
            fitting = np.flatnonzero(free[1 : gap + 1])
            if not len(fitting):
                break
            chosen.append(int(fitting[-1]) + 1)
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
        if gap and len(chosen) > 1:
            room = gap + chosen[-1]
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            first = np.flatnonzero(free[1:room] > 0) + 1
            second = longest[room - first]
            single = (second == first) & (free[first] < 2)
            second[single] = longest[first[single] - 1]
            sums = np.where(second > 0, first + second, 0)
            if len(sums) and sums.max() > chosen[-1]:
                best = int(sums.argmax())
                chosen[-1:] = [int(first[best]), int(second[best])]
        used, times = np.unique(chosen, return_counts=True)
        repeats = int((left[used] // times).min())
        left[used] -= times * repeats
        bins.append((chosen, repeats))
    return bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with sequence_id and offset: each sequence holds at most `capacity` tokens without gaps.

    The driver sees only the number of pieces of each length (at most `capacity` numbers) and
    plans bins for them; the pieces find their places by their number among those of equal
    length.  That number is counted in groups of documents, so one very common length is no
    single task's work.
    """
    window = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    pieces = saved(pieces)
    groups = max(1, -(-pieces.count() // NUMBERED_TOGETHER))
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    skipped = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    taken = dict.fromkeys(counts, 0)
    sequence = 0
    for lengths, repeats in plan_bins(counts, capacity):
        offset = 0
        for length in lengths:
            places[length].append((taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    table = {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = pc.add(batch.column("number"), batch.column("skipped")).to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            ids, offsets = np.empty(len(length), dtype=np.int64), np.empty(len(length), dtype=np.int64)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                first, sequences, at = table[int(value)]
                slot = np.searchsorted(first, number[rows], side="right") - 1
                ids[rows] = sequences[slot] + number[rows] - first[slot]
                offsets[rows] = at[slot]
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(ids), pa.array(offsets)], names=[*kept, "sequence_id", "offset"]
            )

    numbered = pieces.withColumn("number", (F.row_number().over(window) - 1).cast("long")).join(skipped, ["length", "group"])
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): all documents packed into few sequences.

    The tokenizer folder defaults to TOKENIZER_DIR and must be readable by every executor.  A null or empty
    text is its end id alone.  Repeated rows are packed once each.  No documents give no rows.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(documents, capacity, end_id, folder), capacity)
