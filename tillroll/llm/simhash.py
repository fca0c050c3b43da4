"""Near-duplicate texts by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved, text_slices
from tillroll.llm.components import connected_components

#: The 64 bits are cut into so many parts; the index's upper nodes leave `distance` of the parts open.
PARTS = 8
#: Children of one index node.
FANOUT = 8


def _fingerprint(words: list[bytes], shingle: int) -> int:
    """The bits set in over half the XXH64 keys (seed 42) of all runs of `shingle` words."""
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    key = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    spans = zip(starts, ends[shingle - 1 :].tolist(), strict=True)
    keys = np.fromiter((key(joined[a:b], 42) for a, b in spans), dtype=">u8", count=len(starts))
    for i in range(0, len(keys), 1 << 16):
        counts += np.unpackbits(keys[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(keys)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each document's whole text, A-Z lower-cased.

    A text of fewer words counts as one shingle; one without words, or null, has the fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            text = data.tobytes().lower()
            found = [_fingerprint(text[a:b].split(), shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            codes = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(codes)], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) of distinct codes that differ in at most `distance` bits, each pair in one order at least.

    The codes are sorted by Gray rank.  A node holds the bits that all codes below it
    share; a child keeps only the shared bits that its parent lacks.  A search adds up the
    differences on the way down and leaves a node, with all codes below it, once they exceed
    the distance.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    patterns, masks = [codes[order]], [np.full(len(codes), ~np.uint64(0))]
    while len(patterns[-1]) > FANOUT:
        starts = np.arange(0, len(patterns[-1]), FANOUT)
        differing = np.bitwise_or.reduceat(patterns[-1], starts) ^ np.bitwise_and.reduceat(patterns[-1], starts)
        masks.append(np.bitwise_and.reduceat(masks[-1], starts) & ~differing)
        patterns.append(patterns[-1][starts])
    own = [m & ~np.repeat(up, FANOUT)[: len(m)] for m, up in zip(masks, masks[1:], strict=False)] + [masks[-1]]
    left, right = [], []
    for start in range(0, len(codes), 1024):
        asked = np.arange(start, min(start + 1024, len(codes)))
        top = len(patterns[-1])
        query, node = np.repeat(asked, top), np.tile(np.arange(top), len(asked))
        found = np.zeros(len(query), dtype=np.int64)
        for level in range(len(patterns) - 1, -1, -1):
            found = found + np.bitwise_count((patterns[0][query] ^ patterns[level][node]) & own[level][node])
            keep = found <= distance
            query, node, found = query[keep], node[keep], found[keep]
            if level:
                query, found = np.repeat(query, FANOUT), np.repeat(found, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                keep = node < len(patterns[level - 1])
                query, node, found = query[keep], node[keep], found[keep]
        keep = query < node
        left.append(order[query[keep]])
        right.append(order[node[keep]])
    return np.concatenate(left), np.concatenate(right)


def _local_links(codes: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the smallest id that it reaches among these codes."""
    codes, first = np.unique(codes, return_index=True)
    ids = ids[first]
    order = np.argsort(ids, kind="stable")
    codes, ids = codes[order], ids[order]
    left, right = close_pairs(codes, distance)
    labels = np.arange(len(codes))
    while True:
        least = np.minimum(labels[left], labels[right])
        after = labels.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if np.array_equal(after, labels):
            break
        labels = after
    linked = labels < np.arange(len(codes))
    return ids[linked], ids[labels[linked]]


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for each document.

    Documents whose fingerprints differ in at most `distance` bits are linked; component_id
    is the smallest doc_id that links reach.  Equal fingerprints collapse to one row first, so a group of
    copies of any size costs one fingerprint.  Two fingerprints within the distance agree on
    all but `distance` of the parts: the upper index nodes are these shared masked bit
    patterns, by which Spark deals the fingerprints out.  At most 2 ** (8 * distance) distinct fingerprints can
    share a node, whatever the data.  Below it, each task searches a Gray-ordered tree.
    Repeated doc_ids each return a row.  An empty table gives an empty result.
    """
    marked = saved(fingerprints(documents, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    width = 64 // PARTS
    masks = []
    for open_parts in combinations(range(PARTS), distance):
        mask = sum(((1 << width) - 1) << (width * p) for p in range(PARTS) if p not in open_parts)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    nodes = F.explode(F.array(*(F.xxhash64(F.lit(m), F.col("fingerprint").bitwiseAND(F.lit(m))) for m in masks)))
    dealt = distinct.select(nodes.alias("node"), "fingerprint", "first_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, dtype=np.int64)] * 3

        def links(node: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
            same = node[1:] == node[:-1]
            shared = np.append(same, False) | np.append(False, same)
            if shared.any():
                high, low = _local_links(codes[shared].view(np.uint64), ids[shared], distance)
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["high", "low"])

        for batch in batches:
            held = [np.append(a, batch.column(i).to_numpy(zero_copy_only=False)) for i, a in enumerate(held)]
            if len(held[0]):
                whole = int(np.searchsorted(held[0], held[0][-1]))
                yield from links(*(a[:whole] for a in held))
                held = [a[whole:] for a in held]
        if len(held[0]):
            yield from links(*held)

    links = dealt.repartition("node").sortWithinPartitions("node").mapInArrow(search, "high long, low long")
    components = connected_components(links).withColumnRenamed("node", "first_id")
    grouped = distinct.join(components, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
