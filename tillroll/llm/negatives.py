"""Hard negatives for contrastive training: vectors of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

#: Centres of each half's codebook, vectors that they are fitted on at most, and rounds of the fit.
CENTRES, FITTED_VECTORS, FIT_ROUNDS = 16, 20_000, 10
#: Vectors and anchors that meet in one task, and vectors scored at once.
VECTOR_BLOCK, ANCHOR_BLOCK, SCORED_AT_ONCE = 8192, 8192, 1024

_FOUND = "anchor_id long, positive_id long, vec_id long, score double, ceiling double"


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with floor(scale * x) for each component x, without rows that take no part."""
    vector = F.col("embedding").cast("array<double>")
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))
    known = known.where(
        "vec_id is not null and label is not null and size(vector) > 0 "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sizes = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    known = known.where(F.size("vector") == (sizes["width"] if sizes else 0))
    return known.withColumn("vector", F.expr(f"transform(vector, x -> double(floor({scale} * x)))"))


def fit_centres(rows: np.ndarray, count: int = CENTRES, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """At most `count` centres of the rows by k-means, from rows spread over the given order."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_centre(rows, centres)
        centres = np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centre for i, centre in enumerate(centres)])
    return centres


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each row's nearest centre."""
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


class MultiIndex:
    """An inverted multi-index of some vectors: a cell for each pair of a centre of the first and one of the second half."""

    def __init__(self, rows: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        middle = rows.shape[1] // 2
        self.halves = (slice(0, middle), slice(middle, rows.shape[1]))
        self.codebooks = codebooks
        codes, self.radii = [], []
        for half, centres in zip(self.halves, codebooks, strict=True):
            code = nearest_centre(rows[:, half], centres)
            radii = np.full(len(centres), -np.inf)
            np.maximum.at(radii, code, np.linalg.norm(rows[:, half] - centres[code], axis=1))
            codes.append(code)
            self.radii.append(radii)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.edges = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def windows(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """The vectors in windows of whole cells, with the most that any later one can score with the query.

        In each half, no vector of a centre scores more than the centre does plus the query's length times the
        radius.  The multi-sequence heap visits the pairs of centres by the sum of these bounds, greatest first.
        """
        ranked = []
        for half, centres, radii in zip(self.halves, self.codebooks, self.radii, strict=True):
            length = np.linalg.norm(query[half])
            bounds = np.where(np.isfinite(radii), centres @ query[half] + length * np.maximum(radii, 0), -np.inf)
            order = np.argsort(-bounds, kind="stable")[: np.isfinite(radii).sum()]
            ranked.append((order.tolist(), bounds[order].tolist()))
        (first, most_first), (second, most_second) = ranked
        heap, window, held = [(-most_first[0] - most_second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = first[i] * len(self.codebooks[1]) + second[j]
            if self.edges[cell] < self.edges[cell + 1]:
                window.append(self.order[self.edges[cell] : self.edges[cell + 1]])
                held += len(window[-1])
            if j + 1 < len(second):
                heapq.heappush(heap, (-most_first[i] - most_second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-most_first[i + 1] - most_second[0], i + 1, 0))
            if window and (held >= SCORED_AT_ONCE or not heap):
                yield np.concatenate(window), -heap[0][0] if heap else -np.inf
                window, held = [], 0


def best_in_ranges(
    index: MultiIndex, rows: np.ndarray, ids: np.ndarray, wanted: np.ndarray, query: np.ndarray, ranges: np.ndarray, k: int
) -> list[np.ndarray]:
    """For each (least, most) score in `ranges`, the k wanted rows with the highest scores in it, ties to smaller ids.

    It stops once no vector of a later window can enter any of the answers.  A little slack keeps rounding in
    the bounds from ending it early.
    """
    slack = 1e-9 * (1 + np.linalg.norm(query) * np.linalg.norm(rows, axis=1).max(initial=0))
    places, scores = np.empty(0, dtype=np.int64), np.empty(0)
    answers = [places] * len(ranges)
    for window, most in index.windows(query):
        window = window[wanted[window]]
        places, scores = np.concatenate((places, window)), np.concatenate((scores, rows[window] @ query))
        answers, kept, open_ranges = [], np.zeros(len(places), dtype=bool), False
        for least, ceiling in ranges:
            inside = np.flatnonzero((scores >= least) & (scores <= ceiling))
            best = inside[np.lexsort((ids[places[inside]], -scores[inside]))][:k]
            kept[best] = True
            answers.append(places[best])
            needed = scores[best[-1]] if len(best) == k else least
            open_ranges |= most + slack >= needed
        if not open_ranges:
            break
        # Only answers so far can still be answers later.
        answers_at = np.flatnonzero(kept)
        places, scores = places[answers_at], scores[answers_at]
    return answers


def _search(
    asked: DataFrame, vectors: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], blocks: int, parts: int, same_label: bool, k: int
) -> DataFrame:
    """Per (anchor_id, positive_id, least, ceiling) asked for, its k best vectors of the same label or of others.

    Each block of vectors meets each block of anchors once; the best of the blocks are ranked at the end.
    """

    def search(questions: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(questions) and len(block):
            rows, ids, labels = np.stack(block["vector"]), block["vec_id"].to_numpy(), block["label"].to_numpy()
            index = MultiIndex(rows, codebooks)
            for anchor, group in questions.groupby("anchor_id"):
                wanted = (labels == group["anchor_label"].iloc[0]) == same_label
                wanted &= ids != anchor
                ranges = group[["least", "ceiling"]].to_numpy()
                query = group["anchor"].iloc[0]
                best = best_in_ranges(index, rows, ids, wanted, query, ranges, k)
                for positive, ceiling, places in zip(group["positive_id"], group["ceiling"], best, strict=True):
                    found += [(anchor, positive, ids[place], rows[place] @ query, ceiling) for place in places]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "vec_id", "score", "ceiling"])

    asking = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("block", "part")
    met = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("block", "part")
    found = asking.cogroup(met).applyInPandas(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives per anchor and positive.

    `vectors` has (vec_id, embedding, label); `is_anchor` is a SQL condition on vec_id.  Components x become
    floor(scale * x), so scores, the inner products with the anchor, are exact integers up to 2 ** 53 / 100.  An anchor's
    positives are the best `positives` others of its label.  Each one's negatives are the best `negatives` vectors of other labels
    that score no more than it and at least `least_percent` percent of it.  Ties go to the smaller vec_id.

    Vectors are searched in an inverted multi-index.  Its two codebooks are fitted on the FITTED_VECTORS vectors with the
    smallest hashes; every vector is indexed, and results don't depend on the fit.  Rows without vec_id or label, or with a
    null, empty or non-finite vector or one of a rarer dimension, take no part; vec_id must be unique.  No anchors give no rows.
    """
    usable = saved(_usable(vectors, scale))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("vector").toPandas()["vector"]
    if not len(sample):
        empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], empty)
    fitted = np.stack(sample)
    middle = fitted.shape[1] // 2
    codebooks = (fit_centres(fitted[:, :middle]), fit_centres(fitted[:, middle:]))
    blocks = -(-usable.count() // VECTOR_BLOCK)
    dealt = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = usable.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    parts = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id", F.lit(1)), F.lit(parts)).cast("int"))

    anything = {"positive_id": F.col("anchor_id"), "least": F.lit(float("-inf")), "ceiling": F.lit(float("inf"))}
    best = _search(anchors.withColumns(anything), dealt, codebooks, blocks, parts, same_label=True, k=positives)
    best = saved(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("ceiling")))
    ranges = best.withColumn("least", F.col("ceiling") * least_percent / 100).where("least <= ceiling")
    found = _search(anchors.join(ranges, "anchor_id"), dealt, codebooks, blocks, parts, same_label=False, k=negatives)
    return found.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("ceiling").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )
