"""Searches of a stated query set against all vectors, block by block: exact top-k and a permutation index."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

#: Vectors and queries that are sent to one task, and queries that it compares at once.
VECTOR_BLOCK, QUERY_BLOCK, AT_ONCE = 8192, 65_536, 1024
#: Dimensions added between two pruning steps of the exact search.
STRIDE = 16
#: Pivots of the permutation index, nearest pivots that a vector is posted under, and the share of a block reranked.
PIVOTS, POSTED, RERANKED = 256, 64, 0.2

_RESULT = "query_id long, vec_id long, score double"


def _usable(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty or hold a null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        "vec_id is not null and vector is not null and size(vector) > 0 "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    return kept if allow_zero else kept.where("exists(vector, x -> x != 0)")


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of each query but itself, ties to the smaller vec_id; -inf marks what is out of the race."""
    ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    scores = np.where(ids[None, :] == asked[:, None], -np.inf, scores)
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    found = scores[row, column]
    order = np.lexsort((ids[column], -found, row))
    row, column, found = row[order], column[order], found[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": asked[row[keep]], "vec_id": ids[column[keep]], "score": found[keep]})


def _meet(queries: DataFrame, vectors: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Results of `search` for each pair of a query block and a vector block that the queries' `blocks` name."""
    asked = queries.withColumn("block", F.explode("blocks")).drop("blocks").groupBy("block", "query_block")
    pairs = queries.select(F.explode("blocks").alias("block"), F.col("query_block").alias("asking")).distinct()
    met = vectors.join(pairs, "block").withColumnRenamed("block", "met")
    return asked.cogroup(met.groupBy("met", "asking")).applyInPandas(search, _RESULT)


def _in_parts(asked: pd.DataFrame, search: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """Results of `search` for AT_ONCE queries at a time."""
    return pd.concat([search(asked.iloc[start : start + AT_ONCE]) for start in range(0, len(asked), AT_ONCE)])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: DataFrame, count: int) -> DataFrame:
    """Queries dealt into blocks of about QUERY_BLOCK by a hash of their id."""
    return queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(max(1, -(-count // QUERY_BLOCK)))))


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with all other vectors, ties to smaller ids.

    `vectors` has (vec_id, embedding), all of one dimension; `is_query` is a SQL condition on vec_id.
    `scale` turns each component x into floor(scale * x) first; scores are then exact integers up to 2 ** 53.

    Vectors are sorted by descending length into blocks.  A first pass over the block of
    the longest gives each query a score to beat; blocks too short to beat it by
    Cauchy-Schwarz are never sent the query.  Inside a block, components are rotated by the corpus's
    singular vectors and added STRIDE at a time; a vector leaves once its partial sum and the
    lengths of the two remainders cannot reach the score to beat.  What stays is scored in
    the original components.  Unusable vectors take no part; vec_id must be unique.
    """
    vectors = _usable(vectors, allow_zero=True)
    if scale is not None:
        vectors = vectors.withColumn("vector", F.expr(f"transform(vector, x -> double(floor({scale} * x)))"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count = vectors.count()
    blocks = max(1, -(-count // VECTOR_BLOCK))
    vectors = vectors.withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "vec_id")
    vectors = saved(vectors.withColumn("block", F.spark_partition_id()))
    reach = sorted(tuple(row) for row in vectors.groupBy("block").agg(F.max("length")).collect())
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("length").alias("query_length"))
    queries = _query_blocks(queries, queries.count())

    def moments(batches):
        for batch in batches:
            rows = _stack(batch["vector"])
            yield pd.DataFrame({"row": range(rows.shape[1]), "sums": list(rows.T @ rows)})

    products = vectors.select("vector").mapInPandas(moments, "row int, sums array<double>")
    products = products.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(F.sum("value").alias("value"))
    table = products.toPandas()
    width = int(table["row"].max()) + 1 if len(table) else 0
    gram = np.zeros((width, width))
    gram[table["row"], table["column"]] = table["value"]
    rotation = np.linalg.eigh(gram)[1][:, ::-1] if width else gram

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = _stack(block["vector"])
        turned = rows @ rotation
        return _in_parts(asked, lambda part: search_part(part, block, rows, turned))

    def search_part(asked: pd.DataFrame, block: pd.DataFrame, rows: np.ndarray, turned: np.ndarray) -> pd.DataFrame:
        original = _stack(asked["query"])
        turned_queries = original @ rotation
        floor = asked["floor"].to_numpy(dtype=float)[:, None]
        slack = 1e-9 * (1 + np.abs(asked["query_length"].to_numpy())[:, None] * block["length"].max())
        partial = np.zeros((len(asked), len(block)))
        alive = np.arange(len(block))
        for start in range(0, width, STRIDE):
            end = start + STRIDE
            partial = partial + turned_queries[:, start:end] @ turned[alive, start:end].T
            rest = np.linalg.norm(turned_queries[:, end:], axis=1)[:, None] * np.linalg.norm(turned[alive, end:], axis=1)
            possible = partial + rest + slack >= floor
            keep = possible.any(axis=0)
            alive, partial, possible = alive[keep], partial[:, keep], possible[:, keep]
        left = block.iloc[alive]
        return _best(asked, left, np.where(possible, original @ rows[alive].T, -np.inf), k)

    first = queries.withColumns({"blocks": F.array(F.lit(reach[0][0] if reach else 0)), "floor": F.lit(float("-inf"))})
    leading = saved(_meet(first, vectors, search))
    # A query with fewer than k rivals in the first block has nothing to beat yet.
    floors = _ranked(leading, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    # One literal, however many blocks there are.
    later = F.from_json(F.lit(json.dumps([{"block": b, "most": most} for b, most in reach[1:]])), "array<struct<block: int, most: double>>")
    if len(reach) < 2:
        return _ranked(leading, k)
    aimed = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    worth = F.filter(later, lambda b: b["most"] * F.col("query_length") * (1 + 1e-9) >= F.col("floor"))
    aimed = aimed.withColumn("blocks", F.transform(worth, lambda b: b["block"]))
    return _ranked(leading.union(_meet(aimed, vectors, search)), k)


def pick_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """About `count` distinct vectors as pivots: those whose content has the smallest hashes."""
    distinct = vectors.select("vector", F.xxhash64("vector").alias("key")).groupBy("key").agg(F.first("vector").alias("vector"))
    return np.array([row["vector"] for row in distinct.orderBy("key").limit(count).collect()])


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The indexes of each row's nearest pivots by inner product, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :posted]


def permutation_search(
    vectors: DataFrame, is_query: str, k: int = 20, pivots: int = PIVOTS, posted: int = POSTED, reranked: float = RERANKED
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query with all other vectors.

    A permutation index: each vector is represented by its nearest pivots in order and posted, with its
    place in that order, in each of these pivots' inverted files.  A query reads the files of its own nearest
    pivots and adds up how far the places lie apart (the footrule distance; a missing pivot counts as the place
    after the last).  The `reranked` share of each block with the least distance is scored
    exactly.  Every vector is indexed; only the pivots are a sample, of fixed size.  Unusable
    and zero vectors take no part; vec_id must be unique.
    """
    usable = saved(_usable(vectors, allow_zero=False))
    centres = pick_pivots(usable, pivots)
    blocks = max(1, -(-usable.count() // VECTOR_BLOCK))
    indexed = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    queries = _query_blocks(queries, queries.count()).withColumn("blocks", F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = _stack(block["vector"])
        order = nearest_pivots(rows, centres, posted)
        depth = order.shape[1]
        pivot, vector = order.ravel(), np.repeat(np.arange(len(rows)), depth)
        place = np.tile(np.arange(depth, dtype=np.int32), len(rows))
        by_pivot = np.argsort(pivot, kind="stable")
        edges = np.searchsorted(pivot[by_pivot], np.arange(len(centres) + 1))
        files = [(vector[p], place[p]) for a, b in zip(edges, edges[1:], strict=False) for p in [by_pivot[a:b]]]
        return _in_parts(asked, lambda part: read_files(part, block, rows, files, depth))

    def read_files(asked: pd.DataFrame, block: pd.DataFrame, rows: np.ndarray, files: list, depth: int) -> pd.DataFrame:
        wanted = _stack(asked["query"])
        # A query may find itself among the nearest, hence one more than k.
        count = min(len(rows), max(k + 1, math.ceil(reranked * len(rows))))
        scores = np.full((len(asked), len(rows)), -np.inf)
        missing = depth * (depth + 1) // 2
        for i, nearest in enumerate(nearest_pivots(wanted, centres, posted)):
            distance = np.full(len(rows), 2 * missing, dtype=np.int32)
            for own, centre in enumerate(nearest):
                posting, at = files[centre]
                distance[posting] += np.abs(at - own) - (depth - at) - (depth - own)
            close = np.argpartition(distance, count - 1)[:count]
            scores[i, close] = rows[close] @ wanted[i]
        return _best(asked, block, scores, k)

    return _ranked(_meet(queries, indexed, search), k)
