"""Exact top-k search by inner product, block by block.

Vectors are packed into blocks over ranges of ids. A block keeps its vectors
as one matrix (its forward index) with the largest and smallest value of each
component (its term). For a query, summing what each component can contribute
at most bounds every score in a block. Blocks are visited in the order of that
bound, and a query stops as soon as the bound falls below its k-th best score.

Queries are packed too, and each block of queries meets each shard of vector
blocks in a task of its own, so nothing grows with the number of either. The
best of all shards are merged by a ranked window, which keeps k rows a query.

Vectors that are null, empty or hold a null or non-finite component take no
part, nor do rows without an id. Shorter vectors count as padded with zeros.
Scores are exact for components of any size; one that doesn't fit 64 bits is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.stored import stored

#: Vectors in a block, and blocks in a shard.
BLOCK = 1024
SHARD = 16

_PACKED = "ids BINARY, rows BINARY, width INT, high BINARY, low BINARY"


def _pack(ids: np.ndarray, rows: np.ndarray) -> dict:
    return {"ids": ids.tobytes(), "rows": rows.tobytes(), "width": rows.shape[1],
            "high": rows.max(axis=0).tobytes(), "low": rows.min(axis=0).tobytes()}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("ids", pa.binary()), ("rows", pa.binary()), ("width", pa.int32()),
                       ("high", pa.binary()), ("low", pa.binary())])
    ids, rows = [], []

    def flush() -> pa.RecordBatch:
        width = max(map(len, rows))
        packed = np.zeros((len(rows), width), dtype=np.float64)
        for k, row in enumerate(rows):
            packed[k, :len(row)] = row
        return pa.RecordBatch.from_pylist([_pack(np.array(ids, dtype=np.int64), packed)], kinds)

    for batch in batches:
        values = batch.column(1)
        flat, ends = np.asarray(values.flatten()), np.asarray(values.offsets)
        for k, name in enumerate(batch.column(0).to_pylist()):
            ids.append(name)
            rows.append(flat[ends[k] - ends[0]:ends[k + 1] - ends[0]])
            if len(ids) == BLOCK:
                yield flush()
                ids, rows = [], []
    if ids:
        yield flush()


def _unpack(frame: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    width = int(frame["width"].max())
    out = []
    for row in frame.itertuples():
        matrix = np.frombuffer(row.rows).reshape(-1, row.width)
        pad = width - row.width
        high, low = np.frombuffer(row.high), np.frombuffer(row.low)
        out.append((np.frombuffer(row.ids, np.int64), np.pad(matrix, ((0, 0), (0, pad))), np.pad(high, (0, pad)),
                    np.pad(low, (0, pad))))
    return out


def _common_width(a: np.ndarray, width: int) -> np.ndarray:
    return a if a.shape[-1] == width else np.pad(a, [(0, 0)] * (a.ndim - 1) + [(0, width - a.shape[-1])])


def _integers(a: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(a)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, blocks: list, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of each query's k best among ``blocks``, ties to smaller ids, itself left out."""
    width = max([queries.shape[1], *(b[1].shape[1] for b in blocks)])
    queries = _common_width(queries, width)
    blocks = [(ids, *(_common_width(x, width) for x in rest)) for ids, *rest in blocks]
    high, low = np.stack([b[2] for b in blocks]), np.stack([b[3] for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    largest = np.abs(queries).max(initial=0) * max(np.abs(high).max(initial=0), np.abs(low).max(initial=0)) * width
    if not np.isfinite(largest):
        raise ValueError("vector components are too large for a 64-bit score")
    exact = largest < 2 ** 53  # doubles hold every sum exactly; beyond that, use Python's integers
    slack = 0 if exact else largest * 1e-9
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple]] = [[] for _ in queries]
    kth, live = np.full(len(queries), -np.inf, dtype=float if exact else object), np.arange(len(queries))
    for turn in range(len(blocks)):
        at = order[live, turn]
        ahead = bounds[live, at]
        keep = ahead + slack >= kth[live]
        live, at = live[keep], at[keep]
        if not len(live):
            break
        for number in np.unique(at):
            who = live[at == number]
            ids, rows = blocks[number][:2]
            scores = _integers(queries[who]) @ _integers(rows).T if not exact else queries[who] @ rows.T
            for row, own in zip(who, scores):
                likely = np.flatnonzero((own >= kth[row]) & (ids != query_ids[row]))
                if len(likely) > 4 * k:  # all that reach the k-th of this block, with ties
                    edge = np.sort(own[likely])[-k]
                    likely = likely[own[likely] >= edge]
                found = best[row] + [(-int(own[j]), int(ids[j])) for j in likely]
                best[row] = sorted(found)[:k]
                if len(best[row]) == k:
                    kth[row] = -best[row][-1][0]
    if any(not -2 ** 63 <= -score < 2 ** 63 for found in best for score, _ in found):
        raise ValueError("a score doesn't fit 64 bits; scale the vectors down")
    return [(int(q), name, -score) for q, found in zip(query_ids, best) for score, name in found]


def top_k(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: float = 256.0) -> DataFrame:
    """(query_id, rank, key, score): the k best partners of every row that ``is_query`` selects, from 1.

    Components are compared as ``floor(scale * x)``, so scores are exact integers.
    """
    def floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0 ** 53, F.floor(scaled).cast("double")).otherwise(scaled)  # larger ones are whole

    whole = F.transform(F.col(vector), floor)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & usable)
    shape = [F.col(key).cast("long").alias("id"), whole.alias("row")]
    ranged = rows.select(*shape).repartitionByRange("id").sortWithinPartitions("id")
    blocks = stored(ranged.mapInArrow(_blocks, _PACKED), "top_k")
    queries = stored(rows.filter(is_query).select(*shape).mapInArrow(_blocks, _PACKED), "top_k")
    shards = max(1, -(-blocks.count() // SHARD))
    groups = max(1, queries.count())
    # Every group of query blocks meets every shard; each of these meetings is one small group.
    left = queries.withColumn("q", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")).withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = blocks.withColumn("s", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(blocks):
            shard = _unpack(blocks)
            for ids, matrix, _, _ in _unpack(queries):
                found += search_blocks(ids, matrix, shard, k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    partial = left.groupBy("q", "s").cogroup(right.groupBy("q", "s")).applyInPandas(
        meet, "query_id BIGINT, id BIGINT, score BIGINT")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (partial.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
