"""Nearest neighbours by cosine, searched in one small-world graph per shard.

Equal vectors are indexed once, with as many of their smallest ids as a
result can show.  Distinct vectors are dealt by hash to shards of bounded
size; each shard's graph is built in one task and stored as flat arrays.
Every query visits every shard, in blocks, and the shards' results are merged
by exact cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm.neighbour_graph import Graph

SHARD_VECTORS = 12_000
QUERY_BLOCK = 20_000
BEAM = 96
_INDEX = "dims int, shard int, vectors binary, ids binary, layers array<binary>"
_FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (double) of rows with an id and a finite vector that is not zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                   & F.exists("embedding", lambda v: v != 0)))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.sqrt((x * x).sum(axis=1, keepdims=True))).astype(np.float32)


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its distinct vectors, their ids and the graph's neighbour arrays."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint())
    shards = max(1, -(-distinct.count() // shard_vectors))
    dealt = distinct.select(F.size("embedding").alias("dims"),
                            F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "embedding", "ids")

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dims = key[0].as_py()
        x = _matrix(table["embedding"], dims)
        ids = np.full((len(x), k + 1), -1, np.int64)
        for row, own in zip(ids, table["ids"].to_pylist()):
            row[:len(own)] = own
        order = np.argsort(ids[:, 0], kind="stable")
        graph = Graph(_unit(x[order]))
        return pa.table({"dims": pa.array([dims], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int32()),
                         "vectors": pa.array([x[order].tobytes()], pa.binary()), "ids": pa.array([ids[order].tobytes()], pa.binary()),
                         "layers": pa.array([[layer.astype(np.int32).tobytes() for layer in graph.layers]], pa.list_(pa.binary()))})

    return dealt.groupBy("dims", "shard").applyInArrow(build, _INDEX)


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest found for each query, itself left out.

    Ties go to the smaller vec_id.  Vectors of another length than the query
    are no candidates.  Queries without a usable vector have no rows.
    """
    queries = usable(queries).distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = (queries.select(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                            "vec_id", "embedding")
             .join(F.broadcast(index.select(F.col("dims").alias("dims"), F.col("shard").alias("shard"))), "dims"))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def look(key: tuple[pa.Scalar, ...], table: pa.Table, shard: pa.Table) -> pa.Table:
        dims = key[0].as_py()
        if not len(table) or not len(shard):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        x = np.frombuffer(shard["vectors"][0].as_buffer()).reshape(-1, dims)
        ids = np.frombuffer(shard["ids"][0].as_buffer(), np.int64).reshape(len(x), -1)
        graph = Graph(_unit(x), [np.frombuffer(b.as_buffer(), np.int32).reshape(len(x), -1).astype(np.int64)
                                 for b in shard["layers"][0]])
        own, q = table["vec_id"].to_numpy(), _matrix(table["embedding"], dims)
        length = np.sqrt((x * x).sum(axis=1))
        out = []
        for at in range(0, len(q), 512):
            part, mine = q[at:at + 512], own[at:at + 512]
            found = graph.search(_unit(part), beam)
            score = (x[found] * part[:, None, :]).sum(axis=2) / (length[found] * np.sqrt((part * part).sum(axis=1))[:, None])
            names = ids[found]
            score = np.repeat(score[:, :, None], names.shape[2], axis=2)
            score[(found < 0)[:, :, None] | (names < 0) | (names == mine[:, None, None])] = -np.inf
            score, names = score.reshape(len(part), -1), names.reshape(len(part), -1)
            best = np.lexsort((names, -score), axis=1)[:, :k]
            score, names = np.take_along_axis(score, best, 1), np.take_along_axis(names, best, 1)
            real = ~np.isneginf(score)
            out.append((np.broadcast_to(mine[:, None], names.shape)[real], names[real], score[real]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = (dealt.groupBy("dims", "shard", "block")
             .cogroup(spread.groupBy("dims", "shard", "block")).applyInArrow(look, _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_corpus(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """Searches ``embeddings`` for the neighbours of the rows whose vec_id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(build_index(vectors, k).checkpoint(), vectors.where(F.col("vec_id") % every == 0), k)
