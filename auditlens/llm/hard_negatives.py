"""Hard negatives: for an anchor and a positive, the closest rows of other labels.

Scores are exact integer inner products of quantised vectors.  They are
computed on packed integers: the components of several candidates, made
non-negative by a bias, lie in separate fields of one wide integer, so one
multiplication per component of the anchor serves them all, and the fields of
the sum are their products.  A double holds integers of 53 bits exactly, so
the multiplications run as one matrix product.

Anchors visit all candidates in groups of bounded size.  Tasks keep the best
few candidates of every anchor, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
# Anchors sent to the tasks at a time, by the bytes of their vectors.
GROUP_BYTES = 16 << 20
_EXACT_BITS = 53
_ANCHORS, _CANDIDATES = 512, 4096
_NONE = np.iinfo(np.int64).min


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and x = floor(scale * component), for rows with an id, a label and a finite vector."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", finite) & (F.size("v") > 0))
            .select("vec_id", "label", F.transform("v", lambda c: F.floor(c * F.lit(float(scale)))).alias("x")))


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of two integer matrices by rows, several candidates per multiplication."""
    dims = anchors.shape[1]
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    top = dims * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)
    width = max(1, top.bit_length())
    if width > _EXACT_BITS:
        raise OverflowError("vector components are too large for exact products")
    fields = _EXACT_BITS // width
    a, c = anchors - low_a, candidates - low_c
    packed = np.zeros((-(-len(c) // fields), dims))
    for k in range(fields):
        part = c[k::fields]
        packed[:len(part)] += part * float(1 << k * width)
    sums = (a.astype(np.float64) @ packed.T).astype(np.int64)
    out = np.empty((len(a), len(c)), dtype=np.int64)
    for k in range(fields):
        own = out[:, k::fields]
        own[:] = (sums[:, :own.shape[1]] >> k * width) & ((1 << width) - 1)
    out += low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1) + dims * low_a * low_c
    return out


class _Best:
    """The ``k`` highest-scored candidates of each place, ties to the smaller id."""

    def __init__(self, places: int, k: int):
        self.scores = np.full((places, k), _NONE)
        self.ids = np.full((places, k), np.iinfo(np.int64).max)

    def add(self, at: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offers candidates (``ids`` ascending) to the places ``at``."""
        n, k = scores.shape[1], self.scores.shape[1]
        # Score and column in one number: unique, so a partition settles ties too.
        keys = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), _NONE)
        if n > k:
            keys = np.partition(keys, n - k, axis=1)[:, n - k:]
        real = keys != _NONE
        found = np.where(real, keys // n, _NONE)
        named = np.where(real, ids[n - 1 - keys % n], np.iinfo(np.int64).max)
        scores, ids = np.hstack((self.scores[at], found)), np.hstack((self.ids[at], named))
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _visit(candidates: DataFrame, asking: DataFrame, k: int, slots: int,
           allow: Callable[..., np.ndarray]) -> DataFrame:
    """anchor_id, slot, vec_id, score: the best ``k`` candidates per anchor and slot.

    ``asking`` has vec_id, label, x and one score per slot in ``given``;
    ``allow(scores, same_label, same_id, given)`` says which candidates count.
    """
    asking = asking.checkpoint()
    size = asking.agg(F.sum(F.size("x") * 8)).first()[0] or 0
    groups = -(-size // GROUP_BYTES)
    found = []
    for group in range(groups):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        shared = candidates.sparkSession.sparkContext.broadcast(mine)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            anchors = shared.value
            length = np.array([len(x) for x in anchors["x"]])
            sets = []
            for dims in np.unique(length):
                own = anchors.filter(pa.array(length == dims))
                given = own["given"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, slots)
                sets.append((dims, own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["x"].combine_chunks(), dims),
                             given, [_Best(len(own), k) for _ in range(slots)]))
            for batch in batches:
                batch = batch.take(pa.compute.sort_indices(batch.column("vec_id")))
                length = pa.compute.list_value_length(batch.column("x")).to_numpy(zero_copy_only=False)
                for dims, names, labels, x, given, best in sets:
                    fitting = batch.filter(pa.array(length == dims))
                    for at in range(0, fitting.num_rows, _CANDIDATES):
                        part = fitting.slice(at, _CANDIDATES)
                        ids, label, c = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("x"), dims)
                        for a in range(0, len(x), _ANCHORS):
                            rows = slice(a, a + _ANCHORS)
                            scores = products(x[rows], c)
                            same, self_ = labels[rows, None] == label, names[rows, None] == ids
                            for slot in range(slots):
                                best[slot].add(rows, scores, allow(scores, same, self_, given[rows, slot, None]), ids)
            for _, names, _, _, _, best in sets:
                for slot in range(slots):
                    row, place = np.nonzero(best[slot].scores != _NONE)
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": pa.array(names[row]), "slot": pa.array(np.full(len(row), slot), pa.int32()),
                        "vec_id": pa.array(best[slot].ids[row, place]), "score": pa.array(best[slot].scores[row, place])})

        found.append(candidates.mapInArrow(run, "anchor_id long, slot int, vec_id long, score long"))
    if not found:
        return candidates.sparkSession.createDataFrame([], "anchor_id long, slot int, vec_id long, score long, rank int")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, int(dims))


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are its highest-scored other rows of the same label.
    For each, the highest-scored rows of other labels are returned whose score
    lies within ``band`` per cent of the positive's: close enough to teach
    something, not so close that the label may be wrong.  Ties go to the
    smaller vec_id.

    Rows without an id, a label or a finite vector take no part, nor do rows
    whose vector has another length than the anchor's.  Rows that repeat a
    vec_id are candidates each by itself; of repeated anchors the smallest
    label and vector asks.  An anchor without positives, or a positive without
    negatives in its band, has no rows.  Other columns play no part.
    """
    candidates = quantised(vectors)
    asking = quantised(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*").checkpoint()
    first = _visit(candidates, asking.withColumn("given", F.array(F.lit(0).cast("long"))), positives, 1,
                   lambda scores, same, self_, given: same & ~self_).checkpoint()
    scored = first.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best"))
    # A place without a positive asks for scores that no row has.
    given = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("best", i)["score"], F.lit(-1).cast("long")))
    low, high = band
    closest = _visit(candidates, asking.join(scored, asking.vec_id == scored.anchor_id).select("vec_id", "label", "x", given.alias("given")),
                     negatives, positives,
                     lambda scores, same, self_, given: ~same & (low * given <= 100 * scores) & (100 * scores <= high * given))
    pairs = first.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (closest.join(pairs, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
