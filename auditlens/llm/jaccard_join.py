"""Near-duplicate documents: an exact-threshold Jaccard join on word shingles.

Texts with equal shingle sets form one class; the join works on classes.  The
shingle universe is dealt by hash into parts, and each part of a set is
summed up by the XOR of its shingles' codes: a sparse parity sketch, in which
every shingle that two sets do not share flips one bit, so sets that differ
in d shingles differ in at most d parts.  Linked sets of a size band differ
in few shingles, hence some part is equal (pigeonhole), and classes that meet
in an equal part are candidates.  Candidates are then verified on their whole
shingle sets.

Large sets have fewer parts than the strict pigeonhole count.  The number per
band keeps the chance that a link just at the threshold shares no part under
``MISS_CHANCE``; more similar texts meet in many parts.

Within a group of candidates each member is first checked against one hub.
Only members that are still in different components afterwards are compared
with each other.  In all but small groups that comparison runs on bit
sketches, block against block inside a task: the Hamming distance of two
sketches never exceeds the number of shingles that the sets do not share, so
only pairs that may be linked leave the task, and no link is lost.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts, slices, utf8
from auditlens.llm.components import components
from auditlens.llm.hashing import mix, piece_hashes, running_sums
from auditlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
MISS_CHANCE = 1e-9
BAND_RATIO = 1.5
SHINGLE_SLICE = 1 << 20  # bytes of text whose shingles are held at once; they take some forty times that
BUCKET_SIGNATURES = 2_000_000
SKETCH_WORDS = 32
SMALL_GROUP, BLOCK_MEMBERS = 16, 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of a text array, sorted by text and code, and where each text's begin."""
    raw, offsets = utf8(texts)
    raw = _LOWER[raw]
    word = ~_SPACE[raw]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    filled = np.diff(offsets) > 0
    opens[offsets[:-1][filled]] = word[offsets[:-1][filled]]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[offsets[1:][filled] - 1] = word[offsets[1:][filled] - 1]
    starts = np.flatnonzero(opens)
    words = piece_hashes(running_sums(raw), starts, np.flatnonzero(closes) + 1)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    # A text of fewer words than a shingle is one shingle of all its words.
    lengths = np.minimum(count, width)
    shingles = np.where(count > 0, count - lengths + 1, 0)
    owner = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[owner]
    codes = lengths[owner].astype(np.uint64)
    for k in range(width):
        inside = k < lengths[owner]
        codes = np.where(inside, mix(codes * np.uint64(0x9E3779B97F4A7C15) + words[np.where(inside, at + k, 0)]), codes) if len(words) else codes
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    codes, owner = codes[new], owner[new]
    return codes, np.searchsorted(owner, np.arange(len(count) + 1))


@lru_cache(maxsize=1024)
def parts_of_band(band: int, percent: int) -> int:
    """Parts that sets of a size band are dealt to; 0 where only equal sets can be linked."""
    largest = math.ceil(BAND_RATIO ** (band + 1)) - 1
    differ = largest * (100 - percent) // percent
    if differ == 0:
        return 0
    shared = max(1, differ * percent // (100 - percent))
    few = math.ceil(differ * MISS_CHANCE ** (-1 / shared))
    miss = lambda m: m * math.log1p(-((1 - 1 / m) ** differ) * (1 - (1 - 1 / m) ** shared))
    m = 2
    while m < few and miss(m) > math.log(MISS_CHANCE):
        m += max(1, m // 50)
    return min(m, few)


def band_of(n: np.ndarray) -> np.ndarray:
    """The band j with ratio**j <= n < ratio**(j+1)."""
    edges = np.array([math.ceil(BAND_RATIO ** j) for j in range(64)])
    return np.searchsorted(edges, n, side="right") - 1


def signatures(codes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Part signatures of all sets, and which set each belongs to.

    A set takes part in its own size band and, if a smaller partner can lie
    in the band below, in that one as well.
    """
    n = np.diff(first)
    band = band_of(np.maximum(n, 1))
    found, owners = [], []
    for lower in (0, 1):
        own = band - lower
        edge = np.array([math.ceil(BAND_RATIO ** (b + 1)) - 1 for b in range(64)])[np.maximum(own, 0)]
        reach = (own >= 0) & (n > 0) & ((n * percent <= edge * 100) if lower else True)
        parts = np.where(reach, np.array([parts_of_band(b, percent) for b in range(band.max(initial=0) + 1)])[np.maximum(own, 0)], 0)
        owner = np.repeat(np.arange(len(n)), n)
        keep = parts[owner] > 0
        owner, code = owner[keep], codes[keep]
        part = (mix(code) >> np.uint64(32)) % parts[owner].astype(np.uint64)
        key = (owner.astype(np.uint64) << np.uint64(32)) | part
        order = np.argsort(key)
        key, code = key[order], code[order]
        opens = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
        if len(opens):
            sketch = np.bitwise_xor.reduceat(code, opens)
            owner = (key[opens] >> np.uint64(32)).astype(np.int64)
            place = (own[owner].astype(np.uint64) << np.uint64(32)) | (key[opens] & np.uint64(0xFFFFFFFF))
            found.append(mix(sketch ^ mix(place + np.uint64(1))))
            owners.append(owner)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def set_codes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code per set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and class (a code of the shingle set) per document."""
    def start():
        def step(ids: pa.Array, texts: pa.Array) -> dict:
            codes, first = shingle_sets(texts)
            return {"doc_id": ids, "n_shingles": pa.array(np.diff(first), pa.int64()),
                    "class": pa.array(set_codes(codes, first), pa.int64())}
        return step

    return map_texts(docs, start, "doc_id long, n_shingles long, class long", SHINGLE_SLICE)


def candidate_groups(docs: DataFrame, percent: int, buckets: int) -> DataFrame:
    """group, class, size: classes that share a part signature with another one."""
    def sketch(batches):
        for batch in batches:
            for _, texts in slices(batch, SHINGLE_SLICE):
                codes, first = shingle_sets(texts)
                names, size = set_codes(codes, first), np.diff(first)
                _, kept = np.unique(names, return_index=True)  # copies in a slice speak with one voice
                sketches, owner = signatures(codes, first, percent)
                chosen = np.isin(owner, kept)
                sketches, owner = sketches[chosen], owner[chosen]
                bucket = (sketches % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = np.empty(len(order), dtype=[("s", "<u8"), ("c", "<i8"), ("n", "<u4")])
                rows["s"], rows["c"], rows["n"] = sketches[order], names[owner[order]], size[owner[order]]
                used = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(used, pa.int32()),
                    "rows": pa.array([rows[edges[b]:edges[b + 1]].tobytes() for b in used], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        kind = [("s", "<u8"), ("c", "<i8"), ("n", "<u4")]
        rows = np.concatenate([np.frombuffer(b, dtype=kind) for b in table["rows"].to_pylist()])
        order = np.argsort(rows["s"])
        same = rows["s"][order][1:] == rows["s"][order][:-1]
        rows = rows[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        rows = np.unique(rows[["s", "c", "n"]])
        _, at, count = np.unique(rows["s"], return_index=True, return_counts=True)
        rows = rows[np.repeat(count > 1, count)]
        return pa.table({"group": pa.array(rows["s"].view(np.int64) if rows["s"].flags.c_contiguous
                                           else np.ascontiguousarray(rows["s"]).view(np.int64), pa.int64()),
                         "class": pa.array(np.ascontiguousarray(rows["c"]), pa.int64()),
                         "size": pa.array(np.ascontiguousarray(rows["n"]).astype(np.int64), pa.int64())})

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(sketch, "bucket int, rows binary")
            .groupBy("bucket").applyInArrow(meet, "group long, class long, size long"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose Jaccard similarity reaches ``percent`` per cent."""
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("codes").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("codes").alias("y")), "b")
            .where(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b"))


def bit_sketches(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set ``SKETCH_WORDS`` words in which every shingle flips one bit."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = mix(codes ^ np.uint64(0x5BD1E9955BD1E995))
    words = np.zeros((len(first) - 1) * SKETCH_WORDS, np.uint64)
    at = owner * SKETCH_WORDS + ((place >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
    np.bitwise_xor.at(words, at, np.uint64(1) << (place & np.uint64(63)))
    return words.reshape(-1, SKETCH_WORDS)


def close_pairs(members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) within each group whose sketches allow a link between two components.

    ``members`` has group, members (their number), class, size, component and
    sketch.  Large groups are dealt to blocks, and each pair of blocks is one
    unit of work, so memory is bounded whatever the size of a group.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        name, size, component, block = (table[c].to_numpy() for c in ("class", "size", "component", "block"))
        words = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(name), -1)
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        found = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(left), 32):
            x = left[at:at + 32]
            apart = np.bitwise_count(words[x][:, None] ^ words[right][None]).sum(axis=2, dtype=np.int64)
            near = ((apart * (100 + percent) <= (size[x][:, None] + size[right]) * (100 - percent))
                    & (component[x][:, None] != component[right]))
            i, j = np.nonzero(near)
            found.append(np.sort(np.column_stack([name[x[i]], name[right[j]]]), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    return (members.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "class", "size", "component", "block", "sketch")
            .groupBy("group", "low", "high").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    Two documents are linked when 100 * |intersection| >= ``percent`` * |union|
    of their shingle sets; ``component_id`` is the smallest doc_id reachable
    by links.  Null, empty and wordless texts have no shingles and no links.
    A document without doc_id passes links on but never names a component;
    repeated rows are returned as often as they occur.
    """
    return grouped_sets(docs, percent).select("doc_id", "n_shingles", "component_id")


def grouped_sets(docs: DataFrame, percent: int) -> DataFrame:
    """``near_duplicates`` with each document's class and group.

    ``group`` names a component by one of its classes, so it tells components
    apart even where their smallest doc_ids are equal.
    """
    sets = document_sets(docs).checkpoint()
    classes = (sets.where("n_shingles > 0").groupBy("class")
               .agg(F.min("doc_id").alias("least"), F.sum("n_shingles").alias("n")).checkpoint())
    buckets = 1 + int((classes.agg(F.sum("n")).first()[0] or 0) // (4 * BUCKET_SIGNATURES))
    groups = candidate_groups(docs, percent, buckets).checkpoint()

    # The class met in most groups is the likeliest original; it is the hub.
    weight = groups.groupBy("class").agg(F.count("*").alias("met"))
    ranked = groups.join(weight, "class")
    hubs = ranked.groupBy("group").agg(F.max(F.struct("met", "class"))["class"].alias("hub"))
    first = (groups.join(hubs, "group").where("class <> hub")
             .select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct().checkpoint())

    wanted = broadcast_if_small(weight.select("class").join(classes, "class").select(
        F.col("least").alias("doc_id")).distinct(), 1_000_000)
    readable = docs.join(wanted, "doc_id", "left_semi")
    if not classes.where("least is null").isEmpty():
        # Some text stands only in rows without doc_id.
        readable = readable.unionByName(docs.where("doc_id is null"))
    codes = class_codes(readable).dropDuplicates(["class"]).checkpoint()

    links = linked(first, codes, percent).checkpoint()
    joined = components(links).checkpoint()
    placed = (groups.join(joined.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    apart = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("members")).where("low <> high")
    open_ = (placed.join(apart.select("group", "members"), "group")
             .select("group", "members", "class", "size", "component").checkpoint())
    few = open_.where(F.col("members") <= SMALL_GROUP)
    many = open_.where(F.col("members") > SMALL_GROUP).join(codes.select("class", "sketch"), "class")
    x, y = few.alias("x"), few.alias("y")
    rest = (x.join(y, (F.col("x.group") == F.col("y.group")) & (F.col("x.class") < F.col("y.class"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (F.col("x.size") * 100 >= F.col("y.size") * percent)
                   & (F.col("y.size") * 100 >= F.col("x.size") * percent))
            .select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
            .union(close_pairs(many, percent)).distinct()
            .join(first, ["a", "b"], "left_anti"))
    more = linked(rest, codes, percent).checkpoint()
    names = joined if more.isEmpty() else components(
        more.union(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    least = (names.join(classes, names["node"] == classes["class"]).groupBy("component").agg(F.min("least").alias("least")))
    grouped = names.join(least, "component").select(
        F.col("node").alias("class"), F.col("least").alias("linked"), F.col("component").alias("group"))
    labels = classes.join(grouped, "class", "left").select(
        "class", F.coalesce("linked", "least").alias("component"), F.coalesce("group", "class").alias("group"))
    return (sets.join(labels, "class", "left")
            .select("doc_id", "n_shingles", "class", "group", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows, all columns kept, that stand for their group of near duplicates.

    The smallest doc_id of a group stays, once.  Rows without doc_id or
    without words belong to no group and stay.  Rows that share a doc_id are
    judged each by its own text.
    """
    found = grouped_sets(docs, percent).checkpoint()
    again = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    copies = found.where("component_id < doc_id").select("doc_id").distinct()
    if again.isEmpty():
        return docs.join(copies, "doc_id", "left_anti")
    # Where an id does not name one text, the text's class is computed anew to find its verdict.
    verdicts = found.join(again, "doc_id", "left_semi").select("doc_id", "class", "group", "component_id").distinct()
    rows = (docs.join(again, "doc_id", "left_semi")
            .select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                    class_of(F.col("text").cast("string")).alias("class"))
            .join(verdicts, ["doc_id", "class"]).where("component_id >= doc_id"))
    once = rows.where("group is not null").dropDuplicates(["doc_id", "group"])
    return (docs.join(copies.union(again).distinct(), "doc_id", "left_anti")
            .unionByName(once.select("row.*")).unionByName(rows.where("group is null").select("row.*")))


def class_of(text: Column) -> Column:
    """The class of each text, as in ``document_sets``."""
    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        batch = pa.record_batch([column, column], ["id", "text"])
        parts = [set_codes(*shingle_sets(t)) for _, t in slices(batch, SHINGLE_SLICE)]
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *parts]))

    return code(text)


def class_codes(docs: DataFrame) -> DataFrame:
    """class, its sorted shingle codes and its bit sketch, one row per document."""
    def start():
        def step(ids: pa.Array, texts: pa.Array) -> dict:
            codes, first = shingle_sets(texts)
            return {"class": pa.array(set_codes(codes, first), pa.int64()),
                    "codes": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(codes.view(np.int64))),
                    "sketch": pa.array([words.tobytes() for words in bit_sketches(codes, first)], pa.binary())}
        return step

    return map_texts(docs, start, "class long, codes array<long>, sketch binary", SHINGLE_SLICE)


def join_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates over the whole ``documents`` table of a folder."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
