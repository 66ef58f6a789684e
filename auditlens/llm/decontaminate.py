"""Benchmark passages inside training documents, found in one scan per text.

Every window of consecutive words of every benchmark item goes into one
Aho-Corasick automaton.  A document's UTF-8 bytes are normalised by a byte
table (ASCII letters lower-cased, separators to spaces), which keeps every
byte in place; the words, joined by single spaces, run through the automaton
once, and matches map back to words and from there to the original bytes.

The automaton is held by every Python worker, so the benchmark is measured
first.  Beyond ``group_bytes`` its items are dealt to several automata.  The
documents pass them one after the other, each adding its hits, and are stored
in between, so that a worker never holds more than one automaton and builds
it once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import per_worker, slices

WINDOW_WORDS = 10
GROUP_BYTES = 1 << 19  # an automaton takes some five hundred times its text
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))
SCHEMA = ("doc_id long, n_words long, hit_words array<struct<first:int,end:int>>, "
          "hit_bytes array<struct<start:int,end:int>>, item_ids array<string>")


def words_of(text: str) -> list[bytes]:
    """Lower-cased words: runs of digits, ASCII letters and all non-ASCII characters."""
    return text.encode().translate(_TABLE).split()


class Passages:
    """The automaton over all windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        import ahocorasick

        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners[_joined(words[at:at + window])].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for key, ids in owners.items():
            self._automaton.add_word(key, (key.count(" ") - 1, len(key), frozenset(ids)))
        self._automaton.make_automaton()
        self._any = bool(owners)

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged (first word, end word) runs that are hit, items that occur."""
        words = words_of(text)
        if not words or not self._any:
            return len(words), [], set()
        joined = _joined(words)
        found = [(end - length + 1, n, ids) for end, (n, length, ids) in self._automaton.iter(joined)]
        if not found:
            return len(words), [], set()
        word_at = np.cumsum(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32) - 1
        runs = merged([(int(word_at[start]), int(word_at[start]) + n) for start, n, _ in found])
        return len(words), runs, set().union(*{ids for _, _, ids in found})


def _joined(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs with overlapping and touching ones made one."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def original_bytes(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where runs of words lie in the UTF-8 bytes of the original text."""
    if not runs:
        return []
    visible = np.frombuffer(text.encode().translate(_TABLE), np.uint8) != 32
    edge = np.diff(np.concatenate(([False], visible, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return [(int(starts[a]), int(ends[b - 1])) for a, b in runs]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """doc_id, n_words, hit_words, hit_bytes, item_ids for every document.

    ``items`` needs item_id and text.  An item shorter than a window is one
    window; null, empty or wordless items and texts match nothing.  Rows with
    the same item_id count as one item; repeated documents are all reported.
    """
    groups = item_groups(items, group_bytes)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for g, rows in enumerate(groups):
        found = _scan(found if g == 0 else found.checkpoint(), rows(), window, last=g == len(groups) - 1)
    return found


def item_groups(items: DataFrame, group_bytes: int = GROUP_BYTES) -> list[Callable[[], list[tuple[str, str]]]]:
    """Readers of the (item_id, text) rows, each of about ``group_bytes`` at most."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // group_bytes) or 1
    part = lambda g: items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == g)
    return [lambda g=g: sorted({(r.item_id, r.text) for r in part(g).collect()}) for g in range(count)]


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The rows, all columns kept, whose text holds no window of any benchmark item."""
    for g, rows in enumerate(item_groups(items, group_bytes)):
        docs = (docs if g == 0 else docs.checkpoint()).where(~_holds_any(docs.sparkSession, rows(), window)("text"))
    return docs


def _holds_any(spark: SparkSession, rows: list[tuple[str, str]], window: int):
    passages, key = spark.sparkContext.broadcast(rows), f"passages-{hash((tuple(rows), window))}"

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        automaton = per_worker(key, lambda: Passages(passages.value, window))
        return texts.map(lambda t: bool(automaton.find(t or "")[1])).astype(bool)

    return holds


def _scan(found: DataFrame, rows: list[tuple[str, str]], window: int, last: bool) -> DataFrame:
    passages = found.sparkSession.sparkContext.broadcast(rows)
    key = f"passages-{hash((tuple(rows), window))}"

    def run(batches):
        automaton = per_worker(key, lambda: Passages(passages.value, window))
        for batch in batches:
            done = 0
            for ids, texts in slices(batch):
                before = batch.slice(done, len(ids))
                done += len(ids)
                hits = [automaton.find(t) for t in texts.to_pylist()]
                if "hit_words" in before.schema.names:
                    earlier = zip(before["hit_words"].to_pylist(), before["item_ids"].to_pylist())
                    hits = [(n, merged(runs + [(r["first"], r["end"]) for r in old]), ids_ | set(old_ids))
                            for (n, runs, ids_), (old, old_ids) in zip(hits, earlier)]
                spans = [original_bytes(t, runs) if runs else []
                         for t, (_, runs, _) in zip(texts.to_pylist(), hits)]
                pair = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
                out = {"doc_id": ids, "n_words": pa.array([n for n, _, _ in hits], pa.int64()),
                       "hit_words": pa.array([[{"first": a, "end": b} for a, b in runs] for _, runs, _ in hits],
                                             pair("first", "end")),
                       "hit_bytes": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                                             pair("start", "end")),
                       "item_ids": pa.array([sorted(i) for _, _, i in hits], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(
                    out if last else {"doc_id": ids, "text": texts.cast(pa.string())}
                    | {k: v for k, v in out.items() if k != "doc_id"})

    return found.mapInArrow(run, SCHEMA if last else SCHEMA.replace("doc_id long,", "doc_id long, text string,"))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items found."""
    hits = benchmark_hits(docs, items, window)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"),
                       F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"), "hit_bytes")


def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the whole ``documents`` table against the whole ``benchmark`` table."""
    return contamination_report(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
