"""Token ids of a corpus as one compressed stream in document order.

The ids of all documents, each closed by an end id, are one stream in
ascending order of doc_id.  It is coded with one canonical Huffman code made
from the counts of all ids, and stored as two Parquet tables, so that Spark
commits them as a whole and any of its file systems can hold them:

* ``code``: the code length of every id that occurs.
* ``segments``: runs of about ``SEGMENT_IDS`` ids that end with a document.
  ``part`` and ``before`` (the ids before it in the part) place a segment,
  ``doc_ids`` and ``sizes`` list its documents, ``stream`` holds the coded ids
  and ``block_bits`` the length of each block, from which decoding can begin.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts, per_worker
from auditlens.llm.byte_bpe import SPLIT_PATTERN
from auditlens.llm.huffman import Code, code_lengths
from auditlens.session import run_dir

SEGMENT_IDS = 1 << 19
SLICE_BYTES = 1 << 20
# Encoded words, and pieces of words, kept per worker; a store starts afresh beyond it.
CACHED_PIECES = 1_000_000
_SEGMENT = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                      ("block_bits", pa.binary()), ("stream", pa.binary())])
_SEGMENT_DDL = ("part int, before long, n_ids long, doc_ids array<long>, sizes array<long>, "
                "block_bits binary, stream binary")


class _Known(dict):
    """Packed ids of pieces of text, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self._make = make

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = self._make(piece)
        return ids


class Encoder:
    """Encodes texts with a byte-level model of the tokenizers library, each distinct word once.

    The split pattern begins a new piece at every space before a visible
    character, and merges never cross pieces, so a text's ids are those of its
    stretches between such spaces.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        import regex
        from tokenizers import Tokenizer

        self._tokenizer, self._type = Tokenizer.from_str(tokenizer_json), id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._packed = [np.array(i, id_type).tobytes() for i in range(self._tokenizer.get_vocab_size())]
        # Byte-level vocabularies write the visible Latin-1 characters as they
        # are, and the other bytes, in order, as the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._characters = dict(zip((b for b in range(256) if b not in shown), range(256, 512)))
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or "(?!)").search
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._stretches = re.compile(r" (?=\S)").split
        self._loose = re.compile(r" \s| $").search
        self._pieces = _Known(self._piece)
        self._words = _Known(self._word)

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            shown = piece.replace(" ", chr(self._characters[32]))
        else:
            shown = piece.encode().decode("latin-1").translate(self._characters)
        return b"".join([self._packed[t.id] for t in self._merge(shown)])

    def _word(self, word: str) -> bytes:
        # Letters alone are one piece, as nearly all words are.
        return self._piece(" " + word) if word.isalpha() else self._stretch(" " + word)

    def _stretch(self, text: str) -> bytes:
        if self._special(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self._type).tobytes()
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        first, *rest = self._stretches(text) if self._loose(text) else text.split(" ")
        return self._stretch(first) + b"".join(map(self._words.__getitem__, rest))


def id_type(tokenizer_path: str) -> str:
    """The narrowest unsigned type that holds every id of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and token_ids: the ids of the whole text, then ``end_id``, packed as ``id_type`` tells.

    Special strings inside a text count as the tokenizer file defines them;
    none are added.  A null or empty text has the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    packed_as = id_type(tokenizer_path)
    key, end = f"ids-{hash(text)}", np.array(end_id, packed_as).tobytes()

    def start():
        encoder = per_worker(key, lambda: Encoder(definition.value, packed_as))

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            packed = [encoder.encode(t) + end for t in texts.to_pylist()]
            return {"doc_id": ids, "token_ids": pa.array(packed, pa.binary())}
        return step

    return map_texts(docs, start, "doc_id long, token_ids binary", SLICE_BYTES)


def _ids(column: pa.Array, packed_as: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed ids, and where each row ends in them."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    ids = np.frombuffer(column.buffers()[2] or b"", packed_as, (ends[-1] - ends[0]) // int(packed_as[2:]), ends[0])
    return ids, (ends[1:] - ends[0]) // int(packed_as[2:])


def count_ids(encoded: DataFrame, packed_as: str) -> np.ndarray:
    """How often each id occurs in ``token_ids``; tasks add up their own ids first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            own = np.bincount(_ids(batch.column(0), packed_as)[0], minlength=len(total))
            own[:len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    # One row per id of the vocabulary reaches the driver, whatever the corpus.
    rows = encoded.select("token_ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, dtype=np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_tokens(encoded: DataFrame, folder: str, packed_as: str, segment_ids: int = SEGMENT_IDS) -> None:
    """Writes (doc_id, token_ids) as ``code`` and ``segments`` below a new ``folder``.

    ``encoded`` is read twice and should be a stored table; ``packed_as`` is
    the type of its ids.  Rows that share a doc_id are all written, ordered by
    a hash of their ids; a null doc_id comes first.
    """
    spark = encoded.sparkSession
    lengths = code_lengths(count_ids(encoded, packed_as))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, bits long").write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        code, part, before = Code(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            stream, block_bits = code.encode(np.concatenate(ids))
            row = {"part": part, "before": before, "n_ids": size, "doc_ids": doc_ids, "sizes": sizes,
                   "block_bits": block_bits, "stream": stream}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            names = batch.column(0).to_pylist()
            own, ends = _ids(batch.column(1), packed_as)
            at = 0
            while at < len(names):
                low = int(ends[at - 1]) if at else 0
                stop = min(len(names), int(np.searchsorted(ends, low + segment_ids - size)) + 1)
                doc_ids += names[at:stop]
                sizes += np.diff(ends[at:stop], prepend=low).tolist()
                ids.append(own[low:ends[stop - 1]])
                size, at = size + len(ids[-1]), stop
                if size >= segment_ids:
                    yield segment()
                    before, doc_ids, sizes, ids, size = before + size, [], [], [], 0
        if ids:
            yield segment()

    tie = F.xxhash64("token_ids")
    ordered = (encoded.select("doc_id", "token_ids", tie.alias("tie")).repartitionByRange("doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "token_ids"))
    ordered.mapInArrow(run, _SEGMENT_DDL).write.parquet(f"{folder}/segments")


def _code(spark: SparkSession, folder: str) -> np.ndarray:
    rows = spark.read.parquet(f"{folder}/code").toPandas()  # one row per id of the vocabulary
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, dtype=np.int64)
    lengths[rows["id"]] = rows["bits"]
    return lengths


def _placed(segments: DataFrame) -> DataFrame:
    """The segments with ``start``: the ids of the whole stream before each."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return segments.join(offsets, "part").withColumn("start", F.col("offset") + F.col("before"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and token_ids of every document."""
    lengths = spark.sparkContext.broadcast(_code(spark, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths.value)
        for batch in batches:
            for at in range(batch.num_rows):
                start, doc_ids, sizes, bits, stream = (c[at] for c in batch.columns)
                ends = np.cumsum(sizes.values.to_numpy())
                ids = code.decode(stream.as_py(), bits.as_py(), int(ends[-1])).astype("<u4")
                begins = np.concatenate(([0], ends[:-1]))
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(4 * np.concatenate(([0], ends))), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.values, "start": pa.array(begins + start.as_py()),
                    "n_tokens": sizes.values, "token_ids": packed.cast(pa.binary())})

    placed = _placed(spark.read.parquet(f"{folder}/segments"))
    return (placed.select("start", "doc_ids", "sizes", "block_bits", "stream")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary"))


def read_windows(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """token_ids for each (window_id, start, n_tokens), e.g. the samples of a training epoch.

    Only the blocks that a window touches are decoded.  A window that crosses
    segments has one row per segment, placed by ``start``.
    """
    lengths = spark.sparkContext.broadcast(_code(spark, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths.value)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                low = max(row["w_start"], row["start"])
                high = min(row["w_end"], row["start"] + row["n_ids"])
                ids = code.decode(row["stream"], row["block_bits"], high - row["start"], low - row["start"])
                rows.append({"window_id": row["window_id"], "start": low, "token_ids": ids.astype("<u4").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("window_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary())]))

    # Both sides meet on stretches of the stream, so no window is tried against every segment.
    stretch = lambda a, b: F.explode(F.sequence(F.floor(a / SEGMENT_IDS), F.floor((b - 1) / SEGMENT_IDS)))
    wanted = (windows.select(F.col("window_id").cast("long"), F.col("start").cast("long").alias("w_start"),
                             (F.col("start") + F.col("n_tokens")).cast("long").alias("w_end")).where("w_end > w_start")
              .withColumn("stretch", stretch(F.col("w_start"), F.col("w_end"))))
    placed = (_placed(spark.read.parquet(f"{folder}/segments"))
              .withColumn("stretch", stretch(F.col("start"), F.col("start") + F.col("n_ids"))))
    met = (wanted.join(placed, "stretch").where("w_start < start + n_ids and w_end > start")
           # A pair that shares several stretches counts in the first of them.
           .where(F.col("stretch") == F.floor(F.greatest("w_start", "start") / SEGMENT_IDS)))
    return (met.select("window_id", "w_start", "w_end", "start", "n_ids", "block_bits", "stream")
            .mapInArrow(run, "window_id long, start long, token_ids binary"))


def store_corpus(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the whole ``documents`` table as token files; per document, what reading them gives.

    Columns: doc_id, start, n_tokens (with the end id) and the CRC-32 of the ids.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_dir(spark, "tokens")
    encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path, end_id).write.parquet(f"{folder}/ids")
    write_tokens(spark.read.parquet(f"{folder}/ids"), folder, id_type(tokenizer_path))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
