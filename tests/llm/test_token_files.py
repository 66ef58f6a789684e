"""Token files: optimal codes, exact round trips, document order."""

import heapq
import os
import random
import tempfile
import zlib

import numpy as np
import pytest

from auditlens.llm import token_files
from auditlens.llm.huffman import BLOCK_IDS, Code, code_lengths


def _least_bits(counts):
    heap, total = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


def test_code_lengths_are_optimal_and_bounded():
    rnd = np.random.default_rng(1)
    for n in (2, 3, 40, 700):
        counts = rnd.integers(0, 900, n)
        counts[:2] = 1
        lengths = code_lengths(counts)
        assert (lengths * counts).sum() == _least_bits(counts)
        assert np.isclose((0.5 ** lengths[lengths > 0]).sum(), 1)
    steep = np.array([2 ** i for i in range(40)])
    lengths = code_lengths(steep, max_bits=9)
    assert lengths.max() == 9 and np.isclose((0.5 ** lengths).sum(), 1)
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0] and not len(code_lengths(np.array([], np.int64)))


@pytest.mark.parametrize("n", [0, 1, BLOCK_IDS, BLOCK_IDS + 1, 5000])
@pytest.mark.parametrize("top", [1, 2, 3000])
def test_streams_decode_from_any_place(n, top):
    ids = (top * np.random.default_rng(n).random(n) ** 3).astype(np.uint32)
    code = Code(code_lengths(np.bincount(ids)))
    stream, bits = code.encode(ids)
    assert code.decode(stream, bits, n).tolist() == ids.tolist()
    assert code.decode(stream, bits, n - n // 5, n // 3).tolist() == ids[n // 3:n - n // 5].tolist()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_give_the_ids_of_whole_texts(tokenizer):
    rnd = random.Random(5)
    parts = ["a", "be", " ", "  ", "\n", "\t", "é", "'s", "'", "1", "<|endoftext|>", "\x1c", "　", "\xa0", "漢", "!", "\r\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(20_000)]
    encoder = token_files.Encoder(tokenizer.to_str(), "<u4")
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(encoder.encode(t), "<u4").tolist() == w.ids for t, w in zip(texts, want))


def test_documents_come_back_in_order(spark, tokenizer):
    rnd = random.Random(7)
    texts = {i: " ".join(rnd.choice(["made", "up", "wörds", "of a", "\n"]) for _ in range(rnd.randint(0, 60)))
             for i in rnd.sample(range(10_000), 300)}
    texts |= {20_000: None, 20_001: "", 20_002: "long " * 400_000, -4: "<|endoftext|>"}
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, start int").repartition(5)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = token_files.encode_documents(docs, path, end_id=2).checkpoint()
    token_files.write_tokens(encoded, folder, token_files.id_type(path), segment_ids=1000)
    assert spark.read.parquet(f"{folder}/segments").count() > 3
    got = token_files.read_tokens(spark, folder).orderBy("start").collect()
    stream, start = [], 0
    for row, i in zip(got, sorted(texts), strict=True):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        stream += ids
        start += len(ids)
    windows = [(w, rnd.randrange(start - 3000), rnd.randint(1, 3000)) for w in range(20)]
    found = {w: b"" for w, _, _ in windows}
    asked = spark.createDataFrame(windows, "window_id int, start long, n_tokens int")
    for row in token_files.read_windows(spark, folder, asked).orderBy("window_id", "start").collect():
        found[row.window_id] += row.token_ids
    assert all(np.frombuffer(found[w], "<u4").tolist() == stream[at:at + n] for w, at, n in windows)


def test_repeated_and_missing_ids_and_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(5, "b"), (None, "n"), (5, "a"), (5, "a")], "doc_id long, text string")
    token_files.write_tokens(token_files.encode_documents(docs, path, 2), f"{folder}/a", "<u2")
    got = token_files.read_tokens(spark, f"{folder}/a").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 5, 5, 5] and [r.start for r in got] == [0, 2, 4, 6]
    token_files.write_tokens(token_files.encode_documents(docs.limit(0), path, 2), f"{folder}/b", "<u2")
    assert token_files.read_tokens(spark, f"{folder}/b").count() == 0
