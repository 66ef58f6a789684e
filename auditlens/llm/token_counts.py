"""Exact token counts at every prefix of a text.

The tokenizer drops white space and never merges across it, so the count of
a prefix obeys a recurrence: tokens up to the end of a word are the tokens up
to the end of the word before plus those of the word itself.  One pass fills
that table per text.  Afterwards the total, the count at any word end and the
longest prefix within a token budget are look-ups; nothing is encoded again.

Scripts without spaces have long words, so the table also has the ends of the
pieces into which the tokenizer splits a word before merging, and every
character end inside a piece of more than ``PIECE_TOKENS`` tokens.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts, per_worker, utf8

# Words counted before are kept per worker; the store starts afresh beyond it.
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 64
PIECE_TOKENS = 8
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class WordCounter:
    """Tokens of words (runs without ASCII white space) by the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, int] = {}
        self._cuts: dict[bytes, list[tuple[int, int]]] = {}

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch(texts, add_special_tokens=False)

    def _inside(self, word: str, encoded) -> list[tuple[int, int]]:
        """(bytes, tokens) of the prefixes of a word that end inside it, where the table has entries."""
        spans, piece, ids = encoded.offsets, encoded.word_ids, encoded.ids
        whole = [k for k in range(1, len(ids)) if spans[k][0] >= spans[k - 1][1]]  # tokens that begin a character
        edges = [0, *(k for k in whole if piece[k] != piece[k - 1]), len(ids)]
        cuts = {spans[k][0]: k for k in edges[1:-1]}
        for a, b in zip(edges, edges[1:]):
            if b - a > PIECE_TOKENS:
                starts = [a, *(k for k in whole if a < k < b)]
                cuts |= self._characters(word, spans, ids, starts, spans[b - 1][1])
        size = np.cumsum([0, *(len(c.encode()) for c in word)]) if cuts else []
        return [(int(size[at]), n) for at, n in sorted(cuts.items())]

    def _characters(self, word: str, spans, ids, starts: list[int], stop: int) -> dict[int, int]:
        """Tokens up to every character end inside one piece.

        Tokens are a text's encoding if every two neighbours are.  So a prefix
        keeps the tokens of the whole up to a token with which the encoding of
        the rest begins as well, and only a few characters are encoded anew.
        """
        begins = np.array([spans[k][0] for k in starts])
        todo, back, found = list(range(int(begins[0]) + 1, stop)), 4, {}
        while todo:
            left = []
            for at in range(0, len(todo), 1024):
                part = todo[at:at + 1024]
                chosen = np.maximum(np.searchsorted(begins, part) - back, 0)
                for end, j, e in zip(part, chosen, self._encode([word[begins[j]:end] for j, end in zip(chosen, part)])):
                    if j == 0 or e.ids[:1] == [ids[starts[j]]]:
                        found[end] = starts[j] + len(e.ids)
                    else:
                        left.append(end)
            todo, back = left, back * 4
        return found

    def counts(self, words: list[bytes]) -> tuple[np.ndarray, dict[bytes, list[tuple[int, int]]]]:
        """Tokens of each word, and the entries inside those words that have some."""
        new = [w for w in set(words) if w not in self._known]
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known, self._cuts = {}, {}
            new = list(set(words))
        long_words, long_cuts = {}, {}
        for at in range(0, len(new), 4096):
            part = new[at:at + 4096]
            for word, e in zip(part, self._encode([w.decode() for w in part])):
                short = len(word) <= CACHED_WORD_BYTES
                (self._known if short else long_words)[word] = len(e)
                if len(e) > 1 and (cuts := self._inside(word.decode(), e)):
                    (self._cuts if short else long_cuts)[word] = cuts
        known = self._known if not long_words else self._known | long_words
        return (np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)),
                self._cuts if not long_cuts else self._cuts | long_cuts)


def prefix_table(raw: np.ndarray, offsets: np.ndarray, counter: WordCounter) -> tuple[np.ndarray, ...]:
    """For the texts in ``raw``: entry (bytes from the text's start), tokens up to it, first entry per text."""
    data = raw.tobytes()
    words = [data[s:e].split() for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    first = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))
    last_byte = ~_SPACE[raw]
    last_byte[:-1] &= _SPACE[raw[1:]]
    closing = offsets[1:][np.diff(offsets) > 0] - 1
    last_byte[closing] = ~_SPACE[raw[closing]]
    ends = np.flatnonzero(last_byte) + 1
    flat = list(chain.from_iterable(words))
    counts, cuts = counter.counts(flat)
    total = np.concatenate(([0], np.cumsum(counts)))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    ends, tokens = ends - offsets[text_of], total[1:] - total[first[text_of]]
    cut = [(i, len(w), cuts[w]) for i, w in enumerate(flat) if w in cuts]
    if not cut:
        return ends, tokens, first
    more = np.array([len(c) for _, _, c in cut])
    at = np.repeat([i for i, _, _ in cut], more)
    inside = np.array(list(chain.from_iterable(c for _, _, c in cut)), dtype=np.int64)
    inner_ends = ends[at] - np.repeat([n for _, n, _ in cut], more) + inside[:, 0]
    inner_tokens = tokens[at] - counts[at] + inside[:, 1]
    return np.insert(ends, at, inner_ends), np.insert(tokens, at, inner_tokens), first + np.searchsorted(at, first)


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes, word_ends array<int>, word_tokens array<int>.

    ``word_tokens[i]`` is the exact token count of the text cut at byte
    ``word_ends[i]``, the end of a word or a place inside a long one.  A text
    that is null, empty or all white space has empty arrays.  Special strings inside a text count
    as the tokenizer file defines them; none are added.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    key = f"words-{hash(text)}"

    def start():
        counter = per_worker(key, lambda: WordCounter(definition.value))

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            raw, offsets = utf8(texts)
            ends, tokens, first = prefix_table(raw, offsets, counter)
            first = pa.array(first, pa.int32())
            return {"doc_id": ids, "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "word_ends": pa.ListArray.from_arrays(first, pa.array(ends, pa.int32())),
                    "word_tokens": pa.ListArray.from_arrays(first, pa.array(tokens, pa.int32()))}
        return step

    return map_texts(docs, start, "doc_id long, n_bytes long, word_ends array<int>, word_tokens array<int>")


def total_tokens(word_tokens: str = "word_tokens") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(word_tokens, F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(budget: int, word_ends: str = "word_ends", word_tokens: str = "word_tokens") -> Column:
    """Length in bytes of the longest prefix in the table with at most ``budget`` tokens."""
    # A longer prefix can have fewer tokens, so all entries are looked at.
    fitting = F.transform(word_tokens, lambda n, i: F.when(n <= budget, F.get(F.col(word_ends), i)))
    return F.coalesce(F.array_max(fitting), F.lit(0)).cast("long")


def token_report(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds ``limit``, and where to cut it to fit."""
    table = prefix_counts(docs, tokenizer_path)
    n_tokens = total_tokens()
    return table.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"),
                        (n_tokens > limit).alias("over_limit"),
                        F.when(n_tokens <= limit, F.col("n_bytes")).otherwise(bytes_within(limit))
                        .alias("bytes_within_limit"))


def count_corpus(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The report over ``documents``, by default with the word tokenizer in TOKENIZER_DIR."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path)
