"""Byte-level BPE encoding and decoding through a serialised sentencepiece model.

The vocabulary is a rank file: one base64 token and its rank per line.  The
sentencepiece model is written straight from it: every byte becomes one
printable character, every token a piece scored by its negative rank, so the
best-scored merge is the lowest-ranked one, and normalisation is the identity.
Texts are cut into pre-tokens by the split pattern, each pre-token is encoded
on its own, and decoding maps ids back to token bytes.

Token ids travel as little-endian unsigned 32-bit integers packed in one
binary column, the layout that training loaders memory-map.
"""

from __future__ import annotations

import base64
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import map_texts, per_worker

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words and pre-tokens kept per worker; the store starts afresh beyond it.
CACHED_PRETOKENS = 1_000_000
# Byte b is written as the character 0x100 + b: a letter, never white space.
_FIRST_CHAR = np.uint16(0x100)


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a rank file (a small, fixed-size vocabulary)."""
    tokens: dict[int, bytes] = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                tokens[int(rank)] = base64.b64decode(token)
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [tokens[r] for r in range(len(tokens))]


def _as_chars(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + _FIRST_CHAR).tobytes().decode("utf-16-le")


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised model: pieces by rank, then the unknown piece it requires."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [(_as_chars(t), -float(rank), normal) for rank, t in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, unknown))
    body = b"".join(_message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score)
                             + _number(3, kind)) for text, score, kind in pieces)
    trainer = _number(3, bpe) + _number(40, len(tokens))
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return body + _message(2, trainer) + _message(3, normalizer)


class Encoder:
    """Encodes texts to packed ids; one per worker."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self._split = regex.compile(pattern).findall
        self._loose_space = re.compile(r"^ |\s | \s| $").search
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._whole = {}
        for rank, token in enumerate(tokens):
            try:
                text = token.decode()
            except UnicodeDecodeError:
                continue  # a fragment of a character never is a whole pre-token
            # The pattern cuts through some tokens, such as 'S, which no text has then.
            if self._split(text) == [text]:
                self._whole[text] = struct.pack("<I", rank)
        self._known = dict(self._whole)

    def encode(self, text: str) -> bytes:
        # A single space after a visible character always opens a pre-token, so
        # plain running text can be looked up word by word.
        if not self._loose_space(text):
            first, *rest = text.split(" ")
            chunks = [first, *map(" ".__add__, rest)]
        else:
            chunks = self._split(text)
        try:
            return b"".join(map(self._known.__getitem__, chunks))
        except KeyError:
            return b"".join(map(self._with(set(chunks)).__getitem__, chunks))

    def _with(self, chunks: set[str]) -> dict[str, bytes]:
        """The store, after adding the given chunks to it."""
        if len(self._known) + len(chunks) > CACHED_PRETOKENS:
            self._known = dict(self._whole)
        known = self._known
        parts = {c: self._split(c) for c in chunks if c not in known}
        new = [t for t in {t for pretokens in parts.values() for t in pretokens} if t not in known]
        raw = [t.encode() for t in new]
        chars, at, words = _as_chars(b"".join(raw)), 0, []
        for t in raw:
            words.append(chars[at:at + len(t)])
            at += len(t)
        for t, ids in zip(new, self._pieces.encode(words, num_threads=1)):
            known[t] = struct.pack(f"<{len(ids)}I", *ids)
        for c, pretokens in parts.items():
            if c not in known:
                known[c] = b"".join(map(known.__getitem__, pretokens))
        return known


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, token_ids (packed), n_tokens for every document; needs doc_id and text.

    A null or empty text has no tokens.  Repeated rows and null ids are kept
    as they come; an empty table gives an empty result.
    """
    tokens = read_ranks(ranks_path)
    vocabulary = docs.sparkSession.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    key = f"bpe-{hash((tuple(tokens), pattern))}"

    def start():
        encoder = per_worker(key, lambda: Encoder(*vocabulary.value, pattern))

        def step(ids: pa.Array, texts: pa.Array) -> dict:
            packed = [encoder.encode(t) for t in texts.to_pylist()]
            return {"doc_id": ids, "token_ids": pa.array(packed, pa.binary()),
                    "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64())}
        return step

    return map_texts(docs, start, "doc_id long, token_ids binary, n_tokens long")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and text_bytes: the bytes that the packed ids stand for.

    The bytes of a whole encoded text are its UTF-8 form again; a slice of
    ids may begin or end inside a character.  Null ids give empty bytes.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        token = vocabulary.value.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                packed = [p or b"" for p in part.column(1).to_pylist()]
                texts = [b"".join(map(token, memoryview(p).cast("I"))) for p in packed]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "token_ids": pa.array(packed, pa.binary()),
                    "n_tokens": part.column(2), "text_bytes": pa.array(texts, pa.binary())})

    return (encoded.select("doc_id", "token_ids", "n_tokens")
            .mapInArrow(run, "doc_id long, token_ids binary, n_tokens long, text_bytes binary"))


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    decoded = decode_ids(encode_texts(documents, ranks_path), ranks_path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text_bytes", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_corpus(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The round trip over the whole ``documents`` table of a folder."""
    ranks_path = ranks_path or default_ranks()
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_path)
