"""Removal of passages that repeat across documents, exact to the byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts in
a document with a smaller doc_id.  Finding those strings means sorting all
suffixes of the corpus to that depth, which is done blockwise: suffixes are
dealt to buckets, and one bucket is sorted at a time, in bounded memory.

* A suffix's bucket follows from the smallest hash among the short byte
  strings at its head, so equal suffixes meet, and neighbours usually share a
  bucket and travel as one piece of text.
* A bucket is sorted in blocks, again by that hash, so that memory is bounded.
* Inside a block, equal pieces are settled at once.  Suffixes of the others
  are sorted by their first 24 bytes, and only ties between documents go on.
  Those are told apart by difference-cover ranks: positions 0, 1 and 3 modulo 7 are
  ranked by their next 43 bytes through doubling.  Any two suffixes have a
  common small shift at which both are ranked, so a tie of any length is
  resolved by two ranks and seven loose bytes.

Texts are packed with zstandard whenever they are shuffled.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.arrow_text import slices, utf8
from auditlens.llm.hashing import mix, piece_hashes, running_sums

LENGTH = 50
ANCHOR_BYTES = 10
SLICE_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20  # text of the corpus per bucket; its pieces overlap and take about four times that
BUCKET_BLOCKS = 24      # sorted one after the other, as sorting takes some seventy times the text
GROUP_BYTES = 12 << 20
_PERIOD, _COVER, _RANKED = 7, (0, 1, 3), 43
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
SPAN = np.dtype([("doc", "<i8"), ("text", "<u4"), ("start", "<u4"), ("end", "<u4")])


def _pack(value) -> tuple[bytes, int]:
    raw = pickle.dumps(value, protocol=5)
    return pa.Codec("zstd", compression_level=6).compress(raw, asbytes=True), len(raw)


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same non-negative numbers in the narrowest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _steps(rising: np.ndarray) -> np.ndarray:
    """Rising numbers as differences; ``np.cumsum`` restores them."""
    return _small(np.diff(rising, prepend=0))


def _unpack(packed, size: int):
    return pickle.loads(pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True))


def text_codes(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A short code per text; with doc_id it tells rows with the same id apart."""
    return (piece_hashes(sums, offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)


def pieces(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """start, end and anchor of runs of suffixes that share their smallest anchor hash."""
    n, spread = len(sums) - 1, length - ANCHOR_BYTES + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(n - ANCHOR_BYTES + 1)
    least = (piece_hashes(sums, at, at + ANCHOR_BYTES) & _HIGH) | at.astype(np.uint64)
    width = 1
    while width * 2 <= spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < spread:
        least = np.minimum(least[:width - spread], least[spread - width:])
    change = np.zeros(n + 2, np.int32)
    whole = np.diff(offsets) >= length
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - length + 1, -1)
    inside = np.cumsum(change)[:len(least)] > 0
    inside_before = np.concatenate(([False], inside[:-1]))
    # Where one text's last suffix is followed by the next text's first, a new run opens.
    opens = inside & (~inside_before | np.concatenate(([True], least[1:] != least[:-1])))
    stops = np.flatnonzero(np.concatenate((opens | ~inside, [True])))
    start = np.flatnonzero(opens)
    last = stops[np.searchsorted(stops, start, side="right")] - 1
    return start, last + length, (least[start] & _LOW).astype(np.int64)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Spans with overlapping and touching ones of a document made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["text"], spans["doc"]))]
    same = (spans["doc"][1:] == spans["doc"][:-1]) & (spans["text"][1:] == spans["text"][:-1])
    row = np.concatenate(([0], np.cumsum(~same)))
    reach = np.maximum.accumulate(spans["end"].astype(np.int64) + (row << 32)) - (row << 32)
    opens = np.concatenate(([True], ~same | (spans["start"][1:] > reach[:-1])))
    out = spans[opens]
    out["end"] = reach[np.concatenate((np.flatnonzero(opens)[1:] - 1, [len(spans) - 1]))]
    return out


def _spans(doc, text, start, end) -> np.ndarray:
    out = np.empty(len(doc), SPAN)
    out["doc"], out["text"], out["start"], out["end"] = doc, text, start, end
    return out


def _gather(raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given pieces of a buffer, one after the other."""
    before = np.cumsum(length) - length
    return raw[np.arange(int(length.sum())) + np.repeat(start - before, length)]


def smallest_owner(raw: np.ndarray, suffixes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Per suffix, the smallest owner of an equal one, to a depth of ``length`` = 50 bytes."""
    assert _RANKED + _PERIOD == length
    word = np.concatenate((raw, np.zeros(64, np.uint8))).astype(np.uint64)
    for bytes_ in (1, 2, 4):
        word = word[:-bytes_] | word[bytes_:] << np.uint64(8 * bytes_)
    least = owner.copy()
    head = mix(mix(word[suffixes]) + word[suffixes + 8]) + word[suffixes + 16]
    order = np.argsort(head)
    opens = np.flatnonzero(np.concatenate(([True], head[order][1:] != head[order][:-1]))[:len(order)])
    if not len(opens):
        return least
    shared = np.minimum.reduceat(owner[order], opens) != np.maximum.reduceat(owner[order], opens)
    tied = np.sort(order[np.repeat(shared, np.diff(opens, append=len(order)))])
    least[tied] = _settle_ties(word, suffixes[tied], owner[tied], length)
    return least


def _settle_ties(word: np.ndarray, suffixes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """``smallest_owner`` of suffixes with equal heads, by difference-cover ranks of the text they span."""
    near = np.zeros(len(word), np.int32)
    near[suffixes] += 1
    near[suffixes + length] -= 1
    sample = np.flatnonzero(np.cumsum(near) > 0)
    sample = sample[np.isin(sample % _PERIOD, _COVER)]
    rank = np.zeros(len(word), np.int64)
    rank[sample] = np.unique(word[sample], return_inverse=True)[1]
    for step in (7, 14, 14):
        pair = rank[sample] << 32 | rank[np.minimum(sample + step, len(rank) - 1)]
        rank[sample] = np.unique(pair, return_inverse=True)[1]
    least = owner.copy()
    for shift in range(_PERIOD):
        here = np.flatnonzero(np.isin((suffixes + shift) % _PERIOD, _COVER))
        at = suffixes[here]
        head = word[at] & np.uint64((1 << 8 * shift) - 1)
        loose = head | (word[at + length - 8] >> np.uint64(8 * (1 + shift))) << np.uint64(8 * shift)
        tie = rank[at + shift]
        order = np.lexsort((loose, tie))
        if not len(order):
            continue
        opens = np.concatenate(([True], (tie[order][1:] != tie[order][:-1]) | (loose[order][1:] != loose[order][:-1])))
        low = np.minimum.reduceat(owner[here][order], np.flatnonzero(opens))
        found = here[order]
        least[found] = np.minimum(least[found], low[np.cumsum(opens) - 1])
    return least


def _first_of(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the smallest doc with its key; and the row that stands for the key."""
    order = np.lexsort((doc, key))
    opens = np.concatenate(([True], key[order][1:] != key[order][:-1])) if len(key) else np.zeros(0, bool)
    lead = order[np.flatnonzero(opens)]
    back = np.empty(len(key), np.int64)
    back[order] = lead[np.cumsum(opens) - 1] if len(key) else 0
    return doc[back], back


def repeated_spans(docs: DataFrame, buckets: int, groups: int, length: int = LENGTH) -> DataFrame:
    """group, spans: the removable spans of documents, packed by group of documents."""
    def cut(batches):
        for batch in batches:
            for ids, texts in slices(batch, SLICE_BYTES):
                known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
                ids, texts = ids.take(pa.array(known)), texts.take(pa.array(known))
                raw, offsets = utf8(texts)
                sums = running_sums(raw)
                doc, code = ids.to_numpy(), text_codes(sums, offsets)
                start, end, anchor = pieces(sums, offsets, length)
                row = np.searchsorted(offsets, start, side="right") - 1
                first, lead = _first_of(piece_hashes(sums, start, end), doc[row])
                # Copies of a piece inside the slice are settled here and do not travel.
                settled = doc[row] > first
                done = merged_spans(_spans(doc[row][settled], code[row][settled], (start - offsets[row])[settled],
                                           (end - offsets[row])[settled]))
                place = piece_hashes(sums, anchor, anchor + ANCHOR_BYTES)
                bucket = (place % np.uint64(buckets)).astype(np.int64)
                block = (place // np.uint64(buckets) % np.uint64(BUCKET_BLOCKS)).astype(np.uint8)
                sent = np.flatnonzero(~settled)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                edges = np.searchsorted(bucket[sent], np.arange(buckets + 1))
                share = done["doc"] % buckets
                used = np.union1d(np.flatnonzero(np.diff(edges)), share)
                out = []
                for b in used.tolist():
                    p = sent[edges[b]:edges[b + 1]]
                    rows, where = np.unique(row[p], return_inverse=True)
                    size = end[p] - start[p]
                    out.append(_pack((doc[rows], code[rows], offsets[rows], _steps(where), _steps(start[p]),
                                      _small(size - length), _small(anchor[p] - start[p]),
                                      _gather(raw, start[p], size), block[p], done[share == b])))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(used, pa.int32()), "packed": pa.array([x for x, _ in out], pa.binary()),
                    "size": pa.array([n for _, n in out], pa.int64())})

    def sort_bucket(table: pa.Table) -> pa.Table:
        parts = [_unpack(p, n) for p, n in zip(table["packed"].to_pylist(), table["size"].to_pylist())]
        rows = [np.cumsum(p[3], dtype=np.int64) for p in parts]
        doc, code = (np.concatenate([p[i][r] for p, r in zip(parts, rows)]) for i in (0, 1))
        start = np.concatenate([np.cumsum(p[4], dtype=np.int64) - p[2][r] for p, r in zip(parts, rows)])
        size = np.concatenate([p[5] for p in parts]).astype(np.int64) + length
        anchor = np.concatenate([p[6] for p in parts]).astype(np.int64)
        raw, block = (np.concatenate([p[i] for p in parts]) for i in (7, 8))
        done = [p[9] for p in parts]
        del parts, rows
        at = np.cumsum(size) - size
        for b in range(BUCKET_BLOCKS):
            own = np.flatnonzero(block == b)
            done += sort_block(doc[own], code[own], start[own], size[own], anchor[own], _gather(raw, at[own], size[own]))
        found = merged_spans(np.concatenate(done))
        group = found["doc"] % groups
        found = found[np.argsort(group, kind="stable")]
        edges = np.searchsorted(np.sort(group), np.arange(groups + 1))
        used = np.flatnonzero(np.diff(edges))
        packed = [_pack(found[edges[g]:edges[g + 1]]) for g in used]
        return pa.table({"group": pa.array(used, pa.int32()), "packed": pa.array([x for x, _ in packed], pa.binary()),
                         "size": pa.array([n for _, n in packed], pa.int64())})

    def sort_block(doc, code, start, size, anchor, raw) -> list[np.ndarray]:
        at = np.cumsum(size) - size
        sums = running_sums(raw)
        first, lead = _first_of(piece_hashes(sums, at, at + size), doc)
        anchors = piece_hashes(sums, at + anchor, at + anchor + ANCHOR_BYTES)
        del sums
        equal = doc > first
        spans = [_spans(doc[equal], code[equal], start[equal], (start + size)[equal])]
        # Different pieces with the same anchor may still share suffixes.
        stands = np.flatnonzero(lead == np.arange(len(lead)))
        _, kind, count = np.unique(anchors[stands], return_inverse=True, return_counts=True)
        stands = stands[count[kind] > 1]
        if len(stands):
            text = _gather(raw, at[stands], size[stands])
            suffix_count = size[stands] - length + 1
            place = np.cumsum(size[stands]) - size[stands]
            piece = np.repeat(np.arange(len(stands)), suffix_count)
            shift = np.arange(len(piece)) - np.repeat(np.cumsum(suffix_count) - suffix_count, suffix_count)
            owner = doc[stands][piece]
            gone = smallest_owner(text, place[piece] + shift, owner, length) < owner
            # Every occurrence of a piece in its smallest document gets the piece's verdict.
            opens = gone & np.concatenate(([True], ~gone[:-1] | (piece[1:] != piece[:-1])))
            closes = gone & np.concatenate((~gone[1:] | (piece[1:] != piece[:-1]), [True]))
            run, low, high = piece[opens], shift[opens], shift[closes] + length
            slot = np.full(len(doc), -1)
            slot[stands] = np.arange(len(stands))
            rows = np.flatnonzero(~equal & (slot[lead] >= 0))
            runs = np.searchsorted(run, np.arange(len(stands) + 1))
            many = np.diff(runs)[slot[lead[rows]]]
            each = np.repeat(rows, many)
            which = np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many) + runs[slot[lead[each]]]
            spans.append(_spans(doc[each], code[each], start[each] + low[which], start[each] + high[which]))
        return spans

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "bucket int, packed binary, size long")
            .groupBy("bucket").applyInArrow(sort_bucket, "group int, packed binary, size long"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed array<struct<start,end>> (bytes), kept binary, for every document.

    Strings are judged on the input.  A null text is empty; a document without
    doc_id has no place in the order, so it is kept whole and removes nothing.
    Rows that share a doc_id never remove bytes from each other.  ``kept``
    may begin or end inside a character.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    spans = repeated_spans(docs, 1 + total // BUCKET_BYTES, groups, length).checkpoint()

    def pack(batches):
        for batch in batches:
            for ids, texts in slices(batch):
                share = np.nan_to_num(ids.to_numpy(zero_copy_only=False).astype(float), nan=0).astype(np.int64) \
                    if ids.null_count else ids.to_numpy()
                share = share % groups
                used = np.unique(share)
                out = [_pack((ids.filter(pa.array(share == g)).to_pylist(),
                              texts.filter(pa.array(share == g)).to_pylist())) for g in used]
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array(used, pa.int32()), "packed": pa.array([x for x, _ in out], pa.binary()),
                    "size": pa.array([n for _, n in out], pa.int64())})

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = [_unpack(p, n) for p, n in zip(found["packed"].to_pylist(), found["size"].to_pylist())]
        spans = merged_spans(np.concatenate([np.zeros(0, SPAN), *spans]))
        by_row: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for doc, code, start, end in spans.tolist():
            by_row.setdefault((doc, code), []).append((start, end))
        ids, sizes, removed, kept = [], [], [], []
        for packed, n in zip(texts["packed"].to_pylist(), texts["size"].to_pylist()):
            doc_ids, rows = _unpack(packed, n)
            raw, offsets = utf8(pa.array(rows, pa.large_string()))
            codes, data = text_codes(running_sums(raw), offsets).tolist(), raw.tobytes()
            for doc, code, begin, stop in zip(doc_ids, codes, offsets[:-1].tolist(), offsets[1:].tolist()):
                gone, parts, at = by_row.get((doc, code), []), [], begin
                for start, end in gone:
                    parts.append(data[at:begin + start])
                    at = begin + end
                ids.append(doc)
                sizes.append(stop - begin)
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join([*parts, data[at:stop]]))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                         "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})

    packed = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(pack, "group int, packed binary, size long"))
    return packed.groupBy("group").cogroup(spans.groupBy("group")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs, and a digest of what is left."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the whole ``documents`` table of a folder."""
    return repeat_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
