"""Operators across documents, pages and vectors against brute force."""

import base64
import hashlib
import random
import tempfile
from collections import defaultdict

import numpy as np

from auditlens.llm import jaccard_join, substring_dedup, vector_search, warc
from auditlens.llm.components import components

SCHEMA = "doc_id long, text string, class string"


def documents(seed, n=160):
    """Made-up texts: near copies at many distances, exact copies, shared passages, odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 5)))
    originals = [[word() for _ in range(rnd.choice([3, 5, 6, 9, 30, 120]))] for _ in range(12)]
    shared = " ".join(word() for _ in range(25))
    texts = []
    for _ in range(n):
        words = list(rnd.choice(originals))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 4])):
            words[rnd.randrange(len(words))] = word()
        texts.append(" ".join(words) + (f" {shared}" if rnd.random() < 0.2 else ""))
    rows = [(i * 3, t, "c") for i, t in enumerate(texts)]
    return [*rows, rows[5], (1001, None, "c"), (1002, "", "c"), (1003, " \n ", "c"), (1004, "z" * 500, "c"), (1005, "z" * 400, "c")]


def test_near_duplicates_equal_brute_force(spark):
    rows = documents(1)
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    lead = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    lead[a] = lead[b] = min(lead[a], lead[b])
        if all(lead[lead[i]] == lead[i] for i in lead):
            break
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = jaccard_join.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), lead[i]) for i, s in sets.items()}
    kept = [r.doc_id for r in jaccard_join.one_of_each(docs).collect()]
    assert sorted(kept) == sorted(i for i in lead if lead[i] == i)


def test_texts_under_one_id_are_judged_each_by_itself(spark):
    text = lambda name, *changed: " ".join(f"{name}{i}" + "x" * (i in changed) for i in range(60))
    rows = [(3, text("a"), "c"), (5, text("a", 59), "c"), (5, text("b"), "c"), (5, text("d"), "c"), (5, text("d"), "c"),
            (5, text("d", 0), "c"), (5, "", "c"), (6, text("e"), "c"), (7, text("b", 0), "c"), (None, text("a"), "c")]
    kept = [(r.doc_id, r.text[:1], r["class"]) for r in jaccard_join.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(kept, key=str) == sorted([(3, "a", "c"), (5, "b", "c"), (5, "d", "c"), (5, "", "c"), (6, "e", "c"),
                                            (None, "a", "c")], key=str)


def test_a_text_without_an_id_passes_links_on(spark):
    text = lambda *changed: " ".join(f"w{i}" + "x" * (i in changed) for i in range(80))
    # Ten shingles apart each way: the outer two are linked through the middle one alone.
    rows = [(4, text(0, 5), "c"), (None, text(), "c"), (9, text(70, 79), "c"), (2, text(40, 45, 50, 55), "c")]
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {4: 4, None: 4, 9: 4, 2: 2}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_substring_removal_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 9000)
    rows = documents(2)
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    docs = spark.createDataFrame([*rows, (None, rows[0][1], "c")], SCHEMA).repartition(4)
    got = substring_dedup.remove_repeats(docs).collect()
    assert len(got) == len(rows) + 1
    texts = {i: (t or "").encode() for i, t, _ in rows}
    for r in got:
        data = rows[0][1].encode() if r.doc_id is None else texts[r.doc_id]
        gone = set()
        for at in range(len(data) - 49 if r.doc_id is not None else 0):
            if first[data[at:at + 50]] < r.doc_id:
                gone.update(range(at, at + 50))
        assert bytes(r.kept) == bytes(c for at, c in enumerate(data) if at not in gone)
        assert {x for s in r.removed for x in range(s.start, s.end)} == gone


def test_archives_round_trip(spark):
    html = ["<p>ä</p>", "same", "same", None, "", "x" * 9000, "same"]
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", h, i) for i, h in enumerate(html)] + [(None, None, "same", 0)],
                                  "page_id long, url string, html string, digest int")
    folder = f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archives"
    manifest = warc.write_archives(pages, folder, roll_bytes=300)
    got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    assert manifest.count() > 1 and manifest.agg({"records": "sum"}).first()[0] == len(got) == len(html) + 1
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, full = (h or "").encode(), last[h or ""] == i
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if full else ("revisit", last[h or ""]))
        assert got[i].payload == (data if full else None)
    assert got[None].record_type == "response"


def test_archives_keep_every_payload_of_a_repeated_page_id(spark):
    pages = spark.createDataFrame([(5, "u", "A"), (5, "u", "B"), (9, "u", "A"), (9, "u", "C"), (12, "u", "C")],
                                  "page_id long, url string, html string")
    folder = f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/archives"
    got = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    digest = lambda html: warc.base32_sha1(html.encode())
    assert {(r.page_id, r.payload_digest, r.refers_to, r.payload and bytes(r.payload)) for r in got} == {
        (5, digest("A"), 9, None), (5, digest("B"), None, b"B"), (9, digest("A"), None, b"A"),
        (9, digest("C"), 12, None), (12, digest("C"), None, b"C")}
    assert len(got) == 5


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(20, 16))
    x = centres[rnd.integers(0, 20, 1500)] + 0.3 * rnd.normal(size=(1500, 16))
    x[700:900] = x[700]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (2200, [1.0, 2.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    index = vector_search.build_index(vectors, 5, shard_vectors=500).checkpoint()
    assert index.count() >= 3
    found = defaultdict(list)
    for r in vector_search.search(index, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = (unit @ unit[q]).round(12)
        want = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:5]
        hits += len({i for i, _ in found[q]} & set(want))
        assert np.allclose([s for _, s in found[q]], [unit[i] @ unit[q] for i, _ in found[q]])
    assert hits >= 0.9 * 30 * 5 and set(found) == set(range(0, 1500, 50))
    assert [i for i, _ in found[750]] == [700, 701, 702, 703, 704]
