"""Per-text operators against their libraries, plain patterns and brute force."""

import base64
import hashlib
import os
import random
import re

import pytest
import tiktoken
from tokenizers import Tokenizer

from auditlens.llm import byte_bpe, decontaminate, licenses, personal_data, token_counts, toxicity

ODD = ["", " ", "\n\n  \t x", "a  b c 　d", "Ünïcödé 😀😀 123456½", "x'll 'S", "é ́ İ Σς", "a" * 3000,
       "<|endoftext|>a<|startoftext|> b", "漢字かな हिन्दी", None]


def frame(spark, texts):
    """Documents with a repeated row, a null id and columns whose names clash with results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "lonely text", "x", 1)],
                                 "doc_id long, text string, n_tokens string, spans int")


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_rank_library_and_round_trips(spark):
    path = os.path.join(folder(), "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = frame(spark, ODD)
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    texts = dict(enumerate(ODD)) | {None: "lonely text"}
    assert len(got) == len(ODD) + 2
    for r in got:
        text = texts[r.doc_id] or ""
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == library.encode_ordinary(text)
        assert bytes(r.text_bytes) == text.encode() and r.n_tokens == len(r.token_ids) // 4
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_tokens_that_the_pattern_splits_are_never_used_whole():
    path = os.path.join(folder(), "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    encoder = byte_bpe.Encoder(tokens, byte_bpe.sentencepiece_model(tokens))
    rnd = random.Random(9)
    parts = ["'S", "'RE", "'s", "'", "T", "ab", " ", "  ", "\n", "1", "é", "漢", ".", "\t", "\xa0", "'M x", "D"]
    for text in ["'S", "'T", "'M", "'D", "'RE", *("".join(rnd.choices(parts, k=rnd.randint(1, 9))) for _ in range(20_000))]:
        assert list(memoryview(encoder.encode(text)).cast("I")) == library.encode_ordinary(text), text


def test_addresses_with_thousands_of_zeros(spark):
    zeros = "0" * 5000
    found = {r.doc_id: r for r in personal_data.personal_data_report(frame(spark, [f"x {zeros}.1.1.1 y", f"{zeros}7.1.0.1", f"{zeros}256.1.1.1", "9" * 6000 + ".1.1.1"])).collect()}
    assert [found[i].n_ip for i in range(4)] == [1, 1, 0, 0]


def test_prefix_counts_equal_the_tokenizer_at_every_word_end(spark):
    path = os.path.join(folder(), "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False))
    for r in token_counts.prefix_counts(frame(spark, ODD), path).collect():
        text = ("lonely text" if r.doc_id is None else ODD[r.doc_id]) or ""
        assert (r.word_tokens[-1] if r.word_tokens else 0) == count(text)
        for end, n in zip(r.word_ends, r.word_tokens):
            assert count(text.encode()[:end].decode()) == n
    cut = {r.doc_id: r for r in token_counts.token_report(frame(spark, ["one two three", None]), path, limit=2).collect()}
    assert cut[0].over_limit and cut[0].bytes_within_limit == len("one two") and not cut[1].over_limit


def test_texts_without_spaces_are_cut_at_an_exact_prefix(spark):
    path = os.path.join(folder(), "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False))
    rnd = random.Random(3)
    # Made-up runs of letters and signs.
    texts = ["漢字かな交じり文の長い行です" * 6, "".join(rnd.choice("etaoinshrdlu") for _ in range(400)), "ab,cd;" * 30,
             "".join(rnd.choice("ภาษาไทยกขค") for _ in range(150)), "!?-=" * 60]
    for r in token_counts.prefix_counts(frame(spark, texts), path).where("doc_id is not null").collect():
        data = texts[r.doc_id].encode()
        assert [count(data[:end].decode()) for end in r.word_ends] == r.word_tokens
    for r in token_counts.token_report(frame(spark, texts), path, limit=20).where("doc_id is not null").collect():
        text = texts[r.doc_id]
        assert r.bytes_within_limit == max(len(text[:n].encode()) for n in range(len(text)) if count(text[:n]) <= 20)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, *m.span()


def test_personal_data_keeps_every_plain_match(spark):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.example.org, x@y@z.io.", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+49 (0) 30 1234567 +1 2", "ftp://user:secret@host/x", "IBAN: DE89 3704 0044 0532 0130 00.", "é" * 9 + "q@w.de", None, ""]
    rows = {r.doc_id: r for r in personal_data.personal_data_report(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        base = list(plain_spans(text or ""))
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert rows[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert rows[i].n_card == sum(k == "card" for k, *_ in base)
    assert rows[4].spans == "login:6:17" and rows[5].spans.startswith("account:6:")
    clean = personal_data.redact_documents(frame(spark, texts)).where("doc_id = 6").first().text
    assert clean == "é" * 9 + "[EMAIL]"


@pytest.mark.parametrize("text, kind, number", [
    # Made-up or published sample numbers.
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFF", "account", "DE89 3704 0044 0532 0130 00"),
    ("IBAN of the account to pay to: GB29NWBK60161331926819 THANKS", "account", "GB29NWBK60161331926819"),
    ("ibanfr14-2004-1010-0505-0001-3m02-606 x", "account", "fr14-2004-1010-0505-0001-3m02-606"),
    ("İİ iBaN DE89370400440532013000", "account", "DE89370400440532013000"),
    ("DE89 3704 0044 0532 0130 01", None, None), ("AT16 PERSONS WERE IN THE LARGE ROOM", None, None),
    ("Social Security Number: 123-45-6789.", "ssn", "123-45-6789"), ("SSN 000-45-6789", None, None),
    ("Passport No. C01X00T47", "passport", "C01X00T47"), ("passport control 2024", None, None),
    ("Steuer-ID: 86 095 742 719", "tax_id", "86 095 742 719"), ("Steuer-ID: 86 095 742 718", None, None),
    ("National Insurance number is QQ 12 34 56 C, or AB 12 34 56 C", None, None),
    ("National Insurance number is AB 12 34 56 C", "insurance", "AB 12 34 56 C")])
def test_accounts_and_identity_numbers(text, kind, number):
    found = [(k, text[a:b]) for k, a, b in personal_data.find_personal_data(text, personal_data._automaton())
             if k not in personal_data.BASE_KINDS]
    assert found == ([(kind, number)] if kind else [])


def test_benchmark_hits_equal_brute_force_in_one_or_many_groups(spark):
    word = lambda i: f"w{i}"
    long_item = " ".join(map(word, range(14)))
    items = spark.createDataFrame([(1, long_item), (2, "Short, ITEM"), (3, ""), (4, None), (5, long_item)], "item_id int, text string")
    texts = ["x " + long_item.upper().replace(" ", " - ") + " y", "a short item!", " ".join(map(word, range(9))), None, ""]
    for group_bytes in (1 << 20, 40):
        got = {r.doc_id: r for r in decontaminate.benchmark_hits(frame(spark, texts), items, group_bytes=group_bytes).collect()}
        assert [(w.first, w.end) for w in got[0].hit_words] == [(1, 15)] and got[0].item_ids == ["1", "5"]
        start, end = got[0].hit_bytes[0]
        assert texts[0].encode()[start:end].decode() == texts[0][2:-2]
        assert [(w.first, w.end) for w in got[1].hit_words] == [(1, 3)] and got[1].item_ids == ["2"]
        assert not got[2].hit_words and not got[3].hit_words and got[4].n_words == 0
    assert {r.doc_id for r in decontaminate.without_benchmark(frame(spark, texts), items).collect()} == {2, 3, 4, None}


def test_a_large_benchmark_gives_the_same_hits_in_groups(spark):
    """Made-up items and documents against a plain search, with one automaton and with many."""
    rnd = random.Random(4)
    words = lambda n: [rnd.choice("abcdefg") + rnd.choice("xyz") for _ in range(n)]
    items = {f"i{k}": words(rnd.choice([3, 10, 14, 30])) for k in range(40)}
    texts = []
    for _ in range(60):
        source = rnd.choice(list(items.values()))
        at = rnd.randrange(len(source))
        texts.append(" ".join([*words(20), *source[at:at + rnd.randint(3, 30)], *words(5)]))
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = text.split(), set(), set()
        for item, w in items.items():
            for a in range(max(1, len(w) - 9)):
                part = w[a:a + 10]
                for b in range(len(own) - len(part) + 1):
                    if own[b:b + len(part)] == part:
                        hit |= set(range(b, b + len(part)))
                        found.add(item)
        want[i] = (len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string")
    for size in (1 << 19, 300):
        got = decontaminate.benchmark_hits(docs, table, group_bytes=size).collect()
        assert {r.doc_id: (sum(s.end - s.first for s in r.hit_words), r.item_ids) for r in got} == want
        kept = decontaminate.without_benchmark(docs, table, group_bytes=size).collect()
        assert {r.doc_id for r in kept} == {i for i, (n, _) in want.items() if not n}
    assert 0 < len(kept) < len(texts)


def test_licence_notices(spark):
    filler = " ".join(f"word{i}" for i in range(40))
    texts = [f"{filler} Released under the MIT License. {filler}", f"{filler}. Licensed under the Apache License,\nVersion 2.0",
             f"{filler} released the license", None, "", "two words"]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "Apache-2.0")}


def test_licences_are_told_from_their_relatives(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or"
    opening, binary, endorse = licenses._BSD, licenses._BINARY, licenses._ENDORSE
    cases = [("licensed under the GNU General Public License, version 2", "GPL-2.0"), (gnu.format("", 2), "GPL-2.0"),
             (gnu.format("Lesser ", 2.1), "LGPL-2.1"), (gnu.format("Affero ", 3), "AGPL-3.0"),
             ("subject to the terms of the Mozilla Public License, v. 1.1", "MPL-1.1"), (f"{opening}. {binary}.", "BSD-2-Clause"),
             (f"{opening}. {binary}. May not be {endorse}.", "BSD-3-Clause"), (opening, "LicenseRef-BSD"),
             ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
             ("Licensed under the Apache License, Version 1.1", None), ("dedicated under CC0 1.0 Universal", "CC0-1.0")]
    filler = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{filler} {t}. {filler}") for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
    assert got == [(i, name) for i, (_, name) in enumerate(cases) if name]


def word_triples(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return set(zip(words, words[1:], words[2:]))


def test_whole_licence_texts_equal_an_exact_containment_count(spark):
    rnd = random.Random(6)
    texts = {r.license: r for r in licenses.common_templates(spark).where("kind = 'text'").collect()}
    docs = []
    for r in texts.values():
        words = r.template.split(" ")
        for changed in (0, 0.03, 0.06, 0.2):  # from an exact copy to one well below the threshold
            copy = " ".join("other" if rnd.random() < changed else w for w in words)
            docs.append(f"file header {copy} int main")
        docs += [" ".join(words[:len(words) * part // 20]) for part in (10, 15, 17)]
    docs += ["\n".join(r.template for r in texts.values()), "the terms of the license " * 20_000, None, ""]
    plain = lambda t: " " + " ".join(w for w in re.split(r"[\W_]+", t.lower()) if w) + " "
    want = set()
    for i, text in enumerate(docs):
        held, all_words = word_triples(text or ""), plain(text or "")
        for name, r in texts.items():
            own = word_triples(r.template)
            if (len(own & held) >= 0.8 * len(own) and (not r.clause or plain(r.clause) in all_words)
                    and not (r.foreign and plain(r.foreign) in all_words)):
                want.add((i, name))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = licenses.find_licenses(table).where("kind = 'text'").collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    exact = {(7 * i, name) for i, name in enumerate(texts)}
    assert exact <= want and {n for i, n in want if i % 7 == 0 and i < 7 * len(texts)} == set(texts)
    assert sum(i % 7 == 0 and i < 7 * len(texts) for i, _ in want) == len(texts)  # no relative is named as well


def test_licences_from_a_given_table(spark):
    own = spark.createDataFrame([("Own-1", "notice", "you may copy this only on Sundays", "", ""), ("Short", "notice", "do it", "", ""),
                                 ("Null", "notice", None, "", "")], licenses.common_templates(spark).schema)
    docs = spark.createDataFrame([(1, "Note: you may copy this only on sundays."), (2, "Released under the MIT License"), (3, "do it")],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs, own).collect()] == [(1, "Own-1")]
    assert licenses.find_licenses(docs.limit(0)).count() == licenses.find_licenses(docs, own.limit(0)).count() == 0


def best_segments(scores):
    """Maximal segments by their definition: take the best one, then both sides of it."""
    if not scores or max(scores) <= 0:
        return []
    sums = [0]
    for s in scores:
        sums.append(sums[-1] + s)
    _, _, a, b = max((sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
    return best_segments(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in best_segments(scores[b:])]


@pytest.mark.parametrize("hits", [[(0, 3.5), (2, 2.25), (9, 1.5), (11, 4.125)], [(5, 0.5), (6, 0.75), (8, 0.6)], []])
def test_maximal_segments(hits):
    n = 14
    scores = [dict(hits).get(i, -1.0) for i in range(n)]
    assert [(a, b) for a, b, _ in toxicity.maximal_segments(hits)] == best_segments(scores)


def test_segments_of_random_words_equal_their_definition():
    rnd = random.Random(12)
    for _ in range(300):
        n = rnd.randint(1, 24)
        # Powers of two and a fraction keep all sums different.
        hits = [(i, rnd.choice([0.5, 1, 2, 4]) + 2.0 ** -(8 + i)) for i in range(n) if rnd.random() < 0.5]
        scores = [dict(hits).get(i, -1.0) for i in range(n)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(hits)] == best_segments(scores)


def test_a_hundred_thousand_toxic_words_are_scanned_in_linear_time():
    import time
    # Every word is a segment of its own, and each sum lies below the one before.
    hits = [(3 * i, 1.0) for i in range(100_000)]
    start = time.process_time()
    assert len(toxicity.maximal_segments(hits)) == len(hits)
    rising = [(3 * i, 1.0 + i / 50_000) for i in range(100_000)]
    toxicity.maximal_segments(rising)
    assert time.process_time() - start < 2


def test_only_passages_beyond_chance_are_reported():
    model = toxicity.ToxicityModel(scale=1.0)
    assert model.significant(99, [(0, 1, 7.5), (5, 9, 7.7)]) == [(5, 9, 7.7)]


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out and toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)
    none = toxicity.toxicity_report(frame(spark, ["", None]), labels.limit(0)).collect()
    assert len(none) == 4 and not any(r.predicted for r in none)


def test_sketches_keep_every_link_of_a_large_group(spark, monkeypatch):
    """Made-up variants of one text around the threshold, in groups above the small size and in several blocks."""
    import random
    from auditlens.llm import jaccard_join
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 20)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(90):
        words = list(base)
        for at in draw.sample(range(150), 3 + n % 4):
            words[at] = f"x{n}-{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    least = list(range(90))
    for _ in range(90):
        for i in range(90):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert len(set(least)) > 1 and got == dict(enumerate(least))
