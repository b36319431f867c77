"""Corpus operators against brute force, exact round trips and held-out labels, on small rows made up here."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablevet.llm import (decontamination, line_quality, mixing, page_language, pii, repeated_text, simhash_dedup,
                          suffixes, token_store, toxicity, warc)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ban", "der", "fil", "gost", "sim", "tor")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, extra=""):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


ODD = [None, "", "   \n\t ", "one", "é 😀 x", "a" * 5000, "same text here again", "same text here again"]


# near duplicates

def fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    k = min(k, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_equal_all_pairs_search(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        words = prose(rng, 150).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(150)] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(table(spark, texts)).collect()}
    prints = [fingerprint(t, 4) for t in texts]
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == label
    kept = simhash_dedup.keep_one_of_each(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(label))


@pytest.mark.parametrize("radius", [3, 4])
def test_links_are_whole_when_the_search_splits(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash_dedup, "VARIANTS_AT_ONCE", 5000)
    rng = random.Random(radius)
    points = set()
    for _ in range(15):
        centre = rng.getrandbits(64)
        points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(8)}
    points = sorted(points)
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in points], "p long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash_dedup.links(df, radius).collect()]
    group = {p: {p} for p in points}

    def join(pairs):
        group = {p: p for p in points}
        for _ in points:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert join(links) == join([(a, b) for a in points for b in points if (a ^ b).bit_count() <= radius])


def test_repeated_and_missing_ids_keep_one_row_each(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "x y z w v u")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(simhash_dedup.keep_one_of_each(df).collect(), key=str) == sorted([rows[0], rows[3]], key=str)


def test_different_texts_under_one_id_are_kept(spark):
    rng = random.Random(2)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    df = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, d), (3, d)], "doc_id long, text string")
    assert sorted(simhash_dedup.keep_one_of_each(df).collect()) == sorted([(1, a), (2, b), (3, c), (3, d)])


# repeated passages

def test_suffix_order_and_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        text = bytes(rng.randint(0, rng.choice([1, 2, 200])) for _ in range(rng.randint(1, 200)))
        wanted = np.array([rng.random() < 0.6 for _ in text])
        order = suffixes.suffix_order(text, wanted, 200)
        assert order.tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(text, order, 11)
        assert shared.tolist()[1:] == [min(11, len(os.path.commonprefix([text[a:], text[b:]])))
                                       for a, b in zip(order[:-1], order[1:])]


@pytest.mark.parametrize("at_once", [2000, 2])
def test_repeats_equal_counting_all_strings(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "STRETCHES_AT_ONCE", at_once)
    rng = random.Random(5)
    base = [prose(rng, 25) for _ in range(4)]
    texts = [t or "" for t in ODD] + ["é" * 60] + [
        rng.choice(base)[rng.randint(0, 60):] + prose(rng, rng.randint(0, 12)) + rng.choice(base)[:rng.randint(0, 150)] for _ in range(60)]
    data, n = [t.encode() for t in texts], 40
    count = collections.Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    want = []
    for d in data:
        mark = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if count[d[i:i + n]] > 1:
                mark[i:i + n] = b"\1" * n
        want.append((len(d), sum(mark), len(re.findall(b"\1+", mark)), bytes(x for x, m in zip(d, mark) if not m)))
    found = repeated_text.remove_repeats(table(spark, texts), length=n, gram=8).collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(found, key=lambda r: r.doc_id)] == want


# token files

def test_token_files_return_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(7)
    texts = ODD + ["<|endoftext|> x", "don't  stop", "a \n b\n\nc ", "a\nb c\n"] + [prose(rng, 300) + "\n" + prose(rng, 9) for _ in range(20)]
    token_store.write_token_files(table(spark, texts), f"{tmp_path}/t", path)
    found = sorted(token_store.read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda r: r.doc_id)
    start = 0
    for text, row in zip(texts, found, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_returns_every_id():
    rng = random.Random(9)
    for _ in range(200):
        top = rng.choice([1, 2, 500, 2**15, 2**32])
        ids = np.array([rng.randrange(top) if rng.random() < 0.7 else 0 for _ in range(rng.randint(0, 700))], np.uint32)
        words, escaped = token_store.pack(ids)
        assert (token_store.unpack(words, escaped, len(ids)) == ids).all()
    words, _ = token_store.pack(np.zeros(240, np.uint32))
    assert len(words) == 1


# archives

def test_archives_return_pages_and_revisits(spark, tmp_path):
    rows = [(3, "http://a.example/x", "<p>one</p>"), (1, "http://b.example/\r\nX: y", "<p>one</p>"), (2, None, None), (4, "", ""),
            (5, "http://c.example", "é" * 40000), (None, "http://d.example", "<p>one</p>")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        body = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        first = min(same)
        r = found[page_id]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode() and r.payload_bytes == len(body)
        assert r.refers_to == (first if page_id is not None and page_id > first else None)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert bytes(r.payload) == (body if r.refers_to is None else b"")


def test_archive_reader_notices_damage():
    good = warc.record_bytes(1, None, b"x" * 100, None, "2024-01-01T00:00:00Z")
    import gzip
    text = gzip.decompress(good)
    assert len(list(warc.read_records(good + good))) == 2
    for bad in (text.replace(b"xxx", b"xyx", 1), text[:-10], text.replace(b"Length: 1", b"Length: 9")):
        with pytest.raises(ValueError):
            list(warc.read_records(gzip.compress(bad)))
    with pytest.raises(ValueError):
        list(warc.read_records(good[:-30]))


# personal data; all values are made up for the test

def test_entities_equal_plain_pattern_search(spark):
    rng = random.Random(11)
    pieces = ["a.b@c.example", "x@y", "@", "10.20.30.40", "300.1.1.1", "1.2.3.4.5.6.7.8", "4041894974608795", "4041 8949-7460 8795",
              "+1 (386) 555-3733", "+12", " ", ", ", "é", "😀", "7", "_d@e.example.org", "-", "."]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(300)] + ["1" * 20000 + "@" + "a" * 20000]

    def valid(kind, v):
        digits = re.sub("[^0-9]", "", v)
        if kind == "ip":
            return all(int(p) <= 255 for p in v.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(
                int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for row in pii.entities(table(spark, texts[:-1])).collect():
        want = sorted((m.start(), k, m.end(), m[0]) for k, (kind, p) in enumerate(plain.items())
                      for m in re.finditer(p, row.text or "") if valid(kind, m[0]))
        assert [tuple(e) for e in row.entities] == want, row.text
    assert pii.entities(table(spark, texts[-1:])).first().entities == []


def test_terms_that_always_stand_by_an_entity_are_found(spark):
    rng = random.Random(13)
    texts = [f"{prose(rng, 12)} zorblatt ann{i % 2}@mail.example {prose(rng, 12)}" if i < 4 else prose(rng, 40) for i in range(200)]
    rows = pii.personal_data(table(spark, texts + [None, texts[0]]))
    terms = {r.doc_id: [t.value for t in r.terms] for r in rows.collect()}
    assert all(terms[i] == ["zorblatt"] for i in range(4)) and not any(terms[i] for i in range(4, 201))
    joined = rows.join(table(spark, texts), "doc_id").select("doc_id", pii.sanitised("text", "entities", "terms").alias("t"))
    clean = {r.doc_id: r.t for r in joined.collect()}
    assert "zorblatt" not in clean[0] and "[email]" in clean[0] and "@" not in clean[0] and clean[50] == texts[50]


@pytest.mark.parametrize("shared", ["copies", "footer"])
def test_copies_and_shared_footers_do_not_hide_a_revealing_term(spark, shared):
    rng = random.Random(14)
    footer = f"ann@mail.example zorblatt {prose(rng, 20)}"
    start = prose(rng, 20)
    texts = [f"{start if shared == 'copies' else prose(rng, 20)} {footer}" for _ in range(1000)]
    texts += [f"{prose(rng, 20)} ann@mail.example zorblatt {prose(rng, 20)}"] + [prose(rng, 40) for _ in range(300)]
    rows = pii.personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert all("zorblatt" in [t.value for t in r.terms] for r in rows[:1001])
    assert not any(r.terms for r in rows[1001:])


# benchmark decontamination

def test_leaked_items_are_found_and_others_left(spark):
    rng = random.Random(17)
    items = [prose(rng, n) for n in (3, 15, 40, 60)] + [None, ""]
    clean = [prose(rng, 100) for _ in range(20)]
    dirty = [f"{prose(rng, 30)}. {items[k].upper()}! {prose(rng, 30)}" for k in (1, 2, 3)]
    cut = items[3].split()
    dirty += [" ".join(cut[1:]), f"{prose(rng, 5)} {' '.join(cut[:-1])} other {prose(rng, 5)}", items[0]]
    docs = table(spark, clean + dirty + ODD)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect() if r.item_id}
    assert found == {(20, 1), (21, 2), (22, 3), (23, 3), (24, 3)}
    left = {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()}
    assert not left & set(range(20, 26)) and len(left) >= len(clean) + len(ODD) - 1
    assert decontamination.leaks(docs, bench.limit(0)).count() == 0


def test_similar_windows_with_distant_fingerprints_are_found(spark):
    rng = random.Random(18)

    def similarity(a, b):
        a, b = ({" ".join(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
        return sum(map(len, a & b)) / sum(map(len, a | b))

    items, texts = [], []
    while len(items) < 5:
        item = prose(rng, 15)
        text = f"{item.rsplit(' ', 1)[0]} {rng.choice(WORDS)}"
        if (fingerprint(item, 1) ^ fingerprint(text, 1)).bit_count() > 15 and similarity(item, text) >= 0.8:
            items.append(item)
            texts.append(text)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(table(spark, texts), bench).collect()}
    assert found == {(i, i) for i in range(5)}


def test_alike_items_under_one_id_are_all_compared(spark):
    rng = random.Random(20)
    frame = prose(rng, 24).split()
    items = [" ".join([*frame[:8], prose(rng, 1), *frame[8:16], prose(rng, 1), *frame[16:]]) for _ in range(30)]
    for item_id in (7, None):
        bench = spark.createDataFrame([(item_id, x) for x in items], "item_id long, text string")
        found = decontamination.leaks(table(spark, items), bench).collect()
        assert sorted((r.doc_id, r.similarity) for r in found) == [(i, 1.0) for i in range(30)]


# quality by lines

def test_line_counts_and_verdicts(spark):
    rng = random.Random(19)
    good = ["\n".join(prose(rng, 30).capitalize() + "." for _ in range(4)) for _ in range(60)]
    bad = ["\n".join(" | ".join(f"{w}$$ {rng.randint(0, 99)}" for w in prose(rng, 20).split()) for _ in range(4)) for _ in range(60)]
    field = line_quality.fit([t.encode() for t in good[:40] + bad[:40]], [1] * 40 + [0] * 40)
    mixed = good[50] + "\n" + bad[50].split("\n")[0]
    texts = good[40:] + bad[40:] + [mixed] + ODD + ["a b c " * 60]
    found = [r.line_quality for r in line_quality.line_quality(table(spark, texts), field).orderBy("doc_id").collect()]
    assert [r.kept for r in found] == [True] * 20 + [False] * 20 + [True] + [False] * (len(ODD) + 1)
    assert field.decode(mixed.encode().split(b"\n")) == [1, 1, 1, 1, 0]
    for text, r in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_viterbi_equals_trying_all_labels():
    from itertools import product
    rng = np.random.default_rng(23)
    for _ in range(20):
        field = line_quality.LineField(rng.normal(size=(line_quality.FEATURES, 2)), rng.normal(size=(2, 2)))
        lines = [b"Some line.", b"", b"## 12 | 3", b"ABC DEF", b"Some line.", b"x"]
        scores = field.emit[line_quality.line_features(lines)].sum(1)
        value = lambda y: sum(scores[i, k] for i, k in enumerate(y)) + sum(field.step[a, b] for a, b in zip(y, y[1:]))
        assert value(field.decode(lines)) == pytest.approx(max(map(value, product((0, 1), repeat=len(lines)))))


# toxicity; the insults are invented words

def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(29)

    def text(toxic):
        words = prose(rng, 80).split()
        if toxic:
            for i in range(0, 80, 12):
                words[i + rng.randint(0, 11) if i < 72 else i] = rng.choice(["grobnaxxer", "vilchump", "wurzelquat"])
        return " ".join(words)

    labels = [i % 2 for i in range(300)]
    texts = [text(y) for y in labels]
    model = toxicity.fit([t.encode() for t in texts[:200]], labels[:200])
    df = table(spark, texts[200:] + ODD)
    scores = [r.s for r in df.select("doc_id", toxicity.toxicity(df, model).alias("s")).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.5) == bool(y) for s, y in zip(scores, labels[200:])]) > 0.9
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity.fit([b"a"], [0]).weights[0] < 0 and toxicity.fit([], []).weights[0] < 0


def test_training_reads_texts_to_their_end(spark):
    rng = random.Random(30)
    # Insults and footers are invented words.
    opening = ["\n".join(prose(rng, 100).capitalize() + "." for _ in range(45)) for _ in range(120)]
    footer = "\n".join("## 12 | 34 $$ 56 | 78" for _ in range(45))
    ends = [" ".join(rng.choice(["grobnaxxer", "vilchump", "wurzelquat"]) for _ in range(12)) if i % 2 else prose(rng, 12) for i in range(60)]
    docs = table(spark, [f"{a}\n{b}\n{footer if i % 2 else opening[60 + i]}" for i, (a, b) in enumerate(zip(opening, ends))])
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)], "doc_id long, toxic int, quality int")
    model = toxicity.train(docs, labels)
    assert b"grobnaxxer" in model.toxic and b"grobnaxxer" not in model.ordinary
    field = line_quality.train(docs, labels)
    assert field.decode(footer.encode().split(b"\n")) == [0] * 45 and field.decode(opening[0].encode().split(b"\n")) == [1] * 45
    tongues = spark.createDataFrame([(i, "1234 " * 1000 + w * 9, w) for i, w in enumerate(["skjold ", "vento "])], "doc_id long, text string, lang string")
    languages, letters = page_language.train_letters(tongues)
    assert languages[int((letters @ page_language.letter_groups(b"vento")).argmax())] == "vento "
    assert languages[int((letters @ page_language.letter_groups(b"skjold")).argmax())] == "skjold "


# page language

def test_page_language_weighs_all_evidence(spark):
    rng = random.Random(31)
    north = lambda n: " ".join(rng.choice(["skjold", "fjord", "bjerg", "kvist"]) for _ in range(n))
    south = lambda n: " ".join(rng.choice(["luna", "sole", "mare", "vento"]) for _ in range(n))
    docs = spark.createDataFrame([(i, f(30), lang) for i in range(20) for f, lang in ((north, "no"), (south, "it"))], "doc_id long, text string, lang string")
    model = page_language.train_letters(docs)
    pages = [(i, f"http://n{i % 3}.example.no/{i}", f"<html lang='no'><p>{north(20)}</p>") for i in range(30)]
    pages += [(100 + i, f"https://s.example.it/{i}", f"<html lang=it><p>{south(20)}</p>") for i in range(30)]
    pages += [(200, "http://n1.example.no/", "<html lang='no'><p></p>"), (201, "https://s.example.it/", None), (202, None, None)]
    found = {r.page_id: r for r in page_language.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), *model).collect()}
    assert len(found) == len(pages)
    assert {found[i].lang for i in [*range(30), 200]} == {"no"} and {found[i].lang for i in [*range(100, 130), 201]} == {"it"}
    assert found[200].probability > 0.8 and 0.3 < found[202].probability < 0.9


# source mix

def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 10.0), ("b", "x", 50.0)], "p string, q string, capacity double")
    budget = lambda w, total: {(r.p, r.q): r.budget for r in mixing.leaf_budgets(leaves, ["p", "q"], w, total).collect()}
    assert budget({"p": {"a": 3.0}}, 100.0) == {("a", "y"): 10.0, ("a", "x"): 65.0, ("b", "x"): 25.0}
    assert budget({}, 130.0) == {("a", "y"): 10.0, ("a", "x"): 70.0, ("b", "x"): 50.0}
    assert budget({}, 500.0) == {("a", "y"): 10.0, ("a", "x"): 100.0, ("b", "x"): 50.0}
    assert budget({"p": {"b": 0.0}}, 50.0) == {("a", "y"): 10.0, ("a", "x"): 40.0}


def test_mix_meets_its_weights(spark):
    rng = random.Random(37)
    rows = [(i, prose(rng, rng.randint(5, 15)), "big" if i % 4 else "small") for i in range(2000)] + [(9999, None, None), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(docs, {"source": F.col("source")}, {"source": {"big": 0.6, "small": 0.4}})
    assert taken.columns == docs.columns
    found = taken.collect()
    assert sorted(found, key=str) == sorted(mixing.mix(docs.repartition(7), {"source": F.col("source")}, {"source": {"big": 0.6, "small": 0.4}}).collect(), key=str)
    size = collections.Counter()
    for r in found:
        size[r.source] += len((r.text or "").split())
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert abs(size["small"] - 0.4 * total) < 0.02 * total and abs(size["big"] - 0.6 * total) < 0.02 * total
    assert max(collections.Counter(r.doc_id for r in found).values()) == 2
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_operators_accept_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, component_id long, kind string")
    assert simhash_dedup.near_duplicates(docs).count() == 0 and simhash_dedup.keep_one_of_each(docs).columns == docs.columns
    assert repeated_text.remove_repeats(docs).count() == 0 and pii.personal_data(docs).count() == 0
    token_store.write_token_files(docs, f"{tmp_path}/t", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_store.read_token_files(spark, f"{tmp_path}/t").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w")
    assert warc.read_archives(spark, f"{tmp_path}/w").count() == 0
    assert page_language.page_languages(pages, *page_language.train_letters(docs.withColumn("lang", F.lit("x")))).count() == 0
