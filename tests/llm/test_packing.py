"""Packing into sequences, on small rows made up here."""

import os
import random

import numpy as np
import pytest

from tablevet.llm import packing

TOKENIZER = "byte_bpe_50k.json"


def padding(lengths, size):
    return sum(0 if n & (n - 1) == 0 else size - n for n in lengths)


@pytest.mark.parametrize("lengths", [[600] * 50, [1, 2, 3] * 40, [1024, 5], [700, 324] * 9, []])
def test_every_token_is_in_one_window_without_padding(lengths, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 20)
    packer = packing.LevelPacker(1024)
    windows = []
    for doc, n in enumerate(lengths):
        windows += packer.add((doc, 0, np.full(n, doc, np.uint32), n))
    windows += packer.pour()
    sizes = [sum(len(p[2]) for p in w) for w in windows]
    assert all(0 < s <= 1024 for s in sizes) and padding(sizes, 1024) == 0
    for doc, n in enumerate(lengths):
        own = sorted((p[1], len(p[2])) for w in windows for p in w if p[0] == doc)
        assert [a for a, _ in own] == np.cumsum([0, *[b for _, b in own]]).tolist()[:-1] and sum(b for _, b in own) == n


def test_level_has_the_smallest_sum_of_squares():
    rng = random.Random(1)
    size = 32
    for _ in range(300):
        packer = packing.LevelPacker(size)
        packer.count[1:size] = [rng.choice([0, 0, 1, 2, 5]) for _ in range(size - 1)]
        length = rng.randint(1, size - 1)

        def squares(level):
            n = packer.count.copy()
            n[level] -= 1
            n[level + length] += 1
            return int((n[1:size] ** 2).sum())

        allowed = [0, *[h for h in range(1, size - length + 1) if packer.count[h]]]
        best = min(map(squares, allowed))
        assert packer.level_for(length) == max(h for h in allowed if squares(h) == best)


def test_documents_come_back_from_their_pieces(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(2)
    texts = [None, "", " ", "a\tb", "é 😀", "x" * 9000, "same text", "same text"]
    texts += [" ".join(rng.choice(["ka", "Lo,", "mi.\n", "ne"]) for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    rows = [(i, t, "y") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    pieces = packing.sequence_pieces(packing.pack_documents(df, path)).collect()
    for i, text in enumerate(texts):
        own = sorted((p.start, p.length, bytes(p.ids), p.doc_tokens) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0] and own[0][3] == len(ids)
        assert [p[0] for p in own] == np.cumsum([0, *[p[1] for p in own]]).tolist()[:-1]
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in windows.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *[b for _, b in own]]).tolist()[:-1]
    assert padding([sum(b for _, b in own) for own in windows.values()], 1024) == 0


def test_odd_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, path).count() == 0
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (3, None)], "doc_id long, text string").coalesce(1)
    found = packing.sequence_pieces(packing.pack_documents(twice, path)).collect()
    assert sorted((str(p.doc_id), p.doc_tokens) for p in found) == [("3", 1), ("None", 2), ("None", 2)]
    with pytest.raises(ValueError):
        packing.pack_documents(empty, path, size=1000)
