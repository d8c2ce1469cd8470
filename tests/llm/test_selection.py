"""Importance draws, vector codes and repeated passages against brute force, on
small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from viewfunnel.llm import passages, resampling, suffixes, vectorcodes

DOCS = "doc_id long, text string, rank string, id long"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, repeated rows, empty, NULL, very long, no id."""
    chance = random.Random(11)
    vocabulary = ["".join(chance.choice("abcdeÉß7-") for _ in range(chance.randint(1, 6))) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " "), (3, "--"), (None, None), (None, "no id but some words"), (5, "twice"), (5, "twice")]
    for number in range(10, 300):
        rows.append((number, " ".join(chance.choice(vocabulary) for _ in range(chance.randint(1, 60)))))
    rows += [(1000 + i, rows[20 + i % 5][1]) for i in range(40)]
    rows.append((2000, " ".join(chance.choice(vocabulary) for _ in range(30_000))))
    return [(number, text, "clash", -1) for number, text in rows]


def features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in both]


@pytest.mark.parametrize("at_once", [10_000, 3])
def test_importance_draw(spark, texts, at_once):
    target = [("b7 É cc ad",), ("Ea-ß bb",), (None,)]
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in texts:
        corpus.update(features(text)[1])
    for (text,) in target:
        wanted.update(features(text)[1])
    all_corpus, all_target = corpus.total() + 10_000, wanted.total() + 10_000
    due, able = [], []
    for number, text, *_ in texts:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * all_corpus / ((corpus[f] + 1) * all_target))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{number}".encode()).hexdigest()[:8], 16)
        due.append((number, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        able.append((-due[-1][3], number)) if n_words >= 20 else None
    winners = [number for _, number in sorted(able)[: len(able) // 4]]
    docs = spark.createDataFrame(texts, DOCS).repartition(5)
    scored = resampling.importance_scores(docs, spark.createDataFrame(target, "text string"))
    rows = resampling.draw(scored, at_once=at_once).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == Counter(due)
    assert [r.doc_id for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == winners
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, len(winners) + 1))
    assert {r.id for r in rows} == {-1}


def test_a_draw_from_equal_rows_has_the_right_size(spark):
    rows = spark.createDataFrame([(1, 30, 5)] * 90 + [(None, 30, 5)] * 10, "doc_id long, n_words long, score long").repartition(4)
    assert resampling.draw(rows, at_once=4).where("rank IS NOT NULL").count() == 25
    assert resampling.draw(rows.limit(0)).count() == 0


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Vector codes by comparing every part with every entry."""
    held = sorted((number, [math.floor(256 * x) for x in vector]) for number, vector in vectors)
    data = np.array([vector for _, vector in held]).reshape(len(held), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((data[:, :, None] - books[None]) ** 2).sum(3)
        nearest = away.argmin(2)
        if turn == rounds:
            return {n: (bytes(c.tolist()).hex(), int(e)) for (n, _), c, e in zip(held, nearest, away.min(2).sum(1), strict=True)}, books
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = data[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    raise AssertionError


def test_vector_codes(spark):
    chance = np.random.default_rng(2)
    # Coarse steps give many ties and equal entries.
    vectors = [(i, (chance.integers(-3, 4, 8) / 64).tolist()) for i in range(400)]
    vectors += [(400 + i, chance.normal(size=8).tolist()) for i in range(200)]
    due, books = plain_codes(vectors, 4, 16, 2)
    odd = [(900, None), (901, [None] + [0.0] * 7), (902, [math.nan] + [0.0] * 7), (903, [math.inf] + [0.0] * 7)]
    rows = [(n, v, n % 3 if n % 5 else None, "clash") for n, v in [*vectors, *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, _vector_ string").repartition(4)
    found = vectorcodes.train_codebooks(table, parts=4, entries=16)
    assert found.tolist() == books.tolist()
    coded = vectorcodes.with_label_error(vectorcodes.encode_vectors(table, found, ["vec_id", "label"])).collect()
    assert {r.vec_id: (r.code, r.error) for r in coded} == due
    sums = Counter()
    for row in coded:
        sums[row.label] += row.error
    assert all(row.label_error == sums[row.label] for row in coded)


def test_no_whole_vector_gives_no_codes(spark):
    table = spark.createDataFrame([(1, None), (None, [None])], "vec_id long, embedding array<float>")
    books = vectorcodes.train_codebooks(table)
    assert books is None and vectorcodes.encode_vectors(table, books, ["vec_id"]).count() == 0


def test_suffixes_are_sorted():
    chance = random.Random(4)
    for letters in ("ab", "aab", "abcdefgh", "\0a\xff"):
        body = "".join(chance.choice(letters) * chance.choice([1, 1, 2, 30]) for _ in range(300)).encode("latin-1")
        text = np.frombuffer(body + bytes(64 + 2 * suffixes.BLOCK), "u1")
        wanted = np.zeros(len(text), bool)
        wanted[: len(body)] = [chance.random() < 0.6 for _ in body]
        order = suffixes.sorted_suffixes(text, wanted, 64)
        order = [i for i in order.tolist() if wanted[i]]
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        starts = [text[i : i + 64].tobytes() for i in order]
        assert starts == sorted(starts)


def removed_by_force(texts: list[bytes], length: int) -> list[tuple]:
    places = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    due = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        due.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return due


@pytest.mark.parametrize(("length", "at_once"), [(20, 4 << 20), (24, 300), (37, 4 << 20)])
def test_repeated_passages(spark, monkeypatch, length, at_once):
    # With few bytes sorted at once, common passages are split by digest.
    monkeypatch.setattr(passages, "SORTED_AT_ONCE", at_once)
    chance = random.Random(length)

    def some(n: int, letters: str = "abcdefghijklm é") -> str:
        return "".join(chance.choice(letters) for _ in range(n))

    common, rows = some(70), [(0, None), (1, ""), (None, some(50)), (2, some(60)), (2, some(60)), (3, "x" * 90), (4, "xyz" * 40 + some(9)), (5, "q" * length)]
    rows += [(7, rows[3][1])] * 2
    for number in range(10, 120):
        start = chance.randint(0, 50)
        rows.append((number, some(chance.randint(0, 90)) + chance.choice(["", common, common[start : start + 40]]) + some(chance.randint(0, 30))))
    rows.append((500, some(3000) + rows[40][1] + some(3000, "ab")))
    docs = spark.createDataFrame([(n, t, "clash", n or 0) for n, t in rows], "doc_id long, text string, n_spans string, start long").repartition(3)
    found = passages.drop_repeated_passages(docs, length).collect()
    due = removed_by_force([(t or "").encode() for _, t in rows], length)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter((n, *d) for (n, _), d in zip(rows, due, strict=True))
    assert passages.drop_repeated_passages(docs.limit(0), length).count() == 0
