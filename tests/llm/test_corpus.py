"""Corpus operations against brute force and exact round trips, on small rows
made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from viewfunnel.llm import anchors, archives, fingerprints, lines, mixing, neardup, packing, quality, sharding, tokenfiles, urls
from viewfunnel.llm.tokens import TextEncoder
from viewfunnel.session import work_path

SCHEMA = "doc_id long, text string, source string, kept string, size long, label int"


def tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up texts: near and exact copies, empty, NULL, very long, no id."""
    chance = random.Random(5)
    vocabulary = ["".join(chance.choice("abcdeéß") for _ in range(chance.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " ", "one", "ONE", "\n\n", "a  b\n c\t d"]
    for _ in range(40):
        words = [chance.choice(vocabulary) for _ in range(chance.randint(5, 90))]
        text = " ".join(words)
        texts.append(text)
        for _ in range(chance.randint(0, 3)):
            changed = list(words)
            for _ in range(chance.randint(0, 6)):
                changed[chance.randrange(len(changed))] = chance.choice(vocabulary)
            texts.append(" ".join(changed).replace(" a ", "\n"))
    texts.append(" ".join(chance.choice(vocabulary) for _ in range(9000)))
    rows = [(i, t, chance.choice(["x", "x", "x", "y", "é", None]), "clash", -1, 0) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and rows without an id."""
    rows = [(1, "same text here", "x")] * 3 + [(None, "same text here", None), (None, None, None)]
    return spark.createDataFrame([(*row, "clash", -1, 0) for row in rows], SCHEMA)


OPERATIONS = {
    "quality": quality.judge_quality,
    "lines": lines.drop_repeated_lines,
    "near duplicates": neardup.near_duplicates,
    "mixed words": mixing.mixed_words,
    "fingerprints": fingerprints.compare_with_edits,
    "shards": sharding.shard_documents,
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_repeated_and_missing_rows_each_give_a_row(odd, name):
    assert OPERATIONS[name](odd).count() == 5


@pytest.mark.parametrize("name", OPERATIONS)
def test_an_empty_table_gives_an_empty_one(odd, name):
    assert OPERATIONS[name](odd.limit(0)).count() == 0


def split_words(text: str | None) -> list[str]:
    """Words between ASCII white space."""
    return [w.decode() for w in (text or "").encode().split()]


def test_quality_counts(docs, corpus):
    more = [(9000, "a b c a b c a b c d", "x", "", 0, 0), (9001, "# one\n# one\nx $ % y\n\n\n", "x", "", 0, 0)]
    found = quality.judge_quality(docs.union(docs.sparkSession.createDataFrame(more, SCHEMA)))
    for row in found.collect():
        text = row.text or ""
        words = split_words(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        full = [line for line in text.split("\n") if line.encode().split()]
        due = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == due
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_near_duplicates_match_brute_force(docs, corpus):
    sets = {}
    for number, text, *_ in corpus:
        words = [w.decode() for w in (text or "").encode().lower().split()]
        sets[number] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = neardup.near_duplicates(docs, size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert len(set(group.values())) < len(group)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_near_an_earlier_one_go(spark, edits):
    chance = random.Random(edits)
    stock = ["".join(chance.choice("ab ") for _ in range(chance.randint(9, 15))) + "xyz" for _ in range(40)]

    def line() -> str:
        letters = list(chance.choice(stock))
        for _ in range(chance.randint(0, 3)):
            at = chance.randrange(len(letters))
            letters[at : at + chance.randint(0, 1)] = chance.choice(["", "b", "é"])
        return "".join(letters)

    texts = ["\n".join(line() for _ in range(chance.randint(0, 5))) for _ in range(50)]
    earlier, due = [], {}
    for number, text in enumerate(texts):
        kept = []
        for one in text.split("\n"):
            repeats = len(one) >= lines.SHORTEST and any(edit_distance(one, other) <= edits for other in earlier)
            if not repeats:
                kept.append(one)
            if len(one) >= lines.SHORTEST:
                earlier.append(one)
        due[number] = "\n".join(kept)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(rows, edits).collect()} == due


def test_long_lines_may_differ_by_more(spark):
    chance = random.Random(3)

    def words(n: int) -> list[str]:
        return ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(n)]

    texts, due = [], []
    for n in (17, 20, 34, 70, 200):
        first = words(n)
        other_word = [*first[: n // 2], "".join("z" for _ in range(5)), *first[n // 2 + 1 :]]
        line = " ".join(first)
        allowed = len(line) // 20
        # Replaced letters as far from each other as can be, and added ones.
        spread = [[x + 1 for x in range(len(line) // (k + 1), len(line), len(line) // (k + 1) + 1)][:k] for k in (allowed, allowed + 1)]
        near, far = ("".join("Z" if i in set(places) else c for i, c in enumerate(line)) for places in spread)
        longer = "Y" * allowed + line
        texts += [line, " ".join(other_word), near, longer, far]
        due += [edit_distance(line, t) > allowed for t in (" ".join(other_word), near, longer)]
    assert not any(due)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(rows).collect()}
    for number, text in enumerate(texts):
        near = any(edit_distance(text, other) <= min(len(text), len(other)) // 20 for other in texts[number - number % 5 : number])
        assert found[number] == ("" if near else text), number


def test_lines_in_a_crowd_are_compared_with_all_others(spark):
    chance = random.Random(4)

    def letters(n: int) -> str:
        return "".join(chance.choice("abcdefgh ") for _ in range(n))

    common, first = letters(24), letters(44)
    texts = [common + letters(20) for _ in range(60)] + [first[:i] + "Z" + first[i + 1 :] for i in range(44)] * 2
    texts += [texts[5][:43] + "X", letters(44)]
    due = ["" if any(edit_distance(t, other) <= 2 for other in texts[:i]) else t for i, t in enumerate(texts)]
    assert due.count("") == 88
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(rows).collect()} == dict(enumerate(due))


def test_near_lines_share_one_of_few_anchors():
    chance = random.Random(6)
    for length in [*range(10, 130), 500, 3000]:
        line = [chance.choice("abcdefghij é") for _ in range(length)]
        allowed = max(1, length // 20)
        spread = [(i + 1) * length // (allowed + 1) for i in range(allowed)]
        other = "".join(chance.choice(["", "Z"]) if i in spread else c for i, c in enumerate(line))
        if len(other) < length and edit_distance("".join(line), other) > max(1, len(other) // 20):
            continue
        found = []
        for text in ("".join(line), other):
            batch = pa.RecordBatch.from_pydict({"a": pa.array([1]), "line": [text], "rank": pa.array([0], "i4")})
            rows = [row for out in anchors.packed_anchors(4, 10, 1, 5)(iter([batch])) for row in out.to_pylist()]
            found.append(np.concatenate([anchors.unsqueeze(row["anchors"], row["count"])["key"] for row in rows]))
        assert set(found[0].tolist()) & set(found[1].tolist()), length
        assert length < 500 or len(found[0]) < length / 4


def test_a_mix_meets_its_targets(docs, corpus):
    # Without the very long text, whose source could not be met in whole copies.
    docs = docs.where(F.col("doc_id") < len(corpus) - 1)
    rows = mixing.mixed_words(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert row.taken <= 3 * row.size
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    shares = [targets[s] / w for s, w in zip(order, [5, 2, 1, 5], strict=True)]
    for source, share in zip(order, shares, strict=True):
        assert targets[source] == pytest.approx(3 * sizes[source]) or share == pytest.approx(max(shares))
        assert targets[source] <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - targets[source]) <= max(40, 0.02 * targets[source])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    again = {r.doc_id: r.copies for r in rows if r.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == again


def test_a_mix_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, "a b c " * (i % 5 + 1), "xy"[i % 2], 7, 8, 9) for i in range(60)], "doc_id long, text string, source string, target int, base int, _size int")
    found = mixing.mix(rows).distinct()
    assert found.columns == rows.columns and found.subtract(rows).isEmpty() and not found.isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name, corpus):
    encoder, chance = TextEncoder(tokenizer(name)), random.Random(1)
    strange = ["".join(chance.choice(" \n\t aAbé1.'s!#́ßİΣ中 ,.\n") for _ in range(30)) for _ in range(2000)]
    for text in [*strange, "it's <|endoftext|> x", *(row[1] or "" for row in corpus)]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_pieces_fill_sequences_without_gaps(docs, corpus):
    encoder = TextEncoder(tokenizer("word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=512)
    rows = packing.pack(pieces, capacity=512, per_task=20).collect()
    due = {}
    for number, text, *_ in corpus:
        ids = encoder.encode(text) + b"\1\0\0\0"
        for piece, at in enumerate(range(0, len(ids), 2048)):
            due[number, piece] = (at // 4, len(ids[at : at + 2048]) // 4, zlib.crc32(ids[at : at + 2048]))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == due and len(rows) == len(due)
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 512
    assert len(ends) <= packing.fewest_bins(np.array([r.length for r in rows]), 512) + 1


def test_the_bound_on_sequences():
    assert packing.fewest_bins(np.array([6, 6, 6]), 10) == 3
    assert packing.fewest_bins(np.array([5, 5, 5]), 10) == 2
    assert packing.fewest_bins(np.array([], dtype=int), 10) == 0


def test_token_files_give_back_every_document(spark, docs, corpus):
    name = tokenizer("byte_bpe_50k.json")
    encoder, folder = TextEncoder(name), work_path(spark, "tokens")
    files, dictionary = tokenfiles.write_token_files(docs, folder, name, end_id=0)
    due, start = {}, 0
    for number, text, *_ in corpus:
        ids = encoder.encode(text) + b"\0\0\0\0"
        due[number] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    found = tokenfiles.read_token_files(spark, folder, files, dictionary).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == due
    opened = [tokenfiles.TokenFile(folder, r.file, dictionary) for r in files.collect()]
    alone = [ids for ids in (file.find(9) for file in opened) if ids is not None]
    assert [ids.tobytes() for ids in alone] == [encoder.encode(corpus[9][1]) + b"\0\0\0\0"]
    with pytest.raises(ValueError):
        tokenfiles.TokenFile(folder, files.first().file, b"another")


def test_fingerprints_add_up(spark, docs, corpus):
    pair = spark.createDataFrame([("One. Two.\n", "Three.\n", "Three.\nOne. Two.\n")], "a string, b string, both string")
    for name in ("a", "b", "both"):
        pair = fingerprints.with_fingerprint(pair, name, f"of_{name}")
    a, b, both = F.col("of_a"), F.col("of_b"), F.col("of_both")
    row = pair.select(fingerprints.combined(a, b) == both, fingerprints.combined(both, b, -1) == a, a == b).first()
    assert list(row) == [True, True, False]
    rows = fingerprints.compare_with_edits(docs).collect()
    by_text = {}
    for row in rows:
        assert by_text.setdefault(corpus[row.doc_id][1] or "", row.fingerprint) == row.fingerprint
        text, following = (corpus[i % len(corpus)][1] or "" for i in (row.doc_id, row.doc_id + 1))
        half = len(text) // 2
        assert row.edited_sha256 == __import__("hashlib").sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 500, F.floor(F.col("id") / 5)).otherwise(F.col("id")).cast("string").alias("text"))
    found = sharding.shard_documents(rows, shards=7).collect()
    slots, homes = {}, {}
    for row in found:
        slots.setdefault(row.shard, set()).add(row.slot)
        homes.setdefault(row.text_crc32, set()).add(row.shard)
    assert all(taken == set(range(len(taken))) for taken in slots.values())
    assert sorted(map(len, slots.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert sum(len(shards) > 1 for shards in homes.values()) <= 7


def test_shards_keep_copies_together_when_every_document_has_one(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 2).cast("string").alias("text"))
    homes, sizes = {}, Counter()
    for row in sharding.shard_documents(rows, shards=40).collect():
        homes.setdefault(row.text_crc32, set()).add(row.shard)
        sizes[row.shard] += 1
    assert set(sizes.values()) == {100} and len(sizes) == 40
    assert sum(len(shards) > 1 for shards in homes.values()) < 40


def test_propagation_gathers_linked_documents(spark):
    """Communities of 20 documents, linked in pairs within, more than between."""
    rng = random.Random(1)
    pairs = []
    for i in range(2000):
        inside = [i // 20 * 20 + rng.randrange(20) for _ in range(5)]
        pairs += [(i, other) for other in [*inside, *([rng.randrange(2000)] if i % 4 == 0 else [])] if other != i]
    links = spark.createDataFrame([(doc, f"{a} {b}") for a, b in pairs for doc in (a, b)] + [(None, "x"), (5000, "1 2"), (3, None)], "doc_id long, link string")
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))

    def cut(rounds):
        found = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 8, links=links, rounds=rounds).collect()}
        assert sorted(Counter(found.values()).values()) == [250] * 8 and len(found) == 2000
        return sum(found[a] != found[b] for a, b in pairs)

    before, after = cut(0), cut(12)
    assert before > 0.8 * len(pairs) and after < 0.5 * before, (before, after, len(pairs))


def test_group_larger_than_a_shard_fills_few(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = sharding.shard_documents(rows, shards=40).where("text_crc32 = crc32('same')").groupBy("shard").count().collect()
    # 1334 copies need 14 shards of 100 places.
    assert sum(r["count"] for r in found) == 1334 and len(found) <= 20


def test_shards_of_empty_and_odd_tables(spark):
    schema = "doc_id long, text string, label int, unit string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, 3, "x"), (1, None, 3, "x"), (None, "a", 1, "y"), (None, "a", 1, "z"), (2, "", 0, "q")]
    links = spark.createDataFrame([(1, "k"), (None, "k"), (2, "k")], "doc_id long, link string")
    for given in (None, links):
        found = sharding.shard_documents(spark.createDataFrame(rows, schema), 3, links=given).collect()
        assert Counter(r.doc_id for r in found) == {1: 2, None: 2, 2: 1}
        assert sorted((r.shard, r.slot) for r in found) in ([(a, b) for a in range(3) for b in range(2) if (a, b) != (short, 1)] for short in range(3))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    due = {
        "http://www.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com#x": ("example.com", "", None, "allow"),
        "x://é.net/es/a://b": ("é.net", "/es/a://b", "net/es/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(url, "clash") for url in due], "url string, host string")
    found = urls.judge_urls(rows, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == due
    assert urls.judge_urls(rows, rules).count() == len(due)  # the same rules again
    assert urls.judge_urls(rows, []).where("rule IS NOT NULL").count() == 0


@pytest.mark.parametrize("version", [1, 2])
def test_archives_convert_and_read_back(spark, tmp_path, version):
    # A made-up archive: a repeated page, a short one twice, an empty one and
    # a record that isn't HTTP.
    more = "200 - - 0 old.arc " if version == 2 else ""
    fields = "Result-code Checksum Location Offset Filename " if version == 2 else ""
    head = f"{version} 0 example\nURL IP-address Archive-date Content-type {fields}Archive-length\n"
    pages = [b"x" * 200, b"short", b"x" * 200, b"short", b"", b"\r\n\r\n" * 40]
    body = [f"filedesc://old.arc 0.0.0.0 20010203040506 text/plain {len(head)}\n{head}\n".encode()]
    for k, page in enumerate([*pages, b"example.org. IN A"]):
        content = page if k == len(pages) else b"HTTP/1.0 200 OK\r\nX: %d\r\n\r\n" % k + page
        body.append(f"http://a.example/{k} k 192.0.2.1 20010203040506 text/html {more}{len(content)}\n".encode() + content + b"\n")
    (tmp_path / "old.arc").write_bytes(b"".join(body))
    files = spark.createDataFrame([(str(tmp_path / "old.arc"),)], "file string")
    converted = archives.convert_archives(files, str(tmp_path / "new"))
    rows = archives.archived_records(converted).collect()
    assert [r.record_type for r in rows] == ["response", "response", "revisit", "response", "response", "response", "resource"]
    assert [r.payload_bytes for r in rows] == [200, 5, 200, 5, 0, 160, 17]
    assert rows[2].refers_to == rows[0].record_id and rows[2].payload_digest == rows[0].payload_digest
    header, _ = next(archives.read_warc(archives.opened(converted.first().file)))
    assert header["warc-date"] == "2001-02-03T04:05:06Z" and header["warc-target-uri"] == "http://a.example/0 k"


def test_good_documents_keep_their_columns(spark):
    good = " ".join(f"word{i} the name{i}" for i in range(40))
    rows = spark.createDataFrame([(1, good, "x", "clash", -1, 0), (2, "too short", "x", "clash", -1, 0), (3, None, None, None, None, None)], SCHEMA)
    found = quality.good_documents(rows)
    assert found.columns == rows.columns
    assert [tuple(r) for r in found.collect()] == [(1, good, "x", "clash", -1, 0)]
