"""Near copies, spelling variants and resampling against plain Python over small and odd texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import minhash, resampling, spelling

# Made up for the tests.
TEXTS = [None, "", " \t\n", "one", "One", "two words", "TWO\twords", "a b c a b c", "ÉTÉ été x", "x" * 5000, "word " * 4000,
         "no break no break", " ".join(f"w{i}" for i in range(900))]
EXTRA = "doc_id long, text string, n long, rank string, component_id string, pairs string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows: nulls, a repeated row, null ids, and columns named like the operators' own."""
    rows = [(i, t, i, "r", "c", "p") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", 1, None, None, None), (None, None, 1, None, None, None)], EXTRA)


def word_pairs(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else {*words}


def check_groups(docs, rows):
    """Compare with all pairs that share an element."""
    sets, having = [word_pairs(t) for _, t in docs], defaultdict(list)
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j, n in Counter(j for x in s for j in having[x]).items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)), key=lambda k: docs[k][0])
                root[b] = a
        for x in s:
            having[x].append(i)
    found = {r["doc_id"]: r for r in rows}
    for i, (doc, _) in enumerate(docs):
        first = docs[find(i)][0]
        assert tuple(found[doc]) == (doc, len(sets[i]), first, first == doc)


def test_near_copies_equal_all_pairs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check_groups([(r["doc_id"], r["text"]) for r in table.collect()], minhash.near_copies(table).collect())


def test_chain_of_copies_that_differ_more_and_more(spark):
    words, docs = [f"w{i}" for i in range(300)], []
    for i in range(700):
        words[(i * 37) % 300] = f"x{i}"
        docs.append((i, " ".join(words)))
    docs += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    check_groups(docs, minhash.near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect())


def test_near_copies_of_odd_rows(spark, odd):
    rows = minhash.near_copies(odd).collect()
    assert len(rows) == odd.count()
    assert Counter(r["component_id"] for r in rows if r["doc_id"] == 12) == {12: 2}
    assert all(r["component_id"] is None and r["kept"] for r in rows if r["doc_id"] is None)
    assert minhash.near_copies(odd.limit(0)).count() == 0


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def check_variants(words, rows, least=5, ratio=5):
    common = {w: n for w, n in words if n >= least}
    links = {w: [v for v in common if near(w, v)] for w in common}
    form = {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-common[v], v), default=None)
        form[w] = best if best and common[best] >= ratio * common[w] else None
    found = {r["word"]: r for r in rows}
    assert len(rows) == len(common)
    for w, n in common.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(found[w]) == (w, form[w], root, n, len(links[w]), common.get(form[w]))


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abcé"), rng.integers(3, 8))) for _ in range(1500)}
    counted = [(w, int(5 ** (rng.random() * 6))) for w in sorted(words)]
    counted += [("x" * 40_000, 9), ("x" * 39_999, 99), ("m" * 9, 5), ("m" * 8, 25), ("m" * 7, 125), ("m" * 6, 625), ("m" * 5, 3125)]
    table = spark.createDataFrame([*counted, (None, 7)], "word string, n long")
    short = [c for c in counted if len(c[0]) < 100]
    rows = spelling.spelling_variants(table).collect()
    check_variants(short, [r for r in rows if len(r["word"]) < 100])
    assert {r["n"]: r["form_n"] for r in rows if len(r["word"]) > 100} == {9: 99, 99: None}
    assert spelling.spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(table, ratio=1)


def test_words_are_runs_of_letters(spark, odd):
    counted = {r["word"]: r["n"] for r in spelling.word_counts(odd, 2).collect()}
    assert counted["words"] == 2 and counted["x" * 5000] == 1 and counted["word"] == 4000
    assert counted["ÉtÉ"] == 1 and counted["été"] == 1 and "x" not in counted and counted["no"] == 3


def runs(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)], len(words)


def test_resampling_equals_plain_python(spark, data_dir, odd):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    docs += [(10_000 + i, t) for i, t in enumerate([*TEXTS, "漢字" * 200 + " and " + "é" * 90])]
    target = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect()] + [None]
    own, wanted = ([0] * 10_000, [0] * 10_000)
    for texts, counts in (([t for _, t in docs], own), (target, wanted)):
        for t in texts:
            for run in runs(t)[0]:
                counts[zlib.crc32(run.encode()) % 10_000] += 1
    s, t = sum(own) + 10_000, sum(wanted) + 10_000
    gain = [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(own, wanted, strict=True)]
    expected = []
    for doc, text in docs:
        found, n = runs(text)
        weight = sum(gain[zlib.crc32(run.encode()) % 10_000] for run in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        expected.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n])
    enough = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(enough[:5 * len(enough) // 100])}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long")
    rows = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(tuple, rows)) == sorted((*r[:4], rank.get(r[0])) for r in expected)

    assert resampling.resample(odd, odd).count() == odd.count()
    assert resampling.resample(odd.limit(0), odd.limit(0)).count() == 0
