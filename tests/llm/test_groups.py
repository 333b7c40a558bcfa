"""Operators that bring documents or pages together, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import near_duplicates, shards, warc


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def check_classes(docs, rows):
    """Compare classes and links with all pairs that share a shingle."""
    sets, having = [shingles(t) for _, t in docs], defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            having[x].append(i)
    root, links = list(range(len(docs))), Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j, n in Counter(j for x in s for j in having[x] if j > i).items():
            if n / (len(s) + len(sets[j]) - n) >= 0.8:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)), key=lambda k: docs[k][0])
                root[b] = a
    found = {r["doc_id"]: r for r in rows}
    for i, (doc, _) in enumerate(docs):
        assert (found[doc]["class_id"], found[doc]["n_links"]) == (docs[find(i)][0], links[i])


def test_near_duplicates_equal_all_pairs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check_classes([(r["doc_id"], r["text"]) for r in table.collect()], near_duplicates.near_duplicates(table).collect())


def test_one_large_group_of_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(600):
        own = words.copy()
        own[i % 200] = f"x{i}"
        own[(i * 7) % 200] = f"y{i}"
        docs.append((i, " ".join(own)))
    docs += [(1000, ""), (1001, ""), (1002, "two words"), (1003, "Two  words")]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, root string")
    check_classes(docs, near_duplicates.near_duplicates(table).collect())
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1000, 1001, 1002]


def test_similar_texts_with_unlike_sketches_are_linked(spark):
    pairs = []
    for i in range(4000):
        words = [f"w{i}x{k}" for k in range(49)]
        pairs.append((" ".join(words), " ".join([*words[:-5], *(f"y{i}x{k}" for k in range(5))])))
    first, second = (np.frombuffer(b"".join(near_duplicates.sketches(list(texts))), "<u4").reshape(len(pairs), -1)
                     for texts in zip(*pairs, strict=True))
    unlike = np.flatnonzero((first == second).mean(axis=1) < 0.65)
    assert len(unlike)
    docs = list(enumerate(text for i in unlike for text in pairs[i]))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    check_classes(docs, near_duplicates.near_duplicates(table).collect())


def test_archive_returns_every_payload(spark, scratch):
    pages = [(1, "u", "x" * 1000 + "é" * 700), (2, "u\r\nb: c", "WARC/1.1\r\nWARC-Type: response\r\n\r\nabc"),
             (5, None, None), (4, "u", ""), (3, "u", "x" * 1000 + "é" * 700), (7, "u", "a\r\n\r\nWARC/1.1\r\n" * 5),
             (8, "u/WARC/1.1", "about WARC/1.1"), (9, "WARC/1.1", "y" * 93 + "WARC/1.1" + "z" * 300), (10, None, "WARC/1.1")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_pages(table, f"{scratch}/archive", 101).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        assert tuple(found[page])[1:] == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "response" if first == page else "revisit", None if first == page else first)
    assert warc.archive_pages(table.limit(0), f"{scratch}/none").count() == 0


def test_pipeline_stages_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert 0.5 * before < docs.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize(("seed", "heavy"), [(0, 0), (9, 180_000), (1, 400_000)])
def test_shard_cuts_take_few_looks_at_few_windows(monkeypatch, seed, heavy):
    random = np.random.default_rng(seed)
    sizes = random.integers(1, 400, 20_000)
    sizes[int(random.integers(20_000))] += heavy
    ends, looks = np.cumsum(sizes), []

    def look(groups, windows):
        looks.append(len(windows))
        width = max(1, sum(b - a + 1 for a, b in windows) // shards.SUMMARY_BINS)
        bins = {}
        for k, (a, b) in enumerate(windows):
            for end in groups[(groups >= a) & (groups <= b)]:
                bins.setdefault((k, end // width), []).append(end)
        found = sorted((x[-1], x[0]) for x in bins.values())
        return shards.Ends(np.array([a for _, a in found]), np.array([b for b, _ in found]))

    monkeypatch.setattr(shards, "_look", look)
    every = shards.Ends(ends, ends)
    best = every.smallest(1, int(ends[-1]), 8, True)
    assert shards.minimax_cuts(ends, int(ends[-1]), 8) == every.fill(best, 8, True)[:-1]
    assert len(looks) < 6 and max(looks) < 60
