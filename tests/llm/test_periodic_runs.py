"""Runs and shared lengths against plain searches, on made-up texts."""

import random

import numpy as np

from marketfin.llm import periodic_runs as module
from marketfin.llm.periodic_runs import COVER, CYCLE, SharedLengths, periodic_runs


def plain_runs(words, least_words, least_repeats):
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, least_repeats * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def some_text(pick, size):
    words = []
    while len(words) < size:
        piece = pick.choices("abc" if pick.random() < 0.5 else "abcdefghijkl", k=pick.randint(1, 12))
        words += piece * pick.choice([1, 1, 2, 3, 5, 9])
    return words[:size]


def test_every_distance_occurs_in_the_cover():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


def test_shared_lengths_equal_word_by_word_comparison():
    pick = random.Random(1)
    for size in (2, 30, 31, 32, 200, 700):
        words = np.array([ord(c) for c in some_text(pick, size)] + [0], np.int64)
        shared = SharedLengths(words)
        pairs = np.array([pick.sample(range(size), 2) for _ in range(300)])
        expected = []
        for a, b in pairs:
            n = 0
            while words[a + n] == words[b + n]:
                n += 1
            expected.append(n)
        assert shared(pairs[:, 0], pairs[:, 1]).tolist() == expected


def test_runs_equal_a_plain_search(spark, monkeypatch):
    pick = random.Random(2)
    texts = [some_text(pick, pick.choice([5, 24, 60, 150, 400])) for _ in range(120)]
    for least_words, least_repeats, points in ((24, 3, 10 ** 6), (6, 2, 500), (1, 4, 10 ** 6)):
        monkeypatch.setattr(module, "POINTS", points)
        got = [row for part in module._chunks([[w.encode() for w in t] for t in texts])
               for row in module._judge(part, least_words, least_repeats)]
        for words, (count, runs, collapsed) in zip(texts, got):
            expected = plain_runs(words, least_words, least_repeats)
            assert [tuple(r.values()) for r in runs] == expected and count == len(words)
            again = {i for s, n, q in expected for i in range(s + q, s + n)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "ja " * 23), (5, "ja\n" * 24), (5, "ja\n" * 24), (None, "a b " * 100_000),
            (6, long + " " + long + " " + long + " w0"), (7, "é\u00a0é " * 30)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, id string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs(frame).collect()}
    assert periodic_runs(frame).count() == len(rows) and periodic_runs(frame.limit(0)).count() == 0
    assert all((found[i]["n_words"], found[i]["runs"], found[i]["collapsed"]) == (0, [], "") for i in (1, 2, 3))
    assert found[4]["runs"] == [] and found[4]["collapsed"] == ("ja " * 23).strip()
    assert found[5]["runs"] == [(0, 24, 1)] and found[5]["collapsed"] == "ja"
    assert found[None]["runs"] == [(0, 200_000, 2)] and found[None]["collapsed"] == "a b"
    assert found[6]["runs"] == [(0, 15_001, 5000)] and found[6]["collapsed"] == long
    assert found[7]["runs"] == [(0, 30, 1)] and found[7]["collapsed"] == "é\u00a0é"
