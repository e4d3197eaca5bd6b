"""Groups of documents that share n-grams, against comparing every pair.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from forecourt.llm import ngram_join
from forecourt.llm.ngram_join import similar_documents

# ``size``, ``node`` and ``key`` are also names that the operator uses itself.
DOC = "doc_id long, text string, size string, node int, key string"
ODD = [(None, "a row that has no id but the same words as another one here"), (700, "a row that has no id but the same words as another one here"),
       (701, None), (702, ""), (703, " \n\t "), (704, "Two words"), (705, "two WORDS"), (706, "two words more"),
       (707, "the same row twice in the table"), (707, "the same row twice in the table"), (708, "long " * 30_000 + "text")]


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group, strict=True)), key=str)


def corpus(chance):
    """Near copies of a few texts: of an original, or each of the copy before it."""
    rows = []
    for kind in range(8):
        words = [f"w{chance.randrange(300)}" for _ in range(chance.randrange(30, 160))]
        for _ in range(14):
            copy = list(words)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(300)}"
            rows.append((len(rows), " ".join(copy)))
            if kind % 2:
                words = copy
    return rows


@pytest.mark.parametrize("block", [3, 500])
def test_groups_match_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = corpus(random.Random(block)) + ODD
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOC).repartition(5)
    got = similar_documents(docs, n=4, percent=85)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, 4, 85)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], DOC)).collect() == []
