"""Runs of repeated words, against trying every period at every place.  All texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from forecourt.llm.periodic_runs import collapse_runs, run_digests, word_runs


def brute_force(words, least, times):
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least, times * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_trying_every_period():
    chance = random.Random(4)
    for _ in range(1500):
        kinds = chance.choice([1, 2, 3, 40])
        words = [b"%d" % chance.randrange(kinds) for _ in range(chance.randrange(50))]
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(words) + 1)
            words[at:at] = words[at:at + chance.randrange(1, 6)] * chance.randrange(7)
        for least, times in ((6, 4), (2, 2), (5, 3)):
            assert word_runs(words, least, times) == brute_force(words, least, times), (words, least, times)


def test_long_text_with_a_long_period():
    passage = [b"%d" % i for i in range(3000)]
    assert word_runs([b"before", *passage * 5, b"7", b"after"]) == [(1, 15000, 3000)]


def test_collapsed_texts_and_digests(spark):
    rows = [(1, "so ha ha ha ha ha ha\nha it was"), (2, None), (3, ""), (None, "a b a b a b a b"), (4, "no repeats at all in here"),
            (4, "x x x x x x y y y y y y"), (5, "long " * 100_000)]
    # The table has columns named as the result's.
    docs = spark.createDataFrame([(*r, 0, "z") for r in rows], "doc_id long, text string, runs int, length string")
    result = collapse_runs(docs)
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in result.collect()), key=str)
    assert got == sorted([
        (1, [(1, 7, 1)], "so ha it was"), (2, [], ""), (3, [], ""), (None, [(0, 8, 2)], "a b"),
        (4, [], "no repeats at all in here"), (4, [(0, 6, 1), (6, 6, 1)], "x y"), (5, [(0, 100_000, 1)], "long")], key=str)
    digests = {(r["doc_id"], r["n_runs"]): r for r in run_digests(result).collect()}
    assert digests[4, 2][2:6] == (0, 6, 1, 6000)
    assert digests[4, 2]["runs_sha256"] == sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert digests[2, 0][2:] == (None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert collapse_runs(docs.limit(0)).collect() == []
