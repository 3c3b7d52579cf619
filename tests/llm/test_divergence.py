"""The source audit against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from silverline.llm import divergence
from silverline.llm.divergence import Lookup, audit_sources, perfect_hash, shares, terms

SCHEMA = "text string, lang string, source string, value string"
LEAST, MOST = 4, 6


def texts() -> list[tuple]:
    rng = random.Random(8)
    words = [a + b for a in ("Ka", "é", "日", "zu", "ß", "İ") for b in ("", "lo", "MI", "ña", "ß")]
    rows = [(" ".join(rng.choice(words[i % 3::2]) for _ in range(rng.randint(1, 40))),
             ("en", "de")[i % 7 == 0], "abc"[i % 3], "clash") for i in range(200)]
    rows += [(rows[1][0], "en", "copies", None)] * 40
    return rows + [(None, "en", "silent", None), (None, None, None, None), ("", "fr", "x", None),
                   ("rare words", "fr", "y", None), ("a1b_c-d\x00e " * 9, "en", None, None),
                   ("long" * 50_000, "en", "a", None)]


def expected(rows: list[tuple]) -> set[tuple]:
    fold = lambda word: "".join(c.lower() if c.isascii() else c for c in word)
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        found = [fold(x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    result = set()
    for lang, seen in documents.items():
        kept = [x for x, n in seen.items() if n >= LEAST]
        own = {s: counts[lang, s] for l, s in counts if l == lang}
        total = sum(own.values(), Counter())
        share = lambda c: {x: 1 + 10**9 * (c[x] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for x in kept}
        usual, by = share(total), {s: share(c) for s, c in own.items()}
        for s, p in by.items():
            pairs = [(-sum(abs(p[x] - q[x]) for x in kept), o.encode()) for o, q in by.items() if o != s]
            marks = [(usual[x] - p[x], x.encode()) for x in kept if own[s][x] and p[x] > usual[x]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:MOST])):
                result |= {(lang, s, part, x.decode(), -v, i + 1) for i, (v, x) in enumerate(found)}
    return result


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_audit_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 5)
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", limit)  # one shard per pass, or all in one
    docs = spark.createDataFrame(texts(), SCHEMA).repartition(6)
    got = [tuple(row) for row in audit_sources(docs, least=LEAST, most=MOST).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(texts())


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 2000])
def test_perfect_hash_is_minimal_and_rejects_other_keys(n):
    keys = [f"k{i}".encode() for i in range(n)]
    pilots, slots = perfect_hash(keys)
    assert sorted(slots.tolist()) == list(range(n))
    lookup = Lookup(1, [(0, pilots, [keys[i] for i in np.argsort(slots)])])
    which, found = lookup.find(keys + [b"other", b"", b"k"])
    assert which.tolist() == list(range(n)) and found.tolist() == slots.tolist()


def test_shares_are_exact_for_very_large_counts():
    counts = np.array([0, 7, 10**15])
    want = [1 + 10**9 * (int(c) + 5) // (10**15 + 7 + 15) for c in counts]
    assert shares(counts, counts.sum(), 3).tolist() == want


def test_terms():
    assert terms("Don't STOP_me, Été2İ\n".encode()) == [x.encode() for x in ("don", "t", "stop", "me", "Été", "İ")]
