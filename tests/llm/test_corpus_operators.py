"""Corpus operators against brute force on small rows built here.

The texts are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm.bpe import BytePairs, encode_texts
from silverline.llm.components import connected_components
from silverline.llm.counts import count_tokens
from silverline.llm.exact import mark_duplicates
from silverline.llm.kneserney import score_texts, train
from silverline.llm.neardups import near_duplicates, signature
from silverline.llm.outliers import reject_outliers, text_statistics
from silverline.llm.packing import pack_documents
from silverline.llm.quality import score_quality
from silverline.llm.substrings import remove_repeated_passages
from silverline.llm.suffixes import remove_earlier_passages
from silverline.llm.textarrays import mixed

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(1, 9))) for _ in range(400)]
PASSAGE = " ".join(RANDOM.choice(WORDS) for _ in range(60))


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


# Copies, near copies, shared passages, periodic, blank, NULL and non-Latin texts.
ROWS = [(i, prose(RANDOM.randint(60, 200))) for i in range(20)]
ROWS += [(100 + i, prose(30) + " " + PASSAGE + "\n" + prose(20)) for i in range(5)]
ROWS += [(200, ROWS[3][1]), (201, ROWS[3][1].replace(" ", " \t")), (202, ROWS[4][1] + " end"),
         (300, None), (301, ""), (302, " \n "), (303, "ab" * 400), (304, "é日本 🙂 " * 60),
         (305, "x<|endoftext|>y it's 12  a  b\n\n c"), (306, "a " * 300), (None, PASSAGE)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(4).cache()


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_repeated_passages(docs):
    width = 35
    count = Counter(tuple(w[i:i + width]) for _, t in ROWS for w in [words_of(t)]
                    for i in range(len(w) - width + 1))
    expected = Counter()
    for key, text in ROWS:
        w = words_of(text)
        gone = {j for i in range(len(w) - width + 1) if count[tuple(w[i:i + width])] > 1
                for j in range(i, i + width)}
        expected[key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    done = remove_repeated_passages(docs)
    assert rows(done, "doc_id", "n_words", "n_removed", "kept_text") == expected
    inside = done.select(F.aggregate("removed", F.lit(0).cast("long"),
                                     lambda n, x: n + x["last"] - x["first"] + 1).alias("n"), "n_removed")
    assert inside.filter("n != n_removed").count() == 0


def test_earlier_passages(docs):
    length, seen, expected = 100, set(), Counter()
    for key, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        runs = sum(i - 1 not in gone for i in gone)
        expected[key, len(data), len(gone), runs, bytes(x for i, x in enumerate(data) if i not in gone)] += 1
    got = Counter((*r[:4], bytes(r[4])) for r in remove_earlier_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes").collect())
    assert got == expected


def test_exact_duplicates(docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for key, text in ROWS:
        groups.setdefault(plain(text), []).append(key)
    expected = Counter()
    for key, text in ROWS:
        group = groups[plain(text)]
        first = min((k for k in group if k is not None), default=None)
        expected[key, first, len(group), first == key, hashlib.sha256(plain(text).encode()).hexdigest()] += 1
    assert rows(mark_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert classes[200] == classes[201] == 3 and classes[202] == 4
    alone = [k for k in classes if k not in (3, 4, 200, 201, 202)]
    assert all(classes[k] == k for k in alone)


def test_near_duplicates_within_a_template(spark):
    # Two texts of a pair have similarity 0.81, any others 0.72.
    some = random.Random(1)
    fresh = lambda n: " ".join(f"w{some.randrange(10 ** 9)}" for _ in range(n))
    template, texts = fresh(500), []
    for i in range(300):
        own = fresh(34)
        texts += [(2 * i + k, f"{template} {own} {fresh(62)}") for k in range(2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in texts)]
    near = {(a, b) for a in range(len(sets)) for b in range(a)
            if (n := len(sets[a] & sets[b])) >= 0.8 * (len(sets[a]) + len(sets[b]) - n)}
    assert near == {(2 * i + 1, 2 * i) for i in range(300)}
    assert {(r.doc_id, r.class_id) for r in near_duplicates(docs).collect()} == {
        (i, i - i % 2) for i in range(600)}


def test_signature_estimates_weighted_similarity():
    items = mixed(np.arange(1, 301, dtype=np.uint64))
    a, b = np.ones(300), np.ones(300)
    b[:100] = 4.0
    expected = sum(1 / sum(max(x / p, y / q) for x, y in zip(a, b)) for p, q in zip(a, b))
    agree = np.mean(signature(items, a, 4000) == signature(items, b, 4000))
    assert abs(agree - expected) < 0.04


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(links).collect()} == {1}


def test_encoding_equals_the_library(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for r in encode_texts(docs, path, decode=True).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded_text == (r.text or "")
    for r in count_tokens(docs, path, entries=50).collect():
        assert r.n_tokens == len(known.encode(r.text or "", add_special_tokens=False).ids)


def test_single_words_are_folded_together(tokenizers, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    known, calls, fold = Tokenizer.from_file(path), [], BytePairs._folded
    monkeypatch.setattr(BytePairs, "_folded", lambda self, text: calls.append(text) or fold(self, text))
    # Made up: letters whose lower case or composed form depends on others.
    texts = ["Some", " words", "\nÉTÉ", "ΟΔΟΣ", " ΣΑΣ", "İİ", "ǅ", "x", "H\u0331", "e\u0301", "12$%", "",
             "<|endoftext|>", "<|ENDOFTEXT|>", " it's", "日本", "a" * 50]
    ids, n = BytePairs(path).encode(texts)
    expected = [known.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == expected
    assert len(calls) < len(texts)


def test_tokens_are_counted_after_many_empty_texts(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = [(i, None if i % 2 else "") for i in range(2500)] + [(9999, "some words")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert counts.pop(9999) > 0 and not any(counts.values())


def test_packing_loses_no_token(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    known, length = Tokenizer.from_file(path), 64
    pieces = pack_documents(docs, path, length=length).collect()
    for key, text in ROWS:
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for p in own for i in p.ids] == ids
    used = Counter(p.sequence_id for p in pieces for _ in p.ids)
    assert all(used[s] == length for s in range(max(used)))
    assert len({(p.sequence_id, p.offset + i) for p in pieces for i in range(p.length)}) == sum(used.values())


def test_text_statistics_and_outliers(spark):
    texts = [(i, prose(120), "en", "a") for i in range(60)]
    texts += [(90, "!! ## " * 80 + prose(100), "en", "a"), (91, None, None, "a"),
              (92, "one two three\none two three\n\nx", "en", "b")]
    stats = text_statistics(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: r for r in stats.collect()}
    assert (got[92].n_words, got[92].n_dup_lines, got[92].n_repeat_words) == (7, 1, 6)
    assert (got[91].n_words, got[91].word_chars, got[91].n_repeat_words) == (0, 0, 0)
    assert got[90].n_symbols == 160
    kept = {r.doc_id: r.kept for r in reject_outliers(stats.withColumn("passed", F.lit(True))).collect()}
    assert not kept[90] and all(kept[i] for i in range(60))


def test_outliers_that_are_two_fifths_of_a_group(spark):
    texts = [(i, prose(120), "en", "a") for i in range(180)]
    texts += [(1000 + i, prose(100).replace(" ", " # ", 60), "en", "a") for i in range(120)]
    texts += [(2000, prose(120), "en", "b"), (2001, "# " * 60 + prose(60), "en", "b")]  # too few to tell
    stats = text_statistics(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    rows = reject_outliers(stats.withColumn("passed", F.lit(True))).collect()
    assert all(r.kept == (not 1000 <= r.doc_id < 2000) for r in rows)


def test_quality_scorer(spark):
    good = [(i, prose(120).capitalize() + ".") for i in range(200)]
    bad = [(1000 + i, prose(100).upper().replace(" ", "!! ")) for i in range(20)]
    bad += [(2000 + i, prose(100).replace(" ", "### ")) for i in range(20)]
    scored = score_quality(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in scored)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_quality(empty).count() == 0


def test_clean_texts_of_any_script_are_good(spark):
    def written(first, last, shortest, longest, space=" "):
        letters = [chr(x) for x in range(first, last)]
        return space.join("".join(RANDOM.choices(letters, k=RANDOM.randint(shortest, longest))) for _ in range(120))

    scripts = [(0x430, 0x450, 4, 11), (0x3B1, 0x3CA, 4, 11), (0x915, 0x93A, 3, 7),
               (0x4E00, 0x5000, 5, 15, "。"), (0x3042, 0x3090, 5, 15, "、"), (0xE01, 0xE2F, 10, 30)]
    texts = [(i, prose(120) + ".") for i in range(300)]
    texts += [(300 + i, written(*scripts[i % 6])) for i in range(60)]
    texts += [(1000 + i, prose(100).replace(" ", "")) for i in range(20)]
    scored = score_quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in scored)


def test_toxic_texts_are_flawed(spark):
    # Made-up abuse, scattered over otherwise good texts.
    abuse = ["you idiot, pathetic Loser!", "du Trottel, Arschloch, ERBÄRMLICH.", "«connard», abruti, minable",
             "imbécil, “escoria”, gilipollas"]
    texts = [(i, prose(120) + (" They said idiot." if i % 10 == 0 else ".")) for i in range(300)]
    texts += [(1000 + i, f"{prose(60)} {abuse[i % 4]} {prose(60)}.") for i in range(40)]
    scored = score_quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in scored)


def test_language_model(spark):
    phrase = " ".join(WORDS[:30])
    texts = spark.createDataFrame([(i, phrase) for i in range(50)] + [(99, prose(300))], "doc_id long, text string")
    model = train(texts)
    tried = spark.createDataFrame([(1, phrase.upper()), (2, None), (3, "unseen words")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(tried, model).collect()}
    assert got[1].score > got[1].base_score and got[1].n_known == 31
    assert (got[2].n_tokens, got[3].n_known) == (1, 1)
    # All followers of a context, and everything unseen, have probability 1 together.
    heads = spark.createDataFrame([(w,) for w in {*WORDS, "unseen"}], "text string")
    first = sum(10 ** r.score / 10 ** r.last for r in score_texts(heads, model).withColumn("last", F.lit(0.0)).collect())
    assert 0 < first <= 1.001
