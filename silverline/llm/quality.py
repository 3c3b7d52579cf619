"""Text quality learned from weak labels.

Simple rules vote on each document: good, bad or no opinion.  Expectation
maximisation estimates how far each rule can be trusted from how the votes
agree, and the resulting probabilities train a linear scorer over hashed byte
trigrams and the votes, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.textarrays import (
    mixed,
    row_sums,
    run_hashes,
    slices,
    utf8,
    window_starts,
    words,
)

#: Hashed trigram features; the votes (3 values each) follow them.
BUCKETS = 1024
SPLIT = 3
#: How often a rule is expected to say bad, good and nothing about a good
#: document, and about one with the flaw that it looks for.
GOOD, FLAWED = (0.001, 0.9, 0.099), (0.9, 0.01, 0.09)


#: Each rule's measure, up to where it says good, and from where it says bad.
RULES = {
    "symbols per word": (0.05, 0.2),
    "share of repeated 3-word windows": (0.3, 0.6),
    "share of capital letters": (0.15, 0.35),
    "exclamation and question marks per word": (0.1, 0.4),
    "characters per word, away from 7": (3.5, 6.0),
    "abusive words per word": (0.001, 0.005),
    "different abusive words": (1, 3),
}
#: The flaw that each rule looks for; the last two overlap.
FLAWS = np.array([0, 1, 2, 3, 4, 5, 5])

#: Words of abuse by language, in lower case.  One alone is no sign of a toxic text.
ABUSE = {
    "en": "idiot idiots moron morons imbecile stupid loser losers scum trash vermin worthless pathetic "
          "disgusting clown clowns bitch bastard asshole dumbass dickhead wanker whore slut fuck fucking shit",
    "de": "idioten vollidiot trottel dummkopf schwachkopf depp versager abschaum dreckschwein drecksau "
          "arschloch wichser hurensohn schlampe missgeburt scheiße erbärmlich widerlich wertlos",
    "fr": "idiote abruti abrutis crétin imbécile débile connard connasse salope salaud enculé bâtard "
          "ordure raclure minable pathétique dégoûtant merde pute",
    "es": "idiota idiotas imbécil estúpido estúpida gilipollas cabrón pendejo escoria basura inútil "
          "patético asqueroso asquerosa malnacido payaso mierda puta puto",
}


def _abuse_hashes() -> np.ndarray:
    data, offsets = utf8(pa.array(sorted({w for x in ABUSE.values() for w in x.split()})))
    return np.sort(run_hashes(data, offsets[:-1], offsets[1:]))


def abusive_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each row are abusive, and how many different ones; case and punctuation don't matter."""
    before = np.append(np.zeros(1, np.uint8), data[:-1])
    upper = (data >= 65) & (data <= 90) | (before == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    plain = data + np.uint8(32) * upper
    quote = (before == 0xE2) & (data == 0x80)  # dashes, quotation marks and the like
    blank = (plain < 97) | (plain > 122) & (plain < 128) | (data == 0xC2) | (before == 0xC2) | quote
    blank[:-1] |= quote[1:]
    blank[1:] |= quote[:-1]
    starts, ends, first = words(np.where(blank, np.uint8(32), plain), offsets)
    hashes = run_hashes(plain, starts, ends)
    at = np.flatnonzero(np.isin(hashes, _abuse_hashes()))
    row = np.searchsorted(first, at, "right") - 1
    different = np.unique(np.stack([row.astype(np.uint64), hashes[at]]), axis=1)[0].astype(np.int64)
    return np.bincount(row, minlength=len(offsets) - 1), np.bincount(different, minlength=len(offsets) - 1)


def unspaced(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a character of a script without spaces between words.

    These are Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer.
    """
    after = np.append(data[1:], np.zeros(1, np.uint8))[:len(data)]
    return ((data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (after >= 0xB8)
            | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F))
            | (data == 0xF0) & (after >= 0xA0))


def votes(part: pa.Table, text: str) -> np.ndarray:
    """One vote per row and rule: 0 bad, 1 good, 2 no opinion."""
    data, offsets = utf8(part.column(text))
    starts, ends, first = words(data, offsets)
    share = lambda flags: row_sums(flags, offsets)
    # Without spaces, about two characters are a word, and its length says nothing.
    joined = share(unspaced(data))
    n, size = np.maximum(np.diff(first) + joined / 2, 1), np.maximum(np.diff(offsets), 1)
    characters = share(~np.isin(data, list(b" \t\n\v\f\r")) & (data & 0xC0 != 0x80))
    at = window_starts(first, 3)
    row = np.searchsorted(first, at, "right") - 1
    windows = mixed(run_hashes(run_hashes(data, starts, ends), at, at + 3) + row.astype(np.uint64))
    _, same, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.bincount(row[count[same] > 1], minlength=len(n))
    after = np.append(np.zeros(1, np.uint8), data[:-1])
    capital = (data >= 65) & (data <= 90) | (after == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    abusive, different = abusive_words(data, offsets)
    measures = [share(np.isin(data, list(b"#*$%&|<>"))) / n,
                repeated / np.maximum(np.diff(first) - 2, 1),
                share(capital) / size,
                share((data == 33) | (data == 63)) / n,
                np.where(joined > 0.2 * characters, np.nan, np.abs(characters / n - 7)),
                abusive / n, different]
    return np.stack([np.where(x <= good, 1, np.where(x >= bad, 0, 2))
                     for x, (good, bad) in zip(measures, RULES.values(), strict=True)], 1)


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    A document is good or has one of the flaws that the rules look for.
    Expectation maximisation estimates how often each rule votes each way on
    each kind, taking the rules as independent given the kind; it starts by
    trusting every vote against a text.  Separate flaws matter because rules
    that look for one say nothing about another.  GOOD and FLAWED hold the
    estimates down, as if as many more documents had been seen: otherwise a
    flaw that one rule alone finds could pass for a habit of good texts.
    """
    one = np.eye(3)[patterns]  # pattern, rule, vote
    against = [(patterns[:, FLAWS == k] == 0).any(1) for k in range(FLAWS.max() + 1)]
    kind = np.vstack([~(patterns == 0).any(1), *against]).astype(float)
    kind /= kind.sum(0)
    own = np.arange(patterns.shape[1])
    for _ in range(steps):
        weight = kind * counts
        seen = np.einsum("kp,prv->krv", weight, one) + 0.1
        seen[0] += counts.sum() * np.array(GOOD)
        seen[FLAWS + 1, own] += counts.sum() * np.array(FLAWED)
        chance = np.log(seen / seen.sum(2, keepdims=True))
        score = np.einsum("prv,krv->kp", one, chance) + np.log(weight.sum(1) + 0.1)[:, None]
        kind = np.exp(score - score.max(0, initial=-np.inf))
        kind /= kind.sum(0)
    return kind[0]


def _features(part: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every byte trigram."""
    data, offsets = utf8(part.column(text))
    x = data.astype(np.uint64)
    code = x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:] if len(x) > 2 else x[:0]
    row = np.repeat(np.arange(part.num_rows), np.diff(offsets))[:len(code)]
    own = np.arange(len(code)) + 2 < offsets[1:][row]
    return row[own], (mixed(code[own]) % np.uint64(BUCKETS)).astype(np.int64)


def fit_linear(x: np.ndarray, good: np.ndarray, steps: int = 100, rate: float = 2.0) -> np.ndarray:
    """Logistic regression on soft labels, both classes weighing the same; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-x @ weights)) - good) * balance / balance.sum()
        speed = 0.9 * speed + x.T @ wrong + 1e-4 * weights
        weights -= rate * speed
    return weights


def score_quality(docs: DataFrame, text: str = "text", sample_rows: int = 4000,
                  least: float = 0.2) -> DataFrame:
    """Add quality (0 to 1) and kept (quality of at least ``least``) to every document.

    Votes are counted over all documents; the linear scorer is fitted on about
    ``sample_rows`` of them.  A NULL or empty text is judged by its votes;
    input columns of the new names are replaced; no rows give no rows.
    """
    docs = docs.drop("quality", "kept")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([pa.array(list(votes(part, text)))], names=["votes"])

    # At most three votes to the power of the number of rules.
    counted = (docs.select(text).mapInArrow(vote, "votes array<long>")
               .groupBy("votes").count().toPandas())
    patterns = np.array(counted["votes"].tolist(), int).reshape(-1, len(RULES))
    total = counted["count"].sum()
    truth = vote_posteriors(patterns, counted["count"].to_numpy(float))
    truth = {tuple(p): g for p, g in zip(patterns.tolist(), truth)}

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                row, bucket = _features(part, text)
                x = np.bincount(row * BUCKETS + bucket, minlength=part.num_rows * BUCKETS)
                x = SPLIT * x.reshape(-1, BUCKETS) / np.maximum(
                    np.bincount(row, minlength=part.num_rows), 1)[:, None]
                given = votes(part, text)
                x = np.hstack([x, np.eye(3)[given].reshape(len(x), -1)]).astype(np.float32)
                good = [truth.get(tuple(v), 0.5) for v in given.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(list(x)), pa.array(good)], names=["x", "good"])

    weights = np.zeros(BUCKETS + 3 * len(RULES) + 1)
    if total:
        sample = (docs.select(text).sample(min(1.0, sample_rows / total), seed=7)
                  .mapInArrow(histograms, "x array<float>, good double").toArrow())
        if sample.num_rows:
            x = sample.column("x").combine_chunks().flatten().to_numpy()
            weights = fit_linear(x.reshape(sample.num_rows, -1), sample.column("good").to_numpy())

    schema = StructType([*docs.schema.fields,
                         *StructType.fromDDL("quality double, kept boolean").fields])
    arrow = to_arrow_schema(schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                row, bucket = _features(part, text)
                n = np.maximum(np.bincount(row, minlength=part.num_rows), 1)
                score = SPLIT * np.bincount(row, weights[bucket], part.num_rows) / n + weights[-1]
                score += np.eye(3)[votes(part, text)].reshape(part.num_rows, -1) @ weights[BUCKETS:-1]
                score = 1 / (1 + np.exp(-score))
                yield from pa.table([*part.columns, score, score >= least],
                                    names=schema.names).cast(arrow).to_batches()

    return docs.mapInArrow(judge, schema)
