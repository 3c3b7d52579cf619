"""An interpolated modified Kneser-Ney language model, counted in Spark.

Word and word-pair counts are merged by ranges of their hashes and stored as
sorted arrays in the shared folder.  Workers map those files into memory, so a
model of any size is scored without loading it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.repeats import chunk_count, pack, unpack
from silverline.llm.textarrays import mixed, run_hashes, slices, utf8, words
from silverline.session import work_dir

#: Words and word pairs that a task holds before it counts them and sends the counts on.
BUFFER = 6_000_000
#: Ranges up to which a model is cut finely; beyond, each takes FULL_RANGE chunks of text.
FEW_RANGES = 128
FULL_RANGE = 4
#: What ranges add up to: words and pairs, and how many of them have a count of 1 to 4.
TOTALS = ("distinct", "tokens", "pairs", *(f"pairs_{i}" for i in range(1, 5)), *(f"next_{i}" for i in range(1, 5)))
_END = np.uint64(0x5851F42D4C957F2D)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def token_hashes(part: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's lower-cased words and one end token, and the row offsets."""
    data, offsets = utf8(part.column(text))
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = words(data, offsets)
    rows = first + np.arange(len(first))
    out = np.full(rows[-1], _END, np.uint64)
    inner = np.ones(len(out), bool)
    inner[rows[1:] - 1] = False
    out[inner] = run_hashes(data, starts, ends)
    return out, rows


def pair_keys(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A key for each token and the one before it; a text follows an end token."""
    before = np.append(_END, tokens[:-1])
    before[rows[:-1]] = _END
    return (before & ~_LOW) | (tokens >> _HALF)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs; ``keys`` is sorted in place."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def range_count(chunks: int) -> int:
    """Ranges of a model trained on so many chunks of text.

    Every range of pairs sends to every range of words, and every scored slice
    looks into every range, so a large corpus gets larger ranges, not many small ones.
    """
    return min(2 * chunks, max(FEW_RANGES, -(-chunks // FULL_RANGE)))


def _edges(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def _rows(kind: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Sorted counts cut into ranges, packed."""
    at = np.searchsorted(keys, _edges(ranges))
    parts = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, at), np.split(counts, at))) if len(k)]
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(parts), pa.int32()), pa.array([i for i, _, _ in parts], pa.int32()),
         pa.array([pack(k) for _, k, _ in parts], pa.binary()),
         pa.array([pack(c) for _, _, c in parts], pa.binary())], names=["kind", "part", "keys", "counts"])


def _noted(part: int, totals: dict[str, int], sent: list[pa.RecordBatch]) -> pa.Table:
    """Packed rows and one more that carries some totals of a range."""
    numbers = np.array([totals.get(name, 0) for name in TOTALS], "<i8")
    note = pa.RecordBatch.from_arrays(
        [pa.array([-1], pa.int32()), pa.array([part], pa.int32()),
         pa.array([numbers.tobytes()]), pa.array([b""])], names=["kind", "part", "keys", "counts"])
    return pa.Table.from_batches([*sent, note])


class Model:
    """Sorted arrays of one trained model, mapped into memory when first used."""

    def __init__(self, folder: str, ranges: int, numbers: dict[str, float | list[float]]):
        self.folder, self.ranges, self.numbers = folder, ranges, numbers

    def look_up(self, name: str, keys: np.ndarray, columns: int) -> np.ndarray:
        """The stored row of ``columns`` values for each key; zeros where there is none."""
        distinct, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(distinct), columns))
        at = np.concatenate([[0], np.searchsorted(distinct, _edges(self.ranges)), [len(distinct)]])
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if a < b and (stored := _mapped(f"{self.folder}/{name}-{i}")):
                known, values = stored
                place = np.minimum(np.searchsorted(known, distinct[a:b]), len(known) - 1)
                hit = known[place] == distinct[a:b]
                out[a:b][hit] = values[place[hit]].reshape(-1, columns)
        return out[back]

    def scores(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token."""
        n = self.numbers
        seen = self.look_up("word", tokens, 1)[:, 0]
        keys = pair_keys(tokens, rows)
        after = self.look_up("next", mixed(tokens >> _HALF), 1)[:, 0]
        lower = (_discounted(after, n["lower"]) + n["lower_rest"] / (n["distinct"] + 1)) / max(n["pairs"], 1)
        if not n["pairs"]:
            lower = np.ones(len(tokens))
        context = self.look_up("context", mixed(keys >> _HALF), 4)
        pair = self.look_up("pair", mixed(keys), 1)[:, 0]
        total = np.maximum(context[:, 0], 1)
        rest = context[:, 1:] @ np.array(n["upper"]) / total
        higher = _discounted(pair, n["upper"]) / total + rest * lower
        return seen, np.log10(np.where(context[:, 0] > 0, higher, lower))


# Every slice visits all files in turn, so a cache that holds fewer would never hit.
@lru_cache(maxsize=1 << 15)
def _mapped(path: str) -> tuple[np.ndarray, np.ndarray] | None:
    if not os.path.exists(f"{path}.keys.npy"):
        return None
    return np.load(f"{path}.keys.npy", mmap_mode="r"), np.load(f"{path}.values.npy", mmap_mode="r")


def _store(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write both arrays; a repeated task replaces them as a whole."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    for name, array in (("values", values), ("keys", keys)):
        own = f"{path}.{name}.{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            np.save(file, array)
        os.replace(own, f"{path}.{name}.npy")


def _discounted(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.maximum(counts - np.append(0, discounts)[np.minimum(counts, 3).astype(int)], 0)


def discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts 1, 2 and 3 or more, from how many entries have 1 to 4."""
    if not n[0] or not n[1]:
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    found = [i + 1 - (i + 2) * y * n[i + 1] / n[i] if n[i] else 0.9 * (i + 1) for i in range(3)]
    return [float(np.clip(d, 0.05 * (i + 1), 0.999 * (i + 1))) for i, d in enumerate(found)]


def _few(name: str, counts: np.ndarray) -> dict[str, int]:
    found = np.bincount(np.minimum(counts, 5).astype(int), minlength=6)
    return {f"{name}_{i}": int(found[i]) for i in range(1, 5)}


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count a bigram model over all ``docs``.

    The session's checkpoint folder holds the model, so it must be a path that
    every worker can open as a file (a mounted share on a cluster).  Words are
    told apart by 64-bit hashes in the word counts and by 32 bits in pairs.
    """
    place = urlparse(work_dir(docs.sparkSession, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the model is memory-mapped: spark.checkpoint.dir must be a mounted folder")
    folder, ranges = place.path, range_count(chunk_count(docs, text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], []), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, found in enumerate(held):
                if found:
                    keys = np.concatenate(found)
                    found.clear()
                    yield _rows(kind, *_counted(keys), ranges)

        for batch in batches:
            for part in slices(batch, text):
                tokens, rows = token_hashes(part, text)
                for found, keys in zip(held, (tokens, mixed(pair_keys(tokens, rows)))):
                    found.append(keys)
                    size += len(keys)
                if size > BUFFER:
                    yield from flush()
                    size = 0
        yield from flush()

    packed = "kind int, part int, keys binary, counts binary"

    def merge(table: pa.Table) -> tuple[int, int, np.ndarray, np.ndarray]:
        kind, part = table.column("kind")[0].as_py(), table.column("part")[0].as_py()
        return kind, part, *_summed(*(np.concatenate([unpack(x.as_py()) for x in table.column(c)])
                                      for c in ("keys", "counts")))

    def store(table: pa.Table) -> pa.Table:
        """Write a range of words or pairs; pairs go on to be counted by either word."""
        kind, part, keys, n = merge(table)
        os.makedirs(folder, exist_ok=True)
        _store(f"{folder}/{('word', 'pair')[kind]}-{part}", keys, n)
        if not kind:
            return _noted(part, {"distinct": len(keys), "tokens": int(n.sum())}, [])
        plain = unmixed(keys)
        sent = [_rows(2, *_summed(mixed(plain & _LOW), np.ones_like(n)), ranges)]
        for k in range(4):  # the occurrences, then the pairs that occur once, twice and more
            chosen = slice(None) if not k else (np.minimum(n, 3) == k)
            sent.append(_rows(3 + k, *_summed(mixed(plain[chosen] >> _HALF), np.ones_like(n[chosen])
                                              if k else n), ranges))
        return _noted(part, {"pairs": len(keys)} | _few("pairs", n), sent)

    def gather(table: pa.Table) -> pa.Table:
        """Write a range of continuation counts and of context totals; return the range's totals."""
        part, kinds = table.column("part")[0].as_py(), table.column("kind").to_numpy()
        found = {int(k): merge(table.filter(pa.array(kinds == k)))[2:] for k in np.unique(kinds[kinds >= 0])}
        keys, n = found.get(2, (np.empty(0, np.uint64),) * 2)
        if len(keys):
            _store(f"{folder}/next-{part}", keys, n)
        if 3 in found:
            context, values = found[3][0], np.zeros((len(found[3][0]), 4), np.int64)
            for k in range(4):
                if 3 + k in found:
                    values[np.searchsorted(context, found[3 + k][0]), k] = found[3 + k][1]
            _store(f"{folder}/context-{part}", context, values)
        notes = [np.frombuffer(x.as_py(), "<i8") for x in table.column("keys").filter(pa.array(kinds < 0))]
        totals = dict(zip(TOTALS, np.sum([np.zeros(len(TOTALS), int), *notes], axis=0).tolist()))
        return pa.Table.from_pylist([totals | _few("next", n)])

    # Both steps are one job, so the counts between them are shuffled but never stored.
    totals = (docs.select(text).mapInArrow(count, packed)
              .groupBy("kind", "part").applyInArrow(store, packed)
              .groupBy("part").applyInArrow(gather, ", ".join(f"{name} long" for name in TOTALS))
              .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS)).first().asDict())
    distinct, tokens, pairs = totals["distinct"], totals["tokens"], totals["pairs"]
    few, few_next = ([totals[f"{name}_{i}"] for i in range(1, 5)] for name in ("pairs", "next"))
    below = discounts(few_next)
    rest = below[0] * few_next[0] + below[1] * few_next[1] + below[2] * max(distinct - sum(few_next[:2]), 0)
    return Model(folder, ranges, {"tokens": tokens, "distinct": distinct, "pairs": pairs,
                                  "upper": discounts(few), "lower": below, "lower_rest": rest})


def unmixed(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mixed``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x *= np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x *= np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every document.

    Tokens are lower-cased (A-Z) words and one end token.  score is the log10
    probability of the text under the model, base_score that under smoothed
    word frequencies; n_known counts tokens seen in training.  A NULL text is
    its end token; input columns of the new names are replaced; no rows give
    no rows.
    """
    result = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
    docs = docs.drop(*result.names)
    schema = StructType([*docs.schema.fields, *result.fields])
    arrow, n = to_arrow_schema(schema), model.numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                tokens, rows = token_hashes(part, text)
                seen, chance = model.scores(tokens, rows)
                base = np.log10((seen + 0.1) / (n["tokens"] + 0.1 * (n["distinct"] + 1)))
                sums = [np.add.reduceat(x, rows[:-1]) for x in (seen > 0, base, chance)]
                yield from pa.table([*part.columns, np.diff(rows), sums[0].astype(np.int64),
                                     np.full(part.num_rows, n["tokens"]), *sums[1:]],
                                    names=schema.names).cast(arrow).to_batches()

    return docs.mapInArrow(score, schema)
