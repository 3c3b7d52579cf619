"""Byte-level BPE encoding and decoding.

A short word is held as its parts and one contiguous array with the merge rank
of each two neighbours.  The least rank is looked for again and again, its
boundary is deleted, and the ranks beside it are refreshed.  Words of like
length are the rows of one array, so each step serves thousands of them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverline.llm.textarrays import from_utf8, ranges, slices, utf8
from silverline.llm.tokens import BATCH_BYTES, PieceEncoder, lists

# How byte-level vocabularies of this family cut a text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of a short word; short words are merged many at a time.
SHORT = (4, 6, 8, 10, 12, 16, 24, 32)
_NEVER = 1 << 30


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


class BytePairs:
    """A byte-level BPE vocabulary: merge ranks, ids and the bytes of each id.

    Reads files of the ``tokenizers`` library whose texts are cut by a pattern,
    with or without lower-casing and marked word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, byte = stored["model"]["vocab"], _printable_bytes()
        self.end = stored["model"].get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.size = len(vocabulary)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.order = np.argsort(keys).astype(np.int64)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        letters = sorted(byte, key=byte.get)
        self.inner = np.array([vocabulary[c] for c in letters])
        self.last = np.array([vocabulary[c + self.end] for c in letters])
        #: Merge rank of each two bytes inside a word, and of the last two.
        self.inside = self.ranks(self.inner[:, None], self.inner).astype(np.int32)
        self.closing = self.ranks(self.inner[:, None], self.last).astype(np.int32)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        texts = {i: bytes(byte[c] for c in token.removesuffix(self.end)) + b" " * bool(
            self.end and token.endswith(self.end))
            for token, i in vocabulary.items() if token not in self.special}
        texts |= {i: t.encode() for t, i in self.special.items()}
        self.texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.lower = "Lowercase" in str(stored["normalizer"])
        pattern = WORDS
        if stored["pre_tokenizer"]["type"] == "Sequence":
            pattern = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")"
                                 if self.special else r"(?!)")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NEVER)

    def short_words(self, parts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``parts``; -1 fills what a row doesn't need.

        ``ranks`` has the merge rank of each part with the next one.
        """
        done = np.full_like(parts, -1)
        row, column = np.arange(len(parts)), np.arange(parts.shape[1], dtype=np.int32)
        while len(row):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(row)), at]
            going = least < _NEVER
            if not going.all():
                done[row[~going]] = parts[~going]
                row, parts, ranks, at, least = (x[going] for x in (row, parts, ranks, at, least))
            each = np.arange(len(row))
            # Delete the boundary: what stands right of it moves left by one.
            moves = column[:-1] >= at[:, None].astype(np.int32)
            np.copyto(ranks[:, :-1], ranks[:, 1:], where=moves)
            np.copyto(parts[:, :-1], parts[:, 1:], where=moves)
            parts[:, -1] = -1
            parts[each, at] = self.merged[least]
            # The last column is always free, so every merged part has a right neighbour.
            ranks[each, at] = self.ranks(parts[each, at], parts[each, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self.ranks(parts[left, at[left] - 1], parts[left, at[left]])
        return done

    def long_word(self, parts: np.ndarray) -> np.ndarray:
        """Merge one word of any length, all pairs of the least rank at a time.

        A merged part only has later ranks with its neighbours, so this gives
        the same tokens as one merge after another.
        """
        while len(parts) > 1:
            ranks = self.ranks(parts[:-1], parts[1:])
            least = ranks.min()
            if least == _NEVER:
                break
            hits = np.flatnonzero(ranks == least)
            # In a run of overlapping pairs, every second one merges.
            run = np.flatnonzero(np.append(True, np.diff(hits) > 1))
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[place % 2 == 0]
            parts[hits] = self.merged[least]
            parts = np.delete(parts, hits + 1)
        return parts

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a piece of text."""
        out = []
        for part in self.cut.split(text):
            out += [part] if part in self.special else self.words.findall(self._folded(part))
        return out

    def _folded(self, text: str) -> str:
        if not self.lower:
            return text
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        return text.replace("Σ", "σ").lower()  # never its form for word ends

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if self.lower:
            texts = [t.strip() for t in texts]
        # Most texts are one word; these are folded all at once.
        single = [t.removeprefix(" ").isalpha() for t in texts]
        folded = self._folded("\n".join(compress(texts, single))).split("\n")
        # Folding can part a letter from its mark, which ends a word.
        alone = ([w] if not self.lower or w.isalpha() else self.words.findall(w) for w in folded)
        split = [next(alone) if one else self.split(t) for t, one in zip(texts, single)]
        words = [*chain.from_iterable(split)]
        data, offsets = utf8(pa.array(words, pa.string()))
        size = np.diff(offsets)
        parts = self.inner[data]
        parts[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        ranks = np.full(len(data), _NEVER, np.int32)
        ranks[:-1] = self.inside[data[:-1], data[1:]]
        two = offsets[1:][size > 1]
        ranks[two - 2] = self.closing[data[two - 2], data[two - 1]]
        ranks[offsets[1:] - 1] = _NEVER
        ids, n = [], np.ones(len(words), np.int64)
        kind = np.searchsorted(SHORT, size)
        special = np.fromiter(map(self.special.__contains__, words), bool, len(words))
        kind[special] = len(SHORT) + 1
        for k, width in enumerate(SHORT):
            rows = np.flatnonzero(kind == k)
            column = np.arange(width + 1)
            used = column < size[rows, None]
            at = (offsets[rows, None] + column)[used]
            table, first = np.full(used.shape, -1, np.int32), np.full(used.shape, _NEVER, np.int32)
            table[used], first[used] = parts[at], ranks[at]
            table = self.short_words(table, first)
            n[rows] = (table >= 0).sum(1)
            ids.append((rows, table[table >= 0]))
        for row in np.flatnonzero(kind >= len(SHORT)):
            found = (np.array([self.special[words[row]]]) if special[row]
                     else self.long_word(parts[offsets[row]:offsets[row + 1]].copy()))
            n[row] = len(found)
            ids.append((np.array([row]), found))
        ends = np.cumsum(n)
        out = np.empty(ends[-1] if len(ends) else 0, np.int64)
        for rows, found in ids:
            out[ranges(ends[rows] - n[rows], n[rows])] = found
        first = np.append(0, np.cumsum([len(ws) for ws in split]))
        return out, np.diff(np.append(0, ends)[first])


@lru_cache(maxsize=2)
def vocabulary_of(path: str) -> BytePairs:
    """The vocabulary of a file, read once per worker."""
    return BytePairs(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(vocabulary_of(path).encode)


@lru_cache(maxsize=2)
def _spelled(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, and where each starts."""
    texts = vocabulary_of(path).texts
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([*map(len, texts)]))


def decoded(ids: np.ndarray, rows: np.ndarray, path: str) -> pa.Array:
    """The text of each row of ids; bytes that are not UTF-8 become the replacement character."""
    letters, ends = _spelled(path)
    size = ends[ids + 1] - ends[ids]
    texts = from_utf8(letters[ranges(ends[ids], size)], np.append(0, np.cumsum(size))[rows])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids that cut a character apart
        return pa.array([x.as_py().decode("utf-8", "replace") for x in texts], pa.string())


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text",
                 decode: bool = False) -> DataFrame:
    """Add ``ids``, the token ids of each text; with ``decode`` also ``decoded_text``.

    ``vocabulary`` is the path of a byte-level BPE file that every worker can
    read.  Special tokens written in a text become their own id; none is
    added.  ``decoded_text`` is what the ids spell, which shows whether a text
    survives the vocabulary.  A NULL or empty text has no ids; input columns of
    the new names are replaced; no rows give no rows.
    """
    result = StructType.fromDDL("ids array<int>" + ", decoded_text string" * decode)
    docs = docs.drop(*result.names)
    schema = StructType([*docs.schema.fields, *result.fields])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, BATCH_BYTES):
                ids, ends = encoder(vocabulary).rows(rows.column(text))
                rows = rows.append_column("ids", lists(ids, ends))
                if decode:
                    rows = rows.append_column("decoded_text",
                                              decoded(ids.astype(np.int64), ends, vocabulary))
                yield from rows.cast(arrow).to_batches()

    return docs.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded_text``, what some token ids spell, special tokens written out.

    NULL or no ids give an empty text; no rows give no rows.
    """
    tokens = tokens.drop("decoded_text")
    schema = StructType([*tokens.schema.fields, *StructType.fromDDL("decoded_text string").fields])
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            rows = np.append(0, np.cumsum(column.value_lengths().fill_null(0)))
            texts = decoded(column.flatten().to_numpy().astype(np.int64), rows, vocabulary)
            yield from (pa.Table.from_batches([batch]).append_column("decoded_text", texts)
                        .cast(arrow).to_batches())

    return tokens.mapInArrow(decode, schema)
