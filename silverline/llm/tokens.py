"""Encode texts one distinct piece at a time.

Texts are cut where white space or a punctuation mark follows a word.  No
token spans such a cut, so the tokens of a text are those of its pieces, and a
worker encodes each distinct piece once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from silverline.llm.textarrays import _SPACE, from_utf8, ranges, utf8

#: Text bytes encoded at once.  More text repeats more pieces, but a worker keeps
#: the memory of its largest batch while later steps run.
BATCH_BYTES = 1 << 19
#: Distinct pieces that a worker remembers; those not seen for long are forgotten.
CACHE_PIECES = 250_000

_MARK = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each row, at ASCII white space after anything but
    white space, and at a punctuation mark after an ASCII letter."""
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    # Not behind characters whose first bytes are those of a wider white space.
    two, three = data[:-2], data[:-3]
    cut[2:-1] &= ~((two == 0xC2) & np.isin(data[1:-1], (0x85, 0xA0)))
    lead = three.astype(np.uint16) << 8 | data[1:-2]
    cut[3:-1] &= ~np.isin(lead, (0xE19A, 0xE280, 0xE281, 0xE380))
    cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes rows of text through a bounded cache of pieces.

    ``encode`` gives the token ids of some strings one after another, and how
    many each string has.  Pieces are numbered, and their ids lie in one array.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode, self.known, self.calls = encode, {}, 0
        self.ids, self.ends, self.used = np.empty(0, np.uint32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def forget(self) -> None:
        """Keep the half of the pieces that came last."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[:CACHE_PIECES // 2])
        n = np.diff(self.ends)[kept]
        number = np.full(len(self.used), -1)
        number[kept] = np.arange(len(kept))
        number = number.tolist()
        self.known = {piece: number[i] for piece, i in self.known.items() if number[i] >= 0}
        self.ids = self.ids[ranges(self.ends[kept], n)]
        self.ends, self.used = np.append(0, np.cumsum(n)), self.used[kept]

    def pieces(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these UTF-8 pieces one after another, and how many each has."""
        if len(self.used) > CACHE_PIECES:
            self.forget()
        at = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = [*map(distinct.__getitem__, missing.tolist())]
            ids, n = self.encode([*map(bytes.decode, new)])
            first = len(self.used)
            at[missing] = np.arange(first, first + len(new))
            self.known.update(zip(new, range(first, first + len(new))))
            self.ids = np.append(self.ids, ids.astype(np.uint32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(n))
            self.used = np.append(self.used, np.zeros(len(new), np.int32))
        self.calls += 1
        self.used[at] = self.calls
        n = self.ends[at + 1] - self.ends[at]
        return self.ids[ranges(self.ends[at], n)], n

    def rows(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, and the offsets of the rows."""
        data, offsets = utf8(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = piece_offsets(data, offsets)
        coded = from_utf8(data, cuts).dictionary_encode()
        ids, n = self.pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        piece = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(n[piece]))
        return (ids[ranges((np.cumsum(n) - n)[piece], n[piece])],
                ends[np.searchsorted(cuts, offsets)])


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An integer list column from all values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                    pa.array(values.astype(np.int32)))
