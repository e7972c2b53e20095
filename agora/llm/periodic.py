"""Find stretches of words that repeat with a period, and keep one period of each.

A run is a stretch in which every word equals the one a period before it, at least two
periods long, and as long as it can be. All runs of a text are found by looking up where
short pieces of it occur again close by:

The words of a text are ranked as a suffix array by prefix doubling, which also tells for
every power of two which pieces of that many words are equal. A run with a period of q
words holds, in its first period, a whole dyadic block: a piece whose length is about half
of q and a power of two and whose place is a multiple of it. The same block stands q words
further on. So every dyadic block asks for its next occurrences in the window where such a
q can lie. A wavelet tree over the suffix array answers that as a range successor: the
smallest position from a given one on among the suffixes that begin with the block.

Occurrences that overlap by half a block or more form an arithmetic progression, whose end
follows from its first two terms, so a word said a million times costs one question. Each
distance found is a candidate period; the stretch around it that keeps this period is
measured with the ranks of equal pieces.

Texts are handled where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.words import Words, by_bytes, split_words

#: Text bytes that are searched together; a longer text is searched alone.
SEARCHED_BYTES = 1 << 20
#: Positions whose blocks are asked about together.
SPAN = 1 << 18


@dataclass
class Suffixes:
    """The suffixes of some values in order, and which pieces of the values are equal.

    ``ranks[k][i]`` is the first place in ``order`` of the suffixes that share their first
    ``2 ** k`` values with suffix i. At the last k no two suffixes share as many.
    """

    order: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray) -> Suffixes:
        """Sort by prefix doubling. The last value must occur once."""
        n = len(values)
        order = np.argsort(values, kind="stable").astype(np.int32)
        ordered = values[order]
        starts = np.r_[True, ordered[1:] != ordered[:-1]]
        ranks = [np.empty(n, dtype=np.int32)]
        ranks[0][order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        while not starts.all():
            shared = np.flatnonzero(~starts | np.r_[~starts[1:], False])
            known, own = ranks[-1], order[shared]
            # A shared beginning ends before the last value, so there is always something behind it.
            key = known[own].astype(np.int64) * n + known[own + (1 << (len(ranks) - 1))]
            sorting = np.argsort(key, kind="stable")
            own, key = own[sorting], key[sorting]
            order[shared] = own
            starts[shared] = np.r_[True, key[1:] != key[:-1]]
            finer = known.copy()
            finer[own] = np.maximum.accumulate(np.where(starts[shared], shared, 0))
            ranks.append(finer)
        return cls(order, ranks)

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values from a on equal those from b on; a and b differ."""
        moved = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            moved += (self.ranks[k][a + moved] == self.ranks[k][b + moved]).astype(np.int64) << k
        return moved

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values before a equal those before b; a is smaller than b."""
        moved = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            from_a, from_b = a - moved - (1 << k), b - moved - (1 << k)
            equal = (from_a >= 0) & (self.ranks[k][np.maximum(from_a, 0)] == self.ranks[k][np.maximum(from_b, 0)])
            moved += equal.astype(np.int64) << k
        return moved


class WaveletTree:
    """Answers which values of a stretch of a permutation are the next larger ones."""

    def __init__(self, values: np.ndarray) -> None:
        self._bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self._zeros = []  # by bit: how many of the first i values, in this bit's order, have it unset
        for bit in self._bits:
            unset = (values >> bit & 1) == 0
            zeros = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(unset, out=zeros[1:])
            self._zeros.append(zeros)
            values = np.concatenate([values[unset], values[~unset]])

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on in ``values[start:end]``; -1 if there is none."""
        low, high, smaller = start, end, np.zeros(len(start), dtype=np.int64)
        for bit, zeros in zip(self._bits, self._zeros):
            low_zeros, high_zeros = zeros[low], zeros[high]
            is_set = (least >> bit & 1).astype(bool)
            smaller += np.where(is_set, high_zeros - low_zeros, 0)
            low = np.where(is_set, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_set, zeros[-1] + high - high_zeros, high_zeros)
        # It is the one that as many values of the stretch are smaller than.
        found = np.full(len(start), -1, dtype=np.int64)
        some = np.flatnonzero((smaller < end - start) & (least < len(self._zeros[0]) - 1))
        low, high, left, value = start[some], end[some], smaller[some], np.zeros(len(some), dtype=np.int64)
        for bit, zeros in zip(self._bits, self._zeros):
            low_zeros, high_zeros = zeros[low], zeros[high]
            is_set = left >= high_zeros - low_zeros
            left = left - np.where(is_set, high_zeros - low_zeros, 0)
            value += is_set.astype(np.int64) << bit
            low = np.where(is_set, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_set, zeros[-1] + high - high_zeros, high_zeros)
        found[some] = value
        return found


def _again(suffixes: Suffixes, tree: WaveletTree, at: np.ndarray, k: int, nearest: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks of ``2 ** k`` values, each with a place between the two distances where it occurs again."""
    block, rank = 1 << k, suffixes.ranks[k]
    start = rank[at].astype(np.int64)
    end = start + np.bincount(rank, minlength=len(rank))[start]
    shared = np.flatnonzero(end - start > 1)
    at, start, end = at[shared], start[shared], end[shared]
    least, before = at + nearest, np.full(len(at), -block, dtype=np.int64)
    while len(at):
        found = tree.successor(start, end, least)
        inside = np.flatnonzero((found >= 0) & (found <= at + farthest))
        at, start, end, found, before = at[inside], start[inside], end[inside], found[inside], before[inside]
        yield at, found
        # Two that overlap by half give the block a period; it goes on as long as the words keep it.
        step = found - before
        close = np.flatnonzero(2 * step <= block)
        last = found.copy()
        if len(close):
            own, first, by = at[close], found[close], step[close]
            kept_until = first + suffixes.ahead(first - by, first)
            terms = (np.minimum(kept_until - block, own + farthest) - first) // by
            last[close] = first + terms * by
            # Within one stretch of this period no longer one can begin.
            apart = np.flatnonzero(own + by + suffixes.ahead(own, own + by) != kept_until)
            terms = terms[apart]
            nth = np.arange(terms.sum()) - np.repeat(np.cumsum(terms) - terms, terms) + 1
            yield np.repeat(own[apart], terms), np.repeat(first[apart], terms) + nth * np.repeat(by[apart], terms)
        before, least = last, last + 1


def find_runs(values: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``shortest`` values, in order.

    A value that occurs once ends every run, and the last value must be one.
    """
    suffixes = Suffixes.of(values)
    # The first half of a run this long holds a whole block of this size at least.
    smallest = max(0, ((shortest + 1) // 2 + 1).bit_length() - 2)
    found = [np.zeros((3, 0), dtype=np.int64)]
    tree = WaveletTree(suffixes.order) if smallest < len(suffixes.ranks) - 1 else None
    for k in range(smallest, len(suffixes.ranks) - 1):
        block = 1 << k
        nearest, farthest = 1 if k == smallest else 2 * block - 1, 4 * block - 2
        for first in range(0, len(values), max(SPAN, block)):
            at = np.arange(first, min(first + max(SPAN, block), len(values)), block)
            for one, other in _again(suffixes, tree, at, k, nearest, farthest):
                start = one - suffixes.behind(one, other)
                end = other + suffixes.ahead(one, other)
                long = np.flatnonzero(end - start >= np.maximum(shortest, 2 * (other - one)))
                found.append(np.unique(np.stack([start, end, other - one])[:, long], axis=1))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # The same stretch is also found with multiples of its period.
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    return start[new], end[new], period[new]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    chosen = np.flatnonzero(kept)
    sizes = words.ends[chosen] - words.starts[chosen] + 1
    ends = np.r_[0, np.cumsum(sizes)]
    first = np.searchsorted(chosen, words.first)
    source = np.repeat(words.starts[chosen] - ends[:-1], sizes) + np.arange(ends[-1])
    joined = np.r_[words.data, np.uint8(32)][source]
    joined[ends[1:] - 1] = 32
    closing = np.zeros(len(joined), dtype=bool)
    closing[ends[first[1:][np.diff(first) > 0]] - 1] = True
    offsets = ends[first] - np.r_[0, np.cumsum(np.diff(first) > 0)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(joined[~closing].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _described(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and what is left of it."""
    words = split_words(texts)
    n_texts, n_words = len(words.first) - 1, len(words.starts)
    values = np.unique(words.hashes(), return_inverse=True)[1]
    # Behind each text stands a value of its own, so that no run goes on into the next.
    values = np.insert(values, words.first[1:], n_words + np.arange(n_texts))
    start, end, period = find_runs(values, shortest) if n_texts else (np.zeros(0, dtype=np.int64),) * 3
    text = np.searchsorted(words.first[1:] + np.arange(n_texts), start)
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, start + period - text, 1)
    np.add.at(change, end - text, -1)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - text - words.first[text], end - start, period)], fields=list(_RUN))
    offsets = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), runs), _joined(words, np.cumsum(change[:-1]) == 0)


def collapse_runs(docs: DataFrame, shortest: int = 12, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs, and its words without the repeats in them.

    ``runs`` are structs of ``start`` (a word's number from 0), ``length`` and ``period``
    in words, by start and period; they have at least ``shortest`` words and two periods.
    ``collapsed`` has the words joined by one space; those that any run holds after its first
    period are left out. A null or empty text has no runs and an empty ``collapsed``.
    All rows and other columns stay; columns of the two new names are replaced. Words
    are compared by 64-bit hashes.
    """
    kept = [field for field in docs.schema.fields if field.name not in (runs, collapsed)]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, text, SEARCHED_BYTES):
                columns = [batch[field.name] for field in kept]
                yield pa.RecordBatch.from_arrays([*columns, *_described(batch[text], shortest)], names=[*(f.name for f in kept), runs, collapsed])

    more = [T.StructField(runs, _RUN_SQL), T.StructField(collapsed, T.StringType())]
    return docs.select(*[F.col(f"`{field.name}`") for field in kept]).mapInArrow(described, T.StructType([*kept, *more]))
