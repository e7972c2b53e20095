"""Byte-level BPE encoding and decoding of text columns.

The tokenizer file is the JSON format of the ``tokenizers`` library: a
byte-level vocabulary, merges in order of priority, and special tokens.
Encoding a piece of text finds the vocabulary's matches with an Aho-Corasick
automaton and walks them longest first, going back a token where two
neighbours do not fit. Neighbours fit when merging their joined bytes gives
just these two tokens again; a sequence in which all neighbours fit is the one
that merging would produce, so the result is exact while each position is
visited once. Decoding copies byte ranges out of one table of all tokens.

Null texts count as empty and give no ids. The tokenizer travels to the tasks
as the text of its file, whose size does not depend on the data.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text before merging.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
PIECES = regex.compile(PATTERN)
#: The same cuts for Latin text, where the standard module is faster. Superscript
#: digits and fractions are numbers but not digits, so texts with them are excepted.
LATIN_PIECES = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+| ?\d+|\s+(?!\S)|\s+")
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-ɏ]|[²³¹¼½¾]")

#: Pieces whose ids a task remembers, and token pairs it remembers to fit or not; each memory is emptied when full.
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 200_000
#: Longer pieces hardly come again.
LONGEST_REMEMBERED = 64


def pieces(text: str) -> list[str]:
    """Cut a text into the pieces that are merged on their own."""
    return (PIECES if BEYOND_LATIN.search(text) else LATIN_PIECES).findall(text)


def byte_symbols() -> str:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {byte: chr(byte) for byte in shown}
    for byte in range(256):
        symbols.setdefault(byte, chr(256 + len(symbols) - len(shown)))
    return "".join(symbols[byte] for byte in range(256))


class TokenBytes:
    """The bytes of all tokens of a vocabulary in one table with offsets: all that decoding needs."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        back = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.ordinary = list(parts["model"]["vocab"].values())
        spelled = {token: bytes(back[c] for c in name) for name, token in parts["model"]["vocab"].items()}
        spelled |= {token: content.encode() for content, token in self.special.items()}
        in_order = [spelled.get(token, b"") for token in range(max(spelled) + 1)]
        self._offsets = np.zeros(len(in_order) + 1, dtype=np.int64)
        np.cumsum([len(b) for b in in_order], out=self._offsets[1:])
        self._bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)

    def spelling(self, token: int) -> bytes:
        """The bytes that a token stands for."""
        return self._bytes[self._offsets[token] : self._offsets[token + 1]].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        lengths = self._offsets[ids + 1] - self._offsets[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._offsets[ids] - ends + lengths, lengths)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


class BytePairTokenizer:
    """Exact encoder for one byte-level BPE vocabulary."""

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        self._ids: dict[str, int] = parts["model"]["vocab"]
        self._symbols = dict(enumerate(byte_symbols()))
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"])
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._made_of = {"".join(pair): (pair, rank) for pair, rank in self._ranks.items()}
        self._edges: dict[int, tuple[list[tuple[str, int]], list[tuple[str, int]]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._matches = ahocorasick.Automaton()
        self._names = [""] * (max(self._ids.values()) + 1)
        self._shorter = [-1] * len(self._names)  # the longest other token that a token begins with
        for name, token in self._ids.items():
            self._names[token] = name
            self._matches.add_word(name, (len(name), token))
            self._shorter[token] = next((self._ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self._ids), -1)
        self._matches.make_automaton()
        self.special: dict[str, int] = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self._special_pattern = (
            re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self._known = _KnownPieces(self)

    def _sides(self, token: int) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """What stands first and last in a token while it is merged, each with the rank that ends it."""
        known = self._edges.get(token)
        if known is None:
            never = len(self._ranks)
            sides = []
            for side in (0, 1):
                name, ends = self._names[token], never
                met = [(name, ends)]
                while len(name) > 1:
                    halves, ends = self._made_of[name]
                    name = halves[side]
                    met.append((name, ends))
                sides.append(met[::-1])
            known = self._edges[token] = (sides[0], sides[1])
        return known

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens can stand next to each other.

        They can if at no time of the merging the pair across their border
        comes before the merges that build the tokens themselves. Of equal
        pairs the one further left is merged first.
        """
        known = self._fits.get((left, right))
        if known is None:
            never = len(self._ranks)
            lasts, firsts = self._sides(left)[1], self._sides(right)[0]
            i = j = 0
            known = True
            while known and (i < len(lasts) and j < len(firsts)):
                (last, last_ends), (first, first_ends) = lasts[i], firsts[j]
                across = self._ranks.get((last, first), never)
                known = across == never or across >= last_ends or across > first_ends
                if last_ends <= first_ends:
                    i += 1
                else:
                    j += 1
            if len(self._fits) >= REMEMBERED_PAIRS:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece by longest matches, going back where neighbours do not fit."""
        text = "".join(map(self._symbols.__getitem__, piece.encode("utf-8", "surrogatepass")))
        token = self._ids.get(text)
        if token is not None:
            return [token]
        longest = array("i", [-1]) * len(text)
        for last, (length, token) in self._matches.iter(text):
            longest[last + 1 - length] = token  # longer matches from a place end later
        path: list[int] = []
        lost = bytearray(len(text) + 1)  # places that no encoding of the whole piece passes
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0 and (lost[at + len(self._names[token])] or (path and not self.fit(path[-1], token))):
                token = self._shorter[token]
            if token >= 0:
                path.append(token)
                at += len(self._names[token])
                token = longest[at] if at < len(text) else -1
            else:
                lost[at] = 1
                token = path.pop()
                at -= len(self._names[token])
                token = self._shorter[token]
        return path

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text, special tokens in it included."""
        known = self._known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if self._special_pattern is None or not self._special_pattern.search(text):
            return np.frombuffer(b"".join(map(known.__getitem__, pieces(text))), dtype=np.uint32)
        ids = []
        for part in self._special_pattern.split(text):
            if part in self.special:
                ids.append(np.uint32(self.special[part]).tobytes())
            else:
                ids.extend(map(known.__getitem__, pieces(part)))
        return np.frombuffer(b"".join(ids), dtype=np.uint32)


class _KnownPieces(dict):
    """Ids of pieces met before, as the bytes of 32-bit numbers."""

    def __init__(self, tokenizer: BytePairTokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._tokenizer.encode_piece(piece), dtype=np.uint32).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def load(spec: str) -> BytePairTokenizer:
    """The encoder for the text of a file, built once in a Python process."""
    return BytePairTokenizer(spec)


@lru_cache(maxsize=2)
def load_bytes(spec: str) -> TokenBytes:
    """The decoding table for the text of a file, built once in a Python process."""
    return TokenBytes(spec)


def read_spec(path: str | Path) -> str:
    """The text of a tokenizer file that the driver can read."""
    return Path(path).read_text(encoding="utf-8")


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32), type=kind))


def encode_column(text: Column | str, spec: str) -> Column:
    """Token ids of a text column, as an array of int."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load(spec)
        for texts in batches:
            yield _lists([tokenizer.encode(t) for t in texts.to_pylist()], pa.int32())

    return encoded(text)


def decode_column(ids: Column | str, spec: str) -> Column:
    """The text of a column of token ids; a null list gives the empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_bytes(spec)
        for lists in batches:
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(np.nan_to_num(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64))
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            yield pa.array([table.decode(flat[a:b]) for a, b in zip(starts, ends)], type=pa.string())

    return decoded(ids)


def round_trip_column(text: Column | str, spec: str) -> Column:
    """Token ids of a text column and the text that they decode to, as a struct ``(ids, decoded)``.

    Both come from one Python worker, so a task holds one tokenizer.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def recoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, table = load(spec), load_bytes(spec)
        for texts in batches:
            ids = [tokenizer.encode(t.as_py()) for t in texts]
            decoded = pa.array((table.decode(i) for i in ids), type=pa.string(), size=len(ids))
            yield pa.StructArray.from_arrays([_lists(ids, pa.int32()), decoded], ["ids", "decoded"])

    return recoded(text)


@lru_cache(maxsize=2)
def compiled(spec: str) -> tiktoken.Encoding:
    """A compiled encoder for the same file, for jobs that need ids fast and no more.

    It gives the ids of ``BytePairTokenizer``, special tokens in texts included.
    """
    table = load_bytes(spec)
    ranks = {table.spelling(token): token for token in table.ordinary}
    return tiktoken.Encoding("from-file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=table.special)


def ids_of(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text by the compiled encoder; null counts as empty."""
    return encoder.encode_to_numpy(text or "", allowed_special="all")
