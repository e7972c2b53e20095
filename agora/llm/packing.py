"""Pack tokenized documents into training sequences of a fixed length.

Each partition keeps a bounded number of sequences open. A document goes into
the open sequence where it leaves the least room; when it fits nowhere, the
fullest sequence is closed to make room for a new one. A gap in it that is worth
filling takes the head of the document first. At the end of the partition the
sequences still open are merged: their pieces are laid end to end and cut at the
sequence length, so that only the last one is not full.

Partitions are packed on their own: nothing is shuffled, memory is bounded by
the open sequences and one batch of texts, and a lost task repeats just its own
part. At most one sequence of a partition is left with room in it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from agora.llm import bpe
from agora.llm.words import by_bytes

#: Sequences of different partitions get ids this far apart.
PARTITION_STEP = 1 << 33

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)

#: A piece of a document: its id, where it starts there, its token ids, the document's length.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Best-fit packing with at most ``open_sequences`` sequences open.

    Gaps of up to ``slack`` tokens are left as padding rather than filled with
    a few tokens of a document that would be cut for them.
    """

    def __init__(self, length: int, open_sequences: int, slack: int) -> None:
        self.length, self.most, self.slack = length, open_sequences, slack
        self.room: list[tuple[int, int]] = []  # room left and key of each open sequence, in order
        self.open: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; gives the sequences that this completes."""
        start, total = 0, len(ids)
        while total - start >= self.length:
            yield [(doc_id, start, ids[start : start + self.length], total)]
            start += self.length
        while start < total:
            left = total - start
            at = bisect_left(self.room, (left, -1))
            if at == len(self.room) and len(self.room) == self.most:
                room, key = self.room.pop(0)
                pieces = self.open.pop(key)
                if room > self.slack:
                    pieces.append((doc_id, start, ids[start : start + room], total))
                    start += room
                yield pieces
                continue
            if at == len(self.room):
                room, key = self.length, self.opened
                self.opened += 1
                self.open[key] = []
            else:
                room, key = self.room.pop(at)
            self.open[key].append((doc_id, start, ids[start:], total))
            if room == left:
                yield self.open.pop(key)
            else:
                insort(self.room, (room - left, key))
            start = total

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is still open into full sequences and a last one."""
        merged: list[Piece] = []
        room = self.length
        for _, key in self.room:
            for doc_id, start, ids, total in self.open[key]:
                while len(ids):
                    merged.append((doc_id, start, ids[:room], total))
                    taken = len(merged[-1][2])
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        yield merged
                        merged, room = [], self.length
        if merged:
            yield merged


def pack(
    docs: DataFrame,
    spec: str,
    length: int = 2048,
    end_id: int | None = None,
    open_sequences: int = 64,
    slack: int = 16,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences.

    One row for each piece of a document: ``ids`` are its token ids as 32-bit
    little-endian numbers, ``start`` the number of the document's tokens before
    it, ``doc_tokens`` all of the document's tokens. It lies in sequence
    ``sequence_id`` from ``offset`` on; the pieces of a sequence leave no gap.
    ``end_id`` is put after every document. A null text counts as empty, and a
    document without any token has no row. Other columns are ignored, repeated
    documents are packed as often as they occur.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.compiled(spec)
        packer = Packer(length, open_sequences, slack)
        end = np.array([] if end_id is None else [end_id], dtype=np.uint32)
        done = TaskContext.get().partitionId() * PARTITION_STEP

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal done
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    out.append((doc_id, start, ids.astype("<u4").tobytes(), total, done, offset))
                    offset += len(ids)
                done += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECES.types)], schema=PIECES)

        for whole in batches:
            for batch in by_bytes(whole, "text"):
                full: list[list[Piece]] = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    full.extend(packer.add(doc_id, np.concatenate([bpe.ids_of(encoder, text), end])))
                if full:
                    yield rows(full)
        if left := list(packer.finish()):
            yield rows(left)

    return docs.select("doc_id", "text").mapInArrow(
        packed, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
