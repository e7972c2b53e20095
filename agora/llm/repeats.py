"""Remove word passages that documents with a smaller id already contain.

A passage counts from ``window`` words on. Every text is cut into blocks of half a
window that do not overlap; any passage long enough covers one of them in full.
These blocks are the index. Every run of as many words, at every place of every
text, is looked up in it. A hit anchors a possible repeat, and around it the runs of
a whole window are compared across documents, which extends it to the longest exact
repeat: its windows overlap and their union is removed.

Texts travel in slices, groups of documents that were read together, compressed. A
slice asks for each distinct run once, however many of its documents have it, and
settles repeats among its own documents itself. What is shuffled beside the slices
are sorted 64-bit hashes. So a passage that a third of all documents share costs one
hash for each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.words import Words, by_bytes, range_hashes, split_words

#: Text bytes in a slice; a longer document has a slice of its own.
SLICE_BYTES = 2 << 20
#: Slices of different partitions get ids this far apart.
PARTITION_STEP = 1 << 33


def to_bytes(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, lowest bytes first, which compresses well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress groups of documents into single rows."""
    done = TaskContext.get().partitionId() * PARTITION_STEP
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for whole in batches:
        for batch in by_bytes(whole, "text", SLICE_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array([done], pa.int64()), "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
            )
            done += 1


def _documents(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


class _Runs:
    """All runs of ``length`` words in the documents of a slice that have ``least`` words."""

    def __init__(self, words: Words, hashes: np.ndarray, ids: pa.Array, length: int, least: int) -> None:
        sizes = np.diff(words.first)
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(hashes))
        usable = (sizes >= least) & ids.is_valid().to_numpy(zero_copy_only=False)
        self.at = np.flatnonzero(usable[self.text] & (words.first[self.text + 1] - at >= length))
        self.text = self.text[self.at]
        self.place = self.at - words.first[self.text]
        self.hash = range_hashes(hashes, self.at, self.at + length)
        self.doc_id = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)[self.text]

    def distinct(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, the smallest document with each, and which of them each run has."""
        found, group = np.unique(self.hash[chosen], return_inverse=True)
        smallest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, self.doc_id[chosen])
        return found, smallest, group


def _dealt(slice_id: int, slots: int, hashes: np.ndarray, more: Callable[[slice], bytes]) -> Iterator[dict]:
    """One row for each slot, an equal range of hash values, with the hashes that fall in it."""
    borders = [int(i * ((1 << 64) / slots)) for i in range(1, slots)]
    cuts = [0, *np.searchsorted(hashes, np.array(borders, dtype=np.uint64)).tolist(), len(hashes)]
    for slot, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            yield {"slot": slot, "slice": slice_id, "hashes": to_bytes(hashes[start:end]), "more": more(slice(start, end))}


_DEALT = pa.schema([("slot", pa.int32()), ("slice", pa.int64()), ("hashes", pa.binary()), ("more", pa.binary())])
_DEALT_SQL = "slot int, slice bigint, hashes binary, more binary"
_FOUND = pa.schema([("slice", pa.int64()), ("found", pa.binary())])


def _by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one slot at a time, from rows in the order of slots."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["slot"]):
        yield list(group)


def _found(rows: list[dict], hashes: list[np.ndarray]) -> pa.RecordBatch:
    kept = [(row["slice"], to_bytes(h)) for row, h in zip(rows, hashes) if len(h)]
    return pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], t) for i, t in enumerate(_FOUND.types)], schema=_FOUND)


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice the runs that are a block somewhere and that another slice has too."""
    for rows in _by_slot(batches):
        asked = [from_bytes(row["hashes"]) for row in rows]
        blocks = np.unique(np.concatenate([from_bytes(row["more"]) for row in rows]))
        values, times = np.unique(np.concatenate(asked), return_counts=True)
        hits = np.intersect1d(values[times > 1], blocks, assume_unique=True)
        yield _found(rows, [np.intersect1d(a, hits, assume_unique=True) for a in asked])


def _earlier_elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice the windows that a document of another slice with a smaller id has."""
    for rows in _by_slot(batches):
        asked = [from_bytes(row["hashes"]) for row in rows]
        docs = [np.frombuffer(row["more"], dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for row in rows]
        values, group = np.unique(np.concatenate(asked), return_inverse=True)
        smallest = np.full(len(values), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, np.concatenate(docs))
        yield _found(rows, [a[smallest[np.searchsorted(values, a)] < d] for a, d in zip(asked, docs)])


def _joined(found: list[bytes] | None) -> np.ndarray:
    """All hashes found for a slice, sorted; none if nothing was."""
    return np.sort(np.concatenate([from_bytes(f) for f in found])) if found else np.zeros(0, dtype=np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among sorted known ones."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each."""
    text_end = np.repeat(words.offsets[1:], np.diff(words.first))
    following = np.minimum(np.r_[words.starts[1:], len(words.data)], text_end)
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, following[removed], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    before = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum(kept, out=before[1:])
    offsets = before[words.offsets]
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(words.data[kept].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def drop_repeats(
    docs: DataFrame, window: int = 50, slots: int | None = None, counts: tuple[str, str] = ("n_words", "n_removed")
) -> DataFrame:
    """``docs`` without the words of passages that a smaller ``doc_id`` has.

    A word goes if some ``window`` consecutive words around it, as they are in the
    input, also occur in a row with a smaller ``doc_id``. White space after it goes
    too; texts that lose nothing are unchanged. Adds how many words a text had and lost, in
    columns named by ``counts``, which replace columns of these names. All rows and other columns stay. Null texts stay null and have no words;
    rows without ``doc_id`` neither lose words nor take them from others; of repeated
    rows neither is smaller. Names that begin with two underscores are reserved.

    ``slots`` is how many parts the hash values are compared in, by default four for
    each shuffle partition; one part must fit in a task's memory. The input should
    give the same rows in the same order when it is read again, as files do.
    """
    docs = docs.drop(*counts)
    block = window // 2
    slots = slots or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = docs.mapInArrow(_slices, "slice bigint, documents binary").repartition("slice")

    def runs_of(documents: bytes) -> tuple[pa.RecordBatch, Words, np.ndarray]:
        batch = _documents(documents)
        words = split_words(batch["text"])
        return batch, words, words.hashes()

    def ask_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                batch, words, hashes = runs_of(row["documents"])
                runs = _Runs(words, hashes, batch["doc_id"], block, window)
                blocks = np.unique(runs.hash[runs.place % block == 0])
                found = np.unique(runs.hash)

                def own_blocks(part: slice) -> bytes:
                    low, high = np.searchsorted(blocks, [found[part][0]])[0], np.searchsorted(blocks, [found[part][-1]], "right")[0]
                    return to_bytes(blocks[low:high])

                yield pa.RecordBatch.from_pylist(list(_dealt(row["slice"], slots, found, own_blocks)), schema=_DEALT)

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                batch, words, hashes = runs_of(row["documents"])
                anchors = _Runs(words, hashes, batch["doc_id"], block, window)
                hit = np.zeros(len(hashes) + 1, dtype=np.int64)
                hit[anchors.at + 1] = _among(anchors.hash, _joined(row["found"]))
                hits = np.cumsum(hit)
                runs = _Runs(words, hashes, batch["doc_id"], window, window)
                near = np.flatnonzero(hits[runs.at + window - block + 1] > hits[runs.at])
                found, smallest, _ = runs.distinct(near)
                packed = _dealt(row["slice"], slots, found, lambda part: smallest[part].view(np.uint8).reshape(-1, 8).T.tobytes())
                yield pa.RecordBatch.from_pylist(list(packed), schema=_DEALT)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                batch, words, hashes = runs_of(row["documents"])
                runs = _Runs(words, hashes, batch["doc_id"], window, window)
                _, smallest, group = runs.distinct()
                later = runs.at[(runs.doc_id > smallest[group]) | _among(runs.hash, _joined(row["found"]))]
                change = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(change, later, 1)
                np.add.at(change, later + window, -1)
                removed = np.cumsum(change[:-1]) > 0
                total = np.r_[0, np.cumsum(removed)]
                text = pc.if_else(batch["text"].is_null(), None, _without(words, removed))
                columns = [text if name == "text" else batch[name] for name in batch.schema.names]
                sizes = [pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))]
                yield pa.RecordBatch.from_arrays([*columns, *sizes], names=[*batch.schema.names, *counts])

    def answered(asked: DataFrame, answer: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
        found = asked.repartition("slot").sortWithinPartitions("slot").mapInArrow(answer, "slice bigint, found binary")
        return slices.join(found.groupBy("slice").agg(F.collect_list("found").alias("found")), "slice", "left")

    anchored = answered(slices.mapInArrow(ask_blocks, _DEALT_SQL), _shared_anchors)
    repeated = answered(anchored.mapInArrow(ask_windows, _DEALT_SQL), _earlier_elsewhere)
    more = [T.StructField(name, T.LongType()) for name in counts]
    return repeated.mapInArrow(remove, T.StructType([*docs.schema.fields, *more]))
