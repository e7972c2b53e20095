"""Near-duplicate documents by SimHash fingerprints and covering masks.

A document's fingerprint holds, for each bit, whether most of its word shingles'
hashes have that bit. To find all pairs of fingerprints that differ in at most
``radius`` bits, ``2 ** (radius + 1) - 1`` masks are laid over them. They are
built so that any set of up to ``radius`` bits is left out by at least one mask:
each bit position is given a non-zero vector of ``radius + 1`` bits, each mask a
non-zero vector too, and a mask keeps the positions whose vector has an odd
overlap with its own. Up to ``radius`` vectors always leave a direction that
overlaps none of them oddly. So every such pair agrees on all that some mask
keeps and meets in that mask's table; no pair within the radius is missed.

Equal fingerprints are first reduced to one. Within a table, those that agree
under the mask are compared, and only what links them into groups is passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.components import connected_components

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Up to this many fingerprints that agree under a mask are compared one by one;
#: among more, every fingerprint within the radius is looked up. Both find the same.
COMPARED = 512


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a whole text over shingles of ``shingle`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words, or null, has 0.
    """
    joined = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(ends)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a 64-bit integer (its bits, signed)."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text)))


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out any given set of up to ``radius`` bits."""
    vectors = range(1, 1 << (radius + 1))
    return [
        sum(1 << bit for bit in range(BITS) if (own & vectors[bit % len(vectors)]).bit_count() % 2) for own in vectors
    ]


def _close_pairs(values: np.ndarray, group: np.ndarray, free: list[np.ndarray], radius: int) -> Iterator[np.ndarray]:
    """Index pairs within the radius among sorted ``values`` of equal ``group``.

    ``free`` has, for each group's table, what two of its values can differ in.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    size_of = np.repeat(sizes, sizes)
    for step in range(1, min(COMPARED, int(sizes.max()))):
        first = np.flatnonzero((size_of[:-step] > step) & (size_of[:-step] <= COMPARED) & (group[:-step] == group[step:]))
        near = first[np.bitwise_count(values[first] ^ values[first + step]) <= radius]
        yield np.stack([near, near + step])
    for start, size in zip(starts[sizes > COMPARED], sizes[sizes > COMPARED]):
        own = values[start : start + size]
        for difference in free[start]:
            other = own ^ difference
            at = np.minimum(np.searchsorted(own, other), size - 1)
            found = np.flatnonzero((own[at] == other) & (own < other))
            yield np.stack([start + found, start + at[found]])


def _smallest_linked(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of n items the smallest one that pairs lead to."""
    label = np.arange(n)
    while True:
        low = label[pairs].min(axis=0)
        before = label.copy()
        np.minimum.at(label, label[pairs[0]], low)
        np.minimum.at(label, label[pairs[1]], low)
        while (label != label[label]).any():
            label = label[label]
        if (label == before).all():
            return label


def linked_fingerprints(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """``(src, dst)`` links that join fingerprints within ``radius`` bits into groups.

    ``fingerprints`` has one column of distinct 64-bit integers. Two are joined by
    a chain of links if and only if a chain of pairs within the radius joins them.
    """
    masks = covering_masks(radius)
    name = fingerprints.columns[0]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.explode(F.array([F.struct(F.lit(i).alias("mask"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)]))
    differences = []
    for mask in masks:
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        sums = [sum(bits) for n in range(1, radius + 1) for bits in combinations(free, n)]
        differences.append(np.array(sums, dtype=np.uint64))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches([], schema=pa.schema([("mask", pa.int32()), ("key", pa.int64()), ("value", pa.int64())]))

        def linked(rows: pa.Table) -> pa.RecordBatch:
            mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
            values = rows["value"].to_numpy().view(np.uint64)
            order = np.lexsort((values, key, mask))
            mask, key, values = mask[order], key[order], values[order]
            group = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            found = list(_close_pairs(values, group, _Differences(differences, mask), radius))
            label = _smallest_linked(len(values), np.concatenate(found, axis=1)) if found else np.arange(len(values))
            own = np.flatnonzero(label != np.arange(len(values)))
            return pa.RecordBatch.from_pydict({"src": values[own].view(np.int64), "dst": values[label[own]].view(np.int64)})

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            if len(held) < 1 << 20:
                continue
            # The last key may go on in the next batch; all others are complete.
            mask, key = held["mask"].to_numpy(), held["key"].to_numpy()
            cut = int(np.flatnonzero((mask == mask[-1]) & (key == key[-1]))[0])
            if cut:
                yield linked(held.slice(0, cut))
                held = held.slice(cut)
        if len(held):
            yield linked(held)

    return (
        fingerprints.select(tables.alias("__t"), F.col(name).alias("value"))
        .select("__t.mask", "__t.key", "value")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(links, "src bigint, dst bigint")
    )


class _Differences:
    """What values can differ in, by row: the list of the row's mask."""

    def __init__(self, by_mask: list[np.ndarray], mask: np.ndarray) -> None:
        self._by_mask, self._mask = by_mask, mask

    def __getitem__(self, row: int) -> np.ndarray:
        return self._by_mask[self._mask[row]]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. All
    documents without a word have fingerprint 0 and are linked like others.
    Repeated rows stay repeated. Needs a checkpoint folder.
    """
    known = add_fingerprints(docs.select("doc_id", "text"), shingle=shingle).select("doc_id", "fingerprint").checkpoint()
    distinct = known.groupBy("fingerprint").agg(F.min("doc_id").alias("__smallest")).checkpoint()
    labels = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "__group", F.coalesce("label", "fingerprint")
    )
    smallest = grouped.groupBy("__group").agg(F.min("__smallest").alias("component_id"))
    # Stored first: a fingerprint that very many documents share can then be split in the last join.
    groups = grouped.join(smallest, "__group").select("fingerprint", "component_id").checkpoint()
    return known.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
