"""Documents that contain test items of a benchmark.

An item is short, the documents around it may be long, so likeness is measured
as containment: the share of the item's word shingles that a document has. Items
are partitioned by size. The MinHash sketch of an item, its smallest shingle
hashes, is as large as its partition needs: a document that holds enough of the
item holds at least one hash of the sketch. Documents look up their shingles in
the sketches of all partitions that they are large enough for; each hit is then
verified by counting the item's shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import chunks, mark_words, shingle_hashes, split_words, utf8_parts

#: Bytes of the items that are searched for in one pass over the documents; more take more passes.
ITEM_BYTES = 32 << 20


class Partition(NamedTuple):
    """Items of similar size: hash and item of each sketch entry, by hash, and the fewest shingles to hold."""

    hashes: np.ndarray
    items: np.ndarray
    least: int


class Index(NamedTuple):
    ids: np.ndarray
    shingles: list[np.ndarray]
    partitions: list[Partition]


def text_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index and distinct shingle hashes of each text; case and punctuation don't count."""
    data, bounds = utf8_parts(pc.utf8_lower(texts))
    for first, last in chunks(bounds):
        words = split_words(mark_words(data[bounds[first] : bounds[last]]), bounds[first : last + 1] - bounds[first])
        hashes, offsets = shingle_hashes(words, size)
        for i in range(last - first):
            yield first + i, np.unique(hashes[offsets[i] : offsets[i + 1]])


def build_index(ids: np.ndarray, texts: pa.Array, size: int, containment: float) -> Index:
    """Sketches of all items, partitioned by the power of two of their size; items without words have none."""
    shingles = [s for _, s in text_shingles(texts, size)]
    by_size: dict[int, list[int]] = {}
    for i, own in enumerate(shingles):
        if len(own):
            by_size.setdefault(len(own).bit_length(), []).append(i)
    partitions = []
    for members in by_size.values():
        most = max(len(shingles[i]) for i in members)
        sketch = most - math.ceil(containment * most) + 1  # one more than can be missing
        entries = np.concatenate([shingles[i][:sketch] for i in members])
        items = np.concatenate([np.full(min(sketch, len(shingles[i])), i) for i in members])
        order = np.argsort(entries, kind="stable")
        least = math.ceil(containment * min(len(shingles[i]) for i in members))
        partitions.append(Partition(entries[order], items[order], least))
    return Index(ids, shingles, partitions)


def contained_items(index: Index, own: np.ndarray, containment: float) -> Iterator[tuple[int, int, int]]:
    """Item, its shingles in the document and its size, for each item that the document's shingles hold."""
    for part in index.partitions:
        if len(own) < part.least:
            continue
        first = np.searchsorted(part.hashes, own)
        found = own[part.hashes[np.minimum(first, len(part.hashes) - 1)] == own]
        if not len(found):
            continue
        low, high = np.searchsorted(part.hashes, found), np.searchsorted(part.hashes, found, side="right")
        for item in np.unique(np.concatenate([part.items[a:b] for a, b in zip(low, high, strict=True)])):
            wanted = index.shingles[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= containment * len(wanted):
                yield int(item), shared, len(wanted)


def find_contaminated(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    size: int = 5, containment: float = 0.75,
) -> DataFrame:
    """One row for each document and test item that it contains: doc_id, item_id, shared, item_shingles.

    Null and wordless texts contain nothing and are contained in nothing; an item
    shorter than a shingle is found wherever its words follow one another. Repeated documents and items each
    have their own rows. Items are taken in blocks of bounded size, so any number
    of them fits in a task.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    pairs = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = search(documents, own, doc_id, text, size, containment)
        pairs = found if pairs is None else pairs.unionAll(found)
    return pairs


def search(documents: DataFrame, items: pa.Table, doc_id: str, text: str, size: int, containment: float) -> DataFrame:
    """Pairs of all documents with one block of items."""
    ids = items["item_id"].to_pylist()
    data, bounds = utf8_parts(pc.utf8_lower(items["text"]))
    words = np.minimum(np.diff(split_words(mark_words(data), bounds).offsets), size)
    indexes = {}  # by shingle size: items with fewer words than a shingle are looked up as runs of their own length
    for n in np.unique(words[words > 0]).tolist():
        own = np.flatnonzero(words == n)
        indexes[n] = build_index(own, items["text"].take(pa.array(own)), n, containment)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()), ("item_shingles", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_pylist()
            rows = [
                (docs[i], ids[index.ids[item]], shared, wanted)
                for n, index in indexes.items()
                for i, own in text_shingles(batch.column(1), n)
                if len(own)
                for item, shared, wanted in contained_items(index, own, containment)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([],) * 4)], schema=schema)

    wanted = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return wanted.mapInArrow(run, "doc_id long, item_id long, shared long, item_shingles long")
