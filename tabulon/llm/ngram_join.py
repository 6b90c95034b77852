"""Documents whose sets of word shingles are alike, joined by T-occurrence search.

Texts with the same set are one class, and only classes are compared. To find
candidates, shingles are put in one order, those that many texts repeat last;
two sets that are alike enough share many of their first shingles. Candidates
meet in blocks around the smallest set of each shared shingle, and a block is an
inverted index: for each set, the short lists of its shingles are counted together, the
long ones are only probed for documents that may still reach the required
number of occurrences (DivideSkip). The order decides how much work there is,
never what is found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.words import chunks, pack, shingle_hashes, split_words, unpack, utf8_parts
from tabulon.operators.skew import join_group_values
from tabulon.session import shared_dir

#: Shingles put last, at most: 8 MB that every task gets.
FREQUENT_SHINGLES = 1_000_000
#: More of a set's first shingles, in per cent of the set, than two sets need to share one.
#: Sets that are alike share as many as were added, which rules out those with a passage in common.
ADDED_PERCENT = 10
#: Sets in one part of a block; larger blocks are compared part by part.
SETS_AT_ONCE = 1_000


def text_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, for some texts at a time."""
    data, bounds = utf8_parts(texts)
    for first, last in chunks(bounds):
        hashes, offsets = shingle_hashes(split_words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]), size)
        yield [np.unique(hashes[offsets[i] : offsets[i + 1]]) for i in range(last - first)]


def set_id(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, set_id and n_shingles of each document, and in some rows shingles that neighbouring texts repeat."""
    schema = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("n_shingles", pa.int64()), ("repeated", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, repeated = [], [], []
            for sets in text_sets(batch.column(1), size):
                values, times = np.unique(np.concatenate(sets), return_counts=True)
                repeated += [values[times > 1].view(np.int64), *[None] * (len(sets) - 1)]
                ids += map(set_id, sets)
                counts += map(len, sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(repeated, schema[3].type)], schema=schema)

    return documents.mapInArrow(run, "doc_id long, set_id long, n_shingles long, repeated array<long>")


def most_frequent(sets: DataFrame) -> np.ndarray:
    """Up to FREQUENT_SHINGLES of the shingles repeated in most places, sorted."""
    counts = sets.select(F.explode("repeated").alias("shingle")).groupBy("shingle").count()
    room, least = FREQUENT_SHINGLES, None
    for r in counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        room -= r["n"]
        if room < 0:
            break
        least = r["count"]
    if least is None:
        return np.zeros(0, np.uint64)
    found = counts.where(F.col("count") >= least).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def first_shingles(documents: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """The shingles of each set of which two sets that are alike share one: shingle, set_id, n_shingles."""
    last = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in text_sets(batch.column(0), size):
                shingles, ids, sizes = [], [], []
                for own in sets:
                    if len(own):
                        late = np.zeros(len(own), bool)
                        if len(last.value):
                            late = last.value[np.minimum(np.searchsorted(last.value, own), len(last.value) - 1)] == own
                        n = len(own) - -(-percent * len(own) // 100) + max(1, ADDED_PERCENT * len(own) // 100)
                        shingles.append(np.concatenate([own[~late][:n], own[late][: max(0, n - int((~late).sum()))]]))
                        ids.append(np.full(n, set_id(own)))
                        sizes.append(np.full(n, len(own)))
                if ids:
                    columns = [np.concatenate(shingles).view(np.int64), np.concatenate(ids), np.concatenate(sizes).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "set_id", "n_shingles"])

    return documents.select("text").mapInArrow(run, "shingle long, set_id long, n_shingles int")


def candidates(firsts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The sets to compare around each hub: hub, set_id, doc_id, sets (around the hub), parts and own (part).

    The sets of a shingle are ordered by size, around the smallest as their hub.
    Where one is too large to be like the one before it, no pair reaches across, so
    another hub begins there. Sets that share too few shingles with all others
    together are left out.
    """
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "set_id")
    before = F.lag("n_shingles").over(by_size)
    begins = before.isNull() | (100 * before < percent * F.col("n_shingles"))
    hub = F.last(F.when(F.col("begins"), F.col("set_id")), ignorenulls=True).over(by_size)
    around = firsts.withColumn("begins", begins).withColumn("hub", hub).where("hub <> set_id")
    pairs = around.groupBy("hub", "set_id").agg(F.count("*").alias("shared")).checkpoint()

    shared = pairs.select("set_id", "shared").unionAll(pairs.select("hub", "shared"))  # a hub's count may be too high, never too low
    partner = F.ceil(F.col("n_shingles") * percent / 100)  # the least size of a set that is like this one
    wanted = F.greatest(F.lit(1), F.floor(partner * ADDED_PERCENT / 100))
    kept = shared.groupBy("set_id").agg(F.sum("shared").alias("shared")).join(classes, "set_id").where(F.col("shared") >= wanted).select("set_id", "doc_id")
    members = pairs.select("hub", "set_id").unionAll(pairs.select("hub", F.col("hub").alias("set_id")).distinct()).join(kept, "set_id").checkpoint()
    sizes = members.groupBy("hub").agg(F.count("*").alias("sets")).where("sets > 1").checkpoint()
    sized = join_group_values(members, sizes, "hub", "sets", members.count()).where("sets > 1")
    parts = F.ceil(F.col("sets") / SETS_AT_ONCE).cast("int")
    return sized.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")).checkpoint()


def block(i: Column, j: Column) -> Column:
    return F.struct("hub", i.alias("i"), j.alias("j")).alias("block")


def home_blocks(around: DataFrame) -> DataFrame:
    """doc_id and block: each set is compared with those in its part, and with the hub, which is in every part."""
    hubs = around.where((F.col("hub") == F.col("set_id")) & (F.col("parts") > 1)).withColumn("own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return around.select("doc_id", block(F.col("own"), F.col("own"))).unionAll(hubs.select("doc_id", block(F.col("own"), F.col("own"))))


def other_blocks(around: DataFrame, components: DataFrame) -> DataFrame:
    """doc_id and block for sets that aren't linked to their hub so far, each with all parts but its own.

    Sets linked to the hub needn't be compared with each other, so copies of a text
    cost work in proportion to their number.
    """
    large = around.where("parts > 1")
    named = large.join(components, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    rows = named.count()
    hubs = named.where("hub = set_id").select("hub", F.col("component").alias("home"), F.col("sets").alias("around"))
    apart = join_group_values(named.drop("parts", "sets"), hubs, "hub", "around", rows).where("home IS NULL OR component <> home").select("hub", "doc_id", "set_id")
    apart = apart.checkpoint()
    groups = apart.groupBy("hub").agg(F.ceil(F.count("*") / SETS_AT_ONCE).cast("int").alias("groups"))
    groups = groups.join(large.select("hub", F.col("sets").alias("around"), F.col("parts").alias("all_parts")).distinct(), "hub").checkpoint()
    seeking = join_group_values(apart, groups, "hub", "around", rows).select(
        "doc_id", "hub", F.pmod(F.xxhash64("set_id"), F.col("groups")).cast("int").alias("group"), F.explode(F.sequence(F.lit(0), F.col("all_parts") - 1)).alias("part")
    )
    sought = join_group_values(large.select("hub", "doc_id", "own"), groups, "hub", "around", rows).where("groups IS NOT NULL").select(
        "doc_id", "hub", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.col("own").alias("part")
    )
    return seeking.unionAll(sought).select("doc_id", block(-1 - F.col("group"), F.col("part")))


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all lists' entries, one list after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets alike enough, by index; as many as connect each group of them.

    Sets are taken by size, each as a query against those before it. A partner
    shares at least `percent` of the query's shingles, so it occurs in that many
    of its inverted lists, and in all but L of them if the L longest are left out.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    record = np.repeat(np.arange(len(order)), sizes)
    elements = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1].ravel()
    keys = np.sort(elements * len(order) + record)  # inverted lists, one after the other, each by record
    posted = keys % len(order)
    bounds = np.searchsorted(keys, np.arange(elements.max() + 2) * len(order))
    ends = np.cumsum(sizes)
    group = np.arange(len(order))
    links = []
    for q in range(1, len(order)):
        own = elements[ends[q] - sizes[q] : ends[q]]
        lengths = bounds[own + 1] - bounds[own]
        needed = -(-percent * len(own) // 100)
        longest = int(lengths.max())
        if longest == 1:
            continue
        skipped = min(needed - 1, int(needed / (0.05 * math.log2(longest) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = own[by_length[: len(own) - skipped]], own[by_length[len(own) - skipped :]]
        times = np.bincount(posted[gather(bounds[short], bounds[short + 1] - bounds[short])], minlength=len(order))[:q]
        found = np.flatnonzero((times >= needed - skipped) & (100 * sizes[:q] >= percent * len(own)) & (group[:q] != group[q]))
        if len(found) and skipped:
            probes = (long[:, None] * len(order) + found[None]).ravel()
            hit = keys[np.minimum(np.searchsorted(keys, probes), len(keys) - 1)] == probes
            times[found] += hit.reshape(len(long), -1).sum(0)
        shared = times[found]
        for p in found[100 * shared >= percent * (len(own) + sizes[found] - shared)].tolist():
            if group[p] != group[q]:
                links.append((order[p], order[q]))
                group[group == group[p]] = group[q]
    return links


def block_links(documents: DataFrame, blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links a, b between the documents that `blocks` (doc_id, blocks) names, searched block by block."""
    fields = [("hub", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("doc_id", pa.int64()), ("shingles", pa.binary())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, at = batch.column(0).to_pylist(), batch.column(2).to_pylist(), 0
            for sets in text_sets(batch.column(1), size):
                rows = [(p["hub"], p["i"], p["j"], ids[at + k], pack(own)) for k, own in enumerate(sets) for p in places[at + k]]
                at += len(sets)
                yield pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=pa.schema(fields))

    def search(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_pylist()
        found = links_within([unpack(b) for b in block["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()), "b": pa.array([ids[b] for _, b in found], pa.int64())})

    sent = documents.join(blocks, "doc_id").select("doc_id", "text", "blocks").mapInArrow(send, "hub long, i int, j int, doc_id long, shingles binary")
    return sent.groupBy("hub", "i", "j").applyInArrow(search, "a long, b long")


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents are linked if they share at least `percent` per cent of the
    union of their distinct `size`-word shingles; component_id is the least doc_id
    that links lead to. A text with fewer words has one shingle, all of them; null
    and wordless texts have none and are linked with nothing. Repeated rows have a
    row each. Rows without doc_id are linked through their text only.
    """
    shared_dir(documents.sparkSession)
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = shingle_sets(docs, size).checkpoint()
    known = sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    classes = known.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    firsts = first_shingles(docs, most_frequent(sets), size, percent)
    around = candidates(firsts, classes, percent)

    def links(blocks: DataFrame) -> DataFrame:
        return block_links(docs, blocks.groupBy("doc_id").agg(F.collect_set("block").alias("blocks")), size, percent)

    near = links(home_blocks(around)).checkpoint()
    components = connected_components(near)
    if not around.where("parts > 1").isEmpty():
        components = connected_components(near.unionAll(links(other_blocks(around, components))))
    named = classes.join(components, F.col("doc_id") == F.col("node"), "left").select("set_id", F.coalesce("component", "doc_id").alias("component"), "copies").checkpoint()
    return join_group_values(known, named, "set_id", "copies", known.count()).select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
