"""A uniform shuffle of a table into shards of exactly equal size.

How many rows of each input partition go to each shard is drawn first: the
matrix of these counts follows the multivariate hypergeometric distribution that
a uniform shuffle would give it. Rows are permuted within their partition, the
first ones go to shard 0, the next to shard 1 and so on, and each shard is
permuted again. Only row keys are moved, never texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import shared_dir


#: numpy draws exactly from up to so many items.
NUMPY_ITEMS = 10**9


def draw(rng: np.random.Generator, wanted: int, others: int, draws: int) -> int:
    """How many of `draws` items, taken without replacement, are among the `wanted` ones, for any number of items.

    Inversion over the counts within 12 deviations of the mean; what lies beyond is
    less likely than a random number can tell.
    """
    total = wanted + others
    low, high = max(0, draws - others), min(draws, wanted)
    if low == high:
        return low
    mean = draws * wanted / total
    spread = 12 * (mean * (others / total) + 1) ** 0.5 + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((wanted - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (others - draws + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right")])


def draw_each(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of `draws` places, taken without replacement, are in each shard's `room`."""
    if room.sum() < NUMPY_ITEMS:
        return rng.multivariate_hypergeometric(room, draws, method="marginals")
    taken, others = np.zeros_like(room), int(room.sum())
    for s, own in enumerate(room.tolist()):
        others -= own
        taken[s] = draw(rng, own, others, draws)
        draws -= int(taken[s])
    return taken


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most.

    The partitions are halved again and again, and the places that go to either half
    are drawn, so that only the first few draws are from very many items.
    """
    rng = np.random.default_rng(seed)
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    total = int(before[-1])
    matrix = np.zeros((len(counts), shards), np.int64)
    halves = [(0, len(counts), np.array([total // shards + (s < total % shards) for s in range(shards)]))] if counts else []
    while halves:
        first, last, room = halves.pop()
        if last - first == 1:
            matrix[first] = room
            continue
        middle = (first + last) // 2
        taken = draw_each(rng, room, int(before[middle] - before[first]))
        halves += [(first, middle, taken), (middle, last, room - taken)]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The rows with `shard`, from 0, and `slot`, their gapless place in the shard, from 0.

    `rows` should hold keys and figures only; they are written once to the folder
    in `spark.checkpoint.dir`, so that later steps agree on them whatever executor
    is lost. Nulls and repeated rows are dealt like any others, and an empty table
    gives none. Columns named `shard` or `slot` are replaced.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*kept).alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    counts = sorted((r["part"], r["count"]) for r in keyed.groupBy("part").count().collect())  # one number a partition
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = [(p, row) for (p, _), row in zip(counts, np.cumsum(matrix, 1).tolist(), strict=True)]
    sent = spark.createDataFrame(bounds, "part int, bounds array<bigint>")

    def order(salt: int) -> list:
        return [F.xxhash64(F.col("at"), F.lit(seed), F.lit(salt)), F.col("at")]

    local = keyed.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(*order(1))))
    dealt = local.join(sent, "part").select(
        "row", "at", F.size(F.filter("bounds", lambda b: b < F.col("place"))).alias("shard"),
        F.pmod(F.xxhash64(F.col("at"), F.lit(seed), F.lit(2)), F.lit(max(1, len(counts)))).alias("block"),
    )
    blocks = dealt.groupBy("shard", "block").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("shard", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order(3)))
    placed = dealt.withColumn("within", within).join(blocks, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
