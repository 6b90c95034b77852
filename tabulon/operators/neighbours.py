"""The nearest other rows of every row, by Euclidean distance, without comparing all pairs.

Space is cut in two again and again, until a region holds a few hundred rows. A row
is first compared with those of its own region; their distances bound how far its
neighbours can be, and only regions that this bound reaches are searched after that.
Rows that lie on the same spot are compared once, however many they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.ranking import top_per_group
from tabulon.operators.skew import join_group_values, number_rows, written

#: Rows that a region should hold, and rows that the cuts are chosen from at most.
REGION_ROWS, SAMPLE_ROWS = 256, 200_000
#: Rows of the sample that a region needs at least for its cut to be a fair one.
LEAST_SAMPLE = 16
PAIRS_AT_ONCE = 1_000_000


class Regions:
    """A tree of cuts; node n has the nodes 2n (up to the cut) and 2n + 1 (beyond it) below it."""

    def __init__(self, sample: np.ndarray, rows: int):
        fair = max(1, len(sample) // LEAST_SAMPLE)
        self.depth = int(np.log2(max(1, min(rows / REGION_ROWS, fair))))
        self.axis = np.zeros(1 << self.depth, np.int64)
        self.cut = np.zeros(1 << self.depth)
        held = {1: sample}
        for node in range(1, 1 << self.depth):
            points = held.pop(node)
            if len(points):
                self.axis[node] = int(np.argmax(np.quantile(points, 0.9, 0) - np.quantile(points, 0.1, 0)))
                self.cut[node] = np.median(points[:, self.axis[node]])
            beyond = points[:, self.axis[node]] > self.cut[node]
            held |= {2 * node: points[~beyond], 2 * node + 1: points[beyond]}

    def of(self, points: np.ndarray) -> np.ndarray:
        """The region that each point lies in."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Point and region for each region that has places no further than `reach`, squared, from a point."""
        at, node = np.arange(len(points)), np.ones(len(points), np.int64)
        away = np.zeros_like(points)  # how far a region is from the point along each axis
        for _ in range(self.depth):
            axis = self.axis[node]
            offset = points[at, axis] - self.cut[node]
            near = 2 * node + (offset > 0)
            further = away.copy()
            further[np.arange(len(at)), axis] = np.maximum(np.abs(offset), away[np.arange(len(at)), axis])
            reached = (further**2).sum(1) <= reach[at]
            at, node, away = np.concatenate([at, at[reached]]), np.concatenate([near, near[reached] ^ 1]), np.concatenate([away, further[reached]])
        return at, node


def nearest(points: np.ndarray, keys: np.ndarray, others: np.ndarray, other_keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point, key and squared distance of the `k` nearest others of each point; ties go to the smaller key."""
    found = []
    k = min(k, len(others))
    step = max(1, PAIRS_AT_ONCE // len(others))
    for start in range(0, len(points), step):
        some = points[start : start + step]
        gaps = sum((some[:, None, j] - others[None, :, j]) ** 2 for j in range(points.shape[1]))
        gaps[keys[start : start + step, None] == other_keys[None]] = np.inf
        last = np.partition(gaps, k - 1, 1)[:, k - 1, None]
        row, other = np.nonzero((gaps <= last) & (gaps < np.inf))
        order = np.lexsort((other_keys[other], gaps[row, other], row))
        row, other = row[order], other[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[kept] + start, other_keys[other[kept]], gaps[row[kept], other[kept]]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def nearest_rows(rows: DataFrame, key: str, coordinates: Sequence[str], k: int) -> DataFrame:
    """key, rank (from 1), neighbour and distance for the ``k`` nearest other rows of each row.

    ``key`` is a unique whole number; equal distances are ranked by it. With ``k`` or
    fewer rows each has all others. Rows with a missing coordinate are left out.
    """
    places = [f"p{i}" for i in range(len(coordinates))]
    whole = rows.dropna(subset=[key, *coordinates]).select(
        F.col(key).cast("long").alias("key"), F.struct(*[F.col(c).cast("double").alias(p) for p, c in zip(places, coordinates, strict=True)]).alias("spot")
    )
    numbered = written(number_rows(whole, ["spot"], [F.col("key")]), "spots")
    # Of the rows on one spot, only the first k + 1 can be neighbours of any row.
    apart = numbered.where(F.col("place") <= k).select("key", "spot.*")
    count = apart.count()
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    regions = Regions(apart.select(*places).sample(share, 1).toPandas().to_numpy(float).reshape(-1, len(places)), count)

    def search(own: pa.Table, visitors: pa.Table) -> pa.Table:
        def points(table: pa.Table) -> np.ndarray:
            return np.column_stack([table[p].to_numpy() for p in places])

        keys = visitors["key"].to_numpy()
        if not len(keys) or not own.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "neighbour": pa.array([], pa.int64()), "gap": pa.array([], pa.float64())})
        at, neighbour, gap = nearest(points(visitors), keys, points(own), own["key"].to_numpy(), k)
        return pa.table({"key": keys[at], "neighbour": neighbour, "gap": gap})

    def region_of(*columns: pd.Series) -> pd.Series:
        return pd.Series(regions.of(np.column_stack(columns)))

    def others_within(region: pd.Series, reach: pd.Series, *columns: pd.Series) -> pd.Series:
        at, node = regions.within(np.column_stack(columns), reach.to_numpy())
        elsewhere = node != region.to_numpy()[at]
        order = np.argsort(at[elsewhere], kind="stable")
        bounds = np.searchsorted(at[elsewhere][order], np.arange(len(region) + 1))
        return pd.Series([node[elsewhere][order[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)])

    found = "key long, neighbour long, gap double"
    placed = written(apart.withColumn("region", F.pandas_udf(region_of, "long")(*places)), "regions")
    at_home = written(placed.groupBy("region").applyInArrow(lambda table: search(table, table), found), "near")
    # With fewer than k others at home, neighbours may be anywhere.
    reach = at_home.groupBy("key").agg(F.when(F.count("*") >= k, F.max("gap")).alias("reach"))
    bounded = placed.join(reach, "key", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    visits = bounded.select(
        *[F.col(c).alias(c) for c in ("key", *places)],  # new columns, told apart from those of `placed`
        F.explode(F.pandas_udf(others_within, "array<long>")("region", "reach", *places)).alias("region"),
    )
    abroad = placed.groupBy("region").cogroup(visits.groupBy("region")).applyInArrow(search, found)

    # The other rows of a crowded spot have its first ones as neighbours.
    crowded = numbered.where((F.col("in_group") > k + 1) & (F.col("place") < k))
    heads = crowded.groupBy("spot").agg(F.collect_list("key").alias("heads"), F.max("in_group").alias("rows"))
    rest = numbered.where(F.col("place") > k).select("key", "spot")
    same_spot = join_group_values(rest, heads, "spot", "rows", numbered.count()).select("key", F.explode("heads").alias("neighbour"), F.lit(0.0).alias("gap"))

    ranked = top_per_group(at_home.unionAll(abroad).unionAll(same_spot), ["key"], [F.col("gap"), F.col("neighbour")], k)
    return ranked.select(F.col("key").alias(key), "rank", "neighbour", F.sqrt("gap").alias("distance"))
