"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a tree
above them. Every `FAN` consecutive nodes have a parent, whose digest is the
SHA-256 of theirs. A leaf's proof holds the siblings of each node on its way to
the root; with it anyone can check a row against the root alone.

Proofs are found by pointer jumping. Each run of leaves and each inner node
starts with the siblings on the step to its parent. A join of these segments with
themselves then puts two of them together, which doubles the distance covered, so
a few joins reach the root from any depth.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.skew import number_rows, written

FAN = 8
#: A step towards the root: digests of the siblings before and after a node, each joined together.
STEPS = "array<struct<before: binary, after: binary>>"


def digest(parts: Column) -> Column:
    """SHA-256 of digests that are joined together, which are taken as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(parts)), 256))


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values in order: `-` for a null, else the length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def join_digests(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda joined, d: F.concat(joined, d))


def no_steps() -> Column:
    return F.array().cast(STEPS)


def step(members: Column, i: Column) -> Column:
    """The siblings of member `i`, from 0, of a run of nodes."""
    before = F.slice(members, F.lit(1), i)
    after = F.slice(members, i + 2, F.lit(FAN))
    return F.struct(join_digests(before).alias("before"), join_digests(after).alias("after"))


def ascend(leaf: Column, steps: Column) -> Column:
    """The root's digest, worked out from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, s: digest(F.concat(s["before"], node, s["after"])))


def siblings(steps: Column) -> Column:
    """The digests of a proof joined together, from the leaf's level up, left to right."""
    return F.aggregate(steps, F.lit(b""), lambda joined, s: F.concat(joined, s["before"], s["after"]))


def runs_of(nodes: DataFrame, *extra: str) -> DataFrame:
    """Each `FAN` consecutive nodes of a tree as one row; `nodes` have tree, place, in_tree and digest.

    A run has its own digest, which is that of its member where the tree has no other.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *extra)))
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("run")).agg(members.alias("members"), F.max("in_tree").alias("in_tree"))
    inner = digest(join_digests(F.col("members.digest")))
    return runs.select(
        "tree", F.col("run").alias("place"), F.ceil(F.col("in_tree") / FAN).alias("in_tree"), "members",
        F.when(F.col("in_tree") == 1, F.col("members")[0]["digest"]).otherwise(inner).alias("digest"), (F.col("in_tree") == 1).alias("lone"),
    )


def climb(leaves: DataFrame) -> list[DataFrame]:
    """Runs of leaves, then runs of the nodes above them, level by level up to the root of the largest tree."""
    levels = [written(runs_of(leaves.withColumnRenamed("in_group", "in_tree"), "row"), "leaf-runs")]
    most = levels[0].agg(F.max("in_tree")).first()[0] or 0
    while most > 1:
        levels.append(written(runs_of(levels[-1].where("in_tree > 1")), "node-runs"))
        most = -(-most // FAN)
    return levels


def roots_of(levels: list[DataFrame]) -> DataFrame:
    """tree, level, place and digest of each tree's last run, which stands for its root."""
    last = [runs.where("in_tree = 1").select("tree", F.lit(i).alias("level"), "place", "digest") for i, runs in enumerate(levels)]
    return functools.reduce(DataFrame.unionAll, last)


def single_steps(levels: list[DataFrame]) -> list[DataFrame]:
    """For each run but a tree's last: itself, the run above that it is a member of, and the step there."""
    steps = []
    for level, runs in enumerate(levels[1:]):
        inside = runs.select("tree", "place", "members", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("i"))
        steps.append(inside.select(
            "tree", F.lit(level).alias("level"), (F.col("place") * FAN + F.col("i")).alias("place"),
            F.lit(level + 1).alias("up"), F.col("place").alias("up_place"), F.array(step(F.col("members.digest"), F.col("i"))).cast(STEPS).alias("steps"),
            F.lit(None).cast("array<binary>").alias("roots"),
        ))
    return steps


def jump_to_roots(levels: list[DataFrame], beyond: DataFrame) -> DataFrame:
    """tree, place, all steps to the root and the roots on the way, for each run of leaves.

    `beyond` has, for each tree, the steps that lead on from its own root, and the roots there.
    """
    ends = roots_of(levels).join(beyond, "tree").select(
        "tree", "level", "place", F.lit(None).cast("int").alias("up"), F.lit(None).cast("long").alias("up_place"),
        "steps", F.concat(F.array("digest"), "roots").alias("roots"),
    )
    segments = written(functools.reduce(DataFrame.unionAll, [*single_steps(levels), ends]), "segments")
    distance = 1
    while distance < len(levels):
        # Runs of leaves stop at levels that are multiples of the distance, so other nodes can go.
        ahead = segments.where(F.col("level") % distance == 0).select(
            F.col("tree").alias("of"), F.col("level").alias("stop"), F.col("place").alias("stop_place"),
            F.col("up").alias("next"), F.col("up_place").alias("next_place"), F.col("steps").alias("further"), F.col("roots").alias("reached"),
        )
        met = (F.col("tree") == F.col("of")) & (F.col("up") == F.col("stop")) & (F.col("up_place") == F.col("stop_place"))
        joined = segments.where(F.col("level") % (2 * distance) == 0).join(ahead, met, "left")
        steps = F.concat("steps", F.coalesce("further", no_steps())).alias("steps")
        segments = written(
            joined.select(
                "tree", "level", "place", F.col("next").alias("up"), F.col("next_place").alias("up_place"), steps, F.coalesce("roots", "reached").alias("roots")
            ),
            "segments",
        )
        distance *= 2
    return segments.where("level = 0").select("tree", "place", "steps", "roots")


def leaf_steps(levels: list[DataFrame], beyond: DataFrame) -> DataFrame:
    """row, all steps to the root and the roots on the way, for each leaf."""
    runs = levels[0].join(jump_to_roots(levels, beyond), ["tree", "place"])
    leaves = runs.select("lone", "steps", "roots", F.col("members.digest").alias("digests"), F.posexplode("members").alias("i", "leaf"))
    first = F.when(F.col("lone"), no_steps()).otherwise(F.array(step(F.col("digests"), F.col("i"))).cast(STEPS))
    return leaves.select("leaf.row", F.concat(first, "steps").alias("steps"), "roots")


def prove_rows(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """The rows with `steps` to the root, and the digests `subroot` (of the group's tree) and `root`.

    Leaves are the digests in column `digest`. They are ordered by `key` within a
    group, groups by their value's bytes, nulls first in both. Rows equal in `key`
    are ordered by digest, so repeated rows are leaves of their own and the root
    doesn't depend on the order of rows. An empty table gives no rows. Columns
    named steps, subroot or root are replaced; the others may have any names, but
    must be of types that can be ordered.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("steps", "subroot", "root")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*kept).alias("row"))
    levels = climb(number_rows(leaves, ["tree"], [F.col("key").asc_nulls_first(), F.col("digest")]))

    subroots = roots_of(levels).select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    top = climb(number_rows(subroots, [], [F.col("row")]))
    above = leaf_steps(top, roots_of(top).select("tree", no_steps().alias("steps"), F.array().cast("array<binary>").alias("roots")))
    proven = leaf_steps(levels, above.withColumnRenamed("row", "tree"))
    return proven.select("row.*", "steps", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))
