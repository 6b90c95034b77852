import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabulon.llm.merkle_manifest import ascend, prove_rows, row_digest, siblings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and the joined siblings of each leaf from its own level up."""
    proofs, nodes, where = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[i] += "".join(run[: at % 8] + run[at % 8 + 1 :])
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        where = [at // 8 for at in where]
    return (nodes or [""])[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    lined = sorted(((g is not None, (g or "").encode(), k is not None, k or 0, leaf((g, k, t)), g, k) for g, k, t in rows))
    trees = [list(rows) for _, rows in groupby(lined, key=lambda r: r[:2])]
    inner = [plain_tree([r[4] for r in tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in inner])
    return sorted(
        (str(r[5]), str(r[6]), r[4], subroot, root, proof + top)
        for tree, (subroot, proofs), top in zip(trees, inner, above, strict=True)
        for r, proof in zip(tree, proofs, strict=True)
    )


ROWS = {
    "one dominant group": [("a" if i % 5 else f"g{i}", i * 7 % 911, f"text é {i}") for i in range(700)],
    "nulls, repeated rows and a lone group": [("x", 1, "t"), ("x", 1, "t"), ("x", None, None), (None, 2, ""), (None, None, "u"), ("é", 3, "t"), ("z", 4, "t")],
    "one group": [("a", i, None) for i in range(9)],
    "one row": [("a", 1, "t")],
    "no rows": [],
}


@pytest.mark.parametrize("case", ROWS)
def test_manifest_matches_plain_trees(spark, case):
    rows = spark.createDataFrame(ROWS[case], "g string, k long, steps string")
    proven = prove_rows(rows.withColumn("leaf", row_digest([F.col("g"), F.col("k"), F.col("steps")])), "g", "k", "leaf")
    got = proven.select("g", "k", *[F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")], F.lower(F.hex(siblings(F.col("steps")))), F.hex(ascend(F.col("leaf"), F.col("steps"))))
    found = got.collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:6]) for r in found) == plain_manifest(ROWS[case])
    assert all(r[6].lower() == r[4] for r in found)


def test_a_changed_row_misses_the_root(spark):
    rows = spark.range(100).select("id", F.lit("g").alias("g"), row_digest([F.col("id")]).alias("leaf"))
    wrong = prove_rows(rows, "g", "id", "leaf").select((ascend(row_digest([F.col("id") + 1]), F.col("steps")) == F.col("root")).alias("same"))
    assert wrong.where("same").count() == 0 and wrong.count() == 100
