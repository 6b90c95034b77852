"""Fingerprints from a text's telling terms (I-Match), in several random lexicons.

Terms that most documents have say nothing about a text, and those that hardly
any other has are often errors. The lexicon keeps the terms between, by inverse
document frequency. A text's distinct lexicon terms are sorted and hashed as a
list, which tells texts with the very same terms.

So that a changed text keeps some of its hashes, the lexicon is also dealt out at
random into `FAMILIES` smaller ones, and each of these has ever smaller parts, each
with half the terms of the one before. A text is hashed in the smallest part of each
family that still has terms of it. These are few terms, whatever the length of the
text, so an edit of any size leaves them alone in a fair share of the families.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of documents that lexicon terms occur in.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.05
#: Terms in the lexicon at most, which every task gets; with more, the rarest are left out.
LEXICON_TERMS = 1_000_000
#: Random lexicons, and parts of each, at most 16.
FAMILIES, PARTS = 16, 16
#: A term's code has its family and part in front of so many bits of its hash.
HASH_BITS = 55


def distinct_terms(text: Column) -> Column:
    """Sorted hashes of a text's distinct lower-case words."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def coded(term: Column) -> Column:
    """Family, then the smallest part that a term is in, smaller ones first, then the term: one number to sort by."""
    bits = F.xxhash64(term, F.lit(1))
    halvings = F.least(F.bit_count(bits.bitwiseAND(-bits) - 1), F.lit(PARTS - 1))
    place = F.pmod(F.xxhash64(term, F.lit(2)), F.lit(FAMILIES)) * PARTS + (PARTS - 1 - halvings)
    return F.shiftleft(place.cast("long"), HASH_BITS).bitwiseOR(F.shiftrightunsigned(term, 64 - HASH_BITS))


def lexicon(documents: DataFrame, text: str) -> DataFrame:
    """The terms (column `known`) within the band, with their codes; at least two documents have each."""
    rows = documents.count()
    counts = documents.select(F.explode(distinct_terms(F.col(text))).alias("known")).groupBy("known").count()
    band = counts.where(F.col("count").between(max(2, LEAST_SHARE * rows), max(2, MOST_SHARE * rows))).checkpoint()
    so_far = F.sum("terms").over(Window.orderBy(F.desc("count")))
    sizes = band.groupBy("count").agg(F.count("*").alias("terms")).withColumn("so_far", so_far)  # a row for each count that occurs
    least = sizes.where(F.col("so_far") <= LEXICON_TERMS).agg(F.min("count")).first()[0] or 0
    return band.where(F.col("count") >= least).select("known", coded(F.col("known")).alias("code"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out a single time, also where an inner function needs it for each element."""
    return F.transform(F.array(value), use)[0]


def fingerprints(rows: DataFrame, key: str, texts: list[str], known: DataFrame) -> DataFrame:
    """`key`, which tells rows apart, and for each text column an array of hashes in its place.

    The first hash is that of all lexicon terms, or of all terms where a text has none
    of these; the others are those of the families. A hash without terms is empty. If the rows are already dealt by the
    key, they are not moved again.
    """
    own = rows.select(key, *[distinct_terms(F.coalesce(t, F.lit(""))).alias(f"_{i}") for i, t in enumerate(texts)])

    def tagged(i: int) -> Column:
        return F.transform(f"_{i}", lambda h: F.struct(F.lit(i).alias("text"), h.alias("term")))

    plain = [F.when(F.size(f"_{i}") > 0, F.xxhash64(f"_{i}")).alias(f"all_{i}") for i in range(len(texts))]
    # The hash of all terms is worked out for each row, before there is a row for each term.
    hashed = own.select(key, *plain, F.concat(*map(tagged, range(len(texts)))).alias("terms"))
    terms = hashed.select(key, *[f"all_{i}" for i in range(len(texts))], F.explode_outer("terms").alias("t")).select(key, *[f"all_{i}" for i in range(len(texts))], "t.*")
    found = terms.join(F.broadcast(known), F.col("term") == F.col("known"), "left")  # LEXICON_TERMS at most
    gathered = found.groupBy(key).agg(
        *[F.max(f"all_{i}").alias(f"all_{i}") for i in range(len(texts))],
        *[F.array_sort(F.collect_list(F.when(F.col("text") == i, F.col("code")))).alias(f"own_{i}") for i in range(len(texts))],
    )

    def place(code: Column) -> Column:
        return F.shiftright(code, HASH_BITS)

    def family(code: Column) -> Column:
        return F.shiftright(code, HASH_BITS + PARTS.bit_length() - 1)

    def in_smallest_parts(codes: Column) -> Column:
        """Sorted codes in the same place as the first one of their family."""
        firsts = F.filter(codes, lambda c, i: (i == 0) | (family(c) != family(F.get(codes, i - 1))))
        return once(F.transform(firsts, place), lambda places: F.filter(codes, lambda c: F.array_contains(places, place(c))))

    def hashes(i: int) -> Column:
        def of_families(codes: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(FAMILIES - 1)), lambda f: F.filter(codes, lambda c: family(c) == f))

        lists = once(once(F.col(f"own_{i}"), in_smallest_parts), of_families)
        whole = F.when(F.size(f"own_{i}") > 0, F.xxhash64(f"own_{i}")).otherwise(F.col(f"all_{i}"))
        each = F.transform(lists, lambda held: F.when(F.size(held) > 0, F.xxhash64(held)))
        return F.transform(F.concat(F.array(whole), each), lambda h: F.coalesce(F.hex(h), F.lit("")))

    return gathered.select(key, *[hashes(i).alias(name) for i, name in enumerate(texts)])


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among those that either text has; 1 for two texts without terms."""
    pairs = F.filter(F.zip_with(a, b, lambda x, y: F.when((x != "") | (y != ""), x == y)), lambda same: same.isNotNull())
    return F.coalesce(F.try_divide(F.size(F.filter(pairs, lambda same: same)), F.size(pairs)), F.lit(1.0))
