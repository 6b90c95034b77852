"""Log probability of texts under a word bigram model with deleted interpolation.

A word's maximum-likelihood estimate after its predecessor is mixed with its
smoothed share of all words. How much the first one counts depends on how often
the predecessor was seen; expectation-maximisation learns these weights on a fold
whose bigrams are left out of the estimates.

No vocabulary or table of bigrams fits everywhere, so the counts come to the
texts by shuffles: blocks of documents send their distinct words and bigrams, as
packed hashes, to ranges of the hash space; the ranges add the counts up and send
each block its own. A block then reduces each word to 16 bits, its predecessor's
frequency bucket and the ratio of the two estimates, which is all that the
weights and scores are computed from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import mix, pack, split_words, unpack, utf8_parts
from tabulon.session import run_path

END = np.uint64(0x5DEECE66D1234567)
#: Folds of a document: left out, for mixture weights, for bigram estimates.
HELD_OUT, WEIGHTS, ESTIMATES = 0, 1, 2
SMOOTHING = 0.1

BLOCK_BYTES = 2 << 20
RANGE_BYTES = 64 << 20
FREQUENCY_BUCKETS = 8
STEPS = 128  # of a ratio's octave
LOWEST = -60.0  # binary logarithm of the least ratio


class Tokens(NamedTuple):
    """Tokens of a block's texts, each with its word's and its bigram's place among the distinct ones."""

    offsets: np.ndarray
    words: np.ndarray
    word_at: np.ndarray
    bigrams: np.ndarray
    bigram_at: np.ndarray


def tokens_of(texts: pa.ChunkedArray) -> Tokens:
    """Words of each text and one end; the end also stands before the first word."""
    data, bounds = utf8_parts(texts)
    words = split_words(data, bounds)
    tokens = np.insert(words.hashes, words.offsets[1:], END)
    before = np.concatenate([[END], tokens[:-1]])
    bigrams = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    distinct, at = np.unique(tokens, return_inverse=True)
    pairs, pair_at = np.unique(bigrams, return_inverse=True)
    return Tokens(words.offsets + np.arange(len(words.offsets)), distinct, at, pairs, pair_at)


def planes(counts: np.ndarray) -> bytes:
    """The counts' low bytes, then their next ones and so on; as most are small, this compresses well."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64)


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for unseen words, then one bucket for every two octaves."""
    return np.minimum(np.ceil(np.log2(counts + 1) / 2), FREQUENCY_BUCKETS - 1).astype(np.int64)


def count_ngrams(blocks: DataFrame, bits: int) -> DataFrame:
    """Counts of each block's words (size 1) and bigrams (size 2) over all blocks, in order of their hashes."""
    sent = pa.schema([("part", pa.int64()), ("size", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("estimates", pa.binary()), ("weights", pa.binary())])
    counted = pa.schema([("block", pa.int64()), ("size", pa.int32()), ("part", pa.int64()), ("estimates", pa.binary()), ("trained", pa.binary()), ("distinct", pa.int64())])

    def send(key: tuple, docs: pa.Table) -> pa.Table:
        tokens = tokens_of(docs["text"])
        fold = np.repeat(docs["fold"].to_numpy(), np.diff(tokens.offsets))
        rows = []
        for size, keys, at in ((1, tokens.words, tokens.word_at), (2, tokens.bigrams, tokens.bigram_at)):
            counts = [np.bincount(at[fold == f], minlength=len(keys)) for f in (ESTIMATES, WEIGHTS)]
            bounds = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if a < b:
                    rows.append((part, size, key[0].as_py(), pack(keys[a:b], bits), *(planes(c[a:b]) for c in counts)))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), sent, strict=True)], schema=sent)

    def add_up(part: pa.Table) -> pa.Table:
        keys = [unpack(k) for k in part["keys"].to_pylist()]
        at = np.unique(np.concatenate(keys), return_inverse=True)[1]
        sums = [np.bincount(at, np.concatenate([*map(from_planes, part[c].to_pylist())])).astype(np.int64) for c in ("estimates", "weights")]
        trained, first = sums[0] + sums[1], part["size"][0].as_py() == 1
        ends = np.cumsum([0, *map(len, keys)])
        places = [at[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        return pa.table(
            [
                part["block"], part["size"], part["part"],
                pa.array([planes(sums[0][p]) for p in places], pa.binary()),
                pa.array([planes(trained[p]) if first else b"" for p in places], pa.binary()),
                pa.array([int((trained > 0).sum()) if first else 0] * len(places), pa.int64()),
            ],
            schema=counted,
        )

    asked = blocks.groupBy("block").applyInArrow(send, "part long, size int, block long, keys binary, estimates binary, weights binary")
    return asked.groupBy("part", "size").applyInArrow(add_up, "block long, size int, part long, estimates binary, trained binary, distinct long")


def ratios(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document its token figures and, packed in 16 bits, each token's frequency bucket and ratio of estimates.

    One row of each block also has the number of distinct training words in each range that it asked.
    """
    out = pa.schema([("doc_id", pa.int64()), ("fold", pa.int32()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("codes", pa.binary()), ("distinct", pa.map_(pa.int64(), pa.int64()))])

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return out.empty_table()
        tokens = tokens_of(docs["text"])
        rows = sorted(answers.to_pylist(), key=lambda r: (r["size"], r["part"]))
        words, bigrams = (np.concatenate([from_planes(r["estimates"]) for r in rows if r["size"] == s]) for s in (1, 2))
        trained = np.concatenate([from_planes(r["trained"]) for r in rows if r["size"] == 1])[tokens.word_at]
        distinct = {r["part"]: r["distinct"] for r in rows if r["size"] == 1}
        seen = words[tokens.word_at]
        before = np.concatenate([[0], seen[:-1]])
        before[tokens.offsets[:-1]] = words[np.searchsorted(tokens.words, END)]
        together = bigrams[tokens.bigram_at]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.log2(together / (before * (trained + SMOOTHING)))
        steps = np.where(together > 0, 1 + np.rint((np.maximum(ratio, LOWEST) - LOWEST) * STEPS), 0)
        codes = (frequency_bucket(before) << 13 | steps.astype(np.int64)).astype("<u2")
        starts = tokens.offsets[:-1]
        packed = [codes[a:b].tobytes() for a, b in zip(tokens.offsets, tokens.offsets[1:], strict=False)]
        return pa.table(
            [
                docs["doc_id"], docs["fold"], pa.array(np.diff(tokens.offsets), pa.int64()),
                pa.array(np.add.reduceat((trained > 0).astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(trained + SMOOTHING), starts)), pa.array(packed, pa.binary()),
                pa.array([list(distinct.items()), *[None] * (len(packed) - 1)], out.field("distinct").type),
            ],
            schema=out,
        )

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(look_up, "doc_id long, fold int, n_tokens long, n_known long, logs double, codes binary, distinct map<bigint, bigint>")


def code_ratios(scale: float) -> np.ndarray:
    """The ratio of the two estimates that each 13-bit step stands for; `scale` completes the smoothed one."""
    return np.concatenate([[0.0], np.exp2(LOWEST + np.arange((1 << 13) - 1) / STEPS) * scale])


def learn_weights(found: DataFrame, scale: float, rounds: int = 100) -> np.ndarray:
    """Weight of the bigram estimate in each frequency bucket, by expectation-maximisation on code counts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=1 << 16)
        codes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts[codes])], names=["code", "n"])

    rows = found.where(F.col("fold") == WEIGHTS).select("codes").mapInArrow(tally, "code int, n long").groupBy("code").agg(F.sum("n")).collect()
    counts = np.zeros(1 << 16)
    for code, n in rows:
        counts[code] = n
    counts, ratio = counts.reshape(FREQUENCY_BUCKETS, -1), code_ratios(scale)
    weights = np.full((FREQUENCY_BUCKETS, 1), 0.5)
    for _ in range(rounds):
        share = weights * ratio / (weights * ratio + 1 - weights)
        weights = (((counts * share).sum(1, keepdims=True) + 0.5) / (counts.sum(1, keepdims=True) + 1)).clip(1e-6, 1 - 1e-6)
    weights[0] = 0  # nothing was seen after an unseen word
    return weights


def score_texts(documents: DataFrame, fold: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fold, n_tokens, n_known, train_tokens, base_score and score of each document.

    `fold` says what a document is used for: HELD_OUT, WEIGHTS or ESTIMATES. Words
    are case-insensitive for A-Z and each text ends with a token of its own, so a
    null or empty text has one token. n_known counts the tokens seen in training,
    base_score is the log10 probability by smoothed word shares, score that of the
    mixture. Repeated rows count as often as they occur. An empty table gives none.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), fold.cast("int").alias("fold"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)))
    bits = max(1, math.ceil(math.log2(size / RANGE_BYTES + 1)) + 2)
    path = run_path(spark, "ratios")
    ratios(blocks, count_ngrams(blocks, bits)).write.parquet(path)  # one plan, so the blocks are dealt out once
    found = spark.read.parquet(path)
    n = found.where(F.col("fold") != HELD_OUT).agg(F.sum("n_tokens")).first()[0] or 0
    ranges = found.select(F.explode("distinct").alias("part", "words")).groupBy("part").agg(F.max("words").alias("words"))
    v = ranges.agg(F.sum("words")).first()[0] or 0
    scale = n + SMOOTHING * (v + 1)
    weights = learn_weights(found, scale)
    gains = np.log10(weights * code_ratios(scale) + 1 - weights).ravel()

    @F.arrow_udf("double")
    def gain(codes: pa.Array) -> pa.Array:
        return pa.array([float(gains[np.frombuffer(c, "<u2")].sum()) for c in codes.to_pylist()], pa.float64())

    base = F.col("logs") - F.col("n_tokens") * math.log10(scale)
    return found.select("doc_id", "fold", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain("codes")).alias("score"))
