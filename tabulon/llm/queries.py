"""The operators applied to the corpus tables of a folder, with production parameters.

Each function takes a session and the folder that holds the tables as
`<name>.parquet`, and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.chat_perspectives import rotate_perspectives
from tabulon.llm.decontamination import find_contaminated
from tabulon.llm.interpolated_lm import ESTIMATES, HELD_OUT, WEIGHTS, score_texts
from tabulon.llm.language_id import identify, train
from tabulon.llm.ngram_join import similar_documents
from tabulon.llm.personal_data import KINDS as PERSONAL_KINDS
from tabulon.llm.personal_data import find_personal_data, learn_potentials
from tabulon.llm.secret_scan import KINDS as SECRET_KINDS
from tabulon.llm.secret_scan import find_secrets, read_vocabulary
from tabulon.llm.sentencepiece_codec import encode_and_decode
from tabulon.llm.sharding import shuffle_into_shards
from tabulon.llm.spans import count_kind, spans_text

SHARDS = 8


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_model() -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_pair_ranks() -> dict[bytes, int]:
    return read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))


def is_held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of strict forms, their digest, and all spans."""
    docs = table(spark, sf_dir, "documents")
    found = docs.select("doc_id", find_personal_data(learn_potentials(docs, "text"))("text").alias("found"))
    strict = F.col("found.strict")

    def rank(kind: Column) -> Column:
        return F.array_position(F.lit(list(PERSONAL_KINDS)), kind)

    merged = F.transform(F.concat("found.strict", "found.added"), lambda s: F.struct(rank(s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(
        "doc_id", *[count_kind(strict, k).alias(f"n_{k}") for k in PERSONAL_KINDS],
        F.sha2(spans_text(strict), 256).alias("base_sha256"), spans_text(F.array_sort(merged)).alias("spans"),
        F.size("found.added").cast("long").alias("n_added"),
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    coded = encode_and_decode(table(spark, sf_dir, "documents"), "text", sentencepiece_model(), ["doc_id"])
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return similar_documents(table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    pairs = find_contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return pairs.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of known forms, their digest, and all spans."""
    found = table(spark, sf_dir, "documents").select("doc_id", find_secrets(byte_pair_ranks())("text").alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in SECRET_KINDS[:3]],
        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
        count_kind(F.col("spans"), "random").alias("n_random"),
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shuffle_into_shards(rows, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training examples of every conversation from each participant's point of view."""
    return rotate_perspectives(table(spark, sf_dir, "conversations"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    docs = table(spark, sf_dir, "documents")
    model = train(docs.where(~is_held_out(5)), "text", "lang", "doc_id")
    told = docs.select("doc_id", is_held_out(5).alias("held_out"), identify(model)("text").alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.ambiguous")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under word shares and under the interpolated bigram model.

    Of ten folds, one is held out, one learns the mixture weights, and the rest
    give the bigram estimates.
    """
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    fold = F.when(remainder == 1, WEIGHTS).when(remainder > 1, ESTIMATES).otherwise(HELD_OUT)
    scores = score_texts(table(spark, sf_dir, "documents"), fold)
    return scores.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
