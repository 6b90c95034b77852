"""Turns the raw documents into token files for language-model training.

Each stage takes all documents that the one before it kept, with the columns of
`documents`; the last one adds their token ids. Between stages the documents are
written as Parquet and read again, so a lost executor costs one stage at most.

Documents may have further columns of any name. Only the last stage adds columns,
`token_ids`, `n_tokens` and `round_trips`; a document's own column of such a name
gives way to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.decontamination import find_contaminated
from tabulon.llm.language_id import UNKNOWN, identify, train
from tabulon.llm.ngram_join import similar_documents
from tabulon.llm.queries import byte_pair_ranks, is_held_out, sentencepiece_model, table
from tabulon.llm.secret_scan import redact_secrets
from tabulon.llm.sentencepiece_codec import encode_and_decode
from tabulon.session import run_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is ambiguous.

    Where no document has a language to learn from, all with letters stay.
    """
    model = train(docs.where(~is_held_out(5)), "text", "lang", "doc_id")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify(model)("text")
    return docs.where((told["lang"] != UNKNOWN) & ~told["ambiguous"])


def with_row_key(docs: DataFrame) -> DataFrame:
    """The whole document as doc, its doc_id and text, and row_key, a hash of its place in the Parquet files.

    The key tells rows apart whose doc_id is missing or repeated, and stays the same when they are read again.
    """
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies.

    Each row is a document of its own; those without doc_id come last.
    """
    keyed = with_row_key(docs)
    groups = similar_documents(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id").checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(rank)["row_key"].alias("row_key"))
    copies = groups.select("row_key").join(first, "row_key", "left_anti")
    return keyed.join(copies, "row_key", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    keyed = with_row_key(docs)
    leaks = find_contaminated(keyed, table(spark, sf_dir, "benchmark"), "row_key").select(F.col("doc_id").alias("row_key"))
    return keyed.join(leaks, "row_key", "left_anti").select("doc.*")


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay, and n_chars follows the text."""
    text = redact_secrets(byte_pair_ranks())("text")
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, their number, and whether they decode to the very text."""
    coded = encode_and_decode(docs.select("text", F.struct("*").alias("doc")), "text", sentencepiece_model(), ["doc"])
    results = {
        "token_ids": F.col("coded.ids"), "n_tokens": (F.octet_length("coded.ids") / 4).cast("long"),
        "round_trips": F.col("coded.decoded") == F.coalesce("doc.text", F.lit("")),
    }
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in results]
    return coded.select(*kept, *[value.alias(name) for name, value in results.items()])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_credentials),
    ("tokenization", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the last stage's rows."""
    docs = table(spark, sf_dir, "documents")
    folder = run_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
