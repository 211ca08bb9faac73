"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of the ``documents`` table. Null and empty texts
and short ones fail the quality rules; of repeated rows one stays, and an
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.minhash import near_duplicates
from riverbed.llm.mixing import mix_sources
from riverbed.llm.packing import TOKENIZER, pack_documents
from riverbed.llm.parts import written
from riverbed.llm.quality import bucket_ratios, judge_documents, trusted_documents
from riverbed.llm.substrings import remove_repeats
from riverbed.llm.tokens import tokenizer_definition
from riverbed.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labelled good ones."""
    ratios = bucket_ratios(docs, trusted_documents(read_table(spark, sf_dir, "labels")))
    return judge_documents(docs, ratios, carry=True).where("kept").select("document.*")


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated rows; rows without an id all stay."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    docs = _one_row_per_id(docs)
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document or place has."""
    rest = remove_repeats(docs)
    changed = {"doc_id": F.col("document.doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rest.select(*(changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the source mixture."""
    return mix_sources(docs).orderBy("slot", "doc_id").select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences, which follow the source mixture.

    Spark reads files back in an order of its own, so each document's slot in
    the mixture is worked out again; it depends on the documents alone.
    """
    mixed = mix_sources(docs).select("slot", "doc_id", F.col("document.text").alias("text"))
    mixed = mixed.repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id")
    return pack_documents(mixed, tokenizer_definition(TOKENIZER))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
