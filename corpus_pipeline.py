"""From raw documents to packed training sequences, one written table per stage.

Documents that fail the quality rules go, one document of each near-duplicate group stays,
credentials are blanked out, and what is left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.packing import pack, token_pieces
from termrank.llm.quality import judge, with_statistics
from termrank.llm.secrets import find_secrets, redacted
from termrank.llm.simhash import simhash_components
from termrank.llm.tokens import default_tokenizer
from termrank.session import materialize
from termrank.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    measured = materialize(with_statistics(docs), "pipeline_measured")
    return judge(measured).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Repeated rows become one; different texts under one id stay, as do documents without an id.
    """
    groups = simhash_components(docs.select("doc_id", "text"))
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    hashed = docs.join(chosen, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    named = hashed.dropDuplicates(["doc_id", "_text"]).drop("_text")
    return named.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the text and counts its characters anew."""
    text = redacted(F.col("text"), F.col("secrets"))
    found = find_secrets(docs).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4096 tokens."""
    return pack(token_pieces(docs.select("doc_id", "text"), default_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table; each reads what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
