"""Named queries over a data folder: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``. Queries that encode text read the tokenizer file from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.divergence import source_divergence
from termrank.llm.infill import fill_in_middle, restored
from termrank.llm.licenses import find_licenses
from termrank.llm.likelihood import score_documents
from termrank.llm.neighbours import nearest
from termrank.llm.packing import pack, token_pieces
from termrank.llm.pages import main_text
from termrank.llm.quality import judge, with_statistics
from termrank.llm.secrets import find_secrets, written
from termrank.llm.sharding import shuffle_into_shards
from termrank.llm.simhash import simhash_components
from termrank.llm.tokens import default_tokenizer, encode_and_decode
from termrank.llm.urls import host_of, judge_urls, page_is_bad
from termrank.session import materialize
from termrank.sources.tables import read_table

ALLOWED_URLS = ["example.net/en/", "org/fr/"]
BLOCKED_URLS = ["net/", "example.com/de/"]


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to."""
    tokenizer = default_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), tokenizer).alias("coded"))
    return docs.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with its place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document of its near-duplicates."""
    return simhash_components(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return shuffle_into_shards(docs, 40).withColumn("grown_shard", F.lit(None).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, from the container its host's pages agree on."""
    return main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether the quality rules keep it."""
    measured = with_statistics(read_table(spark, data_dir, "documents")).drop("text", "n_chars")
    return judge(materialize(measured, "quality_statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of each document by its closest notice, and all licences found in it."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.get("licenses", F.lit(0))
    names = F.array_sort(F.array_distinct("licenses.license"))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), names.alias("all_licenses"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a network trained on all documents."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with digests of the reordered
    text and of the original rebuilt from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return docs.select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words lie from those of the other sources of its language, and which
    terms set it apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is allowed by its address: by the rules, or by how the pages of its
    host, domain and suffix turned out."""
    pages = read_table(spark, data_dir, "pages")
    host = host_of(F.col("url"))
    outcomes = pages.select(host.alias("host"), page_is_bad(host, F.col("html")).alias("bad"))
    return judge_urls(pages.select("page_id", "url"), outcomes, ALLOWED_URLS, BLOCKED_URLS).select("page_id", "host", "path", "rule", "verdict")
