"""The operators applied to whole corpus tables; each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import align_tokens
from .bpe import token_digests
from .embeddings import near_duplicate_vectors
from .html import main_text
from .language_model import score_texts
from .lines import without_repeated_lines
from .minhash import near_duplicates
from .mixing import source_mix
from .quality import fit_quality, score_quality
from .secrets import find_secrets
from .topk import exact_top_k
from .urls import judge_urls

GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed share of documents: CRC-32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(1))


def tokenizer_file(spark: SparkSession, folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; its folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, counted and grouped."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of credentials in each document, with a digest of those of known form."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text; a tenth of the documents is kept out of training."""
    return score_texts(table(spark, folder, "documents"), fold(10) == 0)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded."""
    return token_digests(table(spark, folder, "documents"), tokenizer_file(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose five-word shingles are at least 75 % alike, grouped."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document or line has, and where these stood."""
    docs = without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", "cut_spans", F.coalesce(F.size("cut_spans"), F.lit(0)).alias("n_cut"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    return source_mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is kept out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, folder, "labels").where(fold(5) != 0))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top five by inner product for every fiftieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each text, with a digest of the groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found = align_tokens(table(spark, folder, "documents"), tokenizer_file(spark, name="byte_bpe_50k.json"), f.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_repeated")
