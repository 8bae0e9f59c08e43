"""From raw documents to token ids: the corpus stages in order, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.llm.bpe import encode_texts
from surveyweave.llm.lines import without_repeated_lines
from surveyweave.llm.minhash import near_duplicates
from surveyweave.llm.mixing import mixed
from surveyweave.llm.quality import fit_quality, score_quality
from surveyweave.llm.queries import GOOD, tokenizer_file
from surveyweave.llm.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels in ``sf_dir``, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, "quality: score").where(F.col("quality: score") >= GOOD).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one copy of each repeated passage; a document of which nothing is left goes.

    Documents that had no text before stay, null or empty as they are.
    """
    cut = without_repeated_lines(docs)
    return cut.where(F.col("cut_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Every row without an id stays.  Rows that repeat an id and text count as one;
    those that repeat only the id stay apart unless their texts are alike.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    found = docs.join(kept, docs["doc_id"].cast("bigint") == kept["doc_id"], "left")
    found = found.where(kept["doc_id"].isNotNull() | docs["doc_id"].isNull()).select(*(docs[c] for c in docs.columns))
    same = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    return found.withColumn("near duplicates: row", same).dropDuplicates(["doc_id", "near duplicates: row"]).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the mix.

    A null source is a source of its own; a null text has no words and counts as the shortest.
    """
    return mixed(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, an empty list for a null text.

    ``n_tokens`` becomes their number; ``n_chars``, which described the text, goes with it.
    """
    encoded = encode_texts(docs, tokenizer_file(spark))
    return encoded.withColumn("n_tokens", F.size("ids")).drop("text", "n_chars")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
