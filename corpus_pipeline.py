"""From raw documents to a token-encoded training mix, in stages that each keep the table of documents.

Clean by lines, keep one of each group of near duplicates, mask live secrets, mix the sources to their
weights, and encode. `run` writes what each stage returns and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm import bpe, mixing, ngram_join, quality, secret_scan
from leadflow.llm.queries import source_weights, tokenizer_content
from leadflow.session import snapshot_path


def _packed(docs: DataFrame, *more: Column) -> DataFrame:
    """The text, all other columns in one, and more columns, whose names thus can't clash with any of docs."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("own"), "text", *more)


def _unpacked(df: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of docs, with a new text and, if they count characters, its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return df.select(*[new.get(c, F.col("own").getField(c)).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return _unpacked(quality.score_lines(_packed(docs), clean_to="cleaned").where("kept"), docs, "cleaned")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; texts without words all stay."""
    keyed = _packed(docs, F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"))
    found = ngram_join.components(keyed.select("key", "text"), "key").where("key = component_id")
    stay = found.groupBy("key").agg(F.max("n_shingles").alias("shingles"))
    again = F.row_number().over(Window.partitionBy("key").orderBy("shingles"))
    kept = keyed.join(stay, "key").withColumn("again", again).where("again = 1 or shingles = 0")
    return kept.select(*[F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents; values that only few owners have are masked, widely copied examples stay."""
    masked = secret_scan.mask(docs)
    return _unpacked(_packed(masked), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often and as far as the mix of sources takes them."""
    keys = [F.col(c) for c in ("doc_id", "source")]
    numbered = mixing.number_rows(_packed(docs, *keys, mixing.text_mark("text").alias("mark")))
    blocks, _ = mixing.mix(numbered.select("row", "source", mixing.count_words(F.col("text")).alias("size")), source_weights)
    return _unpacked(mixing.mixed_documents(numbered.select("own", "text", "row"), blocks), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids, packed, and their number."""
    encoded = bpe.encode(docs, tokenizer_content())
    return encoded.select("doc_id", "source", "lang", "ids", bpe.count_tokens().alias("n_tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each_group),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents in a folder of `<table>.parquet`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = snapshot_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
