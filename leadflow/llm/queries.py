"""The operators of this package over whole tables: each query takes a folder of `<table>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    alignment, bpe, centroids, disclosure, language_id, maxent, mixing, neighbours, ngram_join, quality, secret_scan, toxicity,
)
from leadflow.session import checkpoint_root


def fold(key: str, folds: int):
    """A fixed fold of each row: crc32 of the key as text, modulo `folds`; a null key counts as ''."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: word and repetition measures, and whether line-first cleaning keeps it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = quality.score_lines(docs)
    return scored.select("doc_id", *[c for c in scored.columns if c not in {"doc_id", "text", "lost_words"}], "lost_words")


def tokenizer_content(path: str | None = None) -> str:
    """A byte-level BPE file of the tokenizers library, by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    content = tokenizer_content(tokenizer)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ids = bpe.encode(docs, content).select(
        "doc_id", "ids", bpe.count_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")
    )
    return bpe.decode(ids, content).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the pattern matches, and all spans as text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    found = secret_scan.scan(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    show = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(show(F.filter("spans", lambda s: s.kind != "key")), 256).alias("base_sha256"),
        show("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s.example)).cast("long").alias("n_examples"),
    )


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its language as learned from four of five folds, and how certain that is."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("held_out", fold("doc_id", 5) == 0)
    samples = language_id.language_samples(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def source_weights(sources: list[str | None]) -> list[float]:
    """5, 2 and 1 by turns, in the order of the sources."""
    return [(5.0, 2.0, 1.0)[k % 3] for k in range(len(sources))]


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and the words the mix takes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select("doc_id", "source", mixing.text_mark("text").alias("mark"), mixing.count_words(F.col("text")).alias("size"))
    checkpoint_root(spark)
    sized = mixing.number_rows(sized).checkpoint()
    blocks, sources = mixing.mix(sized, source_weights)
    taken = mixing.taken_words(sized, blocks).alias("d")
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    return taken.join(F.broadcast(sources.alias("s")), same).select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how likely it is toxic, as learned from the labels of four of five folds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the texts, so they aren't sent whole to every task; hashing them spares sorting the texts.
    fitted = toxicity.fit(docs.where(~F.col("held_out")).join(labels.hint("shuffle_hash"), "doc_id"))
    scored = toxicity.score(docs, fitted)
    return scored.select("doc_id", "held_out", "score", toxicity.verdict(F.col("score")).alias("predicted"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its distinct word 5-grams and the smallest document that links of 75 % reach."""
    return ngram_join.components(spark.read.parquet(f"{tables}/documents.parquet"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), lambda key: key % 50 == 0)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: log10 probabilities under word counts and under the model, learned from six of seven folds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    docs = docs.withColumn("learned", ~F.col("held_out"))
    return maxent.score(docs, maxent.fit(docs.where("learned").select("text")), "learned").drop("learned")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Per vector: its cluster after ten rounds, its squared distance, and what describes the cluster."""
    found = centroids.cluster(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return centroids.centroid_digests(*found)


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model with byte fallback, by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its tokens under two tokenizers, the groups they share, and how common their pairs are."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = alignment.align(docs, tokenizer_content(), piece_model())
    weighed = alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "block", "pairs"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the pattern matches, and all spans, revealing words included."""
    found = disclosure.find(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    show = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(show(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"),
        show("spans").alias("spans"), count("term"),
    )
