"""Prepare a corpus for training: drop poor documents, repeated lines and near copies, mix sources, tokenise.

``STAGES`` lists the steps in order.  Each takes (spark, documents, folder) and returns what the next one
gets; all but the last return the columns of documents.  ``run`` applies them to the documents of a folder.
A document without an id passes every step unchanged, as no decision can be tied to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import line_dedup, mixture, pieces, quality, similarity_join
from riskloom.llm.queries import LINE_DOCUMENTS, MIXTURE_KEEP, MIXTURE_POWER
from riskloom.session import run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, fitted on all labelled ones, finds at least as likely good as poor."""
    statistics = quality.text_statistics(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scores = quality.score(statistics, quality.fit(statistics.join(labels, "id")))
    poor = scores.where("score < 0.5").select(F.col("id").alias("doc_id"))
    return docs.join(poor.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more documents share, and count the characters anew."""
    kept = line_dedup.drop_lines(docs, line_dedup.repeated_line_bitmaps(docs, LINE_DOCUMENTS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id."""
    groups = similarity_join.similar_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and forms of text are more even."""
    words = F.col("words")
    counted = docs.select("doc_id", "source", "lang", mixture.text_form(F.col("text")).alias("topic"), mixture.words(F.col("text")).alias("words"))
    stored = run_folder(spark, "mixture")
    counted.write.parquet(stored)
    counted = spark.read.parquet(stored)
    targets = mixture.tempered_targets(counted, ["source", "lang", "topic"], words, MIXTURE_POWER)
    left_out = mixture.sample(counted, targets, words, MIXTURE_KEEP).where("NOT sampled").select("doc_id")
    return docs.join(left_out.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each document with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.encode(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("drop poor documents", drop_poor_documents),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
