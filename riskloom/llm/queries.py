"""Corpus jobs over whole tables: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, html_text, line_dedup, mixture, pieces, quality, repetition, secret_scan, similarity_join, token_counts, token_files, vector_search
from riskloom.session import run_folder

LINE_DOCUMENTS = 10
MIXTURE_POWER = 0.9
MIXTURE_KEEP = 0.7
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as line counts and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.repeated_line_bitmaps(docs, LINE_DOCUMENTS))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of texts that it is linked with by shared five-word shingles."""
    return similarity_join.similar_groups(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture takes whose sources, languages and forms of text are more even than the corpus."""
    docs = _table(spark, folder, "documents")
    docs = docs.select("doc_id", "source", "lang", mixture.text_form(F.col("text")).alias("topic"), mixture.words(F.col("text")).alias("words"))
    stored = run_folder(spark, "mixture")
    docs.write.parquet(stored)
    docs = spark.read.parquet(stored)
    targets = mixture.tempered_targets(docs, ["source", "lang", "topic"], F.col("words"), MIXTURE_POWER)
    return mixture.sample(docs, targets, F.col("words"), MIXTURE_KEEP).drop("words")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines; a token across a line end counts where most of it lies."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], rule="most")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents"))

    def spans(column: Column) -> Column:
        kinds = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    patterned = F.filter("found", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), _sha256(spans(patterned)).alias("base_sha256"),
                        spans(F.col("found")).alias("spans"), count("random"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of each document, and whether they decode to the text."""
    return pieces.encode(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, exactly."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labelled ones; the rest are held out."""
    statistics = quality.text_statistics(_table(spark, folder, "documents"))
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scores = quality.score(statistics, quality.fit(statistics.join(labels, "id").where(~held_out)))
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which document keeps its text, by a digest index that starts empty."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest-index"), buckets)
    return exact_dedup.deduplicate(_table(spark, folder, "documents"), index)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of words of each document: how many, the longest, and digests of all runs and of the text without the repeats."""
    found = repetition.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.less"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, read these back and tell where each document's ids lie."""
    stored = run_folder(spark, "token-files")
    token_files.write_ids(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], stored, END_ID)
    return token_files.read_ids(spark, stored).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
