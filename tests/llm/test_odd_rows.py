"""Nulls in every column, repeated rows, columns with clashing names and empty tables, for each operator and pipeline step."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import exact_dedup, html_text, line_dedup, mixture, pieces, quality, secret_scan, similarity_join, token_counts, vector_search

#: Names that the operators use for columns of their own.
CLASHING = ["id", "row", "kind", "n", "pos", "drops", "words", "probability", "score", "label", "statistics", "digest", "keep_id", "host", "rank"]
TEXTS = ["one two three four five six", "one two three four five six", "", None, "A\nB\n\nA", "long " * 60_000]


def odd(spark, empty):
    rows = [] if empty else [(i, text, "en", "web", len(text or "")) for i, text in enumerate(TEXTS)]
    if rows:
        rows += [rows[0], (None, TEXTS[0], None, None, None), (None, "no id", "en", None, 5), (None,) * 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


def operators(spark, folder):
    tokenizers = os.environ["TOKENIZER_DIR"]

    def scored(docs):
        statistics = quality.text_statistics(docs)
        return quality.score(statistics, quality.fit(statistics.withColumn("label", F.col("id") % 2)))

    return {
        "lines": lambda docs: line_dedup.drop_lines(docs, line_dedup.repeated_line_bitmaps(docs, 2)),
        "similar": similarity_join.similar_groups,
        "mixture": lambda docs: mixture.sample(docs, mixture.tempered_targets(docs, ["source", "lang"], F.col("n_chars")), F.col("n_chars")),
        "tokens": lambda docs: token_counts.count_tokens(docs, tokenizers),
        "secrets": secret_scan.scan,
        "pieces": lambda docs: pieces.encode(docs, tokenizers),
        "quality": scored,
        "pages": lambda docs: html_text.extract(docs.withColumnsRenamed({"doc_id": "page_id", "source": "url", "text": "html"})),
        "exact": lambda docs: exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, f"{folder}/index", 2)),
    }


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("name", ["lines", "similar", "mixture", "tokens", "secrets", "pieces", "quality", "pages", "exact"])
def test_every_row_has_a_result(spark, tmp_path, name, empty):
    docs = odd(spark, empty)
    assert len(operators(spark, tmp_path)[name](docs).collect()) == docs.count()


def test_vectors_without_id_or_value(spark):
    schema = "vec_id long, embedding array<double>, id string, score string"
    rows = [(0, [1.0, 2.0], "x", "x"), (0, [1.0, 2.0], "x", "x"), (None, [9.0, 9.0], None, None), (1, None, None, None), (2, [1.0, 1.0], None, None)]
    found = vector_search.top_k(spark.createDataFrame(rows, schema), F.col("vec_id") == 2, 5).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(2, 0, 3 * 256 * 256)}
    assert vector_search.top_k(spark.createDataFrame([], schema), F.col("vec_id") == 2, 5).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_steps(spark, tmp_path, empty):
    spark.createDataFrame([(0, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd(spark, empty)
    unnamed = docs.where("doc_id IS NULL").count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert result.where("doc_id IS NULL").count() == unnamed, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
