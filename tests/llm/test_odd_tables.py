"""Every operator on empty tables and on tables whose further columns bear the operators' own
working names, and the corpus pipeline from end to end."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import queries
from cardlake.llm.byte_pair import BytePairTokenizer
from cardlake.llm.compression_classifier import quality_score, train_classifier
from cardlake.llm.domain_mix import mix_documents
from cardlake.llm.language_model import score_texts
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.quality_rules import judge_documents, keep_good_documents
from cardlake.llm.repeats import with_runs
from cardlake.llm.shards import write_shards
from cardlake.llm.shingle_join import document_groups, keep_one_of_each_group

CLASHING = """_doc _of _at _line _text _gone _lines _edit _host _rate _key _sum _known _group _in _first _place _set _class
    n_tokens token_ids round_trip tokens near quality mix repeats shard slot bucket language_score text_key n_removed_lines""".split()
WORDS = "the old harbour lay quiet while ships from many ports waited for wind and crews told stories of storms".split()


def made_up_documents(spark):
    texts = [" ".join(WORDS[(i * k + k) % len(WORDS)] + str(k % (i + 2)) for k in range(80)) for i in range(12)]
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate([*texts, texts[0], None, ""])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return docs.select("*", *(F.lit(c).alias(c) for c in CLASHING))


def constant_score(docs):
    model = train_classifier(docs, docs.select("doc_id", F.lit(1).alias("good")).where("doc_id is not null"), "good")
    return docs.withColumn("score", quality_score(model, docs.sparkSession, F.col("text")))


OPERATORS = {
    "quality rules": lambda docs, path: judge_documents(docs)[0],
    "good documents": lambda docs, path: keep_good_documents(docs),
    "line dedup": lambda docs, path: remove_repeated_lines(docs)[0],
    "one of each group": lambda docs, path: keep_one_of_each_group(docs),
    "language mix": lambda docs, path: mix_documents(docs, queries.LANGUAGE_SHARES, "lang"),
    "language scores": lambda docs, path: score_texts(docs, F.col("doc_id") % 5 != 0)[0],
    "compression classifier": lambda docs, path: constant_score(docs),
    "periodic runs": lambda docs, path: with_runs(docs)[0],
    "shards": lambda docs, path: write_shards(docs, f"{path}/shards", 3, 1).table,
    "token ids": lambda docs, path: corpus_pipeline.token_ids(docs.sparkSession, docs, path),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_and_empty_tables(spark, tmp_path, name):
    docs = made_up_documents(spark)
    found = OPERATORS[name](docs, tmp_path / "some")
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == c for r in rows for c in CLASHING)
    assert OPERATORS[name](docs.limit(0), tmp_path / "none").collect() == []


def test_groups_of_clashing_columns(spark):
    groups = {r.doc_id: r.component_id for r in document_groups(made_up_documents(spark)).collect()}
    assert groups[12] == groups[0] == 0 and groups[13] == 13


def test_one_label_gives_a_constant_score(spark):
    scores = {r.doc_id: r.score for r in constant_score(made_up_documents(spark)).collect()}
    assert scores.pop(13) == scores.pop(14) == 0.0
    assert all(s == pytest.approx(0.99) for s in scores.values())


def test_pipeline(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    rows = found.collect()
    assert found.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    assert rows and {r.doc_id for r in rows} < {r.doc_id for r in docs.collect()}
    tokenizer = BytePairTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER))
    decoded = found.select("text", tokenizer.decode(F.col("token_ids")).alias("decoded")).where("text != decoded")
    assert decoded.count() == 0 and all(r.round_trip and r.n_tokens == len(r.token_ids) and r.n_chars == len(r.text) for r in rows)
    # Kept documents are no near duplicates of one another; the mix repeats whole rows only.
    groups = document_groups(found.select("doc_id", "text").distinct()).collect()
    assert all(r.doc_id == r.component_id for r in groups)
