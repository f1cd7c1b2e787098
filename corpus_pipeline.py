"""Prepares a corpus of documents for training a language model.

Reads the table ``documents`` of a folder and applies the stages in order.  Each stage takes
(spark, docs, folder) and works on everything that the stage before has kept; ``run`` writes
its result to the session's checkpoint folder and reads it back for the next one.  All
stages but the last return the columns of ``documents``.

Defined results: null, empty and short texts fall to the quality rules, which want 50 words;
rows with a null ``doc_id`` are compared with none by line, but as whole documents like all
others; a null ``source`` is a source of its own; repeated rows and equal texts are near
duplicates, of which one row stays; a null or unlisted ``lang`` is taken from the text; an
empty table gives an empty one.  Further columns pass through all stages, and the last one
adds an underscore to its own columns' names where they are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_pair import BytePairTokenizer
from cardlake.llm.domain_mix import mix_documents
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.quality_rules import keep_good_documents
from cardlake.llm.queries import BYTE_TOKENIZER, LANGUAGE_SHARES, tokenizer_path
from cardlake.llm.shingle_join import keep_one_of_each_group
from cardlake.llm.tables import fresh_name, read_text_table
from cardlake.session import landed


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no hard rule and whose host has a good enough record."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier line resembles."""
    edited, _ = remove_repeated_lines(docs)
    return edited.select(*docs.columns).withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, Jaccard 0.8)."""
    return keep_one_of_each_group(docs, size=5, percent=80)


def language_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of scarce languages repeated until the word shares fit."""
    return mix_documents(docs, LANGUAGE_SHARES, "lang", least=1.0)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and whether the ids decode to the text."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    name = fresh_name(docs, "tokens")
    encoded = docs.withColumn(name, tokenizer.encode_and_check(F.col("text")))
    found = F.col(name)
    added = {"token_ids": found.ids, "n_tokens": F.size(found.ids).cast("bigint"), "round_trip": found.exact}
    return encoded.select(*docs.columns, *(column.alias(fresh_name(docs, c)) for c, column in added.items()))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("language mix", language_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
