"""Ready-made jobs over a folder of text tables, each a function of (spark, folder).

The jobs on token ids read a tokenizer file from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_pair import BytePairTokenizer
from cardlake.llm.compression_classifier import quality_score, train_classifier
from cardlake.llm import domain_mix
from cardlake.llm.language_model import score_texts
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.quality_rules import judge_documents
from cardlake.llm.repeats import strongest_run, with_runs
from cardlake.llm.shards import stored_bytes, write_shards
from cardlake.llm.shingle_join import document_groups
from cardlake.llm.tables import read_text_table
from cardlake.llm.token_files import read_token_files, write_token_files
from cardlake.llm.url_filter import HostRule, filter_urls
from cardlake.llm.vector_codes import encode_vectors, fit_codebooks
from cardlake.llm.vector_links import link_vectors
from cardlake.session import job_folder, landed

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

GOOD_SCORE = 0.7
MIN_COSINE = 0.93

# Wanted shares of words by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}

SHARDS = 24
SHUFFLE_SEED = 20250101

HOST_RULES = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = BytePairTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    docs = read_text_table(spark, folder, "documents").select("doc_id", tokenizer.encode_and_decode(F.col("text")).alias("found")).select("doc_id", "found.*")
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which host rule or general pattern decides about each page's URL."""
    judged, verdict = filter_urls(read_text_table(spark, folder, "pages").select("page_id", "url"), HOST_RULES)
    return judged.select("page_id", f"{verdict}.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether its own rules and its host's record keep it."""
    judged, quality = judge_documents(read_text_table(spark, folder, "documents").select("doc_id", "source", "text"))
    q = F.col(quality)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(q[c].alias(c) for c in counts), q.hard_failed.alias("base_failed"), q.kept.alias("kept"), q.host_rate.alias("host_rate"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, and describe each from what is read back."""
    path = job_folder(spark, "token_files")
    write_token_files(read_text_table(spark, folder, "documents"), path, tokenizer_path(WORD_TOKENIZER), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score.  A quarter of the documents is held out: their labels
    are never learned from."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_text_table(spark, folder, "labels").where(~held_out)
    model = train_classifier(docs, labels, "quality")
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(model, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def language_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected number of copies in a mix with the wanted language shares."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = domain_mix.train_classifier(docs, "lang", list(LANGUAGE_SHARES))
    rated, mix = domain_mix.mixing_rates(docs, model, LANGUAGE_SHARES)
    m = F.col(mix)
    shares = [m.posteriors[i].alias(f"p_{name}") for i, name in enumerate(LANGUAGE_SHARES)]
    return rated.select("doc_id", m.n_words.alias("n_words"), *shares, m.rate.alias("rate"), domain_mix.copies(m.rate, F.col("doc_id"), F.col("text")).alias("copies"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates within its label: their number and their group."""
    return link_vectors(read_text_table(spark, folder, "embeddings"), MIN_COSINE)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by sets of four-word shingles."""
    return document_groups(read_text_table(spark, folder, "documents"), size=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier line resembles."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)[0]


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a unigram and a maximum-entropy model.  A tenth
    of the documents is held out of training."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored, name = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    m = F.col(name)
    return scored.drop("text").select("doc_id", "held_out", m.n_tokens.alias("n_tokens"), m.n_known.alias("n_known"), m.train_tokens.alias("train_tokens"), m.unigram_score.alias("base_score"), m.score.alias("score"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic word runs, its strongest one, and digests of all
    runs and of the text without their repeats."""
    found, name = with_runs(docs.select("doc_id", "text"))
    runs, best = F.col(name).runs, F.col("best")
    listed = F.concat_ws("", F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    return found.withColumn("best", strongest_run(runs)).select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.col(name).collapsed, 256).alias("collapsed_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order as shards of equal row counts, and describe each
    from what is read back."""
    docs = read_text_table(spark, folder, "documents")
    written = write_shards(docs, job_folder(spark, "shards"), SHARDS, SHUFFLE_SEED)
    text = F.coalesce("text", F.lit(""))
    return written.table.select(
        "doc_id",
        stored_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col(written.shard).alias("shard"),
        F.col(written.slot).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code, its error and that of all embeddings with its label."""
    vectors = read_text_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    coded, name = encode_vectors(vectors, codebooks)
    c = F.col(name)
    coded = landed(coded.select("vec_id", "label", F.lower(F.hex(c.code)).alias("code"), c.error.alias("error")), "vector_codes")
    labels = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("own_label")), "left")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))
