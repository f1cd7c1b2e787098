"""Token ids: byte-pair encoding and token-id files against the tokenizers library."""

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlake.llm.byte_pair import BytePairCodec, BytePairTokenizer
from cardlake.llm.token_files import RUN, HuffmanCode, WordTokenizer, code_lengths, read_token_files, write_token_files
from cardlake.session import job_folder

# Texts made up for these tests.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "", None, " ", "a  b   c", "line one\nline two\n\n  indented\t\ttabs ",
    "it's we'll THEY'RE o'clock 'tis", "naïve café — “quoted” £5 ½", "数据 обработка ελληνικά עברית 😀👍🏽", "x<|endoftext|>y <|endoftext|>",
    "abababababab aaaaaaaaa", "\x00\x01 control\x1c\x85 chars", "é combining space wide", "word " * 3000, "supercalifragilistic" * 50,
    "The quick brown fox jumps over the lazy dog.", "İstanbul ſharp ŉ", "trailing space \n next",
]


def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return path, tokenizer


def test_codec_equals_library_and_round_trips():
    path, tokenizer = library("byte_bpe_50k.json")
    codec = BytePairCodec(open(path, encoding="utf-8").read())
    for text, found in zip(TEXTS, codec.encode(TEXTS)):
        ids = np.frombuffer(found, dtype=np.int32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == (text or "")


def test_codec_on_random_letters():
    path, tokenizer = library("byte_bpe_50k.json")
    codec = BytePairCodec(open(path, encoding="utf-8").read())
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("aabeinrst  \n.,'é1"), rng.integers(0, 80))) for _ in range(500)]
    for text, found in zip(texts, codec.encode(texts)):
        assert np.frombuffer(found, dtype=np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_columns(spark):
    path, tokenizer = library("byte_bpe_50k.json")
    columns = BytePairTokenizer(spark, path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    rows = docs.withColumn("found", columns.encode(F.col("text"))).withColumn("back", columns.decode(F.col("found"))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.found == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "") and r.ids == "x"
    assert docs.limit(0).select(columns.encode(F.col("text"))).collect() == []


def test_word_tokenizer_equals_library():
    path, tokenizer = library("word_bpe_49k.json")
    words = WordTokenizer(open(path, encoding="utf-8").read())
    for text in TEXTS:
        assert np.frombuffer(words.encode(text), dtype=words.kind).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def huffman_bits(counts):
    heap, total = sorted(c for c in counts if c), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 1000, 300)
    lengths = code_lengths(counts, 20)
    assert (lengths * counts).sum() == huffman_bits(counts.tolist())
    steep = 2 ** np.arange(40)
    limited = code_lengths(steep, 8)
    assert limited.max() <= 8 and (0.5 ** limited[limited > 0]).sum() <= 1
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0]
    with pytest.raises(ValueError):
        code_lengths(np.ones(5), 2)


@pytest.mark.parametrize("n", [0, 1, RUN - 1, RUN, RUN + 1, 10 * RUN + 5])
def test_huffman_round_trip(n):
    ids = np.random.default_rng(3).geometric(0.05, n) % 200
    code = HuffmanCode(code_lengths(np.bincount(ids, minlength=200)))
    bits, runs = code.encode(ids)
    assert code.decode(bits, runs, n).tolist() == ids.tolist()


def test_token_files(spark):
    path, tokenizer = library("word_bpe_49k.json")
    rows = [((7 * i) % 23 if i != 5 else None, t) for i, t in enumerate(TEXTS)] + [(3, "repeated"), (3, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    folder = job_folder(spark, "test_token_files")
    write_token_files(docs, folder, path, 1)
    found = read_token_files(spark, folder).orderBy("start").collect()
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    expected = sorted((str(k), zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes())) for k, t in rows)
    assert sorted((str(r.doc_id), zlib.crc32(r.ids)) for r in found) == expected
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4


def test_token_files_of_an_empty_table(spark):
    path, _ = library("word_bpe_49k.json")
    folder = job_folder(spark, "test_no_token_files")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder, path, 1)
    assert read_token_files(spark, folder).count() == 0


def test_each_distinct_word_is_encoded_once():
    path, tokenizer = library("word_bpe_49k.json")
    words = WordTokenizer(open(path, encoding="utf-8").read())
    made, make = [], words.words.make
    words.words.make = lambda word: made.append(word) or make(word)
    text = "Plain words, PLAIN words. Don't! a1 x?! été, <| . plain words,"
    for _ in range(2):
        assert np.frombuffer(words.encode(text), dtype=words.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(made) == sorted(set(text.encode().split()))


def test_checked_ids_leave_in_slices(spark):
    path, tokenizer = library("byte_bpe_50k.json")
    texts = ["many words " * 250_000, None, "few words", "more words " * 250_000]
    slices = list(BytePairTokenizer(spark, path)._checked.func(iter([pa.array(texts)])))
    assert len(slices) > 1
    rows = [row for piece in slices for row in piece.to_pylist()]
    assert [row["exact"] for row in rows] == [True] * 4
    assert [row["ids"] for row in rows[1:3]] == [[], tokenizer.encode("few words", add_special_tokens=False).ids]
