"""Token-id files: documents' ids in canonical length-limited Huffman code.

The code is built from the counts of all ids in the corpus.  A file set is a folder with
two Parquet tables: ``codebook`` (the code length of each id, which determines the
canonical code) and ``blocks``.  A block holds consecutive documents in ascending order of
document id, one bit string, and the number of bits of each run of ``RUN`` ids.  Those
checkpoints let a reader start anywhere and decode all runs of a block side by side by
table look-ups.  Blocks are independent of one another.

Defined results: a null or empty text holds only the end id; a null document id comes
first; rows with the same document id stand next to each other; an empty table gives an
empty file set; other columns are not stored.
"""

from __future__ import annotations

import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_pair import byte_alphabet
from cardlake.session import job_folder

MAX_CODE_BITS = 20
RUN = 128
BLOCK_IDS = 1 << 20
CACHE_ENTRIES = 600_000

# Words of these characters need no normalising but lower-casing.
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xac\xae-\u012f\u0131-\u017f]+")
_MARKS = b".,;:!?"


class Memo(dict):
    """Results of a function by its argument, each made when it is first looked up."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        found = self[key] = self.make(key)
        return found


class WordTokenizer:
    """Encodes texts with the tokenizers library, each distinct word once.

    The tokenizer must drop white space and split at it, as those with word-end marks do;
    then a text's ids are those of its words.  Plain words go straight to the library's
    merge model, all others through its whole pipeline.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        spec = json.loads(config)
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("not a tokenizer that drops white space between words")
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = dict(enumerate(byte_alphabet()))
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words, self.pieces = Memo(self.encode_word), Memo(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a lower-case piece that the tokenizer splits no further."""
        shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return array(self.kind.char, [t.id for t in self.model.tokenize(shown)]).tobytes()

    def encode_word(self, raw: bytes) -> bytes:
        # Most words are ASCII letters, with at most one other sign behind them.
        if raw.isalpha():
            return self.pieces[raw.lower().decode()]
        if raw[:-1].isalpha() and raw[-1:] in _MARKS:
            return self.pieces[raw[:-1].lower().decode()] + self.pieces[raw[-1:].decode()]
        word = raw.decode("utf-8")
        if not _PLAIN.fullmatch(word) or "<|" in word:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=self.kind).tobytes()
        return b"".join(map(self.pieces.__getitem__, self.split(word.lower())))

    def encode(self, text: str | None) -> bytes:
        out = b"".join(map(self.words.__getitem__, (text or "").encode().split()))
        if len(self.words) > CACHE_ENTRIES or len(self.pieces) > CACHE_ENTRIES:
            self.words.clear()
            self.pieces.clear()
        return out


_tokenizers: dict[int, WordTokenizer] = {}


def tokenizer_of(config) -> WordTokenizer:
    key = hash(config.value)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(config.value)
    return _tokenizers[key]


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with the given counts
    (package-merge); a symbol that never occurs has length 0."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need more than {max_bits} bits")
    leaves = counts[used].astype(np.float64)
    row, is_leaf = leaves, []
    for _ in range(max_bits):
        is_leaf.append(np.ones(len(row), dtype=bool) if not is_leaf else leaf[order])
        pairs = len(row) // 2 * 2
        packages = row[:pairs:2] + row[1:pairs:2]
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        leaf = np.arange(len(both)) < len(leaves)
        row = both[order]
    taken = 2 * len(used) - 2
    for flags in reversed(is_leaf):
        own = int(flags[:taken].sum())
        lengths[used[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: shorter codes first, then lower ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(int(self.lengths.max(initial=0)), 1)
        used = np.flatnonzero(self.lengths)
        used = used[np.lexsort((used, self.lengths[used]))]
        spans = np.int64(1) << (self.bits - self.lengths[used])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[used] = (starts >> (self.bits - self.lengths[used])).astype(np.uint64)
        self.symbol = np.zeros(1 << self.bits, dtype=np.int64)
        self.symbol[:int(spans.sum())] = np.repeat(used, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of the ids, and the bits of each run of ``RUN`` ids."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        value = self.codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        word = at >> 5
        n = int(ends[-1] >> 5) + 2 if len(ids) else 2
        packed = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n) + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        runs = np.diff(np.concatenate([at[::RUN], ends[-1:]]))
        return packed.astype(">u4").tobytes(), runs.astype(np.int32)

    def decode(self, data: bytes, runs: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids of a bit string, all runs side by side."""
        words = np.frombuffer(data, dtype=">u4").astype(np.uint64)
        words = np.concatenate([words, np.zeros(2, dtype=np.uint64)])
        at = np.cumsum(runs, dtype=np.int64) - runs
        out = np.zeros((RUN, len(runs)), dtype=np.int64)
        mask = np.uint64((1 << self.bits) - 1)
        for i in range(RUN):
            if i == n - (len(runs) - 1) * RUN:
                at = at[:-1]  # the last run has ended
            word = at >> 5
            window = (words[word] << np.uint64(32)) | words[word + 1]
            symbol = self.symbol[(window >> (64 - self.bits - (at & 31)).astype(np.uint64)) & mask]
            out[i, :len(at)] = symbol
            at = at + self.lengths[symbol]
        return out.T.reshape(-1)[:n]


BLOCK = "part int, block int, doc_ids array<bigint>, sizes array<int>, runs array<int>, bits binary, n_ids bigint, before bigint"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the file set at ``path``."""
    spark = docs.sparkSession
    config = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kind = tokenizer_of(config).kind
    vocabulary = tokenizer_of(config).tokenizer.get_vocab_size()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own, end = tokenizer_of(config), np.array([end_id], dtype=kind).tobytes()
        return pa.array([own.encode(x.as_py()) + end for x in texts], pa.binary())

    # The ids are kept once, so that counting and coding don't tokenize again.
    encoded = job_folder(spark, "token_ids")
    docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), encode(F.col(text)).alias("ids")).write.option("compression", "zstd").parquet(encoded)
    ids = spark.read.schema("doc_id bigint, ids binary").parquet(encoded)

    def count(batches):
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), minlength=vocabulary)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # at most one row for each id of the vocabulary
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def pack(batches):
        code, part, block = HuffmanCode(shared.value), TaskContext.get().partitionId(), 0
        docs_, held, size, before = [], [], 0, 0

        def flush():
            flat = np.concatenate(held).astype(np.int64)
            bits, runs = code.encode(flat)
            row = {"part": part, "block": block, "doc_ids": docs_, "sizes": [len(x) for x in held], "runs": runs, "bits": bits, "n_ids": len(flat), "before": before}
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            for key, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs_.append(key)
                held.append(np.frombuffer(x.as_buffer(), dtype=kind))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield flush()
                    docs_, held, size, block, before = [], [], 0, block + 1, before + size
        if held:
            yield flush()

    parts = max(ids.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(pack, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a file set: ``doc_id``, ``start`` (the ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    book = spark.read.schema("id int, bits int").parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, dtype=np.int64)
    for r in book:
        lengths[r.id] = r.bits
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # Where each part begins: a row for each part, which is one task's output.
    begins, total = {}, 0
    for r in sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()):
        begins[r.part] = total
        total += r.n
    shared = spark.sparkContext.broadcast((lengths, begins))

    def unpack(batches):
        lengths_, begins_ = shared.value
        code = HuffmanCode(lengths_)
        for batch in batches:
            for r in batch.to_pylist():
                flat = code.decode(r["bits"], np.array(r["runs"], dtype=np.int64), r["n_ids"]).astype("<u4")
                sizes = np.array(r["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                data = [flat[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                starts = begins_[r["part"]] + r["before"] + ends - sizes
                yield pa.RecordBatch.from_arrays([pa.array(r["doc_ids"], pa.int64()), pa.array(starts), pa.array(data, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")
