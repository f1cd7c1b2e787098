"""Byte-pair encoding of whole texts to token ids, and decoding back to text.

Reads the JSON file of a byte-level BPE tokenizer and gives the ids that the tokenizers
library gives without added special tokens.  Texts are cut into pieces by the byte-level
split rule.  New distinct pieces of a partition are merged together: an index maps each
mergeable pair to all its positions, the active ranks are taken in ascending order, each
merge is applied at all positions of its pair, and only the lists of the neighbouring
pairs change.  Known pieces come from a cache with a fixed number of entries.

Defined results: a null or empty text has no ids and decodes to an empty text; the string
of a special token inside a text becomes its id, as in the library.  Rows, repeated or
not, are encoded one by one and other columns pass through unchanged.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.quality_rules import text_slices

CACHE_ENTRIES = 250_000
SLICE_CHARS = 500_000

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these blocks, libraries of different Unicode versions class some characters differently.
_OTHER_SCRIPTS = regex.compile(r"[^\u0000-\u036f]")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with one tokenizer file's vocabulary and merges."""

    def __init__(self, config: str):
        spec = json.loads(config)
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        letters = byte_alphabet()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c in letters], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # One id beyond the vocabulary separates pieces; it is part of no pair.
        self.width = self.size + 1
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.rank = {a * self.width + b: r for r, (a, b, _) in enumerate(self.merges)}
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes | None] = {}

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as bytes of 32-bit integers."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        separator = self.size
        line = np.full(int(lengths.sum()) + len(pieces) + 1, separator, dtype=np.int64)
        inside = np.ones(len(line), dtype=bool)
        inside[np.concatenate([[0], np.cumsum(lengths + 1)])] = False
        line[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]

        keys, at = np.unique(line[:-1] * self.width + line[1:], return_inverse=True)
        ranks = np.array([self.rank.get(k, -1) for k in keys.tolist()], dtype=np.int64)[at]
        order = np.argsort(ranks, kind="stable")
        active, first = np.unique(ranks[order], return_index=True)
        index: dict[int, list[int]] = defaultdict(list)
        for r, places in zip(active.tolist(), np.split(order, first[1:])):
            if r >= 0:
                index[r] = places.tolist()

        ids, rank = line.tolist(), self.rank
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = sorted(index)
        while heap:
            r = heapq.heappop(heap)
            places = sorted(index.pop(r, ()))
            left, right, merged = self.merges[r]
            for n, i in enumerate(places):
                j = after[i]
                if ids[i] != left or ids[j] != right:
                    continue
                ids[i], ids[j] = merged, -1
                k = after[i] = after[j]
                before[k] = h = i
                lowest = r
                for h, key in ((i, merged * self.width + ids[k]), (before[i], ids[before[i]] * self.width + merged)):
                    new = rank.get(key)
                    if new is not None:
                        if new not in index:
                            heapq.heappush(heap, new)
                        index[new].append(h)
                        lowest = min(lowest, new)
                if lowest < r and n + 1 < len(places):
                    # A better pair has come up: it goes before the rest of this one.
                    index[r].extend(places[n + 1:])
                    heapq.heappush(heap, r)
                    break
        line = np.array(ids, dtype=np.int32)
        ends = np.cumsum(line >= 0)[np.cumsum(lengths + 1)] - np.arange(2, len(pieces) + 2)
        flat = line[(line >= 0) & (line != separator)].tobytes()
        bounds = [0, *(4 * ends).tolist()]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]

    def forget(self) -> None:
        """Empties the caches, which an idle worker would keep."""
        self.pieces, self.chunks = {}, {}

    def learn(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self.pieces))
        if new:
            self.pieces.update(zip(new, self.merge_pieces([p.encode() for p in new])))

    def split(self, text: str) -> list[str]:
        if not _OTHER_SCRIPTS.search(text):
            return _SPLIT.findall(text)
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]

    def encode_exactly(self, text: str) -> bytes:
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                pieces = self.split(part)
                self.learn(set(pieces))
                out.extend(map(self.pieces.__getitem__, pieces))
        return b"".join(out)

    def is_odd(self, text: str) -> bool:
        """Whether a text must be split as a whole."""
        return "\0" in text or any(s in text for s in self.special) or _OTHER_SCRIPTS.search(text) is not None

    def encode_slice(self, texts: list[str]) -> list[bytes]:
        """Most texts have single spaces only, so that the chunks between them can be
        looked up; a chunk of None marks texts that are split as a whole."""
        if len(self.pieces) > CACHE_ENTRIES:
            self.pieces = {}
        if len(self.chunks) > CACHE_ENTRIES:
            self.chunks = {}
        # A text's first chunk has no space before it; "\0" tells it from the others.
        cut = [None if self.is_odd(t) else ("\0" + t).split(" ") for t in texts]
        new = set().union(*filter(None, cut)).difference(self.chunks)
        plain: dict[str, list[str]] = {}
        for c in new:
            if c == "\0":
                self.chunks[c] = b""
            elif not c or c[-1].isspace():
                self.chunks[c] = None
            elif c.isascii() and c.isalpha():
                plain[c] = [" " + c]
            elif c.isascii() and c[:-1].isalpha() and c[-1] in ".,;:!?":
                plain[c] = [" " + c[:-1], c[-1]]
            else:
                plain[c] = _SPLIT.findall(c[1:] if c[0] == "\0" else " " + c)
        self.learn({p for pieces in plain.values() for p in pieces})
        for c, pieces in plain.items():
            self.chunks[c] = b"".join(map(self.pieces.__getitem__, pieces))
        out = []
        for text, chunks in zip(texts, cut):
            found = [None] if chunks is None else list(map(self.chunks.__getitem__, chunks))
            out.append(self.encode_exactly(text) if None in found else b"".join(found))
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        batch, chars = [], 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= SLICE_CHARS:
                out += self.encode_slice(batch)
                batch, chars = [], 0
        return out + self.encode_slice(batch)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


CHECKED = pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())])

_codecs: dict[int, BytePairCodec] = {}


def codec_of(config) -> BytePairCodec:
    """The codec of a broadcast tokenizer file, made once in each worker."""
    if config.value is not None and hash(config.value) not in _codecs:
        _codecs.clear()
        _codecs[hash(config.value)] = BytePairCodec(config.value)
    return _codecs[hash(config.value)]


class BytePairTokenizer:
    """Column functions that encode and decode with a byte-level BPE tokenizer file."""

    def __init__(self, spark: SparkSession, path: str):
        config = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            found = codec_of(config).encode(texts.to_pylist())
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), dtype=np.int32))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            codec = codec_of(config)
            return pa.array([codec.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in ids], pa.string())

        @F.arrow_udf("struct<ids:array<int>,decoded:string>")
        def both(texts: pa.Array) -> pa.Array:
            codec = codec_of(config)
            found = codec.encode(texts.to_pylist())
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            decoded = pa.array([codec.decode(np.frombuffer(x, dtype=np.int32).tolist()) for x in found], pa.string())
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), dtype=np.int32)), decoded], ["ids", "decoded"])

        @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
        def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Ids take more room than texts, so they leave the worker slice by slice.
            codec = codec_of(config)
            for texts in batches:
                for piece in text_slices(texts):
                    own = [t or "" for t in piece.to_pylist()]
                    found = codec.encode(own)
                    exact = [codec.decode(np.frombuffer(x, dtype=np.int32).tolist()) == t for x, t in zip(found, own)]
                    bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), dtype=np.int32))
                    yield pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], fields=list(CHECKED))
            codec.forget()

        self._encode, self._decode, self._both, self._checked = encode, decode, both, checked

    def encode(self, text: Column) -> Column:
        """The token ids of each text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids."""
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of the ``ids`` of each text and the text ``decoded`` from them, in one pass:
        as two calls, Spark would encode twice."""
        return self._both(text)

    def encode_and_check(self, text: Column) -> Column:
        """A struct of the ``ids`` of each text and whether they decode to ``exact``ly the text
        (null: empty).  Only a boolean of the decoded text leaves the worker."""
        return self._checked(text)
