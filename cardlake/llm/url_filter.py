"""URL filters: many wildcard rules, matched at once by a bit-parallel automaton.

A rule is a glob over the canonical URL ``.host/path``: ``*`` stands for any characters but
``/``, ``**`` for any characters.  All rules share one state of packed 64-bit words, with a
bit for each position of each rule (Shift-And).  One step of shifts and masks advances every
rule over one character, for all URLs of a batch together.

The longest matching host-and-path rule decides; otherwise a matching general pattern
blocks the URL, and all others are allowed.

Defined results: a null URL, or one without ``://``, has an empty host and path and is
allowed, as no rule fits it; repeated rows are judged alike; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import fresh_name

# Files that hold no page text.
BINARY_FILES = tuple(f"**.{kind}" for kind in ("7z", "avi", "exe", "gif", "gz", "iso", "jpeg", "jpg", "mp3", "mp4", "png", "tar", "zip"))
BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Packs globs into multiword Shift-And masks."""

    def __init__(self, globs: Sequence[str]):
        letters: list[tuple[int, int]] = []
        any_loop, part_loop, first, last = [], [], [], []
        at = 0
        for glob in globs:
            # State 0 of a glob is "nothing read"; state i is "i literal bytes read".
            first.append(at)
            rest = glob.encode()
            while rest:
                if rest[:2] == b"**":
                    any_loop.append(at)
                    rest = rest[2:]
                elif rest[:1] == b"*":
                    part_loop.append(at)
                    rest = rest[1:]
                else:
                    at += 1
                    letters.append((rest[0], at))
                    rest = rest[1:]
            last.append(at)
            at += 1
        self.words = at // 64 + 1
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        for byte, i in letters:
            self.step[byte] |= self._bits([i])
        self.stay[:] = self._bits(any_loop + part_loop)
        self.stay[ord("/")] = self._bits(any_loop)
        self.start = self._bits(first)
        self.last = np.array(last, dtype=np.int64)

    def _bits(self, at: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for i in at:
            out[i // 64] |= np.uint64(1 << (i % 64))
        return out

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean for each text and glob."""
        out = np.zeros((len(texts), len(self.last)), dtype=bool)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        lo = 0
        while lo < len(order):
            # Texts of similar length together; the cells of a batch stay bounded.
            hi = lo + 1
            while hi < len(order) and (hi - lo + 1) * lengths[order[hi]] <= BATCH_CELLS:
                hi += 1
            rows = order[lo:hi]
            out[rows] = self._match([texts[i] for i in rows.tolist()], lengths[rows])
            lo = hi
        return out

    def _match(self, texts: list[bytes], lengths: np.ndarray) -> np.ndarray:
        longest = int(lengths[-1])
        cells = np.frombuffer(b"".join(t.ljust(longest, b"\0") for t in texts), dtype=np.uint8).reshape(len(texts), longest)
        state = np.repeat(self.start[None], len(texts), axis=0)
        for i in range(longest):
            # lengths ascend: the texts that go on are the last ones.
            on = int(np.searchsorted(lengths, i, side="right"))
            old, byte = state[on:], cells[on:, i]
            shifted = old << np.uint64(1)
            shifted[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[on:] = (shifted & self.step[byte]) | (old & self.stay[byte])
        return (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1) == 1


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[str] = BINARY_FILES, url: str = "url") -> tuple[DataFrame, str]:
    """Adds a struct column with ``host``, ``path``, the deciding ``rule`` and the
    ``verdict``; returns the table and the column's name.  The longest rule wins, and of
    equally long ones the first."""
    ranked = sorted(rules, key=lambda r: -len(r.text))
    globs = [r.glob for r in ranked] + list(blocked)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(canonical: pa.Array) -> pa.Array:
        hits = GlobAutomaton(globs).match([(x or "").encode() for x in canonical.to_pylist()])
        hits = np.concatenate([hits, np.ones((len(hits), 1), dtype=bool)], axis=1)
        first = hits.argmax(axis=1)
        names = [r.text for r in ranked] + [None] * (len(blocked) + 1)
        verdicts = [r.verdict for r in ranked] + ["block"] * len(blocked) + ["allow"]
        return pa.StructArray.from_arrays(
            [pa.array([names[i] for i in first], pa.string()), pa.array([verdicts[i] for i in first], pa.string())], ["rule", "verdict"]
        )

    name = fresh_name(pages, "url_verdict")
    host, path = url_host(F.col(url)), url_path(F.col(url))
    canonical = F.when(host != "", F.concat(F.lit("."), host, path)).otherwise(F.lit(""))
    judged = pages.withColumn(name, judge(canonical))
    v = F.col(name)
    return judged.withColumn(name, F.struct(host.alias("host"), path.alias("path"), v.rule.alias("rule"), v.verdict.alias("verdict"))), name
