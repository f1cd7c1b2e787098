"""Periodic runs of words: passages that repeat the same few words over and over.

A run is a stretch of words in which words ``period`` places apart are equal, that holds at
least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words, and that no neighbouring word extends.
``period`` is the stretch's smallest.

Every run of period q holds a place of the grid 0, 3q, 6q, ... at which words q apart are
equal, so testing those places for every q finds all runs.  From such a place, the longest
common extension (LCE) of the two suffixes q apart, and the same leftwards, give the run's
ends.  LCEs come from suffixes at the places of a difference cover only: any two places
reach sampled ones after the same few steps, and from there a range minimum over the
neighbours' common prefixes answers.  So a text of n words takes O(n log n) steps, whatever
repeats in it.

Defined results: a null, empty or blank text has no runs and collapses to the empty text;
repeated rows are treated alike; other columns pass through unchanged.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import fresh_name

MIN_WORDS = 6
MIN_PERIODS = 4

# Any difference modulo COVER_SIZE is that of two members of COVER.
COVER_SIZE = 7
COVER = (0, 1, 3)

# Texts are searched together up to this number of words; a longer text is searched alone.
BATCH_WORDS = 1 << 18
GRID_PLACES = 1 << 20

_STEPS = np.array([[next(k for k in range(COVER_SIZE) if (i + k) % COVER_SIZE in COVER and (j + k) % COVER_SIZE in COVER) for j in range(COVER_SIZE)] for i in range(COVER_SIZE)])


class CommonExtensions:
    """Lengths of the longest common prefixes of suffixes of a sequence of integers.

    The first and last integers must occur only once.
    """

    def __init__(self, line: np.ndarray):
        self.line = line
        n = len(line)
        self.sampled = np.concatenate([np.arange(r, n, COVER_SIZE) for r in COVER])
        self.slot = np.zeros(n, dtype=np.int64)
        self.slot[self.sampled] = np.arange(len(self.sampled))
        # Ranks of the sampled suffixes by their first COVER_SIZE words, then by twice as
        # many, and so on.  The suffix COVER_SIZE further on is sampled too.
        padded = np.concatenate([line, np.full(COVER_SIZE, -1)]) + 1
        rank = padded[self.sampled]
        for k in range(1, COVER_SIZE):
            rank = self.ranked(rank, padded[self.sampled + k])
        self.ranks = [rank]
        width = COVER_SIZE
        while rank.max(initial=0) < len(rank) - 1:
            on = self.sampled + width
            inside = on < n
            rank = self.ranked(rank, np.where(inside, rank[self.slot[np.where(inside, on, 0)]] + 1, 0))
            self.ranks.append(rank)
            width *= 2
        self.place = rank
        order = np.argsort(rank)
        self.minima = [self.neighbours(self.sampled[order[:-1]], self.sampled[order[1:]])]
        while 2 << (len(self.minima) - 1) <= len(self.minima[0]):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Dense ranks of pairs."""
        return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]

    def compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The equal words from places i and j on, up to ``most``, one by one."""
        found = np.zeros(len(i), dtype=np.int64)
        on = np.flatnonzero(most > 0)
        while len(on):
            on = on[self.line[i[on] + found[on]] == self.line[j[on] + found[on]]]
            found[on] += 1
            on = on[found[on] < most[on]]
        return found

    def neighbours(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefixes of pairs of sampled suffixes, from the ranks."""
        found = np.zeros(len(i), dtype=np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            found += np.where(rank[self.slot[i + found]] == rank[self.slot[j + found]], COVER_SIZE << level, 0)
        return found + self.compared(i + found, j + found, np.full(len(i), COVER_SIZE))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefixes of the suffixes at i and j, which must differ."""
        steps = _STEPS[i % COVER_SIZE, j % COVER_SIZE]
        found = self.compared(i, j, steps)
        on = np.flatnonzero(found == steps)
        a, b = self.place[self.slot[i[on] + steps[on]]], self.place[self.slot[j[on] + steps[on]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        least = np.zeros(len(on), dtype=np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            least[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - (1 << k)])
        found[on] += least
        return found


def numbered(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each count, one after the other."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def grid_matches(line: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of every period's grid, and the periods, where words a period apart are equal."""
    periods = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    begin, size = np.repeat(begins, periods), np.repeat(sizes, periods)
    period = numbered(periods) + 1
    step = (MIN_PERIODS - 1) * period
    places = -(-(size - period) // step)
    total = np.cumsum(places)
    found, lo = [], 0
    while lo < len(places):
        # Some periods at a time, which bounds the memory for very long texts.
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + GRID_PLACES)))
        own = places[lo:hi]
        i = np.repeat(begin[lo:hi], own) + numbered(own) * np.repeat(step[lo:hi], own)
        q = np.repeat(period[lo:hi], own)
        equal = np.flatnonzero(line[i] == line[i + q])
        found.append((i[equal], q[equal]))
        lo = hi
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *(i for i, _ in found)]), np.concatenate([none, *(q for _, q in found)])


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts, each a sequence of word numbers: text, start, length and period,
    ordered by text, start and period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    line = np.empty(int(sizes.sum()) + len(texts) + 1, dtype=np.int64)
    # An integer of its own before, between and after the texts ends every common extension.
    marks = np.concatenate([[0], begins + sizes])
    inside = np.ones(len(line), dtype=bool)
    inside[marks] = False
    line[inside] = np.concatenate([*texts, np.zeros(0, dtype=np.int64)]) + len(marks)
    line[marks] = np.arange(len(marks))

    i, q = grid_matches(line, begins, sizes)
    if not len(i):
        return i, i, i, i

    after = CommonExtensions(line).lengths(i, i + q)
    before = CommonExtensions(line[::-1]).lengths(len(line) - i - q, len(line) - i)
    start, length = i - before, before + q + after
    long = np.flatnonzero(length >= np.maximum(MIN_WORDS, MIN_PERIODS * q))
    start, length, q = start[long], length[long], q[long]
    # A stretch has also multiples of its smallest period; several places may find it.
    order = np.lexsort((q, length, start))
    start, length, q = start[order], length[order], q[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, q = start[first], length[first], q[first]
    text = np.searchsorted(begins, start, side="right") - 1
    order = np.lexsort((q, start))
    return text[order], (start - begins[text])[order], length[order], q[order]


RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def runs_of_texts(texts: pa.Array) -> pa.Array:
    """Each text's runs, and its words without the repeats."""
    rows: list[tuple[list, bytes]] = []
    held: list[list[bytes]] = []

    def search() -> None:
        numbers = defaultdict(lambda: len(numbers))
        found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in held])
        runs = defaultdict(list)
        for text, *run in zip(*(x.tolist() for x in found)):
            runs[text].append(run)
        for text, words in enumerate(held):
            if text in runs:
                dropped = np.zeros(len(words) + 1, dtype=np.int64)
                for start, length, period in runs[text]:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
            rows.append((runs[text], b" ".join(words)))

    size = 0
    for text in texts:
        # bytes.split() parts at exactly the six ASCII white-space bytes.
        words = (text.as_py() or "").encode().split()
        if held and size + len(words) > BATCH_WORDS:
            search()
            held, size = [], 0
        held.append(words)
        size += len(words)
    search()
    flat = np.array([run for runs, _ in rows for run in runs], dtype=np.int64).reshape(-1, 3)
    offsets = np.cumsum([0, *(len(runs) for runs, _ in rows)])
    structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    collapsed = pa.array([words.decode() for _, words in rows], pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs), collapsed], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Adds a struct column with ``runs``, ordered by start and period, and ``collapsed``:
    the text's words, joined by spaces, without those that any run holds after its first
    period.  Returns the table and the column's name."""
    name = fresh_name(docs, "repeats")
    return docs.withColumn(name, F.arrow_udf(runs_of_texts, RUNS)(F.col(text))), name


def strongest_run(runs):
    """The run of a column of runs with most repetitions (length by period, compared
    exactly), and of equal ones the first; null without runs."""
    better = lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
