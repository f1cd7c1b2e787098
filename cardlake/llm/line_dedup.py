"""Removal of repeated and nearly repeated lines, by an exact set-similarity join.

A line is removed when an earlier line (in order of document id, then place) has a token
set with a Jaccard similarity of ``percent`` or more.  The tokens are the line's distinct
words, which stand between white space.  Equal lines are found by hash first.  The others'
tokens are ordered by rarity, which is counted in all lines.  Two similar lines share one of
their first tokens in any common order (prefix filter), their lengths are close, enough tokens are left from the
shared one on, and bitmaps of the two lines differ in few bits.  What passes is verified
exactly.

To decide that a line is late, one similar earlier line is enough.  Each line is therefore
compared first with the earliest and with the preceding line that share one of its first
tokens.  Only lines still undecided are compared with all others, so a large group of
similar lines doesn't multiply into pairs.

Words are hashed, counted and ordered in Arrow batches; the joins are DataFrame functions.

Defined results: blank lines always stay; of lines with the same words in another order or
spacing, the first stays; a null or empty text passes unchanged; a document whose lines
are all removed goes; rows with equal ids keep the same lines; a document with a null id is
compared with none and loses only its own repeats; other columns pass through unchanged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.quality_rules import text_slices
from cardlake.llm.tables import fresh_name, where_in
from cardlake.llm.words import split_words
from cardlake.session import landed

# Words are counted by hash in this many groups.
WORD_GROUPS = 1 << 18
# Lines whose tokens are sorted together: their numbers take 12 bits of a sort key.
SORTED_LINES = 1 << 12
# The lines' first tokens are shuffled in so many parts, one after the other.
TOKEN_PARTS = 4
# So are the texts, to meet their removed lines.
TEXT_PARTS = 4
PREFIX = "struct<n:int,bits:struct<low:bigint,high:bigint>,tokens:array<int>>"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def distinct_lines(text: Column) -> Column:
    """A text's lines without later repeats.  Blank lines are told apart by their place,
    which stands before them between line feeds."""
    marked = F.transform(F.split(text, "\n", -1), lambda line, i: F.when(is_blank(line), F.concat(F.lit("\n"), i, F.lit("\n"), line)).otherwise(line))
    return F.array_distinct(marked)


def word_hashes(line: Column) -> Column:
    words = F.split(F.translate(line, WHITE_SPACE, " " * len(WHITE_SPACE)), " ", -1)
    return F.array_remove(F.transform(words, lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def word_levels(texts: DataFrame) -> np.ndarray:
    """For each group of word hashes, how frequent its words are, on a logarithmic scale."""
    def count(batches):
        total = np.zeros(WORD_GROUPS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), 1 << 20):
                total += np.bincount(word_groups(split_words(part).hashes()), minlength=WORD_GROUPS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["_group", "_n"])

    counts = texts.select("_text").mapInArrow(count, "_group int, _n bigint").groupBy("_group").agg(F.sum("_n").alias("_n")).toArrow()
    levels = np.zeros(WORD_GROUPS, dtype=np.uint8)
    levels[counts["_group"].to_numpy()] = np.minimum(127, 4 * np.log2(counts["_n"].to_numpy() + 1))
    return levels


def word_groups(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_GROUPS - 1)).astype(np.int64)


def prefix_lengths(n: np.ndarray, percent: int) -> np.ndarray:
    """Of n tokens, a similar line misses at most n less the least overlap; so it has one of
    this many first ones."""
    return np.minimum(n, n - np.ceil(n * percent / 100).astype(np.int64) + 1)


def signatures(tokens: np.ndarray, ends: np.ndarray, n: np.ndarray) -> pa.Array:
    """128 bits of each line, each the parity of the tokens that fall on it.  Two lines differ
    in at least as many tokens as bits."""
    at = tokens >> np.uint64(38) & np.uint64(127)
    halves = []
    for half in (0, 1):
        bit = np.where(at >> np.uint64(6) == half, np.uint64(1) << (at & np.uint64(63)), np.uint64(0))
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.bitwise_xor.accumulate(bit)])
        halves.append(pa.array((total[ends] ^ total[ends - n]).view(np.int64)))
    return pa.StructArray.from_arrays(halves, ["low", "high"])


def prefixes_of(lines: pa.Array, levels: np.ndarray, percent: int) -> pa.Array:
    """Of each line the number of its distinct words, their signature and the rarest ones."""
    words = split_words(lines)
    h = words.hashes()
    # Line, level and 45 bits of the word in one number sort much faster than one by one.
    keys = words.text_of_word().astype(np.uint64) << np.uint64(52) | levels[word_groups(h)].astype(np.uint64) << np.uint64(45) | h >> np.uint64(19)
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    line = (keys >> np.uint64(52)).astype(np.int64)
    n = np.bincount(line, minlength=len(lines))
    ends, length = np.cumsum(n), prefix_lengths(n, percent)
    first = np.arange(len(keys)) - (ends - n)[line] < length[line]
    # Of a token, half the bits do to bring lines together.
    tokens = pa.array(keys[first].astype(np.uint32).view(np.int32))
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(n.astype(np.int32)), signatures(keys, ends, n), pa.ListArray.from_arrays(offsets, tokens)], ["n", "bits", "tokens"])


def similar(one: Column, two: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(one, two))
    return 100 * common >= percent * (F.size(one) + F.size(two) - common)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two lines that share a token can be similar, by lengths, places and bitmaps."""
    # A pair meets at its first common token, so only tokens from there on can be common.
    left = lambda t: F.col(f"{t}._n") - F.col(f"{t}._place")
    both = F.col(f"{a}._n") + F.col(f"{b}._n")
    apart = sum(F.bit_count(F.col(f"{a}._bits.{half}").bitwiseXOR(F.col(f"{b}._bits.{half}"))) for half in ("low", "high"))
    return (
        (100 * F.least(f"{a}._n", f"{b}._n") >= percent * F.greatest(f"{a}._n", f"{b}._n"))
        & ((100 + percent) * F.least(left(a), left(b)) >= percent * both)
        & ((100 + percent) * apart <= (100 - percent) * both)
    )


def line_prefixes(texts: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """What is compared of each line in place of its text: the number of its tokens, their
    signature and the first ones."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def prefixes(lines: pa.Array) -> pa.Array:
        slices = [part for at in range(0, len(lines), SORTED_LINES) for part in text_slices(lines.slice(at, SORTED_LINES), 1 << 20)]
        return pa.concat_arrays([prefixes_of(part, shared.value, percent) for part in slices or [lines]])

    found = texts.select("_line", "_doc", "_at", F.arrow_udf(prefixes, PREFIX)("_text").alias("_p"))
    return found.select("_line", "_doc", "_at", F.col("_p.n").alias("_n"), F.col("_p.bits").alias("_bits"), F.col("_p.tokens").alias("_prefix"))


def token_places(lines: DataFrame, part: int) -> DataFrame:
    """A row for each of the lines' first tokens that belongs to this part of all tokens."""
    placed = lines.select("_line", "_doc", "_at", "_n", "_bits", F.posexplode("_prefix").alias("_place", "_token"))
    return placed.where(F.pmod("_token", F.lit(TOKEN_PARTS)) == part)


def nearest_pairs(lines: DataFrame, part: int, percent: int) -> DataFrame:
    """Each line with the earliest and the preceding line that share one of its first tokens,
    where the two can be similar."""
    order = Window.partitionBy("_token").orderBy("_doc", "_at", "_line")
    own = F.struct("_line", "_n", "_place", "_bits")
    # Ranked first, rows are shuffled without the structs, which repeat their columns.
    near = token_places(lines, part).withColumn("_rank", F.row_number().over(order))
    near = near.withColumns({"_a": own, "_b": F.lag(own).over(order), "_c": F.first(own).over(order)}).where("_rank > 1")
    tried = F.array(*(F.when(may_be_similar("_a", t, percent), F.col(t)._line) for t in ("_b", "_c")))
    return near.select("_line", F.explode(F.array_compact(tried)).alias("_other"))


def earlier_pairs(undecided: DataFrame, lines: DataFrame, part: int, percent: int) -> DataFrame:
    """Each undecided line with all earlier lines that share one of its first tokens, where
    the two can be similar."""
    a, b = token_places(undecided, part).alias("a"), token_places(lines, part).alias("b")
    place = lambda t: F.struct(f"{t}._doc", f"{t}._at", f"{t}._line")
    pairs = a.join(b, (F.col("a._token") == F.col("b._token")) & may_be_similar("a", "b", percent) & (place("b") < place("a")))
    return pairs.select(F.col("a._line").alias("_line"), F.col("b._line").alias("_other"))


def late_lines(first: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of distinct lines, the ``_line`` of those with a similar earlier one.

    ``first`` has the prefix of each line once, with its first place (``_doc``, ``_at``).
    Lines have many first tokens, so these are shuffled one part after the other, and only
    the pairs found are stored.  Sets are wide, so they are not kept either: those of the few
    lines in pairs are made again from ``texts``, which may hold a line several times.
    """
    def verified(parts: list[DataFrame]) -> DataFrame:
        pairs = landed(reduce(DataFrame.union, parts).distinct(), "line_pairs")
        lines = landed(pairs.select("_line").union(pairs.select("_other")).distinct(), "lines_in_pairs")
        wanted = where_in(texts, lines, "_line").select("_line", "_text").dropDuplicates(["_line"])
        # Stored, as both sides of the pairs would shuffle all texts anew.
        wanted = landed(wanted.select("_line", F.array_distinct(word_hashes(F.col("_text"))).alias("_set")), "compared_sets")
        own = wanted.select("_line", F.col("_set").alias("_own"))
        other = wanted.select(F.col("_line").alias("_other"), "_set")
        similar_ones = pairs.join(own, "_line").join(other, "_other").where(similar(F.col("_own"), F.col("_set"), percent))
        return landed(similar_ones.select("_line").distinct(), "late_lines")

    first = landed(first, "line_prefixes")
    late = verified([landed(nearest_pairs(first, part, percent), "nearest_pairs") for part in range(TOKEN_PARTS)])
    undecided = landed(where_in(first, late, "_line", keep=False), "undecided_lines")
    return late.union(verified([landed(earlier_pairs(undecided, first, part, percent), "earlier_pairs") for part in range(TOKEN_PARTS)]))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """The documents with their remaining text, and the name of an added column that counts
    the removed lines."""
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_of"), F.posexplode(distinct_lines(F.col(text))).alias("_at", "_text"))
    texts = texts.where(~F.startswith("_text", F.lit("\n"))).withColumn("_line", F.xxhash64("_text"))
    places = landed(texts.select("_doc", "_of", "_at", "_line"), "line_places")

    repeated = places.groupBy("_line").agg(F.count("*").alias("_times"), F.min(F.struct("_doc", "_at")).alias("_first")).where("_times > 1")
    repeated = landed(repeated.select("_line", F.col("_first._doc").alias("_first_doc"), F.col("_first._at").alias("_first_at")), "repeated_lines")
    levels = word_levels(texts)
    # Texts stay where they are; only the lines' prefixes are shuffled.
    prefixes = line_prefixes(texts, levels, percent).join(repeated, "_line", "left")
    # Rows with equal ids can have a line's first place more than once.
    first = prefixes.where("_first_doc is null or (_first_doc = _doc and _first_at = _at)").dropDuplicates(["_line"])
    late = late_lines(first, texts, percent)

    verdicts = repeated.join(late.withColumn("_late", F.lit(True)), "_line", "full_outer")
    verdicts = landed(verdicts.select("_line", F.when(F.col("_late").isNull(), F.col("_first_doc")).alias("_stays_in")), "line_verdicts")
    gone = places.join(verdicts, "_line").where("_stays_in is null or _stays_in != _doc")
    gone = landed(gone.groupBy("_doc", "_of").agg(F.collect_set("_at").alias("_gone")), "removed_lines")

    name = fresh_name(docs, "n_removed_lines")
    of_doc, of_text, gone_at, all_lines, edit = (fresh_name(docs, c) for c in ("_doc", "_of", "_gone", "_lines", "_edit"))
    gone = gone.toDF(of_doc, of_text, gone_at)

    def edited(part: DataFrame) -> DataFrame:
        joined = part.join(gone, (F.col(doc_id) == F.col(of_doc)) & (F.xxhash64(text) == F.col(of_text)), "left")
        joined = joined.withColumn(all_lines, distinct_lines(F.col(text)))
        stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.coalesce(gone_at, F.array().cast("array<int>")))
        rest = F.array_join(F.transform(stay, lambda i: F.substring_index(F.get(all_lines, i), "\n", -1)), "\n")
        removed = F.size(F.split(F.col(text), "\n", -1)) - F.size(all_lines) + F.coalesce(F.size(gone_at), F.lit(0))
        removed = F.when(F.col(text).isNull(), 0).otherwise(removed)
        result = F.struct(F.when(removed > 0, rest).otherwise(F.col(text)).alias("text"), removed.alias("n"))
        # As a list of one or no result, each text is edited once; a filter would do it again.
        some = F.filter(F.array(result), lambda r: (r.n == 0) | ~is_blank(r.text))
        result = joined.withColumn(edit, F.explode(some))
        return result.withColumn(text, F.col(edit).text).withColumn(name, F.col(edit).n).select(*docs.columns, name)

    # Whole texts are shuffled here, so they too go part by part.
    part_of = F.pmod(F.xxhash64(doc_id), F.lit(TEXT_PARTS))
    return reduce(DataFrame.union, [landed(edited(docs.where(part_of == part)), "edited_texts") for part in range(TEXT_PARTS)]), name
