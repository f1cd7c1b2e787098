"""Shuffled shards: every row once, equal counts, gapless slots, a new and repeatable order."""

from collections import Counter

from cardlake.llm.shards import write_shards

SCHEMA = "doc_id bigint, text string, shard string, bucket int"


def made_up_rows():
    rows = [(i, f"text {i} " * (i % 50), "own", i % 3) for i in range(1000)]
    return rows + [(None, None, None, None), (None, "", "own", 1), (5, "again", "own", 1), (5, "again", "own", 1), (7000, "long " * 50_000, "own", 1)]


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    written = write_shards(docs, str(tmp_path / "a"), n_shards=7, seed=3, bucket_bytes=20_000)
    found = written.table.collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(rows)
    sizes = Counter(r[written.shard] for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r[written.slot] for r in found if r[written.shard] == shard) == list(range(n))


def order_of(written):
    rows = [r for r in written.table.where("text is not null").collect() if r.doc_id not in (None, 5)]
    return [r.doc_id for r in sorted(rows, key=lambda r: (r[written.shard], r[written.slot]))]


def test_order_is_random_and_repeatable(spark, tmp_path):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    first, again, other = (
        order_of(write_shards(docs.repartition(n), str(tmp_path / name), n_shards=4, seed=seed, bucket_bytes=20_000))
        for name, n, seed in (("a", 2, 1), ("b", 9, 1), ("c", 2, 2))
    )
    assert first == again != other
    # Neighbours in a random order are a third of the range apart on average.
    gaps = [abs(a - b) for a, b in zip(first, first[1:]) if max(a, b) < 1000]
    assert 280 < sum(gaps) / len(gaps) < 390


def test_empty_table_and_few_rows(spark, tmp_path):
    docs = spark.createDataFrame(made_up_rows()[:2], SCHEMA)
    assert write_shards(docs.limit(0), str(tmp_path / "none"), n_shards=3, seed=1).table.count() == 0
    written = write_shards(docs, str(tmp_path / "few"), n_shards=3, seed=1)
    assert sorted(r[written.slot] for r in written.table.collect()) == [0, 0]
