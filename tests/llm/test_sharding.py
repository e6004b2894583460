"""Sharding against the laws it promises, on small made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from fundflow.llm import sharding

COLUMNS = "doc_id long, text string, shard string, document int"


def _docs(spark):
    rows = [(i, f"text {i % 7}" * (i % 5), "own", i) for i in range(3000)]
    rows += [(None, None, None, None), (None, "a", "x", 1), (None, "b", "x", 1), (5, "text 5", "own", 5), (9, "é" * 50_000, None, 9)]
    return spark.createDataFrame(rows, COLUMNS), rows


def _placed(docs, weights):
    key = sharding.record_key()
    return {r.key: r.s for r in docs.select(key.alias("key"), sharding.shard_of(key, weights).alias("s")).collect()}


def test_stored_shards_hold_every_row_without_gaps(spark):
    docs, rows = _docs(spark)
    stored = sharding.read_shards(spark, sharding.write_shards(docs, [1.0] * 4, file_bytes=2000), docs.schema).collect()
    assert Counter(tuple(r.document) for r in stored) == Counter(rows)
    for shard in range(4):
        slots = sorted(r.slot for r in stored if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in stored if r.document.doc_id == 5}) == 1


def test_a_new_shard_only_takes_rows_for_itself(spark):
    docs, _ = _docs(spark)
    before, after = _placed(docs, [1.0] * 8), _placed(docs, [1.0] * 9)
    moved = [k for k in before if before[k] != after[k]]
    assert moved and all(after[k] == 8 for k in moved)
    assert abs(len(moved) - len(before) / 9) < 80


def test_weights_set_the_share_of_each_shard(spark):
    docs, _ = _docs(spark)
    count = Counter(_placed(docs, [3.0, 1.0, 2.0]).values())
    for shard, share in enumerate([3, 1, 2]):
        assert abs(count[shard] - len(docs.collect()) * share / 6) < 120


def test_empty_table_gives_no_rows(spark):
    docs, _ = _docs(spark)
    assert sharding.read_shards(spark, sharding.write_shards(docs.filter(F.lit(False)), [1.0, 1.0]), docs.schema).count() == 0
