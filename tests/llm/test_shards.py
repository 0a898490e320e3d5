from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from refinery.llm.shards import shard_by_size
from tests.llm.rows import SCHEMA, documents


def placed(spark, rows, shards, **more):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    found = shard_by_size(spark.createDataFrame(rows, SCHEMA), shards, size, ["text"], ["doc_id"], **more).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return found


def test_sizes_are_near_equal_and_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i // 3} " + "x" * (i % 50), None, None, None) for i in range(6000)]
    found = placed(spark, rows, 8)
    size, shards = defaultdict(int), defaultdict(set)
    for r in found:
        size[r.shard] += len(r.text) + 1
        shards[r.text].add(r.shard)
    mean = sum(size.values()) / 8
    assert all(abs(s - mean) <= 0.02 * mean + 1 for s in size.values())
    assert all(len(s) == 1 for s in shards.values())


def test_a_large_group_of_copies_is_split(spark):
    rows = [(i, "copy " * 20 if i % 2 else f"{i} " + "y" * 95, None, None, None) for i in range(4000)]
    size = defaultdict(int)
    for r in placed(spark, rows, 5):
        size[r.shard] += len(r.text) + 1
    mean = sum(size.values()) / 5
    assert all(abs(s - mean) <= 0.02 * mean + 101 for s in size.values())


def test_odd_rows_and_empty_table(spark):
    placed(spark, documents(), 8)
    placed(spark, documents()[:3], 8)
    placed(spark, [], 4)
