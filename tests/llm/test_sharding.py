"""Shards hold every document once, in nearly equal bytes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from flightlens.llm import sharding
from flightlens.llm.sharding import assign_shards, read_shards, write_shards


def placed(docs, **how):
    return [(r["doc_id"], r["text"], *r["_place"]) for r in assign_shards(docs, **how).collect()]


def check(found, given, shards):
    assert sorted((i, t or "", s) for i, t, s, _, _ in found) == sorted((i, t or "", len((t or "").encode()) + 16) for i, t in given)
    slots, sizes = {}, dict.fromkeys(range(shards), 0)
    for _, _, size, shard, slot in found:
        slots.setdefault(shard, []).append(slot)
        sizes[shard] += size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


@pytest.mark.parametrize("part_bytes", [1 << 27, 4000])
def test_shards_have_nearly_equal_bytes(documents, texts, monkeypatch, part_bytes):
    monkeypatch.setattr(sharding, "PART_BYTES", part_bytes)
    sizes = check(placed(documents, shards=7), texts.items(), 7)
    longest = max(len((t or "").encode()) for t in texts.values())
    assert max(sizes.values()) - min(sizes.values()) < 2 * longest + 32


def test_documents_of_one_language_share_few_shards(documents):
    where = assign_shards(documents, shards=16, axes=["lang"]).groupBy("lang").agg(F.count_distinct("_place.shard").alias("n")).collect()
    assert sum(r["n"] for r in where) < 16 + len(where)


def test_equal_metadata_nulls_and_fewer_documents_than_shards(make_docs):
    same = make_docs([(k, "word " * 9, None) for k in range(2000)])
    sizes = check(placed(same, shards=5), [(k, "word " * 9) for k in range(2000)], 5)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    few = [(1, None, None), (2, "", "a"), (3, "é" * 50_000, "b"), (3, "é" * 50_000, "b"), (None, "x", "a")]
    check([(i or 0, *rest) for i, *rest in placed(make_docs(few), shards=40)], [(i or 0, t) for i, t, _ in few], 40)
    assert placed(make_docs([]), shards=3) == []


def test_written_shards_hold_all_columns(spark, make_docs):
    path = tempfile.mkdtemp(prefix="shards-") + "/s"
    docs = make_docs([f"text {k}" for k in range(30)]).withColumn("slot", F.lit("mine")).withColumn("a.b", F.lit(1))
    write_shards(docs, path, target_bytes=100)
    back = read_shards(spark, path, "doc_id bigint, text string, `a.b` int, size bigint, slot bigint, shard int").collect()
    assert sorted((r["doc_id"], r["text"], r["a.b"]) for r in back) == [(k, f"text {k}", 1) for k in range(30)]
    assert {r["shard"] for r in back} == set(range(7))
