"""Tests for consistent-hash sharding: balance, contiguous slots and bounded data movement."""

from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, create_documents_df
from tests.support import get_physical_plan
from zonewatt.llm.sharding import assign_shards


def validate_slots_and_get_shard_sizes(sharded_df):
    rows = sharded_df.select("shard", "slot").collect()
    shard_sizes = Counter(shard for shard, _ in rows)
    assert to_multiset(rows) == to_multiset(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    return shard_sizes


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    sharded_df = assign_shards(spark.range(1003), ["id"], 40)
    assert Counter(validate_slots_and_get_shard_sizes(sharded_df).values()) == {
        25: 37,
        26: 3,
    }
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(spark.range(1003).repartition(5), ["id"], 40)
    )
    assert not any(
        name in get_physical_plan(sharded_df) for name in ("Python", "Arrow", "RDD")
    )


def test_only_full_shards_overflow_and_adding_a_shard_moves_few_rows(spark):
    before, after = (
        assign_shards(spark.range(8000), ["id"], num_shards, slack=0.05).collect()
        for num_shards in (20, 21)
    )
    shard_sizes = Counter(row.shard for row in before)
    assert max(shard_sizes.values()) == 420
    assert {
        shard_sizes[row.home_shard] for row in before if row.shard != row.home_shard
    } == {420}
    moved = {(row.id, row.shard) for row in after} - {
        (row.id, row.shard) for row in before
    }
    assert len(moved) < 2 * 8000 / 21


def test_skewed_key_is_spread_evenly_across_shards(spark):
    skewed_df = spark.range(900).selectExpr(
        "if(id < 600, NULL, id) AS key", "id % 50 AS part"
    )
    assert set(
        validate_slots_and_get_shard_sizes(
            assign_shards(skewed_df, ["key"], 9, tie_breakers=["part"])
        ).values()
    ) == {100}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_DOCS, clashing=["shard", "position", "rank", "row", "rows"]
    )
    sharded_df = assign_shards(docs_df, ["doc_id"], 40)
    assert set(validate_slots_and_get_shard_sizes(sharded_df).values()) == {1}
    assert to_multiset(sharded_df.select(docs_df.drop("shard").columns)) == to_multiset(
        docs_df.drop("shard")
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), ["doc_id"], 3).collect() == []
    with pytest.raises(ValueError, match="must be a shard"):
        assign_shards(spark.range(1), ["id"], 0)
