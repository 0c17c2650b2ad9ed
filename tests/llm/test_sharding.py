import zlib
from collections import Counter

import pytest

from postpulse.llm import jobs
from postpulse.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_parquet_table,
)

NUM_KEYS = 40_000


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", {0: 1, 5: 3, 9: 4}))
        .count()
        .collect()
    )
    assert shard_sizes == pytest.approx(
        {0: NUM_KEYS / 8, 5: NUM_KEYS * 3 / 8, 9: NUM_KEYS / 2}, rel=0.04
    )


def test_changing_one_shard_moves_rows_only_into_or_out_of_it(spark):
    def count_moves(new_shards):
        return collect_sorted_tuples(
            find_moved_rows(spark.range(NUM_KEYS), "id", 4, new_shards)
            .groupBy("from_shard", "to_shard")
            .count()
        )

    moves_on_add = count_moves(5)
    moves_on_remove = count_moves({0: 1, 1: 1, 3: 1})
    assert {to_shard for _, to_shard, _ in moves_on_add} == {4} and sum(
        row[2] for row in moves_on_add
    ) == pytest.approx(NUM_KEYS / 5, rel=0.04)
    assert {from_shard for from_shard, _, _ in moves_on_remove} == {2}
    assert {to_shard for _, to_shard, _ in count_moves({0: 1, 1: 2, 2: 1, 3: 1})} == {1}


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("id", shards)


def test_null_and_hot_keys_each_map_to_one_shard_with_unique_slots(spark):
    rows = make_edge_case_rows() + [(7, "copy")] * 100 + [(n, "") for n in range(200)]
    actual = collect_columns(
        assign_shards(make_documents_df(spark, rows), "doc_id", 3),
        "doc_id",
        "shard",
        "slot",
    )
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in rows)
    assert len({row[:2] for row in actual}) == len({row[0] for row in rows})
    assert_contiguous_slots([row[1:] for row in actual])


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    write_shards(spark.range(300, numPartitions=5), "id", 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "id", "shard", "slot"
    )
    assert collect_sorted_tuples(written_df) == collect_sorted_tuples(
        assign_shards(spark.range(300, numPartitions=1), "id", 3)
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_document_shards_job_assigns_all_documents_and_rebalances_only_to_new_shard(
    spark, sample_data
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_table(sample_data, "documents").to_pylist()
    }
    actual = collect_sorted_tuples(jobs.document_shards(spark, sample_data))
    assert [row[:4] for row in actual] == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert_contiguous_slots([row[4:6] for row in actual])
    assert {row[4] for row in actual} == set(range(16))
    assert {row[6] for row in actual if row[6] != row[4]} == {16}
