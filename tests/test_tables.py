"""Tests for warehouse tables, folder management and merge operations."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, lit

from postpulse.models import enrich
from postpulse.models.classify import PluginModel
from postpulse.operators import joins
from postpulse.operators.merge import insert_if_absent
from postpulse.plans import crawl, layers
from postpulse.plans.common import create_default_enricher, get_or_seed_gold
from postpulse.schemas import DATE, GOLD_SCHEMA, conform_to_schema, build_schema
from postpulse.sources import folders, tables
from postpulse.sources.folders import Folder, create_temp_folder, get_shared_folder
from postpulse.sources.landed import read_landed
from postpulse.sources.layers import dim_users_table, user_mentions_table
from postpulse.sources.scratch import cleaning_up, saved
from postpulse.sources.tables import Warehouse
from postpulse.streaming.control import run_available_now
from tests.helpers import at, collect_sorted_tuples

NOTES_SCHEMA = build_schema("key", "note")


def make_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_SCHEMA)


def list_parquet_files(folder):
    return sorted(Path(folder.path.removeprefix("file:")).rglob("*.parquet"))


def test_conform_to_schema_matches_columns_by_name(spark):
    reordered_df = spark.createDataFrame(
        [("web", "es", 1)], "source string, lang string, stray int"
    )
    row = conform_to_schema(reordered_df, GOLD_SCHEMA).first()
    assert (row.lang, row.source, row.text) == ("es", "web", None)
    assert list(row.asDict()) == GOLD_SCHEMA.names


def test_creating_existing_table_preserves_rows(spark, warehouse):
    warehouse.table("db.notes", NOTES_SCHEMA).append(make_notes_df(spark, ("a", "1")))
    assert collect_sorted_tuples(
        spark.table(warehouse.table("db.notes", NOTES_SCHEMA).name)
    ) == [("a", "1")]


def test_append_does_not_commit_files_from_aborted_write(spark, warehouse):
    table = warehouse.table("db.notes", NOTES_SCHEMA)
    # Simulate an aborted write: completed task output is staged here until the job commits.
    make_notes_df(spark, ("a", "never committed")).write.parquet(
        f"{table.location.path}/_temporary/0/task_0_0_m_0"
    )
    table.append(make_notes_df(spark, ("a", "replayed")))
    assert collect_sorted_tuples(table.read()) == [("a", "replayed")]


def test_replace_can_read_from_same_table_and_cleans_up_old_versions(spark, warehouse):
    table = warehouse.table("db.notes", NOTES_SCHEMA)
    table.append(make_notes_df(spark, ("a", "")))
    for _ in range(3):
        table.replace(table.read().withColumn("note", concat("note", lit("x"))))
    assert collect_sorted_tuples(spark.table(table.name)) == [("a", "xxx")]
    assert len(table.home.names()) == 2


def test_failed_relabel_preserves_rows(spark, awkward_data, tmp_path):
    gold = get_or_seed_gold(spark, awkward_data, str(tmp_path))
    rows_before = collect_sorted_tuples(gold.read())
    with pytest.raises(Exception, match="returned 0 labels"):
        enrich.relabel(gold, {"topic_detector": PluginModel(lambda: lambda texts: [])})
    assert (
        collect_sorted_tuples(
            get_or_seed_gold(spark, awkward_data, str(tmp_path)).read()
        )
        == rows_before
    )


def test_relabel_updates_only_label_columns(spark, awkward_data, tmp_path):
    gold = get_or_seed_gold(spark, awkward_data, str(tmp_path))
    rows_before = collect_sorted_tuples(
        gold.read().drop("topic_detector", "previous_labels")
    )
    enrich.relabel(
        gold,
        {"topic_detector": PluginModel(lambda: lambda texts: ["new"] * len(texts))},
    )
    assert (
        collect_sorted_tuples(gold.read().drop("topic_detector", "previous_labels"))
        == rows_before
    )
    assert collect_sorted_tuples(gold.read().select("topic_detector").distinct()) == [
        ("new",),
        (None,),
    ]


def test_default_relabel_preserves_custom_label_column(spark, awkward_data, tmp_path):
    constant_model = PluginModel(lambda: lambda texts: ["calm"] * len(texts))
    transitions_df = layers.relabel_gold(
        spark, awkward_data, output=str(tmp_path), classifiers={"tone": constant_model}
    )
    assert {row[:3] for row in collect_sorted_tuples(transitions_df)} == {
        ("tone", None, "calm"),
        ("tone", None, None),
    }
    layers.relabel_gold(spark, awkward_data, output=str(tmp_path))
    gold = get_or_seed_gold(spark, awkward_data, str(tmp_path))
    assert collect_sorted_tuples(gold.read().select("tone").distinct()) == [
        ("calm",),
        (None,),
    ]


def test_name_conflict_does_not_drop_managed_table(spark, warehouse):
    warehouse.table("db.notes", NOTES_SCHEMA)
    make_notes_df(spark, ("a", "1")).write.saveAsTable(f"{warehouse.prefix}db.theirs")
    with pytest.raises(RuntimeError, match="another table"):
        warehouse.table("db.theirs", NOTES_SCHEMA)
    assert collect_sorted_tuples(spark.table(f"{warehouse.prefix}db.theirs")) == [
        ("a", "1")
    ]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    table = warehouse.table("db.days", build_schema("note", day=DATE), ["day"])
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    table.append(spark.createDataFrame([("old", day1), ("old", day2)], table.schema))
    table.replace_partitions(spark.createDataFrame([("new", day2)], table.schema))
    assert collect_sorted_tuples(spark.table(table.name)) == [
        ("new", day2),
        ("old", day1),
    ]
    table.drop_partitions([str(day1)])
    assert collect_sorted_tuples(spark.table(table.name)) == [("new", day2)]
    assert table.partitions() == [str(day2)]


def test_replace_partitions_overwrites_rows_but_retains_files_from_previous_run(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("db.notes", NOTES_SCHEMA, ["note"])
    table.append(make_notes_df(spark, ("old", "x"), ("old", "y")))
    original_contents = [file.read_bytes() for file in list_parquet_files(table.home)]
    monkeypatch.setattr(folders, "_made_here", set())
    table.replace_partitions(make_notes_df(spark, ("new", "y"), ("new", "z")))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.snapshot())
        == [("new", "y"), ("new", "z"), ("old", "x")]
    )
    assert sum(
        file.read_bytes() in original_contents
        for file in list_parquet_files(table.home)
    ) == len(original_contents)


def test_reset_deletes_files_and_checkpoint_from_current_run(spark, warehouse):
    source = warehouse.table("db.source", NOTES_SCHEMA)
    target = warehouse.table("db.copy", NOTES_SCHEMA)
    source.append(make_notes_df(spark, ("a", "1")))
    run_available_now(target.appender(source.stream()))
    old_location = target.location
    old_checkpoint = Folder(spark, target.progress())
    target.reset()
    assert collect_sorted_tuples(target.read()) == []
    assert not old_location.exists() and not old_checkpoint.exists()


def test_reset_empties_table_but_retains_files_from_previous_run(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("db.notes", NOTES_SCHEMA)
    table.append(make_notes_df(spark, ("a", "1")))
    files_before = list_parquet_files(table.home)
    monkeypatch.setattr(folders, "_made_here", set())
    assert table.reset() == [f"{table.home.path}/v00000001"]
    assert collect_sorted_tuples(table.read()) == []
    assert list_parquet_files(table.home) == files_before


def test_preexisting_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).remove()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).make()
    with pytest.raises(PermissionError):
        (Folder(spark, tmp_path / "own").make() / "..").remove()
    assert tmp_path.exists()


def test_temp_folder_is_created_under_checkpoint_dir(spark):
    assert create_temp_folder(spark).path.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_cleanup_deletes_only_data_saved_within_context(spark):
    outer_df = saved(spark.range(3))
    with cleaning_up():
        scoped_files = saved(outer_df).inputFiles()
    assert scoped_files and not any(
        Folder(spark, file).exists() for file in scoped_files
    )
    assert outer_df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_append_to_streaming_sink_raises(spark, warehouse):
    source = warehouse.table("db.source", NOTES_SCHEMA)
    target = warehouse.table("db.copy", NOTES_SCHEMA)
    run_available_now(target.appender(source.stream()))
    with pytest.raises(RuntimeError, match="written by a stream"):
        target.append(make_notes_df(spark, ("a", "1")))


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    table = Warehouse.at(spark, str(tmp_path / "it's a café")).table(
        "db.notes", NOTES_SCHEMA, ["note"]
    )
    table.replace(make_notes_df(spark, ("a", "1")))
    assert collect_sorted_tuples(table.read()) == [("a", "1")]


def test_upsert_handles_replays_null_keys_and_compaction(spark, warehouse):
    table = warehouse.keyed_table("db.latest", NOTES_SCHEMA, ["key"], compact_every=2)
    batches = [
        (0, [("a", "0"), ("b", "0"), (None, "0")]),
        (1, [("a", None)]),
        (1, [("a", None)]),
        (2, [(None, "2")]),
    ]
    for batch_id, rows in batches:
        table.upsert(make_notes_df(spark, *rows), batch_id)
    assert dict(collect_sorted_tuples(spark.table(table.name))) == {
        "a": None,
        "b": "0",
        None: "2",
    }
    assert spark.table(f"{table.name}_changes").count() == 4


def test_large_keyed_table_compacts_only_when_changes_reach_size_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_FILE_COST_BYTES", 0)
    table = warehouse.keyed_table("db.latest", NOTES_SCHEMA, ["key"], compact_every=1)
    changelog_counts = []
    for batch_id, num_keys in enumerate([2_000, 1, 3_000]):
        batch_df = spark.range(num_keys, numPartitions=1).selectExpr(
            "string(id) AS key", "md5(string(id)) AS note"
        )
        table.upsert(batch_df, batch_id)
        changelog_counts.append(spark.table(f"{table.name}_changes").count())
    assert changelog_counts == [2_000, 2_001, 3_000]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_insert_if_absent_never_matches_null_keys_or_updates_rows(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    table = warehouse.table("db.notes", NOTES_SCHEMA)
    insert_if_absent(table, make_notes_df(spark, ("a", "old"), (None, "old")), ["key"])
    batch_df = make_notes_df(
        spark, ("a", "new"), ("b", "new"), ("b", "new"), (None, "new")
    )
    insert_if_absent(table, batch_df, ["key"])
    expected_rows = [
        ("a", "old"),
        ("b", "new"),
        ("b", "new"),
        (None, "new"),
        (None, "old"),
    ]
    assert collect_sorted_tuples(table.read()) == expected_rows
    insert_if_absent(table, batch_df.dropna(), ["key"])
    assert collect_sorted_tuples(table.read()) == expected_rows
    insert_if_absent(table, make_notes_df(spark, (None, "only null")), ["key"])
    assert table.read().count() == len(expected_rows) + 1


def test_refresh_without_recent_posts_writes_nothing(spark, awkward_data, tmp_path):
    gold = get_or_seed_gold(spark, awkward_data, str(tmp_path))
    files_before = list_parquet_files(gold.home)
    posts_df = read_landed(spark, awkward_data, "bronze_posts")
    enrich.refresh_recent(
        gold, posts_df, create_default_enricher(spark, awkward_data), at("2030-01-01")
    )
    assert list_parquet_files(gold.home) == files_before


@pytest.mark.parametrize(
    "job",
    [
        crawl.crawl_from_responses,
        crawl.graph_two_hop_mentions,
        crawl.graph_dim_users,
        layers.backfill_gold,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_data, tmp_path, job):
    first_run_rows = collect_sorted_tuples(
        job(spark, awkward_data, output=str(tmp_path))
    )
    assert (
        collect_sorted_tuples(job(spark, awkward_data, output=str(tmp_path)))
        == first_run_rows
    )


def test_both_crawl_tables_can_be_read_by_name(spark, awkward_data, tmp_path):
    mentions = collect_sorted_tuples(
        crawl.crawl_from_responses(spark, awkward_data, output=str(tmp_path))
    )
    warehouse = Warehouse.at(spark, str(tmp_path))
    assert spark.table(user_mentions_table(warehouse).name).count() == len(mentions) > 0
    user_ids = {
        row.id for row in spark.table(dim_users_table(warehouse).name).collect()
    }
    assert (
        {row[1] for row in mentions if row[3]}
        <= user_ids
        <= {user_id for row in mentions for user_id in row[1:3]}
    )


def test_upsert_dim_users_is_idempotent(spark, awkward_data, tmp_path):
    first_run_rows = collect_sorted_tuples(
        crawl.upsert_dim_users(spark, awkward_data, output=str(tmp_path))
    )
    second_run_rows = collect_sorted_tuples(
        crawl.upsert_dim_users(spark, awkward_data, output=str(tmp_path))
    )
    assert second_run_rows == [(*row[:4], "kept") for row in first_run_rows]
