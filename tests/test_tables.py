"""Tests for output tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, nullif

from tallyloom.plans.books import DailyBooks, daily_books_merge, hourly_books_backfill
from tallyloom.plans.landing import catalog_decode
from tallyloom.sinks import BatchTable, KeyedTable, read_result, tables
from tallyloom.storage import (
    cache_in_scope,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tests.awkward import HOUR
from tests.support import (
    add_files,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    line,
    to_sorted_rows,
    run_sql,
    topic,
)


def values(spark, rows: str, columns: str = "id, value"):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rows({columns})")


def test_append_ignores_replayed_batch_and_rejects_older_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(batch_id, spark.range(2))
    assert table.read().count() == 4
    assert table.read(before=1).count() == 2
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(0, spark.range(2))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint NOT NULL")
    table.replace(0, spark.range(1))
    with pytest.raises(Exception, match="id must not be null"):
        table.replace(1, spark.range(8).select(nullif("id", lit(7)).alias("id")))
    assert to_sorted_rows(read_result(spark, tmp_path)) == [(0,)]


def test_day_filter_prunes_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "sold_on date", day_of="sold_on")
    table.append(
        0, values(spark, "(DATE '2025-02-03'), (DATE '2025-02-04')", "sold_on")
    )
    filtered_df = table.read(days={(date(2025, 2, 4) - date(1970, 1, 1)).days})
    assert to_sorted_rows(filtered_df) == [(date(2025, 2, 4),)]
    assert len(filtered_df.inputFiles()) == 1


def test_compaction_preserves_rows_and_bounds_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    unrelated_dir = tmp_path / "not ours"
    unrelated_dir.mkdir()
    table = KeyedTable(spark, str(tmp_path), "id int, value int", ["id"])
    for batch_id in range(11):
        deletes_df = values(spark, f"({(batch_id + 1) % 4})", "id")
        table.upsert(
            batch_id,
            values(spark, f"({batch_id % 4}, {batch_id})"),
            deletes=deletes_df,
            progress={"step": batch_id},
        )

    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_result(spark, tmp_path))
        == [(0, 8), (1, 9), (2, 10)]
    )
    assert to_sorted_rows(table.read(before=10)) == [(0, 8), (1, 9), (3, 7)]
    assert table.progress(before=10) == {"step": 9}
    assert len(table.log.folders()) == 3
    assert len(list(tmp_path.glob("0*"))) <= 6
    assert unrelated_dir.exists()


@pytest.mark.parametrize("hashed", [False, True])
def test_compaction_keeps_only_tombstones_that_mask_older_rows(spark, tmp_path, hashed):
    table = KeyedTable(spark, str(tmp_path), "id int, value int", ["id"], hashed=hashed)
    table.upsert(0, values(spark, "(1, 0), (2, 0), (NULL, 0)"))
    table.upsert(16, values(spark, "(3, 16)"))
    table.upsert(
        17, values(spark, "(4, 17)"), deletes=values(spark, "(1), (3), (NULL)", "id")
    )
    table.upsert(32, values(spark, "(4, 32)"))
    assert to_sorted_rows(table.log.read().filter("deleted").select("id")) == [
        (1,),
        (None,),
    ]
    assert to_sorted_rows(table.lookup(values(spark, "(1), (2), (3)", "id"))) == [
        (2, 0)
    ]

    table.upsert(256, values(spark, "(5, 256)"))
    assert table.log.read().filter("deleted").isEmpty()
    assert to_sorted_rows(table.read()) == [(2, 0), (4, 32), (5, 256)]


def test_compaction_handles_gaps_in_batch_ids(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (3, 5, 17, 300):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert len(table.folders()) == 2
    assert_same_rows(to_sorted_rows(table.read()), [(3,), (5,), (17,), (300,)])


def test_read_accepts_empty_table_and_rejects_uncommitted_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/unfinished")
    with pytest.raises(FileNotFoundError):
        read_result(spark, tmp_path)
    empty_df = values(spark, "(DATE '2025-02-03')", "sold_on").limit(0)
    BatchTable(spark, str(tmp_path), "sold_on date", day_of="sold_on").append(
        0, empty_df
    )
    assert read_result(spark, tmp_path).dtypes == [("sold_on", "date")]


def test_upsert_prefers_higher_version_over_later_batch(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id int, value int", ["id"], version="value"
    )
    table.upsert(0, values(spark, "(1, 9), (2, NULL)"))
    table.upsert(1, values(spark, "(1, 5), (2, -5)"))
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_result(spark, tmp_path))
        == [(1, 9), (2, -5)]
    )


def test_daily_books_load_each_record_once_regardless_of_batch_boundaries(
    spark, awkward, tmp_path
):
    books = DailyBooks(spark, f"{tmp_path}/daily_books")
    for end_offsets in ({"sale": 40}, {"sale": 40}, {"sale": 10, "purchase": 100}):
        books.load(awkward, end_offsets)
    assert books.loaded_up_to() == {"sale": 40, "purchase": 100}
    daily_books_merge(spark, awkward, tmp_path, increments=1)
    assert_matches_sql_definition(
        daily_books_merge(spark, awkward, tmp_path), daily_books_merge, awkward
    )


def test_backfill_overwrites_only_affected_hours(spark, tmp_path):
    hourly_books_backfill(
        spark,
        add_files(tmp_path / "old", sale_topic=topic([(0, line()), (HOUR, line())])),
        tmp_path,
    )
    corrected_inputs = add_files(
        tmp_path / "new", sale_topic=topic([(HOUR, line()), (HOUR, line(quantity=2))])
    )
    hourly_df = hourly_books_backfill(spark, corrected_inputs, tmp_path)
    assert to_sorted_rows(hourly_df.select("window_start", "revenue")) == [
        (at(0), 1),
        (at(HOUR), 3),
    ]


def test_invalid_catalog_messages_are_quarantined_unchanged(spark, awkward, tmp_path):
    invalid_ids = {
        row.record_id
        for row in catalog_decode(spark, awkward, tmp_path)
        .filter("NOT valid")
        .collect()
    }
    expected = [
        row
        for row in to_sorted_rows(run_sql(awkward, "SELECT * FROM catalog_topic"))
        if row[0] in invalid_ids
    ]
    assert (
        expected
        and to_sorted_rows(read_result(spark, tmp_path / "rejected_catalog_messages"))
        == expected
    )


def test_scratch_tables_use_shared_dir_and_are_cleaned_up_on_scope_exit(spark):
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        cached_df = cache_in_scope(spark.range(3))
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and not cached_df.is_cached


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
