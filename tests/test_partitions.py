"""Test multi-partition topics whose offsets and event times diverge across partitions."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyloom.plans.books import daily_books_merge
from tallyloom.sources import Inputs, ParquetTable
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.pairs import stream_pairs_without_grace
from tallyloom.streaming.windows import hourly_profit, hourly_revenue
from tests.awkward import HOUR
from tests.support import add_files, at, line, to_sorted_rows, topic

# The last digit of a record id is its partition. The third sale is late in its own partition.
SALES = [
    (900, at(2 * HOUR), None, line(quantity=2)),
    (1, at(0), None, line(quantity=4)),
    (910, at(0), None, line()),
]
PURCHASES = topic([(0, line()), (2 * HOUR, line())])


@dataclass(frozen=True)
class PartitionedTopic(ParquetTable):
    def read(self, spark, schema):
        return (
            super()
            .read(spark, schema)
            .withColumn("partition", col("record_id").cast("int") % 10)
        )

    def read_stream(self, spark, schema):
        return (
            super()
            .read_stream(spark, schema)
            .withColumn("partition", col("record_id").cast("int") % 10)
        )


def write_partitioned_inputs(input_dir, **tables) -> Inputs:
    return Inputs(
        add_files(input_dir, **tables),
        {"sale_topic": PartitionedTopic(f"{input_dir}/sale_topic.parquet")},
    )


def test_daily_books_merge_loads_records_from_lagging_partition(spark, tmp_path):
    daily_books_merge(
        spark,
        write_partitioned_inputs(tmp_path / "in", sale_topic=SALES[:1]),
        tmp_path / "out",
    )
    books_df = daily_books_merge(
        spark,
        write_partitioned_inputs(tmp_path / "in", sale_topic=SALES[1:]),
        tmp_path / "out",
    )
    assert to_sorted_rows(books_df.select("units_sold")) == [(7,)]


@pytest.mark.parametrize("cut", [1, 3])
@pytest.mark.parametrize(
    "job, totals",
    [
        (hourly_revenue, [2, 4]),
        (hourly_profit, [1, 3]),
        (stream_pairs_without_grace, [1, 3]),
    ],
)
def test_lateness_is_independent_of_batch_boundaries(
    spark, tmp_path_factory, side_by_side, job, totals, cut
):
    def check(job, totals, cut):
        work_dir = tmp_path_factory.mktemp(f"{job.__name__}_{cut}_")
        settings = StreamSettings(f"{work_dir}/out", partitions=2)
        job(
            spark,
            write_partitioned_inputs(
                work_dir / "in", sale_topic=SALES[:cut], purchase_topic=PURCHASES
            ),
            settings,
        )
        result_df = job(
            spark,
            write_partitioned_inputs(work_dir / "in", sale_topic=SALES[cut:]),
            settings,
        )
        assert sorted(row[-1] for row in result_df.collect()) == totals

    side_by_side(check)


@pytest.mark.parametrize(
    "record_id, complaint",
    [(1, "set `partitions`"), (10, "later batch than a higher one")],
)
def test_unknown_partition_or_out_of_order_offset_raises(
    spark, tmp_path_factory, side_by_side, record_id, complaint
):
    def check(record_id, complaint):
        work_dir = tmp_path_factory.mktemp(f"unawaited_{record_id}_")
        settings = StreamSettings(f"{work_dir}/out")
        delayed_sales = topic([(0, line())], record_id)
        stream_pairs_without_grace(
            spark,
            write_partitioned_inputs(work_dir / "in", sale_topic=SALES[:1]),
            settings,
        )
        with pytest.raises(StreamingQueryException, match=complaint):
            stream_pairs_without_grace(
                spark,
                write_partitioned_inputs(work_dir / "in", sale_topic=delayed_sales),
                settings,
            )

    side_by_side(check)
