"""Tests for the JDBC and Kafka connectors. Neither needs a server: Derby is embedded in the Spark
process, and Kafka is replaced by a file-backed data source with the Kafka connector's columns.
"""

import json
import re
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tallyloom.schemas import INPUT_SCHEMAS
from tallyloom.sinks import read_result
from tallyloom.sources import (
    DatabaseTable,
    Inputs,
    KafkaCluster,
    KafkaTopic,
    read_table,
)
from tallyloom.streaming import StreamSettings
from tallyloom.streaming.pairs import stream_pairs_without_grace
from tallyloom.streaming.sales_table import sales_to_database
from tallyloom.streaming.windows import hourly_revenue
from tests.awkward import HOUR
from tests.support import MONDAY, add_files, line, to_sorted_rows, topic


@pytest.fixture
def database(tmp_path):
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_rejects_rows_with_text_too_long_for_database(spark, tmp_path, database):
    table = DatabaseTable(database, "last_sales")
    inputs = add_files(
        tmp_path / "in",
        sale_topic=topic([(0, line(sock=1, name="x" * 40_000)), (0, line(sock=2))]),
    )
    assert (
        sales_to_database(
            spark, inputs, StreamSettings(f"{tmp_path}/out", sales_table=table)
        ).count()
        == 2
    )
    assert to_sorted_rows(table.read(spark, "id string")) == [("2",)]
    rejected_df = read_result(spark, tmp_path / "out" / "last_sales_refused")
    assert to_sorted_rows(rejected_df.select("id", "reason")) == [
        ("1", "text_too_long")
    ]


def test_sales_table_is_created_and_upserted(spark, tmp_path, database):
    table = DatabaseTable(
        database, "last_sales", {"supplier_name": "name", "sock_type": "type"}
    )
    settings = StreamSettings(f"{tmp_path}/out", sales_table=table)
    initial_sales = topic(
        [(0, line(sock="007")), (0, line(sock=8, name="O'Neil \\"))], first_id=10
    )
    sales_to_database(
        spark, add_files(tmp_path / "in", sale_topic=initial_sales), settings
    )
    older = topic([(9, line(sock=8, quantity=9))])
    newer = topic([(-9, line(sock=7, quantity=-2))], first_id=20)
    result = sales_to_database(
        spark, add_files(tmp_path / "in", sale_topic=older + newer), settings
    )

    expected = [("7", "Mill", "crew", -2.0), ("8", "O'Neil \\", "crew", 1.0)]
    assert (
        to_sorted_rows(table.read(spark, INPUT_SCHEMAS["stored_sales"]))
        == to_sorted_rows(result)
        == expected
    )
    user_tables_df = (
        spark.read.jdbc(database, "sys.systables")
        .filter("tabletype = 'T'")
        .select("tablename")
    )
    assert to_sorted_rows(user_tables_df) == [("LAST_SALES",)]
    assert to_sorted_rows(
        spark.read.jdbc(database, "sys.sysconstraints").select("type")
    ) == [("P",)]


@pytest.fixture
def cluster(spark, tmp_path):
    """Return a fake Kafka cluster that reads from `in.json` and appends to `out.jsonl`.

    The classes are defined locally so that they are pickled by value.
    """
    base_dir = str(tmp_path)
    base_time = MONDAY.replace(tzinfo=UTC)

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, topics, from_latest):
            self.topics = topics
            self.from_latest = from_latest

        def initialOffset(self):
            return {
                "offset": (
                    len(json.loads(Path(base_dir, "in.json").read_text()))
                    if self.from_latest
                    else 0
                )
            }

        def read(self, start):
            records = json.loads(Path(base_dir, "in.json").read_text())
            rows = [
                (
                    None,
                    value.encode(),
                    topic_name,
                    partition,
                    offset,
                    base_time + timedelta(seconds=seconds),
                )
                for offset, (topic_name, partition, seconds, value) in enumerate(
                    records
                )
                if topic_name in self.topics and offset >= start["offset"]
            ]
            return iter(rows), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class Writer(DataSourceWriter):
        def write(self, rows):
            with open(f"{base_dir}/out.jsonl", "a") as out:
                out.write("".join(f"{json.dumps(row)}\n" for row in rows))
            return WriterCommitMessage()

    class StreamWriter(DataSourceStreamWriter):
        write = Writer.write

    class Topics(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return Reader(
                self.options["subscribe"].split(","),
                self.options["startingOffsets"] == "latest",
            )

        def writer(self, schema, overwrite):
            return Writer()

        def streamWriter(self, schema, overwrite):
            return StreamWriter()

    spark.dataSource.register(Topics)
    return KafkaCluster("nowhere:9092", connector="Topics")


def read_sent_records(tmp_path):
    return [
        tuple(json.loads(text))
        for text in (tmp_path / "out.jsonl").read_text().splitlines()
    ]


def test_hourly_revenue_streams_kafka_to_kafka_in_window_order(
    spark, tmp_path, cluster
):
    records = [("sales", 0, hour * HOUR, line(quantity=9 - hour)) for hour in range(6)]
    (tmp_path / "in.json").write_text(json.dumps(records))
    inputs = Inputs(sources={"sale_topic": KafkaTopic(cluster, "sales")})
    hourly_df = hourly_revenue(spark, inputs, StreamSettings(kafka=cluster))
    assert min(row.window_start for row in hourly_df.collect()) == MONDAY
    assert read_sent_records(tmp_path) == [
        ("topic-14", "100", f"{9 - hour}.00") for hour in range(6)
    ]


def test_starting_from_latest_offset_skips_backlog(spark, tmp_path, cluster):
    (tmp_path / "in.json").write_text(json.dumps([("sales", 0, 0, line())]))
    assert hourly_revenue(
        spark, Inputs(sources={"sale_topic": KafkaTopic(cluster, "sales", "latest")})
    ).isEmpty()


def test_lateness_is_evaluated_per_partition(spark, tmp_path, cluster):
    ahead = (0, 2 * HOUR, line())
    late = (0, 0, line(quantity=5))
    on_time = (1, 0, line(quantity=3))
    (tmp_path / "in.json").write_text(
        json.dumps([("sales", *record) for record in (ahead, late, on_time)])
    )
    purchases_dir = add_files(tmp_path / "files", purchase_topic=topic([(0, line())]))
    inputs = Inputs(purchases_dir, {"sale_topic": KafkaTopic(cluster, "sales")})
    assert to_sorted_rows(hourly_revenue(spark, inputs).select("revenue")) == [
        (1,),
        (3,),
    ]
    assert to_sorted_rows(
        stream_pairs_without_grace(spark, inputs).select("profit")
    ) == [(2,)]
