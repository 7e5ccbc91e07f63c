"""Test that no job executes an unscalable operator, including in micro-batches and materialized tables."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tallyloom.jobs import find_jobs
from tallyloom.storage import materialize

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@contextmanager
def event_log(spark, folder):
    """Write Spark's event log to `folder` while the block runs, rather than for the whole test session."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(300_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def find_unscalable_plans(folder):
    with open(folder / "events") as events:
        matching_events = (
            json.loads(event)
            for event in events
            if UNSCALABLE_OPERATOR_PATTERN.search(event)
        )
        return [
            event["physicalPlanDescription"]
            for event in matching_events
            if "physicalPlanDescription" in event
        ]


def test_detects_cross_join_in_materialized_table(spark, tmp_path):
    with event_log(spark, tmp_path):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert find_unscalable_plans(tmp_path)


def test_no_job_executes_cross_join_or_row_wise_python_udf(spark, awkward, tmp_path):
    with event_log(spark, tmp_path), ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda job: job(spark, awkward).toArrow(), find_jobs().values()))
    assert [plan.partition("\n\n")[0] for plan in find_unscalable_plans(tmp_path)] == []
