"""Model evaluation using the last week of sales as a holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallyloom.sinks import write_result

TEST_DAYS = 7

_log = logging.getLogger(__name__)


def first_test_day(last_sale_day: int) -> int:
    return last_sale_day - TEST_DAYS + 1


def report_metrics(metrics: DataFrame, path: str) -> None:
    """Write and log a single-row DataFrame of evaluation metrics."""
    _log.info("%s: %s", path, write_result(metrics, path).first().asDict())
