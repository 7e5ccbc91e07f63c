"""Reference SQL definitions of the jobs, written for DuckDB.

Each definition lives in the `sql` directory next to the job's module. Definitions favour obvious
correctness over performance, and the tests validate job output against them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Shared views in `sources/sql`, in dependency order: each may reference earlier ones.
_VIEWS = (
    "order_records",
    "valid_orders",
    "pairs",
    "type_codes",
    "catalog_messages",
    "sink_payloads",
)


def has_sql_definition(job: Callable) -> bool:
    """Return whether `job` has reference SQL. Estimates, fitted models and messages with no fixed format do not."""
    return _get_job_sql_file(job).is_file()


def load_sql_definition(job: Callable) -> str:
    """Return a single DuckDB statement equivalent to `job` that references the input tables by name."""
    statement = f"SELECT * FROM ({_get_job_sql_file(job).read_text('utf-8')})"
    ctes = []
    for view in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([statement, *ctes])):
            ctes.insert(
                0,
                f"{view} AS MATERIALIZED ({_get_sql_file('tallyloom.sources', view).read_text('utf-8')})",
            )
    return f"WITH {', '.join(ctes)} {statement}" if ctes else statement


def _get_job_sql_file(job: Callable) -> Traversable:
    return _get_sql_file(job.__module__.rpartition(".")[0], job.__name__)


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
