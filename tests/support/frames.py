"""Helpers for reading and comparing rows from Spark, Parquet and DuckDB."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from math import isclose

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.archive import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(plan) -> set[str]:
    """Return the names of all columns that pass through an Exchange node in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_columns(plan.initialPlan())
    node_columns = (
        set(plan.schema().fieldNames()) if "Exchange" in plan.nodeName() else set()
    )
    children = plan.children()
    return node_columns.union(
        *(shuffled_columns(children.apply(i)) for i in range(children.size()))
    )


def get_node_row_counts(plan, node_name: str, metric: str) -> list[int]:
    """Return the row-count metric of each node with the given name. The plan must already have run."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_node_row_counts(plan.executedPlan(), node_name, metric)
    if plan.nodeName().endswith("QueryStage"):
        return get_node_row_counts(plan.plan(), node_name, metric)
    counts = (
        [plan.metrics().apply(metric).value()] if plan.nodeName() == node_name else []
    )
    for i in range(plan.children().size()):
        counts += get_node_row_counts(plan.children().apply(i), node_name, metric)
    return counts


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, including duplicates, in any order (float tolerance 1e-9)."""
    actual, expected = (
        sorted(
            map(_normalise_row, rows if isinstance(rows, list) else collect_rows(rows)),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert (
            got.keys() == wanted.keys()
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            _is_close(got[name], wanted[name]) for name in got
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _normalise_row(row: dict) -> dict:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return {name: to_naive_utc(value) for name, value in row.items()}


def _row_sort_key(row: dict) -> tuple[str, str]:
    """Sort by non-float values first, so floating-point error rarely affects row order."""

    def round_floats(value, digits):
        if isinstance(value, list):
            return [round_floats(element, digits) for element in value]
        return round(value, digits) + 0.0 if isinstance(value, float) else value

    values = [row[name] for name in sorted(row)]
    return repr(round_floats(values, -30)), repr(round_floats(values, 6))


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
