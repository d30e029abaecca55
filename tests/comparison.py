"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from playtally.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    db = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return db


def assert_matches_sql(
    actual: pa.Table, db: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that schemas and rows match, ignoring row order and rounding error in doubles."""
    db.register("actual", actual)
    db.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in db.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

    exact_cols = ", ".join(
        f'"{name}"' for name, dtype in expected_schema if dtype != "DOUBLE"
    )
    unexpected, missing = (
        db.execute(
            f"SELECT {exact_cols} FROM {a} EXCEPT ALL SELECT {exact_cols} FROM {b} ORDER BY ALL LIMIT 3"
        ).fetchall()
        for a, b in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}; missing rows: {missing}"

    for name in (name for name, dtype in expected_schema if dtype == "DOUBLE"):
        actual_values, expected_values = (
            db.execute(f'SELECT "{name}" FROM {table} ORDER BY {exact_cols}').df()[name]
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, err_msg=name
        )
