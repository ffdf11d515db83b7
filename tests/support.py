"""Test helpers for building small tables, querying them with DuckDB, and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.runtime import records_to_dataframe
from shelfcast.sources import schemas

Record = dict[str, Any]
TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return records_to_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_file(path: Path, table: str, rows: Sequence[Record]) -> None:
    """Write one Parquet file with the table's schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].schema)), path
    )


def write_tables(data_dir: Path, **rows: Sequence[Record]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name in TABLES:
        write_file(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def read_records(data_dir: str | Path, table: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv(report_dir: str | Path) -> list[dict[str, str]]:
    """Read the rows of a CSV report from its part files, in filename order."""
    rows = []
    for part_path in sorted(Path(report_dir).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json(path: str | Path) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def collect_records(rows: DataFrame) -> list[Record]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def run_sql(sql: str, data_dir: str) -> list[Record]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_record_sort_key), sorted(expected, key=_record_sort_key)
    ):
        assert _values_match(found, wanted), f"found {found}\nwanted {wanted}"


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, Mapping) and isinstance(wanted, Mapping):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in wanted
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _record_sort_key(record: Record) -> list:
    values = [record[name] for name in sorted(record)]
    exact_values = [
        None if isinstance(value, (float, list)) else value for value in values
    ]
    return _sort_key(exact_values) + _sort_key(
        value if isinstance(value, float) else None for value in values
    )


def _sort_key(values: Iterable[Any]) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in values
    ]
