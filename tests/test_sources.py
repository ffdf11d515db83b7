"""Tests for readers, writers and the shared scratch folder."""

import gzip
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from shelfcast import runtime
from shelfcast.plans.demand import check_invoice_files, ingest_invoice_files
from shelfcast.sources import files
from shelfcast.sources.catalog_seed import seed_catalog
from shelfcast.sources.database import read_database_table, build_uuid_range_predicates
from shelfcast.sources.invoice_files import EXPORT_COLUMNS, read_invoice_files
from shelfcast.sources.results import read_report, overwrite_model_partitions, write_csv
from shelfcast.sources.schemas import INVENTORY_ORDERS, INVOICE_LINES, PRODUCT_LINES
from shelfcast.sources.tables import MissingColumnsError, read_export, read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)

HEADER = ",".join(EXPORT_COLUMNS)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoice_lines.parquet"):
        read_table(spark, str(tmp_path), INVOICE_LINES)


def test_missing_columns_error_lists_all_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["a"], "description": ["b"]}), PRODUCT_LINES.path(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="name, created_at, updated_at"):
        read_table(spark, str(tmp_path), PRODUCT_LINES)


def test_wider_decimal_is_cast_to_schema_precision(spark, awkward_data, tmp_path):
    orders_df = read_table(spark, awkward_data, INVENTORY_ORDERS)
    orders_df.withColumn("total", col("total").cast("decimal(24,2)")).write.parquet(
        INVENTORY_ORDERS.path(tmp_path)
    )
    result_df = read_table(spark, str(tmp_path), INVENTORY_ORDERS)
    assert (result_df.dtypes, collect_sorted_tuples(result_df)) == (
        orders_df.dtypes,
        collect_sorted_tuples(orders_df),
    )


def test_read_export_coerces_invalid_and_missing_values(spark, tmp_path):
    columns = dict.fromkeys(INVENTORY_ORDERS.schema.names, ["x", "y", None])
    columns |= {
        "quantity": ["2.5", "many", None],
        "total": [1.0, None, 3.0],
        "created_at": ["2024-01-02T03:04:05", "soon", None],
    }
    pq.write_table(pa.table(columns), INVENTORY_ORDERS.path(tmp_path))
    assert read_export(spark, str(tmp_path), INVENTORY_ORDERS).select(
        "quantity", "total", "created_at"
    ).collect() == [
        (Decimal("2.5"), 1, datetime(2024, 1, 2, 3, 4, 5)),
        (0, 0, None),
        (0, 3, None),
    ]


def test_invoice_lines_round_trip_through_csv(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, INVOICE_LINES)
    write_csv(lines_df.toDF(*EXPORT_COLUMNS).repartition(3), f"{tmp_path}/export")
    ingest_invoice_files(spark, f"{tmp_path}/export", f"{tmp_path}/tables")
    expected = [
        {
            name: (
                None
                if value == "" or (name == "unit_price" and math.isnan(value or 0))
                else value
            )
            for name, value in row.items()
        }
        for row in read_records(awkward_data, "invoice_lines")
    ]
    assert_same_rows(
        collect_records(read_table(spark, f"{tmp_path}/tables", INVOICE_LINES)),
        expected,
    )


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    rng = Random(1)
    rows = [
        ("".join(rng.choices('",\\\n\r\t \0#é', k=rng.randint(1, 5))), row_id)
        for row_id in range(3000)
    ]
    write_csv(make_dataframe(spark, "text string, row int", rows), f"{tmp_path}/texts")
    assert collect_sorted_tuples(
        read_report(spark, f"{tmp_path}/texts", "text string, row int")
    ) == sorted(rows)


def test_invoice_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "lines.csv"
    csv_path.write_text(
        f"Extra,{','.join(reversed(EXPORT_COLUMNS))}\nx,Norland,17.0,2.5,2024-01-02 03:04:05,120.0,Cup,007,1\n"
    )
    assert collect_sorted_tuples(read_invoice_files(spark, str(csv_path))) == [
        ("1", "007", "Cup", 120, datetime(2024, 1, 2, 3, 4, 5), 2.5, 17, "Norland")
    ]


def test_invoice_headers_are_validated(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_invoice_files(spark, f"{tmp_path}/absent")
    (tmp_path / "short.csv").write_text(
        "InvoiceNo,StockCode,Description,InvoiceDate,UnitPrice,CustomerID\n1,a,b,,2,3\n"
    )
    with pytest.raises(MissingColumnsError, match="Quantity, Country"):
        read_invoice_files(spark, str(tmp_path))


def test_header_of_every_file_is_validated(spark, tmp_path):
    line = "1,a,b,1,2024-01-02 03:04:05,2,3,c"
    (tmp_path / "first.csv").write_text(f"{HEADER}\n{line}\n{line}\n")
    (tmp_path / "second.csv").write_text(
        f"{HEADER.replace('Country', 'Region')}\n{line}\n"
    )
    with pytest.raises(
        MissingColumnsError, match="second.csv lacks the columns: Country"
    ):
        read_invoice_files(spark, str(tmp_path))


def test_column_order_can_differ_between_files(spark, tmp_path):
    lines = [HEADER, "1,a,b,1,2024-01-02 03:04:05,2,3,c"]
    (tmp_path / "first.csv").write_text("\r\n".join(lines), "utf-8-sig")
    (tmp_path / "other [50%].csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in lines)
    )
    (tmp_path / "empty.csv").touch()
    first_row, second_row = collect_sorted_tuples(
        read_invoice_files(spark, str(tmp_path))
    )
    assert first_row == second_row


def test_check_invoice_files_reports_every_file_without_raising(spark, tmp_path):
    # All but the first two files are intentionally malformed.
    line = "1,a,Country,1,2024-01-02 03:04:05,2,3,c"
    quoted_header = ",".join(f'"{name}"' for name in EXPORT_COLUMNS)
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f'\n,"x,""y",{quoted_header}\n,,{line}\n'.encode())
    )
    file_contents = {
        "b": HEADER,
        "c": "\n".join(
            [HEADER, line, line.replace(",2,", ",two,"), line.replace("01-02", "13-02")]
        ),
        "d": f"{HEADER}\n{line},surplus\n{line}",
        "e": f"{HEADER.replace('Quantity', 'quantity')}\n{line}",
        "f": f"no header\n{HEADER}",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert [
        row[1:]
        for row in collect_sorted_tuples(check_invoice_files(spark, str(tmp_path)))
    ] == [
        (True, [], 1, 0, None),
        (True, [], 0, 0, None),
        (False, [], 3, 2, "InvoiceDate cannot hold the value 2024-13-02 03:04:05"),
        (False, [], 2, 1, "A line does not match the header"),
        (False, ["Quantity"], None, None, None),
        (False, list(EXPORT_COLUMNS), None, None, None),
    ]
    with pytest.raises(
        MissingColumnsError,
        match=r"2 of 6 files(?s:.*)e.csv lacks the columns: Quantity\n.*f.csv",
    ):
        read_invoice_files(spark, str(tmp_path))
    with pytest.raises(
        Exception, match="UnitPrice cannot hold the value two in .*c.csv"
    ):
        read_invoice_files(spark, f"{tmp_path}/c.csv").collect()


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_write_text_replaces_file_via_rename(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{scheme}.link./docs", tmp_path.as_uri()
    )
    path = (
        f"{tmp_path}/note.txt" if scheme == "file" else "viewfs://viewfs/docs/note.txt"
    )
    files.write_text(spark, path, "old")
    with open(tmp_path / "note.txt") as reader:
        files.write_text(spark, path, "newer")
        assert (reader.read(), files.read_text(spark, path)) == ("old", "newer")
    assert not list(tmp_path.glob("*.draft"))


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("1,a,b,1.5,2024-01-02 03:04:05,2,3,c", "Quantity cannot hold the value 1.5"),
        ("1,a,b,1,2024-02-30 03:04:05,2,3,c", "InvoiceDate cannot hold"),
        ("1,a,b,1,2024-01-02 03:04:05,cheap,3,c", "UnitPrice cannot hold"),
        (
            "1,a,b,1,2024-01-02 03:04:05,2,99999999999999999999,c",
            "CustomerID cannot hold",
        ),
        ("1,a,b,1", "MALFORMED"),
    ],
)
def test_invalid_invoice_value_fails_the_load(spark, tmp_path, line, complaint):
    (tmp_path / "lines.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        read_invoice_files(spark, str(tmp_path)).collect()


def test_catalog_is_seeded_once_with_defaults(spark, tmp_path):
    seed_path = tmp_path / "seed.json"
    catalog_path = f"{tmp_path}/catalog"
    assert seed_catalog(spark, str(seed_path), catalog_path).isEmpty()
    seed_path.write_text('[{"name": "Cut off on purpose"')
    assert seed_catalog(spark, str(seed_path), catalog_path).isEmpty()

    seed_path.write_text(
        '[{"name": "Bowl"}, {"name": "Bowl", "description": "Deep", "price": 2, "stock": 3}]'
    )
    seeded_rows = collect_sorted_tuples(
        seed_catalog(spark, str(seed_path), catalog_path),
        "description",
        "price",
        "stock",
        "id",
    )
    assert [row[:3] for row in seeded_rows] == [("", 0.0, 0), ("Deep", 2.0, 3)]
    assert len({UUID(row[3]) for row in seeded_rows}) == 2

    seed_path.write_text('[{"name": "Latecomer"}]')
    assert (
        collect_sorted_tuples(
            seed_catalog(spark, str(seed_path), catalog_path),
            "description",
            "price",
            "stock",
            "id",
        )
        == seeded_rows
    )


def test_overwrite_replaces_only_incoming_model_partitions(spark, tmp_path):
    def overwrite_and_collect(*rows, **options):
        return collect_sorted_tuples(
            overwrite_model_partitions(
                make_dataframe(spark, "model string, fold int", rows),
                f"{tmp_path}/{len(options)}",
                **options,
            )
        )

    overwrite_and_collect(("a", 1), ("a", 2), ("A", 1), ("", 1), ("../b", 1))
    assert (
        overwrite_and_collect(("a", 3))
        == overwrite_and_collect(("a", 3))
        == [("", 1), ("../b", 1), ("A", 1), ("a", 3)]
    )
    overwrite_and_collect(("Tree", 1), ("line", 1), ignore_case=True)
    assert overwrite_and_collect(("tree", 2), ignore_case=True) == [
        ("line", 1),
        ("tree", 2),
    ]


def test_read_report_returns_none_when_missing(spark, tmp_path):
    assert read_report(spark, f"{tmp_path}/report") is None
    write_csv(
        make_dataframe(spark, "name string, n int", [(' a,"b" ', 1)]),
        f"{tmp_path}/report",
    )
    assert collect_sorted_tuples(
        read_report(spark, f"{tmp_path}/report", "name string, n int")
    ) == [(' a,"b" ', 1)]


@pytest.mark.parametrize("connections", [1, 2, 7])
def test_uuid_range_predicates_are_disjoint_exhaustive_and_balanced(spark, connections):
    rng = Random(1)
    ids_df = make_dataframe(
        spark,
        "id string",
        [
            (None,),
            ("not a uuid",),
            *((str(UUID(int=rng.getrandbits(128))),) for _ in range(1400)),
        ],
    )
    match_flags = [
        zeroifnull(expr(predicate).cast("int"))
        for predicate in build_uuid_range_predicates("id", connections)
    ]
    assert ids_df.filter(sum(match_flags) != 1).isEmpty()
    assert list(ids_df.agg(*map(F.sum, match_flags)).first()) == pytest.approx(
        [1400 / connections] * connections, rel=0.25
    )


def test_jdbc_read_is_partitioned_and_cast_to_schema(spark, monkeypatch):
    source_schema = "id string, name string, description string, created_at string, updated_at string"
    mock_jdbc = Mock(
        return_value=make_dataframe(
            spark,
            source_schema,
            [("1", "Garden", None, "2024-01-02 03:04:05", "never")],
        )
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    lines_df = read_database_table(spark, "jdbc:made-up", PRODUCT_LINES, connections=3)
    assert collect_sorted_tuples(lines_df) == [
        ("1", "Garden", None, datetime(2024, 1, 2, 3, 4, 5), None)
    ]
    assert mock_jdbc.call_args.kwargs["predicates"] == build_uuid_range_predicates(
        "id", 3
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with runtime.scratch_scope(spark):
        (materialized_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(3))
        )
        part_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert part_file.is_relative_to(urlparse(runtime.get_shared_folder(spark)).path)
        assert materialized_df.count() == 3
    assert not part_file.exists()


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_spark)


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
