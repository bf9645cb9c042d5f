"""Test CSV ingestion against a character-by-character reference parser, and CSV export for exact round trips."""

import csv
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.functions.csv_fields import split_fields
from tallyloom.ingest.drops import (
    MISSING_FILES_TABLE,
    REJECTED_RECORDS_TABLE,
    raw_csv_load,
    source_schema_drift,
    stg_orders_from_csv,
)
from tallyloom.ingest.export import load_csv_folder, raw_csv_export
from tallyloom.sources.csv_files import read_csv
from tallyloom.sources.raw import SourceError
from tallyloom.sources.schemas import FEEDS, RAW_FEEDS, TEXT
from tallyloom.sources.store import TableStore
from tallyloom.streaming.csv_lines import order_line_fact_csv_stream
from tallyloom.warehouse.jobs import warehouse_setup_from_csv
from tests.brute_force import parse_csv_fields, split_text_lines, parse_csv_records
from tests.helpers import (
    parse_ts,
    crash_on_commit,
    create_df,
    ordered,
    read_feed,
    rows_of,
    table,
    write_feeds,
)


def read_csv_drops(source: str) -> dict[int, dict[str, dict]]:
    drops = defaultdict(dict)
    for file in read_feed(source, "csv_drops"):
        drops[file["drop_id"]][file["feed"]] = file
    return drops


def get_feed_files(source: str, feed: str) -> list[dict]:
    return [file for file in read_feed(source, "csv_drops") if file["feed"] == feed]


def good_rows(file: dict) -> list[dict]:
    return [row for _, row, _ in parse_csv_records(file) if row]


def test_split_fields_matches_reference_parser_on_short_and_long_lines(spark):
    # Synthetic lines, most of them deliberately malformed.
    lines = [""]
    for _ in range(6):
        lines = ["", *(line + char for line in lines for char in 'a,"\r')]
    lines.append('"' + 'x"",' * 50_000 + '",é')
    df = create_df(spark, "line string", [(line,) for line in lines]).withColumn(
        "fields", split_fields(F.col("line"))
    )
    assert dict(df.collect()) == {line: parse_csv_fields(line) for line in lines}


def test_load_stores_valid_and_rejected_records_separately(spark, source, target):
    expected_report = []
    rows_by_feed = defaultdict(list)
    rejected = []
    for drop_id, files in read_csv_drops(source).items():
        for feed in RAW_FEEDS:
            status = (
                "missing"
                if feed not in files
                else "loaded" if set(RAW_FEEDS) <= set(files) else "skipped"
            )
            records = parse_csv_records(files[feed]) if status == "loaded" else []
            valid_rows = [tuple(row.values()) for _, row, _ in records if row]
            rows_by_feed[feed] += valid_rows
            rejected += [
                (files[feed]["file_path"], line_no, reason)
                for line_no, _, reason in records
                if reason
            ]
            expected_report.append(
                (drop_id, feed, status, len(valid_rows), len(records) - len(valid_rows))
            )

    assert rows_of(raw_csv_load(spark, source, target)) == ordered(expected_report)
    store = TableStore(spark, target)
    assert rows_of(
        store.read(REJECTED_RECORDS_TABLE), "file_path line_no reject_reason"
    ) == ordered(rejected)
    for feed in RAW_FEEDS:
        assert rows_of(
            store.read(f"raw_{feed}"), " ".join(FEEDS[feed].columns)
        ) == ordered(rows_by_feed[feed])


def test_orders_are_staged_or_quarantined_with_raw_text(spark, source, target):
    files = {file["file_path"]: file for file in get_feed_files(source, "orders")}
    assert rows_of(stg_orders_from_csv(spark, source, target)) == ordered(
        (path, line_no, *(row.values() if row else [None] * 7), reason)
        for path, file in files.items()
        for line_no, row, reason in parse_csv_records(file, require_key=True)
    )
    for record in TableStore(spark, target).read("stg_orders_quarantine").collect():
        assert (
            record.record_text
            == split_text_lines(files[record.file_path]["csv_text"])[record.line_no - 1]
        )


def test_schema_drift_reports_missing_extra_and_reordered_columns(spark, source):
    expected = []
    for feed in RAW_FEEDS:
        declared = list(FEEDS[feed].columns)
        for file in get_feed_files(source, feed):
            header = parse_csv_fields(split_text_lines(file["csv_text"])[0])
            positions = [header.index(name) for name in declared if name in header]
            missing, extra = (
                ",".join(sorted(set(a) - set(b)))
                for a, b in ((declared, header), (header, declared))
            )
            if header != declared:
                expected.append(
                    (
                        file["file_path"],
                        feed,
                        missing,
                        extra,
                        positions != sorted(positions),
                    )
                )
    assert rows_of(source_schema_drift(spark, source)) == ordered(expected)


def test_warehouse_setup_reports_totals_per_drop_after_restart(spark, source, target):
    def sum_as_dollars(cents: list[int]) -> float | None:
        return sum(cents) / 100 if cents else None

    expected = []
    for drop_id, files in read_csv_drops(source).items():
        if set(RAW_FEEDS) <= set(files):
            orders = [
                order for order in good_rows(files["orders"]) if order["order_id"]
            ]
            non_test_counts = Counter(
                row["order_id"]
                for row in orders
                if (row["is_test"] or "").lower() != "true"
            )
            line_amounts = [
                (line["order_id"], line["quantity"] * line["unit_price_in_cents"])
                for line in good_rows(files["line_items"])
                if None not in (line["quantity"], line["unit_price_in_cents"])
            ]
            non_test_cents = [
                cents * non_test_counts[key]
                for key, cents in line_amounts
                if non_test_counts[key]
            ]
            order_count = len({order["order_id"] for order in orders})
            expected.append(
                (
                    drop_id,
                    order_count,
                    sum_as_dollars([cents for _, cents in line_amounts]),
                    sum_as_dollars(non_test_cents),
                )
            )

    with crash_on_commit(2):
        warehouse_setup_from_csv(spark, source, target)
    assert rows_of(TableStore(spark, target).read(MISSING_FILES_TABLE)) == ordered(
        (drop_id, feed)
        for drop_id, files in read_csv_drops(source).items()
        for feed in RAW_FEEDS
        if feed not in files
    )
    assert rows_of(warehouse_setup_from_csv(spark, source, target)) == ordered(expected)
    store = TableStore(spark, target)
    assert (
        spark.table("orders_dw.order_fact").count()
        == store.read("raw_orders").select("order_id").distinct().count()
    )


def test_csv_stream_appends_first_valid_record_per_line_item(spark, source, target):
    first_records, rejected = {}, []
    for file in sorted(
        get_feed_files(source, "line_items"),
        key=lambda file: (file["loaded_at"], file["file_path"]),
    ):
        for line_no, row, _ in parse_csv_records(file, require_key=True):
            if not row:
                rejected.append((file["file_path"], line_no))
                continue
            *ids, quantity, cents, _ = row.values()
            price = None if cents is None else cents / 100
            revenue = None if None in (quantity, price) else quantity * price
            first_records.setdefault(
                ids[0], (*ids, quantity, price, revenue, file["file_path"])
            )

    with crash_on_commit(2):
        order_line_fact_csv_stream(spark, source, target)
    assert rows_of(order_line_fact_csv_stream(spark, source, target)) == ordered(
        first_records.values()
    )
    assert rows_of(
        TableStore(spark, target).read(REJECTED_RECORDS_TABLE), "file_path line_no"
    ) == ordered(rejected)


def test_export_round_trips_every_value(spark, source, target):
    profile_df = raw_csv_export(spark, source, target)
    expected = []
    for feed in RAW_FEEDS:
        folder = f"{target}/{feed}.csv"
        columns = FEEDS[feed].columns
        original = pq.read_table(
            f"{source}/raw_{feed}.parquet", columns=list(columns)
        ).to_pylist()
        rows = [
            tuple(None if value == "" else value for value in row.values())
            for row in original
        ]
        assert rows_of(read_csv(spark, feed, folder)) == ordered(rows)
        for (name, data_type), values in zip(columns.items(), zip(*rows)):
            non_null = [value for value in values if value is not None]
            char_count = sum(map(len, non_null)) if data_type == TEXT else None
            expected.append(
                (
                    feed,
                    name,
                    len(values),
                    len(values) - len(non_null),
                    len(set(non_null)),
                    char_count,
                )
            )

        record_count = 0
        for part_file in Path(folder).glob("*.csv"):
            assert part_file.read_bytes().startswith(",".join(columns).encode() + b"\n")
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                record_count += len(list(csv.DictReader(csv_file)))
        assert record_count == len(rows)
    assert rows_of(profile_df) == ordered(expected)


def test_export_preserves_special_character_combinations(spark, tmp_path, target):
    # Synthetic names built from characters that CSV readers and writers treat specially.
    special_chars = [
        '"',
        "\\",
        ",",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "a",
    ]
    names = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ] + ["null", "\\N"]
    rows = [
        (name, name, None, name, parse_ts("0987-06-05 04:03:02.000100"))
        for name in names
    ]
    source = write_feeds(
        tmp_path / "raw",
        merchants=table(" ".join(FEEDS["merchants"].columns), *rows),
        line_items=table("line_item_id line_status", *((name, name) for name in names)),
    )
    raw_csv_export(spark, source, target)
    assert rows_of(read_csv(spark, "merchants", f"{target}/merchants.csv")) == ordered(
        rows
    )
    with next(Path(target, "line_items.csv").glob("*.csv")).open(
        newline=""
    ) as csv_file:
        assert [record["line_status"] for record in csv.DictReader(csv_file)] == names


def test_second_export_replaces_first_and_loads_directly(spark, tmp_path, target):
    for order_id in ("first", "second"):
        raw_csv_export(
            spark,
            write_feeds(tmp_path / order_id, orders=table("order_id", (order_id,))),
            target,
        )
    assert {path.name for path in Path(target).glob("[!_.]*")} == {
        f"{feed}.csv" for feed in RAW_FEEDS
    }
    store = TableStore(spark, str(tmp_path / "loaded"))
    load_csv_folder(store, target)
    assert rows_of(store.read("raw_orders"), "order_id") == [("second",)]
    (previous_export_dir,) = TableStore(spark, target).unused_folders()
    assert rows_of(
        read_csv(spark, "orders", f"{previous_export_dir}/orders.csv"), "order_id"
    ) == [("first",)]


@pytest.mark.parametrize(
    ("last_name", "is_split"),
    [("plain", True), ("two\nlines", False), ("two\rlines", False)],
)
def test_large_file_is_split_unless_it_has_a_quoted_line_break(
    spark, tmp_path, settings, last_name, is_split
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    # Synthetic names built from characters that CSV readers treat specially.
    names = [
        *map(
            "".join, product(['"', "\\", ",", " ", "#", "\0", "\ufeff", "é"], repeat=3)
        ),
        last_name,
    ]
    rows = [(name, name, 1) for name in names]
    path = tmp_path / "products.csv"
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [FEEDS["products"].columns, *rows]
        )
    products_df = read_csv(spark, "products", str(path))
    assert rows_of(products_df) == ordered(rows)
    assert (
        products_df.select(F.spark_partition_id()).distinct().count() > 1
    ) == is_split


def test_incomplete_folder_raises_error_listing_missing_files(spark, tmp_path, target):
    (tmp_path / "orders.csv").write_text("order_id\n")
    with pytest.raises(SourceError) as exc_info:
        load_csv_folder(TableStore(spark, target), str(tmp_path))
    assert [
        feed for feed in RAW_FEEDS if f"/{feed}.csv" not in str(exc_info.value)
    ] == ["orders"]
