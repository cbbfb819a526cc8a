"""Tests for loading raw exports."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerline.plans.quality import checks
from tellerline.plans.quality.load import load_bank_tables
from tellerline.sources.books import Books, read_table
from tellerline.sources.parquet import SchemaError
from tellerline.sources.tables import (
    CLIENTS,
    DEPARTMENTS,
    EXPORTS,
    PASSWORD_NOTICES,
    USER_ARCHIVE,
    parent_of,
)
from tests.building import to_arrow_table, read_rows, write_bank
from tests.comparing import assert_same_rows, collect_sorted


def violates_column_rule(row, table):
    missing_required = any(
        field.required and row[field.name] is None for field in table.fields
    )
    length_limited_fields = (field for field in table.fields if field.max_bytes)
    return missing_required or any(
        len((row[f.name] or "").encode()) > f.max_bytes for f in length_limited_fields
    )


def reference_validation_results(raw_rows, table, loaded_keys):
    """Return the rejection category for each invalid key and add valid keys to ``loaded_keys``."""
    cleaned_rows = (
        {name: None if v == "" else v for name, v in row.items()} for row in raw_rows
    )
    rows = {tuple(row[name] for name in table.key_columns): row for row in cleaned_rows}
    rejections = {
        key: "bad_column"
        for key, row in rows.items()
        if violates_column_rule(row, table)
    }
    seen = set()
    for key in sorted(rows.keys() - rejections.keys()):
        values = {(name, rows[key][name]) for name in table.unique_columns}
        if values & seen:
            rejections[key] = "duplicate"
        seen |= values
    while True:
        loaded_keys[table] = rows.keys() - rejections.keys()
        orphans = {
            key: "orphan"
            for key in loaded_keys[table]
            for field in table.foreign_keys
            if (value := rows[key][field.name]) is not None
            and (value,) not in loaded_keys[parent_of(field)]
        }
        if not orphans:
            return rejections
        rejections |= orphans


def test_load_quarantines_invalid_rows(spark, bank, target):
    summary_df = load_bank_tables(spark, bank, target)
    store = Books(spark, target)
    loaded_keys = {}
    expected = []
    for table in EXPORTS:
        raw_rows = read_rows(bank, table)
        rejections = reference_validation_results(raw_rows, table, loaded_keys)
        counts, valid_count = Counter(rejections.values()), len(loaded_keys[table])
        rejected_counts = (
            counts[category] for category in ("bad_column", "duplicate", "orphan")
        )
        expected.append(
            (
                table.name,
                len(raw_rows),
                len(raw_rows) - valid_count - len(rejections),
                *rejected_counts,
                valid_count,
            )
        )

        assert_same_rows(
            store.read(table).select(table.key_columns), loaded_keys[table]
        )
        quarantine_df = store.output(f"quarantine/{table.name}").dropna(subset="reason")
        actual_df = quarantine_df.select(*table.key_columns, "verdict")
        assert_same_rows(
            actual_df, [(*key, category) for key, category in rejections.items()]
        )
        if table.key_length == 1:
            assert store.high_water(table) == max(row[table.key] for row in raw_rows)

    assert_same_rows(summary_df, expected)
    assert all(
        store.output(table.name).isEmpty() for table in (USER_ARCHIVE, PASSWORD_NOTICES)
    )
    for check in (checks.check_columns, checks.check_unique, checks.check_references):
        assert check(spark, target).isEmpty()


def test_reload_overwrites_tables(spark, tmp_path, target):
    for name in ("Risk", "Audit"):
        source = write_bank(
            tmp_path / name, {DEPARTMENTS: [{"department_id": 1, "name": name}]}
        )
        load_bank_tables(spark, source, target)
    assert collect_sorted(read_table(spark, target, DEPARTMENTS)) == [(1, "Audit")]


def test_load_fails_on_primary_key_conflict(spark, tmp_path, target):
    conflicting_rows = [
        {"department_id": 1, "name": name} for name in ("Risk", "Audit")
    ]
    with pytest.raises(Exception, match="departments holds different rows"):
        load_bank_tables(
            spark,
            write_bank(tmp_path / "bank", {DEPARTMENTS: conflicting_rows}),
            target,
        )
    assert not Path(target, "_manifests").exists()


def test_only_optional_columns_may_be_missing(spark, tmp_path):
    clients_table = to_arrow_table(CLIENTS, [{"client_id": 1}])
    pq.write_table(
        clients_table.drop_columns("email"), tmp_path / "bank_clients.parquet"
    )
    assert collect_sorted(
        read_table(spark, str(tmp_path), CLIENTS), "client_id", "email"
    ) == [(1, None)]
    pq.write_table(
        clients_table.drop_columns("address"), tmp_path / "bank_clients.parquet"
    )
    with pytest.raises(SchemaError, match="address"):
        read_table(spark, str(tmp_path), CLIENTS)
