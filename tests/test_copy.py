"""Tests for copying raw files to the curated zone. The malformed records are synthetic."""

import pytest

from edgeloom.operators.columns import SchemaError
from edgeloom.plans.copy import (
    BadRecordsError,
    CuratedZone,
    copy_new_files,
    copy_tables,
    describe_files,
)
from tests.helpers import bag, crash_before_commit, write_files


@pytest.fixture
def raw(tmp_path):
    write_files(
        tmp_path / "raw",
        {"a/person.txt": "id,age\n1,007\ncut\n", "club.csv": 'name\n"Row, East"\n'},
    )
    return tmp_path / "raw"


@pytest.fixture
def curated(tmp_path):
    return str(tmp_path / "curated")


def test_repeated_copy_overwrites_tables_and_quarantine(spark, raw, curated):
    zone = copy_tables(spark, str(raw), curated)
    assert zone.table_names() == ["club", "person"]
    assert bag(zone.table("person").read().select("id", "age")) == bag([("1", "007")])
    assert bag(zone.quarantine.read()) == bag(
        [("a/person.txt", 3, "too_few_fields", "cut")]
    )

    write_files(raw, {"a/person.txt": "id,ID\n2,3\n"})
    zone = copy_tables(spark, str(raw), curated)
    assert [row.asDict() for row in zone.table("person").read().collect()] == [
        {"id": "2", "ID_2": "3"}
    ]
    assert bag(zone.table("club").read()) == bag([("Row, East",)])
    assert zone.quarantine.read().count() == 0


def test_direct_parquet_read_returns_only_current_data(spark, raw, curated):
    copy_tables(spark, str(raw), curated)
    zone = copy_tables(spark, str(raw), curated, wildcard="person.*")
    assert [
        row.asDict() for row in spark.read.parquet(f"{curated}/person").collect()
    ] == [{"id": "1", "age": "007"}]
    assert zone.table_names() == ["person"] and not zone.table("club").exists()
    assert spark.read.schema("name string").parquet(f"{curated}/club").count() == 0
    assert bag(copy_tables(spark, str(raw), curated).table("club").read()) == bag(
        [("Row, East",)]
    )


def test_column_limit_can_be_set_or_disabled(spark, raw, curated):
    with pytest.raises(SchemaError, match="over 2 different columns"):
        copy_tables(spark, str(raw), curated, max_columns=2)
    assert (
        copy_tables(spark, str(raw), curated, max_columns=None).catalog.read().count()
        == 3
    )


def test_empty_directory_produces_no_tables(spark, tmp_path, curated):
    assert copy_tables(spark, str(tmp_path), curated).table_names() == []


def test_fail_on_bad_records_raises_before_writing(spark, raw, curated):
    with pytest.raises(BadRecordsError, match="a/person.txt, line 3: too_few_fields"):
        copy_tables(spark, str(raw), curated, fail_on_bad_records=True)
    assert not CuratedZone(spark, curated).table("club").exists()
    assert copy_tables(
        spark, str(raw), curated, wildcard="*.csv", fail_on_bad_records=True
    ).table_names() == ["club"]


def test_incremental_copy_recovers_from_crash_and_supports_schema_evolution(
    spark, raw, curated
):
    with crash_before_commit("person"):
        copy_new_files(spark, str(raw), curated)
    write_files(
        raw,
        {"b/person.txt": "town,id\nOslo,1\n", "resent/club.csv": 'name\n"Row, East"\n'},
    )
    zone = copy_new_files(spark, str(raw), curated)

    persons_df = zone.table("person").read()
    assert bag(persons_df.select("id", "age", "town")) == bag(
        [("1", "007", None), ("1", None, "Oslo")]
    )
    assert bag(describe_files(zone)) == bag(
        [
            ("a/person.txt", "person", 1, 1, 1),
            ("club.csv", "club", 1, 1, 0),
            ("b/person.txt", "person", 2, 1, 0),
            ("resent/club.csv", "club", 2, 1, 0),
        ]
    )
    latest_before_rerun = zone.ledger.latest()
    assert (
        copy_new_files(spark, str(raw), curated).ledger.latest() == latest_before_rerun
    )
