import pytest

from edgeloom.cli import main
from edgeloom.queries.catalog import all_queries
from edgeloom.sources.tables import read_table, write_table
from tests.helpers import write_files


def test_loads_raw_files_into_keyed_collection(spark, tmp_path, capsys):
    files = {
        "people.txt": "banner\nid;name\na;Ann\nb;Bo\n",
        "links.txt": "banner\nfromid;toid;kind\na;b;x\na;c;x\n",
    }
    raw_dir = write_files(tmp_path / "raw", files)
    curated_dir = f"{tmp_path}/curated"
    main(["copy", raw_dir, curated_dir, "--delimiter", ";", "--skip-lines", "1"])
    assert "rows in links: 2" in capsys.readouterr().out

    table_paths = [f"{curated_dir}/people", f"{curated_dir}/links"]
    main(
        [
            "load",
            *table_paths,
            f"{tmp_path}/plain",
            "--label-column",
            "kind",
            "--format",
            "json",
        ]
    )
    assert "documents in the collection: 4" in capsys.readouterr().out
    main(
        [
            "load-keyed",
            *table_paths,
            f"{tmp_path}/keyed",
            f"{tmp_path}/reports",
            "--label-column",
            "kind",
        ]
    )
    assert {"documents in the collection: 3", "dangling edges: 1"} <= set(
        capsys.readouterr().out.splitlines()
    )
    main(["compact", f"{tmp_path}/keyed"])
    assert "documents in the collection: 3" in capsys.readouterr().out


def test_send_writes_through_connector(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"person": "id,name\na b,A B\n", "relation": "fromid,toid,relationtype\n"},
    )
    sink_args = ["--format", "json", "--option", "path", f"{tmp_path}/store"]
    document_args = [
        "--vertices",
        "keep",
        "--partition-key",
        "name",
        "--encode",
        "name",
    ]
    main(
        [
            "send",
            raw_dir,
            f"{tmp_path}/curated",
            f"{tmp_path}/reports",
            *sink_args,
            *document_args,
        ]
    )
    assert spark.read.json(f"{tmp_path}/store").collect() == [
        ("a%20b", "person", "A%20B")
    ]


def test_missing_raw_directory_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no raw folder"):
        main(
            [
                "run",
                f"{tmp_path}/nowhere",
                f"{tmp_path}/curated",
                f"{tmp_path}/collection",
            ]
        )


def test_compact_reports_unused_directory(spark, small_data, tmp_path, capsys):
    write_table(
        read_table(spark, f"{small_data}/stored_documents.parquet"), str(tmp_path)
    )
    main(["compact", str(tmp_path)])
    assert f"unused: {tmp_path}/_retired/2" in capsys.readouterr().out


def test_audit_writes_flagged_resources(spark, small_data, tmp_path):
    main(
        ["audit", f"{small_data}/resources.parquet", str(tmp_path), "--effect", "Audit"]
    )
    assert read_table(spark, str(tmp_path)).where("outcome = 'flagged'").count() > 0


def test_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(["query", "edge_preview", small_data, "--output", str(tmp_path)])
    assert read_table(spark, str(tmp_path)).count() == 1000
