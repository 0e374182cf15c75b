"""Tests for reading delimited files. The malformed lines are synthetic."""

import csv
import io
import random
from contextlib import nullcontext
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from edgeloom.queries.inputs import mounted
from edgeloom.sources.delimited import DelimitedFiles
from edgeloom.sources.dialect import Dialect
from edgeloom.sources.raw_folder import WHOLE_FILE_BYTES, RawFolder
from tests.helpers import bag, get_executed_plan, session_settings, write_files
from tests.odd_rows import timestamp_at


class UnclosedQuoteError(Exception):
    pass


def reference_split_record(record):
    """Split a record into values character by character.

    Return None for a misplaced quote; raise UnclosedQuoteError for an unclosed one.
    """
    values, pos = [], 0
    while True:
        if record.startswith('"', pos):
            value, pos = "", pos + 1
            while not record.startswith('"', pos):
                if pos >= len(record):
                    raise UnclosedQuoteError
                pos += record[pos : pos + 2] in ('\\"', "\\\\")
                value, pos = value + record[pos], pos + 1
            pos += 1
        else:
            value = record[pos:].split(",")[0]
            if '"' in value:
                return None
            value, pos = value or None, pos + len(value)
        values.append(value)
        if pos == len(record):
            return values
        if record[pos] != ",":
            return None
        pos += 1


def reference_parse_records(body, multiline):
    """Parse the text after a header, returning valid two-field records and the start lines of malformed ones."""
    lines = body.split("\n")
    valid_records, bad_indices, pending, start, aborted = [], [], "", 0, False
    for index, raw_line in enumerate(lines):
        line = raw_line.removesuffix("\r") if index < len(lines) - 1 else raw_line
        start = start if pending else index
        if not pending + line:
            continue
        try:
            values = reference_split_record(pending + line)
        except UnclosedQuoteError:
            if multiline:
                pending += raw_line + "\n"
                continue
            values = None
        if values is None and multiline:
            aborted = True
            break
        pending = ""
        if values and len(values) == 2:
            valid_records.append(values)
        else:
            bad_indices.append(start)
    if aborted or pending:
        stripped_lines = [line.removesuffix("\r") for line in lines[:-1]] + lines[-1:]
        bad_indices += [
            index for index in range(start, len(lines)) if stripped_lines[index]
        ]
    return valid_records, [index + 2 for index in bad_indices]


def generate_random_body(rng):
    fields = [
        "a",
        "",
        '""',
        '"x,y"',
        r'"q\"\\"',
        r'"\n"',
        "b\\",
        " é ",
        "\r",
        '"1\n2"',
        '"\r\n\n"',
        '"3\\\n"',
    ]
    malformed_fields = ['"open', 'in"side', '"a"b', r'"c\"']
    field_counts = [0, 1, 2, 2, 2, 2, 3]
    records = (
        ",".join(
            rng.choice(malformed_fields if rng.random() < 0.02 else fields)
            for _ in range(rng.choice(field_counts))
        )
        for _ in range(rng.choice([0, 1, 5, 20, 150]))
    )
    return "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records
    ) + rng.choice(["", "z,z", "z,z\r"])


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("whole_bytes", [7, WHOLE_FILE_BYTES])
def test_random_files_match_reference_parser_regardless_of_splits(
    spark, tmp_path, multiline, whole_bytes
):
    rng = random.Random(1)
    bodies = {f"{i}/t.txt": generate_random_body(rng) for i in range(40)}
    bodies["large/t.txt"] = '1,"two\nlines"\n' * 1000 + 'x"y,z\n1,2\n'
    root = write_files(
        tmp_path, {path: "\ufeffp,q\r\n" + body for path, body in bodies.items()}
    )
    folder = RawFolder(root, RawFolder.discover(spark, root).files, whole_bytes)
    files = DelimitedFiles(folder, Dialect(multiline=multiline))

    reference = {
        path: reference_parse_records(body, multiline) for path, body in bodies.items()
    }
    expected_rows = [
        (path, *values)
        for path, (records, _) in reference.items()
        for values in records
    ]
    expected_bad_lines = [
        (path, line_no)
        for path, (_, line_numbers) in reference.items()
        for line_no in line_numbers
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1999",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert bag(files.rows(["p", "q"], {"file_path": "path"})) == bag(expected_rows)
    assert bag(files.bad_lines().select("file_path", "line_no")) == bag(
        expected_bad_lines
    )


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(spark, tmp_path):
    lines = [f'{i},"{"v" * 40}"' for i in range(60_000)]
    lines[59_000] = "cut"
    folder = RawFolder.discover(
        spark, write_files(tmp_path, {"t.txt": "\n".join(["n,v", *lines])})
    )
    files = DelimitedFiles(replace(folder, whole_bytes=1 << 20))
    limits = {
        "spark.sql.files.maxPartitionBytes": "512k",
        "spark.sql.sources.binaryFile.maxLength": str(1 << 20),
    }
    with session_settings(spark, limits):
        df = files.rows(["n"])
    rows_per_task = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in df.inputFiles()
    ]
    assert max(rows_per_task) < 15_000
    assert df.count() == 59_999
    assert bag(files.bad_lines()) == bag([("t.txt", 59_002, "too_few_fields", "cut")])


def test_bad_lines_report_rejection_reason(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"a.txt": b'x,y\n1\n\n1,2,3\n"1"2,3\n\xff,1\n1,2', "b.txt": "x,x\n1,2"},
    )
    assert bag(DelimitedFiles(RawFolder.discover(spark, root)).bad_lines()) == bag(
        [
            ("a.txt", 2, "too_few_fields", "1"),
            ("a.txt", 4, "too_many_fields", "1,2,3"),
            ("a.txt", 5, "broken_quoting", '"1"2,3'),
            ("a.txt", 6, "invalid_utf8", "\ufffd,1"),
            ("b.txt", 2, "bad_header", "1,2"),
        ]
    )


def test_reads_custom_dialect(spark, tmp_path):
    root = write_files(
        tmp_path, {"t.txt": "banner 'open\ny|x\n'a|^'b^^'|\"007\"\n''|\n"}
    )
    files = DelimitedFiles(
        RawFolder.discover(spark, root), Dialect("|", "'", "^", skip_lines=1)
    )
    assert bag(files.rows(["x", "y", "absent"])) == bag(
        [('"007"', "a|'b^", None), (None, "", None)]
    )


def test_reads_doubled_quotes_from_stdlib_csv_writer(spark, tmp_path):
    rng, buffer = random.Random(2), io.StringIO()
    rows = [
        ["".join(rng.choices('a",\n\\', k=rng.randint(1, 6))) for _ in range(2)]
        for _ in range(200)
    ]
    csv.writer(buffer).writerows([["p", "q"], *rows])
    folder = RawFolder.discover(
        spark, write_files(tmp_path, {"t.csv": buffer.getvalue()})
    )
    assert bag(
        DelimitedFiles(folder, Dialect(escape='"', multiline=True)).rows(["p", "q"])
    ) == bag(rows)


@pytest.mark.parametrize(
    "settings",
    [{"delimiter": '"'}, {"quote": ""}, {"escape": "\n"}, {"skip_lines": -1}],
)
def test_rejects_invalid_dialect(settings):
    with pytest.raises(ValueError):
        Dialect(**settings)


@pytest.mark.parametrize("whole_bytes", [7, WHOLE_FILE_BYTES])
def test_reads_long_multiline_header(spark, tmp_path, whole_bytes):
    name = "line\n" * 14_000
    root = write_files(
        tmp_path,
        {"a.txt": f'"{name}",id\r\nx,1\ncut\n', "b.txt": '"never closed\nx,2\n'},
    )
    files = DelimitedFiles(
        replace(RawFolder.discover(spark, root), whole_bytes=whole_bytes),
        Dialect(multiline=True),
    )
    assert bag(files.rows({"id": "id", name: "long"})) == bag([("1", "x")])
    assert bag(files.bad_lines().drop("line")) == bag(
        [("a.txt", 14_003, "too_few_fields"), ("b.txt", 2, "bad_header")]
    )


@pytest.mark.parametrize("whole_bytes", [3, WHOLE_FILE_BYTES])
@pytest.mark.parametrize("through_session", [False, True])
def test_files_with_special_names_are_read_once_from_any_configured_filesystem(
    spark, tmp_path, whole_bytes, through_session
):
    paths = ["t.txt", "_late/t.txt", "a/_t.txt", ".b/.t", "_k=v/t", "t.gz"]
    paths += ["[x]{y}*?/t\\.txt", "100% +é#/t"]
    # Like HDFS, a mount table does not support colons in paths.
    paths += [] if through_session else ["12:30/a:b", "12:30/t"]
    root = write_files(
        tmp_path / "raw zone", {path: f"n\n{i}\n" for i, path in enumerate(paths)}
    )
    with mounted(spark, root) if through_session else nullcontext(root) as root_uri:
        files = DelimitedFiles(
            replace(RawFolder.discover(spark, root_uri), whole_bytes=whole_bytes)
        )
        result_df = files.rows(["n"], {"file_path": "path"})
    assert bag(result_df) == bag((path, str(i)) for i, path in enumerate(paths))


def test_files_are_parsed_once_in_jvm(spark, tmp_path):
    folder = RawFolder.discover(
        spark, write_files(tmp_path, {"t.txt": "a,b\n1,2\ncut\n"})
    )
    assert "Arrow" not in get_executed_plan(folder.texts())
    files = DelimitedFiles(folder)
    valid_df = files.rows(["a"])
    write_files(tmp_path, {"t.txt": "changed\n"})
    assert (bag(valid_df), files.bad_lines().count(), len(files.columns())) == (
        {("1",): 1},
        1,
        2,
    )


def test_unselected_files_are_not_opened(spark, tmp_path):
    folder = RawFolder.discover(
        spark,
        write_files(
            tmp_path, {"a/t.txt": "n\n1", "a/other.txt": "too long to be read"}
        ),
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert bag(DelimitedFiles(folder.of_tables("t")).rows(["n"])) == bag([("1",)])


def test_reads_many_distinct_headers(spark, tmp_path):
    root = write_files(
        tmp_path, {f"{i}/t": f"x{i},n\n,{i}\n" for i in range(70)} | {"t": "n\n70"}
    )
    files = DelimitedFiles(RawFolder.discover(spark, root))
    assert bag(files.rows(["n"])) == bag((str(i),) for i in range(71))
    assert (len(files.columns()), len(files.columns(limit=5))) == (71, 5)


def test_discover_lists_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("edgeloom.sources.filesystem._FOLDERS_AT_ONCE", 1)
    paths = [
        "top",
        "_DONE",
        ".a/_b/c d/e/f/x.txt",
        "g/y.TXT",
        "g/h/x1.txt",
        "g/h/xAtxt",
    ]
    root = write_files(tmp_path, dict.fromkeys(paths, ""))
    assert bag(RawFolder.discover(spark, root).files.select("file_path")) == bag(
        zip(paths)
    )
    matching_df = RawFolder.discover(spark, f"file://{root}/", "x?.txt").files
    assert [row.file_path for row in matching_df.collect()] == ["g/h/x1.txt"]
