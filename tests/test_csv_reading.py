"""CSV parsing of landed files and files on disk must match Python's csv module. All file contents are synthetic."""

import csv
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import to_csv_text, landed, temporary_settings
from tradeloom.sources.csv_source import (
    FileCsvSource,
    LandingCsvSource,
    list_source_files,
    find_sources,
    compute_source_fingerprint,
)
from tradeloom.sources.landing import parse_csv_records
from tradeloom.sources.tables import TableSpec

FIELD = st.text(alphabet='ab ,"\r\n\\é😀', max_size=6)
FILE = st.tuples(
    st.lists(st.lists(FIELD, min_size=1, max_size=4), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def parse(spark, *contents):
    return sorted(
        map(
            tuple,
            parse_csv_records(
                landed(spark, "any", *contents), ["a", "b", "c"], "file_id"
            ).collect(),
        )
    )


@given(st.lists(FILE, min_size=10, max_size=30))
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
def test_landed_csv_round_trip(spark, files):
    contents = [
        to_csv_text([["a", "b", "c"], *rows], line_ending, quoting)
        for rows, line_ending, quoting in files
    ]
    assert parse(spark, *contents) == [
        (file_id, record_number, *[value or None for value in [*row, "", ""][:3]])
        for file_id, (rows, _, _) in enumerate(files, 1)
        for record_number, row in enumerate(rows, 1)
    ]


def read(spark, folder, columns, max_partition_bytes=10**6):
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        return sorted(
            map(
                tuple,
                FileCsvSource(spark, str(folder))
                .records(columns)
                .drop("file_id")
                .collect(),
            )
        )


@given(st.lists(FILE, min_size=10, max_size=30))
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
def test_on_disk_csv_round_trip(spark, tmp_path_factory, files):
    folder = tmp_path_factory.mktemp("written")
    expected = []
    for file_index, (rows, line_ending, quoting) in enumerate(files):
        # A trailing CR in a record is treated as part of the line ending.
        rows = [row for row in rows if not "".join(row).endswith("\r")]
        (folder / f"{file_index:02d}").write_bytes(
            to_csv_text([["a", "b", "c", "d"], *rows], line_ending, quoting).encode()
        )
        values = ([value or None for value in [*row, "", ""][:3]] for row in rows)
        expected += [
            (f"{file_index:02d}", record_number, *row)
            for record_number, row in enumerate(values, 1)
        ]
    assert read(spark, folder, ["a", "b", "c"]) == expected


def test_resolves_columns_from_each_file_header(spark):
    assert parse(spark, '﻿"c","x,y",a\r\n3,0,1', "b\n\n2\n\r\n", "", "a,b,c\n") == [
        (1, 1, "1", None, "3"),
        (2, 1, None, "2", None),
    ]


def test_parses_unescaped_and_unclosed_quotes(spark):
    assert parse(spark, 'a,b\n8" nail,2\n3,"cut\noff') == [
        (1, 1, '8" nail', "2", None),
        (1, 2, "3", "cut\noff", None),
    ]


def test_parses_million_character_field(spark):
    long_field = 'x""\n,' * 200_000
    assert parse(spark, f'a\n"{long_field}"\n') == [
        (1, 1, long_field.replace('""', '"'), None, None)
    ]


@pytest.mark.parametrize("spanning_lines", [False, True])
@pytest.mark.parametrize("block_bytes", [4000, 10**6])
def test_records_and_numbering_are_independent_of_partition_size(
    spark, tmp_path, block_bytes, spanning_lines
):
    folder = tmp_path / "odd name+1"
    folder.mkdir()
    simple_rows = [[str(i), f'"{i}", padded ', None] for i in range(900)]
    edge_case_rows = [
        [first, "x", last] for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS
    ]
    edge_case_rows = [
        row
        for row in edge_case_rows
        if spanning_lines or "\n" not in f"{row[0]}{row[2]}"
    ]
    files = {
        "lf.csv": (["a", "b", "c"], simple_rows, "\n"),
        "crlf.csv": (["c", "a", "b"], simple_rows, "\r\n"),
        "short.csv": (["b", "extra"], [["only"], ["b", "ignored"]], "\n"),
        "lines_lf.csv": (["a", "b", "c"], edge_case_rows, "\n"),
        "lines_crlf.csv": (["a", "b", "c"], [*edge_case_rows, [], ["cut"]], "\r\n"),
    }
    expected = []
    for name, (header, rows, line_ending) in files.items():
        (folder / name).write_bytes(
            to_csv_text([header, *rows], line_ending).encode("utf-8-sig")
        )
        records = [dict(zip(header, row)) for row in rows if row]
        expected += [
            (name, record_number, *map(record.get, "abc"))
            for record_number, record in enumerate(records, 1)
        ]

    assert read(spark, folder, ["a", "b", "c"], block_bytes) == sorted(expected)


def test_reads_mixed_line_endings(spark, tmp_path):
    expected = []
    for file_index, (header_ending, quoted_value) in enumerate(
        product(["\n", "\r\n"], ["x", "x\ry", "x\r\ny"])
    ):
        (tmp_path / f"{file_index}.csv").write_bytes(
            f'a,b{header_ending}1,one\n"{quoted_value}",two\r\n\r\n3,\r\n4,four'.encode()
        )
        rows = [
            (1, "1", "one"),
            (2, quoted_value, "two"),
            (3, "3", None),
            (4, "4", "four"),
        ]
        expected += [(f"{file_index}.csv", *row) for row in rows]
    assert read(spark, tmp_path, ["a", "b"]) == expected


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_distinguishes_same_file_name_across_partition_directories(
    spark, tmp_path, block_bytes
):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        lines = "".join(
            f"{day},{number}\n" + "\n" * (number % 7 == 0) for number in range(1, 201)
        )
        (tmp_path / f"day={day}" / "part.csv").write_text("\n" * 200 + "a,b\n" + lines)
    expected = [
        (f"day={day}/part.csv", number, str(day), str(number))
        for day in (1, 2)
        for number in range(1, 201)
    ]
    assert read(spark, tmp_path, ["a", "b"], block_bytes) == expected


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_rejects_invalid_utf8_in_any_partition(spark, tmp_path, block_bytes):
    (tmp_path / "old.csv").write_bytes(
        ("a\n" + "plain\n" * 100 + "São €\n").encode("cp1252")
    )
    with pytest.raises(ValueError, match="old.csv .* is not UTF-8"):
        read(spark, tmp_path, ["a"], block_bytes)


def test_reads_malformed_quotes_and_blank_records_from_disk(spark, tmp_path):
    (tmp_path / "a").write_text('a,b\n8" nail,2\n \n""\n3,"cut\noff')
    expected = [
        (1, '8" nail', "2"),
        (2, " ", None),
        (3, None, None),
        (4, "3", "cut\noff"),
    ]
    assert [row[1:] for row in read(spark, tmp_path, ["a", "b"])] == expected


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_records_are_stable_when_partition_size_changes_as_on_executor_loss(
    spark, cluster_like, tmp_path, note
):
    (tmp_path / "a.csv").write_text(
        to_csv_text([["a", "b"], *([number, note] for number in range(1, 501))])
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = FileCsvSource(spark, str(tmp_path)).records(["a"])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1700"}):
        assert sorted(records_df.select("record_number", "a").collect()) == [
            (n, str(n)) for n in range(1, 501)
        ]


def test_reports_fields_that_fail_to_cast(spark):
    spec = TableSpec("t", {"name": "string", "count": "int", "price": "decimal(12,2)"})
    source = LandingCsvSource(
        landed(spark, "t", "name,count,price\nok,1,2.5\n,,\nbad,one,2.555\n")
    )
    rows = (
        source.typed_records(spec)
        .orderBy("record_number")
        .select(*spec.columns, "unreadable_fields")
        .collect()
    )
    assert rows == [
        ("ok", 1, Decimal("2.5"), None),
        (None, None, None, None),
        ("bad", None, None, "count,price"),
    ]


def test_fingerprint_depends_on_content_row_order_and_files_but_not_partition_size(
    spark, tmp_path
):
    def compute_fingerprint(max_partition_bytes=10**6):
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
        ):
            return compute_source_fingerprint(
                spark,
                {"s": FileCsvSource(spark, str(tmp_path))},
                {"s": TableSpec("s", {"a": "int"})},
            )

    (tmp_path / "1.csv").write_text("a\n1\n2\n2\n1\n")
    fingerprints = [compute_fingerprint()]
    assert compute_fingerprint(max_partition_bytes=4) == fingerprints[0]
    for name, content in (
        ("1.csv", "a\n2\n1\n1\n2\n"),
        ("1.csv", "a\n2\n1\n1\n3\n"),
        ("2.csv", "a\n"),
    ):
        source = FileCsvSource(spark, str(tmp_path))
        assert not source.has_changed()
        (tmp_path / name).write_text(content)
        assert source.has_changed()
        fingerprints.append(compute_fingerprint())
    assert len(set(fingerprints)) == 4


def test_finds_sources_by_file_directory_or_name_override(spark, tmp_path):
    (tmp_path / "b").mkdir()
    for name in ("a.csv", "b/part.csv", "export_7.csv"):
        (tmp_path / name).write_text("x,y\n")
    sources = find_sources(
        spark, str(tmp_path), ["a", "b", "c", "absent"], {"c": "export_7.csv"}
    )
    expected_metadata = (["x", "y"], 4, 0)
    files_df = list_source_files(sources).select(
        "source_name", "file_name", "header", "size_bytes", "records"
    )
    assert sorted(files_df.collect()) == [
        ("a", "a.csv", *expected_metadata),
        ("b", "part.csv", *expected_metadata),
        ("c", "export_7.csv", *expected_metadata),
    ]
