"""Test reading, converting and archiving feed files. The corrupt files used here are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from cardwarden.sources import inbox, transaction_files, workbooks
from cardwarden.sources.files import list_files, write_files
from cardwarden.sources.queries import read_blacklist_workbooks, read_terminal_workbooks
from cardwarden.sources.scans import FileSet
from cardwarden.tables import INBOX_FILES
from tests.support.builders import (
    frame,
    read_folder,
    make_transaction_file,
    make_workbook,
    make_workbook_from_xml,
    write_folder,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sheets import blacklist_rows, terminal_rows

DAY = date(2024, 3, 1)
PATTERN = inbox.TRANSACTION_FEED.pattern()


def stored(spark, files):
    return frame(
        spark, INBOX_FILES, [(path, None, content) for path, content in files.items()]
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    cores = spark.sparkContext.defaultParallelism
    files = {
        f"{n}/transactions_01032024.txt": make_transaction_file([f"{n};;;;;;"])
        for n in range(3 * cores)
    }
    sizes = {path: len(content) for path, content in files.items()}
    contents_df = FileSet(spark, write_folder(tmp_path, files), sizes).contents()
    assert_same_rows(collect_rows(contents_df), list(files.items()))
    assert contents_df.rdd.getNumPartitions() == cores


def test_each_text_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered = (
        '\ufeff"amount";extra;oper_type\r\n\r\n12.5;x;"a;""b"""\r\n1;2\r\nz;;\r\n"";;'
    )
    files = {
        "a/transactions_01032024.txt": make_transaction_file(
            ["0001;2024-03-01 10:00:00;1046,40;c ;ОПЛАТА;SUCCESS;T1"]
        ),
        "b/transactions_01032024.txt": reordered.encode(),
        "b/transactions_30022024.txt": make_transaction_file(["1;;;;;;"]),
        "b/old_transactions_01032024.txt": make_transaction_file(["1;;;;;;"]),
    }
    first_path, second_path = list(files)[:2]
    parsed_df = transaction_files.parse_files(
        FileSet.matching(spark, write_folder(tmp_path, files), PATTERN)
    )
    assert_same_rows(
        collect_rows(transaction_files.filter_valid_rows(parsed_df)),
        [
            (
                "0001",
                datetime(2024, 3, 1, 10),
                Decimal("1046.40"),
                "c ",
                "ОПЛАТА",
                "SUCCESS",
                "T1",
                DAY,
                first_path,
            ),
            (None, None, Decimal("12.50"), None, 'a;"b"', None, None, DAY, second_path),
            (*[None] * 7, DAY, second_path),
        ],
    )
    assert_same_rows(
        collect_rows(transaction_files.rejected(parsed_df)),
        [
            (second_path, 4, DAY, "field_count", "1;2"),
            (second_path, 5, DAY, "bad_amount", "z;;"),
        ],
    )


def test_split_file_read_matches_whole_file_read(
    spark, tmp_path, hostile_dir, settings, monkeypatch
):
    inbox_dir = inbox.restore_inbox(spark, hostile_dir, str(tmp_path / "with space"))
    late_header_content = b"\n" * 3000 + b"amount\n" + b"1\rx\n2\n" * 2000 + b"3"
    write_folder(inbox_dir, {"d/transactions_01032024.txt": late_header_content})
    files = FileSet.matching(spark, inbox_dir, PATTERN)
    whole_file_rows = collect_rows(transaction_files.parse_files(files))
    transaction_files.convert_to_csv(files, str(tmp_path / "whole"))

    settings({"spark.sql.files.maxPartitionBytes": "2500"})
    monkeypatch.setattr(transaction_files, "_LINES_PER_CHUNK", 50)
    split_files = replace(files, whole_file_limit=5000)
    assert len(whole_file_rows) > 4000
    assert_same_rows(
        collect_rows(transaction_files.parse_files(split_files)), whole_file_rows
    )
    transaction_files.convert_to_csv(split_files, str(tmp_path / "split"))
    assert read_folder(tmp_path / "split") == read_folder(tmp_path / "whole")


def test_csv_conversion_preserves_rows(spark, tmp_path, hostile_dir):
    source_files = FileSet.matching(
        spark, inbox.restore_inbox(spark, hostile_dir, str(tmp_path)), PATTERN
    )
    transaction_files.convert_to_csv(source_files, str(tmp_path / "csv"))
    assert read_folder(tmp_path / "csv")["c/transactions_02032024.csv"] == b""

    def parse_rows(files, separator):
        return collect_rows(
            transaction_files.parse_files(files, separator).drop(
                "file_path", "line_no", "raw_line"
            )
        )

    assert_same_rows(
        parse_rows(FileSet.matching(spark, str(tmp_path / "csv"), "*.csv"), ","),
        parse_rows(source_files, ";"),
    )


@pytest.mark.parametrize("bank", ["hostile_dir", "sample_dir"])
def test_workbook_rows_match_reference_reader(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    assert_same_rows(
        collect_rows(read_terminal_workbooks(spark, data_dir)), terminal_rows(data_dir)
    )
    assert_same_rows(
        collect_rows(read_blacklist_workbooks(spark, data_dir)),
        blacklist_rows(data_dir),
    )


def test_terminal_cells_round_trip_and_corrupt_workbooks_yield_no_rows(spark):
    header = ("terminal_city", "terminal_id", "note", "terminal_address")
    sheet = [
        header,
        (" Яр & <Ко> ", "007", None, ""),
        (),
        (None, None, "only a note"),
        (None, 12, None, '"д. 1"'),
    ]
    valid_files = {
        f"{shared}/terminals_01032024.xlsx": make_workbook(sheet, shared)
        for shared in (False, True)
    }
    corrupt_files = {
        "cut/terminals_01032024.xlsx": make_workbook(sheet)[:-30],
        "text/terminals_01032024.xlsx": b"terminal_id\n1\n",
        "empty/terminals_01032024.xlsx": b"",
        "headless/terminals_01032024.xlsx": make_workbook(sheet[1:]),
        "xml/terminals_01032024.xlsx": make_workbook_from_xml(
            "<row><c><v>1</v></c></row>" * 2 + "<row>"
        ),
    }
    blank_files = {"terminals_01032024.xlsx": make_workbook([])}
    parsed_df = workbooks.parse_terminal_workbooks(
        stored(spark, valid_files | corrupt_files | blank_files)
    )
    expected_rows = [
        (2, "007", None, " Яр & <Ко> ", None),
        (4, None, None, None, None),
        (5, "12", None, None, '"д. 1"'),
    ]
    assert_same_rows(
        collect_rows(workbooks.filter_readable_rows(parsed_df)),
        [(path, *row, DAY) for path in valid_files for row in expected_rows],
    )
    assert {
        row[0] for row in collect_rows(workbooks.filter_unreadable_files(parsed_df))
    } == set(corrupt_files)


def test_blacklist_parser_handles_mixed_cell_types(spark):
    shared_strings = "<si><t>date</t></si><si><t>passport</t></si>"
    shared_strings += "<si><r><t>00</t></r><r><rPr><b/></rPr><t>1_x0009_</t></r><rPh><t>hint</t></rPh></si>"
    rows = [
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>',
        '<c><v>45352.75</v></c><c t="s"><v>2</v></c>',
        '<c t="str"><f>A1</f><v>2024-03-01</v></c><c s="1"/>',
        '<c t="inlineStr"><is><t>45352</t></is></c><c t="b"><v>1</v></c>',
    ]
    content = make_workbook_from_xml(
        "".join(f"<row>{row}</row>" for row in rows), shared_strings
    )
    parsed_df = workbooks.parse_blacklist_workbooks(
        stored(spark, {"passport_blacklist_01032024.xlsx": content})
    )
    assert [row[1:4] for row in collect_rows(parsed_df)] == [
        (2, DAY, "001\t"),
        (3, DAY, None),
        (4, None, "TRUE"),
    ]


def test_list_files_includes_empty_hidden_and_nested_files(spark, tmp_path):
    files = {"top.txt": b"abc", "a/empty": b"", "a/.hidden": b"x", "b/c/d/deep": b"12"}
    listing_df = list_files(
        spark, write_folder(tmp_path, files | {"a/.lost-task.unfinished": b"1"})
    )
    assert_same_rows(
        collect_rows(listing_df),
        [(path, len(content)) for path, content in files.items()],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of"):
        write_files(stored(spark, {"../outside.txt": b"x"}), str(tmp_path / "inbox"))
    assert read_folder(tmp_path) == {}


def test_archiving_resumes_after_interruption(spark, tmp_path):
    suffix = "01032024_20240301_235959"
    retained = {
        "x/transactions_02032024.txt": b"incomplete date",
        "y/terminals_01032024.xlsx": b"sent again, changed",
    }
    archived = {
        f"x/transactions_{suffix}.txt": b"1",
        f"x/terminals_{suffix}.xlsx": b"2",
        f"y/terminals_{suffix}.xlsx": b"3",
    }
    to_archive = {
        "x/terminals_01032024.xlsx": b"2",
        "x/passport_blacklist_01032024.xlsx": b"",
    }
    dirs = write_folder(tmp_path / "inbox", retained | to_archive), write_folder(
        tmp_path / "archive", archived
    )

    assert [inbox.archive_complete_dates(spark, *dirs) for _ in range(2)] == [2, 0]
    assert read_folder(dirs[0]) == retained
    assert read_folder(dirs[1]) == archived | {
        f"x/passport_blacklist_{suffix}.xlsx": b""
    }
