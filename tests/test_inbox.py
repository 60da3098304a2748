"""Tests for reading CSV files from an inbox directory. Malformed files are synthetic."""

import codecs
import re

import pytest

from tests.support import CSV_HEADER, get_physical_plan, collect_sorted_rows
from voltledger.limits import MAX_WHOLE_FILE_BYTES
from voltledger.session import session_settings
from voltledger.sources.archive import unpack_inbox
from voltledger.sources.csv_files import parse_rows_with_status
from voltledger.sources.inbox import Inbox

CSV_LINE = "ALFA;111;10;Centro;2020;1;DEC;1,5"


@pytest.fixture
def inbox_of(spark, tmp_path):
    def create_inbox(files: dict[str, str]) -> Inbox:
        folder = tmp_path / "in box é+1"
        for name, text in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(text.encode("latin-1"))
        return Inbox(spark, str(folder))

    return create_inbox


def test_maps_columns_by_per_file_header(inbox_of, findings, either_size):
    inbox = inbox_of(
        {
            "a %41.csv": 'SigAgente;Lote;AnoIndice\n São ;7;2020\n\n"x;""y""";8;NA\nshort',
            "b.csv": '\r\n"AnoIndice";SigAgente;SigAgente;numcnpj\r\n2021;first;second;1\r\n',
        }
    )
    df = inbox.read(findings)
    assert collect_sorted_rows(
        df, "file_name", "row_no", "sigagente", "anoindice", "numcnpj"
    ) == [
        ("a %41.csv", 1, " São ", "2020", None),
        ("a %41.csv", 2, 'x;"y"', None, None),
        ("a %41.csv", 3, "short", None, None),
        ("b.csv", 1, "first", "2021", None),
    ]


def test_skips_and_reports_unreadable_files(inbox_of, findings, either_size):
    valid_csv = f"{CSV_HEADER}\n{CSV_LINE}\n"
    inbox = inbox_of(
        {
            "good.csv": valid_csv + "ALFA\n",
            "narrow.csv": CSV_HEADER.replace("Consumidoras", ""),
            "wide.csv": f"{valid_csv}{CSV_LINE};extra\n",
            "blank.csv": "\r\n\n",
            "nothing.csv": "",
            **dict.fromkeys(["upper.CSV", ".dot.csv", "old/good.csv"], valid_csv),
        }
    )
    assert collect_sorted_rows(inbox.read(findings), "file_name") == [("good.csv",)] * 2
    assert collect_sorted_rows(findings.read("skipped_files")) == [
        ("blank.csv", "empty"),
        ("nothing.csv", "empty"),
        ("wide.csv", "malformed"),
    ]
    assert collect_sorted_rows(inbox.report().drop("n_bytes")) == [
        (".dot.csv", "ignored", None, None, None),
        ("blank.csv", "empty", None, None, None),
        ("good.csv", "read", 2, 1, ""),
        ("narrow.csv", "read", 0, 0, "IdeConjUndConsumidoras,DscConjUndConsumidoras"),
        ("nothing.csv", "empty", None, None, None),
        ("old/good.csv", "ignored", None, None, None),
        ("upper.CSV", "ignored", None, None, None),
        ("wide.csv", "malformed", None, None, None),
    ]


def test_reads_files_with_special_characters_in_names(inbox_of, findings, either_size):
    names = [
        "2024-01-01T10:00.csv",
        "[a]*{b}.csv",
        "_a.csv",
        "file:x.csv",
        "x=1.csv",
        "ç %41.csv",
    ]
    inbox = inbox_of(dict.fromkeys(names, f"{CSV_HEADER}\n{CSV_LINE}"))
    assert collect_sorted_rows(inbox.read(findings), "file_name", "row_no") == [
        (name, 1) for name in names
    ]
    assert collect_sorted_rows(inbox.report(), "file_name", "status") == [
        (name, "read") for name in names
    ]
    assert findings.counts == {"files": 6, "csv_rows": 6, "skipped_files": 0}


def test_treats_bom_as_first_line_text_at_any_file_size(
    inbox_of, findings, either_size
):
    bom = codecs.BOM_UTF8.decode("latin-1")
    inbox = inbox_of(
        {
            "a.csv": f"{bom}\n{CSV_HEADER}\n{CSV_LINE}",
            "b.csv": f"{bom}{CSV_HEADER}\n{CSV_LINE}",
        }
    )
    df = inbox.read(findings)
    assert collect_sorted_rows(df, "file_name", "sigagente", "numcnpj") == [
        ("b.csv", None, "111")
    ]
    assert collect_sorted_rows(findings.read("skipped_files")) == [
        ("a.csv", "malformed")
    ]


def test_splits_large_file_across_tasks_and_preserves_row_order(
    spark, inbox_of, findings
):
    settings = {
        MAX_WHOLE_FILE_BYTES.setting: "1000",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    body = (
        "\n" * 3000
        + "SigAgente;NumCNPJ\n"
        + "".join(f"ç{n};1\r\n\n" for n in range(1, 2001))
    )
    inbox = inbox_of(
        {"large.csv": body, "spoilt.csv": body + ";;", "small.csv": "SigAgente\nç1"}
    )
    with session_settings(spark, settings):
        df = inbox.read(findings)
        assert (
            inbox.passages(inbox.deliveries()).filter("file_name = 'large.csv'").count()
            > 10
        )
        assert df.rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(df, "file_name", "row_no", "sigagente")
    assert actual == [
        *(("large.csv", n, f"ç{n}") for n in range(1, 2001)),
        ("small.csv", 1, "ç1"),
    ]


def test_reads_line_spanning_multiple_splits_once(inbox_of, findings, as_if_large):
    # The second data line starts exactly at the start of the second split.
    lines = ["a" * 1013, "b" * 5000, "c", "d" * 3000]
    df = inbox_of({"a.csv": "\n".join(["SigAgente", *lines])}).read(findings)
    assert collect_sorted_rows(df, "row_no", "sigagente") == list(enumerate(lines, 1))


def test_shuffles_only_file_names_for_small_files(inbox_of, capsys):
    inbox = inbox_of({"a.csv": f"{CSV_HEADER}\n{CSV_LINE}"})
    plan = get_physical_plan(
        parse_rows_with_status(inbox.passages(inbox.deliveries())), capsys
    )
    operators = re.findall(
        r"^\(\d+\) (Exchange|\w*(?:Arrow|Python)\w*)", plan, re.MULTILINE
    )
    assert operators == ["Exchange", "MapInArrow"]


def test_missing_or_empty_directory_returns_no_rows(spark, tmp_path, findings):
    (tmp_path / "empty").mkdir()
    for name in ("empty", "missing"):
        inbox = Inbox(spark, str(tmp_path / name))
        assert inbox.read(findings).isEmpty()
        assert inbox.report().isEmpty()


def test_unpack_prevents_path_traversal_and_requires_new_directory(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../a.csv", b"")], "file_name string, file_bytes binary"
    )
    assert collect_sorted_rows(
        unpack_inbox(archive_df, str(tmp_path / "new")).listing()
    ) == [("%2E%2E/a.csv", 0)]
    assert not (tmp_path / "a.csv").exists()
    with pytest.raises(FileExistsError):
        unpack_inbox(archive_df, str(tmp_path))
