"""End-to-end CLI tests, from the settings file to printed output."""

from pathlib import Path

import pytest

from tests.support import (
    CSV_HEADER,
    make_fact,
    make_extract_df,
    collect_sorted_rows,
    staged,
)
from voltledger import cli
from voltledger.settings import Settings, read_settings
from voltledger.storage.table import fact_table


@pytest.fixture
def settings_file(tmp_path) -> Path:
    names = ("inbox", "table", "findings", "reports")
    path_entries = "\n".join(f'{name} = "{tmp_path / name}"' for name in names)
    path = tmp_path / "settings.toml"
    path.write_text(f"[paths]\n{path_entries}\n[rules]\nyear_range = [2000, 2030]\n")
    return path


@pytest.fixture
def command(spark, settings_file, capsys):
    def run(*args: str) -> tuple[int, list[list[str]]]:
        exit_code = cli.main(["--settings", str(settings_file), *args], spark)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return exit_code, [
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]
        ]

    return run


def write_inbox_file(tmp_path: Path, name: str, *lines: str) -> None:
    (tmp_path / "inbox").mkdir(exist_ok=True)
    (tmp_path / "inbox" / name).write_text(
        "\n".join([CSV_HEADER, *lines]), encoding="latin-1"
    )


def test_load_report_and_export_end_to_end(command, settings_file, tmp_path):
    settings_file.write_text(
        settings_file.read_text() + "[load]\ntrim_distributors = true\n"
    )
    write_inbox_file(
        tmp_path,
        "a.csv",
        "FORÇA;1;1;Norte;2028;1;DEC;1,5",
        "FORÇA ;1;2;Sul;2028;1;DEC;4,5",
    )
    assert command("load") == (cli.OK, [["FORÇA", "ready", "1", "1", "2"]])
    assert command("reports")[0] == cli.OK
    _, ranking = command("show", "set_analysis_report", "FORÇA", "--year", "2028")
    assert [row[4] for row in ranking] == ["Sul", "Norte"]
    assert command("what-if", "FORÇA") == (
        cli.OK,
        [["FORÇA", "DEC", "3.0", "2", "50.0"]],
    )
    assert (
        command("export", str(tmp_path / "export"), "--distributor", "FORÇA")[0]
        == cli.OK
    )
    assert len(list(tmp_path.glob("export/*/*/*.csv"))) == 1

    write_inbox_file(tmp_path, "b.csv", "FORÇA;1;1;Norte;2031;1;DEC;1")
    assert command("load") == (cli.NOT_PUBLISHED, [["FORÇA", "ready", "1", "1", "2"]])
    assert [row[2:] for row in command("journal")[1]] == [
        ["blocked", "2", "0", "3", "0", "3", "3", "1", "2"],
        ["published", "1", "0", "2", "0", "2", "2", "0", "2"],
    ]


def test_show_defaults_to_latest_year_after_close(command, settings_file, tmp_path):
    settings_file.write_text(
        settings_file.read_text() + '[storage]\ntable_format = "orc"\n'
    )
    write_inbox_file(tmp_path, "a.csv", "A;1;1;N;2020;1;FEC;1", "B;1;9;N;2020;1;DEC;1")
    assert (command("load")[0], command("reports")[0]) == (cli.OK, cli.OK)
    write_inbox_file(tmp_path, "a.csv", "A;1;1;N;2021;1;FEC;3", "A;1;2;S;2021;1;FEC;2")
    write_inbox_file(tmp_path, "b.csv", "A;1;2;S;2021;1;DIC;7")
    assert command("close") == (cli.OK, [["A"]])
    assert {file.suffix for file in (tmp_path / "table").rglob("part-*")} == {".orc"}
    assert command("show", "worst_and_best_sets", "A", "--side", "best")[1] == [
        ["A", "FEC", "2021", "best", "1", "2", "S", "2.0"],
        ["A", "FEC", "2021", "best", "2", "1", "N", "3.0"],
    ]
    assert len(command("show", "overview_report", "A", "--all")[1]) == 4
    assert len(command("show", "overview_report", "B")[1]) == 1


def test_commands_fail_when_table_is_missing(command):
    assert command("load") == (
        cli.FAILED,
        [["NULL", "no_table", "NULL", "NULL", "NULL"]],
    )
    assert command("reports") == (cli.FAILED, [])


def test_load_fails_when_feed_is_unreachable(command, settings_file, tmp_path):
    write_inbox_file(tmp_path, "a.csv", "A;1;1;N;2020;1;DEC;1")
    feed_config = (
        f'[feed]\nurl = "{(tmp_path / "gone").as_uri()}"\nresource_ids = ["r"]\n'
    )
    settings_file.write_text(
        f"{settings_file.read_text()}{feed_config}[paging]\nfirst_wait_seconds = 0\n"
    )
    assert command("load") == (cli.FAILED, [])
    assert not (tmp_path / "table").exists()
    assert [row[2] for row in command("journal")[1]] == ["failed"]


def test_inbox_report_lists_files_and_watch_prints_totals(command, tmp_path):
    write_inbox_file(tmp_path, "a.csv", "A;1;1;N;2020;1;DEC;2")
    write_inbox_file(tmp_path, "b.txt")
    _, files = command("inbox-report")
    assert [row[:2] for row in files] == [["b.txt", "ignored"], ["a.csv", "read"]]
    _, totals = command("watch", str(tmp_path / "job"))
    assert totals == [["A", "2020", "1", "DEC", "1", "1", "2.0"]]


def test_staged_months_support_dry_run_follow_and_merge(spark, command, tmp_path):
    table = fact_table(spark, str(tmp_path / "table"))
    staged_path = str(tmp_path / "staged")
    table.replace(make_extract_df(spark, "set_months", [make_fact()]))
    make_extract_df(spark, "staged_months", [staged(1, dec=5.0)]).write.parquet(
        staged_path
    )
    assert command("merge", staged_path, "--dry-run") == (cli.OK, [["update", "1"]])
    assert collect_sorted_rows(table.read(), "ind_dec") == [(1.0,)]
    _, alerts = command("follow", "alerts", staged_path, str(tmp_path / "job"))
    assert [row[:2] for row in alerts] == [["1", "DEC"]]
    assert command("merge", staged_path)[0] == cli.OK
    assert collect_sorted_rows(table.read(), "ind_dec") == [(5.0,)]


def test_example_settings_match_defaults():
    example = read_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
    assert example == Settings(example.paths, example.feed)


def test_unknown_setting_raises_value_error(settings_file):
    settings_file.write_text(settings_file.read_text() + "year_rang = [1, 2]\n")
    with pytest.raises(ValueError, match="year_rang"):
        read_settings(str(settings_file))
