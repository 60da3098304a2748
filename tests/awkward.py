"""Synthetic edge-case extracts: hot keys, ties, unusual names and deliberately malformed text."""

import json
import random
from itertools import count

from tests.support import CSV_HEADER, make_timestamp, make_fact, staged
from voltledger.schema import INDICATOR_COLUMNS, RAW_COLUMNS, RAW_FIELDS

DISTRIBUTOR_NAMES = [
    "ALFA",
    "alfa",
    "ALFA  ",
    "\xa0ALFA",
    "007",
    "",
    "  ",
    "A/B=C 100%",
    "FORÇA [1]*",
    "__HIVE_DEFAULT_PARTITION__",
    "wave~",
]
# These two names sort differently in UTF-16 order and code point order.
UNICODE_NAMES = ["\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "\N{ELECTRIC PLUG}"]
SET_NAMES = [
    "Centro",
    " centro\t",
    "São José",
    "",
    'Linha "B"; ramal',
    "#1, sul\\",
    "NA",
]
EDGE_CASE_YEARS = ["2024", "2020.0", " 2020", "2020.5", "2020,0", "s/d", None]
VALID_VALUES = ["1,5", "1.50", ",25", "0", "2", " 3,75 ", "1e1", "7,5E-01"]
INVALID_VALUES = ["1.234,5", "NaN", "inf", "2d", "1e999", "", "-", None]


def make_edge_case_extracts(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every extract. The inbox files and paginated API feed pass validation."""
    rng = random.Random(seed)
    facts = _make_fact_rows(rng)
    return {
        "set_months": facts,
        "staged_months": _make_staged_rows(rng, facts),
        "selections": _make_selection_rows(rng),
        "raw_readings": _readings(rng),
        "inbox_files": _make_inbox_files(rng),
        "api_pages": _make_page_responses(rng),
    }


def make_invalid_extracts() -> dict[str, list[dict]]:
    """Generate edge-case extracts from another seed, plus one file whose year fails validation."""
    extracts = make_edge_case_extracts(seed=8)
    content = f"{CSV_HEADER}\nALFA;1;1;Centro;1999;1;DEC;1".encode()
    invalid_file = {
        "file_name": "old.csv",
        "modified_at": make_timestamp(0),
        "file_bytes": content,
    }
    return {**extracts, "inbox_files": [*extracts["inbox_files"], invalid_file]}


def _figures(rng: random.Random, month: int) -> dict[str, float]:
    outlier_factor = 20 if rng.random() < 0.04 else 1
    dec = rng.choice([0, 0.5, 1, 1.5]) * outlier_factor + (month in (1, 2))
    return dict(zip(INDICATOR_COLUMNS, (dec, rng.randrange(3) / 4, 0.0, 0.0)))


def _make_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    distributors = ["ALFA"] * 25 + DISTRIBUTOR_NAMES + UNICODE_NAMES
    for set_id, distributor in enumerate(distributors):
        start_index = rng.randrange(12)
        constant_value = rng.choice([None, None, None, 0.0, 0.1])
        set_name = rng.choice(SET_NAMES)
        for index in range(
            start_index, start_index + rng.choice([1, 23, 24, 50, 50, 50, 50])
        ):
            if index in (20, 21) or rng.random() < 0.05:
                continue
            if rng.random() < 0.05:
                set_name = rng.choice(
                    [*SET_NAMES, *UNICODE_NAMES, "two\nlines", "cr\r\nlf", '""']
                )
            month = index % 12 + 1
            constant_indicators = dict.fromkeys(INDICATOR_COLUMNS, constant_value)
            indicators = (
                _figures(rng, month) if constant_value is None else constant_indicators
            )
            attributes = {
                "distributor": distributor,
                "tax_id": f"0{len(distributor)}",
                "set_name": set_name,
            }
            rows.append(
                make_fact(
                    str(set_id), 2019 + index // 12, month, **attributes, **indicators
                )
            )
    rows += [
        make_fact(
            "shared",
            2020 + index // 12,
            index % 12 + 1,
            2.0,
            distributor=distributor,
            tax_id=distributor,
        )
        for distributor in DISTRIBUTOR_NAMES[:3]
        for index in range(9, 15)
        if distributor == "ALFA" or index % 3
    ]
    rows += [
        make_fact("1", 2020, month, 9.0, ind_dic=1.0, distributor="007")
        for month in (0, 13)
    ]
    return [*rows, make_fact("lone", 2025, 13, distributor="UNDATED", tax_id="lone")]


def _make_staged_rows(rng: random.Random, facts: list[dict]) -> list[dict]:
    invalid_updates = [
        {"distributor": None},
        {"ref_year": None},
        {"ref_year": 2026},
        {"ind_fec": -1.0},
    ]
    updates = [
        {},
        {"ind_dec": 50.0},
        {"ind_dec": None},
        {"tax_id": "9"},
        {"set_name": "Nova"},
    ]
    updates += [
        {"ref_year": 2024},
        {"ref_month": 13},
        {"distributor": "NEW", "ind_fic": 3.0},
    ]
    rows = []
    for staged_id in range(300):
        base_row = facts[0] if staged_id % 3 == 0 else rng.choice(facts)
        overrides = (
            rng.choice(invalid_updates) if rng.random() < 0.04 else rng.choice(updates)
        )
        load_id = rng.randrange(40)
        load_metadata = staged(
            staged_id, load_id * 7 % 23 / 3, load_id, rng.choice(["csv", "api"])
        )
        rows += [{**load_metadata, **base_row, **overrides}] * rng.choice([1, 1, 1, 2])
    return rows + [rows[1]] * 150


def _make_selection_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "selection_id": selection_id,
            "selected_at": make_timestamp(selection_id),
            "distributor": rng.choice(
                ["ALFA"] * 8 + [*DISTRIBUTOR_NAMES, "UNDATED", "nobody", None]
            ),
            "indicator_code": rng.choice(
                ["DEC", "DEC", "FEC", "DIC", "FIC", "dec", "", None]
            ),
            "ref_year": rng.choice([2019, 2021, 1990, None]),
            "what_if_value": rng.choice([0.0, -0.0, -1.0, 0.1, 0.5, 1.2, 1e300, None]),
        }
        for selection_id in range(200)
    ]
    return rows + rows[:20]


def _make_raw_fields(rng: random.Random, publishable: bool) -> list[str | None]:
    invalid_years, negative_values = (
        ([], []) if publishable else (["1999", "20244"], ["-1,5", "-4"])
    )
    field_choices = [
        ["ALFA"] * 20 + [*DISTRIBUTOR_NAMES, None],
        ["0111"] * 8 + ["111", "222", None],
        ["1"] * 6 + ["01", " 1\xa0", "2", "3", " ", None],
        SET_NAMES * 3 + [None],
        ["2020"] * 12 + EDGE_CASE_YEARS + invalid_years,
        ["1", "2"] * 8 + ["01", "2.0", "0", "13", "jan", "99999999999", None],
        ["DEC", "FEC"] * 6 + ["DIC", "dec", "FEC ", "QtdUC", "a.b`c", None],
        VALID_VALUES * 4 + INVALID_VALUES + negative_values * 2,
    ]
    return [rng.choice(options) for options in field_choices]


def _readings(rng: random.Random) -> list[dict]:
    duplicate_fields = ["ALFA", "0111", "1", "Centro", "2024", "1", "DEC", "1,5"]
    return [
        {
            "reading_id": reading_id,
            "feed": rng.choice(["csv", "api"]),
            "received_at": make_timestamp(
                rng.randrange(12) * 10 + rng.choice([0, 0, 0.01])
            ),
            **dict(
                zip(
                    RAW_COLUMNS,
                    (
                        _make_raw_fields(rng, False)
                        if reading_id % 3
                        else duplicate_fields
                    ),
                )
            ),
        }
        for reading_id in rng.sample(range(5000), 1200)
    ]


def _make_inbox_files(rng: random.Random) -> list[dict]:
    def format_field(text: str | None) -> str:
        if text and (";" in text or '"' in text or rng.random() < 0.1):
            return '"' + text.replace('"', '""') + '"'
        return text or rng.choice(["", "NULL", '"N/A"', '""'])

    def make_csv(n_lines: int, columns: list[str], line_sep: str = "\n") -> str:
        records = [
            dict(zip(RAW_FIELDS, _make_raw_fields(rng, True))) for _ in range(n_lines)
        ]
        lines = [
            ";".join(format_field(record.get(name, "x")) for name in columns)
            for record in records
        ]
        return line_sep.join(
            [";".join(columns), *lines, "", "ALFA;111", ";".join(columns)]
        )

    default_columns = list(RAW_FIELDS)
    texts = {
        "big.csv": make_csv(300, default_columns) + "\n",
        "_first (1)+50%.csv": "\r\n\r\n" + make_csv(40, default_columns[::-1], "\r\n"),
        "10:30 [é] {a,b}*.csv": make_csv(40, ["Lote", *default_columns, "SigAgente"]),
        "no_tax_id.csv": make_csv(10, default_columns[:1] + default_columns[2:]),
        "too_wide.csv": make_csv(10, default_columns) + "\n" + ";" * 8,
        "header_only.csv": CSV_HEADER,
        "blank.csv": "\n\r\n",
        "nothing.csv": "",
        **{
            name: make_csv(5, default_columns)
            for name in ("a.CSV", "a.csv.bak", ".a.csv", "year=1/a.csv")
        },
    }
    files = {name: text.encode("latin-1") for name, text in texts.items()}
    files["utf8.csv"] = make_csv(30, default_columns).encode("utf-8")
    files["utf8_marked.csv"] = make_csv(5, default_columns).encode("utf-8-sig")
    return [
        {"file_name": name, "modified_at": make_timestamp(0), "file_bytes": data}
        for name, data in files.items()
    ]


def _make_page_responses(rng: random.Random) -> list[dict]:
    response_ids = count()

    def make_response(
        resource_id: str, offset: int, body: str | None, status: int | None = 200
    ) -> dict:
        return {
            "response_id": next(response_ids),
            "resource_id": resource_id,
            "page_offset": offset,
            "fetched_at": make_timestamp(0),
            "http_status": status,
            "response_body": body,
        }

    def make_page(n_records: int) -> str:
        records = [
            dict(zip(RAW_FIELDS, _make_raw_fields(rng, True))) for _ in range(n_records)
        ]
        for record in records[::3]:
            record["AnoIndice"] = 2020
            del record[rng.choice(list(RAW_FIELDS))]
        return json.dumps({"success": True, "result": {"records": records}})

    page_spans = {
        "whole": [(30, 40), (0, 30), (0, 30), (20, 70), (90, 60), (150, 0), (40, 0)],
        "holed": [(0, 20), (25, 10), (30, 10), (60, 5), (65, 0)],
        "headless": [(5, 5)],
        "unfinished": [(0, 15)],
        "vacant": [(0, 0)],
    }
    successful = [
        make_response(name, offset, make_page(n))
        for name in page_spans
        for offset, n in page_spans[name]
    ]
    invalid_bodies = [
        None,
        "<html>",
        make_page(3)[:-9],
        make_page(3) + "}",
        '{"result": {"records": {}}}',
        "[]",
        "",
    ]
    failed = [
        make_response(rng.choice(["holed", "down"]), 20, body)
        for body in invalid_bodies
    ]
    return [
        *successful,
        *failed,
        make_response("holed", 20, make_page(5), 503),
        make_response("down", 0, make_page(5), None),
    ]
