"""Synthetic input tables for the tests, covering valid edge cases and malformed text."""

import json
import random
from datetime import timedelta
from pathlib import Path

from carbonpanel.vocabulary import CO2_PER_CAPITA, INDICATOR_CODES, POPULATION
from tests.support import (
    EMISSION_HEADER,
    INF,
    BASE_TIMESTAMP,
    NAN,
    add_rows,
    make_observation,
    response,
    uploads,
)

EDGE_CASE_COUNTRIES = [
    None,
    "",
    " ",
    "NA",
    "aaa",
    " AAA",
    "Name, The",
    'Old "Shore"',
    "#1",
    "Łę",
    "back\\slash",
    "😀",
    "Ａ",
]
EDGE_CASE_NUMBERS = [
    "..",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1e999",
    "1,234.5",
    " ",
    "\t3",
    " 12 ",
    "+.5",
    "5.",
    "-1E2",
    "0",
    "",
]
COUNTRIES = [f"{letter * 3}{suffix}" for letter in "ABCDEF" for suffix in ("", "-1")]
YEARS = (2019, 2020, 2021, 2023, 2024, 2025)

MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "null",
    "17",
    "<html>closed</html>",
    '{"error": "no"}',
    '[{"page": 1}, [{"countryiso3code": "AAA", "value": 1}',
    '[{}, [{"countryiso3code": "ZZZ", "value": 1}]] trailing',
    '[{}, [{"countryiso3code": "ZZZ", "value": 1}]][]',
    '[{}, [{"countryiso3code": "ZZZ", "value": 1}]]]',
    '[{}, [{"countryiso3code": "ZZZ", "value": 1}]], 5',
    "[{}, [{'countryiso3code': 'ZZZ', 'value': 1}]]",
    '"[{}, []]"',
    '[{}, "[]"]',
    "[{}, null]",
    "[]",
    " \n[{},\n[]]\n",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    names = ["Name, The", "Twin", "Twin", None]
    country_rows = [
        (
            code,
            rng.choice(names[1:]) if index else names[0],
            rng.choice(["North", "South", "unknown", None]),
            level,
        )
        for index, (code, level) in enumerate(
            zip([*COUNTRIES[:-3], "NA", "", "UNUSED"], ["low", "high", None] * 4)
        )
    ]
    return add_rows(
        data_dir,
        api_responses=_make_responses(rng),
        indicator_obs=_make_observations(rng),
        emission_rows=_make_reports(rng),
        countries=country_rows,
        **_make_uploads(rng),
    )


def _random_country(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices([["AAA"], COUNTRIES, EDGE_CASE_COUNTRIES], [3, 6, 1])[0]
    )


def _random_timestamp(rng: random.Random):
    return BASE_TIMESTAMP + timedelta(
        days=rng.choice([0, 91, 366]), minutes=rng.choice([-1, 0, 20, 60])
    )


def _random_double(rng: random.Random) -> float | None:
    """Return mostly small whole numbers, so that sums are exact and ties are common."""
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, -3.0])
        if rng.random() < 0.15
        else float(rng.randint(1, 9))
    )


def _make_responses(rng: random.Random) -> list[tuple]:
    def random_value():
        return (
            rng.choice([None, True, [1], {"a": 1}, *EDGE_CASE_NUMBERS])
            if rng.random() < 0.3
            else rng.randint(0, 400) / 4
        )

    def random_api_country():
        return "two\nlines" if rng.random() < 0.02 else _random_country(rng)

    keys = [
        "co2",
        "total",
        "energy",
        "ch4",
        "CO2",
        "PM2.5",
        "Black Carbon",
        "country",
        "year",
        "",
        'a,"b"',
        "a`b",
    ]
    payloads = []
    for _ in range(60):
        pagination = {
            "page": rng.choice([0, 1, 1, 2, 3, 70, None]),
            "pages": rng.choice([1, 2, 3, 1.5, 70]),
        }
        records = [
            {
                "countryiso3code": random_api_country(),
                "value": random_value(),
                "date": "1999",
            }
            for _ in range(8)
        ]
        code = rng.choice(
            [*INDICATOR_CODES[:3], POPULATION.lower(), CO2_PER_CAPITA, None]
        )
        payloads.append(
            (
                "indicators",
                code,
                json.dumps([pagination, [*records, {}]], indent=rng.choice([None, 1])),
            )
        )
    for _ in range(40):
        records = [
            {
                "country": random_api_country(),
                "emissions": {key: random_value() for key in rng.sample(keys, 3)},
            }
            for _ in range(5)
        ]
        records += [
            {"country": "EEE", "emissions": None},
            {"country": "NIL", "emissions": {"co2": None}},
        ]
        records += [{"emissions": {}}]
        payloads.append(
            (
                "emissions",
                rng.choice(["AAA,BBB,,BBB", "NIL, AAA,LOST", "", None]),
                json.dumps(records),
            )
        )
    nested = {"region": {"id": "R"}}
    payloads += [
        (
            "wb_countries",
            None,
            json.dumps([{}, [{"id": "AAA", **nested}, nested, {"id": ""}]]),
        ),
        (
            "ct_countries",
            None,
            json.dumps(
                [{"alpha3": code} for code in ("AAA", "AAA", None, "aaa", "NEW")]
            ),
        ),
        ("weather", "AAA", "[]"),
    ]
    rows = [
        response(
            rng.randrange(-(2**62), 2**62),
            *payload,
            year=rng.choice([2020, 2020, 2021, 2021, 2022, None]),
            status=(
                rng.choice([200] * 12 + [404, 429, 500, None]) if payload[1] else 200
            ),
            run=rng.choice([1, 2]),
            at=_random_timestamp(rng),
        )
        for payload in payloads
    ]
    for source in ("indicators", "emissions", "wb_countries"):
        rows += [
            response(len(rows) + index, source, POPULATION, body)
            for index, body in enumerate(MALFORMED_BODIES)
        ]
    for run_id, (total_pages, fetched_pages) in enumerate(
        [(64, range(1, 65)), (65, range(1, 65)), (200, [*range(1, 65), 129])], 10
    ):
        bodies = (
            json.dumps([{"page": page, "pages": total_pages}, []])
            for page in fetched_pages
        )
        rows += [
            response(len(rows) + index, "indicators", POPULATION, body, run=run_id)
            for index, body in enumerate(bodies)
        ]
    return rows


def _make_uploads(rng: random.Random) -> dict[str, list]:
    def make_field(column: str) -> str:
        if column.strip().lower() == "country":
            text = _random_country(rng) or ""
        elif column.lower() == "year":
            text = rng.choice(
                ["2020", "2021", "2021.0", "2021.5", "FY2021", "", "-1", "10000"]
            )
        else:
            text = (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.25
                else str(rng.randint(-2, 9) / 2)
            )
        needs_quotes = "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_csv(header: str) -> str:
        columns = [*header.split(","), "surplus"]
        lines = [
            ",".join(map(make_field, columns[: rng.choice([-1] * 8 + [2, None])]))
            for _ in range(25)
        ]
        long_quoted_line = 'AAA,"' + 'a long remark, with ""quotes"" ' * 800 + '"'
        return "\n".join(
            [header, *lines, lines[0], "", "   ", ",", '""', long_quoted_line]
        )

    tables = uploads(
        (
            "indicators",
            "in.v1/a_2020.csv",
            make_csv("country,SP.POP.TOTL,EN.ATM.CO2E.PC"),
        ),
        ("emissions", "em/e_2020.csv", make_csv(EMISSION_HEADER)),
        (
            "emissions",
            "em/e_2021.csv",
            make_csv("year," + EMISSION_HEADER.upper() + ",PM2.5,coverage"),
        ),
        ("emissions", "em/e_2025.csv", make_csv(EMISSION_HEADER)),
        (
            "indicators",
            "in.v1/a_2020.csv",
            make_csv(
                'Year,\tCountry ,"EN.ATM.CO2E.PC",SP_POP_TOTL,ÉCART  Type,Coverage'
            ),
        ),
        (
            "indicators",
            "in.v1/b_2020.csv.gz",
            make_csv("country,total,total_emissions,path,file_year,amounts,it's,b`t"),
        ),
        ("indicators", "odd [*] %41=x/2021.csv", make_csv("SI.POV.GINI,country")),
        ("indicators", "only_2025.csv", make_csv("country")),
        ("indicators", "twice_2019.csv", make_csv("country,SP.POP.TOTL,sp pop totl")),
        ("indicators", "blank_2019.csv", make_csv("country,,x")),
        ("indicators", "year_2019/data2019.csv", make_csv("country,x")),
        ("indicators", "a.v2_2019.csv", make_csv("country,x")),
        ("indicators", "nothing_2018.csv", None),
        ("indicators", "spaces_2018.csv", "  \nAAA"),
        ("indicators", "header_only_2017.csv", "country,x"),
        ("emissions", "em/e_2020.csv", make_csv("year,co2")),
        ("emissions", "em/e_2020.csv", make_csv("country,co2")),
        ("emissions", "em/e_2020.csv", make_csv(EMISSION_HEADER + ",f_gases")),
        (
            "emissions",
            "em/late_2020.v2.csv",
            make_csv("total,energy,country,co2,ch4,n2o,co2e 100yr,co2e.20yr"),
        ),
        ("emissions", "em/e_2025.csv", EMISSION_HEADER),
        (
            "emissions",
            "em/partial_2022.csv",
            make_csv("country,total,path,file_year,measure,amount"),
        ),
        ("emissions", "em/late_2025.csv", make_csv(EMISSION_HEADER)),
        ("emissions", "em/header_only_2017.csv", EMISSION_HEADER),
        ("weather", "w_2020.csv", make_csv("country,rain")),
    )
    tables["csv_lines"].append((1, 999, "AAA,a line without an upload"))
    rng.shuffle(tables["csv_lines"])
    return tables


def _make_observations(rng: random.Random) -> list[tuple]:
    metrics = [
        *INDICATOR_CODES,
        *INDICATOR_CODES[:2],
        CO2_PER_CAPITA,
        POPULATION.lower(),
    ]
    rows = [
        make_observation(
            seq,
            _random_country(rng),
            rng.choice((2015, *YEARS)),
            rng.choice(metrics),
            _random_double(rng),
            _random_timestamp(rng),
        )
        for seq in rng.sample(range(-(2**61), 2**61), 1500)
    ]
    return [
        *rows,
        *rng.choices(rows, k=150),
        make_observation(0, None, 1990, "OTHER", None),
    ]


def _make_reports(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _random_country(rng),
            rng.choice(YEARS),
            *(_random_double(rng) for _ in range(7)),
            _random_timestamp(rng),
        )
        for _ in range(300)
    ]
    flat_series = [
        (
            "FLAT",
            year,
            None,
            None,
            None,
            None,
            None,
            4.0 + (year == 2021),
            0.0,
            BASE_TIMESTAMP,
        )
        for year in YEARS
    ]
    step_series = [
        ("STEP", year, *[None] * 5, 2.0 if year < 2022 else 8.0, 0.0, BASE_TIMESTAMP)
        for year in range(2019, 2025)
    ]
    return [
        *rows,
        *rng.choices(rows, k=40),
        *flat_series,
        *step_series,
        ("AAA", 2030, *[NAN] * 7, BASE_TIMESTAMP),
    ]
