"""Small synthetic test tables covering nulls, duplicates, ties and boundary values."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tallyhouse.sources import tables

FIRST_RUN = datetime(2024, 2, 1, 8)
HOUR = timedelta(hours=1)

RUNS = [
    (
        FIRST_RUN,
        datetime(2024, 2, 1, 8, 9, 51, 999999),
        120,
        "board,audit",
        "store_a",
        "reports/",
        "processed/",
    ),
    (
        FIRST_RUN + HOUR,
        datetime(2024, 2, 1, 9, 1),
        150,
        "board, audit,,board",
        "store_a",
        "reports/",
        "processed/",
    ),
    (
        FIRST_RUN + 2 * HOUR,
        datetime(2024, 2, 1, 10, 1),
        150,
        "board",
        "store_a",
        "reports/",
        "processed/",
    ),
    (
        datetime(2024, 3, 1, 8),
        datetime(2024, 3, 1, 8, 2),
        250,
        None,
        "store_b",
        "out/monthly_",
        "done/",
    ),
    (datetime(2024, 6, 1, 12), datetime(2024, 6, 2, 0, 2), 50, "", "store_b", "", ""),
]

CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    " \t\r\n\n",
    "page,views",
    "a,a,,a.1\n",
    "page,views\nhome,50\ncart,70\nhome,20\n,99\nNA,98\nhelp,0\nfaq,30\n",
    '\ufeff\r\n"key, quoted",value\r\n"two\r\n\r\nlines", 7\r\n"say ""hi""",+7\r\n \t\r\nback\\slash,7.0e+00\r\n"",7',
    'k,v\n00042,.5\n"NA",3\n k,1,204\nk ,"1,204"\nK,12%\nd,7d\nshort\nnegative,-1\nhuge,1e999\ntab,\t5\npoint,5.\n',
    "k,v\nbig,9007199254740993\npadded,+0042\n[],-0\nemoji 🌿,1E2\nｚ,1E2\n",
    "k,v,\nx,1,\n",
    "only\n1\n",
    '""\n""\n',
    ",\n,\n",
    "visits,rate,gap,note\n10,0.5,,n/a \n99,0.9,1,x\n",
    "rate,visits,visits,visits.1\n0,-007,3,4,beyond\n",
    "visits,rate\n0\n",
    "k,v\n" + "x" * 20_000 + ",1\n" + '"' + 'y""' * 20_000 + '",2\n',
]

# Values on both sides of each truncation threshold.
VALUES_BY_SCENARIO = {
    "under_cap": [5] * 999,
    "not_heavy": [100] * 1200,
    "capped": [1] * 50 + [200] * 1000,
    "just_light": [120] * 1000,
    "emptied": [120] * 1001,
    "uncapped": [150] * 1001 + [149.99, 60, 300],
}

INVALID_FILE_NAMES = [
    "notes.txt",
    "Notes.txt",
    "_READY",
    ".hidden",
    "..",
    "",
    "with space é.csv.gz",
    "100%25/a:b\\c\n",
    "ü" * 300,
    "default-analytics-all-pages-mom-counts-20240101-20240131.csv",
    "default-co-analytics-all-pages-mom-counts-20240101-20240131.csv",
    "acme-co-analytics-all-pages-mom-counts-20240101-20240131.csv",
    "acme-analytics-all-pages-mom-counts-20240101-20240131.csv.bak",
    "acme-analytics-all-pages-mom-counts-20240101-20240131.csv\n",
    "acme-analytics-all-pages-mom-counts-20240101-20240131_csv",
    "acme-analytics-all-pages-wow-counts-20240101-20240131.csv",
    "acme-analytics-all-pages-mom-trend-20240101-20240131.csv",
    "acme-analytics-all-pages-mom-counts-2024010١-20240131.csv",
]


def build_feed_file_name(
    report,
    file_format="key_value",
    advertiser="acme",
    audience="all",
    start="20240101",
    end="20240131",
):
    return f"{advertiser}-analytics-{audience}-{report}-mom-{file_format}-{start}-{end}.csv"


def _generate_feed_files(rng: random.Random) -> list[tuple]:
    arrival_times = [
        FIRST_RUN - 900 * HOUR,
        FIRST_RUN,
        FIRST_RUN + timedelta(microseconds=1),
        datetime(2024, 2, 1, 12),
        datetime(2024, 2, 1, 12, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 1, 1),
    ]
    uploads = [
        (name, rng.choice(arrival_times), rng.choice(CSV_TEXTS))
        for name in INVALID_FILE_NAMES * 2
    ]
    for i, text in enumerate(CSV_TEXTS):
        for file_format in ("key_value", "counts", "counts_v2"):
            uploads.append(
                (
                    build_feed_file_name(f"r{i}", file_format, audience=file_format),
                    FIRST_RUN,
                    text,
                )
            )
    for report, values in VALUES_BY_SCENARIO.items():
        text = "k,v\n" + "".join(
            f"key{i % 990},{value}\n" for i, value in enumerate(values)
        )
        uploads += [
            (build_feed_file_name(report), arrival_time, text)
            for arrival_time in (arrival_times[1], arrival_times[5])
        ]
    uploads += [
        (
            build_feed_file_name("resent"),
            rng.choice(arrival_times[:2]),
            f"k,v\nx,{i % 3}",
        )
        for i in range(40)
    ]
    for _ in range(400):
        name = build_feed_file_name(
            rng.choice(["accounts", "accounts!"]),
            rng.choice(["key_value", "counts", "counts", "other"]),
            rng.choice(["acme", "Default", "", "../é"]),
            rng.choice(["all", "all new"]),
            rng.choice(["20240101", "20240115"]),
            rng.choice(
                ["20240131", "20240229", "20240230", "20240315", "20240331", "20240531"]
            ),
        )
        uploads.append((name, rng.choice(arrival_times), rng.choice(CSV_TEXTS[:-1])))
    rng.shuffle(uploads)
    return [(i * 3 - 50, *upload) for i, upload in enumerate(uploads)]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    keys = [None, "", "home", "Home", "home ", 'a"b\n', "ｚ", "🌿", "k" * 3000]
    values = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        -3.0,
        0.1,
        0.2,
        0.3,
        1.0,
        1.0,
        100.0,
        150.0,
        1e9,
    ]
    end_dates = [
        date(2023, 12, 31),
        date(2024, 1, 15),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 4, 30),
    ]
    rows = [
        (
            "acme",
            "all",
            report,
            date(2024, 1, 31),
            f"key{i % 1100}" if i % 50 else "again",
            float(value),
        )
        for report, scenario_values in VALUES_BY_SCENARIO.items()
        for i, value in enumerate(scenario_values)
    ]
    choices = (
        ["acme", "zenith", ""],
        ["all", "new"],
        ["pages", "capped"],
        end_dates,
        keys,
        values,
    )
    rows += [row for row in (tuple(map(rng.choice, choices)) for _ in range(900))]
    rows += [
        ("idle", "all", "nothing", end_dates[0], None, 5.0),
        ("flat", "all", "constant", end_dates[0], "x", 7.0),
    ]
    rng.shuffle(rows)
    return [
        (i * 2 - 99, *row, FIRST_RUN + rng.randrange(999) * HOUR)
        for i, row in enumerate(rows)
    ]


TEXTS = [
    None,
    "",
    " \t… — ",
    "The cat, the HAT!",
    "don't stop_me 42",
    "Café caf 日本 cafe\u0301",
    "ΟΔΟΣ οδος ΣΑΣ. İstanbul STRAẞE",
    "x² ½ 𠀐𠀑 ｚ🌿ｚ a\u00a0b\u200bc soft\u00adhyphen",
    "Привет привет, мир",
    " ".join(f"w{i % 130}" for i in range(3000)),
]


def _generate_boundary_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, rng.randrange(1, 9), 1) - timedelta(
        microseconds=rng.randrange(2)
    )


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    lines = [(rng.choice([-1, 0, 1, 1, 1, 7]), rng.choice(TEXTS)) for _ in range(90)]
    lines += [(8, None), (8, "?!"), (9, "solitary words the")]
    return [
        (book_id, i, text, _generate_boundary_timestamp(rng))
        for i, (book_id, text) in enumerate(lines)
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    documents = [
        (rng.choice(TEXTS), rng.choice(["en", "en", "EN", "", None])) for _ in range(90)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*documents, ("same size", "xx"), ("two words", "xx")]
        )
    ]


def _generate_passengers(rng: random.Random) -> list[tuple]:
    choices = (
        ["Aurora", "Aurora", "aurora", "", None],
        [0, 0, 1, 1, None, 2, -1],
        [1, 2, 3, 3, None, 0],
        ["male", "male", "female", "female", "Male", " ", "", "child", None],
        [
            None,
            nan,
            inf,
            -inf,
            -1.0,
            0.0,
            0.5,
            11.99,
            12.0,
            22.0,
            22.0,
            30.5,
            41.0,
            63.0,
            118.0,
        ],
        [0, 0, 1, -1, None, 2**31 - 1],
        [0, 0, 1, 2, None],
        [None, nan, 0.0, 7.25, 512.0, inf],
        [None, None, "", "C85"],
        ["S", "S", "C", "Q", None, "s", " S", ""],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(900)]
    rows += [("Lost", 0, 9, "unknown", None, 0, 0, None, None, None)] * 2
    rows += [("Lost", 0, 8, "twin", 40.0, 1, 0, 1.0, "", "X")] * 2
    ids = rng.sample(range(-500, 5000), len(rows))
    return [
        (row_id, *row, _generate_boundary_timestamp(rng))
        for row_id, row in zip(ids, rows)
    ]


PASSENGER_CSV_TEXTS = [
    None,
    "Survived,Pclass",
    "Survived,Pclass,Name,Sex,Age,SibSp,Parch,Fare,Cabin,Embarked\n"
    '0,3,"Vram, Flubir",male,30,0,0,8.5,,S\n1,1,"Dwei ""Dee"", Jo",female,40,1,0,71,C85,C\n'
    "1,3,Ola,male,11.5,1,2,9,N/A,S\n0,2,Pim,female,12,0,1,9,,Q\n0,3,Ker,male,,0,0,9,,Q\n"
    "1,1,Lun,female,60,0,0,9,,\n,2,Tib,male,0.5,,1,9,,C\n",
    "\ufeffEmbarked,Age,Extra,Age,Survived,Pclass,Sex\r\n\r\nS,1e1,x,99,1.0,+2, male\r\nX,old,x,99,2,2147483648,\r\n"
    'Embarked,Age,Extra,Age,Survived,Pclass,Sex\r\n"Q", 7 ,,,1.5,-2147483648,female,more\r\nC\r\ns,inf,,,1,4,female',
    'age,Name\n5,"two\nlines"\n',
]


def _generate_observations(rng: random.Random) -> list[tuple]:
    samples = {
        "bell": [rng.gauss(0, 1) for _ in range(300)],
        "two peaks": [rng.gauss(rng.choice([-2, 3]), 0.5) for _ in range(200)],
        "Bell": [round(rng.gauss(0, 1), 1) for _ in range(150)] + [-0.0, 0.0, 400.0],
        "narrow": [rng.gauss(5, 1e-4) for _ in range(15)],
        "wide": [rng.gauss(0, 5000) for _ in range(18)],
        "": [-1.0, 0.0, 1.0],
        "pair": [1.0, 4.0],
        "constant": [0.1] * 30,
        "single": [5.0],
        "unusable": [],
        None: [1.0, 2.0, 2.0],
    }
    invalid_readings = [None, nan, inf, -inf]
    points = [
        (series, reading)
        for series, readings in samples.items()
        for reading in readings + invalid_readings
    ]
    rng.shuffle(points)
    rows = [
        (i, *point, _generate_boundary_timestamp(rng) if i % 19 else None)
        for i, point in enumerate(points)
    ]
    return rows + rng.choices(rows, k=60)


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    return {
        tables.FEED_FILES: _generate_feed_files(rng),
        tables.FEED_RUNS: RUNS,
        tables.FEED_ROWS: _generate_feed_rows(rng),
        tables.BOOK_LINES: _generate_book_lines(rng),
        tables.DOCUMENTS: _generate_documents(rng),
        tables.PASSENGERS: _generate_passengers(rng),
        tables.PASSENGER_FILES: [
            (i, "list.csv", text) for i, text in enumerate(PASSENGER_CSV_TEXTS * 2)
        ],
        tables.OBSERVATIONS: _generate_observations(rng),
    }
