"""Small input tables dominated by edge cases, ties, duplicates and hot keys.

All values are synthetic, and the malformed ones are intentional.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.tables import to_sas_date, format_port_label, make_temperature_reading

MALFORMED_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "NaN",
    " nan ",
    "ANNULLED",
    "1e3",
    ".5",
    "7,0",
    "٧",
    "7\n",
    "\t7",
]
INTEGER_EDGE_CASES = [
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "-0",
    "+007.",
]
PORTS = [
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "KKK",
    "XXX",
    "R1",
    "C1",
    "ZZZ",
    "aaa",
]
TEXT_EDGE_CASES = [
    None,
    "",
    " AAA",
    "AAA ",
    "ELEVEN CHARS",
    "ten chars ",
    "é😀",
    "Ａ",
    'a,"b"\nc\\',
]

SITES = [
    ("United States", "Portland", "45.50N", "122.60W"),
    ("United States", "Portland", "43.60N", "70.20W"),
    ("United States", "Portland", "45.5N", " 122.6W "),
    ("United States", "Winston-Salem", "36.10N", "80.20W"),
    ("United States", "WINSTON SALEM", "36.90N", "80.20W"),
    ("United States", "Évry", "37.70N", "80.20W"),
    ("United States", "Adak", "51.80N", "179.90W"),
    ("United States", "Adak", "51.80N", "179.80E"),
    ("United States", "", "10N", "180W"),
    ("Ísland", "Vík", "10N", "180E"),
    ("Pole", "South", "90S", "0E"),
    ("Pole", "South", "90.0S", "120W"),
    ("Cap", "Near", "89.6S", "60E"),
]

PORT_LINES = [
    format_port_label("AAA", "PORTLAND, OR   "),
    format_port_label("BBB", "PORTLAND, ME"),
    format_port_label("BBB", "PORTLAND, ME"),
    format_port_label("CCC", "ÉVRY, DC"),
    format_port_label("CCC", "ADAK, AK"),
    format_port_label("DDD", "WINSTON-SALEM, NC"),
    "   'EEE' = 'PORTLAND, OR'",
    format_port_label("FFF", "ADAK  "),
    format_port_label("GGG", "PORTLNAD, DOCK 2, TX"),
    format_port_label("HHH", "NOWHERE,\tTX = B"),
    format_port_label("KKK", "A, WY"),
    format_port_label("LLL", "ÈVRÏ😀, WY"),
    format_port_label("", "ADAK, AK"),
    format_port_label("XXX", "No PORT Code (XXX)"),
    *(format_port_label(f"C{i}", f"Collapsed (C{i + 1})") for i in range(1, 12)),
    format_port_label("C12", "Collapsed (AAA)"),
    format_port_label("C12", "Collapsed (ZZZ) (AAA)"),
    format_port_label("D1", "Collapsed ()"),
    format_port_label("D2", "Collapsed (GONE)"),
    format_port_label("D3", "Collapsed (open"),
    *(
        format_port_label(a, f"Collapsed ({b})")
        for a, b in [("R0", "R1"), ("R1", "R2"), ("R2", "R1")]
    ),
    format_port_label("S1", "Collapsed (S1)"),
    format_port_label("MMM", "ADAK, AK") + "\r",
    "stray line",
    "",
]

CSV_FILES = {
    "plain.csv": [
        ",cicid,i94mode,arrdate,i94port,visatype,occup",
        '0,1.0,1.0,20454.0,AAA,B2,"cook, ""chef"""',
        '1,x,,99999,"", B2 ,""""',
        "",
        ",cicid,i94mode,arrdate,i94port,visatype,occup",
        "2,3.0,1.0",
        "2,3.0,1.0,1,2,3,4,5",
        '3,4.0,1.0,20454.0,AAA,B2,"open',
        '4,5.0,1.0,20454.0,AAA,B"2,x',
        '5,6.0,1.0,20454.0,"AAA"x,B2,x',
        '6,7.0,1.0,20454.0,AAA,B2,"' + 'long, ""text"" ' * 3000 + '"',
        ",,,,,,",
    ],
    "shuffled.csv": [
        '"VisaType",CICID,cicid,İ94PORT',
        "F1,8,9,AAA",
        "F1,8,9,AAA",
        '"",,"",',
    ],
    "broken.csv": ['cicid,"occup', "1,2"],
    "blank.csv": ["", "one", "one,two"],
    "lonely.csv": ["cicid"],
}


def _record(rng: random.Random) -> dict:
    def add_noise(value, alternatives=MALFORMED_VALUES):
        return value if rng.random() < 0.85 else rng.choice(alternatives)

    def sample_skewed(hot_value, alternatives):
        return hot_value if rng.random() < 0.4 else rng.choice(alternatives)

    hot_date = date(2016, 2, 29)
    arrival_date = sample_skewed(
        hot_date, [date(2015, 12, 20) + timedelta(rng.randrange(390))]
    )
    departure_date = arrival_date + timedelta(
        rng.choice([-1, 0, 1, 2, 9, 30, 31, 179, 180, 400])
    )
    date_edge_cases = [
        *MALFORMED_VALUES,
        "-94962",
        "-94963",
        "87658",
        "87659",
        "4294967296",
    ]
    key = sample_skewed(
        "7.0", ["7", " 7.9 ", *(f"{rng.randrange(150)}.0" for _ in range(9))]
    )
    return {
        "cicid": add_noise(key, MALFORMED_VALUES + INTEGER_EDGE_CASES),
        "i94yr": add_noise(
            f"{arrival_date.year}.0", MALFORMED_VALUES + INTEGER_EDGE_CASES
        ),
        "i94mon": add_noise(f"{arrival_date.month}.0", [*MALFORMED_VALUES, "13"]),
        "i94cit": add_noise(rng.choice(["101", "102.0", "103"])),
        "i94res": add_noise(rng.choice(["101", "102.0", "103", "104"])),
        "i94port": add_noise(sample_skewed("AAA", PORTS), TEXT_EDGE_CASES),
        "arrdate": add_noise(to_sas_date(arrival_date), date_edge_cases),
        "i94mode": add_noise(rng.choice(["1.0", "1.0", "1", "+01.5", "3.0"])),
        "i94addr": add_noise(rng.choice(["OR", " or ", "ME", "DC"])),
        "depdate": add_noise(to_sas_date(departure_date), date_edge_cases),
        "i94bir": add_noise(
            rng.choice("-1 0 17 18 29 30 44 45 64 65 120 121".split()),
            INTEGER_EDGE_CASES,
        ),
        "i94visa": add_noise(rng.choice(["1.0", "2.0", "3", "4"])),
        "dtadfile": add_noise(
            f"{departure_date:%Y%m%d}",
            [*MALFORMED_VALUES, "20160230", " 20160229 ", "16991231"],
        ),
        "occup": rng.choice(TEXT_EDGE_CASES),
        "matflag": rng.choice(["M", "M", "m", None]),
        "biryear": add_noise("1986.0", MALFORMED_VALUES + INTEGER_EDGE_CASES),
        "dtaddto": add_noise(
            f"{arrival_date + timedelta(30):%m%d%Y}",
            [*MALFORMED_VALUES, "D/S", " D/S", "03312017"],
        ),
        "gender": rng.choice(["F", " m", "X", "U", None]),
        "insnum": sample_skewed(
            "Q1", [None, "q2", "Q", "Q2\n", *[f"Q{rng.randrange(200)}"] * 5]
        ),
        "airline": add_noise(rng.choice(["AB", " ab", "CD", "EF"])),
        "admnum": add_noise(
            sample_skewed("5.0", [str(rng.randrange(-3, 400))]),
            MALFORMED_VALUES + INTEGER_EDGE_CASES,
        ),
        "fltno": add_noise(rng.choice(["001", "1", "22"])),
        "visatype": add_noise(rng.choice(["B1", "B2", "F1"]), TEXT_EDGE_CASES),
    }


def _make_feed_messages(rng: random.Random, payloads: list[dict]) -> list[dict]:
    """Build feed messages whose timestamps tie or fall on or just past the jobs' time limits."""
    # The second timestamp is the start of a one-hour daylight saving gap in Sao Paulo.
    base_times = [
        datetime(2016, 3, 31, 18),
        datetime(2016, 10, 16),
        datetime(2017, 1, 1, 5, 59),
    ]
    hour_offsets = [0, 0, 6, 12, 19, 72, 96, 720, 726, 1440]
    messages = [
        payload
        | {
            "delivery_id": index * 7919 % 1000 - 20,
            "sent_at": rng.choice(base_times)
            + timedelta(
                hours=rng.choice(hour_offsets), microseconds=rng.choice([0, 0, 1])
            ),
        }
        for index, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=40) + [messages[0]] * (len(messages) // 2)
    rng.shuffle(messages)
    return messages


def _readings(rng: random.Random) -> list[dict]:
    temperature_edge_cases = [
        *MALFORMED_VALUES,
        "1.005",
        "-0.125",
        "1.2e+01",
        "5.",
        "999999.999",
        "1e6",
        "-1e-400",
        "80",
    ]
    rows = []
    for site_index, (country, city, latitude, longitude) in enumerate(SITES):
        for month in range(12 * 7):
            if (
                month > 40
                and rng.random() < 0.2
                or (site_index == 3 and month % 12 == 6)
            ):
                continue
            dt = f"{2009 + month // 12}-{month % 12 + 1:02d}-01"
            value = 3 * site_index - 12 - 9 * math.cos(month / 1.91) + rng.gauss(0, 1)
            rows.append(
                make_temperature_reading(
                    dt, f"{value:.3f}", city, latitude, longitude, country
                )
            )
    date_edge_cases = [None, "", "2015-02-30", " 2015-02-15 ", "2015-02-01 00:00"]
    date_edge_cases.append("1999-13-01 1999-02-01")
    edge_cases_by_field = {
        "dt": date_edge_cases,
        "averagetemperature": temperature_edge_cases,
        "city": [None, "Portland ", "Port Land", "x" * 51],
        "country": [None, "", "united states"],
        "latitude": [None, "45.50", "90.1N", "45.N"],
    }
    for row in rng.choices(rows, k=300):
        field = rng.choice(list(edge_cases_by_field))
        rows.append(row | {field: rng.choice(edge_cases_by_field[field])})
    rows += [
        make_temperature_reading("2001-02-01", None, "Nowhere"),
        make_temperature_reading("2001-02-01", "1", "Ab"),
    ]
    return rows + [rows[1]] * (len(rows) // 2)


def _make_port_editions() -> list[tuple]:
    valid_lines = [PORT_LINES[0], PORT_LINES[1], PORT_LINES[3], PORT_LINES[13]]
    editions = [
        [PORT_LINES[13]],
        valid_lines,
        PORT_LINES,
        [
            format_port_label("AAA", "ADAK, AK"),
            format_port_label("BBB", "Collapsed (AAA)"),
            "'NIL'",
        ],
        [
            *valid_lines,
            format_port_label("ABCD", "X, TX"),
            format_port_label("LNG", "Y" * 51),
            "'NIL'",
        ],
        valid_lines,
    ]
    edition_dates = [date(2016, month, 29) for month in (1, 2, 4, 6, 8, 10)]
    return [
        (day, line) for day, lines in zip(edition_dates, editions) for line in lines
    ]


def tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    change_kinds = ["N", "N", "N", "C", None, "D", "n", ""]
    changes = [
        _record(rng) | {"change_kind": rng.choice(change_kinds)} for _ in range(400)
    ]
    changes[0] |= {"change_kind": "N", "cicid": "999", "i94mode": "1", "i94port": "AAA"}
    readings = _readings(rng)
    revisions = [
        row | {"averagetemperature": rng.choice(["1.5", "-2.25", None])}
        for row in rng.choices(readings, k=150)
    ]
    revisions += [
        make_temperature_reading("2016-02-01", "3", "Newtown"),
        make_temperature_reading("2016-06-01", "20", "Portland"),
    ]
    csv_lines = [
        (name, line) for name, content in CSV_FILES.items() for line in content
    ]
    countries = [" 101 = 'ÍSLAND'", "102.0='POLE' ", "102 = 'A=B, D'OR'", "103 = ''"]
    countries += ["title", "", "9"]
    return {
        "arrival_records": [
            _record(rng) | {"row_no": i * 7919 % 2000 - 9} for i in range(900)
        ],
        "arrival_feed": _make_feed_messages(rng, changes),
        "arrival_files": [(i, name, line) for i, (name, line) in enumerate(csv_lines)][
            ::-1
        ],
        "temperature_readings": readings,
        "temperature_feed": _make_feed_messages(rng, revisions),
        "port_labels": [(line,) for line in PORT_LINES],
        "port_label_editions": _make_port_editions(),
        "country_labels": [(line,) for line in countries],
    }
