"""Small source tables of edge-case rows. All data is synthetic, including the malformed values."""

import math
import random
from datetime import date, datetime, timedelta

from stormsieve.functions.weather import MEASURES

DAYS = [date(2023, 12, 29) + timedelta(days=5 * step) for step in range(70)]
DIRTY_READINGS = [
    None,
    "",
    " ",
    "M",
    " M",
    "m",
    "T",
    " T\t",
    "t",
    "-",
    "51F",
    "1d",
    "0,5",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "٣",
    "5\n6",
    " 7",
    "+4",
    ".05",
    "3.",
    "2.5E1",
    "07",
    "-0",
    " 34\r\n",
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "0.9",
    "0.1",
    "nan 1:1",
    "NaN\t 2:nan",
    "0.30 5:1 junk 2:3:9 5:7",
    "3e-1 1:1",
    "0.29999 1:1",
    "0.4 1:1 2:2",
    "0.9 2:2.0 1:1",
    "0.1 1:1 2:2",
    "0.4 1:1 2:2 3:0",
    "0.4 1:1 2:2 3:-0",
    "0.4 1:1 2:2 4:0.0",
    "\t0.1  01:1   1:2 ",
    "0.2 1:5 1:nan",
    "-1 1:nan 1:4",
    "0.2 :5",
    "0.2 label:3 LABEL:4",
    "0.2 a:1 A:2 é:3 😀:4 ～:5",
    "0.2 \t7:1 7:2\t",
    "0.2 1:-1 2:.5",
    "0.1 total_api_calls:2 x.y`z:1",
    "x 1:1",
    "0.5 1:",
    "0.5 1:2f 1:3",
    "0.5\t1:1",
    "0.5 1:1e999",
    "inf 1:1",
    "0.5:1 2:2",
    "0.5 1::2",
    "0.5 1:-nan",
    "0.5 1:" + "9" * 400,
    "0.5 1:1\t2:2",
    "0.7 " + " ".join(f"{n % 12}:{n}" for n in range(5000)),
]
DICTIONARY = [
    (" 1 ", "old_name"),
    ("2", " open.file\t"),
    ("1", 'read, "raw"'),
    ("3", "shared"),
    ("4", "shared"),
    ("5", "Shared"),
    ("6", "label"),
    ("7", "schlüssel 待機"),
    ("7", "  "),
    ("8", None),
    (None, "orphan"),
    ("9", "10"),
    ("0906", "unused"),
    ("11", "back\\slash\\"),
    ("0", "two\nlines"),
    ("01\r\n", "padded\r"),
]


def generate_retail_rows() -> dict[str, list]:
    """Generate sales with cold-weather and weekend effects, and dirty data in all three tables."""
    rng = random.Random(1)
    stations = [(1, 10), (2, 10), (2, 10), (3, 11), (3, 12), (7, 11)]
    stations += [(4, None), (None, 10), (6, 99)]
    weather, temp_by_day = [], {}
    for station in (10, 11, 12, 13, None):
        for day in [*rng.sample(DAYS, 66), *rng.sample(DAYS, 3), None]:
            temp_by_day.setdefault(day, rng.randint(25, 80))
            readings = {name: str(rng.randint(0, 300) / 10) for name in MEASURES}
            readings["tavg"] = str(temp_by_day[day] + rng.choice([0, 0, 1, 0.1]))
            readings["preciptotal"] = rng.choice(["0.00", "0.00", "0.25", "  T"])
            readings.update(
                {name: rng.choice(DIRTY_READINGS) for name in rng.sample(MEASURES, 2)}
            )
            readings["depart"] = "M"
            codes = rng.choice([None, " ", "TSRA BR", "sn", "FG", "ſn"])
            weather.append(
                {"station_nbr": station, "cal_date": day, "codesum": codes, **readings}
            )
    weather += weather[:4]

    def generate_units(item: int | None, day: date | None) -> int | None:
        is_weekend = day is not None and day.weekday() >= 5
        if item in (20, 21, 22):
            return {20: 0, 21: 6, 22: 3 * is_weekend}[item]
        if rng.random() < 0.06:
            return rng.choice([None, -1, -4, 900])
        mean = {
            45: 30 if temp_by_day[day] < 51 else 8,
            9: 9 + 9 * is_weekend,
            5: 12,
        }.get(item, 1)
        return int(rng.expovariate(1 / mean))

    sales = [
        (day, store, item, generate_units(item, day))
        for item, sample_rate in ((45, 1), (9, 0.7), (5, 0.7), (100, 0.2), (None, 0.05))
        + tuple((item, 0.15) for item in (20, 21, 22))
        for store in (1, 2, 3, 4, 5, 6, None)
        for day in [*DAYS, None]
        if rng.random() < sample_rate
    ]
    sales += [
        (day, 1, 30 + n, rng.randint(0, 9))
        for n in range(7)
        for day in DAYS[10 : 11 + n]
    ]
    sales += [(DAYS[0], 1, 50, None), (DAYS[-1], 1, 51, 2), (DAYS[3], 1, 45, 1)]
    sales += [(DAYS[5], 1, 45, 7)] * 300
    rng.shuffle(sales)
    return {
        "daily_units": sales,
        "store_stations": stations,
        "station_weather": weather,
    }


def generate_telemetry_rows() -> dict[str, list]:
    """Generate logs (malware calls API 2 heavily), a dictionary with conflicts, and payloads."""
    rng = random.Random(2)
    texts = []
    for _ in range(700):
        is_malware = rng.random() < 0.2
        calls = {
            index: rng.randint(0, 4)
            for index in rng.sample(range(12), rng.randint(1, 6))
        }
        if is_malware and rng.random() < 0.9:
            calls[2] = rng.randint(6, 30)
        risk = rng.uniform(0.3, 1) if is_malware else rng.uniform(0, 0.29)
        texts.append(" ".join([f"{risk:.4f}", *(f"{i}:{n}" for i, n in calls.items())]))
    texts += EDGE_CASE_LINES * 2 + ["0.01 0:1 1:1"] * 350
    rng.shuffle(texts)
    ids = sorted(rng.sample(range(-300, 3000), len(texts)))
    files = ["a.txt", "a.txt", "b c+d%20.txt", "e[1].txt"]
    lines = [(line_id, rng.choice(files), text) for line_id, text in zip(ids, texts)]
    lines += [(2**62, "blank.txt", " "), (-(2**63), "a.txt", "first bad")]
    rng.shuffle(lines)

    names = [
        "open.file",
        " open.file ",
        "shared",
        "Shared",
        "SHARED",
        "10",
        "8",
        "unknown",
        None,
    ]
    names += ["", "total_api_calls", "unique_apis_used", 'read, "raw"']
    counts = [0.0, 1.0, 2.0, 25.0, -1.0, 0.5, None, math.nan, math.inf]
    start = datetime(2025, 3, 9, 0, 59, 59, 999999)
    payloads = [
        (
            payload_id,
            start + timedelta(minutes=rng.randint(0, 1500)),
            [(rng.choice(names), rng.choice(counts)) for _ in range(rng.randint(0, 7))],
        )
        for payload_id in range(150)
    ]
    payloads += [
        (200, None, [("shared", 2.0)]),
        (201, start, None),
        (202, start, [None]),
    ]
    payloads += payloads[:10] + [payloads[20]] * 80
    rng.shuffle(payloads)
    dictionary = [(3 * i + 2, *entry) for i, entry in enumerate(DICTIONARY)]
    return {
        "log_lines": lines,
        "feature_dictionary": dictionary[::-1],
        "scoring_payloads": payloads,
    }


def generate_fuzzed_lines(n_lines: int) -> list[str]:
    """Generate random log lines from borderline valid and invalid tokens."""
    rng = random.Random(3)
    numbers = [
        "0",
        "1",
        "7",
        "-0",
        "0.3",
        ".5",
        "2.",
        "+4",
        "-2",
        "1e2",
        "2.5E-1",
        "nan",
        "NaN\t",
    ]
    numbers = numbers * 8 + [
        "",
        ".",
        "1e",
        "1e400",
        "1f",
        "inf",
        "1\t2",
        "--1",
        "1.2.3",
        "\x0b1",
    ]
    indices = ["1", "1", "2", "10", "01", "", "\t3", "é"]

    def generate_token() -> str:
        feature = f"{rng.choice(indices)}:{rng.choice(numbers)}"
        return rng.choice([feature] * 6 + [f"{feature}:x:1", "", "stray"])

    def generate_line() -> str:
        tokens = [
            rng.choice(numbers),
            *(generate_token() for _ in range(rng.randint(0, 6))),
        ]
        return (
            rng.choice(["", "", " ", "\t "])
            + " ".join(tokens)
            + rng.choice(["", "", " \t"])
        )

    return [generate_line() for _ in range(n_lines)]
