"""Check reports against hand-calculated results on small input tables."""

from datetime import date
from math import log

import pytest

from stormsieve.plans.reports import discover_reports
from tests.support import assert_rows, write_source

FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
SUMMER_DAY = date(2024, 7, 1)
SALES = [
    (FRIDAY, 1, 5, 1),
    (SATURDAY, 1, 5, 3),
    (SUMMER_DAY, 1, 5, 7),
    (FRIDAY, 2, 5, 0),
    (FRIDAY, 3, 9, 20),
    (FRIDAY, 1, None, 50),
]
WEATHER = [
    {
        "station_nbr": 10,
        "cal_date": FRIDAY,
        "tavg": "30",
        "preciptotal": " T",
        "codesum": "SN",
    },
    {
        "station_nbr": 10,
        "cal_date": SATURDAY,
        "tavg": "M",
        "preciptotal": "0.00",
        "codesum": "",
    },
    {"station_nbr": 10, "cal_date": SUMMER_DAY, "tavg": "80", "preciptotal": "M"},
    {
        "station_nbr": 20,
        "cal_date": FRIDAY,
        "tavg": "40",
        "preciptotal": "0.2",
        "codesum": "SN",
    },
]
LOG_LINES = [
    (1, "a.txt", "0.9 2:3 1:1"),
    (2, "b.txt", "0.3 1:1.0 2:9 2:3"),
    (3, "b.txt", "0.1 1:1 2:3"),
    (4, "b.txt", "0.1 1:1 2:3 7:0"),
    (5, "b.txt", " "),
]
FRIDAY_EPOCH_DAY = (FRIDAY - date(1970, 1, 1)).days
EXPECTED = {
    "units_by_item": [(5, 4, 1, 11), (9, 1, 0, 20), (None, 1, 0, 50)],
    "top_k_items": [(1, 9, 20), (2, 5, 11)],
    "top_items_by_store": [
        (1, 1, 5, 11, True),
        (2, 1, 5, 0, True),
        (3, 1, 9, 20, True),
    ],
    "daily_sales_temperature": [(FRIDAY, 1, 35.0, 1), (SUMMER_DAY, 2, 80.0, 7)],
    "mean_by_season": [(5, "Winter", 3, log(2)), (5, "Summer", 1, log(8))],
    "profile_date_key_text": [
        (
            "cal_date",
            "date",
            5,
            0,
            3,
            FRIDAY_EPOCH_DAY,
            FRIDAY_EPOCH_DAY,
            FRIDAY_EPOCH_DAY,
            FRIDAY_EPOCH_DAY + 179 / 5,
            FRIDAY_EPOCH_DAY + 1,
            FRIDAY_EPOCH_DAY + 178,
        ),
        ("store_nbr", "bigint", 5, 0, 2, 1, 1, 1, 1.2, 1, 2),
        ("item_nbr", "bigint", 5, 1, 1, 5, 5, 5, 5, 5, 5),
        ("station_nbr", "bigint", 5, 0, 2, 10, 10, 10, 12, 10, 20),
        ("codesum", "string", 5, 1, 2, *[None] * 6),
    ],
    "line_footprints": [(1, 1, 4.0, 2), (2, 1, 4.0, 2), (3, 0, 4.0, 2), (4, 0, 4.0, 2)],
    "dedup_samples": [(1, 1, 2, 2, 2), (3, 0, 2, 1, 1), (4, 0, 3, 1, 1)],
    "label_conflicts": [(3, 1, 1, 2, 2)],
    "zero_fill_twins": [(3, 0, 3, 2, 0), (4, 0, 3, 2, 1)],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("worked"),
        daily_units=SALES,
        store_stations=[(1, 10), (2, 20)],
        station_weather=WEATHER,
        log_lines=LOG_LINES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, worked, name):
    assert_rows(discover_reports()[name](spark, worked), EXPECTED[name])
