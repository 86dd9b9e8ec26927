"""Test column expressions on hand-computed cases. Invalid readings and lines are synthetic."""

import math
from datetime import date

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from stormsieve.functions import sales, sparse, weather
from stormsieve.functions.tails import f_tail_p, two_sided_p
from stormsieve.plans.telemetry.lines import first_parse_error, parse_lines
from stormsieve.sources.tables import create_literal_table
from tests import brute_force
from tests.odd_tables import EDGE_CASE_LINES, generate_fuzzed_lines
from tests.support import assert_rows


def test_weather_reading_parsing_and_rain_flag(spark):
    cases = [
        ("  T", 0.005, None, 1),
        ("\tT ", 0.005, None, 1),
        ("0716", 716.0, 716.0, 1),
        (" .05\r\n", 0.05, 0.05, 1),
        ("3.", 3.0, 3.0, 1),
        ("+2.5E1", 25.0, 25.0, 1),
        ("0.00", 0.0, 0.0, 0),
        ("-3", -3.0, -3.0, 0),
    ]
    invalid = [
        None,
        "",
        "M",
        "t",
        "-",
        ".",
        "51F",
        "1d",
        "0,5",
        "NaN",
        "Infinity",
        "1e999",
        "1 2",
    ]
    cases += [(raw, None, None, 0) for raw in invalid]
    schema = "raw string, preciptotal string, tavg string"
    weather_df = create_literal_table(spark, [[case[0]] * 3 for case in cases], schema)
    rain = weather.reading("preciptotal")
    cleaned_df = weather_df.select(
        "raw", rain, weather.reading("tavg"), weather.is_raining(rain)
    )
    assert_rows(cleaned_df, cases)


def test_calendar_features(spark):
    cases = [
        (date(2023, 12, 1), 5, 0, "Winter"),
        (date(2024, 2, 29), 4, 0, "Winter"),
        (date(2024, 3, 2), 6, 1, "Spring"),
        (date(2024, 6, 3), 1, 0, "Summer"),
        (date(2024, 9, 1), 7, 1, "Autumn"),
        (None, None, 0, None),
    ]
    day = F.col("day")
    days_df = create_literal_table(spark, [case[:1] for case in cases], "day date")
    features = (sales.weekday_number(day), sales.is_weekend(day), sales.season(day))
    assert_rows(days_df.select(day, *features), cases)


def test_log_units(spark):
    cases = [
        (0, 0.0),
        (9, math.log(10)),
        (2**63 - 1, math.log(2**63)),
        (-1, None),
        (None, None),
    ]
    units_df = create_literal_table(spark, [case[:1] for case in cases], "units long")
    assert_rows(units_df.select("units", sales.log_units(F.col("units"))), cases)


def test_parse_lines_matches_reference_parser(spark):
    lines = EDGE_CASE_LINES + generate_fuzzed_lines(4000)
    parsed_df = parse_lines(
        create_literal_table(spark, enumerate(lines), "line_id long, raw_line string")
    )
    actual = {
        row.line_id: (row.label, list(zip(row.apis, row.counts)))
        for row in parsed_df.collect()
    }
    expected = {
        line_id: (parsed_line[0], sorted(parsed_line[1].items()))
        for line_id, parsed_line in enumerate(map(brute_force.parse_line, lines))
        if parsed_line
    }
    assert 500 < len(expected) < 3500
    assert actual == expected


def test_parse_error_reports_first_invalid_token(spark):
    cases = [
        ("x 1:y", "bad_risk", "x"),
        ("0.5\t1:1", "bad_risk", "0.5\t1:1"),
        (" 0.5 1:\t", "bad_value", "1:"),
        ("0.5 1:2f:7 1:3 2:z", "bad_value", "1:2f:7"),
        ("0.5 junk", None, None),
        ("nan 1:1", None, None),
    ]
    lines_df = create_literal_table(
        spark, [case[:1] for case in cases], "raw_line string"
    )
    assert_rows(
        lines_df.withColumn("fault", first_parse_error()).select("raw_line", "fault.*"),
        cases,
    )


def test_to_vector_builds_sparse_vectors(spark):
    records = [([], []), ([0, 3], [1 / 3, -2.0]), ([1, 2], [0.0, 1e-300])]
    df = create_literal_table(spark, records, "slots array<int>, counts array<double>")
    rows = df.select(sparse.to_vector(F.col("slots"), F.col("counts"), 4)).collect()
    assert [row[0] for row in rows] == [SparseVector(4, *record) for record in records]


@pytest.mark.parametrize(
    "table", [{}, {"": 0, "é": 1, 'a"b': 2, **{str(n): n for n in range(99)}}]
)
def test_map_lookup(spark, table):
    keys = [*table, "absent", None]
    keys_df = create_literal_table(spark, [(key,) for key in keys], "key string")
    result_df = keys_df.select(
        "key", sparse.make_map_lookup(table, "int")(F.col("key"))
    )
    assert_rows(result_df, [(key, table.get(key)) for key in keys])


def test_student_t_tail_probabilities(spark):
    cases = [
        (t, dof, brute_force.two_sided_p(t, dof))
        for t in (0.0, 1e-8, -0.3, 1.0, 1.7, 1.8, -2.5, 6.0, 40.0)
        for dof in (1, 2, 5, 30, 399, 401, 10_000, 1_000_000)
    ]
    cases += [
        (t, 10**power, math.erfc(t / 2**0.5)) for t in (0.5, 2.0) for power in (8, 13)
    ]
    cases += [
        (12.706204736, 1, 0.05),
        (2.228138852, 10, 0.05),
        (None, 4, None),
        (1.0, 0, None),
    ]
    df = create_literal_table(
        spark, [case[:2] for case in cases], "t double, degrees long"
    )
    assert_rows(df.select("*", two_sided_p(F.col("t"), F.col("degrees"))), cases)


def test_t_probabilities_include_first_order_correction_for_large_dof(spark):
    t = 5.5
    dof_values = [10**6 - 1, 10**6 + 1, 10**8 - 1, 10**8 + 1, 10**12]
    df = create_literal_table(spark, zip(dof_values), "degrees long")
    for dof, p in df.select(
        "degrees", two_sided_p(F.lit(t), F.col("degrees"))
    ).collect():
        correction = (
            math.exp(-t * t / 2) / math.sqrt(2 * math.pi) * (t**3 + t) / (2 * dof)
        )
        assert p == pytest.approx(math.erfc(t / 2**0.5) + correction, rel=1e-7, abs=0)


def test_f_tail_probabilities(spark):
    cases = [
        (f, 2, nu, math.exp(-nu / 2 * math.log1p(2 * f / nu)))
        for f in (0.0, 0.2, 1.0, 4.0, 15.0)
        for nu in (1, 7, 1999, 2001, 10**6, 10**8, 10**13)
    ]
    # Published 5% critical values, then inputs for which the F-test is undefined.
    cases += [
        (3.708264819, 3, 10, 0.05),
        (215.707345370, 3, 1, 0.05),
        (2.604909301, 3, 10**12, 0.05),
    ]
    cases += [(None, 3, 4, None), (1.0, 0, 4, None)]
    df = create_literal_table(
        spark, [case[:3] for case in cases], "f double, k int, nu long"
    )
    assert_rows(df.select("*", f_tail_p(*map(F.col, df.columns))), cases)
