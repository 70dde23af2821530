"""Column expressions on small hand-made rows, odd values included."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from saleslens.functions.calendar import parse_date, quarter_label
from saleslens.functions.categories import amenity_tier, booking_flag, nri_flag, price_segment
from saleslens.functions.numeric import parse_price_crores, percent_half_up, ratio_half_up, round_half_even
from saleslens.functions.text import canonical_configuration, canonical_label, null_if_token, strip, title_case


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_price_parsing(spark):
    cases = {
        "9.82": 9.82,
        "₹9.82 Cr": 9.82,
        " 9.82cr ": 9.82,
        "Rs 9": None,
        "9.82 Crore": None,
        "1 cr 2": 12.0,
        "₹1,025.50 Cr": 1025.5,
        "12.750846": 12.750846,
        "on request": None,
        "POA": None,
        "inf": None,
        "1_0": None,
        "1e400": None,
        "-3.5": -3.5,
        ".5": 0.5,
        "5.": 5.0,
        "2E1": 20.0,
        " 9.5　CR": 9.5,
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", parse_price_crores(F.col("v")).alias("p"))
    got = {r.v: r.p for r in df.collect()}
    assert got == cases


def test_strip_and_title(spark):
    cases = {
        "l&t realty": "L&T Realty",
        "2nd stage  opal": "2Nd Stage  Opal",
        "\tFORT ": "Fort",
        "café town": "Café Town",
        "ready to move": "Ready To Move",
        "NRI Desk": "Nri Desk",
        "st. mary's layout": "St. Mary'S Layout",
        "  ": "",
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", title_case(strip(F.col("v"))).alias("t"))
    assert {r.v: r.t for r in df.collect()} == cases


def test_missing_category_label(spark):
    df = one_column(spark, [None, " hni "]).select(canonical_label(F.col("v"), "Nan").alias("t"))
    assert sorted(r.t for r in df.collect()) == ["Hni", "Nan"]


def test_configuration(spark):
    cases = {
        "3 bhk": "3BHK",
        "5bhk": "5BHK+",
        "5 BHK +": "5BHK+",
        "5BHK+": "5BHK+",
        "15BHK": "15BHK+",
        "5+BHK": "5+BHK",
        " 4Bhk\t": "4BHK",
        "Penthouse": "PENTHOUSE",
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", canonical_configuration(F.col("v")).alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-nan", "-NaN", "#N/A", "#NA", "<NA>"]
    df = one_column(spark, values + ["na", " NA", "Nan"]).select("v", null_if_token(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert all(got[v] is None for v in values)
    assert got["na"] == "na" and got[" NA"] == " NA" and got["Nan"] == "Nan"


def test_dates_and_labels(spark):
    cases = {
        "2024-06-30": ("2024-06-30", "Q2-2024"),
        "2024-02-30": (None, "Q<NA>-<NA>"),
        "30/06/2024": (None, "Q<NA>-<NA>"),
        " 2024-06-30 ": (None, "Q<NA>-<NA>"),
        "unknown": (None, "Q<NA>-<NA>"),
        "2023-01-01": ("2023-01-01", "Q1-2023"),
        None: (None, "Q<NA>-<NA>"),
    }
    d = parse_date(F.col("v"))
    df = one_column(spark, list(cases)).select("v", d.cast("string").alias("d"), quarter_label(F.quarter(d), F.year(d)).alias("q"))
    assert {r.v: (r.d, r.q) for r in df.collect()} == cases


def test_flags_and_bands(spark):
    df = spark.createDataFrame(
        [("Primary", "yes", 8.0, 15.0), ("primary", " yes", 7.9999, 14.9999), ("Resale", "Y", None, None), (None, None, 5.0, 5.0)],
        "t string, n string, a double, p double",
    ).select(
        booking_flag(F.col("t")).alias("b"),
        nri_flag(F.col("n")).alias("nri"),
        amenity_tier(F.col("a")).alias("tier"),
        price_segment(F.col("p")).alias("seg"),
    )
    assert [tuple(r) for r in df.collect()] == [
        (1, 1, "Premium", "Ultra Luxury (15Cr+)"),
        (1, 0, "Standard", "Luxury (10-15Cr)"),
        (0, 0, "Basic", "Affordable (<5Cr)"),
        (0, 0, "Standard", "Premium (5-10Cr)"),
    ]


def test_round_half_even_on_scaled_value(spark):
    df = one_column(spark, [3000.5, 3001.5, 2.5, 1.00005, -0.5], "double").select(
        round_half_even(F.col("v"), 0).alias("r0"), round_half_even(F.col("v"), 4).alias("r4")
    )
    r = df.collect()
    assert [x.r0 for x in r] == [3000.0, 3002.0, 2.0, 1.0, -0.0]
    assert r[3].r4 == 1.0001 or r[3].r4 == 1.0


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_ratio_half_up_is_exact(spark, places):
    pairs = [(a, b) for b in (1, 3, 7, 8, 16, 200, 99991) for a in (0, 1, 5, 37, 1234567, -5, -37)]
    df = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", ratio_half_up(F.col("a"), F.col("b"), places).alias("r"), percent_half_up(F.col("a"), F.col("b"), places).alias("p")
    )
    for row in df.collect():
        for value, got in ((Fraction(row.a, row.b), row.r), (Fraction(100 * row.a, row.b), row.p)):
            scaled = abs(value) * 10**places
            q = int(scaled + Fraction(1, 2))
            expected = (q if value >= 0 else -q) / 10**places
            assert got == expected, (row, places)


def test_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "a long, b long").select(ratio_half_up(F.col("a"), F.col("b"), 2).alias("r"))
    assert df.collect()[0].r is None
