"""Estimated prices: their error against the locality's median, and no influence of a sale's own price."""

import random
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from saleslens.plans import run
from saleslens.plans.curation import parse_prices, standardize_raw
from saleslens.plans.price_estimate import estimate_sale_prices
from saleslens.sources.schema import RAW_SCHEMA
from saleslens.sources.tables import read_raw_sales
from tests.conftest import data_dir


def test_error_is_well_below_that_of_the_locality_median(spark):
    for folder in ("sf0.001", "sf0.01"):
        rows = run.estimate_sale_prices(spark, data_dir(folder)).collect()
        raw = read_raw_sales(spark, data_dir(folder))
        assert len(rows) == raw.count()
        assert all(r["Estimated_Price_Cr"] > 0 for r in rows)
        markets = defaultdict(list)
        for r in parse_prices(standardize_raw(raw)).select("Micro_Market", "Ticket_Price_Cr").collect():
            if r[0] is not None and r[1] is not None:
                markets[r[0]].append(r[1])
        usual = median(abs(median(prices) - p) / p for prices in markets.values() for p in prices if p > 0)
        ours = median(abs(r[2] - r[1]) / r[1] for r in rows if r[1] is not None and r[1] > 0)
        assert ours < 0.55 * usual


def sale(property_id, price, market="Lake View", comment=None):
    values = {"Property_ID": property_id, "Ticket_Price_Cr": price, "Micro_Market": market, "Buyer_Comments": comment}
    return tuple(values.get(name) for name in RAW_SCHEMA.names)


def test_own_price_has_no_influence(spark):
    rng = random.Random(4)
    rows = [sale(f"P{i % 50}", f"₹{rng.uniform(1, 9):.2f} Cr", rng.choice(["Lake View", "Hill", None])) for i in range(80)]
    rows += [sale(None, "4 Cr", "Hill"), sale("NA", "5 Cr"), sale("NA", "6 Cr"), sale("P1", None, "Nowhere", "Offered 3.5 Cr")]

    def estimates(changed):
        prices = [sale(r[0], "900 Cr", r[1], r[-1]) if r[0] == changed else r for r in rows]
        found = estimate_sale_prices(spark.createDataFrame(prices, RAW_SCHEMA)).where(F.col("Property_ID").eqNullSafe(changed))
        return sorted(r["Estimated_Price_Cr"] for r in found.collect())

    before = estimate_sale_prices(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(before) == len(rows)
    for property_id in (None, "NA", "P1"):
        assert estimates(property_id) == sorted(r[2] for r in before if r[0] == property_id)


def test_sales_without_comparable_ones(spark):
    rows = [sale("P1", "4 Cr", comment="Nice, offered 3.5 Cr")]
    assert [tuple(r) for r in estimate_sale_prices(spark.createDataFrame(rows, RAW_SCHEMA)).collect()] == [("P1", 4.0, 3.5)]
    assert [r[2] for r in estimate_sale_prices(spark.createDataFrame([sale("P1", "4 Cr")], RAW_SCHEMA)).collect()] == [1.0]
    assert estimate_sale_prices(spark.createDataFrame([], RAW_SCHEMA)).collect() == []
