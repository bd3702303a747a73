"""Edge cases of coercion, envelopes, quote files, wind share, quartiles,
gates and legacy casts, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridspread.functions import legacy, text as tx
from gridspread.functions.economics import is_wind
from gridspread.operators import fact, quality, reports, wind
from gridspread.sources import feeds, quotes, staging
from gridspread.sources.fetch import land_records


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_number_text(spark):
    got = [r[0] for r in one_col(spark, [" 12 ", "n/a", "", "NaN", "12d", "-3.5e2", "Infinity", None])
           .select(tx.number("v")).collect()]
    assert got == [12.0, None, None, None, None, -350.0, float("inf"), None]


def test_period_text(spark):
    df = one_col(spark, ["2", "2.0", "x", None])
    kept = df.where(tx.period_is_usable(F.col("v"))).select(tx.period("v")).collect()
    assert [r[0] for r in kept] == [2, 2]
    with pytest.raises(Exception, match="fractional"):
        one_col(spark, ["2.5"]).select(tx.period("v")).collect()


def test_feed_and_quote_dates(spark):
    got = one_col(spark, ["2026-04-02T00:00:00Z", "2026-04-02", None]).select(tx.feed_date("v")).collect()
    assert [r[0] for r in got] == [dt.date(2026, 4, 2), dt.date(2026, 4, 2), None]
    got = one_col(spark, ["04/02/2026", "4/2/2026", "2026-04-02", ""]).select(tx.quote_date("v")).collect()
    assert [r[0] for r in got] == [dt.date(2026, 4, 2)] * 3 + [None]
    with pytest.raises(Exception, match="unparseable"):
        one_col(spark, ["soon"]).select(tx.feed_date("v")).collect()
    with pytest.raises(Exception, match="unparseable"):
        one_col(spark, ["soon"]).select(tx.quote_date("v")).collect()


def calls_frame(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, feed string, request_day date, url string, "
                                       "query string, fetched_at timestamp, http_status int, attempt int, "
                                       "envelope string")


def test_envelopes_and_counting_calls(spark):
    # made-up call log and response envelopes, some deliberately broken
    day = dt.date(2026, 4, 1)
    t0 = dt.datetime(2026, 4, 2, 1, 0)
    rows = [
        (1, "system_prices", day, "u", "q1", t0, 200, 1, '{"data": null}'),
        (2, "system_prices", day, "u", "q2", t0, 200, 1, '{"data": []}'),
        (3, "system_prices", day, "u", "q3", t0, 200, 1, '{"error": "x"}'),
        (4, "system_prices", day, "u", "q4", t0, 200, 1, '{"data": [oops'),
        (5, "system_prices", day, "u", "q5", t0, 503, 1, None),
        (6, "system_prices", day, "u", "q5", t0 + dt.timedelta(hours=1), 200, 2, None),
        (7, "system_prices", day, "u", "q6", t0, None, 1, None),
        (8, "system_prices", day, "u", "q6", t0, 200, 2, None),
    ]
    got = {r.request_id: r.outcome for r in feeds.envelope_check(calls_frame(spark, rows)).collect()}
    # 5 is superseded by a later fetch; 7 by a tie broken on the larger id
    assert got == {1: "empty", 2: "empty", 3: "error", 4: "error", 6: "records", 8: "records"}
    with pytest.raises(RuntimeError, match="feed call 3"):
        feeds.fail_on_bad_envelopes(calls_frame(spark, rows))


def test_landed_bodies(spark):
    # made-up response bodies, two of them deliberately malformed
    schema = "feed string, request_day date, url string, query string, fetched_at timestamp, body string"
    day, t0 = dt.date(2026, 4, 1), dt.datetime(2026, 4, 2)
    ok = spark.createDataFrame([
        ("system_prices", day, "u", "a", t0, '{"data": null}'),
        ("system_prices", day, "u", "b", t0, '{"data": []}'),
        ("system_prices", day, "u", "c", t0,
         '{"data": [{"settlementDate": "2026-04-01", "settlementPeriod": 1, "systemBuyPrice": 12.5}]}'),
    ], schema)
    rows = land_records(ok, "system_prices").collect()
    assert [(r.settlement_date, r.settlement_period, r.system_buy_price, r.system_sell_price) for r in rows] == [
        ("2026-04-01", "1", "12.5", None)]
    bad = spark.createDataFrame([("system_prices", day, "u", "bad-one", t0, '{"error": "x"}')], schema)
    with pytest.raises(Exception, match="bad-one"):
        land_records(bad, "system_prices").collect()
    broken = spark.createDataFrame([("system_prices", day, "u", "broken", t0, '{"data": [')], schema)
    with pytest.raises(Exception, match="broken"):
        land_records(broken, "system_prices").collect()


def test_reversed_range_plans_nothing(spark):
    plan = feeds.request_plan(spark, "2026-04-10", "2026-04-01")
    assert plan.count() == 0
    assert plan.columns == ["feed", "request_day", "url", "query"]
    plan = feeds.request_plan(spark, "2026-04-01", "2026-04-02", fuel_types=["WIND", "CCGT"])
    fuel = plan.where("feed = 'fuelinst'").orderBy("request_day").first()
    assert fuel.query == ("settlementDateFrom=2026-04-01&settlementDateTo=2026-04-01&format=json"
                          "&fuelType=WIND&fuelType=CCGT")
    assert plan.count() == 6


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_quote_files(spark):
    gas = lines(spark, [
        ("g.csv", 1, '﻿"Date","Price","Open"'),
        ("g.csv", 2, '"04/02/2026","1,234.5","1"'),
        ("g.csv", 3, '"04/02/2026","n/a","1"'),
        ("g.csv", 4, '"","5","1"'),
    ])
    assert [tuple(r) for r in quotes.load_gas_csv(gas).collect()] == [(dt.date(2026, 4, 2), 1234.5)]
    carbon = lines(spark, [
        ("a.csv", 1, "Date,Price,Price (EUR/t)"), ("a.csv", 2, "2026-04-02,1,70"),
        ("b.csv", 1, "Date , Price (EUR/MWhe) "), ("b.csv", 2, "4/3/2026,20"),
        ("c.csv", 1, "Date,Price"), ("c.csv", 2, '2026-04-04,"1,234.5"'),
    ])
    resolved = {r.source_file: (r.price_column, r.per_mwh) for r in quotes.resolve_price_column(carbon).collect()}
    assert resolved == {"a.csv": ("Price (EUR/t)", False), "b.csv": ("Price (EUR/MWhe)", True),
                        "c.csv": ("Price", False)}
    got = {r.date: r.carbon_eur_per_tco2 for r in quotes.load_carbon_csv(carbon).collect()}
    assert got == {dt.date(2026, 4, 2): 70.0, dt.date(2026, 4, 3): 20.0, dt.date(2026, 4, 4): None}
    none = lines(spark, [("x.csv", 1, "Date,Close"), ("x.csv", 2, "2026-04-02,1")])
    with pytest.raises(RuntimeError, match="x.csv"):
        quotes.fail_on_unresolved_headers(quotes.resolve_price_column(none))
    junk = lines(spark, [("j.csv", 1, "Date,Price"), ("j.csv", 2, "2026-04-02,n/a")])
    with pytest.raises(RuntimeError, match="no usable value"):
        quotes.check_price_column(quotes.load_carbon_csv(junk), "carbon_eur_per_tco2", "carbon")


def test_demand_field_choice(spark):
    recs = spark.createDataFrame([
        (1, dt.datetime(2026, 4, 1), "2026-04-02", "1", None, "300"),
        (1, dt.datetime(2026, 4, 1), "2026-04-02", "2", "100", "200"),
    ], "request_id bigint, publish_time timestamp, settlement_date string, settlement_period string, "
       "demand string, national_demand string")
    got = [r.demand_mw for r in staging.typed_demand(recs).orderBy("settlement_period").collect()]
    assert got == [300.0, 100.0]


def test_wind_labels_and_empty_fuel(spark):
    labels = one_col(spark, ["Wind", "WIND ", "OFFSHORE WIND", " WIND"]).select(is_wind(F.col("v"))).collect()
    assert [r[0] for r in labels] == [True, False, False, False]
    prices = spark.createDataFrame([(dt.date(2026, 4, 1), 1, 10.0, 10.0)],
                                   "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double")
    no_fuel = spark.createDataFrame([], "date date, settlement_period int, fuel_type string, generation_mw double")
    dim = spark.createDataFrame([], "date date, gas_p_per_therm double, carbon_eur_per_tco2 double, eur_gbp double")
    rows = fact.market_fact(prices, no_fuel, dim).collect()
    assert len(rows) == 1 and rows[0].wind_pct is None
    assert wind.wind_share(no_fuel).count() == 0


@pytest.mark.parametrize("n,want", [
    (0, (None, None, None)), (1, (None, None, None)), (2, (None, 1.0, 1.0)),
    (3, (None, 1.0, 2.0)), (4, (1.0, 2.0, 3.0)), (7, (1.0, 3.0, 5.0)),
])
def test_quartile_ranks(spark, n, want):
    f = spark.createDataFrame([(float(i),) for i in range(1, n + 1)], "carbon_gbp_mwh double")
    q = reports.carbon_quartiles(f).first()
    assert (q.q1, q.median, q.q3) == want
    assert q.min_value == (1.0 if n else None)


def fact_rows(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2]) + (None,) * 6 for r in rows],
        "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double, wind_pct double, "
        "gas_gbp_mwh double, carbon_gbp_mwh double, spark_spread_gbp_mwh double, clean_spark_spread_gbp_mwh double")


def test_negative_price_threshold(spark):
    f = fact_rows(spark, [(dt.date(2026, 4, 1), 1, 0.0), (dt.date(2026, 4, 1), 2, -0.001)])
    got = reports.negative_price_events(f).collect()
    assert [(r.settlement_period, r.sbp) for r in got] == [(2, 0.0)]
    assert str(got[0].sbp) == "0.0"


def test_period_range_and_day_length(spark):
    day = dt.date(2026, 4, 1)
    for period, ok in [(0, False), (1, True), (50, True), (51, False)]:
        g = quality.fact_gate(fact_rows(spark, [(day, period, 1.0)])).first()
        assert g.passed is ok
    short = fact_rows(spark, [(day, p, 1.0) for p in range(1, 46)])
    spring = fact_rows(spark, [(dt.date(2026, 3, 29), p, 1.0) for p in range(1, 47)])
    autumn = fact_rows(spark, [(dt.date(2026, 10, 25), p, 1.0) for p in range(1, 51)])
    all_days = short.unionByName(spring).unionByName(autumn)
    assert [tuple(r) for r in reports.short_days(all_days).collect()] == [(day, 45)]
    with pytest.warns(UserWarning, match="fewer than 46"):
        quality.enforce_fact_gate(quality.fact_gate(all_days).first())
    with pytest.raises(RuntimeError, match="empty"):
        quality.enforce_fact_gate(quality.fact_gate(fact_rows(spark, [])).first())


def test_repeated_price_rows(spark):
    day = dt.date(2026, 4, 1)
    f = fact_rows(spark, [(day, 1, 5.0), (day, 1, 5.0)])
    assert reports.daily_row_counts(f).first().row_count == 2
    assert reports.short_days(f).first().n_periods == 1
    assert reports.duplicate_price_keys(f).first().row_count == 2


def test_legacy_casts(spark):
    df = one_col(spark, ["12.7", "12abc", "abc", "1,234.5", None, " 45.2", ""])
    got = df.select(legacy.legacy_int(F.col("v")), legacy.legacy_double(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        (12, 12.7), (12, 12.0), (0, 0.0), (1, 1.0), (None, None), (45, 45.2), (0, 0.0)]
    dates = one_col(spark, ["2024-01-01T00:30:00+01:00", "2024-01-01 00:00:00", "2024-01-01",
                            "2024-01-01T23:30:00-01:00", "01/02/2024", "2024-01-01Z"])
    got = [r[0] for r in dates.select(legacy.legacy_date(F.col("v"))).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 1),
                   dt.date(2024, 1, 2), None, None]


def test_shape_of_errors_is_pyspark(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["7.5"]).select(tx.period("v")).collect()
