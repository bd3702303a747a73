"""Jobs exposing the building-block operators over the landed tables.

Each returns the operator's output on the real inputs, so the operators
can be inspected and timed on their own: coercions over every landed text
value, the joins and fills of the dimension and fact, scans and sinks of
published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridspread.functions import economics as ec
from gridspread.functions import text as tx
from gridspread.functions.reporting import month_label as month_label_col, round2
from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import commodities
from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.schemas import FACT_COLUMNS, KEY, STG_SYSTEM_PRICES
from gridspread.sources import cleaning, quotes, staging
from gridspread.sources.feeds import records_of_counting_calls
from gridspread.sources.tables import publish_table, read_current, row_count, run_dir


def rename_project(spark: SparkSession, root: str) -> DataFrame:
    """Landed price records under the unit-bearing names, still text."""
    return cleaning.rename_project(MarketInputs(spark, root).table("price_records"), {
        "settlement_date": "date", "settlement_period": "settlement_period",
        "system_buy_price": "sbp_gbp_mwh", "system_sell_price": "ssp_gbp_mwh"})


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landed price records of counting calls without a null key text."""
    m = MarketInputs(spark, root)
    recs = records_of_counting_calls(m.table("price_records"), m.calls, FEED_PRICES)
    return cleaning.drop_null_keys(recs, ["settlement_date", "settlement_period"])


def demand_alias(spark: SparkSession, root: str) -> DataFrame:
    """Demand records with the demand value taken from either field."""
    m = MarketInputs(spark, root)
    recs = records_of_counting_calls(m.table("demand_records"), m.calls, FEED_DEMAND)
    return recs.select("request_id", "settlement_date", "settlement_period", "demand", "national_demand",
                       staging.demand_value().alias("demand_mw"))


def fuel_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings of the wind and gas labels as delivered."""
    m = MarketInputs(spark, root)
    return staging.stage_fuel_mix(m.table("fuel_records"), m.calls, fuel_types=["WIND", "Wind", "CCGT"])


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """All three feeds' landed records in one frame, by field name."""
    m = MarketInputs(spark, root)
    return cleaning.union_batches([
        m.table("price_records").withColumn("feed", F.lit(FEED_PRICES)),
        m.table("fuel_records").withColumn("feed", F.lit(FEED_FUEL)),
        m.table("demand_records").withColumn("feed", F.lit(FEED_DEMAND)),
    ])


def _texts(m: MarketInputs, column: str) -> DataFrame:
    return (m.table("price_records").select(F.col(column).alias("text"))
            .unionByName(m.table("fuel_records").select(F.col(column).alias("text")))
            .unionByName(m.table("demand_records").select(F.col(column).alias("text"))))


def normalize_date(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct settlement-date text of the feeds and its date."""
    d = _texts(MarketInputs(spark, root), "settlement_date").distinct()
    return d.select("text", tx.feed_date("text").alias("date"))


def coerce_period(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct settlement-period text and its period (junk is null)."""
    d = _texts(MarketInputs(spark, root), "settlement_period").distinct()
    return d.select("text", F.when(tx.period_is_usable(F.col("text")), tx.period("text")).alias("settlement_period"))


def coerce_number(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct measure text of the feeds and its number."""
    m = MarketInputs(spark, root)
    texts = (m.table("price_records").select(F.col("system_buy_price").alias("text"))
             .unionByName(m.table("price_records").select(F.col("system_sell_price").alias("text")))
             .unionByName(m.table("fuel_records").select(F.col("generation").alias("text")))
             .unionByName(m.table("demand_records").select(F.col("demand").alias("text")))
             .unionByName(m.table("demand_records").select(F.col("national_demand").alias("text")))).distinct()
    return texts.select("text", tx.number("text").alias("value"))


def strip_thousands(spark: SparkSession, root: str) -> DataFrame:
    """Gas quote prices with thousands separators removed, as numbers."""
    q = quotes.gas_quotes(MarketInputs(spark, root).table("gas_lines"))
    return q.select("date", "price")


def is_wind(spark: SparkSession, root: str) -> DataFrame:
    """Every fuel label as delivered, its readings, and whether it counts as wind."""
    m = MarketInputs(spark, root)
    return m.stg_fuel.groupBy("fuel_type").agg(F.count(F.lit(1)).alias("readings")).select(
        "fuel_type", "readings", ec.is_wind(F.col("fuel_type")).alias("is_wind"))


def daily_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean gas and carbon quotes, long form."""
    m = MarketInputs(spark, root)
    return (m.gas_daily.select(F.lit("gas").alias("commodity"), "date",
                               F.col("gas_p_per_therm").alias("price"))
            .unionByName(m.carbon_daily.select(F.lit("carbon").alias("commodity"), "date",
                                               F.col("carbon_eur_per_tco2").alias("price"))))


def commodity_outer_join(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return commodities.joined_quotes(m.gas_daily, m.carbon_daily)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Joined daily quotes with each price carried forward only."""
    m = MarketInputs(spark, root)
    j = commodities.joined_quotes(m.gas_daily, m.carbon_daily)
    return j.select("date", commodities.forward_fill("gas_p_per_therm").alias("gas_p_per_therm"),
                    commodities.forward_fill("carbon_eur_per_tco2").alias("carbon_eur_per_tco2"))


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Joined daily quotes filled forward, then backward at the start."""
    m = MarketInputs(spark, root)
    j = commodities.joined_quotes(m.gas_daily, m.carbon_daily)
    return j.select("date", commodities.backward_fill("gas_p_per_therm").alias("gas_p_per_therm"),
                    commodities.backward_fill("carbon_eur_per_tco2").alias("carbon_eur_per_tco2"))


def fx_rate_column(spark: SparkSession, root: str) -> DataFrame:
    """The filled dimension with its exchange rate column."""
    return MarketInputs(spark, root).dimension.select("date", "eur_gbp")


def price_commodity_join(spark: SparkSession, root: str) -> DataFrame:
    """Each staged price row with its day's commodity prices (exact date)."""
    m = MarketInputs(spark, root)
    return m.stg_prices.join(F.broadcast(m.dimension), "date", "left")


def price_wind_join(spark: SparkSession, root: str) -> DataFrame:
    """Each staged price row with its period's wind share."""
    m = MarketInputs(spark, root)
    return m.stg_prices.join(m.wind, KEY, "left")


def costs_and_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: gas and carbon cost, spark and clean spark spread,
    with the defaulted exchange rate and the wind share percentage."""
    m = MarketInputs(spark, root)
    j = m.stg_prices.join(F.broadcast(m.dimension), "date", "left")
    gas = ec.gas_cost(F.col("gas_p_per_therm"))
    fx = ec.default_fx(F.col("eur_gbp"))
    carbon = ec.carbon_cost(F.col("carbon_eur_per_tco2"), fx)
    spread = ec.spark_spread(F.col("sbp_gbp_mwh"), gas)
    return j.select(*KEY, fx.alias("eur_gbp"), gas.alias("gas_gbp_mwh"), carbon.alias("carbon_gbp_mwh"),
                    spread.alias("spark_spread_gbp_mwh"),
                    ec.clean_spark_spread(spread, carbon).alias("clean_spark_spread_gbp_mwh"))


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """The fact's measures rounded for reporting, with the month label."""
    f = MarketInputs(spark, root).fact_rows
    return f.select(*KEY, month_label_col(F.col("date")).alias("month"),
                    *[round2(F.col(c)).alias(c) for c in FACT_COLUMNS[2:]])


def non_null_measure(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a buy price."""
    return cleaning.non_null(MarketInputs(spark, root).fact_rows, "sbp_gbp_mwh")


def ordered_fact(spark: SparkSession, root: str) -> DataFrame:
    return MarketInputs(spark, root).fact


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five staged fuel readings in key order, with the table's row count."""
    fuel = MarketInputs(spark, root).stg_fuel
    order = [F.col(c).asc_nulls_first() for c in ("date", "settlement_period", "fuel_type", "generation_mw")]
    counted = Observation()  # counts the rows on their way to the sort, so that they are staged once
    head = fuel.observe(counted, F.count(F.lit(1)).alias("total_rows")).orderBy(*order).limit(5)
    return spark.createDataFrame(head.collect(), fuel.schema).withColumn("total_rows", F.lit(counted.get["total_rows"]).cast("long"))


def table_sink(spark: SparkSession, root: str) -> DataFrame:
    """Writes the staged price table and reports its row count."""
    m = MarketInputs(spark, root)
    path = publish_table(spark, m.stg_prices, run_dir(spark, "sink"), "stg_system_prices")
    return spark.createDataFrame([("stg_system_prices", row_count(spark, path))],
                                 "table_name string, row_count bigint")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Reads a stored staging table back with its key types re-normalised."""
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "scan")
    publish_table(spark, m.stg_prices, wh, "stg_system_prices")
    return cleaning.conform(read_current(spark, wh, "stg_system_prices"), STG_SYSTEM_PRICES)


def materialize_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the fact laid out by (date, settlement_period) and reads it back."""
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "keyed")
    publish_table(spark, m.fact_rows, wh, "fact_power_market", sort_keys=KEY)
    return read_current(spark, wh, "fact_power_market")


def default_fx(spark: SparkSession, root: str) -> DataFrame:
    """Per staged price row: the exchange rate its costs use (the day's
    stored rate, or the default when the day has none)."""
    m = MarketInputs(spark, root)
    j = m.stg_prices.join(F.broadcast(m.dimension.select("date", "eur_gbp")), "date", "left")
    return j.select(*KEY, ec.default_fx(F.col("eur_gbp")).alias("eur_gbp"))


def safe_percent(spark: SparkSession, root: str) -> DataFrame:
    """Per period: wind and total generation and their percentage, null on
    a zero or missing total."""
    from gridspread.operators.wind import generation_totals_landed
    m = MarketInputs(spark, root)
    t = generation_totals_landed(m.table("fuel_records"), m.calls)
    return t.select(*KEY, "wind_generation_mw", "total_generation_mw",
                    ec.safe_percent(F.col("wind_generation_mw"), F.col("total_generation_mw")).alias("pct"))


def month_label(spark: SparkSession, root: str) -> DataFrame:
    """Every fact date with its month label."""
    d = MarketInputs(spark, root).fact_keys.select("date").distinct()
    return d.select("date", month_label_col(F.col("date")).alias("month"))


def gas_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension day: gas in pence per therm and in GBP per thermal MWh."""
    dim = MarketInputs(spark, root).dimension
    return dim.select("date", "gas_p_per_therm", ec.gas_cost(F.col("gas_p_per_therm")).alias("gas_gbp_mwh"))


def carbon_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension day: carbon in EUR per tonne and in GBP per electric MWh."""
    dim = MarketInputs(spark, root).dimension
    return dim.select("date", "carbon_eur_per_tco2",
                      ec.carbon_cost(F.col("carbon_eur_per_tco2"), ec.default_fx(F.col("eur_gbp"))).alias(
                          "carbon_gbp_mwh"))


def spark_spread(spark: SparkSession, root: str) -> DataFrame:
    f = MarketInputs(spark, root).fact_costs
    return f.select(*KEY, "sbp_gbp_mwh", "gas_gbp_mwh", "spark_spread_gbp_mwh")


def clean_spark_spread(spark: SparkSession, root: str) -> DataFrame:
    f = MarketInputs(spark, root).fact_costs
    return f.select(*KEY, "spark_spread_gbp_mwh", "carbon_gbp_mwh", "clean_spark_spread_gbp_mwh")


def legacy_casts(spark: SparkSession, root: str) -> DataFrame:
    """The legacy system-price texts beside their lenient casts."""
    from gridspread.functions import legacy as lg
    t = MarketInputs(spark, root).table("system_prices")
    return t.select(
        "settlement_date", lg.legacy_date(F.col("settlement_date")).alias("date"),
        "settlement_period", lg.legacy_int(F.col("settlement_period")).alias("period"),
        "system_buy_price", lg.legacy_double(F.col("system_buy_price")).alias("sbp"),
    )


def _gate(spark: SparkSession, root: str, column: str) -> DataFrame:
    from gridspread.operators.quality import fact_gate
    g = fact_gate(MarketInputs(spark, root).fact_keys)
    return g.select(column, (F.col(column) == 0).alias("passed") if column != "total_rows"
                    else (F.col(column) > 0).alias("passed"))


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    return _gate(spark, root, "total_rows")


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return _gate(spark, root, "null_key_rows")


def check_period_range(spark: SparkSession, root: str) -> DataFrame:
    return _gate(spark, root, "bad_period_rows")
