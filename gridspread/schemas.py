"""Spark schemas of the typed tables."""

from pyspark.sql import types as T

KEY = ["date", "settlement_period"]

STG_SYSTEM_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("settlement_period", T.IntegerType()),
    T.StructField("sbp_gbp_mwh", T.DoubleType()),
    T.StructField("ssp_gbp_mwh", T.DoubleType()),
])

STG_FUEL_MIX = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("settlement_period", T.IntegerType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("generation_mw", T.DoubleType()),
])

STG_DEMAND = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("settlement_period", T.IntegerType()),
    T.StructField("demand_mw", T.DoubleType()),
])

DIM_COMMODITY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("gas_p_per_therm", T.DoubleType()),
    T.StructField("carbon_eur_per_tco2", T.DoubleType()),
    T.StructField("eur_gbp", T.DoubleType()),
])

FACT_COLUMNS = [
    "date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh", "wind_pct",
    "gas_gbp_mwh", "carbon_gbp_mwh", "spark_spread_gbp_mwh", "clean_spark_spread_gbp_mwh",
]

FACT = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("settlement_period", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in FACT_COLUMNS[2:]]
)

TABLE_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
