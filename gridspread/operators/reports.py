"""Report queries over the market fact.

Every report is an aggregate, a filter or a top-k over the fact.  Global
ranks use :func:`gridspread.operators.rank.global_row_number`; quartiles use
cumulative counts over distinct values (carbon cost has at most one value
per dimension day, so that table is bounded by the calendar); top-k
reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k merged on one task (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspread.functions.reporting import count_where, month_label, round2
from gridspread.operators.rank import global_row_number
from gridspread.schemas import KEY


def price_duration(fact: DataFrame) -> DataFrame:
    """Every non-null buy price with its rank from the highest (1..n)."""
    p = fact.where(F.col("sbp_gbp_mwh").isNotNull()).select(F.col("sbp_gbp_mwh").alias("price"))
    return global_row_number(p, [F.col("price").desc()], "rank_desc")


def rank_with_total(fact: DataFrame) -> DataFrame:
    """Non-null carbon costs with ascending row number and the total count."""
    c = fact.where(F.col("carbon_gbp_mwh").isNotNull()).select("carbon_gbp_mwh")
    return global_row_number(c, [F.col("carbon_gbp_mwh").asc()], "rn", total="n")


def value_at_ranks(values: DataFrame, column: str, fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Min, max and the values at 1-based ranks ``floor(n * num / den)``.

    Works on (distinct value, count) pairs with a running count, so only
    one row per distinct value is ordered.  Rank 0 gives null; no values
    give one row of nulls.
    """
    d = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allrows = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = d.select(column, F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(allrows).alias("_n"))
    aggs = [F.min(column).alias("min_value"), F.max(column).alias("max_value")]
    for name, (num, den) in fractions.items():
        r = F.floor((F.col("_n") * F.lit(num)).cast("long") / F.lit(den)).cast("long")
        aggs.append(F.min(F.when((r >= 1) & (F.col("_cum") >= r), F.col(column))).alias(name))
    return w.agg(*aggs)


def carbon_quartiles(fact: DataFrame) -> DataFrame:
    """Min, max and floor-of-rank quartiles of the carbon cost per fact row."""
    return value_at_ranks(
        fact.select("carbon_gbp_mwh"), "carbon_gbp_mwh",
        {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)},
    )


def negative_price_events(fact: DataFrame) -> DataFrame:
    """Periods with a buy price below zero, cheapest first, rounded for reporting."""
    return (
        fact.where(F.col("sbp_gbp_mwh") < 0)
        .orderBy("sbp_gbp_mwh", *KEY)
        .select(
            *KEY,
            round2(F.col("sbp_gbp_mwh")).alias("sbp"),
            round2(F.col("clean_spark_spread_gbp_mwh")).alias("css"),
            round2(F.col("gas_gbp_mwh")).alias("gas"),
            round2(F.col("carbon_gbp_mwh")).alias("carbon"),
        )
    )


def clean_spread_range(fact: DataFrame) -> DataFrame:
    c = F.col("clean_spark_spread_gbp_mwh")
    return fact.agg(F.min(c).alias("min_css"), F.max(c).alias("max_css"),
                    round2(F.avg(c)).alias("avg_css"))


def null_profile(fact: DataFrame) -> DataFrame:
    """Null counts of the keys and prices; all null on an empty fact."""
    def n(c):
        return F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}")
    return fact.agg(
        n("date"), n("settlement_period"),
        F.sum(F.col("sbp_gbp_mwh").isNull().cast("long")).alias("null_sbp"),
        F.sum(F.col("ssp_gbp_mwh").isNull().cast("long")).alias("null_ssp"),
    )


def daily_row_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date").agg(F.count(F.lit(1)).alias("row_count")).orderBy("date")


def short_days(fact: DataFrame, min_periods: int = 46) -> DataFrame:
    """Dates with fewer than ``min_periods`` distinct settlement periods.

    Distinct periods are counted by first reducing to distinct
    (date, period) pairs, which is a partial aggregate, not a per-date set.
    """
    pairs = fact.where(F.col("date").isNotNull() & F.col("settlement_period").isNotNull()).select(*KEY).distinct()
    return (
        pairs.groupBy("date").agg(F.count(F.lit(1)).alias("n_periods"))
        .where(F.col("n_periods") < min_periods).orderBy("date")
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(month_label(F.col("date")).alias("month"))
        .agg(round2(F.avg("sbp_gbp_mwh")).alias("avg_sbp"),
             round2(F.avg("wind_pct")).alias("avg_wind_pct"),
             round2(F.avg("clean_spark_spread_gbp_mwh")).alias("avg_css"))
        .orderBy("month")
    )


def commodity_coverage(stg_prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Price rows joined to the dimension: total, without gas, without carbon."""
    j = stg_prices.select("date").join(
        F.broadcast(dim.select("date", "gas_p_per_therm", "carbon_eur_per_tco2")), "date", "left")
    return j.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("gas_p_per_therm").isNull()).alias("missing_gas"),
        count_where(F.col("carbon_eur_per_tco2").isNull()).alias("missing_carbon"),
    )


def latest_spreads(fact: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` periods, oldest first (a top-k, then a tiny sort)."""
    order = [F.col("date").desc_nulls_last(), F.col("settlement_period").desc_nulls_last(),
             F.col("sbp_gbp_mwh").desc_nulls_last()]
    last = fact.orderBy(*order).limit(n)
    return last.orderBy(
        F.col("date").asc_nulls_first(), F.col("settlement_period").asc_nulls_first(),
        F.col("sbp_gbp_mwh").asc_nulls_first(),
    ).select("date", "settlement_period", "sbp_gbp_mwh", "spark_spread_gbp_mwh",
             "clean_spark_spread_gbp_mwh")


def staged_preview(stg_prices: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` staged price rows in key order with the table's row count."""
    order = [F.col(c).asc_nulls_first() for c in ("date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh")]
    head = stg_prices.orderBy(*order).limit(n)
    total = stg_prices.agg(F.count(F.lit(1)).alias("total_rows"))
    w = Window.orderBy(*order)
    return (
        head.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
        .select(F.row_number().over(w).cast("int").alias("row_no"), "date", "settlement_period",
                "sbp_gbp_mwh", "ssp_gbp_mwh", "total_rows")
    )


def duplicate_price_keys(stg_prices: DataFrame) -> DataFrame:
    return (
        stg_prices.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.count_distinct("sbp_gbp_mwh").alias("distinct_sbp"))
        .where(F.col("row_count") >= 2)
    )


def daily_market_summary(fact: DataFrame) -> DataFrame:
    s = F.col("sbp_gbp_mwh")
    return fact.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias("avg_sbp"), F.min(s).alias("min_sbp"), F.max(s).alias("max_sbp"),
        F.stddev_samp(s).alias("sd_sbp"),
        F.avg("wind_pct").alias("avg_wind_pct"),
        F.avg("clean_spark_spread_gbp_mwh").alias("avg_css"),
        count_where(s < 0).alias("negative_periods"),
    )


def intraday_price_profile(fact: DataFrame) -> DataFrame:
    """Per settlement period number: days, rows and mean measures.

    ``days`` counts distinct dates through a per-(period, date) partial
    aggregate rather than a per-group set.
    """
    per_day = fact.groupBy("settlement_period", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("sbp_gbp_mwh").alias("_s_sbp"), F.count("sbp_gbp_mwh").alias("_n_sbp"),
        F.sum("clean_spark_spread_gbp_mwh").alias("_s_css"), F.count("clean_spark_spread_gbp_mwh").alias("_n_css"),
        F.sum("wind_pct").alias("_s_w"), F.count("wind_pct").alias("_n_w"),
    )
    return per_day.groupBy("settlement_period").agg(
        F.count("date").alias("days"),
        F.sum("_rows").alias("rows"),
        (F.sum("_s_sbp") / F.sum("_n_sbp")).alias("avg_sbp"),
        (F.sum("_s_css") / F.sum("_n_css")).alias("avg_css"),
        (F.sum("_s_w") / F.sum("_n_w")).alias("avg_wind_pct"),
    )


def spread_by_wind_band(fact: DataFrame) -> DataFrame:
    s = F.col("sbp_gbp_mwh")
    return (
        fact.where(F.col("wind_pct").isNotNull())
        .groupBy((F.floor(F.col("wind_pct") / 10) * 10).cast("int").alias("wind_band"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.avg(s).alias("avg_sbp"),
             F.avg("clean_spark_spread_gbp_mwh").alias("avg_css"),
             F.avg(F.when(s.isNotNull(), (s < 0).cast("double"))).alias("negative_share"))
    )


def wind_price_slope(fact: DataFrame) -> DataFrame:
    """Per month: least-squares line of buy price on wind share, and
    correlation, from built-in moment aggregates."""
    both = F.col("sbp_gbp_mwh").isNotNull() & F.col("wind_pct").isNotNull()
    x = F.when(both, F.col("wind_pct"))
    y = F.when(both, F.col("sbp_gbp_mwh"))
    g = fact.groupBy(month_label(F.col("date")).alias("month")).agg(
        F.count(x).alias("n"),
        F.covar_samp(x, y).alias("_cov"), F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
    )
    ok_x = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok_x, F.col("_cov") / F.col("_vx"))
    return g.select(
        "month", "n", slope.alias("slope"),
        F.when(ok_x, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok_x & (F.col("_vy") > 0), F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
    )


def gas_plant_earnings(fact: DataFrame, hours_per_period: float = 0.5) -> DataFrame:
    css = F.col("clean_spark_spread_gbp_mwh")
    return fact.groupBy(month_label(F.col("date")).alias("month")).agg(
        F.count(css).alias("priced_periods"),
        count_where(css > 0).alias("running_periods"),
        F.coalesce(F.sum(F.when(css > 0, css * F.lit(hours_per_period))), F.lit(0.0)).alias("margin_gbp_per_mw"),
    )


def top_price_periods(fact: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("sbp_gbp_mwh").desc(), F.col("date").asc(), F.col("settlement_period").asc(),
             F.col("wind_pct").asc_nulls_first(), F.col("clean_spark_spread_gbp_mwh").asc_nulls_first()]
    top = fact.where(F.col("sbp_gbp_mwh").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "date", "settlement_period", "sbp_gbp_mwh", "wind_pct", "clean_spark_spread_gbp_mwh",
    )


def negative_price_months(fact: DataFrame) -> DataFrame:
    s = F.col("sbp_gbp_mwh")
    g = fact.groupBy(month_label(F.col("date")).alias("month")).agg(
        F.count(s).alias("priced_periods"), count_where(s < 0).alias("negative_periods"),
        F.min(s).alias("min_sbp"),
    )
    return g.select("month", "priced_periods", "negative_periods",
                    F.when(F.col("priced_periods") > 0,
                           F.col("negative_periods") / F.col("priced_periods")).alias("negative_share"),
                    "min_sbp")


def approx_price_duration(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the price-duration curve.

    Decile k targets descending rank ``t = ceil(k n / 10)``, which is
    ascending rank ``n - t + 1``.  ``percentile_approx`` (a mergeable
    quantile summary built per partition and merged, no sort of the rows)
    is asked for a fraction just inside that rank; its rank error is at
    most ``n / accuracy``, within the stated 1% for ``accuracy >= 100``.
    Only ``n`` reaches the driver.
    """
    s = fact.where(F.col("sbp_gbp_mwh").isNotNull()).select(F.col("sbp_gbp_mwh").alias("v"))
    n = s.count()
    spark = fact.sparkSession
    if n == 0:
        return spark.createDataFrame([], "decile int, price double")
    deciles = list(range(1, 10))
    fractions = [(n - (-(-k * n // 10)) + 0.5) / n for k in deciles]
    q = s.agg(F.percentile_approx("v", F.array(*[F.lit(f) for f in fractions]), accuracy).alias("qs"))
    dec = F.array(*[F.lit(k) for k in deciles])
    return q.select(F.inline(F.arrays_zip(dec.alias("decile"), F.col("qs").alias("price")))).select(
        F.col("decile").cast("int").alias("decile"), F.col("price").cast("double").alias("price"))
