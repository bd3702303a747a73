"""Market economics as column expressions.

Units: prices in GBP/MWh of electricity, gas in pence per therm, carbon
in EUR per tonne of CO2.  The operation order follows the published
definitions (convert gas to GBP per thermal MWh, scale by heat rate,
subtract from the power price, then subtract the carbon cost), and
constants are not pre-multiplied, so results match to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspread.params import DEFAULTS, MarketConstants


def is_wind(fuel_type: Column) -> Column:
    """Wind readings: the label upper-cased, not trimmed, equals ``WIND``.

    ``Wind`` counts; ``wind `` with a trailing space and ``OFFSHORE WIND`` do not.
    """
    return F.upper(fuel_type) == F.lit("WIND")


def safe_percent(part: Column, total: Column) -> Column:
    """``part * 100 / total``; null when the total is null or zero."""
    return F.when(total != F.lit(0.0), (part * F.lit(100.0)) / total)


def default_fx(rate: Column, k: MarketConstants = DEFAULTS) -> Column:
    return F.coalesce(rate, F.lit(k.eur_gbp))


def gas_cost(gas_p_per_therm: Column, k: MarketConstants = DEFAULTS) -> Column:
    """Pence per therm to GBP per thermal MWh."""
    return (gas_p_per_therm / F.lit(100.0)) / F.lit(k.mwh_per_therm)


def carbon_cost(carbon_eur_per_t: Column, eur_gbp: Column, k: MarketConstants = DEFAULTS) -> Column:
    """EUR per tonne to GBP per electric MWh (the heat rate is not applied)."""
    return (carbon_eur_per_t * eur_gbp) * F.lit(k.emissions_t_per_mwh)


def spark_spread(sbp: Column, gas_gbp_mwh: Column, k: MarketConstants = DEFAULTS) -> Column:
    """Power price minus the cost of the gas burned to make it."""
    return sbp - gas_gbp_mwh * F.lit(k.heat_rate)


def clean_spark_spread(spread: Column, carbon_gbp_mwh: Column) -> Column:
    """Spark spread minus the carbon cost."""
    return spread - carbon_gbp_mwh
