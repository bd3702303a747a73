"""Market constants and validation thresholds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketConstants:
    """Physical and financial constants used by the fact build.

    The values are the conventional ones for a British combined-cycle gas
    plant: energy content of a therm, plant heat rate, emissions factor and
    a fixed EUR to GBP rate used when the dimension carries no rate.
    """

    # MWh of thermal energy in one therm.
    mwh_per_therm: float = 0.0293071
    # MWh of gas burned per MWh of electricity (CCGT heat rate).
    heat_rate: float = 1.9
    # Tonnes of CO2 emitted per MWh of electricity.
    emissions_t_per_mwh: float = 0.36
    # GBP per EUR when no rate is stored.
    eur_gbp: float = 0.86
    # A settlement day normally has 48 periods; clock-change days 46 or 50.
    min_day_periods: int = 46
    max_period: int = 50


DEFAULTS = MarketConstants()

# Feed names as they appear in the call log.
FEED_PRICES = "system_prices"
FEED_FUEL = "fuelinst"
FEED_DEMAND = "indo"
FEEDS = (FEED_PRICES, FEED_FUEL, FEED_DEMAND)

DEFAULT_BASE_URL = "https://feeds.example.invalid/v1"
DEFAULT_DEMAND_DATASET = "INDO"

# Carbon price headers in order of preference; the first present wins.
CARBON_PRICE_HEADERS = ("Price (EUR/t)", "Price (EUR/tonne)", "Price (EUR/MWhe)", "Price")
PER_MWH_HEADER = "Price (EUR/MWhe)"
