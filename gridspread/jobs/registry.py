"""Name-to-job index of every runnable job, for command-line use and tests."""

from __future__ import annotations

from gridspread.jobs import audits, fetch, market, operators, pipelines, reports, streams, supply

JOBS = {
    "fetch_and_stage": fetch.fetch_and_stage,
    "feed_fetch": fetch.feed_fetch,
    "feed_source": fetch.feed_source,
    "envelope_flatten": fetch.envelope_flatten,
    "history_fact": supply.history_fact,
    "battery_dispatch": supply.battery_dispatch,
    "fact_as_known": supply.fact_as_known,
    "outage_overlap": supply.outage_overlap,
    "price_regimes": supply.price_regimes,
    "wind_price_curve": supply.wind_price_curve,
    "demand_tightness": supply.demand_tightness,
    "fuel_mix_shares": supply.fuel_mix_shares,
    "spread_duration": supply.spread_duration,
    "price_gaps": supply.price_gaps,
    "negative_price_spells": supply.negative_price_spells,
    "price_drivers": supply.price_drivers,
    "demand_forecast_drift": supply.demand_forecast_drift,
    "market_fact": market.market_fact,
    "market_fact_sql": market.market_fact_sql,
    "fact_routes_agree": market.fact_routes_agree,
    "stage_system_prices": market.stage_system_prices,
    "stage_fuel_mix": market.stage_fuel_mix,
    "stage_demand": market.stage_demand,
    "generation_totals": market.generation_totals,
    "wind_share": market.wind_share,
    "wind_share_daily": market.wind_share_daily,
    "load_gas_csv": market.load_gas_csv,
    "load_carbon_csv": market.load_carbon_csv,
    "resolve_price_column": market.resolve_price_column,
    "price_column_gate": market.price_column_gate,
    "dimension_gate": market.dimension_gate,
    "commodity_fill_audit": market.commodity_fill_audit,
    "envelope_check": market.envelope_check,
    "request_plan": market.request_plan,
    "publish_window_filter": market.publish_window_filter,
    "price_duration": reports.price_duration,
    "rank_with_total": reports.rank_with_total,
    "carbon_quartiles": reports.carbon_quartiles,
    "negative_price_events": reports.negative_price_events,
    "clean_spread_range": reports.clean_spread_range,
    "null_profile": reports.null_profile,
    "daily_row_counts": reports.daily_row_counts,
    "short_days": reports.short_days,
    "monthly_summary": reports.monthly_summary,
    "commodity_coverage": reports.commodity_coverage,
    "latest_spreads": reports.latest_spreads,
    "staged_preview": reports.staged_preview,
    "duplicate_price_keys": reports.duplicate_price_keys,
    "daily_market_summary": reports.daily_market_summary,
    "intraday_price_profile": reports.intraday_price_profile,
    "spread_by_wind_band": reports.spread_by_wind_band,
    "wind_price_slope": reports.wind_price_slope,
    "gas_plant_earnings": reports.gas_plant_earnings,
    "top_price_periods": reports.top_price_periods,
    "negative_price_months": reports.negative_price_months,
    "approx_price_duration": reports.approx_price_duration,
    "ingest_feeds": pipelines.ingest_feeds,
    "resume_ingest": pipelines.resume_ingest,
    "commodity_dimension": pipelines.commodity_dimension,
    "publish_fact": pipelines.publish_fact,
    "upsert_fact_days": pipelines.upsert_fact_days,
    "publish_analysis_views": pipelines.publish_analysis_views,
    "refresh_all": pipelines.refresh_all,
    "migrate_legacy": pipelines.migrate_legacy,
    "migrate_system_prices": pipelines.migrate_system_prices,
    "migrate_fuel_mix": pipelines.migrate_fuel_mix,
    "migrate_demand": pipelines.migrate_demand,
    "migrate_commodity_prices": pipelines.migrate_commodity_prices,
    "migration_constraints": pipelines.migration_constraints,
    "legacy_cast_audit": pipelines.legacy_cast_audit,
    "fact_gate": pipelines.fact_gate,
    "feed_value_audit": audits.feed_value_audit,
    "feed_landing_audit": audits.feed_landing_audit,
    "fuel_generation_daily": audits.fuel_generation_daily,
    "unit_reporting_coverage": audits.unit_reporting_coverage,
    "approx_unit_count": audits.approx_unit_count,
    "late_fuel_readings": audits.late_fuel_readings,
    "demand_by_period": audits.demand_by_period,
    "stream_stage_system_prices": streams.stream_stage_system_prices,
    "stream_stage_fuel_mix": streams.stream_stage_fuel_mix,
    "stream_wind_share": streams.stream_wind_share,
    "stream_negative_price_alerts": streams.stream_negative_price_alerts,
    "stream_fact_refresh": streams.stream_fact_refresh,
    "merge_price_revisions": streams.merge_price_revisions,
    "merge_fuel_revisions": streams.merge_fuel_revisions,
    "rename_project": operators.rename_project,
    "drop_null_keys": operators.drop_null_keys,
    "demand_alias": operators.demand_alias,
    "fuel_type_filter": operators.fuel_type_filter,
    "union_batches": operators.union_batches,
    "normalize_date": operators.normalize_date,
    "coerce_period": operators.coerce_period,
    "coerce_number": operators.coerce_number,
    "strip_thousands": operators.strip_thousands,
    "is_wind": operators.is_wind,
    "daily_mean_price": operators.daily_mean_price,
    "commodity_outer_join": operators.commodity_outer_join,
    "forward_fill": operators.forward_fill,
    "backward_fill": operators.backward_fill,
    "fx_rate_column": operators.fx_rate_column,
    "price_commodity_join": operators.price_commodity_join,
    "price_wind_join": operators.price_wind_join,
    "costs_and_spreads": operators.costs_and_spreads,
    "round_measures": operators.round_measures,
    "non_null_measure": operators.non_null_measure,
    "ordered_fact": operators.ordered_fact,
    "first_rows": operators.first_rows,
    "table_sink": operators.table_sink,
    "table_scan": operators.table_scan,
    "materialize_keyed": operators.materialize_keyed,
    "analysis_views": pipelines.publish_analysis_views,
    "wind_subtotal_join": market.generation_totals,
    "default_fx": operators.default_fx,
    "safe_percent": operators.safe_percent,
    "month_label": operators.month_label,
    "gas_cost": operators.gas_cost,
    "carbon_cost": operators.carbon_cost,
    "spark_spread": operators.spark_spread,
    "clean_spark_spread": operators.clean_spark_spread,
    "legacy_casts": operators.legacy_casts,
    "check_non_empty": operators.check_non_empty,
    "check_null_keys": operators.check_null_keys,
    "check_period_range": operators.check_period_range,
    "check_not_all_null": market.price_column_gate,
    "check_dimension_complete": market.dimension_gate,
    "check_constraints": pipelines.migration_constraints,
}
