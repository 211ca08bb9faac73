"""Named jobs of the library, for the command line and the test suite.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
landed tables, and returns a DataFrame.
"""

from __future__ import annotations

from riverbed.plans import bike, messages, names, sales, sales_customers, streams, taxi

JOBS = {
    # taxi
    "taxi_stage_yellow": taxi.staged_yellow_job,
    "taxi_stage_green": taxi.staged_green_job,
    "taxi_zones_clean": taxi.zones_job,
    "taxi_fact_trips": taxi.fact_trips_job,
    "taxi_monthly_zone_revenue": taxi.monthly_zone_revenue_job,
    "taxi_staging_tests": taxi.staging_tests_job,
    "taxi_previous_month_window": taxi.previous_month_window_job,
    "taxi_payment_mix": taxi.payment_mix_job,
    # sales warehouse
    "sales_clean_customers": sales.clean_customers_job,
    "sales_clean_products": sales.clean_products_job,
    "sales_clean_order_lines": sales.clean_order_lines_job,
    "sales_clean_erp_customers": sales.clean_erp_customers_job,
    "sales_clean_erp_locations": sales.clean_erp_locations_job,
    "sales_clean_categories": sales.clean_categories_job,
    "sales_dim_customers": sales.dim_customers_job,
    "sales_dim_products": sales.dim_products_job,
    "sales_fact": sales.fact_sales_job,
    "sales_orders_wide": sales.orders_wide_job,
    "sales_profit_extract": sales.profit_extract_job,
    "sales_product_catalog": sales.product_catalog_job,
    "sales_order_date_span": sales.order_date_span_job,
    "sales_kpis": sales.sales_kpis_job,
    "customers_by_country": sales.customers_by_country_job,
    "customers_by_gender": sales.customers_by_gender_job,
    "products_by_category": sales.products_by_category_job,
    "revenue_by_category": sales.revenue_by_category_job,
    "revenue_by_customer": sales.revenue_by_customer_job,
    "monthly_sales": sales.monthly_sales_job,
    "running_monthly_sales": sales.running_monthly_sales_job,
    "customer_segments": sales.customer_segments_job,
    "product_cost_bands": sales.product_cost_bands_job,
    "product_year_performance": sales.product_year_performance_job,
    "top_products_by_revenue": sales.top_products_job,
    "bottom_products_by_revenue": sales.bottom_products_job,
    "sales_null_audit": sales.null_audit_job,
    "sales_key_checks": sales.key_checks_job,
    "sales_customer_export": sales.customer_export_job,
    "sales_warehouse_load": sales.warehouse_load_job,
    # names
    "names_summary": names.names_summary_job,
    "enduring_names": names.enduring_names_job,
    "ranked_names_by_sex": names.ranked_names_by_sex_job,
    "gender_neutral_names": names.gender_neutral_names_job,
    "gender_neutral_names_in_year": names.gender_neutral_names_in_year_job,
    "births_by_year": names.births_by_year_job,
    "top_name_pivot": names.top_name_pivot_job,
    "years_at_top": names.years_at_top_job,
    "longest_top_streak": names.longest_top_streak_job,
    "top_names_per_year": names.top_names_per_year_job,
    "top_names_in_range": names.top_names_in_range_job,
    "enrichment_candidates": names.enrichment_candidates_job,
    "names_rising_names": names.rising_names_job,
    # bike
    "bike_clean_trips": bike.clean_trips_job,
    "bike_weather_hourly": bike.weather_hourly_job,
    "bike_trip_facts": bike.trip_facts_job,
    "bike_top_start_stations": bike.top_start_stations_job,
    "bike_top_end_stations": bike.top_end_stations_job,
    "bike_monthly_rides_by_rider": bike.monthly_rides_by_rider_job,
    "bike_monthly_rides_by_vehicle": bike.monthly_rides_by_vehicle_job,
    "bike_rides_by_hour": bike.rides_by_hour_job,
    "bike_peak_hours_weather": bike.peak_hours_job,
    "bike_trips_recent_weather": bike.recent_weather_job,
    "bike_fact_tests": bike.fact_tests_job,
    "bike_archive_listing": bike.archive_listing_job,
    "bike_pending_archives": bike.pending_archives_job,
    "bike_station_net_flow": bike.station_net_flow_job,
    # stations, ticks and green trip streams
    "station_info_ingest": streams.station_info_job,
    "station_status_ingest": streams.station_status_job,
    "station_latest_status": streams.latest_status_job,
    "station_availability": streams.station_availability_job,
    "station_total_docks": streams.total_docks_job,
    "tick_events_ingest": streams.tick_events_job,
    "tick_minute_counts": streams.tick_minute_counts_job,
    "green_trip_events": streams.green_trip_events_job,
    # landed message validation, publishing and enrichment
    "message_decode_quarantine": messages.quarantine_job,
    "trips_publish_json": messages.publish_green_trips_job,
    "names_figure_enrichment": names.figure_enrichment_job,
    "name_meaning_extract": names.name_meaning_job,
    "names_profiles": names.name_profiles_job,
    # planning
    "taxi_service_share": taxi.service_share_job,
    "taxi_route_times": taxi.route_times_job,
    "sales_margin_by_month": sales.margin_by_month_job,
    "sales_publish_views": sales.publish_views_job,
    "sales_active_customers": sales_customers.active_customers_job,
    "sales_schema_checks": sales.schema_checks_job,
    "products_bought_together": sales.bought_together_job,
    "station_outages": streams.station_outages_job,
    "station_network_history": streams.network_history_job,
    "bike_demand_forecast": bike.demand_forecast_job,
}
