"""Each job against the reference SQL that states what it returns (DuckDB)."""

import os

import pytest

from layerline.jobs import passenger_queries as pq
from layerline.jobs import pipelines as pl
from layerline.jobs import sales_queries as sq
from layerline.plans import passengers_sql as psql
from layerline.plans import sales_sql as ssql
from tests.compare import assert_same_rows

CASES = [
    ("daily_metrics", sq.run_daily_metrics, ssql.DAILY_METRICS_SQL, False),
    ("monthly_metrics", sq.run_monthly_metrics, ssql.MONTHLY_METRICS_SQL, False),
    ("country_metrics", sq.run_country_metrics, ssql.COUNTRY_METRICS_SQL, False),
    ("product_metrics", sq.run_product_metrics, ssql.PRODUCT_METRICS_SQL, False),
    ("return_metrics", pl.run_return_metrics, ssql.RETURN_METRICS_SQL, False),
    ("customer_metrics", sq.run_customer_metrics, ssql.CUSTOMER_METRICS_SQL, False),
    ("customer_rfm", sq.run_customer_rfm, ssql.CUSTOMER_RFM_SQL, False),
    ("adaptive_score", pq.run_adaptive_score, psql.ADAPTIVE_SCORE_SQL, False),
    ("top_customers", sq.run_top_customers, ssql.TOP_CUSTOMERS_SQL, True),
    ("rfm_segments", sq.run_rfm_segments, ssql.RFM_SEGMENTS_SQL, False),
    ("rfm_segments_by_country", sq.run_rfm_segments_by_country, ssql.RFM_SEGMENTS_BY_COUNTRY_SQL, False),
    ("column_completeness", sq.run_column_completeness, ssql.COLUMN_COMPLETENESS_SQL, False),
    ("dim_customer", sq.run_dim_customer, ssql.DIM_CUSTOMER_SQL, False),
    ("dim_product", sq.run_dim_product, ssql.DIM_PRODUCT_SQL, False),
    ("cleaning_audit", sq.run_cleaning_audit, ssql.CLEANING_AUDIT_SQL, False),
    ("sales_overview", sq.run_sales_overview, ssql.SALES_OVERVIEW_SQL, False),
    ("top_products", sq.run_top_products, ssql.TOP_PRODUCTS_SQL, True),
    ("top_countries", sq.run_top_countries, ssql.TOP_COUNTRIES_SQL, True),
    ("monthly_sales", sq.run_monthly_sales, ssql.MONTHLY_SALES_SQL, True),
    ("returns_summary", sq.run_returns_summary, ssql.RETURNS_SUMMARY_SQL, False),
    ("top_returned_products", sq.run_top_returned_products, ssql.TOP_RETURNED_PRODUCTS_SQL, True),
    ("weekday_sales", sq.run_weekday_sales, ssql.WEEKDAY_SALES_SQL, True),
    ("monthly_growth", sq.run_monthly_growth, ssql.MONTHLY_GROWTH_SQL, True),
    ("latest_daily_metrics", sq.run_latest_daily_metrics, ssql.LATEST_DAILY_METRICS_SQL, False),
    ("country_monthly_metrics", sq.run_country_monthly_metrics, ssql.COUNTRY_MONTHLY_METRICS_SQL, False),
    ("country_monthly_growth", sq.run_country_monthly_growth, ssql.COUNTRY_MONTHLY_GROWTH_SQL, False),
    ("product_return_rate", sq.run_product_return_rate, ssql.PRODUCT_RETURN_RATE_SQL, False),
    ("customer_cohort_retention", sq.run_customer_cohort_retention, ssql.CUSTOMER_COHORT_RETENTION_SQL, False),
    ("invoice_summary", sq.run_invoice_summary, ssql.INVOICE_SUMMARY_SQL, False),
    ("customer_monthly_spend", sq.run_customer_monthly_spend, ssql.CUSTOMER_MONTHLY_SPEND_SQL, False),
    ("product_code_conflicts", sq.run_product_code_conflicts, ssql.PRODUCT_CODE_CONFLICTS_SQL, False),
    ("customer_multi_country", sq.run_customer_multi_country, ssql.CUSTOMER_MULTI_COUNTRY_SQL, False),
    ("late_arrival_report", sq.run_late_arrival_report, ssql.LATE_ARRIVAL_REPORT_SQL, False),
    ("resent_line_report", sq.run_resent_line_report, ssql.RESENT_LINE_REPORT_SQL, False),
    ("null_counts", sq.run_null_counts, ssql.NULL_COUNTS_SQL, False),
    ("overall_completeness", sq.run_overall_completeness, ssql.OVERALL_COMPLETENESS_SQL, False),
    ("uniqueness_report", sq.run_uniqueness_report, ssql.UNIQUENESS_REPORT_SQL, False),
    ("numeric_summary", sq.run_numeric_summary, ssql.NUMERIC_SUMMARY_SQL, False),
    ("raw_quality_score", sq.run_raw_quality_score, ssql.RAW_QUALITY_SCORE_SQL, False),
    ("repeat_purchase_rate", sq.run_repeat_purchase_rate, ssql.REPEAT_PURCHASE_RATE_SQL, False),
    ("basket_size_distribution", sq.run_basket_size_distribution, ssql.BASKET_SIZE_DISTRIBUTION_SQL, False),
    ("price_history", sq.run_price_history, ssql.PRICE_HISTORY_SQL, False),
    ("products_bought_together", sq.run_products_bought_together, ssql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("product_recommendations", sq.run_product_recommendations, ssql.PRODUCT_RECOMMENDATIONS_SQL, False),
    ("rfm_segment_migration", sq.run_rfm_segment_migration, ssql.RFM_SEGMENT_MIGRATION_SQL, False),
    ("revenue_restatement", sq.run_revenue_restatement, ssql.REVENUE_RESTATEMENT_SQL, False),
    ("active_customers", sq.run_active_customers, ssql.ACTIVE_CUSTOMERS_SQL, False),
    ("revenue_concentration", sq.run_revenue_concentration, ssql.REVENUE_CONCENTRATION_SQL, False),
    ("daily_orders_forecast", sq.run_daily_orders_forecast, ssql.DAILY_ORDERS_FORECAST_SQL, False),
    ("return_origins", sq.run_return_origins, ssql.RETURN_ORIGINS_SQL, False),
    ("feed_health_report", pl.run_feed_health_report, ssql.FEED_HEALTH_REPORT_SQL, False),
    ("sales_quality_report", pl.run_sales_quality_report, ssql.SALES_QUALITY_REPORT_SQL, False),
    ("passenger_silver_clean", pl.run_passenger_silver_clean, psql.PASSENGER_SILVER_SQL, False),
    ("passenger_gold_features", pl.run_passenger_gold_features, psql.PASSENGER_GOLD_SQL, False),
    ("passenger_outcome_summary", pq.run_passenger_outcome_summary, psql.PASSENGER_OUTCOME_SUMMARY_SQL, False),
    ("class_sex_profile", pq.run_class_sex_profile, psql.CLASS_SEX_PROFILE_SQL, False),
    ("port_profile", pl.run_port_profile, psql.PORT_PROFILE_SQL, False),
    ("outcome_rate_by_class", pq.run_outcome_rate_by_class, psql.OUTCOME_RATE_BY_CLASS_SQL, False),
    ("outcome_rate_by_sex", pq.run_outcome_rate_by_sex, psql.OUTCOME_RATE_BY_SEX_SQL, False),
    ("outcome_rate_by_age_band", pq.run_outcome_rate_by_age_band, psql.OUTCOME_RATE_BY_AGE_BAND_SQL, False),
    ("describe_numeric", pq.run_describe_numeric, psql.DESCRIBE_NUMERIC_SQL, False),
    ("table_profile", pq.run_table_profile, psql.TABLE_PROFILE_SQL, False),
    ("passenger_quality_check", pl.run_passenger_quality_check, psql.PASSENGER_QUALITY_CHECK_SQL, False),
    ("fare_quartile_bins", pq.run_fare_quartile_bins, psql.FARE_QUARTILE_BINS_SQL, False),
    ("age_equal_width_bins", pq.run_age_equal_width_bins, psql.AGE_EQUAL_WIDTH_BINS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
