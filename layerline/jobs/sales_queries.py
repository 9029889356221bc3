"""Sales marts and reports as jobs over the raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerline.jobs.common import customers, invoice_lines, silver
from layerline.operators import approx, quality
from layerline.plans import customer_base, forecasts, sales, sales_reports, shopping_patterns


def run_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice day: distinct invoices, net revenue, distinct customers, average ticket."""
    return sales.daily_metrics(silver(spark, data_dir))


def run_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month (YYYY-MM): distinct invoices, net revenue, distinct customers, average ticket."""
    return sales.monthly_metrics(silver(spark, data_dir))


def run_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: distinct invoices, net revenue and distinct customers."""
    return sales.country_metrics(silver(spark, data_dir))


def run_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock code and description: net units, net revenue and distinct invoices."""
    return sales.product_metrics(silver(spark, data_dir))


def run_return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock code and description over return lines: returned units, value and invoices."""
    return sales.return_metrics(silver(spark, data_dir))


def run_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: last purchase, distinct invoices, net spend and whole days since the last purchase."""
    return sales.customer_metrics(silver(spark, data_dir))


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics with recency, frequency and monetary scores (1-5) and their total."""
    return sales.customer_rfm(customers(spark, data_dir))


def run_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer with the country of their first line."""
    return sales.dim_customer(silver(spark, data_dir))


def run_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock code with the description and unit price of its first line."""
    return sales.dim_product(silver(spark, data_dir))


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw lines, after removing repeats, and after the price filter."""
    return sales.cleaning_audit(invoice_lines(spark, data_dir))


def run_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Without returns: distinct customers, invoices, revenue and mean line amount (rounded)."""
    return sales_reports.sales_overview(silver(spark, data_dir))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest net revenue."""
    return sales_reports.top_products(run_product_metrics(spark, data_dir))


def run_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the highest net revenue."""
    return sales_reports.top_countries(run_country_metrics(spark, data_dir))


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue (rounded), invoices and customers, in month order."""
    return sales_reports.monthly_sales(run_monthly_metrics(spark, data_dir))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest net spend, with frequency and recency."""
    return sales_reports.top_customers(run_customer_metrics(spark, data_dir))


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, total and mean spend per RFM segment."""
    return sales_reports.rfm_segments(run_customer_rfm(spark, data_dir))


def run_returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross sales, returned value and the return rate in percent (rounded)."""
    return sales_reports.returns_summary(silver(spark, data_dir))


def run_top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the largest returned value."""
    return sales_reports.top_returned_products(run_return_metrics(spark, data_dir))


def run_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and revenue per weekday without returns, Sunday first."""
    return sales_reports.weekday_sales(silver(spark, data_dir))


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth in percent (rounded)."""
    return sales_reports.monthly_growth(run_monthly_metrics(spark, data_dir))


def run_latest_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent days of the daily mart."""
    return sales_reports.latest_daily_metrics(run_daily_metrics(spark, data_dir))


def run_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's customers who bought again within 90 days."""
    return sales_reports.repeat_purchase_rate(silver(spark, data_dir))


def run_basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per bucket of line count and unit count."""
    return sales_reports.basket_size_distribution(silver(spark, data_dir))


def run_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day of each unit price of each stock code."""
    return sales_reports.price_history(silver(spark, data_dir))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share at least 0.1 % of invoices, with support, confidence and lift."""
    return shopping_patterns.products_bought_together(silver(spark, data_dir))


def run_return_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return line with the purchase it most likely goes back to."""
    return shopping_patterns.return_origins(silver(spark, data_dir))


def run_next_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to buy in the latest 90 days, foretold from the time before."""
    return shopping_patterns.next_purchase_scores(silver(spark, data_dir))


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet, best first."""
    return shopping_patterns.product_recommendations(silver(spark, data_dir))


def run_rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers move between RFM segments each month."""
    return shopping_patterns.rfm_segment_migration(silver(spark, data_dir))


def run_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as it stood at month-end and with the lines that landed later."""
    return customer_base.revenue_restatement(invoice_lines(spark, data_dir))


def run_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the last 7, 30 and 365 days, per day with sales."""
    return customer_base.active_customers(silver(spark, data_dir))


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers by revenue, with running shares and ABC classes."""
    return customer_base.revenue_concentration(silver(spark, data_dir))


def run_daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foretold orders of the latest 28 days, from the time before, and of the 28 days to come."""
    return forecasts.daily_orders_forecast(silver(spark, data_dir))


def run_country_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, net revenue and customers per country and month."""
    return sales_reports.country_monthly_metrics(silver(spark, data_dir))


def run_country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth within each country."""
    return sales_reports.country_monthly_growth(run_country_monthly_metrics(spark, data_dir))


def run_product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    return sales_reports.product_return_rate(silver(spark, data_dir))


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers still buying N months after their first month, per first-month cohort."""
    return sales_reports.customer_cohort_retention(silver(spark, data_dir))


def run_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice: customer, country, time, lines, units, net amount, return flag."""
    return sales_reports.invoice_summary(silver(spark, data_dir))


def run_customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices and net spend per customer and month."""
    return sales_reports.customer_monthly_spend(silver(spark, data_dir))


def run_product_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions or prices."""
    return sales_reports.product_code_conflicts(silver(spark, data_dir))


def run_customer_multi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines name more than one country, with the dimension's country."""
    lines = silver(spark, data_dir)
    return sales_reports.customer_multi_country(lines, sales.dim_customer(lines))


def run_rfm_segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment sizes and spend per customer country."""
    rfm = sales.customer_rfm(customers(spark, data_dir))
    return sales_reports.rfm_segments_by_country(rfm, sales.dim_customer(silver(spark, data_dir)))


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: lines, unparsed invoice times, lines over 48 hours late, longest delay."""
    return sales_reports.late_arrival_report(invoice_lines(spark, data_dir))


def run_resent_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, and lines repeating a business row that landed earlier."""
    return sales_reports.resent_line_report(invoice_lines(spark, data_dir))


def run_approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per day."""
    from pyspark.sql import functions as F

    lines = silver(spark, data_dir).where(F.col("invoice_ts").isNotNull())
    return approx.approx_distinct_by(lines, [F.to_date("invoice_ts").alias("day")], "customer_id",
                                     rsd=0.01, out_col="approx_customers")


def run_approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch deciles of customer net spend (exact minimum and maximum)."""
    return approx.approx_quantiles(run_customer_metrics(spark, data_dir), "monetary", [i / 10 for i in range(11)])


def run_approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stock codes with the most units sold, returns excluded."""
    from pyspark.sql import functions as F

    kept = silver(spark, data_dir).where(~F.col("is_return"))
    return approx.top_by_sum(kept, "stock_code", "quantity", k=10, out_col="approx_units")


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every raw invoice-line column."""
    return quality.null_counts(invoice_lines(spark, data_dir))


def run_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent filled per silver column and whether it meets a 95 % target."""
    return quality.column_completeness(silver(spark, data_dir))


def run_overall_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filled cells in the raw invoice lines."""
    return quality.overall_completeness(invoice_lines(spark, data_dir))


def run_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and percent unique in the raw invoice lines."""
    return quality.uniqueness(invoice_lines(spark, data_dir))


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of quantity, unit price and amount in silver."""
    return quality.numeric_summary(silver(spark, data_dir), ["quantity", "unit_price", "amount"])


def run_raw_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, uniqueness, score and grade of the raw invoice lines."""
    return quality.quality_score(invoice_lines(spark, data_dir)).select(
        "completeness_pct", "uniqueness_pct", "score", "grade")
