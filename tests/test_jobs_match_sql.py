"""Every job with a plain-SQL statement of its result must agree with DuckDB on the dirty test tables."""

import pytest

from cartflow import jobs
from cartflow.plans import equivalent_sql as q
from tests.compare import assert_same, duck

PAIRS = [
    (jobs.normalize_orders_job, q.NORMALIZE_ORDERS_SQL),
    (jobs.normalize_customers_job, q.NORMALIZE_CUSTOMERS_SQL),
    (jobs.validate_orders, q.VALIDATE_ORDERS_SQL),
    (jobs.validate_products, q.VALIDATE_PRODUCTS_SQL),
    (jobs.validate_customers, q.VALIDATE_CUSTOMERS_SQL),
    (jobs.validate_returns, q.VALIDATE_RETURNS_SQL),
    (jobs.validate_web_events, q.VALIDATE_WEB_EVENTS_SQL),
    (jobs.orders_kept_and_rejected, q.ORDERS_KEPT_AND_REJECTED_SQL),
    (jobs.dim_products, q.DIM_PRODUCTS_SQL),
    (jobs.dim_customers, q.DIM_CUSTOMERS_SQL),
    (jobs.fact_sales, q.FACT_SALES_SQL),
    (jobs.feature_customers, q.FEATURE_CUSTOMERS_SQL),
    (jobs.reject_log, q.REJECT_LOG_SQL),
    (jobs.total_revenue, q.TOTAL_REVENUE_SQL),
    (jobs.total_revenue_usd, q.TOTAL_REVENUE_USD_SQL),
    (jobs.return_rate_kpi, q.RETURN_RATE_KPI_SQL),
    (jobs.revenue_by_country, q.REVENUE_BY_COUNTRY_SQL),
    (jobs.revenue_by_price_tier, q.REVENUE_BY_PRICE_TIER_SQL),
    (jobs.revenue_over_time, q.REVENUE_OVER_TIME_SQL),
    (jobs.monthly_revenue_by_country, q.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    (jobs.premium_vs_standard_revenue, q.PREMIUM_VS_STANDARD_REVENUE_SQL),
    (jobs.revenue_by_currency, q.REVENUE_BY_CURRENCY_SQL),
    (jobs.orders_by_category, q.ORDERS_BY_CATEGORY_SQL),
    (jobs.return_rate_by_category, q.RETURN_RATE_BY_CATEGORY_SQL),
    (jobs.revenue_by_category, q.REVENUE_BY_CATEGORY_SQL),
    (jobs.return_reasons_by_category, q.RETURN_REASONS_BY_CATEGORY_SQL),
    (jobs.return_reason_counts, q.RETURN_REASON_COUNTS_SQL),
    (jobs.order_date_range, q.ORDER_DATE_RANGE_SQL),
    (jobs.describe_order_amounts, q.DESCRIBE_ORDER_AMOUNTS_SQL),
    (jobs.top_products_by_revenue, q.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_customers_by_spend, q.TOP_CUSTOMERS_BY_SPEND_SQL),
    (jobs.buyers_without_sessions, q.BUYERS_WITHOUT_SESSIONS_SQL),
    (jobs.customer_recency_segments, q.CUSTOMER_RECENCY_SEGMENTS_SQL),
    (jobs.repeat_purchase_rate, q.REPEAT_PURCHASE_RATE_SQL),
    (jobs.session_funnel_flags, q.SESSION_FUNNEL_FLAGS_SQL),
    (jobs.session_event_set, q.SESSION_EVENT_SET_SQL),
    (jobs.cart_abandonment_by_customer, q.CART_ABANDONMENT_BY_CUSTOMER_SQL),
    (jobs.shared_sessions, q.SHARED_SESSIONS_SQL),
    (jobs.conversion_funnel_daily, q.CONVERSION_FUNNEL_DAILY_SQL),
    (jobs.daily_active_customers, q.DAILY_ACTIVE_CUSTOMERS_SQL),
    (jobs.product_event_funnel, q.PRODUCT_EVENT_FUNNEL_SQL),
    (jobs.visitors_without_orders, q.VISITORS_WITHOUT_ORDERS_SQL),
    (jobs.customer_event_list, q.CUSTOMER_EVENT_LIST_SQL),
    (jobs.return_rate_percent_text, q.RETURN_RATE_PERCENT_TEXT_SQL),
    (jobs.dedup_orders_keep_first, q.DEDUP_ORDERS_KEEP_FIRST_SQL),
    (jobs.find_duplicate_orders, q.FIND_DUPLICATE_ORDERS_SQL),
    (jobs.rejects_by_rule, q.REJECTS_BY_RULE_SQL),
    (jobs.rejects_by_order_month, q.REJECTS_BY_ORDER_MONTH_SQL),
    (jobs.duplicate_dimension_keys, q.DUPLICATE_DIMENSION_KEYS_SQL),
    (jobs.country_spelling_map, q.COUNTRY_SPELLING_MAP_SQL),
    (jobs.distinct_currencies, q.DISTINCT_CURRENCIES_SQL),
    (jobs.parse_order_dates, q.PARSE_ORDER_DATES_SQL),
    (jobs.late_order_lines, q.LATE_ORDER_LINES_SQL),
    (jobs.null_profile, q.NULL_PROFILE_SQL),
    (jobs.table_profile, q.TABLE_PROFILE_SQL),
    (jobs.filter_prefix, q.FILTER_PREFIX_SQL),
    (jobs.filter_not_in_list, q.FILTER_NOT_IN_LIST_SQL),
    (jobs.drop_nulls, q.DROP_NULLS_SQL),
    (jobs.fill_nulls, q.FILL_NULLS_SQL),
    (jobs.row_at, q.ROW_AT_SQL),
    (jobs.head_rows, q.HEAD_ROWS_SQL),
    (jobs.tail_rows, q.TAIL_ROWS_SQL),
    (jobs.delete_where, q.DELETE_WHERE_SQL),
    (jobs.sort_products_by_price, q.SORT_PRODUCTS_BY_PRICE_SQL),
    (jobs.top_k_orders_by_date, q.TOP_K_ORDERS_BY_DATE_SQL),
    (jobs.web_events_unpacked, q.WEB_EVENTS_UNPACKED_SQL),
    (jobs.event_type_counts, q.EVENT_TYPE_COUNTS_SQL),
    (jobs.product_categories, q.PRODUCT_CATEGORIES_SQL),
    (jobs.latest_order_date, q.LATEST_ORDER_DATE_SQL),
    (jobs.repeated_customer_records, q.REPEATED_CUSTOMER_RECORDS_SQL),
    (jobs.amount_stats_by_currency, q.AMOUNT_STATS_BY_CURRENCY_SQL),
    (jobs.extract_sources, q.EXTRACT_SOURCES_SQL),
    (jobs.load_star_schema, q.LOAD_STAR_SCHEMA_SQL),
    (jobs.etl_run, q.ETL_RUN_SQL),
    (jobs.export_csv, q.EXPORT_CSV_SQL),
]


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql_on_dirty_tables(spark, odd, odd_duck, job, sql):
    assert_same(job(spark, odd), odd_duck, sql)
