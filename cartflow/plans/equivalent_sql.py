"""The jobs' results restated as plain SQL (DuckDB dialect) over the raw tables.

Each ``*_SQL`` constant computes, independently of Spark, what the job of the
same name returns, reading the raw tables by their export names
(``shop_orders``, ``shop_customers``, ``products``, ``exchange_rates``,
``order_returns``, ``web_events``).  Tests run them in DuckDB and compare.
Shared steps (cleaning, tagging, the star schema) are common table
expressions composed by ``_sql``.
"""

from __future__ import annotations

from cartflow.config import COUNTRY_SPELLINGS, MISSING_TOKENS

# White space stripped from both ends: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _s(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _n(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _title(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all({x}, '(\\pL+|\\PL+)'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END)"
    )


def _cap(x: str) -> str:
    return f"(upper({x}[1]) || lower({x}[2:]))"


def _kv(x: str) -> str:
    return _s(f"string_split({_s(x)}, '=')[2]")


def _date(x: str) -> str:
    forms = [
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3),
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 2, 1),
        (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 1, 2),
    ]
    parts = []
    for pat, y, m, d in forms:
        def g(i: int) -> str:
            return f"CAST(regexp_extract({x}, '^{pat}$', {i}) AS INTEGER)"

        parts.append(
            f"CASE WHEN regexp_full_match({x}, '{pat}') AND {g(y)} >= 1 THEN "
            f"CAST(try_strptime(printf('%04d-%02d-%02d', {g(y)}, {g(m)}, {g(d)}), '%Y-%m-%d') AS DATE) END"
        )
    return "COALESCE(" + ", ".join(parts) + ")"


def _num(x: str) -> str:
    pat = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pat}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def _money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def _esum(x: str) -> str:
    return f"sum(CAST({x} AS DECIMAL(38,12)))"


_COUNTRY_CASE = (
    "CASE c "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_SPELLINGS.items())
    + " END"
)

_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "orders_clean": ((), f"""
        SELECT line_no,
               upper({_s(_n('order_id'))}) AS order_id,
               upper({_s(_n('customer_id'))}) AS customer_id,
               upper({_s(_n('product_id'))}) AS product_id,
               {_s(_n('quantity'))} AS quantity,
               {_s(_n('amount'))} AS amount,
               upper({_s(_n('currency'))}) AS currency,
               {_s(_n('order_date'))} AS order_date
        FROM shop_orders"""),
    "customers_clean": ((), f"""
        SELECT line_no,
               upper({_s('customer_id')}) AS customer_id,
               {_title(_s('name'))} AS name,
               lower({_s('email')}) AS email,
               {_s('signup_date')} AS signup_date,
               {_title(_s('address.city'))} AS city,
               lower({_s('address.country')}) AS country,
               is_premium
        FROM shop_customers"""),
    "products_clean": ((), f"""
        SELECT line_no,
               upper({_s(_n('product_id'))}) AS product_id,
               {_title(_s(_n('product_name')))} AS product_name,
               {_title(_s(_n('category')))} AS category,
               unit_price,
               upper({_s(_n('currency'))}) AS currency
        FROM products"""),
    "returns_clean": ((), f"""
        SELECT upper({_s(_n('return_id'))}) AS return_id,
               upper({_s(_n('order_id'))}) AS order_id,
               {_cap(_s(_n('reason')))} AS reason,
               {_s(_n('return_date'))} AS return_date
        FROM order_returns"""),
    "web_clean": ((), f"""
        SELECT line_no,
               {_s('"timestamp"')} AS ts,
               {_kv('session')} AS session,
               upper({_kv('customer_id')}) AS customer_id,
               lower({_kv('event')}) AS event,
               upper({_kv('product_id')}) AS product_id
        FROM web_events"""),
    "rates": ((), """
        SELECT currency, rate FROM (
            SELECT unnest(map_keys(rates)) AS currency, unnest(map_values(rates)) AS rate FROM exchange_rates)
        WHERE rate IS NOT NULL"""),
    "products_tagged": (("products_clean", "rates"), """
        SELECT p.*, r.rate AS rate,
               CASE WHEN p.product_id IS NULL THEN ' Missing values in : product_id'
                    WHEN r.rate IS NULL THEN 'invalid currency' END AS reject_reason
        FROM products_clean p LEFT JOIN rates r ON p.currency = r.currency"""),
    "kept_product_ids": (("products_tagged",), """
        SELECT DISTINCT product_id FROM products_tagged WHERE reject_reason IS NULL AND product_id IS NOT NULL"""),
    "customer_ids": (("customers_clean",), """
        SELECT DISTINCT customer_id FROM customers_clean WHERE customer_id IS NOT NULL"""),
    "orders_tagged": (("orders_clean", "customer_ids", "rates", "kept_product_ids"), f"""
        SELECT o.*, {_num('o.amount')} AS amt, {_date('o.order_date')} AS od, r.rate AS rate,
               CASE WHEN o.line_no <> f.first_line THEN 'duplicate order_id'
                    WHEN o.order_id IS NULL OR o.product_id IS NULL OR o.order_date IS NULL THEN
                         ' Missing values in : ' || concat_ws(' , ',
                             CASE WHEN o.order_id IS NULL THEN 'order_id' END,
                             CASE WHEN o.product_id IS NULL THEN 'product_id' END,
                             CASE WHEN o.order_date IS NULL THEN 'order_date' END)
                    WHEN c.customer_id IS NULL THEN 'customer_id not present in the customer table'
                    WHEN o.quantity IS NOT NULL AND NOT regexp_full_match(o.quantity, '[+-]?[0-9]+') THEN 'quantity is invalid'
                    WHEN o.quantity IS NOT NULL AND regexp_matches(o.quantity, '^-0*[1-9]') THEN 'Quantity less than Zero'
                    WHEN {_num('o.amount')} IS NULL OR {_num('o.amount')} < 0 THEN 'amount is invalid'
                    WHEN {_date('o.order_date')} IS NULL THEN 'invalid date'
                    WHEN r.rate IS NULL THEN 'invalid currency'
                    WHEN kp.product_id IS NULL THEN 'invalid product_id' END AS reject_reason
        FROM orders_clean o
        JOIN (SELECT order_id, min(line_no) AS first_line FROM orders_clean GROUP BY order_id) f
          ON o.order_id IS NOT DISTINCT FROM f.order_id
        LEFT JOIN customer_ids c ON o.customer_id = c.customer_id
        LEFT JOIN rates r ON o.currency = r.currency
        LEFT JOIN kept_product_ids kp ON o.product_id = kp.product_id"""),
    "web_tagged": (("web_clean", "customer_ids", "kept_product_ids"), """
        SELECT w.*,
               CASE WHEN c.customer_id IS NULL THEN 'customer_id not present in the customer table'
                    WHEN kp.product_id IS NULL THEN 'invalid product_id' END AS reject_reason
        FROM web_clean w
        LEFT JOIN customer_ids c ON w.customer_id = c.customer_id
        LEFT JOIN kept_product_ids kp ON w.product_id = kp.product_id"""),
    "kept_web": (("web_tagged",), "SELECT * FROM web_tagged WHERE reject_reason IS NULL"),
    "dim_products": (("products_tagged",), """
        SELECT line_no, product_id, product_name, category, unit_price, currency,
               round_even(unit_price * rate * 100, 0) / 100 AS unit_price_usd,
               CASE WHEN unit_price < 10 THEN 'Low' WHEN unit_price < 100 THEN 'Medium' ELSE 'High' END AS price_tier
        FROM products_tagged WHERE reject_reason IS NULL"""),
    "dim_customers": (("customers_clean",), f"""
        SELECT line_no, customer_id, name, email IS NOT NULL AS email_present, city,
               (SELECT {_COUNTRY_CASE} FROM (SELECT country AS c)) AS country,
               is_premium, signup_date
        FROM customers_clean WHERE customer_id IS NOT NULL"""),
    "returned_orders": (("returns_clean",), "SELECT DISTINCT order_id FROM returns_clean WHERE order_id IS NOT NULL"),
    "sales_pairs": (("orders_tagged", "dim_products", "returned_orders"), """
        SELECT o.line_no, o.order_id, o.customer_id, o.product_id, TRY_CAST(o.quantity AS BIGINT) AS quantity,
               o.amt AS amount, o.currency, round_even(o.amt * o.rate * 100, 0) / 100 AS amount_usd,
               o.od AS order_date, p.price_tier, o.amt - o.amt * 10 / 100 AS net_revenue,
               ro.order_id IS NOT NULL AS is_returned, p.category
        FROM orders_tagged o
        JOIN dim_products p ON o.product_id = p.product_id
        LEFT JOIN returned_orders ro ON o.order_id = ro.order_id
        WHERE o.reject_reason IS NULL"""),
    "fact_sales": (("sales_pairs",), """
        SELECT line_no, order_id, customer_id, product_id, quantity, amount, currency, amount_usd, order_date,
               price_tier, net_revenue, is_returned FROM sales_pairs"""),
    "session_flags": (("kept_web",), """
        SELECT customer_id, session,
               count_if(COALESCE(event = 'add_to_cart', false)) > 0 AS has_cart,
               count_if(COALESCE(event = 'remove_from_cart', false)) > 0 AS has_removal,
               count_if(COALESCE(event = 'purchase', false)) > 0 AS has_purchase,
               count(*) AS lines
        FROM kept_web GROUP BY customer_id, session"""),
    "customer_sessions": (("session_flags",), """
        SELECT customer_id,
               CAST(count(session) AS BIGINT) AS sessions_count,
               CAST(count_if(session IS NOT NULL AND has_cart) AS BIGINT) AS sessions_with_cart,
               CAST(count_if(session IS NOT NULL AND has_removal) AS BIGINT) AS abandoned_by_removal,
               CAST(count_if(session IS NOT NULL AND has_cart AND NOT has_purchase) AS BIGINT) AS abandoned_without_purchase,
               CAST(sum(lines) AS BIGINT) AS events
        FROM session_flags GROUP BY customer_id"""),
    "feature_customers": (("fact_sales", "customer_sessions"), f"""
        SELECT f.customer_id, f.total_orders, f.total_spend_usd, f.avg_order_value, f.return_rate,
               f.days_since_last_order, s.sessions_count,
               CASE WHEN s.sessions_with_cart > 0 THEN s.abandoned_by_removal / s.sessions_with_cart END AS cart_abandon_rate
        FROM (
            SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders,
                   CAST({_esum('amount_usd')} AS DOUBLE) AS total_spend_usd,
                   CAST({_esum('amount_usd')} / count(amount_usd) AS DOUBLE) AS avg_order_value,
                   round_even(count_if(is_returned) / count(*) * 100, 0) / 100 AS return_rate,
                   CAST(DATE '2026-07-01' - max(order_date) AS INTEGER) AS days_since_last_order
            FROM fact_sales GROUP BY customer_id) f
        LEFT JOIN customer_sessions s ON f.customer_id = s.customer_id"""),
    "reject_log": (("orders_tagged", "customers_clean", "products_tagged", "returns_clean", "web_tagged"), """
        SELECT 'orders' AS table_name, line_no, reject_reason FROM orders_tagged WHERE reject_reason IS NOT NULL
        UNION ALL SELECT 'customers', line_no, ' Missing values in : customer_id' FROM customers_clean WHERE customer_id IS NULL
        UNION ALL SELECT 'products', line_no, reject_reason FROM products_tagged WHERE reject_reason IS NOT NULL
        UNION ALL SELECT 'returns', CAST(NULL AS BIGINT), ' Missing values in : order_id' FROM returns_clean WHERE order_id IS NULL
        UNION ALL SELECT 'web_events', line_no, reject_reason FROM web_tagged WHERE reject_reason IS NOT NULL"""),
}


def _sql(body: str, *needs: str) -> str:
    """``body`` preceded by the common table expressions it needs, dependencies first."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _CTES[name][0]:
            visit(dep)
        order.append(name)

    for n in needs:
        visit(n)
    if not order:
        return body
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n][1]})" for n in order) + "\n" + body


NORMALIZE_ORDERS_SQL = _sql("SELECT * FROM orders_clean", "orders_clean")
NORMALIZE_CUSTOMERS_SQL = _sql("SELECT * FROM customers_clean", "customers_clean")
VALIDATE_ORDERS_SQL = _sql("SELECT line_no, reject_reason FROM orders_tagged", "orders_tagged")
VALIDATE_PRODUCTS_SQL = _sql("SELECT line_no, reject_reason FROM products_tagged", "products_tagged")
VALIDATE_CUSTOMERS_SQL = _sql(
    "SELECT line_no, CASE WHEN customer_id IS NULL THEN ' Missing values in : customer_id' END AS reject_reason "
    "FROM customers_clean", "customers_clean")
VALIDATE_RETURNS_SQL = _sql(
    "SELECT return_id, order_id, reason, return_date, "
    "CASE WHEN order_id IS NULL THEN ' Missing values in : order_id' END AS reject_reason FROM returns_clean",
    "returns_clean")
VALIDATE_WEB_EVENTS_SQL = _sql(
    "SELECT line_no, session, customer_id, event, product_id, reject_reason FROM web_tagged", "web_tagged")
ORDERS_KEPT_AND_REJECTED_SQL = _sql(
    "SELECT line_no, order_id, customer_id, product_id, quantity, amount, currency, order_date, reject_reason, "
    "reject_reason IS NULL AS kept FROM orders_tagged", "orders_tagged")
DIM_PRODUCTS_SQL = _sql("SELECT * FROM dim_products", "dim_products")
DIM_CUSTOMERS_SQL = _sql("SELECT * FROM dim_customers", "dim_customers")
FACT_SALES_SQL = _sql("SELECT * FROM fact_sales", "fact_sales")
FEATURE_CUSTOMERS_SQL = _sql("SELECT * FROM feature_customers", "feature_customers")

REJECT_LOG_SQL = _sql("SELECT * FROM reject_log", "reject_log")

TOTAL_REVENUE_SQL = _sql(f"SELECT {_money(_esum('net_revenue'))} AS total_revenue FROM fact_sales", "fact_sales")
TOTAL_REVENUE_USD_SQL = _sql(
    f"SELECT {_money(_esum('amount_usd - amount_usd * 10 / 100'))} AS total_revenue FROM fact_sales", "fact_sales")
RETURN_RATE_KPI_SQL = _sql(
    "SELECT CAST(round(CAST(count_if(is_returned) AS DECIMAL(20,0)) * 100 / NULLIF(count(*), 0), 2) AS DOUBLE) "
    "AS return_rate FROM fact_sales", "fact_sales")
REVENUE_BY_COUNTRY_SQL = _sql(
    f"SELECT c.country, CAST({_esum('f.net_revenue')} AS DOUBLE) AS revenue FROM fact_sales f "
    "JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY c.country",
    "fact_sales", "dim_customers")
REVENUE_BY_PRICE_TIER_SQL = _sql(
    f"SELECT price_tier, {_money(_esum('net_revenue'))} AS revenue FROM fact_sales GROUP BY price_tier", "fact_sales")
REVENUE_OVER_TIME_SQL = _sql(
    f"SELECT order_date, {_money(_esum('net_revenue'))} AS revenue FROM fact_sales GROUP BY order_date", "fact_sales")
MONTHLY_REVENUE_BY_COUNTRY_SQL = _sql(
    f"SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders, "
    f"{_money(_esum('f.amount_usd') + ' * 0.9')} AS revenue_usd FROM fact_sales f "
    "JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1, 2", "fact_sales", "dim_customers")
PREMIUM_VS_STANDARD_REVENUE_SQL = _sql(
    f"SELECT c.is_premium, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS orders, "
    f"{_money(_esum('f.amount_usd'))} AS spend_usd, count_if(f.is_returned) / count(*) AS return_rate "
    "FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY c.is_premium",
    "fact_sales", "dim_customers")
REVENUE_BY_CURRENCY_SQL = _sql(
    f"SELECT currency, CAST(count(*) AS BIGINT) AS orders, {_money(_esum('net_revenue'))} AS net_revenue_local, "
    f"{_money(_esum('amount_usd') + ' * 0.9')} AS net_revenue_usd FROM fact_sales GROUP BY currency", "fact_sales")
ORDERS_BY_CATEGORY_SQL = _sql(
    f"SELECT category, CAST(count(*) AS BIGINT) AS orders, COALESCE(CAST({_esum('amount_usd')} AS DOUBLE), 0.0) AS amount_usd_sum, "
    f"CAST({_esum('amount_usd')} / count(amount_usd) AS DOUBLE) AS amount_usd_mean "
    "FROM sales_pairs WHERE category IS NOT NULL GROUP BY category", "sales_pairs")
RETURN_RATE_BY_CATEGORY_SQL = _sql(
    "SELECT category, CAST(count(*) AS BIGINT) AS orders, CAST(count_if(is_returned) AS BIGINT) AS returned, "
    "count_if(is_returned) / count(*) AS return_rate FROM sales_pairs GROUP BY category", "sales_pairs")
REVENUE_BY_CATEGORY_SQL = _sql(
    f"SELECT category, price_tier, CAST(count(*) AS BIGINT) AS orders, {_money(_esum('net_revenue'))} AS net_revenue, "
    f"{_money(_esum('amount_usd'))} AS amount_usd FROM sales_pairs GROUP BY category, price_tier", "sales_pairs")
RETURN_REASONS_BY_CATEGORY_SQL = _sql(
    "SELECT s.category, r.reason, CAST(count(*) AS BIGINT) AS returns FROM returns_clean r "
    "JOIN sales_pairs s ON r.order_id = s.order_id WHERE r.order_id IS NOT NULL GROUP BY s.category, r.reason",
    "returns_clean", "sales_pairs")
RETURN_REASON_COUNTS_SQL = _sql(
    "SELECT reason, CAST(count(*) AS BIGINT) AS count FROM returns_clean WHERE reason IS NOT NULL GROUP BY reason",
    "returns_clean")
ORDER_DATE_RANGE_SQL = _sql(
    "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "CAST(max(order_date) - min(order_date) + 1 AS INTEGER) AS days_covered, CAST(count(*) AS BIGINT) AS rows "
    "FROM fact_sales", "fact_sales")
DESCRIBE_ORDER_AMOUNTS_SQL = _sql(
    f"SELECT CAST(count(amount_usd) AS BIGINT) AS count, CAST({_esum('amount_usd')} / count(amount_usd) AS DOUBLE) AS mean, "
    "stddev_samp(amount_usd) AS std, min(amount_usd) AS min, quantile_cont(amount_usd, 0.25) AS q25, "
    "quantile_cont(amount_usd, 0.5) AS q50, quantile_cont(amount_usd, 0.75) AS q75, max(amount_usd) AS max "
    "FROM fact_sales WHERE amount_usd IS NOT NULL", "fact_sales")
TOP_PRODUCTS_BY_REVENUE_SQL = _sql(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, product_id) AS INTEGER) AS rank, product_id, orders,
               returned, revenue_usd FROM (
        SELECT product_id, CAST(count(*) AS BIGINT) AS orders, CAST(count_if(is_returned) AS BIGINT) AS returned,
               {_money(_esum('amount_usd') + ' * 0.9')} AS revenue_usd FROM fact_sales GROUP BY product_id)
        QUALIFY rank <= 20""", "fact_sales")
TOP_CUSTOMERS_BY_SPEND_SQL = _sql(
    """SELECT CAST(row_number() OVER (ORDER BY total_spend_usd DESC, customer_id) AS INTEGER) AS rank, customer_id,
              total_orders, total_spend_usd FROM feature_customers WHERE total_spend_usd IS NOT NULL
       QUALIFY rank <= 20""", "feature_customers")
BUYERS_WITHOUT_SESSIONS_SQL = _sql(
    "SELECT customer_id, total_orders, total_spend_usd FROM feature_customers WHERE sessions_count IS NULL",
    "feature_customers")
CUSTOMER_RECENCY_SEGMENTS_SQL = _sql(
    f"""SELECT segment, CAST(count(*) AS BIGINT) AS customers, {_money(_esum('total_spend_usd'))} AS spend_usd FROM (
        SELECT *, CASE WHEN days_since_last_order <= 30 THEN '0-30' WHEN days_since_last_order <= 90 THEN '31-90'
                       WHEN days_since_last_order <= 180 THEN '91-180' WHEN days_since_last_order <= 365 THEN '181-365'
                       ELSE '366+' END AS segment FROM feature_customers) GROUP BY segment""", "feature_customers")
REPEAT_PURCHASE_RATE_SQL = _sql(
    "SELECT CAST(count(*) AS BIGINT) AS buyers, CAST(count_if(total_orders >= 2) AS BIGINT) AS repeat_buyers, "
    "count_if(total_orders >= 2) / NULLIF(count(*), 0) AS repeat_rate FROM feature_customers", "feature_customers")
SESSION_FUNNEL_FLAGS_SQL = _sql(
    "SELECT customer_id, session, CAST(count(*) AS BIGINT) AS events, count_if(COALESCE(event = 'add_to_cart', false)) > 0 AS has_cart, "
    "count_if(COALESCE(event = 'purchase', false)) > 0 AS has_purchase, "
    "count_if(COALESCE(event = 'add_to_cart', false)) > 0 AND NOT count_if(COALESCE(event = 'purchase', false)) > 0 AS abandoned "
    "FROM kept_web WHERE session IS NOT NULL GROUP BY customer_id, session", "kept_web")
SESSION_EVENT_SET_SQL = _sql(
    "SELECT customer_id, session, events, list_contains(events, 'add_to_cart') AS has_cart, "
    "list_contains(events, 'remove_from_cart') AS abandoned FROM ("
    "SELECT customer_id, session, COALESCE(list_sort(list_distinct(list(event) FILTER (WHERE event IS NOT NULL))), []) AS events "
    "FROM kept_web WHERE session IS NOT NULL GROUP BY customer_id, session)", "kept_web")
CART_ABANDONMENT_BY_CUSTOMER_SQL = _sql(
    "SELECT customer_id, sessions_count, sessions_with_cart, abandoned_by_removal, abandoned_without_purchase, "
    "CASE WHEN sessions_with_cart > 0 THEN abandoned_by_removal / sessions_with_cart END AS removal_rate, "
    "CASE WHEN sessions_with_cart > 0 THEN abandoned_without_purchase / sessions_with_cart END AS no_purchase_rate "
    "FROM customer_sessions WHERE sessions_count > 0", "customer_sessions")
SHARED_SESSIONS_SQL = _sql(
    "SELECT session, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS events "
    "FROM kept_web WHERE session IS NOT NULL GROUP BY session HAVING count(DISTINCT customer_id) >= 2", "kept_web")
_DAY = "CASE WHEN regexp_full_match(substr(ts, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(ts, 1, 10), '%Y-%m-%d') AS DATE) END"
CONVERSION_FUNNEL_DAILY_SQL = _sql(
    f"""SELECT day, CAST(count(DISTINCT CASE WHEN session IS NOT NULL THEN [customer_id, session] END) AS BIGINT) AS sessions,
          CAST(count(DISTINCT CASE WHEN session IS NOT NULL AND event = 'view' THEN [customer_id, session] END) AS BIGINT) AS viewed,
          CAST(count(DISTINCT CASE WHEN session IS NOT NULL AND event = 'add_to_cart' THEN [customer_id, session] END) AS BIGINT) AS carted,
          CAST(count(DISTINCT CASE WHEN session IS NOT NULL AND event = 'purchase' THEN [customer_id, session] END) AS BIGINT) AS purchased
       FROM (SELECT *, {_DAY} AS day FROM kept_web) WHERE day IS NOT NULL GROUP BY day""", "kept_web")
DAILY_ACTIVE_CUSTOMERS_SQL = _sql(
    f"""SELECT day, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS events,
          CAST(count(DISTINCT CASE WHEN session IS NOT NULL THEN [customer_id, session] END) AS BIGINT) AS sessions
       FROM (SELECT *, {_DAY} AS day FROM kept_web) WHERE day IS NOT NULL GROUP BY day""", "kept_web")
PRODUCT_EVENT_FUNNEL_SQL = _sql(
    "SELECT product_id, CAST(count_if(COALESCE(event = 'view', false)) AS BIGINT) AS views, CAST(count_if(COALESCE(event = 'add_to_cart', false)) AS BIGINT) AS carts, "
    "CAST(count_if(COALESCE(event = 'remove_from_cart', false)) AS BIGINT) AS removals, CAST(count_if(COALESCE(event = 'purchase', false)) AS BIGINT) AS purchases, "
    "CAST(count(DISTINCT CASE WHEN session IS NOT NULL THEN [customer_id, session] END) AS BIGINT) AS sessions "
    "FROM kept_web GROUP BY product_id", "kept_web")
VISITORS_WITHOUT_ORDERS_SQL = _sql(
    "SELECT customer_id, sessions_count AS sessions, events, sessions_with_cart AS carted FROM customer_sessions "
    "WHERE customer_id NOT IN (SELECT customer_id FROM fact_sales)", "customer_sessions", "fact_sales")
CUSTOMER_EVENT_LIST_SQL = _sql(
    "SELECT customer_id, COALESCE(list(event ORDER BY line_no) FILTER (WHERE event IS NOT NULL), []) AS events, "
    "CAST(count(event) AS BIGINT) AS n_events FROM kept_web GROUP BY customer_id", "kept_web")
RETURN_RATE_PERCENT_TEXT_SQL = _sql(
    "SELECT customer_id, CAST(round_even(count_if(is_returned) / count(*) * 100 * 100, 0) / 100 AS VARCHAR) || '%' "
    "AS return_rate_text FROM fact_sales GROUP BY customer_id", "fact_sales")
DEDUP_ORDERS_KEEP_FIRST_SQL = _sql(
    "SELECT o.line_no, o.order_id, o.line_no = f.first_line AS is_first FROM orders_clean o JOIN "
    "(SELECT order_id, min(line_no) AS first_line FROM orders_clean GROUP BY order_id) f "
    "ON o.order_id IS NOT DISTINCT FROM f.order_id", "orders_clean")
FIND_DUPLICATE_ORDERS_SQL = _sql(
    """SELECT order_id, line_no, occurrences, CAST(row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS INTEGER) AS position
       FROM (SELECT order_id, line_no, CAST(count(*) OVER (PARTITION BY order_id) AS BIGINT) AS occurrences
             FROM orders_clean WHERE order_id IS NOT NULL) WHERE occurrences > 1""", "orders_clean")
REJECTS_BY_RULE_SQL = _sql("""
SELECT r.table_name, r.reject_reason, r.rejected, i.lines_in,
       i.lines_in - CAST(sum(r.rejected) OVER (PARTITION BY r.table_name) AS BIGINT) AS kept
FROM (SELECT table_name, reject_reason, CAST(count(*) AS BIGINT) AS rejected FROM reject_log GROUP BY 1, 2) r
JOIN (SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS lines_in FROM shop_orders
      UNION ALL SELECT 'customers', count(*) FROM shop_customers
      UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'returns', count(*) FROM order_returns
      UNION ALL SELECT 'web_events', count(*) FROM web_events) i ON r.table_name = i.table_name""", "reject_log")
REJECTS_BY_ORDER_MONTH_SQL = _sql(
    "SELECT CAST(date_trunc('month', od) AS DATE) AS month, reject_reason, CAST(count(*) AS BIGINT) AS lines "
    "FROM orders_tagged GROUP BY 1, 2", "orders_tagged")
DUPLICATE_DIMENSION_KEYS_SQL = _sql(
    """SELECT 'customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS lines,
              min(line_no) AS first_line_no, max(line_no) AS last_line_no
       FROM customers_clean WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
       UNION ALL
       SELECT 'products', product_id, count(*), min(line_no), max(line_no)
       FROM products_clean WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2""",
    "customers_clean", "products_clean")
COUNTRY_SPELLING_MAP_SQL = _sql(
    f"SELECT country AS country_raw, (SELECT {_COUNTRY_CASE} FROM (SELECT country AS c)) AS canonical, "
    "CAST(count(*) AS BIGINT) AS customers FROM customers_clean GROUP BY country", "customers_clean")
DISTINCT_CURRENCIES_SQL = _sql(
    "SELECT o.currency, r.currency IS NOT NULL AS has_rate, o.lines FROM "
    "(SELECT currency, CAST(count(*) AS BIGINT) AS lines FROM orders_clean WHERE currency IS NOT NULL GROUP BY currency) o "
    "LEFT JOIN rates r ON o.currency = r.currency", "orders_clean", "rates")
PARSE_ORDER_DATES_SQL = _sql(
    f"SELECT order_date, {_date('order_date')} AS order_date_parsed, CAST(count(*) AS BIGINT) AS lines "
    "FROM orders_clean WHERE order_date IS NOT NULL GROUP BY order_date", "orders_clean")
LATE_ORDER_LINES_SQL = _sql(
    """SELECT line_no, order_id, od AS order_date, CAST(prior - od AS INTEGER) AS days_late FROM (
         SELECT line_no, order_id, od, max(od) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
         FROM orders_tagged WHERE reject_reason IS NULL) WHERE od < prior""", "orders_tagged")
NULL_PROFILE_SQL = _sql(
    "SELECT column_name, nulls, nulls > 0 AS has_nulls FROM (UNPIVOT (SELECT "
    "CAST(count_if(line_no IS NULL) AS BIGINT) AS line_no, "
    + ", ".join(f"CAST(count_if({c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) AS {c}"
                for c in ("order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date"))
    + " FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE nulls)")
FILTER_PREFIX_SQL = _sql("SELECT * FROM customers_clean WHERE starts_with(name, 'Ka')", "customers_clean")
FILTER_NOT_IN_LIST_SQL = _sql(
    "SELECT * FROM orders_clean WHERE currency IS NULL OR currency NOT IN ('USD', 'EUR')", "orders_clean")
DROP_NULLS_SQL = _sql(
    "SELECT * FROM orders_clean WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in ("line_no", "order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date")),
    "orders_clean")
FILL_NULLS_SQL = _sql(
    "SELECT return_id, order_id, COALESCE(reason, 'Unknown') AS reason, COALESCE(return_date, '1970-01-01') AS return_date "
    "FROM returns_clean", "returns_clean")
ROW_AT_SQL = "SELECT * FROM shop_orders ORDER BY line_no LIMIT 1 OFFSET 100"
HEAD_ROWS_SQL = "SELECT * FROM web_events ORDER BY line_no LIMIT 5"
TAIL_ROWS_SQL = "SELECT * FROM (SELECT * FROM web_events ORDER BY line_no DESC LIMIT 5) ORDER BY line_no"
DELETE_WHERE_SQL = (
    f"SELECT line_no, {_s('\"timestamp\"')} AS \"timestamp\", {_kv('session')} AS session, {_kv('customer_id')} AS customer_id, "
    f"lower({_kv('event')}) AS event, {_kv('product_id')} AS product_id FROM web_events "
    f"WHERE lower({_kv('event')}) IS NULL OR lower({_kv('event')}) <> 'search'"
)
SORT_PRODUCTS_BY_PRICE_SQL = _sql(
    "SELECT row_number() OVER (ORDER BY unit_price_usd DESC NULLS LAST, line_no) AS rank, line_no, product_id, unit_price_usd "
    "FROM dim_products", "dim_products")
TOP_K_ORDERS_BY_DATE_SQL = _sql(
    """SELECT * FROM (
         SELECT 'first' AS "end", CAST(row_number() OVER (ORDER BY order_date, line_no) AS INTEGER) AS rank,
                line_no, order_id, order_date, amount FROM fact_sales QUALIFY rank <= 10)
       UNION ALL SELECT * FROM (
         SELECT 'last', CAST(row_number() OVER (ORDER BY order_date DESC, line_no DESC) AS INTEGER) AS rank,
                line_no, order_id, order_date, amount FROM fact_sales QUALIFY rank <= 10)""", "fact_sales")
TABLE_PROFILE_SQL = """
SELECT position, column_name, data_type, non_null, rows FROM (
  SELECT 1 AS position, 'line_no' AS column_name, 'bigint' AS data_type, count(line_no) AS non_null, count(*) AS rows FROM shop_customers
  UNION ALL SELECT 2, 'customer_id', 'string', count(customer_id), count(*) FROM shop_customers
  UNION ALL SELECT 3, 'name', 'string', count(name), count(*) FROM shop_customers
  UNION ALL SELECT 4, 'email', 'string', count(email), count(*) FROM shop_customers
  UNION ALL SELECT 5, 'signup_date', 'string', count(signup_date), count(*) FROM shop_customers
  UNION ALL SELECT 6, 'city', 'string', count(address.city), count(*) FROM shop_customers
  UNION ALL SELECT 7, 'country', 'string', count(address.country), count(*) FROM shop_customers
  UNION ALL SELECT 8, 'is_premium', 'boolean', count(is_premium), count(*) FROM shop_customers)"""
WEB_EVENTS_UNPACKED_SQL = _sql(
    'SELECT line_no, ts AS "timestamp", session, customer_id, event, product_id FROM web_clean', "web_clean")
EVENT_TYPE_COUNTS_SQL = _sql(
    "SELECT event, CAST(count(*) AS BIGINT) AS count FROM web_clean WHERE event IS NOT NULL GROUP BY event", "web_clean")
PRODUCT_CATEGORIES_SQL = _sql("SELECT DISTINCT category FROM products_clean", "products_clean")
LATEST_ORDER_DATE_SQL = _sql(
    "SELECT max(od) AS max_order_date FROM orders_tagged WHERE reject_reason IS NULL", "orders_tagged")
REPEATED_CUSTOMER_RECORDS_SQL = _sql(
    """SELECT c.*, n.occurrences FROM customers_clean c JOIN (
         SELECT customer_id, CAST(count(*) AS BIGINT) AS occurrences FROM customers_clean
         WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) n ON c.customer_id = n.customer_id""",
    "customers_clean")
AMOUNT_STATS_BY_CURRENCY_SQL = _sql(
    f"""SELECT currency, COALESCE(CAST({_esum('amount_usd')} AS DOUBLE), 0.0) AS amount_usd_sum,
              CAST({_esum('amount_usd')} / count(amount_usd) AS DOUBLE) AS amount_usd_mean,
              CAST(count(amount_usd) AS BIGINT) AS amount_usd_count, min(amount_usd) AS amount_usd_min,
              max(amount_usd) AS amount_usd_max
       FROM fact_sales WHERE currency IS NOT NULL GROUP BY currency""", "fact_sales")

# Readers: the exports written from the tables read back as the tables themselves (tokens nulled where the
# format has them), and record positions in line order.
_ORDER_TEXT = ("order_id", "customer_id", "product_id", "quantity", "amount", "currency", "order_date")
SCAN_ORDERS_CSV_SQL = "SELECT line_no, " + ", ".join(f"{_n(c)} AS {c}" for c in _ORDER_TEXT) + " FROM shop_orders"
SCAN_PRODUCTS_PIPE_SQL = (
    "SELECT line_no, " + ", ".join(f"{_n(c)} AS {c}" for c in ("product_id", "product_name", "category"))
    + f", unit_price, {_n('currency')} AS currency FROM products"
)
SCAN_RETURNS_TSV_SQL = (
    "SELECT " + ", ".join(f"{_n(c)} AS {c}" for c in ("return_id", "order_id", "reason", "return_date"))
    + " FROM order_returns"
)
SCAN_CUSTOMERS_JSON_SQL = (
    "SELECT line_no, customer_id, name, email, signup_date, address.city AS city, address.country AS country, "
    "is_premium FROM shop_customers"
)
SCAN_EXCHANGE_RATES_JSON_SQL = (
    "SELECT base, as_of, unnest(map_keys(rates)) AS currency, unnest(map_values(rates)) AS rate FROM exchange_rates"
)
SCAN_WEB_LOG_SQL = (
    f"SELECT line_no, NULLIF({_s('\"timestamp\"')}, '') AS \"timestamp\", {_kv('session')} AS session, "
    f"{_kv('customer_id')} AS customer_id, {_kv('event')} AS event, {_kv('product_id')} AS product_id FROM web_events"
)
SOURCE_ROW_NUMBER_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_number FROM shop_orders"
EXTRACT_SOURCES_SQL = """
SELECT 'orders' AS source, CAST(count(*) AS BIGINT) AS rows, 7 AS columns FROM shop_orders
UNION ALL SELECT 'products', count(*), 5 FROM products
UNION ALL SELECT 'customers', count(*), 7 FROM shop_customers
UNION ALL SELECT 'exchange_rates', (SELECT count(*) FROM (SELECT unnest(map_keys(rates)) FROM exchange_rates)), 3
UNION ALL SELECT 'returns', count(*), 4 FROM order_returns
UNION ALL SELECT 'web_events', count(*), 5 FROM web_events"""
CUSTOMER_DIMENSION_MERGE_SQL = _sql(
    """SELECT customer_id, line_no, name, email_present, city, country, is_premium, signup_date FROM dim_customers
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1""", "dim_customers")
LOAD_STAR_SCHEMA_SQL = _sql(
    """SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_customers
       UNION ALL SELECT 'dim_products', count(*) FROM dim_products
       UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
       UNION ALL SELECT 'feature_customers', count(*) FROM feature_customers""",
    "dim_customers", "dim_products", "fact_sales", "feature_customers")
ETL_RUN_SQL = _sql(
    """SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM fact_sales
       UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
       UNION ALL SELECT 'dim_products', count(*) FROM dim_products
       UNION ALL SELECT 'feature_customers', count(*) FROM feature_customers
       UNION ALL SELECT 'rejects', count(*) FROM reject_log""",
    "dim_customers", "dim_products", "fact_sales", "feature_customers", "reject_log")
EXPORT_CSV_SQL = _sql(
    "SELECT product_id, product_name, category, unit_price, currency, unit_price_usd, price_tier FROM dim_products",
    "dim_products")
