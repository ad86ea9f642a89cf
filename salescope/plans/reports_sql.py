"""DuckDB reference SQL for the report queries (see ``salescope.plans.reports``)."""

from salescope.plans.sql_parts import (
    DISTINCT_LINES,
    MARGIN_LINES,
    MEAN_DISCOUNT_PCT,
    MEAN_MARGIN,
    RATIO_UNITS,
    money_r2,
    r2_ratio_sql,
    round_ratio_sql,
    units,
)

REGIONAL_SUMMARY_SQL = f"""
SELECT region, {money_r2('sales')} AS total_sales, {money_r2('profit')} AS total_profit,
       count(DISTINCT order_id)::BIGINT AS orders, {MEAN_MARGIN} AS avg_margin
FROM {MARGIN_LINES} WHERE region IS NOT NULL GROUP BY region
"""

YEARLY_SUMMARY_SQL = f"""
SELECT year(order_date)::INTEGER AS order_year, {money_r2('sales')} AS total_sales,
       {money_r2('profit')} AS total_profit, {MEAN_MARGIN} AS avg_margin
FROM {MARGIN_LINES} WHERE order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT category, {money_r2('sales')} AS total_sales, {money_r2('profit')} AS total_profit, {MEAN_MARGIN} AS avg_margin
FROM {MARGIN_LINES} WHERE category IS NOT NULL GROUP BY category
"""

OVERALL_KPIS_SQL = f"""
WITH k AS (
  SELECT {money_r2('sales')} AS k0, {money_r2('profit')} AS k1, {MEAN_MARGIN} AS k2,
         count(DISTINCT order_id)::DOUBLE AS k3, coalesce(sum(quantity), 0)::DOUBLE AS k4,
         {MEAN_DISCOUNT_PCT} AS k5,
         ({round_ratio_sql("sum(datediff('day', order_date, ship_date)) * 10", "count(datediff('day', order_date, ship_date))")})::DOUBLE / 10.0 + 0.0 AS k6,
         {r2_ratio_sql('count_if(profit > 0)', 'count(*)', 2)} AS k7
  FROM {MARGIN_LINES})
SELECT * FROM (
  SELECT 'Total Revenue ($)' AS kpi, k0 AS value FROM k UNION ALL
  SELECT 'Total Profit ($)', k1 FROM k UNION ALL
  SELECT 'Avg Profit Margin (%)', k2 FROM k UNION ALL
  SELECT 'Total Orders', k3 FROM k UNION ALL
  SELECT 'Total Quantity Sold', k4 FROM k UNION ALL
  SELECT 'Avg Discount (%)', k5 FROM k UNION ALL
  SELECT 'Avg Shipping Days', k6 FROM k UNION ALL
  SELECT '% Profitable Orders', k7 FROM k)
"""

REGIONAL_ANALYSIS_SQL = f"""
WITH r AS (
  SELECT region, {money_r2('sales')} AS revenue, {money_r2('profit')} AS profit,
         coalesce(sum(quantity), 0)::BIGINT AS qty_sold, {MEAN_MARGIN} AS avg_margin,
         {MEAN_DISCOUNT_PCT} AS avg_discount, count(DISTINCT order_id)::BIGINT AS orders
  FROM {MARGIN_LINES} WHERE region IS NOT NULL GROUP BY region)
SELECT *, CASE WHEN avg_margin < (SELECT median(avg_margin) FROM r) THEN '⚠ Underperformer'
               ELSE '✓ On Target' END AS performance_flag
FROM r ORDER BY revenue DESC, region
"""

CHANNEL_ANALYSIS_SQL = f"""
WITH s AS (
  SELECT segment, {money_r2('sales')} AS revenue, {money_r2('profit')} AS profit, {MEAN_MARGIN} AS avg_margin,
         count(sales)::BIGINT AS orders, (round_even(coalesce(sum(sales), 0), 2) * 100)::HUGEINT AS cents
  FROM {MARGIN_LINES} WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, revenue, profit, avg_margin, orders,
       {r2_ratio_sql('cents', '(SELECT sum(cents) FROM s)', 2)} AS revenue_share_pct
FROM s ORDER BY revenue DESC, segment
"""

CATEGORY_ANALYSIS_SQL = f"""
SELECT category, sub_category, {money_r2('sales')} AS revenue, {money_r2('profit')} AS profit,
       coalesce(sum(quantity), 0)::BIGINT AS qty, {MEAN_MARGIN} AS avg_margin,
       ({round_ratio_sql('sum(' + units('discount') + ')', 'count(discount) * 100')})::DOUBLE + 0.0 AS avg_discount
FROM {MARGIN_LINES} WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY category, sub_category ORDER BY profit DESC, category, sub_category
"""

_BAND = """CASE WHEN discount > -0.001 AND discount <= 0 THEN 'No Discount'
     WHEN discount > 0 AND discount <= 0.1 THEN '0–10%'
     WHEN discount > 0.1 AND discount <= 0.2 THEN '10–20%'
     WHEN discount > 0.2 AND discount <= 0.3 THEN '20–30%'
     WHEN discount > 0.3 AND discount <= 1 THEN '30%+' END"""

DISCOUNT_IMPACT_SQL = f"""
SELECT discount_band, count(sales)::BIGINT AS orders, {money_r2('sales')} AS revenue,
       {money_r2('profit')} AS profit, {MEAN_MARGIN} AS avg_margin
FROM (SELECT *, {_BAND} AS discount_band FROM {MARGIN_LINES})
WHERE discount_band IS NOT NULL GROUP BY discount_band ORDER BY discount_band
"""

MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_yearmonth, {money_r2('sales')} AS revenue,
         {money_r2('profit')} AS profit, (round_even(coalesce(sum(sales), 0), 2) * 100)::HUGEINT AS cents
  FROM {MARGIN_LINES} WHERE order_date IS NOT NULL GROUP BY 1),
w AS (
  SELECT *, sum(cents) OVER (ORDER BY order_yearmonth ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(cents) OVER (ORDER BY order_yearmonth ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
  FROM m)
SELECT order_yearmonth, revenue, profit, ({round_ratio_sql('s3', 'n3')})::DOUBLE / 100.0 + 0.0 AS rolling_3m_revenue
FROM w ORDER BY order_yearmonth
"""

YOY_METRICS_SQL = f"""
WITH y AS (
  SELECT year(order_date)::INTEGER AS order_year, coalesce(sum(sales), 0) AS rev, coalesce(sum(profit), 0) AS pro,
         count(DISTINCT order_id)::BIGINT AS orders
  FROM {MARGIN_LINES} WHERE order_date IS NOT NULL GROUP BY 1),
l AS (
  SELECT *, lag(rev) OVER (ORDER BY order_year) AS prev_rev, lag(pro) OVER (ORDER BY order_year) AS prev_pro,
         lag(orders) OVER (ORDER BY order_year) AS prev_orders FROM y)
SELECT order_year, rev::DOUBLE AS revenue, pro::DOUBLE AS profit, orders,
       {r2_ratio_sql(units('rev') + ' - ' + units('prev_rev'), units('prev_rev'), 2)} AS revenue_yoy_pct,
       {r2_ratio_sql(units('pro') + ' - ' + units('prev_pro'), units('prev_pro'), 2)} AS profit_yoy_pct,
       {r2_ratio_sql('orders - prev_orders', 'prev_orders', 2)} AS orders_yoy_pct,
       {r2_ratio_sql(units('pro'), units('rev'), 2)} AS profit_margin_pct
FROM l ORDER BY order_year
"""

_MEAN_RATIO = "CASE WHEN count(ru) > 0 THEN (sum(ru)::DOUBLE / count(ru)::DOUBLE) / 100.0 END"
_RATIO_LINES = f"(SELECT *, {RATIO_UNITS} AS ru FROM {DISTINCT_LINES})"

SUMMARY_METRICS_SQL = f"""
SELECT coalesce(sum(sales), 0)::DOUBLE AS total_sales, coalesce(sum(profit), 0)::DOUBLE AS total_profit,
       {_MEAN_RATIO} AS avg_margin_ratio
FROM {_RATIO_LINES}
"""


def _sales_by(key_expr: str, name: str, order: str) -> str:
    return f"""
SELECT {key_expr} AS {name}, coalesce(sum(sales), 0)::DOUBLE AS sales, coalesce(sum(profit), 0)::DOUBLE AS profit
FROM {DISTINCT_LINES} WHERE {key_expr} IS NOT NULL GROUP BY 1 ORDER BY {order}
"""


SALES_BY_YEAR_SQL = _sales_by("year(order_date)::INTEGER", "order_year", "1")
SALES_BY_CATEGORY_SQL = _sales_by("category", "category", "sales DESC, 1")
SALES_BY_SUB_CATEGORY_SQL = _sales_by("sub_category", "sub_category", "sales DESC, 1")
SALES_BY_REGION_SQL = _sales_by("region", "region", "1")
SALES_BY_SEGMENT_SQL = _sales_by("segment", "segment", "1")

MARGIN_PIVOT_CATEGORY_SQL = f"""
SELECT category, sub_category, {_MEAN_RATIO} AS avg_margin_ratio
FROM {_RATIO_LINES} WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2
"""

MARGIN_PIVOT_SEGMENT_REGION_SQL = f"""
SELECT segment, region, {_MEAN_RATIO} AS avg_margin_ratio
FROM {_RATIO_LINES} WHERE segment IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_SALES_SQL = f"""
SELECT product_name, coalesce(sum(sales), 0)::DOUBLE AS sales FROM {DISTINCT_LINES}
WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY coalesce(sum(sales), 0) DESC, 1 LIMIT 10
"""

BOTTOM_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT product_name, coalesce(sum(profit), 0)::DOUBLE AS profit FROM {DISTINCT_LINES}
WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY coalesce(sum(profit), 0), 1 LIMIT 10
"""

FREQUENT_LOSS_PRODUCTS_SQL = f"""
SELECT product_name, count(*)::BIGINT AS loss_lines FROM {DISTINCT_LINES}
WHERE product_name IS NOT NULL AND profit < 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""
