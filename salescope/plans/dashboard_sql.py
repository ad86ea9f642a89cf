"""DuckDB reference SQL for the dashboard queries (see ``salescope.plans.dashboard``)."""

from salescope.plans.sql_parts import (
    MARGIN_LINES,
    MEAN_DISCOUNT_PCT,
    MEAN_MARGIN,
    REPORT_LINES,
    distinct_with_null,
    margin,
    money_r2,
)

L = REPORT_LINES

MEASURES_BY_YEAR_REGION_SQL = f"""
SELECT year(order_date)::INTEGER AS order_year, region,
       sum(sales)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
       {distinct_with_null('order_id')}::BIGINT AS total_orders, {margin()} AS profit_margin,
       avg(discount::DOUBLE) AS avg_discount, avg(datediff('day', order_date, ship_date)::DOUBLE) AS avg_shipping_days,
       {distinct_with_null('customer_id')}::BIGINT AS total_customers,
       coalesce(sum(sales)::DOUBLE / nullif({distinct_with_null('order_id')}, 0), 0.0) AS avg_order_value,
       coalesce({distinct_with_null('order_id')}::DOUBLE / nullif({distinct_with_null('customer_id')}, 0), 0.0)
         AS orders_per_customer
FROM {L} GROUP BY 1, 2
"""

CALENDAR = """(
  SELECT d::DATE AS date FROM (
    SELECT unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS d
    FROM (SELECT min(year(order_date))::INTEGER AS y0, max(year(order_date))::INTEGER AS y1
          FROM order_lines WHERE order_date IS NOT NULL) WHERE y0 IS NOT NULL))"""

DATE_DIMENSION_SQL = f"""
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, strftime(date, '%b') AS month_name,
       'Q' || quarter(date) AS quarter, strftime(date, '%Y-%m') AS year_month,
       year(date) || ' Q' || quarter(date) AS year_quarter
FROM {CALENDAR}
"""

_DAILY = f"""(SELECT order_date, sum(sales) AS s, sum(profit) AS p, count(*) AS n FROM {L}
             WHERE order_date IS NOT NULL GROUP BY 1)"""

DAILY_REVENUE_CALENDAR_SQL = f"""
SELECT c.date, year(c.date)::INTEGER AS year, month(c.date)::INTEGER AS month, strftime(c.date, '%b') AS month_name,
       'Q' || quarter(c.date) AS quarter, d.s::DOUBLE AS revenue, d.p::DOUBLE AS profit,
       coalesce(d.n, 0)::BIGINT AS lines
FROM {CALENDAR} c LEFT JOIN {_DAILY} d ON c.date = d.order_date
"""

REVENUE_YTD_SQL = f"""
SELECT c.date, sum(d.s) OVER (PARTITION BY year(c.date) ORDER BY c.date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS revenue_ytd
FROM {CALENDAR} c LEFT JOIN {_DAILY} d ON c.date = d.order_date
"""

REVENUE_3M_ROLLING_AVG_SQL = f"""
WITH months AS (SELECT strftime(date, '%Y-%m') AS year_month, year(date) * 12 + month(date) - 1 AS m
                FROM {CALENDAR} WHERE day(date) = 1),
     sums AS (SELECT year(order_date) * 12 + month(order_date) - 1 AS m, sum(sales) AS s FROM {L}
              WHERE order_date IS NOT NULL GROUP BY 1)
SELECT year_month, sum(s) OVER (ORDER BY months.m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE / 3.0
       AS revenue_3m_avg
FROM months LEFT JOIN sums ON months.m = sums.m
"""


def _by_year(key: str | None, value: str, name: str) -> str:
    k = f"{key}, " if key else ""
    return f"""(SELECT {k}year(order_date)::INTEGER AS order_year, sum({value})::DOUBLE AS {name}
                FROM {L} WHERE order_date IS NOT NULL GROUP BY ALL)"""


REVENUE_YOY_SQL = f"""
SELECT a.order_year, a.region, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN (coalesce(a.revenue, 0) - b.revenue) / b.revenue END AS revenue_yoy
FROM {_by_year('region', 'sales', 'revenue')} a
LEFT JOIN {_by_year('region', 'sales', 'revenue')} b
  ON a.region IS NOT DISTINCT FROM b.region AND a.order_year = b.order_year + 1
"""

PROFIT_YOY_SQL = f"""
SELECT a.order_year, a.profit, b.profit AS prior_profit,
       CASE WHEN b.profit <> 0 THEN (a.profit - b.profit) / b.profit END AS profit_yoy
FROM {_by_year(None, 'profit', 'profit')} a LEFT JOIN {_by_year(None, 'profit', 'profit')} b
  ON a.order_year = b.order_year + 1
"""

PROFIT_PRIOR_YEAR_SQL = f"""
SELECT a.order_year, a.segment, a.profit, b.profit AS profit_prior_year
FROM {_by_year('segment', 'profit', 'profit')} a LEFT JOIN {_by_year('segment', 'profit', 'profit')} b
  ON a.segment IS NOT DISTINCT FROM b.segment AND a.order_year = b.order_year + 1
"""

ANNUAL_REVENUE_GROWTH_SQL = f"""
SELECT a.order_year, a.revenue, CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM {_by_year(None, 'sales', 'revenue')} a LEFT JOIN {_by_year(None, 'sales', 'revenue')} b
  ON a.order_year = b.order_year + 1
"""

STRONGEST_YOY_GROWTH_SQL = f"""
SELECT order_year, growth FROM ({ANNUAL_REVENUE_GROWTH_SQL}) WHERE growth IS NOT NULL
ORDER BY growth DESC, order_year DESC LIMIT 1
"""

LATEST_YEAR_REVENUE_YOY_SQL = f"""
WITH y AS (SELECT max(year(order_date)) AS y FROM {L}),
     r AS (SELECT region,
                  sum(CASE WHEN year(order_date) = (SELECT y FROM y) THEN sales END)::DOUBLE AS revenue_latest,
                  sum(CASE WHEN year(order_date) = (SELECT y FROM y) - 1 THEN sales END)::DOUBLE AS revenue_prior
           FROM {L} GROUP BY region)
SELECT *, CASE WHEN revenue_prior <> 0 THEN (coalesce(revenue_latest, 0) - revenue_prior) / revenue_prior END
          AS latest_year_revenue_yoy
FROM r
"""

UNDERPERFORMER_FLAG_SQL = f"""
WITH r AS (SELECT region, {margin()} AS region_margin FROM {L} GROUP BY region),
     o AS (SELECT {margin()} AS overall_margin FROM {L})
SELECT region, region_margin, overall_margin,
       CASE WHEN region_margin < overall_margin THEN 'Underperformer' ELSE 'On Target' END AS flag
FROM r, o
"""

REGION_MARGIN_RANKING_SQL = f"""
SELECT region, region_margin AS margin, flag, (rank() OVER (ORDER BY region_margin DESC))::INTEGER AS position
FROM ({UNDERPERFORMER_FLAG_SQL}) ORDER BY margin DESC, region
"""

PRODUCT_RANK_BY_SALES_SQL = f"""
SELECT product_name, revenue, (rank() OVER (ORDER BY coalesce(revenue, 0) DESC))::INTEGER AS rank
FROM (SELECT product_name, sum(sales)::DOUBLE AS revenue, coalesce(sum(sales), 0) AS k FROM {L} GROUP BY 1)
"""

PRODUCT_RANK_BY_PROFIT_SQL = f"""
SELECT product_name, profit, (rank() OVER (ORDER BY k))::INTEGER AS rank
FROM (SELECT product_name, sum(profit)::DOUBLE AS profit, coalesce(sum(profit), 0) AS k FROM {L} GROUP BY 1)
"""

IS_TOP_PRODUCT_SQL = f"""
SELECT product_name, CASE WHEN rank <= 10 THEN 'Top 10' ELSE 'Other' END AS label FROM ({PRODUCT_RANK_BY_SALES_SQL})
"""

IS_BOTTOM_PRODUCT_SQL = f"""
SELECT product_name, CASE WHEN rank <= 10 THEN 'Bottom 10' ELSE 'Other' END AS label
FROM ({PRODUCT_RANK_BY_PROFIT_SQL})
"""


def _winner(members: str, key: str, best: str) -> str:
    return f"""
WITH m AS ({members}), c AS (SELECT * FROM m WHERE {key} IS NOT NULL AND v IS NOT NULL)
SELECT string_agg({key}, '' ORDER BY {key}) AS name, max(v)::DOUBLE AS value
FROM c WHERE v = (SELECT {best}(v) FROM c) HAVING count(*) > 0
"""


TOP_REGION_BY_MARGIN_SQL = _winner(f"SELECT region, {margin()} AS v FROM {L} GROUP BY region", "region", "max")
MARGIN_RISK_REGION_SQL = _winner(f"SELECT region, {margin()} AS v FROM {L} GROUP BY region", "region", "min")
TOP_CATEGORY_BY_PROFIT_SQL = _winner(
    f"SELECT category, coalesce(sum(profit), 0) AS v FROM {L} GROUP BY category", "category", "max"
)

HEADLINE_CARDS_SQL = f"""
SELECT 'Top Region by Margin' AS card, name, value FROM ({TOP_REGION_BY_MARGIN_SQL}) UNION ALL
SELECT 'Top Category by Profit', name, value FROM ({TOP_CATEGORY_BY_PROFIT_SQL}) UNION ALL
SELECT 'Strongest YoY Growth', order_year::VARCHAR, growth FROM ({STRONGEST_YOY_GROWTH_SQL}) UNION ALL
SELECT 'Margin Risk Region', name, value FROM ({MARGIN_RISK_REGION_SQL})
"""

KPI_CARDS_SQL = f"""
WITH y AS (SELECT max(year(order_date)) AS y FROM {L}),
     a AS (SELECT sum(sales) AS s, sum(profit) AS p, {distinct_with_null('order_id')} AS o FROM {L}),
     cur AS (SELECT sum(sales) AS s, sum(profit) AS p, {distinct_with_null('order_id')} AS o, count(*) AS n
             FROM {L} WHERE year(order_date) = (SELECT y FROM y)),
     pri AS (SELECT sum(sales) AS s, sum(profit) AS p, {distinct_with_null('order_id')} AS o, count(*) AS n
             FROM {L} WHERE year(order_date) = (SELECT y FROM y) - 1),
     v AS (
       SELECT a.s::DOUBLE AS v0, cur.s::DOUBLE AS c0, pri.s::DOUBLE AS p0,
              a.p::DOUBLE AS v1, cur.p::DOUBLE AS c1, pri.p::DOUBLE AS p1,
              {margin('a.p', 'a.s')} AS v2,
              CASE WHEN cur.n > 0 THEN {margin('cur.p', 'cur.s')} END AS c2,
              CASE WHEN pri.n > 0 THEN {margin('pri.p', 'pri.s')} END AS p2,
              a.o::DOUBLE AS v3, CASE WHEN cur.n > 0 THEN cur.o END::DOUBLE AS c3,
              CASE WHEN pri.n > 0 THEN pri.o END::DOUBLE AS p3
       FROM a, cur, pri)
SELECT 'Revenue' AS kpi, v0 AS value, CASE WHEN p0 <> 0 THEN (coalesce(c0, 0) - p0) / p0 END AS yoy FROM v UNION ALL
SELECT 'Profit', v1, CASE WHEN p1 <> 0 THEN (coalesce(c1, 0) - p1) / p1 END FROM v UNION ALL
SELECT 'Margin', v2, CASE WHEN p2 <> 0 THEN (coalesce(c2, 0) - p2) / p2 END FROM v UNION ALL
SELECT 'Orders', v3, CASE WHEN p3 <> 0 THEN (coalesce(c3, 0) - p3) / p3 END FROM v
"""

REVENUE_PROFIT_TREND_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_yearmonth, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM {L} GROUP BY 1
"""

SEGMENT_SHARE_SQL = f"""
SELECT segment, sum(sales)::DOUBLE AS revenue,
       CASE WHEN (SELECT sum(sales) FROM {L}) <> 0 THEN sum(sales)::DOUBLE / (SELECT sum(sales) FROM {L})::DOUBLE END
         AS share
FROM {L} GROUP BY segment
"""

MARGIN_MATRIX_SQL = f"SELECT year(order_date)::INTEGER AS order_year, region, {margin()} AS margin FROM {L} GROUP BY 1, 2"

GEO_PERFORMANCE_SQL = f"SELECT country, sum(sales)::DOUBLE AS revenue, {margin()} AS margin FROM {L} GROUP BY 1"

REGION_PERFORMANCE_SQL = f"""
SELECT region, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit, {margin()} AS margin,
       {distinct_with_null('order_id')}::BIGINT AS orders, avg(discount::DOUBLE) AS avg_discount
FROM {L} GROUP BY 1
"""

REVENUE_HIERARCHY_SQL = f"""
SELECT 0 AS level, NULL::VARCHAR AS category, NULL::VARCHAR AS sub_category, sum(sales)::DOUBLE AS revenue FROM {L}
UNION ALL SELECT 1, category, NULL, sum(sales)::DOUBLE FROM {L} GROUP BY category
UNION ALL SELECT 2, category, sub_category, sum(sales)::DOUBLE FROM {L} GROUP BY category, sub_category
"""

DISCOUNT_VS_MARGIN_SQL = f"""
SELECT sub_category, avg(discount::DOUBLE) AS avg_discount, {margin()} AS margin, {margin()} < 0 AS below_break_even
FROM {L} GROUP BY 1
"""

DISCOUNT_MARGIN_TREND_SQL = f"""
SELECT CASE WHEN count(*) >= 2 AND var_pop(avg_discount) > 0 THEN regr_slope(margin, avg_discount) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(avg_discount) > 0 THEN regr_intercept(margin, avg_discount) END AS intercept,
       count(*)::BIGINT AS n
FROM ({DISCOUNT_VS_MARGIN_SQL}) WHERE avg_discount IS NOT NULL AND margin IS NOT NULL
"""

PROFIT_WATERFALL_SQL = f"""
WITH s AS (SELECT sub_category, coalesce(sum(profit), 0) AS p FROM {L} WHERE sub_category IS NOT NULL GROUP BY 1),
     w AS (SELECT *, (row_number() OVER (ORDER BY p DESC, sub_category))::INTEGER AS step,
                  coalesce(sum(p) OVER (ORDER BY p DESC, sub_category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                    AS st
           FROM s)
SELECT sub_category, step, p::DOUBLE AS profit, st::DOUBLE AS start, (st + p)::DOUBLE AS "end",
       CASE WHEN p >= 0 THEN 'up' ELSE 'down' END AS direction
FROM w ORDER BY step
"""

MONTHLY_SEASONALITY_SQL = f"""
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       strftime(order_date, '%b') AS month_name, sum(sales)::DOUBLE AS revenue
FROM {L} WHERE order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

SHIPPING_ANALYSIS_SQL = f"""
SELECT ship_mode, {distinct_with_null('order_id')}::BIGINT AS orders,
       {distinct_with_null('order_id')}::DOUBLE / (SELECT {distinct_with_null('order_id')} FROM {L})::DOUBLE
         AS order_share,
       avg(datediff('day', order_date, ship_date)::DOUBLE) AS avg_shipping_days
FROM {L} GROUP BY 1
"""

_FIELD_VALUE = """CASE f.field WHEN 'order_year' THEN lpad(year(l.order_date)::VARCHAR, 4, '0')
  WHEN 'region' THEN l.region WHEN 'segment' THEN l.segment WHEN 'category' THEN l.category
  WHEN 'sub_category' THEN l.sub_category WHEN 'ship_mode' THEN l.ship_mode WHEN 'country' THEN l.country END"""

APPLY_SLICERS_SQL = f"""
WITH views AS (SELECT DISTINCT view_id FROM dashboard_filters),
     lines AS (SELECT row_number() OVER () AS lid, * FROM {L}),
     matched AS (
       SELECT l.lid, f.view_id, count(DISTINCT f.field) AS n
       FROM lines l JOIN dashboard_filters f ON {_FIELD_VALUE} = f.value
       GROUP BY 1, 2),
     need AS (SELECT view_id, count(DISTINCT field) AS n FROM dashboard_filters GROUP BY 1)
SELECT m.view_id::BIGINT AS view_id, l.* EXCLUDE (lid)
FROM matched m JOIN need USING (view_id) JOIN lines l ON l.lid = m.lid
WHERE m.n = need.n
"""

SLICED_REVENUE_TREND_SQL = f"""
SELECT view_id, strftime(order_date, '%Y-%m') AS order_yearmonth, sum(sales)::DOUBLE AS revenue
FROM ({APPLY_SLICERS_SQL}) GROUP BY 1, 2
"""

SLICED_KPI_CARDS_SQL = f"""
SELECT view_id, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit, {margin()} AS margin,
       {distinct_with_null('order_id')}::BIGINT AS orders
FROM ({APPLY_SLICERS_SQL}) GROUP BY 1
"""

_SLICED_MARGIN_LINES = MARGIN_LINES.replace(REPORT_LINES, f"({APPLY_SLICERS_SQL})")

SLICED_REGIONAL_ANALYSIS_SQL = f"""
WITH r AS (
  SELECT view_id, region, {money_r2('sales')} AS revenue, {money_r2('profit')} AS profit,
         coalesce(sum(quantity), 0)::BIGINT AS qty_sold, {MEAN_MARGIN} AS avg_margin,
         {MEAN_DISCOUNT_PCT} AS avg_discount, count(DISTINCT order_id)::BIGINT AS orders
  FROM {_SLICED_MARGIN_LINES} WHERE region IS NOT NULL GROUP BY 1, 2),
     med AS (SELECT view_id, median(avg_margin) AS med FROM r GROUP BY 1)
SELECT r.*, CASE WHEN avg_margin < med.med THEN '⚠ Underperformer' ELSE '✓ On Target' END AS performance_flag
FROM r JOIN med USING (view_id)
"""

CUSTOMER_PROFITABILITY_SQL = f"""
SELECT customer_id, min(customer_name) AS customer_name, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       {margin()} AS margin, count(DISTINCT order_id)::BIGINT AS orders,
       (rank() OVER (ORDER BY coalesce(sum(profit), 0) DESC))::INTEGER AS profit_rank
FROM {L} GROUP BY customer_id
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_lines
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(m) AS first FROM o GROUP BY 1),
     n AS (SELECT first, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, datediff('month', first, m)::INTEGER AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM o JOIN c USING (customer_id) JOIN n USING (first) GROUP BY 1, 2
"""

_CAPPED = "discount > 0.15 AND discount < 1"

DISCOUNT_CAP_SCENARIO_SQL = f"""
WITH t AS (
  SELECT sub_category, coalesce(sum(sales), 0)::DOUBLE AS s, coalesce(sum(profit), 0)::DOUBLE AS p,
         coalesce(sum(CASE WHEN {_CAPPED} THEN sales::DOUBLE * 0.85 / (1 - discount::DOUBLE) - sales::DOUBLE END), 0) AS x
  FROM {L} WHERE sub_category IS NOT NULL GROUP BY 1)
SELECT sub_category, s <> 0 AND p / s < 0 AS below_break_even, s AS revenue, p AS profit,
       CASE WHEN s = 0 THEN 0 ELSE p / s END AS margin, s + x AS capped_revenue, p + x AS capped_profit,
       CASE WHEN s + x = 0 THEN 0 ELSE (p + x) / (s + x) END AS capped_margin
FROM t
"""

SLICED_GROWTH_SQL = f"""
WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS lid, * FROM {L}),
     latest AS (SELECT view_id, max(year(order_date))::INTEGER AS latest_year, sum(sales)::DOUBLE AS revenue,
                       sum(profit)::DOUBLE AS profit FROM ({APPLY_SLICERS_SQL}) GROUP BY 1),
     other AS (SELECT * FROM dashboard_filters WHERE field <> 'order_year'),
     need AS (SELECT view_id, count(DISTINCT field) AS n FROM other GROUP BY 1),
     hits AS (SELECT l.lid, f.view_id, count(DISTINCT f.field) AS n
              FROM lines l JOIN other f ON {_FIELD_VALUE} = f.value GROUP BY 1, 2),
     prior AS (SELECT v.view_id, sum(l.sales)::DOUBLE AS prior_revenue, sum(l.profit)::DOUBLE AS prior_profit
               FROM latest v JOIN lines l ON year(l.order_date) = v.latest_year - 1
               LEFT JOIN need ON need.view_id = v.view_id
               LEFT JOIN hits h ON h.lid = l.lid AND h.view_id = v.view_id
               WHERE coalesce(need.n, 0) = coalesce(h.n, 0) GROUP BY 1)
SELECT view_id, latest_year, revenue, profit, prior_revenue, prior_profit,
       CASE WHEN prior_revenue <> 0 THEN (coalesce(revenue, 0) - prior_revenue) / prior_revenue END AS revenue_yoy,
       CASE WHEN prior_profit <> 0 THEN (coalesce(profit, 0) - prior_profit) / prior_profit END AS profit_yoy
FROM latest LEFT JOIN prior USING (view_id)
"""

SLICED_PRODUCT_RANKS_SQL = f"""
WITH m AS (SELECT view_id, product_name, sum(sales) AS s, sum(profit) AS p, true AS sold
           FROM ({APPLY_SLICERS_SQL}) GROUP BY 1, 2),
     every AS (SELECT * FROM (SELECT DISTINCT view_id FROM m) CROSS JOIN (SELECT DISTINCT product_name FROM order_lines)),
     ranked AS (
       SELECT e.view_id, e.product_name, s::DOUBLE AS revenue, p::DOUBLE AS profit, sold,
              rank() OVER (PARTITION BY e.view_id ORDER BY coalesce(s, 0) DESC)::INTEGER AS rank_by_sales,
              rank() OVER (PARTITION BY e.view_id ORDER BY coalesce(p, 0))::INTEGER AS rank_by_profit
       FROM every e LEFT JOIN m ON m.view_id = e.view_id AND m.product_name IS NOT DISTINCT FROM e.product_name)
SELECT * EXCLUDE (sold) FROM ranked WHERE sold
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_name AS p FROM order_lines WHERE order_id IS NOT NULL AND product_name IS NOT NULL),
     c AS (SELECT p, count(*) AS n FROM i GROUP BY p),
     t AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders FROM i a JOIN i b USING (order_id) WHERE a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM i) / (a.n::DOUBLE * b.n) AS lift
FROM t JOIN c a ON a.p = product_a JOIN c b ON b.p = product_b
"""

MARGIN_BRIDGE_SQL = """
WITH d AS (SELECT year(order_date)::INTEGER AS y, sub_category AS c, coalesce(sum(sales), 0)::DOUBLE AS s,
                  coalesce(sum(profit), 0)::DOUBLE AS p
           FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT y, sum(s) AS s, sum(p) AS p FROM d GROUP BY y),
     k AS (SELECT y, c FROM d UNION SELECT y + 1, c FROM d),
     r AS (SELECT k.y, k.c, coalesce(a.s, 0) / n.s AS s1, coalesce(a.p, 0) / n.s AS c1, coalesce(b.s, 0) / o.s AS s0,
                  coalesce(b.p, 0) / o.s AS c0, o.p / o.s AS m
           FROM k JOIN t n ON n.y = k.y AND n.s <> 0 JOIN t o ON o.y = k.y - 1 AND o.s <> 0
           LEFT JOIN d a ON a.y = k.y AND a.c IS NOT DISTINCT FROM k.c
           LEFT JOIN d b ON b.y = k.y - 1 AND b.c IS NOT DISTINCT FROM k.c)
SELECT y AS order_year, c AS sub_category, s1 AS share, s0 AS prior_share,
       s1 * (CASE WHEN s0 = 0 THEN m ELSE c0 / s0 END) - c0 - (s1 - s0) * m AS mix_effect,
       c1 - s1 * (CASE WHEN s0 = 0 THEN m ELSE c0 / s0 END) AS rate_effect
FROM r
"""

MEASURES_BY_QUARTER_SQL = f"""
SELECT year(order_date) || ' Q' || quarter(order_date) AS year_quarter, sum(sales)::DOUBLE AS total_revenue,
       sum(profit)::DOUBLE AS total_profit, {margin()} AS profit_margin, {distinct_with_null('order_id')}::BIGINT AS total_orders
FROM {L} GROUP BY 1
"""

PROFIT_AGAINST_PRIOR_YEAR_SQL = f"""
WITH p AS (SELECT year(order_date)::INTEGER AS order_year, category, sum(profit)::DOUBLE AS total_profit FROM {L} GROUP BY 1, 2)
SELECT a.order_year, a.category, a.total_profit, b.total_profit AS profit_year_before
FROM p a LEFT JOIN p b ON b.order_year = a.order_year - 1 AND a.category IS NOT DISTINCT FROM b.category
WHERE a.order_year IN (2013, 2014)
"""

MARGIN_AGAINST_ALL_REGIONS_SQL = f"""
WITH a AS (SELECT segment, {margin()} AS profit_margin_all_region FROM {L} GROUP BY 1),
     r AS (SELECT segment, region, {margin()} AS profit_margin FROM {L} GROUP BY 1, 2)
SELECT r.segment, region, profit_margin, profit_margin_all_region FROM r JOIN a ON a.segment IS NOT DISTINCT FROM r.segment
"""
