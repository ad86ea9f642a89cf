"""DuckDB reference SQL for the line-level queries (see ``salescope.plans.lines``)."""

from salescope.plans.reports_sql import _BAND
from salescope.plans.sql_parts import DISTINCT_LINES, MARGIN_LINES, round_ratio_sql, units

ADD_FEATURES_SQL = f"""
SELECT * EXCLUDE (mu),
       year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       quarter(order_date)::INTEGER AS order_quarter, strftime(order_date, '%b') AS order_monthname,
       strftime(order_date, '%Y-%m') AS order_yearmonth,
       datediff('day', order_date, ship_date)::INTEGER AS shipping_days,
       mu::DOUBLE / 100.0 + 0.0 AS profit_margin_pct,
       CASE WHEN quantity = 0 THEN 0.0
            ELSE ({round_ratio_sql(units('sales'), 'quantity * 100')})::DOUBLE / 100.0 + 0.0 END AS revenue_per_unit,
       coalesce(profit > 0, false) AS is_profitable,
       {_BAND} AS discount_band
FROM {MARGIN_LINES}
"""

LIGHT_CLEAN_SQL = f"""
SELECT *, month(order_date)::INTEGER AS order_month, year(order_date)::INTEGER AS order_year,
       CASE WHEN sales <> 0 THEN ({round_ratio_sql(units('profit') + ' * 100', units('sales'))})::DOUBLE / 100.0 + 0.0
       END AS profit_margin
FROM {DISTINCT_LINES}
"""

LOSS_LINES_SQL = f"SELECT * FROM {DISTINCT_LINES} WHERE profit < 0"

DUPLICATE_ROW_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM order_lines)::BIGINT AS rows_in,
       (SELECT count(*) FROM {DISTINCT_LINES})::BIGINT AS rows_out,
       ((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM {DISTINCT_LINES}))::BIGINT AS duplicates_dropped
"""

PREVIEW_ROWS_SQL = f"""
SELECT row_id, order_date, sales, profit, profit_margin_pct, order_year, shipping_days
FROM ({ADD_FEATURES_SQL})
ORDER BY row_id NULLS FIRST, order_date NULLS FIRST, sales NULLS FIRST, profit NULLS FIRST,
         profit_margin_pct NULLS FIRST, order_year NULLS FIRST, shipping_days NULLS FIRST
LIMIT 5
"""
