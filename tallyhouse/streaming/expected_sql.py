"""DuckDB SQL for the expected final results of the streaming jobs, used by the tests."""

from tallyhouse.clinic.expected_sql import CHARGES_WITH_ADDED
from tallyhouse.functions.expected_sql import requests
from tallyhouse.shop.expected_sql import PLACED_ORDERS, PRICED_ORDERS

STOCK = f"""
SELECT product_id, count(*) FILTER (outcome = 'placed') AS orders_placed,
       count(*) FILTER (outcome != 'placed') AS orders_refused,
       CAST(sum(if(outcome = 'placed', quantity, 0)) AS BIGINT) AS units_sold,
       CAST(any_value(stock) - units_sold AS INTEGER) AS stock_after
FROM ({PLACED_ORDERS}) JOIN {requests("place_order")} USING (request_id)
JOIN products USING (product_id)
GROUP BY product_id
"""

ORDER_TOTALS = f"""
SELECT order_id, line_count, total_amount FROM {PRICED_ORDERS} WHERE line_count > 0
"""

DAILY_SALES = f"""
SELECT *, sum(daily_sales) OVER (ORDER BY order_day) AS running_total
FROM (
    SELECT CAST(order_date AS DATE) AS order_day, CAST(sum(o.line_count) AS BIGINT) AS line_count,
           coalesce(sum(total_amount), 0) AS daily_sales
    FROM {PRICED_ORDERS} o WHERE o.line_count > 0 AND order_date IS NOT NULL GROUP BY order_day
)
"""

BILLS = f"""
SELECT appointment_id, opened_by, if(last_added > opened_by, total_amount, 0) AS total_amount
FROM (
    SELECT appointment_id, min(request_id) AS opened_by
    FROM {requests("update_appointment")} r JOIN appointments USING (appointment_id)
    WHERE lower(r.status) = 'completed' GROUP BY appointment_id
) LEFT JOIN {CHARGES_WITH_ADDED} USING (appointment_id)
"""
