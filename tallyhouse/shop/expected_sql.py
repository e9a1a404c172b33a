"""DuckDB reference queries that give tests the expected output of the shop jobs on the raw feeds."""

from tallyhouse.functions.expected_sql import (
    DISTINCT_ORDER_ITEMS,
    person_exists,
    lookups,
    people,
    requests,
)

LINE_AMOUNT = "quantity * CAST(price AS DECIMAL(24, 2))"

PRICED_ORDERS = f"""(
    SELECT o.*, coalesce(line_count, 0) AS line_count,
           if(line_count IS NULL, 0, amount) AS total_amount
    FROM shop_orders o
    LEFT JOIN (
        SELECT order_id, count(*) AS line_count, sum({LINE_AMOUNT}) AS amount
        FROM {DISTINCT_ORDER_ITEMS} GROUP BY order_id
    ) USING (order_id)
)"""

ORDER_TOTALS = f"SELECT order_id, line_count, total_amount FROM {PRICED_ORDERS}"

ORDER_SUMMARY = f"""
SELECT order_id, full_name, order_date, status, total_amount
FROM {PRICED_ORDERS} JOIN {people("customer")} ON customer_id = person_id
"""

PRODUCT_SALES = f"""
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM {DISTINCT_ORDER_ITEMS} JOIN products USING (product_id)
GROUP BY product_name
"""

TOP_PRODUCTS = (
    f"{PRODUCT_SALES} ORDER BY total_sold DESC, product_name NULLS FIRST LIMIT 3"
)

CUSTOMER_RANK = f"""
SELECT customer_id, sum(total_amount) AS total_spend,
       rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST) AS spending_rank
FROM {PRICED_ORDERS} GROUP BY customer_id
"""

CUSTOMER_SPEND = f"""
SELECT person_id AS customer_id, coalesce(sum(total_amount), 0) AS total_spend
FROM {people("customer")} LEFT JOIN {PRICED_ORDERS} o ON o.customer_id = person_id
GROUP BY person_id
"""

CUSTOMERS_WITHOUT_ORDERS = f"""
SELECT person_id AS customer_id, full_name FROM {people("customer")}
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = person_id)
"""

DAILY_SALES = f"""
SELECT *, sum(daily_sales) OVER (ORDER BY order_day NULLS FIRST) AS running_total
FROM (
    SELECT CAST(order_date AS DATE) AS order_day, sum(total_amount) AS daily_sales
    FROM {PRICED_ORDERS} GROUP BY order_day
)
"""

MONTHLY_REVENUE = f"""
SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount) AS revenue
FROM {PRICED_ORDERS} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

HIGH_VALUE_ORDERS = (
    f"SELECT order_id, total_amount FROM {PRICED_ORDERS} WHERE total_amount > 1000"
)

PAYMENT_RECONCILIATION = f"""
SELECT *, total_amount - paid_amount AS balance,
       CASE WHEN total_amount IS NULL THEN 'unpriced'
            WHEN total_amount < paid_amount THEN 'overpaid'
            WHEN paid_amount = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id, total_amount, coalesce(list_sum([p.amount FOR p IN payments]), 0) paid_amount
    FROM {PRICED_ORDERS}
)
WHERE total_amount IS DISTINCT FROM paid_amount
"""

CATEGORY_ROLLUP = f"""
WITH RECURSIVE subtree(top, member) AS (
    SELECT lookup_id, lookup_id FROM {lookups("category")}
    UNION
    SELECT top, lookup_id FROM subtree JOIN {lookups("category")} ON parent_id = member
), sold AS (SELECT product_id, quantity, {LINE_AMOUNT} AS amount FROM {DISTINCT_ORDER_ITEMS})
SELECT top AS category_id, any_value(entry_name) AS category_name,
       count(DISTINCT member) AS category_count, count(DISTINCT p.product_id) AS product_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold, coalesce(sum(amount), 0) AS revenue
FROM subtree JOIN lookups ON lookup_id = top
LEFT JOIN products p ON p.category_id = member
LEFT JOIN sold ON sold.product_id = p.product_id
GROUP BY top
"""

CHECKOUTS = f"""
WITH bad_lines AS (
    SELECT order_id FROM {DISTINCT_ORDER_ITEMS} l LEFT JOIN products p ON p.product_id = l.product_id
    QUALIFY p.product_id IS NULL OR quantity IS NULL OR quantity < 1
         OR count(*) OVER (PARTITION BY order_id, l.product_id) > 1
), bad_payments AS (
    SELECT order_id FROM (SELECT order_id, unnest(payments) AS payment FROM shop_orders)
    WHERE lower(payment.payment_method) NOT IN ('card', 'upi', 'netbanking', 'cash')
), judged AS (
    SELECT *, CASE WHEN NOT {person_exists("customer_id", "customer")}
                     OR lower(status) NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
                   THEN 'bad_order'
                   WHEN order_id IN (FROM bad_lines) THEN 'bad_line'
                   WHEN order_id IN (FROM bad_payments) THEN 'bad_payment'
                   ELSE 'recorded' END AS outcome,
           coalesce(len([p FOR p IN payments IF p IS NOT NULL]), 0) AS paid
    FROM {PRICED_ORDERS}
)
SELECT order_id, outcome, if(outcome = 'recorded', line_count, NULL) AS line_count,
       if(outcome = 'recorded', paid, NULL) AS payment_count,
       if(outcome = 'recorded', total_amount, NULL) AS total_amount
FROM judged
"""

PLACED_ORDERS = f"""
WITH RECURSIVE checked AS MATERIALIZED (
    SELECT request_id, r.product_id, quantity, price, stock,
           CASE WHEN NOT {person_exists("r.person_id", "customer")} THEN 'unknown_customer'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END AS fault
    FROM {requests("place_order")} r LEFT JOIN products p ON p.product_id = r.product_id
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY request_id) AS turn
    FROM checked WHERE fault IS NULL
), walk(product_id, turn, request_id, placed, remaining) AS (
    SELECT DISTINCT product_id, 0::BIGINT, NULL::BIGINT, false, stock FROM queue
    UNION ALL
    SELECT q.product_id, q.turn, q.request_id, quantity <= remaining,
           if(quantity <= remaining, remaining - quantity, remaining)
    FROM walk w JOIN queue q ON q.product_id = w.product_id AND q.turn = w.turn + 1
), granted AS (
    SELECT request_id, remaining, row_number() OVER (ORDER BY request_id) AS place
    FROM walk WHERE placed
)
SELECT request_id, coalesce(fault, if(place IS NULL, 'out_of_stock', 'placed')) AS outcome,
       place + (SELECT coalesce(max(order_id), 0) FROM shop_orders) AS order_id,
       if(place IS NULL, NULL, {LINE_AMOUNT}) AS total_amount, remaining AS stock_after
FROM checked LEFT JOIN granted USING (request_id)
"""

REFUNDS = f"""
SELECT row_number() OVER (ORDER BY order_id)
           + (SELECT count(p) FROM (SELECT unnest(payments) AS p FROM shop_orders)) AS payment_id,
       order_id, TIMESTAMP '2026-02-01' AS payment_date,
       TRY_CAST(balance AS DECIMAL(12, 2)) AS amount, CAST(NULL AS VARCHAR) AS payment_method,
       if(amount IS NULL, 'amount: type', NULL) AS reason
FROM ({PAYMENT_RECONCILIATION}) WHERE balance < 0
"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id
          FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
          WHERE quantity > 0))
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together,
       orders_together / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""
