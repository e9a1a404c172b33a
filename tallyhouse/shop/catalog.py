"""Catalog definitions for the shop's SQL views and function."""

from tallyhouse.plans.catalog import SqlDefinition

DEFINITIONS = (
    SqlDefinition(
        "shop_order_summary",
        """SELECT order_id, full_name, order_date, status, total_amount
           FROM {db}.orders JOIN {db}.customers USING (customer_id)""",
    ),
    SqlDefinition(
        "shop_product_sales",
        """SELECT product_name, sum(units) AS total_sold
           FROM (SELECT product_id, sum(quantity) AS units FROM {db}.order_items GROUP BY ALL)
           JOIN {db}.products USING (product_id) GROUP BY ALL""",
    ),
    SqlDefinition(
        "shop_customer_spend",
        """SELECT customer_id, total_amount AS total_spend
           FROM {db}.orders SEMI JOIN {db}.customers USING (customer_id)""",
        key="customer_id",
        amount="total_spend",
    ),
)
