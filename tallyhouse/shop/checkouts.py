"""Checkout validation. A checkout is an order, its lines and its payments, recorded atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.joins import flag_parent_exists, skew_join
from tallyhouse.operators.validation import (
    accepted,
    is_rejected,
    reject_where,
    normalize_enum_values,
)
from tallyhouse.plans.lineage import materialize
from tallyhouse.shop.orders import has_invalid_payment_method, with_totals
from tallyhouse.shop.stock import find_unfilled_orders
from tallyhouse.shop.tables import ORDER_STATUSES, ORDERS

_METRIC_COLUMNS = ("line_count", "payment_count", "total_amount")


def validate_checkouts(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each invalid order and checkout metrics to each valid one.

    ``lines`` may contain exact duplicates. Does not check stock or compare payments with the total.
    """
    # A valid checkout has one line per product, so the repeated-product check also deduplicates.
    items = lines.groupBy("order_id", "product_id").agg(
        F.expr("min(order_item_id) < max(order_item_id) AS repeated"),
        *(F.min(name).alias(name) for name in ("quantity", "price")),
    )
    items = flag_parent_exists(items, "product_id", products, "listed")
    bad_line = F.expr(
        "bool_or(repeated OR NOT listed OR nvl(quantity, 0) < 1) AS bad_line"
    )
    checkouts = flag_parent_exists(
        with_totals(orders, items, bad_line), "customer_id", customers, "registered"
    )
    reason = (
        F.when(
            ~F.col("registered") | ~is_one_of("status", *ORDER_STATUSES), "bad_order"
        )
        .when(F.col("bad_line"), "bad_line")
        .when(has_invalid_payment_method(), "bad_payment")
    )
    payment_count = zero_if_null(F.array_size(F.array_compact("payments"))).cast(
        "bigint"
    )
    checkouts = checkouts.withColumns(
        {"reason": reason, "payment_count": payment_count}
    )
    validated = _mask_rejected_metrics(checkouts).select(
        *orders.columns, *_METRIC_COLUMNS, "reason"
    )
    return normalize_enum_values(validated, ORDERS.fields)


def reject_out_of_stock(
    validated: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Allocate stock to valid checkouts in ID order, rejecting any that cannot be filled."""
    validated = materialize(validated)
    demand = skew_join(lines, accepted(validated), "order_id", "left_semi")
    demand = materialize(demand.select("order_id", "product_id", "quantity").distinct())
    flagged = flag_parent_exists(
        validated, "order_id", find_unfilled_orders(demand, products), "short"
    )
    return _mask_rejected_metrics(reject_where(flagged, "short", "out_of_stock")).drop(
        "short"
    )


def select_outcomes(validated: DataFrame) -> DataFrame:
    outcome = F.coalesce("reason", F.lit("recorded")).alias("outcome")
    return _mask_rejected_metrics(validated).select(
        "order_id", outcome, *_METRIC_COLUMNS
    )


def _mask_rejected_metrics(checkouts: DataFrame) -> DataFrame:
    return checkouts.withColumns(
        {name: F.when(~is_rejected(), F.col(name)) for name in _METRIC_COLUMNS}
    )
