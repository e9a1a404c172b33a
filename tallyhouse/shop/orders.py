"""Transformations for order totals, payments and single-line order requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE, money_sum, zero_if_null
from tallyhouse.functions.text import normalize_choice, is_one_of
from tallyhouse.operators.balances import allocate_stock
from tallyhouse.operators.joins import flag_parent_exists, skew_join, union_all
from tallyhouse.operators.windows import (
    preceding_sum,
    running_sum,
    with_sequential_ids,
    with_running_aggregates,
)
from tallyhouse.plans.lineage import materialize
from tallyhouse.shop.stock import flag_scarce_products
from tallyhouse.shop.tables import PAYMENT_METHODS


def line_amount() -> Column:
    """Return quantity times the price charged, or null if either is null."""
    return F.col("quantity") * F.col("price")


def line_totals() -> list[Column]:
    """Return aggregates for ``line_count`` and ``total_amount``, the sum of non-null amounts."""
    return [
        F.count("*").alias("line_count"),
        money_sum(line_amount()).alias("total_amount"),
    ]


def with_totals(orders: DataFrame, lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add ``line_count``, ``total_amount`` and any ``extra_aggs`` over each order's lines.

    The total is 0 for an order without lines, and null if all of its line amounts are null.
    """
    totals = lines.groupBy("order_id").agg(*line_totals(), *extra_aggs)
    priced_orders = orders.drop("total_amount").join(totals, "order_id", "left")
    total = F.expr("IF(line_count IS NULL, 0, total_amount)")
    return priced_orders.withColumns(
        {"line_count": zero_if_null("line_count"), "total_amount": total}
    )


def has_invalid_payment_method() -> Column:
    """Return whether any of a source order's nested payments uses an unsupported method."""
    return F.exists(
        "payments.payment_method", lambda method: ~is_one_of(method, *PAYMENT_METHODS)
    )


def normalize_payment_methods() -> Column:
    """Return a source order's nested payments with supported methods in canonical spelling."""

    def normalize_method(payment: Column) -> Column:
        raw_method = payment["payment_method"]
        method = F.coalesce(normalize_choice(raw_method, PAYMENT_METHODS), raw_method)
        return payment.withField("payment_method", method)

    return F.transform("payments", normalize_method)


def explode_payments(orders: DataFrame) -> DataFrame:
    """Explode the source orders' nested payments into one row per payment."""
    return orders.selectExpr("order_id", "inline(array_compact(payments))")


def with_paid_amounts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's ``paid_amount``, net of refunds and 0 if it has no payments."""
    paid = payments.groupBy("order_id").agg(money_sum("amount").alias("paid_amount"))
    return orders.join(paid, "order_id", "left").withColumn(
        "paid_amount", zero_if_null("paid_amount")
    )


def nested_paid_amount() -> Column:
    """Compute a source order's net paid amount from its nested payments, avoiding a join."""

    def add(total: Column, amount: Column) -> Column:
        return total + zero_if_null(amount)

    return zero_if_null(F.aggregate("payments.amount", F.lit(0).cast(MONEY_TYPE), add))


def explode_payments_with_ids(orders: DataFrame, after: Column | int = 0) -> DataFrame:
    """Explode nested payments and assign IDs from ``after + 1``, by order ID and array position."""
    order_payments = orders.selectExpr(
        "order_id", "array_compact(payments) AS payments"
    )
    order_payments = with_running_aggregates(
        order_payments, [], "order_id", earlier=preceding_sum(F.array_size("payments"))
    )
    exploded = order_payments.selectExpr(
        "order_id", "earlier", "posexplode(payments) AS (place, payment)"
    )
    payment_id = zero_if_null("earlier") + F.col("place") + 1 + after
    return exploded.select(payment_id.alias("payment_id"), "order_id", "payment.*")


def evaluate_order_requests(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Evaluate single-line order requests in ID order, at current prices and without overselling.

    Adds ``price`` and ``outcome``. Placed requests also get ``total_amount`` and the product's
    ``stock_after``. Rejected requests consume no stock. The result is materialized.

    If a product's stock covers all of its requests, the remaining stock comes from a running sum.
    Only requests for scarce products are replayed sequentially.
    """
    inventory = flag_scarce_products(products, requests, "price")
    enriched = flag_parent_exists(requests, "customer_id", customers, "registered")
    enriched = skew_join(enriched, inventory, "product_id", "left")
    enriched = materialize(
        enriched.withColumn("claim", F.expr("IF(registered, quantity, NULL)"))
    )
    is_covered = (~F.col("scarce") & (F.col("claim") > 0)).eqNullSafe(True)
    covered = with_running_aggregates(
        enriched.filter(is_covered),
        ["product_id"],
        "request_id",
        taken=running_sum("claim"),
    )
    covered = covered.withColumn("balance", F.col("stock") - F.col("taken"))
    replayed = allocate_stock(
        enriched.filter(~is_covered), "product_id", "request_id", "claim", "stock"
    )
    is_placed = F.col("balance").isNotNull()
    outcome = (
        F.when(~F.col("registered"), "unknown_customer")
        .when(F.col("scarce").isNull(), "unknown_product")
        .when(zero_if_null("quantity") < 1, "bad_quantity")
        .when(~is_placed, "out_of_stock")
        .otherwise("placed")
    )
    outcomes = union_all([covered, replayed]).select(
        *requests.columns,
        "price",
        outcome.alias("outcome"),
        F.when(is_placed, line_amount()).cast(MONEY_TYPE).alias("total_amount"),
        F.col("balance").cast("int").alias("stock_after"),
    )
    return materialize(outcomes)


def with_new_ids(
    outcomes: DataFrame, last_order_id: Column, last_line_id: Column
) -> DataFrame:
    """Assign the next ``order_id`` and ``order_item_id`` to placed requests, in request order."""
    numbered = with_sequential_ids(
        outcomes, "request_id", "position", where=F.col("outcome") == "placed"
    )
    position = F.col("position")
    ids = {
        "order_id": position + last_order_id,
        "order_item_id": position + last_line_id,
    }
    return numbered.withColumns(ids).drop("position")
