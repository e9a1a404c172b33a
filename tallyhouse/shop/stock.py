"""Taking stock for order lines, one line at a time or a whole order at once. None is oversold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.allocation import refused_orders
from tallyhouse.operators.balances import allocate_stock
from tallyhouse.operators.changes import apply_deltas
from tallyhouse.operators.joins import flag_parent_exists, skew_join, union_all
from tallyhouse.operators.validation import (
    check_unique,
    check_values,
    is_rejected,
    reject_where,
    refused,
)
from tallyhouse.plans.lineage import materialize
from tallyhouse.schema import TableProvider
from tallyhouse.shop.tables import ORDER_ITEMS

UNKNOWN_PRODUCT = "product_id: unknown"
OUT_OF_STOCK = "quantity: out of stock"

_NUM_PRODUCT_BITMASKS = 4


def take_stock(products: DataFrame, lines: DataFrame, whole: bool = False) -> DataFrame:
    """The products named by lines that are known to fit, or the ``whole`` table, less the lines."""
    return apply_deltas(products, lines, "product_id", whole, stock=-F.col("quantity"))


def flag_scarce_products(
    products: DataFrame, lines: DataFrame, *columns: str
) -> DataFrame:
    """Each product's id, stock and given columns, and whether it is ``scarce``.

    It is if the positive quantities of the lines exceed its stock. Grouping both tables together
    takes one shuffle where a sum and a join take two.
    """
    listed = products.selectExpr("product_id", "stock", *columns, "true AS listed")
    wanted = lines.filter("quantity > 0").select("product_id", "quantity")
    own = (F.max(name).alias(name) for name in listed.columns[1:])
    scarce = (zero_if_null(F.sum("quantity")) > zero_if_null(F.max("stock"))).alias(
        "scarce"
    )
    both = union_all([listed, wanted]).groupBy("product_id")
    return both.agg(*own, scarce).filter("listed").drop("listed")


def find_unfulfilled_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Serve valid lines in id order, and return those that fail. ``lines`` is read twice.

    A product with enough stock for all of its lines needs no ordering, so only the lines of the
    others are queued.
    """
    scarce = flag_scarce_products(products, lines).filter("scarce")
    # Once stored, the scarce products have a known size, and if that is small no line is shuffled.
    scarce = materialize(scarce.select("product_id", "stock"))
    queued = materialize(lines.join(scarce, "product_id"))
    served = allocate_stock(queued, "product_id", "order_item_id", "quantity", "stock")
    return served.filter("balance IS NULL").select(lines.columns)


def find_rejected_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that cannot take their quantity from their product's stock, with the ``reason``.

    ``lines`` is read more than once.
    """
    checked = reject_where(
        flag_parent_exists(lines, "product_id", products, "listed"),
        "NOT listed",
        UNKNOWN_PRODUCT,
    )
    checked = reject_where(checked, "quantity IS NULL", "quantity: required")
    checked = reject_where(checked, "quantity < 1", "quantity: range").drop("listed")
    unserved = find_unfulfilled_lines(lines.filter("quantity > 0"), products)
    return refused(checked).unionByName(
        unserved.withColumn("reason", F.lit(OUT_OF_STOCK))
    )


def check_new_lines(
    lines: DataFrame, tables: TableProvider, existing: DataFrame | None
) -> DataFrame:
    """Add the ``reason`` for which lines cannot be inserted, by all their rules and the stock.

    Stock and uniqueness depend on each other: a repeat of a product in an order takes no stock, yet
    it stands in for the first line if that one found none. So one queue decides both. The joins
    that look for a line's order and product also mark the orders that may have a repeat and the
    products that may run out. All other lines are done with that.
    """
    key = ORDER_ITEMS.key
    pair = ORDER_ITEMS.unique
    columns = [*ORDER_ITEMS.columns, "reason"]
    lines = materialize(check_values(lines, ORDER_ITEMS.fields))
    orders = _find_suspect_orders(tables["orders"], lines)
    products = flag_scarce_products(tables["products"], lines)
    lines = reject_where(
        skew_join(lines, orders, "order_id", "left"), "unknown", "order_id: unknown"
    )
    lines = skew_join(lines.drop("unknown"), products, "product_id", "left")
    lines = reject_where(
        lines, "product_id IS NOT NULL AND scarce IS NULL", UNKNOWN_PRODUCT
    )
    for column in ("product_id", "quantity"):
        lines = reject_where(lines, f"{column} IS NULL", f"{column}: required")
    if existing is not None:
        lines = check_unique(lines, key, pair, existing, eligible="false")
    lines = lines.withColumn("stock", F.expr("IF(scarce, stock, NULL)"))
    lines = materialize(lines.fillna({"scarce": False, "repeats": False}))

    is_queued, may_repeat = (
        ~is_rejected() & F.col(mark) for mark in ("scarce", "repeats")
    )
    # The marked lines are read many times over, so they are stored apart from the others.
    is_marked = is_queued | may_repeat
    marked = materialize(lines.filter(is_marked))
    queued = allocate_stock(
        marked.filter(is_queued), "product_id", key, "quantity", "stock", "order_id"
    )
    queued = materialize(queued.withColumn("unserved", F.col("balance").isNull()))
    marked = union_all([queued, marked.filter(~is_queued)])
    contested = check_unique(
        marked.filter(may_repeat), key, pair, eligible="unserved IS NOT TRUE"
    )
    lines = union_all([contested, marked.filter(~may_repeat), lines.filter(~is_marked)])
    return reject_where(lines, "unserved", OUT_OF_STOCK).select(columns)


def compute_stock_movements(
    products: DataFrame, lines: DataFrame, refusals: DataFrame
) -> DataFrame:
    """Each product with its new stock, and how many lines and units were taken or refused.

    All lines count as taken and the ``refusals`` among them are counted back, which needs no join.
    """
    counts = ["lines_taken", "lines_refused", "units_taken"]
    entries = lines.selectExpr("product_id", "1", "0", "bigint(quantity)").union(
        refusals.selectExpr("product_id", "-1", "1", "-bigint(quantity)")
    )
    moved = entries.toDF("product_id", *counts).groupBy("product_id")
    moved = moved.agg(*(F.sum(name).alias(name) for name in counts))
    products = products.join(moved, "product_id", "left").fillna(0, counts)
    return products.withColumn("stock", F.expr("CAST(stock - units_taken AS int)"))


def compute_order_demand(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """The ``quantity`` that each known order needs of each known product, by its positive lines."""
    needs = lines.filter("quantity > 0").groupBy("order_id", "product_id")
    needs = needs.agg(F.sum("quantity").alias("quantity"))
    return needs.join(products, "product_id", "left_semi").join(
        orders, "order_id", "left_semi"
    )


def find_unfilled_orders(needs: DataFrame, products: DataFrame) -> DataFrame:
    """Fill whole orders in id order: each takes all of its needs or, if one is short, none.

    Returns the others, each with the lowest product that was short at its turn. ``needs`` is read
    more than once.
    """
    short = refused_orders(
        needs.selectExpr(
            "order_id AS turn", "product_id AS item", "bigint(quantity) AS need"
        ),
        products.selectExpr("product_id AS item", "stock"),
    )
    return short.selectExpr("turn AS order_id", "short_item AS short_product_id")


def allocate_orders(
    orders: DataFrame, needs: DataFrame, products: DataFrame
) -> DataFrame:
    """For each order, whether it was ``filled``, its ``units_taken`` and any short product."""
    short = find_unfilled_orders(needs, products)
    units = needs.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return (
        orders.join(units, "order_id", "left")
        .join(short, "order_id", "left")
        .selectExpr(
            "order_id",
            "short_product_id IS NULL AS filled",
            "IF(short_product_id IS NULL, nvl(units, 0), 0) AS units_taken",
            "short_product_id",
        )
    )


def _find_suspect_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines' orders that are ``unknown``, or may have ``repeats`` of a product.

    Each product sets one bit in each of a few masks. An order with as many bits in some mask as it
    has lines is certain to repeat none, which a grouping by order alone can tell.
    """
    bits = {
        f"mask_{seed}": F.expr(f"shiftleft(1L, hash(product_id, {seed}) & 63)")
        for seed in range(_NUM_PRODUCT_BITMASKS)
    }
    known = orders.selectExpr("order_id", "true AS known")
    both = union_all([known, lines.withColumns(bits).select("order_id", *bits)])
    told_apart = F.greatest(*(F.bit_count(F.bit_or(mask)) for mask in bits))
    marked = both.groupBy("order_id").agg(
        F.max("known").isNull().alias("unknown"),
        (F.count("mask_0") > told_apart).alias("repeats"),
    )
    return marked.filter("unknown OR repeats")
