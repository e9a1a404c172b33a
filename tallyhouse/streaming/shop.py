"""Shop streaming jobs: maintain stock from order requests, and totals from order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day
from tallyhouse.functions.money import MONEY_TYPE, money_sum, zero_if_null
from tallyhouse.operators.changes import apply_deltas
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize
from tallyhouse.shop.orders import evaluate_order_requests, line_totals
from tallyhouse.shop.reports import with_running_total
from tallyhouse.shop.tables import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.sources.feeds import ORDER_ITEMS, Feeds
from tallyhouse.sources.parquet import create_empty_df
from tallyhouse.sources.store import Transaction
from tallyhouse.streaming.consumer import StreamConsumer, find_requests_to_replay

_DECISION_KEY = ("product_id", "request_id")


class OrderPlacementConsumer(StreamConsumer):
    """Maintains ``stock``, ``placed_orders`` and ``refused_requests`` in request ID order.

    A late request rolls back and replays the later requests for the same product. Because a
    decision can change, a placed order is identified by its request ID.
    """

    name = "stream_order_placement"
    request_types = ("place_order",)
    consults = (PRODUCTS.feed, CUSTOMERS.feed)
    orders = {
        "stock": ("product_id",),
        "customers": ("customer_id",),
        "placed_orders": _DECISION_KEY,
        "refused_requests": _DECISION_KEY,
    }

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        counters = (
            f"0L AS {name}"
            for name in ("orders_placed", "orders_refused", "units_sold")
        )
        products_df = feeds.rows_for(PRODUCTS)
        return {
            "stock": products_df.selectExpr("product_id", "price", *counters, "stock")
        }

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {"customers": feeds.rows_for(CUSTOMERS).select("customer_id")}

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        requests_df = new_df
        stock_df = self.store["stock"]
        if "placed_orders" in self.store:
            lookup = self.finder(new_df, "product_id")
            decisions_df = lookup(
                self.store["placed_orders"].union(self.store["refused_requests"])
            )
            replay_df = materialize(
                union_all(
                    [
                        find_requests_to_replay(decisions_df, new_df, "product_id"),
                        new_df,
                    ]
                )
            )
            stock_df = apply_deltas(
                lookup(stock_df), replay_df, "product_id", **_build_stock_deltas(-1)
            )
            requests_df = replay_df.select(new_df.columns)
            stock_df = materialize(stock_df)
        customers_df = self.narrowed("customers", requests_df, "customer_id")
        decisions_df = evaluate_order_requests(requests_df, customers_df, stock_df)
        stock_df = apply_deltas(
            stock_df, decisions_df, "product_id", **_build_stock_deltas(+1)
        )
        tx.merge("stock", stock_df, ["product_id"])
        is_placed = F.col("outcome") == "placed"
        tx.merge(
            "placed_orders",
            decisions_df.filter(is_placed),
            _DECISION_KEY,
            touched=decisions_df,
        )
        tx.merge(
            "refused_requests",
            decisions_df.filter(~is_placed),
            _DECISION_KEY,
            touched=decisions_df,
        )


def _build_stock_deltas(sign: int) -> dict[str, Column]:
    is_placed = F.col("outcome") == "placed"
    units = F.when(is_placed, F.col("quantity") * sign)
    return {
        "orders_placed": F.when(is_placed, sign),
        "orders_refused": F.when(~is_placed, sign),
        "units_sold": units,
        "stock": -units,
    }


class OrderTotalsConsumer(StreamConsumer):
    """Aggregates order lines into ``order_totals``; unmatched ones go to ``refused_order_items``."""

    name = "stream_order_totals"
    feed = ORDER_ITEMS
    consults = (ORDERS.feed,)
    orders = {"orders": ("order_id",), "order_totals": ("order_id",)}

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        schema = f"order_id bigint, line_count bigint, total_amount {MONEY_TYPE}"
        return {"order_totals": create_empty_df(self.spark, schema)}

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {"orders": feeds.rows_for(ORDERS).select("order_id")}

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        orders_df = self.narrowed("orders", new_df, "order_id")
        unmatched_df = new_df.join(orders_df, "order_id", "left_anti").select(
            new_df.columns
        )
        tx.append(
            "refused_order_items",
            unmatched_df.withColumn("reason", F.lit("unknown_order")),
        )
        batch_totals_df = (
            new_df.groupBy("order_id").agg(*line_totals()).join(orders_df, "order_id")
        )
        existing_totals_df = self.narrowed("order_totals", new_df, "order_id")
        totals = batch_totals_df.unionByName(existing_totals_df).groupBy("order_id")
        totals = totals.agg(
            F.sum("line_count").alias("line_count"),
            money_sum("total_amount").alias("total_amount"),
        )
        tx.merge("order_totals", totals, ["order_id"])


class DailySalesConsumer(StreamConsumer):
    """Aggregates order lines into ``daily_sales`` by order date, however late they arrive."""

    name = "stream_daily_sales"
    feed = ORDER_ITEMS
    consults = (ORDERS.feed,)
    orders = {"dated_orders": ("order_id",)}

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        schema = f"order_day date, line_count bigint, daily_sales {MONEY_TYPE}, running_total {MONEY_TYPE}"
        return {"daily_sales": create_empty_df(self.spark, schema)}

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {
            "dated_orders": feeds.rows_for(ORDERS)
            .select("order_id", "order_date")
            .dropna()
        }

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        order_dates_df = self.narrowed("dated_orders", new_df, "order_id")
        batch_totals_df = (
            new_df.groupBy("order_id")
            .agg(*line_totals())
            .join(order_dates_df, "order_id")
        )
        batch_totals_df = batch_totals_df.select(
            to_day("order_date").alias("order_day"),
            "line_count",
            F.col("total_amount").alias("daily_sales"),
        )
        daily_totals = union_all([batch_totals_df, self.store["daily_sales"]]).groupBy(
            "order_day"
        )
        daily_totals = daily_totals.agg(
            F.sum("line_count").alias("line_count"),
            zero_if_null(money_sum("daily_sales")).alias("daily_sales"),
        )
        # Overwrite the table: a late line changes the running total of every later day, and there
        # is only one row per day.
        tx.replace("daily_sales", with_running_total(daily_totals))
