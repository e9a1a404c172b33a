"""The shop database. Inserting an order line deducts stock and recomputes the order total."""

from collections.abc import Iterator, Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame

from tallyhouse.database import Database, change
from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.ledger import RequestLedger
from tallyhouse.loader import TableLoader
from tallyhouse.operators.changes import with_defaults
from tallyhouse.operators.joins import semi_join, skew_join, union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.validation import (
    accepted,
    check_primary_key,
    check_values,
    refused,
    normalize_enum_values,
)
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import computed_once, materialize, scratch_scope
from tallyhouse.schema import TableProvider
from tallyhouse.shop import checkouts, reports, stock
from tallyhouse.shop.catalog import DEFINITIONS
from tallyhouse.shop.orders import (
    evaluate_order_requests,
    nested_paid_amount,
    explode_payments_with_ids,
    explode_payments,
    with_new_ids,
    with_paid_amounts,
    with_totals,
)
from tallyhouse.shop.tables import ORDERS, PAYMENTS, SCHEMA
from tallyhouse.sources.feeds import SHOP_ORDERS, Feeds
from tallyhouse.sources.store import Transaction

ORDER_REQUESTS = RequestLedger(
    "order_requests", ("place_order",), successes=("placed",)
)


class Shop(Database):
    schema = SCHEMA
    ledgers = (ORDER_REQUESTS,)
    definitions = DEFINITIONS

    @change
    def place_orders(self, requests: DataFrame | None = None) -> DataFrame:
        """Place an order per request (``customer_id``, ``product_id``, ``quantity``) if in stock."""
        # The first write uses the source lines twice: to copy them and to compute order totals.
        is_first_write = (
            self.feeds and "orders" not in self and "order_items" not in self
        )
        lines_cache = (
            computed_once(self["order_items"]) if is_first_write else nullcontext()
        )
        with scratch_scope(), lines_cache, self.transaction() as tx:
            tx.prepare("orders", "order_items")
            requests = materialize(self.pending(ORDER_REQUESTS, requests))
            outcomes = evaluate_order_requests(
                requests, self["customers"], self["products"]
            )
            outcomes = with_new_ids(
                outcomes, self.last_id("orders"), self.last_id("order_items")
            )
            placed = ORDER_REQUESTS.record(tx, outcomes)
            headers = placed.selectExpr(
                "*", "requested_at AS order_date", "'Pending' AS status"
            )
            tx.append("orders", headers)
            tx.append("order_items", placed)
            tx.adjust("products", "product_id", stock.take_stock, placed)
            return tx.appended(ORDER_REQUESTS.name)

    @change
    def check_out(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Insert each order atomically with its lines and nested ``payments``.

        The caller supplies the order IDs, and stock is allocated in ID order. IDs that already
        exist are rejected, so a repeated call adds no orders and a duplicate order is recorded
        once. Lines and payments get new IDs. Returns each order's outcome.
        """
        products = self["products"]
        columns = SHOP_ORDERS.columns
        orders = with_defaults(orders, ORDERS, timestamp_or_now()).select(columns)
        with scratch_scope(), self.transaction() as tx:
            orders = check_primary_key(orders, "order_id", self["orders"])
            validated = checkouts.validate_checkouts(
                accepted(orders), lines, self["customers"], products
            )
            validated = materialize(
                checkouts.reject_out_of_stock(validated, lines, products)
            )
            tx.append(
                "checkouts",
                checkouts.select_outcomes(union_all([validated, refused(orders)])),
            )
            tx.append("orders", accepted(validated))
            payments = explode_payments_with_ids(
                accepted(validated), after=self.last_id("payments")
            )
            tx.append("payments", normalize_enum_values(payments, PAYMENTS.fields))
            sold_lines = skew_join(
                lines, accepted(validated), "order_id", "left_semi"
            ).distinct()
            sold_lines = materialize(
                sold_lines.withColumnRenamed("order_item_id", "sent_as")
            )
            last_line_id = self.last_id("order_items")
            tx.append(
                "order_items",
                with_sequential_ids(
                    sold_lines, "sent_as", "order_item_id", last_line_id
                ),
            )
            tx.adjust("products", "product_id", stock.take_stock, sold_lines)
            return tx.appended("checkouts")

    def apply_between_deletes(self, timeline: Timeline) -> None:
        requests = timeline.while_present(self.asked(ORDER_REQUESTS), "customers")
        conflicting = timeline.threatened(requests, "products")
        simulated = evaluate_order_requests(
            conflicting, self["customers"], self["products"]
        )
        timeline = timeline.held_by(
            "products", simulated.filter("outcome = 'placed'"), "customers"
        )
        self.place_orders(timeline.while_present(requests, "products"))

    def submitted(self, name: str) -> DataFrame:
        if name == "payments":
            return explode_payments_with_ids(self.feeds.read(SHOP_ORDERS))
        rows = super().submitted(name)
        if name == "orders":
            return with_totals(rows, self.submitted("order_items")).select(
                ORDERS.columns
            )
        return rows

    def payments_made(self) -> DataFrame:
        """Return payments without IDs, avoiding ID generation when reading the raw feed."""
        if "payments" in self or self.feeds is None:
            return self["payments"].drop("payment_id")
        return explode_payments(self.feeds.read(SHOP_ORDERS))

    def paid_orders(self) -> DataFrame:
        """Return the orders with their ``total_amount`` and ``paid_amount``."""
        if "orders" in self or "payments" in self or self.feeds is None:
            return with_paid_amounts(self["orders"], self.payments_made())
        orders = self.feeds.read(SHOP_ORDERS).withColumn(
            "paid_amount", nested_paid_amount()
        )
        return with_totals(orders.drop("payments"), self.submitted("order_items")).drop(
            "line_count"
        )

    def check(
        self,
        name: str,
        rows: DataFrame,
        tables: TableProvider,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        if name == "order_items":
            return stock.check_new_lines(rows, tables, existing)
        return super().check(name, rows, tables, existing)

    def after_insert(
        self, tx: Transaction, name: str, rows: DataFrame, now: Column
    ) -> None:
        if name == "order_items":
            tx.adjust("products", "product_id", stock.take_stock, rows)
            orders = semi_join(tx["orders"], rows, ["order_id"])
            lines = semi_join(tx["order_items"], rows, ["order_id"])
            tx.merge("orders", with_totals(orders, lines), ["order_id"])

    def after_arrivals(
        self, tx: Transaction, new_feeds: Feeds, inserted: Mapping[str, DataFrame]
    ) -> None:
        if "orders" in inserted:
            orders = semi_join(
                new_feeds.read(SHOP_ORDERS), inserted["orders"], ["order_id"]
            )
            payments = explode_payments_with_ids(
                materialize(orders), after=self.last_id("payments")
            )
            validated = materialize(check_values(payments, PAYMENTS.fields))
            tx.append("refused_new_payments", refused(validated))
            tx.append("payments", accepted(validated))

    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        loader.load("customers")
        loader.load_list("categories")
        loader.hold("products")
        loader.hold("orders")
        loader.load("order_items")
        loader.load("payments")
        products = loader["products"]
        orders = loader["orders"]
        lines = loader["order_items"]
        tx.replace("products", stock.take_stock(products, lines, whole=True))
        tx.replace("orders", with_totals(orders, lines).select(ORDERS.columns))

    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        yield "top_products", reports.top_products(
            tables["order_items"], tables["products"]
        )
        orders = tables["orders"]
        customers = tables["customers"]
        yield "daily_sales", reports.daily_sales(orders)
        yield "monthly_revenue", reports.monthly_revenue(orders)
        yield "high_value_orders", reports.high_value_orders(orders)
        buyers = materialize(reports.buyers(orders))
        yield "customers_without_orders", reports.exclude_customers(buyers, customers)
        yield "customer_rank", reports.rank_buyers(buyers)

    def offer_views(self) -> None:
        self.order_summary()
        self.product_sales()
        self.customer_spend()

    def order_summary(self) -> DataFrame:
        """The view ``shop_order_summary``."""
        summary = reports.order_summary(self["orders"], self["customers"])
        return self.offer("shop_order_summary", summary)

    def product_sales(self) -> DataFrame:
        """Register and return the ``shop_product_sales`` view."""
        sales = reports.product_sales(self["order_items"], self["products"])
        return self.offer("shop_product_sales", sales)

    def customer_spend(self) -> DataFrame:
        """Register the SQL function ``shop_customer_spend(customer_id)`` and return all its rows."""
        spend = reports.customer_spend(self["orders"], self["customers"])
        return self.offer("shop_customer_spend", spend)
