"""Schemas and constraints for the six shop tables."""

from tallyhouse.schema import CASCADE, NOW, SET_NULL, Field, Layout, Schema, Table
from tallyhouse.sources import feeds

# Allowed values, in their stored form.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Card", "UPI", "NetBanking", "Cash")

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint", source="person_id"),
        Field("full_name", "string", required=True, max_length=150),
        Field("email", "string", required=True, max_length=150),
        Field("phone", "string", max_length=15),
        Field("address", "string"),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.PEOPLE,
    kind="customer",
    unique=("email",),
    layout=Layout(bloom_filter="email"),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", "bigint", source="lookup_id"),
        Field(
            "category_name",
            "string",
            source="entry_name",
            required=True,
            max_length=100,
        ),
        Field(
            "parent_category_id",
            "bigint",
            source="parent_id",
            references="categories",
            on_delete=SET_NULL,
        ),
    ),
    feed=feeds.LOOKUPS,
    kind="category",
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string", required=True, max_length=150),
        Field("price", "decimal(10,2)", required=True, above=0),
        Field("stock", "int", required=True, minimum=0),
        Field("category_id", "bigint", references="categories", on_delete=SET_NULL),
        Field("attributes", "string", json=True),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.PRODUCTS,
    layout=Layout(order_by=("category_id",)),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", "bigint"),
        Field(
            "customer_id",
            "bigint",
            required=True,
            references="customers",
            on_delete=CASCADE,
        ),
        Field("order_date", "timestamp_ntz", default=NOW),
        Field("status", "string", choices=ORDER_STATUSES, default="Pending"),
        Field("total_amount", "decimal(38,2)", derived=True, default=0),
    ),
    feed=feeds.SHOP_ORDERS,
    layout=Layout(
        split_by="status", order_by=("order_date",), bloom_filter="customer_id"
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", references="orders", on_delete=CASCADE),
        Field("product_id", "bigint", references="products"),
        Field("quantity", "int", above=0),
        Field("price", "decimal(10,2)"),
    ),
    feed=feeds.ORDER_ITEMS,
    unique=("order_id", "product_id"),
)

# Payments have no dedicated feed; they are nested in the orders feed.
PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("order_id", "bigint", references="orders", on_delete=CASCADE),
        Field("payment_date", "timestamp_ntz", default=NOW),
        Field("amount", "decimal(12,2)"),
        Field("payment_method", "string", choices=PAYMENT_METHODS),
    ),
)

SCHEMA = Schema(
    "shop", (CUSTOMERS, CATEGORIES, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
)
