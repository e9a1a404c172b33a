"""Schemas and readers for the twelve raw feeds, which are Parquet tables of unvalidated rows.

Only a feed's first column, ``kind``, ``request_type`` and ``requested_at`` are guaranteed to be
non-null. The constraints defined here apply to values that are not loaded into any database table,
such as a library member's phone number. A table's own constraints take precedence for the rows and
columns it loads.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import Feed, Field, Table
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.parquet import read_files

PEOPLE = Feed(
    "people",
    (
        Field("person_id", "bigint"),
        Field("kind", "string"),
        Field("full_name", "string", required=True, max_length=150),
        Field("email", "string", max_length=100),
        Field("phone", "string", max_length=15),
        Field("address", "string"),
        Field("gender", "string"),
        Field("dob", "date"),
        Field("joined_on", "date"),
        Field("salary", "decimal(12,2)"),
        Field("department_id", "bigint"),
        Field("manager_id", "bigint"),
        Field("specialization", "string", max_length=100),
        Field("created_at", "timestamp_ntz"),
    ),
)

LOOKUPS = Feed(
    "lookups",
    (
        Field("lookup_id", "bigint"),
        Field("kind", "string"),
        Field("entry_name", "string", required=True, max_length=100),
        Field("parent_id", "bigint"),
        Field("city", "string", max_length=100),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("budget", "decimal(12,2)"),
        Field("cost", "decimal(10,2)"),
        Field("credits", "int"),
    ),
)

PRODUCTS = Feed(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string"),
        Field("price", "decimal(10,2)"),
        Field("stock", "int"),
        Field("category_id", "bigint"),
        Field("attributes", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
)

SHOP_ORDERS = Feed(
    "shop_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "timestamp_ntz"),
        Field("status", "string"),
        Field(
            "payments",
            "array<struct<payment_date:timestamp_ntz,amount:decimal(12,2),payment_method:string>>",
        ),
    ),
)

ORDER_ITEMS = Feed(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("price", "decimal(10,2)"),
    ),
    resent=True,
)

EMPLOYEE_PROJECTS = Feed(
    "employee_projects",
    (
        Field("emp_proj_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("project_id", "bigint"),
        Field("project_role", "string"),
        Field("assigned_date", "date"),
    ),
)

APPOINTMENTS = Feed(
    "appointments",
    (
        Field("appointment_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("doctor_id", "bigint"),
        Field("appointment_date", "timestamp_ntz"),
        Field("status", "string"),
    ),
)

PATIENT_TREATMENTS = Feed(
    "patient_treatments",
    (
        Field("pt_id", "bigint"),
        Field("appointment_id", "bigint"),
        Field("treatment_id", "bigint"),
        Field("quantity", "int"),
    ),
)

BOOKS = Feed(
    "books",
    (
        Field("book_id", "bigint"),
        Field("title", "string"),
        Field("author", "string"),
        Field("genre", "string"),
        Field("available_copies", "int"),
        Field("total_copies", "int"),
        Field("created_at", "timestamp_ntz"),
    ),
)

ISSUED_BOOKS = Feed(
    "issued_books",
    (
        Field("issue_id", "bigint"),
        Field("member_id", "bigint"),
        Field("book_id", "bigint"),
        Field("issue_date", "date"),
        Field("return_date", "date"),
        Field("due_date", "date"),
        Field("status", "string"),
    ),
    resent=True,
)

ENROLLMENTS = Feed(
    "enrollments",
    (
        Field("enrollment_id", "bigint"),
        Field("student_id", "bigint"),
        Field("course_id", "bigint"),
        Field("marks", "int"),
        Field("enrolled_at", "timestamp_ntz"),
    ),
)

REQUESTS = Feed(
    "requests",
    (
        Field("request_id", "bigint"),
        Field("requested_at", "timestamp_ntz"),
        Field("request_type", "string"),
        Field("person_id", "bigint"),
        Field("product_id", "bigint"),
        Field("book_id", "bigint"),
        Field("issue_id", "bigint"),
        Field("appointment_id", "bigint"),
        Field("lookup_id", "bigint"),
        Field("quantity", "int"),
        Field("raise_pct", "decimal(5,2)"),
        Field("salary", "decimal(12,2)"),
        Field("marks", "int"),
        Field("grade", "string"),
        Field("status", "string"),
        Field("on_date", "date"),
        Field("payload", "string"),
    ),
    resent=True,
)

# Listed in dependency order: parent feeds before their children.
FEEDS = {
    feed.name: feed
    for feed in (
        LOOKUPS,
        PEOPLE,
        BOOKS,
        PRODUCTS,
        SHOP_ORDERS,
        APPOINTMENTS,
        EMPLOYEE_PROJECTS,
        ISSUED_BOOKS,
        ENROLLMENTS,
        ORDER_ITEMS,
        PATIENT_TREATMENTS,
        REQUESTS,
    )
}

# Columns used by each request type, aliased to the names its job expects.
REQUEST_ARGUMENTS = {
    "place_order": ("person_id AS customer_id", "product_id", "quantity"),
    "raise_salary": ("person_id AS employee_id", "raise_pct"),
    "set_salary": ("person_id AS employee_id", "salary AS new_salary"),
    "update_appointment": ("appointment_id", "status"),
    "add_treatment": ("appointment_id", "lookup_id AS treatment_id", "quantity"),
    "issue_book": ("person_id AS member_id", "book_id", "on_date AS due_date"),
    "update_loan": ("issue_id", "status", "on_date AS return_date"),
    "enroll": ("person_id AS student_id", "lookup_id AS course_id", "marks"),
    "correct_marks": (
        "person_id AS student_id",
        "lookup_id AS course_id",
        "marks",
        "grade",
    ),
    "withdraw": ("person_id AS student_id", "lookup_id AS course_id"),
    "add_book": ("payload",),
    "add_student": ("payload",),
    "delete_person": ("person_id",),
    "delete_product": ("product_id",),
    "delete_book": ("book_id",),
    "delete_lookup": ("lookup_id",),
}

# Maps each feed to the request type that deletes its rows.
DELETE_REQUESTS = {
    PEOPLE: "delete_person",
    BOOKS: "delete_book",
    PRODUCTS: "delete_product",
    LOOKUPS: "delete_lookup",
}


def select_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    """Filter requests to the given types, keeping only the argument columns those types use."""
    filtered = requests.filter(F.col("request_type").isin(*request_types))
    select_exprs = (
        f"{field.name} AS {name}"
        for name, field in _get_request_fields(request_types).items()
    )
    return filtered.selectExpr(*select_exprs)


def normalize_requests(df: DataFrame, *request_types: str) -> DataFrame:
    """Cast requests from outside the feed to the ``select_requests`` schema and deduplicate them.

    ``requested_at`` defaults to the current timestamp. The ``request_type`` column is required only
    when multiple types are given.
    """
    if "requested_at" not in df.columns:
        df = df.withColumn("requested_at", F.localtimestamp())
    if len(request_types) == 1 and "request_type" not in df.columns:
        df = df.withColumn("request_type", F.lit(request_types[0]))
    typed_cols = (
        F.col(name).cast(field.type)
        for name, field in _get_request_fields(request_types).items()
    )
    return (
        df.filter(F.col("request_type").isin(*request_types))
        .select(*typed_cols)
        .distinct()
    )


def with_argument_columns(requests: DataFrame, *request_types: str) -> DataFrame:
    """Select the columns of all the given request types, filling missing columns with nulls."""
    existing_cols = requests.columns
    return requests.selectExpr(
        *(
            name if name in existing_cols else f"CAST(NULL AS {field.type}) AS {name}"
            for name, field in _get_request_fields(request_types).items()
        )
    )


def _get_request_fields(request_types: Sequence[str]) -> dict[str, Field]:
    """Return the feed fields used by the given request types, keyed by the names their jobs use."""
    column_exprs = ["request_id", "requested_at", "request_type"]
    column_exprs += [
        argument
        for request_type in request_types
        for argument in REQUEST_ARGUMENTS[request_type]
    ]
    return {
        tokens[-1]: REQUESTS.field(tokens[0]) for tokens in map(str.split, column_exprs)
    }


class Feeds:
    """Reader for the feeds in a directory, each a file or directory named ``<name>.parquet``.

    Each feed's file listing is cached, so all steps of a job see a consistent snapshot even as new
    files arrive. Feeds named in ``only`` are restricted to the files listed there.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        only: Mapping[str, list[str]] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._only = only or {}
        self._listed: dict[str, DataFrame] = {}

    def path(self, feed: Feed) -> str:
        return f"{self.data_dir}/{feed.name}.parquet"

    def relist(self) -> None:
        """Clear the cached file listings so that later reads pick up new files."""
        self._listed = {}

    def files(self, feed: Feed) -> list[str]:
        if feed.name in self._only:
            return self._only[feed.name]
        feed_exists = (
            feed.name in self._listed
            or SharedPath(self.spark, self.path(feed)).exists()
        )
        return sorted(self.as_sent(feed).inputFiles()) if feed_exists else []

    def listing(self, feeds: Iterable[Feed]) -> dict[str, list[str]]:
        """List each feed's files. Files are immutable, so a listing identifies a data snapshot."""
        return {feed.name: self.files(feed) for feed in feeds}

    def since(self, previous_listing: Mapping[str, list[str]]) -> "Feeds | None":
        """Restrict the feeds in ``previous_listing`` to newly added files; return None if none."""
        new_files = {
            name: sorted({*self.files(FEEDS[name])} - {*old_files})
            for name, old_files in previous_listing.items()
        }
        return (
            Feeds(self.spark, self.data_dir, new_files)
            if any(new_files.values())
            else None
        )

    def as_sent(self, feed: Feed) -> DataFrame:
        """Read the raw feed, including duplicates."""
        if feed.name not in self._listed:
            if feed.name in self._only:
                df = read_files(self.spark, feed.ddl, self._only[feed.name])
            else:
                df = self.spark.read.schema(feed.ddl).parquet(self.path(feed))
            self._listed.setdefault(feed.name, df)
        return self._listed[feed.name]

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed, deduplicating redelivered rows."""
        df = self.as_sent(feed)
        if not feed.resent:
            return df
        # Deduplicating by key allows column pruning, but string columns force a sort aggregation.
        has_string_cols = any(field.type == "string" for field in feed.fields)
        return df.distinct() if has_string_cols else df.dropDuplicates([feed.key])

    def rows_for(self, table: Table, copies: bool = False) -> DataFrame:
        """Read a table's source rows, mapped to its schema and excluding derived columns.

        Set ``copies`` to skip deduplication and save a shuffle when duplicates cannot affect the
        result.
        """
        df = self.as_sent(table.feed) if copies else self.read(table.feed)
        if table.kind:
            df = df.filter(F.col("kind") == table.kind)
        source_fields = [field for field in table.fields if not field.derived]
        return df.selectExpr(
            *(f"CAST({f.feed_column} AS {f.type}) AS {f.name}" for f in source_fields)
        )

    def requests(self, *request_types: str) -> DataFrame:
        """Return deduplicated requests of the given types, with their argument columns."""
        return select_requests(self.as_sent(REQUESTS), *request_types).distinct()

    def stream(self, feed: Feed, files_per_batch: int = 0) -> DataFrame:
        """Read the feed as a stream, including duplicates.

        Each micro-batch reads all new files unless ``files_per_batch`` is set.
        """
        reader = self.spark.readStream.schema(feed.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, the file source ignores files over a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file source accepts a single file only through a glob pattern, hence the braces.
        return reader.parquet(f"{self.data_dir}/{{{feed.name}.parquet}}")
