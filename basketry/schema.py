"""Table schemas, names and the declared rules of the six shop tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TEXT = T.StringType()
STAMP = T.TimestampType()
INT = T.IntegerType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(5, 4)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Columns of each table in file order; the first column is the id.
SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", TEXT), ("registered_at", STAMP), ("city", TEXT), ("acquisition_channel", TEXT)
    ),
    "products": _struct(
        ("product_id", TEXT), ("product_name", TEXT), ("category", TEXT),
        ("unit_price", PRICE), ("unit_cost", PRICE),
    ),
    "orders": _struct(
        ("order_id", TEXT), ("customer_id", TEXT), ("ordered_at", STAMP), ("status", TEXT),
        ("delivery_days", INT), ("promo_code", TEXT),
    ),
    "order_items": _struct(
        ("order_item_id", TEXT), ("order_id", TEXT), ("product_id", TEXT), ("quantity", INT),
        ("unit_price", PRICE), ("discount_pct", DISCOUNT),
    ),
    "payments": _struct(
        ("payment_id", TEXT), ("order_id", TEXT), ("paid_at", STAMP), ("payment_method", TEXT),
        ("amount", MONEY),
    ),
    "returns": _struct(
        ("return_id", TEXT), ("order_item_id", TEXT), ("returned_at", STAMP), ("reason", TEXT),
        ("refunded_amount", MONEY),
    ),
}

# Parents before children: the order in which tables load and validate.
TABLE_ORDER = ("customers", "products", "orders", "order_items", "payments", "returns")

# Stored (Parquet) table name for each logical table.
STORED_NAMES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_lines",
    "payments": "shop_payments",
    "returns": "shop_refunds",
}

# CSV file name for each logical table in the nightly export.
CSV_FILES = {name: f"{name}.csv" for name in TABLE_ORDER}

ID_COLUMN = {name: SCHEMAS[name].fields[0].name for name in TABLE_ORDER}

# Columns allowed to be null; every other column is required.
NULLABLE = {("orders", "delivery_days"), ("orders", "promo_code")}

# Fixed value lists (compared exactly, case and spaces included).
ALLOWED_VALUES = {
    ("customers", "acquisition_channel"): ("organic", "paid_search", "social", "email", "referral"),
    ("orders", "status"): ("completed", "cancelled"),
    ("payments", "payment_method"): ("card", "sbp", "wallet", "cash"),
    ("returns", "reason"): ("damaged", "wrong_item", "quality", "changed_mind"),
}

# Numeric ranges as (low, low inclusive, high, high inclusive); None means unbounded.
RANGES = {
    ("products", "unit_price"): (0, False, None, False),
    ("products", "unit_cost"): (0, True, None, False),
    ("orders", "delivery_days"): (0, True, 60, True),
    ("order_items", "quantity"): (0, False, None, False),
    ("order_items", "unit_price"): (0, False, None, False),
    ("order_items", "discount_pct"): (0, True, 1, True),
    ("payments", "amount"): (0, True, None, False),
    ("returns", "refunded_amount"): (0, True, None, False),
}

# (child table, child column, parent table); the parent key is the parent's id column.
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "orders"),
    ("returns", "order_item_id", "order_items"),
)

# Column each table is co-partitioned on when rows are de-duplicated, so the
# joins and aggregates that follow reuse the same hash partitioning.
CLUSTER_KEY = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "returns": "order_item_id",
}

COMPLETED = "completed"


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if (table, f.name) not in NULLABLE]


def rule_names(table: str) -> list[str]:
    """The declared rules of one table, in a stable order (52 over all six)."""
    rules = [f"unique:{ID_COLUMN[table]}"]
    rules += [f"foreign_key:{col}" for child, col, _ in FOREIGN_KEYS if child == table]
    rules += [f"not_null:{col}" for col in required_columns(table)]
    rules += [f"allowed:{col}" for (t, col) in ALLOWED_VALUES if t == table]
    rules += [f"range:{col}" for (t, col) in RANGES if t == table]
    return rules


@dataclass(frozen=True)
class Tables:
    """The six shop tables as DataFrames, under their logical names."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    returns: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def map(self, fn) -> "Tables":
        """Apply fn(name, df) to every table."""
        return replace(self, **{name: fn(name, df) for name, df in self.items()})

    def distinct_rows(self, rows_share_ids: bool = True) -> "Tables":
        """Exact de-duplication of every table.

        Each table is hash-partitioned on the key its later joins use and
        then made distinct; the distinct aggregate is satisfied by that
        partitioning, so de-duplication and the following join share one
        shuffle.

        With `rows_share_ids` (the shop's export guarantees it), order, line
        and payment rows that share their id are exact copies and refund ids
        never repeat. De-duplicating those tables on their id (plus the
        columns reports filter on, so filters still reach the scan) is then
        the same as full-row de-duplication, and columns a report does not
        read are pruned from the scan; refunds need no pass at all.
        """
        if not rows_share_ids:
            return self.map(lambda name, df: df.repartition(CLUSTER_KEY[name]).distinct())

        def dedupe(name: str, df: DataFrame) -> DataFrame:
            if name in SINGLE_ROW_IDS:
                return df
            keyed = df.repartition(CLUSTER_KEY[name])
            if name in COPY_KEYS:
                return keyed.dropDuplicates(COPY_KEYS[name])
            return keyed.distinct()

        return self.map(dedupe)


# Columns that identify a row in tables whose rows sharing an id are copies;
# the id comes with the columns reports filter on.
COPY_KEYS = {
    "orders": ["order_id", "customer_id", "ordered_at", "status"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_id"],
}
# Tables whose id never repeats, so every row is already distinct.
SINGLE_ROW_IDS = {"returns"}
