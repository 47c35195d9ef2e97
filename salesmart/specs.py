"""Column, type and key specifications of the six retail entities.

One spec per entity drives the raw-to-bronze typing, the merge key, the key checks, the
change-record encoding and the replica typing, so the key is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(18,2)"
RATE = "decimal(9,6)"


@dataclass(frozen=True)
class Column:
    raw: str          # column name in the raw extract
    name: str         # column name in the bronze table
    dtype: str        # Spark SQL type of the bronze column


@dataclass(frozen=True)
class EntitySpec:
    entity: str                       # customers, orders, ...
    raw_table: str                    # raw extract name
    columns: tuple[Column, ...]
    keys: tuple[str, ...]             # bronze key columns
    loaded_at: str = "bronze_loaded_at"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.entity}"

    @property
    def raw_columns(self) -> list[str]:
        return [c.raw for c in self.columns]

    @property
    def bronze_columns(self) -> list[str]:
        return [c.name for c in self.columns] + [self.loaded_at]

    def dtype(self, name: str) -> str:
        if name == self.loaded_at:
            return "timestamp"
        for c in self.columns:
            if c.name == name:
                return c.dtype
        raise KeyError(name)

    @property
    def raw_key_columns(self) -> list[str]:
        lookup = {c.name: c.raw for c in self.columns}
        return [lookup[k] for k in self.keys]


CUSTOMERS = EntitySpec("customers", "raw_customers", (
    Column("id", "customer_id", "string"),
    Column("name", "customer_name", "string"),
), keys=("customer_id",))

ORDERS = EntitySpec("orders", "raw_orders", (
    Column("id", "order_id", "string"),
    Column("customer", "customer_id", "string"),
    Column("ordered_at", "ordered_at", "timestamp_ntz"),
    Column("store_id", "store_id", "string"),
    Column("subtotal", "subtotal", MONEY),
    Column("tax_paid", "tax_paid", MONEY),
    Column("order_total", "order_total", MONEY),
), keys=("order_id",))

ITEMS = EntitySpec("items", "raw_items", (
    Column("id", "item_id", "string"),
    Column("order_id", "order_id", "string"),
    Column("sku", "product_sku", "string"),
), keys=("item_id",))

PRODUCTS = EntitySpec("products", "raw_products", (
    Column("sku", "product_sku", "string"),
    Column("name", "product_name", "string"),
    Column("type", "product_type", "string"),
    Column("price", "price", MONEY),
    Column("description", "product_description", "string"),
), keys=("product_sku",))

STORES = EntitySpec("stores", "raw_stores", (
    Column("id", "store_id", "string"),
    Column("name", "store_name", "string"),
    Column("opened_at", "opened_at", "timestamp_ntz"),
    Column("tax_rate", "tax_rate", RATE),
), keys=("store_id",))

SUPPLIES = EntitySpec("supplies", "raw_supplies", (
    Column("id", "supply_id", "string"),
    Column("name", "supply_name", "string"),
    Column("cost", "cost", MONEY),
    Column("perishable", "is_perishable", "boolean"),
    Column("sku", "product_sku", "string"),
), keys=("supply_id", "product_sku"))

ENTITIES: dict[str, EntitySpec] = {s.entity: s for s in (CUSTOMERS, ORDERS, ITEMS, PRODUCTS, STORES, SUPPLIES)}

# The re-delivered order extract has the layout of raw_orders.
ORDERS_DELTA_TABLE = "raw_orders_delta"

# Change-record topics: one per bronze table under the bronze schema.
BRONZE_SCHEMA = "shop_bronze"


def topic_of(spec: EntitySpec) -> str:
    return f"{BRONZE_SCHEMA}.{spec.bronze_table}"
