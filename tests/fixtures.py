"""A small made-up shop with planted defects: an order of an unknown customer, an item of an
unknown order, an item of an unknown product, a product without a type, equal supply costs,
a customer without orders and a store without orders."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import DataFrame

from salesmart.specs import ENTITIES
from salesmart.streaming.envelope import RECORD_SCHEMA
from salesmart.streaming.jobs import replicate

LOADED = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def bronze_fixture(spark) -> dict:
    def frame(entity, rows):
        spec = ENTITIES[entity]
        schema = ", ".join(f"`{c}` {spec.dtype(c)}" for c in spec.bronze_columns)
        return spark.createDataFrame([tuple(r) + (LOADED,) for r in rows], schema)

    d = Decimal
    return {
        "customers": frame("customers", [("c1", "Ada"), ("c2", "Ben"), ("c3", "Cy")]),
        "stores": frame("stores", [("s1", "North", _ts("2016-09-01 00:00:00"), d("0.0625")),
                                   ("s2", "South", _ts("2017-03-12 00:00:00"), d("0.04"))]),
        "products": frame("products", [("p1", "Pie", "food", d("1000"), "apple, warm"),
                                       ("p2", "Bun", "food", d("500"), None),
                                       ("p3", "Tea", None, d("200"), "green ")]),
        "supplies": frame("supplies", [("u1", "flour", d("7"), False, "p1"), ("u2", "sugar", d("7"), True, "p1"),
                                       ("u3", "apple", d("30"), True, "p1"), ("u1", "flour", d("7"), False, "p2")]),
        "orders": frame("orders", [
            ("o1", "c1", _ts("2020-01-05 09:00:00"), "s1", d("2800"), d("200"), d("3000")),
            ("o2", "c1", _ts("2020-01-05 17:00:00"), "s1", d("1900"), d("100"), d("2000")),
            ("o3", "c2", _ts("2020-02-29 12:00:00"), "s1", d("480"), d("20"), d("500")),
            ("o4", "cX", None, "s1", d("95"), d("5"), d("100"))]),
        "items": frame("items", [("i1", "o1", "p1"), ("i2", "o1", "p1"), ("i3", "o2", "p1"),
                                 ("i4", "o3", "p2"), ("i5", "oX", "p2"), ("i6", "o3", "pX")]),
    }


def replay(spark, batches, specs, **options):
    """Deliver each batch of change records as a file of its own and replicate them one by one."""
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    for batch in batches:
        records = batch if isinstance(batch, DataFrame) else spark.createDataFrame(batch, RECORD_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(f"{root}/inbox")
    return replicate(spark, f"{root}/inbox", f"{root}/tables", specs, pattern="part-*.parquet",
                     max_files_per_trigger=1, **options)
