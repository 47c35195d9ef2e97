"""Silver, gold and quality results on the small fixture, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import gold as G
from salesmart.plans import silver as S

from .fixtures import bronze_fixture


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_fixture(spark)


@pytest.fixture(scope="module")
def silver(bronze):
    return S.build_silver(bronze)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_customers(silver):
    rows = by_key(silver["silver_customers"], "customer_id")
    assert (rows["c1"].total_orders, rows["c1"].total_purchase_amount) == (2, Decimal("5000"))
    assert rows["c1"].avg_order_amount == Decimal("2500")
    assert (rows["c1"].customer_value_rank, rows["c1"].customer_segment) == (1, "high_value")
    assert (rows["c2"].total_orders, rows["c2"].customer_value_rank, rows["c2"].customer_segment) == (1, 2, "active")
    c3 = rows["c3"]
    assert (c3.total_orders, c3.total_purchase_amount, c3.avg_order_amount) == (0, 0, 0)
    assert c3.first_order_at is None and c3.last_order_at is None
    assert (c3.customer_value_rank, c3.customer_segment) == (3, "no_orders")


def test_silver_stores(silver):
    rows = by_key(silver["silver_stores"], "store_id")
    s1, s2 = rows["s1"], rows["s2"]
    assert (s1.total_orders, s1.total_sales_amount, s1.avg_order_amount, s1.store_sales_rank) == (
        4, Decimal("5600"), Decimal("1400"), 1)
    assert (s2.total_orders, s2.total_sales_amount, s2.store_sales_rank) == (0, 0, 2)


def test_silver_orders(silver):
    rows = by_key(silver["silver_orders"], "order_id")
    assert (rows["o1"].customer_order_number, rows["o1"].customer_running_purchase_amount) == (1, Decimal("3000"))
    assert rows["o1"].previous_order_at is None
    assert (rows["o2"].customer_order_number, rows["o2"].customer_running_purchase_amount) == (2, Decimal("5000"))
    assert rows["o2"].previous_order_at == dt.datetime(2020, 1, 5, 9, 0)
    assert rows["o4"].customer_id == "cX" and rows["o4"].customer_name is None
    assert rows["o1"].order_date == dt.date(2020, 1, 5)


def test_silver_items(silver):
    rows = by_key(silver["silver_items"], "item_id")
    assert len(rows) == 6
    assert [(rows[i].item_number_in_order, rows[i].items_in_order) for i in ("i1", "i2")] == [(1, 2), (2, 2)]
    assert rows["i5"].customer_id is None
    assert rows["i6"].product_sku == "pX" and rows["i6"].item_price is None


def test_silver_products(silver):
    rows = by_key(silver["silver_products"], "product_sku")
    p1, p2, p3 = rows["p1"], rows["p2"], rows["p3"]
    assert (p1.total_items_sold, p1.total_item_revenue, p1.supply_count, p1.total_supply_cost) == (
        3, Decimal("3000"), 3, Decimal("44"))
    assert (p2.total_items_sold, p2.total_item_revenue, p2.supply_count, p2.total_supply_cost) == (
        2, Decimal("1000"), 1, Decimal("7"))
    assert p1.avg_price_in_product_type == p2.avg_price_in_product_type == Decimal("750")
    assert (p1.revenue_rank_in_product_type, p2.revenue_rank_in_product_type) == (1, 2)
    assert (p3.total_items_sold, p3.total_item_revenue, p3.avg_price_in_product_type,
            p3.revenue_rank_in_product_type) == (0, 0, Decimal("200"), 1)


def test_silver_supplies_rank_equal_costs_by_id(silver):
    ranks = {(r.supply_id, r.product_sku): r.supply_cost_rank_for_product for r in silver["silver_supplies"].collect()}
    assert (ranks[("u3", "p1")], ranks[("u1", "p1")], ranks[("u2", "p1")]) == (1, 2, 3)


def test_silver_customers_products(silver):
    got = {(r.customer_id, r.product_sku, r.total_orders_for_product, r.total_purchase_amount_for_product,
            r.avg_order_amount_for_product) for r in silver["silver_customers_products"].collect()}
    d = Decimal
    assert got == {("c1", "p1", 2, d("3000"), d("1000")), ("c2", "p2", 1, d("500"), d("500")),
                   (None, "p2", 0, d("500"), d("500")), ("c2", None, 1, None, None)}


def test_silver_customer_order_lines(silver):
    rows = silver["silver_customer_order_lines"].collect()
    assert sorted(r.order_item_id or "" for r in rows) == ["", "i1", "i2", "i3", "i4", "i6"]
    lonely = [r for r in rows if r.order_item_id is None]
    assert lonely[0].customer_id == "c3" and lonely[0].order_id is None


def test_dim_dates(silver):
    rows = by_key(G.dim_dates(silver["silver_orders"], silver["silver_stores"]), "date_id")
    assert sorted(rows) == [20160901, 20170312, 20200105, 20200229]
    sunday = rows[20170312]
    assert (sunday.day_of_week, sunday.day_name, sunday.month_name) == (7, "Sunday   ", "March    ")
    assert rows[20200229].quarter_number == 1


def test_dim_product_types(silver):
    rows = G.dim_product_types(silver["silver_products"]).collect()
    ids = {r.product_type: r.product_type_id for r in rows}
    assert set(ids) == {"food", "unknown"}
    assert ids["unknown"] == "ad921d60486366258809553a3db49a4a"
