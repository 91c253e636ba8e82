from datetime import date

from tallyhouse import Period, Policy, Warehouse
from tallyhouse.operators.dimensions import get_latest_products
from tallyhouse.plans import dimensions
from tallyhouse.plans.backfill import initialise
from tallyhouse.schema import feeds, tables
from tests.builders import day, make_df, product, rows, site


def test_initialise_creates_and_extends_date_dimension(spark, warehouse):
    initialise(warehouse)
    extended_policy = Policy(calendar=Period(date(2026, 12, 1), date(2027, 1, 1)))
    initialise(Warehouse(spark, warehouse.root.uri, extended_policy))

    days = {
        row.date_key: tuple(row)[2:]
        for row in warehouse.read(tables.DIM_DATE).collect()
    }
    assert warehouse.read(tables.DIM_DATE).count() == len(days) == 366
    assert days[20260425] == (2026, 2, 4, "April", 25, 6, "Saturday", True, True)
    assert days[20260427] == (2026, 2, 4, "April", 27, 1, "Monday", False, False)
    assert sum(is_holiday for *_, is_holiday in days.values()) == 7
    costs_df = warehouse.read(tables.DIM_PRODUCT_COST)
    assert rows(costs_df, "cost_key", "sku", "is_current") == [
        (-1, "__UNKNOWN__", False)
    ]


def test_product_upsert_preserves_surrogate_keys_and_ignores_stale_drops(
    spark, warehouse
):
    first_drop = [
        product("A", brand="Acme"),
        product("B"),
        product("a", brand="Hidden"),
    ]
    second_drop = [product("a", drop=15, category=None), product("C", drop=15)]

    def upsert(catalog):
        with warehouse.transaction() as tx:
            dimensions.upsert_products(tx, make_df(spark, feeds.PRODUCTS, catalog))
        return {row.sku: row for row in warehouse.read(tables.DIM_PRODUCT).collect()}

    before = upsert(first_drop)
    after = upsert(second_drop)

    assert before["A"].brand == "Acme"
    assert (after["A"].brand, after["A"].category) == ("Unknown", "Uncategorised")
    assert (after["A"].first_drop_date, after["A"].last_drop_date) == (day(1), day(15))
    assert after["A"].product_key == before["A"].product_key
    assert after["B"] == before["B"]
    assert after["C"].product_key > max(row.product_key for row in before.values())
    assert upsert(first_drop) == upsert(second_drop) == after


def test_missing_catalog_columns_use_defaults(spark):
    catalog_df = make_df(spark, feeds.PRODUCTS, [product("A")]).select(
        "row_id", "drop_date", "sku"
    )
    products_df = get_latest_products(catalog_df)
    assert rows(products_df, "product_name", "brand", "list_price", "is_active") == [
        ("A", "Unknown", 0, True)
    ]


def test_store_upsert_keeps_latest_valid_row_and_quarantines_invalid_rows(
    spark, warehouse
):
    raw = [
        site("S1"),
        site("S1", region=None, is_warehouse="YES", open_date="2/1/2020"),
        site("S1", store_type="Kiosk"),
        site(None),
    ]

    with warehouse.transaction() as tx:
        dimensions.upsert_stores(tx, make_df(spark, feeds.STORES, raw))

    stores_df = warehouse.read(tables.DIM_STORE)
    assert rows(stores_df, "region", "is_warehouse", "open_date") == [
        (None, True, date(2020, 1, 2))
    ]
    assert rows(warehouse.read(tables.QUARANTINE), "reason") == [
        "in_list(store_type)",
        "not_null(store_id)",
    ]
