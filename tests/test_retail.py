"""Retail mart and reports on a hand-built star, and plan shape checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cairn.plans import retail
from cairn.schemas import MART
from cairn.sources.store import TableStore
from helpers import rows

SALES = ("ss_ticket_number bigint, ss_sold_date_sk bigint, ss_sold_time_sk bigint, ss_item_sk bigint, "
         "ss_customer_sk bigint, ss_store_sk bigint, ss_quantity bigint, ss_sales_price decimal(7,2)")
SHOPPERS = "c_customer_sk bigint, c_customer_id string, c_first_name string, c_last_name string, c_preferred_cust_flag string"
DATES = "d_date_sk bigint, d_date date, d_year int, d_moy int, d_dom int, d_day_name string, d_quarter_name string"
PRODUCTS = ("i_item_sk bigint, i_item_id string, i_rec_start_date date, i_rec_end_date date, i_product_name string, "
            "i_category string, i_class string, i_current_price decimal(7,2)")


def star(spark):
    """A made-up star for these tests: names, products and prices are invented."""
    def d(k, day):
        return (k, day, day.year, day.month, day.day, "x", "q")

    dates = spark.createDataFrame([d(1, dt.date(2000, 10, 15)), d(2, dt.date(2000, 12, 27)), d(3, dt.date(2001, 3, 14))], DATES)
    shoppers = spark.createDataFrame(
        [(10, "C10", "Ann", "Lee", "Y"), (11, None, "Bo", "Ng", "N"), (12, "C12", " Ann", "Lee", "N")], SHOPPERS)
    products = spark.createDataFrame(
        [(100, "I1", None, None, "tea", "Drinks", "hot", Decimal("1.00")),
         (101, "I2", None, None, "cake", "Food", None, Decimal("2.00"))], PRODUCTS)
    p = Decimal
    sales = spark.createDataFrame(
        [
            (1, 1, 5, 100, 10, 1, 2, p("1.50")),   # shopper 10 twice on one day
            (1, 1, 5, 101, 10, 1, 1, p("2.25")),
            (2, 1, 6, 100, 11, 1, 1, p("3.00")),   # NULL customer_id
            (3, 2, 7, 100, None, 1, 1, p("4.00")),  # NULL customer key: dropped
            (4, 2, 7, 100, 99, 1, 1, p("4.00")),   # unknown customer: dropped
            (5, None, 7, 100, 10, 1, 1, p("4.00")),  # NULL date key: dropped
            (6, 9, 7, 100, 10, 1, 1, p("4.00")),   # unknown date: dropped
            (7, 2, 7, 555, 12, 1, 1, p("4.00")),   # unknown item: dropped
            (8, 3, 8, 101, 12, 1, 1, None),        # the day whose prices are all NULL
            (8, 3, 8, 101, 12, 1, 1, None),        # repeated row stays repeated
            (9, 2, 9, 101, 12, 1, 3, p("5.00")),
        ],
        SALES,
    )
    return sales, shoppers, dates, products


def test_mart_and_reports(spark):
    s, c, d, p = star(spark)
    mart = retail.build_mart(s, c, d, p)
    assert mart.schema == MART
    assert mart.count() == 6
    daily = [tuple(r) for r in retail.daily_sales(s, c, d, p).collect()]
    assert daily == [
        (dt.date(2000, 10, 15), Decimal("6.75"), 3, 2),
        (dt.date(2000, 12, 27), Decimal("5.00"), 1, 1),
        (dt.date(2001, 3, 14), None, 2, 2),
    ]
    assert rows(retail.daily_sales_from_mart(mart)) == sorted(daily)
    spend = rows(retail.customer_spend(s, c, d, p))
    assert spend == [(None, "Bo", Decimal("3.00")), ("C10", "Ann", Decimal("3.75")), ("C12", " Ann", Decimal("5.00"))]
    cats = [tuple(r) for r in retail.category_counts(s, c, d, p).collect()]
    assert cats == [(2, "Drinks"), (4, "Food")]
    distinct = {r["date"]: r["distinct_customers"] for r in retail.approx_daily_distinct_customers(s, c, d, p).collect()}
    assert distinct == {dt.date(2000, 10, 15): 1.0, dt.date(2000, 12, 27): 1.0, dt.date(2001, 3, 14): 1.0}


def test_dropped_rows_law(spark):
    s, c, d, p = star(spark)
    dropped = {r["reason"]: r["dropped_rows"] for r in retail.dropped_rows(s, c, d, p).collect()}
    assert dropped == {"null_customer": 1, "unknown_customer": 1, "null_date": 1, "unknown_date": 1, "unknown_item": 1}
    assert sum(dropped.values()) + retail.build_mart(s, c, d, p).count() == s.count()


def test_lookup_and_listing(spark):
    s, c, d, p = star(spark)
    on_days = rows(retail.sales_on_dates(spark, s, c, d, p, ["2000-12-27"]))
    assert on_days == [(dt.date(2000, 12, 27), Decimal("5.00"), 101, "C12")]
    listing = retail.sales_by_date(retail.build_mart(s, c, d, p)).collect()
    dates = [r["date"] for r in listing]
    assert dates == sorted(dates) and len(listing) == 6


def test_stored_mart_jobs(spark, workspace):
    s, c, d, p = star(spark)
    store = TableStore(spark, workspace)
    stored = retail.write_mart(store, retail.build_mart(s, c, d, p))
    assert stored.count() == 6
    capped = retail.write_mart(store, retail.build_mart(s, c, d, p), max_rows=4)
    assert capped.count() == 4
    retail.write_mart(store, retail.build_mart(s, c, d, p))
    clustered = retail.cluster_by_date(store, rows_per_file=2)
    assert rows(clustered) == rows(retail.build_mart(s, c, d, p))
    ranges = (clustered.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("date").alias("lo"), F.max("date").alias("hi")).orderBy("lo").collect())
    assert len(ranges) >= 2
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"]  # files hold disjoint date ranges
    for path in {r["f"] for r in clustered.select(F.input_file_name().alias("f")).collect()}:
        dates = [r["date"] for r in spark.read.parquet(path).coalesce(1).select("date").collect()]
        assert dates == sorted(dates)
    kept = retail.delete_mart_rows(store, before="2000-12-01")
    assert kept.filter(F.col("date") < dt.date(2000, 12, 1)).count() == 0 and kept.count() == 3


def test_cached_listing_follows_rewrites(spark, workspace):
    s, c, d, p = star(spark)
    store = TableStore(spark, workspace)
    retail.write_mart(store, retail.build_mart(s, c, d, p))
    cache = retail.ResultCache()
    def listing():
        return retail.sales_by_date(store.read("campaign_sales"))

    first = cache.get("l", store.version("campaign_sales"), listing)
    second = cache.get("l", store.version("campaign_sales"), listing)
    assert first is second and "ExistingRDD" in _plan(second)
    assert [r.date for r in second.collect()] == sorted(r.date for r in second.collect())
    retail.delete_mart_rows(store, before="2000-12-01")
    third = cache.get("l", store.version("campaign_sales"), listing)
    assert third is not first and third.count() == 3


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lookup = retail.sales_on_date_job(spark, folder)
    plan = _plan(lookup)
    assert "PushedFilters: [In(ss_sold_date_sk" in plan or "PushedFilters: [IsNotNull(ss_sold_date_sk), In(ss_sold_date_sk" in plan
    daily = retail.daily_sales_job(spark, folder)
    plan = _plan(daily)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # only the needed columns of the fact are read
    assert "ReadSchema: struct<ss_sold_date_sk:bigint,ss_item_sk:bigint,ss_customer_sk:bigint,ss_sales_price:decimal(7,2)>" in plan


def test_clustered_lookup_opens_few_files(spark, workspace):
    s, c, d, p = star(spark)
    store = TableStore(spark, workspace)
    retail.write_mart(store, retail.build_mart(s, c, d, p))
    retail.cluster_by_date(store, rows_per_file=2)
    files = store.read("campaign_sales__date_ranges").count()
    got = retail.sales_on_dates_clustered(store, ["2000-12-27"])
    assert rows(got) == [(dt.date(2000, 12, 27), Decimal("5.00"), 101, "C12")]
    opened = {r[0] for r in got.select(F.input_file_name()).collect()}
    assert len(opened) == 1 < files
    retail.delete_mart_rows(store, before="2000-01-01")  # the mart changes: ranges no longer used
    assert rows(retail.sales_on_dates_clustered(store, ["2000-12-27"])) == rows(got)


def test_refresh_rewrites_touched_dates_only(spark, workspace):
    """Made-up deliveries: 1 and 2 bring lines of a known day and a new one, 3 none that reaches the mart."""
    s, c, d, p = star(spark)
    later = spark.createDataFrame([(4, dt.date(2001, 1, 1), 2001, 1, 1, "x", "q"), (5, dt.date(2003, 1, 3), 2003, 1, 3, "x", "q")], DATES)
    d = d.unionByName(later)
    arrivals = spark.createDataFrame([
        (1, 50, 2, 1, 100, 10, 1, 1, Decimal("1.00")), (1, 50, 2, 1, 100, 10, 1, 1, Decimal("1.00")),
        (2, 51, 4, 1, 101, 12, 1, 1, None), (3, 52, 3, 1, 101, 99, 1, 1, None),
    ], f"delivery_no bigint, {SALES}")
    store = TableStore(spark, workspace)
    retail.write_mart(store, retail.build_mart(s, c, d, p))
    retail.cluster_by_date(store, rows_per_file=1)
    before = set(store.folders("campaign_sales"))

    for upto, new_files in ((1, 1), (3, 1), (3, 0)):
        delivered = arrivals.filter(F.col("delivery_no") <= upto)
        mart = retail.refresh_by_date(store, delivered, c, d, p, rows_per_file=1)
        full = retail.build_mart(s.unionByName(delivered.drop("delivery_no")), c, d, p)
        assert rows(mart) == rows(full)
        after = set(store.folders("campaign_sales"))
        assert len(after - before) == new_files  # all others stay as they are
        before = after
        ranges = sorted((r.first_date, r.last_date) for r in store.read("campaign_sales__date_ranges").collect())
        assert len(ranges) == len(after) and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    # A rewrite remembers what was delivered.
    retail.delete_mart_rows(store, before="1990-01-01")
    assert rows(retail.refresh_by_date(store, arrivals, c, d, p)) == rows(full)


def test_date_ranges_leave_room_for_files_that_stay():
    day = [dt.date(2000, 1, k) for k in range(1, 10)]
    assert retail.date_ranges([(day[0], 5), (day[1], 4), (day[2], 3)], 10) == [[day[0], day[1], 9], [day[2], day[2], 3]]
    assert retail.date_ranges([(day[0], 1), (day[4], 1), (day[5], 1)], 10, [day[2]]) == [[day[0], day[0], 1], [day[4], day[5], 2]]


def test_date_files_are_sorted_in_memory():
    days = [(dt.date(2000, 1, k), 250_000) for k in range(1, 31)]
    ranges = retail.date_ranges(days, retail.CLUSTER_ROWS_PER_FILE)
    # Rows take about 250 bytes while a task sorts them.
    assert sum(n for _, _, n in ranges) == 7_500_000 and max(n for _, _, n in ranges) * 250 <= 256_000_000


def test_new_lines_of_few_dates_rewrite_little_of_a_large_mart():
    for per_day in (30_000, 180_000):
        days = [(dt.date(1998, 1, 1) + dt.timedelta(k), per_day) for k in range(1800)]
        total = 1800 * per_day
        ranges = retail.date_ranges(days, retail.rows_in_file(total, retail.CLUSTER_ROWS_PER_FILE, cores=12))
        late = [day for day, _ in days[::60]]
        touched = sum(n for first, last, n in ranges if any(first <= day <= last for day in late))
        assert touched < total / 4
        # Spark's limit for handing out rows unsorted, with room for lines without a date.
        assert len(ranges) < 200


def test_written_mart_keeps_tickets_together(spark):
    s, c, d, p = star(spark)
    mart = retail.build_mart(s.unionByName(s).coalesce(1), c, d, p, parallel_input=True)
    tickets: dict[int, list[int]] = {}
    for part, ticket in mart.select(F.spark_partition_id(), "ticket_no").collect():
        tickets.setdefault(part, []).append(ticket)
    assert sum(map(len, tickets.values())) == 12
    assert all(t == sorted(t) for t in tickets.values())
