"""Retail mart: flatten the sales star into one wide table and report on it.

Inputs are the star's tables: ``store_sales`` (fact), ``shoppers``,
``date_dim`` and ``products``.  The mart keeps every sale line whose shopper,
day and product exist (inner joins), one row per line, repeats kept.

Plan choices for very large fact tables:

* ``date_dim`` (a calendar) is a broadcast lookup.  ``products`` and
  ``shoppers`` are broadcast while within the checked bound; past it they are
  shuffle-joined with their hot keys salted (``operators.skew``).
* Reports aggregate the fact *before* the shopper join.  A ticket's lines
  share day and shopper, and the house card holds about a tenth of all
  lines; pre-aggregating by (day, shopper) shrinks the shuffled rows and
  collapses the hot shopper to one row per day before it meets the join.
* Day lookups translate days to date keys first, so the key filter reaches
  the Parquet scan of the fact.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect, bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import new_workspace, tune
from cairn.operators.approx import distinct_estimate
from cairn.operators.joins import bounded_broadcast, fit_broadcast, lookup_join
from cairn.operators.limits import cap_rows, preview
from cairn.operators.mutate import delete_where
from cairn.operators.partitioning import spread
from cairn.operators.skew import skew_safe_join
from cairn.schemas import MART
from cairn.sources.store import TableStore
from cairn.sources.tables import Tables

# Rows per file when the mart is rewritten clustered by date.  Small files keep cheap
# what new lines of a few dates rewrite.
CLUSTER_ROWS_PER_FILE = 250_000
# A larger mart gets larger files, not more: Spark hands rows to up to 200 files (its
# spark.shuffle.sort.bypassMergeThreshold) without sorting them in the sending task.
CLUSTER_FILES = 160
# One task sorts a file's rows, at about 300 bytes a row: more would spill to disk.
CLUSTER_MAX_ROWS_PER_FILE = 2_000_000
# Days looked up by the one-day lookup report unless others are given.
DEFAULT_LOOKUP_DAYS = ("2000-10-15", "2000-12-27")
# Sales before this day are removed by the default mart deletion.
DEFAULT_DELETE_BEFORE = "1999-01-01"

LISTING_COLUMNS = [
    "customer_id", "first_name", "last_name", "item_id", "sold_sk", "price", "date", "product_name",
]


# -- building the mart -------------------------------------------------------
def build_mart(
    sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame,
    parallel_input: bool = False,
) -> DataFrame:
    """The 14-column campaign mart, one row per sale line with a known shopper,
    day and product.  Values pass through unchanged.

    ``parallel_input`` is for jobs that write the mart.  It spreads a fact with
    fewer partitions than cores before the joins (a no-op for large facts), and
    puts each ticket's lines together while they are narrow: they share shopper
    and day, so stored or shuffled mart rows compress far better.
    """
    fact = sales.select(
        "ss_customer_sk", "ss_item_sk", "ss_sold_date_sk", "ss_sold_time_sk",
        "ss_quantity", "ss_sales_price", "ss_ticket_number",
    )
    if parallel_input:
        fact = spread(fact)
    dates = date_dim.select("d_date_sk", "d_date")
    items = products.select("i_item_sk", "i_product_name", "i_category", "i_class")
    people = shoppers.select("c_customer_sk", "c_customer_id", "c_first_name", "c_last_name")
    small_dates, small_items, small_people = fit_broadcast(dates, items, people)
    if parallel_input and small_items and small_people:  # else a shuffle join sorts the lines
        # Spark drops a sort right below a join as needless; one below an observed count stays.
        fact = fact.sortWithinPartitions("ss_ticket_number").observe("sale_lines", F.count(F.lit(1)).alias("n"))
    j = fact.join(F.broadcast(dates) if small_dates else dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
    # Products and shoppers grow with the data.  Past the broadcast bound they
    # are shuffle-joined with their hot keys (popular items, the house card)
    # salted, so no single task receives a hot key's rows.
    j = skew_safe_join(j, items, "ss_item_sk", "i_item_sk", key_source=sales, fits=small_items)
    j = skew_safe_join(j, people, "ss_customer_sk", "c_customer_sk", key_source=sales, fits=small_people)
    out = j.select(
        F.col("c_customer_sk").alias("id"),
        F.col("c_customer_id").alias("customer_id"),
        F.col("c_first_name").alias("first_name"),
        F.col("c_last_name").alias("last_name"),
        F.col("ss_item_sk").alias("item_id"),
        F.col("ss_sold_date_sk").alias("sold_sk"),
        F.col("ss_sold_time_sk").alias("sold_time_sk"),
        F.col("ss_quantity").alias("quantity"),
        F.col("ss_sales_price").alias("price"),
        F.col("ss_ticket_number").alias("ticket_no"),
        F.col("d_date").alias("date"),
        F.col("i_product_name").alias("product_name"),
        F.col("i_category").alias("category"),
        F.col("i_class").alias("product_class"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in MART.fields])


def dated_fact(sales: DataFrame, date_dim: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Fact rows whose day and product exist, with the sale date ``d_date``."""
    fact = sales.select(*cols)
    dates = date_dim.select("d_date_sk", "d_date")
    fact = lookup_join(fact, dates, F.col("ss_sold_date_sk") == F.col("d_date_sk")).drop("d_date_sk")
    # products.i_item_sk is unique, so the inner join is a semi join.
    return skew_safe_join(fact, products.select("i_item_sk"), "ss_item_sk", "i_item_sk", "left_semi",
                          key_source=sales)


def star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return t.store_sales, t.shoppers, t.date_dim, t.products


# -- reports over the star -----------------------------------------------------
def daily_sales(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale date: total price, product lines and customer lines, by date."""
    fact = dated_fact(
        sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_sales_price"]
    )
    pre = fact.groupBy("d_date", "ss_customer_sk").agg(
        F.sum("ss_sales_price").alias("_price"), F.count(F.lit(1)).alias("_lines")
    )
    people = shoppers.select("c_customer_sk", "c_customer_id")
    j = lookup_join(pre, people, F.col("ss_customer_sk") == F.col("c_customer_sk"))
    return daily_sales_from_lines(j.select(
        F.col("d_date").alias("date"), "_price", "_lines",
        F.when(F.col("c_customer_id").isNotNull(), F.col("_lines")).otherwise(0).alias("_with_customer"),
    ))


def daily_sales_from_lines(lines: DataFrame) -> DataFrame:
    """Final daily aggregation of (date, _price, _lines, _with_customer) partials."""
    return (
        lines.groupBy("date")
        .agg(
            F.sum("_price").cast("decimal(17,2)").alias("total_price"),
            F.sum("_lines").cast("long").alias("count_products"),
            F.sum("_with_customer").cast("long").alias("count_customers"),
        )
        .orderBy(F.asc_nulls_last("date"))
    )


def daily_sales_from_mart(mart: DataFrame) -> DataFrame:
    """The daily report over a stored mart (reads four of its columns)."""
    return daily_sales_from_lines(mart.select(
        "date",
        F.col("price").alias("_price"),
        F.when(F.col("item_id").isNotNull(), 1).otherwise(0).alias("_lines"),
        F.when(F.col("customer_id").isNotNull(), 1).otherwise(0).alias("_with_customer"),
    ))


def customer_spend(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Total price per (customer_id, first_name); NULL is a value of its own."""
    fact = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_sales_price"])
    pre = fact.groupBy("ss_customer_sk").agg(F.sum("ss_sales_price").alias("_price"))
    people = shoppers.select("c_customer_sk", "c_customer_id", "c_first_name")
    j = lookup_join(pre, people, F.col("ss_customer_sk") == F.col("c_customer_sk"))
    return j.groupBy(
        F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("first_name")
    ).agg(F.sum("_price").cast("decimal(17,2)").alias("total_price"))


def category_counts(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Mart rows per product category, smallest count first."""
    fact = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk"])
    pre = fact.groupBy("ss_customer_sk", "ss_item_sk").agg(F.count(F.lit(1)).alias("_lines"))
    pre = lookup_join(
        pre, shoppers.select("c_customer_sk"), F.col("ss_customer_sk") == F.col("c_customer_sk"), "left_semi"
    )
    j = lookup_join(pre, products.select("i_item_sk", "i_category"), F.col("ss_item_sk") == F.col("i_item_sk"))
    return (
        j.groupBy(F.col("i_category").alias("category"))
        .agg(F.sum("_lines").cast("long").alias("products_count"))
        .select("products_count", "category")
        .orderBy("products_count")
    )


def approx_daily_distinct_customers(
    sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-NULL customer_id values per sale date.

    A HyperLogLog sketch per date (relative standard deviation ``rsd``).  The fact
    is first reduced to distinct (date, shopper key) pairs, so the house card
    is one pair per date before the shopper lookup.
    """
    fact = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk"])
    pre = fact.select("d_date", "ss_customer_sk").distinct()
    j = lookup_join(pre, shoppers.select("c_customer_sk", "c_customer_id"),
                    F.col("ss_customer_sk") == F.col("c_customer_sk"))
    pairs = j.select(F.col("d_date").alias("date"), F.col("c_customer_id"))
    return distinct_estimate(pairs, ["date"], "c_customer_id", "distinct_customers", rsd)


DROP_REASONS = ["null_customer", "unknown_customer", "null_date", "unknown_date", "null_item", "unknown_item"]


def dropped_rows(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines that miss the mart, counted by the first missing link."""
    fact = sales.select("ss_customer_sk", "ss_sold_date_sk", "ss_item_sk")
    dates = date_dim.select(F.col("d_date_sk"), F.lit(True).alias("_has_date"))
    items = products.select(F.col("i_item_sk"), F.lit(True).alias("_has_item"))
    f = lookup_join(fact, dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left")
    f = skew_safe_join(f, items, "ss_item_sk", "i_item_sk", "left", key_source=sales)
    date_state = (F.when(F.col("ss_sold_date_sk").isNull(), "null_date")
                  .when(F.col("_has_date").isNull(), "unknown_date"))
    item_state = (F.when(F.col("ss_item_sk").isNull(), "null_item")
                  .when(F.col("_has_item").isNull(), "unknown_item"))
    # Collapse to one row per (shopper key, day state, item state) before the
    # shopper lookup: the hot shopper becomes a handful of rows.
    pre = f.groupBy("ss_customer_sk", date_state.alias("_d"), item_state.alias("_i")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    people = shoppers.select(F.col("c_customer_sk"), F.lit(True).alias("_has_customer"))
    j = lookup_join(pre, people, F.col("ss_customer_sk") == F.col("c_customer_sk"), "left")
    reason = (
        F.when(F.col("ss_customer_sk").isNull(), "null_customer")
        .when(F.col("_has_customer").isNull(), "unknown_customer")
        .otherwise(F.coalesce(F.col("_d"), F.col("_i")))
    )
    return (
        j.select(reason.alias("reason"), "_n")
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("_n").cast("long").alias("dropped_rows"))
    )


def sales_on_dates(
    spark: SparkSession,
    sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame,
    days: Sequence[str] = DEFAULT_LOOKUP_DAYS,
) -> DataFrame:
    """date, price, item_id, customer_id of the mart rows on the given days.

    The days' date keys (a handful of rows) are looked up first so that the
    key filter is pushed into the fact scan.
    """
    wanted = [dt.date.fromisoformat(d) for d in days]
    keys = [r[0] for r in date_dim.filter(F.col("d_date").isin(wanted)).select("d_date_sk").distinct().collect()]
    fact = sales.filter(F.col("ss_sold_date_sk").isin(keys)) if keys else sales.limit(0)
    return build_mart(fact, shoppers, date_dim, products).select("date", "price", "item_id", "customer_id")


def sales_by_date(mart: DataFrame) -> DataFrame:
    """Eight columns of every mart row, ascending by date (NULL dates last).

    Item, customer and price break ties, so the sort can split a busy date
    over several tasks.
    """
    return mart.select(*LISTING_COLUMNS).orderBy(F.asc_nulls_last("date"), "item_id", "customer_id", "price")


# -- stored mart ---------------------------------------------------------------
def write_mart(store: TableStore, mart: DataFrame, max_rows: int | None = None, name: str = "campaign_sales") -> DataFrame:
    """Store the mart (replacing any earlier version) and return it as stored.

    All rows are stored unless ``max_rows`` is given; then, when more qualify,
    any ``max_rows`` of them are kept, applied per stored partition.
    """
    store.replace(name, mart, schema=MART)
    stored = store.read(name)
    if max_rows is None:
        return stored
    capped = cap_rows(stored, max_rows)
    if capped is not stored:
        store.replace(name, capped, schema=MART, tag="capped")
        stored = store.read(name)
    return stored


def cluster_by_date(store: TableStore, name: str = "campaign_sales",
                    rows_per_file: int = CLUSTER_ROWS_PER_FILE) -> DataFrame:
    """Rewrite a stored mart so each file holds a date range no other file
    overlaps; the old version stays live until the new one is complete.

    Rows per date are counted first (one column; a calendar's worth of rows
    comes back), consecutive dates are grouped into ranges of about
    ``rows_per_file`` rows (more in a mart of many files, see ``rows_in_file``),
    and each range is written by one task as one file in its own folder.  A date
    is never split, so a single very large date makes one large file.  The ranges
    are recorded with the folders, so one-day lookups open only the folders
    covering their days.
    """
    return _write_clustered(store, name, store.read(name), rows_per_file, [], [], _applied_delivery(store, name))


# A stored range of dates: folder, first date, last date.
DateFile = tuple[str, dt.date, dt.date]
DELIVERY = "delivery-"


def _applied_delivery(store: TableStore, name: str) -> int:
    """The last delivery that the stored mart holds; 0 if none."""
    _, found, number = store.current(name)[1].rpartition(DELIVERY)
    return int(number) if found else 0


def _tag(what: str, delivery: int) -> str:
    return f"{what},{DELIVERY}{delivery}" if delivery else what


def date_ranges(days: list[tuple[dt.date, int]], rows_per_range: int, kept: Sequence[dt.date] = ()) -> list[list]:
    """Sorted dates with their row counts as [first, last, rows] of about so many rows.

    No range reaches over a date in ``kept`` (sorted), where a range that stays begins.
    """
    ranges: list[list] = []
    for day, n in days:
        if (not ranges or ranges[-1][2] + n > rows_per_range
                or bisect(kept, day) != bisect(kept, ranges[-1][1])):
            ranges.append([day, day, 0])
        ranges[-1][1] = day
        ranges[-1][2] += n
    return ranges


def rows_in_file(total: int, rows_per_file: int, cores: int) -> int:
    """About how many rows each file of a clustered mart of ``total`` rows gets.

    Small marts still get one file per core, so that the rewrite stays parallel.
    """
    larger = min(CLUSTER_MAX_ROWS_PER_FILE, total // CLUSTER_FILES)
    return max(1, min(max(rows_per_file, larger), -(-total // cores)))


def _write_clustered(
    store: TableStore, name: str, rows: DataFrame, rows_per_file: int, kept: list[DateFile], keep: list[str], delivery: int,
) -> DataFrame:
    """Make ``rows``, clustered by date, and the folders ``keep`` the mart; ``kept`` are their date ranges."""
    spark = store.spark
    per_day = rows.groupBy("date").count().collect()
    days = sorted((r["date"], r["count"]) for r in per_day if r["date"] is not None)
    total = sum(n for _, n in days)
    if kept:
        total += spark.read.schema(MART).parquet(*(folder for folder, _, _ in kept)).count()
    target = rows_in_file(total, rows_per_file, spark.sparkContext.defaultParallelism)
    ranges = date_ranges(days, target, sorted(first for _, first, _ in kept))
    firsts = [first for first, _, _ in ranges]
    undated = len(ranges)  # rows without a date get a range of their own
    mapping = spark.createDataFrame([(day, bisect(firsts, day) - 1) for day, _ in days], "date date, _range int")
    assigned = rows.join(bounded_broadcast(mapping), "date", "left").select(
        *[F.col(f.name) for f in MART.fields],
        F.coalesce(F.col("_range"), F.lit(undated)).alias("_range"),
    )
    clustered = assigned.repartitionById(undated + 1, "_range").sortWithinPartitions("_range", "date")
    folders = store.replace_split(name, clustered, "_range", schema=MART, tag=_tag("clustered-by-date", delivery), keep=keep)
    bounds = [*kept, *((folders[i], first, last) for i, (first, last, _) in enumerate(ranges) if i in folders)]
    index = spark.createDataFrame(bounds, "location string, first_date date, last_date date")
    store.replace(f"{name}__date_ranges", index, tag=store.version(name))
    return store.read(name)


def _date_files(store: TableStore, name: str) -> list[DateFile] | None:
    """The stored date ranges, at most one for each date; None if they aren't known for the mart as it stands."""
    index = f"{name}__date_ranges"
    if not store.exists(index) or store.current(index)[1] != store.version(name):
        return None
    return [tuple(r) for r in store.read(index).collect()]


def refresh_by_date(
    store: TableStore, arrivals: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame,
    name: str = "campaign_sales", rows_per_file: int = CLUSTER_ROWS_PER_FILE,
) -> DataFrame:
    """Add newly delivered sale lines to a stored mart that is clustered by date.

    Only files whose date range holds a date of the new lines are rewritten; all
    others stay part of the mart as they are.  The mart names the last delivery it
    holds, in the step that makes the new files live, so a repeated or interrupted
    run applies no delivery twice.  Deliveries must come in the order of their number.
    """
    applied = _applied_delivery(store, name)
    arrivals = arrivals.filter(F.col("delivery_no") > applied)
    latest = arrivals.agg(F.max("delivery_no")).first()[0]
    if latest is None:
        return store.read(name)
    files = _date_files(store, name)
    if files is None:
        cluster_by_date(store, name, rows_per_file)
        files = _date_files(store, name)
    store.replace(f"{name}__new_lines", build_mart(arrivals, shoppers, date_dim, products), schema=MART)
    new = store.read(f"{name}__new_lines")
    days = sorted(r["date"] for r in new.select("date").distinct().collect())
    touched = {folder for folder, first, last in files if bisect(days, last) > bisect_left(days, first)}
    rows = new
    if touched:
        rows = store.spark.read.schema(MART).parquet(*sorted(touched)).unionByName(new)
    return _write_clustered(
        store, name, rows, rows_per_file, [f for f in files if f[0] not in touched],
        [folder for folder in store.folders(name) if folder not in touched], latest)


def sales_on_dates_clustered(
    store: TableStore, days: Sequence[str] = DEFAULT_LOOKUP_DAYS, name: str = "campaign_sales"
) -> DataFrame:
    """date, price, item_id, customer_id of the stored mart's rows on the given
    days, opening only the files whose date range covers one of them."""
    wanted = [dt.date.fromisoformat(d) for d in days]
    mart = store.read(name)
    known = _date_files(store, name)
    if known is not None:
        files = [folder for folder, first, last in known if any(first <= d <= last for d in wanted)]
        mart = store.spark.read.schema(MART).parquet(*files) if files else mart.limit(0)
    return mart.filter(F.col("date").isin(wanted)).select("date", "price", "item_id", "customer_id")


def delete_mart_rows(store: TableStore, before: str = DEFAULT_DELETE_BEFORE, name: str = "campaign_sales") -> DataFrame:
    """Remove mart rows dated before ``before`` (NULL dates stay) and store the result."""
    mart = store.read(name)
    kept = delete_where(mart, F.col("date") < F.lit(dt.date.fromisoformat(before)))
    store.replace(name, kept, schema=MART, tag=_tag(f"deleted-before-{before}", _applied_delivery(store, name)))
    return store.read(name)


class ResultCache:
    """Keeps query results for reuse while their source table is unchanged.

    A result is kept in its order on the shared storage, so it outlives lost
    executors.  Entries are keyed by a name and the source's version; asking with a
    newer version forgets the kept result and computes it afresh.
    """

    def __init__(self):
        self._entries: dict[str, tuple[str, DataFrame]] = {}

    def get(self, name: str, version: str, compute: Callable[[], DataFrame]) -> DataFrame:
        kept = self._entries.get(name)
        if kept is None or kept[0] != version:
            self._entries[name] = kept = (version, compute().checkpoint())
        return kept[1]


# -- jobs over a data folder -----------------------------------------------------
def daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return daily_sales(*star(spark, folder))


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return customer_spend(*star(spark, folder))


def category_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return category_counts(*star(spark, folder))


def approx_daily_distinct_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return approx_daily_distinct_customers(*star(spark, folder))


def mart_dropped_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return dropped_rows(*star(spark, folder))


def sales_on_date_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return sales_on_dates(spark, *star(spark, folder))


def mart_full_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return build_mart(*star(spark, folder))


def mart_preview_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    tune(spark)
    return preview(build_mart(*star(spark, folder)), n)


def sales_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return sales_by_date(build_mart(*star(spark, folder)))


def _stored_mart(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    store = TableStore(spark, new_workspace(spark, purpose))
    write_mart(store, build_mart(*star(spark, folder), parallel_input=True))
    return store


def campaign_sales_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the mart; returns the stored table."""
    tune(spark)
    store = TableStore(spark, new_workspace(spark, "campaign-sales"))
    return write_mart(store, build_mart(*star(spark, folder), parallel_input=True))


def retail_daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the mart, then report daily sales from the stored mart."""
    tune(spark)
    store = _stored_mart(spark, folder, "retail-daily-report")
    return daily_sales_from_mart(store.read("campaign_sales"))


def mart_cluster_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    store = _stored_mart(spark, folder, "mart-cluster")
    return cluster_by_date(store)


def mart_daily_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store and cluster the mart, then bring in the newly delivered sale lines."""
    tune(spark)
    store = _stored_mart(spark, folder, "mart-refresh")
    cluster_by_date(store)
    _, *lookups = star(spark, folder)
    return refresh_by_date(store, Tables(spark, folder).store_sales_arrivals, *lookups)


def sales_on_date_clustered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store and cluster the mart by date, then serve the one-day lookups from
    the files covering those days."""
    tune(spark)
    store = _stored_mart(spark, folder, "sales-on-date-clustered")
    cluster_by_date(store)
    return sales_on_dates_clustered(store)


def mart_delete_where_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    store = _stored_mart(spark, folder, "mart-delete")
    return delete_mart_rows(store)


def sales_by_date_cached_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the date-sorted listing twice; the second request reuses the first.

    Returns the second request's rows.  The kept result is tied to the mart's
    version, so a rewrite of the mart makes the next request recompute.
    """
    tune(spark)
    store = _stored_mart(spark, folder, "sales-by-date-cached")
    cache = ResultCache()

    def listing() -> DataFrame:
        return sales_by_date(store.read("campaign_sales"))

    cache.get("sales_by_date", store.version("campaign_sales"), listing)
    return cache.get("sales_by_date", store.version("campaign_sales"), listing)


# -- SQL stating the results (DuckDB dialect, over the source tables) -----------
MART_SQL = """
SELECT c.c_customer_sk AS id, c.c_customer_id AS customer_id, c.c_first_name AS first_name,
       c.c_last_name AS last_name, s.ss_item_sk AS item_id, s.ss_sold_date_sk AS sold_sk,
       s.ss_sold_time_sk AS sold_time_sk, s.ss_quantity AS quantity, s.ss_sales_price AS price,
       s.ss_ticket_number AS ticket_no, d.d_date AS date, i.i_product_name AS product_name,
       i.i_category AS category, i.i_class AS product_class
FROM store_sales s
JOIN shoppers c ON s.ss_customer_sk = c.c_customer_sk
JOIN date_dim d ON s.ss_sold_date_sk = d.d_date_sk
JOIN products i ON s.ss_item_sk = i.i_item_sk
"""

MART_DAILY_REFRESH_SQL = f"""
{MART_SQL}
UNION ALL
{MART_SQL.replace("FROM store_sales s", "FROM store_sales_arrivals s")}
"""

DAILY_SALES_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT date, CAST(SUM(price) AS DECIMAL(17,2)) AS total_price,
       COUNT(item_id) AS count_products, COUNT(customer_id) AS count_customers
FROM mart GROUP BY date ORDER BY date
"""

CUSTOMER_SPEND_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT customer_id, first_name, CAST(SUM(price) AS DECIMAL(17,2)) AS total_price
FROM mart GROUP BY customer_id, first_name
"""

CATEGORY_COUNTS_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT COUNT(*) AS products_count, category FROM mart GROUP BY category ORDER BY products_count
"""

MART_FULL_SCAN_SQL = MART_SQL

SALES_BY_DATE_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT customer_id, first_name, last_name, item_id, sold_sk, price, date, product_name
FROM mart ORDER BY date NULLS LAST
"""

SALES_ON_DATE_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT date, price, item_id, customer_id FROM mart
WHERE date IN (DATE '2000-10-15', DATE '2000-12-27')
"""

MART_DELETE_WHERE_SQL = f"""
WITH mart AS ({MART_SQL})
SELECT * FROM mart WHERE NOT coalesce(date < DATE '1999-01-01', false)
"""

MART_DROPPED_ROWS_SQL = """
WITH classified AS (
  SELECT CASE
    WHEN s.ss_customer_sk IS NULL THEN 'null_customer'
    WHEN NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.c_customer_sk = s.ss_customer_sk) THEN 'unknown_customer'
    WHEN s.ss_sold_date_sk IS NULL THEN 'null_date'
    WHEN NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.d_date_sk = s.ss_sold_date_sk) THEN 'unknown_date'
    WHEN s.ss_item_sk IS NULL THEN 'null_item'
    WHEN NOT EXISTS (SELECT 1 FROM products i WHERE i.i_item_sk = s.ss_item_sk) THEN 'unknown_item'
  END AS reason
  FROM store_sales s)
SELECT reason, COUNT(*) AS dropped_rows FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""
