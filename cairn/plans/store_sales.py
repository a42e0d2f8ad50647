"""Store-sales change capture: a staging table, its change stream, and a final
table kept current by appending or by upserting the captured changes.

* The *initial load* joins the staging table to the store table.
* An *appending consumption* enriches every net change row (inserts and
  deletes alike) with its store and appends it as a plain row.
* A *merging consumption* enriches the net INSERT rows (new rows and update
  after-images) and upserts them on ``id``: matched rows take the new values,
  unmatched rows are inserted, nothing is deleted, and a target row matching
  two or more source rows fails the batch.

Rows whose store is unknown drop out in the join but are still consumed.  The
store table is small (one row per store) and is broadcast after a size check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import new_workspace, tune
from cairn.operators.joins import lookup_join
from cairn.operators.multiset import ACTION, apply_changes, net_changes, tagged_difference
from cairn.operators.mutate import classify_matches, upsert
from cairn.schemas import MERGE_REPORT, SALES_FINAL, STAGED_SALES, STORES
from cairn.sources.store import TableStore, bucket_of
from cairn.sources.tables import Tables, table_path
from cairn.streaming.change_stream import ChangeStream, StopAfterWrite, TrackedTable, net_inserts

PAYLOAD = STAGED_SALES.names
FINAL_COLUMNS = SALES_FINAL.names
STAGING = "sales_raw_staging"
FINAL = "sales_final_table"
STREAM = "sales_stream"
# Stores opened or corrected by default: made-up (store_id, location, employees).
CHANGED_STORES = ((900, "harbour", 25), (1, "old mill", 60))
# The capture sequence appends the first window of commits and merges the rest.
APPEND_WINDOW_END = 500
# The final table is bucketed by id when large: a merge then rewrites only the
# buckets its ids fall in.  About this many rows per bucket (a comfortable
# single-task write); a table that fits one bucket is kept plain.
ROWS_PER_BUCKET = 2_000_000
# Commits merged by each batch of the merge report, and the least number of buckets it is about.
MERGE_WINDOWS = ((1, 500), (501, 1000))
REPORT_BUCKETS = 32


def enrich(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``location`` and ``employees`` by ``store_id`` (inner join)."""
    j = lookup_join(sales.select(*PAYLOAD), stores.select("store_id", "location", "employees"), "store_id")
    return j.select(*FINAL_COLUMNS)


def initial_load(staging: DataFrame, stores: DataFrame) -> DataFrame:
    return enrich(staging, stores)


def current_staging(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """The staging table after every recorded commit."""
    return apply_changes(staging, feed, PAYLOAD)


def append_source(change_rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Every net change row, enriched, as a plain row (the action dropped)."""
    return enrich(net_changes(change_rows, PAYLOAD).drop(ACTION), stores)


def merge_source(change_rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Net INSERT rows, enriched: what an upsert applies."""
    return enrich(net_inserts(change_rows, PAYLOAD), stores)


def merged(final: DataFrame, change_rows: DataFrame, stores: DataFrame) -> DataFrame:
    """The final table after upserting the changes on ``id``."""
    return upsert(final, merge_source(change_rows, stores), "id", FINAL_COLUMNS)


def store_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue of each store and of each of its employees.

    Sales are summed by store before the join, so a store with a large part of
    all sales is no hot key.  A store listed twice counts twice, as in ``enrich``.
    """
    summed = sales.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("price") * F.col("amount")).alias("_revenue"))
    joined = lookup_join(summed, stores.select("store_id", "location", "employees"), "store_id")
    report = joined.groupBy("store_id", "location", "employees").agg(
        F.sum("_lines").alias("sales_lines"), F.sum("_revenue").alias("revenue"))
    return report.withColumn("revenue_per_employee", F.col("revenue") / F.nullif("employees", F.lit(0)))


@dataclass
class MergeCost:
    """The buckets whose rows a merge read, and those it replaced or added to."""

    read: set[int]
    rewritten: set[int]


class SalesCapture:
    """The staging table, its stream and the final table in one workspace."""

    def __init__(self, spark: SparkSession, root: str, stores: DataFrame, buckets: int | None = None,
                 rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.staging = TrackedTable(self.store, STAGING, STAGED_SALES)
        self.stream = ChangeStream(spark, self.staging, STREAM)
        self.stores = stores
        self.buckets = buckets
        self.rows_per_bucket = rows_per_bucket

    def load_initial(self) -> None:
        """Write the final table from the stored staging snapshot (replacing it)."""
        snapshot = self.staging.stored()
        if self.buckets and not self.store.exists(FINAL):
            self.store.create_bucketed(FINAL, SALES_FINAL, "id", self.buckets)
        self.store.replace(FINAL, initial_load(snapshot, self.stores), schema=SALES_FINAL)

    def _fit_buckets(self) -> None:
        """Lay the final table out in more buckets once it has outgrown them."""
        layout = self.store.bucketing(FINAL)
        wanted = math.ceil(self.final().count() / self.rows_per_bucket)
        if wanted > (2 * layout[1] if layout else 1):
            self.store.rebucket(FINAL, "id", wanted)

    def final(self) -> DataFrame:
        return self.store.read(FINAL)

    def _append(self, change_rows: DataFrame, label: str) -> None:
        self.store.append(FINAL, append_source(change_rows, self.stores), label)

    def _merge(self, change_rows: DataFrame, label: str) -> MergeCost | None:
        """Upsert the changes on id; None if nothing was to do, as when a replayed batch was already merged."""
        if self.store.current(FINAL)[1] == label:
            return None
        self._fit_buckets()
        source = merge_source(change_rows, self.stores).persist()
        try:
            layout = self.store.bucketing(FINAL)
            if layout is None:
                result = upsert(self.final(), source, "id", FINAL_COLUMNS)
                self.store.replace(FINAL, result, schema=SALES_FINAL, tag=label)
                return MergeCost({0}, {0})
            # Only the buckets holding the batch's ids are read and rewritten.
            key, n = layout
            touched = sorted(r[0] for r in source.select(bucket_of(key, n, FINAL_COLUMNS)).distinct().collect())
            if not touched:
                return None
            read = self.store.filled_buckets(FINAL) & set(touched)
            result = upsert(self.store.read_buckets(FINAL, touched), source, "id", FINAL_COLUMNS)
            self.store.replace_buckets(FINAL, result, touched, tag=label)
            return MergeCost(read, set(touched))
        finally:
            source.unpersist()

    def merge_report(self, feed: DataFrame, windows: Sequence[tuple[int, int]]) -> DataFrame:
        """Merge windows of commits one after the other, and tell what each has cost.

        One row per window: final rows updated and inserted, rows and buckets
        afterwards, and the buckets whose rows were read and rewritten.
        """
        report = []
        for first, last in windows:
            changes = feed.filter(F.col("commit_seq").between(first, last))
            outcome = classify_matches(self.final(), merge_source(changes, self.stores), "id").agg(
                F.sum(F.when(F.col("outcome") == "update", F.col("target_rows"))),
                F.sum(F.when(F.col("outcome") == "insert", F.col("source_rows")))).first()
            cost = self._merge(changes, f"window-{first}-{last}") or MergeCost(set(), set())
            filled = self.store.filled_buckets(FINAL) if self.store.bucketing(FINAL) else {0}
            report.append((first, last, outcome[0] or 0, outcome[1] or 0, self.final().count(),
                           len(filled), len(cost.read), len(cost.rewritten)))
        return self.spark.createDataFrame(report, MERGE_REPORT)

    def consume_append(self) -> None:
        self.stream.consume(self._append)

    def consume_merge(self, stop_after_write: bool = False) -> None:
        self.stream.consume(self._merge, stop_after_write=stop_after_write)

    def change_stores(self, changed: DataFrame) -> None:
        """Open or correct stores, and carry them into the final table in one step.

        Each row of ``changed`` (store_id, location, employees; ids distinct) replaces
        all rows of its store.  The final rows of these stores are made anew from the
        stored staging table, which also adds sales whose store was unknown; all other
        rows stay.  A repeated run changes nothing.
        """
        ids = changed.select("store_id")
        self.store.replace("stores", lookup_join(self.stores, ids, "store_id", "left_anti").select(*STORES.names)
                           .unionByName(changed), schema=STORES)
        self.stores = self.store.read("stores")
        kept = lookup_join(self.final(), ids, "store_id", "left_anti").select(*FINAL_COLUMNS)
        anew = enrich(lookup_join(self.staging.stored(), ids, "store_id", "left_semi"), self.stores)
        self.store.replace(FINAL, kept.unionByName(anew), schema=SALES_FINAL)


def _capture(spark: SparkSession, folder: str, purpose: str, with_feed: bool) -> tuple[SalesCapture, Tables]:
    t = Tables(spark, folder)
    cap = SalesCapture(spark, new_workspace(spark, purpose), t.stores)
    feed = table_path(folder, "staged_sales_feed") if with_feed else None
    cap.staging.adopt(table_path(folder, "staged_sales"), feed)
    return cap, t


# -- jobs over a data folder -----------------------------------------------------
def sales_initial_load_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    store = TableStore(spark, new_workspace(spark, "sales-initial-load"))
    store.replace(FINAL, initial_load(t.staged_sales, t.stores), schema=SALES_FINAL)
    return store.read(FINAL)


def _opened_capture(spark: SparkSession, folder: str, purpose: str) -> SalesCapture:
    """Snapshot and initial load, with every recorded commit pending."""
    cap, _ = _capture(spark, folder, purpose, with_feed=True)
    cap.load_initial()
    cap.stream.open(after=0)
    return cap


def sales_incremental_append_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    cap = _opened_capture(spark, folder, "sales-append")
    cap.consume_append()
    return cap.final()


def sales_incremental_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    cap = _opened_capture(spark, folder, "sales-merge")
    cap.consume_merge()
    return cap.final()


def sales_capture_scenario_job(spark: SparkSession, folder: str, split: int = APPEND_WINDOW_END) -> DataFrame:
    """Initial load; append-consume commits up to ``split``; merge-consume the rest."""
    tune(spark)
    cap, t = _capture(spark, folder, "sales-capture", with_feed=False)
    cap.load_initial()
    cap.stream.open(after=0)
    feed = t.staged_sales_feed
    cap.staging.deliver(feed.filter(F.col("commit_seq") <= split), f"upto-{split}")
    cap.consume_append()
    cap.staging.deliver(feed.filter(F.col("commit_seq") > split), f"after-{split}")
    cap.consume_merge()
    return cap.final()


def sales_merge_restart_job(spark: SparkSession, folder: str, split: int = APPEND_WINDOW_END) -> DataFrame:
    """Merge commits up to ``split``, stopping after the target write and before
    the position is saved; then restart and merge everything still pending."""
    tune(spark)
    cap, t = _capture(spark, folder, "sales-merge-restart", with_feed=False)
    cap.load_initial()
    cap.stream.open(after=0)
    feed = t.staged_sales_feed
    cap.staging.deliver(feed.filter(F.col("commit_seq") <= split), f"upto-{split}")
    try:
        cap.consume_merge(stop_after_write=True)
    except Exception as stopped:
        if StopAfterWrite.__name__ not in str(stopped):
            raise
    cap.staging.deliver(feed.filter(F.col("commit_seq") > split), f"after-{split}")
    cap.consume_merge()
    return cap.final()


def sales_merge_bucket_report_job(
    spark: SparkSession, folder: str, windows: Sequence[tuple[int, int]] = MERGE_WINDOWS
) -> DataFrame:
    """Initial load in buckets, then one merge for each window of commits; returns what the merges cost."""
    tune(spark)
    cap, t = _capture(spark, folder, "merge-report", with_feed=False)
    cap.buckets = max(REPORT_BUCKETS, math.ceil(t.staged_sales.count() / ROWS_PER_BUCKET))
    cap.load_initial()
    return cap.merge_report(t.staged_sales_feed, windows)


def sales_store_backfill_job(
    spark: SparkSession, folder: str, changed: Sequence[tuple[int, str | None, int | None]] = CHANGED_STORES
) -> DataFrame:
    """Initial load, then open or correct stores; returns the final table."""
    tune(spark)
    cap, _ = _capture(spark, folder, "store-backfill", with_feed=False)
    cap.load_initial()
    cap.change_stores(spark.createDataFrame(changed, STORES))
    return cap.final()


def staged_sales_update_job(spark: SparkSession, folder: str, row_id: int = 1, product: str = "potato") -> DataFrame:
    """Rename the product of staging rows with ``row_id``; returns the commit's change rows."""
    tune(spark)
    cap, _ = _capture(spark, folder, "staged-sales-update", with_feed=True)
    seq = cap.staging.update_where(F.col("id") == F.lit(row_id), {"product": F.lit(product)})
    changes = cap.staging.changes()
    if seq is None:
        changes = changes.limit(0)
    else:
        changes = changes.filter(F.col("commit_seq") == F.lit(seq))
    return changes.select("commit_seq", *PAYLOAD, ACTION)


def staging_truncate_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    cap, _ = _capture(spark, folder, "staging-truncate", with_feed=False)
    cap.staging.truncate()
    return cap.staging.stored()


def store_revenue_report_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return store_revenue(current_staging(t.staged_sales, t.staged_sales_feed), t.stores)


def merge_match_classify_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    target = initial_load(t.staged_sales, t.stores)
    source = merge_source(t.staged_sales_feed, t.stores)
    return classify_matches(target, source, "id")


def sales_final_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the merged final table and the enriched current staging."""
    tune(spark)
    t = Tables(spark, folder)
    final = merged(initial_load(t.staged_sales, t.stores), t.staged_sales_feed, t.stores)
    expected = enrich(current_staging(t.staged_sales, t.staged_sales_feed), t.stores)
    return tagged_difference(final, expected, FINAL_COLUMNS, ("final_only", "expected_only"), "side")


# -- SQL stating the results (DuckDB dialect, over the source tables) -----------
def _net_sql(where: str) -> str:
    return f"""
SELECT id, product, price, amount, store_id, CASE WHEN score > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action
FROM (SELECT id, product, price, amount, store_id,
             SUM(CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS score
      FROM staged_sales_feed WHERE {where} GROUP BY ALL HAVING score <> 0), range(abs(score)::BIGINT)
"""


def _enrich_sql(rel: str) -> str:
    return f"""
SELECT r.id, r.product, r.price, r.amount, r.store_id, st.location, st.employees
FROM ({rel}) r JOIN stores st ON r.store_id = st.store_id
"""


def _merge_sql(target: str, window: str) -> str:
    src = _enrich_sql(f"SELECT * FROM ({_net_sql(window)}) WHERE change_action = 'INSERT'")
    return f"""
WITH t AS ({target}), s AS ({src})
SELECT t.id,
       CASE WHEN s.id IS NULL THEN t.product ELSE s.product END AS product,
       CASE WHEN s.id IS NULL THEN t.price ELSE s.price END AS price,
       CASE WHEN s.id IS NULL THEN t.amount ELSE s.amount END AS amount,
       CASE WHEN s.id IS NULL THEN t.store_id ELSE s.store_id END AS store_id,
       CASE WHEN s.id IS NULL THEN t.location ELSE s.location END AS location,
       CASE WHEN s.id IS NULL THEN t.employees ELSE s.employees END AS employees
FROM t LEFT JOIN s ON t.id = s.id
UNION ALL
SELECT * FROM s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
"""


SALES_INITIAL_LOAD_SQL = _enrich_sql("SELECT * FROM staged_sales")
SALES_STORE_BACKFILL_SQL = """
WITH st AS (
  SELECT * FROM stores WHERE store_id IS NULL OR store_id NOT IN (1, 900)
  UNION ALL SELECT * FROM (VALUES (900, 'harbour', 25), (1, 'old mill', 60)))
SELECT r.id, r.product, r.price, r.amount, r.store_id, st.location, st.employees
FROM staged_sales r JOIN st ON r.store_id = st.store_id
"""
SALES_INCREMENTAL_APPEND_SQL = f"""
{SALES_INITIAL_LOAD_SQL}
UNION ALL
{_enrich_sql(_net_sql("true"))}
"""
SALES_INCREMENTAL_MERGE_SQL = _merge_sql(SALES_INITIAL_LOAD_SQL, "true")
SALES_CAPTURE_SCENARIO_SQL = _merge_sql(
    f"{SALES_INITIAL_LOAD_SQL} UNION ALL {_enrich_sql(_net_sql('commit_seq <= 500'))}", "commit_seq > 500"
)
SALES_MERGE_RESTART_SQL = _merge_sql(_merge_sql(SALES_INITIAL_LOAD_SQL, "commit_seq <= 500"), "commit_seq > 500")
MERGE_MATCH_CLASSIFY_SQL = f"""
WITH t AS (SELECT id, COUNT(*) AS n FROM ({SALES_INITIAL_LOAD_SQL}) GROUP BY id),
s AS (SELECT id, COUNT(*) AS n FROM ({_enrich_sql(f"SELECT * FROM ({_net_sql('true')}) WHERE change_action = 'INSERT'")}) GROUP BY id),
j AS (SELECT coalesce(t.id, s.id) AS id, coalesce(t.n, 0) AS tr, coalesce(s.n, 0) AS sr
      FROM t FULL OUTER JOIN s ON t.id = s.id)
SELECT id, tr AS target_rows, sr AS source_rows,
       CASE WHEN sr >= 2 AND tr >= 1 THEN 'conflict' WHEN sr >= 1 AND tr >= 1 THEN 'update'
            WHEN sr >= 1 THEN 'insert' ELSE 'keep' END AS outcome
FROM j
"""
_CURRENT_SQL = """
WITH u AS (
  SELECT id, product, price, amount, store_id, 1 AS d FROM staged_sales
  UNION ALL
  SELECT id, product, price, amount, store_id,
         CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END FROM staged_sales_feed),
n AS (SELECT id, product, price, amount, store_id, SUM(d) AS n FROM u GROUP BY ALL HAVING SUM(d) > 0)
SELECT id, product, price, amount, store_id FROM n, range(n::BIGINT)
"""
STORE_REVENUE_REPORT_SQL = f"""
SELECT store_id, location, employees, COUNT(*) AS sales_lines, SUM(price * amount) AS revenue,
       SUM(price * amount) / NULLIF(employees, 0) AS revenue_per_employee
FROM ({_enrich_sql(_CURRENT_SQL)}) GROUP BY store_id, location, employees
"""
SALES_FINAL_RECONCILE_SQL = f"""
WITH f AS ({SALES_INCREMENTAL_MERGE_SQL}), e AS ({_enrich_sql(_CURRENT_SQL)}),
u AS (SELECT *, 1 AS d FROM f UNION ALL SELECT *, -1 FROM e),
n AS (SELECT id, product, price, amount, store_id, location, employees, SUM(d) AS n FROM u GROUP BY ALL HAVING SUM(d) <> 0)
SELECT id, product, price, amount, store_id, location, employees,
       CASE WHEN n > 0 THEN 'final_only' ELSE 'expected_only' END AS side
FROM n, range(abs(n)::BIGINT)
"""
STAGED_SALES_UPDATE_SQL = f"""
WITH cur AS ({_CURRENT_SQL}), k AS (SELECT max(commit_seq) + 1 AS seq FROM staged_sales_feed)
SELECT k.seq AS commit_seq, id, product, price, amount, store_id, 'DELETE' AS change_action FROM cur, k WHERE id = 1
UNION ALL
SELECT k.seq, id, 'potato', price, amount, store_id, 'INSERT' FROM cur, k WHERE id = 1
"""
STAGING_TRUNCATE_SQL = "SELECT id, product, price, amount, store_id FROM staged_sales WHERE false"
