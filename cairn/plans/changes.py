"""Read-only views of the change feeds: net changes, pending rows, current
tables, snapshot differences, backlog and consistency findings.

A feed row is one changed row image with ``commit_seq``, ``change_action``
(``INSERT``/``DELETE``) and ``committed_at``.  An update is a DELETE of the old
image and an INSERT of the new one in the same commit.  ``committed_at`` is the
writer's clock and does not order commits; ``commit_seq`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.config import new_workspace, tune
from cairn.operators.multiset import (
    ACTION, DELETE, INSERT, apply_changes, change_history, expand_counts, multiset_diff, net_changes,
    pending_counts, sign,
)
from cairn.operators.joins import bounded_broadcast
from cairn.operators.prefix import max_before
from cairn.schemas import APPOINTMENT_RAW, SALES_HISTORY, STAGED_SALES
from cairn.sources.store import TableStore
from cairn.sources.tables import Tables, table_path
from cairn.streaming.change_stream import ChangeStream, TrackedTable

SALES_PAYLOAD = STAGED_SALES.names
RAW_PAYLOAD = APPOINTMENT_RAW.names


def commit_window(feed: DataFrame, after: int | None = None, upto: int | None = None) -> DataFrame:
    """Feed rows with ``after < commit_seq <= upto`` (open ends when None)."""
    if after is not None:
        feed = feed.filter(F.col("commit_seq") > F.lit(after))
    if upto is not None:
        feed = feed.filter(F.col("commit_seq") <= F.lit(upto))
    return feed


def with_update_flag(net: DataFrame, key: str = "id") -> DataFrame:
    """Add ``is_update``: the key is not NULL and the net changes hold both an
    INSERT and a DELETE row for it."""
    keyed = net.filter(F.col(key).isNotNull())
    flags = (
        keyed.groupBy(key)
        .agg(
            F.max(F.col(ACTION) == INSERT).alias("_ins"),
            F.max(F.col(ACTION) == DELETE).alias("_del"),
        )
        .select(key, (F.col("_ins") & F.col("_del")).alias("is_update"))
    )
    flagged = keyed.join(flags, key).select(*net.columns, "is_update")
    # Rows without a key would all meet in one task of the join.
    return flagged.unionByName(net.filter(F.col(key).isNull()).withColumn("is_update", F.lit(False)))


def orphan_deletes(base: DataFrame, feed: DataFrame, payload: Sequence[str], id_col: str) -> DataFrame:
    """Replay ``base`` plus the feed commit by commit, per image; report one row
    (commit_seq, id) per copy a DELETE removes that is not there.

    Each image's count after commit k is max(0, count before + delta).  With
    S_k the unclamped running sum (S_0 = base copies), the copies missing up
    to k are R_k = max(0, -min(S_0..S_k)), so commit k misses R_k - R_(k-1):
    two running windows per image, no row-by-row replay.
    """
    cols = [F.col(f"`{c}`") for c in payload]
    # Only images the feed touches can go missing: keep just those base rows
    # (a broadcast semi-join when the feed's distinct images are few).
    touched = feed.select(*[F.col(f"`{c}`").alias(f"_t_{c}") for c in payload]).distinct()
    touched = bounded_broadcast(touched)
    base = base.join(
        touched, [base[f"`{c}`"].eqNullSafe(touched[f"_t_{c}"]) for c in payload], "left_semi"
    )
    events = (
        base.select(*cols, F.lit(0).cast("long").alias("commit_seq"), F.lit(1).alias("_d"))
        .unionByName(feed.select(*cols, "commit_seq", sign(F.col(ACTION)).alias("_d")))
        .groupBy(*cols, "commit_seq")
        .agg(F.sum("_d").cast("long").alias("_d"))
    )
    by_image = Window.partitionBy(*cols).orderBy("commit_seq")
    upto = by_image.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = events.withColumn("_s", F.sum("_d").over(upto))
    walked = walked.withColumn("_r", F.greatest(F.lit(0), -F.min("_s").over(upto)))
    walked = walked.withColumn("_n", F.col("_r") - F.coalesce(F.lag("_r").over(by_image), F.lit(0)))
    missing = walked.filter((F.col("_n") > 0) & (F.col("commit_seq") > 0))
    return expand_counts(missing.select("commit_seq", F.col(id_col).alias("id"), "_n"), "_n")


def clock_behind(feed: DataFrame) -> DataFrame:
    """Commits whose earliest ``committed_at`` precedes the latest one of any
    lower commit number."""
    commits = feed.groupBy("commit_seq").agg(
        F.min("committed_at").alias("_first"), F.max("committed_at").alias("_last")
    )
    prior = max_before(commits, "commit_seq", "_last", "_prior_last")
    return prior.filter(F.col("_first") < F.col("_prior_last")).select("commit_seq")


def feed_findings(feed_name: str, base: DataFrame, feed: DataFrame, payload: Sequence[str], id_col: str) -> DataFrame:
    orphans = orphan_deletes(base, feed, payload, id_col).select(
        F.lit(feed_name).alias("feed"), "commit_seq", F.lit("orphan_delete").alias("reason"),
        F.col("id").cast("long").alias("id"),
    )
    late = clock_behind(feed).select(
        F.lit(feed_name).alias("feed"), "commit_seq", F.lit("clock_behind").alias("reason"),
        F.lit(None).cast("long").alias("id"),
    )
    return orphans.unionByName(late)


# -- jobs over a data folder -----------------------------------------------------
def net_changes_job(spark: SparkSession, folder: str, after: int | None = None, upto: int | None = None) -> DataFrame:
    tune(spark)
    feed = commit_window(Tables(spark, folder).staged_sales_feed, after, upto)
    return with_update_flag(net_changes(feed, SALES_PAYLOAD))


def stream_peek_job(spark: SparkSession, folder: str, consumed: int = 0) -> DataFrame:
    """Pending net changes of a stream that has consumed commits up to ``consumed``."""
    tune(spark)
    feed = commit_window(Tables(spark, folder).staged_sales_feed, after=consumed)
    return net_changes(feed, SALES_PAYLOAD)


def appointment_stream_peek_job(spark: SparkSession, folder: str, consumed: int = 0) -> DataFrame:
    tune(spark)
    feed = commit_window(Tables(spark, folder).appointment_feed, after=consumed)
    return net_changes(feed, RAW_PAYLOAD)


def stream_open_from_now_job(spark: SparkSession, folder: str, after: int | None = None) -> DataFrame:
    """Open a stream on the staging table after commit ``after`` (default: the
    latest) and show what it reports as pending right away."""
    tune(spark)
    store = TableStore(spark, new_workspace(spark, "stream-open"))
    staging = TrackedTable(store, "sales_raw_staging", STAGED_SALES)
    staging.adopt(table_path(folder, "staged_sales"), table_path(folder, "staged_sales_feed"))
    stream = ChangeStream(spark, staging, "sales_stream")
    stream.open(after=after)
    return stream.pending()


def staged_sales_current_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return apply_changes(t.staged_sales, t.staged_sales_feed, SALES_PAYLOAD)


def staged_sales_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the staging table's history, from which ``as_of`` reads it after any commit."""
    tune(spark)
    t = Tables(spark, folder)
    store = TableStore(spark, new_workspace(spark, "staging-history"))
    store.replace("sales_raw_history", change_history(t.staged_sales, t.staged_sales_feed, SALES_PAYLOAD), schema=SALES_HISTORY)
    return store.read("sales_raw_history")


def appointment_raw_current_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    return apply_changes(t.appointment_raw, t.appointment_feed, RAW_PAYLOAD)


def snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows from the staging snapshot to the current staging table."""
    tune(spark)
    t = Tables(spark, folder)
    current = apply_changes(t.staged_sales, t.staged_sales_feed, SALES_PAYLOAD)
    return multiset_diff(t.staged_sales, current, SALES_PAYLOAD)


def stream_backlog_job(spark: SparkSession, folder: str, sales_consumed: int = 0, hospital_consumed: int = 0) -> DataFrame:
    """Pending net change rows per stream and action."""
    tune(spark)
    t = Tables(spark, folder)
    sales = pending_counts(commit_window(t.staged_sales_feed, after=sales_consumed), SALES_PAYLOAD)
    hospital = pending_counts(commit_window(t.appointment_feed, after=hospital_consumed), RAW_PAYLOAD)
    return sales.select(F.lit("sales_stream").alias("stream"), ACTION, "pending_rows").unionByName(
        hospital.select(F.lit("hospital_stream").alias("stream"), ACTION, "pending_rows")
    )


def feed_consistency_check_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    t = Tables(spark, folder)
    sales = feed_findings("staged_sales_feed", t.staged_sales, t.staged_sales_feed, SALES_PAYLOAD, "id")
    hospital = feed_findings("appointment_feed", t.appointment_raw, t.appointment_feed, RAW_PAYLOAD, "appointmentid")
    return sales.unionByName(hospital)


# -- SQL stating the results (DuckDB dialect) ----------------------------------------
def _net_sql(feed: str, cols: Sequence[str], where: str = "true") -> str:
    c = ", ".join(cols)
    return f"""
WITH s AS (
  SELECT {c}, SUM(CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS score
  FROM {feed} WHERE {where} GROUP BY ALL HAVING score <> 0)
SELECT {c}, CASE WHEN score > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action
FROM s, range(abs(score)::BIGINT)
"""


def _current_sql(base: str, feed: str, cols: Sequence[str]) -> str:
    c = ", ".join(cols)
    return f"""
WITH u AS (
  SELECT {c}, 1 AS d FROM {base}
  UNION ALL
  SELECT {c}, CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END FROM {feed}),
n AS (SELECT {c}, SUM(d) AS n FROM u GROUP BY ALL HAVING SUM(d) > 0)
SELECT {c} FROM n, range(n::BIGINT)
"""


STREAM_PEEK_SQL = _net_sql("staged_sales_feed", SALES_PAYLOAD)
APPOINTMENT_STREAM_PEEK_SQL = _net_sql("appointment_feed", RAW_PAYLOAD)
STREAM_OPEN_FROM_NOW_SQL = _net_sql(
    "staged_sales_feed", SALES_PAYLOAD, "commit_seq > (SELECT max(commit_seq) FROM staged_sales_feed)"
)
NET_CHANGES_SQL = f"""
WITH n AS ({_net_sql("staged_sales_feed", SALES_PAYLOAD)}),
f AS (SELECT id, bool_or(change_action = 'INSERT') AND bool_or(change_action = 'DELETE') AS u
      FROM n WHERE id IS NOT NULL GROUP BY id)
SELECT n.*, coalesce(f.u, false) AS is_update FROM n LEFT JOIN f ON n.id = f.id
"""
STAGED_SALES_CURRENT_SQL = _current_sql("staged_sales", "staged_sales_feed", SALES_PAYLOAD)
STAGED_SALES_HISTORY_SQL = """
WITH commits AS (SELECT DISTINCT commit_seq AS c FROM staged_sales_feed UNION SELECT 0),
ev AS (
  SELECT id, product, price, amount, store_id, 0 AS c, 1 AS d FROM staged_sales
  UNION ALL
  SELECT id, product, price, amount, store_id, commit_seq, CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END
  FROM staged_sales_feed),
e AS (SELECT id, product, price, amount, store_id, c, SUM(d) AS d FROM ev GROUP BY ALL),
s AS (SELECT *, GREATEST(SUM(d) OVER (PARTITION BY id, product, price, amount, store_id ORDER BY c), 0) AS copies FROM e),
b AS (SELECT *, LAG(copies, 1, 0) OVER (PARTITION BY id, product, price, amount, store_id ORDER BY c) AS before FROM s),
n AS (SELECT *, LEAD(c) OVER (PARTITION BY id, product, price, amount, store_id ORDER BY c) AS ended FROM b WHERE copies <> before)
SELECT id, product, price, amount, store_id, copies::BIGINT AS copies, NULLIF(c, 0) AS from_commit, ended AS to_commit
FROM n WHERE copies > 0
"""
APPOINTMENT_RAW_CURRENT_SQL = _current_sql("appointment_raw", "appointment_feed", RAW_PAYLOAD)
SNAPSHOT_DIFF_SQL = f"""
WITH cur AS ({STAGED_SALES_CURRENT_SQL}),
u AS (SELECT *, 1 AS d FROM cur UNION ALL SELECT *, -1 FROM staged_sales),
n AS (SELECT id, product, price, amount, store_id, SUM(d) AS n FROM u GROUP BY ALL HAVING SUM(d) <> 0)
SELECT id, product, price, amount, store_id, CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action
FROM n, range(abs(n)::BIGINT)
"""
STREAM_BACKLOG_SQL = f"""
SELECT 'sales_stream' AS stream, change_action, COUNT(*) AS pending_rows
FROM ({STREAM_PEEK_SQL}) GROUP BY change_action
UNION ALL
SELECT 'hospital_stream', change_action, COUNT(*) FROM ({APPOINTMENT_STREAM_PEEK_SQL}) GROUP BY change_action
"""


def _findings_sql(feed_name: str, base: str, feed: str, cols: Sequence[str], id_col: str) -> str:
    c = ", ".join(cols)
    part = f"PARTITION BY {c} ORDER BY commit_seq"
    return f"""
SELECT * FROM (
  WITH ev AS (
    SELECT {c}, 0::BIGINT AS commit_seq, COUNT(*) AS d FROM {base} GROUP BY ALL
    UNION ALL
    SELECT {c}, commit_seq, SUM(CASE change_action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END)
    FROM {feed} GROUP BY ALL),
  e AS (SELECT {c}, commit_seq, SUM(d) AS d FROM ev GROUP BY ALL),
  w AS (SELECT *, SUM(d) OVER ({part} ROWS UNBOUNDED PRECEDING) AS s FROM e),
  r AS (SELECT *, GREATEST(0, -MIN(s) OVER ({part} ROWS UNBOUNDED PRECEDING)) AS r FROM w),
  o AS (SELECT *, r - COALESCE(LAG(r) OVER ({part}), 0) AS n FROM r)
  SELECT '{feed_name}' AS feed, commit_seq, 'orphan_delete' AS reason, {id_col}::BIGINT AS id
  FROM o, range(n::BIGINT) WHERE n > 0 AND commit_seq > 0)
UNION ALL
SELECT * FROM (
  WITH cm AS (SELECT commit_seq, MIN(committed_at) AS f, MAX(committed_at) AS l FROM {feed} GROUP BY 1),
  p AS (SELECT commit_seq, f, MAX(l) OVER (ORDER BY commit_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM cm)
  SELECT '{feed_name}', commit_seq, 'clock_behind', NULL::BIGINT FROM p WHERE f < prev)
"""


FEED_CONSISTENCY_SQL = (
    _findings_sql("staged_sales_feed", "staged_sales", "staged_sales_feed", SALES_PAYLOAD, "id")
    + " UNION ALL "
    + _findings_sql("appointment_feed", "appointment_raw", "appointment_feed", RAW_PAYLOAD, "appointmentid")
)
