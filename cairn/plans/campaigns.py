"""Whom a campaign addresses, and with what: shopper scores and retention, products
bought together, and offers made from them.

All read the sales star and use every sale line that belongs to the campaign mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.config import tune
from cairn.operators.joins import bounded_broadcast, lookup_join
from cairn.operators.prefix import values_at
from cairn.operators.skew import skew_safe_join
from cairn.plans.retail import MART_SQL, dated_fact, star

GROUPS = 5
# Tickets that two products must share.
LEAST_TICKETS = 10
OFFERS = 5
# Pairs of products, one for each ticket that holds both, that one task counts.
PAIRS_PER_TASK = 2_000_000
# Partners of a product that are stored, and looked up, together.
PARTNERS = 64


def _scored(df: DataFrame, column: str, rows: int) -> Column:
    """1 + the integer part of 5 L / N: L of the N rows have a lower value; NULL is lowest.

    L reaches a share of N if the value lies above the one that stands there in
    order, so four exact values are all that the scores need.
    """
    places = [-(-k * rows // GROUPS) - 1 for k in range(1, GROUPS)]
    score = F.lit(1)
    for cut in values_at(df, column, places):
        above = F.col(column).isNotNull() if cut is None else F.coalesce(F.col(column) > F.lit(cut), F.lit(False))
        score = score + above.cast("int")
    return score


def shopper_rfm_scores(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every shopper in the mart, each scored from 1 to 5.

    Sale lines are summed by ticket first, so a shopper with a large part of all
    lines is no hot key.
    """
    lines = dated_fact(sales, date_dim, products,
                       ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number", "ss_sales_price"])
    tickets = lines.groupBy("ss_customer_sk", "ss_ticket_number").agg(
        F.max("d_date").alias("last_date"), F.sum("ss_sales_price").alias("price"))
    people = tickets.groupBy("ss_customer_sk").agg(
        F.max("last_date").alias("last_date"), F.count("ss_ticket_number").alias("tickets"),
        F.sum("price").cast("decimal(17,2)").alias("total_price"))
    people = lookup_join(people, shoppers.select("c_customer_sk", "c_customer_id"), F.col("ss_customer_sk") == F.col("c_customer_sk"))
    people = people.select(
        F.col("c_customer_sk").alias("id"), F.col("c_customer_id").alias("customer_id"), "last_date", "tickets", "total_price",
    ).checkpoint()
    n = people.count()
    if not n:
        return people.select("*", *[F.lit(1).alias(f"{s}_score") for s in ("recency", "frequency", "monetary")])
    return people.select(
        "*", _scored(people, "last_date", n).alias("recency_score"), _scored(people, "tickets", n).alias("frequency_score"),
        _scored(people, "total_price", n).alias("monetary_score"))


def products_bought_together(
    sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame, least: int = LEAST_TICKETS
) -> DataFrame:
    """Pairs of products that stand together on at least ``least`` tickets, with their lift.

    Products on fewer tickets can't be in a pair and leave before pairs are formed.
    The tickets are joined with themselves, so the lines of a very large ticket are
    split over tasks.  Pairs are far more than lines, and most are rare: they go to
    as many tasks as their number asks for, and each task counts only its own.
    """
    lines = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number"])
    lines = skew_safe_join(lines, shoppers.select("c_customer_sk"), "ss_customer_sk", "c_customer_sk", "left_semi", key_source=sales)
    lines = lines.select(F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item")).distinct().checkpoint()
    sizes = lines.groupBy("ticket").agg(F.count(F.lit(1)).alias("n"))
    tickets, most = sizes.agg(F.count(F.lit(1)), F.sum(F.expr("n * (n - 1) div 2"))).first()
    counts = lines.groupBy("item").agg(F.count(F.lit(1)).alias("tickets")).filter(F.col("tickets") >= least).checkpoint()
    frequent = skew_safe_join(lines, counts.select(F.col("item").alias("_item")), "item", "_item", "left_semi")
    pairs = frequent.select("ticket", F.col("item").alias("item_a")).join(
        frequent.select("ticket", F.col("item").alias("item_b")), "ticket").filter("item_a < item_b")
    pairs = pairs.select("item_a", "item_b").repartition(1 + (most or 0) // PAIRS_PER_TASK, "item_a", "item_b")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("tickets_both")).filter(F.col("tickets_both") >= least)
    counts = bounded_broadcast(counts)
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("tickets").alias(f"tickets_{side}")), f"item_{side}")
    lift = F.col("tickets_both") * F.lit(float(tickets)) / (F.col("tickets_a").cast("double") * F.col("tickets_b"))
    return pairs.select("item_a", "item_b", "tickets_both", "tickets_a", "tickets_b", lift.alias("lift"))


def shopper_retention(sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame) -> DataFrame:
    """How many of the shoppers won in each month buy again in later months, and for how much.

    Sale lines are summed by shopper and month first; all later steps see a shopper
    at most once a month.
    """
    lines = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_sales_price"])
    months = lines.groupBy("ss_customer_sk", F.trunc("d_date", "month").alias("month")).agg(F.sum("ss_sales_price").alias("price"))
    months = lookup_join(months, shoppers.select(F.col("c_customer_sk").alias("ss_customer_sk")), "ss_customer_sk", "left_semi")
    first = F.min("month").over(Window.partitionBy("ss_customer_sk"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_shoppers"), F.sum("price").cast("decimal(17,2)").alias("total_price"))
    # All shoppers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_shoppers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_shoppers",
        (F.col("active_shoppers") / F.col("cohort_size")).alias("retention"), "total_price")


def _exact_order(pairs: DataFrame) -> DataFrame:
    """Add ``_high`` and ``_low``, which order pairs by lift exactly.

    They are the first 36 decimals of tickets_both / (tickets_a * tickets_b): two
    different quotients of up to a billion tickets a product differ within these.
    """
    unit = F.lit(10**18).cast("decimal(19,0)")
    both, a, b = (F.col(f"tickets_{c}").cast("decimal(18,0)") for c in ("both", "a", "b"))
    pairs = pairs.withColumn("_of", (a * b).cast("decimal(19,0)")).withColumn("_part", both * unit)
    pairs = pairs.withColumn("_rest", F.expr("_part % _of").cast("decimal(19,0)") * unit)
    return pairs.withColumn("_high", F.expr("_part div _of")).withColumn("_low", F.expr("_rest div _of"))


def _partners(pairs: DataFrame) -> DataFrame:
    """Every product's partners, best first: item, rank (from 1), offer, place, lift.

    ``place`` is a whole number that orders scores as the exact lifts do.
    """
    exact = _exact_order(pairs).checkpoint()
    scores = exact.groupBy("_high", "_low").agg(F.max("lift").alias("lift")).orderBy("_high", "_low")
    scores = scores.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = exact.drop("lift").join(bounded_broadcast(scores), ["_high", "_low"])
    both = placed.select(F.col("item_a").alias("item"), F.col("item_b").alias("offer"), "place", "lift").unionByName(
        placed.select(F.col("item_b").alias("item"), F.col("item_a").alias("offer"), "place", "lift"))
    return both.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("place"), "offer")))


def _candidates(bought: DataFrame, partners: DataFrame, offers: int) -> DataFrame:
    """Offers that may be among a shopper's best, with the products they have: id, item_id, place, has.

    A shopper who has n products needs no more than the first n + ``offers`` partners
    of each: at most n of them are bought already.  For the same reason no partner
    counts that scores less than the one at that rank of any of their products.  So
    popular products, which are partners of nearly all others, don't make every
    product a candidate for everyone.
    """
    # The scores at ranks 1, 2, 4, 8 and so on stand for the whole list.
    doubled = F.expr("CASE WHEN rank & (rank - 1) = 0 THEN place END")
    lists = partners.groupBy(F.col("item").alias("_item")).agg(
        F.max("rank").alias("partners"), F.sort_array(F.collect_list(doubled), asc=False).alias("steps")).checkpoint()
    packed = partners.groupBy("item", F.expr(f"(rank - 1) div {PARTNERS}").alias("part")).agg(
        F.collect_list(F.struct("rank", "offer", "place")).alias("list")).checkpoint()
    needs = bought.groupBy(F.col("id").alias("_id")).agg((F.count(F.lit(1)) + offers).alias("need")).checkpoint()
    owned = skew_safe_join(bought, needs, "id", "_id").drop("_id")
    owned = skew_safe_join(owned, lists, "item", "_item", key_source=bought)
    # The first of these ranks that is not before ``need``; NULL if the list is shorter.
    floor = F.get("steps", F.length(F.bin(F.col("need") - 1)))
    owned = owned.select("id", "item", "need", "partners", floor.alias("floor")).checkpoint()
    floors = owned.groupBy(F.col("id").alias("_id")).agg(F.coalesce(F.max("floor"), F.lit(-1)).alias("least_place")).checkpoint()
    last = F.expr(f"(least(need, partners) - 1) div {PARTNERS}")
    wanted = skew_safe_join(owned.drop("floor"), floors, "id", "_id").select(
        "id", "item", "need", "least_place", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("part"))
    found = lookup_join(wanted, packed, ["item", "part"]).select("id", "need", "least_place", F.inline("list"))
    found = found.filter("rank <= need AND place >= least_place")
    return found.select("id", F.col("offer").alias("item_id"), "place", F.lit(False).alias("has")).unionByName(
        owned.select("id", F.col("item").alias("item_id"), F.lit(-1).cast("bigint").alias("place"), F.lit(True).alias("has")))


def shopper_offers(
    sales: DataFrame, shoppers: DataFrame, date_dim: DataFrame, products: DataFrame,
    offers: int = OFFERS, least: int = LEAST_TICKETS,
) -> DataFrame:
    """For every shopper the products, never bought, with the highest lift to one they did buy.

    Candidates and bought products meet in one aggregation by shopper and product,
    so no second join has to remove what a shopper already has.
    """
    partners = _partners(products_bought_together(sales, shoppers, date_dim, products, least)).checkpoint()
    bought = dated_fact(sales, date_dim, products, ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk"])
    bought = bought.select(F.col("ss_customer_sk").alias("id"), F.col("ss_item_sk").alias("item")).distinct()
    bought = lookup_join(bought, shoppers.select(F.col("c_customer_sk").alias("id")), "id", "left_semi").checkpoint()
    best = _candidates(bought, partners, offers).groupBy("id", "item_id").agg(
        F.max("place").alias("place"), F.max("has").alias("has")).filter("NOT has")
    order = Window.partitionBy("id").orderBy(F.desc("place"), "item_id")
    best = best.withColumn("offer_no", F.row_number().over(order)).filter(F.col("offer_no") <= offers)
    return lookup_join(best, partners.select("place", "lift").distinct(), "place").select("id", "offer_no", "item_id", "lift")


def shopper_rfm_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return shopper_rfm_scores(*star(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return products_bought_together(*star(spark, folder))


def shopper_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return shopper_retention(*star(spark, folder))


def shopper_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    tune(spark)
    return shopper_offers(*star(spark, folder))


# -- SQL stating the results (DuckDB dialect) ----------------------------------------
SHOPPER_RFM_SCORES_SQL = f"""
WITH p AS (
  SELECT id, customer_id, MAX(date) AS last_date, COUNT(DISTINCT ticket_no) AS tickets, CAST(SUM(price) AS DECIMAL(17,2)) AS total_price
  FROM ({MART_SQL}) GROUP BY id, customer_id)
SELECT *, 1 + 5 * (RANK() OVER (ORDER BY last_date) - 1) // COUNT(*) OVER () AS recency_score,
  1 + 5 * (RANK() OVER (ORDER BY tickets) - 1) // COUNT(*) OVER () AS frequency_score,
  1 + 5 * (RANK() OVER (ORDER BY total_price NULLS FIRST) - 1) // COUNT(*) OVER () AS monetary_score
FROM p
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT ticket_no, item_id FROM ({MART_SQL})),
n AS (SELECT item_id, COUNT(*) AS n FROM l GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS tickets_both, any_value(x.n) AS tickets_a, any_value(y.n) AS tickets_b,
       COUNT(*) * (SELECT COUNT(DISTINCT ticket_no) FROM l)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM l a JOIN l b ON a.ticket_no = b.ticket_no AND a.item_id < b.item_id JOIN n x ON x.item_id = a.item_id JOIN n y ON y.item_id = b.item_id
GROUP BY a.item_id, b.item_id HAVING COUNT(*) >= 10
"""
SHOPPER_RETENTION_SQL = f"""
WITH m AS (SELECT id, date_trunc('month', date)::DATE AS month, price FROM ({MART_SQL})),
c AS (SELECT id, MIN(month) AS cohort_month FROM m GROUP BY id),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       COUNT(DISTINCT id) AS active_shoppers, COUNT(DISTINCT id) / any_value(cohort_size) AS retention,
       CAST(SUM(price) AS DECIMAL(17,2)) AS total_price
FROM m JOIN c USING (id) JOIN n USING (cohort_month) GROUP BY ALL
"""
# Quotients of the sizes that tests use differ in double precision whenever they differ at all.
SHOPPER_OFFERS_SQL = f"""
WITH p AS ({PRODUCTS_BOUGHT_TOGETHER_SQL}),
d AS (SELECT item_a AS item, item_b AS offer, tickets_both / (tickets_a * tickets_b) AS q, lift FROM p
      UNION ALL SELECT item_b, item_a, tickets_both / (tickets_a * tickets_b), lift FROM p),
h AS (SELECT DISTINCT id, item_id FROM ({MART_SQL})),
b AS (SELECT id, offer, MAX(q) AS q, arg_max(lift, q) AS lift FROM h JOIN d ON h.item_id = d.item
      WHERE (id, offer) NOT IN (SELECT (id, item_id) FROM h) GROUP BY id, offer)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY q DESC, offer)::INT AS offer_no, offer AS item_id, lift
FROM b QUALIFY offer_no <= {OFFERS}
"""
