"""Shopper scores, retention, product pairs and offers against plain Python on made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from cairn.operators.prefix import values_at
from cairn.plans import campaigns
from cairn.plans.campaigns import (
    _exact_order, products_bought_together, shopper_offers, shopper_retention, shopper_rfm_scores,
)
from helpers import rows
from test_retail import DATES, PRODUCTS, SALES, SHOPPERS


@pytest.fixture(scope="module")
def sales():
    """(ticket, day, item, customer, price): customer 1 holds a third, some keys are unknown or null."""
    rng, lines = random.Random(11), []
    for ticket in range(300):
        customer, day = rng.choice([1, 1, *range(2, 40), None]), rng.choice([1, 2, 3, 4, None])
        for _ in range(rng.randrange(1, 9)):
            lines.append((ticket, day, rng.choice([1, 2, 3, *range(4, 30)]), customer,
                          None if customer == 7 else Decimal(rng.randrange(-50, 500)) / 100))
    return [*lines, *lines[:20]]


def star(spark, sales):
    people = [(i, None if i == 3 else f"C{i % 30}", "Ann", None, "Y") for i in range(1, 36)]
    days = [(k, dt.date(2000, 1, k), 2000, 1, k, "x", "q") for k in (1, 2, 3)]
    items = [(i, "I", None, None, "tea", "Drinks", None, None) for i in range(1, 28)]
    lines = [(t, d, 0, i, c, 1, 1, p) for t, d, i, c, p in sales]
    return [spark.createDataFrame(*x) for x in ((lines, SALES), (people, SHOPPERS), (days, DATES), (items, PRODUCTS))]


def in_mart(sales):
    return [x for x in sales if x[1] in (1, 2, 3) and x[2] < 28 and x[3] is not None and x[3] < 36]


def test_shopper_scores(spark, sales):
    people = defaultdict(list)
    for ticket, day, _, customer, price in in_mart(sales):
        people[customer].append((day, ticket, price))
    facts = {}
    for c, lines in people.items():
        prices = [p for _, _, p in lines if p is not None]
        facts[c] = (dt.date(2000, 1, max(d for d, _, _ in lines)), len({t for _, t, _ in lines}), sum(prices) if prices else None)
    want = []
    for c, values in facts.items():
        lower = [sum((w[k] is not None, w[k] or 0) < (values[k] is not None, values[k] or 0) if k == 2 else w[k] < values[k]
                     for w in facts.values()) for k in range(3)]
        want.append((c, None if c == 3 else f"C{c % 30}", *values, *(1 + 5 * n // len(facts) for n in lower)))
    got = shopper_rfm_scores(*star(spark, sales))
    assert rows(got) == sorted(want)
    assert shopper_rfm_scores(*star(spark, [(1, None, 1, 1, None)])).count() == 0


def test_products_bought_together(spark, sales):
    tickets = defaultdict(set)
    for ticket, _, item, *_ in in_mart(sales):
        tickets[ticket].add(item)
    single = Counter(i for items in tickets.values() for i in items)
    pairs = Counter(p for items in tickets.values() for p in combinations(sorted(items), 2))
    want = {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items() if n >= 4}
    got = products_bought_together(*star(spark, sales), least=4).collect()
    assert {(r.item_a, r.item_b): (r.tickets_both, r.tickets_a, r.tickets_b) for r in got} == want and len(got) == len(want) > 3
    for r in got:
        assert r.lift == pytest.approx(r.tickets_both * len(tickets) / (r.tickets_a * r.tickets_b))


def test_values_at_positions(spark):
    values = [None, None, 5, 5, 5, -1, 9, 7]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(4)
    order = sorted(values, key=lambda v: (v is not None, v or 0))
    assert values_at(df, "v", range(8)) == order


def test_shopper_retention(spark):
    # (ticket, day, item, customer, price): customers 1 and 2 begin in January, 3 in March.
    sales = [(1, 1, 1, 1, Decimal("2.00")), (2, 2, 1, 1, Decimal("1.00")), (3, 1, 2, 2, None), (3, 1, 2, 2, None), (4, 3, 1, 1, Decimal("5.00")),
             (4, 3, 1, 1, Decimal("5.00")), (5, 3, 1, 3, None), (6, None, 1, 3, Decimal("9.00")), (7, 1, 1, 99, Decimal("9.00"))]
    lines, people, _, items = star(spark, sales)
    days = spark.createDataFrame([(k, d, 2000, 1, 1, "x", "q") for k, d in (
        (1, dt.date(1999, 12, 31)), (2, dt.date(1999, 12, 1)), (3, dt.date(2000, 2, 1)))], DATES)
    december, february = dt.date(1999, 12, 1), dt.date(2000, 2, 1)
    assert rows(shopper_retention(lines, people, days, items)) == [
        (december, 0, 2, 2, 1.0, Decimal("3.00")), (december, 2, 2, 1, 0.5, Decimal("10.00")), (february, 0, 1, 1, 1.0, None)]


def test_shopper_offers(spark, sales):
    tickets, owned = defaultdict(set), defaultdict(set)
    for ticket, _, item, customer, _ in in_mart(sales):
        tickets[ticket].add(item)
        owned[customer].add(item)
    single = Counter(i for items in tickets.values() for i in items)
    pairs = Counter(p for items in tickets.values() for p in combinations(sorted(items), 2))
    lifts = defaultdict(dict)
    for (a, b), n in pairs.items():
        if n >= 4:
            lifts[a][b] = lifts[b][a] = Fraction(n * len(tickets), single[a] * single[b])
    want = []
    for customer, items in owned.items():
        best = {}
        for item in items:
            for other, lift in lifts[item].items():
                if other not in items:
                    best[other] = max(lift, best.get(other, 0))
        for k, (item, lift) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:3], 1):
            want.append((customer, k, item, pytest.approx(float(lift))))
    got = shopper_offers(*star(spark, sales), offers=3, least=4)
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[:3])


def test_lifts_are_ordered_exactly(spark):
    # Equal and nearly equal quotients of very common products.
    counts = [(1, 999_999_937, 999_999_929), (1, 999_999_937, 999_999_930), (2, 6, 7), (1, 3, 7), (5, 5, 5), (999, 999_999_937, 999)]
    pairs = spark.createDataFrame(counts, "tickets_both bigint, tickets_a bigint, tickets_b bigint")
    got = {tuple(r)[:3]: (r._high, r._low) for r in _exact_order(pairs).collect()}
    for x, y in combinations(counts, 2):
        p, q = Fraction(x[0], x[1] * x[2]), Fraction(y[0], y[1] * y[2])
        assert (got[x] < got[y], got[x] == got[y]) == (p < q, p == q)


def test_popular_products_make_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(campaigns, "PARTNERS", 4)
    # Made up: everyone has product 0, which is a partner of 500 others.
    partners = spark.createDataFrame([(0, r, r, 1000 - r) for r in range(1, 501)] + [(r, 1, 0, 1000 - r) for r in range(1, 501)],
                                     "item bigint, rank int, offer bigint, place bigint")
    bought = spark.createDataFrame([(c, i) for c in range(60) for i in (0, c + 1)], "id bigint, item bigint")
    found = campaigns._candidates(bought, partners, 5).collect()
    assert len(found) <= 60 * (2 + 2 * (2 + 5))
    for c in range(60):
        offered = {r.item_id for r in found if r.id == c and not r.has} - {0, c + 1}
        assert offered >= set([i for i in range(1, 8) if i != c + 1][:5])


def test_pairs_are_counted_by_many_tasks(spark, sales, monkeypatch):
    want = rows(products_bought_together(*star(spark, sales), least=4))
    monkeypatch.setattr(campaigns, "PAIRS_PER_TASK", 100)
    got = products_bought_together(*star(spark, sales), least=4)
    assert got.rdd.getNumPartitions() > 8 and rows(got) == want
