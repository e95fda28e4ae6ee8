"""The repurchase model against its months by hand and on customers with known habits; all purchases are made up for the test."""

from __future__ import annotations

import math
import random

from tidewater.jobs import retail
from tidewater.plans.retail_model import customer_months, repurchase_model
from tidewater.sources.tables import read_table

SCHEMA = "customer_reference_id long, item_purchased string, purchase_amount_usd double, date_purchase string"


def bought(customer: int | None, month: int | None, amount: float | None = 10.0) -> tuple:
    return customer, "Hat", amount, None if month is None else f"15-{month % 12 + 1:02d}-{2020 + month // 12}"


def test_customer_months_equal_those_by_hand(spark):
    sales = {1: [0, 0, 3], 2: [4], 3: [2, 5]}
    rows = [bought(c, m) for c, months in sales.items() for m in months] + [bought(None, 1), bought(1, None), bought(2, 4, None)]
    sales[2].append(4)
    want = set()
    for customer, months in sales.items():
        for at in range(min(months), 6):
            past = [m for m in months if m <= at]
            want.add((customer, at - max(past), at - min(months) + 1, len(set(past)) / (at - min(months) + 1),
                      sum(m > at - 3 for m in past), round(math.log1p(len(past)), 9), None if at == 5 else float(at + 1 in months)))
    got = customer_months(spark.createDataFrame(rows, SCHEMA)).drop("month", "log_spend").collect()
    assert {(*r[:5], round(r[5], 9), r[6]) for r in got} == want and len(got) == len(want)


def test_habits_are_learnt(spark):
    draw = random.Random(5)
    habit = {c: (0.05, 0.5, 0.95)[c % 3] for c in range(300)}
    rows = [bought(c, m) for c, often in habit.items() for m in range(24) if m == 0 or draw.random() < often]
    chance = {r[0]: r.probability for r in repurchase_model(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert chance.keys() == habit.keys()
    for often in set(habit.values()):
        assert abs(sum(chance[c] for c in habit if habit[c] == often) / 100 - often) < 0.1


def test_little_history(spark):
    chances = lambda rows: {r[0]: r.probability for r in repurchase_model(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert chances([]) == {}
    assert chances([bought(1, 3), bought(2, 3)]) == {1: None, 2: None}
    assert chances([bought(1, 3), bought(1, 4), bought(2, 4)]) == {1: 1.0, 2: 1.0}


def test_every_dated_customer_gets_a_chance(spark, sf001):
    got = retail.retail_repurchase_model(spark, sf001).collect()
    assert len(got) == read_table(spark, sf001, "fashion_purchases").select("customer_reference_id").distinct().count()
    assert all(0 <= r.probability <= 1 for r in got)
