"""Tables in buckets need no shuffle by order, and linked customers equal a search from account to account."""

from __future__ import annotations

import random
import uuid

import pytest

from dropmart.operators import links, marts
from dropmart.operators.financials import order_financials
from dropmart.operators.normalize import normalize
from dropmart.plans.buckets import store_in_buckets
from dropmart.sources.tables import Tables
from edge_export import edge_export, rows_of


def test_bucketed_tables_are_joined_without_a_shuffle(spark, scratch):
    found = normalize(edge_export(spark))
    plain = Tables(**{name: found[name] for name in ("orders", "order_item", "store", "item")})
    stored = store_in_buckets(spark, plain, scratch, buckets=4, prefix=f"t{uuid.uuid4().hex[:8]}_")
    assert rows_of(marts.mart_orders(stored)) == rows_of(marts.mart_orders(plain))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.orders.join(order_financials(stored.orders, stored.order_item), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def reached_groups(rows):
    """The groups of users that share phone digits, by walking from user to user."""
    digits = [(user, "".join(c for c in phone or "" if c in "0123456789")) for user, phone in rows if user is not None]
    users_of, phones_of = {}, {}
    for user, phone in digits:
        if phone:
            users_of.setdefault(phone, set()).add(user)
            phones_of.setdefault(user, set()).add(phone)
    want, seen = set(), set()
    for start in sorted(phones_of):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            near = {user for phone in phones_of[todo.pop()] for user in users_of[phone]} - group
            group |= near
            todo += near
        seen |= group
        if len(group) > 1:
            want |= {(user, start, len(group)) for user in group}
    return want


@pytest.mark.parametrize("seed", [1, 2])
def test_linked_customers_equal_a_walk(spark, seed):
    rng = random.Random(seed)
    chain = [(1000 + i, f"+7 {i + step:07d}") for i in rng.sample(range(60), 60) for step in (0, 1)]
    others = [(rng.randrange(300), f"({rng.randrange(250):04d}) 55-{rng.randrange(2)}") for _ in range(250)]
    rows = chain + others + [(1, None), (2, None), (3, "none"), (4, ""), (None, "+7 0000001"), others[0]]
    found = links.linked_customers(spark.createDataFrame(rows, "user_id long, user_phone string")).collect()
    assert sorted(map(tuple, found)) == sorted(reached_groups(rows))


def test_nobody_is_linked_in_an_empty_table(spark):
    assert links.linked_customers(spark.createDataFrame([], "user_id long, user_phone string")).count() == 0
