"""The literal order merge against a loop over its cycles. All orders are made up for the test."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from wharfline.plans.clean import empty_clean
from wharfline.plans.literal_merge import lenient_merge, strict_merge_outcomes
from wharfline.schemas import ORDER


def made_up(seed, customers):
    rnd = random.Random(seed)
    rows = []
    for cycle in range(12):
        at = datetime(2025, 1, 6) + timedelta(minutes=cycle)
        for n in range(rnd.randint(0, 5)):
            key, customer = rnd.choice([None, *range(25)]), rnd.choice([None, *range(customers)])
            rows.append({"order_key": key, "cust_key": customer, "total_price": cycle * 100 + n, "load_ts": at, "load_row_number": n, "load_file_name": f"order/{cycle}.csv"})
    return rows


def newest(rows, key):
    best = {}
    for row in sorted(rows, key=lambda r: (r["load_ts"], r["load_row_number"])):
        best[row[key]] = row
    return list(best.values())


def by_cycle(rows):
    return [[r for r in rows if r["load_ts"] == at] for at in sorted({r["load_ts"] for r in rows})]


def lenient_loop(rows):
    clean = []
    for cycle in by_cycle(rows):
        source = newest(cycle, "order_key")
        known = {r["cust_key"] for r in clean} - {None}
        for update in newest([r for r in source if r["cust_key"] in known], "cust_key"):
            clean = [r | update | {"order_key": r["order_key"]} if r["cust_key"] == update["cust_key"] else r for r in clean]
        fresh = sorted((r for r in source if r["cust_key"] not in known), key=lambda r: (r["order_key"] is None, r["order_key"], r["load_row_number"]))
        clean += [r | {"o_id": len(clean) + k} for k, r in enumerate(fresh, 1)]
    return clean


def strict_loop(rows):
    known, waiting, out = set(), [], []
    for cycle in by_cycle(rows):
        waiting += cycle
        source = [r["cust_key"] for r in newest(waiting, "order_key") if r["cust_key"] is not None]
        conflicts = {c for c in source if source.count(c) > 1} & known
        out.append((cycle[0]["load_ts"], "FAILED" if conflicts else "SUCCEEDED", len(waiting), len(conflicts)))
        if not conflicts:
            known |= set(source)
            waiting = []
    return out


@pytest.mark.parametrize(("seed", "customers"), [(1, 6), (2, 40), (3, 3)])
def test_merges_equal_a_loop_over_cycles(spark, seed, customers):
    rows = made_up(seed, customers)
    schema = empty_clean(spark, ORDER).drop("o_id").schema
    raw = spark.createDataFrame([[Decimal(r[c]) if c == "total_price" else r.get(c) for c in schema.names] for r in rows], schema)
    columns = ["o_id", "order_key", "cust_key", "total_price", "load_ts", "load_row_number"]
    got = sorted(tuple(int(v) if c == "total_price" else v for c, v in zip(columns, r, strict=True)) for r in lenient_merge(raw).select(*columns).collect())
    assert got == sorted(tuple(r[c] for c in columns) for r in lenient_loop(rows))
    assert sorted(map(tuple, strict_merge_outcomes(raw).collect())) == strict_loop(rows)
