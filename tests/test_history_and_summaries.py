"""Repaired lines, customers by period, similar names and shop visits against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import fixtures
import oracle
from starmart import jobs
from starmart.plans import history, similar_names
from starmart.plans.cleaning import clean_order_lines
from starmart.schema import STAGING_COLUMNS, STAGING_SCHEMA
from starmart.sources.store import TableStore
from starmart.streaming import visits


def line(row_id, **changed):
    """A made-up order line."""
    return tuple((dict(zip(STAGING_COLUMNS, fixtures.staging_rows()[0])) | {"row_id": row_id} | changed).values())


def test_repaired_lines_by_hand(spark):
    day = lambda d: dt.date(2020, 1, d) if d else None
    rows = [
        line(1, customer_id="X", customer_name="Old", segment="A", order_date=day(3)),
        line(2, customer_id="X", customer_name=None, segment="B", order_date=day(5), postal_code=""),
        line(3, customer_id="X", customer_name="New", segment=None, order_date=day(3)),
        line(4, customer_id="X", customer_name="Never", segment="C", order_date=None),
        line(5, customer_id="Y", customer_name="Y", postal_code=""), line(6, customer_id="Z", customer_name="Z"),
        line(7, customer_id="Z", customer_name="Z", quantity=8), line(7, customer_id="Z", customer_name="Z", quantity=9), line(None),
    ]
    cleaned = clean_order_lines(spark.createDataFrame(rows, STAGING_SCHEMA))
    got = {r["row_id"]: (r["customer_name"], r["segment"], r["postal_code"], r["status"]) for r in history.repaired_lines(cleaned).collect()}
    conflict = lambda code: ("New", "B", code, "customer_conflict")
    assert got == {1: conflict("97201"), 2: conflict(None), 3: conflict("97201"), 4: conflict("97201"), 5: ("Y", "Consumer", None, "empty_postal_code")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_and_repaired_lines_are_all_kept(spark, sf001, folder):
    data = sf001.replace("sf0.01", folder)
    cleaned = jobs.warehouse(spark, data).cleaned
    whole = cleaned.where("status = 'kept'").unionByName(history.repaired_lines(cleaned)).select(*STAGING_COLUMNS)
    assert {r["status"] for r in clean_order_lines(whole).select("status").distinct().collect()} == {"kept"}


def test_current_versions_are_the_merged_lines(spark, sf001):
    current = jobs.order_line_history(spark, sf001).where("valid_to IS NULL").select(*STAGING_COLUMNS)
    assert not oracle.diff(current.collect(), jobs.apply_line_changes(spark, sf001).collect())


def test_customers_of_every_period_are_close(spark, sf001):
    months = defaultdict(set)
    for r in jobs.warehouse(spark, sf001).fact.select(F.trunc("order_date", "month").alias("m"), "customer_id").distinct().collect():
        if r["m"]:
            months[r["m"]] |= {r["customer_id"]} - {None}
    got = {(r["first_month"], r["last_month"]): r["approx_customers"] for r in jobs.approx_customers_by_period(spark, sf001).collect()}
    order = sorted(months)
    assert len(got) == len(order) * (len(order) + 1) // 2
    for k, first in enumerate(order):
        seen = set()
        for last in order[k:]:
            seen |= months[last]
            assert abs(got[first, last] - len(seen)) <= 0.05 * len(seen)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng, names = random.Random(4), ["Ann Lee", "ann  lee ", "Ánn Lee", "Ánn Lee", "", " ", "a", "B", None]
    for length in (3, 9, 37, 38, 39, 40, 41, 42, 43, 44, 90):
        for _ in range(4):
            base = "".join(rng.choices("abc d", k=length))
            names.append(base)
            for _ in range(3):
                text = list(base)
                for _ in range(rng.randrange(1, 4)):
                    at = rng.randrange(len(text) + 1)
                    text[at : at + rng.randrange(2)] = rng.choices("abcé", k=rng.randrange(2))
                names.append("".join(text))
    rows = [line(k, customer_id=f"C{k % 170}", customer_name=name, city=rng.choice("PQ"), state=rng.choice(["S", "S", None])) for k, name in enumerate(names * 2)]
    found, spelled, places = {}, defaultdict(set), defaultdict(set)
    for values in rows:
        r = dict(zip(STAGING_COLUMNS, values))
        if r["customer_name"] is not None:
            spelled[r["customer_id"]].add(r["customer_name"])
        if r["state"]:
            places[r["customer_id"]].add((r["city"], r["state"]))
    for a, b in combinations(sorted(spelled), 2):
        if places[a] & places[b] and not spelled[a] & spelled[b]:
            distance = min(edits(similar_names.compared_form(x), similar_names.compared_form(y)) for x in spelled[a] for y in spelled[b])
            if distance <= 2:
                found[a, b] = distance
    got = similar_names.similar_customer_names(spark.createDataFrame(rows * 2, STAGING_SCHEMA)).collect()
    assert len(found) > 50 and {(r[0], r[1]): r[2] for r in got} == found and len(got) == len(found)


def plain_visits(events):
    out, by_user = [], defaultdict(list)
    for e in set(events):
        if e[1] and e[2] is not None:
            by_user[e[2]].append(e)
    for user, own in by_user.items():
        own.sort(key=lambda e: e[1])
        groups = [[own[0]]]
        for e in own[1:]:
            if e[1] - groups[-1][-1][1] < dt.timedelta(minutes=30):
                groups[-1].append(e)
            else:
                groups.append([e])
        for g in groups:
            bought = [e[4] for e in g if e[3] == "purchase"]
            values = [v for v in bought if v is not None]
            out.append((user, g[0][1], g[-1][1], len(g), len(bought), sum(values) if values else None))
    return out


def test_visits_do_not_depend_on_batches(spark, scratch):
    rng, start = random.Random(8), dt.datetime(2024, 3, 31, 0, 10)
    times = [start + dt.timedelta(minutes=m) for m in sorted(rng.choices(range(4000), k=900))]
    events = [(k, t, rng.choice([1, 1, 2, 3, None]), rng.choice(["purchase", "view", None]), rng.choice([None, 1.0, 2.5]), "{}") for k, t in enumerate(times)]
    events += [events[k] for k in range(0, 900, 7)] + [(-1, None, 1, "view", None, None)]
    events.sort(key=lambda e: (e[1] is not None, e[1] or start))
    edges = [0, 130, 131, 400, 402, 800, len(events)]
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        spark.createDataFrame(events[a:b], visits.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if k in (1, 3, 5):  # stops in between; some runs find two new files
            stream = spark.readStream.schema(visits.EVENT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
            got = visits.visits_stream_to_end(stream, TableStore(spark, f"{scratch}/tables"), f"{scratch}/progress").collect()
    assert not oracle.diff(got, plain_visits(events))
