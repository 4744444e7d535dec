"""Nightly editions, corrected files, store scorecards and price drivers on small hand-made logs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.helpers import many_files, purchases, read_parts
from tillroll.operators.drivers import price_drivers
from tillroll.operators.scorecard import store_scorecard
from tillroll.plans import corrections, editions
from tillroll.sinks.ledger import LedgerTable

SALE = "2024-01-02\t{}\t{}\tToys\t{}\tCash"
NIGHT = dt.datetime(2024, 1, 2, 20)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_later_files_and_reruns_change_no_earlier_edition(spark, workdir):
    root = f"{workdir}/editions"
    first = {"a": (NIGHT, [SALE.format("9:00", "Alder", "1.50"), SALE.format("9:30", " Birch", "2.5"), "bad"])}
    later = first | {
        "b": (NIGHT + dt.timedelta(days=1), [SALE.format("10:00", "Alder", "1")]),
        # Received on a day whose edition is out: it counts from the next one on.
        "late": (NIGHT, [SALE.format("9:00", "Cedar", "8")]),
    }
    day, next_day = NIGHT.date(), NIGHT.date() + dt.timedelta(days=1)
    one = [(day, "hourly_average", 9, None, 2.0), (day, "top_stores", 1, "Birch", 2.5), (day, "top_stores", 2, "Alder", 1.5)]
    two = [
        (next_day, "hourly_average", 9, None, 4.0),
        (next_day, "hourly_average", 10, None, 1.0),
        (next_day, "top_stores", 1, "Cedar", 8.0),
        (next_day, "top_stores", 2, "Alder", 2.5),
        (next_day, "top_stores", 3, "Birch", 2.5),
    ]
    assert _rows(editions.nightly_sales_reports(many_files(spark, first), root)) == sorted(one, key=repr)
    for _ in range(2):
        assert _rows(editions.nightly_sales_reports(many_files(spark, later), root)) == sorted(one + two, key=repr)
    table = LedgerTable(spark, root)
    hours, tops = ([line for part in read_parts(table.part_paths(kind)[0]) for line in part] for kind in ("hourly_average", "top_stores"))
    assert hours == ["Stunde: 9\t2.00"] and tops == ["Birch\t2.50", "Alder\t1.50"]


def test_many_nights_take_no_more_jobs_than_one_and_give_the_same_editions(spark, workdir):
    """Nights loaded together against nights loaded one by one; some have no good line or no sale of a known store."""
    sales = [["bad"], [SALE.format("9:00", "Alder", "4"), SALE.format("11:00", "Cedar", "9")], [SALE.format("10:00", "Birch", "7")], ["bad"], [SALE.format("9:00", "Alder", "4")]]
    nights = {f"{i}": (NIGHT + dt.timedelta(days=2 * i), texts) for i, texts in enumerate(sales)}

    def load(files, root):
        spark.sparkContext.setJobGroup(root, root)
        found = _rows(editions.nightly_sales_reports(many_files(spark, files), root))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found, jobs

    for i in range(1, len(nights) + 1):
        one_by_one = _rows(editions.nightly_sales_reports(many_files(spark, dict(list(nights.items())[:i])), f"{workdir}/single"))
    _, few = load(dict(list(nights.items())[1:2]), f"{workdir}/one")
    together, many = load(nights, f"{workdir}/all")
    assert together == one_by_one and len({r[0] for r in together}) == 4
    assert many <= few + 5
    texts = [[[line for part in read_parts(path) for line in part] for path in LedgerTable(spark, f"{workdir}/{name}").part_paths("hourly_average")] for name in ("single", "all")]
    assert texts[0] == texts[1] and texts[0][-1] == ["Stunde: 9\t4.00", "Stunde: 10\t7.00", "Stunde: 11\t9.00"]


def test_no_files_give_no_edition(spark, workdir):
    assert editions.nightly_sales_reports(many_files(spark, {"a": (NIGHT, ["x"])}).limit(0), f"{workdir}/none").count() == 0


def test_corrected_files_leave_what_a_fresh_load_would(spark, workdir):
    root = f"{workdir}/versions"
    old = many_files(spark, {
        "a": (NIGHT, [SALE.format("9:00", "Alder", "0.1"), SALE.format("9:00", "Birch", "0.2"), "bad", "worse"]),
        "b": (NIGHT, [SALE.format("9:00", "Alder", "0.3")]),
    })
    new = many_files(spark, {"a": (NIGHT + dt.timedelta(days=30), [SALE.format("9:00", "Alder", "0.7"), "bad"])})
    assert _rows(corrections.replace_corrected_files(old, root)) == [("Alder", 2, 0.4), ("Birch", 1, 0.2)]
    for lines in (old.union(new), old.union(new), old):
        assert _rows(corrections.replace_corrected_files(lines, root)) == [("Alder", 2, 1.0)]
    table = LedgerTable(spark, root)
    assert sorted(r["price"] for r in corrections.read_purchases(table).collect()) == [0.3, 0.7]
    assert [r["line"] for r in corrections.read_quarantine(table).collect()] == ["bad"]
    together = corrections.replace_corrected_files(old.union(new), f"{workdir}/together")
    assert _rows(together) == [("Alder", 2, 1.0)]


def test_scorecard_ties_and_missing_values(spark):
    rows = [
        ("d", "10:00", "B", "Toys", 2.0, "Cash"), ("d", "9:00", " B", "Books", 2.0, "Cash"), ("d", "bad", "B", None, -1.005, "Cash"),
        ("d", None, "A", None, 2.99, "Cash"), ("d", "9:00", None, "Toys", 5.0, "Cash"), ("d", "9:00", "A", "Toys", None, "Cash"),
    ]
    found = [tuple(map(str, r)) for r in store_scorecard(purchases(spark, rows)).orderBy("rank").collect()]
    assert found == [("A", "1", "2.99", "1", "0.00", "None", "None"), ("B", "2", "2.99", "3", "-1.01", "9", "Books")]


def _shares(rows, columns):
    """Share explained by the columns, by least squares over indicator columns."""
    price = np.array([r[4] for r in rows])
    held = [[(r[1].split(":")[0].lstrip("0"), "NULL" if r[2] is None else r[2].strip(), r[3], r[5])[c] for r in rows] for c in columns]
    design = np.column_stack([np.ones(len(rows)), *[[float(v == x) for v in values] for values in held for x in set(values)]])
    error = price - design @ np.linalg.lstsq(design, price, rcond=None)[0]
    return 1 - (error @ error) / ((price - price.mean()) @ (price - price.mean()))


def test_price_drivers_match_least_squares(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        hour, place = rng.choice([9, 10, 17]), rng.choice(["A", "B ", "C", "", None, "D", "E"])
        kind, payment = rng.choice(["Toys", "Books", None]), rng.choice(["Cash", None]) if hour > 9 else "Cash"
        rows.append(("d", f"{hour}:00", place, kind, 5.0 * hour + 3 * len(place or "xx") + (kind == "Toys") + rng.random() * 20, payment))
    rows += [("d", "09:30", "only", "rare", 900.0, "once")]
    found = {r["attribute"]: r for r in price_drivers(purchases(spark, rows + [("d", "bad", "A", "x", 1.0, "y")])).collect()}
    for i, name in enumerate(["hour", "place", "type", "payment_type"]):
        assert found[name]["share_alone"] == pytest.approx(_shares(rows, [i]), abs=1e-9)
        added = _shares(rows, range(4)) - _shares(rows, [c for c in range(4) if c != i])
        assert found[name]["share_added"] == pytest.approx(added, abs=1e-9)
    assert [found[n]["values"] for n in ("hour", "place", "type", "payment_type")] == [3, 8, 4, 3]


def test_price_drivers_without_variance(spark):
    same = [("d", "9:00", place, "t", 0.1, "p") for place in "ABC"]
    assert [tuple(r)[1:] for r in price_drivers(purchases(spark, same)).collect()] == [(1, None, None), (3, None, None), (1, None, None), (1, None, None)]
    assert [tuple(r)[1:] for r in price_drivers(purchases(spark, [])).collect()] == [(0, None, None)] * 4
