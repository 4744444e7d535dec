"""Hand-worked answers for the sales questions: names, dependence on the hour, history, subtotals, reconciling."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import handover_lines, lines, many_files, purchases
from tillroll.operators import handover, hourly, stores
from tillroll.plans.reports import revenue_history_table
from tillroll.sources.handover import parse_store_revenue
from tillroll.sources.lines import purchases_from_lines


def _sale(time="9:00", place="Alder", price=1.0, date="2024-01-02", kind="Toys", payment="Cash"):
    return (date, time, place, kind, price, payment)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_spellings_of_one_store_get_its_most_common_clean_name(spark):
    # Made-up spellings: case, quotes, padding, decomposed form, and a store that only looks alike.
    names = ["Größe", "Größe", "GRÖSSE", ' "Gro\u0308ße" ', "Grosse", "b", "B", "", '"', None]
    table = purchases(spark, [_sale(place=name) for name in names])
    found = {r["raw_place"]: (r["store"], r["rows"]) for r in stores.store_name_mapping(table).collect()}
    assert found == {
        "Größe": ("Größe", 2),
        "GRÖSSE": ("Größe", 1),
        ' "Gro\u0308ße" ': ("Größe", 1),
        "Grosse": ("Grosse", 1),
        "b": ("B", 1),
        "B": ("B", 1),
        "": ("", 1),
        '"': ("", 1),
    }


def test_hour_dependence_of_two_hours(spark):
    # Means 2 and 6 around 4: 16 between the hours, 4 within them; F = 16 / (4 / 2).
    rows = [_sale("9:00", price=1.0), _sale("09:30:15", price=3.0), _sale("10:00", price=5.0), _sale("10:59", price=7.0)]
    left_out = [_sale("25:00", price=9.0), _sale("bad", price=9.0), _sale(None, price=9.0), _sale(price=None)]
    row = hourly.price_hour_dependence(purchases(spark, rows + left_out)).first()
    assert tuple(row) == (4, 2, 2.0, 6.0, pytest.approx(0.8), pytest.approx(8.0))


def test_hour_dependence_is_undefined_without_variance(spark):
    same = [_sale(f"{hour}:00", price=0.1) for hour in (9, 9, 9, 10, 10, 10, 10)]
    assert tuple(hourly.price_hour_dependence(purchases(spark, same)).first()) == (7, 2, 0.1, 0.1, None, None)
    assert tuple(hourly.price_hour_dependence(purchases(spark, [])).first()) == (0, 0, None, None, None, None)


def test_history_keeps_what_was_known_on_each_day(spark, workdir):
    sale = "{}\t09:00\tAlder\tToys\t{}\tCash"
    files = {
        "a": (dt.datetime(2024, 1, 2, 20), [sale.format("2024-01-02", "1.50"), sale.format("02.01.2024", "2"), "bad"]),
        "b": (dt.datetime(2024, 1, 9, 20), [sale.format("2024-01-02", "-1"), sale.format("2024-02-31", "5")]),
    }
    found = revenue_history_table(many_files(spark, files), f"{workdir}/history").orderBy("received_date").collect()
    day = dt.date(2024, 1, 2)
    assert [tuple(r) for r in found] == [
        ("Alder", day, day, 2, 3.5, 2, 3.5),
        ("Alder", day, dt.date(2024, 1, 9), 1, -1.0, 3, 2.5),
    ]


def test_subtotals_are_told_from_missing_values(spark):
    table = purchases(spark, [_sale(price=1.0), _sale(price=2.0, kind=None), _sale(price=None, date="31.02.2024")])
    found = sorted((tuple(r) for r in stores.sales_cube(table).collect()), key=_key)
    january = dt.date(2024, 1, 1)
    assert (january, None, "Cash", False, False, False, 1, 2.0) in found
    assert (january, None, "Cash", False, True, False, 2, 3.0) in found
    assert (None, "Toys", "Cash", False, False, False, 0, None) in found
    assert (None, None, None, True, True, True, 2, 3.0) in found
    # Three combinations; by pairs three, two and two; by single columns two, two and one; the total.
    assert len(found) == len(set(found)) == 3 + (3 + 2 + 2) + (2 + 2 + 1) + 1


def test_reconciling_names_every_kind_of_difference(spark):
    sale = "2024-01-02\t09:00\t{}\tToys\t{}\tCash"
    log = lines(spark, [sale.format(*x) for x in [("A", 1), (" A", 2), ("B", 5), ("C", 1)]] + ["bad"])
    given = handover_lines(spark, {"x": ["A \t3.0", "B\t2"], "y": ["B\t2.5", "D\t1"]})
    revenue = stores.revenue_by_store(purchases_from_lines(log, on_bad="skip"))
    found = handover.reconcile_store_revenue(revenue, parse_store_revenue(given)).orderBy("place").collect()
    assert [tuple(r) for r in found] == [
        ("A", 3.0, 3.0, "equal"),
        ("B", 5.0, 4.5, "different"),
        ("C", 1.0, None, "only_log"),
        ("D", None, 1.0, "only_handover"),
    ]


def test_approximate_ranking_runs_without_python(spark):
    plan = stores.approx_top_stores(purchases(spark, [_sale()]))._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "Python" not in plan
