"""What purchases tell about single stores, each against a plain calculation on invented rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import many_files, purchases
from tillroll.operators import daily, gaps, leaders, outliers, refunds, resends, sampling, spelling

PAD = "".join(map(chr, range(33)))
ODD = [
    ("2026-02-30", "9:00", "A", "x", 1.0, None),
    ("2026-01-01", "24:00", "A", "x", -1.0, None),
    ("2026-01-01", None, "A", None, 2.0, None),
    ("2026-01-01", "9:00", None, None, 2.0, None),
    ("2026-01-01", "9:00", "A", None, None, "Cash"),
    ("2026-01-01", "9:00", "A", None, 0.0, "Cash"),
]


def invented(rng, rows, prices, days=4, stores=("A", " A\x01", "a", "", "B")):
    """Purchases of a few stores; dates and times come in every accepted form."""
    out = list(ODD)
    for _ in range(rows):
        day = dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(days))
        hour, minute = rng.randrange(24), rng.randrange(3)
        time = rng.choice([f"{hour}:{minute:02}", f"{hour:02}:{minute:02}", f"{hour:02}:{minute:02}:30"])
        out.append((rng.choice([day.isoformat(), day.strftime("%d.%m.%Y")]), time, rng.choice(stores), "x", rng.choice(prices), rng.choice(["Cash", "Card", None])))
    return out + out[10:20]


def day_of(text):
    for form in ("%Y-%m-%d", "%d.%m.%Y"):
        try:
            return dt.datetime.strptime(text, form)
        except ValueError:
            pass


def moment_of(row):
    parts = [int(x) for x in (row[1] or "99").split(":")]
    if day_of(row[0]) is None or parts[0] > 23:
        return None
    return day_of(row[0]) + dt.timedelta(hours=parts[0], minutes=parts[1], seconds=parts[2] if len(parts) > 2 else 0)


def by_store(rows, value):
    found = defaultdict(list)
    for row in rows:
        if row[2] is not None and value(row) is not None:
            found[row[2].strip(PAD)].append(value(row))
    return found


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refunds_cancel_the_latest_open_purchase(spark):
    rows = invented(random.Random(1), 500, [1.0, 1.0, 2.5, -1.0, -2.5])
    wanted = []
    for place, sales in by_store(rows, lambda r: (moment_of(r), -r[4]) if r[4] and moment_of(r) else None).items():
        open_purchases = defaultdict(list)
        for at, price in sorted(sales):
            if price < 0:
                open_purchases[-price].append(at)
            else:
                wanted.append((place, price, at, open_purchases[price].pop() if open_purchases[price] else None))
    assert any(match is None for *_, match in wanted) and any(match for *_, match in wanted)
    assert rows_of(refunds.refund_matches(purchases(spark, rows))) == sorted(wanted, key=repr)


def test_only_sales_of_refunded_amounts_are_put_in_order(spark):
    day, nan = "2026-01-01", float("nan")
    never_refunded = [(day, "9:00", "A", None, float(price), None) for price in range(10, 60)]
    odd = [(day, "9:00", "B", None, 3.0, None), (day, "bad", "B", None, -3.0, None), (day, "9:00", None, None, -10.0, None), (day, "9:00", "A", None, nan, None), (day, "9:00", "A", None, -0.0, None)]
    refunded = [(day, "9:00", " A", None, 5.0, None), (day, "9:30", "A", None, -5.0, None), (day, "9:30", "A", None, -5.0, None)]
    found = refunds.refund_matches(purchases(spark, never_refunded + odd + refunded))
    at = dt.datetime(2026, 1, 1, 9, 30)
    assert rows_of(found) == sorted([("A", 5.0, at, dt.datetime(2026, 1, 1, 9)), ("A", 5.0, at, None)], key=repr)
    ordered = found._jdf.queryExecution().optimizedPlan().collectLeaves().head().rdd().count()
    assert ordered == 4  # the three sales of 5.0 in A, and the purchase in B whose refund has no real time


@pytest.mark.parametrize("hours", [2, 24])
def test_gaps_between_all_neighbouring_sales(spark, hours):
    rows = invented(random.Random(2), 60, [1.0, None], days=12)
    found = by_store(rows, moment_of)
    latest, least = max(map(max, found.values())), dt.timedelta(hours=hours)
    wanted = []
    for place, moments in found.items():
        moments = sorted(moments)
        ends = [*zip(moments, moments[1:]), (moments[-1], None)]
        wanted += [(place, a, b, ((b or latest) - a) // dt.timedelta(minutes=1)) for a, b in ends if (b or latest) - a >= least]
    assert rows_of(gaps.store_sales_gaps(purchases(spark, rows), hours)) == sorted(wanted, key=repr)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_comparing_all_names(spark):
    rng = random.Random(3)
    names = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 6))) for _ in range(40)]
    long = "Central Shopping Mall of the Northern Districts"
    names += [long, long[:-2], "xx" + long, long[:10] + "?" + long[11:] + "!", "abc" + long, long.replace("Mall", "Hall")]
    rows = [("2026-01-01", "9:00", name, None, None, None) for name in names for _ in range(rng.choice([1, 2, 10, 20, 25]))]
    rows += [("2026-01-01", "9:00", " " + long, None, 1.0, None)] * 40 + ODD
    counts = Counter(r[2].strip(PAD) for r in rows if r[2] and r[2].strip(PAD))
    wanted = []
    for name, n in counts.items():
        near = [(edits(name, other), -m, other) for other, m in counts.items() if 10 * n <= m and 0 < edits(name, other) <= 2]
        if near:
            distance, m, other = min(near, key=lambda x: (x[0], x[1], x[2].encode()))
            wanted.append((name, n, other, -m, distance))
    assert len(wanted) > 5
    assert rows_of(spelling.store_typo_groups(purchases(spark, rows))) == sorted(wanted, key=repr)


def test_resent_files_match_comparing_all_files(spark):
    rng = random.Random(4)
    texts = ["", "date\ttime", *[f"line {i}" for i in range(25)]]
    files = {f"f{i}": [rng.choice(texts[: rng.choice([3, 27])]) for _ in range(rng.randrange(1, 12))] for i in range(25)}
    files |= {"again": files["f3"][::-1], "half": files["f4"][: len(files["f4"]) // 2], "more": files["f5"] + ["new"]}
    wanted = []
    for a, b in itertools.permutations(files, 2):
        shared = (Counter(files[a]) & Counter(files[b])).total()
        if 2 * shared > len(files[a]):
            wanted.append((a, b, len(files[a]), shared))
    table = many_files(spark, {name: (dt.datetime(2026, 1, 1), lines) for name, lines in files.items()})
    assert len(wanted) > 10 and rows_of(resends.resent_log_files(table)) == sorted(wanted, key=repr)


def plain_cuts(values, shortest, penalty):
    """All ways to cut a series, exactly."""
    n = len(values)

    def spread(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    def ways(start):
        yield [start]
        for cut in range(start + shortest, n - shortest + 1):
            yield from ([start, *rest] for rest in ways(cut))

    per_cut = penalty * spread(values) / n
    cost = lambda cuts: sum(spread(values[a:b]) for a, b in zip(cuts, [*cuts[1:], n])) + per_cut * (len(cuts) - 1)
    return min(ways(0), key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_cuts_match_trying_all():
    rng = random.Random(5)
    for _ in range(150):
        values = [rng.choice([1, 5]) * rng.choice([1, 1, 2]) for _ in range(rng.randrange(1, 12))]
        values += [9 + rng.randrange(2) for _ in range(rng.randrange(6))]
        for penalty in (Fraction(1, 4), Fraction(2)):
            assert daily.best_cuts(np.array(values, float), 2, float(penalty)) == plain_cuts(values, 2, penalty), values


def test_breaks_of_a_store_that_doubled(spark):
    start = dt.date(2026, 1, 1)
    rows = [((start + dt.timedelta(i)).isoformat(), "bad", place, None, price, None) for i in range(30) for place, price in (("A", 10.0 + i % 2 if i < 12 else 20.0), ("same", 0.1))]
    found = rows_of(daily.store_revenue_breaks(purchases(spark, rows + rows[:1] + ODD[:1])))
    day = lambda i: start + dt.timedelta(i)
    assert [r[:4] for r in found] == [("A", day(0), day(11), 12), ("A", day(12), day(29), 18), ("same", day(0), day(29), 30)]
    assert found[1][4] == 20.0 and found[0][4] == pytest.approx((12 * 10 + 6 + 10) / 12)


def test_forecast_repeats_a_steady_week_and_fills_gaps(spark):
    start = dt.date(2026, 1, 1)
    week = [5.5, 0.1, 7.0, None, 3.0, 1.0, 2.0]
    rows = [((start + dt.timedelta(i)).isoformat(), None, "A", None, week[i % 7], None) for i in range(24)]
    rows += [("23.01.2026", None, "new", None, 4.0, None)]
    found = rows_of(daily.store_revenue_forecast(purchases(spark, rows)))
    assert [r[:2] for r in found] == [(p, start + dt.timedelta(i)) for p in ("A", "new") for i in range(24, 31)]
    assert [r[2] for r in found[:7]] == [week[i % 7] or 0.0 for i in range(24, 31)]
    assert all(0 <= r[2] <= 4 for r in found[7:])


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "purchases.parquet"))
    revenue = {(r["place"], r["day"]): r["revenue"] for r in daily._daily_revenue(table).collect()}
    days = sorted({day for _, day in revenue})[-7:]
    known = purchases(spark, [(str(day), None, place, None, amount, None) for (place, day), amount in revenue.items() if day < days[0]])
    forecast = {(r["place"], r["day"]): r["revenue"] for r in daily.store_revenue_forecast(known).collect()}
    week = dt.timedelta(7)
    own = sum(abs(amount - revenue.get(key, 0)) for key, amount in forecast.items())
    repeated = sum(abs(revenue.get((place, day - week), 0) - revenue.get((place, day), 0)) for place, day in forecast)
    assert own < repeated


def test_outliers_match_sorting_each_store(spark):
    rng = random.Random(6)
    prices = [1.1, 1.2, 1.3, 2.675, 1.7, 0.7, -3.0, 250.0, 1e-5]
    rows = invented(rng, 200, prices) + [("d", "t", "flat", None, p, None) for p in (2.0, 2.0, 2.0, 2.1)] + [("d", "t", "edge", None, p, None) for p in (0.1, 0.2, 0.3, 0.7, 0.71)]
    wanted = []
    for place, found in by_store(rows, lambda r: None if r[4] is None else Decimal(repr(r[4]))).items():
        middle = median(found)
        spread = median(abs(x - middle) for x in found)
        wanted += [(place, float(x), float(middle), float(spread)) for x in found if abs(x - middle) > 5 * spread]
    assert ("flat", 2.1, 2.0, 0.0) in wanted
    found = outliers.price_outliers(purchases(spark, rows)).select("place", "price", "median_price", "spread")
    assert rows_of(found) == sorted(wanted, key=repr)


def test_outliers_of_many_different_prices(spark):
    rng = random.Random(9)
    draws = {
        "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 13),
        "narrow": lambda: round(rng.gauss(100, 3), 2),
        "two peaks": lambda: round(rng.choice([10, 1000]) * rng.uniform(1, 1.3), 2),
        "mostly equal": lambda: rng.choice([5.0, 5.0, 5.0, round(rng.uniform(0, 50), 2)]),
        "around zero": lambda: round(rng.gauss(0, 1), 1),
    }
    rows = [("d", "t", f"{name} {n}", None, draw(), None) for name, draw in draws.items() for n in (1, 2, 9, 60, 301) for _ in range(n)]
    # Prices that no decimal number of the comparison can hold, and rows without a store or price.
    odd = [("d", "t", place, None, price, None) for place in ("narrow 60", "only odd", None) for price in (float("nan"), float("inf"), 1e14, -1e300, None)]
    wanted = []
    for place, found in by_store(rows, lambda r: round(Decimal(repr(r[4])), 14)).items():
        middle = median(found)
        spread = median(abs(x - middle) for x in found)
        wanted += [(place, float(x)) for x in found if abs(x - middle) > 5 * spread]
    assert len({place.rstrip("0123456789 ") for place, _ in wanted}) >= 4
    found = rows_of(outliers.price_outliers(purchases(spark, rows + odd)).select("place", F.round("price", 14)))
    assert [(p, pytest.approx(x, rel=1e-12)) for p, x in sorted(wanted)] == sorted(found)


def test_only_purchases_that_can_matter_are_compared_with_the_median(spark):
    # Ordinary prices from 100 to 200, and one far above them.
    rows = [("d", "t", "A", None, 100 + i / 10, None) for i in range(1001)] + [("d", "t", "A", None, 9999.0, None)]
    found = outliers.price_outliers(purchases(spark, rows))
    assert [r["price"] for r in found.collect()] == [9999.0]
    leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert max(leaves.apply(i).rdd().count() for i in range(leaves.size())) < 700


def test_unbeaten_stores_match_comparing_all(spark):
    rng = random.Random(7)
    for _ in range(200):
        totals = [(rng.randrange(-3, 12), rng.randrange(1, 6)) for _ in range(rng.randrange(12))]
        figures = [(r, n, Fraction(r, n)) for r, n in totals]
        wanted = [i for i, a in enumerate(figures) if not any(b != a and all(y >= x for x, y in zip(a, b)) for b in figures)]
        assert sorted(leaders.unbeaten(totals)) == wanted, totals
    rows = [("d", "t", place, None, price, None) for place, prices in {"most": [1.0] * 5, "rich": [9.0, 8.0], "dear": [10.004], " dear2": [10.0], "beaten": [1.0]}.items() for price in prices]
    found = rows_of(leaders.leading_stores(purchases(spark, rows + ODD)))
    assert found == [("dear", Decimal("10.00"), 1, 10.0), ("dear2", Decimal("10.00"), 1, 10.0), ("most", Decimal("5.00"), 5, 1.0), ("rich", Decimal("17.00"), 2, 8.5)]


def test_small_logs_are_sampled_whole(spark, workdir):
    table = purchases(spark, invented(random.Random(8), 100, [1.5, -2.0, 0.0])).withColumn("id", spark.range(1).select("id").limit(0).agg({"id": "count"}).scalar())
    sampling.save_sample(table, f"{workdir}/whole", [table["id"]])
    wanted = {r[0]: r[1] for r in table.where("price IS NOT NULL").groupBy("payment_type").sum("price").collect()}
    assert {r[0]: (r[1], r[2]) for r in sampling.sampled_revenue(spark, f"{workdir}/whole").collect()} == {k: (v, 0.0) for k, v in wanted.items()}


def test_sampled_revenue_keeps_its_bound(spark, workdir):
    table = spark.range(20_000).selectExpr("id", "IF(id % 3 = 0, 'Cash', 'Card') AS payment_type", "double(IF(id % 50 = 0, -7, id % 11)) AS price")
    exact = dict(table.groupBy("payment_type").sum("price").collect())
    total = table.selectExpr("sum(abs(price))").first()[0]
    errors = []
    for seed in range(6):
        sampling.save_sample(table.repartition(seed + 1), f"{workdir}/{seed}", [table["id"]], rows=3000, seed=seed)
        assert spark.read.parquet(f"{workdir}/{seed}").count() == 3000
        for r in sampling.sampled_revenue(spark, f"{workdir}/{seed}").collect():
            errors.append(r["revenue"] - exact[r["payment_type"]])
            assert abs(errors[-1]) <= r["error_bound"] <= 3 * total / 3000**0.5
    assert min(errors) < 0 < max(errors)
    sampling.save_sample(table.repartition(7), f"{workdir}/again", [table["id"]], rows=3000, seed=5)
    assert rows_of(spark.read.parquet(f"{workdir}/again")) == rows_of(spark.read.parquet(f"{workdir}/5"))
