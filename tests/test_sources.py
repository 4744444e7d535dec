"""Reading raw log files and handover part files from disk."""

from __future__ import annotations

import decimal
import os

from tillroll.sources.handover import read_handover_lines, read_store_revenue
from tillroll.sources.lines import read_log_files, read_purchases


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_whole_files_give_exact_line_numbers(spark, workdir):
    # Made-up file contents for the test, with mixed line breaks and an empty line.
    root = os.path.join(workdir, "logs")
    _write(os.path.join(root, "incoming/2026/01/02/a.tsv"), b"l1\r\nl2\n\nl4\n")
    _write(os.path.join(root, "incoming/2026/01/02/b.tsv"), b"only")
    _write(os.path.join(root, "incoming/2026/01/03/empty.tsv"), b"")
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_log_files(spark, root, root=root).collect())
    assert rows == [
        ("incoming/2026/01/02/a.tsv", 1, "l1"),
        ("incoming/2026/01/02/a.tsv", 2, "l2"),
        ("incoming/2026/01/02/a.tsv", 3, ""),
        ("incoming/2026/01/02/a.tsv", 4, "l4"),
        ("incoming/2026/01/02/b.tsv", 1, "only"),
    ]


def test_line_numbers_are_exact_in_files_read_by_many_tasks(spark, workdir):
    # Made-up lines; some are empty, and breaks of every kind fall on the edges of blocks.
    root = os.path.join(workdir, "logs")
    texts = {name: [f"{name} {i}" * (i % 4) for i in range(rows)] for name, rows in (("a.tsv", 300), ("b.tsv", 7), ("c.tsv", 150))}
    for (name, lines), end in zip(texts.items(), ("\n", "\n", "\r\n")):
        _write(os.path.join(root, name), "".join(line + end for line in lines).encode())
    sizes = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        found = read_log_files(spark, root, root=root)
        rows = {(r["file_name"], r["line_no"]): r["line"] for r in found.collect()}
        handover = read_handover_lines(spark, root, root=root).where("file_name = 'b.tsv'").orderBy("line_no").collect()
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert rows == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
    assert [r["line"] for r in handover] == texts["b.tsv"]


def test_split_reading_keeps_the_same_lines(spark, workdir):
    root = os.path.join(workdir, "logs")
    _write(os.path.join(root, "x/a.tsv"), b"l1\r\nl2\n\nl4\n")
    whole = sorted(r["line"] for r in read_log_files(spark, root, root=root).collect())
    split = read_log_files(spark, root, root=root, line_numbers=False).collect()
    assert sorted(r["line"] for r in split) == whole
    assert {r["file_name"] for r in split} == {"x/a.tsv"} and {r["line_no"] for r in split} == {None}


def test_read_purchases_with_decimal_prices(spark, workdir):
    root = os.path.join(workdir, "logs")
    _write(os.path.join(root, "a.tsv"), "2026-01-05\t09:30\tAlder\tBooks\t2.675\tCash\n2026-01-05\t10:00\tElm\tToys\t1.234500E+02\n".encode())
    prices = sorted(r["price"] for r in read_purchases(spark, root, price_type="decimal").collect())
    assert prices == [decimal.Decimal("2.68"), decimal.Decimal("123.45")]
    doubles = sorted(r["price"] for r in read_purchases(spark, root).collect())
    assert doubles == [2.675, 123.45]


def test_handover_part_files(spark, workdir):
    root = os.path.join(workdir, "handover")
    _write(os.path.join(root, "part-r-00000"), " Alder\t1.0071882844033466E7\nBirch\t0.5\n".encode())
    _write(os.path.join(root, "part-r-00001"), "Alder\t9919559.860000001\textra\n".encode())
    rows = sorted((r["place"], r["revenue"]) for r in read_store_revenue(spark, root, root=root).collect())
    assert rows == [(" Alder", 1.0071882844033466e7), ("Alder", 9919559.860000001), ("Birch", 0.5)]


def test_decimal_prices_give_double_results(spark, workdir):
    from tillroll.operators import hourly, stores

    root = os.path.join(workdir, "logs")
    _write(os.path.join(root, "a.tsv"), "d\t09:30\tA\tB\t0.10\tC\nd\t09:45\tA\tB\t0.20\tC\nd\t10:00\tB\tB\t0.30\tC\n".encode())
    typed = read_purchases(spark, root, price_type="decimal")
    hours = {r["hour"]: r["avg_price"] for r in hourly.avg_price_by_hour(typed).collect()}
    assert hours == {9: 0.15, 10: 0.3}
    stats = hourly.hourly_stats(typed)
    assert dict(stats.dtypes)["min_price"] == "double" and dict(stats.dtypes)["avg_price"] == "double"
    revenue = {r["place"]: r["revenue"] for r in stores.revenue_by_store(typed).collect()}
    assert revenue == {"A": 0.3, "B": 0.3}


def test_one_large_file_is_split_across_tasks(spark, workdir):
    # Made-up log for the test: 5,000 numbered purchases in a single file.
    root = os.path.join(workdir, "big")
    text = "".join(f"2026-01-05\t09:{i % 60:02d}\tS{i % 7}\tT\t{i}.00\tCash\n" for i in range(5000))
    _write(os.path.join(root, "one.tsv"), text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_log_files(spark, root, root=root, line_numbers=False)
        assert lines.rdd.getNumPartitions() > 4
        prices = read_purchases(spark, root).agg({"price": "sum", "*": "count"}).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.count() == 5000
    assert prices["count(1)"] == 5000 and prices["sum(price)"] == sum(range(5000))
