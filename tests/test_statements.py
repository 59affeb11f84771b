"""Statement jobs: SQL pairs, a brute-force grid reader and load idempotency."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, data_root, duck_rows
from tillbook.operators import statements as ops
from tillbook.plans import statements
from tillbook.plans.statements import load_statements
from tillbook.sources.tables import read_table

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(statements)
    if name.endswith("_SQL") and hasattr(statements, name[: -len("_SQL")].lower())
)

SECTIONS = {"Sales", "Cost of Goods Sold", "Operating Expenses", "Other Income (Expenses)"}


@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, sf_dir, job):
    df = getattr(statements, job)(spark, sf_dir)
    assert_rows_match(df, sf_dir, getattr(statements, job.upper() + "_SQL"))


def _money(text):
    t = text.replace("$", "").replace(",", "").replace(")", "").replace("(", "-").strip()
    if not re.match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", t):
        return None
    return decimal.Decimal(t)


def _month(text):
    m = re.match(r"^(\d{2})/(\d{2})/(\d{2})", text.strip())
    if not m:
        return None
    try:
        return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def brute_force_facts(data_dir):
    _, stores = duck_rows(data_dir, "SELECT store_key, pc_number FROM store_map")
    store_of = dict(stores)
    _, cells = duck_rows(
        data_dir, "SELECT source_file, row_idx, col_idx, text, number, cell_type FROM statement_cells WHERE sheet_idx = 0"
    )
    grids = {}
    for f, r, c, text, number, kind in cells:
        grids.setdefault(f, {})[(r, c)] = (text, number, kind)
    out = []
    for f, grid in grids.items():
        name = f.rsplit("/", 1)[-1]
        found = [m.group(1) for m in re.finditer(r"(?=\d{4} (.*?) Income)", name)]
        if not found:
            continue
        shortest = min(found, key=lambda t: (len(t), t))
        pc = store_of.get(shortest.lower().replace(" ", "").replace("-", ""))
        if pc is None:
            continue
        header = None
        for r in range(10):
            n = sum(
                1 for (rr, _), (t, _, k) in grid.items()
                if rr == r and ((t is not None and re.search(r"\d{2}/\d{2}/\d{2}", t)) or k == "date")
            )
            if n >= 5:
                header = r
                break
        if header is None:
            continue
        months = {}
        for (r, c), (t, num, k) in grid.items():
            if r != header:
                continue
            if k == "date":
                months[c] = dt.date(1899, 12, 30) + dt.timedelta(days=int(num // 1))
            elif t is not None and re.match(r"^\d{2}/\d{2}/\d{2}", t.strip()) and "total" not in t.lower():
                d = _month(t)
                if d:
                    months[c] = d
        category = None
        for r in sorted({rr for rr, _ in grid if rr > header}):
            cell = grid.get((r, 1))
            label = cell[0].strip() if cell and cell[0] is not None else None
            if label in SECTIONS:
                category = label
                continue
            if category is None or not label or label.lower() == "total":
                continue
            for c, d in months.items():
                v = grid.get((r, c))
                if v is None:
                    continue
                t, num, k = v
                amt = (decimal.Decimal(repr(num)) if num is not None else None) if k == "number" else (_money(t) if k == "text" and t is not None else None)
                if amt is None or amt == 0:
                    continue
                amt = amt.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
                out.append((f, r, pc, d, category, label, amt, label.lower().startswith("total ")))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_facts_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = sorted((tuple(r) for r in statements.statement_facts(spark, data_dir).collect()), key=repr)
    want = sorted(brute_force_facts(data_dir), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_fixture_grid(spark):
    # A made-up workbook: title row, a month header with a total column, two sections.
    f = "drop/2024 North-Gate Income Statement.xlsx"
    grid = [
        (0, 0, "Report", None, "text"),
        *[(1, c, t, None, "text") for c, t in zip(range(2, 8), ["01/31/24", "02/29/24", "03/31/24", "04/30/24", "05/31/24", "05/31/24 Total"])],
        (2, 1, "Sales", None, "text"),
        (3, 1, "Drinks", None, "text"), (3, 2, None, 100.0, "number"), (3, 3, None, 110.0, "number"),
        (3, 4, None, 0.0, "number"), (3, 6, None, 130.0, "number"), (3, 7, None, 340.0, "number"),
        (4, 1, "Total", None, "text"), (4, 2, None, 100.0, "number"), (4, 7, None, 340.0, "number"),
        (5, 1, "Operating Expenses", None, "text"),
        (6, 1, "Rent", None, "text"), *[(6, c, None, 40.0, "number") for c in range(2, 7)], (6, 7, None, 200.0, "number"),
        (7, 1, "Total Operating Expenses", None, "text"), *[(7, c, None, 40.0, "number") for c in range(2, 7)],
    ]
    cells = spark.createDataFrame(
        [(f, 0, "Sheet1", r, c, t, n, k) for r, c, t, n, k in grid],
        "source_file string, sheet_idx int, sheet string, row_idx int, col_idx int, text string, number double, cell_type string",
    )
    store_map = spark.createDataFrame([("northgate", "000101")], "store_key string, pc_number string")
    facts = ops.statement_facts(cells, store_map).collect()
    assert len(facts) == 13
    assert sum(1 for r in facts if r["account"] == "Drinks") == 3
    assert sum(1 for r in facts if r["account"] == "Rent") == 5
    assert sum(1 for r in facts if r["is_subtotal"]) == 5
    assert {r["pc_number"] for r in facts} == {"000101"}
    assert ops.statement_rejects(cells, store_map).count() == 0
    keys = spark.createDataFrame(
        [("2023 2024 North-Gate Income Statement.xlsx",), ("Report 2024 A Income 2025 BB Income.xlsx",), ("P&L 2024.xlsx",)], "source_file string"
    ).select(ops.store_key(F.col("source_file")).alias("k"))
    assert [r["k"] for r in keys.collect()] == ["northgate", "a", None]
    unknown = spark.createDataFrame([("southgate", "000102")], "store_key string, pc_number string")
    assert [tuple(r) for r in ops.statement_rejects(cells, unknown).collect()] == [(f, "unknown_store")]


def test_second_load_inserts_nothing(spark, sf_dir, tmp_path):
    from tillbook.sources.tables import read_table

    cells = read_table(spark, sf_dir, "statement_cells")
    stores = read_table(spark, sf_dir, "store_map")
    income = read_table(spark, sf_dir, "income_statement")
    target = str(tmp_path / "load")
    first = statements.load_statements(spark, cells, stores, income, target)
    n_first = first.count()
    assert n_first > 0
    keys = first.select("pc_number", "statement_date", "account")
    assert keys.distinct().count() == n_first
    assert keys.join(income, ["pc_number", "statement_date", "account"], "left_semi").count() == 0
    second = statements.load_statements(spark, cells, stores, income, target)
    assert second.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_load_inserts_the_first_fact_of_each_new_key(spark, tmp_path, folder):
    from tillbook.sources.tables import read_table

    data_dir = os.path.join(data_root(), folder)
    _, present = duck_rows(data_dir, "SELECT DISTINCT pc_number, statement_date, account FROM income_statement")
    taken = {tuple(r) for r in present}
    want = []
    for f, r, pc, d, cat, label, amt, _sub in sorted(brute_force_facts(data_dir), key=lambda x: (x[0], x[1], x[3])):
        if (pc, d, label) in taken:
            continue
        taken.add((pc, d, label))
        want.append((pc, d, cat, label, amt))
    got = statements.load_statements(
        spark,
        read_table(spark, data_dir, "statement_cells"),
        read_table(spark, data_dir, "store_map"),
        read_table(spark, data_dir, "income_statement"),
        str(tmp_path / "load"),
    ).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)


def test_summary_windows_on_leap_day_and_quarter_start(spark):
    import datetime as _dt
    import decimal as _dec

    # Made-up statement rows: one account over two years, a repeated row and an uncategorised row.
    rows = [(d, amt) for d, amt in [
        (_dt.date(2023, 1, 31), 1), (_dt.date(2023, 2, 28), 2), (_dt.date(2023, 3, 31), 4),
        (_dt.date(2024, 1, 31), 8), (_dt.date(2024, 2, 29), 16), (_dt.date(2024, 3, 31), 32),
    ]]
    data = [("000101", d, "Sales", "Fuel", _dec.Decimal(a)) for d, a in rows]
    data.append(("000101", _dt.date(2024, 1, 31), "Sales", "Fuel", _dec.Decimal(8)))
    data.append(("000101", _dt.date(2024, 1, 31), None, "Fuel", _dec.Decimal(100)))
    income = spark.createDataFrame(data, "pc_number string, statement_date date, category string, account string, amount decimal(18,2)")

    def summary(as_of, like_for_like=True):
        out = ops.statement_summary(income, as_of, like_for_like).collect()
        assert len(out) == 1
        r = out[0]
        return [int(r[c]) for c in ("ytd", "qtd", "ly_ytd", "ly_qtd")]

    assert summary("2024-02-29") == [32, 32, 3, 3]
    assert summary("2024-02-29", like_for_like=False) == [32, 32, 7, 7]
    assert summary("2024-04-01") == [64, 0, 7, 0]


def test_insert_if_absent_keys(spark):
    import datetime as _dt
    import decimal as _dec

    d = _dt.date(2024, 1, 31)
    # Made-up facts: a key twice in the batch (under two categories), a key already loaded, a new key.
    facts = spark.createDataFrame(
        [
            ("b.xlsx", 5, "000101", d, "Sales", "Fuel", _dec.Decimal("2.00"), False),
            ("a.xlsx", 9, "000101", d, "Other Income (Expenses)", "Fuel", _dec.Decimal("1.00"), False),
            ("a.xlsx", 3, "000101", d, "Sales", "Car Wash", _dec.Decimal("3.00"), False),
            ("a.xlsx", 4, "000102", d, "Sales", "Fuel", _dec.Decimal("4.00"), False),
        ],
        "source_file string, row_idx int, pc_number string, statement_date date, category string, account string, amount decimal(18,2), is_subtotal boolean",
    )
    existing = spark.createDataFrame(
        [("000101", d, "Sales", "Car Wash", _dec.Decimal("9.00"))],
        "pc_number string, statement_date date, category string, account string, amount decimal(18,2)",
    )
    got = sorted((r["pc_number"], r["account"], r["category"], str(r["amount"])) for r in ops.new_statement_rows(facts, existing).collect())
    assert got == [("000101", "Fuel", "Other Income (Expenses)", "1.00"), ("000102", "Fuel", "Sales", "4.00")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_rejects_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, stores = duck_rows(data_dir, "SELECT store_key FROM store_map")
    keys = {k for (k,) in stores}
    _, cells = duck_rows(data_dir, "SELECT source_file, sheet_idx, row_idx, text, cell_type FROM statement_cells")
    with_facts = {f[0] for f in brute_force_facts(data_dir)}
    by_file = {}
    for f, sheet, r, t, k in cells:
        by_file.setdefault(f, []).append((sheet, r, t, k))
    want = {}
    for f, cs in by_file.items():
        if f in with_facts:
            continue
        found = [m.group(1) for m in re.finditer(r"(?=\d{4} (.*?) Income)", f.rsplit("/", 1)[-1])]
        key = min(found, key=lambda t: (len(t), t)).lower().replace(" ", "").replace("-", "") if found else None
        header = any(
            sum(1 for s, rr, t, k in cs if s == 0 and rr == r and ((t is not None and re.search(r"\d{2}/\d{2}/\d{2}", t)) or k == "date")) >= 5
            for r in range(10)
        )
        if all(k == "error" for _, _, _, k in cs):
            want[f] = "unreadable"
        elif key is None:
            want[f] = "no_store_key"
        elif key not in keys:
            want[f] = "unknown_store"
        elif not header:
            want[f] = "no_header"
        else:
            want[f] = "no_facts"
    got = {r["source_file"]: r["reason"] for r in statements.statement_rejects(spark, data_dir).collect()}
    assert got == want


def test_load_report_counts_first_and_second_load(spark, small_dir, tmp_path):
    cells, stores, income = (read_table(spark, small_dir, n) for n in ("statement_cells", "store_map", "income_statement"))
    facts = ops.statement_facts(cells, stores)
    for expected in (None, 0):
        inserted = load_statements(spark, cells, stores, income, str(tmp_path))
        report = ops.load_report(facts, inserted).collect()
        assert sum(r.facts for r in report) == facts.count() and all(r.facts == r.inserted + r.skipped for r in report)
        assert sum(r.inserted for r in report) == (inserted.count() if expected is None else expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    facts = sorted(((r.source_file, r.row_idx, r.statement_date, r.pc_number, r.account, r.amount) for r in statements.statement_facts(spark, data_dir).collect()))
    stored, taken_from = {}, {}
    for r in read_table(spark, data_dir, "income_statement").collect():
        stored.setdefault((r.pc_number, r.statement_date, r.account), set()).add(r.amount)
    for file, _, date, store, account, amount in facts:
        if (store, date, account) not in stored:
            stored[store, date, account], taken_from[store, date, account] = {amount}, file
    want = set()
    for file, row, date, store, account, amount in facts:
        amounts = stored[store, date, account]
        if amount not in amounts:
            kept = next(iter(amounts)) if len(amounts) == 1 else None
            want.add((file, row, date, store, account, amount, kept, None if kept is None else amount - kept, taken_from.get((store, date, account))))
    got = [tuple(r) for r in statements.statement_restatements(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want)
