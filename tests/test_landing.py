"""Landed-file jobs: SQL pairs, parser edge cases and a brute-force import."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, data_root, duck_rows
from tillbook.functions import text
from tillbook.operators import cleaning
from tillbook.plans import ledger_import, ledger_refresh
from tillbook.sources.tables import read_table

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(ledger_import)
    if name.endswith("_SQL") and hasattr(ledger_import, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, sf_dir, job):
    df = getattr(ledger_import, job)(spark, sf_dir)
    assert_rows_match(df, sf_dir, getattr(ledger_import, job.upper() + "_SQL"))


def test_money_and_date_parsing_edge_cases(spark):
    # Made-up field values covering the money and date rules.
    money = ["$1,234.50", "(75.00)", "($75.00)", "  1,234.50 ", "(-5)", "5d", "nan", "1e3", "", None, "1.005", "-0.004"]
    want_money = [
        decimal.Decimal("1234.50"), decimal.Decimal("-75.00"), decimal.Decimal("-75.00"), decimal.Decimal("1234.50"),
        None, None, None, decimal.Decimal("1000.00"), None, None, decimal.Decimal("1.01"), decimal.Decimal("0.00"),
    ]
    df = spark.createDataFrame([(m,) for m in money], "m string")
    got = [r[0] for r in df.select(text.parse_money(F.col("m"))).collect()]
    assert got == want_money

    dates = ["2023-04-05", "04/05/2023", "04/05/23", "4/5/2023", "2023-04-05 13:07:00", "TBD", "00/00/0000",
             "2023-02-30", "1999-12-31", "2031-01-01", "2000-01-01", "2030-12-31", "", "NA", " 2023-04-05 "]
    want_dates = [
        dt.datetime(2023, 4, 5), dt.datetime(2023, 4, 5), dt.datetime(2023, 4, 5), dt.datetime(2023, 4, 5),
        dt.datetime(2023, 4, 5, 13, 7), None, None, None, None, None, dt.datetime(2000, 1, 1),
        dt.datetime(2030, 12, 31), None, None, dt.datetime(2023, 4, 5),
    ]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(text.clean_date(F.col("d"))).collect()]
    assert got == want_dates

    names = [" Amount  ", "Store Location", "sub-category", "Register #", "Txn Date"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(text.normalize_name(F.col("n"))).collect()]
    assert got == ["amount", "store_location", "subcategory", "register_", "txn_date"]


# --- brute-force import, written from the import rules -------------------------

MISSING = {"", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None"}
TEXT_COLS = ["category", "subcategory", "description", "store_location", "payment_method"]


def _norm(name):
    s = name.strip().lower().replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", s)


def _date(s):
    if s is None or s in MISSING:
        return None
    t = s.strip()
    for rx, fmt in ((r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"), (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
                    (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"), (r"^\d{2}/\d{2}/\d{2}$", "%m/%d/%y")):
        if re.match(rx, t):
            try:
                d = dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
            return d if 2000 <= d.year <= 2030 else None
    return None


def _money(s):
    if s is None:
        return None
    t = s.replace("$", "").replace(",", "").replace(")", "").replace("(", "-").strip()
    if not re.match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", t):
        return None
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def brute_force_import(data_dir):
    _, files = duck_rows(data_dir, "SELECT file_id, path, size_bytes, sha256, header FROM import_files ORDER BY file_id")
    _, logs = duck_rows(data_dir, "SELECT file_hash FROM import_log WHERE status = 'completed' AND file_hash IS NOT NULL")
    _, lines = duck_rows(data_dir, "SELECT DISTINCT ON (file_id, line_no) file_id, line_no, fields FROM ledger_lines")
    done = {h for (h,) in logs}
    seen, accepted = set(), {}
    for fid, path, size, sha, header in files:
        name = path.rsplit("/", 1)[-1]
        suffix = ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""
        if suffix not in (".csv", ".xlsx", ".xls") or not (0 < size <= 104857600) or sha is None or sha in done:
            continue
        if sha in seen:
            continue
        seen.add(sha)
        names, counts = [], {}
        for h in header:
            b = _norm(h)
            counts[b] = counts.get(b, 0) + 1
            names.append(b if counts[b] == 1 else f"{b}_{counts[b]}")
        if "date" not in names or "amount" not in names or set(names) - {"date", "amount", *TEXT_COLS}:
            continue
        accepted[fid] = names
    by_file = {}
    for fid, _, fields in lines:
        if fid in accepted:
            by_file.setdefault(fid, []).append(fields)
    out = []
    for fid, rows in by_file.items():
        names = accepted[fid]
        parsed = []
        for fields in rows:
            rec = dict(zip(names, fields))
            parsed.append((_date(rec["date"]), _money(rec["amount"]), rec))
        if sum(1 for p in parsed if p[1] is not None) * 2 <= len(parsed):
            continue
        keep = set()
        for d, m, rec in parsed:
            if d is None or m is None or any(c in rec and (rec[c] is None or rec[c] in MISSING) for c in TEXT_COLS):
                continue
            keep.add((fid, d, m, *[rec.get(c) for c in TEXT_COLS]))
        out.extend(keep)
    return out


def test_import_matches_brute_force(spark, sf_dir):
    got = ledger_import.ledger_import(spark, sf_dir).collect()
    got_rows = sorted((tuple(r) for r in got), key=repr)
    want = sorted(brute_force_import(sf_dir), key=repr)
    assert len(got_rows) == len(want)
    assert got_rows == want


def test_rerun_imports_nothing_twice(spark, small_dir, tmp_path):
    from tillbook.sources.tables import read_table

    files = read_table(spark, small_dir, "import_files")
    lines = read_table(spark, small_dir, "ledger_lines")
    log = read_table(spark, small_dir, "import_log")
    target = str(tmp_path / "target")
    first = ledger_import.import_ledger_files(spark, files, lines, log, target).count()
    second = ledger_import.import_ledger_files(spark, files, lines, log, target).count()
    assert first > 0
    assert second == 0
    imported = spark.read.parquet(f"{target}/import_log")
    assert imported.count() == imported.select("file_hash").distinct().count()
    assert pd.Series([r[0] for r in imported.select("status").collect()]).eq("completed").all()


def test_audit_and_rejects_agree_with_the_import(spark, sf_dir):
    audit = ledger_import.import_audit(spark, sf_dir).collect()
    decisions = ledger_import.import_rejects(spark, sf_dir).collect()
    imported = [r for r in decisions if r["imported"]]
    assert len(audit) == len(imported)
    assert all(r["reason"] is None for r in imported)
    assert all(r["reason"] is not None for r in decisions if not r["imported"])
    rows = ledger_import.ledger_import(spark, sf_dir).collect()
    assert sum(r["rows_imported"] for r in audit) == len(rows)
    assert {r["status"] for r in audit} == {"completed"}
    _, files = duck_rows(sf_dir, "SELECT count(*) FROM import_files")
    assert len(decisions) == files[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_brute_force(spark, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    _, files = duck_rows(data_dir, "SELECT file_id, header FROM import_files")
    _, lines = duck_rows(data_dir, "SELECT DISTINCT ON (file_id, line_no) file_id, line_no, fields FROM ledger_lines")
    header = dict(files)
    by_file = {}
    for fid, _, fields in lines:
        by_file.setdefault(fid, []).append(tuple(fields))
    want = {}
    for fid, rows in by_file.items():
        cols = len(header[fid])
        nulls = sum(1 for row in rows for x in row if x is None or x in MISSING)
        dups = len(rows) - len(set(rows))
        names = [_norm(h) for h in header[fid]]
        missing = [r for r in ("date", "amount", "category") if r not in names]
        raw = 100 - 100 * (nulls + dups * cols) / (len(rows) * cols)
        score = float(decimal.Decimal(repr(max(0.0, raw))).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))
        want[fid] = (len(rows), cols, nulls, dups, missing, score)
    got = {r["file_id"]: (r["rows"], r["cols"], r["null_cells"], r["duplicate_rows"], r["missing_required"], r["score"])
           for r in ledger_import.quality_report(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for fid in want:
        g, w = got[fid], want[fid]
        assert g[:5] == w[:5], (fid, g, w)
        assert abs(g[5] - w[5]) < 0.011, (fid, g, w)


def _layouts(data_dir):
    _, files = duck_rows(data_dir, "SELECT file_id, header FROM import_files")
    _, lines = duck_rows(data_dir, "SELECT DISTINCT ON (file_id, line_no) file_id, line_no, fields FROM ledger_lines")
    names = {}
    for fid, header in files:
        seen, out = {}, []
        for h in header:
            b = _norm(h)
            seen[b] = seen.get(b, 0) + 1
            out.append(b if seen[b] == 1 else f"{b}_{seen[b]}")
        names[fid] = out
    return names, lines


def _plain(s):
    return s is not None and re.match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", s.strip()) is not None


def test_field_jobs_match_brute_force(spark, sf_dir):
    names, lines = _layouts(sf_dir)
    rows = {}
    for fid, no, fields in lines:
        rows.setdefault(fid, []).append((no, dict(zip(names[fid], fields))))

    got = {(r["file_id"], r["line_no"]): r["date"] for r in ledger_import.coerce_dates(spark, sf_dir).collect()}
    want = {(f, n): _date(rec["date"]) for f, rs in rows.items() if "date" in names[f] for n, rec in rs}
    assert got == want

    got = {(r["file_id"], r["line_no"]): (r["amount"], r["converted"]) for r in ledger_import.coerce_money(spark, sf_dir).collect()}
    want = {}
    for f, rs in rows.items():
        if "amount" not in names[f]:
            continue
        parsed = {n: _money(rec["amount"]) for n, rec in rs}
        conv = sum(v is not None for v in parsed.values()) * 2 > len(parsed)
        for n, v in parsed.items():
            want[(f, n)] = (v if conv else None, conv)
    assert got == want

    got = {(r["file_id"], r["line_no"]): r["amount"] for r in ledger_import.missing_fill_mean(spark, sf_dir).collect()}
    for f, rs in rows.items():
        if "amount" not in names[f]:
            continue
        vals = {n: (float(_money(rec["amount"])) if _money(rec["amount"]) is not None else None) for n, rec in rs}
        present = [v for v in vals.values() if v is not None]
        fill = sum(present) / len(present) if present else None
        for n, v in vals.items():
            g, w = got[(f, n)], (v if v is not None else fill)
            assert (g is None and w is None) or abs(g - w) < 1e-6 * max(1.0, abs(w))

    got = {(r["file_id"], r["line_no"]): r for r in ledger_import.missing_fill_zero(spark, sf_dir).collect()}
    for f, rs in rows.items():
        if "amount" not in names[f] or "date" not in names[f]:
            continue
        for n, rec in rs:
            r = got[(f, n)]
            assert r["date"] == _date(rec["date"])
            assert r["amount"] == (_money(rec["amount"]) if _money(rec["amount"]) is not None else decimal.Decimal("0.00"))
            for c in TEXT_COLS:
                v = rec.get(c)
                assert r[c] == ("0" if v is None or v in MISSING else v)

    got = {(r["file_id"], r["position"]): r["is_date"] for r in ledger_import.infer_date_columns(spark, sf_dir).collect()}
    for f, cols in names.items():
        for i, name in enumerate(cols):
            values = [fields[i] if i < len(fields) else None for fid, _, fields in lines if fid == f]
            present = [v for v in values if v is not None and v not in MISSING]
            numeric = bool(present) and all(_plain(v) for v in present)
            by_name = bool({"date", "time", "created", "updated"} & set(name.split("_")))
            by_values = bool(present) and all(_date_any_year(v) is not None for v in present)
            assert got[(f, i)] == ((not numeric) and (by_name or by_values)), (f, i, name)


def _date_any_year(s):
    t = s.strip()
    for rx, fmt in ((r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"), (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
                    (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"), (r"^\d{2}/\d{2}/\d{2}$", "%m/%d/%y")):
        if re.match(rx, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def test_clean_report_matches_brute_force(spark, sf_dir):
    kept = {}
    for row in brute_force_import(sf_dir):
        kept[row[0]] = kept.get(row[0], 0) + 1
    _, lines = duck_rows(sf_dir, "SELECT file_id, count(DISTINCT line_no) FROM ledger_lines GROUP BY 1")
    rows_in = dict(lines)
    got = {r["file_id"]: (r["rows_in"], r["rows_out"], r["rows_removed"]) for r in ledger_import.clean_report(spark, sf_dir).collect()}
    for fid, n_out in kept.items():
        assert got[fid] == (rows_in[fid], n_out, rows_in[fid] - n_out)
    assert all(v[1] == kept.get(fid, 0) for fid, v in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_cleaning_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    names, lines = _layouts(data_dir)
    rows = {}
    for fid, no, fields in lines:
        if names.get(fid):
            rows.setdefault(fid, []).append((no, [fields[i] if i < len(fields) else None for i in range(len(names[fid]))]))
    want = set()
    for fid, own in rows.items():
        kinds = []
        for i, name in enumerate(names[fid]):
            present = [r[i] for _, r in own if r[i] is not None and r[i] not in MISSING]
            dates = bool(present) and all(_date_any_year(v) is not None for v in present)
            named = bool({"date", "time", "created", "updated"} & set(name.split("_")))
            money = sum(_money(r[i]) is not None for _, r in own)
            is_date = (named or dates) and not (present and all(_plain(v) for v in present))
            kinds.append("date" if is_date else "number" if 2 * money > len(own) else "text")
        seen = set()
        for no, row in sorted(own):
            values = []
            for kind, v in zip(kinds, row):
                if kind == "date":
                    values.append(_date(v))
                elif kind == "number":
                    values.append(None if _money(v) is None else float(v.translate(str.maketrans("(", "-", "$,)")).strip()))
                else:
                    values.append(None if v is None or v in MISSING else v)
            if tuple(values) in seen:
                continue
            seen.add(tuple(values))
            if None not in values:
                want |= {(fid, no, i, names[fid][i], kind, v) for i, (kind, v) in enumerate(zip(kinds, values))}
    found = ledger_import.clean_any_table(spark, data_dir).collect()
    got = {(r.file_id, r.line_no, r.position, r.column_name, r.type, r[f"{r.type}_value"]) for r in found}
    assert got == want and len(found) == len(want) and want


def test_refresh_matches_brute_force_and_settles(spark, sf_dir, tmp_path):
    columns = "date, amount, category, subcategory, description, store_location, payment_method"
    _, stored = duck_rows(sf_dir, f"SELECT {columns} FROM ledger_entries")
    imported = [tuple(row[1:]) for row in brute_force_import(sf_dir)]
    after = set(stored) | set(imported)
    want = {}
    for place, rows in enumerate((stored, imported, after)):
        for row in rows:
            month = want.setdefault(row[0].strftime("%Y-%m"), [0, 0, 0, 0, 0])
            month[place] += 1
            if place != 1:
                month[3 if place == 0 else 4] += row[1]
    got = {r.period: r for r in ledger_refresh.ledger_refresh(spark, sf_dir).collect()}
    assert {p: [r.rows_before, r.rows_imported, r.rows_after, r.net_income_before, r.net_income_after] for p, r in got.items()} == want
    assert all(r.rows_removed == r.rows_before + r.rows_imported - r.rows_after for r in got.values())

    ledger, files, lines, log = (read_table(spark, sf_dir, t) for t in ("ledger_entries", "import_files", "ledger_lines", "import_log"))
    first, _ = ledger_refresh.refresh_ledger(spark, ledger, files, lines, log, str(tmp_path))
    second, _ = ledger_refresh.refresh_ledger(spark, first, files, lines, log, str(tmp_path))
    assert first.count() == second.count() == len(after)


def test_copies_of_lines_are_found_without_sorting_the_input_as_it_lies(spark):
    rows = [(i % 3, i % 10, [str(i % 3), str(i % 10)]) for i in range(60)]
    unique = cleaning.unique_lines(spark.createDataFrame(rows, "file_id long, line_no int, fields array<string>").coalesce(1))
    plan = unique._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange") :]
    assert sorted((r["file_id"], r["line_no"]) for r in unique.collect()) == [(f, n) for f in range(3) for n in range(10)]
