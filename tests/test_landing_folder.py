"""A landing folder of CSV files read into the import's tables and imported end to end."""

from __future__ import annotations

import os

from tillbook.plans.ledger_import import import_ledger_files
from tillbook.plans.landing import take_in
from tillbook.sources.landing import landed_tables

# Made-up deliveries: a normal export, a re-delivery of it under another name, a file with a
# quoted comma and line break, an unsupported suffix, and a file whose header has an unknown column.
EXPORT = 'Date ,Amount,Category,Store Location\n2024-01-05,"$1,200.00",Fuel,Harbor Point\n01/06/2024,(75.00),Payroll,Ash Hollow\n2024-01-07,12.5,Fuel,Harbor Point\n2024-01-07,12.5,Fuel,Harbor Point\n'
QUOTED = 'date,amount,description\n2024-02-01,10.00,"pallet, ""east""\nbay"\n2024-02-02,NA,missing amount\n2024-02-03,5,ok\n'
UNKNOWN = 'date,amount,Clerk\n2024-03-01,1.00,Ann\n'


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landing_folder_round_trip(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write(landing, "2024/harborpoint_export_1.csv", EXPORT)
    _write(landing, "2024/harborpoint_export_1_again.CSV", EXPORT)
    _write(landing, "2024/ashhollow_notes.csv", QUOTED)
    _write(landing, "2024/readme.txt", "not a ledger\n")
    _write(landing, "2024/stonepark_clerk.csv", UNKNOWN)
    _write(landing, "2024/gap_header.csv", "date,,amount\n2024-04-01,x,3.00\n")
    files, lines = landed_tables(spark, landing)
    manifest = {r["path"]: r for r in files.collect()}
    assert set(manifest) == {
        "2024/harborpoint_export_1.csv", "2024/harborpoint_export_1_again.CSV", "2024/ashhollow_notes.csv",
        "2024/readme.txt", "2024/stonepark_clerk.csv", "2024/gap_header.csv",
    }
    assert manifest["2024/gap_header.csv"]["header"] == ["date", None, "amount"]
    first, again = manifest["2024/harborpoint_export_1.csv"], manifest["2024/harborpoint_export_1_again.CSV"]
    assert first["sha256"] == again["sha256"] and len(first["sha256"]) == 64
    assert first["header"] == ["Date ", "Amount", "Category", "Store Location"]
    quoted_id = manifest["2024/ashhollow_notes.csv"]["file_id"]
    quoted = sorted((r["line_no"], r["fields"]) for r in lines.where(f"file_id = {quoted_id}").collect())
    assert quoted[0] == (1, ["2024-02-01", "10.00", 'pallet, "east"\nbay'])
    assert [n for n, _ in quoted] == [1, 2, 3]

    log = spark.createDataFrame([], "id bigint, filename string, file_hash string, import_date timestamp_ntz, rows_imported bigint, status string")
    rows = import_ledger_files(spark, files, lines, log, str(tmp_path / "target")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append(r)
    # One of the two identical deliveries is imported, its repeated line once; the quoted file
    # loses the line without an amount; the file with an unknown column is refused.
    assert sorted(len(v) for v in by_file.values()) == [2, 3]
    imported_ids = set(by_file)
    assert quoted_id in imported_ids
    assert len(imported_ids & {first["file_id"], again["file_id"]}) == 1


def test_oversized_files_are_listed_but_not_read(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write(landing, "small.csv", "date,amount\n2024-01-01,1.00\n")
    _write(landing, "large.csv", "date,amount\n" + "2024-01-01,1.00\n" * 50)
    files, lines = landed_tables(spark, landing, max_bytes=100)
    by_path = {r["path"]: r for r in files.collect()}
    assert by_path["small.csv"]["sha256"] is not None
    assert by_path["large.csv"]["sha256"] is None and by_path["large.csv"]["size_bytes"] > 100

    from tillbook.operators import importing

    log = spark.createDataFrame([], "id bigint, filename string, file_hash string, import_date timestamp_ntz, rows_imported bigint, status string")
    done = importing.imported_hashes(log)
    accepted = importing.accept_files(files, done, max_bytes=100)
    assert [r["path"] for r in accepted.collect()] == ["small.csv"]


def test_files_with_columns_in_different_orders(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up deliveries of the same rows with their columns in different orders.
    _write(landing, "one.csv", "Date,Amount,Category\n2024-05-01,2.50,Fuel\n2024-05-02,(1.00),Rent\n")
    _write(landing, "two.csv", "category,AMOUNT, date \nFuel,2.50,2024-05-01\nRent,(1.00),2024-05-02\n")
    files, lines = landed_tables(spark, landing)
    log = spark.createDataFrame([], "id bigint, filename string, file_hash string, import_date timestamp_ntz, rows_imported bigint, status string")
    rows = import_ledger_files(spark, files, lines, log, str(tmp_path / "target")).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r["file_id"], set()).add((r["date"], str(r["amount"]), r["category"]))
    assert len(per_file) == 2
    a, b = per_file.values()
    assert a == b and len(a) == 2


def test_every_cell_is_read_and_broken_files_are_reported(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write(landing, "a/wide.csv", 'Date, Memo \n1,2,3,4\n\n5\n"x, ""y""\r\nz",  é \n"",N/A\n')
    _write(landing, "a/header_only.CSV", "a,b\n")
    # Deliberately corrupted deliveries: a quote that doesn't close, and bytes that are no UTF-8.
    _write(landing, "open_quote.csv", 'a,b\n1,"2\n3,4\n')
    with open(os.path.join(landing, "bytes.csv"), "wb") as fh:
        fh.write(b"a,b\n1,\xff\xfe\n")
    lines, problems = take_in(spark, landing, str(tmp_path / "target"))
    rows = sorted((r.path, r.line_no, r.header, r.fields) for r in lines.collect())
    header = ["Date", " Memo "]
    assert rows == [
        ("a/wide.csv", 1, header, ["1", "2", "3", "4"]),
        ("a/wide.csv", 2, header, ["5", None]),
        ("a/wide.csv", 3, header, ['x, "y"\r\nz', "  é "]),
        ("a/wide.csv", 4, header, [None, "N/A"]),
    ]
    found = {r.path: r.problem for r in problems.collect()}
    assert set(found) == {"open_quote.csv", "bytes.csv"} and "Unicode" in found["bytes.csv"]
