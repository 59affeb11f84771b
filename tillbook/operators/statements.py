"""Income-statement workbooks as cell grids, reshaped into long facts.

A workbook arrives as sparse cells ``(source_file, sheet_idx, row_idx,
col_idx, text, number, cell_type)``.  The reader partitions cells by
workbook once and works with windows inside each workbook, so a workbook's
grid (a few hundred cells) is the largest unit ever held together and any
number of workbooks is processed in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_label
from tillbook.functions.text import parse_money

# Section labels of an income statement; each sets the category of the rows below it.
SECTION_LABELS = ("Sales", "Cost of Goods Sold", "Operating Expenses", "Other Income (Expenses)")

# Rows searched for the month header, and the cells it needs.
HEADER_SEARCH_ROWS = 10
HEADER_MIN_MONTHS = 5

_MONTH_RX = r"\d{2}/\d{2}/\d{2}"
_EXCEL_EPOCH = "1899-12-30"


def base_name(path: Column) -> Column:
    """The file name after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def store_key(source_file: Column) -> Column:
    """The shortest text between a four-digit number + space and ' Income' in the file name,
    lower-cased, without spaces or hyphens; NULL when the name has no such part.

    A lookahead match is tried at every position, so overlapping candidates
    are all seen before the shortest is taken.
    """
    name = base_name(source_file)
    candidates = F.regexp_extract_all(name, F.lit(r"(?=\d{4} (.*?) Income)"), 1)
    shortest = F.element_at(
        F.sort_array(F.transform(candidates, lambda c: F.struct(F.length(c).alias("n"), c.alias("text")))), 1
    )["text"]
    key = F.translate(F.lower(shortest), " -", "")
    return F.when(F.size(candidates) > 0, key)


def excel_day(number: Column) -> Column:
    """Excel serial day (1899-12-30 = 0) to DATE."""
    return F.date_add(F.lit(_EXCEL_EPOCH).cast("date"), F.floor(number).cast("int"))


def month_from_text(text: Column) -> Column:
    """Leading MM/dd/yy of trimmed text as a DATE in 20yy; NULL for impossible dates."""
    t = F.trim(text)
    rx = r"^(\d{2})/(\d{2})/(\d{2})"
    m = F.regexp_extract(t, rx, 1).cast("int")
    d = F.regexp_extract(t, rx, 2).cast("int")
    y = F.regexp_extract(t, rx, 3).cast("int") + 2000
    return F.when(t.rlike(rx), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def first_sheet(cells: DataFrame) -> DataFrame:
    """The cells of each workbook's first sheet."""
    return cells.where(F.col("sheet_idx") == 0)


def annotated_cells(cells: DataFrame) -> DataFrame:
    """Cells of each workbook's first sheet with the workbook's header row, the cell's
    column month, its row label and the section category in force.

    The cells are hash-partitioned by workbook once; every step after that is a
    window inside a workbook (by row, by column, or along the rows), so no
    further shuffle happens and a workbook's grid is the largest unit held
    together.
    """
    sheet = first_sheet(cells).repartition("source_file")
    by_row = Window.partitionBy("source_file", "row_idx")
    by_col = Window.partitionBy("source_file", "col_idx")
    by_file = Window.partitionBy("source_file")
    down = by_file.orderBy("row_idx").rangeBetween(Window.unboundedPreceding, 0)

    month_like = F.coalesce(F.col("text").rlike(_MONTH_RX), F.lit(False)) | (F.col("cell_type") == "date")
    rows = sheet.select(
        "*",
        F.count_if(month_like).over(by_row).alias("_row_months"),
        F.max(F.when(F.col("col_idx") == 1, F.trim(F.col("text")))).over(by_row).alias("label"),
    )
    is_header_candidate = (F.col("row_idx") < HEADER_SEARCH_ROWS) & (F.col("_row_months") >= HEADER_MIN_MONTHS)
    with_header = rows.withColumn(
        "header_row", F.min(F.when(is_header_candidate, F.col("row_idx"))).over(by_file)
    )

    text_month = F.when(
        F.coalesce(F.trim(F.col("text")).rlike("^" + _MONTH_RX), F.lit(False))
        & ~F.coalesce(F.lower(F.col("text")).contains("total"), F.lit(False)),
        month_from_text(F.col("text")),
    )
    cell_month = F.when(F.col("cell_type") == "date", excel_day(F.col("number"))).otherwise(text_month)
    in_header = F.col("row_idx") == F.col("header_row")
    is_section = (F.col("row_idx") > F.col("header_row")) & F.col("label").isin(*SECTION_LABELS)
    return with_header.select(
        "source_file",
        "row_idx",
        "col_idx",
        "text",
        "number",
        "cell_type",
        "header_row",
        F.max(F.when(in_header, cell_month)).over(by_col).alias("statement_date"),
        "label",
        is_section.alias("is_section"),
        F.last(F.when(is_section, F.col("label")), ignorenulls=True).over(down).alias("category"),
    )


def cell_amount(cell_type: Column, number: Column, text: Column) -> Column:
    """A body cell's amount: numbers as they are, text parsed as money; others NULL."""
    return (
        F.when(cell_type == "number", number.cast("decimal(38,6)"))
        .when(cell_type == "text", parse_money(text, 2).cast("decimal(38,6)"))
    )


def _store_lookup(store_map: DataFrame) -> DataFrame:
    return store_map.select("store_key", "pc_number")


def statement_facts(cells: DataFrame, store_map: DataFrame) -> DataFrame:
    """One fact per workbook row, month and account with a non-zero amount."""
    a = annotated_cells(cells)
    # Rounded before the test for zero, so that less than half a cent is no fact.
    amount = F.round(cell_amount(F.col("cell_type"), F.col("number"), F.col("text")), 2)
    body = a.where(
        (F.col("row_idx") > F.col("header_row"))
        & F.col("statement_date").isNotNull()
        & ~F.col("is_section")
        & F.col("category").isNotNull()
        & F.col("label").isNotNull()
        & (F.col("label") != "")
        & (F.lower(F.col("label")) != "total")
    ).select("*", amount.alias("_amt"), store_key(F.col("source_file")).alias("store_key"))
    facts = body.where(F.col("_amt").isNotNull() & (F.col("_amt") != 0)).join(_store_lookup(store_map), "store_key")
    return facts.select(
        "source_file",
        F.col("row_idx").cast("int").alias("row_idx"),
        "pc_number",
        "statement_date",
        "category",
        F.col("label").alias("account"),
        F.col("_amt").cast("decimal(18,2)").alias("amount"),
        F.lower(F.col("label")).startswith("total ").alias("is_subtotal"),
    )


def statement_rejects(cells: DataFrame, store_map: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Workbooks that yield no fact, with the first failing check."""
    facts = facts if facts is not None else statement_facts(cells, store_map)
    per_file = cells.groupBy("source_file").agg(F.count_if(F.col("cell_type") != "error").alias("_readable"))
    headers = first_sheet(cells).groupBy("source_file", "row_idx").agg(
        F.count_if(F.coalesce(F.col("text").rlike(_MONTH_RX), F.lit(False)) | (F.col("cell_type") == "date")).alias("_m")
    ).where((F.col("row_idx") < HEADER_SEARCH_ROWS) & (F.col("_m") >= HEADER_MIN_MONTHS)).select("source_file").distinct()
    with_facts = facts.select("source_file").distinct()
    keyed = per_file.withColumn("store_key", store_key(F.col("source_file"))).join(
        _store_lookup(store_map), "store_key", "left"
    )
    missing = keyed.join(with_facts, "source_file", "left_anti")
    j = missing.join(headers.withColumn("_has_header", F.lit(True)), "source_file", "left")
    reason = (
        F.when(F.col("_readable") == 0, "unreadable")
        .when(F.col("store_key").isNull(), "no_store_key")
        .when(F.col("pc_number").isNull(), "unknown_store")
        .when(F.col("_has_header").isNull(), "no_header")
        .otherwise("no_facts")
    )
    return j.select("source_file", reason.alias("reason"))


STATEMENT_KEY = ("pc_number", "statement_date", "account")


def new_statement_rows(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Facts whose key is neither in ``existing`` nor taken by an earlier fact.

    Facts are ordered by (source_file, row_idx, statement_date); the first fact
    of each key wins, chosen with a grouped ``min_by`` that is combined
    map-side, so a key repeated across many workbooks never gathers in one
    task.  ``category`` is not part of the key; a NULL key never matches.
    """
    key = list(STATEMENT_KEY)
    order = F.struct("source_file", "row_idx", "statement_date")
    payload = F.struct("source_file", "row_idx", "category", "amount", "is_subtotal")
    firsts = (
        facts.where(F.col("pc_number").isNotNull() & F.col("statement_date").isNotNull() & F.col("account").isNotNull())
        .groupBy(*key)
        .agg(F.min_by(payload, order).alias("_first"))
        .select(*key, "_first.*")
    )
    present = existing.select(*key).where(
        F.col("pc_number").isNotNull() & F.col("statement_date").isNotNull() & F.col("account").isNotNull()
    ).distinct()
    return firsts.join(present, key, "left_anti")


def restatements(facts: DataFrame, income: DataFrame) -> DataFrame:
    """Facts that contradict what a load of them keeps: those whose amount no stored row with their key has.

    ``income`` is the table before the load.  stored_amount is the amount under the key, NULL if there are several, and
    stored_from the workbook that the load took it from, NULL if the key was there before.
    """
    key = list(STATEMENT_KEY)
    added = new_statement_rows(facts, income).select(*key, "amount", F.col("source_file").alias("stored_from"))
    table = income.select(*key, "amount", F.lit(None).cast("string").alias("stored_from")).unionByName(added)
    amounts = table.groupBy(*key).agg(F.min("amount").alias("_least"), F.max("amount").alias("_most"), F.max("stored_from").alias("stored_from"))
    stored = F.when(F.col("_least") == F.col("_most"), F.col("_least"))
    # Copies of a workbook's amount are the usual case, so they go before anything is joined to the amounts.
    odd = facts.join(table.select(*key, "amount").distinct(), [*key, "amount"], "left_anti").join(amounts, key)
    return odd.select(
        "source_file", "row_idx", "statement_date", "pc_number", "account", F.col("amount").alias("workbook_amount"), stored.alias("stored_amount"),
        (F.col("amount") - stored).cast("decimal(38,2)").alias("difference"), "stored_from",
    )


def statement_summary(
    income: DataFrame, as_of: dt.date | str, like_for_like: bool = True
) -> DataFrame:
    """Year- and quarter-to-date sums per store, category and account, with last year's windows.

    Last year's windows end at ``as_of`` minus 12 months; with
    ``like_for_like=False`` they run to the end of last year's periods instead.
    """
    a = F.lit(str(as_of)).cast("date")
    ytd_start = F.trunc(a, "year")
    qtd_start = F.trunc(a, "quarter")
    ly_a = F.add_months(a, -12)
    ly_ytd_start = F.trunc(ly_a, "year")
    ly_qtd_start = F.trunc(ly_a, "quarter")
    ly_ytd_end = ly_a if like_for_like else F.date_add(F.add_months(ly_ytd_start, 12), -1)
    ly_qtd_end = ly_a if like_for_like else F.date_add(F.add_months(ly_qtd_start, 3), -1)
    d = F.col("statement_date")
    windows = {
        "ytd": d.between(ytd_start, a),
        "qtd": d.between(qtd_start, a),
        "ly_ytd": d.between(ly_ytd_start, ly_ytd_end),
        "ly_qtd": d.between(ly_qtd_start, ly_qtd_end),
    }
    any_window = windows["ytd"] | windows["qtd"] | windows["ly_ytd"] | windows["ly_qtd"]
    rows = income.where(F.col("category").isNotNull() & any_window)
    zero = F.lit(0).cast("decimal(38,2)")
    return rows.groupBy("pc_number", "category", "account").agg(
        *[
            F.coalesce(F.sum(F.when(cond, F.col("amount"))), zero).cast("decimal(38,2)").alias(name)
            for name, cond in windows.items()
        ]
    )


def sheet_listing(cells: DataFrame) -> DataFrame:
    """One row per workbook and sheet position with the sheet's name."""
    return cells.select("source_file", "sheet_idx", "sheet").distinct()


def workbook_table(cells: DataFrame) -> DataFrame:
    """The first sheet of each workbook as a long table under its first present row's names."""
    sheet = first_sheet(cells)
    header_row = sheet.groupBy("source_file").agg(F.min("row_idx").alias("_hrow"))
    n = F.col("number")
    integral = n.isNotNull() & (n == F.floor(n)) & (F.abs(n) < 1e15)
    number_name = F.when(integral, n.cast("long").cast("string")).otherwise(n.cast("string"))
    names = (
        sheet.join(header_row, "source_file")
        .where(F.col("row_idx") == F.col("_hrow"))
        .select("source_file", "col_idx", F.coalesce(F.col("text"), number_name).alias("_name"))
    )
    body = sheet.join(header_row, "source_file").where(F.col("row_idx") > F.col("_hrow"))
    j = body.join(names, ["source_file", "col_idx"], "left")
    return j.select(
        "source_file",
        "row_idx",
        "col_idx",
        F.coalesce(F.col("_name"), F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string"))).alias("column_name"),
        "text",
        "number",
        "cell_type",
    )


def load_report(facts: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per pc_number with a fact: its facts, those inserted, and those skipped because their key was taken."""
    every = facts.groupBy("pc_number").agg(F.count(F.lit(1)).alias("facts"))
    new = inserted.groupBy("pc_number").agg(F.count(F.lit(1)).alias("inserted"))
    report = every.join(new, "pc_number", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long"))
    return report.withColumn("skipped", F.col("facts") - F.col("inserted"))


# Labels of rows that sum up others; so does every label that starts with 'total '.
SUBTOTAL_LABELS = ("total", "gross profit", "net income")


def profit_and_loss(income: DataFrame) -> DataFrame:
    """Sales, costs, profits and margin per store and month, from detail rows only.

    Costs are stored as positive amounts. Rows outside the four sections are left out, as are subtotals.
    """
    account = F.lower(F.trim("account"))
    subtotal = F.coalesce(account.isin(*SUBTOTAL_LABELS) | account.startswith("total "), F.lit(False))
    names = dict(zip(("sales", "cost_of_goods_sold", "operating_expenses", "other_income"), SECTION_LABELS, strict=True))
    sums = [F.coalesce(F.sum(F.when(F.col("category") == label, F.col("amount"))), F.lit(0)).alias(name) for name, label in names.items()]
    detail = income.where(F.col("category").isin(*SECTION_LABELS) & ~subtotal)
    totals = detail.groupBy("pc_number", "statement_date").agg(*sums).withColumn("gross_profit", F.col("sales") - F.col("cost_of_goods_sold"))
    totals = totals.withColumn("net_income", F.col("gross_profit") - F.col("operating_expenses") + F.col("other_income"))
    margin = F.when(F.col("sales") > 0, 100 * F.col("net_income").cast("double") / F.col("sales").cast("double")).otherwise(0.0)
    money = ("sales", "cost_of_goods_sold", "gross_profit", "operating_expenses", "other_income", "net_income")
    return totals.select("pc_number", "statement_date", *[F.col(c).cast("decimal(38,2)").alias(c) for c in money], margin.alias("net_margin"))


UNMATCHED = "(unmatched)"


def revenue_reconciliation(ledger: DataFrame, income: DataFrame, store_map: DataFrame) -> DataFrame:
    """Revenue per store and month by the ledger and by the income statements, and the difference.

    Rows whose store is not in ``store_map`` are kept under '(unmatched)'. A side without rows is NULL.
    """
    positive = F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0))
    booked = ledger.groupBy("store_location", month_label("date").alias("month")).agg(positive.alias("ledger_revenue"))
    booked = booked.withColumn("store_key", F.translate(F.lower("store_location"), " -", ""))
    booked = booked.join(store_map.select("store_key", F.lit(True).alias("known")), "store_key", "left")
    booked = booked.select(F.when(F.col("known"), F.col("store_key")).alias("store_key"), "month", "ledger_revenue")
    stores = store_map.groupBy("pc_number").agg(F.min("store_key").alias("store_key"))
    stated = profit_and_loss(income).join(stores, "pc_number", "left")
    stated = stated.select("store_key", month_label("statement_date").alias("month"), F.col("sales").alias("statement_sales"))
    both = booked.unionByName(stated, allowMissingColumns=True)
    sides = [F.sum(c).cast("decimal(38,2)").alias(c) for c in ("ledger_revenue", "statement_sales")]
    totals = both.groupBy(F.coalesce("store_key", F.lit(UNMATCHED)).alias("store_key"), "month").agg(*sides)
    difference = F.coalesce("ledger_revenue", F.lit(0)) - F.coalesce("statement_sales", F.lit(0))
    return totals.withColumn("difference", difference.cast("decimal(38,2)"))


def section_totals(cells: DataFrame) -> DataFrame:
    """Every section total that a workbook states, beside the sum of the accounts above it.

    A section runs from its label to the first row labelled 'total', alone or with the section's name; sections without
    such a row are left out. One row per section and month column, whether or not the workbook's store is known.
    """
    row = F.col("row_idx")
    down = Window.partitionBy("source_file").orderBy("row_idx").rangeBetween(Window.unboundedPreceding, 0)
    rows = annotated_cells(cells).withColumn("section_row", F.max(F.when(F.col("is_section"), row)).over(down))
    label = F.lower("label")
    is_total = (label == "total") | (label == F.concat(F.lit("total "), F.lower("category")))
    rows = rows.withColumn("end_row", F.min(F.when(is_total, row)).over(Window.partitionBy("source_file", "section_row")))
    months = rows.where((row == F.col("header_row")) & F.col("statement_date").isNotNull()).select("source_file", "col_idx", "statement_date").distinct()
    sections = rows.where((row == F.col("section_row")) & F.col("end_row").isNotNull()).select("source_file", "section_row", "category", "end_row").distinct()

    amount = F.round(cell_amount(F.col("cell_type"), F.col("number"), F.col("text")), 2)
    filled = F.col("number").isNotNull() | (F.trim("text") != "") | (F.col("cell_type") == "error")
    account = (row < F.col("end_row")) & (F.col("label") != "")
    inside = rows.where((row > F.col("section_row")) & (row <= F.col("end_row")) & F.col("statement_date").isNotNull()).withColumn("_amount", amount)
    sums = inside.groupBy("source_file", "section_row", "col_idx").agg(
        F.sum(F.when(account, F.col("_amount"))).alias("accounts_total"),
        F.count_if(account & F.col("_amount").isNull() & filled).alias("unreadable_cells"),
        F.max(F.when(row == F.col("end_row"), F.col("_amount"))).cast("decimal(38,2)").alias("reported_total"),
    )
    found = sections.join(months, "source_file").join(sums, ["source_file", "section_row", "col_idx"], "left")
    total = F.coalesce("accounts_total", F.lit(0)).cast("decimal(38,2)")
    return found.select(
        "source_file",
        F.col("section_row").cast("int").alias("section_row"),
        "category",
        "statement_date",
        total.alias("accounts_total"),
        F.coalesce("unreadable_cells", F.lit(0)).cast("long").alias("unreadable_cells"),
        "reported_total",
        (F.col("reported_total") - total).cast("decimal(38,2)").alias("difference"),
    )
