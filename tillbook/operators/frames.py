"""Cleaning steps for any DataFrame: column names, duplicates, missing values, quality score.

These are the table-level forms of the landed-line rules, for data that is
already a typed table (an imported batch, a CSV read with a header, a
rewritten ledger).  Per-column decisions are made from one aggregate and
applied as column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.stats import exact_quantiles
from tillbook.functions.text import clean_date, is_missing, is_plain_number, parse_number, parses_as_date
from tillbook.operators.cleaning import DATE_NAME_TOKENS
from tillbook.operators.metrics import attach_one_row

MISSING_STRATEGIES = ("drop", "fill_mean", "fill_median", "fill_zero")
REQUIRED_COLUMNS = ("date", "amount", "category")
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def safe_name(raw: str) -> str:
    """Trim, lower-case, each space to '_', keep only a-z, 0-9 and '_'."""
    return re.sub(r"[^a-z0-9_]", "", raw.strip().lower().replace(" ", "_"))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to safe names; names that collide get '_2', '_3', ... in column order."""
    seen: dict[str, int] = {}
    names = []
    for raw in df.columns:
        base = safe_name(raw)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


# Rows that one task sorts to find repeats among them.
REPEAT_TASK_ROWS = 500_000


def remove_duplicates(df: DataFrame, subset: Sequence[str] | None = None, order_by: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """Keep one row per duplicate group; NULLs compare equal.

    Without ``subset`` whole rows are compared.  With ``subset`` the row kept
    is the first by ``order_by`` (required, so the choice never depends on
    file order), picked by a grouped ``min_by``.  That sorts whole rows, so they
    are first dealt out by ``subset``: into tasks of about REPEAT_TASK_ROWS if
    ``rows``, the size of ``df``, is given, else into the session's number.
    """
    if not subset:
        return df.dropDuplicates()
    if not order_by:
        raise ValueError("order_by is needed to choose the first row of each duplicate group")
    rest = [c for c in df.columns if c not in subset]
    if not rest:
        return df.dropDuplicates(list(subset))
    first = F.min_by(F.struct(*rest), F.struct(*order_by)).alias("_first")
    tasks = [] if rows is None else [max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // REPEAT_TASK_ROWS)]
    return df.repartition(*tasks, *subset).groupBy(*subset).agg(first).select(*subset, "_first.*").select(*df.columns)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def handle_missing(df: DataFrame, strategy: str = "drop") -> DataFrame:
    """Drop rows with any NULL, or fill numeric NULLs with the column mean, exact median or 0.

    ``fill_zero`` also fills text columns with '0'; dates stay NULL.
    """
    if strategy not in MISSING_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {MISSING_STRATEGIES}")
    if strategy == "drop":
        return df.na.drop("any")
    numeric = _numeric_columns(df)
    if strategy == "fill_zero":
        out = df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in numeric})
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        return out.withColumns({c: F.coalesce(F.col(c), F.lit("0")) for c in texts})
    if not numeric:
        return df
    if strategy == "fill_mean":
        fills = df.agg(*[F.avg(c).alias(f"_fill_{c}") for c in numeric])
    else:
        parts = []
        for c in numeric:
            parts.append(exact_quantiles(df.select(F.col(c).cast("double").alias("_v")), [], "_v", {f"_fill_{c}": 0.5}).drop("n"))
        fills = parts[0]
        for p in parts[1:]:
            fills = attach_one_row(fills, p)
    filled = attach_one_row(df, fills)
    return filled.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)) for c in numeric}
    ).select(*df.columns)


def find_types(df: DataFrame) -> dict[str, str]:
    """'date', 'number' or 'text' for each text column, decided by one aggregate over the table.

    A column is a date by a word of its name or if all its values parse as dates, unless all are plain numbers; a number
    if more than half of the rows parse as money; else text.  Columns of other types are left out.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return {}
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(texts):
        value = F.col(f"`{name}`")
        present = ~is_missing(value)
        tests = {"n": F.lit(True), "numbers": is_plain_number(value), "dates": parses_as_date(value), "money": parse_number(value).isNotNull()}
        counts += [F.count_if(present & test).alias(f"{test_name}{i}") for test_name, test in tests.items()]
    found = df.agg(*counts).first()
    types = {}
    for i, name in enumerate(texts):
        n, numbers, dates, money = (found[f"{c}{i}"] for c in ("n", "numbers", "dates", "money"))
        named = not set(DATE_NAME_TOKENS).isdisjoint(safe_name(name).split("_"))
        is_date = not (n and n == numbers) and (named or bool(n) and n == dates)
        types[name] = "date" if is_date else "number" if 2 * money > found["rows"] else "text"
    return types


def convert_types(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Turn text columns into timestamps and numbers, by `types` or as :func:`find_types` decides.

    Values that don't parse and the usual marks for missing values become NULL.
    """
    as_type = {"date": clean_date, "number": parse_number, "text": lambda value: F.when(~is_missing(value), value)}
    found = find_types(df) if types is None else types
    return df.select(*[as_type[found[c]](F.col(f"`{c}`")).alias(c) if c in found else F.col(f"`{c}`") for c in df.columns])


def clean_table(df: DataFrame, strategy: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Clean a table whose columns aren't known: names, types, repeated rows and missing values.

    Returns the clean table and the :func:`quality_report` of the typed table before rows went.
    """
    typed = convert_types(clean_column_names(df))
    return handle_missing(remove_duplicates(typed), strategy), quality_report(typed)


def quality_report(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: rows, columns, NULL cells, duplicate rows (extra copies), missing required
    columns and a score = max(0, 100 - 100*(nulls + duplicates*cols)/(rows*cols)), 2 places.

    Duplicates are counted from a grouped count over all columns, which treats
    NULLs as equal (a distinct count would skip rows holding a NULL).
    """
    cols = df.columns
    n_cols = len(cols)
    null_cells = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long")) if cols else F.lit(0)
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")) if cols else None
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(null_cells), F.lit(0)).alias("null_cells"))
    dup = copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicate_rows"))
    missing = [r for r in required if r not in cols]
    out = attach_one_row(totals, dup)
    denom = F.col("rows") * F.lit(n_cols)
    raw = F.lit(100.0) - F.lit(100.0) * (F.col("null_cells") + F.col("duplicate_rows") * F.lit(n_cols)) / denom
    score = F.when(denom == 0, F.lit(0.0)).otherwise(F.round(F.greatest(F.lit(0.0), raw).cast("decimal(20,10)"), 2).cast("double"))
    missing_col: Column = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
    return out.select(
        "rows",
        F.lit(n_cols).alias("columns"),
        "null_cells",
        "duplicate_rows",
        missing_col.alias("missing_required"),
        score.alias("score"),
    )


def stack_reports(reports: dict[str, DataFrame], label: str = "report") -> DataFrame:
    """UNION ALL of same-shaped reports, each tagged with its name in a ``label`` column."""
    parts = [df.withColumn(label, F.lit(name)) for name, df in reports.items()]
    if not parts:
        raise ValueError("no reports to stack")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(label, *[c for c in out.columns if c != label])


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns a batch lacks are NULL in its rows."""
    if not batches:
        raise ValueError("no batches to stack")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
