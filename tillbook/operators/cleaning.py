"""Cleaning of landed ledger files: manifests, header mapping, parsing, deduplication.

Landed files arrive as two tables: ``import_files`` (one row per file, with
its header) and ``ledger_lines`` (one row per data line, fields in header
order).  Per-file decisions -- which position holds which column, whether a
file's amounts mostly parse -- are computed as small per-file tables and
joined back to the lines on ``file_id``; lines are never grouped into one
task per file for the row-level work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import (
    OPTIONAL_TEXT_COLUMNS,
    clean_date,
    is_missing,
    is_plain_number,
    normalize_name,
    parse_money,
    parse_number,
    parses_as_date,
)

ACCEPTED_SUFFIXES = (".csv", ".xlsx", ".xls")
MAX_FILE_BYTES = 100 * 1024 * 1024
DATE_NAME_TOKENS = ("date", "time", "created", "updated")
REQUIRED_COLUMNS = ("date", "amount", "category")
LEDGER_FIELD_COLUMNS = ("date", "amount", *OPTIONAL_TEXT_COLUMNS)


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_suffix(name: Column) -> Column:
    """Text from the last '.' of the file name, lower-cased; '' without a dot."""
    return F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))


def manifest(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Per file: name, suffix, size, whether the importer accepts it by type and size, and why not."""
    name = file_name(F.col("path"))
    suffix = file_suffix(name)
    ok_suffix = suffix.isin(*ACCEPTED_SUFFIXES)
    ok_size = F.col("size_bytes") <= max_bytes
    return files.select(
        "file_id",
        name.alias("file_name"),
        suffix.alias("suffix"),
        "size_bytes",
        (ok_suffix & ok_size).alias("is_valid"),
        F.when(~ok_suffix, F.lit("unsupported_suffix")).when(~ok_size, F.lit("too_large")).alias("reason"),
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): rows stored twice are copies.

    The lines are dealt out first, since looking for copies sorts whole lines, and a small compressed file can hold very many.
    """
    return lines.repartition("file_id", "line_no").dropDuplicates(["file_id", "line_no"])


def file_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: name, suffix, size, distinct data lines and its header as written."""
    counts = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("row_count"))
    m = manifest(files).select("file_id", "file_name", "suffix", "size_bytes")
    return (
        m.join(counts, "file_id", "left")
        .join(files.select("file_id", "header"), "file_id")
        .select(
            "file_id",
            "file_name",
            "suffix",
            "size_bytes",
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
            F.size("header").alias("column_count"),
            F.col("header").alias("columns"),
        )
    )


def header_columns(files: DataFrame) -> DataFrame:
    """One row per file and header position: raw name and its safe column name.

    Names that collide within a file get '_2', '_3', ... in header order.
    """
    exploded = files.select("file_id", F.posexplode("header").alias("position", "raw_name"))
    base = exploded.withColumn("_base", normalize_name(F.col("raw_name")))
    nth = F.row_number().over(Window.partitionBy("file_id", "_base").orderBy("position"))
    return base.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "raw_name",
        F.when(nth == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("_"), nth.cast("string"))).alias("column_name"),
    )


def file_layout(files: DataFrame, names: Sequence[str] = LEDGER_FIELD_COLUMNS) -> DataFrame:
    """Per file: the 0-based position of each known column (NULL when absent),
    the header length and whether any other column is present."""
    cols = header_columns(files)
    # A blank header cell has no name and counts as an unknown column.
    known = F.coalesce(F.col("column_name").isin(*names), F.lit(False))
    return cols.groupBy("file_id").agg(
        *[F.max(F.when(F.col("column_name") == n, F.col("position"))).alias(f"{n}_pos") for n in names],
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(~known).alias("n_unknown"),
        F.collect_list(F.when(~known, F.col("column_name"))).alias("unknown_columns"),
    )


def field_at(pos: str) -> Column:
    """The field at a 0-based layout position (NULL when the column is absent or the line too short)."""
    return F.get(F.col("fields"), F.col(pos))


def lines_with_layout(files: DataFrame, lines: DataFrame, need: Sequence[str]) -> DataFrame:
    """Unique lines of files whose header has every column in ``need``, with the layout attached."""
    layout = file_layout(files)
    for n in need:
        layout = layout.where(F.col(f"{n}_pos").isNotNull())
    return unique_lines(lines).join(layout, "file_id")


def coerce_dates(files: DataFrame, lines: DataFrame, year_range: tuple[int, int] = (2000, 2030)) -> DataFrame:
    """Per line of files with a date column: the field as stored and its cleaned timestamp."""
    rows = lines_with_layout(files, lines, ["date"])
    text = field_at("date_pos")
    return rows.select("file_id", "line_no", text.alias("date_text"), clean_date(text, year_range).alias("date"))


def _money_majority(rows: DataFrame, parsed: str) -> DataFrame:
    """Per file: converted when strictly more than half of its lines parse."""
    return rows.groupBy("file_id").agg(
        (F.count(parsed) * 2 > F.count(F.lit(1))).alias("converted")
    )


def coerce_money(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line of files with an amount column: the field, its money value and the file's conversion decision."""
    rows = lines_with_layout(files, lines, ["amount"])
    text = field_at("amount_pos")
    parsed = rows.select("file_id", "line_no", text.alias("amount_text"), parse_money(text).alias("_parsed"))
    decided = parsed.join(_money_majority(parsed, "_parsed"), "file_id")
    return decided.select(
        "file_id",
        "line_no",
        "amount_text",
        F.when(F.col("converted"), F.col("_parsed")).alias("amount"),
        "converted",
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line (smallest line_no) of each group of equal fields arrays per file."""
    return unique_lines(lines).groupBy("file_id", "fields").agg(F.min("line_no").alias("line_no")).select(
        "file_id", "line_no", "fields"
    )


def missing_fill_mean(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line of files with an amount column: the parsed amount, or the file's mean when missing."""
    rows = lines_with_layout(files, lines, ["amount"]).select(
        "file_id", "line_no", parse_number(field_at("amount_pos")).alias("_v")
    )
    means = rows.groupBy("file_id").agg(F.avg("_v").alias("_fill"))
    return rows.join(means, "file_id").select("file_id", "line_no", F.coalesce("_v", "_fill").alias("amount"))


def missing_fill_median(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line of files with an amount column: the parsed amount, or the file's exact median when missing."""
    from tillbook.functions.stats import exact_quantiles

    rows = lines_with_layout(files, lines, ["amount"]).select(
        "file_id", "line_no", parse_number(field_at("amount_pos")).alias("_v")
    )
    medians = exact_quantiles(rows, ["file_id"], "_v", {"_fill": 0.5}).drop("n")
    return rows.join(medians, "file_id", "left").select("file_id", "line_no", F.coalesce("_v", "_fill").alias("amount"))


def missing_fill_zero(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line of files with date and amount: typed fields with missing amounts 0 and missing text '0'."""
    rows = lines_with_layout(files, lines, ["date", "amount"])
    amount = parse_money(field_at("amount_pos"))
    texts = []
    for c in OPTIONAL_TEXT_COLUMNS:
        f = field_at(f"{c}_pos")
        texts.append(F.when(is_missing(f), F.lit("0")).otherwise(f).alias(c))
    return rows.select(
        "file_id",
        "line_no",
        clean_date(field_at("date_pos")).alias("date"),
        F.coalesce(amount, F.lit(0).cast("decimal(18,2)")).alias("amount"),
        *texts,
    )


def _tokens(name: Column) -> Column:
    return F.split(name, "_")


def column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The type of every column of every landed file: file_id, position, column_name, is_date and type.

    Numeric columns (with values, all of them plain numbers) are never dates;
    otherwise a column is a date by its name tokens, or when it has values and
    all of them parse as dates.  Any other column is a number when strictly more
    than half of the file's lines parse as money, else text.  Values are
    profiled in one aggregate per (file, position).
    """
    unique = unique_lines(lines)
    cells = unique.select("file_id", F.posexplode("fields").alias("position", "value"))
    present = ~is_missing(F.col("value"))
    stats = cells.groupBy("file_id", F.col("position").cast("int").alias("position")).agg(
        F.count_if(present).alias("_n"),
        F.count_if(present & is_plain_number(F.col("value"))).alias("_num"),
        F.count_if(present & parses_as_date(F.col("value"))).alias("_dates"),
        F.count(parse_number(F.col("value"))).alias("_money"),
    )
    sizes = unique.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    j = header_columns(files).join(stats, ["file_id", "position"], "left").join(sizes, "file_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    numeric = (n > 0) & (n == F.col("_num"))
    by_name = F.arrays_overlap(_tokens(F.col("column_name")), F.array(*[F.lit(t) for t in DATE_NAME_TOKENS]))
    by_values = (n > 0) & (n == F.coalesce(F.col("_dates"), F.lit(0)))
    is_date = ~numeric & (by_name | by_values)
    kind = F.when(is_date, "date").when(F.col("_money") * 2 > F.col("_lines"), "number").otherwise("text")
    return j.select("file_id", "position", "column_name", is_date.alias("is_date"), kind.alias("type"))


def infer_date_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and header position: whether the column holds dates."""
    return column_types(files, lines).drop("type")


def clean_typed_lines(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Convert the lines of files with any columns by the types found, without repeated and incomplete lines.

    Returns file_id, line_no and values: for each header position a struct with the value as date_value, number_value or
    text_value.  Values that don't parse are missing.  Of a file's lines that are equal in all values the first stays;
    then lines with a missing value go.  Fields beyond the header have no column and don't count.
    """
    kinds = types.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "type"))).alias("_kinds"))

    def convert(kind: Column) -> Column:
        text = F.get("fields", kind["position"])
        return F.struct(
            F.when(kind["type"] == "date", clean_date(text)).alias("date_value"),
            F.when(kind["type"] == "number", parse_number(text)).alias("number_value"),
            F.when((kind["type"] == "text") & ~is_missing(text), text).alias("text_value"),
        )

    converted = unique_lines(lines).join(kinds, "file_id").select("file_id", "line_no", F.transform("_kinds", convert).alias("values"))
    first = converted.groupBy("file_id", "values").agg(F.min("line_no").alias("line_no"))
    whole = F.forall("values", lambda v: v["date_value"].isNotNull() | v["number_value"].isNotNull() | v["text_value"].isNotNull())
    return first.where(whole).select("file_id", "line_no", "values")


def typed_report(files: DataFrame, lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per file with lines: its columns, lines before and after :func:`clean_typed_lines`, lines removed, and the score
    of what is left by :func:`quality_report` (NULL if nothing is)."""
    text = F.transform("values", lambda v: F.coalesce(v["text_value"], v["date_value"].cast("string"), v["number_value"].cast("string")))
    left = quality_report(files, cleaned.select("file_id", "line_no", text.alias("fields"))).select("file_id", F.col("rows").alias("lines_after"), "score")
    before = unique_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines_before"))
    after = F.coalesce(F.col("lines_after"), F.lit(0))
    return files.select("file_id", F.size("header").alias("columns")).join(before, "file_id").join(left, "file_id", "left").select(
        "file_id", "columns", "lines_before", after.alias("lines_after"), (F.col("lines_before") - after).alias("lines_removed"), "score"
    )


def _stackable(layout: DataFrame) -> Column:
    """Whether a file's columns are date, amount and known optional ones."""
    return layout["date_pos"].isNotNull() & layout["amount_pos"].isNotNull() & (layout["n_unknown"] == 0)


def stack_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of all files with ledger columns, stacked by column name with their text as it stands.

    The order of a header doesn't matter; columns that a file lacks are NULL in its rows.
    """
    layout = file_layout(files)
    rows = unique_lines(lines).join(layout.where(_stackable(layout)), "file_id")
    return rows.select("file_id", "line_no", *[field_at(f"{c}_pos").alias(c) for c in LEDGER_FIELD_COLUMNS])


def unstackable_files(files: DataFrame) -> DataFrame:
    """The files that :func:`stack_files` leaves out: without date or amount, or with unknown columns."""
    layout = file_layout(files)
    fit = layout.select("file_id", "unknown_columns", _stackable(layout).alias("_fits"))
    return files.select("file_id", "path").join(fit, "file_id", "left").where(~F.coalesce("_fits", F.lit(False))).drop("_fits")


def quality_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file with lines: missing cells, duplicate lines, missing required columns and a score."""
    u = unique_lines(lines)
    missing_in_line = F.size(F.filter("fields", lambda x: is_missing(x)))
    per_file = u.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing_in_line).alias("null_cells"),
    )
    distinct = u.select("file_id", "fields").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("_distinct"))
    names = header_columns(files).groupBy("file_id").agg(F.collect_list("column_name").alias("_names"))
    heads = files.select("file_id", F.size("header").alias("cols"))
    j = per_file.join(distinct, "file_id").join(heads, "file_id").join(names, "file_id", "left")
    dup = F.col("rows") - F.col("_distinct")
    required = F.array(*[F.lit(r) for r in REQUIRED_COLUMNS])
    names_or_empty = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    missing_required = F.filter(required, lambda r: ~F.array_contains(names_or_empty, r))
    penalty = F.try_divide((F.col("null_cells") + dup * F.col("cols")).cast("double"), (F.col("rows") * F.col("cols")).cast("double"))
    raw = 100.0 - 100.0 * penalty
    score = F.coalesce(F.round(F.greatest(F.lit(0.0), raw).cast("decimal(20,10)"), 2).cast("double"), F.lit(0.0))
    return j.select(
        "file_id",
        "rows",
        F.col("cols").cast("int").alias("cols"),
        F.col("null_cells").cast("long").alias("null_cells"),
        dup.alias("duplicate_rows"),
        missing_required.alias("missing_required"),
        score.alias("score"),
    )
