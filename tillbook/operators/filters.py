"""Row filters of the ledger, written so Catalyst pushes them to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import whole_day_bounds
from tillbook.sources.tables import LEDGER_COLUMNS


def date_range(ledger: DataFrame, start: str, end: str, date: str = "date") -> DataFrame:
    """Rows with start <= date < end + 1 day: the whole end day is included."""
    return ledger.where(whole_day_bounds(F.col(date), start, end))


def members(
    ledger: DataFrame,
    stores: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    store: str = "store_location",
    category: str = "category",
) -> DataFrame:
    """Store and category membership, ANDed; an empty or missing list imposes no condition."""
    out = ledger
    if stores:
        out = out.where(F.col(store).isin(list(stores)))
    if categories:
        out = out.where(F.col(category).isin(list(categories)))
    return out


def amount_range(
    ledger: DataFrame,
    categories: Sequence[str] | None,
    bounds: tuple[float, float] | None,
    amount: str = "amount",
    category: str = "category",
) -> DataFrame:
    """Category membership and an inclusive range on the signed amount."""
    out = members(ledger, None, categories, category=category)
    if bounds is not None:
        lo, hi = bounds
        out = out.where(F.col(amount).between(F.lit(lo).cast("decimal(18,2)"), F.lit(hi).cast("decimal(18,2)")))
    return out


def known_store_rows(ledger: DataFrame, start: str, end: str, store: str = "store_location", date: str = "date") -> DataFrame:
    """Rows in the date range whose store is neither NULL nor ''."""
    return date_range(ledger, start, end, date).where(F.col(store).isNotNull() & (F.col(store) != ""))


def latest_transactions(ledger: DataFrame, n: int = 1000, date: str = "date", key: str = "id", newest_first: bool = True) -> DataFrame:
    """The n newest (or oldest) rows, ranked 1..n; ties on date go to the larger key first.

    ``orderBy().limit()`` plans as a top-k per partition followed by one small
    merge, so no full sort of the ledger happens.
    """
    order = [F.col(date).desc(), F.col(key).desc()] if newest_first else [F.col(date).asc(), F.col(key).asc()]
    top = ledger.select(*LEDGER_COLUMNS).orderBy(*order).limit(n)
    # At most n rows remain; ranking them in one partition is bounded by n.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *LEDGER_COLUMNS)
