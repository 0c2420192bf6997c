"""Unpivot a multi-ticker wide download into long (ticker, date) rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"^(open|high|low|close|adj_close|volume)__(.+)$")


def wide_tickers(columns: list[str]) -> list[str]:
    """Tickers that have a price column (close__T or adj_close__T)."""
    out = []
    for c in columns:
        m = _FIELD.match(c)
        if m and m.group(1) in ("close", "adj_close") and m.group(2) not in out:
            out.append(m.group(2))
    return out


def unpivot_wide_bars(wide: DataFrame, tickers: list[str] | None = None,
                      extra_tickers: tuple[str, ...] = ("TRNDW",)) -> DataFrame:
    """One (ticker, date, price, volume) row per ticker with a price that day.

    The price is adj_close__T when that column exists, else close__T. A ticker
    with neither column yields no rows; it never borrows another ticker's
    column. The unpivot is a narrow ``inline`` over each wide row: no shuffle.
    """
    cols = set(wide.columns)
    if tickers is None:
        tickers = wide_tickers(wide.columns) + [t for t in extra_tickers
                                                 if t not in wide_tickers(wide.columns)]
    structs = []
    for t in tickers:
        if f"adj_close__{t}" in cols:
            price = F.col(f"`adj_close__{t}`")
        elif f"close__{t}" in cols:
            price = F.col(f"`close__{t}`")
        else:
            continue
        vol = F.col(f"`volume__{t}`").cast("long") if f"volume__{t}" in cols else F.lit(None).cast("long")
        structs.append(F.struct(F.lit(t).alias("ticker"), price.cast("double").alias("price"),
                                vol.alias("volume")))
    if not structs:
        return wide.sparkSession.createDataFrame([], "ticker string, date date, price double, volume bigint")
    rows = wide.select(F.to_date("date").alias("date"), F.inline(F.array(*structs)))
    return (rows.filter(F.col("price").isNotNull() & ~F.isnan("price"))
            .select("ticker", "date", "price", "volume"))
