"""Recurrences over long series, computed in chunks of time.

A smoothed value depends on everything before it, but only through the state that
the row before it left behind, and a chunk of rows changes that state by a linear
rule. Every chunk works out its rule by itself. A small table with one row per
series and chunk then gives the state that each chunk starts from, and the chunks
compute their values independently, so one long series spreads over many tasks.
Series that fit in one chunk need no rules and are computed directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = timedelta(days=365)

Run = Callable[[np.ndarray, np.ndarray], tuple[list[np.ndarray], Sequence[float]]]


def time_chunk(chunk: timedelta) -> Column:
    return F.floor(F.unix_seconds("bar_ts") / F.lit(int(chunk.total_seconds())))


def smoothed(values: np.ndarray, start: float, weight: float) -> np.ndarray:
    """Exponential average that takes each value with ``weight`` and starts from ``start``."""
    return pd.Series(np.concatenate([[start], values])).ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]


def in_chunks(series: DataFrame, value: str, names: list[str], run: Run, first: Callable[[np.ndarray], Sequence[float]],
              opening: int, chunk: timedelta = CHUNK) -> DataFrame:
    """Add the columns ``names``, a recurrence over each symbol's ``value`` in ``bar_ts`` order.

    ``run(values, state)`` returns the new columns and the state after the last value, which must be linear in
    the state before. ``first`` makes the starting state from a series' first ``opening`` values;
    rows before the last of these get nulls. Values must not be null; rows without a symbol are left out.
    """
    rows = series.where("symbol is not null").withColumn("_chunk", time_chunk(chunk))
    columns = ", ".join(f"{name} double" for name in names)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields)
    symbol = f"symbol {series.schema['symbol'].dataType.simpleString()}"

    def ordered(part: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        part = part.sort_values("bar_ts", kind="mergesort", ignore_index=True)
        return part, part[value].to_numpy("float64")

    def rule(part: pd.DataFrame) -> pd.DataFrame:
        part, values = ordered(part)
        size = len(first(values[:opening]))
        added = run(values, np.zeros(size))[1]
        factors = [run(np.zeros(len(values)), unit)[1] for unit in np.eye(size)]
        return pd.DataFrame({"symbol": part["symbol"][:1], "_chunk": part["_chunk"][:1], "n": len(values),
                             "head": [values[:opening]], "added": [np.array(added)], "factors": [np.ravel(factors)]})

    def start(rules: pd.DataFrame) -> pd.DataFrame:
        rules = rules.sort_values("_chunk", ignore_index=True)
        state = np.array(first(np.concatenate(rules["head"].to_list())[:opening]))
        states = []
        for added, factors in zip(rules["added"], rules["factors"]):
            states.append(state)
            state = state @ factors.reshape(len(state), -1) + added
        return pd.DataFrame({"symbol": rules["symbol"], "_chunk": rules["_chunk"],
                             "before": rules["n"].cumsum() - rules["n"], "state": states})

    def finish(part: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        part, values = ordered(part)
        before, state = (0, first(values[:opening])) if starts.empty else (starts["before"][0], starts["state"][0])
        early = np.arange(len(part)) + before < opening - 1
        for name, column in zip(names, run(values, state)[0]):
            part[name] = np.where(early, np.nan, column)
        return part.drop(columns="_chunk")

    several = (rows.groupBy("symbol", "_chunk").agg(F.count("bar_ts").alias("_n"))
               .withColumn("_n", F.count("_n").over(Window.partitionBy("symbol"))).where("_n > 1"))
    rules = rows.join(several, ["symbol", "_chunk"], "left_semi").groupBy("symbol", "_chunk").applyInPandas(
        rule, f"{symbol}, _chunk long, n long, head array<double>, added array<double>, factors array<double>")
    starts = rules.groupBy("symbol").applyInPandas(start, f"{symbol}, _chunk long, before long, state array<double>")
    return rows.groupBy("symbol", "_chunk").cogroup(starts.groupBy("symbol", "_chunk")).applyInPandas(finish, f"{kept}, {columns}")
