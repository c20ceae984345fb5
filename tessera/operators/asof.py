"""As-of lookup of interval-valid rates.

The rate of currency X at time t is that of the rate row from X to the base
currency whose closed interval ``valid_from..valid_to`` holds t; when several
do, the latest ``valid_from`` wins, then the highest ``rate_id``.  The base
currency always has rate 1.

Rather than joining every fact to every candidate row and regrouping the facts
(a shuffle of the big side), the rate table is first turned into a timeline of
disjoint half-open segments ``[start, end)``, each carrying its winning rate.
The segments are then dealt to the days on which there are facts: those that
start on such a day, and the one that already holds when it begins.  A fact
matches at most one of them, so the lookup is a single equi-join on (currency,
day) plus a range test, with no regrouping of the facts.  Days without facts
cost nothing, however long the rates are valid or the facts lie apart.  The
result is materialized and broadcast when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import micros_after, ntz
from tessera.operators.sizing import BROADCAST_MAX_ROWS, materialize


def _to_base(rates: DataFrame, base: str) -> DataFrame:
    return rates.where((F.col("to_currency") == base) & (F.col("from_currency") != base)
                       & (F.col("valid_from") <= F.col("valid_to")))


def rate_timeline(rates: DataFrame, base: str = "KZT") -> DataFrame:
    """Disjoint segments (currency, seg_start, seg_end, rate) of the time with a rate.

    A sweep over the rates of each currency in time order: the winner of a moment is the
    latest to start of those still valid.  The rate table grows with the calendar only.
    """
    schema = "currency string, seg_start timestamp_ntz, seg_end timestamp_ntz, rate decimal(18,6)"
    rows = _to_base(rates, base).select(F.col("from_currency").alias("currency"), "valid_from", "rate_id",
                                        micros_after(F.col("valid_to")).alias("until"), "rate")

    def sweep(table: pa.Table) -> pa.Table:
        micros = lambda c: table.column(c).cast(pa.int64()).to_pylist()
        held = sorted(zip(micros("valid_from"), micros("rate_id"), micros("until"), table.column("rate").to_pylist()))
        out, open_rates, i = [], [], 0
        now = held[0][0]
        while i < len(held) or open_rates:
            while i < len(held) and held[i][0] <= now:
                open_rates.append(held[i])
                i += 1
            while open_rates and open_rates[-1][2] <= now:
                open_rates.pop()
            if not open_rates:
                now = held[i][0] if i < len(held) else now
                continue
            end = min(open_rates[-1][2], held[i][0]) if i < len(held) else open_rates[-1][2]
            out.append((now, end, open_rates[-1][3]))
            now = end
        starts, ends, values = zip(*out)
        return pa.table({"currency": pa.array([table.column("currency")[0].as_py()] * len(out), pa.string()),
                         "seg_start": pa.array(starts, pa.int64()).cast(pa.timestamp("us")),
                         "seg_end": pa.array(ends, pa.int64()).cast(pa.timestamp("us")),
                         "rate": pa.array(values, pa.decimal128(18, 6))})

    return rows.groupBy("currency").applyInArrow(sweep, schema)


def on_days(timeline: DataFrame, days: DataFrame) -> DataFrame:
    """The segments of ``timeline`` that touch each ``day`` of ``days``."""
    begun = timeline.select("currency", F.to_date("seg_start").alias("day"), "seg_start", "seg_end", "rate")
    starting = begun.join(days, "day").select("currency", "day", "seg_start", "seg_end", "rate")
    # the last segment that started before a day may still hold when it begins
    currencies = [r["currency"] for r in timeline.select("currency").distinct().collect()]
    midnights = days.select(F.explode(F.array(*map(F.lit, currencies)).cast("array<string>")).alias("currency"), "day").select(
        "currency", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(None).cast(timeline.schema).alias("held"), "day")
    events = timeline.select("currency", F.col("seg_start").alias("at"), F.struct(*timeline.columns).alias("held"),
                             F.lit(None).cast("date").alias("day")).unionByName(midnights)
    earlier = Window.partitionBy("currency").orderBy("at", F.desc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, 0)
    holding = events.withColumn("held", F.last("held", ignorenulls=True).over(earlier)).where(
        F.col("day").isNotNull() & (F.col("held.seg_end") > F.col("at")))
    return starting.unionByName(holding.select("currency", "day", "held.seg_start", "held.seg_end", "held.rate"))


class RateBook:
    """Rates to one base currency, for as-of lookups.

    A lookup builds the timeline of the days that its facts cover, computes it
    once into the shared checkpoint folder and counts its rows; it is broadcast
    only below a limit and otherwise joined by shuffle on (currency, day).
    """

    def __init__(self, rates: DataFrame, base: str = "KZT", max_rows: int = BROADCAST_MAX_ROWS):
        self.rates, self.base, self.max_rows = rates, base, max_rows

    def _sized(self, rows: DataFrame) -> DataFrame:
        stored = materialize(rows)
        return F.broadcast(stored) if stored.count() <= self.max_rows else stored

    def _by_day(self, times: DataFrame, at: str) -> DataFrame:
        days = materialize(times.select(F.to_date(at).alias("day")).where(F.col("day").isNotNull()).distinct())
        return self._sized(on_days(materialize(rate_timeline(self.rates, self.base)), days))

    def lookup(self, facts: DataFrame, currency: str, at: str, out: str = "rate",
               times: DataFrame | None = None) -> DataFrame:
        """``facts`` with column ``out``: the rate of ``currency`` at time ``at``.
        ``times`` is a table that has all values of ``at`` and is cheaper to read
        than ``facts``, if there is one."""
        t = self._by_day(facts if times is None else times, at).select(
            F.col("currency").alias("_cur"), F.col("day").alias("_day"), F.col("seg_start").alias("_s"),
            F.col("seg_end").alias("_e"), F.col("rate").alias("_rate"))
        joined = facts.join(
            t,
            (facts[currency] == t["_cur"]) & (F.to_date(facts[at]) == t["_day"])
            & (t["_s"] <= facts[at]) & (facts[at] < t["_e"]),
            "left",
        )
        rate = F.when(F.col(currency) == self.base, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("_rate"))
        return joined.withColumn(out, rate.cast("decimal(18,6)")).drop("_cur", "_day", "_s", "_e", "_rate")

    def at(self, when: dt.datetime | str) -> DataFrame:
        """One row per currency with its rate at a fixed time (base included)."""
        ts = ntz(when)
        current = (_to_base(self.rates, self.base).where((F.col("valid_from") <= ts) & (ts <= F.col("valid_to")))
                   .groupBy(F.col("from_currency").alias("currency"))
                   .agg(F.max_by("rate", F.struct("valid_from", "rate_id")).alias("rate")))
        base = self.rates.sparkSession.createDataFrame([(self.base,)], "currency string").select(
            "currency", F.lit(1).cast("decimal(18,6)").alias("rate"))
        return self._sized(current.unionByName(base))
