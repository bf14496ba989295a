"""Portfolio reports over the daily valuation: period-end values, dividends, returns and mix.

Every report takes the daily valuation as a DataFrame, so it runs the same over a freshly built
valuation or over the stored, year-partitioned table (where the year filter prunes partitions).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_age
from ledgerline.functions.numbers import pct
from ledgerline.operators.calendars import period_starts
from ledgerline.operators.hierarchy import cut_lineage
from ledgerline.operators.recurrence import iterate_states
from ledgerline.operators.relational import rows_on_first_date, rows_on_last_date, top_rank
from ledgerline.plans.holdings import holdings
from ledgerline.plans.prices import merge_price_feed
from ledgerline.plans.valuation import END_DATE, daily_valuation, filled_daily_closes, valuation_on_day
from ledgerline.sources.tables import Tables


def _running(keys, order):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _trailing(keys, order, n):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, Window.currentRow)


def period_end_value(daily: DataFrame, grain: str = "year") -> DataFrame:
    """Sum per portfolio and period of each ticker's value on its last valued day of the period.

    Every lot dated on that day counts. ``rank() = 1`` lets Spark cut each partition down to the
    last day before the shuffle, so only period-end rows are exchanged.
    """
    periods = {"year": F.year("date")}
    if grain == "month":
        periods["month"] = F.month("date")
    elif grain != "year":
        raise ValueError(f"grain must be 'year' or 'month', not {grain!r}")
    period_cols = list(periods)
    d = daily.select("portfolio", "ticker", "date", "portfolio_value",
                     *[c.alias(n) for n, c in periods.items()])
    last = rows_on_last_date(d, ["portfolio", "ticker", *period_cols])
    name = f"{grain}_end_value"
    return (last.groupBy("portfolio", *period_cols)
            .agg(F.sum("portfolio_value").cast("decimal(31,2)").alias(name))
            .select("portfolio", *[F.col(c).cast("int").alias(c) for c in period_cols], name))


def rolling_month_end_value(daily: DataFrame, n: int = 3, month_end: DataFrame | None = None) -> DataFrame:
    """Month-end value with the mean of it and up to ``n - 1`` preceding month rows.

    ``month_end`` may pass month-end values already computed (for example from the feeds).
    """
    m = month_end if month_end is not None else period_end_value(daily, "month")
    w = _trailing(["portfolio"], ["year", "month"], n)
    return m.withColumn(f"rolling_avg_{n}", F.avg(F.col("month_end_value").cast("double")).over(w))


def yearly_dividends(daily: DataFrame, by: str = "portfolio") -> DataFrame:
    """Dividends received per ``by`` and calendar year with valuation rows."""
    return (daily.groupBy(by, F.year("date").cast("int").alias("year"))
            .agg(F.sum("received_dividends").cast("decimal(31,2)").alias("dividends")))


def summarise_dividends(yearly: DataFrame, by: str = "portfolio", n: int = 3) -> DataFrame:
    """Running total and trailing ``n``-row mean of yearly dividends per ``by``."""
    return yearly.select(by, "year", "dividends",
                         F.sum("dividends").over(_running([by], ["year"])).cast("decimal(38,2)").alias("running_total"),
                         F.avg(F.col("dividends").cast("double")).over(_trailing([by], ["year"], n))
                         .alias(f"trailing_avg_{n}"))


def dividend_summary(daily: DataFrame, by: str = "portfolio", n: int = 3) -> DataFrame:
    """Yearly dividends per ``by`` with a running total and a trailing ``n``-row mean."""
    return summarise_dividends(yearly_dividends(daily, by), by, n)


def yearly_dividends_from_feeds(quotes: DataFrame, dividends: DataFrame, lots: DataFrame, by: str = "portfolio",
                                end: dt.date = END_DATE) -> DataFrame:
    return yearly_dividends_from_prices(merge_price_feed(quotes, dividends), lots, by, end)


def yearly_dividends_from_prices(prices: DataFrame, lots: DataFrame, by: str = "portfolio",
                                 end: dt.date = END_DATE) -> DataFrame:
    """``yearly_dividends`` of the daily valuation, touching only dividend days.

    A lot receives a dividend on each priced day from its lot date to ``end`` whose dividend is
    not zero; every other valuation row adds 0.00. Lots are expanded to their years and joined to
    the dividend days on (ticker, year), which spreads a widely held ticker over its years. The
    groups are every (``by``, year) with valuation rows, that is every year a lot is held.
    """
    h = holdings(lots).where(F.col("lot_date") <= F.lit(end)).withColumnRenamed("portfolio_name", "portfolio")
    paid = (prices
            .where((F.col("dividend_amount") != 0) & (F.col("date") <= F.lit(end)))
            .select("ticker", "date", "dividend_amount", F.year("date").alias("year")))
    lot_years = h.select(by, "ticker", "lot_date", "shares",
                         F.explode(F.sequence(F.year("lot_date"), F.lit(end.year))).alias("year"))
    received = (lot_years.join(paid, ["ticker", "year"])
                .where(F.col("date") >= F.col("lot_date"))
                .groupBy(by, "year").agg(F.sum(F.col("shares") * F.col("dividend_amount")).alias("_d")))
    groups = lot_years.select(by, "year").distinct()
    return (groups.join(received, [by, "year"], "left")
            .select(by, F.col("year").cast("int").alias("year"),
                    F.coalesce("_d", F.lit(0)).cast("decimal(31,2)").alias("dividends")))


def quarter_start_values(daily: DataFrame) -> DataFrame:
    """Per portfolio and quarter, the summed value on the portfolio's first valued day of it."""
    d = daily.select("portfolio", "date", "portfolio_value",
                     F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter"))
    first = rows_on_first_date(d, ["portfolio", "year", "quarter"])
    return (first.groupBy("portfolio", "year", "quarter")
            .agg(F.sum("portfolio_value").cast("decimal(31,2)").alias("start_value")))


def quarter_start_values_from_feeds(quotes: DataFrame, dividends: DataFrame, lots: DataFrame,
                                    end: dt.date = END_DATE) -> DataFrame:
    """``quarter_start_values`` of the daily valuation, valuing only each quarter's first valued day.

    A portfolio's first valued day in a quarter is the earliest of its lots' first days there
    (the quarter start, or the lot date for a lot bought within the quarter); every lot dated on or
    before that day is valued. Lots are expanded to quarters, not days.
    """
    h = holdings(lots).where(F.col("lot_date") <= F.lit(end)).withColumnRenamed("portfolio_name", "portfolio")
    filled = filled_daily_closes(merge_price_feed(quotes, dividends), holdings(lots), end)
    quarters = F.sequence(F.trunc("lot_date", "quarter"), F.trunc(F.lit(end), "quarter"), F.expr("INTERVAL 3 MONTHS"))
    lot_q = h.select("portfolio", "ticker", "lot_date", "shares", F.explode(quarters).alias("q_start"))
    lot_q = lot_q.withColumn("_first", F.greatest("lot_date", "q_start"))
    firsts = lot_q.groupBy("portfolio", "q_start").agg(F.min("_first").alias("date"))
    held = (lot_q.join(firsts, ["portfolio", "q_start"]).where(F.col("lot_date") <= F.col("date"))
            .join(filled.select("ticker", "date", "closing_price"), ["ticker", "date"], "left"))
    return (held.groupBy("portfolio", F.year("q_start").cast("int").alias("year"),
                         F.quarter("q_start").cast("int").alias("quarter"))
            .agg(F.sum((F.col("shares") * F.col("closing_price")).cast("decimal(21,2)")).cast("decimal(31,2)")
                 .alias("start_value")))


def quarterly_returns(daily: DataFrame | None, starts: DataFrame | None = None) -> DataFrame:
    """Return from each quarter's first valued day to the next quarter's, per portfolio."""
    q = starts if starts is not None else quarter_start_values(daily)
    w = Window.partitionBy("portfolio").orderBy("year", "quarter")
    q = q.withColumn("end_value", F.lead("start_value").over(w))
    return q.select(
        "portfolio", "year", "quarter", "start_value", "end_value",
        pct(F.col("end_value") - F.col("start_value"), F.col("start_value"), scale=2).alias("return_pct"),
        F.sum("start_value").over(_running(["portfolio", "year"], ["quarter"])).cast("decimal(38,2)")
         .alias("running_start"))


def value_change(daily: DataFrame | None, month_end: DataFrame | None = None) -> DataFrame:
    """Monthly and yearly value with the change from the portfolio's preceding period row.

    Lots never expire, so a year ends with the value of its last month.
    """
    month_end = month_end if month_end is not None else period_end_value(daily, "month")
    year_end = month_end.groupBy("portfolio", "year").agg(F.max_by("month_end_value", "month").alias("year_end_value"))
    m = month_end.select(
        "portfolio", F.lit("month").alias("grain"), F.make_date("year", "month", F.lit(1)).alias("period_start"),
        F.col("month_end_value").alias("value"))
    y = year_end.select(
        "portfolio", F.lit("year").alias("grain"), F.make_date("year", F.lit(1), F.lit(1)).alias("period_start"),
        F.col("year_end_value").alias("value"))
    both = m.unionByName(y)
    w = Window.partitionBy("portfolio", "grain").orderBy("period_start")
    prev = F.lag("value").over(w)
    out = both.withColumn("previous_value", prev)
    return out.select("portfolio", "grain", "period_start", "value", "previous_value",
                      (F.col("value") - F.col("previous_value")).cast("decimal(32,2)").alias("change"),
                      pct(F.col("value") - F.col("previous_value"), F.col("previous_value"), scale=2)
                      .alias("change_pct"))


def restated_month_ends(before: DataFrame, after: DataFrame) -> DataFrame:
    """Month-end values that an earlier run lacked or valued differently, with its value."""
    key = ["portfolio", "year", "month"]
    earlier = before.select(*key, F.col("month_end_value").alias("previous_value"), F.lit(True).alias("_known"))
    joined = after.join(earlier, key, "left")
    return joined.where(F.col("_known").isNull() | ~F.col("previous_value").eqNullSafe(F.col("month_end_value"))).select(
        *key, "previous_value", "month_end_value")


def dividend_yield(daily: DataFrame | None, yearly: DataFrame | None = None,
                   year_end: DataFrame | None = None) -> DataFrame:
    """Dividends received in the year over the year-end value, per portfolio."""
    d = yearly if yearly is not None else yearly_dividends(daily, "portfolio")
    y = year_end if year_end is not None else period_end_value(daily, "year")
    j = d.join(y, ["portfolio", "year"])
    return j.select("portfolio", "year", "dividends", "year_end_value",
                    pct(F.col("dividends"), F.col("year_end_value"), scale=2).alias("yield_pct"))


def sector_allocation(daily: DataFrame, securities: DataFrame, as_of: dt.date = END_DATE) -> DataFrame:
    """Value and share of each sector per portfolio on ``as_of``; unknown sectors are 'Unknown'."""
    day = daily.where(F.col("date") == F.lit(as_of)).select("portfolio", "ticker", "portfolio_value")
    sectors = securities.select("ticker", "sector")
    j = day.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("Unknown")))
    s = (j.groupBy("portfolio", "sector")
         .agg(F.coalesce(F.sum("portfolio_value"), F.lit(0)).cast("decimal(31,2)").alias("value")))
    total = F.sum("value").over(Window.partitionBy("portfolio"))
    return s.select("portfolio", "sector", "value", pct(F.col("value"), total, scale=2).alias("share_pct"))


def largest_positions(daily: DataFrame, as_of: dt.date = END_DATE, k: int = 3) -> DataFrame:
    """Top ``k`` tickers by value per portfolio on ``as_of``; ties share a rank and are all kept."""
    day = daily.where(F.col("date") == F.lit(as_of))
    pos = (day.groupBy("portfolio", "ticker").agg(F.sum("portfolio_value").cast("decimal(31,2)").alias("value"))
           .where(F.col("value").isNotNull()))
    ranked = top_rank(pos, ["portfolio"], [F.col("value").desc()], k, rank_col="rank")
    return ranked.select("portfolio", "ticker", "value", F.col("rank").cast("int"))


def portfolio_daily_totals(daily: DataFrame) -> DataFrame:
    """Daily total value, dividends and positions per portfolio, with its share of all portfolios."""
    # Sum per ticker first, so positions is a plain count and no distinct aggregate is expanded.
    per_ticker = (daily.groupBy("portfolio", "date", "ticker")
                  .agg(F.sum("portfolio_value").alias("_v"), F.sum("received_dividends").alias("_d")))
    t = (per_ticker.groupBy("portfolio", "date")
         .agg(F.sum("_v").cast("decimal(31,2)").alias("total_value"),
              F.sum("_d").cast("decimal(31,2)").alias("dividends"),
              F.count(F.lit(1)).alias("positions")))
    # Stored, as it is needed twice and working it out takes every day of every lot.
    t = cut_lineage(t)
    # Summed per date within each task first: a window would gather all portfolios of a date in one. That leaves one
    # row for each calendar day, however many portfolios there are, so it can always be broadcast.
    everyone = t.groupBy("date").agg(F.sum("total_value").alias("_all"))
    return t.join(F.broadcast(everyone), "date").select("portfolio", "date", "total_value", "dividends", "positions",
                    pct(F.col("total_value"), F.col("_all"), scale=2, places=4, precision=14).alias("share_of_all_pct"))


def daily_totals(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("portfolio", "date")
            .agg(F.sum("portfolio_value").alias("total")))


def portfolio_value_stats(daily: DataFrame) -> DataFrame:
    """Median, 90th percentile and standard deviations of daily totals per portfolio and year."""
    t = daily_totals(daily).withColumn("year", F.year("date").cast("int")).withColumn(
        "total", F.col("total").cast("double"))
    return (t.groupBy("portfolio", "year")
            .agg(F.count("total").alias("days"),
                 F.percentile("total", 0.5).alias("median"),
                 F.percentile("total", 0.9).alias("p90"),
                 F.stddev_pop("total").alias("stddev_pop"),
                 F.stddev_samp("total").alias("stddev_samp")))


def portfolio_value_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of daily totals; a mergeable sketch per group."""
    t = daily_totals(daily).withColumn("year", F.year("date").cast("int")).withColumn(
        "total", F.col("total").cast("double"))
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (t.groupBy("portfolio", "year").agg(F.count("total").alias("days"), q.alias("_q"))
            .select("portfolio", "year", "days", *[F.col("_q")[i].alias(n) for i, n in
                                                   enumerate(["q25", "q50", "q75", "q90"])]))


def portfolio_ticker_list(hold: DataFrame) -> DataFrame:
    """Tickers each portfolio holds, comma-separated in ascending order, with lot count and first date."""
    return (hold.groupBy("portfolio_name")
            .agg(F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers"),
                 F.count(F.lit(1)).alias("lots"),
                 F.min("lot_date").alias("first_lot_date")))


def security_coverage(securities: DataFrame, quotes: DataFrame, hold: DataFrame) -> DataFrame:
    """Every ticker in reference data, quotes or holdings, with where it appears."""
    s = securities.select("ticker").distinct().withColumn("in_securities", F.lit(True))
    q = quotes.groupBy("ticker").agg(F.min("trade_date").alias("first_quote"),
                                     F.max("trade_date").alias("last_quote"))
    h = hold.groupBy("ticker").agg(F.count_distinct("portfolio_name").alias("portfolios"))
    j = s.join(q, "ticker", "full").join(h, "ticker", "full")
    return j.select("ticker",
                    F.coalesce("in_securities", F.lit(False)).alias("in_securities"),
                    F.col("first_quote").isNotNull().alias("quoted"),
                    F.col("portfolios").isNotNull().alias("held"),
                    F.coalesce("portfolios", F.lit(0).cast("long")).alias("portfolios"),
                    "first_quote", "last_quote")


def lot_holding_age(hold: DataFrame, as_of: dt.date = END_DATE) -> DataFrame:
    """Calendar age of each lot at ``as_of`` as years, months and days."""
    a = F.lit(as_of)
    age = calendar_age(a, F.col("lot_date"))
    return (hold.where(F.col("lot_date") <= a)
            .select("portfolio_name", "ticker", "lot_date",
                    age["years"].alias("years"), age["months"].alias("months"), age["days"].alias("days"),
                    (age["years"] * 12 + age["months"]).cast("int").alias("total_months"),
                    F.datediff(a, F.col("lot_date")).cast("int").alias("held_days")))


def value_projection(year_end: DataFrame, yearly: DataFrame, years: int = 5) -> DataFrame:
    """Project each portfolio's value forward ``years`` years from its latest year end.

    ``year_end`` holds the year-end values and ``yearly`` the dividends of each portfolio and year.

    Seeds: the latest year-end value, the mean yearly growth of year-end values (excluding
    dividends) and the latest dividend yield. Each year the value grows and the dividends it pays
    are reinvested: value' = value × (1 + growth + yield), dividends' = value × yield.
    """
    w = Window.partitionBy("portfolio").orderBy("year")
    ye = year_end.withColumn("_g", F.try_divide(F.col("year_end_value").cast("double"),
                                          F.lag("year_end_value").over(w).cast("double")) - 1)
    j = ye.join(yearly, ["portfolio", "year"], "left")
    seeds = (j.groupBy("portfolio")
             .agg(F.max_by("year", "year").alias("year"), F.max_by("year_end_value", "year").alias("value"),
                  F.coalesce(F.avg("_g"), F.lit(0.0)).alias("growth"),
                  F.coalesce(F.max_by(F.try_divide(F.col("dividends").cast("double"),
                                                   F.col("year_end_value").cast("double")), "year"),
                             F.lit(0.0)).alias("yield"))
             .where(F.col("value").isNotNull()))
    init = {"year": F.col("year"), "value": F.col("value").cast("double"), "dividends": F.lit(0.0),
            "growth": F.col("growth"), "yield": F.col("yield")}

    def step(s):
        return {"year": s["year"] + 1, "value": s["value"] * (1 + s["growth"] + s["yield"]),
                "dividends": s["value"] * s["yield"], "growth": s["growth"], "yield": s["yield"]}

    out = iterate_states(seeds, ["portfolio"], init, step, years)
    return out.select("portfolio", "step", F.col("year").cast("int"),
                      F.round("value", 2).alias("projected_value"), F.round("dividends", 2).alias("projected_dividends"),
                      "growth", "yield")


PERIOD_STARTS = {"month": 12, "quarter": 8, "year": 5}


def period_start_values(quotes: DataFrame, dividends: DataFrame, lots: DataFrame, as_of: dt.date = END_DATE,
                        periods: Mapping[str, int] = PERIOD_STARTS) -> DataFrame:
    """Each portfolio's value on the first days of its latest months, quarters and years.

    Only those days are valued. A portfolio has a row for each start; its value is NULL before the first
    lot or price.
    """
    h = holdings(lots).where(F.col("lot_date") <= F.lit(as_of))
    starts = period_starts(h.select(F.col("portfolio_name").alias("portfolio")).distinct().withColumn("as_of", F.lit(as_of)),
                           "as_of", periods, ["portfolio"])
    days = starts.select(F.col("start_date").alias("date"), "portfolio").distinct()
    closes = filled_daily_closes(merge_price_feed(quotes, dividends), h, as_of).select("ticker", "date", "closing_price")
    held = h.select("ticker", "lot_date", "shares", F.col("portfolio_name").alias("portfolio")).join(days, "portfolio").where(
        F.col("lot_date") <= F.col("date"))
    values = (held.join(closes, ["ticker", "date"], "left").groupBy("portfolio", F.col("date").alias("start_date"))
              .agg(F.sum((F.col("shares") * F.col("closing_price")).cast("decimal(21,2)")).cast("decimal(31,2)").alias("value")))
    return starts.join(values, ["portfolio", "start_date"], "left").select("portfolio", "period", "start_date", "value")


def period_end_lot_values(quotes: DataFrame, dividends: DataFrame, lots: DataFrame, grain: str = "year",
                          end: dt.date = END_DATE) -> DataFrame:
    return lot_values_at_period_ends(merge_price_feed(quotes, dividends), lots, grain, end)


def lot_values_at_period_ends(prices: DataFrame, lots: DataFrame, grain: str = "year", end: dt.date = END_DATE) -> DataFrame:
    """Each lot's value on the last valued day of every period it is held, from merged prices.

    Every lot has a valuation row on every day from its lot date to ``end``, so the last valued day
    of a (portfolio, ticker, period) is the period's last day, or ``end`` in the final period, and
    every lot dated on or before it counts. Closes are still filled forward over every day of each
    ticker's spine, but lots are expanded only to their period ends: lots × periods rows instead of
    lots × days. Returns ``portfolio, ticker, date, portfolio_value``.
    """
    if grain not in ("year", "month"):
        raise ValueError(f"grain must be 'year' or 'month', not {grain!r}")
    h = holdings(lots)
    filled = filled_daily_closes(prices, h, end)
    stop = F.lit(end)
    if grain == "year":
        ends = F.transform(F.sequence(F.year("lot_date"), F.year(stop)),
                           lambda y: F.least(F.make_date(y, F.lit(12), F.lit(31)), stop))
        is_end = (F.month("date") == 12) & (F.dayofmonth("date") == 31)
    else:
        ends = F.transform(F.sequence(F.trunc("lot_date", "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH")),
                           lambda m: F.least(F.last_day(m), stop))
        is_end = F.col("date") == F.last_day("date")
    closes = filled.where(is_end | (F.col("date") == stop)).select("ticker", "date", "closing_price")
    lot_ends = (h.where(F.col("lot_date") <= stop)
                .select("ticker", "shares", F.col("portfolio_name").alias("portfolio"), F.explode(ends).alias("date")))
    return lot_ends.join(closes, ["ticker", "date"], "left").select(
        "portfolio", "ticker", "date",
        (F.col("shares") * F.col("closing_price")).cast("decimal(21,2)").alias("portfolio_value"))


def _period_cols(grain: str) -> dict[str, F.Column]:
    return {"year": F.year("date")} if grain == "year" else {"year": F.year("date"), "month": F.month("date")}


def period_end_value_from_feeds(quotes: DataFrame, dividends: DataFrame, lots: DataFrame, grain: str = "year",
                                end: dt.date = END_DATE) -> DataFrame:
    return period_end_value_from_prices(merge_price_feed(quotes, dividends), lots, grain, end)


def period_end_value_from_prices(prices: DataFrame, lots: DataFrame, grain: str = "year",
                                 end: dt.date = END_DATE) -> DataFrame:
    """``period_end_value`` of the daily valuation, valuing only the period-end days."""
    valued = lot_values_at_period_ends(prices, lots, grain, end)
    periods = _period_cols(grain)
    name = f"{grain}_end_value"
    return (valued.groupBy("portfolio", *[c.alias(n) for n, c in periods.items()])
            .agg(F.sum("portfolio_value").cast("decimal(31,2)").alias(name))
            .select("portfolio", *[F.col(n).cast("int").alias(n) for n in periods], name))


def sector_value_history(month_end_lots: DataFrame, securities: DataFrame) -> DataFrame:
    """Value and share of each sector per portfolio at every month end (``sector_allocation`` over time).

    ``month_end_lots`` holds lot values on the last valued day of each month (as from
    ``period_end_lot_values(..., "month")``); tickers without a sector count as 'Unknown'. Lot
    values are summed to (portfolio, month, ticker) before the sector join, so the join sees one
    row per ticker and month; a month's total is a window over its sector rows (one per sector).
    """
    per_ticker = (month_end_lots.groupBy("portfolio", F.year("date").alias("year"), F.month("date").alias("month"),
                                         "ticker")
                  .agg(F.sum("portfolio_value").alias("value")))
    sectors = securities.select("ticker", "sector")
    j = per_ticker.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("Unknown")))
    s = (j.groupBy("portfolio", "year", "month", "sector")
         .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(31,2)").alias("value")))
    total = F.sum("value").over(Window.partitionBy("portfolio", "year", "month"))
    return s.select(
        "portfolio", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "sector", "value", pct(F.col("value"), total, scale=2).alias("share_pct"))


def ticker_contribution(year_end_lots: DataFrame) -> DataFrame:
    """Each ticker's part in its portfolio's value change from one year end to the next.

    ``value`` is the ticker's year-end value (its lots on the last valued day of the year) and
    ``previous_value`` that of the ticker's preceding year-end row, NULL in the first year it is
    held. ``change`` counts a ticker not held at the preceding year end from zero, so the changes
    of a portfolio's tickers add up to the change of its year-end value; ``share_pct`` is the
    ticker's change over that sum. Both windows run over the per-ticker year-end rows, so a window
    partition holds at most a portfolio's years of one ticker, or its tickers in one year.
    """
    per_ticker = (year_end_lots.groupBy("portfolio", "ticker", F.year("date").alias("year"))
                  .agg(F.sum("portfolio_value").cast("decimal(31,2)").alias("value")))
    w = Window.partitionBy("portfolio", "ticker").orderBy("year")
    with_prev = per_ticker.withColumn("previous_value", F.lag("value").over(w))
    change = (F.col("value") - F.coalesce(F.col("previous_value"), F.lit(0))).cast("decimal(32,2)")
    changes = with_prev.withColumn("change", change)
    total = F.sum("change").over(Window.partitionBy("portfolio", "year"))
    return changes.select(
        "portfolio", F.col("year").cast("int").alias("year"), "ticker", "value", "previous_value", "change",
        pct(F.col("change"), total, scale=2).alias("share_pct"))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_valuation(t.quotes, t.dividends, t.lots)


def year_end_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return period_end_value_from_feeds(t.quotes, t.dividends, t.lots, "year")


def month_end_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return period_end_value_from_feeds(t.quotes, t.dividends, t.lots, "month")


def rolling_month_end_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rolling_month_end_value(None, month_end=period_end_value_from_feeds(t.quotes, t.dividends, t.lots, "month"))


def dividend_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summarise_dividends(yearly_dividends_from_feeds(t.quotes, t.dividends, t.lots, "portfolio"), "portfolio")


def ticker_dividend_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return summarise_dividends(yearly_dividends_from_feeds(t.quotes, t.dividends, t.lots, "ticker"), "ticker")


def quarterly_returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quarterly_returns(None, quarter_start_values_from_feeds(t.quotes, t.dividends, t.lots))


def value_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return value_change(None, period_end_value_from_feeds(t.quotes, t.dividends, t.lots, "month"))


def dividend_yield_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    prices = cut_lineage(merge_price_feed(t.quotes, t.dividends))
    return dividend_yield(None, yearly_dividends_from_prices(prices, t.lots), period_end_value_from_prices(prices, t.lots))


def sector_allocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sector_allocation(valuation_on_day(t.quotes, t.dividends, t.lots, END_DATE), t.securities)


def largest_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return largest_positions(valuation_on_day(t.quotes, t.dividends, t.lots, END_DATE))


def portfolio_daily_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_daily_totals(_daily(spark, tables_dir))


def portfolio_value_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_value_stats(_daily(spark, tables_dir))


def portfolio_value_quantiles_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_value_quantiles_approx(_daily(spark, tables_dir))


def portfolio_ticker_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_ticker_list(holdings(Tables(spark, tables_dir).lots))


def security_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return security_coverage(t.securities, t.quotes, holdings(t.lots))


def lot_holding_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lot_holding_age(holdings(Tables(spark, tables_dir).lots))


def value_projection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    prices = cut_lineage(merge_price_feed(t.quotes, t.dividends))
    return value_projection(period_end_value_from_prices(prices, t.lots), yearly_dividends_from_prices(prices, t.lots))


def period_start_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return period_start_values(t.quotes, t.dividends, t.lots)


def sector_value_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sector_value_history(period_end_lot_values(t.quotes, t.dividends, t.lots, "month"), t.securities)


def ticker_contribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ticker_contribution(period_end_lot_values(t.quotes, t.dividends, t.lots, "year"))
