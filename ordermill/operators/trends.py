"""Sales over time: forecasts per state and the customers who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.warehouse import side_by_side

MONEY_SUM = "decimal(28,2)"
# Latest months that decide each state's share of all sales.
SHARE_MONTHS = 24


def month_number(day: Column) -> Column:
    """Calendar months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_text(number: Column) -> Column:
    """A month number as yyyy-MM."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"))


def _sales_sum(sales: Column) -> Column:
    return F.coalesce(F.sum(sales), F.lit(0)).cast(MONEY_SUM)


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month in which customers were won and months since then: how many of them ordered again.

    Facts are summed per customer and month first, so that one large account is no hot key. Months
    in which none of the customers ordered have no row.
    """
    monthly = (fact.groupBy("customer_sk", month_number(F.col("order_date")).alias("month"))
               .agg(_sales_sum(F.col("sales")).alias("sales")))
    first = monthly.groupBy("customer_sk").agg(F.min("month").alias("first"))
    followed = (monthly.join(first, "customer_sk").groupBy("first", (F.col("month") - F.col("first")).alias("since"))
                .agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales")))
    won = first.groupBy("first").agg(F.count(F.lit(1)).alias("customers"))
    return followed.join(won, "first").select(
        month_text(F.col("first")).alias("first_month"), F.col("since").cast("int").alias("months_since"), "customers",
        F.col("active").alias("active_customers"), (F.col("active") / F.col("customers")).alias("retention"),
        F.col("sales").cast(MONEY_SUM).alias("total_sales"))


def forecast_state_sales(fact: DataFrame, places: DataFrame, last_month: str, horizon: int = 6) -> DataFrame:
    """Forecast every state's sales for the `horizon` months after last_month (yyyy-MM).

    The sales of all states are forecast together, since one state's months vary too much: a straight
    line through the totals of full years, counted back from last_month, gives the next year's total;
    the share each calendar month had in these years spreads it over the months. A state gets its share
    of the latest two years. With less than a year of history every month gets the average of those
    known. A forecast is never negative. actual_sales and year_ago_sales are exact sums of the month and
    of the one a year before; 0 stands where nothing was sold.
    """
    year, month = map(int, last_month.split("-"))
    last = year * 12 + month - 1
    monthly = (fact.join(places.where(F.col("state").isNotNull()).select("geography_sk", "state"), "geography_sk")
               .groupBy("state", month_number(F.col("order_date")).alias("month"))
               .agg(_sales_sum(F.col("sales")).alias("sales")).checkpoint())
    known = monthly.where(F.col("month") <= last)
    totals = known.groupBy("month").agg(F.sum(F.col("sales").cast("double")).alias("sales"))
    span = totals.agg((F.lit(last + 1) - F.min("month")).alias("months"), F.sum("sales").alias("all_sales"))
    back = F.lit(last) - F.col("month")
    full = (side_by_side(totals, span).where((F.floor(back / 12) + 1) * 12 <= F.col("months"))
            .select((-F.floor(back / 12)).alias("year"), F.pmod(F.col("month"), F.lit(12)).alias("calendar"), "sales"))
    years = full.groupBy("year").agg(F.sum("sales").alias("sales"))
    line = years.agg(F.coalesce(F.regr_slope("sales", "year"), F.lit(0.0)).alias("slope"), F.avg("sales").alias("level"),
                     F.avg("year").alias("middle"), F.sum("sales").alias("full_sales"))
    seasons = full.groupBy("calendar").agg(F.sum("sales").alias("season_sales"))

    ahead = fact.sparkSession.range(last + 1, last + 1 + horizon).select(
        F.col("id").alias("month"), F.pmod("id", F.lit(12)).alias("calendar"), F.ceil((F.col("id") - last) / 12).alias("year"))
    ahead = side_by_side(ahead.join(seasons, "calendar", "left"), side_by_side(line, span))
    total = F.when(F.col("months") < 12, F.col("all_sales") / F.col("months")).otherwise(
        (F.col("level") + F.col("slope") * (F.col("year") - F.col("middle")))
        * F.coalesce(F.try_divide("season_sales", "full_sales"), F.lit(0.0)))
    latest = F.sum(F.when(F.col("month") > last - SHARE_MONTHS, F.col("sales").cast("double")).otherwise(0.0))
    states = known.groupBy("state").agg(latest.alias("state_sales"))
    states = side_by_side(states, states.agg(F.sum("state_sales").alias("latest_sales")))
    share = F.coalesce(F.try_divide("state_sales", "latest_sales"), F.lit(0.0))
    expected = side_by_side(states.select("state", share.alias("share")), ahead.agg(
        F.collect_list(F.struct("month", total.alias("total"))).alias("ahead")))  # one entry for each month of the horizon
    expected = expected.select("state", "share", F.inline("ahead"))

    def sold(shift: int, name: str) -> DataFrame:
        return monthly.select("state", (F.col("month") + shift).alias("month"), F.col("sales").alias(name))

    zero = F.lit(0).cast(MONEY_SUM)
    return (expected.join(sold(0, "actual"), ["state", "month"], "left").join(sold(12, "year_ago"), ["state", "month"], "left")
            .select("state", month_text(F.col("month")).alias("month"),
                    F.greatest(F.coalesce(F.col("share") * F.col("total"), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
                    F.coalesce("actual", zero).alias("actual_sales"), F.coalesce("year_ago", zero).alias("year_ago_sales")))

