"""Report tables: the data behind each chart and summary of the mart.

Each report aggregates first (partial aggregation, then one shuffle on its
grouping key) and ranks or zero-fills on the aggregated rows, whose count per
account is bounded by categories, merchants, weekdays or calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import day_name
from ledgerspark.functions.money import (expense_abs, income_abs, mean_half_up, money_sum,
                                         ratio_half_up)
from ledgerspark.schemas import MONEY, TOTAL


def _zero():
    return F.lit(0).cast(TOTAL)


def _exp(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("is_expense") == 1).withColumn("a", F.abs("amount"))


def category_breakdown(facts: DataFrame, k: int = 10, rest_label: str = "OTHER_REST") -> DataFrame:
    totals = _exp(facts).groupBy("account_id", "category_code").agg(money_sum(F.col("a")).alias("t"))
    w = Window.partitionBy("account_id").orderBy(F.col("t").desc(), "category_code")
    ranked = totals.withColumn("_r", F.row_number().over(w))
    label = F.when(F.col("_r") <= k, F.col("category_code")).otherwise(F.lit(rest_label))
    g = ranked.groupBy("account_id", label.alias("category")).agg(money_sum(F.col("t")).alias("total_spend"))
    g = g.filter((F.col("category") != rest_label) | (F.col("total_spend") > 0))
    wa = Window.partitionBy("account_id")
    grand = F.sum("total_spend").over(wa).cast(TOTAL)
    return g.select("account_id", "category", "total_spend",
                    ratio_half_up(F.col("total_spend"), grand, 2, times=100, precision=8).alias("pct"),
                    grand.alias("grand_total"))


def calendar_heatmap(facts: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return _exp(facts).groupBy(
        "account_id", F.year(d).alias("year"), F.weekofyear(d).alias("week_of_year"),
        F.weekday(d).alias("day_of_week")).agg(money_sum(F.col("a")).alias("spend"))


def spending_trend(facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing spend on every day from first to last expense, beside each active
    day's first balance."""
    day = facts.groupBy("account_id", "transaction_date").agg(
        money_sum(expense_abs()).alias("spend"),
        F.min_by("balance", "raw_id").alias("first_balance"))
    bounds = (facts.filter(F.col("is_expense") == 1).groupBy("account_id")
              .agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")))
    spine = bounds.select("account_id", F.explode(F.sequence("lo", "hi")).alias("transaction_date"),
                          F.lit(True).alias("on_spine"))
    rows = spine.join(day, ["account_id", "transaction_date"], "full_outer")
    w = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-(window_days - 1), 0)
    rolling = F.coalesce(F.sum("spend").over(w), _zero())
    return rows.select("account_id", F.col("transaction_date").alias("spend_date"),
                       F.when(F.col("on_spine"), rolling).cast(TOTAL).alias("rolling_30d"),
                       F.col("first_balance").cast(MONEY).alias("first_balance"))


def top_merchants(facts: DataFrame, k: int = 15) -> DataFrame:
    g = (_exp(facts).filter(F.col("merchant_name").isNotNull())
         .groupBy("account_id", "merchant_name", "category_code").agg(money_sum(F.col("a")).alias("total_spend")))
    w = Window.partitionBy("account_id").orderBy(F.col("total_spend").desc(), "merchant_name", "category_code")
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("account_id", "rank", "merchant_name", "category_code", "total_spend"))


def category_trend(facts: DataFrame, k: int = 8) -> DataFrame:
    exp = _exp(facts).withColumn("year_month", F.date_format("transaction_date", "yyyy-MM"))
    cell = exp.groupBy("account_id", "year_month", "category_code").agg(money_sum(F.col("a")).alias("spend"))
    totals = cell.groupBy("account_id", "category_code").agg(F.sum("spend").alias("t"))
    w = Window.partitionBy("account_id").orderBy(F.col("t").desc(), "category_code")
    top = totals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select("account_id", "category_code")
    months = cell.select("account_id", "year_month").distinct()
    # at most k rows per account and month: a bounded fan-out, not a pairing of rows
    grid = months.join(top, "account_id", "inner")
    return (grid.join(cell, ["account_id", "year_month", "category_code"], "left")
            .select("account_id", "year_month", "category_code",
                    F.coalesce("spend", _zero()).cast(TOTAL).alias("spend")))


def weekday_patterns(facts: DataFrame) -> DataFrame:
    accounts = facts.select("account_id").distinct()
    spine = accounts.select("account_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    g = _exp(facts).groupBy("account_id", F.weekday("transaction_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("a")).alias("total_spend"))
    names = F.element_at(F.array(*[F.lit(n) for n in (
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]), F.col("day_of_week") + 1)
    return (spine.join(g, ["account_id", "day_of_week"], "left")
            .select("account_id", F.col("day_of_week").cast("int"), names.alias("day_name"),
                    F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
                    F.coalesce("total_spend", _zero()).cast(TOTAL).alias("total_spend"),
                    mean_half_up(F.col("total_spend"), F.col("tx_count")).alias("avg_spend")))


# Amounts below 10**12 cents are three digits to this base.
DIGIT = 10_000


def expense_percentile(facts: DataFrame, q: float) -> DataFrame:
    """Exact percentile of each account's expense sizes, with linear interpolation.

    The wanted ranks are found digit by digit: a histogram over the first digit tells in
    which of at most 10,000 bins a rank lies, the next one refines that bin alone. So no
    task holds an account's amounts, however many there are.
    """
    cents = _exp(facts).select("account_id", (F.col("a") * 100).cast("long").alias("bin"))
    levels = [cents.groupBy("account_id", "bin").agg(F.count(F.lit(1)).alias("n"))]
    for _ in range(2):
        levels.append(levels[-1].groupBy("account_id", F.floor(F.col("bin") / DIGIT).alias("bin")).agg(F.sum("n").alias("n")))
    at = (F.sum("n") - 1) * F.lit(q)
    wanted = (levels[-1].groupBy("account_id").agg(at.alias("at"))
              .select("account_id", "at", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))
              .withColumns({"left": F.col("rank"), "prefix": F.lit(0).cast("long")}))
    up_to = Window.partitionBy("account", "rank").orderBy("bin")
    for level in reversed(levels):
        bins = level.select(F.col("account_id").alias("account"), "bin", "n")
        here = wanted.join(bins, F.col("account_id").eqNullSafe(F.col("account")) & (F.floor(F.col("bin") / DIGIT) == F.col("prefix")))
        before = F.sum("n").over(up_to) - F.col("n")
        wanted = (here.withColumn("left", F.col("left") - before).filter("left >= 0 and left < n")
                  .select("account_id", "at", "rank", "left", F.col("bin").alias("prefix")))
    value = F.col("prefix") / 100
    low, high = F.min(value), F.max(value)
    at = F.first("at")
    between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
    return wanted.groupBy("account_id").agg(F.when(low == high, low).otherwise(between).alias("threshold"))


def balance_timeline(facts: DataFrame, q: float = 0.9) -> DataFrame:
    """Balance per fact, marking income and expenses at or above the account's exact percentile of expense size."""
    thr = expense_percentile(facts, q)
    marker = (F.when((F.col("is_expense") == 1) & (F.abs("amount") >= F.col("threshold")), "large_expense")
              .when((F.col("is_expense") == 0) & (F.col("amount") > 0), "income"))
    return (facts.join(thr, "account_id", "left")
            .select("raw_id", "account_id", "transaction_date", "balance", "threshold", marker.alias("marker")))


def monthly_totals(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("account_id", F.year("transaction_date").alias("year"),
                          F.month("transaction_date").alias("month"))
            .agg(F.coalesce(money_sum(expense_abs()), _zero()).alias("expenses"),
                 F.coalesce(money_sum(income_abs()), _zero()).alias("income"),
                 F.count(expense_abs()).alias("n_expenses")))


def savings_rate(facts: DataFrame, goal: float = 20.0) -> DataFrame:
    m = monthly_totals(facts)
    rate = F.when(F.col("income") > 0, ratio_half_up(F.col("income") - F.col("expenses"), F.col("income"), 2,
                                                     times=100)).otherwise(F.lit(0).cast("decimal(18,2)"))
    return m.select("account_id", "year", "month", rate.alias("savings_rate"),
                    (rate >= F.lit(goal)).alias("meets_goal"))


def summary_report(facts: DataFrame) -> DataFrame:
    per_cat = _exp(facts).groupBy("account_id", "category_code").agg(F.sum("a").alias("t"))
    # largest total, ties by code ascending
    top = per_cat.groupBy("account_id").agg(
        F.min_by("category_code", F.struct(-F.col("t"), F.col("category_code"))).alias("top_category"))
    g = facts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.coalesce(money_sum(expense_abs()), _zero()).alias("total_expenses"),
        F.coalesce(money_sum(income_abs()), _zero()).alias("total_income"),
        F.count(expense_abs()).alias("_n_exp"),
        F.max(expense_abs()).cast(MONEY).alias("max_expense"),
        F.max_by("balance", F.struct("transaction_date", "raw_id")).cast(MONEY).alias("latest_balance"),
        F.count_distinct("category_code").alias("n_categories"),
        F.count_distinct(F.trunc("transaction_date", "month")).alias("n_months"))
    return (g.join(top, "account_id", "left")
            .select("account_id", "tx_count", "first_date", "last_date", "total_expenses", "total_income",
                    (F.col("total_income") - F.col("total_expenses")).cast(TOTAL).alias("net_savings"),
                    mean_half_up(F.col("total_expenses"), F.col("_n_exp")).alias("avg_expense"),
                    "max_expense", "top_category", "latest_balance", "n_categories", "n_months"))


def account_digest(days: DataFrame, monthly: DataFrame, new_facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per account: what came in, its totals so far, its largest category and next month's forecast.

    ``days`` and ``monthly`` are the stored aggregates; no account may be null.
    """
    totals = days.groupBy("account_id").agg(F.max("transaction_date").alias("last_date"), money_sum(F.col("day_spend")).alias("total_expenses"),
                                            money_sum(F.col("day_income")).alias("total_income"))
    top = (monthly.groupBy("account_id", "category_code").agg(F.sum("total_spend").alias("t"))
           .groupBy("account_id").agg(F.min_by("category_code", F.struct(-F.col("t"), F.col("category_code"))).alias("top_category")))
    added = new_facts.groupBy("account_id").agg(F.count(F.lit(1)).alias("new_facts"))
    # At most one entry per category.
    ahead = forecasts.groupBy("account_id", "forecast_month").agg(
        money_sum(F.col("predicted_spend")).alias("predicted_total"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("category_code", "predicted_spend")))).alias("predicted_by_category"))
    following = ahead.groupBy("account_id").agg(F.min_by(F.struct("forecast_month", "predicted_total", "predicted_by_category"),
                                                         "forecast_month").alias("f"))
    return (totals.join(top, "account_id", "left").join(added, "account_id", "left").join(following, "account_id", "left")
            .select("account_id", F.coalesce("new_facts", F.lit(0)).cast("long").alias("new_facts"), "last_date", "total_expenses",
                    "total_income", "top_category", "f.forecast_month", "f.predicted_total", "f.predicted_by_category"))


def category_deep_dive(facts: DataFrame, category: str = "GROCERIES", k: int = 10) -> DataFrame:
    exp = _exp(facts).filter(F.col("category_code") == F.lit(category))
    acct = exp.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum(F.col("a")).alias("total_spend"),
        F.max("a").cast(MONEY).alias("max_spend"))
    acct = acct.withColumn("avg_spend", mean_half_up(F.col("total_spend"), F.col("tx_count")))
    merch = (exp.filter(F.col("merchant_name").isNotNull())
             .groupBy("account_id", "merchant_name").agg(money_sum(F.col("a")).alias("merchant_spend")))
    w = Window.partitionBy("account_id").orderBy(F.col("merchant_spend").desc(), "merchant_name")
    merch = merch.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return (acct.join(merch, "account_id", "left")
            .select("account_id", "tx_count", "total_spend", "avg_spend", "max_spend",
                    "rank", "merchant_name", "merchant_spend"))


def bi_measures(facts: DataFrame) -> DataFrame:
    m = monthly_totals(facts)
    w = Window.partitionBy("account_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1)
    prev = F.max("expenses").over(w)
    sr = F.when(F.col("income") != 0, ratio_half_up(F.col("income") - F.col("expenses"), F.col("income"), 4)
                ).otherwise(F.lit(0).cast("decimal(18,4)"))
    mom = F.when(prev.isNotNull() & (prev != 0), ratio_half_up(F.col("expenses") - prev, prev, 4)
                 ).otherwise(F.lit(0).cast("decimal(18,4)"))
    return m.select("account_id", "year", "month", "expenses", "income",
                    sr.alias("savings_rate"), mom.alias("mom_pct"))


CUBE_KEY = ["currency", "account_id", "category_code", "year", "month"]


def measure_cube(facts: DataFrame) -> DataFrame:
    """The spending measures for every grouping by account, category and time.

    Facts are first reduced to one row per account, category and month; all twelve
    groupings come from one aggregation over these. Amounts are never added across
    currencies. ``mom_change_pct`` compares a group with itself a calendar month before.
    """
    cells = (facts.groupBy("currency", "account_id", "category_code", F.year("transaction_date").alias("year"),
                           F.month("transaction_date").alias("month"))
             .agg(F.sum(expense_abs()).alias("e"), F.sum(income_abs()).alias("i"), F.count(F.lit(1)).alias("n")))
    owners, times = [[], ["account_id"], ["category_code"], ["account_id", "category_code"]], [[], ["year"], ["year", "month"]]
    groups = [[F.col(c) for c in ("currency", *who, *when)] for who in owners for when in times]
    totals = cells.groupingSets(groups, *CUBE_KEY).agg(
        F.grouping_id().alias("grouping"), F.coalesce(money_sum(F.col("e")), _zero()).alias("expenses"),
        F.coalesce(money_sum(F.col("i")), _zero()).alias("income"), F.sum("n").alias("transaction_count"),
        F.count_distinct("account_id").alias("active_accounts"), F.grouping("month").alias("whole"))
    w = (Window.partitionBy("grouping", "currency", "account_id", "category_code")
         .orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1))
    before = F.max("expenses").over(w)
    change = F.coalesce(ratio_half_up(F.col("expenses") - before, before, 4, times=100), F.lit(0).cast("decimal(18,4)"))
    saved = F.coalesce(ratio_half_up(F.col("income") - F.col("expenses"), F.col("income"), 4, times=100), F.lit(0).cast("decimal(18,4)"))
    return totals.select(*CUBE_KEY, "expenses", "income", "transaction_count", "active_accounts", saved.alias("savings_rate"),
                         F.when(F.col("whole") == 0, change).alias("mom_change_pct"))


COPY_KEY = ["account_id", "transaction_date", "amount", "balance", "description_clean"]


def cash_flow_statement(facts: DataFrame) -> DataFrame:
    """Income, spending and transfers per account and month, reconciled with the balances.

    A transaction that several statements report counts once: of equal facts, the n-th of
    one statement is the n-th of another. ``unexplained`` is what the balance moved beyond
    the month's transactions, a sign of missing statements.
    """
    occurrence = F.row_number().over(Window.partitionBy("load_id", *COPY_KEY).orderBy("raw_id"))
    once = facts.withColumn("_n", occurrence).groupBy(*COPY_KEY, "_n").agg(
        F.min("raw_id").alias("raw_id"), F.min_by("category_code", "raw_id").alias("category_code"))
    transfer, amount = F.coalesce(F.col("category_code") == "TRANSFER", F.lit(False)), F.col("amount")

    def total(rows) -> Column:
        return F.coalesce(money_sum(F.when(rows, F.abs(amount))), _zero())

    place = F.struct("transaction_date", "raw_id")
    months = once.groupBy("account_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        total(~transfer & (amount > 0)).alias("income"), total(~transfer & (amount < 0)).alias("spending"),
        total(transfer & (amount > 0)).alias("transfers_in"), total(transfer & (amount < 0)).alias("transfers_out"),
        F.max_by("balance", place).cast(TOTAL).alias("closing_balance"),
        F.min_by(F.col("balance") - amount, place).cast(TOTAL).alias("first"))
    w = Window.partitionBy("account_id").orderBy("year", "month")
    opening = F.when(F.row_number().over(w) == 1, F.col("first")).otherwise(F.lag("closing_balance").over(w))
    months = months.withColumn("opening_balance", opening)
    unexplained = (F.col("closing_balance") - F.col("opening_balance") - F.col("income") + F.col("spending")
                   - F.col("transfers_in") + F.col("transfers_out"))
    return months.select("account_id", "year", "month", "opening_balance", "income", "spending", "transfers_in", "transfers_out",
                         "closing_balance", unexplained.cast(TOTAL).alias("unexplained"))


def expense_matrix(facts: DataFrame) -> DataFrame:
    """Year by month matrix; the pivot values are listed, so no extra pass finds them."""
    base = facts.select("account_id", F.year("transaction_date").alias("year"),
                        F.month("transaction_date").alias("month"), expense_abs().alias("a"))
    p = base.groupBy("account_id", "year").pivot("month", list(range(1, 13))).agg(money_sum(F.col("a")))
    return p.select("account_id", "year", *[F.col(str(m)).cast(TOTAL).alias(f"m{m:02d}") for m in range(1, 13)])


def amount_histogram(facts: DataFrame, bins: int = 20) -> DataFrame:
    """Expense counts in equal-width bins from 0 to the account's largest expense.

    Bins are computed in integer cents, so bin edges are exact.
    """
    exp = _exp(facts).select("account_id", (F.col("a") * 100).cast("long").alias("c"))
    mx = exp.groupBy("account_id").agg(F.max("c").alias("m"))
    binned = exp.join(mx, "account_id").select(
        "account_id",
        F.when(F.col("m") == 0, bins).otherwise(
            F.least(F.expr(f"(c * {bins}) div m"), F.lit(bins - 1)) + 1).cast("int").alias("bin"))
    counts = binned.groupBy("account_id", "bin").agg(F.count(F.lit(1)).alias("tx_count"))
    spine = mx.select("account_id", "m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = F.col("m") / F.lit(100.0 * bins)
    return (spine.join(counts, ["account_id", "bin"], "left")
            .select("account_id", F.col("bin").cast("int"),
                    ((F.col("bin") - 1) * width).alias("bin_low"), (F.col("bin") * width).alias("bin_high"),
                    F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count")))


def income_sources(facts: DataFrame) -> DataFrame:
    inc = facts.filter((F.col("is_expense") == 0) & (F.col("amount") > 0))
    g = inc.groupBy("account_id", "category_code", "transaction_type").agg(
        money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("tx_count"))
    w = Window.partitionBy("account_id")
    return g.select("account_id", "category_code", "transaction_type", "total", "tx_count",
                    ratio_half_up(F.col("total"), F.sum("total").over(w), 2, times=100,
                                  precision=8).alias("share_pct"))


def approx_large_expense_threshold(facts: DataFrame, q: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile per account and month from a mergeable sketch."""
    return (_exp(facts).groupBy("account_id", F.year("transaction_date").alias("year"),
                                F.month("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("a"), q, accuracy).cast(MONEY).alias("p90")))


def approx_distinct_merchants(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchants per account and month."""
    return (facts.groupBy("account_id", F.year("transaction_date").alias("year"),
                          F.month("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("merchant_name", rsd).cast("long").alias("distinct_merchants")))


