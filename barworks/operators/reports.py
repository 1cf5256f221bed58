"""Monitoring reports over landed lines, daily bars, the monthly mart and the forecast log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.calendar import HOLIDAYS, is_trading_day
from barworks.functions.parsing import CHECKED_FIELDS, parse_number_text, parse_timestamp_text
from barworks.operators.cleaning import ARRIVAL, OUTCOMES, line_outcome
from barworks.operators.features import is_model_row, with_lags_and_targets
from barworks.operators.mart import monthly_aggregates
from barworks.schemas import MART_COLUMNS
from barworks.session import work_dir

RAW_TEXT = ("symbol", "ts", "open", "high", "low", "close", "volume")


def with_outcome(cast: DataFrame) -> DataFrame:
    return cast.withColumn("outcome", line_outcome())


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no). Repeats of a line are whole-row copies, so any stands in."""
    return df.dropDuplicates(["batch_id", "line_no"])


def accepted_lines(cast: DataFrame) -> DataFrame:
    """Distinct typed lines whose outcome is 'accepted'."""
    return distinct_lines(with_outcome(cast).where(F.col("outcome") == "accepted")).drop("outcome")


def landing_quality_report(cast: DataFrame) -> DataFrame:
    """Per landed file: its main symbol, landing time, and line counts by outcome."""
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    per_symbol = with_outcome(cast).groupBy("batch_id", "symbol").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("landed_at"), *counts
    )
    return per_symbol.groupBy("batch_id").agg(
        # The file's most frequent symbol, ties going to the smallest.
        F.min_by("symbol", F.struct((-F.col("lines")).alias("n"), F.col("symbol"))).alias("symbol"),
        F.min("landed_at").alias("landed_at"),
        F.sum("lines").cast("bigint").alias("lines"),
        *[F.sum(o).cast("bigint").alias(o) for o in OUTCOMES],
    )


def quarantine_bad_bars(landed: DataFrame) -> DataFrame:
    """Every distinct landed line that cannot become a valid bar, with raw text and reason."""
    typed = {"ts": parse_timestamp_text("ts")}
    typed.update({c: parse_number_text(c) for c in CHECKED_FIELDS})
    judged = landed.select(
        "batch_id", "line_no", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        *RAW_TEXT, line_outcome(typed).alias("reason"),
    )
    return distinct_lines(judged.where(F.col("reason") != "accepted"))


def late_bar_report(cast: DataFrame, max_days: int = 3) -> DataFrame:
    """Bars whose first delivery landed more than ``max_days`` calendar days after the trade."""
    lines = cast.where(F.col("ts").isNotNull()).withColumn("trade_date", F.to_date("ts"))
    per_bar = lines.groupBy("symbol", "trade_date").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("batch_id", "line_no").alias("deliveries"),
    )
    lag = F.datediff(F.to_date("first_landed_at"), F.col("trade_date"))
    return per_bar.select(
        "symbol", "trade_date", "first_landed_at", lag.cast("int").alias("lag_days"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    ).where(F.col("lag_days") > max_days)


def bar_corrections(cast: DataFrame, chunks: int | None = None) -> DataFrame:
    """Accepted lines that changed a value of the previous accepted delivery of the same bar.

    "Previous" follows arrival order within a bar, so the lines of one bar must be compared in
    sequence. To keep a bar delivered an enormous number of times from landing in one task, the
    lines are range-partitioned on (symbol, ts, arrival): a hot bar is cut into consecutive
    chunks on different tasks. Each chunk compares its lines locally; the first line of a chunk
    takes its predecessor from the last line of the bar's previous chunk, found from a small
    per-chunk summary.
    """
    spark = cast.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["symbol", "ts", *ARRIVAL]
    lines = accepted_lines(cast).select(*order, *CHECKED_FIELDS)
    # The chunk of a line is the range partition it lands in; the partitioned lines are written
    # to the checkpoint folder once so every branch below sees the same chunks.
    work_dir(spark)
    chunked = lines.repartitionByRange(n, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("symbol", "ts", "_chunk").orderBy(*ARRIVAL)
    local = chunked.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in CHECKED_FIELDS],
    )
    last_of_chunk = local.groupBy("symbol", "ts", "_chunk").agg(
        F.max(F.struct(*ARRIVAL, *CHECKED_FIELDS)).alias("_last")
    )
    by_chunk = Window.partitionBy("symbol", "ts").orderBy("_chunk")
    carried = last_of_chunk.select(
        "symbol", "ts", "_chunk", F.lag("_last").over(by_chunk).alias("_carry")
    )
    firsts = local.where(F.col("_rn") == 1).join(carried, ["symbol", "ts", "_chunk"], "left").select(
        *order, *CHECKED_FIELDS, *[F.col(f"_carry.{c}").alias(f"_p_{c}") for c in CHECKED_FIELDS],
        F.col("_carry").isNotNull().alias("_has_prev"),
    )
    rest = local.where(F.col("_rn") > 1).select(
        *order, *CHECKED_FIELDS, *[f"_p_{c}" for c in CHECKED_FIELDS], F.lit(True).alias("_has_prev")
    )
    paired = firsts.unionByName(rest)
    changed = F.lit(False)
    for c in CHECKED_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return paired.where(F.col("_has_prev") & changed).select(
        "batch_id", "line_no", "symbol", "ts", "landed_at",
        F.col("_p_close").alias("prev_close"), F.col("close").alias("new_close"),
        F.col("_p_volume").alias("prev_volume"), F.col("volume").alias("new_volume"),
    )


def duplicate_file_report(landed: DataFrame) -> DataFrame:
    """Landed files with repeated lines, and how many extra copies they carry."""
    per_file = landed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line_no").alias("distinct_lines")
    )
    return per_file.where(F.col("lines") > F.col("distinct_lines")).select(
        "batch_id", "lines", F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("extra"),
    )


def ohlc_consistency_report(cast: DataFrame) -> DataFrame:
    """Accepted lines whose prices contradict each other; the first violation is named."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    violation = (
        F.when(h < lo, "high_below_low")
        .when((o < lo) | (o > h), "open_outside")
        .when((c < lo) | (c > h), "close_outside")
    )
    return accepted_lines(cast).select(
        "batch_id", "line_no", "symbol", "ts", "open", "high", "low", "close",
        violation.alias("violation"),
    ).where(F.col("violation").isNotNull())


def _weekdays_through(d: Column) -> Column:
    """Number of Monday-to-Friday dates from 1970-01-05 (a Monday) through ``d``."""
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def _holidays_between(a: Column, b: Column) -> Column:
    """Weekday holidays in [a, b], walking only the years the span touches."""
    years = F.sequence(F.year(a), F.year(b))
    dates = F.flatten(F.transform(years, lambda y: F.array(*[F.make_date(y, F.lit(m), F.lit(d)) for m, d in HOLIDAYS])))
    hits = F.filter(dates, lambda x: (x >= a) & (x <= b) & F.dayofweek(x).between(2, 6))
    return F.size(hits)


def trading_days_between(a: Column, b: Column) -> Column:
    """Trading days in [a, b] (0 when a > b), with no calendar table."""
    count = _weekdays_through(b) - _weekdays_through(F.date_sub(a, 1)) - _holidays_between(a, b)
    return F.when(a <= b, count).otherwise(F.lit(0))


def history_coverage_gaps(core: DataFrame) -> DataFrame:
    """Runs of missing trading days between consecutive kept bars of each symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pairs = core.select("symbol", F.lag("trade_date").over(w).alias("d1"), F.col("trade_date").alias("d2"))
    inner_a = F.date_add(F.col("d1"), 1)
    inner_b = F.date_sub(F.col("d2"), 1)
    pairs = pairs.where(F.col("d1").isNotNull() & (F.datediff("d2", "d1") >= 2))
    missing = trading_days_between(inner_a, inner_b)
    # A trading day follows any date within a week, so the run's ends lie in a week-long window.
    first = F.try_element_at(
        F.filter(F.sequence(inner_a, F.least(inner_b, F.date_add(inner_a, 7))), is_trading_day), F.lit(1)
    )
    last = F.try_element_at(
        F.filter(F.sequence(F.greatest(inner_a, F.date_sub(inner_b, 7)), inner_b), is_trading_day), F.lit(-1)
    )
    return pairs.select(
        "symbol", missing.cast("int").alias("missing_days"), first.alias("gap_start"), last.alias("gap_end")
    ).where(F.col("missing_days") > 0).select("symbol", "gap_start", "gap_end", "missing_days")


def latest_bar_snapshot(core: DataFrame) -> DataFrame:
    """Each symbol's most recent kept bar with its return and bands."""
    cols = ["close", "volume", "return_pct", "ma20", "upper_band", "lower_band"]
    newest = core.groupBy("symbol").agg(F.max(F.struct("trade_date", *cols)).alias("_n"))
    return newest.select("symbol", *[F.col(f"_n.{c}").alias(c) for c in ["trade_date", *cols]])


def stale_symbols(core: DataFrame, as_of: str = "2027-01-08", max_age_days: int = 7) -> DataFrame:
    """Symbols whose newest kept bar is more than ``max_age_days`` before ``as_of``."""
    last = core.groupBy("symbol").agg(F.max("trade_date").alias("last_trade_date"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_trade_date")).cast("int")
    return last.select("symbol", "last_trade_date", age.alias("age_days")).where(
        F.col("age_days") > max_age_days
    )


def band_breakouts(core: DataFrame) -> DataFrame:
    """Days closing above the upper band or below the lower band."""
    side = F.when(F.col("close") > F.col("upper_band"), "above").when(
        F.col("close") < F.col("lower_band"), "below"
    )
    return core.where(F.col("upper_band").isNotNull() & F.col("lower_band").isNotNull()).select(
        "symbol", "trade_date", "close", "ma20", "upper_band", "lower_band", side.alias("side")
    ).where(F.col("side").isNotNull())


def top_k_per_month(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """Rows ranked 1..k within each (year, month) by ``order``.

    ``row_number() <= k`` lets Spark keep only the top k of each month in every task before the
    shuffle, so a month holding every symbol never travels whole.
    """
    w = Window.partitionBy("year", "month").orderBy(*order)
    ranked = df.select("year", "month", *cols, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", *cols)


def monthly_volume_leaders(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top k symbols by total volume in each month, ties by symbol."""
    return top_k_per_month(
        mart, k, [F.col("total_volume").desc(), F.col("symbol").asc()], ["symbol", "total_volume"]
    )


def largest_opening_gaps(core: DataFrame, k: int = 10) -> DataFrame:
    """Top k opening gaps by absolute percentage in each month, across symbols."""
    gaps = core.where(F.col("gap_pct").isNotNull())
    return top_k_per_month(
        gaps, k,
        [F.abs("gap_pct").desc(), F.col("symbol").asc(), F.col("trade_date").asc()],
        ["symbol", "trade_date", "gap_pct"],
    )


def symbol_coverage_summary(core: DataFrame) -> DataFrame:
    """Per symbol: first and last kept date, bar count, mart months and model rows.

    One pass: the monthly rollup also counts bars and keeps the first date, the model-row test
    runs on the same monthly rows, and a final per-symbol aggregation sums them up. Every symbol
    with a bar has at least one month, so no join is needed.
    """
    aggs = monthly_aggregates()
    monthly = core.groupBy(
        "symbol", F.year("trade_date").cast("int").alias("year"), F.month("trade_date").cast("int").alias("month")
    ).agg(
        *[aggs[m].alias(m) for m in MART_COLUMNS[3:]],
        F.count(F.lit(1)).alias("_bars"), F.min("trade_date").alias("_first"),
    )
    rows = with_lags_and_targets(monthly).withColumn("_model_row", is_model_row())
    return rows.groupBy("symbol").agg(
        F.min("_first").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("_bars").cast("bigint").alias("bars"),
        F.count(F.lit(1)).alias("months"),
        F.count_if("_model_row").cast("bigint").alias("feature_rows"),
    )


def approx_return_quantiles(core: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per month.

    ``percentile_approx`` keeps a mergeable sketch per task, so months are summarised without
    sorting their returns; ``accuracy`` bounds the rank error by n / accuracy.
    """
    q = F.percentile_approx("return_pct", [0.05, 0.5, 0.95], accuracy)
    agg = core.where(F.col("return_pct").isNotNull()).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "year", "month", "n",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def approx_daily_symbols(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: exact line count and a HyperLogLog estimate of distinct symbols."""
    return landed.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.upper(F.trim("symbol")), rsd).cast("bigint").alias("approx_symbols"),
    )
