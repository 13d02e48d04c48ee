"""Technical indicators per symbol over the deduplicated bar sequence.

All of them number each symbol's bars with :func:`series.sequence_index` and
work from there with equi-joins, halo-chunked rolling windows and the chunked
EMA, so no symbol's whole history has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import series
from tickwise.operators.scan import prefix_max, running_sum
from tickwise.session import materialize
from tickwise.operators.windows import window_agg

ROLLING_CHUNK = series.CHUNK_ROWS


def _valid_indexed(bars: DataFrame) -> DataFrame:
    return series.sequence_index(series.valid_close(bars).select("symbol", "ts", "close"))


def _positive(col: str):
    return F.col(col).isNotNull() & ~F.isnan(col) & (F.col(col) > 0)


def minute_returns(bars: DataFrame) -> DataFrame:
    """Log return of each bar's close over the symbol's previous bar."""
    indexed = series.sequence_index(bars.select("symbol", "ts", "close"))
    joined = series.previous_values(indexed, ["ts", "close"])
    log_return = F.when(_positive("close") & _positive("prev_close"), F.log(F.col("close") / F.col("prev_close")))
    return (joined.where(F.col("prev_ts").isNotNull())
            .select("symbol", "ts", "prev_ts", log_return.alias("log_return")))


def price_spikes(bars: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Valid bars whose close moved more than ``threshold`` from the previous valid close."""
    joined = series.previous_values(_valid_indexed(bars), ["ts", "close"])
    change = F.col("close") / F.col("prev_close") - 1
    return (joined.where(F.col("prev_ts").isNotNull()).withColumn("change", change)
            .where(F.abs("change") > threshold)
            .select("symbol", "ts", "prev_ts", "prev_close", "close", "change"))


def ema_close(bars: DataFrame, n: int = 10) -> DataFrame:
    """EMA of close with ``alpha = 2 / (n + 1)``, starting at the first valid close."""
    indexed = _valid_indexed(bars).withColumnRenamed("idx", "pos")
    init = series.first_value_per_key(indexed, "close", idx="pos")
    out = series.ema(indexed, "close", 2.0 / (n + 1), init)
    return out.select("symbol", "ts", "close", "ema")


def bollinger_bands(bars: DataFrame, n: int = 20, width: float = 2.0) -> DataFrame:
    """n-bar mean of close with bands ``width`` population standard deviations away."""
    chunks = series.with_halo(_valid_indexed(bars), halo=n - 1, size=ROLLING_CHUNK)
    frame = series.rolling(preceding=n - 1)
    staged = (chunks.withColumn("sma", F.avg("close").over(frame))
              .withColumn("sd", F.stddev_pop("close").over(frame)))
    return (staged.where(~F.col("halo") & (F.col("idx") >= n - 1))
            .select("symbol", "ts", "close", "sma",
                    (F.col("sma") + width * F.col("sd")).alias("upper"),
                    (F.col("sma") - width * F.col("sd")).alias("lower")))


def sma_crossover_signals(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Golden and death crosses of the ``fast``- and ``slow``-bar moving averages."""
    chunks = series.with_halo(_valid_indexed(bars), halo=slow, size=ROLLING_CHUNK)
    staged = (chunks.withColumn("sma5", F.avg("close").over(series.rolling(preceding=fast - 1)))
              .withColumn("sma20", F.avg("close").over(series.rolling(preceding=slow - 1))))
    prev = series.rolling(preceding=1, following=-1)
    staged = (staged.withColumn("prev5", F.first("sma5").over(prev))
              .withColumn("prev20", F.first("sma20").over(prev)))
    signal = (F.when((F.col("sma5") > F.col("sma20")) & (F.col("prev5") <= F.col("prev20")), F.lit("golden"))
              .when((F.col("sma5") < F.col("sma20")) & (F.col("prev5") >= F.col("prev20")), F.lit("death")))
    return (staged.where(~F.col("halo") & (F.col("idx") >= slow))
            .withColumn("signal", signal).where(F.col("signal").isNotNull())
            .select("symbol", "ts", "sma5", "sma20", "signal"))


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index with Wilder's smoothing.

    Changes start at the second bar; at the n-th change the averages are plain
    means, after that ``avg = (avg_prev * (n - 1) + x) / n``, which is an EMA
    with ``alpha = 1 / n`` whose value before that change is the mean of the
    first ``n - 1`` changes.
    """
    indexed = _valid_indexed(bars)
    changes = series.previous_values(indexed, ["close"]).where(F.col("idx") >= 1)
    diff = F.col("close") - F.col("prev_close")
    changes = (changes.withColumn("gain", F.greatest(diff, F.lit(0.0)))
               .withColumn("loss", F.greatest(-diff, F.lit(0.0))))
    seeds = changes.where(F.col("idx") <= n - 1).groupBy("symbol").agg(
        F.avg("gain").alias("gain_init"), F.avg("loss").alias("loss_init"), F.count(F.lit(1)).alias("seeded"))
    seeds = seeds.where(F.col("seeded") == n - 1)
    tail = changes.where(F.col("idx") >= n).withColumn("pos", F.col("idx") - n)
    both = series.emas(tail, [
        ("avg_gain", "gain", 1.0 / n, seeds.select("symbol", F.col("gain_init").alias("avg_gain__init"))),
        ("avg_loss", "loss", 1.0 / n, seeds.select("symbol", F.col("loss_init").alias("avg_loss__init"))),
    ])
    value = (F.when(F.col("avg_loss") == 0, F.when(F.col("avg_gain") > 0, F.lit(100.0)).otherwise(F.lit(50.0)))
             .otherwise(100 - 100 / (1 + F.col("avg_gain") / F.col("avg_loss"))))
    return both.select("symbol", "ts", value.alias("rsi"))


def macd_signals(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Bars where the MACD line crosses its signal line ('up' or 'down').

    An average is followed by its distance from the value it averages:
    ``d = ema - x`` obeys ``d = (1 - alpha) * (d_prev - (x - x_prev))``.  That
    stays exactly 0 while nothing moves, where ``ema12 - ema26`` would flip its
    sign with the rounding.  The chain is cut by writing each pass below the
    checkpoint root, so later stages do not recompute the earlier ones.
    """
    def distances(rows: DataFrame, value: str, spans: dict[str, int]) -> DataFrame:
        moved = F.coalesce(F.col(value) - F.col(f"prev_{value}"), F.lit(0.0))
        start = rows.where(F.col("pos") == 0)
        alphas = {name: 2.0 / (n + 1) for name, n in spans.items()}
        for name, alpha in alphas.items():
            rows = rows.withColumn(f"{name}__moved", moved * (-(1 - alpha) / alpha))
        rows = series.emas(rows, [(name, f"{name}__moved", alpha, start.select("symbol", F.lit(0.0).alias(f"{name}__init")))
                                  for name, alpha in alphas.items()])
        return rows.drop(*[f"{name}__moved" for name in spans])

    indexed = series.previous_values(_valid_indexed(bars).withColumnRenamed("idx", "pos"), ["close"], idx="pos")
    lines = distances(indexed, "close", {"fast": fast, "slow": slow})
    lines = materialize(lines.select("symbol", "pos", "ts", (F.col("fast") - F.col("slow")).alias("macd")), "macd-lines")
    lines = distances(series.previous_values(lines, ["macd"], idx="pos"), "macd", {"behind": signal})
    lines = materialize(lines.select("symbol", "pos", "ts", "macd", (-F.col("behind")).alias("hist")), "macd-signal")
    joined = series.previous_values(lines, ["hist"], idx="pos")
    direction = (F.when((F.col("hist") > 0) & (F.col("prev_hist") <= 0), F.lit("up"))
                 .when((F.col("hist") < 0) & (F.col("prev_hist") >= 0), F.lit("down")))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("symbol", "ts", "macd", (F.col("macd") - F.col("hist")).alias("signal"), "direction"))


def max_drawdown(bars: DataFrame, block: str = "hour") -> DataFrame:
    """Largest fall of close from its running peak per symbol, with when it happened."""
    valid = series.valid_close(bars).select("symbol", "ts", "close")
    scanned = prefix_max(valid, "close", F.unix_micros("ts"), F.date_trunc(block, "ts"), keys=["symbol"],
                         name="prior_peak")
    peaks = scanned.withColumn("peak", F.greatest("close", "prior_peak"))
    peaks = peaks.withColumn("drawdown", 1 - F.col("close") / F.col("peak"))
    worst = peaks.groupBy("symbol").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min_by(F.struct("ts", "peak"), F.struct(-F.col("drawdown"), F.col("ts"))).alias("_trough"))
    trough = worst.select("symbol", "max_drawdown", F.col("_trough.ts").alias("trough_ts"),
                          F.col("_trough.peak").alias("trough_peak"))
    candidates = valid.select(F.col("symbol").alias("_s"), F.col("ts").alias("_ts"), F.col("close").alias("_c"))
    cond = ((F.col("symbol") == F.col("_s")) & (F.col("_c") == F.col("trough_peak"))
            & (F.col("_ts") <= F.col("trough_ts")))
    peak_ts = trough.join(candidates, cond).groupBy("symbol").agg(F.min("_ts").alias("peak_ts"))
    return trough.join(peak_ts, "symbol").select("symbol", "peak_ts", "trough_ts", "max_drawdown")


def volume_spikes(bars: DataFrame, lookback: int = 60, factor: float = 10.0) -> DataFrame:
    """Bars whose absolute volume exceeds ``factor`` times the median of the previous ``lookback`` bars."""
    valid = (bars.where(F.col("volume").isNotNull() & ~F.isnan("volume"))
             .select("symbol", "ts", F.abs("volume").alias("abs_volume")))
    chunks = series.with_halo(series.sequence_index(valid), halo=lookback, size=ROLLING_CHUNK)
    frame = series.rolling(preceding=lookback, following=-1)
    # Median of the frame: sort its values and take the middle (mean of the two middle ones).
    window_values = F.array_sort(F.collect_list("abs_volume").over(frame))
    mid = lookback // 2
    middle = (F.element_at("_vals", mid) + F.element_at("_vals", mid + 1)) / 2 if lookback % 2 == 0 \
        else F.element_at("_vals", mid + 1)
    staged = chunks.withColumn("_vals", window_values).withColumn("baseline", middle)
    return (staged.where(~F.col("halo") & (F.col("idx") >= lookback)
                         & (F.col("abs_volume") > factor * F.col("baseline")))
            .select("symbol", "ts", "abs_volume", "baseline"))


def rolling_volatility(returns: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Sample standard deviation of one-bar log returns per symbol and sliding window."""
    valid = returns.where(F.col("log_return").isNotNull())
    return window_agg(valid, F.count(F.lit(1)).alias("n_returns"), F.stddev_samp("log_return").alias("volatility"),
                      length=length, slide=slide)


def rolling_vwap_deviation(bars: DataFrame, length_us: int = 600_000_000) -> DataFrame:
    """Distance of each close from the VWAP of the last ``length_us``, in units of that window's price spread."""
    whole = F.lit(True)
    for c in ("high", "low", "close", "volume"):
        whole = whole & F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    weight = F.abs("volume")
    priced = bars.where(whole).select("symbol", "ts", "close", "high", "low", weight.alias("weight"),
                                      ((F.col("high") + F.col("low") + F.col("close")) / 3 * weight).alias("traded"))
    frame = Window.partitionBy("symbol", "chunk").orderBy("at").rangeBetween(1 - length_us, 0)
    total = F.sum("weight").over(frame)
    highest = F.greatest(F.max("high").over(frame), F.max("low").over(frame))
    lowest = F.least(F.min("high").over(frame), F.min("low").over(frame))
    staged = (series.with_time_halo(priced, length_us)
              .withColumn("vwap", F.when(total != 0, F.sum("traded").over(frame) / total))
              .withColumn("spread", highest - lowest))
    deviation = F.when(F.col("spread") != 0, (F.col("close") - F.col("vwap")) / F.col("spread"))
    return staged.where(~F.col("halo")).select("symbol", "ts", "close", "vwap", "spread", deviation.alias("deviation"))


def asset_class_index(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """A price index per asset class in 10-minute steps from the mean log return of its symbols.

    Windows are summed up within days first and then across days, so a class's
    whole history is never ordered in one task.
    """
    window = F.window("ts", "10 minutes")
    closes = (series.valid_close(bars).groupBy(window, "symbol").agg(F.max_by("close", "ts").alias("close"))
              .select("symbol", F.col("window.start").alias("window_start"), "close")
              .join(symbols.select("symbol", "asset_class"), "symbol"))
    before = closes.select("symbol", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_start"),
                           F.col("close").alias("before"))
    steps = (closes.join(before, ["symbol", "window_start"]).groupBy("asset_class", "window_start")
             .agg(F.count("*").alias("members"), F.avg(F.log(F.col("close") / F.col("before"))).alias("step")))
    summed = running_sum(steps, "step", "window_start", F.to_date("window_start"), ["asset_class"])
    return summed.select("asset_class", "window_start", "members", (100 * F.exp("running_sum")).alias("index_level"))
