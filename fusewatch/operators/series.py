"""Running statistics of a keyed score series, one value per row or per key.

For every row the metrics are those a dashboard would show if the series
ended at that row: position ``n``, the z-score against all earlier scores,
the mean and variance of the last five scores, the forecast, the jitter,
the running peak, RMS, length modulo 100 and the Shannon entropy of the
score distribution so far.

``running_metrics`` scans every row in chunks (see ``fusewatch.operators.ordered``):
per chunk we keep count, mean, M2, sum of squares, maximum, the last four scores
and the sum of entropy increments, and carry their prefix over earlier chunks.
Running entropy uses ``H = ln n - T/n`` with ``T = sum over values of c ln c``, so
each row only adds ``c ln c - (c-1) ln(c-1)`` where ``c`` is its occurrence number
within the key; the count of its value in earlier chunks joins each row as one
number, so no task ever holds a whole key or a whole value.

``latest_metrics`` gives the same figures for each key's last row only, from the
key's score distribution and its last five rows, without a scan in order.

Means are taken as differences from one of the scores, so that a long flat history has
exactly its own score as mean.

Callers select the columns they need first: the scans store all that they are given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fusewatch.functions.numeric import round_scaled
from fusewatch.functions.scoring import anomaly_state, risk_status_label
from fusewatch.operators.ordered import CHUNK, UNBOUNDED, chunk_window, join_carry, summary_window
from fusewatch.session import cut_lineage

WARM_UP = 5
EPSILON = 1e-9


def _xlogx(c: Column) -> Column:
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def _previous(k: int) -> Column:
    """The k-th previous score of the key (1 = the one just before), NULL if none."""
    local_priors = F.col("_ln") - 1
    back = F.lit(k) - local_priors
    tail = F.col("_ptail")
    from_tail = F.when(F.coalesce(F.size(tail), F.lit(0)) >= back,
                       F.element_at(tail, -back))
    return F.when(local_priors >= k, F.col(f"_lag{k}")).otherwise(from_tail)


def _with_recent(rows: DataFrame, x: str) -> DataFrame:
    """Add what depends on the last five scores to rows that have ``n`` and the four scores before as ``_x1`` to ``_x4``."""
    xv, n = F.col(x), F.col("n")
    x1, x2, x3, x4 = (F.col(f"_x{k}") for k in range(1, 5))
    window_sum = (F.when(n >= 5, x4 + x3 + x2 + x1 + xv).when(n == 4, x3 + x2 + x1 + xv)
                  .when(n == 3, x2 + x1 + xv).when(n == 2, x1 + xv).otherwise(xv))
    size = F.least(n, F.lit(5)).cast("double")
    m = F.col("recent_mean")

    def sq(v: Column) -> Column:
        return (v - m) * (v - m)

    window_ss = (F.when(n >= 5, sq(x4) + sq(x3) + sq(x2) + sq(x1) + sq(xv))
                 .when(n == 4, sq(x3) + sq(x2) + sq(x1) + sq(xv))
                 .when(n == 3, sq(x2) + sq(x1) + sq(xv)).when(n == 2, sq(x1) + sq(xv))
                 .otherwise(sq(xv)))
    return (rows
            .withColumn("recent_mean", window_sum / size)
            .withColumn("status", risk_status_label(m, n, WARM_UP))
            .withColumn("forecast", F.when(n < WARM_UP, F.lit(0.0)).otherwise(
                round_scaled(xv + (xv - x4) * F.lit(0.5), 1)))
            .withColumn("var", window_ss / size)
            .withColumn("jit", F.when(n <= 3, F.lit(0.0)).otherwise((xv - x2) / F.lit(2.0))))


def _with_metrics(rows: DataFrame, x: str) -> DataFrame:
    """Add all metrics to rows that have the columns of ``_with_recent``, ``mu, sigma, peak``, the
    sum of squares ``_squares`` and the entropy sum ``_t``."""
    xv, n = F.col(x), F.col("n")
    z_raw = (xv - F.col("mu")) / (F.col("sigma") + F.lit(EPSILON))
    entropy_raw = F.log(n.cast("double")) - F.col("_t") / n.cast("double")
    return (_with_recent(rows, x)
            .withColumn("z", F.when(n < WARM_UP, F.lit(0.0)).otherwise(round_scaled(z_raw, 2)))
            .withColumn("stat_state", anomaly_state(F.col("z")))
            .withColumn("rms", F.sqrt(F.col("_squares") / n.cast("double")) / F.lit(10.0))
            .withColumn("load", n % 100)
            .withColumn("entropy", F.when(n < WARM_UP, F.lit(0.0)).otherwise(
                round_scaled(entropy_raw, 3))))


def _public(rows: DataFrame) -> DataFrame:
    return rows.drop(*[c for c in rows.columns if c.startswith("_")])


def latest_metrics(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   x: str = "fused_score") -> DataFrame:
    """Each key's last row along the unique ``order``, with the columns of ``running_metrics``.

    ``row_number() <= 5`` keeps five rows per key and task before the shuffle. All else comes
    from the counts of distinct scores, which are aggregated partially. With no ``keys`` all
    rows are one series; an empty series has no row.
    """
    keys = list(keys)
    part = keys or ["_all"]
    rows = cut_lineage(df if keys else df.withColumn("_all", F.lit(0)))
    newest = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    own = [c for c in rows.columns if c not in part]
    recent = (rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= 5)
              .groupBy(*part).agg(F.array_sort(F.collect_list(F.struct("_rank", *own))).alias("_r")))
    recent = cut_lineage(recent.select(
        *part, *[F.get("_r", F.lit(0))[c].alias(c) for c in own],
        *[F.get("_r", F.lit(k))[x].alias(f"_x{k}") for k in range(1, 5)]))

    value, last, count = F.col("_xk"), F.col("_last"), F.col("_count")
    counts = cut_lineage(
        rows.groupBy(*part, (F.col(x) + F.lit(0.0)).alias("_xk")).agg(F.count("*").alias("_count"))
        .join(recent.select(*part, F.col(x).alias("_last")), part)
        .withColumn("_prior", count - F.when(value == last, 1).otherwise(0)))
    prior = F.col("_prior")
    totals = counts.groupBy(*part).agg(
        F.sum(count).alias("n"), F.max(value).alias("peak"), F.sum(count * value * value).alias("_squares"),
        F.sum(_xlogx(count.cast("double"))).alias("_t"),
        (F.first(last) + F.try_divide(F.sum(prior * (value - last)), F.sum(prior))).alias("mu"))
    away = value - F.col("mu")
    spread = counts.join(totals.select(*part, "mu"), part).groupBy(*part).agg(
        F.sqrt(F.try_divide(F.sum(prior * away * away), F.sum(prior))).alias("sigma"))
    whole = recent.join(totals, part).join(spread, part).withColumn("is_latest", F.lit(True))
    return _public(_with_metrics(whole, x))


def _last_scores(tails: Column) -> Column:
    """The last four scores of earlier chunks, oldest first, from their tails in order."""
    found = F.filter(F.flatten(tails), lambda v: v.isNotNull())
    return F.slice(found, F.greatest(F.size(found) - 3, F.lit(1)), F.lit(4))


def recent_metrics(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                   x: str = "fused_score") -> DataFrame:
    """Append ``n, recent_mean, status, forecast, var`` and ``jit`` to every row, as ``running_metrics`` does.

    These need a row's position and the four scores before it, so a chunk gets only the number of
    rows before it and their last four scores.
    """
    part = [F.col(k) for k in keys]
    xv, wl = F.col(x), chunk_window(keys, order)
    scanned = cut_lineage(df.withColumn(CHUNK, chunk).select(
        "*", F.row_number().over(wl).alias("_ln"), *[F.lag(xv, k).over(wl).alias(f"_lag{k}") for k in range(1, 5)]))
    summary = scanned.groupBy(*part, F.col(CHUNK)).agg(
        F.count("*").alias("_cnt"),
        F.max_by(F.array(F.col("_lag3"), F.col("_lag2"), F.col("_lag1"), xv), F.col("_ln")).alias("_tail"))
    sw = summary_window(keys)
    carry = summary.select(*part, F.col(CHUNK), F.sum("_cnt").over(sw.rowsBetween(UNBOUNDED, -1)).alias("_pcnt"),
                           _last_scores(F.collect_list("_tail").over(sw.rowsBetween(-4, -1))).alias("_ptail"))
    rows = join_carry(scanned, carry, keys).withColumn(
        "n", (F.coalesce(F.col("_pcnt"), F.lit(0)) + F.col("_ln")).cast("bigint"))
    return _public(_with_recent(rows.withColumns({f"_x{k}": _previous(k) for k in range(1, 5)}), x))


def running_metrics(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    x: str = "fused_score") -> DataFrame:
    """Append the running metrics of score column ``x`` (non-NULL) to every row.

    Added columns: n, mu, sigma, z, stat_state, recent_mean, status, forecast,
    var, jit, peak, rms, load, entropy, is_latest.  ``chunk`` must not decrease
    along ``order`` within a key.
    """
    part = [F.col(k) for k in keys]
    xv = F.col(x)
    base = cut_lineage(df.withColumn(CHUNK, chunk).withColumn("_xk", xv + F.lit(0.0)))

    # Occurrences of each value in earlier chunks of its key.
    per_value = base.groupBy(*part, F.col(CHUNK), F.col("_xk")).agg(F.count("*").alias("_xc"))
    value_w = Window.partitionBy(*part, F.col("_xk")).orderBy(CHUNK).rowsBetween(UNBOUNDED, -1)
    earlier = per_value.select(*part, CHUNK, "_xk", F.sum("_xc").over(value_w).alias("_xp"))
    wx = Window.partitionBy(*part, F.col(CHUNK), F.col("_xk")).orderBy(*order)
    rows = (base.withColumn("_locc", F.row_number().over(wx))
            .join(earlier.where(F.col("_xp") > 0), [*keys, CHUNK, "_xk"], "left"))
    c = (F.col("_locc") + F.coalesce(F.col("_xp"), F.lit(0))).cast("double")
    rows = rows.withColumn("_dT", _xlogx(c) - _xlogx(c - 1)).drop("_locc", "_xp", "_xk")

    wl = chunk_window(keys, order)
    prior = wl.rowsBetween(UNBOUNDED, -1)
    upto = wl.rowsBetween(UNBOUNDED, 0)
    first = F.col("_first")
    scanned = cut_lineage(rows.withColumn("_first", F.first(xv).over(upto)).select(
        "*",
        F.row_number().over(wl).alias("_ln"),
        *[F.lag(xv, k).over(wl).alias(f"_lag{k}") for k in range(1, 5)],
        (first + F.avg(xv - first).over(prior)).alias("_lmean"),
        (F.var_pop(xv).over(prior) * F.count(xv).over(prior)).alias("_lm2"),
        F.sum(xv * xv).over(upto).alias("_lsq"),
        F.max(xv).over(upto).alias("_lmax"),
        F.sum("_dT").over(upto).alias("_lT")))

    # Per-chunk summary and its exclusive prefix within the key.
    summary = scanned.groupBy(*part, F.col(CHUNK)).agg(
        F.count("*").alias("_cnt"), (F.first(first) + F.avg(xv - first)).alias("_mean"),
        (F.var_pop(xv) * F.count("*")).alias("_m2"), F.sum(xv * xv).alias("_sq"),
        F.max(xv).alias("_mx"), F.sum("_dT").alias("_dsum"),
        F.max_by(F.array(F.col("_lag3"), F.col("_lag2"), F.col("_lag1"), xv),
                 F.col("_ln")).alias("_tail"))
    sw = summary_window(keys)
    before = sw.rowsBetween(UNBOUNDED, -1)
    whole = sw.rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    away = F.col("_mean") - F.col("_ref")
    carry = summary.withColumn("_ref", F.first("_mean").over(whole)).select(
        *part, F.col(CHUNK), "_cnt", "_ref",
        F.sum("_cnt").over(before).alias("_pcnt"),
        F.sum(away * F.col("_cnt")).over(before).alias("_paway"),
        F.sum("_m2").over(before).alias("_pm2w"),
        F.sum(F.col("_cnt") * away * away).over(before).alias("_pdev"),
        F.sum("_sq").over(before).alias("_psq"),
        F.max("_mx").over(before).alias("_pmx"),
        F.sum("_dsum").over(before).alias("_pT"),
        F.collect_list("_tail").over(sw.rowsBetween(-4, -1)).alias("_ptails"),
        (F.col(CHUNK) == F.max(CHUNK).over(whole)).alias("_islast"))
    shift = F.col("_paway") / F.col("_pcnt")
    carry = (carry
             .withColumn("_pmean", F.col("_ref") + shift)
             .withColumn("_pm2", F.col("_pm2w") + F.col("_pdev") - F.col("_pcnt") * shift * shift)
             .withColumn("_ptail", _last_scores(F.col("_ptails")))
             .drop("_ptails", "_paway", "_pm2w", "_pdev", "_ref"))
    rows = join_carry(scanned, carry, keys)

    na = F.coalesce(F.col("_pcnt"), F.lit(0)).cast("double")
    nb = (F.col("_ln") - 1).cast("double")
    nab = na + nb
    delta = F.col("_lmean") - F.col("_pmean")
    mean = (F.when(na == 0, F.col("_lmean")).when(nb == 0, F.col("_pmean"))
            .otherwise(F.col("_pmean") + delta * nb / nab))
    m2 = (F.when(na == 0, F.col("_lm2")).when(nb == 0, F.col("_pm2"))
          .otherwise(F.col("_pm2") + F.col("_lm2") + delta * delta * na * nb / nab))
    rows = (rows
            .withColumn("n", (F.coalesce(F.col("_pcnt"), F.lit(0)) + F.col("_ln")).cast("bigint"))
            .withColumn("mu", mean)
            .withColumn("sigma", F.when(nab > 0, F.sqrt(F.greatest(m2, F.lit(0.0)) / nab)))
            .withColumn("peak", F.greatest(F.col("_pmx"), F.col("_lmax")))
            .withColumn("_squares", F.coalesce(F.col("_psq"), F.lit(0.0)) + F.col("_lsq"))
            .withColumn("_t", F.coalesce(F.col("_pT"), F.lit(0.0)) + F.col("_lT"))
            .withColumn("is_latest", F.col("_islast") & (F.col("_ln") == F.col("_cnt"))))
    for k in range(1, 5):
        rows = rows.withColumn(f"_x{k}", _previous(k))
    return _public(_with_metrics(rows, x))


def metrics_from_counts(rows: DataFrame, x: str = "fused_score") -> DataFrame:
    """The columns of ``latest_metrics`` for series given by their counts and last scores.

    ``rows`` has the distinct scores ``values`` with their ``counts``, and ``recent``: up to five
    scores, newest first, the first of which becomes ``x``.
    """
    last = F.get("recent", F.lit(0))
    pairs = F.transform(F.arrays_zip("values", "counts"), lambda p: F.struct(
        p["values"].alias("v"), p["counts"].alias("c"),
        (p["counts"] - F.when(p["values"] == last, 1).otherwise(0)).alias("prior")))

    def total(term) -> Column:
        return F.aggregate("_pairs", F.lit(0.0), lambda s, p: s + term(p))

    earlier = F.col("n") - 1
    out = (rows.withColumn("_pairs", pairs).withColumn(x, last)
           .withColumns({f"_x{k}": F.get("recent", F.lit(k)) for k in range(1, 5)})
           .withColumn("n", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c))
           .withColumn("peak", F.array_max("values"))
           .withColumn("_squares", total(lambda p: p["c"] * p["v"] * p["v"]))
           .withColumn("_t", total(lambda p: _xlogx(p["c"].cast("double"))))
           .withColumn("mu", last + F.try_divide(total(lambda p: p["prior"] * (p["v"] - last)), earlier))
           .withColumn("sigma", F.sqrt(F.try_divide(
               total(lambda p: p["prior"] * (p["v"] - F.col("mu")) * (p["v"] - F.col("mu"))), earlier)))
           .withColumn("is_latest", F.lit(True)))
    return _public(_with_metrics(out, x)).drop("recent", "values", "counts")
