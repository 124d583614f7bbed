"""The twelve dashboard signals of a series row.

Signals, in display order: VAR (variance of the last five scores), DRIFT
(z / 2), PEAK (highest score so far), DECAY (entropy / 2), BIAS ((x - 50) / 10),
FREQ (constant 1.5), RMS (root mean square / 10), JIT (mean of the last two
differences), GAIN (x / forecast, or 1 if the forecast is 0), LOAD (length
modulo 100), SN-R (constant 44.2) and VECT (x * z / 100).  DRIFT, DECAY, GAIN
and VECT use the rounded z-score, entropy and forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.numeric import round_exact
from fusewatch.functions.scoring import signal_band

# Display order of the signal array and the column holding each signal.
SIGNALS = [("VAR", "var"), ("DRIFT", "drift"), ("PEAK", "peak"), ("DECAY", "decay"),
           ("BIAS", "bias"), ("FREQ", "freq"), ("RMS", "rms"), ("JIT", "jit"),
           ("GAIN", "gain"), ("LOAD", "load"), ("SN-R", "snr"), ("VECT", "vect")]

FREQ = 1.5
SNR = 44.2


def derived_columns(x: Column, z: Column, entropy: Column, forecast: Column) -> dict[str, Column]:
    """DRIFT, DECAY, BIAS, GAIN, VECT and the two constants from rounded metrics."""
    return {
        "drift": z * F.lit(0.5),
        "decay": entropy / F.lit(2.0),
        "bias": (x - F.lit(50.0)) / F.lit(10.0),
        "gain": F.when(forecast == F.lit(0.0), F.lit(1.0)).otherwise(x / forecast),
        "vect": x * z / F.lit(100.0),
        "freq": F.lit(FREQ),
        "snr": F.lit(SNR),
    }


def with_signals(metrics: DataFrame, x: str = "fused_score") -> DataFrame:
    """Add the derived signal columns to rows of ``running_metrics``."""
    cols = derived_columns(F.col(x), F.col("z"), F.col("entropy"), F.col("forecast"))
    return metrics.withColumns(cols)


def signal_rows(signals: DataFrame, carry: list[str]) -> DataFrame:
    """Twelve rows per input row: position, label, rounded magnitude and band."""
    items = [F.struct(F.lit(label).alias("label"), F.col(col).cast("double").alias("v"))
             for label, col in SIGNALS]
    exploded = signals.select(*carry, F.posexplode(F.array(*items)).alias("position", "s"))
    mag = F.abs(F.col("s.v"))
    return exploded.select(*carry, F.col("position").cast("int").alias("position"),
                           F.col("s.label").alias("label"),
                           round_exact(mag, 2).alias("value"), signal_band(F.col("s.v")).alias("band"))
