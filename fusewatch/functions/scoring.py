"""Risk scoring and labelling rules.

Every threshold comparison is strict.  The constants are the rules of the
scoring model: the URL score adds a bonus by feed type to 50 times the
confidence and is capped at 100 with no floor; each person on camera adds 20
physical points, capped at 100; the fused score weighs them 0.6 and 0.4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Response actions, from the mildest to the strongest.
ACTIONS = ["ALERT-ADMIN", "ISOLATE-NETWORK", "EMERGENCY-LOCKDOWN"]

# Bonus points of the URL score by exact (case-sensitive) feed type.
TYPE_BONUS = {"malware_delivery": 40.0, "phishing": 20.0}

URL_WEIGHT = 0.6
PHYSICAL_WEIGHT = 0.4


def url_risk(confidence: Column, threat_type: Column) -> Column:
    """URL score as a 32-bit float; NULL when the confidence is NULL or NaN."""
    bonus = F.lit(0.0)
    for name, points in TYPE_BONUS.items():
        bonus = F.when(threat_type == F.lit(name), F.lit(points)).otherwise(bonus)
    base = confidence * F.lit(50.0) + bonus
    score = F.when(base > F.lit(100.0), F.lit(100.0)).otherwise(base)
    return (F.when(confidence.isNull() | F.isnan(confidence), F.lit(None))
            .otherwise(score).cast("float"))


def physical_risk(person_count: Column) -> Column:
    """Physical score as a 32-bit float: 20 per person, capped at 100, 0 without a count."""
    points = F.coalesce(person_count.cast("double"), F.lit(0.0)) * F.lit(20.0)
    return F.least(points, F.lit(100.0)).cast("float")


def fuse(url_score: Column, physical_score: Column,
         weights: tuple[float, float] = (URL_WEIGHT, PHYSICAL_WEIGHT)) -> Column:
    """Fused score in double precision from the two 32-bit component scores."""
    return (url_score.cast("double") * F.lit(float(weights[0]))
            + physical_score.cast("double") * F.lit(float(weights[1])))


def response_action(score: Column, thresholds: tuple[float, float] = (40.0, 70.0)) -> Column:
    """Response to an unrounded fused score: lockdown above 70, isolate above 40."""
    low, high = thresholds
    return (F.when(score > F.lit(float(high)), F.lit(ACTIONS[2]))
            .when(score > F.lit(float(low)), F.lit(ACTIONS[1]))
            .when(score.isNotNull(), F.lit(ACTIONS[0])))


def risk_level(confidence: Column) -> Column:
    """Risk level of an ingested event: 100 times its confidence, unclamped."""
    return confidence * F.lit(100.0)


def is_lockdown(action: Column) -> Column:
    """True if the upper-cased action mentions LOCKDOWN; false for NULL."""
    return F.coalesce(F.upper(action).contains("LOCKDOWN"), F.lit(False))


def audit_severity(score: Column, action: Column) -> Column:
    """HIGH for a lockdown or a score above 80, ELEVATED above 60, else NORMAL."""
    return (F.when(is_lockdown(action) | F.coalesce(score > F.lit(80.0), F.lit(False)), F.lit("HIGH"))
            .when(F.coalesce(score > F.lit(60.0), F.lit(False)), F.lit("ELEVATED"))
            .otherwise(F.lit("NORMAL")))


def anomaly_state(z: Column, limit: float = 1.96) -> Column:
    """ANOMALY when the rounded z-score exceeds ``limit`` in magnitude."""
    return F.when(F.abs(z) > F.lit(limit), F.lit("ANOMALY")).otherwise(F.lit("NOMINAL"))


def risk_status_label(recent_mean: Column, n: Column, min_rows: int = 5) -> Column:
    """CRITICAL above 80, ELEVATED above 50, else STABLE; STABLE while warming up."""
    return (F.when(n < F.lit(min_rows), F.lit("STABLE"))
            .when(recent_mean > F.lit(80.0), F.lit("CRITICAL"))
            .when(recent_mean > F.lit(50.0), F.lit("ELEVATED"))
            .otherwise(F.lit("STABLE")))


def signal_band(value: Column) -> Column:
    """Band of a signal by magnitude: HIGH above 1.5, MEDIUM above 0.5, else LOW."""
    mag = F.abs(value)
    return (F.when(mag > F.lit(1.5), F.lit("HIGH"))
            .when(mag > F.lit(0.5), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
