"""Next-day forecast of hourly request counts per host.

A single host's hourly traffic is too bursty to estimate seasonality, but fleet-wide traffic is not. The forecast
is therefore the host's mean over the past week multiplied by fleet-wide seasonal factors.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, posexplode

from accesswatch.functions.periods import HOUR
from accesswatch.storage.scratch import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def forecast_daily_seasonality(hourly_totals: np.ndarray) -> np.ndarray:
    """Forecast the next 24 hours as multiples of the hourly mean, given the fleet's last 168 hourly totals.

    Each harmonic of the daily profile is shrunk according to its day-to-day variance relative to its power. The
    level averages the weekly mean and the mean of the same weekday, since that weekday is observed only once.
    """
    if not hourly_totals.any():
        return np.ones(_HOURS_PER_DAY)
    daily_profiles = hourly_totals.reshape(-1, _HOURS_PER_DAY) / hourly_totals.mean()
    spectra = np.fft.rfft(daily_profiles, axis=1)
    harmonics = spectra.mean(axis=0)
    noise_variance = spectra.var(axis=0, ddof=1) / len(daily_profiles)
    weights = np.clip(
        1 - noise_variance / np.maximum(np.abs(harmonics) ** 2, 1e-18), 0, 1
    )
    weights[0] = 1
    return (
        np.maximum(np.fft.irfft(harmonics * weights, _HOURS_PER_DAY), 0)
        * (1 + daily_profiles[0].mean())
        / 2
    )


def forecast_next_day(events: DataFrame, cutoff_sec: int) -> DataFrame:
    """Return the next day's hourly ``forecast`` and ``actual`` requests per host seen in the week before the cutoff."""
    hour = col("hour")
    hourly_counts = (
        events.dropna(subset=["host"])
        .groupBy("host", floor((col("event_sec") - cutoff_sec) / HOUR).alias("hour"))
        .agg(count("*").alias("actual"))
        .filter(hour.between(-_HOURS_PER_WEEK, _HOURS_PER_DAY - 1))
    )
    hourly_counts = materialize(hourly_counts, "hours")
    history = hourly_counts.filter(hour < 0)
    totals = dict(history.groupBy("hour").agg(F.sum("actual")).collect())
    seasonality = forecast_daily_seasonality(
        np.array([totals.get(h, 0) for h in range(-_HOURS_PER_WEEK, 0)], dtype=float)
    )
    return (
        history.groupBy("host")
        .agg((F.sum("actual") / _HOURS_PER_WEEK).alias("level"))
        .select(
            "host",
            "level",
            posexplode(lit(seasonality.tolist())).alias("hour", "factor"),
        )
        .join(hourly_counts.filter(hour >= 0), ["host", "hour"], "left")
        .select(
            "host",
            (hour.cast("bigint") * HOUR + cutoff_sec).alias("hour_start"),
            coalesce("actual", lit(0)).alias("actual"),
            (col("level") * col("factor")).alias("forecast"),
        )
    )
