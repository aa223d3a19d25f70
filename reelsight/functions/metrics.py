"""Numeric column functions: durations, engagement, null-safe arithmetic,
binning, distances and hashing keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 time part, matched anywhere in the text (day parts are not read).
DURATION_PATTERN = r"PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def duration_seconds(duration: Column) -> Column:
    """3600*H + 60*M + S of the first ``PT..`` match; no match gives 0 and a
    NULL duration stays NULL."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(duration, DURATION_PATTERN, i).try_cast("bigint"), F.lit(0))

    total = part(1) * 3600 + part(2) * 60 + part(3)
    return F.when(duration.isNotNull(), total.cast("int"))


def engagement_ratio(views: Column, likes: Column, comments: Column) -> Column:
    """(likes + comments) / views as a double; 0 unless views > 0."""
    interactions = F.coalesce(likes, F.lit(0)) + F.coalesce(comments, F.lit(0))
    return F.when(views > 0, interactions.cast("double") / views.cast("double")).otherwise(F.lit(0.0))


def engagement_rate(views: Column, likes: Column, comments: Column) -> Column:
    """The ratio x 100, rounded half away from zero to 2 places, computed in
    exact integer arithmetic: hundredths = (20000*n + v) div (2*v)."""
    n = F.coalesce(likes, F.lit(0)).cast("long") + F.coalesce(comments, F.lit(0)).cast("long")
    v = views.cast("long")
    whole, part = (F.abs(n) * 20000 + v).cast("decimal(38,0)"), (v * 2).cast("decimal(38,0)")
    # Without its remainder the division is exact, so nothing is rounded on the way.
    hundredths = F.when(views > 0, (whole - whole % part) / part)
    signed = F.signum(n) * hundredths
    return F.when(views > 0, signed.cast("double") / 100.0).otherwise(F.lit(0.0))


def safe_add(*cols: Column) -> Column:
    """Sum in which NULL counts as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0))
    return total


def safe_subtract(*cols: Column) -> Column:
    """First minus the rest, NULL counting as 0."""
    first, *rest = cols
    total = F.coalesce(first, F.lit(0))
    for c in rest:
        total = total - F.coalesce(c, F.lit(0))
    return total


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double ratio; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def width_bucket(value: Column, min_value: float, max_value: float, buckets: int) -> Column:
    """Equal-width bin: 0 below min, buckets + 1 at or above max, NULL for NULL."""
    return F.width_bucket(value.cast("double"), F.lit(float(min_value)), F.lit(float(max_value)), F.lit(buckets)).cast("int")


# Earth radius in miles and the mile-to-kilometre factor of the distance helper.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Great-circle distance between two points, in miles (``mi``) or kilometres (``km``)."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
    return miles * KM_PER_MILE if unit == "km" else miles


# Text standing in for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(cols: Sequence[Column], null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the fields' text joined by '-', NULL replaced by ``null_text``."""
    parts = [F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
