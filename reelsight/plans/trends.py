"""How videos, channels and titles develop from week to week.

Weeks are calendar weeks in UTC and start on Monday. Medians are exact; no
channel, category or week is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import metrics, payload
from reelsight.operators.dedup import top_row_per_key
from reelsight.operators.ranking import exact_median
from reelsight.plans.features import MART_COLUMNS, enrich, score
from reelsight.plans.staging import stage_videos

TITLE_FEATURES = ["title_has_numbers", "has_question_mark", "has_personal_pronouns", "has_emotional_words",
                  "has_negative_words", "has_urgency_words", "has_clickbait_phrases"]
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def week_of(time: Column) -> Column:
    """The Monday of a time's week."""
    return F.to_date(F.date_trunc("week", time))


def week_before(value: str, keys: list[str]) -> Column:
    """``value`` of the calendar week before, NULL if that week has no row."""
    weeks = Window.partitionBy(*keys).orderBy("week")
    return F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag(value).over(weeks))


# --- scored observations ------------------------------------------------------

def weekly_observations(raw: DataFrame, snaps: DataFrame, source: str = "youtube",
                        columns: Sequence[str] = MART_COLUMNS, keep: Sequence[str] = ("observed_at",)) -> DataFrame:
    """The feature mart as it stood at each video's last snapshot of each week.

    Counters and age come from the snapshot, all else from the stored document.
    Percentiles compare observations of the same week. Adds ``week`` and
    those in ``keep`` to the mart's columns, or to those named in ``columns``."""
    newest = F.max(F.struct("fetched_at", "view_count", "id", "like_count", "comment_count")).alias("s")
    last = (snaps.where((F.col("source") == source) & F.col("view_count").isNotNull())
            .groupBy(F.col("external_id").alias("video_id"), week_of(F.col("fetched_at")).alias("week")).agg(newest)
            # The week follows from the time, so the exchange for the join does without it.
            .select("video_id", F.col("s.fetched_at").alias("observed_at"), "s.view_count", "s.like_count", "s.comment_count"))
    counters = {name: F.coalesce(name, F.lit(0)) for name in ("view_count", "like_count", "comment_count")}
    videos = stage_videos(raw, source=source).where("channel_id is not null and published_at is not null")
    observed = videos.drop(*counters).join(last, "video_id").withColumns({
        **counters, "week": week_of(F.col("observed_at")),
        "engagement_ratio_raw": metrics.engagement_ratio(*counters.values()),
        "engagement_rate": metrics.engagement_rate(*counters.values())})
    return score(enrich(observed, F.col("observed_at"), keep=["week", *keep]), within=["week"], keep=keep, columns=columns)


def channel_velocity_trend(observations: DataFrame) -> DataFrame:
    """Per channel and week: median views per hour, share of trending videos, and the change of the median."""
    keys = ["channel_id", "week"]
    shares = observations.groupBy(*keys).agg(F.count("*").alias("videos"),
                                             F.avg(F.col("is_trending").cast("int")).alias("trending_share"))
    weekly = shares.join(exact_median(observations, keys, "views_per_hour", "median_vph"), keys)
    before = F.nullif(week_before("median_vph", ["channel_id"]), F.lit(0.0))
    return weekly.select(*keys, "videos", "median_vph", "trending_share", (F.col("median_vph") / before).alias("vph_ratio"))


def observation_gains(observations: DataFrame, snaps: DataFrame, source: str = "youtube") -> DataFrame:
    """Views per hour that each observed video gained up to its newest snapshot of the next seven days.

    An observation is the last of its week, so all later snapshots that count
    lie in the week after: each snapshot meets one observation."""
    later = snaps.where((F.col("source") == source) & F.col("view_count").isNotNull()).select(
        F.col("external_id").alias("video_id"), F.date_sub(week_of(F.col("fetched_at")), 7).alias("week"),
        F.col("fetched_at").alias("later_at"), F.col("view_count").alias("later_views"))
    observed = observations.select("video_id", "week", "content_type", "age_bucket", "is_trending", "observed_at", "view_count")
    pairs = observed.join(later, ["video_id", "week"]).where("later_at <= observed_at + interval 7 days")
    outcomes = pairs.groupBy(*observed.columns).agg(F.max(F.struct("later_at", "later_views")).alias("o"))
    hours = (F.unix_micros("o.later_at") - F.unix_micros("observed_at")) / F.lit(3_600_000_000)
    return outcomes.withColumn("gain", (F.col("o.later_views") - F.col("view_count")) / hours).drop("o")


def trend_backtest(gains: DataFrame) -> DataFrame:
    """Median gain of flagged and unflagged observations per format and age."""
    keys = ["content_type", "age_bucket", "is_trending"]
    counts = gains.groupBy(*keys, "video_id").agg(F.count("*").alias("rows")).groupBy(*keys).agg(
        F.sum("rows").alias("observations"), F.count("*").alias("videos"))
    return counts.join(exact_median(gains, keys, "gain", "median_gain"), keys)


# --- stored copies ------------------------------------------------------------

def category_engagement_drift(raw: DataFrame, source: str = "youtube") -> DataFrame:
    """Median engagement ratio per category and week, and its change, from the newest copy of each video in a week.

    Copies without a category form one of their own."""
    doc = payload.parse_video("payload")
    counter = lambda name: F.coalesce(payload.try_bigint(doc["statistics"][name]), F.lit(0))
    copies = raw.where(F.col("source") == source).select(
        "external_id", week_of(F.col("fetched_at")).alias("week"), "fetched_at", "id", doc["snippet"]["categoryId"].alias("category_id"),
        metrics.engagement_ratio(counter("viewCount"), counter("likeCount"), counter("commentCount")).alias("ratio"))
    newest = top_row_per_key(copies, ["external_id", "week"], [F.col("fetched_at").desc(), F.col("id").desc()])
    weekly = exact_median(newest, ["category_id", "week"], "ratio", "median_ratio", count="videos")
    return weekly.select("category_id", "week", "videos", "median_ratio",
                         (F.col("median_ratio") - week_before("median_ratio", ["category_id"])).alias("change"))


# --- titles -------------------------------------------------------------------

def title_feature_effect(mart: DataFrame) -> DataFrame:
    """Videos with and without each title feature, per format: their number, median percentile and trending share."""
    features = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("has")) for name in TITLE_FEATURES]))
    rows = mart.select("content_type", "vph_pct_in_category", F.col("is_trending").cast("int").alias("trending"),
                       features.alias("f")).select("content_type", "vph_pct_in_category", "trending", "f.*")
    keys = ["content_type", "feature"]
    sides = {"with": F.col("has"), "without": ~F.col("has")}
    counts = rows.groupBy(*keys).agg(
        *[F.count_if(side).alias(f"videos_{name}") for name, side in sides.items()],
        *[F.avg(F.when(side, F.col("trending"))).alias(f"trending_{name}") for name, side in sides.items()])
    medians = exact_median(rows, [*keys, "has"], "vph_pct_in_category").groupBy(*keys).agg(
        *[F.max(F.when(side, F.col("median"))).alias(f"percentile_{name}") for name, side in sides.items()])
    return counts.join(medians, keys).select(*keys, *[f"{part}_{name}" for part in ("videos", "percentile", "trending")
                                                      for name in sides])


def title_phrases(title: Column) -> Column:
    """Distinct pairs of neighbouring words, lower-cased."""
    words = F.transform(F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def rising_title_phrases(staged: DataFrame) -> DataFrame:
    """Share of a week's titles with each two-word phrase, against its share in the four weeks before.

    Each video adds one row without a phrase, which counts the week's videos."""
    videos = staged.where("published_at is not null").select(week_of(F.col("published_at")).alias("week"), "title")
    phrases = F.concat(title_phrases(F.col("title")), F.array(F.lit(None).cast("string")))
    counts = videos.select("week", F.explode(phrases).alias("phrase")).groupBy("week", "phrase").agg(F.count("*").alias("videos"))

    totals = counts.where("phrase is null").select("week", F.col("videos").alias("all"))
    earlier = (totals.select(F.explode(F.sequence(F.lit(7), F.lit(28), F.lit(7))).alias("days"), "week", "all")
               .groupBy(F.date_add("week", F.col("days")).alias("week")).agg(F.sum("all").alias("all_earlier")))
    four_weeks = Window.partitionBy("phrase").orderBy(F.unix_date("week")).rangeBetween(-28, -1)
    seen = counts.where("phrase is not null").withColumn("seen", F.coalesce(F.sum("videos").over(four_weeks), F.lit(0)))
    shares = seen.join(totals, "week").join(earlier, "week", "left").select(
        "week", "phrase", "videos", (F.col("videos") / F.col("all")).alias("share"),
        (F.col("seen") / F.col("all_earlier")).alias("earlier_share"))
    return shares.withColumn("rise", F.col("share") - F.col("earlier_share"))
