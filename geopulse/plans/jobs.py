"""Batch jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the pipeline's tables as Parquet (see :mod:`geopulse.sources.tables`).
Every job pins the session to UTC, reads only the tables it needs and leaves the
physical plan to Catalyst; parameters of the checked reports have defaults here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import checkpoint_root, prepare_session
from geopulse.operators import (alerts, analytics, audit, counts, coverage, feed, forecast, geo_reports, health, history, quality,
                                serving, spatial)
from geopulse.operators import regions as region_ops
from geopulse.operators.decode import (aggregate_message_reasons, decode_aggregates, decode_ratings,
                                       raw_message_reasons)
from geopulse.sources.tables import read_table, table_path

# Moments used by the point-in-time reports when no other is given.
FRESHNESS_AS_OF = dt.datetime(2024, 3, 15)
SERVING_AS_OF = dt.datetime(2024, 2, 20, 12, 0)
HISTORY_FROM = dt.datetime(2024, 2, 1)
FORECAST_FROM = dt.datetime(2024, 3, 8)
SERIES_START = dt.datetime(2024, 2, 4, 14, 0)
SERIES_END = dt.datetime(2024, 2, 4, 15, 0)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, folder, n) for n in names]


def ratings_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute message count per city with the keyed record for the aggregates topic."""
    (raw,) = _tables(spark, folder, "raw_messages")
    return counts.ratings_per_minute(raw)


def count_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per city and minute after each 10-second trigger of record time."""
    (raw,) = _tables(spark, folder, "raw_messages")
    return counts.count_changelog(raw)


def decode_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records decoded into the six declared text fields plus record time."""
    (raw,) = _tables(spark, folder, "raw_messages")
    return decode_ratings(raw)


def decode_aggregates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog records decoded into window bounds, city and a 64-bit count."""
    (msgs,) = _tables(spark, folder, "aggregate_messages")
    return decode_aggregates(msgs)


def _region_index(spark: SparkSession, folder: str) -> spatial.RegionIndex:
    return spatial.region_index_for(spark, table_path(folder, "regions"))


def load_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usable regions with polygon, ring, vertex and bounding-box figures."""
    (regions,) = _tables(spark, folder, "regions")
    return region_ops.load_regions(regions)


def validate_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary rows that cannot be used, with the reason."""
    (regions,) = _tables(spark, folder, "regions")
    return region_ops.validate_regions(regions)


def region_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Planar area and centroid of every usable region, holes subtracted."""
    (regions,) = _tables(spark, folder, "regions")
    return region_ops.region_areas(regions)


def explode_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per rating object of every feed poll body."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return feed.explode_feed(polls)


def validate_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bad poll bodies and bad rating objects with every failed rule."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return feed.feed_row_reasons(polls)


def dedup_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating objects kept once, from the first poll that delivered them."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return feed.dedup_feed_rows(polls)


def feed_poll_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health of the feed."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return feed.feed_poll_stats(polls)


def tag_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed rating point tagged with the first region covering it, or Unknown."""
    (polls,) = _tables(spark, folder, "feed_polls")
    tagged = feed.tag_feed(polls, _region_index(spark, folder))
    return tagged.select("poll_id", F.col("elem_index").cast("int").alias("elem_index"),
                         "longitude", "latitude", "city")


def enrich_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed bodies turned into city-tagged raw messages."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return feed.enrich_feed(polls, _region_index(spark, folder))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder, "raw_messages")[0]


def _changelog(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder, "aggregate_messages")[0]


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder, "landed_aggregates")[0]


def busiest_city(raw: DataFrame) -> str | None:
    """The decoded city text with the most raw messages (ties by text)."""
    top = (decode_ratings(raw, fields=["city"]).where(F.col("city").isNotNull())
           .groupBy("city").count().orderBy(F.desc("count"), "city").first())
    return top["city"] if top else None


def most_landed_city(landed: DataFrame) -> str | None:
    """The city text with the most landed rows (ties by text)."""
    top = (serving.unpack_landed(landed).where(F.col("city").isNotNull())
           .groupBy("city").count().orderBy(F.desc("count"), "city").first())
    return top["city"] if top else None


# Alerts


def threshold_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per known city and window with the first count above 20."""
    return alerts.threshold_alerts(_changelog(spark, folder))


def alerts_with_final_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert's count against its window's final count."""
    return alerts.alerts_with_final_counts(_changelog(spark, folder))


def alert_summary_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per city per day with the largest alerting count."""
    return alerts.alert_summary_daily(_changelog(spark, folder))


def alert_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from window start to alert, per alert."""
    return alerts.alert_latency(_changelog(spark, folder))


# Serving


def unpack_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of the landed table's packed JSON."""
    return serving.unpack_landed(_landed(spark, folder))


def latest_for_city_job(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Most recent landed count of one city (default: the city with most landed rows)."""
    landed = _landed(spark, folder)
    return serving.latest_for_city(landed, city if city is not None else (most_landed_city(landed) or ""))


def latest_all_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent landed count of every city, sorted by city."""
    return serving.latest_all_cities(_landed(spark, folder))


def latest_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row list of every city's latest count, and its length."""
    return serving.latest_summary(_landed(spark, folder))


def latest_as_of_job(spark: SparkSession, folder: str, as_of: dt.datetime = SERVING_AS_OF) -> DataFrame:
    """What the all-cities query would have answered at a past moment."""
    return serving.latest_as_of(_landed(spark, folder), as_of)


def landed_freshness_job(spark: SparkSession, folder: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Staleness of every city's latest landed count at a moment."""
    return serving.landed_freshness(_landed(spark, folder), as_of)


def city_recent_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's ten most recent windows with their latest landed counts."""
    return serving.city_recent_windows(_landed(spark, folder))


def dedup_landed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One landed row per source message."""
    return serving.dedup_landed_rows(_landed(spark, folder))


def landed_sync_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily landing delay statistics."""
    return serving.landed_sync_lag(_landed(spark, folder))


# Topic health


def late_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records a 10-minute watermark would treat as late."""
    return quality.late_rows_report(_raw(spark, folder))


def watermark_delay_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late records for several candidate watermark delays."""
    return quality.watermark_delay_sweep(_raw(spark, folder))


def dedup_raw_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic without producer-retry copies."""
    return quality.dedup_raw_messages(_raw(spark, folder))


def raw_partition_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition health of the raw topic."""
    return quality.raw_partition_stats(_raw(spark, folder))


def changelog_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog messages whose count steps back."""
    return quality.changelog_regressions(_changelog(spark, folder))


def replayed_changelog_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog messages republished after a restart."""
    return quality.replayed_changelog_messages(_changelog(spark, folder))


def late_window_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog updates published after their window ended, per city and day."""
    return quality.late_window_updates(_changelog(spark, folder))


def quarantine_raw_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records failing a rule, with every reason."""
    rows = raw_message_reasons(_raw(spark, folder))
    return rows.where(F.size("reasons") > 0).select("partition", "offset", "timestamp", "reasons")


def quarantine_aggregate_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog records that are malformed or disagree with their key."""
    return aggregate_message_reasons(_changelog(spark, folder)).where(F.size("reasons") > 0)


# Reports over the raw topic


def event_time_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per city and minute of the rating's own time."""
    return analytics.event_time_counts(_raw(spark, folder))


def hourly_city_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct movies per city and hour."""
    return analytics.hourly_city_counts(_raw(spark, folder))


def sliding_window_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per city in five-minute windows sliding by one minute."""
    return analytics.sliding_window_counts(_raw(spark, folder))


def daily_city_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messages, distinct movies and valid ratings per city."""
    return analytics.daily_city_stats(_raw(spark, folder))


def rating_histogram_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of valid rating values per city."""
    return analytics.rating_histogram_per_city(_raw(spark, folder))


def top_movies_per_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most rated movies of every known city."""
    return analytics.top_movies_per_city(_raw(spark, folder))


def top_cities_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three busiest known cities of every hour."""
    return analytics.top_cities_per_hour(_raw(spark, folder))


def busiest_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty busiest (known city, minute) windows."""
    return analytics.busiest_windows(_raw(spark, folder))


def unknown_share_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of untagged messages."""
    return analytics.unknown_share_hourly(_raw(spark, folder))


def count_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts rolled up by city, day and hour."""
    return analytics.count_rollup(_raw(spark, folder))


def weekly_city_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly messages per city against the previous week."""
    return analytics.weekly_city_trend(_raw(spark, folder))


def distinct_movies_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct movies per city and minute."""
    return analytics.distinct_movies_per_minute(_raw(spark, folder))


def movie_first_last_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """First and last rating time, messages and cities per movie."""
    return analytics.movie_first_last_seen(_raw(spark, folder))


def gap_filled_minute_series_job(spark: SparkSession, folder: str, city: str | None = None,
                                 start: dt.datetime = SERIES_START, end: dt.datetime = SERIES_END) -> DataFrame:
    """Per-minute counts of one city (default: the busiest) with zeros for gaps."""
    raw = _raw(spark, folder)
    return analytics.gap_filled_minute_series(raw, city if city is not None else (busiest_city(raw) or ""),
                                              start, end)


def moving_average_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-minute trailing average of per-minute counts."""
    return analytics.moving_average_counts(_raw(spark, folder))


def count_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes far above the city's previous hour."""
    return analytics.count_spikes(_raw(spark, folder))


def cumulative_daily_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of messages per city within each day."""
    return analytics.cumulative_daily_counts(_raw(spark, folder))


def activity_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of activity per known city."""
    return analytics.activity_bursts(_raw(spark, folder))


def approx_distinct_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct movies per city and day from HLL sketches."""
    return analytics.approx_distinct_movies(_raw(spark, folder))


def weekly_distinct_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct movies per city and week, merged from daily sketches."""
    return analytics.weekly_distinct_movies(_raw(spark, folder))


def approx_rating_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rating percentiles per city."""
    return analytics.approx_rating_quantiles(_raw(spark, folder))


def approx_top_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most rated movies per day."""
    return analytics.approx_top_movies(_raw(spark, folder))


def approx_ingest_lag_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of rating-to-record delay per city."""
    return analytics.approx_ingest_lag_percentiles(_raw(spark, folder))


# Geography


def grid_heatmap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 0.1-degree cell and day."""
    return geo_reports.grid_heatmap(_raw(spark, folder))


def unknown_coverage_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells where untagged messages concentrate."""
    return geo_reports.unknown_coverage_cells(_raw(spark, folder))


def activity_hotspot_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense grid cells grouped into connected hotspots."""
    return geo_reports.activity_hotspot_clusters(_raw(spark, folder))


def retag_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus re-computed city tags of raw messages."""
    return geo_reports.retag_drift(_raw(spark, folder), _region_index(spark, folder))


def swapped_coordinate_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Untagged feed points covered once x and y are exchanged."""
    (polls,) = _tables(spark, folder, "feed_polls")
    return geo_reports.swapped_coordinate_candidates(polls, _region_index(spark, folder))


def region_event_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged feed ratings per unit area of each region."""
    polls, regions = _tables(spark, folder, "feed_polls", "regions")
    return geo_reports.region_event_density(polls, regions, _region_index(spark, folder))


def nearest_region_for_unknown_job(spark: SparkSession, folder: str) -> DataFrame:
    """For untagged feed points, the nearest usable region and the distance to it."""
    polls, regions = _tables(spark, folder, "feed_polls", "regions")
    return geo_reports.nearest_region_for_unknown(polls, regions, _region_index(spark, folder))


def region_bbox_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of usable regions with intersecting bounding boxes."""
    (regions,) = _tables(spark, folder, "regions")
    return geo_reports.region_bbox_overlaps(regions)


def overlapping_region_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usable regions grouped by chain-overlapping boxes."""
    (regions,) = _tables(spark, folder, "regions")
    return geo_reports.overlapping_region_groups(regions)


# Audits and forecasts


def reconcile_served_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose landed count differs from a recount of the raw topic, or that only one side has."""
    return audit.reconcile_served_counts(_raw(spark, folder), _landed(spark, folder))


def payload_field_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that raw messages really carry."""
    return audit.payload_field_profile(_raw(spark, folder))


def alert_flapping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that alert again after their deduplication state expired."""
    checkpoint_root(spark)
    return alerts.alert_flapping(_changelog(spark, folder))


def forecast_hourly_messages_job(spark: SparkSession, folder: str, cutoff: dt.datetime = FORECAST_FROM,
                                 since: dt.datetime = HISTORY_FROM) -> DataFrame:
    """Hourly messages expected per known city in the week from ``cutoff`` on, next to those that came."""
    return forecast.forecast_hourly_messages(_raw(spark, folder), cutoff, since)


def region_coverage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Area inside the regions' bounding boxes that no region covers."""
    (regions,) = _tables(spark, folder, "regions")
    return coverage.region_coverage_gaps(regions)


def stage_health_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every stage received and could not read in each hour, and where the flow stalled."""
    return health.stage_health_hourly(*_tables(spark, folder, "feed_polls", "raw_messages", "aggregate_messages", "landed_aggregates"))


def explain_tag_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why stored cities disagree with the boundaries: changed later, outdated when tagged, or tagged wrongly."""
    raw, versions = _tables(spark, folder, "raw_messages", "region_history")
    index = spatial.region_index_for(spark, table_path(folder, "region_history"), prepare=history.region_versions)
    return history.explain_tag_drift(raw, versions, index)
