"""Query-level jobs: each reads the landed tables of ``tables_dir`` and returns a DataFrame.

Jobs whose purpose is to write (ingest, quarantines, stored baselines, the CSV
export, the validation run) take an optional output folder; by default they
write under this run's folder inside the session's shared checkpoint folder
(see :mod:`stratus.workspace`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import DEFAULT_ZONE, KEY_ELEMENTS
from stratus.operators import anomaly, climate, daily, forecast, live, neighbours, quality, screening, views
from stratus.plans.history import History
from stratus.sources import archive, observations, payloads
from stratus.sources.export import read_combined_csv, write_csv
from stratus.sources.tables import read_table
from stratus.schemas import COMBINED_COLUMNS, COMBINED_SCHEMA, LONG_COLUMNS
from stratus.workspace import checkpoint_root, work_dir


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output or work_dir(spark, name)


# ---------------------------------------------------------------- ingest


def ingest_archive(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Decode every archive line into 31 long rows and write them partitioned by year and month.

    Replaces earlier output; lines with a bad year or month land in the null
    partition. Returns the written table.
    """
    path = _out(spark, output, "ingest_archive")
    long = archive.decode_archive(read_table(spark, tables_dir, "archive_lines"))
    archive.write_partitioned(long, path)
    return archive.read_partitioned_long(spark, path)


def decode_month_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One month record per archive line with its 31 day values as an array."""
    lines = read_table(spark, tables_dir, "archive_lines")
    return archive.decode_month_records(lines).select(
        "file_name", "line_no", "station", "year", "month", "element", "values"
    )


def archive_line_rejects(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write archive lines that cannot give a complete month record, with the reason, to a quarantine."""
    path = _out(spark, output, "archive_line_rejects")
    rejects = archive.archive_line_rejects(read_table(spark, tables_dir, "archive_lines"))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_archive_months(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the decoded archive lines into the long table kept from ``obs_long``.

    The existing table is the recovered ``obs_long`` written partitioned by
    year and month; the merge then rewrites only the year-month partitions the
    batch touches (see :func:`stratus.plans.upsert.upsert_archive_months`).
    """
    from stratus.plans.upsert import upsert_archive_months as merge

    path = _out(spark, output, "upsert_archive_months")
    existing = observations.load_long(spark, tables_dir).select(*LONG_COLUMNS)
    archive.write_partitioned(existing, path)
    merge(spark, read_table(spark, tables_dir, "archive_lines"), path)
    return archive.read_partitioned_long(spark, path)


def archive_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the landed archive lines would change in the long table kept from ``obs_long``."""
    from stratus.plans.upsert import change_report

    return change_report(read_table(spark, tables_dir, "archive_lines"), observations.load_long(spark, tables_dir))


# ---------------------------------------------------------------- layouts


def recover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``obs_long`` with year and month filled from the partition folders of files that lack them."""
    return observations.load_long(spark, tables_dir).select(
        "station", "year", "month", "day", "element", "value", "value_c", "source_path"
    )


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three layouts stacked with the union of their columns."""
    h = History(spark, tables_dir)
    return observations.union_sources(h.long, h.legacy, h.wide)


def convert_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows as long rows in °C with numeric date parts."""
    from stratus.operators.normalize import convert_legacy as convert

    return convert(read_table(spark, tables_dir, "obs_legacy"))


def melt_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows unpivoted to one long row per present TMAX, TMIN or PRCP."""
    from stratus.operators.normalize import melt_wide as melt

    return melt(read_table(spark, tables_dir, "obs_wide"))


def normalize_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three layouts as one long table in common units."""
    return History(spark, tables_dir).normalized


# ---------------------------------------------------------------- baselines and flags


def flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid observation with its station-date's daily and monthly TMAX flags."""
    return History(spark, tables_dir).flagged


def daily_baseline(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store and return the mean TMAX per station and calendar day."""
    path = _out(spark, output, "daily_baseline")
    anomaly.daily_baseline(History(spark, tables_dir).days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_baseline(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store and return the mean TMAX per station and calendar month."""
    path = _out(spark, output, "monthly_baseline")
    anomaly.monthly_baseline(History(spark, tables_dir).days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def with_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid TMAX row with both means and flags judging its own value."""
    h = History(spark, tables_dir)
    return anomaly.with_baselines(h.valid, h.lookup).drop("year")


def pivot_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station-date with mean TMAX, TMIN and PRCP."""
    return daily.pivot_daily(History(spark, tables_dir).days)


def monthly_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days flagged Above / Average / Below per station, year and month."""
    return climate.monthly_anomaly_counts(History(spark, tables_dir).date_flags)


def yearly_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per flag per station and year, with the share of warm days."""
    return climate.yearly_flag_counts(History(spark, tables_dir).date_flags)


def anomaly_streaks(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Warm and cold spells of at least ``min_days`` consecutive flagged days."""
    return climate.anomaly_streaks(History(spark, tables_dir).flagged_days, min_days)


def calendar_day_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record high TMAX and record low TMIN per station and calendar day."""
    return climate.calendar_day_records(History(spark, tables_dir).days)


def monthly_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of TMAX and TMIN and total precipitation per station."""
    return climate.monthly_climate_summary(daily.pivot_daily(History(spark, tables_dir).days))


def climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly climate indices of each station, such as frost days, heaviest rain and longest dry spell."""
    return climate.climate_indices(daily.pivot_daily(History(spark, tables_dir).days))


def network_daily_flag_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how many stations were flagged Above and Below."""
    return climate.network_daily_flag_share(History(spark, tables_dir).date_flags)


def anomaly_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure from the calendar-day mean per station and decade."""
    h = History(spark, tables_dir)
    return climate.anomaly_by_decade(anomaly.with_baselines(h.valid, h.lookup))


def neighbour_flag_check(spark: SparkSession, tables_dir: str, radius_km: float = neighbours.RADIUS_KM) -> DataFrame:
    """How many nearby stations share, or contradict, each unusual day of a station."""
    h = History(spark, tables_dir)
    return neighbours.neighbour_flags(h.date_flags, h.table("stations"), radius_km)


def gap_fill_tmax(spark: SparkSession, tables_dir: str, max_gap: int = 3) -> DataFrame:
    """Interpolated TMAX for short gaps in each station's series."""
    return climate.gap_fill_tmax(daily.pivot_daily(History(spark, tables_dir).days), max_gap)


def approx_tmax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate TMAX percentiles per station and calendar month."""
    valid = History(spark, tables_dir).valid
    return climate.approx_tmax_quantiles(valid.where(F.col("element") == "TMAX"))


def forecast_daily_tmax(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """TMAX forecasts for the days after each station's last observation."""
    h = History(spark, tables_dir)
    return forecast.forecast_daily_tmax(daily.pivot_daily(h.days), h.lookup, horizon)


def forecast_skill_report(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = forecast.DEFAULT_CUTOFF
) -> DataFrame:
    """Error of the TMAX forecast on dates from ``cutoff`` on, per station and lead time."""
    return forecast.forecast_skill_report(daily.pivot_daily(History(spark, tables_dir).days), cutoff)


def station_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming trend of each station in °C per decade, with its standard error."""
    return climate.station_trend(daily.pivot_daily(History(spark, tables_dir).days))


def predict_anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely daily flag of the day after each station's last flagged day."""
    return forecast.predict_anomaly_flag(History(spark, tables_dir).date_flags)


# ---------------------------------------------------------------- quality


def check_row_count(spark: SparkSession, tables_dir: str, min_rows: int = 1) -> DataFrame:
    """Whether the valid history holds at least ``min_rows`` rows."""
    return quality.check_row_count(History(spark, tables_dir).valid, min_rows)


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each required column of the flagged history exists and is not all null."""
    return quality.check_columns(quality.history_summary(History(spark, tables_dir).flagged_days), weight="n_rows")


def check_date_range(
    spark: SparkSession, tables_dir: str,
    start: dt.date = quality.DEFAULT_START, end: dt.date = quality.DEFAULT_END,
) -> DataFrame:
    """Per station: rows dated outside the expected range and days missing in its span."""
    return quality.check_date_range(History(spark, tables_dir).days, start, end)


def check_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible temperatures and days with mean TMIN above mean TMAX."""
    h = History(spark, tables_dir)
    return quality.check_temperature_range(h.valid, h.days)


def implausible_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with implausible temperatures or an inverted daily range."""
    h = History(spark, tables_dir)
    return quality.implausible_observations(h.valid, h.days)


def validate_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run every check, write the results and quarantine the offending rows.

    Writes ``<output>/checks`` and ``<output>/quarantine``; returns the checks.
    """
    base = _out(spark, output, "validate_history")
    h = History(spark, tables_dir)
    summary = quality.history_summary(h.flagged_days)
    checks = quality.union_checks(
        quality.check_row_count(summary, weight="n_rows"),
        quality.check_columns(summary, weight="n_rows"),
        quality.check_temperature_range(h.valid, h.days),
        quality.check_date_range(h.days),
    )
    quality.implausible_observations(h.valid, h.days).write.mode("overwrite").parquet(f"{base}/quarantine")
    checks.write.mode("overwrite").parquet(f"{base}/checks")
    return spark.read.parquet(f"{base}/checks")


def screen_temperature_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Judge every daily temperature, quarantine the faulty ones and rebuild both baselines without them.

    Writes ``screened``, ``quarantine``, ``daily_baseline`` and
    ``monthly_baseline`` under the output folder; returns the screened rows.
    :func:`score_live` takes the two baselines as ``stored``.
    """
    base = _out(spark, output, "screen_temperature_history")
    temperatures = screening.daily_temperatures(History(spark, tables_dir).days)
    screening.screen_temperatures(temperatures).write.mode("overwrite").parquet(f"{base}/screened")
    screened = spark.read.parquet(f"{base}/screened")
    screened.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{base}/quarantine")
    passing = screening.screened_days(screened)
    anomaly.daily_baseline(passing).write.mode("overwrite").parquet(f"{base}/daily_baseline")
    anomaly.monthly_baseline(passing).write.mode("overwrite").parquet(f"{base}/monthly_baseline")
    return screened


def deduplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per station, date and element with copy counts."""
    return quality.deduplicate_observations(History(spark, tables_dir).valid)


def duplicate_observation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen more than once and whether their copies disagree."""
    return quality.duplicate_observation_report(History(spark, tables_dir).valid)


def element_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and coverage of each station's record per element."""
    return quality.element_coverage(History(spark, tables_dir).valid)


def missing_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without TMAX per station-month with any history."""
    return quality.missing_day_report(History(spark, tables_dir).days)


# ---------------------------------------------------------------- live


def decode_live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current-weather fields of every landed payload."""
    return payloads.decode_live_payloads(read_table(spark, tables_dir, "live_payloads"))


def payload_rejects(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write payloads that yield no reading, with the reason, to a quarantine."""
    path = _out(spark, output, "payload_rejects")
    payloads.payload_rejects(read_table(spark, tables_dir, "live_payloads")).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def score_live(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, stored: tuple[str, str] | None = None
) -> DataFrame:
    """Flag every valid live reading against its station's history baselines.

    ``stored`` names the folders that :func:`daily_baseline` and
    :func:`monthly_baseline` wrote; with it, no history is read.
    """
    h = History(spark, tables_dir)
    if stored is None:
        return h.scored(zone)
    return live.score_live(h.readings, anomaly.join_baselines(*map(spark.read.parquet, stored)), zone)


def score_live_station_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score live readings localised in each station's own time zone."""
    h = History(spark, tables_dir)
    zones = live.station_zones(h.table("stations"), live.valid_zone_names(spark))
    return live.score_live_station_zones(h.readings, zones, h.lookup)


def live_readings_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and reading time, with the number of payloads carrying it."""
    return live.live_readings_distinct(History(spark, tables_dir).readings)


def live_daily_extremes(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily maximum and minimum of live readings, with the maximum judged like a day of the history."""
    h = History(spark, tables_dir)
    return live.live_daily_extremes(h.readings, h.lookup, zone)


def live_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings flagged Above or Below the calendar-day baseline."""
    return live.live_anomaly_alerts(History(spark, tables_dir).scored())


def live_departure_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure of live readings from the calendar-day mean by local hour."""
    h = History(spark, tables_dir)
    return live.live_departure_by_hour(h.scored(), h.lookup)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late payloads land after their reading time, per station and month."""
    return live.late_delivery_report(History(spark, tables_dir).readings)


def reading_payload_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading times whose payloads disagree on temperature or wind speed."""
    return live.reading_payload_conflicts(read_table(spark, tables_dir, "live_payloads"))


def approx_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reading times per station."""
    return live.approx_distinct_readings(History(spark, tables_dir).readings)


# ---------------------------------------------------------------- combined table and dashboard


def combine_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted, flagged history with the scored live readings appended."""
    h = History(spark, tables_dir)
    return daily.combine_daily(h.flagged_days, h.scored())


def combine_single_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined table of input that belongs to one place, whatever its station columns say."""
    h = History(spark, tables_dir, series="all")
    return daily.combine_daily(h.flagged_days, h.scored()).drop("station")


def store_combined(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the combined table by year, for the dashboard jobs to read instead of all history."""
    archive.write_partitioned(combine_daily(spark, tables_dir), path, ("year",))


def _combined(spark: SparkSession, tables_dir: str, stored: str | None) -> DataFrame:
    """The combined table as :func:`store_combined` wrote it to ``stored``, or computed if that is None."""
    if stored is None:
        return combine_daily(spark, tables_dir)
    return spark.read.schema(COMBINED_SCHEMA).parquet(stored).select(*COMBINED_COLUMNS)


def daily_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole refresh and export the combined table as CSV.

    Loads the three layouts (with partition recovery) and the landed
    payloads, normalises, flags, scores and combines them in one plan, and
    writes the CSV ordered history first (station, date), then live rows
    (station, reading time). Returns ``record_count`` and ``output_path``.
    """
    path = _out(spark, output, "daily_refresh")
    combined = combine_daily(spark, tables_dir)
    written = write_csv(daily.order_for_export(combined), path)
    return spark.createDataFrame([(written, path)], "record_count bigint, output_path string")


def read_combined_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the refresh into ``output`` and read its CSV back as the typed combined table."""
    path = _out(spark, output, "daily_refresh")
    daily_refresh(spark, tables_dir, path)
    return read_combined_csv(spark, path)


def dashboard_latest_reading(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Each station's newest live reading."""
    return views.latest_reading(_combined(spark, tables_dir, stored))


def dashboard_flag_counts(
    spark: SparkSession, tables_dir: str, year: int = views.DEFAULT_YEAR, month: int = views.ALL_MONTHS,
    stored: str | None = None,
) -> DataFrame:
    """Rows per station and daily flag in the chosen period."""
    return views.flag_counts(_combined(spark, tables_dir, stored), year, month)


def dashboard_years(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Years available in the combined table."""
    return views.available_years(_combined(spark, tables_dir, stored))


def dashboard_period_table(
    spark: SparkSession, tables_dir: str, year: int = views.DEFAULT_YEAR, month: int = views.ALL_MONTHS,
    stored: str | None = None,
) -> DataFrame:
    """Combined rows of the chosen period."""
    return views.filter_period(_combined(spark, tables_dir, stored), year, month)


def dashboard_temperature_series(
    spark: SparkSession, tables_dir: str, year: int = views.DEFAULT_YEAR, month: int = views.ALL_MONTHS,
    stored: str | None = None,
) -> DataFrame:
    """TMAX and TMIN of the chosen period as a long series."""
    return views.temperature_series(dashboard_period_table(spark, tables_dir, year, month, stored))


def dashboard_precipitation_series(
    spark: SparkSession, tables_dir: str, year: int = views.DEFAULT_YEAR, month: int = views.ALL_MONTHS,
    stored: str | None = None,
) -> DataFrame:
    """Precipitation of the chosen period."""
    return views.precipitation_series(dashboard_period_table(spark, tables_dir, year, month, stored))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of a refresh: files, rows loaded, valid rows, elements, live rows, records.

    The observations are counted once by station, date and element; what cannot
    be dated is counted together. All figures on rows are sums over those counts.
    """
    h = History(spark, tables_dir)
    paths = reduce(DataFrame.unionByName, [h.table(t).select("source_path") for t in ("obs_long", "obs_legacy", "obs_wide")])
    files = paths.groupBy("source_path").count().agg(F.count("source_path").alias("files"), F.sum("count").alias("rows")).first()

    valid = F.col("date").isNotNull()
    checkpoint_root(spark)
    counts = (
        anomaly.dated(h.normalized)
        .groupBy("date", *[F.when(valid, F.col(c)).alias(c) for c in ("station", "element")])
        .count()
        .checkpoint()
    )
    day = F.when(F.col("element").isin(*KEY_ELEMENTS), F.struct("station", "date"))
    rows = counts.agg(
        F.sum("count").alias("normalized"), F.sum(F.when(valid, F.col("count"))).alias("valid"),
        F.count_distinct("element").alias("elements"), F.count_distinct(day).alias("days"),
    ).first()
    live_rows = h.readings.count()
    figures = (files.files, files.rows, rows.normalized, rows.valid, rows.elements, live_rows, rows.days + live_rows)
    names = ("file_count", "rows_loaded", "normalized_rows", "valid_rows", "distinct_elements", "live_rows", "records_written")
    return spark.createDataFrame([[f or 0 for f in figures]], ", ".join(f"{n} bigint" for n in names))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known station with cleaned metadata, its history span and live reading count."""
    from stratus.functions.columns import strip_whitespace

    h = History(spark, tables_dir)
    span = h.days.groupBy("station").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(F.col("tmax_n") > 0, 1)).alias("tmax_days"),
    )
    lives = h.readings.groupBy("station").agg(
        F.count(F.lit(1)).alias("live_readings"), F.max("time_utc").alias("last_reading_utc")
    )
    stations = h.table("stations").select(
        "station",
        strip_whitespace("name").alias("name"),
        strip_whitespace("timezone").alias("timezone"),
        "latitude", "longitude",
        F.when(F.col("elevation_m") != -999.9, F.col("elevation_m")).alias("elevation_m"),
    )
    return (
        stations.join(span, "station", "left")
        .join(lives, "station", "left")
        .select(
            "station", "name", "timezone", "latitude", "longitude", "elevation_m",
            "first_date", "last_date",
            F.coalesce("tmax_days", F.lit(0)).cast("long").alias("tmax_days"),
            F.coalesce("live_readings", F.lit(0)).cast("long").alias("live_readings"),
            "last_reading_utc",
        )
    )
