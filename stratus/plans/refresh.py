"""The combined table kept up to date with newly landed files and payloads.

A store holds the combined table, both baselines, the station-day summary, and
a record of the files and live readings taken in. Each refresh adds one batch to
every table of the store and marks it as complete at the very end. Readers and
later refreshes look at complete batches only, so a refresh that stops midway
leaves no trace, and the next one replaces what it wrote.

A batch lists the stations with new history. Their baselines change, so it holds
all their rows anew, and their rows in earlier batches no longer count. For all
other stations it only adds live rows, judged by the stored baselines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import ANOMALY_THRESHOLD, DEFAULT_ZONE, anomaly_flag
from stratus.operators import anomaly, daily, live
from stratus.operators.normalize import normalize_layouts
from stratus.schemas import COMBINED_COLUMNS
from stratus.sources import payloads as payload_source
from stratus.sources.observations import recover_partitions
from stratus.workspace import checkpoint_root

LAYOUTS = ("long", "legacy", "wide")


class CombinedStore:
    """The tables of one store folder, batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        spark.createDataFrame([], "batch int, first int").write.mode("ignore").parquet(f"{self.path}/batches")
        newest = spark.read.parquet(f"{self.path}/batches").orderBy(F.desc("batch")).first()
        #: Batches that count: from ``first`` up to, and without, ``next``.
        self.first, self.next = (newest.first, newest.batch + 1) if newest else (0, 0)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the new batch of a table, replacing what a stopped refresh left there, and read it back."""
        folder = f"{self.path}/{table}/batch={self.next}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.parquet(folder)

    def read(self, table: str, new: bool = False) -> DataFrame | None:
        """All counting rows of a table with their ``batch``, those of the new batch included on request."""
        numbers = range(self.first, self.next + new)
        folders = [f"{self.path}/{table}/batch={n}" for n in numbers]
        return self.spark.read.option("basePath", f"{self.path}/{table}").parquet(*folders) if folders else None

    def current(self, table: str, new: bool = False) -> DataFrame | None:
        """Rows of a table by station, without those that a later batch holds anew."""
        rows = self.read(table, new)
        if rows is None:
            return None
        latest = self.read("rewritten", new).groupBy("station").agg(F.max("batch").alias("since"))
        return rows.join(latest, "station", "left").where("since IS NULL OR batch >= since").drop("since", "batch")

    def complete(self, first: int | None = None) -> None:
        """Make the new batch count, and drop out all batches before ``first``."""
        self.first = self.first if first is None else first
        self.spark.createDataFrame([(self.next, self.first)], "batch int, first int").coalesce(1).write.mode("append").parquet(
            f"{self.path}/batches"
        )
        self.next += 1


def _new_files(store: CombinedStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of files that are not in the store yet."""
    known = store.read("files")
    if known is None:
        return tables
    return {
        layout: rows.join(known.where(F.col("layout") == layout).select("source_path"), "source_path", "left_anti")
        for layout, rows in tables.items()
    }


def _new_readings(store: CombinedStore, payloads: DataFrame) -> DataFrame:
    """Valid readings of payloads that are not in the store yet.

    Copies of a payload share their landing time, so only readings of the same
    dates are compared.
    """
    readings = payload_source.live_readings(payloads).withColumn("received_date", F.to_date("received_at"))
    known = store.read("readings")
    if known is None:
        return readings
    dates = [r[0] for r in payloads.select(F.to_date("received_at")).distinct().collect()]
    seen = known.where(F.col("received_date").isin(dates))
    return readings.join(seen.select("payload_id"), "payload_id", "left_anti")


def _judged_again(rows: DataFrame, lookup: DataFrame, threshold: float) -> DataFrame:
    """Live rows of the combined table with flags from other baselines."""
    return rows.drop("daily_flag", "monthly_flag").join(lookup, ["station", "month", "day"], "left").select(
        "*",
        anomaly_flag("value_c", "daily_mean", threshold).alias("daily_flag"),
        anomaly_flag("value_c", "monthly_mean", threshold).alias("monthly_flag"),
    )


def refresh_combined(
    spark: SparkSession, path: str, long: DataFrame, legacy: DataFrame, wide: DataFrame, payloads: DataFrame,
    zone: str = DEFAULT_ZONE, threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Take newly landed observation files and payloads into the store at ``path``; returns the combined table.

    The tables may hold all that ever landed or only what is new: files, known
    by layout and ``source_path``, and payloads, known by ``payload_id``, are
    taken in once. So a second run with the same input changes nothing. The
    result equals :func:`stratus.operators.daily.combine_daily` over all input so far.
    """
    checkpoint_root(spark)
    store = CombinedStore(spark, path)
    tables = _new_files(store, dict(zip(LAYOUTS, (long, legacy, wide))))
    files = [rows.select(F.lit(layout).alias("layout"), "source_path").distinct() for layout, rows in tables.items()]
    new_files = store.write("files", reduce(DataFrame.unionByName, files))
    readings = store.write("readings", _new_readings(store, payloads))
    if new_files.isEmpty() and readings.isEmpty():
        return read_combined(spark, path)

    valid = anomaly.valid_observations(normalize_layouts(*map(recover_partitions, tables.values())))
    stations = store.write("rewritten", store.write("days", anomaly.station_days(valid)).select("station").distinct())
    days = anomaly.merge_days(store.read("days", new=True).join(stations, "station", "left_semi")).checkpoint()
    store.write("daily_baseline", anomaly.daily_baseline(days))
    store.write("monthly_baseline", anomaly.monthly_baseline(days))
    lookup = anomaly.join_baselines(store.current("daily_baseline", new=True), store.current("monthly_baseline", new=True))

    parts = [
        daily.history_daily_rows(anomaly.flag_days(days, lookup, threshold)),
        daily.live_daily_rows(live.score_live(readings, lookup, zone, threshold)),
    ]
    earlier = store.current("combined")
    if earlier is not None:
        affected = earlier.where("source IS NOT NULL").join(stations, "station", "left_semi")
        parts.append(_judged_again(affected, lookup, threshold))
    store.write("combined", reduce(DataFrame.unionByName, [p.select(*COMBINED_COLUMNS) for p in parts]))
    store.complete()
    return read_combined(spark, path)


def read_combined(spark: SparkSession, path: str) -> DataFrame:
    """The combined table of a store that was refreshed at least once."""
    return CombinedStore(spark, path).current("combined").select(*COMBINED_COLUMNS)


def merge_batches(spark: SparkSession, path: str) -> None:
    """Write all that counts in a store as one batch, so that later reads open fewer files.

    Folders of earlier batches are not read any more, except by readers that
    began before; they are left for the store's owner to delete.
    """
    store = CombinedStore(spark, path)
    for table in ("combined", "daily_baseline", "monthly_baseline"):
        store.write(table, store.current(table))
    store.write("days", anomaly.merge_days(store.read("days")))
    for table in ("files", "readings"):
        store.write(table, store.read(table).drop("batch"))
    store.write("rewritten", store.read("rewritten").drop("batch").limit(0))
    store.complete(first=store.next)
