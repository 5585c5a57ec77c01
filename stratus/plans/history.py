"""The shared history plan: load, normalise, validate, summarise, baseline, flag.

:class:`History` builds each stage lazily once, so jobs that need several
stages share one logical plan. The station-day summary is written to the
checkpoint folder when a stage first needs it; baselines, flags, the pivot and
most reports read it from there instead of reading the observations again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import ANOMALY_THRESHOLD, DEFAULT_ZONE
from stratus.operators import anomaly, live, normalize
from stratus.sources import observations, payloads
from stratus.sources.tables import read_table
from stratus.workspace import checkpoint_root


class History:
    """Lazily built stages of the history and live plans for one data folder."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, threshold: float = ANOMALY_THRESHOLD, series: str | None = None,
        observations: DataFrame | None = None,
    ):
        """``series`` names the one station that all rows belong to; station columns are then ignored.

        ``observations`` are normalised rows, such as those of a loaded folder,
        to use instead of the three observation tables.
        """
        self.spark = spark
        self.tables_dir = tables_dir
        self.threshold = threshold
        self.series = series
        if observations is not None:
            self.normalized = observations

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _of_series(self, name: str) -> DataFrame:
        rows = self.table(name)
        return rows if self.series is None else rows.withColumn("station", F.lit(self.series))

    @cached_property
    def long(self) -> DataFrame:
        return observations.recover_partitions(self._of_series("obs_long"))

    @cached_property
    def legacy(self) -> DataFrame:
        return observations.recover_partitions(self._of_series("obs_legacy"))

    @cached_property
    def wide(self) -> DataFrame:
        return observations.recover_partitions(self._of_series("obs_wide"))

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize.normalize_layouts(self.long, self.legacy, self.wide)

    @cached_property
    def valid(self) -> DataFrame:
        return anomaly.valid_observations(self.normalized)

    @cached_property
    def days(self) -> DataFrame:
        checkpoint_root(self.spark)
        return anomaly.station_days(self.valid).checkpoint()

    @cached_property
    def lookup(self) -> DataFrame:
        return anomaly.baseline_lookup(self.days)

    @cached_property
    def flagged_days(self) -> DataFrame:
        return anomaly.flag_days(self.days, self.lookup, self.threshold)

    @cached_property
    def date_flags(self) -> DataFrame:
        return anomaly.date_flags(self.flagged_days)

    @cached_property
    def flagged(self) -> DataFrame:
        return anomaly.flag_history(self.valid, self.date_flags)

    @cached_property
    def payloads(self) -> DataFrame:
        return self._of_series("live_payloads")

    @cached_property
    def readings(self) -> DataFrame:
        return payloads.live_readings(self.payloads)

    def scored(self, zone: str = DEFAULT_ZONE) -> DataFrame:
        return live.score_live(self.readings, self.lookup, zone, self.threshold)
