"""Incremental calendar-day baselines kept as running sums and counts.

Batches of valid TMAX rows land as files. A stream reduces each batch to sums and
counts per (station, month, day) and merges them into the stored baseline, which
has one row for each. The checkpoint's log records which files were applied, so a
restart never applies one twice. Sums do not depend on order or split of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.streaming.live import run_available

TMAX_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("value_c", T.DoubleType()),
    ]
)

_KEYS = ("station", "month", "day")
_STATE = "station string, month int, day int, sum_value double, n_obs long, batch long"


def maintain_daily_baseline(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold landed batches of valid TMAX rows into the stored baseline; returns the baseline.

    Batches write the folders ``0`` and ``1`` of ``state_dir`` in turn, each from
    what the batch before it left in the other one. So a batch that is retried
    starts from the same sums again, and the newest complete baseline is never
    written over.

    Output columns: station, month, day, sum_value, n_obs, daily_mean.
    """
    reader = spark.readStream.schema(TMAX_BATCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folders = [f"{state_dir}/{n}" for n in range(2)]
    nothing = spark.createDataFrame([], _STATE)
    for folder in folders:
        nothing.write.mode("ignore").parquet(folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            nothing.write.mode("overwrite").parquet(folders[1])
        before = batch.sparkSession.read.schema(_STATE).parquet(folders[(batch_id - 1) % 2]).drop("batch")
        new = batch.groupBy(*_KEYS).agg(F.sum("value_c").alias("sum_value"), F.count(F.lit(1)).alias("n_obs"))
        merged = before.unionByName(new).groupBy(*_KEYS).agg(F.sum("sum_value").alias("sum_value"), F.sum("n_obs").alias("n_obs"))
        merged.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folders[batch_id % 2])

    run_available(reader.parquet(landing_dir).writeStream.foreachBatch(merge), checkpoint_dir)
    states = [spark.read.schema(_STATE).parquet(folder) for folder in folders]
    newest = max(states, key=lambda state: state.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    return newest.drop("batch").withColumn("daily_mean", F.col("sum_value") / F.col("n_obs"))
