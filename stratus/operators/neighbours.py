"""Comparing each unusual station day with the flags of the stations around it.

Joining every flagged day with every neighbour would make thousands of rows for
each day in dense networks. Instead, space is cut into cubes as wide as the
radius, so all neighbours of a station lie in its own cube or one that touches
it; cubes know no date line and no poles. A station's flags are copied to the
few cubes around it that hold stations, and within a cube and season the
neighbours are counted by a matrix product of who is near whom with who was
flagged when.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
RADIUS_KM = 500.0
#: Days handled at a time within a cube: a season.
_SPAN_DAYS = 92
#: Stations compared at a time with all those around them.
_BLOCK = 256
_AROUND = [-1, 0, 1]


def distances_km(latitude: np.ndarray, longitude: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """Great-circle distances between some stations (rows) and others (columns), given in degrees."""
    a, b, c, d = (np.radians(x) for x in (latitude[:, None], latitudes[None], longitude[:, None], longitudes[None]))
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((d - c) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def count_neighbours(table: pa.Table, radius_km: float) -> dict[str, np.ndarray]:
    """Neighbour counts for the unusual days of the stations at home in one cube.

    ``table`` has one row for each station and day: ``number`` (of the station),
    ``latitude``, ``longitude``, ``home`` (whether the station belongs to the
    cube), ``day`` and ``sign`` (1 above, -1 below, 0 average).
    """
    number, home, day, sign = (table.column(c).to_numpy() for c in ("number", "home", "day", "sign"))
    _, first, station = np.unique(number, return_index=True, return_inverse=True)
    latitude, longitude = (table.column(c).to_numpy()[first] for c in ("latitude", "longitude"))
    days, at = np.unique(day, return_inverse=True)
    flags = np.zeros((3, len(first), len(days)), np.float32)
    flags[sign + 1, station, at] = 1
    flags = np.concatenate([flags.sum(0), flags[2], flags[0]], axis=1)
    counts = np.zeros((3, len(number)), np.int64)
    own = np.flatnonzero(home[first])
    wanted = np.flatnonzero(home & (sign != 0))
    wanted = wanted[np.argsort(station[wanted], kind="stable")]
    for i in range(0, len(own), _BLOCK):
        block = own[i : i + _BLOCK]
        near = distances_km(latitude[block], longitude[block], latitude, longitude) <= radius_km
        near[np.arange(len(block)), block] = False
        sums = (near.astype(np.float32) @ flags).reshape(len(block), 3, len(days))
        rows = wanted[np.searchsorted(station[wanted], block[0]) : np.searchsorted(station[wanted], block[-1], side="right")]
        counts[:, rows] = sums[np.searchsorted(block, station[rows]), :, at[rows]].T
    above = sign[wanted] > 0
    return {
        "number": number[wanted],
        "day": day[wanted],
        "neighbours": counts[0, wanted],
        "agreeing": np.where(above, counts[1, wanted], counts[2, wanted]),
        "opposing": np.where(above, counts[2, wanted], counts[1, wanted]),
    }


def _cubes(stations: DataFrame, radius_km: float) -> DataFrame:
    """Stations with a known place, each with the cube that holds it; repeated stations count once."""
    width = max(2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)), 1e-6) * (1 + 1e-9)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    known = stations.where("station IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    placed = known.groupBy("station").agg(F.min(F.struct("latitude", "longitude")).alias("p")).select("station", "p.*")
    return placed.select("*", *[F.floor(value / width).cast("int").alias(name) for name, value in axes.items()])


def neighbour_flags(flags: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """For each station day flagged Above or Below, the flags of the stations around it on that date.

    ``flags`` has one row per station and date with ``daily_flag``; ``stations``
    has ``latitude`` and ``longitude`` in degrees. Returns ``station``, ``date``,
    ``daily_flag``, ``neighbours`` (other stations within ``radius_km`` with a
    flag on that date), ``agreeing`` (with the same flag) and ``opposing`` (with
    Below instead of Above, or the reverse). A station without a known place has
    no neighbours and is nobody's neighbour.
    """
    flagged = flags.where("station IS NOT NULL AND daily_flag IS NOT NULL").select("station", "date", "daily_flag")
    placed = _cubes(stations, radius_km).withColumn("number", F.xxhash64("station"))
    offsets = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ijk", (i, j, k))]) for i in _AROUND for j in _AROUND for k in _AROUND])
    cube = F.struct(*[(F.col(a) + F.col(f"o.{b}")).alias(a) for a, b in zip("xyz", "ijk")])
    home = (F.col("o.i") == 0) & (F.col("o.j") == 0) & (F.col("o.k") == 0)
    seen_from = placed.withColumn("o", F.explode(offsets)).select("station", "number", "latitude", "longitude", cube.alias("cube"), home.alias("home"))
    occupied = placed.select(F.struct("x", "y", "z").alias("cube")).distinct()
    sign = F.when(F.col("daily_flag") == "Above", 1).when(F.col("daily_flag") == "Below", -1).otherwise(0)
    rows = flagged.join(seen_from.join(occupied, "cube", "left_semi"), "station").select(
        "cube", F.unix_date("date").alias("day"), "number", "latitude", "longitude", "home", sign.alias("sign")
    )

    def count(table: pa.Table) -> pa.Table:
        return pa.table(count_neighbours(table, radius_km)).cast(schema)

    schema = pa.schema([("number", pa.int64()), ("day", pa.int32()), *((n, pa.int64()) for n in ("neighbours", "agreeing", "opposing"))])
    counts = rows.groupBy("cube", F.floor(F.col("day") / _SPAN_DAYS)).applyInArrow(
        count, "number long, day int, neighbours long, agreeing long, opposing long"
    )
    unusual = flagged.where("daily_flag IN ('Above', 'Below')").withColumns({"number": F.xxhash64("station"), "day": F.unix_date("date")})
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("neighbours", "agreeing", "opposing")]
    return unusual.join(counts, ["number", "day"], "left").select("station", "date", "daily_flag", *found)
