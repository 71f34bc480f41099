"""Sums over all places within a distance on the globe.

Places are put into cells of a grid in space, not on the map, so the poles and the 180° meridian need no care.
A place looks at the cells around it. Cells that lie wholly within the distance count with their sums; only
in those that its circle cuts are places compared one by one. A dense city costs each place as many steps as
there are cells around it, and only a thin ring of single places.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
CELLS = 16  # cells per distance, along each axis
AXES = ("x", "y", "z")


def great_circle(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km along the surface, by the haversine formula."""
    rise, turn = F.sin(F.radians(lat2 - lat) / 2), F.sin(F.radians(lon2 - lon) / 2)
    h = rise * rise + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * turn * turn
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def customer_places(df: DataFrame) -> DataFrame:
    """Distinct customers and churned ones per valid coordinate pair: latitude, longitude, n, c."""
    valid = df.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    churned = F.max(F.when(F.col("churn_value") == 1, 1).otherwise(0))
    each = valid.groupBy("latitude", "longitude", "customer_id").agg(churned.alias("c"))
    return each.groupBy("latitude", "longitude").agg(F.count("*").alias("n"), F.sum("c").alias("c"))


def sums_within(places: DataFrame, km: float) -> DataFrame:
    """``n`` and ``c`` summed over all places at most ``km`` away from each place, itself included."""
    reach = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2)  # the straight line through the globe
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spot = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.withColumns({a: EARTH_KM * v for a, v in spot.items()})
    points = points.withColumn("cell", F.array(*[F.floor(F.col(a) * (CELLS / reach)) for a in AXES]))
    block = F.transform("cell", lambda i: F.floor(i / CELLS))
    bounds = [f(a).alias(f"{a}_{name}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    cells = points.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("c").alias("c"), *bounds).withColumn("block", block)

    around = F.array(*[F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)])
    probes = points.select("latitude", "longitude", *AXES, block.alias("home"), F.explode(around).alias("step"))
    probes = probes.withColumn("block", F.zip_with("home", "step", lambda i, d: i + d)).drop("home", "step")
    seen = probes.join(cells, "block")
    gaps = [F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in AXES]
    spans = [F.greatest(F.col(a) - F.col(f"{a}_low"), F.col(f"{a}_high") - F.col(a)) for a in AXES]
    nearest, farthest = (sum((d * d for d in ds), F.lit(0.0)) for ds in (gaps, spans))
    # Rounding stays far below a millimetre; cells closer to the edge than that are looked into.
    whole = farthest < (reach - 1e-6) ** 2
    seen = seen.where(nearest <= (reach + 1e-6) ** 2).withColumn("whole", whole)
    single = points.select("cell", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), "n", "c")
    cut = seen.where("NOT whole").select("latitude", "longitude", "cell").join(single, "cell")
    close = cut.where(great_circle(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2")) <= km)
    both = seen.where("whole").select("latitude", "longitude", "n", "c").union(close.select("latitude", "longitude", "n", "c"))
    return both.groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def churn_hotspots(df: DataFrame, km: float = 25.0) -> DataFrame:
    """Customers and churners around every place, and how many churners exceed the overall rate."""
    places = customer_places(df)
    overall = places.agg((F.sum("c") / F.sum("n")).alias("overall"))
    # One row joins every place.
    return sums_within(places, km).crossJoin(F.broadcast(overall)).select(
        "latitude", "longitude", F.col("n").alias("customers"), F.col("c").alias("churned"),
        (F.col("c") / F.col("n")).alias("churn_rate"), (F.col("c") - F.col("n") * F.col("overall")).alias("excess_churned"),
    )
