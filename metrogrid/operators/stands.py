"""Where to place taxi stands, so that pickups lie as near to a stand as possible.

Stands are the centres of a k-means clustering of all pickups. A first placement
comes from small squares of the city, whose number is bounded by its area. Then
every pickup goes to its nearest stand and stands move to the middle of their
pickups, until moving gains next to nothing. Each such pass is one scan with a
partial aggregate; the driver holds one row for each stand.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.geo import CITY_GRID, GridSpec
from metrogrid.operators.cleansing import rides_in_area
from metrogrid.session import checkpoint_root

KM_PER_LON = 84.4
KM_PER_LAT = 111.2
# Side of the squares of the first placement.
SQUARE_KM = 0.1
# Stands stay when moving them lowers the squared distances by less than this share.
LEAST_GAIN = 0.002
# Square kilometres per pickup that are rounding, not distance.
ROUNDING = 1e-18
SCHEMA = "site_id int, lon double, lat double, pickups long, mean_km double"

Place = tuple[float, float]


def _first_places(points: DataFrame, sites: int) -> list[Place]:
    squares = points.groupBy(F.floor(F.col("x") / SQUARE_KM), F.floor(F.col("y") / SQUARE_KM)).agg(
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("x"), (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("y"),
        F.sum("n").cast("double").alias("n"))
    few = squares.limit(sites + 1).collect()
    if len(few) <= sites:
        return [(r.x, r.y) for r in few]
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="place").transform(squares)
    model = KMeans(k=max(sites, 2), featuresCol="place", weightCol="n", seed=1, maxIter=20).fit(rows)
    return [(float(x), float(y)) for x, y in model.clusterCenters()[:sites]]


def _nearest(places: list[Place]) -> Column:
    """Struct of the squared distance to the nearest place, and its index."""
    listed = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(x).alias("x"), F.lit(y).alias("y")) for i, (x, y) in enumerate(places)])
    square = lambda c: c * c
    return F.array_min(F.transform(listed, lambda p: F.struct(
        (square(F.col("x") - p["x"]) + square(F.col("y") - p["y"])).alias("d2"), p["i"].alias("i"))))


def taxi_stand_sites(events: DataFrame, sites: int = 50, grid: GridSpec = CITY_GRID) -> DataFrame:
    """`sites` stands with the pickups nearest to each and their mean distance.

    Pickups are the START points of rides in the box; repeated rows count again.
    With fewer distinct points than `sites`, each point is a stand. Without
    pickups there is no stand.
    """
    if sites < 1:
        raise ValueError(f"sites must be positive, got {sites}")
    spark = events.sparkSession
    checkpoint_root(spark)
    # Places in km from the corner of the box.
    points = rides_in_area(events, grid).where("is_start").groupBy(
        ((F.col("start_lon") - grid.lon_min) * KM_PER_LON).alias("x"),
        ((F.col("start_lat") - grid.lat_min) * KM_PER_LAT).alias("y")).agg(F.count("*").alias("n")).checkpoint()
    some = [(r.x, r.y) for r in points.select("x", "y").limit(sites + 1).collect()]
    if not some:
        return spark.createDataFrame([], SCHEMA)
    places = some if len(some) <= sites else _first_places(points, sites)

    while True:
        near = points.withColumn("near", _nearest(places))
        d2, n = F.col("near.d2"), F.col("n")
        found = near.groupBy("near.i").agg(
            F.sum("n").alias("n"), (F.sum(F.col("x") * n) / F.sum("n")).alias("x"), (F.sum(F.col("y") * n) / F.sum("n")).alias("y"),
            F.sum(d2 * n).alias("cost"), (F.sum(F.sqrt(d2) * n) / F.sum("n")).alias("mean_km")).collect()
        missing = min(sites, len(some)) - len(found)
        gain = sum(r.n * ((r.x - places[r.i][0]) ** 2 + (r.y - places[r.i][1]) ** 2) for r in found)
        if missing <= 0 and gain <= sum(LEAST_GAIN * r.cost + ROUNDING * r.n for r in found):
            break
        if missing > 0:
            # Stands without pickups move to points drawn by their share of the cost.
            chance = (F.pmod(F.xxhash64("x", "y"), F.lit(1_000_003)) + 1) / 1_000_004
            far = near.where(d2 > 0).orderBy(F.desc(F.log(chance) / (d2 * n)), "x", "y").limit(missing).collect()
            places = [places[r.i] for r in found] + [(r.x, r.y) for r in far]
        else:
            places = [(r.x, r.y) for r in found]
    return spark.createDataFrame([
        (number, grid.lon_min + places[r.i][0] / KM_PER_LON, grid.lat_min + places[r.i][1] / KM_PER_LAT, r.n, r.mean_km)
        for number, r in enumerate(sorted(found, key=lambda r: r.i), 1)], SCHEMA)
