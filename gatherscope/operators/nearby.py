"""Nearest places by a grid over the globe that grows coarser only where places are sparse.

Points are put on the unit sphere in space and sorted into cubes, which know no date line and no
poles.  All places within one cube's width of a point lie in its own cube or one next to it.
Whoever finds enough places that near is done; the others search again among wider cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import great_circle_m
from gatherscope.functions.geo import EARTH_RADIUS_M
from gatherscope.session import checkpoint_root

# Width of the first cubes in earth radii, about 64 m, and how much wider each next search is.
FIRST_WIDTH = 1e-5
WIDER = 4


def located(df: DataFrame) -> DataFrame:
    """Rows with a usable location: finite, with the latitude between the poles."""
    lon_is_finite = ~F.isnan("lon") & (F.abs("lon") < float("inf"))
    return df.where(F.col("lat").between(-90, 90) & lon_is_finite)


def _cube(width: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(c / width).alias(f"c{i}") for i, c in enumerate(place)]


def nearest_places(points: DataFrame, places: DataFrame, most: int = 5) -> DataFrame:
    """(point, rank, place, distance_m): the ``most`` places nearest to each point; ties go to the smallest place.

    ``points`` is (point, lat, lon) with each point once, and ``places`` is (place, lat, lon).  A place with several
    rows counts at its nearest one.
    """
    checkpoint_root(points.sparkSession)
    # Of many places at one spot only the first can be among the nearest.
    spot = Window.partitionBy("lat", "lon").orderBy("place")
    places = located(places).where(F.col("place").isNotNull()).distinct()
    places = places.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= most).drop("n").checkpoint()
    left = located(points).select("point", "lat", "lon").checkpoint()
    nearer, width, found = F.struct("distance_m", "place"), FIRST_WIDTH, None
    around = F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)]))
    while found is None or not left.isEmpty():
        cubes = places.select(F.col("place"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), *_cube(width))
        search = left.select("*", *_cube(width))
        for c in ("c0", "c1", "c2"):
            search = search.select("*", around.alias("step")).withColumn(c, F.col(c) + F.col("step")).drop("step")
        distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
        met = search.join(cubes, ["c0", "c1", "c2"]).select("point", "place", distance.alias("distance_m"))
        met = met.groupBy("point", "place").agg(F.min("distance_m").alias("distance_m"))
        ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("point").orderBy(nearer))).where(F.col("rank") <= most)
        if width < 2:
            # Places further than the width may have nearer ones in cubes not searched.
            within = F.col("distance_m") <= width * EARTH_RADIUS_M * (1 - 1e-9)
            done = ranked.where((F.col("rank") == most) & within).select("point")
            ranked = ranked.join(done, "point", "left_semi").checkpoint()
            left = left.join(ranked.select("point").distinct(), "point", "left_anti").checkpoint()
        else:
            ranked, left = ranked.checkpoint(), left.limit(0)
        found = ranked if found is None else found.unionByName(ranked)
        width *= WIDER
    return found.select("point", F.col("rank").cast("long"), "place", "distance_m")
