"""Competition among businesses that are close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import category_tokens
from revlens.operators._sqlparts import SQL_CATEGORY_TOKENS
from revlens.sources.workspace import workspace_root

EARTH_KM = 6371.0


def _cells(km: float) -> tuple[list[Column], Column]:
    """A point's cell in a grid through the globe, and all cells within ``km`` of the point.

    The grid cuts space and not the map, so it has no seam at the antimeridian or the poles. A
    straight line is never longer than the way on the ground.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    size = 2 * km
    axes = [EARTH_KM * a / size for a in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    reach = km / size * (1 + 1e-9) + 1e-9
    sides = [F.array_distinct(F.array(F.floor(a - reach), F.floor(a + reach))) for a in axes]
    near = F.flatten(F.transform(sides[0], lambda x: F.flatten(F.transform(sides[1], lambda y: F.transform(sides[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    return F.struct(*(F.floor(a).alias(n) for a, n in zip(axes, "xyz"))), near


def _km(a: str, b: str) -> Column:
    """Great-circle distance of two points."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def local_competitors(businesses: DataFrame, km: float = 1.0) -> DataFrame:
    """(business_id, n_competitors, avg_competitor_stars) per business with usable coordinates.

    Competitors share a category label and are at most ``km`` apart. Businesses at the same
    point with the same labels, as in a mall, are counted together first. A pair of points
    meets in one grid cell under each label they share, and counts under the first of them.
    Neither join may broadcast a side: the rows repeat labels and places, so they look small
    when shuffled but fill the memory of Spark's driver.
    """
    workspace_root(businesses.sparkSession)
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = businesses.where(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))).select(
        "business_id", "latitude", "longitude", "stars",
        F.array_sort(F.array_distinct(F.coalesce(category_tokens("categories"), F.array().cast("array<string>")))).alias("labels"),
    )
    point = ["latitude", "longitude", "labels"]
    home, near = _cells(km)
    # Written first, so that joins can split a crowded cell.
    points = placed.where(F.size("labels") > 0).groupBy(*point).agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_stars"), F.sum("stars").alias("stars"))
    points = points.select("*", home.alias("home"), near.alias("near")).checkpoint()
    here = points.select(F.explode("labels").alias("label"), F.struct(*point, "n", "n_stars", "stars").alias("other"), F.col("home").alias("cell"))
    around = points.select(F.explode("labels").alias("label"), F.struct(*point).alias("own"), "near").select("label", "own", F.explode("near").alias("cell"))
    pairs = around.join(here.hint("merge"), ["label", "cell"]).where(
        (_km("own", "other") <= km) & (F.col("label") == F.element_at(F.array_intersect("own.labels", "other.labels"), 1))
    )
    # The sums include the business itself.
    sums = pairs.groupBy("own").agg(F.sum("other.n").alias("n"), F.sum("other.n_stars").alias("n_stars"), F.sum("other.stars").alias("total")).select("own.*", "n", "n_stars", "total")
    rated = F.col("n_stars") - F.col("stars").isNotNull().cast("int")
    others = F.when(rated > 0, (F.col("total") - F.coalesce("stars", F.lit(0.0))) / rated)
    return placed.join(sums.hint("merge"), point, "left").select("business_id", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_competitors"), others.alias("avg_competitor_stars"))


LOCAL_COMPETITORS_SQL = f"""
WITH b AS (SELECT business_id, latitude AS lat, longitude AS lon, stars, {SQL_CATEGORY_TOKENS} AS labels FROM businesses
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
p AS (SELECT x.business_id, y.business_id AS other, y.stars FROM b x JOIN b y ON x.business_id <> y.business_id
      AND list_has_any(x.labels, y.labels)
      AND 2 * 6371 * asin(least(1, sqrt(sin(radians(y.lat - x.lat) / 2) ** 2
          + cos(radians(x.lat)) * cos(radians(y.lat)) * sin(radians(y.lon - x.lon) / 2) ** 2))) <= 1)
SELECT b.business_id, count(p.other) AS n_competitors, avg(p.stars) AS avg_competitor_stars
FROM b LEFT JOIN p ON p.business_id = b.business_id GROUP BY 1
"""
