"""Business-table statistics: categories, city ratings, centroids, geo checks.

All operators read only the business table. Keyed results are hash
aggregates with map-side partial aggregation; category lists are exploded
inside the scan stage, so no list is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import category_tokens, raw_category_tokens, round_mean_half_away
from revlens.functions.categories import LABEL_WHITESPACE
from revlens.operators._sqlparts import SQL_CATEGORY_TOKENS, round_half_away_sql
from revlens.operators.topk import top_k


def _tokens(trim: bool):
    return category_tokens("categories") if trim else raw_category_tokens("categories")


def business_categories(businesses: DataFrame, trim: bool = True) -> DataFrame:
    """(business_id, position, category): one row per trimmed, non-empty label, 1-based.

    ``trim=False`` keeps the raw comma-separated tokens, spaces and empty
    tokens included, and reads a null list as ''.
    """
    return businesses.select(
        "business_id", F.posexplode(_tokens(trim)).alias("pos", "category")
    ).select("business_id", (F.col("pos") + 1).cast("bigint").alias("position"), "category")


BUSINESS_CATEGORIES_SQL = f"""
SELECT business_id, CAST(generate_subscripts(toks, 1) AS BIGINT) AS position, unnest(toks) AS category
FROM (SELECT business_id, {SQL_CATEGORY_TOKENS} AS toks FROM businesses WHERE categories IS NOT NULL)
"""


def category_counts(businesses: DataFrame, trim: bool = True) -> DataFrame:
    """(category, n): occurrences of each trimmed label (raw token with ``trim=False``)."""
    labels = businesses.select(F.explode(_tokens(trim)).alias("category"))
    return labels.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


CATEGORY_COUNTS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({SQL_CATEGORY_TOKENS}) AS category FROM businesses) GROUP BY category
"""


def category_counts_raw(businesses: DataFrame) -> DataFrame:
    """(category, n) over untrimmed tokens; empty tokens count, a null list is ''."""
    return category_counts(businesses, trim=False)


CATEGORY_COUNTS_RAW_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(coalesce(categories, ''), ',')) AS category FROM businesses)
GROUP BY category
"""


def top_categories(businesses: DataFrame, k: int = 10, trim: bool = True) -> DataFrame:
    """(rank, category, n): the k most frequent labels (raw tokens with ``trim=False``)."""
    return top_k(category_counts(businesses, trim), "n", "category", k)


TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS BIGINT) AS rank, category, n
FROM ({CATEGORY_COUNTS_SQL}) ORDER BY n DESC, category LIMIT 10
"""


def avg_rating_per_city(businesses: DataFrame, digits: int = 1) -> DataFrame:
    """(city, avg_stars): mean listed stars per city string as stored, rounded half away."""
    sums = (
        businesses.where(F.col("stars").isNotNull())
        .groupBy("city")
        .agg(F.sum("stars").alias("s"), F.count("stars").alias("c"))
    )
    return sums.select("city", round_mean_half_away("s", "c", digits).alias("avg_stars"))


AVG_RATING_PER_CITY_SQL = f"""
SELECT city, {round_half_away_sql('sum(stars)', 'count(stars)', 1)}::DOUBLE AS avg_stars
FROM businesses WHERE stars IS NOT NULL GROUP BY city
"""


def city_key(c: str = "city"):
    """City compared without case or surrounding white space."""
    return F.lower(F.trim(F.col(c), F.lit(LABEL_WHITESPACE)))


def avg_rating_per_city_state(businesses: DataFrame, digits: int = 1) -> DataFrame:
    """(state, city_key, n_businesses, avg_stars) with case- and space-insensitive cities."""
    sums = (
        businesses.where(F.col("stars").isNotNull())
        .groupBy("state", city_key().alias("city_key"))
        .agg(F.sum("stars").alias("s"), F.count("stars").alias("n_businesses"))
    )
    return sums.select(
        "state",
        "city_key",
        "n_businesses",
        round_mean_half_away("s", "n_businesses", digits).alias("avg_stars"),
    )


AVG_RATING_PER_CITY_STATE_SQL = f"""
SELECT state, lower(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS city_key,
       CAST(count(stars) AS BIGINT) AS n_businesses,
       {round_half_away_sql('sum(stars)', 'count(stars)', 1)}::DOUBLE AS avg_stars
FROM businesses WHERE stars IS NOT NULL GROUP BY 1, 2
"""


def postal_code_centroids(businesses: DataFrame, digits: int = 3) -> DataFrame:
    """(postal_code, latitude, longitude): plain mean of coordinates per postal code.

    One keyed aggregate computes both means, each rounded half away from
    zero; a null postal code is one group.
    """
    sums = businesses.groupBy("postal_code").agg(
        F.sum("latitude").alias("slat"),
        F.count("latitude").alias("clat"),
        F.sum("longitude").alias("slon"),
        F.count("longitude").alias("clon"),
    )
    return sums.select(
        "postal_code",
        round_mean_half_away("slat", "clat", digits).alias("latitude"),
        round_mean_half_away("slon", "clon", digits).alias("longitude"),
    )


POSTAL_CODE_CENTROIDS_SQL = f"""
SELECT postal_code,
       {round_half_away_sql('sum(latitude)', 'count(latitude)', 3)}::DOUBLE AS latitude,
       {round_half_away_sql('sum(longitude)', 'count(longitude)', 3)}::DOUBLE AS longitude
FROM businesses GROUP BY postal_code
"""


def mean_coordinate(businesses: DataFrame, axis: str, digits: int = 3) -> DataFrame:
    """(postal_code, mean): one coordinate ('latitude' or 'longitude') averaged per postal code."""
    if axis not in ("latitude", "longitude"):
        raise ValueError("axis must be 'latitude' or 'longitude'")
    sums = businesses.groupBy("postal_code").agg(
        F.sum(axis).alias("s"), F.count(axis).alias("c")
    )
    return sums.select("postal_code", round_mean_half_away("s", "c", digits).alias("mean"))


def business_geo_check(businesses: DataFrame) -> DataFrame:
    """(business_id, reason) for missing, out-of-range or (0, 0) coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("null_island"))
    )
    return businesses.select("business_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


BUSINESS_GEO_CHECK_SQL = """
SELECT business_id, reason FROM (
  SELECT business_id,
         CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
              WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
              WHEN latitude = 0 AND longitude = 0 THEN 'null_island' END AS reason
  FROM businesses) WHERE reason IS NOT NULL
"""


def business_label_sets(businesses: DataFrame) -> DataFrame:
    """(business_id, state, city, category): each distinct label once per business."""
    return businesses.select(
        "business_id",
        "state",
        "city",
        F.explode(F.array_distinct(category_tokens("categories"))).alias("category"),
    )


def city_category_counts(businesses: DataFrame) -> DataFrame:
    """(state, city, category, n_businesses): businesses listing each label per city."""
    return (
        business_label_sets(businesses)
        .groupBy("state", "city", "category")
        .agg(F.count(F.lit(1)).alias("n_businesses"))
    )


CITY_CATEGORY_COUNTS_SQL = f"""
SELECT state, city, category, CAST(count(*) AS BIGINT) AS n_businesses
FROM (SELECT business_id, state, city, unnest(list_distinct({SQL_CATEGORY_TOKENS})) AS category
      FROM businesses)
GROUP BY 1, 2, 3
"""
