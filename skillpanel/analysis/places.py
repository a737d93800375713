"""Geographic enrichment of postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.operators.lookups import left_join_skewed
from skillpanel.operators.nearest_place import find_nearest_places
from skillpanel.operators.postings import POSTING_KEY, clean_postings
from skillpanel.runtime import materialize


def assign_nearest_metro_areas(postings: DataFrame) -> DataFrame:
    """Impute missing metro areas of geocoded postings from the nearest posting that has one."""
    geocoded = clean_postings(postings, *POSTING_KEY, "lat", "lon", "msa").filter(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    missing_msa = materialize(
        geocoded.filter("msa IS NULL").drop("msa").dropna().distinct()
    )
    sites = missing_msa.groupBy("lat", "lon").agg(F.count("*").alias("n"))
    nearest = find_nearest_places(sites, geocoded.filter("msa IS NOT NULL"), "msa")
    msa_lookup = sites.join(nearest, ["lat", "lon"]).selectExpr(
        "struct(lat, lon) AS site", "n", "msa AS msa_assigned", "distance_km"
    )
    keyed_postings = missing_msa.withColumn("site", F.struct("lat", "lon"))
    return left_join_skewed(keyed_postings, msa_lookup, "site").drop("site")
