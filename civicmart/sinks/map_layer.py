"""The mart as GeoJSON features, which map applications read as files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.sinks.store import TableStore

LAYER = "map_layer"
#: What a feature tells about its place.
PROPERTIES = ("geo_id", "geo_name", "geo_level", "avg_trust_in_gov", "perct_trust_in_gov", "total_population", "gdp_per_capita", "employment_rate",
              "gdp_at_rpp", "gdp_per_capita_at_rpp", "median_household_income_at_rpp")
#: Features in one file, about.
FEATURES = 5_000


def export_map_layer(store: TableStore, mart: DataFrame, properties: tuple[str, ...] = PROPERTIES) -> str:
    """Write every row of ``mart`` as a feature, in place of the previous export; return the folder.

    Each file is a feature collection of its own. Missing values are null properties. A place without
    finite coordinates keeps its feature, with a null geometry.
    """
    longitude, latitude = (F.col(c).cast("double") for c in ("centroid_lon", "centroid_lat"))
    finite = (F.abs(longitude) < float("inf")) & (F.abs(latitude) < float("inf"))  # null where one is null, false for NaN
    point = F.when(finite, F.struct(F.lit("Point").alias("type"), F.array(longitude, latitude).alias("coordinates")))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), point.alias("geometry"), F.struct(*properties).alias("properties")), {"ignoreNullFields": "false"})
    files = max(1, -(-mart.count() // FEATURES))
    collections = (mart.select(feature.alias("feature"), F.pmod(F.xxhash64("geo_id"), F.lit(files)).alias("file")).groupBy("file")
                   .agg(F.array_join(F.collect_list("feature"), ",").alias("features"))
                   .select(F.concat(F.lit('{"type":"FeatureCollection","features":['), "features", F.lit("]}")).alias("value")))
    return store.replace_files(LAYER, lambda path: collections.write.option("maxRecordsPerFile", 1).text(path))


def read_map_layer(folder: str, mart: DataFrame, properties: tuple[str, ...] = PROPERTIES) -> DataFrame:
    """The features in ``folder``, a row each, with the types that ``mart`` has."""
    kinds = T.StructType([mart.schema[name] for name in properties])
    feature = T.StructType([T.StructField("geometry", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])), T.StructField("properties", kinds)])
    whole = mart.sparkSession.read.schema(T.StructType([T.StructField("features", T.ArrayType(feature))])).option("multiLine", True).option("mode", "FAILFAST").json(folder)
    return whole.select(F.explode("features").alias("f")).select(
        "f.properties.*", F.get("f.geometry.coordinates", F.lit(0)).alias("longitude"), F.get("f.geometry.coordinates", F.lit(1)).alias("latitude"))
