"""Placemark tables from zipped KML layers.

Each placemark is classified by what it carries: ``point`` when it has a
``LookAt`` element (the camera hint point layers carry), else ``line``
with a ``LineString``, else ``shape``.  The tabulation keeps one placemark
per name within an archive (the later one) and lists points, then lines,
then shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.links import keep_last
from ..operators.sequences import global_position
from ..runtime import run_folder, table
from ..sinks.files import write_single_csv
from ..sources.placemarks import placemarks_from_archives

KIND_ORDER = ["point", "line", "shape"]


def archive_placemarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placemarks of the landed archive listing ``placemark_archives``."""
    return placemarks_from_archives(table(spark, tables_dir, "placemark_archives"))


def read_placemarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_placemarks(spark, tables_dir)


def classify_placemarks(placemarks: DataFrame) -> DataFrame:
    """Add ``coordinates`` (the concatenated coordinate texts) and ``kind``."""
    el = F.col("elements")
    kind = (F.when(F.map_contains_key(el, "LookAt"), F.lit("point"))
            .when(F.map_contains_key(el, "LineString"), F.lit("line"))
            .otherwise(F.lit("shape")))
    return placemarks.withColumn("coordinates", F.element_at(el, F.lit("coordinates"))) \
        .withColumn("kind", kind)


def latest_per_name(placemarks: DataFrame) -> DataFrame:
    """Within each archive keep only the last placemark of every name;
    unnamed placemarks all stay."""
    named = keep_last(placemarks.where(F.col("name").isNotNull()), ["path", "name"], "pos")
    return named.unionByName(placemarks.where(F.col("name").isNull()))


def tabulate_placemarks(placemarks: DataFrame) -> DataFrame:
    """``position, path, pos, name, coordinates, kind`` in listing order:
    kind (point, line, shape), then name (nulls last), path and pos."""
    rows = latest_per_name(classify_placemarks(placemarks).drop("elements"))
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    ranked = rows.withColumn("__kind_rank", rank)
    order = [F.col("__kind_rank").asc(), F.col("name").asc_nulls_last(),
             F.col("path").asc(), F.col("pos").asc()]
    return (global_position(ranked, order)
            .select("position", "path", "pos", "name", "coordinates", "kind"))


def export_placemarks_csv(tabulated: DataFrame, path: str) -> None:
    """One CSV file with header ``Name,Coordinates`` in position order."""
    write_single_csv(tabulated.select("position", F.col("name").alias("Name"), F.col("coordinates").alias("Coordinates")),
                     path, "position")


def placemark_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Tabulate all placemarks, write them as CSV and return the table.

    The archives are parsed once: the tabulation is stored as Parquet
    beside the CSV, and the CSV and the returned table read that copy.
    """
    folder = run_folder(spark, "placemarks")
    output = output or f"{folder}/csv"
    tabulate_placemarks(archive_placemarks(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{folder}/table")
    tabulated = spark.read.parquet(f"{folder}/table")
    export_placemarks_csv(tabulated, output)
    return tabulated
