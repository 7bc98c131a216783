"""Readers for the raw inputs of a roll build.

Every raw column is text: files land as declared all-string schemas and are
typed later, so a malformed number fails in one visible place. Each reader
accepts the landed Parquet copy (the default) or the original delimited files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Supplemental roll columns, in file order.
SUPPLEMENTAL_COLUMNS = (
    "parid", "boro", "block", "lot", "taxyr", "rectype", "tax_class", "bldg_class", "owner",
    "housenum_lo", "housenum_hi", "street_name", "aptno", "zip_code", "cityname",
    "coop_bldg_num", "coop_bldg_suffix", "coop_num", "condo_number", "fmv",
)
SUPPLEMENTAL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SUPPLEMENTAL_COLUMNS])

COORDINATE_COLUMNS = ("bbl", "latitude", "longitude")
COORDINATE_SCHEMA = T.StructType(
    [T.StructField("page_no", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in COORDINATE_COLUMNS]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_supplemental(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A supplemental roll file as its 20 text columns.

    ``fmt='csv'`` reads the headed original with doubled-quote escapes and
    fails fast on a malformed line; columns bind by position.
    """
    if fmt == "csv":
        return spark.read.schema(SUPPLEMENTAL_SCHEMA).csv(
            path, header=True, escape='"', mode="FAILFAST", enforceSchema=True
        )
    return spark.read.schema(SUPPLEMENTAL_SCHEMA).parquet(path)


def read_assessment_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The full assessment roll as raw lines (one ``line`` column).

    ``fmt='text'`` reads the headerless tab-separated original; nothing is
    split here, so quotes inside fields stay literal.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.parquet(path).select(F.col("line").cast("string"))


def read_coordinate_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The paged coordinate download: ``page_no, bbl, latitude, longitude`` as text.

    ``fmt='csv'`` reads headed page files; the page number is then the file's
    position is unknown, so it is left null.
    """
    if fmt == "csv":
        pages = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in COORDINATE_COLUMNS])).csv(
            path, header=True
        )
        return pages.select(F.lit(None).cast("int").alias("page_no"), *COORDINATE_COLUMNS)
    df = spark.read.parquet(path)
    return df.select(
        F.col("page_no").cast("int"), *[F.col(c).cast("string").alias(c) for c in COORDINATE_COLUMNS]
    )


class RollSources:
    """The raw inputs of one build, read from a folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def supplemental(self, name: str) -> DataFrame:
        return read_supplemental(self.spark, table_path(self.tables_dir, name))

    @property
    def tc1(self) -> DataFrame:
        return self.supplemental("roll_tc1")

    @property
    def tc2(self) -> DataFrame:
        return self.supplemental("roll_tc2")

    @property
    def assessment_lines(self) -> DataFrame:
        return read_assessment_lines(self.spark, table_path(self.tables_dir, "avroll_lines"))

    @property
    def coordinate_pages(self) -> DataFrame:
        return read_coordinate_pages(self.spark, table_path(self.tables_dir, "coord_pages"))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
