"""Readers for the input tables.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a data folder.
Scans always carry the explicit schema from :mod:`citylens.sources.schemas`, so column
pruning and filter pushdown reach the Parquet reader and no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylens.sources.schemas import TABLES
from citylens.workspace import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that names one table's file or folder alone, which is what a file stream can read in either form."""
    return join_path(data_dir, f"{{{name}.parquet}}")


def files_key(spark: SparkSession, path: str) -> str:
    """A short key of the files at ``path``, another one once any is added, removed or replaced.

    Files are listed by Spark, not opened, and only two numbers reach the driver.
    """
    files = spark.read.format("binaryFile").load(path)
    marks = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    n, mark = files.agg(F.count("*"), F.bit_xor(marks)).first()
    return f"{n}-{(mark or 0) & (2**64 - 1):016x}"


#: Stands for an empty cell while a file is read, to tell it from quoted empty text.
NO_CELL = "\0"


def read_wide_csv(spark: SparkSession, path: str, id_columns: list[str]) -> DataFrame:
    """Read a headed counts CSV with any number of slot columns, every cell as text.

    The first ``len(id_columns)`` columns are renamed by position; the remaining header
    names are the slot names.  Nothing is trimmed, quoted cells may hold line breaks, and
    an empty cell is null unless it is quoted.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", NO_CELL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    renamed = [raw[c].alias(n) for c, n in zip(raw.columns, id_columns)]
    return raw.select(*renamed, *raw.columns[len(id_columns):])


def read_pair_lines(spark: SparkSession, path: str, names: tuple[str, str] = ("road", "crossroad")) -> DataFrame:
    """Read headerless ``a,b`` lines as ``line`` and two text columns, with all spaces and quotes.

    Both are null for a line that doesn't hold exactly one comma.
    """
    line = F.col("value")
    parts = F.split(line, ",", -1)
    pair = [F.when(F.size(parts) == 2, F.get(parts, i)).alias(name) for i, name in enumerate(names)]
    return spark.read.option("lineSep", "\n").text(path).select(line.alias("line"), *pair)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Read JSON records with an explicit schema; a missing field is null."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_keyed_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read ``'road,crossroad': [lat, lon]`` lines as ``line, road, crossroad, lat, lon``.

    The key ends at the last ``': ``.  Empty brackets give null coordinates.  A line of any
    other form, or whose key doesn't hold exactly one comma, has a null road.
    """
    line = F.col("value")
    number = r"([-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?)"
    pattern = rf"(?s)\A'([^,]*),([^,]*)': \[(?:{number}, {number})?\]\z"
    part = lambda i: F.regexp_extract(line, pattern, i)
    lat, lon = part(3).try_cast("double"), part(4).try_cast("double")
    fits = line.rlike(pattern) & ((part(3) == "") | (lat.isNotNull() & lon.isNotNull()))
    return spark.read.option("lineSep", "\n").text(path).select(
        line.alias("line"), F.when(fits, part(1)).alias("road"), F.when(fits, part(2)).alias("crossroad"),
        F.when(fits, lat).alias("lat"), F.when(fits, lon).alias("lon"),
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, split into ``partitions`` ranges of a numeric column.

    Filters and column selections on the result are pushed into the database's query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()
