"""CSV files: typed loading with quarantine, types taken from the values, and years taken from file names.

Fields may be quoted and then hold commas, line breaks and doubled quotes.  Such a file cannot be cut between
lines, so each file is read by one task; large tables should come as many files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Numbers that lose nothing as such: codes like 007 have leading zeros, which only text keeps.
WHOLE = r"^-?(0|[1-9][0-9]{0,17})$"
PLAIN = r"^-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?$"
REJECTED = "_rejected"
READABLE = "_readable"
PATH = "_path"


def _reader(spark: SparkSession, line_end: str | None):
    reader = (spark.read.option("multiLine", True).option("escape", '"').option("recursiveFileLookup", True))
    return reader.option("lineSep", line_end) if line_end else reader


def year_in_name(path: str | Column) -> Column:
    """The year that ends a file's name before its extensions or else its folder's name; null if neither has one."""
    ends = (r"[/_=]([0-9]{4})(?:\.[A-Za-z]+)+$", r"[/_=-]([0-9]{4})/[^/]*$")
    return F.coalesce(*[F.nullif(F.regexp_extract(path, end, 1), F.lit("")).cast("int") for end in ends])


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   line_end: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of headerless files under ``path`` with declared types, and the records that do not fit them.

    Both come with the file's path in ``_path``; rejected records are kept as text in ``_rejected``, beside the fields that
    could be read, as JSON in ``_readable``.  An empty field is null, quoted or not.  Text is taken as it stands, with
    leading zeros and spaces.  A record is rejected if it has too few or too many fields or if one is not of its type.
    ``line_end`` is found out from each file if not given.
    """
    with_text = T.StructType([*schema.fields, T.StructField(REJECTED, T.StringType())])
    raw = (_reader(spark, line_end).schema(with_text).option("columnNameOfCorruptRecord", REJECTED).csv(path)
           .select("*", F.col("_metadata.file_path").alias(PATH)))
    fields = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
              for f in schema.fields]
    return (raw.where(F.col(REJECTED).isNull()).select(*fields, PATH),
            raw.where(F.col(REJECTED).isNotNull()).select(
                REJECTED, F.to_json(F.struct(*schema.names)).alias(READABLE), PATH))


@dataclass(frozen=True)
class CsvColumns:
    """A CSV table read as text: ``rows`` has the columns c0, c1 ... and ``names`` their names in the header."""

    names: list[str]
    rows: DataFrame


def read_csv_with_header(spark: SparkSession, path: str, line_end: str | None = None) -> CsvColumns:
    """All columns of the files under ``path``, whatever columns they have; an empty field is null."""
    rows = _reader(spark, line_end).option("header", True).csv(path)
    places = [f"c{i}" for i in range(len(rows.columns))]
    return CsvColumns(rows.columns, rows.toDF(*places).select(*[F.nullif(c, F.lit("")).alias(c) for c in places]))


def column_profile(table: CsvColumns) -> DataFrame:
    """(column_name, position, is_number, filled, mean, kind) for every column, in one pass over the rows.

    A column is a number if it has values and each is a decimal number; only then it has a mean.  ``kind`` is the type
    that keeps all values as they are: long, double or string.  Each task sums up its own rows, so that only one row for
    each column and task is shuffled.
    """
    names = table.rows.sparkSession.createDataFrame(list(enumerate(table.names, 1)), "position int, column_name string")
    cells = table.rows.select(F.posexplode(F.array(*table.rows.columns)).alias("_at", "_value")).where("_value IS NOT NULL")
    value = F.col("_value")
    kinds = ["long", "double", "number", "string"]  # the widest kind among a column's values is the column's
    rank = F.when(value.rlike(WHOLE), 0).when(value.rlike(PLAIN), 1).when(value.rlike(NUMBER), 2).otherwise(3)
    sums = cells.groupBy((F.col("_at") + 1).alias("position")).agg(
        F.max(rank).alias("_kind"), F.count(value).alias("filled"), F.avg(value.try_cast("double")).alias("mean"))
    found = names.join(sums, "position", "left")
    kind = F.element_at(F.array(*map(F.lit, kinds)), F.coalesce("_kind", F.lit(3)) + 1)
    is_number = F.coalesce(F.col("_kind") < 3, F.lit(False))
    return found.select("column_name", "position", is_number.alias("is_number"), F.coalesce("filled", F.lit(0)).alias("filled"),
                        F.when(is_number, F.col("mean")).alias("mean"),
                        F.when(kind == "number", "string").otherwise(kind).alias("kind"))


def read_csv_inferred(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """The files' columns under their own names: whole numbers as long, other numbers as double, the rest as text."""
    table = read_csv_with_header(spark, path, line_end)
    kinds = {r["position"]: r["kind"] for r in column_profile(table).collect()}
    return table.rows.select(*[F.col(f"c{i}").cast(kinds[i + 1]).alias(name) for i, name in enumerate(table.names)])
