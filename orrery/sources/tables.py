"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips inference, fixes column types, and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Activity-minute columns of the time-use survey release the jobs read.
SURVEY_MINUTE_COLUMNS = [
    "t010101", "t010102", "t010201", "t010301", "t010401", "t010501", "t020101", "t020102",
    "t020201", "t030101", "t030201", "t040101", "t050101", "t050102", "t050201", "t050301",
    "t060101", "t070101", "t080101", "t090101", "t100101", "t110101", "t110201", "t120101",
    "t120301", "t120303", "t130101", "t140101", "t150101", "t160101", "t180101", "t180110",
    "t180301", "t180501", "t180502", "t180701", "t181201", "t181801", "t189999", "t500101",
]

SCHEMAS: dict[str, T.StructType] = {
    "article_lines": _schema(("line_no", _L), ("line", _S)),
    "posting_lines": _schema(("line", _S)),
    "stations": _schema(("stn", _S), ("wban", _S), ("lat", _D), ("lon", _D)),
    "readings": _schema(("stn", _S), ("wban", _S), ("month", _I), ("day", _I),
                        ("temp_f", _D), ("year", _I)),
    "feed_batches": _schema(("batch_id", _L), ("feed", _S),
                            ("fetched_at", T.TimestampNTZType()), ("body", _S)),
    "lexicon": _schema(("word", _S)),
    "image_rasters": _schema(("image_id", _L), ("name", _S), ("width", _I), ("height", _I),
                             ("pixels", T.ArrayType(_I))),
    "signal_updates": _schema(("update_id", _L), ("cell", _S), ("seq", _L), ("name", _S),
                              ("value", _D), ("sent_at", T.TimestampNTZType())),
    "transitions": _schema(("src", _L), ("dst", _L), ("move", _S)),
    "bodies": _schema(("body_id", _L), ("galaxy", _S), ("x", _D), ("y", _D), ("mass", _D),
                      ("vx", _D), ("vy", _D)),
    "terrain_profiles": _schema(("profile_id", _L), ("pos", _L), ("height", _D)),
    "survey_responses": _schema(("tucaseid", _S), ("gemetsta", _I), ("peeduca", _I), ("telfs", _I),
                                ("tesex", _I), ("teage", _I),
                                *[(name, _I) for name in SURVEY_MINUTE_COLUMNS]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables get their declared schema.

    Which minute columns the survey has differs between releases, so their names come from the file; all are integers.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if name == "survey_responses":
        table = reader.parquet(table_path(folder, name))
        declared = {f.name: f.dataType for f in schema} | {c: _I for c in table.columns if re.fullmatch("t[0-9]+", c)}
        return table.select(*[F.col(f"`{c}`").cast(declared[c]) if c in declared else F.col(f"`{c}`") for c in table.columns])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    The table may be one file or a folder of part files.  New files in that folder, or beside
    the table and named like it, arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
