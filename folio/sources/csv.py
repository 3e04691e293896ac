"""Headed CSV sources and sinks, plus the ragged (variable-width) rating-line format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from folio.functions import text as T

# ISO 8601 with microseconds and the zone offset ('Z' for UTC).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_QUOTING = {"quote": '"', "escape": '"'}


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV folder with column types inferred from the data (RFC 4180 quoting).

    Set ``multi_line`` if fields may hold line ends; each file is then read by one task.
    """
    return spark.read.csv(path, header=True, inferSchema=True, multiLine=multi_line,
                          timestampFormat=ISO_TIMESTAMP, **_QUOTING)


def _null_if_blank_or_nan(c: Column) -> Column:
    return F.when(c.isNull() | (c == "") | (F.lower(c) == "nan"), F.lit(None)).otherwise(c)


def _exact_names(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that tells upper from lower case in column names."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", True)
    return session


def read_csv_typed(spark: SparkSession, path: str, schema: Ty.StructType, null_value: str = "",
                   multi_line: bool = False) -> DataFrame:
    """A headed CSV folder read under ``schema``; the header must name its columns in order.

    Fields are read as text and cast, so empty fields and NaN become null and 64-bit
    integers stay exact. A header with other names (case included) or another order fails
    the read. ``null_value`` marks missing strings; one that can't occur keeps quoted empty
    strings apart from missing ones. Set ``multi_line`` if fields may hold line ends.
    """
    as_text = Ty.StructType([Ty.StructField(f.name, Ty.StringType(), True) for f in schema.fields])
    raw = _exact_names(spark).read.csv(path, header=True, schema=as_text, enforceSchema=False, mode="FAILFAST",
                         multiLine=multi_line, nullValue=null_value, timestampFormat=ISO_TIMESTAMP, **_QUOTING)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, Ty.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, Ty.TimestampType):
            cols.append(F.to_timestamp(_null_if_blank_or_nan(c), ISO_TIMESTAMP).alias(f.name))
        else:
            cols.append(_null_if_blank_or_nan(c).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder; by default fail, untouched, if ``path`` exists.

    Blanks around values are kept, nulls are empty unquoted fields and timestamps are
    ISO 8601 in UTC with microseconds.
    """
    (df.write.mode(mode)
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", ISO_TIMESTAMP).option("timeZone", "UTC")
     .option("quote", '"').option("escape", '"')
     .csv(path))


def csv_type_of(dtype: Ty.DataType) -> Ty.DataType:
    """Schema rule for staged readings: text stays string, whole numbers long, other numbers double."""
    if isinstance(dtype, (Ty.ByteType, Ty.ShortType, Ty.IntegerType, Ty.LongType)):
        return Ty.LongType()
    if isinstance(dtype, (Ty.FloatType, Ty.DoubleType, Ty.DecimalType)):
        return Ty.DoubleType()
    return dtype


def derive_schema(df: DataFrame) -> Ty.StructType:
    """The reading schema for a frame about to be staged as CSV (see ``csv_type_of``)."""
    return Ty.StructType([Ty.StructField(f.name, csv_type_of(f.dataType), True) for f in df.schema.fields])


# One CSV field after its comma: a quoted field (doubled quotes inside) or anything up
# to the next comma. Every match consumes its comma, so empty fields are never skipped.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'


def csv_cells(line: str | Column) -> Column:
    """All fields of one RFC 4180 record, none dropped: a leading BOM is removed,
    quoted fields are unquoted with '""' read as '"', unquoted fields are kept exactly."""
    body = F.concat(F.lit(","), F.regexp_replace(T.col_of(line), "^\ufeff", ""))
    raw = F.regexp_extract_all(body, F.lit(_FIELD), 1)
    return F.transform(raw, lambda c: F.when(c.rlike(_QUOTED),
                                             F.replace(F.substring(c, 2, F.length(c) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(c))
