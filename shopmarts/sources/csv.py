"""Reading CSV exports under a declared schema.

Exports quote text fields (inner quotes doubled), so fields may hold commas,
quotes and line breaks; a null is an empty *unquoted* field, while ``""`` is
an empty string. Spark's reader folds both into null by default, so the null
token is set to a sentinel that only an unquoted empty field produces.

``multiLine`` parsing keeps each file in one task (a record may span lines),
so exports should arrive as many moderately sized files rather than one huge
one; Spark then reads them in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Token that stands for "empty unquoted field" between the parser and Spark.
NULL_SENTINEL = "\u0000\u0001null\u0001\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: StructType,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                    na_tokens: Sequence[str] = ()) -> DataFrame:
    """Rows of CSV files with a header line, typed by ``schema`` (nothing inferred).

    A malformed record fails the read instead of silently becoming nulls.
    ``na_tokens`` (for example ``("NA", "N/A", "null")``) are read as null in
    text columns, for exports whose producer wrote missing values that way;
    by default text is kept byte for byte.
    """
    df = (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", NULL_SENTINEL)
            .option("emptyValue", "")
            .option("timestampNTZFormat", timestamp_format)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    if not na_tokens:
        return df
    tokens = list(na_tokens)
    return df.select(*[F.when(F.col(f.name).isin(tokens), F.lit(None).cast("string"))
                       .otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in schema.fields])
