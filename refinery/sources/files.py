"""Landed CSV files: writing them as exported, reading them back faithfully.

Landing files carry a header line, quote values where needed and double the
quote character inside quoted values. Leading and trailing spaces are data and
survive both ways; null and empty text are both an empty field, so both come
back as null. ``multiLine`` is on by default when reading, so a quoted value
with line breaks stays one value; the price is that each file is parsed by
one task. A landing zone whose values never hold line breaks can be read with
``multi_line=False``: Spark then splits every file into
``spark.sql.files.maxPartitionBytes`` pieces parsed in parallel.

Types are declared by the caller when a schema is given (no inference pass
over the data); otherwise Spark infers them, which costs one extra read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
ROWS_PER_FILE = 100_000  # a file is parsed by one task, so an export is many files of moderate size


def read_landed_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                    multi_line: bool = True) -> DataFrame:
    """Read a landed CSV file or folder, or several of them; infer types only when no schema is given.

    ``multi_line=False`` is only for files whose values hold no line breaks.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_landed_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a landing CSV export (replacing ``path``): a folder of files of at most ``rows_per_file`` rows."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", str(rows_per_file))
       .options(**{k: v for k, v in _COMMON.items() if k not in ("multiLine", "mode")})
       .option("emptyValue", "")
       .option("nullValue", "")
       .csv(path))


def inferred_types(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(column, type) pairs that inference picks for a landed CSV file."""
    return [(f.name, f.dataType.simpleString()) for f in read_landed_csv(spark, path).schema.fields]
