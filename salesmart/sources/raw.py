"""Reading raw extracts: Parquet deliveries and headed CSV seed files, always as text.

Raw columns are text exactly as delivered; typing happens in the bronze layer where a bad
value fails the load. Declaring the schema up front avoids a schema-inference pass and keeps
leading zeros, spaces and odd spellings byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..specs import ENTITIES, ORDERS_DELTA_TABLE, EntitySpec


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_columns_of(table: str) -> list[str]:
    if table == ORDERS_DELTA_TABLE:
        return ENTITIES["orders"].raw_columns
    for spec in ENTITIES.values():
        if spec.raw_table == table:
            return spec.raw_columns
    raise KeyError(table)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one raw extract ``<data_dir>/<table>.parquet`` with its all-text schema."""
    return spark.read.schema(text_schema(raw_columns_of(table))).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_raw_entity(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    return read_raw(spark, data_dir, spec.raw_table)


def read_seed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV seed file.

    Quoted fields may hold commas and doubled quotes; leading and trailing spaces are kept;
    an empty unquoted field is NULL while a quoted empty string stays empty. With a declared
    schema, a malformed line fails the read; without one the columns are inferred.
    """
    # An unquoted empty field is NULL and a quoted one ("") the empty string. Spark treats any
    # field equal to ``nullValue`` as NULL, so it is set to a character that text never holds.
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "\u0000").option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_seed(df: DataFrame, path: str) -> None:
    """Write a headed CSV seed that ``read_seed`` reads back unchanged."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def load_seed_table(spark: SparkSession, path: str, columns: list[str], store, layer: str = "raw",
                    name: str | None = None) -> DataFrame:
    """Read a seed CSV with declared text columns (failing on malformed lines) and replace
    the raw table ``name`` with it. Returns the stored table."""
    df = read_seed(spark, path, text_schema(columns))
    return store.replace_and_read(df, layer, name or path.rstrip("/").rsplit("/", 1)[-1].split(".")[0])
