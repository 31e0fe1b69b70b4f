"""Declared schemas and typed scans of the ledger tables.

Tables are read with an explicit schema, never inferred, so an empty or
partial input keeps its columns. Scans stay lazy: filters and projections
written downstream reach the Parquet reader as pushed filters and a pruned
read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    # Stored tables: what the server accepted.
    "accounts": T.StructType([T.StructField("account_id", T.LongType())]),
    "expenses": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "budgets": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
    "profiles": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
    ]),
    # Raw request batches, as typed by users.
    "expense_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "expense_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "budget_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]),
    "profile_entries": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
    ]),
    "signups": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    # Event log of authentication requests.
    "attempts": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("phone", T.LongType()),
        T.StructField("claimed_dob", T.StringType()),
    ]),
    # Description embeddings handed over by an encoder.
    "description_vectors": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    # The vocabulary of a text encoder.
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               accounts: DataFrame | list[int] | None = None) -> DataFrame:
    """Typed scan of one table stored under `root` as `<name>.<fmt>`.

    With `accounts` (a list of ids or a DataFrame with `account_id`), only those
    accounts' rows are kept: a list becomes a pushed-down IN filter, a
    DataFrame a semi join.
    """
    from pyspark.sql import functions as F

    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(table_path(root, name))
    else:
        df = reader.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")
    if accounts is None:
        return df
    if isinstance(accounts, DataFrame):
        return df.join(accounts.select("account_id"), "account_id", "left_semi")
    return df.filter(F.col("account_id").isin(list(accounts)))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict,
              partition_column: str = "account_id", lower: int = 0,
              upper: int = 10**12, partitions: int = 64) -> DataFrame:
    """Parallel scan of a table kept in a relational database.

    The read is split into `partitions` ranges of the account id so that each
    executor pulls one slice; columns are cast to the declared schema.
    """
    from pyspark.sql import functions as F

    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions, properties=properties)
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
