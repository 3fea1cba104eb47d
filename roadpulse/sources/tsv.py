"""Read and write headerless TSV report files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

# Quote a field only when it would not round-trip otherwise, e.g. when it contains a tab.
_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write one file per partition. Replace existing output, or fail if ``overwrite`` is false."""
    df.write.mode("overwrite" if overwrite else "errorifexists").options(
        **_TSV_OPTIONS
    ).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read fields by position. Empty lines are skipped and missing fields are null."""
    return spark.read.schema(schema).options(**_TSV_OPTIONS).csv(path)


def round_to_four_decimals(col_name: str) -> Column:
    """Round half up by casting to a decimal type that is always written with four places."""
    return col(col_name).cast("decimal(18,4)").alias(col_name)
