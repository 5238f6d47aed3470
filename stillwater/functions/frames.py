"""DataFrame helpers shared by the parsers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_where(parsed: DataFrame, condition: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``parsed`` meeting ``condition``, projected to ``cols``.

    Written as an explode of a one-element (or empty) array rather than a
    filter. A filter on a parsed column is pushed below the parsing
    projection with the parse expression copied into every check; this form
    keeps one parse per row.
    """
    picked = F.explode(F.when(condition, F.array(F.struct(*cols))).otherwise(F.array())).alias("_row")
    return parsed.select(picked).select("_row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the session's shared checkpoint folder and reads it from there.

    For plans that read the same expensive input in several branches whose
    column needs differ: Spark then computes the input once instead of once
    per branch, and the lineage is cut, so a lost executor re-reads the
    checkpoint instead of recomputing from the raw files.
    """
    from stillwater.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """A stored table, or no rows where nothing has been written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
