"""DataFrame helpers shared by sources, operators and plans."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from terrapanel.errors import TooManyRowsError
from terrapanel.functions.quoting import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns.

    Also use this when one side was just aggregated by the join keys. A plain join would reuse that side's
    partitioning, and AQE only splits skewed partitions if both sides come directly from a shuffle.
    """
    aliases = {column: f"_right_{column}" for column in join_keys}
    condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_pushdown_barrier(df: DataFrame, *exprs: str) -> DataFrame:
    """Add aliased expressions behind a predicate pushdown barrier, so they are evaluated only once per row.

    Spark pushes a later filter below a plain projection, duplicating the expression for every reference.
    A single-row generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(exprs)})))")


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Apply :func:`with_pushdown_barrier` to an existing column, leaving the data unchanged."""
    renamed_df = df.withColumnRenamed(column, "_costly")
    return with_pushdown_barrier(renamed_df, f"_costly AS {column}").selectExpr(
        *map(quoted, df.columns)
    )


def get_numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the columns with a numeric type."""
    fields = (field for field in df.schema if isinstance(field.dataType, NumericType))
    return [field.name for field in fields if field.name not in excluding]


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame. Arrow makes it a local relation, so using it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame of column or run metadata. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"There are more than {max_rows} {description}")
    return rows


def write_with_metrics(
    write: Callable[[DataFrame], DataFrame], df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Return the result of ``write`` and the metrics observed in the same pass. All may be None for empty input."""
    observation = Observation()
    written_df = write(
        df.observe(observation, *(F.expr(expr).alias(expr) for expr in metric_exprs))
    )
    return written_df, list(map(observation.get.get, metric_exprs))
