"""DataFrame helpers shared by several operators."""

import math
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpanel.llm.arrays import slice_by_cost, release_memory, estimate_text_bytes


def wrap_rows(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return rows.select(
        F.struct("*").alias("row"), *[c.alias(name) for name, c in extra_cols.items()]
    )


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, overwriting fields of the same name."""
    temp_col = f"results_{uuid.uuid4().hex}"
    flattened_df = rows.select("row.*", F.struct(*result_cols).alias(temp_col))
    return flattened_df.withColumns(
        {name: F.col(temp_col)[name] for name in result_cols}
    ).drop(temp_col)


def map_text_batches(
    docs: DataFrame, func: Callable[[pa.Array], dict], schema: str, batch_bytes: int
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``text`` and add the columns it returns.

    Only the text column is sent to the Python workers. The UDF is deterministic, but is marked as
    nondeterministic because Spark would otherwise evaluate it again for a filter on its output.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        release_memory()
        batches = [
            texts[indices]
            for indices in slice_by_cost(estimate_text_bytes(texts), batch_bytes)
        ]
        return pa.concat_arrays(
            [pa.record_batch(func(batch)).to_struct_array() for batch in batches]
        )

    batch_udf = F.arrow_udf(apply_in_batches, schema).asNondeterministic()
    result_df = wrap_rows(docs, results=batch_udf(F.col("text").cast("string"))).select(
        "row", "results.*"
    )
    return unwrap_rows(result_df, *result_df.columns[1:])


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across reruns and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def choose_num_partitions(rows: DataFrame, total_size: float, max_size: int) -> int:
    """Return enough partitions to keep each within ``max_size``, or more if cores would be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / max_size),
        min(cores, math.ceil(16 * total_size / max_size)),
    )
