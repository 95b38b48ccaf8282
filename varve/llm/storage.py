"""Save and load model arrays as a Parquet directory on any file system that Spark supports.

Nothing is pickled, so saved models stay loadable when classes change and loading one executes no code.
"""

from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write named arrays to ``path``, one row per array. The directory must not already exist."""
    table = pa.table(
        {
            "name": list(arrays),
            "content": [_serialize_array(array) for array in arrays.values()],
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    rows = spark.read.parquet(path).select("name", "content").collect()
    return {
        name: np.load(BytesIO(content), allow_pickle=False) for name, content in rows
    }


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
