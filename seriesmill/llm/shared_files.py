"""File I/O for tasks, using a shared directory accessible from all nodes."""

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def create_file(location: str) -> pa.NativeFile:
    """Open an output stream to a new file, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a path as Spark does and return the fully qualified URI that this module's functions require."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> str:
    """Write arrays to a new Arrow file in ``folder`` and return its location. The arrays may differ in length."""
    location = f"{folder}/{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(location) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)
    return location


def distribute(spark: SparkSession, location: str) -> str:
    """Distribute a file to the local disk of all current and future executors, and return its ``SparkFiles`` name."""
    spark.sparkContext.addFile(location)
    return location.rpartition("/")[2]


def mapped_arrays(name: str) -> dict[str, pa.Array]:
    """Memory-map the arrays in a distributed file so that workers on the same executor share the pages they read."""
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow filesystem and path.

    Hadoop does not percent-encode local paths, and uses the ``s3a`` and ``s3n`` schemes for S3.
    """
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))
