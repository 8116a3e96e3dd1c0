"""Run NumPy code over text columns inside Spark tasks, in Arrow batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf

from careledger.checkpoints import create_work_folder
from careledger.llm.columns import null_to_empty
from careledger.storage.files import Folder

SLICE_BYTES = 1 << 22

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `df.mapInArrow`, making this package importable on the executors first."""

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, so release unused memory rather than hold the peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence[pa.Array]], columns_ddl: str
) -> DataFrame:
    """Apply `func` to arrays of UTF-8 texts and return `doc_id` plus the output columns declared in `columns_ddl`."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, texts = batch.columns
            for row_slice in slice_by_bytes(texts):
                arrays = [ids[row_slice], *func(texts[row_slice])]
                yield pa.record_batch(
                    arrays, names=[str(i) for i in range(len(arrays))]
                )

    return map_batches(
        docs.select("doc_id", _encode_utf8("text").alias("text")),
        process_batches,
        f"{id_field_ddl(docs)}, {columns_ddl}",
    )


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It receives arrays of UTF-8 encoded texts."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    _prepare_session(SparkSession.active())
    return arrow_udf(process_texts, result_type)(_encode_utf8(text))


def apply_multi_text_udf(
    text_cols: Sequence[Column | str],
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Like `apply_text_udf`, but flatten several text columns into the input of `func` and return an array per row."""
    num_cols = len(text_cols)

    def process_rows(rows: pa.Array) -> pa.Array:
        flat_texts = rows.flatten()
        results = pa.concat_arrays(
            [func(flat_texts[text_slice]) for text_slice in slice_by_bytes(flat_texts)]
        )
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * num_cols, results)

    _prepare_session(SparkSession.active())
    return arrow_udf(process_rows, f"array<{result_type}>")(
        array(*map(_encode_utf8, text_cols))
    )


def id_field_ddl(docs: DataFrame) -> str:
    """Return the DDL for the `doc_id` field, for use in an output schema."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Split a binary array into slices of at most `SLICE_BYTES`. An oversized value gets its own slice."""
    offsets, _ = unpack_binary_array(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and a zero-copy view of the data of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, which are measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def enumerate_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_idx,
        np.arange(len(run_idx)) - (np.cumsum(run_lengths) - run_lengths)[run_idx],
    )


def _encode_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap Arrow batches at about one slice, unless a limit is already set.

    Each batch is buffered several times off-heap, so Spark's default costs hundreds of megabytes per task.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, SLICE_BYTES * 7 // 8)


@cache
def _ship_package(context: SparkContext) -> None:
    """Zip and distribute this package so executors can import it without installing it.

    Skipped if the package was loaded from an archive, since the executors already have it.
    """
    package_dir = Path(__file__).parent.parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = Folder(spark, create_work_folder(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create_file(zip_name, archive.getvalue())
    context.addPyFile(f"{folder.full_path()}/{zip_name}")
