"""Helpers for running this package's Arrow and NumPy transformations inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillscope
from tillscope.llm.arrays import slice_by_weight
from tillscope.sources.files import Folder
from tillscope.workspace import new_run_folder

# Transformations use tens of bytes of memory per byte of text in a batch.
MAX_BATCH_TEXT_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
# Spark reuses buffers for Arrow batches up to this size but allocates new ones for larger batches.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1m"

_prepared_contexts: WeakSet = WeakSet()
_prepare_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later.

    Also set a small Arrow batch size limit for the session, unless one is already configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _prepare_lock:
        if sc in _prepared_contexts:
            return
        package_dir = Path(tillscope.__file__).parent
        if (
            package_dir.is_dir()
        ):  # Otherwise it is in an archive Spark has already distributed.
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            folder = new_run_folder(spark)
            Folder(spark, folder).publish("tillscope.zip", buffer.getvalue())
            sc.addPyFile(f"{folder}/tillscope.zip")
        _prepared_contexts.add(sc)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], pa.Array],
    max_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches filled up to ``max_size``. An oversized row gets its own batch."""
    pending, pending_size = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_size += pc.sum(get_row_sizes(batch)).as_py()
        if pending_size > max_size:
            merged = pa.concat_batches(pending)
            *full_batches, remainder = (
                merged[row_slice]
                for row_slice in slice_by_weight(
                    get_row_sizes(merged).to_numpy(), max_size
                )
            )
            yield from full_batches
            pending = [remainder]
            pending_size = pc.sum(get_row_sizes(remainder)).as_py()
    if pending:
        yield pa.concat_batches(pending)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with at most ``max_bytes`` of ``text``, or a single oversized text.

    Unused Arrow memory is released after the last batch, because the worker process is reused.
    """

    def get_row_sizes(batch: pa.RecordBatch) -> pa.Array:
        return pc.add(pc.binary_length(batch["text"]), _ROW_OVERHEAD_BYTES)

    yield from rebatch(batches, get_row_sizes, max_bytes)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with columns computed by ``func`` per batch of texts.

    ``output_ddl`` declares the new columns. All other columns pass through.
    """
    prepare_executors(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(arrow_schema, func(batch["text"]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *output_schema])
    )
