"""Helpers for distributing Python code to executors and limiting its memory usage."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import clickledger
from clickledger.storage.scratch import get_checkpoint_folder

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
# A Spark batch can exceed its limit by one row; leave headroom to avoid an extra slice for it.
SLICE_BYTES = 5 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors, including any that join later.

    Also sets a small Arrow batch size unless one is already configured. Several copies of a batch
    are held outside the JVM heap, where Spark neither tracks nor spills them.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(sc: SparkContext) -> None:
    package_dir = Path(clickledger.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that was already distributed at job submission.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = get_checkpoint_folder(SparkSession.active()).child_until_exit("code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri())


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(sizes)
        start = 0
        while start < len(sizes):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
            # Arrow's allocator would otherwise keep every worker at its peak memory usage.
            pa.default_memory_pool().release_unused()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: 0 followed by their cumulative sum."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_runs(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``size``; return the chunks' run indices and offsets."""
    chunk_counts = -(-np.diff(offsets) // size)
    run_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(run_indices)) - lengths_to_offsets(chunk_counts)[run_indices]
    )
    return run_indices, np.append(
        offsets[run_indices] + chunk_indices * size, offsets[-1]
    )
