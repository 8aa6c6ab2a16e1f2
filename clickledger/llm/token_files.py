"""Store a tokenized corpus as bit-packed files in ascending ``doc_id`` order, with a manifest.

Executors read and write the files directly, so the folder must be on shared storage that PyArrow
can access: a mounted path, HDFS, S3 or GCS. Each task attempt uses unique file names, and a file
belongs to the corpus only once Spark commits it to the manifest. Lost executors and speculative
tasks can therefore leave orphan files, but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import chain, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm.bit_packing import (
    BLOCK_TOKENS,
    TokenReader,
    TokenWriter,
    required_bit_width,
)
from clickledger.llm.documents import select_id_and_text
from clickledger.llm.tokenizing import Vocabulary
from clickledger.llm.workers import prepare_workers
from clickledger.storage.files import Folder

TOKENS_PER_FILE = 1 << 27

_TOKENS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = (
    "file STRING, first_doc_id LONG, last_doc_id LONG, n_documents LONG, n_tokens LONG"
)
_DOCUMENT_SCHEMA = "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"


class TokenStore:
    """Reads and writes a tokenized corpus in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Folder(spark, path) / "tokens"
        self._manifest = Folder(spark, path) / "manifest"

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        file_tokens: int = TOKENS_PER_FILE,
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        """Tokenize and write all documents; fails if the folder already contains a corpus.

        Texts are range-partitioned and sorted with one shuffle. Each task streams its partition to
        files, rolling over once a file reaches ``file_tokens``. A null or empty text is encoded as
        just the end-of-document token. Every row is stored: null ids sort first, and duplicate ids
        are ordered by text hash. Other columns are ignored, and empty input writes no token files.
        """
        self._files.create()
        base_uri = self._files.uri()
        bit_width = required_bit_width(vocabulary.size)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = vocabulary.encode(batches)
            partition_id = TaskContext.get().partitionId()
            for file_index, first_batch in enumerate(encoded):
                # File names sort in document order.
                file_name = (
                    f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}.bin"
                )
                filesystem, path = _resolve_filesystem(f"{base_uri}/{file_name}")
                with filesystem.open_output_stream(path) as sink:
                    writer = TokenWriter(sink, bit_width, block_tokens)
                    for batch, token_ids, offsets in chain([first_batch], encoded):
                        # Copy the doc ids: a slice would keep the whole batch's texts in memory.
                        writer.add(
                            pa.concat_arrays([batch["doc_id"]]), token_ids, offsets
                        )
                        if writer.n_tokens >= file_tokens:
                            break
                    doc_ids = writer.finish()
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
                        "last_doc_id": pa.array([pc.max(doc_ids)], pa.int64()),
                        "n_documents": [len(doc_ids)],
                        "n_tokens": [writer.n_tokens],
                    }
                )

        # The hash spreads a skewed id across partitions without the range sampler collecting texts.
        sort_keys = "doc_id", F.xxhash64("text")
        # Rows that tie on both keys are interchangeable, so split them by input partition.
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys, F.spark_partition_id())
            .sortWithinPartitions(*sort_keys)
        )
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            self._manifest.path
        )

    def manifest(self) -> DataFrame:
        """Return each file's name, doc id range, counts and corpus token offset (``start``)."""
        preceding = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        files = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest.path)
        return files.withColumn(
            "start", F.coalesce(F.sum("n_tokens").over(preceding), F.lit(0))
        )

    def read(self, doc_ids: Collection[int] | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all or the given documents.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian
        unsigned 32-bit integers. If ``doc_ids`` is given, only those documents' blocks are read.
        """
        prepare_workers(self.spark)
        files, base_uri = self.manifest(), self._files.uri()
        if doc_ids is not None:
            predicates = (
                F.lit(doc_id).between(files.first_doc_id, files.last_doc_id)
                for doc_id in doc_ids
            )
            files = files.filter(reduce(or_, predicates, F.lit(False)))

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                filesystem, path = _resolve_filesystem(f"{base_uri}/{entry['file']}")
                with filesystem.open_input_file(path) as source:
                    reader = TokenReader(source)
                    for start, end in _iter_read_ranges(reader, doc_ids):
                        yield _read_document_batch(reader, start, end, entry["start"])

        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return files.repartition(n_partitions).mapInArrow(read_files, _DOCUMENT_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _iter_read_ranges(
    reader: TokenReader, doc_ids: Collection[int] | None
) -> Iterator[tuple[int, int]]:
    """Return the row ranges to read: the whole file in batches, or one per requested document."""
    if doc_ids is None:
        batch_starts = np.unique(
            reader.starts[:-1] // _TOKENS_PER_READ, return_index=True
        )[1]
        return pairwise([*batch_starts, len(reader.doc_ids)])
    is_requested = pc.is_in(reader.doc_ids, pa.array(doc_ids, pa.int64()))
    return ((row, row + 1) for row in np.flatnonzero(is_requested))


def _read_document_batch(
    reader: TokenReader, start: int, end: int, base_offset: int
) -> pa.RecordBatch:
    offsets = reader.starts[start : end + 1]
    token_ids = reader.tokens(int(offsets[0]), int(offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": reader.doc_ids[start:end],
            "start": offsets[:-1] + base_offset,
            "n_tokens": np.diff(offsets),
            "ids": [
                tokens.tobytes()
                for tokens in np.split(token_ids, offsets[1:-1] - offsets[0])
            ],
        }
    )
