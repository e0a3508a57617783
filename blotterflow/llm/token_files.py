"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains ``part-*.arrows`` files and a Parquet ``manifest`` that lists them in order. Each
row of a file is one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus the
ids and end offsets of the documents that end in it. Within a file, all batches except the last have
the same number of rows, and only the last sequence is padded.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotterflow.errors import BadSetting
from blotterflow.llm.blocks import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
)
from blotterflow.llm.corpus import DOC_KEY, Corpus
from blotterflow.llm.tokenizing import TextEncoder
from blotterflow.llm.workspace import broadcast, scratch
from blotterflow.sinks.paths import SharedPath

MANIFEST_NAME = "manifest"
PAD_ID = 0

_FILE_DDL = (
    "part_no long, file string, n_documents long, n_tokens long, n_sequences long"
)
_MANIFEST_DDL = f"{_FILE_DDL}, first_token long, first_sequence long"
_DOCUMENT_DDL = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> DataFrame:
    """Write the token ids of all texts in ascending ``doc_id`` order and return the manifest.

    Every row is written, including duplicates; an empty text produces only the end token. Each task
    attempt writes to a unique file name. The manifest is published last and lists only the files
    from successful attempts. Raises ``BadSetting`` if the folder already has a manifest.
    """
    corpus = Corpus(docs)
    target = SharedPath(docs.sparkSession, folder)
    if (target / MANIFEST_NAME).exists():
        raise BadSetting(f"{folder} already holds token files")
    target.make_folder()
    uri = target.uri
    encoder_bc = broadcast(corpus.spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            writer = _SequenceWriter(
                sink, encoder_bc.value.id_type, sequence_length, batch_sequences
            )
            for batch in chain([first_batch], batches):
                for block_slice in iter_block_slices(batch["text"]):
                    ids, offsets = encoder_bc.value.encode(
                        batch["text"][block_slice].to_pylist()
                    )
                    writer.add(
                        batch["doc_id"][block_slice].to_pylist(), ids, offsets[1:]
                    )
            totals = writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"part_no": partition_id, "file": file_name, **totals}]
        )

    sorted_df = (
        corpus.rows.select(
            *DOC_KEY, corpus.doc_id.alias("doc_id"), corpus.text_bytes.alias("text")
        )
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    preceding_files = Window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {
        f"first_{unit}": F.coalesce(F.sum(f"n_{unit}s").over(preceding_files), F.lit(0))
        for unit in ("token", "sequence")
    }
    with scratch(corpus.spark) as workspace:
        files_df = workspace.table(sorted_df.mapInArrow(write_partition, _FILE_DDL))
        target.publish_parquet(MANIFEST_NAME, files_df.withColumns(offset_cols))
    return read_manifest(corpus.spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its totals and the offsets of its first token and sequence."""
    return spark.read.schema(_MANIFEST_DDL).parquet(f"{folder}/{MANIFEST_NAME}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in the files.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    uri = SharedPath(spark, folder).uri
    manifest = read_manifest(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                yield from _iter_document_batches(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    file_per_task = manifest.repartition(max(manifest.count(), 1))
    return file_per_task.mapInArrow(read_files, _DOCUMENT_DDL)


class TokenFile:
    """Zero-copy random access to the sequences of a local, memory-mapped token file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        batch_idx, row_idx = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_idx]
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )


class _SequenceWriter:
    """Packs a stream of documents into batches of sequences, buffering less than one batch."""

    def __init__(
        self, sink: pa.NativeFile, id_type: np.dtype, length: int, batch_sequences: int
    ):
        self._length = length
        self._batch_tokens = length * batch_sequences
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.empty(0, id_type)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = []
        self._totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        self._doc_ids += doc_ids
        self._ends = np.concatenate([self._ends, ends + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> dict[str, int]:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()
        return self._totals

    def _write(self, n_tokens: int) -> None:
        n_sequences = -(-n_tokens // self._length)
        n_documents = int(np.searchsorted(self._ends, n_tokens, side="right"))
        padding = (0, n_sequences * self._length - n_tokens)
        ids = np.pad(self._ids[:n_tokens], padding, constant_values=PAD_ID)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        rows, last_positions = np.divmod(self._ends[:n_documents] - 1, self._length)
        row_offsets = pa.array(
            lengths_to_offsets(np.bincount(rows, minlength=n_sequences)), pa.int32()
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(
                row_offsets, pa.array(self._doc_ids[:n_documents], pa.int64())
            ),
            pa.ListArray.from_arrays(
                row_offsets, pa.array(last_positions + 1, pa.int32())
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self._ids, self._ends = (
            self._ids[n_tokens:],
            self._ends[n_documents:] - n_tokens,
        )
        del self._doc_ids[:n_documents]
        for name, count in zip(
            self._totals, (n_documents, n_tokens, n_sequences), strict=True
        ):
            self._totals[name] += count


def _iter_document_batches(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty(0, "<u4")
    for batch in batches:
        length = batch["input_ids"].type.list_size
        rows = batch["doc_ends"].value_parent_indices().to_numpy()
        ends = len(carryover) + rows * length + batch["doc_ends"].flatten().to_numpy()
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([carryover, unpadded.to_numpy()])
        offsets = np.concatenate([[0], ends])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        carryover = ids[offsets[-1] :]
        start = start + offsets[-1]
