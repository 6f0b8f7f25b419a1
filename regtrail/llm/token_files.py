"""Store a tokenised corpus as compressed binary files with random access to each document.

    <folder>/tokens/*.pfor    each file holds a range of doc_ids
    <folder>/manifest/        Parquet: the files in order, with the offset of their first token

File layout (little-endian): blocks of token ids (see ``block_codec``); each block's start offset
and the last block's end offset; each document's id and end offset in tokens; and a footer with the
counts and ``MAGIC``.

Each task attempt writes to unique file names, and only files listed in the manifest are read.
Failed or duplicate attempts are therefore harmless, and a corpus is committed atomically.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from regtrail.errors import JobError
from regtrail.llm.block_codec import (
    IDS_PER_BLOCK,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from regtrail.llm.documents import iter_text_bytes, text_or_empty
from regtrail.llm.tokenizing import TextEncoder
from regtrail.storage.paths import StoragePath, arrow_file_system

MAGIC = b"PFORIDS1"
# Soft limit on tokens per file: the writer rolls over after the chunk that reaches it.
FILE_TOKENS = 1 << 27
# Chunk sizes for encoding text and decoding tokens. A larger document gets its own chunk.
CHUNK_BYTES = 1 << 21
CHUNK_TOKENS = 1 << 20

_FILE_SCHEMA = (
    "part int, sequence int, file_name string, documents long, tokens long, bytes long"
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])

# Document ids, concatenated token ids, and each document's end offset.
Chunk = tuple[list[int | None], np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int = 0,
    percentile: float = PERCENTILE,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest. ``folder`` must not already contain a corpus and must be accessible to
    PyArrow on the executors. ``tokenizer_file`` is read on the driver.

    A null or empty text produces only ``end_id``. Null ids sort first, rows with duplicate ids are
    all written, and other columns are ignored. Empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    root = StoragePath(docs.sparkSession, folder)
    if "manifest" in root.child_names():
        raise JobError(f"{folder} already holds a corpus")
    location = (root / "tokens").absolute()
    with open(tokenizer_file, encoding="utf-8") as config_file:
        # Workers reuse their copy of a broadcast across tasks, which preserves the segment cache.
        encoder_broadcast = spark.sparkContext.broadcast((config_file.read(), {}))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = _iter_encoded_chunks(
            batches, TextEncoder(*encoder_broadcast.value), end_id
        )
        fs, path = arrow_file_system(location)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        for sequence, first_chunk in enumerate(chunks):
            file_name = f"{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                stats = write_file(
                    sink, chain([first_chunk], chunks), file_tokens, percentile
                )
            sort_keys = {
                "part": np.int32([partition_id]),
                "sequence": np.int32([sequence]),
            }
            yield pa.record_batch(
                sort_keys
                | {"file_name": [file_name]}
                | {k: [n] for k, n in stats.items()}
            )

    df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # The text hash breaks ties within a doc_id. The source partition id lets heavily duplicated
    # rows spread across several tasks.
    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    file_order = Window.orderBy("part", "sequence")
    (
        df.repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(write_partition, _FILE_SCHEMA)
        .withColumn("first_token", F.sum("tokens").over(file_order) - F.col("tokens"))
        .write.parquet((root / "manifest").uri)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest_path = StoragePath(spark, folder) / "manifest"
    return spark.read.schema(f"{_FILE_SCHEMA}, first_token long").parquet(
        manifest_path.uri
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids`` per document.

    ``token_ids`` are little-endian uint32 values. A missing or truncated file raises an error.
    """
    location = (StoragePath(spark, folder) / "tokens").absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = arrow_file_system(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file_name']}") as source:
                yield from _iter_document_batches(
                    TokenFile(source), entry["first_token"]
                )

    manifest = read_manifest(spark, folder).select("file_name", "first_token")
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    partitioned_manifest = manifest.repartitionByRange(
        manifest.count() or 1, "first_token"
    )
    return partitioned_manifest.mapInArrow(read_partition, schema)


def write_file(
    sink: pa.NativeFile, chunks: Iterable[Chunk], max_tokens: int, percentile: float
) -> dict[str, int]:
    """Write ``chunks`` until exhausted or ``max_tokens`` is reached, and return file statistics."""
    block_sizes, documents, n_tokens, remainder = [[0]], [], 0, np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = encode_blocks(ids, percentile)
        sink.write(data)
        block_sizes.append(sizes)

    for doc_ids, ids, ends in chunks:
        rows = [
            (i or 0, i is not None, n_tokens + end)
            for i, end in zip(doc_ids, ends.tolist())
        ]
        documents.append(np.array(rows, _DOCUMENT_DTYPE))
        n_tokens += len(ids)
        ids = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % IDS_PER_BLOCK])
        write_blocks(full_blocks)
        if n_tokens >= max_tokens:
            break
    write_blocks(remainder)

    index = np.concatenate(block_sizes).cumsum().astype("<i8")
    table = np.concatenate(documents)
    for section in (
        index,
        table,
        np.array([(len(index) - 1, len(table), MAGIC)], _FOOTER_DTYPE),
    ):
        sink.write(section.tobytes())
    return {"documents": len(table), "tokens": n_tokens, "bytes": sink.tell()}


class TokenFile:
    """Random-access file reader that fetches only the blocks containing the requested tokens."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        end = source.size() - _FOOTER_DTYPE.itemsize
        if (
            end < 0
            or (footer := self._section(_FOOTER_DTYPE, 1, end)[0])["magic"] != MAGIC
        ):
            raise ValueError("not a whole token file")
        end -= footer["documents"] * _DOCUMENT_DTYPE.itemsize
        self.documents = self._section(_DOCUMENT_DTYPE, footer["documents"], end)
        n_offsets = footer["blocks"] + 1
        self.block_starts = self._section(
            np.dtype("<i8"), n_offsets, end - 8 * n_offsets
        )
        self.bounds = np.r_[0, self.documents["end"]]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)`` in this file."""
        first_block = start // IDS_PER_BLOCK
        offsets = self.block_starts[first_block : -(-end // IDS_PER_BLOCK) + 1]
        data = self._section(np.dtype(np.uint8), offsets[-1] - offsets[0], offsets[0])
        ids = decode_blocks(data, offsets[:-1] - offsets[0])
        return ids[
            start - first_block * IDS_PER_BLOCK : end - first_block * IDS_PER_BLOCK
        ]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this file."""
        return self.tokens(self.bounds[index], self.bounds[index + 1])

    def _section(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(count * dtype.itemsize, offset), dtype)


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Chunk]:
    for batch in batches:
        offsets = np.cumsum([0, *map(len, iter_text_bytes(batch["text"]))])
        for start, end in _iter_chunk_ranges(offsets, CHUNK_BYTES):
            rows = batch.slice(start, end - start)
            ids, ends = encoder.encode(list(iter_text_bytes(rows["text"])))
            terminated_ids = np.insert(ids, ends, end_id)
            yield rows["doc_id"].to_pylist(), terminated_ids, ends + np.arange(
                1, len(ends) + 1
            )


def _iter_document_batches(
    file: TokenFile, first_token: int
) -> Iterator[pa.RecordBatch]:
    for start, end in _iter_chunk_ranges(file.bounds, CHUNK_TOKENS):
        offsets = file.bounds[start : end + 1]
        entries = file.documents[start:end]
        doc_tokens = np.split(
            file.tokens(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.array(
                    [ids.tobytes() for ids in doc_tokens], pa.binary()
                ),
            }
        )


def _iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield item index ranges of total size at most ``max_size``, or of one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield start, end
        start = end
