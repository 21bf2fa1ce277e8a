"""Write a corpus as compressed token ids for training, and read it back.

A folder contains binary files and a Parquet `manifest` that records each file's offset in the
global token stream. Only files in the manifest are read, so orphans from failed tasks are
harmless. The file layout is as follows, with all numbers little-endian:

    blocks       the documents' concatenated token ids, encoded as in `frame_of_reference`
    block index  the offset of each block, followed by the end offset (8 bytes each)
    documents    per document: id (8 bytes), non-null id flag (1) and token count (8)
    footer       the block count and document count (8 bytes each), and `TOKPFOR1`

Tasks open the files through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import math
import re
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.arrays import mark_run_starts, lengths_to_offsets, to_binary
from reelmill.llm.corpus import select_texts
from reelmill.llm.frame_of_reference import BLOCK_SIZE, decode_blocks, encode_blocks
from reelmill.llm.tokenizing import pack_token_ids, make_text_encoder
from reelmill.storage.filesystem import FileSystem, join
from reelmill.storage.scratch import Scratch

# Target bytes of text per task. It is large because every task starts with a cold word cache.
TASK_BYTES = 2**27
FILE_TOKENS = 2**24

_BLOCKS_PER_BATCH = 2**11
_MAGIC = b"TOKPFOR1"
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<i8")])
_MANIFEST_SCHEMA = "task int, number bigint, file string, documents bigint, tokens bigint, bytes bigint"
_READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_words: bool = False,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the ids to a new folder, and return the manifest.

    Documents are sorted by ascending `doc_id`, nulls first. Rows with the same id are all written,
    ordered by a hash of their text. Null text is treated as empty. Files roll over at the first
    document boundary at or past `file_tokens`. See `make_text_encoder` for `by_words`.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    make_text_encoder(tokenizer_json, by_words)
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.exists(folder):
        raise FileExistsError(folder)
    hadoop_fs.make_folder(folder)
    folder, tokenizer_broadcast = hadoop_fs.qualified(
        folder
    ), spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_broadcast.value, by_words)
        end_token = pack_token_ids([end_id])
        rows = (
            [value.as_py() for value in row] for batch in batches for row in zip(*batch)
        )
        for file_number, (partition_id, doc_id, text) in enumerate(rows):
            file_name = (
                f"tokens-{partition_id:06}-{file_number:04}-{uuid.uuid4().hex}.pfor"
            )
            filesystem, path = _resolve_path(folder, file_name)
            with filesystem.open_output_stream(path) as stream:
                writer = _TokenFileWriter(stream, percentile)
                writer.add(doc_id, encode(text) + end_token)
                while writer.tokens < file_tokens and (row := next(rows, None)):
                    writer.add(row[1], encode(row[2]) + end_token)
                manifest_entry = {
                    "number": file_number,
                    "file": file_name,
                } | writer.finish()
            yield pa.RecordBatch.from_pylist(
                [{"task": np.int32(partition_id)} | manifest_entry]
            )

    texts = select_texts(docs)
    total_bytes = texts.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 1)"
    ).first()[0]
    sorted_df = (
        texts.repartitionByRange(math.ceil(total_bytes / task_bytes), "id", "digest")
        .sortWithinPartitions("id", "digest")
        .selectExpr(
            "spark_partition_id() AS task", "id", "binary(coalesce(text, '')) AS text"
        )
    )
    with Scratch(spark, "tokens") as scratch:
        files_df = scratch.save(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        ).rows
        # This unpartitioned window runs in a single task, but over only one row per file.
        start_expr = "sum(tokens) OVER (ORDER BY task, number) - tokens AS start"
        manifest = files_df.selectExpr(
            "file", start_expr, "documents", "tokens", "bytes"
        )
        manifest.write.parquet(join(folder, "manifest"))
    return spark.read.parquet(join(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens`, and `ids`.

    The ids are little-endian unsigned 32-bit integers.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, path = _resolve_path(folder, entry["file"])
            with filesystem.open_input_file(path) as source:
                yield from TokenFile(source).batches(entry["start"])

    manifest = spark.read.parquet(join(folder, "manifest")).select("file", "start")
    return manifest.repartitionByRange(max(manifest.count(), 1), "start").mapInArrow(
        read_partition, _READ_SCHEMA
    )


class TokenFile:
    """Random-access reader for an open token file. Only the requested blocks are read."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        offset = source.size() - _FOOTER_DTYPE.itemsize
        num_blocks, num_documents, magic = self._read(_FOOTER_DTYPE, 1, offset).item()
        if magic != _MAGIC:
            raise ValueError("this is not a complete token file")
        offset -= num_documents * _DOCUMENT_DTYPE.itemsize
        self.documents = self._read(_DOCUMENT_DTYPE, num_documents, offset)
        self.starts = lengths_to_offsets(self.documents["tokens"])
        self._index = self._read(
            np.dtype("<i8"), num_blocks + 1, offset - 8 * (num_blocks + 1)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the file's token ids in the range [`start`, `end`)."""
        block_offsets = self._index[
            start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE) + 1
        ]
        data = self._read(
            np.dtype(np.uint8), block_offsets[-1] - block_offsets[0], block_offsets[0]
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: end - start]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches, given the file's offset in the global token stream."""
        batch_starts = np.flatnonzero(
            mark_run_starts(self.starts[:-1] // (BLOCK_SIZE * _BLOCKS_PER_BATCH))
        ).tolist()
        for low, high in zip(batch_starts, [*batch_starts[1:], len(self.documents)]):
            documents = self.documents[low:high]
            starts = self.starts[low : high + 1]
            ids = self.ids(starts[0], starts[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": base_offset + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "ids": to_binary(ids, starts - starts[0]),
                }
            )

    def _read(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


class _TokenFileWriter:
    """Streams documents into one file, buffering only the token ids that are not yet encoded."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = bytearray()
        self._index = []
        self._documents = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.tokens += len(ids) // 4
        self._waiting += ids
        while len(self._waiting) >= 4 * BLOCK_SIZE * _BLOCKS_PER_BATCH:
            self._code(4 * BLOCK_SIZE * _BLOCKS_PER_BATCH)

    def finish(self) -> dict[str, int]:
        """Flush the buffer, write the trailing metadata, and return the file's statistics."""
        self._code(len(self._waiting))
        block_offsets = np.concatenate([*self._index, [self._stream.tell()]]).astype(
            "<i8"
        )
        self._stream.write(
            block_offsets.tobytes()
            + np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        )
        footer = np.array(
            (len(block_offsets) - 1, len(self._documents), _MAGIC), _FOOTER_DTYPE
        )
        self._stream.write(footer.tobytes())
        file_size = self._stream.tell()
        return {
            "documents": len(self._documents),
            "tokens": self.tokens,
            "bytes": file_size,
        }

    def _code(self, num_bytes: int) -> None:
        data, block_offsets = encode_blocks(
            np.frombuffer(self._waiting[:num_bytes], "<u4"), self._percentile
        )
        del self._waiting[:num_bytes]
        self._index.append(self._stream.tell() + block_offsets[:-1])
        self._stream.write(data)


def _resolve_path(folder: str, file_name: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a file under a Hadoop URI (not percent-encoded)."""
    uri = re.sub("^s3[an]:", "s3:", f"{folder}/{file_name}")
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
