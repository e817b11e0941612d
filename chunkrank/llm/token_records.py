"""Token ids as length-delimited binary records, with a separate offset index.

A record file is a run of frames, each laid out as::

    payload length      8 bytes, little-endian
    masked checksum     4 bytes, of the length
    payload             doc_id (8 bytes), bytes per id (1), 1 if doc_id is null (1), then the ids
    masked checksum     4 bytes, of the payload

Checksums are CRC-32, rotated by 15 bits and shifted by a constant, so that a
checksum of data that holds checksums stays sound.  Ids take 2 bytes where the
vocabulary fits, else 4.  The index is a Parquet table with file, offset and
length of every record: readers may take records in any order without a scan.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from chunkrank.llm.columns import map_batches, texts
from chunkrank.llm.token_counts import CACHED_PIECES, CachedWords, WordPieces, byte_characters
from chunkrank.session import file_system, scratch_path

HEAD = struct.Struct("<QI")
KEY = struct.Struct("<qBB")
CHECKSUM = struct.Struct("<I")
INDEX = "shard int, file string, offset long, length long, doc_id long, n_tokens long, start_in_shard long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + CHECKSUM.pack(masked_checksum(length)) + payload + CHECKSUM.pack(masked_checksum(payload))


def read_frame(stream) -> bytes:
    """The payload of the next frame; raises where the file is cut short or altered."""
    head = stream.read(HEAD.size)
    if len(head) < HEAD.size or masked_checksum(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = HEAD.unpack(head)[0]
    payload, checksum = stream.read(size), stream.read(CHECKSUM.size)
    if len(payload) < size or checksum != CHECKSUM.pack(masked_checksum(payload)):
        raise ValueError("damaged record")
    return payload


def record(doc_id: int | None, width: int, ids: bytes) -> bytes:
    """A document's frame."""
    return frame(KEY.pack(doc_id or 0, width, doc_id is None) + ids)


def read_record(stream) -> tuple[int | None, bytes]:
    """The ``doc_id`` of the next frame, and its ids as little-endian 32-bit integers."""
    payload = read_frame(stream)
    doc_id, width, unnamed = KEY.unpack_from(payload)
    return None if unnamed else doc_id, np.frombuffer(payload, f"<u{width}", offset=KEY.size).astype("<u4").tobytes()


def word_encoder(tokenizer: bytes, width: int) -> Callable[[str], bytes]:
    """A function that gives the ids of a word without white space, ``width`` bytes each."""
    library = Tokenizer.from_str(tokenizer.decode())
    pieces, model = WordPieces(json.loads(tokenizer)), library.model

    @lru_cache(CACHED_PIECES)
    def piece_ids(piece: str) -> bytes:
        return b"".join([t.id.to_bytes(width, "little") for t in model.tokenize(byte_characters(piece))])

    def encode(word: str) -> bytes:
        return b"".join([library.token_to_id(piece).to_bytes(width, "little") if special else piece_ids(piece)
                         for piece, special in pieces.cut(word)])

    return encode


_encoders: dict[tuple[bytes, int], CachedWords] = {}


def cached_encoder(tokenizer: bytes, width: int) -> CachedWords:
    """The encoder of a tokenizer file, made once in each worker process."""
    if (tokenizer, width) not in _encoders:
        _encoders.clear()
        _encoders[tokenizer, width] = CachedWords(word_encoder(tokenizer, width))
    return _encoders[tokenizer, width]


def write_records(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 2, shards: int | None = None,
                  order: str = "doc_id") -> None:
    """Write every text's ids and ``end_id`` as records in ascending order of a column, and the index beside them.

    Range-partitioned shards are sorted and written by their tasks into
    ``<folder>/records``; ``<folder>/index`` is committed by Spark and names only
    files of tasks that succeeded, so a task that ran twice does no harm.  Null
    texts are written as empty, with the end id alone.  Nulls in the column
    ``order`` come first; equal ones are ordered by ``doc_id`` and text.
    ``shards`` is the session's number of shuffle partitions unless given.
    """
    spark = docs.sparkSession
    width = 2 if max(end_id, Tokenizer.from_str(tokenizer.decode()).get_vocab_size() - 1) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(tokenizer)
    run_name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = cached_encoder(shared.value, width).__getitem__
        end, shard = end_id.to_bytes(width, "little"), TaskContext.get().partitionId()
        files, path = file_system(folder)
        name = f"records/{shard:06d}-{run_name}-{uuid.uuid4().hex[:8]}"
        stream, offset, start = None, 0, 0
        for batch in batches:
            if stream is None:
                files.create_dir(f"{path}/records", recursive=True)
                stream = files.open_output_stream(f"{path}/{name}")
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                ids = b"".join(map(encode, (text or b"").split())) + end
                framed = record(doc_id, width, ids)
                stream.write(framed)
                rows.append((shard, name, offset, len(framed), doc_id, len(ids) // width, start))
                offset, start = offset + len(framed), start + len(ids) // width
            types = [pa.int32(), pa.string(), *[pa.int64()] * 5]
            columns = [part.split()[0] for part in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows) if rows else [()] * 7, types)], columns)
        if stream is not None:
            stream.close()

    rows = docs.withColumn("doc_id", F.col("doc_id").cast("long")).select(*dict.fromkeys(("doc_id", "text", order)))
    rows = rows.repartitionByRange(shards or int(spark.conf.get("spark.sql.shuffle.partitions")), order)
    rows = rows.sortWithinPartitions(*dict.fromkeys((order, "doc_id", "text"))).select("doc_id", "text")
    map_batches(rows, run, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start``: how many ids all earlier records hold."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))  # a row for each file
    before = F.coalesce(F.sum("held").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("before"))
    return index.join(F.broadcast(starts), "shard").withColumn("start", F.col("before") + F.col("start_in_shard")).drop("before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, in their order within each partition.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of the ids as
    little-endian 32-bit integers, and ``ids`` as those bytes.  Spark reads only
    what is selected; a damaged record raises.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        name, stream = None, None
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found = []
                for file, offset, start in zip(*(part.column(k).to_pylist() for k in range(3))):
                    if file != name:
                        name, stream = file, files.open_input_file(f"{path}/{file}")
                    if stream.tell() != offset:
                        stream.seek(offset)
                    doc_id, ids = read_record(stream)
                    found.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*found), [*[pa.int64()] * 4, pa.binary()])],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return map_batches(
        index.select("file", "offset", "start"), run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def token_records(docs: DataFrame, tokenizer: bytes, folder: str | None = None, order: str = "doc_id") -> DataFrame:
    """Write ``docs`` as records below ``folder``, in the order of a column, and read them all back, without their ids.

    The folder must be new; by default one is made in the session's shared
    checkpoint folder.  Repeated rows are written each.  An empty table gives no
    rows.
    """
    folder = folder or scratch_path(docs.sparkSession, "token-records")
    write_records(docs, folder, tokenizer, order=order)
    return read_records(read_index(docs.sparkSession, folder), folder).drop("ids")
