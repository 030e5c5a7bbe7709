"""Token ids in length-delimited binary files with a separate offset index.

A file is a run of records without a header.  Each record is framed as

    length of the data      8 bytes, little-endian
    checksum of the length  4 bytes
    data
    checksum of the data    4 bytes

with the document's id, the bytes per token id (two if all fit) and the ids as
data.  Checksums are CRC-32,
rotated and shifted by a constant: a checksum stored inside checksummed data
would else often check itself.  The index is a Parquet table with the file and
offset of every record, so that readers can fetch records in any order.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import packing
from dugout.llm.storage import settle
from dugout.session import ship_package

FILE_BYTES = 256 << 20
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 8 << 20
MASK = 0xA282EAD8

INDEX = "file string, offset long, length long"
_HEAD, _SUM, _ID = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?qB")


class DamagedRecord(ValueError):
    """A length or checksum in a file doesn't match."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def pack(doc_id: int | None, ids: bytes) -> bytes:
    """The framed record of a document and its ids (little-endian unsigned 32-bit)."""
    numbers = np.frombuffer(ids, "<u4")
    width = 2 if numbers.max(initial=0) < 1 << 16 else 4
    return frame(_ID.pack(doc_id is not None, doc_id or 0, width) + numbers.astype(f"<u{width}").tobytes())


def unpack(record: memoryview) -> tuple[bool, int, bytes]:
    """Whether the record has an id, the id, and the token ids as 32-bit numbers."""
    data = unframe(record)
    known, doc_id, width = _ID.unpack(data[:_ID.size])
    return known, doc_id, np.frombuffer(data[_ID.size:], f"<u{width}").astype("<u4").tobytes()


def frame(data: bytes) -> bytes:
    head = _HEAD.pack(len(data))
    return b"".join((head, _SUM.pack(masked_checksum(head)), data, _SUM.pack(masked_checksum(data))))


def unframe(record: memoryview) -> memoryview:
    """The data of one framed record; raises :class:`DamagedRecord` if any byte of it changed."""
    head, data = record[:8], record[12:-4]
    if (len(record) < 16 or _HEAD.unpack(head)[0] != len(data)
            or _SUM.unpack(record[8:12])[0] != masked_checksum(head)
            or _SUM.unpack(record[-4:])[0] != masked_checksum(data)):
        raise DamagedRecord(f"record of {len(record)} bytes")
    return data


def _write(folder: str, tokenizer_path: str, vocabulary, end: bytes):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = packing.encoder(tokenizer_path, vocabulary)
        filesystem, base = fs.FileSystem.from_uri(folder)
        file, name, offset, nth = None, "", 0, 0
        with ExitStack() as opened:
            for batch in batches:
                rows = []
                for part, known, doc, text in batch[["part", "known", "doc", "text"]].itertuples(index=False):
                    if file is None or offset >= FILE_BYTES:
                        opened.close()
                        # A repeated task writes under another name; the index lists the files of finished ones.
                        name, offset, nth = f"{part:06d}-{nth:04d}-{uuid.uuid4().hex[:12]}.records", 0, nth + 1
                        file = opened.enter_context(filesystem.open_output_stream(posixpath.join(base, name)))
                    record = pack(doc if known else None, words.text_ids(text) + end)
                    file.write(record)
                    rows.append((name, offset, len(record)))
                    offset += len(record)
                yield pd.DataFrame(rows, columns=["file", "offset", "length"])
    return write


def write_records(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode every document, close it with ``end_id``, write records in ascending ``doc_id`` order.

    Files go to ``folder``, which all executors must reach, the index to ``folder/index``; returns the index:
    ``file`` (in ``doc_id`` order by name), ``offset`` and ``length``.  A NULL or empty text is its end id alone.  A NULL id comes first and is read back as NULL; repeated rows are written as often
    as they occur.
    """
    spark = documents.sparkSession
    ship_package(spark)
    filesystem, base = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(base)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    number = F.col("doc_id").cast("long")
    ordered = documents.select(number.isNotNull().alias("known"), F.coalesce(number, F.lit(0)).alias("doc"),
                               F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
                                   "known", "doc").sortWithinPartitions("known", "doc")
    index = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(
        _write(folder, tokenizer_path, vocabulary, np.array([end_id], "<u4").tobytes()), INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _read(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets, lengths = batch["file"].tolist(), batch["offset"].tolist(), batch["length"].tolist()
            at = 0
            while at < len(batch):
                end, size = at + 1, lengths[at]
                while (end < len(batch) and files[end] == files[at] and offsets[end] == offsets[end - 1] + lengths[end - 1]
                       and size + lengths[end] <= FETCH_BYTES):
                    size += lengths[end]
                    end += 1
                with filesystem.open_input_file(posixpath.join(base, files[at])) as file:
                    fetched = memoryview(file.read_at(size, offsets[at]))
                begins = [offsets[i] - offsets[at] for i in range(at, end)]
                rows = [unpack(fetched[b:b + n]) for b, n in zip(begins, lengths[at:end])]
                yield batch.iloc[at:end][["file", "offset"]].assign(
                    known=[r[0] for r in rows], doc=[r[1] for r in rows], ids=[r[2] for r in rows])
                at = end
    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, in its order: ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and place.

    Any part of the index will do, in any order; each record is checked.
    """
    ship_package(index.sparkSession)
    found = index.mapInPandas(_read(folder), "file string, offset long, known boolean, doc long, ids binary")
    return found.select(F.when(F.col("known"), F.col("doc")).alias("doc_id"), "ids", "file", "offset")


def summarise(records: DataFrame) -> DataFrame:
    """Per record: ``doc_id``, ``start`` (ids of all records before it), ``n_tokens`` and ``ids_crc32``, their checksum.

    Ids are added up within each file, whose size is bounded, and then from file to file by one sum each.
    """
    sizes = settle(records.select("doc_id", "file", "offset", F.expr("length(ids) div 4").alias("n_tokens"),
                                  F.crc32("ids").alias("ids_crc32")), "record-sizes")
    earlier = (Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("offset").rowsBetween(*earlier))
    return (sizes.withColumn("inside", F.coalesce(inside, F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
