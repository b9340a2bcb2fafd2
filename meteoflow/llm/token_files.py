"""Token ids in seekable zstandard files.

Every document is encoded to ids, ended by a fixed id, and compressed to a zstandard frame of
its own. The frames of a file stand in ascending order of document ids; an index of those ids
and the seek table of the public seekable format follow them, both in frames that plain
decompressors skip. So any zstandard tool turns a file into the little-endian 32-bit ids of all
its documents, while ``read`` fetches and decompresses only the frames it is asked for and
compares each with its checksum.

Texts are encoded where they are read, and only compressed frames are shuffled into order. A
table beside the files lists them. It is written last and names the files of successful tasks
only, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ..session import materialize
from .common import body

SKIPPED = 0x184D2A50  # skippable frames start with this or one of the next 15 numbers
SEEK_TABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 1 << 7
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"
WORDS = 500_000
# Blanks in a row or at the end don't tell where a token begins.
UNSURE = re.compile(r" (?:\s|$)")
BATCH_BYTES = 32_000_000
# Characters encoded at a time. Their words and encodings take many times the text's own memory.
SLICE_CHARS = 1_000_000


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer: str, end: int):
        self.tokenizer, self.end, self.known = tokenizer, struct.pack("<I", end), {}
        rules = json.loads(tokenizer)
        # These tokenizers always begin a new token at a blank before a visible character.
        self.by_word = (rules["normalizer"] is None and rules["pre_tokenizer"]["type"] == "ByteLevel"
                        and rules["pre_tokenizer"]["use_regex"] and not rules["pre_tokenizer"]["add_prefix_space"])

    def __reduce__(self):
        return Encoder, (self.tokenizer, *struct.unpack("<I", self.end))

    @cached_property
    def loaded(self) -> Tokenizer:
        # Spark already runs a task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.loaded.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each whole text and the end id. Words are encoded once and remembered, the
        first of a text with a blank behind it, since none stands before it."""
        split = []
        for text in texts:
            if not self.by_word or UNSURE.search(text):
                split.append(None)
            else:
                words = text.split(" ")
                words[0] += " "
                split.append(words)
        if len(self.known) > WORDS:
            self.known.clear()
        new = list(set().union(*filter(None, split)).difference(self.known))
        self.known.update(zip(new, self.encode([w[:-1] if w[-1] == " " else " " + w for w in new])))
        return [b"".join([*(self.encode([text]) if words is None else map(self.known.__getitem__, words)), self.end])
                for text, words in zip(texts, split)]


def slices(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in order, in runs of at most ``SLICE_CHARS`` characters or of one longer text."""
    ends, start = texts.str.len().cumsum().to_numpy(), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARS, "right")))
        yield texts.iloc[start:end]
        start = end


def packed(encoder: Encoder, texts: pd.Series) -> pd.DataFrame:
    """The compressed frame of each text's ids, with their length and checksum."""
    pack = zstandard.ZstdCompressor(level=3).compress
    rows = [(pack(ids), len(ids), xxh64_intdigest(ids) & 0xFFFFFFFF)
            for part in slices(texts) for ids in encoder.ids(part)]
    return pd.DataFrame(rows, columns=["frame", "plain", "checksum"])


def _frames(sent):
    def frames(texts: pd.Series) -> pd.DataFrame:
        return packed(sent.value, texts)

    return F.pandas_udf(frames, "frame binary, plain long, checksum long")


def _skipped(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file of all rows of a task, and its row in the list of files."""
        batches = (b for b in batches if len(b))
        if (first := next(batches, None)) is None:
            return
        system, place = FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        name, ids, entries = f"{uuid.uuid4().hex}.zst", [], []
        with system.open_output_stream(f"{place}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                ids.append(batch.column("doc_id"))
                own = np.empty(len(batch), ENTRY)
                own["plain"], own["checksum"] = batch.column("plain"), batch.column("checksum")
                for k, frame in enumerate(batch.column("frame")):
                    own["packed"][k] = out.write(frame.as_buffer())
                entries.append(own)
            index = pa.record_batch([pa.concat_arrays(ids)], ["doc_id"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_batch(index)
            index_frame = _skipped(SKIPPED, sink.getvalue().to_pybytes())
            out.write(index_frame)
            table = np.concatenate([*entries, np.array([(len(index_frame), 0, 0)], ENTRY)])
            out.write(_skipped(SEEK_TABLE, table.tobytes() + struct.pack(FOOTER, len(table), HAS_CHECKSUMS, SEEKABLE)))
        column = index.column(0)
        yield pa.RecordBatch.from_pydict({
            "file": [name], "first": column[:1], "last": column[-1:], "documents": [len(column)],
            "tokens": [int(table["plain"].sum(dtype=np.int64)) // 4]})

    return write


def write(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids to files in ``folder``, a path or URI that
    the tasks can write to.

    ``tokenizer`` is the JSON text of a tokenizer. Missing and empty texts have the end id alone.
    Documents without an id come first; rows that repeat an id stay beside each other. Other
    columns of ``docs`` are ignored. An empty table gives a list without files.
    """
    spark = docs.sparkSession
    encoded = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        _frames(spark.sparkContext.broadcast(Encoder(tokenizer, end)))(body(text_col)).alias("ids"))
        .select("doc_id", "ids.*"), "frames")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
     .mapInArrow(_writer(folder), f"file string, first {kind}, last {kind}, documents long, tokens long")
     .write.parquet(f"{folder}/files"))


def seek_table(file: pa.NativeFile) -> np.ndarray:
    """The entries of all frames before the seek table."""
    end = file.size() - struct.calcsize(FOOTER)
    count, flags, magic = struct.unpack(FOOTER, file.read_at(struct.calcsize(FOOTER), end))
    if magic != SEEKABLE or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable file with checksums")
    length = count * ENTRY.itemsize
    return np.frombuffer(file.read_at(length, end - length), ENTRY)


def documents_of(file: pa.NativeFile, wanted: pa.Array | None = None) -> Iterator[tuple]:
    """(doc_id, tokens before it in the file, ids) of the ``wanted`` documents of a file, or of
    all of them."""
    table = seek_table(file)
    ends = np.cumsum(table["packed"], dtype=np.int64)
    before = np.cumsum(table["plain"], dtype=np.int64) // 4
    index = pa.ipc.open_stream(file.read_at(int(table["packed"][-1]) - 8, int(ends[-2] if len(ends) > 1 else 0) + 8))
    ids = index.read_all().column("doc_id").combine_chunks()
    chosen = range(len(ids)) if wanted is None else np.flatnonzero(pa.compute.is_in(ids, wanted.cast(ids.type)))
    unpack = zstandard.ZstdDecompressor().decompress
    for k in chosen:
        size = int(table["packed"][k])
        plain = unpack(file.read_at(size, int(ends[k]) - size))
        if len(plain) != table["plain"][k] or xxh64_intdigest(plain) & 0xFFFFFFFF != table["checksum"][k]:
            raise ValueError(f"damaged frame of document {ids[k]}")
        yield ids[k].as_py(), int(before[k]) - len(plain) // 4, plain


def _reader(folder: str, wanted: Sequence | None):
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = FileSystem.from_uri(folder)
        for batch in batches:
            kind = batch.schema.field("first").type
            names = ["doc_id", "start", "n_tokens", "ids"]
            types = [kind, pa.int64(), pa.int64(), pa.binary()]
            for row in batch.to_pylist():
                with system.open_input_file(f"{place}/{row['file']}") as file:
                    rows, held = [], 0
                    for doc_id, start, ids in documents_of(file, None if wanted is None else pa.array(wanted)):
                        rows.append((doc_id, row["start"] + start, len(ids) // 4, ids))
                        held += len(ids)
                        if held > BATCH_BYTES or len(rows) == 10_000:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return read_files


def read(spark: SparkSession, folder: str, doc_ids: Sequence | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``folder``, or only of ``doc_ids``.

    ``start`` counts the ids of all documents before this one, over all files; ``ids`` holds
    the document's ids as little-endian 32-bit numbers, with the end id. With ``doc_ids``, a
    short list, files and frames without them are not read. A damaged frame fails the job.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row for each file, so a single task can add them up.
    before = Window.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    if doc_ids is not None:
        # A file that begins with documents without an id has no first id.
        held = lambda i: (i <= F.col("last")) & F.coalesce(i >= F.col("first"), F.lit(True))
        files = files.where(F.exists(F.array(*map(F.lit, doc_ids)), held) if doc_ids else F.lit(False))
    kind = files.schema["first"].dataType.simpleString()
    return (files.repartition(max(1, files.count()))
            .mapInArrow(_reader(folder, doc_ids), f"doc_id {kind}, start long, n_tokens long, ids binary"))
