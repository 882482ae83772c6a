"""Token ids of documents in binary files that give any token without decoding the others.

Documents are range-partitioned and sorted by doc_id; each task encodes its
range and writes it to files of its own.  A file holds a table of its
documents and the ids as directly addressable codes (``codes``):

``TOK1``, the number of documents (8 bytes), the doc_ids (8 bytes each), where
each document ends among the file's ids (8 bytes each), then the codes.

The list of files, with the first doc_id and the number of ids of each, is the
result of the write.  Only listed files count, so a task that runs twice, or is
lost half-way, leaves nothing that a reader would see.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartflow.llm.codes import Codes, encode
from cartflow.llm.storage import stored

MAGIC = b"TOK1"
# Words whose ids one Python worker remembers.
REMEMBERED_WORDS = 1_000_000
CHARACTERS_AT_ONCE = 8_000_000


class WordIds:
    """Ids of texts, put together from the ids of their words.

    For a tokenizer that drops white space and never joins a letter with a
    following stop or comma, a text can be cut at all these places, and its
    ids are those of its words in turn.  Words stay as they are written: case
    decides about special tokens and about letters with combining marks.
    Arrow finds the different words of a batch; new ones are encoded
    together, each once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and where each text ends among them; null has none."""
        cut = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z])([.,])|\n", r"\1 \2")
        split = pc.split_pattern(cut, " ")
        words = split.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary.to_pylist())
        lengths = np.array([len(x) // 4 for x in ids], dtype=np.int32)
        starts = np.cumsum(lengths) - lengths
        place = words.indices.to_numpy()
        ends = np.cumsum(lengths[place], dtype=np.int64)
        # The k-th id of a word stands k places after the word's first one, here and in the list of different words.
        taken = np.repeat(starts[place] - (ends - lengths[place]), lengths[place]) + np.arange(ends[-1] if len(ends) else 0)
        flat = np.frombuffer(b"".join(ids), dtype="<u4")[taken]
        return flat, np.concatenate([[0], ends])[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]

    def _of_words(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, [array("I", e.ids).tobytes() for e in encoded]))
        return [self.known[w] for w in words]


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of a batch that hold a few million characters each, or one longer text."""
    start, size = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size + n > CHARACTERS_AT_ONCE and i > start:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_json: str, end_id: int, tokens_per_file: int = 1 << 24
) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text) to ``folder`` and return the list of files.

    The ids of a document are those of its whole text (none for null or empty)
    and then ``end_id``.  The list has path, first_doc_id, documents, tokens.
    A file is closed once it holds ``tokens_per_file`` ids.  Repeated doc_ids
    stay side by side; rows with a null doc_id are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        words = WordIds(Tokenizer.from_str(tokenizer_json))
        target, top = _filesystem(folder)
        target.create_dir(top, recursive=True)
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        tokens: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            doc_ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
            path = f"{top}/{doc_ids[0]}-{uuid.uuid4().hex}.tokens"
            with target.open_output_stream(path) as out:
                out.write(MAGIC + struct.pack("<Q", len(doc_ids)) + doc_ids.astype("<i8").tobytes() + ends.astype("<u8").tobytes())
                out.write(encode(np.concatenate(tokens)))
            ids.clear(), sizes.clear(), tokens.clear()
            listed = [[f"{folder}/{path.rpartition('/')[2]}"], [int(doc_ids[0])], [len(doc_ids)], [int(ends[-1])]]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in listed], ["path", "first_doc_id", "documents", "tokens"])

        for batch in batches:
            for start, stop in _runs(batch.column(1)):
                found, ends = words.of(batch.column(1).slice(start, stop - start))
                ids.append(batch.column(0).slice(start, stop - start).to_numpy())
                sizes.append(np.diff(ends, prepend=0) + 1)
                tokens.append(np.insert(found, ends, end_id))
                if sum(map(len, tokens)) >= tokens_per_file:
                    yield close()
        if ids:
            yield close()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_doc_id long, documents long, tokens long"))


class TokenFile:
    """One file: its documents, and the ids of each."""

    def __init__(self, path: str):
        source, name = _filesystem(path)
        with source.open_input_file(name) as file:
            data = file.read_buffer()
        if bytes(data[:4]) != MAGIC:
            raise ValueError(f"not a token file: {path}")
        (count,) = struct.unpack("<Q", data[4:12])
        self.doc_ids = np.frombuffer(data, "<i8", count, 12)
        self.ends = np.frombuffer(data, "<u8", count, 12 + 8 * count).astype(np.int64)
        self.codes = Codes(memoryview(data)[12 + 16 * count :])

    def token(self, document: int, place: int) -> int:
        """The id at ``place`` of the file's ``document``, both counted from 0."""
        start = int(self.ends[document - 1]) if document else 0
        if not 0 <= place < self.ends[document] - start:
            raise IndexError(place)
        return self.codes[start + place]


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files of a list.

    ``start`` counts the ids of all documents before it, over all files in
    the order of their doc_ids; ``ids_crc32`` covers its ids as little-endian
    unsigned 32-bit integers.  An empty list gives an empty table.
    """
    # One row per file of many million ids: the only part that is ordered as a whole.
    earlier = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    placed = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                file = TokenFile(path)
                ids, first = file.codes.all().astype("<u4", copy=False), np.concatenate([[0], file.ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first, file.ends)]
                yield pd.DataFrame(
                    {"doc_id": file.doc_ids, "start": start + first, "n_tokens": file.ends - first, "ids_crc32": sums}
                )

    return placed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
