"""Token ids of documents in compressed, checksummed binary files.

A file is a sequence of blocks. A block holds whole documents and is coded on its
own by the context-mixing range coder, so one damaged block costs no other:

    4 bytes   magic "TKB1"
    24 bytes  documents, ids, vocabulary, bytes of the document table, bytes of
              the lane table, bytes of the code (unsigned 32-bit, little-endian)
    4 bytes   CRC-32 of all that follows
    tables    deflated document ids (64-bit) and lengths (32-bit); words per lane (32-bit)
    code      16-bit words
"""

from __future__ import annotations

import codecs
import os
import re
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import range_coder
from tallyframe.llm.binary_files import read_binary, write_binary
from tallyframe.llm.text import shuffle_partitions, stored

MAGIC = b"TKB1"
HEADER = struct.Struct("<4s7I")
BLOCK_IDS = 1 << 20  # a block is closed once it holds this many ids
MEMO_WORDS = 300_000  # words whose ids a worker remembers at a time, about 60 MB
# Latin and Cyrillic letters that stay single letters when normalised and lower-cased.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0400-\u0481]+")
# Byte-level models write a byte as the Latin-1 character of its number if that can
# be seen, and the others in ascending order as the characters from 256 on.
UNSEEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = "".join(chr(256 + UNSEEN_BYTES.index(byte) if byte in UNSEEN_BYTES else byte) for byte in range(256))


class WordTokenizer:
    """Encodes texts with a lower-casing byte-level BPE tokenizer whose words are runs of letters.

    Arrow cuts the texts at spaces, and each distinct word of a batch is looked up
    once. A stem, the word without ASCII punctuation at its end, is encoded only
    once as long as it is remembered. Only plain letters are parted from punctuation:
    others may leave a mark when they are normalised, which belongs to what follows.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; there must be no nulls."""
        for space in "\n\t":
            texts = pc.replace_substring(texts, space, " ")
        # Lower case could make a special token such as <|name|> of other text.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        known = self.known.get
        found = [known(word) or self._ids_of(word) for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        # All ids of the distinct words lie in one pool; each word of the texts copies its own from there.
        sizes = np.array([len(ids) for ids in found], dtype=np.int64) // 4
        pool = np.frombuffer(b"".join(found), "<i4")
        word = words.indices.to_numpy()
        count = sizes[word]
        ends = np.cumsum(count)
        shift = (np.cumsum(sizes) - sizes)[word] - (ends - count)
        ids = pool[np.repeat(shift, count) + np.arange(count.sum())]
        cuts = np.concatenate(([0], ends))[split.offsets.to_numpy()]
        return np.split(ids, cuts[1:-1])

    def _ids_of(self, word: str) -> bytes:
        """The ids of a word as little-endian 32-bit integers."""
        ids = self.known.get(word)
        if ids is not None:
            return ids
        stem = word.rstrip(string.punctuation)
        if len(stem) == len(word) or not PLAIN_WORD.fullmatch(stem[-1:]) or "<|" in word:
            return self._learn(word)
        ids = self.known.get(stem)
        return (self._learn(stem) if ids is None else ids) + self._ids_of(word[len(stem) :])

    def _learn(self, part: str) -> bytes:
        """Encode a part that isn't known yet. Plain letters go straight to the model, which is several times faster."""
        ascii_only = part.isascii()
        if part.isalpha() if ascii_only else PLAIN_WORD.fullmatch(part):
            letters = part.lower()
            if not ascii_only:
                letters = codecs.charmap_decode(letters.encode(), "strict", BYTE_LETTERS)[0]
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        if len(self.known) >= MEMO_WORDS:
            self.known = {}
        self.known[part] = found = struct.pack(f"<{len(ids)}i", *ids)
        return found


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept from one task to the next with the words it knows."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def pack_block(doc_ids: list[int], documents: list[np.ndarray], vocabulary: int) -> bytes:
    """One block of whole documents."""
    ids = np.concatenate(documents)
    words, lane_words = range_coder.encode(ids, vocabulary)
    sizes = np.array([len(document) for document in documents], dtype="<u4")
    table = zlib.compress(np.array(doc_ids, dtype="<i8").tobytes() + sizes.tobytes())
    lanes = lane_words.astype("<u4").tobytes()
    code = words.astype("<u2").tobytes()
    body = table + lanes + code
    sizes = (len(documents), len(ids), vocabulary, len(table), len(lanes), len(code))
    return HEADER.pack(MAGIC, *sizes, zlib.crc32(body)) + body


def unpack_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each block of a file."""
    at = 0
    while at < len(content):
        magic, docs, count, vocabulary, table_size, lane_size, code_size, checksum = HEADER.unpack_from(content, at)
        body = content[at + HEADER.size : at + HEADER.size + table_size + lane_size + code_size]
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"damaged token block at byte {at}")
        table = zlib.decompress(body[:table_size])
        lanes = np.frombuffer(body, "<u4", lane_size // 4, table_size).astype(np.int64)
        code = np.frombuffer(body, "<u2", code_size // 2, table_size + lane_size)
        ids = range_coder.decode(code, lanes, count, vocabulary)
        yield np.frombuffer(table, "<i8", docs), np.frombuffer(table, "<u4", docs, 8 * docs).astype(np.int64), ids
        at += HEADER.size + len(body) + 1  # a line feed ends each block


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id``, and write the ids in ascending order of the document ids.

    Null and empty texts are the end id alone. Rows that share an id follow one
    another in no fixed order; other columns are ignored. ``tokenizer_path`` must
    exist on every worker.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        doc_ids, documents, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).fill_null(""))):
                    doc_ids.append(doc_id)
                    documents.append(np.append(ids, np.int32(end_id)))
                    held += len(ids) + 1
                    if held >= BLOCK_IDS:
                        yield _one_binary(pack_block(doc_ids, documents, tokenizer.vocabulary))
                        doc_ids, documents, held = [], [], 0
        if documents:
            yield _one_binary(pack_block(doc_ids, documents, tokenizer.vocabulary))
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(shuffle_partitions(docs), "id").sortWithinPartitions("id")
    write_binary(rows.mapInArrow(blocks, "block binary"), F.col("block"), path)


def _one_binary(content: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([content], pa.binary())], names=["block"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of token files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if
    asked for, ``ids``. A damaged block fails the read.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, (doc_ids, sizes, ids) in enumerate(unpack_blocks(content.as_py())):
                    yield rows(name, number, doc_ids, sizes, ids.astype("<u4"))

    def rows(name: str, number: int, doc_ids, sizes, ids) -> pa.RecordBatch:
        ends = np.cumsum(sizes)
        sums = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends, sizes)]
        columns = [
            pa.array([name] * len(sizes)), pa.array([number] * len(sizes), pa.int32()), pa.array(doc_ids),
            pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
        ]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32))))
        return pa.record_batch(columns, names=names)

    names = ["file", "block", "doc_id", "offset", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "file string, block int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    found = stored(read_binary(spark, path).mapInArrow(documents, schema), "token_documents")
    blocks = found.groupBy("file", "block").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("ids_in_block"))
    before = Window.orderBy("first", "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("ids_in_block").over(before), F.lit(0)).alias("block_start"))
    start = (F.col("block_start") + F.col("offset")).alias("start")
    return found.join(blocks, ["file", "block"]).select("doc_id", start, *names[4:])
