"""Token ids in flat binary files.

A token dataset is a folder with, for every partition of the documents in
ascending ``doc_id`` order,

* ``ids/NAME.bin``: the ids of its documents one after another, little-endian
  unsigned integers of two bytes if the vocabulary fits, else of four;
* ``ids/NAME.idx``: where each document begins in that file, counted in ids,
  as little-endian unsigned 64-bit integers, with the end of the last one;
* ``documents``: a Parquet table that names each document's file and place;
* ``files``: a Parquet table with each file's base, the number of ids in all
  files before it, from a prefix sum over the partitions.

A document's position in the whole dataset is its file's base plus its own
offset. A file belongs to the dataset only if ``documents`` names it, so the
leftovers of failed or repeated tasks are never read.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelink.llm.words import give_back, prepare_workers, released
from tunelink.session import run_folder

DOCUMENT_SCHEMA = "doc_id BIGINT, partition INT, file STRING, place BIGINT, n_tokens BIGINT"
TOKEN_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
MOST_PIECES = 400_000  # encoded pieces a worker remembers before it forgets the later half
KEPT_PIECES = 100_000  # those it remembers from one task to the next
_encoders: dict[int, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once.

    A byte-level tokenizer never joins a space that follows a visible character
    with what stands before it, so a text's ids are those of the pieces cut
    before such spaces. It never joins a letter with a mark or digit after it
    either, so a piece is cut again behind its first word: words come back far
    more often than words with the marks and line breaks that follow them. New
    words are encoded together, and told apart again by the ids that begin with
    a space.
    """

    SPACES = r"\t-\r\x{1c}-\x{1f}\x{85}\pZ"
    UNEVEN_SPACE = f"(^|[{SPACES}]) | ($|[{SPACES}])"
    PIECE_START = re.compile(r"(?<=\S) (?=\S)")
    LETTERS = r"A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{2af}"  # letters in every version of Unicode
    FIRST_WORD = rf"^(?P<word>[{LETTERS}]+)(?P<rest>|[\x00-@\[-`{{-\x7f](?s:.*))$"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.begins = np.zeros(size, dtype=bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.begins[number] = token.startswith("Ġ")
        # An added token is found wherever it stands, so one that begins with a letter could reach over the end of a word.
        self.cuts_words = not any(t.content[:1].isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.pieces: dict[str, bytes] = {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def _split(self, texts: pa.Array) -> pa.Array:
        """Each text's pieces, without the spaces between them."""
        pieces = pc.split_pattern(texts, " ")
        uneven = pc.match_substring_regex(texts, self.UNEVEN_SPACE)
        if not pc.any(uneven).as_py():
            return pieces
        apart = [self.PIECE_START.split(text) if text is not None else None
                 for text in pc.if_else(uneven, texts, None).to_pylist()]
        return pc.coalesce(pa.array(apart, type=pieces.type), pieces)

    def forget(self, most: int) -> None:
        """Remember only the ``most`` pieces that were met first, as the frequent ones are."""
        if len(self.pieces) > most:
            self.pieces = dict(islice(self.pieces.items(), most))

    def _learn(self, heads: list[str], rests: list[str]) -> None:
        """Encode what is new among ``heads``, which begin with a space, and ``rests``, which follow a letter."""
        if len(self.pieces) > MOST_PIECES:
            self.forget(MOST_PIECES // 2)
        new = set(heads).difference(self.pieces)
        single = [head for head in new if " " in head[1:]]
        plain = list(new.difference(single))
        single += set(rests).difference(self.pieces, single)
        self.pieces.update(zip(single, self._whole(single)))
        if plain:
            data = self._whole(["".join(plain)])[0]
            starts = np.flatnonzero(self.begins[np.frombuffer(data, dtype=self.dtype)])
            edges = [*(starts * self.dtype.itemsize).tolist(), len(data)]
            self.pieces.update((piece, data[edges[i]: edges[i + 1]]) for i, piece in enumerate(plain))

    def _encode_pieces(self, pieces: pa.Array) -> list[bytes]:
        """The ids of distinct pieces that follow a space."""
        heads, rests = pieces, pa.nulls(len(pieces), pieces.type)
        if self.cuts_words:
            cut = pc.extract_regex(pieces, self.FIRST_WORD)
            heads, rests = pc.coalesce(pc.struct_field(cut, "word"), pieces), pc.struct_field(cut, "rest")
        space, nothing = pa.scalar(" ", pieces.type), pa.scalar("", pieces.type)
        heads = pc.binary_join_element_wise(space, heads, nothing).to_numpy(zero_copy_only=False).tolist()
        rests = pc.fill_null(rests, nothing).to_numpy(zero_copy_only=False).tolist()
        self._learn(heads, rests)
        return list(map(add, map(self.pieces.__getitem__, heads), map(self.pieces.__getitem__, rests)))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield the ids of each text as bytes."""
        split = self._split(pa.array(texts, type=pa.large_string()))
        bounds = split.offsets.to_numpy()
        pieces = split.flatten().dictionary_encode()
        firsts = split.flatten().take(pa.array(bounds[:-1])).to_pylist()  # no space before them
        known = self._encode_pieces(pieces.dictionary)
        numbers = pieces.indices.to_numpy().copy()
        numbers[bounds[:-1]] = len(known) + np.arange(len(firsts))
        known += self._whole(firsts)

        ids = np.frombuffer(b"".join(known), dtype=self.dtype)
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        ends = np.concatenate(([0], np.cumsum(sizes[numbers])))
        ids = ids[np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], sizes[numbers])]
        for first, last in pairwise(ends[bounds].tolist()):
            yield ids[first:last].tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` into a token dataset at ``path``, a new folder on shared storage.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty. Every document ends with ``end_id``, so an empty one has one id.
    Rows with equal ids follow each other in the order of their texts' hashes;
    null ids come first.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = spark.sparkContext.broadcast(source.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write_partition(batches, path, tokenizer.value, end_id)

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    ordered.mapInArrow(encoded, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents")
    files = spark.read.parquet(f"{path}/documents").groupBy("partition", "file").agg(F.sum("n_tokens").alias("n_ids"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    (files.select("file", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
     .write.parquet(f"{path}/files"))


def _write_partition(batches: Iterator[pa.RecordBatch], path: str, tokenizer_json: str,
                     end_id: int) -> Iterator[pa.RecordBatch]:
    key = hash(tokenizer_json)
    encoder = _encoders.get(key) or _encoders.setdefault(key, PieceEncoder(tokenizer_json))
    context = TaskContext.get()
    partition, name = context.partitionId(), f"{context.partitionId():06d}-{context.taskAttemptId()}"
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(f"{folder}/ids")
    end, width = np.array([end_id], dtype=encoder.dtype).tobytes(), encoder.dtype.itemsize
    place = offset = 0
    with store.open_output_stream(f"{folder}/ids/{name}.bin") as ids, \
            store.open_output_stream(f"{folder}/ids/{name}.idx") as index:
        for batch in released(batches):
            for some in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                lengths = []
                for data in encoder.encode(some["text"].to_pylist()):
                    ids.write(data + end)
                    lengths.append(len(data) // width + 1)
                starts = offset + np.concatenate(([0], np.cumsum(lengths))).astype("<u8")
                index.write(starts[:-1].tobytes())
                yield pa.record_batch([some["doc_id"], pa.array(np.full(len(some), partition, dtype=np.int32)),
                                       pa.array([name] * len(some)), pa.array(np.arange(place, place + len(some))),
                                       pa.array(np.array(lengths, dtype=np.int64))],
                                      names=["doc_id", "partition", "file", "place", "n_tokens"])
                place, offset = place + len(some), int(starts[-1])
        index.write(np.array([offset], dtype="<u8").tobytes())
    encoder.forget(KEPT_PIECES)
    give_back()


def read_tokens(spark: SparkSession, path: str, vocabulary_size: int) -> DataFrame:
    """Read a token dataset back: one row per document with its place in the dataset and its ids' checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers. Offsets and
    ids are both taken from the binary files, which are memory-mapped where
    the storage allows it.
    """
    prepare_workers(spark)
    dtype = "<u2" if vocabulary_size <= 1 << 16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _read_documents(batches, path, np.dtype(dtype))

    documents = spark.read.parquet(f"{path}/documents").select("doc_id", "file", "place")
    return (documents.join(spark.read.parquet(f"{path}/files").select("file", "base"), "file")
            .mapInArrow(read, TOKEN_SCHEMA))


def _read_documents(batches: Iterator[pa.RecordBatch], path: str, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    store, folder = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    opened, files = None, ()
    for batch in released(batches):
        starts, lengths, sums = [], [], []
        for name, place, base in zip(*(batch[c].to_pylist() for c in ("file", "place", "base"))):
            if name != opened:
                for file in files:
                    file.close()
                files = [pa.memory_map(f"{folder}/ids/{name}{end}") if local
                         else store.open_input_file(f"{folder}/ids/{name}{end}") for end in (".idx", ".bin")]
                opened = name
            start, end = np.frombuffer(files[0].read_at(16, place * 8), dtype="<u8").tolist()
            ids = np.frombuffer(files[1].read_at((end - start) * dtype.itemsize, start * dtype.itemsize), dtype=dtype)
            starts.append(base + start)
            lengths.append(len(ids))
            sums.append(zlib.crc32(ids.astype("<u4")))
        yield pa.record_batch([batch["doc_id"], *(pa.array(x, type=pa.int64()) for x in (starts, lengths, sums))],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenize_documents(docs: DataFrame, tokenizer_file: str, path: str | None = None, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as a token dataset, by default in a new folder of this run, and read it back."""
    spark = docs.sparkSession
    path = path or run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer_file, end_id)
    return read_tokens(spark, path, _vocabulary_size(tokenizer_file))


def _vocabulary_size(tokenizer_file: str) -> int:
    with open(tokenizer_file, encoding="utf-8") as source:
        model = json.load(source)
    return len({*model["model"]["vocab"].values(), *(token["id"] for token in model["added_tokens"])})
