"""Token ids of a corpus as flat binary files for training, and a reader that maps them.

Every part of the corpus is three files without headers, little-endian:

- ``<part>.ids``: token ids of all its documents, one after another, as unsigned integers of two
  bytes, or four where the vocabulary needs them;
- ``<part>.offsets``: where each document starts in the part, and where the last one ends, as
  unsigned 64-bit integers;
- ``<part>.docs``: document ids as signed 64-bit integers.

A manifest table names the parts in order of document id. Prefix sums over their lengths give the
place of each part's first token in the whole corpus. A task that is repeated after a lost executor
writes files of new names, and only those that the manifest names count.
"""

import os
import struct

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.byte_bpe import byte_characters
from fareflow.llm.columns import Cache, read
from fareflow.llm.components import stored
from fareflow.session import new_work_dir

# Words, and pieces between spaces, remembered per task.
CACHED_WORDS = 500_000
# Token ids in one batch of the reader, except for longer documents.
BATCH_IDS = 1 << 20
# Stands for a missing document id.
NO_ID = -(1 << 63)


class WordEncoder:
    """Ids by a ``tokenizers`` file that lowers case, drops white space and merges within words.

    Such an encoding of a text is that of its pieces between spaces, so each piece is encoded once.
    Words of plain Latin letters go straight to the library's merge model; pieces with any other
    character, or with a special string, go through its whole chain of steps.
    """

    def __init__(self, definition: str):
        import json

        import regex
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.library = Tokenizer.from_str(definition)
        self.merge = self.library.model.tokenize
        spec = json.loads(definition)
        self.split = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.odd = regex.compile("|".join(["[^\\t\\n\\r -~\\xa1-\\xac\\xae-\\u024f]"] + [
            regex.escape(t["content"]) for t in spec["added_tokens"]])).search
        self.type = id_type(self.library.get_vocab_size())
        self.words = Cache(self._word, CACHED_WORDS)
        self.pieces = Cache(self._piece, CACHED_WORDS)
        self.shown = byte_characters()

    def _pack(self, ids) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.type == '<u2' else 'I'}", *ids)

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.shown)
        return self._pack([t.id for t in self.merge(word)])

    def _piece(self, piece: str) -> bytes:
        mark = piece[-1:] if piece[-1:] in ".,;:!?" else ""
        word = (piece[:-1] if mark else piece).lower()
        if word.isalpha() and (word.isascii() or max(word) < "ɐ"):
            return self.words[word] + (self.words[mark] if mark else b"")
        if self.odd(piece):
            return self._pack(self.library.encode(piece, add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, self.split(piece.lower())))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))


def id_type(vocabulary: int) -> str:
    """Numpy type of the ids of a vocabulary of this size."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _writer(folder: str, definition: str, end: int):
    def write(batches):
        import uuid
        from contextlib import ExitStack

        import numpy as np
        import pyarrow as pa
        from pyarrow.fs import FileSystem
        from pyspark import TaskContext
        number = TaskContext.get().partitionId()
        system, root = FileSystem.from_uri(folder)
        name = f"{number:06d}-{uuid.uuid4().hex}"
        documents = tokens = 0
        with ExitStack() as opened:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if not documents:
                    encoder = WordEncoder(definition)
                    last, width = np.array([end], encoder.type).tobytes(), int(encoder.type[-1])
                    ids, offsets, docs = (opened.enter_context(system.open_output_stream(
                        f"{root}/{name}.{kind}")) for kind in ("ids", "offsets", "docs"))
                    offsets.write(bytes(8))
                starts = np.empty(batch.num_rows, "<u8")
                for i, text in enumerate(batch.column(1)):
                    encoded = encoder.encode(text.as_py() or "") + last
                    ids.write(encoded)
                    tokens += len(encoded) // width
                    starts[i] = tokens
                offsets.write(starts.tobytes())
                docs.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents += batch.num_rows
        if documents:
            yield pa.RecordBatch.from_pydict(
                {"part": [number], "name": [name], "id_bytes": [width], "n_documents": [documents],
                 "n_tokens": [tokens]},
                schema=pa.schema({"part": pa.int32(), "name": pa.string(), "id_bytes": pa.int32(),
                                  "n_documents": pa.int64(), "n_tokens": pa.int64()}))
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int,
                      text: str = "text") -> DataFrame:
    """Write ``docs`` to ``folder`` in ascending order of ``doc_id`` and return the manifest: part,
    name, id_bytes, n_documents, n_tokens and first_token (ids of all parts before it).

    ``end`` is the id that closes every document. ``folder`` must be shared by all executors.
    Null texts count as empty and hold the closing id alone. Documents without an id come first;
    repeated ids are kept, in the order of their texts. Other columns are ignored, and an empty
    table gives an empty manifest. ``tokenizer`` is a definition file that the driver can read.
    """
    from pyarrow.fs import FileSystem
    with open(tokenizer, encoding="utf-8") as lines:
        definition = lines.read()
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    parts = stored(ordered.mapInArrow(
        _writer(folder, definition, end),
        "part int, name string, id_bytes int, n_documents long, n_tokens long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _reader(folder: str):
    def documents(batches):
        import numpy as np
        import pyarrow as pa
        from pyarrow.fs import FileSystem, LocalFileSystem
        system, root = FileSystem.from_uri(folder)
        opener = pa.memory_map if isinstance(system, LocalFileSystem) else system.open_input_file
        for batch in batches:
            for name, width, first in zip(*(c.to_pylist() for c in batch.columns)):
                with opener(f"{root}/{name}.offsets") as f:
                    offsets = np.frombuffer(f.read_buffer(), "<u8").astype(np.int64)
                with opener(f"{root}/{name}.docs") as f:
                    docs = np.frombuffer(f.read_buffer(), "<i8")
                with opener(f"{root}/{name}.ids") as f:
                    at = 0
                    while at < len(docs):
                        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_IDS)) - 1)
                        size = int(offsets[to] - offsets[at])
                        ids = np.frombuffer(f.read_buffer(size * width), f"<u{width}").astype("<u4")
                        bounds = ((offsets[at:to + 1] - offsets[at]) * 4).astype(np.int64)
                        values = pa.Array.from_buffers(pa.large_binary(), to - at, [
                            None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs[at:to], mask=docs[at:to] == NO_ID),
                             pa.array(offsets[at:to] + first), values.cast(pa.binary())],
                            names=["doc_id", "start", "ids"])
                        at = to
    return documents


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that ``manifest`` names: the place of
    its first token in the corpus, and its ids as little-endian unsigned 32-bit integers. Parts
    are mapped into memory where the folder is a mounted one, and read in ranges elsewhere."""
    tasks = max(1, manifest.count())
    return (manifest.select("name", "id_bytes", "first_token").repartition(tasks)
            .mapInArrow(_reader(folder), "doc_id long, start long, ids binary"))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str = None,
                    end: int = 2) -> DataFrame:
    """Write all documents as token files and describe each as read back from them."""
    folder = new_work_dir(spark, "token-files")
    definition = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read(spark, data_dir, "documents"), folder, definition, end)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
