"""Byte-level BPE encoding and decoding with a sentencepiece model built from rank files.

A rank file lists every token's bytes with its merge rank. The model is serialised straight
from it: each token becomes a piece whose bytes are mapped to printable characters and whose
score is its negative rank, with identity normalisation, so sentencepiece merges exactly the
pair of lowest rank first. Texts are cut into pre-tokens by the vocabulary's split pattern and
each pre-token is encoded on its own; decoding maps the ids back to their bytes.
"""

import base64
import os
import re
import struct
import sys
from array import array
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.columns import read, score_columns

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Encoded words kept per task; the cache starts afresh when it is full.
CACHED_WORDS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """One printable character for each byte: visible Latin-1 characters stand for themselves,
    the others take the code points from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model (protobuf wire format) whose piece i + 1 is token i."""
    shown = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score)
                        + _number(3, kind))

    unknown, normal, bpe = 2, 1, 2
    pieces = [piece("<unk>", 0.0, unknown)]
    pieces += [piece("".join(shown[b] for b in token), -float(rank), normal)
               for rank, token in enumerate(tokens)]
    trainer = _number(3, bpe) + _number(4, len(pieces))
    # No dummy prefix, no removal and no escaping of white space.
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class ByteBpe:
    """Encoder and decoder of one vocabulary, for use inside a task."""

    def __init__(self, tokens: list[bytes], model: bytes = None):
        import regex
        import sentencepiece
        self.tokens = tokens
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        # A space followed by a visible character always begins a pre-token.
        self.uneven = re.compile(r" (?!\S)").search
        self.words = re.compile(r" (?=\S)").split
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=model or serialise_model(tokens))
        self.shown = byte_characters()
        self.whole = {token: i for i, token in enumerate(tokens)}
        self.after_space: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, by the split pattern and the merges."""
        split = [self.pieces(t) for t in texts]
        raw = [p.encode() for pieces in split for p in pieces]
        known = [self.whole.get(p) for p in raw]
        merged = iter(self.model.encode(
            [p.decode("latin-1").translate(self.shown) for p, i in zip(raw, known) if i is None],
            out_type=int, num_threads=1))
        ids = iter(known)
        out = []
        for pieces in split:
            row = array("I")
            for i in islice(ids, len(pieces)):
                if i is None:
                    row.extend([x - 1 for x in next(merged)])
                else:
                    row.append(i)
            out.append(row.tobytes() if sys.byteorder == "little" else _swapped(row))
        return out

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.after_space) > CACHED_WORDS:
            self.after_space.clear()
        first, *words = self.words(text) if self.uneven(text) else text.split(" ")
        new = list(set(words).difference(self.after_space))
        ids = self._encode([first, *(" " + w for w in new)])
        self.after_space.update(zip(new, ids[1:]))
        return ids[0] + b"".join(map(self.after_space.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        import numpy as np
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _swapped(row: array) -> bytes:
    row.byteswap()
    return row.tobytes()


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``df`` without its text column, with ``ids`` (binary: little-endian unsigned 32-bit token
    ids) and ``decoded`` (binary: the bytes that the ids stand for).

    ``vocabulary`` is a rank file that the driver can read. Null texts encode like empty ones.
    Rows are handled one by one, so repeated rows give repeated results and an empty table an
    empty one; input columns called like the new ones are replaced. Special strings in a text
    are ordinary text. A task holds one Arrow batch and one text's pre-tokens at a time.
    """
    return _coded(df, vocabulary, text, "ids binary, decoded binary", lambda ids, out: (ids, out))


def token_digests(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """As ``encode_texts`` but with ``n_tokens`` and the SHA-256 digests of ids and decoded
    bytes instead of these themselves."""
    from hashlib import sha256
    return _coded(df, vocabulary, text,
                  "n_tokens long, ids_sha256 string, decoded_sha256 string",
                  lambda ids, out: (len(ids) // 4, sha256(ids).hexdigest(),
                                    sha256(out).hexdigest()))


def _coded(df, vocabulary, text, fields, result):
    tokens = read_ranks(vocabulary)
    model = serialise_model(tokens)

    def setup():
        bpe = ByteBpe(tokens, model)

        def compute(texts):
            rows = []
            for t in texts.to_pylist():
                ids = bpe.encode(t or "")
                rows.append(result(ids, bpe.decode(ids)))
            return list(zip(*rows)) or [[] for _ in fields.split(",")]
        return compute
    return score_columns(df, text, fields, setup)


def byte_bpe_round_trip_job(spark: SparkSession, data_dir: str,
                            tokenizer_dir: str = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read(spark, data_dir, "documents").select("doc_id", "text"),
                         os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
