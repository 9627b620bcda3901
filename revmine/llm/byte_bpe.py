"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, so it has exactly
one last token. :class:`PrefixEncoder` stores that token for each prefix: the
token ending there that BPE would keep apart from the last token of the prefix
before it. The encoding of any prefix then follows the last tokens backwards.
Appending bytes only adds prefixes, and after an edit all prefixes before it
stay valid, so only what follows is encoded again.

Whether two neighbouring tokens stay apart is decided from the merges that made
them: some merge across their border would have to come before the merges that
used up the pieces it needs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, read_documents, steps, utf8
from revmine.llm.vocabulary import tokenizer_path
from revmine.llm.wordcodec import WordCodec

#: How the vocabularies split a text before merging; white space as Unicode defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
NEVER = 1 << 60


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file: base64 and a number on each line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line)}


class Merges:
    """The merges of a vocabulary, and which pairs of tokens BPE leaves side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves = {token: self._halves(token) for token in ranks if len(token) > 1}
        self.made = {token for token in ranks if len(token) == 1 or self.halves[token]}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}  # what stay_apart has found

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None if merging bytes doesn't end in it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] >= self.ranks[token]:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that stood at one edge of a token while it was merged, each with the rank of the merge that used it up."""
        if (token, side) not in self.edges:
            pieces, used = [(token, NEVER)], token
            while len(used) > 1 and (halves := self.halves[used]):
                pieces.append((halves[side], self.ranks[used]))
                used = halves[side]
            self.edges[token, side] = pieces
        return self.edges[token, side]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right``.

        Of equal ranks the leftmost merge comes first: a piece's own merge on
        the left wins over the one across the border, which wins over the right's.
        """
        apart = not any(
            (across := self.ranks.get(a + b)) is not None and across < a_gone and across <= b_gone
            for a, a_gone in self.edge(left, 1)
            for b, b_gone in self.edge(right, 0)
        )
        if len(self.apart) > 2_000_000:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart


class PrefixEncoder:
    """One byte string with the last token of each of its prefixes; it can grow and be edited."""

    def __init__(self, merges: Merges, text: bytes = b""):
        self.merges, self.text, self.last = merges, b"", [b""]
        self.append(text)

    def append(self, more: bytes) -> None:
        """Encode ``more`` after what is there; earlier prefixes keep their last tokens."""
        made, longest, known, apart = self.merges.made, self.merges.longest, self.merges.apart, self.merges.stay_apart
        begin, self.text = len(self.text), self.text + more
        text, last = self.text, self.last
        for end in range(begin + 1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                token = text[start:end]
                if token in made:
                    fits = not start or known.get((last[start], token))
                    if fits or fits is None and apart(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary lacks the byte {text[end - 1:end]!r}")

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace the bytes from ``start`` to ``end`` by ``new``, encoding again only from there on."""
        rest = self.text[end:]
        del self.last[start + 1 :]
        self.text = self.text[:start]
        self.append(new + rest)

    def become(self, text: bytes) -> None:
        """Change to another string, keeping what is known of their common start."""
        same = 0
        for a, b in zip(self.text, text):
            if a != b:
                break
            same += 1
        self.edit(same, len(self.text), text[same:])

    def ids(self, end: int | None = None) -> list[int]:
        """The ids of the whole string, or of its prefix up to ``end``."""
        at, out = len(self.text) if end is None else end, []
        while at:
            out.append(self.merges.ranks[self.last[at]])
            at -= len(self.last[at])
        return out[::-1]


class ByteBPE:
    """Encoder and decoder of texts for one rank file."""

    def __init__(self, ranks: bytes):
        self.merges = Merges(read_ranks(ranks))
        self.split = regex.compile(PATTERN)
        self.codec = WordCodec(self.words)
        size = max(self.merges.tokens) + 1
        self.lengths = np.zeros(size, np.int64)
        for rank, token in self.merges.tokens.items():
            self.lengths[rank] = len(token)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.merges.tokens.get(i, b"") for i in range(size)), np.uint8)

    def words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word. In sorted order, most words start as the one before and only their ends are encoded."""
        ranks, at, out = self.merges.ranks, PrefixEncoder(self.merges), [[] for _ in words]
        for i in sorted(range(len(words)), key=words.__getitem__):
            for piece in self.split.findall(words[i].decode()):
                whole = ranks.get(piece := piece.encode())
                if whole is None:
                    at.become(piece)
                    out[i] += at.ids()
                else:
                    out[i].append(whole)
        return out

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        upto = np.cumsum(lengths)
        return self.bytes[np.repeat(self.begins[ids] - upto + lengths, lengths) + np.arange(upto[-1] if len(ids) else 0)]


_ENCODERS: dict[bytes, ByteBPE] = {}


def shared_encoder(ranks: bytes) -> ByteBPE:
    """The worker's encoder for a rank file's text; its known words serve all later tasks."""
    if ranks not in _ENCODERS:
        _ENCODERS[ranks] = ByteBPE(ranks)
    return _ENCODERS[ranks]


def encode_texts(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text of ``docs``: ``id`` and ids (binary, unsigned 32-bit little-endian).

    Null and empty texts have no ids. Rows are independent of each other, so
    repeated rows give repeated results, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_encoder(ranks).codec
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in steps(offsets):
                ids, at = codec(data, offsets[a : b + 1])
                packed = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(at * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], packed.cast(pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id).alias("id"), filled(text).alias("text"))
    return rows.mapInArrow(encode, f"id {docs.schema[id].dataType.simpleString()}, ids binary").withColumnRenamed("id", id)


def decode_ids(encoded: DataFrame, ranks: bytes, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes behind each row's ids: ``id``, ids and decoded (binary). Null ids decode to nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_encoder(ranks)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(x, "<u4")).tobytes() for x in batch.column(1).fill_null(b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["id", "ids", "decoded"])

    rows = encoded.select(F.col(id).alias("id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode, f"id {encoded.schema[id].dataType.simpleString()}, ids binary, decoded binary").withColumnRenamed("id", id)


def round_trip(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids at once: ``id``, ids and decoded (both binary)."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_encoder(ranks)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in steps(offsets):
                ids, at = coder.codec(data, offsets[a : b + 1])
                parts = [ids[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]
                columns = [pa.array([x.tobytes() for x in parts], pa.binary()), pa.array([coder.decode(x).tobytes() for x in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id).alias("id"), filled(text).alias("text"))
    return rows.mapInArrow(both, f"id {docs.schema[id].dataType.simpleString()}, ids binary, decoded binary").withColumnRenamed("id", id)


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and give the digest of both, to compare runs and machines."""
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir), "rb") as f:
        coded = round_trip(read_documents(spark, folder), f.read())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
