"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs that form a piece,
ordered by piece score (ties: leftmost first), and merges the best pair until
the agenda is empty.  Characters without a piece become byte pieces.

No piece of such a vocabulary continues past a word into the white space
behind it, and characters that occur in no longer piece (line feeds, for one)
never merge.  A text therefore splits into chunks that can be encoded on
their own, and each worker remembers the chunks it has seen.  Each Arrow
batch's new chunks are also encoded with the sentencepiece library; where the
two differ the library's ids are used, and the difference is counted.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import math
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
MARKS = ".,;:!?|"
LETTER = "[A-Za-zß-öø-ÿ]"
MEMORY_CHUNKS = 400_000  # chunks a worker remembers before it starts anew
LONG_CHUNK = 64  # longer chunks rarely recur and are not remembered


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; default: ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def _one_replacement_per_byte(error: UnicodeError):
    return "�", error.start + 1


codecs.register_error("piece-bytes", _one_replacement_per_byte)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Memory(dict):
    """Packed ids by chunk; a missing chunk is encoded and noted in ``new``."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = _pack(self.encode(chunk))
        self.new.append(chunk)
        return ids


class PieceCodec:
    """Encoder and decoder for one model file's content."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i)}
        self.controls = {i for i in ids if sp.is_control(i)}
        self.byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        of_bytes = set(self.byte_ids.values())
        self.text_ids = {i for i in ids if i not in special and i not in of_bytes}
        pieces = {i: sp.id_to_piece(i).replace(SPACE, " ") for i in self.text_ids}
        self.piece_ids = {p: i for i, p in pieces.items() if not sp.is_unused(i)}
        self.scores = {p: -sp.get_score(i) for p, i in self.piece_ids.items()}
        byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        unknown = sp.decode([sp.unk_id()]).encode()
        self.surfaces = [
            pieces[i].encode() if i in pieces else byte_of.get(i, unknown if i == sp.unk_id() else b"")
            for i in ids
        ]
        self.bos, self.eos, self.unk = sp.bos_id(), sp.eos_id(), sp.unk_id()
        longer = [p for p in pieces.values() if len(p) > 1]
        if any(re.search("[^ ] ", p) for p in longer):
            raise ValueError("the vocabulary has pieces that span several words")
        if any("\n" in p for p in longer):
            raise ValueError("the vocabulary has pieces that span several lines")
        # A text may also be cut between a letter and a mark that no piece holds together.
        marks = "".join(re.escape(m) for m in MARKS if not any(re.search(LETTER + re.escape(m), p) for p in longer))
        word = rf" *[^ \n\w]*+\w++(?<={LETTER})(?=[{marks}])|" if marks else ""
        self.chunks = re.compile(rf"\n|{word} *[^ \n]+| +").findall
        self.seen = _Memory(self.merge)
        self.begin, self.end = _pack([self.bos]), _pack([self.eos])
        self.differences = 0

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk, by merging the best adjacent pair first."""
        symbols = self._merge_word(chunk) if len(chunk) <= LONG_CHUNK else self._merge_long(chunk)
        ids: list[int] = []
        for s in symbols:
            known = self.piece_ids.get(s)
            if known is not None:
                ids.append(known)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in s.encode())
            elif not ids or ids[-1] != self.unk:
                ids.append(self.unk)
        return ids

    def _merge_word(self, chunk: str) -> list[str]:
        """The agenda as a plain list of pair scores, which is fastest for short chunks."""
        score, never = self.scores.get, math.inf
        symbols = list(chunk)
        agenda = [score(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            pair = symbols[i] + symbols[i + 1]
            symbols[i : i + 2] = [pair]
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(pair + symbols[i + 1], never)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + pair, never)
        return symbols

    def _merge_long(self, chunk: str) -> list[str]:
        """The agenda as a heap, so that long chunks take no quadratic time."""
        symbols: list[str | None] = list(chunk)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        scores = self.scores
        agenda = [(scores[p], i, p) for i in range(n - 1) if (p := chunk[i : i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i] if symbols[i] is not None else n
            if j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged otherwise
            symbols[i], symbols[j] = pair, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                new = pair + symbols[k]
                if new in scores:
                    heapq.heappush(agenda, (scores[new], i, new))
            h = before[i]
            if h >= 0:
                new = symbols[h] + pair
                if new in scores:
                    heapq.heappush(agenda, (scores[new], h, new))
        return [s for s in symbols if s is not None]

    def check(self, chunks: list[str]) -> dict[str, bytes]:
        """Chunks that the library encodes otherwise, with the library's ids."""
        # A line feed before each chunk keeps the library's own leading space apart from it.
        lead = len(self.library.encode("\n"))
        theirs = self.library.encode(["\n" + c for c in chunks], num_threads=1)
        packed = ((c, _pack(ids[lead:])) for c, ids in zip(chunks, theirs))
        return {c: ids for c, ids in packed if ids != self.seen[c]}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between begin and end id, as little-endian 32-bit integers."""
        seen, chunks = self.seen, self.chunks
        if len(seen) > MEMORY_CHUNKS:
            seen.clear()
        seen.new.clear()

        def encoded() -> list[bytes]:
            return [
                b"".join([self.begin, *map(seen.__getitem__, chunks(" " + t.replace(SPACE, " ")) if t else ()), self.end])
                for t in texts
            ]

        out = encoded()
        wrong = self.check(seen.new)
        if wrong:
            self.differences += len(wrong)
            seen.update(wrong)
            out = encoded()
        for chunk in seen.new:
            if len(chunk) > LONG_CHUNK:
                del seen[chunk]
        return out

    def encode(self, text: str | None) -> list[int]:
        packed = self.encode_batch([text or ""])[0]
        return list(struct.unpack(f"<{len(packed) // 4}I", packed))

    def decode(self, ids: list[int] | memoryview) -> str:
        """Text of ``ids``: begin and end ids are skipped, and so is the added leading space."""
        inner = ids[ids[0] in self.controls : len(ids) - (ids[-1] in self.controls)] if len(ids) > 1 else ids
        if self.controls.isdisjoint(inner):
            text = self._text(inner)
        else:  # bytes of a character do not join across a control id
            text = "".join(self._text(list(run)) for _, run in groupby(inner, self.controls.__contains__))
        if text.startswith(" "):
            first = next(i for i in inner if self.surfaces[i])
            if first in self.text_ids:
                return text[1:]
        return text

    def _text(self, ids: list[int] | memoryview) -> str:
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "piece-bytes")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python worker."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text and a digest of ids and decoded text.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256,
    round_trip`` (whether decoding gives back the text) and, if ``with_ids``,
    ``ids``.  NULL texts count as empty and encode to the begin and end id.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    schema += ", ids array<int>" if with_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                packed = pieces.encode_batch(texts)
                decoded = [pieces.decode(memoryview(p).cast("I")) for p in packed]
                columns = [
                    part.column(0),
                    pa.array([len(p) // 4 for p in packed], pa.int64()),
                    pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                    pa.array([a.replace(SPACE, " ") == b for a, b in zip(texts, decoded)]),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"]
                if with_ids:
                    columns.append(pa.array([memoryview(p).cast("i").tolist() for p in packed], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
