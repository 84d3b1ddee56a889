"""Encoding and decoding texts with a SentencePiece vocabulary of the merge (BPE) type.

A text is cut where no piece of the vocabulary can cross: before the space of each word. In
each segment, an agenda holds all adjacent symbol pairs that form a piece, and the pair with the best
score is merged first until none is left. Every distinct segment of an Arrow batch is
also encoded by the sentencepiece library; should it disagree, its ids are used and counted.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segments whose ids a worker keeps.
_KEPT = 250_000
_BATCH_CHARACTERS = 1_000_000
#: Longer segments, in characters, use a heap.
_SHORT = 100
_NEVER = float("inf")
_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class PieceModel:
    """A merge-type SentencePiece model without text normalisation, as read from its file."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.name != "identity" or not (
                spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces):
            raise ValueError(f"{path} is not a merge-type model that keeps texts as they are")
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.order = {p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == _CONTROL}
        self.end_id = self.library.eos_id()
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} has pieces that cross the space between words")
        self.known: dict[str, bytes] = {}  # each segment's ids as 32-bit integers, quick to join

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment, which starts with the space sign."""
        symbols = self._merge_short(segment) if len(segment) <= _SHORT else self._merge_long(segment)
        try:
            return [self.ids[s] for s in symbols]
        except KeyError:  # characters without a piece are spelled in bytes
            return [i for s in symbols for i in ([self.ids[s]] if s in self.ids else map(self.bytes.get, s.encode("utf-8")))]

    def _merge_short(self, segment: str) -> list[str]:
        """The agenda as a plain list, beside the symbols: quickest for words."""
        symbols, order = list(segment), self.order.get
        agenda = [order(a + b, _NEVER) for a, b in zip(segment, segment[1:])]
        agenda.append(_NEVER)  # the last symbol has no partner
        while (best := min(agenda)) < _NEVER:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i + 1 < len(symbols):
                agenda[i] = order(pair + symbols[i + 1], _NEVER)
            if i:
                agenda[i - 1] = order(symbols[i - 1] + pair, _NEVER)
        return symbols

    def _merge_long(self, segment: str) -> list[str]:
        """The agenda as a heap, so that time stays near linear in texts without spaces."""
        symbols, order = list(segment), self.order
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:]))) if pair in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= len(symbols) or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                if (longer := pair + symbols[k]) in order:
                    heappush(agenda, (order[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in order:
                heappush(agenda, (order[longer], h, longer))
        return [s for s in symbols if s]

    def segments(self, text: str) -> list[str]:
        """The text's segments, each without the space sign that starts it."""
        words = text.split(" ")
        if "" not in words and SPACE not in text:
            return words
        return [s[1:] for s in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))] if text else []

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """The ids of each text, an end id last, and the number of its segments that the library corrected."""
        split = [self.segments(t) for t in texts]
        if len(self.known) > _KEPT:
            self.known.clear()
        new = list(set(chain.from_iterable(split)).difference(self.known))
        corrected = set()
        for segment, checked in zip(new, self.library.encode(new, num_threads=1)):
            ids = self.merge(SPACE + segment)
            if segment and ids != checked:  # by itself, a lone space reads as an empty text
                corrected.add(segment)
                ids = checked
            self.known[segment] = array("i", ids).tobytes()
        end = array("i", [self.end_id]).tobytes()
        return ([np.frombuffer(b"".join(map(self.known.__getitem__, s)) + end, np.int32) for s in split],
                [sum(x in corrected for x in s) if corrected else 0 for s in split])

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Control ids are silent, and one leading space is taken away."""
        parts, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
            elif i not in self.silent:
                if raw:
                    parts.append(raw.decode("utf-8", "replace"))
                    raw.clear()
                parts.append(self.pieces[i])
        text = "".join([*parts, raw.decode("utf-8", "replace")]).replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


@cache
def load_model(path: str) -> PieceModel:
    """One model per worker process, with the segments that it has seen."""
    return PieceModel(path)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _runs(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows in runs of a bounded number of characters or ids by their last value, or single longer rows."""
    run, size = [], 0
    for row in rows:
        run.append(row)
        size += len(row[-1])
        if size > _BATCH_CHARACTERS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, `ids` (array<int>, an end id last) and `corrected` for every row of `docs`.

    Other columns are ignored. NULL counts as an empty text, which has the end id alone.
    The file at `model_path` must be readable on every executor; by default it is the
    merge-type model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (text.as_py() or "" for text in batch.column(1)))
            for doc_ids, texts in (zip(*run) for run in _runs(rows)):
                ids, corrected = model.encode(list(texts))
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.concatenate(ids))), pa.array(corrected, pa.int32())], ["doc_id", "ids", "corrected"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, corrected int")


def decode_encoded(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """`encoded`, as encode_documents returns it, with the `text` that the ids stand for. NULL ids give an empty text."""
    path = model_path or default_model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_model(path).decode
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            at = 0
            for part in _runs((i.values.to_numpy() if i.is_valid else np.empty(0, np.int32),) for i in ids):
                texts = pa.array([decode(row.tolist()) for row, in part], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(part)).columns, texts], [*batch.schema.names, "text"])
                at += len(part)

    columns = ", ".join(f"{name} {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{columns}, text string")
