"""Lines that repeat across a corpus, exactly or with one word changed.

Long lines are compared by deletion neighbourhoods: every variant of a line with one word
left out becomes a hashed key, lines with an equal key are joined, and their edit distance is
verified on the words. Two lines one edit apart always share the first or the last half
of the shorter one, so only lines that share a half with another line emit variants.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from cardledger.llm.working import stored

#: Shorter lines stay, however often they occur: replies and labels are no boilerplate. The length is that of the
#: words in UTF-8, in which a Chinese character, which says as much as a few letters, has three bytes.
MIN_BYTES = 16
#: Lines with fewer words must match exactly, so that a near copy shares four words in five.
MIN_EDIT_WORDS = 5
_ROWS = 50_000
#: A character of a script that puts no spaces between words (Thai to Burmese, Khmer, kana, Chinese), or else a word.
_WORD = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
                   "|[^\\s\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def _hash(words: list[bytes], kind: int) -> int:
    """A signed 64-bit hash of some words, different for each kind of key."""
    return xxhash.xxh64_intdigest(b" ".join(words), kind) - (1 << 63)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _words(line: str) -> list[bytes]:
    """The words of a line; in scripts without spaces every character is one."""
    return line.encode("utf-8", "replace").split() if line.isascii() else [w.encode("utf-8", "replace") for w in _WORD.findall(line)]


def _counts(words: list[bytes]) -> bool:
    return sum(map(len, words)) >= MIN_BYTES


def _halves(words: list[bytes]) -> list[int]:
    """Keys of a line's halves, as seen by lines of the same length and by lines one word shorter or longer."""
    keys = []
    for length in (len(words), len(words) - 1):
        half = length // 2
        keys += [_hash(words[:half], 2 * length), _hash(words[half - length:], 2 * length + 1)]
    return keys


def _lines(with_halves: bool):
    """Each line that counts: its document and number, a 128-bit digest of its words and, if asked, its halves."""
    fields = [("doc_id", pa.int64()), ("line", pa.int32()), ("digest", pa.binary()), ("halves", pa.list_(pa.int64()))]
    schema = pa.schema(fields if with_halves else fields[:3])

    def rows(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, line in enumerate(text.split("\n")):
                    words = _words(line)
                    if _counts(words):
                        digest = xxhash.xxh3_128_digest(b" ".join(words))
                        if with_halves:
                            yield doc_id, number, digest, _halves(words) if len(words) >= MIN_EDIT_WORDS else None
                        else:
                            yield doc_id, number, digest

    return lambda batches: _batched(rows(batches), schema)


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the listed lines of each document."""
    def rows():
        for batch in batches:
            for doc_id, text, numbers in zip(*(batch.column(i).to_pylist() for i in range(3))):
                lines = text.split("\n")
                for number in numbers:
                    yield doc_id, number, [w.decode() for w in _words(lines[number])]
    return _batched(rows(), pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("words", pa.list_(pa.string()))]))


def _mixed(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values, differently at each place."""
    x = values + (places.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def variant_keys(words: list[str]) -> tuple[np.uint64, np.ndarray, np.ndarray]:
    """Keys of a line, of the line less each word in turn, and of the same with the place of the gap.

    A key sums the scattered hashes of the words at their places. Sums over the words before and
    after a gap thus give all keys in one pass, however long the line.
    """
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], "uint64")
    places = np.arange(len(words))
    here, moved = _mixed(hashes, places), _mixed(hashes, places - 1)
    without = np.cumsum(here) - here + (moved.sum() - np.cumsum(moved))
    return here.sum(), without, _mixed(without, places)


def _deletion_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which lines one edit apart meet.

    `whole` marks a line's own key, to meet lines with one word more. The other keys hold the
    place of the word left out, to meet lines that differ in that word alone.
    """
    names = ["key", "whole", "doc_id", "line"]

    def batch_of(keys, whole, places):
        doc_ids, lines = (np.repeat(np.array(column, dtype), [len(k) for k in keys]) for column, dtype in zip(zip(*places), ("int64", "int32")))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("int64")), pa.array(np.concatenate(whole)),
                                           pa.array(doc_ids), pa.array(lines)], names=names)

    keys, whole, places, held = [], [], [], 0
    for batch in batches:
        for doc_id, number, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
            own, without, gaps = variant_keys(words)
            keys.append(np.concatenate([[own], without, gaps]))
            whole.append(np.repeat([True, False, True], [1, len(words), len(words)]))
            places.append((doc_id, number))
            held += len(keys[-1])
            if held >= _ROWS:
                yield batch_of(keys, whole, places)
                keys, whole, places, held = [], [], [], 0
    if keys:
        yield batch_of(keys, whole, places)


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word inserted, left out or changed turns `a` into `b`."""
    if abs(len(a) - len(b)) > 1:
        return False
    short, long_ = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long_)) if x != y), len(short))
    return short[i + (len(a) == len(b)):] == long_[i + 1:]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for doc_id, number, words, other in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if within_one_edit(words, other):
                    yield doc_id, number
    return _batched(rows(), pa.schema([("doc_id", pa.int64()), ("line", pa.int32())]))


def _near_repeats(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct lines for which an earlier line is one edit away: doc_id and line."""
    halves = firsts.where("halves is not null").select("doc_id", "line", F.explode("halves").alias("half"))
    places = F.struct("doc_id", "line")
    shared = stored(halves.groupBy("half").agg(F.min(places).alias("a"), F.max(places).alias("b"))
                    .where("a <> b").select("half"), "shared-halves")
    candidates = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    texts = stored(docs.join(candidates, "doc_id").select("doc_id", "text", "lines")
                   .mapInArrow(_texts_of, "doc_id long, line int, words array<string>"), "candidate-lines")
    # Under each key one line is the hub: the earliest, or the one that is the others less a word.
    meeting = Window.partitionBy("key").orderBy(F.desc("whole"), "doc_id", "line")
    pairs = (texts.mapInArrow(_deletion_variants, "key long, whole boolean, doc_id long, line int")
             .withColumn("hub", F.first(F.struct("doc_id", "line", "whole")).over(meeting))
             .where("hub.whole and (hub.doc_id <> doc_id or hub.line <> line)")
             .select(F.greatest(places, F.struct("hub.doc_id", "hub.line")).alias("later"),
                     F.least(places, F.struct("hub.doc_id", "hub.line")).alias("earlier")).distinct())
    later = texts.select(places.alias("later"), F.col("words").alias("later_words"))
    earlier = texts.select(places.alias("earlier"), F.col("words").alias("earlier_words"))
    return (pairs.join(later, "later").join(earlier, "earlier")
            .select("later.doc_id", "later.line", "later_words", "earlier_words")
            .mapInArrow(_verified, "doc_id long, line int").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one: doc_id and lines, the sorted numbers of its lines to drop.

    Lines are ordered by doc_id and line number. They are compared by their words, so white
    space does not count; in scripts without spaces every character is a word. Lines of MIN_BYTES
    or more count. A line with MIN_EDIT_WORDS or more also repeats an earlier one with a word
    inserted, left out or changed, even if that earlier line repeats another itself.
    Documents without such lines, without text or without an id are not listed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    lines = docs.mapInArrow(_lines(True), "doc_id long, line int, digest binary, halves array<long>")
    firsts = stored(lines.groupBy("digest").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("copies"))
        .select("digest", "first.*", "halves", "copies"), "first-lines")
    near = _near_repeats(firsts, docs)
    copied = stored(firsts.where("copies > 1").select("digest", F.struct("doc_id", "line").alias("first")), "copied-lines")
    exact = (docs.mapInArrow(_lines(False), "doc_id long, line int, digest binary").join(copied, "digest")
             .where("first.doc_id <> doc_id or first.line <> line").select("doc_id", "line"))
    return exact.union(near).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and `dropped_lines`, how many went.

    The earliest copy of a line stays. All documents stay, even if no line of theirs does.
    NULL texts stay NULL. Other columns are untouched, but for an earlier `dropped_lines`.
    """
    lines = F.transform(F.array(F.split("docs.text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeats.lines"), lambda i: F.get(lines, i)), "\n"))[0]
    text = F.when(F.col("repeats.lines").isNull(), F.col("docs.text")).otherwise(lines).alias("text")
    columns = [text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns if c != "dropped_lines"]
    return (docs.alias("docs").join(repeated_lines(docs).alias("repeats"), F.col("docs.doc_id") == F.col("repeats.doc_id"), "left")
            .select(*columns, F.greatest(F.size("repeats.lines"), F.lit(0)).alias("dropped_lines")))
