"""Credentials in texts, also where they hide under layers of encoding.

The text is scanned, then its URL and Unicode escapes are resolved and the result is scanned
again, until no escapes are left. Each base64 run on the way is decoded and decompressed, and so is
what comes out of it. Equal runs are decoded once, and their secrets count at every place.
Every finding is reported as the span of the original text that it comes from.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
#: A named value such as `api_key: "..."`; the second group is the value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: What a text must hold in lower case to have a named value.
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
MIN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Access ids, hex keys and base64 all lie in such runs.
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
#: The next line of wrapped base64, if nothing but closing signs follows it.
NEXT_LINE = re.compile(r"""\r?\n[\x20\t]*+([A-Za-z0-9+/_-]++={0,2}+)(?![\x20\t]*+[^\s"'`<)\\])""")
#: Decompressed content is read in windows of so many bytes, so that a small text cannot fill the memory.
WINDOW = 1 << 20
#: A text up to the last place that no secret, escape or run of base64 goes across.
LAST_GAP = re.compile(r"""(?s:.*)(?:[^A-Za-z0-9+/_.=:"'%\\\s-]|[G-Zg-z]\x20(?=[A-Za-z0-9]))""")

_SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                    StructField("end", IntegerType()), StructField("decoded", BooleanType())])


def _found(text: str, runs: list[re.Match]) -> Iterator[tuple[str, int, int]]:
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE)
    for run in runs:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            yield from ((kind, run.start() + m.start(), run.start() + m.end()) for m in pattern.finditer(run[0]))


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data, member by member."""
    while data:
        member = zlib.decompressobj(wbits=47)
        while not member.eof:
            window = member.decompress(data, WINDOW)
            data = member.unconsumed_tail
            if window:
                yield window
            elif not data:
                break
        data = member.unused_data


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip, zlib or Zstandard data in windows; other and damaged data also as it is."""
    try:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
            yield from _inflated(data)
            return
        if data[:4] == b"\x28\xb5\x2f\xfd":
            with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as content:
                while window := content.read(WINDOW):
                    yield window
            return
    except (zlib.error, zstandard.ZstdError):
        pass
    yield data


def _from_base64(run: str) -> Iterator[str]:
    """The text in a base64 run (either alphabet, padded or not), in pieces that cut no secret and no run.

    Bytes that are no UTF-8 become replacement characters. A last character that completes no byte is ignored.
    """
    run = run.rstrip("=")
    run = run[:len(run) - (len(run) % 4 == 1)].translate({45: 43, 95: 47})
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), []
    for window in _unpacked(base64.b64decode(run + "=" * (-len(run) % 4))):
        text = decoder.decode(window)
        if 2 * len(window) > WINDOW and (cut := LAST_GAP.match(text)):
            yield "".join([*held, text[:cut.end()]])
            held, text = [], text[cut.end():]
        held.append(text)
    yield "".join([*held, decoder.decode(b"", True)])


def _encoded(text: str, runs: list[re.Match]) -> Iterator[tuple[str, int, int]]:
    """What may be base64, with its place: every run, and runs that go on over lines of equal length, joined.

    The first line may be shorter, as other text can stand before it, and so may the last.
    """
    inner = set()
    for run in runs:
        yield run[0], *run.span()
        if run.start() in inner:
            continue
        parts, end, width = [run[0]], run.end(), 0
        while parts[-1][-1] != "=" and (line := NEXT_LINE.match(text, end)) and (not width or len(line[1]) <= width):
            width, end = len(line[1]), line.end()
            parts.append(line[1])
            if width == len(parts[-2]):
                inner.add(line.start(1))
            elif width < len(parts[-2]):
                break
        if len(parts) > 1:
            yield "".join(parts), run.start(), end


def _plain(escapes: re.Match) -> str:
    found = escapes[0]
    return unquote(found, errors="replace") if found[0] == "%" else (
        found.encode("ascii").decode("unicode_escape").encode("utf-16", "surrogatepass").decode("utf-16", "replace"))


def _without_escapes(text: str, places: list[tuple[int, int]] | None) -> tuple[str, list[tuple[int, int]]]:
    """The text with its escapes resolved, and for each character the original span that it stands for."""
    parts, spans, at = [], [], 0
    span = (lambda a, b: (a, b)) if places is None else (lambda a, b: (places[a][0], places[b - 1][1]))
    for m in ESCAPES.finditer(text):
        plain = _plain(m)
        parts += [text[at:m.start()], plain]
        spans += [span(i, i + 1) for i in range(at, m.start())] + [span(*m.span())] * len(plain)
        at = m.end()
    return "".join([*parts, text[at:]]), spans + [span(i, i + 1) for i in range(at, len(text))]


def _kinds_inside(run: str) -> set[str]:
    """Kinds of the secrets in what a base64 run decodes to, under any number of further layers."""
    kinds, waiting, seen = set(), [run], {run}
    while waiting:
        for text in _from_base64(waiting.pop()):
            while True:
                runs = list(RUN.finditer(text))
                kinds.update(kind for kind, _, _ in _found(text, runs))
                inner = {encoded for encoded, _, _ in _encoded(text, runs)} - seen
                seen |= inner
                waiting += inner
                if not ESCAPES.search(text):
                    break
                text = ESCAPES.sub(_plain, text)
    return kinds


def find_secrets(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, decoded) of every secret, by place in the text, end exclusive.

    `decoded` tells that it only shows after decoding. A secret under an encoding has
    the span of the encoded run, and each copy of a run is listed. In base64 that is wrapped, the span covers
    all lines; a line that holds a secret by itself is listed as well. NULL and empty texts have none.
    """
    layer, places = text or "", None
    spans: dict[tuple[str, int, int], bool] = {}
    inside: dict[str, set[str]] = {}
    while True:
        runs = list(RUN.finditer(layer))
        found = [(*secret, places is not None) for secret in _found(layer, runs)]
        for encoded, start, end in _encoded(layer, runs):
            if encoded not in inside:
                inside[encoded] = _kinds_inside(encoded)
            found += [(kind, start, end, True) for kind in inside[encoded]]
        for kind, start, end, decoded in found:
            origin = (start, end) if places is None else (places[start][0], places[end - 1][1])
            spans.setdefault((kind, *origin), decoded)
        if not ESCAPES.search(layer):
            break
        layer, places = _without_escapes(layer, places)
    return sorted(((*span, decoded) for span, decoded in spans.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@pandas_udf(ArrayType(_SPAN))
def _secrets(texts: pd.Series) -> pd.Series:
    names = _SPAN.fieldNames()
    return pd.Series([[dict(zip(names, span)) for span in find_secrets(t)] for t in texts], dtype="object")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `secrets`, an array of (kind, start, end, decoded), for every row of `docs`.

    `docs` needs `doc_id` and `text`; other columns are ignored. Rows without secrets have an empty array.
    """
    return docs.select("doc_id", _secrets(F.col("text")).alias("secrets"))
