"""Secrets in texts: known formats, and strings too random to be words.

Known formats are found by patterns. The entropy scan then slides a window over
every other candidate string and keeps the Shannon entropy of the window's
characters up to date by counts that change by one character in and one out. A
window that reaches the limit of its character class makes the string a
finding, unless the allow-list names its form.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rigwatch.llm.columns import apart

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Characters in the window over a candidate, and the candidates themselves. The window of a shorter candidate is all of it.
WINDOW = 24
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
#: Bits a character that a window must reach, by class. Of 24 random characters, hexadecimal ones have about 3.4 bits and
#: base-64 ones 4.3; words have fewer. Letters of one case may be joined words, which reach 4 bits only rarely.
LIMITS = {"hex": 3.0, "base36": 3.7, "base64": 4.0, "letters": 4.05}
#: What each character that a window lacks takes off its limit.
SHORTER = 0.05
#: Forms of strings that look random but are no secrets: UUIDs, dates and times, paths of words, words in camel case, and placeholders.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9TZ/_+-]+",
    r"/*([a-z]+|[A-Z]+|[0-9]+|[A-Z][a-z]+)([/_-]([a-z]+|[A-Z]+|[0-9]+|[A-Z][a-z]+))+/?",
    r"[a-z]*([A-Z][a-z]{2,})+",
    r".*(?i:example|sample|placeholder|xxxx).*",
)


def window_entropy(text: str, width: int = WINDOW) -> Iterator[float]:
    """The entropy in bits of each run of ``width`` characters."""
    terms = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
    counts: dict[str, int] = {}
    total = 0.0
    for i, c in enumerate(text):
        if i >= width:
            n = counts[text[i - width]]
            counts[text[i - width]] = n - 1
            total += terms[n - 1] - terms[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += terms[n + 1] - terms[n]
        if i >= width - 1:
            yield math.log2(width) - total / width


def character_class(text: str) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    if re.fullmatch(r"[a-z]+|[A-Z]+", text):
        return "letters"
    return "base36" if re.fullmatch(r"[0-9a-z]+|[0-9A-Z]+", text) else "base64"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, known: list[tuple[int, int, int]], allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind, end) of candidates outside the known findings with a window of high entropy."""
    found = []
    starts, reached = [start for start, *_ in known], [0, *accumulate((end for *_, end in known), max)]
    for m in CANDIDATE.finditer(text):
        # known findings that start before the candidate ends must not reach into it
        if reached[bisect_left(starts, m.end())] > m.start() or allowed.fullmatch(m[0]):
            continue
        width = min(WINDOW, len(m[0]))
        limit = LIMITS[character_class(m[0])] - SHORTER * (WINDOW - width)
        if any(bits >= limit for bits in window_entropy(m[0], width)):
            found.append((m.start(), 3, m.end()))
    return found


def secret_finder(allow: tuple[str, ...]) -> Callable[[str | None], list[tuple[int, int, int]]]:
    """A function that gives the (start, kind, end) of all secrets of a text, in order."""
    allowed = re.compile("|".join(f"(?:{a})" for a in allow) or r"(?!)")

    def find(value: str | None) -> list[tuple[int, int, int]]:
        known = known_secrets(value) if value else []
        return sorted(known + random_strings(value, known, allowed)) if value else []

    return find


def find_secrets(docs: DataFrame, text: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets``: array of (kind, start, end), ordered by start and then kind.

    Kinds are ``assign`` (a password, token or key that is given a value of six
    characters or more), ``access`` (access key ids), ``hex`` (24 hexadecimal
    digits or more) and ``entropy``. Positions count code points, ends are
    exclusive. ``allow`` holds patterns of whole strings that the entropy scan
    passes over; it does not touch known formats. Null and empty texts have
    none. A column named ``secrets`` is replaced; all other columns and rows stay.
    """

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = secret_finder(allow)
        for column in texts:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(value)] for value in column], dtype=object)

    return docs.withColumn("secrets", F.pandas_udf(scan, "array<struct<kind:string,start:long,end:long>>")(F.col(text).cast("string")))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each stretch of secrets in the text by ``mask``.

    Secrets are those of :func:`find_secrets`. They are found and replaced in one pass: a second one would keep
    a second Python worker for each task, and send it all texts again.
    """

    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = secret_finder(ALLOWED)
        for column in texts:
            out = []
            for value in column:
                parts, done = [], 0
                for a, _, b in find(value):
                    if a >= done:
                        parts += [value[done:a], mask]
                    done = max(done, b)
                out.append("".join([*parts, value[done:]]) if parts else value)
            yield pd.Series(out, dtype=object)

    numbered, name = apart(docs)
    masks = F.pandas_udf(masked, "string")(F.col(name[text]).cast("string"))
    return numbered.withColumn(name[text], masks).toDF(*docs.columns)
