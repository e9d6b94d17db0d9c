"""Licence recognition: known licence sentences, then rules over their order.

Each known sentence that stands in a document, apart from case, punctuation and
line breaks, becomes that sentence's identifier.  Notices such as "licensed
under" become the licences they name.  Rules then name the licence that a
sequence of identifiers stands for; other text may stand between them.  ``licencetable`` holds all of them; a name
without the version that tells its licences apart, as in "the BSD license",
stands for none.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.licencetable import LEADS, NAMES, RULES, SENTENCES

SENTENCE_END = re.compile(r"(?<=[.;:!?])\s+|\n+")
NOT_WORD = re.compile(r"[^0-9a-z]+")
OR_LATER = re.compile(r"(?<=\d)\+")
VERSION = re.compile(r"v(?=\d)")
#: A field that names a licence, as in "License: MIT".
FIELD = re.compile(r"""\blicen[cs]es?["']?\s*[:=]""", re.IGNORECASE)
LICENSED = re.compile(" licensed(?= )")
#: Room for the longest licence name in front of "licensed".
NAME_CHARS = 200
#: Lower-case texts without any of these hold no known sentence or notice.
CLUES = ("licen", "permission", "redistribution", "unencumbered", "waived", "advertising", "misrepresented", "endorse",
         "under", "subject", "governed", "covered")
FREE_NAME = r"(?: [^ ]+){1,40}?"
#: What may stand between a notice's phrase and the name, and between two names.
FILLING = re.compile(r"(?: (?:the|a|an|terms|conditions|and|or|of|either|both|your|choice|under|open|source|permissive))*"
                     r"(?= )")


def normalise(text: str) -> str:
    """Lower-case words and digits, joined by single spaces; "GPLv2+" is read as "gpl v 2 or later"."""
    text = VERSION.sub(" v ", OR_LATER.sub(" or later", text.lower()))
    return NOT_WORD.sub(" ", text).strip().replace("licenc", "licens")


def _words(text: str) -> str:
    """An expression for these words, each behind a space; "version" before a number is optional."""
    words = normalise(text).split()
    return "".join(rf"(?: version| v)? {w}" if w.isdigit() else f" {w}" for w, after in zip(words, [*words[1:], ""])
                   if not (w in ("version", "v") and after.isdigit()))


def expression(entry: str) -> str:
    """The regular expression of a table entry, for normalised text."""
    parts = []
    for piece in re.split(r"(\[[^]]*\])", entry):
        choices = piece[1:-1].split("|") if piece.startswith("[") else [piece]
        parts.append("(?:" + "|".join(FREE_NAME.join(map(_words, c.split("{name}"))) for c in choices) + ")")
    return "".join(parts) + "(?= )"


class LicenceScanner:
    """Finds licences in texts."""

    def __init__(self, sentences: dict[str, str], rules: tuple[tuple[str, tuple[str, ...]], ...],
                 names: dict[str, tuple[str, ...]]):
        self.sentences = [(name, re.compile(expression(s))) for name, s in sentences.items()]
        self.names = [(name, re.compile("|".join(map(expression, forms)))) for name, forms in names.items()]
        self.leads = re.compile("(?<! not)(?<! never)(?:" + "|".join(map(expression, LEADS)) + ")")
        self.rules = (*rules, *((name, (name,)) for name in names))

    def _named(self, words: str, at: int) -> Iterator[tuple[int, int, str]]:
        """Start, end and identifier of the licences that are listed from a place on."""
        while True:
            at = FILLING.match(words, at).end() if at < len(words) - 1 else at
            hits = [(hit.end(), name) for name, known in self.names if (hit := known.match(words, at))]
            if not hits:
                return
            end, name = max(hits, key=lambda hit: hit[0])
            yield at, end, name
            at = end

    def _named_before(self, words: str, end: int) -> tuple[int, int, str] | None:
        """The licence whose name stands right before a place, as in "MIT licensed"."""
        start = max(0, end - NAME_CHARS)
        hits = [(hit.start(), name) for name, known in self.names for hit in known.finditer(words, start, end + 1)
                if hit.end() == end]
        at, name = min(hits, default=(0, None))
        return (at, end, name) if name and not words[:at].endswith((" not", " never")) else None

    def identifiers(self, text: str) -> list[tuple[int, int, str]]:
        """Known sentences in order: the first of its sentences and lines, the one behind its last, and its name."""
        lower = text.lower()
        if not any(clue in lower for clue in CLUES):
            return []
        text = FIELD.sub("license field: ", text)
        units, starts, length = [], [], 0
        for unit in map(normalise, SENTENCE_END.split(text)):
            starts.append(length)
            if unit:
                units.append(unit)
                length += len(unit) + 1
        words = f" {' '.join(units)} "
        spans = [(hit.start(), hit.start(), hit.end(), name)
                 for name, known in self.sentences for hit in known.finditer(words)]
        for lead in self.leads.finditer(words):
            spans += [(at, lead.start(), end, name) for at, end, name in self._named(words, lead.end())]
        for hit in LICENSED.finditer(words):
            named = self._named_before(words, hit.start())
            if named:
                spans.append((named[0], *named))
        found, behind = [], 0
        # Of sentences that overlap, the first counts, and of those the longest.
        for at, first, end, name in sorted(spans, key=lambda span: (span[0], -span[2])):
            if at >= behind:
                found.append((bisect_right(starts, first) - 1, bisect_right(starts, end - 1), name))
                behind = end
        return found

    def licences(self, text: str | None) -> list[tuple[str, int]]:
        """Licences in order, each with the place of its first sentence."""
        found = self.identifiers(text or "")
        result, at = [], 0
        while at < len(found):
            for name, sequence in self.rules:
                part = found[at:at + len(sequence)]
                if tuple(name for _, _, name in part) == sequence:
                    result.append((name, part[0][0]))
                    at += len(sequence)
                    break
            else:
                at += 1
        return result


def scan_licences(docs: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
                  names: dict[str, tuple[str, ...]] = NAMES) -> DataFrame:
    """Add ``licences``, an array of (licence, sentence) with the place of each licence's first sentence.

    Texts that are null, empty or without a licence get an empty array.  A
    column already called ``licences`` is replaced.
    """
    scanner = LicenceScanner(sentences, rules, names)
    kind = T.ArrayType(T.StructType([T.StructField("licence", T.StringType()), T.StructField("sentence", T.LongType())]))
    kept = [f for f in docs.schema.fields if f.name != "licences"]
    arrow = pa.list_(pa.struct([("licence", pa.string()), ("sentence", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"licence": n, "sentence": i} for n, i in scanner.licences(t)]
                     for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(found, arrow)], [*(f.name for f in kept), "licences"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("licences", kind)]))


def run_document_licences(spark, data_root: str) -> DataFrame:
    """The licences that every document names, in order, and where."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select(
        "doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")
