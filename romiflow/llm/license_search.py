"""Finds short license notices in whole texts, also misspelt ones.

A notice with at most k errors has one of k + 1 pieces intact. These pieces are looked
up exactly, and bounded-error matching then checks the surroundings of each find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from romiflow.llm.words import Words, blocks, hash_words

# Phrases that count where their words stand exactly in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Notices that are also searched with errors, one for every ERROR_EVERY characters.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
}
ERROR_EVERY = 10

FOUND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]))
COLUMNS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label:string,first_word:long,last_word:long,errors:int>>"
)


def seeds(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """(offset, piece) of a notice cut into errors + 1 even pieces."""
    cuts = np.linspace(0, len(notice), errors + 2).astype(int)
    return [(int(a), notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]


_SEARCHED = [
    (notice, label, k, seeds(notice, k), regex.compile(rf"(?b)(?<![^ ])(?:{notice}){{e<={k}}}(?![^ ])"))
    for notice, label in NOTICES.items()
    if (k := len(notice) // ERROR_EVERY)
]


def exact_places(words: Words, phrase: str) -> np.ndarray:
    """First word of every place where the phrase's words stand in a row inside one text."""
    wanted = hash_words(pa.array([phrase])).hashes
    n = len(words.hashes) - len(wanted) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words.hashes[:n] == wanted[0])
    for k, one in enumerate(wanted[1:], 1):
        at = at[words.hashes[at + k] == one]
    last = at + len(wanted) - 1
    return at[np.searchsorted(words.first, at, side="right") == np.searchsorted(words.first, last, side="right")]


def _plain(words: Words) -> tuple[bytes, np.ndarray]:
    """All words in lower case, each followed by a space, and the position of each."""
    length = words.ends - words.starts + 1
    place = np.cumsum(length) - length
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    keep = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    out = np.full(int(length.sum()), 32, np.uint8)
    gaps = np.zeros(len(out), bool)
    gaps[place + length - 1] = True
    letters = words.data[keep]
    out[~gaps] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    return out.tobytes(), place


def fuzzy_notices(words: Words) -> list[tuple[int, str, int, int, int]]:
    """(text number, label, first word, last word, errors) of notices that match with few errors."""
    plain, place = _plain(words)
    bounds = np.append(place, len(plain))[words.first]  # where each text begins
    found = set()
    for notice, label, k, pieces, pattern in _SEARCHED:
        done = -1
        starts = set()
        for offset, piece in pieces:
            at = plain.find(piece)
            while at >= 0:
                starts.add(at - offset)
                at = plain.find(piece, at + 1)
        for start in sorted(starts):
            if start <= done:  # the last window reached past this one's errors
                continue
            text = int(np.searchsorted(bounds, min(max(start, 0) + len(notice) // 2, len(plain) - 1), side="right")) - 1
            lo = max(start - k, int(bounds[text]))
            if lo > bounds[text]:
                lo = int(place[np.searchsorted(place, lo, side="right") - 1])  # from the beginning of a word
            hi = min(start + len(notice) + 2 * k + 1, int(bounds[text + 1]))
            window = plain[lo:hi].decode("latin-1")  # a character for each byte, so that offsets hold
            if m := pattern.search(window):
                first = int(np.searchsorted(place, lo + m.start(), side="right")) - 1
                last = int(np.searchsorted(place, lo + max(m.end() - 1, m.start()), side="right")) - 1
                found.add((text, label, first - int(words.first[text]), last - int(words.first[text]), sum(m.fuzzy_counts)))
                done = start
    return sorted(found)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: words, exact phrases and their places, labels, and all notices with spans and errors.

    base_labels are the labels of exact phrases, labels those of near matches too. The
    score is 1 for an exact phrase, less by the share of wrong characters for a near match, 0 for none.
    Null text is empty; repeated rows are searched each; an empty table gives no rows; other columns are ignored.
    """
    sizes = {label: max(len(n) for n, other in NOTICES.items() if other == label) for label in NOTICES.values()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            words = hash_words(batch.column(1))
            n = batch.num_rows
            exact: list[list[tuple[int, int, str]]] = [[] for _ in range(n)]
            for phrase, label in PHRASES.items():
                for at in exact_places(words, phrase):
                    text = int(np.searchsorted(words.first, at, side="right")) - 1
                    first = int(at - words.first[text])
                    exact[text].append((first, first + phrase.count(" "), label))
            near: list[list[dict]] = [[] for _ in range(n)]
            for text, label, first, last, errors in fuzzy_notices(words):
                near[text].append({"label": label, "first_word": first, "last_word": last, "errors": errors})
            rows = []
            for count, base, more in zip(words.counts().tolist(), exact, near, strict=True):
                own = {label for _, _, label in base}
                known = {(x["first_word"], x["label"]) for x in more}
                more = more + [{"label": c, "first_word": a, "last_word": b, "errors": 0} for a, b, c in base if (a, c) not in known]
                score = 1.0 if base else max((1 - x["errors"] / sizes[x["label"]] for x in more), default=0.0)
                at = [a for a, _, _ in base]
                rows.append((count, len(base), min(at, default=None), max(at, default=None), ",".join(sorted(own)), ",".join(sorted(own | {x["label"] for x in more})), score, more))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), FOUND]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *names])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {COLUMNS}")
