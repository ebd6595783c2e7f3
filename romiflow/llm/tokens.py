"""Token ids of byte-pair vocabularies, a whole text at a time.

Reads a vocabulary file of the `tokenizers` library and gives the ids that library gives,
through a faster merge of byte pairs. Two kinds of file are known: byte-level vocabularies,
where a token may begin with a space, and lower-case word vocabularies, where the last token
of every word carries an end mark and white space is dropped. Texts with characters that Unicode
has not assigned, or with endless white space, go through the library itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import regex

END_MARK = "</w>"
# How a byte-level vocabulary splits text before merging.
BYTE_LEVEL_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# A word vocabulary splits off these; what lies between them and white space is a word of letters.
NO_WORD = regex.compile(r"'(?:[sdmt]|ll|ve|re)|\p{N}|[^\s\p{L}\p{N}]+")
WHITE = [chr(c) for c in (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
# The character that stands for each byte in a vocabulary file: itself if it prints, else the next from U+0100.
_PRINTS = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
_BYTE_OF = {chr(b if _PRINTS[b] else 256 + b - sum(_PRINTS[:b])): b for b in range(256)}


def _has_unassigned(text: str) -> bool:
    try:
        text.encode("latin-1")  # all assigned, and quickly told
    except UnicodeEncodeError:
        return any(category(c) == "Cn" for c in set(text))
    return False


def _marked_words(text: str) -> str:
    """The words of a text in lower case, each with one space behind it that stands for the end mark."""
    text = normalize("NFC", text).replace("Σ", "σ").lower()
    for c in WHITE:
        text = text.replace(c, " ")
    return NO_WORD.sub(r" \g<0> ", text) + " "


@lru_cache(4)
def encoder(path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text (null counts as empty) to its token ids, for the vocabulary file at `path`."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    marked = model["end_of_word_suffix"] == END_MARK

    def raw(token: str) -> bytes:
        end = marked and token.endswith(END_MARK)
        return bytes(map(_BYTE_OF.__getitem__, token.removesuffix(END_MARK) if end else token)) + b" " * end

    ids = {raw(token): number for token, number in model["vocab"].items()}
    # Single bytes come first, those with an end mark before all, then the merges in their order.
    order = [bytes([b]) + b" " for b in range(256) if marked] + [bytes([b]) for b in range(256)]
    order += [raw("".join(pair)) for pair in model["merges"]]
    merge = Encoding(
        path,
        pat_str="[^ ]+ " if marked else BYTE_LEVEL_SPLIT,
        mergeable_ranks={token: rank for rank, token in enumerate(order)},
        special_tokens={t["content"]: len(order) + k for k, t in enumerate(content["added_tokens"])},
    )
    id_of_rank = np.array([ids[token] for token in order], "<u4")

    @lru_cache(1)
    def library() -> Tokenizer:
        """Loaded when a text needs it: it takes as much memory as all the rest, in every worker."""
        found = Tokenizer.from_file(path)
        found.encode_special_tokens = True  # their names inside a text are ordinary text
        return found

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return id_of_rank[:0]
        if not (marked and _has_unassigned(text)):
            try:
                return id_of_rank[merge.encode_to_numpy(_marked_words(text) if marked else text, disallowed_special=())]
            except ValueError:  # the split gave up on a very long run of white space
                pass
        return np.array(library().encode(text, add_special_tokens=False).ids, "<u4")

    return encode
