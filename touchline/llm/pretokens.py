r"""Vectorised pre-tokenization for byte-level BPE, applied to a whole slice of texts at once.

Splits at the same positions as this pattern, without creating a Python object per pre-token:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
import unicodedata
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.texts import to_python_objects, code_points, split_at_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Return the character class of every code point, matching the installed `tokenizers` library."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = characters.decode("utf-32-le", "surrogatepass")
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    # Libraries use different Unicode versions, so check recent characters against `tokenizers`.
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, sample_char in (_LETTER, "a"), (_NUMBER, "1"):
        for code in np.flatnonzero(classes == char_class).tolist():
            if (
                unicodedata.category(chr(code)) == "Cn"
                and len(split(sample_char + chr(code))) > 1
            ):
                classes[code] = _OTHER
    return classes


def pre_tokenize(
    texts: pa.Array, class_table: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as bytes and each text's offsets into them. Special tokens stay whole."""
    decoded = code_points(texts)
    codes = decoded.values
    char_classes = class_table.take(decoded.values)
    special_spans = _special_token_spans(texts, decoded.bounds, special_tokens)
    # Pre-tokens never cross the boundary of a text or of a special token.
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[decoded.bounds] = is_boundary[special_spans.ravel()] = True

    is_start = is_boundary.copy()
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (codes[:-1] != ord(" "))
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False

    split_offsets = np.flatnonzero(is_start)
    return split_at_offsets(texts, split_offsets), np.searchsorted(
        split_offsets, decoded.bounds
    )


def _special_token_spans(
    texts: pa.Array, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(
            text_offsets, to_python_objects(texts) if special_tokens else ()
        )
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
