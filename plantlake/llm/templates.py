"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantlake.llm.arrays import mix64
from plantlake.llm.words import Words

LITERAL, NUMBER, UNIT, NAME = range(4)
_PLACEHOLDERS = {NUMBER: "<number>", UNIT: "<unit>", NAME: "<name>"}

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units with regular plurals. Metric units can also take a prefix.
_METRIC_UNITS = "meter metre gram liter litre watt joule".split()
_METRIC_PREFIXES = "", "milli", "centi", "kilo"
_OTHER_UNITS = """
    second minute hour day week month year yard mile ounce pound ton tonne cup pint quart gallon
    acre degree cent dollar euro rupee
""".split()
# Units with irregular plurals, abbreviations and symbols.
_SHORT_UNITS = """
    inch inches foot feet percent yen mm cm m km mg g kg ml l ft lb lbs oz mph sec min h hr hrs
    % ° $ € £ ¥ ₹
""".split()
_SINGULARS = _OTHER_UNITS + [
    prefix + unit for prefix in _METRIC_PREFIXES for unit in _METRIC_UNITS
]
_UNITS = _SHORT_UNITS + _SINGULARS + [f"{unit}s" for unit in _SINGULARS]
# English words that are capitalised only because they start a sentence.
_SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how if in is it of on so suppose that the then there these this to was what when
    where which while who why with
""".split()

_ASCII_PUNCTUATION = re.sub(rb"[\w$%]", b"", bytes(range(128)))
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)


class Tokens(NamedTuple):
    """Tokenized texts: each token's ``kind`` and lowercase hash (``value``), and text ``bounds``."""

    kind: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    @property
    def template(self) -> np.ndarray:
        """Token hashes, with non-literal tokens replaced by their placeholder's hash."""
        placeholder_hashes = mix64(np.arange(NAME + 1, dtype=np.uint64))
        return np.where(self.kind == LITERAL, self.value, placeholder_hashes[self.kind])


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers and unit symbols, dropping punctuation and whitespace."""
    words = Words(_replace_punctuation(texts))
    dict_encoded = words.strings().dictionary_encode()
    lowercased = pc.utf8_lower(dict_encoded.dictionary)
    indices = dict_encoded.indices.to_numpy()
    kinds = _classify_tokens(dict_encoded.dictionary, lowercased)
    return Tokens(kinds[indices], Words(lowercased).hashes()[indices], words.bounds)


def format_template(text: str) -> str:
    """Return a text's template as a human-readable string."""
    tokens = Words(_replace_punctuation(pa.array([text]))).strings()
    lowercased = pc.utf8_lower(tokens)
    return " ".join(
        map(
            _PLACEHOLDERS.get,
            _classify_tokens(tokens, lowercased).tolist(),
            lowercased.to_pylist(),
        )
    )


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    for pattern, replacement in (
        (r"[^\x00-\x7F\pL\pM\pN\p{Sc}°]|_", " "),
        (r"(\d)[.,](\d)", r"\1_\2"),
        (r"\d[\d_]*|[\p{Sc}%°]", r" \0 "),
    ):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    validity, offsets, content = texts.buffers()
    translated = pa.py_buffer(bytes(content or b"").translate(_PUNCTUATION_TO_SPACES))
    return pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, translated]
    )


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(words)).to_numpy(False)

    first_char = pc.utf8_slice_codeunits(tokens, 0, 1)
    is_number = pc.utf8_is_digit(first_char).to_numpy(False) | is_in(_NUMBER_WORDS)
    is_name = pc.utf8_is_upper(first_char).to_numpy(False) & ~is_in(_SENTENCE_OPENERS)
    kinds = np.select(
        [is_number, is_in(_UNITS), is_name], [NUMBER, UNIT, NAME], LITERAL
    )
    return kinds.astype(np.int8)
