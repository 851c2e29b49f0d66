"""Token ids for many texts at once, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plantlake.llm.arrays import sizes_to_bounds
from plantlake.llm.words import Words

_WORD_CACHE_SIZE = 1_000_000
# Latin-1 letters and closing punctuation, which normalisation leaves as they are.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[.,;:!?]*)$"
_PROBE = "Éa  Bc.\n\td?!"
_PROBE_PIECES = ["éa", "bc", ".", "d", "?!"]


class Encoder:
    """Gives the ids that the tokenizer gives, without special tokens, truncation or padding.

    Most words of a corpus are repeats. A tokenizer that drops white space and case and splits off
    punctuation is therefore asked once per distinct word, which is several times faster. Any other
    is given the whole texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = (
            all(token.startswith("<") and token.split() == [token] for token in added)
            and len(self._pieces(_PROBE)) == len(_PROBE_PIECES)
            and self._pieces(_PROBE) == sum(map(self._pieces, _PROBE_PIECES), [])
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and each text's bounds among them."""
        if self._by_word:
            words = Words(texts)
            numbered = words.strings().dictionary_encode()
            parts = self._encode_words(numbered.dictionary).take(numbered.indices)
            bounds = words.bounds
        else:
            parts = pa.array(self._encode_each(texts.to_pylist()), pa.binary())
            bounds = np.arange(len(texts) + 1)
        offsets = sizes_to_bounds(pc.binary_length(parts).to_numpy() // 4)
        return (
            np.frombuffer(parts.buffers()[2] or b"", "<u4", offsets[-1]),
            offsets[bounds],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        plain = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "stem")), words)
        tails = pc.struct_field(plain, "tail").fill_null("")
        return pc.binary_join_element_wise(
            self._look_up(stems), self._look_up(tails), b""
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        numbered = pieces.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct))
        missing = [index for index, found in enumerate(ids) if found is None]
        new = [distinct[index] for index in missing]
        encoded = self._encode_each(new)
        for index, found in zip(missing, encoded, strict=True):
            ids[index] = found
        if len(self._known) > _WORD_CACHE_SIZE:
            # Common words are met early, so the older half is the one worth keeping.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        self._known.update(zip(new, encoded, strict=True))
        return pa.array(ids, pa.binary()).take(numbered.indices)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        # A task has one core, but the tokenizer would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), 1000)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 1000], add_special_tokens=False
            )
        ]
