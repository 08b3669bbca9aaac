"""Compute the text statistics used by the quality rules. Words are split on ASCII whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundscope.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    raw_bytes,
    run_starts,
)

SYMBOLS = "#*$%&|<>"

# Characters are classified by the first list that contains them, falling back to Unicode category.
_LISTED_CLASSES = {
    "symbol": SYMBOLS,
    "space": " \t\n\v\f\r",
    "vowel": "aeiouy",
    "consonant": "bcdfghjklmnpqrstvwxz",
}
_CATEGORY_CLASSES = {
    "other_lower_case": ("Ll",),
    "upper_case": ("Lu", "Lt"),
    "caseless_letter": ("L", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "other": ("S", "Z", "C"),
}
CHARACTER_CLASSES = (*_LISTED_CLASSES, *_CATEGORY_CLASSES)
_IS_PLAIN_LETTER = np.isin(
    CHARACTER_CLASSES, ("vowel", "consonant", "other_lower_case", "caseless_letter")
)

_EDGE_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’¿¡"


@cache
def class_table() -> np.ndarray:
    """Build a lookup table from code point to class index in CHARACTER_CLASSES."""

    @cache
    def get_class_id(category: str) -> int:
        name = next(
            name
            for name, prefixes in _CATEGORY_CLASSES.items()
            if category.startswith(prefixes)
        )
        return CHARACTER_CLASSES.index(name)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_id, categories), np.uint8)
    for class_id, chars in enumerate(_LISTED_CLASSES.values()):
        table[list(map(ord, chars))] = class_id
    return table


def in_any_script(class_counts: np.ndarray) -> np.ndarray:
    """Merge all non-uppercase letter counts into one bin, comparable across most languages."""
    letter_counts = class_counts[..., _IS_PLAIN_LETTER].sum(axis=-1, keepdims=True)
    return np.concatenate(
        [letter_counts, class_counts[..., ~_IS_PLAIN_LETTER]], axis=-1
    )


def _encode_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the non-blank parts, returning (text indices, codes, dictionary)."""
    flattened = parts.flatten()
    is_nonblank = pc.and_not(pc.not_equal(flattened, ""), pc.ascii_is_space(flattened))
    encoded = pc.dictionary_encode(flattened.filter(is_nonblank))
    text_ids = pc.list_parent_indices(parts).filter(is_nonblank)
    return text_ids.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


class TextProfiles:
    """Word and character class statistics for a batch of non-null texts."""

    def __init__(self, texts: pa.Array, class_lookup: np.ndarray):
        self._texts = texts
        self.text_of_word, self.words, distinct_words = _encode_parts(
            pc.ascii_split_whitespace(texts)
        )
        self.plain_spellings = pc.utf8_lower(
            pc.utf8_trim(distinct_words, _EDGE_PUNCTUATION)
        )
        self.n_words = self._per_text(self.text_of_word)

        utf32_bytes = raw_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
        bin_idx = offsets_to_segment_ids(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        ) * len(CHARACTER_CLASSES)
        bin_idx += class_lookup[np.frombuffer(utf32_bytes, "<u4")]
        shape = len(texts), len(CHARACTER_CLASSES)
        self.class_counts = np.bincount(bin_idx, minlength=shape[0] * shape[1]).reshape(
            shape
        )

    def count_of(self, character_class: str) -> np.ndarray:
        """Count the characters of the given class in each text."""
        return self.class_counts[:, CHARACTER_CLASSES.index(character_class)]

    def repeated_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line of that text."""
        text_ids, line_ids, _ = _encode_parts(pc.split_pattern(self._texts, "\n"))
        keys = np.sort(text_ids << 32 | line_ids)
        return self._per_text(keys[~run_starts(keys)] >> 32)

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by a word trigram repeated in that text."""
        text_ids = self.text_of_word.astype(np.int32)
        word_ids = self.words
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        keys = np.column_stack(
            [
                text_ids[starts],
                word_ids[starts],
                word_ids[starts + 1],
                word_ids[starts + 2],
            ]
        )
        trigrams = pa.Array.from_buffers(
            pa.binary(16), len(keys), [None, pa.py_buffer(keys)]
        )
        trigram_ids = pc.dictionary_encode(trigrams).indices.to_numpy()
        repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[repeated_starts[:, None] + np.arange(3)] = True
        return self._per_text(text_ids[is_covered])

    def _per_text(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self._texts))
