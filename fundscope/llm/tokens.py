"""Encode text as token ids using a pretrained `tokenizers` vocabulary."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundscope.llm.batches import raw_bytes, row_slices

WORD_CACHE_SIZE = 650_000
_SHORT_WORD_BYTES = 32
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 128

# Markers that vocabularies use for the first or last token of a word.
_WORD_PREFIXES = ("Ġ", "▁")
_WORD_SUFFIX = "</w>"
_PROBE_TEXT = "It's one of the  best,\n in the end: 1 2 3 , (a b) é ß. \n\nOf the U.S.A!\nIs it?* No... "


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# The last four values are the lead bytes of multi-byte UTF-8 whitespace characters.
_MAY_BEGIN_SPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = _byte_mask(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)))
_IS_SPACE = _byte_mask(b" \n")
_IS_PUNCTUATION = _byte_mask(b'!"#$%&)*,.:;?')


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the EOS token id appended to every document.

    With `literal_specials`, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    literal_specials: bool = False


def _resolve_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lossless byte-level BPE vocabulary. `folder` defaults to $TOKENIZER_DIR."""
    return Vocabulary(
        _resolve_tokenizer_path(folder, "byte_bpe_50k.json"),
        50_256,
        literal_specials=True,
    )


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercasing BPE vocabulary with end-of-word markers.

    `folder` defaults to $TOKENIZER_DIR.
    """
    return Vocabulary(_resolve_tokenizer_path(folder, "word_bpe_49k.json"), 1)


def _split_texts(texts: pa.Array, into_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts into a flat array of words with per-text offsets.

    A word starts at its leading space, or at punctuation that follows a letter. Texts are left
    whole if `into_words` is false.
    """
    data, offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if into_words:
        candidates = np.flatnonzero(data[1:-1] < 0x40) + 1
        prev_byte = data[candidates - 1]
        curr_byte = data[candidates]
        next_byte = data[candidates + 1]
        is_leading_space = _IS_SPACE[curr_byte] & ~_MAY_BEGIN_SPACE[next_byte]
        is_boundary[candidates] = is_leading_space | (
            _IS_PUNCTUATION[curr_byte] & _IS_LETTER[prev_byte]
        )
        # Do not split at a text's last byte, since its lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class Encoder:
    """Caching tokenizer wrapper that produces the same ids but encodes each distinct word once.

    Most tokenizers never merge across word boundaries, so text can be split into words and their
    ids looked up. If a tokenizer fails this check on a probe text, whole texts are encoded instead.
    The first `remembered_words` short words are cached for later texts.
    """

    def __init__(
        self,
        definition: str,
        vocabulary: Vocabulary,
        remembered_words: int = WORD_CACHE_SIZE,
    ):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = vocabulary.literal_specials
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self.dtype = np.dtype(
            "<u2" if max(len(tokens) - 1, vocabulary.end_id) < 1 << 16 else "<u4"
        )
        self._opens_word = np.array(
            [token.startswith(_WORD_PREFIXES) for token in tokens]
        )
        self._closes_word = np.array([token.endswith(_WORD_SUFFIX) for token in tokens])
        self._end = np.array([vocabulary.end_id], self.dtype)
        self._remembered_words = remembered_words
        self._known: dict[str, bytes] = {}

        probe = _PROBE_TEXT + " ".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        words = _split_texts(pa.array([probe]), into_words=True)[0].to_pylist()
        self._by_words = [b"".join(self._encode_each(words))] == self._encode_each(
            [probe]
        )

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, followed by the EOS id."""
        for rows in row_slices(texts, _SLICE_BYTES):
            words, word_offsets = _split_texts(texts[rows], self._by_words)
            dict_array = pc.dictionary_encode(words)
            ids_by_word = pa.array(
                self._look_up(dict_array.dictionary), pa.large_binary()
            )
            data, byte_offsets = raw_bytes(ids_by_word.take(dict_array.indices))
            for start, end in pairwise(byte_offsets[word_offsets].tolist()):
                yield np.concatenate([data[start:end].view(self.dtype), self._end])

    def _look_up(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = list(map(self._known.get, words))
        alpha_misses, other_misses = [], []
        for i in [i for i, ids in enumerate(ids_by_word) if ids is None]:
            is_alpha_word = (
                self._by_words and words[i][0] == " " and words[i][1:].isalpha()
            )
            (alpha_misses if is_alpha_word else other_misses).append(i)
        for cache_misses, encode in (
            (alpha_misses, self._encode_together),
            (other_misses, self._encode_each),
        ):
            for batch in batched(cache_misses, _WORDS_PER_CALL):
                for i, ids in zip(batch, encode([words[i] for i in batch])):
                    ids_by_word[i] = ids
                    if (
                        len(words[i]) <= _SHORT_WORD_BYTES
                        and len(self._known) < self._remembered_words
                    ):
                        self._known[words[i]] = ids
        return ids_by_word

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one string (twice as fast), then split on word boundary markers."""
        ids = np.frombuffer(self._encode_each(["".join(words)])[0], self.dtype)
        boundaries = (
            np.flatnonzero(self._closes_word[ids[:-1]] | self._opens_word[ids[1:]]) + 1
        )
        if len(boundaries) != len(words) - 1:
            return self._encode_each(words)
        return [
            ids[start:end].tobytes()
            for start, end in pairwise([0, *boundaries.tolist(), len(ids)])
        ]


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that gets the current worker's encoder.

    Executors do not need the tokenizer file. Python workers reuse broadcast values across tasks,
    so the encoder is stored in the broadcast value and its word cache is built once per worker.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], vocabulary
            )
        return broadcast.value["encoder"]

    return get_encoder
