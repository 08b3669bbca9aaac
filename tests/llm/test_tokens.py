"""The word-by-word encoder produces the same token IDs as the reference tokenizer."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from fundscope.llm.tokens import Encoder, Vocabulary, byte_vocabulary, word_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [*" \n\t\r.,!?'\"#$)-_09sΣİéß日\u0301\u00a0\u2003\u3000\x85\x1c"]
FRAGMENTS += ["the", "Ab", "'ll", "  "]
TEXTS = (
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join) | st.text()
)


def reference_token_ids(vocabulary: Vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.literal_specials
    encodings = tokenizer.encode_batch(list(texts), add_special_tokens=False)
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in encoder.documents(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("choose", [byte_vocabulary, word_vocabulary])
def test_encoder_matches_tokenizer_on_arbitrary_text(choose):
    vocabulary = choose()
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "ends in\n\n", "space"]

    @settings(max_examples=1500, deadline=None, database=None)
    @given(TEXTS)
    def collect_examples(text):
        texts.append(text)

    collect_examples()
    encoder = Encoder(
        Path(vocabulary.path).read_text("utf-8"), vocabulary, remembered_words=300
    )
    assert (
        encode_texts(encoder, texts)
        == encode_texts(encoder, texts)
        == reference_token_ids(vocabulary, texts)
    )


def test_falls_back_to_whole_texts_when_word_splitting_is_unsupported(tmp_path):
    tokenizer = Tokenizer.from_file(byte_vocabulary().path)
    tokenizer.normalizer = normalizers.Prepend("» ")
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    vocabulary = Vocabulary(path, 70_000)
    texts = ["one two, three", ""]
    assert encode_texts(
        Encoder(tokenizer.to_str(), vocabulary), texts
    ) == reference_token_ids(vocabulary, texts)
