"""Fragment-wise encoding and decoding against the tokenizer library on whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm.bpe_codec import ID, Codec, decode_ids, documents_encoded_and_decoded, encode_texts
from demandcast.llm.tokenizers_folder import tokenizer_file
from tests.llm.conftest import texts

# Made-up bits of text around which the splitting pattern changes its mind.
BITS = ["'s", "'ll", "'", "''", "’", " ", "  ", "\n", "\n\n", "\t", "\u0085", " ", "　", "​", "!", "?", "...", "5", "½", "the", " of", "x",
        "q", "Don't", "é", "é", "漢字", "Ж", "😀", "<|endoftext|>", "<|", "\x00", "\x1c"]


@pytest.fixture(scope="module")
def definition():
    return open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()


def test_fragments_encode_as_in_whole_texts(definition):
    codec, library, pick = Codec(definition), Tokenizer.from_str(definition), random.Random(7)
    made = ["".join(pick.choices(BITS, k=pick.randrange(1, 12))) for _ in range(20_000)]
    for text in [*made, *filter(None, texts().values())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), ID).tolist() == ids, text
        assert codec.decode(np.array(ids, ID).tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_decoding_ids_that_are_no_valid_text(definition):
    codec, library, pick = Codec(definition), Tokenizer.from_str(definition), random.Random(8)
    for _ in range(2000):
        ids = [pick.randrange(50_257) for _ in range(5)]
        assert codec.decode(np.array(ids, ID).tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_documents_come_back_whole(with_odd_ids):
    coded = decode_ids(encode_texts(with_odd_ids, output="row"), ids="row", output="block")
    rows = coded.select("doc_id", "text", "block", "size").collect()
    assert len(rows) == len(texts()) + 3
    assert all(row.block == (row.text or "") and row.size == "own" for row in rows)
    assert encode_texts(with_odd_ids.limit(0)).count() == 0


def test_checksums_of_documents(spark, documents, definition, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_str(definition)
    found = {row.doc_id: row for row in documents_encoded_and_decoded(spark, str(tmp_path)).collect()}
    for doc_id, text in texts().items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[doc_id].n_tokens, found[doc_id].ids_sha256, found[doc_id].decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        Codec(open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read())
