"""Token files and token counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandcast.config import new_run_folder
from demandcast.llm import token_counts, token_files
from demandcast.llm.tokenizers_folder import tokenizer_file
from demandcast.llm.word_encoder import WordEncoder
from tests.llm.conftest import texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_token_files_hold_every_text_in_order(spark, documents, tokenizer):
    folder = new_run_folder(spark, "test-token-files")
    manifest = token_files.write_token_files(documents, folder)
    found = {row.doc_id: row for row in token_files.read_documents(spark, folder).collect()}
    start, stream = 0, []
    for doc_id, text in sorted(texts().items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    shards = [token_files.open_shard(folder, row.shard, row.width)[0] for row in manifest.orderBy("base").collect()]
    assert all(isinstance(x, np.memmap) for x in shards)
    assert np.concatenate(shards).tolist() == stream


def test_token_files_with_odd_ids_and_without_rows(spark, with_odd_ids):
    folder = new_run_folder(spark, "test-token-files")
    token_files.write_token_files(with_odd_ids, folder)
    rows = token_files.read_documents(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None] + sorted([*texts(), 5])
    empty = new_run_folder(spark, "test-token-files")
    assert token_files.write_token_files(with_odd_ids.limit(0), empty).count() == 0
    assert token_files.read_documents(spark, empty).count() == 0


@pytest.mark.parametrize("text", ["it's can't 'S", "Foo<|endoftext|> a<|startoftext|>.", "İstanbul ΑΣ é ﬁ ½ _a_ \x1cq \x85z", "Łódź... Иван, Й", "a\tb\r\n c"])
def test_chunks_encode_as_in_whole_texts(tokenizer, text):
    encoder = WordEncoder(tokenizer.to_str())
    assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_encode_whole_texts():
    definition = open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()
    encoder = WordEncoder(definition)
    text = "Two  spaces,\n and a Name"
    assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == Tokenizer.from_str(definition).encode(text).ids


@pytest.mark.parametrize("common", [0, 2, 10**6])
def test_token_counts_add_up_by_pre_token(documents, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {row.doc_id: row for row in token_counts.token_counts(documents, max_tokens=500).collect()}
    assert len(found) == len(texts())
    for doc_id, text in texts().items():
        n = len(model.encode(text or ""))
        assert (found[doc_id].n_bytes, found[doc_id].n_tokens, found[doc_id].over_limit) == (len((text or "").encode()), n, n > 500)


def test_token_counts_with_odd_ids(documents, with_odd_ids):
    once = {row.doc_id: row.n_tokens for row in token_counts.token_counts(documents).collect()}
    found = {row.doc_id: row.n_tokens for row in token_counts.token_counts(with_odd_ids).collect()}
    assert found == once | {5: 2 * once[5], None: once[6] + once[41]}
    assert token_counts.token_counts(documents.limit(0)).count() == 0
