"""Encoding texts with a `tokenizers` file, each distinct chunk between spaces only once."""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Distinct chunks that one worker remembers at most before it starts afresh.
CACHE_ENTRIES = 300_000
# What may follow a word; apostrophes are left out, since they start endings such as 's.
MARKS = string.punctuation.replace("'", "")
# Anything but visible ASCII and the Latin and Cyrillic letters that lower-case to one letter.
OTHER = re.compile("[^!-~À-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ]")


class WordEncoder:
    """Turns texts into little-endian unsigned ids.

    When the tokenizer drops white space and cuts letters, digits and marks
    apart, what stands between two spaces is encoded alike everywhere. Such
    chunks are remembered. A new chunk that is a plain word with marks behind
    it goes straight to the model, any other through the whole tokenizer.
    Tokenizers that work differently encode whole texts.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.type = np.dtype("<u2" if self.whole.get_vocab_size(with_added_tokens=True) <= 2**16 else "<u4")
        self.drops_space = self._drops_space(json.loads(definition))
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    @staticmethod
    def _drops_space(spec: dict) -> bool:
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return (steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in cuts] == ["Split", "ByteLevel"]
                and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["use_regex"]
                and cuts[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
                and not any(" " in x["content"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"]))

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.type).tobytes() for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            shown = piece if piece.isascii() else self.to_bytes.pre_tokenize_str(piece)[0][0]
            known = np.array([token.id for token in self.model.tokenize(shown)], self.type).tobytes()
            self.pieces[piece] = known
        return known

    def _learn(self, chunks: set[str]) -> None:
        if len(self.chunks) > CACHE_ENTRIES:
            self.chunks, self.pieces = {}, {"": b""}
        rest = []
        for chunk in chunks:
            if chunk not in self.chunks:
                word = chunk.rstrip(MARKS)
                if word.isalpha() and not OTHER.search(word):
                    self.chunks[chunk] = self._piece(word.lower()) + self._piece(chunk[len(word):])
                else:
                    rest.append(chunk)
        self.chunks.update(zip(rest, self._whole(rest)))

    def encode(self, text: str) -> bytes:
        if not self.drops_space:
            return self._whole([text])[0]
        chunks = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.chunks.__getitem__, chunks))
        except KeyError:
            self._learn(set(chunks))
            return b"".join(map(self.chunks.__getitem__, chunks))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """The worker's encoder, which keeps what it has learned from one task to the next."""
    return WordEncoder(definition)
