"""Byte-pair encoding and decoding of whole texts, piece by piece between certain cuts.

Two bytes that stand next to each other in no token of the vocabulary are never merged.
A text can be cut between them, its fragments encoded on their own and the ids put one
after the other. Fragments repeat, so each distinct one is encoded once in a worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from demandcast.llm import corpus
from demandcast.llm.tokenizers_folder import tokenizer_file

# Distinct fragments that a worker remembers at most before it starts afresh.
CACHE_ENTRIES = 300_000
ID = np.dtype("<u4")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself when visible, else the next one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(i): i for i in visible} | {chr(0x100 + i): octet for i, octet in enumerate(hidden)}


class Codec:
    """Encodes and decodes with a byte-level `tokenizers` file that splits texts by the usual pattern."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if (spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}):
            raise ValueError("only plain byte-level vocabularies can be encoded fragment by fragment")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [x["content"] for x in spec["added_tokens"]]
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"] for x in spec["added_tokens"]):
            raise ValueError("added tokens that take in what stands around them are not supported")
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        letters = byte_letters()
        tokens = {number: bytes(letters[x] for x in token) for token, number in spec["model"]["vocab"].items()}
        self.inside = np.zeros((256, 256), bool)
        for token in tokens.values():
            self.inside[list(token[:-1]), list(token[1:])] = True
        tokens.update((x["id"], x["content"].encode()) for x in spec["added_tokens"])
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.joined = self._never_cut()
        self.known: dict[bytes, bytes] = {}

    def _never_cut(self) -> np.ndarray:
        """Which pairs of bytes keep together: those inside tokens, and those where the splitting pattern looks across.

        White space belongs to what follows, and an apostrophe starts an ending
        such as 's only behind a letter or digit. No character is cut apart.
        """
        joined = self.inside.copy()
        joined[:, 0x80:0xC0] = True
        joined[:0x21] = True
        joined[:, ord("'")] = True
        word = [i for i in range(128) if chr(i).isalnum()]
        joined[word, ord("'")] = self.inside[word, ord("'")]
        return joined

    def fragments(self, text: bytes) -> list[bytes]:
        """The text, cut wherever no token and no rule of the splitting pattern reaches across."""
        octets = np.frombuffer(text, np.uint8)
        last, following = octets[:-1], octets[1:]
        cut = ~self.joined[last, following]
        if not text.isascii():
            # White space beyond ASCII: U+0085, U+00A0, and characters of three bytes with these endings.
            before = np.concatenate([[np.uint8(0)], octets[:-2]])
            cut &= ~((before == 0xC2) & ((last == 0x85) | (last == 0xA0)))
            cut &= ~(((before == 0x80) | (before == 0x81) | (before == 0x9A))
                     & ((last <= 0x8A) | (last == 0x9F) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF)) & (last >= 0x80))
        ends = (np.flatnonzero(cut) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        fragments = self.fragments(text.encode())
        try:
            return b"".join(map(self.known.__getitem__, fragments))
        except KeyError:
            if len(self.known) > CACHE_ENTRIES:
                self.known = {}
            for fragment in fragments:
                if fragment not in self.known:
                    found = self.tokenizer.encode(fragment.decode(), add_special_tokens=False)
                    self.known[fragment] = np.array(found.ids, ID).tobytes()
            return b"".join(map(self.known.__getitem__, fragments))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        if self.special is None or not self.special.search(text):
            return self._encode_plain(text)
        parts = self.special.split(text)
        return b"".join(np.array([self.tokenizer.token_to_id(x)], ID).tobytes() if i % 2 else self._encode_plain(x)
                        for i, x in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that are no valid text become replacement characters, unknown ids nothing."""
        numbers = np.frombuffer(ids, ID)
        known = numbers[numbers < len(self.tokens)].tolist()
        return b"".join(map(self.tokens.__getitem__, known)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    """The worker's codec, which keeps what it has learned from one task to the next."""
    return Codec(definition)


def _with_column(rows: DataFrame, tokenizer: str | None, source: str, output: str, kind, convert) -> DataFrame:
    definition = rows.sparkSession.sparkContext.broadcast(open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
    kept = [x for x in rows.columns if x != output]
    schema = StructType([*[rows.schema[x] for x in kept], StructField(output, kind)])
    arrow = pa.binary() if isinstance(kind, BinaryType) else pa.string()

    def run(batches):
        codec = _codec(definition.value)
        for batch in batches:
            made = pa.array([convert(codec, x.as_py()) for x in batch[source]], arrow)
            yield pa.RecordBatch.from_arrays([*[batch[x] for x in kept], made], [*kept, output])

    return rows.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text, as little-endian unsigned 32-bit numbers in one binary value.

    ``tokenizer`` is the path of a byte-level `tokenizers` file. A null text has
    no ids, just as an empty one. Special tokens inside a text get their own
    id. A column named ``output`` is replaced; all other columns and rows stay.
    """
    return _with_column(docs, tokenizer, text, output, BinaryType(), lambda codec, x: codec.encode(x or ""))


def decode_ids(rows: DataFrame, tokenizer: str | None = None, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text that such ids stand for; null ids give an empty text."""
    return _with_column(rows, tokenizer, ids, output, StringType(), lambda codec, x: codec.decode(x or b""))


def documents_encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text decoded from them."""
    docs = corpus.read_corpus(spark, data_dir).select("doc_id", "text")
    coded = decode_ids(encode_texts(docs).select("doc_id", "token_ids"))
    return coded.select("doc_id", (F.octet_length("token_ids") / ID.itemsize).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
