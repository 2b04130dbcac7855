"""Token ids of whole texts as compact binary columns.

A text becomes its byte-level BPE ids, stored as little-endian unsigned 32-bit
numbers: the form that training loaders map straight into memory.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_signs() -> dict[str, int]:
    """Sign -> byte of the byte-level alphabet: printable bytes stand for themselves,
    the others for the signs from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_ranks(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(token bytes -> id, special token -> id) of a byte-level BPE definition in JSON.

    Ids serve as merge ranks, so the merges must make tokens of rising ids.
    """
    parsed = json.loads(definition)
    vocabulary, signs = parsed["model"]["vocab"], _byte_signs()
    merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
    made = [vocabulary[a + b] for a, b in merges]
    if made != sorted(made):
        raise ValueError("the merges do not follow the order of the token ids")
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    return {bytes(signs[c] for c in token): i
            for token, i in vocabulary.items() if token not in special}, special


@lru_cache(maxsize=1)
def encoding_of(definition: str) -> tiktoken.Encoding:
    """The encoder of a definition; a Python worker keeps it for all its tasks."""
    ranks, special = load_ranks(definition)
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: Column, tokenizer: str) -> Column:
    """Binary column of the ids of each text; NULL has none.

    `tokenizer` is the path of a byte-level BPE definition, read where this is called.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = encoding_of(definition)
        return pa.array(
            (encoding.encode_to_numpy(t.as_py() or "", allowed_special="all").astype("<u4").tobytes()
             for t in texts), pa.binary())

    # Else Spark encodes every text again for each filter on the ids.
    return encode.asNondeterministic()(text)
