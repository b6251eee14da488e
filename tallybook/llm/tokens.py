"""Token ids of whole texts inside Spark tasks, with a memo of words.

Tokenizers that drop white space encode every word on its own, so the ids of a
text are its words' ids end to end. Most words repeat; each worker process
keeps the ids of those it has met.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast, SparkContext

MEMO_WORDS = 600_000
# A Latin word and at most one full stop or comma, in UTF-8.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,]?)").fullmatch
LATIN_LETTERS = [chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)]


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(context: SparkContext, path: str) -> Broadcast:
    """Send a ``tokenizers`` file (a few MB) to the executors."""
    with open(path, encoding="utf-8") as f:
        return context.broadcast(f.read())


def word_encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids as little-endian unsigned 32-bit integers."""
    # Task code is sent by value, so what outlives a task is kept under a module name.
    kept = sys.modules.setdefault("corpus_token_memo", types.ModuleType("corpus_token_memo")).__dict__
    key = zlib.crc32(definition.encode())
    if key not in kept:
        kept[key] = _encoder(definition)
    return kept[key]


def _encoder(definition: str) -> Callable[[bytes], bytes]:
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)

    def slow(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    if slow("An ox.\n So") != slow("An") + slow("ox.") + slow("So"):
        return lambda text: slow(text.decode())

    # Plain words can skip the normalizer: they are lower-cased here if it does so.
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    table = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in LATIN_LETTERS}
    model = tokenizer.model
    marks = {mark: slow(mark.decode()) for mark in (b".", b",")} | {b"": b""}

    def fast(word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(word.lower().translate(table))])

    plain = all(slow(w + ".") == fast(w) + marks[b"."] for w in ("Straße", "ÉTÉ", "THE", "año", "unbelievably"))

    class Memo(dict):
        def __missing__(self, word: bytes) -> bytes:
            simple = PLAIN_WORD(word) if plain else None
            ids = self[word] = fast(simple[1].decode()) + marks[simple[2]] if simple else slow(word.decode())
            return ids

    memo = Memo()

    def encode(text: bytes) -> bytes:
        if len(memo) > MEMO_WORDS:
            memo.clear()
        # Case is dropped first where the tokenizer drops it; special tokens only count as written.
        return b"".join(map(memo.__getitem__, (text.lower() if plain and b"<|" not in text else text).split()))

    return encode


def encoded(batches: Iterator, definition: str, text: str = "text") -> Iterator[tuple]:
    """Each Arrow batch with an iterator over the ids of its texts; a null text is empty."""
    import pyarrow as pa

    encode = word_encoder(definition)
    for batch in batches:
        yield batch, (encode(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(text).cast(pa.large_binary()))
