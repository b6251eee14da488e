"""Token counts of whole texts by byte-pair merging, without the tokens.

The symbols of a word form a linked list, its adjacent pairs a heap ordered by merge
rank. The lowest pair is merged until none is left; every merge makes one token less.
The tokenizer's file supplies the merges and the rules that cut a text into words.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import types
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.tokens import load_tokenizer, tokenizer_path

MEMO_WORDS = 500_000
MEMO_WORD_BYTES = 64  # longer words hardly ever come again
POSITION_BITS = 40


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many symbols are left when every possible merge is made, the lowest rank first.

    ``merges`` gives the rank and the resulting symbol of a pair. Of equal pairs the
    leftmost goes first. ``symbols`` is used up.
    """
    size = left = len(symbols)
    following, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [merges[pair][0] << POSITION_BITS | at for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(heap)
    while heap:
        rank, at = divmod(heapq.heappop(heap), 1 << POSITION_BITS)
        after = following[at]
        found = merges.get((symbols[at], symbols[after])) if after < size else None
        if found is None or found[0] != rank:
            continue  # an earlier merge took one of the two
        symbols[at], symbols[after] = found[1], -1
        left -= 1
        following[at] = after = following[after]
        if after < size:
            before[after] = at
            if pair := merges.get((symbols[at], symbols[after])):
                heapq.heappush(heap, pair[0] << POSITION_BITS | at)
        if (first := before[at]) >= 0 and (pair := merges.get((symbols[first], symbols[at]))):
            heapq.heappush(heap, pair[0] << POSITION_BITS | first)
    return left


def token_counter(definition: str) -> Callable[[bytes], int]:
    """A function from UTF-8 text to its number of tokens, kept for the life of the process."""
    # Task code is sent by value, so what outlives a task is kept under a module name.
    kept = sys.modules.setdefault("corpus_token_counts", types.ModuleType("corpus_token_counts")).__dict__
    key = zlib.crc32(definition.encode())
    if key not in kept:
        kept[key] = _counter(definition)
    return kept[key]


def _counter(definition: str) -> Callable[[bytes], int]:
    from tokenizers import Tokenizer

    rules = json.loads(definition)
    model = rules["model"]
    odd = [name for name in ("unk_token", "continuing_subword_prefix", "dropout", "byte_fallback", "ignore_merges") if model.get(name)]
    odd += [t["content"] for t in rules["added_tokens"] if t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]]
    if model["type"] != "BPE" or odd:
        raise ValueError(f"only plain byte-pair merging is supported, not {model['type']} with {odd}")
    vocabulary, ending = model["vocab"], model.get("end_of_word_suffix") or ""
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
    tokenizer = Tokenizer.from_str(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    cut = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text, None)]
    specials = [t["content"] for t in rules["added_tokens"]]
    between = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

    class Parts(dict):
        """Tokens of each part that the tokenizer's rules cut out."""

        def __missing__(self, part: str) -> int:
            symbols = [vocabulary.get(c) for c in part[:-1]] + [vocabulary.get(part[-1] + ending)]
            count = merged_length([s for s in symbols if s is not None], merges)
            if len(part) <= MEMO_WORD_BYTES:
                self[part] = count
            return count

    parts = Parts()

    def count(text: str) -> int:
        plain = between.split(text)
        return len(plain) - 1 + sum(parts[part] for piece in plain if piece for part, _ in cut(normalize(piece)) if part)

    class Words(dict):
        def __missing__(self, word: bytes) -> int:
            tokens = count(word.decode())
            if len(word) <= MEMO_WORD_BYTES:
                self[word] = tokens
            return tokens

    words = Words()
    # Where white space is dropped, words count on their own. Case can be dropped first if the
    # tokenizer does so, unless that would make a special token or an accent follows a letter.
    apart = [p for p, _ in cut(normalize("An ox.\n So"))] == [p for w in ("An", "ox.", "So") for p, _ in cut(normalize(w))]
    lower = normalize("AZ") == "az"
    lowered_specials = [s.lower().encode() for s in specials]

    def count_words(text: bytes) -> int:
        if len(words) > MEMO_WORDS:
            words.clear()
        if len(parts) > MEMO_WORDS:
            parts.clear()
        if not apart:
            return count(text.decode())
        if lower and b"\xcc" not in text and b"\xcd" not in text:
            small = text.lower()
            text = text if any(s in small for s in lowered_specials) else small
        return sum(map(words.__getitem__, text.split()))

    return count_words


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Uses ``doc_id`` and ``text`` only. A null or empty text has no bytes and no tokens;
    repeated rows are counted each on its own. A run of letters without a break takes
    about 150 bytes of memory a letter while it is merged.
    """
    definition = load_tokenizer(docs.sparkSession.sparkContext, tokenizer)

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        count = token_counter(definition.value)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
            tokens = [count(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
