"""Encode texts with a byte-level BPE vocabulary, and decode them again.

A text is split into words as the vocabulary's tokenizer splits it. The words
that a task meets for the first time are merged together: their bytes stand in
one flat array of symbols, and each round replaces the pair of lowest rank of
every word at once. Ranks come from a binary search over the sorted pairs.

Encoded texts are packed as unsigned 32-bit little-endian numbers, as training
shards store them: ``numpy.frombuffer(tokens, "<u4")`` reads them.

* NULL and empty texts have no tokens, and no tokens decode to an empty text.
* Texts and words may have any length. Memory is bounded by the longest text.
* Rows are independent: ties, repeated rows and empty tables need no rule.
* A column of the input with an output's name is replaced; others are kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: The words of byte-level BPE: contractions, letters, digits and signs, each with a space before them, and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Later characters may belong to another class in the tokenizer's edition of Unicode, so it splits such texts itself.
SETTLED = "՗"
#: The rank of pairs that are never merged.
NEVER = np.iinfo(np.int64).max
#: Words of more bytes are merged one by one.
LONG = 512
#: Characters split at once, and words whose tokens a task remembers.
AT_ONCE, REMEMBERED = 1 << 18, 1 << 17


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary as arrays."""

    first: np.ndarray  #: the token of each byte
    pairs: np.ndarray  #: mergeable pairs, sorted; the left token in the upper 32 bits
    ranks: np.ndarray  #: the rank of each of these pairs
    merged: np.ndarray  #: what the pair of each rank becomes
    spelled: dict[int, bytes]  #: the bytes of each token
    special: dict[str, int]  #: strings that are one token wherever they stand
    longest: int  #: bytes of the longest token


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a ``tokenizers`` file; ValueError if it isn't plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, split = told["model"], told["pre_tokenizer"] or {}
    added = told["added_tokens"]
    if (model["type"], split.get("type"), split.get("add_prefix_space"), told["normalizer"]) != ("BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added):
        raise ValueError(f"{path} has special tokens that depend on what stands beside them")
    # Bytes are written as characters: visible ones as themselves, the others from U+0100 on, in order.
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ids = model["vocab"]
    special = {a["content"]: a["id"] for a in added}
    spell = lambda token: bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode()
    spelled = {i: spell(token) for token, i in [*ids.items(), *special.items()]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = (np.array([ids[t] for t in tokens], np.int64)
                           for tokens in zip(*[(a, b, a + b) for a, b in merges]))
    made = np.full(max(spelled) + 1, -1)
    made[merged] = np.arange(len(merged))
    if (np.maximum(made[left], made[right]) >= np.arange(len(merged))).any():
        raise ValueError(f"{path} merges tokens before they are made")
    order = np.argsort(left << 32 | right)
    first = np.array([ids[c] for c in sorted(byte, key=byte.get)], np.int64)
    return Vocabulary(first, (left << 32 | right)[order], order, merged, spelled, special, max(map(len, spelled.values())))


def _lowest_near(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank within ``reach`` places of each place, by minima over windows of doubling width."""
    beside = np.full(reach, NEVER)
    low, width = np.concatenate([beside, ranks, beside]), 1
    while width <= 2 * reach:
        step = min(width, 2 * reach + 1 - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The packed tokens of each word.

    In words of at most LONG bytes, each round merges the pair of lowest rank.
    A longer word, which must come alone, would need a round for each of its
    ranks. There, a pair is merged if no lower rank stands near enough to reach
    it within one token, so rounds depend on the longest token and not on the word.
    """
    v = vocabulary
    alone = len(words) == 1 and len(words[0]) > LONG
    symbols = v.first[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done = []
    while len(symbols):
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(v.pairs, pairs), len(v.pairs) - 1)
        ranks = np.append(np.where((v.pairs[at] == pairs) & (word[:-1] == word[1:]), v.ranks[at], NEVER), NEVER)
        if alone:
            low = _lowest_near(ranks, v.longest)
            going = np.full(len(symbols), (ranks < NEVER).any())
        else:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            low = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            going = low < NEVER
        done.append((word[~going], symbols[~going]))
        symbols, word, ranks, low = symbols[going], word[going], ranks[going], low[going]
        # Where one symbol repeats, its pairs overlap. They are merged from the left, every other one.
        place = np.arange(len(ranks))
        run = np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, place, 0))
        lowest = (ranks == low) & (ranks < NEVER)
        merge = np.flatnonzero(lowest & lowest[run] & ((place - run) % 2 == 0))
        symbols[merge] = v.merged[ranks[merge]]
        symbols, word = np.delete(symbols, merge + 1), np.delete(word, merge + 1)
    word, symbols = (np.concatenate(part) for part in zip(*done)) if done else (word, symbols)
    order = np.argsort(word, kind="stable")
    packed = symbols[order].astype("<u4").tobytes()
    ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _split(text: str, special: regex.Pattern | None) -> list[str]:
    """The words of ``text``; special tokens are words of their own."""
    if special is not None and special.search(text):
        return [w for i, part in enumerate(special.split(text)) for w in ([part] if i % 2 else _split(part, None))]
    if text.isascii() or max(text) <= SETTLED:
        return WORDS.findall(text)
    return [text[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def _portions(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """``texts`` in lists of about AT_ONCE characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= AT_ONCE:
            yield portion
            portion, size = [], 0
    yield portion


def packed_tokens(texts: Iterable[str | None], vocabulary: Vocabulary, known: dict[str, bytes]) -> Iterator[bytes]:
    """The packed tokens of each text. ``known`` keeps those of words between calls."""
    names = sorted(vocabulary.special, key=len, reverse=True)
    special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None
    for portion in _portions(texts):
        split = [_split(text, special) for text in portion]
        if len(known) > REMEMBERED:
            known.clear()
        known |= {name: np.array(i, "<u4").tobytes() for name, i in vocabulary.special.items()}
        new = set().union(*split) - known.keys()
        long = [w for w in new if len(w.encode()) > LONG]
        short = list(new.difference(long))
        known.update(zip(short, merge_words([w.encode() for w in short], vocabulary)))
        known.update((w, merge_words([w.encode()], vocabulary)[0]) for w in long)
        yield from (b"".join(map(known.__getitem__, words)) for words in split)
        for w in long:
            del known[w]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``tokens``, the packed tokens of ``text``, and their number ``n_tokens``."""
    vocabulary = read_vocabulary(tokenizer_file)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            yield pd.Series(list(packed_tokens(texts, vocabulary, known)), dtype=object)

    return docs.withColumn("tokens", encode("text")).withColumn(
        "n_tokens", F.floor(F.octet_length("tokens") / 4).cast("long"))


def decode_tokens(tokens: Column, tokenizer_file: str) -> Column:
    """The text of packed tokens, special ones included. Unknown tokens are left out; broken characters become U+FFFD."""
    spelled = read_vocabulary(tokenizer_file).spelled

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        text = lambda ids: b"".join([spelled.get(i, b"") for i in np.frombuffer(ids or b"", "<u4").tolist()])
        return pd.Series([text(ids).decode("utf-8", "replace") for ids in packed], dtype=object)

    return decode(tokens)
