"""Score texts for toxicity, also where insults are disguised.

A character language model of the corpus restores words written with look-alike
signs, spread letters or repeated letters; a word model learned from labelled
documents then scores the text as restored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilwork.llm.text import stored

#: Letters that the language model knows; every other character ends a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Letters that a sign may stand for.
SIGNS = {"4": "a", "@": "a", "8": "b", "3": "e", "€": "e", "6": "g", "9": "g", "1": "il", "!": "il", "|": "il",
         "0": "o", "5": "s", "$": "s", "7": "t", "+": "t", "2": "z"}
_SIGN = "".join(map(re.escape, SIGNS))
_LETTER = f"a-z{LETTERS[26:]}"
WORD = re.compile(f"[{_LETTER}]+")
#: Words that may be disguised: signs among letters, letters set apart, a letter three times or more.
#: Each word is tried from its start only, so time grows with its length and not the square of it.
DISGUISED = re.compile(
    rf"(?<![{_LETTER}{_SIGN}])(?:[{_LETTER}{_SIGN}][ ._*-]){{3,}}[{_LETTER}{_SIGN}](?![{_LETTER}{_SIGN}])"
    rf"|(?<![{_LETTER}{_SIGN}])[{_LETTER}{_SIGN}]*(?:[{_LETTER}][{_SIGN}]+[{_LETTER}]|[@$0-9][{_LETTER}]{{2}}|([{_LETTER}])\1\1)[{_LETTER}{_SIGN}]*")
#: One character four times or more, also set apart. Three tell as much, so how far a word is stretched makes no difference.
STRETCHED = re.compile(r"([^ ._*-])(?:[ ._*-]?\1){3,}")
#: Longest word whose reading is remembered, in characters. Longer ones seldom come again.
REMEMBERED = 40
#: Costs, in natural logarithms, of reading a sign as a letter and of leaving out a repeated letter or a separator.
READ_SIGN, LEAVE_OUT = 1.0, 0.5

Model = dict[str, float]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from the texts of all documents.

    Every task counts with arrays and sends one row per letter triple, so what
    reaches the driver is bounded by the alphabet: 59 cubed numbers.
    """
    size = len(LETTERS) + 1
    code = np.zeros(0x250, np.int64)
    for i, c in enumerate(LETTERS):
        code[ord(c)] = i + 1
        if len(c.upper()) == 1 and ord(c.upper()) < len(code):
            code[ord(c.upper())] = i + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size**3, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                for at in range(0, len(text), 1 << 20):
                    points = np.frombuffer(("  " + text[at:at + (1 << 20)] + " ").encode("utf-32-le", "replace"), np.uint32)
                    x = code[np.where(points < len(code), points, 0)]
                    total += np.bincount((x[:-2] * size + x[1:-1]) * size + x[2:], minlength=size**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    counts = docs.select("text").mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    table = np.full(size**3, 0.1)
    for row in counts.toLocalIterator():
        table[row["triple"]] += row["n"]
    table = table.reshape(size, size, size)
    return np.log(table / table.sum(2, keepdims=True))


def restorer(model: np.ndarray):
    """A function that reads a disguised word: the likeliest letters behind it (Viterbi over its character lattice)."""
    known = {c: i + 1 for i, c in enumerate(LETTERS)}

    def read(word: str) -> str:
        # A state is the last two letters written; it keeps its best score and text. A text is its last letter
        # and the text before it, so that a step takes the same time at any length.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for i, c in enumerate(word):
            options = [(c, 0.0)] if c in known else [(x, -READ_SIGN) for x in SIGNS.get(c, "")]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def offer(state: tuple[int, int], score: float, text: tuple | None) -> None:
                if state not in after or score > after[state][0]:
                    after[state] = (score, text)

            for (a, b), (score, text) in states.items():
                for letter, cost in options:
                    k = known[letter]
                    offer((b, k), score + cost + model[a, b, k], (letter, text))
                if not options or i and word[i - 1] == c:
                    offer((a, b), score - LEAVE_OUT, text)
            states = after
        text = max(((score + model[a, b, 0], text) for (a, b), (score, text) in states.items()), key=lambda x: x[0])[1]
        letters = []
        while text:
            letter, text = text
            letters.append(letter)
        return "".join(reversed(letters))

    remembered = lru_cache(maxsize=100_000)(read)

    def restore(word: str) -> str:
        word = STRETCHED.sub(r"\1\1\1", word)
        return remembered(word) if len(word) <= REMEMBERED else read(word)

    return restore


def features(text: str | None, restore) -> set[str]:
    """The words of ``text``, as written and as restored, and their beginnings of 4 and 5 letters (marked with ``-``)."""
    lowered = (text or "").lower()
    said = set(WORD.findall(lowered))
    for found in DISGUISED.finditer(lowered):
        said.add(restore(found[0]))
    return said | {w[:4] + "-" for w in said if len(w) > 4} | {w[:5] + "-" for w in said if len(w) > 5}


def fit(labelled: DataFrame, characters: np.ndarray, certainty: float = 4.0, most: int = 5_000) -> Model:
    """Weights of the words that mark toxic documents; the weight of ``""`` is that of a text without any.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1; rows with NULL are left out).
    A word's weight is its log odds ratio between toxic and other documents. It
    counts if it is at least ``certainty`` standard errors above 0; the ``most``
    surest words are used.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = restorer(characters)
        for batch in batches:
            for toxic, rows in batch.groupby("toxic"):
                seen = Counter(f for text in rows["text"] for f in features(text, restore))
                seen[""] = len(rows)
                yield pd.DataFrame({"word": list(seen), "toxic": int(toxic), "n": list(seen.values())})

    counts = (labelled.select("text", "toxic").filter("toxic is not null")
              .mapInPandas(count, "word string, toxic int, n long").groupBy("word")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
                   F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("c")))
    counts = stored(counts, "toxic_words")
    total = counts.filter("word = ''").first()
    if total is None or not total["t"]:
        return {"": -3.0}
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    ratio = F.log(t / (total["t"] + 1 - t)) - F.log(c / (total["c"] + 1 - c))
    marks = (counts.filter("word != '' and t > 1").withColumn("weight", ratio)
             .withColumn("sure", F.col("weight") / F.sqrt(1 / t + 1 / c))
             .filter((F.col("sure") >= certainty) & (F.col("weight") >= 4))
             .orderBy(F.desc("sure"), "word").limit(most))
    prior = math.log(total["t"] / (total["c"] + 1))
    return {"": min(prior, -1.0), **{r["word"]: r["weight"] for r in marks.collect()}}


def score_toxicity(docs: DataFrame, characters: np.ndarray, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is toxic.

    Texts are scored one by one, so repeated rows get equal scores. NULL and empty
    texts get the score of a text without any marked word. A column ``score`` of
    ``docs`` is replaced.
    """
    marked = frozenset(model) - {""}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = restorer(characters)
        for texts in batches:
            found = (features(t, restore) & marked for t in texts)
            sums = np.array([model[""] + sum(model[f] for f in sorted(x)) for x in found], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums / 2, -30, 30))))

    return docs.withColumn("score", score("text"))
