"""Identify the language of texts with character language models.

Each language has an interpolated Kneser-Ney model of the characters inside
words, stored as sorted arrays of n-gram hashes with their probabilities. A
text gets the language whose model needs the fewest bits per character. Models
see a word at a time, so every distinct word of a batch is scored once.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.batches import character_grams, letters_of, sums_by_text, text_slices, words
from shapemeter.llm.columns import text_of

ORDER = 5  # characters in the longest n-gram
DISCOUNT = 0.75
SAMPLE_CHARS = 4_000_000  # training text of each language
UNKNOWN = "und"


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of the characters of words."""

    def __init__(self, distinct: list[str], counts: np.ndarray):
        met = np.flatnonzero(counts)
        counts = counts[met]
        grams, reach, word = character_grams([distinct[i] for i in met], ORDER)
        after = np.flatnonzero(reach > 1)  # the edge before a word is given, not predicted
        keys, parts, contexts, backoffs = [], [], [], []
        for n in range(ORDER, 0, -1):
            own = after[reach[after] >= n]
            if n < ORDER:
                # Below the longest n-grams, a count is the number of different
                # characters seen before the n-gram.
                _, first = np.unique(grams[n + 1, after[reach[after] > n]], return_index=True)
                longer = after[reach[after] > n][first]
                at_edge = own[reach[own] == n]
                seen, weight = np.concatenate([longer, at_edge]), np.concatenate(
                    [np.ones(len(longer)), counts[word[at_edge]]])
            else:
                seen, weight = own, counts[word[own]].astype(float)
            gram, first, inverse = np.unique(grams[n, seen], return_index=True, return_inverse=True)
            count = np.bincount(inverse, weight)
            context, owner = np.unique(grams[n - 1, seen[first] - 1] if n > 1 else np.zeros(len(gram)),
                                       return_inverse=True)
            total = np.bincount(owner, count)
            keys.append(gram)
            parts.append(np.maximum(count - DISCOUNT, 0) / total[owner])
            contexts.append(context.astype(np.uint64))
            backoffs.append(np.bincount(owner, np.minimum(count, DISCOUNT)) / total)
        self.keys, self.parts = self._sorted(keys, parts)
        self.contexts, self.backoffs = self._sorted(contexts, backoffs)

    @staticmethod
    def _sorted(keys, values):
        keys, values = np.concatenate(keys), np.concatenate(values).astype(np.float32)
        order = np.argsort(keys)
        return keys[order], values[order]

    @staticmethod
    def _find(keys, values, wanted, missing):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def bits(self, grams: np.ndarray, reach: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that the characters at ``at`` take, each after those before it in its word."""
        chance = np.full(len(at), 1e-4)  # of any character never seen
        for n in range(1, ORDER + 1):
            use = reach[at] >= n
            i = at[use]
            context = grams[n - 1, i - 1] if n > 1 else np.zeros(len(i), np.uint64)
            chance[use] = (chance[use] * self._find(self.contexts, self.backoffs, context, 1.0)
                           + self._find(self.keys, self.parts, grams[n, i], 0.0))
        return -np.log2(chance)


def word_bits(models: list[CharacterModel], distinct: list[str]) -> np.ndarray:
    """For every word its predicted characters and the bits that each model takes for them."""
    letters = letters_of(distinct)
    result = np.zeros((len(letters), 1 + len(models)))
    if not any(letters):
        return result
    grams, reach, word = character_grams(letters, ORDER)
    after = np.flatnonzero(reach > 1)
    longest = grams[reach[after], after]
    _, first, inverse = np.unique(longest, return_index=True, return_inverse=True)
    result[:, 0] = np.bincount(word[after], minlength=len(letters))
    for k, model in enumerate(models):
        bits = model.bits(grams, reach, after[first])
        result[:, k + 1] = np.bincount(word[after], bits[inverse], minlength=len(letters))
    return result


def _train(group: pd.DataFrame) -> pd.DataFrame:
    """The model of one language's texts, and the most bits per character of nearly all of them."""
    codes, offsets, distinct = words(pa.array(group["text"], pa.string()))
    letters = letters_of(distinct)
    if not any(letters):
        return pd.DataFrame({"lang": [], "limit": [], "model": []})
    tuned = np.arange(len(group)) % 5 == 4  # every fifth text sets the limit, the others the model
    owner = np.repeat(np.arange(len(group)), np.diff(offsets))
    counts = np.bincount(codes[~tuned[owner]], minlength=len(letters))
    if not any(letters[i] for i in np.flatnonzero(counts)):
        counts = np.bincount(codes, minlength=len(letters))
    model = CharacterModel(letters, counts)
    sums = sums_by_text(word_bits([model], distinct)[codes], offsets)
    rates = [bits / n for (n, bits), t in zip(sums, tuned) if n >= 20 and (t or not tuned.any())]
    limit = float(np.mean(rates) + 5 * np.std(rates) + 0.5) if rates else float("inf")
    return pd.DataFrame({"lang": [group["lang"].iloc[0]], "limit": [limit],
                         "model": [pickle.dumps(model)]})


def train_models(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> list:
    """One (language, limit, model) for each language of ``labelled`` (lang, text).

    Each language learns from a hash sample of about ``sample_chars``
    characters of its different texts, or one text at least, in a task of its
    own. Copies count once. Rows without language or letters are not used.
    """
    labelled = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sizes = (labelled.groupBy("lang", F.xxhash64("text").alias("key"))
             .agg(F.max(F.length("text")).alias("chars"), F.min(draw).alias("draw"))
             .groupBy("lang").agg(F.sum("chars").alias("chars"), F.min("draw").alias("first")).collect())
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for r in sizes
                           for x in (r.lang, max(r.first, min(1.0, sample_chars / r.chars)))])
    models = (labelled.where(draw <= share[F.col("lang")]).select("lang", "text").distinct()
              .groupBy("lang").applyInPandas(_train, "lang string, limit double, model binary"))
    return sorted((r.lang, r.limit, pickle.loads(r.model)) for r in models.collect())


def identify_languages(docs: DataFrame, models: list, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, lang_pred, score, bits_per_char, rejected).

    ``lang_pred`` is the language of the model with the lowest cross-entropy
    per character of the whole text, ``score`` its share of the probability
    when 20 characters are judged, and ``rejected`` tells that even this model
    takes more bits than nearly all texts of its language do. Null, empty and
    letterless texts are ``und`` with score 0. Repeated rows and null ids pass
    through; other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches):
        langs = np.array([m[0] for m in shared.value] or [UNKNOWN], dtype=object)
        limits = np.array([m[1] for m in shared.value] or [np.inf])
        scorers = [m[2] for m in shared.value]
        for batch in text_slices(batches):
            codes, offsets, distinct = words(batch.column("text"))
            sums = sums_by_text(word_bits(scorers, distinct)[codes], offsets)
            known = (sums[:, 0] > 0) & bool(scorers)
            rates = sums[:, 1:] / np.maximum(sums[:, :1], 1) if scorers else np.zeros((len(batch), 1))
            best = rates.argmin(1)
            lowest = rates.min(1)
            score = 1 / np.exp2(20 * np.minimum(lowest[:, None] - rates, 0)).sum(1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(np.where(known, langs[best], UNKNOWN), pa.string()),
                "score": np.where(known, score, 0.0), "bits_per_char": lowest,
                "rejected": pa.array(~known | (lowest > limits[best]))})

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"),
                        text_of(docs, text_column).alias("text"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double, "
                            "bits_per_char double, rejected boolean")
