"""Score texts for toxicity with a recurrent network over overlapping windows.

The network reads a window of words in both directions. A word's inputs are
how much more often the word, and the most telling three- to five-character
sequences in it, occur in toxic than in other texts of the training sample. A
text's score is that of its worst window, so one toxic passage is enough.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.batches import character_grams, letters_of, text_slices, words
from shapemeter.llm.columns import text_of
from shapemeter.llm.recurrent import AttentiveGRU

WINDOW = 96  # words
STRIDE = 72
SAMPLE_TEXTS = 3000  # training texts of each class
SAMPLE_CHARS = 200_000  # longer texts are scored, but not learned from
TRAINING_STEPS = 250
_BATCH = 64
_GRAMS = (3, 4, 5)


def _expand(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordSigns:
    """Log-odds of words and of character sequences between toxic and other texts."""

    def __init__(self, codes, owner, letters, toxic):
        self.tables, self.n = {}, (max(1, int((~toxic).sum())), max(1, int(toxic.sum())))
        pairs = np.unique(np.stack([codes, owner]), axis=1)
        for kind, (key, word) in self._keys(letters).items():
            # Texts in which each key occurs: a key's words, then the words' texts.
            keys, row = np.unique(key, return_inverse=True)
            order = np.argsort(word, kind="stable")
            bounds = np.searchsorted(word[order], np.arange(len(letters) + 1))
            sizes = np.diff(bounds)[pairs[0]]
            at = np.repeat(bounds[pairs[0]], sizes) + _expand(sizes)
            met = np.unique(row[order][at] * np.int64(len(toxic)) + np.repeat(pairs[1], sizes))
            counts = np.zeros((2, len(keys)))
            np.add.at(counts, (toxic[met % len(toxic)].astype(int), met // len(toxic)), 1)
            # What one text alone holds tells nothing about others.
            common = counts.sum(0) > 1
            self.tables[kind] = keys[common], counts[:, common], self._odds(counts[:, common])

    def _odds(self, counts) -> np.ndarray:
        low = 1.5 / min(self.n)
        return np.log((counts[1] / self.n[1] + low) / (counts[0] / self.n[0] + low)).astype(np.float32)

    @staticmethod
    def _keys(letters):
        """(hash, word) of every word as a whole and of its character sequences of each length."""
        grams, reach, word = character_grams(letters, max(_GRAMS))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        # A word's hash is the sum of its characters' pairs, each weighed by its place.
        place = np.arange(len(word)) - np.repeat(first, np.diff(first, append=len(word)))
        weighed = grams[2] * (2 * place.astype(np.uint64) + np.uint64(1))
        keys = {0: (np.add.reduceat(weighed, first), word[first])}
        for n in _GRAMS:
            at = np.flatnonzero(reach >= n)
            keys[n] = grams[n, at], word[at]
        return keys

    def inputs(self, letters, own: int | None = None) -> np.ndarray:
        """Inputs of every word. ``own`` is the class of the text that the words are from if it
        belongs to the training sample; that text is then left out of the counts."""
        result = np.zeros((len(letters), 2 + len(_GRAMS)), np.float32)
        result[:, -1] = 1
        if not any(letters):
            return result
        for column, (kind, (key, word)) in enumerate(self._keys(letters).items()):
            keys, counts, odds = self.tables[kind]
            if not len(keys):
                continue
            if own is not None:
                counts = counts.copy()
                counts[own] = np.maximum(counts[own] - 1, 0)
                odds = self._odds(counts)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            odds = np.where(keys[at] == key, odds[at], np.float32(0))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            result[word[first], column] = np.maximum.reduceat(odds, first)
        return result


def _window_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of the windows that cover texts of ``sizes`` words."""
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    return np.repeat(np.arange(len(sizes)), counts), _expand(counts) * STRIDE


def _stack(inputs, codes, starts, lengths):
    """The windows' inputs as (steps, windows, inputs)."""
    at = starts + np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
    return inputs[codes[at]]


class ToxicityModel:
    def __init__(self, texts: pd.Series, toxic: np.ndarray, seed: int = 0):
        codes, offsets, distinct = words(pa.array(texts, pa.string()))
        letters, sizes = letters_of(distinct), np.diff(offsets)
        self.signs = WordSigns(codes, np.repeat(np.arange(len(texts)), sizes), letters, toxic)
        self.network = AttentiveGRU(2 + len(_GRAMS), seed=seed)
        self.shift = 0.0
        # Both classes' inputs in one table: a toxic text's words are in its second half.
        inputs = np.concatenate([self.signs.inputs(letters, 0), self.signs.inputs(letters, 1)])
        codes = codes + np.repeat(toxic, sizes) * len(letters)
        rng = np.random.default_rng(seed)
        classes = [np.flatnonzero((sizes > 0) & (toxic == c)) for c in (False, True)]

        # A toxic text may be so in one place only, so windows are drawn around each text's
        # most telling word, and from other texts every second one is drawn anywhere.
        signs = inputs[:, :-1].sum(1)[codes]
        telling = np.array([signs[a:b].argmax() if b > a else 0
                            for a, b in zip(offsets[:-1], offsets[1:])])

        def draw():
            chosen = np.concatenate([rng.choice(c, _BATCH // 2) for c in classes])
            lengths = np.minimum(sizes[chosen], WINDOW)
            chosen = chosen[np.argsort(-lengths, kind="stable")]
            lengths = np.minimum(sizes[chosen], WINDOW)
            last = sizes[chosen] - lengths
            around = np.clip(telling[chosen] - rng.integers(0, lengths), 0, last)
            anywhere = ~toxic[chosen] & (rng.random(len(chosen)) < 0.5)
            starts = offsets[chosen] + np.where(anywhere, rng.integers(0, last + 1), around)
            return _stack(inputs, codes, starts, lengths), lengths, toxic[chosen].astype(np.float32)

        self.network.fit(draw, TRAINING_STEPS)
        # Texts are judged by their worst window: set the limit where whole texts separate best.
        some = np.concatenate([rng.permutation(c)[:400] for c in classes])
        worst = self._worst(inputs, np.concatenate([codes[offsets[i]:offsets[i + 1]] for i in some]),
                            np.cumsum([0, *sizes[some]]))
        order = np.argsort(worst)
        marks, level = toxic[some][order], worst[order]
        wrong = (np.cumsum(marks) / marks.sum()
                 + (np.cumsum((~marks)[::-1])[::-1] - ~marks) / (~marks).sum())[:-1]
        ties = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        best = ties[np.argmax(level[ties + 1] - level[ties])]
        self.shift = float((level[best] + level[best + 1]) / 2)

    def _worst(self, inputs, codes, offsets) -> np.ndarray:
        """The highest logit among each text's windows; no words give the lowest."""
        sizes = np.diff(offsets)
        text, first = _window_starts(sizes)
        worst = np.full(len(sizes), -30.0)
        lengths = np.minimum(sizes[text] - first, WINDOW)
        order = np.argsort(-lengths, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 4096)):
            if len(part):
                x = _stack(inputs, codes, offsets[text[part]] + first[part], lengths[part])
                np.maximum.at(worst, text[part], self.network.forward(x, lengths[part]))
        return worst

    def scores(self, texts: pa.Array) -> np.ndarray:
        codes, offsets, distinct = words(texts)
        worst = self._worst(self.signs.inputs(letters_of(distinct)), codes, offsets)
        return 1 / (1 + np.exp(np.clip(self.shift - worst, -30, 30)))


def _train(group: pd.DataFrame) -> pd.DataFrame:
    group = group[group["text"].str.contains(r"[^\W\d_]", na=False)].reset_index(drop=True)
    toxic = group["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return pd.DataFrame({"model": []})
    return pd.DataFrame({"model": [pickle.dumps(ToxicityModel(group["text"], toxic))]})


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS,
          id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> ToxicityModel | None:
    """A model learned in one task from at most ``sample_texts`` labels of each class.

    The sample is chosen by a hash of the id, among texts of up to ``SAMPLE_CHARS``
    characters; of rows that share an id one is used. The result is None if a
    class has no text with a letter; null ids and labels other than 0 and 1 are
    not used.
    """
    def some(value):
        return (labels.select(labels[id_column].alias("__labelled"), labels[label_column].alias("__toxic"))
                .where((F.col("__toxic") == value) & F.col("__labelled").isNotNull())
                .orderBy(F.xxhash64("__labelled"), "__labelled").limit(sample_texts))

    sample = F.broadcast(some(0).unionAll(some(1)))
    rows = (docs.join(sample, docs[id_column] == F.col("__labelled"))
            .select("__labelled", docs[text_column].alias("text"), F.col("__toxic").alias("toxic"))
            .where(F.length("text") <= SAMPLE_CHARS).dropDuplicates(["__labelled", "toxic"])
            .select("text", "toxic").groupBy(F.lit("sample"))
            .applyInPandas(_train, "model binary").collect())
    return pickle.loads(rows[0].model) if rows else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the score of the whole text's worst window, 0 to 1.

    Null, empty and letterless texts have no toxic window and score near 0,
    as does everything under no model. Repeated rows and null ids pass
    through; other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_slices(batches, chars=2_000_000):
            texts = batch.column("text")
            scores = shared.value.scores(texts) if shared.value else np.zeros(len(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": scores})

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"),
                        text_of(docs, text_column).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5,
               text_column: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in text_slices(batches, text_column, chars=2_000_000):
            if shared.value:
                scores = shared.value.scores(batch.column(text_column))
                batch = batch.filter(pa.array(scores < threshold))
            yield batch

    return docs.mapInArrow(keep, docs.schema)
