"""Toxicity scores from a convolutional text classifier trained in numpy."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm.words import slices, word_hashes, words_of

#: A text counts as toxic from this score on.
THRESHOLD = 0.3

#: Bytes of a word's beginnings that are features beside the word itself.
_PREFIXES = (None, 7, 8)
_TABLE_BITS, _DIMENSIONS, _FILTERS, _WIDTHS = 20, 8, 8, (1, 2, 3)

#: Texts with average odds that each feature is counted to have beside its own.
_SHRINK = 4.0

#: Steps of a logit in which levels are counted to set the cuts.
_STEPS = 100

#: Frequent words that tell apart the languages which thresholds are set for.
FUNCTION_WORDS = {
    "de": "der die und das nicht ist ein mit von auf sich dem",
    "en": "the of and to in is that it for was with as",
    "es": "el los que y del las por con para una se al",
    "fr": "le les et des est que dans un une pour qui du",
}


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed feature numbers of each word (a row a word), each text's first word, and its language group.

    The group is the language with most function words in the text, and the first one of equals. Texts
    without any are a group behind all languages.
    """
    words = words_of(texts, letters_only=True)
    columns = [word_hashes(words, fold_case=True, prefix=p) ^ np.uint64(i) for i, p in enumerate(_PREFIXES)]
    numbers = np.stack([(c >> np.uint64(64 - _TABLE_BITS)).astype(np.int32) for c in columns], axis=1)
    hits = np.zeros((len(texts), len(FUNCTION_WORDS)), dtype=np.int64)
    for column, listed in enumerate(FUNCTION_WORDS.values()):
        known = word_hashes(words_of(pa.array([listed]), letters_only=True), fold_case=True)
        seen = np.r_[0, np.cumsum(np.isin(columns[0], known))]
        hits[:, column] = seen[words.first[1:]] - seen[words.first[:-1]]
    return numbers, words.first, np.where(hits.any(axis=1), hits.argmax(axis=1), len(FUNCTION_WORDS))


class ToxicityModel:
    """Word embeddings, filters over one to three words, the maximum of each filter, and a linear layer."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.table = np.zeros((1 << _TABLE_BITS, _DIMENSIONS), dtype=np.float32)
        for column in range(1, _DIMENSIONS):
            self.table[:, column] = draw.standard_normal(1 << _TABLE_BITS, dtype=np.float32) * np.float32(0.05)
        self.filters = [draw.normal(0, 0.1, (w, _DIMENSIONS, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        for weights in self.filters:
            weights[:, 0, : _FILTERS // 2] += np.float32(1.0 / len(weights))
        self.bias = np.full((len(_WIDTHS), _FILTERS), -0.1, dtype=np.float32)
        self.output = np.full(len(_WIDTHS) * _FILTERS, 0.1, dtype=np.float32)
        self.offset = np.float32(-2.0)
        self.cuts = np.zeros(len(FUNCTION_WORDS))  # of the languages told apart
        self.common_cut = 0.0  # of all other texts
        self.drawn_below = 0  # ids with a smaller hash trained the network

    def pool(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest value of each filter in each text (0 at least) and the word where it stands."""
        texts = len(first) - 1
        highest = np.zeros((texts, len(_WIDTHS), _FILTERS), dtype=np.float32)
        place = np.full(highest.shape, -1, dtype=np.int64)
        vectors = self.table[numbers[:, 0]]
        for column in range(1, numbers.shape[1]):
            vectors += self.table[numbers[:, column]]
        for i, (width, weights) in enumerate(zip(_WIDTHS, self.filters, strict=True)):
            values = np.zeros((len(numbers) + 1, _FILTERS), dtype=np.float32)
            stop = len(numbers) - width + 1
            if stop > 0:
                values[:stop] = self.bias[i]
                for k in range(width):
                    values[:stop] += vectors[k : k + stop] @ weights[k]
            for back in range(1, width):  # filters that reach into the next text
                values[first[1:][first[1:] >= back] - back] = 0
            held = np.flatnonzero(np.diff(first))
            if len(held):
                highest[held, i] = np.maximum(np.maximum.reduceat(values[:-1], first[held]), 0)
            if texts <= 64:  # only training asks for places
                for t in held.tolist():
                    best = values[first[t] : first[t + 1]].argmax(axis=0) + first[t]
                    place[t, i] = np.where(highest[t, i] > 0, best, -1)
        return highest, place

    def logits(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        highest, _ = self.pool(numbers, first)
        return highest.reshape(len(first) - 1, -1) @ self.output + self.offset

    def fit(self, rows: list[tuple[np.ndarray, int]], epochs: int = 1, batch: int = 32, seed: int = 7) -> None:
        """Train on ``(feature numbers, label)`` of each text."""
        self._weigh_features(rows)
        draw, rate = np.random.default_rng(seed), 0.05
        dense = [self.output, self.bias, *self.filters]
        speed = [np.full(p.shape, 1e-2, dtype=np.float32) for p in dense]
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for start in range(0, len(order), batch):
                part = [rows[i] for i in order[start : start + batch]]
                numbers = np.concatenate([n for n, _ in part])
                first = np.cumsum([0, *(len(n) for n, _ in part)])
                highest, place = self.pool(numbers, first)
                flat = highest.reshape(len(part), -1)
                chance = 1 / (1 + np.exp(-(flat @ self.output + self.offset)))
                error = ((chance - [label for _, label in part]) / len(part)).astype(np.float32)
                steps = [flat.T @ error, np.zeros_like(self.bias), *(np.zeros_like(f) for f in self.filters)]
                back = (error[:, None] * self.output).reshape(highest.shape)
                for i, width in enumerate(_WIDTHS):
                    text, unit = np.nonzero(place[:, i] >= 0)
                    slope, at = back[text, i, unit], place[text, i, unit]
                    np.add.at(steps[1][i], unit, slope)
                    for k in range(width):
                        named = numbers[np.minimum(at + k, len(numbers) - 1)]
                        vector = self.table[named].sum(axis=1)
                        np.add.at(steps[2 + i][k].T, unit, slope[:, None] * vector)
                        change = slope[:, None] * self.filters[i][k].T[unit]
                        np.subtract.at(self.table, named.ravel(), np.repeat(change, named.shape[1], axis=0) * np.float32(rate))
                self.offset -= np.float32(rate * error.sum() * 4)
                for values, step, seen in zip(dense, steps, speed, strict=True):
                    seen += step * step
                    values -= np.float32(rate) * step / np.sqrt(seen)

    def _weigh_features(self, rows: list[tuple[np.ndarray, int]]) -> None:
        """Start the first dimension at each feature's log odds of toxic texts, shrunk towards the average."""
        toxic, every = np.zeros(1 << _TABLE_BITS), np.zeros(1 << _TABLE_BITS)
        for numbers, label in rows:
            held = np.unique(numbers)
            every[held] += 1
            toxic[held] += label
        share = min(0.9, max(0.01, sum(label for _, label in rows) / max(1, len(rows))))
        odds = np.log((toxic + _SHRINK * share) / (every - toxic + _SHRINK * (1 - share)))
        self.table[:, 0] = (odds - np.log(share / (1 - share))) / 3


def _id_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"))


def _drawn_below(total: int, max_rows: int) -> int:
    """Ids whose hash is smaller make up four fifths of ``total`` rows, or of ``max_rows`` if there are more."""
    return int(min(1.0, max_rows / max(total, 1)) * 0.8 * 2**64) - 2**63


def fit_network(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Train the network on texts of ``docs(doc_id, text)`` whose label ``labels(doc_id, toxic)`` holds.

    Four fifths of the labels are used, but about four fifths of ``max_rows`` at most, drawn by a hash
    of their ids. That many ids are sent to the texts, which stay where they are.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = ToxicityModel()
    model.drawn_below = _drawn_below(labels.count(), max_rows)
    drawn = F.broadcast(labels.where(_id_hash() < model.drawn_below))
    _learn(model, docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id"))
    return model


def _learn(model: ToxicityModel, texts: DataFrame) -> None:
    """Train the network on all of ``texts(text, toxic)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers, first, _ = features(batch.column("text"))
            packed = [numbers[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(packed, pa.binary())], names=["toxic", "words"])

    sample = texts.select("text", "toxic").mapInArrow(read, "toxic int, words binary").toArrow()
    rows = []
    for part in sample.to_batches():
        words = part.column("words")
        _, ends, data = words.buffers()
        ends = np.frombuffer(ends, dtype=np.int32)[words.offset : words.offset + len(words) + 1]
        # Views of the table, so that the driver holds the sample once.
        numbers = np.frombuffer(data, dtype=np.int32) if data else np.zeros(0, dtype=np.int32)
        for start, end, toxic in zip(ends[:-1] // 4, ends[1:] // 4, part.column("toxic").to_pylist(), strict=True):
            rows.append((numbers[start:end].reshape(-1, len(_PREFIXES)), toxic))
    # Sorted by content, the rows come in one order whatever the order of tasks.
    rows.sort(key=lambda row: (len(row[0]), zlib.crc32(row[0]), row[1]))
    if rows:
        model.fit(rows)


def levels(docs: DataFrame, model: ToxicityModel) -> Column:
    """The network's output for the text of each row of ``docs``: ``level``, and the text's ``lang_group``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_group int, level double")
    def measure(texts: pa.Array) -> pa.Array:
        groups, found = [np.zeros(0, dtype=np.int32)], [np.zeros(0)]
        for part in slices([pa.record_batch([texts], ["text"])]):
            numbers, first, group = features(part["text"])
            groups.append(group.astype(np.int32))
            found.append(np.clip(sent.value.logits(numbers, first), -30, 30).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (groups, found)], ["lang_group", "level"])

    return measure("text")


def set_cuts(model: ToxicityModel, labelled: DataFrame) -> None:
    """Set the cuts on all of ``labelled(doc_id, lang_group, level, toxic)`` that didn't train the network.

    Each language group with at least ten toxic texts among them gets its own, midway between the
    classes; all other texts share one.
    """
    held = (_id_hash() >= model.drawn_below).alias("held")
    step = F.floor(F.col("level") * _STEPS).alias("level")
    counts = labelled.where("toxic is not null").groupBy("lang_group", held, step).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n")
    )
    table = counts.toArrow()
    found = {name: table.column(name).to_numpy() for name in table.column_names}
    held, toxic = found["held"], found["toxic"]
    if len(held):
        model.common_cut = _cut(found, held if toxic[held].sum() >= 5 else np.ones(len(held), dtype=bool))
    for number in range(len(model.cuts)):
        own = held & (found["lang_group"] == number)
        model.cuts[number] = _cut(found, own) if toxic[own].sum() >= 10 else model.common_cut


def train(labelled: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Fit the classifier on ``labelled(doc_id, text, toxic)`` and set its cuts, like ``fit_network`` and ``set_cuts``."""
    known = labelled.where("toxic is not null and text is not null")
    model = ToxicityModel()
    model.drawn_below = _drawn_below(known.count(), max_rows)
    _learn(model, known.where(_id_hash() < model.drawn_below).select("text", F.col("toxic").cast("int").alias("toxic")))
    set_cuts(model, known.select("doc_id", "toxic", levels(known, model).alias("found")).select("doc_id", "toxic", "found.*"))
    return model


def _cut(counts: dict[str, np.ndarray], chosen: np.ndarray) -> float:
    """The level that separates the classes with the fewest errors, midway between its neighbours."""
    levels, at = np.unique(counts["level"][chosen], return_inverse=True)
    toxic = np.bincount(at, weights=counts["toxic"][chosen])
    other = np.bincount(at, weights=counts["n"][chosen]) - toxic
    middle = (levels + 0.5) / _STEPS
    level = np.r_[middle[:1] - 1, middle, middle[-1:] + 1]
    errors = np.r_[0, np.cumsum(toxic)] + other.sum() - np.r_[0, np.cumsum(other)]
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(level[best + 1] - level[best])]
    return float((level[widest] + level[widest + 1]) / 2)


def toxicity_of(level: Column, model: ToxicityModel) -> Column:
    """The score, from 0 to 1, of what ``levels`` gives. Each language's own cut is mapped to THRESHOLD."""
    cuts = F.array(*map(F.lit, [*model.cuts.tolist(), float(model.common_cut)]))
    above = level["level"] - F.get(cuts, level["lang_group"])
    return 1 / (1 + F.exp(-above - F.lit(float(np.log(THRESHOLD / (1 - THRESHOLD))))))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) added, replacing a column of that name.

    Texts without words, null ones included, get the score of an empty text.
    """
    return docs.withColumn("toxicity", toxicity_of(levels(docs, model), model))
