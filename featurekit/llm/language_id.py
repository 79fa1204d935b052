"""Language identification by interpolated Kneser-Ney character models."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.words import slices

#: Characters of an n-gram. Four 16-bit characters fill the 64-bit code that names it.
ORDER = 4
_DISCOUNT = 0.75
_SPACE = 0x20


def _letter_codes() -> np.ndarray:
    """For each code point its low 16 bits if it is a letter, else a blank. No letter is coded as a blank."""
    points = np.arange(sys.maxunicode + 1)
    codes = np.where(points & 0xFFFF == _SPACE, 0xFFFF, points & 0xFFFF)
    return np.where([chr(c).isalpha() for c in points.tolist()], codes, _SPACE).astype(np.uint16)


_LETTER_CODES = _letter_codes()


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes of all texts, and where each text's codes begin (one more entry closes the last).

    Texts are lower-cased; each stretch without letters counts as one blank. A text
    without a letter has no codes.
    """
    plain = [(text or "").lower() for text in texts.to_pylist()]
    # The blank after a text's last word is the text's own.
    chars = np.frombuffer("".join(p + " " for p in plain).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    text = np.repeat(np.arange(len(plain)), [len(p) + 1 for p in plain])
    chars = _LETTER_CODES[chars]
    is_letter = chars != _SPACE
    # Keep letters and the first blank after each word.
    keep = is_letter | np.r_[False, is_letter[:-1]]
    chars, text = chars[keep], text[keep]
    code = chars.astype(np.uint64)
    for back in range(1, ORDER):
        earlier = np.r_[np.full(back, _SPACE, dtype=np.uint64), chars[:-back].astype(np.uint64)][: len(chars)]
        other = np.r_[np.full(back, -1), text[:-back]][: len(text)] != text
        earlier[other] = _SPACE
        code |= earlier << np.uint64(16 * back)
    return code, np.searchsorted(text, np.arange(len(plain) + 1))


class KneserNey:
    """One language's model: for each order, sorted n-gram codes with their shares and back-off weights."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order].astype(np.float64)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in range(ORDER, 0, -1):
            # Of each context: its total, and the number of characters that follow it.
            contexts, at = np.unique(codes >> np.uint64(16), return_inverse=True)
            totals, kinds = np.bincount(at, weights=counts), np.bincount(at)
            share = np.maximum(counts - _DISCOUNT, 0) / totals[at]
            self.levels.append((codes, share, contexts, _DISCOUNT * kinds / totals))
            # A shorter n-gram counts the characters seen before it, not its occurrences.
            shorter = codes & np.uint64((1 << (16 * (length - 1))) - 1)
            codes, counts = np.unique(shorter, return_counts=True)
        self.levels.reverse()
        self.floor = 1.0 / (len(self.levels[0][0]) + 1)

    def log_shares(self, codes: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last character's probability after the others."""
        chance = np.full(len(codes), self.floor)
        for length, (known, share, contexts, weight) in enumerate(self.levels, 1):
            gram = codes & np.uint64((1 << (16 * length)) - 1) if length < 4 else codes
            context = gram >> np.uint64(16)
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            back = np.where(contexts[place] == context, weight[place], 1.0)
            place = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            chance = np.where(known[place] == gram, share[place], 0.0) + back * chance
        return np.log(chance)


class LanguageModel:
    """Picks the language whose model needs the fewest nats a character."""

    def __init__(self, models: dict[str, KneserNey]):
        self.languages = sorted(models)
        self.models = [models[name] for name in self.languages]
        #: Highest cross-entropy at which a text still counts as its language.
        self.limits = np.full(len(models), np.inf)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text (row) under each model, and each text's n-gram count."""
        codes, first = gram_codes(texts)
        kinds, at = np.unique(codes, return_inverse=True)
        counts = np.diff(first)
        found = np.full((len(counts), len(self.models)), np.inf)
        for column, model in enumerate(self.models):
            sums = np.r_[0.0, np.cumsum(model.log_shares(kinds)[at])] if len(kinds) else np.zeros(1)
            found[:, column] = -(sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)
        return found, counts


def train(docs: DataFrame) -> LanguageModel:
    """Learn a model for each ``lang`` of ``docs(doc_id, text, lang)``; rows without one are left out.

    All rows are counted and every n-gram stays, however rare. Their number follows
    the letters that a language combines, not its rows, so the model can be sent to
    every task. All rows then
    set each language's rejection limit, at three standard deviations above the
    mean cross-entropy of its own texts. A language with a single text has none.
    """
    docs = docs.where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages = batch.column("lang").dictionary_encode()
            codes, first = gram_codes(batch.column("text"))
            of = np.repeat(languages.indices.to_numpy(), np.diff(first))
            for number, name in enumerate(languages.dictionary.to_pylist()):
                kinds, counts = np.unique(codes[of == number], return_counts=True)
                names = pa.array([name]).take(pa.array(np.zeros(len(kinds), dtype=np.int64)))
                columns = [names, pa.array(kinds.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    grams = docs.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    models = {}
    names = table.column("lang").combine_chunks().dictionary_encode() if table.num_rows else pa.array([], pa.string()).dictionary_encode()
    codes, counts = table.column("gram").to_numpy().view(np.uint64), table.column("n").to_numpy()
    for number, name in enumerate(names.dictionary.to_pylist()):
        chosen = names.indices.to_numpy() == number
        models[name] = KneserNey(codes[chosen], counts[chosen])
    model = LanguageModel(models)

    own = score(docs, model, keep=("lang",)).where("lang = lang_pred").groupBy("lang")
    for row in own.agg(F.avg("entropy").alias("mean"), F.stddev("entropy").alias("spread")).collect():
        if row["spread"] is not None:
            model.limits[model.languages.index(row["lang"])] = row["mean"] + 3 * row["spread"]
    return model


def score(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang_pred, score, entropy, accepted`` for every document, after the columns in ``keep``.

    ``lang_pred`` has the lowest length-normalised cross-entropy, ``und`` where a
    text is null or has no letter, or where nothing was learned. ``score`` (0 to 1)
    compares it with the other languages. ``accepted`` is false for texts unlike
    any that the predicted language was learned from.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", "text", *keep)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = sent.value
        for batch in slices(batches):
            entropies, counts = learned.entropies(batch.column("text"))
            known = (counts > 0) & bool(learned.languages)
            best = entropies.argmin(axis=1) if learned.languages else np.zeros(len(counts), dtype=np.int64)
            lowest = entropies.min(axis=1, initial=np.inf)
            with np.errstate(invalid="ignore"):
                others = np.exp(-np.minimum(counts, 50)[:, None] * (entropies - lowest[:, None])).sum(axis=1)
            names = [learned.languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            limits = np.r_[learned.limits, np.inf][best]
            added = {
                "lang_pred": pa.array(names, pa.string()),
                "score": pa.array(np.where(known, 1.0 / np.where(known, others, 1.0), 0.0)),
                "entropy": pa.array(lowest, mask=~known),
                "accepted": pa.array(known & (lowest <= limits)),
            }
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added.values()], names=[*kept, *added])

    return texts.mapInArrow(predict, f"{fields}, lang_pred string, score double, entropy double, accepted boolean")
