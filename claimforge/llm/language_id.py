"""Language identification of texts that may mix languages.

A word's script, read from the ranges below, narrows the languages to those that
were seen in it.  Each word then gets a score per language from its letter
trigrams, and a Viterbi search with a penalty for every switch cuts the text into
spans of one language.  The language of the text is the one with most letters.

The model counts hashed trigrams per language over all documents it may learn
from, so its size depends on the number of languages only.  Texts that are null
or have no letter are ``und`` with score 0 and no spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.characters import codes, groups, letters, summed

BUCKETS = 1 << 15
SWITCH_PENALTY = 16.0
# First code points of ranges with one script each; 0 stands for all others.
SCRIPTS = [(0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
           (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
           (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
           (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
           (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def words_and_trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the letters, hashed trigram around each, and the places in that
    list where a word begins."""
    points = codes(text.lower())
    is_letter = letters()[points]
    at = np.flatnonzero(is_letter)
    padded = np.concatenate([[0], np.where(is_letter, points, 0), [0]]).astype("u4")
    mixed = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77) ^ padded[at + 2] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    begins = np.flatnonzero(padded[at] == 0)
    return at, (mixed >> np.uint32(17)).astype("i4"), begins


def scripts(text: str, at: np.ndarray) -> np.ndarray:
    """The script of the letters at the given places."""
    return SCRIPT_IDS[np.maximum(np.searchsorted(SCRIPT_STARTS, codes(text.lower())[at], "right") - 1, 0)]


@dataclass(frozen=True)
class Model:
    langs: list[str]
    trigrams: np.ndarray  # score by bucket and language
    allowed: np.ndarray  # 0, or a large negative number, by script and language


def fit(labelled: DataFrame) -> Model:
    """Learn from columns ``text`` and ``lang``; rows without either count for nothing."""
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    langs = sorted(r["lang"] for r in labelled.groupBy("lang").count().collect())
    index, width = {lang: i for i, lang in enumerate(langs)}, BUCKETS + len(SCRIPT_NAMES)

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((len(langs), width), "f8")
        for batch in batches:
            by_lang = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for text, _ in groups(texts):
                    at, grams, begins = words_and_trigrams(text)
                    counts[index[lang], :BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                    counts[index[lang], BUCKETS:] += np.bincount(scripts(text, at[begins]), minlength=len(SCRIPT_NAMES))
        return counts.ravel()

    counts = summed(labelled, partial, len(langs) * width).reshape(len(langs), width).astype("f8")
    grams, seen = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    known = seen >= 0.001 * seen.sum(axis=1, keepdims=True) + 1e-9
    allowed = np.where(known | ~known.any(axis=0), 0.0, -1e6)
    return Model(langs, np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype("f4").copy(), allowed.T.copy())


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: the path of highest score less a penalty per switch."""
    best = int(scores.sum(axis=0).argmax())
    lead = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    # If no stretch gains half a penalty in another language, no switches pay.
    if (lead - np.minimum.accumulate(lead, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    rows = scores.tolist()
    now, back = rows[0], []
    for row in rows[1:]:
        top = max(range(len(now)), key=now.__getitem__)
        switched = now[top] - penalty
        back.append([i if stay >= switched else top for i, stay in enumerate(now)])
        now = [max(stay, switched) + s for stay, s in zip(now, row, strict=True)]
    path = [max(range(len(now)), key=now.__getitem__)]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label(texts: list[str | None], model: Model) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text; a span counts words."""
    found = [([], []) for _ in texts]  # word scores and word lengths
    for text, row_of in groups(texts) if model.langs else ():
        # lower-casing can lengthen a text in rare cases; keep places in line
        text = text if len(text.lower()) == len(text) else "".join(c if len(c.lower()) == 1 else c.lower()[0] for c in text)
        at, grams, begins = words_and_trigrams(text)
        if not len(at):
            continue
        scores = np.add.reduceat(model.trigrams[grams], begins, axis=0) + model.allowed[scripts(text, at[begins])]
        lengths, rows = np.diff([*begins, len(at)]), row_of[at[begins]]
        cuts = np.flatnonzero(np.diff(rows)) + 1
        for row, own, size in zip(rows[np.r_[0, cuts]], np.split(scores, cuts), np.split(lengths, cuts), strict=True):
            found[row][0].append(own)
            found[row][1].append(size)
    return [_summary(np.concatenate(s), np.concatenate(n), model) if s else ("und", 0.0, []) for s, n in found]


def _summary(scores: np.ndarray, lengths: np.ndarray, model: Model) -> tuple[str, float, list[dict]]:
    path = best_path(scores.astype("f8"), SWITCH_PENALTY)
    letters_by = np.bincount(path, lengths, len(model.langs))
    winner = int(letters_by.argmax())
    totals = scores[path == winner].sum(axis=0, dtype="f8")
    rivals = np.delete(totals, winner)
    margin = totals[winner] - rivals.max() if len(rivals) else 0.0
    sure = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    cuts = np.flatnonzero(np.diff(path)) + 1
    spans = [{"lang": model.langs[path[a]], "first_word": int(a), "n_words": int(b - a)}
             for a, b in zip([0, *cuts], [*cuts, len(path)], strict=True)]
    return model.langs[winner], float(letters_by[winner] / letters_by.sum() * sure), spans


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``spans`` of every document."""
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, spans = zip(*label(batch.column("text").to_pylist(), model)) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64()), pa.array(spans, span)],
                                             names=["doc_id", "lang_pred", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def remainder(divisor: int):
    """A fixed pseudo-random number from 0 to divisor - 1 for each document id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def held_out_predictions(documents: DataFrame, divisor: int = 4, fold: int = 2) -> DataFrame:
    """Learn from all but one fold of the documents and predict every one."""
    held_out = remainder(divisor) == fold
    model = fit(documents.filter(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
