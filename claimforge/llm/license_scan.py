"""Finding licence notices in texts through a positional index of rare words.

Each licence template is indexed by the two rarest words of its key phrase,
weighed by how few documents of the corpus hold them, together with their places
in the template.
A file's occurrences of indexed words each propose a place where a template
would start; the places that both words propose are the candidates.  A candidate
counts when the template's key phrase stands there word for word.

Only DataFrame functions run.  Texts never leave their rows: a first pass counts
documents for the few dozen template words, a second one scans.

Null, empty and wordless texts have no words, no labels and score 0.  Repeated
rows give repeated results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.columns import ascii_lower


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key: str  # consecutive words of text that have to stand in the file

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        return len(self.text[:self.text.index(self.key)].split())


# Phrases that alone name a licence.
NAMED = [Template(label, text, text) for label, text in [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]]

# Sentences of notices and licence texts, with the phrase that identifies them.
NOTICES = [Template(*t) for t in [
    ("apache-2", "you may obtain a copy of the license at http www apache org licenses license 2 0",
     "apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl-3", "gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]]

BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: str) -> Column:
    """Lower-case words.  Splitting takes far less time than extracting every word by a pattern."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def word_weights(documents: DataFrame, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency of every template word over all documents."""
    vocabulary = sorted({w for t in templates for w in t.words})
    held = F.array_intersect(words_of("text"), F.array(*map(F.lit, vocabulary)))
    # "" stands in every document: its row counts them all.
    counts = documents.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    return {w: math.log((1 + found.get("", 0)) / (1 + found.get(w, 0))) + 1e-6 for w in vocabulary}


def rarest(template: Template, weights: dict[str, float]) -> list[str]:
    """The two words of the key phrase that index a template."""
    return sorted(set(template.key.split()), key=lambda w: (-weights[w], w))[:2]


def _candidates(template: Template, weights: dict[str, float]) -> Column:
    """(start, score) of each place that the template's rarest words agree on.

    The score is the weighted share of template words that stand in place."""
    words = template.words

    def proposed(word: str) -> Column:
        offset = template.key_at + template.key.split().index(word)
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - offset)

    total = sum(weights[w] for w in words)

    def score(start: Column) -> Column:
        return sum((F.when(F.get("words", start + i) == w, weights[w] / total).otherwise(0.0)
                    for i, w in enumerate(words)), F.lit(0.0))

    return F.transform(F.array_intersect(*map(proposed, rarest(template, weights))), lambda s: F.struct(s.alias("start"), score(s).alias("score")))


def _verified(template: Template, candidates: Column) -> Column:
    key, first = template.key.split(), template.key_at
    phrase = F.array(*map(F.lit, key))
    return F.filter(candidates, lambda c: (c["start"] + first >= 0)
                    & (F.slice("words", F.greatest(c["start"] + first, F.lit(0)) + 1, len(key)) == phrase))


def _labels(found: dict[Template, str]) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(F.size(column) > 0, F.lit(t.label)) for t, column in found.items()])))), ",")


def scan(documents: DataFrame) -> DataFrame:
    """Licence labels of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the
    phrases that name a licence; ``labels`` adds those of licence notices.
    ``score`` is the best template's weighted share of words found in place."""
    templates = NAMED + NOTICES
    weights = word_weights(documents, templates)
    indexed = sorted({w for t in templates for w in rarest(t, weights)})
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())
    split = documents.select("doc_id", words_of("text").alias("words"))
    hit = split.withColumn("hits", hits)
    near = hit.withColumns({f"near_{i}": _candidates(t, weights) for i, t in enumerate(templates)})
    exact = near.withColumns({f"found_{i}": _verified(t, F.col(f"near_{i}")) for i, t in enumerate(templates)})
    found = {t: f"found_{i}" for i, t in enumerate(templates)}
    base = {t: found[t] for t in NAMED}
    starts = F.transform(F.concat(*base.values()), lambda c: c["start"].cast("long"))
    best = F.array_max(F.transform(F.concat(*[F.col(f"near_{i}") for i in range(len(templates))]), lambda c: c["score"]))
    return exact.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(base).alias("base_labels"), _labels(found).alias("labels"),
        F.least(F.coalesce(best, F.lit(0.0)), F.lit(1.0)).alias("score"))
