"""Document quality rules whose cutoffs follow the corpus.

A first pass measures every text with DataFrame functions.  Quantile sketches of
the measures are built per language and source, and merged into those of the
languages and of the corpus.  The highest value a group accepts is its median
plus ``SPREADS`` times the distance from there to its upper fifth.  The cutoffs of
a small group lean on its language, and those of a small language on the corpus,
by weight, so that no size of a group changes its rule at once.

A text fails if it lies beyond a cutoff by more than chance explains: a share of
few characters or lines says little, so its count is first lowered by ``CHANCE``
standard deviations.  Repeated words are left to the fixed rule: in most groups
few texts repeat anything, so no quantile tells a refrain from a fault.

Null, empty and blank texts have no words and fail the fixed rules.  A null
language or source is a group of its own.  Repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tables import written

WORD = "[^\\x20\\x09-\\x0D]+"
BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

SPREADS = 6.0
CHANCE = 4.0
# Documents of the next larger group that weigh on a group's cutoffs.
LEANING = 20
# Measures as a count and what it is a share of.
MEASURES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_upper", "word_chars"),
            "repeated_lines": ("n_dup_lines", "n_lines"), "word_length": ("word_chars", "n_words")}


def _count_of(characters: str) -> Column:
    return (F.char_length("text") - F.char_length(F.translate("text", characters, ""))).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """Counts of every text; see the columns' names."""
    read = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = read.withColumns({
        "words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.translate(line, BLANK, "") != "")})
    # Three-word windows as (hash, place), equal ones next to each other.
    window = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    windows = split.withColumn("windows", F.sort_array(F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    repeated = F.transform("windows", lambda w, i: F.when(
        (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]), w["at"]))
    places = windows.withColumn("places", F.sort_array(F.array_compact(repeated)))
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(
        F.coalesce(F.get("places", i + 1) - p, F.lit(3)), F.lit(3)).cast("long")), F.lit(0).cast("long"),
        lambda a, b: a + b)
    return places.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", BLANK, "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("lines").alias("n_lines"),
        _count_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_upper"))


def _share(part: Column, whole: str) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def _surely(part: str, whole: str) -> Column:
    """The share that is left when the count is lowered by what chance may add."""
    return _share(F.pow(F.greatest(F.sqrt(part) - CHANCE / 2, F.lit(0.0)), 2), whole)


def _cutoffs(measures: DataFrame) -> DataFrame:
    """The highest accepted value of each measure by language and source."""
    own = measures.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(_share(F.col(part), whole)).alias(m) for m, (part, whole) in MEASURES.items()])

    def merged(*keys: str) -> DataFrame:
        out = own.groupBy(*keys) if keys else own.groupBy()
        return out.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limit(sketch: Column) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.8))
        return middle + SPREADS * (upper - middle)

    def leaning(group: str, m: str, on: Column) -> Column:
        n = F.col(f"{group}.n")
        return (n * limit(F.col(f"{group}.{m}")) + LEANING * on) / (n + LEANING)

    by_lang, of_all = merged("lang").alias("l"), merged().first()  # one row of a few kilobytes
    joined = own.alias("o").join(by_lang, F.col("o.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("o.lang", "o.source", *[
        leaning("o", m, leaning("l", m, limit(F.lit(of_all[m]).cast("binary")))).alias(m) for m in MEASURES])


def apply_rules(documents: DataFrame) -> DataFrame:
    """Measures of every document, whether it fails the fixed rules
    (``base_failed``) and whether it is ``kept``."""
    measures = written(measure(documents), "quality_measures")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cutoffs = _cutoffs(measures).alias("c")
    within = F.lit(True)
    for m, (part, whole) in MEASURES.items():
        within = within & (_surely(part, whole) <= F.col(f"c.{m}"))
    joined = measures.alias("m").join(cutoffs, F.col("m.lang").eqNullSafe(F.col("c.lang"))
                                      & F.col("m.source").eqNullSafe(F.col("c.source")), "left")
    return joined.select("m.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         base.alias("base_failed"), (~base & within).alias("kept"))
