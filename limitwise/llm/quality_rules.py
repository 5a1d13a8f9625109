"""Quality rules: repetition, and how far a text is from ordinary text of its languages.

Every text is counted once: words, symbols, repeated lines and repeated word
windows, and two histograms, of character classes and of the common words of
the known languages. The mean histograms of each language's texts are its
references. A text is dropped when its own are too far from those of its
language by the Jensen-Shannon distance. Short texts are spared, as their
histograms say little, and so are texts of other languages. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwise.session import stored


SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Character classes besides symbols and all other characters of words.
CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:!?]")
# The most frequent words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with on by be at this from or an".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas il".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
# Words in a run, a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Texts with fewer words are not compared with the references.
MIN_COMPARED_WORDS = 50
# Of the two distances together.
MAX_DISTANCE = 0.45


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - 1


def repeated_words(words: Column) -> Column:
    """Number of words that lie in an 8-word run found twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def repeated(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: (F.get(ordered, i - 1)["run"] == x["run"]) | (F.get(ordered, i + 1)["run"] == x["run"]),
            )

        places = F.sort_array(F.transform(_let(placed, repeated), lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            places,
            start,
            lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n")),
            lambda seen: seen["n"],
        )

    def joined(step: int) -> Callable[[Column], Column]:
        """Hashes of runs twice as long, from those of runs of `step` words."""
        return lambda runs: F.zip_with(runs, F.slice(runs, step + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))

    runs, step = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step < WINDOW:
        runs, step = _let(runs, joined(step)), 2 * step
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(F.slice(runs, 1, F.size(words) - WINDOW + 1), count))


def measure(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of each text, as shares of its characters and words."""
    text = F.col("text")
    split = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    vocabulary = sorted({word for words in COMMON_WORDS.values() for word in words})
    known = F.array(*map(F.lit, vocabulary))

    def counts(words: Column) -> Column:
        common = F.filter(words, lambda word: word.isin(vocabulary))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            _let(common, lambda found: F.transform(known, lambda word: F.size(found) - F.size(F.array_remove(found, word)))).alias("common"),
        )

    measured = split.select(
        "id",
        "lang",
        _let(F.array_remove(F.split(text, SPACES, -1), ""), counts).alias("of"),
        _matches(text, SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.array(*(_matches(text, pattern) for pattern in CLASSES)).alias("classes"),
    )
    return measured.select("id", "lang", "of.*", "n_symbols", "n_dup_lines", "classes")


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, the rest of it last."""
    return F.transform(
        F.concat(counts, F.array(total.cast("int") - F.aggregate(counts, F.lit(0), lambda a, b: a + b))), lambda n: n / total
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 when equal, 1 when disjoint."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and verdict of each document.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance). base_failed: fewer than
    20 words, or over 30 % of them in repeated windows. The distances are to
    the text's own language, and null for short texts and for languages
    without a reference, which only the base rules judge. Only texts that pass
    those shape the references. A null text has no words. Repeated
    rows come back as often as they occur; other columns are ignored.
    """
    measured = stored(measure(docs, id_col, text_col, lang_col), "text-counts")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    measured = measured.withColumn("base_failed", base_failed)
    compared = ~F.col("base_failed") & (n_words >= MIN_COMPARED_WORDS)
    classes = F.concat("classes", F.array(F.col("n_symbols").cast("int")))
    shares = measured.select(
        "*",
        F.when(compared, _shares(classes, F.col("word_chars"))).alias("class_shares"),
        F.when(compared, _shares(F.col("common"), n_words)).alias("word_shares"),
    )
    sizes = {"class_shares": len(CLASSES) + 2, "word_shares": len({word for words in COMMON_WORDS.values() for word in words}) + 1}
    means = [
        F.array(*(F.avg(F.col(name)[at]) for at in range(size))).alias(name) for name, size in sizes.items()
    ]
    # One row for each known language.
    references = shares.filter(F.col("lang").isin(*COMMON_WORDS) & compared).groupBy("lang").agg(*means).orderBy("lang").collect()

    def distance(name: str) -> Column:
        """To the reference of the text's language."""
        found = F.lit(None).cast("double")
        for row in references:
            found = F.when(F.col("lang") == row["lang"], js_distance(F.col(name), F.array(*map(F.lit, row[name])))).otherwise(found)
        return found

    judged = shares.select("*", distance("class_shares").alias("class_distance"), distance("word_shares").alias("word_distance"))
    far = F.col("class_distance") + F.col("word_distance") > MAX_DISTANCE
    return judged.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance",
    )
