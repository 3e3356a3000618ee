"""Quality rules: reject documents whose letters or common words do not look like a natural language.

Two histograms of every text, its character classes and its most common function
words, are compared with references for several languages by Jensen-Shannon
distance.  The nearest language counts.  Function words are known for English, French,
German and Spanish; a text that its ``lang`` or its script shows to be in another
language is judged by its characters alone.
Plain rules on length and repetition come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.words import SPACES, let, read_rows, split_words

#: Shares of running prose: lower-case and caseless letters, capitals, digits, punctuation and symbols, white space.
CHARACTER_SHARES = [0.79, 0.025, 0.005, 0.03, 0.15]

#: Shares of all words that common function words have in running text of each language.
WORD_SHARES = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.028, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.011, "for": 0.009, "it": 0.009},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.024, "les": 0.02, "des": 0.018, "en": 0.015, "un": 0.012, "que": 0.011, "du": 0.011},
    "de": {"die": 0.035, "der": 0.034, "und": 0.028, "in": 0.019, "den": 0.012, "von": 0.01, "zu": 0.01, "das": 0.01, "mit": 0.009, "ist": 0.009},
    "es": {"de": 0.06, "la": 0.038, "que": 0.03, "el": 0.028, "en": 0.026, "y": 0.025, "a": 0.02, "los": 0.016, "del": 0.012, "se": 0.012},
}

#: All function words, in the order in which they are counted.
COMMON = sorted({w for shares in WORD_SHARES.values() for w in shares})


def divergence(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of shares that each sum to 1."""
    half = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    parts = F.zip_with(shares, reference, lambda p, q: (half(p, (p + q) / 2) + half(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more."""

    def covered(entries: Column) -> Column:
        same = lambda e, other: F.coalesce(other["hash"] == e["hash"], F.lit(False))
        starts = F.transform(entries, lambda e, i: F.when(same(e, F.get(entries, i - 1)) | same(e, F.get(entries, i + 1)), e["at"]))
        # Windows overlap: each repeated one adds the words up to the next repeated start, three at most.
        return let(
            F.array_sort(F.array_compact(starts)),
            lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))), F.lit(0), lambda total, x: total + x
            ),
        )

    windows = let(
        words,
        lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
    )
    return let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered)
        ),
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with the counts of its text that the rules rest on.

    ``common`` holds how often each word of ``COMMON`` occurs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    # Most words are longer than any function word and needn't be lower-cased.
    short = F.filter("words", lambda w: F.length(w) <= max(map(len, COMMON)))
    found = F.filter(F.transform(short, lambda w: F.lower(w)), lambda w: w.isin(COMMON))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", split_words(F.col("text"), SPACES).alias("words")).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(text).alias("n_chars"), count(r"\p{Lu}").alias("capitals"), count("[0-9]").alias("digits"), count(r"[\p{P}\p{S}]").alias("marks"),
        let(found, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, w)) for w in COMMON])).alias("common"),
    )


def judge_quality(docs: DataFrame, **limits: float) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its measures and whether it is kept.

    Columns: ``n_words`` (between white space); ``word_chars``; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows found twice or more;
    ``base_failed`` for texts under 50 words or with over half their words
    repeated; ``character_distance`` and ``word_distance`` to the nearest language;
    and ``kept``.  ``limits`` are those of ``measured_quality``.

    Null and empty texts have no words and fail.  Repeated rows are judged each on
    its own; other columns are ignored.
    """
    used = [c for c in docs.columns if c in ("doc_id", "text", "lang")]
    return measured_quality(docs.select(*used), **limits).select("row.doc_id", "quality.*")


def keep_natural_texts(docs: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, all columns unchanged."""
    # A filter would be pushed below the measures and compute them again for each use; a generator isn't.
    return measured_quality(docs, **limits).select(F.inline(F.when(F.col("quality.kept"), F.array("row"))))


def measured_quality(
    docs: DataFrame, max_character_distance: float = 0.25, max_word_distance: float = 0.28, min_characters: int = 200, min_words: int = 100
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with its measures in the struct ``quality``.

    A distance counts only from ``min_characters`` and ``min_words`` on, because a
    short text tells little about its shares.  The word distance doesn't count for
    languages without a reference, told by the column ``lang``, if there is one, and by
    the script.
    """
    measured = measure_texts(docs)
    total = F.greatest(F.col("n_chars"), F.lit(1))
    letters = F.col("word_chars") - F.col("capitals") - F.col("digits") - F.col("marks")
    classes = F.array(*[x / total for x in (letters, F.col("capitals"), F.col("digits"), F.col("marks"), F.col("n_chars") - F.col("word_chars"))])

    def word_distance(shares: dict[str, float]) -> Column:
        n = F.greatest(F.col("n_words"), F.lit(1))
        own = F.array(*[F.get("common", F.lit(COMMON.index(w))) / n for w in shares])
        rest = lambda a: F.concat(a, F.array(F.lit(1.0) - F.aggregate(a, F.lit(0.0), lambda t, x: t + x)))
        return let(rest(own), lambda x: divergence(x, F.array(*map(F.lit, [*shares.values(), 1 - sum(shares.values())]))))

    judged = measured.withColumns(
        {
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "character_distance": divergence(classes, F.array(*map(F.lit, CHARACTER_SHARES))),
            "word_distance": F.least(*[word_distance(shares) for shares in WORD_SHARES.values()]),
        }
    )
    # Looked at only for texts that the words would reject.
    letters_of = lambda script: F.regexp_count(F.col("row.text"), F.lit(script))
    foreign = letters_of(r"\p{IsLatin}") < letters_of(r"[\p{L}&&[^\p{IsLatin}]]")
    if "lang" in docs.columns:
        foreign = F.coalesce(~F.lower(F.substring_index(F.translate("row.lang", "_", "-"), "-", 1)).isin(*WORD_SHARES), F.lit(False)) | foreign
    natural = ((F.col("n_chars") < min_characters) | (F.col("character_distance") <= max_character_distance)) & (
        (F.col("n_words") < min_words) | (F.col("word_distance") <= max_word_distance) | foreign
    )
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return judged.withColumn("kept", ~F.col("base_failed") & natural).select("row", F.struct(*measures).alias("quality"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    return judge_quality(read_rows(spark, tables_dir, "documents"))
