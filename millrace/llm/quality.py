"""Document quality by how far a text's histograms are from its language's.

Running prose of one language has a stable mix of character classes and of
very common words.  Shouting, tables pasted as text, symbol noise and word
salad do not.  Each document's two histograms are compared with the reference
histograms of the configured languages by Jensen-Shannon distance, and the
nearest language counts.  The references are summed over the whole corpus.

All of it is built-in column functions: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import write_and_read

#: Very common words per language, the bins of the word histogram.
COMMON_WORDS = {
    "de": ["das", "den", "der", "die", "mit", "und", "von", "zu"],
    "en": ["a", "and", "in", "is", "of", "that", "the", "to"],
    "es": ["de", "del", "el", "en", "la", "los", "que", "y"],
    "fr": ["de", "des", "en", "et", "la", "le", "les", "un"],
}

#: Space and the ASCII controls that separate words.
BLANKS = " \t\n\x0b\x0c\r"
LOWER = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
SENTENCE_MARKS = ".,;:?'\"()-"
OTHER_MARKS = "!#$%&*+/<=>@[\\]^_`{|}~"
SYMBOLS = "#*$%&|<>"
#: Character classes: lower and upper case ASCII, both kinds of marks, and all else.  Digits are
#: left out: phone numbers and prices are no sign of poor text.
N_CLASSES = 5


@dataclass(frozen=True)
class QualityRules:
    """Limits of the base rules and of the distance.

    A text under ``min_words`` words, or with more than ``max_repeat_percent``
    percent of its words inside repeated three-word windows, fails the base
    rules.  A text that passes them is rejected when its two distances from
    the nearest language add up to more than ``max_distance``.  Texts under
    ``min_words_for_distance`` words are too short for fair histograms and
    are left to the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.4
    min_words_for_distance: int = 50
    languages: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)

    @property
    def bins(self) -> list[str]:
        return sorted({w for words in self.languages.values() for w in words})


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def with_repeated_window_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Adds how many words lie in a three-word window found twice or more in the array ``words``.

    Texts whose window hashes all differ, by far the most, end there.  In the
    others each window becomes one long: the high bits of its hash, and its
    position in as many low bits as the array needs.  Sorting brings equal
    windows together in linear memory; neighbours with equal hash bits are
    then compared word by word.  Each step is a column of its own, so that
    Spark compiles the array functions between the lambdas.
    """
    w, h, mask, packed = (F.col(c) for c in (words, "_hashes", "_mask", "_packed"))
    hashed = docs.withColumn("_hashes", F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: (
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))
    masks = hashed.withColumn("_mask", F.when(F.size(F.array_distinct(h)) < F.size(h), F.coalesce(F.pow(
        F.lit(2.0), F.ceil(F.log2(F.size(h) + 1.0))).cast("long") - 1, F.lit(0))).otherwise(0))
    ordered = masks.withColumn("_packed", F.when(mask > 0, F.sort_array(F.transform(
        h, lambda x, i: x.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))).otherwise(
        F.array().cast("array<long>")))

    def near(one: Column, other: Column) -> Column:
        return one.bitwiseXOR(other).bitwiseAND(F.bitwise_not(mask)) == 0

    def same(one: Column, other: Column) -> Column:
        i, j = one.bitwiseAND(mask).cast("int"), other.bitwiseAND(mask).cast("int")
        return (near(one, other) & (F.get(w, i) == F.get(w, j)) & (F.get(w, i + 1) == F.get(w, j + 1))
                & (F.get(w, i + 2) == F.get(w, j + 2)))

    likely = ordered.withColumn("_likely", F.filter(packed, lambda x, k: near(x, F.get(packed, k + 1))
                                                        | near(x, F.get(packed, k - 1))))
    found = F.filter("_likely", lambda x, k: same(x, F.get("_likely", k - 1)) | same(x, F.get("_likely", k + 1)))
    covered = F.flatten(F.transform(found, lambda x: _let(x.bitwiseAND(mask), lambda p: F.array(p, p + 1, p + 2))))
    return likely.withColumn(name, F.size(F.array_distinct(covered)).cast("long")).drop(
        "_hashes", "_mask", "_packed", "_likely")


def profile_text(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """Adds the counts behind the base rules, and the two histograms.

    ``class_counts`` has the code points of each character class outside
    blanks, ``common_counts`` how often each word of ``rules.bins`` occurs.
    A null text counts as empty: every count is 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(value, f"[{BLANKS}]+"), ""))
    repeats = with_repeated_window_words(words, "_words", "n_repeat_words")
    dense = repeats.withColumn("_dense", F.array_join("_words", "")).withColumn(
        "_common", F.filter("_words", lambda word: word.isin(*rules.bins)))
    rest = dense.withColumn("_rest", _without(F.col("_dense"), LOWER))
    marks = rest.withColumn("_marks", _without(F.col("_rest"), LOWER.upper() + DIGITS))
    length = {name: F.length(name) for name in ("_dense", "_rest", "_marks")}
    in_sentences, others = (length["_marks"] - F.length(_without(F.col("_marks"), chars))
                            for chars in (SENTENCE_MARKS, OTHER_MARKS))
    upper = length["_rest"] - F.length(_without(F.col("_rest"), LOWER.upper()))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return marks.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": length["_dense"].cast("long"),
        "n_symbols": (length["_marks"] - F.length(_without(F.col("_marks"), SYMBOLS))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "class_counts": F.array(length["_dense"] - length["_rest"], upper, in_sentences, others,
                                length["_marks"] - in_sentences - others),
        "common_counts": _let(F.col("_common"), lambda found: F.transform(
            F.array(*map(F.lit, rules.bins)), lambda word: F.size(found) - F.size(F.array_remove(found, word)))),
    }).drop("_words", "_dense", "_rest", "_marks", "_common")


def _shares(counts: list[float], total: float) -> list[float]:
    return [c / total for c in counts] if total else [0.0 for _ in counts]


def language_references(profiled: DataFrame, rules: QualityRules = QualityRules(),
                        language: str = "lang") -> list[tuple[list[float], list[float]]]:
    """Reference histograms: one pair (character classes, common words) per language.

    Sums over every document of a configured language that passes the base
    rules, so the driver gets at most one row per configured language.
    """
    def sums(name: str, n: int) -> list[Column]:
        return [F.sum(F.get(name, F.lit(i))).cast("double").alias(f"{name}{i}") for i in range(n)]

    fair = profiled.where(~base_failed(rules) & F.col(language).isin(*rules.languages))
    rows = fair.groupBy(language).agg(F.sum("n_words").cast("double").alias("words"), *sums("class_counts", N_CLASSES),
                                      *sums("common_counts", len(rules.bins))).orderBy(language).collect()
    return [(_shares(list(r[2:2 + N_CLASSES]), sum(r[2:2 + N_CLASSES])),
             _shares([*r[2 + N_CLASSES:], r["words"] - sum(r[2 + N_CLASSES:])], r["words"])) for r in rows]


def distance(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from a reference; null for an empty one."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: part(c / total, q) + part(q, c / total))
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0))))


def base_failed(rules: QualityRules) -> Column:
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))


def judge_profiles(profiled: DataFrame, rules: QualityRules = QualityRules(), language: str = "lang") -> DataFrame:
    """Adds ``base_failed``, ``distance`` (the sum of both from the nearest language) and ``kept``.

    ``profiled`` comes from ``profile_text``; it is written once to the shared
    folder, since both the references and the verdicts read it.  With no
    document to take references from, only the base rules judge.
    """
    stored = write_and_read(profiled, "text-profiles")
    references = language_references(stored, rules, language)
    common = F.concat("common_counts", F.array(F.col("n_words") - F.aggregate(
        "common_counts", F.lit(0), lambda a, x: a + x)))

    in_classes = F.aggregate("class_counts", F.lit(0), lambda a, x: a + x)

    pairs = [(distance(F.col("class_counts"), in_classes, classes), distance(common, F.col("n_words"), words))
             for classes, words in references]
    # digits alone have no character classes, which is as far from prose as can be
    sums = [F.coalesce(F.coalesce(one, F.lit(1.0)) + other, F.lit(0.0)) for one, other in pairs]
    nearest = F.array_min(F.array(*sums)) if sums else F.lit(0.0)
    judged = stored.withColumns({"base_failed": base_failed(rules), "distance": nearest})
    strange = (F.col("n_words") >= rules.min_words_for_distance) & (F.col("distance") > rules.max_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange).drop("class_counts", "common_counts")


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their columns as they were, whatever their names.

    Null and empty texts fail; repeated rows are judged alike.
    """
    packed = docs.select("text", "lang", F.struct(*docs.columns).alias("_document"))
    return judge_profiles(profile_text(packed, rules).drop("text"), rules).where("kept").select("_document.*")
