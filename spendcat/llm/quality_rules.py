"""Rule-based document filter: a table of thresholds compiled into one Spark projection.

Every measure is built from Spark's own string and array functions, so a document is judged where it
is read, without a shuffle and whatever its length. A null or empty text has no words: all of its
counts are zero and it fails the word-count rule. Columns of the input pass through unless they carry
the name of a measure, which then replaces them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
SCRATCH = ("_words", "_lines", "_windows", "_sorted", "_starts")

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with was on are by be this "
    "der die das und ist von den mit zu ein nicht "
    "le la les de des et un une du que pour dans est "
    "el los las y en por con para no se su"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document fails when `measure` is under `low` or over `high` and it has `min_words` words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


BASE_THRESHOLDS = (
    Threshold("too_few_words", "n_words", low=10),
    Threshold("repeated_passages", "repeat_percent", high=20),
)
DEFAULT_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("symbols", "symbols_per_word", high=0.2),
    Threshold("word_length", "mean_word_length", low=2, high=15),
    Threshold("repeated_lines", "dup_line_ratio", high=0.5),
    Threshold("no_function_words", "stop_word_ratio", low=0.02, min_words=50),
)


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """Words inside a window of five words that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Only a text with a repeated window sorts them; sorting brings
    equal windows together, and the sorted starts then tell how many words they cover."""
    n_windows = F.greatest(F.size("_words") - F.lit(WINDOW - 1), F.lit(0))
    window = lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW)))
    docs = docs.withColumn("_windows", F.transform(F.slice("_words", F.lit(1), n_windows), window))
    docs = docs.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda s, i, step: F.coalesce(s["h"] == F.get("_sorted", i + step)["h"], F.lit(False))
    twice = F.filter("_sorted", lambda s, i: same(s, i, -1) | same(s, i, 1))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(twice, lambda s: s["i"])))
    covered = F.transform(
        "_starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - p, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts and ratios that thresholds refer to."""
    longer = "_" * max(map(len, docs.columns))  # names with this prefix are new
    set_aside = {c: longer + c for c in docs.columns if c.lower() in SCRATCH}
    docs, text = docs.withColumnsRenamed(set_aside), set_aside.get(text, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    with_word = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns(
        {
            "_words": F.array_remove(F.split(whole, SPACE, -1), ""),
            "_lines": with_word,
            "word_chars": F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("long"),
        }
    )
    docs = _repeated_windows(docs)
    is_stop_word = lambda w: F.lower(w).isin(STOP_WORDS)
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", is_stop_word)).cast("long"),
        }
    )
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    docs = docs.withColumns(
        {
            "repeat_percent": per_word("n_repeat_words") * 100,
            "symbols_per_word": per_word("n_symbols"),
            "mean_word_length": per_word("word_chars"),
            "stop_word_ratio": per_word("n_stop_words"),
            "dup_line_ratio": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)),
        }
    )
    return docs.drop(*SCRATCH).withColumnsRenamed({new: old for old, new in set_aside.items()})


def fails(threshold: Threshold) -> Column:
    """The condition under which a measured document fails one threshold."""
    value = F.col(threshold.measure)
    out = F.lit(False)
    if threshold.low is not None:
        out = out | (value < threshold.low)
    if threshold.high is not None:
        out = out | (value > threshold.high)
    return out & (F.col("n_words") >= threshold.min_words)


def apply_thresholds(
    docs: DataFrame, thresholds: tuple[Threshold, ...] = DEFAULT_THRESHOLDS, text: str = "text"
) -> DataFrame:
    """Adds the measures, `failed_rules` (names in table order) and `kept` (no rule failed)."""
    failed = F.array_compact(F.array(*(F.when(fails(t), F.lit(t.name)) for t in thresholds)))
    return measure_text(docs, text).withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
