"""Quality filters that compare a text's distributions with reference text in its language.

Only built-in Spark expressions are used. Metrics are computed per row, so texts are not shuffled,
and the cost is at most O(n log n) in the length of a text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import WORD_PATTERN
from footfall.operators.skew import join_lookup
from footfall.storage.workspace import materialize

# The character histogram has bins for whitespace, non-uppercase letters, each of the rare classes
# below, and everything else.
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CHAR_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "stops": ".,;:。、，",
    "exclamations": "!?¡¿！？",
    "quotes, dashes and brackets": r"""'"\p{Pi}\p{Pf}\p{Pd}\p{Ps}\p{Pe}""",
}
_CLASS_COUNT = len(_RARE_CHAR_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"

_MIN_WORDS = 10
_REPEAT_WINDOW = 5
_MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum Jensen-Shannon distances (0 to 1) and the minimum text lengths at which they apply.

    Short texts are exempt because sampling noise alone puts them far from any reference.
    """

    character_distance: float = 0.18
    min_characters: int = 200
    word_distance: float = 0.3
    min_words: int = 100


def build_language_references(
    documents: DataFrame, common_words: int = 20
) -> DataFrame:
    """Build reference histograms for each `lang` from all of the given `documents`.

    `class_counts` is the character class histogram. `word_counts` is the histogram of the top
    `common_words` words, with ties broken alphabetically and a final bin for all other words. Rows
    with a null language or text are ignored, and duplicate rows are counted each time.
    """
    texts = documents.select("lang", "text").dropna()
    doc_class_counts = texts.select(
        "lang", _count_char_classes(F.col("text")).alias("counts")
    )
    class_counts = doc_class_counts.groupBy("lang").agg(
        _sum_class_counts("counts").alias("class_counts")
    )

    words = texts.select(
        "lang", F.explode(_extract_lowercase_words(F.col("text"))).alias("word")
    )
    word_counts = words.groupBy("lang", "word").count()
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    # Spark applies the per-language top-k limit within each task before the window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= common_words
    )
    ranked_list = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    word_stats = (
        top_words.groupBy("lang").agg(ranked_list.alias("top")).join(totals, "lang")
    )
    return class_counts.join(word_stats, "lang", "left").select(
        "lang",
        "class_counts",
        F.col("top.word").alias("common_words"),
        _append_remainder(F.col("top.count"), F.col("total")).alias("word_counts"),
    )


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each row's `text` and flag whether it is `kept`.

    Words are separated by ASCII whitespace. The columns after `doc_id` are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated 5-gram, compared by 64-bit hash;
    - `base_failed`: the text has fewer than ten words, or more than 20% of them are repeated;
    - `kept`: `base_failed` is false and neither distance exceeds its threshold;
    - `character_distance` and `word_distance` from the `build_language_references` row for its
      `lang`. A distance is null, and does not reject the text, if the text is too short or has no
      reference. An unknown or null language falls back to the character histogram pooled over all
      languages.

    A null text is treated as empty and fails. Texts are never truncated. Rows are evaluated
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input returns no rows.
    """
    references = materialize(references, "references")
    pooled_counts = references.agg(_sum_class_counts("class_counts")).first()[0]
    fallback_counts = F.lit(pooled_counts if any(pooled_counts) else None).cast(
        "array<bigint>"
    )

    texts = documents.select(
        "doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")
    )
    text = F.col("text")
    character_distance = F.when(
        F.length(text) >= max(thresholds.min_characters, 1),
        jensen_shannon_distance(
            _count_char_classes(text), F.coalesce("class_counts", fallback_counts)
        ),
    )

    def compute_word_distance(words: Column) -> Column:
        counts = F.transform(
            "common_words", lambda word: _count_occurrences(word, words)
        )
        histogram = _append_remainder(counts, F.size(words))
        has_min_words = F.size(words) >= max(thresholds.min_words, 1)
        return F.when(
            has_min_words, jensen_shannon_distance(histogram, F.col("word_counts"))
        )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, _SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            character_distance.alias("character_distance"),
            _let(_extract_lowercase_words(text), compute_word_distance).alias(
                "word_distance"
            ),
        )

    # Emit the metrics from a generator so they are evaluated once, however often they are used.
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    metrics = join_lookup(texts, references, ["lang"], "left").select(
        "doc_id", F.inline_outer(F.transform(F.array(words), compute_metrics))
    )
    base_failed = (F.col("n_words") < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * F.col("n_words")
    )
    exceeds_threshold = (
        F.zeroifnull("character_distance") > thresholds.character_distance
    ) | (F.zeroifnull("word_distance") > thresholds.word_distance)
    *base_cols, char_distance_col, word_distance_col = metrics.columns
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & ~exceeds_threshold
    ).alias("kept")
    return metrics.select(*base_cols, *flag_cols, char_distance_col, word_distance_col)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the distance between two histograms: 0 if proportional, 1 if disjoint."""

    def normalize(histogram: Column) -> Column:
        return _let(
            _array_sum(histogram),
            lambda total: F.transform(histogram, lambda n: F.try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    divergence_terms = F.zip_with(
        _let(counts, normalize),
        _let(other_counts, normalize),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(
        F.abs(F.aggregate(divergence_terms, F.lit(0.0), lambda acc, term: acc + term))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it on each lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append a bin holding `total` minus the sum of `counts`."""
    counts = counts.cast("array<bigint>")
    return _let(counts, lambda bins: F.array_append(bins, total - _array_sum(bins)))


def _sum_class_counts(column: str) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(_CLASS_COUNT)))


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_char_classes(text: Column) -> Column:
    """Build the character class histogram. Only the first step has to scan the full text."""

    def build_histogram(non_lowercase: Column) -> Column:
        def count_bins(rare_chars: Column) -> Column:
            rare_counts = (
                _count_characters(rare_chars, char_class)
                for char_class in _RARE_CHAR_CLASSES.values()
            )
            n_spaces = F.length(non_lowercase) - F.length(rare_chars)
            n_letters = F.length(text) - F.length(non_lowercase)
            return _append_remainder(
                F.array(n_spaces, n_letters, *rare_counts), F.length(text)
            )

        return _let(F.regexp_replace(non_lowercase, r"\s+", ""), count_bins)

    return _let(F.regexp_replace(text, f"[{_LOWERCASE_LETTERS}]+", ""), build_histogram)


def _extract_lowercase_words(text: Column) -> Column:
    """Lowercase the text and extract each run of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _count_occurrences(word: Column, words: Column) -> Column:
    return F.size(words) - F.size(F.array_remove(words, word))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_duplicate_lines(text: Column) -> Column:
    return _let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _count_duplicates,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting on their hashes."""

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WINDOW)))
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        starts = _let(F.sort_array(ngrams), find_duplicate_starts)
        return F.when(_count_duplicates(hashes) > 0, _let(starts, count_covered_words))

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(_REPEAT_WINDOW)))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW), hash_ngram
    )
    return F.coalesce(
        F.when(F.size(words) > _REPEAT_WINDOW, _let(hashes, count_from_hashes)),
        F.lit(0),
    )
