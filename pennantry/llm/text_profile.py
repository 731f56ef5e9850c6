"""Per-text counts and histograms, computed in one pass with Spark built-ins and no shuffle."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pennantry.llm.words import ASCII_WHITESPACE, split_words

# Character classes in priority order: the first match applies. An extra class covers the rest.
CHARACTER_CLASSES = {
    "letters_and_spaces": rf"{ASCII_WHITESPACE}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}",
    "symbols": r"#*$%\&|<>",
    "punctuation": r".,;:'\"()\-",
    "capitals": r"\p{L}",
    "digits": r"\p{N}",
}
CLASS_COUNT = len(CHARACTER_CLASSES) + 1
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Separator for short words: two spaces, so that adjacent words don't share a delimiter.
GAP = "  "


def profile_texts(df: DataFrame, short_word_chars: int) -> DataFrame:
    """Replace ``text`` with its hash, ``COUNT_COLUMNS``, character class ratios and short words.

    ``classes`` holds nulls for an empty text. ``short_words`` are joined by ``GAP``, and
    ``n_short_words`` counts them.
    """
    passthrough_columns = [name for name in df.columns if name != "text"]
    df = _with_char_class_counts(df.withColumn("text", coalesce("text", lit(""))))
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    df = _with_repeated_trigrams(
        df.withColumns({"words": split_words(col("text")), "lines": lines})
    )
    repeated_positions = flatten(
        transform("repeats", lambda start: sequence(start, start + 2))
    )
    counts = [
        size("words"),
        length(concat_ws("", "words")),
        col("classes")[list(CHARACTER_CLASSES).index("symbols")],
        size("lines") - size(array_distinct("lines")),
        size(array_distinct(repeated_positions)),
    ]
    short_words = F.filter("words", lambda word: length(word) <= short_word_chars)
    return df.withColumn("short", short_words).select(
        *passthrough_columns,
        xxhash64("text").alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in zip(COUNT_COLUMNS, counts)),
        transform("classes", lambda count: try_divide(count, "chars")).alias("classes"),
        concat_ws(GAP, "short").alias("short_words"),
        size("short").alias("n_short_words"),
    )


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so Spark can't inline expressions into downstream filters."""
    return df.select(inline_outer(array(struct("*"))))


def _with_char_class_counts(df: DataFrame) -> DataFrame:
    """Add ``chars``, the text length, and ``classes``, the character count per class.

    Classes are stripped one at a time, starting with the common subset of the first (a-z and
    space), so only the fastest regex scans the full text.
    """
    remaining_text = regexp_replace("text", "[a-z ]+", "")
    df = df.withColumns({"rest": remaining_text, "chars": length("text")})
    for name, pattern in CHARACTER_CLASSES.items():
        df = df.withColumn("rest", regexp_replace("rest", f"[{pattern}]+", ""))
        df = df.withColumn(f"after_{name}", length("rest"))
    lengths = [
        col("chars"),
        *(col(f"after_{name}") for name in CHARACTER_CLASSES),
        lit(0),
    ]
    return df.withColumn(
        "classes", array(*(before - after for before, after in pairwise(lengths)))
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the start positions of trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. Integer keys are sorted first (hash in the high bits,
    position in the low bits), then only the few trigrams with matching hashes are sorted by text.
    """
    n_trigrams = greatest(size("hashes") - 2, lit(0))
    trigram_hashes = F.slice("hashes", 1, n_trigrams)
    for start in (2, 3):
        next_hashes = F.slice("hashes", start, n_trigrams)
        trigram_hashes = zip_with(trigram_hashes, next_hashes, _extend_hash)
    sort_keys = transform(
        trigram_hashes,
        lambda digest, position: shiftleft(digest, 32).bitwiseOR(position),
    )

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), 32) == 0

    def lookup_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        trigram = concat_ws(" ", F.slice("words", position + 1, 3))
        return struct(trigram.alias("run"), position.alias("place"))

    candidate_keys = array_distinct(_matching_adjacent_values("keys", has_same_hash))
    repeated = _matching_adjacent_values(
        "runs", lambda left, right: left["run"] == right["run"]
    )
    return (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("keys", sort_array(sort_keys))
        .withColumn("runs", sort_array(transform(candidate_keys, lookup_trigram)))
        .withColumn("repeats", repeated["place"])
    )


def _extend_hash(run: Column, word: Column) -> Column:
    return shiftright(run, 7).bitwiseXOR(word)


def _matching_adjacent_values(
    column_name: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair in an array that satisfies ``predicate``."""
    n_pairs = greatest(size(column_name) - 1, lit(0))
    pairs = zip_with(
        F.slice(column_name, 1, n_pairs),
        F.slice(column_name, 2, n_pairs),
        lambda left, right: when(predicate(left, right), array(left, right)).otherwise(
            array()
        ),
    )
    return flatten(pairs)
