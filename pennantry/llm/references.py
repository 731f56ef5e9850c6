"""Reference distributions for each language's prose, and a text's distance from them.

Two histograms describe a text: characters by class, and words by category (each of a language's
most common words, other short words, and long words). A reference holds both for one language.
References are stored as table rows, so there is no limit on their number.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    greatest,
    lit,
    log2,
    median,
    octet_length,
    percentile,
    replace,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from pennantry.llm.text_profile import CLASS_COUNT, GAP, add_optimizer_barrier
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.ordering import first_rows
from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize_as_table

# Profile columns required to compare a text with a reference.
HISTOGRAM_COLUMNS = ["text_hash", "n_words", "classes", "short_words", "n_short_words"]
FIT_COLUMNS = ["nearest_lang", "char_distance", "word_distance"]
# Weight each text distributes over its short words. Integer weights keep sums order-independent.
VOTES_PER_TEXT = 2**20


@dataclass(frozen=True)
class QualityRules:
    """Pre-filter thresholds, limits on both distances, and settings for building references.

    Short texts have more sampling noise, so for ``n`` words, ``noise / n`` is added to the square
    of each limit. A reference built from few texts is also noisy, so for texts of its own
    language, the squared base limit is scaled by ``1 + doubt / texts``.

    A language's common words are its most frequent short words, which reflect grammar rather than
    topic. ``usual_classes`` is a prior: the character class proportions of general prose. It is
    weighted as ``usual_votes`` texts per language, so a single text can't define its own reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    char_noise: float = 4.0
    max_word_distance: float = 0.25
    word_noise: float = 3.0
    doubt: float = 2.0
    common_words: int = 16
    common_word_chars: int = 4
    usual_classes: tuple[float, ...] = (0.945, 0.0, 0.03, 0.02, 0.003, 0.002)
    usual_votes: int = 2

    def fails_guards(self) -> Column:
        n_words = col("n_words")
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive

    def limits(self, n_texts: Column | None = None) -> tuple[Column, Column]:
        """Return the character and word distance limits, widened for a reference of ``n_texts``."""
        scale = 1 if n_texts is None else 1 + self.doubt / n_texts
        return (
            sqrt(self.max_char_distance**2 * scale + self.char_noise / col("n_words")),
            sqrt(self.max_word_distance**2 * scale + self.word_noise / col("n_words")),
        )


def build_references(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Build references from materialized profiles. See ``build_language_references``."""
    eligible = profiles.where(~rules.fails_guards() & (col("n_words") > 0))
    texts = _deduplicate_texts(eligible.select("lang", *HISTOGRAM_COLUMNS))
    languages = materialize_as_table(
        _class_medians(texts, eligible.select("lang"), rules)
    )
    distance = jensen_shannon_distance(col("classes"), col("reference.classes"))
    inliers = (
        with_reference(texts, languages)
        .where(distance <= rules.limits(col("reference.texts"))[0])
        .withColumn("votes", ceil(try_divide(lit(VOTES_PER_TEXT), "n_short_words")))
    )
    short_share = (
        median(_quantize_to_thousandths(col("n_short_words") / col("n_words"))) / 1000
    )
    short_word_stats = inliers.groupBy("lang").agg(
        short_share.alias("short_share"),
        F.sum(col("votes") * col("n_short_words")).alias("all_votes"),
    )
    top_words, short_share = coalesce("commonest", array()), col("short_share")
    common_shares = transform(
        top_words["votes"], lambda votes: short_share * votes / col("all_votes")
    )
    other_shares = array(
        greatest(short_share - _total(common_shares), lit(0)), 1 - short_share
    )
    shares = when(short_share.isNotNull(), concat(common_shares, other_shares))
    stats = join_group_values(languages, short_word_stats, ["lang"], "left")
    return join_group_values(
        stats, _most_common_words(inliers, rules), ["lang"], "left"
    ).select(
        *languages.columns, top_words["word"].alias("words"), shares.alias("shares")
    )


def with_reference(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Add the ``reference`` of each row's ``lang`` as a struct, or null if there is none."""
    reference_structs = references.select("lang", struct("*").alias("reference"))
    return join_group_values(rows, reference_structs, ["lang"], "left")


def fit(limits: tuple[Column, Column]) -> Column:
    """Return a struct with a row's character and word distances from its ``reference``.

    ``excess`` is the larger of the two distance-to-limit ratios. ``related`` is true if the text
    uses the common words at least half as often as the reference does.
    """
    reference = col("reference")
    padded = _pad_with_spaces(col("short_words"))

    def count_occurrences(word: Column) -> Column:
        removed_bytes = octet_length(padded) - octet_length(
            replace(padded, _pad_with_spaces(word))
        )
        return removed_bytes / (octet_length(word) + 2)

    def sum_common_shares(shares: Column) -> Column:
        return _total(F.slice(shares, 1, size(reference["words"])))

    def compare(shares: Column) -> Column:
        return struct(
            reference["lang"].alias("nearest_lang"),
            jensen_shannon_distance(col("classes"), reference["classes"]).alias(
                "char_distance"
            ),
            jensen_shannon_distance(shares, reference["shares"]).alias("word_distance"),
            (
                sum_common_shares(shares) >= sum_common_shares(reference["shares"]) / 2
            ).alias("related"),
        )

    def with_excess(scores: Column) -> Column:
        excess = greatest(
            scores["char_distance"] / limits[0], scores["word_distance"] / limits[1]
        )
        fields = (scores[name].alias(name) for name in (*FIT_COLUMNS, "related"))
        return struct(excess.alias("excess"), *fields)

    shares = _let(transform(reference["words"], count_occurrences), _word_histogram)
    is_comparable = reference.isNotNull() & (col("n_words") > 0)
    return when(is_comparable, _let(_let(shares, compare), with_excess))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance, from 0 to 1, between two distributions, or null if either is null."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(when(x > 0, x * log2(2 * x / (p + q))).otherwise(0) for x in (p, q))

    return sqrt(F.abs(_total(zip_with(left, right, divergence))) / 2)


def short_words() -> Column:
    """Return a profile's short words as an array."""
    return array_remove(split(replace("short_words", lit(GAP), lit(" ")), " "), "")


def _class_medians(
    texts: DataFrame, labels: DataFrame, rules: QualityRules
) -> DataFrame:
    prior = lit([float(share) for share in rules.usual_classes]), lit(rules.usual_votes)
    shares = (
        _quantize_to_thousandths(col("classes")[index]) for index in range(CLASS_COUNT)
    )
    medians = array(*(percentile(share, 0.5, col("votes")) for share in shares))
    classes = transform(
        "medians", lambda share: try_divide(share, _total(col("medians")))
    )
    return (
        texts.select("lang", "classes", lit(1).alias("votes"))
        .union(labels.distinct().select("lang", *prior))
        .groupBy("lang")
        .agg((F.count("*") - 1).alias("texts"), medians.alias("medians"))
        .select("lang", "texts", classes.alias("classes"))
    )


def _most_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    vocabulary = (
        texts.select("lang", "votes", explode_outer(short_words()).alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("votes").alias("votes"))
    )
    # Exclude frequent non-word tokens such as "|". The barrier prevents predicate pushdown, so
    # the regex runs once per vocabulary entry.
    vocabulary = add_optimizer_barrier(vocabulary).where(
        col("word").rlike(r"^[\p{L}\p{M}]+$")
    )
    return (
        first_rows(
            vocabulary, ["lang"], [desc("votes"), "word"], rules.common_words, "rank"
        )
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("rank", "word", "votes"))).alias("commonest")
        )
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, using a Bloom filter to shuffle only the possible duplicates."""
    duplicate_hashes = rows.groupBy("text_hash").count().where(col("count") > 1)
    bloom = BloomFilter(materialize_as_table(duplicate_hashes), "text_hash")
    return bloom.impossible(rows).union(
        materialize_as_table(bloom.possible(rows).distinct())
    )


def _quantize_to_thousandths(share: Column) -> Column:
    """Convert to whole thousandths. Low cardinality keeps an exact median's state small."""
    return rint(1000 * share)


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _word_histogram(common: Column) -> Column:
    """Build a text's normalized word histogram from the ``common`` word counts."""
    n_short_words = col("n_short_words")
    n_words = col("n_words")
    counts = concat(
        common, array(n_short_words - _total(common), n_words - n_short_words)
    )
    return transform(counts, lambda count: count / n_words)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
