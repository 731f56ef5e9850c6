"""Quality filtering: keep documents whose distributions resemble prose in some language.

A document's character and word histograms are compared with a language reference using the
Jensen-Shannon distance. Only built-in Spark functions are used. Each text is profiled once, and
only its profile is joined with the references.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    explode,
    explode_outer,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pennantry.llm.frames import restore_row, row_struct, anti_join_keys
from pennantry.llm.references import (
    FIT_COLUMNS,
    HISTOGRAM_COLUMNS,
    QualityRules,
    build_references,
    fit,
    short_words,
    with_reference,
)
from pennantry.llm.text_profile import (
    COUNT_COLUMNS,
    add_optimizer_barrier,
    profile_texts,
)
from pennantry.operators.skew import join_group_values, skew_join_lookup
from pennantry.runtime import materialize_as_table, temporary_tables


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a reference row for each ``lang``, including null, with a text that passes the base checks.

    - ``texts``: the number of distinct texts that pass.
    - ``classes``: the median share of each character class, which is robust to junk text.
    - ``words``: the common words of texts that pass the character check, weighting texts equally.
    - ``shares``: the share of each common word, then of other short words, then of long words.
      Null if no text passes the character check.
    """
    profiles = profile_texts(docs.select("lang", "text"), rules.common_word_chars)
    with temporary_tables(docs.sparkSession):
        references = build_references(materialize_as_table(profiles), rules)
        return materialize_as_table(references, lasting=True)


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``columns`` plus counts, distances and quality flags computed over each full ``text``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once.
    - ``base_failed``: the text is too short or repetitive for its histograms to be meaningful.
    - ``kept``: the text passes those base checks and both distance thresholds.
    - ``char_distance`` and ``word_distance``: distances from 0 to 1 to the ``nearest_lang``
      reference. A text with a null or mismatched ``lang`` is also compared with the languages whose
      common words it uses, with ties broken by sort order. Missing or incorrect labels are
      therefore tolerated.

    If ``references`` is omitted, it is built from ``docs``. The ``columns`` are materialized with
    the metrics, so select only those you need. If no reference applies, the distances are null and
    only the base checks are used. Null text is treated as empty and fails. Every row is assessed,
    including duplicates, and empty input produces empty output. Output columns overwrite existing
    columns of the same name.
    """
    rows = docs.select(struct(*columns).alias("row"), "lang", "text")
    profiles = profile_texts(rows, rules.common_word_chars)
    if references is None:
        profiles = materialize_as_table(profiles)
        references = materialize_as_table(build_references(profiles, rules))
    else:
        profiles = add_optimizer_barrier(profiles)

    label_fit = fit(rules.limits(col("reference.texts")))
    matches_label = col("fit.nearest_lang").isNotNull() & (col("fit.excess") <= 1)
    needs_recheck = (col("n_words") > 0) & ~matches_label
    scored = materialize_as_table(
        add_optimizer_barrier(
            with_reference(profiles, references).select(*profiles.columns, label_fit)
        )
        .toDF(*profiles.columns, "fit")
        .select(
            "row",
            *COUNT_COLUMNS,
            "fit",
            when(needs_recheck, struct(*HISTOGRAM_COLUMNS)).alias("misfit")
        )
    )
    result_columns = {
        "base_failed": rules.fails_guards(),
        "kept": ~rules.fails_guards() & coalesce(col("fit.excess") <= 1, lit(True)),
        **{name: col("fit")[name] for name in FIT_COLUMNS},
    }
    rescored = _recheck_against_other_languages(scored, references, rules)
    return restore_row(
        rescored.withColumns(result_columns), *COUNT_COLUMNS, *result_columns
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return rows that pass ``assess_quality``, with all columns, without materializing the text.

    The result depends only on ``lang`` and ``text``, so rejected rows are identified by two hashes.
    """
    join_keys = {
        "digest": xxhash64("lang", isnull("lang"), "text"),
        "checksum": zeroifnull(crc32(col("text").cast("binary"))),
    }
    rows = docs.select(row_struct(), "lang", "text").withColumns(join_keys)
    with temporary_tables(docs.sparkSession):
        rejected = assess_quality(rows, references, rules, list(join_keys)).where(
            ~col("kept")
        )
        rejected = materialize_as_table(
            rejected.select(*join_keys).distinct(), lasting=True
        )
    return restore_row(anti_join_keys(rows.select("row", *join_keys), rejected))


def _recheck_against_other_languages(
    scored: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Rescore each ``misfit`` row against languages whose common words include one of its words.

    Thresholds are not relaxed here, so an unreliable reference can't admit junk from other languages.
    """
    mismatched = scored.where(col("misfit").isNotNull())
    histograms = mismatched.select("misfit.*").distinct()
    text_words = histograms.select(
        "text_hash", explode_outer(array_distinct(short_words())).alias("word")
    )
    word_index = references.dropna(subset="lang").select(
        "lang", explode("words").alias("word")
    )
    candidate_langs = (
        join_group_values(text_words, word_index, ["word"])
        .select("text_hash", "lang")
        .distinct()
    )
    candidate_pairs = with_reference(
        histograms.join(candidate_langs, "text_hash"), references
    )
    best_matches = materialize_as_table(
        add_optimizer_barrier(
            candidate_pairs.select("text_hash", fit(rules.limits()).alias("fit"))
        )
        .where("fit.related")
        .groupBy("text_hash")
        .agg(F.min("fit").alias("other_fit"))
    )
    rescored = skew_join_lookup(
        mismatched.select("*", "misfit.text_hash"), best_matches, ["text_hash"], "left"
    )
    other_fit = col("other_fit")
    best_fit = when(other_fit["excess"] <= 1, other_fit).otherwise(
        least("fit", other_fit)
    )
    rescored = rescored.withColumn("fit", best_fit).select(scored.columns)
    return scored.where(col("misfit").isNull()).union(rescored)
