"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. Each bit has a binary naive Bayes classifier over
byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the codeword
nearest to the classifier margins, so a few misclassified bits are corrected by the others.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    log,
    rint,
    struct,
    transform,
    zeroifnull,
)

from pennantry.functions.draws import uniform
from pennantry.llm.frames import with_struct_fields
from pennantry.llm.memory import BATCH_BYTES
from pennantry.llm.ngrams import (
    BLANK,
    NUM_FEATURES,
    NGRAM_SIZES,
    NUM_BYTE_PAIRS,
    ngrams,
)
from pennantry.llm.ragged import (
    lengths_to_offsets,
    slice_by_value_count,
    iter_text_batches,
    sanitize_texts,
)
from pennantry.runtime import materialize_as_table, temporary_tables

UNDETERMINED = "und"
# Weight of the shared background distribution added to each class's n-gram distribution.
SMOOTHING = 0.02
# Weights are quantized to integer multiples of this unit, so sums don't depend on batching.
WEIGHT_UNIT = 2.0**-10
# A byte bigram is in the vocabulary if it reaches this relative frequency in any language.
MIN_FAMILIAR_FREQUENCY = 1e-6
# Up to this many languages, use an exhaustive code with one bit per binary split.
MAX_EXHAUSTIVE_LANGUAGES = 5
# With more languages, try up to 100 random codes within this budget of pairwise comparisons.
MAX_CODEWORD_COMPARISONS = 10**7


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` (bit reliability) are indexed by (language, bit), and ``weights``
    by (feature, bit). An extra last column of ``weights`` is 1 for in-vocabulary byte bigrams.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins and its fraction of in-vocabulary byte bigrams.

        A margin is the log odds, scaled down because overlapping n-grams aren't independent.
        """
        sums = np.zeros((len(texts), self.weights.shape[1]), np.int64)
        window_counts = np.zeros(len(texts), np.int64)
        for rows, starts, features in ngrams(texts):
            weights = sum(
                self.weights.take(feature_ids, axis=0) for feature_ids in features
            )
            sums[rows] += np.add.reduceat(weights, starts, dtype=np.int32)
            window_counts[rows] += np.add.reduceat(
                features[0] != BLANK, starts, dtype=np.int32
            )
        window_counts = np.maximum(window_counts, 1)
        margins = (
            sums[:, :-1]
            * WEIGHT_UNIT
            / np.sqrt(len(NGRAM_SIZES) * window_counts)[:, None]
        )
        return margins, sums[:, -1] / window_counts

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its probability, and its lead over the runner-up."""
        losses = sum(
            np.einsum(
                "...b,lb->...l", np.logaddexp(0, -sign * margins), self._trust_in(sign)
            )
            for sign in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=-1, keepdims=True) - losses)
        best = 1 / likelihoods.sum(axis=-1)
        runner_up = np.sort(likelihoods)[..., :-1].max(axis=-1, initial=0) * best
        return (
            np.array(self.languages, object)[losses.argmin(axis=-1)],
            best,
            best - runner_up,
        )

    def _trust_in(self, sign: int) -> np.ndarray:
        return self.trust * (self.codewords == sign)


def train_language_model(
    docs: DataFrame, per_language: int = 2000, max_languages: int = 10_000
) -> LanguageModel:
    """Train a model on the full ``text`` of rows where ``text`` and ``lang`` are both non-null.

    Texts with no letters are dropped and the rest are deduplicated. Larger languages are
    downsampled by text hash to about ``per_language`` texts. Two passes over the sample compute
    n-gram counts and per-language bit accuracy. Weights are computed in Spark, so only the model
    itself is collected. If there are no labelled rows, the model has no languages.

    ``max_languages`` bounds the model size. The default exceeds the number of real languages, so
    exceeding it suggests that ``lang`` holds something else and raises ``ValueError``.
    """
    spark = docs.sparkSession
    is_usable = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled = docs.select("text", "lang").where(is_usable)
    distinct_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(distinct_counts.take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
    languages = sorted(text_counts)
    codewords = make_codewords(len(languages))
    labels = {
        "lang": pa.array(languages, pa.string()),
        "label": np.arange(len(languages)),
        "rate": per_language
        / np.array([text_counts[language] for language in languages]),
        "codeword": pa.array(codewords.tolist(), pa.list_(pa.int8())),
    }
    labels = spark.createDataFrame(pa.table(labels))
    with temporary_tables(spark):
        sample = materialize_as_table(
            labelled.join(broadcast(labels), "lang")
            .where(uniform(col("text")) < col("rate"))
            .select("label", "text")
            .distinct()
        )
        counts = materialize_as_table(_count_by_label(sample, _ngram_items))
        weights = _fit_bit_weights(
            counts.join(broadcast(labels), "label"), codewords.shape[1]
        )
        model = LanguageModel(languages, codewords, weights, abs(codewords))
        return replace(model, trust=_estimate_bit_reliability(sample, model))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.2,
    min_familiar: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on the full ``text``.

    The score is the predicted language's probability times the text's fraction of in-vocabulary
    byte bigrams. A text is ambiguous if that probability leads the runner-up by less than
    ``min_lead``, or if that fraction is below ``min_familiar``, as with a script not seen in
    training. Ties go to the language that sorts first.

    Null texts and texts with no letters get ``und``, score 0 and are marked ambiguous, as are all
    texts if the model has no languages. Rows, including duplicates, are classified independently
    without a shuffle. Empty input gives empty output. Existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            model.languages
        )
        margins, vocab_coverage = model.measure(texts)
        language, probability, lead = (
            model.decode(margins) if model.languages else (None, 0, 0)
        )
        fields = [
            pa.array(np.where(is_scorable, language, UNDETERMINED), pa.string()),
            is_scorable * probability * vocab_coverage,
            ~is_scorable | (lead < min_lead) | (vocab_coverage < min_familiar),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        model, texts = LanguageModel(**broadcast_model.value), sanitize_texts(texts)
        cost_offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + len(model.languages)
        )
        batch_slices = slice_by_value_count(cost_offsets, BATCH_BYTES)
        return pa.concat_arrays(
            [predict_batch(model, texts[rows]) for rows in batch_slices]
        )

    return with_struct_fields(docs, predict_udf("text"))


def make_codewords(num_langs: int) -> np.ndarray:
    """Build an exhaustive code for few languages, otherwise pick the best-separated random code."""
    if num_langs <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_langs - 1, 1))
        return 1 - 2 * (splits >> np.arange(num_langs)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced = np.tile(
        1 - 2 * (np.arange(num_langs) % 2), (math.ceil(6 * math.log2(num_langs)), 1)
    )
    num_candidates = min(MAX_CODEWORD_COMPARISONS // num_langs**2, 100)
    if num_candidates < 2:
        return rng.permuted(balanced, axis=1).T
    codes = [rng.permuted(balanced, axis=1).T for _ in range(num_candidates)]
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_langs, 1)].max()
    )


Items = Iterable[tuple[np.ndarray, np.ndarray]]


def _count_by_label(
    sample: DataFrame, extract: Callable[[pa.Array, np.ndarray], Items]
) -> DataFrame:
    """Count the ``(label, item)`` pairs from ``extract``. Items must be below ``NUM_FEATURES``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            labelled_items = extract(batch["text"], batch["label"].to_numpy())
            keys = [
                (labels * NUM_FEATURES + items).ravel()
                for labels, items in labelled_items
            ]
            keys, counts = map(
                np.asarray, pc.value_counts(pa.chunked_array(keys)).flatten()
            )
            yield pa.record_batch(
                [*np.divmod(keys, NUM_FEATURES), counts], ["label", "item", "count"]
            )

    partial_counts = sample.mapInArrow(
        count_partition, "label long, item long, count long"
    )
    return partial_counts.groupBy("label", "item").agg(F.sum("count").alias("count"))


def _ngram_items(texts: pa.Array, labels: np.ndarray) -> Items:
    for rows, starts, features in ngrams(texts):
        window_labels = np.repeat(
            labels[rows], np.diff(starts, append=features.shape[1])
        )
        is_valid = features[0] != BLANK
        yield window_labels[is_valid], features[:, is_valid]


def _fit_bit_weights(counts: DataFrame, num_bits: int) -> np.ndarray:
    """Compute each feature's log frequency ratio between the +1 and -1 classes of each bit.

    Each class uses the feature's maximum frequency across its languages, since a text is in one
    language rather than a mixture. The ``uses`` array has at most one entry per language.
    """
    frequency = col("count") / col("total")
    max_frequency = col("highest")
    language_frequencies = collect_list(
        struct(frequency.alias("frequency"), "codeword")
    )

    def class_freq(bit: Column, sign: int) -> Column:
        members = F.filter("uses", lambda entry: entry["codeword"][bit] == sign)
        smoothing_term = SMOOTHING * (max_frequency + 1 / NUM_FEATURES)
        return zeroifnull(array_max(members["frequency"])) + smoothing_term

    def log_ratio(_: Column, bit: Column) -> Column:
        return rint(log(class_freq(bit, 1) / class_freq(bit, -1)) / WEIGHT_UNIT).cast(
            "short"
        )

    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    is_in_vocab = (col("item") < NUM_BYTE_PAIRS) & (
        max_frequency >= MIN_FAMILIAR_FREQUENCY
    )
    log_ratios = transform(col("uses")[0]["codeword"], log_ratio)
    weight_row = array_append(log_ratios, is_in_vocab.cast("short"))
    fitted = (
        counts.join(broadcast(totals), "label")
        .groupBy("item")
        .agg(F.max(frequency).alias("highest"), language_frequencies.alias("uses"))
        .select("item", weight_row)
        .toArrow()
    )
    weights = np.zeros((NUM_FEATURES, num_bits + 1), np.int16)
    weights[np.asarray(fitted[0])] = np.asarray(pc.list_flatten(fitted[1])).reshape(
        -1, num_bits + 1
    )
    return weights


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate accuracy per (language, bit), normalized by the language's mean over all bits."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(vars(model))

    def find_correct_bits(texts: pa.Array, labels: np.ndarray) -> Items:
        model = LanguageModel(**broadcast_model.value)
        row, bit = np.nonzero(model.measure(texts)[0] * model.codewords[labels] > 0)
        return [(labels[row], bit)]

    label, bit, count = map(
        np.asarray, _count_by_label(sample, find_correct_bits).toArrow().columns
    )
    correct_counts = np.ones(model.codewords.shape)
    correct_counts[label, bit] += count
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)
