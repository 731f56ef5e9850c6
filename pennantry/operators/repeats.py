"""Detect rare duplicate facts without shuffling or sorting full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pennantry.keys import DAY_COLUMN
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.sizes import has_small_inputs
from pennantry.operators.skew import count_copies, repartition_by_keys
from pennantry.runtime import materialize_as_table, ensure_repeatable_reads

NUM_TAGS = 2**16


def split_duplicate_candidates(
    df: DataFrame,
    keys: Sequence[str],
    force_candidate: Column | None = None,
    reused: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique ``keys`` and duplicate candidates.

    ``keys`` must include the matchup and day. Only a fingerprint of each key is shuffled: a hash of
    the matchup and day, which compresses well because rows loaded together share it, and a short
    hash of the key. Both outputs are filtered scans, and all rows of a key are in the same output.

    The candidates also include some unique keys: false positives, rows matching
    ``force_candidate``, or every row of a small input. Set ``reused`` to persist the Bloom filter
    when separate jobs read the outputs.
    """
    if has_small_inputs(df):
        return df.limit(0), df
    fingerprint = {
        "_game_day": xxhash64("matchup_id", DAY_COLUMN),
        "_tag": pmod(xxhash64(*keys), lit(NUM_TAGS)),
    }
    fingerprinted = ensure_repeatable_reads(df).withColumns(fingerprint)
    partitioned = repartition_by_keys(
        fingerprinted.select(*fingerprint), ["_game_day"], estimate=True
    )
    fingerprint_counts = partitioned.each(count_copies).rows
    duplicate_filter = BloomFilter(
        materialize_as_table(fingerprint_counts.where(col("copies") > 1)), *fingerprint
    )
    if reused:
        duplicate_filter.store()
    unique_rows = duplicate_filter.impossible(fingerprinted)
    candidates = duplicate_filter.possible(fingerprinted)
    if force_candidate is not None:
        unique_rows = unique_rows.where(~force_candidate.eqNullSafe(True))
        candidates = duplicate_filter.mark(fingerprinted, "_may_repeat").where(
            col("_may_repeat") | force_candidate
        )
    return unique_rows.select(df.columns), candidates.select(df.columns)
