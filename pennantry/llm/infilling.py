"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split at two unit boundaries, such as line ends, and the middle is moved to the end so
that a model learns to predict it from the prefix and suffix. The output formats are:

    psm      <P>prefix<S>suffix<M>middle
    spm      <S>suffix<P>prefix<M>middle
    plain    the unchanged text
"""

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pennantry.llm.frames import restore_row, row_struct, with_struct_fields

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
CHARACTER_PATTERN = r"(?s:.)"
# Bounds memory use: a regex match takes about 250 bytes per captured repetition.
UNITS_PER_MATCH = 2**18
LENGTH_COLUMNS = ["prefix_chars", "middle_chars"]
SPLIT_TYPE = pa.struct(
    dict.fromkeys(["n", *LENGTH_COLUMNS, "prefix_bytes", "middle_bytes"], pa.int64())
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the fill-in-the-middle transformation.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use the SPM format.
    ``unit`` is a regex whose consecutive matches must cover any text. ``markers`` are the sentinel
    tokens for the prefix, suffix and middle. They must not overlap, so that the output parses
    unambiguously for any text.
    """

    unit: str = LINE_PATTERN
    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if regex.fullmatch(self.unit, ""):
            raise ValueError(f"The unit {self.unit!r} can be empty")
        nested = any(inner in outer for inner, outer in permutations(self.markers, 2))
        suffixes = [
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        ]
        if nested or any(
            marker.startswith(suffix)
            for marker, suffix in product(self.markers, suffixes)
        ):
            raise ValueError(f"The markers {self.markers} overlap")


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each full ``text``, adding its unit count ``n``, ``form`` and ``output``.

    ``prefix_chars`` and ``middle_chars`` count code points and are null for the plain format. The
    split points and format depend only on the seed and ``doc_id``, so reruns and task retries give
    the same result. A Python UDF finds the split points and Spark builds the output, with no shuffle.

    Null text is treated as empty. Texts that are empty or contain a marker stay plain. Equal split
    points give an empty middle. Duplicate rows get identical results, and a null ID is hashed as an
    empty string. An invalid UTF-8 byte counts as one code point and is preserved. Empty input gives
    empty output. Other columns pass through, unless replaced by a new column of the same name.
    """
    splitter = UnitSplitter(config.unit)

    @arrow_udf(from_arrow_type(SPLIT_TYPE))
    def find_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (texts, first_draws, second_draws))
        return pa.array(list(map(splitter.cut, *columns)), SPLIT_TYPE)

    hash_key = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    draws = [
        conv(substring("digest", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    text, form = col("text"), col("form")
    is_ineligible = reduce(or_, map(text.contains, config.markers), text == "")
    chosen_form = (
        when(is_ineligible | (draws[2] % 100 >= config.percent), "plain")
        .when(draws[3] % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    lengths = {name: when(form != "plain", col(name)) for name in LENGTH_COLUMNS}
    df = docs.select(row_struct(), coalesce(text, lit("")), sha2(hash_key, 256))
    df = with_struct_fields(
        df.toDF("row", "text", "digest"), find_splits(text.cast("binary"), *draws[:2])
    )
    df = df.withColumn("form", chosen_form)
    df = df.withColumns({**lengths, "output": _format_fim_output(config.markers)})
    return restore_row(df, "n", "form", *lengths, "output")


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from a FIM ``output`` and its ``form``."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    middle = substring_index(output, middle_marker, -1)
    psm = (
        between(prefix_marker, suffix_marker),
        middle,
        between(suffix_marker, middle_marker),
    )
    spm = (
        between(prefix_marker, middle_marker),
        middle,
        between(suffix_marker, prefix_marker),
    )
    restored = when(form == "psm", concat(*psm)).when(form == "spm", concat(*spm))
    return restored.otherwise(output)


class UnitSplitter:
    """Splits text into units with a single regex match that captures every repetition of a group.

    Texts that could exceed the per-match unit limit are scanned with several consecutive matches.
    """

    def __init__(self, unit: str, units_per_match: int = UNITS_PER_MATCH):
        self._per_match = units_per_match
        self._all = regex.compile(rf"((?>{unit}))*")
        self._next = regex.compile(rf"\G((?>{unit})){{1,{units_per_match}}}")

    def boundaries(self, text: str) -> Sequence[int]:
        """Return 0 followed by the end offset of each unit."""
        is_short = len(text) <= self._per_match
        ends = array("q", [0])
        for match in (
            [self._all.fullmatch(text)] if is_short else self._next.finditer(text)
        ):
            ends.fromlist(match.ends(1) if match else [])
        if ends[-1] != len(text):
            raise ValueError(
                f"The units don't cover the text that begins {text[:40]!r}"
            )
        return ends

    def cut(self, data: bytes, first_draw: int, second_draw: int) -> tuple[int, ...]:
        """Choose two split points from the random draws.

        Returns the unit count, then the prefix and middle lengths in code points and in bytes.
        """
        text = data.decode(errors="surrogateescape")
        ends = self.boundaries(text)
        start, stop = sorted(
            (ends[first_draw % len(ends)], ends[second_draw % len(ends)])
        )
        parts = (
            part.encode(errors="surrogateescape")
            for part in (text[:start], text[start:stop])
        )
        return len(ends) - 1, start, stop - start, *map(len, parts)


def _format_fim_output(markers: Sequence[str]) -> Column:
    text = col("text")
    form = col("form")
    data = col("text").cast("binary")
    start = col("prefix_bytes").cast("int")
    size = col("middle_bytes").cast("int")
    spans = (lit(1), start), (start + size + 1,), (start + 1, size)
    parts = (substr(data, *span).cast("string") for span in spans)
    prefix, suffix, middle = (
        concat(lit(marker), part) for marker, part in zip(markers, parts)
    )
    return (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
