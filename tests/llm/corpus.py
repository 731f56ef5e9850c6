"""Synthetic test documents: prose in artificial languages, and edge-case rows."""

import os
import random
import re
from functools import cache
from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import tokenizers

from pennantry.catalog import get_reference_sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "ka ri ta mi ki na ru hä",
    "south": "bo lo so do ño go zo vó",
    "west": "eth wes shy fle pre whe xe cy",
    "east": "да не ли ко ми зо ву ры",
}
# Names the operators use for output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row size count score kept words classes key shard slot group number length n_tokens "
    "notices label copies chance component_id _slice odd.name"
).split()


@cache
def vocabulary(lang: str) -> list[str]:
    """Build the vocabulary for ``lang``, using random syllables if it is not in ``SYLLABLES``."""
    rng = random.Random(lang)
    pool = list(map("".join, product("bdfgjklmnprstvz", "aeiouyäö", "bdglmnrst")))
    syllables = SYLLABLES[lang].split() if lang in SYLLABLES else rng.sample(pool, 8)
    return syllables + [
        "".join(rng.choices(syllables, k=rng.randint(3, 5))) for _ in range(3000)
    ]


def make_prose(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate random sentences in which a few short words occur frequently."""
    rng, vocab = random.Random(seed), vocabulary(lang)
    sampled = [
        rng.choice(vocab[:8] if rng.random() < 0.4 else vocab) for _ in range(num_words)
    ]
    sentences = (
        " ".join(sampled[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_cjk_text(seed: int, num_chars: int, punctuation: str = "、。「」\n") -> str:
    """Generate random Kana and Han text without spaces."""
    letters = [*map(chr, range(0x3041, 0x3094))] * 20 + [
        *map(chr, range(0x4E00, 0x5600))
    ]
    return "".join(
        random.Random(seed).choices(letters + [*punctuation] * 60, k=num_chars)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(["", f"new{rng.random()}", f"{tokens[index]} more"])
    return " ".join(tokens)


def form_letter(seed: int, fields: int = 14, choices: int = 3) -> str:
    """Generate templated text in which every eighth word is one of ``choices`` variants."""
    rng = random.Random(seed)
    tokens = make_prose(0, 8 * fields + 4).split()
    for index in range(4, 8 * fields, 8):
        tokens[index] += str(rng.randrange(choices))
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and huge texts, and duplicate rows and ids."""
    return [
        (1, None, "north", "a"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "north", "a"),
        (4, "12 + 30 = 42", "north", ""),
        *[(5, make_prose(5, 80), "north", "a")] * 2,
        (6, make_prose(6, 70, "south"), "south", None),
        (6, make_prose(7, 90, "south"), None, "b"),
        (None, make_prose(5, 80), "north", "b"),
        (-(2**62), "One\xa0word \U0001f600 <|endoftext|>  it's\n\n\x00", "north", "b"),
        (2**62 + 1, make_prose(8, 40_000), "north", "a"),
        (9, "x" * 30_000, "north", "a"),
    ]


def make_documents_df(spark, data, partitions: int = 3):
    """Create a documents DataFrame from rows, filling missing trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in data], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def run_reference_sql(folder, name: str) -> list[tuple]:
    """Run the named reference query in DuckDB on a folder's documents and return sorted rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return sorted(connection.sql(get_reference_sql(name)).fetchall())


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None) -> list[int]:
    """Return reference token ids by encoding the whole text in a single ``tokenizers`` call."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@cache
def _tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
