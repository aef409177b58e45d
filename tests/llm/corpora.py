"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import SCHEMAS, WORD_PATTERN
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\0b \u00a0 ß İ 漢字 🙂\u2028end",
    "\n\nx\n\nx\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count key size start length spans kept chosen home node rank word rule best number checksum "
    "item_id component_id n_words token_ids class_counts _lane _block a.b"
).split()


def generate_prose(num_words: int, seed: int = 0) -> str:
    """Generate sentences from English stop words and random pseudowords."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that it for".split()
    syllables = "ba ce di fo gu la mé ni".split()
    words = []
    for _ in range(num_words):
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.4 else pseudoword
        word = word.title() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [12, 1, 1])[0])
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def apply_word_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Randomly replace, delete or insert up to `num_edits` words in `text`."""
    words = tokenize_words(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, split across three partitions."""
    rows = (
        (n, text, lang, "web", text and len(text) or 0) for n, text in enumerate(texts)
    )
    return make_df(spark, SCHEMAS["documents"], rows).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_columns = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.withColumns({name: F.lit(name) for name in new_columns})


def with_dirty_data(df: DataFrame) -> DataFrame:
    """Duplicate every row, then add rows with null IDs or values and conflicting columns."""
    null_ids = df.withColumn("doc_id", F.lit(None).cast("bigint"))
    null_values = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in df.dtypes[1:]}
    )
    return with_conflicting_columns(
        df.union(df).union(null_ids).union(null_values)
    ).coalesce(3)
