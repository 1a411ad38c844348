"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "the on re ing er st an wh tion ly".split(),
    "bb": "sch ein keit ung ü ge pf tz lich ber".split(),
    "cc": "eau é que oi ment ç elle ier aux ou".split(),
    "dd": "ко ли на ра ще ус ты во ми жд".split(),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   three  spaces   ",
    "\n\n",
    "line\r\nbreaks\rand\ttabs \n indented\x0b\x0c",
    "don't they'll I'm 'S",
    "1234567 3.14 ².",
    "<s> <|endoftext|> </s> <unk> <0x0A>",
    "already ▁marked▁▁ spaces",
    "nul\x00 and controls \x1c\x1f\x85",
    "no-break\u00a0space \u2028 \u3000 \ufeff",
    "Σοφία İstanbul ß 日本語のテキスト 한국어 العربية",
    "👩\u200d👩\u200d👧 emoji \U0010fffd e\u0301",
    "a" * 3_001,
    " " * 100 + "x",
    "=-" * 500,
]

# Output and intermediate column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "row value lines cuts document position size draw stretch start end id digest identity node root shard vector "
    "cell rank score n_tokens token_ids decoded languages lang_pred target taken positions weights features found"
).split() + ["odd.name", "N_Lines"]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``lang`` and ``source``. Omitted trailing values are null."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def find_changed_columns(result_df: DataFrame) -> set[str]:
    """Return the conflicting columns that an operator overwrote or dropped."""
    row = result_df.first().asDict()
    return {name for name in CONFLICTING_COLUMNS if row.get(name) != "mine"}


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return {
        row[key]: row[column] for row in df.select(key, column).toArrow().to_pylist()
    }
