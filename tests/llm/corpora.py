"""Small test corpora. All texts, including the junk text, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import literal_frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    *[None, "", " \t\n\x0b\x0c\r", "one", "One  two\n", "123 456 ?!", "\x00", "\xa0 "],
    *["İSTANBUL ΟΔΟΣ é ́ 😀 日本語 don't", "<|endoftext|> <|ENDOFTEXT|>", "x" * 5000],
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    *[
        "shard",
        "row",
        "key",
        "size",
        "words",
        "start",
        "document",
        "component",
        "host",
        "runs",
    ],
    *[
        "digest",
        "checksum",
        "count",
        "number",
        "identity",
        "dimensions",
        "features",
        "odd.name",
    ],
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate ``num_words`` words, each made of one to four random syllables."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add columns whose names could collide with internal ones."""
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    return with_conflicting_columns(
        literal_frame(spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA)
    )


def stored(data_dir: str, table: str, columns: str = "*") -> list[tuple]:
    """Read a Parquet table's rows, sorted by the first selected column."""
    return duckdb.sql(
        f"SELECT {columns} FROM '{data_dir}/{table}.parquet' ORDER BY 1"
    ).fetchall()
