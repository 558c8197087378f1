"""Synthetic documents and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names the operators use internally, included in test inputs to detect name collisions.
CLASHING_COLUMNS = """row doc_key text_key _key _word _bits count size rank position spans lines node label score
    start end text_sha256 kept n_bytes item offset copies""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words in which no word 5-gram is likely to repeat."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ké lo mü na pe ri so tu va".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_word(text: str, index: int, replacement: str) -> str:
    """Return the text with the word at `index` replaced."""
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null, empty, short and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "?!"),
        (9005, "One"),
        (9006, "ÉCOLE école école 😀 中文 \x00 end"),
        (9007, "\n".join(generate_text(900 + line, 400) for line in range(400))),
        (None, generate_text(9008, 70)),
        (None, None),
        (9010, generate_text(9010, 70)),
        (9010, generate_text(9010, 70)),
        (9011, generate_text(9011, 70)),
        (9011, generate_text(9012, 70)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to detect name collisions."""
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_ids_and_texts(df: DataFrame) -> list[Document]:
    """Collect sorted (doc_id, text) pairs, asserting that the passthrough columns are unchanged."""
    assert df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    rows = df.collect()
    assert all(list(row[2:]) == CLASHING_COLUMNS for row in rows)
    return sorted((row[:2] for row in rows), key=repr)


def read_table_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase tokens of letters, combining accents and digits."""
    return re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
