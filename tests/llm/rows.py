"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "first",
    "draw",
    "before",
    "stretch",
    "spans",
    "found",
    "position",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS ",
    "it's  they'll\n\n  I'M 'quoted' don't\t\ttabs \n x",
    "no\xa0break \u2003 wide\u3000 space\xa0 x \x85 next\x1c \x1f end \u2028",
    "çà ßtraße É İstanbul e\u0301 Привет мир 日本語のテキスト हिन्दी 😀👍🏽 ٣٤٥ ½",
    "1234567890 3.14 $$$ <|endoftext|> a\x00b\x00",
    "a" * 3000,
    "ab" * 700 + " " * 900 + "=" * 500,
]


def generate_text(seed: int, num_words: int, alphabet: str = "aeioustnrl") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples of leading column values. Omitted columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate, null and 64-bit ids."""
    return [
        *((index, text, None, None) for index, text in enumerate(EDGE_CASE_TEXTS)),
        (100, generate_text(1, 40_000), "xx", "web"),
        (101, generate_text(2, 80), "xx", "web"),
        (101, generate_text(2, 80), "xx", "web"),
        (102, generate_text(3, 80), "xx", "books"),
        (102, generate_text(4, 80), None, "books"),
        (None, generate_text(5, 80), "xx", None),
        (None, generate_text(6, 80), "xx", "web"),
        (None, None, None, None),
        (-7, generate_text(7, 80), "xx", ""),
        (2**62, generate_text(7, 80), "xx", "web"),
    ]


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_tables(folder: str, **tables: pa.Table) -> str:
    Path(folder).mkdir(parents=True)
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def read_rows(folder: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
