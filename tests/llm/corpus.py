"""Synthetic test documents and pure-Python reference implementations for the operator tests."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# Names of the operators' intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key node size group hash id keep kept cell tokens topic n_words n_tokens label language "
    "findings licenses sections probability decoded _key0 _lane0 _RECORD0 _text0 a.b"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate ids and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "Ünï 😀 a\x00b \x1c\xa0  İK"),
        (9005, generate_text(120_000, 9005)),
        (9006, "x" * 200_000),
        (None, generate_text(60, 9007)),
        (None, None),
        (9008, generate_text(60, 9008)),
        (9008, generate_text(60, 9008)),
        (9008, generate_text(60, 9009)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from rows, filling omitted trailing columns with null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_other_columns_unchanged(df: DataFrame, *output_cols: str) -> None:
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    assert len(set(df.columns)) == len(df.columns)
    assert set(df.select(*(f"`{name}`" for name in passthrough_cols)).first()) == {
        "mine"
    }


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    data = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*(data[name] for name in columns)))


def row_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    groups = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            for row in merged:
                groups[row] = merged
    return [
        min((ids[r] for r in group if ids[r] is not None), default=None)
        for group in groups
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
