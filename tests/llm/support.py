"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "north": ["th", "ing", "er", "st", "and", "wh", "ly", "ow", "ck", "ed"],
    "south": ["ci", "ón", "ll", "a", "que", "ña", "os", "do", "za", "ri"],
    "east": ["ко", "ни", "ст", "ра", "ль", "ов", "щи", "да", "ен", "ый"],
}

# Names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "row doc id digest size draw place runs score verdict numbers _block a.b".split()
)


def generate_text(seed, num_words=80, language="north"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, generate_text(1), "north", "a"),
        (1, generate_text(1), "north", "a"),
        (1, generate_text(2), None, "a"),
        (2, None, "north", None),
        (3, "", None, "b"),
        (4, " \t\r\n", "south", "b"),
        (5, generate_text(1), "north", None),
        (None, generate_text(1), "north", "a"),
        (None, generate_text(3, language="south"), "south", "é"),
        (None, None, None, None),
        (-7, generate_text(4, 30_000, "east"), "east", "b"),
        (2**62, "𝒳 \x00 😀" + "z" * 20_000, "north", "B"),
    ]


def document_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return spark.createDataFrame(document_table(rows)).repartition(3)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def assert_other_columns_kept(df, replaced=()):
    passthrough_columns = [
        f"`{name}`" for name in CLASHING_COLUMNS if name not in replaced
    ]
    assert {
        value for row in df.select(*passthrough_columns).collect() for value in row
    } == {"mine"}


def stored(data_dir, table_name):
    """Read a Parquet table from a data directory as a list of tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return [tuple(row.values()) for row in table.to_pylist()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
