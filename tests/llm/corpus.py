"""Test data builders for the corpus operators. All texts, hosts and languages are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "ka ki ko tu sk rn yl hj".split(),
    "south": "ma me ño la ri os ía be".split(),
    "east": "да не ко ри ст вы ж ое".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords \n",
    "It's they'll O'Clock 'quoted' x's's 1,234.5 a.b,c!d e--f",
    "a  b   c\n\nd \n e\r\nf\u00a0 g \u00a0h\u2003\ni\u3000 j\x85\nk\x1c l\u2028 m",
    "ΟΔΟΣ. İstanbul ǅ e\u0301. \u0301 straße à la 日本語のテキスト 😀😀 👩‍👩‍👧",
    "before<|endoftext|>after <|startoftext|> <|endoftext|>\n<|endof text|>",
    "\x00 nul \x7f",
    "x" * 3000,
]


def prose(rng: Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [prose(rng, 1)][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    batch = pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))
    return spark.createDataFrame(pa.table(batch), schema).repartition(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    return table(spark, DOCUMENTS_SCHEMA, padded_rows, partitions)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "odd. name")})
