"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but the last
preserve their input columns, so a stage can be skipped or run on its own. Handling of nulls and duplicate rows is
documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sectorflow.llm.columns import PassthroughColumns
from sectorflow.llm.jaccard import drop_near_duplicates
from sectorflow.llm.jobs import TRAINING_TOKENIZER, pack_for_training, read_documents
from sectorflow.llm.language import fit_language_model, keep_identified
from sectorflow.llm.line_chunks import remove_repeated_chunks
from sectorflow.llm.mixing import Mixture, count_model_tokens
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import SnapshotTable, publish
from sectorflow.sources.tables import get_table_fingerprint


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language learned from the labelled ones. Drop null, letterless and ambiguous texts."""
    return keep_identified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines and recompute ``n_chars``. Drop documents that the removal leaves blank."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    cleaned_df = remove_repeated_chunks(passthrough.rows).filter(
        r"removed_lines = 0 OR text RLIKE r'\S'"
    )
    return passthrough.restore(
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, preserving the token count. Upsampling duplicates rows."""
    return Mixture(
        docs, tokens=count_model_tokens(spark, tokenizer_file(TRAINING_TOKENIZER))
    ).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences. Each copy of a document gets its own pass over the curve to keep copies apart."""
    copy_index_sql = (
        "row_number() OVER (PARTITION BY doc_id, xxhash64(text) ORDER BY doc_id) - 1"
    )
    return pack_for_training(docs, copy_index_sql)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet and read by the next stage.

    If ``out_dir`` is set, outputs are checkpointed there, in a subdirectory keyed by the input's fingerprint. An
    interrupted run then resumes after its last completed stage.
    """
    checkpoint_dir = (
        out_dir and f"{out_dir}/{get_table_fingerprint(spark, sf_dir, 'documents')}"
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not checkpoint_dir:
            docs = materialize(stage(spark, docs, sf_dir))
        elif SnapshotTable(spark, f"{checkpoint_dir}/{name}", docs.schema).versions():
            docs = SnapshotTable(spark, f"{checkpoint_dir}/{name}").read()
        else:
            docs = publish(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs
