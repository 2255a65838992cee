"""Jobs that run the corpus operators on the tables in a data directory, using our training settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.functions.expressions import named_exprs
from sectorflow.llm import quality, spelling, warc
from sectorflow.llm.alignment import PairIndex
from sectorflow.llm.archive import ContentArchive
from sectorflow.llm.jaccard import JaccardJoin
from sectorflow.llm.language import fit_language_model, identify_languages
from sectorflow.llm.line_chunks import remove_repeated_chunks
from sectorflow.llm.mixing import Mixture, count_model_tokens
from sectorflow.llm.neighbours import nearest_neighbours
from sectorflow.llm.packing import pack_along_curve
from sectorflow.llm.templates import extract_main_text
from sectorflow.llm.token_shards import TokenStore
from sectorflow.llm.tokenizer_pair import BroadcastTokenizerPair
from sectorflow.llm.tokenizing import tokenizer_file
from sectorflow.llm.url_filter import Rule, count_words, classify_urls
from sectorflow.sources.scratch import resolve_output_dir
from sectorflow.sources.store import publish
from sectorflow.sources.tables import table_path

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TRAINING_TOKENIZER = "byte_bpe_50k.json"
# Hold out a quarter of the documents from training so the language model can be evaluated on them.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using host and path rules, falling back to the words in its host and path."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return classify_urls(pages, count_words(pages), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the boilerplate from its host's template."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages"))).select(
        "*", *named_exprs(n_chars="bigint(length(text))")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not ``held_out``."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", *named_exprs(held_out=HOLDOUT_CONDITION)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and failed rules to ``quality_ledger``, and apply the standard policy."""
    path = f"{resolve_output_dir(spark, out_dir)}/quality_ledger"
    evaluated = quality.apply_policy(
        publish(quality.build_ledger(read_documents(spark, data_dir)), path)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = named_exprs(base_failed=f"NOT {quality.BASE_POLICY.keeps()}")
    return evaluated.select(
        *leading_cols,
        *base_failed,
        "kept",
        *evaluated.drop(*leading_cols, "kept").columns,
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that already occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir), width=3, threshold=0.9).groups()


def source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Resample the corpus to a mixture of the same size with more balanced sources, with one row per document read.

    Proportions and budgets are measured in training tokens, since tokens per word vary between languages.
    """
    token_count = count_model_tokens(
        spark, tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    )
    schedule = Mixture(read_documents(spark, data_dir), tokens=token_count).schedule()
    return schedule.select(
        "doc_id", "source", "epoch", "block", "source_weight", "progress"
    )


def pack_for_training(
    docs: DataFrame, lap: str = "0", tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1024 byte-level tokens and return each piece with its ``ids`` and checksum."""
    pieces = pack_along_curve(
        docs, tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir), end_id=0, lap=lap
    )
    checksum = named_exprs(ids_crc32="crc32(ids)")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "lap",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_for_training(
        read_documents(spark, data_dir), tokenizer_dir=tokenizer_dir
    ).drop("lap", "ids")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to the ``tokens`` store, and read back each document's offset and checksum."""
    store = TokenStore(spark, f"{resolve_output_dir(spark, out_dir)}/tokens")
    store.write(
        read_documents(spark, data_dir),
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", *named_exprs(ids_crc32="crc32(ids)")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter(f"vec_id % {query_every} = 0"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revisit_from: int = 0,
) -> DataFrame:
    """Write a WARC record for each page to ``archive``, then rebuild the records from it and list their captures.

    Among pages with identical ``html`` of at least ``revisit_from`` bytes, the last is a response record and the others
    are revisit records that refer to it.
    """
    archive = ContentArchive(spark, f"{resolve_output_dir(spark, out_dir)}/archive")
    archive.add(
        warc.build_response_records(spark.read.parquet(table_path(data_dir, "pages"))),
        revisit_from,
    )
    return warc.list_captures(archive.records())


def import_warc(spark: SparkSession, warc_dir: str, out_dir: str) -> DataFrame:
    """Add the WARC files under ``warc_dir`` to ``archive``; count records and digest mismatches per archived file."""
    archive = ContentArchive(spark, f"{out_dir}/archive")
    archive.add(warc.read_files(spark, warc_dir))
    counts = named_exprs(
        records="count(1)", false_digests="count_if(NOT digest_agrees)"
    )
    return archive.heads.read().groupBy("source").agg(*counts)


def export_warc(spark: SparkSession, out_dir: str, warc_dir: str) -> DataFrame:
    """Export all records in ``archive`` as compressed WARC files, and return the list of files."""
    return warc.write_files(
        ContentArchive(spark, f"{out_dir}/archive").records(), warc_dir
    )


def _build_pair_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> PairIndex:
    tokenizer_files = (
        tokenizer_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    digest_sql = "if(groups = '', '', sha2(groups, 256))"
    return PairIndex(
        read_documents(spark, data_dir),
        BroadcastTokenizerPair(spark, *tokenizer_files),
        groups_as=digest_sql,
    )


def alignment_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and score how common the pairs are."""
    return (
        _build_pair_index(spark, data_dir, tokenizer_dir)
        .scores()
        .withColumnRenamed("groups", "groups_sha256")
    )


def linked_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the occurrences and documents in which each byte-level token overlaps each SentencePiece token."""
    return _build_pair_index(spark, data_dir, tokenizer_dir).pairs()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the documents to the more frequent spelling that it is a variant of."""
    return spelling.group_variants(
        spelling.build_vocabulary(
            spelling.extract_words(read_documents(spark, data_dir))
        )
    )


JOBS = (
    url_verdicts,
    page_texts,
    document_languages,
    quality_ledger,
    documents_without_repeats,
    near_duplicate_groups,
    source_mixture,
    packed_pieces,
    token_shards,
    embedding_neighbours,
    archived_pages,
    alignment_scores,
    linked_tokens,
    spelling_variants,
)
