"""End-to-end tests for every corpus job and the pipeline, on sample and empty tables."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from hashlib import sha256
from html import unescape
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sectorflow.llm import jobs
from sectorflow.llm.__main__ import main
from sectorflow.llm.statements import SPELLING_VARIANTS_SQL
from sectorflow.sources.scratch import materialize
from tests.compare import assert_same_rows, run_query
from tests.llm import plain
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns

JOBS = [corpus_pipeline.run, *jobs.JOBS]


def run_all_jobs(spark, data_dir):
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in JOBS
        }


def get_job_rows(futures, job, *columns):
    table = futures[job].result()
    return [
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    ]


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_all_jobs(spark, sample_dir)


@pytest.fixture(scope="module")
def on_nothing(spark, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            empty_dir / f"{name}.parquet",
        )
    return run_all_jobs(spark, str(empty_dir))


@pytest.fixture(scope="module")
def sample(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_same_schema(on_nothing, on_sample, job):
    empty = on_nothing[job].result()
    populated = on_sample[job].result()
    assert len(populated) and not len(empty)
    assert (empty.column_names, empty.schema.types) == (
        populated.column_names,
        populated.schema.types,
    )


def test_language_id_is_accurate_on_held_out_documents(on_sample, sample):
    held_out = (
        on_sample[jobs.document_languages]
        .result()
        .to_pandas()
        .merge(sample("documents"))
        .query("held_out")
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97


def test_standard_policy_agrees_with_quality_labels(on_sample, sample):
    labelled = (
        on_sample[jobs.quality_ledger]
        .result()
        .to_pandas()
        .merge(sample("labels"))
        .query("not base_failed")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_near_duplicate_groups_match_brute_force(on_sample, sample):
    sets = {
        doc.doc_id: set(map(hash, plain.build_shingles(doc.text, 3)))
        for doc in sample("documents").itertuples()
    }
    expected = [
        group[:3]
        for group in plain.groups(sets, plain.find_similar_pairs(sets, Fraction(9, 10)))
    ]
    assert_same_rows(get_job_rows(on_sample, jobs.near_duplicate_groups), expected)


def test_line_deduplication_matches_reference(on_sample, sample):
    expected = plain.deduplicate_lines(
        [(doc.doc_id, doc.text) for doc in sample("documents").itertuples()]
    )
    assert_same_rows(
        get_job_rows(
            on_sample, jobs.documents_without_repeats, "doc_id", "text", "removed_lines"
        ),
        expected,
    )


def test_page_texts_match_article_element_blocks(on_sample, sample):
    expected = []
    for page in sample("pages").itertuples():
        article = re.sub(
            "<br>", " ", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (
            unescape(re.sub("<[^<>]*>", "", block)).split()
            for block in re.split("</?(?:p|h.|li)>", article)
        )
        expected.append(
            (page.page_id, "\n\n".join(map(" ".join, filter(None, blocks))))
        )
    assert_same_rows(
        get_job_rows(on_sample, jobs.page_texts, "page_id", "text"), expected
    )


def test_quality_ledger_matches_reference_metrics_and_base_rules(on_sample, sample):
    metrics = [
        (doc.doc_id, *plain.compute_quality_metrics(doc.text))
        for doc in sample("documents").itertuples()
    ]
    actual = get_job_rows(on_sample, jobs.quality_ledger)
    assert_same_rows(
        [row[:7] for row in actual],
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in metrics],
    )
    assert not any(row[6] and row[7] for row in actual)


def test_token_shards_match_tokenizer_output(on_sample, sample):
    expected, offset = [], 0
    for doc in sample("documents").sort_values("doc_id").itertuples():
        ids = plain.encode_text("word_bpe_49k.json", doc.text, end_id=1)
        expected.append(
            (doc.doc_id, offset, len(ids), crc32(plain.token_ids_to_bytes(ids)))
        )
        offset += len(ids)
    assert_same_rows(get_job_rows(on_sample, jobs.token_shards), expected)


def test_every_hundredth_embedding_gets_ten_neighbours_with_exact_distances(
    on_sample, sample
):
    vectors = {row.vec_id: row.embedding for row in sample("embeddings").itertuples()}
    actual = sorted(
        get_job_rows(
            on_sample, jobs.embedding_neighbours, "query_id", "rank", "vec_id", "score"
        )
    )
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(
            plain.find_nearest_neighbours(vectors, query_id, len(vectors)), 1
        )
    }
    ranks, scores = zip(
        *(ground_truth[query_id, vec_id] for query_id, _, vec_id, _ in actual)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-12)
    assert sum(rank <= 10 for rank in ranks) >= 0.9 * len(actual)


def test_url_verdicts_match_reference_viterbi_and_naive_bayes(on_sample, sample):
    actual = get_job_rows(
        on_sample,
        jobs.url_verdicts,
        "host",
        "path",
        "rule",
        "verdict",
        "words",
        "block_probability",
    )
    expected = plain.score_urls({row[:2] for row in actual}, sample("pages").html)
    for host, path, rule, verdict, words, probability in actual:
        assert (words, probability) == (
            expected[host, path][0],
            pytest.approx(expected[host, path][1], abs=1e-4),
        )
        assert rule or verdict == ("block" if probability > 0.5 else "allow")


def test_pipeline_resumes_after_last_completed_stage_and_needs_no_labels(
    spark, data_dir, out_dir, monkeypatch
):
    documents(spark, [(1, "no label"), (2, "1 2 3")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[0], ("last", lambda *_: 1 / 0)],
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("language_id", None), ("last", lambda _, docs, __: docs)],
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, data_dir, out_dir).collect()
    ] == [1]


def test_alignment_scores_match_reference(on_sample, sample):
    scores = plain.compute_alignment_scores(
        [(doc.doc_id, doc.text) for doc in sample("documents").itertuples()]
    )
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest()) for row in scores
    ]
    assert_same_rows(get_job_rows(on_sample, jobs.alignment_scores), expected)


def test_spelling_variants_match_sql(on_sample, sample_dir):
    assert_same_rows(
        get_job_rows(on_sample, jobs.spelling_variants),
        run_query(sample_dir, SPELLING_VARIANTS_SQL)[1],
    )


def test_cli_runs_job_with_options(on_sample, sample_dir, tmp_path, out_dir):
    assert (
        main(
            [
                "quality_ledger",
                sample_dir,
                "--out-dir",
                str(out_dir),
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    saved = pq.read_table(tmp_path / "saved")
    expected = on_sample[jobs.quality_ledger].result()
    assert saved.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    assert (out_dir / "quality_ledger").is_dir()


def test_each_pipeline_stage_removes_expected_documents(spark):
    rng = Random(1)
    clean = [
        (
            i,
            f"{prose(rng, 40, lang)}\n{prose(rng, 140, lang)}",
            lang,
            "small" if i % 10 == 0 else "large",
        )
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    non_alphabetic = [(100, None), (101, ""), (102, "1 2 3"), (None, None)]
    clean[3] = (3, "\n".join(prose(rng, 6) for _ in range(30)), *clean[3][2:])
    exact_dup = (103, clean[1][1])
    partial_dup = (104, f"{prose(rng, 60)}\n{clean[3][1]}", None, "large")
    near_dup = (105, clean[2][1].replace("\n", " ") + " да")
    docs = documents(
        spark, [*clean, clean[4], *non_alphabetic, exact_dup, partial_dup, near_dup]
    )
    docs = with_conflicting_columns(
        docs, "score", "removed_lines", "component_id", "epoch", "lap"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = docs.toArrow().to_pandas()
    id_counts = {name: Counter(pdf.doc_id) for name, pdf in outputs.items()}
    assert id_counts["language_id"] == Counter([*range(60), 4, 103, 104, 105])
    assert id_counts["line_dedup"] == Counter([*range(60), 4, 104, 105])
    deduped_doc = outputs["line_dedup"].query("doc_id == 104").iloc[0]
    _, (_, expected_text, n_removed) = plain.deduplicate_lines(
        [clean[3][:2], partial_dup[:2]]
    )
    assert n_removed > 20 and (deduped_doc.text, deduped_doc.n_chars) == (
        expected_text,
        len(expected_text),
    )
    assert id_counts["near_duplicates"] == Counter([*range(60), 104])
    assert 0.3 < (outputs["source_mixing"].source == "small").mean() < 0.45
    first_chunks = outputs["packing"].query("start == 0")
    assert (
        Counter(first_chunks.doc_id) == id_counts["source_mixing"]
        and not first_chunks.duplicated(["doc_id", "lap"]).any()
    )
