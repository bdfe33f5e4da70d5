"""The corpus jobs and the pipeline over small data folders: odd rows, clashing columns, empty tables."""

import json
import tempfile
import zlib

import pytest

import corpus_pipeline
from sensorium.llm import jobs

# Made-up texts: two languages, copies, near copies, a benchmark passage, odd rows.
ENGLISH = "the ship left the harbour in the morning and the crew looked for the lighthouse on the northern shore until the fog came down over the water"
GERMAN = "das schiff verließ am morgen den hafen und die leute suchten nach dem leuchtturm an der küste bis der nebel über das wasser kam"
COPIED = " ".join(reversed(ENGLISH.split()))
PASSAGE = "which of the seven bridges over the old canal was built by the guild of the weavers after the great flood"


def texts():
    found = [(f"{ENGLISH} {i} {ENGLISH[i:]}", "en") for i in range(12)] + [(f"{GERMAN} {i} {GERMAN[i:]}", "de") for i in range(12)]
    found += [(COPIED, "en")] * 3 + [(f"{GERMAN} {PASSAGE} {GERMAN}", "de"), (None, None), ("", "en"), ("123 !", None), ("ship " * 20_000, "en")]
    return found


@pytest.fixture(scope="module")
def folders(spark):
    full, empty = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    documents = spark.createDataFrame(
        [(i, text, lang, "web", len(text or ""), "x", i, i) for i, (text, lang) in enumerate(texts())],
        "doc_id long, text string, lang string, source string, n_chars long, digest string, component_id long, position long",
    )
    tables = {
        "documents": documents,
        "benchmark": spark.createDataFrame([(1, PASSAGE), (2, "the"), (3, None)], "item_id long, text string"),
        "pages": spark.createDataFrame([(1, "https://shop.example.org/en/1", "<p>ship"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_folds_and_law(spark, folders):
    languages = jobs.document_languages(spark, folders[0]).collect()
    assert {r.doc_id: r.held_out for r in languages} == {i: fold(i, 4) == 2 for i in range(len(texts()))}
    right = [r.lang_pred == texts()[r.doc_id][1] for r in languages if r.held_out and len(texts()[r.doc_id][0] or "") > 9]
    assert right and all(right)
    scores = jobs.text_probabilities(spark, folders[0]).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: fold(i, 10) == 0 for i in range(len(texts()))}
    shards = jobs.document_shards(spark, folders[0]).collect()
    assert {(r.law, r.grown_shard) for r in shards} == {("rows", None)} and len(shards) == len(texts())


def test_every_job_takes_empty_tables(spark, folders):
    for job in (
        jobs.benchmark_contamination,
        jobs.near_duplicate_groups,
        jobs.document_shards,
        jobs.url_verdicts,
        jobs.piece_encoding,
        jobs.document_languages,
        jobs.personal_data_spans,
        jobs.exact_copies,
        jobs.text_probabilities,
        jobs.token_file_index,
        jobs.secret_spans,
    ):
        assert job(spark, folders[1]).count() == 0, job.__name__


def test_pipeline_keeps_clean_documents_once(spark, folders):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folders[0]).collect()}
    rows = texts()
    copies = [i for i, (text, _) in enumerate(rows) if text == COPIED]
    assert len(kept.keys() & set(copies)) == 1
    dropped = {i for i, (text, _) in enumerate(rows) if not text or text == "123 !" or PASSAGE in text}
    assert not kept.keys() & dropped
    assert all(r.text == rows[i][0] for i, r in kept.items())
    assert len(json.dumps(kept[max(kept)].ids)) > 20_000  # the very long text, whole
    assert corpus_pipeline.run(spark, folders[1]).count() == 0
