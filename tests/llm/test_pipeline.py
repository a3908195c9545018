import pytest
from pyspark.sql import functions as F

from airtrail.llm.decontamination import find_contamination
from airtrail.llm.documents import distinct_documents
from airtrail.llm.fingerprints import fingerprint_documents
from airtrail.llm.jaccard import similar_groups
from airtrail.llm.repeats import remove_repeats
from airtrail.llm.tokenfiles import round_trip
from corpus_pipeline import STAGES, keep_languages, run


def test_every_stage_keeps_the_columns_and_clean_documents(spark, docs, sf0001, texts):
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 200 in ids and not ids & {201, 202, 203, 500, 501, 512}
    assert {i for i, t in texts.items() if i < 120 and len((t or "").split()) > 5} <= ids


def test_run_packs_a_whole_table(spark, sf0001):
    assert run(spark, sf0001).where("length > 0").count() > 100


def test_lettered_documents_stay_if_none_states_a_language(spark, docs, sf0001, texts):
    kept = keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), sf0001)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in texts.items() if any(c.isalpha() for c in t or "")}


@pytest.mark.parametrize("n", [40, 150, 500])
def test_documents_in_another_language_than_stated_go(spark, sf0001, n):
    # Made-up texts: document 900 is German but labelled English, 901 states no language, and 902 is the only one of its language.
    says = {"en": "the house and the garden were old when we came there", "de": "das haus und der garten waren alt als wir dorthin kamen"}
    rows = [(i, f"{says[lang]} {i}. " * 5, lang) for i in range(n) for lang in [("en", "de")[i % 2]]]
    rows += [(900, f"{says['de']} 900. " * 5, "en"), (901, f"{says['de']} 901. " * 5, None), (902, "la maison et le jardin", "fr")]
    kept = keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), sf0001)
    assert {r["doc_id"] for r in kept.collect()} == {*range(n), 901, 902}


@pytest.fixture(scope="module")
def repeated(spark, docs):
    """Made-up faults: every row three times, a text twice without an id, and two texts with one id."""
    more = [(None, "no id here", "en"), (None, "no id here", "en"), (None, None, "en"), (900, "one text", "en"), (900, "another text", "en")]
    return docs.union(docs).union(docs).unionByName(spark.createDataFrame(more, "doc_id long, text string, lang string"), allowMissingColumns=True)


def test_repeated_rows_become_one_and_every_text_gets_an_id(docs, repeated, texts):
    found = distinct_documents(repeated)
    rows = found.collect()
    ids = {r["doc_id"]: r["text"] for r in rows}
    assert found.columns == docs.columns and len(rows) == len(ids) == len(texts) + 4
    assert {i: ids[i] for i in texts} == texts and ids[900] in ("one text", "another text")
    given = [t for i, t in ids.items() if i >= 1 << 62]
    assert len(given) == 3 and {*given, ids[900]} == {"no id here", None, "one text", "another text"}


@pytest.mark.parametrize("operator", [fingerprint_documents, similar_groups, remove_repeats, round_trip])
def test_operators_return_each_document_once(repeated, operator, texts):
    ids = [r["doc_id"] for r in operator(repeated).select("doc_id").collect()]
    assert len(ids) == len(set(ids)) == len(texts) + 4 and None not in ids


def test_contamination_counts_repeated_rows_once(spark, docs, repeated, texts):
    benchmark = spark.createDataFrame([(1, texts[400])], "item_id long, text string")
    once, found = ({r["doc_id"]: r for r in find_contamination(x, benchmark).collect()} for x in (docs, repeated))
    assert {i: found[i] for i in texts} == once and len(found) == len(texts) + 4


def test_stages_pass_repeated_rows_once(spark, repeated, sf0001):
    kept = repeated
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, sf0001)
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None not in ids and 200 in ids
