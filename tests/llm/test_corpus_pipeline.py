"""Each stage of the corpus pipeline on small made-up documents, and all of them in a row."""

import pytest

import corpus_pipeline as C
from starpost.llm.queries import document_secrets
from starpost.llm.secret_scan import LEDGER_SETTING
from tests.llm.test_corpus_operators import prose

# Column names that the operators use themselves, to show that they come back unharmed.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _blob string, _secrets string, kept string"
ITEM = "The 3 herons of Lake Orla ate 14 silver fish before the keeper had counted them all twice that morning"
# An invented credential.
KEY = "token=abcdefgh12345"


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i}" if i else None, len(t or ""), "b", "s", "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-99 are plain; 3 is an invented insult's target, 100 copies 5, 101 leaks the item, 102 holds a key."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(i, 80) + (" grobnik snarfel" if i % 10 == 3 else "")) for i in range(100)]
    texts += [(100, texts[5][1] + " end"), (101, f"{prose(101, 40)} {ITEM} {prose(102, 40)}"), (102, f"{prose(103, 60)} {KEY}")]
    texts += [(103, None), (104, ""), (None, prose(105, 50)), (106, prose(106, 30_000)), (107, "x" * 200_000)]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    marks = [(i, int(i % 10 == 3)) for i in range(80)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ALL = {*range(103), 103, 104, None, 106, 107}


@pytest.mark.parametrize("stage, dropped", [
    (C.drop_toxic, set(range(3, 100, 10))), (C.drop_near_duplicates, {100}), (C.drop_benchmark_leaks, {101}),
    (C.redact_secrets, set())])
def test_a_stage_drops_what_it_should_and_changes_no_other_column(spark, folder, stage, dropped):
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = stage(spark, before, folder)
    assert after.schema == before.schema
    kept, held = ({r.doc_id: r for r in t.collect()} for t in (after, before))
    assert set(kept) == ALL - dropped
    changed = {i for i in kept if kept[i] != held[i]}
    assert changed == ({102} if stage is C.redact_secrets else set())
    if changed:
        assert kept[102].text == held[102].text.replace(KEY, "[secret]") and kept[102].n_chars == len(kept[102].text)
    assert stage(spark, before.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, folder):
    packed = C.run(spark, folder).groupBy("doc_id").sum("n_words").collect()
    words = {r.doc_id: r[1] for r in packed if r[1]}
    assert set(words) == ALL - set(range(3, 100, 10)) - {100, 101, 103, 104}
    assert words[106] == 30_000 and words[107] == 1


def test_a_named_ledger_spares_the_second_scan(spark, folder, tmp_path):
    ledger = str(tmp_path / "ledger")
    spark.conf.set(LEDGER_SETTING, ledger)
    try:
        first = sorted(document_secrets(spark, folder).collect(), key=str)
        scanned = spark.read.parquet(ledger).count()
        assert sorted(document_secrets(spark, folder).collect(), key=str) == first
        assert spark.read.parquet(ledger).count() == scanned > 0
    finally:
        spark.conf.unset(LEDGER_SETTING)
