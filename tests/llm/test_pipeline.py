"""The whole corpus preparation on a small table that the test builds."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from furlong.llm import bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(12)
    say = lambda n: " ".join("".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8))) for _ in range(n))
    good = [say(rng.randint(60, 120)) for _ in range(400)]
    bad = [[lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | ")][i % 2](say(60)) for i in range(400)]
    item = say(30)
    texts = dict(enumerate(good)) | {1000 + i: t for i, t in enumerate(bad)}
    texts |= {2000: good[0], 2001: good[1] + " more", 2002: f"{say(40)} {item} {say(40)}", 2003: None}
    texts |= {2004: good[2]}

    def write(path, rows):
        spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame([(i, int(i < 1000), 0) for i in texts if i < 2000], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
        return str(path)

    return texts, write(tmp_path / "full", texts.items()), write(tmp_path / "empty", [])


def test_each_stage_takes_out_what_it_finds(spark, folder):
    texts, full, empty = folder
    left, docs = {}, spark.read.parquet(f"{full}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        last, docs = docs, corpus_pipeline.keep(stage(spark, docs, full), "stage")
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == last.columns
    good, different, distinct, unseen, encoded = left.values()
    assert len([i for i in good if 1000 <= i < 2000]) < 20 and len([i for i in good if i < 1000]) > 380
    assert good - different == {0, 2} & good and {2000, 2004} <= different
    assert different - distinct == {2001} and distinct - unseen == {2002} and encoded == unseen
    rows = corpus_pipeline.run(spark, full).collect()
    assert {r["doc_id"] for r in rows} == encoded
    library = Tokenizer.from_file(bpe.tokenizer_path())
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_a_table_without_documents_gives_none(spark, folder):
    assert corpus_pipeline.run(spark, folder[2]).count() == 0
