"""The whole corpus pipeline over small tables.  All texts are made up."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCS), ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path, monkeypatch):
    """The filters keep every clean document; only the mixture may then use a large
    source less than in full, to reach the weights of the sources."""
    draw = random.Random(11)

    def said(n):
        return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))

    shared, item = said(60), said(30)
    texts = {i: said(80) + "." for i in range(40)}
    texts |= {50: texts[3], 51: texts[3], 60: f"{said(70)}. {shared}. {said(70)}.", 61: f"{said(70)}. {shared}. {said(70)}.",
              70: f"{said(20)} {item} {said(20)}", 80: None, 81: ""}
    texts |= {i: f"{said(30)}. you worthless filthy vermin. {said(30)}." for i in range(100, 140)}
    rows = [(i, t, "en", None if i == 5 else "web" if i % 3 else "books", len(t or "")) for i, t in texts.items()]
    labels = [(i, 1, int(i >= 100)) for i in texts if i < 40 or i >= 100]
    folder = write(spark, tmp_path, rows, labels, [("a", item), ("b", None)])
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    out = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"] and out.count() == len(kept)
    assert not [i for i in kept if i >= 100]
    assert len({3, 50, 51} & set(kept)) == 1 and 70 not in kept
    assert [shared in kept[i].text for i in (60, 61) if i in kept].count(True) <= 1
    assert {i: r.n_chars for i, r in kept.items()} == {i: None if r.text is None else len(r.text) for i, r in kept.items()}
    clean = set(range(40)) - {3}
    assert len(clean & set(kept)) == len(clean)
    assert {i: kept[i].text for i in clean} == {i: texts[i] for i in clean}
    mixed = corpus_pipeline.training_mixture(spark, out, folder).collect()
    assert all(r.text == kept[r.doc_id].text for r in mixed)
    assert {r.source for r in mixed} == {None, "web", "books"}
    words = sum(len((r.text or "").split()) for r in kept.values())
    assert abs(sum(r.tokens for r in mixed) - words) < 3 * max(len((r.text or "").split()) for r in kept.values())


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    out = corpus_pipeline.run(spark, write(spark, tmp_path, [], [], []))
    assert out.count() == 0 and out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
