"""The corpus pipeline on a small corpus whose every document has a known fate."""

import random

import corpus_pipeline


def test_each_stage_removes_or_changes_what_it_should(spark, tmp_path):
    # All texts, labels and addresses are made up for the test.
    rng = random.Random(7)
    vocabulary = ["w%s" % "".join(rng.choices("abcdefgh", k=4)) for _ in range(40)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = [text(80) for _ in range(400)]
    junk = [" ".join(w + "%%%" for w in text(80).split()) for _ in range(100)]
    item, long_text = text(30), text(300)
    others = [None, "", "too short", clean[3], clean[4] + " wend", f"{text(60)} {item} {text(60)}", f"{text(40)} ann@example.org {text(40)}", long_text, long_text.upper()]
    docs = list(enumerate(clean + junk + others))
    table = lambda rows, columns, name: spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    table([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    table([(i, int(i < 400), 0) for i in range(0, 500, 2)], "doc_id long, quality int, toxic int", "labels")
    table([(1, item), (2, None)], "item_id long, text string", "benchmark")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    mail, whole = 506, 507
    # Gone are junk, short and missing texts (500 to 502), two near copies, the benchmark item's document and a copy in capitals.
    assert set(rows) == {*range(400), mail, whole}
    assert all(rows[i].text == docs[i][1] for i in {*range(400), whole})
    before, after = docs[mail][1].split(), rows[mail].text.split()
    assert len(before) == len(after) and [b for b, a in zip(before, after) if a != b] == ["ann@example.org"]
    assert after[40].endswith("@example.org")
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows.values())


def test_empty_tables(spark, tmp_path):
    for name, columns in {"documents": "doc_id long, text string", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
