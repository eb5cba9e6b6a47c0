"""The pipeline's stages on made-up documents with columns that the operators use inside."""

from __future__ import annotations

from venuelens.llm import pipeline

EXTRA = ["kept", "verdict_kept", "found_any", "found_spans", "removed_lines", "is_masked", "spans", "component_id"]


def text_of(name: str, n: int) -> str:
    return " ".join(f"{name}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))


def documents(spark):
    passage = text_of("shared", 60)
    rows = [
        (1, text_of("one", 80)),
        (2, text_of("one", 80)),
        (3, f"{text_of('three', 40)}\n{passage}"),
        (4, f"{text_of('four', 40)}\n{passage}"),
        (5, "too short"),
        (6, text_of("six", 40) + " write to someone@example.org now"),
        (None, text_of("nobody", 50)),
    ]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)
    return spark.createDataFrame([(i, t, "s", len(t), *range(len(EXTRA))) for i, t in rows], schema)


def kept(found, docs) -> dict:
    assert found.schema.names == docs.columns
    rows = found.collect()
    assert all(tuple(r)[4:] == tuple(range(len(EXTRA))) and r.n_chars == len(r.text) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_each_stage_does_its_part(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert kept(pipeline.quality(spark, docs, ""), docs) == {i: t for i, t in texts.items() if i != 5}
    lines = kept(pipeline.lines(spark, docs, ""), docs)
    assert lines == {i: t for i, t in texts.items() if i != 2} | {4: text_of("four", 40)}
    assert kept(pipeline.duplicates(spark, docs, ""), docs) == {i: t for i, t in texts.items() if i != 2}
    masked = kept(pipeline.personal_data(spark, docs, ""), docs)
    assert masked == texts | {6: text_of("six", 40) + " write to [EMAIL] now"}
    assert {r.doc_id for r in pipeline.packed(spark, docs, "").collect()} == set(texts)
