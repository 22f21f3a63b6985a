"""All stages of the corpus pipeline over a small table with clashing columns."""

import corpus_pipeline
from crowdpulse.llm.common import stored


def test_documents_pass_all_stages(spark, documents):
    # Invented sentences; the extra columns have names that the stages use themselves.
    english = "The river was calm and the boats went home before the storm number {} came in"
    german = "Der Fluss war ruhig und die Boote kehrten vor dem Sturm Nummer {} nach Hause"
    texts = [(english if i % 2 else german).format(" ".join(f"{i * 7919 % 1000 + k}x{i}" for k in range(12)))
             for i in range(40)]
    rows = [(i, text, "en" if i % 2 else "de", "ab"[i // 20], len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[3], "en", "a", 1), (101, " " + texts[4], "de", "b", 2), (102, "12 34", None, "a", 3),
             (103, None, "en", None, 4)]
    extra = ["text_key", "mixed_copies", "listed", "row", "key", "place"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = documents([(*r, *[f"{name} {r[0]}" for name in extra]) for r in rows],
                     ", ".join([schema, *[f"`{name}` string" for name in extra]]))
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], ""), name.replace(" ", "-")))
    for before, after in zip(kept, kept[1:-1]):
        assert after.columns == docs.columns
        assert after.count() and not after.exceptAll(before.unionAll(before).unionAll(before)).count()
    identified, distinct, apart, mixed = [{r["doc_id"] for r in df.collect()} for df in kept[1:-1]]
    assert identified == {r[0] for r in rows} - {102, 103}
    assert distinct == set(range(40)) - {4} | {101}  # the longer original text stays
    assert apart == distinct
    packed = kept[-1].collect()
    assert {r["doc_id"] for r in packed} == mixed
