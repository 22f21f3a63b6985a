from pyspark.sql import functions as F

from crowdpulse.llm.imatch import build_lexicon, fingerprint_texts, likeness


def test_fingerprints(documents):
    # Invented texts that share a vocabulary of numbered words.
    texts = {i: " ".join(f"w{(i * 37 + k * (1 + i % 5)) % 400}" for k in range(120)) for i in range(60)}
    texts |= {100: texts[0], 101: texts[0] + " w1 changed", 102: None, 103: "", 104: "unseen"}
    docs = documents(list(texts.items()))
    prints = fingerprint_texts(docs, build_lexicon(docs, most=0.9), fingerprint="text")
    got = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert set(got) == set(texts)
    assert got[0] == got[100] and got[102] == got[103] != got[104]
    pair = documents([(1, got[0], got[100]), (2, got[0], got[101]), (3, got[0], got[7])],
                     "id long, a string, b string")
    same, edited, other = (r[0] for r in pair.orderBy("id").select(
        likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 1 >= edited > other >= 0


def test_no_documents(documents):
    docs = documents([])
    assert fingerprint_texts(docs, build_lexicon(docs), fingerprint="text").count() == 0
