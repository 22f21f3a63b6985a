from pyspark.sql import functions as F

from crowdpulse.llm.exact_copies import drop_copies, mark_copies

ROWS = [(1, "a b"), (2, "ab "), (3, "a  b"), (4, None), (5, ""), (6, "\t\n"), (7, "other"),
        (8, "long " * 5000), (9, "long" * 5000), (10, "a b"), (None, "ab"), (12, "xy"), (12, "xy")]


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault("".join((text or "").split(" ")).translate(
            dict.fromkeys(range(9, 14))), []).append((-len(text or ""), i is None, i or 0, i))
    return {(i, min(g)[3], len(g)) for g in groups.values() for *_, i in g}


def result(df):
    return {(r["doc_id"], r["keep_id"], r["group_size"]) for r in df.collect()}


def test_groups_equal_brute_force(documents):
    marked = mark_copies(documents(ROWS))
    assert result(marked) == brute_force(ROWS)
    assert marked.count() == len(ROWS)
    assert all(r["kept"] == (r["keep_id"] == r["doc_id"]) for r in marked.collect())


def test_texts_that_share_a_hash_stay_apart(documents):
    weak = mark_copies(documents(ROWS), hashed=lambda content: F.char_length(content) % 3)
    assert result(weak) == brute_force(ROWS)
    same = mark_copies(documents(ROWS))
    assert {(r["doc_id"], r["text_sha256"]) for r in weak.collect()} == \
        {(r["doc_id"], r["text_sha256"]) for r in same.collect()}


def test_kept_documents_keep_their_columns(documents):
    docs = documents([(1, "a", "x"), (2, " a", "y"), (3, "b", None)],
                     "doc_id long, text string, keep_id string")
    assert sorted(map(tuple, drop_copies(docs).collect())) == [(2, " a", "y"), (3, "b", None)]
    assert mark_copies(documents([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(documents):
    docs = documents([(None, "a"), (None, "a"), (None, "b"), (1, "a"), (2, "c"), (2, "c"),
                      (2, "d"), (3, "d"), (1, "d")])
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == [
        (1, "a"), (1, "d"), (2, "c"), (None, "b")]
