from crowdpulse.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def rows():
    sizes = {"a": 40, "b": 4, "c": 40, None: 10}
    out, i = [], 0
    for source, n in sizes.items():
        for k in range(n):
            out.append((i, "w " * (1 + k % 5), source, "clash"))
            i += 1
    return out + [(i, None, "a", None), (i + 1, " \n", "zero", None), (i + 2, "x" * 100_000, "b", None)]


def water_fill(sizes, weights, passes=3):
    """Share the total by weight; whoever is full leaves the rest to the others."""
    left, targets, still = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while still and left > 1e-9:
        share = left / sum(weights[i] for i in still)
        full = {i for i in still if targets[i] + share * weights[i] >= passes * sizes[i]}
        for i in (full or still):
            given = (passes * sizes[i] - targets[i]) if full else share * weights[i]
            targets[i] += given
            left -= given
        if not full:
            break
        still -= full
    return targets


def test_sources_meet_their_targets(documents):
    data = rows()
    mixed = mix_sources(documents(data, SCHEMA)).collect()
    assert len(mixed) == len(data)
    source = {r[0]: r[2] for r in data}
    taken, size, target = {}, {}, {}
    for r in mixed:
        s = source[r["doc_id"]]
        taken[s] = taken.get(s, 0) + r["taken"]
        size[s] = size.get(s, 0) + r["size"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    names = ["a", "b", "c", "zero", None]
    want = water_fill([size[s] for s in names], [1, 2, 3, 1, 2])
    for s, w in zip(names, want, strict=True):
        assert abs(target[s] - w) < 1e-6 and abs(taken[s] - w) <= 1
    again = mix_sources(documents(data[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))


def test_documents_repeat_as_often_as_taken(documents):
    docs = documents(rows(), SCHEMA)
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    taken = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    copies = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    for i, r in taken.items():
        assert copies.get(i, 0) == (int(r["taken"] / r["size"] + 0.5) if r["size"] else 0)
    assert mix_sources(documents([], SCHEMA)).count() == 0


def test_texts_without_an_id_are_taken_each_for_itself(documents):
    data = [(None, f"{r[1] or ''} x{i}", *r[2:]) for i, r in enumerate(rows())]
    mix = mix_sources(documents(data, SCHEMA)).collect()
    assert mixed_documents(documents(data, SCHEMA)).count() == \
        sum(int(r["taken"] / r["size"] + 0.5) for r in mix)
