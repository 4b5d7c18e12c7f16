import numpy as np

from tractscope.llm.neighbours import encode, nearest, search_block


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 32)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    rows += [(1000, None, ""), (1020, [0.0] * 32, ""), (1040, [float("nan")] + [1.0] * 31, ""), (1060, [None] + [1.0] * 31, ""), (1080, [1.0, 2.0], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    exact = x.astype(float) @ x.astype(float).T
    for q, found in got.items():
        want = sorted((-round(s, 9), i) for i, s in enumerate(exact[q]) if i != q)[:10]
        assert [f[0] for f in found] == list(range(1, 11))
        assert all(abs(f[2] - exact[q, f[1]]) < 1e-9 for f in found)
        hits += len({i for _, i in want} & {f[1] for f in found})
    assert hits >= 0.95 * 10 * len(got)
    assert [f[1] for f in got[120]] == [i for i in range(100, 111)][:10]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_exact_products_only_where_codes_leave_a_chance():
    class Counted(np.ndarray):
        taken = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Counted.taken += len(at)
            return np.asarray(self)[at]

    x = np.random.default_rng(7).standard_normal((8000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    ids, queries = np.arange(8000), x[::200]
    found = list(search_block(queries, ids[::200], x.view(Counted), ids, *encode(x), k=20))
    assert Counted.taken < 0.5 * len(x) * len(queries)
    exact = queries @ x.T
    hits = sum(len(set(near) & (set(np.argsort(-e)[:21]) - {q})) for (q, near, _), e in zip(found, exact))
    assert hits >= 0.98 * 20 * len(queries)
