"""Archives and embedding links, against plain Python over small rows made up for these tests."""

import numpy as np

from gatherscope.llm import archives, embeddings


def test_pages_survive_the_archive(spark):
    # Pages made up for this test; one holds text that looks like an archive record.
    html = ["<p>é</p>", "x\r\n\r\nWARC/1.1\r\n", None, "", "<p>é</p>", "<p>é</p>"]
    rows = [(i, f"http://b.example.com/{i % 2} \n", text) for i, text in enumerate(html)]
    pages = spark.createDataFrame([*rows, (6, None, "z")], "page_id long, url string, html string")
    history = archives.archive_pages(pages).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in history}
    assert found == {
        0: ("revisit", 5, 9), 4: ("revisit", 5, 9), 5: ("response", None, 9), 1: ("response", None, 15),
        2: ("revisit", 3, 0), 3: ("response", None, 0), 6: ("response", None, 1),
    }
    assert [(r.url_key, r.captured) for r in history] == sorted((r.url_key, r.captured) for r in history)
    assert archives.archive_pages(pages.limit(0)).count() == 0


def test_loser_tree_merges_sorted_runs():
    rng = np.random.default_rng(1)
    for k in range(8):
        runs = [sorted((int(x),) for x in rng.integers(0, 50, rng.integers(0, 20))) for _ in range(k)]
        assert list(archives.merge_runs(runs, lambda row: row)) == sorted(sum(runs, []))


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((300, 16))
    points[100:160] = points[0] + 0.1 * rng.standard_normal((60, 16))
    points[200] = points[201] * 3
    rows = [(i, [float(x) for x in point], i % 2 if i < 200 else 1) for i, point in enumerate(points)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] * 16, 1), (303, [float("nan")] * 16, 1), (304, rows[0][1], None)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embeddings.link_vectors(vectors).collect()}
    units = np.float32(points).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([row[2] for row in rows])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label[None, :])
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert found[201].component_id == 200 and all(found[i].n_links == 0 and found[i].kept for i in range(300, 305))


def test_groups_of_copies_are_linked_with_each_other(spark):
    rng = np.random.default_rng(4)
    base, side, far = np.linalg.qr(rng.standard_normal((16, 3)))[0].T
    other = 0.95 * base + np.sqrt(1 - 0.95**2) * side
    points = np.repeat([base, other, far], [15, 15, 700], axis=0) + 1e-4 * rng.standard_normal((730, 16))
    rows = [(i, [float(x) for x in point], 1) for i, point in enumerate(points)]
    found = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {(found[i].component_id, found[i].n_links) for i in range(30)} == {(0, 29)}
    assert {(found[i].component_id, found[i].n_links) for i in range(30, 730)} == {(30, 699)}


def test_audit_sees_small_groups_beside_a_large_one(spark):
    axes = np.eye(16)
    points = np.concatenate([np.repeat(axes[:1], 100, axis=0), np.repeat(axes[1:11], 2, axis=0)])
    rows = [(i, [float(x) for x in point], 1) for i, point in enumerate(points)]
    vectors = embeddings.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    components = spark.createDataFrame([(i, 0 if i < 100 else i) for i in range(120)], "id long, component long")
    assert embeddings.audit(vectors, components, 0.93) < 0.1


def test_lone_pairs_meet_among_many_vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((12_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside = rng.standard_normal((600, 32))
    aside -= (aside * points[:600]).sum(axis=1, keepdims=True) * points[:600]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    points[600:1200] = 0.935 * points[:600] + np.sqrt(1 - 0.935**2) * aside
    rows = [(i, [float(x) for x in point], 1) for i, point in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in embeddings.link_vectors(vectors).where("vec_id < 1200").collect()}
    assert sum(found[i] == found[i + 600] for i in range(600)) >= 598
