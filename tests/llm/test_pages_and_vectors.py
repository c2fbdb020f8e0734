"""Archives, main texts and embedding operators against brute force and round trips."""

from __future__ import annotations

import numpy as np
import pytest

from quayline.llm import nearest
from quayline.llm.embedding_dedup import cell_ranks, near_duplicate_vectors, nearest_cells
from quayline.llm.main_text import block_vectors, main_texts, trained_labeller
from quayline.llm.html_blocks import page_blocks
from quayline.llm.nearest import top_inner_products, whole_numbers
from quayline.llm.sample_pages import sample_page
from quayline.llm.warc import archived_pages, chunked, digest, read_archives, unchunked

NAN = float("nan")


def _unlinked(vec_id):
    return (vec_id, 0, vec_id, True)


def test_archives_hold_what_was_written(spark, tmp_path):
    large = "\r\n\r\nWARC/1.1 é" * 20_000
    pages = [(3, "http://a/b c", "x"), (1, None, large), (2, "u", None), (5, "u", ""), (4, "u", large),
             (6, "\r\nx: y", "é" * 40_000), (6, "u", "a"), (None, "u", "z"), (7, "u", "x")]
    frame = spark.createDataFrame([(*p, 1) for p in pages],
                                  "page_id long, url string, html string, segment int")
    found = sorted(map(tuple, archived_pages(frame, str(tmp_path / "warc")).collect()))
    wide = ("é" * 40_000).encode()
    assert found == [
        (1, len(large.encode()), digest(large.encode()), "response", None), (2, 0, digest(b""), "response", None),
        (3, 1, digest(b"x"), "response", None), (4, len(large.encode()), digest(large.encode()), "revisit", 1),
        (5, 0, digest(b""), "revisit", 2), (6, len(wide), digest(wide), "response", None),
        (7, 1, digest(b"x"), "revisit", 3)]
    held = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert bytes(held["urn:page:1"]).decode() == large
    assert archived_pages(frame.limit(0), str(tmp_path / "none")).collect() == []


def test_damaged_archives(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(b"abcdef", 4)

    def record(name, block, extra=""):
        return (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\n{extra}"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"

    (tmp_path / "a.warc").write_bytes(
        record("whole", body) + record("cut", body[:-9]) + record("plain", b"HTTP/1.1 200 OK\r\n\r\nhi")
        + record("part", body[:20], "WARC-Segment-Number: 1\r\n")
        + record("x", body[30:], "WARC-Segment-Number: 3\r\nWARC-Segment-Origin-ID: <part>\r\n"
                 f"WARC-Segment-Total-Length: {len(body)}\r\n"))
    found = {r.record_id: r.payload and bytes(r.payload) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == {"whole": b"abcdef", "cut": None, "plain": b"hi", "part": None}
    assert unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def test_unseen_pages():
    rng, model, right, blocks = np.random.default_rng(77), trained_labeller(), 0, 0
    for _ in range(150):
        page, main = sample_page(rng)
        found = model.predict([block_vectors(page_blocks(page))])[0]
        right += (np.array(main) == (found > 0.5)).sum()
        blocks += len(main)
    assert right / blocks > 0.97


def test_main_text(spark):
    # A page made up for the test.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a>"
            "</ul></nav><div class='cookie-banner'>We use cookies</div><article><h1>A &amp; B</h1>"
            "<p>One  <b>b</b>old\n word &eacute;.<script>var a='</p>'</script><p>Two<br>lines here.</article>"
            "<section class=comments><p>Great post!</section><footer>&copy; Me</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<"), (4, "u", "<p " * 2000),
            (1, "u", page)]
    frame = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text) for r in main_texts(frame).collect()]
    main = "A & B One bold word é. Two lines here."
    assert found[:3] == [(1, main), (2, ""), (3, "")] and found[-1] == (1, main) and len(found) == 6
    assert main_texts(frame.limit(0)).collect() == []


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 16))
    x[300:420] = x[5] + 0.12 * rng.standard_normal((120, 16))  # a large group of near copies
    x[420:500] = x[20:100] + 0.1 * rng.standard_normal((80, 16))
    x[500:510] = x[7]
    return x.astype(np.float32).astype(float)


def test_links_match_brute_force(spark, vectors):
    odd = [None, [], [0.0] * 16, [NAN] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, [float("inf")] * 16]
    rows = [(i, x, 1) for i, x in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")
    found = {r.vec_id: tuple(r) for r in near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    counted = sum(found[i][1] for i in range(600))
    assert 0.98 * linked.sum() <= counted <= linked.sum()
    assert found[300][2] == 5 and not found[300][3] and found[5][1:] == (linked[5].sum(), 5, True)
    assert all(found[600 + i] == _unlinked(600 + i) for i in range(len(odd)))
    assert found[None] == (None, 0, None, True)
    empty = near_duplicate_vectors(frame.limit(0)).collect()
    assert empty == []


def test_top_scores_match_brute_force(spark, vectors):
    x = np.floor(vectors * 4).astype(int)  # coarse steps give many ties
    rows = [(i, v, 1) for i, v in enumerate((vectors).tolist())]
    frame = spark.createDataFrame([*rows, rows[3], (999, None, 1)], "vec_id long, embedding array<double>, v int")
    data = whole_numbers(frame, scale=4)
    found = {}
    for r in top_inner_products(data.where("id % 20 = 0"), data, k=20, group_rows=7).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 600, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        assert [found[q][n] for n in range(1, 21)] == [(i, score[i]) for i in best]
    few = top_inner_products(data.where("id = 1"), data.where("id < 3"), k=20).collect()
    assert sorted(r.vec_id for r in few) == [0, 2]
    assert top_inner_products(data.limit(0), data).collect() == []


def test_equal_and_crowded_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_BLOCK", 16)
    monkeypatch.setattr(nearest, "_SLICE", 64)
    rng = np.random.default_rng(8)
    x = rng.integers(-9, 9, (300, 4))
    x[:100] = x[0]  # a third of all rows are equal
    data = spark.createDataFrame(list(enumerate(x.tolist())), "id long, v array<long>")
    found = {}
    for r in top_inner_products(data, data, k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(300):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert found[q] == {n + 1: (i, score[i]) for n, i in enumerate(best)}


def test_ranks_of_grid_cells():
    rng = np.random.default_rng(2)
    books = rng.standard_normal((6, 3)), rng.standard_normal((5, 3))
    x = rng.standard_normal((1, 6))
    first, second = (((part - book)**2).sum(1) for part, book in zip((x[0, :3], x[0, 3:]), books))
    assert cell_ranks(first, second, nearest_cells(x, books, 30)[0]).tolist() == list(range(1, 31))
