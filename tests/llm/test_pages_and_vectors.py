"""Page and vector operators on small tables with odd rows."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import neighbours, pages, warc
from ledgerloom.workspace import run_folder


def test_archives_return_every_page(spark):
    same, noise = "<p>same</p>" * 200, np.random.default_rng(1).integers(33, 126, 60_000)
    html = [None, "", same, same, "short", "short", same, "".join(map(chr, noise)), "é" * 900]
    table = spark.createDataFrame([(k, f"http://h/{k}", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    folder = run_folder(spark, "archive-test")
    warc.write_archives(table, folder)
    for range_bytes in (700, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(spark, folder, range_bytes).collect()}
        assert len(rows) == len(html)
        for k, text in enumerate(html):
            payload = (text or "").encode()
            refers_to = 6 if k in (2, 3) else None
            assert (rows[k].payload_bytes, rows[k].payload_digest, rows[k].refers_to) == (
                len(payload), hashlib.sha1(payload).hexdigest(), refers_to)
            assert rows[k].payload == (None if refers_to else payload)


def test_damaged_archives_raise_an_error():
    # The pages and the damage to them are made up for this test.
    records = [warc.record_bytes(k, "http://h/", b"page %d" % k, hashlib.sha1(b"page %d" % k).hexdigest(), None)
               for k in range(4)]

    def read(data, step):
        return [warc.parse_record(record)["page_id"] for start in range(0, len(data), step)
                for record in warc.members(pa.BufferReader(data), start, start + step)]

    for step in (100, len(records[0]), 1 << 20):
        assert read(b"".join(records), step) == [0, 1, 2, 3]
        for k in range(4):
            broken = records[k][:60] + bytes(20) + records[k][80:]
            with pytest.raises(ValueError):
                read(b"".join([*records[:k], broken, *records[k + 1:]]), step)
        with pytest.raises(ValueError):
            read(b"".join(records)[:-30], step)
    inside = b"?" + warc.MAGIC + b"not a member" + b"".join(records)
    assert len(list(warc.members(pa.BufferReader(inside), 1, len(inside)))) == 4
    with pytest.raises(ValueError):
        read(warc.record_bytes(1, "http://h/", b"page", hashlib.sha1(b"other").hexdigest(), None), 1 << 20)


def test_main_text_leaves_out_what_neighbours_share(spark):
    page = "<body><nav><a>Home</a></nav>{}<div>All rights</div><footer>f</footer>"
    rows = [(1, "http://h/a/1", page.format("<p>First &amp; <b>own</b>\n text<p>Second")),
            (2, "http://h/a/2", page.format("<p>Another")),
            (3, "http://h/b", page.format("<article><h1>T</h1><p>All rights</article>")),
            (4, None, None), (5, "http://alone/", "<p>Only<script>x</script>")]
    found = pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "First & own text\n\nSecond", 2: "Another", 3: "T\n\nAll rights", 4: "", 5: "Only"}


def test_copies_and_shared_paragraphs_stay_in_the_main_text(spark):
    page = "<body><div>Menu</div>{}<div>All rights</div>"
    story = "<p>A story that is told on several pages</p><p>It has a second part as well</p>"
    rows = [(1, "http://h/story", page.format(story)), (2, "https://h/story", page.format(story)),
            (3, "https://h/story?page=2", page.format(story + "<p>p. 2")),
            (4, "http://h/t", page.format("<p>Quoted by two pages</p><p>The first of them")),
            (5, "http://h/u", page.format("<p>Quoted by two pages</p><p>And the second one")),
            (6, "http://h/v", page.format("<p>Something else")),
            (7, "http://copies/a", "<p>Same"), (8, "http://copies/b", "<p>Same")]
    found = pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    whole = "A story that is told on several pages\n\nIt has a second part as well"
    assert {r.page_id: r.text for r in found.collect()} == {
        1: whole, 2: whole, 3: whole + "\n\np. 2", 4: "Quoted by two pages\n\nThe first of them",
        5: "Quoted by two pages\n\nAnd the second one", 6: "Something else", 7: "Same", 8: "Same"}


def test_articles_that_the_site_repeats_are_left_out(spark):
    page = "<body><nav>Home</nav>{}<article><h2>Join us</h2><p>Read on for a month</article><footer>f</footer>"
    story = "<article><h1>Story {0}</h1><p>Quoted by all</p><p>What only page {0} tells</p></article>"
    rows = [(k, f"http://h/{k}", page.format(story.format(k))) for k in range(6)]
    rows += [(6, "http://h/6", page.format("<p>A page that is longer than the teaser, without an article of its own")),
             (7, "http://h/7", page.format(story.format(5))), (8, "http://alone/", page.format(""))]
    found = pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    want = {k: f"Story {k}\n\nQuoted by all\n\nWhat only page {k} tells" for k in range(6)}
    assert {r.page_id: r.text for r in found.collect()} == want | {
        6: "A page that is longer than the teaser, without an article of its own", 7: want[5],
        8: "Join us\n\nRead on for a month"}


def test_repeated_lines_are_aligned_in_one_pass():
    table = "<article><h1>{}</h1>" + "<td>0</td>" * 50_000 + "</article>"
    first, second = (pages.text_lines(table.format(name)) for name in ("First table", "Second table"))
    assert pages.main_text(first, [second, second]).startswith("First table\n\n0\n\n0")


def test_wrappers_do_not_hide_the_main_text():
    story = "<article><h1>Title</h1><p>The story</p><div class='share'>Send</div></article>"
    for page in ('<div class="has-sidebar wide">{}</div><p>All rights</p>', "<form action=/>{}</form><p>All rights</p>",
                 '<div class="sidebar">{}</div><p>Rights</p>', "<main><form>{}</form></main>",
                 '{}<div class="comments"><article>A reply that is longer than the story</article></div>'):
        assert pages.main_text(pages.text_lines(page.format(story)), []) == "Title\n\nThe story", page
    plain = '<form><div class="no-sidebar"><p>The story</p><div id="cookie_banner">Agree</div></div></form>'
    assert pages.main_text(pages.text_lines(plain), []) == "The story"
    search = "<p>The story</p><form>Search</form>"
    assert pages.main_text(pages.text_lines(search), []) == "The story"


def test_neighbours_match_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 12)).astype(np.float32)
    vectors[100:160] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=400).toPandas()
    right = 0
    for query, answer in found.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -np.round(scores, 9)))[:10]
        assert answer.sort_values("rank")["score"].is_monotonic_decreasing and len(answer) == 10
        right += len(set(best) & set(answer["vec_id"]))
    assert found["query_id"].nunique() == 45 and right >= 0.9 * 450
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_one_very_long_vector_does_not_blur_the_others(spark):
    vectors = np.random.default_rng(3).normal(size=(8000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[0] *= 1e6
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 80 == 1, k=10).toPandas()
    right = 0
    for query, answer in found.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        right += len(set(np.argsort(-scores)[:10]) & set(answer["vec_id"]))
    assert found["query_id"].nunique() == 100 and right >= 0.9 * 1000
