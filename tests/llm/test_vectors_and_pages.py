"""Links between vectors, and the main text of web pages made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_duplicates import smallest_reachable
from tripstack.llm.main_text import _Page, main_text, train_page_model
from tripstack.llm.vector_links import vector_links

PARAGRAPH = "A long sentence, with commas, that goes on for a while. Then comes another one, and it ends here."


def page(body, name="article"):
    return f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class="ad">Buy this.</div>
    <{name}><h1>Title &amp; more</h1>{body}</{name}><footer>&copy; someone</footer></body></html>"""


def test_links_match_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(4)
    centres = random.normal(size=(5, 16))
    vectors = [(centres[i % 5] + random.normal(size=16) * 0.09 * (i % 4)) * (1 + i % 3) for i in range(90)]
    vectors += [random.normal(size=16) for _ in range(40)]
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1), (205, [1.0, 2.0], 1), (206, rows[0][1], 1)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i < 200 or i == 206}
    linked = lambda a, b: a != b and a in good and b in good and good[a] @ good[b] >= 0.95
    want = smallest_reachable([r[0] for r in rows], linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int")
    for block in (4096, 16):  # all in one block, and many blocks
        monkeypatch.setattr("tripstack.llm.vector_links.BLOCK_ROWS", block)
        for r in vector_links(table).collect():
            assert r.n_links == sum(linked(r.vec_id, b) for b in want)
            assert (r.component_id, r.kept) == (want[r.vec_id], want[r.vec_id] == r.vec_id)
    assert vector_links(table.where("false")).count() == 0


def test_articles_without_what_surrounds_them(spark):
    pages = [page(f"<p>{PARAGRAPH} {i}</p>" * 3) for i in range(20)]
    pages += [page(f"<p>{PARAGRAPH[: 8 * i]}</p><p>{PARAGRAPH}</p>") for i in range(1, 11)]
    comments = f"<aside>See also</aside><form>Mail <input></form><section id=comments><h3>Comments</h3><p>{PARAGRAPH}</p></section>"
    odd = [None, "", "plain", page(f"<p><b>Open\n  bold<br><p>{PARAGRAPH}"), page(f"<p>{PARAGRAPH}</p>{comments}"), page(f"<p>{PARAGRAPH}</p>" * 3, "div")]
    table = spark.createDataFrame([(i, h, "x") for i, h in enumerate(odd + pages)], "page_id long, html string, text string")
    model = train_page_model(table.where("page_id >= 6"))
    texts = [r[0] for r in table.orderBy("page_id").select(main_text(F.col("html"), model)).collect()]
    assert texts[:3] == ["", "", ""]
    assert texts[3] == f"Title & more\nOpen bold\n{PARAGRAPH}"
    assert texts[4] == f"Title & more\n{PARAGRAPH}"
    assert PARAGRAPH in texts[5] and "Home" not in texts[5]
    assert texts[6] == "\n".join(["Title & more", *[f"{PARAGRAPH} 0"] * 3])


def test_names_of_what_holds_the_whole_page_dont_drop_its_article(spark):
    pages = [page(f"<p>{PARAGRAPH} {i}</p>" * 3) for i in range(20)]
    plain = page(f"<p>{PARAGRAPH}</p>" * 2)
    start, end = plain.index("<body") + 5, plain.index("</body>")
    inner = plain.index(">", start) + 1
    wrapped = lambda tag, name: f'{plain[:inner]}<{tag} class="{name}">{plain[inner:end]}</{tag}>{plain[end:]}'
    odd = [plain, *(f'{plain[:start]} class="{name}"{plain[start:]}' for name in ("with-sidebar", "header-fixed"))]
    odd += [wrapped("form", "aspnet"), wrapped("div", "page has-sidebar")]
    table = spark.createDataFrame(list(enumerate(odd + pages)), "page_id long, html string")
    model = train_page_model(table.where("page_id >= 5"))
    texts = [r[0] for r in table.where("page_id < 5").orderBy("page_id").select(main_text(F.col("html"), model)).collect()]
    assert texts == ["\n".join(["Title & more", PARAGRAPH, PARAGRAPH])] * 5


def test_all_siblings_of_a_kind_count():
    rows = _Page("<div>" + "<h2>a</h2>" * 60 + "<p>b</p>" * 70 + "</div>").features()
    assert rows[2:62, 9].tolist() == [60] * 60 and rows[62:, 9].tolist() == [70] * 70


def test_a_model_needs_no_pages(spark):
    table = spark.createDataFrame([(1, None)], "page_id long, html string")
    assert table.select(main_text(F.col("html"), train_page_model(table))).first()[0] == ""
