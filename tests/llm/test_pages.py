"""Page, address, licence and vector operators on small made-up rows."""

import random
import time

import numpy as np
import pytest

from kpistar.llm import archives, licenses, page_text, url_rules, vectors


def _page(k, body):
    return f'<html><head><title>t</title><script>var t="</p>";</script></head><body><nav>menu</nav>{body}<footer>foot</footer></body></html>'


def test_page_text_is_the_article(spark):
    article = '<article><h1>Head &amp; tail</h1><p>One <b>bo</b>ld\n line<br>two<p>Every page says this.</article><div class="comments"><p>nice</p></div>'
    boxes = "<div><p>Site words on all pages</p></div><div><p>Text of page %d</p></div>"
    rows = [(k, "https://a.example/x", _page(k, boxes % k), "old") for k in range(12)]
    rows += [(20 + k, "https://b.example/x", _page(k, article), "old") for k in range(12)] + [(40, None, None, None), (41, "x", "", None), (42, "u", "a <b>b", None)]
    found = {x.page_id: x.text for x in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3] == "Text of page 3" and found[25] == "Head & tail One bold line two Every page says this."
    assert (found[40], found[41], found[42], len(found)) == ("", "", "a b", 27)


def _texts(spark, bodies):
    pages = spark.createDataFrame([(k, f"http://a.example/?q={k}", _page(k, body)) for k, body in enumerate(bodies)], "page_id long, url string, html string")
    return [x.text for x in page_text.extract_text(pages).orderBy("page_id").collect()]


def test_copies_of_a_page_are_not_template(spark):
    assert _texts(spark, ["<article><div><p>The same story</p></div></article>"] * 8) == ["The same story"] * 8
    assert _texts(spark, ["<div><p>The same story</p></div>"] * 8) == ["The same story"] * 8


def test_wrappers_named_after_a_part_keep_the_article(spark):
    site = '<div class="site has-sidebar"><div class="sidebar"><article>See too</article></div>%s</div><p>Imprint</p>'
    assert _texts(spark, [site % "<article><p>Text of the page</p></article>", site % "<main><p>Text of the page</p></main>",
                          '<main><p>Text of the page</p><div class="related"><article>Another text, which is longer</article></div></main>']) == ["Text of the page"] * 3


def test_templates_go_with_the_text_around_their_children(spark):
    assert _texts(spark, [f"<div>We use cookies. <a>Accept</a></div><p>Text of page {k}</p>" for k in range(8)]) == [f"Text of page {k}" for k in range(8)]


def test_menus_of_a_part_of_a_large_site_go(spark):
    menu = "<div>News Sport Money Travel Weather</div>"
    found = _texts(spark, [f"{menu * (k < 6)}<p>Text {k} has {'<b>salt</b>' if k < 9 else 'none'}</p>" for k in range(100)])
    assert found == [f"Text {k} has {'salt' if k < 9 else 'none'}" for k in range(100)]


def test_notices_within_articles_go(spark):
    assert _texts(spark, [f"<article><div>Read this text in our new app today</div><p>Text of page {k}</p></article>" for k in range(8)]) == [f"Text of page {k}" for k in range(8)]


@pytest.mark.parametrize("body, text", [
    ("<article>" + "<font>" * 5000 + "deep</article>", "deep"),
    ("<article><p title='it's'>It's here</p><p a=\"x>y\">and isn't lost</p></article>", "It's here and isn't lost"),
    ('<div class="page no-sidebar"><p>one</p></div><div class="social-science">two</div><div class="x site-footer">three</div>', "one two"),
    ("<p>one <svg><g><text>label</text></g></svg>two<select><option>three</select>, four <noscript><p>five</p></noscript></p>", "one two, four"),
    ("<p>one</p>" + "<script " * 100_000, "one"),
    ("<p>one</p>" + "<a b='" * 100_000, "one"),
    ("<p>one</p><script>if (a</b) '</p>'</script ><p>two", "one two"),
])
def test_broken_pages_keep_their_text(body, text):
    start = time.monotonic()
    assert page_text.page_text(body)[0] == text
    assert time.monotonic() - start < 5


def test_urls_follow_given_and_mined_rules(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow")], "rule string, verdict string")
    labelled = spark.createDataFrame([(f"http://pills{k % 3}.cheap.org/buy/{k}", "block") for k in range(60)]
                                     + [(f"http://news.org/buy/{k}", "allow") for k in range(60)], "url string, verdict string")
    urls = ["http://A.Shop.COM/en/1?q", "http://www.shop.com/en/1", "http://shop.com/En/", "http://shop.com", "http://myshop.com/en/", "http://new.cheap.org/buy/x",
            "http://news.org/buy/1", None, "no address", ""]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, verdict string")
    found = [(x.host, x.path, x.rule, x.verdict) for x in url_rules.judge_urls(pages, rules, labelled).orderBy("page_id").collect()]
    assert found == [("a.shop.com", "/en/1", "shop.com/en/", "block"), ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"), ("shop.com", "/En/", "com/", "allow"),
                     ("shop.com", "", None, "allow"), ("myshop.com", "/en/", "com/", "allow"), ("new.cheap.org", "/buy/x", None, "block"),
                     ("news.org", "/buy/1", None, "allow"), *[("", "", None, "allow")] * 3]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", licenses.TEMPLATES["MIT"]), (2, "a/b/LICENSE", licenses.TEMPLATES["GPL-3.0"]), (3, "a/x.txt", "text"), (4, "a/b/c/y.txt", None),
             (5, "a/b/z.txt", "more\nlicensed under the Apache License, version 2.0\n"), (6, "d/x.txt", "a driving license"), (7, None, "text")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string"), licenses.license_templates(spark))
    assert [(x.doc_id, x.license, x.origin, x.license_path) for x in found.orderBy("doc_id").collect()] == [
        (1, "MIT", "own", "a/LICENSE"), (2, "GPL-3.0", "own", "a/b/LICENSE"), (3, "MIT", "inherited", "a/LICENSE"), (4, "GPL-3.0", "inherited", "a/b/LICENSE"),
        (5, "Apache-2.0", "own", "a/b/z.txt"), (6, None, None, None), (7, None, None, None)]


def test_licences_are_known_in_other_wordings(spark):
    # The notices and names are made up for the test.
    mit = (licenses._TEXTS / "MIT.txt").read_text()
    header = "\n".join(" * " + x for x in licenses.HEADERS["GPL-2.0"].replace("This program", "Frobnicator").replace(" under", "\nunder").replace("either", "\neither").split("\n"))
    wanted = [("Released under the MIT License.", "MIT"), ("Qwib is distributed under the MIT license", "MIT"), ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
              ("You may use this work under the Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
              (f"/*\n * Frobnicator, a tool\n *\n{header}\n */\nint main;", "GPL-2.0"), ("Copyright 2001 Jo Doe. All rights reserved.\n\nReleased under the MIT License.", "MIT"),
              ("The shop lost its license and the permission to sell.", None), ("He had a license from the MIT library in his pocket and all the time in the world", None)]
    story = "All rights reserved.\n" + "The end of the road and the start of the hill, to the left of the mill or in the wood. " * 20
    whole = [(story, "Proprietary"), (mit.replace("\n", " ").replace("Software", "Program"), "MIT"),
             *((("Copyright (c) 2001, Jo Doe\n" + (licenses._TEXTS / f"{x}.txt").read_text()), x) for x in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC"))]
    files = [(k, f"{k}/x.c", text) for k, (text, _) in enumerate(wanted)] + [(100 + k, f"{100 + k}/COPYING", text) for k, (text, _) in enumerate(whole)]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string"), licenses.license_templates(spark))
    assert [x.license for x in found.orderBy("doc_id").collect()] == [x for _, x in wanted + whole]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" * 60
    pages = [(3, "http://a/\r\nx", long), (1, "http://b", long), (7, None, "short"), (8, "u", "short"), (9, "u", None), (None, "u", long), (11, "u", long)]
    index = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    rows = archives.digest_records(archives.read_records(index)).collect()
    assert {x.page_id: (x.payload_bytes, x.record_type, x.refers_to) for x in rows} == {
        1: (300, "response", None), 3: (300, "revisit", 1), 11: (300, "revisit", 1), None: (300, "response", None),
        7: (5, "response", None), 8: (5, "response", None), 9: (0, "response", None)}
    one = archives.read_records(index.where("page_id = 7")).collect()
    assert bytes(one[0].payload) == b"short"
    for path in {x.bundle for x in index.collect()}:
        assert sum(n for _, n, _ in archives.seek_table(path)) > 0


def test_vectors_link_as_all_pairs_do(spark):
    r = np.random.default_rng(4)
    rows, special = [], [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    for group in range(30):
        base = r.standard_normal(8)
        rows += [(base + r.standard_normal(8) * 0.12).tolist() for _ in range(20 if group < 2 else 3)]
    labels = [random.Random(i).choice([0, 0, 0, 1, None]) for i in range(len(rows))]
    data = [(i, v, label) for i, (v, label) in enumerate(zip(rows + special, labels + [0] * len(special)))]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    link = (np.einsum("ik,jk->ij", unit, unit) >= 0.93) & same & ~np.eye(len(rows), dtype=bool)
    low = np.arange(len(rows))
    for _ in rows:
        low = np.minimum(low, np.where(link, low, len(rows)).min(1))
    want = [(i, int(link[i].sum()), int(low[i])) for i in range(len(rows))] + [(len(rows) + k, 0, len(rows) + k) for k in range(len(special))]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    for block in (4000, 6):
        found = vectors.near_duplicate_vectors(table, block_rows=block).select("vec_id", "n_links", "component_id").collect()
        assert sorted(map(tuple, found)) == want


def test_vectors_of_several_lengths_and_repeated_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [1.0, 0.0, 0.0, 0.0]), (6, [2.0, 0.0, 0.0, 0.1])]
    rows += [(7, [0.0, 1.0])] * 1500
    found = vectors.near_duplicate_vectors(spark.createDataFrame([(*x, 0) for x in rows], "vec_id long, embedding array<double>, label int"))
    found = [tuple(x) for x in found.select("vec_id", "n_links", "component_id").collect()]
    assert sorted(found) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 5)] + [(7, 0, 7)] * 1500


def test_split_trees_find_nearly_all_links(spark):
    r = np.random.default_rng(9)
    rows = np.repeat(r.standard_normal((4000, 16)), 3, axis=0) + r.standard_normal((12_000, 16)) * 0.15
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    wanted = sum(int((unit[k:k + 1000] @ unit.T >= 0.93).sum()) for k in range(0, len(rows), 1000)) - len(rows)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * wanted <= found <= wanted
