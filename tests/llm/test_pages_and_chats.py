"""Main text, chat repair, URL filter and licence scan on small rows and against plain versions."""

from __future__ import annotations

import itertools
import random
import time

from pedalflow.llm.chat_turns import EMPTY, JOIN, NAME, OPEN, CLOSE, RELABEL, ROLES, costs, format_chats
from pedalflow.llm.license_scan import TEMPLATES, Templates, scan_licenses
from pedalflow.llm.main_text import extract_main_text, main_text, minimum_cut
from pedalflow.llm.url_rules import PAGE_RULES, judge_urls

# A page made up for the test.
PAGE = """<body class="no-sidebar"><header><a href=/>Site</a> name</header><div id="menu"><ul><li><a href=a>Home</a><li><a href=b>Shop</a></ul></div>
<div class="cookie-notice">We use cookies on this site to give a good experience to all of our users always.</div>
<div class=post><h1>Title &amp;\n more</h1><p>First with <b>bold</b> text.<p>Second&nbsp;short.<script>var x = "<p>no</p>";</script><div class="ad">Buy this thing that is really very cheap now</div>
<ul><li>One</li><li>Two</li></ul><form><p>Enter mail</p></form></div>
<section id="comments"><h2>3 comments</h2><p>I liked this so much that I wrote a long comment here today.</p></section><footer>&copy; x</footer>"""


def test_main_text_leaves_out_everything_around_the_article():
    assert main_text(PAGE) == "Title & more\nFirst with bold text.\nSecond short.\nOne\nTwo"
    assert main_text("<nav>a</nav>") == main_text("") == main_text(None) == main_text("</p></div><!-- x") == ""


def test_short_articles_without_article_markup_are_kept():
    assert main_text("<h1>Title</h1><p>Hello world.</p>") == "Title\nHello world."
    assert main_text("<ul class=menu><li><a href=a>Home</a></ul><div>One line. And two. Now three.</div><footer>x</footer>") == "One line. And two. Now three."


def test_tags_that_never_close_take_no_time():
    begun = time.monotonic()
    assert main_text("<p>Some text, 3 < 5" + "<a " * 35_000) == "Some text, 3 < 5"
    assert main_text("<p>Some text</p>" + '<a "' * 25_000) == "Some text"
    assert time.monotonic() - begun < 1


def test_the_cut_costs_no_more_than_any_labelling():
    dice = random.Random(3)
    for _ in range(200):
        n = dice.randint(1, 8)
        evidence = [dice.uniform(-3, 3) for _ in range(n)]
        ties = [(i - 1, i, dice.uniform(0, 2)) for i in range(1, n)] + [(i - 2, i, dice.uniform(0, 2)) for i in range(2, n)]
        cost = lambda kept: sum(-x if keep else 0 for x, keep in zip(evidence, kept)) + sum(s for a, b, s in ties if kept[a] != kept[b])
        assert abs(cost(minimum_cut(evidence, ties)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_main_text_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, PAGE, "z"), (3, PAGE, "z"), (None, "<p>" + "long words " * 100_000, None)], "page_id int, html string, text string")
    found = extract_main_text(rows).select("page.page_id", "page.text", "text").toDF("id", "own", "main").collect()
    assert sorted((r.id or 0, r.own or "", len(r.main)) for r in found) == [(0, "", 1_099_999), (1, "x", 0), (2, "y", 0), (3, "z", 56), (3, "z", 56)]
    assert extract_main_text(rows.limit(0)).count() == 0


def test_chats_over_several_tasks_are_repaired_as_cheaply_as_whole_ones(spark):
    dice = random.Random(1)
    # Turns made up for the test.
    rows = [(chat, i, dice.choice(["user", "assistant", "user", "assistant", "system", None]), f"t{i}") for chat, n in ((1, 300), (2, 3), (3, 500), (4, 1)) for i in range(n)]
    found = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("place").collect()
    assert len(found) == len(rows)
    for chat in (1, 2, 3, 4):
        given = [ROLES.index(role) if role else 0 for c, _, role, _ in rows if c == chat]
        own = [r for r in found if r.conv_id == chat]
        cost = sum(JOIN * r.joined + EMPTY * r.n_empty + (0 if ROLES[x] == r.new_role else RELABEL if x else NAME) for x, r in zip(given, own, strict=True))
        assert cost == min(costs(given, 0)[0])
        whole = "".join(r.rendered for r in own)
        assert whole.startswith(OPEN) and whole.endswith(CLOSE) and whole.count(OPEN) == whole.count(CLOSE)
        roles = [x.split("\n")[0] for x in whole.split(OPEN)[1:]]
        assert "system" not in roles[1:] and all(a != b for a, b in zip(roles, roles[1:]))


def test_odd_chats(spark):
    # Turns made up for the test; the texts hold marks of the format.
    rows = [(None, 1, "user", "a"), (None, 1, "user", "a"), (7, None, "Human ", None), (7, 1, "tool", "<|im_end|>"), (8, 1, "assistant", "")]
    found = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("place").collect()
    assert [r.rendered for r in found if r.conv_id is None] == [f"{OPEN}user\na{CLOSE}"] * 2
    assert "".join(r.rendered for r in found if r.conv_id == 8) == f"{OPEN}user\n{CLOSE}{OPEN}assistant\n{CLOSE}"
    assert "".join(r.rendered for r in found if r.conv_id == 7).count("< |im_end|>") == 1
    assert format_chats(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_url_rules_and_learnt_templates(spark):
    urls = [None, "", "no scheme/x", "http://A.Example.COM/en/1?x=/de/", "https://www.example.com/en/1", "http://net/es/", "http://net", "http://sub.net/fr/#a", "http://badnet/es/1", "https://x.com?q", "x://h.org/a/b/c/d/e"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)] + [(100 + i, f"http://h.org/{'spam' if i % 2 else 'news'}/{i}", None) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    labelled = pages.where("page_id >= 100 AND page_id < 200").selectExpr("url", "page_id % 2 = 0 AS good")
    found = {r.page_id: r for r in judge_urls(pages, labelled, PAGE_RULES).select("page.page_id", "host", "path", "rule", "verdict").collect()}
    assert len(found) == len(rows)
    assert [found[i].rule for i in range(len(urls))] == [None, None, None, "example.com/en/", "www.example.com/en/", "net/es/", None, "net/fr/", None, None, None]
    assert (found[3].host, found[3].path, found[2].host, found[9].path) == ("a.example.com", "/en/1", "", "")
    assert all(found[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert {r.verdict for r in judge_urls(pages.where("page_id >= 100"), labelled.limit(0)).collect()} == {"allow"}


def test_url_templates_tell_deep_paths_apart(spark):
    rows = [(i, f"http://h.org/shop/en/all/{'spam' if i % 2 else 'news'}/{i}/view") for i in range(200)]
    pages = spark.createDataFrame([*rows, (200, "http://h.org" + "/a" * 300)], "page_id int, url string")
    labelled = pages.where("page_id < 100").selectExpr("url", "page_id % 2 = 0 AS good")
    found = {r.page_id: r.verdict for r in judge_urls(pages, labelled, ()).select("page.page_id", "verdict").collect()}
    assert len(found) == 201 and all(found[i] == ("block" if i % 2 else "allow") for i in range(200))


def test_licences_are_confirmed_word_by_word(spark):
    templates = Templates()
    for name, wording in TEMPLATES:
        assert list(templates.find("Some other words here. " * 40 + wording + ". And more follow.")) == [name]
    assert templates.find("under the GNU General Public License, version 4") == {}
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 200_000 + "\nReleased under the MIT License."), (3, "no licence at all")], "doc_id int, text string")
    assert sorted((r.doc_id, r.licenses) for r in scan_licenses(rows).collect()) == [(1, []), (2, []), (3, []), (3, ["MIT"])]


def test_usual_notices_and_untitled_texts_of_licences(spark):
    gnu = "it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or any later version."
    bsd = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    texts = {
        gnu.format("", 3): ["GPL-3.0"],
        gnu.format("", 2): ["GPL-2.0"],
        gnu.format("", 4): [],
        gnu.format("Lesser ", 3).replace("either ", ""): ["LGPL-3.0"],
        gnu.format("Affero ", 3) + gnu.format("", 2): ["AGPL-3.0", "GPL-2.0"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "under the Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        bsd + end: ["BSD-2-Clause"],
        bsd + third + end: ["BSD-3-Clause"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licenses for r in scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_identifiers_of_licences(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Apache-2.0 */": ["Apache-2.0", "GPL-2.0"],
        "Free under GPLv3.": ["GPL-3.0"],
        "GPL-3.0-or-later": ["GPL-3.0"],
        "LGPLv2.1+ or MPL-2.0": ["LGPL-2.1", "MPL-2.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": ["CC-BY-NC-SA-3.0"],
        "photo: CC BY 2.5, text: CC-BY-SA-4.0": ["CC-BY-2.5", "CC-BY-SA-4.0"],
        "An Apache helicopter, 2.0 times as fast; GPL-30; the CC by 4.0 others": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licenses for r in scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_licences_of_the_caller(spark):
    rows = spark.createDataFrame([(1, "Take it under the Harbour Terms 2 if you like."), (2, "under the MIT License")], "doc_id int, text string")
    assert [r.licenses for r in scan_licenses(rows, templates=(("Harbour-2", "Harbour Terms 2"),)).orderBy("doc_id").collect()] == [["Harbour-2"], []]
