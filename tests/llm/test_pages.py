"""URL rules, page text and licences on small made-up rows."""

import re

import numpy as np

from civicmart.llm import html_text, licenses, url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("org", "", "block"), ("org", "/a", "allow")]


def brute_force(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [None, "", "example.com/en/", "http://Example.com/en/x", "https://www.example.com/en/", "https://a.www.example.com/en/?q", "http://example.com", "http://example.com?x=/en/",
            "http://badexample.com/en/", "ftp://x.net/es/1#top", "http://net/es", "http://x.org", "http://x.org/ab/c", "http://x.org/b", "http://com/", "a://b://c.com/", "http://x.com/" + "a/" * 5000]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(3, urls[3])], "page_id long, url string").selectExpr("*", "'x' as rule", "'y' as key")
    got = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == brute_force(urls[row.page_id])
    none = url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in none.collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy %d</div>
<article><h1>Tom &amp; Ann%d</h1><p>One <b>bold</b>,\n\t two<br>three &lt;b&gt; caf&eacute;.<p>Next<form><input>Sign up</form><div class='comments'><p>First!</p></div></article>
<aside>More</aside><footer>&copy; site</footer></body></html>"""


def test_article_text_without_what_surrounds_it(spark):
    pages = [(k, "http://a.com/1", PAGE % (k, k)) for k in range(3)] + [(3, None, None), (4, "", ""), (5, "http://b.com", "plain &amp; simple"), (6, "http://a.com/2", "<article><p>cut of")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as row")).collect()}
    for k in range(3):
        assert got[k] == f"Tom & Ann{k}\n\nOne bold, two three <b> café.\n\nNext"
    assert [got[k] for k in range(3, 7)] == ["", "", "plain & simple", "cut of"]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_runs_that_other_pages_of_the_host_repeat_go():
    template = "<div>Welcome to the best site of all sites</div><div>%s</div><div>Call us now under number one two three</div>"
    own = ["unique words of the first page only here", "quite another text on this second page here"]
    assert html_text.main_texts([template % x for x in own]) == own
    assert html_text.main_texts([template % own[0]]) == ["\n\n".join(re.findall(">([^<]+)<", template % own[0]))]


def test_repeated_runs_are_found_across_all_parts_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(html_text, "PAGES", 2)
    rows = [(k, f"http://{'ab'[k % 2]}.com/{k}", f"<div>own{k} " + " ".join(f"w{k}x{j}" for j in range(8)) + f"</div><div>shared by two pages of one host {k % 20}</div>") for k in range(40)]
    for parts in (1, 7):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
        assert got == {k: f"own{k} " + " ".join(f"w{k}x{j}" for j in range(8)) for k in range(40)}


def test_a_menu_is_known_from_pages_that_mark_it(spark, monkeypatch):
    """One page of the made-up host marks its menu; on the other the same words stand in a plain block."""
    menu = "home news sports weather culture contact about"
    html = [f"<nav>{menu}</nav><article><p>The article of this page.</p></article>", f"<div>{menu}</div><div>what only the other page of them says</div>"]
    expected = ["The article of this page.", "what only the other page of them says"]
    assert html_text.main_texts(html) == expected
    for rows in (1, 1000):
        monkeypatch.setattr(html_text, "ROWS", rows)
        pages = spark.createDataFrame([(k, "http://a.com/x", h) for k, h in enumerate(html)], "page_id long, url string, html string")
        assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == expected


def test_runs_that_differ_in_one_token_are_distinct():
    """Among so many made-up tokens, some share their short number."""
    runs = np.concatenate([html_text.suffixes([(f"posted as number {k} on this", False, False)]) for k in range(6000)])
    assert len(np.unique(runs[:, :2], axis=0)) < len(np.unique(runs, axis=0)) == 6000


def test_the_whole_table_gives_what_one_host_gives(spark, monkeypatch):
    """Many tasks and small chunks, a run that all pages have, copies, and pages that add nothing."""
    monkeypatch.setattr(html_text, "ROWS", 16)
    shared = "<div>every single page of this host says just this</div>"
    html = [f"{shared}<div>page {k} " + " ".join(f"w{k % 50}y{j}" for j in range(9)) + "</div>" for k in range(60)]
    html += [html[3], html[3], f"<article>kept {shared}</article>", f"<nav>every single page of this host</nav><article>own</article>", "", "two words"]
    rows = [(k, "http://a.com/x", h) for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(9)
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert [got[k] for k in range(len(html))] == html_text.main_texts(html)
    assert got[0] == "page 0" and got[22] == "page 22 " + " ".join(f"w22y{j}" for j in range(9))


def test_elements_are_known_by_their_whole_name():
    """Tags that only begin like an element without text, and one that closes itself, swallow nothing."""
    for start in ("<svg viewBox='0 0 1 1'/>", "<svg/>", "<button-group>", "<title-bar>", "<select-all x=1>"):
        assert html_text.main_texts([f"<main>{start}<p>Kept.</p><svg><text>no</text></svg><button>no</button></main>"]) == ["Kept."]


def test_copies_of_a_page_keep_their_text():
    page = "<div class=ad>Buy %d</div><div>unique words of the first page only here</div><div>Call us now under number one two three</div>"
    other = "<div>quite another text on this second page here</div><div>Call us now under number one two three</div>"
    own = "unique words of the first page only here"
    assert html_text.main_texts([page % 1, page % 2]) == [own + "\n\nCall us now under number one two three"] * 2
    assert html_text.main_texts([page % 1, other, page % 2]) == [own, "quite another text on this second page here", own]


def test_what_surrounds_the_main_text_does_not_hide_it():
    text = "<p>The main text of this page.</p>"
    for page in ("<form id=aspnetForm><nav>Home</nav><article>%s</article></form>", "<div class='content has-sidebar'><article>%s</article></div>", "<div class=sidebar><main>%s</main></div>",
                 "<form id=form1><div class='nav'>Home</div><div>%s</div></form>", "<main><form id=form1>%s</form><form>Sign up</form></main>", "<div class='no-comments'>%s</div>"):
        assert html_text.main_texts([page % text]) == ["The main text of this page."]


def test_licences_by_their_sentences(spark):
    known = licenses.TEXTS
    mit = ". ".join(known[k] for k in ("mit-grant", "mit-notice", "as-is")) + "."
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore. Licensed under the Apache License, Version 2.0."), (2, mit.upper()), (3, known["mit-grant"] + ". Other words. " + known["mit-notice"]),
            (4, None), (5, ""), (6, "MIT"), (7, "Licensed under CC BY-NC 4.0."), (7, "Licensed under CC BY-NC 4.0.")]
    got = licenses.recognise_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.occurrence, r.license, len(r.sentence_ids)) for r in got) == [
        (1, 1, "MIT", 1), (1, 2, "Apache-2.0", 1), (2, 1, "MIT", 3), (7, 1, "CC-BY-NC-4.0", 1), (7, 1, "CC-BY-NC-4.0", 1)]


MIT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD = """Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
APACHE = """   Copyright 2020 Somebody

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY.
"""


def test_standard_notices_as_files_have_them(spark):
    gpl2 = GPL.replace("software:", "software;").replace("version 3", "version 2")
    texts = {"MIT": MIT, "BSD-3-Clause": BSD, "BSD-2-Clause": BSD[:BSD.index("3. ")], "Apache-2.0": APACHE, "GPL-3.0-or-later": GPL, "GPL-2.0-or-later": gpl2}
    rows = []
    for name, text in texts.items():
        commented = "/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */"
        rows += [(name, x) for x in (text, text.replace("\n", "\r\n"), " ".join(text.split()), commented, "A heading\n" + text)]
    rows.append(("MIT", "A heading without a full stop\nReleased under the MIT License\nand more"))
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.recognise_licenses(docs).collect())
    assert got == [(k, name) for k, (name, _) in enumerate(rows)]


def test_further_licences_and_short_forms(spark):
    gnu = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."
    rows = [
        ("This project is licensed under the MIT License.", "MIT"), ("It is released under the MIT License - see the LICENSE file for details.", "MIT"), ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
        (gnu, "LGPL-2.1-or-later"), (GPL.replace("General", "Affero General"), "AGPL-3.0-or-later"), ("Distributed under the terms of the GNU GPLv3.", "GPL-3.0-only"), ("available under the GPLv2+", "GPL-2.0-or-later"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"), ("SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later"), ("// SPDX-License-Identifier: LGPL-3.0-only", "LGPL-3.0-only"), ("SPDX-License-Identifier: GPL-2.0 */", "GPL-2.0-only"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("SPDX-License-Identifier: CC0-1.0", "CC0-1.0"),
        ("To the extent possible under law, the person who associated CC0 with\nthis work has waived all copyright and related or neighboring\nrights to this work.", "CC0-1.0"),
        ("Text licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"), ("licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"), ("Licensed under Apache 2.0", "Apache-2.0"),
        ("This is not licensed under the MIT License.", None), ("Licensed under the Mitchell terms.", None), ("the MIT campus", None), ("licensed under the", None)]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.recognise_licenses(docs).collect()}
    assert [(text, got.get(k)) for k, (text, _) in enumerate(rows)] == rows
