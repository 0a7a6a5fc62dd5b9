"""Page layouts that name-based rules alone get wrong; all pages are invented."""

from __future__ import annotations

import time

from pagewatch.llm.main_text import extract, weigh

WEIGHTS = weigh({"p": 50, "/p": 50, "b": 5, "/b": 5}, {"li": 60, "/li": 60, "a": 60, "/a": 60, "ul": 9, "/ul": 9})
TEXT = "<h1>Rivers</h1>" + "<p>Some plain words about rivers and boats.</p>" * 6
WANTED = "\n\n".join(["Rivers", *["Some plain words about rivers and boats."] * 6])


def test_class_names_that_only_contain_a_mark_hide_nothing():
    for names in ("social-science header-image", "menuetto", "widget"):
        assert extract(f'<body><div class="{names}"><article>{TEXT}</article></div></body>', WEIGHTS) == WANTED


def test_what_stands_outside_a_named_article_is_left_out():
    page = f"""<body><div>The Daily River</div><div class=consent-box>We store cookies here</div><main>{TEXT}</main>
    <div>You may like <a href=/2>Lakes and their boats</a></div><p>Copyright 2020 The Daily River</p></body>"""
    assert extract(page, WEIGHTS) == WANTED


def test_an_advert_longer_than_the_article_is_left_out():
    page = "<body><div class=ad>Buy this boat today, it is cheap and fast</div><article><p>Short news.</p></article></body>"
    assert extract(page, WEIGHTS) == "Short news."


def test_long_reader_comments_are_left_out():
    comments = "<p>I like rivers more than lakes and seas.</p>" * 50
    assert extract(f"<body><div>{TEXT}</div><div class=comments>{comments}</div></body>", WEIGHTS) == WANTED


def test_a_small_named_element_does_not_hide_the_page():
    assert extract(f"<body><main>Search here</main>{TEXT}</body>", WEIGHTS).endswith(WANTED)


def test_broken_markup_takes_linear_time():
    for piece in ("<a ", "<!", "<script ", "<a '", '<a "', "<i></b>", "</a", "<div class='", "<"):
        start = time.perf_counter()
        extract(piece * 60_000, WEIGHTS)
        assert time.perf_counter() - start < 5, piece
