"""Repeated lines and the main text of web pages."""

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from giftlens.llm import lines, web_pages
from tests.llm.conftest import PROSE


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(1, 3))
def test_banded_distance_equals_the_full_matrix(a, b, limit):
    assert lines.within(a, b, limit) == (distance(a, b) <= limit)
    assert lines.within(*lines.same_ends_removed(a, b), limit) == (distance(a, b) <= limit)


def test_lines_within_two_edits_share_a_segment_key():
    pick = random.Random(5)
    for _ in range(500):
        length = pick.randint(21, 70)
        a = "".join(pick.choice("abcd") for _ in range(length))
        b = list(a)
        for _ in range(1 if length < 42 else 2):
            place = pick.randrange(len(b))
            b[place : place + pick.randint(0, 1)] = pick.choice(["", "x", "y"])
        a, b = sorted((a, "".join(b)), key=len)
        a, b = a.encode("utf-32-le"), b.encode("utf-32-le")
        assert set(lines.segment_keys(a)[0]) & set(sum(lines.segment_keys(b), []))


def test_ids_of_lines_within_two_edits_differ_little():
    a = "The same sentence, é, 漢字 and 😀, with enough letters."
    texts = f"short\n{a}\n\n{a[:9]}{a[10:]}\n{a[:20]}xy{a[22:]}\n{a}"
    found = list(lines.worded_lines(texts))
    assert [(n, raw.decode("utf-32-le")) for n, _, raw in found] == [(n, t) for n, t in enumerate(texts.split("\n")) if t]
    ids = [value & (1 << 64) - 1 for _, value, _ in found[1:]]
    assert ids[0] == ids[-1] and len(set(ids)) == 3
    assert all(0 < ((ids[0] ^ other) >> 24).bit_count() <= lines.PAIR_BITS_CHANGED for other in ids[1:3])
    assert not list(lines.worded_lines(None)) and not list(lines.worded_lines("\n \t\n"))
    assert len({value for _, value, _ in lines.worded_lines("a\nb\na\n\na")}) == 2


def test_copies_and_near_copies_stay_in_their_first_place(docs, odd_rows):
    near = PROSE.replace("lazy", "lazi")
    rows = [(3, f"{PROSE}\nown"), (1, f"short\n{near}"), (2, f"{near}\nshort"), (5, PROSE), (6, None), (7, "")]
    got = {(r.doc_id, r.line_no): (r.first_doc_id, r.n_copies, r.n_links, r.kept) for r in lines.line_classes(docs(rows)).collect()}
    long = {(3, 0): (3, 2, 1, False), (1, 1): (1, 2, 1, True), (2, 0): (1, 2, 1, False), (5, 0): (3, 2, 1, False)}
    assert got == long | {(3, 1): (3, 1, 0, True), (1, 0): (1, 2, 0, True), (2, 1): (1, 2, 0, False)}
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(rows)).collect()}
    assert left == {3: "own", 1: f"short\n{near}", 2: "short", 6: None, 7: ""}
    assert lines.drop_repeated_lines(docs(odd_rows)).columns == docs(odd_rows).columns
    assert lines.line_classes(docs([])).count() == 0


def test_short_lines_go_only_where_many_texts_have_them(docs):
    rows = [(i, f"All rights reserved.\nown {i}\nSee also" if i < 4 else f"All rights reserved{'.!'[i == 8]}\nown {i}") for i in range(9)]
    got = {(r.doc_id, r.line_no): (r.n_copies, r.n_links, r.kept) for r in lines.line_classes(docs(rows)).collect()}
    assert len(got) == 22 and got[0, 0] == (8, 1, True) and got[7, 0] == (8, 1, False) and got[8, 0] == (1, 1, False) and got[3, 2] == (4, 0, False)
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs(rows)).collect()}
    assert left == {i: t if i in (0, 8) else t.split("\n", 1)[1] for i, t in rows}


# A page made up for the test.
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>{PROSE}.<br>Next&nbsp;line.<p>{PROSE}, twice.</p><script>var a = "</p>";</script>
<div class="ad">Buy now, today.</div><section id="comments"><p>First! {PROSE}</p></section></article><footer>&copy; me</footer>"""


def test_main_text_leaves_out_all_but_the_article(spark):
    want = f"A & B\n\n{PROSE}. Next line.\n\n{PROSE}, twice."
    assert web_pages.main_text(PAGE) == want
    assert web_pages.main_text(PAGE.replace("article", "div")) == want
    assert web_pages.main_text(PAGE.replace("<article>", "<main><article>").replace("</article>", "</article></main>")) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (4, "u", "<a" * 5000)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in web_pages.extract_main_text(pages).collect())[:3] == [(1, len(want)), (2, 0), (3, 0)]


def test_layout_names_and_figures_hide_no_text():
    want = web_pages.main_text(PAGE)
    for tag in ("article", "div"):
        page = PAGE.replace("<article>", f'<div class="has-sidebar"><{tag}>').replace("</article>", f'</{tag}><div class="sidebar">Ads, ads.</div></div>')
        assert web_pages.main_text(page) == want
    thread = f'<div class="comments">{f"<article><p>{PROSE}.</p></article>" * 9}</div><footer>'
    assert web_pages.main_text(PAGE.replace("<footer>", thread)) == want
    figure = "<figure><img src=x><pre>a = 1</pre><figcaption>Code, short.</figcaption></figure><script>"
    assert web_pages.main_text(PAGE.replace("<script>", figure)) == f"{want}\n\na = 1\n\nCode, short."


def test_link_lists_and_adverts_inside_the_article_are_left_out():
    links = "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(5))
    for more in (1, 60):
        text = f"<p>{PROSE}, again.</p>" * more
        table = "<h2>Sizes</h2><table><tr><td>Small<td>1</table><p>Short.</p>"
        page = f'<body><article><h1>Title</h1>{text}<div class="x7">Buy now</div>{text}{table}<h3>More</h3><ul>{links}</ul></article>'
        want = ["Title", *[f"{PROSE}, again."] * 2 * more, "Sizes", "Small", "1", "Short."]
        assert web_pages.main_text(page).split("\n\n") == want


def test_sections_of_an_article_may_be_named_like_layout():
    want = web_pages.main_text(PAGE)
    for labels in ('id="related-work"', 'class="search"', 'class="social navigation"'):
        section = f"<section {labels}><h2>Earlier work</h2><p>{PROSE}, before.</p></section><script>"
        assert web_pages.main_text(PAGE.replace("<script>", section)) == f"{want}\n\nEarlier work\n\n{PROSE}, before."
        links = f"<div {labels}><p>See also:</p><a href=/a>{PROSE}, again.</a></div><script>"
        assert web_pages.main_text(PAGE.replace("<script>", links)) == want
    advert = f'<div class="ad related"><p>{PROSE}, now cheaper.</p></div><script>'
    assert web_pages.main_text(PAGE.replace("<script>", advert)) == want


def test_deep_pages_take_time_in_proportion():
    page = "<body><article>" + "".join(f"<div>{i} {PROSE}." for i in range(20_000))
    start = time.monotonic()
    text = web_pages.main_text(page + "</p>" * 20_000)
    assert time.monotonic() - start < 20
    assert text.split("\n\n") == [f"{i} {PROSE}." for i in range(20_000)]
