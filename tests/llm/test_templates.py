"""Tests for HTML parsing, template inference and article extraction. All pages are synthetic."""

import json
from collections import Counter, defaultdict
from random import Random

import pytest

from sectorflow.llm.markup import Page
from sectorflow.llm.slots import Template, extract_article_text
from sectorflow.llm.templates import infer_templates, extract_main_text, outline_pages
from sectorflow.operators import groups
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        (
            "<P>a &amp;lt; b&#33; <b>c</b>d\n\te<br>f<p>1 < 2 &copy",
            "a &lt; b! cd e f\n\n1 < 2 ©",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='>'>yes",
            "yes",
        ),
        (
            "<header>h</header><nav>n</nav><article><h1>a</h1><aside>s</aside><p>b</article><footer>f",
            "a\n\nb",
        ),
        (
            "<article><p>a<div class='ad'>x</div><form>y</form><p>b<section id=comments><article>z",
            "a\n\nb",
        ),
        (
            "<article><header><h2>a</h2><p>lead</p></header><p>b</p><footer>tags</footer>",
            "a\n\nlead\n\nb",
        ),
        (
            "<div class='layout with-sidebar'><h2>a</h2><p>b</p><div class=cookie-banner><p>x</div></div>",
            "a\n\nb",
        ),
        (
            "<article class='post tag-social-media'><p>a</article><div class='related-posts'><p>x",
            "a",
        ),
        (
            "<article><section id=market-share><p>a</section><h2 id=related-work>b</h2></article>",
            "a\n\nb",
        ),
        (
            "<p>It closed at <span class='share-price'>412</span> <i class=share>yen</i>.",
            "It closed at 412 yen.",
        ),
        (
            "<article><p>a<ul><li><a>b</a></ul><table><tr><td><a>c</a></table></article>",
            "a\n\nb\n\nc",
        ),
        (
            "<div><p>a</p><table><tr><td>the heaviest cell<td><a>c</a></table></div>",
            "a\n\nthe heaviest cell\n\nc",
        ),
        (
            "<h2>a</h2><div><p>the story</div><ol><li>b</ol><ul><li><a>menu</a> |</ul>",
            "a\n\nthe story\n\nb",
        ),
        (
            "<div><article><p>one</article></div><div><p>x</p><article><p>two</article></div>",
            "one\n\ntwo",
        ),
        (
            "<main><div><p>the story</div><div><p>on</div></main><div><p>x</div>",
            "the story\n\non",
        ),
        (
            "<p>a <button>x</button><span hidden><span>y</span>z</span>b<p style='display: none'>c",
            "a b",
        ),
        (
            "<form><div class='has-sidebar'><main><p>a</main><div class=sidebar></div></div></form>",
            "a",
        ),
        (
            "<h1>a</h1><div><p>long enough<li><a>c</a></div><div>d</div><p><a>menu</a>",
            "a\n\nlong enough\n\nc",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></div></p>d<!-- never closed",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<div><h1>a</h1><p>the story</p></div><div><p>ends</p></div>",
            "a\n\nthe story\n\nends",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        pytest.param(
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";<a href='",
            "deep \ufffd",
            id="deep",
        ),
    ],
)
def test_extracts_article_from_markup_without_template(html, text):
    assert extract_article_text(Page(html), Template(None)) == text


def test_equivalence_class_must_be_complete_and_properly_nested():
    template = Template(
        json.dumps(
            {
                "classes": [
                    {"class": 7, "tokens": [1, 2, 3]},
                    {"class": 8, "tokens": [4, 5]},
                ]
            }
        )
    )
    slots, orders = template.match([9, 1, 9, 2, 4, 9, 5, 4, 5, 9, 3])
    assert [slot for slot in slots if slot is not None] == [0, 1, 4, 2]
    assert orders == {(7, hash((1, 2, 3))), (8, hash((4, 5)))}
    assert (8, None) in template.match([1, 4, 2, 5, 3])[1] and (
        7,
        None,
    ) in template.match([1, 2])[1]


def make_site_without_markup_hints(rng, host, n_pages, box_moves=False):
    """Yield (url, html, expected text) for pages whose boilerplate is detectable only by repetition."""
    about_text = prose(rng, 400)
    for i in range(n_pages):
        blocks = [
            prose(rng, 5),
            *(prose(rng, 40) for _ in range(i and rng.randint(1, 5))),
        ]
        paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
        divs = [
            f"<div id=a><p>{about_text}</p><h4>{prose(rng, 12)}</h4></div>",
            f"<div id=b><h2>{blocks[0]}</h2><p>Print this page</p>{paragraphs}<h6>All rights reserved</h6></div>",
        ]
        body = "".join(divs[:: -1 if box_moves and i % 2 else 1])
        yield f"http://{host}/{i}", f"<html><body>{body}</body></html>", "\n\n".join(
            blocks
        )


def make_site_with_comments(rng, host, n_pages):
    """Yield (url, html, expected text) for pages with an article split across two divs of unequal size.

    The article sits between a sidebar and long comments, neither of which has an identifying tag or attribute.
    """
    for i in range(n_pages):
        title = prose(rng, 4)
        opening = prose(rng, 70)
        closing = prose(rng, 10)
        comments = "".join(f"<div><p>{prose(rng, 200)}</p></div>" for _ in range(i % 4))
        article = (
            f"<div><h1>{title}</h1><p>{opening}</p></div><div><p>{closing}</p></div>"
        )
        html = f"<body><div><h3>Popular</h3><p>{prose(rng, 90)}</p></div>{article}<div>{comments}</div></body>"
        yield f"http://{host}/{i}", html, f"{title}\n\n{opening}\n\n{closing}"


def test_template_classes_group_tokens_by_occurrence_vector(spark):
    rng, codes_by_vector = Random(2), defaultdict(set)
    htmls = [html for _, html, _ in make_site_with_comments(rng, "a.test", 20)]
    counts = [Counter(token.code for token in Page(html).tokens) for html in htmls]
    for code in set().union(*counts):
        codes_by_vector[tuple(count[code] for count in counts)].add(code)
    rows = [("a.test", rng.getrandbits(63), html) for html in htmls + htmls[:1] * 30]
    pages = table(spark, "host string, page_key long, html string", rows)
    (template,) = infer_templates(outline_pages(pages)).collect()
    expected = {
        frozenset(codes)
        for vector, codes in codes_by_vector.items()
        if sum(map(bool, vector)) > 1
    }
    assert {
        frozenset(token_class.tokens) for token_class in template.classes
    } == expected and len(expected) == 4


@pytest.mark.parametrize("broadcast_bytes", [groups.BROADCAST_BYTES, 0])
def test_removes_host_boilerplate_and_preserves_articles(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    cases = [
        *make_site_without_markup_hints(rng, "a.test", 30),
        *make_site_without_markup_hints(rng, "b.test", 5),
    ]
    assert all(
        extract_article_text(Page(html), Template(None)) != text
        for _, html, text in cases
    )
    cases += make_site_without_markup_hints(rng, "moving.test", 12, box_moves=True)
    cases += [
        (f"http://copies.test/{i}", "<h1>same</h1><p>everywhere", "same\n\neverywhere")
        for i in range(6)
    ]
    for i in range(20):
        blocks = [prose(rng, 9), *["A line that many articles quote"][: i % 4]]
        cases.append(
            (
                f"http://quoting.test/{i}",
                "<p>" + "<p>".join(blocks),
                "\n\n".join(blocks),
            )
        )
    cases += make_site_with_comments(rng, "comments.test", 30)
    for i, paragraph in enumerate(
        [prose(rng, 30)] * 4 + [prose(rng, 30) for _ in range(3)]
    ):
        html = f"<nav>{i}</nav><article><p>{paragraph}</p>{'<blockquote>quoted</blockquote>' * (i < 4)}</article>"
        cases.append(
            (f"http://tracked.test/a?utm={i}", html, paragraph + "\n\nquoted" * (i < 4))
        )
    long_text = prose(rng, 100_000)
    cases += [
        (None, f"<p>{long_text}", long_text),
        ("http://a.test/null", None, ""),
        ("junk", "", ""),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(page_id, *case[:2]) for page_id, case in rows]),
        "host",
        "text",
        "template",
    )
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, (url, _, text) in rows],
    )
