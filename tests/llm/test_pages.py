"""Pages with open elements, odd names, teasers and stray tags, made up for the tests."""

import time

from starweave.llm.page_text import main_text

STORY = [f"Paragraph {i} tells of the river and the old town, and of all who live there." for i in range(6)]
TEXT = "".join(f"<p>{p}</p>" for p in STORY)


def test_paragraphs_and_items_end_without_a_tag():
    assert main_text(f"<article><h1>T</h1><p class=comments>3 comments{'<p>'.join(['', *STORY])}</article>") == "\n".join(
        ["T", *STORY]
    )
    items = "<ul><li class=share>Share it<li>One long item of the list<ul><li>inner</ul> goes on<li>Two</ul>"
    assert main_text(f"<article>{TEXT}{items}</article>").split("\n")[6:] == [
        "One long item of the list", "inner", "goes on", "Two"
    ]
    cells = "<table><tr><td class=ad>Buy!<td>First cell<tr><td>Second<table><tr><td>within</table><td>Third</table>"
    assert main_text(f"<article>{TEXT}{cells}</article>").split("\n")[6:] == ["First cell", "Second", "within", "Third"]
    terms = "<dl><dt class=promo>Offer<dd>A meaning<dt>Word<dd>Its meaning</dl>"
    assert main_text(f"<article>{TEXT}{terms}</article>").split("\n")[6:] == ["A meaning", "Word", "Its meaning"]


def test_names_of_several_words():
    for name in ("commentList", "discussion", "postComments", "relatedStories", "comment-list"):
        beside = f"<div class={name}><p>{'I agree with it. ' * 60}</p></div>"
        assert main_text(f"<body><div>{TEXT}</div>{beside}</body>") == "\n".join(STORY)
    assert main_text(f"<article>{TEXT}<div class=adBox>Buy it now!</div></article>") == "\n".join(STORY)


def test_teasers_beside_the_article_are_left_out_but_parts_of_it_stay():
    teaser = "<article><h2><a href=/b>Another story</a></h2><p>It tells of something else, in one line.</p></article>"
    assert main_text(f"<main>x</main><div><article>{TEXT}</article>{teaser * 3}</div>") == "\n".join(STORY)
    part = "<article><h2>The end</h2><p>So it was.</p></article>"
    assert main_text(f"<div><article>{TEXT}</article>{part}</div>") == "\n".join([*STORY, "The end", "So it was."])
    assert main_text(f"<div><article>{TEXT}</article><article><a>By us</a>{TEXT}</article></div>") == "\n".join(
        [*STORY, "By us", *STORY]
    )


def test_stray_end_tags_cost_nothing():
    start = time.perf_counter()
    page = f"<div><article>{'<b>' * 50_000}{'</i></div>' * 50_000}{TEXT}</article></div>"
    assert main_text(page) == "\n".join(STORY)
    assert time.perf_counter() - start < 5
