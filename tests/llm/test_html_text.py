"""Main-text extraction on pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from transitflow.llm.html_text import main_text, page_texts_job

LONG = "Words of the story go on and on for quite a while, so that a reader has a lot to read in this part of it. "
PARTS = [LONG * 2, "Short.", LONG]
STORY = " ".join(" ".join(PARTS).split())
BLOCKS = "".join(f"<p>{p}</p>" for p in PARTS)


@pytest.mark.parametrize("html", [
    f"<html><head><title>No</title><script>var a='</p>';</script></head><body><nav>menu</nav><article>{BLOCKS}</article><footer>end</footer>",
    f"<body><div><a href=x>Home</a> <a href=y>News</a></div><div id='content'>{BLOCKS}</div><div><p>Imprint</p></div></body>",
    f"<body><header>Site</header><main>{PARTS[0]}<br><br>{PARTS[1]}<div class='ad-box'>Buy!</div><form>Name <input></form>{PARTS[2]}</main><aside>More</aside>",
    f"<article>{BLOCKS}<section class='post-comments'><h2>2 comments</h2><p>{LONG}</p></section></article>",
    f"<ul class=menu><li>a<li>b</ul><div class='has-sidebar'>{BLOCKS.replace('</p>', '')}<div role=complementary>{LONG}</div></div>",
])
def test_only_the_story_stays(html):
    assert main_text(html) == STORY


def test_a_story_beside_an_article_teaser_stays():
    teaser = "<article><h3>More news</h3><p>A short teaser.</p></article>"
    assert main_text(f"<body><div>{BLOCKS * 3}</div>{teaser}") == main_text(f"<body>{teaser}<div>{BLOCKS * 3}</div>") == " ".join([STORY] * 3)
    assert main_text(f"<body><div><p>{LONG}</p></div><article>{BLOCKS}</article><div>Imprint</div>") == STORY


def test_names_that_tell_the_subject_remove_nothing():
    assert main_text(f"<article class='post tag-search'><h2 id='social-impact'>Social impact</h2>{BLOCKS}</article>") == f"Social impact {STORY}"
    assert main_text(f"<main><section id='social-impact'><h2>Social <i>impact</i></h2>{BLOCKS}</section></main>") == f"Social impact {STORY}"
    assert main_text(f"<main>{BLOCKS}<section id='comments'><h2>Comments</h2><p>{LONG}</p></section></main>") == STORY


def test_text_that_dives_inside_an_article_ends_there():
    links = "".join(f"<li><a href=x>More about {w}</a></li>" for w in ("cats", "dogs", "birds", "fish"))
    assert main_text(f"<article>{BLOCKS}<ul>{links}</ul></article>") == STORY
    assert main_text(f"<article><ul>{links}</ul>{BLOCKS}</article><div><ul>{links}</ul></div>") == STORY
    assert main_text(f"<article><h1><a href=x>Title</a></h1>{BLOCKS}</article>") == f"Title {STORY}"


def test_no_markup_stops_a_page():
    for odd in ("<![ x]>", "<![foo[bar]]>", "<![CDATA[x]]>", "<!>", "<!-->", "<!--->", "<!-- a > b --!>", "<!doctype html>", "<?php echo 1 ?>", "</>", "<!ELEMENT x>"):
        assert main_text(f"<article>{BLOCKS}{odd}</article>") == main_text(f"<article>{odd}{BLOCKS}</article>") == STORY
    assert main_text(f"<article>{BLOCKS}<!-- <p>open comment</p>") == STORY
    rng = random.Random(6)
    parts = ["<", ">", "<!", "<![", "]]>", "--", "<!--", "-->", "<p", "<p>", "</p>", " a='", "'", '"', "=", "&", "&#", "&#x110000;", "&amp", ";", "/", "<script>", "</script", "<style>",
             "<a href=x>", "</a>", "word ", "<article>", "</article>", "<?", "<h1 id='a'>", "\x00", "é", "<textarea>", "<title>", "<plaintext>"]
    for _ in range(5000):
        page = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert isinstance(main_text(page), str) and isinstance(main_text(f"<article>{BLOCKS}</article>{page}"), str)


def test_blocks_references_and_odd_markup():
    assert main_text("<article><h1>A&amp;B</h1><p> caf&eacute;\n\t au&nbsp;lait </p><ul><li>x<li>y</ul><p><b>un<i>closed<p>1 &lt; 2</article>") == "A&B café au lait x y unclosed 1 < 2"
    assert main_text("plain text") == "plain text"
    assert main_text("") == main_text("<html><body></body></html>") == main_text("<nav>only a menu</nav>") == ""
    assert main_text("<article>cut <b off") in ("cut", "cut <b off")
    assert main_text("<article>" + "<p>long</p>" * 20000) == " ".join(["long"] * 20000)


def test_job(spark, tmp_path):
    rows = [(1, None, None, "x"), (2, "u", "<article>Ü b</article>", None), (2, "u", "<article>Ü b</article>", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted((tuple(r) for r in page_texts_job(spark, str(tmp_path)).collect()), key=str) == [(1, None, "", 0), (2, "u", "Ü b", 3), (2, "u", "Ü b", 3)]
