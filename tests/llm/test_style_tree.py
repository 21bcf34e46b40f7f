from touchline.llm.style_tree import main_text, page_blocks


def test_article_without_its_surroundings():
    # A made-up page with the usual surroundings and some missing end tags.
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>No</p>";</script></head><body>
    <header>No</header><nav><ul><li>No<li>No</ul></nav><div class="cookie-notice">No</div>
    <article><h1>Title &amp;  more</h1><p>First <b>bold</b>
      line<br>goes on<p>Second&nbsp;one<aside>No</aside><form>No<input></form>
      <div class="comments"><p>No</p></div><ul><li>Item<li>Last</ul></article>
    <div id="sidebar">No</div><footer>No</footer></body></html>"""
    assert [text for _, _, text in page_blocks(page)] == [
        "Title & more", "First bold line goes on", "Second one", "Item", "Last"
    ]


def test_main_text_stays_inside_what_looks_like_a_frame():
    # Made-up pages.
    story = "<p>" + "A long story. " * 20 + "</p>"
    wanted = " ".join(("A long story. " * 20).split())

    def texts(page):
        return [text for _, _, text in page_blocks(page)]

    assert texts(f'<body><div class="has-sidebar">{story}<div class="sidebar">No</div></div></body>') == [wanted]
    assert texts(f'<body><div id="page" class="no-sidebar">{story}</div><div>{story}</div></body>') == [wanted] * 2
    assert texts(f'<body><div class="widget">{story}<div class="ad">No</div></div></body>') == [wanted]
    assert texts(f'<body><form action="/">{story}<form><input>No</form></form></body>')[:1] == [wanted]
    assert texts(f"<html><head><title>No</title><meta charset=utf-8><body>{story}</body></html>") == [wanted]
    assert texts(f"<html><head><title>No</title>{story}</html>") == [wanted]
    assert texts(f"<body><article>Read this too</article><div>{story}</div></body>") == ["Read this too", wanted]
    assert texts(f'<body><div>Short story</div><div class="comments">{story}</div></body>') == ["Short story"]


def test_frame_of_a_site_is_removed(spark):
    pages = [
        (i, f"http://a.example/{i}", f"<div class=x><p>Our shop is open from nine to five</p></div><div class=y><p>Story {i} " + f"tells{i} " * 30 + "</p></div>")
        for i in range(12)
    ]
    odd = [(90, None, None), (91, "no address", "<p>plain"), (92, "http://b.example/", ""), (92, "http://b.example/", "")]
    frame = spark.createDataFrame([(*row, "x") for row in pages + odd], "page_id long, url string, html string, text string")
    got = main_text(frame).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(pages) + len(odd)
    assert all(texts[i].startswith(f"Story {i} tells") and "shop" not in texts[i] for i in range(12))
    assert texts[90] == texts[92] == "" and texts[91] == "plain"
    assert main_text(frame.limit(0)).count() == 0


def test_repeated_notice_beside_the_text_is_removed(spark):
    # Made-up pages: one site has the notice inside the article, the other its menu next to the story.
    def story(i):
        return f"Story {i} " + f"tells{i} " * 30

    rows = [
        (i, f"http://a.example/{i}", f"<article><p>{story(i)}</p><div class=x7>Sign up today</div><p>End {i}</p></article>")
        for i in range(8)
    ] + [(i, f"http://b.example/{i}", f"<body><div>Home Shop Help</div><div>{story(i)}</div></body>") for i in range(8, 16)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: story(i).strip() + (f"\nEnd {i}" if i < 8 else "") for i in range(16)}
