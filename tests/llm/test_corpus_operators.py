"""Corpus operators on small rows that the tests build, odd ones included: nulls, blanks, repeats, long texts."""

from __future__ import annotations

import random
import time

import pytest

from savorank.llm import warc
from savorank.llm.decontamination import find_leaks
from savorank.llm.html_text import extract_text, main_text
from savorank.llm.near_duplicates import near_duplicates
from savorank.llm.quality_classifier import classify_documents
from savorank.llm.quality_rules import judge_quality
from savorank.llm.repeated_passages import remove_repeats
from savorank.llm.source_mixing import mix_sources
from savorank.llm.url_rules import apply_url_rules
from savorank.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, measures string, leaks string, size string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: a base with an exact copy, a near copy and a quote of it, and odd rows."""
    base = sentence(1, 120)
    near = base.rsplit(" ", 3)[0] + " other ending here"
    texts = {0: base, 1: sentence(2, 80), 2: base, 3: near, 4: None, 5: "", 6: " \n\t", 7: "word", 8: "WORD",
             9: sentence(3, 40) + " " + base[100:400], 10: "long " * 40_000, None: sentence(4, 60)}
    rows = [(i, t, None if i == 1 else "en", None if i in (1, 5) else "ab"[(i or 0) % 2], "x", "x", "x", "x")
            for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[1:2], SCHEMA)  # one row comes twice


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


def test_near_duplicates(documents):
    found = near_duplicates(documents)
    assert found.count() == documents.count()
    groups = {i: r.component_id for i, r in by_id(found).items()}
    assert [groups[i] for i in range(11)] == [0, 1, 0, 0, 4, 5, 6, 7, 7, 9, 10]
    assert by_id(found)[4].n_shingles == 0 and by_id(found)[7].n_shingles == 1
    assert near_duplicates(documents.limit(0)).count() == 0


def test_remove_repeats_equals_brute_force(documents):
    found = by_id(remove_repeats(documents))
    seen: set[bytes] = set()
    for i, text in sorted((r.doc_id, (r.text or "").encode()) for r in documents.where("doc_id is not null").distinct().collect()):
        gone = set()
        for at in range(len(text) - 99):
            piece = text[at:at + 100]
            if piece in seen:
                gone.update(range(at, at + 100))
            seen.add(piece)
        assert found[i].kept == bytes(b for at, b in enumerate(text) if at not in gone), i
        assert found[i].n_removed == len(gone)
    assert found[None].n_removed == 0
    assert remove_repeats(documents.limit(0)).count() == 0


def test_quality_rules(documents):
    judged = judge_quality(documents)
    kept = {i for i, r in by_id(judged).items() if r.kept}
    assert kept == {0, 1, 2, 3, 9, None}
    assert judged.count() == documents.count() and judge_quality(documents.limit(0)).count() == 0


def test_mix_stays_near_targets(documents):
    mixed = mix_sources(documents)
    rows = mixed.collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 100
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(documents).collect()))
    assert mix_sources(documents.limit(0)).count() == 0


def test_mix_keeps_sources_smaller_than_a_block(spark):
    rows = [(0, sentence(0, 20), "tiny")] + [(i, sentence(i, 400), "ab"[i % 2]) for i in range(1, 9)]
    taken = by_id(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert taken[0].target == taken[0].taken == 40


def test_leaks(spark, documents):
    items = spark.createDataFrame([(1, sentence(2, 80)[70:350] + ". " + sentence(2, 80)[352:420]), (2, sentence(50, 30)), (3, None), (4, " ")],
                                  "item_id long, text string")
    found = {i: [x.item_id for x in r.leaks] for i, r in by_id(find_leaks(documents, items)).items()}
    assert found.pop(1) == [1] and not any(found.values())
    assert find_leaks(documents, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert find_leaks(documents.limit(0), items).count() == 0


def test_classifier_learns_planted_words(spark):
    """Made-up texts; the marker words stand for abuse in the toxic ones."""
    rows = [(i, sentence(i, 30) + (" nastyword vileword" if i % 4 == 0 else ""), "en", "a") for i in range(240)]
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(160)]
    found = classify_documents(spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, text string, lang string, source string"),
                               spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    right = [(r.toxic >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and r.doc_id >= 160]
    assert len(found) == 241 and sum(right) / len(right) >= 0.95
    unlabelled = classify_documents(spark.createDataFrame(rows[:3], "doc_id long, text string, lang string, source string"),
                                    spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r.toxic for r in unlabelled.collect()} == {0.5}


def test_url_rules(spark):
    urls = ["http://A.Example.com/docs/x?q#f", "https://example.com", "ftp://other.org/docs/", "no scheme", None, "http://badexample.com/docs/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame([("com/", "block"), ("example.com/docs/", "allow"), (None, "block")], "rule string, verdict string")
    found = {i: tuple(r)[1:] for i, r in by_id(apply_url_rules(pages, rules), "page_id").items()}
    assert found[0] == found[None] == ("a.example.com", "/docs/x", "example.com/docs/", "allow")
    assert found[1] == ("example.com", "", None, "allow") and found[2] == ("other.org", "/docs/", None, "allow")
    assert found[3] == found[4] == ("", "", None, "allow") and found[5] == ("badexample.com", "/docs/", "com/", "block")
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).where("rule is null").count() == 7


def test_warc_round_trip(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb", "x" * 300_000]
    urls = ["http://a.org/x y", None, "http://a.org/\n", "http://b.org", "http://c.org", "http://d.org"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    path = fresh_dir(spark, "archive")
    warc.write_warc(pages, path)
    found = by_id(warc.assemble_captures(warc.read_warc(spark, path)), "record_id")
    for i, text in enumerate(html):
        row = found[f"urn:capture:{i}"]
        first = {2: 1, 3: 0}.get(i)
        assert row.record_type == ("revisit" if first is not None else "response")
        assert row.refers_to == (f"urn:capture:{first}" if first is not None else None)
        assert row.payload == (None if first is not None else (text or "").encode())
        assert row.request and row.metadata.fields == f"payload-bytes: {len((text or '').encode())}\r\n"


def test_main_text(spark):
    page = """<html><body><nav><a>Menu</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
    <p>First <b>bold</b>\n text.<div class="ad">Buy this</div><p>Last.<section id="comments"><p>Nice post</p></section>
    <script>if (a < b) {}</script></article><aside>More</aside><footer>Contact</footer>"""
    assert main_text(page, {"article": 200.0}) == "A & B\nFirst bold text.\nLast."
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "plain < text", "x")], "page_id long, html string, text string")
    assert {i: r.text for i, r in by_id(extract_text(pages), "page_id").items()} == {
        1: "A & B\nFirst bold text.\nLast.", 2: "", 3: "", 4: "plain < text"}


def test_main_text_in_unwanted_wrappers():
    text = "<h1>Title</h1><p>First part of it.<p>Second part of it."
    for start, end in [('<form id="aspnetForm">', "</form>"), ('<div class="content no-sidebar">', "</div>"),
                       ('<div class="widget">', "</div>"), ("<header>", "</header>")]:
        page = f"<html><body><nav>Menu</nav>{start}{text}{end}<footer>Contact</footer></body></html>"
        assert main_text(page, {}) == "Title\nFirst part of it.\nSecond part of it.", start
    assert main_text(f'<body class="single comments-closed">{text}</body>', {}).startswith("Title\nFirst")
    assert main_text(f'<form>{text.replace("h1", "h2")}</form>', {}).startswith("Title\nFirst")
    parts = '<article><h2 id="related-work">Related</h2><p>Old work.</p><section id="search"><p>How to search.</p></section></article>'
    assert main_text(parts, {}) == "Related\nOld work.\nHow to search."


def test_main_text_without_end_tags():
    assert main_text('<body><p class="notice">Note<p>First part of it.<p>Second.</body>', {}) == "First part of it.\nSecond."
    assert main_text('<ul><li class="ad">Buy<li>One thing<li>Another</ul><table><tr><td class="ad">Buy<td>Cell<tr><td>Last</table>',
                     {}) == "One thing\nAnother\nCell\nLast"
    assert main_text("<head><meta name=a><p>Text after an open head<nav>Menu</nav><nav>never closed <p>and more", {}) == \
        "Text after an open head\nnever closed\nand more"


def test_long_comments_do_not_replace_the_article():
    page = f"""<main><article><h1>Title</h1><p>{sentence(1, 50)}</p></article><section id="comments">
    <article class="comment">{sentence(2, 900)}</article></section></main>"""
    assert main_text(page, {}) == f"Title\n{sentence(1, 50)}"


def test_main_text_of_nested_and_neighbouring_articles():
    one, two = sentence(1, 60), sentence(2, 30)
    costs = {"article": 200.0, "main": 200.0}
    assert main_text(f"<main><h1>Title</h1><article><p>{one}</article></main>", costs) == f"Title\n{one}"
    assert main_text(f'<article>{one}</article><div class="ad">Buy</div><article>{two}</article>', costs) == f"{one}\n{two}"
    assert main_text(f"<p>Before</p><article>{one}</article><p>After</p>", costs) == one


@pytest.mark.parametrize("page, text", [  # deliberately broken markup
    ("<article><p>Fine</p><a href=x title=don't>Link text</a><p>More text that isn't lost</p></article>",
     "Fine\nLink text\nMore text that isn't lost"),
    ('<p title="5" tall">Hello', "Hello"),
    ("a < b and <b>c</b> &lt;d&gt; </3 <a href='x", "a < b and c <d>"),
    ("<p>1<script>if (a<b) '</p>'</script >2</p><!-- <p>no</p> --><p title='>'>3", "12\n3"),
    ("<p>x</p><svg><p>kept</p><svg/>", "x\nkept"),
])
def test_text_of_broken_pages(page, text):
    assert main_text(page, {}) == text


@pytest.mark.parametrize("piece", ["<a 'x' ", '<a x="', "<svg>", "<!--", "</", "<a =", "<ul><li>", "<a b='>"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)), {})
    assert time.process_time() - start < 5


def test_leaks_need_the_order_of_words_and_several_passes_find_the_same(spark, monkeypatch):
    """The items and documents are made up for the test."""
    items = {"short": "yes", "france": "What is the capital of France? Paris", **{f"q{i}": f"{sentence(i, 12)}? {sentence(50 + i, 3)}" for i in range(9)}}
    documents = {"chance": "of what is the capital gain in france is it paris yes yes", "asked": f"He said: {items['france']}, and left.",
                 "two": f"{sentence(80, 90)} {items['q3']} {sentence(81, 9)} {items['q1'].upper()}", "none": None,
                 "shuffled": " ".join(sorted(items["q2"].split()))}
    table = spark.createDataFrame(list(documents.items()), "doc_id string, text string")
    benchmark = spark.createDataFrame([*items.items(), ("null", None)], "item_id string, text string")
    once = by_id(find_leaks(table, benchmark))
    assert {i: [x.item_id for x in r.leaks] for i, r in once.items()} == {
        "chance": [], "asked": ["france"], "two": ["q1", "q3"], "none": [], "shuffled": []}
    monkeypatch.setattr("savorank.llm.decontamination.INDEX_BYTES", 200)
    assert by_id(find_leaks(table, benchmark)) == once
