"""Page text, quality and toxicity."""

import os

import numpy as np
import pytest

from flightlake.llm import html, jobs, quality, toxicity

SENTENCE = "It is the one and only of the kinds that are here to stay. "


def test_article_stays_and_furniture_goes():
    page = (
        f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
        f'<div class="cookie-notice"><p>{SENTENCE * 3}</p></div><aside>{SENTENCE * 2}</aside>'
        f"<article><h1>Caf&eacute; &amp; bar</h1><p>{SENTENCE}\n  {SENTENCE}</p><script>var a='</p>';</script>"
        f'<p>Short.</p><form>{SENTENCE * 2}</form><section id="comments"><p>{SENTENCE * 2}</p></section><p>End<b>ing</b></article>'
        f"<footer>{SENTENCE * 2}</footer></body></html>"
    )
    assert html.main_text(page).split("\n\n") == ["Café & bar", (SENTENCE * 2).strip(), "Short.", "Ending"]


def test_without_an_article_short_blocks_follow_their_neighbours():
    page = f"<h2>Title</h2><p>{SENTENCE * 2}</p><p>Yes.</p>" + "<p><a href='/'>some other page of this place</a></p>" * 2 + "<p>Top</p>"
    assert html.main_text(page).split("\n\n") == ["Title", (SENTENCE * 2).strip(), "Yes."]


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-cookies'>{}</article>",
        '<main class="with-sidebar">{}</main>',
        '<article><section id="search-and-replace">{}</section></article>',
        '<article><section id="search">{}</section><p>' + SENTENCE * 9 + "</p></article>",
        '<form action="/"><div class="cookie-notice"><p>' + SENTENCE * 2 + "</p></div><div>{}</div></form><p>" + SENTENCE * 2 + "</p>",
        '<div class="page sidebar">{}</div><div class="comments"><p>' + SENTENCE * 2 + "</p></div>",
    ],
)
def test_names_and_forms_dont_hide_the_story(page):
    story = f'<h2 id="related-work">Related work</h2><p>{SENTENCE * 3}</p><p>Short.</p>'
    found = html.main_text(page.format(story)).split("\n\n")
    assert found[:3] == ["Related work", (SENTENCE * 3).strip(), "Short."]
    assert len(found) == 3 + page.count("</section><p>") + page.count("</form><p>")


def test_many_comments_dont_outweigh_a_short_story():
    page = f'<form><h1>Title</h1><p>{SENTENCE * 2}</p><div id="comments">' + f'<p class="comment">{SENTENCE * 3}</p>' * 9 + "</div></form>"
    assert html.main_text(page).split("\n\n") == ["Title", (SENTENCE * 2).strip()]


LINKS = "<p>See <a href='/'>" + "some other page of this place " * 4 + "</a></p>"


@pytest.mark.parametrize(
    "story",
    [
        # Russian and Polish, made up for this test.
        "Поезд пришёл на станцию поздно вечером, когда снег уже засыпал пути и фонари едва светили.",
        "Pociąg przyjechał na stację późnym wieczorem, kiedy śnieg zasypał już tory, latarnie ledwo świeciły.",
    ],
)
def test_stories_in_languages_without_stop_words_stay(story):
    comments = f'<div class="comments"><p>{SENTENCE * 9}</p></div>'
    for page in (f"<p>{story}</p><p>{story}</p>{LINKS}{comments}", f"<article>{LINKS}<p>{story}</p><p>{story}</p></article>"):
        assert html.main_text(page).split("\n\n") == [story] * 2


def test_links_alone_dont_remove_an_article():
    assert html.main_text(f"<article><p>One.</p>{LINKS}<p>Two.</p></article>") == "One.\n\nTwo."


def test_lists_of_words_are_no_text_where_the_language_is_known():
    words = "<p>" + "cheap flights hotels cars trains " * 4 + "</p>"
    assert html.main_text(f"<p>{SENTENCE * 5}</p>{LINKS * 2}{words}{LINKS}") == (SENTENCE * 5).strip()


def test_a_short_article_keeps_out_a_longer_ad():
    page = f'<div class="ad">{SENTENCE * 2}</div><article><h1>Title</h1><p>Short.</p></article>'
    assert html.main_text(page).split("\n\n") == ["Title", "Short."]
    assert html.main_text(f"<form>{page}</form>").split("\n\n") == ["Title", "Short."]


def test_teasers_marked_as_articles_dont_replace_the_story():
    teasers = f"<article><h3><a href='/'>Another story</a></h3><p>Read on.</p></article><article>{LINKS}<p>{SENTENCE * 2}</p></article>"
    story = f"<div><h1>Title</h1><p>{SENTENCE * 5}</p><p>Short.</p><p>{SENTENCE * 4}</p></div>"
    expected = ["Title", (SENTENCE * 5).strip(), "Short.", (SENTENCE * 4).strip()]
    assert html.main_text(story + teasers).split("\n\n")[:4] == expected
    assert html.main_text(f"<main>{story}</main><p>{SENTENCE * 2}</p>").split("\n\n") == expected


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- never closed", "<script>x", "<div class='ad'>", "&#0;"])
def test_odd_pages_dont_fail(page):
    assert isinstance(html.main_text(page), str)


def test_extract_keeps_rows_and_replaces_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (2, "<p>Hi</p>" * 2, None)], "page_id int, html string, text string")
    rows = html.extract_main_text(pages).orderBy("page_id").collect()
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in rows] == [(1, "", 0), (1, "", 0), (2, "", 0)]


def test_quality_separates_classes_and_survives_odd_input():
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(0, 1, (300, 16)), rng.normal(0, 3, (60, 16)) + 2])
    labels = np.repeat([1, 0], [300, 60])
    model = quality.train(rows, labels)
    assert ((model.scores(rows) >= 0.5) == labels).mean() > 0.95
    assert np.isfinite(model.scores(np.array([quality.statistics(t) for t in (None, "", "a" * 100_000, "\ud800")]))).all()
    assert quality.train(np.zeros((0, 16)), np.zeros(0)).scores(rows[:2]).tolist() == [0.5, 0.5]


def test_toxic_sentences_are_found_from_document_labels():
    # Made-up insults in made-up texts.
    clean = [f"The {w} went home. It was a fine day for the {w}." for w in ("cat", "dog", "cow", "hen") * 20]
    toxic = [t + " You are a grubble." for t in clean[:12]]
    model = toxicity.train(clean + toxic, np.repeat([0, 1], [len(clean), len(toxic)]))
    text = "A quiet start. What a grubble you are! The end."
    score, found = model.score(text)
    assert score > 0.5 and [text[a:b].strip() for a, b, _ in found] == ["What a grubble you are"]
    assert model.score("The cat went home.")[0] < 0.3 and model.score(None) == model.score("")


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = jobs.table(spark, folder, "labels")
    for scores, label, least in ((jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)):
        rows = scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
        assert np.mean([r["predicted"] == r[label] for r in rows]) >= least


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 0
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
