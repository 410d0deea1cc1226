"""Odd pages, and the stages of the corpus pipeline on rows with odd names, many copies and short items. All texts are made up for the test."""

import random
import time

import pytest

from flightlake.llm import decontamination, html, mixing, sharding, simhash, urls

STORY = (
    "<h1>The title of the story</h1><p>" + "This is the long story that was told to us in the evening and it is not short. " * 3
    + "</p><p>" + "And there is more of it that we have to read before the end of the day. " * 3 + "</p>"
)
OPINION = "<p>" + "I have read this and it is not what I was told by the others in the town. " * 3 + "</p>"


def test_the_story_alone_stays():
    story = html.main_text(f"<article>{STORY}</article>")
    assert story.startswith("The title of the story\n\nThis is") and story.count("\n\n") == 2
    pages = [
        f"<datalist><option>a<option>b</datalist>{STORY}<select><option>x</option></select>",
        f"<select><option>a<option>b{STORY}",
        f"{STORY}<a href='x'><div>" + "Read this other story that is not about the same thing but of the town. " * 2 + "</div></a>",
        f"<article class='post category-cookies has-comments'>{STORY}</article>",
    ]
    for name in ("commentlist", "disqus_thread", "comment-thread", "user-comments", "reader-comments", "gdpr-notice"):
        pages += [f"<div>{STORY}</div><div id='{name}'>{OPINION}</div>", f"<article>{STORY}<div class='{name}'>{OPINION}</div></article>"]
    for page in pages:
        assert html.main_text(page) == story, page[:60]


def test_time_grows_with_the_page_not_its_depth():
    for tag in ("nav", "div class=comments", "svg"):
        start = time.monotonic()
        html.main_text(f"<{tag}>" * 40_000 + STORY + f"</{tag.split()[0]}>" * 40_000)
        assert time.monotonic() - start < 10, tag


NAMES = ("_id", "_print", "_FIRST", "_leak", "plan_source", "mix_size", "mix_row", "_key", "root", "document")


@pytest.fixture(scope="module")
def odd_columns(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(60)), "ab"[i % 2], *(f"{name}{i}" for name in NAMES)) for i in range(40)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


def test_stages_keep_columns_of_any_name(spark, odd_columns):
    items = spark.createDataFrame([(1, odd_columns.where("doc_id = 3").first()["text"])], "item_id long, text string")
    rows = {tuple(r) for r in odd_columns.collect()}
    for result, missing in (
        (simhash.drop_near_duplicates(odd_columns), 0),
        (decontamination.drop_leaks(odd_columns, items), 1),
        (sharding.shard_documents(odd_columns).drop("shard"), 0),
    ):
        assert result.columns == odd_columns.columns
        kept = [tuple(r) for r in result.collect()]
        assert len(kept) == len(rows) - missing and set(kept) <= rows
    mixed = mixing.mixed_documents(odd_columns)
    assert mixed.columns == odd_columns.columns and {tuple(r) for r in mixed.collect()} <= rows
    named = mixing.mix_sources(odd_columns)
    assert named.columns.count("mix_size") == 1 and {r["mix_size"] for r in named.collect()} == {60}


def test_copies_of_one_row_are_spread_over_shards(spark):
    rows = [(1, "the same text again")] * 4000 + [(i, f"a text of its own, number {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = [r["count"] for r in sharding.shard_documents(docs).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 4400 and max(sizes) < 1.4 * min(sizes)


def test_a_few_words_still_give_a_mix(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "four five six seven eight", "b"), (3, "nine", None)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    assert abs(sum(r["mix_taken"] for r in rows) - 13.5) <= 2 and all(r["mix_taken"] <= 2 * r["mix_size"] for r in rows)


def test_short_items_and_texts_without_spaces(spark):
    chinese = "春天来了花园里的花都开了孩子们在树下唱歌跳舞大家都很高兴"
    texts = ["so it goes on", "it, so goes", f"今天我们读到{chinese}然后回家", "我们在花园里吃饭", "Answer: forty-two!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "So it goes"), (2, chinese), (3, "forty two"), (4, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(0, 1), (2, 2), (4, 3)}


def test_verdicts_are_the_same_however_they_are_joined(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"https://h{i % 3}.example.com/{'ab'[i % 2]}/{i}") for i in range(60)] + [(99, None)], "page_id long, url string")
    rules = spark.createDataFrame([("example.com", "/a/", "block"), ("h1.example.com", "/a/", "allow")], "host string, path string, verdict string")
    few = sorted(map(tuple, urls.judge_urls(pages, rules).collect()))
    monkeypatch.setattr(urls, "FEW", 0)
    assert sorted(map(tuple, urls.judge_urls(pages, rules).collect())) == few
    assert sum(r[4] == "block" for r in few) == 20


def test_whole_pipeline_on_a_small_folder(spark, workdir):
    import corpus_pipeline

    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(60)]
    texts[1], texts[2] = texts[0], f"before {texts[50]} after"
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, texts[50])], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    found = corpus_pipeline.run(spark, workdir)
    assert found.columns == [*docs.columns, "shard"]
    kept = {r["doc_id"] for r in found.collect()}
    assert kept and not kept & {1, 2, 50}
