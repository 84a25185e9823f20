"""Decontamination, licences, toxicity, quality, page text and URL rules over made-up rows."""

import random

from rentlake.llm.common import sampled_texts
from rentlake.llm.decontamination import contaminated, without_contaminated
from rentlake.llm.license_scan import NOTICES, license_blocks
from rentlake.llm.page_text import main_text
from rentlake.llm.quality import features, fit, quality_grades
from rentlake.llm.toxicity import ExampleIndex, toxicity_scores
from rentlake.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, key string, action string"
ITEM = (
    "A train leaves the station at 9:15 and travels 120 km in 3 hours, says Anna. How fast does the train go, and how far "
    "does it get in 5 hours if Anna is right about the 120 km?"
)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "k", "a") for i, t in enumerate(texts)], DOCS)


def test_leaks_survive_new_parameters_but_not_new_wording(spark):
    other = ITEM.replace("120", "95").replace("9:15", "7:40").replace("Anna", "Jonas").replace("km", "miles")
    mixed = ITEM.replace("Anna. How", "Jonas. How").replace("120 km in", "77 km in").replace("3 hours", "8 days")
    noise = "Some words that stand before. " * 50
    texts = [ITEM, noise + ITEM + noise, other, mixed, noise, None, "", "train", ITEM.split(".")[0]]
    docs = docs_of(spark, [*texts, ITEM])
    bench = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "Short one"), (1, ITEM)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contaminated(spark, docs, bench).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (9, 1)]
    kept = without_contaminated(spark, docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]
    assert contaminated(spark, docs.limit(0), bench).count() == contaminated(spark, docs, bench.limit(0)).count() == 0


def test_short_items_are_found_within_longer_texts(spark):
    bench = spark.createDataFrame([(1, "Name the largest moon"), (2, "Paris"), (3, "How old is the oldest oak?"), (4, "42")], "item_id long, text string")
    texts = [
        "Then they asked us: name the largest moon of all", "we spent a week in Paris with friends", "we spent a week in London with friends",
        "and so she asked How old is the oldest oak? before lunch", "there were 41 of them in all", "there were 42 of them in all", "paris",
    ]
    found = sorted((r.doc_id, r.item_id) for r in contaminated(spark, docs_of(spark, texts), bench).collect())
    assert found == [(0, 1), (1, 2), (3, 3), (5, 4), (6, 2)]


def test_items_without_an_id_of_their_own_are_found(spark):
    rows = [(None, "Which of these rivers is the longest one in Europe?"), (1, "How many legs does a grown spider have in all?"), (1, ITEM)]
    bench = spark.createDataFrame(rows, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in contaminated(spark, docs_of(spark, [t for _, t in rows]), bench).collect()]
    assert sorted(found, key=str) == [(0, None), (1, 1), (2, 1)]


def test_tables_of_numbers_only_match_by_their_values(spark):
    rng = random.Random(4)
    numbers = [str(rng.randrange(1000)) for _ in range(60)]
    bench = spark.createDataFrame([(1, "The readings of the day were " + " ".join(numbers))], "item_id long, text string")
    other = " ".join(str(rng.randrange(1000)) for _ in range(3000))
    found = contaminated(spark, docs_of(spark, [other, "Some words. " + " ".join(numbers)]), bench).collect()
    assert [r.doc_id for r in found] == [1]


def test_a_grade_above_all_rated_ones_is_never_reached(spark):
    ratings = spark.createDataFrame([("some text", 0), ("other words", 0)], "text string, grade int")
    for wanted, chance in ((1, 0.0), (0, 1.0), (-1, 1.0)):
        assert {r.p_wanted for r in quality_grades(spark, docs_of(spark, ["text", None]), ratings, wanted).collect()} == {chance}


def test_examples_named_by_id_teach_the_same(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["grump", "snarl", "leaf"] if i % 3 else ["leaf", "tree", "hill"]) for _ in range(9)) for i in range(300)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None), (999, 1)], "doc_id long, toxic int")
    by_id = {r.doc_id: r.score for r in toxicity_scores(spark, docs, labels).collect()}
    assert by_id == {r.doc_id: r.score for r in toxicity_scores(spark, docs, docs.join(labels, "doc_id")).collect()}


def test_exact_copies_with_runs_of_numbers_are_found(spark):
    item = "Sort this list in rising order: 2 1 2 1 1 2 2 1 1 2 1 2 2 2 1"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = docs_of(spark, [item, f"Some words before. {item} and some after."])
    assert sorted(r.doc_id for r in contaminated(spark, docs, bench).collect()) == [0, 1]


def test_every_notice_is_found_and_told_apart(spark):
    texts = [f"First words here.\n{notice}.\nLast words." for notice in NOTICES.values()]
    found = license_blocks(docs_of(spark, [*texts, None, "", "She got her driving licence."])).collect()
    assert {r.doc_id: r.license for r in found if r.confirmed} == dict(enumerate(NOTICES))
    assert [r.license for r in found if r.doc_id == len(texts) + 2] == [None]


def test_toxicity_of_unseen_words_with_known_beginnings(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    # "grumf" words stand for insults; all are made up for the test.
    def text(bad):
        return " ".join(rng.choices(plain, k=40) + ["grumf" + "".join(rng.choices("xyz", k=3)) for _ in range(2 * bad)])

    examples = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("x", None)], "text string, toxic int")
    docs = docs_of(spark, [text(i % 2) for i in range(40)] + [None, "", "?"])
    scores = {r.doc_id: r.score for r in toxicity_scores(spark, docs, examples).collect()}
    assert len(scores) == 43 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(40))
    assert max(scores[i] for i in (40, 41, 42)) < 0.3
    assert toxicity_scores(spark, docs.limit(0), examples).count() == 0
    assert {r.score for r in toxicity_scores(spark, docs, examples.limit(0)).collect()} == {0.0}


def test_notices_in_long_sentences_and_full_texts(spark):
    around = "the tables that our group gathered over nine summers along the northern coast, with maps drawn by hand"
    texts = {
        f"As agreed with the editors, {around}, are licensed under the Apache License, Version 2.0, and {around}.": "Apache-2.0",
        "Copyright 2019 Some Press. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "MIT",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        f"She got her driving licence before {around}.": None,
    }
    found = {r.doc_id: r for r in license_blocks(docs_of(spark, texts)).collect()}
    assert [found[i].license for i in range(len(texts))] == list(texts.values())
    assert found[0].confirmed and found[1].confirmed and found[3].confirmed


def test_mildly_telling_words_are_searched_too(spark):
    rng = random.Random(3)
    # Made-up words: "grump" and the like are in 60 of 100 toxic examples and in 25 of 100 others.
    mild = ["grump", "snarl", "mope", "sulk", "jeer", "scoff"]

    def text(share):
        return " ".join(["plain", *(w for w in mild if rng.random() < share)])

    examples = spark.createDataFrame([(text(0.6 if i % 2 else 0.25), i % 2) for i in range(1000)], "text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(spark, docs_of(spark, [" ".join(mild), "grump", "plain"]), examples).collect()}
    assert scores[0] >= 0.7 > scores[1] > scores[2]


def test_nearest_examples_equal_brute_force():
    rng = random.Random(4)
    terms = [str(i) for i in range(60)]
    draw = lambda: {t: rng.randint(1, 4) for t in rng.sample(range(60), rng.randint(1, 8))}
    examples = [draw() for _ in range(700)]
    index = ExampleIndex(terms, [(list(e), list(e.values()), i % 2, 1.0) for i, e in enumerate(examples)], neighbours=9)
    vectors = [dict(zip(*(x.tolist() for x in index.vector(list(e), list(e.values()))))) for e in examples]
    for _ in range(50):
        query = draw()
        ids, values = index.vector(list(query), list(query.values()))
        q = dict(zip(ids.tolist(), values.tolist()))
        cosines = sorted((sum(w * q.get(t, 0) for t, w in v.items()) for v in vectors), reverse=True)[:9]
        assert [round(c, 9) for c in index.nearest(ids, values)[1]] == [round(c, 9) for c in cosines if c > 0]


def test_copies_of_one_text_take_one_place_in_the_sample(spark):
    rows = spark.createDataFrame([("same text", 1)] * 3000 + [(f"text {i}", i % 2) for i in range(40)], "text string, grade int")
    for per_label in (False, True):
        found = {r.text: r.copies for r in sampled_texts(rows, "grade", 1000, per_label).collect()}
        assert len(found) == 41 and found["same text"] == 3000 and found["text 7"] == 1
    many = spark.range(20000).selectExpr("concat('text ', id) as text", "1 as grade")
    assert 700 < sampled_texts(many, "grade", 1000).count() < 1300


def test_quality_orders_three_grades(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]

    def text(grade):
        chosen = rng.choices(words, k=60)
        return " ".join(w if rng.random() < (0.1, 0.5, 1.0)[grade] else w.upper() + "!!" for w in chosen)

    rated = [(text(i % 3), i % 3 + 1) for i in range(600)]
    model = fit([features(t) for t, _ in rated], [g for _, g in rated])
    assert list(model.thresholds) == sorted(model.thresholds) and model.grades == [1, 2, 3]
    ratings = spark.createDataFrame([*rated, (None, 1), ("x", None)], "text string, grade int")
    docs = docs_of(spark, [text(i % 3) for i in range(60)] + [None, ""])
    found = {r.doc_id: r for r in quality_grades(spark, docs, ratings, wanted=3).collect()}
    assert sum(round(found[i].expected_grade) == i % 3 + 1 for i in range(60)) >= 57
    assert all((found[i].p_wanted >= 0.5) == (i % 3 == 2) for i in range(60))
    assert 1 <= found[60].expected_grade == found[61].expected_grade <= 3
    assert {r.p_wanted for r in quality_grades(spark, docs, ratings.limit(0), wanted=3).collect()} == {1.0}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<div class="{main}"><h1>Title &amp; more</h1><p class="ad">Buy now<p><b>First   part<br>second&nbsp;part.<p>Third &lt;b&gt; part</p>
<aside>Side</aside><form><p>Mail</p><input></form><ul><li>One</li><li>Two</li></ul><div id="comments"><p>Great post!</p></div></div>
<div class="box"><p>{other}</p></div><footer>End</footer></body></html>"""
TEXT = "Title & more\nFirst part second part.\nThird <b> part\nOne\nTwo"


def test_page_text_follows_the_hosts_consensus(spark):
    pages = [(i, "http://a.example/x", PAGE.format(main=f"text{i}", other="Teaser")) for i in range(5)]
    # One page has more words in its teaser box than in its article.
    pages += [(5, "http://a.example/y", PAGE.format(main="text9", other="Long teaser " * 30))]
    pages += [(6, None, None), (7, "http://b.example", ""), (8, "http://b.example", "<p>Only <i>this</i>"), (9, None, "1 < 2 & 3")]
    table = spark.createDataFrame([(*p, "h") for p in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in main_text(spark, table).collect()}
    assert [found[i].text for i in range(10)] == [TEXT] * 6 + ["", "", "Only this", "1 < 2 & 3"]
    assert found[0].n_chars == len(TEXT)
    assert main_text(spark, table.limit(0)).count() == 0


def test_page_text_keeps_headline_lead_and_marked_wrappers(spark):
    body = "<p>" + "Words of the article. " * 20 + "</p>"
    inner = f'<h1>Title</h1><div class="lead"><p>Lead</p></div><div class="body">{body}</div>'
    around = '<nav><a href="/">Home</a></nav><div class="{}">{}<div class="share-buttons">Share</div></div><div class="cookie-notice">Cookies</div>'
    remarks = '<div id="comments"><p>' + "A long remark by a reader. " * 90 + "</p></div>"
    pages = [f"<article>{inner}{remarks}</article>", *(around.format(c, inner) for c in ("content has-sidebar", "post comments-open", "page-header-fixed", "banner"))]
    pages.append(f'<form id="search">{inner}</form>')
    table = spark.createDataFrame([(i, f"http://h{i}.example/{k}", p) for i, p in enumerate(pages) for k in range(2)], "page_id long, url string, html string")
    expected = "Title\nLead\n" + ("Words of the article. " * 20).strip()
    assert [r.text for r in main_text(spark, table).collect()] == [expected] * 2 * len(pages)


def test_url_rules_and_redirects(spark):
    rules = [("com", "/", "allow"), ("bad.org", "/", "block"), ("ok.bad.org", "/news/", "allow"), ("net", "/es/", "block")]
    link = '<html><head><link href="{}" rel="canonical"></head>'
    pages = [
        (1, "http://WWW.Bad.org/x?y", None), (2, "https://ok.bad.org/news/1", ""), (3, "https://ok.bad.org/other", ""),
        (4, "http://notbad.org/", ""), (5, "http://a.net/es/1", ""), (6, "http://a.net/ES/1", ""),
        (7, "http://alias.info/1", link.format("http://mirror.info/1")),
        (8, "http://mirror.info/1", '<meta http-equiv="refresh" content="0; url=http://bad.org/z">'),
        (9, "http://saved.info/a", link.format("http://bad.org/q")),
        (10, "http://saved.info/a#top", link.format("http://fine.com/q")),
        (11, None, None), (12, "no scheme", None), (12, "no scheme", None), (13, "http://x.com", None),
    ]
    table = spark.createDataFrame([(*p, "a") for p in pages], "page_id long, url string, html string, action string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark, table, spark.createDataFrame(rules, "host string, path string, action string")).collect()}
    assert found == {
        1: ("www.bad.org", "/x", "bad.org/", "block"), 2: ("ok.bad.org", "/news/1", "ok.bad.org/news/", "allow"),
        3: ("ok.bad.org", "/other", "bad.org/", "block"), 4: ("notbad.org", "/", None, "allow"),
        5: ("a.net", "/es/1", "net/es/", "block"), 6: ("a.net", "/ES/1", None, "allow"),
        7: ("alias.info", "/1", None, "block"), 8: ("mirror.info", "/1", None, "block"),
        9: ("saved.info", "/a", None, "allow"), 10: ("saved.info", "/a", None, "allow"),
        11: ("", "", None, "allow"), 12: ("", "", None, "allow"), 13: ("x.com", "", None, "allow"),
    }


def test_stray_quotes_in_tags_cost_no_text(spark):
    html = (
        "<html><body><nav>Menu</nav><article><p class=\"x\" \">Second \"quoted\" text of the page</p>"
        "<p title=it's>It is Anna's text and no one else's</p><p data-a=\"1 > 0\" b='>'>Third one here</p></article></body></html>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/x", html)], "page_id long, url string, html string")
    assert main_text(spark, pages).first().text == (
        "Second \"quoted\" text of the page\nIt is Anna's text and no one else's\nThird one here"
    )
