"""Extraction, tokens, rules and classifiers over small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.adaptive_rules import apply_rules, measure_text
from ordermill.llm.byte_pairs import FragmentCodec, encode_decode, read_tokenizer
from ordermill.llm.html_text import main_text
from ordermill.llm.quality_svm import fit_quality, quality_score
from ordermill.llm.samples import labelled_sample
from ordermill.llm.toxic_spans import chain_marginals, fit_spans, toxicity
from ordermill.llm.url_rules import RuleTrie, judge_urls


def test_codec_equals_the_tokenizer_on_whole_texts():
    codec, random_ = FragmentCodec(read_tokenizer()), random.Random(2)
    pieces = ["a", "bc", " ", "  ", "\n", "\t", "'", "'s", "'re", "!", "é", "€", "\xa0", "　", "\x85", "\x1c", "1",
              "<|endoftext|>", "<|", "́", "¿", "\r", "The", "word", "."]
    for _ in range(3000):
        text = "".join(random_.choice(pieces) for _ in range(random_.randint(0, 25)))
        ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.encode_decode(text) == (",".join(map(str, ids)), len(ids), codec.tokenizer.decode(
            ids, skip_special_tokens=False)), repr(text)


def test_codec_column_takes_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("Hi there",)], "text string")
    got = [r["c"] for r in rows.select(encode_decode(F.col("text"), read_tokenizer()).alias("c")).collect()]
    assert [g["n_tokens"] for g in got] == [0, 0, 2] and [g["decoded"] for g in got] == ["", "", "Hi there"]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><header><h2>Site</h2></header>
    <div class="cookie-notice">We use cookies on this site, please accept them all now.</div><nav><a href="/">Home</a></nav>
    <form><input name="q"> Search here</form><aside>Most read</aside>
    <article><h1>Head&amp;line</h1><p>First&nbsp;part, <b>bo</b>ld<br>and <i>more</i>.<p>Second   part.<ul><li>One<li>Two</ul>
    <div class="ad">Buy!</div><script>var x = "</p>";</script></article>
    <section id="comments"><p>I disagree with all of this, at great length and in many words.</p></section>
    <footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head&line First part, bold and more. Second part. One Two"
    loose = "<body><div><a href=1>x</a><a href=2>y</a></div><div><p>Some longer text of the page.</p><p>Short.</p></div></body>"
    assert main_text(loose) == "Some longer text of the page. Short."
    assert [main_text(x) for x in (None, "", "<p>", "<br>", "plain")] == ["", "", "", "", "plain"]
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_keeps_paragraphs_with_telling_names():
    # made-up page: classes that name the paragraph's subject, and one that names a part of the page
    page = """<body><nav><a href=1>Home</a></nav><article><h1>Markets</h1><p class="share-price">The share fell.</p>
    <p id='form-letters'>Form letters were sent to inter<wbr>national owners.</p><div class="share-buttons">Post this</div>
    <p class="comment-thread">First!</p></article></body>"""
    assert main_text(page) == "Markets The share fell. Form letters were sent to international owners."


def test_main_text_equals_the_article_it_was_built_from():
    random_ = random.Random(8)
    words = "river stone market letter window garden winter table paper engine".split()
    said = lambda n: " ".join(random_.choice(words) for _ in range(n))
    for _ in range(60):  # made-up pages
        blocks = [said(random_.randint(8, 60)) for _ in range(random_.randint(2, 12))]
        inner = "".join(random_.choice(["<p>{}</p>", "<p class='lead-story'>{}", "<blockquote>{}</blockquote>"]).format(b) for b in blocks)
        around = [f"<nav>{''.join(f'<a href=#>{said(1)}</a>' for _ in range(9))}</nav>", f"<aside>{said(9)}</aside>",
                  f"<div class='ad'>{said(12)}</div>", f"<div id='comments'><p>{said(40)}</p></div>", f"<footer>{said(5)}</footer>"]
        cut = random_.randint(0, len(around))
        holder = random_.choice(["<article>{}</article>", "<main><div>{}</div></main>", "<div class='story'>{}</div>"])
        assert main_text("<body>" + "".join(around[:cut]) + holder.format(inner) + "".join(around[cut:])) == " ".join(blocks)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]
    urls = ["http://a.EXAMPLE.com/en/1?x", "https://www.example.com/en/", "http://example.com", "http://x.com/y", "ftp://b.net/esp#t",
            "no url", None, "http://example.com/e", "://"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   ("example.com", "", None, "allow"), ("x.com", "/y", "com/", "allow"), ("b.net", "/esp", "net/es", "block"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("example.com", "/e", "com/", "allow"), ("", "", None, "allow")]


def test_trie_equals_a_scan_over_all_rules():
    random_ = random.Random(4)
    name = lambda n: ".".join(random_.choice("abc") for _ in range(random_.randint(1, n)))
    path = lambda n: "".join(random_.choice(["/", "x", "yx"]) for _ in range(random_.randint(0, n)))
    rules = {(name(3), path(4)): random_.choice(["allow", "block"]) for _ in range(60)}
    trie = RuleTrie([(*k, v) for k, v in rules.items()])
    for _ in range(3000):
        host, at = name(4), path(6)
        fits = [(h.count("."), len(p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and at.startswith(p)]
        assert trie.longest(host, at) == (max(fits)[2:] if fits else None)


def test_measures_by_hand():
    assert measure_text("a b c d e\n\na b c d e\nx*y") == (11, 13, 1, 1, 3, 10)
    assert measure_text(None) == measure_text("") == (0, 0, 0, 0, 0, 0)
    assert measure_text("a a a a a a a")[5] == 7 and measure_text("a b c d e f")[5] == 0


def test_adaptive_rules_follow_the_source(spark):
    plain = "one two three four five six seven eight nine ten eleven{}"
    rows = [(i, plain.format(i), "en", "news") for i in range(300)]
    rows += [(1000 + i, f"{plain.format(i)} a | b | c | d |", "en", "tables") for i in range(300)]
    rows += [(2000, "# $ % & # $ % & one two three #$%", "en", "news"), (2001, "short", None, None), (2002, None, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"]: r["base_failed"] for r in apply_rules(docs).where("not kept").collect()}
    assert dropped == {2000: False, 2001: True, 2002: True}
    assert apply_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("clean_elsewhere", [0, 900])
def test_a_source_that_is_one_third_junk_loses_it(spark, clean_elsewhere):
    plain = "one two three four five six seven eight nine ten eleven{}"
    junk = "one### two$$$ three%%% four&&& five*** six||| seven### eight$$$ nine%%% ten&&& eleven{}"  # made up
    rows = [(i, (plain if i % 3 else junk).format(i), "en", "mixed") for i in range(600)]
    rows += [(1000 + i, plain.format(i), "en", "news") for i in range(clean_elsewhere)]
    rows += [(5000 + i, f"{plain.format(i)} {'| a ' * (5 + i % 5)}", "en", "tables") for i in range(250 if clean_elsewhere else 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"] for r in apply_rules(docs).where("not kept and not base_failed").collect()}
    assert dropped == set(range(0, 600, 3))


def test_word_lengths_are_judged_by_the_source(spark):
    random_ = random.Random(9)
    text = lambda sizes: " ".join("".join(random_.choice("abcdefgh") for _ in range(random_.choice(sizes))) for _ in range(60))
    rows = [(i, text([3, 4, 5, 6]), "en", "news") for i in range(400)] + [(1000 + i, text([8, 9, 10, 12]), "de", "law") for i in range(400)]
    rows += [(2000, text([8, 9, 10, 12]), "en", "news"), (2001, text([18, 19, 25]), "de", "law"), (2002, text([4, 5]), "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in apply_rules(docs).where("not kept").collect()} == {2000, 2001}


def test_chain_marginals_equal_enumeration():
    random_ = np.random.default_rng(0)
    weights, pairs = random_.normal(size=7), random_.normal(size=(2, 2))
    first = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    total, toxic, joint = 0.0, np.zeros(7), np.zeros((7, 2, 2))
    for code in range(2 ** 7):
        tags = [code >> i & 1 for i in range(7)]
        weight = np.exp(sum(w * t for w, t in zip(weights, tags)) + sum(
            pairs[a, b] for a, b, f in zip(tags, tags[1:], first[1:]) if not f))
        total += weight
        toxic += weight * np.array(tags)
        for i in range(1, 7):
            joint[i, tags[i - 1], tags[i]] += weight
    got, got_joint = chain_marginals(weights, first, pairs, True)
    assert np.allclose(got, toxic / total) and np.allclose(got_joint[1:], joint[1:] / total)


@pytest.fixture(scope="module")
def labelled(spark):
    random_ = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "l")]
    rows = []
    for i in range(600):  # made-up texts; every fifth insults, every third is noise
        text = [random_.choice(words) for _ in range(random_.randint(5, 80))]
        if i % 5 == 0:
            for _ in range(random_.randint(1, 4)):
                text.insert(random_.randrange(len(text)), random_.choice(["fool", "Nitwit,", "dimwits"]))
        if i % 3 == 0:
            text = [w + "&&&" for w in text]
        rows.append((i, " ".join(text), int(i % 3 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifiers_on_held_out_texts(spark, labelled):
    labels, held = labelled.select("doc_id", "quality", "toxic"), F.col("doc_id") % 4 == 0
    quality = fit_quality(labelled_sample(labelled, labels, "quality", 300, ~held))
    toxic = fit_spans(labelled_sample(labelled, labels, "toxic", 300, ~held))
    rows = labelled.where(held).select("*", quality_score(F.col("text"), quality).alias("q"), toxicity(F.col("text"), toxic).alias("t")).collect()
    assert np.mean([(r["q"] >= 0.5) == r["quality"] for r in rows]) >= 0.97
    assert np.mean([(r["t"]["score"] >= 0.5) == r["toxic"] for r in rows]) >= 0.97
    marked = [r["text"][s["start"]:s["end"]] for r in rows for s in r["t"]["spans"]]
    assert marked and np.mean([any(w in m.lower() for w in ("fool", "nitwit", "dimwit")) for m in marked]) >= 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x " * 200_000,)], "text string")
    for r in odd.select(quality_score(F.col("text"), quality).alias("q"), toxicity(F.col("text"), toxic)["score"].alias("t")).collect():
        assert 0 <= r["q"] <= 1 and 0 <= r["t"] <= 1


@pytest.mark.parametrize("edited", [False, True])
def test_copies_do_not_hide_toxic_terms(spark, edited):
    random_ = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "l")]
    text = lambda n: [random_.choice(words) for _ in range(n)]
    rows = [(0, " ".join(text(40))) for _ in range(300)]  # made-up texts and insults
    for i in range(60):
        rows.append((1, " ".join([*text(20), ("nitwit", "dimwit", "fool")[i % 3], *text(20)])))
    copy = [*text(20), "nitwit", *text(5), "dimwit", *text(5), "fool", "harmless", *text(20)]
    for _ in range(200):
        if edited:
            copy[random_.randrange(15)] = random_.choice(words)
        rows.append((1, " ".join(copy)))
        copy = copy if not edited else rows[360][1].split()
    model = fit_spans(spark.createDataFrame(random_.sample(rows, len(rows)), "label int, text string"))
    assert {"nitwit", "dimwit", "fool"} <= set(model.terms) and "harmless" not in model.terms
    scored = spark.createDataFrame([(rows[360][1],), (rows[300][1],), (rows[0][1],)], "text string")
    got = [r["s"] for r in scored.select(toxicity(F.col("text"), model)["score"].alias("s")).collect()]
    assert got[0] >= 0.5 and got[1] >= 0.5 and got[2] < 0.5


def test_classifiers_without_labels(spark, labelled):
    sample = labelled_sample(labelled, labelled.where("quality = 1").select("doc_id", "quality"), "quality", 10)
    none = sample.limit(0)
    got = labelled.limit(1).select(quality_score(F.col("text"), fit_quality(sample)).alias("one"),
                                   quality_score(F.col("text"), fit_quality(none)).alias("none"),
                                   toxicity(F.col("text"), fit_spans(none))["score"].alias("t")).first()
    assert got["one"] > 0.9 and got["none"] == 0.5 and got["t"] == 0.5
