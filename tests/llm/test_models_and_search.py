from time import perf_counter

import numpy as np

from mailsieve.llm.language import LanguageNetwork, held_out, known_language, predicted_languages, train_language_network
from mailsieve.llm.main_text import LABELLED, extract_main_texts, grow_tree, main_text
from mailsieve.llm.nearest import nearest_vectors, usable_vectors
from mailsieve.llm.preferences import format_preferences
from tests.llm.corpus_rows import documents, empty


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=6).tolist()) for k in range(300)] + [(300 + k, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for k in range(40)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [1.0, 2.0]), (None, [1.0] * 6), (5, rows[5][1])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors, k=7, lanes=3).collect()
    want = []
    for q, x in rows[::50]:
        near = sorted((float(np.sqrt(((np.array(y) - x) ** 2).sum())), i) for i, y in rows if i != q)[:7]
        want += [(q, rank, i, score) for rank, (score, i) in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert nearest_vectors(vectors.filter("false"), vectors).count() == 0


def test_network_gradients_match_differences():
    network, rng = LanguageNetwork(["x", "y"], units=3), np.random.default_rng(5)
    for layer in (network.ahead, network.back, network.out):
        layer.update({k: rng.normal(size=v.shape) for k, v in layer.items()})
    codes, sizes, truth = rng.integers(97, 103, (6, 4)).astype(np.uint8), np.array([6, 6, 2, 5]), np.array([0, 1, 0, 1])
    real = (np.arange(6)[:, None] < sizes).astype(np.float32)

    def loss():
        chances = network.label(codes, real)[:, np.arange(4), truth]
        return -(np.log(chances) * real).sum() / real.sum()

    for layer, slopes in zip((network.ahead, network.back, network.out), network.gradients(codes, real, truth), strict=True):
        for name, values in layer.items():
            flat, slope = values.reshape(-1), slopes[name].reshape(-1)
            for k in np.argsort(-np.abs(slope))[:3]:
                at, step = flat[k], 1e-2
                flat[k] = at + step
                above = loss()
                flat[k] = at - step
                below, flat[k] = loss(), at
                assert np.isclose((above - below) / (2 * step), slope[k], rtol=2e-2, atol=1e-4)


def test_a_text_is_scored_alone_as_beside_others(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang is not null").select("doc_id", "text", "lang")
    network = train_language_network(docs.filter(~held_out()))
    kept = [r for r in docs.filter(held_out()).collect() if len(r.text or "") > 60]
    texts = [r.text[40:60].encode() for r in kept]
    alone = np.concatenate([network.score([text]) for text in texts[:50]])
    assert np.allclose(network.score([*texts[:50], b"long text " * 3000])[:50], alone, atol=1e-5)
    right = [network.languages[k] == r.lang for k, r in zip(network.score(texts).argmax(axis=1), kept, strict=True)]
    assert len(right) > 100 and np.mean(right) >= 0.95


def test_languages_with_short_texts_only_are_learnt(spark):
    rows = [(k, word, lang, "a") for k in range(40) for lang, word in (("x", "abab ba"), ("y", "cdc dcd"))]
    assert {(r.lang_pred, r.doc_id % 2) for r in predicted_languages(documents(spark, [(2 * k + (lang == "y"), *rest) for k, *rest in rows for lang in [rest[1]]])).collect()} == {("x", 0), ("y", 1)}
    unlabelled = documents(spark, [(1, "Some text", None, "a"), (2, "½ 12", None, "a"), (3, None, None, "a")])
    assert [r.doc_id for r in known_language(unlabelled).collect()] == [1]


def test_languages_of_odd_rows(spark):
    docs = documents(spark)
    found = predicted_languages(docs).collect()
    assert len(found) == docs.count() and {r.lang_pred for r in found if r.doc_id in (4, 5)} == {"und"}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "de", "und") for r in found)
    assert known_language(docs).columns == docs.columns and predicted_languages(empty(spark)).count() == 0


def test_main_text_leaves_out_furniture(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><header>Site name</header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Fish &amp; <b>chips</b></h1><p>One
      two<br>three.<p>Unclosed <a href="x">link</a> in a text of some more words.<section class="comments"><p>First reader!</p></section></article>
      <aside>Related</aside><form>Mail <input></form><script>var t = "</p>";</script><footer>&copy; 2020</footer>"""
    rows = [(1, "u", page, 3), (2, None, None, 3), (3, "u", "", 3), (3, "u", "", 3)]
    found = extract_main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert found[0].text == "Fish & chips\nOne two three.\nUnclosed link in a text of some more words." and found[0].n_chars == len(found[0].text)
    assert [r.text for r in found[1:]] == ["", "", ""]


def test_main_text_inside_marked_wrappers(spark):
    body = "<nav><a href='/'>Home</a></nav>{}<div class='comments'><article>First reader says that this is a fine text.</article></div>"
    text = "The first text has some words, and enough of them to be more than only a heading."
    article = f"<article><p>{text}</p><p>And so has the second one.</p></article>"
    wrappers = ["<form action='x'>{}</form>", "<div class='page has-sidebar'>{}</div>", "<div id='no-sidebar'>{}</div>", "<section class='with-header'>{}</section>", "<div class='sidebar-left'>{}</div>"]
    pages = [w.format(body.format(a)) for w in wrappers for a in (article, article.replace("article", "main"))]
    pages.append(f"<main><div class='sidebar-left'>{article}</div></main>")
    pages.append("<aside><article>Another text that may be of interest to you.</article></aside>" + wrappers[0].format(article))
    rows = [(k, "u", page) for k, page in enumerate(pages)]
    found = extract_main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"{text}\nAnd so has the second one."}


def test_main_text_of_plain_divs(spark):
    texts = ["A paragraph that stands before a heading of one word.", "History", "A paragraph before a very short one, again of some words.", "He left.", "The last paragraph of the page has words enough, too."]
    divs = "".join(f"<div>{t}</div>" for t in texts)
    menu = "<div><a href='/'>Home</a></div><div><a href='/x'>All news</a></div>"
    pages = [f"<body>{menu}{divs}</body>", f"<body><form action='x'>{menu}{divs}</form></body>", f"<body>{menu}{divs}<div>Log in</div></body>"]
    found = extract_main_texts(spark.createDataFrame([(k, "u", page) for k, page in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["\n".join(texts)] * 3


def test_sections_of_an_article_stay_whatever_their_names():
    text = "This section of the article has more than a few words of its own."
    tree = grow_tree(np.array(LABELLED, float)[:, :-1], np.array(LABELLED, float)[:, -1])
    starts = ['<svg class="i"/>', '<section id="related-work">', '<div class="market-share">', '<div class="article-header"><h1>Fish</h1></div>', '<img alt="a > b < c"/>']
    for start in starts:
        found = main_text(f"<article>{start}<p>{text}</p></article><footer>End</footer>", tree)
        assert found == ("Fish\n" if "Fish" in start else "") + text
    links = "<a href='/a'>Other news of today</a> <a href='/b'>and of yesterday</a>"
    assert main_text(f"<article><p>{text}</p><div class='related-posts'>{links}</div><div class='comment-list'>{text}</div></article>", tree) == text


def test_broken_tags_take_linear_time():
    tree = (1,)
    main_text('<a href="x>link ' * 1000, tree)
    seconds = []
    for n in (20_000, 80_000):
        start = perf_counter()
        main_text('<a href="x>link ' * n, tree)
        seconds.append(perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]


def test_preferences_share_one_prompt(spark):
    # Chat turns made up for the test.
    turns = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Joke?")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in turns] + [(1, "chosen", 3, "assistant", "Knock"), (1, "rejected", 3, "assistant", None)]
    rows += [(2, "chosen", 0, "user", "alone"), (2, "chosen", 0, "user", "alone"), (None, "rejected", 0, None, "x")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    one = found[1]
    assert one.prompt_turns == 3 and one.prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nJoke?\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_learnt] == ["Knock"] and [one.rejected[s.start : s.end] for s in one.rejected_learnt] == [""]
    assert found[2].prompt == "" and found[2].rejected == "" and len(found) == 3
