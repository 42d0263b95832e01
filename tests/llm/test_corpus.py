"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import re
import string
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, html_text, line_dedup, mixture, pieces, quality, secret_scan, similarity_join, token_counts, vector_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " \n\t", "a", "A", "É é", "x" * 5000, "one  two\nthree", "one two three", "one two three"]


def documents(spark, texts):
    """Documents with an extra column whose name clashes with ones the operators use inside."""
    return spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, id string")


def test_exact_dedup_and_second_delivery(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(documents(spark, ODD), index).collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in ODD]
    for i, text in enumerate(normal):
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (normal.index(text), normal.count(text), normal.index(text) == i)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = spark.createDataFrame([(100, "one two three"), (101, "new")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(later, index).collect()} == {100: 7, 101: 101}
    assert exact_dedup.deduplicate(documents(spark, []), index).count() == 0


def test_an_index_keeps_its_number_of_buckets(spark, tmp_path):
    folder = str(tmp_path / "index")
    texts = documents(spark, [f"text {i}" for i in range(200)])
    exact_dedup.deduplicate(texts, exact_dedup.DigestIndex(spark, folder, 4)).count()
    later = spark.newSession()  # its own settings, the same files
    spark.sql(f"DROP TABLE {exact_dedup.DigestIndex(spark, folder).name}")  # as a new cluster would find it
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(ValueError, match="has 4 buckets, not 8"):
            exact_dedup.DigestIndex(later, folder, 8)
        again = texts.withColumn("doc_id", F.col("doc_id") + 1000)
        assert exact_dedup.deduplicate(again, exact_dedup.DigestIndex(spark, folder)).where("kept").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, keep_first):
    texts = [*ODD, *[f"Shared LINE \nown {i}\n\nshared line" for i in range(4)], "\n".join(["own 1"] * 200 + ["shared line"])]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in line_dedup.drop_lines(docs, line_dedup.repeated_line_bitmaps(docs, 3, keep_first)).collect()}
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")] for text in texts]
    seen = set()
    for i, text in enumerate(texts):
        kept = []
        for line, key in zip((text or "").split("\n"), keys[i]):
            drop = key != "" and sum(key in other for other in keys) >= 3 and not (keep_first and key not in seen)
            seen.add(key)
            kept += [] if drop else [line]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(keys[i]), len(keys[i]) - len(kept))


@pytest.mark.parametrize("block", [128, 3])
def test_similar_groups(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    random = np.random.default_rng(5)
    texts = list(ODD)
    for size in (5, 6, 7, 8, 9, 10, 11, 12, 14, 17, 30, 60):
        base = [f"w{x}" for x in random.integers(0, 300, size)]
        for edits in (0, 0, 1, 1, 1, 2, 2, 3):
            words = list(base)
            for _ in range(edits):
                words[random.integers(0, size)] = f"w{random.integers(0, 300)}"
            texts.append(" ".join(words[: size - edits % 2]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similarity_join.similar_groups(documents(spark, [])).count() == 0


def test_similar_groups_boundary_follows_the_corpus():
    rare, common = np.ones(1000, np.int64), np.full(1000, 500)
    assert similarity_join.small_set_boundary({4: 10, 12: 10}, rare) == 0
    assert similarity_join.small_set_boundary({4: 10, 300: 10}, common) >= 4
    assert similarity_join.small_set_boundary({8: 10, 300: 10}, common) >= 8
    assert similarity_join.small_set_boundary({}, np.zeros(4, np.int64)) == 0


def test_similar_groups_links_sets_that_their_head_does_not_reach(spark, monkeypatch):
    """A chain of texts, each similar to the next only, in blocks that rarely hold neighbours."""
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 4)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[i * 5:i * 5 + 60]) for i in range(40)]
    alone = [" ".join(words[:58:2] + [f"own{i}"] * 30) for i in range(3)]
    got = {r.doc_id: r.component_id for r in similarity_join.similar_groups(documents(spark, chain + alone)).collect()}
    assert got == {**{i: 0 for i in range(40)}, **{40 + i: 40 + i for i in range(3)}}


def test_mixture_reaches_its_targets(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'big', if(id % 7 = 0, null, 'small')) AS source", "if(id % 2 = 0, 'en', 'de') AS lang", "10L AS n")
    targets = {"source": {"big": 0.5, "small": 0.4, mixture.OTHER: 0.1}, "lang": {"en": 0.7, "de": 0.3}}
    rows = mixture.sample(docs, targets, F.col("n"), keep=0.4).toPandas()
    assert len(rows) == 6000
    expected = rows.probability / rows.probability.sum()
    assert expected[rows.source == "big"].sum() == pytest.approx(0.5, abs=1e-6)
    assert expected[rows.lang == "en"].sum() == pytest.approx(0.7, abs=1e-6)
    assert rows.sampled.mean() == pytest.approx(0.4, abs=0.03)


def test_token_counts(spark):
    rows = token_counts.count_tokens(documents(spark, ODD), os.environ["TOKENIZER_DIR"]).collect()
    encoder, _ = token_counts.load_encoding(os.environ["TOKENIZER_DIR"])
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.n_tokens == sum(row.section_tokens) == len(encoder.encode_ordinary(text))
        assert len(row.section_tokens) == text.count("\n") + 1
    ends, borders = np.array([2, 7, 9]), np.array([3, 9])
    assert token_counts.attribute(ends, borders, "first")[0].tolist() == [2, 1]
    assert token_counts.attribute(ends, borders, "most")[0].tolist() == [1, 2]


def test_secrets(spark):
    # Made-up credentials and tokens.
    random = np.random.default_rng(1)
    secret = ["".join(random.choice(list(string.ascii_letters + string.digits), 24)) for _ in range(60)]
    ordinary = [a + b + c for a in ("international", "configuration") for b in ("management", "description") for c in ("handler", "service", "table")]
    texts = [f"é {word} and\npassword = '{key}' token: abc" for word, key in zip(ordinary * 5, secret)]
    texts += [f"see {secret[-1][::-1]} AKIA{'Q7' * 8} {'0a' * 12}", None, ""]
    ratios = secret_scan.train(spark.createDataFrame([(w, False) for w in ordinary] + [(s, True) for s in secret], "token string, secret boolean"))
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.found] for r in secret_scan.scan(documents(spark, texts), ratios=ratios).collect()}
    start = texts[0].index("password")
    assert found[0] == [("assign", start, texts[0].index("'", start + 12))]
    assert found[60] == [("random", 4, 28), ("access", 29, 49), ("hex", 50, 74)]
    assert found[61] == found[62] == []


def test_secrets_of_another_alphabet_than_the_samples(spark):
    # Made-up tokens: the samples are hexadecimal, the secrets looked for are not.
    random = np.random.default_rng(4)
    names = [a + b + c for a in ("international", "configuration", "parameter") for b in ("management", "description") for c in ("handler", "service", "table")]
    samples = [(f"{random.integers(2**62):016x}", True) for _ in range(100)] + [(name, False) for name in names]
    ratios = secret_scan.train(spark.createDataFrame(samples, "token string, secret boolean"))
    secrets = ["".join(random.choice(list(string.ascii_letters + string.digits), 24)) for _ in range(30)]
    plain = ["-" * 30, "=" * 20, "INTERNATIONAL_TABLE", "description/management/table", "ParameterTableService"]
    found = secret_scan.scan(documents(spark, secrets + plain), ratios=ratios).collect()
    assert {r.doc_id for r in found if r.found} == set(range(30))


def test_secrets_among_many_random_strings_and_behind_names(spark):
    # Made-up credentials and tokens: most long tokens are random strings that no pattern finds.
    random = np.random.default_rng(6)
    made = ["".join(random.choice(list(string.ascii_letters + string.digits), 40)) for _ in range(400)]
    names = [a + "_" + b + "_" + c for a in ("international", "configuration", "parameter", "secret") for b in ("management", "description", "access")
             for c in ("handler", "service", "table")]
    modules = (exact_dedup, html_text, line_dedup, mixture, pieces, quality, secret_scan, similarity_join, token_counts, vector_search)
    prose = sorted({word for module in modules for word in re.findall("[a-z]{5,15}", module.__doc__.lower())})
    texts = [f"{' '.join(random.permutation(prose))} {names[i % len(names)]} and {key}" for i, key in enumerate(made[:-2])]
    texts += [f"AWS_SECRET_ACCESS_KEY={made[-2]}", f"international_configuration_management_description/{made[-1][:24]}"]
    texts += [f"password: {key[::-1]}" for key in made[:100]]
    found = {r.doc_id: [s.secret for s in r.found] for r in secret_scan.scan(documents(spark, texts)).collect()}
    assert sum(found[i] == [key] for i, key in enumerate(made[:-2])) >= 396
    assert (found[398], found[399]) == ([made[-2]], [made[-1][:24]])


def test_tokens_of_texts_with_very_long_white_space(spark):
    encoding, _ = token_counts.load_encoding(os.environ["TOKENIZER_DIR"])
    for space in (" " * 20_000, " \n" * 10_000, "\n" * 19_999 + " "):
        for text in (f"a{space}b", f"{space}b c{space}", f"a, {space}\x1c{space}'s", space):
            assert token_counts.encode_text(encoding, text) == encoding.encode_ordinary(text)
    row = token_counts.count_tokens(documents(spark, ["a" + " " * 3_000_000 + "b"]), os.environ["TOKENIZER_DIR"]).first()
    assert row.n_tokens == 3_000_001 and row.section_tokens == [3_000_001]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    random = np.random.default_rng(8)
    prose = "".join(random.choice(list("日本語中文の人大一国年をには在是了这我有他。、Spark2026𠮷"), 5000))
    mixed = ["".join(random.choice(list(string.ascii_letters + "+/=" + extra), int(n))) for n, extra in ((150, ""), (230, ""), (400, ""), (401, "é\x00"), (3000, "日"), (9000, ""))]
    texts = [*ODD, "Hello  world,\nhellooooo ababab  ", "日本語 🙂 \x00 getElementById", " " * 40 + "x", " " * 700, prose, *mixed]
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    encoded = pieces.encode(documents(spark, texts), path)
    library = SentencePieceProcessor(model_file=path)
    for row in encoded.collect():
        assert row.token_ids == library.encode(texts[row.doc_id] or "") and row.restored
    assert {r.doc_id: r.text for r in pieces.decode(encoded, path).collect()} == {i: text or "" for i, text in enumerate(texts)}


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_top_k(spark, spread):
    random = np.random.default_rng(2)
    points = (random.normal(size=(6, 3))[random.integers(0, 6, 400)] * 4 + random.normal(size=(400, 3)) * spread).round(2)
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (950, [1.0, None, 2.0]), (1000, [float("nan"), 1.0, 1.0])]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).collect()
    whole = np.floor(points * 256).astype(int)
    expected = []
    for q in range(0, 400, 50):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(order)]
    assert sorted(map(tuple, got)) == expected


def test_top_k_of_a_repeated_query(spark):
    rows = [(0, [9.0, 1.0])] * 4 + [(i, [float(i), 0.0]) for i in range(1, 8)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 7), (2, 6), (3, 5), (4, 4), (5, 3)]


def test_quality_on_held_out_documents(spark):
    random = np.random.default_rng(3)
    words = ["alpha", "beta", "gamma", "delta", "is", "of", "the"]
    good = [" ".join(random.choice(words, 60)) + "." for _ in range(400)]
    poor = [" ".join(random.choice(words, 60)).upper() + "!!!" for _ in range(400)]
    statistics = quality.text_statistics(documents(spark, [*good, *poor, None, ""])).withColumn("label", (F.col("id") < 400).cast("int"))
    scores = quality.score(statistics, quality.fit(statistics.where("id % 2 = 0 AND id < 800"))).toPandas().set_index("id").score
    assert scores.between(0, 1).all() and len(scores) == 802
    held = scores[(scores.index % 2 == 1) & (scores.index < 800)]
    assert ((held >= 0.5) == (held.index < 400)).mean() > 0.97


def test_page_text(spark):
    page = ("<html><body><header>Site</header><nav><a>Home</a></nav><div id=top>Read our daily news</div><div><h1>T{0}</h1><p>Body {0} &amp; more"
            "<p>so <b>on</b>e {1}</div><div class='ads'>Buy {0}</div><form>Mail</form><!-- x --><script>var a='<p>';</script><footer>End</footer></body></html>")
    rows = [(i, f"https://a.example/{i}", page.format(i, "word " * i + str(i * 7919))) for i in range(1, 9)]
    rows += [(20, "https://b.example/", "<article><h1>A</h1>b<br>c<aside>no</aside></article> out"), (21, None, None), (22, "x", "")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3 Body 3 & more so one word word word 23757"
    assert (got[20], got[21], got[22]) == ("A b c", "", "")


def test_element_names_tell_what_is_no_article():
    page = ("<body class='home with-sidebar'><div id=siteHeader>Site</div><div class='content has-sidebar'><p>Body</p><ul><li>one<li>two</ul>"
            "<div id='userComments'><p>Nice!</p></div></div><div class='leftNav'>Menu</div><p hidden>x</p><p style='Display:None'>y</p>")
    assert html_text.main_text(page) == "Body one two"


def test_names_do_not_take_the_main_text_away():
    for tag in ("article class='post category-social'", "div class='content sidebar-right'", "div class='site-notice'", "div class='overflow-hidden'"):
        page = f"<{tag}><p>The whole story</p></{tag.split()[0]}><div class='share'><p>Tell</p></div>"
        assert html_text.main_text(page).startswith("The whole story") and "Tell" not in html_text.main_text(page), tag
    built = "".join(f"<div class='elementor-widget elementor-widget-text'><div class='elementor-widget-container'><p>Part {i}</p></div></div>" for i in range(3))
    assert html_text.main_text(built + "<div class=widget>Clock</div>") == "Part 0 Part 1 Part 2"


def test_end_tags_left_out_in_long_tables_and_deep_pages():
    rows = "".join(f"<tr><td><div>a{i}</div><td>b{i}" for i in range(200))
    page = "<div><article><table>" + rows + "</table><p>Last words</p></article></div><div>Outside</div>"
    assert html_text.main_text(page) == " ".join(f"a{i} b{i}" for i in range(200)) + " Last words"
    deep = "<article>" + "<div>" * 300 + "deep" + "</div>" * 300 + "<p>Last words</p></article>Outside"
    assert html_text.main_text(deep) == "deep Last words"
    assert html_text.main_text("<dl><dt>a<dd>b<dl><dt>c</dl><dt>d</dl>") == "a b c d"


def test_quotes_open_values_only_behind_an_equals_sign():
    assert html_text.main_text("<p title=it's>Text one</p><p>Two isn't</p>") == "Text one Two isn't"
    assert html_text.main_text("""<p>A <a title="5" tall">link</a> <a href = 'x>y'>too</a></p>""") == "A link too"


def test_forms_around_a_page_and_comments():
    """Comments are made up for the test."""
    assert html_text.main_text("<form><div>Search</div><p>The story</p></form><form><p>Mail</p></form>") == "Search The story"
    assert html_text.main_text("<form><div>Only this text</div></form>") == "Only this text"
    thread = "<div id=comments><article class='comment-body'><p>" + "A very long answer. " * 20 + "</p></article></div>"
    for page in (f"<article><p>Short story.</p>{thread}</article>", f"<div class=comments-open><p>Short story.</p>{thread}</div>"):
        assert html_text.main_text(page) == "Short story."


def template_page(number, menu, before="", after="Imprint and terms"):
    entries = "".join(f"<li>{entry}</li>" for entry in menu)
    words = " ".join(f"w{number * 50 + i}" for i in range(30))
    return f"<body>{before}<ul>{entries}</ul><div><h1>Title {number}</h1><p>{words}</p></div><div>{after}</div></body>", f"Title {number} {words}"


def test_templates_of_a_host(spark):
    """A long menu goes as a whole, copies don't hide the template, and a second layout is learnt."""
    menu = [f"Entry {i}" for i in range(10)]
    made = [template_page(i, menu) for i in range(6)] + [template_page(0, menu)] * 9 + [template_page(i, menu[:3], "<section>Offers</section>") for i in range(20, 25)]
    rows = [(i, f"https://Host.example/{i}", page) for i, (page, _) in enumerate(made)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert got == {i: text for i, (_, text) in enumerate(made)}
    alone = html_text.extract(spark.createDataFrame([(1, None, made[0][0]), (2, None, made[1][0]), (None, None, None)], "page_id long, url string, html string"))
    assert {r.page_id: r.text.startswith("Entry 0") for r in alone.collect()} == {1: True, 2: True, None: False}


def test_long_pages_are_matched_in_seconds():
    pages = ["<ul><li>Home</li></ul>" + "".join(f"<h2>Part {k * i}</h2><p>{k} {i}</p><p>Read more</p>" for i in range(4000)) for k in (1, 3)]
    start = time.monotonic()
    pairs = html_text.match(*map(html_text.parse, pages))
    assert len(pairs) > 2600 and time.monotonic() - start < 20
