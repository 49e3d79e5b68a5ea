"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import itertools
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from perilmart.llm import (
    components,
    decontamination,
    jaccard_join,
    language_id,
    main_text,
    packing,
    personal_data,
    quality_rules,
    quality_votes,
    shingles,
    toxicity,
    url_rules,
)

BLANK = r"[^\x20\x09-\x0D]+"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old wooden fence near the river bank today"


def table(spark, texts, **more):
    rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in more)]))


ODD = [None, "", "   \n\t ", "one", "a\x0bb\x0cc", "é ü 漢字 \U0001f600 " * 30, "word " * 4000, SENTENCE, SENTENCE, SENTENCE + "\n" + SENTENCE, "## $$ %% " * 40]


def words_repeated(text):
    words = re.findall(BLANK, text or "")
    counts = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if counts[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(BLANK, x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_plain_counting(spark):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_votes.measure(table(spark, ODD, n_words=["clash"] * len(ODD))).select("doc_id", *names).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: words_repeated(x) for i, x in enumerate(ODD)}


def test_votes_reject_junk_and_keep_clean_texts(spark):
    rng = np.random.default_rng(0)
    clean = [" ".join(f"{a}{b}" for a, b in rng.choice(list("abcdefghkmnoprstu") + ["tion", "er", "an"], (120, 2))) + f" end{i}." for i in range(60)]
    junk = [text.replace(" ", "$$ ") for text in clean[:8]]
    kept = {r.doc_id for r in quality_votes.good_documents(table(spark, clean + junk)).collect()}
    assert kept == set(range(60))
    assert quality_votes.good_documents(table(spark, [])).count() == 0


def test_personal_data_positions_and_masking(spark):
    # Made-up addresses and numbers.
    texts = [
        "é mail a@b.co_x@y.com and 1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111 then +1 (826) 555-4081 190.137.223.204",
        "999.1.1.1 and 9807915762804490",
        None,
        "a" * 20_000,
    ]
    spans = {r.doc_id: personal_spans(r.found) for r in personal_data.with_spans(table(spark, texts)).collect()}
    assert spans[0] == {"email": ["a@b.co", "_x@y.com"], "ip": ["1.2.3.4", "5.6.7.8"]}
    assert spans[1] == {"card": ["4111 1111 1111 1111"], "ip": ["190.137.223.204"], "phone_more": ["+1 (826) 555-4081"]}
    assert spans[2] == spans[3] == spans[4] == {}
    for row in personal_data.with_spans(table(spark, texts)).collect():
        for found in row.found.asDict().values():
            assert all(row.text[x.start : x.end] == x.value for x in found)
    masked = {r.doc_id: r.text for r in personal_data.masked(table(spark, texts)).collect()}
    assert masked[1] == "<CARD> then <PHONE> <IP>" and masked[2] == texts[2] and masked[3] is None


def test_numbers_that_run_into_others_are_found_and_masked(spark):
    # Made-up phone numbers and the card numbers that payment services give out for tests.
    texts = {
        "call +44 20 7946 0958 12.05.2024": ("phone_more", ["+44 20 7946 0958"], "call <PHONE> 12.05.2024"),
        "3782 822463 10005 20240512": ("card_more", ["3782 822463 10005"], "<CARD> 20240512"),
        "77 4111 1111 1111 1111 378282246310005": ("card_more", ["4111 1111 1111 1111", "378282246310005"], "77 <CARD> <CARD>"),
    }
    spans = {r.text: personal_spans(r.found) for r in personal_data.with_spans(table(spark, texts)).collect()}
    assert {text: spans[text].get(kind) for text, (kind, _, _) in texts.items()} == {text: values for text, (_, values, _) in texts.items()}
    assert [r.text for r in personal_data.masked(table(spark, texts)).orderBy("doc_id").collect()] == [x[2] for x in texts.values()]


def personal_spans(found):
    return {kind: [x.value for x in spans] for kind, spans in found.asDict().items() if spans}


def plain_groups(texts, width, percent):
    def shingle_set(text):
        words = re.findall(BLANK, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return {i: (len(x), top(i)) for i, x in enumerate(sets)}


@pytest.mark.parametrize("frequent", [20, 2])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "MIN_FREQUENT", frequent)
    rng, texts = np.random.default_rng(1), list(ODD)
    shared = " ".join(f"s{i}" for i in range(30))
    for group in range(12):
        words = [f"w{group}x{i}" for i in range(60)]
        for _ in range(6):
            copy = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                copy[at] = f"new{rng.integers(1_000_000)}"
            texts.append(" ".join(copy) + (f" {shared}" if group % 2 else ""))
    found = jaccard_join.similar_groups(table(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_groups(texts, 4, 85)


def test_shingles_do_not_cross_texts():
    texts = pa.array([None, "", " a", "A b", "a B c d e", "a b  c\td"])
    assert [len(s) for s in shingles.Hasher(4).sets(texts)] == [0, 0, 1, 1, 2, 1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    coder = Tokenizer.from_file(path)
    pieces = packing.packed_sequences(table(spark, ODD), path, length=64).collect()
    rebuilt, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(pieces, key=lambda r: r.start):
        tokens = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(tokens) == r.length and r.start == len(rebuilt[r.doc_id])
        rebuilt[r.doc_id] += tokens
        places[r.sequence_id].append((r.offset, r.length))
    assert rebuilt == {i: coder.encode(x or "", add_special_tokens=False).ids + [2] for i, x in enumerate(ODD)}
    for sequence, parts in places.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 64 or sequence == max(places))
    assert packing.packed_sequences(table(spark, []), path).count() == 0


def test_word_ids_equal_those_of_the_whole_text():
    coder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    odd = ["a<|endoftext|>. B", "don't. Don't x' 't. it's!'s", "İx. σας ΣΑΣ. ΣΑΣ", "J\u030c. x.\u0301 y", "5%. »a». ß! SS", "  \t a. b.", "漢字. 漢 字", ""]
    for _ in range(2):
        for text, ids in zip(odd, coder.packed([text.split(" ") for text in odd])):
            assert np.frombuffer(ids, coder.kind).tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_quotations_found_and_clean_texts_left(spark):
    other = " ".join(f"filler{i}" for i in range(80))
    texts = [other, f"{other} {SENTENCE.upper()}! {other}", f"{other} {SENTENCE.rsplit(' ', 2)[0]} {other}", " ".join(SENTENCE.split()[:9]), None, ""]
    items = spark.createDataFrame([(1, SENTENCE), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.quoted_items(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.window_start) for r in found} == {(1, 1, 80), (2, 1, 80)}
    left = decontamination.without_quotations(table(spark, texts), items)
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5] and left.columns == ["doc_id", "text"]


def test_quotations_with_distant_fingerprints_are_found(spark):
    start = "old to to the stones mill past an sea ran stones mill over sea over ran the river ran stones"
    items = spark.createDataFrame([(1, f"{start} the the")], "item_id long, text string")
    found = decontamination.quoted_items(table(spark, [f"{start} wide birds"]), items).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(0, 1, 0.8)]


def plain_quotations(texts, items):
    """Every window of every text against every item of its length."""
    plain = lambda text: re.sub(r"[^\w\s]|_", "", (text or "").lower()).split()
    counted = lambda words: collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    found = {}
    for (i, text), (k, item) in itertools.product(enumerate(texts), enumerate(items)):
        words, wanted = plain(text), counted(plain(item))
        for start in range(len(words)) if wanted else ():
            window = counted(words[start : start + len(plain(item))])
            similarity = (window & wanted).total() / (window | wanted).total()
            if similarity >= 0.8 and similarity > found.get((i, k), (0,))[0]:
                found[i, k] = (similarity, start)
    return found


def test_quotations_equal_comparing_all_windows(spark):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choice(vocabulary, n)) for n in (5, 9, 24, 24, 70)] + ["a b c d e " * 6, None, ""]
    texts = [None, "", *items]
    for _ in range(60):
        words = (items[rng.integers(6)]).split()
        for at in rng.integers(0, len(words), rng.integers(0, 3)):
            words[at] = "other"
        texts.append(" ".join([*rng.choice(vocabulary, rng.integers(0, 150)), *words[rng.integers(0, 3) :], *rng.choice(vocabulary, rng.integers(0, 90))]))
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.similarity, r.window_start) for r in decontamination.quoted_items(table(spark, texts), known).collect()}
    best = plain_quotations(texts, items)
    # Found windows are aligned with the item by a shared shingle; another start can be slightly more similar.
    assert found.keys() == best.keys() and len(found) > 15
    assert all(0.8 <= similarity <= best[pair][0] for pair, (similarity, _) in found.items())
    assert decontamination.quoted_items(table(spark, []), known).count() == decontamination.quoted_items(table(spark, texts), known.limit(0)).count() == 0


def test_long_quotations_and_tables_of_numbers_take_time_by_their_length(spark):
    rng = np.random.default_rng(7)
    item = " ".join(map(str, rng.integers(0, 5000, 10_000)))
    started = time.monotonic()
    known = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.quoted_items(table(spark, [f"before it {item} after it"]), known).collect()
    assert [(r.doc_id, r.window_start, r.similarity) for r in found] == [(0, 2, 1.0)]
    # Invented numbers, with one that payment services give out for tests.
    numbers = " ".join(f"{x:04}" for x in rng.integers(0, 10_000, 100_000)) + " then 4111 1111 1111 1111"
    row = personal_data.with_spans(table(spark, [numbers])).first()
    assert [x.value for x in row.found.card] == ["4111 1111 1111 1111"] and row.found.card[0].end == len(numbers)
    assert all(numbers[x.start : x.end] == x.value for x in row.found.card_more)
    assert time.monotonic() - started < 90


def test_language_model_tells_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(2)
    sounds = {"aa": ["la", "mi", "so"], "bb": ["kr", "og", "ub"], "cc": ["ixe", "que", "zo"]}
    speak = lambda language: " ".join("".join(rng.choice(sounds[language], 3)) for _ in range(20))
    languages = [name for name in sounds for _ in range(40)]
    model = language_id.fit(table(spark, map(speak, languages), lang=languages), "doc_id", "text", "lang")
    new = [speak(name) for name in sounds] + [None, "12 34 !", ""]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predicted_languages(table(spark, new), model).collect()}
    assert [found[i][0] for i in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_toxicity_model_on_made_up_insults(spark):
    # Invented words stand in for insults.
    rng = np.random.default_rng(3)
    plain = lambda: " ".join("".join(rng.choice(["ta", "re", "on", "li", "se"], 3)) for _ in range(40))
    samples = [(0, plain().split()) for _ in range(150)] + [(1, [*plain().split(), rng.choice(["grumbleworp", "fizzlesnark"])]) for _ in range(150)]
    model = toxicity.train(samples, 0.5)
    texts = [plain(), f"{plain()} Grumbleworp! {plain()}", None, ""]
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table(spark, texts), model).collect()}
    assert scores[1] > 0.5 > scores[0] and scores[2] == scores[3] == scores[0]
    assert toxicity.train([], 0.25).score("anything") == 0.25


def test_toxicity_model_learns_rare_insults():
    # Invented words stand in for insults; each is in three of 300 toxic texts.
    rng = np.random.default_rng(3)
    plain = lambda: " ".join("".join(rng.choice(["ta", "re", "on", "li", "se"], 3)) for _ in range(40))
    insults = ["".join(rng.choice(["grum", "worp", "fizz", "snark", "blug", "quib", "zomp", "vak"], 4)) for _ in range(100)]
    model = toxicity.train([(0, plain().split()) for _ in range(300)] + [(1, [*plain().split(), x]) for x in insults * 3], 0.5)
    assert sum(model.score(f"{plain()} {x}") > 0.5 for x in insults) >= 90 and model.score(plain()) < 0.5


def test_rule_ensemble_learns_a_conjunction(spark):
    rng = np.random.default_rng(4)
    values = rng.random((400, len(quality_rules.FEATURES)))
    rows = [(int(x[0] > 0.4 and x[2] <= 0.6), *map(float, x)) for x in values]
    data = spark.createDataFrame(rows, ", ".join(["label int", *(f"{name} double" for name in quality_rules.FEATURES)]))
    model = quality_rules.fit(data, "label")
    right = data.filter((model.probability() >= 0.5).cast("int") == data.label).count()
    assert right >= 380
    assert quality_rules.fit(data.limit(0), "label").weights == ()


def test_address_parts_and_listed_rules(spark):
    urls = {
        "HTTP://Www.Example.ORG/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.org/x://b": ("a.org", "/x://b", "org/", "allow"),
        "https://a.org": ("a.org", "", None, "allow"),
        "http://xorg/": ("xorg", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_pages(pages).collect()}
    assert {u: x[:3] for u, x in found.items()} == {u: x[:3] for u, x in urls.items()}
    assert all(found[u][3] == x[3] for u, x in urls.items() if x[2])


PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>
<article><h1>Head {0}</h1><p>First   {0} &amp; more<br>text<p>Second {0}</p><div class="comments"><p>Nice!</p></div></article><footer>F {0}</footer>"""


def test_main_text_of_unclosed_pages(spark):
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", PAGE.format(i)) for i in range(5)] + [(9, None, None), (10, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extracted(pages).collect()}
    assert found == {**{i: f"Head {i}\nFirst {i} & more text\nSecond {i}" for i in range(5)}, 9: "", 10: ""}
    assert main_text.learn_wrapper([PAGE.format(i) for i in range(3)]) == "html/body/article"


def test_main_text_keeps_headings_and_leads_beside_the_longest_part(spark):
    html = "<html><body><div class=top>Our site</div><article><h1>Head {0}</h1><p>Lead {0}</p><div class=body><p>{1}</p></div></article></body></html>"
    pages = [(i, f"http://h.example/{i}", html.format(i, f"long text {i} " * 40)) for i in range(5)]
    found = main_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Head {i}\nLead {i}\n" + (f"long text {i} " * 40).strip() for i in range(5)}


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content has-sidebar'><p>Text</p></div><div class='sidebar'>Other</div>",
        "<article class='post comments-open'><p>Text</p><div class='comments'>Nice</div></article>",
        "<div id=widget><article><p>Text</p><div class='share ad-2'>Share</div></article></div><nav>Menu</nav>",
        "<form><div><p>Text</p></div></form><div class='cookie-notice'>OK</div>",
        "<div class=content>Text</div><div class=related><article>A</article><article>B</article></div>",
    ],
)
def test_main_text_of_elements_named_like_other_parts(html):
    assert main_text.main_text(f"<html><body>{html}</body></html>") == "Text"


SITE = """<html><body><header>Our site</header><div class=header>Best site</div><div class=date>Day {0}</div>
<div class=text><h1>Head {0}</h1><p>Part {0} of a long story</p><p>Subscribe to our letter</p><p>End {0} of the story</p></div></body></html>"""


def test_main_text_leaves_out_headers_and_blocks_that_all_pages_repeat(spark):
    pages = [(i, f"http://h.example/{i}", SITE.format(i)) for i in range(8)] + [(0, "http://h.example/0", SITE.format(0))] * 3
    pages += [(20 + i, f"http://copies.example/{i}", f"<html><body><div><p>The same story</p><p>Copy {i}</p></div></body></html>") for i in range(8)]
    found = {r.page_id: r.text for r in main_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3].split("\n")[-3:] == ["Head 3", "Part 3 of a long story", "End 3 of the story"] and "site" not in found[3]
    assert found[22] == "The same story\nCopy 2"
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extracted(nothing).count() == 0


@pytest.mark.parametrize(
    "part, n",
    [("<div>{0} ", 20_000), ("<li>{0}</li>", 20_000), ("<div class=c{0}>{0}</div>", 20_000), ("<h2>{0}</h2><p>text {0}", 20_000), ("<b>{0}</i></u>", 20_000)],
)
def test_main_text_of_deep_wide_and_unclosed_pages(part, n):
    pages = ["<html><body>" + "".join(part.format(i + shift) for i in range(n)) for shift in (0, 7)]
    started = time.monotonic()
    assert main_text.learn_wrapper(pages).startswith("html/body")
    text = main_text.main_text(pages[0])
    assert all(str(i) in text for i in range(0, n, 999)) and time.monotonic() - started < 20


def plain_matching(x, y):
    """Size of the largest matching of two trees by trying every pair of children."""
    a, b = list(x.children.items()), list(y.children.items())
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, (name, child) in enumerate(a, 1):
        for j, (other, node) in enumerate(b, 1):
            size = plain_matching(child, node) if name == other else 0
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size)
    return best[-1][-1] + 1


def test_tree_matching_equals_trying_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(60):
        keys, roots = {}, []
        for _ in range(2):
            names, parents = [""], [0]
            for i in range(1, 40):
                names.append(f"div.{rng.integers(6)}")
                parents.append(int(rng.integers(i)))
            roots.append(main_text._tree(main_text.Page(names, parents, [], []), keys)[0])
        assert len(main_text.aligned(*roots)) == plain_matching(*roots)


def test_pipeline_stages_hand_on_the_columns_of_documents(spark, tmp_path, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and 0 < docs.count() <= before
    assert {"sequence_id", "offset", "tokens"} <= set(docs.columns)


def test_checksums_of_pieces_match(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = packing.packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    whole = {(r.doc_id, r.start): zlib.crc32(r.tokens) for r in texts.collect()}
    assert whole == {(r.doc_id, r.start): r.ids_crc32 for r in packing.document_sequences(spark, folder).collect()}
