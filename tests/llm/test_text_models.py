"""Language identification, language-model scores, chat text and page text on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import chat, language, ngram_filter, page_text
from barforge.llm.words import WordHasher, text_buffers
from barforge.sources.tables import read_table

ODD = ["", None, " \t\n", "\x1c\x85 x", "A a\vb\fB\r\n é É", "12 !?", "long " * 50_000]


def test_word_hashes_follow_words():
    import pyarrow as pa

    texts = ["the cat The CAT", None, "", "cat  the\n", " é\x85É x ", "a b", "ab"]
    offsets, data = text_buffers(pa.array(["skipped", *texts])[1:])
    hashes, counts = WordHasher().hash_words(offsets, data)
    words = [w for t in texts for w in (t or "").encode().lower().split()]
    assert counts.tolist() == [len((t or "").encode().lower().split()) for t in texts]
    assert len({(h, w) for h, w in zip(hashes.tolist(), words)}) == len(set(words)) == len(set(hashes.tolist()))


def test_held_out_languages_are_found(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200 and sum(r.lang == r.lang_pred for r in found) >= 0.99 * len(found)


def brute_best_path(scores, penalty):
    best = [(list(scores[0]), [[i] for i in range(len(scores[0]))])]
    values, paths = best[0]
    for row in scores[1:]:
        new = []
        for i, s in enumerate(row):
            j = max(range(len(row)), key=lambda j: values[j] - (penalty if i != j else 0))
            new.append((values[j] - (penalty if i != j else 0) + s, paths[j] + [i]))
        values, paths = [v for v, _ in new], [p for _, p in new]
    return max(values)


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(4)
    counts = np.array([5, 0, 1, 40, 5, 12])
    scores = rng.normal(size=(counts.sum(), 3)).astype(np.float32) * 3
    firsts = np.cumsum(counts) - counts
    labels = language._best_paths(scores, firsts, counts, 2.0)
    for a, n in zip(firsts, counts):
        if n:
            own = labels[a:a + n]
            value = scores[np.arange(a, a + n), own].sum() - 2.0 * (np.diff(own) != 0).sum()
            assert value == pytest.approx(brute_best_path(scores[a:a + n].tolist(), 2.0), abs=1e-3)


def test_mixed_and_odd_texts_get_spans(spark):
    english = ["the cat sat on the mat and the dog was with them", "this is what they have said about the weather"] * 5
    german = ["der Hund und die Katze sind nicht auf dem Dach", "ich weiß nicht was das Wetter heute macht"] * 5
    russian = ["собака и кошка сидят на крыше дома"] * 5
    train = spark.createDataFrame([(t, lang) for lang, ts in (("en", english), ("de", german), ("ru", russian)) for t in ts] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.fit_languages(train)
    texts = [" ".join(english[:2] + german[:2]), "кошка на крыше", "漢字", *ODD]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = [r for r in language.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert [s.lang for s in got[0].spans] == ["en", "de"]
    assert got[1].lang_pred == "ru" and got[2].lang_pred in ("de", "en", "ru")
    assert [r.lang_pred == "und" for r in got[3:]] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert all(0 <= r.score <= 1 for r in got)
    assert language.identify_languages(docs.limit(0), model).count() == 0
    assert language.fit_languages(train.limit(0)).languages == []


def test_copies_and_long_texts_leave_no_language_unlearned(spark):
    """Made-up texts: one English text many times beside others, and German in a single long text."""
    english = [f"the cat number {i} sat with them" for i in range(20)]
    rows = [(t, "en") for t in english for _ in range(50)] + [("der Hund und die Katze sind nicht auf dem Dach " * 600, "de")]
    train = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(train, per_language=20)
    once = language.fit_languages(train.distinct(), per_language=20)
    assert model.languages == ["de", "en"] and np.array_equal(model.windows, once.windows)
    assert [r[0] for r in language.label_texts(["die Katze und der Hund", "the cat sat"], model)] == ["de", "en"]


def test_scores_beat_single_words_on_held_out_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + [(10_000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in ngram_filter.score_texts(docs, F.col("doc_id") % 10 != 0).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 10 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    held_out = [r for i, r in got.items() if i % 10 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got.values())


def test_filter_returns_levels_of_what_it_holds():
    settings = ngram_filter.FilterSettings()
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 20_000, np.uint64) * np.uint64(2), rng.zipf(1.5, 20_000) % 10_000 + 1
    levels = settings.levels(counts)
    segment = ngram_filter.filter_segment(keys, levels, settings)
    found = ngram_filter.probe_levels(segment, keys, settings)
    assert (found >= levels).all() and (found == levels).mean() > 0.95
    assert (ngram_filter.probe_levels(segment, keys + np.uint64(1), settings) == 0).mean() > 0.95
    assert (settings.smallest()[levels] <= counts).all() and (counts < settings.smallest()[levels + 1]).all()
    assert not ngram_filter.probe_levels(ngram_filter.filter_segment(keys[:0], levels[:0], settings), keys, settings).any()


def test_pairs_seen_once_count(spark):
    """Made-up texts: each phrase occurs once, and its words in another order are less likely."""
    texts = [f"alpha{i} beta{i} gamma{i} delta{i}" for i in range(200)] + [f"delta{i} beta{i} alpha{i} gamma{i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_filter.score_texts(docs, F.col("doc_id") < 200).collect()}
    assert sum(got[i] > got[200 + i] + 1 for i in range(200)) > 190 and len(got) == 400


def test_scores_equal_brute_force_and_made_up_words_score_low(spark, sf001):
    """Scores from a filter so large that it hardly errs, beside the same formula over plain counts; some texts are random letters."""
    settings, rng = ngram_filter.FilterSettings(bits_per_entry=80), np.random.default_rng(6)
    real = [r.text for r in read_table(spark, sf001, "documents").where("length(text) > 200").select("text").collect()]
    made_up = ["".join(rng.choice(list("abcdefghij      "), 2000)) for _ in range(20)]
    texts = [*real, *ODD, *ODD, *real[:5], *made_up]
    training = [i % 10 != 0 and i < len(texts) - len(made_up) for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, training))], "doc_id long, text string, known boolean")
    got = {r.doc_id: r for r in ngram_filter.score_texts(docs, F.col("known"), settings).collect()}
    words = [["", *(t or "").encode().lower().split(), ""] for t in texts]
    single = Counter(w for ws, k in zip(words, training) if k for w in ws[1:])
    pairs = Counter(p for ws, k in zip(words, training) if k for p in zip(ws, ws[1:]))
    total, seen = sum(single.values()), Counter(single.values())
    unseen = seen[1] / total
    unknown = unseen / (seen[1] ** 2 / (2 * seen[2]))
    smallest = settings.smallest()

    def probability(before, word):
        weight = settings.pair_weight if single[before] else 0
        together = smallest[settings.levels(np.array([pairs[before, word]]))[0]]
        alone = (1 - unseen) * single[word] / total if single[word] else unknown
        return weight * min(1, together / max(1, single[before])) + (1 - weight) * alone

    for i, ws in enumerate(words):
        if len(ws) < 5000:
            assert got[i].score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(ws, ws[1:])), rel=1e-6)
    mean = {i: r.score / r.n_tokens for i, r in got.items()}
    best_made_up = max(mean[i] for i in range(len(texts) - len(made_up), len(texts)))
    held_out = [mean[i] for i in range(0, len(real), 10)]
    # A few documents are noise themselves.
    assert sum(m > best_made_up for m in held_out) >= 0.98 * len(held_out) and best_made_up < np.mean(held_out) - 1


def test_scores_of_empty_and_untrained_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert ngram_filter.score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = ngram_filter.score_texts(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0), (0, 0)] and all(math.isfinite(r.score) for r in rows)


def test_chat_text_reads_back(spark):
    odd = ["", None, r"\### Assistant: </turn> ok", "####", "<</turn>\n", "\\", "</turn", "a: b", "\\\\###\\", "é\n\n"]
    turns = [(c, t, role, odd[(c * 3 + t) % len(odd)]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    turns += [(50, 0, "assistant", "first"), (51, None, None, None), (51, 1, "user: ###", "x"), (None, 1, "user", "no id"),
              (60, 0, "user", "q"), (60, 0, "user", "q"), (60, 1, "assistant", "r")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, segment string")
    segments = chat.format_conversations(frame)
    got = {r.conv_id: r for r in chat.read_back(segments.orderBy(F.desc("segment"))).collect()}
    formatted = {}
    for r in segments.orderBy("conv_id", "segment").collect():
        formatted[r.conv_id] = formatted.get(r.conv_id, "") + r.text
    assert set(got) == {t[0] for t in turns}
    for c, r in got.items():
        own = sorted((t for t in turns if t[0] == c), key=lambda t: (t[1] is not None, t[1] or 0))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.n_turns == len(own) and r.formatted_chars == len(formatted[c])
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c for c, r in got.items() if not r.in_order} == {50, 51, 60}
    assert chat.read_back(chat.format_conversations(frame.limit(0))).count() == 0


# A made-up page with every part that is not main text, unclosed tags and character references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>old</p> --><div class="cookie-notice">Cookies</div>
<article><h1>Head &amp; line</h1><p><b>First<br>part &lt;x&gt;&nbsp; end<p>Second
  line <i>in</i>line.<div class="ad">Buy</div><form><input name=q>Search</form><aside>Side</aside><ul><li>One<li>Two</ul>
<section id="comments"><p>Nice!</p></section></article><footer>&copy; me</footer></body></html>"""


def test_page_parts(spark):
    pages = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (4, "http://b.example", "plain & text < 3"),
             (5, "http://b.example", "<p>open <b>bold"), (6, "http://b.example", "<div class='ad'>only</div>"), (None, None, "<p>x")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & line\nFirst part <x> end\nSecond line inline.\nOne\nTwo", 2: "", 3: "", 4: "plain & text < 3", 5: "open bold", 6: "", None: "x"}


def test_recurring_subtrees_go_unless_they_are_the_content(spark):
    """Made-up hosts: one repeats a box on every page, one holds copies of a single page."""
    box = "<div><p>All rights reserved</p><p>Call us</p></div>"
    pages = [(i, "http://site.example/%d" % i, f"<body>{box}<div><p>Story number {i} has its own words, and more than the box.</p></div></body>") for i in range(30)]
    pages += [(100 + i, "http://copies.example/", "<body><div><p>The same story on every page of this host.</p></div></body>") for i in range(30)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story number 3 has its own words, and more than the box."
    assert got[103] == "The same story on every page of this host."
    nameless = [(None, u, h) for _, u, h in pages[:30]]
    texts = {r.text for r in page_text.extract_pages(spark.createDataFrame(nameless, "page_id long, url string, html string")).collect()}
    assert texts == {f"Story number {i} has its own words, and more than the box." for i in range(30)}
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_boxes_repeated_in_articles_go_and_copied_articles_stay(spark):
    """Made-up hosts: one puts the same box into every article, one publishes a single article on many pages."""
    page = "<body><div>Top</div><article><h1>%s</h1><p>It is <b>new</b>.</p>%s</article></body>"
    box = "<div><p>Read more of our stories every day</p><ul><li>Join us</li></ul></div>"
    pages = [(i, "http://site.example/%d" % i, page % (f"Story {i}", f"<p>Words of {i}</p><ul><li>Yes</li><li>{i}</li></ul>{box}")) for i in range(30)]
    pages += [(100 + i, "http://copies.example/%d" % i, page % ("Same", f"<p>One story</p>{box}") + f"<p>Page {i}</p>") for i in range(30)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3\nWords of 3\nYes\n3"
    assert got[103] == "Same\nIt is new.\nOne story\nRead more of our stories every day\nJoin us"


def test_frames_named_after_a_part_keep_the_main_text():
    """Made-up pages whose outer element is named after the menu or sidebar that it holds."""
    side, story = '<div class="sidebar"><p>Menu</p></div>', "<h1>Head</h1><p>The story is longer than the menu.</p>"
    comments = '<div id="comments"><article class="comment"><p>Nice!</p></article></div>'
    for page in (f'<div class="content-sidebar-wrap"><article>{story}{comments}</article>{side}</div>',
                 f'<div class="has-sidebar"><main>{story}</main>{side}</div>', f'<div class="has-sidebar">{side}{story}</div>'):
        assert page_text.main_text(page_text.parse(f"<body>{page}</body>"), set()) == "Head\nThe story is longer than the menu."


def test_pages_keep_their_articles(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    import html

    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:h1|p)>", article.replace("<br>", " "))]
        assert got[r.page_id] == "\n".join(b for b in blocks if b)
