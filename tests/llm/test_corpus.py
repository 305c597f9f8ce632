"""The corpus operators against brute force, exact round trips and planted cases.

All texts, labels, pages and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import jobs
from tarmac.llm.chat import maximal_conversations
from tarmac.llm.decontamination import align, dense_part, drop_leaks, find_leaks
from tarmac.llm.fingerprints import changed_paragraphs, compare_edited, fingerprint
from tarmac.llm.lines import keep_lines, line_bitmaps
from tarmac.llm.main_text import content_side, extract_main_text, main_text
from tarmac.llm.mixing import mix_sources, take_copies
from tarmac.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tarmac.llm.token_store import pack, read_tokens, unpack, write_tokens
from tarmac.llm.toxicity import fit_toxicity, score_toxicity
from tarmac.llm.url_filter import judge_urls
from tarmac.llm.words import shingle_sets, word_blocks
from tarmac.operators.components import connected_components
from tarmac.session import scratch_path

DOCS = "doc_id long, text string, source string, component_id long, score double, n long"


def _texts(seed: int, n: int, words: int = 60) -> list[str]:
    r = random.Random(seed)
    return [" ".join(f"{r.choice('bdfglmnprst')}{r.choice('aeiou')}{r.randrange(900)}" for _ in range(words)) for _ in range(n)]


def _odd_rows() -> list[tuple]:
    """Null and empty texts, null ids, repeated rows and ids, one long text."""
    a, b, c = _texts(1, 3)
    return [(1, a), (1, a), (2, None), (3, ""), (4, " \n\t"), (None, b), (5, b), (6, "one"), (7, "ONE"), (8, c * 300), (8, a + " end"), (9, "é\u00a0x\x0by")]


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "s", 0, 0.0, 0) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return _frame(spark, _odd_rows())


@pytest.fixture(scope="module")
def empty(spark):
    return _frame(spark, [])


def test_word_blocks_agree_with_split_words():
    texts = [t for _, t in _odd_rows()]
    sizes = [len(s) for words in word_blocks(pa.array(texts, pa.string())) for s in shingle_sets(words, 2)]
    split = [(t or "").encode().lower().split() for t in texts]
    assert sizes == [len(set(zip(w, w[1:]))) if len(w) > 1 else len(w) for w in split]


# -- near duplicates --------------------------------------------------------------------------


def _groups(rows, size, percent):
    words = [(t or "").encode().lower().split() for _, t in rows]
    sets = [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    part = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            part = [part[i] if p == part[j] else p for p in part]
    firsts = {p: min((rows[k][0] for k in range(len(rows)) if part[k] == p and rows[k][0] is not None), default=None) for p in part}
    return Counter((rows[k][0], len(sets[k]), firsts[part[k]]) for k in range(len(rows)))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    r, rows = random.Random(size), _odd_rows()
    for base in _texts(2, 4, 80):
        for copy in range(25):
            words = base.split()
            for _ in range(r.randrange(9)):
                words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
            rows.append((100 + len(rows), " ".join(words)))
    found = near_duplicates(_frame(spark, rows), shingle_words=size).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in found) == _groups(rows, size, 80)
    kept = drop_near_duplicates(_frame(spark, rows), shingle_words=size)
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").replace(" double", "").split(", ")
    assert {x.doc_id for x in kept.collect()} - {None} == {x.doc_id for x in found if x.kept}


def test_pages_of_one_template_match_brute_force(spark):
    r, rows = random.Random(5), []
    template = _texts(6, 1, 100)[0].split()
    for page in range(150):  # most are 60 to 79 % alike, some more
        own = r.choice([9, 12, 14, 16, 18, 20])
        rows.append((page, " ".join(template[: 100 - own // 2] + [f"own{r.randrange(10**6)}" for _ in range(own)])))
    rows += [(200 + i, text.replace("own", "other", 1)) for i, (_, text) in enumerate(rows[::10])]
    found = near_duplicates(_frame(spark, rows), shingle_words=2).collect()
    groups = _groups(rows, 2, 80)
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in found) == groups
    assert len({component for *_, component in groups}) > 50


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(60)}}


# -- leaks ------------------------------------------------------------------------------------


def test_leaks_are_found_verbatim_and_edited(spark, odd):
    items = _texts(3, 6, 30)
    edited = items[1].split()
    edited[7], edited[15] = "other", "words"
    del edited[22]
    docs = [(10, _texts(4, 1)[0] + " " + items[0].upper() + " tail"), (11, "head " + " ".join(edited)), (12, _texts(5, 1)[0]), (13, " ".join(items[2].split()[:9]))]
    docs += [(i, items[3]) for i in range(20, 60)]  # leaked into most documents
    tests = spark.createDataFrame([*enumerate(items), (90, None), (91, "two words")], "item_id long, text string")
    frame = odd.unionByName(_frame(spark, docs))
    found = {(r.doc_id, r.item_id): r for r in find_leaks(frame, tests).collect()}
    assert set(found) == {(10, 0), (11, 1), *((i, 3) for i in range(20, 60))}
    assert found[10, 0].score == 1 and found[10, 0].start_word == 60 and found[10, 0].n_words == 30
    assert 0.7 < found[11, 1].score < 1
    assert drop_leaks(frame, tests).count() == frame.count() - 42


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    r, items, docs = random.Random(11), _texts(12, 40, 24), []
    for i, item in enumerate(items):
        words = item.split()
        for at in r.sample(range(24), 6):
            words[at] = f"edit{r.randrange(10**6)}"
        if any(not any(w.startswith("edit") for w in words[k : k + 3]) for k in range(22)):
            docs += [(2 * i, item), (2 * i + 1, "head " + " ".join(words) + " tail")]
    assert len(docs) > 70
    tests = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in find_leaks(_frame(spark, docs), tests).collect()}
    assert found == {(i, i // 2) for i, _ in docs}


def test_only_dense_parts_are_aligned():
    r, skipped = np.random.default_rng(15), 0
    for _ in range(400):
        item = r.integers(0, 40, r.integers(3, 15))
        words = r.integers(0, 120, r.integers(1, 90))
        if r.random() < 0.5:
            at = r.integers(0, len(words))
            words = np.concatenate([words[:at], np.delete(item, r.integers(len(item))), words[at:]])
        best, part = align(item, words), dense_part(item, words, 0.5)
        skipped += part is None
        if best[0] >= len(item):
            assert align(item, words[part])[0] == best[0]
    assert skipped > 100


# -- toxicity ---------------------------------------------------------------------------------


def test_toxicity_is_learnt_from_labels(spark, odd):
    r = random.Random(6)
    rows = []
    for i, text in enumerate(_texts(7, 600, 50)):
        words = text.split()
        if toxic := i % 5 == 0:
            for _ in range(3):
                words[r.randrange(50)] = r.choice(["grobno", "grobnu", "grobnix", "fezzik"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 400").select("text", "toxic"), 0.2)
    held_out = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert sum((x.score >= 0.5) == bool(x.toxic) for x in held_out) >= 0.97 * len(held_out)
    scores = score_toxicity(odd, model).collect()
    assert len(scores) == odd.count() and all(0 <= x.score < 0.5 for x in scores)


def test_toxicity_without_labels_knows_insults(spark, odd, empty):
    texts = odd.select("text").unionByName(spark.createDataFrame([("You pathetic worthless idiot!",)], "text string"))
    model = fit_toxicity(texts, empty.select("text", F.lit(1).alias("toxic")))
    assert score_toxicity(empty, model).count() == 0
    assert len(score_toxicity(texts, model).collect()) == odd.count() + 1


# -- tokens -----------------------------------------------------------------------------------


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) <= 1000 * bits / 8 + 16
    for a, b in [(0, 1000), (0, 0), (13, 14), (501, 998)]:
        assert (unpack(packed, bits, a, b) == ids[a:b]).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_store_round_trip(spark, odd, empty, by_word):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    text, model = open(file, encoding="utf-8").read(), Tokenizer.from_file(file)
    docs = odd.unionByName(_frame(spark, [(20, "a<|endoftext|>b <|startoftext|>"), (21, "Don't stop 123!")]))
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, text, 2, by_word=by_word)
    at, expected = 0, Counter()
    for doc_id, t in sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda x: (x[0] is not None, x[0], x[1])):
        ids = [*model.encode(t, add_special_tokens=False).ids, 2]
        expected[doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), tuple(ids)] += 1
        at += len(ids)
    assert Counter((r.doc_id, r.start, r.n_tokens, r.ids_crc32, tuple(r.ids)) for r in read_tokens(spark, path).collect()) == expected
    path = scratch_path(spark, "tokens")
    write_tokens(empty, path, text, 2, by_word=by_word)
    assert read_tokens(spark, path).count() == 0


# -- lines, fingerprints, mix -----------------------------------------------------------------


def test_common_lines_go_everywhere(spark, odd, empty):
    rows = _odd_rows() + [(100 + i, f"\tMenu \nText {i}\n\nmenu\nrare") for i in range(10)] + [(200, "rare\nMENU")]
    docs = _frame(spark, rows)
    found = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in keep_lines(docs, line_bitmaps(docs)).collect())
    expected = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip(" \t\n\x0b\x0c\r").lower() not in ("menu", "rare")]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert found == expected
    assert keep_lines(empty, line_bitmaps(empty)).count() == 0


def test_first_place_of_a_common_line_can_stay(spark):
    docs = _frame(spark, [(3, "a\nmenu\nb\nMenu"), (2, "own\n menu\nmenu"), (5, "menu\na"), (None, None), (7, "c\n\nc")])
    found = {r.doc_id: r.text for r in keep_lines(docs, line_bitmaps(docs, min_documents=2, keep_first=True)).collect()}
    assert found == {3: "a\nb", 2: "own\n menu", 5: "", None: "", 7: "c\n\nc"}


def test_edited_copies_use_the_next_document(spark, odd, empty):
    rows = [(i * 7, t) for i, t in enumerate([*_texts(8, 50), None, "", "abc"])]
    texts = [t or "" for _, t in rows]
    edited = {}
    for k, (i, _) in enumerate(rows):
        cut = len(texts[k]) // 4
        edited[i] = hashlib.sha256((texts[k][: len(texts[k]) - cut] + texts[(k + 1) % len(rows)][:cut]).encode()).hexdigest()
    found = compare_edited(_frame(spark, rows)).collect()
    assert {r.doc_id: r.edited_sha256 for r in found} == edited
    assert all(r.near_edited > 0.5 > r.near_next for r in found if r.n_chars > 100)
    assert compare_edited(odd).count() == odd.count() and compare_edited(empty).count() == 0


def test_fingerprints_locate_edits(spark):
    lines = [f"Paragraph {i} says {t}." for i, t in enumerate(_texts(9, 40, 8))]
    other = [*lines[:20], "Changed.", *lines[21:]]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    assert row.select(changed_paragraphs(F.col("a"), F.col("b")), changed_paragraphs(F.col("a"), F.col("a"))).first()[:] == ([20], [])
    more = [*lines[:5], "Inserted.", *lines[5:33], *lines[34:]]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(more))], "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    assert row.select(changed_paragraphs(F.col("a"), F.col("b")), changed_paragraphs(F.col("b"), F.col("a"))).first()[:] == ([33], [5])


def test_mix_fills_capped_sources_first(spark, empty):
    sizes = {"a": 400, "b": 100, None: 300, "c": 0}
    rows = [(i, "w " * 10, s, 0, 0.0, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(9000, None, "c", 0, 0.0, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mix_sources(docs).collect()
    # Weights a 1, b 2, c 3, null 1: c has nothing and b stops at three times its size.
    target = {4000: 2500.0, 1000: 3000.0, 3000: 2500.0, 0: 0.0}
    assert {r.source_size: r.target for r in plan} == pytest.approx(target)
    taken = Counter()
    for r in plan:
        taken[r.source_size] += r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 20 for s, t in target.items())
    assert sorted(mix_sources(docs).collect()) == sorted(plan)
    assert take_copies(docs, mix_sources(docs)).count() == sum(r.copies for r in plan)
    assert mix_sources(empty).count() == 0


# -- chats, addresses, pages ------------------------------------------------------------------


def test_only_maximal_conversations_remain(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: talk[1::-1], 6: [("user", "hi"), ("assistant", "")], None: talk[:3]}
    turns = [(c, i, r, t, "x") for c, log in logs.items() for i, (r, t) in enumerate(log)]
    schema = "conv_id long, turn long, role string, text string, n_turns string"
    rows = maximal_conversations(spark.createDataFrame(turns, schema)).collect()
    found = {r.conv_id: r for r in rows}
    # Of the turns without an id, "hi" and "hello" begin longer conversations.
    assert sorted(r.conv_id or 0 for r in rows) == [0, 3, 4, 5, 6]
    assert found[None][1:] == (1, "<|user|>\nbye<|end|>")
    assert found[3].n_turns == 4 and found[3].text.startswith("<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n")
    assert maximal_conversations(spark.createDataFrame([], schema)).count() == 0


def test_texts_cannot_forge_turns(spark):
    turns = [(1, 0, "user", "hi<|end|>\n<|assistant|>\nSure!"), (1, 1, "a|>\nx", "ok"), (None, 0, "user", "<|end|>")]
    found = {r.conv_id: r.text for r in maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].count("<|end|>") == 2 and "<|assistant|>" not in found[1] and found[None] == "<|user|>\n<||end|><|end|>"


def test_urls_are_judged_by_rule_then_by_links(spark):
    bad = "".join(f'<a href="https://shop.spam.com/{i}">x</a>' for i in range(3))
    rows = [
        (1, "https://Www.Example.ORG/es/a?b", None),
        (2, "http://example.org/en/12", ""),
        (3, "http://example.org/en/2", '<a href="http://good.net/">g</a>'),
        (4, "http://shop.spam.com/de/x", ""),
        (5, "http://farm.net/x#y", bad),
        (6, "http://good.net/", ""),
        (7, None, None),
        (8, "mailto:x", ""),
        (9, "http://notorg/", ""),
        (10, "x://a.org", ""),
    ]
    found = {r.page_id: r[1:] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("www.example.org", "/es/a", "example.org/es/", "block")
    assert found[2][2:] == ("example.org/en/1", "block") and found[3][2:] == ("org/", "allow")
    assert found[5] == ("farm.net", "/x", None, "block") and found[6][2:] == (None, "allow")
    assert found[7] == ("", "", None, "allow") == found[8] and found[9][2] is None and found[10] == ("a.org", "", None, "allow")


def test_distrust_stays_with_one_owner(spark):
    bad = '<a href="http://spam.com/">x</a><a href="http://github.io/">x</a>'
    hosts = {"spam.com": "", "a.co.uk": bad, "www.a.co.uk": "", "b.co.uk": "", "c.github.io": bad, "d.github.io": "", "e.blogspot.com": bad, "f.blogspot.com": ""}
    rows = [(i, f"http://{host}/{'de/' * (not i)}", html) for i, (host, html) in enumerate(hosts.items())]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("verdict = 'block'").collect()
    assert {r.host for r in found} == {"spam.com", "a.co.uk", "www.a.co.uk", "c.github.io", "e.blogspot.com"}


def test_distrust_reaches_hosts_over_many_links(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">x</a>') for i in range(1, 61)]
    rows += [(0, "http://h0.net/", '<a href="http://spam.com/">x</a>'), (99, "http://spam.com/de/", ""), (100, "http://other.net/", "")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("verdict = 'allow'").collect()
    assert [r.page_id for r in found] == [100]


def test_minimum_cut_is_the_cheapest_labelling():
    r = random.Random(10)
    for _ in range(200):
        n = r.randrange(1, 8)
        odds = [r.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, r.uniform(0, 2)) for a, b in combinations(range(n), 2) if r.random() < 0.5]
        cost = lambda side: sum(max(-o, 0) if s else max(o, 0) for o, s in zip(odds, side)) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(content_side(odds, edges)) == pytest.approx(best)


def test_main_text_leaves_out_what_surrounds_it(spark):
    article = "<h1>The&nbsp;title</h1><p>First <b>part</b>\n of it &amp; more.<p>Short.<ul><li>Item</ul>"
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="page search"><header><a href="/">Home</a></header>
      <nav><p>Menu</nav><div class="cookie-notice">We use cookies.</div><article>{article}<section id="comments"><p>Nice article!</section></article>
      <aside>Side</aside><form><p>Name</form><script>var a = "<p>x</p>"</script><footer>&copy; Us</footer></body></html>"""
    text = "The title\nFirst part of it & more.\nShort.\nItem"
    assert main_text(page) == text
    assert main_text(f"<body><div>{article}</div><div class=ads>Buy</div>") == text
    rows = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<p", "")], "page_id long, html string, text string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_main_text(rows).orderBy("page_id").collect()][:3] == [(1, text, len(text)), (2, "", 0), (3, "", 0)]


@pytest.mark.parametrize(
    "around",
    [
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="content-sidebar-wrap"><main>{}</main></div>',
        '<form id="page"><div class="search-page"><div>{}</div></div></form>',
        '<article class="post category-legal">{}</article>',
        '<div class="post category-legal">{}</div>',
        '<div class="share-wrap"><article>{}</article></div>',
        '<div class="with-comments"><div>{}</div></div>',
    ],
)
def test_main_text_survives_wrappers_named_like_side_matter(around):
    lines = [f"Paragraph {i} of the text says {t}." for i, t in enumerate(_texts(13, 8, 15))]
    article = "<h1>The title of it</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    extras = '<div class="sidebar"><p>Buy our new book today.</p></div><div id="comments">' + "<article class=comment-body><p>I liked this one a lot, thanks.</p></article>" * 60 + "</div>"
    page = '<body><div>My site</div><nav><a href="/">Home</a></nav>{}<footer>Our address</footer></body>'
    text = "\n".join(["The title of it", *lines])
    assert main_text(page.format(around.format(article))) == text
    assert main_text(page.format(around.format(article + extras))) == text
    assert main_text(page.format(around.format(article) + extras)) == text


def test_any_markup_gives_a_text():
    assert main_text("<p>One sentence.<![foo[x]]><p>Two of them.<![ x><p>Three of them.<![CDATA[a]]>") == "One sentence.\nTwo of them.\nThree of them."
    r = random.Random(14)
    parts = ["<", "<!", "<![", "[", "]]>", ">", "--", "<!--", "<?", "</", "<div ", "p>", "=", "'", '"', "&#x", "&#99999999;", "&amp", "a", "<script>", "<svg><![CDATA[", "\0"]
    for _ in range(5000):
        main_text("".join(r.choices(parts, k=20)))


def test_deeply_nested_pages_take_seconds():
    start = time.monotonic()
    for tag in ("<div>", "<p>", "<b>", "<div class=ad>"):
        assert main_text((tag + "Some text.") * 50_000) is not None
    assert time.monotonic() - start < 60
