"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from driftload.llm import (
    contamination,
    languages,
    near_duplicates,
    page_text,
    pieces,
    repeated_passages,
    token_files,
    toxicity,
    vector_links,
    web_archives,
)
from driftload.llm.arrays import text_slices
from driftload.llm.components import components

DOCUMENTS = "doc_id long, text string, band string, starts string"  # the last two clash with inner names
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed=1, n=60):
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choices("abcdeé", k=dice.randint(1, 5)))
    texts = [" ".join(word() for _ in range(dice.randint(1, 120))) for _ in range(n)]
    passage = " ".join(word() for _ in range(40))
    for i in range(n):
        source = texts[dice.randrange(n)]
        texts += [source] if i % 4 == 0 else []
        texts += [source.replace("a", "b", dice.randint(1, 3))] if i % 4 == 1 else []
        texts += [f"{source}\n{passage}  {source[:40]}"] if i % 4 == 2 else []
    texts += [None, "", "  \n", "one", "One", "one two", "x" * 5000, "é " * 4000, "a b 　c"]
    return list(enumerate(texts, start=5))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)


def roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 70)] + [(3, 3), (69, 70)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({x for link in links for x in link}, links)
    assert found == {i: r for i, r in expected.items() if i != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rows = corpus()
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = roots(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root)


def test_crowded_bucket_returns_a_link_for_each_component():
    sets = [range(0, 100), range(0, 90), range(200, 300), range(0, 100), range(195, 300)]
    table = pa.table(
        {"outer": [True, True, True, False, False], "doc_id": [1, 2, 3, 4, 5], "root": [1, 2, 3, 4, 5], "shingles": [list(x) for x in sets]}
    )
    assert near_duplicates._reach(table).to_pylist() == [{"a": 1, "b": 4}, {"a": 2, "b": 4}, {"a": 3, "b": 5}]


def removed_words(rows):
    first, out = {}, {}
    for i, text in sorted(rows):
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        out[i] = words, gone
    return out


@pytest.mark.parametrize("bucket", [100, 1 << 20])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket * 20)
    rows = corpus(2)
    expected = removed_words(rows)
    docs = frame(spark, rows)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.removal_summary(docs).collect()}
    kept = {i: " ".join(w for k, w in enumerate(words) if k not in gone) for i, (words, gone) in expected.items()}
    assert found == {i: (len(w), len(g), hashlib.sha256(kept[i].encode()).hexdigest()) for i, (w, g) in expected.items()}
    texts = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert {i: WORDS.findall(t or "") for i, t in texts.items()} == {i: WORDS.findall(t) for i, t in kept.items()}
    assert texts[next(i for i, t in rows if t is None)] is None


class CountedTokenizer:
    """A tokenizer that counts the texts it is given one by one."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, text, **options):
        self.texts += 1
        return self.tokenizer.encode(text, **options)

    def encode_batch(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch(texts, **options)


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    definition = pieces.read_tokenizer(token_files.TOKENIZER)
    tokenizer = pieces.load_tokenizer(definition)
    rows = corpus(5)
    token_files.write_token_files(frame(spark, rows[::-1]), str(tmp_path / "tokens"), definition)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize(("segment", "chunk"), [(7, 5), (64, 1000), (10**6, 10**6)])
def test_archives_return_every_payload(spark, tmp_path, segment, chunk):
    html = {1: "a\r\n\r\nb" * 50, 2: None, 3: "", 4: "é\n" * 37, 5: "a\r\n\r\nb" * 50, 6: "\r\n", 7: "q" * 64}
    pages = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in html.items()], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "warc"), segment)
    payloads = {}
    for r in sorted(web_archives.read_archives(spark, str(tmp_path / "warc"), chunk_bytes=chunk).collect()):
        payloads.setdefault(r.page_id, []).append(r)
    for i, rows in payloads.items():
        payload = (html[i] or "").encode()
        last = rows[-1]
        assert last.last and last.payload_bytes == len(payload)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert last.refers_to == {1: 5, 2: 3}.get(i)
        assert last.record_type == ("revisit" if i in (1, 2) else "response")
        if i not in (1, 2):
            assert b"".join(r.data for r in rows) == payload and all(len(r.data) <= chunk for r in rows)
    assert set(payloads) == set(html)


def test_main_text_without_site_template(spark):
    page = "<title>t</title><div>{standing}</div><article><h1>A &amp; {i}</h1><p>Shared  quote<br>x<p><i>own</i> {i}</article><div class=comments><p>c</div>"
    rows = [(i, f"http://site/{i}", page.format(i=i, standing="Join us")) for i in range(12)]
    rows += [(100, "http://site/x", "<div>Join us</div><div>Only <b>this"), (101, None, None), (102, "http://other/", "<div>Join us</div>")]
    rows += [(103, "http://o/", "<b>" * 5000 + "deep"), (104, "http://o/", "<nav>no</nav>a&nbsp;b<script>'</p>'</script>&lt;")]
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A & 3\n\nShared quote x\n\nown 3"
    assert [found[i] for i in (100, 101, 102, 103, 104)] == ["Only this", "", "Join us", "deep", "a b<"]


def test_template_is_what_a_large_share_of_distinct_pages_holds(spark):
    table = "<article><table><tr><td>Yes<td>{i}</table><blockquote><div>Quoted</div></blockquote><div>{often}</div></article>"
    rows = [(i, f"http://a/{i}", table.format(i=i, often="Box" if i < 12 else i)) for i in range(60)]
    rows += [(100 + i, f"http://b/{i}", "<div>Menu</div><p>One page at many addresses") for i in range(12)]
    rows += [(200 + i, f"http://b/{i}", f"<div>Menu</div><p>Page {i}") for i in range(12)]
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Yes\n\n3\n\nQuoted\n\nBox"
    assert (found[105], found[205]) == ("One page at many addresses", "Page 5")


@pytest.mark.parametrize("box", ["form", "div class='content no-sidebar'", "div class=has-sidebar", "div class=with-comments"])
@pytest.mark.parametrize("article", ["<article><p>All of it</article>", "<main><p>All of it</main>", "<div><p>All of it</div>"])
def test_boxes_around_the_article_stay(box, article):
    page = f"<body><header><a>Site</a></header><{box}><nav>Menu</nav>{article}<div class=share>Share</div></{box.split()[0]}><footer>End</footer>"
    assert page_text.main_text(page) == "All of it"


@pytest.mark.parametrize("tag", ['a href="x""', "a title=it's", "a title='say \"'", "b class='x' data-a"])
def test_stray_quotes_lose_no_text(tag):
    page = f"<article><p>One <{tag}>two</{tag[0]}> three<p title='5 > 4'>Four</article>"
    assert page_text.main_text(page) == "One two three\n\nFour"


@pytest.mark.parametrize("name", ["class=related-work", "id=share-price", "class=notice-period", "class='lead notice'"])
def test_prose_stays_whatever_its_class(name):
    assert page_text.main_text(f"<article><p {name}>Text</p><ul class=share-links><li>Share</ul></article>") == "Text"
    if "-" in name:
        assert page_text.main_text(f"<div {name}>Text</div>") == "Text"


def test_text_does_not_depend_on_the_other_pages_given(spark):
    page = "<div>Join us</div><p>Text {0}</p><div>Box {0}</div>"
    pages = spark.createDataFrame([(i, f"http://a/{i}", page.format(i)) for i in range(30)], "page_id long, url string, html string")
    templates = page_text.site_templates(pages)
    few = {r.page_id: r.text for r in page_text.page_texts(pages.where("page_id < 1"), templates).collect()}
    two = {r.page_id: r.text for r in page_text.page_texts(pages.where("page_id < 2")).collect()}
    assert few[0] == two[0] == "Text 0\n\nBox 0"


def test_comments_that_are_articles_are_left_out():
    page = "<article><h1>Title</h1><p>Text</article><div class=comments><article><p>A much longer comment</article></div>"
    assert page_text.main_text(page) == "Title\n\nText"


def test_vector_links_equal_all_pairs(spark):
    dice = np.random.default_rng(1)
    base = dice.normal(size=(30, 24))
    vectors = np.concatenate([base, base[:10] + dice.normal(size=(10, 24)) * 0.2, base[:5], base[:5] * 3, base[:8] + dice.normal(size=(8, 24)) * 0.4])
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    root = roots([i for i, _ in rows + odd], list(zip(a.tolist(), b.tolist(), strict=True)))
    counts = np.bincount(np.concatenate([a, b]), minlength=905)
    for block in (7, 1000):
        found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_links(frame, block=block).collect()}
        assert found == {i: (counts[i], root[i]) for i in root}


def test_edited_benchmark_passages_are_found(spark):
    dice = random.Random(6)
    word = lambda: "".join(dice.choices("abcdefgh", k=dice.randint(2, 7)))
    items = [[word() for _ in range(dice.randint(12, 50))] for _ in range(40)]
    docs = []
    for i, item in enumerate(items):
        words = list(item)
        for _ in range(len(words) // 6):
            at = dice.randrange(len(words))
            words[at : at + dice.randint(0, 1)] = [word()] if dice.random() < 0.6 else []
        docs.append((i, " ".join([word() for _ in range(200)] + words + [word() for _ in range(200)]).upper()))
    clean = [(1000 + i, " ".join(word() for _ in range(300))) for i in range(20)] + [(2000, None), (2001, "")]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(frame(spark, docs + clean), benchmark).collect()}
    assert found == {(i, i) for i in range(40)}


@pytest.mark.parametrize("kind", ["deleted", "inserted", "replaced"])
def test_recall_at_the_most_edits_allowed(kind):
    dice = random.Random(3)
    word = lambda: "".join(dice.choices("abcdefgh", k=dice.randint(2, 7)))
    items = [[word() for _ in range(dice.randint(12, 60))] for _ in range(150)]
    docs = []
    for item in items:
        words = list(item)
        for at in sorted(dice.sample(range(len(words)), len(words) // 4), reverse=True):
            words[at : at + (kind != "inserted")] = [word()] if kind != "deleted" else []
        docs.append(" ".join([word() for _ in range(150)] + words + [word() for _ in range(150)]))
    known = contamination.read_items(np.arange(150), pa.array([" ".join(x) for x in items]))
    found = set()
    for texts in text_slices(pa.array(docs)):
        row, item, _ = contamination.search(known, texts)
        found |= set(zip((row + texts.first_row).tolist(), item.tolist(), strict=True))
    assert found <= {(i, i) for i in range(150)} and len(found) >= 0.9 * 150


def test_passage_with_too_many_edits_is_no_leak(spark):
    item = [f"word{i}x" for i in range(40)]
    docs = frame(spark, [(1, " ".join(item[:26] + ["other"] * 30))])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert contamination.contaminated(docs, benchmark).count() == 0


def test_toxicity_of_unseen_spellings():
    dice = random.Random(7)
    word = lambda: "".join(dice.choices("abcdefghimnorst", k=dice.randint(2, 8)))
    insult = lambda: "zwiquk" + "".join(dice.choices("aeiou", k=3))
    texts = [[word() for _ in range(dice.randint(5, 150))] for _ in range(700)]
    toxic = np.arange(700) % 5 == 0
    for i in np.flatnonzero(toxic):
        texts[i][dice.randrange(len(texts[i]))] = insult()
    texts = pa.array([" ".join(x) for x in texts])
    model = toxicity.train(texts.slice(0, 500), toxic[:500])
    scores = np.concatenate([model.scores(x) for x in text_slices(texts.slice(500))])
    assert ((scores >= toxicity.THRESHOLD) == toxic[500:]).mean() > 0.95


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([(5, None)], "doc_id long, toxic int")
    found = toxicity.toxicity(frame(spark, [(5, None), (None, "a b"), (6, "")]), labels).collect()
    assert len(found) == 3 and {r.predicted for r in found} == {0}


def test_languages_by_held_out_texts(spark):
    dice = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "os", "qu", "ment"]}
    rows = []
    for i in range(300):
        lang = dice.choice(list(syllables))
        rows.append((i, " ".join("".join(dice.choices(syllables[lang], k=3)) for _ in range(dice.randint(5, 200))), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.languages(docs).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in found)
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 295
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_languages_are_learned_from_whole_texts(spark):
    dice = random.Random(9)
    text = lambda syllables: " ".join("".join(dice.choices(syllables, k=3)) for _ in range(150))
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"]}
    notice = "Terms of use 0123. " * 30
    rows = [(i, notice + text(syllables[lang]), lang) for i in range(60) for lang in [dice.choice(["aa", "bb"])]]
    copied = notice + text(syllables["aa"])
    rows += [(100 + i, copied, "aa") for i in range(300)]
    rows += [(1000 + i, text(syllables[lang]), None) for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in languages.languages(docs).collect()}
    assert [found[1000 + i] for i in range(40)] == ["aa", "bb"] * 20


def test_rows_are_removed_one_by_one(spark, tmp_path):
    passage, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, [(None, passage), (None, other), (5, passage), (5, "clean"), (6, other)])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, other), (5, "clean"), (6, other)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == [passage, other, "clean"]
