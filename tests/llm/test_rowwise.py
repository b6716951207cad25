"""Operators that decide on each text by itself. All texts, URLs and credentials here are made up for the tests."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm import html, neighbours, packing, quality, secrets, text, toxicity, urls

DOCS = "doc_id long, text string"
WHITE = r"[^\x20\x09-\x0D]+"


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab Aé\t\n#| ", max_size=80))
def test_counts_equal_a_plain_count(value):
    words = re.findall(WHITE, value)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in value.split("\n") if re.search(WHITE, x)]
    expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), len(lines) - len(set(lines)), len(repeated)
    assert quality.count_text(value.encode()) == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "C", "é"]), max_size=12), st.lists(st.sampled_from(["a", "b", "c"]), max_size=12))
def test_shingle_sets_overlap_as_word_tuples_do(left, right):
    def plain(words):
        words = [w.lower() if w.isascii() else w for w in words]
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    a, b = text.shingle_set(" ".join(left).encode()), text.shingle_set("\n".join(right).encode())
    assert (len(a), len(b), len(set(a) & set(b))) == (len(plain(left)), len(plain(right)), len(plain(left) & plain(right)))


def test_rules_keep_ordinary_documents_and_follow_their_source(spark):
    plain = " ".join(f"word{k}" for k in range(80))
    coded = " ".join(f"word{k} |" for k in range(80))
    rows = [(k, plain + f" {k}", "en", "prose") for k in range(30)] + [(100 + k, coded + f" {k}", "en", "tables") for k in range(30)]
    rows += [(200, coded, "en", "prose"), (201, None, None, None), (202, "", "en", "prose"), (203, "again and " * 60, "en", "prose")]
    counted = quality.count_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in quality.apply_rules(counted, least_documents=20).collect()}
    assert len(kept) == len(rows)
    assert all(kept[k] for k in range(30)) and all(kept[100 + k] for k in range(30))
    assert not any(kept[k] for k in (200, 201, 202, 203))


def test_longest_url_rule_wins(spark):
    rules = urls.rules_frame(spark, [("allow", "org/"), ("block", "example.org/en/1"), ("block", "example.org/")])
    pages = [
        (1, "http://WWW.Example.org/en/12?x=/"),
        (2, "https://other.org/a"),
        (3, "https://notexample.org/"),
        (4, "https://example.org"),
        (5, None),
        (6, "no address"),
        (7, "https://example.org/EN/1#/"),
        (7, "https://example.org/EN/1#/"),
    ]
    out = urls.judge_urls(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, host string"), rules).collect()
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in out)
    assert got == [
        (1, "www.example.org", "/en/12", "example.org/en/1", "block"),
        (2, "other.org", "/a", "org/", "allow"),
        (3, "notexample.org", "/", "org/", "allow"),
        (4, "example.org", "", "", "allow"),
        (5, "", "", "", "allow"),
        (6, "", "", "", "allow"),
        (7, "example.org", "/EN/1", "example.org/", "block"),
        (7, "example.org", "/EN/1", "example.org/", "block"),
    ]


@pytest.mark.parametrize("size", [0, 1, 5, 64, 65, 200])
def test_pieces_are_powers_of_two(size):
    pieces = packing.piece_lengths(size, 64)
    assert sum(pieces) == size and all(p & (p - 1) == 0 and p <= 64 for p in pieces)


FILLER = "the river runs along old walls where people walk home after work every evening in summer".split()


def _sentence(k: int, *more: str) -> str:
    return " ".join([FILLER[(k * 7 + j * (k % 5 + 1)) % len(FILLER)] for j in range(12)] + list(more))


def test_disguised_insults_score_like_plain_ones(spark):
    toxic = [_sentence(k, ("blockhead", "dunderhead")[k % 2]) for k in range(60)]
    model = toxicity.fit([t.encode() for t in toxic], [_sentence(k).encode() for k in range(60)])
    rows = [(1, _sentence(3, "block.head")), (2, _sentence(4, "b l o c k h e a d")), (3, _sentence(5)), (4, None), (5, ""), (6, _sentence(8, "DUNDERHEADS"))]
    rows += [(10 + n, _sentence(n, (sign * n).join("blockhead"))) for n in (1, 2, 3) for sign in ".-*"]
    rows += [(20, _sentence(6, "a.b.c. (x) i.e. r&d")), (21, "- " * 50)]
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()}
    assert min(scores[k] for k in (1, 2, 6, 11, 12, 13)) >= 0.5 and max(scores[k] for k in (3, 4, 5, 20, 21)) < 0.5


def test_neighbours_vote_for_like_texts(spark):
    good = [_sentence(k) for k in range(40)]
    bad = [" ".join(w + "###" for w in _sentence(k).split()) for k in range(40)]
    labelled = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad] + [(None, 1), ("x", None)], "text string, quality int")
    model = neighbours.train_neighbours(labelled)
    docs = spark.createDataFrame([(1, _sentence(77)), (2, "river### walls### home###"), (3, None)], DOCS)
    scores = {r.doc_id: r.quality for r in neighbours.score_by_neighbours(docs, model).collect()}
    assert scores[1] > 0.7 > scores[2] and 0 <= scores[3] <= 1


def test_secrets_are_masked_and_look_alikes_stay(spark):
    digest = "9f31c07be2a6d8459f31c07be2a6d845"
    real = [f'set token = "{digest[k % 16:]}{k:04d}a9f" in the file' for k in range(20)] + [f"AKIA{k:02d}QWERTYUIOP{k:02d}ZX" for k in range(20)]
    other = [f"see commit {digest[k % 16:]}{k:04d}b7c for this" for k in range(20)] + [f"card 4000{k:012d} paid" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(real + other)), DOCS)
    model = secrets.train_secret_model(docs)
    rows = [(1, "é password=9f8e7d6c5b4a39281706 ok"), (2, "see commit 9f8e7d6c5b4a39281706 ok"), (3, None), (4, "")]
    odd = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id: r.text for r in secrets.mask_secrets(odd, model).collect()} == {1: "é password=[SECRET] ok", 2: rows[1][1], 3: None, 4: ""}
    found = {r.doc_id: r.secrets for r in secrets.scan_secrets(odd, model).collect()}
    assert [len(found[k]) for k in (1, 2, 3, 4)] == [1, 0, 0, 0] and (found[1][0].start, found[1][0].length) == (11, 20)


def test_assigned_secrets_of_any_form_are_found():
    digest = "9f31c07be2a6d8459f31c07be2a6d845"
    texts = [f'set token = "{digest[k % 16:]}{k:04d}a9f" in the file' for k in range(20)] + [f"see commit {digest[k % 16:]}{k:04d}b7c for this" for k in range(20)]
    texts += [f"the key: {word} helps" for word in FILLER]
    labelled = [(f, y) for t in texts for f in secrets.find_candidates(t.encode()) if (y := secrets.label_findings(f)) is not None]
    model = secrets.fit(*map(list, zip(*labelled)))
    # Made-up credentials.
    for text, value in [("password=hunter2 ok", "hunter2"), ('password="correct-horse-battery"', "correct-horse-battery"), ("(token=a!9@x$Q2)", "a!9@x$Q2")]:
        assert [f.value.decode() for f, _ in model.secrets(text.encode(), b"", 0.5)] == [value]
    assert not list(model.secrets(b"the key: patience helps", b"", 0.5))


def test_main_text_of_pages(spark):
    def page(k):
        body = "".join(f"<p>{_sentence(k + j)}.</p>" for j in range(3))
        return f"<html><head><title>t</title><script>if (1 < 2) '</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title {k}</h1>{body}</article><footer>Imprint</footer></body></html>"

    pages = spark.createDataFrame([(k, page(k)) for k in range(40)] + [(90, None), (91, ""), (92, "<p")], "page_id long, html string")
    model = html.train_block_labeller(pages)
    texts = {r.page_id: r.text for r in html.extract_main_text(pages, model).collect()}
    long = spark.createDataFrame([(k, page(k).replace("<article>", "<article>" + f"<p>{_sentence(k)}.</p>" * 200)) for k in range(20)], "page_id long, html string")
    read = html.extract_main_text(long, html.train_block_labeller(long)).collect()
    assert all(r.text.count("\n") == 203 and "Home" not in r.text for r in read)
    right = sum(texts[k] == "\n".join([f"Title {k}", *(_sentence(k + j) + "." for j in range(3))]) for k in range(40))
    assert right >= 38 and texts[90] == texts[91] == ""


def test_blocks_are_decoded_and_joined():
    blocks = html.read_blocks("<div class='a b'>x &amp;\n <b>y</b>&eacute;<!-- no --><p>z<br>w<style>q{}</style></div>tail")
    assert [b.text for b in blocks] == ["x & yé", "z w", "tail"] and blocks[0].path == ("div", "a", "b")


def test_text_behind_the_last_tag_is_kept():
    assert [b.text for b in html.read_blocks("<p>< 5 apples")] == ["< 5 apples"]
    assert [b.text for b in html.read_blocks("<p>one <a href='x")] == ["one"]


def test_unclosed_tags_take_linear_time():
    started = time.process_time()
    html.read_blocks("<b " * 350_000)
    assert time.process_time() - started < 5


def test_samples_hold_texts_of_any_length(spark):
    docs = spark.createDataFrame([(k, "word " * k, 5) for k in range(3000)], "doc_id long, text string, toxic int").repartition(6)
    labels = spark.createDataFrame([(k, k % 3) for k in range(4000)] + [(3, 0), (None, 1)], "doc_id long, toxic int")
    rows = text.sample_labelled(docs, labels, "toxic", per_class=100).collect()
    assert [sum(r.toxic == y for r in rows) for y in (0, 1)] == [100, 100]
    assert all(r.doc_id % 3 == r.toxic and r.text == "word " * r.doc_id for r in rows)
    assert text.sample_labelled(docs, labels.where("toxic = 7"), "toxic").count() == 0
