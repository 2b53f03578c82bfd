"""Archives, extraction, toxicity, sharding, tokens and tool calls on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from postpulse.llm import html_text, sharding, tool_calls, toxicity, warc
from postpulse.llm.bpe import Codec

PAGES = "page_id long, url string, html string, payload int"


def test_archives_give_back_every_payload(spark):
    html = ["<p>é</p>\r\n\r\nWARC/1.0", None, "", "same", "same", "same", "x" * 300_000]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a/{k}", h, 1) for k, h in enumerate(html)], PAGES)
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    for k, h in enumerate(html):
        data = (h or "").encode()
        assert got[k].payload_bytes == len(data)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 2, 3: 5, 4: 5}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_long_missing_and_repeated_page_ids_come_back_once_per_row(spark):
    ids = [2**60 + 1, 2**60 + 3, 2**60 + 5, None, None, 7, 7]
    html = ["same", "same", "other", "same", "alone", "twice", "twice"]
    pages = spark.createDataFrame([(k, None, h, 1) for k, h in zip(ids, html)], PAGES)
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()), key=repr)
    response = [(k, len(h), "response", None) for k, h in zip(ids[1:], html[1:])]
    assert got == sorted([(ids[0], 4, "revisit", ids[1]), *response], key=repr)


def test_records_have_the_required_headers():
    data = warc.record(1, "http://a/", "ABC", 2, b"", "2024-03-01T00:00:00Z")
    headers, payload = warc.parse_record(data)
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Profile", "WARC-Refers-To", "Content-Length"} <= set(headers) and not payload


def test_chosen_records_are_read_by_range(spark, scratch):
    pages = spark.createDataFrame([(k, f"http://a/{k}", f"page {k}", 1) for k in range(50)], PAGES)
    index = warc.write_archives(pages, f"file://{scratch}/archives")
    got = warc.read_records(index.where("url LIKE '%7'")).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [(k, f"page {k}".encode()) for k in range(7, 50, 10)]


def main_text(html):
    return "\n".join(html_text.read_page(html)[0])


def test_main_text_leaves_out_page_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">Cookies!</div><article><h1>Title &amp; more</h1><p><b>One <i>two</i>
      three<br><p>Four&nbsp;five &lt;x&gt;<ul><li>a<li>b</ul><div class="comments"><p>Reader</p></div></article>
      <aside>Side</aside><form>Name</form><footer>&copy; us</footer></body></html><di"""
    assert main_text(page) == "Title & more\nOne two three\nFour five <x>\na\nb"
    assert main_text("just text") == "just text"
    assert main_text(None) == main_text("") == ""


def test_blocks_on_all_pages_of_a_host_are_template(spark):
    page = lambda k: f"<body><p>Share this story</p><div><h1>Head {k}</h1><p>Body {k}</p></div><p>All rights reserved</p></body>"
    rows = [(k, f"https://www.host.example/{k}", page(k), 1) for k in range(12)]
    rows += [(20 + k, "http://copies.example/", "<p>same</p>", 1) for k in range(12)] + [(40, None, None, 1), (41, "http://[", "", 1)]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(got) == len(rows)
    assert all(got[k].text == f"Head {k}\nBody {k}" and got[k].n_chars == len(got[k].text) for k in range(12))
    assert all(got[20 + k].text == "same" for k in range(12)) and got[40].text == got[41].text == ""


def test_all_articles_and_the_text_around_them_are_kept():
    page = """<body><article><p>Teaser</p></article><p>Between</p><main><p>Main</p><article><p>Inner</p></article></main>
      <div class="post no-sidebar"><p>Post</p></div><div class="sidebar"><p>Side</p></div><article>Last</article></body>"""
    assert main_text(page) == "Teaser\nBetween\nMain\nInner\nPost\nLast"


def test_unclosed_elements_and_forms_around_a_page_keep_its_text():
    assert main_text('<article><p>One</p><p class="notice">x <b>y<p>Two<p>Three</article><p>Four</p>') == "One\nTwo\nThree\nFour"
    assert main_text("<body><form><h1>Head</h1><p>Body</p></form></body>") == "Head\nBody"
    assert main_text("<form>Name<article>Story</article>Send</form><p>End</p>") == "Story\nEnd"
    assert main_text('<div>a <span class="ad">b<span>c</span><div>d</div></span> e</div>').split() == ["a", "e"]
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def matches_by_trying_all(a, b):
    """Most nodes that can match, trying for the first children to match or to leave out either."""
    if isinstance(a, int) or isinstance(b, int):
        return int(a == b)
    if a[0] != b[0]:
        return 0
    def best(x, y):
        if not x or not y:
            return 0
        pair = matches_by_trying_all(x[0], y[0])
        return max(best(x[1:], y), best(x, y[1:]), pair + best(x[1:], y[1:]) if pair else 0)
    return 1 + best(a[1:], b[1:])


def test_trees_are_matched_as_well_as_by_trying_all():
    pick = random.Random(3)
    def tree(depth):
        return [pick.choice("ab"), *(tree(depth - 1) if depth and pick.random() < 0.5 else pick.randrange(4) for _ in range(pick.randint(1, 4)))]
    for _ in range(300):
        a, b = (["#page", *tree(2)[1:]] for _ in range(2))
        shared = set(html_text.hashes(a)) & set(html_text.hashes(b))
        nodes = [html_text._shared_part(t, shared, html_text.count()) for t in (a, b)]
        if all(nodes):
            plain = lambda n: [n.label, *map(plain, n.children)] if n.children else n.label
            assert html_text._match(*nodes)[0] == matches_by_trying_all(*map(plain, nodes))
        pairs = html_text.constant_blocks(a, b)
        texts = [list(html_text.hashes(t)) for t in (a, b)]
        assert all(texts[0][k] == texts[1][n] for k, n in pairs) and [n for _, n in pairs] == sorted({n for _, n in pairs})


def test_template_with_unknown_class_names_is_found_by_alignment(spark):
    page = lambda k: (f"<div class='zq1'><p>Start here</p></div><div class='zq2'>{''.join(f'<p>Story {k} part {n}</p>' for n in range(k % 4 + 1))}"
                      f"<p>Start here</p></div><div class='zq3'><p>Write to us</p></div>")
    rows = [(k, "http://made-up.example/", page(k), 1) for k in range(20)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[k] == "\n".join(f"Story {k} part {n}" for n in range(k % 4 + 1)) for k in got) and len(got) == 20


def test_templates_come_from_all_pages_of_a_host(spark):
    page = lambda k, end="<p>All rights reserved</p>": f"<body><div>{f'<p>Line {k} of a story told on this page</p>' * (1 + k % 3 * 150)}</div>{end}</body>"
    rows = [(k, "http://many.example/", page(k, "" if k % 10 == 0 else "<p>All rights reserved</p>"), 1) for k in range(40)]
    rows += [(50 + k, "http://few.example/", page(k), 1) for k in (0, 3)]
    edited = ["<p>One long paragraph of a story</p><p>Old end</p>", "<p>One long paragraph of a story</p><p>New end</p>"]
    rows += [(60 + k, "http://edited.example/", html, 1) for k, html in enumerate(edited)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(set(got[k].split("\n")) == {f"Line {k} of a story told on this page"} for k in range(40))
    assert got[50] == "Line 0 of a story told on this page" and got[53] == "Line 3 of a story told on this page"
    assert got[60] == "One long paragraph of a story\nOld end" and got[61] == "One long paragraph of a story\nNew end"


def test_toxicity_finds_misspellings_and_spares_quotations():
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("aeioubdglmnprstv") for _ in range(6))
    terms = ["gruntwort", "blockhead"]
    texts = [([word() for _ in range(40)], k % 4 == 0) for k in range(400)]
    labelled = [(" ".join(w[:20] + [pick.choice(terms)] * t + w[20:]), int(t)) for w, t in texts]
    model = toxicity.fit(labelled)
    assert {"gruntwort", "blockhead"} <= set(model.weights)
    assert model.misspelled("gruntwrot") == model.misspelled("grntwort") == "gruntwort" and model.misspelled("grutwrt") is None
    clean = model.score("abc def")
    assert model.score("you blockhead go") > 0.7 > clean and model.score("you blokhead go") > clean
    assert model.score('the report has "you blockhead" in it') < model.score("you blockhead go")
    assert 0 <= model.score(None) == model.score("") < 0.7
    assert toxicity.fit([]).score("x") < 0.7


def test_terms_with_a_stem_are_found_when_their_start_is_misspelled():
    model = toxicity.Lexicon({"gruntwort": 3.0, "gruntling": 2.0, "grunt*": 2.5})  # made-up terms
    assert model.match("gurntwort") == (3.0, False) and model.match("grntling") == (2.0, False)
    assert model.match("gruntwrot") == (2.5, True) and model.match("gurntxxxx") is None


def test_held_out_documents_score_well(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    test = docs.join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id")))
    counts = {(r.toxic, r.predicted): r["count"] for r in toxicity.score_documents(test, lexicon).groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0)) and counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_shards_are_even_whole_and_numbered(spark):
    texts = [None, "", *("x" * (k % 90) + str(k) for k in range(3000)), *["copy é"] * 500]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots, homes = [0] * 5, [[] for _ in range(5)], {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.size == len(text.encode()) + 8 and r.text_crc32 == zlib.crc32(text.encode())
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert homes.setdefault(text, r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots) and max(sizes) - min(sizes) < 0.01 * sum(sizes)
    assert sharding.shard_documents(docs.limit(0), 5).count() == 0


def test_tokens_equal_the_reference_library(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [None, "", " ", "a  b\n\n c\x1c d\x85e", "<|endoftext|>x <|endoftext|>", "don't WE'LL 123½ 😀😀　x", "-" * 900, "a" * 301, " " * 99 + "b", "aaaa bbbb" * 5]
    texts = odd + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").limit(300).collect()]
    codec, reference = Codec(spark, path), Reference.from_file(path)
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "k int, text string, decoded int")
    both = codec.round_trip(docs).collect()
    for r in codec.decode(codec.encode(docs)).collect():
        ids = reference.encode(texts[r.k] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False) and r in both
    assert codec.round_trip(docs.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    ref = lambda c: json.dumps({"q": {"$result": c}})
    calls = [(1, 0, "c", "find", ref("b")), (1, 0, "b", "find", ref("a")), (1, 0, "a", "find", '{"q": "é",  "n": 1}'),
             (1, 0, "a", "find", '{"q": "é",  "n": 1}'), (1, 1, "x", "find", ref("y")), (1, 1, "y", "find", ref("x")),
             (1, 1, "bad", "find", '{"q": 3}'), (1, 1, "junk", "find", "{"), (1, 1, "who", "other", "{}"), (2, 0, None, "find", None)]
    results = [(1, c, "r") for c in ("a", "b", "x", "y", "bad", "junk", "who", "lost")] + [(2, None, None)]
    args = (spark.createDataFrame([(1, 0, "user", None, 5), (1, 0, "user", None, 5)], "conv_id long, turn int, role string, text string, line int"),
            spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
            spark.createDataFrame(results, "conv_id long, call_id string, content string"))
    rows = tool_calls.format_conversations(*args, schemas).collect()
    made = {(r.kind, r.call_id): r for r in rows if r.conv_id == 1}
    assert [made["call", c].step for c in "abcxy"] == [0, 1, 2, None, None]
    assert made["call", "a"].line == '{"role":"assistant","tool_call":{"arguments":{"n":1,"q":"é"},"id":"a","name":"find"}}'
    assert made["message", None].line == '{"content":null,"role":"user"}'
    faults = {k: r.fault for k, r in made.items() if r.fault}
    assert faults == {("call", "c"): "no result", ("call", "x"): "calls in a circle", ("call", "y"): "calls in a circle",
                      ("call", "bad"): "arguments.q: not of type string", ("call", "junk"): "arguments: not JSON",
                      ("call", "who"): "unknown tool", ("result", "lost"): "no call"}
    assert len(rows) == 1 + 8 + 8 + 2
    assert tool_calls.format_conversations(*(t.limit(0) for t in args), schemas).count() == 0


def test_calls_that_share_or_lack_an_identifier_are_kept(spark):
    deep = "[" * 100_000 + "]" * 100_000
    calls = [(1, 0, None, "find", "{}"), (1, 1, None, "find", "{}"), (1, 0, "a", "find", "{}"), (1, 0, "a", "find", "{}"), (1, 2, "a", "find", '{"q": 1}'),
             (1, 3, "deep", "find", deep), (1, 3, "half", "find", '"\\ud800"'), (1, 3, "nan", "find", "[NaN]")]
    rows = tool_calls.format_conversations(
        spark.createDataFrame([], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([(1, c, "r") for c in ("a", "deep", "half", "nan")], "conv_id long, call_id string, content string"), {"find": {}}).collect()
    faults = sorted((r.turn, r.call_id or "", r.fault or "") for r in rows if r.kind == "call")
    assert faults == [(0, "", "no result"), (0, "a", ""), (1, "", "no result"), (2, "a", "identifier used before"),
                      *[(3, c, "arguments: not JSON") for c in ("deep", "half", "nan")]]
    assert sum(r.kind == "result" for r in rows) == 4 and all(json.loads(r.line) for r in rows)


@pytest.mark.parametrize("value, schema, wrong", [
    (True, {"type": "integer"}, True), (1.5, {"type": "number"}, False), ([1, "a"], {"items": {"type": "integer"}}, True),
    ({"a": 1}, {"properties": {}, "additionalProperties": False}, True), ("b", {"enum": ["a"]}, True), (None, {"type": "null"}, False)])
def test_schema_faults(value, schema, wrong):
    assert bool(tool_calls.fault(value, schema)) == wrong
