"""SimHash groups, fingerprints, line deduplication and decontamination against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm import decontamination, fingerprints, line_dedup, simhash
from postpulse.llm.components import connected_components

DOCS = "doc_id long, text string, lines string, score int"


def _text(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words)]


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "own", k) for k, t in enumerate(texts)], DOCS)


def _plain_simhash(text: str) -> int:
    words = [w for w in "".join(c.lower() if c < "\x7f" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chain_star_and_pair(spark):
    links = [(k + 1, k) for k in range(20)] + [(100 + k, 100) for k in range(1, 9)] + [(-5, -9), (-5, -9)]
    got = connected_components(spark.createDataFrame(links, "high long, low long"))
    roots = {r.node: r.root for r in got.collect()}
    assert roots == {k: 0 for k in range(21)} | {100 + k: 100 for k in range(9)} | {-5: -9, -9: -9}


def test_simhash_groups_match_all_pairs(spark):
    base = _text(1, 300)
    texts = [" ".join(base), " ".join(base), " ".join(base[:150] + ["odd"] + base[151:]), " ".join(base[:-1]), "Éa\tB\nc", "two words",
             None, "", " \n", *(" ".join(_text(k, 40)) for k in range(2, 12))]
    prints = [_plain_simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == list(zip(range(len(texts)), prints, group))
    assert simhash.near_duplicates(_docs(spark, ["x"]).limit(0)).count() == 0


def test_documents_without_id_are_no_near_duplicates(spark):
    rows = [(1, "same text here"), (2, "same text here"), (None, "another text of its own"), (3, "third words")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == ["another text of its own", "same text here", "third words"]


def test_bits_apart_up_to_the_limit_are_linked(spark):
    flips = [0, 0b111, 1 << 63 | 1 << 32 | 1, 0b1111 << 20, 0b11 << 31]
    rows = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f,) for f in flips], "fingerprint long")
    links = {(r.high % 2**64, r.low % 2**64) for r in simhash.near_links(rows).collect()}
    assert {frozenset(x) for x in links} == {frozenset((a, b)) for a in flips for b in flips if a < b and (a ^ b).bit_count() <= 3}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_of_near_fingerprints_are_not_broadcast(spark, scratch):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    assert "Broadcast" not in _plan(simhash.near_links(spark.read.parquet(f"{scratch}/prints")))


def test_near_duplicates_send_no_table_through_the_driver(spark):
    groups = simhash.near_duplicates(_docs(spark, ["same words here"] * 3 + [" ".join(_text(k, 40)) for k in range(20)]))
    assert groups.collect() and "Broadcast" not in _plan(groups)  # the plan as it ran


def test_sketches_estimate_and_merge(spark):
    words = _text(3, 3000)
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[:1500]), " ".join(words[1496:]))], "a string, b string, c string")
    a, b, c = (fingerprints.sketch(F.col(x)) for x in "abc")
    row = rows.select(fingerprints.resemblance(a, b).alias("near"), fingerprints.containment(b, a).alias("inside"),
                      fingerprints.distinct_shingles(a).alias("n"), (fingerprints.merged(b, c) == a).alias("same")).first()
    assert abs(row.near - 0.5) < 0.15 and row.inside > 0.8 and abs(row.n / 2996 - 1) < 0.3 and row.same
    parts = rows.select(F.lit(1).alias("k"), F.explode(F.array(b, c)).alias("s"))
    assert fingerprints.merge_groups(parts, "k", "s").first().s == rows.select(a).first()[0]


def test_sketches_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), (" ?! ",), ("one two",), ("One, TWO",)], "t string")
    got = [r[0] for r in rows.select(fingerprints.sketch(F.col("t"))).collect()]
    assert got[:3] == [[], [], []] and got[3] == got[4] and len(got[3]) == 1
    near = rows.select(fingerprints.resemblance(fingerprints.sketch(F.col("t")), F.array().cast("array<bigint>"))).collect()
    assert [r[0] for r in near] == [1.0, 1.0, 1.0, 0.0, 0.0]


def _sentences(seed: int, count: int) -> str:
    return " ".join(" ".join(_text(seed * 100 + k, 9)) + "." for k in range(count))


def test_repeated_passages_leave_later_documents(spark):
    one, two = _sentences(1, 7), _sentences(2, 7)
    texts = [f"{_sentences(3, 2)}\n{one} {two}", f"{_sentences(4, 2)} {one}\n{_sentences(5, 1)}", f"{two}\n{one}\n{one}",
             None, "", "short.", "short.", _sentences(6, 9), _sentences(1, 2)]
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(_docs(spark, texts)).collect()}
    assert len(got) == len(texts) and got[0].lines == "own"
    assert got[1].text == f"{_sentences(4, 2)} {_sentences(5, 1)}" and got[1].earlier_ids == [0] and got[1].removed_lines == 7
    assert got[2].text == ""
    assert all(got[k].text == texts[k] and not got[k].removed_lines for k in (0, *range(3, 9)))
    assert line_dedup.deduplicate_lines(_docs(spark, ["x"]).limit(0)).count() == 0


def test_copied_passages_leave_with_their_short_last_lines(spark):
    line = lambda seed, words: " ".join(_text(seed, words)) + ". "
    long, tail = line(20, 25) + line(21, 40), line(22, 4) + line(23, 2)
    texts = [long, long + tail, "\n" + long + tail, line(24, 9) + long + tail + line(25, 8), line(26, 20) + tail, tail]
    got = [r.text for r in line_dedup.deduplicate_lines(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [long, tail.rstrip(), "", (line(24, 9) + line(25, 8)).rstrip(), *texts[4:]]


def test_benchmark_items_are_found_despite_replaced_words(spark):
    item, other = _text(7, 30), _text(8, 25)
    fifth = [("zz" if k % 5 == 4 else w) for k, w in enumerate(item)]
    third = [("zz" if k % 3 == 1 else w) for k, w in enumerate(item)]
    texts = [" ".join(_text(9, 50) + item + _text(10, 5)), " ".join(fifth).upper(), " ".join(third), None, "", " ".join(_text(11, 90)),
             " ".join(item + other), " ".join(item[3:])]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "a b c")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.matched_words) for r in
           decontamination.benchmark_overlaps(_docs(spark, texts), bench).collect()}
    assert got == {(0, 1): (50, 30), (1, 1): (0, 24), (6, 1): (0, 30), (6, 2): (30, 25), (7, 1): (-3, 27)}
    assert decontamination.benchmark_overlaps(_docs(spark, texts), bench.limit(0)).count() == 0


def test_masks_leave_no_pattern_of_replaced_words_out():
    for size in range(1, 26):
        masks = [mask for mask, least, most in decontamination.MASKS if least <= size <= most]
        seeds = [{start + k for k in mask} for mask in masks for start in range(size - max(mask))]
        assert all(any(seed.isdisjoint(replaced) for seed in seeds) for replaced in combinations(range(size), size // 5))


def test_short_benchmark_items_are_found(spark):
    items = [_text(40 + size, size) for size in range(1, 12)]
    replaced = [[w if k != len(item) // 2 or len(item) < 5 else "zz" for k, w in enumerate(item)] for item in items]
    texts = [" ".join(["yy", *item, "yy"]) for item in replaced]
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.start_word for r in decontamination.benchmark_overlaps(_docs(spark, texts), bench).collect()}
    assert got == {(k, k): 1 for k in range(len(items))}


def test_random_replacements_match_a_search_of_every_place(spark):
    pick = random.Random(9)
    items = [_text(60 + k, pick.randint(8, 45)) for k in range(12)]
    texts = []
    for k in range(60):
        item = list(pick.choice(items))
        for at in pick.sample(range(len(item)), int(len(item) * pick.choice([0, .1, .2, .2, .25]))):
            item[at] = "zz"
        texts.append(_text(200 + k, pick.randint(0, 9)) + item[pick.choice([0, 0, 1, 3]):] + _text(300 + k, pick.randint(0, 9)))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            best = max(sum(0 <= s + k < len(text) and text[s + k] == w for k, w in enumerate(item)) for s in range(-len(item), len(text)))
            if best >= .8 * len(item):
                expected[d, i] = best
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    docs = _docs(spark, [" ".join(t) for t in texts])
    got = {(r.doc_id, r.item_id): r.matched_words for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert got == expected and len(got) > 20
    longest = decontamination.benchmark_overlaps(docs, bench, min_words=30).select("item_id").distinct().collect()
    assert {r.item_id for r in longest} == {i for _, i in expected if len(items[i]) >= 30}


def _plain_deletion(texts: list[str]) -> list[str]:
    """Each text without the lines of any run of 30 words or more that stands in an earlier text."""
    split = [line_dedup.lines_of(t) for t in texts]
    plain = [[" ".join(line.split()) for line in lines] for lines in split]
    kept = []
    for later, lines in enumerate(plain):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[a:b]) >= 30 and any(
                        lines[a:b] == other[k:k + b - a] for other in plain[:later] for k in range(len(other))):
                    gone.update(range(a, b))
        kept.append("".join(line for k, line in enumerate(split[later]) if k not in gone).rstrip() if gone else texts[later])
    return kept


def test_deleted_lines_equal_a_search_through_all_earlier_texts(spark):
    pick = random.Random(17)
    lines = [" ".join(_text(100 + k, pick.choice([1, 3, 9, 14, 35]))) + ". " for k in range(12)]
    texts = []
    for _ in range(40):
        start = pick.randrange(12)
        texts.append("".join((lines + lines)[start:start + pick.randint(1, 7)] + pick.sample(lines, pick.randint(0, 4))))
    got = [r.text for r in line_dedup.deduplicate_lines(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == _plain_deletion(texts)


def test_documents_without_id_keep_their_text_and_others_their_long_ids(spark):
    text = _sentences(4, 9)
    rows = [(None, text, "own", 1), (2**60 + 1, text, "own", 1), (2**60 + 3, text, "own", 1)]
    got = {r.doc_id: (r.text, r.earlier_ids) for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {None: (text, []), 2**60 + 1: (text, []), 2**60 + 3: ("", [2**60 + 1])}
