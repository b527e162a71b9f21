"""Corpus operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm.bins import best_fit_decreasing
from cadenza.llm.components import connected_components, linked_groups
from cadenza.llm.line_dedup import remove_repeated_lines
from cadenza.llm.main_text import main_text, minimum_cut
from cadenza.llm.mixing import mix_sources, repeat_by_mix
from cadenza.llm.near_duplicates import document_counts, duplicate_groups, keep_one_per_group, shingles
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality import QualityModel, judge_quality, quality_model
from cadenza.llm.sharding import shard_documents
from cadenza.llm.tokens import PieceEncoder, count_tokens, tokenizer_path
from cadenza.llm.toxicity import SYMBOLS, Restorer, symbols, toxicity_model, toxicity_score
from cadenza.llm.text_arrays import text_groups
from cadenza.llm.vector_search import top_k_inner_products
from cadenza.session import checkpoint_dir

SCHEMA = "doc_id long, text string, source string, size int"
#: Made-up texts: null, empty, spaces only, repeated rows, tabs, odd spaces and a special token's name.
STORY = " ".join(f"word{i} and{i % 7}" for i in range(60))
ROWS = [
    (1, STORY, "a", 1), (2, STORY, "a", 1), (3, STORY.replace("word30", "other"), "b", 2), (4, None, None, None),
    (5, "", "b", 0), (6, "   \n\t ", "c", 0), (7, "Short one.\nShort one.", "c", 5), (7, "Short one.\nShort one.", "c", 5),
    (8, "double  spaces   here\r\n it's 12345 <|endoftext|> naïve 中文 text's end ", "a", 1),
    (None, "a row without an id but with enough words to be seen", "b", 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_best_fit_decreasing_fills_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10).tolist() == [0, 1, 0, 1, 1]
    assert best_fit_decreasing([12, 1], 10).tolist() == [0, 1]


def test_shards_keep_equal_texts_together_and_number_rows(docs, empty):
    rows = shard_documents(docs, shards=3).collect()
    assert len(rows) == len(ROWS)
    shard_of, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        shard_of[r["text_crc32"], r["size"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty, shards=3).count() == 0


def test_mix_stays_within_limits_and_repeats_rows(docs, empty):
    first, again = (sorted(map(str, mix_sources(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(ROWS)
    assert all(0 <= r["copies"] <= 3 for r in mix_sources(docs).collect())
    assert repeat_by_mix(docs).columns == docs.columns
    assert mix_sources(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_the_library(name):
    encoder = PieceEncoder(tokenizer_path(name))
    texts = [t or "" for _, t, _, _ in ROWS] + ["a_b!c 3.14 'tis wide\x1cfs Été \n\n x", "İstanbul ΟΔΟΣ don't"]
    for text in texts * 2:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_token_counts_come_from_the_cache(docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    first = sorted(map(str, count_tokens(docs, path, f"{scratch}/cache").collect()))
    stored = docs.sparkSession.read.parquet(f"{scratch}/cache").count()
    assert sorted(map(str, count_tokens(docs, path, f"{scratch}/cache").collect())) == first
    assert len(first) == len(ROWS)
    assert docs.sparkSession.read.parquet(f"{scratch}/cache").count() == stored == 7


def test_every_token_is_packed_once(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    encoder = PieceEncoder(path)
    ids = {r[0]: encoder.encode(r[1] or "") + np.array([2], "<u4").tobytes() for r in ROWS}
    filled, covered = defaultdict(list), defaultdict(int)
    for r in pack_documents(docs, path, end_id=2, capacity=64).collect():
        assert zlib.crc32(ids[r.doc_id][4 * r.start: 4 * (r.start + r.length)]) == r.ids_crc32
        filled[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {d: len(x) // 4 * (2 if d == 7 else 1) for d, x in ids.items()}
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(empty, path, end_id=2).count() == 0


def test_quality_measures(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model(docs, labels)
    assert isinstance(model, QualityModel)
    rows = {r.doc_id: r for r in judge_quality(docs, model).collect()}
    assert (rows[7].n_words, rows[7].n_dup_lines, rows[7].base_failed) == (4, 1, True)
    assert (rows[4].n_words, rows[4].kept, rows[1].n_words, rows[1].kept) == (0, False, 120, True)
    repeated = spark.createDataFrame([(1, "a b c d e f a b c d e g h i j")], "doc_id long, text string")
    assert judge_quality(repeated, model).first().n_repeat_words == 10
    assert judge_quality(empty, model).count() == 0


def test_disguised_words_are_restored():
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for group in text_groups(["the rotten banana is a plain word in this made up text " * 20]):
        s = symbols(group.codes)
        np.add.at(counts, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
    restored = Restorer(counts).restore(["R0tten b@n@na", "r o t t e n fruit", "b.a.n.a.n.a", "plaaaaain", "", "a b"])
    assert restored == ["rotten banana", "rotten fruit", "banana", "plain", "", "a b"]


def test_symbols_at_the_end_and_between_spaces_are_read():
    # Made-up corpus and disguised words.
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for group in text_groups(["green moss on a pie and a melon is no fun at all " * 20]):
        s = symbols(group.codes)
        np.add.at(counts, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
    restored = Restorer(counts).restore(["mo$$", "a p13.", "m 3 l 0 n", "1 2 3 4", "melon!", "moss!)"])
    assert [r.strip() for r in restored] == ["moss", "a pie", "melon", "1 2 3 4", "melon", "moss"]


def test_toxicity_is_learned_from_labels(spark):
    # Made-up insult: documents with "grumbleworm" count as toxic.
    rows = [(i, f"{STORY[i: i + 200]} {'you grumbleworm' if i % 4 == 0 else 'you friend'} {i}", int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id < 150"))
    new = spark.createDataFrame([("such a gr0mbleworm",), ("such a grumblew0rm",), ("such a friend",), (None,)], "text string")
    scores = [r[0] for r in new.select(toxicity_score(F.col("text"), model)).collect()]
    assert scores[1] > 0.5 > max(scores[2:])


def test_main_text_leaves_boilerplate_out():
    # Made-up page.
    page = """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><nav><ul><li><a>Home</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site.</p></div><article><h1>News &amp; more</h1><p>First
    paragraph<br>here.<p>Second.<div class=ad>Buy now</div></article><section id="comments"><p>I disagree with it.</p></section>
    <form><label>Name</label></form><script>if (a < b) "</p>"</script><footer>(c)</footer></body></html>"""
    assert main_text(page) == "News & more\nFirst paragraph here.\nSecond."
    assert main_text("") == main_text("<p>") == ""


@pytest.mark.parametrize("page", [
    # Made-up pages whose layout names sound like boilerplate.
    '<body class="right-sidebar"><p>{}</p></body>',
    '<div class="overflow-hidden"><p>{}</p></div>',
    '<div class="has-sidebar"><article><p>{}</p></article><div class="sidebar"><p>Elsewhere</p></div></div>',
    '<div id="search-page"><main class="no-comments"><p>{}</p></main></div>',
    '<article><svg class="icon"/><p>{}</p></article>',
    '<article><p>{}</p></article><div hidden><p>Not shown</p></div><div class="related"><article><p>Teaser</p></article></div>',
])
def test_layout_names_do_not_hide_the_main_text(page):
    text = "A made-up paragraph that has enough words to be seen as the content of its page by anyone who reads it."
    assert main_text(page.format(text)) == text


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        scores = rng.normal(size=n).round(2).tolist()
        edges = [(a, b, float(rng.random())) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return (sum(abs(s) for s, kept in zip(scores, labels) if (s > 0) != kept)
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(minimum_cut(scores, edges)) == pytest.approx(best)


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 40))
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [float("nan")] * 40), (902, [None] * 40), (903, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = top_k_inner_products(table, F.col("vec_id") % 100 == 0, k=5, row_block=64, query_block=2)
    whole = np.floor(1024 * vectors).astype(int)
    expected = set()
    for q in (0, 100, 200):
        ranked = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found.where("query_id < 900").collect()} == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def alike_sets(rng):
    """Made-up item sets: twins with a common third, edited copies of one set, and a chain of edits."""
    sets = {n: {*range(10), *range(1000 + n // 2 * 100, 1018 + n // 2 * 100), -n - 1} for n in range(100)}
    fresh = iter(range(10**6, 10**7))
    for n in range(100, 220):
        gone = set(rng.choice(100, rng.integers(0, 25), False).tolist())
        sets[n] = {i for i in range(500, 600) if i - 500 not in gone} | {next(fresh) for _ in gone}
    last = set(range(700, 750))
    for n in range(220, 280):
        last = set(sorted(last)[rng.integers(2, 8):])
        last |= {next(fresh) for _ in range(50 - len(last))}
        sets[n] = last
    return sets


def test_all_links_of_a_large_mixed_bucket_are_found(spark):
    sets = alike_sets(np.random.default_rng(3))
    items = spark.createDataFrame([(n, i, 1.0, float(len(s)), len(s)) for n, s in sets.items() for i in s],
                                  "node long, item long, weight double, all_weight double, all_n long").cache()

    def linked(a, b):
        return len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])

    compared = []

    def verify(pairs):
        rows = pairs.collect()
        compared.extend(rows)
        return spark.createDataFrame([(r.a, r.b) for r in rows if linked(r.a, r.b)], "a long, b long")

    checkpoint_dir(spark)
    members = spark.range(len(sets)).selectExpr("1L AS bucket", "id AS node")
    roots = {r.node: r.root for r in linked_groups(members, verify, lambda nodes: None, lambda nodes: items.join(nodes, "node"), 0.8).collect()}
    expected = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            if linked(a, b) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = {n: low if root == high else root for n, root in expected.items()}
    assert {n: roots.get(n, n) for n in sets} == expected
    assert len(compared) < len(sets) ** 2 / 10


def test_rare_shingles_outweigh_common_ones(spark):
    """An article repeated under another site's boilerplate is a near copy. All texts are made up for the test."""
    sites = [" ".join(f"site{k}word{i}" for i in range(100)) for k in range(2)]
    article = " ".join(f"story{i}" for i in range(300))
    rows = [(i, f"{sites[i % 2]} page{i} of{i} this{i} site{i}") for i in range(400)] + [(400 + k, f"{sites[k]} {article}") for k in range(2)]
    groups = {r.doc_id: r.group_id for r in duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups[400] == groups[401] == 400


def test_every_shingle_has_its_own_document_count(spark):
    """Thousands of made-up shingles, many of them alike in the first half of their hash, counted over several chunks."""
    texts = [" ".join(f"w{i}" for i in range(start, start + 6000)) for start in range(0, 40000, 2500)] + ["", "too short"]
    rows = [(i % 3, text) for i, text in enumerate(texts)]
    expected, by_chunk = Counter(), defaultdict(set)
    for chunk, text in rows:
        hashes = [h for group in text_groups([text]) for h in shingles(group).hashes.tolist()]
        expected.update(hashes)
        by_chunk[chunk].update(hashes)
    found = defaultdict(list)
    for r in document_counts(spark.createDataFrame(rows, "chunk long, text string")).orderBy("part").collect():
        found[r.chunk] += np.frombuffer(r.counts, np.uint32).tolist()
    # Each text is in one chunk with others, so sums over all chunks are needed.
    assert found == {chunk: [expected[h] for h in sorted(hashes)] for chunk, hashes in by_chunk.items()}
    assert set(expected.values()) == {1, 2, 3}


def test_near_duplicates_share_a_group(docs, empty):
    groups = {(r.doc_id, r.text_hash): r.group_id for r in duplicate_groups(docs).collect()}
    by_id = {k[0]: v for k, v in groups.items()}
    assert by_id == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, None: None}
    assert sorted(r.doc_id or 0 for r in keep_one_per_group(docs).collect()) == [0, 1, 4, 6, 7, 7, 8]
    assert duplicate_groups(empty).count() == 0


def test_repeated_lines_stay_once(spark, empty):
    line = "This made up line is long enough to be compared with others, and it goes on for so many words that one change at its end matters little to others."
    rows = [(1, f"{line}\nOwn text of the first document here.", 1), (2, f"Ok.\n{line}", 2), (3, line, 3),
            (4, f"{line.replace('others.', 'others!')}\nOk.", 4), (5, None, 5), (6, "", 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    kept = {r.doc_id: r.text for r in remove_repeated_lines(table).collect()}
    assert kept == {1: rows[0][1], 2: "Ok.", 5: None, 6: ""}
    assert remove_repeated_lines(empty).count() == 0


def test_long_words_count_beyond_their_start(spark):
    # Made-up addresses, table rows and Burmese letters: each pair shares its first 12 characters.
    lines = ["https://www.trees.example/maple-and-oak", "https://www.river.example/boats/under/sail",
             "2024-01-01,17,maple,green,tall,north", "2024-01-01,12,river,blue,long,south,9",
             "ကခဂဃငစဆဇဈညဋဌဍဎဏတထဒဓန", "ကခဂဃငစဆဇဈညဋဌပဖဗဘမယရလ"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.text for r in remove_repeated_lines(table).orderBy("doc_id").collect()] == lines


def test_short_lines(spark):
    # Made-up lines: exact copies, other words, and a Chinese sentence with another first character.
    rows = [(1, "Read more\n\nOne"), (2, "Read more\n\r\nTwo\n\r"), (3, "Read more!\n今日は天気がいい"), (4, "今日は天気がいい\nFour"),
            (5, "我们昨天在公园里看到了很多漂亮的花朵"), (6, "他们昨天在公园里看到了很多漂亮的花朵\nSix")]
    kept = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: rows[0][1], 2: "\n".join(["\r", "Two", "\r"]), 3: rows[2][1], 4: "Four", 5: rows[4][1], 6: "Six"}
