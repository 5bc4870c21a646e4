"""Corpus operators with exact answers, compared with brute force on small tables.

All texts, turns and pages are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseshare.llm import (chat, components, decontamination, extraction, mixing, near_duplicates, numbering,
                           quality, sharding, tokens)

DOCS = "doc_id bigint, text string, source string, document string"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, texts, schema=DOCS):
    """Documents 0, 1, 2 and so on, with an extra column whose name could clash."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts)], schema)


def copies(seed: int, groups: int, size: int) -> list[str]:
    """Random texts, each with copies in which some words are changed."""
    rng, texts = random.Random(seed), []
    for _ in range(groups):
        base = rng.choices(WORDS, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, size)):
            texts.append(" ".join(w if rng.random() > 0.02 else rng.choice(WORDS) for w in base))
    return texts


def shingle_sets(texts, size):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or {tuple(words)} - {()}
        found.append(runs)
    return found


@pytest.mark.parametrize("paired, block, partners", [(64, 200_000, 1000), (2, 300, 2)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, paired, block, partners):
    monkeypatch.setattr(near_duplicates, "HUB_PARTNERS", partners)
    monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", paired)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    texts = copies(3, 12, 9) + [None, "", " \n", "one", "one", "one two", "w1 " * 5000]
    sets = shingle_sets(texts, 3)
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == parent
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    kept = near_duplicates.keep_one(table(spark, texts), 3, 85)
    assert kept.columns == ["doc_id", "text", "source", "document"]
    assert {r.doc_id for r in kept.collect()} == set(parent)


def test_near_duplicates_of_no_documents_and_of_rows_without_id(spark):
    assert near_duplicates.near_duplicates(table(spark, []), 3, 85).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d")], "doc_id bigint, text string")
    assert Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd, 3, 85).collect()
                   )[4, 4, True] == 1


@pytest.mark.parametrize("similarity", [70, 80, 85, 95, 100])
def test_pairs_at_the_threshold_hardly_ever_miss_all_bands(similarity):
    agree = (similarity / 100) ** near_duplicates.BAND_ROWS
    assert (1 - agree) ** near_duplicates.band_count(similarity) <= 1 / 138_000


def test_large_buckets_copy_only_documents_outside(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    held = spark.range(200).selectExpr("1L AS bucket", "id", "IF(id < 3, id, 99L) AS component", "id < 3 AS outside",
                                       "sequence(1L, 10L) AS shingles")
    rows = near_duplicates._dealt(held).collect()
    assert len(rows) == 200 + 3 * 20
    met = Counter((g.id, r.id) for g in rows if g.guest for r in rows
                  if not r.guest and (g.home, g.guests) == (r.home, r.guests))
    assert met == {(g, i): 1 for g in range(3) for i in range(200)}


def test_one_row_is_kept_where_ids_and_rows_repeat(spark):
    a, b = " ".join(WORDS[:40]), " ".join(WORDS[100:150])
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (3, a), (9, b), (6, None), (6, None)],
                                 "doc_id bigint, text string")
    kept = near_duplicates.keep_one(docs, 3, 85).collect()
    assert Counter(map(tuple, kept)) == {(3, a): 1, (5, b): 1, (6, None): 2}
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect())
    assert got == {(3, 3, True): 1, (3, 3, False): 1, (5, 3, False): 1, (5, 5, True): 1, (9, 5, False): 1,
                   (6, 6, True): 2}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_a_small_graph_stays_in_one_partition(spark, monkeypatch):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").where("a % 20 <> 19")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        for size, most in ((50_000, 2), (7, 100)):
            monkeypatch.setattr(components, "EDGES_PER_PARTITION", size)
            found = components.connected_components(links, "a", "b")
            assert found.rdd.getNumPartitions() <= most
            assert {r.node: r.component for r in found.collect()} == {n: n // 20 * 20 for n in range(60)}
    finally:
        spark.conf.unset(setting)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    items = [" ".join(rng.choices(WORDS, k=k)) for k in (25, 12, 10, 4, 1)] + [None, "...", "W1, w2 w3!"]
    texts = [" ".join(rng.choices(WORDS[20:], k=60)) for _ in range(20)] + [None, "", "w1 W2... w3", items[0] * 2]
    texts += [f"w9 w8 {items[i % 5].upper()} w7" for i in range(8)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")

    def words(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    want = {}
    for i, text in enumerate(texts):
        said, hit, found = words(text), set(), set()
        for item, body in enumerate(map(words, items)):
            size = min(10, len(body))
            for k in range(len(body) - size + 1 if size else 0):
                for at in range(len(said) - size + 1):
                    if said[at:at + size] == body[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(item)
        want[i] = len(said), len(hit), len(found), bool(hit)
    for limits in ({}, {"broadcast_windows": 0}, {"broadcast_windows": 0, "broadcast_hashes": 12}):
        hits = decontamination.find_passages(table(spark, texts), benchmark, **limits)
        assert {r.doc_id for r in hits.collect()} == {i for i, w in want.items() if w[3]}
    got = decontamination.contamination(table(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got} == want
    left = decontamination.remove_documents(table(spark, texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if not w[3]}
    assert decontamination.contamination(table(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_windows_are_shuffled_without_their_texts(spark):
    """A row per window must not carry the words of its whole document into a shuffle."""
    benchmark = spark.createDataFrame([(1, " ".join(WORDS[:30]))], "item_id int, text string")
    found = decontamination.find_passages(table(spark, [" ".join(WORDS)]), benchmark, broadcast_windows=0)
    nodes, per_window = [found._jdf.queryExecution().optimizedPlan()], []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Generate" and "posexplode" in node.generator().toString():
            per_window.append([node.output().apply(i).name() for i in range(node.output().size())])
    assert per_window and all("all" not in names for names in per_window)
    assert found.count() == 21


def test_contamination_of_a_document_without_id(spark):
    item = " ".join(WORDS[:12])
    docs = spark.createDataFrame([(None, f"a {item} b"), (None, "clean"), (1, item)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id int, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated)
           for r in decontamination.contamination(docs, benchmark).collect()}
    assert got == {(None, 14, 12, 1, True), (None, 1, 0, 0, False), (1, 12, 12, 1, True)}


def test_passages_are_cut_out_and_the_rest_stays(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"¡Before, {item.upper()}!  After\nit.", f"-- {item}. {item} end", item, "No passage,  here. ", None, "",
             f"a {item} b {item.replace(' ', ', ')}; c"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short item")], "item_id int, text string")
    cut = decontamination.remove_passages(table(spark, texts), benchmark)
    assert cut.columns == ["doc_id", "text", "source", "document"]
    assert [r.text for r in cut.orderBy("doc_id").collect()] == [
        "¡Before, After\nit.", "-- end", "", texts[3], None, "", "a b c"]
    assert not decontamination.contamination(cut, benchmark).where("contaminated").count()
    assert decontamination.remove_passages(table(spark, []), benchmark).count() == 0


def test_chat_reads_back_what_was_written(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<|", "a\\nb", "", None, "<\\\\|x|>", "é\n\n", "$1"]
    turns = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9)
             for t, role in enumerate(["system", "user", "assistant", "a\nb\\<|im_end|>", None, "assistant"])]
    turns += [(3, 1, "user", "again"), (3, 1, "user", "again"), (None, None, "user", "x")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    back = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted").collect()
    assert len(back) == 10
    for row in back:
        want = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in turns
                       if c == row.conv_id))
        assert [(t.role, t.text) for t in row.turns] == [w[1:] for w in want]
        assert row.loss == "".join(text for _, role, text in want if role == "assistant")
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(want)


def test_token_counts_match_greedy_matching():
    rng = random.Random(2)
    vocabulary = [bytes([b]) for b in range(256)] + [bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(60)]
    counter, known = tokens.TokenCounter(vocabulary), set(vocabulary)
    for _ in range(500):
        run = bytes(rng.choices(b"abcd", k=rng.randint(0, 40)))
        at = count = 0
        while at < len(run):
            at += next(n for n in range(7, 0, -1) if run[at:at + n] in known and at + n <= len(run))
            count += 1
        assert counter.count(run) == count, run
    with pytest.raises(ValueError):
        tokens.TokenCounter([b"a"])


def test_token_counts_of_odd_texts(spark):
    vocabulary = [bytes([b]) for b in range(256)] + [b"the", b" the"]
    got = tokens.count_tokens(table(spark, [None, "", "the the", "x" * 9999]), vocabulary).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0), (1, 0, 0, 0), (2, 2, 2, 7), (3, 9999, 1, 9999)]
    assert tokens.count_tokens(table(spark, []), vocabulary).count() == 0


def test_shards_move_only_where_weights_change(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(2, 3, 4)
    placed = sharding.place(sharding.place(docs, tree), sharding.with_shard(tree), name="grown").collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.35 * 250
    assert {r.grown for r in placed if r.grown != r.shard} == {24}
    # Draining shard 0 moves nothing out of the other region.
    region, rack = tree.children[0], tree.children[0].children[0]
    drained = sharding.Node(rack.children[0].name, shard=0, own_weight=0.0)
    rack = sharding.Node(rack.name, (drained, *rack.children[1:]))
    region = sharding.Node(region.name, (rack, *region.children[1:]))
    moved = sharding.place(docs, sharding.Node("root", (region, tree.children[1])), name="after").collect()
    before = {r.doc_id: r.shard for r in placed}
    assert all(r.after != 0 for r in moved)
    assert all(r.after == before[r.doc_id] or before[r.doc_id] < 12 for r in moved)


def test_numbers_have_no_gaps_in_any_group(spark):
    rows = [(i // 2, "hot" if i % 3 else None if i % 2 else "cold") for i in range(900)]
    got = numbering.number_within(spark.createDataFrame(rows, "k int, g string"), "g", "k", "n", bucket_rows=50)
    by_group = {}
    for r in got.collect():
        by_group.setdefault(r.g, []).append(r.n)
    assert {g: sorted(n) == list(range(len(n))) for g, n in by_group.items()} == {"hot": True, None: True, "cold": True}


def test_stored_order_is_kept_in_every_group(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id AS doc_id", "hash(id) AS place", "id % 3 AS g", "'x' AS _metadata")
    path = str(tmp_path / "sorted")
    rows.repartitionByRange(7, "place").sortWithinPartitions("place").write.parquet(path)
    got = numbering.number_as_stored(spark.read.parquet(path), "g", "doc_id", "n", bucket_rows=100).collect()
    for g in range(3):
        placed = [r.place for r in sorted((r for r in got if r.g == g), key=lambda r: r.n)]
        assert len(placed) == 1000 and placed == sorted(placed)
    assert sorted(r.n for r in got if r.g == 0) == list(range(1000))
    loose = numbering.number_as_stored(spark.createDataFrame([(1, "a"), (2, "a")], "k int, g string"), "g", "k", "n")
    assert {r.n for r in loose.collect()} == {0, 1}


def test_schedule_keeps_every_source_within_a_block_of_its_exact_weight():
    rng = random.Random(8)
    uneven = [150.0] + [rng.random() + 0.01 for _ in range(299)]
    for weights, sizes in [(uneven, [20_000] + [60] * 299), ([50.0] + [1.0] * 99, [9000] + [200] * 99), ([1.0], [5]),
                           ([2 / 3, 1 / 3], [40, 9]), ([0.1] * 7, [3] * 7)]:
        slots, seen, total = mixing.schedule(sizes, weights), [0] * len(sizes), sum(weights)
        running = True
        for t, i in enumerate(slots, 1):
            seen[i] += 1
            if running:
                assert all(abs(n - t * w / total) < 1 + 1e-6 for n, w in zip(seen, weights))
                running = seen[i] < sizes[i]
        assert seen == sizes


def test_sources_that_have_run_out_leave_the_others_their_proportions():
    slots = mixing.schedule([10, 200, 100, 5, 0], [5, 2, 1, 0, 3])
    assert slots[-5:] == [3] * 5
    later = Counter(slots[40:240])
    assert abs(later[1] - 2 * later[2]) <= 3 and not later[0]


def test_many_sources_mix_at_the_weights_given(spark):
    """300 sources, one with a third of the rows: each is within a block of its weight until one runs out."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'big', concat('s', id % 299)) AS source")
    weights = {r.source: r.weight for r in mixing.tempered_weights(docs, 0.9).collect()}
    rows = mixing.interleave(docs, mixing.tempered_weights(docs, 0.9), block_rows=4).orderBy("position").collect()
    left, seen, total = Counter(r.source for r in rows), Counter(), sum(weights.values())
    assert len(rows) == len({r.position for r in rows}) == 12_000 and len(weights) == 300
    slot = [r.position // 4 for r in rows]
    for i, r in enumerate(rows):
        seen[r.source] += 1
        if i + 1 == len(rows) or slot[i + 1] != slot[i]:
            assert all(abs(seen[s] / 4 - (slot[i] + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())
            if any(seen[s] > left[s] - 4 for s in weights):
                break
    assert i > 3000


def test_mixed_order_keeps_every_row_at_its_weight(spark):
    docs = spark.createDataFrame([(i, "big" if i % 4 else "small", "x") for i in range(2000)] + [(7, None, None)] * 3,
                                 "doc_id int, source string, `a.b` string")
    even = spark.createDataFrame([("big", 1), ("small", 1)], "source string, weight int")
    for most_blocks in (mixing.MOST_BLOCKS, 100):
        rows = mixing.interleave(docs.select("doc_id", "source"), even, 5, most_blocks).collect()
        assert len(rows) == 2003 == len({r.position for r in rows})
        first = Counter(r.source for r in sorted(rows, key=lambda r: r.position)[:800])
        assert abs(first["big"] - first["small"]) <= 42
    ordered = mixing.in_mixed_order(docs, mixing.tempered_weights(docs))
    assert ordered.columns == docs.columns and ordered.count() == 2003
    assert mixing.in_mixed_order(docs.limit(0), mixing.tempered_weights(docs.limit(0))).count() == 0
    with pytest.raises(ValueError, match="position"):
        mixing.interleave(docs.withColumn("Position", F.lit(1)), even)


def test_repeated_words_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        words = rng.choices("abc", k=rng.randint(0, 30))
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(inside)


def test_text_measures():
    text = "One two.\n\nOne two.\n \n A # b|\nA # b|"
    assert quality.measure_text(text)[:5] == (10, 22, 4, 1, 0)
    assert quality.measure_text(None) == (0,) * 9 == quality.measure_text("")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>if (a<b) "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li>About us all</li></ul></nav><div class="ad">Buy many things now</div>
<article><h1>A&amp;B title</h1><p>First   <b>bold</b>
 line &lt;here&gt; of text.<p>Second &eacute;t&#233; one.<aside>See also this</aside><form>Mail <input></form>
<p>Third<br>part.</p><div class="comments"><p>I disagree strongly.</p></div></article>
<footer>&copy; words of the footer go on and on for ever and ever</footer></body></html>"""


def test_main_text_of_a_page(spark):
    want = "A&B title\nFirst bold line <here> of text.\nSecond été one.\nThird part."
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>no end <b"),
                                   (5, "u", PAGE.replace("article>", "div>")), (6, "u", "<" * 500)],
                                  "page_id int, url string, html string")
    weights = extraction.fit_page_weights(pages)
    got = {r.page_id: r for r in extraction.extract_pages(pages, weights).collect()}
    assert got[1].text == want == got[5].text and got[1].n_chars == len(want)
    assert got[2].text == got[3].text == "" and got[2].n_chars == 0
    assert extraction.extract_pages(pages.limit(0), extraction.fit_page_weights(pages.limit(0))).count() == 0


def test_hints_do_not_drop_the_article_or_its_headings():
    weights = extraction.PageWeights({})
    words = "Many plain words of the article stand here in a row. " * 5
    body = f'<h1>Title</h1><p>{words}</p><h2 id="related-work">Related work</h2><p>{words}</p>'
    want = f"Title\n{words.strip()}\nRelated work\n{words.strip()}"
    menu, comments = '<div class="menu">Home News</div>', f'<div class="comment-list"><p>{words}</p></div>'
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<form action="/">', "</form>"),
                       ('<div class="widget">', "</div>"), ("<div>", "</div>")):
        assert extraction.extract_text(f"<body>{start}{menu}{body}{end}</body>", weights) == want
    assert extraction.extract_text(f"<body><div>{body}</div>{comments}</body>", weights) == want
    assert extraction.extract_text(f'<p>{words}<section id="social-policy"><h2>Policy</h2>{words}</section>', weights
                                   ) == f"{words.strip()}\nPolicy\n{words.strip()}"


@pytest.mark.parametrize("page", ["<a " * 350_000, "<span>" * 150_000 + "deep", "<b>x" * 100_000 + "</i></u>" * 60_000,
                                  "<!x" * 300_000, "<form>" + "<div class='a-share'>x" * 40_000])
def test_malformed_pages_take_time_in_proportion(page):
    """About a megabyte each; time that grew with the square of the length would be hours."""
    started = time.monotonic()
    extraction.extract_text(page, extraction.PageWeights({}))
    assert time.monotonic() - started < 30


def test_paragraphs_named_like_something_else_stay():
    weights = extraction.PageWeights({})
    said = " ".join(WORDS[:30])
    page = f"<article><p>{said}</p><p id='share'>{said}</p><p class='share-price'>The price is up</p></article>"
    assert extraction.extract_text(page, weights) == f"{said}\n{said}\nThe price is up"


def test_best_run_matches_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.5, 0, 1, 2]) for _ in range(rng.randrange(12))]
        start, stop = extraction.best_run(scores)
        most = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        assert sum(scores[start:stop]) == max(most, 0)


def test_closing_lists_and_tables_stay_where_menus_are_plain_lists(spark):
    said = " ".join(WORDS[:40])
    links = "<div><ul>" + "<li><a href='/'>Other page here</a></li>" * 30 + "</ul></div>"
    table = "<div><table><tr><td>Plain figures beside the article</td></tr></table></div>"
    training = [(i, "u", f"<body>{links}{table}<article><h1>Title</h1><p>{said}</p></article>{links}</body>")
                for i in range(20)]
    weights = extraction.fit_page_weights(spark.createDataFrame(training, "page_id int, url string, html string"))
    assert weights.score("linked", "li", 1) < 0 < weights.score("text", "li", 1)
    closing = "<ul><li>First of the points made</li><li>Second one</li></ul>"
    want = f"{said}\nFirst of the points made\nSecond one"
    assert extraction.extract_text(f"<body>{links}<div><p>{said}</p>{closing}</div>{links}</body>", weights) == want
    assert extraction.extract_text(f"<body><div><p>{said}</p>{links}</div></body>", weights) == said
    figures = "<table><tr><td>One</td><td>Two</td></tr></table>"
    hinted = '<div class="comment-list"><p>A reader disagrees</p></div>'
    page = f"<body>{links}<article>{figures}<p>{said}</p>{closing}{figures}{hinted}</article>{table}{links}</body>"
    assert extraction.extract_text(page, weights) == f"One\nTwo\n{want}\nOne\nTwo"


def test_equal_texts_are_dealt_over_several_tasks(spark):
    docs = table(spark, ["the same five or more words"] * 2000 + ["other words that nobody else has written"])
    got = near_duplicates.near_duplicates(docs)
    assert {(r.component_id, r["count"]) for r in got.groupBy("component_id").count().collect()} == {(0, 2000), (2000, 1)}
    assert got.where("kept").count() == 2
