"""Corpus operators on small invented texts, against brute force, round trips and odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lateflow.llm import toxicity as toxicity_module
from lateflow.llm.components import components
from lateflow.llm.decontamination import common_subsequence, contaminated
from lateflow.llm.fingerprints import fingerprint, likeness
from lateflow.llm.languages import fit_filters, language
from lateflow.llm.near_duplicates import near_duplicates
from lateflow.llm.packing import best_fit_plan, pack_documents
from lateflow.llm.pages import Piece, RegionScores, fit_scores, main_text
from lateflow.llm.quality import fit_lines, marginals, quality
from lateflow.llm.sharding import cheapest_flow, reshard, rewrite
from lateflow.llm.text import hashes, slices, words
from lateflow.llm.toxicity import fit_examples, indexed, toxicity
from lateflow.llm.urls import judge, parse_rule

#: Invented texts with what tends to break text code: nulls, blanks, other scripts, one very long text.
ODD = [None, "", "  \n\t ", "one", "a b", "é ü   x", "日本語 のテキスト", "word " * 30_000, "<|endoftext|> it's", "\u0085  y"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: originals, exact and near copies, odd rows, a repeated row, a clashing column name."""
    texts = [prose(i, 60) for i in range(12)]
    near = [" ".join([*t.split()[:58], "changed", "ending"]) for t in texts[:4]]
    rows = list(enumerate([*texts, *texts[:3], *near, *ODD, texts[5]]))
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").withColumn("score", F.lit("taken"))


def test_words_and_hashes_follow_the_text():
    found = []
    for _, bounds, data in slices(pa.array(ODD)):
        starts, ends, first = words(data, bounds)
        names = hashes(data, starts, ends)
        assert len({data[a:b].tobytes().lower() for a, b in zip(starts, ends)}) == len(set(names.tolist()))
        found += [[data[a:b].tobytes().decode() for a, b in zip(starts[x:y], ends[x:y])] for x, y in zip(first, first[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in ODD]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_near_duplicates_equal_brute_force(documents):
    rows = documents.collect()
    sets = {}
    for r in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates(documents, size=3, percent=85).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])


def test_plan_packs_like_one_piece_at_a_time():
    pick = random.Random(3)
    for _ in range(60):
        capacity = pick.choice([1, 2, 7, 16, 33])
        counts = {pick.randint(1, capacity): pick.randint(1, 40) for _ in range(6)}
        rooms = []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                fits = [i for i, room in enumerate(rooms) if room >= size]
                if fits:
                    rooms[min(fits, key=rooms.__getitem__)] -= size
                else:
                    rooms.append(capacity - size)
        used = {}
        plan = best_fit_plan(counts, capacity)
        for size, n in counts.items():
            rows = sorted(r for r in plan.tolist() if r[0] == size)
            for rank in range(n):
                _, first, each, sequence, offset = [r for r in rows if r[1] <= rank][-1]
                used.setdefault(sequence + (rank - first) // each, []).append((offset + (rank - first) % each * size, size))
        for held in used.values():
            assert [at for at, _ in sorted(held)] == list(itertools.accumulate([0, *(size for _, size in sorted(held))]))[:-1]
        assert sorted(capacity - sum(s for _, s in held) for held in used.values()) == sorted(rooms)


@pytest.mark.parametrize("special_as_text", [True, False])
def test_packed_ids_give_the_texts_back(documents, special_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    once = documents.dropDuplicates(["doc_id"])
    pieces, sequences = {}, {}
    for r in pack_documents(once, path, window=64, special_as_text=special_as_text).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces.setdefault(r["doc_id"], {})[r["start"]] = ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in once.collect():
        joined = [i for _, ids in sorted(pieces[r["doc_id"]].items()) for i in ids]
        assert joined == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
    for held in sequences.values():
        held.sort()
        assert [a for a, _ in held] == list(itertools.accumulate([0, *(n for _, n in held)]))[:-1] and sum(n for _, n in held) <= 64


def test_flow_moves_the_fewest_bytes():
    pick = random.Random(1)
    for _ in range(30):
        supply = [pick.randint(0, 4) for _ in range(3)]
        room = [pick.randint(0, 4) for _ in range(2)] + [sum(supply)]
        cost = [[pick.randint(0, 3) for _ in room] for _ in supply]
        flow = cheapest_flow(supply, room, cost)
        assert [sum(f) for f in flow] == supply and all(sum(f[j] for f in flow) <= room[j] for j in range(3))
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        least = min(sum(cost[i][j] for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units)) if all(to.count(j) <= room[j] for j in range(3))) if len(units) < 9 else None
        assert least is None or least == sum(f * c for a, b in zip(flow, cost) for f, c in zip(a, b))


def test_reshard_keeps_every_row_and_numbers_slots(documents):
    found = reshard(documents.where("length(text) < 1000 or text is null"), F.pmod("doc_id", F.lit(2)), shards=3).collect()
    assert len(found) == documents.where("length(text) < 1000 or text is null").count()
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    sizes = [sum(len((r["text"] or "").encode()) + 1 for r in found if r["shard"] == k) for k in range(3)]
    assert max(sizes) - min(sizes) < 1200


def test_copies_stay_together_and_changed_shards_are_stored(spark, scratch_dir):
    rows = [(i, prose(i % 70, 20), i % 3) for i in range(400)] + [(1000 + i, None, 3) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, file long")
    placed = reshard(table, F.col("file"), shards=5)
    found = placed.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert len({(r["text"], r["shard"]) for r in found}) == 71
    folder = os.path.join(scratch_dir, "shards")
    changed = rewrite(placed, F.col("file"), folder)
    stored = spark.read.parquet(folder).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in stored} == {(r["doc_id"], r["shard"], r["slot"]) for r in found if r["shard"] in changed}
    assert all(r["shard"] == r["file"] for r in found if r["shard"] not in changed)


def test_fingerprints_follow_shared_text(spark):
    first, second = prose(1, 800), prose(2, 800)
    rows = spark.createDataFrame([(first, "x" + first), (first, first[:2500] + second[:2000]), (first, second), ("", None), (first, first)], "a string, b string")
    found = [r[0] for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert found[0] > 0.9 and 0.3 < found[1] < 0.8 and found[2] < 0.1 and found[3] == found[4] == 1


def test_languages_and_unknown_texts(spark):
    letters = {"aa": "abcde", "bb": "fghij"}
    text = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + k).choices(letters[lang], k=6)) for k in range(60))
    filters = fit_filters(spark.createDataFrame([(text(k, i), k) for k in letters for i in range(40)], "text string, lang string"))
    rows = spark.createDataFrame([(text("aa", 77),), (text("bb", 78),), (None,), ("",), ("12 !",)], "text string")
    assert [r[0]["lang"] for r in rows.select(language(F.col("text"), filters)).collect()] == ["aa", "bb", "und", "und", "und"]


def test_more_languages_than_a_word_has_bits(spark):
    text = lambda k, seed: " ".join("".join(random.Random(seed * 99 + w).choices([chr(0x4E00 + 5 * k + i) for i in range(5)], k=3)) for w in range(40))
    names = [f"l{k:02}" for k in range(35)]
    filters = fit_filters(spark.createDataFrame([(text(k, i), name) for k, name in enumerate(names) for i in range(8)], "text string, lang string").coalesce(1))
    rows = spark.createDataFrame([(k, text(k, 50)) for k in range(35)], "k int, text string")
    assert [r[0]["lang"] for r in rows.orderBy("k").select(language(F.col("text"), filters)).collect()] == names


def test_texts_in_no_fitted_language_are_unknown(spark):
    text = lambda letters, seed: " ".join("".join(random.Random(seed * 99 + k).choices(letters, k=6)) for k in range(60))
    filters = fit_filters(spark.createDataFrame([(text(k, i), k) for k in ("abcde", "fghij") for i in range(40)], "text string, lang string"))
    mixed = text("klmno", 1) + " " + text("abcde", 2)[:40]
    rows = spark.createDataFrame([(text("klmno", 77),), (mixed,), ("日本語のテキスト",), (text("fghij", 78),)], "text string")
    found = [r[0] for r in rows.select(language(F.col("text"), filters)).collect()]
    assert [r["lang"] for r in found] == ["und", "und", "und", "fghij"]
    assert found[0]["share"] < 0.05 and found[3]["share"] > 0.3
    assert {found[0]["nearest"], found[1]["nearest"]} <= {"abcde", "fghij"} and found[1]["nearest"] == "abcde"


def test_marginals_equal_enumeration():
    emission, transition = np.array([0.3, -1.0, 0.7]), np.array([[0.5, -0.2], [0.1, 0.4]])
    good, total = np.zeros(3), 0.0
    for labels in itertools.product((0, 1), repeat=3):
        weight = np.exp(sum(e * y for e, y in zip(emission, labels)) + sum(transition[a, b] for a, b in zip(labels, labels[1:])))
        good, total = good + weight * np.array(labels), total + weight
    found, _, logs = marginals(emission, transition, np.array([0, 3]))
    assert np.allclose(found, good / total) and np.isclose(logs[0], np.log(total))


def test_quality_tells_symbol_spam_from_prose(spark):
    spam = lambda i: "\n".join(" ".join(f"{w}###" for w in line.split()) for line in (prose(i, 12), prose(i + 1, 12)))
    labelled = [(prose(i, 30), 1) for i in range(60)] + [(spam(i), 0) for i in range(60)]
    model = fit_lines(spark.createDataFrame(labelled, "text string, quality int"))
    rows = spark.createDataFrame([(prose(500, 30),), (spam(700),), *((t,) for t in ODD)], "text string")
    found = [r[0] for r in rows.select(quality(F.col("text"), model)).collect()]
    assert found[0] > 0.8 and found[1] < 0.2 and all(0 <= x <= 1 for x in found)


@pytest.mark.parametrize("common", [20, 10_000])
def test_nearest_examples_equal_full_scan(monkeypatch, common):
    monkeypatch.setattr(toxicity_module, "COMMON", common)
    draw = np.random.default_rng(2)
    examples = np.where(draw.random((300, 40)) < np.linspace(0.02, 0.5, 40), draw.random((300, 40)), 0)
    examples[examples.any(1)] /= np.linalg.norm(examples[examples.any(1)], axis=1, keepdims=True)
    rows, terms = np.nonzero(examples)
    index = indexed(np.arange(40, dtype=np.uint64), np.ones(40), np.arange(300), np.zeros(300), rows, terms, examples[rows, terms])
    queries = np.where(draw.random((50, 40)) < 0.2, draw.random((50, 40)) + 0.1, 0)
    queries[:, 0] += 0.1
    asked, of = np.nonzero(queries)
    best, score = index.nearest(asked, of, queries[asked, of], 10)
    every = queries @ examples.T
    assert np.allclose(score, -np.sort(-every, 1)[:, :10], atol=1e-5)
    assert np.allclose(np.take_along_axis(every, index.ids[best], 1)[score > 0], score[score > 0], atol=1e-5)


def test_a_rare_toxic_word_finds_both_examples(spark):
    labelled = [(i, prose(i, 40) + (" zzslur" if i in (7, 20) else ""), int(i in (7, 20) or i % 9 == 1)) for i in range(150)]
    examples = fit_examples(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"), spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert set(range(150)) <= set(examples.ids.tolist())
    query = spark.createDataFrame([(900, "zzslur " + prose(900, 10))], "doc_id long, text string")
    assert {7, 20} <= set(toxicity(query, examples).first()["evidence"])


def test_toxicity_learns_words_and_stems(spark):
    labelled = [(i, prose(i, 40) + (f" zzinsult{prose(i, 1)}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    rows = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    queries = spark.createDataFrame([(900, prose(900, 40) + " zzinsultnew"), (901, prose(901, 40)), *((1000 + i, t) for i, t in enumerate(ODD))], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity(queries, fit_examples(rows, queries)).collect()}
    assert found[900] > 0.8 and found[901] < 0.2 and len(found) == 12


def test_benchmark_items_are_found_with_small_changes(spark):
    items = [(i, prose(1000 + i, 30)) for i in range(20)] + [(98, None), (99, "")]
    changed = items[3][1].split()
    changed[5] = changed[17] = "other"
    texts = [prose(1, 90), f"{prose(2, 200)} {items[0][1].upper()} {prose(3, 50)}", f"{prose(4, 40)} {' '.join(changed)}", *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 3)}
    assert common_subsequence(np.array([1, 2, 3, 4, 5]), np.array([2, 9, 4, 1, 5])) == 3


def test_benchmark_items_are_found_when_the_quote_breaks_off(spark):
    items = [(i, prose(1000 + i, 40), None) for i in range(10)] + [(20, prose(1020, 40), "never quoted"), (21, prose(1021, 40), "12")]
    texts = [f"{prose(i, 50)} {' '.join(items[k][1].split()[:30])} {prose(50 + i, 50)}" for i, k in enumerate((0, 7, 10, 11))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 7), (3, 21)}


def test_url_rules_and_distrust(spark):
    link = '<a href="https://bad.test/de/x">x</a>'
    rows = [(1, "http://WWW.ok.org/a?b", None), (2, "https://bad.test/de/x#y", ""), (3, "http://near.net/", link), (4, "http://far.net/en", "<p>"), (5, None, None), (6, "no-host", link)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge(pages, [parse_rule("org/", True), parse_rule("test/de/", False)]).collect()}
    assert found[1] == ("www.ok.org", "/a", "org/", "allow") and found[2] == ("bad.test", "/de/x", "test/de/", "block")
    assert found[3][2:] == (None, "block") and found[4][2:] == (None, "allow") and found[5] == found[6] == ("", "", None, "allow")


def test_distrust_does_not_depend_on_the_number_of_seeds(spark):
    link = lambda host: f'<a href="http://{host}/">x</a>'
    near = [("http://bad.test/", ""), ("http://first.net/", link("bad.test")), ("http://second.net/", link("first.net"))]
    near += [(f"http://{k}.{host}.info/", link(f"{host}.{end}")) for k in range(99) for host, end in (("bad", "test"), ("first", "net"))]
    for others in (0, 20_000):
        rows = near + [(f"http://{k}.test/", "") for k in range(others)]
        pages = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
        found = {r["host"]: r["verdict"] for r in judge(pages, [parse_rule("test/", False)]).where("host like '%.net'").collect()}
        assert found == {"first.net": "block", "second.net": "block"}


def test_main_text_leaves_the_frame_out(spark):
    page = (
        "<html><head><title>t</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a> <a href=/b>More</a></nav>"
        "<div class='ad'>Buy this now and today</div><article><h1>Short</h1><p>It is <b>bo</b>ld &amp; fine,\n with many more words to read.<p>"
        "<aside>Related things</aside>End.</article><section class='comments'><p>First reader!</p></section><footer>&copy; us</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "plain text")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text(pages, fit_scores(pages)).collect()}
    assert found == {1: "Short It is bold & fine, with many more words to read. End.", 2: "", 3: "", 4: "plain text"}


def test_main_text_survives_classes_and_icons_that_only_sound_like_a_frame(spark):
    text = "A long enough text with many words to read."
    pages = [
        f"<body class='no-sidebar'><p>{text}</p></body>",
        f"<body class='search'><main id=comments><article class='related'><p>{text}</p></article></main></body>",
        f"<body><div class='content has-comments'><p>{text}</p></div><div class='wide cookie-banner'>We use them</div></body>",
        f"<body><p>A long enough text <svg class='icon' viewBox='0 0 1 1'/>with many words to read.</p><svg><title>x</title></svg></body>",
    ]
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert [r["text"] for r in main_text(rows, RegionScores({}, 1.0, -1.0)).orderBy("page_id").collect()] == [text] * 4


def test_main_text_is_whole_in_odd_frames(spark):
    long = "A long enough text with many words to read."
    pages = {
        f"<body><form id=page><nav>Home</nav><article><p>{long}</p></article></form></body>": long,
        f"<body><div class='search'><article><h1>Top</h1><p>{long}</p></article></div></body>": f"Top {long}",
        f"<body><article><div class=a><p>{long}</p></div><aside>{'word ' * 90}</aside><div class=b><p>{long}</p></div></article></body>": f"{long} {long}",
        f"<body><article><h1>No</h1><div><div><div><div><div><p>{long}</p></div></div></div></div></div></article></body>": f"No {long}",
        f"<body><form><div><p>{long}</p></div></form></body>": long,
        f"<body><article><p>{long}</p></article><section class=comments><article><p>First!</p></article></section></body>": long,
    }
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert [r["text"] for r in main_text(rows, RegionScores({}, 1.0, -1.0)).orderBy("page_id").collect()] == list(pages.values())


def test_the_best_region_is_the_best_of_all():
    draw = random.Random(8)
    scores = RegionScores({"a": 0.5, "b": -0.7, "c": 2.0}, 1.0, -0.9)
    for _ in range(200):
        pieces = [Piece("w " * draw.randrange(6), draw.choice("abcd"), False, False, draw.randrange(4), True) for _ in range(draw.randrange(1, 9))]
        worth = lambda a, b: sum(len(p.text.split()) * scores.parts.get(p.part, 1.0) - 0.9 * p.tags * (k > 0) for k, p in enumerate(pieces[a:b]))
        first, last = scores.best_region(pieces)
        best = max([0.0, *(worth(a, b) for a in range(len(pieces)) for b in range(a + 1, len(pieces) + 1))])
        assert worth(first, last) == pytest.approx(best)


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, quality int, item_id long")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates(empty).count() == pack_documents(empty, path).count() == 0
    assert reshard(empty, F.lit(0), shards=2).count() == contaminated(empty, empty).count() == 0
    assert empty.select(language(F.col("text"), fit_filters(empty)), quality(F.col("text"), fit_lines(empty))).count() == 0
    assert toxicity(empty, fit_examples(empty, empty)).count() == 0


def test_one_document_of_each_group_of_copies_remains(spark):
    near = lambda seed: " ".join([*prose(seed, 60).split()[:58], "changed", "ending"])
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(3, 60)), (None, near(3)), (None, prose(4, 60)), (None, prose(4, 60)), (None, near(4)), (None, prose(5, 60))]
    found = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    groups = sorted(next(k for k in (1, 3, 4, 5) if r["text"].startswith(prose(k, 50))) for r in found)
    assert groups == [1, 3, 4, 5] and {1, 3} < {r["doc_id"] for r in found} and all(r["doc_id"] for r in found)


def test_pipeline_drops_bad_copied_and_leaked_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    bad = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 0").collect()}
    assert 0.5 * documents.count() < len(kept) < documents.count() and len(kept & bad) <= 0.1 * len(bad)
