"""Corpus operators against brute force, exact round trips and odd rows.

All texts, addresses and dialogues here are made up for the tests."""

import random

import numpy as np

from mattrix.llm.chat_format import rotate_perspectives
from mattrix.llm.components import connected_components
from mattrix.llm.decontamination import find_contamination
from mattrix.llm.embedding_dedup import linked_embeddings
from mattrix.llm.language_id import fit_languages, identify_languages
from mattrix.llm.minhash_dedup import near_duplicates, shingle_set
from mattrix.llm.quality import fit_quality, score_quality
from mattrix.llm.sharding import shuffle_into_shards
from mattrix.llm.toxicity import fit_toxicity, score_toxicity
from mattrix.llm.url_filter import apply_url_rules

DOCS = "doc_id bigint, text string"


def words(rng, n, size=3000):
    return [f"w{rng.randrange(size)}x" for _ in range(n)]


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/1", "allow")],
                                  "host string, path string, verdict string")
    urls = {"http://B.A.ORG/x/2?q": ("b.a.org", "/x/2", "a.org/x/", "block"), "https://a.org/x/12#f": ("a.org", "/x/12", "a.org/x/1", "allow"),
            "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, rule string")
    rows = apply_url_rules(pages, rules).collect()
    assert len(rows) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)
    assert apply_url_rules(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(rows)


def test_shards_hold_every_row_once(spark):
    rows = [(i % 40 or None, None if i % 7 == 0 else "é" * (i % 90), i) for i in range(1003)] + [(1, "same", 0)] * 300
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot int")
    out = shuffle_into_shards(docs, shards=8, bucket_bytes=4000).toPandas()
    counts = out.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert counts["count"].max() - counts["count"].min() <= 1 and len(counts) == 8
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and not out.duplicated(["shard", "slot"]).any()
    assert sorted(map(str, zip(out["doc_id"].fillna(-1).astype(int), out["text"].fillna("-"), strict=True))) == sorted(
        str((d or -1, "-" if t is None else t)) for d, t, _ in rows)
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_every_speaker_is_rendered(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Ok"), (1, 4, None, "?"),
             (None, None, "eve", "alone")] + [(2, i, "long", str(i)) for i in range(150)]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    by = {(r.conv_id, r.segment, r.speaker): [r.text[m.start:m.end] for m in r["mask"]] for r in out}
    assert by[1, 0, "ann"] == ["Hi<|im_end|>", "Ok<|im_end|>"] and by[1, 0, "bob"] == ["<|im_end|>"]
    assert by[None, 0, "eve"] == ["alone<|im_end|>"] and len(by) == 6
    assert sum((by[2, s, "long"] for s in range(3)), []) == [f"{i}<|im_end|>" for i in range(150)]
    assert "<|im_start|>user name=bob\n" in next(r.text for r in out if r.speaker == "ann")


def test_segments_join_to_the_whole_dialogue_for_every_speaker(spark):
    turns = [(i % 2 or None, i, "bob" if i < 2 else "ann" if i % 3 else "system", f"turn {i}") for i in range(100)]
    turns = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    whole = {(r.conv_id, r.speaker): r for r in rotate_perspectives(turns, segment_turns=1000).collect()}
    parts = {}
    for r in sorted(rotate_perspectives(turns, segment_turns=8).collect(), key=lambda r: r.segment):
        text, spans = parts.get((r.conv_id, r.speaker), ("", []))
        parts[r.conv_id, r.speaker] = text + r.text, spans + [(len(text) + m.start, len(text) + m.end) for m in r["mask"]]
    assert set(whole) == {(c, s) for c in (1, None) for s in ("ann", "bob")}
    assert parts == {k: (r.text, [tuple(m) for m in r["mask"]]) for k, r in whole.items()}


def test_languages_and_rejection(spark):
    rng = random.Random(1)
    sounds = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ver", "ber"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[l], k=3)) for _ in range(rng.randrange(1, 60))), l)
            for i, l in enumerate(["xx", "yy"] * 150)]
    profiles = fit_languages(spark.createDataFrame(rows[:200], DOCS + ", lang string"))
    odd = [(900, None, None), (901, "", None), (902, "12 !?", None), (903, "это совсем другой язык", None)]
    out = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[200:] + odd, DOCS + ", lang string"), profiles).collect()}
    assert all(out[i].lang_pred == lang and out[i].accepted and 0 <= out[i].score <= 1 for i, _, lang in rows[200:])
    assert all(out[i].lang_pred == "und" and not out[i].accepted for i in (900, 901, 902)) and not out[903].accepted


def test_unknown_language_in_a_known_script_is_rejected(spark):
    rng = random.Random(7)
    sounds = {"xx": ["ka", "to", "mi", "ra", "sen"], "yy": ["sch", "ung", "ver", "ber", "sen"], "zz": ["lo", "pi", "gu", "ver", "mi"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[l], k=3)) for _ in range(rng.choice([2, 5, 20, 80, 300]))), l)
            for i, l in enumerate(["xx", "yy", "zz"] * 200)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    profiles = fit_languages(docs.where("lang != 'zz' and doc_id < 400"))
    out = identify_languages(docs.where("doc_id >= 400"), profiles).toPandas()
    known, long = out["lang"] != "zz", out["text"].str.len() > 100
    assert out[known]["accepted"].mean() > 0.98 and (out[known]["lang_pred"] == out[known]["lang"]).all()
    assert not out[~known & long]["accepted"].any() and (out[~known & long]["score"] > 0.04).all()


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng, docs, labels = random.Random(2), [], []
    for i in range(600):
        text, bad, toxic = words(rng, rng.randrange(20, 80)), i % 3 == 0, i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["idiot", "grumpfling", "grumpfer"])
        docs.append((i, (" | " if bad else " ").join(text), 1 if i % 5 else None))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(1000, None, None), (1001, "", 0)]
    docs = spark.createDataFrame(docs, DOCS + ", size int")
    known = spark.createDataFrame(labels[:400] + labels[:5], "doc_id bigint, quality int, toxic int")
    good = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, known, ["size"]), ["size"]).collect()}
    rude = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, known)).collect()}
    assert len(good) == len(rude) == 602 and all(0 <= r.score <= 1 for r in [*good.values(), *rude.values()])
    assert np.mean([good[i].predicted == q for i, q, _ in labels[400:]]) > 0.97
    assert np.mean([rude[i].predicted == t for i, _, t in labels[400:]]) > 0.97
    nothing = known.limit(0)
    assert score_quality(docs, fit_quality(docs, nothing)).count() == score_toxicity(docs, fit_toxicity(docs, nothing)).count() == 602


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, 40))) for i in range(10)] + [(50, None), (51, "two words")]
    edited = items[1][1].split()
    for at in range(4, 40, 6):
        edited[at] = "changed"
    del edited[20]
    docs = [(1, "Intro. " + items[0][1].upper() + " end"), (2, " ".join(words(rng, 200) + edited + words(rng, 200))),
            (3, " ".join(words(rng, 3000))), (4, None), (5, ""), (2, "x")]
    docs += [(100 + i, " ".join(words(rng, 50)) + " " + items[2][1]) for i in range(60)]
    out = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    found = {(r.doc_id, r.item_id): r for r in out.collect()}
    assert set(found) == {(1, 0), (2, 1)} | {(100 + i, 2) for i in range(60)}
    assert found[1, 0].score == 1 and (found[1, 0].start, found[1, 0].end) == (1, 41) and 0.5 <= found[2, 1].score < 0.9


def test_long_excerpt_of_a_longer_item_is_found(spark):
    rng = random.Random(8)
    item = words(rng, 500)
    docs = [(1, " ".join(words(rng, 100) + item[150:350] + words(rng, 100))), (2, " ".join(words(rng, 100) + item[:15] + words(rng, 100)))]
    out = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    (found,) = out.collect()
    assert found.doc_id == 1 and 0.39 < found.score < 0.42 and abs(found.start - 100) < 4 and abs(found.end - 300) < 4


def test_nothing_is_found_without_items_or_documents(spark):
    # A broadcast of no items would let Spark skip the documents.
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.createDataFrame([(1, "one two three four"), (2, None), (3, "")], DOCS)
    items = spark.createDataFrame([(1, "one two three"), (2, "two words"), (3, None)], "item_id bigint, text string")
    for some_docs, some_items in [(docs, items.limit(0)), (docs, items.where("item_id > 1")), (docs.limit(0), items),
                                  (docs.where("doc_id > 1"), items)]:
        out = find_contamination(some_docs, some_items)
        assert out.columns == ["doc_id", "item_id", "score", "start", "end"] and out.count() == 0
    assert find_contamination(docs, items).count() == 1


def test_near_duplicates_equal_brute_force(spark):
    rng, docs = random.Random(4), [(900, None), (901, ""), (902, "a b"), (903, "A  b")]
    for base in range(12):
        text = words(rng, 150)
        for copy in range(8):
            changed = list(text)
            for _ in range(rng.randrange(9)):
                changed[rng.randrange(150)] = "edit"
            docs.append((base * 10 + copy, " ".join(changed)))
    sets = {i: set(shingle_set(t, 5).tolist()) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    out = near_duplicates(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in out} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in out)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(30, 32)), 8, axis=0)
    vectors = (centres + rng.normal(size=centres.shape) * 0.1).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, vectors[0].tolist(), None), (904, [None] * 32, 0), (905, [], 0)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.93
    links = [(i, j) for i in range(240) for j in range(i) if near[i, j] and i % 2 == j % 2]
    want = groups([r[0] for r in rows + odd], links)
    out = {r.vec_id: r for r in linked_embeddings(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    assert {i: r.component_id for i, r in out.items()} == want
    assert sum(r.n_links for r in out.values()) == 2 * len(links)


def test_components_of_a_path(spark):
    order = random.Random(6).sample(range(60), 60)
    edges = list(zip(order[:40], order[1:41], strict=True)) + [(order[50], order[51])]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert out == {n: c for n, c in groups(order, edges).items() if n in {x for e in edges for x in e}}
