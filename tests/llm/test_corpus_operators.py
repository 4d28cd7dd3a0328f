"""Each operator against a brute-force version on small texts, odd rows included.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontaminate,
    html_text,
    lm_score,
    mix_sources,
    ngram_join,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from shelfcast.llm.shingles import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, hits int"
LETTERS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def frame(spark, texts, schema=SCHEMA):
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(LETTERS, k=rng.randint(3, 90))) for _ in range(60)]
    longest = " ".join(rng.choices(LETTERS, k=9000))
    changed = longest.split()
    changed[400] = "Ωmega"
    return [*made, made[0], made[0].upper(), None, "", " \n\t", "one", "two words", longest, " ".join(changed)]


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_groups_match_all_pairs(spark, texts):
    rng = random.Random(2)
    base = rng.choices(LETTERS, k=150)
    family = []
    for i in range(40):
        copy = list(base)
        for _ in range(i % 5):
            copy[rng.randrange(150)] = f"edit{rng.randrange(30)}"
        family.append(" ".join(copy))
    every = texts + family
    for size, percent in ((3, 90), (5, 80)):
        got = ngram_join.similar_groups(frame(spark, every), size, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(every, size, percent)
    kept = ngram_join.keep_one_of_each(frame(spark, every), 3, 90)
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in brute_components(every, 3, 90).items() if i == c}


def test_one_row_of_each_family_stays_when_ids_repeat_clash_or_are_missing(spark):
    near, other = "a b c d e f", "u v w x y z"
    rows = [(2, near, 1), (5, near, 2), (5, other, 3), (7, "k l m n", 4), (7, "k l m n", 4), (None, other, 5), (8, "", 6), (9, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int").withColumn("more", F.create_map("_row", "text"))
    kept = ngram_join.keep_one_of_each(docs, 3, 90)
    assert kept.columns == docs.columns
    assert sorted(r["_row"] for r in kept.collect()) == [1, 3, 4, 6, 7]


def test_similar_groups_of_rows_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (2, "A b C d")], "doc_id long, text string")
    got = ngram_join.similar_groups(rows, 3, 90).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, None), (2, 2), (3, 2)]
    assert ngram_join.similar_groups(rows.limit(0), 3, 90).count() == 0


def test_passages_spans_and_removal(spark):
    item = "One two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (10, "--")], "item_id long, text string")
    windows = decontaminate.benchmark_windows(benchmark)
    docs = frame(spark, [f"Start, {item.upper()}; end.", "a tiny-ITEM here", item[:40], None, "", "tiny item tiny item"])
    docs = docs.union(docs.where("doc_id = 1"))
    found = decontaminate.find_passages(docs, windows).withColumn("n_hit", decontaminate.covered(F.col("spans")))
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect())
    tiny = (1, 4, 2, ("8",))
    assert got == [(0, 13, 11, ("7",)), tiny, tiny, (2, 8, 0, ()), (3, 0, 0, ()), (4, 0, 0, ()), (5, 4, 4, ("8",))]
    assert sorted(r["doc_id"] for r in decontaminate.drop_documents(docs, windows).collect()) == [2, 3, 4]
    cut = {r["doc_id"]: r["text"] for r in decontaminate.drop_spans(docs, windows).collect()}
    assert (cut[0], cut[1], cut[3], cut[5]) == ("Start, end.", "a here", None, "")


def test_documents_without_passages_are_spread_over_the_join(spark, monkeypatch):
    windows = decontaminate.benchmark_windows(spark.createDataFrame([(8, "tiny item")], "item_id long, text string"))
    docs = frame(spark, [*(f"text {i}" for i in range(300)), "a tiny item"])
    joined = []
    spread = decontaminate.spread_own_rows
    monkeypatch.setattr(decontaminate, "spread_own_rows", lambda hits: joined.append(spread(hits)) or joined[-1])
    # A full set: every window goes to the join.
    monkeypatch.setattr(decontaminate, "hash_set", lambda hashes: ("array(-1L)", "getbit(get(known, 0), 0) = 1"))
    found = decontaminate.find_passages(docs, windows).collect()
    assert len(found) == 301 and [r["doc_id"] for r in found if r["spans"]] == [300]
    assert joined[0].where("passage is null").select("length", "passage").distinct().count() > 290


def brute_contamination(texts, items, window=10):
    """For each text: its words, those inside an item's window, and the ids of the items found."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item, text in items:
        words = cut(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    out = []
    for text in texts:
        words, hit, found = cut(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if names := windows.get(tuple(words[i : i + length])):
                    hit |= set(range(i, i + length))
                    found |= names
        out.append((len(words), len(hit), sorted(found)))
    return out


def test_contamination_digest_matches_brute_force(spark, texts, scratch, monkeypatch):
    items = [(i, " ".join(texts[i].split()[5:40])) for i in range(0, 60, 3)] + [(100, "Rho, sigma TAU"), (101, None), (102, ""), (103, texts[0])]
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    wanted = {
        i: (words, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
        for i, (words, hit, found) in enumerate(brute_contamination(texts, items))
    }
    # A set of 64 bits lets most windows through to the join; results stay the same.
    for bits in (decontaminate.MAX_BITS, 64):
        monkeypatch.setattr(decontaminate, "MAX_BITS", bits)
        got = decontaminate.document_contamination(spark, scratch).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == wanted


def test_benchmark_of_very_many_windows(spark):
    # More windows than are sent to every worker for the join.
    number = lambda i: F.concat(F.lit("n"), i.cast("string"))
    words = F.array_join(F.transform(F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 1008), number), " ")
    windows = decontaminate.benchmark_windows(spark.range(220).select(F.col("id").alias("item_id"), words.alias("text")))
    inside = " ".join(f"n{i}" for i in range(150_300, 150_312))
    docs = frame(spark, [f"see {inside} there", "n1 n2 n3 n4 n5 n6 n7 n8 n9 m10", None])
    found = {r["doc_id"]: (r["spans"], r["items"]) for r in decontaminate.find_passages(docs, windows).collect()}
    assert found == {0: ([(1, 11), (2, 12), (3, 13)], ["150"]), 1: ([], []), 2: ([], [])}


def test_quality_counts_match_brute_force(spark, texts):
    lines = ["same line\nsame line\n\n \nother # line $", *texts, "of the of the of the " * 40, "the good text of a page " + " ".join(f"{w}{i}" for i in range(4) for w in LETTERS)]
    judged = quality_rules.judge(frame(spark, lines))
    for r in judged.collect():
        text = lines[r["doc"]["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 2000 else None
        full = [x for x in text.split("\n") if x.encode().split()]
        f = r["found"]
        assert (f["n_words"], f["word_chars"]) == (len(words), sum(map(len, words)))
        assert f["n_dup_lines"] == len(full) - len(set(full))
        assert f["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        if repeated is not None:
            assert f["n_repeat_words"] == len(repeated)
            assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert lines[-1] in [r["text"] for r in quality_rules.keep_good(frame(spark, lines)).collect()]


def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = [*texts, "<|endoftext|>x <|ENDOFTEXT|>", "it's they'll É́ é １２ 中文 a\x1cb 😀👩‍💻", "x" * 3000, "…—!?" * 50]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(frame(spark, odd)).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd)}


def test_suffix_tree_beats_word_frequency_on_held_out_text(spark):
    rng = random.Random(1)
    # After "alpha" always comes "beta": a context that is worth keeping.
    made = [" ".join(w if w != "alpha" else "alpha beta" for w in rng.choices(LETTERS, k=60)) for _ in range(200)]
    docs = frame(spark, [*made, None, "", "never seen words"])
    got = lm_score.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    held = [r for r in got if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > 0.97 * sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in got if r["doc_id"] in (200, 201)} == {1}
    assert all(r["score"] < 0 for r in got)
    assert lm_score.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_tree_probabilities_of_a_context_sum_to_one(spark):
    rng = random.Random(6)
    made = [" ".join(w if w != "alpha" else "alpha beta" for w in rng.choices(LETTERS, k=60)) for _ in range(200)]
    table, _, unseen = lm_score.learn_weights(frame(spark, made).select("text"), 1)
    weights = {np.int64(r["key"]).astype(np.uint64): r["weight"] for r in table.collect()}
    words = np.append(hash_words(" ".join(LETTERS).encode())[0], np.uint64(lm_score.END))
    context = words[0]
    runs = [lm_score.run_keys(np.array([context, w], np.uint64), 1)[1][1] for w in words]
    kept = weights[context ^ np.uint64(lm_score.CONTEXT)]
    seen = sum(10 ** (unseen + weights[w] + kept + weights.get(r, 0)) for w, r in zip(words, runs))
    assert seen + 10 ** (unseen + kept) == pytest.approx(1, abs=1e-9)


def test_sequences_of_rare_words_are_learned(spark, monkeypatch):
    rng = random.Random(8)
    # 3,000 words, each always followed by the same two others.
    made = [" ".join(f"a{i} b{i} c{i}" for i in rng.choices(range(1000), k=60)) for _ in range(500)]
    docs = frame(spark, made)
    got = {r["doc_id"]: r for r in lm_score.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    held = [r for i, r in got.items() if i % 5 == 0]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    # Weights that are looked up by the join count as much as those that were sent along.
    monkeypatch.setattr(lm_score, "CACHED_WEIGHTS", 50)
    for r in lm_score.score_texts(docs, F.col("doc_id") % 5 != 0).collect():
        same = got[r["doc_id"]]
        assert (r["n_known"], r["base_score"], r["score"]) == pytest.approx((same["n_known"], same["base_score"], same["score"]))


def test_packed_runs_are_small_and_add_up():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    tokens = [words[rng.integers(0, len(words), 100_000)] for _ in range(2)]
    contexts = [words[rng.integers(0, 50, 100_000)] for _ in range(2)]
    packed = [lm_score._packed(1, c, c, t, 3) for c, t in zip(contexts, tokens)]
    expected = Counter(zip(np.concatenate(contexts).tolist(), np.concatenate(tokens).tolist()))
    rows = pa.Table.from_batches(packed)
    # A run takes its token's hash, its count and little else; a row with all hashes takes over 20 bytes.
    written = sum(len(v) for name in ("context", "oldest", "follows", "token", "n") for v in rows[name].to_pylist())
    assert written < 13 * sum(len(set(zip(c.tolist(), t.tolist()))) for c, t in zip(contexts, tokens))
    found = [r for b in range(3) for r in lm_score._add_up(rows.filter(pc.equal(rows["bucket"], b))).to_pylist()]
    assert {(r["context"], r["shorter"]): r["n"] for r in found} == {run: n for run, n in expected.items() if n > 1}


def test_counted_runs_are_removed_and_lookups_stay_small(spark):
    rng = random.Random(12)
    made = [" ".join(rng.choices(LETTERS, k=60)) for _ in range(100)]
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = set(os.listdir(root))
    table, _, _ = lm_score.learn_weights(frame(spark, made).select("text"), 3)
    left = [spark.read.parquet(os.path.join(root, name)).columns for name in set(os.listdir(root)) - before]
    assert left and not any("run" in columns for columns in left)
    assert table.count() > len(LETTERS)
    keys = np.random.default_rng(3).integers(0, 1 << 63, 200_000).astype(np.uint64)
    asked = lm_score._ask(keys, np.arange(len(keys)) % 5000, 0, 4)
    written = sum(len(pa.compress(v, "lz4", asbytes=True)) for name in ("keys", "times", "texts") for v in asked[name].to_pylist())
    assert written < 10 * len(keys)


def test_word_frequency_score_matches_its_formula(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up words; most are looked up, as few weights are sent along.
    made = [" ".join(f"W{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randrange(40))) for _ in range(120)] + [None, ""]
    monkeypatch.setattr(lm_score, "CACHED_WEIGHTS", 5)
    got = {r["doc_id"]: r for r in lm_score.score_texts(frame(spark, made), F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in made]
    counts = Counter(t for i, text in enumerate(tokens) if i % 5 for t in text)
    total = sum(counts.values())
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in text)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(text), sum(t in counts for t in text), total)
        assert got[i]["base_score"] == pytest.approx(base)


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(3)
    # Made-up insults: one that the lexicon has and one that labels must teach.
    texts = [" ".join(rng.choices(LETTERS, k=30) + (["idiot", "grumblik"] if i % 4 == 0 else [])) for i in range(400)]
    docs = frame(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels.where("doc_id < 300")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert scores[400] < 0.5 and scores[401] < 0.5
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == 402


def budgets_of(spark, available, weights, share, max_epochs):
    leaves = spark.createDataFrame([(*k, v) for k, v in available.items()], "a string, b string, available long")
    return {(r["a"], r["b"]): r["budget"] for r in mix_sources.leaf_budgets(leaves, weights, share, max_epochs).collect()}


def test_budgets_go_to_siblings_first(spark):
    available = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    got = budgets_of(spark, available, [{"a": 0.5, "b": 0.5}, {}], 100 / 210, 1)
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})


def filled(budget, weights, limits):
    """Shares found by bisecting the level to which all children are filled."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (low, level) if sum(min(limits[c], level * w) for c, w in weights.items()) > budget else (level, high)
    return {c: min(limits[c], low * w) for c, w in weights.items()}


def test_budgets_match_levels_found_by_bisection(spark):
    rng = random.Random(9)
    for share, epochs in ((0.3, 1), (0.9, 1), (1.7, 2), (5, 2)):
        available = {(a, f"s{i}"): int(10 ** rng.uniform(0, 5)) for a in ("en", "de", None) for i in range(rng.randint(1, 30))} | {("en", None): 0}
        tables = [{"en": 0.7, "de": 0.1}, {"s1": 3.0, "s2": 0.25, "s3": 0.0}]
        sums = {a: epochs * sum(v for k, v in available.items() if k[0] == a) for a in ("en", "de", None)}
        tops = filled(min(share * sum(available.values()), sum(sums.values())), {a: tables[0].get(a, 1.0) for a in sums}, sums)
        wanted = {}
        for a, budget in tops.items():
            below = {k: epochs * v for k, v in available.items() if k[0] == a}
            wanted |= filled(budget, {k: tables[1].get(k[1], 1.0) for k in below}, below)
        assert budgets_of(spark, available, tables, share, epochs) == pytest.approx(wanted, rel=1e-6, abs=1e-6)


def test_mixture_of_very_many_sources(spark):
    # More leaves than are sent to every worker; each source has one text of ten tokens.
    docs = spark.range(210_000).select(F.col("id").alias("doc_id"), F.lit("x" * 40).alias("text"), F.create_map("id", "id").alias("more"))
    got = mix_sources.mix(docs, {"origin": F.col("doc_id")}, [{}], share=1.5, max_epochs=2)
    # Half of a second pass fits no whole text of any source.
    assert got.agg(F.count("*"), F.countDistinct("doc.doc_id"), F.max("epoch")).first() == (210_000, 210_000, 0)


def test_mixture_meets_its_weights(spark, texts):
    docs = frame(spark, [t for t in texts * 12 if t is None or len(t) < 5000])
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    got = mix_sources.mix(docs, levels, [{"en": 0.6, "de": 0.4}, {}], share=0.4, max_epochs=3).collect()
    total = docs.agg(F.sum(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4))).first()[0]
    assert sum(r["n_tokens"] for r in got) == pytest.approx(0.4 * total, rel=0.1)
    assert len({(r["doc"]["doc_id"], r["epoch"]) for r in got}) == len(got)
    assert mix_sources.mix(docs.limit(0), levels, [{}, {}]).count() == 0


def test_page_text_without_side_matter(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class=\"ad\">Buy now and save a lot of money today</div><article><header><h1>Title &amp; more</h1></header>"
        "<p>First <b>bold</b>\n word&nbsp;here<br>after</p><p>One</p><div class='comments'><p>I agree with this text</p></div>"
        "</article><aside>Other pages</aside><footer>&copy; us</footer>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <a href='x")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert got[1] == "Title & more\nFirst bold word here after\nOne"
    assert got[2] == got[3] == "" and len(got) == 4


def test_shards_are_the_best_contiguous_cut(spark):
    rng = random.Random(4)
    for _ in range(200):
        sizes = np.array(rng.choices([1, 2, 5, 40], k=rng.randint(1, 25)))
        capacity, cuts = sharding.smallest_capacity(sizes, 4)
        parts = np.split(sizes, cuts)
        assert max(p.sum() for p in parts) == capacity and len(cuts) <= 4
        assert capacity == sizes.max() or len(sharding.fill(np.cumsum(sizes), capacity - 1, 4)) > 4
    docs = frame(spark, [None, "", *("copy" * 20 for _ in range(9)), *(f"text {i}" * (i % 7) for i in range(300))])
    got = sharding.add_shards(docs, 4).withColumn("size", sharding.text_size(F.col("text")))
    sizes = [r["size"] for r in got.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 800
    assert got.groupBy(F.coalesce("text", F.lit(""))).agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.add_shards(docs.limit(0), 4).count() == 0


def test_cascade_is_exact_and_rules_win(spark):
    urls = [f"http://{'spam-' if i % 9 == 0 else ''}h{i}.example.org/a?b" for i in range(3000)]
    urls += ["https://A.Example.com/en/x", "http://www.example.com/en/", "http://x.net/fr/", "http://b.com", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, lambda host: host.contains("spam")).collect()}
    assert all((got[i]["verdict"] == "block") == (i % 9 == 0) and got[i]["rule"] is None for i in range(3000))
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(3000, 3006)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert got[3000]["host"] == "a.example.com" and got[3003]["path"] == "" and got[3004]["host"] == ""


def test_junk_hosts_that_no_rule_fits_are_blocked(spark, scratch):
    # Made-up hosts, apart from the known advertising and betting sites.
    junk = "blog.adult-x.example.net free-bets.example.org m.ads-track.example.org lucky.casino sexy-pics.example.org ad.example.org "
    junk += "stats.g.doubleclick.net www.bet365.net.example.org cheap-pills.example.net poker24.example.org a.criteo.net:8080 bigsportsbook.example.org"
    clean = "essex.example.org alphabet.example.org www.govern.ad tibet.example.net adult-education.example.org downloads.example.org "
    clean += "oilspills.example.org grads.example.net notcriteo.net betty.example.org specialist.example.org roads.example.org"
    hosts = junk.split() + clean.split()
    spark.createDataFrame([(i, f"https://{h}/x") for i, h in enumerate(hosts)], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r["host"]: (r["rule"], r["verdict"]) for r in url_filter.page_verdicts(spark, scratch).collect()}
    assert got == {h: (None, "block" if h in junk.split() else "allow") for h in hosts}
