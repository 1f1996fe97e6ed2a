"""Each operator against a brute-force answer on small rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wanping.llm import domain_scores, languages, mixing, near_copies, neighbours, quality, repeats, resharding, tokens, toxicity
from wanping.llm.components import components
from wanping.llm.suffixes import common_prefixes, suffix_array
from wanping.llm.text_arrays import text_bytes, words
from wanping.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, size string, found string"
PARTS = "the of and house river stone green walk light seven under paper cloud metal".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 2))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, periodic, empty, null and one-word texts."""
    rng = random.Random(4)
    own = [sentence(rng, rng.randint(3, 150)) for _ in range(40)]
    base = sentence(rng, 200).split()
    for i in range(8):
        near = list(base)
        near[20 * i + 3] = f"changed{i}"
        own.append(" ".join(near))
    passage = sentence(rng, 60)
    own += [f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 20)}" for _ in range(5)]
    own += [own[0], own[0], own[3].upper(), "ab " * 300, "", " \n\t ", None, "é漢字🙂" * 60, "word", None]
    return own


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With nulls, and columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def byte_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_words_match_a_regular_expression(texts):
    data, starts = text_bytes(pa.array(texts))
    found = words(data, starts, lower=False)
    raw = data.tobytes()
    for i, text in enumerate(texts):
        own = [raw[a:b].decode() for a, b in zip(found.starts[found.first[i]:found.first[i + 1]], found.ends[found.first[i]:])]
        assert own == byte_words(text)
    by_word = defaultdict(set)
    for a, b, h in zip(found.starts, found.ends, found.hashes):
        by_word[raw[a:b]].add(int(h))
    assert all(len(h) == 1 for h in by_word.values())
    assert len({next(iter(h)) for h in by_word.values()}) == len(by_word)


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(2)
    for _ in range(100):
        text = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 60)) * 50
        order = suffix_array(text, 100)
        own = text.tolist()
        assert order.tolist() == sorted(range(len(own)), key=lambda i: own[i:])
        shared = common_prefixes(text, order, 30)
        for k in range(1, len(own)):
            a, b = own[order[k - 1]:], own[order[k]:]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 30)


def test_repeats_match_brute_force(docs, texts, nothing):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    want = []
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want.append((i, len(t), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    assert sorted(tuple(r) for r in repeats.removal_report(docs).collect()) == want
    clean = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    assert len(clean) == len(texts) and clean[0]["size"] == "x"
    assert clean[texts.index(None)]["text"] is None
    assert repeats.removal_report(nothing).count() == 0


def test_near_copies_match_brute_force(docs, texts, nothing):
    sets = []
    for t in texts:
        w = byte_words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    want = [(i, len(s), lowest[i], i == lowest[i]) for i, s in enumerate(sets)]
    assert sorted(tuple(r) for r in near_copies.near_copies(docs).collect()) == want
    assert near_copies.drop_near_copies(docs).count() == sum(w[3] for w in want)
    assert near_copies.near_copies(nothing).count() == 0


def test_one_row_of_repeated_rows_is_kept(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, b), (None, b), (None, c), (None, c), (3, d), (3, d + " end"), (None, None), (4, ""), (4, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = Counter(r["text"] for r in near_copies.drop_near_copies(table).collect())
    assert kept.pop(d, 0) + kept.pop(d + " end", 0) == 1
    assert kept == {a: 1, b: 1, c: 1, None: 1, "": 2}
    found = near_copies.near_copies(table).collect()
    assert Counter(r["component_id"] for r in found if r["kept"]) == {1: 2, None: 2, 3: 1, 4: 2}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_tokens_equal_the_library(docs, texts, nothing):
    model = tokens.read_model()
    encoder = tokens.PieceEncoder(model, cached_words=50)
    rng = random.Random(8)
    odd = ["".join(rng.choices("abthe  \n\t▁éß漢字。<s>0x²m 12.,\x00　​🙂", k=rng.randint(0, 40))) for _ in range(1500)]
    for text in [*odd, *(t or "" for t in texts), "a" + " " * 5000 + "b", "x" * 3000]:
        assert encoder.encode(text) == encoder.library.encode(text) + [encoder.end_id]
    for row in tokens.encode_documents(docs, model).collect():
        ids = encoder.library.encode(texts[row["doc_id"]] or "") + [encoder.end_id]
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest()
    assert tokens.encode_documents(nothing, model).count() == 0


def test_flow_moves_no_more_than_it_must():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(0, 100, 6).tolist()
        total, n = sum(sizes), int(rng.integers(2, 9))
        room = [total // n + (j < total % n) for j in range(n)]
        flow = resharding.cheapest_flow(sizes, room, np.array([[float(i != j) for j in range(n)] for i in range(6)]))
        assert flow.sum(1).tolist() == sizes and flow.sum(0).tolist() == room
        stays = sum(min(s, room[i]) for i, s in enumerate(sizes) if i < n)
        assert sum(flow[i, i] for i in range(min(6, n))) == stays


def test_resharding_levels_sizes(spark, docs, texts, nothing, tmp_path):
    old = F.when(F.col("doc_id") < 40, 0).otherwise(F.lit(1))
    plan = resharding.reshard(docs, old, 4).cache()
    rows = plan.toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows.itertuples())
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert abs(shard["size"].sum() - rows["size"].sum() / 4) <= rows["size"].max()
    changed = resharding.rewrite_shards(docs, plan, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r["doc_id"], r["shard"]) for r in written.collect()) == sorted(
        (r.doc_id, r.shard) for r in rows.itertuples() if r.shard in changed)
    assert resharding.reshard(nothing, F.lit(0), 4).count() == 0


def test_resharding_writes_repeated_rows_once(spark):
    rows = [(i % 2 or None, "same text") for i in range(40)] + [(i, f"text {i}") for i in range(50, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = resharding.apply_reshard(table, F.lit(0), 3).toPandas()
    assert found["size"].sum() == sum(len(t) + 8 for _, t in rows)
    assert Counter(found["text_crc32"]) == Counter(zlib.crc32(t.encode()) for _, t in rows)
    assert found["shard"].nunique() == 3
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_resharding_deals_texts_once(spark, tmp_path, monkeypatch):
    """Made-up rows, also with repeated and missing ids and texts, from shards of unequal size."""
    rows = [(i, f"text {i} " * (i % 9), f"s{i % 3 * (i % 2)}") for i in range(3000)]
    rows += [(None, None, "s0")] * 9 + [(7, "again", s) for s in ("s0", "s1", "s2") * 3] + [(8, None, "s1"), (None, "no id", "s2")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    old = F.substring("source", 2, 1).cast("int")
    plan = resharding.reshard(table, old, 5).cache()
    plans, frame, sort = [], type(table), type(table).sortWithinPartitions

    def sorted_rows(df, *by):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return sort(df, *by)

    monkeypatch.setattr(frame, "sortWithinPartitions", sorted_rows)
    changed = resharding.rewrite_shards(table, plan, str(tmp_path / "shards"), old)
    found = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(found.columns) == ["doc_id", "old_shard", "shard", "slot", "source", "text"]
    assert changed == [0, 1, 2, 3, 4]
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in found.collect()) == Counter(rows)
    kept = ["doc_id", "shard", "slot", "old_shard"]
    assert Counter(map(tuple, found.select(kept).collect())) == Counter(map(tuple, plan.select(kept).collect()))
    assert found.filter(F.concat(F.lit("s"), "old_shard") != F.col("source")).count() == 0
    # Texts and places are dealt once each, and not again by shard.
    assert plans[0].count("Exchange hashpartitioning(_home") == 2 and "Exchange" not in plans[0].split("ShuffledHashJoin")[0]


def test_resharding_replaces_columns_of_its_own_names(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", 7, "a") for i in range(20)], "doc_id long, text string, shard int, slot string")
    plan = resharding.reshard(table, F.lit(0), 2).cache()
    resharding.rewrite_shards(table, plan, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.columns) == ["doc_id", "old_shard", "shard", "slot", "text"]
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in written.collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in plan.collect()}


def test_every_language_is_learned(spark):
    rows = [(i, f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3} word", f"l{i:03d}") for i in range(300)]
    rows += [(1000 + i, "the common tongue", "main") for i in range(300)]
    model = languages.train_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), limit=100)
    assert len(model.languages) == 301


def test_mixture_meets_its_targets(docs, nothing):
    rows = mixing.mixture(docs, {"source": {"s0": 0.5, "s1": 0.3, "": 0.2}}).toPandas()
    weighed = (rows["weight"] * rows["n_tokens"]).groupby(rows["source"]).sum()
    assert weighed["s0"] / weighed.sum() == pytest.approx(0.5, abs=0.01)
    assert weighed["s1"] / weighed.sum() == pytest.approx(0.3, abs=0.01)
    assert rows.loc[rows["probability"] == 1, "sampled"].all()
    assert mixing.mixture(nothing).count() == 0


def test_drawn_tokens_have_the_target_shares(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.randint(20, 40)), "en", "rare" if i % 20 == 0 else "common") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"source": {"rare": 0.2, "common": 0.8}}
    rows = mixing.mixture(table, shares).toPandas()
    assert rows["weight"].max() > 3
    drawn = (rows["copies"] * rows["n_tokens"]).groupby(rows["source"]).sum()
    assert drawn["rare"] / drawn.sum() == pytest.approx(0.2, abs=0.01)
    assert drawn.sum() == pytest.approx(rows["n_tokens"].sum(), rel=0.02)
    sampled = Counter(r["doc_id"] for r in mixing.sample_mixture(table, shares).collect())
    assert sampled == {r.doc_id: r.copies for r in rows.itertuples() if r.copies}


def test_quality_statistics_and_outliers(spark, nothing):
    rng = random.Random(3)
    texts = [". ".join(sentence(rng, rng.randint(5, 12)) for _ in range(rng.randint(2, 9))) for _ in range(150)]
    texts += [" ".join(w + "###|||" for w in sentence(rng, 40).split()) for _ in range(5)]
    texts += ["same old line here again\n" * 9, "too short", "", None]
    rows = quality.quality_verdicts(spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")).toPandas()
    for r in rows.itertuples():
        text = texts[r.doc_id] or ""
        w = byte_words(text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if byte_words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    kept = rows.set_index("doc_id")["kept"].sort_index()
    assert kept.iloc[:150].mean() > 0.97 and not kept.iloc[150:].any()
    assert quality.quality_verdicts(nothing).count() == 0


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((400, 16)).astype(np.float32)
    vectors[300:330] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] + [1.0] * 15), (1200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, share=0.9, least=200).toPandas()
    x = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = x @ x[q]
        score[q] = -2
        best = np.lexsort((np.arange(400), -score.round(12)))[:5]
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own["score"].to_numpy() == pytest.approx(score[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
        if q in (0, 300):
            assert own["vec_id"].tolist() == best.tolist()
    assert hits >= 36
    assert set(found["query_id"]) == set(range(0, 400, 50))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(5)
    kinds = {"aa": ["the", "and", "ing", "er", "on"], "bb": ["der", "ein", "sch", "ung", "ü"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "123 !?", "bb"), (202, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_model(table, F.col("doc_id") < 80)
    found = {r["doc_id"]: r["found"] for r in table.select("doc_id", languages.language(F.col("text"), model).alias("found")).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows[80:120])
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (200, 201, 202))
    assert all(0 <= f["score"] <= 1 for f in found.values())
    assert languages.train_model(nothing, F.lit(True)).languages == []


def test_toxic_texts_score_higher(spark, nothing):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        own = sentence(rng, 30).split()
        if i % 4 == 0:
            own[rng.randrange(30)] = rng.choice(["badword", "worseword"])  # stand-ins for insults
        rows.append((i, " ".join(own)))
        labels.append((i, int(i % 4 == 0)))
    labels += [(3, None), (None, 1)]
    table = spark.createDataFrame([*rows, (700, None), (701, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_model(table, marks, F.col("doc_id") < 400)
    score = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert min(score[i] for i in range(400, 600, 4)) > max(score[i] for i in range(400, 600) if i % 4)
    assert 0 <= score[700] == score[701] < 0.5
    assert toxicity.train_model(nothing, marks, F.lit(True)).constant == 0


def test_domain_scores_tell_the_target(spark, nothing):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(PARTS[:7] if i % 2 else PARTS[7:], k=50))) for i in range(200)] + [(300, None), (301, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in domain_scores.cross_entropy_differences(table, table.filter("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert max(found[i]["score"] for i in range(101, 200, 2)) < min(found[i]["score"] for i in range(100, 200, 2))
    assert found[300]["score"] is None and found[301]["n_words"] == 0
    assert domain_scores.cross_entropy_differences(nothing, table).count() == 0


def test_domain_scores_match_exact_counts(spark, docs, texts):
    own = [byte_words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    target = set(range(0, len(texts), 3))
    means = []
    for chosen in (target, range(len(texts))):
        single = Counter(w for i in chosen for w in own[i])
        pairs = Counter(p for i in chosen for p in zip(own[i], own[i][1:]))
        spread = single.total() + 0.5 * len({w for t in own for w in t})
        means.append([])
        for t in own:
            total = 0.0
            for before, w in zip([None, *t], t):
                seen = single[before] if before is not None else 0
                trust = seen / (seen + 5)
                total -= math.log(trust * min(pairs[before, w] / max(seen, 1), 1) + (1 - trust) * (single[w] + 0.5) / spread)
            means[-1].append(total / len(t) if t else None)
    found = domain_scores.cross_entropy_differences(docs, docs.filter("doc_id % 3 = 0")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        i = r["doc_id"]
        assert r["n_words"] == len(own[i])
        assert (r["target_loss"], r["corpus_loss"]) == (pytest.approx(means[0][i]), pytest.approx(means[1][i]))


def test_domain_scores_do_not_depend_on_chunks(spark, docs, monkeypatch):
    def scores():
        found = domain_scores.cross_entropy_differences(docs, docs.filter("doc_id % 3 = 0")).orderBy("doc_id").collect()
        return [tuple(pytest.approx(x) for x in r) for r in found], found

    whole, _ = scores()
    monkeypatch.setattr(domain_scores, "CHUNK_BYTES", 500)
    assert [tuple(r) for r in scores()[1]] == whole


def test_domain_scores_write_less_than_the_texts(spark):
    # Made-up words in random order, so that nearly every word pair is a new one.
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=1000))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")

    def written():
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(work_path(spark)) for f in files)

    before = written()
    assert domain_scores.cross_entropy_differences(table, table.filter("doc_id < 50")).count() == 200
    assert written() - before < sum(len(text) for _, text in rows)


def test_pipeline_runs_on_given_tables(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    out = corpus_pipeline.run(spark, small)
    assert 0 < out.count() <= docs.count()
    assert out.filter("n_tokens < 1 or size(token_ids) <> n_tokens").isEmpty()
