"""Clustering and conversation repair against brute force. All vectors and chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from wanping.llm import centroids, dialogues


@pytest.mark.parametrize("count", [1, 2, 8, 40])
def test_nearest_centroids_equal_brute_force_with_ties(count):
    rng = np.random.default_rng(count)
    v = rng.integers(-6, 6, (300, 5))
    c = np.concatenate([v[:count // 2], rng.integers(-6, 6, (count - count // 2, 5))])
    all_distances = ((v[:, None] - c[None]) ** 2).sum(axis=2)
    number, distance = centroids.nearest_centroids(v, c)
    assert np.array_equal(number, all_distances.argmin(axis=1))
    assert np.array_equal(distance, all_distances.min(axis=1))


def brute_clusters(rows, count, rounds, width):
    kept = [(i, [int(np.floor(1024 * float(x))) for x in e]) for i, e in rows
            if e is not None and len(e) == width and all(x is not None and np.isfinite(x) for x in e)]
    start = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:count]
    means = [v for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for c in range(len(means)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == c]
            means[c] = [sum(x) // len(own) for x in zip(*own)] if own else means[c]
    found = assign()
    out = []
    for (i, _), (distance, c) in zip(kept, found):
        digest = hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest()
        out.append((i, c, distance, sum(d for d, at in found if at == c), sum(d for d, _ in found), digest))
    return out


def test_clusters_equal_brute_force_on_odd_rows(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, 1, 6).astype(np.float32).tolist()) for i in range(80)]
    rows += [rows[3], rows[3], (None, rows[5][1]), (90, None), (91, []), (92, [1.0] * 5), (93, [None] + [1.0] * 5),
             (94, [float("nan")] * 6), (95, [float("inf")] + [0.0] * 5), (96, [0.0] * 6)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, v int, cluster int").repartition(4)
    got = [tuple(r) for r in centroids.cluster_vectors(df, 5, 4, 6).collect()]
    assert sorted(got, key=repr) == sorted(brute_clusters(rows, 5, 4, 6), key=repr)


def test_fewer_vectors_than_centroids_and_none(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(r[2] for r in centroids.cluster_vectors(df, width=2).collect()) == [0, 0]
    assert centroids.cluster_vectors(df, width=3).count() == 0


def brute_repair(rows, most_inserts=3):
    """All strings of edits, by trying every one."""
    best = None
    for length in range(len(rows) + most_inserts + 1):
        for letters in itertools.product("DIKR", repeat=length):
            if sum(x != "I" for x in letters) != len(rows):
                continue
            for system in (False, True):
                at, cost, roles = 0, 0, []
                for x in letters:
                    then = "ua"[(len(roles) - (roles[:1] == ["s"])) % 2]
                    if x == "I":
                        cost += 2
                        roles.append(then)
                        continue
                    initial, fault = rows[at]
                    at += 1
                    if x == "D":
                        cost += 3
                        continue
                    if fault in ("blank", "duplicate"):
                        break
                    cost += (2 if x == "R" else 0) + (fault == "truncated")
                    roles.append(initial if x == "K" else then)
                else:
                    if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                        best = min(best or (cost, "".join(letters)), (cost, "".join(letters)))
    return best


def test_cheapest_repair_equals_trying_all_edits():
    rng = random.Random(2)
    for _ in range(60):
        rows = [(rng.choice("suuaa x"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for _ in range(rng.randint(0, 4))]
        assert dialogues.cheapest_repair(rows) == brute_repair(rows), rows


def test_a_long_conversation_is_repaired_in_linear_time():
    rng = random.Random(3)
    rows = [(rng.choice("ua"), rng.choice([None, "truncated", "duplicate"])) for _ in range(20_000)]
    cost, audit = dialogues.cheapest_repair(rows)
    assert len(audit.replace("I", "")) == len(rows) and cost > 0


def test_repairs_of_odd_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 4, "assistant", "Good day"),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, None, "user", "First?"),
            (3, 0, "user", " \n"), (4, 7, None, "Who?"), (5, None, "assistant", None), (None, 1, "user", "Lost."),
            (6, 1, "user", "a.\n"), (6, 2, "assistant", "b! " + "x" * 100_000 + ".")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)
    got = {r["conv_id"]: tuple(r)[1:8] for r in dialogues.report_repairs(df).collect()}
    assert got == {1: (2, 0, 0, 1, 0, 1, "KKK"), 2: (0, 0, 1, 0, 2, 5, "KRD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 3, "D"),
                   5: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"), 6: (0, 0, 0, 0, 0, 0, "KK")}
    turns = {}
    for r in dialogues.repair_conversations(df).orderBy("turn").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns[2] == [("user", "First?"), ("assistant", "One.")] and turns[None] == [("user", "Lost."), ("assistant", "")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in dialogues.report_repairs(df).collect()}
    for key, digest in digests.items():
        joined = "\n".join(f"{role}:{text}" for role, text in turns.get(key, []))
        assert digest == hashlib.sha256(joined.encode()).hexdigest()
    assert dialogues.report_repairs(df.limit(0)).count() == 0
