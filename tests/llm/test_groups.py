"""Copies, near copies, repeated lines and shards on small tables that the tests build."""

import hashlib
import itertools
import random
import re

import pytest

from furlong.llm.exact_copies import documents_with_copies, exact_copies
from furlong.llm.near_copies import near_copies
from furlong.llm.repeated_lines import without_repeats
from furlong.llm.shards import jump_shard, numbered
from furlong.llm.tables import components, without

COLUMNS = "doc_id long, text string, id string, size int, digest string, slot int"


def table(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "d", 7) for i, t in zip(ids or range(len(texts)), texts)], COLUMNS)


def test_exact_copies_match_a_plain_grouping(spark):
    texts = ["a", None, "", "b", "a", "x" * 100 + "1", "x" * 100 + "2", "x" * 100 + "1", "a ", "é" * 50_000, "é" * 50_000]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert got[i] == (max(same), len(same), i == max(same))


def test_exact_copies_of_repeated_rows_and_of_none(spark):
    rows = exact_copies(table(spark, ["a", "a", "b"], [5, 5, None])).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [(0, 1, True), (5, 2, True), (5, 2, True)]
    assert exact_copies(table(spark, [])).count() == 0


def test_documents_keep_their_digests_when_keys_repeat_or_are_null(spark, tmp_path):
    texts = ["a", "b", "b", None, "a"]
    table(spark, texts, [5, 5, None, None, 6]).write.parquet(f"{tmp_path}/documents.parquet")
    got = documents_with_copies(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text_sha256"]) for r in got) == sorted(
        (i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in zip([5, 5, 0, 0, 6], texts))


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "One", "one two", "two one", "one\x0btwo", "one two"]
    for size in (30, 60, 400):
        base = [rng.choice("abcdefghij") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(size)]
        for changes in [0, 0, 1, 1, 2, 2, 3, 4, 6, size // 20, size // 20, size // 10]:
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy) if changes != 1 else "\t".join(copy).upper())
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r["doc_id"]: r for r in near_copies(table(spark, texts), width=4).collect()}
    for i in range(len(texts)):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_a_large_group_is_joined_as_all_pairs_would(spark):
    rng = random.Random(11)
    base, texts = [f"w{i}" for i in range(60)], []
    for i in range(1300):  # chains lead from the first copies to ones that are no longer like them
        copy = list(base if i % 3 else texts[rng.randrange(len(texts))].split() if texts else base)
        for _ in range(rng.choice([0, 1, 2, 2, 4, 7]) if i % 3 else rng.choice([1, 3, 5])):
            copy[rng.randrange(60)] = f"new{rng.randint(0, 10**6)}"
        texts.append(" ".join(copy))
    sets, group = [shingles(t, 2) for t in texts], list(range(len(texts)))
    top = lambda i: i if group[i] == i else top(group[i])
    for a, b in itertools.combinations(range(len(texts)), 2):
        if top(a) != top(b) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group[max(top(a), top(b))] = min(top(a), top(b))
    want = [top(i) for i in range(len(texts))]
    assert max(map(want.count, set(want))) > 700 and len(set(want)) > 3
    got = {r["doc_id"]: r["component_id"] for r in near_copies(table(spark, texts), width=2).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_rows_that_share_a_key_keep_their_own_links(spark):
    one, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = near_copies(table(spark, [one, other, other + " c", one + " c", one], [5, 5, 7, 8, None])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in rows) == [(0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False)]


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(table(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(500, i) for i in range(100, 160)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in [500, *range(100, 160)]}}


def test_repeated_lines_go_after_their_first_place(spark):
    line, other = "this line has more than seven words in it", "quite another line that also has enough words here"
    texts = [f"{line}\nshort\n{other}", None, "", f"new\n{line.upper()}!\nshort", other, f"x\n{line}\n{line}\ny", "é\n" + other + "\nlast"]
    got = {r["doc_id"]: r for r in without_repeats(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(7)] == [texts[0], None, "", "new\nshort", "", "x\ny", "é\nlast"]
    assert [got[i]["n_removed"] for i in range(7)] == [0, 0, 0, 1, 1, 2, 1]
    for i in range(7):
        for span in got[i]["removed"]:
            assert texts[i][span["start"]:][:span["length"]].lower().rstrip("!") in (line, other)
            assert span["first_key"] == 0
    assert without_repeats(table(spark, [])).count() == 0


def test_repeated_passages_go_wherever_they_begin_and_end(spark):
    rng = random.Random(5)
    say = lambda n: [f"é{rng.randint(0, 10**6)}" for _ in range(n)]
    passages, texts = [say(n) for n in (20, 21, 33, 50, 200)], []
    for i in range(40):
        parts = [say(rng.randint(1, 40))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            a = rng.randint(0, len(passage) - 15)
            parts += [passage[a:rng.randint(a + 15, len(passage))] if i % 3 else passage, say(rng.randint(1, 30))]
        texts.append("".join(w + rng.choice("      \n") for part in parts for w in part).strip())
    texts += ["das " * 50 + "end", texts[3]]
    seen, want = set(), []
    for text in texts:
        words, gone, places = text.split(), set(), {}
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            elif window in places:
                gone |= set(range(max(at, places[window] + 20), at + 20))
            places.setdefault(window, at)
        seen |= set(places)
        want.append([w for i, w in enumerate(words) if i not in gone])
    assert sum(len(t.split()) for t in texts) > sum(map(len, want)) + 500
    for r in without_repeats(table(spark, texts), least_words=1000).collect():
        text, left = texts[r["doc_id"]], r["text"]
        assert left.split() == want[r["doc_id"]]
        assert len(r["removed"]) == r["n_removed"] and all(text[x["start"]:][:x["length"]].strip() for x in r["removed"])
        assert sum(len(text[x["start"]:][:x["length"]].split()) for x in r["removed"]) == len(text.split()) - len(left.split())


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_jump_shards_follow_the_published_loop(spark, shards):
    def plain(key, n):
        at, land = -1, 0
        while land < n:
            at = land
            key = (key * 2862933555777941757 + 1) % 2**64
            land = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
        return at

    keys = [0, 1, 2, -1, -2**63, 2**63 - 1, *range(1000, 1200)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    from pyspark.sql import functions as F
    got = rows.select("k", jump_shard(F.col("k"), shards), jump_shard(F.col("k"), shards + 1)).collect()
    assert [(k, a, b) for k, a, b in got] == [(k, plain(k % 2**64, shards), plain(k % 2**64, shards + 1)) for k in keys]
    assert all(a == b or b == shards for _, a, b in got)


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i // 2, i % 3) for i in range(300)] + [(None, 1)], "k long, shard int")
    got = numbered(rows, "shard", "k").collect()
    for shard in range(3):
        mine = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert mine == list(range(len(mine)))


def test_without_keeps_null_keys_and_all_columns(spark):
    docs = table(spark, list("abc"), [1, 2, None])
    got = without(docs, spark.createDataFrame([(2,), (2,), (9,)], "doc_id long"))
    assert got.columns == docs.columns and sorted(r["text"] for r in got.collect()) == ["a", "c"]
