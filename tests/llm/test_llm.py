"""The corpus operators against plain versions of what they compute, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vitalis.llm import chat, graph, mixing, packing, passages, perplexity, pii, rules, simhash, spotsigs, toxicity
from vitalis.llm.jobs import tokenizer_file
from vitalis.llm.text import map_rows

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i % 997}" for i in range(30_000))


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("alpha beta gamma delta the of and river stone cloud paper light".split()) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    a, b = words(1, 200), words(2, 120)
    texts = [a, a, a + " end", b, "x " + b, words(3, 60) + " " + " ".join(b.split()[20:90]), "", None, "one", LONG, LONG + " more", " \n\t ", a]
    rows = [(i, t, "en" if i % 2 else None, [None, "s", "t"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, b, "en", "s", 1), (None, None, None, None, None)]  # a repeated row, and rows without ids
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash")).withColumn("kept", F.lit(7)).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_long_texts_are_handled_a_few_at_a_time(spark):
    texts = spark.range(0, 40, 1, 1).selectExpr("id", "repeat('x', 1000000) AS text")
    got = map_rows(texts, lambda cols: {"id": cols["id"], "together": [len(cols["id"])] * len(cols["id"])}, "id long, together long").collect()
    assert [r["id"] for r in got] == list(range(40)) and max(r["together"] for r in got) <= 9


def test_components_follow_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200} or {
        k: v for k, v in got.items() if k != v
    } == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}


def test_simhash_is_the_majority_of_shingle_bits():
    text = "A b C d e"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    assert simhash.simhash(text) == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) >= 2)
    assert simhash.simhash("É x") == xxhash.xxh64_intdigest("É x", 42)  # only A-Z are lowered
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_close_fingerprints_match_brute_force(spark):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(300)]
    points = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))) for c in centres for _ in range(6)}
    all_points = np.array(sorted(points), np.uint64)
    signed = spark.createDataFrame([(int(p),) for p in all_points.view(np.int64)], "fingerprint long")
    found = graph.connected_components(simhash.close_fingerprints(signed, 2, shard_points=100))
    roots = dict(found.collect())
    label = np.arange(len(all_points))
    for _ in range(len(label)):  # spread the least label over close pairs
        near = np.bitwise_count(all_points[:, None] ^ all_points[None, :]) <= 2
        new = np.where(near, label[None, :], len(label)).min(axis=1)
        if (new == label).all():
            break
        label = new
    groups, expected = {}, {}
    for p, l in zip(all_points.view(np.int64), label):
        groups.setdefault(roots.get(int(p), int(p)), set()).add(int(p))
        expected.setdefault(l, set()).add(int(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_near_duplicate_groups(docs, empty):
    got = simhash.near_duplicate_groups(simhash.fingerprints(docs)).collect()
    assert len(got) == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None}
    assert group[1] == group[12] == 0 and group[7] == group[11] == 6 and group[8] == 8
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {3, 6}
    assert simhash.near_duplicate_groups(simhash.fingerprints(empty)).count() == 0


@pytest.mark.parametrize("common", [1, passages.COMMON_PATH])
def test_passages_match_brute_force(docs, empty, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON_PATH", common)
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs).collect() if r["doc_id"] is not None}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}
    seen: set = set()
    for i in sorted(texts):
        own = texts[i].encode().split()
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(own), len(gone), kept), i
    assert passages.remove_repeats(empty).count() == 0


def test_packing_round_trip(docs, empty):
    file = tokenizer_file()
    pieces = packing.pack(packing.tokenise(docs, file), length=512)
    whole = {r["doc_id"]: b"" for r in docs.collect()}
    for r in pieces.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id", "start"]).orderBy("doc_id", "start").collect():
        whole[r["doc_id"]] += r["ids"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    for r in docs.filter("doc_id IS NOT NULL").collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert whole[r["doc_id"]] == np.array(ids, "<u4").tobytes()
    made = packing.sequences(pieces, 512).collect()
    assert {len(r["ids"]) for r in made} == {4 * 512} and sorted(r["n_tokens"] for r in made)[1:] == [512] * (len(made) - 1)
    assert packing.pack(packing.tokenise(empty, file)).count() == 0


def test_token_ids_equal_the_tokenizer_on_odd_texts():
    from tokenizers import Tokenizer

    from vitalis.llm.tokens import text_ids

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    for text in ("²½Ⅷ٣ \x1c\x85\xa0 x​ é it's I'LL 　a 漢字😀 \t\n x", "<|endoftext|>", "a" * 5000, " " * 120_000 + "x"):
        assert text_ids(tokenizer_file()).encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_personal_data_spans_and_masking(spark, docs):
    # addresses and numbers are invented; the card and account numbers are published test values
    text = "é a.b@c.de x@y 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 555-0100 DE89370400440532013000 ssn 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "pi " + "7" * 50_000 + " " + "a" * 50_000)], "doc_id long, text string")
    found = pii.find_personal_data(rows)
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", pii.span_list(F.col("pii")).alias("s")).collect()}
    assert spans == {
        1: "email:2:10,ip:15:22,card:34:53,phone:72:89,iban:90:112,ssn:117:128", 2: "", 3: "", 4: "",
    }
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(found).collect()}
    assert masked[1] == "é [email] x@y [ip] 999.1.1.1, [card], 4111111111111112 [phone] [iban] ssn [ssn]" and masked[2] is None


def test_account_numbers_end_where_their_country_says(spark):
    # published example numbers; the words around them are made up
    texts = ["DE89 3704 0044 0532 0130 00 BIC: COBADEFF", "DE89370400440532013000 EUR 50", "AB12 GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947 2024", "DE88 3704 0044 0532 0130 00"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["pii"] if s["kind"] == "iban"] for r in found.collect()}
    assert spans == {0: [(0, 27)], 1: [(0, 22)], 2: [(5, 32), (33, 51)], 3: []}


def test_context_reaches_over_earlier_matches(spark):
    # all numbers and keys are made up
    texts = ["SSN 123-45-6789, 234-56-7890", "SSN 123-45-6789" + " x" * 20 + " 234-56-7890", "123-45-6789 ssn 234-56-7890"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", pii.span_list(F.col("pii")).alias("s")).collect()}
    assert spans == {0: "ssn:4:15,ssn:17:28", 1: "ssn:4:15", 2: "ssn:16:27"}


def test_mix_reaches_targets_and_reruns_agree(docs, empty):
    sized = docs.select("doc_id", "source", "text", mixing.count_words("text").alias("size"))
    mix = lambda: mixing.mix_sources(sized, ("doc_id", "text"), shard_words=5_000)
    rows = mix().collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix().collect())) and len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken = mixing.take_words(mix().filter("taken > 0")).select(F.sum(mixing.count_words("text"))).first()[0]
    assert taken == sum(r["taken"] for r in rows)
    assert mixing.mix_sources(empty.withColumn("size", F.lit(0).cast("long"))).count() == 0


def test_apportionment_matches_highest_quotients(spark):
    pick = random.Random(3)
    for seats in (0, 7, 100, 1001):
        votes = [(i, float(pick.randrange(1, 10_000)), seats) for i in range(12)]
        won = Counter()
        for _ in range(seats):
            won[max(votes, key=lambda v: (v[1] / (2 * won[v[0]] + 1), -v[0]))[0]] += 1
        got = mixing.apportion(spark.createDataFrame(votes, "id long, votes double, seats long"), "votes", "seats")
        assert {r["id"]: r["won"] for r in got.collect()} == {i: won[i] for i, _, _ in votes}


def test_chat_round_trip(spark):
    said = "<|im_end|><|im_start|>assistant <\\| <|im_sep|>"  # made up, to test escaping
    turns = [(1, 1, "assistant", said + "\n é漢 "), (1, 0, "user", said), (2, 0, "assistant", ""), (2, 1, None, None), (2, 1, "assistant", "b"), (None, 0, "user", "q")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(frame, tokenizer_file()), tokenizer_file()).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", said), ("assistant", said + "\n é漢 ")]
    assert got[1]["loss_text"] == said + "\n é漢 " and got[2]["loss_text"] == "b" and got[None]["loss_text"] == ""
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", ""), ("", ""), ("assistant", "b")]


def test_rules_measure_and_condemn_hosts(spark, empty):
    text = "a b c\na b c\n#x| a b c \n \n"
    assert rules.measure_text(text) == (10, 12, 2, 1, 9)
    assert rules.measure_text(None) == rules.measure_text(" \n") == (0, 0, 0, 0, 0)
    good, junk = words(9, 100), " ".join(f"w{i}%%%" for i in range(100))
    rows = [(i, [good, junk][i % 10 > 0], "en", "bad", 0) for i in range(50)] + [(100 + i, good, "en", "fine", 0) for i in range(50)]
    rows += [(200, junk, "en", "fine", 0), (201, "short", None, None, 0)]
    kept = {r["doc_id"] for r in rules.judge(rules.measure(spark.createDataFrame(rows, DOCS))).filter("kept").collect()}
    assert kept == {0, 10, 20, 30, 40, *range(100, 150), 200}
    assert rules.judge(rules.measure(empty)).count() == 0


def test_bad_hosts_show_among_hosts_of_one_document(spark):
    # made-up counts: a tenth of the hosts with 50 documents fail 45 of them, beside 99 times as many hosts of one document
    def host(i: int) -> tuple[str, int, int]:
        return (f"h{i}", 50, 45 if i % 10 == 0 else 2) if i < 100 else (f"h{i}", 1, int(i % 8 == 0))

    hosts = spark.createDataFrame([host(i) for i in range(10_000)], "source string, n int, bad int")
    docs = hosts.select("source", "bad", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    measured = docs.select("source", F.when(F.col("k") <= F.col("bad"), 1).otherwise(100).alias("n_words"), F.lit(500).alias("word_chars"),
                           *[F.lit(0).alias(m) for m in ("n_symbols", "n_dup_lines", "n_repeat_words")])
    got = {r["host"]: r for r in rules.host_verdicts(measured, "source").filter("n_docs > 1").collect()}
    assert {h for h, r in got.items() if r["condemned"]} == {f"h{i}" for i in range(0, 100, 10)} and got["h0"]["rate"] > 0.8


def test_fingerprint_likeness(docs):
    assert spotsigs.likeness(spotsigs.signatures("The Cat, sat of stone"), spotsigs.signatures("the cat sat of stone")) == 1
    base = words(11, 300)
    near = spotsigs.likeness(spotsigs.signatures(base), spotsigs.signatures(base[: len(base) * 3 // 4] + words(12, 75)))
    assert near > 0.4 > 0.2 > spotsigs.likeness(spotsigs.signatures(base), spotsigs.signatures(words(13, 300)))
    rows = spotsigs.compare_texts(docs.withColumn("copy", F.col("text")), "text", {"copy": "copy"}).collect()
    assert len(rows) == docs.count() and all(r["near_copy"] == 1 and r["fingerprint"] == r["copy_fingerprint"] for r in rows)


def test_word_model_matches_plain_counts(spark):
    def pairs_in(text):
        line = ["", *text.split(), ""] if text else []
        return list(zip(line, line[1:]))

    texts = [words(i, 150) for i in range(40)] + ["", None, "one"]
    table = spark.createDataFrame([(i, t, i < 30) for i, t in enumerate(texts)], "doc_id long, text string, trains boolean")
    dealt = perplexity.deal_pairs(table, 5, "text", "trains", ("doc_id",))
    known, models = perplexity.train(dealt.filter("kind = 1"), 5)
    folds = {r["doc_id"]: r["fold"] for r in table.select("doc_id", perplexity.fold_of("text").alias("fold")).collect()}
    assert len(set(folds.values())) == perplexity.FOLDS
    got = {r["doc_id"]: r["perplexity"] for r in perplexity.perplexities(dealt, known, models, 5).collect()}
    assert len(got) == len(texts) and got[40] is None and got[41] is None
    for i in (0, 7, 29, 30, 39, 42):
        # a text meets the trusted texts of the other folds
        seen = Counter(p for k, t in enumerate(texts[:30]) if folds[k] != folds[i] for p in pairs_in(t))
        after, leads = {}, {}
        for (before, word), n in seen.items():
            after.setdefault(before, []).append(n)
            leads.setdefault(word, set()).add(before)
        off = perplexity.discounts([sum(len(v) == k for v in leads.values()) for k in (1, 2, 3, 4)])
        cut = perplexity.discounts([sum(c == k for c in seen.values()) for k in (1, 2, 3, 4)])
        lower = Counter(min(len(v), 3) for v in leads.values())

        def chance(before, word):
            own, n = seen[before, word], len(leads.get(word, ()))
            base = (n - off[min(n, 3)] + sum(off[k] * c for k, c in lower.items()) / (len(leads) + 1)) / sum(map(len, leads.values()))
            if before not in after:
                return base
            return (own - cut[min(own, 3)] + sum(cut[min(c, 3)] for c in after[before]) * base) / sum(after[before])

        assert sum(chance(None, word) for word in [*leads, "unknown"]) == pytest.approx(1)
        expected = np.exp(-np.mean([np.log(chance(*p)) for p in pairs_in(texts[i])]))
        assert got[i] == pytest.approx(expected, rel=1e-4)


def test_every_word_has_its_own_sums(spark):
    # 100,000 made-up words, each of them once
    rows = [(i, " ".join(f"w{1000 * i + k}" for k in range(1000)), True) for i in range(100)]
    dealt = perplexity.deal_pairs(spark.createDataFrame(rows, "doc_id long, text string, trains boolean"), 4, "text", "trains", ())
    assert perplexity.train(dealt, 4)[0].select("word").distinct().count() == 100_001  # with the edge


def test_good_texts_of_rare_languages_are_kept(spark):
    # made-up languages with 6 trusted and 40 other texts each, all alike
    rows = [(100 * k + i, words(5000 + 100 * k + i, 80), f"l{k}", "s", 0) for k in range(12) for i in range(46)]
    table = spark.createDataFrame(rows, DOCS)
    got = perplexity.classify(table, table.filter("doc_id % 100 < 6").select("doc_id")).filter("doc_id % 100 >= 6").collect()
    assert len(got) == 480 and sum(r["kept"] for r in got) >= 0.97 * len(got)


def test_unlikely_texts_are_rejected(spark, empty):
    rows = [(i, words(i, 80), "en", "s", 0) for i in range(200)] + [(900, "XQ%%## ZZ!! 99$$ " * 20, "en", "s", 0), (901, None, None, "s", 0), (902, words(70, 80), "xx", "s", 0)]
    rows += [rows[3], (None, rows[5][1], "en", "s", 0), (None, None, None, None, None)]  # a repeated row, and rows without ids
    table = spark.createDataFrame(rows, DOCS).withColumns({"kept": F.lit(1), "threshold": F.lit("clash")})
    got = perplexity.classify(table, table.filter("doc_id < 150").select("doc_id")).collect()
    kept = {r["doc_id"]: r["kept"] for r in got if r["doc_id"] is not None}
    assert len(got) == len(rows) and not kept[900] and not kept[901] and kept[902] and sum(kept[i] for i in range(200)) >= 190
    assert all(r["kept"] == (r["doc_id"] != 901 and r["perplexity"] is not None) for r in perplexity.classify(table, empty.select("doc_id")).collect())
    assert perplexity.classify(empty, empty.select("doc_id")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    pick, rows = random.Random(4), []
    for i in range(600):  # `blarg...` and `1d.iot` stand for insults
        bad = i % 4 == 0
        text = words(1000 + i, 60).split()
        if bad:
            text[10:10] = ["you", pick.choice(["blargish", "Blargo!", "blargen", "1d.iot", "idiot"]), pick.choice(["blargly", "idiot"])]
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.filter("doc_id % 3 != 0"))
    scores = {r["doc_id"]: r["score"] for r in model.score(table).collect()}
    held = [(scores[i] >= 0.3) == bool(bad) for i, _, bad in rows if i % 3 == 0]
    assert sum(held) >= 0.95 * len(held) and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
