"""Each operator on small tables made up for the tests, with nulls, empty and long texts, repeated rows and clashing columns."""

import math
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm import decontamination, language_id, language_model, quality_rules, secret_scan, simhash, token_counts, toxicity, warc

ENGLISH, GERMAN = "the cat that thinks with the other things this week", "der hund und die katze schlafen nicht auf dem dach"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, matches string, fp long"


def documents(spark, rows):
    """Documents with columns named like those that operators add."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "r", "m", 1) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    choose = random.Random(1)
    rows = [(i, " ".join(choose.choices((ENGLISH, GERMAN)[i % 2].split(), k=40)), ("en", "de")[i % 2]) for i in range(60)]
    rows += [(60, None, "en"), (61, "", None), (62, "12 !! 34", "de"), (None, rows[0][1], None), rows[3], rows[3], (63, "word " * 30_000, "en")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, [])


def test_language(odd, nothing):
    identifier = language_id.LanguageIdentifier(language_id.learn_profiles(odd))
    found = odd.filter("doc_id < 63").select("doc_id", identifier.column(F.col("text")).alias("f")).collect()
    for r in found:
        assert r["f"]["language"] == ("und" if r["doc_id"] > 59 else ("en", "de")[r["doc_id"] % 2])
        assert 0 <= r["f"]["score"] <= 1
    unlearned = language_id.LanguageIdentifier(language_id.learn_profiles(nothing))
    assert {r["f"]["language"] for r in odd.select(unlearned.column(F.col("text")).alias("f")).collect()} == {"und"}


def test_profiles_are_cut_before_languages_come_together(odd):
    assert "WindowGroupLimit" in language_id.learn_profiles(odd)._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(odd, nothing):
    found = simhash.near_duplicates(odd).collect()
    prints = {}
    for r in found:
        prints.setdefault(r["fingerprint"] % 2**64, set()).add(r["doc_id"])
    component = {f: {f} for f in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and component[a] is not component[b]:
                component[a] |= component[b]
                component.update(dict.fromkeys(component[a], component[a]))
    for r in found:
        ids = {i for f in component[r["fingerprint"] % 2**64] for i in prints[f] if i is not None}
        assert r["component_id"] == min(ids)
    assert len(found) == odd.count() and simhash.near_duplicates(nothing).count() == 0


def test_passages_from_several_blocks(spark, odd, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 1)
    items = spark.createDataFrame([(1, ENGLISH), (2, ENGLISH), (2, "dem dach"), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, [(1, f"x {ENGLISH} y", "en"), (2, None, None), (3, "auf dem dach", "de")])
    found = {r["doc_id"]: r["matches"] for r in decontamination.find_passages(docs.drop("matches"), items).collect()}
    assert (found[1]["items"], len(found[1]["words"]), found[1]["n_words"]) == (["1", "2"], 10, 12)
    assert (found[2]["items"], found[2]["n_words"]) == ([], 0)
    assert (found[3]["items"], found[3]["words"]) == (["2"], [1, 2])


def test_passages_when_the_last_text_fills_a_shard(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 20)
    items = spark.createDataFrame([(1, ENGLISH)], "item_id long, text string")
    docs = documents(spark, [(1, "short", "en"), (2, f"x {ENGLISH}", "en")]).drop("matches").coalesce(1)
    found = {r["doc_id"]: r["matches"]["items"] for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: [], 2: ["1"]}


def test_language_model_against_plain_counts(spark, odd, nothing):
    docs = odd.withColumn("held", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    rows = docs.select("doc_id", "text", "held").collect()
    counts = Counter(w for r in rows if not r["held"] for w in [*(r["text"] or "").lower().split(), None])
    total = sum(counts.values())
    scores = language_model.score_texts(docs, "doc_id", "text", F.col("held")).collect()
    assert len(scores) == len(rows)

    def key(r):
        return r[0] is None, r[0] or 0

    for r, s in zip(sorted(rows, key=key), sorted(scores, key=key)):
        words = [*(r["text"] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (s["n_tokens"], s["n_known"], s["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert s["base_score"] == pytest.approx(base) and s["score"] <= 0
    assert language_model.score_texts(nothing, "doc_id", "text", F.lit(False)).count() == 0


def test_language_model_on_a_table_loaded_twice(spark):
    docs = documents(spark, [(1, ENGLISH, "en"), (2, GERMAN, "de")])
    scores = language_model.score_texts(docs.union(docs), "doc_id", "text", F.col("doc_id") == 2).collect()
    assert Counter((r["doc_id"], r["n_tokens"]) for r in scores) == {(1, 11): 2, (2, 11): 2}


def test_toxicity_on_held_out_rows(spark, nothing):
    choose = random.Random(2)
    rows = []
    for i in range(600):
        words = choose.choices(ENGLISH.split(), k=30)
        if i % 3 == 0:  # made-up insults that share their beginning
            words[choose.randrange(30)] = "grumblo" + choose.choice(["x", "fax", "nit", "zo"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    labelled = spark.createDataFrame([*rows, (600, None, 1), (601, "", 0), (602, "cat", None)], "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(labelled.filter("doc_id < 400 or doc_id >= 600"))
    scored = labelled.filter("doc_id >= 400").select("toxic", "text", model.score(F.col("text")).alias("p")).collect()
    assert all((r["p"] >= 0.7) == bool(r["toxic"]) for r in scored if r["text"] and r["toxic"] is not None)
    assert all(0 <= r["p"] < 0.7 for r in scored if not r["text"])
    untrained = toxicity.ToxicityModel(nothing.withColumn("toxic", F.lit(1)))
    assert labelled.select(untrained.score(F.col("text")).alias("p")).filter("p >= 0.7").count() == 0


def test_labels_without_a_pattern_give_no_confident_scores(spark):
    choose = random.Random(8)
    texts = [" ".join("".join(choose.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(400)]
    labelled = spark.createDataFrame([(t, int(choose.random() < 0.4)) for t in texts], "text string, toxic int")
    model = toxicity.ToxicityModel(labelled)
    assert labelled.select("text").withColumn("text", F.reverse("text")).filter(model.score(F.col("text")) >= 0.7).count() <= 4


def test_text_statistics_by_brute_force(spark, odd):
    choose = random.Random(6)
    texts = ["".join(choose.choices(["a", "b ", " ", "\n", "\t", "#", "c d e f g ", "a\n"], k=choose.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    for r in quality_rules.text_statistics(docs).collect():
        text = ([*texts, None][r["doc_id"]]) or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_learned_rules_separate_made_up_labels(spark):
    rows = [(i, "word " * 20 + ("# " * (i % 7) if i % 2 else ""), int(not (i % 2 and i % 7 > 2))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = quality_rules.text_statistics(docs, keep=("doc_id", "quality"))
    rules = quality_rules.learn_rules(stats)
    judged = stats.select("quality", (quality_rules.decide(rules) == 0).cast("int").alias("good"))
    assert judged.filter("quality = good").count() >= 0.98 * len(rows)
    assert quality_rules.learn_rules(stats.filter("quality = 1")) == []


def test_token_totals_follow_signed_changes(spark, tmp_path):
    totals = token_counts.TokenTotals(spark, str(tmp_path / uuid.uuid4().hex))
    assert totals.totals().count() == 0
    rows = spark.createDataFrame([("a", "en", 5, 7), ("a", "en", 3, 3), (None, None, 2, 1)], "source string, lang string, old long, new long")
    inserted = token_counts.changes(rows, "v1", after=F.col("old"))
    assert totals.commit("first", inserted) and not totals.commit("first", inserted)
    totals.commit("revised", token_counts.changes(rows, "v1", F.col("old"), F.col("new")))
    totals.commit("deleted", token_counts.changes(rows.filter("new = 3"), "v1", before=F.col("new")))
    totals.commit("nothing", inserted.limit(0))
    assert {(r["source"], r["documents"], r["tokens"]) for r in totals.totals().collect()} == {("a", 1, 7), (None, 1, 1)}


def test_derived_records_refer_to_their_response(spark):
    row = ("<urn:uuid:1>", "http://a.example/", "2020-01-01T00:00:00Z", "HTTP/1.1 200 OK", bytearray(b"<p>Hi"), 1)
    schema = "record_id string, target_uri string, date string, http_header string, payload binary, type long"
    found = warc.derive_records(spark.createDataFrame([row, row, (None,) * 6], schema)).collect()
    assert Counter((r["type"], r["refers_to"]) for r in found) == {
        ("metadata", "<urn:uuid:1>"): 2, ("conversion", "<urn:uuid:1>"): 2, ("metadata", None): 1, ("conversion", None): 1,
    }
    assert all(warc.record_bytes(r.asDict()) for r in found)


def test_pipeline_stages(spark, odd, nothing, tmp_path):
    spark.createDataFrame([(1, "der hund und die katze")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for start in (odd, nothing):
        docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == odd.columns
            docs = corpus_pipeline.settle(docs, "test")
        encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
        assert all(r["round_trip"] for r in encoded) and bool(encoded) == (start is odd)
        assert len({r["doc_id"] for r in encoded}) == len(encoded)


def test_texts_with_letters_are_kept_when_no_language_is_known(spark):
    docs = documents(spark, [(1, ENGLISH, None), (2, "12 ñ", None), (3, "12 !!", None), (4, None, None), (5, "", None)])
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_different_texts_with_null_or_equal_ids_are_all_kept(spark):
    texts = [ENGLISH, GERMAN, "one two three four five six", "seven eight nine ten eleven twelve"]
    docs = documents(spark, [(i, t, "en") for i, t in zip([None, None, 7, 7], texts)] + [(8, texts[2], "en"), (None, texts[0], "en")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(zip([0, 0, 7, 7], texts))


def test_secret_findings_of_null_text(spark):
    docs = spark.createDataFrame([(1, None), (2, "token = abcdefghijkl")], "doc_id long, text string")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("f")).collect()
    assert {r["doc_id"]: len(r["f"]) for r in found} == {1: 0, 2: 1}
