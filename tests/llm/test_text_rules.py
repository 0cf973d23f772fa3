"""Line dedup, mixing, page rules, language and quality over small made-up documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamelens.llm import language, line_dedup, mixing, page_rules, quality


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").lower()


def test_shared_lines_go_from_every_document(spark, odd, odd_rows, empty):
    runs = line_dedup.LineRuns(spark, min_documents=3, fanout=2)
    halves = [odd.where("doc_id <= 2"), odd.where("doc_id > 2 or doc_id is null"), empty]
    for batch in halves:
        runs.add(*line_dedup.count_lines(batch))
    count = Counter(k for r in odd_rows for k in {_key(x) for x in (r[1] or "").split("\n")})
    expected = []
    for row in odd_rows:
        lines = (row[1] or "").split("\n")
        kept = [x for x in lines if not _key(x) or count[_key(x)] < 3]
        expected.append((row[0], "\n".join(kept) if row[1] is not None else None, len(lines),
                         len(lines) - len(kept)))
    found = line_dedup.drop_frequent_lines(odd, runs)
    rows = [(r.doc_id, r.text, r["__lines"], r["__dropped"]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert any(r[3] for r in expected)
    assert line_dedup.drop_frequent_lines(empty, line_dedup.LineRuns(spark, 3)).count() == 0


def test_batches_count_the_rows_given(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    given = documents.where("doc_id % 3 = 0").select(F.concat(F.lit("new "), "text").alias("text"))
    found = Counter()
    for counts in line_dedup.count_lines(given, 4):
        rows = counts.collect()
        assert rows and len(rows) == len({(r.h1, r.h2) for r in rows})
        for r in rows:
            found[r.h1, r.h2] += r.documents
    lines = Counter(k for r in given.collect() for k in {_key(x) for x in r.text.split("\n")} if k)
    assert sorted(found.values()) == sorted(lines.values())


def test_targets_fill_up_by_weight(spark):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 0}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in
             mixing.targets(frame, mixing.cycling_weight()).collect()}
    # b and d are full at 30 and 0; the rest of 1410 words is shared 1 to 3 by a and c, and c
    # stops at 1200 only above its share of 1035.
    assert found == pytest.approx({"a": 345, "b": 30, "c": 1035, "d": 0})


def test_mix_comes_near_each_target(spark, odd, empty):
    rows = [(i, "w " * (1 + i * 37 % 90), None, "abc"[i % 3] if i % 17 else None, 0)
            for i in range(600)]
    mixed = mixing.mix(spark.createDataFrame(rows, odd.schema))
    taken = mixed.groupBy("source").agg(
        F.sum(F.col("__size") * F.size("__times")).alias("taken"),
        F.first("__target").alias("target"), F.max(F.size("__times")).alias("most")).collect()
    assert len(taken) == 4
    assert all(abs(r.taken - r.target) <= 10 and r.most <= 3 for r in taken)
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.stream(mixing.mix(empty)).count() == 0


def test_a_very_long_document_does_not_end_its_source(spark, odd):
    # Made up: four sources are to give 36,000 words each, of 2,000 short documents and a long one.
    rows = [(-1, "w " * 120_000, None, "x", 0)]
    for y in range(4):
        rows += [(i, "w " * 20, None, f"y{y}", 0) for i in range(y * 10_000, y * 10_000 + 2000)]
        rows += [(y * 10_000 + 5000, "w " * 30_000, None, f"y{y}", 0)]
        rows += [(y * 10_000 + 6000, "w " * 7, None, f"y{y}", 0)] * 3
    weight = F.when(F.col("source") == "x", 64.0).otherwise(9.0)
    mixed = mixing.mix(spark.createDataFrame(rows, odd.schema), weight).where("source <> 'x'")
    size, last = F.col("__size"), F.element_at("__times", -1)
    found = mixed.where("size(__times) > 0").groupBy("source").agg(
        (F.first("__target") - F.sum(size * F.size("__times"))).alias("gap"),
        F.sum(F.when((size < 30_000) & (last > 0.99), size).otherwise(0)).alias("late")).collect()
    assert len(found) == 4
    assert all(0 <= r.gap < 20 for r in found)
    # The words are spread over training, not heaped up at its end.
    assert all(r.late < 2000 for r in found)


def test_crowded_slices_are_cut_without_changing_the_choice(spark, odd, monkeypatch):
    rows = [(i, "w " * (1 + i * i % 97), None, "ab"[i % 3 == 0], 0) for i in range(3000)]
    documents = spark.createDataFrame(rows, odd.schema)
    read = []
    for most in (100_000, 5, 1):
        monkeypatch.setattr(mixing, "_MOST", most)
        read.append({r.doc_id: len(r["__times"]) for r in mixing.mix(documents).collect()})
    assert read[0] == read[1] == read[2]
    assert len(set(read[0].values())) > 1


def test_sources_without_words_are_not_read(spark, odd):
    rows = [(1, "a b c", None, "x", 0), (2, "", None, "y", 0), (3, None, None, "y", 0),
            (4, " ", None, None, 0), (5, "d " * 40, None, "x", 0)]
    frame = spark.createDataFrame(rows, odd.schema)
    times = {r.doc_id: len(r["__times"]) for r in mixing.mix(frame).collect()}
    assert times == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    assert mixing.stream(mixing.mix(frame.where("source = 'y'"))).count() == 0


def test_readings_follow_the_weight_schedule(spark):
    shares = spark.range(1, 100).select((F.col("id") / 100).alias("share"))
    due = mixing.due_time(F.col("share"), F.lit(1.5), F.lit(0.5))
    for r in shares.select("share", due.alias("t")).collect():
        assert 1.5 * r.t - r.t ** 2 / 2 == pytest.approx(r.share)


def test_long_texts_are_profiled_in_stretches(monkeypatch):
    text = "ab, c  dé!! abc" * 20 + "x"
    whole = [a.tolist() for a in language.grams_of(text)]
    for stretch in (1, 2, 7):
        monkeypatch.setattr(language, "STRETCH", stretch)
        assert [a.tolist() for a in language.grams_of(text)] == whole


def test_long_labelled_texts_make_the_sample_smaller(spark):
    # Made up: good texts differ from bad ones by their words.
    rows = [(i, ("good day " if i % 2 else "bad night ") + "xyz" * (i % 5), i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert quality.fit(labelled, max_grams=0) is None
    assert quality.fit(labelled, max_grams=600) is not None


def test_pages_of_repeated_lines_are_rejected(spark, odd, empty):
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(30)]
    menu = " ".join(f"menu{j}" for j in range(60))
    rows = [(i, "host", f"{menu}\n{own[i] if i % 2 else i}") for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = {r.doc_id: r for r in page_rules.judge(frame).collect()}
    assert not any(r.base_failed for r in found.values())
    assert all(found[i].kept == bool(i % 2) for i in range(30))
    assert all(found[i].text == (own[i] if i % 2 else str(i)) for i in range(30))
    judged = page_rules.judge(odd.withColumnRenamed("source", "host"))
    assert judged.count() == odd.count()
    assert judged.where("kept").count() == 0
    assert page_rules.judge(empty.withColumnRenamed("source", "host")).count() == 0


def test_copies_of_a_page_count_as_documents(spark):
    notice, rare = (" ".join(f"{w}{j}" for j in range(60)) for w in ("notice", "rare"))
    rows = [(i, "host", notice) for i in range(30)] + [(99, "host", rare)] * 30
    frame = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = {(r.doc_id, r.kept) for r in page_rules.judge(frame).collect()}
    assert found == {(i, False) for i in range(30)} | {(99, True)}


def test_repeated_words_counts_each_word_once():
    assert page_rules.repeated_words("a b c a b c".split()) == 6
    assert page_rules.repeated_words("a b c x a b c".split()) == 6
    assert page_rules.repeated_words("a a a a".split()) == 4
    assert page_rules.repeated_words("a b".split()) == 0


def test_language_of_held_out_documents(spark, small, odd, empty):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    known = language.profiles(documents.where("doc_id % 4 <> 0"))
    found = documents.where("doc_id % 4 = 0").select(
        "lang", language.identify(F.col("text"), known).alias("found"))
    right = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert right > 0.95
    none = odd.where("doc_id in (2, 3, 4)").select(language.identify(F.col("text"), known)["lang"])
    assert {r[0] for r in none.collect()} == {language.UNKNOWN}
    assert language.profiles(empty) == {}
    assert odd.select(language.identify(F.col("text"), {})["lang"]).distinct().count() == 1


def test_quality_of_held_out_documents(spark, data_root, odd, empty):
    folder = f"{data_root}/sf0.01"
    labelled = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select(
        "doc_id", "text", "quality")
    model = quality.fit(labelled.where("doc_id % 4 <> 0"))
    right = (quality.quality_score(F.col("text"), model) >= 0.5) == (F.col("quality") > 0)
    held_out = labelled.where("doc_id % 4 = 0")
    assert held_out.select(F.avg(right.cast("int"))).first()[0] > 0.9
    scores = odd.select(quality.quality_score(F.col("text"), model)).collect()
    assert len(scores) == odd.count() and all(0 <= r[0] <= 1 for r in scores)
    assert quality.fit(empty.withColumn("quality", F.lit(1))) is None


def test_a_repeated_id_does_not_fill_the_sample(spark):
    rows = [(0, "same text again", 1)] * 500 + [
        (i, "good words here" if i % 2 else "bad ## stuff", i % 2) for i in range(1, 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(frame, max_rows=40)
    scores = spark.createDataFrame([("good words here",), ("bad ## stuff",)], "text string").select(
        quality.quality_score(F.col("text"), model)).collect()
    assert scores[0][0] > 0.5 > scores[1][0]
