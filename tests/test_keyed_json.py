"""Keyed catalogue files: entries survive any split of the file, broken files fail."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from gamelens.sources import keyed_json
from gamelens.sources.keyed_json import EntrySplitter, read_keyed_json

# Made up: names with braces, quotes and backslashes, which JSON escapes or leaves inside strings.
RECORDS = {"1": {"appid": 1, "name": 'a } b { "c" \\'}, "2": {"appid": 2, "name": "好}玩"},
           "3": {}, "4": {"appid": 4, "platforms": {"windows": True}, "tags": []}}


@pytest.mark.parametrize("indent,block", [(None, 7), (None, 16), (2, 16), (2, 60)])
def test_entries_survive_small_splits(spark, tmp_path, indent, block):
    for name, records in (("a.json", RECORDS), ("b.json", {}), ("c.json", {"9": {"appid": 9}})):
        (tmp_path / name).write_text(json.dumps(records, indent=indent, ensure_ascii=False) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        rows = read_keyed_json(spark, f"{tmp_path}/*.json").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.catalog_file, r.entry_key): (r.appid, r.name) for r in rows}
    assert len(rows) == 5
    assert found == {("a.json", k): (v.get("appid"), v.get("name")) for k, v in RECORDS.items()
                     } | {("c.json", "9"): (9, None)}


@pytest.mark.parametrize("text", [
    "", " ", "[]", '{"1": {"appid": 1}', '{"1": {"appid": 1}\n', '{"1": {"appid": 1',
    '{"1": {"appid": 1}} {"2": {}}', '{"1": {"appid": 1} "2": {}}', '{"1": {"name": "cut'])
def test_broken_files_fail(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(Exception, match="not a JSON object|MALFORMED|Malformed"):
        read_keyed_json(spark, f"{tmp_path}/bad.json").collect()


def test_splitter_holds_one_entry():
    text = json.dumps({str(i): {"appid": i, "name": "x" * 100} for i in range(1000)}).encode()
    splitter, most, found = EntrySplitter("made-up.json", len(text)), 0, 0
    for piece in text.split(b"}")[:-1]:
        found += splitter.add(piece) not in (None, b"{}")
        most = max(most, sum(map(len, splitter.held)))
    splitter.end()
    assert found == 1000 and most < 200


@pytest.mark.parametrize("cut", range(1, 60, 7))
def test_blocks_start_where_the_ones_before_end(cut):
    text = json.dumps(RECORDS, ensure_ascii=False).encode()
    pieces = text.split(b"}")
    blocks = [pieces[at:at + cut] for at in range(0, len(pieces), cut)]
    whole = EntrySplitter("made-up.json", len(text))
    for number, block in enumerate(blocks):
        state = whole.read, whole.depth, whole.in_text
        part = EntrySplitter("made-up.json", len(text), *state)
        batch = pa.record_batch([pa.array(["f"] * len(block)), pa.array([number] * len(block)),
                                 pa.array(block)], ["path", "block", "piece"])
        [measured] = keyed_json._measure(iter([batch])).__next__().to_pylist()
        for piece in block:
            whole.add(piece)
            part.add(piece)
        assert (whole.read, whole.depth, whole.in_text) == (part.read, part.depth, part.in_text)
        assert whole.read == state[0] + measured["bytes"]
        if number < len(blocks) - 1:
            assert whole.in_text == (state[2] + measured["quotes"]) % 2
            assert whole.depth == state[1] + measured["inside" if state[2] else "outside"]


def test_one_large_file_is_cut_by_many_tasks(spark, tmp_path):
    records = {str(i): {"appid": i, "name": f"Game {i} " + "{" * (i % 3)} for i in range(5000)}
    (tmp_path / "large.json").write_text(json.dumps(records))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_keyed_json(spark, f"{tmp_path}/large.json")
        pieces = spark.read.option("lineSep", "}").text(f"{tmp_path}/large.json")
        assert pieces.rdd.getNumPartitions() > 8
        assert {(r.entry_key, r.name) for r in rows.collect()} == {
            (key, record["name"]) for key, record in records.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
