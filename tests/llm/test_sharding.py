import random
import zlib

from corpus_rows import documents, sentence
from tractscope.llm.sharding import SlotMap, edit_map, place_records, shard_documents


def test_equal_bytes_and_gapless_places(spark, tmp_path):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(600)] + [None, "", "é" * 4000, "same", "same"]
    docs = documents(spark, texts, ids=[*range(len(texts) - 1), None])
    rows = place_records(docs, SlotMap(spark, str(tmp_path / "map")), 6).collect()
    assert len(rows) == len(texts)
    loads = {}
    for r in rows:
        text = texts[r["doc_id"] if r["doc_id"] is not None else -1]
        raw = (text or "").encode()
        assert r["size"] == len(raw) + 8 and r["text_crc32"] == zlib.crc32(raw)
        loads.setdefault(r["shard"], []).append(r)
    assert set(loads) == set(range(6))
    for part in loads.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    bytes_ = [sum(r["size"] for r in part) for part in loads.values()]
    assert max(bytes_) - min(bytes_) < 0.02 * sum(bytes_) / 6


def test_new_versions_move_few_slots(spark, tmp_path):
    rng = random.Random(2)
    loads = spark.createDataFrame([(i, rng.randint(50, 150)) for i in range(500)], "slot int, bytes long").cache()
    first = SlotMap(spark, str(tmp_path / "map")).save(edit_map(loads, 5), 1)
    more = {r["slot"]: r["shard"] for r in edit_map(loads, 6, first).collect()}
    fewer = {r["slot"]: r["shard"] for r in edit_map(loads, 4, first).collect()}
    old = {r["slot"]: r["shard"] for r in first.collect()}
    assert len(old) == len(more) == len(fewer) == 500
    size = {r["slot"]: r["bytes"] for r in loads.collect()}
    total = sum(size.values())
    assert sum(size[s] for s in old if old[s] != more[s]) < total / 6 * 1.1
    assert set(fewer.values()) == set(range(4)) and sum(size[s] for s in old if old[s] != fewer[s]) < total / 5 * 1.1


def test_whole_rows_with_shard(spark, tmp_path):
    docs = documents(spark, ["a b", None, "a b"], ids=[1, None, 1])
    out = shard_documents(docs, SlotMap(spark, str(tmp_path / "map")), 2)
    assert out.columns == [*docs.columns, "shard"] and out.count() == 3
    assert shard_documents(docs.limit(0), SlotMap(spark, str(tmp_path / "none")), 2).count() == 0
    assert place_records(docs.limit(0), SlotMap(spark, str(tmp_path / "no")), 2).count() == 0
