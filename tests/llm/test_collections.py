"""Near duplicates, sharding, packing, vector search, language model and segmentation on small made-up rows."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import near_duplicates, nearest_vectors, packing, segmentation, sharding
from furrow.llm.components import connected_components
from furrow.llm.words import BATCH_DOCS

WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def edited(words, places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a b", "A  b", "a b c"]
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.choice([8, 40, 150]))
        texts += [edited(base, set(rng.sample(range(len(base)), k))) for k in (0, 0, 1, 2, 3)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_buckets_settled_by_their_centre_are_not_taken_up_again(spark):
    # Bucket 7 is linked with its centre, 8 through another text, and 9 has a member that is linked with nothing.
    rows = [(7, 2, (1,)), (7, 3, (1,)), (8, 3, (4,)), (9, 2, (1,)), (9, 5, (1,))]
    members = spark.createDataFrame(rows, "bucket long, id long, centre struct<id: long>")
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 4)], "a long, b long")
    left = near_duplicates._undecided(members, links, connected_components(links)).collect()
    assert sorted((r["bucket"], r["id"]) for r in left) == [(9, 2), (9, 5)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {
        **dict.fromkeys(range(1, 41), 0),
        101: 100,
    }


def test_shards_are_even_though_one_source_and_text_dominate(spark):
    rows = [(i, "same text" if i % 3 else f"text {i} " * (i % 17), "en", "big" if i % 3 else f"s{i}") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    shards = {}
    for r in sharding.shard_documents(docs, 6).collect():
        shards.setdefault(r["shard"], []).append((r["slot"], r["size"]))
    sizes = [sum(s for _, s in rows) for rows in shards.values()]
    assert len(sizes) == 6 and max(sizes) < 1.03 * min(sizes)
    assert all(sorted(s for s, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert sharding.shard_documents(docs.limit(0), 6).count() == 0


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_packing_equals_best_fit_one_by_one():
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 90))]
        counts = {n: lengths.count(n) for n in lengths}
        rooms = {}
        for length, first, last, sequence, offset in packing.best_fit_runs(counts, 20):
            for k in range(last - first + 1):
                assert 20 - rooms.get(sequence + k, 20) == offset
                rooms[sequence + k] = rooms.get(sequence + k, 20) - length
        assert sorted(rooms.values()) == plain_best_fit(lengths, 20)


def test_pieces_hold_the_tokens_of_each_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a  b\n\n c", "<|endoftext|> é😀 \x00", "long words here " * 900,
             "a <|endoftext|><|endoftext|>b<|endoftext"]
    rows = packing.pack_documents(documents(spark, texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [t for p in pieces for t in p["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["length"] == 1024 for p in pieces[1:])
        assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in pieces)


def test_pipeline_returns_sequences_with_their_tokens(spark):
    texts = ["one two three " * 900, "a few words", ""]
    rows = corpus_pipeline.apply_packing(spark, documents(spark, texts), "").collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        held = sequences.setdefault(r["sequence_id"], [])
        assert len(held) == r["offset"] and len(r["ids"]) == r["length"]
        held += r["ids"]
    assert all(len(held) <= packing.CAPACITY for held in sequences.values())
    assert sum(held.count(packing.END_TOKEN) for held in sequences.values()) == len(texts)


def test_pieces_come_in_small_batches():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as file:
        encoding = packing.byte_encoding(file.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1300), "text": [f"text {i}" for i in range(1300)]})
    found = list(packing.piece_batches(iter([batch]), encoding, 1024, with_ids=True))
    assert [i for b in found for i in b["doc_id"].to_pylist()] == list(range(1300))
    assert max(b.num_rows for b in found) <= BATCH_DOCS


def test_nearest_vectors_find_most_and_skip_bad_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[1::3] = vectors[1]  # a third of all vectors are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [math.nan] * 16), (5300, [1.0, None] * 8), (5400, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors.search(table, "vec_id", "embedding", 100).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 3000, 100):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(3000), distances)) if i != query][:10]
        rows = sorted(found.pop(query))
        assert [r[2] for r in rows] == pytest.approx([distances[r[1]] for r in rows])
        hits += len({r[1] for r in rows} & set(expected))
    assert not found and hits >= 0.9 * 300
    assert nearest_vectors.search(table.limit(0), "vec_id", "embedding", 100).count() == 0


def test_segmentations_are_the_best_and_decode():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE), "rb") as file:
        pieces = segmentation.Pieces(file.read())

    def every(unit):
        if not unit:
            return [0.0]
        ends = [k for k in range(1, len(unit) + 1) if unit[:k] in pieces.pieces]
        return [pieces.pieces[unit[:k]][1] + s for k in ends for s in every(unit[k:])]

    for unit in ("▁banana", "▁the", "there"):
        expected = sorted(every(unit), reverse=True)[:5]
        assert [s for s, _ in pieces.best_of_unit(unit, 5)] == pytest.approx(expected)
    for text in ("", " a  b\n\nc ", "é😀\x00x", "plain words"):
        for _, ids in pieces.encode(text, 4):
            assert not text or pieces.decode(ids) == text


def test_every_listed_segmentation_has_ids_and_decodes(spark):
    texts = ["plain words here", " a  b\n\nc ", "é😀", None]
    encoded = segmentation.encode_documents(documents(spark, texts))
    for row in segmentation.decode_documents(encoded).collect():
        text = texts[row["doc_id"]] or ""
        assert row["text"] == text and row["n_best_ids"][0] == row["ids"]
        assert len(row["n_best_ids"]) == len(row["scores"]) == len({tuple(ids) for ids in row["n_best_ids"]})
        assert len(row["scores"]) == segmentation.N_BEST or row["doc_id"] >= 2
    others = encoded.select("doc_id", F.explode("n_best_ids").alias("other"))
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in segmentation.decode_documents(others, ids="other").collect())


def test_texts_of_one_partition_are_segmented_by_several_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1b")
    try:
        docs = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("row"), "id").alias("text"))
        encoded = segmentation.encode_documents(docs).select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r["doc_id"] for r in encoded) == list(range(400))
    assert len({r["task"] for r in encoded}) > 1
