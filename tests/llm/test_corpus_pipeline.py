"""The stages of the corpus pipeline one by one, each on what the one before kept."""

import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agora.llm import packing, simhash

# Made up for the test: documents with known faults, added to those of the snapshot.
KEY = "AKIA" + "Q7" * 8
PASSAGE = " ".join(f"clause{chr(97 + i)} holds" for i in range(26))
PLANTED = {
    9_000_001: f"Notes on the harbour walls.\nOur key is {KEY} for now.",
    9_000_002: PASSAGE,
    9_000_003: PASSAGE,
    9_000_004: "",
    9_000_005: None,
    **{9_000_010 + i: f"Story {w} begins with {w} and a {w} lamp.\nReturn to the planted index page"
       for i, w in enumerate(["amber", "birch", "cedar", "dune"])},
}


@pytest.fixture(scope="module")
def stages(spark, sf001, tmp_path_factory):
    """Input and output rows of every stage, by its name."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    planted = spark.createDataFrame([*PLANTED.items()], "doc_id bigint, text string")
    docs = docs.unionByName(planted, allowMissingColumns=True)
    folder, out = tmp_path_factory.mktemp("stages"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(folder / name.replace(" ", "-"))
        stage(spark, docs, sf001).write.parquet(path)
        result = spark.read.parquet(path)
        if name != "packing":
            assert result.columns == docs.columns
        out[name] = docs, result
        docs = result
    return out


def texts(df):
    return {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    folder = f"{data_dir}/sf0.1"  # a thousand documents hold too few insults to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    stays = kept.select("doc_id", F.lit(1).alias("stays"))
    found = {r.toxic: r for r in labels.where("toxic is not null").join(stays, "doc_id", "left")
             .groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.count("stays").alias("stay")).collect()}
    assert found[1].stay <= 0.1 * found[1].n
    assert found[0].stay >= 0.99 * found[0].n


def test_first_stage_leaves_rows_as_they_are(stages):
    before, after = map(texts, stages["toxicity"])
    assert after.keys() >= PLANTED.keys()
    assert all(before[d] == t for d, t in after.items())


def test_recurring_lines_go_but_for_the_first_and_documents_stay(stages):
    before, after = map(texts, stages["line dedup"])
    assert before.keys() == after.keys()
    assert after[9_000_010] == before[9_000_010]
    for i in range(1, 4):
        assert after[9_000_010 + i] == before[9_000_010 + i].split("\n")[0]
    for doc_id, text in after.items():
        left = iter((before[doc_id] or "").split("\n"))
        assert not text or all(line in left for line in text.split("\n"))


def test_one_document_of_each_group_stays(stages):
    before, after = stages["near-duplicate dedup"]
    members = defaultdict(set)
    for row in simhash.groups(before, shingle=4, radius=4).collect():
        members[row.component_id].add(row.doc_id)
    kept = texts(after).keys()
    assert all(len(group & kept) == 1 for group in members.values())
    assert len(kept & {9_000_002, 9_000_003}) == 1


def test_credentials_are_covered_and_other_text_stays(stages):
    before, after = map(texts, stages["secret scan"])
    assert before.keys() == after.keys()
    assert KEY not in after[9_000_001] and after[9_000_001].startswith("Notes on the harbour walls.")
    assert not any(re.search("AKIA[A-Z0-9]{14,}", t or "") for t in after.values())
    assert sum(before[d] == after[d] for d in before) > 0.5 * len(before)


def test_every_token_lies_in_one_piece(stages):
    before, pieces = stages["packing"]
    tokens = packing.word_tokens()
    rows = defaultdict(list)
    for p in pieces.orderBy("doc_id", "start").collect():
        rows[p.doc_id].append(p)
    for doc_id, text in texts(before).items():
        ids = tokens.encode(text or "") + (1).to_bytes(4, "little")
        at = 0
        for p in rows.pop(doc_id):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids)
    assert not rows
    fills = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"),
                                              F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fills.where("n != end or n > 2048").count() == 0
