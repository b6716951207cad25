"""Operators that compare documents or write files. All texts here are made up for the tests."""

import gc
import itertools
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hitparade.llm import decontamination, jobs, near_duplicates, packing, tokens

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def words():
    rng = np.random.default_rng(1)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(5000)]


@pytest.mark.parametrize("few_chunks", [1, 4])
def test_groups_equal_brute_force(spark, words, monkeypatch, few_chunks):
    monkeypatch.setattr(near_duplicates, "CHUNK", 20)
    monkeypatch.setattr(near_duplicates, "FEW_CHUNKS", few_chunks)
    rng, rows = np.random.default_rng(6), []
    for group in range(12):
        base = list(rng.choice(words, 60))
        for _ in range(10 if group else 60):
            copy = list(base)
            for k in rng.integers(0, 60, rng.integers(0, 4)):
                copy[k] = str(rng.choice(words))
            rows.append((1000 - len(rows), " ".join(copy)))
    rows += [(1, rows[0][1].upper()), (2, "few words"), (3, "Few  words\n"), (4, ""), (5, " "), (6, None), (None, rows[0][1]), (7, "few other")]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {k: shingles(t) for k, t in rows if k is not None}
    part = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = {k: low if p == high else p for k, p in part.items()}
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    got = near_duplicates.group_near_duplicates(docs, jobs.new_folder(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        k: (len(sets[k]), part[k], part[k] == k) for k in sets
    }
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_documents_on_one_template_are_not_all_compared(spark, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 20)
    seats, compare = [], near_duplicates._links_between
    monkeypatch.setattr(near_duplicates, "_links_between", lambda rows: seats.append(rows.count()) or compare(rows))
    rng = np.random.default_rng(8)
    template = list(rng.choice(words, 160))
    rows = [(k, " ".join([*template, *rng.choice(words, 40 + k % 7)])) for k in range(300)]
    rows += [(1000 + k, rows[k][1] + " " + " ".join(rng.choice(words, 12))) for k in range(0, 300, 50)]
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates.group_near_duplicates(docs, jobs.new_folder(spark, "test")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 1000 for k, _ in rows}
    assert seats[0] < 2 * len(rows)


def test_grouping_an_empty_table(spark):
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], DOCS), jobs.new_folder(spark, "test")).count() == 0


def test_questions_with_other_values_are_found(spark):
    question = "A farmer named Alice has 12 cows and sells 5 cows to a dealer, so how many of the 12 cows are left with Alice today?"
    changed = question.replace("12", "31").replace("5", "9").replace("Alice", "Berta")
    mixed = question.replace("12 cows are", "14 cows are")
    rows = [(1, "Before. " + question + " After."), (2, changed), (3, mixed), (4, "Nothing of the kind is said in this text at all."), (5, None), (6, "")]
    items = spark.createDataFrame([(7, question), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_contamination(spark.createDataFrame(rows, DOCS), items)
    assert {(r.doc_id, r.item_id, r.exact) for r in found.collect()} == {(1, 7, True), (2, 7, False)}


def test_a_repeated_phrase_of_a_question_counts_once(spark):
    question = "please work out how many red apples remain when all the hungry children have taken one each and then come back for another small piece"
    phrase = " ".join(question.split()[:9])
    docs = spark.createDataFrame([(1, " ".join([phrase] * 5)), (2, question)], DOCS)
    found = decontamination.find_contamination(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert [(r.doc_id, r.share) for r in found.collect()] == [(2, 1.0)]


def test_short_questions_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "If 3x + 7 = 22, what is x?"), (3, None), (4, "?")]
    rows = [(1, "Quiz: what is the capital of France? Paris."), (2, items[1][1]), (3, "What is the capital of Spain?"), (4, None), (5, "")]
    found = decontamination.find_contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0, True), (2, 2, 1.0, True)]


ODD_TEXTS = ["Plain text, with a comma.", None, "", "Don't <|endoftext|> stop it　now", "é é ß ΑΣ 12,5 x\x0by", "naïve—dash 'll 's", "one " * 300]


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_VOCABULARY))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, encoded):
    docs = spark.createDataFrame([(10 - k, t, "x") for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, part string")
    path = jobs.new_folder(spark, "test")
    tokens.write_token_files(docs, path, tokens.share_vocabulary(spark), end_id=2, files=3)
    got = tokens.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "tokens", tokens.ids_crc32("tokens").alias("crc"))
    start, expected = 0, []
    for k in reversed(range(len(ODD_TEXTS))):
        ids = encoded[k] + [2]
        expected.append((10 - k, start, len(ids), ids, _crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == expected


def test_sequences_hold_every_id_once(spark, encoded):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)
    path = jobs.new_folder(spark, "test")
    packing.write_sequences(docs, path, tokens.share_vocabulary(spark), end_id=1, longest=64)
    rows = packing.read_sequences(spark, path).orderBy("doc_id", "start").collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    for k, ids in enumerate(encoded):
        own = [r for r in rows if r.doc_id == k]
        assert [i for r in own for i in np.frombuffer(r.tokens, "<u4")] == ids + [1]
        assert all(len(r.tokens) == 4 * r.length and r.length in (1, 2, 4, 8, 16, 32, 64) and r.doc_tokens == len(ids) + 1 for r in own)


def test_tasks_without_the_vocabulary_free_the_encoder(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('word ', id) AS text").repartition(4)
    packing.write_sequences(docs, jobs.new_folder(spark, "test-sequences"), tokens.share_vocabulary(spark), end_id=1)

    def count_encoders(batches):
        held = sum(isinstance(x, tokens.WordEncoder) for x in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([held] * batch.num_rows, pa.int64())], ["held"])

    assert {r.held for r in spark.range(0, 40, 1, 8).mapInArrow(count_encoders, "held long").collect()} == {0}


def test_pipeline_stages_handle_odd_documents(spark, tmp_path, words):
    import corpus_pipeline

    columns = "doc_id long, text string, lang string, source string, n_chars long, score double"
    text = " ".join(words[:80])
    rows = [(1, text, "en", "a", 1, 0.5), (2, text, None, None, None, None), (3, None, "en", "a", 0, 0.5), (4, "", "en", "a", 0, 0.5), (5, " ".join(words[100:3000]), "en", "a", 1, 0.5)]
    spark.createDataFrame([(1, 1, 0), (9, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, some in enumerate((rows, [])):
        docs = spark.createDataFrame(some, columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, str(tmp_path))
            assert out.columns == docs.columns
            path = f"{tmp_path}/{number}-{uuid.uuid4().hex}"
            out.write.parquet(path)
            docs = spark.read.parquet(path)
        assert sorted(r.doc_id for r in docs.collect()) == ([1, 3, 4, 5] if some else [])
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == (4 if some else 0)
