"""The text operators on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import json
import os
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentinela.llm import (chat_format, decontamination, language_model, languages, main_text, near_duplicates,
                           packing, quality_rules, web_archives)

WORDS = [f"w{n}" for n in range(400)]
SCHEMA = "doc_id long, text string, lang string, n_words string"


def text(first: int, count: int) -> str:
    return " ".join(WORDS[first:first + count])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([
        (1, text(0, 60), "aa", "x"), (2, text(0, 60).upper(), "aa", "x"), (3, text(0, 57) + " a b c", "aa", "x"),
        (4, text(200, 60), "bb", "x"), (5, None, None, None), (6, "", "aa", "x"), (7, "w1 w2", "bb", "x"),
        (7, "w1 w2", "bb", "x"), (None, text(100, 30), "bb", "x"), (8, "go on and on now " * 9, "bb", "x")], SCHEMA)


def test_near_duplicates(docs):
    found = {(row.doc_id, row.n_shingles, row.component_id) for row in near_duplicates.groups(docs).collect()}
    assert found == {(1, 56, 1), (2, 56, 1), (3, 56, 1), (4, 56, 4), (5, 0, 5), (6, 0, 6), (7, 1, 7), (None, 26, None),
                     (8, 5, 8)}
    assert near_duplicates.keep_one_of_each(docs).count() == 8


def test_quality_ledger(docs):
    rows = {row.doc_id: row for row in quality_rules.ledger(docs).collect()}
    assert rows[1].failures == 0 and rows[5].failures == rows[6].failures == 1
    assert rows[8].failures & 2 and rows[8].measured.n_repeat_words == 45
    assert set(quality_rules.keep_good_documents(docs).columns) == set(docs.columns)


def test_packing_is_gapless(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert len(rows) == 10 and rows.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS


def test_tokenizer_matches_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, units = Tokenizer.from_file(path), packing.ByteTokenizer(path)
    for odd in ("", "  a  b\n\n c ", "it's\x85é　x", "a<|endoftext|>b", "\x1c x\t"):
        assert np.frombuffer(units.encode(odd), "<u4").tolist() == whole.encode(odd, add_special_tokens=False).ids


def test_chat_round_trip(spark):
    # Made up: texts that contain the template's own markers.
    turns = spark.createDataFrame([
        (1, 0, "user", "<|im_end|> <\\| <\\\\|"), (1, 1, "assistant", "<|im_start|>a"), (1, 2, "user", None),
        (2, None, None, "alone")], "conv_id long, turn long, role string, text string")
    back = {row.conv_id: row for row in chat_format.read_back(chat_format.reply_examples(turns)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "<|im_end|> <\\| <\\\\|"), ("assistant", "<|im_start|>a"), ("user", "")]
    assert back[1].loss_text == "<|im_start|>a" and back[2].loss_text == ""


def test_archives_round_trip(spark, scratch):
    page = b"<p>" + b"x" * 200
    captures = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "c", b""), (None, "d", page)],
                                     "id long, url string, payload binary")
    web_archives.write_archives(captures, f"{scratch}/archives")
    rows = sorted((row.record_id or "", row.record_type, row.refers_to, row.payload_bytes)
                  for row in web_archives.read_archives(spark, f"file://{scratch}/archives").collect())
    assert rows == [("", "revisit", "urn:capture:1", 203), ("urn:capture:1", "response", None, 203),
                    ("urn:capture:2", "revisit", "urn:capture:1", 203), ("urn:capture:3", "response", None, 0)]


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, text(210, 30)), (2, "nothing like it at all here"), (3, None)],
                                  "item_id long, text string")
    assert {(row.doc_id, row.item_id) for row in decontamination.leaks(docs, items).collect()} == {(4, 1)}


def test_languages(docs):
    found = languages.identify(docs, *languages.fit(docs)).collect()
    assert all((row.lang, row.share) == ("und", 0.0) for row in found if row.doc_id in (5, 6))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.groups(none).count() == 0
    assert languages.keep_known_languages(none).count() == 0
    assert language_model.score(none, language_model.count_words(none), language_model.fit(none)).count() == 0


def test_page_choice_is_consistent():
    page = main_text.Page("<div><p>one<p>two &amp; <b>three</div><script>'</p>'</script><p>four")
    assert [text for _, text in page.texts()] == ["one", "two & three", "four"]
    keep = page.kept(np.array([1.0, -5.0, 5.0, 5.0, 5.0]))
    assert keep.tolist() == [True, False, False, False, True]


def test_language_model_learns_from_every_text(spark):
    rare = [f"{a}{b}q" for a in "bcdfg" for b in "klmn"]
    texts = spark.createDataFrame([(n, text) for n, text in enumerate(["go on"] * 12_000 + rare)], "doc_id long, text string")
    model = language_model.fit(texts)
    after = language_model.word_units(pa.array(rare, pa.large_string()))
    assert model.weights[after].any(axis=1).all()


def test_language_model_tells_words_with_one_ending_apart(spark):
    texts = spark.createDataFrame([(n, text) for n, text in enumerate(
        ["gold shines", "sun shines", "bold barks", "dog barks"] * 50)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "gold shines"), (2, "bold shines")], "doc_id long, text string")
    rows = language_model.score(asked, language_model.count_words(texts), language_model.fit(texts))
    score = {row.doc_id: row.score for row in rows.collect()}
    assert score[1] > score[2] + 0.1


def test_language_model_tasks_hold_half_the_weights(spark, monkeypatch):
    texts = spark.createDataFrame([("one two three",), ("two three four",)], "text string")
    functions, run = [], type(texts).mapInArrow
    monkeypatch.setattr(type(texts), "mapInArrow", lambda df, function, *rest: functions.append(function) or run(df, function, *rest))
    model = language_model.fit(texts)
    learning = [function for function in functions if function.__name__ == "learned"]
    assert learning
    for function in learning:
        tracemalloc.start()
        for _ in function(iter([pa.RecordBatch.from_pydict({"text": ["one two three"]})])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        # Two 4-byte numbers for each weight would be 8.
        assert peak < 6 * model.weights.size


def test_language_model_learns_in_few_jobs(spark):
    texts = spark.createDataFrame([(n, "the sun shines") for n in range(50)], "doc_id long, text string")
    spark.sparkContext.setJobGroup("fit", "learn a language model")
    language_model.fit(texts)
    spark.sparkContext.setJobGroup("", "")
    # Each further pass would ship all weights to every task and back.
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) <= 8


def test_page_without_end_of_head():
    for start in ("<body><p>", "<p>", ""):
        page = main_text.Page(f"<html><head><title>t</title><script>x</script><meta charset=utf-8>{start}one")
        assert [text for _, text in page.texts()] == ["one"]
    assert main_text.Page("<head><noscript><p>a</noscript><title>t</title></head>").texts() == []


def test_rare_language_is_learned(spark):
    rows = [(n, "plain words", "aa") for n in range(3_000)] + [(n, "autres mots", "bb") for n in range(3_000, 3_005)]
    assert languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)[0] == ["aa", "bb"]


def test_documents_stay_without_labels(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert languages.keep_known_languages(unlabelled).count() == docs.count()


def test_package_with_two_archives(spark, scratch):
    folder, lines = f"{scratch}/two-archives", []
    os.makedirs(folder)
    with zipfile.ZipFile(f"{folder}/a.wacz", "w") as package:
        for number, name in enumerate(["one.warc.gz", "two.warc.gz"]):
            payload = b"page %d" % number
            data, line = web_archives._record({"id": number, "url": f"http://a/{number}", "payload": payload, "first": None,
                                               "digest": hashlib.sha256(payload).hexdigest()})
            package.writestr(f"archive/{name}", data)
            lines.append(f"a)/{number} 2024 {json.dumps(line | {'filename': name, 'offset': '0'})}\n")
        package.writestr("indexes/pages.cdxj", "".join(lines))
    found = {(row.url, bytes(row.payload)) for row in web_archives.read_archives(spark, f"file://{folder}").collect()}
    assert found == {("http://a/0", b"page 0"), ("http://a/1", b"page 1")}


def test_small_similar_sets_share_a_band():
    sets = np.random.default_rng(1).integers(0, 2**64, (50_000, 4), np.uint64)
    bands = [near_duplicates.signatures(list(some)).reshape(len(sets), -1, near_duplicates.BAND_ROWS)
             for some in (sets, sets[:, :3])]
    assert (~(bands[0] == bands[1]).all(axis=2).any(axis=1)).sum() <= 2


def test_leaking_document_without_id_is_dropped(spark, docs):
    items = spark.createDataFrame([(1, text(105, 20))], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.filter("doc_id IS NULL").count() == 0 and kept.count() == docs.count() - 1


def test_rule_ablation(docs):
    rows = {row.rule: (row.failed, row.only_this_rule) for row in quality_rules.ablation(quality_rules.ledger(docs)).collect()}
    assert rows == {"too_short": (4, 4), "repetitive": (1, 1), "symbol_heavy": (0, 0), "shouting": (0, 0),
                    "repeated_lines": (0, 0), "overlong_words": (0, 0)}


def test_latent_space_needs_little_memory_outside_executors(spark):
    # Made-up items without a common word: 2,000 words, 100 directions.
    items = spark.createDataFrame([(" ".join(f"w{n:04}" for n in range(k, 2000, 100)),) for k in range(100)], "text string")
    vocabulary = pa.array([f"w{n:04}" for n in range(2000)], pa.large_string())
    tracemalloc.start()
    basis = decontamination.latent_space(items, vocabulary, np.ones(2000), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert basis.shape == (2000, 100) and np.allclose(basis.T @ basis, np.eye(100))
    assert peak < 12 * basis.nbytes
