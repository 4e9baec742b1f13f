"""Corpus operations on small tables with missing, empty, repeated and odd rows."""

import hashlib
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kassa.llm import bpe, chat, leaks, maxent, near, repeats, revisits, token_files
from kassa.sources.workspace import job_folder

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "st", "rd", "la", "me", "", "x", "pp")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


LONG = prose(1, 3000)
# Made up for the tests: missing values, repeats, near copies and a clashing column.
ROWS = [
    (1, prose(2, 80), "a"), (2, prose(2, 80), "b"), (3, None, None), (4, "", "c"), (5, prose(2, 79) + " end", "d"),
    (6, LONG, "e"), (7, prose(3, 60) + "\n" + prose(4, 40), "f"), (8, prose(5, 30) + "\n" + prose(4, 40), "g"),
    (None, "\n \t", "h"), (9, "é 日本 <|endoftext|> x", "i"), (9, "é 日本 <|endoftext|> x", "i"),
]  # two rows repeat


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id > 99")


def test_chat_round_trip(spark):
    # Made up for the test: texts that imitate control strings.
    texts = ["<|end|>", "\\<|turn|>\\", "<\\|text|>", "", None, "é\\\\<|"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, 0, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    df = df.select("conv_id", "turn", "role", chat.text_part(df.text).alias("parts"))
    read = {r.conv_id: r for r in chat.read_chat(chat.format_chat(df)).collect()}
    assert [t.text for t in read[1].turns] == [t or "" for t in texts]
    assert read[1].loss_texts == [t or "" for t in texts[1::2]]
    assert read[None].turns[0].role == ""
    assert chat.format_chat(df.where("turn > 99")).count() == 0


def test_chat_attachments_keep_their_order(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 10), ("text", "!", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    row = chat.format_chat(df).first()
    assert row.formatted == "<|turn|>user<|text|>see<|part:image|><|part:audio|>!<|end|>"
    assert [a.uri for a in row.attachments] == ["a.png", "b.wav"] and row.n_attachment_tokens == 74


def test_revisits(spark):
    rows = [
        (1, "response", "http://www.shop.example/a/?b=2&a=1#x", 10, {"ETag": "v1", "Content-Length": "9"}),
        (2, "response", "https://shop.example/a?a=1&b=2", 7300, {"ETag": "v2"}),
        (3, "revisit", "http://SHOP.example:80/a?a=1&b=2&utm_source=q", 20, {"etag": 'W/v1', "Age": "3", "content-length": "0"}),
        (4, "revisit", "http://shop.example/a?a=1&b=2", 9999999, {"etag": "v1"}),
        (5, "revisit", "http://shop.example/a?a=1&b=2", 10, {"etag": "v1"}),
        (6, "revisit", None, 30, None),
        (7, "revisit", "http://shop.example/a?a=1&b=2", 7300, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, kind string, url string, s long, headers map<string,string>")
    df = df.selectExpr("*", "timestamp_seconds(s) AS captured_at")
    got = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {
        3: (1, "resolved"), 4: (2, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (1, "unverified"),
    }
    assert got[3].headers == {"etag": "W/v1", "age": "3", "content-length": "9"}


def test_bpe_equals_the_library():
    vocabulary = bpe.read_vocabulary("byte_bpe_50k.json")
    automaton, library = bpe.MergeAutomaton(vocabulary), Tokenizer.from_str(vocabulary)
    pieces = ["a", "aaaa", " ", "  ", "\n", "the", "ing", "'s", "é", "日本", "\0", "12", "--", "<|endoftext|>", "　", "ther"]
    for seed in range(3000):
        text = "".join(random.Random(seed).choices(pieces, k=seed % 15))
        ids = np.frombuffer(automaton.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.emit_labels(automaton.labels, ids) == text


def test_token_files(spark, docs, empty):
    vocabulary, path = bpe.read_vocabulary("word_bpe_49k.json"), job_folder(spark, "test_tokens")
    token_files.write_token_shards(docs, vocabulary, path, end_id=1)
    library, start = Tokenizer.from_str(vocabulary), 0
    stored = sorted(token_files.read_token_shards(spark, path).collect(), key=lambda r: r.start)
    assert len(stored) == len(ROWS) and [r.doc_id for r in stored] == [None, *range(1, 10), 9]
    texts = {r[0]: r[1] or "" for r in ROWS}
    for row in stored:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, np.uint32).tolist()) == (start, ids)
        start += len(ids)
    keys = spark.createDataFrame([(6,), (1,), (77,), (None,), (-5,)], "k long")
    assert {r.doc_id: r.ids for r in token_files.look_up_tokens(spark, path, keys).collect()} == {r.doc_id: r.ids for r in stored if r.doc_id in (1, 6)}
    token_files.write_token_shards(empty, vocabulary, path + "_empty", end_id=1)
    assert token_files.read_token_shards(spark, path + "_empty").count() == 0


def test_a_shard_holds_no_copy_of_its_ids():
    payload = bytearray(40_000_000)
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    shard = token_files._shard(0, [1, 2], [4_000_000, 6_000_000], payload)
    assert shard.column("payload")[0].as_buffer().size == len(payload)
    assert tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before < 4_000_000
    tracemalloc.stop()


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 5: 1, 3: 3, 4: 4, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert sorted(str(r.doc_id) for r in near.keep_first(docs).collect()) == ["1", "3", "4", "6", "7", "8", "9", "None"]
    assert near.near_duplicates(empty).count() == 0


def test_every_link_of_a_large_group_is_counted(spark):
    # Made up for the test: one text with a few other words each time, more of them than fit into a block.
    texts = []
    for i in range(300):
        r, words = random.Random(i), prose(600, 200).split()
        for at in r.sample(range(200), r.choice([0, 1, 2, 3, 4])):
            words[at] = f"other{i}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    distinct = {t: s for t, s in zip(texts, sets)}
    want = {i: sum(len(s & o) >= 0.8 * len(s | o) for t, o in distinct.items() if t != texts[i]) + (texts.count(texts[i]) > 1) for i, s in enumerate(sets)}
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == want and len(distinct) > 200


def test_few_texts_without_neighbours_are_fetched(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("xxhash64(id) AS version", "id")
    wanted = rows.where("id % 100 = 0").select("version")
    likely = near._likely(rows, wanted)
    assert likely.columns == rows.columns and likely.join(wanted, "version").count() == 400 and likely.count() < 450
    assert near._likely(rows, wanted.where("false")).count() == 0


def test_leaks(docs, empty, spark):
    item = LONG.split()[500:530]
    item[7] = "other"
    rows = [("p", " ".join(item), None), ("q", prose(77, 30), None), ("r", " ".join(item), "never"), ("s", None, None)]
    benchmark = spark.createDataFrame(rows, "item_id string, text string, answer string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()] == [(6, "p")]
    assert leaks.drop_leaks(docs, benchmark).count() == len(ROWS) - 1
    assert leaks.find_leaks(empty, benchmark).count() == 0


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    fitted, fit = [], leaks.latent_space
    monkeypatch.setattr(leaks, "latent_space", lambda texts, weights: fitted.append(texts.count()) or fit(texts, weights))
    docs = spark.range(45_000).selectExpr("id AS doc_id", "concat('word', id % 50, ' text ', id) AS text")
    benchmark = spark.createDataFrame([(1, prose(5, 20))], "item_id int, text string")
    assert leaks.find_leaks(docs, benchmark).count() == 0 and fitted == [45_000]


def test_repeats_match_brute_force(docs, empty):
    seen, want = set(), {}
    for id_, text, _ in sorted({(r[0] or -1, r[1] or "", r[2]) for r in ROWS}, key=lambda r: r[0]):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[id_] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    got = {r.doc_id or -1: hashlib.sha256(r.kept).hexdigest() for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_one_character_repeated_for_long(spark):
    # Made up for the test: long runs of one character or word, which repeat within themselves and elsewhere.
    docs = spark.createDataFrame([(1, "a" * 300_000), (2, "b" + "a" * 150), (3, "no " * 60_000)], "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == {1: b"a", 2: b"b", 3: b"no "}


def test_short_text_that_repeats_only_within_itself(spark):
    # Made up for the test: no other text shares anything with these.
    texts = ["a" * 300, "x" + "abc" * 60, "d" * 101, "e" * 100, "0123456789" * 30 + "y"]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == {
        0: (299, 1, b"a"), 1: (177, 1, b"xabc"), 2: (100, 1, b"d"), 3: (0, 0, b"e" * 100), 4: (290, 1, b"0123456789y"),
    }


@pytest.mark.parametrize("text", [b"a" * 400 + b"\0", b"ab" * 150 + b"\0", bytes(random.Random(5).choices(b"abc", k=900)) + b"\0"])
def test_suffix_array_is_sorted(text):
    order = repeats.suffix_array(np.frombuffer(text, np.uint8)).tolist()
    keys = [text[i : i + 100] for i in order]
    assert sorted(order) == list(range(len(text))) and keys == sorted(keys)


def test_language_model_beats_unigrams_on_held_out_texts(spark, docs, empty):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    total = maxent.score_texts(spark.read.parquet(path)).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert total[0] > total[1]
    assert maxent.score_texts(docs).count() == len(ROWS)
    assert maxent.score_texts(empty).count() == 0


def test_each_pair_of_words_has_weights_of_its_own(spark):
    # Made up for the test: each of 40,000 pairs of words is always followed by the same one of two words.
    choice = random.Random(3)
    texts = [" ".join(f"u{i} v{j} {choice.choice(['red', 'blue'])}" for j in range(200)) for i in range(200)]
    # Other texts have the two words after different ones, so that they are in different classes.
    rows = [(i, texts[i % 200] if i < 2_000 else "the red my blue " * 100) for i in range(4_000)]
    found = maxent.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out and doc_id < 2000")
    # What three words cost by their counts alone: two out of 200 each, and one out of two.
    assert -found.selectExpr("avg(score) / 200").first()[0] < math.log10(200 * 200 * 2)
