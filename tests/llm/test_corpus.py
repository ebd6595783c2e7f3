"""Corpus operators on small rows, made up for the tests, against plain Python or known answers."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from romiflow.llm import bloom, chat_format, components, decontaminate, exact_dedup, importance, license_search, near_dedup, packing, pii, toxicity, url_rules

DOCS = "doc_id long, text string, key string, n_words string"  # the last two clash with names used inside


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (2, ""), (None, "alone here"), (3, " \n"), (4, "é" * 5000)]


@pytest.mark.parametrize("rows", [[], ODD])
def test_odd_rows_and_empty_tables(spark, rows):
    d = docs(spark, rows)
    bench = spark.createDataFrame([(1, None), (None, "a b c d e f g h i")], "item_id long, text string")
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    for got in (exact_dedup.duplicate_report(d), near_dedup.near_duplicates(d), license_search.find_licenses(d), pii.find_personal_data(d), toxicity.score(d, model)):
        assert got.count() == len(rows)
    assert packing.pack(d).select("doc_id").count() >= len(rows)
    assert decontaminate.contaminated(d, bench).count() == 0
    assert importance.resample(d, d, 1.0).count() == len(rows)
    assert toxicity.drop_toxic(d, model).columns == d.columns
    assert exact_dedup.drop_duplicates(d).count() == (3 if rows else 0)


def test_exact_copies_keep_the_longest_then_smallest_id(spark):
    d = docs(spark, [(5, "a b"), (3, "ab"), (4, "a\tb"), (9, "c"), (None, None), (7, "")])
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_report(d).collect()}
    assert got == {5: (4, 3, False), 3: (4, 3, False), 4: (4, 3, True), 9: (9, 1, True), None: (None, 2, True), 7: (None, 2, False)}
    assert {4, 9} <= {r["doc_id"] for r in exact_dedup.drop_duplicates(d).collect()}


def test_near_duplicates_are_found_and_others_left_alone(spark):
    base = words(1, 300)
    near = [*base[:100], "changed", *base[101:]]
    far = [w if k % 6 else "other" for k, w in enumerate(base)]
    got = near_dedup.near_duplicates(docs(spark, [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(words(2, 300)))]))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_near_duplicates_among_texts_with_one_long_passage(spark):
    passage, rows = words(10, 340), []
    for k in range(150):
        own = words(1000 + k, 60)
        rows += [(2 * k, " ".join(passage + own)), (2 * k + 1, " ".join(passage + own[:22] + words(5000 + k, 38)))]
    got = near_dedup.near_duplicates(docs(spark, rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(300)}


def test_alignment_needs_the_same_order():
    text = np.array([zlib.crc32(w.encode()) for w in words(3, 200)], np.uint32)
    a, moved = near_dedup.labelled_shingles(text), near_dedup.labelled_shingles(np.concatenate([text[100:], text[:100]]))
    assert near_dedup.aligned_similarity(a, a) == 1.0
    assert near_dedup.aligned_similarity(a, moved) < 0.8


def test_components_join_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert len({found[i] for i in range(41)}) == 1 and found[100] == found[101] != found[0]


def test_changed_numbers_and_names_still_match_a_benchmark(spark):
    item = "yesterday Anna bought 12 red apples and then Anna gave 5 of them away to the old farmer"
    other = item.replace("Anna", "Boris").replace("12", "30").replace("5", "7")
    mixed = item.replace("Anna gave", "Carla gave")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontaminate.contaminated(docs(spark, [(1, "so " + item), (2, other), (3, mixed), (4, " ".join(words(5, 40)))]), bench)
    assert {r["doc_id"]: r["exact"] for r in got.collect()} == {1: True, 2: False}


def test_equal_or_altered_values_still_match_a_benchmark(spark):
    item = "yesterday Anna bought 12 red apples and then Anna gave 5 of them away to the old farmer who lives near the river and sells fresh milk"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    equal, altered = item.replace("12", "7").replace("5", "7"), item.replace("Anna gave", "Carla gave")
    got = decontaminate.contaminated(docs(spark, [(1, equal), (2, altered)]), bench)
    assert {r["doc_id"]: r["exact"] for r in got.collect()} == {1: False, 2: True}


def test_long_passage_of_a_longer_benchmark_item(spark):
    item = words(20, 200)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontaminate.contaminated(docs(spark, [(1, " ".join(words(21, 30) + item[70:120])), (2, " ".join(words(22, 30) + item[70:85]))]), bench)
    assert [(r["doc_id"], r["windows"]) for r in got.collect()] == [(1, 43)]


def test_short_and_dense_benchmark_items_are_found_word_for_word(spark):
    short, dense = "What is 12 times 7", "1 2 3 5 8 13 21 34 55 89 what next"
    bench = spark.createDataFrame([(1, short), (2, dense)], "item_id long, text string")
    texts = [(1, f"a question: {short}? easy"), (2, f"go on with {dense}"), (3, "What is 13 times 7"), (4, dense.replace("13", "14").replace("5 ", "6 "))]
    got = decontaminate.contaminated(docs(spark, texts), bench)
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in got.collect()} == {(1, 1, True), (2, 2, True)}


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {k: " ".join(words(k, 20 * k)) + " \n  x\ty  " for k in range(1, 25)}
    whole = Tokenizer.from_file(path)
    got = packing.pack(docs(spark, list(texts.items())), 256).toPandas()
    for doc, rows in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*whole.encode(texts[doc], add_special_tokens=False).ids, 0], "<u4")
        assert rows["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in rows.itertuples())
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= 256 and (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()


def test_chat_round_trip_of_control_strings(spark):
    turns = [(1, 0, "user", r"\### x </turn> \\</turn>"), (1, 1, "assistant", "### y\n</turn>\n### user\n"), (1, 2, "odd\n# <role>\\n", None)]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = made.select(chat_format.parse(F.col("formatted")).alias("turns"), "formatted", "loss_spans").first()
    assert [tuple(t) for t in row["turns"]] == [(r, t or "") for _, _, r, t in turns]
    assert len(row["loss_spans"]) == 1


def test_longest_url_rule_decides(spark):
    rules = url_rules.rule_table(spark, [("com", "/", "allow"), ("a.com", "/x", "block")])
    pages = spark.createDataFrame([(1, "http://b.A.com/xy?q"), (2, "http://ba.com/xy"), (3, "a.com/x"), (4, None), (5, "http://a.com")], "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, "none").collect()}
    assert got == {1: ("a.com/x", "block"), 2: ("com/", "allow"), 3: (None, "none"), 4: (None, "none"), 5: (None, "none")}


def test_misspelt_license_notice(spark):
    rows = {r["doc_id"]: r for r in license_search.find_licenses(docs(spark, [(1, "under the GNU Genral Public License."), (2, "The MIT License; mit-license"), (3, "public libraries")])).collect()}
    assert (rows[1]["labels"], rows[1]["base_labels"], rows[1]["notices"][0]["first_word"]) == ("gpl", "", 2)
    assert (rows[2]["n_base"], rows[2]["first_word"], rows[2]["last_word"], rows[2]["score"]) == (2, 1, 3, 1.0)
    assert rows[3]["labels"] == "" and rows[3]["score"] == 0


def test_contexts_reveal_other_identifiers(spark):
    known = [(i, f"write mailto: someone{i}@mail.example.com soon") for i in range(30)]
    got = pii.find_personal_data(docs(spark, [*known, (99, "write mailto: user#4711 soon")])).where("doc_id = 99").first()["spans"]
    assert [tuple(s) for s in got] == [("context", 14, 23)]


def test_identifiers_without_digits(spark):
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(100, 130)]  # made-up addresses
    known = [(i, f"write mailto: {name}@mail.example.com soon") for i, name in enumerate(names)]
    got = pii.find_personal_data(docs(spark, [*known, (99, "write\n mailto:  (some_user), soon")])).where("doc_id = 99").first()["spans"]
    assert [tuple(s) for s in got] == [("context", 17, 26)]


def test_rare_contexts_count_among_many_numbers(spark):
    known = [(i, f"my account: someone{i}@mail.example.com there") for i in range(12)]  # made-up addresses
    prices = [(100 + i, " ".join(f"costs {k}" for k in range(1000))) for i in range(20)]
    got = pii.find_personal_data(docs(spark, [*known, *prices, (99, "my account: user#4711 there")])).where("doc_id = 99").first()["spans"]
    assert [tuple(s) for s in got] == [("context", 12, 21)]


def test_toxic_sentence_is_located(spark):
    rows = [(f"{' '.join(words(k, 12))}. " + ("you filthyword there. " if k % 4 == 0 else "") + " ".join(words(1000 + k, 9)), int(k % 4 == 0)) for k in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    got = {r["doc_id"]: r for r in toxicity.score(docs(spark, [(1, "all is well. a filthyword came. good"), (2, "all is well")]), model).collect()}
    assert got[1]["score"] >= 0.3 > got[2]["score"]
    assert [(s["start"], s["end"]) for s in got[1]["toxic_sentences"]] == [(13, 30)]


def test_length_alone_is_not_toxic(spark):
    model = toxicity.Model(np.zeros(0, np.uint64), np.zeros(0), -7.0)
    assert toxicity.score(docs(spark, [(1, "all is well. " * 20_000)]), model).first()["score"] < 0.01


def test_token_ids_equal_those_of_the_whole_text():
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices("ab Z9'sßé×÷中。١²½.,-!&\n\t\x1c\x85　́🙂tdvem're ", k=draw.randint(0, 14)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert packing.encode(text, tokenizer_file) == b"".join(i.to_bytes(4, "little") for i in [*ids, 0]), repr(text)


def test_new_links_join_components_that_were_found_before(spark):
    links = lambda rows: spark.createDataFrame(rows, "a long, b long")
    found = components.connected_components(links([(1, 2), (2, 3), (4, 5), (6, 7)]))
    name = dict(map(tuple, found.collect()))
    more = links([(name[1], name[5]), (8, name[4]), (9, 10)])  # 8, 9 and 10 had no link yet
    groups = {}
    for node, component in components.joined_components(found, more).collect():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 4, 5, 8], [6, 7], [9, 10]]


def test_a_filter_takes_one_job_for_all_its_slices(spark):
    """Not one job for each partition, which made filters slower the more partitions a session has."""
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    keys = spark.range(100_000).selectExpr("xxhash64(id) AS key")
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        spark.sparkContext.setJobGroup("one filter", "one filter")
        filled = bloom.bloom_filter(keys, 100_000)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one filter")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert bloom.possibly_in(keys.toPandas()["key"].to_numpy().view("uint64"), filled).all()
    assert len(jobs) < 5
