"""Operators on small tables with odd rows, against plain Python or exact round trips. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellpulse.llm import (
    byte_pairs,
    class_model,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    pseudonyms,
    quality,
    sharding,
)
from cellpulse.llm.components import connected

COMMON = "This line stands in many documents"
LONG = " ".join(f"word{i % 977}" for i in range(20_000))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, removed string, shard int, quality string"


def sentences(seed: int, n: int = 12) -> str:
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choice("abcdefgh") * pick.randint(2, 5) + str(pick.randint(0, 99)) for _ in range(9)) + "." for _ in range(n))


TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, LONG), (6, sentences(1)), (7, sentences(1)), (8, sentences(1) + " more"),
    (9, f"{COMMON}\nfirst"), (10, f" {COMMON.upper()} \nsecond"), (11, f"{COMMON}\nthird\n{COMMON}"), (12, sentences(2)), (12, sentences(2)), (None, "no id"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with nulls, repeats, ties and columns named like those the operators add."""
    rows = [(i, text, None, None if i == 4 else "ab"[(i or 0) % 2], None, 1, "x", None, "y") for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_operator_takes_an_empty_table(spark, odd):
    none = odd.limit(0)
    for result in (
        byte_pairs.token_digests(none),
        near_duplicates.duplicate_groups(none),
        quality.document_quality(none),
        line_dedup.line_dedup_digests(none),
        class_model.document_scores(none),
        mixing.document_mix(none),
        pseudonyms.pseudonymise(none, "key"),
        sharding.shard_documents(none),
        passages.without_repeated_passages(none),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert result.count() == 0


def test_tokens_round_trip(odd):
    rows = byte_pairs.decode(byte_pairs.encode(odd)).collect()
    assert len(rows) == len(TEXTS)
    assert all(bytes(row["decoded"]).decode() == (row["text"] or "") for row in rows)


def test_long_and_short_pieces_merge_alike():
    coder = byte_pairs.BytePairCoder(byte_pairs.rank_file(), byte_pairs.SPLIT)
    raws = [random.Random(i).randbytes(13) for i in range(200)]
    assert coder.merge_together(raws, 4) == [coder.merge(raw) for raw in raws]


def test_near_copies_form_groups(odd):
    rows = {row["doc_id"]: row for row in near_duplicates.duplicate_groups(odd).collect()}
    groups = {i: row["component_id"] for i, row in rows.items()}
    assert groups == {**{i: i for i, _ in TEXTS}, 7: 6, 8: 6}
    assert rows[1]["n_shingles"] == rows[3]["n_shingles"] == 0 and rows[4]["n_shingles"] == 1


def test_bands_are_narrow_enough_for_the_similarity():
    assert near_duplicates.band_width(85) == 6 and near_duplicates.band_width(80) == 5
    for percent in range(10, 101):
        width = near_duplicates.band_width(percent)
        assert (1 - (percent / 100) ** width) ** (120 // width) <= 1 / 10_000


def test_groups_larger_than_a_task_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(60), i % 5):
            words[at] = f"x{i}-{at}"
        texts.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(58)} for i, t in texts}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    found = near_duplicates.duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80)], "a long, b long")
    assert {(r["node"], r["root"]) for r in connected(links).collect()} == {(i, 0) for i in range(51)} | {(90, 80), (80, 80)}


def test_quality_signals_and_verdicts(spark, odd):
    junk = " ".join(f"ab{i}###" for i in range(40))
    repeated = "a b c d e f g h i " * 2 + "end"
    extra = spark.createDataFrame([(20, junk), (21, repeated)], "doc_id long, text string")
    clean = spark.createDataFrame([(100 + i, re.sub("[0-9]", "", sentences(i))) for i in range(60)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in quality.document_quality(odd.select("doc_id", "text").union(extra).union(clean)).collect()}
    assert [rows[1][name] for name in quality.SIGNALS[:5]] == [0] * 5 and rows[1]["base_failed"]
    assert rows[20]["n_symbols"] == 120 and not rows[20]["base_failed"]
    assert rows[21]["n_repeat_words"] == 18 and rows[11]["n_dup_lines"] == 1
    assert all(rows[100 + i]["kept"] for i in range(60))


def test_repeated_lines_stay_in_the_last_document(odd):
    rows = {row["doc_id"]: row for row in line_dedup.drop_repeated_lines(odd).collect()}
    assert rows[9]["kept_text"] == "first" and rows[10]["kept_text"] == "second" and rows[9]["n_dropped"] == 1
    assert rows[11]["kept_text"] == f"{COMMON}\nthird\n{COMMON}" and rows[1]["n_lines"] == rows[2]["n_lines"] == 1


def test_class_model_beats_word_frequencies(spark, odd):
    assert class_model.document_scores(odd).count() == len(TEXTS)
    pick = random.Random(3)
    texts = [(i, " ".join(pick.choice("ab")[0] + str(pick.randint(0, 9)) + " c" + str(pick.randint(0, 9)) for _ in range(50))) for i in range(300)]
    held = class_model.document_scores(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out")
    base, score = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base + 1_000 * 0.1


def test_base_scores_match_word_counts_however_texts_fall_into_chunks(spark):
    pick = random.Random(4)
    texts = {i: " ".join(f"{pick.choice('xYz')}{int(pick.paretovariate(0.6)) % 5_000}" for _ in range(pick.randint(0, 80))) for i in range(200)}
    table = spark.createDataFrame([*texts.items(), (200, None)], "doc_id long, text string")
    whole, cut = (
        {r["doc_id"]: r for r in class_model.score_texts(table, F.col("doc_id") % 4 == 1, chunk_bytes=size).collect()} for size in (1 << 30, 500)
    )
    words = {i: [*(text or "").lower().split(), "\n"] for i, text in [*texts.items(), (200, None)]}
    counts = Counter(word for i, found in words.items() if i % 4 != 1 for word in found)
    below = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, found in words.items():
        assert (whole[i]["n_tokens"], whole[i]["n_known"]) == (len(found), sum(word in counts for word in found))
        assert whole[i]["base_score"] == pytest.approx(sum(math.log10((counts[word] + 0.5) / below) for word in found))
        assert whole[i]["train_tokens"] == sum(counts.values())
        assert cut[i]["score"] == pytest.approx(whole[i]["score"]) and cut[i]["base_score"] == pytest.approx(whole[i]["base_score"])


def test_word_counts_may_exceed_32_bits():
    counts = np.array([3_000_000_000, 0, 1 << 50])
    assert class_model._unpack(class_model._pack(counts), 3, np.int64).tolist() == counts.tolist()


def test_shares_are_clamped_and_shared_again(spark, odd):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 200.0, "b": pytest.approx(2 * 2950 / 3), None: pytest.approx(2950 / 3)}
    assert mixing.document_mix(odd).count() == len(TEXTS)
    assert mixing.mixed_documents(odd).columns == odd.columns


def test_pseudonyms_keep_formats_and_links(spark):
    card, other = "4111111111111111", "4111111111111112"
    text = f"{card} {other} 10.0.0.1 999.0.0.1 2024-02-29 2023-02-30 ann.12@mail.example.com +1 (555) 555-0100"
    rows = spark.createDataFrame([(1, text), (2, card), (3, None), (4, "plain")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    new = found[1]["text"].split(" ")
    assert new[0] == found[2]["text"] != card and new[1] == other and new[3] == "999.0.0.1" and new[5] == "2023-02-30"
    assert re.fullmatch(r"[a-z]{3}\.\d\d@mail\.example\.com", new[6]) and found[1]["n_replaced"] == 5
    assert found[3]["text"] is None and found[4]["text"] == "plain"
    numbers = spark.range(1200).select(pseudonyms.permute_number(F.col("id"), (30, 40), "key").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(1200))


def test_pseudonyms_cover_common_national_formats(spark):
    # All values are made up or well-known samples.
    secret = "9233a8ecf7c5b09fe5949719b6b82bc4"
    values = [
        "(555) 010-0199", "555-010-0199", "555.010.0199", "+33 1 23 45 67 89", "+1 555.010.0199", "+44 (0)20 7946 0958", "01 23 45 67 89", "020 7946 0958",
        "078-05-1120", "03/14/1985", "14/03/1985", "14.03.1985", "3/4/1985", "3782 822463 10005", secret.upper(), secret, "9233A8ecf7c5b09fe5949719b6b82bc4",
    ]
    plain = ["000-05-1120", "31.02.1985", "3782 822463 10006", "version 1.2.2000.4", "100 200 3000"]
    rows = spark.createDataFrame([(i, f"see {v}, or.") for i, v in enumerate(values + plain)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    new = [found[i]["text"][4:-5] for i in range(len(values + plain))]
    assert new[len(values) :] == plain

    def form(value: str) -> str:
        return re.sub("[0-9a-f]" if len(value) == 32 else "[0-9]", "0", value.lower())

    for i, (old, other) in enumerate(zip(values, new)):
        assert other != old and found[i]["n_replaced"] == 1, old
        assert form(other) == form(old) or old == "3/4/1985", old
    assert new[0][-8:] == new[1][-8:] and new[values.index(secret.upper())] == new[values.index(secret)].upper()
    assert int(new[values.index("14/03/1985")][:2]) > 12
    numbers = [f"{area}-{group}-0001" for area in ("001", "665", "667", "899") for group in ("01", "99")]
    again = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(numbers)), "doc_id long, text string"), "key")
    assert len({r["text"] for r in again.collect() if re.fullmatch(pseudonyms.SOCIAL, r["text"])}) == len(numbers)


def test_shards_are_even_and_move_little(spark, odd):
    assert sharding.shard_documents(odd).count() == len(TEXTS)
    rows = spark.range(4000).withColumnRenamed("id", "key")
    before, after = ({r["key"]: r["shard"] for r in sharding.shard_rows(rows, "key", n).collect()} for n in (8, 9))
    counts = np.bincount(list(before.values()))
    assert counts.max() - counts.min() <= 1
    assert sum(before[k] != after[k] for k in before) < 2000


def test_repeated_passages_go_from_later_documents(spark):
    shared = "The quick brown fox jumps over the lazy dog today. It then runs over the green hill to the old barn. There it sleeps until the first light of the morning comes."
    rows = [(1, f"Own start. {shared} Own end."), (2, f"Other start.\n{shared}\nOther end."), (3, "There it sleeps."), (4, None)]
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["removed"] == [] and found[3]["kept_text"] == rows[2][1] and found[4]["kept_text"] is None
    (span,) = found[2]["removed"]
    assert rows[1][1][span["start"] : span["end"]].strip() == shared and found[2]["kept_text"] == "Other start.\nOther end."


def test_repeated_passages_go_wherever_sentences_begin_and_lines_break(spark):
    pick = random.Random(8)
    word = iter(f"w{i}" for i in pick.sample(range(10_000), 5_000))
    lines = "\n".join(f"{next(word)} {next(word)}" for _ in range(30))
    long = " ".join(next(word) for _ in range(60))
    phrase = " ".join(next(word) for _ in range(20))
    chant = " ".join(["ha"] * 200)
    rows = [
        (1, f"Begin {lines} end {phrase} here begin {long} end."),
        (2, f"Verse before it\n{lines}\nverse after it"),
        (3, f"Another opening of that {long.upper()} and another close of it, {phrase}."),
        (4, chant),
        (5, f"{long} between {long}"),
    ]
    found = {r["doc_id"]: r["kept_text"] for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[2] == "Verse before it\nverse after it"
    assert found[3] == f"Another opening of that and another close of it, {phrase}."
    assert set(found[4].split()) == {"ha"} and 25 <= len(found[4].split()) < 50
    assert found[5].split() == ["between"]


def test_texts_are_sent_once_to_find_and_remove_passages(spark, tmp_path):
    pick = random.Random(3)
    text, other = (" ".join(f"w{pick.randrange(10_000)}" for _ in range(80)) for _ in range(2))
    rows = [(3, text), (2, text), (2, text), (5, f"{other} {text}"), (7, other), (8, text.upper()), (9, "short copy"), (10, "short copy")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = passages.remove_repeated_passages(spark.read.parquet(f"{tmp_path}/texts"))
        found = sorted((r["doc_id"], r["kept_text"].strip()) for r in result.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [(2, text), (2, text), (3, ""), (5, other), (7, ""), (8, ""), (9, "short copy"), (10, "short copy")]
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    sent = [line for line in plan.splitlines() if " Exchange hashpartitioning(coalesce(doc_id" in line]
    assert sorted("ReusedExchange" in line for line in sent) == [False, True]


def test_a_text_names_each_of_its_runs_of_words_once():
    text = "ha ho " * 40
    marks = passages.word_runs([text], 25)[2].view(np.int64).tolist()
    batch = pa.RecordBatch.from_pydict({"id": [1], "text_hash": [5], "text": [text], "marks": [marks]})
    (found,) = passages._run_rows(iter([batch]), 25)
    assert sorted(found.column("places").to_pylist()) == [list(range(0, 56, 2)), list(range(1, 56, 2))]


def test_nearest_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 8))
    vectors[10] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    got = [(r["query_id"], r["rank"], r["vec_id"]) for r in found.orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        want += [(q, rank, i) for rank, i in enumerate(np.lexsort((np.arange(300), -scores))[:5].tolist(), 1)]
    assert got == want
