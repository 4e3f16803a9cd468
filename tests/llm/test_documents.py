"""Document operators against brute force over small made-up tables."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from pricemill.llm import byte_bpe, line_dedup, near_duplicates, ngram_scores, quality, token_counts

from ..conftest import table_folder
from .rows import ODD_TEXTS, documents, prose, words_of


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD_TEXTS)
    for seed in range(6):
        base = prose(seed, 120).split(" ")
        texts.append(" ".join(base))
        for edits in (0, 2, 4, 6, 9):
            copy = list(base)
            for k in range(edits):
                copy[(k * 37 + seed) % 120] = f"edit{k}"
            texts.append(" ".join(copy).upper())

    def shingles(text):
        w = words_of(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }


def test_pairs_among_many_texts_of_one_template_are_linked(spark):
    template, texts = prose(5, 200).split(" "), []
    for pair in range(150):
        places = random.Random(pair).sample(range(5, 195, 5), 5)
        for half in "ab":
            texts.append(" ".join(f"own{pair}{half}{i}" if i in places else w for i, w in enumerate(template)))
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert all(group[i] == group[i + 1] for i in range(0, 300, 2))
    assert len(set(group.values())) == 150


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_repeated_rows_and_missing_ids_are_grouped(spark):
    rows = [(None, prose(1, 40)), (None, prose(1, 40)), (5, prose(1, 40)), (5, prose(1, 40)), (None, prose(2, 40))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {
        (None, 5, False): 2,
        (5, 5, True): 2,
        (None, None, True): 1,
    }


def test_one_row_of_each_group_stays(spark):
    one, other = prose(1, 60), prose(1, 60).replace(" ", "  ", 3)
    rows = [(5, one), (5, one), (5, other), (None, one), (9, other), (None, prose(2, 60)), (None, prose(2, 60)), (7, " "), (7, " "), (8, prose(3, 60))]
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)], "doc_id long, text string, kept_id int, rows_of_text string")
    got = near_duplicates.without_near_duplicates(docs)
    assert got.columns == docs.columns
    kept = sorted(r.kept_id for r in got.collect())
    assert len(kept) == 5 and kept[0] in (0, 1, 2) and kept[1] in (5, 6) and kept[2:] == [7, 8, 9]


def test_versions_that_differ_in_late_words_keep_their_own(spark, scratch):
    ranks, base = byte_bpe.read_ranks(), " ".join(f"w{i}x" for i in range(1500))
    for end in ("alpha", "omega"):
        docs = spark.createDataFrame([(1, f"{base} {end}")], "doc_id long, text string")
        docs.coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    rows = byte_bpe.decode(byte_bpe.encode(spark.read.parquet(f"{scratch}/docs"), ranks), ranks).collect()
    assert {bytes(r.decoded).decode().split(" ")[-1] for r in rows} == {"alpha", "omega"}


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go_from_every_document(spark, keep_first):
    texts = [*ODD_TEXTS, *(f"own {i}\n  Shared LINE\t\n\nrare {i % 4}\nshared line" for i in range(12))]
    rows = line_dedup.drop_shared_lines(documents(spark, texts), keep_first=keep_first).orderBy("doc_id").collect()
    assert [r.text for r in rows[: len(ODD_TEXTS)]] == ODD_TEXTS
    kept = [r.text.split("\n") for r in rows[len(ODD_TEXTS) :]]
    assert sum(line.strip().lower() == "shared line" for lines in kept for line in lines) == int(keep_first)
    assert all(r.n_lines == 5 for r in rows[len(ODD_TEXTS) :])
    assert sum(r.n_dropped for r in rows) == 24 - keep_first
    assert rows[0].kept == "x"


def test_one_of_many_copies_reaches_the_last_stage_whole(spark, scratch):
    copied = "\n".join(prose(i, 20) for i in range(5))
    docs = documents(spark, [*[copied] * 12, *(prose(50 + i, 60) for i in range(3))])
    # Names that the stages use for columns of their own.
    docs = docs.withColumns({name: F.lit("x") for name in ("keep", "lines_of", "kept_id", "found_in", "row_id")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [bytes(r.decoded).decode() for r in byte_bpe.decode(corpus_pipeline.run(spark, scratch), byte_bpe.read_ranks()).collect()]
    assert sorted(texts) == sorted([copied, *(prose(50 + i, 60) for i in range(3))])


def test_quality_counts_and_held_out_accuracy(spark):
    good = [prose(i, 80) for i in range(150)]
    bad = [" ".join(f"{w}{'#$%'[i % 3]}" for w in prose(1000 + i, 80).split()) for i in range(150)]
    docs = documents(spark, good + bad)
    labels = docs.where("doc_id % 3 != 0").select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    held = quality.judge_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.kept == (r.doc_id < 150) for r in held]) > 0.95
    assert quality.only_good(docs, model).columns == docs.columns


def test_quality_limits_hold_without_a_model(spark):
    repeated = "a b c d e f g h " * 4 + prose(1, 10)
    docs = documents(spark, [*ODD_TEXTS, repeated, prose(3, 50) + "\nsame\nsame\n \n "])
    assert quality.train(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    rows = {r.doc_id: r for r in quality.judge_quality(docs, None).collect()}
    assert all(rows[i].base_failed and not rows[i].kept for i in range(len(ODD_TEXTS) + 1))
    assert rows[8].n_repeat_words == 32 and rows[8].n_words == 42
    assert rows[9].kept and rows[9].n_dup_lines == 1 and rows[9].n_words == 52


def test_byte_bpe_equals_the_tokenizer_and_round_trips(spark):
    texts = [*ODD_TEXTS, "I'll  go \x1c x\x85y ½ ² ٣٤", "<|endoftext|> \x00", *(prose(i, 30) for i in range(5))] * 2
    ranks = byte_bpe.read_ranks()
    bpe = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: bpe.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.decoded).decode() == (texts[r.doc_id] or "") for r in rows)
    assert byte_bpe.encode(empty(spark), ranks).count() == 0


@pytest.mark.parametrize("make", [byte_bpe._distinct_words, byte_bpe._numbered_documents])
def test_blocks_keep_no_memory_while_the_next_is_read(make):
    held = []

    def batches():
        for i in range(3):
            held.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "words": [["a", f" {i}"]] * 100})
        held.append(pa.total_allocated_bytes())

    assert sum(1 for _ in map(len, make(batches()))) == 3
    assert len(set(held)) == 1


def test_token_counts_equal_the_tokenizer(spark):
    texts = [*ODD_TEXTS, "  a  b ", "▁a▁", "龘龘 abab ababa", *(prose(i, 30) for i in range(5))]
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "▁ba": -3.0, "ra": -4.0}
    vocabulary = [("<unk>", -4.0), *pieces.items(), *((f"<0x{i:02X}>", -4.0) for i in range(256))]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    unigram.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rows = token_counts.count_tokens(documents(spark, texts), pieces).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(unigram.encode(t or "").ids) for i, t in enumerate(texts)}


def test_token_counts_of_a_merge_vocabulary_equal_its_tokenizer(spark):
    texts = [*ODD_TEXTS, "  a  b ", "▁a▁", "龘龘 abab ababa", " \t  x\n\n    return  -1 ", "   梦  龘 é", "aaaaaaa bbbbbbbb 1000000", " " * 75]
    texts += ["def f(x):\n        return [i**2 for i in x]  # squares", *(prose(i, 60).title() for i in range(20))]
    docs = documents(spark, texts).select("doc_id", "text")
    docs = docs.union(spark.read.parquet(table_folder("sf0.01") + "/documents.parquet").selectExpr("doc_id + 1000", "text"))
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=token_counts.model_path())
    rows = token_counts.count_tokens(docs, token_counts.read_pieces(), token_counts.has_merge_ranks()).collect()
    want = dict(docs.collect())
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(tokenizer.encode(t or "")) for i, t in want.items()}


def test_words_are_cut_only_where_no_piece_reaches():
    cut = token_counts.parts_pattern(["▁", "▁a", "▁-", "ab", "bc", "--", "-]", "x", "^", "é"]).findall
    assert cut("abcab--]-xx^é\n龘ca") == ["abcab", "--]-", "x", "x", "^", "é", "\n", "龘", "ca"]
    assert token_counts.parts_pattern([]).findall("ab") == ["a", "b"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_ngram_scores_match_brute_force(spark, order):
    texts = [*ODD_TEXTS, *(prose(i % 7, 25 + i) for i in range(10))]
    docs = [words_of(t) for t in texts]

    def grams(w):
        return Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))

    total, n_words = sum(map(grams, docs), Counter()), sum(map(len, docs))
    want = {}
    for doc, w in enumerate(docs):
        own, others, score = grams(w), max(n_words - len(w), 1), 0.0
        for i in range(len(w)):
            for n in range(min(order, i + 1), -1, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                if n == 0:
                    score += math.log10(1 / others)
                elif total[gram] > own[gram]:
                    score += math.log10((total[gram] - own[gram]) / (total[gram[:-1]] - own[gram[:-1]] if n > 1 else others))
                    break
                else:
                    score += math.log10(ngram_scores.BACKOFF)
        want[doc] = (len(w), pytest.approx(score, rel=1e-9, abs=1e-9))
    rows = ngram_scores.ngram_scores(documents(spark, texts), order).collect()
    assert {r.doc_id: (r.n_words, r.log10_score) for r in rows} == want
