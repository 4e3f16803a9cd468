"""Stored tables of random rows, judged by the jobs and by plain Python."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from pricemill.llm import byte_bpe, line_dedup, quality, url_filter

from .rows import ODD_TEXTS, documents

SPACES = " \t\n\x0b\x0c\r"


def random_texts(seed: int) -> list[str | None]:
    """Made-up texts of few words and few lines, so that much repeats."""
    pick = random.Random(seed)
    words = ["a", "B", "b", "\xdcber", "x#$", "\x1f", "\u2003", "<|>", "\U0001f600", "end."]
    lines = ["", " ", "Same", "same\t", "\x0bSAME ", "\xc4", "\xe4", "\u2003"]
    texts = []
    for _ in range(60):
        own = [pick.choice(SPACES[:2]).join(pick.choices(words, k=pick.randrange(1, 30))) for _ in range(3)]
        texts.append("\n".join(pick.choices(lines + own, k=pick.randrange(1, 9))))
    return [*ODD_TEXTS, *texts]


@pytest.fixture()
def stored(spark, scratch):
    texts = random_texts(7)
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, texts


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_shared_lines(spark, stored):
    folder, texts = stored

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    held = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.document_line_dedup(spark, folder).collect()}
    assert got == want and sum(dropped for _, dropped, _ in want.values()) > 50


def test_quality_counts(spark, stored):
    folder, texts = stored
    for r in quality.document_quality(spark, folder).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in re.split(f"[{SPACES}]+", text) if w]
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        found = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if found[window] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert r.base_failed == failed and r.kept == (not failed)


def test_token_digests(spark, stored):
    folder, texts = stored
    ranks = byte_bpe.read_ranks()
    bpe = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in enumerate(texts):
        ids = bpe.encode_ordinary(text or "")
        want[i] = (len(ids), digest(",".join(map(str, ids))), digest(text or ""))
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.document_tokens(spark, folder).collect()}
    assert got == want


def test_address_rules(spark):
    pick = random.Random(3)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "xexample.com", "com", "b.net", "net", "c.org", ""]
    paths = ["", "/", "/en/", "/en", "/en/x", "/es/1", "/fr/", "/FR/", "?/es/", "#/en/"]
    urls = [f"{pick.choice(['http', 'x', ''])}://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?a=://b.net/es/', chr(10)])}" for _ in range(300)]
    urls += [None, "", "b.net/es/", "://"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    links = spark.createDataFrame([], "url string, target string")
    for r in url_filter.judge_urls(pages, links).collect():
        after = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", after)[0]
        path = re.split("[?#]", after[len(host) :])[0]
        host = host.lower()
        fits = [rule for rule in url_filter.RULES
                if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, url_filter.RULES.get(rule, "allow"))
