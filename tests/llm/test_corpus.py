"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pollpulse.llm import licenses, line_quality, merge_replay, packing, repeats, sharding, simhash, token_counts, url_rules, vectors
from pollpulse.llm.components import connected_components

DOCS = "doc_id long, text string, shard int, row long, repeats string, quality string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    words = [" ".join("".join(rng.choice(list("abcdefghiou"), rng.integers(2, 8))) for _ in range(9)) + "." for _ in range(n // 9 + 1)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Odd rows: null and empty texts, copies, near copies, circles, a shared passage, a long text."""
    shared, long = prose(1, 60), prose(2, 3000)
    return [None, "", " \n\t", "one", prose(3, 50), prose(3, 50), prose(3, 50) + " End.", "ha " * 200, "é" * 150 + "ü" * 150, "é" * 150,
            prose(4, 30) + " " + shared, prose(5, 30) + "\n" + shared + "\n" + prose(6, 20), long, long[100:9000], "a | b | c | d\n" * 30,
            "Use it under the MIT License. " + prose(7, 40), "cc by nc cc by nc", "word\n" * 3]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """The texts as a stored table, with repeated and null ids and columns named like results."""
    rows = [(i, t, 9, 9, "x", "y") for i, t in enumerate(texts)] + [(4, texts[4], 9, 9, "x", "y"), (None, texts[12], 9, 9, "x", "y")]
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(rows, DOCS).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def in_order(docs):
    """(id, text) as stored."""
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    for result in (sharding.shard_by_bytes(none, 4), simhash.find_near_duplicates(none), line_quality.judge_lines(none),
                   licenses.scan_licenses(none), repeats.remove_repeats(none)):
        assert result.count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.filter_urls(pages).count() == 0
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.find_near_vectors(embeddings).count() == 0


def test_shards_are_contiguous_and_balanced(docs):
    rows = sharding.shard_by_bytes(docs, 3).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len(t.encode()) + 1) for i, t in in_order(docs))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_a_short_last_document_of_a_large_table_lies_in_the_last_shard(spark):
    docs = spark.range(2, numPartitions=1).select(F.col("id").alias("doc_id"), F.expr("repeat('x', if(id = 0, 20000000, 0))").alias("text"))
    assert {r.doc_id: r.shard for r in sharding.shard_by_bytes(docs, 8).collect()} == {0: 0, 1: 7}


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def components(n, links):
    parent = list(range(n))
    for a, b in links:
        a, b = find(parent, a), find(parent, b)
        parent[max(a, b)] = min(a, b)
    return [find(parent, x) for x in range(n)]


def test_connected_components(spark):
    rng = np.random.default_rng(8)
    chain = (500 + rng.permutation(1000)).tolist()
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(400, 460)] + list(zip(chain, chain[1:], strict=False))
    expected = components(1500, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {x: expected[x] for pair in links for x in pair if pair[0] != pair[1]}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    rows = sorted(simhash.find_near_duplicates(docs).collect(), key=lambda r: r.row)
    prints = [plain_fingerprint(t) for _, t in in_order(docs)]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = components(len(prints), near)
    lowest = {g: min((r.doc_id for r, h in zip(rows, groups, strict=True) if g == h and r.doc_id is not None), default=None) for g in groups}
    assert [r.component_id for r in rows] == [lowest[g] for g in groups]
    assert Counter(g for r, g in zip(rows, groups, strict=True) if r.kept) == Counter(set(groups))


def test_postings_find_every_pair_within_four_bits():
    rng = np.random.default_rng(9)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        same = {i for i in range(8) if not flips >> 8 * i & 255}
        assert any(set(p) <= same for p in simhash.POSTINGS)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(10)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([centres[rng.integers(0, 12, 150)] + 0.12 * rng.standard_normal((150, 16)), centres[:3], centres[:3]])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, x[0].tolist(), None), (204, [None] * 16, 1), (205, [1.0], 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(near, False)
    groups = components(len(x), np.argwhere(near))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.find_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (int(near[i].sum()), g, g == i) for i, g in enumerate(groups)} | {i: (0, i, True) for i in range(200, 206)}


def test_line_quality_measures(docs):
    for r in line_quality.judge_lines(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert not (q.kept and q.base_failed)
        assert q.kept or r.doc_id not in (4, 5, 10, 11, 12)


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """A small vocabulary: all bytes and some merges, not all of them in the order of their length."""
    tokens = [bytes([b]) for b in range(256)] + [b"ba", b"ab", b"aba", b"ha", b" ha", b"ou", b"ab" * 2, b"\xc3\xa9", b"aa", b"aaa"]
    path = tmp_path_factory.mktemp("ranks") / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    return str(path)


def test_merge_replay_equals_plain_merging_and_round_trips(docs, rank_file):
    import tiktoken
    ranks = merge_replay.read_ranks(open(rank_file, "rb").read())
    plain = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = merge_replay.encode_documents(docs, rank_file).collect()
    assert [(r.doc_id, r.ids, bytes(r.decoded)) for r in rows] == [(i, plain.encode_ordinary(t), t.encode()) for i, t in in_order(docs)]
    merges, rng = merge_replay.Merges(ranks), np.random.default_rng(11)
    parts = [bytes(rng.choice(list(b"abh ou"), rng.integers(1, 30)).tolist()) for _ in range(500)]
    ids, counts = merges.replay(parts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [merges.encode_one(p) for p in parts]


def test_packing_places_every_token_once(docs, rank_file):
    rows = packing.pack_documents(docs, rank_file, end_id=999, tiers=(64, 128, 256)).collect()
    windows, pieces = {}, {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids))
    for parts in windows.values():
        ends = np.cumsum([length for _, length, _ in sorted(parts)])
        assert [offset for offset, _, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] == parts[0][2]
    encoded = {r.doc_id: r.ids for r in merge_replay.encode_documents(docs, rank_file).collect()}
    for doc_id, parts in pieces.items():
        if doc_id != 4:  # stored twice
            ids = np.concatenate([np.frombuffer(ids, "<u4") for _, _, ids in sorted(parts)])
            assert ids.tolist() == [*encoded[doc_id], 999]


def test_license_phrases_and_notices(spark, docs):
    found = {r.doc_id: [(m.first, m.label) for m in r.matches] for r in licenses.scan_licenses(docs).collect()}
    assert found[15] == [(2, "mit")] and found[16] == [(0, "cc-by-nc"), (3, "cc-by-nc")] and found[0] == []
    notice = next(iter(licenses.NOTICES)).split()
    edited = " ".join([*prose(12, 20).split(), *notice[:9], "kindly", *notice[9:20], *notice[22:]])
    match, = licenses.scan_licenses(spark.createDataFrame([(1, edited)], "doc_id long, text string")).first().matches
    assert match.label == "mit" and not match.exact and match.coverage > 0.6


def test_url_verdicts(spark):
    urls = [None, "no scheme", "HTTP://A.B.NET/x", "http://example.net/en/1?q", "http://x.example.net/fr", "http://org/fr/1", "http://net"]
    urls += [f"http://{'cheap-pills' if i % 4 == 0 else 'news'}.shop{i % 3}.com/p" for i in range(80)] + ["http://cheap-offers.other.com/p"]
    rows = {r.page_id: r for r in url_rules.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.b.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("x.example.net", "/fr", "net/", "block"), ("org", "/fr/1", "org/fr/", "allow"), ("net", "", None, "allow")]
    assert rows[7].verdict == "block" and rows[8].verdict == "allow" and rows[87].verdict == "block"  # "cheap" is learned


def test_rare_spam_words_count_in_a_large_table(spark):
    """Made-up hosts: 20 of 30,000 pages have a known spam word, one has only a word that stands beside it, 3 a rarer one."""
    host = F.expr("CASE WHEN id < 20 THEN 'cheap-pills.shop.com' WHEN id = 20 THEN 'cheap-offers.other.com' "
                  "WHEN id < 24 THEN 'casino.play.com' ELSE concat('news.site', id % 50, '.com') END")
    pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit("/p")).alias("url"))
    assert sorted(r.page_id for r in url_rules.filter_urls(pages).where("verdict = 'block'").collect()) == list(range(24))


def test_token_counts_equal_encoding(spark, docs):
    import sentencepiece
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    more = [(i, t) for i, t in enumerate([" ", "  a  b ", "a ", "<s> x </s>", "▁x ▁", "\t \n", "日本 🎉"])]
    for table in (docs, spark.createDataFrame(more, "doc_id long, text string")):
        got = Counter((r.doc_id, r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(table, model_file).collect())
        assert got == Counter((i, len(model.encode(t)), len(t.encode())) for i, t in in_order(table))


def without_repeats(stored):
    """What is left of each text once every 100-byte string that also starts earlier is removed."""
    seen, kept = set(), {}
    for i in sorted(range(len(stored)), key=lambda i: (stored[i][0] is None, stored[i][0] or 0, i)):
        data, gone = stored[i][1].encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        kept[i] = bytes(b for j, b in enumerate(data) if j not in gone)
    return Counter((stored[i][0], text) for i, text in kept.items())


def test_removed_bytes_match_all_strings(docs):
    got = repeats.remove_repeats(docs, whole_characters=False).collect()
    assert Counter((r.doc_id, bytes(r.repeats.kept)) for r in got) == without_repeats(in_order(docs))
    for r in repeats.remove_repeats(docs).collect():
        bytes(r.repeats.kept).decode("utf-8")


@pytest.fixture
def unsteady(spark):
    """Documents that every read deals to other partitions, as happens when the number of executors changes."""
    shared = prose(31, 60)
    texts = [f"{prose(40 + i, 12 + i)} {shared if i % 3 == 0 else ''} {prose(80 + i // 2, 40)}" for i in range(40)]
    place = F.udf(lambda: int.from_bytes(os.urandom(2), "big"), "int").asNondeterministic()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return texts, table.withColumn("place", place()).repartition(7, "place").drop("place")


def test_repeats_are_cut_from_the_right_documents_however_these_are_read(unsteady):
    texts, docs = unsteady
    got = repeats.remove_repeats(docs, whole_characters=False).collect()
    assert Counter((r.doc_id, bytes(r.repeats.kept)) for r in got) == without_repeats(list(enumerate(texts)))


def test_one_near_duplicate_stays_however_documents_are_read(unsteady):
    texts, docs = unsteady
    copies = docs.union(docs.selectExpr("doc_id + 100", "text"))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(copies, max_bits=0).collect()) == list(range(len(texts)))


def test_removed_bytes_of_texts_that_go_round_in_circles(spark, tmp_path):
    def log(seed, n):
        return "".join(f"GET /index.html from the cache took {x} ms\n" for x in np.random.default_rng(seed).integers(0, 30, n))

    lines = ["la " * 300, "a " + "la " * 250 + prose(21, 30), "x" * 700, prose(22, 20) + "x" * 400, log(1, 90), log(2, 60), log(1, 90)[1000:3000]]
    rows = [(i, text) for i, text in enumerate(lines * 2)]
    path = str(tmp_path / "loops")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(path)
    stored = spark.read.parquet(path)
    got = repeats.remove_repeats(stored, whole_characters=False).collect()
    assert Counter((r.doc_id, bytes(r.repeats.kept)) for r in got) == without_repeats(in_order(stored))
