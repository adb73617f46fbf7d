"""The ready-made corpus jobs against plain Python and the tokenizers' own libraries, on rows made up for the tests."""

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pollpulse.llm import queries

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghiou"), rng.integers(2, 8))) + ("." if i % 9 == 8 else "") for i in range(n))


TEXTS = [None, "", " \n\t ", "one", "Licensed under the MIT License, or CC-BY-NC; Apache License, Version 2!", "ha " * 60, "a # b | c\n\n a # b | c\nnext\na # b | c",
         "▁x ▁ 日本 🎉 <|endoftext|> <s>", "don't <P> a <|startoftext|>b İΣ É\x1c", prose(1, 40), prose(1, 40), prose(2, 300) + "\n" + prose(3, 200), prose(2, 300),
         "\n\nfirst\nsecond\n", "x" * 5_000, prose(4, 30_000), "".join(f"{prose(i, 12).capitalize()}.\n" for i in range(10, 30))]


@pytest.fixture(scope="module", params=["rows", "none"])
def corpus(request, spark, tmp_path_factory):
    """(folder, texts by id): a table with repeated texts and columns named like results, and an empty one."""
    texts = dict(enumerate(TEXTS)) if request.param == "rows" else {}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, 5, "x", "y", "z") for i, t in texts.items()], "doc_id long, text string, n_chars int, quality string, repeats string, doc string") \
        .repartition(2).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in texts.items()}


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_shards(spark, corpus):
    folder, texts = corpus
    rows = by_id(queries.balanced_shards(spark, folder))
    assert {i: (r["size"], r.text_crc32, r.law, r.grown_shard) for i, r in rows.items()} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None) for i, t in texts.items()}
    for shard in {r.shard for r in rows.values()}:
        slots = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert 0 <= shard < 8 and slots == list(range(len(slots)))


def test_quality_measures(spark, corpus):
    folder, texts = corpus
    want = {}
    for i, text in texts.items():
        words = re.findall(WORD, text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        again = len({j for k, w in enumerate(windows) if times[w] > 1 for j in range(k, k + 8)})
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again,
                   len(words) < 20 or 100 * again > 30 * len(words))
    rows = by_id(queries.line_quality_verdicts(spark, folder))
    assert {i: tuple(r[1:7]) for i, r in rows.items()} == want
    assert not any(r.kept and r.base_failed for r in rows.values())


def test_byte_pair_round_trip(spark, corpus):
    import tiktoken
    folder, texts = corpus
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = plain.encode_ordinary(text)
        want[i] = (len(ids), sha(" ".join(map(str, ids)).encode()), sha(text.encode()))
    assert {i: tuple(r[1:]) for i, r in by_id(queries.bpe_round_trip(spark, folder)).items()} == want


@pytest.mark.parametrize("job, vocabulary, capacity", [(queries.packed_sequences, "byte_bpe_50k.json", 2048), (queries.fewest_sequences, "word_bpe_49k.json", 4096)])
def test_packed_pieces_hold_every_token_once(spark, corpus, job, vocabulary, capacity):
    from tokenizers import Tokenizer
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    rows, filled, placed = job(spark, folder).collect(), Counter(), Counter()
    for i, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces]).tolist()[:-1]] and sum(r.length for r in pieces) == len(ids)
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start:r.start + r.length])) for r in pieces]
        if job is queries.fewest_sequences:
            assert [(r.piece, r.start) for r in pieces] == [(n, n * capacity) for n in range(-(-len(ids) // capacity))]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        placed[r.doc_id] += 1
    assert set(placed) == set(texts) and max(filled.values(), default=0) <= capacity
    if job is queries.fewest_sequences:
        assert len(filled) == -(-sum(filled.values()) // capacity)


def test_license_phrases(spark, corpus):
    folder, texts = corpus
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for i, r in by_id(queries.license_labels(spark, folder)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i]))
        found = sorted((k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_token_counts(spark, corpus):
    import sentencepiece
    folder, texts = corpus
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {i: (len(t.encode()), n, n > 4096) for i, t in texts.items() for n in [len(model.encode(t))]}
    assert {i: tuple(r[1:]) for i, r in by_id(queries.document_token_counts(spark, folder)).items()} == want


def test_repeated_bytes(spark, corpus):
    folder, texts = corpus
    seen, want = set(), {}
    for i, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 1, int)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = 1
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), sha(kept))
    assert {i: tuple(r[1:]) for i, r in by_id(queries.repeated_bytes(spark, folder)).items()} == want


def rearranged(doc_id, text):
    """Lines, form, lengths and output by the rules for cutting and ordering, spelled out."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{doc_id}".encode())
    a, b, _, kind = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if kind % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents(spark, corpus):
    folder, texts = corpus
    want = {}
    for i, text in texts.items():
        *measures, output = rearranged(i, text)
        want[i] = (*measures, sha(output.encode()), sha(text.encode()))
    assert {i: tuple(r[1:]) for i, r in by_id(queries.rearranged_documents(spark, folder)).items()} == want


def test_pipeline_stages(spark, corpus):
    """Every stage keeps the columns, and its decisions reach the next one."""
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    clean = corpus_pipeline.clean_lines(spark, docs, folder)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    cut = corpus_pipeline.cut_repeats(spark, docs, folder)
    for result in (clean, single, cut):
        assert [name for name, _ in result.dtypes] == [name for name, _ in columns]
        assert all((r.quality, r.repeats, r.doc) == ("x", "y", "z") for r in result.collect())
    if not before:
        assert clean.count() == single.count() == cut.count() == corpus_pipeline.run(spark, folder).count() == 0
        return
    assert {r.doc_id: r.n_chars for r in clean.collect()} == {i: len(texts[i]) for i in (9, 10, 11, 12, 15, 16)}
    assert {9, 10} & {r.doc_id for r in single.collect()} == {9}
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left[9] == texts[9] and not {0, 1, 10, 12} & set(left)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {9, 11, 15, 16}  # 10 is a copy, 12 a part of 11
