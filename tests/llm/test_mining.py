"""Hard negatives, rearranged texts and blocking rules on odd rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollpulse.llm import fill_in_middle, hard_negatives, licenses, repeats, url_rules

VECTORS = "vec_id long, embedding array<double>, label int, row long, score string"


def all_scores(rows, anchors, scale=256):
    """Every (anchor, positive, rank, negative, scores) by comparing all rows."""
    usable = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (anchor, vector, label) in enumerate(usable):
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for b, (i, v, other) in enumerate(usable) if b != a and len(v) == len(vector))
        for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and -50 * high <= -100 * r[0] <= -95 * high][:3]
            found += [(anchor, positive, n, i, -high, -score) for n, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(8)).tolist(), i % 4) for i in range(400)]
    rows += [(500 + i, rows[0][1], i % 2) for i in range(60)]  # one group of copies
    rows += [(600, None, 1), (601, [None] * 8, 1), (602, [math.nan] * 8, 1), (603, [math.inf] * 8, 1), (604, rows[0][1], None), (None, rows[0][1], 1),
             (605, [0.0] * 8, 1), (606, [1.0, 2.0], 1), (607, [1.0, 1.5], 1), (608, [1.0, 1.1], 2), (609, [], 2), (610, [], 3), (5, rows[5][1], 2)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS)
    anchors = {0, 5, 17, 100, 501, 600, 604, 605, 606, 609}
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id").isin(*anchors))
    assert sorted(map(tuple, got.collect())) == all_scores(rows, anchors)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_blocks_and_tree_levels_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(4) * (i % 9 == 0) + np.array([i % 5, 2, i % 3, 1.0])).tolist(), i % 3) for i in range(700)]
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 500)
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == all_scores(rows, set(range(0, 700, 50)))


def test_cover_tree_covers_and_separates():
    rng = np.random.default_rng(5)
    tree = hard_negatives.CoverTree(np.floor(rng.standard_normal((900, 3)) * 100))
    assert sorted(tree.order) == list(range(900))

    def below(node):
        if tree.leaf[node]:
            return tree.order[tree.first[node]:tree.first[node] + tree.count[node]]
        return np.concatenate([below(n) for n in range(tree.first[node], tree.first[node] + tree.count[node])])

    for node in range(len(tree.centre)):
        assert tree._distances(below(node), np.array([tree.centre[node]])).max() <= tree.radius[node] + 1e-4
    tops = tree.centre[:tree.n_tops]
    apart = tree._distances(tops, tops) + 1e9 * np.eye(len(tops))
    assert apart.min() > math.sqrt(tree.norm) - 1e-4


@pytest.mark.parametrize("sentinels", [("", "<S>", "<M>"), ("<P>", "<P>x", "<M>")])
def test_sentinels_must_differ(spark, sentinels):
    with pytest.raises(ValueError):
        fill_in_middle.arrange_documents(spark.createDataFrame([], "doc_id long, text string"), sentinels=sentinels)


def test_a_share_of_documents_is_rearranged_and_all_are_restored(spark):
    texts = [None, "", "<S\n>", "a\n\nb", "<M>"] * 80
    docs = spark.createDataFrame([(None if i % 50 == 3 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    rows = fill_in_middle.restore_documents(fill_in_middle.arrange_documents(docs, percent=30)).collect()
    assert sorted(r.restored for r in rows) == sorted(t or "" for t in texts)
    assert 20 < sum(r.form != "plain" for r in rows) < 80


def test_deep_paths_do_not_multiply_the_rules(spark):
    """Made-up pages: blocked and allowed ones share thirty folders, so that no folder is a rule by itself."""
    path = "/".join(f"f{a}{b}" for a in "abcde" for b in "uvwxyz")
    urls = [f"http://{'ads' if i % 2 else 'news'}.site{i}.com/{path}/{'offer' if i % 2 else 'story'}/p{i}" for i in range(60)]
    urls += [f"http://www.shop{i}.com/offer/{path}" for i in range(3)] + [f"http://www.shop{i}.com/offer/x" for i in range(20)]
    rows = url_rules.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(1, 60, 2)) | {60, 61, 62}  # "offer" below these folders


def test_rare_tokens_are_combined_like_frequent_ones(spark):
    """Made-up pages: every pair or trio of tokens with the same number marks blocked pages, each token alone does not."""
    rows = [(sorted(["d:com", *(f"p:{kind}{i}" for kind in "abc"[:2 + i % 2])]), "block") for i in range(6) for _ in range(10 + i)]
    rows += [(sorted(["d:com", *(f"p:{kind}{i}" for kind in "abc"[:2 + i % 2] if kind != left)]), "allow")
             for i in range(6) for left in "abc"[:2 + i % 2] for _ in range(20)]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    want = {(tuple(f"p:{kind}{i}" for kind in "abc"[:2 + i % 2]), 1.0, 10 + i) for i in range(6)}
    for most in (100, 4, 1):
        rules = url_rules.mine_rules(labelled, max_combined=most).collect()
        assert {(tuple(r["items"]), r.confidence, r.support) for r in rules} == want and len(rules) == len(want)


def test_an_aside_that_quotes_the_notice_does_not_hide_it(spark):
    words = next(iter(licenses.NOTICES)).split()
    aside = [*words[2:5], "and", *words[20:23], "again"]
    text = " ".join([*words[:12], *aside, *words[12:]])
    twice = f"{text} {' '.join(words)}"
    rows = {r.doc_id: r.matches for r in licenses.scan_licenses(spark.createDataFrame([(1, text), (2, twice)], "doc_id int, text string")).collect()}
    assert [m.label for m in rows[1]] == ["mit"] and [m.label for m in rows[2]] == ["mit", "mit"]


def test_equal_spans_hash_alike_in_blocks_of_any_size():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 256, 400, np.uint8)
    found = []
    for before, after in ((0, 0), (150, 10), (3_000, 900)):
        data = np.concatenate([rng.integers(0, 256, before, np.uint8), passage, rng.integers(0, 256, after, np.uint8)])
        _, first, last, anchor, content, _ = repeats.spans_of(data, np.array([0, len(data)]))
        inside = (first > before) & (last + repeats.LENGTH < before + 400)
        found.append(set(zip((first - before)[inside].tolist(), anchor[inside].tolist(), content[inside].tolist(), strict=True)))
    common = set.intersection(*found)
    assert len(common) >= 3 and all(len(some - common) <= 2 for some in found)
