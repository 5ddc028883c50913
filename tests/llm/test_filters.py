"""Quality classifier, quality rules and url verdicts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.texts import ODD, odd_docs, prose
from vesselrisk.llm import classifier, jobs, rules, urls


def test_classifier_on_held_out_labels(spark):
    d = data_dir("sf0.01")
    scored = jobs.quality_scores(spark, d).join(spark.read.parquet(d + "/labels.parquet"), "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_classifier_on_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 0), (1, 1), (None, 1), (99, None)], "doc_id long, quality int")
    for weights in (classifier.fit_quality(docs, labels), classifier.fit_quality(docs, labels.limit(0)),
                    classifier.fit_quality(docs.limit(0), labels)):
        scores = [r[0] for r in docs.select(classifier.quality_score(docs, weights)).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert set(scores) == {0.5}  # nothing was learned from no texts


def brute_signals(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_signals_equal_a_plain_count(spark):
    texts = [t for _, t in ODD] + ["a b c a b c", "a a a a", "a b c d a b c", "x\nx\n\n y\nx", "|#\v<b> \x85 c\fd", "a b", "a b a b a"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = docs.select("text", rules.text_signals("text").alias("s")).select("text", *[f"s.{c}" for c in counts]).collect()
    assert [tuple(r)[1:] for r in got] == [brute_signals(r["text"]) for r in got]


def test_rules_outvote_a_single_doubt(spark):
    junk = [" ".join(f"{w} |" for w in prose(i, 60).split()) for i in range(5)]
    clean = [prose(100 + i, 120) for i in range(60)]
    docs = spark.createDataFrame([(t,) for t in junk + clean], "text string")
    judged = jobs.judged_by_rules(docs.select("text", rules.text_signals("text").alias("signals"))).collect()
    kept = {r["text"]: r["kept"] for r in judged}
    assert not any(kept[t] for t in junk) and all(kept[t] for t in clean)


@pytest.mark.parametrize("rows", [ODD, []])
def test_rules_on_odd_rows(spark, rows):
    docs = odd_docs(spark, rows).drop("signals")
    judged = jobs.judged_by_rules(docs.withColumn("signals", rules.text_signals("text"))).collect()
    assert len(judged) == len(rows) and all(r["base_failed"] is not None and r["kept"] is not None for r in judged)


def test_url_parts_and_rules(spark):
    listed = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "bad.org/x/y")]
    cases = {
        "https://Bad.ORG/x/1?q#f": ("bad.org", "/x/1", "bad.org/x/", "block"),
        "http://a.bad.org/x/yy": ("a.bad.org", "/x/yy", "bad.org/x/y", "block"),
        "http://notbad.org/x/1": ("notbad.org", "/x/1", "org/", "allow"),
        "http://bad.org": ("bad.org", "", None, "block"),  # no rule fits, but the host is distrusted
        "http://net.example?x=://b.org/": ("net.example", "", None, "allow"),
        "no scheme.org/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id long, url string").withColumn("host", F.lit("?"))
    none = spark.createDataFrame([], "source string, target string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, none, listed).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0), none, listed).count() == 0


def test_trust_follows_links_and_distrust_comes_back(spark):
    # Made-up hosts: the good one links to "friend", and "fan" links to the bad one.
    links = spark.createDataFrame([("http://good.org/", "http://friend.net/"), ("http://fan.net/", "http://bad.com/"),
                                   ("http://fan.net/", "http://fan.net/self"), (None, "http://x.net/")], "source string, target string")
    urls_seen = ["http://good.org/a", "http://bad.com/a", "http://friend.net/", "http://fan.net/", "http://alone.net/"]
    pages = spark.createDataFrame(list(enumerate(urls_seen)), "page_id long, url string")
    got = {r["host"]: r for r in urls.judge_urls(pages, links, [("allow", "good.org/"), ("block", "bad.com/")]).collect()}
    assert {h: r["verdict"] for h, r in got.items()} == {
        "good.org": "allow", "bad.com": "block", "friend.net": "allow", "fan.net": "block", "alone.net": "allow"}
    assert got["friend.net"]["trust"] > 0 == got["friend.net"]["distrust"] and got["fan.net"]["distrust"] > 0


def test_page_links_are_absolute_only(spark):
    html = """<a href="/own"><a HREF='https://b.org/x?y'>, <a href=http://c.org/z>t</a> href="mailto:me" """
    pages = spark.createDataFrame([("http://a.org/", html), ("http://n.org/", None)], "url string, html string")
    assert [tuple(r) for r in urls.page_links(pages).collect()] == [
        ("http://a.org/", "https://b.org/x?y"), ("http://a.org/", "http://c.org/z")]


def test_rule_accuracies_are_found_from_votes_alone(spark):
    """Votes drawn from known shares give these shares' log odds back, whatever was assumed."""
    rng = np.random.default_rng(4)
    good = rng.random(60_000) < 0.7
    on_bad, on_good = np.array([[0.6, 0.02], [0.4, 0.05], [0.7, 0.1], [0.5, 0.03], [0.3, 0.01], [0.5, 0.08], [0.45, 0.04]]).T
    draw = rng.random((len(good), len(rules.RULES)))
    p_bad = np.where(good[:, None], on_good, on_bad)
    votes = np.where(draw < p_bad, rules.BAD, np.where(draw < p_bad + 0.1 * (1 - p_bad), rules.ABSTAIN, rules.GOOD))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    voted = spark.createDataFrame([(p.tolist(), int(n)) for p, n in zip(patterns, counts)], "votes array<int>, n long")
    model = rules.fit_rules(voted.select("votes", F.explode(F.sequence(F.lit(1), "n"))))
    for found, p, q in zip(model, on_bad, on_good):
        assert found[rules.BAD] == pytest.approx(np.log(q / p), abs=0.25)
        assert found[rules.GOOD] == pytest.approx(np.log((1 - q) / (1 - p)), abs=0.25)
    assert model[-1][0] == pytest.approx(np.log(0.7 / 0.3), abs=0.1)


def test_trust_equals_a_plain_pagerank(spark):
    rng = np.random.default_rng(6)
    links = {(a, b) for a, b in rng.integers(0, 25, (70, 2)).tolist() if a != b} | {(k, k + 1) for k in range(30, 60)}
    seeds = {0: (3, 0), 4: (1, 0), 7: (0, 2), 60: (0, 2)}
    got = {r["host"]: (r["trust"], r["distrust"]) for r in urls.host_trust(
        spark.createDataFrame([(f"h{k}", a, b) for k, (a, b) in seeds.items()], "host string, n_allow long, n_block long"),
        spark.createDataFrame([(f"http://h{a}/x", f"http://h{b}/y") for a, b in links], "source string, target string")).collect()}
    for kind in (0, 1):
        step = np.zeros((61, 61))
        for a, b in links:
            step[(b, a) if kind == 0 else (a, b)] = 1
        step /= np.maximum(1, step.sum(axis=0))
        start = np.array([seeds.get(k, (0, 0))[kind] for k in range(61)], float)
        start /= start.sum()
        want = np.linalg.solve(np.eye(61) - urls.DAMPING * step, (1 - urls.DAMPING) * start)
        assert all(got.get(f"h{k}", (0, 0))[kind] == pytest.approx(want[k], abs=urls.TOLERANCE) for k in range(61))
    assert got["h30"][1] > 0 == got["h30"][0]  # thirty links away from the blocked host
