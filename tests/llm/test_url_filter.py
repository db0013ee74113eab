import random
from itertools import combinations
from math import log

import pytest

from tickstream.llm.tables import written
from tickstream.llm.url_filter import Segmenter, judge, split_names

# Made-up pages; the text gives the words that host names are split into.
TEXT = "<p>cheap casino win money garden flowers news daily weather</p>" * 5
URLS = {
    "https://Shop.Example.NET/en/1?x=1": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
    "http://other.net/a#b": ("other.net", "/a", "net/", "block"),
    "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
    "http://x.org/fr/2": ("x.org", "/fr/2", "org/fr/", "allow"),
    "http://x.org?u=http://y.net/": ("x.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [*URLS, "http://moneycasino.example.com/win", "http://wincheapmoney.example.com/win"]
    urls += [f"http://cheapmoneycasino{i}.example.com/win" for i in range(30)]
    urls += [f"http://dailyflowers{i}.example.com/garden" for i in range(30)]
    rows = [(i, url, TEXT if i % 2 else None, "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, odds string")
    return {urls[r.page_id]: r for r in judge(pages).collect()}


def test_rules_hosts_and_paths(verdicts):
    for url, expected in URLS.items():
        r = verdicts[url]
        assert (r.host, r.path, r.rule, r.verdict) == expected, url


def test_classifier_blocks_alike_sites_only(verdicts):
    assert verdicts["http://moneycasino.example.com/win"].verdict == "block"
    assert verdicts["http://wincheapmoney.example.com/win"].verdict == "block"  # no listed word
    assert verdicts["http://dailyflowers3.example.com/garden"].verdict == "allow"


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_most_probable_words():
    segmenter = Segmenter({"cheap": 5, "pills": 3, "pill": 4, "s": 1}, 100)
    assert segmenter.words("cheappills-24") == ("cheap", "pills", "0")
    assert segmenter.words("qqqq") == ("qqqq",)
    assert segmenter.words("q" * 50_000) == ("q" * 50_000,)
    assert Segmenter({}, 0).words("unknown") == ("unknown",)


def test_paths_equal_brute_force():
    """Made-up frequencies of short words; every way to split a run is scored."""
    draw = random.Random(1)
    for _ in range(200):
        counts = {"".join(draw.choices("ab", k=draw.randint(1, 5))): draw.randint(1, 30) for _ in range(4)}
        run = "".join(draw.choices("abc", k=9))

        def score(words):
            return sum(log(counts[w] / 200) if w in counts else -log(200) - len(w) * log(10) for w in words)

        ways = []
        for size in range(len(run)):
            for cuts in combinations(range(1, len(run)), size):
                ways.append([run[a:b] for a, b in zip((0, *cuts), (*cuts, len(run)))])
        assert score(Segmenter(counts, 200).split(run)) == pytest.approx(max(map(score, ways)))


def test_words_of_any_length(spark):
    """Made-up pages whose text has words of over 20 letters that hosts run together."""
    first, second = "donaudampfschifffahrtsgesellschaft", "rechtsschutzversicherungsgesellschaften"
    text = f"<p>{first} {second} flowers " * 20
    pages = spark.createDataFrame([(1, f"http://{first}{second}flowers.example.com/", text)], "page_id long, url string, html string")
    assert judge(pages).first().host_words == [first, second, "flowers", "example"]


def test_rare_words_count_in_a_large_table(spark):
    """Made-up addresses with over 100,000 words each in texts and addresses; few name casinos."""
    long_path = "/garden" * 400
    urls = [f"http://dailyflowers.example.com{long_path}" for _ in range(600)]
    urls += ["http://casino.example.com/zebra", "http://quietzebra.example.com/zebra"]
    rows = [(i, url, "<p>" + "daily flowers example " * 200) for i, url in enumerate(urls)]
    rows.append((len(rows), None, "<p>quiet zebra"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in judge(pages).collect()}
    assert found[600].verdict == "block" and found[0].verdict == "allow"
    assert found[601].host_words == ["quiet", "zebra", "example"]


def test_parts_of_names_are_not_sent_to_all_workers(spark):
    """Made-up names in a small table: their parts are far more than its size tells."""
    names = spark.createDataFrame([(f"{'flowers' * 9}{i}",) for i in range(3)] + [("4711",)], "name string")
    counts = written(spark.createDataFrame([("flowers", 5), ("garden" * 4, 2)], "word string, n long"), "counts")
    joins = []

    plain = type(names).join

    def join(self, other, *args):
        joined = plain(self, other, *args)
        if {"word", "n"} <= set(other.columns):
            joins.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(names), "join", join)
        found = {r.name: r.words for r in split_names(names, counts, 7, ()).collect()}
    assert len(joins) == 2 and not any("BroadcastHashJoin" in plan for plan in joins)
    assert found["4711"] == ["0"] and found["flowers" * 9 + "1"] == ["flowers"] * 9 + ["0"]
