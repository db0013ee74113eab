"""Verdicts on web addresses: rules first, and a classifier over segmented names for the rest.

Host names often run words together.  Each part of a host is split into words by the most
probable path (Viterbi) under word frequencies counted in the pages' own text.  Multinomial
naive Bayes over the words of host and path then tells unwanted addresses from wanted ones.  It
learns from all addresses: unwanted are those whose host has one of a few listed words, and
from their other words it learns which further hosts are alike.

Defined cases: a null address or one without `://` has an empty host and path and is allowed;
a host of unknown letters is one word.
"""

from __future__ import annotations

import re
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written

#: Verdicts by host and path; a rule holds for subdomains too, and the longest that fits wins.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
#: Words in a host name that mark an unwanted site.
UNWANTED = (
    "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "malware", "phishing",
    "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
#: Share of all words that a listed word has at least when names are split.
LISTED_SHARE = 1e-5
#: Words of up to so many letters are looked up whole, longer ones by their first letters.
HEAD = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Lower-cased host, and path, of an address."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host, path, rules: dict[str, str]) -> F.Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits.append(F.when(here, F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def counted(words: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
    """Sums of the counts of each word, as a written table, and the totals.

    `words` has a column word and columns of counts.
    """
    columns = [c for c in words.columns if c != "word"]
    counts = written(words.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)), name)
    return counts, [x or 0 for x in counts.agg(*(F.sum(c) for c in columns)).first()]


def text_words(pages: DataFrame) -> DataFrame:
    """Words of the pages' visible text with their number in each page (word, n)."""
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " "))
    word = F.explode(F.split(text, r"[^\p{L}]+")).alias("word")
    return pages.select(word).where(F.length("word") > 0).withColumn("n", F.lit(1))


class Segmenter:
    """Splits names into words by the most probable path under word frequencies."""

    def __init__(self, counts: dict[str, int], total: int):
        self.total = max(total, 1)
        self.score = {word: log(n / self.total) for word, n in counts.items() if n}
        self.lengths = sorted({len(word) for word in self.score})

    def words(self, name: str) -> tuple[str, ...]:
        found = []
        for run in re.findall(r"[^\W\d_]+|\d+", name.lower()):
            found += ["0"] if run[0].isdigit() else self.split(run)
        return tuple(found)

    def split(self, run: str) -> list[str]:
        """The best path through a run of letters.

        An unknown word may have any length; each letter makes it ten times less likely.  So the
        best place for one to start is the same for all ends, and is kept along the way.
        """
        best, back = [0.0], [0]
        start, start_score = 0, 0.0
        for end in range(1, len(run) + 1):
            options = [(start_score - log(self.total) - end * log(10), start)]
            for length in self.lengths:
                if length <= end and (score := self.score.get(run[end - length:end])) is not None:
                    options.append((best[end - length] + score, end - length))
            score, place = max(options)
            best.append(score)
            back.append(place)
            if score + end * log(10) > start_score + 1e-9:
                start, start_score = end, score + end * log(10)
        words, end = [], len(run)
        while end:
            words.append(run[back[end]:end])
            end = back[end]
        return words[::-1]


def split_names(names: DataFrame, counts: DataFrame, total: int, listed: tuple[str, ...]) -> DataFrame:
    """Splits distinct names (name) into words under the counts of all words (word, n): name, words.

    Every part of a name is looked up in the table of counts, so a worker only holds the counts
    that the name at hand needs.  Names have far more parts than their table's size tells, so these
    joins are sorted ones: none may send the parts to all workers.
    """
    names = written(names.withColumn("name_id", F.monotonically_increasing_id()), "names")
    least = int(total * LISTED_SHARE) + 1
    places = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.substring("name", i, F.lit(HEAD)))
    spelled = names.where(~F.col("name").rlike(r"^\p{Nd}"))  # numbers are no words
    heads = spelled.select("name_id", "name", F.posexplode(places).alias("at", "head"))
    sizes = F.sequence(F.lit(1), F.length("head"))
    parts = heads.select("name_id", F.explode(F.transform(sizes, lambda n: F.left("head", n))).alias("word"))
    long_words = counts.where(F.length("word") > HEAD).select("word", "n", F.left("word", F.lit(HEAD)).alias("head"))
    there = F.substring("name", F.col("at") + 1, F.length("word")) == F.col("word")
    found = parts.join(counts.hint("merge"), "word").select("name_id", "word", "n").unionByName(
        heads.where(F.length("head") == HEAD).join(long_words.hint("merge"), "head").where(there).select("name_id", "word", "n")
    )
    known = found.groupBy("name_id").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, numbers: pd.Series) -> pd.Series:
        def one(name, words, numbers):
            found = {} if words is None else dict(zip(words, map(int, numbers)))
            found |= {word: max(found.get(word, 0), least) for word in listed if word in name}
            return list(Segmenter(found, total).words(name))

        return pd.Series([one(*x) for x in zip(names, words, numbers)], dtype=object)

    joined = names.join(known, "name_id", "left")
    return written(joined.select("name", split("name", "known.word", "known.n").alias("words")), "split-names")


def segmented(urls: DataFrame, counts: DataFrame, total: int, listed: tuple[str, ...]) -> DataFrame:
    """Adds to addresses (row_id, host, path and others) the words of host and path: host_words, path_words.

    The last part of a host name, which many sites share, is left out.
    """
    runs = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|\p{Nd}+)"), F.lit(1))
    own = F.regexp_replace("host", r"(?s)\A(.+)\.[^.]*\z", "$1")
    in_host = lambda value, names: F.transform(names, lambda x: F.struct(F.lit(value).alias("in_host"), x.alias("name")))
    parts = F.posexplode(F.concat(in_host(True, runs(own)), in_host(False, runs(F.col("path"))))).alias("place", "part")
    parts = urls.select("row_id", parts).select("row_id", "place", "part.*")
    words = split_names(parts.select("name").distinct(), counts, total, listed)
    # Every name has its words; a left join never sends the many parts to all workers.
    found = parts.join(words, "name", "left").groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "in_host", "words"))).alias("parts")
    )
    chosen = lambda keep: F.coalesce(F.flatten(F.filter("parts", keep)["words"]), F.array().cast("array<string>"))
    return urls.join(found, "row_id", "left").select(
        *urls.columns, chosen(lambda x: x["in_host"]).alias("host_words"), chosen(lambda x: ~x["in_host"]).alias("path_words")
    )


def tokens(host_words, path_words) -> F.Column:
    """Words of an address for the classifier; those of host and path count apart."""
    return F.concat(
        F.transform(host_words, lambda w: F.concat(F.lit("host "), w)),
        F.transform(path_words, lambda w: F.concat(F.lit("path "), w)),
    )


def unwanted_odds(urls: DataFrame, listed: tuple[str, ...]) -> DataFrame:
    """Adds the log odds that an address (row_id, tokens, host_words) is unwanted: odds.

    All words count, however rare.  Each gets one occurrence more, divided between unwanted and
    wanted addresses as all words are; so the odds do not shift with the size of the table.
    """
    marked = F.arrays_overlap("host_words", F.array(*map(F.lit, listed))).cast("long")
    labelled = urls.select("tokens", marked.alias("unwanted"))
    sites = labelled.agg(F.count(F.lit(1)), F.sum("unwanted")).first()
    all_sites, unwanted_sites = sites[0], sites[1] or 0
    words = labelled.select(F.explode("tokens").alias("word"), F.lit(1).alias("n"), "unwanted")
    counts, totals = counted(words, "address-words")
    share = (totals[1] + 1) / (totals[0] + 2)
    bad, good = F.col("unwanted") / share + 1, (F.col("n") - F.col("unwanted")) / (1 - share) + 1
    weights = counts.select("word", (F.log(bad) - F.log(good)).alias("weight"))
    prior = log((unwanted_sites + 1) / (all_sites - unwanted_sites + 1))
    # Every word has its weight; a left join never sends the many words to all workers.
    sums = urls.select("row_id", F.explode("tokens").alias("word")).join(weights, "word", "left").groupBy("row_id").agg(
        F.sum("weight").alias("weight")
    )
    # Rounded, as the order of a sum's terms varies between runs.
    odds = F.round(F.coalesce("weight", F.lit(0.0)) + prior, 9)
    return urls.join(sums, "row_id", "left").select(*urls.columns, odds.alias("odds"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Verdicts on pages (page_id, url, html): page_id, host, path, rule, verdict, odds and host_words."""
    counts, totals = counted(text_words(pages), "text-words")
    host, path = host_and_path(F.col("url").cast("string"))
    urls = pages.select(F.monotonically_increasing_id().alias("row_id"), "page_id", host.alias("host"), path.alias("path"))
    urls = segmented(written(urls, "addresses"), counts, totals[0], unwanted)
    urls = written(urls, "segmented-addresses").withColumn("tokens", tokens("host_words", "path_words"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else F.lit(None)
    by_words = F.when((F.col("odds") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    judged = unwanted_odds(urls, unwanted).withColumn("rule", rule)
    verdict = F.coalesce(verdicts[F.col("rule")], by_words) if rules else by_words
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "odds", "host_words")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge(read_table(spark, data_dir, "pages"))
