"""Quality rules that people can read: a learnt, ordered list of thresholds on simple counts of a text.

A fixed base rule first rejects texts that are very short or mostly repeat themselves.  The other rules are learnt
by sequential covering.  One rule at a time is grown from labelled documents: a conjunction of thresholds that
covers documents marked bad and few good ones.  It is then pruned against documents it was not grown on, and the
documents it covers are set aside before the next rule is grown.  The finished list becomes one conditional
expression, so Spark judges the whole table without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.tables import read, sized
from panelrisk.session import cut_lineage

#: Labelled documents of each class that rules are learnt from at most, about.
MOST_OF_A_CLASS = 2000
#: Texts need so many words, and at most this percentage of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Values of each class between which thresholds are tried, for each statistic, and thresholds in one rule at most.
CUTS, MOST_CONDITIONS = 32, 4
#: Share of bad documents among those that a rule covers, on documents it was not grown on.
LEAST_PRECISION = 0.95
#: Bad documents that a rule must cover there.
LEAST_COVERED = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that rules may use, from the counts and these further ones: lines, capital letters, exclamation marks and distinct words.
STATISTICS: dict[str, Callable[[], Column]] = {
    "symbols_per_word": lambda: F.col("n_symbols") / F.col("n_words"),
    "mean_word_length": lambda: F.col("word_chars") / F.col("n_words"),
    "repeated_share": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "words_per_line": lambda: F.col("n_words") / F.col("n_lines"),
    "capital_share": lambda: F.col("n_capitals") / F.col("word_chars"),
    "exclamations_per_word": lambda: F.col("n_exclamations") / F.col("n_words"),
    "distinct_words": lambda: F.col("n_distinct") / F.sqrt("n_words"),
}

SPACE = r"[\x20\x09-\x0D]"


class Condition(NamedTuple):
    """``statistic`` above or up to ``threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.threshold if self.above else F.col(self.statistic) <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more, from the words' hashes."""

    def windows(h: Column) -> Column:
        part = lambda start: F.slice(h, F.lit(start), F.size(h) - 2)
        pair = lambda a, b: F.xxhash64(a, b)
        return F.zip_with(F.zip_with(part(1), part(2), pair), part(3), pair)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return _let(placed, lambda rows: F.size(F.array_distinct(F.flatten(F.transform(twice(rows), lambda at: F.array(at, at + 1, at + 2))))))

    def twice(rows: Column) -> Column:
        none = F.array().cast("array<int>")
        same = lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])).otherwise(none)
        return F.array_distinct(F.flatten(F.zip_with(F.slice(rows, F.lit(1), F.size(rows) - 1), F.slice(rows, F.lit(2), F.size(rows) - 1), same)))

    found = lambda h: _let(windows(h), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return _let(hashes, lambda h: F.when(F.size(h) > 3, found(h)).otherwise(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``counts`` to every row of ``docs`` (text, ...): whole numbers that describe the text; an existing column is replaced.

    ``n_words``: runs of characters other than space and the control characters 9 to 13; ``word_chars``: characters in
    them; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in three-word windows found twice or more.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    words = F.filter(F.split(text, SPACE + "+"), lambda word: word != "")
    by_line = _let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("distinct")))
    by_word = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda h: F.struct(F.size(h).alias("n"), F.size(F.array_distinct(h)).alias("distinct"), _repeated_words(h).alias("repeated")),
    )
    held = docs.withColumn("counts", F.struct(by_line.alias("line"), by_word.alias("word")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    numbers = {
        "n_words": F.col("counts.word.n"),
        "word_chars": F.length(text) - count(SPACE),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": F.col("counts.line.n") - F.col("counts.line.distinct"),
        "n_repeat_words": F.col("counts.word.repeated"),
        "n_lines": F.col("counts.line.n"),
        "n_capitals": count(r"\p{Lu}"),
        "n_exclamations": count("!"),
        "n_distinct": F.col("counts.word.distinct"),
    }
    return held.withColumn("counts", F.struct(*(number.cast("long").alias(name) for name, number in numbers.items())))


def _statistics() -> Column:
    """The statistics that rules use, as a struct; 0 where a text has no words."""
    held = lambda make: F.coalesce(make(), F.lit(0.0))
    return F.struct(*(held(make).alias(name) for name, make in STATISTICS.items()))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


def _grow(x: np.ndarray, bad: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> list[tuple[int, bool, float]]:
    """Thresholds added one by one while they raise the information about bad rows, until no good row is covered."""
    inside, rule = np.ones(len(x), bool), []
    while len(rule) < MOST_CONDITIONS and (inside & ~bad).any():
        share = weight[inside & bad].sum() / weight[inside].sum()
        best = (1e-9, None, None)
        for feature, points in enumerate(cuts):
            for point in points:
                for above in (True, False):
                    chosen = inside & ((x[:, feature] > point) == above)
                    hit = weight[chosen & bad].sum()
                    if hit:
                        gain = hit * (np.log2(hit / weight[chosen].sum()) - np.log2(share))
                        if gain > best[0]:
                            best = (gain, (feature, above, point), chosen)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def _covers(rule: list[tuple[int, bool, float]], x: np.ndarray) -> np.ndarray:
    covered = np.ones(len(x), bool)
    for feature, above, point in rule:
        covered &= (x[:, feature] > point) == above
    return covered


def _cut_points(column: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Thresholds half way between neighbouring values, so that a rule keeps its distance from both classes."""
    values = [np.quantile(part, np.linspace(0, 1, CUTS + 1)) for part in (column[bad], column[~bad]) if len(part)]
    values = np.unique(np.concatenate([np.zeros(0), *values]))
    return (values[1:] + values[:-1]) / 2


def learn_rules(x: np.ndarray, bad: np.ndarray, weight: np.ndarray, names: list[str]) -> list[list[Condition]]:
    """Rules for bad rows of ``x``, in the order in which they apply; two thirds of the rows grow them, the others prune them."""
    cuts = [_cut_points(column, bad) for column in x.T]
    growing, rules = np.random.default_rng(0).permutation(len(x)) % 3 > 0, []
    open_ = np.ones(len(x), bool)
    while (open_ & growing & bad).any():
        rows = open_ & growing
        rule = _grow(x[rows], bad[rows], weight[rows], cuts)
        tested = open_ & ~growing

        def worth(length: int) -> tuple[float, float, int]:
            covered = _covers(rule[:length], x) & tested
            hit, all_ = weight[covered & bad].sum(), weight[covered].sum()
            return (hit / all_ if (covered & bad).sum() >= LEAST_COVERED else 0.0, hit, -length)

        length = max(range(1, len(rule) + 1), key=worth, default=0)
        if not length or worth(length)[0] < LEAST_PRECISION:
            break
        rules.append([Condition(names[feature], above, float(point)) for feature, above, point in rule[:length]])
        open_ &= ~_covers(rule[:length], x)
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = MOST_OF_A_CLASS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of labelled documents that pass the base rule, whether they are bad, and how many documents each stands for.

    About ``most`` documents of each class are drawn by a hash of their id, so a rare class stays whole.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 0).alias("bad"))
    marks = cut_lineage(marks)
    shares = {row.bad: min(1.0, most / row.n) for row in marks.groupBy("bad").agg(F.count("*").alias("n")).collect()}
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.when(F.col("bad"), shares.get(True, 1.0)).otherwise(shares.get(False, 1.0))
    marks = cut_lineage(marks.where(drawn <= share).select(F.col("doc_id").alias("marked"), "bad", (1 / share).alias("weight")))
    found = text_counts(docs.select("doc_id", "text").join(sized(marks), F.col("doc_id") == F.col("marked")))
    found = found.where(~base_failed(F.col("counts.n_words"), F.col("counts.n_repeat_words"))).select("doc_id", "bad", "weight", "counts.*")
    rows = found.select("doc_id", "bad", "weight", _statistics().alias("statistics")).limit(4 * most).collect()
    rows.sort(key=lambda row: (row.doc_id, row.statistics))
    x = np.array([row.statistics for row in rows], float).reshape(len(rows), len(STATISTICS))
    return x, np.array([row.bad for row in rows], bool), np.array([row.weight for row in rows], float)


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add ``verdict`` to every row of ``docs`` (text, ...); an existing one is replaced.

    It holds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, and ``rule``: the first learnt rule that rejects the
    text, in words, null if none does.  Null, empty and blank texts fail the base rule.
    """
    counted = text_counts(docs.select(F.struct("*").alias("row"), "text")).select("row", "counts.*")
    counted = counted.select("row", *COUNTS, _statistics().alias("statistics")).select("row", *COUNTS, "statistics.*")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    rule = F.lit(None).cast("string")
    for conditions in reversed(rules):
        holds = conditions[0].column()
        for condition in conditions[1:]:
            holds &= condition.column()
        rule = F.when(holds, " and ".join(map(str, conditions))).otherwise(rule)
    judged = counted.select("row", *COUNTS, failed.alias("base_failed"), F.when(~failed, rule).alias("rule"))
    verdict = F.struct(*COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "verdict"), verdict.alias("verdict"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with its counts and whether the rules keep it."""
    docs = read(spark, folder, "documents")
    rules = learn_rules(*labelled_statistics(docs, read(spark, folder, "labels")), list(STATISTICS))
    return judge(docs.select("doc_id", "text"), rules).select("doc_id", "verdict.*")
