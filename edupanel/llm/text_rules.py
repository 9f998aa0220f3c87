"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Everything here is Spark column expressions and aggregates. The statistics of each text become a
vector; for each language and source a minimum-covariance-determinant estimate describes
the bulk of its documents, and a document far from that bulk is rejected. Every language and source has
its own centre, however few its documents; the fewer they are, the more of their spread is taken from
the language, and the language's from all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import staged

WHITE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The spread of the wider group counts like this many documents in a group's covariance: four statistics
# need many rows.
WIDER_ROWS = 100
# Share of a group that its estimate is fitted to, and the number of refitting steps.
CORE_SHARE = 0.75
STEPS = 3
PARTS = 32
# Spread that is normal in any group; keeps a statistic that is almost constant there from
# turning a single odd character into an outlier.
FLOORS = {"word_length": 0.06, "symbols": 0.05, "repeated_lines": 0.10, "repeated_words": 0.08}
# Squared Mahalanobis distance from which a document is rejected.
MAX_DISTANCE = 25.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Number of ``words`` inside a window of three words that occurs twice or more.

    Every window becomes one long with its hash above and its position below; sorting brings
    equal windows together. Neighbours count as equal only if their words are.
    """

    def covered(w: Column, size: Column) -> Column:
        code = lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(-size).bitwiseOR(i)
        codes = F.sort_array(F.transform(F.sequence(F.lit(0).cast("long"), F.size(w) - F.lit(3).cast("long")), code))

        def equal(a: Column, b: Column) -> Column:
            p, q = a.bitwiseAND(size - 1), b.bitwiseAND(size - 1)
            same_words = (w[p] == w[q]) & (w[p + 1] == w[q + 1]) & (w[p + 2] == w[q + 2])
            return (a.bitwiseAND(-size) == b.bitwiseAND(-size)) & same_words

        repeats = let(codes, lambda s: F.filter(s, lambda x, k: F.when(k > 0, equal(x, s[k - 1])).otherwise(False)
                                                | F.when(k < F.size(s) - 1, equal(x, s[k + 1])).otherwise(False)))
        places = F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(size - 1)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
        step = lambda a, p: F.struct(p.alias("last"), (a.total + F.least(F.lit(3), p - a.last)).alias("total"))
        return F.aggregate(places, start, step, lambda a: a.total)

    # A power of two above every position.
    size = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + 1.0))).cast("long")
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(F.struct(words.alias("w"), size.alias("size")), lambda x: covered(x.w, x.size)))


def text_statistics(docs: DataFrame, text_column: str = "text") -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) of the
    whole text. Words are separated by ASCII white space; a null text has none."""
    text = F.coalesce(docs[text_column], F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))


def _features() -> dict[str, Column]:
    """The transformed statistics; logarithms and square roots tame their long tails."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _with_group_values(rows: DataFrame, values: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with their group's row of ``values``. A group may hold much of all rows, so each is
    dealt out over PARTS partitions."""
    parts = F.explode(F.array(*[F.lit(i).cast("long") for i in range(PARTS)])).alias("part")
    spread = rows.withColumn("part", F.pmod(F.xxhash64("n_words", "word_chars"), F.lit(PARTS)))
    return spread.join(values.select("*", parts), ["group", "part"], how).drop("part")


def _estimates(rows: DataFrame) -> DataFrame:
    """Per group the mean (m_i) and the Cholesky factor (l_i_j) of the covariance of the features. The covariance
    is drawn towards that within the groups of the language, and this towards that within all groups."""
    names = list(FLOORS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    own = staged(rows.groupBy("group").agg(
        (F.count("*") - 1).alias("n"), *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) * F.count("*")).alias(f"c_{i}_{j}") for i, j in pairs]), "group-moments")
    sums = lambda of, to: [F.sum(f"{of}{x}").alias(f"{to}{x}") for x in ["n", *[f"c_{i}_{j}" for i, j in pairs]]]
    of_lang = own.groupBy(F.col("group.lang").alias("lang")).agg(*sums("", "lang_"))
    fit = own.join(of_lang, F.col("group.lang") == F.col("lang")).crossJoin(of_lang.agg(*sums("lang_", "all_")))
    for i, j in pairs:
        wider = F.col(f"all_c_{i}_{j}") / F.greatest("all_n", F.lit(1))
        for level in ("lang_", ""):
            wider = (F.col(f"{level}c_{i}_{j}") + WIDER_ROWS * wider) / (F.col(f"{level}n") + WIDER_ROWS)
        fit = fit.withColumn(f"c_{i}_{j}", wider)
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        value = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[names[i]] ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
        fit = fit.withColumn(f"l_{i}_{j}", value)
    return fit.select("group", *[f"m_{i}" for i in range(len(names))], *[f"l_{i}_{j}" for i, j in pairs])


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance from their group's estimate."""
    joined = _with_group_values(rows, fit, "left")
    for i, name in enumerate(FLOORS):
        known = sum((F.col(f"l_{i}_{j}") * F.col(f"y_{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", (F.col(name) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    total = reduce(lambda a, b: a + b, [F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(FLOORS))])
    return joined.select(*rows.columns, total.alias("distance"))


def covariance_outliers(rows: DataFrame) -> DataFrame:
    """``rows`` (group, a struct of lang and source; used; and the features) with column distance.

    Starts from the median of each feature, then refits mean and covariance to the CORE_SHARE of
    the ``used`` rows that lie nearest, STEPS times: each step lowers the determinant of the covariance.
    A group without used rows has no estimate; its distances are null.
    """
    used = rows.where("used")
    names = list(FLOORS)
    middle = used.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"m_{n}") for n in names])
    apart = reduce(lambda a, b: a + b, [F.pow((F.col(n) - F.col(f"m_{n}")) / FLOORS[n], 2) for n in names])
    near = _with_group_values(used, middle).select(*rows.columns, apart.alias("distance"))
    for _ in range(STEPS):
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        fit = staged(_estimates(_with_group_values(near, limits).where("distance <= limit")), "covariances")
        near = _distances(used, fit)
    return _distances(rows, fit)


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Judge every document by its text statistics.

    One row per input row: doc_id, the statistics, base_failed (fewer than MIN_WORDS words, or over
    MAX_REPEAT_PERCENT % of the words in repeated windows), kept, and distance. Documents that fail the
    fixed limits take no part in the estimates. Every language and source is judged by its own centre; the
    spread of a small one is drawn towards that of its language and of all documents. A null text has no words and fails; null
    languages and sources form groups of their own; an empty table gives no rows.
    """
    key = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("\0"))
    rows = docs.select(F.col(id_column).alias("doc_id"), key(lang_column).alias("lang"), key(source_column).alias("source"),
                       text_statistics(docs, text_column).alias("s"))
    rows = staged(rows.select("doc_id", "lang", "source", "s.*"), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    group = F.struct("lang", "source").alias("group")
    features = rows.select("*", group).withColumns(_features()).withColumn("used", ~F.col("base_failed"))
    judged = covariance_outliers(staged(features, "text-features"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "distance")
