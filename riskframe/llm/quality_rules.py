"""Quality rules: fixed limits on a text's statistics, then robust outlier detection per language and source.

A group's typical document is described by a minimum-covariance-determinant estimate: the mean and covariance of the part
of the group that lies closest together, found by alternating between estimating them and picking the closest documents
anew. Junk makes up less than that part, so it can't shift or widen the estimate that it is measured against. Everything
is built from DataFrame aggregations and column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import let, source, stored

LEAST_WORDS = 50
CORE_SHARE = 0.75  # of a group, which the estimate describes
STEPS = 4
LEAST_GROUP = 200  # documents; a smaller group is judged by its language's estimate, or else by the whole corpus's
# Squared distance beyond which a document is rejected, in units in which the core's median is the chi-squared median.
MOST_DISTANCE = 70.0
CHI2_MEDIAN = 4.351  # of five degrees of freedom
# Statistic, its transformation to a roughly symmetric scale, and the least standard deviation assumed for it.
STATISTICS: dict[str, tuple[Callable[[Column], Column], float]] = {
    "word_length": (F.log, 0.05),
    "symbol_share": (F.sqrt, 0.03),
    "duplicate_line_share": (F.sqrt, 0.15),
    "repeat_share": (F.sqrt, 0.10),
    "line_words": (F.log, 0.50),
}
WORD = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    Windows are sorted by their hash, so repeated ones are neighbours; each then covers up to three words, fewer where
    the next repeated window begins earlier.
    """
    windows = lambda w: F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    same = lambda s: F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False)))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x)
    found = let(words, lambda w: let(
        F.sort_array(F.slice(windows(w), F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))),
        lambda s: let(F.sort_array(F.transform(same(s), lambda x: x.i)), covered)))
    return found.cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, one row per row of ``docs``; a NULL text has none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("t"))
        .select(
            "doc_id", "lang", "source",
            F.length(F.regexp_replace("t", WORD, "")).cast("long").alias("word_chars"),
            (F.length("t") - F.length(F.regexp_replace("t", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("l"),
            let(F.array_remove(F.split("t", WORD), ""), lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated"))).alias("w"),
        )
        .select(
            "doc_id", "lang", "source", F.col("w.words").cast("long").alias("n_words"), "word_chars", "n_symbols",
            F.col("l.repeated").cast("long").alias("n_dup_lines"), F.col("w.repeated").alias("n_repeat_words"), F.col("l.lines").cast("long").alias("n_lines"))
    )


def _vector(rows: DataFrame) -> DataFrame:
    """Add the transformed statistics x0, x1, ..."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    raw = {
        "word_length": F.greatest("word_chars", F.lit(1)) / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "line_words": words / lines,
    }
    return rows.withColumns({f"x{k}": scale(raw[name]) for k, (name, (scale, _)) in enumerate(STATISTICS.items())})


def _groups(rows: DataFrame, least: int) -> DataFrame:
    """Add ``group``, which judges a row, and ``informs``, the groups whose estimates the row is part of.

    A row is judged by its language and source, only its language, or the whole corpus, by how many documents there are
    that pass the fixed limits: only these make up an estimate.
    It informs each of the three that judges any row.
    """
    counts = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    languages = counts.groupBy(F.col("lang").alias("l_")).agg(F.sum("n").alias("in_lang"), F.min("n").alias("smallest"))
    corpus = F.lit(not languages.where(F.col("in_lang") < least).isEmpty())
    by_source, by_language = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    large_source, large_language = F.col("n") >= least, F.col("in_lang") >= least
    key = F.when(large_source, F.concat(F.lit("source "), by_source)).when(large_language, F.concat(F.lit("language "), by_language)).otherwise("")
    informs = F.array_compact(F.array(
        F.when(large_source, F.concat(F.lit("source "), by_source)),
        F.when(large_language & (F.col("smallest") < least), F.concat(F.lit("language "), by_language)),
        F.when(corpus, "")))
    named = counts.join(languages, F.col("lang").eqNullSafe(F.col("l_")))
    named = stored(named.select("l_", F.col("source").alias("s_"), key.alias("group"), informs.alias("informs")), "quality-groups")
    return rows.join(named, F.col("lang").eqNullSafe(F.col("l_")) & F.col("source").eqNullSafe(F.col("s_"))).drop("l_", "s_")


def _estimate(core: DataFrame) -> DataFrame:
    """Per group: the mean m<i> and the Cholesky factor c<i><j> of the covariance of the rows of ``core``."""
    size, floors = len(STATISTICS), [floor for _, floor in STATISTICS.values()]
    pairs = list(combinations_with_replacement(range(size), 2))
    sums = core.groupBy("group").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(size)),
        *(F.covar_pop(f"x{j}", f"x{i}").alias(f"v{j}{i}") for i, j in pairs))
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"v{i}{j}") + F.lit(floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"c{i}{k}") * F.col(f"c{j}{k}")
            sums = sums.withColumn(f"c{i}{j}", F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 4))) if i == j else rest / F.col(f"c{j}{j}"))
    return sums.drop(*(f"v{j}{i}" for i, j in pairs))


def _distances(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance from the group's estimate, by forward substitution."""
    found = rows.join(estimates, "group", how)
    for i in range(len(STATISTICS)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"c{i}{k}") * F.col(f"y{k}")
        found = found.withColumn(f"y{i}", rest / F.col(f"c{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    return found.select(*rows.columns, distance.alias("distance"))


def quality_rules(docs: DataFrame, most_distance: float = MOST_DISTANCE, least_group: int = LEAST_GROUP) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source); extra columns are ignored.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows. ``kept``: the text passed
    that and isn't an outlier of its group. NULL languages and sources form groups of their own. Repeated rows each get
    a verdict. The estimates are fitted on the rows that pass the fixed limits; if none does, nothing is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(_vector(text_statistics(docs)).withColumn("base_failed", failed), "quality-statistics")
    rows = _groups(rows, least_group)
    fit = stored(rows.where("NOT base_failed").select(F.explode("informs").alias("group"), *(f"x{k}" for k in range(len(STATISTICS)))), "quality-vectors")
    middle = [F.percentile_approx(f"x{k}", F.lit(0.5), F.lit(1000)).alias(f"m{k}") for k in range(len(STATISTICS))]
    spread = {f"c{i}{j}": F.lit(floor if i == j else 0.0) for i, (_, floor) in enumerate(STATISTICS.values()) for j in range(i + 1)}
    estimates = fit.groupBy("group").agg(*middle).withColumns(spread)
    for step in range(STEPS):
        measured = _distances(fit, estimates)
        limit = measured.groupBy("group").agg(F.percentile_approx("distance", F.lit(CORE_SHARE), F.lit(1000)).alias("limit"))
        estimates = stored(_estimate(measured.join(limit, "group").where("distance <= limit")), f"quality-estimates-{step}")
    # Half of a group's good documents lie within the chi-squared median; rescaling makes distances of groups comparable.
    scale = _distances(fit, estimates).groupBy("group").agg(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("median"))
    scale = stored(scale.select(F.col("group").alias("g"), F.greatest(F.col("median") / CHI2_MEDIAN, F.lit(1.0)).alias("scale")), "quality-scale")
    found = _distances(rows, estimates, "left").join(scale, F.col("group") == F.col("g"), "left")
    near = F.coalesce(F.col("distance") <= most_distance * F.col("scale"), F.lit(False))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), (F.col("distance") / F.col("scale")).alias("distance"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' verdict on every document."""
    return quality_rules(source(spark, root, "documents"))
