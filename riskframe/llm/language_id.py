"""Page languages by Bayesian fusion of four kinds of evidence.

For each language, the log-probabilities of the visible text (a byte n-gram model learned from documents of known
language), of the language that the page's markup declares, and of the site it lies on are added up. How far markup can be
trusted, and which languages a site tends to have, is learned from the pages themselves: the text-only posteriors are
summed per declared language, per host, per site, per address suffix and overall. A level with few pages leans on the
level above it, so an unseen host inherits its site's mixture, and that its suffix's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import folded, let, map_arrow, slices, source, stored

CELLS = 1 << 16  # of the n-gram table
LANGUAGES_AT_ONCE = 200  # whose tables, half a megabyte each, the driver and a task hold
MOST_EVIDENCE = 40.0  # log-odds that a text alone can give; n-grams of one text aren't independent
DISCOUNT = 0.1  # what one more n-gram of the same text counts
PULL = 20.0  # pages by which a level leans on the one above
# Markup whose content isn't prose.
_HIDDEN = r"(?is)<(script|style|noscript|template|nav|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;"


def _cells(data: np.ndarray) -> np.ndarray:
    """Table cell of every run of three bytes, digits and marks left out of account."""
    letters = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    return code >> np.uint32(16)


def learn_text_model(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-probabilities of n-grams in each of ``languages``, from all ``docs`` (lang, text) in them."""
    numbers = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text")):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                if lang in numbers and len(data) > 2:
                    total.setdefault(numbers[lang], np.zeros(CELLS, np.int64))
                    total[numbers[lang]] += np.bincount(_cells(data), minlength=CELLS)
        for k, cells in total.items():
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), k)), pa.array(used), pa.array(cells[used])], names=["language", "cell", "n"])

    rows = map_arrow(docs.select("lang", folded(F.col("text")).alias("text")), count, "language long, cell long, n long")
    found = rows.groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()  # languages x cells at most
    table = np.full((len(languages), CELLS), 0.5)
    table[found["language"].to_numpy(int), found["cell"].to_numpy(int)] += found["n"].to_numpy(float)
    return np.log(table / table.sum(1, keepdims=True))


def text_scores(text: Column, model: np.ndarray) -> Column:
    """Log-likelihood of a text under each language of a model; all 0 for a text without letters."""

    @F.arrow_udf("array<double>")
    def scores(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            data = np.frombuffer(value.as_py() or b"", np.uint8)
            if len(data) < 3:
                rows.append([0.0] * len(model))
                continue
            seen = np.bincount(_cells(data), minlength=CELLS)
            used = np.flatnonzero(seen)
            rows.append((model[:, used] @ seen[used] * DISCOUNT).tolist())
        return pa.array(rows, pa.list_(pa.float64()))

    return scores(text)


def _posterior(logs: Column) -> Column:
    """Probabilities from log-weights."""
    weights = let(F.array_max(logs), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
    return let(weights, lambda w: let(F.aggregate(w, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(w, lambda x: x / total)))


def _mixtures(pages: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Summed text posteriors per group: one column per language and their total."""
    return pages.groupBy(*keys).agg(*(F.sum(F.get("by_text", F.lit(k))).alias(f"s{k}") for k in range(languages)), F.count("*").cast("double").alias("pages"))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every row of ``pages`` (page_id, url, html), learned from ``docs`` (lang, text).

    A page without text, markup or address gets what the others make likely; without any document of known language the
    result is NULL. Repeated rows each give a row.

    Columns: page_id, language, probability, by_text (the language that the text alone suggests), declared, host.
    """
    docs = docs.where("lang IS NOT NULL AND lang <> ''")
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    html, url = F.coalesce(F.col("html"), F.lit("")), F.lower(F.coalesce(F.col("url"), F.lit("")))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1)
    rows = pages.select(
        F.col("page_id").cast("long"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("site"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        folded(F.regexp_replace(html, _HIDDEN, " ")).alias("text"))
    if not languages:
        return rows.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("by_text"), "declared", "host")
    size = len(languages)
    rows = rows.withColumn("scores", F.array().cast("array<double>"))
    for first in range(0, size, LANGUAGES_AT_ONCE):
        block = languages[first : first + LANGUAGES_AT_ONCE]
        known = docs.where(F.col("lang").isin(block)) if len(block) < size else docs
        rows = rows.withColumn("scores", F.concat("scores", text_scores(F.col("text"), learn_text_model(known, block))))
        if first + LANGUAGES_AT_ONCE < size:
            rows = stored(rows, "page-scores")
    evidence = let(F.array_max("scores"), lambda top: F.transform("scores", lambda x: F.greatest(x - top, F.lit(-MOST_EVIDENCE))))
    rows = rows.withColumn("evidence", evidence).drop("text", "scores")
    rows = stored(rows.withColumn("by_text", _posterior(F.col("evidence"))), "page-evidence")

    # Each level's mixture, smoothed by the level above: (own sum + PULL * parent) / (own pages + PULL).
    smooth = lambda parent: [((F.col(f"s{k}") + PULL * parent(k)) / (F.col("pages") + PULL)).alias(f"p{k}") for k in range(size)]
    overall = _mixtures(rows, [], size).first()  # one row
    share = [((overall[f"s{k}"] or 0.0) + 1) / (overall.pages + size) for k in range(size)]
    level = _mixtures(rows, ["suffix"], size).select("suffix", *smooth(lambda k: F.lit(share[k])))
    above = ["suffix"]
    for key in ("site", "host"):
        level = _mixtures(rows, [*above, key], size).join(level, above).select(*above, key, *smooth(lambda k: F.col(f"p{k}")))
        above.append(key)
    level = stored(level.select(*above, F.array(*(F.log(f"p{k}") for k in range(size))).alias("prior")), "host-priors")

    # P(declared | language): how the pages of a language are spread over declared ones.
    declared = _mixtures(rows, ["declared"], size)
    kinds = declared.count()
    trust = declared.select("declared", F.array(*(F.log((F.col(f"s{k}") + 0.5) / ((overall[f"s{k}"] or 0.0) + 0.5 * kinds)) for k in range(size))).alias("markup"))
    trust = stored(trust, "markup-trust")

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = rows.join(trust, "declared").join(level, above).withColumn("fused", _posterior(add(add(F.col("evidence"), F.col("markup")), F.col("prior"))))
    names = F.array(*map(F.lit, languages))
    best = lambda p: F.get(names, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return fused.select("page_id", best(F.col("fused")).alias("language"), F.array_max("fused").alias("probability"), best(F.col("by_text")).alias("by_text"), "declared", "host")


def identify_pages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page."""
    return identify(source(spark, root, "pages"), source(spark, root, "documents"))
