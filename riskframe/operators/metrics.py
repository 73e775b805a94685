"""Classifier evaluation over scored rows, computed as Spark aggregations.

Every function takes a frame of scored rows with a model name, a 0/1 label
and a probability (column names are parameters) and returns one frame per
metric, per model. All ranking metrics derive from one *threshold table*: for
each model and distinct score t (descending), the positives and negatives
scoring exactly t and the cumulative true and false positives at t.

The cumulative sums need the distinct scores in order. A single window per
model would put every distinct score of a model into one task, so the scores
are first cut into buckets at approximate quantiles of that model's distinct
scores: running sums are taken within each bucket (one task per bucket) and
the totals of the buckets above are added as an offset from a small table of
bucket totals. The result is exact; the quantiles only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def clean_scores(scored: DataFrame, prob: str = "probability") -> DataFrame:
    """Scored rows without NULL, NaN or infinite probabilities."""
    return scored.where(_finite(F.col(prob)))


def threshold_decision(scored: DataFrame, threshold: float = 0.15, prob: str = "probability") -> DataFrame:
    """Adds ``decision`` = 1 when the probability is at least ``threshold``."""
    return scored.withColumn("decision", (F.col(prob) >= F.lit(threshold)).cast("int"))


def top_scored(scored: DataFrame, k: int = 3, model: str = "model", key: str = "sk_id_curr",
               prob: str = "probability") -> DataFrame:
    """The ``k`` highest-scored rows per model (ties by smaller key), with their rank.

    The filter on the row number lets Spark keep only ``k`` rows per model in
    each partition before the shuffle (a grouped limit), so a model's rows are
    never gathered in one task.
    """
    w = Window.partitionBy(model).orderBy(F.col(prob).desc(), F.col(key).asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def threshold_table(scored: DataFrame, model: str = "model", label: str = "target", prob: str = "probability",
                    buckets: int = BUCKETS) -> DataFrame:
    """Per model and distinct score: n_pos, n_neg, tp, fp, fn, tn, step, P and N.

    ``step`` numbers the distinct scores from 1 in descending order; ``P`` and
    ``N`` are the model's positives and negatives.
    """
    is_pos = (F.col(label) == 1).cast("long")
    distinct = scored.groupBy(model, prob).agg(
        F.sum(is_pos).alias("n_pos"), F.sum(1 - is_pos).alias("n_neg")
    )
    if buckets > 1:
        qs = [i / buckets for i in range(1, buckets)]
        # One row per model holding its cut points: a table bounded by models x buckets.
        cuts = distinct.groupBy(model).agg(F.percentile_approx(prob, qs, 10 * buckets).alias("_cuts"))
        bucketed = distinct.join(F.broadcast(cuts), model).withColumn(
            "_bucket", F.size(F.filter("_cuts", lambda c: c > F.col(prob)))
        ).drop("_cuts")
    else:
        bucketed = distinct.withColumn("_bucket", F.lit(0))
    per_bucket = bucketed.groupBy(model, "_bucket").agg(
        F.sum("n_pos").alias("_bp"), F.sum("n_neg").alias("_bn"), F.count(F.lit(1)).alias("_bs")
    )
    above = Window.partitionBy(model).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(model)
    offsets = per_bucket.select(
        model,
        "_bucket",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_fp0"),
        F.coalesce(F.sum("_bs").over(above), F.lit(0)).alias("_step0"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    in_bucket = Window.partitionBy(model, "_bucket").orderBy(F.col(prob).desc())
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (
        bucketed.join(F.broadcast(offsets), [model, "_bucket"])
        .withColumn("tp", F.col("_tp0") + F.sum("n_pos").over(running))
        .withColumn("fp", F.col("_fp0") + F.sum("n_neg").over(running))
        .withColumn("step", (F.col("_step0") + F.row_number().over(in_bucket)).cast("int"))
    )
    return table.select(
        F.col(model).alias("model"),
        F.col(prob).cast("double").alias("threshold"),
        "n_pos",
        "n_neg",
        "tp",
        "fp",
        (F.col("P") - F.col("tp")).alias("fn"),
        (F.col("N") - F.col("fp")).alias("tn"),
        "step",
        "P",
        "N",
    )


def score_threshold_table(table: DataFrame) -> DataFrame:
    return table.select("model", "threshold", "n_pos", "n_neg", "tp", "fp", "fn", "tn")


def _class_totals(table: DataFrame) -> DataFrame:
    return table.groupBy("model").agg(F.first("P").alias("P"), F.first("N").alias("N"))


def roc_curve(table: DataFrame) -> DataFrame:
    start = _class_totals(table).select(
        "model", F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    points = table.select(
        "model", "step", "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    return start.unionByName(points)


def roc_auc(table: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ranked right, ties counting half."""
    pairs = F.sum(F.col("n_neg").cast("double") * (F.col("tp") - F.col("n_pos") / 2.0))
    return table.groupBy("model").agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.try_divide(pairs, F.first("P").cast("double") * F.first("N"))).alias("auc_roc")
    )


def pr_curve(table: DataFrame) -> DataFrame:
    start = _class_totals(table).select(
        "model", F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    points = table.select(
        "model", "step", "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    )
    return start.unionByName(points)


def pr_auc(table: DataFrame) -> DataFrame:
    """Trapezoids between consecutive precision-recall points, from (recall 0, precision 1)."""
    tp_a = F.col("tp") - F.col("n_pos")
    fp_a = F.col("fp") - F.col("n_neg")
    prec_a = F.when(tp_a + fp_a == 0, F.lit(1.0)).otherwise(tp_a / (tp_a + fp_a))
    prec_b = F.col("tp") / (F.col("tp") + F.col("fp"))
    area = F.try_divide(F.col("n_pos"), F.col("P")) * (prec_a + prec_b) / 2.0
    return table.groupBy("model").agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.sum(area)).alias("auc_pr")
    )


def ks_statistic(table: DataFrame) -> DataFrame:
    gap = F.try_divide(F.col("tp"), F.col("P")) - F.try_divide(F.col("fp"), F.col("N"))
    return table.groupBy("model").agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0), F.greatest(F.max(gap), F.lit(0.0))).alias("ks")
    )


def gini(table: DataFrame) -> DataFrame:
    return roc_auc(table).withColumn("gini", 2 * F.col("auc_roc") - 1)


def ranking_metrics(table: DataFrame) -> DataFrame:
    """auc_roc, auc_pr, ks and gini per model in one aggregation of the threshold table."""
    tp_a = F.col("tp") - F.col("n_pos")
    fp_a = F.col("fp") - F.col("n_neg")
    prec_a = F.when(tp_a + fp_a == 0, F.lit(1.0)).otherwise(tp_a / (tp_a + fp_a))
    prec_b = F.col("tp") / (F.col("tp") + F.col("fp"))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    auc = F.try_divide(F.sum(F.col("n_neg").cast("double") * (F.col("tp") - F.col("n_pos") / 2.0)), F.first("P").cast("double") * F.first("N"))
    return table.groupBy("model").agg(
        F.when(both, auc).alias("auc_roc"),
        F.when(both, F.sum(F.try_divide(F.col("n_pos"), F.col("P")) * (prec_a + prec_b) / 2.0)).alias("auc_pr"),
        F.when(both, F.greatest(F.max(F.try_divide(F.col("tp"), F.col("P")) - F.try_divide(F.col("fp"), F.col("N"))), F.lit(0.0))).alias("ks"),
    ).withColumn("gini", 2 * F.col("auc_roc") - 1)


def confusion_counts(scored: DataFrame, threshold: Column | float = 0.15, model: str = "model",
                     label: str = "target", prob: str = "probability") -> DataFrame:
    """tp, fp, fn, tn per model when a row is predicted 1 at ``probability >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.coalesce(F.col(prob) >= t, F.lit(False))
    pos = F.col(label) == 1
    return scored.groupBy(model).agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    ).withColumnRenamed(model, "model")


def confusion_matrix(scored: DataFrame, threshold: float = 0.15, **cols) -> DataFrame:
    counts = confusion_counts(scored, threshold, **cols)
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)"
    return counts.select("model", F.expr(cells)).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def _ratio0(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def decision_metrics(counts: DataFrame) -> DataFrame:
    """precision, recall and F1 of class 1 from confusion counts; 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _ratio0(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.15, **cols) -> DataFrame:
    c = confusion_counts(scored, threshold, **cols)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1, f1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn), _ratio0(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp), _ratio0(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    null = F.lit(None).cast("double")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, _ratio0(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _ratio0(p0 * s0 + p1 * s1, total), _ratio0(r0 * s0 + r1 * s1, total),
            _ratio0(f0 * s0 + f1 * s1, total), total),
    )
    return c.select("model", F.inline(rows))


def best_f1_threshold(table: DataFrame) -> DataFrame:
    """Per model the score with the largest F1 (smallest score on ties) and its F1, precision, recall."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("P"))
    scored = table.where(F.col("P") > 0).select(
        "model", "threshold", precision.alias("precision"), recall.alias("recall")
    ).withColumn("f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-9))
    best = scored.groupBy("model").agg(
        F.max_by(F.struct("threshold", "f1", "precision", "recall"), F.struct("f1", -F.col("threshold"))).alias("b")
    ).select("model", "b.*")
    models = _class_totals(table).select("model")
    return models.join(best, "model", "left").select("model", "threshold", "f1", "precision", "recall")


def compare_models(scored: DataFrame, table: DataFrame, threshold: float = 0.15, **cols) -> DataFrame:
    """Ranking metrics and decision metrics at ``threshold``, ranked by ROC area."""
    decisions = decision_metrics(confusion_counts(scored, threshold, **cols))
    joined = ranking_metrics(table).join(decisions, "model")
    # One row per model: a window over the whole (tiny) table ranks them.
    order = Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("model"))
    return joined.select(
        "model", "auc_roc", "auc_pr", "precision", "recall", "f1_score", "ks", "gini",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def compare_at_best_threshold(scored: DataFrame, table: DataFrame, model: str = "model", **cols) -> DataFrame:
    """Ranking metrics, and decision metrics at each model's own best-F1 threshold."""
    best = best_f1_threshold(table).select(F.col("model").alias(model), F.col("threshold").alias("_t"))
    # One row per model, so the threshold table joins as a broadcast.
    with_t = scored.join(F.broadcast(best), model)
    decisions = decision_metrics(confusion_counts(with_t, F.col("_t"), model=model, **cols))
    joined = ranking_metrics(table).join(decisions, "model").join(
        best.withColumnRenamed(model, "model"), "model"
    )
    return joined.select(
        "model", "auc_roc", "auc_pr", "precision", "recall", "f1_score", "ks", "gini",
        F.col("_t").alias("threshold"),
    )
