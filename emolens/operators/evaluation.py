"""Classification metrics from a table of true and predicted class ids.

Everything starts from the confusion counts, one partial aggregation over the
scored rows; the metrics are then computed on that tiny table.  Macro F1 is
the plain mean over classes seen as a label or a prediction (not MLlib's
support-weighted ``f1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def confusion_matrix(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(
        F.col(label_col).cast("int").alias("label"), F.col(prediction_col).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def accuracy(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n`` scored rows and ``accuracy``, the share with prediction = label."""
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.try_divide(F.count_if(F.col(label_col) == F.col(prediction_col)), F.count(F.lit(1))).cast("double").alias("accuracy"),
    )


def per_class_counts(confusion: DataFrame) -> DataFrame:
    """tp, fp, fn and support per class seen as a label or a prediction."""
    as_label = confusion.select(
        F.col("label").alias("cls"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0).alias("fn"),
        F.col("n").alias("support"),
    )
    as_pred = confusion.select(
        F.col("prediction").alias("cls"),
        F.lit(0).cast("bigint").alias("tp"),
        F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0).alias("fp"),
        F.lit(0).cast("bigint").alias("fn"),
        F.lit(0).cast("bigint").alias("support"),
    )
    return as_label.unionByName(as_pred).groupBy("cls").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "support")]
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_scores(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class; each 0 when its denominator is 0."""
    return counts.select(
        "*",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def macro_f1(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: the unweighted mean of per-class F1."""
    scores = class_scores(per_class_counts(confusion_matrix(scored, label_col, prediction_col)))
    return scores.agg(F.coalesce(F.avg("f1"), F.lit(0.0)).alias("macro_f1"))


def classification_report(
    scored: DataFrame,
    names: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Per-class precision, recall, F1 and support for the dictionary's classes,
    then the ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    counts = per_class_counts(confusion_matrix(scored, label_col, prediction_col))
    classes = names.select(F.col("label_id").alias("cls"), "name")
    # Full join: dictionary classes without rows still get a report row, and
    # classes outside the dictionary still count towards accuracy and support.
    table = class_scores(
        classes.join(counts, "cls", "full").fillna(0, ["tp", "fp", "fn", "support"])
    )
    named = F.col("name").isNotNull()
    weight = F.col("support").cast("double")
    # The per-class table has one row per class: gather it into one row, then
    # explode every report row from that single aggregate, so the scored rows
    # are read (and a model applied) once.
    summary = table.agg(
        F.sort_array(F.collect_list(F.when(named, F.struct("cls", "name", "precision", "recall", "f1", "support")))).alias("classes"),
        F.sum("support").cast("bigint").alias("all"),
        _ratio(F.sum("tp"), F.sum("support")).alias("acc"),
        F.avg(F.when(named, F.col("precision"))).alias("mp"),
        F.avg(F.when(named, F.col("recall"))).alias("mr"),
        F.avg(F.when(named, F.col("f1"))).alias("mf"),
        _ratio(F.sum(F.when(named, F.col("precision") * weight)), F.sum(F.when(named, weight))).alias("wp"),
        _ratio(F.sum(F.when(named, F.col("recall") * weight)), F.sum(F.when(named, weight))).alias("wr"),
        _ratio(F.sum(F.when(named, F.col("f1") * weight)), F.sum(F.when(named, weight))).alias("wf"),
    )
    null = F.lit(None).cast("double")
    total = F.coalesce(F.col("all"), F.lit(0)).cast("bigint")

    def row(name, precision, recall, f1, support):
        return F.struct(
            name.alias("row"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), support.alias("support")
        )

    per_class = F.transform(
        "classes",
        lambda c: row(c["name"], c["precision"], c["recall"], c["f1"], c["support"].cast("bigint")),
    )
    fixed = F.array(
        row(F.lit("accuracy"), null, null, F.col("acc"), total),
        row(F.lit("macro avg"), F.col("mp"), F.col("mr"), F.col("mf"), total),
        row(F.lit("weighted avg"), F.col("wp"), F.col("wr"), F.col("wf"), total),
    )
    return summary.select(F.explode(F.concat(per_class, fixed)).alias("r")).select("r.*")
