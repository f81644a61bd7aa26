"""Estimate buyers' gender from the words in the titles of the products they order.

The model is a calibrated naive Bayes classifier, fitted from counts in a fixed number of passes. Buyers are
hashed into folds. Each fold is scored with out-of-fold word weights and calibrated on the next fold, whose
calibration scores use weights that exclude both folds. This prevents labels from leaking into their own fold's
scores, so labelled buyers can be used for out-of-sample evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import hash_bucket
from tillstream.functions.numbers import sum_money, share
from tillstream.functions.text import tokens
from tillstream.functions.values import or_zero
from tillstream.runtime import materialise

FOLDS = 6

_GENDERS = ("M", "F")

# Pseudo-count of buyers used to smooth each word's gender distribution toward the overall distribution.
_PRIOR_BUYERS = 20


def _buyer_words(
    order_lines_df: DataFrame, users_df: DataFrame, num_folds: int
) -> DataFrame:
    """Return each buyer's distinct title words, label and fold. A missing title counts as one empty word."""
    labels_df = users_df.filter(F.col("gender").isin(*_GENDERS)).selectExpr(
        "id AS user_id", "gender AS known_gender"
    )
    return (
        order_lines_df.dropna(subset="user_id")
        .select("user_id", F.explode_outer(tokens("sku_name")).alias("word"))
        .fillna("", "word")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.collect_list("word").alias("words"),
            hash_bucket("user_id", num_folds).alias("fold"),
        )
        .join(labels_df, "user_id", "left")
    )


def _compute_word_weights(buyers_df: DataFrame, num_folds: int) -> DataFrame:
    """Compute log odds ratios for 'M' per word and fold: one excluding that fold, one also excluding the previous."""

    def aggregate_by_fold(gender: str, sql_template: str) -> Column:
        return F.array(
            *(F.expr(sql_template.format(fold=fold)) for fold in range(num_folds))
        ).alias(gender)

    # For each word, columns M and F hold arrays of per-fold buyer counts for that gender.
    count_exprs = (
        aggregate_by_fold(
            gender, f"count_if(known_gender = '{gender}' AND fold = {{fold}})"
        )
        for gender in _GENDERS
    )
    counts_df = materialise(
        buyers_df.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    totals = counts_df.agg(
        *(
            aggregate_by_fold(gender, f"coalesce(sum({gender}[{{fold}}]), 0D)")
            for gender in _GENDERS
        )
    ).first()

    def compute_weight(*excluded_folds: Column) -> Column:
        def sum_training_folds(fold_counts: Column) -> Column:
            return sum(fold_counts[fold] for fold in range(num_folds)) - sum(
                fold_counts[fold] for fold in excluded_folds
            )

        male_count, female_count = (
            sum_training_folds(F.col(gender)) for gender in _GENDERS
        )
        male_total, female_total = (
            sum_training_folds(F.lit(totals[gender])) + 1 for gender in _GENDERS
        )
        smoothing = _PRIOR_BUYERS / (male_total + female_total)
        return F.log(
            (male_count / male_total + smoothing)
            / (female_count / female_total + smoothing)
        )

    fold = F.col("fold")
    return counts_df.withColumn(
        "fold", F.explode(F.lit(list(range(num_folds))))
    ).select(
        "word",
        "fold",
        compute_weight(fold).alias("weight"),
        compute_weight(fold, F.pmod(fold - 1, num_folds)).alias("trial_weight"),
    )


def _fit_calibrations(scored_df: DataFrame, num_folds: int) -> DataFrame:
    """Fit each fold's score-to-log-odds mapping as a linear discriminant on the next fold's ``trial_score``."""
    male_score, female_score = (
        F.when(F.col("known_gender") == gender, F.col("trial_score"))
        for gender in _GENDERS
    )
    male_count = F.count(male_score)
    female_count = F.count(female_score)
    pooled_variance = F.try_divide(
        male_count * F.var_pop(male_score) + female_count * F.var_pop(female_score) + 1,
        male_count + female_count,
    )
    slope = (F.avg(male_score) - F.avg(female_score)) / pooled_variance
    intercept = F.log((male_count + 1) / (female_count + 1)) - or_zero(
        slope * (F.avg(male_score) + F.avg(female_score)) / 2
    )
    target_fold = F.pmod(F.col("fold") - 1, num_folds).alias("fold")
    return scored_df.groupBy(target_fold).agg(
        or_zero(slope).alias("slope"), intercept.alias("offset")
    )


def estimate_gender(
    order_lines_df: DataFrame, users_df: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Return each buyer's recorded gender (if M or F) and estimated ``male_probability``."""
    buyers_df = materialise(_buyer_words(order_lines_df, users_df, num_folds))

    def compute_score(weight_col: str) -> Column:
        # Words in a title are highly correlated, so normalise by the square root of the word count.
        return or_zero(F.sum(weight_col)) / F.sqrt(F.count("*"))

    scored_df = materialise(
        buyers_df.withColumn("word", F.explode_outer("words"))
        .join(_compute_word_weights(buyers_df, num_folds), ["word", "fold"], "left")
        .groupBy("user_id", "known_gender", "fold")
        .agg(
            compute_score("weight").alias("score"),
            compute_score("trial_weight").alias("trial_score"),
        )
    )
    return scored_df.join(
        F.broadcast(_fit_calibrations(scored_df, num_folds)), "fold", "left"
    ).select(
        "user_id",
        "known_gender",
        (
            1 / (1 + F.exp(-or_zero(F.col("offset") + F.col("slope") * F.col("score"))))
        ).alias("male_probability"),
    )


def apportion_sales(order_lines_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
    """Return daily sales by recorded gender and the male share, allocating unlabelled sales by ``male_probability``.

    Sales without a buyer have no estimate and are excluded.
    """
    known_gender = F.col("known_gender")
    spent = F.col("spent")
    male_weight = F.coalesce((known_gender == "M").cast("double"), "male_probability")
    return (
        order_lines_df.dropna(subset="create_date")
        .groupBy("create_date", "user_id")
        .agg(sum_money("split_total_amount").alias("spent"))
        .join(estimates_df, "user_id")
        .groupBy("create_date")
        .agg(
            sum_money(F.when(known_gender == "M", spent)).alias("male_amount"),
            sum_money(F.when(known_gender == "F", spent)).alias("female_amount"),
            sum_money(F.when(known_gender.isNull(), spent)).alias("unrecorded_amount"),
            share(F.sum(spent * male_weight), F.sum(spent)).alias("male_share"),
        )
    )
