"""Learned and statistical helpers for reviewing the taxonomy and the rules.

Everything runs as distributed Spark jobs: Spark ML for the classifier,
grouped counts for keyword mining and code suggestions, and mergeable
quantile sketches for the anomaly scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IDF, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcat.operators.rules import Rule
from spendcat.schema import AMOUNT, DESCRIPTION, EXCLUDED, KEY, L1, L2, L3, NAICS, PSC, PSC_CODE, VENDOR

TOKEN = r"[A-Z0-9]+"


def feature_tokens() -> Column:
    """Description words plus code, code group and industry tokens, as one bag of words."""
    words = F.regexp_extract_all(F.upper(F.coalesce(F.col(DESCRIPTION), F.lit(""))), F.lit(f"({TOKEN})"), 1)
    extra = F.array(
        F.concat(F.lit("PSC="), F.coalesce(F.col(PSC), F.lit("?"))),
        F.concat(F.lit("PSC1="), F.coalesce(F.substring(PSC, 1, 1), F.lit("?"))),
        F.concat(F.lit("PSC2="), F.coalesce(F.substring(PSC, 1, 2), F.lit("?"))),
        F.concat(F.lit("NAICS="), F.coalesce(F.col(NAICS), F.lit("?"))),
        F.concat(F.lit("NAICS2="), F.coalesce(F.substring(NAICS, 1, 2), F.lit("?"))),
    )
    return F.concat(words, extra)


@dataclass
class CategoryModels:
    """Shared text features plus one naive Bayes model and label index per level."""

    features: PipelineModel
    labels: dict[str, StringIndexerModel]
    models: dict[str, NaiveBayesModel]


def fit_category_models(mapped: DataFrame, num_features: int = 1 << 14) -> CategoryModels:
    """Train on rows the taxonomy maps: hashed term counts, IDF, multinomial naive Bayes."""
    rows = mapped.filter(F.col(L1).isNotNull() & F.col(L2).isNotNull()).withColumn("_tokens", feature_tokens())
    features = Pipeline(
        stages=[
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
        ]
    ).fit(rows)
    featured = features.transform(rows)
    labels, models = {}, {}
    for level in (L1, L2):
        indexer = StringIndexer(inputCol=level, outputCol="_label").fit(featured)
        train = indexer.transform(featured)
        labels[level] = indexer
        models[level] = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0).fit(train)
    return CategoryModels(features, labels, models)


def predict_categories(fitted: CategoryModels, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_<level>`` and ``confidence_<level>`` for levels 1 and 2."""
    out = fitted.features.transform(rows.withColumn("_tokens", feature_tokens()))
    for level in (L1, L2):
        names = F.array(*[F.lit(v) for v in fitted.labels[level].labels])
        scored = fitted.models[level].transform(out)
        out = scored.withColumn(f"predicted_{level}", names[F.col("prediction").cast("int")]).withColumn(
            f"confidence_{level}", F.array_max(vector_to_array("probability"))
        ).drop("prediction", "probability", "rawPrediction")
    return out.drop("_tokens", "_tf", "_features")


def category_accuracy(fitted: CategoryModels, held_out: DataFrame) -> DataFrame:
    """Share of held-out rows whose predicted level 1 and level 2 are right."""
    predicted = predict_categories(fitted, held_out)
    return predicted.agg(
        F.avg((F.col(f"predicted_{L1}") == F.col(L1)).cast("double")).alias("level_1_accuracy"),
        F.avg((F.col(f"predicted_{L2}") == F.col(L2)).cast("double")).alias("level_2_accuracy"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def exclusion_terms(categorized: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Description words that best separate excluded from in-scope rows.

    Every word is returned, the most telling first. Each row contributes its distinct words once; per word the excluded and
    in-scope row counts give a smoothed log-odds ratio. Words already among
    the exclusion rules' keywords are flagged.
    """
    rows = categorized.select(
        (F.col(L1) == EXCLUDED).alias("_excluded"),
        F.array_distinct(F.regexp_extract_all(F.upper(F.coalesce(DESCRIPTION, F.lit(""))), F.lit(r"([A-Z]+)"), 1)).alias("_w"),
    ).filter(F.col("_excluded").isNotNull())
    n_excluded_rows = rows.agg(F.count(F.when(F.col("_excluded"), F.lit(1)))).scalar()
    n_in_scope_rows = rows.agg(F.count(F.when(~F.col("_excluded"), F.lit(1)))).scalar()
    counts = rows.select("_excluded", F.explode("_w").alias("term")).groupBy("term").agg(
        F.count(F.when(F.col("_excluded"), F.lit(1))).alias("n_excluded"),
        F.count(F.when(~F.col("_excluded"), F.lit(1))).alias("n_in_scope"),
    )
    ne, ni = n_excluded_rows, n_in_scope_rows
    e, i = F.col("n_excluded"), F.col("n_in_scope")
    score = F.log((e + 0.5) / (ne - e + 0.5)) - F.log((i + 0.5) / (ni - i + 0.5))
    scored = counts.withColumn("log_odds", score)
    known = sorted({k.strip() for r in rules if r.rule_id and dict(r.assign).get(L1) == EXCLUDED for k in r.keywords})
    flagged = scored.withColumn("already_keyword", F.col("term").isin(*known))
    columns = ["term", "n_excluded", "n_in_scope", "log_odds", "already_keyword"]
    return flagged.select(*columns).orderBy(F.col("log_odds").desc(), F.col("term").asc())


def amount_anomalies(rows: DataFrame, group: str = PSC, threshold: float = 6.0) -> DataFrame:
    """Robust z-score of each amount within its group: distance to the median over 1.4826 MAD.

    Medians and MADs come from mergeable quantile sketches, so a group with
    a third of all rows is summarised inside each task first; the small
    per-group table then joins back.
    """
    valued = rows.filter(F.col(AMOUNT).isNotNull())
    medians = valued.groupBy(group).agg(
        F.count(F.lit(1)).alias("group_n"), F.percentile_approx(AMOUNT, 0.5, 10_000).alias("group_median")
    )
    with_median = valued.join(medians, group, "left")
    mads = with_median.groupBy(group).agg(
        F.percentile_approx(F.abs(F.col(AMOUNT) - F.col("group_median")), 0.5, 10_000).alias("group_mad")
    )
    stats = medians.join(mads, group)
    scored = valued.join(stats, group, "left")
    dev = F.abs(F.col(AMOUNT) - F.col("group_median"))
    scale = F.col("group_mad") * 1.4826
    score = F.when(scale > 0, dev / scale).when(dev == 0, F.lit(0.0))
    return scored.select(
        KEY, group, AMOUNT, "group_n", "group_median", "group_mad", score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def suggest_levels(valid_rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Level suggestions for codes missing from the taxonomy, from shared industries and vendors.

    Mapped rows give, per industry code and per vendor, the share of rows in
    each level triple. An unmapped code's rows vote with those shares, and
    its triples are ranked by their share of the votes. A code listed with
    several triples votes for each of them.
    """
    tax = taxonomy.select(PSC_CODE, L1, L2, L3).distinct()
    joined = valid_rows.join(tax, valid_rows[PSC] == tax[PSC_CODE], "left")
    feats = F.array(
        F.when(F.col(NAICS).isNotNull(), F.concat(F.lit("N|"), F.col(NAICS))),
        F.when(F.col(VENDOR).isNotNull(), F.concat(F.lit("V|"), F.col(VENDOR))),
    )
    featured = joined.select(PSC, PSC_CODE, L1, L2, L3, F.explode(F.array_compact(feats)).alias("feature"))
    mapped = featured.filter(F.col(PSC_CODE).isNotNull())
    per_triple = mapped.groupBy("feature", L1, L2, L3).agg(F.count(F.lit(1)).alias("_n"))
    per_feature = mapped.groupBy("feature").agg(F.count(F.lit(1)).alias("_total"))
    shares = per_triple.join(per_feature, "feature").select(
        "feature", L1, L2, L3, (F.col("_n") / F.col("_total")).alias("_share")
    )
    unmapped = featured.filter(F.col(PSC_CODE).isNull()).groupBy(PSC, "feature").agg(F.count(F.lit(1)).alias("_votes"))
    votes = unmapped.join(shares, "feature").groupBy(PSC, L1, L2, L3).agg(
        F.sum(F.col("_votes") * F.col("_share")).alias("_score")
    )
    n_rows = featured.filter(F.col(PSC_CODE).isNull()).groupBy(PSC).agg(F.count(F.lit(1)).alias("_feature_rows"))
    w = Window.partitionBy(PSC).orderBy(F.col("_score").desc(), F.col(L1).asc(), F.col(L2).asc(), F.col(L3).asc())
    ranked = votes.withColumn("rank", F.row_number().over(w))
    return ranked.join(n_rows, PSC).select(
        PSC, F.col("rank").cast("int").alias("rank"), L1, L2, L3,
        (F.col("_score") / F.col("_feature_rows")).alias("score"),
    )
