"""Models on the warehouse: readmission risk, next-year high cost, utilization segments.

Features are assembled with DataFrame joins and window functions (a member's
earlier stays come from a running window, never from the next admission),
and models are fitted with Spark ML on the executors. Trained models and
their area under the ROC curve are saved below the shared output folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.intervals import running_by_block
from carelake.plans.costs import member_utilization_profile, member_year_costs
from carelake.plans.marts import admission_fact, member_dimension, readmissions
from carelake.plans.staging import stage_beneficiaries
from carelake.schemas import FLAG_COLUMNS
from carelake.session import cut_lineage, output_path, release, write_table


def _num(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str], label: str,
                   model_dir: str) -> tuple[DataFrame, bool]:
    """``score`` with each row's chance of ``label``, and whether the fit converged."""
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    model.write().overwrite().save(model_dir)
    scored = model.transform(score).withColumn("score", vector_to_array("probability")[1])
    return scored, model.stages[-1].summary.totalIterations < lr.getMaxIter()


def _auc(scored: DataFrame, label: str) -> float | None:
    labelled = scored.where(F.col(label).isNotNull())
    if labelled.select(label).distinct().count() < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(labelled.withColumn(label, F.col(label).cast("double")))


def _save_metric(spark: SparkSession, path: str, name: str, auc: float | None,
                 converged: bool) -> None:
    spark.createDataFrame([(name, auc, converged)], "model string, area_under_roc double, converged boolean") \
        .write.mode("overwrite").parquet(path)


# --- 30-day readmission risk -----------------------------------------------------


def stay_features(readm: DataFrame, adm: DataFrame, members: DataFrame) -> DataFrame:
    """Eligible stays with features from the index stay, the member's earlier
    stays and the member dimension."""
    stays = readm.join(adm.select(F.col("beneficiary_id"), F.col("claim_id").alias("index_claim_id"),
                                  "total_claim_payment", "segment_count"),
                       ["beneficiary_id", "index_claim_id"])
    # Earlier stays in admission order, summed per admission day and joined
    # with earlier days (no task holds a whole member).
    history = running_by_block(
        stays, ["beneficiary_id"], "index_admission_date",
        [F.col("index_discharge_date").asc_nulls_last(), F.col("index_claim_id")],
        [("_prior_stays", "sum", F.lit(1), False),
         ("_prior_readmits", "sum", F.col("is_30d_readmit").cast("int"), False),
         ("_prior_discharge", "max", F.col("index_discharge_date"), False)])
    feats = history.select(
        "beneficiary_id", "index_claim_id", "index_admission_date", "is_transfer_or_overlap",
        F.col("is_30d_readmit").cast("double").alias("label"),
        _num("index_length_of_stay").alias("los"),
        F.log1p(F.greatest(_num("total_claim_payment"), F.lit(0.0))).alias("log_paid"),
        _num("segment_count").alias("segments"),
        F.col("_prior_stays").cast("double").alias("prior_stays"),
        F.col("_prior_readmits").cast("double").alias("prior_readmits"),
        F.coalesce(F.datediff("index_admission_date", "_prior_discharge"), F.lit(3650)).cast("double")
        .alias("days_since_prior"),
    )
    m = members.select("beneficiary_id", _num("age_at_2010").alias("age"),
                       F.when(F.col("sex") == "F", 1.0).otherwise(0.0).alias("female"),
                       _num("chronic_condition_count").alias("conditions"),
                       *[F.col(f).cast("double").alias(f) for f in FLAG_COLUMNS])
    return feats.join(m, "beneficiary_id", "left").na.fill(0.0)


RISK_FEATURES = ["los", "log_paid", "segments", "prior_stays", "prior_readmits", "days_since_prior",
                 "age", "female", "conditions", *FLAG_COLUMNS]


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that an eligible 2010 stay is followed by a 30-day readmission,
    from a model trained on stays admitted before 2010."""
    adm = admission_fact(spark, data_dir)
    feats = stay_features(readmissions(adm), adm, member_dimension(spark, data_dir))
    feats = write_table(feats.where(~F.col("is_transfer_or_overlap")),
                        output_path(spark, "models", "readmission_risk", "features"))
    train = feats.where(F.col("index_admission_date") < F.lit("2010-01-01").cast("date"))
    score = feats.where(F.year("index_admission_date") == 2010)
    scored, converged = _fit_and_score(train, score, RISK_FEATURES, "label",
                                       output_path(spark, "models", "readmission_risk", "model"))
    scored = write_table(scored.select("beneficiary_id", "index_claim_id", "score", "label"),
                         output_path(spark, "models", "readmission_risk", "scores"))
    _save_metric(spark, output_path(spark, "models", "readmission_risk", "metrics"), "readmission_risk",
                 _auc(scored, "label"), converged)
    return scored.select("beneficiary_id", "index_claim_id", "score")


# --- next-year high cost -----------------------------------------------------------


def high_cost_labels(costs: DataFrame, share: float = 0.10) -> DataFrame:
    """Per member and year: high cost when total paid reaches the year's top ``share`` cut.

    The cut is the year's (1 - share) quantile from a mergeable sketch, so no
    year is ever sorted in one task; members at the cut count as high cost.
    """
    cuts = costs.groupBy("year").agg(
        F.percentile_approx(F.col("total_paid").cast("double"), 1.0 - share, 100_000).alias("cut"))
    return costs.join(cuts, "year").select(
        "beneficiary_id", "year", (F.col("total_paid").cast("double") >= F.col("cut")).cast("double")
        .alias("high_cost"))


def member_year_features(costs: DataFrame, members: DataFrame, year: int) -> DataFrame:
    c = costs.where(F.col("year") == year).select(
        "beneficiary_id", *[F.log1p(F.greatest(_num(k), F.lit(0.0))).alias(k)
                            for k in ("inpatient_paid", "outpatient_paid", "carrier_paid", "drug_cost",
                                      "total_paid")])
    m = (members.where(F.col("calendar_year") == year).distinct()
         .select("beneficiary_id", _num("part_a_months").alias("part_a"), _num("part_d_months").alias("part_d"),
                 _num("hmo_months").alias("hmo"),
                 (F.lit(year) - F.year("birth_date")).cast("double").alias("age"),
                 *[F.col(f).cast("double").alias(f) for f in FLAG_COLUMNS])
         .dropDuplicates(["beneficiary_id"]))
    return m.join(c, "beneficiary_id", "left").na.fill(0.0)


COST_FEATURES = ["inpatient_paid", "outpatient_paid", "carrier_paid", "drug_cost", "total_paid",
                 "part_a", "part_d", "hmo", "age", *FLAG_COLUMNS]


def high_cost_member_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a member enrolled in 2009 is in the top tenth of paid amounts in 2010,
    from a model trained on 2008 features and 2009 outcomes."""
    costs = write_table(member_year_costs(spark, data_dir), output_path(spark, "models", "high_cost", "costs"))
    members = stage_beneficiaries(spark, data_dir)
    labels = high_cost_labels(costs)

    def labelled(feature_year: int) -> DataFrame:
        f = member_year_features(costs, members, feature_year)
        lab = labels.where(F.col("year") == feature_year + 1).select("beneficiary_id", "high_cost")
        return f.join(lab, "beneficiary_id", "left").withColumn("high_cost", F.coalesce("high_cost", F.lit(0.0)))

    scored, converged = _fit_and_score(labelled(2008), labelled(2009), COST_FEATURES, "high_cost",
                                       output_path(spark, "models", "high_cost", "model"))
    scored = write_table(scored.select("beneficiary_id", "score", "high_cost"),
                         output_path(spark, "models", "high_cost", "scores"))
    _save_metric(spark, output_path(spark, "models", "high_cost", "metrics"), "high_cost",
                 _auc(scored, "high_cost"), converged)
    return scored.select("beneficiary_id", "score")


# --- utilization segments -------------------------------------------------------------

UTILIZATION = ("inpatient_stays", "outpatient_claims", "carrier_claims", "drug_fills", "total_paid")


def utilization_features(profile: DataFrame, costs: DataFrame) -> DataFrame:
    paid = costs.groupBy("beneficiary_id").agg(F.sum("total_paid").alias("total_paid"))
    j = profile.join(paid, "beneficiary_id", "left")
    logs = j.select("beneficiary_id", *[F.log1p(F.greatest(_num(c), F.lit(0.0))).alias(c) for c in UTILIZATION])
    stats = logs.agg(*[F.avg(c).alias(f"m_{c}") for c in UTILIZATION],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in UTILIZATION])
    # The statistics are one row; broadcasting it is bounded.
    z = logs.crossJoin(F.broadcast(stats)).select(
        "beneficiary_id", *[F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
                            .otherwise(0.0).alias(c) for c in UTILIZATION])
    return z


def lloyd_refine(assigned: DataFrame, k: int) -> DataFrame:
    """Move each point to its nearest centroid (the mean of its cluster) until no
    point moves, so every member ends at least as close to its own centroid
    as to any other.

    The k centroids are pivoted into one row and broadcast (a bounded size);
    each round is one pass over the points plus an aggregation into k groups,
    with no shuffle of the points themselves.
    """
    current = stage = cut_lineage(assigned)
    while True:
        cents = current.groupBy().pivot("cluster", list(range(k))).agg(
            *[F.avg(c).alias(c) for c in UTILIZATION])
        cents = cents.select(*[F.col(f"{j}_{c}").alias(f"c{j}_{c}") for j in range(k) for c in UTILIZATION])
        with_c = current.crossJoin(F.broadcast(cents))
        dist = []
        for j in range(k):
            d = F.lit(0.0)
            for c in UTILIZATION:
                d = d + (F.col(c) - F.col(f"c{j}_{c}")) ** 2
            dist.append(F.when(F.col(f"c{j}_{UTILIZATION[0]}").isNotNull(), d))
        best = F.least(*dist)
        own = F.lit(None).cast("double")
        for j in range(k):
            own = F.when(F.col("cluster") == j, dist[j]).otherwise(own)
        choice = F.lit(None).cast("int")
        for j in reversed(range(k)):
            choice = F.when(dist[j] == best, F.lit(j)).otherwise(choice)
        nxt = with_c.select("beneficiary_id", *UTILIZATION, F.col("cluster").alias("old"),
                            F.when(own <= best + F.lit(1e-12), F.col("cluster")).otherwise(choice)
                            .alias("cluster"))
        nxt = cut_lineage(nxt)
        moved = nxt.where(F.col("cluster") != F.col("old")).limit(1).count()
        release(stage)
        stage = nxt
        current = nxt.drop("old")
        if moved == 0:
            break
    return current


def member_utilization_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Five utilization segments from standardized log counts and costs (k-means)."""
    feats = utilization_features(member_utilization_profile(spark, data_dir), member_year_costs(spark, data_dir))
    feats = write_table(feats, output_path(spark, "models", "utilization", "features"))
    vec = VectorAssembler(inputCols=list(UTILIZATION), outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    model.write().overwrite().save(output_path(spark, "models", "utilization", "model"))
    assigned = model.transform(vec).select("beneficiary_id", *UTILIZATION, F.col("cluster").cast("int"))
    refined = lloyd_refine(assigned, k)
    return refined.select("beneficiary_id", F.col("cluster").cast("int"))
