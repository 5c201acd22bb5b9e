"""Learned models over the star schema: customer segments and opportunity win probabilities.

Training runs on Spark ML; only model parameters (four centroids, model coefficients) ever
reach the driver."""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators import metrics as M
from tallyloom.plans.gold import SalesStar
from tallyloom.sources.tables import new_warehouse, shared_dir

SEGMENTS = 4
FEATURES = ("log_revenue", "log_orders")


def customer_features(star: SalesStar) -> DataFrame:
    """Per dimension customer with at least one order fact: log(1 + max(revenue, 0)) and
    log(1 + orders), revenue summing non-NULL amounts (0 when all are NULL)."""
    per_customer = star.order_lines.groupBy("customer_id").agg(
        F.coalesce(F.sum("order_amt"), F.lit(0)).alias("__rev"), M.rows().alias("__n")
    )
    joined = star.dim_customer.select("customer_id").join(per_customer, "customer_id")
    return joined.select(
        "customer_id",
        F.log1p(F.greatest(F.col("__rev").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("__n").cast("double")).alias("log_orders"),
    )


def _nearest(centroids) -> Column:
    """Index (0-based) of the nearest centroid by Euclidean distance, ties to the lower index.
    The centroids are a handful of literals, so no join is needed."""
    dist = [
        (F.col(FEATURES[0]) - F.lit(c[0])) ** 2 + (F.col(FEATURES[1]) - F.lit(c[1])) ** 2 for c in centroids
    ]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def _means(features: DataFrame, centroids) -> list:
    rows = features.groupBy(_nearest(centroids).alias("__s")).agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    means = [list(c) for c in centroids]
    for r in rows:
        means[r["__s"]] = [r[FEATURES[0]], r[FEATURES[1]]]
    return means, {r["__s"] for r in rows}


def kmeans_fixed_point(features: DataFrame, k: int = SEGMENTS, seed: int = 7) -> list:
    """Centroids of a Lloyd fixed point: every cluster non-empty, every centroid the mean of its
    members, every point nearest its own centroid. Spark ML's k-means|| gives the start; exact
    Lloyd rounds then run until no point changes cluster."""
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="__v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=50, tol=0.0).fit(assembled)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        means, used = _means(features, centroids)
        if len(used) < len(centroids):
            # Restart each empty cluster at a point of its own, farthest from all centroids in use.
            # Once every point is a centroid there is nothing to restart at: fewer clusters remain.
            taken = [means[i] for i in sorted(used)]
            gap = F.array_min(F.array(*[sum((F.col(FEATURES[j]) - F.lit(c[j])) ** 2 for j in range(2)) for c in taken]))
            far = features.select(*FEATURES, gap.alias("gap")).where("gap > 0").distinct().orderBy(F.desc("gap"), *FEATURES)
            centroids = taken + [[r[FEATURES[0]], r[FEATURES[1]]] for r in far.limit(len(means) - len(taken)).collect()]
            continue
        changed = features.where(_nearest(centroids) != _nearest(means)).limit(1).count()
        centroids = means
        if changed == 0:
            break
    return sorted(centroids, key=lambda c: (c[0], c[1]))


def customer_segments_frame(star: SalesStar, k: int = SEGMENTS) -> DataFrame:
    spark = star.order_lines.sparkSession
    shared_dir(spark)
    features = customer_features(star).checkpoint(eager=True)
    centroids = kmeans_fixed_point(features, k)
    segment = _nearest(centroids)
    cent_rev = F.element_at(F.array(*[F.lit(c[0]) for c in centroids]), segment + 1)
    cent_ord = F.element_at(F.array(*[F.lit(c[1]) for c in centroids]), segment + 1)
    return features.select(
        "customer_id",
        "log_revenue",
        "log_orders",
        (segment + 1).cast("int").alias("segment"),
        cent_rev.alias("centroid_revenue"),
        cent_ord.alias("centroid_orders"),
    )


# -- win model -----------------------------------------------------------------------------

FOLDS = 5


def opportunity_training_frame(star: SalesStar) -> DataFrame:
    """Opportunity facts with the label (won 1, lost 0, else NULL) and the model inputs: rep
    key, state, amount and creation date. Status and phase are never inputs."""
    opp = star.opportunities_fact
    label = F.when(F.col("status") == M.WON, 1).when(F.col("status") == M.LOST, 0)
    amount = F.col("amount").cast("double")
    return opp.select(
        "opportunity_id",
        label.cast("int").alias("label"),
        F.concat(F.lit("rep:"), F.coalesce(F.col("sales_rep_key").cast("string"), F.lit("none"))).alias("rep"),
        F.concat(F.lit("state:"), F.coalesce(F.col("state"), F.lit("none"))).alias("deal_state"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.when(amount.isNull(), 1.0).otherwise(0.0).alias("amount_missing"),
        F.coalesce(F.year("date").cast("double"), F.lit(2023.0)).alias("year"),
        F.pmod(F.xxhash64("opportunity_id"), F.lit(FOLDS)).alias("fold"),
    )


def _stored(model: LogisticRegressionModel, path: str) -> LogisticRegressionModel:
    """The model as read back from ``path``. A freshly fitted one holds its training summary and through it
    the session, which can't be sent to executors once it has observed a write."""
    model.save(path)
    return LogisticRegressionModel.load(path)


def win_probabilities_frame(star: SalesStar, folds: int = FOLDS) -> DataFrame:
    """Cross-fitted logistic regression: the rows of each fold (split by opportunity id, so all
    rows of an id share a fold) are scored by a model trained on the labelled rows of the other
    folds, so no labelled row is scored by a model that saw its label."""
    spark = star.opportunities_fact.sparkSession
    shared_dir(spark)
    data = opportunity_training_frame(star).checkpoint(eager=True)
    encode = Pipeline(
        stages=[
            StringIndexer(inputCols=["rep", "deal_state"], outputCols=["rep_i", "state_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["rep_i", "state_i"], outputCols=["rep_v", "state_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=["rep_v", "state_v", "log_amount", "amount_missing", "year"], outputCol="features"),
        ]
    ).fit(data)
    encoded = encode.transform(data).select("opportunity_id", "label", "fold", "features").checkpoint(eager=True)
    scored, models = [], new_warehouse(spark, "win_models")
    for f in range(folds):
        train = encoded.where((F.col("fold") != f) & F.col("label").isNotNull()).withColumn("label_d", F.col("label").cast("double"))
        model = LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, maxIter=100).fit(train)
        model = _stored(model, f"{models}/fold_{f}")
        held = encoded.where(F.col("fold") == f)
        scored.append(model.transform(held).select("opportunity_id", "label", vector_to_array("probability")[1].alias("p")))
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    # Rows of one id get one probability: their mean (the groups hold the repeats of one id).
    w = Window.partitionBy("opportunity_id")
    return out.select("opportunity_id", "label", F.avg("p").over(w).alias("win_probability"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four customer segments by order value and frequency (a k-means fixed point)."""
    return customer_segments_frame(SalesStar.from_dir(spark, source_dir))


def opportunity_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out win probability for every opportunity from rep, state, amount and date."""
    return win_probabilities_frame(SalesStar.from_dir(spark, source_dir))
