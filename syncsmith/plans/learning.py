"""Learned reports over the run log: which tasks will likely fail next, and recurring failure
families among error texts. Both train with Spark ML on the executors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncsmith.functions.common import trim_ws
from syncsmith.plans.monitoring import task_attempts
from syncsmith.plans.tenancy import distinct_events
from syncsmith.sources.tables import read_table

FEATURES = ["prev_failed", "fail_rate_5", "fail_rate_all", "log_runs", "hours_since_prev", "is_sqlserver", "is_mysql"]


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs of known tasks (task_id, id, created_at, event_type) with the kind of source that each task reads."""
    tasks = read_table(spark, root, "agency_task")
    runs = task_attempts(distinct_events(spark, root), tasks).where(F.col("event_type").isin("ok", "error"))
    owner = tasks.select(F.col("id").alias("task_id"), "agency_id").join(
        read_table(spark, root, "agency").select(F.col("id").alias("agency_id"), "company_id"), "agency_id"
    ).join(read_table(spark, root, "company").select(F.col("id").alias("company_id"), "source_type"), "company_id")
    return runs.join(owner, "task_id", "left").select("task_id", "id", "created_at", "event_type", "source_type")


def next_runs(runs: DataFrame) -> DataFrame:
    """One run per task that is still to come, without outcome, expected after the task's average interval."""
    time = F.unix_micros(F.col("created_at").cast("timestamp"))
    span = runs.groupBy("task_id").agg(
        F.max("created_at").alias("last"), F.first("source_type").alias("source_type"),
        F.coalesce(F.try_divide(F.max(time) - F.min(time), F.count("*") - 1), F.lit(0)).cast("long").alias("interval"),
    )
    return span.select(
        "task_id", F.lit((1 << 63) - 1).alias("id"), F.timestamp_add("MICROSECOND", F.col("interval"), F.col("last")).alias("created_at"),
        F.lit(None).cast("string").alias("event_type"), "source_type",
    )


def run_features(runs: DataFrame) -> DataFrame:
    """Add what was known of its task before each run; ``label`` is 1 for a failure, NULL for a run still to come.

    The windows are per task over its runs; a task's history is bounded by its schedule, and
    rows are ordered by (created_at, id) so ties are broken the same way on every run.
    """
    w = Window.partitionBy("task_id").orderBy("created_at", "id")
    last5 = w.rowsBetween(-5, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    failed = (F.col("event_type") == "error").cast("double")
    kind = F.lower(F.coalesce(F.col("source_type"), F.lit("")))
    time = F.unix_micros(F.col("created_at").cast("timestamp"))
    return runs.select(
        "task_id", "created_at", failed.alias("label"),
        F.count(F.lit(1)).over(before).alias("runs"),
        F.coalesce(F.sum(failed).over(before), F.lit(0.0)).cast("bigint").alias("errors"),
        F.lag("event_type").over(w).alias("last_event_type"),
        F.coalesce(F.lag(failed).over(w), F.lit(0.0)).alias("prev_failed"),
        F.coalesce(F.avg(failed).over(last5), F.lit(0.0)).alias("fail_rate_5"),
        F.coalesce(F.avg(failed).over(before), F.lit(0.0)).alias("fail_rate_all"),
        F.log1p(F.count(F.lit(1)).over(before).cast("double")).alias("log_runs"),
        F.coalesce((time - F.lag(time).over(w)) / F.lit(3.6e9), F.lit(0.0)).alias("hours_since_prev"),
        (kind.isin("", "sqlserver")).cast("double").alias("is_sqlserver"),
        (kind == "mysql").cast("double").alias("is_mysql"),
    )


def failure_forecast(spark: SparkSession, root: str, holdout_days: int = 7) -> DataFrame:
    """Per task, the probability that its next run fails, from a logistic regression trained on
    run history. The last ``holdout_days`` of runs are held out to measure the model (area under
    the ROC curve, reported on every row); the final model is refit on all runs.
    """
    runs = run_history(spark, root)
    features = run_features(runs.unionByName(next_runs(runs))).cache()
    hist = features.where("label is not null")
    cut = hist.agg(F.max("created_at")).first()[0]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    auc = None
    if cut is not None:
        split = F.col("created_at") < F.lit(cut).cast("timestamp_ntz") - F.expr(f"INTERVAL {holdout_days} DAYS")
        train, test = hist.where(split), hist.where(~split)
        if train.select("label").distinct().count() == 2 and test.select("label").distinct().count() == 2:
            model = Pipeline(stages=[assembler, lr]).fit(train)
            auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    model = Pipeline(stages=[assembler, lr]).fit(hist)
    p = vector_to_array(F.col("probability"))[1]
    out = model.transform(features.where("label is null")).select(
        "task_id", "runs", "errors", "last_event_type", F.round(p, 6).alias("fail_probability"),
        (p >= 0.5).alias("likely_to_fail"), F.lit(auc).cast("double").alias("holdout_auc"),
    )
    features.unpersist()
    return out


def error_clustering(spark: SparkSession, root: str, families: int = 12, features: int = 1 << 14) -> DataFrame:
    """Distinct run errors grouped into failure families: words of the trimmed text (digits
    masked) weighted by TF-IDF, normalised, and clustered with k-means. Each row gives the
    family, its size and its most characteristic words. Every word counts, however rare: words
    are hashed to ``features`` numbers, so that no vocabulary has to be held. The driver holds that many
    numbers per family; words that share one count as the same word when texts are compared."""
    errors = distinct_events(spark, root).where(F.col("event_type") == "error").select(
        "id", "token", "task_name", F.regexp_replace(trim_ws(F.col("detail")), r"[0-9]+", "0").alias("text")
    )
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="family", k=families, seed=7, maxIter=30),
    ])
    model = pipe.fit(errors)
    assigned = model.transform(errors).select("id", "token", "task_name", F.col("family").cast("int"), "words")
    sizes = assigned.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return assigned.join(sizes, "family").join(F.broadcast(typical_words(assigned, model.stages[2].numDocs)), "family", "left").select(
        "id", "family", "family_size", F.coalesce("top_words", F.lit("")).alias("top_words"), "token", "task_name"
    )


def typical_words(assigned: DataFrame, texts: int, top: int = 5) -> DataFrame:
    """Per family the words found in many of its texts and in few of all ``texts``, best first."""
    counts = assigned.select("family", F.explode(F.array_distinct("words")).alias("word")).groupBy("family", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    everywhere = F.sum("n").over(Window.partitionBy("word"))
    scored = counts.withColumn("score", F.col("n") * F.log((F.lit(texts) + 1) / (everywhere + 1))).where("score > 0")
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("score"), "word"))
    best = scored.withColumn("place", place).where(F.col("place") <= top)
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    return best.groupBy("family").agg(F.concat_ws(" ", in_order["word"]).alias("top_words"))
