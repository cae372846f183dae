"""Delivery-risk models on Spark ML: split, target encoding, training, evaluation, scoring.

* The 80/20 split is stratified by outcome and reproducible on any cluster:
  each shipment gets a stable hash ``u`` of (order_id, seed); per outcome the
  shipments with the smallest ``u`` form the test set. The cut is found
  exactly from counts per (outcome, hash bucket), so only the few rows of one
  boundary bucket per outcome are ever ranked.
* Historical carrier / lane-class rates are computed from the training split
  only (no test leakage) and attached by a join with the small rate table.
* The outcome model is a random forest, the NDR model a logistic regression,
  both class-balanced through a weight column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promiselens.functions import attach_single_row, stable_hash_int
from promiselens.session import run_dir
from promiselens.settings import DEFAULT, Settings
from promiselens.sources.sinks import path_exists, write_table

OUTCOME_CLASSES = ("Delivered On-Time", "Delivered Late", "RTO", "Lost")
PROBABILITIES = ("p_on_time", "p_late", "p_rto", "p_lost")  # of these outcomes
CATEGORICAL = ("carrier", "lane_class", "payment_mode", "order_dow")
OUTCOME_NUMERIC = (
    "distance_km", "transit_sla_days", "package_amount", "attempt_number", "is_weekend_order",
    "carrier_hist_edd_rate", "lane_hist_edd_rate",
)
NDR_NUMERIC = (
    "distance_km", "transit_sla_days", "package_amount", "is_weekend_order",
    "carrier_hist_ndr_rate", "lane_hist_ndr_rate",
)
# What scores are explained by: how often past shipments with the same trait came on time.
TRAITS = ("carrier", "lane_class", "payment_mode", "order_dow", "attempt_number", "ndr_reason", "pickup_sla_breach")
MIN_TRAIT_SHARE = 0.01  # of the closed shipments; so a trait has at most 100 values with a rate
TRAINING_COLUMNS = tuple(dict.fromkeys((
    "order_id", "outcome_label", "edd_met", "has_ndr", *TRAITS, *CATEGORICAL,
    *(c for c in OUTCOME_NUMERIC + NDR_NUMERIC if "_hist_" not in c),
)))
PARTITION_ROWS = 1_000_000  # training rows in a partition at most
ROW_ORDER = ("attempt_number", "lane_class", "carrier", "distance_km", "payment_mode", "order_dow", "package_amount", "order_id")
MAX_BINS = 64  # values of a column that the trees tell apart
LEAST_DRAWS = 100_000  # a tree draws its rows in at least as many parts, if there are as many rows
_BUCKET_DIVISOR = 2 ** 32  # 48-bit hash -> 65,536 buckets


# ---------------------------------------------------------------- split


def training_rows(features: DataFrame) -> DataFrame:
    """Closed shipments with a known final outcome (the model's training universe)."""
    return features.where(~F.col("is_open") & F.col("outcome_label").isin(*OUTCOME_CLASSES))


def stratified_split(rows: DataFrame, settings: Settings = DEFAULT, label: str = "outcome_label") -> DataFrame:
    """Add ``split`` ('train' / 'test'): round(test_fraction * m) test rows per label."""
    f = F.col
    u = stable_hash_int(f("order_id"), F.lit("split"), F.lit(settings.seed))
    df = rows.withColumn("_u", u).withColumn("_bucket", F.floor(f("_u") / _BUCKET_DIVISOR))
    counts = df.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    per_label = Window.partitionBy(label)
    before = F.sum("_rows").over(per_label.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = (
        counts.withColumn("_m", F.sum("_rows").over(per_label))
        .withColumn("_before", F.coalesce(before, F.lit(0)))
        .withColumn("_target", F.floor(f("_m") * settings.test_fraction + 0.5))
        .select(label, "_bucket", "_rows", (f("_target") - f("_before")).alias("_take"))
    )
    joined = df.join(F.broadcast(counts), [label, "_bucket"])  # at most 65,536 buckets of each label
    boundary = (f("_take") > 0) & (f("_take") < f("_rows"))
    rank = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_u", "order_id"))
    parts = joined.where(~boundary).withColumn("_rank", F.lit(1)).unionByName(joined.where(boundary).withColumn("_rank", rank))
    split = F.when(f("_rank") <= f("_take"), F.lit("test")).otherwise(F.lit("train"))
    return parts.withColumn("split", split).drop("_u", "_bucket", "_rows", "_take", "_rank")


# ---------------------------------------------------------------- target encoding


def target_encoding(train: DataFrame) -> DataFrame:
    """On-time and NDR rates per carrier, per lane class and overall, from training rows only.

    The denominator is every closed training row (not only delivered ones).
    """
    f = F.col
    agg = train.groupingSets([["carrier"], ["lane_class"], []], "carrier", "lane_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(f("edd_met").cast("double")).alias("edd_rate"),
        F.avg(f("has_ndr").cast("double")).alias("ndr_rate"),
        F.grouping_id().alias("_g"),
    )
    key_type = F.when(f("_g") == 1, F.lit("carrier")).when(f("_g") == 2, F.lit("lane_class")).otherwise(F.lit("global"))
    key_value = F.when(f("_g") == 1, f("carrier")).when(f("_g") == 2, f("lane_class"))
    return agg.select(key_type.alias("key_type"), key_value.alias("key_value"), "n", "edd_rate", "ndr_rate")


def attach_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add carrier / lane-class historical rates (overall rate when the key is unseen)."""
    f = F.col
    carrier = rates.where(f("key_type") == "carrier").select(
        f("key_value").alias("_ck"), f("edd_rate").alias("_c_edd"), f("ndr_rate").alias("_c_ndr")
    )
    lane = rates.where(f("key_type") == "lane_class").select(
        f("key_value").alias("_lk"), f("edd_rate").alias("_l_edd"), f("ndr_rate").alias("_l_ndr")
    )
    # the global row is unique (the empty grouping set)
    overall = rates.where(f("key_type") == "global").select(f("edd_rate").alias("_g_edd"), f("ndr_rate").alias("_g_ndr"))
    out = attach_single_row(
        df.join(carrier, f("carrier") == f("_ck"), "left").join(lane, f("lane_class") == f("_lk"), "left"), overall
    )
    return out.select(
        *df.columns,
        F.coalesce("_c_edd", "_g_edd").alias("carrier_hist_edd_rate"),
        F.coalesce("_l_edd", "_g_edd").alias("lane_hist_edd_rate"),
        F.coalesce("_c_ndr", "_g_ndr").alias("carrier_hist_ndr_rate"),
        F.coalesce("_l_ndr", "_g_ndr").alias("lane_hist_ndr_rate"),
    )


def _traits() -> Column:
    return F.array(*(F.concat(F.lit(c.replace("_", " ") + " "), F.coalesce(F.col(c).cast("string"), F.lit("unknown"))) for c in TRAITS))


def trait_rates(train: DataFrame) -> DataFrame:
    """trait, on_time: the on-time share of closed shipments with each common trait; that of all has a null trait."""
    on_time = (F.col("outcome_label") == OUTCOME_CLASSES[0]).cast("double").alias("on_time")
    counted = train.select(F.explode(F.array_append(_traits(), F.lit(None))).alias("trait"), on_time)
    counted = counted.groupBy("trait").agg(F.count(F.lit(1)).alias("n"), F.avg("on_time").alias("on_time"))
    everything = counted.where("trait IS NULL").select(F.col("n").alias("rows"))
    return attach_single_row(counted, everything).where(F.col("n") >= MIN_TRAIT_SHARE * F.col("rows")).select("trait", "on_time")


# ---------------------------------------------------------------- model inputs


def model_inputs(df: DataFrame) -> DataFrame:
    """Null-free model columns: categoricals as text ('unknown'), numerics as double (0)."""
    f = F.col
    numeric = sorted(set(OUTCOME_NUMERIC) | set(NDR_NUMERIC))
    cats = [F.coalesce(f(c).cast("string"), F.lit("unknown")).alias(f"{c}_cat") for c in CATEGORICAL]
    nums = [F.coalesce(f(c).cast("double"), F.lit(0.0)).alias(f"{c}_num") for c in numeric]
    label = F.lit(None).cast("double")
    for i, c in enumerate(OUTCOME_CLASSES):
        label = F.when(f("outcome_label") == c, F.lit(float(i))).otherwise(label)
    return df.select("*", *cats, *nums, label.alias("outcome_index"), f("has_ndr").cast("double").alias("ndr_label"))


def _balanced_weight(df: DataFrame, label: str, classes: int) -> Column:
    """n / (k * n_c): weights that make every class weigh the same in training."""
    counts = {row[0]: row[1] for row in df.groupBy(label).count().collect()}  # at most ``classes`` rows
    n = float(sum(counts.values()))
    expr = F.lit(1.0)
    for value, cnt in counts.items():
        expr = F.when(F.col(label) == value, F.lit(n / (classes * cnt))).otherwise(expr)
    return expr


def _indexer(suffix: str) -> StringIndexer:
    """One multi-column indexer: a single pass finds the labels of all categoricals."""
    return StringIndexer(
        inputCols=[f"{c}_cat" for c in CATEGORICAL],
        outputCols=[f"{c}_{suffix}" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )


def spread(train: DataFrame) -> DataFrame:
    """The training rows over all cores, kept for the passes of a fit.

    Rows are placed by order_id, so that the same rows always train the same trees. Similar rows follow each other: they
    mostly fall into the same nodes of a tree, whose counts then stay in the processor's cache.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    partitions = max(cores, -(-train.count() // PARTITION_ROWS))
    return train.repartition(partitions, "order_id").sortWithinPartitions(*ROW_ORDER).persist()


def alike_rows(data: DataFrame, columns: Sequence[str], most: int) -> DataFrame:
    """Rows that agree in ``columns``, up to ``most`` of them as one: ``columns`` and ``rows``, the number it stands for."""
    counted = data.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_parts", F.ceil(F.col("_n") / most))
    # the first parts take one row more where the rows don't divide evenly
    part = F.explode(F.sequence(F.lit(1), F.col("_parts"))).alias("_part")
    rows = F.floor(F.col("_n") / F.col("_parts")) + (F.col("_part") <= F.col("_n") % F.col("_parts")).cast("bigint")
    parts = counted.select(*columns, "_n", "_parts", part).select(*columns, "_part", rows.alias("rows"))
    cores = data.sparkSession.sparkContext.defaultParallelism
    return parts.repartition(cores, *columns, "_part").sortWithinPartitions(*columns, "_part").drop("_part")


def fit_outcome_model(
    train: DataFrame, settings: Settings = DEFAULT, max_depth: int = 9, numeric: Sequence[str] = OUTCOME_NUMERIC
) -> PipelineModel:
    """Random forest over indexed categoricals and ``numeric`` columns, class-balanced.

    Nodes split the categories, like numbers, between two neighbours in alphabetical order. To try every subset of them
    takes several times as long, and a second split reaches the others.

    Trees see a number only as one of ``MAX_BINS`` bins, so many rows of a large book are alike to them. Such rows are
    then counted together with their full weight, and a tree draws them together: at most one in ``LEAST_DRAWS`` of all
    rows at once. The time of a fit so grows with the different rows.
    """
    # every category needs a bin of its own, and unseen ones share another
    size, *distinct = train.agg(
        F.count(F.lit(1)), *(F.count_distinct(f"{c}_cat") for c in CATEGORICAL), *(F.approx_count_distinct(f"{c}_num") for c in numeric)
    ).first()
    categories, values = distinct[: len(CATEGORICAL)], dict(zip(numeric, distinct[len(CATEGORICAL):]))
    most = size // LEAST_DRAWS
    binned = [c for c in numeric if most > 1 and values[c] > MAX_BINS]
    columns = [f"{c}_idx" for c in CATEGORICAL] + [f"{c}_bin" if c in binned else f"{c}_num" for c in numeric]
    bins = [QuantileDiscretizer(
        inputCols=[f"{c}_num" for c in binned], outputCols=[f"{c}_bin" for c in binned], numBuckets=MAX_BINS, handleInvalid="keep"
    )] if binned else []
    inputs = Pipeline(stages=[_indexer("idx"), *bins]).fit(train)
    assembler = VectorAssembler(inputCols=columns, outputCol="outcome_features")
    forest = RandomForestClassifier(
        featuresCol="outcome_features", labelCol="outcome_index", weightCol="_w", numTrees=settings.forest_trees,
        maxDepth=max_depth, minInstancesPerNode=5, maxBins=max(MAX_BINS, *(n + 1 for n in categories)), seed=settings.seed,
        # node ids cached between levels and larger node groups: fewer passes over the data per tree level
        cacheNodeIds=True, maxMemoryInMB=1024,
        predictionCol="outcome_prediction", probabilityCol="outcome_probability", rawPredictionCol="outcome_raw",
    )
    data = inputs.transform(train.withColumn("_w", _balanced_weight(train, "outcome_index", len(OUTCOME_CLASSES))))
    if most > 1:
        data = alike_rows(data, [*columns, "outcome_index", "_w"], most).withColumn("_w", F.col("_w") * F.col("rows"))
    ready = assembler.transform(data).select("outcome_features", "outcome_index", "_w").persist()
    fitted = forest.fit(ready.withMetadata("outcome_features", {}))  # the metadata would mark the categories
    ready.unpersist()
    return PipelineModel([*inputs.stages, assembler, fitted.copy()])  # a copy has no training summary, see fit_ndr_model


def fit_ndr_model(train: DataFrame, settings: Settings = DEFAULT) -> PipelineModel:
    """L2-regularised logistic regression on one-hot categoricals and numerics, class-balanced.

    The fitted model is stored and read back, which leaves out its training summary. That holds the Spark session, and
    tasks can't receive it once the session has run a stream or observed a metric.
    """
    data = train.withColumn("_w", _balanced_weight(train, "ndr_label", 2))
    encoder = OneHotEncoder(
        inputCols=[f"{c}_nidx" for c in CATEGORICAL], outputCols=[f"{c}_ohe" for c in CATEGORICAL], dropLast=False,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_ohe" for c in CATEGORICAL] + [f"{c}_num" for c in NDR_NUMERIC], outputCol="ndr_features"
    )
    logistic = LogisticRegression(
        featuresCol="ndr_features", labelCol="ndr_label", weightCol="_w", maxIter=settings.logistic_iterations, regParam=0.01,
        elasticNetParam=0.0, standardization=True, predictionCol="ndr_prediction",
        probabilityCol="ndr_probability", rawPredictionCol="ndr_raw",
    )
    *inputs, fitted = Pipeline(stages=[_indexer("nidx"), encoder, assembler, logistic]).fit(data).stages
    path = run_dir(train.sparkSession, "logistic")
    fitted.save(path)
    return PipelineModel([*inputs, LogisticRegressionModel.load(path)])


@dataclass
class RiskModels:
    """The fitted models, the rates they depend on, and those that explain their scores."""

    outcome: PipelineModel | None
    ndr: PipelineModel | None
    rates: DataFrame
    traits: DataFrame | None

    def save(self, path: str) -> None:
        if self.outcome is not None:
            self.outcome.write().overwrite().save(f"{path}/outcome_model")
        if self.ndr is not None:
            self.ndr.write().overwrite().save(f"{path}/ndr_model")
        self.rates.write.mode("overwrite").parquet(f"{path}/rates")
        self.traits.write.mode("overwrite").parquet(f"{path}/traits")

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Whether a ``save`` to ``path`` was completed."""
        return path_exists(spark, f"{path}/traits/_SUCCESS")

    def with_ndr(self, other: RiskModels) -> RiskModels:
        """These models with the NDR model of ``other`` and its NDR rates."""
        both = self.rates.withColumn("ndr_rate", F.lit(None).cast("double")).unionByName(
            other.rates.withColumn("edd_rate", F.lit(None).cast("double"))
        )
        rates = both.groupBy("key_type", "key_value").agg(*(F.max(c).alias(c) for c in ("n", "edd_rate", "ndr_rate")))
        return RiskModels(self.outcome, other.ndr, rates, self.traits)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModels:
        """What ``save`` stored at ``path``."""
        outcome, ndr = (
            PipelineModel.load(f"{path}/{name}") if path_exists(spark, f"{path}/{name}") else None for name in ("outcome_model", "ndr_model")
        )
        return cls(outcome, ndr, spark.read.parquet(f"{path}/rates"), spark.read.parquet(f"{path}/traits"))


def prepare_training(features: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows with historical rates and model inputs, and the rates and trait rates of the training split.

    All are stored: every pass of a fit reads the rows, and Spark knows the real size of the small rate tables when
    it joins them.
    """
    spark = features.sparkSession
    path = run_dir(spark, "training")
    closed = write_table(training_rows(features).select(*TRAINING_COLUMNS), f"{path}/closed")  # the split reads them three times
    split = write_table(stratified_split(closed, settings), f"{path}/split")
    train = split.where(F.col("split") == "train")
    rates = write_table(target_encoding(train), f"{path}/rates")
    traits = write_table(trait_rates(train), f"{path}/traits")
    return write_table(model_inputs(attach_rates(split, rates)), f"{path}/rows"), rates, traits


def train_models(features: DataFrame, settings: Settings = DEFAULT, outcome: bool = True, ndr: bool = True) -> tuple[RiskModels, DataFrame]:
    """Split, encode and fit the requested models; returns them with the split rows."""
    rows, rates, traits = prepare_training(features, settings)
    train = spread(rows.where(F.col("split") == "train"))
    models = RiskModels(
        fit_outcome_model(train, settings) if outcome else None, fit_ndr_model(train, settings) if ndr else None, rates, traits
    )
    train.unpersist()
    return models, rows


def _predict_outcome(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``outcome_prediction`` and ``_p``, the probabilities of the outcomes.

    Shipments that are alike to the trees get the same ones, so each different input is scored once. The inputs are
    sorted: the next one mostly takes the same ways through the trees, which then stay in the processor's cache.
    """
    *stages, assembler, forest = model.stages
    known = df.columns
    df = PipelineModel(stages).transform(df)
    columns, spark = assembler.getInputCols(), df.sparkSession
    different = df.select(*columns).distinct().repartition(spark.sparkContext.defaultParallelism, *columns)
    scored = forest.transform(assembler.transform(different.sortWithinPartitions(*columns)))
    scored = scored.select(*columns, "outcome_prediction", vector_to_array("outcome_probability").alias("_p"))
    scored = write_table(scored, run_dir(spark, "outcome-scores"))
    return df.join(scored, columns).select(*known, "outcome_prediction", "_p")


def _apply(models: RiskModels, df: DataFrame) -> DataFrame:
    if "outcome_index" not in df.columns:
        df = model_inputs(df)
    if models.outcome is not None:
        df = _predict_outcome(models.outcome, df)
        # the vector ends at the last outcome that the training rows had
        df = df.withColumns({name: F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0)) for i, name in enumerate(PROBABILITIES)})
    if models.ndr is not None:
        df = models.ndr.transform(df).withColumn("p_ndr", vector_to_array("ndr_probability")[1])
    return df


def evaluate_outcome(models: RiskModels, rows: DataFrame) -> DataFrame:
    """Held-out accuracy, AUC of 'not on time' and split sizes, one row per metric."""
    test = _apply(models, rows.where(F.col("split") == "test")).withColumn(
        "_not_on_time", (F.col("outcome_index") != 0).cast("double")
    ).withColumn("_score", F.lit(1.0) - F.col("p_on_time"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_not_on_time", metricName="areaUnderROC").evaluate(test)
    counts = rows.agg(
        F.count(F.when(F.col("split") == "train", 1)).cast("double").alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).cast("double").alias("test_rows"),
    )
    accuracy = test.agg(F.avg((F.col("outcome_prediction") == F.col("outcome_index")).cast("double")).alias("accuracy"))
    wide = attach_single_row(accuracy, counts).withColumn("auc_not_on_time", F.lit(float(auc)))
    return _metric_rows(wide, ["accuracy", "auc_not_on_time", "train_rows", "test_rows"])


def evaluate_ndr(models: RiskModels, rows: DataFrame) -> DataFrame:
    """Held-out NDR AUC, training positive rate and split sizes, one row per metric."""
    test = _apply(models, rows.where(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_ndr", labelCol="ndr_label", metricName="areaUnderROC").evaluate(
        test.withColumn("ndr_label", F.col("has_ndr").cast("double"))
    )
    wide = rows.agg(
        F.avg(F.when(F.col("split") == "train", F.col("has_ndr").cast("double"))).alias("positive_rate_train"),
        F.count(F.when(F.col("split") == "train", 1)).cast("double").alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).cast("double").alias("test_rows"),
    ).withColumn("auc_ndr", F.lit(float(auc)))
    return _metric_rows(wide, ["auc_ndr", "positive_rate_train", "train_rows", "test_rows"])


def _metric_rows(wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
    ).select("m.metric", "m.value")


WEEKS_AT_ONCE = 4
BACKTEST_SCHEMA = "week_start date, train_rows long, test_rows long, missed long, mean_risk_pct double, auc_not_on_time double"
KNOWN_AT_DISPATCH = tuple(c for c in OUTCOME_NUMERIC if c != "attempt_number")


def backtest_outcome_model(features: DataFrame, first: dt.date, last: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """How well the outcome model foresees the orders of each week, trained on all earlier weeks only.

    One row per week (a Monday) from ``first`` to ``last`` that has closed orders. The number of delivery attempts isn't
    used, as it is unknown when a shipment leaves. Rates, categories and weights come from the earlier weeks too. The
    mean risk is null if these have fewer than two outcomes, the AUC also if all or none of the week's orders missed.
    """
    spark = features.sparkSession
    week = F.date_trunc("week", "order_date").cast("date").alias("week_start")
    rows = training_rows(features).where(F.col("order_date").isNotNull() & (week <= F.lit(last))).select(*TRAINING_COLUMNS, week)
    rows = write_table(rows, run_dir(spark, "backtest"), ["week_start"])  # a week's rows are read without the later ones
    weeks = rows.where(F.col("week_start") >= F.lit(first)).select("week_start").distinct().orderBy("week_start").collect()
    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:  # the driver only waits for Spark jobs
        measured = list(pool.map(lambda r: _backtest_week(rows, r["week_start"], settings), weeks))
    return spark.createDataFrame(measured, BACKTEST_SCHEMA)


def _backtest_week(rows: DataFrame, week: dt.date, settings: Settings) -> tuple:
    test = rows.where(F.col("week_start") == F.lit(week))
    earlier = spread(rows.where(F.col("week_start") < F.lit(week)))
    on_time = F.col("outcome_label") == OUTCOME_CLASSES[0]
    known = earlier.agg(F.count("*").alias("rows"), F.count_distinct("outcome_label").alias("outcomes")).first()
    sizes = test.agg(F.count("*").alias("rows"), F.count_if(~on_time).alias("missed")).first()
    mean_risk = auc = None
    if known["outcomes"] > 1:
        rates = write_table(target_encoding(earlier), run_dir(rows.sparkSession, "backtest-rates"))
        train = spread(model_inputs(attach_rates(earlier, rates)))
        models = RiskModels(fit_outcome_model(train, settings, numeric=KNOWN_AT_DISPATCH), None, rates, None)
        risk = (F.lit(100.0) * (1 - F.col("p_on_time"))).alias("risk")
        scored = _apply(models, attach_rates(test, rates)).select(risk, (~on_time).cast("double").alias("missed")).persist()
        mean_risk = scored.agg(F.avg("risk")).first()[0]
        if 0 < sizes["missed"] < sizes["rows"]:
            auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="missed", numBins=0).evaluate(scored)
        scored.unpersist()
        train.unpersist()
    earlier.unpersist()
    return week, known["rows"], sizes["rows"], sizes["missed"], mean_risk, auc


def outcome_confusion(models: RiskModels, rows: DataFrame) -> DataFrame:
    """Confusion counts on the test split with per-actual-label precision, recall and F1."""
    f = F.col
    test = _apply(models, rows.where(f("split") == "test"))
    names = F.array(*[F.lit(c) for c in OUTCOME_CLASSES])
    pairs = test.groupBy(
        F.element_at(names, f("outcome_index").cast("int") + 1).alias("actual"),
        F.element_at(names, f("outcome_prediction").cast("int") + 1).alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("count"))
    # at most 16 (actual, predicted) rows: whole-result windows are bounded
    actual_total = F.sum("count").over(Window.partitionBy("actual"))
    predicted_total = F.sum("count").over(Window.partitionBy("predicted"))
    cells = pairs.withColumn("_diag", F.when(f("actual") == f("predicted"), f("count")).otherwise(0))
    cells = cells.withColumn("_actual_total", actual_total).withColumn("_pred_total", predicted_total)
    per_label = cells.where(f("actual") == f("predicted")).select(
        f("actual").alias("_label"),
        (f("count") / f("_pred_total")).alias("precision"),
        (f("count") / f("_actual_total")).alias("recall"),
    )
    out = pairs.join(per_label, pairs["actual"] == per_label["_label"], "left").select(
        "actual", "predicted", "count",
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
    )
    f1 = F.when(f("precision") + f("recall") > 0, 2 * f("precision") * f("recall") / (f("precision") + f("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def feature_importance(models: RiskModels, spark) -> DataFrame:
    """Random-forest importance per source column (one-hot or index parts summed back)."""
    forest = models.outcome.stages[-1]
    sources = [*CATEGORICAL, *OUTCOME_NUMERIC]
    importances = forest.featureImportances.toArray().tolist()
    rows = list(zip(sources, importances))  # one entry per assembled input column
    df = spark.createDataFrame(rows, "feature string, importance double")
    total = df.agg(F.sum("importance").alias("_t"))
    return attach_single_row(df, total).select(
        "feature", F.when(F.col("_t") > 0, F.col("importance") / F.col("_t")).otherwise(F.lit(0.0)).alias("importance")
    )


# ---------------------------------------------------------------- scoring


def attach_risk_reason(df: DataFrame, traits: DataFrame) -> DataFrame:
    """Add ``risk_reason``: the shipment's traits that went with fewer on-time deliveries than usual, worst first."""
    f = F.col
    known = traits.where("trait IS NOT NULL")
    by_trait = known.agg(F.map_from_entries(F.collect_list(F.struct("trait", "on_time"))).alias("_on_time"))
    usual = traits.where("trait IS NULL").select(f("on_time").alias("_usual"))
    found = F.transform(_traits(), lambda t: F.struct(F.try_element_at("_on_time", t).alias("on_time"), t.alias("trait")))
    worse = F.sort_array(F.filter(found, lambda t: F.round(t["on_time"], 2) < F.round("_usual", 2)))
    percent = lambda share: F.format_string("%.0f%%", 100 * share)
    text = F.array_join(F.transform(worse, lambda t: F.concat(t["trait"], F.lit(": "), percent(t["on_time"]), F.lit(" on time"))), "; ")
    reason = F.when(F.size(worse) > 0, F.concat(text, F.lit(" (all: "), percent(f("_usual")), F.lit(")")))
    out = attach_single_row(attach_single_row(df, by_trait), usual)
    return out.withColumn("risk_reason", F.coalesce(reason, F.lit("as often on time as other shipments"))).drop("_on_time", "_usual")


def score_shipments(features: DataFrame, models: RiskModels, settings: Settings = DEFAULT) -> DataFrame:
    """Apply both models to every shipment: risk scores, tier, reason and recommended action."""
    f = F.col
    scored = _apply(models, attach_rates(features, models.rates))
    edd_score = F.bround(F.lit(100.0) * (F.lit(1.0) - f("p_on_time")), 1)
    ndr_score = F.bround(F.lit(100.0) * f("p_ndr"), 1)
    tier = (
        F.when(f("edd_risk_score") >= settings.high_risk_score, F.lit("High"))
        .when(f("edd_risk_score") >= settings.medium_risk_score, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    step = F.when(f("has_ndr"), F.concat(F.lit("Resolve: "), f("ndr_reason"))).otherwise(
        F.element_at(F.create_map(*map(F.lit, ("High", "Call the carrier", "Medium", "Check the next scan", "Low", "Wait"))), f("risk_tier"))
    )
    promised = F.concat(F.lit("promised for "), F.date_format("edd", "yyyy-MM-dd"))
    action = F.when(~f("is_open"), F.lit("No action - shipment closed")).otherwise(F.concat_ws(", ", step, promised))
    out = (
        scored.withColumn("edd_risk_score", edd_score)
        .withColumn("ndr_risk_score", ndr_score)
        .withColumn("risk_tier", tier)
        .withColumn("recommended_action", action)
    )
    return attach_risk_reason(out, models.traits).select(
        "order_id", "shipment_uid", "awb", "carrier", "lane_class", "customer_city", "current_status", "is_open",
        "has_ndr", "ndr_reason", "attempt_number", "edd", "outcome_label", *PROBABILITIES, "edd_risk_score",
        "ndr_risk_score", "risk_tier", "risk_reason", "recommended_action",
    )
