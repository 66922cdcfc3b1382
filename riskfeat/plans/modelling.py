"""Modelling jobs: fit, save, score, compare, prune, tune, explain and
calibrate binary classifiers of payment difficulties.

Every fit is a distributed MLlib job on a persisted training frame; the
driver only holds fitted statistics, model trees, parameter draws and scores.
Splits are the exact 60/20/20 split of the labelled applicants.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeat.functions.columns import numeric_columns, sanitize_names, string_columns
from riskfeat.models import learners as L
from riskfeat.models.boosting import Settings, fit_boosted
from riskfeat.models.stages import (
    BelowRangeFill,
    CastDoubleModel,
    FamilyFill,
    MeanImputer,
    MinMax,
    ModeImputer,
    SparseColumnDrop,
)
from riskfeat.models.trees import attribution_rows, split_counts
from riskfeat.operators.metrics import log_loss_by, platt_apply, platt_fit
from riskfeat.operators.ranking import exact_auc, with_position
from riskfeat.operators.sampling import assign_folds, oversample_positives
from riskfeat.plans.features import HISTORY_PREFIXES, applicant_feature_matrix, labelled_split
from riskfeat.session import new_work_dir
from riskfeat.sources.sinks import write_predictions_csv
from riskfeat.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# The matrix has hundreds of numbers in a row, so a task holds about 60 MB of them.
NETWORK_ROWS_PER_TASK = 10_000


# --- inputs ---------------------------------------------------------------------------

def labelled_applicants(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """application_train with its split column."""
    train = read_table(spark, data_dir, "application_train")
    return train.join(labelled_split(train, seed), KEY)


def matrix_inputs(spark: SparkSession, data_dir: str, seed: int = 42):
    """The applicant matrix with nulls filled by family (fitted on train).

    The rows are dealt evenly to at least as many tasks as there are cores: the
    stored matrix is compressed well, so few tasks would read it, each a lot.
    Returns (filled frame persisted, feature column names).
    """
    matrix = applicant_feature_matrix(spark, data_dir, seed=seed)
    features = [c for c in numeric_columns(matrix, exclude=(KEY, LABEL))]
    fill = FamilyFill(inputCols=features, prefixes=list(HISTORY_PREFIXES)).fit(matrix.where(F.col("split") == "train"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-matrix.count() // NETWORK_ROWS_PER_TASK))
    filled = fill.transform(matrix.repartition(tasks, KEY)).persist()
    return filled, features


# --- baseline preprocessing -------------------------------------------------------------

def fit_preprocessing(train: DataFrame, feature_cols: list[str], scale: bool = True, impute: bool = True):
    """Fit the baseline preprocessing on ``train``: drop sparse columns, then
    numeric mean imputation and min-max scaling, categorical mode imputation
    and one-hot levels. Returns (fitted PipelineModel, feature names); it adds the
    vector ``features``, in which a column's levels take no room where they are 0.

    Without ``impute`` numeric nulls get a below-range marker instead (after
    scaling), since the tree learner needs a value.
    """
    stages = []
    drop = SparseColumnDrop(inputCols=feature_cols, threshold=0.2).fit(train)
    stages.append(drop)
    df = drop.transform(train)
    numeric = [c for c in numeric_columns(df) if c in feature_cols]
    strings = [c for c in string_columns(df) if c in feature_cols]
    cast = CastDoubleModel(numeric)
    stages.append(cast)
    df = cast.transform(df)
    if impute:
        m = MeanImputer(inputCols=numeric).fit(df)
        stages.append(m)
        df = m.transform(df)
    if scale:
        s = MinMax(inputCols=[c for c in numeric if c in df.columns]).fit(df)
        stages.append(s)
        df = s.transform(df)
    if not impute:
        f = BelowRangeFill(inputCols=numeric).fit(df)
        stages.append(f)
        df = f.transform(df)
    mode = ModeImputer(inputCols=strings).fit(df)
    stages.append(mode)
    df = mode.transform(df)
    # a level not seen in training gets the last number, which the encoder leaves out
    numbers, levels = [f"{c}__number" for c in strings], [f"{c}__levels" for c in strings]
    names = [c for c in numeric if c in df.columns]
    inputs = list(names)
    if strings:
        indexer = StringIndexer(inputCols=strings, outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc").fit(df)
        stages += [indexer, OneHotEncoder(inputCols=numbers, outputCols=levels).fit(indexer.transform(df))]
        safe = sanitize_names([*names, *(f"{c}_{v}" for c, found in zip(strings, indexer.labelsArray) for v in found)])
        names += [safe[f"{c}_{v}"] for c, found in zip(strings, indexer.labelsArray) for v in found]
        inputs += levels
    stages.append(L.assembler(inputs))
    return PipelineModel(stages=stages), names


def fit_pipeline(train: DataFrame, feature_cols: list[str], classifier=None, scale: bool = True, impute: bool = True):
    """Preprocessing plus classifier as one fitted PipelineModel."""
    train = train.persist()
    prep, names = fit_preprocessing(train, feature_cols, scale, impute)
    clf = (classifier or L.gbt()).fit(prep.transform(train))
    train.unpersist()
    return L.chain(prep, clf), names


def application_features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL, "split")]


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


# --- jobs -----------------------------------------------------------------------------

def fit_and_save_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42):
    """Fit the baseline on train, save it, reload it and check that the
    reloaded model scores dev identically. Returns (model path, dev scores)."""
    out_dir = out_dir or new_work_dir(spark, "baseline")
    apps = labelled_applicants(spark, data_dir, seed)
    model, _ = fit_pipeline(_split(apps, "train"), application_features(apps))
    path = f"{out_dir}/baseline_model"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    dev = _split(apps, "dev")
    before = L.score(model, dev, [KEY, LABEL]).withColumnRenamed("score", "_s0")
    after = L.score(reloaded, dev, [KEY, LABEL])
    diff = before.join(after, [KEY, LABEL]).where(F.col("_s0") != F.col("score")).limit(1).count()
    if diff:
        raise AssertionError("reloaded baseline model scores differ")
    return path, after


def baseline_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev scores of the saved and reloaded baseline model."""
    return fit_and_save_baseline(spark, data_dir)[1]


def application_scoring_export(spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the unlabelled applicants with a saved baseline model and write
    the prediction file (CSV, header SK_ID_CURR,TARGET)."""
    out_dir = out_dir or new_work_dir(spark, "export")
    if model_path is None:
        model_path, _ = fit_and_save_baseline(spark, data_dir, out_dir)
    model = PipelineModel.load(model_path)
    test = read_table(spark, data_dir, "application_test")
    scored = L.score(model, test, [KEY], "TARGET")
    return write_predictions_csv(scored, f"{out_dir}/predictions", KEY, "TARGET")


def model_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train and dev AUC of boosted trees, a random forest and L2 logistic
    regression on the same baseline features."""
    apps = labelled_applicants(spark, data_dir, seed)
    train = _split(apps, "train").persist()
    prep, _ = fit_preprocessing(train, application_features(apps))
    ready_train = prep.transform(train).select(KEY, LABEL, "features").persist()
    ready_dev = prep.transform(_split(apps, "dev")).select(KEY, LABEL, "features").persist()
    n = ready_train.count()
    rows = []
    for name, clf in (
        ("boosted_trees", L.gbt()),
        ("random_forest", L.random_forest()),
        ("logistic_regression", L.logistic_l2(n)),
    ):
        m = clf.fit(ready_train)
        rows.append((name, L.auc(L.score(m, ready_train, [LABEL])), L.auc(L.score(m, ready_dev, [LABEL]))))
    return spark.createDataFrame(rows, "model string, train_auc double, dev_auc double")


def preprocessing_ablation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Change in train and dev AUC from adding scaling and from adding imputation."""
    apps = labelled_applicants(spark, data_dir, seed).persist()
    feats = application_features(apps)
    train, dev = _split(apps, "train"), _split(apps, "dev")

    def aucs(scale: bool, impute: bool) -> tuple[float, float]:
        model, _ = fit_pipeline(train, feats, scale=scale, impute=impute)
        return L.auc(L.score(model, train, [LABEL])), L.auc(L.score(model, dev, [LABEL]))

    full = aucs(True, True)
    no_scale = aucs(False, True)
    no_impute = aucs(True, False)
    rows = [
        ("scaling", full[0] - no_scale[0], full[1] - no_scale[1]),
        ("imputation", full[0] - no_impute[0], full[1] - no_impute[1]),
    ]
    return spark.createDataFrame(rows, "change string, train_auc_change double, dev_auc_change double")


def _fit_matrix_gbt(filled: DataFrame, features: list[str], split: str | list[str] = "train", **params):
    splits = [split] if isinstance(split, str) else split
    asm = L.assembler(features)
    data = asm.transform(filled.where(F.col("split").isin(*splits))).select(KEY, LABEL, "features")
    return asm, L.gbt(**params).fit(data)


def split_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts of a boosted-tree model fitted on the full feature matrix."""
    filled, features = matrix_inputs(spark, data_dir)
    _, model = _fit_matrix_gbt(filled, features)
    return split_counts(spark, model, features)


def _interpolated_quantile(values: list[float], q: float) -> float:
    xs = sorted(values)
    pos = q * (len(xs) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def feature_pruning_rounds(spark: SparkSession, data_dir: str, rounds: int = 20, share: float = 0.03) -> DataFrame:
    """Each round drops every feature whose split count is at or below the
    ``share`` quantile of the previous model's counts, refits and scores."""
    filled, features = matrix_inputs(spark, data_dir)
    current = list(features)
    scored_splits = filled.where(F.col("split").isin("train", "dev"))
    out = []
    for r in range(rounds + 1):
        asm, model = _fit_matrix_gbt(filled, current)
        scored = L.score(model, asm.transform(scored_splits), [LABEL, "split"])
        aucs = {row["split"]: row["auc"] for row in exact_auc(scored, LABEL, "score", ["split"]).collect()}
        out.append((r, len(current), aucs.get("train"), aucs.get("dev"), sorted(current)))
        if r == rounds:
            break
        imp = {row["feature"]: row["importance"] for row in split_counts(spark, model, current).collect()}
        cut = _interpolated_quantile(list(imp.values()), share)
        survivors = [f for f in current if imp[f] > cut]
        if not survivors:
            break
        current = survivors
    return spark.createDataFrame(
        out, "round int, n_features long, train_auc double, dev_auc double, features array<string>"
    )


# Search space of the boosted-tree tuning jobs: (name, low, high, scale, step).
SEARCH_SPACE = (
    ("num_leaves", 20, 149, "int", 1),
    ("learning_rate", 0.005, 0.5, "log", None),
    ("subsample_for_bin", 20000, 280000, "int", 20000),
    ("min_child_samples", 20, 495, "int", 5),
    ("reg_alpha", 0.01, 100.0, "log", None),
    ("reg_lambda", 0.01, 100.0, "log", None),
    ("colsample_bytree", 0.6, 1.0, "uniform", None),
    ("subsample", 0.5, 1.0, "uniform", None),
)

def draw_params(rng: np.random.Generator) -> dict[str, float]:
    out = {}
    for name, lo, hi, kind, step in SEARCH_SPACE:
        if kind == "log":
            out[name] = float(np.exp(rng.uniform(np.log(lo), np.log(hi))))
        elif kind == "uniform":
            out[name] = float(rng.uniform(lo, hi))
        else:
            out[name] = float(lo + step * rng.integers(0, (hi - lo) // step + 1))
    return out


def tree_settings(params: dict[str, float], trees: int, left_out: int = -1) -> Settings:
    """Settings of the boosted trees for one draw. Bins always come from all
    rows, so ``subsample_for_bin`` is drawn and reported only."""
    return Settings(
        trees=trees,
        leaves=int(params["num_leaves"]),
        learning_rate=params["learning_rate"],
        min_rows=int(params["min_child_samples"]),
        l1=params["reg_alpha"],
        l2=params["reg_lambda"],
        column_share=params["colsample_bytree"],
        row_share=params["subsample"],
        left_out=left_out,
    )


def fit_chosen(rows: DataFrame, features: list[str], params: dict[str, float], trees: int) -> PipelineModel:
    """One boosted-tree model with chosen parameters, fitted on all ``rows``,
    which have the vectors of ``features``. The model makes these itself."""
    fitted = fit_boosted(rows, [tree_settings(params, trees)], KEY, LABEL, keep=True)
    return L.chain(L.assembler(features), fitted.model())


def search_draws(
    spark: SparkSession, filled: DataFrame, features: list[str], out_dir: str, draws: int = 80, folds: int = 5, trees: int = 100, seed: int = 42
) -> DataFrame:
    """Score random parameter draws by cross-validation on the train rows of an
    applicant matrix, refit the best on all of them, and write it to ``out_dir``:
    the model to best_model, its parameters as a line of JSON to best_params."""
    train = _split(filled, "train")
    dealt = assign_folds(train.select(KEY, LABEL), KEY, LABEL, k=folds, seed=seed).select(KEY, "fold")
    train = L.assembler(features).transform(train).select(KEY, LABEL, "features").join(dealt, KEY).persist()
    rng = np.random.default_rng(seed)
    params = [draw_params(rng) for _ in range(draws)]
    fitted = fit_boosted(train, [tree_settings(p, trees, k) for p in params for k in range(folds)], KEY, LABEL, "fold")
    aucs = {r["model"]: r["auc"] for r in exact_auc(fitted.left_out_scores(spark), "label", "score", ["model"]).collect()}
    rows = []
    for i, p in enumerate(params):
        scores = [aucs[i * folds + k] for k in range(folds) if aucs.get(i * folds + k) is not None]
        rows.append((i + 1, p, float(np.mean(scores)), float(np.std(scores))))
    best = max(rows, key=lambda r: r[2])
    fit_chosen(train, features, best[1], trees).write().save(f"{out_dir}/best_model")
    train.unpersist()
    # written through Spark, so that the folder may be on any shared file system
    spark.createDataFrame([(json.dumps(best[1]),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{out_dir}/best_params")
    return spark.createDataFrame(rows, "draw int, params map<string,double>, mean_cv_auc double, std_cv_auc double")


def random_search_cv(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None, **search) -> DataFrame:
    """Random search over the boosted-tree parameters: 80 draws, each scored by
    the AUC of five stratified folds of the train split. See ``search_draws``."""
    filled, features = matrix_inputs(spark, data_dir, seed)
    return search_draws(spark, filled, features, out_dir or new_work_dir(spark, "search"), seed=seed, **search)


def chosen_params(spark: SparkSession, search_dir: str) -> dict[str, float]:
    """The parameters that a random search found best."""
    return json.loads(spark.read.text(f"{search_dir}/best_params").first()["value"])


def final_refit_and_score(
    spark: SparkSession, data_dir: str, search_dir: str | None = None, trees: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Refit on train plus dev with the parameters that the random search in
    ``search_dir`` chose (without one, a search is run first), score the test
    split and the unlabelled applicants, and write the unlabelled prediction file."""
    out_dir = out_dir or new_work_dir(spark, "final")
    filled, features = matrix_inputs(spark, data_dir)
    if search_dir is None:
        search_dir = f"{out_dir}/search"
        search_draws(spark, filled, features, search_dir, trees=trees)
    labelled = L.assembler(features).transform(filled.where(F.col("split").isin("train", "dev")))
    model = fit_chosen(labelled, features, chosen_params(spark, search_dir), trees)
    scored = L.score(model, filled.where(F.col("split").isin("test", "unlabelled")), [KEY, "split"]).persist()
    write_predictions_csv(scored.where(F.col("split") == "unlabelled").withColumnRenamed("score", "TARGET"), f"{out_dir}/predictions")
    return scored


def learning_curve(
    spark: SparkSession, data_dir: str, sizes: tuple[float, ...] = (0.1, 0.325, 0.55, 0.775, 1.0), folds: int = 5, seed: int = 42
) -> DataFrame:
    """Train and validation AUC and fit time of the whole baseline pipeline
    as the training size grows, over stratified folds.

    The folds of one size are fitted side by side, so each fit's time is that of
    a cluster shared with the others.
    """
    apps = read_table(spark, data_dir, "application_train")
    folded = assign_folds(apps, KEY, LABEL, k=folds, seed=seed)
    ordered = with_position(folded, [F.col("fold"), F.xxhash64(F.lit(seed), F.col(KEY)), F.col(KEY)], pos_col="_o").persist()
    feats = [c for c in apps.columns if c not in (KEY, LABEL)]
    counts = {r["fold"]: r["count"] for r in ordered.groupBy("fold").count().collect()}
    n_total = sum(counts.values())
    n_max = min(n_total - counts[k] for k in range(folds))

    def fit_fold(size: int, k: int) -> tuple[float | None, float | None, float]:
        rest = ordered.where(F.col("fold") != k)
        # the first `size` training rows in a fixed seeded order
        first = with_position(rest, [F.col("_o")], pos_col="_r").where(F.col("_r") < size)
        start = time.perf_counter()
        model, _ = fit_pipeline(first, feats)
        seconds = time.perf_counter() - start
        both = first.drop("_r").withColumn("_seen", F.lit(True)).unionByName(ordered.where(F.col("fold") == k).withColumn("_seen", F.lit(False)))
        aucs = {r["_seen"]: r["auc"] for r in exact_auc(L.score(model, both, [LABEL, "_seen"]), LABEL, "score", ["_seen"]).collect()}
        return aucs.get(True), aucs.get(False), seconds

    results = []
    for frac in sizes:
        size = int(frac * n_max)
        with ThreadPoolExecutor(folds) as pool:
            jobs = [pool.submit(inheritable_thread_target(spark)(fit_fold), size, k) for k in range(folds)]
            arr = np.array([job.result() for job in jobs], dtype=float)
        results.append((size, *[float(v) for v in (arr[:, 0].mean(), arr[:, 0].std(), arr[:, 1].mean(), arr[:, 1].std(), arr[:, 2].mean(), arr[:, 2].std())]))
    return spark.createDataFrame(
        results,
        "train_size long, train_auc_mean double, train_auc_std double, val_auc_mean double, val_auc_std double, "
        "fit_seconds_mean double, fit_seconds_std double",
    )


def network_inputs(spark: SparkSession, data_dir: str):
    """Matrix features filled by family and min-max scaled on train, dealt to at
    least as many tasks as there are cores, since every training step waits for the longest."""
    filled, features = matrix_inputs(spark, data_dir)
    scaler = MinMax(inputCols=features).fit(_split(filled, "train"))
    asm = L.assembler(features)
    ready = asm.transform(scaler.transform(filled)).select(KEY, LABEL, "split", "features")
    tasks = max(spark.sparkContext.defaultParallelism, -(-filled.count() // NETWORK_ROWS_PER_TASK))
    if filled.select(KEY).rdd.getNumPartitions() < tasks:
        ready = ready.repartition(tasks, KEY)
    ready = ready.persist()
    return ready, len(features)


def network_classifier_fit(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (100,)) -> DataFrame:
    """Dev scores of a feed-forward network trained on the full features."""
    ready, d = network_inputs(spark, data_dir)
    model = L.network(d, hidden).fit(_split(ready, "train"))
    return L.score(model, _split(ready, "dev"), [KEY, LABEL])


def network_training_history(
    spark: SparkSession, data_dir: str, epochs: int = 20, steps_per_epoch: int = 5, hidden: tuple[int, ...] = (100,)
) -> DataFrame:
    """Train and dev AUC after each epoch, each continuing from the previous
    weights; the earliest epoch with the highest dev AUC is marked best."""
    ready, d = network_inputs(spark, data_dir)
    train, dev = _split(ready, "train").persist(), _split(ready, "dev").persist()
    weights = None
    rows = []
    for e in range(1, epochs + 1):
        clf = L.network(d, hidden, maxIter=steps_per_epoch)
        if weights is not None:
            clf.setInitialWeights(weights)
        model = clf.fit(train)
        weights = model.weights
        rows.append((e, L.auc(L.score(model, train, [LABEL])), L.auc(L.score(model, dev, [LABEL]))))
    best = max(rows, key=lambda r: (r[2], -r[0]))[0]
    out = [(e, tr, dv, abs(tr - dv), e == best) for e, tr, dv in rows]
    return spark.createDataFrame(out, "epoch int, train_auc double, dev_auc double, gap double, is_best boolean")


def fit_network_early_stopped(
    train: DataFrame,
    n_inputs: int,
    hidden: tuple[int, ...] = (100,),
    checkpoints: tuple[int, ...] = (5, 10, 15, 20, 30, 40),
    rebalance: bool = False,
    seed: int = 42,
):
    """A network whose training length is chosen on held-out rows.

    One stratified fifth of ``train`` is held out; a network is trained on the
    rest, continuing from the previous weights up to each checkpoint. The length
    with the best held-out AUC is then used to train on all rows. With
    ``rebalance`` training rows are oversampled to 50/50. Stopping early keeps the scores away from 0 and 1,
    where distinct scores would collapse into ties after calibration.
    """
    folded = assign_folds(train, KEY, LABEL, k=5, seed=seed).persist()
    fit_rows = folded.where(F.col("fold") != 0).drop("fold")
    held = folded.where(F.col("fold") == 0).drop("fold")
    if rebalance:
        fit_rows = oversample_positives(fit_rows, KEY, LABEL, seed=seed).drop("is_copy")
    fit_rows = fit_rows.persist()
    best, best_auc, weights, done = checkpoints[0], -1.0, None, 0
    for stop in checkpoints:
        clf = L.network(n_inputs, hidden, maxIter=stop - done)
        if weights is not None:
            clf.setInitialWeights(weights)
        model = clf.fit(fit_rows)
        weights, done = model.weights, stop
        a = L.auc(L.score(model, held, [LABEL]))
        if a is not None and a > best_auc:
            best, best_auc = stop, a
    folded.unpersist()
    fit_rows.unpersist()
    all_rows = (oversample_positives(train, KEY, LABEL, seed=seed).drop("is_copy") if rebalance else train).persist()
    model = L.network(n_inputs, hidden, maxIter=best).fit(all_rows)
    all_rows.unpersist()
    return model


def rebalanced_network_calibration(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (100,), seed: int = 42) -> DataFrame:
    """Dev AUC, log loss and mean score of the tuned network, the network
    retrained on 50/50 oversampled train rows, and that network calibrated
    with a sigmoid fitted on the unsampled dev split."""
    ready, d = network_inputs(spark, data_dir)
    train, dev = _split(ready, "train").persist(), _split(ready, "dev").persist()
    plain = fit_network_early_stopped(train, d, hidden, seed=seed)
    balanced = fit_network_early_stopped(train, d, hidden, rebalance=True, seed=seed)
    s_plain = L.score(plain, dev, [KEY, LABEL]).persist()
    s_bal = L.score(balanced, dev, [KEY, LABEL]).persist()
    a, b = platt_fit(s_bal, "score", LABEL)
    s_cal = s_bal.select(KEY, LABEL, platt_apply(F.col("score"), a, b).alias("score"))
    rows = []
    for stage, s in (("network", s_plain), ("rebalanced", s_bal), ("calibrated", s_cal)):
        ll = log_loss_by(s, LABEL, "score").first()["log_loss"]
        mean = s.agg(F.avg("score")).first()[0]
        rows.append((stage, L.auc(s), ll, mean))
    return spark.createDataFrame(rows, "stage string, dev_auc double, dev_log_loss double, mean_score double")


def tree_attribution(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact Shapley contributions of the baseline boosted-tree model for
    every dev applicant, with each feature's rank by mean |contribution|."""
    apps = labelled_applicants(spark, data_dir, seed)
    model, inputs = fit_pipeline(_split(apps, "train"), application_features(apps))
    dev = model.transform(_split(apps, "dev"))
    contrib, _ = attribution_rows(spark, model.stages[-1], dev, KEY, "features", inputs)
    contrib = contrib.persist()
    ranks = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("_m"))
    # one row per model feature
    w = Window.orderBy(F.desc("_m"), F.asc("feature"))
    ranks = ranks.select("feature", F.row_number().over(w).alias("rank_by_mean_abs"))
    return contrib.join(F.broadcast(ranks), "feature").select(KEY, "feature", "contribution", "rank_by_mean_abs")


def imputation_model_trial(spark: SparkSession, data_dir: str, target: str = "EXT_SOURCE_1") -> DataFrame:
    """In-sample MSE and MAE of boosted regression trees predicting a sparse
    column from the other numeric columns, beside its mean."""
    from pyspark.ml.regression import GBTRegressor

    apps = read_table(spark, data_dir, "application_train")
    rows = apps.where(F.col(target).isNotNull()).persist()
    predictors = numeric_columns(apps, exclude=(KEY, LABEL, target))
    imp = MeanImputer(inputCols=predictors).fit(CastDoubleModel(predictors).transform(rows))
    prepared = imp.transform(CastDoubleModel(predictors).transform(rows))
    kept = [c for c in predictors if c in prepared.columns]
    data = L.assembler(kept).transform(prepared)
    model = GBTRegressor(labelCol=target, featuresCol="features", maxIter=50, maxDepth=5, seed=42).fit(data)
    pred = model.transform(data)
    mean = rows.agg(F.avg(target)).first()[0]
    e_model = F.col("prediction") - F.col(target)
    e_mean = F.lit(mean) - F.col(target)
    m = pred.agg(F.avg(e_model * e_model).alias("mse"), F.avg(F.abs(e_model)).alias("mae")).first()
    b = rows.agg(F.avg(e_mean * e_mean).alias("mse"), F.avg(F.abs(e_mean)).alias("mae")).first()
    return spark.createDataFrame([("mean", b["mse"], b["mae"]), ("model", m["mse"], m["mae"])], "method string, mse double, mae double")


# --- adaptive (sequential model-based) search ---------------------------------------------

def _to_unit(p: dict[str, float]) -> np.ndarray:
    """Map a parameter set into [0, 1]^d (log scale where the space is log)."""
    out = []
    for name, lo, hi, kind, _ in SEARCH_SPACE:
        v = p[name]
        out.append((np.log(v) - np.log(lo)) / (np.log(hi) - np.log(lo)) if kind == "log" else (v - lo) / (hi - lo))
    return np.array(out)


def _from_unit(u: np.ndarray) -> dict[str, float]:
    out = {}
    for (name, lo, hi, kind, step), x in zip(SEARCH_SPACE, np.clip(u, 0.0, 1.0)):
        if kind == "log":
            out[name] = float(np.exp(np.log(lo) + x * (np.log(hi) - np.log(lo))))
        elif kind == "uniform":
            out[name] = float(lo + x * (hi - lo))
        else:
            out[name] = float(lo + step * round(x * (hi - lo) / step))
    return out


def propose(trials: list[tuple[dict, float]], rng: np.random.Generator, n_random: int = 20, gamma: float = 0.25, candidates: int = 24) -> dict[str, float]:
    """Next parameter set: random for the first ``n_random`` trials, then the
    candidate (drawn around good trials) with the best ratio of good to bad
    Parzen densities (tree-structured Parzen estimator, Bergstra et al. 2011)."""
    if len(trials) < n_random:
        return draw_params(rng)
    ordered = sorted(trials, key=lambda t: -t[1])
    n_good = max(1, int(np.ceil(gamma * len(ordered))))
    good = np.array([_to_unit(p) for p, _ in ordered[:n_good]])
    bad = np.array([_to_unit(p) for p, _ in ordered[n_good:]])
    bw = max(0.05, 1.0 / len(trials) ** 0.2 * 0.2)

    def density(x: np.ndarray, pts: np.ndarray) -> float:
        if len(pts) == 0:
            return 1.0
        d = np.exp(-0.5 * ((x[None, :] - pts) / bw) ** 2).prod(axis=1)
        return float(d.mean()) + 1e-300

    best, best_ratio = None, -np.inf
    for _ in range(candidates):
        centre = good[rng.integers(len(good))]
        x = np.clip(centre + rng.normal(0, bw, size=centre.shape), 0.0, 1.0)
        ratio = density(x, good) / density(x, bad)
        if ratio > best_ratio:
            best, best_ratio = x, ratio
    return _from_unit(best)


def propose_together(trials: list[tuple[dict, float]], n: int, rng: np.random.Generator, n_random: int = 20) -> list[dict[str, float]]:
    """Several parameter sets to try at once. Each counts those before it as
    finished, with the median score so far, so that they differ."""
    pending = []
    middle = float(np.median([score for _, score in trials])) if trials else 0.5
    for _ in range(n):
        pending.append(propose([*trials, *((p, middle) for p in pending)], rng, n_random))
    return pending


TRIALS = "trial int, params map<string,double>, dev_auc double"


def stored_trials(spark: SparkSession, trials_dir: str) -> list[tuple[int, dict[str, float], float]]:
    try:
        rows = spark.read.schema(TRIALS).parquet(trials_dir).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return sorted((r["trial"], dict(r["params"]), r["dev_auc"]) for r in rows)


def run_trials(
    spark: SparkSession,
    filled: DataFrame,
    features: list[str],
    trials_dir: str,
    budget: int = 40,
    n_random: int = 20,
    together: int = 5,
    trees: int = 100,
    seed: int = 42,
) -> None:
    """Add trials to the table in ``trials_dir`` until it has ``budget``, each a
    model fitted on the train rows of an applicant matrix and scored on dev.

    The first ``n_random`` are random; after them ``together`` trials are
    proposed and fitted at once.
    """
    trials = [(p, a) for _, p, a in stored_trials(spark, trials_dir)]
    rows = L.assembler(features).transform(filled.where(F.col("split").isin("train", "dev")))
    rows = rows.select(KEY, LABEL, "features", (F.col("split") == "dev").cast("int").alias("is_dev")).persist()
    rng = np.random.default_rng(seed + len(trials))
    while len(trials) < budget:
        n = min(budget, n_random) - len(trials) if len(trials) < n_random else min(together, budget - len(trials))
        params = propose_together(trials, n, rng, n_random)
        fitted = fit_boosted(rows, [tree_settings(p, trees, left_out=1) for p in params], KEY, LABEL, "is_dev")
        aucs = {r["model"]: r["auc"] for r in exact_auc(fitted.left_out_scores(spark), "label", "score", ["model"]).collect()}
        new = [(len(trials) + i + 1, p, aucs[i]) for i, p in enumerate(params)]
        spark.createDataFrame(new, TRIALS).coalesce(1).write.mode("append").parquet(trials_dir)
        trials += [(p, a) for _, p, a in new]
    rows.unpersist()


def adaptive_search(spark: SparkSession, data_dir: str, budget: int = 40, seed: int = 42, trials_dir: str | None = None, **search) -> DataFrame:
    """Adaptive search maximising the dev AUC of the boosted-tree model: 20
    random trials, then 20 near the best ones so far. See ``run_trials``.

    A later call with the same ``trials_dir`` goes on after the stored trials, up
    to its ``budget``. Returns every trial: trial, params, dev_auc, is_best.
    """
    trials_dir = trials_dir or new_work_dir(spark, "adaptive")
    if len(stored_trials(spark, trials_dir)) < budget:
        run_trials(spark, *matrix_inputs(spark, data_dir, seed), trials_dir, budget, seed=seed, **search)
    # one row for each trial
    best = Window.orderBy(F.desc("dev_auc"), F.asc("trial"))
    return spark.read.schema(TRIALS).parquet(trials_dir).select("*", (F.row_number().over(best) == 1).alias("is_best"))
