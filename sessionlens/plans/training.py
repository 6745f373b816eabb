"""Jobs that balance, split, train, score and evaluate on labelled sessions.

The labelled session table is reduced to usable training rows (one per
session_key, label 0 or 1, no null or NaN feature). Balancing and splitting
are keyed on session_key, so the same seed gives the same rows anywhere.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import storage
from sessionlens.operators import evaluation as ev
from sessionlens.operators import models as md
from sessionlens.operators import sampling as sp
from sessionlens.operators import sessions as ss
from sessionlens.operators.runs import validate_run_requests as validate_runs
from sessionlens.plans.preprocessing import write_parquet
from sessionlens.plans.sql_common import DISTINCT_LABELLED_CTE, nan_sql
from sessionlens.functions.hashing import BALANCE_SALT, keyed_uniform, keyed_uniform_sql
from sessionlens.schemas import FEATURES, SESSION_KEYS
from sessionlens.sources import delimited as dl
from sessionlens.sources import tables

KEY = ["session_key"]

REPORT_SCHEMA = (
    "n_train long, n_test long, tp long, fn long, fp long, tn long, accuracy double, precision double, "
    "recall double, f1_anomaly double, f1_weighted double, train_ms long, test_ms long"
)


def training_rows(spark: SparkSession, tables_dir: str, table: str = "labelled_sessions") -> DataFrame:
    return sp.usable_training_rows(tables.read_table(spark, tables_dir, table), KEY)


def stored_training_rows(spark: SparkSession, tables_dir: str, table: str = "labelled_sessions") -> DataFrame:
    """The training rows, written once for jobs that run over them many times."""
    rows = training_rows(spark, tables_dir, table).select(*KEY, *FEATURES, "anomaly")
    return storage.write_and_read(rows, "training_rows")


TRAINING_ROWS_CTE = DISTINCT_LABELLED_CTE + """,
tr as (select * from ls where anomaly in (0, 1) and """ + " and ".join(
    f"{f} is not null and not {nan_sql(f)}" for f in FEATURES
) + ")"


def select_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six features unchanged and the last column of the training layout as a double label."""
    sessions = tables.labelled_sessions(spark, tables_dir).dropDuplicates(KEY)
    layout = sessions.select("session_key", *FEATURES, "anomaly")
    last = layout.columns[-1]
    return layout.withColumn("label", F.col(last).cast("double")).drop(last)


SELECT_LABEL_SQL = ("with " + DISTINCT_LABELLED_CTE + "\nselect session_key, " + ", ".join(FEATURES)
                    + ", cast(anomaly as double) as label from ls")


def filter_class(spark: SparkSession, tables_dir: str, value: int = 1) -> DataFrame:
    """Sessions of one class; null and other labels belong to none."""
    sessions = tables.labelled_sessions(spark, tables_dir).dropDuplicates(KEY)
    return sessions.where(F.col("anomaly") == value).select("session_key", "anomaly")


FILTER_CLASS_SQL = "with " + DISTINCT_LABELLED_CTE + "\nselect session_key, anomaly from ls where anomaly = 1"


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six features as one numeric array per usable training row, with a double label."""
    rows = md.feature_array(training_rows(spark, tables_dir))
    return rows.select("session_key", "features", F.col("anomaly").cast("double").alias("label"))


ASSEMBLE_FEATURES_SQL = ("with " + TRAINING_ROWS_CTE + "\nselect session_key, ["
                         + ", ".join(f"cast({f} as double)" for f in FEATURES)
                         + "] as features, cast(anomaly as double) as label from tr")


def undersample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sp.undersample(training_rows(spark, tables_dir), KEY, seed).select("session_key", "anomaly")


def _u(salt: str, seed: int = 42) -> str:
    return keyed_uniform_sql(seed, salt, "cast(session_key as varchar)")


UNDERSAMPLE_SQL = "with " + TRAINING_ROWS_CTE + f""",
c as (select count(*) filter (where anomaly = 0) as normals, count(*) filter (where anomaly = 1) as anomalies from tr)
select session_key, anomaly from tr, c
where anomaly = 1 or {_u('balance')} < least(1.0, anomalies / normals)
"""


def undersample_exact(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sp.undersample_exact(training_rows(spark, tables_dir), KEY, seed).select("session_key", "anomaly")


UNDERSAMPLE_EXACT_SQL = "with " + TRAINING_ROWS_CTE + f""",
c as (select count(*) filter (where anomaly = 1) as k from tr),
n as (select session_key, row_number() over (order by {_u('balance')}, session_key) as rk from tr where anomaly = 0)
select session_key, anomaly from tr where anomaly = 1
union all
select session_key, 0 from n, c where rk <= k
"""


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    return sp.train_test_split(training_rows(spark, tables_dir), KEY, seed, ratio).select(
        "session_key", "anomaly", "split"
    )


TRAIN_TEST_SPLIT_SQL = "with " + TRAINING_ROWS_CTE + f"""
select session_key, anomaly, case when {_u('split')} < 0.8 then 'train' else 'test' end as split from tr
"""


def train_test_split_exact(spark: SparkSession, tables_dir: str, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    return sp.train_test_split_exact(training_rows(spark, tables_dir), KEY, seed, ratio).select(
        "session_key", "anomaly", "split"
    )


TRAIN_TEST_SPLIT_EXACT_SQL = "with " + TRAINING_ROWS_CTE + f""",
r as (select *, row_number() over (order by {_u('split')}, session_key) as rk, count(*) over () as n from tr)
select session_key, anomaly, case when rk <= round(0.8 * n) then 'train' else 'test' end as split from r
"""


def balanced_split(spark: SparkSession, tables_dir: str, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    rows = sp.balanced_split(training_rows(spark, tables_dir), KEY, seed, ratio)
    return rows.select("session_key", F.col("anomaly").cast("double").alias("label"), "split")


BALANCED_SPLIT_SQL = "with " + TRAINING_ROWS_CTE + f""",
c as (select count(*) filter (where anomaly = 0) as normals, count(*) filter (where anomaly = 1) as anomalies from tr),
b as (select tr.* from tr, c where anomaly = 1 or {_u('balance')} < least(1.0, anomalies / normals))
select session_key, cast(anomaly as double) as label,
  case when {_u('split')} < 0.8 then 'train' else 'test' end as split from b
"""


def evaluate(fitted, test: DataFrame, model: str) -> tuple[DataFrame, dict, int]:
    """Score the test rows and compute the confusion matrix; the timing covers that action."""
    start = time.perf_counter()
    scored = md.score(fitted, test, model)
    row = ev.confusion_matrix(scored).first()
    test_ms = int(round((time.perf_counter() - start) * 1000))
    return scored, row.asDict(), test_ms


def _fit_job(spark: SparkSession, tables_dir: str, model: str, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    split = sp.balanced_split(rows, KEY, seed, ratio)
    assembled = md.prepare(md.assemble(split.select(*KEY, *FEATURES, "anomaly", "split")))
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    if model == "nb":
        _check_nb(assembled)
    fitted, _ = md.fit(train, model, seed)
    scored = md.score(fitted, test, model)
    cols = ["session_key", "label", "prediction"]
    if model.startswith("svm"):
        cols.append("margin")
    if model == "lr":
        scored = scored.withColumnRenamed("probability_1", "probability_p")
        return scored.select(*cols, F.col("probability_p").alias("probability"))
    return scored.select(*cols)


def _check_nb(assembled: DataFrame) -> None:
    arr = assembled.select(md.vector_to_array("features").alias("a"))
    md.check_non_negative(arr.select(*[F.col("a")[i].alias(f) for i, f in enumerate(FEATURES)]))


def fit_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM with intercept and standardisation, threshold 0.7 on the margin."""
    return _fit_job(spark, tables_dir, "svm")


def fit_svm_no_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM through the origin on unscaled features, both classes weighted."""
    return _fit_job(spark, tables_dir, "svm_no_intercept")


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_job(spark, tables_dir, "dt")


def fit_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes; fails clearly when a feature is negative."""
    return _fit_job(spark, tables_dir, "nb")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_job(spark, tables_dir, "rf")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_job(spark, tables_dir, "lr")


# The held-out rows of every fit job: which sessions are tested and their labels.
FIT_TEST_ROWS_SQL = BALANCED_SPLIT_SQL


def experiment(rows: DataFrame, key_cols: list[str], models: list[str], seed: int = 42, ratio: float = 0.8,
               exact: bool = False, svm_max_iter: int = 100) -> list[dict]:
    """Balance, split and train each model on the same split; one report dict per model."""
    split = sp.balanced_split(rows, key_cols, seed, ratio, exact)
    assembled = md.prepare(md.assemble(split.select(*key_cols, *FEATURES, "anomaly", "split")))
    return compare_models(assembled, models, seed, svm_max_iter)


def compare_models(assembled: DataFrame, models: list[str], seed: int = 42, svm_max_iter: int = 100) -> list[dict]:
    """Train and evaluate each model on prepared rows with ``features``, ``label`` and ``split``; frees the rows."""
    counts = assembled.agg(F.count_if(F.col("split") == "train").alias("tr"),
                           F.count_if(F.col("split") == "test").alias("te")).first()
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    reports = []
    for model in models:
        base = {"model": model, "n_train": int(counts["tr"]), "n_test": int(counts["te"])}
        try:
            if model == "nb":
                _check_nb(assembled)
            fitted, train_ms = md.fit(train, model, seed, svm_max_iter)
            _, cm, test_ms = evaluate(fitted, test, model)
            base.update(cm, train_ms=train_ms, test_ms=test_ms)
        except md.NegativeFeatureError:
            pass
        reports.append(base)
    assembled.unpersist()
    return reports


def _report_frame(spark: SparkSession, reports: list[dict], lead: list[tuple[str, str]]) -> DataFrame:
    fields = [name for name, _ in lead] + [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    schema = ", ".join([f"{n} {t}" for n, t in lead] + [REPORT_SCHEMA])
    rows = [tuple(r.get(f) for f in fields) for r in reports]
    return spark.createDataFrame(rows, schema)


def compare_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model on the same balanced split (seed 42, ratio 0.8): hold-out quality and timings."""
    reports = experiment(training_rows(spark, tables_dir), KEY, md.MODELS, 42, 0.8)
    return _report_frame(spark, reports, [("model", "string")]).select(
        "model", "n_train", "n_test", *ev.METRICS, "train_ms", "test_ms"
    )


def seed_sweep(spark: SparkSession, tables_dir: str, model: str = "svm") -> DataFrame:
    """One model over seeds 1 to 10: counts, accuracy and weighted F1 per seed."""
    rows = stored_training_rows(spark, tables_dir)
    reports = []
    for seed in range(1, 11):
        (r,) = experiment(rows, KEY, [model], seed, 0.8)
        r["seed"] = seed
        reports.append(r)
    return _report_frame(spark, reports, [("seed", "long")]).select(
        "seed", "n_train", "n_test", "tp", "fn", "fp", "tn", "accuracy", "f1_weighted"
    )


def ratio_sweep(spark: SparkSession, tables_dir: str, model: str = "dt") -> DataFrame:
    """The decision tree at training shares 0.5 to 0.9: sizes, accuracy and weighted F1."""
    rows = stored_training_rows(spark, tables_dir)
    reports = []
    for ratio in [0.5, 0.6, 0.7, 0.8, 0.9]:
        (r,) = experiment(rows, KEY, [model], 42, ratio)
        r["ratio"] = ratio
        reports.append(r)
    return _report_frame(spark, reports, [("ratio", "double")]).select(
        "ratio", "n_train", "n_test", "accuracy", "f1_weighted"
    )


def train_evaluate_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact balance and exact training size, no-intercept SVM; writes the run report."""
    (r,) = experiment(training_rows(spark, tables_dir), KEY, ["svm_no_intercept"], 42, 0.8, exact=True)
    report = _report_frame(spark, [r], [])
    out = storage.new_output_dir(spark, "train_evaluate_exact")
    write_parquet(report, out)
    return spark.read.parquet(out).select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])


def train_evaluate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted run request trained and evaluated; one report row per run, written.

    A run whose table is missing has no row; its error names the table, in the
    log and in the ``errors`` table beside the report.
    """
    runs = validate_runs(tables.run_requests(spark, tables_dir)).where("accepted").collect()
    reports, errors = [], []
    stored: dict = {}
    for run in sorted(runs, key=lambda r: r["request_id"]):
        table = run["input_table"] or "labelled_sessions"
        if table not in stored:
            found = storage.exists(spark, tables.table_path(tables_dir, table))
            stored[table] = stored_training_rows(spark, tables_dir, table) if found else None
        if stored[table] is None:
            errors.append((run["request_id"], f"training table {table} is missing"))
            logging.getLogger(__name__).error("run %s: %s", *errors[-1])
            continue
        (r,) = experiment(stored[table], KEY, [run["model"]], int(run["seed"]), float(run["ratio"]))
        r["request_id"] = run["request_id"]
        reports.append(r)
    report = _report_frame(spark, reports, [("request_id", "long"), ("model", "string")])
    out = storage.new_output_dir(spark, "train_evaluate_runs")
    write_parquet(spark.createDataFrame(errors, "request_id long, error string"), f"{out}/errors")
    write_parquet(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report").select(
        "request_id", "model", *[c.split()[0] for c in REPORT_SCHEMA.split(", ")])


def train_from_file(spark: SparkSession, path: str, model: str = "svm", seed: int = 42,
                    ratio: float = 0.8) -> DataFrame:
    """Balance, split, train and evaluate on a headerless delimited file of any width; writes the run report.

    The file needs no key: a line and its number among equal lines stand for
    one, so the order of lines doesn't matter. Lines with a missing or
    non-numeric value or a label other than 0 and 1 are set aside.
    """
    lines = dl.read_keyless_lines(spark, path)
    rows = storage.write_and_read(sp.number_equal_rows(lines, "copy"), "training_lines")
    totals = rows.agg(F.count("*").alias("lines"), F.max(F.size("features")).alias("features")).first()
    key = ["line", "copy"]
    split = sp.balanced_split(rows.where(F.col("label").isin(0, 1)), key, seed, ratio, label="label")
    (r,) = compare_models(md.prepare(split.select(array_to_vector("features").alias("features"), "label", "split")),
                          [model], seed)
    r.update(lines=totals["lines"], features=totals["features"])
    return storage.write_and_read(_report_frame(spark, [r], [("features", "int"), ("lines", "long")]), "file_report")


def train_scorer(spark: SparkSession, tables_dir: str, path: str, seed: int = 42, ratio: float = 0.8) -> None:
    """Fit the default classifier on the balanced training rows and save it at ``path``."""
    split = sp.balanced_split(training_rows(spark, tables_dir), KEY, seed, ratio)
    train = md.prepare(md.assemble(split.where(F.col("split") == "train").select(*KEY, *FEATURES, "anomaly")))
    fitted, _ = md.fit(train, "svm", seed)
    train.unpersist()
    md.save_model(fitted, path)


def score_sessions(requests: DataFrame, path: str) -> DataFrame:
    """Every session of the requests with the margin and prediction of the model saved at ``path``."""
    scored = md.score_saved(path, ss.session_features(requests), "svm")
    return scored.select(*SESSION_KEYS, *FEATURES, "margin", "prediction")


def score_new_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default classifier once, save it, and score all sessions in the logs with the saved model."""
    path = storage.new_output_dir(spark, "session_scorer")
    train_scorer(spark, tables_dir, path)
    return storage.write_and_read(score_sessions(tables.requests(spark, tables_dir), path), "scored_sessions")


FOLDS = 5


def cross_validate_real_mix(spark: SparkSession, tables_dir: str, model: str = "svm", seed: int = 42) -> DataFrame:
    """Quality on the real share of anomalies: each fold is scored whole by a model of the balanced other folds.

    The folds are trained side by side, as each pass over their few balanced rows keeps only some of the cores busy.
    """
    fold = F.floor(keyed_uniform(seed, "fold", *map(F.col, KEY)) * FOLDS).cast("int")
    balance = keyed_uniform(seed, BALANCE_SALT, *map(F.col, KEY))
    rows = md.prepare(md.assemble(training_rows(spark, tables_dir).select(
        *KEY, *FEATURES, "anomaly", fold.alias("fold"), balance.alias("u"))))
    classes = {r["fold"]: (r["normals"], r["anomalies"]) for r in rows.groupBy("fold").agg(
        F.count_if(F.col("label") == 0).alias("normals"), F.count_if(F.col("label") == 1).alias("anomalies")).collect()}
    others = {k: [sum(n[i] for f, n in classes.items() if f != k) for i in (0, 1)] for k in sorted(classes)}
    for normals, anomalies in others.values():
        sp.require_both(normals, anomalies)

    def validate(k: int) -> dict:
        normals, anomalies = others[k]
        kept = (F.col("label") == 1) | (F.col("u") < min(1.0, anomalies / normals))
        train = rows.where((F.col("fold") != k) & kept)
        n_train = train.count()
        fitted, _ = md.fit(md.merge_partitions(train, n_train), model, seed)
        _, cm, _ = evaluate(fitted, rows.where(F.col("fold") == k), model)
        return {**cm, "fold": k, "n_train": n_train, "n_test": sum(classes[k]), "anomalies": classes[k][1]}

    with ThreadPoolExecutor(FOLDS) as pool:
        reports = list(pool.map(inheritable_thread_target(validate), others))
    rows.unpersist()
    return _report_frame(spark, reports, [("fold", "int"), ("anomalies", "long")]).select(
        "fold", "n_train", "n_test", "anomalies", "tp", "fn", "fp", "tn", "accuracy", "precision", "recall", "f1_anomaly",
        "f1_weighted")
