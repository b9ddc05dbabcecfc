"""Buy-or-wait classifier: feature matrix, exact stratified split, logistic regression.

The split is exact and distributed.  Each row gets a seeded 64-bit hash of
a frozen row id; a class's test rows are the ones with the smallest hashes.
The cut-off hash is found by radix refinement: count rows per 16-bit hash
digit (at most 65,536 counts per class reach the driver), keep the digit
where the quota falls, and repeat on the next digit.  Four passes at most,
each an aggregation over the checkpointed rows; no window ever sees a whole
class in one task.

The model minimises ``sum(log-loss) + 0.5 * |w|^2`` (intercept unpenalised,
features unscaled): MLlib's logistic regression with ``regParam = 1 / n`` and
``standardization = False`` starts it, damped Newton steps finish it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareplane.session import ensure_checkpoint_dir

FEATURES = ("lead_time_days", "delta_from_3d_min", "price_usd")
LABEL = "label"
_DIGIT_SHIFTS = (48, 32, 16, 0)
_COPIES_A_BLOCK = 10_000


class EmptyInputError(ValueError):
    """Training needs at least one feature row."""


def feature_matrix(features: DataFrame, cols=FEATURES, label: str = "label_buy", source: DataFrame | None = None) -> DataFrame:
    """Numeric features as doubles with nulls as 0, and the integer target ``label``.

    Note that the default label is a function of ``delta_from_3d_min``: a
    model using that feature separates the classes almost perfectly, which
    says nothing about forecasting skill.

    No features are an error.  Where ``source`` gives the rows that the features were
    made from, one for one, these are looked at instead, which is cheaper.
    """
    if (features if source is None else source).isEmpty():
        raise EmptyInputError("no feature rows to train on")
    return features.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
        F.col(label).cast("int").alias(LABEL),
    )


def test_quotas(class_counts: dict[int, int], test_size: float = 0.3) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(test_size * n), rest by largest remainder.

    Remainder ties go to the larger class, then to the smaller label.
    """
    n = sum(class_counts.values())
    t = math.ceil(Fraction(str(test_size)) * n)
    exact = {k: Fraction(t * c, n) for k, c in class_counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = t - sum(quota.values())
    order = sorted(class_counts, key=lambda k: (-(exact[k] - quota[k]), -class_counts[k], k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def _lowest_rows(rows: DataFrame, quotas: dict[int, int], label: str) -> Column:
    """A condition selecting, per class, exactly ``quotas[k]`` rows with the smallest (hash, id)."""
    picks: list[Column] = []
    open_sets = {}  # class -> (condition of the undecided rows, rows still needed)
    for k, q in quotas.items():
        if q > 0:
            open_sets[k] = (F.col(label) == k, q)
    for level in range(len(_DIGIT_SHIFTS)):
        if not open_sets:
            break
        digit = F.expr("__h >> 48") if level == 0 else F.expr(f"(__h >> {_DIGIT_SHIFTS[level]}) & 65535")
        scope = None
        for cond, _ in open_sets.values():
            scope = cond if scope is None else (scope | cond)
        counts = rows.where(scope).groupBy(F.col(label).alias("k"), digit.alias("d")).count().collect()
        by_class: dict[int, list[tuple[int, int]]] = {}
        for r in counts:
            by_class.setdefault(r.k, []).append((r.d, r["count"]))
        still_open = {}
        for k, (cond, need) in open_sets.items():
            cum = 0
            for d, c in sorted(by_class.get(k, [])):
                if cum + c >= need:
                    picks.append(cond & (digit < d))
                    inside = cond & (digit == d)
                    if cum + c == need:
                        picks.append(inside)
                    else:
                        still_open[k] = (inside, need - cum)
                    break
                cum += c
        open_sets = still_open
    for k, (cond, need) in open_sets.items():
        # Rows sharing one full 64-bit hash: break the tie by row id.
        ids = [r["__rid"] for r in rows.where(cond).select("__rid").orderBy("__rid").limit(need).collect()]
        picks.append(cond & F.col("__rid").isin(ids))
    out = F.lit(False)
    for p in picks:
        out = out | p
    return out


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """Every row again, with ``__copy`` counting rows equal in all columns from 1.

    A row with very many copies is dealt out in blocks of ``_COPIES_A_BLOCK``.
    """
    blocks = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n")).withColumn(
        "__block", F.explode(F.expr(f"sequence(0, (__n - 1) div {_COPIES_A_BLOCK})"))
    )
    first = F.col("__block") * _COPIES_A_BLOCK + 1
    upto = F.least(F.col("__n"), first + (_COPIES_A_BLOCK - 1))
    dealt = blocks.repartition(*rows.columns, "__block")
    return dealt.select(*rows.columns, F.explode(F.sequence(first, upto)).alias("__copy"))


def stratified_split(matrix: DataFrame, test_size: float = 0.3, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Adds ``is_test``: an exact, class-preserving, seeded split of every row.

    A row's place follows from its own values and the seed, however the rows are
    spread over the cluster.  Rows equal in every column are counted and then numbered,
    since any of them may stand for another.
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    rows = _numbered_copies(matrix).withColumns({
        "__h": F.xxhash64(F.lit(seed), *matrix.columns, "__copy"),
        "__rid": F.xxhash64(F.lit(seed + 1), *matrix.columns, "__copy"),
    }).drop("__copy").checkpoint(eager=True)
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    quotas = test_quotas(counts, test_size)
    return rows.withColumn("is_test", _lowest_rows(rows, quotas, label)).drop("__h", "__rid")


def split_summary(split: DataFrame, label: str = LABEL) -> DataFrame:
    return split.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_test").alias("test_rows"),
        F.count_if(~F.col("is_test")).alias("train_rows"),
    )


@dataclass(frozen=True)
class LogRegFit:
    """Fitted weights of the buy-wait logistic regression."""

    columns: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    newton_steps: int


def _newton_sums(rows: DataFrame, cols, label: str, w: np.ndarray) -> dict:
    """Log-loss, its gradient and its Hessian at ``w``, in one aggregation.

    The loss uses the stable form ``max(x, 0) + log1p(exp(-|x|))`` of
    ``log(1 + exp(x))`` with ``x = -s * margin``.
    """
    xs = [F.col(c) for c in cols] + [F.lit(1.0)]
    z = F.lit(float(w[-1]))
    for x, wi in zip(xs[:-1], w[:-1]):
        z = z + F.lit(float(wi)) * x
    y = F.col(label).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    r = p - y
    v = p * (F.lit(1.0) - p)
    m = (F.lit(1.0) - F.lit(2.0) * y) * z  # -s * margin, s = +1 for label 1
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))
    aggs = [F.sum(loss).alias("loss")]
    aggs += [F.sum(r * xs[i]).alias(f"g{i}") for i in range(len(xs))]
    aggs += [F.sum(v * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    return rows.agg(*aggs).collect()[0].asDict()


def _objective(s: dict, w: np.ndarray, penalty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    k = len(w)
    f = s["loss"] + 0.5 * w @ penalty @ w
    g = np.array([s[f"g{i}"] for i in range(k)]) + penalty @ w
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = s[f"h{i}_{j}"]
    return f, g, h + penalty


def fit_logreg(train: DataFrame, cols=FEATURES, label: str = LABEL, c: float = 1.0, max_iter: int = 100,
               tol: float = 1e-6, newton_steps: int = 50, start: LogRegFit | None = None) -> LogRegFit:
    """Binary logistic regression minimising ``sum(log-loss) + |w|^2 / (2c)``.

    ``start``, a fit of similar rows, or else an MLlib L-BFGS fit
    (``regParam = 1 / (c n)``, no standardisation) gives the starting point; damped Newton steps (Armijo backtracking on
    the exact objective) then reach the unique minimiser.  Each step is one
    distributed aggregation of the loss, gradient and small Hessian; only
    those few numbers reach the driver.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = train.select(*cols, label).cache()
    n = train.count()
    if n == 0:
        train.unpersist()
        raise EmptyInputError("no training rows")
    if start is None:
        assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(train)
        lr = LogisticRegression(
            featuresCol="features", labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        )
        model = lr.fit(assembled)
        w = np.r_[model.coefficients.toArray(), model.intercept]
    else:
        w = np.r_[start.weights, start.intercept]
    k = len(cols) + 1
    penalty = np.diag([1.0 / c] * (k - 1) + [0.0])
    f, g, h = _objective(_newton_sums(train, cols, label, w), w, penalty)
    steps = 0
    for steps in range(1, newton_steps + 1):
        step = np.linalg.solve(h, g)
        t = 1.0
        while True:
            cand = w - t * step
            f_new, g_new, h_new = _objective(_newton_sums(train, cols, label, cand), cand, penalty)
            if f_new <= f - 1e-4 * t * (g @ step) or t < 1e-10:
                break
            t /= 2
        done = np.max(np.abs(w - cand) / np.maximum(np.abs(cand), 1.0)) < 1e-13
        w, f, g, h = cand, f_new, g_new, h_new
        if done:
            break
    train.unpersist()
    return LogRegFit(tuple(cols), tuple(float(x) for x in w[:-1]), float(w[-1]), steps)


def coefficients(fit: LogRegFit) -> list[tuple[str, float]]:
    return list(zip(fit.columns, fit.weights)) + [("intercept", fit.intercept)]


def predict(fit: LogRegFit, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` of a buy and ``prediction`` (1 when probability > 0.5).

    The fitted weights are applied as a native expression, so scoring stays
    inside whole-stage code generation.
    """
    margin = F.lit(fit.intercept)
    for c, w in zip(fit.columns, fit.weights):
        margin = margin + F.lit(w) * F.col(c)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return rows.withColumn("probability", prob).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)
    )


def classification_report(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> list[tuple]:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    One aggregation of the confusion counts; 0/0 is 0.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = []
    for k in (0, 1):
        aggs += [
            F.count_if((y == k) & (p == k)).alias(f"tp{k}"),
            F.count_if((y != k) & (p == k)).alias(f"fp{k}"),
            F.count_if((y == k) & (p != k)).alias(f"fn{k}"),
            F.count_if(y == k).alias(f"s{k}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("n"))
    s = df.agg(*aggs).collect()[0].asDict()

    def div(a, b):
        return a / b if b else 0.0

    rows, per = [], {}
    for k in (0, 1):
        pr = div(s[f"tp{k}"], s[f"tp{k}"] + s[f"fp{k}"])
        rc = div(s[f"tp{k}"], s[f"tp{k}"] + s[f"fn{k}"])
        f1 = div(2 * pr * rc, pr + rc)
        per[k] = (pr, rc, f1, s[f"s{k}"])
        rows.append((str(k), pr, rc, f1, s[f"s{k}"]))
    n = s["n"]
    rows.append(("accuracy", None, None, div(s["tp0"] + s["tp1"], n), n))
    rows.append(("macro avg", *[sum(per[k][i] for k in per) / 2 for i in range(3)], n))
    rows.append(("weighted avg", *[div(sum(per[k][i] * per[k][3] for k in per), n) for i in range(3)], n))
    return rows


REPORT_SCHEMA = "class_label string, precision double, recall double, f1_score double, support bigint"
