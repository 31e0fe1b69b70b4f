"""Anomaly detection over monthly cells.

The scored rows are panel cells. Each account gets its own scaler and
detectors, fitted and scored on its full history. Features, scaling,
thresholds and votes are Spark expressions; the nearest-neighbour search,
the one-class SVM solve and the autoencoder fit run as NumPy steps over one
group at a time.
"""

from __future__ import annotations

from collections import OrderedDict

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators import panel as P
from spendlens.operators.budgets import budget_metrics
from spendlens.operators.grouped import map_groups, map_row_packs, materialize
from spendlens.operators.panel import CELL, K

FEATURES = ["month_index", "days_in_month", "pct_share", "weekend_ratio", "roc_prev",
            "budget_ratio", "volatility_3m", "amount"]
Z = [f"z_{c}" for c in FEATURES]


def anomaly_features(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """The eight per-cell detector features; budget_ratio is the series' budget metric."""
    panel = P.monthly_panel(expenses, keep_exact=True)
    feats = P.rolling_volatility(P.rate_of_change(P.calendar_features(panel)))
    ratio = budget_metrics(panel, budgets).select(K, "category", "budget_ratio")
    joined = feats.join(ratio, [K, "category"], "left")
    return joined.select(*CELL, "month_index", "days_in_month", "pct_share", "weekend_ratio", "roc_prev",
                         "budget_ratio", "volatility_3m", "amount")


def standardize(df: DataFrame, cols=FEATURES, prefix: str = "z_") -> DataFrame:
    """(x - mean) / population sd within each account; 0 for a constant column."""
    w = Window.partitionBy(K)
    out = df
    for c in cols:
        x = F.col(c).cast("double")
        z = F.when(F.max(x).over(w) == F.min(x).over(w), F.lit(0.0)).otherwise(
            (x - F.avg(x).over(w)) / F.stddev_pop(x).over(w))
        out = out.withColumn(prefix + c, z)
    return out


def standardized_features(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    feats = anomaly_features(expenses, budgets).repartition(K)
    return standardize(feats).select(*CELL, *Z)


def percentile_flag(df: DataFrame, score: str, out: str, p: float = 0.05) -> DataFrame:
    """Flags scores strictly below the account's linearly interpolated p-th percentile."""
    cut = F.percentile(F.col(score), F.lit(p)).over(Window.partitionBy(K))
    return df.withColumn(out, F.coalesce(F.col(score) < cut, F.lit(False)))


def _matrices(rows: pd.DataFrame, starts: np.ndarray, cols) -> list[np.ndarray]:
    """The features of each account of a pack."""
    return np.split(rows[list(cols)].to_numpy(dtype=np.float64), starts[1:])


# --- local outlier factor -------------------------------------------------

KNN_SCHEMA = T.StructType([
    T.StructField(K, T.LongType()), T.StructField("p", T.IntegerType()),
    T.StructField("o", T.IntegerType()), T.StructField("d", T.DoubleType()),
])


def _knn_block(k_max: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_side"] == 0]
        right = pdf[pdf["_side"] == 1]
        if not len(left) or not len(right):
            return None
        xl = np.stack(left["_x"].to_numpy()).astype(np.float64)
        xr = np.stack(right["_x"].to_numpy()).astype(np.float64)
        pl = left["pid"].to_numpy()
        pr = right["pid"].to_numpy()
        k = int(min(k_max, left["_n"].iat[0] - 1))
        if k < 1:
            return None
        d = np.sqrt(np.maximum(((xl[:, None, :] - xr[None, :, :]) ** 2).sum(axis=2), 0.0))
        d[pl[:, None] == pr[None, :]] = np.inf
        kk = min(k, len(pr))
        # order by distance, then by the neighbour's (month, category) rank
        order = np.lexsort((np.broadcast_to(pr, d.shape), d), axis=1)[:, :kk]
        rows = np.repeat(np.arange(len(pl)), kk)
        cols = order.ravel()
        dist = d[rows, cols]
        keep = np.isfinite(dist)
        return pd.DataFrame({K: left[K].iat[0], "p": pl[rows][keep].astype("int32"),
                             "o": pr[cols][keep].astype("int32"), "d": dist[keep]})

    return run


def _with_point_ids(points: DataFrame, cols) -> DataFrame:
    w = Window.partitionBy(K).orderBy("month", "category")
    return (points.withColumn("pid", F.row_number().over(w).cast("int"))
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(K)))
            .withColumn("_x", F.array(*[F.col(c).cast("double") for c in cols])))


def nearest_neighbours(points: DataFrame, k_max: int = 20, block_rows: int = 4096) -> DataFrame:
    """The k = min(k_max, n - 1) nearest other points of every point, per account.

    An account's points are cut into blocks of at most `block_rows`; every
    (query block, reference block) pair is one task that keeps only the k
    best candidates per query point, and a final ranking merges the blocks.
    No task holds more than two blocks, and no pair of points is ever
    emitted as a row.
    """
    blocks = F.greatest(F.ceil(F.col("_n") / block_rows), F.lit(1)).cast("int")
    pts = points.withColumn("_blocks", blocks).withColumn("_blk", F.pmod(F.col("pid"), F.col("_blocks")))
    base = pts.select(K, "pid", "_n", "_x", "_blocks", "_blk")
    seq = F.sequence(F.lit(0), F.col("_blocks") - 1)
    left = base.select(K, "pid", "_n", "_x", F.col("_blk").alias("_lb"), F.explode(seq).alias("_rb"),
                       F.lit(0).alias("_side"))
    right = base.select(K, "pid", "_n", "_x", F.explode(seq).alias("_lb"), F.col("_blk").alias("_rb"),
                        F.lit(1).alias("_side"))
    cand = map_groups(left.unionByName(right), [K, "_lb", "_rb"], _knn_block(k_max), KNN_SCHEMA)
    k = F.least(F.lit(k_max), F.col("_n") - 1)
    n = points.select(K, "_n").distinct()
    ranked = (cand.join(n, K)
              .withColumn("r", F.row_number().over(Window.partitionBy(K, "p").orderBy("d", "o")))
              .filter(F.col("r") <= k))
    return ranked.select(K, "p", "o", "d", "r", k.alias("k"))


LOF_SCHEMA = T.StructType([T.StructField(K, T.LongType()), T.StructField("month", T.DateType()),
                           T.StructField("category", T.StringType()), T.StructField("lof_score", T.DoubleType()),
                           T.StructField("lof_anomaly", T.BooleanType())])


def _neighbours(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest other rows of every row and their distances; equal distances by place."""
    d = np.zeros((len(x), len(x)))
    for column in x.T:
        d += (column[:, None] - column[None, :]) ** 2
    d = np.sqrt(d)
    np.fill_diagonal(d, np.inf)
    # Only rows up to the k-th distance are put in order.
    row, near = np.nonzero(~(d > np.partition(d, k - 1, axis=1)[:, k - 1:k]))
    order = np.lexsort((near, d[row, near], row))
    first = np.searchsorted(row, np.arange(len(x)))
    nbr = near[order][first[:, None] + np.arange(k)]
    return nbr, np.take_along_axis(d, nbr, 1)


def lof_local(x: np.ndarray, k_max: int = 20, contamination: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """LOF scores and flags for one account's points (rows in tie-break order)."""
    n = len(x)
    if n < 2:
        return np.full(n, np.nan), np.zeros(n, dtype=bool)
    k = min(k_max, n - 1)
    nbr, nd = _neighbours(x, k)
    kdist = nd[:, -1]
    reach = np.maximum(nd, kdist[nbr])
    lrd = 1.0 / (reach.mean(axis=1) + 1e-10)
    lof_train = lrd[nbr].mean(axis=1) / lrd
    offset = np.percentile(-lof_train, contamination * 100)
    # Scoring a training row finds the row itself first: p plus its k-1 nearest others.
    reach_own = np.concatenate([kdist[:, None], reach[:, :k - 1]], axis=1)
    lrd_own = 1.0 / (reach_own.mean(axis=1) + 1e-10)
    mean_lrd = np.concatenate([lrd[:, None], lrd[nbr[:, :k - 1]]], axis=1).mean(axis=1)
    score = -(mean_lrd / lrd_own) - offset
    return score, score < np.percentile(score, contamination * 100)


def _lof_pack(cols, k_max, contamination):
    def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        score, flag = zip(*(lof_local(x, k_max, contamination) for x in _matrices(rows, starts, cols)))
        return rows[[K, "month", "category"]].assign(lof_score=np.concatenate(score), lof_anomaly=np.concatenate(flag))

    return run


def lof_scores(points: DataFrame, cols=Z, k_max: int = 20, contamination: float = 0.05,
               block_rows: int = 4096) -> DataFrame:
    """Local outlier factor of each point, scored as a novelty model over its
    own training rows: lower is more anomalous. Adds lof_score, lof_anomaly.

    Accounts with at most `block_rows` cells are scored in one NumPy step
    each. Larger ones use the blocked neighbour search and join-and-aggregate
    passes, so no task ever holds more than two blocks of one account.
    """
    # Written once to the session's checkpoint folder (kept in the cache when
    # the session has none): the size check and both paths read it without
    # recomputing the feature pipeline, and the saved copy survives the loss
    # of an executor.
    sized = materialize(points.select(*CELL, *cols).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(K))))
    small = map_row_packs(sized.filter(F.col("_n") <= block_rows), [K], _lof_pack(cols, k_max, contamination),
                          LOF_SCHEMA, "_n", order=["month", "category"])
    large_rows = sized.filter(F.col("_n") > block_rows)
    if large_rows.limit(1).count() == 0:
        return small
    return small.unionByName(_lof_blocked(large_rows.drop("_n"), cols, k_max, contamination, block_rows))


def _lof_blocked(points: DataFrame, cols, k_max: int, contamination: float, block_rows: int) -> DataFrame:
    # Both are read by several branches below; keeping them avoids rerunning
    # the feature pipeline and the neighbour search for each branch.
    pts = _with_point_ids(points, cols).persist(StorageLevel.MEMORY_AND_DISK)
    edges = nearest_neighbours(pts, k_max, block_rows).persist(StorageLevel.MEMORY_AND_DISK)
    kdist = edges.groupBy(K, "p").agg(F.max("d").alias("kdist"))
    e = (edges.join(kdist.select(K, F.col("p").alias("o"), F.col("kdist").alias("kdist_o")), [K, "o"])
         .withColumn("reach", F.greatest("d", "kdist_o")))
    lrd = (e.groupBy(K, "p").agg((1.0 / (F.avg("reach") + 1e-10)).alias("lrd")))
    lrd_o = lrd.select(K, F.col("p").alias("o"), F.col("lrd").alias("lrd_o"))
    e = e.join(lrd_o, [K, "o"])
    train = (e.groupBy(K, "p").agg(F.avg("lrd_o").alias("_mean_lrd_o"))
             .join(lrd, [K, "p"])
             .withColumn("lof_train", F.col("_mean_lrd_o") / F.col("lrd")))
    offset = train.groupBy(K).agg(F.percentile(-F.col("lof_train"), F.lit(contamination)).alias("offset"))
    # Scoring a training row finds the row itself first: N'(p) = p plus its k-1 nearest others.
    own = (kdist.join(lrd, [K, "p"])
           .select(K, "p", F.col("kdist").alias("reach"), F.col("lrd").alias("lrd_o")))
    inner = e.filter(F.col("r") < F.col("k")).select(K, "p", "reach", "lrd_o")
    scored = (inner.unionByName(own).groupBy(K, "p")
              .agg(F.avg("reach").alias("_reach"), F.avg("lrd_o").alias("_lrd_o"))
              .withColumn("_lof", F.col("_lrd_o") * (F.col("_reach") + 1e-10))
              .join(offset, K)
              .select(K, "p", (-F.col("_lof") - F.col("offset")).alias("lof_score")))
    out = pts.select(*CELL, "pid").join(scored.withColumnRenamed("p", "pid"), [K, "pid"], "left")
    out = percentile_flag(out.repartition(K), "lof_score", "lof_anomaly", contamination)
    return out.select(*CELL, "lof_score", "lof_anomaly")


# --- one-class SVM ----------------------------------------------------------

class KernelRows:
    """Rows of an RBF kernel matrix, computed when asked for.

    The rows used last are kept, up to `budget` bytes, so memory grows with
    the number of points and never with its square.
    """

    def __init__(self, x: np.ndarray, gamma: float, budget: int = 64 << 20):
        self.x, self.gamma = x, gamma
        self.sq = (x * x).sum(axis=1)
        self.kept: OrderedDict[int, np.ndarray] = OrderedDict()
        self.most = max(2, budget // (8 * len(x)))

    def block(self, at) -> np.ndarray:
        far = self.sq[at][:, None] + self.sq[None, :] - 2 * self.x[at] @ self.x.T
        return np.exp(-self.gamma * np.maximum(far, 0.0))

    def __getitem__(self, i: int) -> np.ndarray:
        if i in self.kept:
            self.kept.move_to_end(i)
        else:
            if len(self.kept) >= self.most:
                self.kept.popitem(last=False)
            self.kept[i] = self.block([i])[0]
        return self.kept[i]

    def times(self, alpha: np.ndarray, rows: int = 64) -> np.ndarray:
        """The matrix times `alpha`, a few rows at a time."""
        out, used = np.zeros(len(self.x)), np.flatnonzero(alpha)
        for start in range(0, len(used), rows):
            at = used[start:start + rows]
            out += alpha[at] @ self.block(at)
        return out


def _dual_start(x: np.ndarray, nu: float) -> tuple[KernelRows, np.ndarray, np.ndarray]:
    """The kernel, a first feasible alpha and K alpha."""
    n, d = x.shape
    var = x.var()
    kern = KernelRows(x, 1.0 / (d * var) if var > 0 else 1.0)
    total = nu * n
    alpha = np.zeros(n)
    full = int(np.floor(total))
    alpha[:full] = 1.0
    if full < n:
        alpha[full] = total - full
    return kern, alpha, kern.times(alpha)


def _dual_offset(alpha: np.ndarray, grad: np.ndarray) -> float:
    """rho, from the cells on the boundary or else from the bounds around it."""
    free = (alpha > 1e-12) & (alpha < 1.0 - 1e-12)
    if free.any():
        return grad[free].mean()
    at_upper = alpha >= 1.0 - 1e-12
    lb = grad[at_upper].max() if at_upper.any() else -np.inf
    ub = grad[~at_upper].min() if (~at_upper).any() else np.inf
    return (lb + ub) / 2


def ocsvm_dual(x: np.ndarray, nu: float = 0.05, tol: float = 1e-7, max_iter: int = 200000):
    """Solve min 1/2 a'Ka, 0 <= a <= 1, sum(a) = nu*n with an RBF kernel by
    sequential minimal optimisation with second-order pair selection.

    Returns (alpha, rho, gamma, K alpha). Raises when `max_iter` steps, or
    twenty per cell where that is more, do not reach the tolerance.
    """
    n = len(x)
    kern, alpha, grad = _dual_start(x, nu)
    max_iter = max(max_iter, 20 * n)
    for _ in range(max_iter):
        up = alpha < 1.0 - 1e-12
        low = alpha > 1e-12
        if not up.any() or not low.any():
            break
        neg = -grad
        i = int(np.argmax(np.where(up, neg, -np.inf)))
        m_up = neg[i]
        m_low = np.min(np.where(low, neg, np.inf))
        if m_up - m_low < tol:
            break
        b = m_up - neg
        a = np.maximum(2 - 2 * kern[i], 1e-12)
        cand = low & (neg < m_up)
        j = int(np.argmin(np.where(cand, -(b * b) / a, np.inf)))
        step = (grad[j] - grad[i]) / a[j]
        step = min(step, 1.0 - alpha[i], alpha[j])
        if step <= 0:
            break
        alpha[i] += step
        alpha[j] -= step
        grad += step * (kern[i] - kern[j])
    else:
        raise RuntimeError(f"the one-class SVM of {n} cells has not converged after {max_iter} steps")
    return alpha, _dual_offset(alpha, grad), kern.gamma, grad


# Kernel values that accounts solved side by side may hold together; an account with more is solved alone.
SIDE_BY_SIDE = 1 << 18


def ocsvm_duals(xs: list[np.ndarray], nu: float = 0.05, tol: float = 1e-7, max_iter: int = 200000):
    """`ocsvm_dual` of several accounts, given by ascending size.

    Small accounts take their steps side by side, so that a step costs a few
    array operations for all of them."""
    out, at = [], 0
    while at < len(xs):
        end = at + 1
        while end < len(xs) and (end + 1 - at) * len(xs[end]) ** 2 <= SIDE_BY_SIDE:
            end += 1
        out += _duals_together(xs[at:end], nu, tol, max_iter) if end - at > 1 else [ocsvm_dual(xs[at], nu, tol, max_iter)]
        at = end
    return out


def _duals_together(xs: list[np.ndarray], nu: float, tol: float, max_iter: int):
    count, n = len(xs), max(len(x) for x in xs)
    real, kernel = np.zeros((count, n), dtype=bool), np.zeros((count, n, n))
    all_alpha, all_grad, gammas = np.zeros((count, n)), np.zeros((count, n)), np.zeros(count)
    for a, x in enumerate(xs):
        m = len(x)
        kern, all_alpha[a, :m], all_grad[a, :m] = _dual_start(x, nu)
        # A product for each row rounds like the rows of an account that is solved alone.
        far = kern.sq[:, None] + kern.sq - (2 * x[:, None, :] @ x.T)[:, 0]
        kernel[a, :m, :m] = np.exp(-kern.gamma * np.maximum(far, 0.0))
        real[a, :m], gammas[a] = True, kern.gamma
    open_, alpha, grad = np.arange(count), all_alpha.copy(), all_grad.copy()
    for _ in range(max_iter):
        rows = np.arange(len(open_))
        low = alpha > 1e-12
        neg = -grad
        rising = np.where((alpha < 1.0 - 1e-12) & real, neg, -np.inf)
        i = rising.argmax(axis=1)
        m_up = rising[rows, i]
        m_low = np.where(low, neg, np.inf).min(axis=1)
        row_i = kernel[open_, i]
        b = m_up[:, None] - neg
        a = np.maximum(2 - 2 * row_i, 1e-12)
        j = np.where(low & (b > 0), -(b * b) / a, np.inf).argmin(axis=1)
        step = np.minimum((grad[rows, j] - grad[rows, i]) / a[rows, j], np.minimum(1.0 - alpha[rows, i], alpha[rows, j]))
        goes_on = (m_up - m_low >= tol) & (step > 0)
        step = np.where(goes_on, step, 0.0)
        alpha[rows, i] += step
        alpha[rows, j] -= step
        grad += step[:, None] * (row_i - kernel[open_, j])
        if not goes_on.all():
            ended = open_[~goes_on]
            all_alpha[ended], all_grad[ended] = alpha[~goes_on], grad[~goes_on]
            open_, alpha, grad, real = open_[goes_on], alpha[goes_on], grad[goes_on], real[goes_on]
            if not len(open_):
                break
    else:
        raise RuntimeError(f"one-class SVMs of {len(open_)} accounts have not converged after {max_iter} steps")
    sizes = [len(x) for x in xs]
    return [(alpha[:m], _dual_offset(alpha[:m], grad[:m]), gamma, grad[:m])
            for alpha, grad, gamma, m in zip(all_alpha, all_grad, gammas, sizes)]


OCSVM_SCHEMA = T.StructType([T.StructField(K, T.LongType()), T.StructField("month", T.DateType()),
                             T.StructField("category", T.StringType()),
                             T.StructField("ocsvm_score", T.DoubleType())])


def _ocsvm_pack(cols, nu):
    def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        xs = _matrices(rows, starts, cols)
        single = sum(len(x) < 2 for x in xs)       # accounts come by size; one cell has no score
        scores = [np.full(single, np.nan)] + [grad - rho for _, rho, _, grad in ocsvm_duals(xs[single:], nu)]
        return rows[[K, "month", "category"]].assign(ocsvm_score=np.concatenate(scores))

    return run


def _sized(points: DataFrame, cols) -> DataFrame:
    return points.select(*CELL, *cols).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(K)))


def ocsvm_scores(points: DataFrame, cols=Z, nu: float = 0.05) -> DataFrame:
    scored = map_row_packs(_sized(points, cols), [K], _ocsvm_pack(cols, nu), OCSVM_SCHEMA, "_n", order=["month", "category"])
    return percentile_flag(scored.repartition(K), "ocsvm_score", "ocsvm_anomaly", nu)


# --- autoencoder ------------------------------------------------------------

def _layers(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (models, in, out) and biases (models, 1, out) of each layer, as views of flat rows."""
    out, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append((flat[:, at:at + a * b].reshape(len(flat), a, b), flat[:, None, at + a * b:at + a * b + b]))
        at += a * b + b
    return out


def _activations(x: np.ndarray, layers) -> list[np.ndarray]:
    acts = [x]
    for n, (w, bias) in enumerate(layers):
        h = acts[-1] @ w
        h += bias
        acts.append(np.maximum(h, 0.0, out=h) if n < len(layers) - 1 else h)
    return acts


def train_autoencoders(xs: list[np.ndarray], seeds: list[int], epochs: int = 200, batch: int = 32,
                       lr: float = 1e-3, patience: int = 10, return_weights: bool = False):
    """Fit one d -> 2e -> e -> 2e -> d ReLU autoencoder per matrix in `xs`
    (e = max(4, d // 2)) with Adam on mean squared error, all at once.

    Every model sees its own rows in shuffled batches of `batch`; a model stops
    after `patience` epochs without a lower mean batch loss and keeps its last
    weights. Models are rows of one array, ordered by their number of rows, so
    that one NumPy call steps every model that still has a batch. Returns each
    row's reconstruction error.
    """
    d = xs[0].shape[1]
    e = max(4, d // 2)
    sizes = [d, 2 * e, e, 2 * e, d]
    order = np.argsort([len(x) for x in xs], kind="stable")
    ns = np.array([len(xs[a]) for a in order])
    rngs = [np.random.default_rng(seeds[a]) for a in order]
    data = np.zeros((len(xs), int(ns.max()) + 1, d))  # the last row stays 0 and fills up batches
    for a, x in zip(data, (xs[a] for a in order)):
        a[:len(x)] = x
    # All models' draws for a layer before the next layer's.
    draws = [np.stack([r.uniform(-1 / np.sqrt(a), 1 / np.sqrt(a), shape).ravel() for r in rngs])
             for a, b in zip(sizes[:-1], sizes[1:]) for shape in ((a, b), b)]
    params = np.concatenate(draws, axis=1)
    b1, b2, eps = 0.9, 0.999, 1e-8
    idx = np.arange(len(xs))                          # models still training
    now, m, v = params.copy(), np.zeros_like(params), np.zeros_like(params)
    t = np.zeros((len(xs), 1))
    best, stall = np.full(len(xs), np.inf), np.zeros(len(xs), dtype=int)
    for _ in range(epochs):
        n = ns[idx]
        batches = -(-n // batch)
        perm = np.full((len(idx), int(n.max())), -1)
        for row, a, size in zip(perm, idx, n):
            row[:size] = rngs[a].permutation(size)
        shuffled = data[idx[:, None], perm]
        loss = np.zeros(len(idx))
        for start in range(0, int(n.max()), batch):
            live = slice(int(np.searchsorted(n, start, side="right")), None)
            x = shuffled[live, start:start + batch]
            rows = np.minimum(n[live] - start, batch)
            layers = _layers(now[live], sizes)
            acts = _activations(x, layers)
            g = acts[-1] - x
            if rows[0] < x.shape[1]:
                g *= (np.arange(x.shape[1]) < rows[:, None])[..., None]
            count = rows * d
            loss[live] += np.einsum("abc,abc->a", g, g) / count
            g *= (2.0 / count)[:, None, None]
            grad = np.empty_like(now[live])
            for (w, _), (gw, gb), act in zip(layers[::-1], _layers(grad, sizes)[::-1], acts[-2::-1]):
                np.matmul(act.transpose(0, 2, 1), g, out=gw)
                g.sum(axis=1, keepdims=True, out=gb)
                if act is not x:
                    g = g @ w.transpose(0, 2, 1)
                    g *= act > 0
            t[live] += 1
            m[live] *= b1
            m[live] += (1 - b1) * grad
            grad *= grad
            grad *= 1 - b2
            v[live] *= b2
            v[live] += grad
            scale = np.divide(v[live], 1 - b2 ** t[live], out=grad)
            np.sqrt(scale, out=scale)
            scale += eps
            step = m[live] * (lr / (1 - b1 ** t[live]))
            step /= scale
            now[live] -= step
        loss /= batches
        improved = loss < best
        best = np.where(improved, loss, best)
        stall = np.where(improved, 0, stall + 1)
        going = stall < patience
        if not going.all():
            params[idx[~going]] = now[~going]
            idx, now, m, v, t, best, stall = (a[going] for a in (idx, now, m, v, t, best, stall))
            if not len(idx):
                break
    params[idx] = now
    out = _activations(data, _layers(params, sizes))[-1]
    place = np.argsort(order)
    errors = [((out[a, :len(x)] - x) ** 2).mean(axis=1) for a, x in zip(place, xs)]
    return (errors, list(params[place])) if return_weights else errors


def autoencoder_errors(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Reconstruction errors of rows `x` under stored flat weights."""
    d = x.shape[1]
    e = max(4, d // 2)
    sizes = [d, 2 * e, e, 2 * e, d]
    h = x
    offset = 0
    for li, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        w = weights[offset:offset + a * b].reshape(a, b)
        offset += a * b
        bias = weights[offset:offset + b]
        offset += b
        h = h @ w + bias
        if li < 3:
            h = np.maximum(h, 0.0)
    return ((h - x) ** 2).mean(axis=1)


AE_SCHEMA = T.StructType([T.StructField(K, T.LongType()), T.StructField("month", T.DateType()),
                          T.StructField("category", T.StringType()), T.StructField("ae_mse", T.DoubleType())])


def _seeds(rows: pd.DataFrame, starts: np.ndarray) -> list[int]:
    """Seeds from the accounts, so that reruns and retried tasks agree."""
    return [int(a) % (2 ** 32) for a in rows[K].to_numpy()[starts]]


def _ae_pack(cols, epochs):
    def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        errors = train_autoencoders(_matrices(rows, starts, cols), _seeds(rows, starts), epochs=epochs)
        return rows[[K, "month", "category"]].assign(ae_mse=np.concatenate(errors))

    return run


def autoencoder_scores(points: DataFrame, cols=Z, z: float = 3.0, epochs: int = 200,
                       pack_size: int = 64) -> DataFrame:
    """Reconstruction error per cell; flags errors above mean + z * population sd."""
    scored = map_row_packs(_sized(points, cols), [K], _ae_pack(cols, epochs), AE_SCHEMA, "_n",
                           order=["month", "category"], pack_size=pack_size)
    w = Window.partitionBy(K)
    cut = F.avg("ae_mse").over(w) + z * F.stddev_pop("ae_mse").over(w)
    return scored.repartition(K).withColumn("ae_anomaly", F.coalesce(F.col("ae_mse") > cut, F.lit(False)))


# --- fitted detectors as stored rows ------------------------------------------------

MODEL_SCHEMA = T.StructType([T.StructField(K, T.LongType()), T.StructField("kind", T.StringType()),
                             T.StructField("params", T.ArrayType(T.DoubleType()))])


def _ocsvm_models_pack(cols, nu):
    def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        xs = _matrices(rows, starts, cols)
        params = []
        for x, (alpha, rho, gamma, _) in zip(xs, ocsvm_duals(xs, nu)):
            sv = alpha > 1e-12
            params.append(np.concatenate([[gamma, rho, sv.sum(), x.shape[1]], alpha[sv], x[sv].ravel()]))
        return pd.DataFrame({K: rows[K].to_numpy()[starts], "kind": "ocsvm", "params": params})

    return run


def ocsvm_models(points: DataFrame, cols=Z, nu: float = 0.05) -> DataFrame:
    """One row per account of two cells or more: gamma, rho, support-vector weights and vectors."""
    return map_row_packs(_sized(points, cols).filter(F.col("_n") > 1), [K], _ocsvm_models_pack(cols, nu), MODEL_SCHEMA, "_n",
                         order=["month", "category"])


def _ae_model_pack(cols, epochs, z):
    def run(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        errors, weights = train_autoencoders(_matrices(rows, starts, cols), _seeds(rows, starts), epochs=epochs, return_weights=True)
        params = [np.concatenate([[err.mean() + z * err.std()], w]) for err, w in zip(errors, weights)]
        return pd.DataFrame({K: rows[K].to_numpy()[starts], "kind": "autoencoder", "params": params})

    return run


def autoencoder_models(points: DataFrame, cols=Z, z: float = 3.0, epochs: int = 200) -> DataFrame:
    """One row per account: the flag threshold, then the flat network weights."""
    return map_row_packs(_sized(points, cols), [K], _ae_model_pack(cols, epochs, z), MODEL_SCHEMA, "_n",
                         order=["month", "category"], pack_size=64)


STORED_SCORE_SCHEMA = T.StructType([T.StructField(K, T.LongType()), T.StructField("month", T.DateType()),
                                    T.StructField("category", T.StringType()), T.StructField("kind", T.StringType()),
                                    T.StructField("score", T.DoubleType()), T.StructField("flag", T.BooleanType())])


def _score_stored(cols):
    def run(pdf: pd.DataFrame) -> pd.DataFrame | None:
        params = np.asarray(pdf["params"].iat[0], dtype=np.float64)
        kind = pdf["kind"].iat[0]
        x = pdf[list(cols)].to_numpy(dtype=np.float64)
        out = pdf[[K, "month", "category", "kind"]].copy()
        if kind == "ocsvm":
            gamma, rho, n_sv, d = params[0], params[1], int(params[2]), int(params[3])
            alpha = params[4:4 + n_sv]
            sv = params[4 + n_sv:].reshape(n_sv, d)
            sq = ((x[:, None, :] - sv[None, :, :]) ** 2).sum(axis=2)
            out["score"] = np.exp(-gamma * sq) @ alpha - rho
            out["flag"] = False
        else:
            err = autoencoder_errors(x, params[1:])
            out["score"] = err
            out["flag"] = err > params[0]
        return out

    return run


def score_from_store(points: DataFrame, models: DataFrame, cols=Z) -> DataFrame:
    """Score cells with stored detectors, without refitting.

    One-class SVM rows give the raw score (flag thresholds are percentiles of
    the scored cells and are applied by the caller); autoencoder rows give the
    error and the stored-threshold flag.
    """
    joined = points.select(*CELL, *cols).join(models.select(K, "kind", "params"), K)
    return map_groups(joined, [K, "kind"], _score_stored(cols), STORED_SCORE_SCHEMA, order=["month", "category"])


# --- simple rules, votes and report datasets -----------------------------------

def amount_sigma_outliers(panel: DataFrame, z: float = 3.0) -> DataFrame:
    w = Window.partitionBy(K)
    threshold = F.avg("amount").over(w) + z * F.stddev_pop("amount").over(w)
    out = panel.withColumn("threshold", threshold)
    return out.filter(F.col("amount") > F.col("threshold")).select(*CELL, "amount", "threshold")


def combine_votes(lof: DataFrame | None, ocsvm: DataFrame | None, ae: DataFrame | None,
                  cells: DataFrame, min_votes: int = 1) -> DataFrame:
    """Votes per cell from the detectors given; an absent detector gives no vote."""
    out = cells.select(*CELL)
    flags = []
    for df, score, flag in ((lof, "lof_score", "lof_anomaly"), (ocsvm, "ocsvm_score", "ocsvm_anomaly"),
                            (ae, "ae_mse", "ae_anomaly")):
        if df is None:
            out = out.withColumn(score, F.lit(None).cast("double")).withColumn(flag, F.lit(False))
        else:
            out = out.join(df.select(*CELL, score, flag), CELL, "left")
        flags.append(F.coalesce(F.col(flag), F.lit(False)).cast("int"))
    votes = sum(flags[1:], flags[0])
    return out.withColumn("anomaly_votes", votes.cast("int")).withColumn(
        "is_anomaly", F.col("anomaly_votes") >= min_votes)


def detector_votes(points: DataFrame) -> DataFrame:
    """Votes of all three detectors on standardized cells, which are computed once for the three."""
    points = materialize(points)
    return combine_votes(lof_scores(points), ocsvm_scores(points), autoencoder_scores(points), points)


def anomaly_timeline(scored: DataFrame) -> DataFrame:
    """Per account and month: spending, anomalous cells and whether any exist."""
    return (scored.groupBy(K, "month")
            .agg(F.sum("amount").alias("total_amount"),
                 F.count_if(F.col("is_anomaly")).alias("anomalous_cells"))
            .withColumn("has_anomaly", F.col("anomalous_cells") > 0))


def anomaly_heatmap(scored: DataFrame) -> DataFrame:
    """Category x month grid of votes per account; 0 where there was no cell."""
    months = scored.select(K, "month").distinct()
    cats = scored.select(K, "category").distinct()
    grid = months.join(cats, K)
    votes = scored.groupBy(K, "category", "month").agg(F.max("anomaly_votes").alias("max_votes"))
    return (grid.join(votes, [K, "category", "month"], "left")
            .select(K, "category", "month", F.coalesce("max_votes", F.lit(0)).cast("int").alias("max_votes")))
