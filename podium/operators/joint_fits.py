"""Many linear classifiers fitted side by side, with one pass over the data for a step of all of them.

Tuning fits the same rows again and again, for each regularisation strength and
each fold that is held out. Here a pass sums the losses, gradients and second
derivatives of every fit at once, and the small systems that give the next
Newton steps are solved between passes. So the number of Spark jobs does not grow
with the grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of a Newton step that are tried in one pass; 0 stays where the fit is.
STEPS = (0.0, 1.0, 0.3, 0.08, 0.01)
# The corner of the hinge loss is rounded over this width, narrower from stage to stage.
HINGE_WIDTHS = (4.0, 1.0, 0.25, 0.06, 0.015)
# A stage ends when the best step lowers the objective by less than this part of it.
TOLERANCE = 1e-7
MAX_PASSES = 200


@dataclass(frozen=True)
class LinearFit:
    """Minimises ``c`` times the summed loss ('hinge' or 'log') plus half the squared weights, without the rows of one fold.

    With ``scaled``, features are standardised by mean and population standard deviation of the rows fitted on.
    """

    loss: str
    c: float
    held_out: int
    scaled: bool = False


def _columns(batch, n: int):
    """Features with a column of ones, labels as -1 or 1, and folds of an Arrow batch."""
    x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:n]] + [np.ones(batch.num_rows)], axis=1)
    return x, 2.0 * batch.column(n).to_numpy(zero_copy_only=False) - 1, batch.column(n + 1).to_numpy(zero_copy_only=False)


def _losses(loss: str, width: float, margin):
    """Each row's loss and its first two derivatives by the margin."""
    if loss == "log":
        p = 0.5 * (1 - np.tanh(margin / 2))
        return np.logaddexp(0, -margin), -p, p * (1 - p)
    short = 1 - margin
    bent = (short > 0) & (short < width)
    return (np.where(bent, short**2 / (2 * width), np.maximum(short - width / 2, 0) * (short > 0)),
            np.where(bent, -short / width, -1.0 * (short >= width)), bent / width)


def _summed(rows: DataFrame, size: int, work) -> dict[tuple[int, int], np.ndarray]:
    """The sums of what ``work`` yields for each batch as (fit, trial, values), aggregated before they reach the driver."""

    def passed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        totals: dict = {}
        for batch in batches:
            for fit, trial, values in work(batch):
                totals[fit, trial] = totals.get((fit, trial), 0) + values
        if totals:
            fits, trials = zip(*totals)
            yield pa.record_batch([pa.array(fits, pa.int32()), pa.array(trials, pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["fit", "trial", "sums"])

    found = rows.mapInArrow(passed, "fit int, trial int, sums array<double>")
    total = found.groupBy("fit", "trial").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    return {(r["fit"], r["trial"]): np.array(r["sums"]) for r in total.collect()}


def fit_jointly(rows: DataFrame, features: list[str], label: str, fold: str, fits: list[LinearFit]) -> np.ndarray:
    """The weights of every fit, one row each, with the intercept last; they apply to features as they are.

    ``rows`` should be stored, as each pass reads them. Features and the label
    (0 or 1) must not be NULL. A fit whose rows have one class always predicts it.
    """
    n = len(features)
    data = rows.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double"), fold)
    stats = data.groupBy(fold).agg(F.count("*").alias("n"), F.sum(label).alias("ones"), *[f(c).alias(f"{name}{i}") for i, c in enumerate(features) for name, f in (("m", F.avg), ("v", F.var_pop))]).collect()
    centre, spread, constant = np.zeros((len(fits), n)), np.ones((len(fits), n)), {}
    for i, fit in enumerate(fits):
        some = [r for r in stats if r[fold] != fit.held_out]
        size, ones = sum(r["n"] for r in some), sum(r["ones"] for r in some)
        if ones in (0, size):
            constant[i] = 1.0 if ones else -1.0
        elif fit.scaled:
            share = np.array([r["n"] / size for r in some])[:, None]
            means, variances = (np.array([[r[f"{k}{j}"] for j in range(n)] for r in some]) for k in "mv")
            centre[i] = (share * means).sum(0)
            deviation = np.sqrt((share * (variances + (means - centre[i]) ** 2)).sum(0))
            spread[i] = np.where(deviation > 0, deviation, 1.0)

    weights = np.zeros((len(fits), n + 1))
    steps = np.zeros_like(weights)
    stage = dict.fromkeys((i for i in range(len(fits)) if i not in constant), 0)
    corner = np.triu_indices(n + 1)
    for _ in range(MAX_PASSES):
        if not stage:
            break
        trials = {i: [weights[i] + t * steps[i] for t in (STEPS if steps[i].any() else STEPS[:1])] for i in stage}
        widths = {i: HINGE_WIDTHS[s] for i, s in stage.items()}

        def derive(batch):
            x, y, folds = _columns(batch, n)
            for i, points in trials.items():
                kept = folds != fits[i].held_out
                z, sign = x[kept], y[kept]
                z = np.concatenate([(z[:, :n] - centre[i]) / spread[i], z[:, n:]], axis=1)
                for t, point in enumerate(points):
                    value, first, second = _losses(fits[i].loss, widths[i], sign * (z @ point))
                    bend = (z * second[:, None]).T @ z
                    yield i, t, np.concatenate([[value.sum()], (first * sign) @ z, bend[corner]])

        sums = _summed(data, 1 + n + 1 + len(corner[0]), derive)
        for i, points in trials.items():
            penalty = np.append(np.ones(n), 0.0)
            worth = [fits[i].c * sums[i, t][0] + 0.5 * (penalty * p**2).sum() for t, p in enumerate(points)]
            best = int(np.argmin(worth))
            weights[i] = points[best]
            if len(points) > 1 and worth[0] - worth[best] <= TOLERANCE * abs(worth[0]):
                # Nothing left to gain at this width; a log loss has no corner to sharpen.
                stage[i] += 1
                steps[i] = 0
                if fits[i].loss == "log" or stage[i] == len(HINGE_WIDTHS):
                    del stage[i]
                continue
            bend = np.zeros((n + 1, n + 1))
            bend[corner] = fits[i].c * sums[i, best][n + 2 :]
            bend = bend + np.triu(bend, 1).T + np.diag(penalty + 1e-9)
            steps[i] = -np.linalg.lstsq(bend, fits[i].c * sums[i, best][1 : n + 2] + penalty * weights[i], rcond=None)[0]

    plain = weights[:, :n] / spread
    plain = np.column_stack([plain, weights[:, n] - (plain * centre).sum(1)])
    for i, sign in constant.items():
        plain[i] = np.append(np.zeros(n), sign)
    return plain


def held_out_accuracy(rows: DataFrame, features: list[str], label: str, fold: str, fits: list[LinearFit], weights: np.ndarray) -> list[float | None]:
    """Each fit's share of right predictions on the fold it has not seen; None if that fold is empty."""
    n = len(features)
    data = rows.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double"), fold)

    def judge(batch):
        x, y, folds = _columns(batch, n)
        for i, fit in enumerate(fits):
            held = folds == fit.held_out
            right = (x[held] @ weights[i] > 0) == (y[held] > 0)
            yield i, 0, np.array([right.sum(), held.sum()], float)

    sums = _summed(data, 2, judge)
    return [float(right / count) if count else None for right, count in (sums.get((i, 0), (0.0, 0.0)) for i in range(len(fits)))]
