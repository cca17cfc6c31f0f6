"""GARCH(1,1) volatility per topic, fitted by maximum likelihood with Fisher scoring.

Returns are grouped into blocks of calendar time. A topic with a bounded number of returns is fitted
in a single task. Larger topics are never collected into one task: the variance recurrence is linear,
so each block's initial variance can be derived from summaries of the preceding blocks, and every
iteration is distributed over the blocks. Both paths run the same iterations. They warm-start from a
pilot fit on the topic's latest returns, so few iterations are needed on the full history.

The search stops only when no step improves the log-likelihood by at least ``_CONVERGENCE_TOLERANCE``.
The likelihood is bounded, so termination is guaranteed.

Squared returns are normalized by their mean throughout, so the initial variance is 1.
"""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    exp,
    isnotnull,
    isnull,
    log,
    pandas_udf,
    sort_array,
    struct,
)

from tickstrata.functions.times import DAY, time_bucket_index
from tickstrata.operators.series import minute_returns
from tickstrata.operators.shaping import join_lookup
from tickstrata.session import register_pickle_by_value
from tickstrata.sources.storage import materialize

register_pickle_by_value(__name__)

MIN_RETURNS = 100
MAX_RETURNS_PER_TASK = 1_000_000
PILOT_RETURNS = 100_000

# The search starts from the best point on this grid. Each point's long-run variance is the mean square.
START_ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.3)
START_BETAS = (0.1, 0.5, 0.8, 0.85, 0.97)

# Points are parameterized as (ln omega, alpha, beta / (1 - alpha)), which gives box constraints.
_LOWEST = np.array([-25.0, 0.0, 0.0])
_HIGHEST = np.array([5.0, 1 - 1e-4, 1 - 1e-6])
_STEP_SIZES = (4.0, 2.0, 1.0, 0.5, 0.15, 0.03)
_CONVERGENCE_TOLERANCE = 1e-4
# A state holds the variance and its derivatives with respect to omega, alpha and beta.
_INITIAL_STATE = np.array([1.0, 0.0, 0.0, 0.0])
# Layout of a score array. The Fisher information is stored as a flattened 3 x 3 matrix.
_LIKELIHOOD = 0
_GRADIENT = slice(1, 4)
_INFORMATION = slice(4, 13)
_NEXT_VARIANCE = 13
# Search state: the best point so far and the next trial points, which are null after convergence.
_FIT_SCHEMA = "topic string, point array<double>, likelihood double, variance double, trials array<double>"


def fit_garch(
    series: DataFrame,
    min_returns: int = MIN_RETURNS,
    max_returns_per_task: int = MAX_RETURNS_PER_TASK,
    block: timedelta = 30 * DAY,
    pilot_returns: int = PILOT_RETURNS,
) -> DataFrame:
    """Return each topic's fitted parameters, log-likelihood and next-minute variance forecast."""
    squared_return = col("ret") * col("ret")
    return_count = col("return_count")
    mean_square = col("mean_square")
    sorted_squares = sort_array(
        collect_list(struct("window_start", squared_return.alias("square")))
    )
    blocks = materialize(
        minute_returns(series)
        .groupBy("topic", time_bucket_index("window_start", block).alias("block"))
        .agg(
            sorted_squares["square"].alias("squares"),
            count("*").alias("size"),
            F.sum(squared_return).alias("sum"),
        ),
        "garch_blocks",
    )
    topics = (
        blocks.groupBy("topic")
        .agg(
            F.sum("size").alias("return_count"),
            (F.sum("sum") / F.sum("size")).alias("mean_square"),
        )
        .filter((return_count >= min_returns) & (mean_square > 0))
    )

    def get_topic_blocks(selected_topics: DataFrame) -> DataFrame:
        later_returns = F.sum("size").over(
            Window.partitionBy("topic").orderBy(desc("block"))
        ) - col("size")
        pilot_flags = blocks.select(
            "topic", "block", (later_returns < pilot_returns).alias("in_pilot")
        )
        return blocks.join(
            pilot_flags.join(selected_topics, "topic"), ["topic", "block"]
        )

    small_topics = topics.filter(return_count <= max_returns_per_task)
    large_topics = topics.filter(return_count > max_returns_per_task)
    # Fitting is CPU-heavy relative to its input size, so its partitions must not be coalesced by size.
    num_partitions = series.sparkSession.sparkContext.defaultParallelism
    fits = (
        get_topic_blocks(small_topics)
        .repartition(num_partitions, "topic")
        .groupBy("topic")
        .applyInPandas(_fit_in_task, _FIT_SCHEMA)
    )
    if not large_topics.isEmpty():
        large_topic_blocks = materialize(
            get_topic_blocks(large_topics).repartition(
                num_partitions, "topic", "block"
            ),
            "garch_long_blocks",
        )
        fits = fits.union(_fit_across_blocks(large_topic_blocks))
    alpha = col("point")[1]
    return topics.join(fits, "topic").select(
        "topic",
        return_count,
        mean_square,
        (exp(col("point")[0]) * mean_square).alias("omega"),
        alpha.alias("alpha"),
        (col("point")[2] * (1 - alpha)).alias("beta"),
        (col("likelihood") - return_count * log(2 * math.pi * mean_square) / 2).alias(
            "log_likelihood"
        ),
        (col("variance") * mean_square).alias("next_variance"),
    )


def _maximize_likelihood(blocks: pd.DataFrame, trials: np.ndarray) -> dict:
    squares = (
        np.concatenate(list(blocks.sort_values("block").squares))
        / blocks.mean_square.iloc[0]
    )
    fit = {"topic": blocks.topic.iloc[0], "likelihood": -np.inf, "trials": trials}
    while fit["trials"] is not None:
        fit = _advance_search(
            fit,
            np.array(
                [
                    _evaluate_point(squares, point, _INITIAL_STATE)
                    for point in _unflatten_points(fit["trials"])
                ]
            ),
        )
    return fit


def _init_search_from_pilot(blocks: pd.DataFrame) -> pd.DataFrame:
    """Initialize a search whose trials are the pilot fit's optimum and the default starting points."""
    fit = _maximize_likelihood(blocks[blocks.in_pilot], _starting_points())
    return pd.DataFrame(
        [
            fit
            | {
                "likelihood": -np.inf,
                "trials": np.append(fit["point"], _starting_points()),
            }
        ]
    )


def _fit_in_task(blocks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [
            _maximize_likelihood(
                blocks,
                (
                    _starting_points()
                    if blocks.in_pilot.all()
                    else _init_search_from_pilot(blocks).trials[0]
                ),
            )
        ]
    )


def _compute_block_end_states(blocks: pd.DataFrame) -> pd.Series:
    """Compute the end state for each block and trial, assuming a zero initial state."""

    def compute_end_states(squares: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return np.ravel(
            [
                _compute_states(squares, point, np.zeros(4))[:, -1]
                for point in _unflatten_points(trials)
            ]
        )

    return pd.Series(
        [
            compute_end_states(row.squares / row.mean_square, row.trials)
            for row in blocks.itertuples()
        ]
    )


def _score_blocks(blocks: pd.DataFrame) -> pd.Series:
    """Run ``_evaluate_point`` for each block and trial, using the block's actual initial state."""

    def score_trials(
        squares: np.ndarray, trials: np.ndarray, initial_states: np.ndarray
    ) -> np.ndarray:
        return np.ravel(
            [
                _evaluate_point(squares, *trial)
                for trial in zip(
                    _unflatten_points(trials), initial_states.reshape(-1, 4)
                )
            ]
        )

    return pd.Series(
        [
            score_trials(row.squares / row.mean_square, row.trials, row.starts)
            for row in blocks.itertuples()
        ]
    )


def _fit_across_blocks(blocks: DataFrame) -> DataFrame:
    """Run a distributed ``_fit_in_task`` for all large topics, materializing one small table per iteration."""
    end_states_udf, score_udf = (
        pandas_udf(func, "array<double>")
        for func in (_compute_block_end_states, _score_blocks)
    )
    fits = materialize(
        blocks.filter("in_pilot")
        .groupBy("topic")
        .applyInPandas(_init_search_from_pilot, _FIT_SCHEMA),
        "garch_step",
    )
    input_cols = ("squares", "mean_square", "trials")
    while not (active_fits := fits.filter(isnotnull("trials"))).isEmpty():
        active_blocks = join_lookup(blocks, active_fits, ["topic"], ["block"])
        initial_states = (
            active_blocks.select(
                "topic",
                "block",
                "size",
                "trials",
                end_states_udf(struct(*input_cols)).alias("ends"),
            )
            .groupBy("topic")
            .applyInPandas(
                _propagate_block_states,
                "topic string, block long, starts array<double>",
            )
        )
        updated_fits = (
            active_blocks.join(initial_states, ["topic", "block"])
            .select(
                *fits.columns,
                "block",
                score_udf(struct(*input_cols, "starts")).alias("scores"),
            )
            .groupBy("topic")
            .applyInPandas(_advance_search_from_blocks, _FIT_SCHEMA)
        )
        fits = materialize(
            fits.filter(isnull("trials")).union(updated_fits), "garch_step"
        )
    return fits


def _propagate_block_states(summaries: pd.DataFrame) -> pd.DataFrame:
    """Derive each block's actual initial states from one summary row per block."""
    summaries = summaries.sort_values("block")
    betas = np.array(
        [
            _point_to_parameters(point)[2]
            for point in _unflatten_points(summaries.trials.iloc[0])
        ]
    )
    state = np.tile(_INITIAL_STATE, (len(betas), 1))
    initial_states = []
    for size, zero_state_response in zip(summaries["size"], summaries["ends"]):
        initial_states.append(state.ravel())
        beta_derivative_term = size * betas ** (size - 1) * state[:, 0]
        state = state * betas[:, None] ** size + zero_state_response.reshape(-1, 4)
        state[:, 3] += beta_derivative_term
    return summaries[["topic", "block"]].assign(starts=initial_states)


def _advance_search_from_blocks(scored: pd.DataFrame) -> pd.DataFrame:
    scored = scored.sort_values("block")
    fit = scored.drop(columns=["block", "scores"]).iloc[0].to_dict()
    scores = np.stack(list(scored.scores)).reshape(
        len(scored), len(_unflatten_points(fit["trials"])), -1
    )
    totals = np.column_stack(
        [scores[:, :, :_NEXT_VARIANCE].sum(axis=0), scores[-1, :, _NEXT_VARIANCE]]
    )
    return pd.DataFrame([_advance_search(fit, totals)])


def _starting_points() -> np.ndarray:
    pairs = [(a, b) for a in START_ALPHAS for b in START_BETAS if a + b < 1]
    return np.ravel([(math.log(1 - a - b), a, b / (1 - a)) for a, b in pairs])


def _unflatten_points(trials: np.ndarray) -> np.ndarray:
    return np.reshape(trials, (-1, 3))


def _point_to_parameters(point: np.ndarray) -> tuple[float, float, float]:
    return math.exp(point[0]), point[1], point[2] * (1 - point[1])


def _apply_linear_recurrence(values: np.ndarray, beta: float) -> np.ndarray:
    """Compute ``y[t] = x[t] + beta * y[t - 1]`` in place with a prefix scan, doubling the stride each pass."""
    stride = 1
    while stride < values.shape[-1] and (weight := beta**stride) > 1e-40:
        values[..., stride:] += weight * values[..., :-stride]
        stride *= 2
    return values


def _compute_states(
    squares: np.ndarray, point: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute the state before each return and after the last one, as an array with four rows."""
    omega, alpha, beta = _point_to_parameters(point)
    states = np.empty((4, len(squares) + 1))
    states[:, 0] = initial_state
    states[0, 1:], states[1, 1:], states[2, 1:] = omega + alpha * squares, 1.0, squares
    _apply_linear_recurrence(states[:3], beta)
    states[3, 1:] = states[0, :-1]
    _apply_linear_recurrence(states[3], beta)
    return states


def _evaluate_point(
    squares: np.ndarray, point: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute a point's score array. All entries but ``_NEXT_VARIANCE`` are additive across consecutive blocks."""
    states = _compute_states(squares, point, initial_state)
    variance = states[0, :-1]
    log_variance_grads = states[1:, :-1] / variance
    squared_residuals = squares / variance
    log_likelihood = -(np.log(variance).sum() + squared_residuals.sum()) / 2
    gradient = log_variance_grads @ (squared_residuals - 1) / 2
    information = log_variance_grads @ log_variance_grads.T / 2
    return np.concatenate(
        [[log_likelihood], gradient, information.ravel(), states[0, -1:]]
    )


def _advance_search(fit: dict, scores: np.ndarray) -> dict:
    """Accept the best trial and propose new ones, or set ``trials`` to None on convergence."""
    best_index = int(np.argmax(scores[:, _LIKELIHOOD]))
    point = _unflatten_points(fit["trials"])[best_index]
    score = scores[best_index]
    if not score[_LIKELIHOOD] - fit["likelihood"] >= _CONVERGENCE_TOLERANCE:
        return fit | {"trials": None}
    trials = _propose_trials(point, score)
    return fit | {
        "point": point,
        "likelihood": score[_LIKELIHOOD],
        "variance": score[_NEXT_VARIANCE],
        "trials": trials,
    }


def _propose_trials(point: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return line search points along the Fisher scoring direction, clipped to the bounds."""
    jacobian = np.array(
        [[math.exp(point[0]), 0, 0], [0, 1, 0], [0, -point[2], 1 - point[1]]]
    )
    gradient = jacobian.T @ score[_GRADIENT]
    information = jacobian.T @ score[_INFORMATION].reshape(3, 3) @ jacobian
    # Fix the coordinates with an active bound, then solve for the step again over the free ones.
    free_mask, step = np.ones(3, bool), gradient
    for _ in range(3):
        free_mask &= ~(
            ((point <= _LOWEST) & (step < 0)) | ((point >= _HIGHEST) & (step > 0))
        )
        step = np.linalg.pinv(information * np.outer(free_mask, free_mask)) @ (
            gradient * free_mask
        )
    step /= max(1.0, np.abs(step).max())
    return np.clip(point + np.outer(_STEP_SIZES, step), _LOWEST, _HIGHEST).ravel()
