"""Per-topic AR(3) model of one-minute returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, greatest, least, lit, sqrt

from tickstrata.functions.numbers import varies
from tickstrata.operators.series import with_returns
from tickstrata.operators.shaping import with_pushdown_barrier

_LAGS = (1, 2, 3)
# The lags are collinear to double precision if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_autoregression(series: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit an ordinary least squares model for each topic that has enough samples and a unique solution.

    The samples are reduced to means and covariances in one aggregation, and the three normal
    equations are solved by Cramer's rule.
    """
    return_cols = ["ret", *(f"ret_{lag}" for lag in _LAGS)]
    indices = range(len(return_cols))
    moments = (
        with_returns(series, len(_LAGS))
        .dropna(subset=return_cols)
        .groupBy("topic")
        .agg(
            count("*").alias("samples"),
            least(*map(varies, return_cols[1:])).alias("lags_vary"),
            *(avg(return_cols[i]).alias(f"mean_{i}") for i in indices),
            *(
                covar_pop(return_cols[i], return_cols[j]).alias(f"cov_{i}{j}")
                for i in indices
                for j in indices[i:]
            ),
        )
    )

    def determinant(replaced_lag: int | None = None) -> Column:
        """Return the lag covariance determinant, optionally replacing one column with the target's covariances."""
        a, b, c = (
            [_cov(i, 0 if j == replaced_lag else j) for j in _LAGS] for i in _LAGS
        )
        return sum(a[k] * (b[k - 2] * c[k - 1] - b[k - 1] * c[k - 2]) for k in range(3))

    variance_product = _cov(1, 1) * _cov(2, 2) * _cov(3, 3)
    solvable = moments.filter(
        (col("samples") >= min_samples)
        & col("lags_vary")
        & (determinant() > _COLLINEARITY_TOLERANCE * variance_product)
    )
    coefficients = {f"lag_{lag}": determinant(lag) / determinant() for lag in _LAGS}
    explained_mean = sum(col(f"lag_{lag}") * col(f"mean_{lag}") for lag in _LAGS)
    explained_variance = sum(col(f"lag_{lag}") * _cov(0, lag) for lag in _LAGS)
    return with_pushdown_barrier(solvable, **coefficients).select(
        "topic",
        "samples",
        (col("mean_0") - explained_mean).alias("intercept"),
        *coefficients,
        sqrt(greatest(_cov(0, 0) - explained_variance, lit(0.0))).alias("rmse"),
    )


def _cov(i: int, j: int) -> Column:
    return col(f"cov_{min(i, j)}{max(i, j)}")
