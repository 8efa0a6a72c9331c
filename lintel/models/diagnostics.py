"""Linear regression diagnostics: multicollinearity and influential observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.frames import create_small_dataframe
from lintel.functions.sql import col, literal, named, quote
from lintel.models.base import LABEL_COL, with_label
from lintel.models.features import Encoder
from lintel.models.linear import NormalEquations
from lintel.models.products import quadratic_form
from lintel.sources.scratch import materialize

# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-8
# Cook's distance is undefined for a row with leverage 1 and for a fit with zero residual variance.
FULL_LEVERAGE = 0.999999
MIN_ERROR_VARIANCE = 1e-12


def variance_inflation(encoder: Encoder, df: DataFrame) -> DataFrame:
    """Return each ``feature`` with its ``status`` ('constant', 'collinear' or 'ok') and, if 'ok', its ``vif``.

    The variance inflation factor (VIF) is the factor by which correlation with the other features increases
    a coefficient's variance. All VIFs are derived from cross products computed in a single scan, rather than
    from one regression per feature.
    """
    equations = NormalEquations(encoder.fit(df), df.withColumn(LABEL_COL, F.lit(0.0)))

    def get_status_and_vif(unexplained: float | None) -> tuple[str, float | None]:
        if unexplained is None:
            return "constant", None
        return (
            ("collinear", None)
            if unexplained < COLLINEARITY_TOLERANCE
            else ("ok", 1 / unexplained)
        )

    rows = [
        (name, *get_status_and_vif(fraction))
        for name, fraction in zip(
            encoder.names, equations.unexplained_shares(), strict=True
        )
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "feature string, status string, vif double"
    )


def compute_influence(
    encoder: Encoder, df: DataFrame, key: str, target: str
) -> DataFrame:
    """Fit least squares and return ``fitted``, ``residual``, ``leverage`` and ``cooks_distance`` per labelled row.

    Leverage measures how unusual a row's features are, from 0 to 1. Cook's distance measures how much the fit
    would change if the row were removed. Constant and redundant features affect neither.
    """
    equations = NormalEquations.of(encoder, df, target)
    projection, rank = equations.projection()
    leverage = F.least(
        quadratic_form(df.sparkSession, equations.encoder, projection), F.lit(1.0)
    )
    fitted = equations.solve().score(with_label(df, target), "fitted")
    residual = named(residual=f"{quote(target)} - fitted")
    diagnostics = materialize(
        fitted.select(
            col(key), col(target), "fitted", *residual, leverage.alias("leverage")
        )
    )

    (sum_squared_error,) = diagnostics.selectExpr("sum(residual * residual)").first()
    error_variance = (
        sum_squared_error / (equations.n_rows - rank)
        if equations.n_rows > rank
        else 0.0
    )
    is_defined = f"leverage <= {FULL_LEVERAGE}D AND {literal(error_variance >= MIN_ERROR_VARIANCE)}"
    distance = f"pow(residual / (1 - leverage), 2) * leverage / {literal(rank * error_variance)}"
    return diagnostics.select(
        "*", *named(cooks_distance=f"IF({is_defined}, {distance}, NULL)")
    )
