"""Rate regimes, trading signals, confidence and rationale text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the macro score and of the blended trading score.
MACRO_WEIGHTS = {"rate": 0.4, "gdp": 0.4, "high_rate": -0.2}
SIGNAL_WEIGHTS = {"macro": 0.3, "sentiment": 0.3, "technical": 0.4}
CONFIDENCE_WEIGHTS = {"rate_z": 0.3, "gdp_z": 0.3, "rate_mom": 0.2, "gdp_mom": 0.2}


def rate_regime(change_5d: Column, band: float = 0.01) -> Column:
    """Tightening above the band, Easing below minus the band, else Neutral."""
    return (F.when(change_5d > band, F.lit("Tightening"))
             .when(change_5d < -band, F.lit("Easing"))
             .otherwise(F.lit("Neutral")))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def macro_score(rate_momentum: Column, gdp_momentum: Column, high_rate: Column) -> Column:
    return (F.lit(MACRO_WEIGHTS["rate"]) * F.signum(rate_momentum)
            + F.lit(MACRO_WEIGHTS["gdp"]) * F.signum(gdp_momentum)
            + F.lit(MACRO_WEIGHTS["high_rate"]) * high_rate)


def blended_score(macro: Column, sentiment: Column, technical: Column,
                  weights: dict[str, float] = SIGNAL_WEIGHTS) -> Column:
    return (F.lit(weights["macro"]) * macro + F.lit(weights["sentiment"]) * sentiment
            + F.lit(weights["technical"]) * technical)


def action(score: Column) -> Column:
    """BUY when positive, SELL when negative, HOLD within 1e-9 of zero or unknown."""
    return (F.when(score > 1e-9, F.lit("BUY"))
             .when(score < -1e-9, F.lit("SELL"))
             .otherwise(F.lit("HOLD")))


def confidence(rate_z: Column, gdp_z: Column, rate_mom: Column, gdp_mom: Column) -> Column:
    w = CONFIDENCE_WEIGHTS
    return F.abs(F.lit(w["rate_z"]) * rate_z + F.lit(w["gdp_z"]) * gdp_z
                 + F.lit(w["rate_mom"]) * rate_mom + F.lit(w["gdp_mom"]) * gdp_mom)


def rationale(rate_z: Column, gdp_z: Column, rate_mom: Column) -> Column:
    """Phrases in fixed order joined by '; ', or 'Normal market conditions'."""
    parts = [
        F.when(F.abs(rate_z) > 1, F.when(rate_z > 0, F.lit("Interest rates are high"))
               .otherwise(F.lit("Interest rates are low"))),
        F.when(F.abs(gdp_z) > 1, F.when(gdp_z > 0, F.lit("GDP growth is strong"))
               .otherwise(F.lit("GDP growth is weak"))),
        F.when(F.abs(rate_mom) > 0.1, F.when(rate_mom > 0, F.lit("Interest rates are rising"))
               .otherwise(F.lit("Interest rates are falling"))),
    ]
    return F.coalesce(F.nullif(F.concat_ws("; ", *parts), F.lit("")),
                      F.lit("Normal market conditions"))
