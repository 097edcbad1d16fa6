"""Chance that a claim is denied, from its providers' earlier claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denialkit.operators.claims import CLAIM_MONTH_KEY, claim_flag_sets, filter_valid_providers


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _claim_providers(lines: DataFrame) -> DataFrame:
    return filter_valid_providers(lines).select(*CLAIM_MONTH_KEY, F.col("prf_physn_npi").alias("npi")).distinct()


def provider_odds(headers: DataFrame, lines: DataFrame) -> tuple[float, DataFrame]:
    """Share of all claims that were denied, and how far ``above`` its log odds each provider is.

    A provider's share of denied claims is drawn towards the share of all claims, the more the
    fewer claims there are and the less providers differ beyond chance.
    """
    claims = claim_flag_sets(headers).select(*CLAIM_MONTH_KEY, "denied")
    n, denied = claims.agg(F.count("*"), F.coalesce(F.sum("denied"), F.lit(0))).first()
    share = (denied + .5) / (n + 1)
    records = (_claim_providers(lines).join(claims, CLAIM_MONTH_KEY)
               .groupBy("npi").agg(F.count("*").alias("n"), F.sum("denied").alias("denied")))
    # Squared distances from the common share exceed those of equal providers by the correlation
    # of two claims of one provider.
    away = F.col("denied") - F.col("n") * share
    squares, rows, pairs = records.agg(F.sum(away * away), F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1))).first()
    alike = (squares / (share * (1 - share)) - rows) / pairs if pairs else 0.0
    # Equivalent number of average claims that each provider starts with.
    prior = min(max(1 / alike - 1, 1.0), float(n)) if alike > 0 else float(max(n, 1))
    chance = (F.col("denied") + prior * share) / (F.col("n") + prior)
    return share, records.select("npi", (_log_odds(chance) - _log_odds(F.lit(share))).alias("above"))


def predict_denials(known_headers: DataFrame, known_lines: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each claim of ``headers`` with whether it was ``denied`` and the ``probability`` expected.

    The probability comes from the known claims and from who provided the claim's services; with
    several providers it takes the mean of their log odds.  Claims without lines or with unknown
    providers get the share of all known claims.  The claims' own payment codes only give
    ``denied``.  Without known claims every probability is one half.
    """
    share, known = provider_odds(known_headers, known_lines)
    above = (_claim_providers(lines).join(known, "npi", "left").groupBy(*CLAIM_MONTH_KEY)
             .agg(F.avg(F.coalesce("above", F.lit(0.0))).alias("above")))
    odds = _log_odds(F.lit(share)) + F.coalesce("above", F.lit(0.0))
    return (claim_flag_sets(headers).join(above, CLAIM_MONTH_KEY, "left")
            .select(*CLAIM_MONTH_KEY, "denied", (1 / (1 + F.exp(-odds))).alias("probability")))
