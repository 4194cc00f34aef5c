"""URL filtering based on allow/block rules and host reputation, using only built-in DataFrame functions.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on the rest of its
registered domain, whose prior is centred on the rest of its suffix, whose prior is centred on the global rate. The
prior strength at each level is estimated from the between-group variance. Hosts with few labelled pages therefore
shrink towards their siblings, while hosts with many are scored mostly on their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.expressions import evaluate_once
from panelsmith.llm.joins import skew_aware_join
from panelsmith.llm.public_suffixes import COMMON_SUFFIXES, count_suffix_labels
from panelsmith.runtime import materialize

LEVELS = ("suffix", "domain", "site")

# Intraclass correlation of a group's pages under a uniform prior on its bad-page rate. The initial value for every fit.
UNIFORM_CORRELATION = 1 / 3


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked when its bad-page rate exceeds ``max_bad_share`` with probability ``confidence``."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    public_suffixes: tuple[str, ...] = COMMON_SUFFIXES


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    reputation: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, and ``bad``, which is null for unlabelled pages).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest matching
    rule; ties go to the first), ``verdict`` (from the rule, falling back to reputation), ``domain``, and the host's
    posterior mean ``bad_share`` with its lower bound ``bad_share_bound``.

    Reputation ignores a host's user info, port and trailing dot. A null URL, or one without ``://``, has an empty
    host and path, and the empty host is scored like any other. Long URLs are not truncated, and duplicate rows are
    each counted. If no page is labelled, only rules can block. Extra columns are ignored, and empty input gives
    empty output.
    """
    rule = _longest_matching_rule(rules)
    parsed_df = materialize(_parse_urls(pages, reputation.public_suffixes))
    scored_df = skew_aware_join(
        parsed_df,
        _compute_site_reputations(parsed_df, reputation.confidence),
        ["site"],
        "pages",
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > reputation.max_bad_share, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], reputation_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "domain",
        "bad_share",
        "bad_share_bound",
    )


def _compute_site_reputations(parsed_df: DataFrame, confidence: float) -> DataFrame:
    """Return the ``pages`` count of each ``site``, with the posterior mean and lower bound of its bad-page rate.

    Group weights and prior strengths depend on each other, so an initial fit provides the weights for the final one.
    """
    count_exprs = (
        F.count("*").alias("pages"),
        F.count("bad").alias("n"),
        F.count_if("bad").alias("k"),
    )
    sites_df = materialize(parsed_df.groupBy(*LEVELS).agg(*count_exprs))
    _, correlations = _apply_shrinkage(sites_df, [UNIFORM_CORRELATION] * len(LEVELS))
    mean = F.col("alpha") / F.col("mass")
    lower_bound = (
        F.lit(0.0)
        if sites_df.where("n > 0").isEmpty()
        else _beta_lower_bound(mean, F.col("mass"), confidence)
    )
    return _apply_shrinkage(sites_df, correlations)[0].select(
        "site", "pages", mean.alias("bad_share"), lower_bound.alias("bad_share_bound")
    )


def _apply_shrinkage(
    sites_df: DataFrame, correlations: Sequence[float]
) -> tuple[DataFrame, list[float]]:
    """Return the sites with their posterior ``alpha`` and ``mass``, and the fitted correlation for each level."""

    def effective_counts(depth: int) -> tuple[Column, Column]:
        """Return a group's effective sample size and bad-page count, which it contributes to its siblings' priors."""
        design_effect = 1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlations[depth]
        return F.col("n") / design_effect, F.col("k") / design_effect

    counts_by_level = [sites_df]
    for depth in (2, 1):
        agg_exprs = F.count("*").alias("children"), *(
            F.sum(count).alias(name)
            for name, count in zip("nk", effective_counts(depth))
        )
        counts_by_level.insert(
            0, materialize(counts_by_level[0].groupBy(*LEVELS[:depth]).agg(*agg_exprs))
        )

    n, k = counts_by_level[0].agg(*map(F.sum, effective_counts(0))).first()
    global_prior = {
        "prior": F.lit(((k or 0) + 0.5) / ((n or 0) + 1)),
        "doubt": F.lit(1 / ((n or 0) + 2)),
    }
    level_df = counts_by_level[0].withColumns(global_prior)
    fitted_correlations = []
    for depth, groups_df in enumerate(counts_by_level):
        if join_keys := list(LEVELS[:depth]):
            parents_df, (effective_n, effective_k) = level_df.selectExpr(
                *join_keys, "children AS siblings", "alpha", "mass"
            ), effective_counts(depth)
            # Exclude a group's own pages from its prior to avoid double counting.
            leave_one_out_mass = F.col("mass") - effective_n
            prior = F.greatest(
                F.least(
                    (F.col("alpha") - effective_k) / leave_one_out_mass, F.lit(1 - 1e-9)
                ),
                F.lit(1e-9),
            )
            inherited_prior = {"prior": prior, "doubt": 1 / (leave_one_out_mass + 1)}
            level_df = materialize(
                skew_aware_join(
                    groups_df, parents_df, join_keys, "siblings"
                ).withColumns(inherited_prior)
            )
        alpha, concentration, correlation = _fit_beta_posterior(
            level_df, F.col("doubt")
        )
        level_df = level_df.withColumns({"alpha": alpha, "mass": concentration})
        fitted_correlations.append(correlation)
    return level_df, fitted_correlations


def _fit_beta_posterior(
    level_df: DataFrame, prior_uncertainty: Column | float = 0.0
) -> tuple[Column, Column, float]:
    """Return each group's beta posterior (alpha, alpha + beta) and the method-of-moments intraclass correlation.

    Beta-binomial counts have ``1 + (n - 1) * correlation`` times the binomial variance. Uncertainty in the prior
    mean (``prior_uncertainty``) adds to this overdispersion, so it weakens the prior but is excluded from the
    returned correlation. One pseudo-group from the uniform prior regularizes the estimate, so that a small number
    of groups cannot drive the prior strength to zero or infinity.
    """
    n = F.col("n").cast("double")
    k = F.col("k")
    prior = F.col("prior")
    variance = prior * (1 - prior)
    weight = (n - 1) / (1 + (n - 1) * UNIFORM_CORRELATION)
    excess_variance = ((k - n * prior) ** 2 / n - variance) / (n - 1)
    correlation_exprs = (
        F.sum(weight * term) / F.sum(weight * variance)
        for term in (excess_variance, excess_variance - variance * prior_uncertainty)
    )
    n_groups, *estimates = (
        level_df.where("n > 1").agg(F.count("*"), *correlation_exprs).first()
    )
    total_correlation, correlation = (
        (n_groups * min(max(round(x or 0, 9), 0), 1) + UNIFORM_CORRELATION)
        / (n_groups + 1)
        for x in estimates
    )
    prior_strength = 1 / total_correlation - 1
    return k + prior_strength * prior, n + prior_strength, correlation


def _beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Return a lower quantile of a beta distribution, using a normal approximation on the arcsine scale."""
    angle = F.asin(F.sqrt(mean)) - NormalDist().inv_cdf(confidence) / (
        2 * F.sqrt(concentration)
    )
    return F.sin(F.greatest(angle, F.lit(0.0))) ** 2


def _parse_urls(pages: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    def extract_url_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit("")
        )

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("site"), F.lit("."), -count)

    host = F.translate(extract_url_part(1), ascii_uppercase, ascii_lowercase)
    parsed_df = pages.select(
        "page_id",
        F.col("bad").cast("boolean"),
        host.alias("host"),
        extract_url_part(2).alias("path"),
    )
    parsed_df = parsed_df.withColumn(
        "site", evaluate_once(F.regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", ""))
    )
    n_suffix_labels = count_suffix_labels(F.col("site"), public_suffixes)
    suffix = last_labels(n_suffix_labels)
    domain = last_labels(n_suffix_labels + 1)
    # Treat each IP address as its own domain, under a shared empty suffix.
    is_ip_address = F.col("site").rlike(r"^(\[.*\]|[0-9.]+)\z")
    return parsed_df.withColumns(
        {
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "domain": F.when(is_ip_address, F.col("site")).otherwise(domain),
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, candidates = F.col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule's verdict is allow or block, not {rule.verdict}.")
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        name = F.lit(rule.host + rule.path).alias("name")
        verdict = F.lit(rule.verdict).alias("verdict")
        candidates.append(F.when(is_match, F.struct(name, verdict)))
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
