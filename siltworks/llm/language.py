"""Web page language identification by Bayesian fusion of text, declared language, host and domain suffix.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the whole corpus. A
frequent host therefore relies on its own counts, while an unseen one backs off to its suffix. The reliability of
suffixes and declared languages is estimated from all pages, so a declaration that is just a template default carries
little weight. Each page adds a text-based vote to these counts, which is excluded when scoring that page
(leave-one-out).

Pages are scanned once. Later aggregations and joins handle only a few numbers per page.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.batches import map_texts
from siltworks.llm.corpus import sanitize_text
from siltworks.llm.language_model import LanguageModel
from siltworks.operators.skew import join_per_key
from siltworks.session import materialize, materialize_with_metrics

# Country-code top-level domains (ccTLDs) in which each language is predominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HTML_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LANGUAGE_TAG_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_TAG_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_TAG_PATTERN}",
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?<![^.])([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*+)$"


@dataclass(frozen=True)
class FusionConfig:
    """Configuration for combining language signals.

    ``smoothing`` is the weight of the parent prior, as a pseudocount of pages. Before any pages are observed, a
    declared language or country suffix multiplies the odds of its language by ``hint_odds``.
    """

    smoothing: float = 5.0
    hint_odds: float = 20.0


def _normalise(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _multiply_elementwise(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_votes(votes_col: str, languages: Sequence[str]) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(votes_col)[i])) for i in range(len(languages)))
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's text ``likelihoods`` (also normalised as ``votes``), URL components and declared language."""
    declared_tags = (
        F.nullif(F.lower(F.regexp_extract("html", pattern, 1)), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    visible_text = F.regexp_replace("html", _HTML_BOILERPLATE_PATTERN, " ")
    parsed = pages.select(
        "id",
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1).alias("host"),
        F.coalesce(*declared_tags, F.lit("")).alias("declared"),
        map_texts(
            pages.sparkSession, model.log_likelihoods, visible_text, "array<double>"
        ).alias("logs"),
    )
    likelihoods = F.transform(
        "logs", lambda log_likelihood: F.exp(log_likelihood - F.array_max("logs"))
    )
    return parsed.withColumns(
        {
            "domain": F.coalesce(
                F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
                "host",
            ),
            "suffix": F.regexp_extract("host", _SUFFIX_PATTERN, 1),
            "likelihoods": F.coalesce(
                likelihoods, F.array_repeat(F.lit(1.0), len(model.languages))
            ),
            "votes": F.coalesce(
                _normalise(likelihoods),
                F.array_repeat(F.lit(0.0), len(model.languages)),
            ),
        }
    ).drop("logs")


def _with_vote_totals(signals: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add the vote totals for each page's host, domain, suffix and declared language."""
    by_host = signals.groupBy("host", "domain", "suffix").agg(
        _sum_votes("votes", languages).alias("host_votes")
    )
    hosts = enriched_hosts = materialize(by_host)
    for level in ("domain", "suffix"):
        level_totals = hosts.groupBy(level).agg(
            _sum_votes("host_votes", languages).alias(f"{level}_votes")
        )
        enriched_hosts = join_per_key(
            enriched_hosts, materialize(level_totals), [level]
        )
    enriched_signals = join_per_key(
        signals, materialize(enriched_hosts.drop("domain", "suffix")), ["host"]
    )
    # Safe to broadcast: declared language codes have at most three letters, which bounds their cardinality.
    declared_totals = signals.groupBy("declared").agg(
        _sum_votes("votes", languages).alias("declared_votes")
    )
    return enriched_signals.join(F.broadcast(declared_totals), "declared")


def _compute_posterior(
    corpus_votes: list[float], languages: Sequence[str], config: FusionConfig
) -> Column:
    corpus_prior = F.lit(
        [(votes + 1) / (sum(corpus_votes) + len(languages)) for votes in corpus_votes]
    )

    def build_hint_prior(hint_matches: Sequence[Column]) -> Column:
        odds = F.array(
            *(
                F.when(is_match, config.hint_odds).otherwise(1.0)
                for is_match in hint_matches
            )
        )
        return _normalise(_multiply_elementwise(corpus_prior, odds))

    def estimate_conditional(level: str, parent_prior: Column) -> Column:
        """Estimate P(language | ``level``) from the other pages with the same value and a Dirichlet prior."""
        other_votes = F.zip_with(
            f"{level}_votes",
            "votes",
            lambda group, page: F.greatest(group - page, F.lit(0.0)),
        )
        total = F.aggregate(
            other_votes, F.lit(float(config.smoothing)), lambda acc, x: acc + x
        )
        return F.zip_with(
            other_votes,
            parent_prior,
            lambda votes, prior: (votes + config.smoothing * prior) / total,
        )

    prior = build_hint_prior(
        [
            F.col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
            for language in languages
        ]
    )
    for level in ("suffix", "domain", "host"):
        prior = estimate_conditional(level, prior)
    declared_probs = estimate_conditional(
        "declared",
        build_hint_prior([F.col("declared") == language for language in languages]),
    )
    return _multiply_elementwise(
        _multiply_elementwise(
            "likelihoods", F.zip_with(declared_probs, corpus_prior, lambda a, b: a / b)
        ),
        prior,
    )


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per row of ``pages``: its id, the most likely ``lang`` in the model, and its ``probability``.

    ``text_lang``, ``declared_lang``, ``suffix`` and ``host`` expose the individual signals and are null when missing.
    All visible text is used except navigation and footers. Pages with null or blank HTML are classified from the
    remaining signals, and pages without a usable URL are treated as one host. Ties are broken alphabetically by
    language. Duplicate rows are preserved and each contributes a vote. Empty input gives an empty result, and other
    columns are not read.
    """
    languages = model.languages
    rows = pages.select(
        F.col(id_col).alias("id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).alias("html"),
    )
    signals, totals = materialize_with_metrics(
        _extract_language_signals(rows, model), votes=_sum_votes("votes", languages)
    )
    scored = _with_vote_totals(signals, languages).withColumn(
        "odds", _compute_posterior(totals["votes"], languages, config)
    )

    def get_top_language(scores_col: str) -> Column:
        return F.element_at(
            F.lit(list(languages)),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    return scored.select(
        F.col("id").alias(id_col),
        get_top_language("odds").alias("lang"),
        F.array_max(_normalise(F.col("odds"))).alias("probability"),
        F.when(F.array_max("votes") > 0, get_top_language("votes")).alias("text_lang"),
        F.nullif(F.col("declared"), F.lit("")).alias("declared_lang"),
        *(F.nullif(F.col(name), F.lit("")).alias(name) for name in ("suffix", "host")),
    )
