"""Identify languages by combining text, markup and URL signals with Bayes' rule.

    P(language | all) ∝ P(text | language) · P(declared tag | language) · P(language | host)

The first factor is a byte trigram model. The others are estimated from the corpus itself, using each text's
text-only posterior as a soft *vote*. Votes aggregated by declared tag estimate how reliable the markup is.
Votes aggregated by top-level domain, domain and host form a hierarchical prior, with each level smoothed towards
its parent, so an unseen ``.de`` host favours German. Estimates are leave-one-out: a text's own vote is excluded.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from larder.functions.sql import evaluate_once, literal, aliased_columns
from larder.llm.expressions import let, total, uniform
from larder.llm.tables import join_staged_table, build_document_key, join_documents
from larder.llm.words import (
    LETTERS,
    SPACE,
    to_list_array,
    concat_texts,
    iter_batches,
    make_text_udf,
)
from larder.sources.scratch import staged
from larder.sources.small_tables import collect_per_class

log = logging.getLogger(__name__)

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 5_000
MIN_CONFIDENCE = 0.5

# Weight of the parent level, in pseudo-counts, at each level of the hierarchical prior.
PRIOR_STRENGTH = 10
# Assumed accuracy of declared language tags before observing the corpus.
DECLARED_TRUST = 0.8

_BUCKETS = 2**16
_SMOOTHING_WEIGHT = 0.01
_TRIGRAMS_PER_BYTE = 3

_HOST_PATTERN = literal(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)")
_HTML_LANG_PATTERN = literal(
    r"""(?i)<html\b[^<>]*?\b(?:xml:)?lang\s*=\s*["']?([a-z]+)"""
)
_MARKUP_PATTERN = literal(
    r"(?is)<(script|style)\b.*?(?:</\1|\z)[^<>]*>?|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log odds per language and trigram bucket, relative to a uniform baseline that represents an unknown language."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
    ) -> LanguageModel:
        """Fit on trigram counts from a hash-based sample of about ``examples_per_language`` full texts per ``lang``."""
        labelled_df = labelled_df.selectExpr("lower(lang) AS lang", "text").where(
            f"lang != '{UNDETERMINED}'"
        )
        class_sizes = dict(
            sorted(collect_per_class(labelled_df.groupBy("lang").count()))
        )
        counts = np.zeros((len(class_sizes), _BUCKETS + 1))
        if class_sizes:
            examples = labelled_df.selectExpr(
                f"int(array_position({literal(class_sizes)}, lang)) - 1 AS label",
                "text",
            ).where(
                f"{uniform('text')} * {literal(class_sizes.values())}[label] < {examples_per_language}"
            )
            partition_counts = examples.mapInArrow(
                lambda batches: _count_trigrams(batches, len(class_sizes)),
                "cell bigint, count bigint",
            )
            cell_counts = (
                partition_counts.groupBy("cell")
                .agg(*aliased_columns(count="sum(count)"))
                .toArrow()
            )
            counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts[
                "count"
            ].to_numpy()
        frequencies = counts[:, :-1] / np.maximum(
            1, counts[:, :-1].sum(axis=1, keepdims=True)
        )
        log_odds = (
            np.log((1 - _SMOOTHING_WEIGHT) * _BUCKETS * frequencies + _SMOOTHING_WEIGHT)
            / _TRIGRAMS_PER_BYTE
        )
        return cls(
            (*class_sizes, UNDETERMINED), np.pad(log_odds, (0, 1)).astype(np.float32)
        )

    def log_likelihoods(self, spark: SparkSession, text_col: str) -> Column:
        """Return an array column of the full text's log odds per language; all zeros if the text has no letters."""
        broadcast_log_odds = spark.sparkContext.broadcast(self.log_odds)

        def log_likelihoods(texts: Sequence[bytes]) -> pa.Array:
            buckets, offsets = _hash_trigrams(texts)
            scores = np.transpose(
                [
                    np.add.reduceat(log_odds.take(buckets), offsets[:-1])
                    for log_odds in broadcast_log_odds.value
                ]
            )
            return to_list_array(
                scores.astype(np.float64).ravel(),
                np.arange(len(texts) + 1) * scores.shape[1],
            )

        return make_text_udf(log_likelihoods, "array<double>")(text_col)


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Extract the input columns for ``identify_languages`` from ``url`` and ``html``, and drop ``html``."""
    signal_exprs = {
        "text": f"regexp_replace(html, {_MARKUP_PATTERN}, ' ')",
        "host": f"regexp_extract(lower(url), {_HOST_PATTERN})",
        "declared": f"regexp_extract(html, {_HTML_LANG_PATTERN})",
    }
    return pages.withColumns(
        {name: F.expr(expr) for name, expr in signal_exprs.items()}
    ).drop("html")


def identify_languages(
    texts: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace the ``text`` column with ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``host`` and ``declared`` (a tag such as ``de-AT``) are additional signals. Null hosts form a single group,
    and null tags are ignored. ``text_language`` is the text-only prediction, or null if the text has no letters.
    A row is rejected if it has no letters, an undetermined language or a confidence below ``min_confidence``.
    Ties are broken alphabetically. Every row, including duplicates, contributes a vote and gets its own result.
    Texts are scored in full regardless of length, and empty input produces empty output.
    """
    tag_expr = "nullif(regexp_extract(lower(declared), '[a-z]+', 0), '')"
    labels = literal(model.languages)
    num_languages = len(model.languages)
    # pmod maps an unknown tag to the last index, which is UNDETERMINED.
    declared_idx_expr = (
        f"int(pmod(array_position({labels}, {tag_expr}) - 1, {num_languages}))"
    )
    scored_df = staged(
        texts.select(
            struct("*").dropFields("text").alias("given"),
            model.log_likelihoods(texts.sparkSession, "text").alias("scores"),
            *aliased_columns(
                host="coalesce(lower(host), '')", declared=declared_idx_expr
            ),
        )
    )
    votes_expr = f"IF(has_letters, {_softmax('scores')}, scores)"
    votes_df = scored_df.selectExpr(
        "*", "exists(scores, score -> score != 0) AS has_letters"
    ).selectExpr("*", f"{evaluate_once(votes_expr)} AS votes")
    posterior_expr = let(
        _softmax(
            "transform(scores, (score, at) -> score + ln(prior[at]) + coalesce(ln(trust[at]), 0))"
        ),
        prior=_smooth_vote_shares("host_votes", "votes", "domain_prior"),
        trust=_declared_likelihoods(votes_df, num_languages),
    )
    posterior_df = join_staged_table(
        votes_df, _compute_host_priors(votes_df, num_languages), "host"
    ).selectExpr("*", f"{evaluate_once(posterior_expr)} AS posterior")
    language_expr = _argmax_label(labels, "posterior")
    output_exprs = {
        "language": language_expr,
        "confidence": "array_max(posterior)",
        "text_language": f"IF(has_letters, {_argmax_label(labels, 'scores')}, NULL)",
        "accepted": f"has_letters AND {language_expr} != '{UNDETERMINED}' AND array_max(posterior) >= {min_confidence}",
    }
    output_struct = col("given")
    for name, expr in output_exprs.items():
        output_struct = output_struct.withField(name, F.expr(expr))
    return posterior_df.select(output_struct.alias("given")).select("given.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep accepted documents, optionally restricted to ``allowed_languages``, using ``source`` as the host.

    A model with no trained languages has no basis for rejection, so all documents are returned in that case.
    """
    if model.languages == (UNDETERMINED,):
        log.warning("No document had a language to learn from, so none is rejected")
        return documents
    join_key = build_document_key("source", "text")
    signals_df = documents.selectExpr(
        f"{join_key} AS key", "text", "source AS host", "string(NULL) AS declared"
    )
    is_allowed = (
        lit(True)
        if allowed_languages is None
        else col("language").isin(*allowed_languages)
    )
    rejected_df = identify_languages(signals_df, model).where(
        ~(col("accepted") & is_allowed)
    )
    return join_documents(
        documents, join_key, staged(rejected_df.select("key")), "left_anti"
    ).select("document.*")


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each byte, and text offsets. Non-letters use a sentinel bucket."""
    data, starts = concat_texts(
        [text.decode(errors="replace").lower().encode() for text in texts], LETTERS
    )
    packed_trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) & 0xFFFFFF
    buckets = (packed_trigrams * np.uint32(0x9E3779B1)) >> 16
    return (
        np.where(data[1:-2] == SPACE, _BUCKETS, buckets).astype(np.intp)[
            : starts[-1] - 1
        ],
        starts - 1,
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], num_languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(num_languages * (_BUCKETS + 1), np.int64)
    for batch in batches:
        label_offsets = batch["label"].to_numpy() * (_BUCKETS + 1)
        for (texts,) in iter_batches(batch["text"]):
            buckets, offsets = _hash_trigrams(texts)
            np.add.at(
                counts,
                buckets + label_offsets[: len(texts)].repeat(np.diff(offsets)),
                1,
            )
            label_offsets = label_offsets[len(texts) :]
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _compute_host_priors(votes_df: DataFrame, num_languages: int) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``domain_prior`` estimated from all other hosts."""
    hosts = staged(
        _sum_votes(votes_df, num_languages, "host").selectExpr(
            "*",
            "substring_index(host, '.', -2) AS domain",
            r"regexp_extract(host, '[.]([^.]*)$') AS suffix",
        )
    )
    domains, suffixes = (
        staged(_sum_votes(hosts, num_languages, level))
        for level in ("domain", "suffix")
    )
    corpus_votes = literal(_sum_votes(suffixes, num_languages).first().votes)
    domain_prior_expr = let(
        _smooth_vote_shares("domain_votes", "votes", "suffix_prior"),
        corpus_prior=_smooth_vote_shares(
            corpus_votes, "suffix_votes", literal([1 / num_languages] * num_languages)
        ),
        suffix_prior=_smooth_vote_shares(
            "suffix_votes", "domain_votes", "corpus_prior"
        ),
    )
    hosts = join_staged_table(
        hosts, domains.withColumnRenamed("votes", "domain_votes"), "domain"
    )
    hosts = join_staged_table(
        hosts, suffixes.withColumnRenamed("votes", "suffix_votes"), "suffix"
    )
    return staged(
        hosts.selectExpr(
            "host", "votes AS host_votes", f"{domain_prior_expr} AS domain_prior"
        )
    )


def _declared_likelihoods(votes_df: DataFrame, num_languages: int) -> str:
    """Return SQL for the likelihood of a row's declared tag under each language; all nulls if it has no tag."""
    counts = PRIOR_STRENGTH * (
        DECLARED_TRUST * np.eye(num_languages) + (1 - DECLARED_TRUST) / num_languages
    )
    for tag, votes in _sum_votes(
        votes_df.where("declared IS NOT NULL"), num_languages, "declared"
    ).collect():
        counts[tag] += votes
    tag_count_expr = f"{literal(counts.tolist())}[declared][at]"
    total_count_expr = f"{literal(counts.sum(axis=0).tolist())}[at]"
    return f"transform(votes, (vote, at) -> ({tag_count_expr} - vote) / ({total_count_expr} - vote))"


def _sum_votes(df: DataFrame, num_languages: int, *group_cols: str) -> DataFrame:
    sum_exprs = ", ".join(f"coalesce(sum(votes[{i}]), 0)" for i in range(num_languages))
    return df.groupBy(*group_cols).agg(*aliased_columns(votes=f"array({sum_exprs})"))


def _smooth_vote_shares(votes: str, excluded_votes: str, prior: str) -> str:
    """Return SQL for the language distribution of ``votes`` minus ``excluded_votes``, smoothed towards ``prior``."""
    smoothed_count_expr = (
        f"greatest(0, vote - {excluded_votes}[at]) + {PRIOR_STRENGTH} * {prior}[at]"
    )
    return _normalize(f"transform({votes}, (vote, at) -> {smoothed_count_expr})")


def _softmax(scores: str) -> str:
    return let(
        _normalize("transform(logits, logit -> exp(logit - peak))"),
        logits=scores,
        peak="array_max(logits)",
    )


def _normalize(weights: str) -> str:
    return let(
        "transform(weights, weight -> weight / whole)",
        weights=weights,
        whole=total("weights", "0D"),
    )


def _argmax_label(labels: str, scores: str) -> str:
    return f"element_at({labels}, int(array_position({scores}, array_max({scores}))))"
