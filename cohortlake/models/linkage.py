"""Unsupervised record linkage (Fellegi and Sunter, "A theory for record linkage", 1969).

Two records agree or disagree on each field. The model estimates each field's agreement rate among
matches (m-probability) and non-matches (u-probability), and links two records if their agreement
pattern gives a high enough match probability.

Record pairs are never materialized, so there is no blocking rule that could miss a match:

1. For every subset of the fields, group sizes give the number of pairs that agree on at least that
   subset. Inclusion-exclusion converts these to exact pair counts per agreement pattern.
2. Expectation-maximization (EM) fits the model to that small table of counts.
3. The minimal sets of agreeing fields that reach the threshold become match keys. Records that
   share a key are linked to its lowest profile hash, and each connected component is one person.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.functions.text import normalize_label, null_if_empty
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.relational import distinct_keys
from cohortlake.operators.skew import ensure_min_partitions
from cohortlake.patients.identity import (
    MAX_CONTACT_HOLDERS,
    normalized_birth_date,
    normalized_email,
    normalized_phone,
)
from cohortlake.scratch import materialize
from cohortlake.sources import Zone

FIELDS = ("id", "given", "family", "born", "phone", "email")

_RECORD_COLUMNS = ("source", "file_no", "record_no", "patient_id")
_EM_STEPS = 500
_EPSILON = 1e-15


@dataclass(frozen=True)
class LinkageModel:
    """Fellegi-Sunter parameters: the match prior and each field's m- and u-probabilities."""

    fields: Sequence[str]
    prior: float
    if_same: np.ndarray
    if_different: np.ndarray

    def chances(self) -> np.ndarray:
        """Return the match probability of each pattern, where bit i is set if field i agrees."""
        patterns = _agreement_patterns(len(self.fields))
        m_likelihood, u_likelihood = (
            np.where(patterns, rate, 1 - rate).prod(axis=1)
            for rate in (self.if_same, self.if_different)
        )
        return (
            self.prior
            * m_likelihood
            / (self.prior * m_likelihood + (1 - self.prior) * u_likelihood)
        )

    def match_keys(self, min_chance: float) -> list[list[str]]:
        """Return the minimal agreeing field sets whose match probability reaches ``min_chance``."""
        matching = [int(n) for n in np.flatnonzero(self.chances() >= min_chance) if n]
        minimal = [
            n for n in matching if not any(m != n and m & n == m for m in matching)
        ]
        return [
            [name for i, name in enumerate(self.fields) if n >> i & 1] for n in minimal
        ]

    def weights(self) -> list[dict[str, object]]:
        """Return each field's agreement and disagreement weights as log2 likelihood ratios."""
        return [
            {
                "field": name,
                "agreement_weight": float(np.log2(m_prob / u_prob)),
                "disagreement_weight": float(np.log2((1 - m_prob) / (1 - u_prob))),
            }
            for name, m_prob, u_prob in zip(
                self.fields, self.if_same, self.if_different
            )
        ]


def _agreement_patterns(num_fields: int) -> np.ndarray:
    return (np.arange(1 << num_fields)[:, None] >> np.arange(num_fields) & 1).astype(
        bool
    )


def with_comparable_fields(records: DataFrame) -> DataFrame:
    """Add the normalized comparison fields and ``profile``, a hash of those fields."""
    normalized = {
        "id": null_if_empty(normalize_label("patient_id")),
        "given": null_if_empty(normalize_label("first_name")),
        "family": null_if_empty(normalize_label("last_name")),
        "born": normalized_birth_date().cast("string"),
        "phone": normalized_phone(),
        "email": normalized_email(),
    }
    return records.withColumns(normalized).withColumn("profile", _digest(FIELDS))


def _digest(fields: Sequence[str]) -> Column:
    """Hash the field names and values. Hash collisions are far rarer than model errors."""
    return F.xxhash64(*[part for name in fields for part in (F.lit(name), name)])


def nullify_shared_contacts(
    profiles: DataFrame, max_ids: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Null out phones and emails that are shared by too many ids to identify a person."""
    for contact_col in ("phone", "email"):
        id_counts = (
            distinct_keys(profiles, contact_col, "id").groupBy(contact_col).count()
        )
        shared_contacts = materialize(id_counts.filter(F.col("count") > max_ids))
        profiles = (
            lookup_join(profiles, shared_contacts, [contact_col])
            .withColumn(
                contact_col, F.when(F.col("count").isNull(), F.col(contact_col))
            )
            .drop("count")
        )
    return profiles


def count_pairs_per_pattern(profiles: DataFrame, fields: Sequence[str]) -> np.ndarray:
    """Count the row pairs with each agreement pattern. Nulls always count as disagreement."""
    subset = F.col("subset")
    non_null_mask = sum(
        F.col(name).isNotNull().cast("int") * (1 << i) for i, name in enumerate(fields)
    )
    subset_cols = [
        F.when(subset.bitwiseAND(1 << i) > 0, F.col(name))
        for i, name in enumerate(fields)
    ]
    group_size = F.col("count").cast("decimal(18,0)")
    subset_pair_counts = (
        profiles.select(
            non_null_mask.alias("known"),
            *[F.xxhash64(name).alias(name) for name in fields]
        )
        .withColumn("subset", F.explode(F.sequence(F.lit(0), "known")))
        .filter(subset.bitwiseAND(F.col("known")) == subset)
        .groupBy("subset", F.xxhash64(*subset_cols))
        .count()
        .filter(F.col("count") > 1)
        .groupBy("subset")
        .agg(F.sum(group_size * (group_size - 1)))
    )
    pair_counts = [0] * (1 << len(fields))
    for pattern, ordered_pairs in subset_pair_counts.collect():
        pair_counts[pattern] = int(ordered_pairs) // 2
    # Inclusion-exclusion: convert "at least these fields" counts to exact counts, field by field.
    for bit in (1 << i for i in range(len(fields))):
        for pattern in range(len(pair_counts)):
            if not pattern & bit:
                pair_counts[pattern] -= pair_counts[pattern | bit]
    return np.maximum(np.array(pair_counts, dtype=float), 0)


def fit_model(pair_counts: np.ndarray, fields: Sequence[str]) -> LinkageModel:
    """Fit the model with EM, initially treating patterns where most fields agree as matches."""
    patterns = _agreement_patterns(len(fields))

    def estimate_rates(counts: np.ndarray) -> np.ndarray:
        return np.clip(
            (counts @ patterns + 0.5) / (counts.sum() + 1), _EPSILON, 1 - _EPSILON
        )

    match_probs = (patterns.mean(axis=1) > 0.5).astype(float)
    for _ in range(_EM_STEPS):
        match_counts = pair_counts * match_probs
        prior = (match_counts.sum() + 0.5) / (pair_counts.sum() + 1)
        model = LinkageModel(
            fields,
            prior,
            estimate_rates(match_counts),
            estimate_rates(pair_counts - match_counts),
        )
        match_probs = model.chances()
    return model


def link_profiles(
    profiles: DataFrame, match_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the ``person_id`` of every profile with at least one fully populated match key."""
    key_hashes = [
        F.when(F.concat(*key).isNotNull(), _digest(key)) for key in match_keys
    ]
    non_null_keys = F.array_compact(F.array(*key_hashes).cast("array<bigint>"))
    hashed = materialize(profiles.select("profile", non_null_keys.alias("keys")))
    linkable = hashed.filter(F.size("keys") > 0)
    profile_keys = linkable.select("profile", F.explode("keys").alias("key"))
    shared_keys = (
        profile_keys.groupBy("key")
        .agg(F.min("profile").alias("first"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = salted_join(profile_keys, shared_keys, ["key"], "inner").select(
        "profile", "first"
    )
    components = connected_components(edges).withColumnRenamed("node", "profile")
    linked = linkable.join(components, "profile", "left")
    return linked.select(
        "profile", F.coalesce("component", "profile").alias("person_id")
    )


def link_records(
    records: DataFrame,
    zone: Zone,
    fields: Sequence[str] = FIELDS,
    min_chance: float = 0.95,
) -> DataFrame:
    """Assign a ``person_id`` to every record and save the learned field weights.

    Records are deduplicated before fitting so that duplicates can't dominate the model. A record
    with too few populated fields to be matched gets its own ``person_id``.
    """
    records = materialize(
        with_comparable_fields(records).select(*_RECORD_COLUMNS, "profile", *FIELDS)
    )
    profiles = materialize(records.select("profile", *FIELDS).distinct())
    profiles = nullify_shared_contacts(ensure_min_partitions(profiles))
    model = fit_model(count_pairs_per_pattern(profiles, fields), fields)
    zone.write_report(
        "linkage_weights", zone.spark.range(1).select(explode_rows(model.weights()))
    )

    linked_profiles = link_profiles(profiles, model.match_keys(min_chance))
    person_id = F.coalesce("person_id", _digest(_RECORD_COLUMNS)).alias("person_id")
    return salted_join(records, linked_profiles, ["profile"]).select(
        *_RECORD_COLUMNS, person_id
    )
