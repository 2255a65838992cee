"""Inspection queries over the stored output of the corpus jobs. None of them rereads the source texts."""

from pyspark.sql import DataFrame, SparkSession

from sectorflow.llm import quality
from sectorflow.llm.token_shards import TokenStore
from sectorflow.sources.store import SnapshotTable

POLICIES = {
    "base": quality.BASE_POLICY,
    "standard": quality.STANDARD_POLICY,
    "strict": quality.STRICT_POLICY,
}


def _get_policy(name: str) -> quality.Policy:
    if name not in POLICIES:
        raise ValueError(
            f"there is no policy {name!r}; choose one of {', '.join(POLICIES)}"
        )
    return POLICIES[name]


def _read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return SnapshotTable(spark, f"{out_dir}/quality_ledger").read()


def rule_ablation(
    spark: SparkSession, out_dir: str, policy: str = "standard"
) -> DataFrame:
    """Count the documents in the quality ledger that fail each rule, and how many more the policy keeps without it."""
    return quality.ablate_rules(
        _read_ledger(spark, out_dir), _get_policy(policy)
    ).orderBy("bit")


def policy_changes(
    spark: SparkSession, out_dir: str, old: str = "standard", new: str = "strict"
) -> DataFrame:
    """Count the documents and words in the quality ledger that a policy change would keep, drop and recover."""
    return quality.compare_policies(
        _read_ledger(spark, out_dir), _get_policy(old), _get_policy(new)
    )


def token_counts(spark: SparkSession, out_dir: str, token_ids: str) -> DataFrame:
    """Count the occurrences of each of the comma-separated token ids in the stored shards."""
    return TokenStore(spark, f"{out_dir}/tokens").counts(
        [int(token_id) for token_id in token_ids.split(",")]
    )


def token_occurrences(spark: SparkSession, out_dir: str, token_id: int) -> DataFrame:
    """Return the position and document of every occurrence of a token id in the stored shards."""
    return TokenStore(spark, f"{out_dir}/tokens").occurrences(token_id)


INSPECTION_QUERIES = (rule_ablation, policy_changes, token_counts, token_occurrences)
