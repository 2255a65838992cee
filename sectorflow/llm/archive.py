"""A content-addressed archive of WARC records: each payload is stored once, keyed by its SHA-256 (its address).

Each record's raw headers (its head) are stored in a separate table along with the payload's address, and records are
reassembled with a join. Payloads are bucketed by address, so they are shuffled once on insert and not again by later
appends or reads.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.llm import warc
from sectorflow.operators.groups import join_lookup
from sectorflow.sources.scratch import materialize
from sectorflow.sources.store import AppendTable, VersionedTable

# Approximate number of records per salt value when many records share a payload and would skew the join.
COPIES_PER_TASK = 10_000
_PAYLOADS_SCHEMA = "address binary, payload binary"
_HEADS_SCHEMA = "source string, position long, head binary, address binary, payload_bytes long, digest_agrees boolean"
_RECORD_IDENTITY_SQL = (
    f"struct(source, position, {warc.header_field_sql('WARC-Record-ID')} AS record_id)"
)


class _BucketedPayloadTable(VersionedTable):
    """An append-only table with a fixed bucket count. Spark only supports bucketing through catalog tables."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        super().__init__(spark, path, _PAYLOADS_SCHEMA)
        self.buckets = (
            int(self.folder.read("_buckets"))
            if self.folder.has("_buckets")
            else buckets
        )

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        name = f"payloads_{uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _save(self, rows: DataFrame, name: str, *partition_by: str) -> None:
        self.folder.write("_buckets", str(self.buckets).encode())
        writer = (
            rows.select(*self.schema.names).repartition(self.buckets, "address").write
        )
        writer = writer.bucketBy(self.buckets, "address").options(
            **self.MARKED, compression="zstd"
        )
        with self._passing_name() as temp_table:
            writer.saveAsTable(
                temp_table, "parquet", path=f"{self.folder.location}/{name}"
            )

    def append(self, rows: DataFrame) -> None:
        self._write(rows.join(self.read(), "address", "left_anti"))

    def read(self) -> DataFrame:
        if not (versions := self.versions()):
            return self._read([])
        committed_glob = literal(f"{self.folder.location}/{{{','.join(versions)}}}")
        storage_clause = (
            f"USING parquet CLUSTERED BY (address) INTO {self.buckets} BUCKETS"
        )
        with self._passing_name() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({_PAYLOADS_SCHEMA}) {storage_clause} LOCATION {committed_glob}"
            )
            return self.spark.table(temp_table)


def _deduplicate_payloads(records: DataFrame) -> DataFrame:
    """Deduplicate payloads by address, merging before the shuffle. A second, independent hash detects collisions."""
    by_address = records.filter("length(payload) > 0").groupBy("address")
    hashes_match = "min(xxhash64(payload)) = max(xxhash64(payload))"
    collision_error = (
        "raise_error('different payloads have the address ' || hex(address))"
    )
    return by_address.agg(
        *named_exprs(payload=f"if({hashes_match}, first(payload), {collision_error})")
    )


def _convert_to_revisits(
    heads_df: DataFrame, stored_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Convert responses with a duplicate payload to revisits of a stored response, or else of the last new one."""
    is_eligible = f"{warc.header_field_sql('WARC-Type')} <=> 'response' AND payload_bytes >= {min_bytes}"
    rank_template = "struct({} AS is_stored, source, position, xxhash64(head) AS tie)"
    ranked_new_df = heads_df.select("*", *named_exprs(rank=rank_template.format(0)))
    ranked_stored_df = stored_df.select("*", *named_exprs(rank=rank_template.format(1)))
    agg_exprs = named_exprs(
        original=f"max(struct(rank, {warc.refers_to_headers_sql()} AS reference))",
        copies="count(1)",
    )
    originals_df = (
        ranked_new_df.unionByName(ranked_stored_df)
        .filter(is_eligible)
        .groupBy("address")
        .agg(*agg_exprs)
        .filter("copies > 1")
    )
    joined_df = join_lookup(
        ranked_new_df, originals_df.hint("shuffle_hash"), ["address"], "left"
    )
    revisit_values = {
        "head": warc.revisit_head_sql("original.reference"),
        "payload_bytes": "0",
    }
    return joined_df.withColumn(
        "revisits", expr(f"rank < original.rank AND {is_eligible}")
    ).withColumns(
        {
            name: expr(f"if(revisits, {value}, {name})")
            for name, value in revisit_values.items()
        }
    )


class ContentArchive:
    """A WARC archive at ``path``. ``buckets`` is fixed on first write and defaults to the shuffle partition count.

    In ``heads``, ``digest_agrees`` indicates whether a record's declared SHA-1 digest matches its payload.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.payloads = _BucketedPayloadTable(spark, f"{path}/payloads", buckets)
        self.heads = AppendTable(spark, f"{path}/heads", _HEADS_SCHEMA)

    def add(self, records: DataFrame, revisit_from: int | None = None) -> None:
        """Append the records that are not yet in the archive, keyed by source, position and record id.

        If ``revisit_from`` is set, a response with a payload of at least that many bytes is stored as a revisit when
        an already stored or later response has the same payload. A null source or position sorts first. Duplicate
        input rows are all stored, in the same form. A null payload is treated as empty. Other columns are ignored.

        Payloads are written before heads, so a failure between the two writes leaves no record without its payload.
        """
        normalized_df = records.select(
            "source", "position", "head", *named_exprs(payload="coalesce(payload, X'')")
        )
        hashed_df = normalized_df.select(
            "*", *named_exprs(address="unhex(sha2(payload, 256))")
        )
        declared_digest = f"regexp_substr(upper({warc.header_field_sql('WARC-Payload-Digest')}), '(?<=^SHA1:)[A-Z2-7]{{32}}$')"
        digest_matches = f"if({warc.header_field_sql('WARC-Type')} = 'revisit', NULL, {declared_digest} = payload_digest)"
        metadata_cols = named_exprs(
            payload_bytes="bigint(length(payload))",
            digest_agrees=digest_matches,
            identity=_RECORD_IDENTITY_SQL,
        )
        stored_df = self.heads.read()
        heads_df = warc.with_payload_digest(hashed_df).select(
            "source", "position", "head", "address", *metadata_cols
        )
        stored_keys_df = stored_df.select(*named_exprs(identity=_RECORD_IDENTITY_SQL))
        new_heads_df = materialize(
            heads_df.join(stored_keys_df, "identity", "left_anti").drop("identity")
        )
        if not new_heads_df.isEmpty():
            self.payloads.append(_deduplicate_payloads(hashed_df))
            self.heads.append(
                new_heads_df
                if revisit_from is None
                else _convert_to_revisits(new_heads_df, stored_df, revisit_from)
            )

    def records(self, where: str = "true") -> DataFrame:
        """Return the records whose row in ``heads`` satisfies the SQL condition, byte for byte as they were stored.

        Each payload is rehashed on read. A missing payload or a checksum mismatch raises an error.
        """
        heads_df = self.heads.read().filter(where)
        payloads_df = self.payloads.read()
        with_payload_df = heads_df.filter("payload_bytes > 0")
        salt_counts_df = with_payload_df.groupBy("address").agg(
            *named_exprs(shares=f"count(1) DIV {COPIES_PER_TASK}")
        )
        skewed_keys_df = materialize(salt_counts_df.filter("shares > 1"))
        joined_df = (
            with_payload_df.join(skewed_keys_df, "address", "left_anti")
            .hint("shuffle_hash")
            .join(payloads_df, "address", "left")
        )
        if not skewed_keys_df.isEmpty():
            salted_payloads_df = payloads_df.join(skewed_keys_df, "address").selectExpr(
                "*", "explode(sequence(0, shares - 1)) AS salt"
            )
            salted_heads_df = with_payload_df.join(
                skewed_keys_df, "address"
            ).selectExpr("*", "pmod(xxhash64(position, head), shares) AS salt")
            salted_join_df = salted_heads_df.join(
                salted_payloads_df.hint("shuffle_hash"), ["address", "salt"], "left"
            )
            joined_df = joined_df.unionByName(salted_join_df.select(*joined_df.columns))
        integrity_error = (
            "raise_error('the payload ' || hex(address) || ' is missing or damaged')"
        )
        verified_payload = named_exprs(
            payload=f"if(unhex(sha2(payload, 256)) = address, payload, {integrity_error})"
        )
        empty_payload_df = heads_df.filter("payload_bytes = 0").select(
            "source", "position", "head", *named_exprs(payload="X''")
        )
        return joined_df.select(
            "source", "position", "head", *verified_payload
        ).unionByName(empty_payload_df)
