"""Audit the integrity of web archive replicas with Merkle trees.

Each leaf hashes, in order, the records that start in one offset range, and each internal node
hashes its children. Replicas with matching roots are identical. When roots differ, the audit
descends the mismatched branches and compares only the records under the mismatched leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import corpus, warc

RANGE_BYTES = 2**16
FAN_OUT = 16
ARCHIVE_KEY_COLUMNS = ["replica", "archive"]
RECORD_COLUMNS = ["offset", "length", "digest", "record_id", "target_uri"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per archive replica, with `levels` ordered from leaves to roots.

    Every level has `replica`, `archive`, `node` and `digest`; the parent of node n is n // fan_out.
    """

    replicas: Sequence[str]
    records: DataFrame
    levels: list[DataFrame]
    range_bytes: int
    fan_out: int

    @classmethod
    def build(
        cls,
        archives: DataFrame,
        replicas: Sequence[str],
        range_bytes: int = RANGE_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "MerkleForest":
        """Build the trees in a single scan of the archives; later steps use only the digests."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        valid_df = archives.filter(
            F.col("replica").isin(*replicas) & F.isnotnull("archive")
        )
        records = corpus.materialize(warc.hash_records(valid_df))
        levels = [_build_parent_level(records, "offset", range_bytes, depth=0)]
        max_node = levels[0].agg(F.max("node")).first()[0]
        while max_node:
            levels.append(
                _build_parent_level(levels[-1], "node", fan_out, depth=len(levels))
            )
            max_node //= fan_out
        return cls(replicas, records, levels, range_bytes, fan_out)

    @property
    def roots(self) -> DataFrame:
        """The root digest of each archive replica, which can be stored for later audits."""
        return self.levels[-1].drop("node")

    def disputed_records(self) -> DataFrame:
        """Return every replica's records under the leaves that differ between replicas."""
        mismatched_df = self._disputed(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            mismatched_df = self._disputed(
                _filter_children(mismatched_df, level, "node", self.fan_out)
            )
        return _filter_children(mismatched_df, self.records, "offset", self.range_bytes)

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        differs = (F.count("*") < len(self.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        return (
            nodes.groupBy("archive", "node")
            .agg(differs.alias("differs"))
            .filter("differs")
        )


def audit(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Run `locate_corruption` on a DataFrame of `replica`, `archive` and `content`.

    Rows with an unlisted replica or a null archive name are ignored. Null or empty content is
    treated as a missing file, and duplicate rows count once. Intact archives and empty input
    produce no findings.
    """
    return locate_corruption(MerkleForest.build(archives, replicas))


def locate_corruption(forest: MerkleForest) -> DataFrame:
    """Return one row per record that differs from the majority; ties go to the earlier replica.

    `finding` is `altered` (different bytes at the same offset), `moved` (intact but shifted to
    `found_offset` by earlier corruption that changed a length), `missing` or `unexpected`.
    `repair_from` names a replica with an intact copy.
    """
    mismatches_df = corpus.materialize(
        _find_majority_mismatches(forest.disputed_records(), forest.replicas)
    )
    expected_df, found_df = (
        _number_duplicates(mismatches_df, side) for side in ("expected", "found")
    )
    by_digest_df = corpus.materialize(
        expected_df.join(found_df, [*ARCHIVE_KEY_COLUMNS, "digest", "number"], "full")
    )
    unmatched_dfs = (
        by_digest_df.filter(F.isnull(other_side)).select(
            *ARCHIVE_KEY_COLUMNS, f"{side}.offset", side
        )
        for side, other_side in (("expected", "found"), ("found", "expected"))
    )
    by_offset_df = next(unmatched_dfs).join(
        next(unmatched_dfs), [*ARCHIVE_KEY_COLUMNS, "offset"], "full"
    )
    moved_df = by_digest_df.filter("expected IS NOT NULL AND found IS NOT NULL")
    return moved_df.unionByName(by_offset_df, allowMissingColumns=True).selectExpr(
        "archive",
        "replica",
        """CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
            WHEN found.digest = expected.digest THEN 'moved' ELSE 'altered' END AS finding""",
        *(
            f"coalesce(expected.{name}, found.{name}) AS {name}"
            for name in ("offset", "length", "record_id", "target_uri")
        ),
        "found.offset AS found_offset",
        "expected.digest AS expected_digest",
        "found.digest AS found_digest",
        "expected.holder AS repair_from",
    )


def group_into_incidents(findings: DataFrame) -> DataFrame:
    """Group audit findings into one row per incident, however many records it shifted.

    Adjacent records shifted by the same distance form one incident; every other finding is a
    separate incident. Each row has the columns of its first finding, the `end_offset` of its last
    record, `n_records`, and a `records` array with the details of all its findings.
    """
    detail_columns = [
        "offset",
        *(
            name
            for name in findings.columns
            if name not in (*ARCHIVE_KEY_COLUMNS, "offset")
        ),
    ]
    record = F.struct(*detail_columns)
    is_moved = F.col("finding") == "moved"
    archive_window = Window.partitionBy(*ARCHIVE_KEY_COLUMNS).orderBy("offset")
    end_offsets = F.array(F.expr("offset + length"), F.expr("found_offset + length"))
    is_run_start = (
        ~F.lag(end_offsets)
        .over(archive_window)
        .eqNullSafe(F.array("offset", "found_offset"))
    )
    moved_runs_df = (
        findings.filter(is_moved)
        .withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(archive_window))
        .groupBy(*ARCHIVE_KEY_COLUMNS, "run")
        .agg(F.sort_array(F.collect_list(record)).alias("records"))
    )
    singletons_df = findings.filter(~is_moved).select(
        *ARCHIVE_KEY_COLUMNS, F.array(record)
    )
    incidents_df = moved_runs_df.drop("run").union(singletons_df)
    return incidents_df.selectExpr(
        *(
            name if name in ARCHIVE_KEY_COLUMNS else f"records[0].{name} AS {name}"
            for name in findings.columns
        ),
        "element_at(records, -1).offset + element_at(records, -1).length AS end_offset",
        "size(records) AS n_records",
        "records",
    )


def _build_parent_level(
    children: DataFrame, position_col: str, bucket_size: int, depth: int
) -> DataFrame:
    """Hash `children` into parent nodes, including `depth` for domain separation between levels."""
    sorted_children = F.sort_array(F.collect_set(F.struct(position_col, "digest")))
    child_entries = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child[position_col], child["digest"]),
    )
    parents = children.groupBy(
        *ARCHIVE_KEY_COLUMNS, F.expr(f"{position_col} div {bucket_size} AS node")
    )
    digest = F.sha2(F.concat_ws(" ", F.lit(depth), child_entries), 256)
    return corpus.materialize(parents.agg(digest.alias("digest")))


def _filter_children(
    parents: DataFrame, children: DataFrame, position_col: str, bucket_size: int
) -> DataFrame:
    children = children.withColumn(
        "parent", F.expr(f"{position_col} div {bucket_size}")
    )
    parent_keys_df = parents.selectExpr("archive", "node AS parent")
    return children.join(parent_keys_df, ["archive", "parent"], "left_semi").drop(
        "parent"
    )


def _find_majority_mismatches(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return a row per replica and offset where `found` differs from the majority vote, `expected`.

    Either is null when it has no record at that offset.
    """
    replica_records = F.sort_array(
        F.collect_set(F.struct(F.col("replica").alias("holder"), *RECORD_COLUMNS))
    )
    return (
        records.groupBy("archive", "offset")
        .agg(replica_records.alias("held"), F.lit(list(replicas)).alias("replicas"))
        .selectExpr(
            "archive",
            """transform(replicas, replica -> named_struct(
                'replica', replica, 'found', get(filter(held, one -> one.holder = replica), 0)
            )) AS versions""",
        )
        .selectExpr(
            "*",
            """array_max(transform(versions, (one, place) -> named_struct(
                'votes', size(filter(versions, other -> other.found.digest <=> one.found.digest)),
                'trust', -place, 'record', one.found
            ))).record AS expected""",
        )
        .selectExpr("archive", "expected", "inline(versions)")
        .filter("NOT found.digest <=> expected.digest")
    )


def _number_duplicates(mismatches_df: DataFrame, side: str) -> DataFrame:
    """Number the records of `side` per file and digest, so that duplicates join one-to-one."""
    records = mismatches_df.filter(F.isnotnull(side)).select(
        *ARCHIVE_KEY_COLUMNS, f"{side}.digest", side
    )
    digest_window = Window.partitionBy(*ARCHIVE_KEY_COLUMNS, "digest").orderBy(
        f"{side}.offset"
    )
    return records.withColumn("number", F.row_number().over(digest_window))
