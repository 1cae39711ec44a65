"""Load a chain's responses into a store. Used by both batch and streaming ingestion.

The stored result is the same as loading all responses at once, regardless of batch boundaries or arrival order. To
guarantee this, each response gets a receipt and each record tracks its origin. A batch that starts after the previous
one ends is simply appended. A batch that overlaps earlier ones is decoded together with the receipts for its cycles,
and writes retractions for the stored rows it supersedes. Loads are therefore append-only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import ChainFrames, rebalance_by_day, union_all
from ledgerlens.distributed.pruning import build_pruning_filter
from ledgerlens.ingest.chain import Chain
from ledgerlens.ingest.cycles import (
    aggregate_cycle_metrics,
    merge_cycle_metrics,
    get_quarantined_responses,
)
from ledgerlens.ingest.reading import DecodedBatch, decoded_once, tasks_for
from ledgerlens.operators.validation import RULES, build_quality_log, grade
from ledgerlens.session import TemporarySetting, compute_metrics, observe_metrics
from ledgerlens.sources.retractions import (
    IDENTITY_COLUMNS,
    ORIGIN_COLUMNS,
    new_load_id,
    with_identity_columns,
    retractions_of,
)
from ledgerlens.sources.scratch import create_snapshot, temporary_snapshots
from ledgerlens.sources.store import BatchAttempt, Store
from ledgerlens.sources.tables import (
    COLLECTION_METRICS,
    DATA_QUALITY,
    QUARANTINE,
    SAMPLE_SIZES,
    STORED_TABLES,
    ChainTable,
    Table,
)

# ``records_added`` is the net change in the cycle's record count from the batch that wrote the row.
CYCLE_METRICS = with_identity_columns(
    COLLECTION_METRICS.extended("cycle_id bigint, records_added bigint")
)
FINDINGS = with_identity_columns(DATA_QUALITY)

# Sentinel response ID for blocks written by other jobs, so they are never superseded.
_MIN_BIGINT_SQL = f"{-(2**63)}L"
# Data is only coalesced to one partition when its measured size is small, so ignore Spark's post-join estimates.
_KEEP_SINGLE_PARTITION = TemporarySetting(
    "spark.sql.maxSinglePartitionBytes", str(2**63 - 1)
)


def with_ingest_columns(table: ChainTable) -> ChainTable:
    """Extend the table's schema with lineage columns, plus quality columns if it has validation rules."""
    with_lineage = with_identity_columns(table)
    return (
        with_lineage.extended("quality_level string, quality_score double")
        if table in RULES
        else with_lineage
    )


def get_receipts_table(chain: Chain) -> Table:
    """Return the receipts table, which has one row per loaded response with the fields later batches may need."""
    schema = ", ".join(["cycle_id bigint", "response_id bigint", *chain.remembered])
    return Table(
        name=f"{chain.name}_receipts",
        schema=schema,
        sort_key=("cycle_id", "response_id"),
    )


def output_tables(chain: Chain) -> list[Table]:
    """Return the tables written when loading this chain, excluding their retraction tables."""
    record_tables = [
        with_ingest_columns(chain.blocks),
        with_ingest_columns(chain.transactions),
    ]
    return [
        *record_tables,
        QUARANTINE,
        CYCLE_METRICS,
        get_receipts_table(chain),
        *([FINDINGS] if chain.blocks in RULES else []),
    ]


def load_responses(
    chain: Chain,
    responses: DataFrame,
    store: Store,
    batch_name: str,
    sample: bool = False,
) -> None:
    """Load a single batch using a new `Loader`."""
    Loader(chain, store, sample).load(responses, batch_name)


@dataclass(frozen=True)
class LoadResult:
    """Metrics observed while a load wrote its ``part`` of `CYCLE_METRICS`.

    ``cycles`` is the number of cycles added or updated, and ``records`` is the net number of records added. If the
    batch fit in a single task, ``by_cycle`` lists each ``cycle_id`` with its ``records_added``.
    """

    part: str
    cycles: int = 0
    records: int = 0
    by_cycle: list[Row] | None = None


class Loader:
    """Writes blocks and transactions from responses, along with quality findings, metrics and quarantined responses.

    Loads are atomic and idempotent: all tables change in one commit, and previously loaded responses are ignored. Each
    record is graded as of its collection time and stored regardless of its grade. With ``sample``, only the first
    transactions of each block are kept. Tables for the other chains are also created, so they can be read as empty.
    """

    def __init__(self, chain: Chain, store: Store, sample: bool = False) -> None:
        store.create([*STORED_TABLES, *output_tables(chain)])
        self.chain = chain
        self.store = store
        self.limit = SAMPLE_SIZES.get(chain.name) if sample else None
        self.last_cycle = _HighWaterMark(store, get_receipts_table(chain), "cycle_id")
        self.last_position = _HighWaterMark(store, chain.blocks, chain.blocks.position)

    def load(self, responses: DataFrame, batch_name: str) -> None:
        if not self.store.has_batch(batch_name):
            with decoded_once(self.chain, responses) as decoded:
                self.load_decoded(decoded, batch_name)

    def load_decoded(self, decoded: DecodedBatch, batch_name: str) -> LoadResult:
        with _KEEP_SINGLE_PARTITION.applied(
            decoded.rows.sparkSession
        ), _KEEP_SINGLE_PARTITION.applied(self.store.spark):
            with temporary_snapshots(), self.store.attempt(batch_name) as attempt:
                return _LoadAttempt(self, decoded, attempt).write()


@dataclass
class _HighWaterMark:
    """An upper bound on a column's stored values, used to rule out overlap with a batch without running a Spark job.

    Parts written by this loader are recorded with their observed maximum. Only parts written by other jobs are scanned.
    """

    store: Store
    table: Table
    column: str
    value: int | None = None
    known: set[str] = field(default_factory=set)

    def note(self, part: str, max_value: int | None) -> None:
        self.known.add(part)
        self._raise_to(max_value)

    def reaches(self, threshold: int) -> bool:
        parts = set(self.store.live_parts(self.table))
        if unseen_parts := parts - self.known:
            df = self.store.scan(self.table, unseen_parts).select(self.column)
            self._raise_to(
                compute_metrics(df, greatest=f"max({self.column})")["greatest"]
            )
        self.known = parts
        return self.value is not None and self.value >= threshold

    def _raise_to(self, value: int | None) -> None:
        self.value = max(
            (bound for bound in (self.value, value) if bound is not None), default=None
        )


class _LoadAttempt:
    """A single attempt to load a batch.

    Each set of overlapping stored rows is materialized once. As long as those rows and the batch are small
    (``are_few``), the remaining work runs in single partitions, so writing each table takes one Spark job.
    """

    def __init__(
        self, loader: Loader, decoded: DecodedBatch, attempt: BatchAttempt
    ) -> None:
        self.loader = loader
        self.chain = loader.chain
        self.store = loader.store
        self.decoded = decoded
        self.attempt = attempt
        self.load_id = new_load_id()
        self.are_few = decoded.tasks == 1

    def write(self) -> LoadResult:
        chain, decoded = self.chain, self.decoded
        if decoded.first_cycle is None:
            return LoadResult(self.attempt.name)
        new_responses = all_responses = decoded.rows
        if prior_receipts := self._earlier_receipts():
            if not (
                new_responses := self._fetched(
                    self._join(new_responses, prior_receipts, "response_id", "anti")
                )
            ):
                return LoadResult(self.attempt.name)
            all_responses = (
                union_all([new_responses, prior_receipts])
                if chain.spans_responses
                else new_responses
            )
        resumes_blocks = bool(prior_receipts) and chain.spans_responses

        added, superseded = self._records(self._together(all_responses), resumes_blocks)
        outputs = {
            with_ingest_columns(table): self._own(table, df)
            for table, df in added.items()
        }
        outputs |= {
            retractions_of(with_ingest_columns(table)): self._gathered(table, df)
            for table, df in superseded.items()
        }
        outputs |= {get_receipts_table(chain): new_responses} | self._rejects(
            new_responses
        )
        if self.are_few and not chain.spans_responses:
            added = {table: outputs[with_ingest_columns(table)] for table in added}
        else:
            # Reading a few columns back from the new files is cheaper than caching or recomputing the records.
            self.attempt.write(outputs)
            outputs, added = {}, {
                table: self._together(self.attempt.read(with_ingest_columns(table)))
                for table in added
            }

        metrics, metric_retractions = self._metrics(
            new_responses, added, superseded, bool(prior_receipts)
        )
        metrics = metrics.withColumns(
            dict.fromkeys(("response_id", "body_id"), F.lit(None))
        )
        agg_exprs = {"cycles": "count(*)", "records": "nvl(sum(records_added), 0)"}
        if self.are_few:
            agg_exprs["by_cycle"] = (
                "sort_array(collect_list(struct(cycle_id, records_added)))"
            )
        outputs[CYCLE_METRICS], observation = observe_metrics(
            self._own(CYCLE_METRICS, metrics), **agg_exprs
        )
        self.attempt.write(
            outputs | metric_retractions | self._findings(added, superseded)
        )
        self.loader.last_cycle.note(self.attempt.name, decoded.last_cycle)
        # This batch may complete a block whose header arrived earlier, in which case its position was not observed.
        if not resumes_blocks:
            self.loader.last_position.note(self.attempt.name, decoded.last_position)
        return LoadResult(self.attempt.name, **observation.get)

    def _earlier_receipts(self) -> DataFrame | None:
        if not self.loader.last_cycle.reaches(self.decoded.first_cycle):
            return None
        receipts = self.store.read(get_receipts_table(self.chain)).filter(
            self._near_cycles()
        )
        return self._fetched(
            receipts.join(self.decoded.rows.select("cycle_id"), "cycle_id", "semi")
        )

    def _near_cycles(self) -> Column:
        return build_pruning_filter(
            self.decoded.rows,
            "cycle_id",
            self.decoded.first_cycle,
            self.decoded.last_cycle,
        )

    def _rejects(self, new_responses: DataFrame) -> dict[Table, DataFrame]:
        """Return the responses to quarantine, excluding any that another job quarantined without loading them."""
        if not self.decoded.has_rejects:
            return {}
        rejects = get_quarantined_responses(self.chain.name, new_responses)
        if self.store.live_parts(QUARANTINE):
            rejects = rejects.join(
                self._of_chain(QUARANTINE).filter(self._near_cycles()),
                "response_id",
                "anti",
            )
        return {QUARANTINE: rejects}

    def _records(
        self, responses: DataFrame, resumes_blocks: bool
    ) -> tuple[ChainFrames, ChainFrames]:
        """Return the blocks and transactions to insert, and the stored rows they supersede."""
        chain, accepted = self.chain, self._together(self.chain.accept(responses))

        def build_records(
            blocks: DataFrame, listings: DataFrame
        ) -> dict[ChainTable, DataFrame]:
            transactions = self._together(
                chain.transaction_rows(listings, responses, self.loader.limit)
            )
            return {
                chain.blocks: chain.block_rows(blocks),
                chain.transactions: transactions,
            }

        if not (self.decoded.has_blocks or resumes_blocks):
            return {}, {}
        if not (
            resumes_blocks
            or self.loader.last_position.reaches(self.decoded.first_position)
        ):
            return build_records(accepted, accepted), {}
        if chain.spans_responses and not (accepted := self._fetched(accepted)):
            return {}, {}
        range_exprs = {
            f"{kind}_loser": f"array(min({kind}_loser), max({kind}_loser))"
            for kind in ("block", "transaction")
        }
        observed, id_ranges = observe_metrics(
            self._contests(accepted, responses, resumes_blocks), **range_exprs
        )
        if not (conflicts := self._fetched(observed)):
            return build_records(accepted, accepted), {}

        skipped_blocks = conflicts.filter("NOT takes_block")
        skipped_listings = conflicts.filter("NOT takes_listing")
        added = build_records(
            *(
                self._join(accepted, df, "position", "anti")
                for df in (skipped_blocks, skipped_listings)
            )
        )
        superseded = {
            table: self._held(
                table, conflicts, *id_ranges.get[f"{table.record_type}_loser"]
            )
            for table in added
        }
        if chain.spans_responses and (stored := superseded[chain.transactions]):
            # When a block's cycle continues in this batch, leave correctly stored transactions unchanged.
            incoming = added[chain.transactions]
            added[chain.transactions] = self._join(
                incoming, stored, list(ORIGIN_COLUMNS), "anti"
            )
            superseded[chain.transactions] = self._fetched(
                self._join(stored, incoming, list(ORIGIN_COLUMNS), "anti")
            )
        return added, {table: df for table, df in superseded.items() if df}

    def _contests(
        self, accepted: DataFrame, responses: DataFrame, resumes_blocks: bool
    ) -> DataFrame:
        """Resolve conflicts for each accepted ``position`` that is already stored. Return whether the batch supersedes
        the stored block and transaction listing and, if so, the IDs of the responses they came from.
        """
        chain = self.chain
        position_col = self.chain.blocks.position
        listing_id_sql = "NULL" if chain.has_late_transactions else "response_id"
        stored = self.store.read(with_ingest_columns(chain.blocks)).selectExpr(
            f"{position_col} AS position",
            f"nvl(response_id, {_MIN_BIGINT_SQL}) AS block_holder",
            f"if(response_id IS NULL, {_MIN_BIGINT_SQL}, {listing_id_sql}) AS listing_holder",
        )
        if chain.has_late_transactions:
            listings = self.store.read(get_receipts_table(chain)).selectExpr(
                "listed_position", "NULL", "response_id"
            )
            stored = stored.union(listings)
        bounds = (
            ()
            if resumes_blocks
            else (self.decoded.first_position, self.decoded.last_position)
        )
        pruned = stored.filter(
            build_pruning_filter(
                responses.selectExpr(f"block.{position_col} AS position"),
                "position",
                *bounds,
            )
        )
        combined = union_all(
            [
                accepted.selectExpr(
                    "position", "block.response_id AS block_id", "listing_id"
                ),
                pruned,
            ]
        )
        min_ids = combined.groupBy("position").agg(
            *(F.min(name).alias(name) for name in combined.columns[1:])
        )
        return min_ids.filter(
            "block_id IS NOT NULL AND block_holder IS NOT NULL"
        ).selectExpr(
            "position",
            "block_id < block_holder AS takes_block",
            "nvl(listing_id <= listing_holder, listing_id IS NOT NULL) AS takes_listing",
            "if(takes_block, block_holder, NULL) AS block_loser",
            "if(takes_listing, listing_holder, NULL) AS transaction_loser",
        )

    def _held(
        self,
        table: ChainTable,
        conflicts: DataFrame,
        min_id: int | None,
        max_id: int | None,
    ) -> DataFrame | None:
        """Return the table's stored rows from superseded responses, whose IDs range from ``min_id`` to ``max_id``."""
        if min_id is None:
            return None
        superseded_ids = conflicts.selectExpr(
            f"{table.record_type}_loser AS response_id"
        )
        pruned = self.store.read(with_ingest_columns(table)).filter(
            build_pruning_filter(superseded_ids, "response_id", min_id, max_id)
        )
        return self._fetched(pruned.join(superseded_ids, "response_id", "semi"))

    def _metrics(
        self,
        new_responses: DataFrame,
        added: ChainFrames,
        superseded: ChainFrames,
        resumes_cycles: bool,
    ) -> tuple[DataFrame, dict[Table, DataFrame]]:
        """Return metrics for the cycles this batch adds or updates, and retractions for their previous metric rows."""
        metrics = aggregate_cycle_metrics(
            self.chain.name, new_responses, added.values(), superseded.values()
        )
        metrics = metrics.withColumn("records_added", F.col("records_collected"))
        if not (resumes_cycles or superseded):
            return metrics, {}
        affected_cycles = self._together(
            union_all(
                df.select("cycle_id") for df in (new_responses, *superseded.values())
            )
        )
        cycle_filter = (
            build_pruning_filter(affected_cycles, "cycle_id")
            if superseded
            else self._near_cycles()
        )
        pruned = self._of_chain(CYCLE_METRICS).filter(cycle_filter)
        if not (
            stored_metrics := self._fetched(
                pruned.join(affected_cycles, "cycle_id", "semi")
            )
        ):
            return metrics, {}
        merged = merge_cycle_metrics(
            self._together(union_all([metrics, stored_metrics.drop("records_added")]))
        )
        return merged, {
            retractions_of(CYCLE_METRICS): self._gathered(CYCLE_METRICS, stored_metrics)
        }

    def _findings(
        self, added: ChainFrames, superseded: ChainFrames
    ) -> dict[Table, DataFrame]:
        outputs = {}
        if added and self.chain.blocks in RULES:
            flagged = {
                table: df.filter("quality_level != 'high'")
                for table, df in added.items()
            }
            outputs[FINDINGS] = build_quality_log(
                flagged, F.col("collected_at"), *IDENTITY_COLUMNS
            ).coalesce(self.decoded.tasks)
        if superseded and self.chain.blocks in RULES:
            origins = union_all(
                df.select(*ORIGIN_COLUMNS) for df in superseded.values()
            )
            pruned = self._of_chain(FINDINGS).filter(
                build_pruning_filter(self._together(origins), "response_id")
            )
            outputs[retractions_of(FINDINGS)] = pruned.join(
                origins, list(ORIGIN_COLUMNS), "semi"
            )
        return outputs

    def _of_chain(self, table: Table) -> DataFrame:
        return self.store.read(table).filter(f"source = '{self.chain.name}'")

    def _own(self, table: Table, df: DataFrame) -> DataFrame:
        """Prepare new rows for writing: add the load ID, and grade them if the table has validation rules."""
        tagged = self._gathered(table, df).withColumn("load_id", F.lit(self.load_id))
        return (
            grade(tagged, RULES[table], F.col("collected_at"))
            if table in RULES
            else tagged
        )

    def _fetched(self, df: DataFrame) -> DataFrame | None:
        """Materialize the DataFrame and return it, or None if it is empty."""
        snapshot = create_snapshot(df)
        self.are_few &= tasks_for(snapshot.size) == 1
        return self._together(snapshot.rows) if snapshot.count else None

    def _together(self, df: DataFrame) -> DataFrame:
        return df.coalesce(1) if self.are_few else df

    def _join(
        self, left: DataFrame, right: DataFrame, on: str | list[str], how: str
    ) -> DataFrame:
        """Use a sort-merge join for small inputs: single partitions need no shuffle, while a broadcast adds a job."""
        return left.join(right.hint("merge") if self.are_few else right, on, how)

    def _gathered(self, table: Table, df: DataFrame) -> DataFrame:
        return df if self.are_few else rebalance_by_day(df, table.time_column)
