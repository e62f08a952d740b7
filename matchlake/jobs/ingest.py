"""Incremental ingest: landed match files not yet in the ledger become
deliveries, per-match CSV exports and ledger entries.

A run works in steps, each of which can be repeated safely:

1. ``plan``: choose the batch (usable files, latest version per name, whose
   name or stem is not in the ledger), fill match numbers and cities over
   the batch in file order, and store the batch manifest (file list plus the
   filled header values) before any data is written. Unusable files are
   written to the batch's quarantine with their reason. A restart finds an
   unfinished manifest and reuses it, so the batch, and the filled values,
   stay exactly those of the first attempt.
2. ``write_deliveries``: write the deliveries as the batch's own partition
   (dynamic partition overwrite, so a retry replaces, never adds).
3. ``write_exports``: one header-led CSV per match, replaced on re-export.
4. ``record``: write the ledger entries (full file name, process time), again
   as the batch's own partition.

Steps 2 to 4 are done part by part if ``commits`` is above one, so files enter
the ledger as they complete. Readers of ``deliveries`` see the rows of a file
exactly when the ledger lists it: the ledger entry is the commit. A file that
is read again (``reread_changed``) is committed in a later batch, which
replaces all rows that an earlier one stored for it.

Store layout under ``store``: ``manifest``, ``deliveries``, ``quarantine`` and
``ledger``, each by ``batch=<n>/part=<k>``, ``csv/file_id=<id>``, and for runs of
several commits ``staged``, the new files' texts by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators import flatten
from matchlake.operators.fill import fill_in_order
from matchlake.operators.ranking import global_positions
from matchlake.schemas import LEDGER
from matchlake.session import checkpointed
from matchlake.sources import landing, ledger, writers

LAYOUTS = ("full", "basic", "reported")


def process_time(at: Column | None = None) -> Column:
    """Processing time as text to the second."""
    return F.date_format(at if at is not None else F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


@dataclass
class Batch:
    batch_id: int
    manifest: DataFrame
    files: int


class IngestJob:
    """Incremental ingest of landed match files into a store folder, in
    ``commits`` steps of about as many files each."""

    def __init__(self, spark: SparkSession, landings: DataFrame, base_ledger: DataFrame,
                 store: str, layout: str = "full", at: Column | None = None, commits: int = 1):
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}")
        self.spark, self.landings, self.base_ledger = spark, landings, base_ledger
        self.store, self.layout, self.at, self.commits = store.rstrip("/"), layout, at, commits

    # -- stored state ------------------------------------------------------
    def _path(self, part: str) -> str:
        return f"{self.store}/{part}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace the batch's partitions of ``name`` that ``df`` (with a
        ``part`` column) has rows for; all others stay."""
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "part").parquet(self._path(name)))

    def _read(self, name: str) -> DataFrame | None:
        return writers.read_if_exists(self.spark, self._path(name))

    def ledger(self) -> DataFrame:
        """The base ledger plus every entry this store has recorded."""
        own = self._read("ledger")
        base = self.base_ledger.select("file_name", "process_time")
        return base if own is None else base.unionByName(own.select("file_name", "process_time"))

    def _last_batch(self) -> int:
        stored = (self._read(name) for name in ("manifest", "quarantine"))
        return max((df.agg(F.max("batch")).first()[0] or 0 for df in stored if df is not None),
                   default=0)

    def _uncommitted(self, rows: DataFrame) -> DataFrame:
        """``rows`` of parts that have no ledger entries yet."""
        done = self._read("ledger")
        return rows if done is None else rows.join(
            done.select("batch", "part").distinct(), ["batch", "part"], "left_anti")

    def deliveries(self) -> DataFrame | None:
        """The delivery table as readers see it: for each file in the ledger,
        the rows of its latest commit."""
        stored, done = self._read("deliveries"), self._read("ledger")
        if stored is None:
            return None
        if done is None:
            return stored.drop("part").limit(0)
        latest = F.max("batch").over(Window.partitionBy("file_id"))
        replaced = (done.select("file_id", "batch", latest.alias("latest"))
                    .where("batch < latest").select("file_id", "batch"))
        return (stored.join(done.select("batch", "part").distinct(), ["batch", "part"], "left_semi")
                .join(replaced, ["file_id", "batch"], "left_anti").drop("part")
                .select(*[c for c in stored.columns if c != "part"]))

    # -- steps -------------------------------------------------------------
    def _open_batch(self) -> Batch | None:
        """The first batch that is planned but not yet recorded as a whole."""
        planned = self._read("manifest")
        if planned is None:
            return None
        bid = self._uncommitted(planned).agg(F.min("batch")).first()[0]
        if bid is None:
            return None
        manifest = planned.where(F.col("batch") == bid).drop("batch")
        return Batch(bid, manifest, manifest.count())

    def _new_batch(self, versions: DataFrame, filled: Callable[[DataFrame], DataFrame]) -> Batch | None:
        """Plan a batch of the usable ``versions``; quarantine the others.
        ``filled`` gives each file's match number and city."""
        refused = self.quarantine()
        if refused is not None:  # known already
            versions = versions.join(refused.select("file_name", "modified_at"),
                                     ["file_name", "modified_at"], "left_anti")
        # One narrow row per new file, parsed once and checkpointed: the
        # quarantine, the fill and the manifest all read it.
        new = checkpointed(landing.parse_and_classify(versions)
               .select("file_name", "file_id", "modified_at", "reason",
                       F.col("doc.info.event.match_number").alias("match_number"),
                       F.col("doc.info.city").alias("city")))
        usable = new.where(F.col("reason").isNull())
        bid = self._last_batch() + 1
        quarantine = new.where(F.col("reason").isNotNull()).select(
            "file_name", "modified_at", "reason", F.lit(0).alias("part"))
        if not quarantine.isEmpty():
            self._write(quarantine, "quarantine", bid)
        files = usable.count()
        if not files:
            return None
        manifest = filled(usable.drop("reason")).select(
            "file_name", "file_id", "modified_at", "match_number", "city")
        part = F.lit(0)
        if self.commits > 1:
            manifest = global_positions(manifest, [F.col("file_id"), F.col("file_name")])
            part = F.floor((F.col("position") - 1) * self.commits / files).cast("int")
        self._write(manifest.withColumn("part", part).drop("position"), "manifest", bid)
        return self._open_batch()

    def plan(self) -> Batch | None:
        """Reuse an unfinished batch or plan a new one; None when caught up."""
        # Names of earlier runs go before any text is compared or parsed.
        return self._open_batch() or self._new_batch(
            landing.chosen_versions(ledger.unprocessed(self.landings, self.ledger())), fill_in_order)

    def _versions(self, batch: Batch, part: int | None) -> DataFrame:
        """The exact versions listed in the manifest. A run of several commits
        copies the texts of its files once, divided into parts, so that no
        part has to look through all landings again."""
        listed = batch.manifest.select("file_name", "modified_at", "part")
        staged = self._read("staged") if self.commits > 1 else None
        if self.commits > 1 and (staged is None
                                 or staged.where(F.col("batch") == batch.batch_id).isEmpty()):
            chosen = landing.chosen_versions(self.landings.join(
                listed, ["file_name", "modified_at"], "left_semi"))
            self._write(chosen.join(listed, ["file_name", "modified_at"]), "staged", batch.batch_id)
            staged = self._read("staged")
        if staged is not None:
            rows = staged.where(F.col("batch") == batch.batch_id).drop("batch")
            return rows.where(F.col("part") == part) if part is not None else rows
        return landing.chosen_versions(self.landings.join(
            listed, ["file_name", "modified_at"], "left_semi"))

    def batch_rows(self, batch: Batch, part: int | None = None) -> DataFrame:
        """The deliveries of a batch, or of one part of it."""
        docs = (landing.parse_and_classify(self._versions(batch, part))
                .where(F.col("reason").isNull())
                .select("file_name", "file_id", "modified_at", "doc", "flat", "n_deliveries"))
        if self.layout == "full":
            return flatten.deliveries_full(docs, batch.manifest)
        if self.layout == "basic":
            return flatten.deliveries_basic(docs)
        return flatten.deliveries_reported(docs)

    def write_deliveries(self, batch: Batch, part: int = 0) -> None:
        self._write(self.batch_rows(batch, part).withColumn("part", F.lit(part)), "deliveries",
                    batch.batch_id)

    def write_exports(self, batch: Batch, part: int = 0) -> None:
        stored = self._read("deliveries").where(
            (F.col("batch") == batch.batch_id) & (F.col("part") == part)).drop("batch", "part")
        writers.export_csv_per_key(stored, self._path("csv"), "file_id", "delivery_seq")

    def record(self, batch: Batch, part: int = 0) -> None:
        entries = batch.manifest.where(F.col("part") == part).select(
            "file_name", "file_id", process_time(self.at).alias("process_time"), "part")
        self._write(entries, "ledger", batch.batch_id)

    # -- whole runs --------------------------------------------------------
    def commit_parts(self, batch: Batch) -> Iterator[int]:
        """Store, export and record the parts of a batch that are still open,
        one after the other; yields each part once it is committed."""
        rows = self._uncommitted(batch.manifest.withColumn("batch", F.lit(batch.batch_id)))
        for (part,) in rows.select("part").distinct().orderBy("part").collect():
            self.write_deliveries(batch, part)
            self.write_exports(batch, part)
            self.record(batch, part)
            yield part

    def _finish(self, batch: Batch | None) -> DataFrame:
        if batch is None:
            return self._empty()
        for _ in self.commit_parts(batch):
            pass
        return self._read("deliveries").where(F.col("batch") == batch.batch_id).drop("batch", "part")

    def run(self) -> DataFrame:
        """One run: plan, write, export, record. Returns the batch's
        deliveries as stored (no rows when nothing was new)."""
        return self._finish(self.plan())

    def reread_changed(self) -> DataFrame:
        """Read processed files that landed again since, and replace what is
        stored for each of them as a whole. Returns the new deliveries.

        Match numbers and cities are filled from all usable files. A file whose
        latest version is unusable goes to the quarantine and keeps its stored
        deliveries. An unfinished batch is finished first.
        """
        batch = self._open_batch()
        if batch is None:
            changed = ledger.changed_after_processing(self.landings, self.ledger())
            again = self.landings.join(changed.select("file_name"), "file_name", "left_semi")

            def filled(files: DataFrame) -> DataFrame:
                known = flatten.filled_headers(landing.usable_documents(self.landings))
                return files.drop("match_number", "city").join(
                    known.select("file_name", "match_number", "city"), "file_name")

            batch = self._new_batch(landing.chosen_versions(again), filled)
        return self._finish(batch)

    def catch_up(self) -> DataFrame:
        """Run until a run finds nothing new; returns everything stored."""
        while not self.run().isEmpty():
            pass
        return self.deliveries() if self.deliveries() is not None else self._empty()

    def _empty(self) -> DataFrame:
        stored = self._read("deliveries")
        if stored is not None:
            return stored.drop("batch", "part").limit(0)
        nothing = landing.parse_and_classify(self.landings.limit(0)).select(
            "file_name", "file_id", "modified_at", "doc", "flat", "n_deliveries")
        if self.layout == "full":
            return flatten.deliveries_as_landed(nothing)
        return (flatten.deliveries_basic if self.layout == "basic"
                else flatten.deliveries_reported)(nothing)

    def quarantine(self) -> DataFrame | None:
        return self._read("quarantine")


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)
