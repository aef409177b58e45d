"""A request table synced with uploaded log files, where a new upload supersedes an older one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.measures import bytes_sent
from footfall.operators.parsing import REQUEST_SCHEMA, parse_every_line
from footfall.operators.skew import join_lookup
from footfall.sources.uploads import is_temporary_copy, unpack_uploads
from footfall.storage.store import AppendTable, KeyedTable, Store
from footfall.storage.workspace import IntermediateTables

_UPLOAD_SCHEMA = "file_name string, upload_id bigint"
_REPLACED = "replaced"


class UploadedRequests:
    """The requests in the current version of every uploaded file, stored in `folder`.

    Each run appends the lines of its uploads and writes tombstones for the uploads they supersede.
    Superseded rows are hidden from reads immediately and physically removed at the next compaction.
    An upload that has null content or cannot be unpacked supersedes nothing and is quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        schema = f"{_UPLOAD_SCHEMA}, uploaded_at timestamp, lines bigint, requests bigint, bytes bigint"
        self._files = KeyedTable(self.store, "files", schema, key=["file_name"])
        schema = f"{_UPLOAD_SCHEMA}, fault string, valid boolean, {REQUEST_SCHEMA}"
        self._lines = AppendTable(self.store, "lines", schema)
        self._retired = AppendTable(
            self.store, "retired", f"{_UPLOAD_SCHEMA}, reason string"
        )

    def load(self, uploads: DataFrame) -> None:
        """Ingest the uploads that are newer than the stored version of their file.

        Content is read only for the `uploaded_at` range that those uploads span.
        """
        uploads = uploads.filter(~is_temporary_copy())
        uploaded_micros = F.unix_micros("uploaded_at")
        summary = F.struct(F.count("*"), F.min(uploaded_micros), F.max(uploaded_micros))
        with IntermediateTables() as intermediates:
            new_uploads, (new_count, *time_range) = intermediates.store_and_measure(
                self._new(uploads), "fresh", summary
            )
            if not new_count:
                return
            start, end = (F.timestamp_micros(F.lit(bound)) for bound in time_range)
            candidates = uploads.filter(F.col("uploaded_at").between(start, end))
            # Join to the smaller ID set, included or excluded, to avoid shuffling file content.
            lookup_ids, join_type = new_uploads.select("upload_id"), "semi"
            if 2 * new_count > candidates.count():
                lookup_ids, join_type = (
                    candidates.select("upload_id").join(
                        lookup_ids, "upload_id", "anti"
                    ),
                    "anti",
                )
            uploads_to_load = join_lookup(
                candidates, lookup_ids, ["upload_id"], join_type
            )
            batch = self.store.finished_batches()
            self.store.run_batch(
                batch,
                lambda: self._take_in(uploads_to_load, new_uploads, intermediates),
            )

    def files(self) -> DataFrame:
        """Return the load manifest: each file's upload with its line, request and byte counts."""
        return self._files.read().select(
            "file_name", "upload_id", "lines", "requests", "bytes"
        )

    def requests(self) -> DataFrame:
        """Return the requests of all current versions, with `file_name` and `upload_id` first."""
        return self._current(self._lines.read()).filter("valid").drop("fault", "valid")

    def quarantine(self) -> DataFrame:
        """Return the uploads that could not be read, each with its `reason`."""
        return self._retired.read().filter(F.col("reason") != _REPLACED)

    def _new(self, uploads: DataFrame) -> DataFrame:
        version = F.struct("uploaded_at", "upload_id")
        loaded_versions = self._files.read().select(
            "file_name", version.alias("loaded")
        )
        return (
            uploads.select("file_name", "uploaded_at", "upload_id")
            .join(loaded_versions, "file_name", "left")
            .filter(F.col("loaded").isNull() | (version > F.col("loaded")))
            .drop("loaded")
            .join(self._retired.read(), "upload_id", "anti")
        )

    def _current(self, lines: DataFrame) -> DataFrame:
        retired_ids = self._retired.read().select("upload_id")
        return join_lookup(lines, retired_ids, ["upload_id"], "anti").select(
            *lines.columns
        )

    def _take_in(
        self,
        uploads: DataFrame,
        upload_metadata: DataFrame,
        intermediates: IntermediateTables,
    ) -> None:
        lines = unpack_uploads(uploads, keep=["file_name", "upload_id"], fault="fault")
        parsed = parse_every_line(lines, keep=["file_name", "upload_id", "fault"])
        written = self._lines.append(parsed, still_needed=self._current)
        counts = written.groupBy("upload_id").agg(
            F.count("*").alias("lines"),
            F.count_if("valid").alias("requests"),
            bytes_sent(),
            F.max("fault").alias("fault"),
        )
        missing_content = uploads.filter("content IS NULL").selectExpr(
            "upload_id", "'no content' AS fault"
        )
        load_results = counts.unionByName(missing_content, allowMissingColumns=True)
        versions = (
            upload_metadata.join(load_results, "upload_id", "left")
            .fillna(0)
            .unionByName(
                self._files.read().join(upload_metadata, "file_name", "semi"), True
            )
        )
        readable_version = F.when(
            F.col("fault").isNull(), F.struct("uploaded_at", "upload_id")
        )
        is_superseded = readable_version < F.max(readable_version).over(
            Window.partitionBy("file_name")
        )
        reason = F.coalesce("fault", F.when(is_superseded, _REPLACED))
        versions = intermediates.store(
            versions.withColumn("reason", reason), "versions"
        )
        self._files.upsert(versions.filter("reason IS NULL"))
        self._retired.append(versions.filter("reason IS NOT NULL"))
