"""Stream a directory of trip files into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridegap import filesystem
from ridegap.errors import MalformedInputError
from ridegap.operators.trips import union_trips
from ridegap.sources.stored_table import StoredTable
from ridegap.sources.trips import (
    FAMILIES,
    read_file_schemas,
    fill_source_file,
    read_trip_files,
)


@dataclass(frozen=True)
class TripStream:
    """The source, sink, checkpoint and trigger settings of a streaming job.

    :param trip_dir: the landing directory for trip files. Each file must appear atomically, and only once.
    :param store_dir: a directory on shared storage dedicated to this job. Restarting with it resumes the job.
    :param files_per_batch: the maximum number of files per family in one batch. Unlimited by default.
    :param poll_seconds: the polling interval for new files. By default the job processes the
        available files and stops.
    """

    spark: SparkSession
    trip_dir: str
    store_dir: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    @property
    def table_dir(self) -> str:
        return f"{self.store_dir}/table"

    def trips(self) -> DataFrame:
        """Return a streaming DataFrame of both families' declared columns. A family may have no files yet."""
        # By default Spark ignores files more than a week older than the latest one it has seen.
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        raw_dfs = {}
        for family in FAMILIES:
            reader = self.spark.readStream.schema(family.schema).options(**options)
            raw_dfs[family.service] = fill_source_file(
                reader.parquet(family.pattern(self.trip_dir)), family, by_path=True
            )
        return union_trips(raw_dfs)

    def whole_rows(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Re-read each ``source_file`` in a batch, including undeclared columns, and return raw trips by service."""
        file_names = [
            name for (name,) in batch_df.select("source_file").distinct().collect()
        ]
        files = [
            file
            for name in file_names
            for file in filesystem.glob(self.spark, f"{self.trip_dir}/{name}")
        ]
        files_by_family = {
            family: [file for file in files if file.name.startswith(family.file_prefix)]
            for family in FAMILIES
        }
        return read_trip_files(self.spark, files_by_family)

    def _check_new_files(self, validated_files: dict[str, list[int]]) -> None:
        """Fail on files that would be silently misread. Record each valid file's size and mtime in ``validated_files``."""
        for family in FAMILIES:
            files = filesystem.glob(self.spark, family.pattern(self.trip_dir))
            pending_files = [
                file
                for file in files
                if validated_files.get(file.name) != [file.size, file.modified_ms]
            ]
            for file in pending_files:
                # Spark's file source reads a batch's other files twice if one name contains a glob character.
                if file.pattern != file.path:
                    raise MalformedInputError(
                        f"a streamed file's path may not hold a bracket or wildcard: {file.path}"
                    )
            read_file_schemas(self.spark, {family: pending_files})
            validated_files.update(
                {file.name: [file.size, file.modified_ms] for file in pending_files}
            )

    def feed(
        self,
        df: DataFrame,
        output_mode: str,
        table: StoredTable,
        commit: Callable[[DataFrame, dict], None],
    ) -> StreamingQuery:
        """Start a query that calls ``commit(batch_df, progress)``, which must write both to ``table`` atomically.

        Spark replays its last batch on restart. The stored batch ID shows whether it was already committed.
        The list of validated files is persisted too, so a restart does not reopen them.
        """
        checkpoint_dir = f"{self.store_dir}/checkpoint"
        if table.exists and not filesystem.exists(
            self.spark, f"{checkpoint_dir}/offsets/*"
        ):
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone, so there is no telling which files the table holds"
            )
        validated_files = dict(table.progress.get("checked", {}))
        self._check_new_files(validated_files)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._check_new_files(validated_files)
            if batch_id > table.progress.get("batch_id", -1):
                commit(
                    batch_df, {"batch_id": batch_id, "checked": dict(validated_files)}
                )
            elif output_mode != "append":
                # Consume the replayed batch anyway: Spark saves its streaming state only as the rows are read.
                batch_df.write.format("noop").mode("overwrite").save()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.start(checkpointLocation=checkpoint_dir)

    def result(self) -> DataFrame:
        """Read the job's output table as of the last committed batch."""
        return StoredTable(self.spark, self.table_dir).read()
