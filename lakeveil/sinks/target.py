"""Output directory that copy jobs append to, with an optional external table on top."""

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakeveil.errors import ConcurrentWriteError, LayoutError, SettingsError
from lakeveil.sinks.catalog import TableName, validate_table, describe_table
from lakeveil.sinks.formats import FileFormat, Parquet, QuotedCsv
from lakeveil.sinks.layout import FolderLayout
from lakeveil.sinks.runs import Generation, RunLog, RunState
from lakeveil.storage import Storage


@dataclass(frozen=True)
class Target:
    """An output directory at ``path``, its file format and an optional external table.

    After a table is overwritten, its data is stored in a *generation* directory next to ``path``.
    The table and all methods of this class resolve to that directory.
    """

    path: str
    table: TableName | None = None
    file_format: FileFormat = QuotedCsv()

    def check(self, df: DataFrame, protected_cols: Sequence[str] | None = None) -> None:
        """Validate ``df`` against the existing directory and table without writing anything."""
        spark = df.sparkSession
        self._check(
            spark,
            self._layout(spark),
            self.file_format.storable(df).schema,
            protected_cols,
        )

    def append(
        self, df: DataFrame, protected_cols: Sequence[str] | None = None
    ) -> None:
        """Append ``df`` as new files and register the table. Existing files are not modified.

        The layout is validated first, along with ``protected_cols`` if given, so that a column
        never mixes protected and plaintext values. A failed write adds no rows and creates no
        table.
        """
        spark = df.sparkSession
        output_df = self.file_format.storable(df)
        data_dir = self._declare(spark, output_df.schema, protected_cols)
        self.file_format.append(output_df, data_dir)
        self._register(spark, data_dir, output_df.schema)

    def declare(
        self, df: DataFrame, protected_cols: Sequence[str] | None = None
    ) -> str:
        """Register the schema and table without writing rows, and return the data directory."""
        spark = df.sparkSession
        schema = self.file_format.storable(df).schema
        data_dir = self._declare(spark, schema, protected_cols)
        self._register(spark, data_dir, schema)
        return data_dir

    def adopt(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        protected_cols: Sequence[str] | None = None,
    ) -> None:
        """Register a directory of headerless text files that another tool wrote in this format.

        All ``columns`` are declared as strings and the table is registered. The directory can then
        be read, appended to and compacted.
        """
        schema = StructType([StructField(name, StringType()) for name in columns])
        self._register(spark, self._declare(spark, schema, protected_cols), schema)

    def rewrite(
        self,
        df: DataFrame,
        archive_path: str,
        protected_cols: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the target with ``df``.

        ``df`` may have a different schema, or be read from this target after :meth:`settle`.

        With a table, a new generation is written and published in one atomic catalog operation, so
        readers see either all old rows or all new rows, even if the job fails. The previous
        generation is kept for in-flight readers until the next rewrite or :meth:`retire`.

        Without a table, the directory is swapped using two renames and is missing in between. If
        the job fails at that point, the next use of the target completes the swap. Nothing is
        deleted: old directories move to ``archive_path``, which must be on the same file system.
        """
        spark = df.sparkSession
        run_log = RunLog(spark, self.path)
        if pending_runs := run_log.runs(RunState.OPEN, RunState.CLOSING):
            raise LayoutError(
                f"The rows may hold a part of run {pending_runs[0]}; settle it first."
            )
        current = self.settle(spark)
        if not self.exists(spark):
            raise LayoutError(f"Nothing has been written to {self.path}.")
        table = self.check_replaceable(spark) if self.table or current.number else None
        number = run_log.next_number()
        staging = Target(run_log.new_folder("files"), None, self.file_format)
        staging.append(
            df,
            self.protected_columns(spark) if protected_cols is None else protected_cols,
        )
        if table is None:
            self._exchange(
                run_log.storage, staging.path, f"{archive_path}/{uuid.uuid4().hex}"
            )
            return
        generation = Generation(
            staging.path, number, uuid.uuid4().hex, table, current.quarantines
        )
        self.retire(spark, archive_path)
        run_log.add(generation)
        self.switch_to(spark, generation)

    def check_replaceable(self, spark: SparkSession) -> list[str]:
        """Return ``[database, table]``, or raise unless the name is unused or this target's own."""
        if self.table is None:
            raise SettingsError(f"Replacing the rows of {self.path} needs its table.")
        name_parts = [self.table.database, self.table.table]
        layout = self._layout(spark)
        if self.current(spark).table not in ([], name_parts):
            raise LayoutError(
                f"{self.path} is published under another name than {self.table}."
            )
        if layout.exists():
            self._check(spark, layout, layout.schema())
            return name_parts
        # An interrupted first run may have created a view's backing table but not the view itself.
        location = self._location(spark, self.table)
        is_unrelated = location and not location.startswith(
            f"{RunLog(spark, self.path).root}/"
        )
        if is_unrelated or spark.catalog.tableExists(str(self.table)):
            raise LayoutError(
                f"{self.table} exists, and isn't the table of {self.path}."
            )
        return name_parts

    def switch_to(self, spark: SparkSession, generation: Generation) -> None:
        """Publish a generation's data and quarantines in one atomic catalog operation."""
        if self.settle(spark).number > generation.number:
            raise ConcurrentWriteError(
                f"A later run has replaced {self.table} in the meantime."
            )
        schema = self._layout(spark, generation.folder).schema()
        self.file_format.switch(spark, self.table, generation.folder, schema)
        RunLog(spark, self.path).confirm(generation)

    def settle(self, spark: SparkSession) -> Generation:
        """Finalize runs that were interrupted after commit, and return the current generation."""
        run_log = RunLog(spark, self.path)
        current = self.current(spark)
        run_log.confirm(current)
        run_log.settle()
        return current

    def retire(self, spark: SparkSession, archive_path: str) -> None:
        """Move the data of all generations older than the current one to ``archive_path``."""
        run_log = RunLog(spark, self.path)
        current = self.settle(spark)
        for generation in [
            *run_log.generations(),
            Generation(run_log.storage.qualified(self.path)),
        ]:
            # Rolling back a refresh registers an earlier directory under a new generation number.
            is_superseded = (
                generation.number < current.number
                and generation.folder != current.folder
            )
            if is_superseded and run_log.storage.exists(generation.folder):
                run_log.storage.move(
                    generation.folder,
                    f"{archive_path}/{generation.number}-{uuid.uuid4().hex}",
                )

    def current(self, spark: SparkSession) -> Generation:
        """Return the generation visible to readers, without writing anything."""
        run_log = RunLog(spark, self.path)
        for generation in run_log.generations():
            if run_log.report(generation.run_id) is not None:
                return generation
            table_name = TableName(*generation.table)
            location_matches = self._location(spark, table_name) == generation.folder
            if location_matches and spark.catalog.tableExists(str(table_name)):
                return generation
        return Generation(run_log.storage.qualified(self.path))

    def folder(self, spark: SparkSession) -> str:
        """Return the current data directory."""
        return self._layout(spark).folder

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows."""
        layout = self._layout(spark)
        return self.file_format.read(spark, [layout.folder], layout.schema())

    def read_with_quarantines(
        self, spark: SparkSession, generation: Generation | None = None
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return a generation's data and its quarantines by name. Defaults to the current one."""
        generation = generation or self.current(spark)
        quarantine_dfs = {
            name: Target(quarantine_dir, None, Parquet()).read(spark)
            for name, quarantine_dir in generation.quarantines.items()
        }
        return (
            replace(self, path=generation.folder, table=None).read(spark),
            quarantine_dfs,
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the directory has a declared schema and can therefore be read."""
        return self._layout(spark).exists()

    def protected_columns(self, spark: SparkSession) -> list[str] | None:
        """Return the lowercase protected column names, or None if the first write omitted them."""
        return self._layout(spark).protected_columns()

    def _check(
        self,
        spark: SparkSession,
        layout: FolderLayout,
        schema: StructType,
        protected_cols: Sequence[str] | None = None,
    ) -> None:
        layout.check(schema, protected_cols)
        if self.table is not None:
            provider = self.file_format.provider(spark)
            *views, table = self.file_format.catalog_entries(spark, self.table)
            validate_table(spark, table, layout.folder, schema, provider, views)

    def _declare(
        self,
        spark: SparkSession,
        schema: StructType,
        protected_cols: Sequence[str] | None,
    ) -> str:
        layout = self._layout(spark)
        self._check(spark, layout, schema, protected_cols)
        self.settle(spark)
        layout.declare(schema, protected_cols)
        return layout.folder

    def _register(self, spark: SparkSession, data_dir: str, schema: StructType) -> None:
        if self.table is not None:
            self.file_format.register(spark, self.table, data_dir, schema)

    def _location(self, spark: SparkSession, table_name: TableName) -> str | None:
        external_table = self.file_format.catalog_entries(spark, table_name)[-1]
        return describe_table(spark, external_table).get("location")

    def _layout(self, spark: SparkSession, data_dir: str | None = None) -> FolderLayout:
        storage = Storage(spark, self.path)
        if not storage.exists(self.path) and storage.exists(self._successor):
            storage.move(self._successor, self.path)
        data_dir = data_dir or self.current(spark).folder
        return FolderLayout(storage, data_dir, type(self.file_format).__name__)

    def _exchange(self, storage: Storage, staging_path: str, archive_path: str) -> None:
        if storage.exists(self._successor):
            storage.move(self._successor, f"{archive_path}-abandoned")
        storage.move(staging_path, self._successor)
        storage.move(self.path, archive_path)
        storage.move(self._successor, self.path)

    @property
    def _successor(self) -> str:
        """Temporary path that holds a completed rewrite until the old directory is archived."""
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, f"_next-{name}")
