"""A hidden metadata file that stores a folder's schema, since its data files have no header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from lakeveil.errors import LayoutError
from lakeveil.functions.names import fold_name
from lakeveil.sinks.catalog import column_types
from lakeveil.storage import Storage


@dataclass(frozen=True)
class FolderLayout:
    """The schema and file format recorded by the first write to ``folder``."""

    storage: Storage
    folder: str
    format_name: str = "Parquet"

    def exists(self) -> bool:
        """Return whether a layout has been recorded."""
        return self.storage.exists(self._path)

    def schema(self) -> StructType:
        """Return the recorded schema."""
        if not self.exists():
            raise LayoutError(f"Nothing has been written to {self.folder}.")
        return StructType.fromJson(self.storage.read_json(self._path)["schema"])

    def check(
        self, schema: StructType, protected_cols: Sequence[str] | None = None
    ) -> None:
        """Raise if the format, schema or protected columns differ from the recorded layout."""
        if not self.exists():
            return
        metadata = self.storage.read_json(self._path)
        existing = metadata["format"], column_types(
            StructType.fromJson(metadata["schema"])
        )
        incoming = self.format_name, column_types(schema)
        if existing != incoming:
            raise LayoutError(
                f"{self.folder} holds {existing}, but the rows are {incoming}."
            )
        existing_cols = metadata.get("protected")
        incoming_cols = _normalize_names(protected_cols)
        if (
            None not in (existing_cols, incoming_cols)
            and existing_cols != incoming_cols
        ):
            raise LayoutError(
                f"{self.folder} protects {existing_cols}, but the rows protect {incoming_cols}."
            )

    def protected_columns(self) -> list[str] | None:
        """Return the columns recorded as protected, or None if they weren't specified."""
        return (
            self.storage.read_json(self._path).get("protected")
            if self.exists()
            else None
        )

    def declare(
        self, schema: StructType, protected_cols: Sequence[str] | None = None
    ) -> None:
        """Record the schema and protected columns, or validate them against an existing layout."""
        if self.exists():
            self.check(schema, protected_cols)
            return
        metadata = {
            "format": self.format_name,
            "schema": schema.toNullable().jsonValue(),
        }
        self.storage.write_json(
            self._path, metadata | {"protected": _normalize_names(protected_cols)}
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/_layout.json"


def _normalize_names(names: Sequence[str] | None) -> list[str] | None:
    return None if names is None else sorted(map(fold_name, names))
