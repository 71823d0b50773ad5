"""Routing rows to a target or a quarantine by flagging them instead of filtering them out.

Two filters on the same DataFrame would each read the source and call the service. Flagging rows
lets a single pass write the target and every quarantine.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeveil.functions.names import quote_name
from lakeveil.operators.columns import ColumnList, resolve_columns
from lakeveil.operators.protect import Protector


class QuarantineSpec(NamedTuple):
    """Defines the records written to one quarantine.

    ``note`` is a struct column holding each row's quarantine record, or null if it has none.
    ``finish`` transforms the DataFrame of all those records into the quarantine's output rows.
    """

    note: Column
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class DividedRows:
    """A DataFrame with rules that route its rows to the target or to quarantines.

    The target receives ``columns`` of the rows where ``is_kept`` is true. ``asides`` maps each
    quarantine name to its spec.
    """

    rows: DataFrame
    columns: Sequence[str]
    is_kept: Column
    asides: Mapping[str, QuarantineSpec] = field(default_factory=dict)
    protected: Sequence[str] = ()

    @classmethod
    def whole(cls, df: DataFrame) -> "DividedRows":
        """Wrap a DataFrame with no rows quarantined yet."""
        return cls(df, df.columns, F.lit(True))

    def kept(self) -> DataFrame:
        """Return the rows and columns to write to the target."""
        return self.rows.filter(self.is_kept).select(*map(quote_name, self.columns))

    def notes(self, name: str) -> DataFrame:
        """Return the records for quarantine ``name``, before ``finish`` is applied."""
        return (
            self.rows.select(self.asides[name].note.alias("note"))
            .dropna()
            .select("note.*")
        )

    def protect(
        self, sensitive_columns: ColumnList, protector: Protector
    ) -> "DividedRows":
        """Protect the sensitive columns and move them after the passthrough columns.

        Any columns that the protector adds come last.
        """
        resolved = resolve_columns(self.columns, sensitive_columns)
        protected_df = protector.protect(self.rows, resolved)
        passthrough_cols = [name for name in self.columns if name not in resolved]
        added_cols = [
            name for name in protected_df.columns if name not in self.rows.columns
        ]
        return replace(
            self,
            rows=protected_df,
            columns=[*passthrough_cols, *resolved, *added_cols],
            protected=resolved,
        )

    def set_aside(
        self, name: str, condition: Column, *record_cols: Column
    ) -> "DividedRows":
        """Route kept rows matching ``condition`` to quarantine ``name``, as ``record_cols``."""
        spec = QuarantineSpec(F.when(self.is_kept & condition, F.struct(*record_cols)))
        is_kept = self.is_kept & ~F.coalesce(condition, F.lit(False))
        return replace(self, is_kept=is_kept, asides={**self.asides, name: spec})
